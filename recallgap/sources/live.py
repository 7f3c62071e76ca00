"""Result tables that a stream updates incrementally by writing only the changed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallgap import folders
from recallgap.frames.columns import union_by_name
from recallgap.frames.dedup import last_per_key
from recallgap.sources.versions import SnapshotTable, Version

# After this many delta versions, the next write compacts them into a full snapshot.
MOST_CHANGES = 16
# Marker file that identifies a delta version and lists its key columns.
_KEY_NOTE = "_CHANGES_BY"


class LiveTable(SnapshotTable):
    """A merge-on-read table: the latest full snapshot plus later deltas, last write wins per key."""

    def _whole_and_changes(self, as_of: Version | None = None) -> list[Version]:
        required_versions = []
        for version in reversed(self.versions()):
            if as_of and version.number > as_of.number:
                continue
            required_versions.insert(0, version)
            if not folders.exists(self.spark, f"{version.path}/{_KEY_NOTE}"):
                break
        return required_versions

    def _merged(
        self, versions: list[Version], key: Sequence[str], *pending_dfs: DataFrame
    ) -> DataFrame:
        base_df = super().read(versions[0])
        delta_dfs = [
            self.spark.read.schema(base_df.schema).parquet(version.path)
            for version in versions[1:]
        ]
        layers = enumerate([base_df, *delta_dfs, *pending_dfs])
        combined_df = union_by_name(
            df.withColumn("_layer", F.lit(layer)) for layer, df in layers
        )
        return last_per_key(combined_df, key, ["_layer"]).drop("_layer")

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the table as of `version`, which defaults to the latest."""
        versions = self._whole_and_changes(version)
        if len(versions) < 2:
            return super().read(*versions)
        key = folders.read_text_file(
            self.spark, f"{versions[-1].path}/{_KEY_NOTE}"
        ).split(",")
        return self._merged(versions, key)

    def apply(self, changes_df: DataFrame, key: Sequence[str], label: str) -> Version:
        """Upsert rows by `key`. Reapplying the same changes is idempotent."""
        versions = self._whole_and_changes()
        if not versions:
            return self.publish(changes_df, label)
        if len(versions) > MOST_CHANGES:
            return self.publish(self._merged(versions, key, changes_df), label)
        draft = self.draft(label)
        changes_df.write.parquet(draft.path)
        folders.write_text_file(self.spark, f"{draft.path}/{_KEY_NOTE}", ",".join(key))
        return self.commit(draft)

    def prune_own(self, keep: int) -> None:
        """Prune like `SnapshotTable`, but keep the snapshot and deltas that retained versions need."""
        oldest_retained = self._committed[-max(keep, 1) :][:1]
        super().prune_own(
            max(keep, 1) + len(self._whole_and_changes(*oldest_retained)) - 1
        )
