"""Versioned tables on plain Parquet with atomic commits.

Each write goes to a new numbered directory, such as `complaints/000002-dumps`, and is visible only
once it contains a commit marker. Nothing is renamed or overwritten, so this also works on object
stores, and partial writes are never read. Each table supports only one writer at a time.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from recallgap import folders
from recallgap.frames.columns import union_by_name
from recallgap.session import run_concurrently

_COMMIT_MARKER = "_COMPLETE"
_LINK_LABEL = "link"
_LINK_SOURCE_FILE = "_SOURCE"


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match the schema, filling missing columns with null."""
    existing_columns = {name.lower() for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({f'`{field.name}`' if field.name in existing_columns else 'NULL'}"
            f" AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return conform_to_schema(spark.range(0).select(), schema).limit(0)


@dataclass(frozen=True, order=True)
class Version:
    """A single write: its sequence number, a label describing its purpose, and its directory."""

    number: int
    label: str
    path: str

    @classmethod
    def at(cls, path: str) -> "Version":
        number, _, label = path.rpartition("/")[2].partition("-")
        return cls(int(number), label, path)


class VersionedFolder:
    """A directory of numbered, write-once subdirectories."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._own = folders.TempFolderManager(spark)
        self._committed: list[Version] = []

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        markers = folders.glob_paths(
            self.spark, f"{self.path}/[0-9]*-*/{_COMMIT_MARKER}"
        )
        return sorted(
            Version.at(marker.removesuffix(f"/{_COMMIT_MARKER}")) for marker in markers
        )

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return max(self.versions(), default=None)

    def labels(self) -> set[str]:
        """Return the labels of the committed versions."""
        return {version.label for version in self.versions()}

    def draft(self, label: str) -> Version:
        """Allocate the directory for the next write. Readers ignore it until `commit`."""
        names = (
            path.rpartition("/")[2]
            for path in folders.glob_paths(self.spark, f"{self.path}/*")
        )
        prefixes = (name.partition("-")[0] for name in names)
        next_number = 1 + max(
            (int(prefix) for prefix in prefixes if prefix.isdecimal()), default=0
        )
        return Version.at(self._own.claim(f"{self.path}/{next_number:06d}-{label}"))

    def commit(self, draft: Version) -> Version:
        """Make a fully written draft visible to readers."""
        folders.write_text_file(self.spark, f"{draft.path}/{_COMMIT_MARKER}")
        self._committed.append(draft)
        return draft


@dataclass(frozen=True)
class AppendResult:
    """The result of an append: the inserted rows as stored, and their count."""

    rows: DataFrame
    inserted: int


class AppendTable(VersionedFolder):
    """An append-only table, read as the union of all its versions. Stored rows are immutable."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path)
        self.schema = schema

    def read(self, versions: list[Version] | None = None) -> DataFrame:
        """Read the given versions (default: all). A table not yet written reads as empty."""
        versions = self.versions() if versions is None else versions
        if not versions:
            return create_empty_df(self.spark, self.schema)
        written_paths = [
            version.path for version in versions if version.label != _LINK_LABEL
        ]
        linked_paths = [
            [self._data_path(version)]
            for version in versions
            if version.label == _LINK_LABEL
        ]
        reader = self.spark.read.schema(self.schema)
        return union_by_name(
            reader.parquet(*paths) for paths in (written_paths, *linked_paths) if paths
        )

    def _data_path(self, version: Version) -> str:
        if version.label == _LINK_LABEL:
            return folders.read_text_file(
                self.spark, f"{version.path}/{_LINK_SOURCE_FILE}"
            )
        return version.path

    def link_all(self, source_table: "AppendTable") -> None:
        """Shallow-clone all currently committed versions of another table using `link`."""
        for version in source_table.versions():
            self.link(source_table._data_path(version))

    def link(self, source_path: str) -> Version:
        """Add the rows of an existing Parquet table without copying them (a shallow clone).

        The source is treated as read-only and must not change afterwards.
        """
        draft = self.draft(_LINK_LABEL)
        link_file = f"{draft.path}/{_LINK_SOURCE_FILE}"
        folders.write_text_file(
            self.spark, link_file, folders.qualify_path(self.spark, source_path)
        )
        return self.commit(draft)

    def append(self, df: DataFrame, label: str) -> AppendResult:
        """Append rows, filling missing columns with null. An empty batch leaves no files behind."""
        draft = self.draft(label)
        conform_to_schema(df, self.schema).write.parquet(draft.path)
        written_df = self.read([draft])
        inserted_count = written_df.count()
        if not inserted_count:
            self._own.remove(draft.path)
            return AppendResult(self.read([]), 0)
        self.commit(draft)
        return AppendResult(written_df, inserted_count)


class SnapshotTable(VersionedFolder):
    """A table whose versions are full snapshots. The latest version is the current one."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        super().__init__(spark, path)
        self.schema = schema

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version (default: latest). A table with a schema is empty until first written."""
        version = version or self.latest()
        if version is None:
            if self.schema is None:
                raise FileNotFoundError(f"Nothing has been published at {self.path}")
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(version.path)

    def publish(self, df: DataFrame, label: str) -> Version:
        """Replace the table with a new snapshot. `df` may be derived from the table itself."""
        draft = self.draft(label)
        (conform_to_schema(df, self.schema) if self.schema else df).write.parquet(
            draft.path
        )
        return self.commit(draft)

    def prune_own(self, keep: int) -> None:
        """Delete the versions published by this instance, except for the latest `keep`."""
        while len(self._committed) > max(keep, 1):
            self._own.remove(self._committed.pop(0).path)


class SnapshotGroup(VersionedFolder):
    """A group of tables that are replaced atomically. Each version contains all of them."""

    def publish(
        self, tables: Mapping[str, DataFrame], label: str
    ) -> dict[str, DataFrame]:
        """Write all tables, commit them atomically, and return them as read back from storage."""
        draft = self.draft(label)
        run_concurrently(
            self.spark,
            (
                partial(df.write.parquet, f"{draft.path}/{name}")
                for name, df in tables.items()
            ),
        )
        self.commit(draft)
        return {
            name: self.spark.read.schema(df.schema).parquet(f"{draft.path}/{name}")
            for name, df in tables.items()
        }

    def read(self, name: str, version: Version | None = None) -> DataFrame:
        """Read one table. For a consistent read across tables, pass the same version for each."""
        version = version or self.latest()
        if version is None:
            raise FileNotFoundError(f"Nothing has been published at {self.path}")
        return self.spark.read.parquet(f"{version.path}/{name}")
