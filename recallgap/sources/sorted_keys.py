"""A sorted index of an append table's keys that limits the data scanned for small batch lookups.

Every few loads, the new keys are sorted into a *segment* and compacted with the latest segments,
unless those are much larger. This keeps the segment count logarithmic and bounds write
amplification, while Parquet page statistics narrow a lookup to one page per segment.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from recallgap.sources.versions import AppendTable, Version

LOADS_PER_SEGMENT = 8
_GROWTH_FACTOR = 2


def _get_segment_load_range(segment: Version) -> range:
    first_load, last_load = map(int, segment.label.split("-")[1:])
    return range(first_load, last_load + 1)


class SortedKeyIndex(AppendTable):
    """Sorted key segments for one table. Only an optimization: unindexed loads are read directly."""

    def __init__(self, table: AppendTable, key: str):
        super().__init__(
            table.spark, f"{table.path}_keys", StructType([table.schema[key]])
        )
        self._table, self._key = table, key

    def _segments_and_later_loads(self) -> tuple[list[Version], list[Version]]:
        segments: list[Version] = []
        for newer in self.versions():
            segments = [
                older
                for older in segments
                if _get_segment_load_range(older).start
                not in _get_segment_load_range(newer)
            ]
            segments.append(newer)
        first_unindexed = _get_segment_load_range(segments[-1]).stop if segments else 0
        return segments, [
            load for load in self._table.versions() if load.number >= first_unindexed
        ]

    def _keys_of(self, segments: list[Version], loads: list[Version]) -> DataFrame:
        return self.read(segments).unionByName(
            self._table.read(loads).select(self._key)
        )

    def all(self) -> DataFrame:
        """Return the key of every stored row."""
        return self._keys_of(*self._segments_and_later_loads())

    def catch_up(self, min_loads: int = LOADS_PER_SEGMENT) -> None:
        """Write a new segment if at least `min_loads` loads are not yet indexed."""
        segments, loads = self._segments_and_later_loads()
        if len(loads) < min_loads:
            return
        to_merge = []
        total_rows = self._table.read(loads).count()
        first_load = loads[0].number
        while (
            segments
            and (segment_rows := self.read(segments[-1:]).count())
            <= _GROWTH_FACTOR * total_rows
        ):
            to_merge.append(segments.pop())
            total_rows = total_rows + segment_rows
            first_load = _get_segment_load_range(to_merge[-1]).start
        keys = self._keys_of(to_merge, loads).orderBy(self._key)
        self.append(keys, f"loads-{first_load}-{loads[-1].number}")
