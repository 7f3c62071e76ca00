"""Incremental complaint totals per vehicle and component, stored to avoid rescanning history.

Stored complaints are immutable and the measures are additive, so combining the stored totals with
rows from later loads gives exactly the same result as aggregating all complaints.
"""

from pyspark.sql import DataFrame

from recallgap.operators.totals import HARM_MEASURES, complaint_totals, project_measures
from recallgap.schemas import VEHICLE_KEY
from recallgap.sources.store import Store
from recallgap.sources.versions import Version

_GRAIN = (*VEHICLE_KEY, "compdesc")
# The label suffix holds the high-water mark: the number of the last load included in the totals.
_LABEL_PREFIX = "through-"


def _read_aggregates_and_new_loads(store: Store) -> tuple[DataFrame, list[Version]]:
    totals_version = store.complaint_totals.latest()
    watermark = (
        int(totals_version.label.removeprefix(_LABEL_PREFIX)) if totals_version else 0
    )
    new_loads = [
        load for load in store.complaints.versions() if load.number > watermark
    ]
    new_rows = project_measures(store.complaints.read(new_loads), _GRAIN, HARM_MEASURES)
    if totals_version is None:
        return new_rows, new_loads
    return store.complaint_totals.read(totals_version).unionByName(new_rows), new_loads


def read_complaint_aggregates(store: Store) -> DataFrame:
    """Return partial aggregates that can replace raw complaints in any operator built on `totals`."""
    return _read_aggregates_and_new_loads(store)[0]


def update_totals(store: Store, min_loads: int = 1) -> DataFrame:
    """Update the stored totals if at least `min_loads` loads are pending; return the aggregates."""
    aggregates, new_loads = _read_aggregates_and_new_loads(store)
    if len(new_loads) < min_loads:
        return aggregates
    label = f"{_LABEL_PREFIX}{new_loads[-1].number}"
    store.complaint_totals.publish(
        complaint_totals(aggregates, _GRAIN, HARM_MEASURES), label
    )
    return store.complaint_totals.read()
