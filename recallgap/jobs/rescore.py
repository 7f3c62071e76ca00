"""Incrementally maintained risk scores over all data in a store."""

from pyspark.sql import DataFrame

from recallgap import rules
from recallgap.frames.columns import union_by_name
from recallgap.frames.joins import with_join_hint
from recallgap.jobs.rollup import update_totals
from recallgap.operators.risk import vehicle_risk_scores
from recallgap.schemas import VEHICLE_KEY
from recallgap.sources.live import LiveTable
from recallgap.sources.store import Store

STORE_SCORES = "store_risk_scores"
# The label suffix holds the high-water marks: the last scored complaint and recall load numbers.
_LABEL_PREFIX = "through-"
_TOTALS_UPDATE_MIN_LOADS = 8


def update_scores(store: Store, scores: LiveTable) -> DataFrame:
    """Rescore the vehicles affected by loads not yet applied to `scores`, and return all scores.

    Pending work is derived from the store alone, so a failure between loading and scoring loses
    no updates, and loads written by other jobs are also picked up.
    """
    tables = (store.complaints, store.recalls)
    latest_version = scores.latest()
    loads_by_table = [table.versions() for table in tables]
    label = _LABEL_PREFIX + "-".join(
        str(loads[-1].number if loads else 0) for loads in loads_by_table
    )
    if latest_version and latest_version.label == label:
        return scores.read()
    inputs = [
        update_totals(store, _TOTALS_UPDATE_MIN_LOADS),
        store.recalls.read(loads_by_table[1]),
    ]
    if latest_version:
        watermarks = map(
            int, latest_version.label.removeprefix(_LABEL_PREFIX).split("-")
        )
        new_row_keys = union_by_name(
            table.read([load for load in loads if load.number > watermark]).select(
                *VEHICLE_KEY
            )
            for table, loads, watermark in zip(tables, loads_by_table, watermarks)
        )
        affected_vehicles = with_join_hint(
            new_row_keys.where(rules.SCORED_VEHICLE_SCOPE.covers()).distinct()
        )
        inputs = [
            df.join(affected_vehicles, list(VEHICLE_KEY), "left_semi") for df in inputs
        ]
    scores.apply(vehicle_risk_scores(*inputs), VEHICLE_KEY, label)
    return scores.read()
