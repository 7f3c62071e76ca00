"""Streaming aggregations that update summary tables as complaints and recalls arrive.

Running totals are kept in checkpointed state, one entry per vehicle or component, and each batch
writes the updated totals for the keys it affected. A replayed batch therefore rewrites the same
rows without double counting. There is no watermark, so late data is never dropped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from recallgap.operators.components import (
    aggregate_cost_factors,
    top_components_by_cost,
)
from recallgap.operators.risk import vehicle_risk_scores
from recallgap.operators.trends import complaint_trends
from recallgap.schemas import VEHICLE_KEY
from recallgap.sources.store import Store
from recallgap.streaming.landing import RETAINED_VERSIONS, start


def _start_summary_stream(
    totals: DataFrame,
    key_columns: Sequence[str],
    store: Store,
    name: str,
    every: str | None,
) -> StreamingQuery:
    table = store.live_table(name)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.apply(batch_df, key_columns, f"stream-{batch_id}")
        table.prune_own(RETAINED_VERSIONS)

    return start(totals, store, name, upsert_batch, "update", every)


def stream_risk_scores(
    complaints: DataFrame, recalls: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain the `vehicle_risk_scores` live table from two streams, in any arrival order."""
    scores = vehicle_risk_scores(complaints, recalls)
    return _start_summary_stream(
        scores, VEHICLE_KEY, store, "vehicle_risk_scores", every
    )


def stream_complaint_trends(
    complaints: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain the `complaint_trends` live table."""
    key_columns = (*VEHICLE_KEY, "complaint_year", "complaint_quarter")
    return _start_summary_stream(
        complaint_trends(complaints), key_columns, store, "complaint_trends", every
    )


def stream_component_costs(
    complaints: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Keep the live table `component_cost_impact` current.

    There are only some hundred components, and any may enter or leave the top. So all are totalled,
    and each batch ranks them anew.
    """
    name = "component_cost_impact"
    table = store.live_table(name)

    def publish_ranking(totals: DataFrame, batch_id: int) -> None:
        table.publish(top_components_by_cost(totals), f"stream-{batch_id}")
        table.prune_own(RETAINED_VERSIONS)

    return start(
        aggregate_cost_factors(complaints),
        store,
        name,
        publish_ranking,
        "complete",
        every,
    )
