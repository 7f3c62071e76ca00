"""Dashboard metrics and rankings derived from the summary tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recallgap.frames.columns import union_by_name
from recallgap.frames.ranking import descending_order, add_global_position, top
from recallgap.frames.scratch import materialize
from recallgap.operators.offenders import rank_offenders
from recallgap.operators.risk import has_no_recall, is_high_risk, rounded_ratio
from recallgap.schemas import DISPLAY_VEHICLE_KEY, VEHICLE_KEY

_DISPLAY_NAMES = {
    **dict(zip(VEHICLE_KEY, DISPLAY_VEHICLE_KEY)),
    "compdesc": "component",
}
DEFAULT_MAKE_COUNT = 5


def rename_for_display(df: DataFrame) -> DataFrame:
    """Rename source columns to their display names: `make`, `model`, `year` and `component`."""
    return df.withColumnsRenamed(_DISPLAY_NAMES)


def overview_metrics(
    complaints: DataFrame, recalls: DataFrame, scores: DataFrame
) -> DataFrame:
    """Return one row of KPIs: table row counts and counts of scored and high-risk vehicles."""
    metrics = union_by_name(
        [
            recalls.agg(F.count("*").alias("total_recalls")),
            complaints.agg(F.count("*").alias("total_complaints")),
            scores.agg(
                F.count("*").alias("vehicles_tracked"),
                F.count_if(is_high_risk()).alias("high_risk_vehicles"),
                F.count_if(is_high_risk() & has_no_recall()).alias(
                    "zero_recall_high_risk"
                ),
            ),
        ]
    )
    return metrics.agg(*(F.sum(name).alias(name) for name in metrics.columns))


def ratio_ranking(scores: DataFrame) -> DataFrame:
    """Rank all scored vehicles with recalls by their rounded complaint-to-recall ratio."""
    recalled = scores.where(~has_no_recall()).select(
        *VEHICLE_KEY,
        "total_complaints",
        "total_recalls",
        rounded_ratio().cast("double").alias("risk_ratio"),
        "risk_category",
    )
    return rename_for_display(
        add_global_position(recalled, descending_order("risk_ratio", *VEHICLE_KEY))
    )


def zero_recall_watchlist(scores: DataFrame) -> DataFrame:
    """Rank all high-risk vehicles with no recalls by complaint count."""
    watchlist = scores.where(has_no_recall() & is_high_risk()).select(
        *VEHICLE_KEY, "total_complaints", "risk_category"
    )
    return rename_for_display(
        add_global_position(
            watchlist, descending_order("total_complaints", *VEHICLE_KEY)
        )
    )


def list_makes(scores: DataFrame) -> DataFrame:
    """Return the distinct makes of scored vehicles, numbered in ascending order."""
    return add_global_position(scores.select("maketxt").distinct(), [F.asc("maketxt")])


def vehicles_by_make(
    scores: DataFrame,
    makes: Sequence[str] | None = None,
    models: Sequence[str] | None = None,
    years: Sequence[str] | None = None,
) -> DataFrame:
    """Filter scored vehicles by make, model and year, and rank them by complaint count.

    If `makes` is None, the first five makes in sort order are used. An empty filter matches no rows.
    """
    filtered = scores.select(
        *VEHICLE_KEY, "total_complaints", "total_recalls", "risk_category"
    )
    if makes is None:
        filtered = materialize(filtered)
        default_makes = (
            filtered.select("maketxt")
            .distinct()
            .orderBy("maketxt")
            .limit(DEFAULT_MAKE_COUNT)
        )
        filtered = filtered.join(F.broadcast(default_makes), "maketxt", "left_semi")
    for column, values in zip(VEHICLE_KEY, (makes, models, years)):
        if values is not None:
            filtered = filtered.where(F.col(column).isin(*values))
    return rename_for_display(
        add_global_position(
            filtered, descending_order("total_complaints", *VEHICLE_KEY)
        )
    )


def rank_most_recalled(top_recalled: DataFrame, n: int = 20) -> DataFrame:
    """Return the top `n` vehicles by recall campaign count."""
    return rename_for_display(
        top(top_recalled, n, descending_order("recall_count", *VEHICLE_KEY))
    )


def list_repeat_offenders(offenders: DataFrame) -> DataFrame:
    """Rank models with persistent complaint problems, worst first."""
    return rename_for_display(rank_offenders(offenders))


def rank_components_by_cost(
    component_costs: DataFrame, n: int = 50, chart_limit: int = 15
) -> DataFrame:
    """Return the top `n` components by cost; `in_chart` flags the first `chart_limit` of them."""
    ranked = top(component_costs, n, descending_order("estimated_cost", "compdesc"))
    return rename_for_display(
        ranked.withColumn("in_chart", F.col("position") <= chart_limit)
    )


def compute_component_pareto(components: DataFrame, n: int = 20) -> DataFrame:
    """Return the top `n` components with the cumulative percentage of their combined complaints."""
    ranked = top(
        components.drop("total_deaths"),
        n,
        descending_order("total_complaints", "compdesc"),
    )
    running_window = Window.orderBy("position")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    complaint_sum = F.sum("total_complaints")
    return rename_for_display(
        ranked.withColumn(
            "cumulative_pct",
            100 * complaint_sum.over(running_window) / complaint_sum.over(full_window),
        )
    )


def trend_series(
    trends: DataFrame,
    measures: Sequence[str] = ("total_complaints", "crashes", "fires"),
) -> DataFrame:
    """Unpivot yearly trends to long format, with one `value` per `year` and `variable`."""
    return trends.unpivot("year", list(measures), "variable", "value")
