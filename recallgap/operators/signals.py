"""Signal detection on recent complaints: disproportionality analysis and investigation priority."""

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from datetime import date
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recallgap import rules
from recallgap.frames.joins import with_join_hint
from recallgap.frames.scratch import materialize
from recallgap.functions.complaints import is_severe, extract_system
from recallgap.functions.dates import parse_date
from recallgap.functions.numbers import exact_product
from recallgap.operators.risk import score
from recallgap.operators.totals import aggregate_combined_totals
from recallgap.rules import VehicleScope
from recallgap.schemas import VEHICLE_KEY

_MEASURES = ["recent_complaints", "recent_severe"]


def _filed_between(start_date: date, end_date: date) -> Column:
    return parse_date("ldate").between(F.lit(start_date), F.lit(end_date))


def emerging_defects(
    complaints: DataFrame,
    start_date: date,
    end_date: date,
    scope: VehicleScope = rules.TRACKED_VEHICLE_SCOPE,
    min_complaints: int = 3,
    min_ratio: int = 2,
    min_chi_square: int = 4,
) -> DataFrame:
    """Compare each system's share of a vehicle's complaints with its share for all other vehicles.

    Uses the proportional reporting ratio (PRR) from pharmacovigilance with the standard thresholds
    (Evans, Waller and Davis, 2001). Thresholds are checked with exact integer arithmetic up to 38
    digits of precision; on overflow, the chi-square test falls back to floating point.
    """
    counts = materialize(
        complaints.where(scope.covers() & _filed_between(start_date, end_date))
        .groupBy(*VEHICLE_KEY, extract_system("compdesc").alias("system_name"))
        .agg(F.count("*").alias("system_complaints"))
    ).dropna(subset="system_name")
    complaint_sum = F.sum("system_complaints")
    system_totals = with_join_hint(
        counts.groupBy("system_name").agg(complaint_sum.alias("in_system"))
    )
    contingency_df = counts.join(system_totals, "system_name").withColumns(
        {
            "vehicle_complaints": complaint_sum.over(Window.partitionBy(*VEHICLE_KEY)),
            "overall": counts.agg(complaint_sum).scalar(),
        }
    )
    system_count = F.col("system_complaints")
    vehicle_total = F.col("vehicle_complaints")
    system_total = F.col("in_system")
    grand_total = F.col("overall")
    fleet_system_count = system_total - system_count
    fleet_total = grand_total - vehicle_total

    observed = exact_product(system_count, fleet_total)
    expected = exact_product(fleet_system_count, vehicle_total)
    diff = observed - expected
    marginals = (vehicle_total, fleet_total, system_total, grand_total - system_total)
    denominator = (
        marginals[0].cast("double") * marginals[1] * marginals[2] * marginals[3]
    )
    chi_square = F.try_divide(
        grand_total * diff.cast("double") * diff.cast("double"), denominator
    )
    scaled_threshold = exact_product(F.lit(min_chi_square), *marginals)
    is_significant = exact_product(grand_total, diff, diff) >= scaled_threshold
    is_emerging = (
        (system_count >= min_complaints)
        & (observed >= min_ratio * expected)
        & (denominator > 0)
        & F.coalesce(is_significant, chi_square >= min_chi_square)
    )
    return contingency_df.select(
        *VEHICLE_KEY,
        "system_name",
        system_count,
        vehicle_total,
        fleet_system_count.alias("fleet_system_complaints"),
        fleet_total.alias("fleet_complaints"),
        F.try_divide(
            system_count / vehicle_total, F.try_divide(fleet_system_count, fleet_total)
        ).alias("reporting_ratio"),
        chi_square.alias("chi_square"),
        is_emerging.alias("is_emerging"),
    )


def _compute_pareto_ranks(points: DataFrame) -> DataFrame:
    """Assign a Pareto rank (`priority`) to each distinct pair of measures in one sorted pass.

    Each Pareto front depends on the previous ones, so a single task streams the pairs in descending
    order of complaints and tracks only each front's maximum severe share. N complaints produce at
    most about N^(2/3) distinct pairs.
    """

    def assign_ranks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        negated_max_shares: list[Fraction] = []
        for batch in batches:
            ranks = []
            for complaint_count, severe_count in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                negated_share = Fraction(-severe_count, complaint_count or 1)
                ranks.append(1 + bisect_right(negated_max_shares, negated_share))
                negated_max_shares[ranks[-1] - 1 : ranks[-1]] = [negated_share]
            yield batch.append_column("priority", pa.array(ranks, pa.int32()))

    sorted_points = (
        points.distinct().repartition(1).sortWithinPartitions(*map(F.desc, _MEASURES))
    )
    return sorted_points.mapInArrow(
        assign_ranks, "recent_complaints long, recent_severe long, priority int"
    )


def investigation_priorities(
    complaints: DataFrame,
    recalls: DataFrame,
    start_date: date,
    end_date: date,
    scope: VehicleScope = rules.SCORED_VEHICLE_SCOPE,
) -> DataFrame:
    """Rank scored vehicles into Pareto fronts by recent complaint count and severe share.

    One vehicle dominates another if it is at least as high on both measures and higher on one.
    `priority` is 1 for non-dominated vehicles, and otherwise 1 plus the largest `priority` of any
    dominating vehicle. This avoids weighting one measure against the other.
    """
    is_recent = _filed_between(start_date, end_date)
    indicators = complaints.where(scope.covers()).select(
        *VEHICLE_KEY,
        F.lit(1).alias("total_complaints"),
        is_recent.cast("long").alias("recent_complaints"),
        (is_recent & is_severe()).cast("long").alias("recent_severe"),
    )
    measures = ["total_complaints", *_MEASURES]
    totals = aggregate_combined_totals(
        indicators, recalls.where(scope.covers()), VEHICLE_KEY, measures
    )
    scores = materialize(score(totals))
    pareto_ranks = with_join_hint(
        materialize(_compute_pareto_ranks(scores.select(*_MEASURES)))
    )
    severe_share = F.zeroifnull(F.try_divide("recent_severe", "recent_complaints"))
    return scores.join(pareto_ranks, _MEASURES).select(
        *VEHICLE_KEY,
        "risk_category",
        *_MEASURES,
        severe_share.alias("severe_share"),
        "priority",
    )
