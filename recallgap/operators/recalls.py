"""Recall metrics based on the complaints filed before and after each stored recall."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recallgap import rules
from recallgap.frames.columns import optimizer_barrier, or_zero
from recallgap.frames.ranking import descending_order
from recallgap.frames.scratch import materialize
from recallgap.functions.complaints import extract_system
from recallgap.functions.dates import parse_date
from recallgap.functions.numbers import exact_product
from recallgap.operators.totals import aggregate_combined_totals
from recallgap.rules import COMPLAINT_THRESHOLD, VehicleScope
from recallgap.schemas import VEHICLE_KEY

_VEHICLE_SYSTEM = (*VEHICLE_KEY, "system_name")

# Maximum rows broadcast by `_prefilter_complaints`. At three numbers per row, this is under 32 MB.
_KEY_GROUPS = 2**18


def top_recalled_vehicles(
    recalls: DataFrame, scope: VehicleScope = rules.RECENT_SCOPE, n: int = 100
) -> DataFrame:
    """Return the top `n` vehicles by campaign count (at least two), with total units affected."""
    return (
        recalls.where(scope.covers())
        .groupBy(*VEHICLE_KEY)
        .agg(
            F.count("*").alias("recall_count"),
            F.sum("potaff").alias("total_units_affected"),
        )
        .where(F.col("recall_count") > 1)
        .orderBy(*descending_order("recall_count", *VEHICLE_KEY))
        .limit(n)
    )


def unrecalled_defects(
    complaints: DataFrame,
    recalls: DataFrame,
    scope: VehicleScope = rules.TRACKED_VEHICLE_SCOPE,
    threshold: int = COMPLAINT_THRESHOLD,
) -> DataFrame:
    """Return vehicle systems with more than `threshold` complaints and no matching recall.

    `other_recalls` counts the vehicle's campaigns, none of which cover that system.
    """
    totals = aggregate_combined_totals(
        complaints.where(scope.covers()).withColumn(
            "system_name", extract_system("compdesc")
        ),
        recalls.where(scope.covers()).withColumn(
            "system_name", extract_system("compname")
        ),
        _VEHICLE_SYSTEM,
        ("total_complaints", "severe_complaints"),
    )
    vehicle_recall_count = F.sum("total_recalls").over(Window.partitionBy(*VEHICLE_KEY))
    return (
        totals.withColumn("other_recalls", vehicle_recall_count)
        .where(F.col("system_name").isNotNull())
        .where((F.col("total_complaints") > threshold) & (F.col("total_recalls") == 0))
        .drop("total_recalls")
    )


def _with_parsed_date(rows: DataFrame, column: str) -> DataFrame:
    return rows.withColumn("day", optimizer_barrier(parse_date(column))).dropna(
        subset=["day"]
    )


def _with_system(rows: DataFrame, column: str) -> DataFrame:
    with_system_name = rows.withColumn(
        "system_name", optimizer_barrier(extract_system(column))
    )
    return with_system_name.dropna(subset=["system_name"])


def _prefilter_complaints(
    complaints: DataFrame,
    recalls: DataFrame,
    keys: Sequence[str],
    date_condition: Column,
) -> DataFrame:
    """Before a shuffle, drop complaints that cannot count toward any recall with the same key.

    `date_condition` compares a complaint with the `first_recall` and `last_recall` dates. These are
    aggregated over a fixed number of hash buckets, so the broadcast stays small regardless of the
    number of recalls. Hash collisions only let extra complaints through the filter.
    """
    key_bucket = F.pmod(F.xxhash64(*keys), F.lit(_KEY_GROUPS))
    date_ranges = recalls.groupBy(key_bucket.alias("key_group")).agg(
        F.min("day").alias("first_recall"), F.max("day").alias("last_recall")
    )
    same_bucket = key_bucket == F.col("key_group")
    return complaints.join(
        F.broadcast(date_ranges), same_bucket & date_condition, "left_semi"
    )


def _with_window_metrics(
    complaints: DataFrame,
    recalls: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    metrics: dict[str, Column],
) -> DataFrame:
    """Add window `metrics` to each recall, computed over the daily complaint totals for its key.

    Joining complaints to recalls directly would fan out rows for high-volume vehicles. Instead,
    both are aggregated to one row per key and day, which bounds each window partition by the number
    of days. A recall with a null key column matches nothing and gets null metrics.
    """
    join_keys = [*keys, "day"]
    daily_totals = aggregate_combined_totals(
        complaints.dropna(subset=keys), recalls.dropna(subset=keys), join_keys, measures
    ).withColumn("day_number", F.unix_date("day"))
    recall_day_metrics = daily_totals.withColumns(metrics).where(
        F.col("total_recalls") > 0
    )
    return recalls.join(
        recall_day_metrics.select(*join_keys, *metrics), join_keys, "left"
    )


def recall_response_time(complaints: DataFrame, recalls: DataFrame) -> DataFrame:
    """Return complaints to date and days since the first complaint for each dated system recall."""
    cumulative_window = Window.partitionBy(*_VEHICLE_SYSTEM).orderBy("day")
    complaint_date = F.when(F.col("total_complaints") > 0, F.col("day"))
    metrics = {
        "prior_complaints": F.sum("total_complaints").over(cumulative_window),
        "prior_injuries": F.sum("injuries").over(cumulative_window),
        "first_complaint_date": F.min(complaint_date).over(cumulative_window),
    }
    complaints = _with_parsed_date(_with_system(complaints, "compdesc"), "ldate")
    recalls = _with_parsed_date(_with_system(recalls, "compname"), "rcdate")
    return _with_window_metrics(
        _prefilter_complaints(
            complaints, recalls, _VEHICLE_SYSTEM, F.col("day") <= F.col("last_recall")
        ),
        recalls,
        _VEHICLE_SYSTEM,
        ("total_complaints", "injuries"),
        metrics,
    ).select(
        "campno",
        "system_name",
        F.col("day").alias("recall_date"),
        or_zero("prior_complaints"),
        or_zero("prior_injuries"),
        "first_complaint_date",
        F.datediff("day", "first_complaint_date").alias("days_to_recall"),
    )


def _with_before_after_counts(
    complaints: DataFrame, recalls: DataFrame, keys: Sequence[str], days: int, name: str
) -> DataFrame:
    """Add complaint counts for each recall's key over the `days` before and after the recall.

    The recall date itself counts toward the after period.
    """
    date_window = Window.partitionBy(*keys).orderBy("day_number")

    def sum_up_to(offset: int) -> Column:
        frame = date_window.rangeBetween(Window.unboundedPreceding, offset)
        return F.zeroifnull(F.sum("total_complaints").over(frame))

    metrics = {
        f"{name}_before": sum_up_to(-1) - sum_up_to(-1 - days),
        f"{name}_after": sum_up_to(days - 1) - sum_up_to(-1),
    }
    recall_metrics = _with_window_metrics(
        complaints, recalls, keys, ("total_complaints",), metrics
    )
    return recall_metrics.fillna(0, list(metrics))


def complaints_around_recalls(
    complaints: DataFrame, recalls: DataFrame, days: int = 180
) -> DataFrame:
    """Count the vehicle's complaints in the `days` before and after each dated recall.

    The recall date itself counts toward the after period.
    """
    dated_dfs = _with_parsed_date(complaints, "ldate"), _with_parsed_date(
        recalls, "rcdate"
    )
    return _with_before_after_counts(
        *dated_dfs, VEHICLE_KEY, days, "complaints"
    ).select(
        "campno",
        F.col("day").alias("recall_date"),
        "complaints_before",
        "complaints_after",
        F.try_divide("complaints_after", "complaints_before").alias("after_ratio"),
    )


def recall_effectiveness(
    complaints: DataFrame, recalls: DataFrame, days: int = 180
) -> DataFrame:
    """For each dated system recall, check whether complaints `fell` relative to other systems.

    Publicity and age affect all of a vehicle's complaints, so its other systems serve as a control.
    A `relative_ratio` of 0.5 means half as many post-recall complaints as the control predicts.
    """
    complaints = _with_parsed_date(_with_system(complaints, "compdesc"), "ldate")
    recall_metrics = _with_parsed_date(_with_system(recalls, "compname"), "rcdate")
    recall_metrics = campaigns = materialize(
        recall_metrics.select("campno", *_VEHICLE_SYSTEM, "day")
    )
    days_outside_range = F.greatest(
        F.datediff("first_recall", "day"), F.datediff("day", "last_recall")
    )
    for keys, prefix in [(_VEHICLE_SYSTEM, "system"), (VEHICLE_KEY, "vehicle")]:
        candidates = _prefilter_complaints(
            complaints, campaigns, keys, days_outside_range <= abs(days)
        )
        recall_metrics = _with_before_after_counts(
            candidates, recall_metrics, keys, days, prefix
        )
    before = F.col("system_before")
    after = F.col("system_after")
    control_before = F.col("vehicle_before") - before
    control_after = F.col("vehicle_after") - after
    observed = exact_product(after, control_before)
    expected = exact_product(before, control_after)
    is_comparable = F.least(before, control_before, control_after) > 0
    return recall_metrics.select(
        "campno",
        "system_name",
        F.col("day").alias("recall_date"),
        before,
        after,
        control_before.alias("other_before"),
        control_after.alias("other_after"),
        F.when(is_comparable, observed.cast("double") / expected).alias(
            "relative_ratio"
        ),
        F.when(is_comparable, observed < expected).alias("fell"),
    )


def repeat_recalls(complaints: DataFrame, recalls: DataFrame) -> DataFrame:
    """Return dated recalls of a vehicle system that was already recalled on an earlier date.

    The system's complaints are counted from the previous recall date (inclusive) to the current one
    (exclusive). A high count suggests that the earlier remedy failed. Campaigns on the same date
    are not repeats of each other.
    """
    date_window = Window.partitionBy(*_VEHICLE_SYSTEM).orderBy("day_number")
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)

    def get_value_at_previous_recall(value: Column) -> Column:
        return F.last(F.when(F.col("total_recalls") > 0, value), True).over(
            preceding_window
        )

    def sum_since_previous_recall(measure: str) -> Column:
        running_total = F.zeroifnull(F.sum(measure).over(preceding_window))
        return running_total - get_value_at_previous_recall(running_total)

    metrics = {
        "previous_recall_date": get_value_at_previous_recall(F.col("day")),
        "complaints_between": sum_since_previous_recall("total_complaints"),
        "severe_between": sum_since_previous_recall("severe_complaints"),
    }
    recall_metrics = _with_window_metrics(
        _with_parsed_date(_with_system(complaints, "compdesc"), "ldate"),
        _with_parsed_date(_with_system(recalls, "compname"), "rcdate"),
        _VEHICLE_SYSTEM,
        ("total_complaints", "severe_complaints"),
        metrics,
    )
    return recall_metrics.dropna(subset="previous_recall_date").select(
        "campno",
        *_VEHICLE_SYSTEM,
        F.col("day").alias("recall_date"),
        *metrics,
        F.datediff("day", "previous_recall_date").alias("days_between"),
    )


def get_recall_history(vehicles: DataFrame, recalls: DataFrame) -> DataFrame:
    """Return the given vehicles' campaigns and affected units for each year with a dated recall."""
    yearly_totals = (
        _with_parsed_date(
            recalls.join(vehicles, list(VEHICLE_KEY), "left_semi"), "rcdate"
        )
        .groupBy(*VEHICLE_KEY, F.year("day").alias("recall_year"))
        .agg(F.count("*").alias("campaigns"), F.sum("potaff").alias("units_affected"))
    )
    cumulative_window = Window.partitionBy(*VEHICLE_KEY).orderBy("recall_year")
    return yearly_totals.withColumn(
        "campaigns_so_far", F.sum("campaigns").over(cumulative_window)
    )


def make_responsiveness(
    complaints: DataFrame, recalls: DataFrame, threshold: int = COMPLAINT_THRESHOLD
) -> DataFrame:
    """Return the number of recalled defects and the mean time to recall for each make.

    A defect is a vehicle system with more than `threshold` complaints. `mean_days_to_recall`
    averages the days from its first dated complaint to its first dated recall, using 0 if the
    recall came first.
    """

    def aggregate_by_system(
        df: DataFrame,
        component_col: str,
        date_col: str,
        count_alias: str,
        min_date_alias: str,
    ) -> DataFrame:
        return (
            df.where(rules.TRACKED_VEHICLE_SCOPE.covers())
            .groupBy(*VEHICLE_KEY, extract_system(component_col).alias("system_name"))
            .agg(
                F.count("*").alias(count_alias),
                F.min(parse_date(date_col)).alias(min_date_alias),
            )
        )

    defects = (
        aggregate_by_system(
            complaints, "compdesc", "ldate", "complaints", "first_complaint"
        )
        .where(F.col("system_name").isNotNull() & (F.col("complaints") > threshold))
        .join(
            aggregate_by_system(
                recalls, "compname", "rcdate", "recalls", "first_recall"
            ),
            list(_VEHICLE_SYSTEM),
            "left",
        )
    )
    days_to_recall = F.datediff("first_recall", "first_complaint")
    unrecalled_complaints = F.when(
        F.col("recalls").isNull(), F.col("complaints")
    ).otherwise(0)
    return defects.groupBy("maketxt").agg(
        F.count("*").alias("defects"),
        F.count("recalls").alias("recalled_defects"),
        (F.count("recalls") / F.count("*")).alias("recalled_share"),
        F.sum(unrecalled_complaints).alias("unanswered_complaints"),
        F.avg(F.when(days_to_recall < 0, 0).otherwise(days_to_recall)).alias(
            "mean_days_to_recall"
        ),
    )
