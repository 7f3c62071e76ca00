"""Point-in-time risk scores and alerts, and comparisons between snapshots."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recallgap import rules
from recallgap.frames.columns import optimizer_barrier, or_zero, alias_columns
from recallgap.functions.dates import parse_date
from recallgap.functions.numbers import exact_product
from recallgap.operators.alerts import (
    AlertRule,
    compute_alert_fingerprint,
    build_alert_payload,
)
from recallgap.operators.risk import score
from recallgap.operators.totals import aggregate_combined_totals
from recallgap.rules import COMPLAINT_THRESHOLD, VehicleScope, TierScheme
from recallgap.schemas import DISPLAY_VEHICLE_KEY, VEHICLE_KEY

_COUNT_COLUMNS = ("total_complaints", "total_recalls")
_PREVIOUS_COUNT_COLUMNS = ("previous_complaints", "previous_recalls")


@dataclass(frozen=True)
class Calendar:
    """A sequence of `steps` snapshot dates, with conversions to and from zero-based step indexes.

    `step_of` returns the first step whose date is on or after the given date.
    """

    steps: int
    step_of: Callable[[Column], Column]
    date_of: Callable[[Column], Column]

    def dates(self, spark: SparkSession, col_name: str) -> DataFrame:
        """Return a date spine with one row per snapshot date."""
        steps = spark.range(self.steps, numPartitions=1)
        return steps.select(self.date_of(F.col("id").cast("int")).alias(col_name))


def weekly_calendar(start_date: date, end_date: date) -> Calendar:
    """Build a calendar of every seventh day from `start_date` through `end_date`."""
    return Calendar(
        steps=(end_date - start_date).days // 7 + 1,
        step_of=lambda day: F.ceil(F.datediff(day, F.lit(start_date)) / 7).cast("int"),
        date_of=lambda step: F.date_add(F.lit(start_date), 7 * step),
    )


def quarter_end_calendar(start_date: date, end_date: date) -> Calendar:
    """Build a calendar of quarter ends, from the quarter of `start_date` to that of `end_date`."""
    start_quarter, end_quarter = (
        4 * day.year + (day.month - 1) // 3 for day in (start_date, end_date)
    )
    quarter_end_month = date(start_date.year, 3 * (start_quarter % 4 + 1), 1)
    return Calendar(
        steps=end_quarter - start_quarter + 1,
        step_of=lambda day: 4 * F.year(day) + F.quarter(day) - 1 - start_quarter,
        date_of=lambda step: F.last_day(
            F.add_months(F.lit(quarter_end_month), 3 * step)
        ),
    )


def _aggregate_by_step(
    complaints: DataFrame,
    recalls: DataFrame,
    calendar: Calendar,
    scope: VehicleScope,
    measures: Sequence[str] = ("total_complaints",),
) -> DataFrame:
    """Aggregate dated rows by vehicle and the first calendar `step` on or after their date."""

    def assign_step(df: DataFrame, date_col: str) -> DataFrame:
        dated = df.where(scope.covers()).withColumn(
            "day", optimizer_barrier(parse_date(date_col))
        )
        step = calendar.step_of(F.col("day"))
        return dated.where(step < calendar.steps).withColumn(
            "step", F.greatest(step, F.lit(0))
        )

    return aggregate_combined_totals(
        assign_step(complaints, "ldate"),
        assign_step(recalls, "rcdate"),
        [*VEHICLE_KEY, "step"],
        measures,
    )


def build_summary_history(
    complaints: DataFrame,
    recalls: DataFrame,
    calendar: Calendar,
    scope: VehicleScope = rules.SCORED_VEHICLE_SCOPE,
) -> DataFrame:
    """Compute cumulative complaint and recall counts per vehicle and `as_of` date.

    Undated rows are excluded. Every other row is counted once, in the first snapshot that includes
    it. Running totals are then forward-filled until the vehicle's next change. Downstream filters
    on the totals are pushed down ahead of the explode.
    """
    deltas = _aggregate_by_step(complaints, recalls, calendar, scope)
    step_window = Window.partitionBy(*VEHICLE_KEY).orderBy("step")
    intervals = deltas.select(
        *VEHICLE_KEY,
        *(F.sum(name).over(step_window).alias(name) for name in _COUNT_COLUMNS),
        "step",
        (F.lead("step", 1, calendar.steps).over(step_window) - 1).alias("last_step"),
    )
    return intervals.withColumn(
        "step", F.explode(F.sequence("step", "last_step"))
    ).select(
        calendar.date_of(F.col("step")).alias("as_of"), *VEHICLE_KEY, *_COUNT_COLUMNS
    )


def risk_score_history(
    complaints: DataFrame,
    recalls: DataFrame,
    calendar: Calendar,
    scheme: TierScheme = rules.refresh_tier,
) -> DataFrame:
    """Compute risk scores for each `as_of` date in the calendar."""
    return score(build_summary_history(complaints, recalls, calendar), scheme)


def backtest_tiers(
    complaints: DataFrame,
    recalls: DataFrame,
    calendar: Calendar,
    horizon: int = 4,
    scheme: TierScheme = rules.refresh_tier,
) -> DataFrame:
    """Aggregate harm and recalls over the next `horizon` steps, by date and risk tier on that date.

    Only vehicles that eventually exceed the complaint threshold are expanded to one row per step.
    Running totals determine the tier, and a forward-looking window measures the outcomes.
    """
    measures = ("total_complaints", "severe_complaints")
    extended_calendar = replace(calendar, steps=calendar.steps + horizon)
    deltas = _aggregate_by_step(
        complaints, recalls, extended_calendar, rules.SCORED_VEHICLE_SCOPE, measures
    )
    vehicle_window = Window.partitionBy(*VEHICLE_KEY)
    running_window = vehicle_window.orderBy("step")
    step = F.col("step")
    dense_steps = (
        deltas.withColumns(
            {
                "ever": F.sum("total_complaints").over(vehicle_window),
                "changed": step,
                "until": F.lead("step", 1, extended_calendar.steps).over(running_window)
                - 1,
            }
        )
        .where(F.col("ever") > COMPLAINT_THRESHOLD)
        .withColumn("step", F.explode(F.sequence("changed", "until")))
    )

    def sum_deltas(name: str) -> Column:
        return F.sum(F.when(step == F.col("changed"), F.col(name)).otherwise(0))

    horizon_window = running_window.rangeBetween(1, horizon)
    outcomes = dense_steps.select(
        step,
        *(sum_deltas(name).over(running_window).alias(name) for name in _COUNT_COLUMNS),
        sum_deltas("total_complaints").over(horizon_window).alias("later_complaints"),
        sum_deltas("severe_complaints").over(horizon_window).alias("later_severe"),
        (sum_deltas("total_recalls").over(horizon_window) > 0).alias("recalled"),
    )
    vehicle_count = F.count("*")
    return (
        score(outcomes.where(step < calendar.steps), scheme)
        .groupBy(calendar.date_of(step).alias("as_of"), "risk_category")
        .agg(
            vehicle_count.alias("vehicles"),
            F.sum("total_complaints").alias("prior_complaints"),
            F.sum("later_complaints").alias("later_complaints"),
            F.sum("later_severe").alias("later_severe"),
            F.count_if("recalled").alias("recalled_vehicles"),
            (F.sum("later_severe") / vehicle_count).alias("severe_per_vehicle"),
            (F.count_if("recalled") / vehicle_count).alias("recalled_share"),
        )
    )


def alert_history(
    complaints: DataFrame,
    recalls: DataFrame,
    calendar: Calendar,
    rule: AlertRule = AlertRule(),
) -> DataFrame:
    """Return the payload size, hash and whether the alert would have fired for each `run_date`."""
    scores = risk_score_history(complaints, recalls, calendar)
    payloads = build_alert_payload(
        scores.withColumnRenamed("as_of", "run_date"), rule, ["run_date"]
    )
    runs = calendar.dates(complaints.sparkSession, "run_date").join(
        compute_alert_fingerprint(payloads, ["run_date"]), "run_date", "left"
    )
    prior_runs_window = Window.orderBy("run_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    current_hash = F.col("payload_hash")
    last_sent_hash = F.last(current_hash, ignorenulls=True).over(prior_runs_window)
    return runs.select(
        "run_date",
        F.zeroifnull(F.array_size("payload")).cast("long").alias("payload_rows"),
        current_hash,
        (current_hash.isNotNull() & ~current_hash.eqNullSafe(last_sent_hash)).alias(
            "alerted"
        ),
    )


def alert_follow_up(
    complaints: DataFrame,
    recalls: DataFrame,
    calendar: Calendar,
    rule: AlertRule = AlertRule(),
) -> DataFrame:
    """Return the first alert date and next recall for each vehicle the alert would have listed."""
    scores = risk_score_history(complaints, recalls, calendar)
    alerted_vehicles = (
        build_alert_payload(scores, rule, ["as_of"])
        .groupBy(*alias_columns(DISPLAY_VEHICLE_KEY, VEHICLE_KEY))
        .agg(
            F.min("as_of").alias("first_named"),
            F.min_by("category", "as_of").alias("first_category"),
            F.count("*").alias("times_named"),
        )
    )
    recall_dates = recalls.select(
        *VEHICLE_KEY, parse_date("rcdate").alias("day")
    ).distinct()
    post_alert_recall_date = F.when(F.col("day") > F.col("first_named"), F.col("day"))
    return (
        alerted_vehicles.join(recall_dates, list(VEHICLE_KEY), "left")
        .groupBy(*alerted_vehicles.columns)
        .agg(F.min(post_alert_recall_date).alias("next_recall"))
        .withColumn("days_to_recall", F.datediff("next_recall", "first_named"))
    )


def compare_with_date(
    complaints: DataFrame,
    recalls: DataFrame,
    as_of: date,
    scope: VehicleScope = rules.SCORED_VEHICLE_SCOPE,
) -> DataFrame:
    """Compute each vehicle's `as_of` and current counts in one pass. Undated rows count in both."""

    def assign_period(df: DataFrame, date_col: str) -> DataFrame:
        is_later = parse_date(date_col) > F.lit(as_of)
        return df.where(scope.covers()).withColumn("is_later", is_later)

    period_totals = aggregate_combined_totals(
        assign_period(complaints, "ldate"),
        assign_period(recalls, "rcdate"),
        [*VEHICLE_KEY, "is_later"],
    )
    previous_totals = (
        F.sum(F.when(F.col("is_later"), 0).otherwise(F.col(name)))
        for name in _COUNT_COLUMNS
    )
    return period_totals.groupBy(*VEHICLE_KEY).agg(
        *(
            total.alias(name)
            for total, name in zip(previous_totals, _PREVIOUS_COUNT_COLUMNS)
        ),
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
    )


def compare_snapshots(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Left join the current summary to the previous one, filling missing previous counts with 0."""
    previous_counts = previous.select(
        *VEHICLE_KEY, *alias_columns(_COUNT_COLUMNS, _PREVIOUS_COUNT_COLUMNS)
    )
    return current.join(previous_counts, list(VEHICLE_KEY), "left").select(
        *VEHICLE_KEY, *map(or_zero, _PREVIOUS_COUNT_COLUMNS), *_COUNT_COLUMNS
    )


def _escalation_flags(
    left_low_tier: Column, min_complaint_increase: int, min_ratio_increase: int
) -> dict[str, Column]:
    complaints, recalls = map(F.col, _COUNT_COLUMNS)
    prev_complaints, prev_recalls = map(F.col, _PREVIOUS_COUNT_COLUMNS)
    target_ratio_numerator = prev_complaints + min_ratio_increase * prev_recalls
    return {
        "complaint_surge": (recalls == 0)
        & (complaints - prev_complaints >= min_complaint_increase),
        "ratio_jump": (F.least(prev_recalls, recalls) > 0)
        & (
            exact_product(complaints, prev_recalls)
            >= exact_product(target_ratio_numerator, recalls)
        ),
        "left_low": left_low_tier,
    }


def risk_changes(
    comparison: DataFrame,
    min_complaint_increase: int = 50,
    min_ratio_increase: int = 20,
    scheme: TierScheme = rules.refresh_tier,
    complaint_threshold: int = COMPLAINT_THRESHOLD,
) -> DataFrame:
    """Return the scored vehicles in `comparison` whose risk increased, with one flag per condition.

    `complaint_surge`: still no recalls, and complaints rose by at least `min_complaint_increase`.
    `ratio_jump`: the complaint-to-recall ratio rose by at least `min_ratio_increase`.
    `left_low`: the risk tier changed from LOW to another tier.
    """
    complaints, recalls = map(F.col, _COUNT_COLUMNS)
    prev_complaints, prev_recalls = map(F.col, _PREVIOUS_COUNT_COLUMNS)
    was_low = (prev_complaints > complaint_threshold) & (
        scheme(prev_complaints, prev_recalls) == "LOW"
    )
    flags = _escalation_flags(
        was_low & (scheme(complaints, recalls) != "LOW"),
        min_complaint_increase,
        min_ratio_increase,
    )
    return (
        comparison.where(complaints > complaint_threshold)
        .withColumns(flags)
        .where(F.greatest(*flags))
    )


def diff_risk_scores(
    previous: DataFrame,
    current: DataFrame,
    min_complaint_increase: int = 50,
    min_ratio_increase: int = 20,
) -> DataFrame:
    """Return the vehicles that are NEW, DROPPED or CHANGED between two risk score snapshots.

    Changed vehicles carry the escalation flags described in `risk_changes`.
    """
    current_cols = (*_COUNT_COLUMNS, "risk_category")
    previous_cols = (*_PREVIOUS_COUNT_COLUMNS, "previous_category")
    joined = previous.select(
        *VEHICLE_KEY, *alias_columns(current_cols, previous_cols)
    ).join(current, list(VEHICLE_KEY), "full")
    change_type = (
        F.when(F.col("previous_complaints").isNull(), "NEW")
        .when(F.col("total_complaints").isNull(), "DROPPED")
        .when(F.array(*_COUNT_COLUMNS) != F.array(*_PREVIOUS_COUNT_COLUMNS), "CHANGED")
    )
    flags = _escalation_flags(
        F.expr("previous_category = 'LOW' AND risk_category != 'LOW'"),
        min_complaint_increase,
        min_ratio_increase,
    )
    return joined.select(
        *VEHICLE_KEY,
        change_type.alias("change"),
        *previous_cols,
        *current_cols,
        *(flag.eqNullSafe(True).alias(name) for name, flag in flags.items()),
    ).dropna(subset="change")
