"""Vehicle risk scores based on complaint and recall counts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallgap import rules
from recallgap.operators.totals import complaint_totals, aggregate_combined_totals
from recallgap.rules import COMPLAINT_THRESHOLD, VehicleScope, TierScheme
from recallgap.schemas import VEHICLE_KEY


def rounded_ratio() -> Column:
    """Return complaints per recall as a decimal rounded half up to one place; null if no recalls."""
    complaint_count, recall_count = (
        F.col(name).cast("decimal(18,0)")
        for name in ("total_complaints", "total_recalls")
    )
    return F.round(F.try_divide(complaint_count, recall_count), 1)


def assign_tier(scheme: TierScheme) -> Column:
    """Return the risk tier of a summary row under the given scheme."""
    return scheme(F.col("total_complaints"), F.col("total_recalls"))


def is_high_risk() -> Column:
    """Return whether a scored vehicle is in one of the two highest risk tiers."""
    return F.col("risk_category").isin(*rules.HIGH_RISK_TIERS)


def has_no_recall() -> Column:
    """Return whether a summary row has zero recalls."""
    return F.col("total_recalls") == 0


def vehicle_risk_summary(
    complaints: DataFrame,
    recalls: DataFrame,
    scope: VehicleScope = rules.TRACKED_VEHICLE_SCOPE,
) -> DataFrame:
    """Return `total_complaints` and `total_recalls` for each in-scope vehicle with a complaint.

    Both tables have one row per ID, so row counts equal complaint and campaign counts.
    """
    in_scope = scope.covers()
    totals = aggregate_combined_totals(
        complaints.where(in_scope), recalls.where(in_scope), VEHICLE_KEY
    )
    return totals.where(F.col("total_complaints") > 0)


def score(
    summary: DataFrame,
    scheme: TierScheme = rules.refresh_tier,
    floor: int = COMPLAINT_THRESHOLD,
) -> DataFrame:
    """Filter to rows with more than `floor` complaints and add `risk_ratio` and `risk_category`.

    The ratio is complaints per recall, or null for a vehicle without recalls.
    """
    return summary.where(F.col("total_complaints") > floor).withColumns(
        {
            "risk_ratio": F.try_divide("total_complaints", "total_recalls"),
            "risk_category": assign_tier(scheme),
        }
    )


def vehicle_risk_scores(
    complaints: DataFrame,
    recalls: DataFrame,
    scheme: TierScheme = rules.refresh_tier,
    scope: VehicleScope = rules.SCORED_VEHICLE_SCOPE,
    floor: int = COMPLAINT_THRESHOLD,
) -> DataFrame:
    """Return counts, risk ratio and tier for in-scope vehicles with more than `floor` complaints."""
    return score(vehicle_risk_summary(complaints, recalls, scope), scheme, floor)


def bootstrap_risk_scores(
    summary: DataFrame, floor: int = COMPLAINT_THRESHOLD
) -> DataFrame:
    """Return initial snapshot scores: bootstrap tiers, a rounded ratio and `zero_recall_flag`."""
    return score(summary, rules.bootstrap_tier, floor).withColumns(
        {
            "risk_ratio": rounded_ratio().cast("double"),
            "zero_recall_flag": has_no_recall(),
        }
    )


def zero_recall_vehicles(scores: DataFrame) -> DataFrame:
    """Return all scored vehicles with no recalls, regardless of tier."""
    return scores.where(has_no_recall()).select(
        *VEHICLE_KEY, "total_complaints", "risk_category"
    )


def incident_risk_scores(
    complaints: DataFrame,
    recalls: DataFrame,
    scope: VehicleScope = rules.SCORED_VEHICLE_SCOPE,
) -> DataFrame:
    """Compare each scored vehicle's tier by complaint rows with its tier by distinct incidents.

    An incident has one row per reported component, plus one if it also arrived through the feed.
    `overstated` flags vehicles whose tier is inflated by these duplicates.
    """
    incident_id = F.coalesce("odino", "cmplid").alias("incident")
    incident_totals = complaint_totals(
        complaints.where(scope.covers()), [*VEHICLE_KEY, incident_id]
    )
    summary = aggregate_combined_totals(
        incident_totals.withColumn("incidents", F.lit(1)),
        recalls.where(scope.covers()),
        VEHICLE_KEY,
        ("total_complaints", "incidents"),
    )
    incident_tier = rules.refresh_tier(F.col("incidents"), F.col("total_recalls"))
    return (
        score(summary)
        .drop("risk_ratio")
        .withColumn("incident_category", incident_tier)
        .withColumn("overstated", F.col("incident_category") != F.col("risk_category"))
    )


def compare_tier_schemes(
    scores: DataFrame, schemes: Mapping[str, TierScheme] = rules.TIER_SCHEMES
) -> DataFrame:
    """Count vehicles and complaints for each combination of tiers assigned by the schemes."""
    tier_cols = (
        assign_tier(scheme).alias(f"{name}_tier") for name, scheme in schemes.items()
    )
    return scores.groupBy(*tier_cols).agg(
        F.count("*").alias("vehicles"),
        F.sum("total_complaints").alias("total_complaints"),
    )
