"""Enrich stored recall campaigns with recall API responses.

Each campaign is stored once, under the first vehicle it was seen for, and only high-volume
vehicles are looked up. A vehicle with no stored recall may therefore still have been recalled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallgap import rules
from recallgap.frames.columns import or_zero, alias_columns, union_by_name
from recallgap.frames.graph import with_component
from recallgap.frames.joins import with_join_hint
from recallgap.frames.scratch import materialize
from recallgap.operators.risk import has_no_recall, score
from recallgap.operators.targets import get_high_volume_vehicles
from recallgap.rules import VehicleScope
from recallgap.schemas import REQUEST_VEHICLE_KEY, VEHICLE_KEY
from recallgap.sources.responses import RECALL_FEED, Feed, result_count


def get_campaign_vehicles(
    recalls: DataFrame, responses: DataFrame, feed: Feed = RECALL_FEED
) -> DataFrame:
    """Return each campaign-vehicle pair in the recalls table or API records, with its source."""
    stored_recalls = recalls.select(
        "campno", *VEHICLE_KEY, F.lit(True).alias("is_stored")
    )
    api_recalls = feed.rows(responses).select(
        "campno", *VEHICLE_KEY, F.lit(False).alias("is_stored"), "response_id"
    )
    return (
        union_by_name([stored_recalls, api_recalls])
        .groupBy("campno", *VEHICLE_KEY)
        .agg(
            F.bool_or("is_stored").alias("is_stored"),
            F.min("response_id").alias("first_response_id"),
        )
    )


def risk_scores_all_campaigns(
    complaints: DataFrame,
    recalls: DataFrame,
    responses: DataFrame,
    scope: VehicleScope = rules.SCORED_VEHICLE_SCOPE,
    feed: Feed = RECALL_FEED,
) -> DataFrame:
    """Compute risk scores, also counting each campaign for every vehicle the API returned it for.

    `false_zero` flags vehicles that have no stored recall but do have one in the API responses.
    """
    stored_recalls = recalls.where(scope.covers()).select(
        "campno", *VEHICLE_KEY, F.lit(1).alias("stored")
    )
    api_recalls = feed.records(
        responses.where(scope.covers(REQUEST_VEHICLE_KEY))
    ).select("campno", *alias_columns(REQUEST_VEHICLE_KEY, VEHICLE_KEY))
    recall_counts = (
        union_by_name([stored_recalls, api_recalls])
        .groupBy(*VEHICLE_KEY)
        .agg(
            F.count("stored").alias("stored_recalls"),
            F.count_distinct("campno").alias("total_recalls"),
        )
    )
    summary = (
        get_high_volume_vehicles(complaints, scope)
        .join(recall_counts, list(VEHICLE_KEY), "left")
        .select(
            *VEHICLE_KEY,
            "total_complaints",
            or_zero("stored_recalls"),
            or_zero("total_recalls"),
        )
    )
    return score(summary).withColumn(
        "false_zero", (F.col("stored_recalls") == 0) & ~has_no_recall()
    )


def zero_recall_evidence(scores: DataFrame, responses: DataFrame) -> DataFrame:
    """Classify the API lookup outcome for each scored vehicle with no stored recall."""
    attempts = responses.select(
        "response_id",
        *alias_columns(REQUEST_VEHICLE_KEY, VEHICLE_KEY),
        "fetched_at",
        result_count().alias("listed"),
    ).distinct()
    lookup_stats = attempts.groupBy(*VEHICLE_KEY).agg(
        F.count("*").alias("tries"),
        F.max(F.when(F.col("listed").isNotNull(), F.col("fetched_at"))).alias(
            "last_success_at"
        ),
        F.max("listed").alias("most_listed"),
    )
    evidence = (
        F.when(F.col("tries").isNull(), "NEVER_ASKED")
        .when(F.col("most_listed").isNull(), "LOOKUP_FAILED")
        .when(F.col("most_listed") > 0, "RECALLS_LISTED")
        .otherwise("NONE_LISTED")
    )
    return (
        scores.where(has_no_recall())
        .join(lookup_stats, list(VEHICLE_KEY), "left")
        .select(
            *VEHICLE_KEY,
            "total_complaints",
            or_zero("tries"),
            "last_success_at",
            evidence.alias("evidence"),
        )
    )


def cluster_vehicle_families(
    responses: DataFrame, feed: Feed = RECALL_FEED
) -> DataFrame:
    """Group requested vehicles into families: connected components linked by shared campaigns.

    Each family is identified by its minimum vehicle key.
    """
    campaign_vehicles = materialize(
        feed.records(responses).select("campno", *REQUEST_VEHICLE_KEY).distinct()
    )
    vehicle = F.struct(*REQUEST_VEHICLE_KEY)
    # Link each campaign's vehicles to one hub vehicle to avoid generating all pairwise edges.
    # Attributing the campaign only to its hub also counts it exactly once per family.
    hubs = materialize(
        campaign_vehicles.groupBy("campno").agg(F.min(vehicle).alias("b"))
    )
    edges = campaign_vehicles.join(with_join_hint(hubs), "campno").select(
        vehicle.alias("a"), "b"
    )
    vertices = (
        union_by_name([campaign_vehicles.drop("campno"), hubs.select("campno", "b.*")])
        .groupBy(*REQUEST_VEHICLE_KEY)
        .agg(F.count("campno").alias("campaigns"))
    )
    members = materialize(with_component(vertices, edges, REQUEST_VEHICLE_KEY))
    families = members.groupBy("component").agg(
        F.min(F.struct(*REQUEST_VEHICLE_KEY)).alias("least"),
        F.count("*").alias("family_vehicles"),
        F.sum("campaigns").alias("family_campaigns"),
    )
    family_key_cols = [f"least.{name}" for name in REQUEST_VEHICLE_KEY]
    return members.join(with_join_hint(families), "component").select(
        *REQUEST_VEHICLE_KEY,
        *alias_columns(family_key_cols, ("family_make", "family_model", "family_year")),
        "family_vehicles",
        "family_campaigns",
    )
