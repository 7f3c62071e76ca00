"""Single-pass approximate aggregations that shuffle only fixed-size sketches."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallgap.functions.complaints import extract_system
from recallgap.schemas import VEHICLE_KEY

_DEFECT_KEY = (*VEHICLE_KEY, "compdesc")
_MILEAGE_QUANTILES = {"miles_p10": 0.1, "miles_p50": 0.5, "miles_p90": 0.9}
# Per-task frequent-items sketches are merged in two stages: into this many buckets, then globally.
_MERGE_BUCKETS = 256


def estimate_make_counts(complaints: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Return each make's complaint count and approximate distinct incident and vehicle counts.

    The default HyperLogLog size has a standard error of 0.8 percent.
    """

    def estimate_distinct(value: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_config_k))

    # Hash values first because the sketch ignores empty strings.
    incident_hash = F.xxhash64(F.coalesce("odino", "cmplid"))
    has_model_and_year = F.col("modeltxt").isNotNull() & F.col("yeartxt").isNotNull()
    return complaints.groupBy("maketxt").agg(
        F.count("*").alias("total_complaints"),
        estimate_distinct(incident_hash).alias("approx_incidents"),
        estimate_distinct(
            F.when(has_model_and_year, F.xxhash64("modeltxt", "yeartxt"))
        ).alias("approx_vehicles"),
    )


def estimate_failure_mileage(
    complaints: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of failure mileage per make and system."""
    quantiles = F.percentile_approx(
        "miles", list(_MILEAGE_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        complaints.where(F.col("miles") > 0)
        .withColumn("system_name", extract_system("compdesc"))
        .dropna(subset=["maketxt", "system_name"])
        .groupBy("maketxt", "system_name")
        .agg(
            F.count("*").alias("complaint_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_MILEAGE_QUANTILES)
            ),
        )
    )


def estimate_frequent_defects(
    complaints: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Return vehicle-component pairs that account for at least 1/`inverse_support` of complaints.

    There are no false negatives. Counts are never underestimated, and are overestimated by less
    than a third of the threshold, so pairs slightly below it may appear as false positives.
    """
    max_items_tracked = 10 * inverse_support
    defects = complaints.dropna(subset=_DEFECT_KEY).select(
        (F.spark_partition_id() % _MERGE_BUCKETS).alias("lane"),
        F.to_json(F.array(*_DEFECT_KEY)).alias("defect"),
    )
    bucket_sketches = defects.groupBy("lane").agg(
        F.expr(f"approx_top_k_accumulate(defect, {max_items_tracked})").alias("sketch"),
        F.count("*").alias("rows"),
    )
    merged_sketch = bucket_sketches.groupBy(F.lit("all lanes")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("rows").alias("rows"),
    )
    top_items = F.expr(f"approx_top_k_estimate(sketch, {2 * inverse_support})")
    key_values = F.from_json("item", "array<string>")
    return (
        merged_sketch.select("rows", F.inline(top_items))
        .where(inverse_support * F.col("count") >= F.col("rows"))
        .select(
            *(key_values[index].alias(name) for index, name in enumerate(_DEFECT_KEY)),
            F.col("count").alias("approx_complaints"),
        )
    )
