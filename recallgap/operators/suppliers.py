"""Attribution of complaints to the suppliers of the affected system."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallgap.functions.complaints import extract_system
from recallgap.functions.text import exact_model_year
from recallgap.operators.totals import complaint_totals
from recallgap.rules import COMPLAINT_THRESHOLD

_MODEL_SYSTEM_KEY = ["maketxt", "modeltxt", "system_name"]


def supplier_quality(
    complaints: DataFrame,
    catalog: DataFrame,
    suppliers: DataFrame,
    threshold: int = COMPLAINT_THRESHOLD,
    min_models: int = 5,
) -> DataFrame:
    """Aggregate complaints by supplier and system, and flag issues that affect many models.

    A model is affected if it has more than `threshold` complaints. At least `min_models` affected
    models indicate a vendor issue rather than a vehicle issue. Each complaint counts once per
    supplier, even if the supplier's year ranges overlap.
    """
    supplier_year_ranges = suppliers.join(catalog, "model_id").select(
        *_MODEL_SYSTEM_KEY, "supplier_name", "first_year", "last_year"
    )
    yearly_totals = complaint_totals(
        complaints,
        [
            "maketxt",
            "modeltxt",
            extract_system("compdesc").alias("system_name"),
            "yeartxt",
        ],
    )
    model_year = exact_model_year(F.col("yeartxt"))
    supplier_complaints = (
        yearly_totals.join(supplier_year_ranges, _MODEL_SYSTEM_KEY)
        .where(
            model_year.between(F.col("first_year"), F.coalesce("last_year", model_year))
        )
        .select("supplier_name", *yearly_totals.columns)
        .distinct()
    )
    return (
        complaint_totals(supplier_complaints, ["supplier_name", *_MODEL_SYSTEM_KEY])
        .groupBy("supplier_name", "system_name")
        .agg(
            F.sum("total_complaints").alias("total_complaints"),
            F.count("*").alias("models"),
            F.count_if(F.col("total_complaints") > threshold).alias("affected_models"),
        )
        .withColumn("vendor_issue", F.col("affected_models") >= min_models)
    )
