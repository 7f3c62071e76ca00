"""Complaint trends by model year, filing quarter and month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recallgap import rules
from recallgap.frames.columns import optimizer_barrier, or_zero
from recallgap.functions.dates import COMPACT_DATE_FORMAT, parse_date
from recallgap.functions.text import exact_model_year
from recallgap.operators.totals import HARM_MEASURES, complaint_totals
from recallgap.rules import VehicleScope
from recallgap.schemas import VEHICLE_KEY


def yearly_trends(
    complaints: DataFrame, scope: VehicleScope = rules.RECENT_SCOPE
) -> DataFrame:
    """Aggregate complaints, crashes, fires, injuries and deaths by model `year`."""
    return complaint_totals(
        complaints.where(scope.covers()),
        [F.col("yeartxt").alias("year")],
        HARM_MEASURES,
    )


def complaint_trends(
    complaints: DataFrame,
    scope: VehicleScope = rules.WATCHED_MAKE_SCOPE,
    formats: Sequence[str] = (COMPACT_DATE_FORMAT,),
) -> DataFrame:
    """Count complaints per vehicle and filing quarter. Supports streaming input.

    By default, only complaints dated in the bulk file format are counted; pass `DATE_FORMATS`
    to include complaints from the JSON feed.
    """
    dated_complaints = (
        complaints.where(scope.covers())
        .withColumn("filed", optimizer_barrier(parse_date("ldate", formats)))
        .where(F.col("filed").isNotNull())
    )
    return dated_complaints.groupBy(
        *VEHICLE_KEY,
        F.year("filed").cast("long").alias("complaint_year"),
        F.quarter("filed").cast("long").alias("complaint_quarter"),
    ).agg(F.count("*").alias("complaint_count"))


def complaint_velocity(complaints: DataFrame) -> DataFrame:
    """Compare each vehicle's monthly complaint count with its average over the prior 12 months.

    A `velocity` of 1 equals that average, and 3 is three times the average. The windows run over
    monthly aggregates, so high-volume vehicles do not skew the window partitions.
    """
    monthly_counts = (
        complaints.withColumn(
            "month_start", optimizer_barrier(F.trunc(parse_date("ldate"), "month"))
        )
        .dropna(subset=[*VEHICLE_KEY, "month_start"])
        .groupBy(*VEHICLE_KEY, "month_start")
        .agg(F.count("*").alias("complaint_count"))
    )
    vehicle_window = Window.partitionBy(*VEHICLE_KEY).orderBy("month_number")
    complaint_sum = F.sum("complaint_count")
    return (
        monthly_counts.withColumn(
            "month_number", 12 * F.year("month_start") + F.month("month_start")
        )
        .withColumns(
            {
                "running_total": complaint_sum.over(vehicle_window),
                "previous_12_months": F.zeroifnull(
                    complaint_sum.over(vehicle_window.rangeBetween(-12, -1))
                ),
            }
        )
        .withColumn(
            "velocity",
            F.try_divide(12 * F.col("complaint_count"), "previous_12_months"),
        )
        .drop("month_number")
    )


def severity_trends(complaints: DataFrame) -> DataFrame:
    """Compare each make's share of severe complaints with that of the previous model year."""
    measures = ("total_complaints", "severe_complaints", "deaths")
    totals = complaint_totals(complaints, ["maketxt", "yeartxt"], measures)
    shares = totals.select(
        "maketxt",
        exact_model_year(F.col("yeartxt")).alias("model_year"),
        *map(or_zero, measures),
        (F.col("severe_complaints") / F.col("total_complaints")).alias("severe_share"),
    ).dropna(subset=["maketxt", "model_year"])
    prior_year_window = (
        Window.partitionBy("maketxt").orderBy("model_year").rangeBetween(-1, -1)
    )
    return shares.withColumn(
        "previous_share", F.max("severe_share").over(prior_year_window)
    ).withColumn("worsened", F.col("severe_share") > F.col("previous_share"))
