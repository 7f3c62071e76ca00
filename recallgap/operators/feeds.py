"""JSON feed monitoring: reliability metrics and late arrivals a high-water mark would miss."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallgap.frames.columns import optimizer_barrier, or_zero, union_by_name
from recallgap.frames.dedup import first_per_key, anti_join_known
from recallgap.functions.text import whole_number
from recallgap.schemas import REQUEST_VEHICLE_KEY
from recallgap.sources.responses import (
    ARRIVAL_ORDER_COLUMNS,
    COMPLAINT_FEED,
    HTTP_OK,
    Feed,
    result_count,
)


def _week_start() -> Column:
    return F.trunc(F.col("fetched_at").cast("date"), "week").alias("week_start")


def feed_health(responses_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """Count response outcomes, records and requested vehicles per feed and week.

    Response bodies are reduced to a record count before deduplication to avoid shuffling them.
    """
    outcomes = union_by_name(
        responses.select(
            F.lit(name).alias("feed"),
            _week_start(),
            "response_id",
            *REQUEST_VEHICLE_KEY,
            "http_status",
            result_count().alias("listed"),
        )
        for name, responses in responses_by_feed.items()
    ).distinct()
    status = F.col("http_status")
    record_count = F.col("listed")
    return outcomes.groupBy("feed", "week_start").agg(
        F.count("*").alias("responses"),
        F.count_if(status.isNull()).alias("timeouts"),
        F.count_if(status != HTTP_OK).alias("http_errors"),
        F.count_if((status == HTTP_OK) & record_count.isNull()).alias("unreadable"),
        F.count_if(record_count == 0).alias("empty_answers"),
        F.count_if(record_count > 0).alias("filled_answers"),
        F.zeroifnull(F.sum(record_count)).alias("records"),
        F.count_distinct(*REQUEST_VEHICLE_KEY).alias("vehicles"),
    )


@dataclass(frozen=True)
class IdCheck:
    """Data quality check that counts feed records with no ID, which cannot be stored."""

    feed: Feed
    records: int
    without_id: int

    @classmethod
    def of(cls, feed: Feed, records: DataFrame) -> "IdCheck":
        """Run the check on `feed.all_records` output, counting duplicate responses only once."""
        deduplicated = records.select(
            *ARRIVAL_ORDER_COLUMNS, (F.col(feed.key) == "").alias("lacks_id")
        ).distinct()
        return cls(
            feed, *deduplicated.agg(F.count("*"), F.count_if("lacks_id")).first()
        )

    @property
    def field_is_missing(self) -> bool:
        return 0 < self.records == self.without_id

    def __str__(self) -> str:
        summary = f"{self.without_id} of {self.records} records of {self.feed.table} lack an id."
        hint = f" Warning: the service does not seem to call it {self.feed.id_field}."
        return summary + hint * self.field_is_missing


def extract_weekly_records(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return distinct records with their `feed`, week, arrival order and ID (empty if missing)."""
    feed_name = F.lit(feed.table).alias("feed")
    return (
        feed.all_records(responses)
        .select(feed_name, _week_start(), *ARRIVAL_ORDER_COLUMNS, feed.key)
        .distinct()
    )


def audit_records(
    records: DataFrame, stored: DataFrame, seen: DataFrame, key: str
) -> DataFrame:
    """Count missing-ID, already stored, previously seen, duplicate and new records per week.

    `records` is the output of `extract_weekly_records`. Records are counted per ID and week, then
    filtered in stages. Each category is the number of records one stage removed; the rest are new.
    """
    group_cols = ["feed", "week_start"]
    arrival_order = F.struct(*ARRIVAL_ORDER_COLUMNS)
    id_counts = records.groupBy(*group_cols, key).agg(
        F.count("*").alias("n"), F.min(arrival_order).alias("first")
    )
    with_id = id_counts.where(F.col(key) != "")
    unstored = anti_join_known(with_id, stored, [key])
    unseen = anti_join_known(unstored, seen, [key])
    new_ids = first_per_key(unseen, [key], ["first"]).withColumn("n", F.lit(1))
    stages = dict(
        records=id_counts,
        identified=with_id,
        unstored=unstored,
        unseen=unseen,
        new=new_ids,
    )
    totals = (
        union_by_name(
            df.select(*group_cols, F.col("n").alias(name))
            for name, df in stages.items()
        )
        .groupBy(*group_cols)
        .agg(*(F.sum(name).alias(name) for name in stages))
        .select(*group_cols, *map(or_zero, stages))
    )
    return totals.selectExpr(
        *group_cols,
        "records",
        "records - identified AS missing_id_records",
        "identified - unstored AS stored_records",
        "unstored - unseen AS seen_only_records",
        "unseen - new AS repeated_records",
        "new AS new_records",
        "identified = 0 AS id_field_missing",
    )


def after_high_water_mark(
    responses: DataFrame, complaints: DataFrame, feed: Feed = COMPLAINT_FEED
) -> DataFrame:
    """Return numeric feed IDs not yet stored, flagging those above the maximum stored ID.

    Loading only `above_mark` rows is cheap, but misses the remaining, late-arriving IDs.
    """
    stored_ids = complaints.select(
        optimizer_barrier(whole_number(F.col(feed.key))).alias("odi_number")
    )
    feed_ids = (
        feed.records(responses)
        .groupBy(whole_number(F.col(feed.key)).alias("odi_number"))
        .agg(F.min("response_id").alias("first_response_id"))
        .dropna(subset=["odi_number"])
    )
    return (
        anti_join_known(feed_ids, stored_ids, ["odi_number"])
        .withColumn("mark", stored_ids.agg(F.max("odi_number")).scalar())
        .withColumn(
            "above_mark", F.coalesce(F.col("odi_number") > F.col("mark"), F.lit(True))
        )
    )
