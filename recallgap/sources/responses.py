"""Parse raw JSON responses from the complaint and recall APIs into rows.

A response is valid only if its status is 200 and its entire body is one valid JSON object. Its
records are the objects in the `results` array. A malformed body yields no rows and no error.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallgap.frames.columns import optimizer_barrier, alias_columns
from recallgap.frames.joins import with_join_hint
from recallgap.functions.json_values import (
    as_object,
    json_flag,
    json_integer,
    json_text,
    get_member,
    parse_object,
)
from recallgap.rules import UNKNOWN_NAME, UNKNOWN_YEAR
from recallgap.schemas import (
    REQUEST_VEHICLE_KEY,
    SEEN_CAMPAIGNS_KEY,
    SEEN_COMPLAINTS_KEY,
    VEHICLE_KEY,
)

HTTP_OK = 200
# Columns that sort records by arrival order.
ARRIVAL_ORDER_COLUMNS = ("response_id", "result_index")


def result_count() -> Column:
    """Return the length of `results`: 0 if there is no array, null for a failed response."""

    def count_results(parsed_body: Column) -> Column:
        array_length = F.json_array_length(get_member(parsed_body, "results"))
        return F.when(
            parsed_body.isNotNull(), F.coalesce(array_length, F.lit(0)).cast("long")
        )

    counts = F.transform(
        F.array(parse_object(F.col("body"), ["results"])), count_results
    )
    return F.when(F.col("http_status") == HTTP_OK, counts[0])


def explode_results(responses: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Explode `results` into one row per element, with `result_index` and `record` columns.

    Read `record` with the `json_values` functions. It is null if the element is not an object.
    """
    results = get_member(
        parse_object(F.col("body"), ["results"], "array<string>"), "results"
    )
    return (
        responses.where(F.col("http_status") == HTTP_OK)
        .select("*", F.posexplode(results).alias("result_index", "record"))
        .drop("body")
        .withColumn("record", optimizer_barrier(as_object(F.col("record"), fields)))
    )


def _complaint_columns(record: Column) -> list[Column]:
    """Map a complaint record to columns. Records omit the vehicle, so it comes from the request."""
    return [
        *alias_columns(REQUEST_VEHICLE_KEY, VEHICLE_KEY),
        json_flag(get_member(record, "crash")).alias("crash"),
        json_flag(get_member(record, "fire")).alias("fire"),
        json_integer(get_member(record, "numberOfInjuries"), absent=0).alias("injured"),
        json_integer(get_member(record, "numberOfDeaths"), absent=0).alias("deaths"),
        json_text(get_member(record, "components")).alias("compdesc"),
        json_text(get_member(record, "summary")).alias("cdescr"),
        json_text(get_member(record, "dateComplaintFiled")).alias("ldate"),
    ]


def _recall_columns(record: Column) -> list[Column]:
    return [
        json_text(get_member(record, "Make"), absent=UNKNOWN_NAME).alias("maketxt"),
        json_text(get_member(record, "Model"), absent=UNKNOWN_NAME).alias("modeltxt"),
        F.coalesce(
            json_text(get_member(record, "ModelYear")), F.lit(UNKNOWN_YEAR)
        ).alias("yeartxt"),
        json_text(get_member(record, "Component"), absent="").alias("compname"),
        json_text(get_member(record, "Summary"), absent="").alias("desc_defect"),
        json_text(get_member(record, "ReportReceivedDate"), absent="").alias("rcdate"),
        json_integer(get_member(record, "PotentialUnitsAffected"), absent=0).alias(
            "potaff"
        ),
    ]


@dataclass(frozen=True)
class Feed:
    """Mapping from one API's records to a target table.

    If an API uses a different ID field, use `dataclasses.replace(feed, id_field=...)`.
    With `per_vehicle`, an ID is stored once per vehicle instead of only for the first vehicle.
    """

    table: str
    key: str
    seen_key: str
    id_field: str
    fields: tuple[str, ...]
    columns: Callable[[Column], list[Column]]
    per_vehicle: bool = False

    @property
    def identity(self) -> list[str]:
        """The columns that uniquely identify a stored row."""
        return [self.key, *(VEHICLE_KEY if self.per_vehicle else ())]

    def all_records(
        self, responses: DataFrame, fields: Sequence[str] = ()
    ) -> DataFrame:
        """Explode the objects in `results`, adding their ID as `key` (empty string if missing)."""
        records = explode_results(responses, (self.id_field, *fields)).dropna(
            subset="record"
        )
        record_id = json_text(get_member(F.col("record"), self.id_field))
        return records.withColumn(self.key, F.coalesce(record_id, F.lit("")))

    def records(self, responses: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
        """Return the rows of `all_records` that have an ID."""
        return self.all_records(responses, fields).where(F.col(self.key) != "")

    def rows(
        self, responses: DataFrame, keep: Sequence[str] = ARRIVAL_ORDER_COLUMNS
    ) -> DataFrame:
        """Select the `keep` columns, then the target table's columns. IDs are not deduplicated."""
        records = self.records(responses, self.fields)
        return records.select(*keep, self.key, *self.columns(F.col("record")))

    def as_seen_ids(self, df: DataFrame) -> DataFrame:
        """Project the row IDs to the `seen_ids` table schema."""
        return df.select(
            F.lit(self.seen_key).alias("state_key"), F.col(self.key).alias("seen_id")
        )


# Feed configurations for the complaint and recall APIs, including their source field names.
COMPLAINT_FEED = Feed(
    table="complaints",
    key="cmplid",
    seen_key=SEEN_COMPLAINTS_KEY,
    id_field="odiNumber",
    fields=(
        "crash",
        "fire",
        "numberOfInjuries",
        "numberOfDeaths",
        "components",
        "summary",
        "dateComplaintFiled",
    ),
    columns=_complaint_columns,
)
RECALL_FEED = Feed(
    table="recalls",
    key="campno",
    seen_key=SEEN_CAMPAIGNS_KEY,
    id_field="CampaignNumber",
    fields=(
        "Make",
        "Model",
        "ModelYear",
        "Component",
        "Summary",
        "ReportReceivedDate",
        "PotentialUnitsAffected",
    ),
    columns=_recall_columns,
)


def parse_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate responses by `response_id` and parse their records into table rows.

    An ID-only scan finds the duplicates. Only those are shuffled; the rest are parsed in place.
    """
    duplicate_ids = (
        responses.groupBy("response_id")
        .count()
        .where("count > 1")
        .select("response_id")
    )
    duplicate_ids = with_join_hint(duplicate_ids)
    deduplicated = responses.join(
        duplicate_ids, "response_id", "left_semi"
    ).dropDuplicates(["response_id"])
    return feed.rows(
        responses.join(duplicate_ids, "response_id", "left_anti").unionByName(
            deduplicated
        )
    )


def extract_raw_recall_records(
    responses: DataFrame,
    keep: Sequence[str] = ARRIVAL_ORDER_COLUMNS,
    feed: Feed = RECALL_FEED,
) -> DataFrame:
    """Extract recall records with the API's original field names and no default values."""
    parsers = {"PotentialUnitsAffected": json_integer}
    raw_columns = (
        parsers.get(name, json_text)(get_member(F.col("record"), name)).alias(name)
        for name in (feed.id_field, *feed.fields)
    )
    return feed.records(responses, feed.fields).select(*keep, feed.key, *raw_columns)
