"""Data quality checks for stored complaints: invalid values, mixed date formats and duplicates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallgap.functions.dates import DATE_FORMATS, detect_date_format, parse_date
from recallgap.functions.text import exact_model_year, has_content
from recallgap.rules import UNKNOWN_NAME
from recallgap.schemas import VEHICLE_KEY

_DATE_COLUMNS = {
    "ldate": "filed_date",
    "faildate": "failed_date",
    "datea": "added_date",
}
_QUALITY_COUNT_COLUMNS = (
    "null_count",
    "blank_count",
    "padded_count",
    "invalid_count",
    "valid_count",
)
_NULL, _BLANK, _PADDED, _INVALID, _VALID = range(len(_QUALITY_COUNT_COLUMNS))


def normalize_dates(
    complaints: DataFrame,
    columns: Mapping[str, str] = _DATE_COLUMNS,
    formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Parse each complaint's date strings and report the filing date's format as `filed_format`."""
    return complaints.select(
        "cmplid",
        *(parse_date(column, formats).alias(name) for column, name in columns.items()),
        detect_date_format("ldate", formats).alias("filed_format"),
    )


def _invalid_value_conditions() -> dict[str, Column]:
    """Map each column populated by the loaders to the condition that flags a value as invalid."""
    return {
        "cmplid": F.lit(False),
        "maketxt": F.col("maketxt") == UNKNOWN_NAME,
        "modeltxt": F.col("modeltxt") == UNKNOWN_NAME,
        "yeartxt": exact_model_year(F.col("yeartxt")).isNull(),
        "crash": ~F.col("crash").isin("Y", "N"),
        "fire": ~F.col("fire").isin("Y", "N"),
        "injured": F.col("injured") < 0,
        "deaths": F.col("deaths") < 0,
        "compdesc": F.lit(False),
        "cdescr": F.lit(False),
        "ldate": parse_date("ldate").isNull(),
    }


def _classify_value(value: Column, is_string: bool, is_invalid: Column) -> Column:
    quality_code = F.when(value.isNull(), _NULL)
    if is_string:
        is_padded = value.startswith(" ") | value.endswith(" ")
        quality_code = quality_code.when(~has_content(value), _BLANK).when(
            is_padded, _PADDED
        )
    return quality_code.when(is_invalid, _INVALID).otherwise(_VALID)


def profile_data_quality(complaints: DataFrame) -> DataFrame:
    """Count the null, blank, padded, invalid and valid values in each loaded column.

    Rows are pre-aggregated by their combination of quality codes, so each value is classified once.
    """
    dtypes = dict(complaints.dtypes)
    invalid_conditions = _invalid_value_conditions()
    combination_counts = complaints.groupBy(
        *(
            _classify_value(
                F.col(c), dtypes[c] == "string", invalid_conditions[c]
            ).alias(c)
            for c in invalid_conditions
        )
    ).count()

    def count_rows_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    profiles = (
        F.struct(
            F.lit(column).alias("column_name"),
            count_rows_where(F.lit(True)).alias("row_count"),
            *(
                count_rows_where(F.col(column) == code).alias(name)
                for code, name in enumerate(_QUALITY_COUNT_COLUMNS)
            ),
        )
        for column in invalid_conditions
    )
    return combination_counts.agg(F.array(*profiles).alias("profiles")).select(
        F.inline("profiles")
    )


def cross_feed_duplicates(complaints: DataFrame) -> DataFrame:
    """Return feed complaints whose incident was also loaded by a bulk import.

    The feed stores the incident number in `cmplid`, whereas imports store it in `odino`. Imports
    are pre-aggregated by incident and component so that very large incidents do not skew the join.
    """
    feed_complaints = complaints.where(F.col("odino").isNull()).select(
        "cmplid", *VEHICLE_KEY, "compdesc"
    )
    import_totals = (
        complaints.where(F.col("odino").isNotNull())
        .groupBy("odino", F.col("compdesc").alias("imported_component"))
        .agg(F.count("*").alias("rows"), F.min("cmplid").alias("least_id"))
        .withColumnRenamed("odino", "cmplid")
    )
    return (
        feed_complaints.join(import_totals.hint("merge"), "cmplid")
        .groupBy("cmplid", *VEHICLE_KEY)
        .agg(
            F.sum("rows").alias("matching_rows"),
            F.min("least_id").alias("first_match"),
            F.bool_or(F.col("compdesc").eqNullSafe(F.col("imported_component"))).alias(
                "same_component"
            ),
        )
    )
