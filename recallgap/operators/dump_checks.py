"""Line-level audits of complaint dump files and reconciliation against stored complaints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallgap.frames.columns import union_by_name
from recallgap.frames.dedup import last_per_key, anti_join_known
from recallgap.frames.joins import prefilter_by_keys
from recallgap.frames.scratch import materialize
from recallgap.functions.text import null_if_empty
from recallgap.sources import dumps

_UNSTORED, _NEW = "unstored", "new"


def _sum_lines_with_status(*statuses: str) -> Column:
    return F.zeroifnull(F.sum(F.when(F.col("status").isin(*statuses), F.col("lines"))))


def _sum_data_lines() -> Column:
    return _sum_lines_with_status(
        dumps.BLANK, dumps.MALFORMED, dumps.MISSING_ID, dumps.ACCEPTED
    )


def _to_status_counts(
    df: DataFrame, status: Column | str, line_count: Column | int = 1
) -> DataFrame:
    return df.select(
        "file_name", F.lit(status).alias("status"), F.lit(line_count).alias("lines")
    )


def audit_lines(parsed_lines: DataFrame, complaints: DataFrame) -> DataFrame:
    """Count blank, malformed, missing-ID, already stored, duplicate and new data lines per file."""
    occurrences = (
        parsed_lines.where(F.col("status") == dumps.ACCEPTED)
        .groupBy("cmplid", "file_name")
        .agg(F.count("*").alias("lines"), F.min("line_id").alias("first_line"))
    )
    unstored = materialize(anti_join_known(occurrences, complaints, ["cmplid"]))
    new_ids = unstored.groupBy("cmplid").agg(
        F.min_by("file_name", "first_line").alias("file_name")
    )
    status_counts = union_by_name(
        [
            _to_status_counts(parsed_lines, F.col("status")),
            _to_status_counts(unstored, _UNSTORED, F.col("lines")),
            _to_status_counts(new_ids, _NEW),
        ]
    )
    return status_counts.groupBy("file_name").agg(
        _sum_data_lines().alias("data_lines"),
        _sum_lines_with_status(dumps.BLANK).alias("blank_lines"),
        _sum_lines_with_status(dumps.MALFORMED).alias("malformed_lines"),
        _sum_lines_with_status(dumps.MISSING_ID).alias("missing_id_lines"),
        (
            _sum_lines_with_status(dumps.ACCEPTED) - _sum_lines_with_status(_UNSTORED)
        ).alias("stored_lines"),
        (_sum_lines_with_status(_UNSTORED) - _sum_lines_with_status(_NEW)).alias(
            "repeated_lines"
        ),
        _sum_lines_with_status(_NEW).alias("new_lines"),
    )


def get_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return lines that are malformed or missing an ID, with the rejection `reason`."""
    rejected = parsed_lines.where(
        F.col("status").isin(dumps.MALFORMED, dumps.MISSING_ID)
    )
    return rejected.select(
        "line_id", "file_name", F.col("status").alias("reason"), "line_bytes"
    )


def build_load_log(parsed_lines: DataFrame, inserted: DataFrame) -> DataFrame:
    """Count data lines, accepted lines and inserted rows per file."""
    status_counts = union_by_name(
        [
            _to_status_counts(parsed_lines, F.col("status")),
            _to_status_counts(inserted, _NEW),
        ]
    )
    return status_counts.groupBy("file_name").agg(
        _sum_data_lines().alias("data_lines"),
        _sum_lines_with_status(dumps.ACCEPTED).alias("accepted_lines"),
        _sum_lines_with_status(_NEW).alias("inserted_rows"),
    )


def file_store_differences(parsed_lines: DataFrame, complaints: DataFrame) -> DataFrame:
    """Return one row per stored complaint and column that differs from the latest dump line.

    Loads are insert-only, so these corrections never reach the table. Stored values are
    normalized to match dump parsing: empty strings become null and null counts become 0.
    """
    compare_cols = [name for name in dumps.DUMP_COLUMNS if name != "cmplid"]
    latest = last_per_key(
        dumps.get_accepted_rows(parsed_lines).drop("file_name"), ["cmplid"], ["line_id"]
    )
    file_records = materialize(
        latest.select("cmplid", F.struct(*compare_cols).alias("line"))
    )

    def build_comparison_struct(name: str) -> Column:
        stored_value = (
            F.zeroifnull(name)
            if name in dumps.COUNT_COLUMNS
            else null_if_empty(F.col(name))
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            stored_value.cast("string").alias("stored_value"),
            F.col("line")[name].cast("string").alias("file_value"),
        )

    return (
        prefilter_by_keys(complaints, file_records.select("cmplid"))
        .join(file_records.hint("merge"), "cmplid")
        .select(
            "cmplid", F.inline(F.array(*map(build_comparison_struct, compare_cols)))
        )
        .where(~F.col("stored_value").eqNullSafe(F.col("file_value")))
    )
