"""Read bulk complaint dumps: Latin-1, pipe-delimited files, each with its own header.

Files are first loaded into a DataFrame of lines (`line_id`, `file_name`, `line_bytes`). Parsing runs
on that DataFrame, so one large file parallelizes as well as many small ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from recallgap.frames.columns import optimizer_barrier
from recallgap.frames.joins import with_join_hint
from recallgap.frames.ranking import compute_block_offsets
from recallgap.frames.scratch import materialize
from recallgap.functions.delimited import field_value, split_fields
from recallgap.functions.text import spreadsheet_count

ENCODING = "ISO-8859-1"

# Columns extracted from a dump. Their names are uppercase in the file header.
DUMP_COLUMNS = (
    "cmplid",
    "maketxt",
    "modeltxt",
    "yeartxt",
    "crash",
    "fire",
    "injured",
    "deaths",
    "compdesc",
    "ldate",
)
COUNT_COLUMNS = ("injured", "deaths")

# Parse statuses for a line.
HEADER = "header"
BLANK = "blank"
MALFORMED = "malformed"
MISSING_ID = "missing_id"
ACCEPTED = "accepted"


def dump_text(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read the files in a folder as lines of raw bytes, with source file metadata."""
    line = F.col("value").cast("binary")
    has_trailing_cr = F.substring(line, -1, 1) == F.lit(b"\r")
    escaped_name = F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
    return reader.text(folder, lineSep="\n").select(
        F.url_decode(escaped_name).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.when(has_trailing_cr, line.substr(F.lit(1), F.length(line) - 1))
        .otherwise(line)
        .alias("line_bytes"),
    )


def add_line_numbers(
    raw_df: DataFrame, file_order: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Assign a 1-based `line_id` to `dump_text` output, continuing across files in `file_order`.

    Avoids shuffling the lines by numbering within each input split and adding a per-split offset.
    """
    indexed_df = materialize(raw_df.withColumn("_row", F.monotonically_increasing_id()))
    split_key = [*file_order, "block_start"]
    offsets_df = with_join_hint(
        materialize(compute_block_offsets(indexed_df, split_key))
    )
    return indexed_df.join(offsets_df, split_key).select(
        (F.col("_row") + F.col("_shift")).alias("line_id"), "file_name", "line_bytes"
    )


def read_dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of dumps into a DataFrame of lines, numbered in file name order."""
    return add_line_numbers(dump_text(spark.read, folder))


def _split_line_fields() -> Column:
    return split_fields(F.decode("line_bytes", ENCODING))


def get_file_layouts(lines_df: DataFrame) -> DataFrame:
    """Return each file's header line ID, header field count and column indices."""
    first_lines_df = lines_df.groupBy("file_name").agg(
        F.min("line_id").alias("line_id")
    )
    headers_df = lines_df.join(
        with_join_hint(first_lines_df.select("line_id")), "line_id", "left_semi"
    )
    column_indices = (
        F.array_position("names", name.upper()).cast("int") - 1 for name in DUMP_COLUMNS
    )
    return headers_df.withColumn(
        "names", F.transform(_split_line_fields(), field_value)
    ).select(
        "file_name",
        F.col("line_id").alias("header_id"),
        F.array_size("names").alias("width"),
        F.array(*column_indices).alias("places"),
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into complaint columns and assign it a `status`.

    The first line of each file is its header. Fields that are empty, absent from the header or past
    the end of a short line are null, except for counts, which are 0 when missing or unparseable.
    A line is malformed if it has invalid quoting or more fields than the header.
    """
    layouts_df = with_join_hint(materialize(get_file_layouts(lines_df)))
    split_df = lines_df.join(layouts_df, "file_name").withColumn(
        "fields", optimizer_barrier(_split_line_fields())
    )
    parsed_df = split_df.withColumns(
        {
            name: field_value(F.get("fields", F.col("places")[index]))
            for index, name in enumerate(DUMP_COLUMNS)
        }
    )
    is_well_formed = (F.array_size("fields") <= F.col("width")).eqNullSafe(True)
    status = (
        F.when(F.col("line_id") == F.col("header_id"), HEADER)
        .when(F.length("line_bytes") == 0, BLANK)
        .when(~is_well_formed, MALFORMED)
        .when(F.col("cmplid").isNull(), MISSING_ID)
        .otherwise(ACCEPTED)
    )
    count_exprs = {
        name: F.zeroifnull(spreadsheet_count(F.col(name))) for name in COUNT_COLUMNS
    }
    return parsed_df.withColumns(count_exprs).select(
        "line_id", "file_name", "line_bytes", status.alias("status"), *DUMP_COLUMNS
    )


def get_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted complaint rows from `parse_lines` output. IDs are not deduplicated."""
    return parsed_df.where(F.col("status") == ACCEPTED).select(
        "line_id", "file_name", *DUMP_COLUMNS
    )
