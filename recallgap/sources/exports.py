"""CSV and JSON snapshot exports for external tools.

The latest export is always in the `current` subfolder. A new export is written to a staging folder
and then renamed into place. Nothing under the caller's folder is ever deleted: the previous export
is archived under `_earlier`, which readers ignore because of its leading underscore.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.types import StructType

from recallgap import folders
from recallgap.frames.scratch import materialize
from recallgap.functions.dates import utc_now
from recallgap.sources.versions import create_empty_df

CURRENT_DIR = "current"
# Marker file that identifies a folder as an export written by this library.
_EXPORT_MARKER = "_EXPORT"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# The CSV reader converts values equal to `nullValue` to null, and the default is the empty string.
# To preserve empty strings, use a sentinel that won't appear in the data: a Unicode noncharacter.
_SENTINEL_CHAR = chr(0xFDD0)


def _publish_export(spark: SparkSession, writer: DataFrameWriter, folder: str) -> str:
    current_path = f"{folder}/{CURRENT_DIR}"
    export_id = f"{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    current_exists = folders.exists(spark, current_path)
    if current_exists and not folders.exists(spark, f"{current_path}/{_EXPORT_MARKER}"):
        raise FileExistsError(
            f"{current_path} is not an earlier export, so it will not be replaced"
        )
    staging_path = f"{folder}/_draft-{export_id}"
    writer.save(staging_path)
    folders.write_text_file(spark, f"{staging_path}/{_EXPORT_MARKER}")
    if current_exists:
        folders.rename(spark, current_path, f"{folder}/_earlier/until-{export_id}")
    folders.rename(spark, staging_path, current_path)
    return current_path


def export_csv(rows: DataFrame, folder: str, order: Sequence[Column] = ()) -> str:
    """Write UTF-8 CSV with a lowercase header and minimal quoting, and return the output path.

    Nulls are written as empty fields and empty strings as "". Rows are sorted by `order` across
    part files.
    """
    output_df = (rows.orderBy(*order) if order else rows).toDF(
        *map(str.lower, rows.columns)
    )
    return _publish_export(
        rows.sparkSession, output_df.write.format("csv").options(**_CSV_OPTIONS), folder
    )


def export_json(rows: DataFrame, folder: str) -> str | None:
    """Write JSON Lines and return the output path. For empty input, write nothing and return None."""
    rows = materialize(rows)
    if rows.isEmpty():
        return None
    return _publish_export(rows.sparkSession, rows.write.format("json"), folder)


def _read_current_export(
    spark: SparkSession, folder: str, schema: StructType, reader: DataFrameReader
) -> DataFrame:
    path = f"{folder}/{CURRENT_DIR}"
    if not folders.exists(spark, path):
        return create_empty_df(spark, schema)
    return reader.schema(schema).load(path)


def read_csv_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the current CSV export losslessly, or return an empty DataFrame if there is none."""
    reader = spark.read.format("csv").options(
        **_CSV_OPTIONS,
        multiLine=True,
        lineSep="\n",
        nullValue=_SENTINEL_CHAR,
        mode="FAILFAST",
    )
    return _read_current_export(spark, folder, schema, reader)


def read_json_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the current JSON export, or return an empty DataFrame if there is none."""
    return _read_current_export(
        spark, folder, schema, spark.read.format("json").option("mode", "FAILFAST")
    )
