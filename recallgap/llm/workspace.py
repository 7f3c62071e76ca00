"""Temporary storage for an operator's intermediate tables that survives executor loss."""

from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from recallgap.folders import TempFolderManager
from recallgap.frames.scratch import new_scratch_path
from recallgap.llm.tasks import configure_worker_path


class TempWorkspace:
    """A new folder under `spark.checkpoint.dir` that lasts for one `with` block.

    Parquet is smaller than a checkpoint and lets later steps read single columns. A result that
    must outlive the block has to be materialized before it ends.
    """

    def __init__(self, spark: SparkSession, name: str):
        configure_worker_path(spark)
        self._own = TempFolderManager(spark)
        self._folder = self._own.claim(new_scratch_path(spark, name))
        self._numbers = count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info) -> None:
        self._own.remove(self._folder)

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet and return a DataFrame that reads it back."""
        path = f"{self._folder}/{next(self._numbers)}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
