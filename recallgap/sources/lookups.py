"""Poll a service from the executors for each vehicle in a DataFrame."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recallgap.frames.dedup import last_per_key
from recallgap.schemas import RECALL_RESPONSES, REQUEST_VEHICLE_KEY
from recallgap.sources import retries
from recallgap.sources.responses import result_count
from recallgap.sources.retries import LookupFn, RetryPolicy, lookup_with_retries
from recallgap.sources.versions import SnapshotTable

# Pickle the retry module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(retries)

# `succeeded` is evaluated once, at request time, and persisted with each attempt.
ATTEMPTS_SCHEMA = (
    StructType([*RECALL_RESPONSES]).add("error", "string").add("succeeded", "boolean")
)

# Complaint lookups get one attempt per vehicle; recall lookups get up to three.
COMPLAINT_RETRY_POLICY = RetryPolicy(tries=1, spacing=0.05)
RECALL_RETRY_POLICY = RetryPolicy()


@dataclass(frozen=True)
class Service:
    """A service to poll, defined by a caller-supplied lookup function and a retry policy."""

    lookup: LookupFn
    policy: RetryPolicy = RECALL_RETRY_POLICY

    def poll(self, requests_df: DataFrame, landing_table: SnapshotTable) -> DataFrame:
        """Poll the service and return one response row per attempt, including failures.

        `requests_df` must have `position`, `make`, `model` and `model_year`, plus any other columns
        the lookup needs. Responses are persisted to `landing_table` and read back, so downstream
        steps and restarts don't resend requests. Only a task lost mid-run repeats its requests.
        """
        lookup = self.lookup
        policy = self.policy
        schema = to_arrow_schema(ATTEMPTS_SCHEMA)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for vehicle in batch.to_pylist():
                    yield pa.RecordBatch.from_pylist(
                        list(lookup_with_retries(lookup, vehicle, policy)), schema
                    )

        if landing_table.latest() is None:
            partitioned_df = requests_df.repartition(
                policy.concurrency, *REQUEST_VEHICLE_KEY
            )
            landing_table.publish(
                partitioned_df.mapInArrow(fetch_partition, ATTEMPTS_SCHEMA), "answers"
            )
        return landing_table.read()


def summarize_lookup_attempts(attempts_df: DataFrame) -> DataFrame:
    """Return the attempt count (`tries`), final outcome and result count for each polled vehicle.

    A failed lookup has a null `result_count`, which distinguishes it from an empty result.
    """
    succeeded = F.col("succeeded")
    outcomes_df = attempts_df.select(
        *REQUEST_VEHICLE_KEY,
        F.col("attempt").alias("tries"),
        succeeded,
        F.when(succeeded, F.col("response_id")).alias("response_id"),
        F.when(succeeded, F.coalesce(result_count(), F.lit(0))).alias("result_count"),
    )
    return last_per_key(outcomes_df, REQUEST_VEHICLE_KEY, ["tries"])
