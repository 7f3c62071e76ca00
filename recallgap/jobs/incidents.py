"""Cleaning job that builds the incidents table from raw complaint rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallgap.operators.incidents import incidents_of
from recallgap.sources.store import Store


def build_incidents(store: Store, aliases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rebuild the `incidents` table and return it from the store. Complaints are not modified.

    The new version is committed only if its row totals reconcile with the complaint count.
    """
    complaints = store.complaints.read()
    draft = store.incidents.draft("cleaning")
    incidents_of(complaints, aliases, catalog).write.parquet(draft.path)
    incidents = store.incidents.read(draft)
    covered_count = incidents.agg(F.sum("complaint_rows")).first()[0] or 0
    expected_count = complaints.count()
    if covered_count != expected_count:
        raise ValueError(
            f"The incidents cover {covered_count} rows, but there are {expected_count} complaints"
        )
    store.incidents.commit(draft)
    return incidents
