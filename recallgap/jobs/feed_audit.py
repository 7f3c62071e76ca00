"""Pre-ingest validation of both JSON feeds."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallgap.frames.columns import union_by_name
from recallgap.frames.scratch import materialize
from recallgap.jobs.state import get_exploded_id_lists
from recallgap.operators.feeds import IdCheck, audit_records, extract_weekly_records
from recallgap.sources.responses import Feed
from recallgap.sources.store import Store


def audit_feeds(
    store: Store, feeds: Mapping[Feed, DataFrame]
) -> tuple[DataFrame, list[IdCheck]]:
    """Audit all records in each feed's responses by week, and validate the feed's id field.

    Records without an id are published to `idless_records`. A warning is logged if none of a
    feed's records has an id, since that means the field has a different name.
    """
    state_ids = get_exploded_id_lists(store)
    audits = []
    missing_id_dfs = []
    checks = []
    for feed, responses in feeds.items():
        records = materialize(extract_weekly_records(responses, feed))
        seen_ids = (
            state_ids.where(F.col("state_key") == feed.seen_key)
            .select("seen_id")
            .toDF(feed.key)
        )
        audits.append(
            audit_records(
                records, store.sorted_keys(feed.table).all(), seen_ids, feed.key
            )
        )
        missing_id_dfs.append(records.where(F.col(feed.key) == ""))
        checks.append(IdCheck.of(feed, records))
        if checks[-1].field_is_missing:
            logging.getLogger(__name__).warning(checks[-1])
    store.idless_records.publish(union_by_name(missing_id_dfs), "audit")
    return union_by_name(audits), checks
