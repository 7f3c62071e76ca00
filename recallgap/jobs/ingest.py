"""Incremental ingest from the complaint and recall services.

Rows are written first, and the ingest state (seen ids, fetch time, counter) is then derived from
them. A failure between the two steps loses no data: the next run applies the pending state updates
exactly once.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallgap.frames.dedup import get_new_rows, anti_join_known
from recallgap.frames.scratch import materialize
from recallgap.functions.dates import to_naive_utc
from recallgap.jobs.rollup import read_complaint_aggregates
from recallgap.jobs.state import get_exploded_id_lists
from recallgap.operators import targets as targeting
from recallgap.operators.feeds import IdCheck
from recallgap.operators.state import advance_recall_state
from recallgap.session import run_concurrently
from recallgap.sources.lookups import Service
from recallgap.sources.responses import (
    ARRIVAL_ORDER_COLUMNS,
    COMPLAINT_FEED,
    RECALL_FEED,
    Feed,
    extract_raw_recall_records,
)
from recallgap.sources.store import Store
from recallgap.sources.versions import AppendResult

# Either previously fetched responses or a service to poll for them.
Source = DataFrame | Service

_RUN_ID_FORMAT = "%Y%m%dT%H%M%S"
_FEED_LABEL_PREFIX = "feed-"
# Keep the first record per id, ordered by the requested vehicle's rank and then by arrival.
_DEDUP_ORDER = ("position", *ARRIVAL_ORDER_COLUMNS)


@dataclass(frozen=True)
class FeedLoad(AppendResult):
    """The rows inserted by an ingest, along with the source responses."""

    feed: Feed
    responses: DataFrame

    def check_ids(self) -> IdCheck:
        """Count the records dropped because of a missing id."""
        return IdCheck.of(self.feed, self.feed.all_records(self.responses))


def make_run_id(run_time: datetime) -> str:
    """Return the id of a run in the store. Reusing the same `run_time` resumes that run."""
    return to_naive_utc(run_time).strftime(_RUN_ID_FORMAT)


def read_stored_identities(store: Store, feed: Feed) -> DataFrame:
    """Return the deduplication key (`feed.identity`) of every row in the feed's table."""
    if feed.per_vehicle:
        return store.base_table(feed.table).read().select(*feed.identity)
    return store.sorted_keys(feed.table).all()


def known_ids(store: Store, feed: Feed) -> DataFrame:
    """Return the keys to skip on insert: stored keys plus the ids listed as seen in the state.

    The seen-id lists have no vehicle information, so they are ignored for per-vehicle feeds.
    """
    stored_keys = read_stored_identities(store, feed)
    if feed.per_vehicle:
        return stored_keys
    seen_ids = get_exploded_id_lists(store).where(F.col("state_key") == feed.seen_key)
    return stored_keys.unionByName(seen_ids.select(F.col("seen_id").alias(feed.key)))


def append_new_rows(
    store: Store, feed: Feed, rows: DataFrame, order_by: Sequence[str], label: str
) -> AppendResult:
    """Append the first row by `order_by` for each key not already in the feed's table."""
    store.sorted_keys(feed.table).catch_up()
    new_rows = get_new_rows(
        rows, read_stored_identities(store, feed), feed.identity, order_by
    )
    return store.base_table(feed.table).append(new_rows, label)


def _get_or_create_targets(
    store: Store,
    feed: Feed,
    run_time: datetime,
    choose: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the run's targets, persisted on first use because its own inserts could change them."""
    targets_table = store.run_table(make_run_id(run_time), f"{feed.table}_targets")
    if targets_table.latest() is None:
        targets_table.publish(choose(read_complaint_aggregates(store)), "targets")
    return targets_table.read()


def _ingest_records(
    store: Store,
    feed: Feed,
    source: Source,
    run_time: datetime,
    choose_targets: Callable[[DataFrame], DataFrame],
) -> FeedLoad:
    store.sorted_keys(feed.table).catch_up()
    get_targets = partial(_get_or_create_targets, store, feed, run_time, choose_targets)
    targets, known_keys = run_concurrently(
        store.spark, [get_targets, partial(known_ids, store, feed)]
    )
    if isinstance(source, Service):
        landing_table = store.run_table(
            make_run_id(run_time), f"{feed.table}_responses"
        )
        source = source.poll(
            targeting.rename_to_request_columns(targets), landing_table
        )
    responses = targeting.match_responses_to_targets(targets, source)
    rows = feed.rows(responses, keep=_DEDUP_ORDER)
    new_rows = get_new_rows(rows, known_keys, feed.identity, _DEDUP_ORDER)
    result = store.base_table(feed.table).append(
        new_rows, _FEED_LABEL_PREFIX + make_run_id(run_time)
    )
    load = FeedLoad(result.rows, result.inserted, feed, responses)
    if not load.inserted and (check := load.check_ids()).field_is_missing:
        logging.getLogger(__name__).warning(check)
    return load


def store_complaints(
    store: Store,
    source: Source,
    run_time: datetime,
    vehicles: int | None = targeting.COMPLAINT_TARGET_LIMIT,
    feed: Feed = COMPLAINT_FEED,
) -> FeedLoad:
    """Insert new complaints for the top scored `vehicles` by complaint count. Call `settle` next."""
    choose = partial(targeting.complaint_targets, n=vehicles)
    return _ingest_records(store, feed, source, run_time, choose)


def store_recalls(
    store: Store,
    source: Source,
    run_time: datetime,
    vehicles: int | None = targeting.RECALL_TARGET_LIMIT,
    feed: Feed = RECALL_FEED,
) -> FeedLoad:
    """Insert new campaigns for the top `vehicles` by complaint count. Call `settle` next."""
    choose = partial(targeting.recall_targets, n=vehicles)
    return _ingest_records(store, feed, source, run_time, choose)


def settle(store: Store) -> None:
    """Apply the pending state updates for all stored feed loads.

    Each write is labelled with its source load, which makes this idempotent. The seen ids are
    written last and act as the load's commit marker.
    """
    committed_labels = store.seen_ids.labels()
    for feed in (COMPLAINT_FEED, RECALL_FEED):
        table = store.base_table(feed.table)
        for load in table.versions():
            label = f"{feed.table}-{load.number}"
            if label in committed_labels or not load.label.startswith(
                _FEED_LABEL_PREFIX
            ):
                continue
            rows = table.read([load])
            if feed is RECALL_FEED and label not in store.etl_state.labels():
                run_time = datetime.strptime(
                    load.label.removeprefix(_FEED_LABEL_PREFIX), _RUN_ID_FORMAT
                )
                updated_state = advance_recall_state(
                    store.etl_state.read(), rows.count(), run_time
                )
                store.etl_state.publish(updated_state, label)
            store.seen_ids.append(feed.as_seen_ids(rows), label)


def ingest_complaints(
    store: Store,
    source: Source,
    run_time: datetime,
    vehicles: int | None = targeting.COMPLAINT_TARGET_LIMIT,
    feed: Feed = COMPLAINT_FEED,
) -> FeedLoad:
    """Run `store_complaints`, then mark the inserted ids as seen."""
    load = store_complaints(store, source, run_time, vehicles, feed)
    settle(store)
    return load


def ingest_recalls(
    store: Store,
    source: Source,
    run_time: datetime,
    vehicles: int | None = targeting.RECALL_TARGET_LIMIT,
    feed: Feed = RECALL_FEED,
) -> FeedLoad:
    """Run `store_recalls`, then mark the ids as seen and update the fetch time and counter."""
    load = store_recalls(store, source, run_time, vehicles, feed)
    settle(store)
    return load


def backfill_recalls(
    store: Store, responses: DataFrame, feed: Feed = RECALL_FEED
) -> AppendResult:
    """Insert a row for every (campaign, vehicle) pair in the responses that is not already stored.

    Returned rows have a `new_campaign` flag, true if the campaign was not yet stored for any vehicle.
    """
    feed, existing_campaigns = (
        replace(feed, per_vehicle=True),
        store.sorted_keys(feed.table).all(),
    )
    result = append_new_rows(
        store, feed, feed.rows(responses), ARRIVAL_ORDER_COLUMNS, "backfill"
    )
    new_campaigns = anti_join_known(
        result.rows.select(feed.key).distinct(), existing_campaigns, [feed.key]
    )
    flagged_rows = result.rows.join(
        new_campaigns.withColumn("new_campaign", F.lit(True)), feed.key, "left"
    )
    return AppendResult(flagged_rows.fillna(False, "new_campaign"), result.inserted)


def get_pending_recall_records(
    store: Store,
    responses: DataFrame,
    vehicles: int | None = targeting.RECALL_TARGET_LIMIT,
    feed: Feed = RECALL_FEED,
) -> DataFrame:
    """Return the raw service records that a recall ingest would currently insert."""
    targets = materialize(
        targeting.recall_targets(read_complaint_aggregates(store), vehicles)
    )
    records = extract_raw_recall_records(
        targeting.match_responses_to_targets(targets, responses), _DEDUP_ORDER, feed
    )
    new_records = get_new_rows(
        records, known_ids(store, feed), [feed.key], _DEDUP_ORDER
    )
    return new_records.select(feed.id_field, *feed.fields)
