"""Command-line interface: one subcommand per job, plus `show` and `sql` for querying results."""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallgap import folders
from recallgap.functions.dates import utc_now
from recallgap.jobs import dumps, ingest
from recallgap.jobs.alert import enqueue_alert
from recallgap.jobs.bootstrap import bootstrap
from recallgap.jobs.feed_audit import audit_feeds
from recallgap.jobs.incidents import build_incidents
from recallgap.jobs.refresh import refresh_summaries
from recallgap.jobs.state import merge_state_writes
from recallgap.jobs.weekly import WeeklyRun
from recallgap.operators.state import get_data_freshness
from recallgap.operators.targets import COMPLAINT_TARGET_LIMIT, RECALL_TARGET_LIMIT
from recallgap.operators.totals import count_table_rows
from recallgap.plans.catalog import discover_plans
from recallgap.plans.dashboard import summary_table
from recallgap.plans.orders import get_sort_order
from recallgap.plans.stored import STORED_RESULTS, compare_refreshes, read_stored_result
from recallgap.plans.views import register_views
from recallgap.session import session_builder
from recallgap.sources import exports
from recallgap.sources.dumps import read_dump_lines
from recallgap.sources.lookups import (
    COMPLAINT_RETRY_POLICY,
    RECALL_RETRY_POLICY,
    Service,
)
from recallgap.sources.responses import COMPLAINT_FEED, RECALL_FEED, Feed
from recallgap.sources.retries import RetryPolicy, make_http_lookup
from recallgap.sources.store import BASE_TABLE_KEYS, Store
from recallgap.sources.tables import is_store, read_parquet, read_table, read_tables
from recallgap.sources.versions import VersionedFolder
from recallgap.streaming import ingest as streaming_ingest
from recallgap.streaming import monitor
from recallgap.streaming import summaries as streaming_summaries
from recallgap.streaming.landing import read_dump_stream, read_table_stream

Options = argparse.Namespace


def _spark() -> SparkSession:
    return session_builder().getOrCreate()


def _open_existing_store(options: Options) -> Store:
    """Open the store, failing if it is missing so a mistyped path does not create an empty one."""
    if not is_store(_spark(), options.store):
        raise FileNotFoundError(
            f"{options.store} is not a store; set it up with `bootstrap`"
        )
    return Store(_spark(), options.store)


def _read_parquet_table(path: str, table: str) -> DataFrame:
    return read_parquet(_spark(), path, table)


def _resolve_source(
    location: str, table: str, retry_policy: RetryPolicy
) -> ingest.Source:
    if location.startswith(("http://", "https://")):
        return Service(make_http_lookup(location), retry_policy)
    return _read_parquet_table(location, table)


def _get_complaint_source(options: Options) -> ingest.Source:
    return _resolve_source(
        options.complaint_source, "complaint_responses", COMPLAINT_RETRY_POLICY
    )


def _get_recall_source(options: Options) -> ingest.Source:
    return _resolve_source(
        options.recall_source, "recall_responses", RECALL_RETRY_POLICY
    )


def _get_recall_feed(options: Options) -> Feed:
    return replace(
        RECALL_FEED, id_field=options.campaign_field, per_vehicle=options.per_vehicle
    )


def _output_result(df: DataFrame, options: Options, order_by: Sequence = ()) -> None:
    if options.csv:
        print(exports.export_csv(df, options.csv, order_by))
    elif options.json:
        print(
            exports.export_json(df, options.json) or "No rows, so nothing was written."
        )
    else:
        (df.orderBy(*order_by) if order_by else df).show(options.rows, truncate=False)


def _parse_setting(plan_fn: Callable, assignment: str) -> tuple[str, object]:
    """Parse `name=value`, converting the value to the type of the matching `plan_fn` parameter."""
    name, _, text = assignment.partition("=")
    parameter = inspect.signature(plan_fn).parameters.get(name)
    if parameter is None or parameter.default is parameter.empty:
        raise SystemExit(f"{plan_fn.__name__} has no setting {name!r}")
    param_types = {parameter.annotation, *typing.get_args(parameter.annotation)}
    parsers = {
        Sequence[str]: lambda value: value.split(",") if value else [],
        datetime: datetime.fromisoformat,
        date: date.fromisoformat,
        int: int,
    }
    return name, next(
        (parse for type_, parse in parsers.items() if type_ in param_types), str
    )(text)


def _list(options: Options) -> None:
    """List the named results and their settings."""
    for name, plan_fn in discover_plans().items():
        settings = "".join(
            f" [{param}]" for param in list(inspect.signature(plan_fn).parameters)[2:]
        )
        print(f"{name}{settings}\n    {plan_fn.__doc__.splitlines()[0]}")


def _show(options: Options) -> None:
    """Compute a named result, and print or export it."""
    plan_fn = discover_plans()[options.name]
    settings = dict(_parse_setting(plan_fn, assignment) for assignment in options.set)
    result = plan_fn(_spark(), options.data_dir, **settings)
    _output_result(result, options, get_sort_order(options.name, result))


def _stored(options: Options) -> None:
    """Print or export a stored summary table or initial snapshot."""
    result = read_stored_result(_open_existing_store(options), options.table)
    _output_result(result, options, get_sort_order(options.table, result))


def _compare(options: Options) -> None:
    """Compare risk scores between two refreshes, by default the latest two."""
    result = compare_refreshes(
        _open_existing_store(options), options.earlier, options.later
    )
    _output_result(result, options, get_sort_order("compare_published_scores", result))


def _sql(options: Options) -> None:
    """Run Spark SQL over the tables and summaries."""
    register_views(_spark(), options.data_dir)
    _output_result(_spark().sql(options.query), options)


def _bootstrap(options: Options) -> None:
    """Initialize a store, importing any base tables found in a folder."""
    spark, source_tables = _spark(), {}
    if options.tables:
        for name in BASE_TABLE_KEYS:
            if folders.exists(spark, f"{options.tables}/{name}.parquet"):
                source_tables[name] = read_table(spark, options.tables, name)
        if not source_tables:
            raise SystemExit(
                f"{options.tables} holds none of {', '.join(BASE_TABLE_KEYS)}"
            )
    bootstrap(Store(spark, options.store), source_tables, options.run_time).show(
        truncate=False
    )


def _audit_dumps(options: Options) -> None:
    """Audit every line in a folder of dump files and quarantine invalid lines."""
    store = _open_existing_store(options)
    lines = read_dump_lines(store.spark, options.dumps)
    audit = dumps.audit_dumps(lines, store.complaints.read(), store.quarantine)
    _output_result(audit, options, [F.asc("file_name")])


def _load_dumps(options: Options) -> None:
    """Insert new complaints from a folder of dump files."""
    print(
        f"Inserted {dumps.load_dump_folder(_open_existing_store(options), options.dumps).inserted} complaints."
    )


def _sync(options: Options) -> None:
    """Insert all new complaints from landed responses, falling back to the dump files."""
    responses = _read_parquet_table(options.responses, "complaint_responses")
    load = dumps.full_sync(
        _open_existing_store(options),
        responses,
        read_dump_lines(_spark(), options.dumps),
    )
    print(f"Inserted {load.inserted} complaints.")


def _print_load_report(load: ingest.FeedLoad) -> None:
    print(f"Inserted {load.inserted} {load.feed.table}.")
    if (id_check := load.check_ids()).without_id:
        print(id_check)


def _ingest_complaints(options: Options) -> None:
    """Ingest new complaints for the top vehicles."""
    load = ingest.ingest_complaints(
        _open_existing_store(options),
        _get_complaint_source(options),
        options.run_time,
        options.complaint_vehicles,
    )
    _print_load_report(load)


def _ingest_recalls(options: Options) -> None:
    """Ingest new recall campaigns for the top vehicles."""
    load = ingest.ingest_recalls(
        _open_existing_store(options),
        _get_recall_source(options),
        options.run_time,
        options.recall_vehicles,
        _get_recall_feed(options),
    )
    _print_load_report(load)


def _backfill_recalls(options: Options) -> None:
    """Backfill recalls from landed responses, with one row per campaign and affected vehicle."""
    responses = _read_parquet_table(options.recall_responses, "recall_responses")
    load = ingest.backfill_recalls(
        _open_existing_store(options), responses, _get_recall_feed(options)
    )
    print(f"Inserted {load.inserted} recalls.")


def _audit_feeds(options: Options) -> None:
    """Audit every landed record in both feeds and quarantine records with no id."""
    responses_by_feed = {
        COMPLAINT_FEED: _read_parquet_table(options.responses, "complaint_responses"),
        _get_recall_feed(options): _read_parquet_table(
            options.recall_responses, "recall_responses"
        ),
    }
    audit, checks = audit_feeds(_open_existing_store(options), responses_by_feed)
    _output_result(audit, options, get_sort_order("feed_record_audit", audit))
    print(*checks, sep="\n")


def _build_incidents(options: Options) -> None:
    """Clean the stored complaints and build the incidents table."""
    lookup_tables = read_tables(
        _spark(), options.names, "make_aliases", "model_catalog"
    )
    print(
        f"The store has {build_incidents(_open_existing_store(options), *lookup_tables).count()} incidents."
    )


def _merge_state(options: Options) -> None:
    """Merge a Parquet table of key/value writes into the job state."""
    state = merge_state_writes(
        _open_existing_store(options),
        _read_parquet_table(options.writes, "state_writes"),
    )
    print(f"The state has {state.count()} keys.")


def _refresh(options: Options) -> None:
    """Rebuild and publish the summary tables."""
    count_table_rows(refresh_summaries(_open_existing_store(options))).show(
        truncate=False
    )


def _alert(options: Options) -> None:
    """Enqueue an alert in the outbox if the highest-risk vehicles changed."""
    scores = summary_table(_spark(), options.store, "vehicle_risk_scores")
    alert = enqueue_alert(
        _open_existing_store(options), scores, options.run_time
    ).rows.first()
    print(alert["message"] if alert else "Nothing new to alert about.")


def _weekly(options: Options) -> None:
    """Ingest both feeds, refresh and alert. Rerun with the same run time to resume."""
    print(f"Run time: {options.run_time.isoformat()}")
    WeeklyRun(
        _open_existing_store(options),
        _get_complaint_source(options),
        _get_recall_source(options),
        options.run_time,
        options.complaint_vehicles,
        options.recall_vehicles,
        _get_recall_feed(options),
    ).run().show(truncate=False)


def _status(options: Options) -> None:
    """Show each table's version count and latest version label, plus data freshness."""
    store = _open_existing_store(options)
    for table in [*vars(store).values(), *store.live_tables().values()]:
        if isinstance(table, VersionedFolder) and (versions := table.versions()):
            name = table.path.removeprefix(f"{store.root}/")
            print(f"{name}: {len(versions)} written, the last for {versions[-1].label}")
    get_data_freshness(store.etl_state.read()).orderBy("state_key").show(truncate=False)


# Maps each job name to its streaming function and its source tables, one per landing folder.
_STREAMING_JOBS = {
    "complaints": (streaming_ingest.stream_feed, ["complaint_responses"]),
    "recalls": (streaming_ingest.stream_feed, ["recall_responses"]),
    "dumps": (streaming_ingest.stream_dumps, ["dumps"]),
    "state": (streaming_ingest.stream_state_writes, ["state_writes"]),
    "risk-scores": (streaming_summaries.stream_risk_scores, ["complaints", "recalls"]),
    "risk-alerts": (monitor.stream_risk_alerts, ["complaints"]),
    "monitor": (
        monitor.stream_safety_monitor,
        ["complaint_responses", "recall_responses"],
    ),
    "complaint-trends": (streaming_summaries.stream_complaint_trends, ["complaints"]),
    "component-costs": (streaming_summaries.stream_component_costs, ["complaints"]),
}


def _stream(options: Options) -> None:
    """Run a streaming job over landing folders, resuming from its checkpoint in the store."""
    job, tables = _STREAMING_JOBS[options.job]
    if len(options.folders) != len(tables):
        raise SystemExit(
            f"{options.job} watches one folder for each of: {', '.join(tables)}"
        )
    streams = [
        (
            read_dump_stream(_spark(), folder, options.files_per_batch)
            if table == "dumps"
            else read_table_stream(_spark(), folder, table, options.files_per_batch)
        )
        for folder, table in zip(options.folders, tables)
    ]
    recall_args = [_get_recall_feed(options)]
    feed_args = {
        "complaints": [COMPLAINT_FEED],
        "recalls": recall_args,
        "monitor": recall_args,
    }
    query = job(
        *streams,
        _open_existing_store(options),
        *feed_args.get(options.job, []),
        every=options.every,
    )
    query.awaitTermination()


def _vehicle_count(text: str) -> int | None:
    return None if text == "all" else int(text)


def _build_parser() -> argparse.ArgumentParser:
    source_help = "a service URL to poll, or a Parquet table of landed responses"
    count_spec = {
        "type": _vehicle_count,
        "metavar": "N|all",
        "help": "how many vehicles to poll",
    }
    arg_specs = {
        "store": {"help": "the store's folder"},
        "data_dir": {"help": "a store, or a folder of <table>.parquet"},
        "name": {
            "choices": discover_plans(),
            "metavar": "name",
            "help": "see the list command",
        },
        "query": {},
        "dumps": {"help": "a folder of complaint dump files"},
        "responses": {"help": "a Parquet table of landed complaint responses"},
        "recall_responses": {"help": "a Parquet table of landed recall responses"},
        "names": {
            "help": "a folder with make_aliases.parquet and model_catalog.parquet"
        },
        "table": {"choices": STORED_RESULTS},
        "writes": {},
        "complaint_source": {"help": source_help},
        "recall_source": {"help": source_help},
        "job": {"choices": _STREAMING_JOBS},
        "folders": {
            "nargs": "+",
            "help": "where files land; of two, complaints come first",
        },
        "--tables": {
            "metavar": "FOLDER",
            "help": "a folder of <table>.parquet to import",
        },
        "--run-time": {
            "type": datetime.fromisoformat,
            "default": utc_now(),
            "help": "ISO, UTC",
        },
        "--complaint-vehicles": {**count_spec, "default": COMPLAINT_TARGET_LIMIT},
        "--recall-vehicles": {**count_spec, "default": RECALL_TARGET_LIMIT},
        "--campaign-field": {
            "default": RECALL_FEED.id_field,
            "help": "a recall record's id field",
        },
        "--per-vehicle": {
            "action": "store_true",
            "help": "store a campaign for each vehicle",
        },
        "--earlier": {
            "type": int,
            "metavar": "N",
            "help": "a folder number under summaries",
        },
        "--later": {"type": int, "metavar": "N"},
        "--every": {"help": "keep running at an interval such as '5 minutes'"},
        "--files-per-batch": {"type": int},
        "--set": {"action": "append", "default": [], "metavar": "NAME=VALUE"},
        "--rows": {"type": int, "default": 50, "help": "how many rows to print"},
        "--csv": {
            "metavar": "FOLDER",
            "help": "export all rows as CSV instead of printing",
        },
        "--json": {
            "metavar": "FOLDER",
            "help": "export all rows as JSON instead of printing",
        },
    }
    commands = {
        _list: "",
        _show: "name data_dir --set --rows --csv --json",
        _stored: "table store --rows --csv --json",
        _compare: "store --earlier --later --rows --csv --json",
        _sql: "data_dir query --rows --csv --json",
        _bootstrap: "store --tables --run-time",
        _audit_dumps: "store dumps --rows --csv --json",
        _load_dumps: "store dumps",
        _sync: "store responses dumps",
        _ingest_complaints: "store complaint_source --run-time --complaint-vehicles",
        _ingest_recalls: "store recall_source --run-time --recall-vehicles --campaign-field"
        " --per-vehicle",
        _backfill_recalls: "store recall_responses --campaign-field",
        _audit_feeds: "store responses recall_responses --campaign-field --rows --csv --json",
        _build_incidents: "store names",
        _merge_state: "store writes",
        _refresh: "store",
        _alert: "store --run-time",
        _weekly: "store complaint_source recall_source --run-time --complaint-vehicles"
        " --recall-vehicles --campaign-field --per-vehicle",
        _status: "store",
        _stream: "job store folders --every --files-per-batch --campaign-field --per-vehicle",
    }
    parser = argparse.ArgumentParser(prog="recallgap", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arg_names in commands.items():
        subparser = subparsers.add_parser(
            handler.__name__.strip("_").replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(handler=handler, per_vehicle=False)
        for name in arg_names.split():
            subparser.add_argument(name, **arg_specs[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    try:
        options.handler(options)
    except FileNotFoundError as exc:
        raise SystemExit(str(exc)) from None
