"""Load feeds, refresh the warehouse, build dashboards, draft outreach and run streams."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dealmill.errors import JobError
from dealmill.functions.dates import resolve_snapshot_time
from dealmill.insights.waterfall import open_amount_waterfall
from dealmill.models.reps import ROSTER_SCHEMA
from dealmill.models.staging import CLEANERS
from dealmill.operators.joins import union_all
from dealmill.outreach.batch import (
    publish_search_briefings,
    summarize_search_briefings,
    draft_emails_for_searches,
)
from dealmill.outreach.context import paginate_briefings, briefings
from dealmill.outreach.drafts import Templates
from dealmill.plans.call_documents import load_call_documents
from dealmill.plans.catalog import (
    describe_relations,
    publish_mart_folders,
    query_warehouse,
)
from dealmill.plans.dashboards import store_reports, describe_stored_reports
from dealmill.plans.erasure import erase
from dealmill.plans.export import export_warehouse
from dealmill.plans.history import History
from dealmill.plans.indexing import publish_search_indexes, get_warehouse_resolver
from dealmill.plans.ingest import audit_load, load_feeds
from dealmill.plans.load_gate import LoadGate, load_log
from dealmill.plans.mart_checks import MartChecks
from dealmill.plans.optional_feeds import OptionalFeeds
from dealmill.plans.rebuild import rebuild, describe_stored_results
from dealmill.plans.refresh import (
    merge_into_marts,
    describe_published_relations,
    refresh,
)
from dealmill.plans.warehouse import Warehouse
from dealmill.quality.checks import check_report, check_violations
from dealmill.quality.reconciliation import reconcile
from dealmill.quality.rules import (
    ENTITY_KEY_RULES,
    OPTIONAL_FEED_RULES,
    RULES,
    WORKBOOK_KEY_RULES,
)
from dealmill.search.matching import PreparedSearches
from dealmill.search.resolution import Resolver
from dealmill.session import build_session
from dealmill.sources.audit import table_sizes
from dealmill.sources.csv_feeds import read_csv
from dealmill.sources.feeds import FEED_SCHEMAS
from dealmill.sources.folders import Folder
from dealmill.sources.literals import literal_table
from dealmill.sources.plain_store import PlainStore
from dealmill.sources.store import TableStore
from dealmill.streaming.deals import start_deal_upsert
from dealmill.streaming.event_time import DealJob, EventTimeJob
from dealmill.streaming.events import EventLanding, start_event_ingest
from dealmill.streaming.followups import StageFollowups
from dealmill.streaming.leads import start_lead_engagement
from dealmill.streaming.runner import Inbox
from dealmill.streaming.sessions import ProductSessions
from dealmill.streaming.stalls import StalledDeals
from dealmill.streaming.upserts import Delivery
from dealmill.streaming.usage import merge_usage, start_usage_stream

log = logging.getLogger(__name__)

_BLOCKING_RULES = {"all": RULES, "entity-keys": ENTITY_KEY_RULES, "none": ()}
_OPTIONAL_BLOCKING_RULES = {
    "all": OPTIONAL_FEED_RULES,
    "entity-keys": WORKBOOK_KEY_RULES,
    "none": (),
}
_QUERY_PACKAGES = (
    "models",
    "quality",
    "reports",
    "plans",
    "search",
    "outreach",
    "insights",
    "scoring",
)
_MAX_DISPLAY_ROWS = 60

_OPTIONS = {
    "--warehouse": {"required": True, "help": "the warehouse's location"},
    "--feeds": {
        "required": True,
        "help": "the folder that holds a file or folder <feed>.csv per feed",
    },
    "--data": {
        "required": True,
        "help": "the folder that holds a file or folder <feed>.parquet per feed",
    },
    "--extracts": {"required": True, "help": "the location of the extracts"},
    "--store": {
        "required": True,
        "help": "the location of the tables that this job keeps",
    },
    "--inbox": {"required": True, "help": "the folder in which Parquet files arrive"},
    "--out": {
        "help": "write the result as Parquet to this new folder instead of showing its first rows"
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the snapshot time, like 2025-01-01T00:00; by default now",
    },
    "--block": {
        "choices": _BLOCKING_RULES,
        "default": "all",
        "help": "the checks that must pass (default: all)",
    },
    "--roster": {
        "help": "a CSV file of owner_id,rep_name; by default the reps are the owners of accounts"
    },
    "--only": {
        "nargs": "+",
        "metavar": "FEED",
        "help": "load just these feeds; unknown ones get deduced types",
    },
    "--infer": {
        "action": "store_true",
        "help": "deduce column types instead of using the declared ones",
    },
    "--gate": {
        "action": "store_const",
        "const": LoadGate(),
        "help": "refuse feeds too unlike their last load",
    },
    "--violations": {
        "action": "store_true",
        "help": "list the offending values instead of counting them",
    },
    "--segment": {
        "default": "%",
        "help": "the pattern of the segments in the deal list",
    },
    "--searches": {"help": "a Parquet table with a search_text column"},
    "--templates": {"help": "a JSON file that replaces parts of the wording"},
    "--accounts": {
        "help": "a Parquet table with an account_id column; by default all accounts"
    },
    "--page-size": {
        "type": int,
        "help": "give only the lists, in records of at most so many entries each",
    },
    "--every": {"help": "keep running and look for files this often, like '1 minute'"},
    "--files-per-batch": {
        "type": int,
        "default": Inbox.files_per_batch,
        "help": "the most files in a micro-batch",
    },
    "--calls-inbox": {
        "required": True,
        "help": "the folder in which Parquet files of calls arrive",
    },
    "--days": {
        "type": int,
        "help": "how long a deal may rest (default: 30) or wait for a call (default: 7)",
    },
    "--gap": {
        "type": lambda text: timedelta(minutes=float(text)),
        "help": "the minutes of silence that end a session",
    },
    "--lateness": {
        "type": lambda text: timedelta(float(text)),
        "help": "the days that a row may arrive out of order",
    },
    "--finish": {
        "action": "store_true",
        "help": "end the stream for good, and settle all that is still open",
    },
    "--corrections": {
        "action": "store_true",
        "help": "don't run, but list the rows that late input adds or withdraws",
    },
    "--on": {
        "type": date.fromisoformat,
        "help": "give the deals as they were on this date, instead of all versions",
    },
    "documents": {
        "help": "a file or folder of JSON lines, each a call with its list of trackers"
    },
    "requests": {"help": "a Parquet table with an email column"},
    "search": {"nargs": "*", "help": "names, emails or ids"},
    "delivery": {
        "help": "a Parquet file or folder of product events; its path identifies the delivery"
    },
    "name": {"help": "the query's name"},
    "statement": {
        "help": "a Spark SQL query over raw.<feed>, staging.stg_<feed> and marts.<mart>"
    },
}
_STREAM_OPTIONS = ("--inbox", "--store", "--every", "--files-per-batch")
_DEAL_STREAM_OPTIONS = (
    *_STREAM_OPTIONS,
    "--days",
    "--lateness",
    "--as-of",
    "--finish",
    "--corrections",
    "--out",
)

Handler = Callable[[SparkSession, Namespace], DataFrame | StreamingQuery | None]
_COMMANDS: dict[str, tuple[Handler, tuple[str, ...]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dealmill").setLevel(logging.INFO)
    try:
        result = args.handler(build_session(args.master), args)
    except JobError as error:
        log.error("%s", *error.args)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif getattr(args, "out", None):
        result.write.parquet(args.out)
    elif result is not None:
        result.show(
            _MAX_DISPLAY_ROWS, truncate=False, vertical="email_text" in result.columns
        )
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="dealmill", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if it isn't set by spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _command(name: str, *options: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, options
        return handler

    return register


@_command("load", "--feeds", "--warehouse", "--only", "--infer", "--gate")
def _load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite raw tables with CSV snapshots."""
    schemas = {
        feed: None if args.infer else FEED_SCHEMAS.get(feed)
        for feed in args.only or FEED_SCHEMAS
    }
    load_feeds(Warehouse(spark, args.warehouse), args.feeds, schemas, gate=args.gate)


@_command("load-log", "--warehouse", "--out")
def _load_log(spark: SparkSession, args: Namespace) -> DataFrame:
    """List each drift-checked load with its current and previous counts and any rejection reason."""
    return load_log(Warehouse(spark, args.warehouse))


@_command("load-calls", "--warehouse", "documents")
def _load_calls(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the raw call and tracker tables from a feed of JSON documents."""
    load_call_documents(Warehouse(spark, args.warehouse), args.documents)


@_command("attach", "--data", "--warehouse")
def _attach(spark: SparkSession, args: Namespace) -> None:
    """Register existing Parquet feeds as the raw tables."""
    Warehouse(spark, args.warehouse).attach_parquet_feeds(args.data)


@_command("audit", "--warehouse", "--out")
def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile every column of the raw tables."""
    return audit_load(Warehouse(spark, args.warehouse))


@_command("check", "--warehouse", "--violations", "--out")
def _check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the data quality checks on the raw tables."""
    return (check_violations if args.violations else check_report)(
        Warehouse(spark, args.warehouse).raw.latest()
    )


@_command("refresh", "--warehouse", "--as-of", "--block", "--roster")
def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the staging views, validate the feeds, then rebuild and validate the marts."""
    warehouse = Warehouse(spark, args.warehouse)
    as_of = resolve_snapshot_time(args.as_of)
    refresh(
        warehouse,
        as_of,
        _BLOCKING_RULES[args.block],
        _roster(spark, args),
        mart_checks=MartChecks(),
    )
    return describe_published_relations(warehouse)


@_command("refresh-optional", "--feeds", "--warehouse", "--as-of", "--block")
def _refresh_optional(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load and validate the dashboard and chat feeds, and rebuild the dashboard usage mart."""
    optional_feeds = OptionalFeeds(Warehouse(spark, args.warehouse))
    return optional_feeds.refresh(
        args.feeds,
        resolve_snapshot_time(args.as_of),
        _OPTIONAL_BLOCKING_RULES[args.block],
    )


@_command("index", "--warehouse")
def _index(spark: SparkSession, args: Namespace) -> None:
    """Precompute search indexes for the current marts to avoid building them at query time."""
    publish_search_indexes(Warehouse(spark, args.warehouse))


@_command("publish", "--warehouse")
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Enable ongoing mirroring of each mart to published/<mart> as plain Parquet."""
    publish_mart_folders(Warehouse(spark, args.warehouse))


@_command("catalog", "--warehouse", "--out")
def _catalog(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the columns, types and sizes of all raw tables, staging views and marts."""
    return describe_relations(Warehouse(spark, args.warehouse))


@_command("reconcile", "--warehouse", "--store")
def _reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Quarantine the rows that staging drops, and count all rows by outcome."""
    warehouse = Warehouse(spark, args.warehouse)
    return reconcile(
        warehouse.snapshot_behind(warehouse.staging.published()),
        TableStore(spark, args.store),
    )


@_command("record-deals", "--warehouse", "--store")
def _record_deals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply the last refresh's deals to the SCD Type 2 history, effective on its snapshot date."""
    warehouse = Warehouse(spark, args.warehouse)
    history = History(TableStore(spark, args.store))
    snapshot = warehouse.snapshot_behind(warehouse.marts.published())
    history.apply(snapshot.staged("opportunities"), snapshot.as_of.date())
    return history.changes()


@_command("deal-waterfall", "--store", "--out")
def _deal_waterfall(spark: SparkSession, args: Namespace) -> DataFrame:
    """Break down the change in open amount between recorded deal snapshots."""
    return open_amount_waterfall(History(TableStore(spark, args.store)).transitions())


@_command("deal-history", "--store", "--on", "--out")
def _deal_history(spark: SparkSession, args: Namespace) -> DataFrame:
    """List all recorded deal versions, or reconstruct a point-in-time snapshot."""
    history = History(TableStore(spark, args.store))
    return history.snapshot_on(args.on) if args.on else history.versions()


@_command("erase", "--warehouse", "requests")
def _erase(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply personal data erasure requests to all tables. Afterwards, delete the directories listed by 'unused'."""
    return erase(Warehouse(spark, args.warehouse), spark.read.parquet(args.requests))


@_command("export", "--warehouse", "--extracts")
def _export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the extracts that the dashboards read."""
    extracts = export_warehouse(
        Warehouse(spark, args.warehouse), PlainStore(spark, args.extracts)
    )
    return table_sizes(extracts).drop("control_total")


@_command(
    "rebuild",
    "--feeds",
    "--warehouse",
    "--extracts",
    "--as-of",
    "--block",
    "--roster",
    "--gate",
)
def _rebuild(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load, refresh and export, resuming any interrupted run."""
    warehouse = Warehouse(spark, args.warehouse)
    extracts = PlainStore(spark, args.extracts)
    blocking_rules = _BLOCKING_RULES[args.block]
    roster = _roster(spark, args)
    rebuild(
        args.feeds,
        warehouse,
        extracts,
        args.as_of,
        blocking_rules,
        roster,
        mart_checks=MartChecks(),
        gate=args.gate,
    )
    return describe_stored_results(warehouse, extracts)


@_command("dashboards", "--extracts", "--store", "--segment")
def _dashboards(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build and store all reports from the extracts."""
    report_store = TableStore(spark, args.store)
    store_reports(PlainStore(spark, args.extracts), report_store, args.segment)
    return describe_stored_reports(report_store)


@_command("resolve", "--warehouse", "--searches", "--out", "search")
def _resolve(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rank candidate accounts for each name, email or id."""
    return _build_resolver(spark, args).resolve(_prepare_searches(spark, args))


@_command("outreach", "--warehouse", "--searches", "--templates", "--out", "search")
def _outreach(spark: SparkSession, args: Namespace) -> DataFrame:
    """Draft an email to the account matching each name, email or id."""
    overrides = (
        json.loads(Path(args.templates).read_text(encoding="utf-8"))
        if args.templates
        else {}
    )
    return draft_emails_for_searches(
        _prepare_searches(spark, args),
        _build_resolver(spark, args),
        Templates(**overrides),
    )


@_command("briefings", "--warehouse", "--accounts", "--page-size", "--out")
def _briefings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build a nested record of metrics, deals, calls and leads per account."""
    account_ids = spark.read.parquet(args.accounts) if args.accounts else None
    marts = Warehouse(spark, args.warehouse).marts.published()
    return (
        paginate_briefings(marts, args.page_size, account_ids)
        if args.page_size
        else briefings(marts, account_ids)
    )


@_command("brief", "--warehouse", "--searches", "--store", "search")
def _brief(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the best match for each name, email or id with its account briefing."""
    store = TableStore(spark, args.store)
    return summarize_search_briefings(
        publish_search_briefings(
            _prepare_searches(spark, args), _build_resolver(spark, args), store
        )
    )


@_command("stream-events", *_STREAM_OPTIONS, "--as-of")
def _stream_events(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Ingest and deduplicate incoming product events, quarantining invalid ones."""
    return start_event_ingest(
        _build_inbox(args), EventLanding(spark, args.store), args.as_of
    )


@_command("stream-usage", *_STREAM_OPTIONS, "--warehouse", "--as-of")
def _stream_usage(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Incrementally update a usage mart from incoming product events."""
    return start_usage_stream(
        _build_inbox(args),
        _staged(spark, args, "accounts"),
        TableStore(spark, args.store),
        args.as_of,
    )


@_command("stream-deals", *_STREAM_OPTIONS)
def _stream_deals(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Upsert incoming deal records into a table of current deals."""
    return start_deal_upsert(_build_inbox(args), TableStore(spark, args.store))


@_command("stream-leads", *_STREAM_OPTIONS, "--warehouse", "--as-of")
def _stream_leads(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Incrementally update lead engagement from incoming marketing touches."""
    campaigns = _staged(spark, args, "campaigns")
    return start_lead_engagement(
        _build_inbox(args), campaigns, TableStore(spark, args.store), args.as_of
    )


@_command(
    "stream-sessions", *_STREAM_OPTIONS, "--gap", "--lateness", "--as-of", "--finish"
)
def _stream_sessions(spark: SparkSession, args: Namespace) -> None:
    """Sessionize incoming product events by user, append closed sessions and store late events separately."""
    _run_in_event_time(
        ProductSessions(_build_inbox(args), TableStore(spark, args.store)), args
    )


@_command("stream-stalls", *_DEAL_STREAM_OPTIONS)
def _stream_stalls(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Append an alert for each stalled open deal in the stage history stream."""
    return _run_in_event_time(
        StalledDeals(_build_inbox(args), TableStore(spark, args.store)), args
    )


@_command("stream-followups", *_DEAL_STREAM_OPTIONS, "--calls-inbox")
def _stream_followups(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Join incoming stage entries to their follow-up calls, and append unmatched entries."""
    calls_source = replace(_build_inbox(args), path=args.calls_inbox)
    return _run_in_event_time(
        StageFollowups(_build_inbox(args), calls_source, TableStore(spark, args.store)),
        args,
    )


@_command("merge-usage", "--store", "--warehouse", "--as-of", "delivery")
def _merge_usage(spark: SparkSession, args: Namespace) -> None:
    """Merge one delivery of product events into a usage mart."""
    raw_events = spark.read.schema(FEED_SCHEMAS["product_events"]).parquet(
        args.delivery
    )
    events = CLEANERS["product_events"](raw_events, args.as_of)
    delivery = Delivery(Folder(spark, args.delivery).location)
    store = TableStore(spark, args.store)
    warehouse = Warehouse(spark, args.warehouse)
    if store.location == warehouse.marts.location:
        is_new = merge_into_marts(warehouse, events, delivery)
    else:
        is_new = merge_usage(store, events, _staged(spark, args, "accounts"), delivery)
    log.info("%s %s", delivery.source, "is merged" if is_new else "was merged before")


@_command("query", "--data", "--as-of", "--out", "name")
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one model, report or analysis on Parquet feeds or on a warehouse's raw directory."""
    queries = discover_queries()
    if args.name not in queries:
        raise JobError(
            f"no query is called {args.name}; there are: {', '.join(sorted(queries))}"
        )
    query = queries[args.name]
    kwargs = (
        {"as_of": args.as_of} if "as_of" in inspect.signature(query).parameters else {}
    )
    return query(spark, args.data, **kwargs)


@_command("sql", "--warehouse", "--out", "statement")
def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a Spark SQL query against the warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.register_views()
    OptionalFeeds(warehouse).register_views()
    return query_warehouse(spark, args.warehouse, args.statement)


@_command("unused", "--warehouse")
def _unused(spark: SparkSession, args: Namespace) -> None:
    """List warehouse directories that are no longer referenced."""
    warehouse = Warehouse(spark, args.warehouse)
    for folder in (
        warehouse.unused_folders() + OptionalFeeds(warehouse).layers.unused_folders()
    ):
        print(folder)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public ``queries`` functions by name. Each takes a SparkSession and a directory of Parquet feeds."""
    return {
        name: function
        for module in (
            import_module(f"dealmill.{package}.queries") for package in _QUERY_PACKAGES
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _roster(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return read_csv(spark, args.roster, ROSTER_SCHEMA) if args.roster else None


def _prepare_searches(spark: SparkSession, args: Namespace) -> PreparedSearches:
    if not args.search and not args.searches:
        raise JobError("give something to search for, as arguments or with --searches")
    tables = [
        literal_table(spark, "search_text string", [(text,) for text in args.search])
    ]
    if args.searches:
        tables.append(spark.read.parquet(args.searches).select("search_text"))
    return PreparedSearches.of(union_all(tables))


def _build_resolver(spark: SparkSession, args: Namespace) -> Resolver:
    return get_warehouse_resolver(Warehouse(spark, args.warehouse))


def _staged(spark: SparkSession, args: Namespace, feed: str) -> DataFrame:
    return CLEANERS[feed](Warehouse(spark, args.warehouse).raw.latest()[feed])


def _build_inbox(args: Namespace) -> Inbox:
    return Inbox(args.inbox, args.files_per_batch, args.every)


def _run_in_event_time(job: EventTimeJob, args: Namespace) -> DataFrame | None:
    overrides = {
        name: getattr(args, name, None) for name in ("days", "gap", "lateness", "as_of")
    }
    job = replace(
        job, **{name: value for name, value in overrides.items() if value is not None}
    )
    if isinstance(job, DealJob) and args.corrections:
        return job.corrections()
    if args.finish:
        job.finish()
    else:
        job.run()
    log.info("%d rows have come too late so far", job.late_count())
    return None
