"""Command-line interface with one subcommand per job, for use from a scheduler or a shell."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from macroloom import sql
from macroloom.errors import MacroloomError
from macroloom.jobs import (
    backups,
    boundaries,
    catalog,
    enrich,
    graph,
    ingest,
    rollups,
    setup,
    sync,
    upsert,
)
from macroloom.jobs.density import activity_density
from macroloom.jobs.revisions import VERSIONS, record_revisions
from macroloom.jobs.text_search import search_by_text
from macroloom.jobs.vector_index import build_vector_index
from macroloom.operators.catalog import get_requested_series
from macroloom.operators.revisions import known_at
from macroloom.schemas import BOUNDARY_FILES, FEED, LINKS, RESPONSES, SEARCHES
from macroloom.session import build_session
from macroloom.sources import exports, fetch
from macroloom.sources.landing import read_landing
from macroloom.sources.providers import PROVIDERS
from macroloom.sources.shapefiles.folders import read_files
from macroloom.sources.tables import Snapshot, constant_rows
from macroloom.sources.transports import HttpTransport
from macroloom.sources.warehouse import Warehouse
from macroloom.streaming import feed, quotes, responses
from macroloom.streaming.runner import StreamOptions

logger = logging.getLogger(__name__)

_PROVIDERS = {provider.name: provider for provider in PROVIDERS}
_STREAMS = {
    "responses": responses.start_ingestion,
    "monthly-rollup": feed.start_monthly_rollup,
    "usd-rates": feed.start_usd_rates,
    "daily-rates": quotes.start_daily_rates,
}
_OPTIONS = {
    "--seed": {"help": "snapshot folder to copy sources, series and observations from"},
    "--landing": {"required": True, "help": "folder of landed Parquet files"},
    "--folder": {"required": True},
    "--source": {"required": True, "choices": _PROVIDERS},
    "--code": {"action": "append", "help": "a series code; repeat it for several"},
    "--start": {"type": date.fromisoformat},
    "--end": {"type": date.fromisoformat},
    "--run-id": {"type": int, "help": "by default the current time in seconds"},
    "--catalog": {"required": True, "help": "CSV file of assets"},
    "--ontology": {"help": "CSV file of terms"},
    "--layer": {
        "required": True,
        "help": "such as us_states, us_counties or ca_provinces",
    },
    "--field": {
        "action": "append",
        "default": [],
        "help": "a further .dbf field to keep",
    },
    "--type": {
        "required": True,
        "help": "a series type, such as FX or 'Interest Rate'",
    },
    "codes": {"nargs": "+", "help": "series codes"},
    "text": {"help": "what to look for, in plain words"},
    "--table": {"help": "table to replace; by default the layer's name"},
    "--skip-damaged": {
        "action": "store_true",
        "help": "skip bad files instead of failing",
    },
    "layers": {
        "nargs": "*",
        "help": "LAYER or LAYER=TABLE; by default all landed layers",
    },
    "--publish": {
        "action": "store_true",
        "help": "also add them to the boundaries table",
    },
    "instant": {
        "type": datetime.fromisoformat,
        "help": "an ISO time; UTC unless it names a zone",
    },
    "--interval": {"help": "keep running, with a batch every e.g. '5 minutes'"},
    "--series-type": {"default": "Housing"},
    "--frequency": {"default": "M"},
    "backup": {"help": "the folder of one backup"},
    "--yes": {
        "action": "store_true",
        "help": "confirm that all tables are to be replaced",
    },
    "buckets": {"type": int, "help": "how many; 0 goes back to ranges of series ids"},
    "stream": {"choices": _STREAMS},
    "statement": {"help": "a SELECT over the published views and lookups"},
}
_MAX_DISPLAY_ROWS = 100

# A command returns a DataFrame to display, a load report, or None.
Command = Callable[
    [Warehouse, argparse.Namespace], DataFrame | ingest.LoadReport | None
]


def _init(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Create the tables required by loads and views, and register the providers."""
    seed = Snapshot(warehouse.spark, args.seed) if args.seed else None
    setup.initialize(warehouse, args.now, seed)
    sql.prepare(warehouse)
    return setup.storage_report(warehouse).orderBy("source_name", "year")


def _get_requested_series(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    if not args.code:
        catalog_series = get_requested_series(warehouse.read(catalog.ASSETS))
        return catalog_series.filter(col("source_name") == args.source)
    rows = [
        {"source_name": args.source, "source_series_id": code} for code in args.code
    ]
    return constant_rows(
        warehouse.spark, rows, "source_name string, source_series_id string"
    )


def _transport(args: argparse.Namespace) -> HttpTransport:
    return HttpTransport({args.source: os.environ.get(f"{args.source}_API_KEY")})


def _sync(warehouse: Warehouse, args: argparse.Namespace) -> ingest.LoadReport:
    """Fetch and load the given codes, or those in the catalog. Reuse a --run-id to resume a run."""
    run_id = int(args.now.timestamp()) if args.run_id is None else args.run_id
    logger.info("this is run %d", run_id)
    series = _get_requested_series(warehouse, args).withColumn("run_id", lit(run_id))
    return sync.sync(
        warehouse, series, _transport(args), args.now, start=args.start, end=args.end
    )


def _fetch(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Fetch the given codes, or those in the catalog. The API key is read from <SOURCE>_API_KEY."""
    date_bounds = {"start_date": args.start, "end_date": args.end}
    date_columns = {name: lit(day).cast("date") for name, day in date_bounds.items()}
    series = _get_requested_series(warehouse, args).withColumns(date_columns)
    requests = fetch.build_requests(series, run_id=int(args.now.timestamp()))
    raw_responses = fetch.fetch(requests, _transport(args), args.landing)
    return raw_responses.groupBy(fetch.outcome().alias("outcome")).count()


def _ingest(warehouse: Warehouse, args: argparse.Namespace) -> ingest.LoadReport:
    """Load one provider's responses from the landing zone."""
    raw_responses = read_landing(warehouse.spark, args.landing, RESPONSES)
    return ingest.ingest_provider(
        warehouse,
        raw_responses,
        args.now,
        _PROVIDERS[args.source],
        args.code,
        args.start,
        args.end,
    )


def _bulk_ingest(warehouse: Warehouse, args: argparse.Namespace) -> ingest.LoadReport:
    """Load responses from the landing zone for the catalog series marked for ingestion."""
    raw_responses = read_landing(warehouse.spark, args.landing, RESPONSES)
    return ingest.bulk_ingest(
        warehouse, warehouse.read(catalog.ASSETS), raw_responses, args.now
    )


def _daily_update(warehouse: Warehouse, args: argparse.Namespace) -> ingest.LoadReport:
    """Incrementally load runs from the landing zone and check data freshness."""
    raw_responses = read_landing(warehouse.spark, args.landing, RESPONSES)
    return ingest.daily_update(warehouse, raw_responses, args.now, args.as_of)


def _load_new_runs(warehouse: Warehouse, args: argparse.Namespace) -> ingest.LoadReport:
    """Load unfinished runs from the landing zone, without reprocessing finished runs."""
    return ingest.load_new_runs(warehouse, args.landing, args.now)


def _merge_feed(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Merge feed rows from the landing zone into the observations table."""
    upsert.merge_feed(
        warehouse, read_landing(warehouse.spark, args.landing, FEED), args.now
    )


def _record_revisions(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Update the revision history with feed rows from the landing zone."""
    record_revisions(warehouse, read_landing(warehouse.spark, args.landing, FEED))


def _query_as_of(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Query the revision history as of a given timestamp."""
    as_of_ts = args.instant.replace(tzinfo=args.instant.tzinfo or UTC)
    return VERSIONS.conform(known_at(warehouse.read(VERSIONS), as_of_ts)).orderBy(
        *VERSIONS.key
    )


def _refresh_rollup(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Recompute the monthly rollup from --start (inclusive) to --end (exclusive)."""
    rollups.refresh_range(warehouse, args.start, args.end)


def _load_catalog(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Load the asset catalog and the ontology."""
    return (
        catalog.load_catalog(warehouse, args.catalog, args.ontology)
        .groupBy("to_ingest")
        .count()
    )


def _reconcile_catalog(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Load the asset catalog and report status mismatches against the warehouse."""
    report = catalog.reconcile_catalog(warehouse, args.catalog, args.ontology)
    return report.filter("finding != 'consistent'").orderBy(
        "finding", "record_no", "series_id"
    )


def _load_layers(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Load polygon layers with all fields from the landing zone and profile the stored data."""
    layer_specs = (layer.partition("=") for layer in args.layers)
    tables = {
        name: table or boundaries.default_table(name) for name, _, table in layer_specs
    }
    files = read_landing(warehouse.spark, args.landing, BOUNDARY_FILES)
    report = boundaries.load_named_layers(
        warehouse, files, tables or None, args.publish
    )
    return report.orderBy("layer", "field_name")


def _load_boundaries(
    warehouse: Warehouse, args: argparse.Namespace
) -> DataFrame | None:
    """Load a directory of shapefiles and publish it as one layer of the boundaries table."""
    files = read_files(warehouse.spark, args.folder, args.layer)
    layer = boundaries.resolve_layer(args.layer, args.field)
    table = args.table or args.layer
    if args.skip_damaged:
        features, skipped = boundaries.load_sharded_layer(
            warehouse, files, layer, table
        )
    else:
        features = boundaries.load_layer(warehouse, files, layer, table)
        skipped = None
    boundaries.publish_regions(warehouse, features, layer.name)
    return skipped


def _embed(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Backfill missing embeddings and rebuild the vector index."""
    series = enrich.embed_missing(warehouse)
    build_vector_index(warehouse)
    return series.groupBy("action").count()


def _search(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Run a semantic search for series matching a text query."""
    requests = constant_rows(
        warehouse.spark, [{"request_id": 1, "query_text": args.text}], SEARCHES.ddl
    )
    return search_by_text(warehouse, requests).orderBy("rank")


def _set_type(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Set the type of registered series. Many reports filter on this type."""
    rows = [
        {"source_series_id": code, "series_type": args.type} for code in set(args.codes)
    ]
    updates = constant_rows(
        warehouse.spark, rows, "source_series_id string, series_type string"
    )
    updated_series = enrich.amend_series(warehouse, args.source, updates).filter(
        "amended"
    )
    return updated_series.select("series_id", "source_series_id", "series_type")


def _assign_types(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Infer missing series types from the series codes."""
    return (
        enrich.assign_series_types(warehouse).groupBy("action", "series_type").count()
    )


def _assign_locations(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Backfill missing series coordinates with the publisher's location."""
    return enrich.assign_locations(warehouse).groupBy("origin").count()


def _build_graph(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Build the graph from the series table and the links in the landing zone."""
    return graph.build_graph(
        warehouse, read_landing(warehouse.spark, args.landing, LINKS)
    )


def _export_csv(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Write one CSV file per series."""
    exports.export_series_csv(warehouse.observations, args.folder)


def _compute_density(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Load shapefiles from one subdirectory per layer, then compute and save activity density."""
    report = activity_density(warehouse, args.folder, args.series_type, args.frequency)
    logger.info("%d sets and records were skipped", report.skipped.count())
    return warehouse.save("activity_density", report.density).orderBy(
        desc("value_per_sq_km")
    )


def _bucket_observations(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Bucket the observations table so that large loads avoid shuffling existing rows."""
    upsert.bucket_observations(warehouse, args.buckets)


def _back_up(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Write and verify a backup of all tables, and mark backups over 30 days old as expired."""
    logger.info(
        "backed up to %s", backups.back_up(warehouse, args.folder, args.now).path
    )


def _restore(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Restore all tables from a backup."""
    backups.restore(warehouse, args.backup, confirmed=args.yes)


def _stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a streaming job until available data is processed, or indefinitely with --interval."""
    _STREAMS[args.stream](
        warehouse, args.landing, StreamOptions(args.interval)
    ).awaitTermination()


def _sql(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Run a SQL query against the warehouse."""
    sql.publish(Warehouse(warehouse.spark, warehouse.root, read_only=True), args.as_of)
    return warehouse.spark.sql(args.statement)


_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "init": (_init, ["--seed"]),
    "fetch": (_fetch, ["--landing", "--source", "--code", "--start", "--end"]),
    "sync": (_sync, ["--source", "--code", "--start", "--end", "--run-id"]),
    "ingest": (_ingest, ["--landing", "--source", "--code", "--start", "--end"]),
    "bulk-ingest": (_bulk_ingest, ["--landing"]),
    "daily-update": (_daily_update, ["--landing"]),
    "load-new-runs": (_load_new_runs, ["--landing"]),
    "merge-feed": (_merge_feed, ["--landing"]),
    "record-revisions": (_record_revisions, ["--landing"]),
    "known-at": (_query_as_of, ["instant"]),
    "refresh-rollup": (_refresh_rollup, ["--start", "--end"]),
    "load-catalog": (_load_catalog, ["--catalog", "--ontology"]),
    "reconcile-catalog": (_reconcile_catalog, ["--catalog", "--ontology"]),
    "load-layers": (_load_layers, ["--landing", "--publish", "layers"]),
    "load-boundaries": (
        _load_boundaries,
        ["--folder", "--layer", "--field", "--table", "--skip-damaged"],
    ),
    "set-type": (_set_type, ["--source", "--type", "codes"]),
    "assign-types": (_assign_types, []),
    "embed": (_embed, []),
    "search": (_search, ["text"]),
    "locate": (_assign_locations, []),
    "build-graph": (_build_graph, ["--landing"]),
    "export-csv": (_export_csv, ["--folder"]),
    "density": (_compute_density, ["--folder", "--series-type", "--frequency"]),
    "bucket": (_bucket_observations, ["buckets"]),
    "back-up": (_back_up, ["--folder"]),
    "restore": (_restore, ["backup", "--yes"]),
    "stream": (_stream, ["stream", "--landing", "--interval"]),
    "sql": (_sql, ["statement"]),
}


def _build_parser() -> argparse.ArgumentParser:
    now = datetime.now(UTC)
    parser = argparse.ArgumentParser(
        prog="macroloom", description="Run a warehouse job."
    )
    parser.add_argument("--warehouse", required=True, help="the warehouse's folder")
    parser.add_argument(
        "--as-of", type=date.fromisoformat, default=now.date(), help="reporting day"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, now=now)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 1 on `MacroloomError` or any failed run, else 0."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("macroloom").setLevel(logging.INFO)
    try:
        result = args.command(Warehouse(build_session(), args.warehouse), args)
    except MacroloomError as error:
        logger.error("%s", error)
        return 1
    succeeded = True
    if isinstance(result, ingest.LoadReport):
        succeeded, result = result.ok, result.details
    if result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0 if succeeded else 1
