"""Run the weekly refresh, a built-in query or a streaming job from the command line."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from demandcycles import queries
from demandcycles.columns import CLUSTER, SKU
from demandcycles.functions.measures import TARGETS
from demandcycles.functions.weeks import DECEMBER, HOLIDAYS
from demandcycles.operators.smooth import CurveShape
from demandcycles.plans.curves import FIT_METHODS
from demandcycles.plans.refresh import (
    CLUSTERS,
    TABLE_NAMES,
    TOTAL,
    RefreshSettings,
    RefreshTargets,
    refresh,
)
from demandcycles.runtime import build_session
from demandcycles.sources import presets
from demandcycles.sources.catalog_table import CatalogTable
from demandcycles.sources.database import Database, DatabaseTable
from demandcycles.sources.files import Folder
from demandcycles.sources.folder_table import (
    BY_WEEK,
    BY_YEAR,
    FolderTable,
    Split,
    partition_by_hash,
)
from demandcycles.sources.schemas import CURVE_INPUT
from demandcycles.sources.table import Table
from demandcycles.sources.warehouse import Warehouse
from demandcycles.streaming import demand as demand_streams
from demandcycles.streaming import skus as sku_streams
from demandcycles.streaming.feed import Feed

PEAK_DATE_RANGES = {"december": DECEMBER, "holidays": HOLIDAYS}
SPLITS = {"week": BY_WEEK, "year": BY_YEAR}
STREAMING_JOBS = (
    "extract_ingest",
    "cluster_weekly",
    "total_curve",
    "restatement_upsert",
    "holt_winters",
    "series_gaps",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    args.command(args)


def get_available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions in :mod:`demandcycles.queries`, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        functions = inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        )
        queries_by_name |= {
            name: query
            for name, query in functions
            if query.__module__ == module_info.name and name[0] != "_"
        }
    return queries_by_name


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="demandcycles", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    parse_date = date.fromisoformat
    defaults = RefreshSettings()

    refresh_parser = subparsers.add_parser(
        "refresh", help="replace the total curve and the cluster curves"
    )
    refresh_parser.set_defaults(command=_refresh)
    input_group = refresh_parser.add_argument_group("input")
    input_group.add_argument(
        "--warehouse",
        help="folder with weekly_demand, recode_rules and cluster_map as Parquet",
    )
    input_group.add_argument(
        "--demand-table",
        help="read weekly demand from this catalog or database table instead",
    )
    input_group.add_argument(
        "--source-database",
        metavar="JSON",
        help="file with the url and JDBC options of that database",
    )
    input_group.add_argument(
        "--beauty-lookups",
        action="store_true",
        help="use the bundled rules and clusters",
    )
    output_group = refresh_parser.add_argument_group("output")
    destination_group = output_group.add_mutually_exclusive_group(required=True)
    destination_group.add_argument(
        "--target-schema", help="catalog or database schema for the result tables"
    )
    destination_group.add_argument(
        "--target",
        help="without a catalog: folder for versioned tables, which FolderTable reads",
    )
    output_group.add_argument(
        "--target-database",
        metavar="JSON",
        help="file with the url and JDBC options of that database",
    )
    output_group.add_argument(
        "--table-names",
        nargs=5,
        default=TABLE_NAMES,
        metavar=tuple(map(str.upper, TABLE_NAMES)),
    )
    output_group.add_argument(
        "--cluster-column",
        default=CLUSTER,
        help="what the cluster table calls the cluster",
    )
    model_group = refresh_parser.add_argument_group("model")
    model_group.add_argument(
        "--run-date",
        type=parse_date,
        default=defaults.run_date,
        help="weeks before its Monday count",
    )
    model_group.add_argument(
        "--curves", nargs="+", choices=[TOTAL, CLUSTERS], default=defaults.curves
    )
    model_group.add_argument(
        "--years", type=int, default=defaults.shape.years, help="cycles to look ahead"
    )
    model_group.add_argument(
        "--period", type=int, default=defaults.shape.period, help="weeks in a cycle"
    )
    model_group.add_argument(
        "--window", type=int, default=defaults.shape.window, help="weeks to smooth over"
    )
    model_group.add_argument(
        "--peak",
        choices=PEAK_DATE_RANGES,
        default="december",
        help="the weeks that stay unsmoothed",
    )
    model_group.add_argument(
        "--total-target", choices=TARGETS, default=defaults.total_target
    )
    model_group.add_argument(
        "--cluster-target", choices=TARGETS, default=defaults.cluster_target
    )
    model_group.add_argument(
        "--cluster-fit", choices=FIT_METHODS, default=defaults.cluster_fit
    )
    model_group.add_argument(
        "--curves-since", type=parse_date, default=defaults.curves_since
    )
    model_group.add_argument(
        "--recluster",
        action="store_true",
        help="learn the clusters instead of looking them up",
    )
    model_group.add_argument("--n-clusters", type=int, default=defaults.n_clusters)
    model_group.add_argument(
        "--clustering-since", type=parse_date, default=defaults.clustering_since
    )

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        command=_list
    )

    query_parser = subparsers.add_parser("query", help="run a ready-made query")
    query_parser.set_defaults(command=_query)
    query_parser.add_argument("name", choices=get_available_queries(), metavar="NAME")
    query_parser.add_argument(
        "--warehouse", required=True, help="folder with the input tables as Parquet"
    )
    query_parser.add_argument("--run-date", type=parse_date, default=queries.RUN_DATE)
    query_parser.add_argument(
        "--target",
        help="new folder for the result as Parquet; without it, the first rows are shown",
    )

    stream_parser = subparsers.add_parser(
        "stream", help="keep tables current as files land"
    )
    stream_parser.set_defaults(command=_stream)
    stream_parser.add_argument("name", choices=STREAMING_JOBS)
    stream_parser.add_argument(
        "--inbox", required=True, help="folder that the files land in"
    )
    stream_parser.add_argument(
        "--target", required=True, help="folder for the job's tables and its progress"
    )
    stream_parser.add_argument(
        "--warehouse", help="folder with the lookups; cluster_weekly needs it"
    )
    stream_parser.add_argument(
        "--interval", help='keep running, with a batch every "10 minutes" for example'
    )
    stream_parser.add_argument(
        "--split-by",
        choices=SPLITS,
        default="week",
        help="how new weekly tables are partitioned",
    )
    stream_parser.add_argument(
        "--buckets",
        type=int,
        default=256,
        help="how many partitions a new table of gaps gets",
    )
    return parser


def _refresh(given: argparse.Namespace) -> None:
    spark = build_session()
    settings = RefreshSettings(
        run_date=given.run_date,
        curves=tuple(given.curves),
        shape=CurveShape(
            given.years, given.period, given.window, PEAK_DATE_RANGES[given.peak]
        ),
        total_target=given.total_target,
        cluster_target=given.cluster_target,
        cluster_fit=given.cluster_fit,
        curves_since=given.curves_since,
        recluster=given.recluster,
        n_clusters=given.n_clusters,
        clustering_since=given.clustering_since,
    )
    if (given.source_database and not given.demand_table) or (
        given.target_database and not given.target_schema
    ):
        raise SystemExit(
            "--source-database needs --demand-table, and --target-database needs --target-schema"
        )

    if given.source_database:
        demand = DatabaseTable(
            spark, _load_database_config(given.source_database), given.demand_table
        ).read_as(CURVE_INPUT)
    else:
        demand = (
            spark.table(given.demand_table)
            if given.demand_table
            else _get_warehouse(spark, given).weekly_demand
        )

    rules = cluster_map = None
    if given.beauty_lookups:
        rules = presets.create_beauty_rules(spark)
        cluster_map = presets.create_beauty_cluster_map(spark)
    elif CLUSTERS in settings.curves:
        rules = _get_warehouse(spark, given).recode_rules
        cluster_map = (
            None if settings.recluster else _get_warehouse(spark, given).cluster_map
        )

    if given.target_schema and not given.target_database:
        _prepare_schema(spark, given.target_schema, given.table_names)

    def get_target_table(name: str) -> Table:
        if given.target:
            return FolderTable(spark, f"{given.target}/{name}")
        if given.target_database:
            return DatabaseTable(
                spark,
                _load_database_config(given.target_database),
                f"{given.target_schema}.{name}",
            )
        return CatalogTable(spark, f"{given.target_schema}.{name}")

    targets = RefreshTargets(
        *map(get_target_table, given.table_names), cluster_column=given.cluster_column
    )
    refresh(demand, targets, settings, rules, cluster_map)
    targets.rejections.read().show(truncate=False)


def _prepare_schema(
    spark: SparkSession, schema: str, table_names: Sequence[str]
) -> None:
    """Create the catalog schema if needed, and fail fast if a target table has files but no catalog entry."""
    if not spark.catalog.databaseExists(schema):
        spark.sql(
            "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name)", args={"name": schema}
        )
    location = spark.catalog.getDatabase(schema).locationUri
    missing_tables = [
        name
        for name in table_names
        if not spark.catalog.tableExists(f"{schema}.{name}")
    ]
    if orphaned_tables := [
        name
        for name in missing_tables
        if location and Folder(spark, location).names(name.lower())
    ]:
        raise SystemExit(
            f"{location} holds files of {', '.join(orphaned_tables)}, but the catalog does not know these tables; "
            "use a catalog that outlives the session, such as a metastore, or --target"
        )


def _list(_: argparse.Namespace) -> None:
    summaries = {
        name: inspect.getdoc(query).splitlines()[0]
        for name, query in get_available_queries().items()
    }
    print(
        "".join(f"{name:32}{summary}\n" for name, summary in sorted(summaries.items())),
        end="",
    )


def _query(given: argparse.Namespace) -> None:
    spark = build_session()
    query = get_available_queries()[given.name]
    query_kwargs = (
        {"run_date": given.run_date}
        if "run_date" in inspect.signature(query).parameters
        else {}
    )
    result = query(spark, given.warehouse, **query_kwargs)
    if given.target:
        result.write.parquet(given.target)
    else:
        result.show()


def _stream(given: argparse.Namespace) -> None:
    spark = build_session()
    feed = Feed(spark, given.inbox, f"{given.target}/progress", given.interval)
    by_date = SPLITS[given.split_by]
    by_sku = partition_by_hash(SKU, given.buckets)

    def get_target_table(name: str, partition_spec: Split | None = None) -> FolderTable:
        return FolderTable(spark, f"{given.target}/{name}", partition_spec)

    match given.name:
        case "extract_ingest":
            query = demand_streams.start_extract_ingest(
                feed,
                get_target_table("rows"),
                get_target_table("bad_lines"),
                get_target_table("sums", by_date),
            )
        case "cluster_weekly":
            rules = _get_warehouse(spark, given).recode_rules
            cluster_map = _get_warehouse(spark, given).cluster_map
            query = demand_streams.start_cluster_weekly(
                feed, rules, cluster_map, get_target_table("sums", by_date)
            )
        case "total_curve":
            query = demand_streams.start_total_curve(
                feed,
                get_target_table("total_curve"),
                get_target_table("rejected_series"),
            )
        case "restatement_upsert":
            query = demand_streams.start_restatement_upsert(
                feed, get_target_table("restatements", by_date)
            )
        case "holt_winters":
            query = sku_streams.start_holt_winters(feed, get_target_table("models"))
        case _:
            query = sku_streams.start_series_gaps_stream(
                feed, get_target_table("gaps", by_sku)
            )
    query.awaitTermination()


def _get_warehouse(spark: SparkSession, given: argparse.Namespace) -> Warehouse:
    if not given.warehouse:
        raise SystemExit("this command needs --warehouse")
    return Warehouse(spark, given.warehouse)


def _load_database_config(config_path: str) -> Database:
    """Load connection settings from a JSON file, which keeps passwords out of the process list."""
    options = {
        name: str(value)
        for name, value in json.loads(Path(config_path).read_text()).items()
    }
    return Database(options.pop("url"), options)
