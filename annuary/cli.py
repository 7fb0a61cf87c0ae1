"""Run one job from the command line or through spark-submit."""

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from annuary.model import LONG_MART_SQL_NAME, PAYLOADS_SCHEMA, SOURCES, YEAR_FLOOR
from annuary.plans import loads, marts, publish
from annuary.plans.mirror import mirror_marts
from annuary.plans.refresh import refresh
from annuary.plans.renames import migrate_country_names
from annuary.quality.verification import verify
from annuary.registry import QUERIES
from annuary.session import session_builder
from annuary.sources.download import CONNECTIONS, Downloader
from annuary.sources.extract import extract
from annuary.sources.standard import standard_catalog, standard_countries
from annuary.storage.database import Database
from annuary.storage.filesystem import Location
from annuary.storage.scratch import scratch_owner
from annuary.storage.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("annuary").setLevel(logging.INFO)
    spark = session_builder(f"annuary {options.command}").getOrCreate()
    with scratch_owner(spark):
        options.run(spark, options)


def _download(spark: SparkSession, options: Namespace) -> None:
    """Fetch the catalogue's indicators and append the responses to the payload table."""
    catalog = (
        spark.read.parquet(options.catalog)
        if options.catalog
        else standard_catalog(spark)
    )
    downloader = Downloader(
        Location(spark, options.payloads), connections=options.connections
    )
    downloader.download(catalog, _read_countries(spark, options), resume=options.resume)


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Load all sources, rebuild the marts and publish."""
    refresh(
        _get_warehouse(spark, options),
        _read_payloads(spark, options),
        _read_countries(spark, options),
        None if options.skip_publish else _get_publication(options),
        load_time=options.load_time,
        year_floor=options.year_floor,
    )


def _extract(spark: SparkSession, options: Namespace) -> None:
    """Decode one source's responses without loading them."""
    df = extract(
        options.source, _read_payloads(spark, options), _read_countries(spark, options)
    )
    _write_or_show(df, options)


def _load(spark: SparkSession, options: Namespace) -> None:
    """Extract, transform and load one source."""
    loads.load_source(
        _get_warehouse(spark, options),
        options.source,
        _read_payloads(spark, options),
        _read_countries(spark, options),
        options.load_time,
        options.year_floor,
    )


def _migrate_names(spark: SparkSession, options: Namespace) -> None:
    """Move stored facts to the countries' current names. Run it before refreshing the dimension."""
    migrate_country_names(
        _get_warehouse(spark, options), _read_countries(spark, options)
    )


def _refresh_dimension(spark: SparkSession, options: Namespace) -> None:
    """Create or refresh the country dimension."""
    marts.build_dimension(
        _get_warehouse(spark, options), _read_countries(spark, options)
    )


def _build_long_mart(spark: SparkSession, options: Namespace) -> None:
    """Consolidate staging into the long mart."""
    build = marts.update_long_mart if options.incremental else marts.build_long_mart
    build(_get_warehouse(spark, options), options.load_time, options.year_floor)


def _build_wide_mart(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the wide table."""
    marts.build_wide_mart(_get_warehouse(spark, options))


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Pivot the warehouse's long mart and publish the three copies."""
    warehouse = _get_warehouse(spark, options)
    tables = publish.marts_from_tables(
        warehouse.read("mart_long"), warehouse.read("dim_country")
    )
    publish.publish_marts(tables, _get_publication(options))


def _publish_from_database(spark: SparkSession, options: Namespace) -> None:
    """Pivot a long mart that is kept in the database and publish the three copies."""
    tables = publish.marts_from_database(
        spark, _get_database(options), options.mart_namespace, options.facts_table
    )
    publish.publish_marts(tables, _get_publication(options))


def _mirror(spark: SparkSession, options: Namespace) -> None:
    """Copy the dimension and both marts to the database."""
    mirror_marts(
        _open_warehouse(spark, options), _get_database(options), options.mart_namespace
    )


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on a directory of input tables or on a warehouse."""
    _write_or_show(QUERIES[options.name](spark, options.data_dir), options)


def _verify(spark: SparkSession, options: Namespace) -> None:
    """Report row counts and previews of the warehouse tables alongside the audit log counts."""
    _write_or_show(verify(_open_warehouse(spark, options)), options)


def _attach(spark: SparkSession, options: Namespace) -> None:
    """Register the warehouse tables in the catalog. They persist if it uses a shared metastore."""
    _open_warehouse(spark, options).attach()


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run an SQL statement on the warehouse's tables, such as mart.country_year_wide."""
    _attach(spark, options)
    _write_or_show(spark.sql(options.statement), options)


def _parse_timestamp(text: str) -> datetime:
    timestamp = (
        datetime.now(timezone.utc) if text == "now" else datetime.fromisoformat(text)
    )
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


_OPTIONS = {
    "source": {"choices": SOURCES},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "folder of <table>.parquet, or a warehouse's root folder"},
    "statement": {"help": "Spark SQL"},
    "--warehouse": {"required": True, "help": "the warehouse's root folder"},
    "--staging-namespace": {"default": "staging"},
    "--mart-namespace": {"default": "mart"},
    "--payloads": {"required": True, "help": "Parquet table of landed responses"},
    "--catalog": {"help": "Parquet table of indicators; by default the standard ones"},
    "--countries": {"help": "Parquet table of countries; by default the standard ones"},
    "--connections": {
        "type": int,
        "default": CONNECTIONS,
        "help": "requests under way at once",
    },
    "--resume": {"action": "store_true", "help": "fetch only what is absent or broken"},
    "--year-floor": {"type": int, "default": YEAR_FLOOR, "help": "first year to load"},
    "--load-time": {
        "type": _parse_timestamp,
        "default": "now",
        "help": "ISO time, UTC unless stated",
    },
    "--incremental": {
        "action": "store_true",
        "help": "only keys loaded since the last build",
    },
    "--skip-publish": {"action": "store_true"},
    "--export-dir": {"help": "folder of the Parquet export, which is overwritten"},
    "--jdbc-url": {
        "help": "with the account in ANNUARY_JDBC_USER and ANNUARY_JDBC_PASSWORD"
    },
    "--reporting-namespace": {"default": "reporting"},
    "--facts-table": {
        "default": LONG_MART_SQL_NAME,
        "help": "the long mart in the database",
    },
    "--output": {"help": "new Parquet folder for all rows; by default a few are shown"},
}

_WAREHOUSE_OPTIONS = ("--warehouse", "--staging-namespace", "--mart-namespace")
_PAYLOAD_OPTIONS = ("--payloads", "--countries")
_LOAD_OPTIONS = ("--year-floor", "--load-time")
_PUBLISH_OPTIONS = ("--export-dir", "--jdbc-url", "--reporting-namespace")

_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Namespace], None], Sequence[str]]
] = {
    "download": (
        _download,
        (*_PAYLOAD_OPTIONS, "--catalog", "--connections", "--resume"),
    ),
    "refresh": (
        _refresh,
        (
            *_WAREHOUSE_OPTIONS,
            *_PAYLOAD_OPTIONS,
            *_LOAD_OPTIONS,
            *_PUBLISH_OPTIONS,
            "--skip-publish",
        ),
    ),
    "extract": (_extract, ("source", *_PAYLOAD_OPTIONS, "--output")),
    "load": (_load, ("source", *_WAREHOUSE_OPTIONS, *_PAYLOAD_OPTIONS, *_LOAD_OPTIONS)),
    "migrate-names": (_migrate_names, (*_WAREHOUSE_OPTIONS, "--countries")),
    "dimension": (_refresh_dimension, (*_WAREHOUSE_OPTIONS, "--countries")),
    "long-mart": (
        _build_long_mart,
        (*_WAREHOUSE_OPTIONS, *_LOAD_OPTIONS, "--incremental"),
    ),
    "wide-mart": (_build_wide_mart, _WAREHOUSE_OPTIONS),
    "publish": (_publish, (*_WAREHOUSE_OPTIONS, *_PUBLISH_OPTIONS)),
    "publish-from-database": (
        _publish_from_database,
        ("--mart-namespace", "--facts-table", *_PUBLISH_OPTIONS),
    ),
    "mirror": (_mirror, (*_WAREHOUSE_OPTIONS, "--jdbc-url")),
    "query": (_query, ("name", "data_dir", "--output")),
    "verify": (_verify, (*_WAREHOUSE_OPTIONS, "--output")),
    "attach": (_attach, _WAREHOUSE_OPTIONS),
    "sql": (_sql, ("statement", *_WAREHOUSE_OPTIONS, "--output")),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="annuary", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, flags) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in flags:
            subparser.add_argument(flag, **_OPTIONS[flag])
    return parser


def _get_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(
        spark,
        options.warehouse,
        staging_namespace=options.staging_namespace,
        mart_namespace=options.mart_namespace,
    )


def _open_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    namespaces = options.staging_namespace, options.mart_namespace
    return Warehouse.open(spark, options.warehouse, *namespaces)


def _read_payloads(spark: SparkSession, options: Namespace) -> DataFrame:
    return spark.read.schema(PAYLOADS_SCHEMA).parquet(options.payloads)


def _read_countries(spark: SparkSession, options: Namespace) -> DataFrame:
    return (
        spark.read.parquet(options.countries)
        if options.countries
        else standard_countries(spark)
    )


def _get_database(options: Namespace) -> Database:
    if not options.jdbc_url:
        raise SystemExit("annuary: --jdbc-url is needed to reach the database")
    credentials = os.environ.get("ANNUARY_JDBC_USER"), os.environ.get(
        "ANNUARY_JDBC_PASSWORD"
    )
    return Database(options.jdbc_url, *credentials)


def _get_publication(options: Namespace) -> publish.Publication:
    if not options.export_dir:
        raise SystemExit("annuary: --export-dir is needed to publish")
    return publish.Publication(
        options.export_dir, _get_database(options), options.reporting_namespace
    )


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=40)
