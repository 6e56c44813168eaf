"""The command line: one sub-command per job, for use by hand or from any scheduler."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotmill.model import CORE_TABLES
from plotmill.operators.cleaning import utc_now
from plotmill.plans import (
    dictionary_history,
    enrich,
    folders,
    load,
    maintenance,
    migration,
    packet_ids,
    replicate,
    setup,
)
from plotmill.queries.catalog import QUERIES
from plotmill.session import build_session
from plotmill.sinks.jdbc import Database
from plotmill.sinks.warehouse import TARGET_FILE_BYTES, Warehouse
from plotmill.sources import drop_folder
from plotmill.sources.dataset import Dataset
from plotmill.sources.dictionary import Dictionary, read_dictionary
from plotmill.streaming.drop_watch import watch_drop_folder

# The table in which a load of real folders says what became of each file.
FILE_OUTCOMES_QUERY = "file_outcomes"


class Invocation:
    """The parsed arguments, and the inputs and outputs that they name."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.args = args

    def files(self) -> DataFrame:
        if self.args.archive:
            return drop_folder.read_archive(self.spark, self.args.drop_folder)
        return packet_ids.packet_files(self.listing)

    @cached_property
    def listing(self) -> DataFrame:
        listed = drop_folder.read_folders(self.spark, self.args.drop_folder)
        return packet_ids.register_folders(listed, self.warehouse())

    def dictionary(self) -> Dictionary:
        return read_dictionary(self.spark, self.args.dictionary, self.args.which)

    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.database, self.args.location)


def _setup(run: Invocation) -> DataFrame:
    """Create the dictionary's tables if absent, and list the files in the drop folder."""
    return setup.run_daily_setup(run.warehouse(), run.dictionary(), run.files())


def _load(run: Invocation) -> DataFrame:
    """Load the files that are new, changed or deleted, and total the ledger."""
    args, files = run.args, run.files()
    options = load.LoadOptions(
        args.tables, args.load_time or utc_now(), strict=args.strict, prune=args.prune
    )
    if args.reload:
        files = files.where(files.packet_id.isin(args.reload))
    ledger = load.load_packets(
        files, run.dictionary(), run.warehouse(), options, reload=bool(args.reload)
    )
    if not args.archive:
        warehouse = run.warehouse()
        warehouse.replace(
            FILE_OUTCOMES_QUERY,
            folders.summarize_file_outcomes(run.listing, warehouse, args.tables),
        )
        counts = (
            warehouse.read(FILE_OUTCOMES_QUERY).groupBy("outcome").count().collect()
        )
        print(
            f"Files, as listed in {FILE_OUTCOMES_QUERY}:",
            ", ".join(f"{n} {outcome}" for outcome, n in sorted(counts)) or "none",
        )
    totals = (F.sum(name).alias(name) for name in load.COUNT_COLUMNS)
    return ledger.groupBy("table_name").agg(*totals).orderBy("table_name")


def _watch(run: Invocation) -> None:
    """Load each packet when its ready marker lands."""
    args = run.args
    watching = watch_drop_folder(
        args.drop_folder,
        run.dictionary(),
        run.warehouse(),
        interval=args.every,
        archive=args.archive,
    )
    watching.awaitTermination()


def _enrich(run: Invocation) -> None:
    """Label the stored indicators with their regions and land cover."""
    maps = Dataset(run.spark, run.args.maps)
    polygons = maps.read("gis_polygons")
    if not enrich.enrich_warehouse(
        run.warehouse(), polygons, maps.raster(), after_load=run.args.after_load
    ):
        print("There are no indicators to label.")


def _drift(run: Invocation) -> DataFrame:
    """List the columns that only the dictionary or only the warehouse has."""
    return setup.detect_schema_drift(run.warehouse(), run.dictionary(), run.args.tables)


def _publish(run: Invocation) -> DataFrame:
    """Add the packets' dictionary workbooks to the dictionary history."""
    return dictionary_history.publish(run.files(), run.warehouse(), utc_now().date())


def _restore(run: Invocation) -> DataFrame:
    """Rebuild the dictionary history from the packets' backup workbooks."""
    return dictionary_history.restore(run.files(), run.warehouse())


def _withdraw(run: Invocation) -> DataFrame:
    """Remove a project's visits and observations. The ledger keeps them from loading again."""
    warehouse = run.warehouse()
    children = [
        table.name
        for table in run.dictionary().values()
        if table.rules.is_child and load.is_loaded(warehouse, table)
    ]
    project_keys = (
        warehouse.read(load.LEDGER).select("packet_id", "projectkey").distinct()
    )
    warehouse.delete(
        load.KEY_CLAIMS,
        project_keys.where(project_keys.projectkey == run.args.project).select(
            "packet_id"
        ),
    )
    return maintenance.delete_project(
        warehouse, project_keys, run.args.project, children
    )


def _migrate(run: Invocation) -> DataFrame:
    """Give the stored tables the dictionary's names, order and types."""
    return migration.migrate(run.warehouse(), run.dictionary())


def _compact(run: Invocation) -> None:
    """Merge the small files of stored tables."""
    warehouse = run.warehouse()
    for table in run.args.tables:
        if warehouse.compact(table, run.args.target_mb * 2**20):
            print(
                f"Compacted {table}. These folders can now be removed:",
                *warehouse.superseded(table),
                sep="\n",
            )


def _replicate(run: Invocation) -> None:
    """Make a relational database equal to the warehouse, sending only what differs."""
    database = Database(run.spark, run.args.url, connections=run.args.connections)
    replicate.copy_to_database(
        run.warehouse(), database, run.dictionary().usable(run.args.tables)
    )


def _query(run: Invocation) -> DataFrame:
    """Run a ready-made query over a data folder."""
    return QUERIES[run.args.name](run.spark, run.args.data_dir)


def build_parser() -> argparse.ArgumentParser:
    files, dictionary, warehouse, tables = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    files.add_argument(
        "--drop-folder", required=True, help="folder with one folder per packet"
    )
    files.add_argument(
        "--archive",
        action="store_true",
        help="the drop folder is a Parquet table of files",
    )
    dictionary.add_argument(
        "--dictionary",
        required=True,
        help="workbook, folder of workbooks or Parquet table",
    )
    dictionary.add_argument(
        "--which",
        type=int,
        default=0,
        help="which of a folder's workbooks to use, from 0",
    )
    warehouse.add_argument(
        "--database", required=True, help="catalog database of the warehouse"
    )
    warehouse.add_argument(
        "--location", help="the warehouse's folder, unless the catalog knows it"
    )
    tables.add_argument(
        "--tables", nargs="+", default=CORE_TABLES, help="default: the ten core tables"
    )

    parser = argparse.ArgumentParser(prog="plotmill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        job: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = job.__name__.lstrip("_")
        added = commands.add_parser(
            name, parents=parents, help=job.__doc__, description=job.__doc__
        )
        added.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing its start",
        )
        added.set_defaults(job=job)
        return added

    command(_setup, files, dictionary, warehouse)
    loading = command(_load, files, dictionary, warehouse, tables)
    loading.add_argument(
        "--load-time", type=datetime.fromisoformat, help="default: now, in UTC"
    )
    loading.add_argument(
        "--strict",
        action="store_true",
        help="fail on bad data instead of setting it aside",
    )
    loading.add_argument(
        "--reload",
        nargs="+",
        type=int,
        metavar="PACKET",
        help="load these packets afresh",
    )
    loading.add_argument(
        "--prune",
        action="store_true",
        help="remove the rows of packets that the folder no longer has",
    )
    watching = command(_watch, files, dictionary, warehouse)
    watching.add_argument(
        "--every",
        help="e.g. '5 minutes'; default: stop when all present files are handled",
    )
    enriching = command(_enrich, warehouse)
    enriching.add_argument(
        "--maps", required=True, help="data folder with polygons and raster"
    )
    enriching.add_argument(
        "--after-load",
        type=int,
        metavar="ID",
        help="label only the loads after this one",
    )
    command(_migrate, dictionary, warehouse)
    command(_compact, warehouse, tables).add_argument(
        "--target-mb", type=int, default=TARGET_FILE_BYTES >> 20
    )
    command(_drift, dictionary, warehouse, tables)
    command(_publish, files, warehouse)
    command(_restore, files, warehouse)
    command(_withdraw, dictionary, warehouse).add_argument("project")
    replicating = command(_replicate, dictionary, warehouse, tables)
    replicating.add_argument("--url", required=True, help="JDBC URL of the database")
    replicating.add_argument("--connections", type=int, default=8)
    querying = command(_query)
    querying.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    querying.add_argument("data_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    result = args.job(
        Invocation(SparkSession.getActiveSession() or build_session(), args)
    )
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(50, truncate=40)
