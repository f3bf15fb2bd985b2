"""Load, query and stream a logistics lakehouse."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from haulhouse.jobs import (
    bronze,
    compaction,
    dimensions,
    gold,
    publish,
    runs,
    silver,
    sla_refresh,
    stock_history,
    tsql,
    watermarks,
)
from haulhouse.jobs.analyses import Analyses
from haulhouse.jobs.reports import Reports
from haulhouse.jobs.stages import RetryPolicy
from haulhouse.lakehouse import Lakehouse
from haulhouse.operators.lineage import intermediate_results
from haulhouse.plans.dimensions import CUSTOMERS, PRODUCTS
from haulhouse.run import Run
from haulhouse.session import build_session
from haulhouse.sources.databases import JdbcPartitioning, read_database_table
from haulhouse.sources.drop_files import read_folder_lines
from haulhouse.sources.feeds import RAW_TABLES, SOURCES, TRACKING
from haulhouse.streaming import bronze as live_bronze
from haulhouse.streaming import masters, orders, shipments, stock
from haulhouse.streaming.batches import FileStreamSource

log = logging.getLogger(__name__)

# Jobs whose only required arguments are the lakehouse and the run.
JOBS: dict[str, Callable[[Lakehouse, Run], object]] = {
    "watermarks": watermarks.restore,
    "orders": silver.cleanse_orders,
    "carriers": dimensions.load_carriers,
    "shipments": silver.write_shipments,
    "milestones": silver.write_milestones,
    "inventory": silver.write_inventory,
    "customers": partial(dimensions.merge_master, entity=CUSTOMERS),
    "products": partial(dimensions.merge_master, entity=PRODUCTS),
    "customer-history": partial(dimensions.rebuild_history, entity=CUSTOMERS),
    "product-history": partial(dimensions.rebuild_history, entity=PRODUCTS),
    "gold": gold.load,
    "stock-history": stock_history.maintain,
    "sla-refresh": lambda lake, run: sla_refresh.refresh(
        lake, run, lake.dimension("dim_carrier").read()
    ),
    "publish": lambda lake, run: publish.publish_all(lake, run.load_date),
}

# Each stream takes the lakehouse, its file sources and the trigger interval `every`.
STREAMS = {
    "tracking-bronze": lambda lake, source, every: live_bronze.start_ingest(
        lake, TRACKING, "stream", source, every
    ),
    "order-status": orders.start_status,
    "order-windows": orders.start_windows,
    "order-deliveries": orders.start_deliveries,
    "shipment-sla": shipments.start_sla,
    "low-stock": lambda lake, source, every: stock.start_alerts(
        lake, gold.read(lake, "dim_warehouse"), source, every
    ),
    "customers": lambda lake, source, every: masters.start_dimension_merge(
        lake, CUSTOMERS, source, every
    ),
    "products": lambda lake, source, every: masters.start_dimension_merge(
        lake, PRODUCTS, source, every
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("haulhouse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        settings=dict(options.conf)
    )
    run = Run(options.clock, options.run_id, options.load_date, rebuild=options.rebuild)
    log.info("Run %s with clock %s", run.run_id, run.clock.isoformat())
    with intermediate_results():
        options.command(
            Lakehouse.under(spark, options.lake, options.history), run, options
        )


def _run_daily(lake: Lakehouse, run: Run, options: Namespace) -> None:
    """Land the five sources and take them through Bronze and Silver to Gold."""
    spark = lake.spark

    def read_table(
        name: str, partitioning: JdbcPartitioning | None = None
    ) -> DataFrame:
        if options.jdbc_url is None:
            return spark.read.parquet(name)
        return read_database_table(spark, options.jdbc_url, name, partitioning)

    inputs = runs.DailyInputs(
        order_pages=_read_pages(spark, options.order_pages),
        tracking_lines=read_folder_lines(spark, options.tracking_drop),
        inventory=read_table(
            options.inventory,
            options.jdbc_split and JdbcPartitioning(*options.jdbc_split),
        ),
        warehouses=read_table(options.warehouses),
        master_lines=options.master_drop
        and read_folder_lines(spark, options.master_drop),
        carriers=options.carriers and read_table(options.carriers),
    )
    runs.run_morning(lake, run, inputs, RetryPolicy(wait_seconds=options.retry_wait))


def _refresh_orders(lake: Lakehouse, run: Run, options: Namespace) -> None:
    """Take in new order pages and replace the day's order snapshot, at-risk list and order fact."""
    pages = _read_pages(lake.spark, options.order_pages)
    refresh = runs.refresh_orders if options.silver_only else runs.refresh_operations
    refresh(lake, run, pages, RetryPolicy(wait_seconds=options.retry_wait))


def _ingest(lake: Lakehouse, run: Run, options: Namespace) -> None:
    """Append a source's landed rows to its Bronze table."""
    rows_added = bronze.ingest(
        lake, run, SOURCES[options.source], options.folder, options.allow_new_columns
    )
    log.info("Added %d rows", rows_added)


def _run_jobs(lake: Lakehouse, run: Run, options: Namespace) -> None:
    """Run single jobs on what the lakehouse holds, in the order given."""
    for name in options.names:
        log.info("Finished %s: %s", name, JOBS[name](lake, run))


def _backfill(lake: Lakehouse, _run: Run, options: Namespace) -> None:
    """Rewrite the order snapshots of a range of load dates as they stood each morning."""
    log.info(
        "Wrote %d rows",
        silver.backfill_orders(lake, options.first_day, options.last_day),
    )


def _compact(lake: Lakehouse, _run: Run, options: Namespace) -> None:
    """Merge the small Bronze files of a source's past months, and print the folders that may now expire."""
    source = SOURCES[options.source]
    months = compaction.compact(
        lake, source, options.before, options.target_file_mb << 20
    )
    log.info("Merged %d months", len(months))
    print(*compaction.list_superseded_folders(lake, source), sep="\n")


def _run_report(lake: Lakehouse, _run: Run, options: Namespace) -> None:
    """Show or save a standing report over Gold."""
    _show_or_save(
        getattr(Reports(lake, options.load_date), options.name)(), options.output
    )


def _run_analysis(lake: Lakehouse, run: Run, options: Namespace) -> None:
    """Show or save an analysis over Bronze and Silver."""
    _show_or_save(
        getattr(Analyses(lake, run, options.first_day), options.name)(), options.output
    )


def _run_sql(lake: Lakehouse, run: Run, options: Namespace) -> None:
    """Show or save the result of a SQL query over the Gold tables."""
    if options.tsql:
        tsql.register_views(lake, run.clock, options.load_date)
    else:
        gold.register_views(lake, options.load_date)
    _show_or_save(lake.spark.sql(options.query), options.output)


def _run_stream(lake: Lakehouse, _run: Run, options: Namespace) -> None:
    """Keep a live table from arriving Parquet files."""
    sources = [
        FileStreamSource(folder, options.files_per_batch) for folder in options.inboxes
    ]
    STREAMS[options.name](lake, *sources, every=options.every).awaitTermination()


def _read_pages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(RAW_TABLES["order_api_pages"]).parquet(folder)


def _show_or_save(df: DataFrame, output_dir: str | None) -> None:
    if output_dir is None:
        df.show(truncate=False)
    else:
        df.write.parquet(output_dir)


def _public_methods(cls: type) -> list[str]:
    return [
        name
        for name, member in vars(cls).items()
        if callable(member) and not name.startswith("_")
    ]


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="haulhouse", description=__doc__)
    add = parser.add_argument
    add("--lake", required=True, help="root folder of the lakehouse")
    add("--history", help="folder of raw tables that count as the beginning of Bronze")
    add(
        "--clock",
        type=datetime.fromisoformat,
        default=datetime.now(timezone.utc),
        help="time of the run, in UTC",
    )
    add(
        "--run-id",
        help="the id of an earlier run resumes it; made from the clock unless given",
    )
    add("--load-date", type=date.fromisoformat, help="the snapshot to write or read")
    add(
        "--rebuild",
        action="store_true",
        help="compute from all of Bronze instead of continuing from stored results",
    )
    add(
        "--retry-wait",
        type=float,
        default=RetryPolicy().wait_seconds,
        help="seconds before a failed stage is retried",
    )
    add(
        "--conf",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Lakehouse, Run, Namespace], None]
    ) -> Callable[..., object]:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser.add_argument

    add = add_command("daily", _run_daily)
    add(
        "--order-pages",
        required=True,
        help="Parquet folder of the order API's responses",
    )
    add("--tracking-drop", required=True, help="the day's folder of tracking CSV files")
    add(
        "--master-drop",
        help="the week's folder of master data CSV files; leave out on other days",
    )
    add("--inventory", required=True, help="the stock table")
    add("--warehouses", required=True, help="the warehouse table")
    add("--carriers", help="the carrier table; leave out on days without a full copy")
    add(
        "--jdbc-url",
        help="read the three tables from this database instead of Parquet folders",
    )
    add(
        "--jdbc-split",
        nargs=4,
        metavar=JdbcPartitioning._fields,
        help="read the stock table over several connections",
    )

    add = add_command("refresh-orders", _refresh_orders)
    add(
        "--order-pages",
        required=True,
        help="Parquet folder of the order API's responses",
    )
    add("--silver-only", action="store_true", help="leave the order fact as it is")

    add = add_command("ingest", _ingest)
    add("source", choices=SOURCES)
    add(
        "folder",
        nargs="?",
        help="well-formed files to take instead of what the run has landed",
    )
    add(
        "--allow-new-columns",
        action="store_true",
        help="take in and log columns that the table lacks",
    )

    add = add_command("job", _run_jobs)
    add("names", nargs="+", choices=JOBS)

    add = add_command("backfill", _backfill)
    add("first_day", type=date.fromisoformat)
    add("last_day", type=date.fromisoformat)

    add = add_command("compact", _compact)
    add("source", choices=SOURCES)
    add(
        "before",
        type=date.fromisoformat,
        help="any day of the first month to leave untouched",
    )
    add("--target-file-mb", type=int, default=compaction.TARGET_FILE_BYTES >> 20)

    add = add_command("report", _run_report)
    add("name", choices=_public_methods(Reports))
    add("--output", help="new folder for the whole result as Parquet")

    add = add_command("analyse", _run_analysis)
    add("name", choices=_public_methods(Analyses))
    add(
        "--first-day",
        type=date.fromisoformat,
        default=date.min,
        help="leave earlier days out of daily figures",
    )
    add("--output", help="new folder for the whole result as Parquet")

    add = add_command("sql", _run_sql)
    add("query")
    add(
        "--tsql",
        action="store_true",
        help="show flags as 0 or 1 and offer GETDATE(), as a T-SQL warehouse does",
    )
    add("--output", help="new folder for the whole result as Parquet")

    add = add_command("stream", _run_stream)
    add("name", choices=STREAMS)
    add(
        "inboxes",
        nargs="+",
        help="folder in which files arrive; order-deliveries takes those of orders and scans",
    )
    add(
        "--every",
        help="keep running at an interval such as '5 minutes'; otherwise stop when caught up",
    )
    add("--files-per-batch", type=int, default=FileStreamSource.files_per_batch)
    return parser
