"""Command-line interface with one subcommand per job."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.functions.dates import in_date_range
from basketline.functions.paths import ARCHIVE, DELIVERY
from basketline.operators import reports, volume_weighted
from basketline.operators.basket import base_prices
from basketline.operators.cleaning import ALL_CHECKS
from basketline.operators.pricing import MERGE_RULES
from basketline.plans import (
    corrections,
    history,
    layers,
    learning,
    publish,
    quality,
    reviews,
    trends,
    validation,
)
from basketline.plans.archive import archive_files
from basketline.plans.compute import compute_index, store_dimensions, update_index
from basketline.plans.daily import restate, run_daily_batch, store_catalogue
from basketline.plans.daily_files import run_daily_files
from basketline.plans.gate import OVERALL_INDEX, GateOutcome
from basketline.plans.load import BadInputError, load_warehouse
from basketline.plans.refresh import TRIAL_FILES, refresh
from basketline.queries.catalogue import all_queries
from basketline.queries.dataset import Dataset
from basketline.session import build_session
from basketline.sources.files import FileFolder, read_whole_files, stream_whole_files
from basketline.sources.inputs import SCHEMAS, stream_inbox
from basketline.sources.tables import IncompleteTableError
from basketline.sources.warehouse import DAILY_PRICES_BY_DAY, PRICE_INDEX, Warehouse
from basketline.streaming import audit, feed, ingest, offers, prices

logger = logging.getLogger("basketline")

EXIT_BAD_INPUT = 1
EXIT_QUALITY_GATE_FAILED = 3

LAYOUTS = {"delivery": DELIVERY, "archive": ARCHIVE}
QUOTE_STREAMS = {
    "prices": prices.upsert_daily_prices,
    "index": prices.maintain_index,
    "current-prices": offers.track_current_prices,
    "jump-alerts": offers.alert_on_jumps,
    "repeats": feed.filter_repeats,
    "feed-health": feed.monitor_feed,
    "shop-activity": feed.track_shop_activity,
}

Argument = tuple[str, dict]
Handler = Callable[[SparkSession, Namespace], int | None]

_COMMANDS: dict[str, tuple[Handler, Sequence[Argument]]] = {}


def _argument(name: str, description: str, **options: object) -> Argument:
    return name, {"help": description, **options}


def _flag(name: str, description: str) -> Argument:
    return _argument(name, description, action="store_true")


def _command(name: str, *arguments: Argument) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, arguments
        return handler

    return register


_FILES = _argument("files", "folder of CSV files: one feed, or a folder per feed")
_TABLES = _argument("tables", "folder of Parquet input tables")
_LAYOUT = _argument(
    "--layout", "how the files are arranged", choices=LAYOUTS, default="delivery"
)
_LIMIT = _argument(
    "--limit", "take only the first LIMIT daily files in path order", type=int
)
_START = _argument("--start", "first day, as YYYY-MM-DD", type=date.fromisoformat)
_END = _argument("--end", "last day, as YYYY-MM-DD", type=date.fromisoformat)
_BASE_DATE = _argument(
    "--base-date", "base day, if not the first priced one", type=date.fromisoformat
)
_REPORT_TO = _argument(
    "--report-to", "export the published days and the trend series to this folder"
)
_EVERY = _argument(
    "--every",
    "keep running at this interval, such as '1 minute', instead of stopping when caught up",
)
_OUTPUT = _argument(
    "--output", "write all rows to this new Parquet folder instead of showing the first"
)


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    if args.warehouse is None and args.database is None:
        raise SystemExit(f"{args.command} needs --warehouse or --database")
    return Warehouse(spark, args.warehouse, args.database, args.day_partitions)


def _show_or_write(df: DataFrame, output_path: str | None = None) -> None:
    if output_path is None:
        df.show(truncate=False)
    else:
        df.write.parquet(output_path)


def _gate_exit_code(outcome: GateOutcome) -> int:
    return EXIT_QUALITY_GATE_FAILED if outcome.newest_blocked else 0


@_command("create-tables")
def _create_tables(spark: SparkSession, args: Namespace) -> None:
    """Create the four core tables if they do not exist, and list the warehouse's tables."""
    print(*_get_warehouse(spark, args).create_tables(), sep="\n")


@_command("archive", _FILES, _argument("archive", "root of the raw archive"), _LIMIT)
def _archive(spark: SparkSession, args: Namespace) -> None:
    """Copy new and changed source files into the raw archive."""
    archive_files(read_whole_files(spark, args.files), args.archive, limit=args.limit)


@_command("validate", _FILES)
def _validate(spark: SparkSession, args: Namespace) -> None:
    """Write a validation report for each daily source file and a log of its invalid lines."""
    warehouse = _get_warehouse(spark, args)
    files_df = read_whole_files(spark, args.files)
    _show_or_write(
        validation.validate_files(warehouse, files_df).groupBy("status").count()
    )
    _show_or_write(
        validation.validate_lines(warehouse, files_df).groupBy("reason").count()
    )


@_command(
    "load",
    _FILES,
    _LAYOUT,
    _LIMIT,
    _flag("--dimensions-only", "leave the daily prices as they are"),
    _flag("--strict", "fail before any write if something cannot be read"),
)
def _load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the dimension tables and daily prices from CSV files."""
    files = FileFolder(spark, args.files)
    load_warehouse(
        _get_warehouse(spark, args),
        files,
        LAYOUTS[args.layout],
        args.limit,
        args.dimensions_only,
        args.strict,
    )


@_command("compute", _BASE_DATE)
def _compute(spark: SparkSession, args: Namespace) -> None:
    """Compute the index table, and show its first and last days and the latest category ranking."""
    warehouse = _get_warehouse(spark, args)
    compute_index(warehouse, base_date=args.base_date)
    index_df = warehouse.read(PRICE_INDEX)
    _show_or_write(reports.get_head_and_tail(reports.get_total_series(index_df)))
    _show_or_write(reports.get_latest_ranking(index_df))


@_command("export", _argument("folder", "where the files go"))
def _export(spark: SparkSession, args: Namespace) -> None:
    """Write the index table and the two chart series as CSV files."""
    publish.export_reports(_get_warehouse(spark, args), args.folder)


@_command(
    "publish",
    _argument("folder", "the exported files"),
    _argument("root", "gets the copies in its result folder"),
)
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the exported files."""
    _show_or_write(publish.publish_reports(spark, args.folder, args.root))


@_command(
    "refresh",
    _FILES,
    _LAYOUT,
    _argument("--days", "load only the earliest DAYS days, from all feeds", type=int),
    _flag("--no-load", "use the stored prices"),
    _flag("--no-compute", "use the stored index"),
    _argument("--publish-to", "export and publish the reports beneath this folder"),
)
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Load, compute and publish in one run."""
    stages = {
        "load": not args.no_load,
        "compute": not args.no_compute,
        "publish_to": args.publish_to,
    }
    _show_or_write(
        refresh(
            _get_warehouse(spark, args),
            FileFolder(spark, args.files),
            LAYOUTS[args.layout],
            args.days,
            **stages,
        )
    )


@_command(
    "trial",
    _FILES,
    _LAYOUT,
    _argument("--limit", "number of daily files", type=int, default=TRIAL_FILES),
)
def _trial_run(spark: SparkSession, args: Namespace) -> None:
    """Load the first few daily files, compute the index and show each table's row count."""
    files = FileFolder(spark, args.files)
    _show_or_write(
        refresh(
            _get_warehouse(spark, args),
            files,
            LAYOUTS[args.layout],
            file_limit=args.limit,
        )
    )


@_command("gate")
def _quality_gate(spark: SparkSession, args: Namespace) -> int:
    """Publish the stored overall index for days that pass the quality gate. Exits with 3 if the latest day fails."""
    warehouse = _get_warehouse(spark, args)
    return _gate_exit_code(
        OVERALL_INDEX.publish(
            warehouse, reports.get_total_series(warehouse.read(PRICE_INDEX))
        )
    )


@_command(
    "daily",
    _TABLES,
    _START,
    _END,
    _BASE_DATE,
    _REPORT_TO,
    _flag(
        "--drilldown",
        "take in the product list and category tree, for category and product indices",
    ),
)
def _daily(spark: SparkSession, args: Namespace) -> int:
    """Run the next-day batch on typed quotes for a date or date range. Exits with 3 if the latest day is blocked."""
    warehouse = _get_warehouse(spark, args)
    dataset = Dataset(spark, args.tables)
    if args.drilldown:
        store_catalogue(
            warehouse, dataset.table("products"), dataset.table("categories")
        )
    return _gate_exit_code(
        run_daily_batch(
            warehouse,
            dataset.quotes(),
            args.start,
            args.end,
            args.base_date,
            args.report_to,
        )
    )


@_command("daily-files", _FILES, _START, _END, _BASE_DATE, _REPORT_TO)
def _daily_files(spark: SparkSession, args: Namespace) -> int:
    """Run the next-day batch on new and late-arriving files. Exits with 3 if the latest day is blocked."""
    warehouse = _get_warehouse(spark, args)
    files_df = read_whole_files(spark, args.files)
    return _gate_exit_code(
        run_daily_files(
            warehouse, files_df, args.start, args.end, args.base_date, args.report_to
        )
    )


@_command(
    "restate",
    _argument(
        "--checks", "what a quote must pass from now on", choices=ALL_CHECKS, nargs="*"
    ),
    _argument("--base-date", "the new base day", type=date.fromisoformat),
    _REPORT_TO,
)
def _restate(spark: SparkSession, args: Namespace) -> int:
    """Rebuild all daily batch outputs with new cleaning rules, a new base date or both."""
    return _gate_exit_code(
        restate(
            _get_warehouse(spark, args), args.checks, args.base_date, args.report_to
        )
    )


@_command("land", _TABLES)
def _land(spark: SparkSession, args: Namespace) -> None:
    """Ingest typed quotes into the raw layer and write the dimension tables."""
    warehouse = _get_warehouse(spark, args)
    dataset = Dataset(spark, args.tables)
    layers.land_quotes(warehouse, dataset.quotes())
    store_dimensions(warehouse, dataset.table("products"), dataset.table("categories"))


@_command(
    "rebuild",
    _argument("start", "first day, as YYYY-MM-DD", type=date.fromisoformat),
    _argument("end", "last day, as YYYY-MM-DD", type=date.fromisoformat),
    _argument(
        "--rule", "how a day's quotes merge", choices=MERGE_RULES, default="geometric"
    ),
)
def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild prices and index values for a date range from the raw layer."""
    layers.rebuild_days(_get_warehouse(spark, args), args.start, args.end, args.rule)


@_command(
    "clean",
    _TABLES,
    _flag("--keep-uncategorized", "file quotes without a category as unknown"),
)
def _clean(spark: SparkSession, args: Namespace) -> None:
    """Write the clean layer and the log of dropped quotes."""
    quotes_df = Dataset(spark, args.tables).quotes()
    layers.write_clean_layer(
        _get_warehouse(spark, args),
        quotes_df,
        keep_uncategorized=args.keep_uncategorized,
    )


@_command("quarantine", _TABLES)
def _quarantine_prices(spark: SparkSession, args: Namespace) -> None:
    """Store normal daily prices for the index and quarantine anomalous ones for review."""
    quality.quarantine(
        _get_warehouse(spark, args), Dataset(spark, args.tables).quotes()
    )


@_command("quality", _TABLES, _START, _END)
def _record_quality(spark: SparkSession, args: Namespace) -> None:
    """Record daily data quality metrics."""
    quality.record_quality(
        _get_warehouse(spark, args),
        Dataset(spark, args.tables).quotes(),
        args.start,
        args.end,
    )


@_command(
    "corrections",
    _TABLES,
    _flag("--start-over", "first store the prices as they were delivered"),
    _flag("--compute", "then compute those days of the index table"),
)
def _merge_corrections(spark: SparkSession, args: Namespace) -> None:
    """Merge corrections into the stored prices, and list the dates whose index must be recomputed."""
    warehouse = _get_warehouse(spark, args)
    dataset = Dataset(spark, args.tables)
    if args.start_over or warehouse.read(DAILY_PRICES_BY_DAY).isEmpty():
        corrections.store_uncorrected_prices(warehouse, dataset.quotes())
    affected_dates = corrections.merge_corrections(
        warehouse, dataset.quotes(), dataset.table("quote_corrections")
    )
    print(*affected_dates, sep="\n")
    if args.compute:
        update_index(warehouse)


@_command("reviews", _TABLES)
def _apply_reviews(spark: SparkSession, args: Namespace) -> None:
    """Apply manual review decisions and store the resulting index."""
    dataset = Dataset(spark, args.tables)
    reviews.apply_reviews(
        _get_warehouse(spark, args),
        dataset.quotes(),
        dataset.table("quote_reviews"),
        dataset.weights(),
    )


@_command("history", _TABLES, _BASE_DATE)
def _rebuild_history(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the published history with all rules applied."""
    dataset = Dataset(spark, args.tables)
    amendment_dfs = dataset.table("quote_corrections"), dataset.table("quote_reviews")
    history.rebuild_history(
        _get_warehouse(spark, args),
        dataset.quotes(),
        dataset.table("products"),
        dataset.dim_category(),
        *amendment_dfs,
        args.base_date,
    )


@_command("results", _TABLES, _BASE_DATE)
def _store_results(spark: SparkSession, args: Namespace) -> None:
    """Store the three volume-weighted indices at overall, category and product level."""
    dataset = Dataset(spark, args.tables)
    prices_df = dataset.traded_prices().filter(
        in_date_range(F.col("dt"), args.base_date, None)
    )
    matched_df = volume_weighted.match_base(
        prices_df, base_prices(prices_df, "sales_volume", base_date=args.base_date)
    )
    indices_df = volume_weighted.all_levels(
        matched_df, dataset.table("products"), dataset.dim_category()
    )
    trends.store_results(_get_warehouse(spark, args), indices_df)


@_command(
    "trend",
    _argument("target", "the JSON file to write"),
    _argument(
        "--level",
        "level of the series",
        choices=volume_weighted.LEVELS,
        default="overall",
    ),
    _argument(
        "--formulas",
        "formulas to export",
        choices=volume_weighted.FORMULAS,
        nargs="+",
        default=["laspeyres", "fisher"],
    ),
    _argument("--category-id", "the category, for the category level", type=int),
    _argument("--product-id", "the product, for the sku level", type=int),
    _START,
    _END,
)
def _export_trend(spark: SparkSession, args: Namespace) -> None:
    """Export one stored series as JSON."""
    series_args = args.level, args.formulas, args.category_id, args.product_id
    trends.export_trend(
        _get_warehouse(spark, args), args.target, *series_args, args.start, args.end
    )


@_command(
    "place-products",
    _TABLES,
    _flag("--train", "learn the model afresh instead of using the stored one"),
    _OUTPUT,
)
def _classify_products(spark: SparkSession, args: Namespace) -> None:
    """Predict each product's top-level category from its name."""
    dataset = Dataset(spark, args.tables)
    job = learning.train_name_model if args.train else learning.place_products
    _show_or_write(
        job(
            _get_warehouse(spark, args),
            dataset.table("products"),
            dataset.dim_category(),
        ),
        args.output,
    )


@_command(
    "score-quotes",
    _TABLES,
    _flag("--train", "learn the model afresh instead of using the stored one"),
    _OUTPUT,
)
def _score_quotes(spark: SparkSession, args: Namespace) -> None:
    """Predict the error probability of each quote."""
    warehouse = _get_warehouse(spark, args)
    dataset = Dataset(spark, args.tables)
    if args.train:
        _show_or_write(
            learning.train_error_model(
                warehouse, dataset.quotes(), dataset.table("quote_reviews")
            ),
            args.output,
        )
    else:
        _show_or_write(learning.score_quotes(warehouse, dataset.quotes()), args.output)


@_command(
    "stream",
    _argument("job", "what to keep current", choices=QUOTE_STREAMS),
    _argument("inbox", "folder in which Parquet files of quotes land"),
    _EVERY,
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on incoming quotes."""
    quotes_df = stream_inbox(spark, args.inbox, SCHEMAS["price_quotes"])
    QUOTE_STREAMS[args.job](
        _get_warehouse(spark, args), quotes_df, args.every
    ).awaitTermination()


@_command(
    "stream-corrections",
    _argument("quotes", "inbox of quotes"),
    _argument("corrections", "inbox of corrections"),
    _EVERY,
)
def _stream_corrections(spark: SparkSession, args: Namespace) -> None:
    """Join incoming corrections to their original quotes."""
    quotes_df = stream_inbox(spark, args.quotes, SCHEMAS["price_quotes"])
    corrections_df = stream_inbox(spark, args.corrections, SCHEMAS["quote_corrections"])
    audit.audit_corrections(
        _get_warehouse(spark, args), quotes_df, corrections_df, args.every
    ).awaitTermination()


@_command("stream-files", _FILES, _EVERY)
def _stream_files(spark: SparkSession, args: Namespace) -> None:
    """Ingest daily CSV files as they arrive."""
    ingest.ingest_files(
        _get_warehouse(spark, args), stream_whole_files(spark, args.files), args.every
    ).awaitTermination()


@_command("queries")
def _list_queries(spark: SparkSession, args: Namespace) -> None:
    """List the built-in queries."""
    for name, query in sorted(all_queries().items()):
        print(f"{name:30}{query.__doc__.splitlines()[0]}")


@_command(
    "query",
    _argument("name", "a ready-made query", choices=all_queries(), metavar="name"),
    _TABLES,
    _OUTPUT,
)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query."""
    _show_or_write(all_queries()[args.name](spark, args.tables), args.output)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="basketline", description="Daily price indices from online shop quotes."
    )
    parser.add_argument("--warehouse", help="folder of the stored tables")
    parser.add_argument(
        "--database", help="catalog database in which the tables are registered"
    )
    parser.add_argument(
        "--day-partitions",
        action="store_true",
        help="partition even the loaded tables by day",
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument, options in arguments:
            subparser.add_argument(argument, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        return args.handler(build_session(args.master), args) or 0
    except (BadInputError, FileNotFoundError, IncompleteTableError) as error:
        logger.error("%s", error)
        return EXIT_BAD_INPUT
