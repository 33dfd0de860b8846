"""Compute and forecast a personal price index for every card holder."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from basketindex.operators import forecast, reports, responses, scenario
from basketindex.operators.prices import rebase
from basketindex.operators.spending import categorize, monthly_weights
from basketindex.plans import forecasts, loads, publishing, refresh
from basketindex.plans.index_store import IndexStore
from basketindex.plans.monthly import MonthlyStore
from basketindex.plans.transaction_store import CurrentTransactions, TransactionLog
from basketindex.queries.catalog import all_queries
from basketindex.session import get_session
from basketindex.sources.export_files import read_export_files
from basketindex.sources.inputs import BYTES_PER_BATCH, stream_input
from basketindex.sources.price_files import FORMATS, read_price_responses
from basketindex.sources.tables import Table, read_stored
from basketindex.streaming import cards, requests
from basketindex.streaming import loads as stream_loads
from basketindex.taxonomy import BUCKETS, NATIONAL_SERIES

Arguments = argparse.Namespace

# Per streaming job: the table that arrives, the job, and the static inputs it takes, in order.
_STREAM_CONFIGS = {
    "lines": ("export_lines", stream_loads.load_lines, ()),
    "prices": ("price_responses", stream_loads.keep_latest_prices, ()),
    "weights": ("transactions_raw", cards.keep_weights, ()),
    "index": ("transactions_raw", cards.keep_index, ("prices",)),
    "recent": ("transactions_raw", cards.keep_recent_purchases, ()),
    "requests": (
        "shock_requests",
        requests.answer_requests,
        ("transactions", "prices"),
    ),
}


def _read_purchases(spark: SparkSession, args: Arguments) -> DataFrame:
    return categorize(read_stored(spark, args.transactions))


def _read_prices(spark: SparkSession, args: Arguments) -> DataFrame:
    return rebase(read_stored(spark, args.prices))


def load_transactions(spark: SparkSession, args: Arguments) -> None:
    """Load CSV exports into a clean table of transactions."""
    loads.load_transactions(
        spark, args.csv, args.output, strict=args.strict, recover=args.recover
    )
    if args.quarantine:
        loads.quarantine_lines(
            read_export_files(spark, args.csv), args.quarantine, args.recover
        )


def load_prices(spark: SparkSession, args: Arguments) -> None:
    """Load saved answers of the price service into the monthly price table."""
    saved = read_price_responses(spark, args.responses, args.saved_as)
    loads.load_prices(saved, args.output, args.series, *args.years, strict=args.strict)


def full_refresh(spark: SparkSession, args: Arguments) -> None:
    """Rebuild everything from exports and price answers, or resume a stopped run."""
    paths = args.csv, args.responses, args.output
    refresh.full_refresh(spark, *paths, args.steps, args.saved_as, args.estimator)


def forecast_index(spark: SparkSession, args: Arguments) -> None:
    """Forecast every card of a stored index."""
    index = read_stored(spark, args.index)
    forecasts.write_forecast(index, args.output, args.steps, args.estimator)


def publish_dashboard(spark: SparkSession, args: Arguments) -> None:
    """Publish the relations that the dashboard reads."""
    dashboard = publishing.Dashboard(spark, args.output)
    dashboard.publish(
        _read_purchases(spark, args), _read_prices(spark, args), args.estimator
    )


def export_charts(spark: SparkSession, args: Arguments) -> None:
    """Export the data of every card's charts, without card numbers."""
    charts = publishing.Charts(spark, args.output)
    charts.publish(
        _read_purchases(spark, args), _read_prices(spark, args), args.estimator
    )


def show_card(spark: SparkSession, args: Arguments) -> None:
    """Print the dashboard's panels for one card: the given one, a random one or the first."""
    dashboard = publishing.Dashboard(spark, args.dashboard)
    card = args.card
    if card is None:
        picked = reports.pick_card(
            dashboard.read()["personal_index"], args.seed or 0
        ).first()
        if picked is None:
            raise SystemExit("no card has an index")
        card = picked.default_card if args.seed is None else picked.random_card
    for title, panel in dashboard.panels(card, args.bucket, args.shock).items():
        print(f"{title} (card {card})")
        panel.show(args.rows, truncate=False)


def add_exports(spark: SparkSession, args: Arguments) -> None:
    """Add the CSV exports that are new to a store of transactions."""
    store = (CurrentTransactions if args.apply_corrections else TransactionLog)(
        spark, args.store
    )
    print(f"{store.add_files(read_export_files(spark, args.csv))} new files")


def update_index(spark: SparkSession, args: Arguments) -> None:
    """Apply new prices or a batch of transactions to a stored index, and to its forecast."""
    if bool(args.transactions) != bool(args.batch):
        raise SystemExit("--transactions and --batch go together")
    store = IndexStore(spark, args.store)
    if args.prices:
        store.set_prices(_read_prices(spark, args))
    if args.transactions:
        store.add_transactions(read_stored(spark, args.transactions), args.batch)
    if args.forecast:
        forecasts.refresh_forecast(store, args.forecast, args.steps, args.estimator)


def monthly_update(spark: SparkSession, args: Arguments) -> None:
    """Take new exports and price answers into a store, and publish index and forecast together."""
    store = MonthlyStore(spark, args.store, args.steps, args.estimator)
    if args.history:
        store.start_from(*(read_stored(spark, path) for path in args.history))
    saved = read_price_responses(spark, args.responses, args.saved_as)
    store.update(read_export_files(spark, args.csv), saved)
    print(f"edition {store.edition()} is published")


def stream(spark: SparkSession, args: Arguments) -> None:
    """Keep a table current from the Parquet files that arrive in a landing folder."""
    source, job, needs = _STREAM_CONFIGS[args.job]
    if missing := [f"--{name}" for name in needs if not getattr(args, name)]:
        raise SystemExit(f"the {args.job} stream needs {' and '.join(missing)}")
    static = (
        (
            _read_prices(spark, args)
            if name == "prices"
            else monthly_weights(_read_purchases(spark, args))
        )
        for name in needs
    )
    arriving = stream_input(spark, source, args.landing, args.bytes_per_batch)
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job(arriving, *static, args.output).trigger(**trigger).start().awaitTermination()


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query over a folder of input tables, and print or store its result."""
    result = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        Table(spark, args.output).replace(result)
    else:
        result.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="basketindex", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *paths: str) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        summary = inspect.getdoc(run)
        one = commands.add_parser(name, help=summary, description=summary)
        one.set_defaults(run=run)
        for path in paths:
            one.add_argument(path)
        return one

    one = command(load_transactions, "csv", "output")
    one.add_argument("--quarantine", help="where to store the lines that are dropped")
    one.add_argument(
        "--strict", action="store_true", help="stop if a file lacks a column"
    )
    one.add_argument(
        "--recover", action="store_true", help="also read multi-line records"
    )

    price_load = command(load_prices, "responses", "output")
    price_load.add_argument("--series", nargs="+", default=NATIONAL_SERIES)
    years = (responses.FIRST_YEAR, responses.LAST_YEAR)
    price_load.add_argument(
        "--years", nargs=2, type=int, default=years, metavar=("FIRST", "LAST")
    )
    price_load.add_argument(
        "--strict", action="store_true", help="stop at a bad response or value"
    )

    rebuild = command(full_refresh, "csv", "responses", "output")
    prediction = command(forecast_index, "index", "output")
    dashboard = command(publish_dashboard, "transactions", "prices", "output")
    charts = command(export_charts, "transactions", "prices", "output")

    lookup = command(show_card, "dashboard")
    lookup.add_argument("--card")
    lookup.add_argument("--seed", type=int, help="pick a random card with this seed")
    lookup.add_argument("--bucket", choices=BUCKETS, help="the bucket to shock")
    shocks = range(-scenario.MAX_SHOCK_PCT, scenario.MAX_SHOCK_PCT + 1)
    lookup.add_argument(
        "--shock", type=int, choices=shocks, default=0, metavar="PERCENT"
    )

    one = command(add_exports, "csv", "store")
    one.add_argument(
        "--apply-corrections", action="store_true", help="keep one row per trans_num"
    )

    update = command(update_index, "store")
    update.add_argument(
        "--prices", help="a price table to use from now on; needed the first time"
    )
    update.add_argument("--transactions", help="newly loaded transactions")
    update.add_argument(
        "--batch", help="a name for them, by which a retry is recognised"
    )
    update.add_argument("--forecast", help="a forecast table to keep in step")

    monthly = command(monthly_update, "store", "csv", "responses")
    history = "the tables that a new store starts from"
    monthly.add_argument(
        "--history", nargs=2, metavar=("TRANSACTIONS", "PRICES"), help=history
    )

    one = command(stream)
    one.add_argument("job", choices=_STREAM_CONFIGS)
    for name in ("landing", "output", "--transactions", "--prices"):
        one.add_argument(name)
    one.add_argument("--bytes-per-batch", type=int, default=BYTES_PER_BATCH)
    one.add_argument("--every", help="keep running at an interval, such as '5 minutes'")

    named, known = command(query), all_queries()
    named.formatter_class = argparse.RawDescriptionHelpFormatter
    named.epilog = "\n".join(
        f"{name:28}{inspect.getdoc(run)}" for name, run in known.items()
    )
    named.add_argument("name", choices=known, metavar="name")
    named.add_argument("data_dir")
    named.add_argument("--output", help="store the result here instead of printing it")

    for one in (price_load, rebuild, monthly):
        one.add_argument("--saved-as", choices=FORMATS, default="archive")
    for one in (rebuild, prediction, update, monthly, dashboard, charts):
        default = forecast.DEFAULT_ESTIMATOR
        one.add_argument("--estimator", choices=forecast.ESTIMATORS, default=default)
    for one in (rebuild, prediction, update, monthly):
        one.add_argument(
            "--steps", type=int, default=forecast.HORIZON, help="months to forecast"
        )
    for one in (lookup, named):
        one.add_argument(
            "--rows", type=int, default=100, help="rows to print per table"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the current Spark session, or in a new one."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(get_session(), args)
    except (loads.ExportLoadError, loads.PriceLoadError, FileNotFoundError) as error:
        raise SystemExit(f"basketindex: {error}") from error
