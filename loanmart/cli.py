"""Build and maintain a credit-risk data mart, and run reports on it."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from loanmart.plans.backfill import resume_backfill, run_backfill, run_month
from loanmart.plans.catalog import TABLES
from loanmart.plans.corrections import correct_loans
from loanmart.plans.late_data import refresh_clickstream, rerun_late_months
from loanmart.plans.mart import Mart
from loanmart.plans.upkeep import purge_inactive_customers, reconfigure
from loanmart.registry import QUERIES
from loanmart.schemas import CLICKSTREAM, FEEDS, LOANS
from loanmart.session import build_session
from loanmart.settings import STANDARD_SETTINGS, Settings, month_starts
from loanmart.sources.feeds import Feeds
from loanmart.streaming.arrivals import DropFolder

_DATE_SETTINGS = {
    "start": "the first month of every table",
    "loans_end": "the last month of loans and labels",
    "features_end": "the last month of attributes, financials and applications",
    "clickstream_end": "the last month of clickstream",
}
_LABEL_SETTINGS = {
    "days_past_due": "the days past due from which a loan has defaulted",
    "month_on_book": "the month on book in which that is observed",
}


def _apply_overrides(settings: Settings, args: Namespace) -> Settings:
    """``settings`` with those that the command line gives."""

    def given(names: Iterable[str]) -> dict:
        return {
            name: value
            for name in names
            if (value := getattr(args, name, None)) is not None
        }

    return replace(
        settings,
        **given(_DATE_SETTINGS),
        label=replace(settings.label, **given(_LABEL_SETTINGS)),
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Build all twelve tables from the four feeds."""
    settings = _apply_overrides(STANDARD_SETTINGS, args)
    months = month_starts(settings.start, args.through) if args.through else None
    feeds = Feeds(
        spark,
        args.feeds,
        dict(args.csv),
        {feed: columns.split(",") for feed, columns in args.keep},
    )
    run_backfill(Mart(feeds, args.root, settings, buckets=args.buckets), months)


def _resume(spark: SparkSession, args: Namespace) -> None:
    """Finish the last run or correction after it was stopped."""
    resume_backfill(spark, args.root)


def _month(spark: SparkSession, args: Namespace) -> None:
    """Add or redo one month in every table."""
    run_month(_load_mart(spark, args.root), args.month)


def _build(spark: SparkSession, args: Namespace) -> None:
    """Build one table again from its stored inputs. A label given here holds for this build only."""
    mart = _load_mart(spark, args.root)
    replace(mart, settings=_apply_overrides(mart.settings, args)).build(
        args.table, args.months
    )


def _configure(spark: SparkSession, args: Namespace) -> None:
    """Change a mart's dates or label for good, rebuilding only what that changes."""
    mart = _load_mart(spark, args.root)
    reconfigure(mart, _apply_overrides(mart.settings, args))


def _purge(spark: SparkSession, args: Namespace) -> None:
    """Delete from every table the customers who were last seen before a date."""
    purge_inactive_customers(_load_mart(spark, args.root), args.cutoff)


def _late(spark: SparkSession, args: Namespace) -> None:
    """Add late rows to a feed and rebuild the months that they affect."""
    mart = _load_mart(spark, args.root)
    feed = FEEDS[args.feed]
    late_rows = mart.feeds.read_late(feed, args.rows)
    if feed is CLICKSTREAM:
        refresh_clickstream(mart, late_rows)
    else:
        rerun_late_months(mart, feed, late_rows)


def _correct(spark: SparkSession, args: Namespace) -> None:
    """Replace loan months by their corrected versions and rebuild what rests on them."""
    mart = _load_mart(spark, args.root)
    correct_loans(mart, mart.feeds.read_late(LOANS, args.rows))


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query, and show its first rows or write them all."""
    result = QUERIES[args.name](spark, args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the files that have arrived since it last stopped."""
    QUERIES[f"stream_{args.job}"](
        spark,
        _load_mart(spark, args.root).root,
        DropFolder(args.arrivals, args.interval),
    )


def _load_mart(spark: SparkSession, root: str) -> Mart:
    mart = Mart.open(spark, root)
    if mart.root is None:
        raise SystemExit(f"{root} holds no mart; build one with the backfill command")
    return mart


def _month_start(text: str) -> date:
    day = date.fromisoformat(text)
    if day.day != 1:
        raise ArgumentTypeError(f"{text} is not the first day of a month")
    return day


def _feed_option(text: str) -> tuple[str, str]:
    feed, _, value = text.partition("=")
    if feed not in FEEDS or not value:
        raise ArgumentTypeError(
            f"expected FEED=VALUE, where FEED is one of {', '.join(FEEDS)}"
        )
    return feed, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="loanmart", description=__doc__)
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this many local cores instead of where spark-submit says",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable[[SparkSession, Namespace], None], **positionals: str
    ) -> ArgumentParser:
        options = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for name, meaning in positionals.items():
            options.add_argument(name, help=meaning)
        return options

    root = "the folder of the mart"
    rows = "Parquet with the feed's columns as text, late_id and received_at"

    backfill = command(_backfill, feeds="the folder of the feeds", root=root)
    backfill.add_argument(
        "--through",
        type=date.fromisoformat,
        help="leave the months after this one to monthly runs",
    )
    backfill.add_argument(
        "--buckets",
        type=int,
        default=1,
        help="cut each month into this many parts by id",
    )
    per_feed = {"type": _feed_option, "action": "append", "default": []}
    backfill.add_argument(
        "--csv",
        metavar="FEED=PATH",
        help="read a feed from a CSV file or folder",
        **per_feed,
    )
    backfill.add_argument(
        "--keep",
        metavar="FEED=A,B",
        help="keep only these of a feed's further columns",
        **per_feed,
    )

    command(_resume, root=root)
    command(_month, root=root).add_argument("month", type=_month_start)

    build = command(_build, root=root)
    build.add_argument("table", choices=TABLES)
    build.add_argument("--months", type=_month_start, nargs="+", help="by default all")

    configure = command(_configure, root=root)
    for name, meaning in {**_DATE_SETTINGS, **_LABEL_SETTINGS}.items():
        is_label = name in _LABEL_SETTINGS
        flag = f"--{name.replace('_', '-')}"
        kind = int if is_label else date.fromisoformat
        default = getattr(
            STANDARD_SETTINGS.label if is_label else STANDARD_SETTINGS, name
        )
        backfill.add_argument(flag, type=kind, help=f"{meaning} (default {default})")
        for options in (configure, build) if is_label else (configure,):
            options.add_argument(
                flag, type=kind, help=f"{meaning} (default: as stored)"
            )
    command(_purge, root=root).add_argument("cutoff", type=date.fromisoformat)

    late = command(_late, root=root)
    late.add_argument("feed", choices=FEEDS)
    late.add_argument("rows", help=rows)
    command(_correct, root=root, rows=rows)

    stream = command(_stream, root=root)
    stream.add_argument(
        "job",
        choices=[
            name.removeprefix("stream_")
            for name in QUERIES
            if name.startswith("stream_")
        ],
    )
    stream.add_argument(
        "arrivals",
        help="the folder in which Parquet files of the job's input table arrive",
    )
    stream.add_argument(
        "--interval", help='keep watching and look this often, as in "1 minute"'
    )

    query = command(_query)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query.add_argument("folder", help="the folder of a mart or of the feeds")
    query.add_argument(
        "--output", help="a new folder to write the result to, as Parquet"
    )

    commands.add_parser("list", help="List the ready-made queries.")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = _build_parser().parse_args(arguments)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("loanmart").setLevel(logging.INFO)
    args.run(build_session(args.cores), args)
