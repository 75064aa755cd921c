"""The command line: month-end jobs, and any query by name."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame

from costbook import jobs
from costbook.config import CHOICES, CostingConfig
from costbook.errors import ClosedPeriodError, CostingError
from costbook.functions.dates import period_range
from costbook.jobs import Books, Stage
from costbook.jobs.deliveries import split_deliveries
from costbook.jobs.intake import LEFTOVERS
from costbook.jobs.steps import INBOUND_STEPS
from costbook.operators.documents import DELIVERED, DOCUMENT_TABLES
from costbook.queries.catalog import get_all_queries
from costbook.session import get_session
from costbook.sources.store import TableStore

_STAGES = {stage.name.lower(): stage for stage in Stage}
_TABLES = {table.name: table for table in DOCUMENT_TABLES}

Command = Callable[[argparse.Namespace], DataFrame | None]


def month(text: str) -> date:
    """A period written as YYYY-MM."""
    return datetime.strptime(text, "%Y-%m").date()


def _build_config(args: argparse.Namespace) -> CostingConfig:
    if args.period is None:
        raise CostingError("this command needs --period")
    chosen = {option: getattr(args, option) for option in CHOICES}
    return CostingConfig(
        args.period,
        args.currency,
        truncate_overhead_base=not args.exact_overhead_base,
        even_if_closed=args.even_if_closed,
        **chosen,
    )


def _open_books(args: argparse.Namespace) -> Books:
    return Books.at(get_session(), args.data, args.books)


def _load(args: argparse.Namespace) -> DataFrame:
    """Take in what is new or changed in the documents, or in one period; show control totals."""
    return jobs.load_documents(_open_books(args), args.period, args.leftovers)


def _deliver(args: argparse.Namespace) -> None:
    """Take the deliveries of numbered lines that the books have not taken yet."""
    books = _open_books(args)
    for delivery in split_deliveries(books.inputs[DELIVERED.name]):
        jobs.take_delivery(books, delivery)


def _roll(args: argparse.Namespace) -> DataFrame:
    """Book unposted lines to the first open period from their date on; show those that moved."""
    return jobs.roll_late_documents(_open_books(args))


def _lines(args: argparse.Namespace) -> DataFrame:
    """Show the lines of a document table, or of one period, with the keys that name them."""
    return _open_books(args).documents(_TABLES[args.table], args.period)


def _correct(args: argparse.Namespace) -> None:
    """Edit and withdraw the lines that Parquet tables name by their line_key."""
    paths = (args.edits, args.withdrawals)
    requests = (get_session().read.parquet(path) if path else None for path in paths)
    jobs.correct_lines(_open_books(args), _TABLES[args.table], *requests)


def _tidy(args: argparse.Namespace) -> None:
    """In open periods, withdraw lines that were given twice and tidy up their codes."""
    jobs.tidy_documents(_open_books(args))


def _reinvoice(args: argparse.Namespace) -> None:
    """Take in a Parquet table of corrected invoices, which keep their lots, flags and periods."""
    jobs.correct_invoices(
        _open_books(args), get_session().read.parquet(args.invoices), args.complete
    )


def _settle(args: argparse.Namespace) -> DataFrame:
    """Book refused corrections as adjustments of a month, by default the first open one."""
    return jobs.settle_refused_lines(
        _open_books(args), _build_config(args) if args.period else None
    )


def _review(args: argparse.Namespace) -> DataFrame:
    """Show where a month's ledger and lines disagree, and mark those stages as not done."""
    return jobs.review_postings(_open_books(args), _build_config(args))


def _bases(args: argparse.Namespace) -> DataFrame:
    """Show the rates, fees, links, stock and master data that changed after a month was costed."""
    return jobs.review_bases(_open_books(args), _build_config(args))


def _archive(args: argparse.Namespace) -> None:
    """Move the lines of a closed month, or of a range of them, to the archive."""
    first = _build_config(args).period
    jobs.archive_periods(_open_books(args), *period_range(first, args.through or first))


def _holdings(args: argparse.Namespace) -> DataFrame:
    """Show control totals of the live and the archived lines."""
    return jobs.holdings(_open_books(args))


def _history(args: argparse.Namespace) -> DataFrame:
    """Show all that has happened to each line, or to those that were ever booked to a month."""
    return jobs.line_history(_open_books(args), args.period)


def _open(args: argparse.Namespace) -> None:
    """Open a month, carrying rates and impairment rules into it."""
    jobs.open_month(_open_books(args), _build_config(args))


def _run(args: argparse.Namespace) -> None:
    """Cost a month, or some of its stages, replacing what is stored for it."""
    jobs.run_stages(
        _open_books(args), _build_config(args), *map(_STAGES.get, args.stages)
    )


def _step(args: argparse.Namespace) -> None:
    """Do one step of a month's inbound stage."""
    INBOUND_STEPS[args.name](_open_books(args), _build_config(args))


def _resume(args: argparse.Namespace) -> None:
    """Cost whatever is unfinished or outdated in a month or a range of months."""
    jobs.run_months_in_order(
        _open_books(args), _build_config(args), args.through or args.period
    )


def _reset(args: argparse.Namespace) -> None:
    """Undo stages of a month and rebook the documents dated in it."""
    stages = map(_STAGES.get, args.stages)
    jobs.reset_stages(
        _open_books(args),
        _build_config(args).period,
        *stages,
        even_if_closed=args.even_if_closed,
    )


def _rerun(args: argparse.Namespace) -> None:
    """Undo all stages of a month and cost it again."""
    jobs.rerun_month(_open_books(args), _build_config(args))


def _restate(args: argparse.Namespace) -> DataFrame:
    """Correct a month's exchange rate, cost again from there and show what changed."""
    books = _open_books(args)
    return jobs.restate_exchange_rate(
        books, _build_config(args), args.from_currency, args.rate
    )


def _close(args: argparse.Namespace) -> None:
    """Close a month, unless it has unposted lines, or unfinished or outdated stages."""
    closed, _ = jobs.close_period(_open_books(args), _build_config(args))
    if not closed:
        raise CostingError(
            f"{args.period} has unposted lines or needs costing;"
            " see close_period_check, review and bases"
        )


def _query(args: argparse.Namespace) -> DataFrame:
    """Run a query by name."""
    query = get_all_queries()[args.name]
    arguments = {
        "config": lambda: _build_config(args),
        "month": lambda: _build_config(args).period,
        "last": lambda: args.through or args.period,
        "books_dir": lambda: args.books,
        "interval": lambda: args.interval,
    }
    wanted = arguments.keys() & inspect.signature(query).parameters.keys()
    options = {
        "books": {"books_dir"},
        "period": {"config", "month"},
        "through": {"last"},
        "interval": {"interval"},
    }
    for option, parameters in options.items():
        if getattr(args, option) and not parameters & wanted:
            raise CostingError(f"{args.name} has no use for --{option}")
    return query(
        get_session(), args.data, **{name: arguments[name]() for name in wanted}
    )


def _list(args: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in get_all_queries().items():
        print(f"{name:30} {inspect.getdoc(query)}")


def _superseded(args: argparse.Namespace) -> None:
    """List the folders of replaced revisions, which may be archived while no job runs."""
    for folder in TableStore(get_session(), args.books).superseded():
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "costbook", description="Month-end inventory costing."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help=_list.__doc__).set_defaults(command=_list)
    superseded = commands.add_parser("superseded", help=_superseded.__doc__)
    superseded.add_argument(
        "--books", required=True, help="folder of the books or of a stream"
    )
    superseded.set_defaults(command=_superseded)
    with_result = (
        _load,
        _roll,
        _lines,
        _history,
        _settle,
        _review,
        _bases,
        _holdings,
        _restate,
        _query,
    )

    def add(name: str, command: Command) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command, even_if_closed=False)
        sub.add_argument("--data", required=True, help="folder of the input tables")
        sub.add_argument(
            "--books", required=command is not _query, help="folder of the results"
        )
        sub.add_argument("--period", type=month, help="accounting month, as YYYY-MM")
        sub.add_argument(
            "--currency", help="local currency; by default the LocalCurrency option"
        )
        for option, choices in CHOICES.items():
            sub.add_argument(
                f"--{option.replace('_', '-')}", choices=choices, default=choices[0]
            )
        sub.add_argument("--exact-overhead-base", action="store_true")
        if command in with_result:
            sub.add_argument(
                "--out", help="new folder for all result rows; else some are shown"
            )
            sub.add_argument(
                "--format", choices=("parquet", "csv", "json"), default="parquet"
            )
        if command in (_resume, _archive, _query):
            sub.add_argument("--through", type=month, help="last month of a range")
        if command in (_run, _step, _resume, _reset, _rerun, _restate, _query):
            sub.add_argument("--even-if-closed", action="store_true")
        if command in (_run, _reset):
            sub.add_argument(
                "--stages", nargs="+", choices=_STAGES, default=list(_STAGES)
            )
        return sub

    add("load", _load).add_argument(
        "--leftovers",
        choices=LEFTOVERS,
        help="what the rest of a partly dropped archived month is",
    )
    for command in (
        *(_deliver, _roll, _tidy, _settle, _open, _run, _resume, _reset, _rerun),
        *(_review, _bases, _close, _archive, _holdings, _history),
    ):
        add(command.__name__.lstrip("_"), command)
    add("lines", _lines).add_argument("table", choices=_TABLES)
    correct = add("correct", _correct)
    correct.add_argument("table", choices=_TABLES)
    correct.add_argument("--edits", help="table of line_key and the columns to set")
    correct.add_argument("--withdrawals", help="table of line_key")
    reinvoice = add("reinvoice", _reinvoice)
    reinvoice.add_argument("invoices")
    reinvoice.add_argument(
        "--complete", action="store_true", help="withdraw what it lacks"
    )
    add("step", _step).add_argument("name", choices=INBOUND_STEPS)
    restate = add("restate", _restate)
    restate.add_argument("from_currency")
    restate.add_argument("rate", type=Decimal)
    query = add("query", _query)
    query.add_argument("name", choices=get_all_queries(), metavar="name")
    query.add_argument("--interval", help='keep a stream running, such as "1 minute"')
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("costbook").setLevel(logging.INFO)
    try:
        result = args.command(args)
    except CostingError as error:
        hint = "; pass --even-if-closed to change it" * isinstance(
            error, ClosedPeriodError
        )
        print(f"costbook: {error}{hint}", file=sys.stderr)
        return 1
    if result is not None and args.out:
        result.write.option("header", True).format(args.format).save(args.out)
    elif result is not None:
        result.show(truncate=40)
    return 0
