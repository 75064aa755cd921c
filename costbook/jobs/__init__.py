"""Month-end close jobs. Each takes a Books instance and writes its results to it."""

from costbook.jobs.archive import archive_periods, holdings
from costbook.jobs.bases import review_bases
from costbook.jobs.books import Books
from costbook.jobs.controls import replay_month, review_postings
from costbook.jobs.corrections import correct_invoices, correct_lines, tidy_documents
from costbook.jobs.documents import (
    add_documents,
    get_line_posting_status,
    load_documents,
    report_master_data_gaps,
    roll_late_documents,
    screen_documents,
)
from costbook.jobs.history import line_history, line_roll_forward
from costbook.jobs.month import (
    rerun_month,
    restate_exchange_rate,
    resume_month,
    run_inbound,
    run_month,
    run_months_in_order,
    run_outbound,
    run_stages,
    run_valuation,
)
from costbook.jobs.periods import close_period, open_month
from costbook.jobs.resets import reset_stages, undo_ledger_stage
from costbook.jobs.settlements import settle_refused_lines
from costbook.operators.periods import Stage

__all__ = [
    "Books",
    "Stage",
    "add_documents",
    "archive_periods",
    "close_period",
    "correct_invoices",
    "correct_lines",
    "holdings",
    "line_history",
    "line_roll_forward",
    "load_documents",
    "open_month",
    "replay_month",
    "report_master_data_gaps",
    "reset_stages",
    "restate_exchange_rate",
    "review_bases",
    "review_postings",
    "roll_late_documents",
    "run_inbound",
    "run_outbound",
    "run_stages",
    "screen_documents",
    "settle_refused_lines",
    "tidy_documents",
]
