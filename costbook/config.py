"""Configuration for a costing run: the period and its accounting options."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime

# Item code substrings that identify non-stock items: bags, packaging and services.
NON_STOCK_PATTERNS = ("ZOO", "CNBAG", "R00", "R08", "ALT", "PKG")

# Books in these local currencies allocate other import fees by value; the rest use quantity.
FEES_BY_VALUE_CURRENCIES = ("HKD",)

CHOICES = {
    "fx_residual_base": ("landed", "product"),
    "markup_basis": ("summed_unit_cost", "extended"),
    "missing_fx": ("zero", "error"),
}


@dataclass(frozen=True)
class CostingConfig:
    """Parameters for one month's costing run.

    Attributes:
        period: First day of the accounting month.
        local_currency: Currency of the books. If None, the LocalCurrency setting is used.
        run_time: Audit timestamp for stored rows. Identical configs produce identical tables.
        non_stock_patterns: Lines whose item code contains one of these are excluded from costing.
        carried_currencies: Currencies whose last known rate is carried forward if a month has none.
        fx_residual_base: The amount an invoice's converted total is compared with. "landed" uses
            the posted amounts, so the residual also reverses duty, freight and fees. "product" uses
            the product cost, so the residual is rounding only and the charges stay in stock.
        truncate_overhead_base: Truncate the month's received value to an integer before allocating
            fees over it.
        markup_basis: "summed_unit_cost" applies the markup to quantity times the sum of the
            postings' unit costs; "extended" applies it to the sum of quantity times unit cost.
        missing_fx: How to handle receipts without an exchange rate. "zero" sets their product cost
            to zero; "error" fails instead of posting them.
        even_if_closed: Allow jobs to modify a month that is closed in the calendar.
    """

    period: date
    local_currency: str | None = None
    run_time: datetime = field(default_factory=datetime.now)
    non_stock_patterns: tuple[str, ...] = NON_STOCK_PATTERNS
    carried_currencies: tuple[str, ...] = ("USD",)
    fx_residual_base: str = "landed"
    truncate_overhead_base: bool = True
    markup_basis: str = "summed_unit_cost"
    missing_fx: str = "zero"
    even_if_closed: bool = False

    def __post_init__(self) -> None:
        if self.period.day != 1:
            raise ValueError(
                f"period must be the first day of a month, not {self.period}"
            )
        for option, choices in CHOICES.items():
            if getattr(self, option) not in choices:
                raise ValueError(f"{option} must be one of {choices}")

    @property
    def fees_by_value(self) -> bool:
        """Whether other import fees are allocated by received value instead of quantity."""
        return self.local_currency in FEES_BY_VALUE_CURRENCIES
