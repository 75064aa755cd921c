"""Exceptions raised by costing jobs."""


class CostingError(Exception):
    """Base class for all data and stored-state errors raised by this package."""


class InputError(CostingError):
    """An input table has an invalid schema, ambiguous keys or a missing setting."""


class ClosedPeriodError(CostingError):
    """A job attempted to modify stored data for a closed month."""


class StageOrderError(CostingError):
    """A stage was started before its upstream dependencies completed."""
