"""Month-end inventory costing for retailers, on Apache Spark."""

from costbook.config import CostingConfig

__all__ = ["CostingConfig"]
