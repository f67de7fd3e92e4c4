"""An order-line warehouse and metrics engine for PySpark."""

from ordermill.rules import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]
