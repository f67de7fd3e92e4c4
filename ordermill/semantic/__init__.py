"""Semantic layer for the star schema: measures defined once and evaluated for any grouping, filter, period and market."""

from ordermill.semantic.measures import MEASURES, Aggregate, DistinctCount, Measure, Sum
from ordermill.semantic.model import LiveSalesModel, SalesModel, StoredSalesModel
from ordermill.semantic.periods import TIME_CALCULATIONS
from ordermill.semantic.query import cube, query_star, rollup

__all__ = [
    "MEASURES",
    "TIME_CALCULATIONS",
    "Aggregate",
    "DistinctCount",
    "LiveSalesModel",
    "Measure",
    "SalesModel",
    "StoredSalesModel",
    "Sum",
    "cube",
    "query_star",
    "rollup",
]
