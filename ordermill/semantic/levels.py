"""Aggregation levels (grouping sets): the subsets of grouping columns that a query aggregates by."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, get, lit, when

LEVEL = "_level"


@dataclass(frozen=True)
class Levels:
    """Grouping sets, one per level. `tag` names the column that holds each row's level index."""

    columns: Sequence[Sequence[str]]
    tag: str = LEVEL

    def __len__(self) -> int:
        return len(self.columns)

    def narrowed(
        self, columns: Sequence[str], level_column: str
    ) -> tuple["Levels", Column]:
        """Project levels onto `columns`, returning the distinct levels and an expression for each row's new index."""
        projected_sets = [
            tuple(name for name in columns if name in grouping_set)
            for grouping_set in self.columns
        ]
        distinct_sets = list(dict.fromkeys(projected_sets))
        return Levels(distinct_sets, level_column), get(
            lit([distinct_sets.index(grouping_set) for grouping_set in projected_sets]),
            self.tag,
        )

    def blank_unused(self, df: DataFrame, columns: Iterable[str]) -> DataFrame:
        """Set each of `columns` to null in rows whose grouping set does not include it."""
        levels_by_column = {
            name: [
                level
                for level, grouping_set in enumerate(self.columns)
                if name in grouping_set
            ]
            for name in columns
        }
        return df.withColumns(
            {
                name: when(col(self.tag).isin(levels), col(name))
                for name, levels in levels_by_column.items()
                if len(levels) < len(self)
            }
        )

    def expand(self, df: DataFrame, columns: Iterable[str]) -> DataFrame:
        """Replicate each row once per level, setting unused grouping columns to null."""
        level = explode(lit(list(range(len(self))))) if len(self) > 1 else lit(0)
        return self.blank_unused(df.withColumn(self.tag, level), columns)
