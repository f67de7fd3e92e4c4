"""Semantic model of the star schema, exposing fact rows enriched with fact and dimension attributes."""

import copy
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, isnull, lit, struct

from ordermill.operators.calendar import (
    build_date_dim,
    calendar_attributes,
    build_date_spine,
)
from ordermill.operators.cleaning import (
    DUPLICATE_KEY,
    Deduplicator,
    collapse_by_hash,
    collapse_by_invoice,
    collapse_duplicates,
    with_key_derived_columns,
    order_columns_for_shuffle,
    clean_lines,
    clean_lines_with_duplicates,
    materialize_clean_lines,
)
from ordermill.operators.joins import SAMPLE_FRACTION, prepare_lookup
from ordermill.operators.star import build_gold_table, market_flags, with_fact_columns
from ordermill.rules import DEFAULT_RULES, Rules
from ordermill.semantic.attributes import (
    CALCULATED_ATTRIBUTES,
    ORDER_COUNTRY,
    attribute_column,
    from_own_table,
    matches_filters,
    split_attribute,
)
from ordermill.sources.schemas import (
    DIM_COUNTRY,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT,
    FOREIGN_KEYS,
    NATURAL_KEYS,
    column_names,
)
from ordermill.sources.scratch import materialize
from ordermill.sources.store import MONTH_COLUMN, UNDATED_PARTITION, month_partition

Filters = Mapping[str, object]

_LARGE_DIMENSIONS = (DIM_PRODUCT, DIM_CUSTOMER)
# Join the fixed-size dimensions first so that their filters reduce the fact table before any shuffle.
_JOIN_ORDER = (DIM_COUNTRY, DIM_DATE, *_LARGE_DIMENSIONS)
# Columns the gold tables take from the row retained by deduplication. Only the product dimension needs the description.
_DETAIL_COLUMNS = ("description", "country")


class SampledLines(NamedTuple):
    """A query's lines after and before the dimension joins, with the function that joins them on `keys`."""

    lines: DataFrame
    unjoined: DataFrame
    keys: Sequence[str]
    join: Callable[[DataFrame], DataFrame]

    def sample(self) -> DataFrame:
        """Sample the fact rows, then join the dimensions to the sample."""
        return self.join(self.unjoined.sample(SAMPLE_FRACTION, seed=0))


class SalesModel(ABC):
    """A fact table related many-to-one to four dimensions. Filters propagate only from dimension to fact."""

    # Join key between the fact table and each dimension.
    _keys: Mapping[str, str]
    # Countries allowed by row-level security, or None if unrestricted.
    _markets: frozenset[str] | None = None

    def restrict_to_markets(self, countries: Iterable[str]) -> Self:
        """Return a copy of the model restricted to the given markets, intersected with any existing restriction.

        Only the country dimension and the fact table are filtered, so lifetime metrics in the other dimensions
        still cover all markets. This is a query filter: it does not prevent direct access to the files.
        """
        allowed = frozenset(
            [countries] if isinstance(countries, str) else countries
        ) - {None}
        restricted = copy.copy(self)
        restricted._markets = (
            allowed if self._markets is None else allowed & self._markets
        )
        return restricted

    def table(self, name: str) -> DataFrame:
        """Return a gold table with row-level security applied."""
        if self._markets is not None and name == FACT:
            return self.lines().select(*column_names(FACT))
        if self._markets is not None and name == DIM_COUNTRY:
            return self._whole_table(name).where(col("country").isin(*self._markets))
        return self._whole_table(name)

    @cached_property
    def calendar_days(self) -> int:
        """The number of days in the date dimension."""
        return self._whole_table(DIM_DATE).count()

    def lines(
        self, attributes: Iterable[str] = (), where: Filters | None = None
    ) -> DataFrame:
        """Return the visible fact rows that match the filters, with an `attribute_column` for each attribute.

        Only referenced dimensions are joined, and each filter is applied as early as possible.
        """
        return self.sampled_lines(attributes, where).lines

    def sampled_lines(
        self, attributes: Iterable[str], where: Filters | None, is_reread: bool = False
    ) -> SampledLines:
        """Return `lines` with support for cheap sampling. Set `is_reread` if one query aggregates them several ways."""
        filters = self._filters(where)
        attributes_by_source = self._attributes_by_source(attributes, filters)

        def apply_filters(df: DataFrame, source: str) -> DataFrame:
            conditions = [
                (attribute, condition)
                for attribute, condition in filters
                if attribute in attributes_by_source[source]
            ]
            return df.where(matches_filters(conditions)) if conditions else df

        fact_df = self._fact(joined=attributes_by_source.keys() - {FACT})
        unjoined_df = apply_filters(
            self._with_row_attributes(fact_df, attributes_by_source[FACT]), FACT
        )
        lookups = {}
        for name in filter(attributes_by_source.get, _JOIN_ORDER):
            join_key = self._keys[name]
            dim_df = self._dimension(
                name, [join_key, *map(from_own_table, attributes_by_source[name])]
            )
            lookups[name] = prepare_lookup(dim_df, [join_key], unjoined_df, "left")

        def join_dimensions(df: DataFrame) -> DataFrame:
            for name, lookup_fn in lookups.items():
                df = apply_filters(lookup_fn(df), name)
            return df

        join_keys = [self._keys[name] for name in lookups]
        if is_reread and lookups:
            lines_df = self._with_row_attributes(
                self._joined_once(unjoined_df, join_keys, join_dimensions),
                attributes_by_source[FACT],
            )
        else:
            lines_df = join_dimensions(unjoined_df)
        return SampledLines(lines_df, unjoined_df, join_keys, join_dimensions)

    def joined_dimensions(self, attributes: Iterable[str]) -> set[str]:
        """Return the dimensions that must be joined to resolve the attributes."""
        return self._attributes_by_source(attributes, ()).keys() - {FACT}

    def joins_growing_dimension(self, attributes: Iterable[str]) -> bool:
        """Return whether any attribute needs a product or customer join and so may have high cardinality."""
        return not self.joined_dimensions(attributes).isdisjoint(_LARGE_DIMENSIONS)

    def lines_with_repeats(
        self, attributes: Iterable[str], where: Filters | None = None
    ) -> DataFrame | None:
        """Return cheaper `lines` that may contain duplicates and omit fact columns, or None if unavailable."""
        return None

    def for_several_queries(self) -> Self:
        """Return the model with any work shared across queries precomputed."""
        return self

    def skipping_other_days(self, get_dates: Callable[[], DataFrame]) -> Self:
        """Return a model that may prune lines dated outside the `date_day` range of `get_dates()`."""
        return self

    def _filters(self, where: Filters | None) -> list[tuple[str, object]]:
        security_filters = (
            [] if self._markets is None else [(ORDER_COUNTRY, self._markets)]
        )
        return [*security_filters, *(where or {}).items()]

    def _attributes_by_source(
        self, attributes: Iterable[str], filters: Iterable[tuple[str, object]]
    ) -> dict[str, list[str]]:
        """Group attributes by source table, listing those derivable from a fact row under `FACT`."""
        by_source: dict[str, list[str]] = {FACT: []}
        for attribute in dict.fromkeys([*attributes, *dict(filters)]):
            table, column = split_attribute(attribute)
            by_source.setdefault(
                table if self._from_fact_row(table, column) is None else FACT, []
            ).append(attribute)
        return by_source

    def _with_row_attributes(
        self, fact_df: DataFrame, attributes: Iterable[str]
    ) -> DataFrame:
        member_columns = {
            "customer_member": col(self._keys[DIM_CUSTOMER]),
            "product_member": col(self._keys[DIM_PRODUCT]),
        }
        attribute_columns = {
            attribute_column(name): self._from_fact_row(*split_attribute(name))
            for name in attributes
        }
        return fact_df.withColumns(member_columns | attribute_columns)

    def _from_fact_row(self, table: str, column: str) -> Column | None:
        """Return an expression that derives the attribute from a fact row, or None if it requires a join."""
        return (
            expr(CALCULATED_ATTRIBUTES.get(column, column)) if table == FACT else None
        )

    def _dimension(self, name: str, columns: list[Column | str]) -> DataFrame:
        return self._whole_table(name).select(*columns)

    def _joined_once(
        self,
        fact_df: DataFrame,
        join_keys: Sequence[str],
        join_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply the join so that all its consumers reuse one shuffle, if the fact table is narrow enough."""
        return join_fn(fact_df)

    @abstractmethod
    def _whole_table(self, name: str) -> DataFrame:
        """Return a gold table without row-level security."""

    @abstractmethod
    def _fact(self, joined: Collection[str]) -> DataFrame:
        """Return all fact rows with their `_keys`, for a query that joins the given dimensions."""


class StoredSalesModel(SalesModel):
    """Sales model backed by the five stored gold tables."""

    _keys = FOREIGN_KEYS

    def __init__(self, tables: Mapping[str, DataFrame]) -> None:
        self._star = tables

    def skipping_other_days(self, get_dates: Callable[[], DataFrame]) -> Self:
        start, end = (
            lit(day).cast("date")
            for day in get_dates().agg(F.min("date_day"), F.max("date_day")).first()
        )
        fact_df = self._star[FACT].where(
            col("invoice_date").between(start, end) | isnull("invoice_date")
        )
        if MONTH_COLUMN in fact_df.columns:
            month = col(MONTH_COLUMN)
            fact_df = fact_df.where(
                month.between(month_partition(start), month_partition(end))
                | (month == UNDATED_PARTITION)
            )
        pruned = copy.copy(self)
        pruned._star = {**self._star, FACT: fact_df}
        return pruned

    def _whole_table(self, name: str) -> DataFrame:
        return self._star[name].drop(MONTH_COLUMN)

    def _fact(self, joined: Collection[str]) -> DataFrame:
        return self._star[FACT]


class LiveSalesModel(SalesModel):
    """Sales model computed from bronze rows, for querying without building the warehouse first.

    Cleaned lines already contain the date, country, customer and product, so most attributes need neither a
    dimension join nor a hashed key. A dimension is built only when its lifetime attributes are needed.
    """

    _keys = NATURAL_KEYS

    def __init__(self, bronze_df: DataFrame, rules: Rules = DEFAULT_RULES) -> None:
        self._bronze = bronze_df
        self._rules = rules
        self._shared_lines: DataFrame | None = None

    def shared_lines(
        self,
        deduplicator: Deduplicator = collapse_by_invoice,
        detail_columns: Sequence[str] = _DETAIL_COLUMNS,
    ) -> DataFrame:
        """Materialize and return the cleaned lines, which all later queries on this model reuse.

        Co-locating each invoice's lines costs a sampling pass over bronze, which pays off when building dimensions.
        A query that joins a dimension reshuffles the lines by its join key, so it deduplicates by hash instead.
        The lines are recomputed only if an earlier call omitted any of the `detail_columns`.
        """
        if self._shared_lines is None or not set(detail_columns).issubset(
            self._shared_lines.columns
        ):
            self._shared_lines = materialize_clean_lines(
                self._bronze, self._rules, detail_columns, deduplicator
            )
        return self._shared_lines

    def for_several_queries(self) -> Self:
        self.shared_lines(collapse_duplicates)
        return self

    def lines_with_repeats(
        self, attributes: Iterable[str], where: Filters | None = None
    ) -> DataFrame | None:
        """Return the product lines without deduplicating them.

        Returns None if an attribute can differ between duplicates, a join is needed, or the cleaned lines are
        already materialized.
        """

        def is_same_across_duplicates(attribute: str) -> bool:
            table, column = split_attribute(attribute)
            return (
                column in (*CALCULATED_ATTRIBUTES, *self._copies.columns)
                if table == FACT
                else table != DIM_COUNTRY
            )

        filters = self._filters(where)
        fact_attributes, *dim_attributes = self._attributes_by_source(
            attributes, filters
        ).values()
        if (
            dim_attributes
            or self._shared_lines is not None
            or not all(map(is_same_across_duplicates, fact_attributes))
        ):
            return None
        return self._with_row_attributes(self._copies, fact_attributes).where(
            matches_filters(filters)
        )

    @cached_property
    def _copies(self) -> DataFrame:
        return clean_lines_with_duplicates(self._bronze, self._rules)

    @cached_property
    def _fact_read_once(self) -> DataFrame:
        return with_fact_columns(clean_lines(self._bronze, self._rules))

    @cached_property
    def _calendar(self) -> DataFrame:
        lines_df = self._copies if self._shared_lines is None else self._shared_lines
        return build_date_dim(build_date_spine(lines_df, "invoice_ts"), self._rules)

    def _from_fact_row(self, table: str, column: str) -> Column | None:
        if table == FACT:
            return super()._from_fact_row(table, column)
        if table == DIM_DATE:
            return expr(calendar_attributes("invoice_date", self._rules)[column])
        if column == NATURAL_KEYS[table] or (table, column) == (
            DIM_CUSTOMER,
            "is_guest",
        ):
            return col(column)
        return market_flags(self._rules).get(column) if table == DIM_COUNTRY else None

    def _dimension(self, name: str, columns: list[Column | str]) -> DataFrame:
        return materialize(super()._dimension(name, columns))

    def _joined_once(
        self,
        fact_df: DataFrame,
        join_keys: Sequence[str],
        join_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Carry only the base columns through the join, then derive the remaining fact columns.

        Spark reuses a shuffle only for consumers that need the same columns, so the base columns are packed into one.
        """
        payload_columns = order_columns_for_shuffle(
            name for name in (*DUPLICATE_KEY, "country") if name not in join_keys
        )
        packed_df = join_fn(
            fact_df.select(*join_keys, array(struct(*payload_columns)).alias("_line"))
        )
        return with_fact_columns(
            with_key_derived_columns(
                packed_df.select("*", inline("_line")).drop("_line"), self._rules
            )
        )

    def _whole_table(self, name: str) -> DataFrame:
        if name == DIM_DATE:
            return self._calendar
        can_reuse_lines = self._shared_lines is not None and name != DIM_PRODUCT
        return build_gold_table(
            name,
            self._shared_lines if can_reuse_lines else self.shared_lines(),
            self._rules,
        )

    def _fact(self, joined: Collection[str]) -> DataFrame:
        if not joined and self._shared_lines is None:
            return self._fact_read_once
        detail_columns = _DETAIL_COLUMNS if DIM_PRODUCT in joined else ("country",)
        return with_fact_columns(self.shared_lines(collapse_by_hash, detail_columns))
