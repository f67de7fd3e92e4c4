"""Partial aggregation of fact rows, keeping what is needed to re-aggregate measures exactly."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DataType

from ordermill.functions.keys import pack_key
from ordermill.operators.joins import (
    find_hot_keys_in_sample,
    key_hash,
    shuffle_partitions,
    stack,
)
from ordermill.semantic.attributes import attribute_column, matches_filters
from ordermill.semantic.measures import Aggregate, DistinctCount, BaseAggregate, Sum
from ordermill.semantic.model import Filters, SalesModel, SampledLines
from ordermill.sources.schemas import DIM_CUSTOMER, DIM_PRODUCT

DISTINCT_COUNT_ID = "_counted_in"
DISTINCT_VALUE = "_member"


def _filter_by_type(
    agg_aliases: Mapping[BaseAggregate, str], agg_type: type[BaseAggregate]
) -> dict[BaseAggregate, str]:
    return {agg: name for agg, name in agg_aliases.items() if isinstance(agg, agg_type)}


def _aggregate_input(agg: BaseAggregate) -> Column:
    return (
        when(matches_filters(agg.where.items()), agg.column())
        if agg.where
        else agg.column()
    )


def aggregate_by_keys(
    df: DataFrame, keys: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate to one row per key, or return the distinct keys if there are no aggregates."""
    return (
        df.groupBy(*keys).agg(*aggregates)
        if aggregates
        else df.select(*keys).distinct()
    )


def _split_skewed_groups(
    df: DataFrame, group_columns: Sequence[str], sample_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split into hot-key rows, which keep their partitioning, and the remaining rows, repartitioned by group."""
    is_hot_key = key_hash(group_columns).isin(
        list(find_hot_keys_in_sample(sample_df.select(key_hash(group_columns), lit(1))))
    )
    return df.where(is_hot_key), df.where(~is_hot_key).repartition(
        shuffle_partitions(df.sparkSession), *group_columns
    )


def _explode_distinct_values(
    df: DataFrame, keys: Sequence[str], names: Iterable[str]
) -> DataFrame:
    value_structs = (
        struct(
            lit(name).alias(DISTINCT_COUNT_ID),
            pack_key(col(name).cast("string")).alias(DISTINCT_VALUE),
        )
        for name in names
    )
    return df.select(*keys, inline(array(*value_structs))).where(
        isnotnull(DISTINCT_VALUE)
    )


def _should_preaggregate_sums(
    model: SalesModel, sums: Iterable[BaseAggregate], attributes: Iterable[str]
) -> bool:
    """Return whether the query joins customers but not products, and no sum's filter requires a join.

    Customers have many lines per partition, which makes pre-aggregation worthwhile.
    """
    joined_dims = model.joined_dimensions(attributes)
    sum_filter_dims = model.joined_dimensions(
        attribute for agg in sums for attribute in agg.where
    )
    return (
        DIM_CUSTOMER in joined_dims
        and DIM_PRODUCT not in joined_dims
        and not sum_filter_dims
    )


def _preaggregate_sums_by_join_key(
    source: SampledLines,
    sums: Mapping[BaseAggregate, str],
    group_columns: Sequence[str],
) -> DataFrame:
    fact_columns = [name for name in group_columns if name in source.unjoined.columns]
    sum_exprs = (F.sum(_aggregate_input(agg)).alias(name) for agg, name in sums.items())
    return source.join(
        source.unjoined.groupBy(*source.keys, *fact_columns).agg(*sum_exprs)
    ).select(*group_columns, *sums.values())


@dataclass(frozen=True)
class PartialAggregates:
    """Intermediate aggregation state: one DataFrame per aggregate type, all with the same key columns.

    They are shuffled separately because their sizes differ widely: sums reduce to one row per group and partition,
    while distinct counts keep a narrow row per distinct value.

    Attributes:
        parts: The base aggregates and their column aliases.
        amounts: One column per `Sum`. Covers every fact row, so it also identifies the non-empty groups.
        members: Rows with a `DistinctCount` alias in `DISTINCT_COUNT_ID` and one of its values, encoded by
            `pack_key`, in `DISTINCT_VALUE`.
        values: One column per `Aggregate`, never pre-aggregated.
        gathered: Distinct count rows for groups co-located in one partition each. `members` excludes these groups.
        sum_types: The data types of sums pre-aggregated before a join, so that summing again does not widen them.
    """

    parts: Mapping[BaseAggregate, str]
    amounts: DataFrame
    members: DataFrame | None
    values: DataFrame | None
    gathered: DataFrame | None = None
    sum_types: Mapping[str, DataType] = field(default_factory=dict)

    @classmethod
    def of(
        cls,
        model: SalesModel,
        agg_aliases: Mapping[BaseAggregate, str],
        by: Sequence[str],
        where: Filters | None = None,
        allow_regrouping: bool = True,
    ) -> Self:
        """Build partial aggregates from the filtered fact rows, keyed by `invoice_date` and the attributes in `by`.

        If `allow_regrouping` is False, the result must be aggregated by exactly the attributes in `by`, which
        enables two optimizations. When there may be a group per product or customer, small groups are co-located in
        `gathered`; spread across all partitions, they would shuffle a row per distinct value and nearly as many
        again for their partial counts. Sums are also pre-aggregated before the customer join, so that only the
        distinct count inputs of each line pass through that join.
        """
        attributes = [
            *by,
            *(attribute for agg in agg_aliases for attribute in agg.where),
        ]
        group_columns = list(map(attribute_column, by))
        keys = ["invoice_date", *group_columns]
        sums = _filter_by_type(agg_aliases, Sum)
        should_preaggregate = (
            sums
            and not allow_regrouping
            and _should_preaggregate_sums(model, sums, [*attributes, *(where or ())])
        )
        source = model.sampled_lines(
            attributes,
            where,
            is_reread=not should_preaggregate and len(sums) < len(agg_aliases),
        )
        lines_df = source.lines

        def select_inputs(
            agg_type: type[BaseAggregate], df: DataFrame = lines_df
        ) -> DataFrame:
            return df.select(
                *keys,
                *(
                    _aggregate_input(agg).alias(name)
                    for agg, name in _filter_by_type(agg_aliases, agg_type).items()
                ),
            )

        members_df = colocated_df = None
        if distinct_counts := _filter_by_type(agg_aliases, DistinctCount):
            pre_dedup_df = model.lines_with_repeats(attributes, where)
            available_columns = [] if pre_dedup_df is None else pre_dedup_df.columns
            df = (
                pre_dedup_df
                if all(
                    isinstance(agg.value, str) and agg.value in available_columns
                    for agg in distinct_counts
                )
                else lines_df
            )
            count_inputs_df = select_inputs(DistinctCount, df)
            if not allow_regrouping and model.joins_growing_dimension(by):
                count_inputs_df, non_skewed_df = _split_skewed_groups(
                    count_inputs_df, group_columns, source.sample()
                )
                colocated_df = _explode_distinct_values(
                    non_skewed_df, keys, distinct_counts.values()
                )
            members_df = _explode_distinct_values(
                count_inputs_df, keys, distinct_counts.values()
            )
        values_df = (
            select_inputs(Aggregate)
            if _filter_by_type(agg_aliases, Aggregate)
            else None
        )
        if not should_preaggregate:
            return cls(
                agg_aliases, select_inputs(Sum), members_df, values_df, colocated_df
            )
        amounts_df = _preaggregate_sums_by_join_key(source, sums, group_columns)
        sum_types = {name: amounts_df.schema[name].dataType for name in sums.values()}
        return cls(
            agg_aliases, amounts_df, members_df, values_df, colocated_df, sum_types
        )

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply a transformation, such as a join that adds key columns, to each DataFrame."""
        dfs = (self.amounts, self.members, self.values, self.gathered)
        return type(self)(
            self.parts,
            *(None if df is None else transform(df) for df in dfs),
            self.sum_types,
        )

    def map_members(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply a transformation to `members` only."""
        return (
            self
            if self.members is None
            else replace(self, members=transform(self.members))
        )

    def add_up_amounts(self, keys: Sequence[str]) -> Self:
        """Aggregate `amounts` to one row per key."""
        sum_exprs = [
            F.sum(name).alias(name)
            for name in _filter_by_type(self.parts, Sum).values()
        ]
        casts = {
            name: col(name).cast(sum_type) for name, sum_type in self.sum_types.items()
        }
        return replace(
            self,
            amounts=aggregate_by_keys(self.amounts, keys, sum_exprs).withColumns(casts),
        )

    def compact(self, keys: Sequence[str]) -> Self:
        """Sum `amounts` and deduplicate `members` per key. Call this before rows fan out to multiple groups."""
        return self.add_up_amounts(keys).map_members(
            lambda df: df.select(*keys, DISTINCT_COUNT_ID, DISTINCT_VALUE).distinct()
        )

    def total(
        self,
        keys: Sequence[str],
        always: Sequence[DataFrame] = (),
        members_repeat: bool = True,
    ) -> DataFrame:
        """Compute the final value of each base aggregate for every key that has fact rows or appears in `always`.

        Set `members_repeat` to False if `members` has no duplicates within a key, to skip the deduplication shuffle.
        """
        compacted = self.compact(keys) if members_repeat else self.add_up_amounts(keys)
        total_dfs = [compacted.amounts, *always]
        if self.members is not None:
            names = _filter_by_type(self.parts, DistinctCount).values()
            count_exprs = [
                count_if(col(DISTINCT_COUNT_ID) == name).alias(name) for name in names
            ]
            total_dfs.append(compacted.members.groupBy(*keys).agg(*count_exprs))
            if self.gathered is not None:
                total_dfs.append(
                    self.gathered.select(*keys, DISTINCT_COUNT_ID, DISTINCT_VALUE)
                    .distinct()
                    .groupBy(*keys)
                    .agg(*count_exprs)
                )
        if self.values is not None:
            agg_exprs = [
                agg.function(col(name)).alias(name)
                for agg, name in _filter_by_type(self.parts, Aggregate).items()
            ]
            total_dfs.append(self.values.groupBy(*keys).agg(*agg_exprs))
        if len(total_dfs) == 1:
            return total_dfs[0]
        return aggregate_by_keys(
            stack(total_dfs),
            keys,
            [F.max(name).alias(name) for name in self.parts.values()],
        )
