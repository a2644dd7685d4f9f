"""Window computations that scale to groups of any size.

A regular window function processes each group in a single task. Here, rows are evenly range-partitioned
by group and sort key, the window runs within each partition, and the group's aggregate over preceding
partitions is joined back in. Only the last group in a partition can continue into the next, so only one
row per partition is collected and broadcast.
"""

import operator
from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lag,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from ranklake.operators.joins import join_lookup
from ranklake.sources.scratch import checkpoint
from ranklake.sources.tables import create_small_dataframe

_PARTITION_ID = "_slice"
_PREFIX_AGG = "_carry"


def with_exclusive_cumsum(
    df: DataFrame,
    output_col: str,
    value_col: str,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of `value_col` over the group's preceding rows. `order` must be unique within a group."""
    with_prefix = _with_prefix_aggregate(
        _range_partition(df, by, order), by, zeroifnull(F.sum(value_col)), operator.add
    )
    preceding_window = (
        Window.partitionBy(_PARTITION_ID, *by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumsum = zeroifnull(_PREFIX_AGG) + zeroifnull(
        F.sum(value_col).over(preceding_window)
    )
    return with_prefix.withColumn(output_col, cumsum).drop(_PARTITION_ID, _PREFIX_AGG)


def with_lag(
    df: DataFrame,
    output_col: str,
    value_col: str,
    order: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `value_col` from the group's previous row. `order` is ascending and must be unique within a group."""
    with_prefix = _with_prefix_aggregate(
        _range_partition(df, by, order),
        by,
        max_by(value_col, struct(*order)),
        lambda _, last: last,
    )
    window = Window.partitionBy(_PARTITION_ID, *by).orderBy(*order)
    previous_value = when(row_number().over(window) == 1, col(_PREFIX_AGG)).otherwise(
        lag(value_col).over(window)
    )
    return with_prefix.withColumn(output_col, previous_value).drop(
        _PARTITION_ID, _PREFIX_AGG
    )


def _range_partition(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    # Range boundaries are sampled. Checkpoint to keep them stable across both downstream reads and task retries.
    return checkpoint(
        df.repartitionByRange(*by, *order).withColumn(
            _PARTITION_ID, spark_partition_id()
        )
    )


def _with_prefix_aggregate(
    partitioned: DataFrame,
    by: Sequence[str],
    agg_expr: Column,
    merge: Callable[[Any, Any], Any],
) -> DataFrame:
    """Add the group's `agg_expr` merged over preceding partitions, or null in the group's first partition."""
    partial_aggs = partitioned.groupBy(_PARTITION_ID, *by).agg(
        agg_expr.alias(_PREFIX_AGG)
    )
    last_groups = sorted(
        partial_aggs.groupBy(_PARTITION_ID)
        .agg(F.max(struct(*by, _PREFIX_AGG)))
        .collect()
    )
    prefix_rows, previous_group, acc = [], None, None
    for (_, (*group, partial_agg)), (next_partition_id, _) in pairwise(last_groups):
        acc = merge(acc, partial_agg) if group == previous_group else partial_agg
        previous_group = group
        prefix_rows.append((next_partition_id, *group, acc))
    prefix_lookup = create_small_dataframe(
        partitioned.sparkSession, prefix_rows, partial_aggs.schema.toDDL()
    )
    return join_lookup(
        partitioned, broadcast(prefix_lookup), [_PARTITION_ID, *by], "left"
    )
