"""Competition ranking (1, 1, 3) and exact quantiles, without processing a whole group in a single task.

Both operate on distinct scores and their counts, so rows with the same score are reduced to one row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc_nulls_last,
    floor,
    rank,
    row_number,
    spark_partition_id,
    sqrt,
    try_divide,
    when,
)

from ranklake.operators.joins import join_lookup
from ranklake.operators.ordering import with_exclusive_cumsum
from ranklake.sources.scratch import checkpoint


def with_rank(
    df: DataFrame, *score_cols: str, by: Sequence[str] = (), top: int | None = None
) -> DataFrame:
    """Add the rank as `place`: 1 plus the number of rows in the group with a higher score.

    Later `score_cols` break ties in earlier ones, and nulls sort last. If `top` is set, only rows up to
    that rank are returned, including ties at the cutoff.
    """
    order = [desc_nulls_last(score_col) for score_col in score_cols]
    if top is not None:
        # A row outside its partition's top N cannot be in the global top N. Spark drops it before the shuffle.
        local_rank = rank().over(Window.partitionBy("_task", *by).orderBy(*order))
        locally_ranked = df.withColumn("_task", spark_partition_id()).withColumn(
            "_place", local_rank
        )
        df = locally_ranked.filter(col("_place") <= top).drop("_task", "_place")
    # Checkpoint because the scores are join keys below, and a sum of doubles can change when recomputed.
    df = checkpoint(df)
    score_counts = df.groupBy(*by, *score_cols).agg(F.count("*").alias("_tied"))
    if top is None:
        cumulative_counts = with_exclusive_cumsum(
            score_counts, "_ahead", "_tied", order, by
        )
    else:
        # Each task keeps only its `top` highest scores before the shuffle, so the window stays small.
        score_window = Window.partitionBy(*by).orderBy(*order)
        cumulative_counts = (
            score_counts.withColumn("_step", row_number().over(score_window))
            .filter(col("_step") <= top)
            .withColumn("_ahead", F.sum("_tied").over(score_window) - col("_tied"))
            .filter(col("_ahead") < top)
        )
    ranks = cumulative_counts.select(
        *by, *score_cols, (col("_ahead") + 1).alias("place")
    )
    return join_lookup(df, ranks, [*by, *score_cols])


def compute_exact_distribution(
    df: DataFrame, value_col: str, quantiles: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    """Compute `count`, sample `stddev` and the named, interpolated quantiles of each group's non-null values."""
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(F.count("*").alias("_tied"))
    )
    cumulative_counts = with_exclusive_cumsum(
        value_counts, "_below", "_tied", [value_col], by
    )
    value = col(value_col)
    frequency = col("_tied")
    count_below = col("_below")
    count = col("count")
    group_stats = cumulative_counts.groupBy(*by).agg(
        F.sum(frequency).alias("count"),
        (F.sum(value * frequency) / F.sum(frequency)).alias("_mean"),
    )

    def value_at(index: Column) -> Column:
        return F.max(when(count_below <= index, value))

    def quantile(probability: float) -> Column:
        position = (count - 1) * probability
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    sum_squared_deviations = F.sum(frequency * (value - col("_mean")) ** 2)
    return (
        join_lookup(cumulative_counts, group_stats, by)
        .groupBy(*by, "count")
        .agg(
            *(
                quantile(probability).alias(name)
                for name, probability in quantiles.items()
            ),
            sqrt(try_divide(sum_squared_deviations, count - 1)).alias("stddev"),
        )
    )
