"""Many-to-one joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `lookup_df`, which must have one row per key, using null-safe equality.

    No broadcast hint is used: adaptive query execution (AQE) broadcasts a table if it is small at runtime,
    and otherwise splits skewed partitions. AQE only does this splitting when both sides come directly
    from shuffles, which the null-safe keys ensure even when `lookup_df` was just aggregated by `keys`.
    """
    lookup_keys = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(lookup_key)) for key, lookup_key in lookup_keys.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(lookup_keys), join_conditions, how
    ).drop(*lookup_keys.values())
