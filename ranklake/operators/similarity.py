"""Similarity joins for strings at edit distance one or two, without comparing all pairs.

Two distinct strings are one edit apart if and only if both consist of the same prefix and suffix with at
most one code point in between. Pairs can therefore be found with an equi-join on (prefix, suffix), in
which every match is a result, so the cost is not quadratic in group size.

A string of length n has 2n + 1 such splits. To reduce the shuffle, ranges of split positions are matched
first on the prefix and suffix outside the range, and only ranges shared with another string are exploded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    right,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from ranklake.operators.joins import join_lookup

_RANGES = 3


def find_pairs_one_edit_apart(
    df: DataFrame, text_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Find row pairs within each group whose strings differ by one inserted, deleted or substituted code point.

    The strings must be non-empty and distinct within a group. The two rows are returned as structs `a`
    and `b`, with the string that sorts first in `a`.
    """
    row = col("row")
    affix_length = col("kept")
    first_split = col("first")
    last_split = col("last")

    def signature(prefix_length: Column, suffix_length: Column) -> Column:
        prefix = left(row[text_col], prefix_length)
        suffix = right(row[text_col], suffix_length)
        return xxhash64(*(row[key] for key in by), affix_length, prefix, suffix).alias(
            "signature"
        )

    def range_start(range_index: Column) -> Column:
        return floor((affix_length + 1) * range_index / _RANGES).cast("int")

    ranges = (
        df.select(
            struct(*df.columns).alias("row"),
            explode(array(F.length(text_col) - 1, F.length(text_col))).alias("kept"),
        )
        .withColumn("part", explode(lit(list(range(_RANGES)))))
        .withColumns(
            {
                "first": range_start(col("part")),
                "last": range_start(col("part") + 1) - 1,
            }
        )
        .filter(first_split <= last_split)
        .select(
            row,
            affix_length,
            first_split,
            last_split,
            signature(first_split, affix_length - last_split),
        )
    )
    shared_signatures = ranges.groupBy("signature").count().filter(col("count") > 1)
    splits = (
        join_lookup(ranges, shared_signatures, ["signature"])
        .withColumn("cut", explode(sequence(first_split, last_split)))
        .select(signature(col("cut"), affix_length - col("cut")), row)
    )
    a, b = col("a"), col("b")
    # Signatures are hashes and can collide, so verify each candidate against the actual values.
    is_match = (a[text_col] < b[text_col]) & (
        levenshtein(a[text_col], b[text_col], threshold=1) == 1
    )
    for key in by:
        is_match &= a[key].eqNullSafe(b[key])
    candidates = splits.toDF("signature", "a").join(
        splits.toDF("signature", "b"), "signature"
    )
    return candidates.filter(is_match).select(a, b).distinct()


def find_pairs_within_two_edits(
    df: DataFrame, text_col: str, by: Sequence[str]
) -> DataFrame:
    """Find distinct string pairs (`a` < `b`) that share a group and are at most two edits apart.

    If a string is split into three segments, two edits leave one intact: the first at the start, the last
    at the end, or the middle one shifted by at most one code point. Candidates therefore come from an
    equi-join on segments within each group.
    """
    text = col(text_col)
    length = col("length")
    segment_index = col("third")
    start, end = (
        floor(length * (segment_index + offset) / 3).cast("int") for offset in (0, 1)
    )

    def signature(shift: Column) -> Column:
        return xxhash64(
            *by, length, segment_index, substring(text, start + shift + 1, end - start)
        ).alias("signature")

    segments = df.withColumn("third", explode(lit([0, 1, 2])))
    longer = segments.withColumn("length", F.length(text)).select(
        signature(lit(0)), text.alias("longer")
    )
    shifts = when(segment_index == 0, lit([0])).when(
        segment_index == 1, lit([-1, 0, 1])
    )
    shifts = shifts.otherwise(array(F.length(text) - length))
    shorter = (
        segments.withColumn(
            "length", explode(sequence(F.length(text), F.length(text) + 2))
        )
        .withColumn("shift", explode(shifts))
        .select(signature(col("shift")), text.alias("shorter"))
    )
    candidates = longer.join(shorter, "signature").select(
        least("longer", "shorter"), greatest("longer", "shorter")
    )
    return (
        candidates.toDF("a", "b")
        .filter(levenshtein("a", "b", threshold=2) > 0)
        .distinct()
    )
