"""Quality rules: reject documents whose histograms are far from those of any language in the corpus.

A document is compared with each language's reference on two distributions: character classes, and that
language's most common words. Both metrics are Jensen-Shannon distances, from 0 for identical histograms
to 1 for disjoint ones. Everything here is Spark SQL, and evaluation only joins the small reference table.
"""

import math
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_min,
    array_prepend,
    array_remove,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    octet_length,
    regexp_replace,
    replace,
    rint,
    row_number,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ranklake.llm.expressions import constant, indices, let, total, with_struct_fields
from ranklake.sources.filesystem import ManagedFolder
from ranklake.sources.scratch import create_scratch_folder, materialize

_SPACE = r"\x20\x09-\x0D"
# The "plain" class covers lowercase letters, caseless letters and combining marks.
_CLASS_PATTERNS = {
    "space": _SPACE,
    "plain": r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    "upper": r"\p{Lu}\p{Lt}",
    "punctuation": r"\p{P}&&[^#*%&]",
    "symbol": r"#*$%&|<>",
    "digit": r"\p{N}",
}
CHARACTER_CLASSES = (*_CLASS_PATTERNS, "other")
_POSITION_BITS = 31
_WINDOW_WORDS = 3
# A word is common if its relative frequency in its language is at least 1 / this value.
_MAX_INVERSE_WORD_FREQUENCY = 2000
_WORD_BUCKETS = 2**13
_REFERENCE_TYPE = "struct<language:string, class_shares:array<double>, words:array<string>, word_shares:array<double>>"


@dataclass(frozen=True)
class LanguageReference:
    """A language's typical distribution over `CHARACTER_CLASSES`, and the relative frequencies of its common words."""

    language: str | None
    class_shares: list[float]
    words: list[str]
    word_shares: list[float]


References = DataFrame | Sequence[LanguageReference]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet. A histogram check is skipped below its minimum length, where it is unreliable.

    A reference's word distance threshold is `max_word_fraction` of the distance to a text with none of its common
    words, capped at `max_word_distance`. The two are equal when common words make up about a fifth of all words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.25
    max_word_distance: float = 0.28
    min_chars_for_classes: int = 200
    min_words_for_common_words: int = 60
    max_word_fraction: float = 0.86


def fit_reference_table(
    docs: DataFrame, common_words: int = 16, min_words: int = 1000
) -> DataFrame:
    """Fit a reference per `lang` on all documents, as a materialized table with the fields of `LanguageReference`.

    Languages with at least `min_words` words get their own; the rest, and null, share a pooled one with a null language.
    Class shares are medians over documents, which makes them robust to junk in the corpus.
    The top `common_words` words with a frequency of at least 1 in 2,000 are kept; ties are broken lexicographically.
    A corpus without words has no references.
    """
    folder = create_scratch_folder(docs.sparkSession, "references")
    texts = docs.select(_language_label(docs).alias("label"), "text").filter(
        col("text").rlike(f"[^{_SPACE}]")
    )
    word_counts = texts.groupBy(col("label").alias("language")).agg(
        F.sum(size(_words(col("text")))).alias("n_words")
    )
    languages = materialize(
        word_counts.filter(col("n_words") >= min_words).select("language"),
        str(folder / "languages"),
    )
    texts = texts.join(languages, col("label") == col("language"), "left").select(
        "language", "text"
    )

    smoothed = transform("medians", lambda median: median + 0.01)
    references = _class_medians(texts).unionByName(
        _common_words(texts, common_words, folder), allowMissingColumns=True
    )
    # Merge with a groupBy, because an equi-join on language would not match the two rows with a null key.
    references = references.groupBy("language").agg(
        F.max("medians").alias("medians"), F.max("common").alias("common")
    )
    references = references.select(
        "language",
        transform(smoothed, lambda median: median / total(smoothed)).alias(
            "class_shares"
        ),
        coalesce("common.word", array()).alias("words"),
        coalesce("common.share", array()).alias("word_shares"),
    )
    return materialize(references, str(folder / "references"))


def fit_references(
    docs: DataFrame, common_words: int = 16, min_words: int = 1000
) -> list[LanguageReference]:
    """Collect `fit_reference_table` into a list to inspect or adjust, sorted by language with the pooled reference last."""
    ordered = fit_reference_table(docs, common_words, min_words).orderBy(
        asc_nulls_last("language")
    )
    return [LanguageReference(*row) for row in ordered.collect()]


def evaluate_quality_rules(
    docs: DataFrame,
    references: References,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add metric and verdict columns, replacing any with the same names. A null text is treated as empty, and fails.

    * `n_words`, `word_chars`: words delimited by ASCII whitespace, and the code points in them.
    * `n_symbols`: characters among `#*$%&|<>`.
    * `n_dup_lines`: non-blank lines that duplicate an earlier line.
    * `n_repeat_words`: words inside any word trigram that occurs more than once.
    * `base_failed`: too few words, or too many of them repeated.
    * `kept`: not `base_failed`, and within both distance thresholds of some language, if there is any reference.
    * `nearest_language`, `class_distance`, `word_distance`: for the row's own `lang` if the text clearly matches it,
      and otherwise for the best-fitting reference; ties are broken by language name.

    If a row's `lang` has a reference, the pooled reference and other references without common words are excluded.
    If its `lang` is set but has no reference, the pooled common-word check is skipped: the words may be from another language.
    """
    evaluated, verdict_col = _with_verdict(docs, references, thresholds)
    return with_struct_fields(evaluated, col(verdict_col)).drop(verdict_col)


def filter_by_quality_rules(
    docs: DataFrame,
    references: References,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that `evaluate_quality_rules` would mark as kept, with every column unchanged."""
    evaluated, verdict_col = _with_verdict(docs, references, thresholds)
    # The explode stops Catalyst from pushing the expensive filter into the join, or duplicating it.
    return (
        evaluated.withColumn(verdict_col, explode(array(verdict_col)))
        .filter(col(verdict_col)["kept"])
        .drop(verdict_col)
    )


def jensen_shannon(first: Column, second: Column) -> Column:
    """Compute the base-2 Jensen-Shannon distance between two probability arrays."""

    def kl_term(prob: Column, other_prob: Column) -> Column:
        return when(prob > 0, prob * log2(2 * prob / (prob + other_prob))).otherwise(
            0.0
        )

    divergence = (
        total(zip_with(first, second, lambda p, q: kl_term(p, q) + kl_term(q, p))) / 2
    )
    return sqrt(greatest(divergence, lit(0.0)))


def _language_label(docs: DataFrame) -> Column:
    """Return `lang` cast to string, or null if there is no such column."""
    return (col("lang") if "lang" in map(str.lower, docs.columns) else lit(None)).cast(
        "string"
    )


def _with_verdict(
    docs: DataFrame, references: References, thresholds: QualityThresholds
) -> tuple[DataFrame, str]:
    """Add a struct column with the metrics and verdict, and return the DataFrame and that column's name."""
    own_ref_col, all_refs_col, verdict_col = (
        f"{prefix}_{uuid.uuid4().hex}" for prefix in ("own", "known", "verdict")
    )
    label = _language_label(docs)
    if isinstance(references, DataFrame):
        ref_structs = references.select(
            struct("language", "class_shares", "words", "word_shares").alias(
                own_ref_col
            )
        )
        df = docs.join(ref_structs, label == col(own_ref_col)["language"], "left")
        # As a scalar subquery that is used once, the array of all references is shared by the rows, not copied into each.
        df = df.withColumn(
            all_refs_col, ref_structs.agg(collect_list(own_ref_col)).scalar()
        )
    else:
        ref_array = constant(
            [asdict(reference) for reference in references], f"array<{_REFERENCE_TYPE}>"
        )
        df = docs.withColumns(
            {
                own_ref_col: get(
                    F.filter(ref_array, lambda ref: ref["language"] == label), 0
                ),
                all_refs_col: ref_array,
            }
        )

    def evaluate(metrics: Column) -> Column:
        best_fit = _best_reference_fit(
            metrics, label, col(own_ref_col), col(all_refs_col), thresholds
        )
        return let(best_fit, lambda fit: _build_verdict(metrics, fit, thresholds))

    return (
        df.withColumn(
            verdict_col, let(_compute_metrics(coalesce("text", lit(""))), evaluate)
        ).drop(own_ref_col, all_refs_col),
        verdict_col,
    )


def _best_reference_fit(
    metrics: Column,
    label: Column,
    own_ref: Column,
    all_refs: Column,
    thresholds: QualityThresholds,
) -> Column:
    """Return the fit to `own_ref` if it clearly matches. Otherwise try all candidates, as labels can be wrong."""

    def is_candidate(reference: Column) -> Column:
        is_informative = reference["language"].isNotNull() & (
            size(reference["words"]) > 0
        )
        return own_ref.isNull() | is_informative | (reference["language"] == label)

    def compute_fit(reference: Column) -> Column:
        check_words = (size(reference["words"]) > 0) & (
            reference["language"].isNotNull() | label.isNull()
        )
        return _reference_fit(metrics, reference, check_words, thresholds)

    def choose_best(own_fit: Column) -> Column:
        is_clear_match = (own_fit["strain"] <= 1) & (
            own_fit["word_distance"] <= _word_distance_threshold(own_ref, thresholds)
        )
        return when(is_clear_match, own_fit).otherwise(
            array_min(transform(F.filter(all_refs, is_candidate), compute_fit))
        )

    return let(when(own_ref.isNotNull(), compute_fit(own_ref)), choose_best)


def _words(text: Column) -> Column:
    # Splitting on a single literal character avoids the regex engine, and is much faster.
    for space in "\t\n\v\f\r":
        text = replace(text, lit(space), lit(" "))
    return array_remove(split(text, " "), "")


def _class_counts(text: Column) -> Column:
    """Count the characters in each of `CHARACTER_CLASSES` by removing one class at a time."""

    def remaining_lengths(remaining: Column, patterns: list[str]) -> Column:
        if not patterns:
            return array(lit(0))
        stripped = regexp_replace(remaining, f"[{patterns[0]}]+", "")
        return let(
            stripped,
            lambda rest: array_prepend(
                remaining_lengths(rest, patterns[1:]), length(rest)
            ),
        )

    def count_classes(remaining: Column) -> Column:
        def differences(lengths: Column) -> Column:
            return transform(
                indices(lit(len(CHARACTER_CLASSES))),
                lambda i: lengths[i] - lengths[i + 1],
            )

        def count_fast_path(n_spaces: Column) -> Column:
            return array(
                n_spaces, octet_length(text) - octet_length(remaining) - n_spaces
            )

        slow_path_counts = let(
            array_prepend(
                remaining_lengths(remaining, list(_CLASS_PATTERNS.values())),
                length(remaining),
            ),
            differences,
        )
        fast_path_counts = let(
            octet_length(text) - octet_length(replace(text, lit(" "))), count_fast_path
        )
        return zip_with(
            slow_path_counts,
            fast_path_counts,
            lambda n_slow, n_fast: n_slow + coalesce(n_fast, lit(0)),
        )

    # Fast path: spaces and a-z are the bulk of most texts, and by far the cheapest to match, so remove them first.
    # The letters are listed individually because the regex engine then uses a lookup table, unlike for a range.
    return let(regexp_replace(text, f"[ {ascii_lowercase}]+", ""), count_classes)


def _common_words(texts: DataFrame, top_n: int, folder: ManagedFolder) -> DataFrame:
    """Return each `language`'s `common` words in rank order, as an array of structs with the `word` and its exact `share`.

    To avoid shuffling the full vocabulary, occurrences are first counted by hash bucket. A bucket is at least as
    frequent as any word in it, so only the words in frequent buckets are then counted individually.
    """
    language = col("language")
    occurrences = col("count")
    words = texts.select(language, explode(_words(col("text"))).alias("word"))
    bucket = F.hash("word").bitwiseAND(_WORD_BUCKETS - 1)
    bucket_counts = words.groupBy(
        language.alias("owner"), bucket.alias("bucket")
    ).count()
    bucket_counts = bucket_counts.withColumn(
        "n_words", F.sum(occurrences).over(Window.partitionBy("owner"))
    )
    is_common = occurrences * _MAX_INVERSE_WORD_FREQUENCY >= col("n_words")
    # A language has at most `_MAX_INVERSE_WORD_FREQUENCY` such buckets. Materialize them so they are broadcast if they fit.
    common_buckets = materialize(
        bucket_counts.filter(is_common).drop("count"), str(folder / "buckets")
    )
    candidates = words.join(
        common_buckets, language.eqNullSafe(col("owner")) & (bucket == col("bucket"))
    )
    candidates = candidates.groupBy(language, "n_words", "word").count()
    rank = (
        row_number()
        .over(Window.partitionBy(language).orderBy(occurrences.desc(), "word"))
        .alias("place")
    )
    ranked = candidates.filter(is_common).select(
        language, rank, "word", (occurrences / col("n_words")).alias("share")
    )
    sorted_words = sort_array(collect_list(struct("place", "word", "share")))
    return (
        ranked.filter(col("place") <= top_n)
        .groupBy(language)
        .agg(sorted_words.alias("common"))
    )


def _class_medians(texts: DataFrame) -> DataFrame:
    """Compute each language's median class shares. Rounding to whole thousandths keeps the aggregation state small."""
    text = col("text")
    shares = let(
        _class_counts(text),
        lambda counts: transform(counts, lambda n: rint(1000.0 * n / total(counts))),
    )
    doc_shares = texts.select("language", explode(array(shares)).alias("shares"))
    medians = array(
        *(F.median(col("shares")[i]) for i in range(len(CHARACTER_CLASSES)))
    )
    return doc_shares.groupBy("language").agg(medians.alias("medians"))


def _compute_metrics(text: Column) -> Column:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]")
    )

    def build_metrics(words: Column) -> Column:
        return struct(
            size(words).cast("long").alias("n_words"),
            length(text).cast("long").alias("n_chars"),
            _class_counts(text).alias("class_counts"),
            words.alias("words"),
            let(
                non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            )
            .cast("long")
            .alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    return let(_words(text), build_metrics)


def _repeated_words(words: Column) -> Column:
    """Count the words in repeated n-grams. Sort all n-grams by hash to find candidates, then those by text to confirm."""

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*ngram_at(start)), _POSITION_BITS).bitwiseOR(start)

    def text_and_start(key: Column) -> Column:
        start = key.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("text"), start.alias("start")
        )

    keys = transform(indices(size(words) - _WINDOW_WORDS + 1), hash_and_start)
    candidates = transform(
        _filter_repeated_keys(keys, lambda key: shiftright(key, _POSITION_BITS)),
        text_and_start,
    )
    repeats = _filter_repeated_keys(candidates, lambda candidate: candidate["text"])
    positions = transform(
        repeats,
        lambda repeat: array(
            *(repeat["start"] + offset for offset in range(_WINDOW_WORDS))
        ),
    )
    return size(array_distinct(flatten(positions)))


def _filter_repeated_keys(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the array elements whose key occurs more than once. Elements must sort by their key first."""

    def select_duplicates(sorted_values: Column) -> Column:
        pair_starts = F.filter(
            indices(size(sorted_values) - 1),
            lambda i: key(sorted_values[i]) == key(sorted_values[i + 1]),
        )
        positions = let(
            pair_starts,
            lambda starts: array_union(starts, transform(starts, lambda i: i + 1)),
        )
        return transform(positions, lambda i: sorted_values[i])

    return let(sort_array(values), select_duplicates)


def _reference_fit(
    metrics: Column,
    reference: Column,
    check_words: Column,
    thresholds: QualityThresholds,
) -> Column:
    """Return a struct of the distances to one reference. Its first field, `strain`, is the larger distance-to-threshold ratio."""
    n_chars = greatest(metrics["n_chars"], lit(1))
    n_words = greatest(metrics["n_words"], lit(1))
    class_shares = transform(metrics["class_counts"], lambda count: count / n_chars)
    word_shares = transform(
        _count_occurrences(metrics["words"], reference["words"]),
        lambda count: count / n_words,
    )
    distance_array = array(
        jensen_shannon(class_shares, reference["class_shares"]),
        jensen_shannon(
            let(word_shares, _append_remainder_share),
            _append_remainder_share(reference["word_shares"]),
        ),
    )

    def build_fit(distances: Column) -> Column:
        class_ratio = distances[0] / _adjust_for_sample_size(
            thresholds.max_class_distance, lit(len(CHARACTER_CLASSES) - 1), n_chars
        )
        word_ratio = distances[1] / _adjust_for_sample_size(
            _word_distance_threshold(reference, thresholds),
            size(reference["words"]),
            n_words,
        )
        max_ratio = greatest(
            when(n_chars >= thresholds.min_chars_for_classes, class_ratio),
            when(
                (n_words >= thresholds.min_words_for_common_words) & check_words,
                word_ratio,
            ),
            lit(0.0),
        )
        return struct(
            max_ratio.alias("strain"),
            distances[1].alias("word_distance"),
            distances[0].alias("class_distance"),
            reference["language"].alias("nearest_language"),
        )

    return let(distance_array, build_fit)


def _count_occurrences(words: Column, target_words: Column) -> Column:
    """Count the occurrences of each of `target_words` in `words`."""

    def count_matches(matches: Column) -> Column:
        return transform(
            target_words, lambda word: size(matches) - size(array_remove(matches, word))
        )

    # Copying the array unpacks the strings once, rather than on every comparison.
    unpacked = array_remove(target_words, "")
    return let(
        unpacked,
        lambda targets: let(
            F.filter(words, lambda word: array_contains(targets, word)), count_matches
        ),
    )


def _append_remainder_share(shares: Column) -> Column:
    return array_append(shares, greatest(1 - total(shares), lit(0.0)))


def _word_distance_threshold(
    reference: Column, thresholds: QualityThresholds
) -> Column:
    """Return a reference's word distance threshold. It tightens at low common-word coverage, where any text is close."""
    coverage = array(total(reference["word_shares"]))
    no_overlap_distance = jensen_shannon(
        lit([0.0, 1.0]), let(coverage, _append_remainder_share)
    )
    return least(
        thresholds.max_word_fraction * no_overlap_distance,
        lit(thresholds.max_word_distance),
    )


def _adjust_for_sample_size(
    threshold: float | Column, degrees_of_freedom: Column, sample_size: Column
) -> Column:
    """Widen the threshold by the divergence expected from sampling noise at this sample size."""
    return sqrt(threshold**2 + degrees_of_freedom / (8 * math.log(2) * sample_size))


def _build_verdict(
    metrics: Column, best_fit: Column, thresholds: QualityThresholds
) -> Column:
    n_words = metrics["n_words"]
    class_counts = metrics["class_counts"]
    base_failed = (n_words < thresholds.min_words) | (
        100 * metrics["n_repeat_words"] > thresholds.max_repeat_percent * n_words
    )
    return struct(
        n_words.alias("n_words"),
        (metrics["n_chars"] - class_counts[CHARACTER_CLASSES.index("space")]).alias(
            "word_chars"
        ),
        class_counts[CHARACTER_CLASSES.index("symbol")].cast("long").alias("n_symbols"),
        metrics["n_dup_lines"].alias("n_dup_lines"),
        metrics["n_repeat_words"].alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & coalesce(best_fit["strain"] <= 1, lit(True))).alias("kept"),
        *(
            when(n_words > 0, best_fit[field]).alias(field)
            for field in ("nearest_language", "class_distance", "word_distance")
        ),
    )
