"""Allow or block URLs using explicit rules, falling back to a logistic regression.

The model's features are hashed character n-grams of the host and path. Training and scoring are both
Spark SQL expressions; scoring is a projection with the weights embedded as a literal.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    exp,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    sqrt,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ranklake.llm.expressions import (
    ascii_lower,
    constant,
    indices,
    let,
    run_length_encode,
    total,
)

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_NGRAM_LENGTHS = (3, 4, 5)
_SEGMENT_CHARS = 256
_BIAS_INDEX = 0
# An example's n-gram vector and bias feature each have unit norm, so the curvature of the loss is at most 1/2.
_LEARNING_RATE = 2.0
_MOMENTUM = 0.95


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, matching paths that start with `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per hash bucket. The first weight is the bias."""

    weights: list[float]

    def block_probability(self, host: Column, path: Column) -> Column:
        weights = constant(self.weights, "array<double>")
        return let(
            _hashed_features(host, path, len(self.weights)),
            lambda features: _predict_probability(features, weights),
        )


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is no `://`."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty if there is no `://`."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def fit_url_model(
    examples: DataFrame,
    buckets: int = 2**14,
    steps: int = 80,
    penalty: float = 1e-4,
    max_examples: int = 10_000,
) -> UrlModel:
    """Fit the logistic regression to rows of `url` and boolean `blocked`, using gradient descent with momentum.

    Up to `max_examples` distinct rows are sampled by hash and aggregated into one row, so that all steps run in
    a single job. Rows with a null URL or label are dropped. With no examples, the model blocks nothing.
    """
    labelled = (
        examples.select("url", col("blocked").cast("boolean").cast("double"))
        .dropna()
        .distinct()
    )
    sample = labelled.orderBy(xxhash64("url"), "url", "blocked").limit(max_examples)
    features = _hashed_features(
        extract_host(col("url")), extract_path(col("url")), buckets
    )
    training_batch = sample.agg(
        sort_array(collect_list(struct(features.alias("features"), "blocked"))).alias(
            "rows"
        )
    )
    weights = let(
        col("rows"), lambda rows: _gradient_descent(rows, buckets, steps, penalty)
    )
    return UrlModel(training_batch.select(weights).first()[0])


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add or replace the `host`, `path`, `rule`, `verdict` and `block_probability` columns.

    The longest matching rule applies, with ties broken by list order. If no rule matches, `rule` is null and
    the URL is blocked if its probability exceeds `threshold`. A null URL, or one without `://`, gets an empty
    host and path and is classified as usual.
    """
    host, path = col("host"), col("path")
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rules_array = constant(
        [
            {"host": rule.host.lower(), "path": rule.path, "verdict": rule.verdict}
            for rule in sorted_rules
        ],
        "array<struct<host:string, path:string, verdict:string>>",
    )

    def matches_rule(rule: Column) -> Column:
        in_domain = (host == rule["host"]) | host.endswith(
            concat(lit("."), rule["host"])
        )
        return in_domain & path.startswith(rule["path"])

    def build_decision(rule: Column, probability: Column) -> Column:
        return struct(
            concat(rule["host"], rule["path"]).alias("rule"),
            coalesce(
                rule["verdict"], when(probability > threshold, BLOCK).otherwise(ALLOW)
            ).alias("verdict"),
            probability.alias("block_probability"),
        )

    best_rule = get(F.filter(rules_array, matches_rule), 0)
    decision = zip_with(
        array(best_rule), array(model.block_probability(host, path)), build_decision
    )
    parsed_pages = pages.drop(
        "host", "path", "rule", "verdict", "block_probability"
    ).select(
        "*",
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
    )
    return parsed_pages.select("*", inline(decision))


def _hashed_features(host: Column, path: Column, buckets: int) -> Column:
    """Return the distinct 1-based hash buckets of the host and path n-grams. Each part has its own hash salt."""
    parts = {"host": host, "path": lower(path)}
    return array_distinct(
        concat(*(_hashed_ngrams(text, part, buckets) for part, text in parts.items()))
    )


def _hashed_ngrams(text: Column, salt: str, buckets: int) -> Column:
    # Spark's substring scans from the start of the string, so split long text into overlapping segments first.
    window_chars = _SEGMENT_CHARS + max(_NGRAM_LENGTHS) - 1
    padded_text = concat(lit("^"), text, lit("$"))
    segments = regexp_extract_all(
        padded_text, lit(f"(?s)(?=(.{{1,{window_chars}}})).{{1,{_SEGMENT_CHARS}}}"), 1
    )

    def hash_segment(segment: Column, ngram_length: int) -> Column:
        return transform(
            indices(length(segment) - ngram_length + 1),
            lambda start: 1
            + pmod(
                F.hash(lit(salt), substring(segment, start + 1, ngram_length)),
                buckets - 1,
            ),
        )

    return flatten(
        transform(
            segments,
            lambda segment: concat(*(hash_segment(segment, n) for n in _NGRAM_LENGTHS)),
        )
    )


def _feature_value(features: Column) -> Column:
    return 1 / sqrt(greatest(size(features), lit(1)))


def _predict_probability(features: Column, weights: Column) -> Column:
    logit = weights[_BIAS_INDEX] + total(
        features, lambda bucket: weights[bucket]
    ) * _feature_value(features)
    return 1 / (1 + exp(-logit))


def _transpose_examples(rows: Column, buckets: int) -> Column:
    """Transpose the sparse feature matrix into one array per bucket of `row` indices and feature `value`s."""

    def make_entry(bucket: Column, row_index: Column, value: Column) -> Column:
        return struct(
            bucket.alias("bucket"), row_index.alias("row"), value.alias("value")
        )

    def to_entries(example: Column, row_index: Column) -> Column:
        ngram_entries = transform(
            example["features"],
            lambda bucket: make_entry(
                bucket, row_index, _feature_value(example["features"])
            ),
        )
        return array_append(
            ngram_entries, make_entry(lit(_BIAS_INDEX), row_index, lit(1.0))
        )

    def group_by_bucket(entries: Column) -> Column:
        runs = run_length_encode(entries, lambda entry: entry["bucket"])
        return transform(
            runs,
            lambda run: transform(
                indices(run["length"]), lambda i: entries[run["start"] + i]
            ),
        )

    placeholders = transform(
        indices(lit(buckets)), lambda bucket: make_entry(bucket, lit(0), lit(0.0))
    )
    return let(
        sort_array(concat(placeholders, flatten(transform(rows, to_entries)))),
        group_by_bucket,
    )


def _gradient_descent(rows: Column, buckets: int, steps: int, penalty: float) -> Column:
    def make_state(weights: Column, prev_weights: Column) -> Column:
        return struct(weights.alias("weights"), prev_weights.alias("before"))

    def step(columns: Column, weights: Column, prev_weights: Column) -> Column:
        def update_weight(errors: Column, entries: Column, bucket: Column) -> Column:
            gradient = total(
                entries, lambda entry: entry["value"] * errors[entry["row"]]
            ) / size(rows)
            weight = weights[bucket]
            return (
                weight
                - _LEARNING_RATE * (gradient + penalty * weight)
                + _MOMENTUM * (weight - prev_weights[bucket])
            )

        residuals = transform(
            rows,
            lambda row: _predict_probability(row["features"], weights) - row["blocked"],
        )
        return make_state(
            let(
                residuals,
                lambda errors: transform(
                    columns, lambda c, i: update_weight(errors, c, i)
                ),
            ),
            weights,
        )

    zeros = constant([0.0] * buckets, "array<double>")

    def optimize(columns: Column) -> Column:
        final_state = aggregate(
            indices(lit(steps)),
            make_state(zeros, zeros),
            lambda acc, _: step(columns, acc["weights"], acc["before"]),
        )
        return transform(final_state["weights"], lambda weight: F.round(weight, 6))

    return when(
        size(rows) > 0, let(_transpose_examples(rows, buckets), optimize)
    ).otherwise(zeros)
