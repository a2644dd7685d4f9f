import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ranklake.llm import near_duplicates, queries
from ranklake.llm.minhash import MinHash
from ranklake.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests import by_hand
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_columns
from tests.support import assert_same_rows, table


def reference_shingles(text, size):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, min(len(words), 1)))
    }


def reference_duplicate_groups(texts, shingle_size):
    shingles = {
        doc_id: reference_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for (a, small), (b, large) in combinations(
            sorted(shingles.items(), key=lambda item: len(item[1])), 2
        )
        if small
        and 5 * len(small) >= 4 * len(large)
        and 9 * len(small & large) >= 4 * (len(small) + len(large))
    ]
    roots = by_hand.components(edges)
    roots = {doc_id: roots.get(doc_id, doc_id) for doc_id in shingles}
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def make_numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"slip{rng.randrange(10**6)}"
    return " ".join(words)


def test_sample_groups_match_brute_force_reference(spark, sample_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in table(sample_dir, "documents")}
    assert_same_rows(
        queries.duplicate_groups(spark, sample_dir),
        reference_duplicate_groups(texts, 4),
    )


def test_small_blocks_find_all_duplicates_in_skewed_groups_chains_and_edge_cases(
    spark, many_partitions
):
    rng = random.Random(0)
    original = prose(0, 120)
    long_text = prose(1, 50_000)
    variant = apply_random_edits(original, 6, rng)
    outliers = [apply_random_edits(original, 5, rng) for _ in range(30)]
    texts = [
        *[original] * 40,
        *(apply_random_edits(original, rng.randint(1, 3), rng) for _ in range(100)),
        *(apply_random_edits(variant, 1, rng) for _ in range(30)),
        *outliers,
        *(apply_random_edits(outlier, 2, rng) for outlier in outliers),
        *(prose(2, 80) + " " + prose(seed, 20) for seed in range(100, 130)),
        *(make_numbered_words(start, start + 100) for start in range(1000, 1200, 10)),
        *(
            make_numbered_words(0, 84),
            make_numbered_words(0, 104),
            make_numbered_words(200, 283),
            make_numbered_words(200, 304),
        ),
        *(
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            "WORD",
            "two words",
            "Two\nwords",
            "words two",
            "É",
            "é",
        ),
        *(long_text, apply_random_edits(long_text, 500, rng)),
    ]
    rng.shuffle(texts)
    result = find_near_duplicates(
        documents(spark, texts), block_docs=8, block_shingles=1000
    )
    assert_same_rows(result, reference_duplicate_groups(dict(enumerate(texts)), 5))


def test_templated_pages_avoid_all_pairs_comparison_without_missing_duplicates(
    spark, monkeypatch
):
    def make_pages(template, num_unique_words, first_word):
        return [
            f"{template} {make_numbered_words(start, start + num_unique_words)}"
            for start in range(first_word, first_word + 20_000, 100)
        ]

    # No two pages are near-duplicates. The bare third template matches all of its pages; the second matches none.
    first, second, third = (
        make_numbered_words(start, start + 100) for start in (0, 100, 200)
    )
    texts = [
        *make_pages(first, 16, 10_000),
        *make_pages(second, 30, 40_000),
        *make_pages(third, 16, 70_000),
        second,
        third,
    ]
    tile_row_counts = []
    original_links = near_duplicates._links

    def spy_on_links(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_links(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_links", spy_on_links)
    result = find_near_duplicates(
        documents(spark, texts), block_docs=8, block_shingles=1000
    )
    assert_same_rows(result, reference_duplicate_groups(dict(enumerate(texts)), 5))
    assert sum(tile_row_counts) < 4 * len(texts)


@pytest.mark.parametrize("shared, similarity", [(0, 0.0), (60, 0.5), (80, 0.8)])
def test_minhash_estimate_is_unbiased_and_band_collision_rate_matches_theory(
    shared, similarity
):
    minhash = MinHash(shingle_words=1)
    texts = [
        make_numbered_words(start, start + 90)
        for base in range(0, 200_000, 500)
        for start in (base, base + 90 - shared)
    ]
    band_keys, signatures = minhash.sketch(minhash.shingle_sets(pa.array(texts)))
    estimates = minhash.estimate(signatures[::2], signatures[1::2])
    assert signatures[0].nbytes * 8 == 2 * minhash.hashes
    assert (
        estimates.mean() == pytest.approx(similarity, abs=0.01)
        and estimates.std() < 0.06
    )
    assert np.mean(band_keys[::2] == band_keys[1::2]) == pytest.approx(
        similarity**minhash.band_rows, abs=0.015
    )


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    texts = [prose(0), prose(0), prose(0) + " more", prose(1), prose(2), None, None]
    docs = with_columns(
        documents(spark, texts, [1, 1, 2, None, 4, 5, 6]),
        "kept",
        "digest",
        "family",
        "a.b",
    )
    deduplicated = drop_near_duplicates(
        docs.select("text", docs.colRegex("`(?!text).*`"))
    )
    assert deduplicated.columns == [
        "text",
        "doc_id",
        "lang",
        "kept",
        "digest",
        "family",
        "a.b",
    ]
    assert_same_rows(
        deduplicated.select("doc_id", "kept"),
        [(doc_id, "theirs") for doc_id in (1, 4, 5, 6)],
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_or_blank_input_has_no_duplicates(spark, texts):
    assert_same_rows(
        find_near_duplicates(documents(spark, texts)),
        [(i, 0, i, True) for i in range(len(texts))],
    )
