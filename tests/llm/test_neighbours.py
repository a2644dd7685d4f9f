import math

import numpy as np
import pytest

from ranklake.llm import queries
from ranklake.llm.neighbours import nearest_neighbours
from ranklake.llm.stable_hashing import HashTables, StableHash, l2_normalize
from ranklake.sources.tables import create_small_dataframe
from tests.by_hand import group_by
from tests.llm.corpus import with_columns
from tests.support import assert_same_rows, table


def vectors(spark, rows):
    return create_small_dataframe(spark, rows, "vec_id long, embedding array<double>")


def validate_and_compute_recall(result, matrix, query_ids, k):
    """Check each query's ranking order and exact scores, then return recall@k. IDs are row indices of `matrix`."""
    rows_by_query = group_by(sorted(result.collect()), lambda row: row.query_id)
    num_hits = 0
    assert list(rows_by_query) == list(query_ids)
    for query_id, rows in rows_by_query.items():
        scores = matrix @ matrix[query_id]
        assert [row["rank"] for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows], rel=1e-12
        )
        scores[query_id] = -math.inf
        num_hits += len(
            {row.vec_id for row in rows} & set(np.argsort(-scores, kind="stable")[:k])
        )
    return num_hits / (k * len(rows_by_query))


def test_recall_on_sample(spark, sample_dir):
    rows = sorted(table(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    matrix = np.array([row["embedding"] for row in rows])
    assert (
        validate_and_compute_recall(
            queries.nearest_embeddings(spark, sample_dir),
            matrix,
            range(0, len(matrix), 20),
            20,
        )
        >= 0.9
    )


def test_recall_across_shards_with_varying_norms_and_heavily_duplicated_vector(
    spark, many_partitions
):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(3000, 24)) * rng.uniform(0.2, 3, (3000, 1))
    matrix[::3] = 3 * l2_normalize(matrix[0]) * math.sqrt(24)
    embeddings = vectors(spark, list(enumerate(matrix.tolist())))
    result = nearest_neighbours(
        embeddings.filter("vec_id % 7 = 0"),
        embeddings,
        10,
        vectors_per_task=700,
        queries_per_task=200,
    )
    assert validate_and_compute_recall(result, matrix, range(0, 3000, 7), 10) >= 0.9


def test_earlier_probes_have_higher_hit_rate_and_candidate_sets_stay_small():
    rng = np.random.default_rng(1)
    centres = l2_normalize(rng.normal(size=(300, 32)))
    matrix = l2_normalize(
        np.repeat(centres, 20, axis=0) + rng.normal(0, 0.05, (6000, 32))
    )
    lsh = StableHash.draw(32, 1.0, 0.8, tables=8, projections=12)
    keys = lsh.keys(matrix).reshape(300, -1)
    tables = HashTables(lsh, matrix)
    hits = np.array(
        [
            np.isin(lsh.probes(centre, 800), cluster_keys)
            for centre, cluster_keys in zip(centres, keys)
        ]
    )
    assert (
        hits[:, :8].mean()
        > hits[:, 8:80].mean()
        > hits[:, 80:300].mean()
        > hits[:, 300:].mean()
        > 0
    )
    assert (
        15
        < np.mean(
            [len(tables.candidates(lsh.probes(centre, 800))) for centre in centres]
        )
        < 60
    )


def test_handles_invalid_and_duplicate_rows_ties_and_fewer_than_k_neighbours(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (9, [2.0, 5.0]),
        (7, [2.0, -5.0]),
        (7, [2.0, -5.0]),
        (8, [-3.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [9.0, 9.0, 9.0],
    ]
    embeddings = vectors(
        spark, [*valid_rows, (None, [9.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    embeddings = with_columns(embeddings, "score", "rank", "norm", "shard", "query_id")
    result = nearest_neighbours(
        embeddings.filter("vec_id NOT BETWEEN 1 AND 9"), embeddings, k=20
    )
    assert_same_rows(result, [(0, 1, 7, 2.0), (0, 2, 9, 2.0), (0, 3, 8, -3.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    result = nearest_neighbours(vectors(spark, rows), vectors(spark, rows), k=5)
    assert (
        result.columns == ["query_id", "rank", "vec_id", "score"]
        and result.collect() == []
    )
