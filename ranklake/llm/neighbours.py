"""Approximate maximum inner product search using multiprobe LSH (`ranklake.llm.stable_hashing`).

Vectors are hash-partitioned into shards by id, so dense clusters do not cause task skew. Each block of
queries probes each shard's hash tables, and the candidates are ranked by their exact scores. The bucket width and
the number of probes are fitted to the true neighbours of a sample of the queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    log,
    pmod,
    row_number,
    size,
    sqrt,
    xxhash64,
)

from ranklake.llm.arrays import flatten_lists
from ranklake.llm.expressions import indices, total
from ranklake.llm.stable_hashing import HashTables, StableHash, l2_normalize
from ranklake.llm.tasks import map_batches, ship_package
from ranklake.session import get_task_slots
from ranklake.sources.scratch import create_scratch_folder, materialize
from ranklake.sources.tables import create_small_dataframe

_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_NUM_TABLES = 32
_NUM_PROJECTIONS = 12
_WIDTH_PER_DISTANCE = 2.75
_MIN_QUERIES_PER_TASK = 256


@dataclass(frozen=True)
class SearchPlan:
    """Fitted hash functions, the number of probes per query, and the recall they achieve on the query sample."""

    hashing: StableHash
    probes: int
    sample_recall: float


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    recall: float = 0.96,
    sample_size: int = 128,
    vectors_per_task: int = 2**15,
    queries_per_task: int = 2**13,
) -> DataFrame:
    """Find the approximate top `k` neighbours of each query by inner product.

    Returns `query_id`, `rank` (1-based), `vec_id` and the exact `score`. Ties are broken by the smaller id.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. A query never matches its own id, and gets
    fewer than `k` rows only if there are no more vectors. Rows dropped by `prepare_vectors` are excluded, as are those
    whose dimension is not the most common one in `vectors`. If either input is empty, the result is empty.
    """
    spark = vectors.sparkSession
    dimension = size("embedding")
    folder = create_scratch_folder(spark, "neighbours")
    vectors = materialize(prepare_vectors(vectors), str(folder / "vectors"))
    stats_by_dimension = vectors.groupBy(dimension.alias("size")).agg(
        count("*").alias("rows"), F.max("norm").alias("radius")
    )
    stats = stats_by_dimension.orderBy(desc("rows"), "size").first()
    queries = materialize(
        prepare_vectors(queries).where(dimension == (stats.size if stats else 0)),
        str(folder / "queries"),
    )
    query_count = queries.count()
    if not query_count:
        return _rank_matches(create_small_dataframe(spark, [], _MATCH_SCHEMA), k)

    vectors = vectors.where(dimension == stats.size)
    plan = fit_search_plan(
        queries.orderBy(xxhash64("vec_id")).limit(sample_size),
        vectors,
        k,
        stats.radius,
        recall,
    )
    # Shards are much larger than k, so any one of them can fill the top k when hashing finds too few candidates.
    num_shards = math.ceil(stats.rows / max(vectors_per_task, 16 * k, 256))
    min_blocks = min(
        get_task_slots(spark) // num_shards, query_count // _MIN_QUERIES_PER_TASK
    )
    num_blocks = max(math.ceil(query_count / queries_per_task), min_blocks)
    return _rank_matches(_search(queries, vectors, plan, k, num_shards, num_blocks), k)


def prepare_vectors(df: DataFrame) -> DataFrame:
    """Validate and deduplicate vectors, returning `vec_id`, `embedding` in double precision, and its L2 `norm`.

    Drops rows with a null id, and vectors that are null, zero, or have a null or non-finite component.
    For duplicate ids, keeps the lexicographically greatest vector.
    """
    typed_df = df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    norm = sqrt(total(col("embedding"), lambda value: value * value))
    valid_df = typed_df.where(col("vec_id").isNotNull() & (F.abs(log(norm)) < math.inf))
    return (
        valid_df.groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
        .withColumn("norm", norm)
    )


def exact_neighbours(query_sample: pa.Table, vectors: DataFrame, k: int) -> DataFrame:
    """Compute the exact result that `nearest_neighbours` approximates, in one scan of `prepare_vectors` output.

    The queries are broadcast to every task, so `query_sample` should be small.
    """
    broadcast_queries = vectors.sparkSession.sparkContext.broadcast(
        _unpack_vectors(query_sample)
    )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = broadcast_queries.value
        for batch in batches:
            ids, matrix = _unpack_vectors(batch)
            matches = [
                _top_k(ids[ids != query_id], scores[ids != query_id], k)
                for query_id, scores in zip(query_ids, queries @ matrix.T)
            ]
            yield _build_match_batch(query_ids, matches)

    return _rank_matches(
        map_batches(vectors.select("vec_id", "embedding"), scan_batches, _MATCH_SCHEMA),
        k,
    )


def fit_search_plan(
    query_sample: DataFrame, vectors: DataFrame, k: int, radius: float, recall: float
) -> SearchPlan:
    """Fit the plan with the fewest probes that reaches the target `recall` on the query sample."""
    if not 0 < recall <= 1:
        raise ValueError("recall is a share above 0")
    sample_table = query_sample.toArrow().sort_by("vec_id")
    ground_truth = vectors.join(
        broadcast(exact_neighbours(sample_table, vectors, k)), "vec_id"
    ).toArrow()
    query_ids, queries = _unpack_vectors(sample_table)
    if not len(ground_truth):
        return SearchPlan(
            StableHash.draw(
                queries.shape[1], radius, 1.0, _NUM_TABLES, _NUM_PROJECTIONS
            ),
            _NUM_TABLES,
            1.0,
        )

    query_indices = np.searchsorted(query_ids, ground_truth["query_id"].to_numpy())
    neighbours = _unpack_vectors(ground_truth)[1]
    squared_distances = 2 - 2 * (
        l2_normalize(queries)[query_indices] * neighbours / radius
    ).sum(axis=1)
    width = _WIDTH_PER_DISTANCE * math.sqrt(
        max(np.quantile(squared_distances, recall), 1e-8)
    )
    while True:
        hashing = StableHash.draw(
            queries.shape[1], radius, width, _NUM_TABLES, _NUM_PROJECTIONS
        )
        probes_by_query = [
            _probes_needed(hashing, query, neighbours[query_indices == i])
            for i, query in enumerate(queries)
        ]
        required_probes = np.concatenate(probes_by_query)
        num_probes = max(
            np.sort(required_probes)[math.ceil(recall * len(required_probes)) - 1],
            _NUM_TABLES,
        )
        if num_probes < math.inf:
            return SearchPlan(
                hashing, int(num_probes), float(np.mean(required_probes <= num_probes))
            )
        width *= 1.5


def _probes_needed(
    hashing: StableHash, query: np.ndarray, neighbours: np.ndarray
) -> np.ndarray:
    keys = hashing.keys(neighbours)
    probe_indices = (
        pd.Index(hashing.probes(query)).get_indexer(keys.ravel()).reshape(keys.shape)
    )
    return np.where(probe_indices < 0, math.inf, probe_indices + 1).min(axis=1)


def _search(
    queries: DataFrame,
    vectors: DataFrame,
    plan: SearchPlan,
    k: int,
    num_shards: int,
    num_blocks: int,
) -> DataFrame:
    def search_shard(
        key: tuple[pa.Scalar, ...], query_table: pa.Table, vector_table: pa.Table
    ) -> pa.Table:
        if not len(query_table) or not len(vector_table):
            return pa.table(_build_match_batch(np.zeros(0, np.int64), []))
        (query_ids, query_matrix), (ids, matrix) = _unpack_vectors(
            query_table
        ), _unpack_vectors(vector_table)
        hash_tables = HashTables(plan.hashing, matrix)
        matches = []
        for query_id, query in zip(query_ids, query_matrix):
            candidates = hash_tables.candidates(plan.hashing.probes(query, plan.probes))
            if len(candidates) <= k and key[0].as_py() == 0:
                candidates = np.arange(len(ids))
            candidates = candidates[ids[candidates] != query_id]
            matches.append(
                _top_k(ids[candidates], _inner_products(matrix, candidates, query), k)
            )
        return pa.table(_build_match_batch(query_ids, matches))

    def hash_partition_id(num_partitions: int) -> Column:
        return pmod(xxhash64("vec_id"), num_partitions).cast("int")

    def explode_partition_ids(num_partitions: int) -> Column:
        return explode(indices(lit(num_partitions)))

    def group_by_cell(df: DataFrame, shard: Column, block: Column) -> DataFrame:
        # Fix the partition count: AQE would coalesce (shard, block) cells by data size rather than compute cost.
        keyed_df = df.select(
            shard.alias("shard"), block.alias("block"), "vec_id", "embedding"
        )
        return keyed_df.repartition(
            2 * num_shards * num_blocks, "shard", "block"
        ).groupBy("shard", "block")

    ship_package(queries.sparkSession)
    cogrouped = group_by_cell(
        queries, explode_partition_ids(num_shards), hash_partition_id(num_blocks)
    ).cogroup(
        group_by_cell(
            vectors, hash_partition_id(num_shards), explode_partition_ids(num_blocks)
        )
    )
    return cogrouped.applyInArrow(search_shard, _MATCH_SCHEMA)


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _unpack_vectors(batch: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return batch["vec_id"].to_numpy(), flatten_lists(batch["embedding"])[0].reshape(
        len(batch), -1
    )


def _inner_products(
    matrix: np.ndarray, row_indices: np.ndarray, query: np.ndarray
) -> np.ndarray:
    """Compute the inner product of each selected row with `query`.

    Unlike a BLAS product, this sums every row in the same order, so equal vectors get identical scores.
    """
    chunks = np.array_split(row_indices, 1 + row_indices.size * query.size // 2**16)
    return np.concatenate(
        [np.einsum("ij,j->i", matrix.take(chunk, axis=0), query) for chunk in chunks]
    )


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(ids) > k:
        candidate_mask = scores >= np.partition(scores, -k)[-k]
        ids = ids[candidate_mask]
        scores = scores[candidate_mask]
    top_indices = np.lexsort((ids, -scores))[:k]
    return ids[top_indices], scores[top_indices]


def _build_match_batch(
    query_ids: np.ndarray, matches: list[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    ids, scores = zip((np.zeros(0, np.int64), np.zeros(0)), *matches)
    repeated_query_ids = np.repeat(
        query_ids, np.array([len(match_ids) for match_ids, _ in matches], np.int64)
    )
    return pa.record_batch(
        {
            "query_id": repeated_query_ids,
            "vec_id": np.concatenate(ids),
            "score": np.concatenate(scores),
        }
    )
