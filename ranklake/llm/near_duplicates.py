"""Near-duplicate document detection using b-bit MinHash, with every match verified on the full shingle sets.

Candidate pairs are never materialized as rows. Documents are compared in *tiles* of bounded size, which emit at
most one edge per document:

1. Deduplicate documents with identical shingle sets, and skip those that share no LSH band with another.
2. Group the rest by `family`, the minimum id with which they share a band. A small family is a single tile. A large
   one is hash-partitioned into blocks twice, independently, so that the overlap connects most of it in linear time.
3. Resolve buckets that still span multiple components and blocks exactly: compare every block outside the main
   component with each other block in the bucket. Blocks entirely within the same component are never compared.

Pages that share a template create hot buckets without being near duplicates. Before the last step, one pass over the
shingles of hot buckets computes an upper bound on each document's overlap with all other components, and prunes
the documents that cannot reach the similarity threshold.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from ranklake.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    text_slices,
)
from ranklake.llm.minhash import MinHash, set_digests
from ranklake.llm.tasks import select_id_and_text, map_batches
from ranklake.operators.graphs import connected_components
from ranklake.operators.joins import join_lookup
from ranklake.sources.filesystem import StoragePath
from ranklake.sources.scratch import create_scratch_folder, materialize

_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, keys array<long>"
_SKETCH_WITH_SHINGLES_SCHEMA = f"{_SKETCH_SCHEMA}, signature binary, shingles binary"
# The `camp` value for documents that can only be the larger of a matching pair, and so never match each other.
_LARGER = "larger"


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    block_docs: int = 1024,
    block_shingles: int = 2**20,
) -> DataFrame:
    """Assign each document to a connected component of near duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the minimum id in the component) and `kept` (true for that id).

    Texts that are null or have no words never match. Rows with a null id are dropped. The result has one row per
    distinct combination of id and shingle set. Other columns are ignored, and empty input gives empty output.
    The block sizes limit memory per task and do not affect the result.
    """
    folder = create_scratch_folder(docs.sparkSession, "near-duplicates")
    texts = select_id_and_text(docs).dropna(subset="doc_id")
    sketches = materialize(
        map_batches(texts, partial(_sketch_batches, minhash, False), _SKETCH_SCHEMA),
        str(folder / "sketches"),
    )
    first_ids = (
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"))
    )
    members = join_lookup(
        sketches.drop("keys").distinct(), first_ids, ["digest"], "left"
    )
    members = materialize(
        members.withColumn("first_id", coalesce("first_id", "doc_id")),
        str(folder / "members"),
    )

    unique_docs = members.filter(
        (col("doc_id") == col("first_id")) & (col("n_shingles") > 0)
    )
    band_keys = sketches.join(unique_docs, ["doc_id", "digest"], "semi").select(
        "doc_id", "n_shingles", "keys"
    )
    collisions = materialize(
        _find_bucket_collisions(band_keys), str(folder / "entries")
    )
    load = greatest(col("n_shingles"), lit(block_shingles // block_docs))
    families = collisions.groupBy("doc_id").agg(
        F.min("least_id").alias("family"), F.max(load).alias("load")
    )
    candidates = texts.join(families, "doc_id", "semi").distinct()
    sets = materialize(
        map_batches(
            candidates,
            partial(_sketch_batches, minhash, True),
            _SKETCH_WITH_SHINGLES_SCHEMA,
        ),
        str(folder / "sets"),
    )

    doc_blocks = materialize(
        _assign_blocks(families, "family", block_shingles), str(folder / "dealt")
    )
    components = connected_components(
        _links(_build_family_tiles(doc_blocks), sets, minhash)
    )
    bucket_docs = collisions.select("bucket", "doc_id").join(
        _with_component_label(doc_blocks, components), "doc_id"
    )
    unresolved = _filter_unresolved_buckets(
        bucket_docs.withColumn("only_larger", lit(False)), block_shingles
    )
    unresolved = materialize(unresolved, str(folder / "unsettled"))
    if not unresolved.filter("is_crowded").isEmpty():
        unresolved = _filter_unresolved_buckets(
            _prune_hot_buckets(unresolved, sets, minhash.percent, folder),
            block_shingles,
        )
        unresolved = materialize(unresolved, str(folder / "thinned"))
    if not unresolved.isEmpty():
        tiles = _build_unresolved_tiles(unresolved, block_shingles, folder)
        components = connected_components(
            components.union(_links(tiles, sets, minhash))
        )

    clustered = join_lookup(
        members, components.withColumnRenamed("node", "first_id"), ["first_id"], "left"
    )
    clustered = clustered.select(
        "doc_id", "n_shingles", coalesce("root", "first_id").alias("component_id")
    )
    return clustered.withColumn("kept", col("doc_id") == col("component_id"))


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row, with all its columns, for the minimum id in each component. Rows with a null id are dropped."""
    kept_ids = find_near_duplicates(docs, minhash).filter("kept").select("doc_id")
    return (
        docs.join(kept_ids, "doc_id", "semi")
        .dropDuplicates(["doc_id"])
        .select(docs["*"])
    )


def _sketch_batches(
    minhash: MinHash, with_sets: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            shingles, offsets = sets = minhash.shingle_sets(batch["text"][row_slice])
            keys, signatures = minhash.sketch(sets)
            row_offsets = np.arange(len(offsets))
            columns = {
                "doc_id": batch["doc_id"][row_slice],
                "n_shingles": np.diff(offsets),
                "digest": pa.array(set_digests(*sets), pa.binary()),
                "keys": to_list_array(keys.ravel(), row_offsets * minhash.bands),
            }
            if with_sets:
                columns["signature"] = to_binary_array(
                    signatures, row_offsets * signatures.shape[1]
                )
                columns["shingles"] = to_binary_array(shingles, offsets)
            yield pa.record_batch(columns)


def _find_bucket_collisions(band_keys: DataFrame) -> DataFrame:
    """Return one row per document in each multi-document `bucket`, with the bucket's minimum id as `least_id`."""
    entries = band_keys.select("doc_id", "n_shingles", explode("keys").alias("bucket"))
    id_ranges = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("least_id"), F.max("doc_id").alias("greatest_id")
    )
    return join_lookup(
        entries,
        id_ranges.filter(col("least_id") < col("greatest_id")).drop("greatest_id"),
        ["bucket"],
    )


def _block_key(group_col: str, deal: int = 0) -> Column:
    """Hash a document to the key of one of its group's `n_blocks` blocks, using `deal` as the salt."""
    return xxhash64(group_col, pmod(xxhash64("doc_id", lit(deal)), col("n_blocks")))


def _assign_blocks(docs: DataFrame, group_col: str, block_shingles: int) -> DataFrame:
    block_counts = docs.groupBy(group_col).agg(
        ceil(F.sum("load") / block_shingles).alias("n_blocks")
    )
    return join_lookup(docs, block_counts, [group_col]).withColumn(
        "block", _block_key(group_col)
    )


def _with_component_label(docs: DataFrame, components: DataFrame) -> DataFrame:
    with_roots = join_lookup(
        docs, components.withColumnRenamed("node", "doc_id"), ["doc_id"], "left"
    )
    return with_roots.withColumn("label", coalesce("root", "doc_id")).drop("root")


def _build_family_tiles(doc_blocks: DataFrame) -> DataFrame:
    second_block = when(col("n_blocks") > 1, xxhash64(_block_key("family", deal=1)))
    tile = explode(array_compact(array("block", second_block))).alias("tile")
    return doc_blocks.select(
        "doc_id", col("doc_id").alias("label"), lit(False).alias("first_side"), tile
    )


def _filter_unresolved_buckets(
    bucket_docs: DataFrame, block_shingles: int
) -> DataFrame:
    """Keep rows of buckets spanning multiple components and blocks, adding the bucket's `family` and `is_crowded`."""
    is_unresolved = (F.min("label") < F.max("label")) & (
        F.min("block") < F.max("block")
    )
    is_hot = (F.sum("load") > block_shingles).alias("is_crowded")
    buckets = (
        bucket_docs.groupBy("bucket")
        .agg(when(is_unresolved, F.min("family")).alias("family"), is_hot)
        .dropna()
    )
    return join_lookup(
        bucket_docs.select("bucket", "doc_id", "label", "load", "block", "only_larger"),
        buckets,
        ["bucket"],
    )


def _prune_hot_buckets(
    unresolved: DataFrame, sets: DataFrame, threshold_percent: int, folder: StoragePath
) -> DataFrame:
    """Drop documents from hot buckets if they cannot match any other component.

    Also sets `only_larger` for documents that can only be the larger of a matching pair.

    A match at Jaccard similarity t requires the intersection to cover a fraction t of each set, and 2t / (1 + t) of
    the smaller. The number of a document's shingles found in any other component is an upper bound on its size.
    """
    hot_docs = (
        unresolved.filter("is_crowded")
        .select("doc_id", "label")
        .distinct()
        .join(sets, "doc_id")
    )
    columns = ["doc_id", "label", "n_shingles"]
    schema = "doc_id long, label long, n_shingles long, shingles array<long>"
    unpacked = map_batches(
        hot_docs.select(*columns, "shingles"), _unpack_shingles, schema
    )
    doc_shingles = unpacked.select(*columns, explode("shingles").alias("shingle"))
    shingle_flags = doc_shingles.groupBy("shingle").agg(
        (F.min("label") < F.max("label")).alias("are_several")
    )
    shared_shingles = materialize(
        shingle_flags.filter("are_several").select("shingle"), str(folder / "shared")
    )

    overlap = count("*")
    set_size = F.min("n_shingles")
    bounds = (
        doc_shingles.join(shared_shingles, "shingle", "semi")
        .groupBy("doc_id")
        .agg(
            (100 * overlap >= threshold_percent * set_size).alias("may_link"),
            (
                (100 + threshold_percent) * overlap < 2 * threshold_percent * set_size
            ).alias("only_larger"),
        )
    )
    with_bounds = (
        unresolved.drop("only_larger")
        .join(bounds, "doc_id", "left")
        .fillna(False, ["may_link", "only_larger"])
    )
    return with_bounds.filter(col("may_link") | ~col("is_crowded"))


def _unpack_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = flatten_bytes(batch["shingles"])
        yield batch.drop_columns("shingles").append_column(
            "shingles", to_list_array(data.view(np.int64), offsets // 8)
        )


def _build_unresolved_tiles(
    unresolved: DataFrame, block_shingles: int, folder: StoragePath
) -> DataFrame:
    """Build tiles covering every document pair that shares a bucket and could merge two components."""
    doc_blocks = unresolved.select("bucket", "doc_id", "label").join(
        _reassign_blocks(unresolved, block_shingles), "doc_id"
    )
    doc_blocks = materialize(doc_blocks, str(folder / "blocked"))
    block_pairs = _build_block_pairs(
        doc_blocks.select("bucket", "block", "camp", "n_blocks").distinct()
    )
    block = col("block")
    other_block = col("other")
    tile = xxhash64(least(block, other_block), greatest(block, other_block)).alias(
        "tile"
    )
    tile_members = doc_blocks.join(block_pairs, ["bucket", "block"])
    return tile_members.select(
        "doc_id", "label", (block < other_block).alias("first_side"), tile
    ).distinct()


def _reassign_blocks(unresolved: DataFrame, block_shingles: int) -> DataFrame:
    """Partition documents into blocks by `family` and `camp`.

    Documents with the same non-null `camp` need not be compared. It is the component label if the component fills
    more than half a block, otherwise `_LARGER` if the document can only be the larger of a pair, otherwise null.
    """
    members = unresolved.groupBy("doc_id", "label", "load", "only_larger").agg(
        F.min("family").alias("family")
    )
    components = members.groupBy("label").agg(
        (F.sum("load") > block_shingles / 2).alias("is_large")
    )
    exclusion_key = when(col("is_large"), col("label").cast("string")).when(
        col("only_larger"), _LARGER
    )
    keyed_docs = join_lookup(members, components, ["label"]).withColumn(
        "camp", exclusion_key
    )
    doc_blocks = _assign_blocks(
        keyed_docs.withColumn("cohort", struct("camp", "family")),
        "cohort",
        block_shingles,
    )
    return doc_blocks.select("doc_id", "block", "camp", "n_blocks")


def _build_block_pairs(bucket_blocks: DataFrame) -> DataFrame:
    """Return the (`block`, `other`) pairs to compare in each `bucket`. A block may be paired with itself."""
    exclusion_key = col("camp")
    largest_groups = bucket_blocks.groupBy("bucket").agg(
        F.max(when(exclusion_key.isNotNull(), struct("n_blocks", exclusion_key))).alias(
            "main"
        )
    )
    remaining_blocks = (
        join_lookup(bucket_blocks, largest_groups, ["bucket"])
        .filter(exclusion_key.isNull() | (exclusion_key != col("main.camp")))
        .select(
            "bucket", col("block").alias("other"), exclusion_key.alias("other_camp")
        )
    )
    pairs = bucket_blocks.join(remaining_blocks, "bucket").filter(
        coalesce(exclusion_key != col("other_camp"), lit(True))
    )
    reversed_pair = struct(col("other").alias("block"), col("block").alias("other"))
    return pairs.select(
        "bucket", inline(array(struct("block", "other"), reversed_pair))
    ).distinct()


def _links(tiles: DataFrame, sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Return a (`node`, `root`) edge for each label that is connected to a smaller label within a tile."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        batch = (
            tile.sort_by([("first_side", "descending"), ("label", "ascending")])
            .combine_chunks()
            .to_batches()[0]
        )
        shingles, offsets = flatten_bytes(batch["shingles"])
        keys = flatten_lists(batch["keys"])[0].reshape(len(batch), -1)
        signatures = (
            flatten_bytes(batch["signature"])[0].view(np.uint64).reshape(len(batch), -1)
        )
        labels = batch["label"].to_numpy()
        first_side_count = batch["first_side"].true_count
        roots = minhash.connect(
            (shingles.view(np.uint64), offsets // 8),
            keys,
            signatures,
            labels,
            first_side_count,
        )
        return pa.table({"node": labels[roots < labels], "root": roots[roots < labels]})

    tile_sketches = tiles.join(sets, "doc_id").select(
        "tile", "label", "first_side", "keys", "signature", "shingles"
    )
    return tile_sketches.groupBy("tile").applyInArrow(
        find_tile_edges, "node long, root long"
    )
