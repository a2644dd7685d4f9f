"""Convert ranking files and typed tables to keyed stream records.

A load sends a file's elements in order and stops at the first invalid one: an element that is not an
object, or is missing the id key or the name key. That element is still sent if it has the id key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    lit,
    localtimestamp,
    map_contains_key,
    monotonically_increasing_id,
    nullif,
    nullifzero,
    posexplode,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from ranklake.functions.encoding import digest, to_base64
from ranklake.functions.json_text import (
    array_elements,
    field_kinds,
    is_json,
    object_fields,
    object_keys_sql,
)
from ranklake.functions.python_text import json_to_python_repr
from ranklake.functions.text import sql_name
from ranklake.operators.columns import with_column_evaluated_once
from ranklake.operators.joins import join_lookup
from ranklake.schema import ID_KEY, NAME_KEY, NULL_KEY, PLAYER_KEYS

_COMPOSITE_KINDS = ("boolean", "array", "object")


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file into `players` (its elements as JSON strings) and add its load status and counts.

    `status` is bad_json, not_array, stopped or complete. `elements`, `faulty_elements` and
    `first_faulty_no` apply to files that parse as an array. A load sends the first `records_sent` elements.
    """
    parsed = with_column_evaluated_once(files, "players", array_elements("file_text"))
    key_lists = expr(f"transform(players, player -> {object_keys_sql('player')})")
    required_keys = (ID_KEY, NAME_KEY)
    key_flags = transform(
        key_lists,
        lambda keys: struct(*(_has(keys, key).alias(key) for key in required_keys)),
    )
    parsed = with_column_evaluated_once(parsed, "_has", key_flags)
    valid_flags = transform("_has", lambda has_key: has_key[ID_KEY] & has_key[NAME_KEY])
    is_array = col("players").isNotNull()
    with_counts = parsed.withColumn("_sound", valid_flags).withColumns(
        {
            "elements": array_size("players").cast("bigint"),
            "faulty_elements": array_size(array_remove("_sound", True)).cast("bigint"),
            "first_faulty_no": nullifzero(array_position("_sound", False)) - 1,
        }
    )
    first_invalid_index = col("first_faulty_no")
    status = (
        when(first_invalid_index.isNotNull(), "stopped")
        .when(is_array, "complete")
        .when(is_json("file_text"), "not_array")
        .otherwise("bad_json")
    )
    partial_load_count = first_invalid_index + get(
        "_has", first_invalid_index.cast("int")
    )[ID_KEY].cast("int")
    records_sent = coalesce(partial_load_count, "elements", lit(0))
    return with_counts.withColumns(
        {"status": status, "records_sent": records_sent}
    ).drop("_has", "_sound")


def read_json_array(parsed_files: DataFrame) -> DataFrame:
    """Explode parsed files into one row per element, with its JSON in `payload`. `sent` flags those a load sends."""
    elements = parsed_files.select(
        "file_id",
        "received_ts",
        "records_sent",
        posexplode("players").alias("element_no", "payload"),
    )
    return elements.select(
        "file_id",
        col("element_no").cast("bigint"),
        "received_ts",
        "payload",
        (col("element_no") < col("records_sent")).alias("sent"),
    )


def elements_to_records(
    elements: DataFrame,
    load_id: str,
    *passthrough_cols: Column,
    python_keys: bool = False,
) -> DataFrame:
    """Convert file elements to stream records, using the file's `received_ts` as the arrival time.

    The partition key is null if the id key is missing. A non-string id is keyed by its JSON text, or by
    its Python representation if `python_keys` is set.
    """
    player_id = col("_fields")[ID_KEY]
    if python_keys:
        looks_composite = player_id.rlike(r"^(?:[\[{]|true$|false$)")
        is_composite = looks_composite & field_kinds("payload")[ID_KEY].isin(
            *_COMPOSITE_KINDS
        )
        player_id = when(
            is_composite, json_to_python_repr(f"_fields['{ID_KEY}']")
        ).otherwise(player_id)
    envelope_cols = _envelope_columns(
        source=concat_ws("-", lit(load_id), "file_id"),
        position=col("element_no"),
        key=coalesce(player_id, when(map_contains_key("_fields", ID_KEY), NULL_KEY)),
        payload=col("payload"),
        arrival=col("received_ts"),
    )
    parsed = with_column_evaluated_once(elements, "_fields", object_fields("payload"))
    return parsed.select(
        "file_id", col("element_no").cast("bigint"), *envelope_cols, *passthrough_cols
    )


def rows_to_keyed_records(df: DataFrame, load_id: str, key: str = ID_KEY) -> DataFrame:
    """Convert each row to a stream record keyed by `key`, with all columns serialised as a JSON object.

    Player columns are renamed to the casing the transform expects. Nulls are written explicitly, because
    null points must fail the transform, whereas a missing points field passes.
    """
    canonical_names = {name.lower(): name for name in PLAYER_KEYS}
    fields = [
        col(sql_name(name)).alias(canonical_names.get(name.lower(), name))
        for name in df.columns
    ]
    envelope_cols = _envelope_columns(
        source=lit(load_id),
        position=col("_position"),
        key=coalesce(col(key).cast("string"), lit(NULL_KEY)),
        payload=to_json(struct(*fields), {"ignoreNullFields": "false"}),
        arrival=localtimestamp(),
    )
    return df.withColumn("_position", monotonically_increasing_id()).select(
        *envelope_cols
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's status and invalid elements. For duplicates, `copy_of` is the first identical file."""
    content_hash = digest(col("file_text")).alias("content")
    originals = files.groupBy(content_hash).agg(F.min("file_id").alias("copy_of"))
    parse_results = parse_files(files).select(
        "file_id",
        "status",
        "elements",
        "faulty_elements",
        "first_faulty_no",
        content_hash,
    )
    audited = join_lookup(parse_results, originals, ["content"])
    return audited.withColumn("copy_of", nullif("copy_of", "file_id")).drop("content")


def _has(keys: Column, key: str) -> Column:
    return coalesce(array_contains(keys, key), lit(False))


def _envelope_columns(
    source: Column, position: Column, key: Column, payload: Column, arrival: Column
) -> list[Column]:
    # Sequence numbers increase from a 62-bit hash of the source, so sources need no coordination to avoid collisions.
    return [
        (shiftrightunsigned(xxhash64(source), 2) + position).alias("sequence_no"),
        concat_ws("-", source, position).alias("recordid"),
        key.alias("partition_key"),
        arrival.cast("timestamp_ntz").alias("arrival_ts"),
        to_base64(payload).alias("data_b64"),
    ]
