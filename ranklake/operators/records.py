"""Transform stream envelopes into clean JSON lines, with one result per record.

Every step is stateless, runs in the JVM and supports both batch and streaming DataFrames. Invalid records
do not raise: they get an `error_type`, which keeps the first error encountered.

A `RecordTransform` takes envelopes and adds `fields`, `kinds` (see `ranklake.functions.json_text`),
`error_type`, `puntos` and `processing_date`. It may also set `partition_keys`, a map of strings.
`standard_transform` is the default; custom transforms usually build on it.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    create_map,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
    map_from_arrays,
    when,
)

from ranklake.functions.dates import day_of
from ranklake.functions.encoding import from_base64, to_base64, decode_utf8
from ranklake.functions.json_text import (
    field_kinds,
    is_json,
    object_fields,
    to_json_object,
)
from ranklake.functions.points import parse_points
from ranklake.operators.columns import with_column_evaluated_once
from ranklake.schema import (
    DATE,
    FAILED,
    ID_KEY,
    PLAYER_NAME,
    NAME_KEY,
    OK,
    PLAYER_ID,
    POINTS,
    POINTS_KEY,
    TEAM,
    TEAM_KEY,
)

RecordTransform = Callable[[DataFrame], DataFrame]


def is_ok() -> Column:
    """Return whether the record has passed every step so far."""
    return col("error_type").isNull()


def reject_records(records: DataFrame, condition: Column, error_type: str) -> DataFrame:
    """Set `error_type` on records that match `condition`, preserving any existing error."""
    return records.withColumn(
        "error_type", coalesce("error_type", when(condition, error_type))
    )


def decode_records(envelopes: DataFrame, mend: bool = False) -> DataFrame:
    """Decode `data_b64` as a base64-encoded UTF-8 JSON object, adding `fields`, `kinds` and `error_type`.

    If `mend` is set, add missing base64 padding and fall back to Latin-1 for invalid UTF-8.
    """
    decoded = envelopes.withColumn(
        "_bytes", from_base64(col("data_b64"), supply_padding=mend)
    )
    decoded = decoded.withColumn(
        "_text", decode_utf8(col("_bytes"), latin1_fallback=mend)
    )
    error_type = (
        when(col("fields").isNotNull(), None)
        .when(col("data_b64").isNull(), "missing_data")
        .when(col("_bytes").isNull(), "bad_base64")
        .when(col("_text").isNull(), "bad_utf8")
        .when(is_json("_text"), "not_object")
        .otherwise("bad_json")
    )
    kinds = when(col("fields").isNotNull(), field_kinds("_text"))
    return (
        with_column_evaluated_once(decoded, "fields", object_fields("_text"))
        .withColumns({"kinds": kinds, "error_type": error_type})
        .drop("_bytes", "_text")
    )


def set_field(records: DataFrame, key: str, value: Column) -> DataFrame:
    """Set a top-level field to a string."""
    without_field = drop_fields(
        records.withColumn("_entry", create_map(lit(key), value)), key
    )
    return without_field.withColumn("fields", map_concat("fields", "_entry")).drop(
        "_entry"
    )


def drop_fields(records: DataFrame, *keys: str) -> DataFrame:
    """Remove top-level fields."""
    filtered_maps = {
        name: map_filter(name, lambda key, _: ~key.isin(*keys))
        for name in ("fields", "kinds")
    }
    return records.withColumns(filtered_maps)


def normalize_points(records: DataFrame) -> DataFrame:
    """Parse the points field into the numeric `puntos` column.

    Records without the field pass. Records with a null or unparseable value fail as `bad_points`.
    """
    parsed = with_column_evaluated_once(
        records, POINTS, parse_points(col("fields")[POINTS_KEY])
    )
    return reject_records(
        parsed,
        col(POINTS).isNull() & map_contains_key("fields", POINTS_KEY),
        "bad_points",
    )


def stamp_processing_date(records: DataFrame, clock: Column | None = None) -> DataFrame:
    """Set `processing_date` to the date of the `clock` timestamp.

    `clock` defaults to `arrival_ts`, so reruns assign each record the same date. Pass
    `current_timestamp()` to use the batch run date.
    """
    processing_date = (col("arrival_ts") if clock is None else clock).cast("date")
    return reject_records(
        records.withColumn(DATE, day_of(processing_date)),
        processing_date.isNull(),
        "missing_date",
    )


def standard_transform(
    envelopes: DataFrame, clock: Column | None = None, mend: bool = False
) -> DataFrame:
    """Decode each record, normalise its points and set its processing date."""
    return stamp_processing_date(
        normalize_points(decode_records(envelopes, mend)), clock
    )


def anonymizing_transform(
    envelopes: DataFrame, clock: Column | None = None, mend: bool = False
) -> DataFrame:
    """Apply the standard transform, then require an id and drop the name so players are identified by id only."""
    is_missing_id = coalesce(col("fields")[ID_KEY], lit("")) == ""
    return drop_fields(
        reject_records(
            standard_transform(envelopes, clock, mend),
            is_missing_id,
            "missing_player_id",
        ),
        NAME_KEY,
    )


def route_records(records: DataFrame) -> DataFrame:
    """Reject records without a `recordid` and label every record with its `result`."""
    validated = reject_records(records, col("recordid").isNull(), "missing_record_id")
    return validated.withColumns(
        {
            "result": when(is_ok(), OK).otherwise(FAILED),
            "recordid": coalesce("recordid", lit("unknown")),
            "data_b64": coalesce("data_b64", lit("")),
        }
    )


def encode_records(records: DataFrame) -> DataFrame:
    """Serialise each Ok record to `json_line` and store the base64-encoded line in `data_b64`.

    `puntos` and `processing_date` overwrite the points and date in the payload.
    """
    json_line = to_json_object(
        col("fields"), col("kinds"), **{POINTS_KEY: col(POINTS), DATE: col(DATE)}
    )
    serialized = records.withColumn("json_line", when(is_ok(), json_line))
    return serialized.withColumn(
        "data_b64", coalesce(to_base64(concat("json_line", lit("\n"))), "data_b64")
    )


def extract_partition_keys(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Extract top-level fields into the `partition_keys` map, which is null for failed records.

    Existing map entries are preserved and take precedence over the fields. A record is `routable` if
    every key has a non-null, non-empty value.
    """
    # On transformed records, the date and points columns take precedence over the payload values.
    overrides = {
        key: col(key).cast("string")
        for key in (DATE, POINTS_KEY)
        if key.lower() in records.columns
    }
    partition_keys = map_from_arrays(
        lit(list(keys)),
        array(*(overrides.get(key, col("fields")[key]) for key in keys)),
    )
    if "partition_keys" in records.columns:
        existing_keys = coalesce(
            col("partition_keys").cast("map<string,string>"), create_map()
        )
        partition_keys = map_concat(
            map_filter(
                partition_keys, lambda key, _: ~map_contains_key(existing_keys, key)
            ),
            existing_keys,
        )
    values = array(*(coalesce(col("partition_keys")[key], lit("")) for key in keys))
    keyed = records.withColumn("partition_keys", when(is_ok(), partition_keys))
    return keyed.withColumn("routable", ~array_contains(values, ""))


def transform_records(
    envelopes: DataFrame,
    transform: RecordTransform = standard_transform,
    keys: Sequence[str] = (DATE,),
) -> DataFrame:
    """Apply `transform`, extract `keys` as partition keys, then route and encode the records.

    Records missing a value for any key fail as `missing_partition_key`. Failed payloads are left unchanged.
    """
    keyed = extract_partition_keys(route_records(transform(envelopes)), keys)
    routed = route_records(
        reject_records(keyed, ~col("routable"), "missing_partition_key")
    ).drop("routable")
    return encode_records(
        routed.withColumn("partition_keys", when(is_ok(), col("partition_keys")))
    )


def validate_records(envelopes: DataFrame) -> DataFrame:
    """Apply the standard transform for jobs that need validation results and fields but no JSON lines."""
    return route_records(standard_transform(envelopes))


def player_columns() -> list[Column]:
    """Return the four player columns of a transformed record, all null for failed records."""
    fields = col("fields")
    values = {
        PLAYER_ID: fields[ID_KEY],
        PLAYER_NAME: fields[NAME_KEY],
        POINTS: col(POINTS),
        TEAM: fields[TEAM_KEY],
    }
    return [when(is_ok(), value).alias(name) for name, value in values.items()]


def extract_player_records(envelopes: DataFrame) -> DataFrame:
    """Return the Ok records as flat player rows, with `sequence_no`, `arrival_ts` and `processing_date`."""
    return (
        validate_records(envelopes)
        .filter(is_ok())
        .select("sequence_no", "arrival_ts", *player_columns(), DATE)
    )
