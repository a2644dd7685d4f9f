"""Player data erasure for the raw zone and the processed tables.

Only files that contain a requested player are rewritten. Each is replaced by its cleaned copy in a single rename,
so an interruption leaves every file either unchanged or fully cleaned, and delivery can run concurrently.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import broadcast, col, count, lit, sha2

from ranklake.functions.json_text import object_fields
from ranklake.operators.columns import with_column_evaluated_once
from ranklake.plans.discovery import register_processed_tables
from ranklake.plans.etl import TEAM_JOB, run_team_aggregation_job
from ranklake.schema import ID_KEY, PLAYER_ID
from ranklake.sources.catalog import register_dataset
from ranklake.sources.datasets import (
    BATCH_OWNER,
    get_dataset_owner,
    partition_keys,
    read_data_files,
    list_retired_versions,
)
from ranklake.sources.filesystem import StoragePath, has_data, run_in_parallel
from ranklake.sources.lake import RAW_TABLE, TEAM_TABLE, TIER_TABLE, Lake
from ranklake.sources.scratch import checkpoint
from ranklake.sources.tables import parallel_writes
from ranklake.sources.zones import preserve_leading_bom, read_raw_lines

RETIRED_TIER_TABLE = f"{TIER_TABLE}.retired"

_FILE = "_erasure_file"
_COPY = "erasure_copy"
_PLAYER = "_erasure_player"
# Maximum number of file paths in an IN filter. More would bloat the query plan, so only the join selects them.
_NAMED_FILES = 5_000


def erase_players(ids: DataFrame, lake: Lake) -> DataFrame:
    """Delete records whose player ID is in `ids`, a single-column DataFrame of any size. Null IDs are ignored.

    Records are deleted from the raw zone, the tier table and its retired versions, and the team table is
    recomputed. All other lines, including malformed ones, are preserved byte for byte. The operation is
    idempotent and safe to retry after a failure. The landing and error zones and the live tables are not covered.

    Returns one row per non-empty `file`, with its `table_name`, its original number of `records`, and
    the number `erased`.
    """
    spark = ids.sparkSession
    tier_path = lake.dataset(TIER_TABLE)
    team_path = lake.dataset(TEAM_TABLE)
    ids_to_erase = checkpoint(
        ids.toDF(_PLAYER).select(col(_PLAYER).cast("string")).dropna().distinct()
    )

    def write_text(rows: DataFrame, path: str, partition_cols: list[str]) -> None:
        (
            preserve_leading_bom(rows, *partition_cols) if partition_cols else rows
        ).write.partitionBy(*partition_cols).text(path)

    def write_parquet(rows: DataFrame, path: str, partition_cols: list[str]) -> None:
        rows.write.parquet(path, partitionBy=partition_cols, compression="snappy")

    lines = read_raw_lines(spark, lake.raw).select(
        "json_line", col("object_id").alias(_FILE)
    )
    reports = [
        _erase_from_files(
            RAW_TABLE,
            lines,
            object_fields("json_line")[ID_KEY],
            ids_to_erase,
            lake,
            write_text,
        )
    ]
    for path in [tier_path, *list_retired_versions(spark, tier_path)]:
        if has_data(spark, path):
            rows = read_data_files(spark, path).withColumn(
                _FILE, col("_metadata.file_path")
            )
            table = TIER_TABLE if path == tier_path else RETIRED_TIER_TABLE
            reports.append(
                _erase_from_files(
                    table,
                    rows,
                    col(PLAYER_ID).cast("string"),
                    ids_to_erase,
                    lake,
                    write_parquet,
                )
            )

    if (
        has_data(spark, tier_path)
        and get_dataset_owner(spark, team_path) == BATCH_OWNER
    ):
        register_dataset(spark, lake, TIER_TABLE, tier_path)
        is_partitioned = bool(partition_keys(spark, team_path))
        run_team_aggregation_job(
            spark, TEAM_JOB, lake.database, TIER_TABLE, team_path, is_partitioned
        )
    register_processed_tables(spark, lake)
    return reduce(DataFrame.union, reports)


def _count_by_file(
    rows: DataFrame, player: Column, ids_to_erase: DataFrame
) -> DataFrame:
    """Count each file's total `records` and the number to be `erased`."""
    rows_with_id = with_column_evaluated_once(rows, _PLAYER, player).select(
        _FILE, _PLAYER
    )
    flagged_rows = rows_with_id.join(
        ids_to_erase.withColumn("is_listed", lit(True)), _PLAYER, "left"
    )
    return flagged_rows.groupBy(_FILE).agg(
        count("*").alias("records"), count("is_listed").alias("erased")
    )


def _erase_from_files(
    table: str,
    rows: DataFrame,
    player: Column,
    ids_to_erase: DataFrame,
    lake: Lake,
    write: Callable[[DataFrame, str, list[str]], None],
) -> DataFrame:
    spark = rows.sparkSession
    counts = checkpoint(_count_by_file(rows, player, ids_to_erase))
    report = counts.select(
        lit(table).alias("table_name"), col(_FILE).alias("file"), "records", "erased"
    )
    is_emptied = (counts.erased == counts.records).alias("is_emptied")
    affected_files = counts.filter(counts.erased > 0).select(
        _FILE, sha2(_FILE, 256).alias(_COPY), is_emptied
    )
    file_paths = [file[_FILE] for file in affected_files.take(_NAMED_FILES + 1)]
    if not file_paths:
        return report

    staging_keys = affected_files.select(_FILE, _COPY)
    if len(file_paths) <= _NAMED_FILES:
        # Spark uses this filter to prune the file listing, so unaffected files are not opened.
        rows = rows.filter(col(_FILE).isin(file_paths))
        staging_keys = broadcast(staging_keys)
    rows_with_id = with_column_evaluated_once(
        rows.join(staging_keys, _FILE), _PLAYER, player
    )
    remaining_rows = rows_with_id.join(ids_to_erase, _PLAYER, "anti").drop(
        _FILE, _PLAYER
    )
    staging = StoragePath.of(spark, lake.progress("erasure")).new_folder("cleaned")
    with parallel_writes(spark):
        write(remaining_rows.repartition(_COPY), str(staging / "files"), [_COPY])
    write(remaining_rows.drop(_COPY).limit(0), str(staging / "empty"), [])
    empty_file_bytes = (
        staging / "empty" / next((staging / "empty").files())
    ).read_bytes()

    def replace_file(file: Row) -> None:
        partition_path = staging / f"files/{_COPY}={file[_COPY]}"
        if file.is_emptied:
            (partition_path / "emptied").create_bytes(empty_file_bytes)
        [cleaned_file] = partition_path.files()
        (partition_path / cleaned_file).replace(staging.at_uri(file[_FILE]))

    run_in_parallel(replace_file, affected_files.toLocalIterator())
    staging.remove()
    return report
