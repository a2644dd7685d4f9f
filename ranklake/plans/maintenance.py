"""Lake maintenance jobs: deduplication, backfill and compaction."""

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from ranklake.functions.tiers import STANDARD_TIERS, Tiers
from ranklake.operators.quality import deduplicate_player_rows, count_duplicates_by_date
from ranklake.plans.etl import build_tier_rows
from ranklake.schema import DATE, TIER_KEY
from ranklake.sources.datasets import (
    cluster_by_key,
    dataset_layout,
    read_dataset,
    write_partitioned_parquet,
)
from ranklake.sources.filesystem import StoragePath
from ranklake.sources.tables import create_small_dataframe
from ranklake.sources.zones import has_byte_order_mark, read_raw_lines

TARGET_OBJECT_BYTES = 64 * 2**20
_COMPACTION_REPORT_SCHEMA = f"{DATE} string, objects_before bigint, line_count bigint, byte_count bigint, objects_after bigint"


def dedup_raw_table(raw_df: DataFrame, output_path: str) -> DataFrame:
    """Write the deduplicated raw table, partitioned by date, and return duplicate counts per date."""
    write_partitioned_parquet(
        cluster_by_key(deduplicate_player_rows(raw_df), DATE), output_path, [DATE]
    )
    return count_duplicates_by_date(
        raw_df, read_dataset(raw_df.sparkSession, output_path)
    )


def backfill_tier_table(
    raw_df: DataFrame,
    path: str,
    start_date: str,
    end_date: str,
    tiers: Tiers = STANDARD_TIERS,
) -> None:
    """Rebuild an inclusive date range of a date-partitioned tier table from deduplicated raw rows.

    Only partitions within the range are read and overwritten.
    """
    spark = raw_df.sparkSession
    partition_keys = [TIER_KEY, DATE]
    if dataset_layout(spark, path)[1] not in (partition_keys, []):
        raise ValueError(
            f"{path} has no date folders; run the tier job with date folders first"
        )
    table_path = StoragePath.of(spark, path)
    partitions_in_range = [
        table_path / tier_dir / date_dir
        for tier_dir in table_path.folders()
        for date_dir in (table_path / tier_dir).folders()
        if start_date <= date_dir.partition("=")[2] <= end_date
    ]
    old_files = [
        (partition_dir, next(partition_dir.files(), None))
        for partition_dir in partitions_in_range
    ]

    rebuilt_df = build_tier_rows(
        deduplicate_player_rows(raw_df.filter(col(DATE).between(start_date, end_date))),
        tiers,
    )
    write_partitioned_parquet(
        cluster_by_key(rebuilt_df, *partition_keys),
        path,
        partition_keys,
        only_given_keys=True,
    )

    # Dynamic partition overwrite skips partitions with no new rows. Truncate any that still have their old file.
    for partition_dir, file in old_files:
        if file and (partition_dir / file).exists():
            rebuilt_df.drop(*partition_keys).limit(0).write.parquet(
                str(partition_dir), mode="overwrite"
            )


def compact_raw_zone(
    lines_df: DataFrame, output_path: str, object_bytes: int = TARGET_OBJECT_BYTES
) -> DataFrame:
    """Compact raw lines into files of about `object_bytes` in a new zone, and return statistics per date.

    `lines_df` is the output of `read_raw_lines`. The copy is read back, and a line or byte count mismatch on
    any date raises an error. The source is never modified; point readers at the copy once this returns.
    """
    spark = lines_df.sparkSession
    line_bytes = F.sum(octet_length("json_line") + 1)
    source_stats = _collect_partition_stats(lines_df, line_bytes)
    task_ranges, num_tasks = [], 0
    for day, stats in source_stats.items():
        num_files = math.ceil(stats.bytes / object_bytes)
        task_ranges.append((day, num_tasks, num_files))
        num_tasks += num_files

    # Hash on row position rather than content to avoid skew: most lines in a partition may be identical.
    salted_df = lines_df.withColumn(
        "position", xxhash64(monotonically_increasing_id())
    ).join(
        broadcast(
            create_small_dataframe(
                spark, task_ranges, f"{DATE} string, first_task int, tasks int"
            )
        ),
        DATE,
    )
    task_id = (col("first_task") + pmod("position", "tasks")).cast("int")
    # Readers strip a byte-order mark at the start of a file, so sort lines that begin with one last.
    repartitioned_df = salted_df.repartitionById(
        max(num_tasks, 1), task_id
    ).sortWithinPartitions(DATE, has_byte_order_mark())
    repartitioned_df.select(DATE, "json_line").write.partitionBy(DATE).text(output_path)

    compacted_stats = _collect_partition_stats(
        read_raw_lines(spark, output_path), F.max("object_bytes")
    )
    report = []
    for day, source in sorted(source_stats.items()):
        compacted = compacted_stats.get(day)
        if compacted is None or (compacted.lines, compacted.bytes) != (
            source.lines,
            source.bytes,
        ):
            raise RuntimeError(
                f"the compacted copy of {day} differs from its source: {compacted} against {source}"
            )
        report.append(
            (day, source.objects, compacted.lines, compacted.bytes, compacted.objects)
        )
    return create_small_dataframe(spark, report, _COMPACTION_REPORT_SCHEMA)


def _collect_partition_stats(
    lines_df: DataFrame, file_size_agg: Column
) -> dict[str, Row]:
    """Collect the `objects`, `lines` and `bytes` counts per date. One row per date is safe to collect to the driver."""
    file_stats_df = lines_df.groupBy(DATE, "object_id").agg(
        count("*").alias("lines"), file_size_agg.alias("bytes")
    )
    partition_stats_df = file_stats_df.groupBy(DATE).agg(
        count("*").alias("objects"),
        F.sum("lines").alias("lines"),
        F.sum("bytes").alias("bytes"),
    )
    return {row[DATE]: row for row in partition_stats_df.collect()}
