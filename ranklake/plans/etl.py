"""The tier classification and team aggregation batch jobs, and their orchestration.

Both jobs do a full refresh from the raw table, so a rerun overwrites their output.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ranklake.functions.tiers import STANDARD_TIERS, Tiers
from ranklake.operators.teams import aggregate_teams
from ranklake.operators.tiers import cast_points, classify_points
from ranklake.plans.discovery import discover_raw_table, register_processed_tables
from ranklake.schema import DATE, PLAYER_KEYS, POINTS_KEY, TEAM_KEY, TIER_KEY
from ranklake.sources.catalog import read_catalog_table
from ranklake.sources.datasets import (
    cluster_by_key,
    concurrent_partition_writers,
    encode_partition_key,
    write_partitioned_parquet,
    write_small_partitions,
)
from ranklake.sources.lake import RAW_TABLE, TEAM_TABLE, TIER_TABLE, Lake
from ranklake.sources.tables import batched_listing

TIER_JOB = "points_category_classification"
TEAM_JOB = "team_aggregation"

SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
SKIPPED = "SKIPPED"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobRun:
    """The final status and output dataset of a single job run."""

    job_name: str
    dataset: str
    status: str
    error: str | None = None


def build_tier_rows(raw: DataFrame, tiers: Tiers = STANDARD_TIERS) -> DataFrame:
    """Build the tier table rows: all raw columns, with points cast to double and the tier added."""
    return classify_points(cast_points(raw, POINTS_KEY), tiers, output=TIER_KEY)


def run_points_category_job(
    spark: SparkSession,
    job_name: str,
    database: str,
    table_name: str,
    output_path: str,
    tiers: Tiers = STANDARD_TIERS,
    date_folders: bool = False,
) -> None:
    """Classify every raw row and write the result partitioned by tier.

    With `date_folders`, the output is also partitioned by date, so that individual dates can be backfilled.
    """
    partition_keys, partition_count = (
        ([TIER_KEY, DATE], None) if date_folders else ([TIER_KEY], len(tiers.labels))
    )
    with _job_description(spark, job_name), concurrent_partition_writers(
        spark, partition_count
    ):
        tier_rows = build_tier_rows(
            read_catalog_table(spark, database, table_name), tiers
        )
        write_partitioned_parquet(
            cluster_by_key(tier_rows, *partition_keys, folders=partition_count),
            output_path,
            partition_keys,
        )


def run_team_aggregation_job(
    spark: SparkSession,
    job_name: str,
    database: str,
    table_name: str,
    output_path: str,
    team_folders: bool = True,
) -> None:
    """Write each team's total, mean and row count, partitioned by team.

    This produces one file per row. With many teams, disable `team_folders` to avoid lots of small files.
    """
    with _job_description(spark, job_name):
        raw = read_catalog_table(spark, database, table_name)
        teams = encode_partition_key(
            aggregate_teams(cast_points(raw), team=TEAM_KEY), TEAM_KEY
        )
        if team_folders:
            write_small_partitions(teams, output_path, TEAM_KEY)
        else:
            write_partitioned_parquet(teams, output_path, [])


def read_team_table(spark: SparkSession, database: str) -> DataFrame:
    """Read the team table from the catalog and warm the file listing cache for its many partitions."""
    teams = read_catalog_table(spark, database, TEAM_TABLE)
    with batched_listing(spark):
        # The first action lists every team partition, and later actions reuse that listing.
        teams.isEmpty()
    return teams


def run_jobs(
    spark: SparkSession,
    lake: Lake,
    table_name: str,
    date_folders: bool = False,
    team_folders: bool = True,
    discover: bool = False,
) -> list[JobRun]:
    """Run the tier job and, if it succeeds, the team job; then register any existing output.

    With `discover`, the tier job first registers the lake's raw zone as `table_name`. Job failures are
    reported in the result rather than raised.
    """

    def run_tier_job(output_path: str) -> None:
        if discover:
            discover_raw_table(spark, lake, table_name, text_fields=PLAYER_KEYS)
        run_points_category_job(
            spark,
            TIER_JOB,
            lake.database,
            table_name,
            output_path,
            date_folders=date_folders,
        )

    def run_team_job(output_path: str) -> None:
        run_team_aggregation_job(
            spark, TEAM_JOB, lake.database, table_name, output_path, team_folders
        )

    runs: list[JobRun] = []
    for job_name, dataset, job in [
        (TIER_JOB, TIER_TABLE, run_tier_job),
        (TEAM_JOB, TEAM_TABLE, run_team_job),
    ]:
        if any(run.status != SUCCEEDED for run in runs):
            runs.append(JobRun(job_name, dataset, SKIPPED))
            continue
        try:
            job(lake.dataset(dataset))
        except Exception as error:
            _log.error("%s failed: %s", job_name, error)
            runs.append(JobRun(job_name, dataset, FAILED, str(error)))
        else:
            runs.append(JobRun(job_name, dataset, SUCCEEDED))
    register_processed_tables(spark, lake)
    _log.info("; ".join(f"{run.job_name}: {run.status}" for run in runs))
    return runs


def run_batch_etl(
    spark: SparkSession,
    lake: Lake,
    date_folders: bool = False,
    team_folders: bool = True,
) -> list[JobRun]:
    """Run the full batch pipeline: discover the raw zone's schema, run both jobs and register their output."""
    return run_jobs(spark, lake, RAW_TABLE, date_folders, team_folders, discover=True)


def require_success(runs: list[JobRun]) -> None:
    """Raise `RuntimeError` if any job failed. Intended for callers that depend on the jobs' output."""
    for run in runs:
        if run.status == FAILED:
            raise RuntimeError(f"{run.job_name} failed: {run.error}")


@contextmanager
def _job_description(spark: SparkSession, job_name: str) -> Iterator[None]:
    """Set the Spark job description within the block, so that its jobs can be found in logs."""
    context = spark.sparkContext
    previous_description = context.getLocalProperty("spark.job.description")
    context.setJobDescription(job_name)
    try:
        yield
    finally:
        context.setJobDescription(previous_description)
