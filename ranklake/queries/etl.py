"""Batch ETL queries: schema discovery, the tier and team jobs, the catalog and the final rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count

from ranklake.operators import teams, tiers
from ranklake.plans import analysis, discovery, etl
from ranklake.plans.end_to_end import load_and_rank
from ranklake.queries import inputs
from ranklake.schema import (
    DATE,
    PLAYER_ID,
    PLAYER_COLUMNS,
    PLAYER_KEYS,
    POINTS,
    TEAM,
    TEAM_KEY,
    TEAM_MEAN,
    TEAM_ROW_COUNT,
    TEAM_TOTAL,
    TIER,
)
from ranklake.sources import catalog, datasets
from ranklake.sources.lake import RAW_TABLE, TEAM_TABLE, TIER_TABLE, Lake
from ranklake.sources.tables import (
    batched_listing,
    small_file_reads,
    create_small_dataframe,
)

# Ad hoc query across all three tables: the share of each team's total points that comes from the elite tier.
ELITE_SHARE_SQL = """
WITH squads AS (
    SELECT equipovoleyplaya, count(DISTINCT idpersona) AS players, max(processing_date) AS last_date
    FROM raw_players
    GROUP BY equipovoleyplaya
), elite AS (
    SELECT equipovoleyplaya, count(*) AS elite_rows, sum(puntos) AS elite_puntos
    FROM points_category
    WHERE categoria = :tier
    GROUP BY equipovoleyplaya
)
SELECT s.equipovoleyplaya, s.players, s.last_date, t.numero_jugadores, t.total_puntos_equipo,
       coalesce(e.elite_rows, 0) AS elite_rows,
       try_divide(coalesce(e.elite_puntos, 0), t.total_puntos_equipo) AS elite_share
FROM team_aggregation t
JOIN squads s ON s.equipovoleyplaya = t.equipovoleyplaya
LEFT JOIN elite e ON e.equipovoleyplaya = s.equipovoleyplaya
WHERE s.equipovoleyplaya <> ''
"""


def cast_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the typed ranking's points as the batch jobs would if the record transform were skipped."""
    entries_df = inputs.ranking_entries(spark, data_dir).withColumn(
        "points_text", col(POINTS)
    )
    return tiers.cast_points(entries_df).select(PLAYER_ID, "points_text", POINTS)


def classify_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a tier to every raw row."""
    return tiers.classify_points(inputs.raw_players(spark, data_dir)).select(
        PLAYER_ID, DATE, POINTS, TIER
    )


def cluster_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the output of `classify_points` by tier for a partitioned write."""
    return datasets.cluster_by_key(classify_points(spark, data_dir), TIER)


def team_total_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's total points."""
    return (
        inputs.raw_players(spark, data_dir).groupBy(TEAM).agg(teams.team_total_points())
    )


def team_mean_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's mean points."""
    return (
        inputs.raw_players(spark, data_dir).groupBy(TEAM).agg(teams.team_mean_points())
    )


def team_player_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's row count."""
    return (
        inputs.raw_players(spark, data_dir).groupBy(TEAM).agg(teams.team_player_count())
    )


def write_partitioned_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw rows as Parquet partitioned by date, and read them back."""
    path = inputs.create_lake(spark).dataset("raw_by_date")
    datasets.write_partitioned_parquet(
        datasets.cluster_by_key(inputs.raw_players(spark, data_dir), DATE), path, [DATE]
    )
    return datasets.read_dataset(spark, path).select(*PLAYER_COLUMNS, DATE)


def discover_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw zone as a table and return its inferred fields.

    Each field gets the narrowest type that fits all its values; strings are never inferred as numbers or dates.
    """
    return discovery.discover_raw_table(
        spark, inputs.create_lake_with_raw_zone(spark, data_dir)
    )


def read_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw zone's player fields as strings from the discovered catalog table."""
    lake = inputs.create_lake_with_raw_zone(spark, data_dir)
    discovery.discover_raw_table(spark, lake, RAW_TABLE, text_fields=PLAYER_KEYS)
    return catalog.read_catalog_table(spark, lake.database, RAW_TABLE).select(
        *PLAYER_COLUMNS, DATE
    )


def points_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the tier job and return its output, including a subset of the nested pass-through fields.

    Every raw row is kept. The output is partitioned by tier to allow partition pruning.
    """
    lake = inputs.create_lake_with_raw_table(spark, data_dir)
    etl.run_points_category_job(
        spark, etl.TIER_JOB, lake.database, inputs.RAW_PLAYERS, lake.dataset(TIER_TABLE)
    )
    return datasets.read_dataset(spark, lake.dataset(TIER_TABLE)).select(
        *PLAYER_COLUMNS,
        DATE,
        "observaciones",
        "licencia.federacion",
        array_size("torneos").alias("n_torneos"),
        TIER,
    )


def team_aggregation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the team job and return its output.

    Aggregates cover all raw rows: the count includes rows with null points and grows with every load.
    """
    lake = inputs.create_lake_with_raw_table(spark, data_dir)
    etl.run_team_aggregation_job(
        spark, etl.TEAM_JOB, lake.database, inputs.RAW_PLAYERS, lake.dataset(TEAM_TABLE)
    )
    output_df = datasets.decode_partition_key(
        datasets.read_dataset(spark, lake.dataset(TEAM_TABLE)), TEAM_KEY
    )
    return output_df.select(TEAM, TEAM_TOTAL, TEAM_MEAN, TEAM_ROW_COUNT)


def register_processed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per partition for both processed tables, read through the catalog.

    Null and empty team names map to the same directory, so they share a partition.
    """
    records_df = analysis.read_processed_records(
        spark, _build_processed_lake(spark, data_dir).database
    )
    by_partition = records_df.groupBy(
        "table_name", col("group_value").alias("partition_value")
    )
    return by_partition.agg(count("*").alias("row_count"))


def batch_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch ETL on the raw zone and return record counts and total points per tier and per team.

    Record and point totals match across the two tables.
    """
    lake = inputs.create_lake_with_raw_zone(spark, data_dir)
    etl.require_success(etl.run_batch_etl(spark, lake))
    grouped = analysis.read_processed_records(spark, lake.database).groupBy(
        "table_name", "group_value"
    )
    return grouped.agg(
        F.sum("records").alias("records"), F.sum(POINTS).alias("total_puntos")
    )


def batch_etl_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return job statuses and output row counts for three runs on one lake, the first against a missing table.

    The failure skips the team job without aborting the run, and the third run overwrites the second's output.
    """
    lake = inputs.create_lake_with_raw_table(spark, data_dir)

    def count_output_rows(table: str) -> int:
        if not spark.catalog.tableExists(
            catalog.qualify_table_name(lake.database, table)
        ):
            return 0
        with batched_listing(spark), small_file_reads(spark):
            return catalog.read_catalog_table(spark, lake.database, table).count()

    report = [
        (run_no, run.job_name, run.status, count_output_rows(run.dataset))
        for run_no, table in enumerate(
            ["no_such_table", inputs.RAW_PLAYERS, inputs.RAW_PLAYERS], start=1
        )
        for run in etl.run_jobs(spark, lake, table)
    ]
    return create_small_dataframe(
        spark, report, "run_no int, job_name string, status string, output_rows bigint"
    )


def final_player_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the national player ranking from the registered tier table.

    Players are identified by id and ranked on their latest row.
    """
    lake = inputs.create_lake_with_raw_table(spark, data_dir)
    etl.run_points_category_job(
        spark, etl.TIER_JOB, lake.database, inputs.RAW_PLAYERS, lake.dataset(TIER_TABLE)
    )
    discovery.register_processed_tables(spark, lake)
    return analysis.rank_players(spark, lake.database)


def final_team_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the team ranking from the registered team table.

    Teams are ranked by total points across all loads. Rows without a team name are excluded.
    """
    lake = inputs.create_lake_with_raw_table(spark, data_dir)
    etl.run_team_aggregation_job(
        spark, etl.TEAM_JOB, lake.database, inputs.RAW_PLAYERS, lake.dataset(TEAM_TABLE)
    )
    discovery.register_processed_tables(spark, lake)
    return analysis.rank_teams(spark, lake.database)


def files_to_team_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end on the ranking files and return the team ranking.

    Each team's metrics include its count of Platino rows, taken from the tier table.
    """
    return load_and_rank(
        inputs.ranking_files(spark, data_dir), inputs.create_lake(spark), inputs.LOAD_ID
    )


def adhoc_sql_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `ELITE_SHARE_SQL` and return the saved result."""
    lake = _build_processed_lake(spark, data_dir)
    return analysis.run_sql(
        spark, lake, ELITE_SHARE_SQL, "elite_share", {"tier": "Platino"}
    )


def _build_processed_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = inputs.create_lake_with_raw_table(spark, data_dir)
    etl.require_success(etl.run_jobs(spark, lake, inputs.RAW_PLAYERS))
    return lake
