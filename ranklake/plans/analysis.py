"""Analytical queries over the catalog tables."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, zeroifnull

from ranklake.functions.text import sql_name
from ranklake.functions.tiers import STANDARD_TIERS
from ranklake.operators.joins import join_lookup
from ranklake.operators.leaderboards import build_player_ranking, build_team_ranking
from ranklake.plans.etl import read_team_table
from ranklake.schema import POINTS, TEAM, TEAM_MEAN, TEAM_ROW_COUNT, TEAM_TOTAL, TIER
from ranklake.sources.catalog import read_catalog_table, register_dataset
from ranklake.sources.datasets import write_partitioned_parquet
from ranklake.sources.lake import TEAM_TABLE, TIER_TABLE, Lake
from ranklake.sources.tables import batched_listing


def rank_players(spark: SparkSession, database: str) -> DataFrame:
    """Build the national player ranking from the tier table."""
    return build_player_ranking(read_catalog_table(spark, database, TIER_TABLE))


def rank_teams(spark: SparkSession, database: str) -> DataFrame:
    """Rank the teams in the team table by total points."""
    return build_team_ranking(read_team_table(spark, database))


def rank_teams_with_tier(
    spark: SparkSession, database: str, tier: str = STANDARD_TIERS.labels[0]
) -> DataFrame:
    """Return `rank_teams` with each team's row count in `tier`. Only that tier's partition is read."""
    tier_counts = (
        read_catalog_table(spark, database, TIER_TABLE)
        .filter(col(TIER) == tier)
        .groupBy(TEAM)
        .count()
    )
    return join_lookup(rank_teams(spark, database), tier_counts, [TEAM], "left").select(
        TEAM,
        TEAM_TOTAL,
        TEAM_MEAN,
        TEAM_ROW_COUNT,
        zeroifnull("count").alias(f"{tier.lower()}_rows"),
        "place",
    )


def read_processed_records(spark: SparkSession, database: str) -> DataFrame:
    """Union both processed tables, returning each row's tier or team, source record count and points."""
    tier_rows = read_catalog_table(spark, database, TIER_TABLE)
    team_totals = read_team_table(spark, database)
    return (
        tier_rows.select(lit(TIER_TABLE), TIER, lit(1), POINTS)
        .union(
            team_totals.select(
                lit(TEAM_TABLE), nullif(TEAM, lit("")), TEAM_ROW_COUNT, TEAM_TOTAL
            )
        )
        .toDF("table_name", "group_value", "records", POINTS)
    )


def run_sql(
    spark: SparkSession,
    lake: Lake,
    query: str,
    name: str,
    parameters: dict | None = None,
) -> DataFrame:
    """Run a SQL query against the lake's database and save the result as the table `answer_<name>`.

    `parameters` are bound to `:name` markers. Statements other than queries are rejected before execution.
    """
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(
            "an answer's name may hold only letters, digits and underscores"
        )
    query = query.strip().rstrip(";")
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(sql_name(lake.database))
    try:
        # Spark executes commands eagerly. Validate with DESCRIBE QUERY, which accepts only queries and runs nothing.
        spark.sql(f"DESCRIBE QUERY {query}", parameters)
        result = spark.sql(query, parameters)
    finally:
        spark.catalog.setCurrentDatabase(previous_database)
    table = f"answer_{name}"
    path = lake.path("answers", name)
    with batched_listing(spark):
        write_partitioned_parquet(result, path, keys=[])
    register_dataset(spark, lake, table, path)
    return read_catalog_table(spark, lake.database, table)
