"""Entity resolution: find IDs shared by multiple people, and people with multiple IDs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from ranklake.functions.text import normalize_text
from ranklake.operators.columns import with_column_evaluated_once
from ranklake.operators.graphs import connected_components
from ranklake.operators.joins import join_lookup
from ranklake.operators.similarity import find_pairs_one_edit_apart
from ranklake.operators.standings import get_current_standings, has_team
from ranklake.schema import DATE, PLAYER_NAME, PLAYER_ID, TEAM
from ranklake.sources.scratch import checkpoint

# IDs that upstream sources assign to guests; they do not identify a player.
PLACEHOLDER_IDS = ("", "0")

_IDS_PER_BLOCK = 256


def find_id_conflicts(players: DataFrame) -> DataFrame:
    """Find IDs with multiple normalized names, reporting the most frequent name and the number of conflicting dates."""
    name_variants_df = (
        players.filter(col(PLAYER_ID).isNotNull())
        .groupBy(PLAYER_ID, PLAYER_NAME)
        .agg(count("*").alias("records"), collect_set(DATE).alias("dates"))
    )
    normalized_df = checkpoint(
        _with_normalized_name(name_variants_df).filter(col(PLAYER_NAME) != "")
    )
    conflicts_df = (
        normalized_df.groupBy(PLAYER_ID, PLAYER_NAME)
        .agg(F.sum("records").alias("records"))
        .groupBy(PLAYER_ID)
        .agg(
            count("*").alias("name_count"),
            F.sum("records").alias("records"),
            min_by(PLAYER_NAME, struct(-col("records"), PLAYER_NAME)).alias(
                "main_name"
            ),
            F.max("records").alias("main_records"),
        )
        .filter(col("name_count") > 1)
    )
    conflict_dates_df = (
        join_lookup(normalized_df, conflicts_df.select(PLAYER_ID), [PLAYER_ID])
        .select(PLAYER_ID, PLAYER_NAME, explode("dates").alias(DATE))
        .groupBy(PLAYER_ID, DATE)
        .agg((F.min(PLAYER_NAME) != F.max(PLAYER_NAME)).alias("clash"))
        .groupBy(PLAYER_ID)
        .agg(count_if("clash").alias("clash_dates"))
    )
    return join_lookup(conflicts_df, conflict_dates_df, [PLAYER_ID])


def find_duplicate_candidates(players: DataFrame) -> DataFrame:
    """Find pairs of current teammates whose normalized names have an edit distance (`edits`) of 0 or 1."""
    standings_df = (
        get_current_standings(players)
        .filter(has_team())
        .select(PLAYER_ID, TEAM, PLAYER_NAME)
    )
    members_df = checkpoint(
        _with_normalized_name(standings_df).filter(col(PLAYER_NAME) != "")
    )
    name_counts_df = members_df.groupBy(TEAM, PLAYER_NAME).count()
    exact_df = name_counts_df.filter(col("count") > 1).select(
        TEAM, PLAYER_NAME, PLAYER_NAME, "count"
    )
    fuzzy_df = find_pairs_one_edit_apart(name_counts_df, PLAYER_NAME, by=[TEAM]).select(
        f"a.{TEAM}", f"a.{PLAYER_NAME}", f"b.{PLAYER_NAME}", "b.count"
    )
    matches_df = checkpoint(
        exact_df.union(fuzzy_df).toDF(TEAM, "name_a", "name_b", "ids_b")
    )

    # A name with many IDs produces quadratically many pairs. Salt the join key to spread them across partitions.
    num_blocks = ceil(col("ids_b") / _IDS_PER_BLOCK)
    left_df = matches_df.join(members_df.toDF("a", TEAM, "name_a"), [TEAM, "name_a"])
    right_df = matches_df.join(members_df.toDF("b", TEAM, "name_b"), [TEAM, "name_b"])
    pairs_df = left_df.withColumn(
        "block", explode(sequence(lit(0), num_blocks - 1))
    ).join(
        right_df.withColumn("block", pmod(xxhash64("b"), num_blocks)).hint("merge"),
        [*matches_df.columns, "block"],
    )
    names_differ = col("name_a") != col("name_b")
    return pairs_df.filter(names_differ | (col("a") < col("b"))).select(
        least("a", "b").alias("id_a"),
        greatest("a", "b").alias("id_b"),
        TEAM,
        names_differ.cast("int").alias("edits"),
    )


def cluster_player_ids(
    players: DataFrame, placeholders: Sequence[str] = PLACEHOLDER_IDS
) -> DataFrame:
    """Cluster IDs linked, directly or transitively, by having had the same normalized name in the same team."""
    valid_df = players.filter(
        col(PLAYER_ID).isNotNull() & ~col(PLAYER_ID).isin(*placeholders)
    )
    normalized_df = checkpoint(
        _with_normalized_name(valid_df.select(PLAYER_ID, TEAM, PLAYER_NAME).distinct())
    )
    linkable_df = normalized_df.filter(has_team() & (col(PLAYER_NAME) != ""))
    # Linking each ID to the minimum ID for its name and team yields the same components as linking all pairs.
    min_ids_df = linkable_df.groupBy(TEAM, PLAYER_NAME).agg(
        F.min(PLAYER_ID).alias("least")
    )
    components_df = connected_components(
        join_lookup(linkable_df, min_ids_df, [TEAM, PLAYER_NAME]).select(
            PLAYER_ID, "least"
        )
    ).toDF(PLAYER_ID, "person_id")
    sizes_df = components_df.groupBy("person_id").agg(count("*").alias("other_ids"))
    id_mapping_df = join_lookup(
        normalized_df.select(PLAYER_ID).distinct(), components_df, [PLAYER_ID], "left"
    ).withColumn("person_id", coalesce("person_id", PLAYER_ID))
    return join_lookup(id_mapping_df, sizes_df, ["person_id"], "left").select(
        PLAYER_ID, "person_id", (zeroifnull("other_ids") + 1).alias("cluster_size")
    )


def _with_normalized_name(df: DataFrame) -> DataFrame:
    return with_column_evaluated_once(df, PLAYER_NAME, normalize_text(col(PLAYER_NAME)))
