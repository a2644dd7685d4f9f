"""Entity resolution for team names, so that a club's totals are not split across spellings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    max_by,
    min_by,
    regexp_extract_all,
    struct,
    when,
)

from ranklake.functions.text import normalize_text
from ranklake.operators.columns import with_column_evaluated_once
from ranklake.operators.graphs import connected_components
from ranklake.operators.identity import PLACEHOLDER_IDS
from ranklake.operators.joins import join_lookup
from ranklake.operators.similarity import (
    find_pairs_one_edit_apart,
    find_pairs_within_two_edits,
)
from ranklake.schema import PLAYER_ID, POINTS, TEAM
from ranklake.sources.scratch import checkpoint

NORMALIZED_NAME = "folded_name"

# Numbers, Roman numerals and single letters distinguish a club's squads: "Arenal 2", "Arenal II", "Arenal B".
_SQUAD_LABEL_PATTERN = r"\d+|(?<!\S)(?:[ivx]+|\S)(?!\S)"


def canonicalize_name_variants(players: DataFrame) -> DataFrame:
    """Map each spelling to the most frequent one that differs from it only in case, accents or whitespace."""
    spellings = _aggregate_spellings(players)
    return join_lookup(
        spellings.drop("total_puntos"),
        _group_spellings(spellings, NORMALIZED_NAME),
        [NORMALIZED_NAME],
    ).select(
        TEAM, NORMALIZED_NAME, "canonical_name", "records", "spellings", "group_puntos"
    )


def resolve_names(
    players: DataFrame,
    min_shared: float = 0.5,
    max_typo_players: int = 2,
    max_typo_ratio: float = 0.1,
) -> DataFrame:
    """Map each spelling, including typos, to its club's most frequent spelling.

    A normalized name is treated as a misspelling of a name with more players if either:

    * it is within two edits and at least a `min_shared` fraction of its players also appear under the other, or
    * it differs by one inserted or deleted letter and is too rare to be a separate club: its players who do not
      appear under the other number at most `max_typo_players`, and at most `max_typo_ratio` times the other's
      player count.

    A single substitution alone is not enough, because the names of distinct clubs can also differ that way.
    `relation` is canonical, variant (case, accents or whitespace) or misspelling.
    """
    spellings = _aggregate_spellings(players)
    player_team_counts = (
        players.filter(~col(PLAYER_ID).isin(*PLACEHOLDER_IDS))
        .groupBy(PLAYER_ID, TEAM)
        .count()
    )
    rosters = checkpoint(
        join_lookup(player_team_counts, spellings, [TEAM])
        .groupBy(PLAYER_ID, NORMALIZED_NAME)
        .agg(F.sum("count").alias("count"))
    )
    roster_sizes = rosters.groupBy(NORMALIZED_NAME).agg(count("*").alias("players"))
    names = checkpoint(
        join_lookup(
            spellings.select(NORMALIZED_NAME).distinct(),
            roster_sizes,
            [NORMALIZED_NAME],
            "left",
        ).fillna(0)
    )
    candidate_pairs = _with_shared_players(
        checkpoint(_find_similar_names(names, rosters)), rosters
    )

    rare, common = col("rare"), col("common")
    is_insertion_or_deletion = (levenshtein(rare, common, threshold=1) == 1) & (
        length(rare) != length(common)
    )
    shared_count = col("shared")
    unshared_count = col("rare_players") - col("shared")
    is_rare = (unshared_count <= max_typo_players) & (
        unshared_count <= max_typo_ratio * col("common_players")
    )
    is_misspelling = (
        (shared_count > 0) & (shared_count >= min_shared * col("rare_players"))
    ) | (is_insertion_or_deletion & is_rare)
    # Keep one edge per misspelling, so that it cannot merge two clubs it is equally similar to.
    edges = (
        candidate_pairs.filter(is_misspelling)
        .groupBy(rare)
        .agg(max_by(common, struct("shared", "common_players", common)))
    )
    clubs = join_lookup(
        spellings,
        connected_components(edges).toDF(NORMALIZED_NAME, "club"),
        [NORMALIZED_NAME],
        "left",
    ).withColumn("club", coalesce("club", NORMALIZED_NAME))
    relation = (
        when(col(TEAM) == col("canonical_name"), "canonical")
        .when(col(NORMALIZED_NAME) == col("canonical_folded"), "variant")
        .otherwise("misspelling")
    )
    return join_lookup(clubs, _group_spellings(clubs, "club"), ["club"]).select(
        TEAM,
        "canonical_name",
        relation.alias("relation"),
        "records",
        "total_puntos",
        "spellings",
        "group_puntos",
    )


def _aggregate_spellings(players: DataFrame) -> DataFrame:
    totals = players.groupBy(TEAM).agg(
        count("*").alias("records"), F.sum(POINTS).alias("total_puntos")
    )
    return checkpoint(
        with_column_evaluated_once(
            totals, NORMALIZED_NAME, normalize_text(col(TEAM))
        ).filter(col(NORMALIZED_NAME) != "")
    )


def _group_spellings(spellings: DataFrame, group_key: str) -> DataFrame:
    most_frequent_first = struct(-col("records"), TEAM)
    return spellings.groupBy(group_key).agg(
        min_by(TEAM, most_frequent_first).alias("canonical_name"),
        min_by(NORMALIZED_NAME, most_frequent_first).alias("canonical_folded"),
        count("*").alias("spellings"),
        F.sum("total_puntos").alias("group_puntos"),
    )


def _find_similar_names(names: DataFrame, rosters: DataFrame) -> DataFrame:
    """Return name pairs one edit apart, or two edits apart with a shared player. Squad labels must match."""
    multi_team_players = (
        rosters.groupBy(PLAYER_ID).count().filter(col("count") > 1).select(PLAYER_ID)
    )
    shared_player_pairs = find_pairs_within_two_edits(
        join_lookup(rosters, multi_team_players, [PLAYER_ID]),
        NORMALIZED_NAME,
        by=[PLAYER_ID],
    )
    one_edit_pairs = find_pairs_one_edit_apart(
        names.select(NORMALIZED_NAME), NORMALIZED_NAME
    ).select(f"a.{NORMALIZED_NAME}", f"b.{NORMALIZED_NAME}")
    a, b = col("a"), col("b")
    similar_pairs = (
        shared_player_pairs.union(one_edit_pairs)
        .toDF("a", "b")
        .distinct()
        .filter(
            levenshtein(a, b, threshold=2).between(1, 2)
            & (_extract_squad_labels(a) == _extract_squad_labels(b))
        )
    )
    pairs_with_counts = join_lookup(
        join_lookup(similar_pairs, names.toDF("a", "a_players"), ["a"]),
        names.toDF("b", "b_players"),
        ["b"],
    )
    sides = [
        struct(col(f"{side}_players").alias("players"), col(side).alias("name"))
        for side in "ab"
    ]
    rare, common = least(*sides), greatest(*sides)
    return pairs_with_counts.select(
        rare["name"].alias("rare"),
        rare["players"].alias("rare_players"),
        common["name"].alias("common"),
        common["players"].alias("common_players"),
    ).distinct()


def _with_shared_players(pairs: DataFrame, rosters: DataFrame) -> DataFrame:
    members = rosters.select(PLAYER_ID, NORMALIZED_NAME)
    shared_counts = (
        pairs.join(members.toDF(PLAYER_ID, "rare"), "rare")
        .join(members.toDF(PLAYER_ID, "common"), [PLAYER_ID, "common"])
        .groupBy("rare", "common")
        .agg(count("*").alias("shared"))
    )
    return join_lookup(pairs, shared_counts, ["rare", "common"], "left").fillna(
        0, ["shared"]
    )


def _extract_squad_labels(name: Column) -> Column:
    return regexp_extract_all(name, lit(_SQUAD_LABEL_PATTERN), 0)
