"""Test player and club entity resolution against brute-force implementations."""

import itertools
import random
from collections import Counter

import pytest

from ranklake.operators.graphs import connected_components
from ranklake.operators.similarity import (
    find_pairs_one_edit_apart,
    find_pairs_within_two_edits,
)
from ranklake.operators.team_names import resolve_names
from ranklake.queries import quality, rankings
from ranklake.sources.tables import create_small_dataframe
from tests import by_hand
from tests.support import assert_same_rows, players, collect_rows, table


def test_finds_every_one_edit_pair_exactly_once(spark, many_partitions):
    words = [
        "".join(letters)
        for length in range(1, 5)
        for letters in itertools.product("añ😀", repeat=length)
    ]
    words_df = create_small_dataframe(
        spark,
        [(group, word) for group in ("x", None) for word in words],
        "team string, word string",
    )
    actual = collect_rows(
        find_pairs_one_edit_apart(words_df, "word", by=["team"]).select(
            "a.team", "b.team", "a.word", "b.word"
        )
    )
    expected_pairs = [
        pair
        for pair in itertools.combinations(sorted(words), 2)
        if by_hand.within_one_edit(*pair)
    ]
    assert_same_rows(
        [(*row[:2], *sorted(row[2:])) for row in actual],
        [(group, group, *pair) for group in ("x", None) for pair in expected_pairs],
    )


def test_duplicate_candidates_match_pairwise_teammate_comparison(spark, data_dir):
    normalized_players = [
        (
            row["idpersona"],
            row["equipovoleyplaya"],
            by_hand.fold(row["apellidosnombre"]),
        )
        for row in by_hand.standings(table(data_dir, "raw_players"))
    ]
    players_by_team = by_hand.group_by(
        [row for row in normalized_players if row[1] and row[2]], lambda row: row[1]
    )
    expected = [
        (id_a, id_b, team, int(name_a != name_b))
        for team, members in players_by_team.items()
        for (id_a, _, name_a), (id_b, _, name_b) in itertools.combinations(
            sorted(members), 2
        )
        if by_hand.within_one_edit(name_a, name_b)
    ]
    assert expected
    assert_same_rows(quality.duplicate_player_candidates(spark, data_dir), expected)


def test_identity_clusters_match_union_find(spark, data_dir):
    rows = [
        row
        for row in table(data_dir, "raw_players")
        if row["idpersona"] not in (None, "", "0")
    ]
    groups = by_hand.group_by(
        rows,
        lambda row: (by_hand.fold(row["apellidosnombre"]), row["equipovoleyplaya"]),
    )
    roots = by_hand.components(
        (row["idpersona"], (group[0] if all(key) else row)["idpersona"])
        for key, group in groups.items()
        for row in group
    )
    cluster_sizes = Counter(roots.values())
    expected = [
        (player_id, root, cluster_sizes[root]) for player_id, root in roots.items()
    ]
    assert_same_rows(quality.player_identity_clusters(spark, data_dir), expected)


def test_connected_components_on_long_paths_stars_and_random_graphs(spark):
    rng = random.Random(5)
    shuffled_nodes = rng.sample(range(1000, 1100), 100)
    edges = [
        *itertools.pairwise(range(100)),
        *itertools.pairwise(shuffled_nodes),
        *((2999, leaf) for leaf in range(2000, 2200)),
        *((rng.randint(3000, 3200), rng.randint(3000, 3200)) for _ in range(150)),
        (4000, 4000),
    ]
    expected = [
        (node, root) for node, root in by_hand.components(edges).items() if node != root
    ]
    assert_same_rows(
        connected_components(create_small_dataframe(spark, edges, "a int, b int")),
        expected,
    )


@pytest.fixture(scope="module")
def resolved(spark):
    rosters = {
        "Club Arenal": range(1, 21),
        "CLUB  ARENAL": range(21, 23),
        "Club Arnal": range(23, 25),
        "Club Arrenal": range(25, 26),
        "Club Aernal": range(1, 3),
        "Club Arenas": range(30, 34),
        "Club Arenal B": range(3, 6),
        "Club Arenal 2": range(6, 8),
        "Peña Mar": range(40, 50),
        "Peña Mare": range(50, 59),
        "Otra Playa": range(1, 10),
    }
    rows = [
        (str(player_id), None, 1.0, team, "2025-01-01")
        for team, roster in rosters.items()
        for player_id in roster
    ]
    return {
        row.equipovoleyplaya: row
        for row in resolve_names(players(spark, rows)).collect()
    }


def test_typos_and_spellings_with_shared_players_resolve_to_canonical_name(resolved):
    relations = {
        team: row.relation
        for team, row in resolved.items()
        if row.canonical_name == "Club Arenal"
    }
    assert relations == {
        "Club Arenal": "canonical",
        "CLUB  ARENAL": "variant",
        "Club Arnal": "misspelling",
        "Club Arrenal": "misspelling",
        "Club Aernal": "misspelling",
    }
    assert resolved["Club Arnal"].group_puntos == 27


def test_similar_affiliated_and_transfer_linked_clubs_are_not_merged(resolved):
    for team in (
        "Club Arenas",
        "Club Arenal B",
        "Club Arenal 2",
        "Peña Mar",
        "Peña Mare",
        "Otra Playa",
    ):
        assert resolved[team].canonical_name == team


def test_resolution_preserves_spellings_and_never_splits_normalized_names(
    spark, data_dir
):
    counts = Counter(row["equipovoleyplaya"] for row in table(data_dir, "raw_players"))
    result = quality.resolve_team_names(spark, data_dir).collect()
    assert {row.equipovoleyplaya: row.records for row in result} == {
        t: n for t, n in counts.items() if by_hand.fold(t)
    }
    for spellings in by_hand.group_by(
        result, lambda row: by_hand.fold(row.equipovoleyplaya)
    ).values():
        assert len({row.canonical_name for row in spellings}) == 1
    assert all(counts[row.canonical_name] >= row.records for row in result)


def test_clubs_are_ranked_by_total_points_of_current_players(spark, sample_dir):
    canonical_names = dict(
        collect_rows(
            quality.resolve_team_names(spark, sample_dir).select(
                "equipovoleyplaya", "canonical_name"
            )
        )
    )
    members = [
        row
        for row in by_hand.standings(table(sample_dir, "raw_players"))
        if row["equipovoleyplaya"] in canonical_names
    ]
    club_stats = []
    for name, rows in by_hand.group_by(
        members, lambda row: canonical_names[row["equipovoleyplaya"]]
    ).items():
        points = [row["puntos"] for row in rows if row["puntos"] is not None]
        club_stats.append(
            (
                name,
                len(rows),
                sum(points) if points else None,
                max(points, default=None),
            )
        )
    totals = [row[2] for row in club_stats if row[2] is not None]
    expected = [
        (*row, 1 + sum(row[2] is None or total > row[2] for total in totals))
        for row in club_stats
    ]
    assert_same_rows(rankings.club_ranking(spark, sample_dir), expected)


def test_two_edit_pairs_match_pairwise_comparison_within_groups(spark):
    rng = random.Random(2)
    rows = sorted(
        {
            (rng.randrange(3), "".join(rng.choices("ab😀", k=rng.randint(1, 9))))
            for _ in range(250)
        }
    )
    texts_df = create_small_dataframe(spark, rows, "squad int, text string")
    all_pairs_df = (
        texts_df.toDF("squad", "a")
        .join(texts_df.toDF("squad", "b"), "squad")
        .drop("squad")
        .distinct()
    )
    expected = collect_rows(all_pairs_df.filter("a < b AND levenshtein(a, b) <= 2"))
    assert_same_rows(find_pairs_within_two_edits(texts_df, "text", ["squad"]), expected)


def test_resolves_injected_misspellings_without_merging_similar_clubs(spark):
    rng, ground_truth, rows = random.Random(3), {}, []

    def add_players(club, spelling, player_ids):
        ground_truth[spelling] = club
        rows.extend(
            (f"p{player_id}", None, 1.0, spelling, "2025-01-01")
            for player_id in player_ids
        )

    for i in range(30):
        word = "".join(rng.sample("abcdefghjklmnopqrstu", 9))
        first_id = 1000 * i
        club = f"Club {word}"
        add_players(club, club, range(first_id, first_id + 60))
        add_players(
            club,
            f"Club {word[:3]}{word[4]}{word[3]}{word[5:]}",
            range(first_id, first_id + 3),
        )
        add_players(club, f"Club {word[:6]}z{word[7:]}", [first_id + 5])
        add_players(club, f"Club {word[1:]}", [first_id + 100])
        add_players(f"{club}a", f"{club}a", range(first_id + 200, first_id + 230))
        # For these players, neither their largest nor their most frequent club is the correct match.
        add_players("Gran Playa", "Gran Playa", range(first_id, first_id + 6))
        add_players(f"Peña {i}", f"Peña {i}", [*range(first_id, first_id + 6)] * 3)

    actual_merges = {
        row[:2]
        for row in collect_rows(resolve_names(players(spark, rows)))
        if row[0] != row[1]
    }
    expected_merges = {
        (spelling, club) for spelling, club in ground_truth.items() if spelling != club
    }
    precision, recall = (
        len(actual_merges & expected_merges) / len(pairs)
        for pairs in (actual_merges, expected_merges)
    )
    assert (precision, recall) == (1, 1)
