"""Tests for reports on small inputs, with hand-computed results covering ties, nulls and gaps."""

from datetime import timedelta

import pytest

from ranklake.queries import quality, rankings
from ranklake.sources.tables import create_small_dataframe
from tests.support import NOON, assert_same_rows, make_envelopes_df, players, record


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, raw=None, entries=None, stream=None):
        if raw:
            players(spark, raw).coalesce(1).write.parquet(
                f"{tmp_path}/raw_players.parquet"
            )
        if entries:
            schema = "idpersona string, apellidosnombre string, puntos string, equipovoleyplaya string"
            create_small_dataframe(spark, entries, schema).coalesce(1).write.parquet(
                f"{tmp_path}/ranking_entries.parquet"
            )
        if stream:
            make_envelopes_df(spark, stream).coalesce(1).write.parquet(
                f"{tmp_path}/stream_records.parquet"
            )
        return query(spark, str(tmp_path))

    return run_query


def test_month_end_standings_look_back_two_months(run):
    raw_rows = [
        ("1", None, 10.0, "A", "2024-11-30"),
        ("2", None, 10.0, "A", "2024-11-01"),
        ("2", None, 10.0, "B", "2024-11-01"),
        ("3", None, None, "C", "2024-11-01"),
        ("4", None, 99.0, "", "2024-11-01"),
        (None, None, 99.0, "A", "2024-11-01"),
        ("2", None, 1.0, "A", "2025-01-31"),
        ("5", None, -2.0, "D", "2025-02-01"),
    ]
    expected = [
        ("2024-11", "A", 1, 10.0, 1),
        ("2024-11", "B", 1, 10.0, 1),
        ("2024-11", "C", 1, None, 3),
        ("2025-01", "A", 2, 11.0, 1),
        ("2025-01", "C", 1, None, 2),
        ("2025-02", "A", 1, 1.0, 1),
        ("2025-02", "D", 1, -2.0, 2),
    ]
    assert_same_rows(run(rankings.month_end_team_standings, raw_rows), expected)


def test_history_spans_ignore_date_gaps_and_close_on_team_or_tier_change(run):
    raw_rows = [
        ("1", None, None, None, "2025-01-01"),
        ("1", None, 99.0, None, "2025-03-01"),
        ("1", None, 5.0, None, "2025-03-02"),
        ("1", None, 100.0, None, "2025-03-02"),
        ("1", None, 100.0, "A", "2025-03-03"),
        ("1", None, 100.0, None, "2025-03-03"),
        ("1", None, None, None, "2025-03-04"),
        (None, None, 1.0, "A", "2025-01-01"),
    ]
    expected = [
        ("1", "2025-01-01", "2025-03-02", None, "Bronce", 2, 99.0),
        ("1", "2025-03-02", "2025-03-03", None, "Plata", 1, 100.0),
        ("1", "2025-03-03", "2025-03-04", "A", "Plata", 1, 100.0),
        ("1", "2025-03-04", None, None, "Bronce", 1, None),
    ]
    assert_same_rows(run(rankings.player_history_spans, raw_rows), expected)


def test_returning_player_counts_toward_original_cohort(run):
    player_dates = [
        ("1", "2024-12-01"),
        ("1", "2024-12-31"),
        ("1", "2025-02-01"),
        ("2", "2024-12-15"),
        ("02", "2025-02-28"),
    ]
    raw_rows = [
        (player_id, None, None, None, day)
        for player_id, day in [*player_dates, (None, "2025-01-01")]
    ]
    expected = [
        ("2024-12", 0, 2, 2, 1.0),
        ("2024-12", 2, 1, 2, 0.5),
        ("2025-02", 0, 1, 1, 1.0),
    ]
    assert_same_rows(run(rankings.player_retention_cohorts, raw_rows), expected)


def test_id_conflicts_normalize_names_and_break_ties_by_name(run):
    name_rows = [
        ("1", "MUÑOZ", 1),
        ("1", " munoz\t", 2),
        ("1", "Li", 2),
        ("1", "LI", 3),
        ("1", " ", 3),
        ("1", None, 1),
    ]
    name_rows += [
        ("2", "ÁVILA", 1),
        ("2", "avila", 1),
        ("3", "B", 1),
        ("3", "B", 1),
        ("3", "A", 2),
    ]
    name_rows += [(None, "A", 1), (None, "B", 1)]
    raw_rows = [
        (player_id, name, None, None, f"2025-01-0{day}")
        for player_id, name, day in name_rows
    ]
    assert_same_rows(
        run(quality.player_id_conflicts, raw_rows),
        [("1", 2, 4, "li", 2, 1), ("3", 2, 3, "b", 2, 0)],
    )


def test_snapshot_diff_compares_against_latest_standings(run):
    raw_rows = [
        ("1", None, 5000.0, "Old", "2025-01-01"),
        ("1", None, 1250.0, "A", "2025-02-01"),
        ("2", None, None, None, "2025-02-01"),
        ("3", None, 7.0, None, "2025-02-01"),
        ("4", None, 1.0, "A", "2025-02-01"),
    ]
    entries = [("1", "1,250", "A"), ("1", "9", "Z"), ("2", "n/a", None), ("3", "7", "")]
    entries += [("04", "1", "A"), (None, "1", "A")]
    expected = [
        ("1", "same", 1250.0, 1250.0, "A", "A"),
        ("2", "same", None, None, None, None),
        ("3", "changed", 7.0, 7.0, None, ""),
        ("4", "missing", 1.0, None, "A", None),
        ("04", "added", None, 1.0, None, "A"),
    ]
    assert_same_rows(
        run(
            quality.ranking_snapshot_diff,
            raw_rows,
            [(row[0], None, *row[1:]) for row in entries],
        ),
        expected,
    )


def test_undelivered_players_count_each_failed_record_once(run):
    later_ts = NOON + timedelta(hours=1)
    stream_records = [
        record(1, "1", "n/a"),
        record(2, "1"),
        *[record(3, "2", "n/a")] * 2,
        record(4, "2", None, at=later_ts),
    ]
    entries = [
        (player_id, None, None, None) for player_id in ("1", "01", "2", "2", None)
    ]
    expected = [("01", 1, 0, None, "never_sent"), ("2", 2, 2, later_ts, "all_failed")]
    assert_same_rows(
        run(quality.undelivered_players, entries=entries, stream=stream_records),
        expected,
    )
