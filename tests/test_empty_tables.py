"""Tests that jobs which write and read back their output handle empty input."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ranklake.queries import (
    estimates,
    etl,
    ingest,
    maintenance,
    publishing,
    rankings,
    streams,
)


@pytest.fixture(scope="module")
def empty_dir(awkward_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for file in Path(awkward_dir).iterdir():
        pq.write_table(pq.read_schema(file).empty_table(), output_dir / file.name)
    return str(output_dir)


@pytest.mark.parametrize(
    "query",
    [
        publishing.publish_ranking_files,
        ingest.deliver_stream_restart,
        ingest.replay_failed_records,
        etl.batch_etl_run,
        etl.files_to_team_ranking,
        maintenance.backfill_points_category,
        maintenance.compact_raw_zone,
        maintenance.incremental_team_aggregation,
        streams.stream_points_category,
        streams.stream_tier_changes,
        estimates.segment_teams,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_summary_of_empty_input_returns_grand_total_row(spark, empty_dir):
    assert rankings.tier_month_summary(spark, empty_dir).collect() == [
        ("ALL", "ALL", 0, 0, None, None)
    ]
