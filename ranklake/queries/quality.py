"""Data quality and entity resolution queries."""

from pyspark.sql import DataFrame, SparkSession

from ranklake.operators import discovery, history, identity, quality, team_names
from ranklake.queries.inputs import (
    failed_records,
    ranking_entries,
    raw_lines,
    raw_players,
    stream_records,
)


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect fields that are added, are removed or change type between consecutive raw dates.

    Producers change their payloads without notice; this reports the date of each change.
    """
    return discovery.detect_schema_drift(raw_lines(spark, data_dir))


def raw_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing, malformed and out-of-range values per raw date.

    The batch jobs apply no filters, so any issue reported here propagates to their output.
    """
    return quality.profile_data_quality(raw_players(spark, data_dir))


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily record counts: delivered, failed, redelivered and retried.

    A redelivery repeats a sequence number. A producer retry repeats the key and payload under a new one.
    """
    return quality.reconcile_ingest(stream_records(spark, data_dir))


def failure_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failure reasons per error zone directory and count the records a replay would recover."""
    return quality.triage_failures(failed_records(spark, data_dir), by="error_folder")


def points_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the number formats used for points and flag those that would be parsed incorrectly.

    The transform silently parses `2.500` and `7,5` as 2.5 and 75, so they never surface as errors.
    """
    return quality.profile_points_formats(ranking_entries(spark, data_dir))


def points_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect isolated spikes and dips in each player's points.

    A value five times higher or lower than both adjacent values usually indicates a misparsed separator.
    """
    return history.detect_points_spikes(raw_players(spark, data_dir))


def undelivered_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranked players for whom the stream delivered no valid record.

    `reason` indicates whether to check the error zone or follow up with the producer.
    """
    return quality.find_undelivered_players(
        ranking_entries(spark, data_dir), stream_records(spark, data_dir)
    )


def ranking_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the new ranking snapshot against the lake's current standings.

    Use this to preview added, missing and changed players before loading the snapshot.
    """
    return quality.diff_snapshot(
        raw_players(spark, data_dir), ranking_entries(spark, data_dir)
    )


def team_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map team names that differ only in case, accents or whitespace to a canonical name.

    The team job groups by exact name, so it reports a separate total for each variant.
    """
    return team_names.canonicalize_name_variants(raw_players(spark, data_dir))


def resolve_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each team name variant to its club, based on spelling and shared players."""
    return team_names.resolve_names(raw_players(spark, data_dir))


def player_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find player ids associated with more than one person's name.

    Rankings assume that an id identifies one player, but nothing upstream enforces this.
    """
    return identity.find_id_conflicts(raw_players(spark, data_dir))


def duplicate_player_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of teammates whose names are identical or one edit apart.

    Each pair is a likely duplicate registration and should be reviewed manually.
    """
    return identity.find_duplicate_candidates(raw_players(spark, data_dir))


def player_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster player ids that belong to the same person.

    Ids that ever shared a name within a team are linked, and links are transitive across team changes.
    """
    return identity.cluster_player_ids(raw_players(spark, data_dir))
