"""Data quality checks for records ingested into the lake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    nvl2,
    struct,
    trim,
    when,
    zeroifnull,
)

from ranklake.functions.encoding import digest
from ranklake.functions.points import is_ambiguous_format, mask_digits, parse_points
from ranklake.operators.records import validate_records, is_ok, standard_transform
from ranklake.operators.standings import get_current_memberships, get_max_row_per_player
from ranklake.schema import (
    DATE,
    ID_KEY,
    PLAYER_NAME,
    PLAYER_ID,
    PLAYER_COLUMNS,
    POINTS,
    TEAM,
)

_VALID_ID_PATTERN = r"^[1-9][0-9]*+\z"


def parse_entry_points(entries: DataFrame) -> DataFrame:
    """Parse points to numbers, keeping the raw string in `points_text` and flagging success in `readable`."""
    parsed = entries.withColumns(
        {"points_text": col(POINTS), POINTS: parse_points(col(POINTS))}
    )
    return parsed.withColumn("readable", col(POINTS).isNotNull())


def profile_points_formats(entries: DataFrame) -> DataFrame:
    """Profile the formats of raw points strings. A `suspect` format parses, but probably to the wrong number."""
    value_counts = (
        entries.groupBy(POINTS).count().withColumn("number", parse_points(col(POINTS)))
    )
    format_stats = value_counts.groupBy(mask_digits(col(POINTS)).alias("shape")).agg(
        F.sum("count").alias("entries"),
        F.sum(nvl2("number", "count", lit(0))).alias("readable_entries"),
        F.min("number").alias("min_puntos"),
        F.max("number").alias("max_puntos"),
    )
    return format_stats.withColumn(
        "suspect", (col("readable_entries") > 0) & is_ambiguous_format(col("shape"))
    )


def profile_data_quality(players: DataFrame) -> DataFrame:
    """Count missing, malformed and out-of-range values for each date in the raw data."""
    player_id = col(PLAYER_ID)
    points = col(POINTS)
    team = col(TEAM)
    return players.groupBy(DATE).agg(
        count("*").alias("records"),
        count_if(player_id.isNull()).alias("null_ids"),
        count_if(~player_id.rlike(_VALID_ID_PATTERN)).alias("odd_ids"),
        count_if(col(PLAYER_NAME).isNull()).alias("null_names"),
        count_if(points.isNull()).alias("null_points"),
        count_if(points < 0).alias("negative_points"),
        count_if(team.isNull() | (trim(team) == "")).alias("blank_teams"),
        count_distinct(player_id).alias("distinct_ids"),
        count_distinct(team).alias("distinct_teams"),
        F.min(points).alias("min_puntos"),
        F.max(points).alias("max_puntos"),
    )


def reconcile_ingest(envelopes: DataFrame) -> DataFrame:
    """Count Ok and failed records per day, along with stream redeliveries and producer resends."""
    message_hash = digest(col("partition_key"), col("data_b64"))
    per_record = (
        validate_records(envelopes.withColumn("message", message_hash))
        .groupBy(DATE, "sequence_no", "message")
        .agg(
            count("*").alias("received"),
            count_if(is_ok()).alias("ok"),
            count_if(is_ok() & col(POINTS).isNull()).alias("without_points"),
        )
    )
    received_count = F.sum("received")
    unique_count = count("*")
    return per_record.groupBy(DATE).agg(
        received_count.alias("received"),
        F.sum("ok").alias("ok_records"),
        (received_count - F.sum("ok")).alias("failed_records"),
        F.sum("without_points").alias("ok_without_points"),
        (received_count - unique_count).alias("redelivered"),
        (unique_count - count_distinct("message")).alias("resent"),
    )


def triage_failures(failed_records: DataFrame, by: str) -> DataFrame:
    """Dry-run a replay, counting failed records by `by`, cause and whether `mend=True` recovers them.

    `cause` is null for valid records that failed for a reason unrelated to their payload, such as a timeout.
    """
    envelopes = failed_records.select(
        "sequence_no", "recordid", "arrival_ts", "data_b64", col(by).alias("_group")
    )
    with_cause = validate_records(envelopes).select(
        *envelopes.columns, col("error_type").alias("cause")
    )
    return (
        standard_transform(with_cause, mend=True)
        .groupBy(col("_group").alias(by), "cause", is_ok().alias("recoverable"))
        .agg(
            count_distinct("sequence_no").alias("records"),
            F.max("arrival_ts").alias("last_ts"),
        )
    )


def find_undelivered_players(entries: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Find players in a full ranking with no Ok record. Failed records are attributed by partition key."""
    player_id = when(is_ok(), col("fields")[ID_KEY]).otherwise(col("partition_key"))
    delivery_stats = (
        validate_records(envelopes)
        .groupBy(player_id.alias(PLAYER_ID))
        .agg(
            bool_or(is_ok()).alias("delivered"),
            count_distinct(when(~is_ok(), col("sequence_no"))).alias("failed_records"),
            F.max(when(~is_ok(), col("arrival_ts"))).alias("last_failed_ts"),
        )
    )
    expected_players = (
        entries.filter(col(PLAYER_ID).isNotNull())
        .groupBy(PLAYER_ID)
        .agg(count("*").alias("entries"))
    )
    return (
        expected_players.join(delivery_stats, PLAYER_ID, "left")
        .filter(~col("delivered").eqNullSafe(True))
        .select(
            PLAYER_ID,
            "entries",
            zeroifnull("failed_records").alias("failed_records"),
            "last_failed_ts",
            when(col("failed_records") > 0, "all_failed")
            .otherwise("never_sent")
            .alias("reason"),
        )
    )


def diff_snapshot(players: DataFrame, entries: DataFrame) -> DataFrame:
    """Compare a full ranking snapshot with the current standings, labelling players added, missing, changed or same."""
    state = struct(POINTS, TEAM)
    old, new = col("old"), col("new")
    stored = get_current_memberships(players).select(PLAYER_ID, state.alias("old"))
    incoming = get_max_row_per_player(
        parse_entry_points(entries), [POINTS, TEAM]
    ).select(PLAYER_ID, state.alias("new"))
    is_unchanged = old[POINTS].eqNullSafe(new[POINTS]) & old[TEAM].eqNullSafe(new[TEAM])
    outcome = (
        when(old.isNull(), "added")
        .when(new.isNull(), "missing")
        .when(is_unchanged, "same")
        .otherwise("changed")
    )
    return stored.join(incoming, PLAYER_ID, "full").select(
        PLAYER_ID,
        outcome.alias("outcome"),
        old[POINTS].alias("old_puntos"),
        new[POINTS].alias("new_puntos"),
        old[TEAM].alias("old_team"),
        new[TEAM].alias("new_team"),
    )


def deduplicate_player_rows(players: DataFrame) -> DataFrame:
    """Deduplicate rows on date, id, name, points and team, keeping all columns."""
    return players.dropDuplicates([DATE, *PLAYER_COLUMNS])


def count_duplicates_by_date(
    original: DataFrame, deduplicated: DataFrame, double_load_percent: int = 10
) -> DataFrame:
    """Count the duplicates removed per date, flagging `double_load` above `double_load_percent` percent of rows."""
    combined = original.select(DATE, POINTS, lit(False).alias("kept")).union(
        deduplicated.select(DATE, POINTS, lit(True))
    )
    # Count per points value to avoid the precision loss of subtracting two large sums.
    per_value = combined.groupBy(DATE, POINTS).agg(
        count_if(~col("kept")).alias("records"), count_if("kept").alias("kept_records")
    )
    duplicate_count = col("records") - col("kept_records")
    per_date = per_value.groupBy(DATE).agg(
        F.sum("records").alias("records"),
        F.sum("kept_records").alias("kept_records"),
        F.sum(duplicate_count).alias("surplus_records"),
        zeroifnull(F.sum(duplicate_count * col(POINTS))).alias("surplus_puntos"),
    )
    return per_date.withColumn(
        "double_load", duplicate_count * 100 > col("records") * double_load_percent
    )
