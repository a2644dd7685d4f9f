"""The command line: `python -m ranklake <command>`, or `spark-submit` with `ranklake/__main__.py`."""

import argparse
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ranklake.operators.tiers import cast_points
from ranklake.plans import (
    analysis,
    discovery,
    erasure,
    etl,
    evolution,
    incremental,
    maintenance,
    publishing,
    replay,
)
from ranklake.plans.end_to_end import load_and_rank
from ranklake.queries import get_all_queries
from ranklake.schema import DATE, ENVELOPE_SCHEMA, PLAYER_ID, PLAYER_KEYS
from ranklake.session import build_session
from ranklake.sources import zones
from ranklake.sources.lake import TIER_TABLE, Lake
from ranklake.sources.ranking_files import read_ranking_files, read_ranking_files_stream
from ranklake.sources.snapshots import BucketedTable, SnapshotTable
from ranklake.sources.tables import BUFFER_MB
from ranklake.streaming import (
    deduplication,
    delivery,
    enrichment,
    live_tables,
    monitoring,
    tier_changes,
)
from ranklake.streaming.runner import AVAILABLE_NOW, Trigger

Arguments = argparse.Namespace

_STREAM_JOBS = {
    "unique-records": deduplication.dedup_records,
    "tiers": delivery.classify_stream,
    "team-totals": live_tables.keep_team_totals,
    "team-standings": live_tables.keep_team_standings,
    "leaderboard": live_tables.keep_leaderboard,
    "tier-changes": tier_changes.keep_tier_changes,
    "points-changes": enrichment.enrich_stream,
    "delivery-windows": monitoring.keep_delivery_windows,
    "load-sessions": monitoring.keep_load_sessions,
}
_RANKINGS = {"players": analysis.rank_players, "teams": analysis.rank_teams}


def publish(spark: SparkSession, args: Arguments) -> None:
    """Send ranking files to the landing zone, and list those that were unreadable or stopped."""
    publishing.publish_files(
        read_ranking_files(spark, args.files), _get_lake(args), args.load_id
    )
    reports = publishing.read_load_reports(spark, _get_lake(args))
    _write_or_show(
        reports.filter(
            (col("load_id") == args.load_id) & (col("status") != "complete")
        ),
        args,
    )


def resume(spark: SparkSession, args: Arguments) -> None:
    """Send the players that stopped files left behind."""
    publishing.resume_files(
        read_ranking_files(spark, args.files), _get_lake(args), args.load_id
    )


def send(spark: SparkSession, args: Arguments) -> None:
    """Send a ranking that is stored as a Parquet table to the landing zone."""
    publishing.publish_table(
        spark.read.parquet(args.files), _get_lake(args), args.load_id
    )


def watch(spark: SparkSession, args: Arguments) -> None:
    """Publish ranking files as they arrive, each distinct content once."""
    files = read_ranking_files_stream(spark, args.files, args.buffer_mb)
    deduplication.publish_new_files(
        files, _get_lake(args), _get_trigger(args)
    ).awaitTermination()


def deliver(spark: SparkSession, args: Arguments) -> None:
    """Transform the landing zone's records into the raw and error zones."""
    delivery.deliver_stream(
        _read_landing_stream(spark, args),
        _get_lake(args),
        _get_trigger(args),
        keys=args.keys,
    ).awaitTermination()


def follow(spark: SparkSession, args: Arguments) -> None:
    """Keep a table current from the landing zone's records."""
    _STREAM_JOBS[args.table](
        _read_landing_stream(spark, args), _get_lake(args), _get_trigger(args)
    ).awaitTermination()


def retry(spark: SparkSession, args: Arguments) -> None:
    """Replay the error zone, mending transport damage. Elements without a key stay in quarantine."""
    lake = _get_lake(args)
    failed = zones.read_error_records(spark, lake.errors).filter(
        col("error_type") != publishing.MISSING_KEY
    )
    replay.replay_failed_records(failed, lake, args.date)
    _write_or_show(replay.read_replay_log(spark, lake).groupBy("outcome").count(), args)


def compact(spark: SparkSession, args: Arguments) -> None:
    """Copy the raw zone to a new folder in few large objects."""
    lines = zones.read_raw_lines(spark, _get_lake(args).raw)
    chosen = lines.filter(col(DATE).between(*args.dates)) if args.dates else lines
    _write_or_show(maintenance.compact_raw_zone(chosen, args.target), args)


def discover(spark: SparkSession, args: Arguments) -> None:
    """Register the raw zone as a table and list its fields."""
    _write_or_show(discovery.discover_raw_table(spark, _get_lake(args)), args)


def classify(spark: SparkSession, args: Arguments) -> None:
    """Run the tier job on a table of the catalog."""
    etl.run_points_category_job(
        spark,
        args.job_name or etl.TIER_JOB,
        args.database,
        args.table_name,
        args.output_path,
    )


def aggregate(spark: SparkSession, args: Arguments) -> None:
    """Run the team job on a table of the catalog."""
    etl.run_team_aggregation_job(
        spark,
        args.job_name or etl.TEAM_JOB,
        args.database,
        args.table_name,
        args.output_path,
    )


def batch(spark: SparkSession, args: Arguments) -> int:
    """Discover the raw zone, run the tier and team jobs and register their output."""
    runs = etl.run_batch_etl(
        spark, _get_lake(args), args.date_folders, args.team_folders
    )
    for job in runs:
        print(f"{job.job_name}: {job.status}")
    return int(any(job.status != etl.SUCCEEDED for job in runs))


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Rebuild a date range of the tier table from the raw zone, without repeated rows."""
    lake = _get_lake(args)
    maintenance.backfill_tier_table(
        _open_raw_table(spark, lake), lake.dataset(TIER_TABLE), *args.dates
    )
    discovery.register_processed_tables(spark, lake)


def append(spark: SparkSession, args: Arguments) -> None:
    """Add a range of raw dates to a tier table whose fields may change, and list its columns."""
    evolution.append_tier_load(spark, _get_lake(args), args.since, args.before)
    _write_or_show(evolution.describe_tier_table(spark, _get_lake(args)), args)


def erase(spark: SparkSession, args: Arguments) -> None:
    """Remove players from the raw zone and the processed tables, for good."""
    erasure.erase_players(
        spark.read.parquet(args.ids).select(PLAYER_ID), _get_lake(args)
    )


def dedup(spark: SparkSession, args: Arguments) -> None:
    """Write the raw table without repeats to processed/raw_unique, and list the days loaded twice."""
    lake = _get_lake(args)
    report = maintenance.dedup_raw_table(
        cast_points(_open_raw_table(spark, lake)), lake.dataset("raw_unique")
    )
    _write_or_show(report.filter("double_load"), args)


def accumulate(spark: SparkSession, args: Arguments) -> None:
    """Add the raw dates not seen before to the team figures in tables/teams."""
    table = SnapshotTable(spark, _get_lake(args).table("teams"))
    incremental.update_team_table(
        _open_raw_table(spark, _get_lake(args)), table, args.before
    )
    _write_or_show(table.read(), args)


def upsert(spark: SparkSession, args: Arguments) -> None:
    """Merge stream records into tables/standings, which starts from the raw table."""
    table = BucketedTable(spark, _get_lake(args).table("standings"))
    if not table.summary.exists():
        incremental.create_standings(_open_raw_table(spark, _get_lake(args)), table)
    merged = incremental.upsert_standings(
        spark.read.schema(ENVELOPE_SCHEMA).parquet(args.records), table
    )
    _write_or_show(merged.groupBy("outcome").count(), args)


def rank(spark: SparkSession, args: Arguments) -> None:
    """Rank the players or the teams of the processed zone."""
    discovery.register_processed_tables(spark, _get_lake(args))
    _write_or_show(_RANKINGS[args.subject](spark, args.database).orderBy("place"), args)


def sql(spark: SparkSession, args: Arguments) -> None:
    """Answer an SQL query over the tables raw, points_category and team_aggregation, and save the answer."""
    lake = _get_lake(args)
    _open_raw_table(spark, lake)
    discovery.register_processed_tables(spark, lake)
    _write_or_show(analysis.run_sql(spark, lake, args.query, args.name), args)


def run(spark: SparkSession, args: Arguments) -> None:
    """Take ranking files all the way to the team ranking."""
    ranking = load_and_rank(
        read_ranking_files(spark, args.files), _get_lake(args), args.load_id
    )
    _write_or_show(ranking.orderBy("place"), args)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query on a folder of input tables."""
    _write_or_show(args.function(spark, args.data_dir), args)


def build_parser() -> argparse.ArgumentParser:
    """One sub-command per function above."""
    lake, load, stream, job, result = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    lake.add_argument("--lake", required=True, help="root folder of the lake")
    lake.add_argument(
        "--database", default=Lake.database, help="its database in the catalog"
    )
    load.add_argument("files", help="a file, or a folder of files")
    load.add_argument(
        "--load-id", required=True, help="names the load; repeating it adds nothing"
    )
    stream.add_argument(
        "--drain", action="store_true", help="stop once all that has arrived is handled"
    )
    stream.add_argument(
        "--interval", type=int, default=60, help="seconds between batches"
    )
    stream.add_argument(
        "--buffer-mb",
        type=float,
        default=BUFFER_MB,
        help="megabytes per task and batch",
    )
    job.add_argument("--job-name", help="labels the job in Spark's logs")
    for option in ("--database", "--table-name", "--output-path"):
        job.add_argument(option, required=True)
    result.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    result.add_argument("--rows", type=int, default=20, help="rows to print otherwise")

    parser = argparse.ArgumentParser(prog="ranklake")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__,
            parents=parents,
            help=action.__doc__,
            description=action.__doc__,
        )
        added.set_defaults(action=action)
        return added

    today = datetime.now(timezone.utc).date().isoformat()
    command(run, lake, load, result)
    command(publish, lake, load, result)
    command(resume, lake, load)
    command(send, lake, load)
    command(watch, lake, stream).add_argument("files", help="the folder to watch")
    routing = command(deliver, lake, stream)
    routing.add_argument(
        "--keys",
        nargs="+",
        default=[DATE],
        help="the fields that name the raw zone's folders",
    )
    command(follow, lake, stream).add_argument("table", choices=_STREAM_JOBS)
    command(retry, lake, result).add_argument(
        "--date", default=today, help="the replay day"
    )
    compaction = command(compact, lake, result)
    compaction.add_argument("target", help="a folder that does not exist yet")
    compaction.add_argument(
        "--dates",
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="only this range of date folders",
    )
    command(discover, lake, result)
    command(classify, job)
    command(aggregate, job)
    layout = command(batch, lake)
    layout.add_argument(
        "--date-folders",
        action="store_true",
        help="divide each tier by date, for backfills",
    )
    layout.add_argument(
        "--no-team-folders",
        dest="team_folders",
        action="store_false",
        help="for very many teams",
    )
    command(backfill, lake).add_argument(
        "--dates", nargs=2, metavar=("FIRST", "LAST"), required=True
    )
    appending = command(append, lake, result)
    appending.add_argument("--since", help="the first date of the load")
    appending.add_argument(
        "--before", required=True, help="the first date after the load"
    )
    command(erase, lake).add_argument(
        "ids", help=f"a Parquet table with the column {PLAYER_ID}"
    )
    command(dedup, lake, result)
    command(accumulate, lake, result).add_argument(
        "--before", default=today, help="the first date still open"
    )
    command(upsert, lake, result).add_argument(
        "records", help="a Parquet folder of stream records"
    )
    command(rank, lake, result).add_argument("subject", choices=_RANKINGS)
    question = command(sql, lake, result)
    question.add_argument("query")
    question.add_argument(
        "--name", required=True, help="the answer is saved under answers/<name>"
    )
    ready_made = command(query).add_subparsers(required=True, metavar="name")
    for name, function in get_all_queries().items():
        summary = function.__doc__.splitlines()[0].replace("%", "%%")
        named = ready_made.add_parser(
            name, parents=[result], help=summary, description=function.__doc__
        )
        named.add_argument("data_dir")
        named.set_defaults(function=function)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    return args.action(SparkSession.getActiveSession() or build_session(), args) or 0


def _get_lake(args: Arguments) -> Lake:
    return Lake(args.lake, args.database)


def _open_raw_table(spark: SparkSession, lake: Lake) -> DataFrame:
    return discovery.get_or_discover_raw_table(spark, lake, text_fields=PLAYER_KEYS)


def _read_landing_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    return zones.read_record_stream(spark, _get_lake(args).landing, args.buffer_mb)


def _get_trigger(args: Arguments) -> Trigger:
    return (
        AVAILABLE_NOW if args.drain else {"processingTime": f"{args.interval} seconds"}
    )


def _write_or_show(result: DataFrame, args: Arguments) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
