"""End-to-end pipeline from input ranking files to the team ranking."""

from pyspark.sql import DataFrame

from ranklake.plans.analysis import rank_teams_with_tier
from ranklake.plans.etl import require_success, run_batch_etl
from ranklake.plans.publishing import publish_files
from ranklake.sources.filesystem import StoragePath
from ranklake.sources.lake import Lake
from ranklake.sources.zones import read_record_stream
from ranklake.streaming.delivery import deliver_stream
from ranklake.streaming.runner import AVAILABLE_NOW


def load_and_rank(files: DataFrame, lake: Lake, load_id: str) -> DataFrame:
    """Publish the files, deliver the stream, run both batch jobs and rank all teams in the lake."""
    spark = files.sparkSession
    for zone in (lake.landing, lake.raw):
        StoragePath.of(spark, zone).make_folder()
    publish_files(files, lake, load_id)
    deliver_stream(
        read_record_stream(spark, lake.landing), lake, AVAILABLE_NOW
    ).awaitTermination()
    require_success(run_batch_etl(spark, lake))
    return rank_teams_with_tier(spark, lake.database)
