"""Structured Streaming forms of the keyed merges: player weeks and stored pages.

A file stream of feed rows is applied batch by batch with ``foreachBatch``
to an order-free, idempotent keyed merge.  Progress lives in the stream's
checkpoint folder; when a run stops after a merge but before the offset is
committed, the restart replays that batch, and replaying a batch leaves the
merged table unchanged, so there is neither loss nor double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sportsframe.sources import landing
from sportsframe.sources.tables import SCHEMAS


def file_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int):
    """A Parquet file stream over a folder, or over one file (its folder, filtered to its name)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(source)


def stream_player_weeks(
    spark: SparkSession, source: str, table_path: str, checkpoint: str,
    files_per_batch: int = 1000, schema: T.StructType | None = None,
) -> DataFrame:
    """Keep the current row per player-week as feed files arrive; returns the table at the end.

    Runs with an available-now trigger: every file present is processed in
    batches of ``files_per_batch`` files, then the query stops.
    """
    table = landing.PlayerWeekTable(spark, table_path)
    feed = file_stream(spark, source, schema or SCHEMAS["player_stats"], files_per_batch)

    def apply(batch: DataFrame, _batch_id: int) -> None:
        table.merge(batch)

    query = (feed.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return table.table().select("player_id", "season", "week", "fantasy_points_ppr",
                                "loaded_at")


def stream_stat_pages(
    spark: SparkSession, source: str, table_path: str, checkpoint: str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Keep the latest fetch per url (ties: greatest page id) current as page files arrive."""
    table = landing.PageTable(spark, table_path)
    feed = file_stream(spark, source, SCHEMAS["stat_pages"], files_per_batch)

    def apply(batch: DataFrame, _batch_id: int) -> None:
        table.merge(batch)

    query = (feed.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return table.table().select("url", "page_id", "kind", "fetched_at", "valid")
