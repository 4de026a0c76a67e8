"""Landing feeds into stored tables: validation with quarantine, keyed merges, stage checkpoints.

Every write appends to a folder the caller names, normally below the shared
``spark.checkpoint.dir``; nothing already written is replaced or removed.
Spark's commit protocol moves the files of a write into place when its job has
finished, so a run that stops midway adds nothing.  What replaces older rows is
decided on reading: a season by its latest write, a key by its latest row.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sportsframe.functions.teams import canonical_team
from sportsframe.sources.pages import latest_fetch, page_structure_ok

PLAYER_KEY = ["player_id", "season", "week"]
# Partition columns of stored stages: the season, and when its rows were written.
STAGE_PARTS = T.StructType([T.StructField("season_part", T.LongType()), T.StructField("written", T.LongType())])


# ------------------------------------------------------------------ stages by season

def append_seasons(df: DataFrame, path: str, season_col: str = "season") -> None:
    """Store rows partitioned by season and time of writing."""
    df.withColumns({"season_part": F.col(season_col).cast("long"), "written": F.lit(time.time_ns())}).write.mode(
        "append").partitionBy("season_part", "written").parquet(path)


def read_latest_seasons(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every season's rows as last written; seasons that a later write left out stay."""
    rows = spark.read.schema(T.StructType(schema.fields + STAGE_PARTS.fields)).parquet(path)
    latest = rows.groupBy(F.col("season_part").alias("_season")).agg(F.max("written").alias("_written"))
    same = F.col("season_part").eqNullSafe(F.col("_season")) & (F.col("written") == F.col("_written"))
    return rows.join(F.broadcast(latest), same, "left_semi").select(*schema.names)  # one row per season


def checkpoint_stage(df: DataFrame, path: str, partition_by: str = "season") -> DataFrame:
    """Save a stage by season and read it back; a rerun replaces only the seasons in ``df``."""
    append_seasons(df, path, partition_by)
    return read_latest_seasons(df.sparkSession, path, df.schema)


# ------------------------------------------------------------------ weekly player feed

def player_row_problem(df: DataFrame) -> Column:
    """The first reason a feed row is invalid, or null for a valid row."""
    week, stype = F.col("week"), F.col("season_type")
    return (
        F.when(F.col("player_id").isNull() | F.col("season").isNull() | week.isNull(),
               F.lit("missing key"))
        .when(~week.between(1, 22), F.lit("week out of range"))
        .when(~(((week <= 18) & (stype == "REG")) | ((week >= 19) & (stype == "POST")))
              | stype.isNull(), F.lit("season type does not match week"))
        .when(canonical_team("recent_team").isNull(), F.lit("unknown team"))
    )


def land_player_stats(raw: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Land valid feed rows by season and quarantine invalid ones with a reason.

    Returns the landed table: every season as last landed.  ``written`` tells
    the runs apart in the quarantine.  Rows are gathered by season before they
    are sorted for the write: a file split of a well compressed feed holds
    millions of rows of all seasons, too many for one task to sort in memory.
    """
    checked = raw.withColumn("_problem", player_row_problem(raw))
    valid = checked.where(F.col("_problem").isNull()).drop("_problem").withColumns({
        "team": canonical_team("recent_team"), "opponent": canonical_team("opponent_team"),
    })
    bad = checked.where(F.col("_problem").isNotNull()).withColumnRenamed("_problem", "reason")
    bad.withColumn("written", F.lit(time.time_ns())).write.mode("append").parquet(quarantine_path)
    return checkpoint_stage(valid.hint("rebalance", "season"), table_path)


# ------------------------------------------------------------------ keyed merges

class MergedTable:
    """A stored table that merges append to; readers reduce its rows to one per key.

    A merge writes only its own rows, so its cost follows the batch and not the
    table.  The reduction does not depend on the order of the rows or on
    repeats, so batches may arrive in any order or twice.
    """

    schema: str

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def append(self, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.path)

    def rows(self) -> DataFrame:
        """Every stored row."""
        self.append(self.spark.createDataFrame([], self.schema))  # readable before the first merge
        return self.spark.read.schema(self.schema).parquet(self.path)


class PlayerWeekTable(MergedTable):
    """The current row of each player-week and how many distinct rows were seen for it.

    Every distinct feed row is one stored row with its fingerprint, so a key
    with very many corrections is spread over tasks like any other rows.
    """

    schema = ("player_id string, season int, week int, fantasy_points_ppr double, loaded_at timestamp_ntz, "
              "fingerprint long")

    def merge(self, batch: DataFrame) -> None:
        # Null flags go into the fingerprint: the hash skips nulls, so without them two rows
        # that differ only in which column is null would collide.
        fp = F.xxhash64(*[F.col(c) for c in batch.columns],
                        *[F.col(c).isNull() for c in batch.columns])
        self.append(batch.select(*PLAYER_KEY, "fantasy_points_ppr", "loaded_at", fp.alias("fingerprint")))

    def compacted(self, path: str) -> PlayerWeekTable:
        """The same table with each distinct row stored once, at a new path."""
        new = PlayerWeekTable(self.spark, path)
        new.append(self.rows().dropDuplicates([*PLAYER_KEY, "fingerprint"]))
        return new

    def table(self) -> DataFrame:
        """Latest load per key; ties take the greatest points, nulls last."""
        points = F.col("fantasy_points_ppr")
        best = self.rows().dropDuplicates([*PLAYER_KEY, "fingerprint"]).groupBy(*PLAYER_KEY).agg(
            F.max(F.struct("loaded_at", points.isNotNull().alias("known"), points)).alias("_b"),
            F.count(F.lit(1)).alias("versions"))
        return best.select(*PLAYER_KEY, "_b.fantasy_points_ppr", "_b.loaded_at", "versions")


# ------------------------------------------------------------------ stored pages

PAGE_COLUMNS = ["url", "page_id", "kind", "season", "week", "season_type", "fetched_at", "valid"]


def judged_pages(pages: DataFrame) -> DataFrame:
    """Page metadata with a validity flag for the structure its kind expects.

    The flag is computed beside the scan, so the HTML itself is never shuffled.
    """
    return pages.withColumn("valid", page_structure_ok("kind", "html")).select(*PAGE_COLUMNS)


class PageTable(MergedTable):
    """The latest fetch of each url, whatever season or kind its fetches name."""

    schema = ("url string, page_id long, kind string, season int, week int, season_type string, "
              "fetched_at timestamp_ntz, valid boolean")

    def merge(self, batch: DataFrame) -> None:
        self.append(judged_pages(batch))

    def compacted(self, path: str) -> PageTable:
        """The same table without replaced fetches, at a new path."""
        new = PageTable(self.spark, path)
        new.append(self.table())
        return new

    def table(self) -> DataFrame:
        return latest_fetch(self.rows()).select(*PAGE_COLUMNS)


def land_stat_pages(pages: DataFrame, path: str) -> DataFrame:
    """Land pages incrementally: only pages whose ids the table lacks are added to it.

    ``path`` holds the ``table``, which is also the record of processed pages,
    and ``quarantine``: after each run, the number of invalid current pages per
    kind.  A run that stops midway is simply repeated by the next one.
    """
    table = PageTable(pages.sparkSession, f"{path}/table")
    table.append(judged_pages(pages).join(table.rows().select("page_id"), "page_id", "left_anti").select(
        *PAGE_COLUMNS))
    invalid = table.table().where(~F.col("valid")).groupBy("kind").agg(F.count(F.lit(1)).alias("invalid_pages"))
    invalid.withColumn("written", F.lit(time.time_ns())).write.mode("append").parquet(f"{path}/quarantine")
    return table.table()
