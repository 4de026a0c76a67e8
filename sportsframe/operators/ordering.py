"""Distributed ordering: global row positions and top-k per group.

Neither operator funnels a table or a group into one task.  Global positions
use a range-partitioned sort plus per-partition counts; top-k first keeps k
candidates per (group, salt) sub-group and then k per group, so a group that
holds a large share of the rows is still ranked by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sportsframe.session import run_dir


def global_row_numbers(df: DataFrame, order: Sequence[Column], name: str = "ord") -> DataFrame:
    """Add a 1-based position of each row in the total order ``order``.

    The sort range-partitions the rows.  They are written to the shared folder
    with their partition and place in it, as sorting again could deal equal
    rows out differently.  One row per partition is counted and turned into
    offsets by a window over that tiny table, which is joined back.
    """
    placed = df.sort(*order).withColumns(
        {"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}
    )
    path = run_dir(df.sparkSession, "row-numbers")
    placed.write.parquet(path)
    placed = df.sparkSession.read.schema(placed.schema).parquet(path)
    # The local index is the id minus the partition's base (partition id << 33).
    local = placed.withColumn("_idx", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    out = local.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, F.col("_off") + F.col("_idx") + 1).drop(
        "_pid", "_mid", "_idx", "_off"
    )


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_name: str,
    salt_of: Column, salt_buckets: int = 64,
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (only those rows are returned).

    ``order`` must be a total order (end it with a unique key).  Stage one
    ranks inside (group, salt) sub-groups and keeps k rows each; stage two
    ranks the at most ``k * salt_buckets`` survivors of each group.
    """
    salted = df.withColumn("_salt", F.pmod(F.hash(salt_of), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    stage1 = salted.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k)
    w2 = Window.partitionBy(*group).orderBy(*order)
    stage2 = stage1.withColumn(rank_name, F.row_number().over(w2)).where(F.col(rank_name) <= k)
    return stage2.drop("_salt", "_r1")
