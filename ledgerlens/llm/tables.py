"""Helpers that several operators share: shared-folder checkpoints and parallel numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors share.

    Only a session without ``spark.checkpoint.dir`` gets one of its own, below its warehouse.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(folder or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints")
    return context.getCheckpointDir()


def checkpointed(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and keep them in the shared folder, so a lost executor costs a re-read."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def numbered(rows: DataFrame, keys: list[str], order: list[str], name: str, near: Column | None = None) -> DataFrame:
    """Add ``name``: the place of each row among those with equal ``keys``, gapless from 0.

    A key may hold most of the rows: each key is dealt over as many buckets as the
    session has shuffle partitions, rows are numbered within a bucket, and the buckets'
    sizes give the offsets.  Rows equal in ``order`` take their places in any order; rows
    equal in ``near`` get places near each other, so it must have no very common value.
    ``rows`` is read twice, so pass a checkpoint.
    """
    buckets = shuffle_partitions(rows.sparkSession)
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*(order if near is None else [near])), F.lit(buckets)).cast("int"))
    sizes = dealt.groupBy(*keys, "_bucket").agg(F.count("*").alias("_size"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*(F.col(k).alias(f"_{k}") for k in keys), F.col("_bucket").alias("_of"),
                           F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    same = F.col("_bucket") == F.col("_of")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return (dealt.withColumn("_place", F.row_number().over(within) - 1)
            .join(offsets, same)
            .withColumn(name, (F.col("_offset") + F.col("_place")).cast("long"))
            .drop("_bucket", "_place", "_of", "_offset", *(f"_{k}" for k in keys)))
