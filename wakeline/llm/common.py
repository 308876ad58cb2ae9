"""What the corpus jobs share: table reading, scratch tables, folds and components."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from wakeline.session import checkpoint_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Scratch:
    """Parquet copies of intermediate tables in the cluster's shared checkpoint folder.

    Later steps read the copy, so a lost executor costs one step at most.
    ``drop`` removes copies that no result needs any more; it only knows
    folders that this object has written.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
        self.paths: dict[int, str] = {}

    def save(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{len(self.paths)}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(out)] = path
        self._keep = getattr(self, "_keep", []) + [out]
        return out

    def drop(self, *tables: DataFrame) -> None:
        for df in tables:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths.pop(id(df)))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def numbered(rows: DataFrame, scratch: Scratch, group: str, *order: str) -> DataFrame:
    """Adds ``rank``, each row's place (from 0) in its group, and ``size``, the group's number of rows.

    Rows are dealt by ranges of the whole order and numbered inside each range, so a
    group of any size is spread over many tasks; only the ranges' row counts are summed up.
    """
    place = scratch.save(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33).alias("part")
    runs = place.groupBy(group, part).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    runs = runs.select(group, "part", (F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    return place.withColumn("part", part).join(runs, [group, "part"]).select(*rows.columns, (F.col("place") + F.col("shift")).alias("rank"), "size")


def whole_groups(batches: Iterator[pd.DataFrame], column: str) -> Iterator[pd.DataFrame]:
    """The rows of ``batches``, which are sorted by ``column``, cut anew so that no group of equal values is divided."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = int(np.searchsorted(batch[column].to_numpy(), batch[column].iloc[-1])) if len(batch) else 0
        if last:
            yield batch.iloc[:last]
        rest = batch.iloc[last:]
    if rest is not None and len(rest):
        yield rest


def extended(df: DataFrame, **types: str) -> StructType:
    """The schema of ``df`` with further columns, given by name and type."""
    return StructType([*df.schema, *[StructField(name, DataType.fromDDL(kind)) for name, kind in types.items()]])


def in_fold(column: str, folds: int, fold: int):
    """Whether crc32 of the id as text leaves ``fold`` modulo ``folds``; false for a null id."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % folds == fold, F.lit(False))


def components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Smallest reachable id of every node of an undirected graph.

    ``edges`` has two long columns, ``a`` and ``b``.  Returns ``id`` and
    ``component`` for each node that an edge touches.  Each round links every
    node's larger neighbours, then its smaller ones, to the smallest id seen,
    until all nodes hang on their component's smallest id.  Only minima are
    aggregated, so a node with very many links is never gathered in one task.
    """
    now = scratch.save(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = now.select("a", "b").union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a")
        small = small.select("a", F.col("low").alias("b")).union(small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
        after = scratch.save(small.distinct())
        state = after.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        scratch.drop(now)
        now = after
        if state == before:
            break
        before = state
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
