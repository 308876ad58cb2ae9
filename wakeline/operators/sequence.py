"""Per-key ordered computations that never sort a whole key in one task.

A window partitioned by vessel alone puts a vessel's whole track in one
task.  The helpers here cut each key's rows into ordered blocks and make
every window exact across block edges:

* ``with_position``: a 0-based position of each row in its key's order.
  Rows are numbered inside (key, bucket) blocks of an order-compatible
  bucket, and each block's offset is a running sum over the block counts,
  a table with one row per block.
* ``neighbour_window``: row frames (k rows before / after) evaluated in
  fixed-size position blocks, each block given copies of the k rows on
  either side of it.
* ``range_window``: value-range frames looking back at most ``reach`` in a
  numeric order value, evaluated in buckets wider than ``reach`` that each
  receive copies of the previous bucket's last ``reach``.
* ``running_sum``: a running total along the position, from block sums.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POSITION_BLOCK = 4096


def with_position(
    df: DataFrame, key: str, order: Sequence[Column], bucket: Column, name: str = "pos"
) -> DataFrame:
    """Add ``name``: the row's 0-based position in its key's ``order``.

    ``bucket`` must be non-decreasing along ``order`` within a key (for
    example the day of a time that leads the order).
    """
    b = df.withColumn("__bkt", bucket)
    rn = F.row_number().over(Window.partitionBy(key, "__bkt").orderBy(*order)) - 1
    numbered = b.withColumn("__rn", rn)
    counts = numbered.groupBy(key, "__bkt").agg(F.count(F.lit(1)).alias("__cnt"))
    before = Window.partitionBy(key).orderBy("__bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, "__bkt", F.coalesce(F.sum("__cnt").over(before), F.lit(0)).alias("__off"))
    out = numbered.join(offsets.hint("shuffle_hash"), [key, "__bkt"], "left")
    return out.withColumn(name, (F.col("__off") + F.col("__rn")).cast("long")).drop("__bkt", "__rn", "__off")


def neighbour_window(
    df: DataFrame,
    key: str,
    pos: str,
    before: int,
    after: int,
    compute: Callable[[Window], list[Column]],
    block: int = POSITION_BLOCK,
) -> DataFrame:
    """Evaluate ``compute(window)`` with the window framed by position.

    ``compute`` receives ``Window.partitionBy(...).orderBy(pos)`` (callers add
    their own row frames within ``before``/``after``) and returns aliased
    columns to add.  Rows of the neighbouring blocks within reach are
    copied in as context and dropped afterwards, so every frame is exact.
    """
    if before > block or after > block:
        raise ValueError("frame reach must not exceed the block size")
    blk = F.floor(F.col(pos) / F.lit(block)).cast("long")
    off = F.pmod(F.col(pos), F.lit(block))
    home = df.withColumn("__blk", blk).withColumn("__home", F.lit(True))
    parts = [home]
    if before > 0:
        parts.append(home.where(off >= block - before).withColumn("__blk", blk + 1).withColumn("__home", F.lit(False)))
    if after > 0:
        parts.append(home.where(off < after).withColumn("__blk", blk - 1).withColumn("__home", F.lit(False)))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    w = Window.partitionBy(key, "__blk").orderBy(pos)
    return stacked.select("*", *compute(w)).where(F.col("__home")).drop("__blk", "__home")


def range_window(
    df: DataFrame,
    key: str,
    value: Column,
    reach: int,
    width: int,
    compute: Callable[[Window], list[Column]],
) -> DataFrame:
    """Evaluate ``compute(window)`` over value-range frames that look back at most ``reach``.

    ``value`` is a non-null integer order value (e.g. microseconds or an id).
    The window handed to ``compute`` is partitioned by (key, bucket of
    ``width``) and ordered by the value; callers add ``rangeBetween`` frames
    reaching back no further than ``reach``.  Rows in the last ``reach`` of a
    bucket are copied into the next bucket as context.
    """
    if reach > width:
        raise ValueError("reach must not exceed the bucket width")
    v = df.withColumn("__v", value)
    bkt = F.floor(F.col("__v") / F.lit(width)).cast("long")
    home = v.withColumn("__b", bkt).withColumn("__home", F.lit(True))
    ctx = home.where(F.col("__v") - F.col("__b") * F.lit(width) >= F.lit(width - reach)).withColumn(
        "__b", F.col("__b") + 1
    ).withColumn("__home", F.lit(False))
    stacked = home.unionByName(ctx)
    w = Window.partitionBy(key, "__b").orderBy("__v")
    return stacked.select("*", *compute(w)).where(F.col("__home")).drop("__b", "__home", "__v")


def running_sum(
    df: DataFrame, key: str, pos: str, value: Column, name: str, block: int = POSITION_BLOCK
) -> DataFrame:
    """Add ``name``: the sum of ``value`` from the key's first row through this row.

    Nulls are skipped.  Sums run inside position blocks and each block adds
    the total of the blocks before it.
    """
    b = df.withColumn("__blk", F.floor(F.col(pos) / F.lit(block)).cast("long")).withColumn("__val", value)
    inside = Window.partitionBy(key, "__blk").orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    local = b.withColumn("__loc", F.coalesce(F.sum("__val").over(inside), F.lit(0)))
    totals = b.groupBy(key, "__blk").agg(F.coalesce(F.sum("__val"), F.lit(0)).alias("__tot"))
    prior = Window.partitionBy(key).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, "__blk", F.coalesce(F.sum("__tot").over(prior), F.lit(0)).alias("__off"))
    out = local.join(offsets.hint("shuffle_hash"), [key, "__blk"], "left")
    return out.withColumn(name, F.col("__off") + F.col("__loc")).drop("__blk", "__val", "__loc", "__off")


def with_adjacent(
    df: DataFrame, key: str, bucket: Column, order: Column, value: Column, name: str, forward: bool = False
) -> DataFrame:
    """Add ``name``: the struct ``value`` of the preceding row of the key (``forward``: of the following one), else null.

    ``order`` is one comparable column, usually a struct, and ``bucket`` must be
    non-decreasing along it.  Rows are only sorted inside buckets; at a bucket's
    edge the value comes from the nearest bucket that has rows.
    """
    step, edge = (F.lead, F.min_by) if forward else (F.lag, F.max_by)
    b = df.withColumn("__bkt", bucket).withColumn("__order", order).withColumn("__value", value)
    edges = b.groupBy(key, "__bkt").agg(edge("__value", "__order").alias("__edge"))
    carried = edges.select(key, "__bkt", step("__edge").over(Window.partitionBy(key).orderBy("__bkt")).alias("__carried"))
    inside = step("__value").over(Window.partitionBy(key, "__bkt").orderBy("__order"))
    out = b.withColumn("__inside", inside).join(carried.hint("shuffle_hash"), [key, "__bkt"], "left")
    return out.select(*df.columns, F.coalesce("__inside", "__carried").alias(name))


def with_neighbours(df: DataFrame, key: str, bucket: Column, order: Column, value: Column, before: str, after: str) -> DataFrame:
    """Both directions of ``with_adjacent`` at once: each row is shuffled and sorted once, not twice."""
    b = df.withColumn("__bkt", bucket).withColumn("__order", order).withColumn("__value", value)
    edges = b.groupBy(key, "__bkt").agg(F.min_by("__value", "__order").alias("__head"), F.max_by("__value", "__order").alias("__tail"))
    buckets, inside = Window.partitionBy(key).orderBy("__bkt"), Window.partitionBy(key, "__bkt").orderBy("__order")
    carried = edges.select(key, "__bkt", F.lag("__tail").over(buckets).alias("__earlier"), F.lead("__head").over(buckets).alias("__later"))
    out = b.select("*", F.lag("__value").over(inside).alias("__lag"), F.lead("__value").over(inside).alias("__lead"))
    out = out.join(carried.hint("shuffle_hash"), [key, "__bkt"], "left")
    return out.select(*df.columns, F.coalesce("__lag", "__earlier").alias(before), F.coalesce("__lead", "__later").alias(after))


def with_latest(
    df: DataFrame, key: str, bucket: Column, order: Column, value: Column, name: str, forward: bool = False
) -> DataFrame:
    """Add ``name``: the last non-null ``value`` before the row in its key's order (``forward``: the first after it), else null.

    ``order`` and ``bucket`` are those of ``with_adjacent``.  Rows are only sorted inside
    buckets; buckets hand on the value nearest to their edge.
    """
    edge, toward = (F.min_by, F.desc) if forward else (F.max_by, F.asc)
    b = df.withColumn("__bkt", bucket).withColumn("__order", order).withColumn("__value", value)

    def nearest(c: str, w: Window, by: str) -> Column:
        return F.last(c, ignorenulls=True).over(w.orderBy(toward(by)).rowsBetween(Window.unboundedPreceding, -1))

    known = F.when(F.col("__value").isNotNull(), F.col("__order"))
    edges = b.groupBy(key, "__bkt").agg(edge("__value", known).alias("__edge"))
    carried = edges.select(key, "__bkt", nearest("__edge", Window.partitionBy(key), "__bkt").alias("__carried"))
    out = b.withColumn("__inside", nearest("__value", Window.partitionBy(key, "__bkt"), "__order")).join(carried.hint("shuffle_hash"), [key, "__bkt"], "left")
    return out.select(*df.columns, F.coalesce("__inside", "__carried").alias(name))
