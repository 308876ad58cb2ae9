"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

A rotation is learned that turns vectors into balanced binary codes whose bits
lose as little as possible (iterative quantisation).  Similar vectors then agree
on most bits, so they share at least one of several stretches of their codes.
Each stretch is a table of buckets; vectors in one bucket are compared by their
original values.  Stretches get longer with the number of vectors, so that buckets
stay small, and rotations are added until pairs just similar enough, made from the
vectors themselves, meet nearly always.  Crowded buckets are cut into blocks, and
every pair of blocks is a task of its own, so no task gets a whole large bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.common import Scratch, components, extended, table

COSINE = 0.93
BITS = 64
SAMPLE = 20_000
RECALL = 0.97
BLOCK = 1000


def learn_rotation(sample: np.ndarray, bits: int = BITS, rounds: int = 20, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Centre and projection of unit vectors (rows) for which their signs lose least."""
    centre = sample.mean(0)
    shifted = sample - centre
    _, _, axes = np.linalg.svd(shifted, full_matrices=False)
    axes = axes[:min(bits, len(axes))].T
    reduced = shifted @ axes
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1],) * 2))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(reduced @ rotation >= 0, 1.0, -1.0).T @ reduced)
        rotation = (left @ right).T
    return centre, axes @ rotation


@dataclass
class CodeTables:
    """Rotations, each with the length of the stretches into which its codes are cut."""

    rotations: list[tuple[np.ndarray, np.ndarray, int]] = field(default_factory=list)

    def buckets(self, unit: np.ndarray, first: int = 0) -> np.ndarray:
        """Bucket numbers of each vector in each table, from rotation ``first`` on; a last stretch runs on from the code's start."""
        found = []
        for centre, projection, size in self.rotations[first:]:
            bits = (unit - centre) @ projection >= 0
            weights = 1 << np.arange(size)
            found += [bits.take(range(a, a + size), 1, mode="wrap") @ weights for a in range(0, bits.shape[1], max(1, size))]
        return np.stack(found, 1).astype(np.int64)


def learn_tables(sample: np.ndarray, count: int, cosine: float) -> CodeTables:
    """Tables for ``count`` vectors like the unit vectors of ``sample``, in which pairs of that cosine meet.

    Where a further rotation brings next to nothing, stretches get shorter; stretches of no
    bits hold all vectors, so this comes to an end.
    """
    tables, pick = CodeTables(), np.random.default_rng(7)
    one, two, three = (sample[pick.integers(0, len(sample), 2000)] for _ in range(3))
    aside = two - three
    aside -= (aside * one).sum(1, keepdims=True) * one
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    near = cosine * one + np.sqrt(1 - cosine ** 2) * aside
    near /= np.linalg.norm(near, axis=1, keepdims=True)
    size = min(max(8, int(np.log2(count)) - 2), BITS, sample.shape[1])
    missed = np.ones(len(one), bool)
    while missed.mean() > 1 - RECALL:
        turn = len(tables.rotations)
        tables.rotations.append((*learn_rotation(sample, seed=turn), size))
        still = missed & (tables.buckets(one, turn) != tables.buckets(near, turn)).all(1)
        if still.sum() > 0.95 * missed.sum():
            size -= 1
        missed = still
    return tables


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with a label and a finite vector other than zero."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where("label is not null and embedding is not null").where(~bad & F.exists("embedding", lambda x: x != 0))


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every row of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Vectors link when labels are equal and the cosine reaches ``cosine``.  Rows
    without a label, or whose vector is null, zero or not finite, link with
    nothing.  Only vectors of one length are compared; each length has its own codes,
    learned from 20,000 of its vectors at most.
    Equal vectors of one label are compared once and count as often as they occur.
    """
    scratch = Scratch(vectors.sparkSession)
    vectors = vectors.select("vec_id", "embedding", "label",
                             F.xxhash64("label", "embedding").alias("k1"), F.xxhash64("embedding", "label", F.lit(1)).alias("k2"))
    classes = scratch.save(usable(vectors).groupBy("k1", "k2").agg(
        F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding")))
    found = scratch.save(linked_in_blocks(classes, cosine))
    counts = found.where("other is null").groupBy("rep").agg(F.sum("n").alias("n"))
    groups = components(found.where("other is not null").select(F.col("rep").alias("a"), F.col("other").alias("b")), scratch)
    known = classes.select("k1", "k2", "rep", "copies").join(counts, "rep", "left").join(groups.withColumnRenamed("id", "rep"), "rep", "left")
    known = known.select("k1", "k2", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "rep").alias("component"))
    return vectors.select("vec_id", "k1", "k2").join(known, ["k1", "k2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id")).alias("component_id"))


def linked_in_blocks(classes: DataFrame, cosine: float) -> DataFrame:
    """For each class, rows with the number ``n`` of vectors linked (``other`` null), and links that span its group."""
    spark = classes.sparkSession
    sizes = classes.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n")).collect()
    learned = {}
    for size, count in sizes:
        sample = classes.where(F.size("embedding") == size).orderBy("k1").limit(SAMPLE).select("embedding").toPandas()["embedding"]
        learned[size] = learn_tables(normalised(sample), count, cosine)
    shared = spark.sparkContext.broadcast(learned)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["embedding"].map(len)):
                yield part.assign(buckets=list(shared.value[size].buckets(normalised(part["embedding"]))))

    placed = classes.select("rep", "copies", "label", "embedding").mapInPandas(
        place, extended(classes.select("rep", "copies", "label", "embedding"), buckets="array<long>"))
    entries = placed.select("*", F.size("embedding").alias("size"), F.posexplode("buckets").alias("table", "bucket"))
    keys = ["label", "size", "table", "bucket"]
    crowds = entries.groupBy(*keys).count().where("count > 1").withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int")).drop("count")
    own = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    pairs = entries.join(crowds, keys).withColumn("own", own).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = pairs.select("rep", "copies", "embedding", "buckets", "table", "own", F.xxhash64(*keys, F.least("own", "with"), F.greatest("own", "with")).alias("task"),
                         (F.col("own") == F.col("with")).alias("within"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            starts = np.flatnonzero(np.diff(batch["task"].to_numpy(), prepend=np.nan) != 0)
            rest = batch.iloc[starts[-1]:] if len(starts) else batch
            yield from groups(batch, starts)
        if rest is not None and len(rest):
            yield from groups(rest, np.array([0, len(rest)]))

    def groups(batch: pd.DataFrame, starts: np.ndarray) -> Iterator[pd.DataFrame]:
        out = [block_links(batch.iloc[a:b], cosine) for a, b in zip(starts, starts[1:], strict=False) if b - a > 1]
        if out:
            yield pd.concat(out).astype({"other": "Int64", "n": "Int64"})

    return pairs.repartition("task").sortWithinPartitions("task").mapInPandas(compare, "rep long, other long, n long")


def normalised(vectors: pd.Series) -> np.ndarray:
    unit = np.stack(vectors.to_list()).astype(float)
    unit = unit / np.abs(unit).max(1, keepdims=True)
    return unit / np.linalg.norm(unit, axis=1, keepdims=True)


def block_links(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links among the rows of one block, or between the two blocks of a pair.

    A pair that shares several buckets counts in the first of those tables only.
    """
    unit, buckets, own = normalised(rows["embedding"]), np.stack(rows["buckets"].to_list()), rows["own"].to_numpy()
    near = np.triu(unit @ unit.T >= cosine, 1)
    if not rows["within"].iloc[0]:
        near &= own[:, None] != own[None, :]
    a, b = np.nonzero(near)
    first = (buckets[a] == buckets[b]).argmax(1) == rows["table"].iloc[0] if len(a) else np.zeros(0, bool)
    a, b = a[first], b[first]
    ids, copies = rows["rep"].to_numpy(), rows["copies"].to_numpy()
    counts = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    some = np.flatnonzero(counts)
    spanning = spanning_links(a, b, len(ids))
    return pd.DataFrame({"rep": np.concatenate([ids[some], ids[spanning[:, 0]]]),
                         "other": [*[None] * len(some), *ids[spanning[:, 1]]],
                         "n": [*counts[some].astype(np.int64), *[None] * len(spanning)]})


def spanning_links(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """As few of the links as keep every group of linked rows together."""
    group, kept = np.arange(size), []
    while len(a):
        order = np.lexsort((group[b], group[a]))
        a, b = a[order], b[order]
        first = np.concatenate([[True], group[a][1:] != group[a][:-1]])
        for x, y in zip(a[first], b[first], strict=True):
            if group[x] != group[y]:
                kept.append((x, y))
                group[group == group[y]] = group[x]
        apart = group[a] != group[b]
        a, b = a[apart], b[apart]
    return np.array(kept, np.int64).reshape(-1, 2)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all vectors, with the one to keep of each."""
    found = near_vectors(table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
