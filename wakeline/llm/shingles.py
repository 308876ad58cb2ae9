"""Jaccard self-join of documents on their sets of five-word shingles.

Two documents link when their sets' similarity reaches the threshold.  The join
is size-aware.  *Light* sets list all their subsets of the size that a partner
must share; equal subsets mean a link.  *Heavy* sets are found through inverted
lists: in an order with the most common shingles last, two linked sets share
one of their first few.  Sets are light as long as listing subsets costs less
than scanning lists.

Equal sets are one class, so copies are never paired.  Within a list, members
are first compared with one hub, then, where that left several components, with
eight more; afterwards only pairs whose members are not yet in one component
need comparing.  Those are compared inside tasks, block by block, by bitmaps of
the sets' parities: two bitmaps differ in at most as many bits as their sets
differ in shingles.  Only pairs that may link leave a task, and their whole sets
decide.  No link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from wakeline.llm.common import Scratch, components, table, whole_groups

WORDS = 5
PERCENT = 80
COMMON = 500_000
HUBS = (1, 8)
BITMAP = 1024
BLOCK = 1000
PAIRS = 100_000


def shingle_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word shingles; a shorter text is one shingle, no words none."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(codes))
    mixed = np.full(len(codes) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ codes[i:len(codes) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    mixed.sort()
    return mixed[np.concatenate([[True], mixed[1:] != mixed[:-1]])]


def parities(shingles: np.ndarray) -> np.ndarray:
    """A bitmap that tells for each range of hashes whether the set holds an odd number of them."""
    counts = np.bincount((shingles // np.uint64((1 << 64) // BITMAP)).astype(np.int64), minlength=BITMAP)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def least_overlap(n: int, m: int) -> int:
    """Shared shingles that sets of these sizes need to link."""
    return -(-PERCENT * (n + m) // (100 + PERCENT))


def first_count(n: int) -> int:
    """How many of a set's first shingles meet those of every linked set."""
    return n - -(-PERCENT * n // 100) + 1


@cache
def subset_sizes(n: int, light: int) -> tuple[int, ...]:
    """Subset sizes through which a set of ``n`` meets its partners, if one of the two is light."""
    partners = range(-(-PERCENT * n // 100), 100 * n // PERCENT + 1)
    return tuple(sorted({least_overlap(n, m) for m in partners if min(n, m) <= light}))


def light_limit(scan_cost: float) -> int:
    """Largest size whose subsets are fewer than the list entries that the set would scan."""
    n = 1
    while sum(comb(n + 1, c) for c in subset_sizes(n + 1, n + 1)) <= scan_cost * first_count(n + 1):
        n += 1
    return n


def join_keys(shingles: np.ndarray, common: np.ndarray, light: int) -> np.ndarray:
    """Keys of which two linked sets share at least one."""
    n = len(shingles)
    keys = [np.uint64(xxh3_64_intdigest(np.array(part).tobytes(), seed=c))
            for c in subset_sizes(n, light) if c for part in combinations(shingles, c)]
    if n > light:
        late = common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] == shingles if len(common) else np.zeros(n, bool)
        keys += [*np.concatenate([shingles[~late], shingles[late]])[:first_count(n)]]
    return np.array(keys, np.uint64).view(np.int64)


def common_shingles(docs: DataFrame) -> tuple[np.ndarray, float]:
    """The most frequent shingles, at most 500,000, and the mean number of sets that hold a shingle.

    Both only set the search order and its cost; they don't change what links.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 2000):
                part = batch["text"].iloc[low:low + 2000]
                every = [shingle_set(t) for t in part]
                found, counts = np.unique(np.concatenate(every), return_counts=True)
                often = counts > 1
                yield pd.DataFrame({"shingle": np.append(found[often].view(np.int64), 0), "n": np.append(counts[often], 0),
                                    "sets": np.append(np.zeros(often.sum(), np.int64), counts.sum()),
                                    "distinct": np.append(np.zeros(often.sum(), np.int64), len(found))})

    counts = docs.select("text").mapInPandas(count, "shingle long, n long, sets long, distinct long")
    counts = counts.groupBy("shingle").agg(*[F.sum(c).alias(c) for c in ("n", "sets", "distinct")])
    top = counts.orderBy(F.desc("n"), "shingle").limit(COMMON)
    rows = top.toPandas()
    total = rows[["sets", "distinct"]].sum()
    return np.sort(rows["shingle"][rows["n"] > 0].to_numpy(np.int64).view(np.uint64)), max(1.0, total["sets"] / max(1, total["distinct"]))


def similar_components(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest id reachable by links, the row's own
    included.  Rows without words link with nothing.  Rows that share an id
    count as one document; a null id links with nothing and has no component.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)
    docs = docs.select("doc_id", "text")
    common, scan_cost = common_shingles(docs)
    light = light_limit(2 * scan_cost)
    shared = spark.sparkContext.broadcast((common, light))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t) for t in batch["text"]]
            keys = [join_keys(s, *shared.value) for s in sets]
            last = np.array([k[-1] if len(k) else 0 for k in keys], np.int64).view(np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n": [len(s) for s in sets], "late": np.isin(last, shared.value[0]),
                                "set_key": [xxh3_128_digest(s.tobytes()) for s in sets], "keys": keys, "bitmap": [parities(s) for s in sets]})

    rows = scratch.save(docs.mapInPandas(describe, "doc_id long, n long, late boolean, set_key binary, keys array<long>, bitmap array<long>"))
    classes = scratch.save(rows.where("n > 0 and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("rep"), *[F.first(c).alias(c) for c in ("n", "late", "keys", "bitmap")]))
    links = similar_classes(classes, docs, scratch, light)
    groups = classes.select("set_key", "rep").join(components(links, scratch).withColumnRenamed("id", "rep"), "rep", "left").select(
        "set_key", F.coalesce("component", "rep").alias("component"))
    return rows.select("doc_id", "n", "set_key").join(groups, "set_key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def similar_classes(classes: DataFrame, docs: DataFrame, scratch: Scratch, light: int) -> DataFrame:
    """Links (``a``, ``b``) that join exactly the classes which similarity joins."""
    entries = classes.select("rep", "n", F.explode("keys").alias("key"))
    used = entries.groupBy("key").agg(F.count("*").alias("size")).where("size > 1").select("key")
    lists = scratch.save(entries.join(used, "key"))
    shared = scratch.save(classes.select("rep", "n", "late", "keys").join(lists.select("rep").distinct(), "rep"))
    links = None
    placed = lists.withColumn("component", F.col("rep"))
    for turn, count in enumerate(HUBS):
        firsts = [F.min(F.struct(F.xxhash64("rep", F.lit(turn), F.lit(i)), "rep", "n", "component")).alias(f"hub{i}") for i in range(count)]
        hubs = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), *firsts).where("low <> high")
        hubs = hubs.select("key", F.explode(F.array_distinct(F.array(*[
            F.struct(f"hub{i}.rep", f"hub{i}.n", f"hub{i}.component") for i in range(count)]))).alias("hub"))
        pairs = placed.join(hubs, "key").where(f"component <> hub.component and n * 100 >= {PERCENT} * hub.n and hub.n * 100 >= {PERCENT} * n")
        found = linked(pairs.select(F.least("rep", "hub.rep").alias("a"), F.greatest("rep", "hub.rep").alias("b")), shared, docs, scratch, light)
        if found.isEmpty():
            break
        links = found if links is None else links.union(found)
        groups = components(links, scratch).withColumnRenamed("id", "rep")
        placed = scratch.save(lists.join(groups, "rep", "left").select("key", "rep", "n", F.coalesce("component", "rep").alias("component")))
    found = linked(possible_links(placed, classes.select("rep", "bitmap")), shared, docs, scratch, light)
    scratch.drop(lists, shared)
    return found if links is None else links.union(found)


def possible_links(placed: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) that share a list, lie in different components and may be similar enough by their bitmaps.

    A long list is cut into blocks, and each pair of blocks is compared in one
    place, so no task gets a whole long list.
    """
    spans = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    mixed = placed.join(spans.where("low <> high").select("key", "blocks"), "key").join(bitmaps, "rep")
    dealt = mixed.withColumn("own", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("rep", "n", "component", "bitmap", "own", F.expr("own = with").alias("within"),
                         F.xxhash64("key", F.least("own", "with"), F.greatest("own", "with")).alias("task"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in whole_groups(batches, "task"):
            yield from near_bitmaps(batch)

    return dealt.repartition("task").sortWithinPartitions("task").mapInPandas(compare, "a long, b long")


def near_bitmaps(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Possible links among the rows of each ``task``, which stand together."""
    rep, n, component, own, within = (rows[c].to_numpy() for c in ("rep", "n", "component", "own", "within"))
    bitmaps = np.stack(rows["bitmap"].to_list()).view(np.uint64)
    task = rows["task"].to_numpy()
    starts = np.flatnonzero(np.concatenate([[True], task[1:] != task[:-1]]))
    later = np.repeat(np.append(starts[1:], len(rows)), np.diff(np.append(starts, len(rows)))) - np.arange(len(rows)) - 1
    slices = np.cumsum(later) // PAIRS
    for part in np.unique(slices):
        first = np.flatnonzero(slices == part)
        a = np.repeat(first, later[first])
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(later[first]) - later[first], later[first])
        unjoined = (component[a] != component[b]) & (within[a] | (own[a] != own[b])) & (100 * np.minimum(n[a], n[b]) >= PERCENT * np.maximum(n[a], n[b]))
        a, b = a[unjoined], b[unjoined]
        apart = np.bitwise_count(bitmaps[a] ^ bitmaps[b]).sum(1, dtype=np.int64)
        near = apart <= n[a] + n[b] - 2 * least_overlap(n[a], n[b])
        a, b = rep[a[near]], rep[b[near]]
        yield pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def linked(pairs: DataFrame, classes: DataFrame, docs: DataFrame, scratch: Scratch, light: int) -> DataFrame:
    """Those of the pairs (``a``, ``b``) whose sets are similar enough.

    First shingles come first: of the two sets, the one whose first few end
    earlier in the order lacks partners for those that the other's first few
    don't have.  A pair that lacks too many can't link.  Only the texts
    of the others are read again for their whole sets.
    """
    one, two = (classes.select(F.col("rep").alias(x), F.col("n").alias(f"{x}_n"), F.col("keys").alias(f"{x}_keys"),
                                 F.struct("late", F.try_element_at("keys", F.lit(-1)).bitwiseXOR(F.lit(-(1 << 63)))).alias(f"{x}_end")) for x in "ab")
    both = pairs.distinct().join(one, "a").join(two, "b").where("a_n * 100 >= 80 * b_n and b_n * 100 >= 80 * a_n")
    both = both.withColumn("met", F.size(F.array_intersect("a_keys", "b_keys"))).withColumn(
        "least", F.ceil(F.lit(PERCENT) * (F.col("a_n") + F.col("b_n")) / (100 + PERCENT)))
    near = both.where(f"least(a_n, b_n) <= {2 * light} or if(a_end <= b_end, size(a_keys) - met <= a_n - least, size(b_keys) - met <= b_n - least)")
    near = scratch.save(near.select("a", "b"))
    ids = near.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = scratch.save(shingle_sets(docs.join(ids, "doc_id")))
    one, two = (sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"{x}_set")) for x in "ab")
    both = near.join(one, "a").join(two, "b").withColumn("same", F.size(F.array_intersect("a_set", "b_set")))
    found = scratch.save(both.where(f"100 * same >= {PERCENT} * (size(a_set) + size(b_set) - same)").select("a", "b"))
    scratch.drop(near, sets)
    return found


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and its shingles."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": [shingle_set(t).view(np.int64) for t in batch["text"]]})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, shingles array<long>")


def near_duplicates_dropped(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest id, once.  Rows without an id stay."""
    groups = similar_components(docs)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))


def document_shingles(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return similar_components(table(spark, folder, "documents"))
