"""Removal of long passages that occur more than once in the corpus.

A passage is any run of 200 bytes.  Every such window is filed under the
smallest hash among the 100-byte strings it holds, so equal windows meet under
one key, and neighbouring windows of a text mostly share theirs and travel as
one segment.  Keys that occur once are dropped at once, and equal segments are
one.  Where a key has different segments, one text of each is dealt to shards by
key, and each shard finds its repeated windows in a suffix array built by
induced sorting.  Keys with very many
different segments, such as the edges of a phrase that a large part of the
corpus contains, are divided: their segments are filed again under the smallest
hash among longer strings, which parts most of them, and so on up to whole
windows, where equal keys mean equal windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from xxhash import xxh3_64_intdigest

from wakeline.llm.common import Scratch, table, whole_groups
from wakeline.llm.suffixes import repeated_windows

WINDOW = 200
# Lengths of the strings whose smallest hash is a key; each divides the crowded keys of the one before.
INNER = (100, 150, 175, 190, WINDOW)
LONGEST = 128
CROWDED = 200
BASE = 0x9E3779B97F4A7C15 | 1


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    up, down = np.full(count, BASE, np.uint64), np.full(count, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def segments(data: np.ndarray, up: np.ndarray, down: np.ndarray, inner: int = INNER[0]) -> tuple[np.ndarray, ...]:
    """First window, number of windows and key of each segment of a text of at least 200 bytes.

    A key is the smallest hash among the strings of ``inner`` bytes in a window.
    The last array says whether the key's string occurs twice in the text, so
    that the segment may repeat itself.
    """
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    low = (sums[inner:] - sums[:-inner]) * down[:len(data) - inner + 1]
    low ^= low >> np.uint64(32)
    low *= np.uint64(0xD6E8FEB86659FD93)
    low ^= low >> np.uint64(32)
    every = np.sort(low)
    twice = every[1:][every[1:] == every[:-1]]
    reach, need = 1, WINDOW - inner + 1
    while reach < need:
        step = min(reach, need - reach)
        low = np.minimum(low[:-step], low[step:])
        reach += step
    begins = np.concatenate([[0], np.flatnonzero(low[1:] != low[:-1]) + 1])
    sizes = np.diff(begins, append=len(low))
    if sizes.max() > LONGEST:
        parts = -(-sizes // LONGEST)
        within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        ends = np.repeat(begins + sizes, parts)
        begins = np.repeat(begins, parts) + within * LONGEST
        sizes = np.minimum(ends - begins, LONGEST)
    keys = low[begins]
    return begins, sizes, keys.view(np.int64), np.isin(keys, twice) if len(twice) else np.zeros(len(keys), bool)


@F.pandas_udf(BinaryType())
def packed(texts: pd.Series) -> pd.Series:
    """Texts, given as bytes, compressed for the way through a shuffle."""
    press = zstandard.ZstdCompressor(level=3)
    return texts.map(press.compress)


def unpacked(bodies: pd.Series) -> list[bytes]:
    open_up = zstandard.ZstdDecompressor()
    return [open_up.decompress(body) for body in bodies]


def filed_segments(docs: DataFrame, inner: int) -> DataFrame:
    """``row_key``, a ``digest`` of the bytes, and what ``segments`` gives, for every segment of every text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        up, down = powers(1 << 16)
        for batch in batches:
            found, digests = [], []
            for row_key, text in zip(batch["row_key"], batch["text"], strict=True):
                if len(text) >= WINDOW:
                    if len(text) > len(up):
                        up, down = powers(2 * len(text))
                    first, windows, key, twice = segments(np.frombuffer(text, np.uint8), up, down, inner)
                    found.append((np.full(len(first), row_key), first, windows, key, twice))
                    view = memoryview(text)
                    digests += [xxh3_64_intdigest(view[a:b]) for a, b in zip(first.tolist(), (first + windows + WINDOW - 1).tolist(), strict=True)]
            if found:
                columns = map(np.concatenate, zip(*found, strict=True))
                yield pd.DataFrame(dict(zip(("row_key", "first", "windows", "key", "twice"), columns, strict=True))).assign(
                    digest=np.array(digests, np.uint64).view(np.int64))

    return docs.mapInPandas(run, "row_key long, digest long, key long, first int, windows int, twice boolean")


def cut_segments(docs: DataFrame) -> DataFrame:
    """The bytes of the segments listed in ``places``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(p["key"], p["digest"], text[p["first"]:p["first"] + p["windows"] + WINDOW - 1])
                    for text, places in zip(unpacked(batch["packed"]), batch["places"], strict=True) for p in places]
            if rows:
                yield pd.DataFrame(rows, columns=["key", "digest", "body"])

    return docs.mapInPandas(run, "key long, digest long, body binary")


def runs(flags: np.ndarray) -> list[dict]:
    """Stretches that flagged windows cover: start and end in bytes."""
    at = np.flatnonzero(flags)
    if not len(at):
        return []
    breaks = np.flatnonzero(np.diff(at) > WINDOW)
    return [{"start": int(a), "end": int(b) + WINDOW} for a, b in zip(at[np.append(0, breaks + 1)], at[np.append(breaks, -1)], strict=True)]


def repeated_in_shards(distinct: DataFrame) -> DataFrame:
    """The repeated stretches of segments (``key``, ``digest``, ``body``), found by suffix arrays."""

    def flagged(part: pd.DataFrame) -> pd.DataFrame:
        sizes = part["body"].str.len().to_numpy()
        begins = np.cumsum(sizes) - sizes
        counts = sizes - WINDOW + 1
        valid = np.arange(counts.sum()) + np.repeat(begins - np.cumsum(counts) + counts, counts)
        found = repeated_windows(np.frombuffer(b"".join(part["body"]), np.uint8), valid, WINDOW)
        return pd.DataFrame({"key": part["key"], "digest": part["digest"], "spans": [runs(f) for f in np.split(found, np.cumsum(counts)[:-1])]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from map(flagged, whole_groups(batches, "key"))

    return distinct.repartition("key").sortWithinPartitions("key").select("key", "digest", "body").mapInPandas(
        run, "key long, digest long, spans array<struct<start: int, end: int>>")


def repeated_spans(docs: DataFrame, scratch: Scratch, level: int = 0) -> DataFrame:
    """Repeated stretches of each text: ``row_key`` and ``spans`` in bytes, possibly overlapping.

    ``docs`` has ``row_key`` (a number for each different row) and ``text`` as
    bytes.  The segments of a crowded key are texts of the next level.
    """
    filed = scratch.save(filed_segments(docs, INNER[level]))
    often = filed.groupBy("key").agg(F.count("*").alias("n"), F.max("twice").alias("twice")).where("n > 1 or twice").select("key")
    shared = scratch.save(filed.join(often, "key"))
    scratch.drop(filed)
    distinct = scratch.save(shared.groupBy("key", "digest").agg(
        F.count("*").alias("copies"), F.max("twice").alias("twice"), F.min(F.struct("row_key", "first", "windows")).alias("place")))
    crowds = distinct.groupBy("key").agg(F.count("*").alias("n"), F.max("twice").alias("twice")).where("n > 1 or twice").select("key", "n")
    places = distinct.drop("twice").join(crowds.select("key"), "key").groupBy("place.row_key").agg(
        F.collect_list(F.struct("key", "digest", "place.first", "place.windows")).alias("places"))
    bodies = scratch.save(cut_segments(docs.select("row_key", packed("text").alias("packed")).join(places, "row_key").select("packed", "places")).join(crowds, "key"))
    whole = F.array(F.struct(F.lit(0).alias("start"), (F.col("place.windows") + WINDOW - 1).alias("end")))
    found = distinct.where("copies > 1").select("key", "digest", whole.alias("spans"))
    crowded = bodies.where(F.col("n") > CROWDED).select("key", F.col("digest").alias("row_key"), F.col("body").alias("text"))
    if level + 1 == len(INNER) or crowded.isEmpty():
        found = found.union(repeated_in_shards(bodies))
    else:
        finer = scratch.save(repeated_spans(crowded.select("row_key", "text"), scratch, level + 1))
        found = found.union(repeated_in_shards(bodies.where(F.col("n") <= CROWDED))).union(
            crowded.select("key", "row_key").join(finer, "row_key").select("key", "row_key", "spans"))
    placed = shared.select("row_key", "first", "key", "digest").join(found, ["key", "digest"]).select("row_key", "first", F.explode("spans").alias("span"))
    return placed.groupBy("row_key").agg(F.collect_set(F.struct(
        (F.col("first") + F.col("span.start")).alias("start"), (F.col("first") + F.col("span.end")).alias("end"))).alias("spans"))


def merged(spans) -> list[tuple[int, int]]:
    """Spans in order, overlapping and touching ones joined."""
    out: list[tuple[int, int]] = []
    for a, b in sorted((s["start"], s["end"]) for s in spans) if spans is not None else ():
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, kept bytes and removed spans of every row of ``docs`` (``doc_id``, ``text``).

    Each byte that a repeated window covers goes, in every place where the
    window occurs.  A null text counts as empty; equal rows repeat each other.
    """
    scratch = Scratch(docs.sparkSession)
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"), F.xxhash64("doc_id", "text").alias("row_key"))
    spans = repeated_spans(keyed.select("row_key", "text"), scratch)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, found in zip(unpacked(batch["packed"]), map(merged, batch["spans"]), strict=True):
                edges = [0, *[x for span in found for x in span], len(text)]
                rows.append((b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)), [{"start": a, "end": b} for a, b in found]))
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "kept": [k for k, _ in rows], "removed": [r for _, r in rows]})

    return keyed.select("doc_id", "row_key", packed("text").alias("packed")).join(spans, "row_key", "left").select("doc_id", "packed", "spans").mapInPandas(
        cut, "doc_id long, kept binary, removed array<struct<start: long, end: long>>")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What the removal of repeated passages takes from every document, and a digest of what stays."""
    found = without_repeats(table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", (F.length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
