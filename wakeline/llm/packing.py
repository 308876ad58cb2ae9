"""Packs tokenised documents into fixed-length sequences, as a cutting-stock problem.

Documents longer than a sequence fill whole sequences; what remains of each
document is a piece to place.  Pieces are counted by length class, and a linear
program chooses how often each pattern of classes is used so that the fewest
sequences hold all pieces.  Patterns are generated as needed: a knapsack
program finds the pattern that the current prices favour most.  The rounded
pattern counts are then dealt to the pieces by their rank within their class.
Only the histogram of classes and the patterns, whose number the classes bound,
are ever on the driver.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain, repeat
from pathlib import Path

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.llm.common import Scratch, table

END_ID = 1
LENGTH = 2048
CLASS_WIDTH = 16
GAP = 0.001
# Marks a text's first word; half of a surrogate pair, which no text can hold.
FIRST = "\ud800"
# Tokens that the tokenizer finds in a text before it splits it, with their ids.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
CACHED_WORDS = 1_000_000
PRETOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE_BETWEEN_SPACES = re.compile(r"\s \s")


class WordTokens:
    """Token ids of texts, with each word's ids kept for the next time it comes up.

    A byte-level tokenizer splits at every space that follows or precedes a
    visible character, so the ids of such stretches don't depend on what is
    around them.  A text's first word is kept under a mark of its own, as no
    space precedes it.  Texts with a space between two white-space characters, or
    with a special token, are encoded whole.  ``ranks`` is the vocabulary as a rank file: one line per
    token, its bytes in base64 and its id.
    """

    def __init__(self, ranks: str):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encoding = tiktoken.Encoding("ranks", pat_str=PRETOKENS, special_tokens=SPECIAL_TOKENS,
                                          mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def learn(self, new: list[str]) -> None:
        """Encode words not met before."""
        lists = [self.encoding.encode(w[1:] if w[:1] == FIRST else " " + w, allowed_special="all") for w in new]
        self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new)), strict=True))
        ends = np.cumsum([len(x) for x in lists], dtype=np.int64) + self.ends[-1]
        if ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(int(ends[-1]), np.uint32)])
        self.ids[self.ends[-1]:ends[-1]] = np.fromiter(chain.from_iterable(lists), np.uint32)
        self.ends = np.concatenate([self.ends, ends])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids begin and end in it."""
        if len(self.numbers) > CACHED_WORDS:
            self.clear()
        parts = [[FIRST + t] if SPACE_BETWEEN_SPACES.search(t) or any(token in t for token in SPECIAL_TOKENS) else (FIRST + t).split(" ") for t in texts]
        flat = list(chain.from_iterable(parts))
        numbers = np.fromiter(map(self.numbers.get, flat, repeat(-1)), np.int64, len(flat))
        missed = np.flatnonzero(numbers < 0).tolist()
        if missed:
            self.learn(list({flat[i]: None for i in missed}))
            numbers[missed] = [self.numbers[flat[i]] for i in missed]
        begins = self.ends[numbers]
        sizes = self.ends[numbers + 1] - begins
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(begins - ends[:-1], sizes)]
        return ids, ends[np.cumsum([0] + [len(p) for p in parts])]


@cache
def word_tokens(ranks: str) -> WordTokens:
    """One encoder for each Python worker, so words stay known from task to task."""
    return WordTokens(ranks)


def cut(docs: DataFrame, ranks: str, length: int) -> DataFrame:
    """Pieces of at most ``length`` ids of every document, each document ending with id 1.

    ``size_class`` is the length in steps of sixteen, rounded up; ``place`` numbers
    the pieces of a class within the input partition ``part``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    last = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_tokens(shared.value)
        part, counts = TaskContext.get().partitionId(), np.zeros(length + 1, np.int64)
        for batch in batches:
            rows = []
            for low in range(0, len(batch), 500):
                chunk = batch.iloc[low:low + 500]
                flat, ends = encoder.encode([t or "" for t in chunk["text"]])
                data = memoryview(flat.astype("<u4")).cast("B")
                for doc_id, a, b in zip(chunk["doc_id"], ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                    total = b - a + 1
                    for start in range(0, total, length):
                        size = min(length, total - start)
                        code = zlib.crc32(data[4 * (a + start):4 * min(a + start + size, b)])
                        if start + size == total:
                            code = zlib.crc32(last, code)
                        kind = -(-size // CLASS_WIDTH)
                        rows.append((doc_id, start, size, code, total, kind, part, counts[kind]))
                        counts[kind] += 1
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "size_class", "part", "place"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, size_class int, part int, place long")


def best_pattern(prices: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits into ``room``: its value and counts."""
    value, last = np.zeros(room + 1), np.full(room + 1, -1)
    for c in range(1, room + 1):
        fit = np.searchsorted(sizes, c, "right")
        gains = value[c - sizes[:fit]] + prices[:fit]
        value[c] = value[c - 1]
        if fit and gains.max() > value[c] + 1e-12:
            last[c] = gains.argmax()
            value[c] = gains[last[c]]
    counts, c = np.zeros(len(sizes), np.int64), room
    while c > 0:
        if last[c] >= 0 and value[c] > value[c - 1]:
            counts[last[c]] += 1
            c -= sizes[last[c]]
        else:
            c -= 1
    return value[room], counts


def pattern_counts(demand: dict[int, int], room: int, rounds: int = 3000) -> list[tuple[dict[int, int], int]]:
    """Patterns (pieces of each size) and how often to use each, placing exactly the demanded pieces.

    Column generation by the revised simplex method, until no pattern improves
    the solution or it is within a thousandth of a perfect fit.  Patterns are
    sought at prices drawn towards the pieces' sizes, which steadies the search.
    The solution is rounded
    down; the few pieces left over, fewer than the patterns can hold once, are
    placed first-fit, largest first.
    """
    sizes = np.array(sorted(s for s, n in demand.items() if n), np.int64)
    if not len(sizes):
        return []
    need = np.array([demand[s] for s in sizes], np.int64)
    columns = np.diag(room // sizes).astype(float)
    inverse = np.diag(1 / np.diag(columns))
    use = inverse @ need
    enough = (1 + GAP) * (sizes @ need) / room
    for _ in range(rounds):
        if use.sum() <= enough:
            break
        prices = inverse.sum(0)
        _, pattern = best_pattern(0.9 * sizes / room + 0.1 * prices, sizes, room)
        if prices @ pattern <= 1 + 1e-6:
            value, pattern = best_pattern(prices, sizes, room)
            if value <= 1 + 1e-6:
                break
        change = inverse @ pattern
        ratio = np.where(change > 1e-9, use / np.where(change > 1e-9, change, 1), np.inf)
        leaves = int(ratio.argmin())
        use = np.maximum(use - ratio[leaves] * change, 0)
        use[leaves] = ratio[leaves]
        columns[:, leaves] = pattern
        inverse[leaves] /= change[leaves]
        others = np.arange(len(sizes)) != leaves
        inverse[others] -= np.outer(change[others], inverse[leaves])
    out, left = [], need.copy()
    for pattern, times in zip(columns.T.astype(np.int64), np.floor(use + 1e-7).astype(np.int64), strict=True):
        used = pattern > 0
        times = min(int(times), int((left[used] // pattern[used]).min()))
        if times > 0:
            out.append(({int(s): int(n) for s, n in zip(sizes[used], pattern[used], strict=True)}, times))
            left -= pattern * times
    while left.any():
        pattern, free = {}, room
        for i in range(len(sizes) - 1, -1, -1):
            if n := min(int(left[i]), int(free // sizes[i])):
                pattern[int(sizes[i])] = n
                free -= n * int(sizes[i])
        times = min(int(left[np.searchsorted(sizes, s)]) // n for s, n in pattern.items())
        for s, n in pattern.items():
            left[np.searchsorted(sizes, s)] -= n * times
        out.append((pattern, times))
    return out


def slots(patterns: list[tuple[dict[int, int], int]]) -> pd.DataFrame:
    """For each class, which ranks each pattern takes: ranks from ``first`` on, ``each`` to a sequence from ``sequence`` on."""
    rows, taken, sequence = [], {}, 0
    for pattern, times in patterns:
        for size, each in pattern.items():
            first = taken.get(size, 0)
            rows.append((size, first, first + each * times, each, sequence))
            taken[size] = first + each * times
        sequence += times
    return pd.DataFrame(rows, columns=["size_class", "first", "end", "each", "sequence"])


def pack(docs: DataFrame, ranks: str, length: int = LENGTH) -> DataFrame:
    """Place every id of ``docs`` (``doc_id``, ``text``) in sequences of at most ``length`` ids.

    ``length`` is a multiple of sixteen.  Returns one row per piece: doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id, offset.  A null or empty text is the single id 1;
    rows with equal ids are packed as separate documents.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)
    pieces = scratch.save(cut(docs, ranks, length))
    counts = scratch.save(pieces.groupBy("size_class", "part").agg(F.count("*").alias("n")))
    demand = {r["size_class"]: r["n"] for r in counts.groupBy("size_class").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("size_class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("size_class", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    ranked = pieces.join(offsets, ["size_class", "part"]).withColumn("rank", F.col("earlier") + F.col("place"))
    plan = spark.sparkContext.broadcast(
        {size: rows.sort_values("first") for size, rows in slots(pattern_counts(demand, length // CLASS_WIDTH)).groupby("size_class")})

    @F.pandas_udf("long")
    def sequence_of(size: pd.Series, rank: pd.Series) -> pd.Series:
        out = np.zeros(len(size), np.int64)
        for s in size.unique():
            rows, mine = plan.value[s], (size == s).to_numpy()
            r = rank.to_numpy()[mine]
            at = np.searchsorted(rows["end"].to_numpy(), r, "right")
            out[mine] = rows["sequence"].to_numpy()[at] + (r - rows["first"].to_numpy()[at]) // rows["each"].to_numpy()[at]
        return pd.Series(out)

    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "size_class", "rank").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranked.withColumn("sequence_id", sequence_of("size_class", "rank"))
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(inside), F.lit(0)).alias("offset"))


def byte_tokenizer(folder: str | None = None) -> str:
    """The byte-level vocabulary's rank file from ``folder``, by default the one that TOKENIZER_DIR names.

    It gives the same ids as ``byte_bpe_50k.json`` beside it.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_text(encoding="utf-8")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 ids."""
    return pack(table(spark, folder, "documents"), byte_tokenizer())
