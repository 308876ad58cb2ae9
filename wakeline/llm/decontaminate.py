"""Benchmark passages in documents, by pigeonhole pieces and bit-parallel edit distance.

A passage matches an item within ``k`` edits only if at least one of ``k + 1``
pieces of the item occurs in it unchanged.  One automaton finds all pieces of
all items in a single pass over a text; around each hit Myers' bit-vector
algorithm finds the best match of the whole item.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.common import table

BLOCK_CHARS = 4_000_000


def normal(text: str | None) -> str:
    """Text as compared: lower case, each run of white space one space."""
    return " ".join((text or "").lower().split())


def edit_budget(size: int, share: float) -> int:
    return int(size * share)


def best_match(item: str, text: str, masks: dict[str, int] | None = None) -> tuple[int, int]:
    """Smallest edit distance of ``item`` to any part of ``text``, and the end of the first such part."""
    masks = masks or item_masks(item)
    size = len(item)
    full, top = (1 << size) - 1, 1 << (size - 1)
    plus, minus, score = full, 0, size
    best, end = size, 0
    get = masks.get
    for i, c in enumerate(text, 1):
        match = get(c, 0)
        vertical = match | minus
        across = (((match & plus) + plus) ^ plus) | match
        up = minus | ~(across | plus) & full
        down = plus & across
        if up & top:
            score += 1
        elif down & top:
            score -= 1
            if score < best:
                best, end = score, i
        up = up << 1 & full
        plus = (down << 1 | ~(vertical | up)) & full
        minus = up & vertical
    return best, end


def item_masks(item: str) -> dict[str, int]:
    masks: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        masks[c] |= 1 << i
    return dict(masks)


class PassageFinder:
    """Finds items, given as (id, text), in texts within ``share`` of their length in edits.

    The pigeonhole rule holds at every scale: of an item's pieces, some group of
    ``m`` neighbours has fewer than ``m`` edits, for m = 1, 2, 4 and so on up to
    the whole.  A piece hit is therefore checked against ever larger groups and
    dropped at the first that fails, mostly after a few characters.  Items
    without text match nothing.
    """

    def __init__(self, items: list[tuple[int, str]], share: float):
        self.items = [(i, t, edit_budget(len(t), share)) for i, t in ((i, normal(t)) for i, t in items) if t]
        self.masks: dict[tuple[int, int, int], dict[str, int]] = {}
        self.automaton = ahocorasick.Automaton()
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for n, (_, text, k) in enumerate(self.items):
            for j in range(k + 1):
                pieces[text[self.cut(n, j):self.cut(n, j + 1)]].append((n, j))
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        if pieces:
            self.automaton.make_automaton()

    def cut(self, n: int, j: int) -> int:
        """Where piece ``j`` of item ``n`` begins."""
        _, text, k = self.items[n]
        return len(text) * j // (k + 1)

    def half_intact(self, n: int, j: int, text: str, start: int) -> bool:
        """Whether half of piece ``j`` stands near its place, as it must if the piece has one edit at most."""
        a, b = self.cut(n, j), self.cut(n, j + 1)
        item, middle, near = self.items[n][1], (a + b) // 2, text[max(0, start + a - 2):max(0, start + b + 2)]
        return item[a:middle] in near or item[middle:b] in near

    def distance(self, n: int, first: int, end: int, text: str, start: int) -> int:
        """Fewest edits of pieces ``first`` to ``end`` of an item that would begin at ``start`` in the text."""
        a, b = self.cut(n, first), self.cut(n, end)
        part, slack = self.items[n][1][a:b], self.items[n][2]
        slack = min(slack, 2 * (end - first))
        if (masks := self.masks.get((n, first, end))) is None:
            masks = self.masks[n, first, end] = item_masks(part)
        return best_match(part, text[max(0, start + a - slack):max(0, start + b + slack)], masks)[0]

    def find(self, text: str | None) -> list[tuple[int, int]]:
        """(item id, fewest edits) of every item that the text holds."""
        text = normal(text)
        best: dict[int, int] = {}
        for end, (size, places) in self.automaton.iter(text) if self.items else ():
            for n, j in places:
                if best.get(n) == 0:
                    continue
                pieces, start, group = self.items[n][2] + 1, end + 1 - size - self.cut(n, j), 1
                if (j ^ 1) < pieces and not self.half_intact(n, j ^ 1, text, start):
                    continue
                edits = 0
                while group < pieces:
                    group *= 2
                    first = j // group * group
                    last = min(first + group, pieces)
                    edits = self.distance(n, first, last, text, start)
                    if edits >= last - first:
                        break
                else:
                    best[n] = min(edits, best.get(n, edits))
        return sorted((self.items[n][0], edits) for n, edits in best.items())


def find_passages(docs: DataFrame, benchmark: DataFrame, share: float = 0.1) -> DataFrame:
    """Add ``benchmark_hits`` to ``docs``: (item_id, edits) for every item found in ``text``.

    ``benchmark`` has ``item_id`` and ``text``.  Its items are read in blocks of
    four million characters, so the pieces of a large benchmark never have to be
    in memory at once; each block is one pass over the texts.  Empty for a null
    or empty text.  An existing column of that name is replaced.
    """
    docs = docs.drop("benchmark_hits").withColumn("benchmark_hits", F.array().cast("array<struct<item_id: long, edits: long>>"))
    for block in item_blocks(benchmark):
        docs = with_hits(docs, block, share)
    return docs


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where("item_id is not null and text is not null").distinct().toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def with_hits(docs: DataFrame, block: list[tuple[int, str]], share: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = PassageFinder(shared.value, share)
        for batch in batches:
            yield batch.assign(benchmark_hits=[
                [dict(h) if isinstance(h, dict) else h.asDict() for h in old] + [{"item_id": i, "edits": e} for i, e in finder.find(t)]
                for old, t in zip(batch["benchmark_hits"], batch["text"], strict=True)])

    return docs.mapInPandas(search, docs.schema)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark passage, one row per document and item, with the number of edits."""
    found = find_passages(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    return found.select("doc_id", F.inline("benchmark_hits"))
