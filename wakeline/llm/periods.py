"""Periodic runs of words, found by convolving blocks with what follows them.

A run repeats with some smallest period.  For periods of about ``2 * B`` words, every
run holds a whole block of ``B`` words that begins at a multiple of ``B`` and returns
one period later.  The squared differences between a block and all stretches of the
window behind it are one convolution, taken exactly by a number-theoretic transform;
where they sum to zero, the block returns.  Each such distance is then extended to both
sides, word by word, which gives the run with its true ends.  Doubling ``B`` covers all
periods up to half the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.common import extended

LEAST_WORDS = 12
WORD = re.compile(r"[^ \t-\r]+")
# A prime whose units hold roots of unity for every power of two up to 2**27, and their generator.
PRIME, GENERATOR = 2013265921, 31
CHUNK = 1 << 18


def periodic_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start and then period.

    A run is a stretch with that smallest period, at least 12 words and two periods
    long, that no neighbouring word extends.  Inside a run, its period's multiples
    return as well; they lead to nothing new and are passed over.
    """
    ids = pd.factorize(np.array(words, object))[0].astype(np.int64) if words else np.zeros(0, np.int64)
    repeated = in_repeats(ids)
    found: dict[tuple[int, int], int] = {}
    size, nearest, farthest = 2, 1, 6
    while repeated.any() and 2 * nearest <= len(ids):
        starts, distances = returns(ids, repeated, size, nearest, farthest)
        new = np.ones(len(starts), bool)
        for (begin, length), period in found.items():
            if length >= nearest + size:
                a, b = np.searchsorted(starts, [begin, begin + length])
                new[a:b] &= (starts[a:b] + distances[a:b] + size > begin + length) | (distances[a:b] % period != 0)
        starts, distances = starts[new], distances[new]
        last, end = 0, 0
        for i in np.lexsort((starts, distances)):
            start, distance = int(starts[i]), int(distances[i])
            if distance != last or start >= end:
                begin, end = extend(ids, start, distance)
                last, length = distance, end - begin + distance
                if length >= max(LEAST_WORDS, 2 * distance):
                    found.setdefault((begin, length), distance)
        size, nearest, farthest = 2 * size, 4 * size - 1, 8 * size - 2
    return sorted((start, length, period) for (start, length), period in found.items())


def in_repeats(ids: np.ndarray) -> np.ndarray:
    """Whether each word lies in six words in a row that the text holds twice, as all but a run's last period do."""
    span = LEAST_WORDS // 2
    covered = np.zeros(len(ids) + 1, np.int64)
    if len(ids) > span:
        mixed = np.zeros(len(ids) - span + 1, np.uint64)
        for i in range(span):
            mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + ids[i:len(ids) - span + 1 + i].astype(np.uint64) + np.uint64(1)
        order = np.argsort(mixed, kind="stable")
        same = mixed[order][1:] == mixed[order][:-1]
        twice = np.union1d(order[1:][same], order[:-1][same])
        np.add.at(covered, twice, 1)
        np.add.at(covered, twice + span, -1)
    return np.cumsum(covered)[:-1] > 0


def returns(ids: np.ndarray, repeated: np.ndarray, size: int, nearest: int, farthest: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the blocks of ``size`` words that return ``nearest`` to ``farthest`` words later, with the distances."""
    starts = np.arange(0, len(ids) - size - nearest + 1, size)
    starts = starts[np.logical_and.reduceat(repeated[:len(starts) * size], starts)] if len(starts) else starts
    lags, length = farthest - nearest + 1, 8 if size == 2 else 4 * size
    blocks, distances = [], []
    padded = np.concatenate([ids + 1, np.zeros(farthest + size, np.int64)])
    squares = np.concatenate([[0], np.cumsum(padded ** 2)])
    for a in range(0, len(starts), max(1, CHUNK // length)):
        some = starts[a:a + max(1, CHUNK // length)]
        block = np.zeros((len(some), length), np.int64)
        block[:, -np.arange(size) % length] = padded[some[:, None] + np.arange(size)]
        window = np.zeros((len(some), length), np.int64)
        window[:, :lags + size - 1] = padded[some[:, None] + nearest + np.arange(lags + size - 1)]
        products = inverse(forward(block) * forward(window) % PRIME)[:, :lags]
        places = some[:, None] + nearest + np.arange(lags)
        total = squares[places + size] - squares[places] + (squares[some + size] - squares[some])[:, None]
        row, lag = np.nonzero((total - 2 * products) % PRIME == 0)
        inside = some[row] + nearest + lag + size <= len(ids)
        blocks.append(some[row][inside])
        distances.append(lag[inside] + nearest)
    return (np.concatenate(blocks), np.concatenate(distances)) if blocks else (starts, starts)


@cache
def roots(half: int, backwards: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half``, or of its inverse."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half) * (-1 if backwards else 1), PRIME)
    powers = np.ones(1, np.int64)
    while len(powers) < half:
        powers = np.concatenate([powers, powers * pow(root, len(powers), PRIME) % PRIME])
    return powers


def reduced(values: np.ndarray) -> np.ndarray:
    """Values below twice the prime, modulo the prime."""
    return values - PRIME * (values >= PRIME)


def forward(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, its values in bit-reversed order."""
    half = rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([reduced(low + high), (low - high + PRIME) * roots(half, False) % PRIME], 2)
        half //= 2
    return rows.reshape(len(rows), -1)


def inverse(rows: np.ndarray) -> np.ndarray:
    """The rows whose transforms ``forward`` gives."""
    length, half = rows.shape[1], 1
    while half < length:
        pairs = rows.reshape(len(rows), -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1] * roots(half, True) % PRIME
        rows = np.stack([reduced(low + high), reduced(low - high + PRIME)], 2)
        half *= 2
    return rows.reshape(len(rows), -1) * pow(length, -1, PRIME) % PRIME


def extend(ids: np.ndarray, start: int, distance: int) -> tuple[int, int]:
    """The longest stretch around ``start`` whose words all return after ``distance``; each probe is twice as long as the last."""
    end, step = start, 16
    while end + distance < len(ids):
        equal = ids[end:end + step][:len(ids) - distance - end] == ids[end + distance:end + distance + step]
        if not equal.all():
            end += int(equal.argmin())
            break
        end, step = end + len(equal), 2 * step
    begin, step = start, 16
    while begin:
        first = max(0, begin - step)
        equal = (ids[first:begin] == ids[first + distance:begin + distance])[::-1]
        if not equal.all():
            begin -= int(equal.argmin())
            break
        begin, step = first, 2 * step
    return begin, end


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    """The words that no run holds after its first period."""
    drops = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        drops[start + period] += 1
        drops[start + length] -= 1
    return [word for word, dropped in zip(words, np.cumsum(drops), strict=False) if not dropped]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Adds ``runs`` (start, length and period in words) and ``collapsed``, the text with one period left of each run.

    Words are separated by white space of ASCII and joined by single spaces.  A null text
    has no words.  Columns of these names are replaced.
    """
    docs = docs.drop("runs", "collapsed")

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [WORD.findall(text or "") for text in batch["text"]]
            runs = [periodic_runs(words) for words in texts]
            yield batch.assign(runs=[[{"start": s, "length": n, "period": p} for s, n, p in found] for found in runs],
                               collapsed=[" ".join(collapsed(words, found)) for words, found in zip(texts, runs, strict=True)])

    return docs.mapInPandas(work, extended(docs, runs="array<struct<start: long, length: long, period: long>>", collapsed="string"))


def run_summary(found: DataFrame) -> DataFrame:
    """Adds the number of ``runs``, the longest of them and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "*", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
