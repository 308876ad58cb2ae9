"""Toxic passages as maximum-scoring segments of token log-odds.

Each word has the log-odds of appearing in toxic rather than clean training
texts, with a Dirichlet prior set by the word's overall frequency; inflected
words count by their first letters.  Other words cost a small margin, which
makes the expected score negative.  One linear scan then finds
every maximal segment: a passage whose score no longer or shorter passage
beats.  Chance alone gives longer texts higher best segments; the expected
maximum grows with the log of the length (extreme-value law), so scores are
calibrated on the segment total less that growth.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from wakeline.llm.common import extended, in_fold, table
from wakeline.llm.shingles import shingle_set

EDGES = ".,;:!?\"'()[]{}*#$%&-_"


def tokens(text: str | None) -> list[str]:
    """Lower-case words, with the marks around them."""
    return (text or "").lower().split()


def forms(word: str) -> set[str]:
    """What a word is counted as: itself without marks, and its first five and four letters before a ``*``."""
    word = word.strip(EDGES)
    return {word, *(word[:n] + "*" for n in (5, 4) if len(word) > n)}


@dataclass
class ToxicityModel:
    """``odds``: words and beginnings with positive log-odds; every other word costs ``margin``.

    ``slope``, ``offset``, ``growth``: the calibration of a text's best evidence.
    """

    odds: dict[str, float]
    margin: float = 0.25
    slope: float = 1.0
    offset: float = -2.0
    growth: float = 0.0

    def __post_init__(self):
        self.first = {w[:4] for w in self.odds}

    def segments(self, words: list[str]) -> list[tuple[int, int, float]]:
        """All maximal-scoring segments (first word, end, score), in text order.

        The stack holds candidate segments with the running sums before and
        after them; a new positive run absorbs earlier candidates that it can
        extend to a higher total.
        """
        found: list[tuple[int, int, float, float]] = []
        total, last = 0.0, 0
        odds, first = self.odds, self.first
        for i, word in enumerate(words):
            if word[:4] not in first and word.strip(EDGES)[:4] not in first:
                continue
            gain = max(odds.get(form, 0) for form in forms(word))
            if not gain:
                continue
            before = total - self.margin * (i - last)
            total = before + gain
            last = i + 1
            start, low = i, before
            while found:
                j = len(found) - 1
                while j >= 0 and found[j][2] >= low:
                    j -= 1
                if j < 0 or found[j][3] >= total:
                    break
                start, low = found[j][0], found[j][2]
                del found[j:]
            found.append((start, i + 1, low, total))
        return [(a, b, high - low) for a, b, low, high in found]

    def evidence(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        words = tokens(text)
        parts = self.segments(words)
        return sum(s for _, _, s in parts) - self.growth * log(len(words) + 2), parts

    def score(self, evidence: float) -> float:
        return 1 / (1 + exp(-max(-500, min(500, self.slope * evidence + self.offset))))


@F.pandas_udf(LongType())
def family(texts: pd.Series) -> pd.Series:
    """The smallest hash among a text's word pairs, which copies and most near copies share."""
    return texts.map(lambda t: int(shingle_set(t, 2)[:1].view(np.int64).sum()))


def fit(rows: DataFrame, sample: int = 20_000, prior: float = 50.0, least: float = 4.0) -> ToxicityModel:
    """Learn from ``text`` and ``toxic`` (0 or 1); other rows are ignored.

    At most about ``sample`` rows are used, picked by a hash of their text.
    ``prior`` is the Dirichlet prior's weight in words, ``least`` how many
    standard errors a word's log-odds must lie above zero to count as evidence.  A word must occur in five different toxic
    texts; of copies and near copies, about one counts.  Without toxic rows every text scores low.
    """
    known = rows.where("text is not null and toxic in (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, sample / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))
    known = known.withColumn("family", family("text")).dropDuplicates(["family", "toxic"]).drop("family")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                seen[toxic].update({form for word in set(tokens(text)) for form in forms(word)})
                seen[toxic][None] += 1
        for toxic, counts in seen.items():
            if counts:
                yield pd.DataFrame({"word": list(counts), "toxic": toxic, "n": list(counts.values())})

    counts = known.mapInPandas(count, "word string, toxic int, n long").groupBy("word").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good")).where("bad >= 5").toPandas()
    texts = counts[counts["word"].isna()]
    if texts.empty:
        return ToxicityModel({})
    bad_texts, good_texts = float(texts["bad"].iloc[0]), float(texts["good"].iloc[0])
    words = counts[counts["word"].notna() & (counts["word"] != "")]
    bad, good = words["bad"].to_numpy(float), words["good"].to_numpy(float)
    expected = (bad + good) / (bad_texts + good_texts)
    in_bad, in_good = bad + prior * expected, good + prior * expected
    odds = np.log(in_bad / (bad_texts + prior - in_bad).clip(1e-9)) - np.log(in_good / (good_texts + prior - in_good).clip(1e-9))
    spread = np.sqrt(1 / in_bad + 1 / in_good)
    take = (odds >= 1) & (odds / spread >= least)
    model = ToxicityModel(dict(zip(words["word"][take], odds[take].tolist(), strict=True)))
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "words": [len(tokens(t)) for t in batch["text"]],
                                "evidence": [shared.value.evidence(t)[0] for t in batch["text"]]})

    return calibrated(model, known.mapInPandas(weigh, "toxic int, words long, evidence double").toPandas())


def calibrated(model: ToxicityModel, seen: pd.DataFrame) -> ToxicityModel:
    """Fit the growth of chance evidence with length on clean texts, then a logistic curve."""
    size = np.log(seen["words"].to_numpy(float) + 2)
    evidence, toxic = seen["evidence"].to_numpy(float), seen["toxic"].to_numpy(float)
    clean = toxic == 0
    if clean.any():
        model.growth = max(0.0, float((size[clean] * evidence[clean]).sum() / (size[clean] ** 2).sum()))
    x = evidence - model.growth * size
    a, b = 1.0, -2.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * x + b, -30, 30)))
        w = p * (1 - p) + 1e-6
        grad = np.array([((p - toxic) * x).sum() + 0.1 * (a - 1), (p - toxic).sum() + 0.1 * (b + 2)])
        curve = np.array([[(w * x * x).sum() + 0.1, (w * x).sum()], [(w * x).sum(), w.sum() + 0.1]])
        step = np.linalg.solve(curve, grad)
        a, b = a - np.clip(step[0], -1, 1), b - np.clip(step[1], -1, 1)
    model.slope, model.offset = max(float(a), 0.0), float(b)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_segments`` (word positions and score) from ``text``.

    A null or empty text has no segment and the score of no evidence.
    Existing columns of the two names are replaced.
    """
    docs = docs.drop("toxicity", "toxic_segments")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared.value.evidence(t) for t in batch["text"]]
            yield batch.assign(toxicity=np.array([shared.value.score(e) for e, _ in found], float), toxic_segments=[
                [{"first": a, "end": b, "score": s} for a, b, s in parts] for _, parts in found])

    return docs.mapInPandas(run, extended(docs, toxicity="double", toxic_segments="array<struct<first: long, end: long, score: double>>"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; labels of every fourth part of the ids are held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held = in_fold("doc_id", 4, 2)
    labels = table(spark, folder, "labels").where("toxic is not null").select("doc_id", "toxic")
    model = fit(docs.where(~held).join(labels, "doc_id"))
    scored = score_toxicity(docs.withColumn("held_out", held), model)
    return scored.select("doc_id", "held_out", F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.3).cast("int").alias("predicted"), "toxic_segments")
