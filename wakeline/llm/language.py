"""Language identification by prediction by partial matching (PPM).

Every language has a context tree over the bytes of its training texts: for
each context of up to three bytes, how often each byte follows it.  A byte's
probability in a language starts at the longest context seen there and escapes
to shorter ones (method C: an unseen byte has weight ``distinct / (total +
distinct)``).  The statistics are frozen after training, so the exact code
length of a byte depends on its last three bytes only; it is worked out once
for every context and byte, and scoring a text is a sum of table entries.
The language whose tree codes the text in the fewest bits is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.common import extended, in_fold, table

ORDER = 3
SYMBOLS = 256


def byte_array(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, each lower-cased and after three spaces, and the start of each text."""
    parts = [b"   " + (t or "").lower().encode("utf-8", "replace") for t in texts]
    ends = np.cumsum([0] + [len(p) for p in parts])
    return np.frombuffer(b"".join(parts), np.uint8), ends


def gram_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of the four-byte strings of each language."""
    for batch in batches:
        for lang, group in batch.groupby("lang"):
            data, ends = byte_array(group["text"].tolist())
            wide = data.astype(np.int64)
            codes = (wide[:-3] << 24) | (wide[1:-2] << 16) | (wide[2:-1] << 8) | wide[3:]
            inside = np.ones(len(codes), bool)
            for back in (1, 2, 3):
                at = ends[1:-1] - back
                inside[at[(at >= 0) & (at < len(codes))]] = False
            grams, counts = np.unique(codes[inside], return_counts=True)
            yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})


@dataclass
class LanguageModel:
    """Code lengths in bits: ``bits[context number, byte, language]``.

    ``contexts`` numbers the contexts of three bytes seen in training; number
    0 stands for all others.  Those use ``short``, whose rows ``pairs`` gives for
    each context of two bytes: its own row, or the row of its last byte alone.
    """

    languages: list[str]
    alphabet: np.ndarray
    contexts: np.ndarray
    bits: np.ndarray
    pairs: np.ndarray
    short: np.ndarray

    def code_lengths(self, texts: list[str | None]) -> np.ndarray:
        """Total bits of each text (rows) in each language (columns)."""
        data, ends = byte_array(texts)
        a = self.alphabet[data].astype(np.int64)
        size = int(self.alphabet.max()) + 1
        number = self.contexts[(a[:-3] * size + a[1:-2]) * size + a[2:-1]]
        cost = self.bits[number * size + a[3:]]
        rare = np.flatnonzero(number == 0)
        cost[rare] = self.short[self.pairs[a[rare + 1] * size + a[rare + 2]] * size + a[rare + 3]]
        edges = np.stack([ends[:-1], ends[1:] - 3], 1).ravel()
        total = np.add.reduceat(np.concatenate([cost, np.zeros((1, cost.shape[1]), cost.dtype)]), edges, axis=0, dtype=float)[::2]
        total[edges[::2] == edges[1::2]] = 0
        return total


def fit(docs: DataFrame, sample: int = 400) -> LanguageModel | None:
    """Learn the trees from about ``sample`` different texts of each language, or from all if there are fewer.

    ``docs`` has ``text`` and ``lang``; rows without either are ignored, and
    copies count once.  The bound keeps the trees' size independent of the
    corpus.  None if no row can be learned from.
    """
    known = docs.where("text is not null and lang is not null").select("text", "lang")
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.approx_count_distinct("text").alias("n")).collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))])
    chosen = known.where((F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)) < share[F.col("lang")]).distinct()
    grams = (chosen.mapInPandas(gram_counts, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    return build(grams, sorted(sizes))


def build(grams: pd.DataFrame, languages: list[str]) -> LanguageModel:
    """Code lengths of every seen context from counts of four-byte strings."""
    codes = grams["gram"].to_numpy(np.int64)
    seen = np.unique(np.concatenate([(codes >> s) & 255 for s in (0, 8, 16, 24)] + [np.array([32])]))
    alphabet = np.zeros(SYMBOLS, np.uint8)
    alphabet[seen] = np.arange(1, len(seen) + 1)
    size = len(seen) + 1
    parts = [alphabet[(codes >> s) & 255].astype(np.int64) for s in (24, 16, 8, 0)]
    context = (parts[0] * size + parts[1]) * size + parts[2]
    known = np.unique(context)
    contexts = np.zeros(size ** 3, np.int32)
    contexts[known] = np.arange(1, len(known) + 1)
    bits = np.zeros(((len(known) + 1) * size, len(languages)), np.float32)
    second, last = (known // size) % size, known % size
    pairs = np.unique(second * size + last)
    rows = np.tile(np.arange(size, dtype=np.int32), size)
    rows[pairs] = size + np.arange(len(pairs))
    short = np.zeros(((size + len(pairs)) * size, len(languages)), np.float32)
    which = grams["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy()
    for i in range(len(languages)):
        own = which == i
        n = grams["n"].to_numpy(float)[own]
        a, b, c, x = (p[own] for p in parts)
        below = np.full((1, size), 1.0 / SYMBOLS)
        zero = escape(np.bincount(x, n, size)[None, :], below)
        one = escape(np.bincount(c * size + x, n, size * size).reshape(size, size), zero)
        two = np.zeros((len(pairs), size))
        place = np.searchsorted(pairs, b * size + c)
        np.add.at(two, (place, x), n)
        two = escape(two, one[pairs % size])
        short[:, i] = -np.log2(np.concatenate([one, two])).ravel()
        three = np.zeros((len(known), size))
        np.add.at(three, (contexts[(a * size + b) * size + c] - 1, x), n)
        three = escape(three, two[np.searchsorted(pairs, second * size + last)])
        bits[size:, i] = -np.log2(three).ravel()
    return LanguageModel(languages, alphabet, contexts, bits, rows, short)


def escape(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities of a context's bytes: its own counts, and the shorter context for the escape."""
    total, distinct = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
    return np.where(total > 0, (counts + distinct * shorter) / np.maximum(total + distinct, 1), shorter)


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` to ``docs`` from ``text`` alone.

    ``und`` with score 0 where the text is null or has no letter, or where
    nothing was learned.  The score is the best language's share of the
    probability after spreading the code lengths over the text's length, so it
    lies between 0 and 1 and says how clear the choice is.  Existing columns of
    the two names are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for batch in batches:
            labels = np.full(len(batch), "und", object)
            scores = np.zeros(len(batch))
            texts = batch["text"].tolist()
            sizes = np.cumsum([len(t or "") for t in texts]) // 2_000_000
            for part in np.unique(sizes) if model else ():
                rows = np.flatnonzero(sizes == part)
                rows = rows[[texts[i] is not None and any(map(str.isalpha, texts[i])) for i in rows]]
                if len(rows):
                    bits = model.code_lengths([texts[i] for i in rows])
                    length = np.array([len(texts[i]) for i in rows])[:, None]
                    lead = np.exp2(-(bits - bits.min(1, keepdims=True)) * np.minimum(1, 64 / length))
                    labels[rows] = np.array(model.languages, object)[bits.argmin(1)]
                    scores[rows] = 1 / lead.sum(1)
            yield batch.assign(lang_pred=labels, lang_score=scores)

    return docs.mapInPandas(predict, extended(docs, lang_pred="string", lang_score="double"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; every fourth part of the ids is held out of training."""
    docs = table(spark, folder, "documents")
    held = in_fold("doc_id", 4, 2)
    model = fit(docs.where(~held))
    return identify(docs.select("doc_id", held.alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))
