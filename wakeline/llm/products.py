"""Exact search for the highest inner products in norm buckets.

Vectors are ranked by length and cut into buckets, longest first.  A query that
already has enough products needs a candidate of some least length, so it never
meets shorter ones.  For each bucket that it does meet, the product still needed,
divided by both lengths, is a local threshold on the cosine.  Where that is high, a
few strong coordinates and the length of the rest bound each product, and only the
candidates that may reach it are multiplied out; where it is low, such a bound
excludes little, and all candidates that are long enough are multiplied.

Queries and candidates meet in cells, one block of queries with one slice of the
ranking each, so a task's memory doesn't depend on the size of the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.llm.common import Scratch, numbered, table

BUCKET = 2048
SLICE = 8192
MOST_SLICES = 64
BLOCK_NUMBERS = 1 << 22
SHARP = 0.6
SLACK = 1 - 1e-9
NO_ID = np.iinfo(np.int64).max


def quantised(vectors: DataFrame, steps: int = 64) -> DataFrame:
    """``vec_id`` and ``vector``, every component of ``embedding`` rounded down to whole steps of ``1 / steps``.

    Whole numbers make products exact.  Rows without a vector, or with a component that
    is null or not finite, are left out.
    """
    whole = F.col("embedding").cast("array<double>")
    bad = F.exists(whole, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("embedding").isNotNull()).where(~bad).select("vec_id", F.transform(whole, lambda x: F.floor(x * steps).cast("double")).alias("vector"))


def highest_products(vectors: DataFrame, is_query: Column, count: int = 20) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``count`` highest products.

    ``vectors`` has ``vec_id`` and ``vector`` with whole components; the rows where
    ``is_query`` holds are the queries, and all others of other ids their candidates.
    Equal products are ranked by ``vec_id``.  A shorter vector counts as filled up with
    zeros; of rows that share an id, the least vector counts, and rows without an id
    take no part.  Products are exact below 2**53.
    """
    scratch = Scratch(vectors.sparkSession)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    rows = vectors.where("vec_id is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    rows = numbered(rows.select("vec_id", "vector", (-length).alias("shortness"), F.lit(0).alias("all")), scratch, "all", "shortness", "vec_id")
    rows = scratch.save(rows.withColumn("slice", F.expr(f"rank div greatest({SLICE}, ceil(size / {MOST_SLICES}))").cast("int")))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    longest = -np.array([r["least"] for r in rows.groupBy("slice").agg(F.min("shortness").alias("least")).orderBy("slice").collect()])
    start = rows.where(F.col("rank") < BUCKET).orderBy("rank").select("vec_id", "vector").toPandas()
    shared = rows.sparkSession.sparkContext.broadcast((start["vec_id"].to_numpy(np.int64), matrix(start["vector"], width)))

    def begin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The products that a query has for certain, and the last slice that may hold better ones."""
        ids, longest_vectors = shared.value
        for batch in batches:
            queries = Queries(batch["vec_id"].to_numpy(np.int64), matrix(batch["vector"], width), np.full(len(batch), -np.inf), count)
            queries.meet(ids, longest_vectors)
            reach = [np.count_nonzero(longest >= need) - 1 for need in queries.least_length()]
            yield batch.assign(needed=queries.scores[:, -1], reach=np.maximum(reach, 0))

    queries = rows.where(is_query).select("vec_id", "vector").mapInPandas(begin, "vec_id long, vector array<double>, needed double, reach int")
    queries = numbered(queries.select("*", (-F.col("reach")).alias("order"), F.lit(0).alias("all")), scratch, "all", "order", "vec_id")
    queries = scratch.save(queries.withColumn("block", F.expr(f"rank div {max(1, BLOCK_NUMBERS // width)}").cast("int")))
    last = {r["reach"]: r["block"] for r in queries.groupBy("reach").agg(F.max("block").alias("block")).collect()}
    blocks = [max([block for reach, block in last.items() if reach >= i], default=-1) for i in range(len(longest))]

    asked = queries.select("block", F.explode(F.sequence(F.lit(0), "reach")).alias("slice"), F.lit(-1).cast("long").alias("rank"), "vec_id", "vector", "needed")
    upto = F.element_at(F.array(*[F.lit(b) for b in blocks or [-1]]), F.col("slice") + 1)
    met = rows.withColumn("upto", upto).where("upto >= 0").select(
        F.explode(F.sequence(F.lit(0), "upto")).alias("block"), "slice", "rank", "vec_id", "vector", F.lit(None).cast("double").alias("needed"))
    cells = asked.union(met).repartition("block", "slice").sortWithinPartitions("block", "slice", "rank")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, waiting, queries = None, [], None
        for batch in batches:
            for key, part in batch.groupby(["block", "slice"]):
                if key != cell:
                    if queries:
                        yield queries.found()
                    cell, waiting, queries = key, [], None
                asks = part["rank"] < 0
                waiting += [part[asks]] if asks.any() else []
                part = part[~asks]
                if len(part) and queries is None:
                    whole = pd.concat(waiting)
                    queries, waiting = Queries(whole["vec_id"].to_numpy(np.int64), matrix(whole["vector"], width), whole["needed"].to_numpy(), count), []
                for a in range(0, len(part), BUCKET):
                    queries.meet(part["vec_id"].to_numpy(np.int64)[a:a + BUCKET], matrix(part["vector"].iloc[a:a + BUCKET], width))
        if queries:
            yield queries.found()

    found = cells.mapInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows, filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[:len(vector)] = vector
    return out


class Queries:
    """A block of queries with the best products that each has met so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, needed: np.ndarray, count: int):
        self.ids, self.vectors, self.needed = ids, vectors, needed
        self.lengths = np.linalg.norm(vectors, axis=1)
        self.scores = np.full((len(ids), count), -np.inf)
        self.partners = np.full((len(ids), count), NO_ID)

    def least_length(self) -> np.ndarray:
        """How long a candidate must be to reach a query's last product; 0 while any may."""
        needed = np.maximum(self.needed, self.scores[:, -1])
        return np.divide(needed * SLACK, self.lengths, out=np.zeros(len(needed)), where=(needed > 0) & (self.lengths > 0))

    def meet(self, ids: np.ndarray, bucket: np.ndarray) -> None:
        """Takes in the products with a bucket of candidates, the longest first."""
        lengths = np.linalg.norm(bucket, axis=1)
        local = self.least_length() / max(lengths[0], 1e-300)
        for chosen, sharp in ((np.flatnonzero((local >= SHARP) & (local <= 1)), True), (np.flatnonzero(local < SHARP), False)):
            for a in range(0, len(chosen), 1024):
                part = chosen[a:a + 1024]
                if sharp:
                    self.keep(part, ids, *self.by_coordinates(part, bucket, lengths))
                else:
                    long_enough = np.count_nonzero(lengths >= self.least_length()[part].min())
                    self.keep(part, ids, self.vectors[part] @ bucket[:long_enough].T)

    def by_coordinates(self, part: np.ndarray, bucket: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Products with the candidates that some query may need, and their places in the bucket."""
        strong = np.argsort(-np.square(bucket).sum(0))[:max(1, bucket.shape[1] // 4)]
        head, others = self.vectors[np.ix_(part, strong)], bucket[:, strong]
        rest = np.sqrt(np.maximum(self.lengths[part] ** 2 - np.square(head).sum(1), 0))
        other_rest = np.sqrt(np.maximum(lengths ** 2 - np.square(others).sum(1), 0))
        bound = head @ others.T + np.outer(rest, other_rest)
        needed = np.maximum(self.needed, self.scores[:, -1])[part]
        places = np.flatnonzero((bound >= (needed * SLACK)[:, None]).any(0))
        return self.vectors[part] @ bucket[places].T, places

    def keep(self, part: np.ndarray, ids: np.ndarray, products: np.ndarray, places: np.ndarray | None = None) -> None:
        """Puts the products that are good enough among the best; of equal ones, the smaller id is better."""
        ids = ids[:products.shape[1]] if places is None else ids[places]
        last, least = self.scores[part, -1:], self.needed[part, None]
        good = ((products > last) | ((products == last) & (ids < self.partners[part, -1:]))) & (products >= least) & (ids != self.ids[part, None])
        row, column = np.nonzero(good)
        if not len(row):
            return
        rows, count = np.unique(row), self.scores.shape[1]
        touched = part[rows]
        owner = np.concatenate([np.repeat(rows, count), row])
        scores = np.concatenate([self.scores[touched].ravel(), products[row, column]])
        partners = np.concatenate([self.partners[touched].ravel(), ids[column]])
        order = np.lexsort((partners, -scores, owner))
        starts = np.searchsorted(owner[order], rows)
        best = order[starts[:, None] + np.arange(count)]
        self.scores[touched], self.partners[touched] = scores[best], partners[best]

    def found(self) -> pd.DataFrame:
        real = self.partners != NO_ID
        return pd.DataFrame({"query_id": np.repeat(self.ids, real.sum(1)), "vec_id": self.partners[real], "score": self.scores[real].astype(np.int64)})


def vector_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest products of every twentieth id's vector with all others."""
    return highest_products(quantised(table(spark, folder, "embeddings")), F.col("vec_id") % 20 == 0)
