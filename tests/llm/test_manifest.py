"""The manifest's digests and proofs against a plain tree built in memory, on made-up rows."""

from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from wakeline.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, path string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def tree(leaves):
    """Root and, for each leaf, its (left, right) siblings from the bottom up."""
    steps, covered, level = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(level) > 1:
        above = []
        for a in range(0, len(level), 16):
            run = level[a:a + 16]
            for k in range(len(run)):
                for i in covered[a + k]:
                    steps[i].append(("".join(run[:k]), "".join(run[k + 1:])))
            above.append((digest(*run), sum(covered[a:a + 16], [])))
        level, covered = [d for d, _ in above], [c for _, c in above]
    return level[0], steps


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(r)))
    branches = [list(group) for _, group in groupby(rows, key=lambda r: r[1])]
    trees = [tree([leaf(r) for r in branch]) for branch in branches]
    root, upper = tree([subroot for subroot, _ in trees])
    return sorted((leaf(r), subroot, root, str(steps + above)) for branch, (subroot, found), above in zip(branches, trees, upper, strict=True)
                  for r, steps in zip(branch, found, strict=True))


def rows_of(sizes):
    """Made-up rows: one source of each size, with odd values and a repeated row among them."""
    rows = [(1000 * s + i, None if s == 0 else f"src{s}é", None, i, None if i == 3 else "" if i == 4 else f"Text {i}", "x") for s, n in enumerate(sizes) for i in range(n)]
    return [*rows, rows[-1]]


@pytest.mark.parametrize("sizes", [[1], [300, 1, 16, 17, 2], [3] * 20])
def test_manifest_matches_plain_tree(spark, sizes):
    rows = rows_of(sizes)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = manifest.with_proofs(docs.select("doc_id", "source", manifest.leaf_digest(*manifest.DOCUMENT_FIELDS).alias("leaf"))).collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], str([tuple(s) for s in r["path"]])) for r in found) == expected(rows)


def test_only_unaltered_documents_lead_to_the_root(spark):
    docs = spark.createDataFrame(rows_of([40, 5]), SCHEMA)
    now = F.when(F.col("doc_id") % 7 == 0, F.lit("altered")).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", manifest.leaf_digest(*manifest.DOCUMENT_FIELDS).alias("leaf"), manifest.leaf_digest("doc_id", "source", "lang", "n_chars", now).alias("found"))
    proofs = manifest.with_proofs(leaves).withColumn("folded", manifest.folded_root(F.col("found"), F.col("path")))
    assert {(r["doc_id"] % 7 != 0) == (r["folded"] == r["root"]) for r in proofs.collect()} == {True}


def test_empty_table_gives_empty_manifest(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, leaf string")
    assert manifest.with_proofs(empty).collect() == []
