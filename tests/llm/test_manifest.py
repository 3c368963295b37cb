"""The manifest against a plain tree of hashes, on rows that the test makes up."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from stellate.llm import manifest
from stellate.llm.manifest import fold, leaf_digest, proof_digest, prove_rows


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(level: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and the siblings of every leaf from the leaves up."""
    paths, over = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for leaf, at in enumerate(over):
            run = at // 3 * 3
            paths[leaf] += [x for i, x in enumerate(level[run:run + 3], run) if i != at]
        level = [h(*level[i:i + 3]) for i in range(0, len(level), 3)]
        over = [at // 3 for at in over]
    return level[0], paths


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_roots_and_proofs_match_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "SPAN", 3 ** levels)
    groups = {None: 4, "": 1, "Z": 30, "a": 9, "é": 2, "b": 10}
    rows = [(f"{g}{i}", 10 * i, g, "own root", None if i == 3 else f"té\n{i}") for g, n in groups.items() for i in range(n)]
    df = spark.createDataFrame(rows, "name string, doc_id long, source string, root string, text string").repartition(5)
    got = prove_rows(df.withColumn("leaf", leaf_digest("doc_id", "source", "text")))
    got = got.withColumns({"folded": fold(F.col("leaf"), F.col("path")), "proof": proof_digest(F.col("path"))}).collect()

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = {r[0]: h(field(r[1]), field(r[2]), field(r[4])) for r in rows}
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf[r[0]] for r in rows if r[2] == g]) for g in order}
    root, tops = plain_tree([trees[g][0] for g in order])
    want = {f"{g}{i}": (leaf[f"{g}{i}"], trees[g][0], root, root, h(*trees[g][1][i], *tops[order.index(g)])) for g, n in groups.items() for i in range(n)}
    assert {r.name: (r.leaf, r.subroot, r.root, r.folded, r.proof) for r in got} == want


def test_a_changed_row_leads_to_another_root(spark):
    df = spark.createDataFrame([(i, "s", f"line\n{i}") for i in range(5)] * 2, "doc_id long, source string, text string")
    proved = prove_rows(df.withColumn("leaf", leaf_digest("doc_id", "text")))
    changed = proved.select((fold(leaf_digest("doc_id", F.translate("text", "\n", "")), F.col("path")) == F.col("root")).alias("ok"))
    assert proved.count() == 10 and changed.where("ok").count() == 0


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(1, None, None)], "doc_id long, source string, text string").withColumn("leaf", leaf_digest("doc_id", "text"))
    row = prove_rows(one).first()
    assert (row.leaf, row.path) == (row.root, []) and row.subroot == h("1:1-")
    assert prove_rows(one.limit(0)).count() == 0
