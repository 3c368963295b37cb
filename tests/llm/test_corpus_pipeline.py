"""The pipeline's stages on a small corpus that the test builds: clean, poor, copied and leaked texts, and odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, copies int, row string, _quality double"
CLEAN, POOR, COPIES, LEAKS = range(0, 60), range(100, 140), range(200, 203), range(300, 303)


def prose(rnd: random.Random, n: int = 60) -> str:
    return " ".join("".join(rnd.choice("abcdefghijklmnop") for _ in range(rnd.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """The folder of the tables, and the documents; some columns have names that the operators use themselves."""
    rnd, root = random.Random(11), str(tmp_path_factory.mktemp("corpus"))
    items = [prose(rnd, 30) for _ in range(3)]
    texts = {i: prose(rnd) for i in CLEAN}
    texts |= {i: "!! ".join(prose(rnd).upper().split()) for i in POOR}
    texts |= {i: texts[i - 200] + " end" for i in COPIES}
    texts |= {i: f"{prose(rnd, 20)} {items[i - 300]} {prose(rnd, 20)}" for i in LEAKS}
    rows = [(i, t, rnd.choice(["en", None]), rnd.choice(["a", "b", None]), len(t), 7, "x", 0.5) for i, t in texts.items()]
    spare = prose(rnd)
    # Without an id: two clean texts, near copies of one of them and of a document with an id, and a leak.
    odd = [(400, None), (401, ""), (402, " \n"), (None, spare), (None, prose(rnd)), (None, spare + " end"), (None, texts[7] + " end"), (None, f"{prose(rnd, 9)} {items[0]}")]
    rows += [(i, t, None, None, None, None, None, None) for i, t in odd] + [rows[5]]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i in CLEAN), 0) for i in [*CLEAN, *POOR]] + [(None, 1, 0), (1, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([*enumerate(items), (9, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, docs


def ids(df) -> list:
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=lambda i: (i is None, i))


def test_each_stage_acts_on_what_it_is_for(spark, corpus):
    root, docs = corpus
    good = set(ids(corpus_pipeline.reject_low_quality(spark, docs, root)))
    assert good >= {*CLEAN, *COPIES, *LEAKS} and not good & set(POOR)
    single = ids(corpus_pipeline.drop_near_copies(spark, docs, root))
    assert single == [*CLEAN, *POOR, *LEAKS, 400, 401, 402, None, None, None]
    pure = ids(corpus_pipeline.drop_benchmark_leaks(spark, docs, root))
    assert pure == sorted(i for i in ids(docs) if i is not None and i not in LEAKS) + [None] * 4


def test_stages_keep_the_columns_and_accept_empty_tables(spark, corpus):
    root, docs = corpus
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, root).columns == docs.columns
        assert stage(spark, docs.limit(0), root).count() == 0
    mixed = corpus_pipeline.mix_by_source(spark, docs, root).where("doc_id = 3").collect()
    assert all(r == docs.where("doc_id = 3").first() for r in mixed)
    assert corpus_pipeline.deal_into_shards(spark, docs, root).count() == docs.count()


def test_the_whole_run_leaves_clean_documents_in_shards(spark, corpus):
    left = corpus_pipeline.run(spark, corpus[0]).collect()
    assert {r.doc_id for r in left} <= {*CLEAN, 400, 401, 402, None}
    assert len({(r.shard, r.slot) for r in left}) == len(left)
