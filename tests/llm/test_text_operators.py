"""The text operators against plain versions of the same rules, on small rows with nulls, repeats and odd columns.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stellate.llm import chat, similarity_join
from stellate.llm.columns import word_count
from stellate.llm.corpus_counts import to_bytes
from stellate.llm.decontamination import find_contaminated, tile
from stellate.llm.language_model import score_texts
from stellate.llm.line_dedup import near_duplicate_lines
from stellate.llm.mixing import emit_copies, mix_sources
from stellate.llm.quality_neighbours import fit_neighbours, score_quality
from stellate.llm.sharding import shard_documents
from stellate.llm.similarity_join import similar_documents
from stellate.llm.tokens import words_of
from stellate.llm.toxicity import fit_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, shard string, score string, copies string, n int"
WORDS = [f"w{i}" for i in range(120)]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Groups of near copies, a long text, and null, blank and repeated rows; some columns clash with added ones."""
    rnd, texts = random.Random(5), []
    for _ in range(10):
        base = [rnd.choice(WORDS) for _ in range(rnd.choice([3, 20, 70]))]
        for _ in range(rnd.choice([1, 4, 20])):
            copy = list(base)
            for _ in range(rnd.randint(0, 3)):
                copy[rnd.randrange(len(copy))] = rnd.choice(WORDS)
            texts.append(" ".join(copy))
    texts += [None, "", " \n\t", " ".join(WORDS * 40), texts[0], texts[0].upper()]
    return [(i, t, rnd.choice(["en", None]), rnd.choice(["a", "b", None]), "x", "y", "z", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).cache()


def test_shards_are_even_and_gapless(docs, rows):
    got = shard_documents(docs, shards=4).select("doc_id", "shard", "slot", F.coalesce(F.octet_length("text"), F.lit(0)).alias("b")).collect()
    assert sorted(r.doc_id for r in got) == [r[0] for r in rows]
    sizes = []
    for s in range(4):
        mine = [r for r in got if r.shard == s]
        assert sorted(r.slot for r in mine) == list(range(len(mine)))
        sizes.append(sum(r.b + 8 for r in mine))
    assert max(sizes) - sum(sizes) / 4 <= max(r.b for r in got) + 8


def test_mix_keeps_limits_and_repeats(docs):
    mixed = mix_sources(docs.withColumn("_size", word_count("text")), "_size", [3, 1, 2])
    got = mixed.collect()
    sources = {r.source: (r.source_size, r.target) for r in got}
    assert sum(t for _, t in sources.values()) == pytest.approx(1.5 * sum(s for s, _ in sources.values()))
    assert all(t <= 2 * s + 1e-6 for s, t in sources.values())
    assert all(0 <= r.copies <= 2 for r in got)
    assert emit_copies(mixed).count() == sum(r.copies for r in got)
    assert sorted((r.doc_id, r.copies) for r in mixed.collect()) == sorted((r.doc_id, r.copies) for r in got)


def test_equal_texts_stay_together_beside_a_frequent_one(spark):
    rows = [(i, "the same" if i % 3 == 0 else f"twin {i // 6}") for i in range(3000)]
    got = shard_documents(spark.createDataFrame(rows, "doc_id long, text string").withColumn("_range", F.lit(1)), shards=4)
    assert got.where("text != 'the same'").groupBy("text").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0
    sizes = [r.b for r in got.groupBy("shard").agg(F.sum(F.octet_length("text") + 8).alias("b")).collect()]
    assert len(sizes) == 4 and max(sizes) < 1.1 * min(sizes)


def test_long_near_copies_are_grouped(spark):
    rnd = random.Random(9)
    long = [rnd.choice(WORDS) + str(rnd.randrange(400)) for _ in range(40_000)]
    near = lambda words, n: " ".join(w if rnd.random() > n / len(words) else "other" for w in words)
    texts = [near(long, 100) for _ in range(3)] + [near(long[:n], 4) for n in (1200, 1150, 980, 900, 880) for _ in range(2)]
    got = {r.doc_id: r.component_id for r in similar_documents(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect()}
    assert got == {0: 0, 1: 0, 2: 0} | {i: 3 for i in range(3, 13)}


def test_similar_documents_match_all_pairs(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        w = words((text or "").lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()} == {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicate_lines_match_all_pairs(spark):
    rnd = random.Random(3)
    texts = [(i, "\n".join(" ".join(rnd.choice("abc") for _ in range(rnd.randint(1, 9))) for _ in range(4))) for i in range(40)] + [(90, None), (91, "")]
    texts += [(92, "Share\n\nread more"), (93, "read  more\n \nShare this\nShare"), (94, "\nShare"), (None, "Share"), (95, "word " * 3000 + "x\n" + "word " * 3001)]
    lines = [(i, k, x.split()) for i, t in texts if i is not None for k, x in enumerate((t or "").split("\n")) if x.split()]

    def close(a: list, b: list) -> bool:
        a, b = sorted((a, b), key=len)
        if len(a) < 2:
            return a == b
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) <= 1
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    want = {}
    for at, (i, k, line) in enumerate(lines):
        first = next((x for x in lines[:at] if close(x[2], line)), None)
        if first:
            want[i, k] = (first[0], first[1], int(first[2] != line))
    got = near_duplicate_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r[0], r[1]): (r[2], r[3], r[4]) for r in got} == want
    assert want[94, 1][2] == 0


def test_tiles_cover_reordered_passages(spark):
    item = [f"q{i}" for i in range(30)]
    moved = " ".join(["x"] * 9 + item[15:] + ["y"] * 4 + item[:15])
    docs = spark.createDataFrame([(1, moved), (2, " ".join(item[:8])), (3, None), (4, ""), (5, "short one")], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "Short ONE")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.coverage) for r in find_contaminated(docs, items).collect()} == {(1, 7, 1.0), (5, 9, 1.0)}
    assert tile(np.array([1, 1], np.uint64), np.array([1, 2, 1], np.uint64), 1) == 2


def test_tiles_match_a_plain_search():
    """The longest common free run first, by trying all places."""
    rnd = random.Random(7)
    for _ in range(150):
        a, b = ([rnd.randrange(3) for _ in range(rnd.randint(1, 14))] for _ in range(2))
        used_a, used_b, covered = set(), set(), 0
        for n in range(min(len(a), len(b)), 1, -1):
            for i in range(len(a) - n + 1):
                for j in range(len(b) - n + 1):
                    if a[i:i + n] == b[j:j + n] and not used_a & set(range(i, i + n)) and not used_b & set(range(j, j + n)):
                        used_a |= set(range(i, i + n))
                        used_b |= set(range(j, j + n))
                        covered += n
        assert tile(np.array(a, np.uint64) + np.uint64(9), np.array(b, np.uint64) + np.uint64(9), 2) == covered, (a, b)


def test_texts_that_repeat_one_word_are_tiled_quickly(spark):
    docs = spark.createDataFrame([(1, "very " * 50_000), (2, "very good " * 9)], "doc_id long, text string")
    items = spark.createDataFrame([(7, "very " * 5_000)], "item_id long, text string")
    assert [(r.doc_id, r.covered) for r in find_contaminated(docs, items).collect()] == [(1, 5_000)]


def test_language_model_counts_exactly_and_prefers_seen_pairs(spark):
    texts = [(i, "a b a b c") for i in range(40)] + [(50, None), (60, "a b"), (61, "b b"), (62, "a d")]
    got = {r.doc_id: r for r in score_texts(spark.createDataFrame(texts, "doc_id long, text string"), F.col("doc_id") < 60).collect()}
    assert (got[50].n_tokens, got[60].n_known, got[62].n_known, got[60].train_tokens) == (1, 3, 2, 241)
    # Each of the others has a pair that the training texts lack.
    assert got[61].score < got[60].score < 0 and got[62].score < got[60].score
    assert got[60].base_score == pytest.approx(np.log10([(80.1) / (241 + 0.5)] * 2 + [41.1 / 241.5]).sum())


def test_language_model_learns_from_every_text_however_they_are_dealt(spark):
    rnd = random.Random(4)
    texts = spark.createDataFrame([(i, " ".join(rnd.choices(WORDS[:9], range(1, 10), k=rnd.randint(1, 30)))) for i in range(200)], "doc_id long, text string")
    one, many = ({r.doc_id: r.score for r in score_texts(texts.repartition(n), F.lit(True)).collect()} for n in (1, 100))
    assert one == pytest.approx(many, rel=1e-9)


def test_classifiers_learn_and_score_empty_texts(spark):
    rnd = random.Random(1)
    plain = lambda: " ".join(rnd.choice(WORDS) for _ in range(40))
    made = [(i, plain().upper().replace(" ", "!! ") if i % 4 == 0 else plain() + (" blockhead" if i % 3 == 0 else ""), int(i % 4 != 0), int(i % 3 == 0 and i % 4 != 0)) for i in range(300)]
    frame = spark.createDataFrame(made, "doc_id long, text string, good int, bad int")
    quality = score_quality(frame, fit_neighbours(frame.where("doc_id < 200").withColumn("_label", F.col("good")))).where("doc_id >= 200").collect()
    assert np.mean([(r.score >= 0.5) == bool(r.good) for r in quality]) > 0.95
    model = fit_toxicity(frame.where("doc_id < 200").withColumn("_label", F.col("bad")))
    assert np.mean([(r.score >= 0.5) == bool(r.bad) for r in score_toxicity(frame, model).where("doc_id >= 200").collect()]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, "")], "score long, text string")
    assert all(0 <= r.score <= 1 for r in score_toxicity(odd, model).collect())


def test_quality_depends_on_words_as_well_as_on_style(spark):
    """Good and poor texts here are spelt and laid out alike, with words of the same letters and lengths."""
    rnd = random.Random(8)
    made = ["".join(rnd.choice("aeioulnrst") for _ in range(6)) for _ in range(160)]
    say = lambda own: " ".join(rnd.choice(own if rnd.random() < 0.4 else made[80:]) for _ in range(rnd.randint(30, 90)))
    rows = [(i, say(made[:40] if i % 2 else made[40:80]), i % 2) for i in range(600)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, good int")
    got = score_quality(frame, fit_neighbours(frame.where("doc_id < 400").withColumn("_label", F.col("good")))).where("doc_id >= 400").collect()
    assert np.mean([(r.score >= 0.5) == bool(r.good) for r in got]) > 0.95


def test_chat_round_trip_learns_each_answer_once():
    marks = r"<|user|> <\|x </s>[INST] ok [/INST] [\\INST] <s>"
    assert chat.unescape(chat.escape(marks)) == marks
    turns = [("system", "be brief")] + [(("user", "assistant")[i % 2], f"{marks} {i} " + "word " * 30) for i in range(40)]
    read, learned = [], []
    for text, repeated, loss in chat.windows(iter(turns), budget=200, history=80):
        read += chat.read_turns(text)[repeated:]
        learned += [chat.unescape(text[s["begin"]:s["end"]]) for s in loss]
    assert read == turns
    assert learned == [t for r, t in turns if r == "assistant"]


def test_words_hash_alike_wherever_they_stand():
    t = words_of(pa.array(["the cat", None, " THE\tcat\n", "é the"]))
    said = [bytes(t.data[a:b]).decode().lower() for a, b in zip(t.start, t.end)]
    assert len(set(zip(said, t.code.tolist()))) == len(set(said)) == 3


def test_fitting_the_quality_classifier_leaves_the_sample_to_tasks(spark):
    rnd = random.Random(5)
    texts = [(" ".join(rnd.choice(["one", "Two", "3", "four!"]) for _ in range(20)), i % 2) for i in range(1500)]
    frame = spark.createDataFrame(texts, "text string, _label int").repartition(3)
    tracemalloc.start()
    model = fit_neighbours(frame)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(model.labels) == 1500 and most < 8e6  # the counts of all terms are 12 MB as single floats


def test_rounded_hashes_hide_no_similar_document(spark, monkeypatch):
    """With few bits most runs seem to be shared, and the groups stay what they are."""
    rnd = random.Random(6)
    base = [[f"w{rnd.randrange(500)}" for _ in range(60)] for _ in range(12)]
    texts = [" ".join(b + ["end"] * i) for b in base for i in range(3)] + ["a b", "a b", ""]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    want = {i: i // 3 * 3 if i < 36 else min(i, 36) if i < 38 else i for i in range(len(texts))}
    for bits in (40, 7):
        monkeypatch.setattr(similarity_join, "ASKED_BITS", bits)
        assert {r.doc_id: r.component_id for r in similar_documents(docs).collect()} == want


def test_runs_are_asked_for_in_little_room():
    rnd = random.Random(7)
    docs = pa.record_batch({"text": [" ".join(str(rnd.random()) for _ in range(20_000))]})
    codes, _ = similarity_join._ask(docs)
    assert len(codes) > 19_900 and len(pa.compress(to_bytes(codes), "lz4")) < 5 * len(codes)
