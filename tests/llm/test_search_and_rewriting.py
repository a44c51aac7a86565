"""Hard negatives, benchmark passages and fill-in-the-middle against brute force and exact round trips, on made-up rows."""

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from caregrid.llm import decontamination, fill_in_middle, hard_negatives

VECTOR = "vec_id long, embedding array<float>, label int, codes string"


def vector_rows(count, dimensions, seed=1):
    rnd = np.random.default_rng(seed)
    rows = [(i, [float(x) for x in rnd.normal(size=dimensions).astype(np.float32)], int(rnd.integers(0, 3)), "x") for i in range(count)]
    same = rows[3][1]
    rows += [(count + k, same, k % 3, "x") for k in range(40)]  # copies of one vector
    odd = [None, [None] * dimensions, [math.nan] + [0.0] * (dimensions - 1), [math.inf] + [0.0] * (dimensions - 1)]
    rows += [(2000 + k, vector, 1, None) for k, vector in enumerate(odd)]
    return rows + [(3000, [0.0] * dimensions, 1, None), (3001, same, None, None), (None, same, 1, None), (3002, same[:5], 2, None), rows[10], rows[10]]


def mined(rows, anchors):
    """Expected rows of ``hard_negatives`` by full search."""
    vectors = {}
    for vec_id, vector, label, _ in rows:
        if vec_id is not None and label is not None and vector and all(x is not None and math.isfinite(x) for x in vector):
            vectors[vec_id] = label, [math.floor(256 * x) for x in vector]
    found = set()
    for anchor in filter(anchors, vectors):
        own, point = vectors[anchor]
        scored = sorted((-sum(a * b for a, b in zip(point, v)), i, label) for i, (label, v) in vectors.items() if i != anchor)
        for positive, positive_id in [(-s, i) for s, i, label in scored if label == own][:5]:
            band = [(i, -s) for s, i, label in scored if label != own and 50 * positive <= -100 * s <= 95 * positive][:3]
            found |= {(anchor, positive_id, rank, i, positive, s) for rank, (i, s) in enumerate(band, 1)}
    return found


@pytest.mark.parametrize("dimensions", [6, 64, 70])
def test_hard_negatives_equal_a_full_search(spark, monkeypatch, dimensions):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 20)
    monkeypatch.setattr(hard_negatives, "VECTOR_BLOCK", 100)
    rows = vector_rows(400, dimensions)
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, VECTOR), F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(set(got)) and set(got) == mined(rows, lambda i: i % 10 == 0)


def test_hard_negatives_of_few_or_no_vectors(spark):
    for count in (0, 1, 3):
        rows = [(i * 10, [1.0, 0.5 * i], i % 2, None) for i in range(count)]
        got = hard_negatives.hard_negatives(spark.createDataFrame(rows, VECTOR), F.col("vec_id") % 10 == 0)
        assert {tuple(r) for r in got.collect()} == mined(rows, lambda i: True)


def test_the_intervals_hold_the_exact_products():
    rnd = np.random.default_rng(2)
    vectors = np.floor(256 * rnd.normal(size=(300, 30)))
    turns = hard_negatives.rotations(30)
    low, high = hard_negatives.Estimator(*hard_negatives.encode(vectors, turns), turns).intervals(vectors[7])
    exact = vectors @ vectors[7]
    assert ((low <= exact) & (exact <= high)).all()
    assert (high - low).mean() < 0.4 * np.linalg.norm(vectors, axis=1).mean() * np.linalg.norm(vectors[7])


def benchmark_rows(rnd):
    text = [" ".join(f"b{rnd.randrange(30)}" for _ in range(rnd.choice([1, 2, 3, 7, 10, 11, 25]))) for _ in range(40)]
    return [*enumerate(text), (90, None), (91, ""), (92, "?! --"), (93, text[5]), (93, text[6]), (94, "Ünï-Çode, ß"), (95, "the " * 14)]


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected_passages(text, items):
    words, hits, found = words_of(text), set(), set()
    for item_id, item in items:
        own = words_of(item)
        size = min(10, len(own))
        windows = {tuple(own[k:k + size]) for k in range(len(own) - size + 1)} if own else set()
        for k in range(len(words) - size + 1):
            if tuple(words[k:k + size]) in windows:
                hits |= set(range(k, k + size))
                found.add(str(item_id))
    return len(words), sorted(hits), sorted(found)


@pytest.mark.parametrize("block_windows", [200_000, 40])
def test_benchmark_passages_equal_brute_force(spark, block_windows):
    rnd = random.Random(3)
    items = benchmark_rows(rnd)
    texts = [" ".join(f"b{rnd.randrange(60)}" for _ in range(rnd.choice([0, 1, 9, 10, 60, 400]))) for _ in range(80)]
    for _, item in items[:40]:
        own = item.split(" ")
        texts += ["intro, " + "; ".join(own).upper() + ". End", " ".join(own[1:]), "b1 " * rnd.randrange(3) + item]
    texts += [None, "", " ?? ", "ünï çode ß", "the " * 30, "B1" * 2_000_000, "b3 b4 " * 50_000 + items[6][1]]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    rows += [rows[100], rows[100], (None, texts[101], None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, items string, n_words int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.contamination(documents, benchmark, block_windows=block_windows)
    got = sorted(((r.doc_id, r.n_words, r.hits, r.items) for r in got.collect()), key=str)
    assert got == sorted(((r[0], *expected_passages(r[1], items)) for r in rows), key=str)


def test_no_benchmark_or_no_documents(spark):
    documents = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    got = decontamination.contamination(documents, benchmark.limit(0)).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(1, 2, [], []), (2, 0, [], [])]
    assert decontamination.contamination(documents.limit(0), benchmark).count() == 0


TEXTS = ["", None, "one line", "a\nb\n", "\n", "\n\n\nx", "ä€😀 mixed\nß\n😀😀\n€", "holds <S> a mark\nand more", "x" * 300_000 + "\nend", "é\n" * 90_000]


def split_text(doc_id, text, unit):
    """Expected n, form, prefix and middle, and output, from character positions alone."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    if not text or "<S>" in text:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    first = h[3] % 100 < 50
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if first else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if first else "psm", len(prefix), len(middle), output


@pytest.mark.parametrize("unit", ["line", "character"])
def test_infilling_cuts_and_restores_every_text(spark, unit):
    rows = [(i, TEXTS[i % len(TEXTS)], "x") for i in range(60)] + [(None, TEXTS[3], None), (6, TEXTS[6], None)]
    made = fill_in_middle.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, output string"), unit)
    got = made.withColumn("back", fill_in_middle.restored("output", "form")).collect()
    assert len(got) == len(rows) and {r.form for r in got} == {"plain", "psm", "spm"}
    texts = {r[0]: r[1] or "" for r in rows}
    for r in got:
        assert r.back == texts[r.doc_id]
        assert tuple(r)[1:6] == split_text(r.doc_id, texts[r.doc_id], unit)


def test_infilling_shares_and_empty_table(spark):
    rows = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc").alias("text"))
    forms = {r.form: r["count"] for r in fill_in_middle.fill_in_middle(rows, changed_percent=50, suffix_first_percent=0).groupBy("form").count().collect()}
    assert set(forms) == {"plain", "psm"} and 150 < forms["psm"] < 250
    assert fill_in_middle.fill_in_middle(rows.limit(0)).count() == 0
    with pytest.raises(ValueError):
        fill_in_middle.fill_in_middle(rows, "word")
