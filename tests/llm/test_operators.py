"""The training-data operators against brute force, exact round trips and labels, on small made-up rows."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from caregrid.llm import (chat_format, language_mixture, near_duplicates, nearest_vectors, packing, personal_data,
                          quality_classifier, quality_rules, source_mixing, url_filter)

DOCUMENT = "doc_id long, text string, lang string, source string, taken string"


def words(rnd, count, vocabulary=400):
    return " ".join(f"w{rnd.randrange(vocabulary)}" for _ in range(count))


@pytest.fixture(scope="module")
def documents():
    """Made-up texts with copies, edited copies, null, blank and very long ones, repeated rows and null columns."""
    rnd = random.Random(4)
    texts = [words(rnd, rnd.choice([3, 20, 90, 250])) for _ in range(60)]
    for base in texts[:12]:
        texts.append(base)
        for _ in range(4):
            edited = base.split()
            for _ in range(max(1, len(edited) // 40)):
                edited[rnd.randrange(len(edited))] = "changed"
            texts.append(" ".join(edited))
    texts += [None, "", " \n\t", "One two\nthree  FOUR", words(rnd, 30_000), "x" * 300_000, "a b c " * 50]
    rows = [(i, t, ["en", None, "de"][i % 3], ["s1", "s1", "s1", "s2", None][i % 5], "x") for i, t in enumerate(texts)]
    return rows + rows[:2] + [(None, "no id at all here", None, None, None)]


def shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_equal_brute_force(spark, documents):
    rows = [r for r in documents if r[0] is not None]
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCUMENT)).collect()}
    sets = {r[0]: shingles(r[1]) for r in rows}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_a_crowd_of_near_copies_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CROWD", 5)
    rnd = random.Random(2)
    base = words(rnd, 150).split()
    rows = []
    for i in range(80):
        text = list(base)
        for k in rnd.sample(range(150), rnd.randrange(9)):
            text[k] = f"own{i}"
        rows.append((i, " ".join(text)))
    # Outside the crowd, but with many of its shingles.
    rows += [(100 + i, " ".join(base[:90 + i] + [f"other{i}_{k}" for k in range(60 - i)])) for i in range(0, 60, 4)]
    test_near_duplicates_equal_brute_force(spark, [(*r, None, None, None) for r in rows])


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCUMENT)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert source_mixing.mix(none).count() == 0
    assert quality_rules.judge(none, labels).count() == 0
    assert quality_classifier.score_documents(none, quality_classifier.train(none, labels)).count() == 0
    assert language_mixture.identify(none, language_mixture.train(none)).count() == 0
    assert personal_data.redact(personal_data.detect(none).drop("pii_spans")).count() == 0
    assert packing.pack(none, os.environ["TOKENIZER_DIR"]).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_vectors.nearest(vectors, F.lit(True)).count() == 0


def test_personal_data_spans():
    # Made-up addresses and numbers; the card and account numbers are public test values.
    find = lambda text: [(s.kind, text[s.start:s.end], s.clear) for s in personal_data.find_spans(text)]
    assert find("é a.b@c.de, @x.y z@w.v@q.r") == [("email", "a.b@c.de", True), ("email", "z@w.v", True)]
    assert find("1.2.3.4 1.2.3.400 00001.2.3.4.5") == [("ip", "1.2.3.4", True), ("ip", "00001.2.3.4", True)]
    assert find("4111 1111 1111 1111 4111 1111 1111 1112") == []  # one run of 32 digits
    assert find("pay 4111-1111-1111-1111.") == [("card", "4111-1111-1111-1111", True)]
    assert find("call +1 (523) 555-6688 now") == [("phone", "+1 (523) 555-6688", True)]
    assert find("phone 523-555-6688") == [("phone", "523-555-6688", False)] and find("code 523-555-6688") == []
    assert find("account GB82 WEST 1234 5698 7654 32") == [("iban", "GB82 WEST 1234 5698 7654 32", False)]
    assert find("GB83 WEST 1234 5698 7654 32") == [] and find("1" * 50_000 + "@" * 50_000) == []


def test_account_numbers_end_before_the_next_word():
    # Public test values of account numbers, with made-up words after them.
    german, british, norwegian = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947"
    find = lambda text: [text[s.start:s.end] for s in personal_data.find_spans(text) if s.kind == "iban"]
    for after in (" BIC COBADEFFXXX", " EUR 500", " 500", " A B C D E F", " Bank", ""):
        assert find(f"IBAN {german}{after}") == [german]
        assert find(f"IBAN {german.replace(' ', '')}{after}") == [german.replace(" ", "")]
    assert find(f"{norwegian} {german} {british} AB12 {norwegian}") == [norwegian, german, british, norwegian]


def test_redaction_keeps_rows_and_columns(spark):
    rows = [(1, "to a@b.cd 1.2.3.4", "k"), (None, None, None), (2, "", "k")]  # made-up address
    got = personal_data.redact(spark.createDataFrame(rows, "doc_id long, text string, pii_spans string")).collect()
    assert [tuple(r) for r in got] == [(1, "to <EMAIL> <IP>", "k"), (None, None, None), (2, "", "k")]


def test_conversations_read_back_exactly(spark):
    # Made-up turns that hold the template's own marks.
    rnd = random.Random(1)
    parts = ["\\", "### ", "</turn>", "\n", "### user: ", " ok", "é", "$1", ": ", "%3A"]
    rows = [(c, t, rnd.choice(["user", "assistant", "a:b%3A\n<x", ""]), "".join(rnd.choices(parts, k=rnd.randrange(8))))
            for c in range(60) for t in range(4)] + [(None, None, None, None)]
    read = chat_format.parse_conversations(chat_format.format_conversations(
        spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))).collect()
    want = defaultdict(list)
    for c, _, role, text in rows:
        want[c].append((role or "", text or ""))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in read} == want
    assert {r.conv_id: r.loss_texts for r in read} == {c: [t for r, t in v if r == "assistant"] for c, v in want.items()}


def test_text_counts_equal_brute_force(spark, documents):
    rows = [r[:2] for r in documents] + [(900, "a\n a\nb !#\n\n \na\na"), (901, "A b A b A b c d A b c")]
    got = quality_rules.text_counts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for r in got:
        text = r.text or ""
        found = re.findall(r"[^ \t-\r]+", text)
        windows = list(zip(found, found[1:], found[2:]))
        times = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\f\r")]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(found), sum(map(len, found)), len(lines) - len(set(lines)), len(covered))


def test_allowed_rejections_follow_the_binomial(spark):
    from math import comb
    for good in (0, 1, 100, 500):
        below = np.cumsum([comb(good, k) * 0.03**k * 0.97**(good - k) for k in range(good + 1)])
        got = spark.range(1).select(quality_rules.most_rejected(f"{good}L", 0.03, 0.01)).head()[0]
        assert got == int((below <= 0.01).sum()) - 1


def test_all_rules_together_keep_good_documents(spark):
    """Every fault is found in some good documents, in others each time; only symbols mark poor ones alone."""
    rnd = random.Random(8)
    plain = {"n_words": 100, "word_chars": 500, "n_symbols": 0, "n_lines": 10, "n_dup_lines": 0, "n_repeat_words": 0,
             "n_capitals": 0, "n_exclamations": 0}
    faults = {"n_symbols": 60, "n_dup_lines": 9, "n_repeat_words": 40, "n_capitals": 450, "n_exclamations": 70, "word_chars": 3000}
    rows, labels = [], []
    for i in range(3000):
        good = i % 10 > 0
        fault = rnd.choice(list(faults)) if not good or rnd.random() < 0.12 else None
        if good and fault == "n_symbols":
            fault = None
        rows.append((i, *(plain | ({fault: faults[fault]} if fault else {})).values()))
        labels.append((i, int(good)))
    counts = spark.createDataFrame(rows, "doc_id long, " + ", ".join(f"{c} long" for c in plain))
    cutoffs = quality_rules.learn_cutoffs(counts, spark.createDataFrame(labels + labels[:50] + [(7, None), (None, 1)], "doc_id long, quality int"))
    assert cutoffs == {(False, "symbols"): 60}
    # A handful of good documents proves nothing, so no rule may be used.
    assert quality_rules.learn_cutoffs(counts.where("doc_id < 90"), spark.createDataFrame(labels, "doc_id long, quality int")) == {}


def test_source_mix_meets_its_targets(spark, documents):
    frame = spark.createDataFrame(documents, DOCUMENT)
    got = source_mixing.mix(frame).collect()
    taken, target = Counter(), {}
    for r in got:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - t) <= 2 for s, t in target.items())
    assert abs(sum(target.values()) - sum(r.size for r in got)) < 1e-6
    again = source_mixing.mix(frame.repartition(3)).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, again))


def test_full_sources_pass_their_share_on(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 1000), (None, 90)], "source string, source_size long")
    got = {r.source: r.target for r in source_mixing.source_targets(sizes).collect()}
    assert got["a"] == 30 and got["b"] == 300 and got[None] == 270 and abs(got["c"] - 600) < 1e-9


def test_url_rules(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("b.com", "/en", "block"), ("B.com", "/en", "allow"), ("b.com", "/en/x", "allow")],
                                  "host string, path string, verdict string")
    urls = ["http://a.B.com/english", "http://b.com/en/x?q", "http://xb.com/en", "http://b.com", "b.com/en", None, "x://b.com?/en", "a://b.net/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").withColumn("rule", F.lit(5))
    got = [(r.rule, r.verdict) for r in url_filter.judge(pages, rules).orderBy("page_id").collect()]
    assert got == [("b.com/en", "block"), ("b.com/en/x", "allow"), ("com/", "allow")] + [(None, "allow")] * 5


def test_packed_tokens_are_the_tokenizers(spark, documents):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = [r[:2] for r in documents if r[0] is not None and r[0] != 125][:-2]
    rows += [(1000 + k, t) for k, t in enumerate([" a  b   c ", "it's\n \n x", "a \nb", "\u00a0 a\u3000 b", "don't  ", "x\t y", "<|endoftext|>",
                                                          "a <|endoftext|>  b c<|endoftext|><|endoftext|>", "<|endoftext|> d"])]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(spark.createDataFrame(rows, "doc_id long, text string"), folder, 256).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, len(r.ids) // 4))
    for doc_id, text in rows:
        ids = np.frombuffer(b"".join(p.ids for p in sorted(pieces[doc_id], key=lambda p: p.start)), dtype="<u4")
        assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [1], text and text[:40]
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256 and ends[-1] & (ends[-1] - 1) == 0


def test_hilbert_keys_are_a_walk_through_all_cells():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = packing.hilbert_keys(cells, 3)
    walk = cells[np.argsort(keys)]
    assert sorted(keys) == list(range(512)) and (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def test_nearest_vectors_find_most_true_neighbours(spark):
    random_ = np.random.default_rng(5)
    points = random_.normal(size=(600, 16)).astype("float32")
    points[300:340] = points[300]
    rows = [(i, v.tolist()) for i, v in enumerate(points)] + [(700, None), (701, [0.0] * 16), (702, [float("nan")] * 16), (None, [1.0] * 16)]
    got = defaultdict(list)
    for r in nearest_vectors.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0).collect():
        got[r.query_id].append((r.rank, r.vec_id, r.score))
    found = 0
    for q in range(0, 600, 20):
        scores = (points.astype(float) * points[q].astype(float)).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:20]
        mine = sorted(got[q])
        assert [r for r, _, _ in mine] == list(range(1, 21)) and all(abs(s - scores[i]) < 1e-9 for _, i, s in mine)
        found += len({i for _, i, _ in mine} & set(best))
    assert len(got) == 30 and found >= 0.9 * 600


def test_few_vectors_are_all_found(spark):
    random_ = np.random.default_rng(6)
    for count in (1, 10, 23):
        rows = [(i, v.tolist()) for i, v in enumerate(random_.normal(size=(count, 16)))]
        got = defaultdict(set)
        for r in nearest_vectors.nearest(spark.createDataFrame(rows + rows[:5] * 9, "vec_id long, embedding array<double>"), F.lit(True)).collect():
            got[r.query_id].add(r.vec_id)
        assert [len(got[q] - {q}) for q in range(count)] == [min(20, count - 1)] * count


def test_models_on_labelled_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held = F.col("doc_id") % 3 == 0
    model = quality_classifier.train(documents, labels.where(~held))
    scored = quality_classifier.score_documents(documents.where(held), model).join(labels, "doc_id")
    assert scored.where((F.col("quality_score") >= 0.5) == (F.col("quality") == 1)).count() >= 0.95 * scored.count()
    learned = language_mixture.train(documents.where(~held))
    told = language_mixture.identify(documents.where(held), learned).where("lang is not null")
    assert told.where("lang = lang_pred").count() >= 0.95 * told.count()
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "")], "doc_id long, text string")
    assert [r.lang_pred for r in language_mixture.identify(odd, learned).collect()] == ["und"] * 3


def test_language_sample_survives_repeated_rows(spark):
    """Made-up texts: one language is the same document over and over, the other has many of its own."""
    many = spark.range(9000).selectExpr("id + 10 as doc_id", "'uno dos tres cuatro' as text", "'es' as lang")
    same = spark.range(9000).selectExpr("id % 2 as doc_id", "'one two three four' as text", "'en' as lang")
    learned = language_mixture.train(many.union(same), sample_rows=50)
    assert learned.languages == ("en", "es")
    got = language_mixture.identify(spark.createDataFrame([(1, "three two"), (2, "tres dos")], "doc_id long, text string"), learned)
    assert [r.lang_pred for r in got.orderBy("doc_id").collect()] == ["en", "es"]


def test_a_text_can_mix_all_learned_languages(spark):
    # Made-up languages with letters of their own.
    rnd = random.Random(3)
    letters = {"aa": "abcde", "bb": "fghij", "cc": "klmno", "dd": "pqrst", "ee": "uvwxy"}
    speak = lambda lang, count: " ".join("".join(rnd.choices(letters[lang], k=6)) for _ in range(count))
    learned = language_mixture.train(spark.createDataFrame(
        [(i, speak(lang, 300), lang) for i, lang in enumerate(sorted(letters) * 5)], "doc_id long, text string, lang string"))
    mixed = [dict(zip(sorted(letters), counts)) for counts in ([40, 30, 20, 10, 0], [10, 20, 30, 40, 50], [2000, 900, 0, 90, 8], [50, 0, 0, 0, 0])]
    texts = [(i, " ".join(speak(lang, n) for lang, n in counts.items() if n)) for i, counts in enumerate(mixed)]
    got = language_mixture.identify(spark.createDataFrame(texts, "doc_id long, text string"), learned).orderBy("doc_id").collect()
    for counts, r in zip(mixed, got):
        total = sum(counts.values())
        assert r.lang_shares == pytest.approx({lang: n / total for lang, n in counts.items() if n}, abs=0.01)
        assert r.lang_pred == max(counts, key=counts.get) and r.lang_score == pytest.approx(max(counts.values()) / total, abs=0.01)


def test_distinct_documents_lose_no_text(spark):
    # Made-up rows: shared ids, missing ids and texts, and a document whose id is the hash of a missing text.
    rnd = random.Random(8)
    a, b, c, d = (words(rnd, 60) for _ in range(4))
    rows = [(42, a), (None, None), (None, None), (5, b), (5, c), (5, c), (3, b), (4, c), (None, d), (None, d), (6, None), (6, None)]
    got = corpus_pipeline.distinct_documents(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert Counter(r.text for r in got) == {a: 1, b: 1, c: 1, d: 1, None: 3}
    assert (42, a) in got and (6, None) in got
