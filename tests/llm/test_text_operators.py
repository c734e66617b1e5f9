"""Quality, language, toxicity, decontamination and packing on small tables, with odd rows."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from pitwall.llm import decontaminate, language, packing, quality, toxicity

DOCUMENTS = "doc_id long, text string, lang string, score double, label int, contamination string"


def documents(spark, rows):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, 9.0, 5, "own") for i, t, lang in rows], DOCUMENTS)


def prose(i, words="the old race went on under a grey sky and every driver held the line".split()):
    random = np.random.default_rng(i)
    return " ".join(random.choice(words, 40)).capitalize() + "."


@pytest.fixture(scope="module")
def graded(spark):
    """Made-up prose (good) and shouted or starred junk (poor), with null, empty and repeated rows."""
    rows = [(i, prose(i) if i % 3 else prose(i).upper().replace(" ", "!! "), "en") for i in range(90)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(90)] + [(1, 1), (None, 1), (7, None)], "doc_id long, quality int")
    return documents(spark, [*rows, rows[1], (200, None, None), (201, "", None), (202, "x " * 200_000, "en"), (None, "a", "en")]), labels


def test_quality_separates_prose_from_junk(graded):
    docs, labels = graded
    model = quality.fit(docs, labels)
    rows = quality.score(docs, model).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert 0 <= r["score"] <= 1
        if r["doc_id"] is not None and r["doc_id"] < 90:
            assert (r["score"] >= quality.CUT_SCORE) == (r["doc_id"] % 3 > 0)
    kept = quality.keep_good(docs, model)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect() if (r["doc_id"] or 999) < 90} == {i for i in range(90) if i % 3}


def test_quality_without_labels_keeps_everything(spark, graded):
    docs, labels = graded
    model = quality.fit(docs, labels.limit(0))
    assert quality.keep_good(docs, model).count() == docs.count()
    assert quality.score(docs.limit(0), model).count() == 0


def test_preference_weights_match_the_gradient():
    random = np.random.default_rng(1)
    better, worse = random.normal(0.5, 1, (300, 3)), random.normal(0, 1, (300, 3))
    w = quality.preference_weights(better, worse)
    d = better - worse
    assert np.allclose(d.T @ (1 / (1 + np.exp(d @ w))), w, atol=1e-5)


def test_language_by_shortest_code(spark):
    """Invented words of two made-up languages; held-out texts are told apart."""
    parts = {"aa": ["kala", "mino", "tevu", "raso"], "bb": ["schtro", "krend", "pflum", "grons"]}
    random = np.random.default_rng(0)
    text = lambda lang: " ".join("".join(random.choice(parts[lang], 2)) for _ in range(60))
    docs = documents(spark, [(i, text("aa" if i % 2 else "bb"), "aa" if i % 2 else "bb") for i in range(80)])
    trees = language.shared(docs, language.train(docs.where("doc_id < 60")))
    odd = documents(spark, [(100, None, None), (101, "", "aa"), (102, "12 + 3 = !", "bb"), (103, text("aa") * 300, None)])
    found = {r["doc_id"]: r for r in language.identify(docs.unionByName(odd), trees).collect()}
    assert all(found[i]["lang_pred"] == ("aa" if i % 2 else "bb") for i in range(80))
    assert [found[i]["lang_pred"] for i in (100, 101, 102, 103)] == ["und", "und", "und", "aa"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert {r["doc_id"] for r in language.keep_identified(odd, trees).collect()} == {103}
    nothing = language.shared(docs, language.train(docs.limit(0)))
    assert {r["lang_pred"] for r in language.identify(docs, nothing).collect()} == {"und"}


def test_every_context_predicts_with_chances_that_sum_to_one():
    data = np.frombuffer(b"abracadabra abracadabra simsalabim " * 20, np.uint8)
    symbols, context = language._symbols(data, np.array([0, len(data)]))
    gram, count = np.unique(context * language.SYMBOLS + symbols, return_counts=True)
    trees = language.freeze(["x"], np.zeros(len(gram), int), gram, count)
    chances = 2.0 ** -trees.bits.reshape(-1, language.SYMBOLS)
    assert np.allclose(chances.sum(axis=1), 1, atol=1e-3)
    bits = trees.code_lengths(pa.array(["abracadabra", "zzzzzzzzzzz"]))[:, 0]
    assert bits[0] < bits[1] / 2


def test_more_languages_leave_every_language_its_contexts():
    gram, count = np.unique(np.random.default_rng(3).integers(4, 12, (5000, 4)) @ language.SYMBOLS ** np.arange(4), return_counts=True)

    def contexts(n):
        own = np.repeat(np.arange(n), len(gram))
        trees = language.freeze([f"l{i}" for i in range(n)], own, np.tile(gram, n), np.tile(count, n), table_bytes=1 << 18)
        return len(trees.bits) // language.SYMBOLS

    assert contexts(40) == contexts(4) > 100


def test_toxicity_finds_unseen_documents_and_evidence(spark):
    """Made-up insults stand in for toxic words."""
    insult = lambda i: " ".join([prose(i), *(["blorgface", "snurfling"][: 1 + i % 2])])
    docs = documents(spark, [(i, insult(i) if i % 4 == 0 else prose(i), "en") for i in range(200)] + [(300, None, None), (301, "", None)])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 200) if i % 5], "doc_id long, toxic int")
    rows = {r["doc_id"]: r for r in toxicity.rate(docs, labels).collect()}
    assert len(rows) == 202
    assert all((rows[i]["score"] >= toxicity.CUT_SCORE) == (i % 4 == 0) for i in range(200))
    assert rows[300]["evidence"] == [] and rows[301]["score"] < toxicity.CUT_SCORE
    assert all(x % 4 == 0 for x in rows[40]["evidence"]) and rows[40]["evidence"]
    assert toxicity.rate(docs, labels.limit(0)).where("score >= 0.3").count() == 0


@pytest.mark.parametrize("ending", ["", " {}"], ids=["copies", "near copies"])
def test_a_family_of_toxic_copies_hides_no_insult(spark, ending):
    """Made-up insults stand in for toxic words, made-up words for a long toxic text."""
    long_text = " ".join(f"{a}{b}{c}ish" for a in "bdfgklmnprst" for b in "aeiou" for c in "bdfgklmnprstvwxz")
    docs = documents(spark, [
        *((i, prose(i) + " blorgface" * (i % 4 == 0), "en") for i in range(200)),
        *((1000 + i, long_text + ending.format(prose(i)), "en") for i in range(100)),
    ])
    labels = spark.createDataFrame(
        [(i, int(i % 4 == 0)) for i in range(200) if i % 5] + [(1000 + i, 1) for i in range(100)], "doc_id long, toxic int")
    rows = {r["doc_id"]: r["score"] for r in toxicity.rate(docs, labels).collect()}
    assert all((rows[i] >= toxicity.CUT_SCORE) == (i % 4 == 0) for i in range(200))


def test_block_max_index_equals_a_full_scan():
    random = np.random.default_rng(5)
    vectors = np.where(random.random((500, 30)) < 0.1, random.random((500, 30)), 0)
    vectors = vectors[vectors.any(axis=1)]
    vectors /= np.sqrt((vectors**2).sum(axis=1))[:, None]
    ids = random.permutation(len(vectors))
    index = toxicity.BlockMaxIndex(vectors, ids, np.zeros(len(vectors)), block=16)
    for q in vectors[:60]:
        terms = np.flatnonzero(q)
        rows, cosines = index.nearest(terms, q[terms], 10)
        full = np.round(vectors @ q, 9)
        best = [i for i in np.lexsort((ids, -full))[:10] if full[i] > 0]
        assert index.ids[rows].tolist() == ids[best].tolist()
        assert np.allclose(cosines, full[best])


ITEM = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"


def test_decontamination_marks_windows_in_the_original(spark):
    texts = [
        (1, f"Well, {ITEM.replace(' ', ', ').upper()}!", None), (2, "twelve words only " + ITEM[:60], None), (3, None, None),
        (4, "", None), (5, "É tiny--ITEM here", None), (6, " ".join([ITEM, *(["filler"] * 400)]), None), (6, "tiny item", None),
    ]
    bench = spark.createDataFrame([(1, ITEM), (2, "Tiny item"), (None, "filler four"), (3, None), (4, "  "), (2, "tiny item")],
                                  "item_id long, text string")
    docs = documents(spark, texts)
    rows = decontaminate.find_benchmark(docs, bench).select("doc_id", "text", "contamination.*").collect()
    one = next(r for r in rows if r["doc_id"] == 1)
    assert (one["n_words"], one["n_hit"], one["items"]) == (15, 14, ["1"])
    span = one["passages"][0]
    assert one["text"][span["start"]: span["end"]].lower().replace(",", "") == ITEM
    five = next(r for r in rows if r["doc_id"] == 5)
    assert five["text"][five["passages"][0]["start"]: five["passages"][0]["end"]] == "tiny--ITEM"
    assert [r["n_hit"] for r in rows if r["doc_id"] in (2, 3, 4)] == [0, 0, 0]
    clean = decontaminate.keep_clean(docs, bench)
    assert clean.columns == [c for c in docs.columns if c != "contamination"]
    assert sorted(r["doc_id"] for r in clean.collect()) == [2, 3, 4, 6]
    assert decontaminate.keep_clean(docs, bench.limit(0)).count() == len(texts)


def test_decontamination_is_the_same_over_several_automata(spark, monkeypatch):
    random = np.random.default_rng(2)
    words = [f"w{i}" for i in range(12)]
    bench = spark.createDataFrame([(i, " ".join(random.choice(words, 4))) for i in range(40)], "item_id long, text string")
    docs = documents(spark, [(i, " ".join(random.choice(words, 60)), None) for i in range(40)])
    whole = decontaminate.find_benchmark(docs, bench, keep=["doc_id"]).collect()
    monkeypatch.setattr(decontaminate, "AUTOMATON_BYTES", 200)
    parts = decontaminate.find_benchmark(docs, bench, keep=["doc_id"]).collect()
    assert sorted(whole) == sorted(parts) and any(r["contamination"]["n_hit"] for r in whole)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_cached_ids_equal_whole_text_ids(vocabulary):
    encoder = packing.CachedTokenizer(vocabulary)
    texts = [
        "", " ", "a", " a  b   c ", "a \n\n b\t c\r\n", "it's we'll 'tis o'clock's", "12 3a a3, a,b ,a ...!", "<|endoftext|> a",
        "é É—x … ½ ² \x1c x \x85 y", "a_b _a a_ ' 'll.", "日本語 テスト。 a。", "Word, word. (word) “word”",
    ]
    for text in texts * 2:
        assert encoder.encode(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(spark, vocabulary):
    docs = documents(spark, [(i, prose(i) * (i % 9), "en") for i in range(120)] + [(500, None, None), (501, "word " * 9000, None)])
    rows = packing.pack_documents(docs, vocabulary, sequence=256, with_ids=True).collect()
    ids = {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        own = ids.setdefault(r["doc_id"], [])
        assert r["start"] == len(own) and r["length"] == len(r["ids"]) <= 256
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        assert r["piece"] == 0 or r["length"] == 256
        own += r["ids"]
    encoder = packing.tokenizer_at(vocabulary).tokenizer
    for r in docs.collect():
        assert ids[r["doc_id"]] == [*encoder.encode(r["text"] or "", add_special_tokens=False).ids, 0]
    filled = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 256
    assert packing.pack_documents(docs.limit(0), vocabulary).count() == 0


def test_best_fit_prefers_the_tightest_and_closes_the_fullest():
    bins = packing.OpenSequences(sequence=10, most=2)
    assert [bins.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    assert [bins.place(n) for n in (8, 9, 5, 1, 5)] == [(2, 0), (3, 0), (4, 0), (2, 8), (4, 5)]
