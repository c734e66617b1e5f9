"""Resampling, vector codes and context-tree weighting against brute force, on small tables with odd rows."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import context_weighting, resample, vector_codes

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.fixture(scope="module")
def texts(spark):
    """Invented texts: random words, a repeated row, null, empty and very long ones, ids null or repeated, clashing columns."""
    random = np.random.default_rng(7)
    words = ["Alpha", "beta", "γάμμα", "delta9", "x", "w" * 90, "no-word", "Ünder"]
    rows = [(i, " ".join(random.choice(words, random.integers(1, 60)))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, " \n\t"), (63, "long " * 60_000), (None, "beta alpha " * 20), rows[5], rows[5], (-4, "…")]
    return spark.createDataFrame([(i, t, 1, "a", 0.5) for i, t in rows], "doc_id long, text string, key int, word string, score double")


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return [" ".join(words[i: i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_crc_of_word_runs_equals_zlib(spark, texts, longest):
    expected = Counter(zlib.crc32(f.encode()) % 97 for r in texts.collect() for f in features(r["text"], longest))
    assert list(resample.bucket_counts(texts, longest, 97)) == [expected[i] for i in range(97)]


def test_radix_sort_equals_a_sort(spark):
    random = np.random.default_rng(1)
    # Most rows share one key; some have none.
    rows = [(int(k), None if i % 50 == 0 else int(v)) for i, (k, v) in enumerate(zip(random.choice([5, 5, 5, 9, -70_000], 500), random.integers(-9, 9000, 500)))]
    found = resample.in_order(spark.createDataFrame(rows, "k long, v long"), [-F.col("k"), F.col("v")], block_rows=37).collect()
    assert sorted(r["place"] for r in found) == list(range(1, 501))
    by_place = [(-r["row"]["k"], math.inf if r["row"]["v"] is None else r["row"]["v"]) for r in sorted(found, key=lambda r: r["place"])]
    assert by_place == sorted(by_place)
    assert resample.in_order(spark.createDataFrame([], "k long"), [F.col("k")]).count() == 0


def test_resampling_equals_its_formula(spark, texts):
    target = spark.createDataFrame([("alpha alpha beta",), (None,)], "text string")
    found = resample.resample(texts, target, percent=25).collect()
    seen = Counter(zlib.crc32(f.encode()) % 10_000 for r in texts.collect() for f in features(r["text"], 1))
    wanted = Counter(zlib.crc32(f.encode()) % 10_000 for f in ["alpha", "alpha", "beta"])
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (seen.total() + 10_000) / ((seen[b] + 1) * (3 + 10_000)))) for b in seen}
    expected = Counter()
    for r in texts.collect():
        own = features(r["text"], 1)
        expected[r["doc_id"], len(own), sum(gain[zlib.crc32(f.encode()) % 10_000] for f in own)] += 1
    assert Counter((r["doc_id"], r["n_features"], r["weight"]) for r in found) == expected
    enough = sorted((r for r in found if r["n_features"] >= 20), key=lambda r: (-r["score"], math.inf if r["doc_id"] is None else r["doc_id"]))
    drawn = sorted((r for r in found if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in drawn] == list(range(1, len(enough) // 4 + 1))
    assert [(r["score"], r["doc_id"]) for r in drawn] == [(r["score"], r["doc_id"]) for r in enough[: len(drawn)]]
    empty = texts.limit(0)
    assert resample.resample(empty, empty).count() == 0


def codes_by_force(x, parts, entries, rounds):
    """Plain k-means in Python's whole numbers, which have no largest value."""
    width = len(x[0]) // parts
    codes, errors = [[] for _ in x], [0] * len(x)
    for p in range(parts):
        own = [v[p * width: (p + 1) * width] for v in x]
        book = [list(v) for v in own[:entries]]
        nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(book))
        for _ in range(rounds):
            held = [nearest(v)[1] for v in own]
            for i in set(held):
                members = [v for v, h in zip(own, held) if h == i]
                book[i] = [sum(c) // len(members) for c in zip(*members)]
        for k, v in enumerate(own):
            square, i = nearest(v)
            codes[k].append(i)
            errors[k] += square
    return codes, errors


@pytest.mark.parametrize("scale", [1.0, 12_000.0])
def test_codes_equal_plain_k_means(spark, scale):
    random = np.random.default_rng(3)
    rows = [(i, [float(x) for x in random.normal(size=8) * scale]) for i in range(300)]
    rows += [(300 + i, rows[2][1]) for i in range(80)]  # copies, some of them in the first codebook
    rows.sort(key=lambda r: (r[0] * 7) % 380)
    rows = [(i, v) for i, (_, v) in enumerate(rows)]
    odd = [(900, None), (901, [1.0] * 7 + [None]), (902, [math.nan] * 8), (903, [math.inf] * 8), (904, [])]
    table = spark.createDataFrame([(i, v, "a", 1) for i, v in rows + odd], "id long, v array<double>, codes string, error int")
    found, _ = vector_codes.compress(table, "v", "id", parts=2, entries=40, rounds=3)
    found = {r["row"]["id"]: (list(r["codes"]), r["error"]) for r in found.collect()}
    codes, errors = codes_by_force([[math.floor(x * 1024) for x in v] for _, v in rows], 2, 40, 3)
    assert found == {i: (c, e) for (i, _), c, e in zip(rows, codes, errors)}


def test_codes_of_few_and_of_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0, 3.0]), (1, [1.0, 2.0, 3.0]), (2, [5.0])], "id long, v array<double>")
    found, book = vector_codes.compress(table, "v", "id", parts=2)
    assert book.shape == (3, 4)
    assert all(r["error"] == 0 for r in found.collect())
    found, book = vector_codes.compress(table.limit(0), "v", "id")
    assert (found.count(), len(book)) == (0, 0)


def chance_by_force(trained, depth):
    """Log10 probability of texts by context-tree weighting, straight from its recursion."""
    counts = Counter()

    def steps(text):
        data = (text or "").translate(LOWER).encode() + b"\xff"
        for i, byte in enumerate(data):
            context = bytes(reversed((b"\0" * depth + data)[i: i + depth]))  # nearest byte first
            for bit in range(8):
                yield context, (bit, byte >> (8 - bit)), (byte >> (7 - bit)) & 1

    for text in trained:
        for context, node, way in steps(text):
            for d in range(depth + 1):
                counts[context[:d], node, way] += 1
    deeper = {}
    for context, node, _ in counts:
        if context:
            deeper.setdefault((context[:-1], node), set()).add(context)

    def own(context, node):
        a, b = counts[context, node, 0], counts[context, node, 1]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.log(math.pi) - math.lgamma(a + b + 1)

    known = {}

    def weighted(context, node):
        if (context, node) not in known:
            log = own(context, node)
            if len(context) < depth:
                log = np.logaddexp(log, sum(weighted(c, node) for c in deeper.get((context, node), ()))) - math.log(2)
            known[context, node] = log
        return known[context, node]

    def chance(context, node, way, d):
        total = counts[context[:d], node, 0] + counts[context[:d], node, 1]
        if not total:
            return None
        estimate = (counts[context[:d], node, way] + 0.5) / (total + 1)
        below = chance(context, node, way, d + 1) if d < depth else None
        if below is None:
            return estimate
        share = math.exp(own(context[:d], node) - math.log(2) - weighted(context[:d], node))
        return share * estimate + (1 - share) * below

    return lambda text: sum(math.log10(chance(c, n, w, 0) or 0.5) for c, n, w in steps(text))


@pytest.mark.parametrize("most", [1 << 21, 40])
def test_probabilities_equal_the_recursion(spark, texts, monkeypatch, most):
    monkeypatch.setattr(context_weighting, "MOST_FREQUENT", most)
    learn = F.col("doc_id") % 3 != 0
    rows = texts.where("doc_id IS NULL OR doc_id <> 63")
    found = context_weighting.score(rows, learn).collect()
    trained = [r["text"] for r in rows.where(learn).collect()]
    model = chance_by_force(trained, context_weighting.DEPTH)
    tokens = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)), None]
    count = Counter(x for t in trained for x in tokens(t))
    base = lambda t: sum(math.log10((count[x] + 0.1) / (count.total() + 0.1 * (len(count) + 1))) for x in tokens(t))
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    expected = sorted(((r["doc_id"], len(tokens(r["text"])), sum(count[x] > 0 for x in tokens(r["text"])), count.total(),
                        base(r["text"]), model(r["text"])) for r in rows.collect()), key=key)
    for own, wanted in zip(sorted(map(tuple, found), key=key), expected, strict=True):
        assert own[:4] == wanted[:4]
        assert own[4:] == pytest.approx(wanted[4:], rel=1e-8)


def test_probabilities_without_training_texts(spark, texts):
    found = context_weighting.score(texts, F.lit(False)).where("doc_id = 61").first()
    assert (found["n_known"], found["train_tokens"]) == (0, 0)
    assert found["score"] == pytest.approx(-8 * math.log10(2))
    assert context_weighting.score(texts.limit(0), F.lit(True)).count() == 0
