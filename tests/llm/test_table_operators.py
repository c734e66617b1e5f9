"""Near duplicates, components, vector search, page text, URL trust and reply trees, with odd rows."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import html_text, near_dedup, reply_trees, topk, url_filter
from pitwall.llm.components import components, parts
from pitwall.llm.queries import conversation_digests


def groups_of(nodes, links):
    root = {n: n for n in nodes}
    for a, b in links * len(nodes):
        root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_equal_a_search(spark):
    random = np.random.default_rng(0)
    links = [(int(a), int(b)) for a, b in random.integers(0, 60, (45, 2))] + [(100 + i, 101 + i) for i in range(20)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = groups_of({x for link in links for x in link if link[0] != link[1]}, [x for x in links if x[0] != x[1]])
    assert found == expected
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_parts_bring_every_pair_together(spark):
    rows = spark.createDataFrame([("big", i) for i in range(23)] + [("two", 1), ("two", 2), ("one", 1)], "k string, id long")
    met = parts(rows, ["k"], "id", 5).groupBy("k", "part").agg(F.collect_list("id").alias("ids")).collect()
    pairs = {(r["k"], *p) for r in met for p in itertools.combinations(sorted(r["ids"]), 2)}
    assert pairs == {("big", a, b) for a, b in itertools.combinations(range(23), 2)} | {("two", 1, 2)}
    assert max(len(r["ids"]) for r in met) < 23


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i: i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


@pytest.fixture(scope="module")
def copied(spark):
    """Invented texts with exact copies and copies that change a few words, some beyond the limit."""
    random = np.random.default_rng(4)
    words = [f"w{i}" for i in range(500)]
    rows = []
    for family in range(12):
        base = list(random.choice(words, 80))
        for copy in range(8):
            own = list(base)
            for at in random.integers(0, 80, copy // 2):
                own[at] = str(random.choice(words))
            rows.append((len(rows), " ".join(own)))
    rows += [(900, "Too  few\nwords"), (901, "too few words"), (902, None), (903, ""), (904, " \n"), (905, "w1 " * 30_000), (3, rows[3][1]), (None, rows[0][1])]
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, kept int, bits string")


@pytest.mark.parametrize("chunk", [2, 256])
def test_near_duplicates_equal_all_pairs(copied, monkeypatch, chunk):
    monkeypatch.setattr(near_dedup, "CLUSTER_CHUNK", chunk)
    monkeypatch.setattr(near_dedup, "BUCKET_CHUNK", chunk * 8)
    sets = {r["doc_id"]: shingles(r["text"]) for r in copied.collect() if r["doc_id"] is not None}
    links = [(a, b) for a, b in itertools.combinations(sorted(sets), 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = groups_of(sets, links)
    rows = near_dedup.duplicate_groups(copied).collect()
    assert len(rows) == copied.count()
    for r in rows:
        if r["doc_id"] is None:
            assert r["component_id"] is None and r["kept"]
        else:
            assert (r["component_id"], r["n_shingles"], r["kept"]) == (
                expected[r["doc_id"]], len(sets[r["doc_id"]]), expected[r["doc_id"]] == r["doc_id"])


def test_one_of_each_group_stays(copied):
    kept = near_dedup.keep_one_each(copied)
    assert kept.columns == copied.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert len(ids) == len(set(ids)) and {902, 903, 904, None} <= set(ids) and 901 not in ids
    assert near_dedup.keep_one_each(copied.limit(0)).count() == 0


def test_low_bits_estimate_similarity():
    random = np.random.default_rng(6)
    base = random.integers(0, 2**63, 1000).astype(np.uint64)
    bits = lambda x: np.frombuffer(near_dedup.packed_low_bits(near_dedup.minima(x)), np.uint64)
    for shared in (0, 500, 900):
        other = np.concatenate([base[:shared], random.integers(0, 2**63, 1000 - shared).astype(np.uint64)])
        found = near_dedup.estimates(bits(base), bits(other)[None])[0]
        assert found == pytest.approx(shared / (2000 - shared), abs=0.17)


def test_top_k_equals_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATE_SLICE", 60)
    monkeypatch.setattr(topk, "HEAD", 10)
    monkeypatch.setattr(topk, "STEP", 16)
    random = np.random.default_rng(7)
    rows = [(i, [float(x) for x in random.normal(0, 0.3 + i % 5, 6)]) for i in range(300)] + [(i, [0.5] * 6) for i in range(300, 360)]
    odd = [(400, None), (401, []), (402, [1.0, None, 1.0]), (403, [float("nan")] * 6), (404, [float("inf")] * 6), (405, [1.0, 2.0]), rows[0], (None, [1.0] * 6)]
    vectors = topk.quantised(spark.createDataFrame(rows + odd, "id long, vector array<double>"))
    found = {}
    for r in topk.top_k(vectors, F.col("id") % 20 == 0, 5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    whole = {i: np.floor(np.array(v + [0.0] * (6 - len(v))) * 256).astype(int) for i, v in [*rows, (405, [1.0, 2.0])]}
    assert set(found) == {i for i in whole if i % 20 == 0}
    for q, best in found.items():
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        assert best == [(i, -s) for s, i in scores]
    assert topk.top_k(vectors.limit(0), F.col("id") % 20 == 0, 5).count() == 0


def test_copies_of_queries_stay_off_the_driver(spark):
    vectors = topk.quantised(spark.createDataFrame([(i, [float(i), 1.0]) for i in range(40)], "id long, vector array<double>"))
    found = topk.top_k(vectors, F.col("id") % 20 == 0, 5)
    assert found.count() == 10
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def page(body, site="a menu of many words"):
    return f"<html><head><title>t</title></head><body><div>{site}</div>{body}<p>imprint &copy; us</p></body></html>"


def test_page_text_without_template(spark):
    """Made-up pages of one site; its menu and imprint carry no telling names."""
    rows = [(i, f"http://A.example/{i}", page(f"<article><h1>Title {i}</h1><p>same line<br>twice &amp; more</p></article>")) for i in range(30)]
    odd = [
        (100, None, None), (101, "http://a.example/x", ""), (102, "nonsense", "a < b &lt; c"),
        (103, "http://b.example/", "<p>one<p>two <b>bold</b>\n text<script>var x='</p>'</script><form>no</form><!-- <p>no</p> -->"),
        (104, "http://b.example/2", "<div>" * 3000 + "deep" + "</div>" * 10), (105, "http://b.example/3", "<p title='a>b'>kept</p><div class='cookie-notice'>no</div>"),
    ]
    pages = spark.createDataFrame([(i, u, h, "x", 1) for i, u, h in rows + odd], "page_id long, url string, html string, host string, template int")
    text = {r["page_id"]: r["text"] for r in html_text.main_text(pages).collect()}
    assert all(text[i] == f"Title {i}\nsame line twice & more" for i in range(30))
    assert [text[i] for i in range(100, 106)] == ["", "", "a < b < c", "one\ntwo bold text", "deep", "kept"]
    assert html_text.main_text(pages.limit(0)).count() == 0


def test_copies_of_a_page_keep_their_text(spark):
    """Made-up pages; two of them lie under 15 URLs each."""
    bodies = [f"<p>text {i}</p>" for i in range(30)] + ["<div><article>story</article></div>"] * 15 + ["<div><p>plain</p></div>"] * 15
    rows = [(i, f"http://copies.example/{i}", page(body)) for i, body in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    text = {r["page_id"]: r["text"] for r in html_text.main_text(pages).collect()}
    assert [text[i] for i in range(60)] == [f"text {i}" for i in range(30)] + ["story"] * 15 + ["plain"] * 15


def test_what_surrounds_an_article_is_no_template():
    root = html_text.parse("<div>menu<div><article>story</article></div></div><div>links</div>")
    every = {x.code() for x in root.inner} | {root.inner[0].inner[1].code()}
    assert list(root.blocks(every)) == ["menu", "story"]


def test_names_set_apart_only_what_they_name_as_a_whole():
    text = lambda html: list(html_text.parse(html).blocks(set()))
    assert text("<div class='page has-sidebar'><p>kept</p></div><div class='box sidebar'>no</div>") == ["kept"]
    assert text("<div class='page sidebar'><article>kept</article></div><div id=main-nav>no</div>") == ["kept"]
    assert text("<article><h2 id='related-work'>Work</h2><p id='search-results'>Results</p><h3 id=search>Search</h3></article>") == [
        "Work", "Results", "Search"]
    assert text("<article>kept<div class='ad'>no</div></article><div id='comments'><article>reply</article></div>") == ["kept"]


def test_unseen_elements_hide_only_their_own_content():
    text = lambda html: " ".join(html_text.parse(html).blocks(set()))
    for start in ("<svg class='icon' />", "<svg>", "<select>", "<object data='x'>", "<template>", "<noscript>"):
        assert text(f"<article>one {start} two<p>three</p></article><p>four</p>") == "one two three four"
        tag = start.strip("<>").split()[0]
        assert text(f"<p>one {start} two</p><p>three <{tag}>no<p>no</p></{tag}> four</p>") == "one two three four"
        assert text(f"one <{tag}>no <{tag}>no</{tag}> no</{tag}> two") == "one two"
    assert text("one <svg><title/><path d='M0'/><text>no</text></svg> two") == "one two"
    assert text("one <script>never closed <p>no</p>") == "one"
    assert text("one <title-bar>two</title-bar> <svg-icon></svg-icon>three") == "one two three"


def test_deeply_nested_parts_stay_apart():
    text = lambda html: list(html_text.parse("<div>" * 500 + html).blocks(set()))
    assert text("one<nav><ul><li>no</li></ul></nav><p>two</p>") == ["one", "two"]
    assert text("one<div class=menu><p>no</p><nav>no</nav></div><p>two</p>") == ["one", "two"]
    assert text("<div class=sidebar><article>kept</article><nav>no</nav></div>") == ["kept"]
    assert text("<nav>" * 3000 + "no" + "</nav>" * 3000 + "two") == ["two"]


def test_url_rules_and_trust(spark):
    rules = [url_filter.Rule("allow", "good.test"), url_filter.Rule("block", "bad.test"), url_filter.Rule("block", "good.test", "/ads/")]
    link = lambda *hosts: "".join(f'<a href="https://{h}/x">x</a>' for h in hosts)
    rows = [
        (1, "https://www.GOOD.test/a?b#c", link("friend.test")), (2, "http://bad.test/", None), (3, "http://fan.test/", link("bad.test")),
        (4, "http://friend.test", ""), (5, "http://good.test/ads/1", ""), (6, None, "x"), (7, "no scheme", ""), (8, "ftp://alone.test?x=/y", ""),
        (9, "http://notgood.test/", ""),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r for r in url_filter.judge(pages, rules).collect()}
    assert (found[1]["host"], found[1]["path"], found[1]["rule"], found[1]["verdict"]) == ("www.good.test", "/a", "good.test/", "allow")
    assert [found[i]["verdict"] for i in range(2, 10)] == ["block", "block", "allow", "block", "allow", "allow", "allow", "allow"]
    assert (found[6]["host"], found[7]["path"], found[8]["path"], found[9]["rule"]) == ("", "", "", None)
    assert url_filter.judge(pages.limit(0), rules).count() == 0


def test_ranks_settle_at_the_exact_solution(spark):
    edges = [("a", "b", 1), ("a", "c", 3), ("b", "a", 1), ("c", "a", 1), ("c", "d", 1)]
    ranks = url_filter.personalised_rank(
        spark.createDataFrame(edges, "src string, dst string, weight long"),
        spark.createDataFrame([("a", 1.0, 0.5), ("d", 0.0, 2.0)], "host string, one double, two double"), tolerance=1e-6)
    names = "abcd"
    step = np.zeros((4, 4))
    for a, b, w in edges:
        step[names.index(a), names.index(b)] = w / sum(x[2] for x in edges if x[0] == a)
    found = {r["host"]: (r["one"], r["two"]) for r in ranks.collect()}
    for walk, seeds in enumerate(([1, 0, 0, 0], [0.5, 0, 0, 2])):
        exact = (1 - url_filter.DAMPING) * np.array(seeds) @ np.linalg.inv(np.eye(4) - url_filter.DAMPING * step)
        assert [found[n][walk] for n in names] == pytest.approx(exact, rel=1e-4)


def test_rank_reaches_the_end_of_a_long_chain(spark):
    edges = spark.range(21).selectExpr("concat('h', id) AS src", "concat('h', id + 1) AS dst", "1 AS weight")
    ranks = url_filter.personalised_rank(edges, spark.createDataFrame([("h0", 1.0)], "host string, rank double"))
    assert {r["host"]: pytest.approx(r["rank"]) for r in ranks.collect()} == {
        f"h{i}": (1 - url_filter.DAMPING) * url_filter.DAMPING**i for i in range(22)}


def test_verdicts_do_not_depend_on_how_much_of_a_site_was_crawled(spark):
    """Made-up sites: one with a tenth of its pages blocked, one with nine tenths; a third links to the bad one."""
    rules = [url_filter.Rule("block", "test", "/bad/")]
    url = lambda host, i, bad: f"http://{host}.test/{'bad' if i % 10 < bad else 'good'}/{i}"
    sites = [("fine", 1, ""), ("rotten", 9, ""), ("fan", 0, "<a href='//rotten.test/'>x</a>")]
    rows = [(n * 1000 + i, url(host, i, bad), link) for n, (host, bad, link) in enumerate(sites) for i in range(200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for part in (pages, pages.where("page_id % 20 < 10"), pages.where("page_id % 200 < 10"), pages.union(pages)):
        verdicts = {r["host"]: r["verdict"] for r in url_filter.host_verdicts(part, rules).collect()}
        assert verdicts == {"fine.test": "allow", "rotten.test": "block", "fan.test": "block"}


# Made-up texts full of control strings of chat templates.
HOSTILE = "\\l <turn user>\n</turn>\n\\\\b \\g > <"


def test_reply_tree_branches(spark):
    """A made-up thread: 1 -> 2 -> {3, 4 -> 5}; 9 answers a deleted message; 20 and 21 answer each other."""
    rows = [(1, None, 0.0), (2, 1, 1.0), (3, 2, 0.0), (4, 2, 4.0), (5, 4, 3.0), (9, 77, None), (20, 21, 1.0), (21, 20, 1.0)]
    replies = spark.createDataFrame(
        [(7, n, p, "assistant" if n % 2 == 0 else "user", f"{n}{HOSTILE}", s) for n, p, s in rows],
        "conv_id long, node long, parent long, role string, text string, score double")
    found = reply_trees.conversations(replies).select(
        "branch", "leaf", "formatted", reply_trees.turns_of(F.col("formatted")).alias("turns"),
        reply_trees.loss_spans(F.col("formatted")).alias("spans")).orderBy("branch").collect()
    assert [(r["leaf"], [t["text"].split("\\")[0] for t in r["turns"]]) for r in found] == [
        (5, ["1", "2", "4", "5"]), (3, ["1", "2", "3"]), (9, ["9"])]
    for r in found:
        assert all(t["text"].endswith(HOSTILE) for t in r["turns"])
        masked = [r["formatted"][s["start"]: s["start"] + s["length"]] for s in r["spans"]]
        assert len(masked) == sum(t["role"] == "assistant" for t in r["turns"]) and all("</turn>" not in x for x in masked)
    assert [r["leaf"] for r in reply_trees.conversations(replies, most=1).collect()] == [5]


def test_long_thread_needs_few_joins(spark):
    turns = spark.createDataFrame([(1, i, "user" if i % 2 else "assistant", str(i)) for i in range(70)], "conv_id long, turn long, role string, text string")
    turns_of = reply_trees.turns_of(F.col("formatted"))
    row = reply_trees.conversations(reply_trees.chained(turns)).select(turns_of.alias("t")).first()
    assert [t["text"] for t in row["t"]] == [str(i) for i in range(70)]


def test_conversation_digests_of_odd_turns(spark):
    turns = spark.createDataFrame(
        [(1, 0, "user", None), (1, 1, "assistant", HOSTILE), (1, 1, "assistant", HOSTILE), (2, 5, None, "x"), (None, 0, "user", "y")],
        "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in conversation_digests(turns).collect()}
    assert (found[1]["n_turns"], found[1]["loss_chars"], found[2]["loss_chars"]) == (3, 2 * len(HOSTILE), 0)
    assert conversation_digests(turns.limit(0)).count() == 0
