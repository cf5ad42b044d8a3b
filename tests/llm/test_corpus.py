"""Corpus filters against brute force and planted cases; all texts are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from branchpulse.llm import decontamination, html_text, line_dedup, nearest, simhash, toxicity, url_filter
from branchpulse.llm.components import connected_components
from branchpulse.llm.html_blocks import text_blocks


def words(rng, n, letters="abcdefghij"):
    return " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))


# --- line dedup

def repeated_by_brute_force(docs, min_words):
    lines = [[(n, x) for n, x in enumerate((text or "").split("\n")) if x.strip()] for _, text in docs]
    places, found = {}, set()
    for i, own in enumerate(lines):
        for p, (_, line) in enumerate(own):
            for j, q in places.get(line, []):
                m = 0
                while p + m < len(own) and q + m < len(lines[j]) and own[p + m][1] == lines[j][q + m][1]:
                    m += 1
                if sum(len(x.split()) for _, x in own[p:p + m]) >= min_words:
                    found |= {(i, n) for n, _ in own[p:p + m]}
            places.setdefault(line, []).append((i, p))
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_lines_match_brute_force(spark, seed):
    rng = random.Random(seed)
    docs = [(i, "\n".join(rng.choice(["a", "b b", "c c c", "d", "", " "]) for _ in range(rng.randint(0, 14)))) for i in range(25)]
    docs[3], docs[20] = (3, None), (20, f"{docs[7][1]}\n{docs[8][1]}")
    rows = line_dedup.repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), min_words=7).collect()
    assert {(r["doc"], n) for r in rows for n in range(r["first"], r["last"] + 1)} == repeated_by_brute_force(docs, 7)


def test_later_passage_is_cut_and_the_rest_stays(spark):
    rng = random.Random(3)
    passage = f"{words(rng, 30)}\n{words(rng, 25)}"
    docs = spark.createDataFrame([(1, f"first\n{passage}", "x"), (2, f"second\n\n{passage}\nend", "x"), (None, None, "x")],
                                 "doc_id long, text string, numbers string")
    got = {r["doc_id"]: (r["text"], r["lines_removed"], r["numbers"]) for r in line_dedup.remove_repeated_lines(docs).collect()}
    # NULL ids come first in order, then 1: its copy stays
    assert got == {1: (f"first\n{passage}", 0, "x"), 2: ("second\n\nend", 2, "x"), None: (None, 0, "x")}
    assert line_dedup.remove_repeated_lines(docs.limit(0)).count() == 0


# --- SimHash

def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(4)
    base = words(rng, 400)
    texts = [base, base, f"{base} x", base.replace(base[:5], "zzzzz", 1), words(rng, 50), "", None, "one", "One", "one two"]
    docs = spark.createDataFrame([(None if i == 8 else i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, root int")
    rows = simhash.near_duplicate_groups(docs).collect()
    prints = np.array([r["fingerprint"] for r in rows], np.int64).view(np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    for _ in range(4):
        near = near @ near
    ids = [r["doc_id"] if r["doc_id"] is not None else 99 for r in rows]
    want = [min(i for i, n in zip(ids, line) if n) for line in near]
    assert [99 if r["component_id"] is None else r["component_id"] for r in rows] == want
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_item_without_answer_needs_the_larger_share(spark):
    """The item's last line has no letter or digit, and the document holds half of its words."""
    rng = random.Random(9)
    item = words(rng, 30)
    docs = spark.createDataFrame([(1, " ".join(item.split()[:17])), (2, item)], "doc_id long, text string")
    found = decontamination.find_benchmark_items(docs, spark.createDataFrame([(5, f"{item}\n?!")], "item_id long, text string")).collect()
    assert [(r["doc_id"], r["answer_found"]) for r in found] == [(2, False)]


def test_forest_connects_what_is_near():
    values = np.array([0, 1, 3, 0b111100, 0b1111 << 40], np.uint64)
    links = simhash.spanning_forest(values, 3)
    assert len(links) == 2 and {int(x) for pair in links for x in pair} == {0, 1, 3}


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 400), (500, 400), (7, 7)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r["node"], r["root"]) for r in rows} == {(i, 0) for i in range(201)} | {(400, 400), (500, 400)} and len(rows) == 203


def test_near_fingerprints_are_linked_in_any_number_of_tasks(spark, monkeypatch):
    rng = random.Random(13)
    values = [rng.getrandbits(63) for _ in range(200)]
    values += [v ^ (1 << rng.randrange(30) | 1 << rng.randrange(30, 63)) for v in values[:100]]
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    near = {(min(a, b), max(a, b)) for a in values for b in values if a != b and (a ^ b).bit_count() <= 3}
    for size, tasks in ((100_000, 1), (3, 1)):
        monkeypatch.setattr(simhash, "TASK_ROWS", size)
        monkeypatch.setattr(simhash, "MIN_TASKS", tasks)
        links = simhash.near_fingerprints(prints).collect()
        assert {(min(r), max(r)) for r in links} == near


# --- benchmark

def test_planted_items_are_found_and_others_not(spark):
    rng = random.Random(5)
    items = [(i, f"{words(rng, 30)}\n{words(rng, 6)}") for i in range(8)]
    changed = items[1][1].split()
    changed[3:24:5] = ["other"] * len(changed[3:24:5])
    docs = [(100 + i, words(rng, 300)) for i in range(30)]
    docs += [(1, f"{words(rng, 200)} {items[0][1].upper()} {words(rng, 77)}"), (2, f"{words(rng, 90)} {' '.join(changed)}"),
             (3, " ".join(items[2][1].split()[:10]) + words(rng, 100)), (4, None), (5, ""), (1, items[3][1])]
    got = decontamination.find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                               spark.createDataFrame([*items, (9, None), (10, "...")], "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == {(1, 0), (2, 1), (1, 3)}
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), none).count() == 0


def test_copies_are_found_if_items_outnumber_dimensions(spark, monkeypatch):
    monkeypatch.setattr(decontamination.latent_space, "__defaults__", (8,))
    rng = random.Random(8)
    vocabulary = words(rng, 2000).split()
    some = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, some(30)) for i in range(300)]
    docs = [(i, f"{some(90)} {text} {some(90)}") for i, text in items]
    got = decontamination.find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                               spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == {(i, i) for i in range(300)}


def test_latent_spaces_are_fitted_to_the_passages_of_all_documents(spark):
    rng = np.random.default_rng(3)
    # Made-up texts, most of them words that the items don't have.
    texts = [" ".join(rng.choice(list("abcdefuvwxyz"), size)) for size in rng.integers(0, 60, 2500)]
    benchmark = decontamination.Benchmark([(1, "a b c d e f")])
    part = decontamination.Part([(item, terms) for item in benchmark.items for terms in item.passages()], np.array([.5, 1, 1.5, 2, 2.5, 3], np.float32))
    expected = np.zeros((6, 6))
    for words_of_text in map(str.split, texts):
        for start in range(0, max(1, len(words_of_text) - 16), 16):
            row = np.array([words_of_text[start:start + 32].count(c) for c in "abcdef"]) * part.weight
            if row.any():
                expected += np.outer(row, row) / (row @ row)
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)] + [(-1, None)], "doc_id long, text string")
    sent = spark.sparkContext.broadcast(benchmark)
    bands = decontamination.term_products(decontamination.number_terms(docs, sent), sent, [part]).collect()
    assert [(band["part"], band["start"]) for band in bands] == [(0, 0)]
    np.testing.assert_allclose(np.frombuffer(bands[0]["cells"], np.float32).reshape(6, 6), expected, rtol=1e-4)


def test_large_benchmarks_are_searched_in_parts(spark, monkeypatch):
    rng = random.Random(12)
    items = spark.createDataFrame([(i, words(rng, 30)) for i in range(12)], "item_id long, text string")
    docs = items.select((F.col("item_id") + 100).alias("doc_id"), F.concat(F.lit(words(rng, 60) + " "), "text").alias("text"))
    monkeypatch.setattr(decontamination, "MAX_BENCHMARK_BYTES", 800)
    found = decontamination.find_benchmark_items(docs, items).select("doc_id", "item_id").collect()
    assert sorted(map(tuple, found)) == [(i + 100, i) for i in range(12)]


def test_copies_of_long_items_are_found(spark):
    rng = random.Random(9)
    items = [(i, words(rng, 600)) for i in range(4)]
    docs = [(i, f"{words(rng, 50)} {text} {words(rng, 50)}") for i, text in items] + [(9, words(rng, 700))]
    got = decontamination.find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                               spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == {(i, i) for i in range(4)}


def test_a_passage_with_the_answer_counts_beside_a_longer_one_without(spark):
    rng = random.Random(10)
    question, answer = words(rng, 34).split(), words(rng, 6)
    text = " ".join([*question[:28], words(rng, 200), *question[16:], answer])
    got = decontamination.find_benchmark_items(spark.createDataFrame([(1, text)], "doc_id long, text string"),
                                               spark.createDataFrame([(5, f"{' '.join(question)}\n{answer}")], "item_id long, text string"))
    assert [(r["item_id"], r["word_share"], r["answer_found"]) for r in got.collect()] == [(5, 0.6, True)]


# --- toxicity

def test_held_out_documents_are_judged_right(spark):
    rng = random.Random(6)
    rows = []
    for i in range(400):
        bad = i % 4 == 0
        text = words(rng, 40) + (f" {rng.choice(['nastyword', 'vilename'])}{rng.choice(['', 's', 'ish'])}." if bad else "")
        rows.append((i, text, int(bad), "x"))
    docs = spark.createDataFrame(rows + [(900, None, 0, "x"), (None, "", 0, "x")], "doc_id long, text string, bad int, p_toxic string")
    labels = docs.where("doc_id < 300").select("doc_id", F.lit(1).alias("quality"), F.col("bad").alias("toxic"))
    judged = toxicity.judge_toxicity(docs, labels).collect()
    assert len(judged) == 402 and all(r["toxic"] == bool(r["bad"]) for r in judged)
    unlabelled = toxicity.judge_toxicity(docs, labels.limit(0)).collect()
    assert not any(r["toxic"] for r in unlabelled)


# --- URLs

def test_rules_and_learned_verdicts(spark):
    urls = [("http://A.Example.com/en/x?q=1", "a.example.com", "/en/x", "example.com/en/", "block"),
            ("https://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
            ("x://shop.com/fr#a", "shop.com", "/fr", "com/", "allow"), ("x://b.net/es/1", "b.net", "/es/1", "net/es/", "block"),
            ("http://notexample.com", "notexample.com", "", None, None), ("no scheme", "", "", None, None), (None, "", "", None, None)]
    pages = spark.createDataFrame([(i, u[0], "old") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = url_filter.judge_urls(pages).orderBy("page_id").collect()
    for row, (_, host, path, rule, verdict) in zip(rows, urls, strict=True):
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == verdict if verdict else row["verdict"] in ("allow", "block")
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_model_judges_held_back_urls_like_the_rules(spark):
    """Made-up URLs: the blocked shops have long names with digits and many parameters, under the same suffixes as the others."""
    urls = [f"http://shop{i * 7919}x{i}.{'org' if i % 2 else 'net'}/buy?a={i}&b=1&c=2" if i % 3 == 0 else f"http://news.{'org' if i % 2 else 'net'}/story/{'abcdefg'[i % 7] * (i % 9)}/p{i % 10}"
            for i in range(600)]
    rules = (("allow", "news.org/"), ("allow", "news.net/"), ("block", "org/buy"), ("block", "net/buy"))
    pages = spark.createDataFrame([(url,) for url in urls], "url string")
    counts = {(r["verdict"], r["learned"]): r["urls"] for r in url_filter.held_back_verdicts(pages, rules).collect()}
    right = sum(n for (verdict, learned), n in counts.items() if verdict == learned)
    assert sum(counts.values()) > 60 and {verdict for verdict, _ in counts} == {"allow", "block"}
    assert right >= 0.95 * sum(counts.values())


def test_sections_without_rules_are_allowed(spark):
    """Made-up URLs: one suffix is blocked in one language and undecided in another."""
    urls = [f"http://{'abcdefghij'[i % 10]}.{suffix}/{folder}/{i}" for i in range(60) for suffix, folder in (("net", "es"), ("net", "de"), ("com", "es"), ("com", "de"))]
    pages = spark.createDataFrame([(url,) for url in urls], "url string")
    judged = url_filter.judge_urls(pages, (("allow", "com/"), ("block", "net/es/"))).where("rule is null")
    assert [tuple(row) for row in judged.groupBy("verdict").count().collect()] == [("allow", 60)]


# --- pages

PAGE = """<html><head><title>T</title><script>"<p>no</p>"</script></head><body><div class="site-menu">M</div><main><article>
<h1>He &amp; she</h1><p>One <b>tw</b>o<br>three<p>Four &lt;x&gt;<ul><li>a<li>b</ul><aside>S</aside><div id="comments"><p>C</p></div>
{promo}</article></main><footer>F</footer></body></html>"""


def test_article_blocks():
    assert [b.text for b in text_blocks(PAGE.format(promo=""))[0]] == ["He & she", "One two three", "Four <x>", "a", "b"]
    assert [b.text for b in text_blocks("<div>a<div>b</div>c</div> d < e &nbsp; f <p>open <")[0]] == ["a", "b", "c", "d < e f", "open <"]


@pytest.mark.parametrize("page", [
    '<div class="content-sidebar-wrap"><main><article>{}</article></main></div>', '<form id="aspnetForm"><article>{}</article></form>',
    '<div class="content no-sidebar"><article>{}<div id="comments"><article>C</article></div></article></div>',
    '<main><article class="post no-sidebar">{}</article><form>F</form></main>'])
def test_wrappers_with_an_asides_name_keep_their_article(page):
    assert [b.text for b in text_blocks(page.format("<h1>A</h1><p>B</p>"))[0]] == ["A", "B"]


def test_text_beside_an_article_stays():
    teaser = '<article class="card"><p>T</p></article>'
    assert [b.text for b in text_blocks(f"<main><h1>A</h1><p>B</p>{teaser}</main><p>C</p>")[0]] == ["A", "B", "T"]
    assert [b.text for b in text_blocks(f'<div><p>A</p></div><div class="related">{teaser}</div>')[0]] == ["A", "T"]


def test_template_parts_go_and_prose_stays(spark):
    shared = "<section><p>Read more of our stories</p></section><p>Same last line</p>"
    rows = [(i, f"http://Site.example/{i}", f"<article><p>Text {i}</p>{shared}</article>", "old") for i in range(12)]
    rows += [(50, "http://other.example/", f"<article>{shared}</article>", "old"), (51, None, None, "old")]
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert all(got[i] == f"Text {i}\nSame last line" for i in range(12))
    assert got[50] == "Read more of our stories\nSame last line" and got[51] == ""


def test_menus_are_known_by_their_repetition(spark):
    """Nothing in these pages' tags or class names tells the menu from the text."""
    menu = '<div class="x1"><div class="x2">Home<div>Loans <b>and</b> cards</div></div><p>All rights reserved</p></div>'
    rows = [(i, f"http://site.example/{i}", f'<body>{menu}<div class="x3"><p>Text {i}</p><div>More {i}</div></div></body>') for i in range(15)]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {i: f"Text {i}\nMore {i}" for i in range(15)}


@pytest.mark.parametrize("piece,blocks", [("<a ", 0), ("<a x=\"' ", 0), ("<!", 0), ("<div>a<b>", 100_000), ("<form>a", 0), ("<b></i>", 0)])
def test_long_broken_pages_are_read_once(piece, blocks):
    """With work that grows with the square of the length, each of these pages would take many minutes."""
    assert len(text_blocks(piece * 100_000)[0]) == blocks


def test_template_of_a_section_goes_on_a_large_host(spark):
    box = "<section><p>More from this section</p></section>"
    rows = [(i, f"http://site.example/{'news' if i < 12 else 'other'}/{i}", f"<article><p>Text {i}</p>{box if i < 12 else ''}</article>") for i in range(200)]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {i: f"Text {i}" for i in range(200)}


# --- nearest neighbours

def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(600, 16)).round(3)
    vectors[100:130] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] + [1.0] * 15), (903, [None] + [1.0] * 15), (None, [1.0] * 16), (5, vectors[5].tolist())]
    usable = nearest.usable_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    got = nearest.nearest_neighbours(usable, usable.where("vec_id % 50 = 0").select("vec_id")).collect()
    hits = 0
    for query in range(0, 600, 50):
        found = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == query)
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        distance[query] = np.inf
        assert [r[0] for r in found] == list(range(1, 11))
        assert all(abs(score - distance[i]) < 1e-12 for _, i, score in found)
        hits += len({i for _, i, _ in found} & set(np.lexsort((np.arange(600), distance))[:10].tolist()))
    assert hits >= 0.9 * 120
    assert [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == 0] == list(range(100, 110))


def test_few_vectors_give_all_others(spark):
    usable = nearest.usable_vectors(spark.createDataFrame([(0, [1.0, 0.0]), (1, [50.0, 1.0]), (2, [-900.0, 3.0])], "vec_id long, embedding array<double>"))
    got = nearest.nearest_neighbours(usable, usable.select("vec_id")).collect()
    assert {(r["query_id"], r["vec_id"]) for r in got} == {(a, b) for a in range(3) for b in range(3) if a != b}
    assert nearest.nearest_neighbours(usable.limit(0), usable.select("vec_id")).count() == 0


# --- the whole chain

def test_pipeline_keeps_clean_documents(spark, data_root):
    import corpus_pipeline

    root = f"{data_root}/odd"
    out = corpus_pipeline.run(spark, root)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    assert 0.6 * docs.count() < out.count() < docs.count()
    assert not set(out.columns) & {"text"} and {"doc_id", "ids", "n_tokens"} <= set(out.columns)
