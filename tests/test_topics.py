import random

import pytest
from pyspark.sql import functions as F

from branchpulse.operators import topic_passes, topics
from branchpulse.plans import topic_jobs as tj


def test_planted_topics_are_recovered(spark):
    groups = [["loan", "credit", "interest", "rate"], ["queue", "wait", "line", "slow"],
              ["app", "login", "password", "update"]]
    rows = []
    i = 0
    for g, words in enumerate(groups):
        for rep in range(40):
            rows.append((i, g, [words[(rep + j) % 4] for j in range(6)]))
            i += 1
    df = spark.createDataFrame(rows, "id long, g int, tokens array<string>")
    tm = topics.fit_topic_model(df.select("id", "tokens"))
    labels = {r["topic_id"]: set(r["terms"]) for r in topics.topic_terms(tm).collect()}
    assert len(labels) == 3
    for words in labels.values():
        assert any(words <= set(g) for g in groups)
    assigned = topics.assign_topics(tm, df.select("id", "tokens")).join(df, "id")
    purity = assigned.groupBy("g").agg(F.countDistinct("topic_id").alias("n")).collect()
    assert all(r["n"] == 1 for r in purity)


def test_dominant_topic_first_wins_ties(spark):
    df = spark.createDataFrame([([0.4, 0.4, 0.2],), ([0.0, 0.0, 0.0],), ([0.1, 0.2, 0.7],)], "topic_probs array<double>")
    assert [r[0] for r in df.select(topics.dominant_topic()).collect()] == [0, 0, 2]


def test_topic_outputs_on_reviews(spark, sf0001):
    dist = {r["id"]: r["topic_probs"] for r in tj.topic_distribution(spark, sf0001).collect()}
    toks = {r["id"]: r["tokens"] for r in tj.review_tokens(spark, sf0001).collect()}
    assert set(dist) == set(toks)
    for i, p in dist.items():
        assert len(p) == 3 and all(0 <= x <= 1 for x in p)
        if toks[i]:
            assert abs(sum(p) - 1) < 1e-6
        else:
            assert p == [0.0, 0.0, 0.0]
    top = tj.topic_top_terms(spark, sf0001).collect()
    vocab = {t for ts in toks.values() for t in ts}
    assert sorted(r["topic_id"] for r in top) == [0, 1, 2]
    for r in top:
        assert len(r["terms"]) == 3 and len(set(r["terms"])) == 3 and set(r["terms"]) <= vocab
        assert r["label"] == ", ".join(r["terms"])
    labels = {r["topic_id"]: r["label"] for r in top}
    ex = tj.extract_review_topics(spark, sf0001).collect()
    by_tokens = {}
    for r in ex:
        assert r["topic_id"] in (0, 1, 2) and r["topic"] == labels[r["topic_id"]]
        by_tokens.setdefault(tuple(toks[r["id"]]), set()).add(r["topic_id"])
    assert all(len(v) == 1 for v in by_tokens.values())


def test_same_seed_same_model(spark, sf0001):
    a = sorted(map(tuple, tj.topic_top_terms(spark, sf0001).collect()))
    b = sorted(map(tuple, tj.topic_top_terms(spark, sf0001).collect()))
    assert a == b


def test_fitted_model_covers_every_term(spark, sf0001):
    tokenized = tj.review_tokens(spark, sf0001)
    model = topics.fit_topic_model(tokenized, passes=2)
    weights = model.terms.collect()
    assert {r["term"] for r in weights} == {t for r in tokenized.collect() for t in r["tokens"]}
    for i in range(model.k):
        assert abs(sum(r[f"w{i}"] for r in weights) - 1) < 1e-6
    rows = tj.fit_topic_model(spark, sf0001).collect()
    assert sorted((r["topic_id"], r["rank"]) for r in rows) == [(t, n) for t in range(3) for n in range(1, 11)]


def test_three_planted_topics_are_counted(spark):
    """Made-up reviews, each mostly about one of three subjects."""
    rng = random.Random(1)
    subjects = [["loan", "credit", "interest", "rate", "fee"], ["queue", "wait", "line", "slow", "late"], ["app", "login", "password", "crash", "phone"]]
    rows = [(i, rng.choices(subjects[i % 3], k=8) + rng.choices(subjects[i // 3 % 3], k=2)) for i in range(400)]
    got = topics.compare_topic_counts(spark.createDataFrame(rows, "id long, tokens array<string>"), [2, 3, 4, 5], passes=8).collect()
    assert [r["topic_count"] for r in got if r["chosen"]] == [3]
    assert len({r["held_out_words"] for r in got}) == 1 and got[0]["held_out_words"] > 400
    empty = topics.compare_topic_counts(spark.createDataFrame([(1, [])], "id long, tokens array<string>"), [2, 3], passes=1).collect()
    assert [tuple(r) for r in empty] == [(2, 0, None, None, False), (3, 0, None, None, False)]


def _made_up_reviews(spark):
    """Made-up reviews of random words, some of them copies, some empty."""
    rng = random.Random(7)
    rows = [rng.choices([f"word{i}" for i in range(40)], weights=range(40, 0, -1), k=rng.randrange(12)) for _ in range(150)]
    return spark.createDataFrame(list(enumerate(rows + rows[:30])), "id long, tokens array<string>")


def test_models_are_the_same_with_weights_in_memory_and_in_tables(spark, monkeypatch):
    reviews = _made_up_reviews(spark)
    found = []
    for most in (topic_passes.MAX_WEIGHTS, 0):
        monkeypatch.setattr(topic_passes, "MAX_WEIGHTS", most)
        terms = topics.fit_topic_model(reviews, passes=7).terms.orderBy("term").collect()
        counts = topics.compare_topic_counts(reviews, [2, 3], passes=6).collect()
        found.append(([r["term"] for r in terms], [x for r in terms for x in r[1:]], [tuple(r) for r in counts]))
    (names, weights, counts), (other_names, other_weights, other_counts) = found
    assert names == other_names and weights == pytest.approx(other_weights, rel=1e-9)
    assert [x for r in counts for x in r] == pytest.approx([x for r in other_counts for x in r], rel=1e-9)


def test_few_terms_are_fitted_without_joining_words(spark, monkeypatch):
    """Joining words to weights in every pass moves all of them; it is left to vocabularies too large for memory."""
    def joined(*_):
        raise AssertionError("words were joined")

    monkeypatch.setattr(topics, "fit_bag", joined)
    reviews = _made_up_reviews(spark)
    assert topics.fit_topic_model(reviews, passes=1).terms.count() == len({t for r in reviews.collect() for t in r["tokens"]})
    assert len(topics.compare_topic_counts(reviews, [2, 3], passes=1).collect()) == 2


def test_topic_shares_are_found_without_joining_words(spark, monkeypatch):
    reviews = _made_up_reviews(spark)
    found = []
    for most in (0, topic_passes.MAX_WEIGHTS):
        monkeypatch.setattr(topic_passes, "MAX_WEIGHTS", most)
        model = topics.fit_topic_model(reviews, passes=3)
        if most:
            monkeypatch.delattr(topics, "_with_shares")
        found.append([x for r in topics.topic_distribution(model, reviews).orderBy("id").collect() for x in (r["id"], *r["topic_probs"])])
    assert len(found[0]) == 4 * reviews.count() and found[0] == pytest.approx(found[1], rel=1e-9)
