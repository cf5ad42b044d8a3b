"""Importance resampling against a plain version that counts whole texts; all texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from branchpulse.llm import resampling
from branchpulse.llm.frequency_join import join_by_use

BUCKETS = 50
SCHEMA = "doc_id long, text string, rank string, id int, line string"


def features(text, max_run):
    """Bucket of every run of words of the whole text, whatever its lines."""
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i:i + n]) for n in range(1, max_run + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % BUCKETS for run in runs]


def resample_plainly(docs, target, max_run, percent, min_words):
    counted = [(doc, *features(text, max_run)) for doc, text, *_ in docs]
    source = Counter(b for _, _, own in counted for b in own)
    wanted = Counter(b for text in target for b in features(text, max_run)[1])
    n, m = sum(source.values()) + BUCKETS, sum(wanted.values()) + BUCKETS
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * n / ((source[b] + 1) * m))) for b in range(BUCKETS)]
    rows = []
    for doc, n_words, own in counted:
        chance = (int(hashlib.sha256(f"9:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(gain[b] for b in own)
        rows.append((doc, n_words, len(own), weight, weight + math.floor(-1000 * math.log(-math.log(chance)))))
    able = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], r[0] is None, r[0]))
    rank = {id(r): i + 1 for i, r in enumerate(able[:percent * len(able) // 100])}
    return [(r[0], *r[2:], rank.get(id(r))) for r in rows]


def in_order(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.mark.parametrize("max_run", [1, 2, 4])
def test_scores_match_a_count_of_whole_texts(spark, max_run):
    rng = random.Random(max_run)
    lines = ["", "a", "a b", "The BANK rates", "É\tÀ la Straße, 7", "one two three four five six seven eight nine", "\x00-\x7f", "K x"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(60)] + [None, "", "\n\n", "word " * 3000]
    docs = [(None if i == 5 else i // 2 * 2 if i < 4 else i, text, "x", 1, "y") for i, text in enumerate(texts)]
    target = ["a b the bank", None, "two\nthree four"]
    got = resampling.resample(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame([(t,) for t in target], "text string"),
                              percent=30, min_words=5, max_run=max_run, buckets=BUCKETS, seed=9)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert in_order(got.collect()) == in_order(resample_plainly(docs, target, max_run, 30, 5))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 1, "y")], SCHEMA)
    assert resampling.resample(docs.limit(0), docs).count() == 0
    row = resampling.resample(docs, docs.limit(0), min_words=1, percent=100).first()
    assert (row["n_features"], row["rank"]) == (2, 1)


def test_join_splits_common_and_rare_keys(spark):
    rows = spark.range(1000).selectExpr("id", "IF(id % 3 = 0, 7, id) AS k")
    facts = rows.groupBy("k").count().selectExpr("k", "count AS uses", "k * 2 AS twice").checkpoint()
    joined = join_by_use(rows, facts, "k", "uses", share=0.1)
    assert sorted((r["id"], r["twice"]) for r in joined.collect()) == [(i, 14 if i % 3 == 0 else 2 * i) for i in range(1000)]
