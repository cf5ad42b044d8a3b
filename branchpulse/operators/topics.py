"""Topic model over review tokens: latent Dirichlet allocation by expectation-maximisation.

Every pass covers every review. Reviews with the same words are one text with a count, so
copies cost nothing extra and always get the same topics. Tasks get the weights of all
terms (``topic_passes``). If there are too many terms for that, terms and texts stay in
tables that each pass joins, which gives the same model but moves every word.

Topics start from anchor terms: frequent terms that rarely occur together. The hash of
a term and the seed breaks what symmetry is left.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchpulse.operators.topic_passes import SHARE_PRIOR, TERM_PRIOR, PackedFit, fit_packed, text_shares

TOPICS = 3
PASSES = 10
LABEL_TERMS = 3
SEED = 20250421
# Steps in which a review's topic shares settle, given the terms' weights.
SHARE_STEPS = 4
# One in this many of a text's words is held back to judge a model.
HELD_BACK = 5


@dataclass
class TopicModel:
    """``terms`` holds (term, w0, w1, ...): each topic's probability of the term.

    ``packed`` has the same weights in memory, unless there are too many.
    """

    terms: DataFrame
    k: int
    packed: PackedFit | None = None

    def weights(self) -> list[str]:
        return [f"w{i}" for i in range(self.k)]


def distinct_texts(tokenized: DataFrame) -> DataFrame:
    """(text, copies, words): sorted words of reviews, those with the same words taken together.

    ``text`` is the smallest review id among them; reviews without tokens have no rows.
    """
    return (tokenized.select("id", F.array_sort("tokens").alias("words")).where(F.size("words") > 0).groupBy("words")
            .agg(F.min("id").alias("text"), F.count(F.lit(1)).alias("copies")))


def word_counts(texts: DataFrame) -> DataFrame:
    """(text, copies, term, n): how often each word stands in each of the ``distinct_texts``."""
    return (texts.select("text", "copies", F.explode("words").alias("term")).groupBy("text", "copies", "term")
            .agg(F.count(F.lit(1)).alias("n")))


def _anchored_weights(bag: DataFrame, k: int, seed: int) -> DataFrame:
    """First weights: how often a term occurs in texts with each topic's anchor."""
    terms = bag.groupBy("term").agg(F.sum("copies").alias("texts")).checkpoint()
    for i in range(k):
        met = reduce(F.greatest, (F.col(f"met{j}") for j in range(i)), F.lit(0)) if i > 1 else F.col("met0") if i else F.lit(0)
        # The more of a term's texts hold an earlier anchor, the less it can start a topic of its own.
        apart = F.col("texts") * F.pow(1 - met / F.col("texts"), F.lit(4))
        anchor = terms.orderBy(apart.desc(), "term").select("term").first()
        if anchor is None:
            break
        near = bag.join(bag.where(F.col("term") == anchor["term"]).select("text"), "text", "left_semi")
        met = near.groupBy("term").agg(F.sum("copies").alias(f"met{i}"))
        terms = terms.join(met, "term", "left").fillna(0, [f"met{i}"]).checkpoint()
    noise = [F.pmod(F.xxhash64("term", F.lit(seed + i)), F.lit(1000)) / 1e5 for i in range(k)]
    missing = [c for c in (f"met{i}" for i in range(k)) if c not in terms.columns]
    terms = terms.withColumns({c: F.lit(0) for c in missing})
    return terms.select("term", *((F.col("texts") * (0.01 + noise[i] + F.col(f"met{i}") / F.col("texts"))).alias(f"c{i}") for i in range(k)))


def _term_state(counts: DataFrame, totals: DataFrame, names: list[str], smoothing: float) -> DataFrame:
    """Each topic's probability of each term, from the terms' counts c<k>_<topic> and their one row of totals.

    The totals are joined, not written into the plan, so that every pass runs the same compiled code.
    """
    totals = F.broadcast(totals.select(*(F.col(f"c{t}").alias(f"all{t}") for t in names)))
    return counts.crossJoin(totals).select("term", *(((F.col(f"c{t}") + TERM_PRIOR) / (F.col(f"all{t}") + smoothing)).alias(f"p{t}") for t in names))


def _text_state(counts: DataFrame, ks: list[int]) -> DataFrame:
    """Each text's topic shares q<k>_<topic>, from its counts c<k>_<topic>, which its copies share."""
    own = lambda k, i: F.col(f"c{k}_{i}") / F.col("copies") + SHARE_PRIOR
    return counts.select("text", *((own(k, i) / reduce(Column.__add__, (own(k, j) for j in range(k)))).alias(f"q{k}_{i}") for k in ks for i in range(k)))


def _topic_names(ks: list[int]) -> list[str]:
    return [f"{k}_{i}" for k in ks for i in range(k)]


@dataclass
class TopicFit:
    """Models of several sizes fitted together: p<k>_<topic> of every ``term`` and of every ``text``."""

    terms: DataFrame
    texts: DataFrame

    def likelihood(self, k: int) -> Column:
        """Probability of a word, for rows joined to ``terms`` and to ``texts`` with columns named q<k>_<topic>."""
        return reduce(Column.__add__, (F.col(f"p{k}_{i}") * F.col(f"q{k}_{i}") for i in range(k)))


def fit_bag(bag: DataFrame, ks: list[int], passes: int = PASSES, seed: int = SEED) -> TopicFit:
    """Fit one model for each number of topics in ``ks`` to (text, copies, term, n) rows, all in the same passes.

    A pass joins each word to its weights and to its text's shares, and sums what falls to
    each topic by text and by term at once. The sums are the next pass's shares and weights.
    """
    names = _topic_names(ks)
    first = _anchored_weights(bag, max(ks), seed)
    first = first.select("term", *(F.col(f"c{t.split('_')[1]}").alias(f"c{t}") for t in names)).checkpoint()
    smoothing = first.count() * TERM_PRIOR
    terms = _term_state(first, first.agg(*(F.sum(f"c{t}").alias(f"c{t}") for t in names)), names, smoothing)
    texts = None
    for _ in range(passes):
        words = bag.join(terms, "term")
        if texts is None:
            words = words.withColumns({f"q{t}": F.lit(1.0) for t in names})
        else:
            words = words.join(texts, "text")
        parts = []
        for k in ks:
            own = {i: F.col(f"p{k}_{i}") * F.col(f"q{k}_{i}") for i in range(k)}
            held = F.col("copies") * F.col("n") / reduce(Column.__add__, own.values())
            parts += [(held * part).alias(f"c{k}_{i}") for i, part in own.items()]
        by = (words.select("text", "term", "copies", *parts)
              .groupingSets([[F.col("text")], [F.col("term")], []], "text", "term")
              .agg(F.grouping_id().alias("set"), F.max("copies").alias("copies"), *(F.sum(f"c{t}").alias(f"c{t}") for t in names))
              .checkpoint())
        terms = _term_state(by.where("set = 2"), by.where("set = 3"), names, smoothing)
        texts = _text_state(by.where("set = 1"), ks)
    return TopicFit(terms, texts)


def _shares(words: str, k: int) -> Column:
    """Topic shares of a text from its ``words`` (n, w0, w1, ...), settled from equal shares on."""
    def step(shares: Column) -> Column:
        def add(total: Column, word: Column) -> Column:
            parts = [shares[i] * word[f"w{i}"] for i in range(k)]
            return F.array(*(total[i] + word["n"] * part / reduce(Column.__add__, parts) for i, part in enumerate(parts)))

        counts = F.aggregate(words, F.array(*(F.lit(SHARE_PRIOR) for _ in range(k))), add)
        return F.transform(counts, lambda c: c / (F.aggregate(F.col(words), F.lit(0.0), lambda n, word: n + word["n"]) + k * SHARE_PRIOR))

    equal = F.array(*(F.lit(1.0 / k) for _ in range(k)))
    return F.aggregate(F.sequence(F.lit(1), F.lit(SHARE_STEPS)), equal, lambda shares, _: step(shares))


def _with_shares(bag: DataFrame, terms: DataFrame, k: int) -> DataFrame:
    """(text, copies, words, shares): texts with their words' weights and their topic shares."""
    word = F.struct("term", F.col("n").cast("double").alias("n"), *(f"w{i}" for i in range(k)))
    texts = bag.join(terms, "term").groupBy("text").agg(F.first("copies").alias("copies"), F.array_sort(F.collect_list(word)).alias("words"))
    return texts.withColumn("shares", _shares("words", k))


def fit_topic_model(tokenized: DataFrame, k: int = TOPICS, passes: int = PASSES, seed: int = SEED) -> TopicModel:
    """Fit ``k`` topics to (id, tokens) rows in ``passes`` passes over all of them."""
    texts = distinct_texts(tokenized).checkpoint()
    packed = fit_packed(texts, [k], passes, seed)
    terms = fit_bag(word_counts(texts).checkpoint(), [k], passes, seed).terms if packed is None else packed.term_table()
    return TopicModel(terms.select("term", *(F.col(f"p{k}_{i}").alias(f"w{i}") for i in range(k))), k, packed)


def _held_words(tokenized: DataFrame, ks: list[int], passes: int, seed: int) -> DataFrame:
    """(weight, l<k>, ...): the words held back from the fit and the logarithm of their probability in each model."""
    held = lambda term: F.pmod(F.xxhash64("text", term, F.lit(seed)), F.lit(HELD_BACK)) == 0
    texts = distinct_texts(tokenized).checkpoint()
    packed = fit_packed(texts.select("copies", F.filter("words", lambda w: ~held(w)).alias("words"), F.filter("words", held).alias("held")), ks, passes, seed)
    if packed is not None:
        return packed.held_words()
    bag = word_counts(texts).withColumn("held", held("term")).checkpoint()
    fit = fit_bag(bag.where("NOT held").drop("held"), ks, passes, seed)
    return (bag.where("held").join(fit.terms, "term").join(fit.texts, "text")
            .select((F.col("copies") * F.col("n")).alias("weight"), *(F.log(fit.likelihood(k)).alias(f"l{k}") for k in ks)))


def compare_topic_counts(tokenized: DataFrame, ks: list[int], passes: int = PASSES, seed: int = SEED) -> DataFrame:
    """(topic_count, held_out_words, log_likelihood, perplexity, chosen) for models with each number of topics in ``ks``.

    One in ``HELD_BACK`` of each text's different words is held back from the fit. The better
    a model, the likelier it finds them, given the text's other words. More topics nearly
    always fit a little better, so the smallest model is chosen that isn't clearly worse than
    the best one: by no more than the standard error of their difference.
    """
    words = _held_words(tokenized, ks, passes, seed).checkpoint()
    means = words.agg(F.sum("weight").alias("words"), *((F.sum(F.col("weight") * F.col(f"l{k}")) / F.sum("weight")).alias(f"l{k}") for k in ks)).first()
    schema = "topic_count int, held_out_words long, log_likelihood double, perplexity double, chosen boolean"
    if not means["words"]:
        return tokenized.sparkSession.createDataFrame([(k, 0, None, None, False) for k in ks], schema)
    best = max(ks, key=lambda k: (means[f"l{k}"], -k))
    lead = lambda k: F.col(f"l{best}") - F.col(f"l{k}")
    squares = words.agg(*(F.sum(F.pow(F.col("weight") * (lead(k) - (means[f"l{best}"] - means[f"l{k}"])), F.lit(2))).alias(f"s{k}") for k in ks)).first()
    chosen = min(k for k in ks if means[f"l{best}"] - means[f"l{k}"] <= math.sqrt(squares[f"s{k}"]) / means["words"])
    return tokenized.sparkSession.createDataFrame(
        [(k, means["words"], means[f"l{k}"], math.exp(-means[f"l{k}"]), k == chosen) for k in ks], schema)


def topic_distribution(tm: TopicModel, tokenized: DataFrame) -> DataFrame:
    """(id, topic_probs): k probabilities per review; all zero without known tokens."""
    if tm.packed is not None:
        return text_shares(tokenized, tm.packed, SHARE_STEPS)
    texts = tokenized.select("id", F.array_sort("tokens").alias("words")).checkpoint()
    first = texts.groupBy("words").agg(F.min("id").alias("text"))
    shares = _with_shares(word_counts(distinct_texts(tokenized)), tm.terms, tm.k).select("text", "shares")
    none = F.array_repeat(F.lit(0.0), tm.k)
    return (texts.join(first.join(shares, "text", "left"), "words")
            .select("id", F.coalesce("shares", none).alias("topic_probs")))


def topic_matrix(tm: TopicModel, n: int = 10) -> DataFrame:
    """(topic_id, rank, term, weight): the n heaviest terms of each topic."""
    rows = tm.terms.select("term", F.posexplode(F.array(*tm.weights())).alias("topic_id", "weight"))
    heaviest = Window.partitionBy("topic_id").orderBy(F.desc("weight"), "term")
    return (rows.withColumn("rank", F.row_number().over(heaviest)).where(F.col("rank") <= n)
            .select("topic_id", "rank", "term", "weight"))


def topic_terms(tm: TopicModel, n: int = LABEL_TERMS) -> DataFrame:
    """(topic_id, terms, label): each topic's n heaviest terms, heaviest first."""
    ranked = topic_matrix(tm, n).groupBy("topic_id").agg(F.array_sort(F.collect_list(F.struct("rank", "term"))).alias("ranked"))
    terms = F.transform("ranked", lambda x: x["term"])
    return ranked.select("topic_id", terms.alias("terms"), F.array_join(terms, ", ").alias("label"))


def dominant_topic(probs: str = "topic_probs"):
    """0-based position of the largest probability; the first wins a tie."""
    return (F.array_position(F.col(probs), F.array_max(F.col(probs))) - 1).cast("int")


def assign_topics(tm: TopicModel, tokenized: DataFrame) -> DataFrame:
    """(id, topic_id, topic): the most probable topic and its label; both NULL if no review has tokens."""
    labels = topic_terms(tm).select("topic_id", F.col("label").alias("topic"))
    # k label rows: a fixed, tiny table.
    return (topic_distribution(tm, tokenized).select("id", dominant_topic().alias("topic_id"))
            .join(F.broadcast(labels), "topic_id", "left")
            .select("id", F.when(F.col("topic").isNotNull(), F.col("topic_id")).alias("topic_id"), "topic"))
