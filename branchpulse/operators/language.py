"""Language detection: a naive Bayes classifier over character 1- to 3-grams.

Profiles are fitted in Spark from labelled text: grams are counted per language
with a partial aggregate, smoothed (add-one) and stored as integer log weights
(thousandths), so scores are exact sums and the same text always gets the same
label. A gram outside a profile scores that language's unseen weight. Detection sums
the weights of each text's grams and takes the language with the best score, ties to the
smallest language code. Text without a letter is 'unknown'.

Nearly all grams lie within one word, so tasks weigh each different word once and add up
words, not grams. For this they get the weights of all grams, whose number is bounded by
the alphabets, not by the texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchpulse.functions.text import LETTER
from branchpulse.session import scratch_path

UNKNOWN = "unknown"


def normalised(text: Column) -> Column:
    """Lower-case, non-letters collapsed to one space, padded with a space at each
    end so that grams see word boundaries."""
    letters = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}]+", " "))
    return F.concat(F.lit(" "), letters, F.lit(" "))


def grams(padded: Column) -> Column:
    """All character 1-, 2- and 3-grams of a padded string, over the whole text.

    A zero-width lookahead captures every overlapping n-gram in one regular
    expression pass per n, so the work is linear in the text length.
    """
    parts = [F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))"), 1) for n in (1, 2, 3)]
    return F.filter(F.concat(*parts), lambda g: F.trim(g) != "")


@dataclass
class LanguageModel:
    """Fitted profiles: (lang, gram, delta) rows plus per-language constants."""
    profiles: DataFrame
    languages: list[tuple[str, int, int]]  # (lang, prior weight, unseen-gram weight)

    def table(self) -> DataFrame:
        consts = self.profiles.sparkSession.createDataFrame(
            self.languages, "lang string, prior_weight bigint, unseen_weight bigint")
        return self.profiles.join(consts, "lang").select(
            "lang", "gram", (F.col("delta") + F.col("unseen_weight")).alias("weight"), "unseen_weight",
            "prior_weight", "gram_count")

    @cached_property
    def sent_weights(self) -> Broadcast:
        """{gram: weight deltas in language order}, as tasks get it."""
        found = gram_weights(self).toArrow()
        deltas = zip(*(found.column(f"d{i}").to_pylist() for i in range(len(self.languages))), strict=True)
        return self.profiles.sparkSession.sparkContext.broadcast(dict(zip(found.column("gram").to_pylist(), deltas, strict=True)))


def fit_profiles(samples: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageModel:
    """Fit per-language gram profiles from labelled text."""
    g = (samples.filter(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
         .select(F.col(lang_col).alias("lang"), F.explode(grams(normalised(F.col(text_col)))).alias("gram")))
    counts = g.groupBy("lang", "gram").agg(F.count(F.lit(1)).alias("gram_count")).persist()
    docs = samples.filter(F.col(lang_col).isNotNull()).groupBy(F.col(lang_col).alias("lang")).agg(
        F.count(F.lit(1)).alias("docs"))
    totals = counts.groupBy("lang").agg(F.sum("gram_count").alias("total"))
    vocab = counts.select("gram").distinct().count()
    stats = {r["lang"]: r["total"] for r in totals.collect()}
    doc_counts = {r["lang"]: r["docs"] for r in docs.collect()}
    n_docs = sum(doc_counts.values())
    languages = []
    for lang in sorted(doc_counts):
        total = stats.get(lang, 0)
        unseen = int(round(1000 * math.log(1.0 / (total + vocab + 1))))
        prior = int(round(1000 * math.log(doc_counts[lang] / n_docs)))
        languages.append((lang, prior, unseen))
    unseen_by_lang = F.create_map(*[x for lang, _, u in languages for x in (F.lit(lang), F.lit(u))])
    total_by_lang = F.create_map(*[x for lang, t in stats.items() for x in (F.lit(lang), F.lit(t))])
    logp = F.round(F.lit(1000.0) * F.log((F.col("gram_count") + 1) /
                                         (F.element_at(total_by_lang, F.col("lang")) + F.lit(vocab + 1))))
    profiles = counts.select("lang", "gram", "gram_count",
                           (logp.cast("long") - F.element_at(unseen_by_lang, F.col("lang"))).alias("delta"))
    # Written out, the table outlives the cached counts.
    path = scratch_path(samples.sparkSession, "language-profiles")
    profiles.write.parquet(path)
    counts.unpersist()
    return LanguageModel(samples.sparkSession.read.parquet(path), languages)


def gram_weights(model: LanguageModel) -> DataFrame:
    """One row per gram with its weight delta for every language (0 where the
    language's profile lacks the gram), columns ``d0..d{n-1}`` in language order."""
    langs = [lang for lang, _, _ in model.languages]
    return model.profiles.groupBy("gram").agg(*[
        F.coalesce(F.max(F.when(F.col("lang") == lang, F.col("delta"))), F.lit(0)).alias(f"d{i}")
        for i, lang in enumerate(langs)])


def _weigh(piece: str, deltas: dict[str, tuple[int, ...]], unseen: np.ndarray, sizes: tuple[int, ...] = (1, 2, 3)) -> np.ndarray:
    """Each language's weight of all grams in ``piece``."""
    found = [piece[i:i + n] for n in sizes for i in range(len(piece) - n + 1)]
    found = [gram for gram in found if gram != " "]
    return len(found) * unseen + np.sum([deltas[gram] for gram in found if gram in deltas] or [0 * unseen], axis=0)


def _best_language(model: LanguageModel):
    """A function of ``normalised`` text that gives its most likely language; NULL stays NULL."""
    sent, languages = model.sent_weights, model.languages

    @F.arrow_udf("string")
    def best(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        deltas, unseen = sent.value, np.array([u for _, _, u in languages])
        names = pa.array([lang for lang, _, _ in languages])
        known: dict[str, np.ndarray] = {}

        def weights(pieces: list[str], sizes: tuple[int, ...]) -> np.ndarray:
            for piece in pieces:
                if piece not in known:
                    known[piece] = _weigh(piece, deltas, unseen, sizes)
            return np.array([known[piece] for piece in pieces]).reshape(-1, len(languages)).T

        for texts in batches:
            words = pc.split_pattern(pc.utf8_trim(pc.fill_null(texts, ""), " "), " ")
            ends = words.offsets.to_numpy()
            coded = words.flatten().dictionary_encode()
            ids, different = coded.indices.to_numpy(), coded.dictionary.to_pylist()
            within = weights([f" {word} " for word in different], (1, 2, 3))
            # The only grams of two words: the last letter of one, a space and the first letter of the next.
            first, last = (np.array([ord(word[i]) if word else 0 for word in different], np.int64) for i in (0, -1))
            met, pair = np.unique(last[ids[:-1]] << 32 | first[ids[1:]], return_inverse=True)
            between = weights([f"{chr(code >> 32)} {chr(code & 0xFFFFFFFF)}" for code in met.tolist()], (3,))
            scores = []
            for i, (_, prior, _) in enumerate(languages):
                word_sums = np.concatenate([[0], np.cumsum(within[i][ids])])
                pair_sums = np.concatenate([[0, 0], np.cumsum(between[i][pair])])
                scores.append(prior + word_sums[ends[1:]] - word_sums[ends[:-1]] + pair_sums[ends[1:]] - pair_sums[ends[:-1] + 1])
            found = names.take(pa.array(np.argmax(scores, axis=0)))
            yield pc.if_else(texts.is_valid(), found, pa.scalar(None, pa.string()))

    return best


def detect(df: DataFrame, model: LanguageModel, text_col: str, out_col: str = "detected", only: Column | None = None) -> DataFrame:
    """Add ``out_col``: the most likely language of ``text_col``, 'unknown' when the
    text has no letter (or no language is known). With ``only``, a label is computed
    just for the rows it selects (others get NULL).
    """
    if not model.languages:
        return df.withColumn(out_col, F.lit(UNKNOWN))
    text = F.col(text_col)
    todo = text.rlike(LETTER) if only is None else only & text.rlike(LETTER)
    label = F.coalesce(_best_language(model)(F.when(todo, normalised(text))), F.lit(UNKNOWN))
    return df.withColumn(out_col, label if only is None else F.when(only, label))
