"""Language and sentiment labelling jobs over the deduplicated review table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchpulse.operators import language as lang
from branchpulse.operators.cleaning import clean_text_column
from branchpulse.operators.rating_sentiment import learn_word_sentiment, rating_target, score_word_sentiment
from branchpulse.operators.sentiment import score_sentiment
from branchpulse.plans.inputs import stop_words, unique_reviews
from branchpulse.plans.text_prep import CLEANED_REVIEWS_CTE
from branchpulse.schemas import RAW_REVIEW_COLUMNS
from branchpulse.session import scratch_path
from branchpulse.sources.store import TableStore
from branchpulse.sources.tables import read_table

HOLDOUT_MODULUS = 5


def language_model(spark: SparkSession, root: str, fit_filter=None) -> lang.LanguageModel:
    samples = read_table(spark, root, "language_samples", ["sample_id", "lang", "text"])
    if fit_filter is not None:
        samples = samples.filter(fit_filter)
    return lang.fit_profiles(samples)


def fit_language_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Per-language gram profiles fitted on every labelled sample:
    (lang, gram, weight, unseen_weight, prior_weight, gram_count); weights are
    log probabilities in thousandths."""
    return language_model(spark, root).table()


def with_cleaned(df: DataFrame, stop: DataFrame) -> DataFrame:
    return clean_text_column(df, stop, out_col="cleaned")


def label_languages(df: DataFrame, model: lang.LanguageModel) -> DataFrame:
    """Keep stored languages; detect the missing ones from the cleaned text."""
    pending = F.col("language").isNull()
    detected = lang.detect(df, model, "cleaned", only=pending)
    return detected.withColumn("language", F.coalesce("language", "detected")).drop("detected")


def detect_review_language(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """(id, language) for every deduplicated review; stored labels kept. The new
    labels are written back to the review table (a new version in ``store``)."""
    reviews = with_cleaned(unique_reviews(spark, root).select("id", "review_text", "language"),
                           stop_words(spark, root))
    labelled = label_languages(reviews, language_model(spark, root)).select("id", "language").checkpoint(eager=True)
    write_labels(spark, root, store or scratch_path(spark, "languages"), labelled, None)
    return labelled


def language_holdout_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy per language on held-out samples (every fifth sample_id), fitted
    on the rest; held-out texts that also occur in the fitting rows are dropped."""
    samples = read_table(spark, root, "language_samples", ["sample_id", "lang", "text"])
    held = F.col("sample_id") % HOLDOUT_MODULUS == 0
    model = lang.fit_profiles(samples.filter(~held))
    seen = samples.filter(~held).select(F.col("text").alias("_t")).distinct()
    test = (samples.filter(held & (F.col("text") != ""))
            .join(seen, F.col("text") == F.col("_t"), "left_anti"))
    detected = lang.detect(test, model, "text")
    return (detected.groupBy("lang").agg(F.count(F.lit(1)).alias("samples"),
                                         F.count_if(F.col("detected") == F.col("lang")).alias("correct"))
            .withColumn("accuracy", (F.col("correct") / F.col("samples")).cast("double")))


def score_review_sentiment(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """(id, polarity, label, sentiment): lexicon polarity of the cleaned text; the
    stored sentiment wins when present. Sentiment is written back to the review
    table's pending rows (a new version in ``store``)."""
    reviews = with_cleaned(unique_reviews(spark, root).select("id", "review_text", "sentiment"),
                           stop_words(spark, root))
    scored = score_sentiment(reviews, read_table(spark, root, "lexicon"))
    out = (scored.select("id", "polarity", "label", F.coalesce("sentiment", "label").alias("sentiment"))
           .checkpoint(eager=True))
    write_labels(spark, root, store or scratch_path(spark, "sentiments"), None, out.select("id", "sentiment"))
    return out


SCORE_REVIEW_SENTIMENT_SQL = f"""WITH {CLEANED_REVIEWS_CTE},
tok AS (SELECT id, unnest(string_split(cleaned, ' ')) AS t, unnest(range(1, len(string_split(cleaned, ' ')) + 1)) AS pos
        FROM cleaned),
k AS (SELECT tok.id, tok.pos, l.kind, l.weight FROM tok LEFT JOIN lexicon l ON l.word = tok.t),
w AS (SELECT *, lag(kind) OVER (PARTITION BY id ORDER BY pos) AS k1, lag(weight) OVER (PARTITION BY id ORDER BY pos) AS w1,
             lag(kind, 2) OVER (PARTITION BY id ORDER BY pos) AS k2 FROM k),
s AS (SELECT id, CASE WHEN kind = 'term' THEN
        greatest(-1, least(1, weight * CASE WHEN k1 = 'modifier' THEN w1 ELSE 1 END))
        * CASE WHEN (CASE WHEN k1 = 'modifier' THEN k2 ELSE k1 END) = 'negator' THEN -0.5 ELSE 1 END END AS score
      FROM w),
p AS (SELECT id, coalesce(sum(score), 0) AS total, count(score) AS terms FROM s GROUP BY id)
SELECT c.id, CASE WHEN terms > 0 THEN CAST(total AS DOUBLE) / terms ELSE 0.0 END AS polarity,
       CASE WHEN total > 0 THEN 'Positive' WHEN total < 0 THEN 'Negative' ELSE 'Neutral' END AS label,
       coalesce(c.sentiment, CASE WHEN total > 0 THEN 'Positive' WHEN total < 0 THEN 'Negative' ELSE 'Neutral' END)
         AS sentiment
FROM cleaned c JOIN p USING (id)"""


def label_reviews(reviews: DataFrame, stop: DataFrame, lexicon: DataFrame, model: lang.LanguageModel) -> DataFrame:
    """Fill missing language and sentiment labels; every other column and every
    stored label stays as it is."""
    cleaned = with_cleaned(reviews, stop)
    with_lang = label_languages(cleaned, model)
    scored = score_sentiment(with_lang, lexicon)
    return scored.withColumn("sentiment", F.coalesce("sentiment", "label")).select(*RAW_REVIEW_COLUMNS)


def update_review_labels(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The deduplicated review table with new language and sentiment labels,
    written as a new version (switched to only when complete) and read back."""
    labelled = label_reviews(unique_reviews(spark, root), stop_words(spark, root),
                             read_table(spark, root, "lexicon"), language_model(spark, root))
    target = TableStore(spark, store or scratch_path(spark, "labels"))
    target.write("raw_reviews", labelled)
    return target.read("raw_reviews")


def write_labels(spark: SparkSession, root: str, store: str, languages: DataFrame | None,
                 sentiments: DataFrame | None) -> None:
    """Write labels back to the review table by id (pending rows only), as a new
    version of the table."""
    table = unique_reviews(spark, root)
    for labels, column in ((languages, "language"), (sentiments, "sentiment")):
        if labels is None:
            continue
        new = labels.select("id", F.col(column).alias("_new"))
        table = (table.join(new, "id", "left")
                 .withColumn(column, F.coalesce(F.col(column), F.col("_new"))).drop("_new"))
    TableStore(spark, store).write("raw_reviews", table.select(*RAW_REVIEW_COLUMNS))


def sentiment_from_ratings(spark: SparkSession, root: str) -> DataFrame:
    """(id, target, positive_probability, sentiment) of every deduplicated review, in any language.

    Words are learned from the rated reviews; those whose id is divisible by
    ``HOLDOUT_MODULUS`` are held back, to measure how well others are judged.
    """
    reviews = with_cleaned(unique_reviews(spark, root).select("id", "review_text", "rating"), stop_words(spark, root))
    reviews = reviews.select("id", "cleaned", rating_target(F.col("rating")).alias("target")).checkpoint()
    model = learn_word_sentiment(reviews.where(F.col("id") % HOLDOUT_MODULUS != 0))
    return reviews.select("id", "target").join(score_word_sentiment(reviews, model), "id").select("id", "target", "positive_probability", "sentiment")
