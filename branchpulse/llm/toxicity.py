"""Find toxic documents with a chain of linear classifiers trained on labelled ones.

The chain predicts one category after the other. Each model sees the text and the
probabilities of the categories before its own. For training, those come from models
that had not seen the document, so that later models learn how far to trust them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchpulse.sources.tables import read_table

CATEGORIES = ("low_quality", "toxic")
# At most this many labelled documents train the chain: those with the smallest hash of their id.
MAX_TRAINING = 20_000
TERMS_PER_CATEGORY = 500
MIN_DOCUMENTS = 5
FOLDS = 3
# The training documents are few, so a fit's many passes over them take few tasks.
TRAINING_PARTITIONS = 8
STEM = 4


def text_terms(text: Column) -> Column:
    """A text's distinct words in lower case, and the first letters of longer ones, which all their forms share."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+"))
    stems = F.transform(F.filter(words, lambda w: F.length(w) > STEM), lambda w: F.concat(F.lit("^"), F.substring(w, 1, STEM)))
    return F.concat(words, stems)


def telling_terms(training: DataFrame, categories: tuple[str, ...], size: int = TERMS_PER_CATEGORY) -> list[str]:
    """Terms whose presence says most about a category, by the chi-squared statistic; ``size`` for each."""
    totals = training.agg(F.count(F.lit(1)).alias("n"), *(F.sum(c).alias(c) for c in categories)).first()
    if not totals["n"]:
        return []
    counts = (training.select(F.explode(F.array_distinct("terms")).alias("term"), *categories).groupBy("term")
              .agg(F.count(F.lit(1)).alias("n"), *(F.sum(c).alias(c) for c in categories))
              .where((F.col("n") >= MIN_DOCUMENTS) & (F.col("term") != ""))).checkpoint()
    chosen: set[str] = set()
    for category in categories:
        n, positive = float(totals["n"]), float(totals[category])
        surplus = F.col(category) - F.col("n") * positive / n
        spread = F.col("n") * (n - F.col("n")) + 1.0
        chosen.update(row["term"] for row in counts.orderBy((surplus * surplus / spread).desc(), "term").limit(size).collect())
    return sorted(chosen)


@dataclass
class ToxicityChain:
    """A trained chain; ``models`` holds one model for each category, in order."""

    terms: CountVectorizerModel
    models: dict[str, LogisticRegressionModel]

    def predict(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``p_<category>`` for every category; columns of these names are replaced."""
        names = [f"p_{c}" for c in self.models]
        kept = [c for c in docs.columns if c not in names]
        rows = docs.select(F.struct(*kept).alias("document"), text_terms(F.col(text_col)).alias("terms"))
        rows = self.terms.transform(rows).drop("terms")
        for category, model in self.models.items():
            rows = _predict(rows, model, category, names[:list(self.models).index(category)])
        return rows.select("document.*", *names)


def _predict(rows: DataFrame, model: LogisticRegressionModel, category: str, earlier: list[str]) -> DataFrame:
    joined = VectorAssembler(inputCols=["text_features", *earlier], outputCol="features").transform(rows)
    return (model.transform(joined).withColumn(f"p_{category}", vector_to_array("probability")[1])
            .drop("features", "rawPrediction", "probability", "prediction"))


def _fit(rows: DataFrame, category: str, earlier: list[str]) -> LogisticRegressionModel:
    joined = VectorAssembler(inputCols=["text_features", *earlier], outputCol="features").transform(rows)
    return LogisticRegression(labelCol=category, regParam=1e-4, maxIter=25, family="binomial").fit(joined)


def train_chain(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...] = CATEGORIES, id_col: str = "doc_id",
                text_col: str = "text", max_training: int = MAX_TRAINING) -> ToxicityChain | None:
    """Train on documents that ``labels`` (id, one 0/1 column per category) covers in full; None if there are none."""
    known = (labels.dropna(subset=[id_col, *categories]).groupBy(id_col).agg(*(F.max(c).cast("double").alias(c) for c in categories))
             .orderBy(F.xxhash64(id_col), id_col).limit(max_training))
    # The limit above bounds what is broadcast.
    training = (docs.select(id_col, text_col).join(F.broadcast(known), id_col)
                .select(text_terms(F.col(text_col)).alias("terms"), F.pmod(F.hash(id_col), F.lit(FOLDS)).alias("fold"), *categories)
                .repartition(TRAINING_PARTITIONS).checkpoint())
    terms = telling_terms(training, categories)
    if not terms:
        return None
    vectorizer = CountVectorizerModel.from_vocabulary(terms, inputCol="terms", outputCol="text_features")
    vectorizer.setBinary(True)
    rows = vectorizer.transform(training).drop("terms").checkpoint()
    models: dict[str, LogisticRegressionModel] = {}
    for i, category in enumerate(categories):
        earlier = [f"p_{c}" for c in categories[:i]]
        models[category] = _fit(rows, category, earlier)
        if i + 1 < len(categories):
            held_out = [_predict(rows.where(F.col("fold") == fold), _fit(rows.where(F.col("fold") != fold), category, earlier)
                                 if rows.where(F.col("fold") != fold).limit(1).count() else models[category], category, earlier)
                        for fold in range(FOLDS)]
            rows = held_out[0].unionByName(held_out[1]).unionByName(held_out[2]).coalesce(TRAINING_PARTITIONS).checkpoint()
    return ToxicityChain(vectorizer, models)


def judge_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``p_low_quality``, ``p_toxic`` and ``toxic`` to documents.

    ``labels`` has (doc_id, quality, toxic). Without any labelled document the
    probabilities are NULL and no document counts as toxic. A NULL text has no words.
    """
    docs = docs.drop("toxic")
    chain = train_chain(docs, labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic"))
    if chain is None:
        unknown = F.lit(None).cast("double")
        return docs.withColumns({"p_low_quality": unknown, "p_toxic": unknown, "toxic": F.lit(False)})
    return chain.predict(docs).withColumn("toxic", F.col("p_toxic") > 0.5)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return judge_toxicity(docs, read_table(spark, root, "labels")).drop("text")
