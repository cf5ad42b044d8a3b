"""Decide which crawled URLs to keep: by rules first, and by a learned model where no rule fits.

The model is a gradient-boosted tree ensemble on features of the URL's text. The URLs
that rules decide are its labelled examples.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchpulse.sources.tables import read_table

# (verdict, host and path): a rule holds for the host and all its subdomains.
RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))
# At most this many rule-decided URLs train the model: those with the smallest hash.
MAX_TRAINING = 20_000
TREES, DEPTH = 20, 4
# A URL's suffix statistics come from the other folds, so that they don't hold the URL's own label.
FOLDS = 5
LEXICAL = ("length", "host_length", "host_labels", "depth", "digit_ratio", "entropy", "parameters", "hyphens")
# Statistics of the host's suffix with the path's first folder, and of the suffix alone. Trees take the
# first of the features that split alike, so the most exact evidence stands first.
SUFFIX = ("section_blocked", "suffix_blocked", "section_urls", "suffix_urls")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for NULL and for text without ``://``."""
    text = F.coalesce(url, F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(text, pattern, 1), ascii_uppercase, ascii_lowercase), F.regexp_extract(text, pattern, 2)


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict), or NULL."""
    def fits(rule: str) -> Column:
        name, start = rule.split("/", 1)
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")

    by_length = sorted(rules, key=lambda r: -len(r[1]))
    none = F.lit(None).cast("struct<rule:string,verdict:string>")
    return reduce(lambda other, r: F.when(fits(r[1]), F.struct(F.lit(r[1]).alias("rule"), F.lit(r[0]).alias("verdict"))).otherwise(other),
                  reversed(by_length), none)


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    text = F.coalesce(url, F.lit(""))
    length = F.length(text).cast("double")
    letters = F.array_distinct(F.split(text, ""))
    share = lambda c: (length - F.length(F.replace(text, c, F.lit("")))) / length
    count = lambda column, letter: (F.length(column) - F.length(F.replace(column, F.lit(letter), F.lit("")))).cast("double")
    return {
        "length": length, "host_length": F.length(host).cast("double"), "host_labels": count(host, "."), "depth": count(path, "/"),
        "digit_ratio": F.when(length > 0, F.length(F.regexp_replace(text, "[^0-9]", "")) / length).otherwise(0.0),
        "entropy": F.aggregate(F.filter(letters, lambda c: c != ""), F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c))),
        "parameters": F.when(F.contains(text, F.lit("?")), count(text, "&") + 1.0).otherwise(0.0), "hyphens": count(host, "-"),
    }


def _read_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...], url_col: str) -> DataFrame:
    """Each page with its URL's host, path and rule ``match``, and the rule's ``label`` (1: block, 0: allow, NULL: no rule)."""
    host, path = host_and_path(F.col(url_col))
    kept = (c for c in pages.columns if c not in ("host", "path", "rule", "verdict"))
    rows = pages.select(F.struct(*kept).alias("page"), F.col(url_col).alias("url"), host.alias("host"), path.alias("path"))
    return (rows.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
            .withColumn("label", F.when(F.col("match").isNotNull(), (F.col("match.verdict") == "block").cast("double"))))


def group_statistics(rows: DataFrame, group: str) -> DataFrame:
    """By ``group`` and fold: how common the group is, and how often rules block its URLs of other folds.

    The share of blocked URLs is drawn to zero where few are decided, as blocking needs evidence.
    """
    counts = rows.groupBy(group, "fold").agg(F.count(F.lit(1)).alias("urls"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("blocked"),
                                             F.count("label").alias("decided"))
    whole = Window.partitionBy(group)
    others = lambda c: F.sum(c).over(whole) - F.col(c)
    return counts.select(group, "fold", F.log1p(F.sum("urls").over(whole)).alias(f"{group}_urls"),
                         (others("blocked") / (others("decided") + 2)).alias(f"{group}_blocked"))


def learn_verdicts(rows: DataFrame) -> DataFrame:
    """Add what the model makes of each URL as ``learned`` (allow or block), trained on the rows that have a ``label``."""
    rows = rows.withColumns({"suffix": F.substring_index("host", ".", -1), "fold": F.pmod(F.xxhash64("url"), F.lit(FOLDS))})
    rows = rows.withColumn("section", F.concat_ws("/", "suffix", F.get(F.split("path", "/"), F.lit(1))))
    for group in ("suffix", "section"):
        rows = rows.join(group_statistics(rows, group), [group, "fold"])
    rows = rows.withColumns(lexical_features(F.col("url"), F.col("host"), F.col("path")))
    rows = VectorAssembler(inputCols=[*SUFFIX, *LEXICAL], outputCol="features").transform(rows)
    training = (rows.where("label is not null").select("label", "features", "url")
                .orderBy(F.xxhash64("url"), "url").limit(MAX_TRAINING).select("label", "features").checkpoint())
    classes = [row["label"] for row in training.select("label").distinct().collect()]
    if len(classes) == 2:
        model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(training)
        rows = model.transform(rows)
    else:
        rows = rows.withColumn("prediction", F.lit(classes[0] if classes else 0.0))
    return rows.withColumn("learned", F.when(F.col("prediction") == 1, "block").otherwise("allow"))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block); columns of these names are replaced.

    Where rules decided no URL, or all the same way, there is nothing to learn: other URLs
    then get the rules' only verdict, or are allowed.
    """
    return learn_verdicts(_read_urls(pages, rules, url_col)).select(
        "page.*", "host", "path", F.col("match.rule").alias("rule"), F.coalesce("match.verdict", "learned").alias("verdict"))


def held_back_verdicts(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, url_col: str = "url", one_in: int = 5) -> DataFrame:
    """(verdict, learned, urls): how the model judges one in ``one_in`` of the URLs that rules decide, trained on the others.

    Copies of a URL are all held back or all kept.
    """
    held = F.pmod(F.xxhash64("url", F.lit("held back")), F.lit(one_in)) == 0
    rows = _read_urls(pages, rules, url_col).withColumn("held", held & F.col("label").isNotNull())
    judged = learn_verdicts(rows.withColumn("label", F.when(~F.col("held"), F.col("label"))))
    return judged.where("held").groupBy("match.verdict", "learned").agg(F.count(F.lit(1)).alias("urls"))


def filter_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(read_table(spark, root, "pages", ["page_id", "url"])).drop("url")
