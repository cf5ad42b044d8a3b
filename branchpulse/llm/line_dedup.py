"""Delete passages that repeat: runs of lines with many words that occurred before.

The documents' line sequences are sorted into a suffix array by prefix doubling: suffixes
get a rank for their first line, then from pairs of ranks for their first 2, 4, 8 ...
lines. Suffixes with equal ranks for their first lines are an interval of the array with
that longest common prefix. Suffixes that share nothing with others drop out early.

A run counts as repeated from ``min_words`` words on. Every line of a longer repeated run
lies in a shortest run of that many words, seen from its first or from its last line, so
looking at those finds the maximal runs; and as a line has a word at least, they are
short enough for a fixed number of doublings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchpulse.sources.tables import read_table

MIN_WORDS = 50
_DOC = ["doc", "text_hash"]


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Lines with words: their document, place among such lines, line number, two hashes and number of words."""
    lines = F.transform(F.split(text_col, "\n"), lambda line, i: F.struct(i.alias("number"), line.alias("line")))
    spoken = F.filter(lines, lambda x: F.trim(F.translate(x["line"], "\t\r\f\v", "    ")) != "")
    return (docs.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("text_hash"), F.posexplode(spoken).alias("pos", "x"))
            .select(*_DOC, "pos", F.col("x.number").alias("number"), F.xxhash64("x.line").alias("hash"),
                    F.xxhash64("x.line", F.lit(1)).alias("hash2"), F.regexp_count("x.line", F.lit(r"\S+")).alias("words")))


def _rank(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Replace ``keys`` by a rank in their sort order, for keys that occur more than once; other rows drop out."""
    shared = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n").orderBy(*keys)
              .withColumn("new_rank", F.monotonically_increasing_id()).checkpoint())
    return rows.join(shared, keys).drop(*keys).withColumnRenamed("new_rank", "rank")


def _shortest_runs(ranked: DataFrame, min_words: int) -> DataFrame:
    """Limits of the shortest runs of ``min_words`` words from each line on and up to each line.

    ``ranked`` holds the lines that occur elsewhere too; a run must not leave them.
    """
    stretch = Window.partitionBy(*_DOC, "stretch")
    # Frames that start at a stretch's end and grow take one step a line; looking ahead to the end takes a pass for each.
    before = stretch.orderBy(F.desc("words_before"))
    after = stretch.orderBy("words_through")
    next_start = F.coalesce(F.min("pos").over(before.rangeBetween(Window.unboundedPreceding, -min_words)),
                            F.max("pos").over(stretch) + 1)
    last_end = F.coalesce(F.max("pos").over(after.rangeBetween(Window.unboundedPreceding, -min_words)),
                          F.min("pos").over(stretch) - 1)
    limits = ranked.withColumns({"next_start": next_start, "last_end": last_end})
    onward = F.when(F.col("all_words") - F.col("words_before") >= min_words,
                    F.struct(F.col("pos").alias("start"), (F.col("next_start") - F.col("pos")).alias("size")))
    back = F.when(F.col("words_through") >= min_words,
                  F.struct((F.col("last_end") + 1).alias("start"), (F.col("pos") - F.col("last_end")).alias("size")))
    return (limits.select(*_DOC, F.explode(F.array(onward, back)).alias("run")).where("run is not null")
            .select(*_DOC, "run.start", "run.size").distinct())


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """(doc, text_hash, first, last): stretches of lines, numbered from 0, that are later copies of repeated runs.

    Documents are in the order of their ids (NULL first), then of their texts' hashes; the
    first copy of a run stays. Rows equal in both are one document and share its result.
    """
    ranked = _rank(_lines(docs, id_col, text_col), ["hash", "hash2"]).dropDuplicates([*_DOC, "pos"])
    in_doc = Window.partitionBy(*_DOC).orderBy("pos")
    ranked = ranked.withColumn("stretch", F.col("pos") - F.row_number().over(in_doc))
    stretch = Window.partitionBy(*_DOC, "stretch")
    words = F.sum("words").over(stretch.orderBy("pos"))
    ranked = (ranked.withColumns({"words_through": words, "words_before": words - F.col("words"), "all_words": F.sum("words").over(stretch)})
              .where(F.col("all_words") >= min_words).checkpoint())
    runs = _shortest_runs(ranked, min_words).withColumn("level", F.floor(F.log2("size")).cast("int")).checkpoint()

    levels = [ranked.select(*_DOC, "pos", "rank")]
    while 2 ** len(levels) <= min_words:
        step = 2 ** (len(levels) - 1)
        following = F.first("rank").over(in_doc.rangeBetween(step, step))
        pairs = levels[-1].withColumn("next", following).where("next is not null").withColumnRenamed("rank", "own")
        levels.append(_rank(pairs, ["own", "next"]).checkpoint())
    ranks = reduce(DataFrame.unionByName, (level.withColumn("level", F.lit(i)) for i, level in enumerate(levels)))

    # Two overlapping runs of 2^level lines name a run of any size.
    def with_rank(rows: DataFrame, place: Column, name: str) -> DataFrame:
        side = ranks.select(F.col("doc").alias("d"), F.col("text_hash").alias("t"), F.col("pos").alias("p"), F.col("level").alias("l"), F.col("rank").alias(name))
        same = (F.col("doc").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("t")) & (place == F.col("p")) & (F.col("level") == F.col("l")))
        return rows.join(side, same).drop("d", "t", "p", "l")

    named = with_rank(runs, F.col("start"), "head")
    named = with_rank(named, F.col("start") + F.col("size") - F.pow(F.lit(2), F.col("level")).cast("int"), "tail")
    place = F.struct("doc", "text_hash", "start")
    named = named.withColumn("place", place).checkpoint()
    firsts = named.groupBy("head", "tail", "size").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = (named.join(firsts, ["head", "tail", "size"]).where(F.col("place") > F.col("first"))
             .groupBy(*_DOC, "start").agg(F.max(F.col("start") + F.col("size")).alias("end")))
    lines = ranked.select(*_DOC, "pos", "number").join(
        later.select(F.col("doc").alias("d"), F.col("text_hash").alias("t"), "start", "end"),
        F.col("doc").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("t")) & (F.col("pos") == F.col("start")), "left")
    covered = F.max("end").over(in_doc.rowsBetween(Window.unboundedPreceding, 0)) > F.col("pos")
    copies = lines.withColumn("covered", covered).where("covered")
    return (copies.withColumn("before", F.col("number") - F.row_number().over(in_doc)).groupBy(*_DOC, "before")
            .agg(F.min("number").alias("first"), F.max("number").alias("last")).drop("before"))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Cut later copies of repeated runs out of the texts and add ``lines_removed``.

    All other lines, blank ones included, stay as they are; a NULL text stays NULL. A text
    that consisted of copies alone becomes empty. A column ``lines_removed`` is replaced.
    """
    repeated = (repeated_lines(docs, id_col, text_col, min_words).groupBy(*_DOC)
                .agg(F.collect_list(F.struct("first", "last")).alias("stretches"), F.sum(F.col("last") - F.col("first") + 1).cast("int").alias("removed")))
    kept = [c for c in docs.columns if c != "lines_removed"]
    rows = docs.select(F.struct(*kept).alias("document"), F.col(id_col).alias("own_doc"), F.xxhash64(text_col).alias("own_hash"))
    joined = rows.join(repeated, F.col("own_doc").eqNullSafe(F.col("doc")) & (F.col("own_hash") == F.col("text_hash")), "left")
    text = F.col("document").getField(text_col)
    rest = F.filter(F.split(text, "\n"), lambda line, i: ~F.exists("stretches", lambda s: i.between(s["first"], s["last"])))
    return joined.select(*(F.when(F.col("stretches").isNull(), text).otherwise(F.array_join(rest, "\n")).alias(c) if c == text_col
                           else F.col("document").getField(c).alias(c) for c in kept),
                         F.coalesce("removed", F.lit(0)).alias("lines_removed"))


def deduplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the passages that an earlier document, or it itself, has already."""
    return remove_repeated_lines(read_table(spark, root, "documents", ["doc_id", "text"]))
