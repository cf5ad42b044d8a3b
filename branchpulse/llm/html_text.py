"""Extract the main text of web pages, without what a site's template repeats on its pages."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchpulse.llm.html_blocks import text_blocks
from branchpulse.sources.tables import read_table

# An element is part of a template if it is on this many different pages and this share of those of its host, or of its
# section: the pages of a host with the same first folder.
MIN_PAGES = 10
MIN_SHARE = 0.1
_BLOCKS = "array<struct<text:string,part:bigint>>"


def parse_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace the html by its ``blocks`` of text, each with the hash of the innermost part of the page that holds it.

    That part is on every page that an outer one is on, so it is in a template if any is.
    """
    others = [c for c in pages.columns if c not in (html_col, "blocks")]
    kind = pa.list_(pa.struct([("text", pa.string()), ("part", pa.int64())]))

    def blocks_of(page: str) -> list[dict]:
        blocks, hashes = text_blocks(page)
        return [{"text": block.text, "part": hashes[block.part] if block.part >= 0 else None} for block in blocks]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                blocks = pa.array([blocks_of(page or "") for page in part.column(0).to_pylist()], kind)
                yield pa.RecordBatch.from_arrays([blocks, *part.columns[1:]], names=["blocks", *others])

    kept = pages.select(html_col, *others)
    schema = ", ".join([f"blocks {_BLOCKS}", *(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema[1:])])
    return kept.mapInArrow(run, schema)


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Replace the html by ``text`` and ``n_chars``; columns of these names are replaced.

    A NULL or empty page has an empty text. Copies of a page count once when a site's
    pages are counted, so a page's own text isn't mistaken for a template.
    """
    kept = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))
    folder = F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"(?s)^.*?://[^/?#]*/([^/?#]*)/", 1)
    rows = pages.select(F.struct(*kept).alias("page"), F.array(F.xxhash64(host), F.xxhash64(host, folder)).alias("sites"), F.col(html_col).alias("html"))
    rows = rows.withColumn("key", F.xxhash64("sites", "html"))
    # Pages are parsed twice: keeping only hashes here takes far less room than keeping all text.
    parsed = (parse_pages(rows.drop("page")).select("key", "sites", F.xxhash64("blocks").alias("content"),
                                                    F.array_compact(F.array_distinct("blocks.part")).alias("parts")).checkpoint())
    parsed = parsed.select("key", F.explode("sites").alias("site"), "content", "parts")
    held = parsed.select("key", "site", "content", F.explode("parts").alias("part"))
    sizes = parsed.select("site", "content").distinct().groupBy("site").agg(F.count(F.lit(1)).alias("pages"))
    templates = (held.select("site", "part", "content").distinct().groupBy("site", "part").agg(F.count(F.lit(1)).alias("n"))
                 .where(F.col("n") >= MIN_PAGES).join(sizes, "site").where(F.col("n") >= MIN_SHARE * F.col("pages")))
    deleted = (held.join(templates.select("site", "part"), ["site", "part"]).groupBy("key")
               .agg(F.collect_set("part").alias("deleted")))
    own = F.filter("blocks", lambda b: F.col("deleted").isNull() | b["part"].isNull() | ~F.array_contains("deleted", b["part"]))
    text = F.array_join(F.transform(own, lambda b: b["text"]), "\n")
    return (parse_pages(rows).join(deleted, "key", "left").select("page.*", text.alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, root, "pages", ["page_id", "url", "html"]))
