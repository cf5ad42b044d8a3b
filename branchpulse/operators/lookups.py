"""Place lookups as a map service returns them: one JSON object a line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from branchpulse.functions.text import branch_name, epoch_to_timestamp
from branchpulse.schemas import REVIEW_ELEMENT

MALFORMED, NO_TIME = "malformed", "no_time"
_BROKEN = "_broken"
LOOKUP_SCHEMA = T.StructType([
    T.StructField("place_id", T.StringType()),
    T.StructField("result", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("formatted_address", T.StringType()),
        T.StructField("reviews", T.ArrayType(REVIEW_ELEMENT)),
    ])),
    T.StructField(_BROKEN, T.StringType()),
])


def parse_lookup_records(lines: DataFrame, line_col: str = "value", missing_rating: float = 0.0) -> DataFrame:
    """The landing columns of every review in ``lines``, then ``problem`` and ``record``.

    A line that isn't a whole JSON object of the expected form gives one row: its
    ``problem`` is "malformed" and ``record`` holds the line. A review without a time has
    the problem "no_time". Absent text is '' and an absent rating ``missing_rating``. A
    lookup without reviews gives no row.
    """
    parsed = F.from_json(F.col(line_col), LOOKUP_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _BROKEN})
    broken = F.col("lookup").isNull() | F.col(f"lookup.{_BROKEN}").isNotNull()
    # One expression for both kinds, so that lines are parsed once: a broken line has a single empty review.
    nothing = F.array(F.lit(None).cast(REVIEW_ELEMENT))
    rows = (lines.select(F.col(line_col).alias("line"), parsed.alias("lookup")).withColumn("broken", broken)
            .select("line", "lookup", "broken", F.explode(F.when(F.col("broken"), nothing).otherwise(F.col("lookup.result.reviews"))).alias("review")))
    intact = lambda column: F.when(~F.col("broken"), column)
    text = lambda name: F.coalesce(F.col(name), F.lit(""))
    problem = F.when(F.col("broken"), MALFORMED).when(F.col("review.time").isNull(), NO_TIME)
    return rows.select(
        intact(F.col("lookup.place_id")).alias("place_id"), intact(text("lookup.result.name")).alias("bank_name"),
        intact(branch_name("lookup.result.name")).alias("branch_name"), intact(text("lookup.result.formatted_address")).alias("location"),
        intact(text("review.text")).alias("review_text"), intact(F.coalesce("review.rating", F.lit(missing_rating))).alias("rating"),
        intact(epoch_to_timestamp("review.time")).alias("review_date"), problem.alias("problem"), F.when(F.col("broken"), F.col("line")).alias("record"))
