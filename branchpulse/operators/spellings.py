"""Give each place the same name and address in all its reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usual_spellings(landing: DataFrame, columns: tuple[str, ...] = ("bank_name", "location")) -> DataFrame:
    """(place_id, *columns): of each column the spelling that most of the place's rows have.

    Ties go to the spelling that landed last, then to the first in code-point order. A
    blank spelling wins only where there is no other. All columns are counted in one pass.
    """
    each = F.explode(F.array(*(F.struct(F.lit(c).alias("of"), F.col(c).alias("spelling")) for c in columns)))
    counts = (landing.select("place_id", "landed_at", each.alias("x")).groupBy("place_id", "x.of", "x.spelling")
              .agg(F.count(F.lit(1)).alias("n"), F.max("landed_at").alias("last")))
    blank = ~F.coalesce(F.col("spelling").rlike(r"[^\s\p{Z}]"), F.lit(False))
    best = F.struct(blank.alias("blank"), (-F.col("n")).alias("fewer"), (-F.unix_micros(F.col("last").cast("timestamp"))).alias("older"), "spelling")
    return counts.groupBy("place_id").agg(*(F.min(F.when(F.col("of") == c, best))["spelling"].alias(c) for c in columns))


def standardise_names(landing: DataFrame) -> DataFrame:
    """Landed reviews under their place's usual name and address; rows that thereby become equal are one, as first landed.

    Name and address then follow from the place, so copies are found by the other columns
    alone, before the names join.
    """
    review = ["place_id", "review_text", "rating", "review_date"]
    unique = landing.groupBy(*review).agg(F.min("landed_at").alias("landed_at"))
    names = usual_spellings(landing).withColumnRenamed("place_id", "_place")
    return (unique.join(names, F.col("place_id").eqNullSafe(F.col("_place")))
            .select("place_id", "bank_name", F.concat("bank_name", F.lit(" Branch")).alias("branch_name"), "location",
                    "review_text", "rating", "review_date", "landed_at"))
