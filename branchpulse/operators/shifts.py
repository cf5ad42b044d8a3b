"""Find when ratings changed for good."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rating_shifts(rated: DataFrame, min_ratings: int = 5) -> DataFrame:
    """The day that parts each place's ratings (place_id, review_date, rating) into the two most different levels.

    Both sides need ``min_ratings`` ratings; places without such a day are left out. The
    score is the part of the ratings' variance that the split explains. Ratings are summed
    by day first, so even the busiest place brings only its days to the window.
    """
    days = rated.groupBy("place_id", F.to_date("review_date").alias("day")).agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars"))
    place = Window.partitionBy("place_id")
    earlier = place.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    later = place.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)  # running sums from the last day back
    parted = (days.select("place_id", "day", F.sum("n").over(earlier).alias("rated_before"), F.sum("n").over(later).alias("rated_after"),
                          F.sum("stars").over(earlier).alias("_before"), F.sum("stars").over(later).alias("_after"))
              .where((F.col("rated_before") >= min_ratings) & (F.col("rated_after") >= min_ratings))
              .withColumns({"mean_before": F.col("_before") / F.col("rated_before"), "mean_after": F.col("_after") / F.col("rated_after")}))
    change = F.col("mean_after") - F.col("mean_before")
    share = F.col("rated_before") / (F.col("rated_before") + F.col("rated_after"))
    score = F.round(change * change * share * (1 - share), 9)
    best = F.min(F.struct((-score).alias("score"), F.col("day").alias("shift_day"), "rated_before", "rated_after", "mean_before", "mean_after",
                          F.round(change, 9).alias("change")))
    return (parted.groupBy("place_id").agg(best.alias("best"))
            .select("place_id", *(f"best.{c}" for c in ("shift_day", "rated_before", "rated_after", "mean_before", "mean_after", "change"))))
