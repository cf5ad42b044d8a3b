"""Jobs that follow banks and branches over time and against each other, with reference SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchpulse.functions.text import usable_rating
from branchpulse.operators.brands import brand_figures, brand_table
from branchpulse.operators.shifts import rating_shifts
from branchpulse.plans.dashboards import UNIQUE_REVIEWS_CTE
from branchpulse.plans.inputs import unique_reviews
from branchpulse.session import scratch_path
from branchpulse.sources.store import TableStore

# The banks whose branches are compared unless others are given.
BRANDS = ("Banque Atlas", "Crédit du Sahel", "Banque Mimosa", "Société Chérifienne de Dépôt", "Caisse des Dunes", "Banque de l'Oriental",
          "Cèdre Bank", "Oasis Crédit", "Arganier Finance", "Banque Tafilalt", "Crédit Rifain", "Union Bancaire du Sud")


def compare_bank_brands(spark: SparkSession, root: str, brands: Sequence[str] = BRANDS, store: str | None = None, **filters) -> DataFrame:
    """Figures of whole banks. Which bank each branch name belongs to goes to the table
    ``bank_brands`` of a store (a fresh scratch store when none is given)."""
    reviews = unique_reviews(spark, root, **filters)
    target = TableStore(spark, store or scratch_path(spark, "brands"))
    target.write("bank_brands", brand_table(reviews, brands))
    return brand_figures(reviews, target.read("bank_brands"))


def _sql_text(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


_WORDS = "' ' || regexp_replace(lower(strip_accents({})), '[^\\p{{L}}\\p{{N}}]+', ' ', 'g') || ' '"

COMPARE_BANK_BRANDS_SQL = f"""WITH {UNIQUE_REVIEWS_CTE},
brands AS (SELECT brand, place, {_WORDS.format("brand")} AS words
           FROM (VALUES {", ".join(f"({_sql_text(brand)}, {i})" for i, brand in enumerate(BRANDS))}) AS v(brand, place)),
named AS (SELECT u.*, (SELECT first(brand ORDER BY len(string_split(words, ' ')) DESC, place) FROM brands
                       WHERE contains({_WORDS.format("u.bank_name")}, words)) AS brand FROM uniq u)
SELECT brand, count(DISTINCT place_id) AS places, count(*) AS reviews, count(rating) FILTER (WHERE NOT isnan(rating)) AS rated,
       avg(rating) FILTER (WHERE NOT isnan(rating)) AS mean_rating,
       CASE WHEN count(sentiment) > 0 THEN count(*) FILTER (WHERE sentiment = 'Positive') / count(sentiment) END AS positive_share
FROM named GROUP BY brand"""


def branch_rating_shifts(spark: SparkSession, root: str, min_ratings: int = 5, **filters) -> DataFrame:
    """The day since when each branch is rated better or worse than before."""
    reviews = unique_reviews(spark, root, **filters)
    return rating_shifts(reviews.where(F.col("review_date").isNotNull() & usable_rating("rating").isNotNull()), min_ratings)


BRANCH_RATING_SHIFTS_SQL = f"""WITH {UNIQUE_REVIEWS_CTE},
r AS (SELECT place_id, CAST(review_date AS DATE) AS day, rating FROM uniq
      WHERE review_date IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)),
parted AS (SELECT d.place_id, d.day AS shift_day, count(*) FILTER (WHERE r.day < d.day) AS rated_before,
                  count(*) FILTER (WHERE r.day >= d.day) AS rated_after, avg(r.rating) FILTER (WHERE r.day < d.day) AS mean_before,
                  avg(r.rating) FILTER (WHERE r.day >= d.day) AS mean_after
           FROM (SELECT DISTINCT place_id, day FROM r) d JOIN r USING (place_id) GROUP BY 1, 2)
SELECT *, round(mean_after - mean_before, 9) AS change FROM parted WHERE rated_before >= 5 AND rated_after >= 5
QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY round(pow(mean_after - mean_before, 2) * rated_before * rated_after
                                                               / pow(rated_before + rated_after, 2), 9) DESC, shift_day) = 1"""
