import datetime as dt

import pytest

from branchpulse.operators.keys import rank_in_group
from branchpulse.plans import dashboards as d
from tests.duckdb_compare import assert_matches_sql

CASES = [
    (d.filter_reviews, d.FILTER_REVIEWS_SQL),
    (d.rating_trend, d.RATING_TREND_SQL),
    (d.sentiment_trend, d.SENTIMENT_TREND_SQL),
    (d.top_topics, d.TOP_TOPICS_SQL),
    (d.branch_ranking, d.BRANCH_RANKING_SQL),
    (d.top_branches, d.TOP_BRANCHES_SQL),
    (d.sentiment_distribution, d.SENTIMENT_DISTRIBUTION_SQL),
    (d.language_distribution, d.LANGUAGE_DISTRIBUTION_SQL),
    (d.rating_distribution, d.RATING_DISTRIBUTION_SQL),
    (d.experience_curve, d.EXPERIENCE_CURVE_SQL),
    (d.bank_scorecard, d.BANK_SCORECARD_SQL),
    (d.rating_sentiment_crosstab, d.RATING_SENTIMENT_CROSSTAB_SQL),
    (d.sentiment_share_by_language, d.SENTIMENT_SHARE_BY_LANGUAGE_SQL),
    (d.topic_trend, d.TOPIC_TREND_SQL),
    (d.rating_sentiment_disagreement, d.RATING_SENTIMENT_DISAGREEMENT_SQL),
    (d.rolling_branch_rating, d.ROLLING_BRANCH_RATING_SQL),
    (d.branch_rank_change, d.BRANCH_RANK_CHANGE_SQL),
    (d.place_language_mix, d.PLACE_LANGUAGE_MIX_SQL),
    (d.sentiment_momentum, d.SENTIMENT_MOMENTUM_SQL),
    (d.customer_experience_page, d.CUSTOMER_EXPERIENCE_PAGE_SQL),
    (d.branch_peer_gap, d.BRANCH_PEER_GAP_SQL),
    (d.nearby_bank_gap, d.NEARBY_BANK_GAP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dashboard_matches_sql(spark, data_root, folder, job, sql):
    root = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, root), root, sql)


def test_branch_ranking_is_in_rank_order(spark, sf001):
    ranks = [r["rank"] for r in d.branch_ranking(spark, sf001).collect()]
    assert ranks == list(range(1, len(ranks) + 1))
    top = [r["rank"] for r in d.top_branches(spark, sf001).collect()]
    assert top == list(range(1, min(10, len(ranks)) + 1))


def test_rating_quantiles_within_rank_bounds(spark, odd):
    import math
    from tests.duckdb_compare import duckdb_rows
    _, rows = duckdb_rows(odd, f"""WITH {d.EXPORT_REVIEWS_CTE}
        SELECT bank_name, list(rating ORDER BY rating) FROM reviews WHERE NOT isnan(rating) GROUP BY 1""")
    want = {r[0]: r[1] for r in rows}
    got = {r["bank_name"]: r for r in d.approx_rating_quantiles(spark, odd).collect()}
    assert set(got) == set(want)
    for bank, values in want.items():
        n = len(values)
        assert got[bank]["rated"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            lo, hi = max(1, math.floor(target - 0.01 * n)), min(n, math.ceil(target + 0.01 * n))
            assert got[bank][col] in values[lo - 1:hi], (bank, col)


@pytest.fixture
def two_banks(spark, tmp_path):
    """A folder with four hand-made reviews of two banks."""
    rows = [(1, "p1", "Atlas", "Atlas Branch", "Rabat", "fr", "Positive", "a", "bien", 5.0, dt.datetime(2024, 1, 1)),
            (2, "p1", "Atlas", "Atlas Branch", "Rabat", "fr", "Negative", "a", "lent", 2.0, dt.datetime(2024, 1, 7, 23)),
            (3, "p1", "Atlas", "Atlas Branch", "Rabat", "en", "Negative", "b", "slow", 1.0, dt.datetime(2024, 1, 8)),
            (4, "p2", "Rif", "Rif Branch", "Fes", "en", "Positive", "b", "good", 4.0, dt.datetime(2024, 1, 8))]
    schema = """id long, place_id string, bank_name string, branch_name string, location string, language string,
                sentiment string, topic string, review_text string, rating double, review_date timestamp_ntz"""
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/raw_reviews.parquet")
    return str(tmp_path)


def test_trends_take_filters_and_a_grain(spark, two_banks):
    weeks = d.rating_trend(spark, two_banks, banks=["Atlas"], grain="week").orderBy("week").collect()
    assert [(r["bank_name"], r["week"], r["reviews"], r["mean_rating"]) for r in weeks] == [
        ("Atlas", dt.date(2024, 1, 1), 2, 3.5), ("Atlas", dt.date(2024, 1, 8), 1, 1.0)]
    shares = d.sentiment_trend(spark, two_banks, locations=["Rabat"], grain="quarter").collect()
    assert {(r["quarter"], r["sentiment"], round(r["share"], 3)) for r in shares} == {
        (dt.date(2024, 1, 1), "Positive", 0.333), (dt.date(2024, 1, 1), "Negative", 0.667)}
    days = d.experience_curve(spark, two_banks, date_from=dt.date(2024, 1, 8), grain="day").collect()
    assert [(r["day"], r["reviews"], r["positive_share"]) for r in days] == [(dt.date(2024, 1, 8), 2, 0.5)]
    topics = d.topic_trend(spark, two_banks, languages=["en"], grain="year").collect()
    assert [(r["year"], r["topic"], r["reviews"]) for r in topics] == [(dt.date(2024, 1, 1), "b", 2)]
    with pytest.raises(ValueError, match="grain"):
        d.rating_trend(spark, two_banks, grain="hour")


def test_rankings_take_filters(spark, two_banks):
    assert [r["branch_name"] for r in d.branch_ranking(spark, two_banks, sentiments=["Negative"]).collect()] == ["Atlas Branch"]
    assert [r["bank_name"] for r in d.bank_scorecard(spark, two_banks, banks=["Rif"]).collect()] == ["Rif"]


def test_ranks_restart_in_each_group_and_ties_share_the_lowest(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("a", 3.0), ("b", 2.0), ("a", 2.0)], "g string, v double")
    got = sorted(tuple(r) for r in rank_in_group(df, "g", "v", "rank").select("g", "v", "rank").collect())
    assert got == [("a", 1.0, 4), ("a", 2.0, 3), ("a", 3.0, 1), ("a", 3.0, 1), ("b", 2.0, 1)]


def test_page_agrees_with_its_charts(spark, sf001):
    """The page's charts and the jobs for single charts give the same figures, for other filters and another grain."""
    filters = {"date_from": dt.date(2020, 1, 1), "languages": ["fr", "es"]}
    page = {}
    for row in d.customer_experience_page(spark, sf001, grain="month", **filters).collect():
        page.setdefault(row["chart"], []).append(row)
    label_shares = lambda rows, key: {(r[key], r["reviews"], round(r["share"], 9)) for r in rows}
    for chart, key, job in (("sentiment", "label", d.sentiment_distribution), ("language", "label", d.language_distribution),
                            ("rating", "rating_value", d.rating_distribution)):
        single = job(spark, sf001, **filters)
        assert label_shares(page[chart], key) == label_shares(single.withColumnRenamed(single.columns[0], key).collect(), key)
    curve = {(r["month"], r["reviews"], r["positive_share"]) for r in d.experience_curve(spark, sf001, **filters).collect()}
    assert {(r["period"], r["reviews"], r["positive_share"]) for r in page["curve"]} == curve
    assert {r["label"] for r in page["top_branches"]} == {r["branch_name"] for r in d.top_branches(spark, sf001, **filters).collect()}
    with pytest.raises(ValueError, match="grain"):
        d.customer_experience_page(spark, sf001, grain="quarter")
