"""The sampled theme tone preview: reproducible, at its rate, exact at full rate."""

from __future__ import annotations

from newsindex.plans.articles import load_articles, sampled_article_tone, theme_index
from tests.conftest import data_dir
from tests.helpers import assert_same_rows


def test_sample_is_reproducible(spark):
    root = data_dir("sf0.1")
    first = sampled_article_tone(spark, root, fraction=0.2).toPandas()
    again = sampled_article_tone(spark, root, fraction=0.2).toPandas()
    assert_same_rows(first, again)


def test_full_rate_equals_the_series(spark):
    root = data_dir("sf0.01")
    full = sampled_article_tone(spark, root, fraction=1.0).select(
        "day", "average_tone", "sampled_reports").toPandas()
    series = theme_index(spark, root).toPandas().rename(columns={"report_count": "sampled_reports"})
    assert_same_rows(full, series[["day", "average_tone", "sampled_reports"]])


def test_sample_rate_and_scaled_count(spark):
    root = data_dir("sf0.1")
    total = theme_index(spark, root).agg({"report_count": "sum"}).first()[0]
    sample = sampled_article_tone(spark, root, fraction=0.25).toPandas()
    drawn = sample["sampled_reports"].sum()
    assert abs(drawn - 0.25 * total) < 4 * (0.25 * 0.75 * total) ** 0.5
    assert abs(sample["estimated_report_count"].sum() - total) < 0.1 * total
    assert load_articles(spark, root).count() > 0
