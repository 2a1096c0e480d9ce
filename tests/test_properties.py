"""Properties of the batch features over the landed test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from featurelane.operators import features as feat
from featurelane.operators import metadata as meta
from featurelane.plans import inputs as inp

from .conftest import data_dir


def test_results_ignore_row_order_and_partitioning(spark):
    base = data_dir("sf0.001")
    events = inp.events(spark, base)
    enriched = meta.enrich(events, meta.latest_published(inp.changelog(spark, base, distinct=False)))
    reference = sorted(feat.all_features(events, enriched).collect())
    shuffled = events.orderBy(F.rand(11)).repartition(7)
    shuffled_enriched = meta.enrich(shuffled, meta.latest_published(inp.changelog(spark, base, distinct=False)))
    assert sorted(feat.all_features(shuffled, shuffled_enriched).collect()) == reference


def test_click_rate_bounds_on_odd_rows(spark):
    rates = feat.click_rate(inp.events(spark, data_dir("odd")))
    assert rates.where((F.col("click_rate") < 0) | (F.col("click_rate") > 1)).count() == 0
