"""Approximate answers against exact ones, classifier accuracy on held-out rows, and the
writing flows' counts against the per-table load jobs."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F
from voxstar.plans import text_jobs, warehouse_jobs
from voxstar.sources.tables import read_table

from compare import duckdb_rows
from voxstar.plans import warehouse_sql


def test_approx_distinct_customers_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    _, exact = duckdb_rows(folder, warehouse_sql.APPROX_DISTINCT_CUSTOMERS_BY_MONTH_EXACT_SQL)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in exact}
    got = warehouse_jobs.approx_distinct_customers_by_month(spark, folder).collect()
    assert len(got) == len(exact)
    for row in got:
        true_distinct, count = exact[(row.Year, row.Month)]
        assert row.feedback_count == count
        allowed = 2 if true_distinct < 40 else 0.05 * true_distinct
        assert abs(row.approx_customers - true_distinct) <= allowed


def test_approx_quantiles_within_rank_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    t = {n: read_table(spark, folder, n) for n in ["feedback_fact", "order_dim", "review_dim"]}
    values = (t["feedback_fact"].join(t["order_dim"], "OrderID").join(t["review_dim"], "ReviewID")
              .where(F.col("TotalAmount").isNotNull()).groupBy("Sentiment")
              .agg(F.sort_array(F.collect_list("TotalAmount")).alias("v")).collect())
    exact = {r.Sentiment: [float(x) for x in r.v] for r in values}
    for row in warehouse_jobs.approx_order_amount_quantiles_by_sentiment(spark, folder).collect():
        v = exact[row.Sentiment]
        assert row.n == len(v)
        for q, got in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            target = max(1, math.ceil(q * len(v)))
            slack = max(1, int(0.01 * len(v)))
            ranks = [i + 1 for i, x in enumerate(v) if x == float(got)]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_classifier_held_out_accuracy_and_report(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    predictions = text_jobs.sentiment_classifier(spark, folder)
    test = predictions.where(F.pmod("ReviewID", F.lit(5)) == 0)
    accuracy = test.agg(F.avg((F.col("Sentiment") == F.col("Predicted_Sentiment")).cast("double"))).first()[0]
    assert accuracy >= 0.80
    numeric = predictions.where(
        ~F.col("Predicted_Sentiment_Numeric").eqNullSafe(
            F.when(F.col("Predicted_Sentiment") == "positive", 1)
            .when(F.col("Predicted_Sentiment") == "neutral", 0)
            .when(F.col("Predicted_Sentiment") == "negative", -1)))
    assert numeric.count() == 0
    assert predictions.count() == read_table(spark, folder, "review_dim").count()
    report = {r.label: r for r in text_jobs.sentiment_test_report(spark, folder).collect()}
    matrix = text_jobs.sentiment_confusion_matrix(spark, folder).collect()
    diagonal = sum(r.n for r in matrix if r.truth == r.predicted)
    total = sum(r.n for r in matrix)
    assert report["accuracy"].support == total
    assert math.isclose(report["accuracy"].f1, diagonal / total)
    assert report["accuracy"].f1 >= 0.80
