import datetime as dt
from types import SimpleNamespace

from pyspark.sql import functions as F

from giftscope.functions.codes import code_field
from giftscope.plans import models
from giftscope.plans.common import submissions_once


def test_churn_model_beats_chance_on_held_out_quarter(spark, sf_dir):
    assert models.holdout_auc(spark, sf_dir, "churn") > 0.6


def test_gift_model_beats_chance_on_held_out_quarter(spark, sf_dir):
    assert models.holdout_auc(spark, sf_dir, "gift") > 0.6


def test_scores_are_probabilities_one_row_per_contact(spark, sf_dir):
    for fn, col in ((models.churn_propensity, "churn_probability"), (models.gift_propensity, "gift_probability")):
        df = fn(spark, sf_dir)
        stats = df.agg(F.count("*").alias("n"), F.count_distinct("contact_id").alias("c"), F.min(col).alias("lo"), F.max(col).alias("hi")).first()
        assert stats.n == stats.c > 0
        assert 0.0 <= stats.lo <= stats.hi <= 1.0


def test_histories_are_aggregated_once_for_all_quarters(spark, sf_dir, monkeypatch):
    asked, features = [], models.contact_features
    monkeypatch.setattr(models, "contact_features", lambda spark, data_dir, cutoffs: asked.append(cutoffs.count()) or features(spark, data_dir, cutoffs))
    assert models.churn_propensity(spark, sf_dir, training_quarters=2).count() > 0
    assert asked == [3]


def test_training_rows_are_dealt_to_tasks_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(models, "TRAINING_ROWS_PER_TASK", 10)
    monkeypatch.setattr(models, "_pipeline", lambda: SimpleNamespace(fit=lambda rows: rows))
    rows = spark.range(0, 400, numPartitions=1).select(F.lit(dt.date(2020, 1, 1)).alias("cutoff"), F.col("id").alias("contact_id"), *[F.lit(0.0).alias(x) for x in ["label", *models.FEATURES]])
    sizes = [r["count"] for r in models._fitted(rows).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 400 and max(sizes) < 40


def test_forecast_beats_flat_level_on_held_out_year_end(spark, sf_dir):
    as_of = dt.date(2019, 10, 1)
    fc = models.submission_volume_forecast(spark, sf_dir, as_of=as_of)
    subs = submissions_once(spark, sf_dir, "created_at", "source_code", valid_only=True)
    actual = (
        subs.where((F.col("created_at") >= F.lit("2019-10-01").cast("timestamp_ntz")) & (F.col("created_at") < F.lit("2020-01-01").cast("timestamp_ntz")))
        .groupBy(code_field("source_code", "program").alias("program_code"), F.to_date("created_at").alias("day"))
        .agg(F.count("*").cast("double").alias("actual"))
    )
    history = subs.where((F.col("created_at") < F.lit("2019-10-01").cast("timestamp_ntz")) & (F.col("created_at") >= F.lit("2018-10-02").cast("timestamp_ntz")))
    flat = history.groupBy(code_field("source_code", "program").alias("program_code")).agg((F.count("*") / 364.0).alias("flat"))
    cmp = fc.join(flat, "program_code", "left").join(actual, ["program_code", "day"], "left").fillna(0.0, ["actual", "flat"])
    err = cmp.agg(F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("model"), F.sum(F.abs(F.col("flat") - F.col("actual"))).alias("flat")).first()
    assert err.model < err.flat
    assert fc.where(F.col("forecast") < 0).count() == 0
    assert fc.select("day").distinct().count() == 92
