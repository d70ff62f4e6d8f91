"""Propensity scores and a seasonal volume forecast.

Features are aggregations over the warehouse tables as of a cutoff date,
using only events before the cutoff.  Models are trained on several past
cutoffs, whose outcomes are already known, and score the contacts as of
``as_of``.  Feature building and model fitting run on Spark (``pyspark.ml``);
only the cutoff dates are collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftscope.functions.calendar import as_date
from giftscope.functions.codes import code_field, is_valid_code
from giftscope.plans.churn import NEUTRAL, SUBSCRIBED, UNSUBSCRIBED, churn_time
from giftscope.plans.common import submissions_once
from giftscope.session import written
from giftscope.sources.warehouse import read_table

DEFAULT_AS_OF = dt.date(2020, 10, 1)
TRAINING_QUARTERS = 4
NO_EVENT_DAYS = 3650.0


def _cutoffs(spark: SparkSession, as_of, count: int, current: bool = False) -> DataFrame:
    """(cutoff) rows: the ``count`` quarter starts before ``as_of``'s quarter, most recent first; with ``current`` also its own."""
    start = F.trunc(as_date(as_of), "quarter")
    return spark.range(0 if current else 1, count + 1).select(F.add_months(start, -3 * F.col("id").cast("int")).alias("cutoff"))


def _days_since(ts: Column, cutoff: Column) -> Column:
    return F.coalesce(F.datediff(cutoff, F.to_date(ts)).cast("double"), F.lit(NO_EVENT_DAYS))


def _contact_history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(submissions, gifts, subscription rows) per contact with their times."""
    subs = submissions_once(spark, data_dir, "contact_id", "created_at", "source_code", "is_new_contact")
    gifts = (
        read_table(spark, data_dir, "contributions")
        .where(F.col("amount") > 0)
        .join(subs.select("submission_id", "contact_id", "created_at"), "submission_id")
        .select("contact_id", F.col("created_at").alias("gift_at"), F.col("amount").cast("double").alias("amount"))
    )
    lists = read_table(spark, data_dir, "subscriptions").select(
        "contact_id", "status", "created_at", churn_time().alias("churned_at")
    ).where(F.col("status").isin(UNSUBSCRIBED, NEUTRAL, SUBSCRIBED))
    return subs, gifts, lists


def contact_features(spark: SparkSession, data_dir: str, cutoffs: DataFrame) -> DataFrame:
    """(cutoff, contact_id, features...) from events strictly before each cutoff.

    The handful of cutoffs become columns: each history table is aggregated
    once, to one row per contact, and only these rows are repeated for every
    cutoff.
    """
    subs, gifts, lists = _contact_history(spark, data_dir)
    dates = [row.cutoff for row in cutoffs.collect()]

    def at_each(**columns) -> list[Column]:
        """The columns, which are functions of a cutoff and of its number, for every cutoff."""
        return [make(F.lit(date), i).alias(f"{name}_{i}") for name, make in columns.items() for i, date in enumerate(dates)]

    def before(ts: str, c: Column, days: int | None = None) -> Column:
        """Whether ``ts`` is before the cutoff, by ``days`` at most."""
        past = F.col(ts) < c.cast("timestamp_ntz")
        return past & (F.col(ts) >= F.date_sub(c, days).cast("timestamp_ntz")) if days else past

    platform = F.when(is_valid_code("source_code"), code_field("source_code", "platform"))
    by_platform = subs.groupBy("contact_id", platform.alias("platform")).agg(
        F.min("created_at").alias("first_at"),
        *at_each(
            n=lambda c, i: F.count_if(before("created_at", c)),
            recent=lambda c, i: F.count_if(before("created_at", c, 90)),
            last=lambda c, i: F.max(F.when(before("created_at", c), F.col("created_at"))),
        ),
    )
    coded = F.col("platform").isNotNull()
    s = by_platform.groupBy("contact_id").agg(*at_each(
        submissions=lambda c, i: F.sum(f"n_{i}"),
        submissions_90d=lambda c, i: F.sum(f"recent_{i}"),
        coded=lambda c, i: F.sum(F.when(coded, F.col(f"n_{i}"))),
        platforms=lambda c, i: F.count_if(coded & before("first_at", c)),
        last_submission_at=lambda c, i: F.max(f"last_{i}"),
    ))
    g = gifts.groupBy("contact_id").agg(*at_each(
        gifts=lambda c, i: F.count_if(before("gift_at", c)),
        given=lambda c, i: F.sum(F.when(before("gift_at", c), F.col("amount"))),
        gifts_365d=lambda c, i: F.count_if(before("gift_at", c, 365)),
        last_gift_at=lambda c, i: F.max(F.when(before("gift_at", c), F.col("gift_at"))),
    ))

    def on_list(c: Column) -> Column:
        return (F.col("status") == SUBSCRIBED) | (F.col("churned_at") >= c.cast("timestamp_ntz"))

    l = lists.groupBy("contact_id").agg(*at_each(
        list_rows=lambda c, i: F.count_if(before("created_at", c)),
        on_list=lambda c, i: F.count_if(before("created_at", c) & on_list(c)),
        past_churns=lambda c, i: F.count_if(before("created_at", c) & ~on_list(c)),
        first_listed_at=lambda c, i: F.min(F.when(before("created_at", c), F.col("created_at"))),
    ))
    joined = s.join(g, "contact_id", "full").join(l, "contact_id", "full")
    names = [x.removesuffix("_0") for x in joined.columns if x.endswith("_0")]
    at_cutoffs = [F.struct(F.lit(date).alias("cutoff"), *[F.col(f"{x}_{i}").alias(x) for x in names]) for i, date in enumerate(dates)]
    c = F.col("cutoff")
    # A contact is known at a cutoff from its first event on.
    return joined.select("contact_id", F.inline(F.array(*at_cutoffs))).where("submissions > 0 or gifts > 0 or list_rows > 0").select(
        "cutoff",
        "contact_id",
        # Counts and amounts are heavy-tailed (a few contacts submit hundreds of times): log1p tames them.
        *[F.log1p(F.greatest(F.coalesce(F.col(x), F.lit(0)).cast("double"), F.lit(0.0))).alias(x) for x in
          ["submissions", "submissions_90d", "coded", "platforms", "gifts", "given", "gifts_365d", "list_rows", "on_list", "past_churns"]],
        _days_since(F.col("last_submission_at"), c).alias("days_since_submission"),
        _days_since(F.col("last_gift_at"), c).alias("days_since_gift"),
        F.coalesce(F.datediff(c, F.to_date("first_listed_at")).cast("double"), F.lit(0.0)).alias("tenure_days"),
    )


FEATURES = [
    "submissions", "submissions_90d", "coded", "platforms", "gifts", "given", "gifts_365d", "list_rows", "on_list",
    "past_churns", "days_since_submission", "days_since_gift", "tenure_days",
]


# Spark keeps the training rows in memory, where they take many times their size on disk.
TRAINING_ROWS_PER_TASK = 500_000


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def _fitted(rows: DataFrame) -> PipelineModel:
    """The model fitted on ``rows``, dealt to tasks by their number instead of by the size of their files."""
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // TRAINING_ROWS_PER_TASK))
    return _pipeline().fit(rows.select("cutoff", "contact_id", "label", *FEATURES).repartition(tasks, "cutoff", "contact_id"))


def _churn_labels(spark: SparkSession, data_dir: str, cutoffs: DataFrame) -> DataFrame:
    """(cutoff, contact_id, label): 1 when a subscription of the contact churned in the quarter from the cutoff."""
    _, _, lists = _contact_history(spark, data_dir)
    c = F.col("cutoff")
    churned = lists.join(
        F.broadcast(cutoffs),
        (F.col("churned_at") >= c.cast("timestamp_ntz")) & (F.col("churned_at") < F.add_months(c, 3).cast("timestamp_ntz")),
    )
    return churned.select("cutoff", "contact_id").distinct().withColumn("label", F.lit(1.0))


def _churn_training(spark: SparkSession, data_dir: str, cutoffs: DataFrame) -> DataFrame:
    feats = contact_features(spark, data_dir, cutoffs).where(F.col("on_list") > 0)
    return feats.join(_churn_labels(spark, data_dir, cutoffs), ["cutoff", "contact_id"], "left").withColumn(
        "label", F.coalesce("label", F.lit(0.0))
    )


def _score(build, spark: SparkSession, data_dir: str, as_of, training_quarters: int, name: str) -> DataFrame:
    """(as_of, contact_id, ``name``) for ``as_of``'s quarter, learnt from the quarters before.

    The histories are read and aggregated once for all quarters.
    """
    rows = written(build(spark, data_dir, _cutoffs(spark, as_of, training_quarters, current=True)))
    now = F.trunc(as_date(as_of), "quarter")
    model = _fitted(rows.where(F.col("cutoff") < now))
    scored = model.transform(rows.where(F.col("cutoff") == now))
    return scored.select(
        F.col("cutoff").alias("as_of"), "contact_id", vector_to_array("probability")[1].alias(name)
    )


def churn_propensity(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, training_quarters: int = TRAINING_QUARTERS) -> DataFrame:
    """Probability that each contact on the list at ``as_of`` churns in the following quarter.

    A logistic regression is fitted on contacts on the list at each of the
    previous ``training_quarters`` quarter starts, labelled by whether one
    of their subscriptions was unsubscribed or turned neutral in the next
    quarter.  Returns (as_of, contact_id, churn_probability).
    """
    return _score(_churn_training, spark, data_dir, as_of, training_quarters, "churn_probability")


def _gift_labels(spark: SparkSession, data_dir: str, cutoffs: DataFrame) -> DataFrame:
    _, gifts, _ = _contact_history(spark, data_dir)
    c = F.col("cutoff")
    gave = gifts.join(
        F.broadcast(cutoffs),
        (F.col("gift_at") >= c.cast("timestamp_ntz")) & (F.col("gift_at") < F.add_months(c, 3).cast("timestamp_ntz")),
    )
    return gave.select("cutoff", "contact_id").distinct().withColumn("label", F.lit(1.0))


def _gift_training(spark: SparkSession, data_dir: str, cutoffs: DataFrame) -> DataFrame:
    feats = contact_features(spark, data_dir, cutoffs).where((F.col("submissions") > 0) | (F.col("list_rows") > 0))
    return feats.join(_gift_labels(spark, data_dir, cutoffs), ["cutoff", "contact_id"], "left").withColumn(
        "label", F.coalesce("label", F.lit(0.0))
    )


def gift_propensity(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, training_quarters: int = TRAINING_QUARTERS) -> DataFrame:
    """Probability that each known contact gives in the fiscal quarter starting at ``as_of``'s quarter.

    Fiscal quarters coincide with calendar quarters (the fiscal year starts
    in October).  Trained on the previous ``training_quarters`` quarters,
    labelled by a gift of positive amount through a submission in the next
    quarter.  Returns (as_of, contact_id, gift_probability).
    """
    return _score(_gift_training, spark, data_dir, as_of, training_quarters, "gift_probability")


def holdout_auc(spark: SparkSession, data_dir: str, target: str, as_of=DEFAULT_AS_OF, training_quarters: int = TRAINING_QUARTERS) -> float:
    """Area under the ROC curve on the most recent fully observed quarter, trained on the ones before.

    ``target`` is 'churn' or 'gift'.
    """
    build = {"churn": _churn_training, "gift": _gift_training}[target]
    cutoffs = _cutoffs(spark, as_of, training_quarters + 1)
    rows = written(build(spark, data_dir, cutoffs))
    latest = F.add_months(F.trunc(as_date(as_of), "quarter"), -3)
    model = _fitted(rows.where(F.col("cutoff") < latest))
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC")
    return evaluator.evaluate(model.transform(rows.where(F.col("cutoff") == latest)))


def submission_volume_forecast(spark: SparkSession, data_dir: str, as_of=dt.date(2020, 10, 1), days: int = 92) -> DataFrame:
    """Forecast daily validly coded submissions per program code for ``days`` days from ``as_of``.

    Multiplicative model per program: the mean daily count of the 364 days
    before ``as_of`` (level), times the growth of that year over the one
    before (trend), times a week-of-year index (how busy
    that week is relative to its year, averaged over past years, which
    carries the year-end peak) and a day-of-week index.  All inputs are
    daily counts, so every step is a small aggregation.
    """
    start = as_date(as_of)
    subs = submissions_once(spark, data_dir, "created_at", "source_code", valid_only=True).where(
        F.col("created_at") < start.cast("timestamp_ntz")
    )
    daily = subs.groupBy(code_field("source_code", "program").alias("program_code"), F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).cast("double").alias("n")
    )
    days_before = F.datediff(start, F.col("day"))
    level = daily.groupBy("program_code").agg(
        (F.sum(F.when(days_before <= 364, F.col("n")).otherwise(0.0)) / 364.0).alias("level"),
        F.sum(F.when(days_before <= 364, F.col("n")).otherwise(0.0)).alias("last_year"),
        F.sum(F.when((days_before > 364) & (days_before <= 728), F.col("n")).otherwise(0.0)).alias("year_before"),
    ).select(
        "program_code",
        "level",
        F.when(F.col("year_before") > 0, F.col("last_year") / F.col("year_before"))
        .otherwise(F.lit(1.0))
        .alias("trend"),
    )
    # Years are runs of 364 days that end with the day before ``as_of``.  In a part of one the busy season would
    # look ordinary, so the oldest days count only where a program has no whole year.
    whole = F.floor(F.max(days_before).over(Window.partitionBy("program_code")) / 364)
    in_years = daily.withColumn("y", F.floor((days_before - 1) / 364)).withColumn("whole", whole).where(F.col("y") < F.greatest("whole", F.lit(1)))
    yearly = in_years.groupBy("program_code", "y").agg((F.sum("n") / F.count_distinct("day")).alias("year_mean"))
    rel = in_years.join(yearly, ["program_code", "y"]).select(
        "program_code", "day", (F.col("n") / F.col("year_mean")).alias("rel")
    )
    week_index = rel.groupBy("program_code", F.weekofyear("day").alias("week")).agg(F.avg("rel").alias("week_factor"))
    dow_index = rel.groupBy("program_code", F.dayofweek("day").alias("dow")).agg(F.avg("rel").alias("dow_factor"))
    grid = level.select("*", F.explode(F.sequence(start, F.date_add(start, days - 1))).alias("day"))
    out = (
        grid.withColumn("week", F.weekofyear("day"))
        .withColumn("dow", F.dayofweek("day"))
        .join(week_index, ["program_code", "week"], "left")
        .join(dow_index, ["program_code", "dow"], "left")
        .select(
            "program_code",
            "day",
            (F.col("level") * F.col("trend") * F.coalesce("week_factor", F.lit(1.0)) * F.coalesce("dow_factor", F.lit(1.0))).alias("forecast"),
        )
    )
    return out
