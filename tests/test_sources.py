import datetime as dt

from pyspark.sql import functions as F

from giftscope.sources import jdbc
from giftscope.sources.warehouse import read_table
from tests.compare import assert_rows_equal

# Embedded Derby runs inside the test's own JVM: an in-memory database, no server.
URL = "jdbc:derby:memory:giftscope_test;create=true"
DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_jdbc_query_and_partitioned_reads_round_trip(spark, sf_dir):
    subs = read_table(spark, sf_dir, "subscriptions").select("subscription_id", "contact_id", "status").where(F.col("status").isNotNull())
    subs.write.format("jdbc").option("url", URL).option("dbtable", "SUBS").options(**DRIVER).mode("overwrite").save()
    expected = [tuple(r) for r in subs.collect()]

    by_query = jdbc.read_sql_query(spark, URL, 'SELECT "subscription_id", "contact_id", "status" FROM SUBS WHERE "status" = 2', DRIVER)
    assert_rows_equal([tuple(r) for r in by_query.collect()], [r for r in expected if r[2] == 2])

    lo, hi = subs.agg(F.min("subscription_id"), F.max("subscription_id")).first()
    parted = jdbc.read_partitioned_table(spark, URL, "SUBS", '"subscription_id"', lo, hi, 4, DRIVER)
    assert parted.rdd.getNumPartitions() == 4
    assert_rows_equal([tuple(r) for r in parted.collect()], expected)
    plan = parted.where(F.col("status") == 0)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(status,0)" in plan


def test_dictionary_from_a_separate_folder(spark, sf_dir, tmp_path):
    from giftscope.plans.attribution import attribution_rows

    other = str(tmp_path / "lookups")
    read_table(spark, sf_dir, "code_dictionary").write.parquet(f"{other}/code_dictionary.parquet")
    same = [tuple(r) for r in attribution_rows(spark, sf_dir).collect()]
    apart = [tuple(r) for r in attribution_rows(spark, sf_dir, dictionary_dir=other).collect()]
    assert_rows_equal(apart, same)


def test_group_aggregate_methods(spark):
    from giftscope.operators.topk import group_aggregate

    df = spark.createDataFrame([("a", 1), ("a", 3), ("b", 5), (None, 7)], "k string, v long")
    assert [tuple(r) for r in group_aggregate(df, "k").collect()] == [("a", 2), ("b", 1)]
    assert [tuple(r) for r in group_aggregate(df, "k", "sum", value_col="v").collect()] == [("b", 5), ("a", 4)]
    assert [tuple(r) for r in group_aggregate(df, "k", lambda c: F.max(c), value_col="v", name="top").collect()] == [("b", 5), ("a", 3)]


def test_declared_schema_is_applied(spark, sf_dir):
    df = read_table(spark, sf_dir, "form_submissions")
    assert dict(df.dtypes)["created_at"] == "timestamp_ntz"
    assert df.where(F.col("created_at") < F.lit(dt.datetime(2016, 7, 1))).count() == 0
