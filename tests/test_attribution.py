import pytest
from pyspark.sql import functions as F

from giftscope.plans import attribution, rankings
from tests.compare import assert_matches_sql, assert_rows_equal

CASES = [
    (attribution.attribution_rows, attribution.ATTRIBUTION_TABLE_SQL),
    (attribution.form_revenue, attribution.FORM_REVENUE_SQL),
    (attribution.decode_source_code, attribution.DECODE_SOURCE_CODE_SQL),
    (attribution.merge_left, attribution.MERGE_LEFT_SQL),
    (attribution.normalized_dictionary, attribution.NORMALIZED_DICTIONARY_SQL),
    (attribution.dictionary_conflicts, attribution.DICTIONARY_CONFLICTS_SQL),
    (attribution.unknown_codes, attribution.UNKNOWN_CODES_SQL),
    (rankings.platform_value_counts, rankings.PLATFORM_VALUE_COUNTS_SQL),
    (rankings.top_k_breakdown, rankings.TOP_K_BREAKDOWN_SQL),
    (rankings.top_k_all_dimensions, rankings.TOP_K_ALL_DIMENSIONS_SQL),
    (rankings.top_k_drilldown, rankings.TOP_K_DRILLDOWN_SQL),
    (rankings.top_k_drilldown_pooled, rankings.TOP_K_DRILLDOWN_POOLED_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, query, sql):
    assert_matches_sql(query(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, query, sql):
    assert_matches_sql(query(spark, odd_dir), duck_odd, sql)


def test_attribution_table_is_written(spark, sf_dir, tmp_path):
    out = str(tmp_path / "attr")
    written = attribution.attribution_table(spark, sf_dir, output_dir=out)
    assert written.columns == attribution.ATTRIBUTION_COLUMNS
    assert written.count() == attribution.attribution_rows(spark, sf_dir).count()


def test_decoded_fields_rejoin_to_code(spark):
    from giftscope.functions.codes import decode_fields, is_valid_code

    rows = [("EDUWEBEM19SPRNWVID01",), ("eduwebem19sprnwvid01  ",), ("eduwebem19sprnwvid0 ",), (" eduwebem19sprnwvid01",), ("eduw",), (None,)]
    df = spark.createDataFrame(rows, "source_code string")
    fields = decode_fields("source_code")
    out = df.select("source_code", is_valid_code("source_code").alias("valid"), F.concat(*fields.values()).alias("joined"), *[c.alias(n) for n, c in fields.items()]).collect()
    assert [r.valid for r in out] == [True, True, False, False, False, False]
    assert out[0].joined == "eduwebem19sprnwvid01" and out[1].joined == "eduwebem19sprnwvid01"
    assert [out[4][f"{d}_code"] for d in ["program", "platform", "medium"]] == ["edu", "w", ""]
    assert all(out[5][n] is None for n in fields)


def test_enrichment_fans_out_on_colliding_keys(spark):
    from giftscope.operators.dictionary import enrich_dimensions

    decoded = spark.createDataFrame([("edu", "xyz")], "program_code string, campaign_code string")
    dictionary = spark.createDataFrame(
        [("program", "EDU", "Education"), ("program", "edu", "Education (old)"), ("campaign", "abc", "A")],
        "dimension string, short_code string, label string",
    )
    out = enrich_dimensions(decoded, dictionary, ["program", "campaign"]).collect()
    assert sorted(r.program_label for r in out) == ["Education", "Education (old)"]
    assert all(r.campaign_label is None for r in out)


def test_top_k_ties_and_nulls(spark):
    from giftscope.operators.topk import top_k_rows, top_k_values

    vals = ["a"] * 3 + ["b"] * 3 + ["c"] * 2 + ["d"] * 2 + ["e", "f"] + [None] * 9
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [(r.v, r.n, r.rank) for r in top_k_values(df, "v", 5).collect()]
    assert_rows_equal(got, [("a", 3, 1), ("b", 3, 2), ("c", 2, 3), ("d", 2, 4), ("e", 1, 5)])
    assert top_k_rows(df, "v", 5).count() == 11


def test_merge_left_matches_null_keys(spark):
    from giftscope.operators.joins import append_by_name, merge_left

    left = spark.createDataFrame([(None, 1), (2, 2)], "k long, a long")
    right = spark.createDataFrame([(None, 10), (3, 30)], "k long, b long")
    got = [(r.k, r.a, r.b) for r in merge_left(left, right, "k").collect()]
    assert_rows_equal(got, [(None, 1, 10), (2, 2, None)])
    ab = spark.createDataFrame([(1, 2)], "a long, b long")
    bc = spark.createDataFrame([(3, 4)], "b long, c long")
    out = append_by_name(ab, bc)
    assert out.columns == ["a", "b", "c"]
    assert_rows_equal([tuple(r) for r in out.collect()], [(1, 2, None), (None, 3, 4)])
