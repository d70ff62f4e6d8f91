import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from giftscope.plans import intake
from giftscope.schemas import CONTRIBUTIONS, FORM_SUBMISSIONS
from giftscope.streaming import jobs, sql
from tests.compare import assert_matches_sql

CASES = [
    (jobs.streaming_submission_dedup, sql.STREAMING_SUBMISSION_DEDUP_SQL),
    (jobs.streaming_daily_submissions, sql.STREAMING_DAILY_SUBMISSIONS_SQL),
    (jobs.streaming_churn_daily, sql.STREAMING_CHURN_DAILY_SQL),
    (jobs.streaming_code_quarantine, sql.STREAMING_CODE_QUARANTINE_SQL),
    (jobs.streaming_campaign_revenue, sql.STREAMING_CAMPAIGN_REVENUE_SQL),
    (intake.submission_upsert, intake.SUBMISSION_UPSERT_SQL),
    (intake.submission_intake, intake.SUBMISSION_INTAKE_SQL),
]


@pytest.mark.parametrize("query, sql_text", CASES, ids=[c[0].__name__ for c in CASES])
def test_whole_stream_matches_sql(spark, sf_dir, duck, query, sql_text):
    assert_matches_sql(query(spark, sf_dir), duck, sql_text)


def _split_by_synced_at(src_dir, dst_dir, names, parts):
    """Copy tables into folder tables of ``parts`` files each, in synced_at (or row) order."""
    tables = {}
    for name in names:
        t = pq.read_table(f"{src_dir}/{name}.parquet")
        if "synced_at" in t.column_names:
            t = t.sort_by("synced_at")
        step = -(-t.num_rows // parts)
        tables[name] = [t.slice(i * step, step) for i in range(parts)]
    return tables


def _write_part(dst_dir, name, i, table):
    import os

    os.makedirs(f"{dst_dir}/{name}.parquet", exist_ok=True)
    pq.write_table(table, f"{dst_dir}/{name}.parquet/part-{i:03d}.parquet")


STREAM_JOBS = [
    (jobs.streaming_submission_dedup, sql.STREAMING_SUBMISSION_DEDUP_SQL, ["form_submissions"]),
    (jobs.streaming_daily_submissions, sql.STREAMING_DAILY_SUBMISSIONS_SQL, ["form_submissions"]),
    (jobs.streaming_churn_daily, sql.STREAMING_CHURN_DAILY_SQL, ["subscriptions"]),
    (jobs.streaming_code_quarantine, sql.STREAMING_CODE_QUARANTINE_SQL, ["form_submissions"]),
    (jobs.streaming_campaign_revenue, sql.STREAMING_CAMPAIGN_REVENUE_SQL, ["form_submissions", "contributions"]),
    (intake.submission_upsert, intake.SUBMISSION_UPSERT_SQL, ["form_submissions"]),
]


@pytest.mark.parametrize("job, sql_text, names", STREAM_JOBS, ids=[j[0].__name__ for j in STREAM_JOBS])
def test_restart_resumes_without_loss_or_repeats(spark, odd_dir, duck_odd, tmp_path, job, sql_text, names):
    """Feed the odd tables in three arrivals, restarting the job from its checkpoint each time."""
    data = str(tmp_path / "data")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    parts = _split_by_synced_at(odd_dir, data, names, 3)
    # Gifts arrive in the reverse order of submissions, so matches wait in state on both sides.
    order = {name: (range(3) if name != "contributions" else reversed(range(3))) for name in names}
    arrivals = {name: list(order[name]) for name in names}
    for step in range(3):
        for name in names:
            i = arrivals[name][step]
            _write_part(data, name, i, parts[name][i])
        kwargs = {"target_dir": out} if job is intake.submission_upsert else {"output_dir": out}
        result = job(spark, data, checkpoint_dir=ckpt, max_files_per_trigger=1, **kwargs)
    assert_matches_sql(result, duck_odd, sql_text)


def test_upsert_replayed_batch_changes_nothing(spark, odd_dir, duck_odd, tmp_path):
    data, target = str(tmp_path / "data"), str(tmp_path / "target")
    parts = _split_by_synced_at(odd_dir, data, ["form_submissions"], 2)["form_submissions"]
    for i, t in enumerate(parts):
        _write_part(data, "form_submissions", i, t)
    batch = spark.read.parquet(f"{data}/form_submissions.parquet/part-001.parquet")
    intake.merge_batch(spark, spark.read.parquet(f"{data}/form_submissions.parquet/part-000.parquet"), target, 0)
    intake.merge_batch(spark, batch, target, 1)
    first = sorted(map(tuple, intake.read_target(spark, target).collect()))
    intake.merge_batch(spark, batch, target, 1)
    assert sorted(map(tuple, intake.read_target(spark, target).collect())) == first
    assert_matches_sql(intake.read_target(spark, target), duck_odd, intake.SUBMISSION_UPSERT_SQL)


def test_upsert_reads_only_the_ranges_that_a_batch_touches(spark, tmp_path):
    target, at = str(tmp_path / "target"), dt.datetime(2020, 1, 1)
    rows = lambda ids, hours: spark.createDataFrame([(i, 1, 1, at, True, None, None, at + dt.timedelta(hours=hours)) for i in ids], FORM_SUBMISSIONS)
    intake.merge_batch(spark, rows([1, 2, 25], 0), target, 0, ids_per_range=10)
    kept = {p: p.read_bytes() for p in (tmp_path / "target/batch=0/id_range=0").glob("part-*")}
    for path in kept:
        path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
        path.write_bytes(b"not a table")
    intake.merge_batch(spark, rows([25, 31], 1), target, 1, ids_per_range=10)
    intake.merge_batch(spark, rows([25, 31], 1), target, 2, ids_per_range=10)
    for path, content in kept.items():
        path.write_bytes(content)
    assert not list((tmp_path / "target/batch=2").glob("id_range=*"))
    got = {r.submission_id: r.synced_at.hour for r in intake.read_target(spark, target).collect()}
    assert got == {1: 0, 2: 0, 25: 1, 31: 1}


def test_gifts_and_repeated_submissions_in_any_order(spark, tmp_path):
    data, at = tmp_path / "data", dt.datetime(2020, 1, 1)
    code = "0123456789ABC3456789"
    submission = lambda i, c=code: (i, 1, 1, at, True, None, c, at)
    gift = lambda i, s, amount: {"contribution_id": i, "submission_id": s, "amount": amount}
    steps = [
        ([submission(1)], [gift(1, 2, 5), gift(2, 1, 1)]),
        ([submission(2), submission(1), submission(3, "short")], [gift(3, 1, -1), gift(4, 3, 9)]),
        ([submission(4)], [gift(5, 2, 7), gift(6, None, 9), gift(7, 2, None)]),
    ]
    for i, (subs, gifts) in enumerate(steps):
        spark.createDataFrame(subs, FORM_SUBMISSIONS).write.mode("append").parquet(f"{data}/form_submissions.parquet")
        names = CONTRIBUTIONS.names
        rows = [tuple(Decimal(g["amount"]) if n == "amount" and g["amount"] is not None else g.get(n) for n in names) for g in gifts]
        spark.createDataFrame(rows, CONTRIBUTIONS).write.mode("append").parquet(f"{data}/contributions.parquet")
        got = jobs.streaming_campaign_revenue(spark, str(data), f"{tmp_path}/out", f"{tmp_path}/ckpt")
        assert [tuple(r) for r in got.collect()] == [("abc", *[(1, 1), (3, 5), (4, 12)][i])]
