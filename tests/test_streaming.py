"""Streaming jobs: micro-batches in file order, a stop and restart, late rows, exact results."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from userpulse import jobs
from userpulse.plans import sql
from userpulse.sources import schemas
from userpulse.streaming import activity_stream as S


def _split(src_file: str, folder: str, parts: int) -> list[str]:
    table = pq.read_table(src_file)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"submits-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def test_daily_activity_survives_restart(spark, sf001):
    incoming = tempfile.mkdtemp(prefix="stream-in-")
    staged = tempfile.mkdtemp(prefix="stream-staged-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    paths = _split(os.path.join(sf001, "submits.parquet"), staged, 6)
    for p in paths[:3]:
        os.link(p, os.path.join(incoming, os.path.basename(p)))
    S.run_daily_activity(spark, incoming, out, "submits-*.parquet", files_per_batch=1)
    for p in paths[3:]:
        os.link(p, os.path.join(incoming, os.path.basename(p)))
    got = S.run_daily_activity(spark, incoming, out, "submits-*.parquet", files_per_batch=1)
    want = jobs.daily_activity(spark, sf001)
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0
    batches = spark.read.parquet(os.path.join(out, S.CHANGES)).select("batch").distinct().count()
    assert batches >= 6


def test_user_recency_matches_batch(spark, sf001):
    got = jobs.streaming_user_recency(spark, sf001)
    s = jobs.load_submits(spark, sf001)
    want = s.groupBy("user_id").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if("is_solved").alias("solved"),
        F.count_distinct(F.to_date("timestamp")).alias("active_days"),
    )
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


def test_table_stored_as_a_folder_and_second_call(spark, sf0001, tmp_path):
    folder = tmp_path / "data" / "submits.parquet"
    folder.mkdir(parents=True)
    parts = _split(os.path.join(sf0001, "submits.parquet"), str(tmp_path), 3)
    for path in parts[:2]:
        os.link(path, folder / os.path.basename(path))
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    jobs.streaming_daily_activity(spark, data, out)
    os.link(parts[2], folder / os.path.basename(parts[2]))
    got, want = jobs.streaming_daily_activity(spark, data, out), jobs.daily_activity(spark, sf0001)
    assert got.exceptAll(want).isEmpty()
    assert want.exceptAll(got).isEmpty()


def test_rows_that_come_months_late_count(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    for i, day in enumerate([dt.datetime(2024, 3, 1, 9), dt.datetime(2024, 3, 2, 9), dt.datetime(2024, 1, 1, 9)]):
        spark.createDataFrame([(i, day, 1, 7, 1, 1.0, True)], schemas.SUBMITS).write.mode("append").parquet(source)
        found = S.run_daily_activity(spark, source, out)
    assert sorted(tuple(r) for r in found.collect()) == [(1, dt.date(2024, m, d), 1, 1, 1) for m, d in ((1, 1), (3, 1), (3, 2))]


def _split_log(data_dir, folder, parts):
    """The attempt log and payments in several files each, the log's in reverse order of time."""
    for name, key in (("submits", "timestamp"), ("payments", "paid_at")):
        table = pq.read_table(os.path.join(data_dir, f"{name}.parquet")).sort_by([(key, "descending" if name == "submits" else "ascending")])
        os.makedirs(folder / f"{name}.parquet", exist_ok=True)
        for i in parts:
            size = -(-table.num_rows // 4)
            pq.write_table(table.slice(i * size, size), folder / f"{name}.parquet" / f"{i}.parquet")


@pytest.mark.parametrize("name", ["student_silence_alerts", "unused_payments"])
def test_alerts_equal_sql_in_any_order_and_across_restarts(spark, sf0001, data_root, oracle, same, tmp_path, name):
    want = oracle(sf0001, sql.load(name))
    assert len(want) > 5
    job, out = getattr(jobs, name), tmp_path / "out"
    same(job(spark, sf0001).toPandas(), want)
    for parts in ([0, 2], [1], [3]):
        _split_log(sf0001, tmp_path / "data", parts)
        got = job(spark, str(tmp_path / "data"), str(out))
    same(got.toPandas(), want)
    # What was raised and not withdrawn is what stands.
    changes = spark.read.parquet(str(out / "changes"))
    standing = changes.groupBy(*got.columns).agg(F.sum(F.when(F.col("withdrawn"), -1).otherwise(1)).alias("n"))
    assert standing.where("n not in (0, 1)").isEmpty()
    same(standing.where("n = 1").drop("n").toPandas(), want)
    assert changes.where("withdrawn").count() > 0
    # Without new rows, nothing changes.
    same(job(spark, str(tmp_path / "data"), str(out)).toPandas(), want)
