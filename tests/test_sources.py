"""Typed reads: declared schema, safe widening, loud failures, and nothing dropped."""

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from userpulse import jobs
from userpulse.sources import readers, schemas


def test_load_submits_keeps_every_row(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    loaded = jobs.load_submits(spark, data_dir)
    raw = spark.read.parquet(os.path.join(data_dir, "submits.parquet"))
    assert loaded.schema == schemas.SUBMITS
    assert loaded.exceptAll(raw.select(loaded.columns)).count() == 0
    assert raw.select(loaded.columns).exceptAll(loaded).count() == 0


def test_load_tasks_keeps_every_row(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    loaded = jobs.load_tasks(spark, data_dir)
    assert loaded.schema == schemas.TASKS
    assert loaded.count() == spark.read.parquet(os.path.join(data_dir, "tasks.parquet")).count()


def test_missing_column_fails(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="bad-submits-")
    spark.read.parquet(os.path.join(sf0001, "submits.parquet")).drop("is_solved").write.parquet(
        os.path.join(folder, "submits.parquet")
    )
    with pytest.raises(readers.SchemaMismatch, match="missing column is_solved"):
        readers.read_submits(spark, folder)


def test_incompatible_type_fails(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="bad-submits-")
    df = spark.read.parquet(os.path.join(sf0001, "submits.parquet"))
    df.withColumn("score", F.col("score").cast("string")).write.parquet(os.path.join(folder, "submits.parquet"))
    with pytest.raises(readers.SchemaMismatch, match="column score is string"):
        readers.read_submits(spark, folder)


def test_narrower_integer_types_widen(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="narrow-submits-")
    df = spark.read.parquet(os.path.join(sf0001, "submits.parquet"))
    df.withColumn("user_id", F.col("user_id").cast("int")).write.parquet(os.path.join(folder, "submits.parquet"))
    loaded = readers.read_submits(spark, folder)
    assert loaded.schema == schemas.SUBMITS
    assert loaded.count() == df.count()


@pytest.mark.parametrize(
    ("change", "problem"),
    [(lambda df: df.drop("score"), "missing column score"), (lambda df: df.withColumn("submit", F.col("submit").cast("string")), "column submit is string")],
)
def test_one_part_that_does_not_fit_fails(spark, sf0001, tmp_path, change, problem):
    df = spark.read.parquet(os.path.join(sf0001, "submits.parquet"))
    path = str(tmp_path / "submits.parquet")
    df.repartition(3).write.parquet(path)
    change(df.limit(5)).coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(readers.SchemaMismatch, match=problem):
        readers.read_submits(spark, str(tmp_path))


def test_parts_of_other_widths_and_folders_by_date(spark, sf0001, tmp_path):
    df = spark.read.parquet(os.path.join(sf0001, "submits.parquet"))
    narrow = df.withColumns({"user_id": F.col("user_id").cast("int"), "score": F.col("score").cast("float")})
    path = str(tmp_path / "submits.parquet")
    for part in (df, narrow):
        part.withColumn("day of log", F.to_date("timestamp")).where("`day of log` < '2024-09-20'").write.mode("append").partitionBy("day of log").parquet(path)
    loaded = readers.read_submits(spark, str(tmp_path))
    want = df.where("timestamp < '2024-09-20'")
    assert loaded.schema == schemas.SUBMITS
    assert loaded.count() == 2 * want.count()
    assert loaded.select("user_id").exceptAll(want.union(want).select("user_id")).isEmpty()


def test_training_csv_round_trip(spark, sf0001):
    from userpulse.plans import training

    table = training.training_set(jobs.load_submits(spark, sf0001), jobs.load_tasks(spark, sf0001))
    path = os.path.join(tempfile.mkdtemp(prefix="training-csv-"), "training")
    training.export_training_file(table, path)
    back = readers.read_training_csv(spark, path)
    assert back.schema == schemas.TRAINING
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0


def test_training_file_is_sorted_across_its_parts(spark, sf0001, tmp_path):
    path = tmp_path / "training"
    table = jobs.training_set(spark, sf0001, str(path))
    lines = [line.split(",")[:2] for part in sorted(path.glob("part-*")) for line in part.read_text().splitlines() if not line.startswith("day,")]
    keys = [(int(user), day) for day, user in lines]
    assert len(keys) == table.count() > 1000 and len(list(path.glob("part-*"))) > 1
    assert keys == sorted(keys)


def test_training_file_shape_deals_out_no_finished_rows(spark, sf0001, monkeypatch):
    written = []
    write = readers.write_training_csv
    monkeypatch.setattr(readers, "write_training_csv", lambda df, *args: (written.append(df), write(df, *args)))
    assert jobs.training_file_shape(spark, sf0001).first()["n_rows"] == jobs.training_set_mature(spark, sf0001).dropna().count()
    # Only the students are dealt out, before their rows are built.
    assert "day" not in "".join(re.findall(r"rangepartitioning\((.*)\)", written[0]._jdf.queryExecution().executedPlan().toString()))
