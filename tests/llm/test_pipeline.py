import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline


def _short_lines(seed):
    """A long text made up of lines too short to count as shared."""
    draw = random.Random(seed)
    return [" ".join(f"w{draw.randrange(10**6)}" for _ in range(4)) for _ in range(600)]


def test_shared_lines_outlive_near_copies(spark):
    shared = "This made-up line is long enough to be taken out of all copies but one"
    copies = [(i, "\n".join([*_short_lines(1), shared])) for i in range(6)]
    docs = spark.createDataFrame([*copies, (9, "\n".join(_short_lines(2)))], "doc_id long, text string")
    cleaned = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    kept = {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_near_copies(spark, cleaned, "").collect()}
    assert kept == dict([copies[-1], (9, "\n".join(_short_lines(2)))])


def test_documents_without_an_id(spark):
    texts = ["\n".join(_short_lines(seed)) for seed in range(4)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1] + " more"), (None, texts[2]), (-5, texts[2]), (3, texts[2] + " more"), (4, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [(r["doc_id"], r["text"].removesuffix(" more")) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(None, texts[0]), (None, texts[1]), (3, texts[2]), (4, texts[3])], key=str)


def test_a_longer_near_copy_that_holds_a_shared_line_stays(spark):
    shared = "This made-up line is long enough to be taken out of all copies but one"
    texts = [(i, f"{shared}\n{i}") for i in range(5)] + [(5, "\n".join([*_short_lines(1), shared])), (6, "\n".join(_short_lines(1)))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, corpus_pipeline.drop_repeated_lines(spark, docs, ""), "")
    assert sum(shared in r["text"] for r in kept.collect()) == 1


def test_repeated_ids_leave_one_row_and_columns_survive(spark):
    texts = ["\n".join(_short_lines(seed)) for seed in range(3)]
    docs = spark.createDataFrame([(1, texts[0], "a", 8), (1, texts[0], "a", 8), (2, texts[1], None, 9), (3, None, "a", 7)], "doc_id long, text string, source string, size int")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3]
    mixed = corpus_pipeline.mix_by_weight(spark, kept, "")
    assert mixed.schema == docs.schema
    assert {(r["doc_id"], r["size"]) for r in mixed.collect()} <= {(1, 8), (2, 9), (3, 7)}


def test_all_stages(spark, data_root, tmp_path):
    data = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{data}/documents.parquet")
    odd = docs.limit(3).withColumn("text", F.lit(None).cast("string")).unionByName(docs.limit(2))
    docs.unionByName(odd).withColumn("size", F.lit(1)).write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{data}/labels.parquet").write.parquet(str(tmp_path / "labels.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert 0 < len({r["doc_id"] for r in rows}) < docs.count()
    assert all(r["n_tokens"] == len(r["ids"]) > 0 for r in rows)
    assert max(Counter(r["doc_id"] for r in rows).values()) <= 2
