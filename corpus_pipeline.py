"""The corpus pipeline: from raw documents to encoded, deduplicated and mixed training text.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, with their
columns; the last one returns them encoded. ``run`` writes the result of each stage to the
shared work folder before the next one starts, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userpulse.llm import byte_bpe, line_dedup, quality_classifier, simhash_dedup, source_mix
from userpulse.llm.jobs import KEEP_SCORE, source_targets, vocabulary
from userpulse.llm.tables import stored, words


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality_classifier.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(quality_classifier.score("text", model) >= KEEP_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines that many documents share out of all but one of them."""
    cleaned = line_dedup.drop_shared_lines(docs)
    whole = cleaned.select(*docs.columns)
    return whole.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else whole


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the longest text.

    Lines that many documents share were left in one of them only. The longest text is the
    one that still has such lines; of equally long ones the largest id stays. Rows without an
    id and rows that repeat one are told apart, and treated like all others.
    """
    key, columns = "doc_id", docs.columns
    if not docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        # Row numbers in the order of the ids stand in for them, missing ones first.
        key = "_row"
        docs = stored(docs.sort(F.col("doc_id").asc_nulls_first()).withColumn(key, F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash_dedup.group_near_copies(docs, key).select(F.col("doc_id").alias(key), "component_id")
    sized = groups.join(docs.select(key, F.coalesce(F.length("text"), F.lit(0)).alias("chars")), key)
    keepers = sized.groupBy("component_id").agg(F.max(F.struct("chars", key))[key].alias(key))
    return docs.join(keepers, key, "left_semi").select(*columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take every document as often as the mix of sources asks for: not at all, once or twice.

    Documents without words follow the rate of their source. Columns come back as they are.
    """
    rows = docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("words"), F.struct(*docs.columns).alias("document"))
    sizes = {r["source"]: r["words"] for r in rows.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    mixed = source_mix.mix(rows, source_targets(sizes), F.col("words")).where("copies > 0")
    return mixed.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every text of the mix into token ids."""
    return byte_bpe.encode(docs, vocabulary("byte_bpe_multi_50k.tiktoken")).select("doc_id", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_copies),
    ("source mix", mix_by_weight),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of ``data_dir`` after all stages."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
