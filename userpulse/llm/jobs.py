"""The corpus operations applied to the tables of a data folder, with their usual settings.

Every job takes ``(spark, data_dir)`` and returns one row for each document or page, with
numbers and digests in place of long texts so that results can be compared cheaply.
``TOKENIZER_DIR`` names the folder of vocabulary files.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from userpulse.llm import byte_bpe, centroid_clusters, exact_dedup, html_extraction, line_dedup, quality_classifier, quality_rules, sharding, simhash_dedup, source_mix, token_counts, url_filter
from userpulse.llm.tables import stored, words

TOKEN_LIMIT = 4_096
KEEP_SCORE = 0.7
SHARDS = 40
CLUSTERS, CLUSTER_ROUNDS, VECTOR_SIZE, VECTOR_SCALE = 16, 3, 64, 64
# (host, path, verdict): what is known of some sites and of parts of them.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]
# Weights of the sources in order, repeating, and the size of the mix against the corpus.
SOURCE_WEIGHTS, MIX_SHARE = (5, 2, 1), 1.5


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, and the bytes that they decode to, as digests."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode(_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode_udf(ranks)("ids"), 256).alias("decoded_sha256"),
    )


def source_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Tokens to take from each source, by its place in code point order (null last)."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = [SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i in range(len(order))]
    return dict(zip(order, source_mix.share_targets([sizes[s] for s in order], weights, MIX_SHARE * sum(sizes.values())), strict=True))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document."""
    docs = _table(spark, data_dir, "documents")
    sized = stored(docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("words")), "document-sizes")
    # One row for each source.
    sizes = {r["source"]: r["words"] for r in sized.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    targets = source_targets(sizes)
    of_source = spark.createDataFrame([(s, sizes[s], t) for s, t in targets.items()], "named string, source_size long, target double")
    mixed = source_mix.mix(sized, targets, F.col("words"))
    return mixed.join(F.broadcast(of_source), F.col("source").eqNullSafe(F.col("named"))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "rate", "copies"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts and the document that stays of each."""
    return exact_dedup.mark_duplicates(_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints and the groups of near copies that they link."""
    return simhash_dedup.group_near_copies(_table(spark, data_dir, "documents"))


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, how many are dropped as shared, and a digest of the rest."""
    cleaned = line_dedup.drop_shared_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality classifier's score of every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_classifier.fit(docs, _table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", quality_classifier.held_out(F.col("doc_id")).alias("held_out"), quality_classifier.score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_extraction.extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text metrics of every document and whether it passes the quality rules."""
    return quality_rules.apply_rules(_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document and whether they exceed the context limit."""
    count = token_counts.token_count("text", vocabulary("piece_bpe_32k.model"))
    docs = _table(spark, data_dir, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the two-pass shuffle puts every document; shards have equal row counts."""
    shards = sharding.write_shards(_table(spark, data_dir, "documents").select("doc_id", "text"), SHARDS)
    return shards.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every whole embedding, on vectors scaled to integers, and how tight the clusters are."""
    x = F.col("embedding")
    whole = _table(spark, data_dir, "embeddings").where(F.size(x) == VECTOR_SIZE).where(F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))))
    scaled = F.transform(x, lambda v: F.floor(v.cast("double") * VECTOR_SCALE))
    order = F.sha2(F.concat_ws(":", F.lit("1"), "vec_id"), 256)
    found, centroids = centroid_clusters.cluster_vectors(whole.select("vec_id", "embedding"), scaled, order, CLUSTERS, CLUSTER_ROUNDS)
    members = stored(found.select("vec_id", "cluster", "distance"), "embedding-clusters")
    digests = [(i, hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for i, c in enumerate(centroids)]
    sums = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    # One row for each cluster.
    about = sums.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    return members.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every page's address is allowed, by rule or by what its words suggest."""
    pages = _table(spark, data_dir, "pages")
    counts = stored(url_filter.page_word_counts(pages), "page-words")
    return url_filter.judge_urls(pages.select("page_id", "url"), counts, URL_RULES).drop("url")
