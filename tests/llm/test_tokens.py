import hashlib

import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F

from userpulse.llm import byte_bpe, token_counts


@pytest.fixture(scope="module")
def ranks(vocabulary):
    return vocabulary("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("whole", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})


@pytest.mark.parametrize(("chunk", "overlap"), [(65_536, 1024), (40, 12), (7, 5)])
def test_encoding_equals_the_library_whatever_the_chunks(documents, ranks, library, chunk, overlap):
    rows = byte_bpe.encode(documents, ranks, chunk_chars=chunk, overlap=overlap).collect()
    assert len(rows) == documents.count()
    for r in rows:
        assert r["ids"] == library.encode_ordinary(r["text"] or ""), r["text"]
        assert r["hash"] == r["doc_id"]


def test_decoding_returns_the_bytes(documents, ranks):
    rows = byte_bpe.encode(documents, ranks).select("text", byte_bpe.decode_udf(ranks)("ids").alias("bytes")).collect()
    assert all(bytes(r["bytes"]) == (r["text"] or "").encode() for r in rows)


def test_repeated_long_rows_stay_apart(spark, ranks, library):
    text = "one two  three\n\nfour'll 55 " * 20
    docs = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    rows = byte_bpe.encode(docs, ranks, chunk_chars=50, overlap=20).collect()
    assert [r["ids"] for r in rows] == [library.encode_ordinary(text)] * 3


def test_very_long_white_space(ranks):
    text = "a" + " " * 1_200_000 + "b"
    assert b"".join(map({r: t for t, r in byte_bpe.read_ranks(ranks).items()}.get, byte_bpe.encode_text(text, ranks))) == text.encode()


def test_token_counts_equal_the_library(spark, documents, data_root, vocabulary):
    path = vocabulary("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").unionByName(documents.select("text"))
    for r in texts.select("text", token_counts.token_count("text", path).alias("n")).collect():
        assert r["n"] == len(model.encode(r["text"] or "")), r["text"]


def test_merging_repeats_and_unknown_characters(vocabulary):
    path = vocabulary("piece_bpe_32k.model")
    model, counter = sentencepiece.SentencePieceProcessor(model_file=path), token_counts.counter(path)
    for text in ("a" * 777, "ab" * 300, "①②x①", "▁▁a ▁", "aaaabaaaab aaab"):
        assert counter.count(text) == len(model.encode(text))


def test_empty_table(spark, ranks, vocabulary):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.encode(empty, ranks).count() == 0
    assert empty.select(token_counts.token_count("text", vocabulary("piece_bpe_32k.model"))).count() == 0


def test_digest_of_ids_can_be_taken_in_spark(spark, ranks, library):
    row = byte_bpe.encode(spark.createDataFrame([("a b",)], "text string"), ranks).select(F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256)).first()
    assert row[0] == hashlib.sha256(",".join(map(str, library.encode_ordinary("a b"))).encode()).hexdigest()
