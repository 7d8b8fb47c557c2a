"""Byte-level BPE encoding and decoding with a rank vocabulary.

Texts are split into pre-tokens by a pattern and each pre-token is merged by rank. Long
texts would keep one task busy, so they are cut into overlapping chunks whose pre-token
boundaries are found in parallel. Neighbouring chunks are stitched at a boundary on which
both agree; the pieces between stitches are then encoded in parallel and put together.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from userpulse.llm.tables import carried, stored

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 65_536
OVERLAP_CHARS = 1_024
# The pattern looks at most this far past the end of a match.
LOOKAHEAD = 2
# The encoder's own pattern matcher overflows on longer runs of white space.
LONG_SPACE = regex.compile(r"\s{20000}")
# A letter or digit before a boundary and another kind of character after it.
FIRM_END = regex.compile(r"(?<=\p{L})(?!\p{L})|(?<=\p{N})(?!\p{N})")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=4)
def _encoders(path: str):
    """One encoder that splits by the pattern and one that takes its input as one pre-token."""
    ranks = read_ranks(path)
    return [
        tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        for name, pattern in (("split", PATTERN), ("whole", r"(?s:.+)"))
    ]


def encode_text(text: str, path: str) -> np.ndarray:
    """The token ids of one text."""
    split, whole = _encoders(path)
    if not LONG_SPACE.search(text):
        return np.array(split.encode_ordinary(text), dtype=np.int32)
    return np.array([i for m in regex.finditer(PATTERN, text) for i in whole.encode_ordinary(m[0])], dtype=np.int32)


def chunk_boundaries(chunk: str, last: bool) -> np.ndarray:
    """Ends of pre-tokens in a chunk at which any pre-tokenisation of the text agrees.

    A boundary counts if a letter or digit run ends there: no pre-token reaches across it,
    wherever matching began. Ends too near the chunk's end are left out, as what follows
    could still change them; ``last`` says that nothing follows.
    """
    limit = len(chunk) if last else len(chunk) - LOOKAHEAD
    ends = (m.end() for m in regex.finditer(PATTERN, chunk))
    return np.array([e for e in ends if e < limit and FIRM_END.match(chunk, e)], dtype=np.int64)


def _encode_udf(path: str):
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = array("i"), [0]
        for text in texts:
            ids.frombytes(encode_text(text.as_py(), path).tobytes())
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(ids, dtype=np.int32)))

    return encode


def decode_udf(path: str):
    """A column function that turns token ids into the bytes they stand for (null: empty)."""

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        table = _encoders(path)[0]
        # One text's ids at a time are turned into Python numbers; their bytes are concatenated.
        return pa.array([table.decode_bytes(x.values.to_numpy().tolist()) if x.is_valid else b"" for x in ids], pa.binary())

    return decode


def _pieces(long: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """(_row, _part, _piece) of long texts, cut where neighbouring chunks resynchronise."""

    @F.arrow_udf("array<string>")
    def chunks(texts: pa.Array) -> pa.Array:
        return pa.array([[t[i : i + chunk_chars + overlap] for i in range(0, len(t), chunk_chars)] for t in texts.to_pylist()], pa.list_(pa.string()))

    @F.arrow_udf("struct<head:array<bigint>,tail:array<bigint>>")
    def edges(texts: pa.Array, parts: pa.Array, last: pa.Array) -> pa.Array:
        out = []
        for text, part, end in zip(texts.to_pylist(), parts.to_pylist(), last.to_pylist(), strict=True):
            found = chunk_boundaries(text, end)
            at = found + part * chunk_chars
            out.append({"head": at[found < overlap].tolist(), "tail": at[found >= chunk_chars].tolist()})
        return pa.array(out, pa.struct([("head", pa.list_(pa.int64())), ("tail", pa.list_(pa.int64()))]))

    @F.arrow_udf("array<string>")
    def cut(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        return pa.array(
            [[t[a:b] for a, b in zip([0, *c], [*c, len(t)], strict=True)] for t, c in zip(texts.to_pylist(), cuts.to_pylist(), strict=True)],
            pa.list_(pa.string()),
        )

    spread = (
        long.select("_row", chunks("_text").alias("_chunks"))
        .select("_row", F.size("_chunks").alias("_n"), F.posexplode("_chunks").alias("_part", "_chunk"))
        .repartition("_row", "_part")
    )
    marks = spread.select("_row", "_part", edges("_chunk", F.col("_part").cast("long"), F.col("_part") == F.col("_n") - 1).alias("_edge"))
    before = F.lag("_edge.tail").over(Window.partitionBy("_row").orderBy("_part"))
    # Chunks that share no boundary with the one before stay joined to it.
    stitches = (
        marks.withColumn("_cut", F.array_min(F.array_intersect("_edge.head", before)))
        .groupBy("_row")
        .agg(F.array_sort(F.collect_set("_cut")).alias("_cuts"))
    )
    return (
        long.join(stitches, "_row")
        .select("_row", F.posexplode(cut("_text", "_cuts")).alias("_part", "_piece"))
        .repartition("_row", "_part")
    )


def encode(docs: DataFrame, ranks_path: str, text: str = "text", chunk_chars: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Add ``ids``, the token ids of each whole text, to every row of ``docs``.

    Null and empty texts get an empty list. Repeated rows are each encoded. An existing
    column named ``ids`` is replaced; all others are kept. ``ranks_path`` is a file that
    every node can read; ``overlap`` must be smaller than ``chunk_chars``.
    """
    udf = _encode_udf(ranks_path)
    rows = docs.select(carried(docs, ["ids"]).alias("_doc"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    short = rows.where(F.length("_text") <= chunk_chars).select("_doc", udf("_text").alias("ids"))
    # Rows need a lasting number, as no column of the caller's has to be unique.
    long = stored(rows.where(F.length("_text") > chunk_chars).withColumn("_row", F.monotonically_increasing_id()), "long-texts")
    encoded = (
        _pieces(long.select("_row", "_text"), chunk_chars, overlap)
        .select("_row", "_part", udf("_piece").alias("_ids"))
        .groupBy("_row")
        .agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("_part", "_ids"))), lambda x: x["_ids"])).alias("ids"))
    )
    return short.unionByName(long.select("_row", "_doc").join(encoded, "_row").select("_doc", "ids")).select("_doc.*", "ids")
