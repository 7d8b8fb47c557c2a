"""Text quality classifier on learned subword embeddings.

Every word and every character n-gram has a vector, found by hashing. A document is the
average of its vectors, and a softmax layer over that average gives its class. Vectors and
layer are trained together by stochastic gradient descent on a bounded sample of labelled
documents; scoring then runs over all documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents taken from each class, the bound of what training reads.
SAMPLE_PER_CLASS = 1_000
BUCKETS, DIMENSIONS = 1 << 17, 12
NGRAMS = (2, 3, 4)
EPOCHS, RATE = 6, 0.5
_PRIME = np.uint64(0x100000001B3)
# Texts whose words are looked at together while scoring.
SLICE_ROWS = 200


def _bucket(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    # Bucket 0 is the mark of a word that repeats the one before it.
    return 1 + ((hashes >> np.uint64(32)) % np.uint64(BUCKETS - 1)).astype(np.int64)


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(word, bucket) for each word and each of its character n-grams.

    N-grams may begin or end with the space beside the word, which tells prefixes and
    suffixes from the middle.
    """
    codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    space = codes == 32
    starts = np.flatnonzero(space)[:-1]
    word = np.cumsum(space) - 1
    place = np.arange(len(codes)) - starts[np.minimum(word, len(starts) - 1)]
    powers = np.cumprod(np.full(int(place.max()) + 1, _PRIME, dtype=np.uint64))
    whole = np.add.reduceat(((codes + np.uint64(7)) * powers[place])[:-1], starts)
    of, buckets = [np.arange(len(words))], [_bucket(whole)]
    for n in NGRAMS:
        last = len(codes) - n + 1
        # Only the ends may be spaces.
        inside = np.logical_and.reduce([~space[k : last + k] for k in range(1, n - 1)] or [~(space[:last] & space[1 : last + 1])])
        inside &= ~(space[:last] & space[n - 1 : last + n - 1]) if n == 2 else True
        at = np.flatnonzero(inside)
        hashed = np.full(len(at), n, dtype=np.uint64)
        for k in range(n):
            hashed = (hashed ^ codes[at + k]) * _PRIME
        # An n-gram that ends with the space belongs to the word before it.
        of.append(word[at])
        buckets.append(_bucket(hashed))
    return np.concatenate(of), np.concatenate(buckets)


def split_texts(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words, each word's number among them, text offsets, and where a word repeats the last."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    flat, parents = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    full = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    encoded = flat.filter(pa.array(full)).dictionary_encode()
    parents, numbers = parents[full], encoded.indices.to_numpy()
    offsets = np.searchsorted(parents, np.arange(len(texts) + 1))
    again = np.r_[False, (numbers[1:] == numbers[:-1]) & (parents[1:] == parents[:-1])] if len(numbers) else np.zeros(0, bool)
    return encoded.dictionary.to_pylist(), numbers, offsets, again


@dataclass
class QualityModel:
    """A trained classifier, folded for scoring: what each bucket adds to the log odds."""

    odds: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is good; texts without words get the bias alone."""
        words, numbers, offsets, again = split_texts(texts)
        if not words:
            return np.full(len(texts), 1 / (1 + np.exp(-self.bias)))
        of, buckets = subwords(words)
        odds, parts = np.bincount(of, self.odds[buckets], len(words)), np.bincount(of, minlength=len(words))
        total = np.r_[0.0, np.cumsum(odds[numbers] + again * self.odds[0] * parts[numbers])]
        count = np.r_[0, np.cumsum(parts[numbers] * (1 + again))]
        mean = np.diff(total[offsets]) / np.maximum(np.diff(count[offsets]), 1)
        return 1 / (1 + np.exp(-(mean + self.bias)))


def _document_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of a text and their shares of its average."""
    words, numbers, _, again = split_texts(pa.array([text]))
    if not words:
        return np.zeros(0, np.int64), np.zeros(0)
    of, buckets = subwords(words)
    times, parts = np.bincount(numbers, minlength=len(words)), np.bincount(of, minlength=len(words))
    weights = np.bincount(np.r_[buckets, 0], np.r_[times[of], (parts[numbers] * again).sum()], BUCKETS)
    found = np.flatnonzero(weights)
    return found, weights[found] / weights.sum()


def train(texts: list[str], labels: list[int], seed: int = 3) -> QualityModel:
    """Fit vectors and softmax layer by stochastic gradient descent, one document at a time.

    With texts of one class only, the model always answers with that class.
    """
    if len(set(labels)) < 2:
        return QualityModel(np.zeros(BUCKETS), 5.0 if not labels or labels[0] else -5.0)
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS))
    layer, bias = np.zeros((2, DIMENSIONS)), np.zeros(2)
    features = [_document_features(t) for t in texts]
    steps, done = EPOCHS * len(texts), 0
    for _ in range(EPOCHS):
        for i in random.permutation(len(texts)):
            buckets, shares = features[i]
            mean = shares @ vectors[buckets]
            odds = layer @ mean + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[labels[i]] -= 1
            rate = RATE * (1 - done / steps)
            # A document's vectors share its gradient, whatever their part in the average.
            vectors[buckets] -= rate * (error @ layer)
            layer -= rate * np.outer(error, mean)
            bias -= rate * 0.1 * error
            done += 1
    return QualityModel(vectors @ (layer[1] - layer[0]), float(bias[1] - bias[0]))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> tuple[list[str], list[int]]:
    """Up to ``per_class`` labelled texts of each class, chosen by a hash of their ids."""
    order = F.xxhash64(F.lit(11), "doc_id")
    known = labels.select(F.col("doc_id").alias("_id"), F.col("quality").cast("int").alias("_quality"), order.alias("_order")).where("_id is not null")
    chosen = known.where("_quality = 0").orderBy("_order", "_id").limit(per_class).unionByName(known.where("_quality = 1").orderBy("_order", "_id").limit(per_class))
    # At most 2 * per_class ids.
    rows = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("_order", "_id", F.coalesce("text", F.lit("")).alias("_text"), "_quality").collect()
    rows.sort(key=lambda r: (r["_order"], r["_id"], r["_text"]))
    return [r["_text"] for r in rows], [r["_quality"] for r in rows]


def held_out(doc_id: Column) -> Column:
    """Whether a document is set aside for testing: a fixed quarter of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """A classifier for ``docs`` (doc_id, text) from ``labels`` (doc_id, quality) that aren't held out."""
    return train(*labelled_sample(docs.select("doc_id", "text"), labels.where(~held_out(F.col("doc_id"))), per_class))


def score(text: Column | str, model: QualityModel) -> Column:
    """The probability, from 0 to 1, that a text is good (null and empty texts: the model's bias)."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        slices = [model.scores(texts[i : i + SLICE_ROWS]) for i in range(0, len(texts), SLICE_ROWS)]
        return pa.array(np.concatenate([*slices, np.zeros(0)]), pa.float64())

    return scored(text)
