import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from userpulse.llm import components, exact_dedup, line_dedup, simhash_dedup


def test_exact_groups(documents):
    rows = exact_dedup.mark_duplicates(documents).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r["text"] or ""].append(r["doc_id"])
    assert len(rows) == documents.count()
    for r in rows:
        same = groups[r["text"] or ""]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(same), len(same), r["doc_id"] == max(same))


def test_index_splits_and_chains(spark, tmp_path):
    docs = spark.range(500).selectExpr("id as doc_id", "concat('text ', id div 2) as text")
    index = exact_dedup.build_index(docs, str(tmp_path / "index"), capacity=20)
    sizes = {r["bucket"]: r["count"] for r in index.groupBy("bucket").count().collect()}
    assert sum(sizes.values()) == 250
    assert max(sizes.values()) <= 20
    assert {r["chain"] for r in index.select("chain").collect()} == {0}


def test_texts_that_share_a_hash_are_chained(spark, tmp_path):
    # The length stands in for a hash, so that many different texts meet in one chain.
    texts = ["aa", "bb", "aa", None, "", "ccc", "bb", "aa", "dd"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    index = exact_dedup.build_index(docs, str(tmp_path / "index"), capacity=1, key=lambda text: F.length(text).cast("long") * 2**61)
    found = {(r["text_hash"] >> 61, r["keep_id"], r["group_size"]) for r in index.collect()}
    assert found == {(2, 7, 3), (2, 6, 2), (2, 8, 1), (0, 4, 2), (3, 5, 1)}
    assert sorted(r["chain"] for r in index.where("text_hash div 2305843009213693952 = 2").collect()) == [0, 1, 2]
    assert index.select("bucket").distinct().count() == 3


def test_small_buckets_give_the_same_groups(documents):
    rows = lambda **k: sorted(map(str, exact_dedup.mark_duplicates(documents, **k).collect()))
    assert rows(capacity=1) == rows()


def test_directory_splits_only_full_buckets():
    assert exact_dedup.split_buckets({0: 5, 1: 5, 7: 1}, 5, depth=3) == [0, 1, 2, 2, 4, 4, 4, 4]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert exact_dedup.mark_duplicates(empty).count() == 0
    assert line_dedup.drop_shared_lines(empty).count() == 0
    assert simhash_dedup.group_near_copies(empty).count() == 0


def _lines_by_hand(texts, min_chars, min_docs):
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    gone = lambda i, line: len(key(line)) >= min_chars and len(holders[key(line)]) >= min_docs and i != max(holders[key(line)])
    return {i: [line for line in (t or "").split("\n") if not gone(i, line)] for i, t in texts.items()}


@pytest.mark.parametrize("batches", [1, 7])
def test_shared_lines(spark, odd_texts, batches):
    random.seed(4)
    pool = ["Shared line number one", "  SHARED line number ONE\t", "another shared É line", "short", "", "unique"]
    texts = {i: "\n".join(random.choices(pool, k=random.randint(0, 6)) + [str(i)] * (i % 2)) for i in range(60)} | {100 + i: t for i, t in enumerate(odd_texts)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    want = _lines_by_hand(texts, 10, 3)
    rows = line_dedup.drop_shared_lines(docs, min_chars=10, min_docs=3, batches=batches).collect()
    assert len(rows) == len(texts)
    for r in rows:
        before = (texts[r["doc_id"]] or "").split("\n")
        assert r["text"] == "\n".join(want[r["doc_id"]])
        assert (r["n_lines"], r["n_dropped"]) == (len(before), len(before) - len(want[r["doc_id"]]))


def test_shared_lines_of_repeated_ids_and_long_texts(spark):
    shared = [f"a line that the long texts share, number {i}" for i in range(60_000)]
    own = [f"a line of one text only, with number {i}" for i in range(60_000)]
    texts = [(1, shared[0]), (1, f"{own[0]}\n{shared[0]}\n{shared[0]}"), (2, "\n".join(x for pair in zip(shared, own, strict=True) for x in pair)), (3, "\n".join(shared)), (None, shared[0])]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = sorted((r["doc_id"] or 0, r["n_dropped"], r["text"]) for r in line_dedup.drop_shared_lines(docs, min_docs=2).collect())
    assert found == [(0, 0, shared[0]), (1, 1, ""), (1, 2, own[0]), (2, 60_000, "\n".join(own)), (3, 0, texts[3][1])]


def test_fingerprint_by_hand():
    text = "One two THREE four five\n five"
    shingles = ["one two three four", "two three four five", "three four five five"]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash_dedup.fingerprint(text) == want
    assert simhash_dedup.fingerprint("Two words") == xxhash.xxh64_intdigest("two words", 42)
    assert simhash_dedup.fingerprint(None) == simhash_dedup.fingerprint(" \n") == 0


def _close_prints(n, seed=1):
    """Fingerprints made up so that many differ in one to six bits."""
    random.seed(seed)
    out = [random.getrandbits(64) for _ in range(n // 4)]
    while len(out) < n:
        out.append(random.choice(out) ^ sum(1 << b for b in random.sample(range(64), random.randint(0, 6))))
    return np.unique(np.array(out, dtype=np.uint64))


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3, 4, 6, 9])
def test_grid_finds_every_link(max_bits):
    prints = _close_prints(400)
    rows, cells = simhash_dedup.grid_cells(prints, max_bits)
    held = defaultdict(set)
    for r, c in zip(rows.tolist(), cells.tolist(), strict=True):
        held[r].add(c)
    for i in range(len(prints)):
        for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= max_bits):
            assert held[i] & held[int(j)]


def _components_by_hand(pairs, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_linked_groups_equal_all_pairs(spark):
    prints = _close_prints(600, seed=2)
    # One group large enough to be searched breadth first.
    near = np.array([1 << a | 1 << b for a in range(14) for b in range(a)], dtype=np.uint64)
    prints = np.unique(np.r_[prints, near])
    values = prints.view(np.int64).tolist()
    found = simhash_dedup.linked_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long")).collect()
    pairs = [(values[i], values[j]) for i in range(len(values)) for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 4)]
    assert all(bin((r["a"] ^ r["b"]) & (2**64 - 1)).count("1") <= 4 for r in found)
    assert _components_by_hand([(r["a"], r["b"]) for r in found], values) == _components_by_hand(pairs, values)


def test_components(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 200), (7, 7)]
    got = {r["node"]: r["component"] for r in components.components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == _components_by_hand(pairs, {n for p in pairs for n in p})


def test_near_copies(spark, documents):
    rows = simhash_dedup.group_near_copies(documents).collect()
    ids = {r["doc_id"]: int(r["fingerprint"], 16) for r in rows}
    pairs = [(a, b) for a in ids for b in ids if (ids[a] ^ ids[b]).bit_count() <= 4]
    assert {r["doc_id"]: r["component_id"] for r in rows} == _components_by_hand(pairs, ids)
