import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from userpulse.llm import quality_classifier, quality_rules, sharding, source_mix
from userpulse.llm.tables import words


def test_rule_metrics_by_hand(documents):
    for r in quality_rules.apply_rules(documents).collect():
        text = r["text"] or ""
        tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if x.strip(" \t\x0b\x0c\r")]
        assert r["n_words"] == len(tokens)
        assert r["word_chars"] == sum(map(len, tokens))
        assert r["n_symbols"] == sum(c in "#*$%&|<>" for c in text)
        assert r["n_dup_lines"] == len(lines) - len(set(lines))
        assert r["n_repeat_words"] == len(covered)
        assert r["base_failed"] == (len(tokens) < 10 or 100 * len(covered) > 20 * len(tokens))
        assert not (r["base_failed"] and r["kept"])


def test_repeated_windows_with_gaps(spark):
    # Made-up words; windows repeat apart, side by side and overlapping.
    texts = ["a b c d e x a b c d e y z", "a b c d e a b c d e", "a b a b a b a b a", "q w e r t y"]
    rows = quality_rules.apply_rules(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r["text"]: r["n_repeat_words"] for r in rows} == dict(zip(texts, [10, 10, 9, 0], strict=True))


def test_rules_agree_with_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rows = quality_rules.apply_rules(docs).where("n_words >= 10").groupBy("quality", "kept").count().collect()
    counts = {(r["quality"], r["kept"]): r["count"] for r in rows}
    assert counts.get((1, False), 0) <= 0.01 * counts[1, True]
    assert counts.get((0, True), 0) <= 0.1 * counts[0, False]


def test_classifier_on_held_out_rows(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = quality_classifier.fit(docs, labels)
    test = docs.join(labels, "doc_id").where(quality_classifier.held_out(F.col("doc_id")))
    rows = test.select("quality", (quality_classifier.score("text", model) >= 0.7).cast("int").alias("said")).collect()
    assert len(rows) > 50
    assert np.mean([r["quality"] == r["said"] for r in rows]) > 0.95


def test_classifier_on_odd_texts(odd_texts):
    model = quality_classifier.train(["good plain words here", "bad!! bad!! bad!!"] * 20, [1, 0] * 20)
    scores = model.scores(pa.array(odd_texts))
    assert ((scores >= 0) & (scores <= 1)).all()
    # A text's score doesn't depend on what it is scored with.
    assert np.allclose(scores, [model.scores(pa.array([t], pa.string()))[0] for t in odd_texts])
    assert model.scores(pa.array(["good plain words", "bad!! bad!!"])).round().tolist() == [1, 0]
    assert quality_classifier.train([], []).scores(pa.array(["x", None])).tolist() == quality_classifier.train(["a"], [1]).scores(pa.array(["y", ""])).tolist()


def test_subwords_by_hand():
    of, buckets = quality_classifier.subwords(["abc", "é"])
    # Each word itself; " a", "ab", "bc", "c " and so on up to four characters.
    assert Counter(of.tolist()) == {0: 1 + 4 + 3 + 2, 1: 1 + 2 + 1}
    alone = quality_classifier.subwords(["é"])[1]
    assert sorted(buckets[of == 1]) == sorted(alone)


def test_targets_are_shared_again():
    assert source_mix.share_targets([100, 100, 100], [5, 2, 1], 450) == [200, 500 / 3, 250 / 3]
    assert source_mix.share_targets([0, 10], [5, 1], 15) == [0, 15]
    assert source_mix.share_targets([10, 10], [1, 1], 100) == [20, 20]
    assert source_mix.share_targets([0], [1], 0) == [0]


def test_mix_meets_targets(spark):
    # Sizes made up: one source holds most documents, one has a single one.
    rows = [(i, "big" if i % 3 else None, i % 97) for i in range(6000)] + [(9000, "one", 50), (9001, "none", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size int")
    total = defaultdict(int)
    for _, s, n in rows:
        total[s] += n
    targets = {"big": 1.97 * total["big"], None: 0.3 * total[None], "one": 100.0, "none": 0.0}
    mixed = source_mix.mix(docs, targets, F.col("size")).collect()
    taken = defaultdict(int)
    for r in mixed:
        assert 0 <= r["copies"] <= 2
        taken[r["source"]] += r["copies"] * r["size"]
    assert len(mixed) == len(rows)
    for s, t in targets.items():
        assert abs(taken[s] - t) <= max(100, total[s] / 2000)
    again = source_mix.mix(docs.repartition(7), targets, F.col("size")).collect()
    assert {(r["doc_id"], r["copies"]) for r in mixed} == {(r["doc_id"], r["copies"]) for r in again}


def test_mix_follows_priors(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "'s' as source", "10 as size", "if(id % 2 = 0, 1.0, 0.25) as worth")
    rates = source_mix.mix(docs, {"s": 30_000.0}, F.col("size"), prior=F.col("worth")).groupBy("worth").agg(F.avg("rate").alias("rate"), F.avg("copies").alias("copies")).collect()
    by_worth = {float(r["worth"]): (r["rate"], r["copies"]) for r in rates}
    assert np.allclose(by_worth[1.0][0] / by_worth[0.25][0], 4)
    assert np.allclose([r for r, _ in by_worth.values()], [c for _, c in by_worth.values()], atol=0.05)


def test_mix_of_odd_rows(spark, documents):
    assert source_mix.mix(documents, {"a": 5.0, None: 3.0}, F.size(words(F.col("text")))).count() == documents.count()
    assert source_mix.mix(documents.limit(0), {}, F.lit(1)).count() == 0


def test_shards_are_even_and_complete(documents):
    rows = sharding.write_shards(documents, 5, bucket_bytes=2000).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        assert r["size"] == len((r["text"] or "").encode()) + 16
    assert sorted(r["doc_id"] for r in rows) == list(range(documents.count()))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = sharding.write_shards(documents.repartition(5), 5, bucket_bytes=2000).collect()
    assert {(r["doc_id"], r["shard"], r["slot"]) for r in rows} == {(r["doc_id"], r["shard"], r["slot"]) for r in again}


def test_rows_without_ids_are_scattered_too(spark):
    rows = [(None, f"text {i}", i) for i in range(300)] + [(7, "x", 1), (7, "y", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _bucket int")
    runs = [sharding.write_shards(d, 3, bucket_bytes=500).collect() for d in (docs, docs.orderBy(F.desc("text")))]
    first, again = ({(r["text"], r["_bucket"], r["shard"], r["slot"]) for r in run} for run in runs)
    assert first == again and len(first) == 302
    assert len({r["shard"] for r in runs[0] if r["_bucket"] < 50}) == 3


def test_fewer_rows_than_shards(spark):
    few = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    assert sorted(r["slot"] for r in sharding.write_shards(few, 40).collect()) == [0, 0]
    assert sharding.write_shards(few.limit(0), 40).count() == 0
