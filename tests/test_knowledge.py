"""Topic knowledge against a fit that enumerates when each student may have learned a topic."""

import datetime as dt
import math
import os
import time

import numpy as np
import pytest

from userpulse import jobs
from userpulse.plans import knowledge
from userpulse.sources import schemas

T0 = dt.datetime(2024, 3, 1, 20)


def _paths(results, p, l, g, s):
    """The chance of the results together with learning the topic right before each attempt (the last entry: never)."""
    n, out = len(results), []
    for at in range(n + 1):
        chance = p if at == 0 else (1 - p) * (1 - l) ** (at - 1) * (l if at < n else 1)
        for i, right in enumerate(results):
            known = i >= at
            chance *= (1 - s if right else s) if known else (g if right else 1 - g)
        out.append(chance)
    return out


def _fit(histories):
    chances, last = knowledge.START, None
    while True:
        total, cases, hits = 0.0, [0.0] * 4, [0.0] * 4
        for results in histories:
            paths, n = _paths(results, *chances), len(results)
            total += math.log(sum(paths))
            share = [x / sum(paths) for x in paths]
            cases[0] += 1
            hits[0] += share[0]
            for at, w in enumerate(share):
                cases[1] += w * min(at, n - 1)
                hits[1] += w * (0 < at < n)
                cases[2] += w * at
                hits[2] += w * sum(results[:at])
                cases[3] += w * (n - at)
                hits[3] += w * (n - at - sum(results[at:]))
        if last is not None and total - last <= knowledge.TOLERANCE * abs(last):
            return chances
        chances, last = tuple(h / c if c else old for h, c, old in zip(hits, cases, chances, strict=True)), total


def test_matches_enumeration(spark):
    # Results of made-up students at tasks 1 and 2 (one topic) and 3 (two topics).
    results = {1: "0011", 2: "0", 3: "1", 4: "010111", 5: "000", 6: "1101", 7: "00101111", 8: "1"}
    attempts, at = [], 0
    for user, series in results.items():
        for i, r in enumerate(series):
            at += 1
            # An unsolved attempt may have no result at all; three attempts fall on one date.
            attempts.append((at, T0 + dt.timedelta(hours=3 * i), user, 1 + (i + user) % 3, 1, None, True if r == "1" else [False, None][i % 2]))
    submits = spark.createDataFrame(attempts + attempts[::3], schemas.SUBMITS)
    tasks = spark.createDataFrame([(1, 1, ["DP "], None, None), (2, 1, ["dp", " ", None], None, None), (3, 1, ["dp"], None, None), (3, 2, ["Graphs"], None, None), (4, 1, None, None, None)], schemas.TASKS)
    got = {(r["user_id"], r["topic"], r["day"]): r["knowledge"] for r in knowledge.topic_knowledge(submits, tasks, "test_chances", "test_rounds").collect()}

    want = {}
    for topic, its_tasks in {"dp": {1, 2, 3}, "graphs": {3}}.items():
        series = {u: [(a[1], a[6] is True) for a in attempts if a[2] == u and a[3] in its_tasks] for u in results}
        chances = _fit([[r for _, r in s] for s in series.values() if s])
        fitted = spark.table("test_chances").where(f"topic = '{topic}'").first()
        assert fitted[1:] == pytest.approx(chances, abs=1e-9)
        for user, s in series.items():
            for i, (t, _) in enumerate(s):
                paths = _paths([r for _, r in s[: i + 1]], *chances)
                want[user, topic, t.date()] = sum(paths[:-1]) / sum(paths)
    assert got == pytest.approx(want, abs=1e-9)


def test_blocks_of_long_histories(spark, monkeypatch):
    rows = [("t", "01" * 40), ("t", "1"), ("t", "0011"), ("t", "0" * 30 + "1" * 30)] * 5
    histories = spark.createDataFrame(rows, "topic string, results string")
    whole, _ = knowledge.fit_topics(histories)
    results = [r for _, r in rows]
    monkeypatch.setattr(knowledge, "BLOCK", 50)
    assert sorted(i for part in knowledge._blocks(results) for i in part) == list(range(len(rows)))
    assert whole["t"] == pytest.approx(_fit([[c == "1" for c in r] for r in results]), abs=1e-9)


def test_large_topics_are_fitted_alike(spark, monkeypatch):
    rows = [("t", "01" * 40), ("t", "1"), ("t", "0011"), ("u", "0" * 30 + "1" * 30), ("u", "0101")] * 5
    histories = spark.createDataFrame(rows, "topic string, results string")
    chances, rounds = knowledge.fit_topics(histories)
    monkeypatch.setattr(knowledge, "BLOCK", 70)
    in_passes, its_rounds = knowledge.fit_topics(histories)
    assert {t: list(c) for t, c in in_passes.items()} == {t: pytest.approx(c, abs=1e-9) for t, c in chances.items()}
    assert [r[:2] for r in sorted(its_rounds)] == [r[:2] for r in sorted(rounds)]


def test_very_long_history():
    # A made-up student with a million attempts: one pass takes no step for each of them.
    rng = np.random.default_rng(0)
    results = np.array(["".join(rng.choice(["0", "1"], 1_000_000)), "0011"], dtype=object)
    begun = time.monotonic()
    sums = [knowledge._Histories(results[part], np.tile(knowledge.START, (len(part), 1))).expected() for part in knowledge._blocks(results)]
    assert time.monotonic() - begun < 2
    assert np.isfinite(np.concatenate(sums)).all()
    # Every attempt was made either knowing the topic or not.
    assert np.concatenate(sums)[:, [5, 7]].sum(axis=1) == pytest.approx([1_000_000, 4])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_likelihood_never_falls(spark, data_root, folder):
    rows = jobs.topic_knowledge(spark, os.path.join(data_root, folder)).toPandas()
    assert len(rows) and rows["knowledge"].between(0, 1).all()
    assert not rows.duplicated(["user_id", "topic", "day"]).any()
    rounds = spark.table("topic_fit_rounds").toPandas().sort_values(["topic", "round"])
    steps = rounds.groupby("topic")["log_likelihood"].diff().dropna()
    assert (steps >= -1e-9 * rounds["log_likelihood"].abs().max()).all()


def test_no_attempts(spark):
    empty = spark.createDataFrame([], schemas.SUBMITS)
    assert knowledge.topic_knowledge(empty, spark.createDataFrame([], schemas.TASKS), "test_chances", "test_rounds").count() == 0
