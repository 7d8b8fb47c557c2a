"""How students' knowledge of each topic grows, seen through lucky guesses and slips.

A student knows a topic at first with one chance, learns it after each attempt with another,
and never forgets it. Whoever does not know it may still guess right, and whoever does may
slip. The four chances of each topic are fitted by expectation-maximisation.

Students with the same results in the same order are alike to the model, so the fit reads
each distinct series of results once, with the number of students who have it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userpulse.functions.columns import to_day
from userpulse.plans.catalogue import save_named, task_topics
from userpulse.session import stored

CHANCES = ("known_at_first", "learn", "guess", "slip")
START = (0.5, 0.1, 0.2, 0.1)
# A topic's fit ends with the round that raises its log-likelihood by no more than this share.
TOLERANCE = 1e-6
# Attempts handled side by side in one task.
BLOCK = 500_000
# Chances of exactly 0 or 1 are moved by this little, so that no result is impossible.
LEAST, MOST = 1e-300, 1 - 2.0**-53


def topic_histories(submits: DataFrame, tasks: DataFrame) -> DataFrame:
    """One row per student and topic: ``results``, a 0 or 1 for each attempt in order, and ``days`` with the ``counts`` of attempts on each.

    A history takes one character for each attempt that a student made at a topic's tasks.
    Attempts are put in order date by date, so that no group holds all of a very active student.
    """
    solved = F.coalesce(F.col("is_solved"), F.lit(False))
    attempts = submits.dropDuplicates(["submit_id"]).select("user_id", "task_id", to_day("timestamp").alias("day"), F.struct("timestamp", "submit_id", solved.alias("solved")).alias("attempt"))
    daily = attempts.join(task_topics(tasks), "task_id").groupBy("user_id", "topic", "day").agg(F.array_sort(F.collect_list("attempt")).alias("made"))
    results = F.array_join(F.transform("made", lambda a: F.when(a["solved"], "1").otherwise("0")), "")
    dates = daily.groupBy("user_id", "topic").agg(F.array_sort(F.collect_list(F.struct("day", results.alias("results")))).alias("dates"))
    return dates.select(
        "user_id", "topic", F.array_join("dates.results", "").alias("results"), F.col("dates.day").alias("days"), F.transform("dates.results", F.length).alias("counts")
    )


def _blocks(results: np.ndarray) -> Iterator[np.ndarray]:
    """Places of the histories, longest first, in blocks of about ``BLOCK`` attempts and of similar length."""
    lengths = np.array([len(r) for r in results], dtype=np.int64)
    order = np.argsort(-lengths, kind="stable")
    block, width = np.cumsum(lengths[order]) // BLOCK, np.frexp(lengths[order])[1]
    return (part for part in np.split(order, np.flatnonzero(np.diff(block) | np.diff(width)) + 1) if len(part))


class _Histories:
    """A block of histories, one in each row of a matrix that is as wide as the longest.

    Knowledge is never lost, so all attempts follow from running sums and products, and a
    history with very many attempts takes no steps of its own.
    """

    def __init__(self, results: np.ndarray, chances: np.ndarray):
        lengths = np.array([len(r) for r in results], dtype=np.int64)
        self.last = lengths - 1
        self.made = np.arange(lengths.max()) < lengths[:, None]
        self.right = np.zeros(self.made.shape, dtype=bool)
        self.right[self.made] = np.frombuffer("".join(results).encode(), np.uint8) == ord("1")
        self.first, self.learn, guess, slip = np.clip(chances, LEAST, MOST).T[:, :, None]
        # The chance of each result if the topic is known, and if it is not.
        self.if_known = np.where(self.right, 1 - slip, slip)
        self.if_not = np.where(self.right, guess, 1 - guess)

    def follow(self) -> tuple[np.ndarray, np.ndarray]:
        """For each attempt: the chances that the topic was known and that it was not, given the results so far."""
        # By how much the results so far raise the odds of a topic known from the first, as a logarithm.
        raised = np.cumsum(np.log(self.if_known) - np.log(self.if_not), axis=1) - np.log1p(-self.learn) * np.arange(self.made.shape[1])
        # Whoever learns it later misses what the results raised before.
        learned = np.concatenate([np.log(self.first) - np.log1p(-self.first), np.log(self.learn) - raised[:, :-1]], axis=1)
        odds = raised + np.logaddexp.accumulate(learned, axis=1)
        return np.exp(-np.logaddexp(0, -odds)), np.exp(-np.logaddexp(0, odds))

    def expected(self) -> np.ndarray:
        """Per history: log-likelihood, then expected cases and hits of each chance, given all results."""
        known, unknown = self.follow()
        rows = np.arange(len(known))
        learning = unknown[:, :-1] * self.learn
        before = known[:, :-1] + learning
        likely = np.concatenate([self.first, before], axis=1) * self.if_known + np.concatenate([1 - self.first, unknown[:, :-1] * (1 - self.learn)], axis=1) * self.if_not
        # Of those who know the topic at an attempt, the share that knew it at the one before. Nothing follows the last one.
        follows = self.made[:, 1:]
        knew = np.where(follows, known[:, :-1] / before, 1.0)
        knows = np.repeat(known[rows, self.last][:, None], known.shape[1], axis=1)
        knows[:, :-1] *= np.cumprod(knew[:, ::-1], axis=1)[:, ::-1]
        # A topic can be seen to be learned only where another attempt follows.
        learned = np.where(follows, knows[:, 1:] * (learning / before), 0.0)
        not_yet = np.repeat(unknown[rows, self.last][:, None], known.shape[1], axis=1)
        not_yet[:, :-1] += np.cumsum(learned[:, ::-1], axis=1)[:, ::-1]
        total = lambda values, where: np.sum(values, axis=1, where=where)
        wrong = self.made & ~self.right
        return np.column_stack(
            [
                total(np.log(likely), self.made), np.ones(len(known)), knows[:, 0], total(not_yet[:, :-1], follows), learned.sum(axis=1),
                total(not_yet, self.made), total(not_yet, self.right), total(knows, self.made), total(knows, wrong),
            ]
        )


def _sums(results: np.ndarray, students: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """What :meth:`_Histories.expected` gives for each series, times its students."""
    out = np.zeros((len(results), 1 + 2 * len(CHANCES)))
    for part in _blocks(results):
        out[part] = _Histories(results[part], chances[part]).expected() * students[part, None]
    return out


def _next_chances(chances: np.ndarray, sums: np.ndarray, last: float | None) -> np.ndarray | None:
    """A topic's chances after a round with these sums; None if the round ends the fit."""
    if last is not None and sums[0] - last <= TOLERANCE * abs(last):
        return None
    cases, hits = sums[1::2], sums[2::2]
    # A chance without cases keeps its value.
    return np.where(cases > 0, np.minimum(hits / np.where(cases > 0, cases, 1.0), 1.0), chances)


def _fit_one(series: pd.DataFrame) -> pd.DataFrame:
    """All rounds of one topic: its chances and log-likelihoods."""
    results, students = series["results"].to_numpy(), series["students"].to_numpy()
    after, likelihoods = np.array(START), []
    while after is not None:
        chances = after
        sums = _sums(results, students, np.tile(chances, (len(results), 1))).sum(axis=0)
        after = _next_chances(chances, sums, likelihoods[-1] if likelihoods else None)
        likelihoods.append(sums[0])
    return pd.DataFrame({"topic": series["topic"].iloc[:1], "chances": [chances], "likelihoods": [likelihoods]})


def fit_topics(histories: DataFrame) -> tuple[dict[str, np.ndarray], list[tuple[str, int, float]]]:
    """The chances of every topic, and (topic, round, log-likelihood) for every round of its fit.

    Round 0 is what the starting chances reach. Topics whose distinct series of results hold at
    most ``BLOCK`` attempts are fitted side by side, each in one task. For the others each round
    is one pass over their series. One row for each topic of the catalogue reaches Spark's
    driver, however many students there are.
    """
    series = stored(histories.groupBy("topic", "results").agg(F.count(F.lit(1)).alias("students")), "result-series")
    sizes = series.groupBy("topic").agg(F.sum(F.length("results")).alias("attempts"))
    topics = sorted(r["topic"] for r in sizes.where(F.col("attempts") > BLOCK).collect())
    fitted, rounds = {}, []
    for topic, chances, likelihoods in series.where(~F.col("topic").isin(topics)).groupBy("topic").applyInPandas(_fit_one, "topic string, chances array<double>, likelihoods array<double>").collect():
        fitted[topic] = np.array(chances)
        rounds += [(topic, i, likelihood) for i, likelihood in enumerate(likelihoods)]

    def pass_over_series(chances: dict[str, np.ndarray]) -> DataFrame:
        def sums(batches):
            for pdf in batches:
                found = _sums(pdf["results"].to_numpy(), pdf["students"].to_numpy(), np.array([chances[t] for t in pdf["topic"]]).reshape(-1, len(CHANCES)))
                total = pd.DataFrame(found).groupby(pdf["topic"].to_numpy()).sum()
                yield pd.DataFrame({"topic": total.index, "sums": list(total.to_numpy())})

        partial = series.where(F.col("topic").isin(list(chances))).mapInPandas(sums, "topic string, sums array<double>")
        return partial.groupBy("topic").agg(F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(1 + 2 * len(CHANCES))]))

    moving, last, done = {topic: np.array(START) for topic in topics}, {}, 0
    while moving:
        for topic, sums in pass_over_series(dict(moving)).collect():
            rounds.append((topic, done, sums[0]))
            after = _next_chances(moving[topic], np.array(sums), last.get(topic))
            last[topic] = sums[0]
            if after is None:
                fitted[topic] = moving.pop(topic)
            else:
                moving[topic] = after
        done += 1
    return fitted, rounds


def topic_knowledge(submits: DataFrame, tasks: DataFrame, chances_table: str = "topic_chances", rounds_table: str = "topic_fit_rounds") -> DataFrame:
    """The chance that a student knew a topic at the last attempt of each date, given the results so far.

    The SQL table ``chances_table`` has each topic's fitted chances, and ``rounds_table`` the
    log-likelihood of every round of the fit, which never falls.
    """
    spark = submits.sparkSession
    histories = stored(topic_histories(submits, tasks), "topic-histories")
    chances, rounds = fit_topics(histories)
    save_named(spark.createDataFrame([(t, *map(float, c)) for t, c in chances.items()], "topic string, " + ", ".join(f"{c} double" for c in CHANCES)), chances_table)
    save_named(spark.createDataFrame(rounds, "topic string, round int, log_likelihood double"), rounds_table)

    def at_ends(batches):
        for pdf in batches:
            results, counts = pdf["results"].to_numpy(), pdf["counts"].to_numpy()
            of_topic = np.array([chances[t] for t in pdf["topic"]]).reshape(-1, len(CHANCES))
            knowledge = np.empty(len(pdf), dtype=object)
            for part in _blocks(results):
                known, _ = _Histories(results[part], of_topic[part]).follow()
                for row, chance in zip(part, known, strict=True):
                    knowledge[row] = chance[np.cumsum(counts[row]) - 1]
            yield pdf[["user_id", "topic", "days"]].assign(knowledge=knowledge)

    followed = histories.mapInPandas(at_ends, "user_id long, topic string, days array<date>, knowledge array<double>")
    return followed.select("user_id", "topic", F.inline(F.arrays_zip("days", "knowledge"))).select("user_id", "topic", F.col("days").alias("day"), "knowledge")
