"""Mix sources to target token counts by entropy balancing.

Each document gets a rate, how often the mix should take it. Among all rates that meet the
sources' targets, entropy balancing picks those closest to the documents' prior rates in
relative entropy per token. They are the priors tilted exponentially, rate = prior *
exp(tilt), held below a largest rate. The tilts solve a convex dual problem: Newton steps on
sums that Spark takes over all documents. Rates are then rounded into whole copies.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from userpulse.llm.tables import carried, stored

MAX_RATE = 2.0
TOLERANCE, MAX_STEPS = 1e-9, 60
# Rounding takes documents by intervals of their random rank; so many for each source.
RANK_BINS = 4_096


def share_targets(sizes: list[int], weights: list[float], total: float, most: float = MAX_RATE) -> list[float]:
    """Split ``total`` by weight so that no source gets over ``most`` times its size.

    What a full source can't take is shared again among the others by weight. If all are
    full, the rest of ``total`` stays unused.
    """
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        left = total - sum(t for i, t in enumerate(targets) if i not in open_)
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit > most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else weights[i] * unit
        if not full:
            break
        open_ -= full
    return targets


@dataclass
class Tilt:
    """One source's tilt and what is known to be too low and too high for it."""

    value: float = 0.0
    low: float = -math.inf
    high: float = math.inf

    def step(self, taken: float, slope: float, target: float) -> None:
        """Take a Newton step on the source's dual, or halve the range where that leaves it.

        The dual is convex and separate for each source, so its slope has one zero.
        """
        if taken < target:
            self.low = self.value
        else:
            self.high = self.value
        newton = self.value + (target - taken) / slope if slope else math.nan
        if self.low < newton < self.high:
            self.value = newton
        elif math.isinf(self.high - self.low):
            self.value += 1 if taken < target else -1
        else:
            self.value = (self.low + self.high) / 2


def balance(sizes: DataFrame, targets: dict[str | None, float], most: float = MAX_RATE) -> dict[str | None, float]:
    """The tilt of each source such that its documents' rates take its target.

    ``sizes`` has source, prior and size. Sums over documents are taken by Spark in each
    step; one row for each source comes back. A source with target 0 gets minus infinity.
    """
    spark = sizes.sparkSession
    # Documents with one source and prior always get one rate, so their sizes add up.
    sums = stored(sizes.groupBy("source", "prior").agg(F.sum("size").alias("size")), "mix-sums")
    tilts = {s: Tilt() for s, t in targets.items() if t > 0}
    waiting = set(tilts)
    for _ in range(MAX_STEPS):
        if not waiting:
            return {s: tilts[s].value if s in tilts else -math.inf for s in targets}
        now = spark.createDataFrame([(s, tilts[s].value) for s in waiting], "tilted string, tilt double")
        free = F.col("prior") * F.exp("tilt")
        taken = F.sum(F.col("size") * F.least(free, F.lit(most)))
        slope = F.sum(F.when(free < most, F.col("size") * free).otherwise(0.0))
        rows = sums.join(now, F.col("source").eqNullSafe(F.col("tilted"))).groupBy("source").agg(taken.alias("taken"), slope.alias("slope")).collect()
        for source, taken_now, slope_now in rows:
            if abs(taken_now - targets[source]) <= TOLERANCE * targets[source]:
                waiting.discard(source)
            else:
                tilts[source].step(taken_now, slope_now, targets[source])
    raise ArithmeticError(f"no rates up to {most} meet the targets of {sorted(map(str, waiting))[:10]}")


def _rounded(rated: DataFrame) -> DataFrame:
    """Add ``copies``: rates as whole numbers that keep each source's taken tokens.

    Every document gets the whole part of its rate. The rest is given as one more copy to
    the documents that come first by a random rank over the fraction (sequential Poisson
    sampling), until the source's share is met. Ranks are counted by intervals, so the sum
    misses its target by half an interval at most, or half a document where that is more.
    """
    fraction = F.col("_rate") - F.floor("_rate")
    rank = F.when(fraction > 0, F.least(F.col("_draw") / fraction, F.lit(2.0)))
    binned = rated.withColumn("_fraction", fraction).withColumn("_bin", F.floor(rank * (RANK_BINS // 2)).cast("int"))
    bins = (
        binned.where(F.col("_bin").isNotNull())
        .groupBy("_source", "_bin")
        .agg(F.sum("_size").alias("size"), F.sum(F.col("_size") * F.col("_fraction")).alias("wanted"))
    )
    ordered = Window.partitionBy("_source").orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("_source")
    extra = (
        bins.withColumn("upto", F.sum("size").over(ordered))
        .withColumn("want", F.sum("wanted").over(whole))
        .where(F.col("upto") - F.col("size") / 2 <= F.col("want"))
        .groupBy("_source")
        .agg(F.max("_bin").alias("_last"))
        .select(F.col("_source").alias("_of"), "_last")
    )
    # One row for each source, as many as the caller named targets for.
    joined = binned.join(F.broadcast(extra), F.col("_source").eqNullSafe(F.col("_of")), "left")
    return joined.withColumn("copies", (F.floor("_rate") + F.coalesce((F.col("_bin") <= F.col("_last")).cast("int"), F.lit(0))).cast("int"))


def mix(
    docs: DataFrame, targets: dict[str | None, float], size: Column, doc_id: str = "doc_id", source: str = "source", prior: Column | None = None, most: float = MAX_RATE, seed: int = 5
) -> DataFrame:
    """Add rate, copies and size to every row of ``docs``.

    ``targets`` has the tokens to take from each source (null is a source too; sources it
    lacks are left out) and bounds what is sent to the tasks. ``prior`` is a document's rate
    before balancing, 1 by default. Copies follow from the ids and the seed, so reruns
    agree. No document gets more than ``most`` copies if that is a whole number. Existing
    columns with the added names are replaced.
    """
    sized = docs.select(
        carried(docs, ["rate", "copies", "size"]).alias("_doc"),
        F.col(source).alias("_source"),
        size.cast("long").alias("_size"),
        (F.lit(1.0) if prior is None else prior.cast("double")).alias("_prior"),
        # A number in (0, 1) that the id decides.
        ((F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id)), F.lit(1 << 40)) + 0.5) / float(1 << 40)).alias("_draw"),
    )
    tilts = balance(sized.select(F.col("_source").alias("source"), F.col("_prior").alias("prior"), F.col("_size").alias("size")), targets, most)
    table = docs.sparkSession.createDataFrame([(s, t) for s, t in tilts.items() if t > -math.inf], "_named string, _tilt double")
    rate = F.coalesce(F.least(F.col("_prior") * F.exp("_tilt"), F.lit(most)), F.lit(0.0))
    # Rates within the solver's tolerance of a whole number are that number.
    rate = F.when(F.abs(rate - F.round(rate)) < 1e-7, F.round(rate)).otherwise(rate)
    rated = sized.join(F.broadcast(table), F.col("_source").eqNullSafe(F.col("_named")), "left").withColumn("_rate", rate)
    return _rounded(rated).select("_doc.*", F.col("_rate").alias("rate"), "copies", F.col("_size").alias("size"))
