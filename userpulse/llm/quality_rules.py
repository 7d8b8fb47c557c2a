"""Rule-based quality filter: a table of thresholds compiled into one projection.

Every metric is a built-in expression over the text and every rule an interval for one
metric, so the whole filter runs as a single scan without user functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userpulse.llm.tables import LOWER, SPACE, SPACE_CHARS, UPPER, carried, words

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in a is that for it with as was on be by this are from or "
    "le la les de des du un une et en que qui dans pour pas par sur est au "
    "der die das den dem und zu ein eine mit von ist auf im nicht für als "
    "el los las del y con por para una se es lo su al"
).split()


@dataclass(frozen=True)
class Rule:
    """Texts of at least ``from_words`` words must have ``low`` <= metric <= ``high``."""

    metric: str
    low: float = float("-inf")
    high: float = float("inf")
    from_words: int = 0


RULES = (
    Rule("n_words", low=10),
    Rule("mean_word_chars", low=2, high=15),
    Rule("symbols_per_word", high=0.1),
    Rule("exclamations_per_word", high=0.3),
    Rule("stop_word_share", low=0.02, from_words=40),
    Rule("dup_line_share", high=0.3),
)


def _removed(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are among ``characters``."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(tokens: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many words lie in windows of ``window`` words that the text has twice or more."""

    def repeated_starts(ordered: Column) -> Column:
        # Sorted by hash, equal windows are neighbours.
        equal = lambda x, k: F.coalesce(F.get(ordered, k)["h"] == x["h"], F.lit(False))
        return F.array_sort(F.transform(F.filter(ordered, lambda x, i: equal(x, i - 1) | equal(x, i + 1)), lambda x: x["i"]))

    def reach(starts: Column) -> Column:
        # Each window covers the words up to the next repeated one, at most its own length.
        own = F.transform(starts, lambda s, i: F.coalesce(F.least(F.get(starts, i + 1) - s, F.lit(window)), F.lit(window)))
        return F.aggregate(own, F.lit(0), lambda total, n: total + n)

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(_let(ordered, repeated_starts), reach))

    starts = F.when(F.size(tokens) >= window, F.sequence(F.lit(0), F.size(tokens) - window)).otherwise(F.array().cast("array<int>"))
    return _let(F.transform(starts, lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(window)])), covered)


def _metrics(text: Column, tokens: Column) -> dict[str, Column]:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE[1:]}"))
    stops = F.array(*map(F.lit, STOP_WORDS))
    return {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.translate(text, SPACE_CHARS, "")),
        "n_symbols": _removed(text, SYMBOLS),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": repeated_words(tokens),
        "n_lines": F.size(lines),
        "n_exclamations": _removed(text, "!"),
        "n_stop_words": F.size(F.filter(tokens, lambda w: F.array_contains(stops, F.translate(w, UPPER + ",.", LOWER)))),
    }


def _ratios() -> dict[str, Column]:
    """What rules can limit, from the counted metrics; null where there is nothing to divide by."""
    per = lambda part, whole: F.col(part) / F.nullif(F.col(whole), F.lit(0))
    return {
        "n_words": F.col("n_words"),
        "mean_word_chars": per("word_chars", "n_words"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "exclamations_per_word": per("n_exclamations", "n_words"),
        "stop_word_share": per("n_stop_words", "n_words"),
        "dup_line_share": per("n_dup_lines", "n_lines"),
    }


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """One condition out of a table of rules. A metric without a value breaks no rule."""
    ratios, passed = _ratios(), F.lit(True)
    for rule in rules:
        value = ratios[rule.metric]
        passed &= (F.col("n_words") < rule.from_words) | F.coalesce(value.between(rule.low, rule.high), F.lit(True))
    return passed


def apply_rules(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add the metrics, ``base_failed`` and ``kept`` to every row of ``docs``.

    ``base_failed`` marks texts under 10 words and those with more than a fifth of their
    words in repeated windows; ``kept`` also asks for every rule of the table. A null text
    counts as empty, which fails. Existing columns with the added names are replaced.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    whole = docs.select(carried(docs, [*counts, "base_failed", "kept"]).alias("_doc"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    split = whole.withColumn("_words", words(F.col("_text")))
    measured = split.select("_doc", *[v.cast("long").alias(k) for k, v in _metrics(F.col("_text"), F.col("_words")).items()])
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.select("_doc.*", *counts, failed.alias("base_failed"), (~failed & verdict(rules)).alias("kept"))
