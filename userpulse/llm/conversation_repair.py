"""Repair of a conversation's structure with the fewest and cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user and an assistant
turn, or has no turns at all. Turns that are blank or repeat an earlier one must go; a turn
that breaks off may stay at a price. Edits are found by aligning the turns with target
strings of the alternating roles, one for each feasible length, in the manner of Wagner and
Fischer. A quick first repair sets the cost to beat, and cells of the table from which that
cost can't be met are left out (Ukkonen's bands). Targets that end alike share one table. Of
equally cheap repairs, the one whose edits come first in the alphabet wins.

Long conversations are aligned in blocks, all at once, for every role that a block may
follow and end with; the blocks' repairs are then joined at the least cost. So neither time
nor memory grows with the square of a conversation's length.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import accumulate, islice

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from userpulse.llm.tables import SPACE_CHARS, stored

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
BLOCK = 64
# The role before a point in the conversation ("" at its start), and what may follow it.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
SOUND_ENDS = ("", "a")
# Turns are written as letters: the role's initial, a capital if the turn is truncated.
GONE, OTHER = "x", "o"


def _stay_cost(turn: str) -> int:
    """The least that a turn costs, whatever becomes of it."""
    return DELETE if turn == GONE else TRUNCATED if turn.isupper() else 0


def _first_repair(turns: str, before: str, last: str) -> int:
    """The cost of a repair found in one pass: insert what is missing before a turn, rerole what never fits."""
    cost, at = 0, before
    for turn in turns:
        role = turn.lower()
        cost += _stay_cost(turn)
        if turn == GONE:
            continue
        if role == "s" and at == "":
            at = "s"
        elif role in "ua":
            cost, at = cost + INSERT * (role != NEXT[at]), role
        else:
            cost, at = cost + REROLE, NEXT[at]
    while at != last:
        cost, at = cost + INSERT, NEXT[at]
    return cost


class _Alignments:
    """Costs of aligning the turns from each one on with the last roles of all targets that end with ``last``."""

    def __init__(self, turns: str, last: str, to_beat: int):
        self.turns, self.last = turns, last
        n, away = len(turns), 10**9
        extra = to_beat - sum(map(_stay_cost, turns))
        free = truncated = 0
        self.rows: list[dict[int, int]] = [{}] * (n + 1)
        for i in range(n, -1, -1):
            if i < n:
                free += turns[i] != GONE
                truncated += turns[i].isupper()
            # A role without a turn is an insertion. A turn without a role is a deletion, which
            # costs one more than keeping a truncated turn.
            fewer = extra if extra <= truncated else truncated + (extra - truncated) // DELETE
            row: dict[int, int] = {}
            below = self.rows[i + 1] if i < n else {}
            for left in range(max(0, free - fewer), free + extra // INSERT + 1):
                costs = [row.get(left - 1, away) + INSERT if left else away]
                if i == n:
                    costs.append(0 if left == 0 else away)
                else:
                    costs += [below.get(left, away) + DELETE, below.get(left - 1, away) + self.matched(i, left)]
                row[left] = min(costs)
            self.rows[i] = row

    def role(self, left: int) -> str:
        """The target's role where ``left`` roles are left."""
        return self.last if left % 2 else NEXT[self.last]

    def matched(self, i: int, left: int) -> int:
        if left == 0 or self.turns[i] == GONE:
            return 10**9
        return _stay_cost(self.turns[i]) + REROLE * (self.turns[i].lower() != self.role(left))

    def edits(self, i: int, left: int) -> str:
        """The alphabetically first of the cheapest edits from turn ``i`` and ``left`` roles on."""
        found = []
        while i < len(self.turns) or left:
            cost = self.rows[i][left]
            if i < len(self.turns) and self.rows[i + 1].get(left, 10**9) + DELETE == cost:
                found.append("D")
                i += 1
            elif left and self.rows[i].get(left - 1, 10**9) + INSERT == cost:
                found.append("I")
                left -= 1
            else:
                found.append("K" if self.turns[i].lower() == self.role(left) else "R")
                i, left = i + 1, left - 1
        return "".join(found)


@lru_cache(maxsize=100_000)
def cheapest_edits(turns: str, before: str, last: str) -> tuple[int, str] | None:
    """Cost and edits (K, R, D or I each) that make ``turns`` continue after role ``before`` and end with role ``last``.

    None if no repair does that.
    """
    options = []
    if before == last:
        options.append((DELETE * len(turns), "D" * len(turns)))
    starts = [i for i, turn in enumerate(turns) if turn in "sS"] if before == "" else []
    if last == "s":
        options += [(_stay_cost(turns[i]) + DELETE * (len(turns) - 1), "D" * i + "K" + "D" * (len(turns) - 1 - i)) for i in starts]
    elif last:
        table = _Alignments(turns, last, _first_repair(turns, before, last))
        # (cost so far, edits so far, next turn): at once, or after keeping a system turn as the first.
        for cost, edits, i in [(0, "", 0), *((DELETE * i + _stay_cost(turns[i]), "D" * i + "K", i + 1) for i in starts)]:
            fits = [left for left in table.rows[i] if left and table.role(left) == NEXT[before] and cost + table.rows[i][left] < 10**9]
            least = min((table.rows[i][left] for left in fits), default=None)
            options += [(cost + least, edits + table.edits(i, left)) for left in fits if table.rows[i][left] == least]
    return min(options, default=None)


def join_blocks(blocks: list[dict[str, tuple[int, str]]]) -> tuple[int, str]:
    """Cost and edits of a whole conversation from those of its blocks, each by (role before it, its last role)."""
    after = dict.fromkeys(SOUND_ENDS, (0, ""))
    for block in reversed(blocks):
        options: dict[str, list[tuple[int, str]]] = {}
        for (before, last), (cost, edits) in block.items():
            if last in after:
                options.setdefault(before, []).append((cost + after[last][0], edits + after[last][1]))
        after = {before: min(found) for before, found in options.items()}
    return after[""]


def _block_edits(turns: pd.Series, whole: pd.Series) -> pd.Series:
    """The cheapest edits of a block for every pair of roles; a block that is the whole conversation needs few of them."""
    pairs = {True: [("", last) for last in SOUND_ENDS], False: [(before, last) for before in NEXT for last in NEXT]}
    return pd.Series([[(b, l, *found) for b, l in pairs[alone] if (found := cheapest_edits(block, b, l))] for block, alone in zip(turns, whole, strict=True)])


def _joined(blocks: pd.Series) -> pd.DataFrame:
    found = [join_blocks([{(e["before"], e["last"]): (e["cost"], e["edits"]) for e in block["found"]} for block in row]) for row in blocks]
    return pd.DataFrame(found, columns=["cost", "edits"])


def _initial(role: Column) -> Column:
    return F.substring(role, 1, 1)


def find_faults(turns: DataFrame) -> DataFrame:
    """The turns of ``turns`` (conv_id, turn, role, text) in order, each with its first fault.

    ``place`` counts a conversation's turns from 0, by ``turn`` (null first), then role and text.
    ``fault`` is blank (no text but white space), duplicate (role and text seen earlier),
    truncated (the text doesn't end with a full stop, exclamation or question mark), or null.
    ``illegal`` marks a turn whose role may not follow the one before it. A null role or text
    counts as an empty one.
    """
    told = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    placed = told.withColumns(
        {
            "place": F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)) - 1,
            "_before": F.lag(_initial(F.col("role"))).over(Window.partitionBy("conv_id").orderBy(*order)),
        }
    )
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    bare = F.btrim("text", F.lit(SPACE_CHARS))
    fault = F.when(bare == "", "blank").when(F.col("_seen"), "duplicate").when(~F.substring(bare, -1, 1).isin(".", "!", "?"), "truncated")
    follows = F.concat("_before", _initial(F.col("role"))).isin("su", "ua", "au")
    return placed.withColumn("_seen", seen).select("conv_id", "turn", "role", "text", "place", fault.alias("fault"), F.coalesce(~follows, F.lit(False)).alias("illegal"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair every conversation of ``turns`` (conv_id, turn, role, text; other columns are ignored).

    Returns a report, one row for each conversation (conv_id, gaps: missing turn numbers
    between the first and the last, blank, duplicate, truncated, illegal, cost, audit: the
    edits' initials), and the repaired turns (conv_id, place, role, text, edit), where deleted
    turns are missing and inserted ones have an empty text. A null conv_id is one conversation.
    """
    found = stored(find_faults(turns), "conversation-faults")
    initial = F.when(_initial(F.col("role")).isin("s", "u", "a"), _initial(F.col("role"))).otherwise(OTHER)
    letter = F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    blocks = found.groupBy("conv_id", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", letter.alias("letter")))), lambda t: t["letter"]), "").alias("turns"),
        *[F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
    )
    spans = found.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("n_turns"), F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    block_edits = F.pandas_udf(_block_edits, "array<struct<before:string,last:string,cost:bigint,edits:string>>")
    span_of = spans.select(F.col("conv_id").alias("_conv"), "n_turns", "gaps")
    aligned = blocks.join(span_of, F.col("conv_id").eqNullSafe(F.col("_conv"))).withColumn("found", block_edits("turns", F.col("n_turns") <= BLOCK))
    joined = F.pandas_udf(_joined, "cost bigint, edits string")
    report = stored(
        aligned.groupBy("conv_id")
        .agg(F.first("gaps").alias("gaps"), *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")], F.array_sort(F.collect_list(F.struct("block", "found"))).alias("blocks"))
        .withColumn("_best", joined("blocks"))
        .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "_best.cost", F.col("_best.edits").alias("audit")),
        "conversation-repairs",
    )
    return report, _repaired_turns(found, report)


def _plan(audits: pd.Series) -> pd.Series:
    """The turns that a repair leaves: place, the turn each comes from, edit, and the role that belongs there."""
    plans = []
    for audit in audits:
        sources = accumulate((edit != "I" for edit in audit), initial=-1)
        left = [(source, edit) for source, edit in zip(islice(sources, 1, None), audit, strict=True) if edit != "D"]
        # Pairs follow an optional system turn, so an odd number of turns begins with one.
        odd = len(left) % 2
        plans.append([(at, None if edit == "I" else source, edit, "system" if odd and at == 0 else ("user", "assistant")[(at - odd) % 2]) for at, (source, edit) in enumerate(left)])
    return pd.Series(plans)


def _repaired_turns(found: DataFrame, report: DataFrame) -> DataFrame:
    plan = F.pandas_udf(_plan, "array<struct<place:int,source:int,edit:string,role:string>>")
    planned = report.select(F.col("conv_id").alias("_conv"), F.explode(plan("audit")).alias("_new"))
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("place") == F.col("_new.source"))
    role = F.when(F.col("_new.edit") == "K", F.col("role")).otherwise(F.col("_new.role"))
    return planned.join(found.select("conv_id", "place", "role", "text"), same, "left").select(
        F.col("_conv").alias("conv_id"), F.col("_new.place").alias("place"), role.alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.col("_new.edit").alias("edit")
    )
