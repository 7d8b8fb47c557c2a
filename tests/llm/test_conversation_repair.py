"""Conversation repair against a search over all edits. All turns are made up for the tests."""

import random
import re

from userpulse.llm import conversation_repair as repair

ROLE = {"system": "s", "user": "u", "assistant": "a"}


def cheapest(turns, at=""):
    """Cost and edits by trying every edit at every turn: (role initial, fault) each."""
    options = [(0, "")] if not turns and at in ("", "a") else []
    def insertions(at, rest):
        # More than two insertions in a row never help.
        for inserted in range(3):
            yield inserted, at
            at = {"": "u", "s": "u", "a": "u", "u": "a"}[at]
    for inserted, role in insertions(at, turns):
        if not turns:
            if role in ("", "a"):
                options.append((3 * inserted, "I" * inserted))
            continue
        (initial, fault), rest = turns[0], turns[1:]
        ways = [(4, "D", role)]
        if fault not in ("blank", "duplicate"):
            extra, following = 3 * (fault == "truncated"), {"": "u", "s": "u", "a": "u", "u": "a"}[role]
            ways.append((extra, "K", following) if initial == following else (extra + 3, "R", following))
            if role == "" and initial == "s" and not inserted:
                ways.append((extra, "K", "s"))
        for cost, edit, then in ways:
            after = cheapest(rest, then)
            options.append((3 * inserted + cost + after[0], "I" * inserted + edit + after[1]))
    return min(options)


def test_cheapest_edits_equal_a_full_search():
    rand = random.Random(5)
    for _ in range(150):
        turns = [(rand.choice("suuaao"), rand.choice([None, None, None, "truncated", "blank"])) for _ in range(rand.randint(0, 5))]
        letters = "".join("x" if f == "blank" else r.upper() if f else r for r, f in turns)
        want = cheapest(turns)
        assert min(repair.cheapest_edits(letters, "", last) for last in ("", "a") if repair.cheapest_edits(letters, "", last)) == want, letters
        pairs = [(b, l) for b in repair.NEXT for l in repair.NEXT]
        for size in (1, 2, 3):
            blocks = [letters[i : i + size] for i in range(0, len(letters), size)]
            found = [{(b, l): e for b, l in pairs if (e := repair.cheapest_edits(block, b, l))} for block in blocks]
            assert repair.join_blocks(found) == want, (letters, size)


def test_repaired_turns_follow_the_grammar(spark):
    rand = random.Random(6)
    rows = [(c, t, rand.choice([None, "user", "assistant", "system", "tool"]), rand.choice(["Fine.", f"Text {t}!", "cut off", " \n", None]), 1) for c in (None, 1, 2, 3) for t in range(9)]
    rows += [(9, t, ["user", "assistant"][t % 2 ^ (t > 150)], f"Turn {t}.", 1) for t in range(300)]
    rows += [(10, 0, "user", "  ", 1), (11, None, "user", "Hello.", 1), (11, None, "assistant", "Hi.", 1), (11, 5, "assistant", "Hi.", 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int").repartition(5)
    report, repaired = repair.repair_conversations(turns)
    reports = {r["conv_id"]: r for r in report.collect()}
    assert set(reports) == {None, 1, 2, 3, 9, 10, 11}
    kept = {c: [] for c in reports}
    for r in sorted(repaired.collect(), key=lambda r: r["place"]):
        kept[r["conv_id"]].append((r["role"], r["text"], r["edit"]))
    for conv, found in kept.items():
        assert re.fullmatch("(s?(ua)+)?", "".join(ROLE[r] for r, _, _ in found))
        assert "".join(e for _, _, e in found) == reports[conv]["audit"].replace("D", "")
        assert all(text == "" for _, text, edit in found if edit == "I")
    # The order turns over once, at a user turn that follows another one.
    assert (reports[9]["cost"], reports[9]["illegal"], reports[9]["audit"].count("K")) == (6, 1, 300)
    assert (reports[10]["audit"], reports[10]["cost"], reports[10]["gaps"]) == ("D", 4, 0)
    # User and assistant turns without a number come in order of their roles.
    assert (reports[11]["duplicate"], reports[11]["gaps"]) == (1, 0)


def test_no_conversations(spark):
    report, repaired = repair.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.isEmpty() and repaired.isEmpty()
