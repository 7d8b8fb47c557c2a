"""Address filter on addresses made up for the test, some of them malformed."""

import math
from itertools import combinations

from pyspark.sql import functions as F

from userpulse.llm import url_filter

RULES = [("org", "/", "allow"), ("a.org", "/x/", "block"), ("com", "/de/", "block")]


def test_hosts_paths_and_rules(spark):
    cases = {
        "https://WWW.A.org/x/1?q=/x/#y": ("www.a.org", "/x/1", "a.org/x/"),
        "http://a.org/xy": ("a.org", "/xy", "org/"),
        "http://ba.org/x/": ("ba.org", "/x/", "org/"),
        "http://a.org": ("a.org", "", None),
        "http://a.org?x=http://b.com/de/": ("a.org", "", None),
        "//a.org/x/": ("", "", None),
        "ftp://É.com/de/\nb": ("É.com", "/de/\nb", "com/de/"),
        "": ("", "", None),
        "://": ("", "", None),
        "http://" + "a" * 100_000 + "/b": ("a" * 100_000, "/b", None),
        None: ("", "", None),
    }
    urls = spark.createDataFrame([(u, i, "mine") for i, u in enumerate(cases)], "url string, host int, odd string")
    counts = url_filter.page_word_counts(spark.createDataFrame([(None,), ("<p>the cat" + "<a " * 50_000,)], "html string"))
    found = {r["url"]: r for r in url_filter.judge_urls(urls, counts, RULES).collect()}
    assert {u: (r["host"], r["path"], r["rule"]) for u, r in found.items()} == cases
    verdicts = {f"{h}{p}": v for h, p, v in RULES}
    assert all(r["verdict"] == verdicts.get(r["rule"], "allow") and r["odd"] == "mine" for r in found.values())


def test_names_split_into_the_likeliest_words():
    known = {w: math.log(n / 100) for w, n in {"the": 40, "rapist": 1, "therapist": 2, "he": 20, "on": 10, "line": 5, "online": 9, "t": 1}.items()}

    def tried(name):
        found = []
        for k in range(len(name)):
            for cuts in combinations(range(1, len(name)), k):
                parts = [name[a:b] for a, b in zip((0, *cuts), (*cuts, len(name)), strict=True)]
                if all(p in known for p in parts):
                    found.append((sum(known[p] for p in parts), parts))
        return max(found, default=(0, [name]))[1]

    for name in ("therapist", "online", "theonline", "thethe", "hexline", "onthet", "q"):
        assert url_filter.split_name(name, known) == tried(name)


def test_unwanted_names_are_blocked_also_run_together(spark):
    clean = [f"http://{a}{b}.net/news/{n}" for n, (a, b) in enumerate((a, b) for a in ("garden", "river", "stone", "paper") for b in ("house", "works", "club", "market"))]
    unwanted = ["http://www.luckycasino.net/a", "http://lucky-poker.net/b", "https://cheappills.com/c"]
    html = "<h1>Lucky garden</h1> river stone paper house works club market cheap pills casino windows"
    urls = spark.createDataFrame([(u,) for u in [*clean, *unwanted, "http://windowshouse.net/"]], "url string")
    counts = url_filter.page_word_counts(spark.createDataFrame([(html,)], "html string"))
    rows = {r["url"]: r for r in url_filter.judge_urls(urls, counts, []).collect()}
    assert {u for u, r in rows.items() if r["verdict"] == "block"} == set(unwanted)
    assert rows[unwanted[2]]["host_words"] == ["cheap", "pills", "com"]


def test_no_addresses(spark):
    empty = spark.createDataFrame([], "url string, html string")
    assert url_filter.judge_urls(empty, url_filter.page_word_counts(empty), RULES).isEmpty()
