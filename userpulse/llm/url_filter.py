"""Which web addresses to allow: rules for known sites, and a classifier for all others.

Names of hosts often run words together. They are split by the most likely sequence of
words (Viterbi), with each word as likely as the share of pages that use it. A multinomial
naive Bayes classifier then weighs the words of host and path. It learns from the hosts
themselves: those that name an unwanted topic are its examples of what to block, so it also
finds words that go along with the listed ones.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userpulse.llm.tables import LOWER, UPPER, carried, stored

# Words that tell an unwanted site by its name: adult content, gambling, dubious medicine and
# loans, advertising networks, and stolen or harmful software.
UNWANTED = (
    "adult porn porno sex sexy xxx nude escort erotic "
    "casino casinos poker bet bets betting gambling slots roulette jackpot lottery "
    "pill pills pharmacy viagra cialis loan loans payday "
    "ads adserver advert adverts doubleclick tracker clickbait spam "
    "warez crack cracks keygen torrent torrents malware phishing"
).split()
# The share of listed words among those of an unwanted address, before any is seen.
LISTED_SHARE = 0.2
# How many words a kind of host must show to weigh as much as all hosts together do.
COMMON_WORDS = 20
# Words are counted in this many buckets, by hash: the size of the classifier, whatever the corpus.
BUCKETS = 1 << 18
# A host name has at most 253 characters; anything longer is not one, and is not split.
LONGEST_HOST, LONGEST_WORD = 253, 24
ADDED = ["host", "path", "rule", "verdict", "odds", "host_words"]
_NO_WORD = r"[^\p{L}\p{N}]+"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both are empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    whole = r"^([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(rest, whole, 1), UPPER, LOWER), F.regexp_extract(rest, whole, 2)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest of the ``rules`` (host, start of the path, verdict) that fits, as (rule, verdict), or null.

    A rule also fits the subdomains of its host.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for of, start, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = ((host == of) | host.endswith(f".{of}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(of + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def page_words(html: Column) -> Column:
    """The different words of a page in lower case, without its markup."""
    plain = F.regexp_replace(F.coalesce(html, F.lit("")), "<[^<>]*>", " ")
    return F.array_distinct(F.split(F.lower(plain), _NO_WORD))


def _pieces(host: Column) -> Column:
    """All parts of a host's names that could be words."""
    names = F.filter(F.split(host, _NO_WORD), lambda n: F.length(n) > 0)
    ends = lambda name, start: F.transform(F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length(name) - start + 1)), lambda size: F.substr(name, start, size))
    return F.array_distinct(F.flatten(F.flatten(F.transform(names, lambda name: F.transform(F.sequence(F.lit(1), F.length(name)), lambda start: ends(name, start))))))


def split_name(name: str, known: dict[str, float]) -> list[str]:
    """The most likely words of a name by their log probabilities; a name that known words can't spell stays whole."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        starts = [start for start in range(max(0, end - LONGEST_WORD), end) if name[start:end] in known]
        best.append(max(((best[start][0] + known[name[start:end]], start) for start in starts), default=(-math.inf, end)))
    if best[-1][0] == -math.inf:
        return [name]
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def page_word_counts(pages: DataFrame) -> DataFrame:
    """(word, pages): how many pages of ``pages`` (html) use each word, the listed ones at least once."""
    listed = pages.sparkSession.createDataFrame([(w,) for w in UNWANTED], "word string")
    used = pages.select(F.explode(page_words(F.col("html"))).alias("word")).where(F.length("word").between(1, LONGEST_WORD))
    return used.unionByName(listed).groupBy("word").agg(F.count(F.lit(1)).alias("pages"))


def split_hosts(hosts: DataFrame, counts: DataFrame) -> DataFrame:
    """(host, host_words) for each host of ``hosts``, which has no repeats, by the words of ``counts``.

    Only the words that a host could hold are joined to it.
    """
    pieces = hosts.where(F.length("host") <= LONGEST_HOST).select("host", F.explode(_pieces(F.col("host"))).alias("word"))
    known = pieces.join(counts, "word").groupBy("host").agg(F.collect_list(F.struct("word", "pages")).alias("known"))
    uses = counts.agg(F.sum("pages")).first()[0]

    def split(names: pd.Series, known: pd.Series) -> pd.Series:
        likely = [{k["word"]: math.log(k["pages"] / uses) for k in (row if row is not None else ())} for row in known]
        return pd.Series([[word for name in row for word in split_name(name, words)] for row, words in zip(names, likely, strict=True)])

    names = F.filter(F.split("host", _NO_WORD), lambda n: F.length(n) > 0)
    return hosts.join(known, "host", "left").select("host", F.pandas_udf(split, "array<string>")(names, "known").alias("host_words"))


def _buckets(words: Column) -> Column:
    return F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))


def train(sites: DataFrame) -> tuple[np.ndarray, float]:
    """What each bucket of words adds to the log odds that an address is unwanted, and the odds to start from.

    ``sites`` (host, host_words, path_words) has a row for each address. Every host counts
    once with each of its words, however many pages it has.
    """
    unwanted = F.arrays_overlap("host_words", F.array(*map(F.lit, UNWANTED))).alias("unwanted")
    seen = sites.select("host", unwanted, F.explode(_buckets(F.concat("host_words", "path_words"))).alias("bucket")).distinct()
    # At most one row for each bucket.
    rows = seen.groupBy("bucket").agg(F.count_if("unwanted").alias("blocked"), F.count_if(~F.col("unwanted")).alias("allowed")).toPandas()
    hosts = sites.select("host", unwanted).distinct().agg(F.count_if("unwanted"), F.count_if(~F.col("unwanted"))).first()
    listed = sites.sparkSession.range(1).select(F.explode(_buckets(F.array(*map(F.lit, UNWANTED)))).alias("bucket")).toPandas()["bucket"]
    counts = np.zeros((2, BUCKETS))
    counts[:, rows["bucket"]] = rows["blocked"], rows["allowed"]
    # Words are as likely as on all hosts until a kind's own hosts say otherwise.
    usual = (counts.sum(0) + 1 / BUCKETS) / (counts.sum() + 1)
    blocked, allowed = (counts + COMMON_WORDS * usual) / (counts.sum(1, keepdims=True) + COMMON_WORDS)
    blocked = (1 - LISTED_SHARE) * blocked + LISTED_SHARE * np.bincount(listed, minlength=BUCKETS) / len(UNWANTED)
    return np.log(blocked / allowed), math.log((hosts[0] + 1) / (hosts[1] + 1))


def judge_urls(urls: DataFrame, counts: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Add host, path, rule, verdict, odds and host_words to every row of ``urls`` (url).

    ``verdict`` is allow or block: that of the longest rule that fits, or else of the
    classifier, which blocks if ``odds``, the log odds that the address is unwanted, are above
    0. ``counts`` are the words that names may consist of, see :func:`page_word_counts`. A
    null address and one without ``://`` have an empty host and path. Other columns stay; those
    with the names of added ones are replaced.
    """
    host, path = split_url(F.col("url"))
    rows = stored(urls.select(carried(urls, ADDED).alias("_row"), host.alias("host"), path.alias("path")), "split-addresses")
    words = split_hosts(rows.select("host").distinct(), counts)
    in_path = F.filter(F.split(F.lower("path"), _NO_WORD), lambda w: (F.length(w) > 0) & ~w.rlike(r"^\p{N}+$"))
    sites = stored(rows.join(words, "host").withColumn("path_words", in_path), "addresses")
    weights, start = train(sites)

    @F.arrow_udf("double")
    def odds(buckets: pa.Array) -> pa.Array:
        of = buckets.value_parent_indices().to_numpy()
        return pa.array(start + np.bincount(of, weights[buckets.flatten().to_numpy()], len(buckets)))

    judged = sites.withColumn("odds", odds(_buckets(F.concat("host_words", "path_words")))).withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce("_rule.verdict", F.when(F.col("odds") > 0, "block").otherwise("allow"))
    kept = [F.col(f"_row.`{c}`") for c in urls.columns if c.lower() not in ADDED]
    return judged.select(*kept, "host", "path", "_rule.rule", verdict.alias("verdict"), "odds", "host_words")
