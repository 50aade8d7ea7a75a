"""URL filter: allow and block rules first, then naive Bayes over the words of host and path.

Hosts often run words together ("cheappills"). A host's parts are cut into words
by a unigram Viterbi search: the word frequencies come from the pages' visible
text and from hosts that separate their words, and only substrings of the hosts
are looked up. Multinomial naive Bayes then learns which words go with unwanted
hosts, from hosts that hold one of a few given words, and judges every URL that
no rule fits.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purchaselens.session import materialize

RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

#: Words that mark a host as unwanted: gambling, medicine and loan offers, adult sites, advertising and tracking.
UNWANTED = ("casino", "poker", "bet", "bets", "betting", "slots", "jackpot", "lottery", "pills", "viagra", "cialis", "pharmacy",
            "loan", "loans", "payday", "porn", "xxx", "sex", "escort", "ads", "adserver", "track", "tracker", "tracking",
            "clicks", "popunder", "warez", "torrent", "replica")

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without ``://``."""
    return F.translate(_after_scheme(url, r"^([^/?#]*)"), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return _after_scheme(url, r"^[^/?#]*([^?#]*)")


def _after_scheme(url: Column, pattern: str) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.regexp_extract(F.substring(url, at + 3, F.length(url)), pattern, 1)).otherwise("")


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule ``host/path`` that fits, and its verdict; both null if none does.

    A rule fits its host and all subdomains when the path starts with the rule's.
    """
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        text, verdict = F.when(fits, rule).otherwise(text), F.when(fits, says).otherwise(verdict)
    return text, verdict


def word_counts(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """(word, n): words of the pages' visible text, and the parts of (host) rows that separate their words."""
    visible = F.lower(F.regexp_replace(F.coalesce("html", F.lit("")), r"(?s)<(script|style).*?</\1>|<[^>]*>", " "))
    shown = pages.select(F.explode(F.split(visible, "[^a-z]+")).alias("word"))
    named = hosts.where(F.col("host").contains("-")).select(F.explode(F.split("host", "[^a-z]+")).alias("word"))
    return shown.unionByName(named).where("length(word) > 1").groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def cut_words(part: str, values: dict[str, float], unknown: float) -> list[str]:
    """The most probable words of a name; a substring without a value costs ``unknown`` and more for each letter."""
    best, back = [0.0], [0]
    longest = max(map(len, values), default=1)
    for end in range(1, len(part) + 1):
        options = [(best[i] + values.get(part[i:end], unknown - math.log(10) * (end - i)), i) for i in range(max(0, end - longest), end)]
        # A name without known words stays whole.
        options.append((unknown - math.log(10) * end, 0))
        value, start = max(options)
        best.append(value)
        back.append(start)
    words, end = [], len(part)
    while end:
        words.append(part[back[end]:end])
        end = back[end]
    return words[::-1]


def host_words(hosts: DataFrame, counts: DataFrame, longest: int = 20) -> DataFrame:
    """(host, token) for the words of each distinct host.

    All labels count: a site's own name can stand at any depth, and endings such as ``.casino`` are words too.
    Words of up to ``longest`` letters are looked for.
    """
    parts = hosts.withColumn("part", F.explode(F.split("host", "[^a-z]+"))).where("part != ''").select("host", "part")
    names = parts.select("part").distinct()
    spots = names.select("part", F.explode(F.sequence(F.lit(1), F.length("part"))).alias("at"))
    pieces = spots.select("part", F.explode(F.transform(
        F.sequence(F.lit(1), F.least(F.lit(longest), F.length("part") - F.col("at") + 1)),
        lambda n: F.substring("part", F.col("at"), n))).alias("word")).distinct()
    total = float(counts.agg(F.sum("n").alias("n")).first()["n"] or 1)
    found = pieces.join(counts, "word").groupBy("part").agg(F.collect_list(F.struct("word", "n")).alias("found"))

    def solve(frames):
        for frame in frames:
            words = [cut_words(part, {r["word"]: math.log(r["n"] / total) for r in (found if found is not None else [])},
                               math.log(1 / total)) for part, found in zip(frame["part"], frame["found"])]
            yield pd.DataFrame({"part": frame["part"], "words": words})

    solved = names.join(found, "part", "left").mapInPandas(solve, "part string, words array<string>")
    return parts.join(solved, "part").select("host", F.explode("words").alias("token")).distinct()


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, unwanted: Sequence[str] = UNWANTED) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) per row of (page_id, url, html).

    ``verdict`` is allow or block: that of the longest fitting rule, else block
    where ``score``, the log odds of being unwanted, is above 0. A URL without a
    host has no tokens and gets the share of unwanted hosts alone. Repeated rows
    are judged each; other columns are ignored.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    hosts = materialize(urls.where("host != ''").select("host").distinct())
    words = materialize(host_words(hosts, materialize(word_counts(pages, hosts))))
    bad = words.where(F.col("token").isin(*unwanted)).select("host").distinct().withColumn("bad", F.lit(1))
    # Each host counts a token once, however many of its pages hold it.
    tokens = F.array_remove(F.array_distinct(F.split(F.lower("path"), "[^a-z]+")), "")
    in_path = urls.where("host != ''").select("host", F.explode(tokens).alias("token")).distinct()
    every = words.select("host", F.concat(F.lit("host "), "token").alias("token")).unionByName(
        in_path.select("host", F.concat(F.lit("path "), "token").alias("token")))
    seen = every.join(bad, "host", "left").groupBy("token").agg(
        F.count("bad").alias("bad"), (F.count(F.lit(1)) - F.count("bad")).alias("good"))
    seen = materialize(seen)
    sums = seen.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("bad", "good")], F.count(F.lit(1)).alias("n")).first()
    n_hosts, n_bad = hosts.count(), bad.count()
    odds = F.log((F.col("bad") + 1) / (sums["bad"] + sums["n"] + 1)) - F.log((F.col("good") + 1) / (sums["good"] + sums["n"] + 1))
    weights = seen.select("token", odds.alias("weight"))
    prior = math.log((n_bad + 1) / (n_hosts - n_bad + 1))
    by_host = (words.select("host", F.concat(F.lit("host "), "token").alias("token")).join(weights, "token")
               .groupBy("host").agg(F.sum("weight").alias("of_host")))
    paths = urls.select("path").distinct()
    by_path = (paths.select("path", F.explode(F.transform(tokens, lambda t: F.concat(F.lit("path "), t))).alias("token"))
               .join(weights, "token").groupBy("path").agg(F.sum("weight").alias("of_path")))
    judged = urls.join(by_host, "host", "left").join(by_path, "path", "left")
    score = reduce(lambda a, b: a + b, [F.coalesce(c, F.lit(0.0)) for c in ("of_host", "of_path")], F.lit(prior))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    return judged.select("page_id", "host", "path", rule.alias("rule"),
                         F.coalesce(verdict, F.when(score > 0, "block").otherwise("allow")).alias("verdict"), score.alias("score"))


def judged_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule and verdict for the URL of every page."""
    return filter_urls(spark.read.parquet(f"{source_dir}/pages.parquet"))
