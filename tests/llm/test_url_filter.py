"""URL parts and rules against plain Python, and naive Bayes on hosts invented here."""

from __future__ import annotations

import random

from purchaselens.llm.url_filter import RULES, cut_words, filter_urls


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, rest = rest[:end], rest[end:]
    end = min([rest.find(c) for c in "?#" if c in rest], default=len(rest))
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), rest[:end]


def rule_of(host, path):
    fits = [(len(r), r, says) for says, r in RULES for domain, _, rest in [r.partition("/")]
            if (host == domain or host.endswith("." + domain)) and path.startswith("/" + rest)]
    return max(fits)[1:] if fits else (None, None)


def test_parts_and_rules(spark):
    urls = [None, "", "nothing", "http://", "https://A.Example.NET/en/1?x#y", "http://example.net/en", "http://badexample.net/en/",
            "http://net/", "http://net", "x://y.org/fr/://z", "http://a.org/fr/?q=/de/", "http://Example.com/de/", "http://é.com/É#",
            "http://www.example.com/de\n/x", "//a.net/b", "http://a.net?b/c", "http://cheap-pills.com/en/", "http://a b.net/ c"]
    rows = [(i, u, None, "x") for i, u in enumerate(urls * 2)]
    got = {r.page_id: r for r in filter_urls(spark.createDataFrame(rows, "page_id long, url string, html string, host string")).collect()}
    for i, url, *_ in rows:
        host, path = parts(url)
        rule, verdict = rule_of(host, path)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict if rule else got[i].verdict in ("allow", "block")


def test_joined_names_are_cut_and_judged(spark):
    rng = random.Random(1)
    good = ["garden", "history", "school", "music", "river"]
    urls = [f"https://{a}-{b}.com/{p}/{i}" for i in range(20) for a, b in [rng.sample(good, 2)] for p in ("news", "about")]
    urls += [f"https://{a}-{b}.com/win/{i}" for i, (a, b) in enumerate([("super", "casino"), ("cheap", "pills"), ("cheap", "loans")] * 4)]
    new = {"https://supercasino.com/win/": "block", "https://cheapmusic.com/about": "allow", "https://riverschool.com/news": "allow",
           "https://cheappills.com/": "block"}
    rows = [(i, u, "<p>the river school</p>") for i, u in enumerate([*urls, *new])]
    got = {r.page_id: r.verdict for r in filter_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[len(urls) + i] for i in range(4)] == list(new.values())


def test_names_below_a_subdomain_are_judged(spark):
    good = ["garden", "history", "school", "music", "river"]
    urls = [f"https://www.{a}-{b}.com/{i}" for i, (a, b) in enumerate((a, b) for a in good for b in good if a != b)]
    urls += [f"https://www.{a}-{b}.com/{i}" for i, (a, b) in enumerate([("super", "casino"), ("cheap", "pills"), ("quick", "loans")])]
    new = {"https://www.cheappills.com/": "block", "https://m.supercasino.net/": "block", "https://www.shop.quickloans.co.uk/": "block",
           "https://www.riverschool.com/": "allow", "https://m.musicgarden.org/": "allow"}
    rows = [(i, u, "") for i, u in enumerate([*urls, *new])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in filter_urls(pages, rules=()).collect()}
    assert [got[len(urls) + i] for i in range(len(new))] == list(new.values())


def test_words_of_a_name():
    values = {"cheap": -3.0, "pills": -4.0, "pill": -4.0, "s": -9.0, "he": -2.0}
    assert cut_words("cheappills", values, -12.0) == ["cheap", "pills"]
    assert cut_words("qzqz", values, -12.0) == ["qzqz"] and cut_words("", values, -12.0) == []


def test_empty_table(spark):
    assert filter_urls(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
