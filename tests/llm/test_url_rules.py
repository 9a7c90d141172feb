"""Rule lookup against a scan of all rules."""

from __future__ import annotations

import itertools

from eavshift.llm.url_rules import RuleTrie, judge_urls

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"), ("allow", "a.example.org", "/es/x"), ("block", "net", "")]


def _scan(host, path):
    fits = [(len(h + p), h + p, v) for v, h, p in RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits, default=(0, None, None))[1:]


def test_trie_equals_a_scan():
    hosts = ["", "org", "example.org", "a.example.org", "xexample.org", "com", "b.com", "net", "c.net", "org.", ".org"]
    paths = ["", "/", "/es", "/es/", "/es/x", "/es/xy/z", "/en/1", "/en/12/3", "/en/2", "/fr/", "/de/a", "//es/"]
    trie = RuleTrie(RULES)
    for host, path in itertools.product(hosts, paths):
        assert trie.match(host, path) == _scan(host, path), (host, path)


def test_parts_and_verdicts_of_odd_urls(spark):
    urls = [None, "", "no scheme/x", "http://A.Example.org/en/12?q#f", "x://org?q=/es/", "u://b.com://x/de/", "s://com/de/#"]
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    got = [tuple(r)[1:] for r in judge_urls(df, RULES[:5]).select("page_id", "host", "path", "rule", "verdict").orderBy("page_id").collect()]
    assert got == [("", "", None, "allow")] * 3 + [
        ("a.example.org", "/en/12", "example.org/en/1", "block"), ("org", "", None, "allow"),
        ("b.com:", "//x/de/", None, "allow"), ("com", "/de/", "com/de/", "block")]
    assert judge_urls(df.limit(0), RULES).count() == 0
