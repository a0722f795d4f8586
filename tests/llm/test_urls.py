"""Verdicts against a plain statement of the rules."""

import numpy as np

from cardledger.llm import urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")]


def test_rules_and_list(spark):
    wanted = {
        "https://www.Example.com/en/1#top": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://blog.example.com/en/1?x=/es/": ("blog.example.com", "/en/1", "example.com/en/", "block"),
        "https://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "https://example.com": ("example.com", "", None, "allow"),
        "http://a.net/es/2": ("a.net", "/es/2", "net/es/", "block"),
        "http://a.net/en/2": ("a.net", "/en/2", None, "allow"),
        "http://bad.org/x/?utm_source=f&b=1#y": ("bad.org", "/x/", None, "block"),
        "http://bad.org/x": ("bad.org", "/x", None, "allow"),
        "http://bad.org?q": ("bad.org", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(wanted)], "page_id long, url string, host string")
    blocked = spark.createDataFrame([("https://BAD.org/x?b=1", 1), ("https://BAD.org/x?b=1", 1), (None, 1), ("http://a.com/z", 1)], "url string, hit int")
    found = [(r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, RULES, blocked).orderBy("page_id").collect()]
    assert found == list(wanted.values())
    assert urls.judge_urls(pages.limit(0), [], blocked.limit(0)).count() == 0
    assert {r.verdict for r in urls.judge_urls(pages, [], blocked.limit(0)).collect()} == {"allow"}


def test_filter_holds_every_key_and_few_others(spark):
    rng = np.random.default_rng(5)
    keys = rng.integers(-(2**63), 2**63 - 1, size=(20_000, 2))
    frame = spark.createDataFrame(keys[:10_000].tolist(), "h long, bits long")
    table = urls.build_filter(frame, 10_000)
    held = urls.may_contain(table, keys[:, 0], keys[:, 1])
    assert held[:10_000].all() and held[10_000:].mean() < 0.01
