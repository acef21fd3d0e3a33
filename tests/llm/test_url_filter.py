"""Verdicts on made-up addresses."""

from __future__ import annotations

from flowlab.llm.url_filter import judge_pages


def test_verdicts(spark, workspace):
    urls = {"https://WWW.Example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"), "http://m.example.com/en/?q": ("m.example.com", "/en/", "example.com/en/", "block"),
            "http://a.net/es/1#x": ("a.net", "/es/1", "net/es/", "block"), "http://notnet/es/": ("notnet", "/es/", None, "allow"), "http://x.com": ("x.com", "", None, "allow"),
            "http://x.com/": ("x.com", "/", "com/", "allow"), None: ("", "", None, "allow"), "no address": ("", "", None, "allow"),
            "http://shop.pills.org/p/9": ("shop.pills.org", "/p/9", None, "block"), "http://pills.com/a": ("pills.com", "/a", "com/", "allow")}
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, token string")
    labelled = [(f"http://{'pills' if i % 3 else 'garden'}.org/{i}", i % 3 > 0) for i in range(60)] + [(None, True), ("http://a.org/", None)]
    got = judge_pages(pages.unionAll(pages), spark.createDataFrame(labelled, "url string, bad boolean"), workspace).collect()
    assert len(got) == 2 * len(urls)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == list(urls.values())[r.page_id]
    none = spark.createDataFrame([], "url string, bad boolean")
    assert judge_pages(pages.limit(0), none, workspace.__class__(spark, "none")).count() == 0
