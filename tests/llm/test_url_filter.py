"""Verdicts on web addresses made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from demandcast.llm import url_filter


def judged(spark, urls, **settings):
    df = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "i int, url string")
    url = F.col("url")
    return [
        (r.h, r.p, r.v.rule, r.v.verdict, r.v.terms)
        for r in df.select("i", url_filter.host(url).alias("h"), url_filter.path(url).alias("p"), url_filter.url_verdict(url, **settings).alias("v")).orderBy("i").collect()
    ]


def test_hosts_paths_and_rules(spark):
    urls = {
        "http://A.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "https://myexample.com/de/": ("myexample.com", "/de/", None, "allow"),
        "https://m.example.com/de/1": ("m.example.com", "/de/1", "example.com/de/", "block"),
        "x://org/fr/?a": ("org", "/fr/", "org/fr/", "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net?q=/b": ("a.net", "", None, "allow"),
        "a\nb://c.net#x://d": ("c.net", "", None, "allow"),
        "a://b://c/d": ("b:", "//c/d", None, "allow"),
        "example.net/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert [row[:4] for row in judged(spark, list(urls))] == list(urls.values())


def test_terms_count_once_and_only_as_words(spark):
    vocabulary = {"worst": 2, "bad": 1, "poor": 1, "bad-poor": 0}
    urls = ["a://worst.com/", "a://worsted.com/worst1", "a://bad.com/bad/bad", "a://bad-poor.com", "a://badpoor.com/", "a://x/%42AD/poor", "a://x/" + "bad" * 100_000]
    got = judged(spark, urls, rules={}, vocabulary=vocabulary)
    assert [(row[3], row[4]) for row in got] == [
        ("block", ["worst"]), ("block", ["worst"]), ("allow", ["bad"]), ("block", ["bad", "bad-poor", "poor"]), ("allow", []),
        ("block", ["bad", "poor"]), ("allow", []),
    ]


def test_dropping_keeps_all_columns(spark):
    df = spark.createDataFrame([("http://casino.org/", 1), ("http://essex.org/", 2), (None, None)], "url string, verdict int")
    kept = url_filter.drop_blocked(df)
    assert kept.columns == df.columns and [r.verdict for r in kept.collect()] == [2, None]
