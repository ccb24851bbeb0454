from urllib.parse import urlsplit

import pytest

from ledgerlake.llm import url_filter

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}


@pytest.fixture(scope="module")
def model(spark):
    return url_filter.train(url_filter.seed_urls(spark))


def judged(spark, model, urls, rules=RULES):
    rows = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    return {r.page_id: r for r in url_filter.judge_urls(rows, rules, model).collect()}


def test_longest_rule_wins_on_hosts_and_their_subdomains(spark, model):
    urls = ["http://shop.com/a", "http://EXAMPLE.com/en/1", "http://a.example.com/en/?q", "https://www.example.com/en/x#y",
            "http://myexample.com/en/", "http://b.net/es/7", "http://b.net/ES/7", "http://com/", "http://shop.com"]
    got = judged(spark, model, urls)
    assert [got[i].rule for i in range(9)] == [
        "com/", "example.com/en/", "example.com/en/", "www.example.com/en/", "com/", "net/es/", None, "com/", None]
    assert [got[i].verdict for i in range(6)] == ["allow", "block", "block", "allow", "allow", "block"]


def test_host_and_path_match_the_standard_library(spark, model):
    urls = ["http://Www.A.org/x/y?q=1#z", "https://b.org", "ftp://c.org#frag", "http://d.org?q=/no", "http://e.org/a://b"]
    got = judged(spark, model, urls)
    for i, u in enumerate(urls):
        assert (got[i].host, got[i].path) == (urlsplit(u).netloc.lower(), urlsplit(u).path)


def test_odd_urls_have_empty_parts(spark, model):
    got = judged(spark, model, [None, "", "mailto:someone", "://"])
    assert {(r.host, r.path, r.rule) for r in got.values()} == {("", "", None)}
    assert {r.verdict for r in got.values()} == {"allow"}


def test_unseen_names_are_judged_by_their_ngrams(spark, model):
    bad = ["https://grand-casino.example.org/en/4", "http://best-pills.example.net/x", "http://www.adult-site.example.org/de/1"]
    good = ["https://gardening.example.org/en/4", "http://poetry.example.net/x", "http://www.bakery.example.org/de/1"]
    got = judged(spark, model, bad + good, rules={})
    assert [got[i].verdict for i in range(6)] == ["block"] * 3 + ["allow"] * 3


def test_empty_table(spark, model):
    assert judged(spark, model, []) == {}
