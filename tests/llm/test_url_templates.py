"""URL parts and rules against plain string handling, templates on hosts with known habits."""

import random

from tessera.llm.url_templates import RULES, judge_urls

SCHEMA = "page_id bigint, url string, host string, path string, template string, pages int"  # with clashing names


def plain_parts(url):
    head, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    return host, rest[end:].split("?")[0].split("#")[0]


def plain_rule(host, path):
    fits = [r for r in RULES if (host == r.partition("/")[0] or host.endswith("." + r.partition("/")[0])) and path.startswith("/" + r.partition("/")[2])]
    return max(fits, key=len, default=None)


def judged(spark, urls, rules=RULES):
    rows = [(i, u, "x", "y", "z", 1) for i, u in enumerate(urls)]
    return {r["page_id"]: r for r in judge_urls(spark.createDataFrame(rows, SCHEMA), rules).collect()}


def test_parts_and_rules(spark):
    urls = [None, "", "no host", "http://", "HTTP://A.Example.ORG/en/1?x=/de/", "https://example.org/en/2#a/b", "https://example.org/es/", "http://xexample.org/es/5",
            "x://y://example.com/fr/1", "http://shop.com/de/1", "http://com/de/1", "http://telecom/de/1", "http://a.com?u=http://b.org/", "http://a.org",
            "http://É.Org/\nen/1", "//example.org/en/", "http://a.com/" + "deep/" * 500, "http://a.com//de//1", "http://a.com/de/"] * 2
    found = judged(spark, urls)
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        host, path = plain_parts(url)
        rule = plain_rule(host, path)
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == (host, path, rule), url
        assert found[i]["verdict"] == RULES[rule] if rule else found[i]["verdict"] in ("allow", "block")


def test_templates_learn_from_decided_pages(spark):
    rng = random.Random(1)
    rules = {"a.com/shop/x": "block", "a.com/news/x": "allow", "a.com/blog/x": "allow"}
    urls = [f"http://a.com/{part}/{mark}{rng.choice('abcdefgh')}{rng.choice('klmnop')}{i}" for i in range(200) for part in ("shop", "news", "blog") for mark in "xy"]
    urls += [f"http://b.net/shop/{i}" for i in range(40)] + [f"http://b.net/news/{i}" for i in range(40)]
    found = judged(spark, urls, rules)
    for i, url in enumerate(urls):
        assert found[i]["verdict"] == ("block" if "/shop/" in url else "allow"), url
    assert {found[i]["template"] for i in range(1200)} == {"/shop/*", "/blog|news/*"}


def test_slugs_become_wildcards(spark):
    words = ["red", "blue", "green", "old", "new", "big", "small", "fast", "slow", "cold"]
    urls = [f"http://a.org/posts/{a}-{b}-{c}" for a in words for b in words for c in words]
    assert {r["template"] for r in judged(spark, urls).values()} == {"/posts/*"}


def test_no_pages_and_no_rules(spark):
    assert judged(spark, []) == {}
    assert judged(spark, ["http://a.org/x"], {})[0]["verdict"] == "allow"
