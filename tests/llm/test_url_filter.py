"""Rules against a plain Python statement, and what trees learn on pages that they haven't seen."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cellarsync.llm.url_filter import Rule, filter_urls

RULES = [Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"), Rule("block", "net", "/es/")]


def expected(url):
    rest = (url or "").partition("://")[2]
    cut = min([i for i in (rest.find(c) for c in "/?#") if i >= 0], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
    path = rest[cut:]
    path = path[:min([i for i in (path.find(c) for c in "?#") if i >= 0], default=len(path))]
    fits = [r for r in RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_rules_match_plain_python(spark):
    draw = random.Random(2)
    parts = ["http", "://", "/", "?", "#", "EXAMPLE.com", "www.", ".", "a", "net", "/en/", "/es/x", "É", "\n", "1%20", " "]
    urls = ["".join(draw.choices(parts, k=draw.randrange(9))) for _ in range(600)]
    urls += [f"https://{h}{p}" for h in ("com", "xcom", "example.com", "www.example.com", "m.www.example.com", "b.net", "net")
             for p in ("", "/", "/en/1?a=/es/", "/es/", "/en#x")] + [None, "", "http://" + "x/1?" * 50_000]
    pages = spark.createDataFrame([(i, u, "other", 1.0, "x") for i, u in enumerate(urls)],
                                  "page_id long, url string, host string, features double, label string")
    found = filter_urls(pages, RULES, trees=2).collect()
    assert len(found) == len(urls)
    for r in found:
        host, path, rule, verdict = expected(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule), urls[r.page_id]
        assert r.verdict == verdict if rule else r.verdict in ("allow", "block")


def test_trees_learn_from_labels(spark):
    draw = random.Random(3)
    pages = []
    for i in range(3000):
        bad = draw.random() < 0.4
        path = "/".join("".join(draw.choices("0123456789" if bad else "abcdefgh", k=6)) for _ in range(1 + 3 * bad))
        pages.append((i, f"http://site{draw.randrange(50)}.org/{path}", None if i % 3 == 0 else bad, bad))
    docs = spark.createDataFrame(pages, "page_id long, url string, known boolean, bad boolean")
    found = filter_urls(docs, [Rule("allow", "site7.org")], blocked=F.col("known"), trees=5)
    held_out = found.where("rule IS NULL").join(docs.where("known IS NULL").select("page_id", "bad"), "page_id").collect()
    assert len(held_out) > 900 and sum((r.verdict == "block") == r.bad for r in held_out) > 0.98 * len(held_out)
    assert {r.verdict for r in found.where("rule IS NOT NULL").collect()} == {"allow"}


def test_without_labels_pages_are_allowed(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x"), (1, None), (None, "http://b.com/")], "page_id long, url string")
    assert [tuple(r)[4:] for r in filter_urls(pages, []).collect()] == [("allow", 0.0)] * 3
    assert {r.verdict for r in filter_urls(pages, [Rule("block", "com")]).collect()} == {"block"}
    assert filter_urls(pages.limit(0), RULES).count() == 0
