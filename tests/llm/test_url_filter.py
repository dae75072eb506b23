"""URL rules, path templates and what they reject; all URLs are made up for the tests."""

from __future__ import annotations

from starboard.llm.url_filter import judge_urls

RULES = [("allow", "com", "/"), ("block", "shop.com", "/en/"), ("allow", "www.shop.com", "/en/")]


def judged(spark, urls, rules=RULES, label=None):
    schema = "page_id long, url string, label boolean, host string, verdict string"
    rows = [(i, url, known, "extra", "more") for i, (url, known) in enumerate(urls)]
    return {r["page_id"]: r for r in judge_urls(spark.createDataFrame(rows, schema), rules, label).collect()}


def test_the_longest_rule_that_fits_decides(spark):
    cases = [  # url, host, path, rule, verdict
        ("https://shop.com/en/1?x#y", "shop.com", "/en/1", "shop.com/en/", "block"),
        ("https://M.Shop.COM/en/1", "m.shop.com", "/en/1", "shop.com/en/", "block"),
        ("http://www.shop.com/en/", "www.shop.com", "/en/", "www.shop.com/en/", "allow"),
        ("http://shop.com/EN/1", "shop.com", "/EN/1", "com/", "allow"),
        ("http://workshop.com/en/1", "workshop.com", "/en/1", "com/", "allow"),
        ("http://shop.com", "shop.com", "", None, "allow"),
        ("http://shop.com?to=http://a.b/c", "shop.com", "", None, "allow"),
        ("x://y://z/://", "y:", "//z/://", None, "allow"),
        ("shop.com/en/1", "", "", None, "allow"),
        ("://", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    found = judged(spark, [(c[0], None) for c in cases])
    assert [(c[0], *(found[i][k] for k in ("host", "path", "rule", "verdict"))) for i, c in enumerate(cases)] == cases


def test_few_labels_decide_about_a_template(spark):
    # a third of the profile pages is known to be bad; articles are known to be good or not known at all
    urls = [(f"http://forum.org/user/{i}/about", False if i % 3 == 0 else None) for i in range(60)]
    urls += [(f"http://forum.org/news/{i}", True if i % 2 else None) for i in range(60)]
    urls += [(f"http://forum.org/help/{i}", None) for i in range(20)]
    found = judged(spark, urls, label="label")
    assert {found[i]["verdict"] for i in range(60)} == {"block"}
    assert {found[i]["template"] for i in range(60)} == {"/user/*/about"}
    assert {found[i]["verdict"] for i in range(60, 140)} == {"allow"}


def test_similar_siblings_share_their_evidence(spark):
    # one bad page says little about a branch, and much together with its siblings
    urls = [(f"http://a.net/{tag}/{i}", False if i == 0 else None) for tag in "bcdefghijklm" for i in range(8)]
    urls += [(f"http://a.net/z/{i}", True) for i in range(150)]
    found = judged(spark, urls, [], "label")
    assert {r["verdict"] for r in found.values() if r["path"].startswith("/z/")} == {"allow"}
    lone = judged(spark, [(f"http://a.net/b/{i}", False if i == 0 else None) for i in range(8)], [], "label")
    assert {r["verdict"] for r in lone.values()} == {"allow"}


def test_pages_without_evidence_follow_their_host(spark):
    rules = [("block", "net", "/ads/")]
    urls = [(f"http://{host}.net/{part}/{i}", None) for host, bad in (("x", 90), ("y", 10))
            for part, n in (("ads", bad), ("pages", 100 - bad)) for i in range(n)]
    found = judged(spark, urls, rules)
    assert {(r["host"], r["verdict"]) for r in found.values() if r["rule"] is None} == {("x.net", "block"), ("y.net", "allow")}


def test_no_urls(spark):
    assert judged(spark, []) == {}
