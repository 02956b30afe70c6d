"""Parts of URLs, rules and the trained filter on made-up URLs."""

from pyspark.sql import functions as F
from riskloom.llm import urls

PARTS = {
    "https://News.Example.COM/En/1?q=/a#b": ("news.example.com", "/En/1"), "http://a.b": ("a.b", ""), "//a.b/c": ("", ""),
    "x://": ("", ""), "": ("", ""), None: ("", ""), "http://a.b?c=http://d.e/f": ("a.b", ""), "ftp://É.b#/x": ("É.b", ""),
    "http://a\n.b/c\nd?e": ("a\n.b", "/c\nd"), "a://b://c/d": ("b:", "//c/d"),
}


def test_host_and_path(spark):
    rows = spark.createDataFrame([(u, "extra") for u in PARTS], "url string, path string")
    assert {r["url"]: (r["host"], r["path"]) for r in urls.with_host_and_path(rows).collect()} == PARTS


def test_the_longest_rule_that_fits_decides(spark):
    rules = {"net/": "block", "shop.net/en/": "allow", "shop.net/en/x": "block"}
    cases = {("net", "/"): "net/", ("a.net", "/q"): "net/", ("anet", "/"): None, ("a.net", ""): None, ("shop.net", "/en/"): "shop.net/en/",
             ("m.shop.net", "/en/xy"): "shop.net/en/x", ("myshop.net", "/en/x"): "net/", ("net.org", "/"): None}
    rows = spark.createDataFrame(list(cases), "host string, path string")
    assert {(r[0], r[1]): r[2] for r in rows.select("host", "path", urls.longest_rule(rules)).collect()} == cases
    assert {r[0] for r in rows.select(urls.longest_rule({})).collect()} == {None}


def test_unseen_hosts_are_judged_by_their_names(spark):
    def made_up(names, places):
        return [(i, f"http://{sub}{name}.example.{top}/p/{i}") for i, (name, (sub, top)) in enumerate(
            (n, p) for n in names for p in places)]

    places = [("", "com"), ("www.", "net"), ("m.", "org")]
    bad = ["casino-king", "mycasino", "casinoclub", "topcasino"]
    good = ["gardening", "mygarden", "gardenclub", "topgarden", "rivers", "musicclub"]
    labelled = spark.createDataFrame([(u, v) for names, v in ((bad, "block"), (good, "allow")) for _, u in made_up(names, places)]
                                     + [(None, "block"), ("http://x.y", None)], "url string, verdict string")
    model = urls.fit_url_model(labelled)
    pages = spark.createDataFrame([*made_up(["casino-win", "garden-fan"], places), (90, None), (91, "http://" + "a" * 50_000), (91, "?")],
                                  "page_id long, url string").withColumn("host", F.lit("extra"))
    got = urls.judge_urls(pages, model, {"org/": "allow"}).collect()
    assert len(got) == 9 and all(r["verdict"] in ("allow", "block") for r in got)
    for r in got:
        if "casino" in r["host"] or "garden" in r["host"]:
            assert r["verdict"] == ("block" if "casino" in r["host"] and not r["rule"] else "allow")
    assert urls.judge_urls(pages.where("1 = 0"), model, {}).count() == 0
