import re

import pytest

from retainwise.llm import url_filters


def by_hand(url):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = ("".join(c.lower() if "A" <= c <= "Z" else c for c in match[1]), match[2]) if match else ("", "")
    fits = [r for r in url_filters.RULES if ("." + host).endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
    rule = max(fits, key=len, default=None)
    return host, path, rule, rule and ("block" if url_filters.RULES[rule] else "allow")


def compare(pages):
    urls = sorted((r["page_id"], *by_hand(r["url"])) for r in pages.collect())
    got = sorted(url_filters.judged_urls(pages).collect(), key=lambda r: r["page_id"])
    assert {r["verdict"] for r in got} <= {"allow", "block"}
    key = lambda r: tuple(map(str, r))
    assert sorted([(*r[:4], r[4] if r[3] else None) for r in map(tuple, got)], key=key) == sorted(urls, key=key)
    return {r["page_id"]: r["verdict"] for r in got}


@pytest.mark.parametrize("name", ["sf0.001", "odd", "sf0.01"])
def test_rules_equal_a_plain_search(spark, data_dir, name):
    compare(spark.read.parquet(f"{data_dir}/{name}/pages.parquet"))


def test_odd_urls_and_clashing_columns(spark):
    urls = [None, "", "x", "://", "http://A.COM", "http://com/", "http://a.com?x://b.net/es/", "http://www.Example.com/en/1", "http://example.com/en/", "http://m.example.com/en/a#b", "a\nb://x.net/es/1", "http://xcom/", "http://u.net/ES/"]
    pages = spark.createDataFrame([(i, u, "h", "p", 1) for i, u in enumerate(urls)], "page_id int, url string, host string, path string, rule int")
    compare(pages)
    compare(pages.limit(0))


@pytest.mark.parametrize("above", ["", "en/eu/web/main/", "en/eu/web/main/v/all/x/y/z/"])
def test_templates_learn_from_judged_pages(spark, above):
    # Made-up site: its shop pages are blocked under two names, its news pages aren't.
    rules = {f"a.org/{above}shop/": True, f"a.org/{above}sale/": True, f"a.org/{above}news/": False}
    urls = [f"http://a.org/{above}{s}/{i}/view" for s in ("shop", "sale", "news") for i in range(60)]
    more = [f"http://b.org/{above}{s}/1/view" for s in ("shop", "news", "talk")]
    urls += [u.replace("/1/", f"/{i}/") for u in more for i in range(9)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {urls[r["page_id"]]: r["verdict"] for r in url_filters.judged_urls(pages, rules).collect()}
    assert [got[u] for u in more] == ["block", "allow", "allow"]


def test_rare_names_in_long_paths_are_wildcards(spark):
    # Made-up site: every shop page stands below another customer's name, six levels deep.
    names = ["".join(chr(97 + (i // 26**k) % 26) for k in range(3)) for i in range(80)]
    urls = [f"http://a.org/a/b/c/d/e/{n}/{kind}" for n in names for kind in ("shop", "news")]
    rules = {f"a.org/a/b/c/d/e/{n}/{kind}": kind == "shop" for n in names[:60] for kind in ("shop", "news")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {urls[r["page_id"]]: r["verdict"] for r in url_filters.judged_urls(pages, rules).collect()}
    assert all(v == ("block" if u.endswith("shop") else "allow") for u, v in got.items())
