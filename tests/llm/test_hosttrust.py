import re

import pytest

from shopstream.llm import hosttrust
from shopstream.llm.queries import URL_RULES


def plain_rule(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fit = [(len(h + p), h + p, v) for h, p, v in URL_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fit)[1:] if fit else (None, None))


def test_rules_on_sample_and_odd_urls(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet").select("page_id", "url", "html")
    odd = ["https://WWW.Example.com/en/x?y#z", "http://example.com/en", "a.example.com/en/", None, "", "x://", "://net/es/a://b/", "http://É.net/fr/#",
           "https://example.com?x/en/", "https://notexample.com/en/", "http://a.net/es/\nline"]
    pages = pages.unionByName(spark.createDataFrame([(10_000 + i, u, None) for i, u in enumerate(odd)], pages.schema))
    urls = {r.page_id: r.url for r in pages.collect()}
    rows = hosttrust.judge_urls(pages, URL_RULES).collect()
    assert len(rows) == len(urls)
    for r in rows:
        host, path, rule, verdict = plain_rule(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")
    assert hosttrust.judge_urls(pages.limit(0), URL_RULES).collect() == []


def test_trust_follows_links_and_distrust_goes_back(spark):
    page = lambda i, host, *to: (i, f"http://{host}/", "".join(f'<a href="https://{t}/x">' for t in to), "x")
    pages = [page(1, "good.com", "friend.org"), page(2, "bad.net", "victim.org"), page(3, "farm.org", "bad.net"), page(4, "friend.org"),
             page(5, "victim.org"), page(6, "blog.farm.org"), page(None, "alone.org"), page(6, "blog.farm.org")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, host string")
    got = {r.host: r.verdict for r in hosttrust.judge_urls(frame, [("com", "/", "allow"), ("net", "/", "block")]).collect()}
    assert got == {"good.com": "allow", "bad.net": "block", "friend.org": "allow", "victim.org": "allow", "farm.org": "block",
                   "blog.farm.org": "block", "alone.org": "allow"}


def test_ranks_equal_plain_iteration(spark):
    edges = [("a", "b", 1.0), ("b", "c", 2.0), ("b", "a", 1.0), ("c", "a", 1.0), ("d", "c", 3.0)]
    seeds = [("a", 2.0, 0.0), ("d", 1.0, 0.0), ("c", 0.0, 5.0)]
    got = {r.host: (r.trust, r.distrust) for r in hosttrust.spread_trust(
        spark.createDataFrame(seeds, "host string, trust double, distrust double"),
        spark.createDataFrame(edges, "source string, target string, weight double")).collect()}
    for place, links in ((0, edges), (1, [(t, s, w) for s, t, w in edges])):
        start = {h: x[place] / sum(s[1 + place] for s in seeds) for h, *x in seeds}
        rank = dict(start)
        for _ in range(hosttrust.ROUNDS):
            new = {h: (1 - hosttrust.DAMPING) * x for h, x in start.items()}
            for s, t, w in links:
                new[t] = new.get(t, 0) + hosttrust.DAMPING * rank.get(s, 0) * w / sum(x[2] for x in links if x[0] == s)
            rank = new
        assert {h: v[place] for h, v in got.items()} == pytest.approx({h: rank.get(h, 0) for h in got})


def test_owners_of_neighbouring_domains_are_not_tied(spark):
    hosts = ["bad.co.uk", "www.bad.co.uk", "honest.co.uk", "10.0.0.1", "10.9.0.1", "10.7.0.1:80", "shop.evil.de", "evil.de", "co.uk", "uk"]
    pages = spark.createDataFrame([(i, f"http://{h}/", None) for i, h in enumerate(hosts)], "page_id long, url string, html string")
    rules = [("bad.co.uk", "/", "block"), ("10.0.0.1", "/", "block"), ("shop.evil.de", "/", "block")]
    got = {r.host for r in hosttrust.judge_urls(pages, rules).collect() if r.verdict == "block"}
    assert got == {"bad.co.uk", "www.bad.co.uk", "10.0.0.1", "shop.evil.de", "evil.de"}
