from __future__ import annotations

import re

from patronlake.llm.url_filter import ADDRESS_RULES, host_reputations, judge_addresses

ADDRESSES = ["http://Example.ORG/es/x", "https://www.example.org/es/", "http://example.org/ES/", "http://myexample.org/es/", "x.org/a",
             "http://a.com/fr/b?c=://d", "HTTP://A.COM/de/1#x", "http://a.com", "http://a.org?x/", "://", "", None, "http://b.net/fr/\nq",
             "http://example.org/en/17", "http://example.org/en/27", "é://ÄB.com/fr/", "http://a.com:80/fr/"]


def plain(url):
    at = re.search(r"://", url or "")
    rest = url[at.end():] if at else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(r), r, v) for v, r in ADDRESS_RULES
            if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/"):])]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_parts_and_rules_equal_plain_matching(spark):
    df = spark.createDataFrame([(i, u) for i, u in enumerate(ADDRESSES)], "page_id long, url string").selectExpr("*", "1 AS host")
    rows = {r.page_id: r for r in judge_addresses(df).collect()}
    assert len(rows) == len(ADDRESSES)
    for i, url in enumerate(ADDRESSES):
        host, path, rule, verdict = plain(url)
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule)
        assert rows[i].verdict == verdict if verdict else rows[i].verdict in ("allow", "block")
    assert judge_addresses(df.where("false")).count() == 0


def test_hosts_lean_on_their_domain(spark):
    rows = [(f"h{i}.bad.com", 0) for i in range(8) for _ in range(20)] + [(f"h{i}.good.com", 1) for i in range(8) for _ in range(20)]
    rows += [("new.bad.com", None), ("new.good.com", None), ("once.good.com", 0), ("else.net", None), ("", None)]
    got = {r.host: r for r in host_reputations(spark.createDataFrame(rows, "host string, good int")).collect()}
    assert got["h1.bad.com"].good_share_bound < got["new.bad.com"].good_share_bound < 0.5 < got["new.good.com"].good_share
    assert got["once.good.com"].good_share > 0.5 and abs(got["else.net"].good_share - 0.5) < 0.05
    unknown = host_reputations(spark.createDataFrame([("a.b", None)], "host string, good int")).first()
    assert unknown.good_share == 0.5 and unknown.good_share_bound > 0.5
