"""Web addresses made up for the test, judged by rules and by their template."""

from reelbook.llm import url_templates


def plain_parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    return host, rest[end:].split("?")[0].split("#")[0]


def plain_rule(host, path):
    fits = [(len(h + p), h + p, v) for h, p, v in url_templates.RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits, default=(0, None, None))[1:]


def test_rules_and_templates(spark):
    urls = [None, "", "no scheme/en/1", "http://", "http://COM/", "http://com", "http://a.com?x=/en/", "x://a.com/en/1",
            "http://example.com/en/1?q#f", "http://www.example.com/en/1", "http://wwww.example.com/en/1#/?", "http://É.NET/es/",
            "http://notnet/es/", "http://a.net/es/b://c/d", "http://a.org/" + "x/" * 3000, "http://a.org//b//c/?/d", "://x.net/fr/"]
    # A host whose sections en, es and fr hold numbered pages, and one page about it.
    urls += [f"https://big.net/{lang}/{n}" for n in range(60) for lang in ("en", "es", "fr")] + ["https://big.net/about"] * 20
    urls += [f"https://free.org/{lang}/{n}.html" for n in range(60) for lang in ("en", "es")]
    rows = [(i, u, "clash") for i, u in enumerate(urls)] + [(4, urls[4], None), (None, urls[8], None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, path string")
    got = url_templates.judge_urls(pages).collect()
    assert sorted(((r.page_id, r.host, r.path, r.rule) for r in got), key=str) == sorted(
        ((i, *plain_parts(u), plain_rule(*plain_parts(u))[0]) for i, u, _ in rows), key=str)
    for r in got:
        ruled = plain_rule(r.host, r.path)[1]
        like_blocked = r.host == "big.net" and r.path.startswith("/en/")
        assert r.verdict == (ruled or ("block" if like_blocked else "allow")), r
    templates = {r.template for r in got if r.host == "big.net"}
    assert len(templates) == 2 and "/about" in templates
    assert url_templates.judge_urls(pages.limit(0)).count() == 0


def test_branches_with_opposite_labels_stay_apart():
    root = url_templates.Branch()
    for row, (name, allowed, blocked) in enumerate([("en", 0, 50), ("de", 40, 0), ("fr", 30, 0), ("it", 0, 0)]):
        root.add([name, "*"], row, (50, allowed, blocked))
    root.merge_alike()
    judged = {row: (template, purity) for row, template, purity in root.judged()}
    assert judged[0][0] == "/en/*" and judged[0][1] < 0.1
    assert judged[1] == judged[2] == judged[3] == ("/de|fr|it/*", 1.0)
