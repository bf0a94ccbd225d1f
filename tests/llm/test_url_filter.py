from tidemark.llm.url_filter import judge_pages, propagate


def test_rules_hosts_and_paths(spark):
    cases = {
        "http://Blog.Example.COM/en/a?x#y": ("blog.example.com", "/en/a", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://x.net/fr/1": ("x.net", "/fr/1", "net/fr/", "block"),
        "http://x.net": ("x.net", "", None, "block"), "http://notcom/": ("notcom", "/", None, "allow"),
        "http://com?a=/": ("com", "", None, "allow"), "a://b://c.com/d": ("b:", "//c.com/d", None, "allow"),
        "no scheme.com/": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    rows = [(i, url, None, "z") for i, url in enumerate(cases)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    # x.net links to itself, so distrust of its blocked pages stays on it.
    df = df.union(spark.createDataFrame([(99, "http://x.net/es/", '<a href="/b">', "z")], df.schema))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_pages(df).collect()}
    for i, (url, want) in enumerate(cases.items()):
        assert got[i] == want, url
    assert judge_pages(df.limit(0)).count() == 0


def test_trust_and_distrust_follow_links(spark):
    rows = [(1, "http://a.com/", '<a class=x href="http://good.org/p">'), (2, "http://good.org/", '<A HREF=//next.org/>'),
            (3, "http://bad.net/fr/", None), (4, "http://fan.org/", "<a href='http://bad.net/fr/'>"),
            (5, "http://next.org/", ""), (6, "http://alone.org/", "<a>")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in judge_pages(df).collect()}
    assert got == {1: "allow", 2: "allow", 3: "block", 4: "block", 5: "allow", 6: "allow"}


def test_distrust_reaches_hosts_far_upstream(spark):
    rows = [(i, f"http://h{i}.org/", f'<a href="http://h{i - 1}.org/">') for i in range(1, 14)]
    rows += [(0, "http://h0.org/", '<a href="http://bad.net/fr/">'), (99, "http://bad.net/fr/", None), (100, "http://other.org/", None)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id for r in judge_pages(df).collect() if r.verdict == "allow"} == {100}


def test_ranks_are_converged(spark):
    edges = [("a", "b", 1), ("b", "c", 2), ("b", "a", 1), ("c", "a", 1), ("c", "c", 3)]
    got = {r.host: r["rank"] for r in propagate(spark.createDataFrame(edges, "src string, dst string, links long"),
                                                spark.createDataFrame([("a", 1.0)], "host string, seed double")).collect()}
    out = {s: sum(n for x, _, n in edges if x == s) for s in "abc"}
    for host in "abc":
        want = 0.15 * (host == "a") + sum(0.85 * got[s] * n / out[s] for s, d, n in edges if d == host)
        assert abs(got[host] - want) < 1e-5
