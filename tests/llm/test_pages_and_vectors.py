"""URL filtering and neighbour search."""

import numpy as np

from tests.conftest import data_dir
from wagegrid.llm import nearest, url_filter

RULES = [("allow", "com", "/"), ("block", "bad.com", "/x/"), ("block", "net", "/es/")]


def test_url_rules_and_templates(spark):
    urls = [
        None, "no host", "http://A.Bad.com/x/1?q#f", "https://bad.com/y", "http://com", "http://notbad.com/x/1",
        "http://n.net/es/5", "http://n.net/en/5", "x://h.org#a/b", "http://a.org/p?u=http://com/",
    ]
    pages = spark.createDataFrame(
        [(i, u, None, "extra") for i, u in enumerate(urls)], "page_id long, url string, html string, host string")
    found = {r["page_id"]: tuple(r)[1:5] for r in url_filter.filter_urls(pages, RULES).collect()}
    assert found == {
        0: ("", "", None, "allow"), 1: ("", "", None, "allow"), 2: ("a.bad.com", "/x/1", "bad.com/x/", "block"),
        3: ("bad.com", "/y", "com/", "allow"), 4: ("com", "", None, "allow"), 5: ("notbad.com", "/x/1", "com/", "allow"),
        6: ("n.net", "/es/5", "net/es/", "block"), 7: ("n.net", "/en/5", None, "allow"), 8: ("h.org", "", None, "allow"),
        9: ("a.org", "/p", None, "allow")}
    assert url_filter.filter_urls(pages.limit(0), RULES).count() == 0


def brute_force(rows, k):
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    for i, query in enumerate(vectors):
        if ids[i] % 100 == 0:
            far = np.sqrt(((vectors - query) ** 2).sum(1))
            far[i] = np.inf
            best = np.lexsort((ids, far))[:min(k, len(ids) - 1)]
            yield int(ids[i]), [(int(ids[j]), float(far[j])) for j in best]


def test_ties_copies_and_unusable_vectors(spark):
    good = [(i, [float(i % 3), 1.0]) for i in range(0, 210, 7)] + [(100, [0.0, 1.0]), (200, [5.0, 5.0])]
    bad = [(300, None), (400, [0.0, 0.0]), (500, [float("nan"), 1.0]), (600, [None, 1.0]), (700, [float("inf"), 0.0])]
    table = spark.createDataFrame(good + bad, "vec_id long, embedding array<float>")
    rows = nearest.nearest_neighbours(table, "vec_id % 100 = 0").orderBy("query_id", "rank").collect()
    found = {}
    for r in rows:
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert found == dict(brute_force(good, 10))
    assert nearest.nearest_neighbours(table.limit(0), "vec_id % 100 = 0").count() == 0


def test_recall(spark):
    table = spark.read.parquet(data_dir("sf0.1") + "/embeddings.parquet")
    rows = [(r["vec_id"], [float(x) for x in r["embedding"]]) for r in table.collect()]
    wanted = {(q, v) for q, best in brute_force(rows, 10) for v, _ in best}
    found = {(r["query_id"], r["vec_id"]) for r in nearest.nearest_neighbours(table, "vec_id % 100 = 0").collect()}
    assert len(wanted & found) >= 0.9 * len(wanted)


GOOD = "<html><script>var x = '</p>';</script><p>" + " ".join(f"word{i}" for i in range(80)) + "</p></html>"
# Text made up for the test: too little, and the same line over and over.
POOR = ["", "<p>Page not found</p><script>" + "track(1); " * 200 + "</script>", "<p>Buy this and that now</p>\n" * 40]


def judge(spark, pages):
    table = spark.createDataFrame([(i, *page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    return url_filter.filter_urls(table, RULES).collect()


def test_labels(spark):
    table = spark.createDataFrame([(x,) for x in [GOOD, None, *POOR]], "html string")
    assert [r[0] for r in table.select(url_filter.poor_content(table.html)).collect()] == [False, None, True, True, True]


def test_templates_of_poor_pages_are_rejected(spark):
    pages = [(f"http://n.org/print/{i}", POOR[i % 3]) for i in range(20)] + [("http://n.org/print/99", GOOD)]
    pages += [(f"http://n.org/{'abcdefghij'[i % 10] * (1 + i // 10)}/{i}/more", GOOD) for i in range(300)]
    # A few poor pages say nothing about a template, and rules come first.
    pages += [("http://m.org/x/1", ""), ("http://m.org/x/2", ""), *((f"http://a.com/print/{i}", "") for i in range(9))]
    found = judge(spark, pages)
    assert len(found) == len(pages)
    assert {r["page_id"] for r in found if r["verdict"] == "block"} == set(range(21))
    assert {r["template"] for r in found if r["host"] == "n.org"} == {"/print/#", "/*/#/more"}


def test_growth_of_a_host_keeps_verdicts(spark):
    def pages(times):
        return [(f"http://n.org/{name}/{i}", html) for name, html in (("print", ""), ("blog", GOOD)) for i in range(10 * times)] + [
            (f"http://n.org/topic{'-' * i}/1", GOOD) for i in range(10 * times)]

    for times in (1, 7):
        assert {r["path"].split("/")[1] for r in judge(spark, pages(times)) if r["verdict"] == "block"} == {"print"}


def test_templates_against_plain_python(spark):
    random = np.random.default_rng(3)
    hosts = {"n.org": ["a", "b", "c"], "m.org": [f"s{'x' * i}" for i in range(90)]}
    pages = []
    for host, names in hosts.items():
        for i in range(400):
            name = names[random.integers(len(names))]
            pages.append((f"http://{host}/{name}/{i}", POOR[0] if random.random() < (0.8 if name in "ab" else 0.05) else GOOD))
    groups = {}
    for url, html in pages:
        host, name = url.split("/")[2:4]
        peers = [u for u, _ in pages if u.split("/")[2] == host]
        same = sum(u.split("/")[3] == name for u in peers)
        step = name if (same - 1) / (len(peers) - 1) >= 0.02 else "*"
        groups.setdefault((host, f"/{step}/#"), []).append(html == "")
    verdicts, pools = {}, {}
    for (host, template), poor in groups.items():
        every = [x for (h, _), xs in groups.items() if h == host for x in xs]
        usual = np.mean(every)
        alike = abs(np.mean(poor) - usual) <= 2 * np.sqrt(usual * (1 - usual) / len(poor))
        branch = host, "" if alike else template
        verdicts[host, template] = branch
        pools.setdefault(branch, []).extend(poor)
    blocked = {k for k, branch in verdicts.items() if (sum(pools[branch]) + 0.5) / (len(pools[branch]) + 5) > 0.5}
    found = {(r["host"], r["template"], r["verdict"]) for r in judge(spark, pages)}
    assert blocked and found == {(*k, "block" if k in blocked else "allow") for k in groups}


def test_isolated_vectors_have_neighbours(spark):
    random = np.random.default_rng(5)
    near = random.normal(size=(4000, 4))
    rows = [(i, v.tolist()) for i, v in enumerate(near) if i % 100] + [(100, [900.0] * 4), (200, [-900.0, 900.0, 0.0, 0.0]), (300, [0.0, 0.0, 900.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(table, "vec_id % 100 = 0").groupBy("query_id").count().collect()
    assert {tuple(r) for r in found} == {(100, 10), (200, 10), (300, 10)}
