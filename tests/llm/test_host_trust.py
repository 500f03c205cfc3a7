import random

import pytest

from galeframe.llm.host_trust import DAMPING, judge_urls, propagate

LINK = '<a class=x href="https://{}/p">x</a>'


def test_rules_and_propagation(spark):
    rows = [
        (1, "https://WWW.example.com/en/1?x#y", None), (2, "http://m.example.com/en/1", ""), (3, "http://example.com/fr/1", ""),
        (4, "x.net/es/", ""), (5, None, ""), (6, "https://a.net/es/1", ""), (7, "https://notexample.com/en/", ""),
        (8, "https://com#a/en/", ""), (9, "https://spam.org/x", LINK.format("A.net")), (10, "https://fine.org", ""),
        (11, "https://good.com/", LINK.format("fine.org") * 2), (12, "https://lonely.org/?a://b/c", ""),
    ]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rounds=4).collect()}
    assert found == {
        1: ("www.example.com", "/en/1", "www.example.com/en/", "allow"), 2: ("m.example.com", "/en/1", "example.com/en/", "block"),
        3: ("example.com", "/fr/1", "com/", "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("a.net", "/es/1", "net/es/", "block"), 7: ("notexample.com", "/en/", "com/", "allow"), 8: ("com", "", None, "allow"),
        9: ("spam.org", "/x", None, "block"), 10: ("fine.org", "", None, "allow"), 11: ("good.com", "/", "com/", "allow"),
        12: ("lonely.org", "/", None, "allow")}
    assert judge_urls(pages.limit(0), rounds=1).count() == 0


def test_distrust_reaches_hosts_at_any_distance(spark):
    """A made-up chain of sites, each linking to the next; the last one is blocked by a rule."""
    rows = [(k, f"https://site{k}.org/", LINK.format(f"site{k + 1}.org" if k < 15 else "a.net")) for k in range(16)]
    pages = spark.createDataFrame([*rows, (16, "https://a.net/es/", "")], "page_id long, url string, html string")
    assert {r.verdict for r in judge_urls(pages).collect()} == {"block"}


def test_scores_equal_page_rank(spark):
    rng = random.Random(6)
    hosts = [f"h{k}" for k in range(30)]
    links = {(a, b) for a, b in ((rng.choice(hosts[:25]), rng.choice(hosts)) for _ in range(70)) if a != b}
    seeds = {"trust": ["h0", "h1", "h2"], "distrust": ["h2", "h28"]}

    def rank(edges, start):
        score = dict.fromkeys(start, 1 / len(start))
        for _ in range(300):
            new = {h: (1 - DAMPING) / len(start) for h in start}
            for a, b in edges:
                new[b] = new.get(b, 0) + DAMPING * score.get(a, 0) / sum(x == a for x, _ in edges)
            score = new
        return score

    expected = {"trust": rank(links, seeds["trust"]), "distrust": rank({(b, a) for a, b in links}, seeds["distrust"])}
    found = propagate(spark.createDataFrame(sorted(links), "source string, target string"), spark.createDataFrame(
        [(h, kind) for kind, hs in seeds.items() for h in hs], "host string, kind string"), settled=1e-4).collect()
    for r in found:
        for kind in seeds:
            assert r[kind] == pytest.approx(expected[kind].get(r.host, 0), rel=2e-3, abs=1e-12)
    assert {r.host for r in found} >= {h for scores in expected.values() for h, s in scores.items() if s > 0}
