"""All addresses, numbers and names here are made up for the tests."""

import hashlib
import math
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from galeframe.llm.private_data import identifiers, joined, private_spans, sanitize, span_digest

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def luhn(d):
    return sum(int(x) if i % 2 == 0 else (2 * int(x) - 9 * (int(x) > 4)) for i, x in enumerate(reversed(d))) % 10 == 0


def plain_search(text):
    good = [lambda m: True, lambda m: all(int(x) <= 255 for x in m.split(".")),
            lambda m: 14 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d),
            lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15]
    return sorted((m.start(), k, m.end()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if good[k](m[0]))


@settings(max_examples=1500, deadline=None)
@given(st.text("a@.-+ 1029(é", max_size=40) | st.text("0123456789 -.+", max_size=60))
def test_identifiers_equal_the_plain_patterns(text):
    assert identifiers(text) == plain_search(text)


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "a.b@" * 50_000, "1." * 100_000, "+1" * 100_000):
        identifiers(text)


def test_revealing_terms_and_digest(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("bcdfg") + rng.choice("aeiou") for _ in range(3))
    rows = [(i, " ".join(word() for _ in range(40))) for i in range(60)]
    rows += [(100 + i, f"é {word()} {word()} the captain Zorblax writes from zor@moon.example.org {word()} {word()} the end") for i in range(5)]
    rows += [(200 + i, "the Uniquum of copies is at +1 (555) 010-9999 today the") for i in range(5)]
    rows += [(300 + i, f"the {word()} the") for i in range(40)] + [(400, None), (401, ""), (402, "card 4111 1111 1111 1111, 10.0.0.255.")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, base string")
    found = {r.doc_id: r for r in span_digest(private_spans(docs)).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        r, base = found[i], plain_search(text or "")
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(x[1] == k for x in base) for k in range(4)]
        assert r.base_sha256 == hashlib.sha256(joined(base).encode()).hexdigest()
        terms = [text[int(x.split(":")[1]):int(x.split(":")[2])] for x in r.spans.split(",") if x.startswith("term")]
        assert ("Zorblax" in terms) == (100 <= i < 105) and "the" not in terms and "Uniquum" not in terms
        assert set(joined(base).split(",")) <= set(r.spans.split(",")) | {""}
    clean = {r.doc_id: r.text for r in sanitize(docs).collect()}
    assert "Zorblax" not in clean[100] and "[EMAIL]" in clean[100] and clean[402] == "card [CARD], [IP]."
    assert clean[0] == rows[0][1] and clean[400] is None
    assert span_digest(private_spans(docs.limit(0))).count() == 0


def test_terms_are_marked_in_whole_documents_and_elsewhere(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("bcdfg") + rng.choice("aeiou") for _ in range(5))
    filler = lambda n: " ".join(word() for _ in range(n))
    rows = [(i, f"Quillon {filler(60)} mail quill@sea.example.org {filler(20)}", "a") for i in range(6)]
    rows += [(6, f"{filler(30)} and Quillon again, QUILLON", "b"), (None, "Quillon", "c"), (None, "Quillon", "d")]
    rows += [(100 + i, f"mail {filler(50)} and", "e") for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    spans = private_spans(docs).collect()
    marked = {}
    for r in spans:
        marked.setdefault(r.doc_id, []).append([x.start for x in r.terms])
    for i, text, _ in rows:
        assert [m.start() for m in re.finditer("quillon", text, re.I)] in marked[i]
    share = {x.disclosure for r in spans for x in r.terms}
    n, own, seen = len(rows) + 1, 6, 9
    assert len(share) == 1 and abs(share.pop() - math.log(6 * n / (own * seen)) / math.log(n / own)) < 1e-12
    clean = sanitize(docs).collect()
    assert len(clean) == len(rows) and not any("quillon" in r.text.lower() for r in clean)
    assert sorted(r.key for r in clean) == sorted(r[2] for r in rows)
