import random

import pytest

from galeframe.llm.mixture import in_mixture_order, mix, pfair_schedule, tempered_weights, whole_slots


@pytest.mark.parametrize("weights", [{"a": 1}, {"a": 5, "b": 3, "c": 2}, {str(i): 1 + i ** 3 for i in range(30)},
                                     {"a": 1000, "b": 1e-9}])
def test_schedule_stays_within_one_block(weights):
    slots = whole_slots(weights)
    order, period = pfair_schedule(slots), sum(slots.values())
    assert len(order) == period
    done = dict.fromkeys(slots, 0)
    for t, name in enumerate(order, 1):
        done[name] += 1
        assert all(abs(done[k] - t * n / period) < 1 for k, n in slots.items())


def test_mixture_follows_weights_and_keeps_every_row(spark):
    rng = random.Random(1)
    rows = [(i, "x" * rng.randint(0, 40), rng.choice(["big", "big", "big", "small"]), i) for i in range(3000)]
    rows += [(None, None, None, 1), (5, "", None, 2), (7, "y", "", 3), (7, "y", "", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot int")
    weights = {"big": 1, "small": 1, "": 0.001}
    found = in_mixture_order(mix(docs, weights, block_chars=100, bucket_rows=200)).collect()
    assert len(found) == len(rows) and sorted(r.doc_id or 0 for r in found) == sorted(r[0] or 0 for r in rows)
    assert [(r.slot, r.place) for r in found] == sorted((r.slot, r.place) for r in found)
    small, last = sum(len(r[1]) for r in rows if r[2] == "small"), {"big": 0, "small": 0}
    for r in found:
        if r.source in last:
            last[r.source] += len(r.text)
            if last["small"] < small - 150:
                assert abs(last["big"] - last["small"]) <= 2 * (100 + 40)
    places = {}
    for r in sorted(found, key=lambda r: (r.place, len(r.text or ""))):
        assert r.place == places.get(r.source or "", 0)
        places[r.source or ""] = r.place + len(r.text or "")


def test_blocks_keep_to_their_exact_weights(spark):
    weights = {"a": 7000, "b": 2996, "c": 4}
    rows = [(i, "x", "a" if i < 7000 else "b" if i < 9996 else "c") for i in range(10_000)]
    found = mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights, block_chars=1).collect()
    assert len({r.slot for r in found}) == len(found) == 10_000
    for r in found:
        share = weights[r.source] / 10_000
        assert r.place / share - 1.001 <= r.slot <= (r.place + 1) / share + 0.001


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a", "s")], "doc_id long, text string, source string")
    assert mix(docs.limit(0), {"s": 1}).count() == 0
    assert tempered_weights(docs) == {"s": 1.0}
    with pytest.raises(Exception, match="no weight for source"):
        mix(docs, {"t": 1}).collect()
