import random
import re

import pytest
import xxhash

from galeframe.llm.simhash import close_fingerprints, near_copies


def brute_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[k:k + 3]) for k in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_labels(bits):
    """Smallest index reachable over links of at most two differing bits."""
    label = list(range(len(bits)))
    links = [[j for j in range(len(bits)) if (bits[i] ^ bits[j]).bit_count() <= 2] for i in range(len(bits))]
    while (new := [min(label[j] for j in near) for near in links]) != label:
        label = new
    return label


def sample_texts():
    """Made-up texts: copies, near copies that form chains, odd white space and very short ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefÉé") for _ in range(4))
    base = [word() for _ in range(300)]
    texts = [None, "", " \t\n", "one", "ONE", "one two", "One\x0b two x", "a b c", "A  b\nc", "a b c d"]
    texts += [" ".join(base)] * 5 + [" ".join(base).upper()]
    for _ in range(60):
        base = list(base)
        base[rng.randrange(len(base))] = word()
        texts.append(" ".join(base))
    return texts + [" ".join(word() for _ in range(50)) for _ in range(20)] + ["long " * 200_000]


@pytest.mark.parametrize("large_bucket", [64, 1])
def test_equals_comparison_of_all_pairs(spark, large_bucket):
    texts = sample_texts()
    bits = [brute_fingerprint(t) for t in texts]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, bits int")
    found = sorted(map(tuple, near_copies(df, large_bucket=large_bucket).collect()))
    assert found == [(i, f"{b:016x}", c) for i, (b, c) in enumerate(zip(bits, brute_labels(bits)))]
    assert len({c for _, _, c in found}) < len(set(bits)), "the sample has links between different fingerprints"


@pytest.mark.parametrize("large_bucket", [64, 2])
def test_dense_fingerprints_keep_every_link(spark, large_bucket):
    rng = random.Random(1)
    bits = {0, (1 << 64) - 1}
    for centre in (rng.getrandbits(64) for _ in range(12)):
        bits |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for _ in range(40)}
    bits = sorted(b - (1 << 64) if b >> 63 else b for b in bits)
    df = spark.createDataFrame([(b,) for b in bits], "bits long")
    expected = brute_labels([b % (1 << 64) for b in bits])
    label = {b: b for b in bits}
    links = [tuple(r) for r in close_fingerprints(df, large_bucket).collect()]
    for _ in bits:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert [label[b] for b in bits] == [bits[i] for i in expected]


def test_odd_tables(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    rows = [(None, "a b c"), (None, "x y z"), (4, "a b c"), (4, "a b c"), (3, None)]
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 4), (3, 3), (4, 4), (4, 4)]
