"""Personal data in texts: identifiers by pattern, revealing terms by corpus statistics.

Email and IP addresses, payment cards and phone numbers are found by pattern.  They
are the protected entities.  Other words may still give them away after they are
masked, such as a name that occurs only in texts with one address.  How strongly a
term reveals an entity is their pointwise mutual information over whole texts, as a
share of the entity's information content:

    log(n(e, t) N / (n(e) n(t))) / log(N / n(e))

A share of 1 means that the term occurs nowhere else.  n(e, t) and n(e) count texts
that differ in their sketch, the smallest hash of their shingles, so copies and near
copies are one piece of evidence; n(t) counts documents.  Terms above a threshold are
marked wherever they stand, also in documents without the entity.  They are
generalised, near certain ones removed.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeframe.llm.storage import packed, stored, unpacked
from galeframe.llm.words import ngrams, small_batches, words_of

KINDS = ["email", "ip", "card", "phone", "term"]
DISCLOSURE, CERTAIN = 0.8, 0.95
LEAST_TEXTS = 3
SKETCH_WORDS = 8
FILTER_BITS, BUCKET_BITS = 1 << 22, 1 << 15

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TERM = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(x), 10)) for x in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all identifiers, sorted.

    The search takes linear time in texts of any shape: an address is looked for
    around each ``@``, and runs of digits are never entered in the middle.
    """
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            free = domain.end()
            out.append((start, 0, free))
        at = text.find("@", max(at + 1, free))
    for m in IP.finditer(text):
        if all(len(x.lstrip("0")) < 4 and int(x[-3:]) < 256 for x in m[0].split(".")):
            out.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if len(m[0]) < 40 else ""
        if 14 <= len(digits) <= 19 and _luhn(digits):
            out.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 10 <= sum(x.isdigit() for x in m[0]) <= 15:
            out.append((m.start(), 3, m.end()))
    return sorted(out)


def joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def _number(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "big", signed=True)


SPAN = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("stop", pa.int32())])


def _outside(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with its identifiers blanked."""
    out, at = [], 0
    for start, _, end in spans:
        out.append(text[at:start])
        at = max(at, end)
    return " ".join([*out, text[at:]])


def _find(batches):
    """Identifiers of each text; of texts that have some also a sketch and the different words outside them."""
    for batch in small_batches(batches):
        texts = [text or "" for text in batch["text"].to_pylist()]
        base = [identifiers(text) for text in texts]
        words = words_of(pa.array([_outside(t, x) if x else "" for t, x in zip(texts, base)], pa.string()))
        shingles, bounds = ngrams(words.hashes, words.bounds, SKETCH_WORDS)
        sketches, terms = [], []
        for a, b, first, last in zip(words.bounds[:-1], words.bounds[1:], bounds[:-1], bounds[1:]):
            own = words.hashes[a:b]
            sketches.append(shingles[first:last].min() if first < last else own.sum(dtype=np.uint64))
            terms.append(np.unique(own[words.ends[a:b] - words.starts[a:b] > 2]).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["key"], pa.array([[{"start": s, "kind": k, "stop": e} for s, k, e in x] for x in base], pa.list_(SPAN)),
             pa.array(np.array(sketches, np.uint64).view(np.int64)),
             pa.array([sorted({_number(t[s:e]) for s, _, e in x}) for t, x in zip(texts, base)], pa.list_(pa.int64())),
             pa.array(terms, pa.list_(pa.int64()))],
            ["doc_id", "key", "base", "sketch", "entities", "terms"])


def _document_counts(batches):
    """In how many texts of the task each word occurs; summed up before it gets too long."""
    def total(parts: list) -> tuple[np.ndarray, np.ndarray]:
        words, where = np.unique(np.concatenate([x[0] for x in parts]), return_inverse=True)
        return words, np.bincount(where, np.concatenate([x[1] for x in parts]), len(words)).astype(np.int64)

    kept: list = []
    for batch in small_batches(batches):
        words = words_of(batch["text"])
        own = [np.unique(words.hashes[a:b]) for a, b in zip(words.bounds[:-1], words.bounds[1:])]
        kept.append(np.unique(np.concatenate(own), return_counts=True))
        if len(kept) > 1 and sum(len(x[0]) for x in kept) > 2_000_000:
            kept = [total(kept)]
            if len(kept[0][0]) > 1_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(kept[0][0].view(np.int64)), pa.array(kept[0][1])], ["term", "docs"])
                kept = []
    if kept:
        words, counts = total(kept)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["term", "docs"])


def revealing_terms(found: DataFrame, docs: DataFrame, disclosure: float = DISCLOSURE,
                    least_texts: int = LEAST_TEXTS) -> DataFrame:
    """Pairs (entity, term) at or above ``disclosure``, with that share.

    ``found`` holds key, sketch, entities and terms of every text with an entity.
    A pair needs ``least_texts`` texts with different sketches.  Words too frequent to
    reveal an entity, even if they stood in all its texts, are never paired with it.
    """
    total = F.lit(float(docs.count() + 1))
    entities = found.select("key", "sketch", F.explode("entities").alias("entity")).distinct()
    known = stored(entities.groupBy("entity").agg(F.countDistinct("sketch").alias("own")).where(
        F.col("own") >= least_texts), "known-entities")
    entities = stored(entities.join(known, "entity"), "entities")
    terms = found.join(entities.select("key").distinct(), "key", "left_semi").select(
        "key", "sketch", F.explode("terms").alias("term")).distinct()
    wanted = stored(terms.groupBy("term").agg(F.countDistinct("sketch").alias("texts")).where(
        F.col("texts") >= least_texts).select("term"), "candidate-terms")
    counts = stored(docs.select("text").mapInArrow(_document_counts, "term long, docs long").join(
        wanted, "term", "left_semi").groupBy("term").agg(F.sum("docs").alias("docs")), "term-counts")
    possible = F.log(total / F.col("docs")) >= disclosure * F.log(total / F.col("own")) - 1e-9
    pairs = terms.drop("sketch").join(counts, "term").join(entities, "key").where(possible).groupBy(
        "entity", "term", "own", "docs").agg(F.countDistinct("sketch").alias("both")).where(F.col("both") >= least_texts)
    share = F.log(F.col("both") * total / (F.col("own") * F.col("docs"))) / F.log(total / F.col("own"))
    return pairs.select("entity", "term", share.alias("disclosure")).where(F.col("disclosure") >= disclosure)


def _filter_of(terms: DataFrame) -> np.ndarray:
    """Which values the lowest 22 bits of the terms take: half a megabyte, however many terms there are."""
    low = F.pmod("term", F.lit(FILTER_BITS))
    rows = terms.groupBy(F.expr(f"pmod(term, {FILTER_BITS}) div {BUCKET_BITS}").alias("bucket")).agg(
        F.bitmap_construct_agg(F.pmod(low, F.lit(BUCKET_BITS))).alias("bits")).collect()
    out = np.zeros((FILTER_BITS // BUCKET_BITS, BUCKET_BITS // 8), np.uint8)
    for row in rows:
        out[row.bucket] = np.frombuffer(row.bits, np.uint8)
    return np.unpackbits(out.ravel(), bitorder="little").astype(bool)


def _occurrences(spark: SparkSession, terms: DataFrame):
    """Places of all words that pass the filter of ``terms``, outside identifiers."""
    shared = spark.sparkContext.broadcast(np.packbits(_filter_of(terms)))

    def run(batches):
        likely = np.unpackbits(shared.value).astype(bool)
        for batch in small_batches(batches):
            words = words_of(batch["text"])
            hits = np.concatenate(([0], np.cumsum(likely[words.hashes & np.uint64(FILTER_BITS - 1)])))
            for k in np.flatnonzero(hits[words.bounds[1:]] > hits[words.bounds[:-1]]).tolist():
                text = batch["text"][k].as_py()
                places = [(m.start(), m.end()) for m in TERM.finditer(text)]
                hashes = words_of(pa.array([text[a:b] for a, b in places], pa.string())).hashes
                base, at = identifiers(text), 0
                out = []
                for i in np.flatnonzero(likely[hashes & np.uint64(FILTER_BITS - 1)]).tolist():
                    start, stop = places[i]
                    while at < len(base) and base[at][2] <= start:
                        at += 1
                    if all(e <= start or s >= stop for s, _, e in base[at:at + len(KINDS)]):
                        out.append(i)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch[c][k].as_py()] * len(out), pa.int64()) for c in ("doc_id", "key")]
                    + [pa.array(hashes.view(np.int64)[out]), *(pa.array([places[i][side] for i in out], pa.int32()) for side in (0, 1))],
                    ["doc_id", "key", "term", "start", "stop"])
    return run


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows with one id and one text have one key; they hold the same personal data."""
    return docs.withColumn("key", F.xxhash64("text"))


def _spans(docs: DataFrame, disclosure: float, least_texts: int) -> DataFrame:
    source = _keyed(docs.select("doc_id", "text"))
    found = stored(source.mapInArrow(
        _find, "doc_id long, key long, base array<struct<start: int, kind: int, stop: int>>, "
               "sketch long, entities array<long>, terms array<long>"), "identifiers")
    revealing = stored(revealing_terms(found.where("size(entities) > 0"), docs, disclosure, least_texts).groupBy("term").agg(
        F.max("disclosure").alias("disclosure")), "revealing-terms")
    places = source.mapInArrow(_occurrences(docs.sparkSession, revealing), "doc_id long, key long, term long, start int, stop int")
    terms = stored(places.join(revealing, "term").groupBy("doc_id", "key", "start", "stop").agg(
        F.max("disclosure").alias("disclosure")).groupBy("doc_id", "key").agg(F.sort_array(F.collect_list(
            F.struct("start", F.lit(4).alias("kind"), "stop", "disclosure"))).alias("terms")), "term-spans")
    none = F.array().cast(terms.schema["terms"].dataType)
    terms = terms.withColumnsRenamed({"doc_id": "other_id", "key": "other_key"})
    same = F.col("doc_id").eqNullSafe(F.col("other_id")) & (F.col("key") == F.col("other_key"))
    return found.select("doc_id", "key", "base").join(terms, same, "left").select(
        "doc_id", "key", "base", F.coalesce("terms", none).alias("terms"))


def private_spans(docs: DataFrame, disclosure: float = DISCLOSURE, least_texts: int = LEAST_TEXTS) -> DataFrame:
    """Personal data of every row of ``docs`` (doc_id, text), in code points.

    Returns doc_id, base (identifiers) and terms (revealing words), arrays of
    start, kind (a place in ``KINDS``) and stop; terms also have their disclosure.
    Null and empty texts have none.  Other columns are not read.
    """
    return _spans(docs, disclosure, least_texts).drop("key")


def span_digest(spans: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the identifiers and the text form of all spans, from ``private_spans``."""
    def run(batches):
        for batch in batches:
            base, terms = ([[(x["start"], x["kind"], x["stop"]) for x in row] for row in batch[c].to_pylist()]
                           for c in ("base", "terms"))
            counts = [pa.array([sum(x[1] == k for x in row) for row in base], pa.int64()) for k in range(4)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *counts, pa.array([hashlib.sha256(joined(x).encode()).hexdigest() for x in base], pa.string()),
                 pa.array([joined(x + y) for x, y in zip(base, terms)], pa.string())],
                ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])
    return spans.mapInArrow(run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def masked(text: str | None, base: list[dict], terms: list[dict]) -> str | None:
    """``text`` with identifiers as their kind in brackets, terms as ``[TERM]`` or, when near certain, left out."""
    if text is None:
        return None
    out, at = [], 0
    for x in sorted([*base, *terms], key=lambda x: (x["start"], x["kind"])):
        if x["stop"] > at:
            out.append(text[at:max(at, x["start"])])
            out.append("" if x.get("disclosure", 0) >= CERTAIN else f"[{KINDS[x['kind']].upper()}]")
            at = x["stop"]
    return "".join(out) + text[at:]


def _mask(batches):
    for batch in batches:
        rows = zip(*(batch[c].to_pylist() for c in ("text", "base", "terms")))
        texts = pa.array([masked(t, b or [], x or []) for t, b, x in rows], pa.string())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], texts, batch["rest"]], ["doc_id", "text", "rest"])


def sanitize(docs: DataFrame, disclosure: float = DISCLOSURE, least_texts: int = LEAST_TEXTS) -> DataFrame:
    """``docs`` with personal data masked in ``text``; other columns stay as they are, whatever their names."""
    spans = _spans(docs, disclosure, least_texts).where("size(base) + size(terms) > 0").dropDuplicates(["doc_id", "key"])
    spans = spans.withColumnsRenamed({"doc_id": "other_id", "key": "other_key"})
    rows = packed(docs, ["doc_id", "text"])
    same = F.col("doc_id").eqNullSafe(F.col("other_id")) & (F.col("key") == F.col("other_key"))
    clean = _keyed(rows).join(spans, same, "left").select(*rows.columns, "base", "terms").mapInArrow(_mask, rows.schema)
    return unpacked(clean, docs.columns, ["doc_id", "text"])
