import base64
import gzip
import hashlib
import os

from galeframe.llm.warc import read_archive, write_archive


def test_pages_survive_a_round_trip(spark, tmp_path):
    html = ["<p>a</p>", "é😀" * 3000, "", None, "<p>a</p>", "b\r\n\r\nWARC/1.1\r\n", "<p>a</p>", "short"] * 5 + [f"{i}" * 99 for i in range(60)]
    rows = [(i * 7 % 101, None if i == 3 else f"http://h/{i}\n\u00fc", h, 1) for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload int")
    folder = f"file://{tmp_path}/archive"
    manifest = write_archive(pages, folder, file_bytes=1500).collect()
    assert len(manifest) > 5 and sum(r.records for r in manifest) == len(rows)
    for r in manifest:
        path = f"{tmp_path}/archive/{r.file}"
        assert os.path.getsize(path) == r.bytes and gzip.open(path).read(8) == b"WARC/1.1"
    first = {}
    for i, _, h, _ in sorted(rows, key=lambda r: r[0]):
        first.setdefault(h or "", i)
    found = {r.page_id: r for r in read_archive(spark, folder).collect()}
    assert len(found) == len(rows)
    for i, url, h, _ in rows:
        r, data = found[i], (h or "").encode()
        assert (r.url, r.payload_bytes) == (url, len(data))
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        own = first[h or ""] == i
        assert (r.record_type, r.refers_to, r.payload) == (("response", None, data) if own else ("revisit", first[h or ""], None))


def test_empty_table_and_size_limit(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string")
    assert write_archive(pages.limit(0), f"file://{tmp_path}/none").count() == 0
    assert read_archive(spark, f"file://{tmp_path}/none").count() == 0
    write_archive(pages, f"file://{tmp_path}/some", least_bytes=3)
    assert [r.record_type for r in read_archive(spark, f"file://{tmp_path}/some").collect()] == ["response"] * 3


def test_ranges_of_missing_and_zero_ids_keep_their_files(spark, tmp_path):
    """Each range has its own task here, so a null id, 0 and others end up in different files."""
    rows = [(page, "u", f"{page}-{k}") for page in (None, 0, *range(1, 41)) for k in range(40 if not page else 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        manifest = write_archive(pages, f"file://{tmp_path}/odd").collect()
        found = read_archive(spark, f"file://{tmp_path}/odd").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len({r.file for r in manifest}) == len(manifest) > 2
    assert sorted(r.payload.decode() for r in found) == sorted(html for _, _, html in rows)
