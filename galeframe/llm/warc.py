"""Sharded WARC archives of web pages.

Records are sorted by page over the cluster.  Each task writes its range to files
that are closed when their compressed size reaches a limit.  File names
follow from the pages inside.  Files are written
under temporary names and listed in a manifest, which Spark commits only for tasks
that succeeded; listed files then get their final names.  What a lost or repeated
task leaves behind is in no manifest and is never read.

Headers and digests are made anew from the payload.  Pages with equal payloads are
stored once: the first is a response, the others are revisits that refer to it.
Every record is its own gzip member, so an archive can be read from any record on.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeframe.llm.storage import stored

FILE_BYTES = 256 << 20
WARC_DATE = "2024-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str = WARC_DATE) -> bytes:
    """One record in WARC format 1.1, uncompressed; a revisit keeps the HTTP header but no payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + url.encode("unicode_escape").decode())
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_records(stream) -> Iterator[tuple]:
    """Records of an uncompressed stream in the columns of ``RECORDS``; checks the digest of every response."""
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"not the start of a WARC record: {line[:80]!r}")
        head = {}
        while (line := stream.readline()) != b"\r\n":
            name, _, value = line.decode().rstrip("\r\n").partition(": ")
            head[name] = value
        http, _, payload = stream.read(int(head["Content-Length"])).partition(b"\r\n\r\n")
        stream.read(4)
        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
        kind = head["WARC-Type"]
        if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"the payload of {head['WARC-Record-ID']} does not match its digest")
        page, other = (head.get(k, "").strip("<>").rpartition(":")[2] for k in ("WARC-Record-ID", "WARC-Refers-To"))
        url = head.get("WARC-Target-URI")
        yield (int(page) if page else None, None if url is None else url.encode().decode("unicode_escape"), kind,
               int(other) if other else None, digest, int(http.rpartition(b": ")[2]),
               payload if kind == "response" else None)


def _write(folder: str, file_bytes: int):
    def run(batches):
        where, root = fs.FileSystem.from_uri(folder)
        out = name = None
        size = count = first = last = number = 0

        def close() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pylist(
                [{"written": name, "number": number, "first_page": first, "last_page": last, "records": count, "bytes": size}])

        for batch in batches:
            for k in range(batch.num_rows):
                page, url, html, refers_to = (batch[c][k].as_py() for c in ("page_id", "url", "html", "refers_to"))
                if out is None:
                    name, size, count, first = f"writing-{uuid.uuid4().hex}", 0, 0, page
                    out = where.open_output_stream(f"{root}/{name}", compression=None)
                data = gzip.compress(record(page, url, (html or "").encode(), refers_to), 6, mtime=0)
                out.write(data)
                size, count, last = size + len(data), count + 1, page
                if size >= file_bytes:
                    yield close()
                    out, number = None, number + 1
        if out is not None:
            yield close()
    return run


def file_name(first_page: int | None, last_page: int | None, number: int) -> str:
    """Name of the file that holds the pages of a range; ``number`` counts the files of one task."""
    first, last = ("none" if page is None else f"{page:020d}" for page in (first_page, last_page))
    return f"pages-{first}-{last}-{number:05d}.warc.gz"


def _rename(folder: str):
    """Give files their final names.  A repeated task finds its files renamed; two files with one name are an error."""
    def run(batches):
        where, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                row["file"] = file_name(row["first_page"], row["last_page"], row["number"])
                written, final = where.get_file_info([f"{root}/{row['written']}", f"{root}/{row['file']}"])
                if written.type != fs.FileType.NotFound:
                    if final.type != fs.FileType.NotFound:
                        raise FileExistsError(f"two archives would be called {row['file']}")
                    where.move(written.path, final.path)
                elif final.type == fs.FileType.NotFound:
                    raise FileNotFoundError(f"the archive {row['file']} was written but is missing")
                del row["written"], row["number"]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(
                [("file", pa.string()), *((c, pa.int64()) for c in ("first_page", "last_page", "records", "bytes"))]))
    return run


def write_archive(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files to ``folder``; return the manifest.

    ``folder`` is a new folder as a URI that driver and executors share.  The
    manifest, one row per file, is also kept there as Parquet.  Null html is an
    empty payload.  Payloads shorter than ``least_bytes`` are never stored as
    revisits.  Repeated rows of a page are each written; those of a response are
    responses.  An empty table gives an empty manifest.
    """
    spark = pages.sparkSession
    where, root = fs.FileSystem.from_uri(folder)
    where.create_dir(root)
    html = F.coalesce("html", F.lit(""))
    digests = stored(pages.select("page_id", F.sha1(html).alias("digest"), F.octet_length(html).alias("size")), "digests")
    firsts = stored(digests.where(F.col("size") >= least_bytes).groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1"), "first-pages")
    revisits = stored(digests.join(firsts, "digest").where("page_id > refers_to").select(
        F.col("page_id"), "refers_to", "digest").distinct(), "revisits")
    rows = pages.select("page_id", "url", "html", F.sha1(html).alias("digest")).join(
        revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")
    written = f"{folder}/_written"
    rows.repartitionByRange("page_id").sortWithinPartitions("page_id", "url").mapInArrow(
        _write(folder, file_bytes), "written string, number long, first_page long, last_page long, records long, bytes long",
    ).write.parquet(written)
    spark.read.parquet(written).mapInArrow(
        _rename(folder), "file string, first_page long, last_page long, records long, bytes long",
    ).write.parquet(f"{folder}/_manifest")
    return spark.read.parquet(f"{folder}/_manifest")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the files in the manifest of ``folder``, in the columns of ``RECORDS``.

    Files are streamed record by record; a revisit has no payload of its own.
    """
    def run(batches):
        where, root = fs.FileSystem.from_uri(folder)
        names = [x.strip() for x in RECORDS.split(",")]
        types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
        schema = pa.schema([(n.split()[0], types[n.split()[1]]) for n in names])
        for batch in batches:
            for name in batch["file"].to_pylist():
                with where.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    rows, size = [], 0
                    for row in parse_records(stream):
                        rows.append(row)
                        size += row[5]
                        if size > 4 << 20 or len(rows) == 5000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    files = spark.read.parquet(f"{folder}/_manifest").select("file")
    return files.repartition(spark.sparkContext.defaultParallelism, "file").mapInArrow(run, RECORDS)
