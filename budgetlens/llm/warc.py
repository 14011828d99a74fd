"""Write web pages as sharded WARC archives that come out the same on every run, and read them."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from budgetlens.llm.storage import committed_file, opened_file, stored
from budgetlens.session import run_folder

ROLL_BYTES = 64_000_000
SHARD_BYTES = 64_000_000
DATE = "2024-01-01T00:00:00Z"
MANIFEST = "path string, records long, bytes long, sha1 string"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload string"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _uri(text: str) -> str:
    """An address without characters that would end a header line."""
    return re.sub(r"[\x00-\x20\x7f]", lambda x: f"%{ord(x[0]):02X}", text)


def record_bytes(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, date: str = DATE) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names an equal payload's page.

    Both carry the HTTP header with the full payload's length, and the payload's digest.
    """
    payload = (html or "").encode("utf-8", "surrogatepass")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    name = "none" if page_id is None else page_id
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{name}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {_uri(url) if url else f'urn:page:{name}'}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {IDENTICAL}"]
    head += [f"WARC-Payload-Digest: sha1:{_digest(payload)}", f"WARC-Block-Digest: sha1:{_digest(block)}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def shard_starts(pages: DataFrame, shard_bytes: int) -> np.ndarray:
    """The first page_id of each shard but the first, so that shards hold about ``shard_bytes`` of HTML each.

    The bytes before each page_id are added up exactly. Spark sorts the ids into ranges that differ
    from run to run, but the sums over them do not.
    """
    sizes = pages.where("page_id IS NOT NULL").groupBy("page_id").agg(F.sum(F.coalesce(F.octet_length("html"), F.lit(0)) + 1).alias("size"))
    ranges = stored(sizes.repartitionByRange("page_id").withColumn("range", F.spark_partition_id()), "page-sizes")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy(F.col("range").alias("_range")).agg(F.sum("size").alias("_size"), F.min("range").alias("range")).select(
        "_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("range").orderBy("page_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranges.withColumn("_before", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(offsets, F.col("range") == F.col("_range"))
    shards = placed.groupBy(F.expr(f"(_offset + _before) div {int(shard_bytes)}L").alias("shard")).agg(F.min("page_id").alias("start"))
    return np.array(sorted(x.start for x in shards.collect())[1:], np.int64)


def write_archives(pages: DataFrame, folder: str | None = None, roll_bytes: int = ROLL_BYTES, least_bytes: int = 0,
                   date: str = DATE, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write one record per page, in order of page_id, and return the manifest of the files.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the largest
    page_id is a response and the others revisit it. Pages are cut by page_id into shards of about
    ``shard_bytes`` of HTML. A file ends with its shard, or once its compressed size reaches
    ``roll_bytes``, so the same pages give the same files on every run. Files get their names when they are complete, and only files in
    the manifest (``path``, ``records``, ``bytes``, ``sha1``) belong to the archive.

    A null html is an empty payload; a page without a url gets a name made from its page_id; a
    page without page_id is always a response, as no record can name it. Repeated rows are
    written each, as responses if theirs is the largest page_id. An empty table gives no file.
    Only ``page_id``, ``url`` and ``html`` are read.
    """
    folder = folder or run_folder(pages.sparkSession, "archives")
    html = F.coalesce(F.col("html"), F.lit(""))
    marks = pages.where(F.col("page_id").isNotNull() & (F.octet_length(html) >= least_bytes)).select("page_id", F.sha1(html).alias("_sha"))
    first = marks.groupBy(F.col("_sha").alias("_of")).agg(F.max("page_id").alias("refers_to"), F.count("*").alias("_copies")).where("_copies > 1")
    revisits = marks.join(first, F.col("_sha") == F.col("_of")).where("page_id < refers_to").select("page_id", "refers_to", "_sha").distinct()
    none = F.lit(None).cast("string")
    rows = pages.select("page_id", "url", "html", F.lit(None).cast("long").alias("refers_to"), none.alias("_sha")).unionAll(
        revisits.select("page_id", none, none, "refers_to", "_sha"))
    starts = shard_starts(pages, shard_bytes)

    @F.pandas_udf("int")
    def shard_of(page_ids: pd.Series) -> pd.Series:
        ids = page_ids.fillna(np.iinfo(np.int64).min).astype("int64")
        return pd.Series(np.searchsorted(starts, ids, "right"), dtype="int32")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, shard, number, known, latest = TaskContext.get(), None, 0, {}, None
        files, out, path, records, size, sha = ExitStack(), None, "", 0, 0, None
        with files:
            for batch in batches:
                for page_id, url, text, refers_to, digest, own in zip(*(column for column in batch.columns)):
                    page_id, refers_to, own = page_id.as_py(), refers_to.as_py(), own.as_py()
                    if own != shard:
                        if out is not None:
                            files.close()
                            yield _row(path, records, size, sha)
                        out, shard, number = None, own, 0
                    if page_id != latest:
                        known, latest = {}, page_id
                    if refers_to is not None:
                        known[digest.as_py()] = refers_to
                        continue
                    text = text.as_py()
                    to = known.get(hashlib.sha1((text or "").encode("utf-8", "surrogatepass")).hexdigest()) if known else None
                    if out is None:
                        path = f"{folder}/pages-{shard:06d}-{number:06d}.warc.gz"
                        out, records, size, sha = files.enter_context(committed_file(path, task.taskAttemptId())), 0, 0, hashlib.sha1()
                    member = zlib.compressobj(6, zlib.DEFLATED, 31)
                    packed = member.compress(record_bytes(page_id, url.as_py(), text, to, date)) + member.flush()
                    out.write(packed)
                    sha.update(packed)
                    records, size = records + 1, size + len(packed)
                    if size >= roll_bytes:
                        files.close()
                        yield _row(path, records, size, sha)
                        out, number = None, number + 1
        if out is not None:
            yield _row(path, records, size, sha)

    dealt = rows.withColumn("_shard", shard_of("page_id")).repartition(len(starts) + 1, "_shard")
    ordered = dealt.sortWithinPartitions("_shard", "page_id", F.col("refers_to").desc_nulls_last(), "url", "html")
    return stored(ordered.mapInArrow(write, MANIFEST), "archive-manifest")


def _row(path: str, records: int, size: int, sha) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([path]), pa.array([records]), pa.array([size]), pa.array([sha.hexdigest()])],
                                      ["path", "records", "bytes", "sha1"])


def parse_records(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and block of every record in a stream of uncompressed WARC bytes."""
    while line := file.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"a record starts with {line[:40]!r}")
        head = {}
        while (line := file.readline()) != b"\r\n":
            name, _, value = line.decode().rstrip("\r\n").partition(": ")
            head[name] = value
        block = file.read(int(head["Content-Length"]))
        if file.read(4) != b"\r\n\r\n" or f"sha1:{_digest(block)}" != head["WARC-Block-Digest"]:
            raise ValueError(f"record {head.get('WARC-Record-ID')} is damaged")
        yield head, block


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def read_archives(manifest: DataFrame) -> DataFrame:
    """All records of the archives in a manifest, with checked digests; revisits have no payload."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import gzip
        names = [x.split()[0] for x in RECORDS.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        for path in (x for batch in batches for x in batch.column(0).to_pylist()):
            rows, held = [], 0
            with opened_file(path) as raw, gzip.GzipFile(fileobj=raw) as file:
                for head, block in parse_records(file):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                    revisit = head["WARC-Type"] == "revisit"
                    if not revisit and (len(payload) != length or _digest(payload) != digest):
                        raise ValueError(f"the payload of {head['WARC-Record-ID']} is damaged")
                    rows.append((_page(head["WARC-Record-ID"]), head["WARC-Target-URI"], head["WARC-Type"], _page(head.get("WARC-Refers-To")),
                                 length, digest, None if revisit else payload.decode("utf-8", "replace")))
                    held += len(payload)
                    if held > 8_000_000 or len(rows) >= 5000:
                        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)

    return manifest.select("path").repartition(max(1, manifest.count()), "path").mapInArrow(read, RECORDS)
