"""WARC archives: write pages, normalise monolithic gzip files, read by offset.

An archive compressed as one gzip stream must be inflated from its start to
reach any record.  :func:`normalise` inflates each file once, rewrites every
record as a gzip member of its own and writes a sidecar index with the offset
and length of each, so that :func:`read_pages` opens records independently.

Binary files are written by Spark's text sink, which works on any storage.
The sink ends each value with a separator, so the separator is chosen to be
the last byte that the value has to have anyway.

Defined results: a null page is an empty payload, a null ``page_id`` is read
back as null, and an empty table gives archives without records.  Each file is
handled by one task, so archives should be a few hundred MB at most.
"""

from __future__ import annotations

import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import unquote

import numpy as np
import pandas as pd
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType

from tillroll.session import cut_lineage

_GZIP = 16 + zlib.MAX_WBITS
_CHUNK = 1 << 20

#: Compressed bytes that a task reads.
READ_BYTES = 8 << 20

PAGE_SCHEMA = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
               "refers_to long")


def digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def page_record(page_id: int | None, url: str | None, payload: bytes, payload_digest: str,
                refers_to: int | None, date: str) -> bytes:
    """One WARC record: the page, or a revisit that names the page with the
    same payload."""
    number = lambda n: "" if n is None or pd.isna(n) else int(n)
    revisit = not pd.isna(refers_to)
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    fields = {"WARC-Type": "revisit" if revisit else "response",
              "WARC-Record-ID": f"<urn:page:{number(page_id)}>", "WARC-Date": date}
    if url:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if revisit:
        fields["WARC-Refers-To"] = f"<urn:page:{number(refers_to)}>"
        fields["WARC-Profile"] = ("http://netpreserve.org/warc/1.1/revisit/"
                                  "identical-payload-digest")
    fields |= {"WARC-Payload-Digest": f"sha1:{payload_digest}",
               "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0,
                   date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page, each file compressed as a single stream.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the largest ``page_id`` is stored and the others revisit it.  Repeated
    payloads are found by their digests.  A bitmap of fixed size marks those, so
    that nearly all other pages are written where they are read.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    digests = rows.where(F.octet_length("payload") >= least_bytes).select("page_id", "digest")
    stored = cut_lineage(digests.groupBy("digest").agg(F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("n"))
                         .where("n > 1").drop("n"))
    bit = F.conv(F.substring("digest", 1, 6), 16, 10).cast("int")
    marked = np.zeros(1 << 24, bool)
    marked[stored.select(bit.alias("bit")).distinct().toPandas()["bit"]] = True
    bitmap = np.packbits(marked)

    @F.pandas_udf(BooleanType())
    def may_repeat(bits: pd.Series) -> pd.Series:
        return pd.Series(bitmap[bits // 8] >> (7 - bits % 8) & 1 == 1)

    # what revisits what is settled without payloads; these then meet it page by page
    revisits = (digests.join(stored.hint("merge"), "digest").where(~F.col("page_id").eqNullSafe(F.col("stored")))
                .select(F.col("page_id").alias("visitor"), F.col("digest").alias("seen"),
                        F.col("stored").cast("string").alias("refers_to")).distinct())
    doubtful = rows.where(may_repeat(bit)).join(
        revisits.hint("merge"), F.col("page_id").eqNullSafe(F.col("visitor")) & (F.col("digest") == F.col("seen")), "left")
    records = rows.where(~may_repeat(bit)).withColumn("refers_to", F.lit(None).cast("string")).unionByName(
        doubtful.select(*rows.columns, "refers_to"))

    @F.pandas_udf(BinaryType())
    def record(page_id: pd.Series, url: pd.Series, payload: pd.Series, digest: pd.Series,
               refers_to: pd.Series) -> pd.Series:
        return pd.Series([page_record(i, u, p, b32encode(bytes.fromhex(d)).decode(), r, date)[:-1]
                          for i, u, p, d, r in zip(page_id, url, payload, digest, refers_to)],
                         dtype=object)

    (records.select(record(F.col("page_id").cast("string"), "url", "payload", "digest", "refers_to")
                    .cast("string"))
     .write.option("lineSep", "\n").option("compression", "gzip").text(path))


def split_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """The records of an inflated archive, whatever the chunks' bounds."""
    data = b""
    for chunk in chunks:
        data += chunk
        at = 0
        while (head := data.find(b"\r\n\r\n", at)) >= 0:
            length = re.search(rb"(?im)^content-length:[ \t]*(\d+)", data[at:head + 2])
            if not length:
                raise ValueError("a WARC record has no Content-Length")
            end = head + 4 + int(length[1]) + 4
            if end > len(data):
                break
            yield data[at:end]
            at = end
        data = data[at:]
    if data:
        raise ValueError("a WARC file ends within a record")


def inflate(raw: bytes) -> Iterator[bytes]:
    """Inflate a gzip file of one or more members piece by piece."""
    while raw:
        stream = zlib.decompressobj(_GZIP)
        while not stream.eof:
            piece = stream.decompress(raw, _CHUNK)
            raw = stream.unused_data if stream.eof else stream.unconsumed_tail
            if piece:
                yield piece
            elif not stream.eof and not raw:
                raise ValueError("a gzip file is cut short")


def deflate(record: bytes) -> bytes:
    """``record`` as one gzip member.  A member ends with its length; where that
    doesn't end in a zero byte, an empty member follows that does."""
    out = b""
    for content in (record, b""):
        stream = zlib.compressobj(6, zlib.DEFLATED, _GZIP)
        out += stream.compress(content) + stream.flush()
        if out.endswith(b"\0"):
            break
    return out


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    part, offset, size, rows = TaskContext.get().partitionId(), 0, 0, []
    frame = lambda: pd.DataFrame(rows, columns=["part", "offset", "length", "member"])
    for batch in batches:
        for content in batch["content"]:
            for record in split_records(inflate(content)):
                member = deflate(record)
                rows.append((part, offset, len(member), member[:-1]))
                offset, size = offset + len(member), size + len(member)
                if size > 8 * _CHUNK:
                    yield frame()
                    size, rows = 0, []
    yield frame()


def normalise(spark: SparkSession, source: str, target: str) -> None:
    """Rewrite the gzip archives in ``source`` with one member per record into
    ``target/archives``, and their offsets into ``target/index``: the number in
    the archive's file name (``part``), ``offset`` and ``length``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source)
    members = cut_lineage(files.select("content").mapInPandas(
        _members, "part int, offset long, length long, member binary"))
    members.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(f"{target}/archives")
    members.select("part", "offset", "length").write.parquet(f"{target}/index")


def parse_page(record: bytes) -> tuple[int | None, int, str, str, int | None]:
    """The fields of :data:`PAGE_SCHEMA`; a stored payload is measured anew."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(re.findall(r"(?m)^([\w-]+): (.*?)\r?$", head.decode()))
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(n) if (n := fields.get(name, "")[10:-1]) else None
    if fields["WARC-Type"] == "revisit":
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        found = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    else:
        size, found = len(payload), digest(payload)
    return page("WARC-Record-ID"), size, found, fields["WARC-Type"], page("WARC-Refers-To")


def _pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for path, spans in batch.groupby("path", sort=False):
            # neighbours are read in one go
            start, ends = int(spans["offset"].min()), spans["offset"] + spans["length"]
            storage, name = FileSystem.from_uri(unquote(path))
            with storage.open_input_file(name) as archive:
                content = archive.read_at(int(ends.max()) - start, start)
            rows += [parse_page(b"".join(inflate(content[a - start:b - start])))
                     for a, b in zip(spans["offset"], ends)]
        yield pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest",
                                          "record_type", "refers_to"]).astype(
            {"page_id": "Int64", "refers_to": "Int64"})


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of normalised archives, each opened at its offset.

    Only the index is moved between tasks, which then read about
    :data:`READ_BYTES` of the archives each, wherever a file begins or ends.
    """
    files = spark.read.format("binaryFile").load(f"{path}/archives").select(
        F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int").alias("part"),
        F.col("_metadata.file_path").alias("path"))
    index = spark.read.parquet(f"{path}/index").join(files, "part")
    size = spark.read.parquet(f"{path}/index").agg(F.sum("length")).first()[0] or 0
    return (index.select("path", "offset", "length")
            .repartitionByRange(1 + size // READ_BYTES, "path", "offset").sortWithinPartitions("path", "offset")
            .mapInPandas(_pages, PAGE_SCHEMA))
