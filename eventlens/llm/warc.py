"""Write web pages as WARC archives, and read them back.

Records are sorted by page and cut into shards, which depend on the pages
alone, so the same pages always give the same files.  A shard starts a new
file when the compressed size reaches a limit.  Every record is a gzip member
of its own with headers, lengths and digests made anew from its payload.  A
payload that an earlier page already had is written as a revisit of that page.

Tasks write files under temporary names and report them.  Only after all have
finished are the reported files given their final names and listed in a
manifest.  Files of tasks that were lost or ran twice are in no manifest, and
readers open only what a manifest lists.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.sources.storage import checkpointed, new_work_dir
from eventlens.sources.tables import read_table

MANIFEST = "shard int, part int, file string, written string, records long, bytes long"
RECORDS = "page_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"
#: Buckets of the page histogram from which shards are cut.
BUCKETS = 4096


def _record(page: str, url: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One compressed WARC 1.1 record."""
    digest = lambda data: "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{quote(page, safe='')}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: {digest(payload)}",
        f"WARC-Block-Digest: {digest(block)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        headers.insert(4, f"WARC-Refers-To: <urn:page:{quote(refers_to, safe='')}>")
        headers.insert(5, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    data = "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _writer(folder: str, file_bytes: int, date: str):
    """A function that writes the sorted rows of a partition and reports its finished files."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        out = shard = None
        done, refers, linked = [], {}, None
        part = records = size = 0

        def close() -> None:
            out.close()
            done.append((shard, part, f"shard-{shard:06d}-{part:04d}.warc.gz", written, records, size))

        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.shard != shard:
                    if out:
                        close()
                    out, shard, part = None, row.shard, 0
                if row.html is None and row.target is not None:  # links come just before the rows of their page
                    refers = {**(refers if row.page == linked else {}), row.digest: row.target}
                    linked = row.page
                    continue
                if out and size >= file_bytes:
                    close()
                    out, part = None, part + 1
                if not out:
                    written, records, size = f"temporary-{uuid.uuid4().hex}", 0, 0
                    out = store.open_output_stream(f"{root}/{written}", compression=None)
                refers_to = refers.get(hashlib.sha1(row.html).hexdigest()) if refers and row.page == linked else None
                data = _record(row.page, row.url or "", row.html, refers_to, date)
                out.write(data)
                records, size = records + 1, size + len(data)
        if out:
            close()
        yield pd.DataFrame(done, columns=["shard", "part", "file", "written", "records", "bytes"])

    return write


def _publisher(folder: str):
    """A function that gives reported files their final names; running it again changes nothing."""

    def publish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.itertuples():
                if store.get_file_info(f"{root}/{row.written}").type != fs.FileType.NotFound:
                    store.move(f"{root}/{row.written}", f"{root}/{row.file}")
            yield batch

    return publish


def write_archives(
    pages: DataFrame,
    folder: str,
    shard_bytes: int = 32_000_000,
    file_bytes: int = 1_000_000_000,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) into the new ``folder`` and return its manifest.

    Of pages with equal payloads, the one with the smallest ``page_id`` is a
    response and the others revisit it.  Rows that repeat this id stay
    responses.  A page that occurs with several payloads has a record for each.  ``shard_bytes`` is the payload that a task gets, unless more
    falls on one 4096th of the id range; ``file_bytes`` is the compressed size
    at which a file is closed.

    A null ``html`` is an empty payload, a null ``url`` an empty one, and rows
    without ``page_id`` are written first under an empty id.  An empty table
    gives an empty manifest.  Other columns are ignored.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", payload.alias("html"))
    range_ = pages.agg(F.min("page_id"), F.max("page_id")).first()
    low, high = (range_[0] or 0), (range_[1] or 0)
    width = (high - low) // BUCKETS + 1
    bucket = F.coalesce(F.expr(f"(page_id - {low}L) div {width}L"), F.lit(0)).cast("int")
    shards, filled, shard = {}, 0, 0
    for b, size in sorted(pages.groupBy(bucket).agg(F.sum(F.octet_length("html") + 1)).collect()):  # BUCKETS rows at most
        if filled + size > shard_bytes and filled:
            filled, shard = 0, shard + 1
        shards[b] = shard
        filled += size
    of_bucket = F.array(*[F.lit(shards.get(b, 0)) for b in range(max(shards, default=0) + 1)])

    hashed = pages.select("page_id", F.sha1("html").alias("digest"))
    first = hashed.groupBy("digest").agg(F.min("page_id").alias("target"), F.count("*").alias("n")).where("n > 1")
    links = hashed.join(first, "digest").where("page_id <> target").select("page_id", "target", "digest").distinct()
    # Links and pages meet in the sorted partitions of the writer, so payloads are shuffled once.
    rows = pages.withColumn("target", F.lit(None).cast("long")).unionByName(links, allowMissingColumns=True)  # adds the digest
    page = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    placed = rows.select(
        F.get(of_bucket, bucket).alias("shard"), "page_id", page.alias("page"), "url", F.col("target").cast("string"), "digest", "html"
    )
    written = (
        placed.repartitionById(shard + 1, F.col("shard"))
        .sortWithinPartitions("shard", "page_id", F.col("html").isNotNull(), "url", "html")
        .drop("page_id")
        .mapInPandas(_writer(folder, file_bytes, date), MANIFEST)
    )
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    reported = checkpointed(written)
    manifest = reported.mapInPandas(_publisher(folder), MANIFEST).drop("written")
    manifest.write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def _parsed(data: bytes) -> tuple:
    """The fields of one uncompressed record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if response and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
    name = lambda key: unquote(fields[key][len("<urn:page:") : -1]) if key in fields else None
    return (
        name("WARC-Record-ID"),
        unquote(fields["WARC-Target-URI"]),
        fields["WARC-Type"],
        name("WARC-Refers-To"),
        digest,
        length,
        payload if response else None,
    )


def _reader(folder: str):
    """A function that reads the records of the files a manifest lists, a few megabytes at a time."""
    names = [field.split()[0] for field in RECORDS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file in batch["file"]:
                with store.open_input_stream(f"{root}/{file}", compression=None) as stream:
                    rows, size = [], 0
                    for data in _members(stream):
                        rows.append(_parsed(data))
                        size += len(data)
                        if size > 4_000_000:
                            yield pd.DataFrame(rows, columns=names)
                            rows, size = [], 0
                    yield pd.DataFrame(rows, columns=names)

    return read


def _members(stream) -> Iterator[bytes]:
    """The uncompressed members of a gzip stream, one after the other."""
    unpacker, parts = zlib.decompressobj(31), []
    while data := stream.read(1 << 20):
        while data:
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data
            if unpacker.eof:
                yield b"".join(parts)
                unpacker, parts = zlib.decompressobj(31), []
    if parts:
        raise EOFError("the last record is cut off")


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """All records of the archives that ``manifest`` lists, their payloads checked against the digests."""
    files = manifest.select("file")
    files = files.repartition(max(files.count(), 1))  # with a number, Spark does not merge the tasks of so small a table
    return files.mapInPandas(_reader(folder), RECORDS)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the table ``pages`` as WARC archives and report every page as read back from them."""
    pages = read_table(spark, base_dir, "pages")
    folder = new_work_dir(spark, "warc")
    if "://" not in folder and not folder.startswith("file:"):
        folder = f"file://{folder}"
    records = read_archives(write_archives(pages, folder), folder)
    number = lambda c: F.expr(f"try_cast({c} as bigint)").alias(c)
    return records.select(number("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to"))
