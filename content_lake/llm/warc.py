"""WARC archives written and read as tables of payload chunks."""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from content_lake.llm.staging import written
from content_lake.session import new_run_dir
from content_lake.sources.tables import read_table

CHUNK = 1 << 20  # bytes of a payload in one row
SEGMENT = 1 << 25  # archive bytes that one task reads, about
END = b"\r\n\r\n"


def storage(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder's URI."""
    parts = urlsplit(folder)
    return (fs.LocalFileSystem(), parts.path) if parts.scheme in ("", "file") else fs.FileSystem.from_uri(folder)


def payload_chunks(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Chunk rows of all pages' payloads (html in UTF-8, null as empty), in order within each page.

    Of equal payloads of ``least_bytes`` or more, the one with the smallest page_id is the
    response and the others revisit it; a row that repeats that page_id is a response too.
    A revisit is one row without data.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha1(payload).alias("sha1"))
    firsts = written(hashed.groupBy("sha1").agg(F.min("page_id").alias("first_id")), "warc_payloads")
    revisits = (F.col("payload_bytes") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    last = F.when(F.col("refers_to").isNotNull(), 0).otherwise(F.greatest(F.lit(0), F.ceil(F.col("payload_bytes") / CHUNK) - 1))
    return (
        hashed.join(firsts, "sha1")
        .withColumn("refers_to", F.when(revisits, F.col("first_id")))
        .withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), last.cast("long"))))
        .select(
            "page_id", "url", "payload_bytes", "sha1", "refers_to", "chunk",
            F.when(F.col("refers_to").isNull(), F.substring("payload", (F.col("chunk") * CHUNK + 1).cast("int"), F.lit(CHUNK))).alias("data"),
        )
    )


def record_id(page_id) -> str:
    return f"<urn:page:{'' if pd.isna(page_id) else int(page_id)}>"


def page_of(record: str | None) -> int | None:
    number = (record or "").strip("<>").rpartition(":")[2]
    return int(number) if number else None


def heading(row, date: str) -> bytes:
    """WARC and HTTP headers of a record; a revisit has the HTTP headers alone."""
    digest = base64.b32encode(bytes.fromhex(row.sha1)).decode()
    revisit = not pd.isna(row.refers_to)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row.payload_bytes}\r\n\r\n"
    lines = [
        "WARC/1.0", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_id(row.page_id)}",
        f"WARC-Date: {date}", f"WARC-Target-URI: {quote(row.url or '', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + (0 if revisit else row.payload_bytes)}",
    ]
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest", f"WARC-Refers-To: {record_id(row.refers_to)}"]
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode()


def write_archives(chunks: DataFrame, folder: str) -> DataFrame:
    """Write chunk rows as gzipped WARC files and return a written table of their segments.

    Every record is a gzip member of its own, fed chunk by chunk. A task attempt writes a
    file with a name of its own, and only files of attempts that ended well are in the
    table, so a lost executor leaves at most a file that nothing reads.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = storage(folder)
        store.create_dir(path)
        file = f"{path}/pages-{uuid.uuid4().hex}.warc.gz"
        segments, begin, records, member = [], 0, 0, None
        with store.open_output_stream(file, compression=None) as out:
            for batch in batches:
                for row in batch.itertuples():
                    if row.chunk == 0:
                        if member:
                            out.write(member.compress(END) + member.flush())
                            if out.tell() - begin >= SEGMENT:
                                segments.append((file, begin, records))
                                begin, records = out.tell(), 0
                        member, records = zlib.compressobj(1, wbits=31), records + 1
                        out.write(member.compress(heading(row, date)))
                    if row.data is not None:
                        out.write(member.compress(row.data))
            if member:
                out.write(member.compress(END) + member.flush())
                segments.append((file, begin, records))
        yield pd.DataFrame(segments, columns=["file", "begin", "records"])

    return written(chunks.mapInPandas(write, "file string, begin long, records long"), "warc_segments")


CHUNK_ROW = "page_id long, record_type string, refers_to long, payload_bytes long, chunk long, data binary, digest string, last boolean"


def headers(stream) -> dict[str, str]:
    """Header fields up to the next empty line."""
    stream.readline()
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(": ")
        fields[name] = value
    return fields


def read_archives(segments: DataFrame, folder: str, with_data: bool = True) -> DataFrame:
    """Chunk rows of all records in ``segments``, streamed from the archives.

    ``digest`` is the base32 SHA-1 of the payload up to the end of the row's chunk, so the
    row marked ``last`` has that of the whole payload. A revisit is one row with the digest
    and length that its headers state. ``with_data`` false leaves the chunks' bytes out.
    """

    def rows(file: str, begin: int, records: int) -> Iterator[tuple]:
        with storage(folder)[0].open_input_file(file) as source:
            source.seek(begin)
            stream = gzip.GzipFile(fileobj=source)
            for _ in range(records):
                warc, http = headers(stream), headers(stream)
                page, left, kind = page_of(warc["WARC-Record-ID"]), int(http["Content-Length"]), warc["WARC-Type"]
                total, chunk, sha = left, 0, hashlib.sha1()
                if kind == "revisit":
                    yield page, kind, page_of(warc["WARC-Refers-To"]), total, 0, None, warc["WARC-Payload-Digest"].partition(":")[2], True
                while kind == "response" and (left or not chunk):
                    data = stream.read(min(CHUNK, left))
                    if len(data) < min(CHUNK, left):
                        raise EOFError(f"{file} ends within the record of page {page}")
                    sha.update(data)
                    left -= len(data)
                    yield page, kind, None, total, chunk, data if with_data else None, base64.b32encode(sha.digest()).decode(), not left
                    chunk += 1
                stream.read(len(END))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns, held = [c.split()[0] for c in CHUNK_ROW.split(", ")], []
        frame = lambda: pd.DataFrame(held, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})
        for batch in batches:
            for segment in batch.itertuples(index=False):
                for row in rows(*segment):
                    held.append(row)
                    if len(held) >= (16 if with_data else 5000):
                        yield frame()
                        held.clear()
        yield frame()

    # a segment is some MB of archive, so each is a task of its own
    return segments.repartition(max(1, segments.count())).mapInPandas(read, CHUNK_ROW)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then list the records as the archives hold them."""
    folder = new_run_dir(spark, "warc")
    segments = write_archives(payload_chunks(read_table(spark, data_dir, "pages")), folder)
    return read_archives(segments, folder, with_data=False).where("last").select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to"
    )
