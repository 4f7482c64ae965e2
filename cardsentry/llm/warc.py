"""WARC archives of crawled pages: written with an index, read back by byte ranges.

Equal payloads are stored once; the other records are ``revisit`` records that refer to the stored
one. The index says where every record lies, so a reader first selects index rows and then fetches
only those records, joining neighbours in a file into one read.
"""

from __future__ import annotations

import math
import re
import time
import uuid
import zlib
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.sources.storage import run_dir
from cardsentry.sources.tables import table_path

STORED_ONCE = 1000  # bytes from which equal payloads are stored once
FILE_BYTES = 256 << 20
GAP, READ = 64 << 10, 8 << 20  # bytes skipped rather than starting a new read; bytes of one read

_INDEX = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, "
    "file string, offset long, length long"
)


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member; a revisit holds no payload."""
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}"]
    head += [f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: quote(c[0]), url))
    if refers_to is not None:
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + payload
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress("\r\n".join(head).encode()) + packer.compress(block + b"\r\n\r\n") + packer.flush()


def payload_of(member: bytes) -> bytes:
    """The payload in a record that ``record`` made."""
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    length = int(re.search(rb"\r\nContent-Length: (\d+)", head)[1])
    return rest[:length].partition(b"\r\n\r\n")[2]


def writer(folder: str, date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Write each task's records to files of its own and return their index rows.

    A task that runs again writes new files; only the index rows of the run that counts are kept,
    so files of a lost run are never read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        out, name, offset = None, "", 0
        for batch in batches:
            rows = []
            for page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or offset >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                payload = (html or "").encode() if refers_to is None else b""
                member = record(page_id, url, payload, digest, refers_to, date)
                out.write(member)
                kind = "response" if refers_to is None else "revisit"
                rows.append((page_id, url, kind, refers_to, digest, name, offset, len(member)))
                offset += len(member)
            if rows:
                columns = dict(zip((c.split()[0] for c in _INDEX.split(", ")), zip(*rows)))
                kinds = {"url": pa.string(), "record_type": pa.string(), "payload_digest": pa.string(), "file": pa.string()}
                yield pa.RecordBatch.from_pydict({n: pa.array(v, kinds.get(n, pa.int64())) for n, v in columns.items()})
        if out is not None:
            out.close()

    return run


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for every row of ``pages`` under ``folder``, and return the stored index.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. The payload is the
    html in UTF-8, nothing for a null. Among equal payloads of at least 1000 bytes the row with the
    largest ``page_id`` holds the payload and the others refer to it; rows that repeat that
    ``page_id`` hold it too. An empty table gives an empty index. ``folder`` must be open to all
    executors: a path, or an address that ``pyarrow`` can write to.
    """
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit(""))
    digested = pages.select("page_id", "url", "html", F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("bytes"))
    (
        digested.where((F.col("bytes") >= STORED_ONCE) & F.col("page_id").isNotNull())
        .groupBy("digest")
        .agg(F.max("page_id").alias("holder"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", "holder")
        .write.parquet(f"{folder}/repeated")
    )
    repeated = spark.read.parquet(f"{folder}/repeated")
    store, root = _open(folder)
    store.create_dir(f"{root}/records", recursive=True)
    refers_to = F.when(F.col("page_id") != F.col("holder"), F.col("holder"))
    date = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
    (
        digested.join(repeated, "digest", "left")
        .select("page_id", "url", "html", "digest", refers_to.alias("refers_to"))
        .mapInArrow(writer(f"{folder}/records", date), _INDEX)
        .write.parquet(f"{folder}/index")
    )
    return spark.read.parquet(f"{folder}/index")


def reader(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Fetch records whose index rows arrive by file and offset, neighbours in one read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)

        def fetched(rows: list[tuple]) -> pa.RecordBatch:
            start = rows[0][2]
            with store.open_input_file(f"{root}/{rows[0][1]}") as source:
                data = source.read_at(rows[-1][2] + rows[-1][3] - start, start)
            payloads = [payload_of(data[offset - start : offset - start + length]) for _, _, offset, length in rows]
            return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array(payloads, pa.binary())], names=["page_id", "payload"])

        waiting: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if waiting:
                    _, file, offset, length = waiting[-1]
                    if row[1] != file or row[2] - offset - length > GAP or row[2] + row[3] - waiting[0][2] > READ:
                        yield fetched(waiting)
                        waiting = []
                waiting.append(row)
        if waiting:
            yield fetched(waiting)

    return run


def read_payloads(selected: DataFrame, folder: str) -> DataFrame:
    """``page_id`` and ``payload`` of the ``response`` records among the ``selected`` index rows.

    The index is small beside the records, so its stored lengths decide how many tasks fetch them: one for
    each read, up to the number of cores, and more where a task would fetch over ``FILE_BYTES``.
    """
    wanted = selected.where("record_type = 'response'").select("page_id", "file", "offset", "length")
    stored = wanted.agg(F.sum("length")).first()[0] or 0
    cores = selected.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, min(cores, math.ceil(stored / READ)), math.ceil(stored / FILE_BYTES))
    return (
        wanted.repartition(tasks, "file", F.floor(F.col("offset") / READ))
        .sortWithinPartitions("file", "offset")
        .mapInArrow(reader(f"{folder}/records"), "page_id long, payload binary")
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does the archive give back every page? Size and digest of the payloads read from it."""
    folder = run_dir(spark, "warc")
    index = write_archives(spark.read.parquet(table_path(tables_dir, "pages")), folder)
    payloads = read_payloads(index, folder)
    payloads.select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest")
    ).write.parquet(f"{folder}/read")
    read = spark.read.parquet(f"{folder}/read")
    responses = read.select("page_id", "payload_bytes", "payload_digest", F.lit("response").alias("record_type"), F.lit(None).cast("long").alias("refers_to"))
    held = read.dropDuplicates(["page_id", "payload_digest"]).withColumnRenamed("page_id", "refers_to")
    revisits = index.where("record_type = 'revisit'").select("page_id", "refers_to", "payload_digest", "record_type")
    return responses.unionByName(revisits.join(held, ["refers_to", "payload_digest"], "left").select(responses.columns))
