"""WARC archives of web pages, written and read through an index.

Writing gives one index row per record: file, offset, length, URL and digest.
Reading starts from index rows: it sorts the wanted records by place, joins
neighbouring byte ranges into one read each, and parses the records out of
them.  Every record is a gzip member of its own, so any range can be read
alone.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Payloads from this size on are stored once; equal later ones revisit them.
LEAST_REVISIT_BYTES = 100
#: Ranges up to this far apart are read together, in reads of at most READ_BYTES.
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20
FILE_BYTES = 256 << 20
TASK_BYTES = 16 << 20

INDEX = "file string, offset long, length long, url string, digest string, record_id long"
RECORDS = (
    "record_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)


def plan_records(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``record_id``, ``url``, ``payload``, its ``digest`` and ``refers_to``.

    Among equal payloads of at least ``LEAST_REVISIT_BYTES`` the record with
    the smallest id is stored and the others refer to it.  Only ids and
    digests are compared; payloads are not moved for it beyond one join.
    """
    payload = F.coalesce(F.col(html).cast("binary"), F.lit(b""))
    records = pages.select(
        F.col(key).alias("record_id"), F.col(url).alias("url"), payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    large = records.where(F.length("payload") >= LEAST_REVISIT_BYTES).select("record_id", "digest")
    stored = (
        large.groupBy("digest").agg(F.min("record_id").alias("refers_to"), F.count("*").alias("n"))
        .where("n > 1").drop("n")
    )
    revisits = large.join(stored, "digest").where("record_id > refers_to").select("record_id", "refers_to")
    return records.join(revisits, "record_id", "left")


def _record(row: dict, date: str) -> bytes:
    """One WARC record of an HTTP response, or of a revisit without its payload."""
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row['payload'])}\r\n\r\n"
    block = http.encode() + (b"" if revisit else row["payload"])
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{row['record_id']}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{row['digest']}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if row["url"] is not None:
        head.append(f"WARC-Target-URI: {quote(row['url'], safe=_URL_SAFE)}")
    if revisit:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <urn:page:{row['refers_to']}>")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


_URL_SAFE = "".join(chr(c) for c in range(33, 127))


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri) if ":/" in uri else (fs.LocalFileSystem(), uri)


def write_archives(records: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write ``plan_records`` rows as ``.warc.gz`` files in ``folder``; return their index.

    ``folder`` is storage that every executor reaches (a path or URI).  The
    index is stored beside the archives.  Files get new names on every try
    of a task; those of a lost try are in no index and are never read.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open(f"{folder}/archives")
        system.create_dir(path, recursive=True)
        out, name, offset = None, "", 0
        for batch in batches:
            index = []
            for row in batch.to_pylist():
                if out is None or offset >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{path}/{name}", compression=None)
                data = gzip.compress(_record(row, date), 6, mtime=0)
                out.write(data)
                index.append((name, offset, len(data), row["url"], row["digest"], row["record_id"]))
                offset += len(data)
            yield _batch(index, batch_schema)
        if out is not None:
            out.close()

    batch_schema = _arrow_schema(INDEX)
    records.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return records.sparkSession.read.parquet(f"{folder}/index")


def _arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, ddl.split(", "))])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, field.type) for c, field in zip(columns, schema, strict=True)], schema=schema
    )


def parse_record(data: bytes) -> tuple:
    """The fields of ``RECORDS`` from one uncompressed record.

    A revisit has a null payload; its size and digest are those of the full
    payload it refers to, as its headers state them.
    """
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, rest = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    revisit = fields["WARC-Type"] == "revisit"
    number = lambda name: int(fields[name].strip("<>").rpartition(":")[2])
    return (
        number("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"],
        number("WARC-Refers-To") if revisit else None,
        size, fields["WARC-Payload-Digest"].removeprefix("sha256:"), None if revisit else rest,
    )


def coalesce_ranges(ranges: list[tuple[int, int]]) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """Join sorted ``(offset, length)`` ranges that lie close together.

    Yields the start and length of each read and the ranges that it covers.
    """
    group: list[tuple[int, int]] = []
    end = 0
    for offset, length in ranges:
        if group and (offset > end + GAP_BYTES or offset + length - group[0][0] > READ_BYTES):
            yield group[0][0], end - group[0][0], group
            group = []
        group.append((offset, length))
        end = offset + length
    if group:
        yield group[0][0], end - group[0][0], group


def read_records(selected: DataFrame, folder: str) -> DataFrame:
    """The records that the ``selected`` index rows point to, as ``RECORDS``.

    Index rows are dealt out by file and stretch of the file, so a large
    archive is read by many tasks, each from front to back.  A task reads
    about TASK_BYTES.
    """
    schema = _arrow_schema(RECORDS)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open(f"{folder}/archives")
        name, stream = None, None
        for batch in batches:
            by_file: dict[str, list[tuple[int, int]]] = {}
            for file, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                by_file.setdefault(file, []).append((offset, length))
            for file, ranges in by_file.items():
                if file != name:
                    name, stream = file, system.open_input_file(f"{path}/{file}")
                for start, length, parts in coalesce_ranges(ranges):
                    data = stream.read_at(length, start)
                    yield _batch(
                        [parse_record(gzip.decompress(data[at - start : at - start + n])) for at, n in parts], schema
                    )

    stretch = F.floor(F.col("offset") / F.lit(READ_BYTES))
    # Index rows are small, so Spark would give them all to one task.
    size = selected.agg(F.sum("length")).first()[0] or 0
    placed = selected.select("file", "offset", "length").repartition(size // TASK_BYTES + 1, "file", stretch)
    return placed.sortWithinPartitions("file", "offset").mapInArrow(read, RECORDS)
