"""One table from every CSV member of every zip archive in a folder.

Spark's CSV reader cannot open zip archives, so archives are listed with the
``binaryFile`` source (``*.zip`` only; other files are skipped) and each
archive is unpacked by an executor inside ``mapInPandas``.  Parallelism is
one task per archive; an archive is a single binary value, so each must stay
under the 2 GB limit of one value.  Its members may be of any size: they are
unpacked and parsed as a stream.

Members are matched to the schema by their header names, so each member may
order its columns differently.  Text is decoded as UTF-8, falling back to
ISO-8859-1 for members that are not valid UTF-8 (or as ``encoding`` says).
An empty unquoted field is NULL and a quoted empty field is ''.
"""

from __future__ import annotations

import codecs
import csv
import datetime as dt
import io
import sys
import zipfile
from collections.abc import Iterable, Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FALLBACK_ENCODING = "ISO-8859-1"
#: What is held of a member at a time: bytes while its encoding is found, then rows.
PIECE_BYTES, FRAME_ROWS = 1 << 20, 10_000


def _encoding_of(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> str:
    """UTF-8 if the whole member is, read piece by piece; else the fallback."""
    decoder = codecs.getincrementaldecoder("utf-8")()
    with archive.open(member) as raw:
        try:
            while piece := raw.read(PIECE_BYTES):
                decoder.decode(piece)
            decoder.decode(b"", final=True)
        except UnicodeDecodeError:
            return FALLBACK_ENCODING
    return "utf-8-sig"  # spreadsheets put a byte-order mark first


def _converter(dtype: T.DataType):
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        return int
    if isinstance(dtype, T.DoubleType):
        return float
    if isinstance(dtype, T.DecimalType):
        from decimal import Decimal

        return Decimal
    if isinstance(dtype, T.DateType):
        return dt.date.fromisoformat
    if isinstance(dtype, T.TimestampType):
        return lambda s: dt.datetime.fromisoformat(s.replace("Z", "+00:00"))
    if isinstance(dtype, T.BooleanType):
        return lambda s: s.lower() == "true"
    return str


def _rows(text: Iterable[str], schema: T.StructType) -> Iterator[pd.DataFrame]:
    """The lines' records, FRAME_ROWS at a time."""
    csv.field_size_limit(sys.maxsize)
    reader = csv.reader(text, quoting=csv.QUOTE_NOTNULL)
    header = next(reader, None)
    if header is None:
        return
    position = {name: i for i, name in enumerate(header)}
    if missing := [f.name for f in schema.fields if f.name not in position]:
        raise ValueError(f"columns missing from a member's header: {', '.join(missing)}")
    fields = [(f.name, position[f.name], _converter(f.dataType)) for f in schema.fields]
    records = filter(None, reader)
    while some := list(islice(records, FRAME_ROWS)):
        columns = {}
        for name, i, convert in fields:
            values = (record[i] if i < len(record) else None for record in some)
            columns[name] = pd.Series([None if value is None else convert(value) for value in values], dtype=object)
        yield pd.DataFrame(columns)


def _unpack(content: bytes, schema: T.StructType, encoding: str | None) -> Iterator[pd.DataFrame]:
    """Rows of all CSV members; members are unpacked as they are read."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        for member in archive.infolist():
            if not member.is_dir() and member.filename.lower().endswith(".csv"):
                with archive.open(member) as raw:
                    yield from _rows(io.TextIOWrapper(raw, encoding or _encoding_of(archive, member), newline=""), schema)


def scan_zipped_csv(
    spark: SparkSession, folder: str, schema: T.StructType, encoding: str | None = None
) -> DataFrame:
    """Rows of every ``.csv`` member of every ``.zip`` archive in ``folder``, typed by ``schema``."""
    archives = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").option("recursiveFileLookup", "false")
    ).load(folder)

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                yield from _unpack(content, schema, encoding)

    return archives.select("content").mapInPandas(unpack, schema)
