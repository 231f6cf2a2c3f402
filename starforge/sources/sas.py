"""A Spark data source for SAS7BDAT files.

A file is a header and pages of equal length. The first pages describe the
columns, all pages may hold records. Planning reads only these descriptions;
then each task reads a range of pages of one file, so a large file is read by
many tasks and never held in memory as a whole.

    spark.dataSource.register(SasDataSource)
    spark.read.format("sas7bdat").load("/deliveries/")

Numbers are doubles, days and times the plain numbers that SAS stores, and
any SAS missing value is null. Text is decoded as the file's header says;
trailing blanks are padding, and blank text is null. 64-bit little-endian
files are read, plain or with run-length compression. Paths are local ones or
URIs that Arrow's file systems know (file, hdfs, viewfs, s3, gs).
"""

from __future__ import annotations

import codecs
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

SUFFIX = ".sas7bdat"
# Bytes that one task reads, unless the option pageRangeBytes says otherwise.
RANGE_BYTES = 128 << 20
# Encodings by their number in the header.
ENCODINGS = {
    0: "windows-1252", 20: "utf-8", 28: "us-ascii", 29: "iso8859-1", 30: "iso8859-2", 31: "iso8859-3", 34: "iso8859-6", 35: "iso8859-7",
    36: "iso8859-8", 39: "iso8859-11", 40: "iso8859-9", 60: "windows-1250", 61: "windows-1251", 62: "windows-1252", 63: "windows-1253",
    64: "windows-1254", 65: "windows-1255", 66: "windows-1256", 67: "windows-1257", 118: "cp950", 123: "big5", 125: "gb2312", 126: "cp936",
    134: "euc_jp", 138: "shift_jis", 140: "euc_kr", 205: "gb18030",
}
# First bytes of the subheaders that describe a table, by what they hold.
ROW_SIZE, TEXTS, NAMES, ATTRIBUTES = 0xF7F7F7F7, 0xFFFFFFFFFFFFFFFD, 0xFFFFFFFFFFFFFFFF, 0xFFFFFFFFFFFFFFFC
# Page kinds: pages of records, and pages of descriptions that end with records.
DATA, MIXED, DELETIONS = 0x100, 0x200, 0x80
# Where a page's own header and its list of subheaders begin, and the length of a list entry.
PAGE_HEADER, POINTERS, POINTER = 32, 40, 24


@dataclass
class SasColumn:
    name: str
    start: int
    width: int
    numeric: bool


@dataclass
class SasLayout:
    """What a reader of any page of a file has to know."""

    header: int
    page: int
    pages: int
    encoding: str
    row: int = 0
    rows: int = 0
    rows_in_mixed: int = 0
    compression: str | None = None
    columns: list[SasColumn] = field(default_factory=list)


def open_file(path: str) -> pa.NativeFile:
    """Open a local path or URI for reading at any place."""
    system, inner = file_system(path)
    return system.open_input_file(inner)


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    if path.startswith("s3a://"):
        path = "s3" + path[3:]
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return pafs.FileSystem.from_uri(path)


def list_files(path: str) -> list[str]:
    """The SAS7BDAT files in a folder and those below it, or the file itself, by name."""
    system, inner = file_system(path)
    info = system.get_file_info(inner)
    if info.type == pafs.FileType.NotFound:
        raise FileNotFoundError(f"no SAS7BDAT files: {path} does not exist")
    if info.is_file:
        return [path]
    found = system.get_file_info(pafs.FileSelector(inner, recursive=True))
    base = path.rstrip("/")
    return sorted(base + f.path[len(inner.rstrip("/")) :] for f in found if f.is_file and f.path.lower().endswith(SUFFIX))


def subheaders(page: bytes) -> Iterator[tuple[int, int, int, int]]:
    """Start, length, compression and kind of each subheader of a page; kind 1 is a record."""
    (many,) = struct.unpack_from("<H", page, PAGE_HEADER + 4)
    for n in range(many):
        start, length, compression, kind = struct.unpack_from("<QQBB", page, POINTERS + n * POINTER)
        # Entries without content or cut off are only place holders.
        if length and compression != 1:
            yield start, length, compression, kind


def read_layout(source: pa.NativeFile, path: str) -> SasLayout:
    """Read a file's header and the descriptions on its first pages."""
    start = source.read_at(288, 0)
    if len(start) < 288 or start[32] != 0x33 or start[37] != 1:
        raise ValueError(f"{path} is not a 64-bit little-endian SAS7BDAT file")
    shift = 4 if start[35] == 0x33 else 0
    header, page = struct.unpack_from("<II", start, 196 + shift)
    (pages,) = struct.unpack_from("<Q", start, 204 + shift)
    if start[70] not in ENCODINGS:
        raise ValueError(f"{path} is written in an unknown encoding, number {start[70]}")
    layout = SasLayout(header, page, pages, ENCODINGS[start[70]])
    texts, names, places = [], [], []
    for n in range(pages):
        body = source.read_at(page, header + n * page)
        (kind,) = struct.unpack_from("<H", body, PAGE_HEADER)
        described = False
        for at, length, _, part in subheaders(body):
            if part == 1:
                continue
            signature = struct.unpack_from("<Q", body, at)[0]
            described |= signature in (ROW_SIZE, TEXTS, NAMES, ATTRIBUTES)
            if signature == ROW_SIZE:
                layout.row, layout.rows = struct.unpack_from("<QQ", body, at + 40)
                (layout.rows_in_mixed,) = struct.unpack_from("<Q", body, at + 120)
            elif signature == TEXTS:
                texts.append(body[at + 8 : at + length])
            elif signature == NAMES:
                names += [struct.unpack_from("<HHH", body, at + 8 * m) for m in range(2, (length - 28) // 8 + 2)]
            elif signature == ATTRIBUTES:
                places += [struct.unpack_from("<QIHB", body, at + 16 * m) for m in range(1, (length - 28) // 16 + 1)]
        if kind & DATA or (n and not described):
            break
    for literal in (b"SASYZCRL", b"SASYZCR2"):
        if texts and literal in texts[0]:
            layout.compression = literal.decode()
    if layout.compression == "SASYZCR2":
        raise ValueError(f"{path} is compressed with SASYZCR2 (binary); only SASYZCRL (character) can be read")
    for (text, at, length), (place, width, _, kind) in zip(names, places, strict=True):
        layout.columns.append(SasColumn(texts[text][at : at + length].decode(layout.encoding), place, width, kind == 1))
    return layout


def expand(packed: bytes, length: int) -> bytes:
    """Undo the run-length compression of one record of ``length`` bytes."""
    out, at = bytearray(), 0
    while at < len(packed):
        command, low = packed[at] >> 4, packed[at] & 15
        at += 1
        copied = filled = 0
        filler = b"\0"
        if command in (0, 1):
            copied = 64 + 4096 * command + 256 * low + packed[at]
            at += 1
        elif command == 2:
            copied = 96 + low
        elif command == 4:
            filled, filler = 18 + 256 * low + packed[at], packed[at + 1 : at + 2]
            at += 2
        elif command in (5, 6, 7):
            filled, filler = 17 + 256 * low + packed[at], (b"@", b" ", b"\0")[command - 5]
            at += 1
        elif 8 <= command <= 11:
            copied = 1 + 16 * (command - 8) + low
        elif command == 12:
            filled, filler = 3 + low, packed[at : at + 1]
            at += 1
        elif command >= 13:
            filled, filler = 2 + low, (b"@", b" ", b"\0")[command - 13]
        else:
            raise ValueError(f"unknown compression command {command}")
        if copied:
            out += packed[at : at + copied]
            at += copied
        else:
            out += filler * filled
    if len(out) != length:
        raise ValueError(f"a compressed record has {len(out)} bytes instead of {length}")
    return bytes(out)


def page_records(page: bytes, layout: SasLayout) -> bytes:
    """All records of a page, one after the other."""
    kind, blocks, listed = struct.unpack_from("<HHH", page, PAGE_HEADER)
    if kind & DELETIONS:
        raise ValueError("the file marks records as deleted; write it anew before reading it")
    if kind & DATA:
        return page[POINTERS : POINTERS + blocks * layout.row]
    if kind & MIXED:
        start = -(-(POINTERS + listed * POINTER) // 8) * 8
        return page[start : start + min(layout.rows, layout.rows_in_mixed) * layout.row]
    parts = [(page[at : at + length], compression) for at, length, compression, part in subheaders(page) if part == 1]
    return b"".join(expand(part, layout.row) if compression else part for part, compression in parts)


def decode(records: bytes, layout: SasLayout, fields: StructType) -> pa.RecordBatch:
    """Records as columns of the wanted fields; those that the file lacks are null."""
    table = np.frombuffer(records, np.uint8).reshape(-1, layout.row)
    known = {column.name.lower(): column for column in layout.columns}
    columns = []
    for wanted in fields:
        column, numeric = known.get(wanted.name.lower()), isinstance(wanted.dataType, DoubleType)
        if column is None:
            columns.append(pa.nulls(len(table), pa.float64() if numeric else pa.string()))
            continue
        if column.numeric != numeric:
            raise ValueError(f"column {column.name} holds {'numbers' if column.numeric else 'text'}, not {wanted.dataType.simpleString()}")
        stored = table[:, column.start : column.start + column.width]
        if numeric:
            # Shortened numbers lack their last, least significant bytes, which come first.
            whole = np.zeros((len(table), 8), np.uint8)
            whole[:, 8 - column.width :] = stored
            values = whole.view("<f8").ravel()
            columns.append(pa.array(values, mask=np.isnan(values)))
        else:
            raw = np.ascontiguousarray(stored).view(f"S{column.width}").ravel()
            values = np.char.rstrip(np.char.decode(raw, layout.encoding, "replace"), " \0")
            columns.append(pa.array(values.astype(object), pa.string(), mask=values == ""))
    return pa.RecordBatch.from_arrays(columns, [f.name for f in fields])


@dataclass
class PageRange(InputPartition):
    """Some pages of one file."""

    path: str
    layout: SasLayout
    first: int
    end: int

    def __post_init__(self):
        super().__init__((self.path, self.first))


class SasReader(DataSourceReader):
    def __init__(self, path: str, fields: StructType, range_bytes: int, file_column: str | None):
        self.path, self.fields, self.range_bytes, self.file_column = path, fields, range_bytes, file_column

    def partitions(self) -> list[PageRange]:
        ranges = []
        for path in list_files(self.path):
            with open_file(path) as source:
                layout = read_layout(source, path)
            step = max(self.range_bytes // layout.page, 1)
            ranges += [PageRange(path, layout, n, min(n + step, layout.pages)) for n in range(0, layout.pages, step)]
        return ranges

    def read(self, partition: PageRange) -> Iterator[pa.RecordBatch]:
        layout = partition.layout
        stored = StructType([f for f in self.fields if f.name != self.file_column])
        with open_file(partition.path) as source:
            for n in range(partition.first, partition.end):
                try:
                    records = page_records(source.read_at(layout.page, layout.header + n * layout.page), layout)
                    if not records:
                        continue
                    batch = decode(records, layout, stored)
                except ValueError as error:
                    raise ValueError(f"page {n} of {partition.path}: {error}") from error
                columns = dict(zip(batch.schema.names, batch.columns, strict=True))
                if self.file_column:
                    columns[self.file_column] = pa.array([partition.path.rsplit("/", 1)[-1]] * len(batch))
                yield pa.RecordBatch.from_arrays([columns[f.name] for f in self.fields], self.fields.names)


class SasDataSource(DataSource):
    """``sas7bdat``: all SAS7BDAT files under a path, as one table.

    Columns are matched by name, case ignored. Without a given schema, the
    first file's columns are read. Option ``fileColumn`` adds a column with
    the name of the file that each record comes from; ``pageRangeBytes`` sets
    how much one task reads.
    """

    @classmethod
    def name(cls) -> str:
        return "sas7bdat"

    def schema(self) -> StructType:
        files = list_files(self.options["path"])
        if not files:
            raise FileNotFoundError(f"no SAS7BDAT files in {self.options['path']}; give a schema to read none")
        with open_file(files[0]) as source:
            columns = read_layout(source, files[0]).columns
        named = [StructField(self.options["fileColumn"], StringType())] if self.options.get("fileColumn") else []
        return StructType(named + [StructField(c.name, DoubleType() if c.numeric else StringType()) for c in columns])

    def reader(self, schema: StructType) -> SasReader:
        size = int(self.options.get("pageRangeBytes", RANGE_BYTES))
        return SasReader(self.options["path"], schema, size, self.options.get("fileColumn"))
