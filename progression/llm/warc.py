"""WARC archives as a Spark data source: ``df.write.format("warc")``, ``spark.read.format("warc")``.

Every record is a gzip member of its own that states its length in the member's
extra field (``sl``, skip length).  A reader inflates just a record's header, and
steps over the rest when a pushed-down predicate rejects it or payloads are not
asked for.  Archives without that field are read too, by inflating every record.

Each write task makes files under names of its own and each commit adds a list of
them, so files of repeated or lost tasks are never read.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import struct
import time
import uuid
import zlib
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    In,
    InputPartition,
    WriterCommitMessage,
)

from progression.session import ship_package

SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
#: WARC header per column.
_HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LISTING = "_files"
_HEAD = 2048
#: A new file is begun beyond this size, so that reading splits into even parts.
ROLL_BYTES = 128 << 20


def _line(value: str) -> str:
    """A header value on one line: control characters are percent-encoded."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda c: f"%{ord(c[0]):02X}", value)


def record(row: dict, date: str) -> bytes:
    """One WARC record as a gzip member with its skip length."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    head = ["WARC/1.1", f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response"]
    if row["record_type"] == "revisit":
        payload = b""
        head.append(f"WARC-Profile: {_PROFILE}")
    for column, name in _HEADERS.items():
        if row[column] is not None:
            value = _line(row[column])
            head.append(f"{name}: {f'<{value}>' if column in ('record_id', 'refers_to') else f'sha1:{value}' if column == 'payload_digest' else value}")
    head.append(f"Content-Length: {len(http) + len(payload)}")
    data = b"".join([("\r\n".join(head) + "\r\n\r\n" + http).encode(), payload, b"\r\n\r\n"])
    deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = deflate.compress(data) + deflate.flush()
    extra = struct.pack("<2sHII", b"sl", 8, 12 + 12 + len(body) + 8, len(data) & 0xFFFFFFFF)
    return (
        struct.pack("<4sIBBH", b"\x1f\x8b\x08\x04", 0, 0, 255, len(extra))
        + extra
        + body
        + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)
    )


def parse_head(data: bytes) -> tuple[dict[str, str], int] | None:
    """Headers (names in lower case) and their length; None if they are incomplete."""
    end = data.find(b"\r\n\r\n")
    if end < 0:
        return None
    lines = data[:end].decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}, end + 4


def records(file, wanted, payloads: bool):
    """Rows of one gzipped archive; ``wanted(row)`` decides by headers alone."""
    at, size = 0, file.size()
    while at < size:
        file.seek(at)
        raw = file.read(_HEAD)
        skip = struct.unpack_from("<I", raw, 16)[0] if raw[3:4] == b"\x04" and raw[12:14] == b"sl" else 0
        inflate = zlib.decompressobj(31)
        data, n = inflate.decompress(raw, 4 * _HEAD), len(raw)

        def more(limit: int = 0) -> None:
            nonlocal data, n
            rest = inflate.unconsumed_tail
            if not rest and not inflate.eof:
                rest = file.read(1 << 16)
                n += len(rest)
                if not rest:
                    raise EOFError(f"the archive ends inside the record at byte {at}")
            data += inflate.decompress(rest, limit)

        while (head := parse_head(data)) is None and not inflate.eof:
            more(4 * _HEAD)
        if head is None:
            raise ValueError(f"no WARC header at byte {at}")
        names, start = head
        row = {c: names.get(h.lower()) for c, h in _HEADERS.items()}
        for c in ("record_id", "refers_to"):
            row[c] = row[c] and row[c].strip("<>")
        row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
        row |= {"payload_bytes": None, "payload": None}
        take = wanted(row)
        if take:
            while (http := parse_head(data[start:])) is None and not inflate.eof:
                more(4 * _HEAD)
            if http:
                row["payload_bytes"] = int(http[0].get("content-length", 0))
        if not skip or (take and payloads and row["record_type"] != "revisit"):
            while not inflate.eof:
                more()
            skip = n - len(inflate.unused_data)
            if take and payloads and row["record_type"] != "revisit":
                row["payload"] = data[start + http[1] if http else start : start + int(names["content-length"])]
        if take:
            yield row
        at += skip


@dataclass
class _File(InputPartition):
    path: str


@dataclass
class _Written(WriterCommitMessage):
    names: list[str]


class WarcReader(DataSourceReader):
    """One partition per archive file; equality predicates on headers are checked while parsing."""

    def __init__(self, path: str, payloads: bool):
        self.path, self.payloads, self.allowed = path, payloads, {}

    def pushFilters(self, filters):
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in _HEADERS:
                values = set(f.value) if isinstance(f, In) else {f.value}
                self.allowed[f.attribute[0]] = self.allowed.get(f.attribute[0], values) & values
            else:
                yield f

    def partitions(self):
        store, root = fs.FileSystem.from_uri(self.path)
        if store.get_file_info(root).is_file:
            return [_File(root)]
        found = sorted((x for x in store.get_file_info(fs.FileSelector(root)) if x.is_file), key=lambda x: x.base_name)
        listings = [x.path for x in found if x.base_name.startswith(_LISTING)]
        names = [] if listings else [x.base_name for x in found if x.base_name.endswith(".warc.gz")]
        for path in listings:
            with store.open_input_file(path) as f:
                commit = json.loads(f.read())
            names = commit["files"] if commit["overwrite"] else names + commit["files"]
        return [_File(f"{root}/{name}") for name in names] or [_File("")]  # Spark needs one, even without a file

    def read(self, partition):
        if not partition.path:
            return
        store, _ = fs.FileSystem.from_uri(self.path)
        names = [x.split()[0] for x in SCHEMA.split(", ")]
        kinds = pa.schema([(n, {"payload": pa.binary(), "payload_bytes": pa.int64()}.get(n, pa.string())) for n in names])
        wanted = lambda row: all(row[c] in values for c, values in self.allowed.items())
        held, size = [], 0
        with store.open_input_file(partition.path) as file:
            for row in records(file, wanted, self.payloads):
                held.append(row)
                size += 200 + len(row["payload"] or b"")
                if size > 8 << 20:
                    yield pa.RecordBatch.from_pylist(held, kinds)
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, kinds)


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str, overwrite: bool):
        self.path, self.overwrite = path, overwrite
        self.date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator):
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root, recursive=True)
        names, out = [], None
        try:
            for batch in iterator:
                for row in batch.to_pylist():
                    if out is None or out.tell() > ROLL_BYTES:
                        if out is not None:
                            out.close()
                        names.append(f"{uuid.uuid4().hex}.warc.gz")
                        out = store.open_output_stream(f"{root}/{names[-1]}", compression=None)
                    out.write(record(row, self.date))
        finally:
            if out is not None:
                out.close()
        return _Written(names)

    def commit(self, messages):
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root, recursive=True)
        # Names sort by time, so that an overwriting commit hides those before it.
        with store.open_output_stream(f"{root}/{_LISTING}-{time.time_ns():020d}-{uuid.uuid4().hex}") as out:
            out.write(json.dumps({"overwrite": self.overwrite, "files": [n for m in messages if m for n in m.names]}).encode())


class WarcSource(DataSource):
    """Options: ``path`` (any file system that Arrow opens), ``payload`` (false: leave payloads out)."""

    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema, overwrite):
        return WarcWriter(self.options["path"], overwrite)


def register(spark: SparkSession) -> None:
    """Make the format known to a session and let Spark hand it predicates."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def with_revisits(pages: DataFrame, id_col: str, url_col: str, html_col: str, least_bytes: int = 1000) -> DataFrame:
    """Pages as WARC rows in which repeated payloads refer to one response.

    Of equal payloads of at least ``least_bytes`` bytes the page with the largest id
    is the response and the others revisit it; smaller ones are all responses.  A
    null page has an empty payload.  Only digests that repeat are joined back.
    """
    page = pages.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(url_col).cast("string").alias("target_uri"),
        F.coalesce(F.col(html_col).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumns({"payload_digest": F.sha1("payload"), "payload_bytes": F.length("payload").cast("long")})
    repeated = (
        page.where(F.col("payload_bytes") >= least_bytes)
        .groupBy(F.col("payload_digest").alias("digest"), F.col("payload_bytes").alias("bytes"))
        .agg(F.max("id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
    )
    page = page.join(repeated, (F.col("payload_digest") == F.col("digest")) & (F.col("payload_bytes") == F.col("bytes")), "left")
    again = F.col("first") != F.col("id")
    urn = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    return page.select(
        urn("id").alias("record_id"),
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.when(again, urn("first")).alias("refers_to"),
        "payload_digest",
        "payload_bytes",
        F.when(again, F.lit(None)).otherwise(F.col("payload")).alias("payload"),
    )
