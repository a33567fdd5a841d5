"""Web archives with a two-level capture index.

Pages are written as WARC files, one compressed member per record.  A page
whose payload another page holds too becomes a ``revisit`` of that page.

The index has two levels.  Captures are sorted by URL key (host reversed, so
pages of a site stand together) and written in compressed blocks; each index
file ends with a sparse directory that names the first capture of every block.
A lookup finds the index file and the block by binary search, reads that block
only, and gets the byte range of the record in its archive.

Files are written and read through ``pyarrow.fs``, which knows local and
shared folders, HDFS, S3 and GCS by their addresses.  Every attempt of a task
writes files of its own, and only those of finished tasks enter the index.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.scratch import new_work_dir, stored

BLOCK_CAPTURES = 2048
#: Neighbouring records are read together up to this many bytes.
READ_BYTES = 1 << 23

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = b"\r\n\r\n"


def url_key(url: Column) -> Column:
    """Sort key of a URL: ``org,example,www)/path?query``, without its scheme,
    port and fragment; empty for NULL."""
    host = F.lower(F.regexp_extract(url, r"^(?:[^/?#:]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rest = F.regexp_replace(url, r"^(?:[^/?#:]*:)?//[^/?#]*|#.*$", "")
    key = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_replace(rest, r"[\x00-\x20]", "%20"))
    return F.coalesce(key, F.lit(""))


def _record_id(page: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=page & (1 << 128) - 1)}>"


def _page_of(record_id: str) -> int:
    value = uuid.UUID(record_id.strip("<>")).int
    return value - (1 << 128) if value >> 127 else value


def payload_digest(payload: bytes) -> str:
    """Base-32 SHA-1 of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One compressed WARC record; a revisit keeps the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + _END
    body = http + (payload if refers_to is None else b"")
    uri = "".join(c if c > " " else "%20" for c in url or "about:blank")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _record_id(refers_to), "WARC-Profile": _REVISIT_PROFILE}
    head = "WARC/1.1\r\n" + "\r\n".join(f"{k}: {v}" for k, v in fields.items())
    return gzip.compress(head.encode("utf-8", "surrogatepass") + _END + body + _END, 5, mtime=0)


def parse_record(member: bytes) -> dict:
    """Fields of a record written by :func:`warc_record`, computed from its payload
    where it has one."""
    head, _, body = gzip.decompress(member).partition(_END)
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = body[: int(fields["Content-Length"])].partition(_END)
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": _page_of(fields["WARC-Record-ID"]),
        "payload_bytes": int(http.rpartition(b": ")[2]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
        "record_type": fields["WARC-Type"],
        "refers_to": _page_of(fields["WARC-Refers-To"]) if revisit else None,
        "payload": None if revisit else payload,
    }


def _file_system(address: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(address) if "://" in address or address.startswith("file:") else (fs.LocalFileSystem(), address)


class _NewFile:
    """A new file in a folder, opened with the first bytes written to it."""

    def __init__(self, folder: str, ending: str):
        self.address, self.stream, self.size = f"{folder}/{uuid.uuid4().hex}{ending}", None, 0

    def write(self, data: bytes) -> tuple[int, int]:
        """Where the bytes start and how many they are."""
        if self.stream is None:
            system, path = _file_system(self.address)
            system.create_dir(path.rpartition("/")[0], recursive=True)
            self.stream = system.open_output_stream(path, compression=None)
        self.stream.write(data)
        self.size += len(data)
        return self.size - len(data), len(data)

    def close(self) -> None:
        if self.stream is not None:
            self.stream.close()


@lru_cache(maxsize=4)
def _opened(address: str) -> pa.NativeFile:
    system, path = _file_system(address)
    return system.open_input_file(path)


CAPTURES = "key string, page_id long, file string, start long, length long"


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0) -> DataFrame:
    """Write ``page_id``, ``url`` and ``payload`` as WARC files under ``folder``.

    Of pages with equal payloads of at least ``least_revisit_bytes`` bytes, the
    one with the largest id holds the payload.  Returns the captures.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = _NewFile(folder, ".warc.gz")
        for batch in batches:
            keys, ids, urls, payloads, holders = (c for c in batch.columns)
            spots = [
                file.write(warc_record(page, url.as_py(), payload.as_py(), holder if holder not in (None, page) else None))
                for page, url, payload, holder in zip(ids.to_pylist(), urls, payloads, holders.to_pylist())
            ]
            starts, lengths = zip(*spots) if spots else ((), ())
            yield pa.record_batch([keys, ids, pa.array([file.address] * len(spots), pa.string()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64())], ["key", "page_id", "file", "start", "length"])
        file.close()

    pages = pages.withColumn("digest", F.when(F.octet_length("payload") >= least_revisit_bytes, F.sha1("payload")))
    shared = pages.where("digest IS NOT NULL").groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
    shared = stored(shared.where("n > 1").select("digest", "holder"), "shared_payloads")
    records = pages.join(shared, "digest", "left").select(url_key(F.col("url")).alias("key"), "page_id", "url", "payload", "holder")
    return stored(records.mapInArrow(run, CAPTURES), "captures")


@dataclass(frozen=True)
class CaptureIndex:
    """The files of an index: first capture, address and directory of each."""

    files: list[tuple[bytes, int, str, int, int]]

    def find(self, key: bytes, page: int) -> list | None:
        """File, start and length of a capture."""
        k = bisect_right(self.files, (key, page), key=lambda f: f[:2]) - 1
        if k < 0:
            return None
        _, _, address, start, length = self.files[k]
        blocks = _directory(address, start, length)
        block = _block(address, *blocks[bisect_right(blocks, (key, page), key=lambda b: b[:2]) - 1][2:])
        k = bisect_right(block, (key, page), key=lambda c: c[:2]) - 1
        return list(block[k][2:]) if k >= 0 and block[k][:2] == (key, page) else None


def _read_lines(address: str, start: int, length: int) -> list[tuple]:
    rows = map(json.loads, gzip.decompress(_opened(address).read_at(length, start)).splitlines())
    return [(key.encode(), *rest) for key, *rest in rows]


@lru_cache(maxsize=8)
def _directory(address: str, start: int, length: int) -> list[tuple]:
    return _read_lines(address, start, length)


@lru_cache(maxsize=8)
def _block(address: str, start: int, length: int) -> list[tuple]:
    return _read_lines(address, start, length)


def _lines(rows: list) -> bytes:
    return gzip.compress("\n".join(json.dumps(row) for row in rows).encode(), 5, mtime=0)


def build_index(captures: DataFrame, folder: str, block_captures: int = BLOCK_CAPTURES) -> CaptureIndex:
    """Write the sorted captures in blocks, with a directory in each file.

    A URL captured very often is spread over files, because the page id is part
    of the order.  The driver keeps one entry per index file.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, directory, waiting = _NewFile(folder, ".cdx.gz"), [], []

        def flush(least: int) -> None:
            while len(waiting) >= least and waiting:
                block = waiting[:block_captures]
                del waiting[:block_captures]
                directory.append([*block[0][:2], *file.write(_lines(block))])

        for batch in batches:
            waiting += zip(*(c.to_pylist() for c in batch.columns))
            flush(block_captures)
        flush(1)
        if directory:
            start, length = file.write(_lines(directory))
            file.close()
            values = [[directory[0][0]], [directory[0][1]], [file.address], [start], [length]]
            yield pa.record_batch([pa.array(v, k) for v, k in zip(values, (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()))], ["key", "page_id", "file", "start", "length"])

    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    files = stored(ordered.mapInArrow(run, CAPTURES), "index_files").collect()
    return CaptureIndex(sorted((f["key"].encode(), *f[1:]) for f in files))


def look_up(index: CaptureIndex, wanted: DataFrame) -> DataFrame:
    """Byte ranges of the captures of ``url`` and ``page_id`` rows; rows that the
    index doesn't have are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [index.find(key.encode(), page) for key, page in zip(*(c.to_pylist() for c in batch.columns))]
            files, starts, lengths = zip(*filter(None, found)) if any(found) else ((), (), ())
            yield pa.record_batch([pa.array(files, pa.string()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64())], ["file", "start", "length"])

    keys = wanted.select(url_key(F.col("url")).alias("key"), "page_id")
    return keys.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id").mapInArrow(run, "file string, start long, length long")


def read_records(ranges: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read records by their byte ranges, neighbours in one read."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", *["payload"] * with_payload]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), *[pa.binary()] * with_payload]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, at = list(zip(*(c.to_pylist() for c in batch.columns))), 0
            while at < len(rows):
                file, start, length = rows[at]
                stop, end = at + 1, start + length
                while stop < len(rows) and rows[stop][:2] == (file, end) and end - start < READ_BYTES:
                    end += rows[stop][2]
                    stop += 1
                data = _opened(file).read_at(end - start, start)
                found = [parse_record(data[a - start : a - start + n]) for _, a, n in rows[at:stop]]
                yield pa.record_batch([pa.array([r[n] for r in found], k) for n, k in zip(names, kinds)], names)
                at = stop

    parts = int(ranges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long" + ", payload binary" * with_payload
    return ranges.repartitionByRange(parts, "file", "start").sortWithinPartitions("file", "start").mapInArrow(run, schema)


def archive_and_read_back(pages: DataFrame, folder: str, with_payload: bool = False) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html``, index the archives, and read every
    record back through the index.

    A NULL html is an empty payload and a NULL url an empty key.  Rows without
    a ``page_id`` are left out, since a record needs an id; of rows that repeat
    a URL and an id, each is archived and one is found per row.
    """
    pages = pages.where("page_id IS NOT NULL")
    records = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    index = build_index(write_archives(records, f"{folder}/archive"), f"{folder}/index")
    return read_records(look_up(index, records.select("url", "page_id")), with_payload)


def archived_pages(spark, root: str) -> DataFrame:
    """What the archive of the ``pages`` table holds, read back from it."""
    return archive_and_read_back(spark.read.parquet(f"{root}/pages.parquet"), new_work_dir(spark, "web_archive"))
