"""Web archives (WARC 1.1): writing pages, normalising whole-file gzip, reading back.

Some tools compress an archive as one gzip stream, which can't be read from the
middle. The normaliser inflates such a stream once, writes every record as a gzip
member of its own, and puts an index beside the file that tells where each record
lies. Readers then need only the members they want.

Spark decides which pages repeat an earlier payload and spreads the files; a task
streams one file at a time and holds one record. Files have the name of the task
attempt that wrote them, and only files listed in a finished table count, so a
repeated task does no harm. Folders may be on any storage that pyarrow can write.

Defined results: a NULL page counts as empty; a page without an id, or without an
address, is archived without one; rows that repeat the id and text of a response
are responses too; an empty table gives no files.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline.llm.sampling import read_corpus
from trendline.llm.staging import staged
from trendline.session import fresh_work_dir

FILE_BYTES = 1 << 30  # of records in an archive, about, before the next one begins
READ_BYTES = 1 << 20
GZIP = 16 + zlib.MAX_WBITS
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = ".idx"


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder or file as Spark names it."""
    if re.match(r"[a-z][a-z0-9+.-]*:/", path):
        return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    return fs.LocalFileSystem(), path


@dataclass
class Record:
    """One record: its header fields, and its block of bytes."""
    headers: dict[str, str]
    block: bytes = field(repr=False)

    def payload(self) -> tuple[dict[str, str], bytes]:
        """Fields of the HTTP response in the block, and its body."""
        head, _, body = self.block.partition(b"\r\n\r\n")
        return _fields(head.decode().split("\r\n")[1:]), body

    def write(self) -> bytes:
        head = "".join(f"{k}: {v}\r\n" for k, v in self.headers.items())
        return f"WARC/1.1\r\n{head}Content-Length: {len(self.block)}\r\n\r\n".encode() + self.block + b"\r\n\r\n"


def _fields(lines: Iterable[str]) -> dict[str, str]:
    return {name: value.strip() for name, _, value in (line.partition(":") for line in lines)}


def member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, GZIP)
    return packer.compress(data) + packer.flush()


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def inflated(source) -> Iterator[bytes]:
    """Content of a gzip file, whether it has one member or many, in pieces."""
    unpacker = zlib.decompressobj(GZIP)
    while data := source.read(READ_BYTES):
        while data:
            yield unpacker.decompress(data, READ_BYTES)
            data = unpacker.unconsumed_tail
            if unpacker.eof:
                data, unpacker = unpacker.unused_data, zlib.decompressobj(GZIP)
    yield unpacker.flush()


def records(pieces: Iterable[bytes]) -> Iterator[Record]:
    """The records in a stream of bytes, one at a time."""
    pieces, held = iter(pieces), bytearray()

    def fill(enough) -> bool:
        """Read on until ``enough`` says so; False if the stream ends first."""
        while not enough():
            piece = next(pieces, None)
            if piece is None:
                return False
            held.extend(piece)
        return True

    while True:
        searched = [0]

        def headed() -> bool:
            at = held.find(b"\r\n\r\n", max(0, searched[0] - 3))
            searched[0] = len(held)
            return at >= 0

        if not fill(headed):
            if held.strip():
                raise ValueError("an archive ends inside the header of a record")
            return
        end = held.index(b"\r\n\r\n") + 4
        version, *lines = held[:end - 4].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no record begins with {version[:40]!r}")
        headers = _fields(lines)
        size = int(headers.pop("Content-Length"))
        if not fill(lambda: len(held) >= end + size + 4):
            raise ValueError("an archive ends inside a record")
        yield Record(headers, bytes(held[end:end + size]))
        del held[:end + size + 4]


def _page_record(page: dict, date: str) -> Record:
    """A page as a response, or as a revisit of the response with the same payload."""
    body = (page["html"] or "").encode()
    first = page["refers_to"] is None
    headers = {"WARC-Type": "response" if first else "revisit", "WARC-Record-ID": f"<urn:page:{_text(page['page_id'])}>",
               "WARC-Date": date, "Content-Type": "application/http;msgtype=response", "WARC-Payload-Digest": f"sha1:{digest(body)}"}
    if page["url"]:
        headers["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"])
    if not first:
        headers |= {"WARC-Refers-To": f"<urn:page:{page['refers_to']}>", "WARC-Profile": SAME_PAYLOAD}
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n".encode()
    return Record(headers, head + body * first)


def _text(page_id: int | None) -> str:
    return "" if page_id is None else str(page_id)


def _new_file(folder: str) -> tuple[fs.FileSystem, str]:
    system, path = storage(folder)
    system.create_dir(path, recursive=True)
    return system, posixpath.join(path, f"{uuid.uuid4().hex}.warc.gz")


def _name(folder: str, path: str) -> str:
    return f"{folder}/{posixpath.basename(path)}"


def _write(folder: str, date: str):
    """Pages into archives that are one gzip stream each; gives back their names."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None

        def close() -> pa.RecordBatch:
            out.write(packer.flush())
            out.close()
            return pa.record_batch({"path": [_name(folder, path)], "records": pa.array([count], pa.int64())})

        for batch in batches:
            for row in range(batch.num_rows):  # one page at a time, which may be long
                if out is None:
                    system, path = _new_file(folder)
                    out, packer, count, size = system.open_output_stream(path, compression=None), zlib.compressobj(6, zlib.DEFLATED, GZIP), 0, 0
                data = _page_record(batch.slice(row, 1).to_pylist()[0], date).write()
                out.write(packer.compress(data))
                count, size = count + 1, size + len(data)
                if size >= FILE_BYTES:
                    yield close()
                    out = None
        if out is not None:
            yield close()
    return run


def with_references(pages: DataFrame, least: int = 0) -> DataFrame:
    """``pages`` with ``refers_to``: of pages with equal payloads of at least
    ``least`` bytes, all refer to the one with the largest id, which has NULL."""
    text = F.coalesce(F.col("html").cast("string"), F.lit(""))
    keyed = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), text.alias("html"), F.sha2(text.cast("binary"), 256).alias("same"))
    newest = (keyed.where(F.octet_length("html") >= least).groupBy("same").agg(F.max("page_id").alias("newest"), F.count("*").alias("n"))
              .where("n > 1").select("same", "newest"))
    return keyed.join(newest, "same", "left").select("page_id", "url", "html", F.when(
        ~F.col("newest").eqNullSafe(F.col("page_id")), F.col("newest")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, least: int = 0, date: datetime | None = None) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) under ``folder``; returns
    the ``path`` of each file and its number of ``records``."""
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    return staged(with_references(pages, least).mapInArrow(_write(folder, stamp), "path string, records long"), "archives")


_INDEXED = pa.schema([("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("record_id", pa.string())])


def _normalise(folder: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column("path").to_pylist():
                held, at = storage(source)
                system, path = _new_file(folder)
                offset, found = 0, []
                with (held.open_input_stream(at, compression=None) as whole, system.open_output_stream(path, compression=None) as out,
                      system.open_output_stream(path + INDEX) as index):
                    for record in records(inflated(whole)):
                        data = member(record.write())
                        out.write(data)
                        entry = (_name(folder, path), offset, len(data), record.headers["WARC-Record-ID"])
                        index.write("{1}\t{2}\t{3}\n".format(*entry).encode())
                        found.append(entry)
                        offset += len(data)
                        if len(found) == 4096:
                            yield pa.record_batch(list(map(pa.array, zip(*found))), schema=_INDEXED)
                            found = []
                if found:
                    yield pa.record_batch(list(map(pa.array, zip(*found))), schema=_INDEXED)
    return run


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite the files of ``archives`` (``path``) with a gzip member for each
    record and an index beside each file; returns the index of all files."""
    files = max(1, archives.count())
    return staged(archives.select("path").repartitionByRange(files, "path").mapInArrow(
        _normalise(folder), "path string, offset long, length long, record_id string"), "archive-index")


_READ = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.string()),
                   ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    path = source = None
    for batch in batches:
        for entry in batch.to_pylist():
            if entry["path"] != path:
                path = entry["path"]
                system, at = storage(path)
                source = system.open_input_file(at)
            data = source.read_at(entry["length"], entry["offset"])
            record = next(records([zlib.decompress(data, GZIP)]))
            http, body = record.payload()
            kind, said = record.headers["WARC-Type"], record.headers["WARC-Payload-Digest"].removeprefix("sha1:")
            if kind == "response" and digest(body) != said:
                raise ValueError(f"the payload of {entry['record_id']} in {path} is damaged")
            yield pa.RecordBatch.from_pylist([{
                "record_id": entry["record_id"], "record_type": kind, "url": record.headers.get("WARC-Target-URI"),
                "refers_to": record.headers.get("WARC-Refers-To"), "payload_digest": said,
                "payload_bytes": int(http["Content-Length"]), "payload": body if kind == "response" else None}], _READ)


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` lists, each read from its place alone.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload, which
    a revisit leaves to the response that it ``refers_to``.
    """
    return index.repartitionByRange("path", "offset").sortWithinPartitions("path", "offset").mapInArrow(
        _read, "record_id string, record_type string, url string, refers_to string, payload_digest string, "
               "payload_bytes long, payload binary")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages, written to archives, normalised and read back."""
    folder = fresh_work_dir(spark, "warc")
    index = normalise(write_archives(read_corpus(spark, root, "pages"), f"{folder}/whole"), f"{folder}/records")
    page = lambda c: F.nullif(F.regexp_extract(c, r"<urn:page:(-?\d*)>", 1), F.lit("")).cast("long")
    return read_records(index).select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                      page("refers_to").alias("refers_to"))
