"""Web pages archived as WARC records in seekable Zstandard bundles.

A bundle is one file.  Its records are grouped into frames that decompress on
their own.  A table of the frames' sizes ends the file, as the seekable format
of Zstandard has it, and an index before it maps each record to its frame and
to its offset there.  One record is thus read by decompressing one frame, while
any Zstandard tool reads the bundle as a whole.

Pages with equal payloads are stored once: the page with the largest id is a
response record, the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import tables

#: Payloads from this size are stored once.
REVISIT_BYTES = 1000
#: Text after which a frame ends, and compressed bytes after which a bundle does.
FRAME_BYTES = 256 << 10
BUNDLE_BYTES = 16 << 20
LEVEL = 3
#: Pages of one payload that are grouped at a time.
GROUP_ROWS = 100_000
CAPTURED = "1970-01-01T00:00:00Z"

# Numbers of the Zstandard formats: a skippable frame, the frame that holds the seek table, and the file's last bytes.
SKIPPABLE = 0x184D2A50
SEEK_TABLE = 0x184D2A5E
FILE_END = b"\xb1\xea\x92\x8f"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Place(NamedTuple):
    """Where a record lies: the frame's number, the offset in its text, and the length."""

    record_id: str
    frame: int
    offset: int
    length: int


def record_id(page_id: object) -> str:
    """An id that keeps the page's own; pages without one share an id."""
    return "<urn:x-page>" if page_id is None else f"<urn:x-page:{quote(str(page_id), safe='')}>"


def page_of(name: str | None) -> str | None:
    """The page's own id in a record's id."""
    return unquote(name[12:-1]) if name and name.startswith("<urn:x-page:") else None


def make_record(page_id: object, url: str | None, digest: bytes, payload: bytes, refers_to: object = None) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, which leaves out the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {record_id(page_id)}", f"WARC-Date: {CAPTURED}"]
    if url is not None:
        # A line break in a header would end it.
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: {record_id(refers_to)}", f"WARC-Profile: {SAME_PAYLOAD}"]
    head += [f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], int, bytes]:
    """A record's headers, the size of the full payload, and the payload stored here."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, int(re.search(rb"Content-Length: (\d+)", http)[1]), payload


class Bundle:
    """A bundle being written."""

    def __init__(self) -> None:
        import zstandard

        self._compress = zstandard.ZstdCompressor(level=LEVEL).compress
        self.size, self._frames, self._sizes = 0, [], []
        self._text, self._text_size, self._places = [], 0, []

    def add(self, name: str, record: bytes) -> None:
        self._places.append(Place(name, len(self._frames), self._text_size, len(record)))
        self._text.append(record)
        self._text_size += len(record)
        if self._text_size >= FRAME_BYTES:
            self._end_frame()

    def _end_frame(self) -> None:
        if self._text:
            self._store(self._compress(b"".join(self._text)), self._text_size)
            self._text, self._text_size = [], 0

    def _store(self, frame: bytes, text_size: int) -> None:
        self._frames.append(frame)
        self._sizes.append((len(frame), text_size))
        self.size += len(frame)

    def finish(self) -> bytes:
        """The file without its last four bytes."""
        self._end_frame()
        index = self._compress("\n".join("\t".join(map(str, p)) for p in self._places).encode())
        self._store(struct.pack("<II", SKIPPABLE, len(index)) + index, 0)
        sizes = b"".join(struct.pack("<II", *s) for s in self._sizes)
        table = struct.pack("<II", SEEK_TABLE, len(sizes) + 9) + sizes + struct.pack("<IB", len(self._sizes), 0)
        return b"".join(self._frames) + table


def open_bundle(content: bytes) -> tuple[list[tuple[int, int]], list[Place]]:
    """Where each frame of a bundle begins and ends, and where its records lie."""
    import zstandard

    if content[-4:] != FILE_END:
        raise ValueError("not a seekable bundle")
    frames = struct.unpack_from("<I", content, len(content) - 9)[0]
    sizes = struct.iter_unpack("<II", content[len(content) - 9 - 8 * frames : len(content) - 9])
    edges, at = [], 0
    for size, _ in sizes:
        edges.append((at, at + size))
        at += size
    start, end = edges.pop()
    lines = zstandard.ZstdDecompressor().decompress(content[start + 8 : end]).decode().split("\n")
    return edges, [Place(name, *map(int, numbers)) for name, *numbers in (line.split("\t") for line in lines)]


def read_frame(content: bytes, edges: tuple[int, int]) -> bytes:
    import zstandard

    return zstandard.ZstdDecompressor().decompress(content[edges[0] : edges[1]])


def _with_payloads(pages: DataFrame) -> DataFrame:
    html = F.coalesce("html", F.lit("")).cast("binary")
    return pages.select("page_id", "url", html.alias("payload"), F.unhex(F.sha1(html)).alias("digest"))


def revisits(pages: DataFrame) -> DataFrame:
    """``(page_id, digest, refers_to)`` of the pages whose payload another page stores.

    Pages of one payload are first grouped in parts, so that a payload shared
    by a third of all pages is no burden.
    """
    parts = max(1, pages.count() // GROUP_ROWS)
    large = _with_payloads(pages).filter((F.octet_length("payload") >= REVISIT_BYTES) & F.col("page_id").isNotNull())
    keyed = tables.saved(large.select("page_id", "digest", F.pmod(F.xxhash64("page_id"), F.lit(parts)).alias("part")))
    per_part = keyed.groupBy("digest", "part").agg(F.max("page_id").alias("last"), F.count(F.lit(1)).alias("pages"))
    stored = per_part.groupBy("digest").agg(F.max("last").alias("refers_to"), F.sum("pages").alias("pages")).filter("pages > 1")
    answers = per_part.join(stored.drop("pages"), "digest").select("digest", "part", "refers_to")
    return keyed.join(answers, ["digest", "part"]).filter("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archive(pages: DataFrame, folder: str) -> None:
    """Write every row of ``pages`` (``page_id, url, html``) as a record into bundles below ``folder``.

    Null html is an empty payload and a null url leaves out the header.  Pages
    without an id and payloads under ``REVISIT_BYTES`` are always responses.
    Repeated rows each get a record, an empty table gives no records, and
    further columns are ignored.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = None
        for batch in batches:
            for page_id, url, digest, payload, refers_to in zip(*batch.columns):
                made = made or Bundle()
                page = page_id.as_py()
                made.add(record_id(page), make_record(page, url.as_py(), digest.as_py(), payload.as_py(), refers_to.as_py()))
                if made.size >= BUNDLE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([made.finish()], pa.binary())], names=["bundle"])
                    made = None
        if made:
            yield pa.RecordBatch.from_arrays([pa.array([made.finish()], pa.binary())], names=["bundle"])

    marks = tables.saved(revisits(pages))
    marked = _with_payloads(pages).join(marks, ["page_id", "digest"], "left").select("page_id", "url", "digest", "payload", "refers_to")
    # Spark's text writer copies the bytes as they are and commits whole files only.  Each
    # file holds one row, and the "line separator" after it is the end of a seekable file.
    writer = marked.mapInArrow(bundle, "bundle binary").select(F.col("bundle").cast("string").alias("value")).write
    writer.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1").option("lineSep", FILE_END.decode("latin-1")).text(folder)


def _bundles(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(folder).filter("length > 0").select("path", "content")


def _record_row(path: str, place: Place, text: bytes) -> tuple:
    headers, size, payload = parse_record(text[place.offset : place.offset + place.length])
    kind = headers["WARC-Type"]
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:"))
    if kind == "response" and hashlib.sha1(payload).digest() != digest:
        raise ValueError(f"{place.record_id} in {path} is damaged")
    return page_of(place.record_id), headers.get("WARC-Target-URI"), kind, digest.hex(), size, page_of(headers.get("WARC-Refers-To")), payload


RECORD_SCHEMA = "page_id string, url string, record_type string, payload_digest string, payload_bytes long, refers_to string"


def _record_batch(rows: list[tuple], payloads: bool) -> pa.RecordBatch:
    types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
    names = [c.split()[0] for c in RECORD_SCHEMA.split(", ")] + ["payload"]
    columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), types)]
    return pa.RecordBatch.from_arrays(columns[: 6 + payloads], names=names[: 6 + payloads])


def read_archive(spark: SparkSession, folder: str, payloads: bool = False) -> DataFrame:
    """Every record of the bundles in ``folder``; payloads are checked against their digests.

    Returns the columns of ``RECORD_SCHEMA`` and, if asked for, ``payload``,
    which is empty for revisits.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                content = content.as_py()
                edges, places = open_bundle(content)
                for frame, inside in groupby(places, lambda p: p.frame):
                    text = read_frame(content, edges[frame])
                    yield _record_batch([_record_row(path, p, text) for p in inside], payloads)

    return _bundles(spark, folder).mapInArrow(read, RECORD_SCHEMA + (", payload binary" if payloads else ""))


def record_places(spark: SparkSession, folder: str) -> DataFrame:
    """``(page_id, path, frame, offset, length)``: where each record lies, from the bundles' indexes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                names, *numbers = zip(*open_bundle(content.as_py())[1])
                pages = list(map(page_of, names))
                yield pa.RecordBatch.from_arrays([pa.array(pages, pa.string()), pa.array([path] * len(pages)), *map(pa.array, numbers)], names=["page_id", "path", "frame", "offset", "length"])

    return _bundles(spark, folder).mapInArrow(read, "page_id string, path string, frame long, offset long, length long")


def fetch_records(spark: SparkSession, folder: str, places: DataFrame) -> DataFrame:
    """The records at ``places`` (rows of :func:`record_places`) with their payloads.

    Only the frames that hold them are decompressed.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content, wanted in zip(batch["path"].to_pylist(), batch["content"], batch["wanted"].to_pylist()):
                content = content.as_py()
                edges, _ = open_bundle(content)
                for frame in sorted({w["frame"] for w in wanted}):
                    text = read_frame(content, edges[frame])
                    found = (Place(record_id(w["page_id"]), frame, w["offset"], w["length"]) for w in wanted if w["frame"] == frame)
                    yield _record_batch([_record_row(path, p, text) for p in found], True)

    wanted = places.groupBy("path").agg(F.collect_list(F.struct("page_id", "frame", "offset", "length")).alias("wanted"))
    return _bundles(spark, folder).join(wanted, "path").mapInArrow(read, RECORD_SCHEMA + ", payload binary")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and report each record as read back from the bundles."""
    pages = tables.read(spark, tables_dir, "pages")
    folder = tables.new_folder(spark, "warc")
    write_archive(pages, folder)
    id_type = pages.schema["page_id"].dataType
    return read_archive(spark, folder).select(
        F.col("page_id").cast(id_type), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(id_type), "url"
    )
