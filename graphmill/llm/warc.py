"""Web pages as WARC archives that are read by index.

Each task writes its pages to archives of its own and notes, for every record, where it lies: archive, offset and length,
with its URL and the digest of its payload. To read records back, their places are sorted, neighbours are joined into one
byte range, and only these ranges are read. Equal payloads are stored once; later ones are short records that revisit the
first.

Records are compressed one by one, so any of them can be read alone and every WARC reader can open the archives.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphmill.operators.skew import hot_key_rows, salted_join
from graphmill.session import cut_lineage, written

# Payloads below this size are always stored: a revisit record would save nothing.
MIN_SHARED_BYTES = 100
ARCHIVE_BYTES = 1 << 30
# Between two wanted records, this many bytes are rather read than skipped.
GAP_BYTES = 64 << 10
RANGE_BYTES = 4 << 20
ROWS_AT_ONCE = 256
TASK_BYTES = 64 << 20

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "key long, url string, digest string, record_type string, archive string, offset long, length long"
RECORDS = "key long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def mark_revisits(pages: DataFrame) -> DataFrame:
    """`pages` (key, url, payload) with `digest` and `first`, the smallest key of an earlier row with the same payload.

    `first` is null for rows to store whole: the first of their payload, all rows that share its key, payloads under
    100 bytes, and rows without a key. A null payload is an empty one.
    """
    payload = F.coalesce("payload", F.lit("")).cast("binary")
    digested = pages.select("key", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    # Payloads stay out of all steps but the last join, which is by key and so has no hot values.
    keyed = cut_lineage(digested.filter(F.col("key").isNotNull() & (F.octet_length("payload") >= MIN_SHARED_BYTES)).select("key", "digest"))
    shared = keyed.groupBy("digest").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = cut_lineage(shared)
    hot = shared.filter(F.col("n") >= hot_key_rows(keyed)).select("digest")
    later = salted_join(keyed, shared.select("digest", "first"), ["digest"], "inner", "digest", hot).filter("key > first").distinct()
    return digested.join(later.hint("merge"), ["key", "digest"], "left").select("key", "url", "payload", "digest", "first")


def _record_id(key: int | None) -> str:
    return f"<urn:page:{key}>" if key is not None else f"<{uuid.uuid4().urn}>"


def make_record(key: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One record, not yet compressed. A revisit holds the headers of the response, not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if first is None else http
    fields = [("WARC-Type", "response" if first is None else "revisit"), ("WARC-Record-ID", _record_id(key)), ("WARC-Date", date)]
    if url is not None:
        # Line breaks and other control characters would end the field.
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7F]", lambda c: f"%{ord(c[0]):02X}", url)))
    if first is not None:
        fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", _record_id(first))]
    fields += [
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write `pages` (key, url, payload, digest, first) to archives in `folder`/archives, and return their index.

    `date` is the time of capture, as 2024-01-31T00:00:00Z. The index is written to `folder`/index. It lists only archives
    of tasks that ended; one that was lost and ran again leaves an archive behind that no row names.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        disk, root = fs.FileSystem.from_uri(folder)
        disk.create_dir(f"{root}/archives", recursive=True)
        out, name, offset = None, "", 0
        for batch in batches:
            places = []
            for row in zip(*(batch.column(c).to_pylist() for c in ("key", "url", "payload", "digest", "first"))):
                if out is None or offset >= archive_bytes:
                    if out is not None:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = disk.open_output_stream(f"{root}/archives/{name}", compression=None)
                member = gzip.compress(make_record(*row, date), compresslevel=4, mtime=0)
                out.write(member)
                places.append((row[0], row[1], row[3], "response" if row[4] is None else "revisit", name, offset, len(member)))
                offset += len(member)
            if places:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*places), _INDEX_TYPES)], names=_INDEX_NAMES)
        if out is not None:
            out.close()

    return written(pages.mapInArrow(write, INDEX), f"{folder}/index")


_INDEX_NAMES = [c.split()[0] for c in INDEX.split(", ")]
_INDEX_TYPES = [pa.int64() if c.endswith(" long") else pa.string() for c in INDEX.split(", ")]
_RECORD_NAMES = [c.split()[0] for c in RECORDS.split(", ")]
_RECORD_TYPES = [{"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[c.split()[1]] for c in RECORDS.split(", ")]


def byte_ranges(places: Iterator[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Join sorted places (archive, offset, length) into ranges (archive, begin, end, places in it)."""
    archive, begin, end, inside = None, 0, 0, []
    for name, offset, length in places:
        if inside and (name != archive or offset > end + GAP_BYTES or offset + length > begin + RANGE_BYTES):
            yield archive, begin, end, inside
            inside = []
        if not inside:
            archive, begin = name, offset
        end = offset + length
        inside.append((offset, length))
    if inside:
        yield archive, begin, end, inside


def parse_record(record: bytes) -> tuple[int | None, str | None, str, int | None, int, str, bytes | None]:
    """The columns RECORDS of one record. Size and digest of a response are those of the payload that was read."""
    head, rest = record.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = rest[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)

    def page(name: str) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))
        return int(found[1]) if found else None

    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    known = page("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], page("WARC-Refers-To")
    if fields["WARC-Type"] == "revisit":
        return *known, size, fields["WARC-Payload-Digest"].removeprefix("sha256:"), None
    return *known, len(payload), hashlib.sha256(payload).hexdigest(), payload


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that `index` lists, any selection of the rows that `write_archives` returned for `folder`.

    Repeated rows of the index give repeated records. A revisit has no payload, but the size and digest of the one it
    refers to. URLs come back as archived, with control characters and spaces escaped.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        disk, root = fs.FileSystem.from_uri(folder)
        rows = (row for b in batches for row in zip(*(b.column(c).to_pylist() for c in ("archive", "offset", "length"))))
        name, source = None, None
        for archive, begin, end, inside in byte_ranges(rows):
            if archive != name:
                if source is not None:
                    source.close()
                name, source = archive, disk.open_input_file(f"{root}/archives/{archive}")
            data = memoryview(source.read_at(end - begin, begin))
            for at in range(0, len(inside), ROWS_AT_ONCE):
                found = [parse_record(gzip.decompress(data[o - begin : o - begin + n])) for o, n in inside[at : at + ROWS_AT_ONCE]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), _RECORD_TYPES)], names=_RECORD_NAMES)
        if source is not None:
            source.close()

    size = index.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    # Tasks are dealt by the bytes they will read: the places themselves are far too small for Spark to tell.
    tasks = max(-(-size // TASK_BYTES), int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    places = index.select("archive", "offset", "length").repartitionByRange(tasks, "archive", "offset")
    return places.sortWithinPartitions("archive", "offset").mapInArrow(read, RECORDS)
