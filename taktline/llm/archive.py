"""Web archives: WARC records in ZIP packages with an index.

A package holds two members, both stored without compression: the records,
each a gzip member of its own, and an index with a line per record. A reader
finds both through the package's directory and fetches single records by
range, without unpacking anything else.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.llm.storage import stored

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
SMALLEST_REVISIT = 1000
_RANGE = 64 << 20


def _record(page_id: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """One WARC record; a revisit carries the headers of the answer alone."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    headers = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}",
               f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
               f"WARC-Target-URI: {'%0A'.join((url or '').splitlines())}", f"WARC-Payload-Digest: sha1:{digest}"]
    if original is not None:
        headers += [f"WARC-Refers-To: <urn:page:{original}>",
                    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(headers).encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as packages under ``folder``, which
    all executors must reach, and list them: path, records.

    Of pages with equal payloads of at least 1000 bytes, the one with the
    largest page_id is stored as response and the others as revisits of it.
    A null html is an empty payload. Each task attempt writes a file of its
    own, and only files of completed tasks are listed.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"),
                        F.sha1(payload).alias("digest"))
    repeated = (rows.filter(F.length("payload") >= SMALLEST_REVISIT).groupBy("digest")
                .agg(F.max("page_id").alias("original"), F.count("*").alias("copies")).filter("copies > 1"))
    original = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    rows = rows.join(repeated, "digest", "left").select("page_id", "url", "payload", original.alias("original"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        path, lines = f"{root}/{uuid.uuid4().hex}.wacz", []
        with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(RECORDS, "w", force_zip64=True) as member:
                offset = 0
                for batch in batches:
                    for row in batch.to_pylist():
                        record = gzip.compress(_record(**row, date=date), 6, mtime=0)
                        member.write(record)
                        lines.append({"url": row["url"], "offset": offset, "length": len(record)})
                        offset += len(record)
            package.writestr(INDEX, "".join(json.dumps(x) + "\n" for x in lines))
        yield pa.record_batch({"path": pa.array([path]), "records": pa.array([len(lines)], pa.int64())})

    return stored(rows.mapInArrow(write, "path string, records long"))


def stored_members(package: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """Where the uncompressed members of a ZIP package lie: name to offset and
    length, read from its central directory, with ZIP64 fields where needed."""
    tail_start = max(0, size - 65_557 - 20)
    package.seek(tail_start)
    tail = package.read(size - tail_start)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP package: no end of central directory")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        package.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        count, length, start = struct.unpack_from("<QQQ", package.read(56), 32)
    package.seek(start)
    directory, place, members = package.read(length), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, place + 10)
        packed, full = struct.unpack_from("<II", directory, place + 20)
        name_size, extra_size, note_size = struct.unpack_from("<HHH", directory, place + 28)
        header, = struct.unpack_from("<I", directory, place + 42)
        name = directory[place + 46:place + 46 + name_size].decode()
        extra = directory[place + 46 + name_size:place + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, own = struct.unpack_from("<HH", extra)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{own // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + own:]
        if method == 0:
            package.seek(header + 26)
            members[name] = (header + 30 + sum(struct.unpack("<HH", package.read(4))), packed)
        place += 46 + name_size + extra_size + note_size
    return members


def _parse(record: bytes) -> dict:
    """The fields of one WARC record; its payload must match its digest."""
    head, _, block = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    page, refers = (headers.get(x, "").removeprefix("<urn:page:").removesuffix(">")
                    for x in ("WARC-Record-ID", "WARC-Refers-To"))
    if headers["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of page {page} does not match its digest")
    size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    return {"page_id": int(page) if page else None, "url": headers["WARC-Target-URI"], "payload_bytes": size,
            "payload_digest": digest, "record_type": headers["WARC-Type"],
            "refers_to": int(refers) if refers else None,
            "payload": payload if headers["WARC-Type"] == "response" else None}


def read_archives(packages: DataFrame) -> DataFrame:
    """The records of ``packages`` (path), one row each: page_id, url,
    payload_bytes, payload_digest, record_type, refers_to, payload (null for
    revisits). Ranges of records are dealt out to tasks by their length, so
    tasks share large packages."""
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (x for batch in batches for x in batch.column("path").to_pylist()):
            store, place = pyarrow.fs.FileSystem.from_uri(path)
            with store.open_input_file(place) as package:
                members = stored_members(package, package.size())
                start, length = members[INDEX]
                first, _ = members[RECORDS]
                lines = [json.loads(x) for x in io.BytesIO(package.read_at(length, start))]
            yield pa.record_batch({"path": pa.array([path] * len(lines), pa.string()),
                                   "start": pa.array([first + x["offset"] for x in lines], pa.int64()),
                                   "length": pa.array([x["length"] for x in lines], pa.int64())})

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload", pa.binary())])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, package = None, None
        for batch in batches:
            found, held = [], 0
            for row in batch.to_pylist():
                if row["path"] != opened:
                    store, place = pyarrow.fs.FileSystem.from_uri(row["path"])
                    opened, package = row["path"], store.open_input_file(place)
                found.append(_parse(gzip.decompress(package.read_at(row["length"], row["start"]))))
                held += found[-1]["payload_bytes"]
                if held > _RANGE:
                    yield pa.RecordBatch.from_pylist(found, schema)
                    found, held = [], 0
            yield pa.RecordBatch.from_pylist(found, schema)

    places = stored(packages.select("path").mapInArrow(locate, "path string, start long, length long"))
    total = places.agg(F.sum("length")).first()[0] or 0
    tasks = max(places.sparkSession.sparkContext.defaultParallelism, 1 + total // _RANGE)
    part = F.floor(F.col("start") / (1 + total // (4 * tasks)))
    return (places.repartition(tasks, "path", part).sortWithinPartitions("path", "start")
            .mapInArrow(fetch, "page_id long, url string, payload_bytes long, payload_digest string, "
                               "record_type string, refers_to long, payload binary"))
