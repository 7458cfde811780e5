"""WARC archives of web pages with a two-level index of their captures.

Archives hold one compressed record for each page. Pages with equal payloads share
one ``response``; the others are ``revisit`` records that refer to it. The index is
sorted by URL key, the host reversed (``org,example)/path``), so that a site's pages
stand together. Its lines lie in compressed blocks; each index file ends with a
sparse directory of the first key of every block. A look-up finds the file by its key
range, the block by binary search, and reads just that block and the record.
"""

from __future__ import annotations

import json
import uuid
import zlib
from base64 import b32encode
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.llm.text import column
from leadflow.session import run_folder, stored

LINES_PER_BLOCK = 500
BYTES_PER_TASK = 128_000_000
CAPTURE = "url_key string, page_id {kind}, file string, offset long, length long"
KINDS = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]


def url_key(url: Column) -> Column:
    """Host labels in reverse, then the rest of the URL; the scheme and port go."""
    url = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][\w+.-]*://)?([^/:?#]*)", 1))
    rest = F.regexp_replace(url, r"^(?:[A-Za-z][\w+.-]*://)?[^/?#]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def _open(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(path if "://" in path else "file://" + path.removeprefix("file:"))


def _record(page_id, url: str, date: str, digest: str, payload: bytes, refers_to) -> bytes:
    """One record as a compressed member of its own, so that it can be read alone."""
    headers = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to is not None else 'response'}",
               f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
               f"WARC-Target-URI: {url}".replace("\r", "").replace("\n", ""),
               f"WARC-Payload-Digest: sha1:{b32encode(bytes.fromhex(digest)).decode()}",
               f"WARC-Payload-Length: {len(payload)}"]
    if refers_to is not None:
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    f"WARC-Refers-To: <urn:page:{refers_to}>"]
        payload = b""
    head = "\r\n".join([*headers, f"Content-Length: {len(payload)}", "", ""]).encode()
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(head + payload + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0,
                   captured_at: datetime | None = None) -> DataFrame:
    """Writes a record for each row of ``pages`` (``page_id``, ``url``, ``html``) under ``folder``.

    Of equal payloads of at least ``min_revisit_bytes`` bytes the one with the smallest
    ``page_id`` is the response. A null page is an empty payload, a null URL an empty one.
    Rows without a ``page_id`` are responses, and so are all rows of a repeated id that
    comes first. Records are dated ``captured_at`` (UTC unless it has a zone), by default
    the time of the call. Returns the captures: ``url_key``, ``page_id``, ``file``, ``offset``, ``length``.

    Each task attempt writes a file of its own, and only files of finished tasks are
    named in the result; what a lost executor leaves behind is never read.
    """
    captured_at = captured_at or datetime.now(timezone.utc)
    if captured_at.tzinfo:
        captured_at = captured_at.astimezone(timezone.utc)
    date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(column(pages, "html"), F.lit("")).cast("binary")
    rows = pages.select(column(pages, "page_id").alias("page_id"), column(pages, "url").alias("url"), html.alias("html"))
    light = rows.select("page_id", F.sha1("html").alias("digest"), F.octet_length("html").alias("size")).where(
        F.col("size") >= min_revisit_bytes)
    firsts = stored(light.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
                    .where("n > 1").select("digest", "refers_to"))
    revisits = (light.join(firsts, "digest").where("page_id != refers_to")
                .select(F.col("page_id").alias("revisit_id"), F.col("digest").alias("revisit_digest"), "refers_to").distinct())
    ready = (rows.withColumn("digest", F.sha1("html"))
             .join(revisits, (F.col("page_id") == F.col("revisit_id"))
                   & (F.col("digest") == F.col("revisit_digest")), "left")
             .select("page_id", "url", "digest", "html", "refers_to", url_key(F.col("url")).alias("url_key")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        fs, path = _open(f"{folder}/pages-{uuid.uuid4().hex}.warc.gz")
        fs.create_dir(path.rpartition("/")[0])
        offset = 0
        with fs.open_output_stream(path, compression=None) as out:
            for batch in (b for group in ([first], batches) for b in group):
                places = []
                for page_id, url, digest, payload, refers_to in zip(*(batch.column(i) for i in range(5))):
                    record = _record(page_id.as_py(), url.as_py() or "", date, digest.as_py(), payload.as_py(), refers_to.as_py())
                    out.write(record)
                    places.append((offset, len(record)))
                    offset += len(record)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(5), batch.column(0), pa.array([path] * len(places), pa.string()),
                     pa.array([p[0] for p in places], pa.int64()), pa.array([p[1] for p in places], pa.int64())],
                    ["url_key", "page_id", "file", "offset", "length"])

    kind = rows.schema["page_id"].dataType.simpleString()
    return stored(ready.mapInArrow(write, CAPTURE.format(kind=kind)))


def build_index(captures: DataFrame, folder: str) -> DataFrame:
    """Writes the sorted index and returns its files: first and last key, path, place of the directory."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: list[str] = []
        directory: list[tuple[str, int, int]] = []
        fs, path = _open(f"{folder}/captures-{uuid.uuid4().hex}.idx")
        fs.create_dir(path.rpartition("/")[0])
        last = None
        with fs.open_output_stream(path, compression=None) as out:
            def close_block() -> None:
                block = zlib.compress("\n".join(lines).encode(), 3)
                at = directory[-1][1] + directory[-1][2] if directory else 0
                directory.append((json.loads(lines[0])[0], at, len(block)))
                out.write(block)
                lines.clear()

            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    lines.append(json.dumps(row))
                    last = row[0]
                    if len(lines) == LINES_PER_BLOCK:
                        close_block()
            if lines:
                close_block()
            footer = zlib.compress(json.dumps(directory).encode(), 3)
            out.write(footer)
        if directory:
            end = directory[-1][1] + directory[-1][2]
            yield pa.RecordBatch.from_pylist([{"first_key": directory[0][0], "last_key": last, "path": path,
                                               "directory_at": end, "directory_length": len(footer)}])

    captures = captures.withColumn("page_id", F.col("page_id").cast("string"))
    ordered = captures.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    return stored(ordered.mapInArrow(write, "first_key string, last_key string, path string, "
                                     "directory_at long, directory_length long"))


def _read(fs: FileSystem, path: str, offset: int, length: int) -> bytes:
    with fs.open_input_file(path) as file:
        return file.read_at(length, offset)


def find_captures(index: DataFrame, urls: DataFrame, folder: str, id_type: str = "bigint") -> DataFrame:
    """The captures of each distinct URL of ``urls`` (column ``url``) in the index.

    ``page_id`` is cast to ``id_type``; the index has it as text. The key ranges of the index
    files, one row for each file, go to every task. URLs
    are sorted by key within a file, so that a task reads each block once at most.
    """
    files = sorted((r.first_key, r.last_key, r.path, r.directory_at, r.directory_length) for r in index.collect())
    starts, ends = [f[0] for f in files], [f[1] for f in files]
    fs_of = folder

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, numbers = [], []
            for key in batch.column(0).to_pylist():
                for number in range(bisect_left(ends, key), bisect_right(starts, key)):
                    keys.append(key)
                    numbers.append(number)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(numbers, pa.int32())], ["url_key", "number"])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = _open(fs_of)
        number, directory, firsts, at, block = None, [], [], None, {}
        for batch in batches:
            found = []
            for key, wanted in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if wanted != number:
                    number, at = wanted, None
                    _, _, path, offset, length = files[number]
                    directory = json.loads(zlib.decompress(_read(fs, path, offset, length)))
                    firsts = [d[0] for d in directory]
                for i in range(max(0, bisect_left(firsts, key) - 1), bisect_right(firsts, key)):
                    if i != at:
                        at, block = i, {}
                        for line in zlib.decompress(_read(fs, path, *directory[i][1:])).decode().split("\n"):
                            row = json.loads(line)
                            block.setdefault(row[0], []).append(row)
                    found += block.get(key, [])
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found), KINDS)], ["url_key", "page_id", "file", "offset", "length"])

    keys = urls.select(url_key(column(urls, "url")).alias("url_key")).distinct()
    placed = keys.mapInArrow(locate, "url_key string, number int")
    return (placed.repartitionByRange("number", "url_key").sortWithinPartitions("number", "url_key")
            .mapInArrow(look_up, CAPTURE.format(kind="string")).withColumn("page_id", F.col("page_id").cast(id_type)))


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """The records behind ``captures``: ids, type, digest and payload, read range by range.

    Captures are first sorted by file and offset, so that a task goes through an archive
    from front to back. The number of tasks follows the bytes to be read. A payload that
    does not have the length and digest its record states ends the job with the record's place.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = _open(folder)
        path, file = None, None
        for batch in batches:
            rows = []
            for name, offset, length in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if name != path:
                    path, file = name, fs.open_input_file(name)
                head, _, rest = zlib.decompress(file.read_at(length, offset), 31).partition(b"\r\n\r\n")
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                payload, digest = rest[:int(fields["Content-Length"])], fields["WARC-Payload-Digest"][len("sha1:"):]
                if fields["WARC-Type"] == "response" and (len(payload), b32encode(sha1(payload).digest()).decode()) != (
                        int(fields["WARC-Payload-Length"]), digest):
                    raise ValueError(f"damaged record at byte {offset} of {name}")
                rows.append({
                    "record_id": fields["WARC-Record-ID"][len("<urn:page:"):-1], "url": fields["WARC-Target-URI"],
                    "record_type": fields["WARC-Type"], "payload_digest": digest,
                    "payload_bytes": int(fields["WARC-Payload-Length"]),
                    "refers_to": fields["WARC-Refers-To"][len("<urn:page:"):-1] if "WARC-Refers-To" in fields else None,
                    "payload": payload})
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([(n, pa.string()) for n in ("record_id", "url", "record_type", "payload_digest")]
                       + [("payload_bytes", pa.int64()), ("refers_to", pa.string()), ("payload", pa.binary())])
    places = stored(captures.select("file", "offset", "length"))
    n_tasks = max(captures.sparkSession.sparkContext.defaultParallelism,
                  (places.agg(F.sum("length")).first()[0] or 0) // BYTES_PER_TASK)
    ordered = places.repartitionByRange(n_tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(read, "record_id string, url string, record_type string, payload_digest string, "
                              "payload_bytes long, refers_to string, payload binary")


def archive_and_read_back(pages: DataFrame) -> DataFrame:
    """Archives ``pages`` in a fresh shared folder and looks every page up again by its URL."""
    folder = run_folder(pages.sparkSession)
    kind = pages.schema["page_id"].dataType.simpleString()
    index = build_index(write_archives(pages, f"{folder}/archive"), f"{folder}/index")
    return read_records(find_captures(index, pages, folder, kind), folder)
