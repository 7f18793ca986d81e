"""Web archives (WARC): write pages, index archives, read selected records back.

Archives hold one gzip member per record.  An index row tells where a record lies
and what it is, so reading needs only the byte ranges of the records asked for.
Ranges are sorted, and near ones are fetched together.

Tasks open files through ``pyarrow.fs``, which knows local and shared folders, HDFS
and object stores by their URI.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from gzip import compress
from urllib.parse import quote, unquote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ranges no further apart than this are read at once, up to so many bytes in all.
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20
#: Bytes of an archive that one task reads.
SPLIT_BYTES = 64 << 20
#: Tasks that an archive job is dealt to at most; each then takes several archives or ranges.
MOST_TASKS = 20_000

INDEX = "file string, offset long, length long, url string, record_type string, record_id string, refers_to string, payload_digest string"
_PREFIX = "urn:page:"


def open_uri(uri: str):
    """The file system of a URI or absolute path, and the path in it."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(page_id, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """One record: the page as an HTTP response, or a revisit of another page with the same payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid4()}>" if page_id is None else f"<{_PREFIX}{quote(str(page_id), safe='')}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else "".join(c if c > " " else quote(c) for c in url),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Refers-To": f"<{_PREFIX}{quote(str(refers_to), safe='')}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def read_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """A record's headers, names in lower case, and its payload (the body of an HTTP block)."""
    head, _, rest = data.partition(b"\r\n\r\n")
    named = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    headers = {k.strip().lower(): v.strip() for k, _, v in named}
    block = rest[: int(headers.get("content-length", 0))]
    return headers, block.partition(b"\r\n\r\n")[2] if headers.get("content-type", "").startswith("application/http") else block


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, count = None, f"{folder}/{uuid4().hex}.warc.gz", 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:  # a retried task writes a file of its own, and only its last one is reported
                    system, place = open_uri(path)
                    system.create_dir(place.rpartition("/")[0], recursive=True)
                    out = system.open_output_stream(place, compression=None)
                out.write(compress(make_record(page_id, url, (html or "").encode(), refers_to, date), 2, mtime=0))
                count += 1
        if out is not None:
            out.close()
            yield pa.record_batch([pa.array([path]), pa.array([count])], ["file", "records"])

    return run


def write_archives(pages: DataFrame, folder: str, date: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_bytes: int = 0) -> DataFrame:
    """Archive pages (null html: empty) in ``folder``; returns ``file, records``, a row per archive.

    Of pages with the same payload of at least ``least_bytes``, the one with the
    largest id is written as a response and the others as revisits of it.  Lazy:
    archives are written when the result is computed, each time anew, so store it
    before using it more than once.
    """
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"))
    pages = pages.withColumn("payload", F.sha1(F.encode("html", "utf-8")))
    copies = pages.where(F.octet_length("html") >= least_bytes).groupBy("payload").agg(F.max("id").alias("newest"), F.count("*").alias("n"))
    pages = pages.join(copies.where("n > 1").select("payload", "newest"), "payload", "left")
    pages = pages.select("id", "url", "html", F.when(~F.col("id").eqNullSafe(F.col("newest")), F.col("newest")).alias("refers_to"))
    return pages.mapInArrow(_write(folder, date), "file string, records long")


def _members(stream) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and content of each gzip member of a stream."""
    offset, data = 0, b""
    while data := data or stream.read(1 << 20):
        unzip, parts, length = zlib.decompressobj(31), [], 0
        while data:
            parts.append(unzip.decompress(data))
            length += len(data) - len(unzip.unused_data)
            data = unzip.unused_data
            if unzip.eof:
                break
            data = stream.read(1 << 20)
        yield offset, length, b"".join(parts)
        offset += length


def _identity(uri: str | None) -> str | None:
    """A page's id from its record's URI; another archive's URI as it is."""
    uri = (uri or "").strip("<>")
    return unquote(uri[len(_PREFIX) :]) if uri.startswith(_PREFIX) else None if uri.startswith("urn:uuid:") else uri or None


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(k, pa.int64() if kind == "long" else pa.string()) for k, kind in (x.split(" ") for x in INDEX.split(", "))])
    for batch in batches:
        for file in batch.column(0).to_pylist():
            system, place = open_uri(file)
            rows = []
            with system.open_input_stream(place, compression=None) as stream:
                for offset, length, data in _members(stream):
                    head, _ = read_record(data)
                    rows.append((file, offset, length, head.get("warc-target-uri"), head.get("warc-type"), _identity(head.get("warc-record-id")),
                                 _identity(head.get("warc-refers-to")), head.get("warc-payload-digest", "").removeprefix("sha1:")))
                    if len(rows) == 4096:
                        yield pa.record_batch([pa.array(c, t.type) for c, t in zip(zip(*rows), schema)], schema=schema)
                        rows = []
            if rows:
                yield pa.record_batch([pa.array(c, t.type) for c, t in zip(zip(*rows), schema)], schema=schema)


def index_archives(files: DataFrame) -> DataFrame:
    """Index archives (column ``file``: URIs): a row per record with its place, URL, type, ids and payload digest.

    As the list of files is short, Spark would read it in one task; it is dealt to a task per archive, up to ``MOST_TASKS``.
    """
    tasks = min(max(files.count(), 1), MOST_TASKS)
    return files.select("file").repartition(tasks).mapInArrow(_index, INDEX)


def ranges(places: list[tuple[str, int, int]], gap: int = GAP_BYTES, most: int = READ_BYTES) -> Iterator[tuple[str, int, int, list[int]]]:
    """Join sorted ``(file, offset, length)`` to larger reads; yields file, begin, end and the places inside."""
    file, begin, end, inside = None, 0, 0, []
    for i, (name, offset, length) in enumerate(places):
        if name != file or offset > end + gap or offset + length - begin > most:
            if inside:
                yield file, begin, end, inside
            file, begin, end, inside = name, offset, offset, []
        end = max(end, offset + length)
        inside.append(i)
    if inside:
        yield file, begin, end, inside


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    name, source = None, None
    for batch in batches:
        places = list(zip(*(batch.column(k).to_pylist() for k in range(3))))
        for file, begin, end, inside in ranges(places):
            if file != name:
                system, place = open_uri(file)
                name, source = file, system.open_input_file(place)
            data = source.read_at(end - begin, begin)
            payloads = []
            for i in inside:
                at = places[i][1] - begin
                payloads.append(read_record(zlib.decompress(data[at : at + places[i][2]], 31))[1])
            row = batch.slice(inside[0], len(inside))
            yield pa.record_batch([*row.columns, pa.array(payloads, pa.binary()), pa.array(map(digest, payloads), pa.string())], [*row.schema.names, "payload", "found_digest"])


def read_records(index: DataFrame) -> DataFrame:
    """Read the indexed records: adds ``payload`` (empty for revisits) and ``found_digest``, the digest of what was read.

    The number of tasks follows the records' bytes, so store the index before reading by it.
    """
    tasks = min((index.agg(F.sum("length")).first()[0] or 0) // SPLIT_BYTES + 1, MOST_TASKS)
    spread = index.repartition(tasks, "file", F.floor(F.col("offset") / SPLIT_BYTES)).sortWithinPartitions("file", "offset")
    return spread.mapInArrow(_read, f"{INDEX}, payload binary, found_digest string")
