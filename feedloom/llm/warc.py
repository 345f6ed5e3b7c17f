"""Write pages to web archives (WARC) that can be read from any record.

Archives are written as one gzip stream each, as simple crawlers do. To read one record of such
a file, all before it must be inflated. The normaliser therefore inflates each file once, piece
by piece, gives every record a gzip member of its own, and writes an index of the members'
places. Any task can then read any records by seeking.

Files go through Arrow's file systems, so folders can be local, in HDFS or in an object store.
Every attempt of a task writes a file of a new name, and the tables that Spark writes beside the
files name those that count: what a lost executor leaves behind is never read.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.session import new_work_dir, stage

#: Bytes of records in one archive, and of compressed records that one task reads.
ARCHIVE, READ = 512 << 20, 64 << 20
PIECE = 1 << 20
FILES = "file string, records long, bytes long"
INDEX = "file string, offset long, length long, record_type string, record_id string"
RECORDS = ("id long, url string, record_type string, refers_to long, payload_digest string, "
           "payload_bytes long, payload binary")
#: Set in the ids of records that stand for no page number.
_NO_NUMBER = 1 << 127


def open_folder(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it."""
    store, place = pa.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    return store, place.rstrip("/")


def record_id(number: int | None, *parts: str | None) -> str:
    """A record's id; holds the page's number, or else a hash of ``parts``."""
    value = (int.from_bytes(hashlib.md5(repr(parts).encode()).digest()) | _NO_NUMBER if number is None
             else number & (1 << 64) - 1)
    return f"<urn:uuid:{uuid.UUID(int=value)}>"


def page_number(name: str | None) -> int | None:
    """The page's number in a record id, if it has one."""
    value = _NO_NUMBER if name is None else uuid.UUID(name.strip("<>").removeprefix("urn:uuid:")).int
    if value >> 64:
        return None
    return value - (1 << 64) if value >> 63 else value


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_record(page: dict, written: str) -> bytes:
    """A page as a response record, or without its payload as a revisit of ``refers_to``."""
    payload, first = page["payload"], page["refers_to"]
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    head = {"WARC-Type": "response" if first is None else "revisit",
            "WARC-Record-ID": record_id(page["id"], page["url"], digest(payload)), "WARC-Date": written}
    if page["url"] is not None:
        # Spaces, controls and per cent signs would not survive in a header line.
        head["WARC-Target-URI"] = re.sub(r"[\s%\x00-\x1f\x7f]", lambda c: quote(c[0]), page["url"])
    if first is not None:
        head["WARC-Refers-To"] = record_id(first)
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    block = http + payload if first is None else http
    head |= {"WARC-Payload-Digest": f"sha1:{digest(payload)}",
             "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def read_head(source: gzip.GzipFile) -> tuple[bytes, dict[str, str]] | None:
    """The next record's header, as it stands and by lower-case name; None at the end."""
    line = source.readline()
    while line in (b"\r\n", b"\n"):
        line = source.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"no WARC record starts with {line[:40]!r}")
    lines = [line]
    while lines[-1] not in (b"\r\n", b"\n", b""):
        lines.append(source.readline())
    fields = (entry.decode("utf-8", "replace").partition(":") for entry in lines[1:-1])
    return b"".join(lines), {name.strip().lower(): value.strip() for name, _, value in fields}


def with_first_pages(pages: DataFrame, least_bytes: int = 0, id: str = "page_id", url: str = "url",
                     html: str = "html") -> DataFrame:
    """``id``, ``url``, ``payload`` and ``refers_to``: the smallest id with the same payload.

    ``refers_to`` is null for that page itself and for payloads under ``least_bytes``. Only
    repeated payloads are looked up, by their hashes. They are written first: where they are
    few, Spark then sends them to the pages instead of moving the payloads.
    """
    table = pages.select(F.col(id).cast("long").alias("id"), F.col(url).alias("url"),
                         F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"))
    hashed = table.withColumn("_hash", F.sha2("payload", 256))
    repeated = stage(hashed.where(F.octet_length("payload") >= least_bytes).groupBy("_hash")
                     .agg(F.min("id").alias("_first"), F.count("*").alias("_n"))
                     .where("_n > 1 and _first is not null").select("_hash", "_first"), "repeated-payloads")
    return (hashed.join(repeated, "_hash", "left")
            .select("id", "url", "payload",
                    F.when(~F.col("id").eqNullSafe(F.col("_first")), F.col("_first")).alias("refers_to")))


def write_streams(records: DataFrame, folder: str, written: dt.datetime | None = None) -> DataFrame:
    """Write records (see :func:`with_first_pages`) as archives of one gzip stream each.

    Returns the table of the archives: ``file``, ``records`` and ``bytes`` before compression.
    """
    time = (written or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, place = open_folder(f"{folder}/streams")
        store.create_dir(place, recursive=True)
        pages = (dict(zip(batch.schema.names, (c[i].as_py() for c in batch.columns)))
                 for batch in batches for i in range(batch.num_rows))
        page = next(pages, None)
        while page is not None:
            name, n, size = f"{uuid.uuid4().hex}.warc.gz", 0, 0
            with store.open_output_stream(f"{place}/{name}", compression=None) as raw, \
                    gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=1) as out:
                while page is not None and size < ARCHIVE:
                    record = page_record(page, time)
                    out.write(record)
                    n, size, page = n + 1, size + len(record), next(pages, None)
            yield pa.RecordBatch.from_pylist([{"file": name, "records": n, "bytes": size}])

    records.mapInArrow(write, FILES).write.parquet(f"{folder}/streams-written")
    return records.sparkSession.read.schema(FILES).parquet(f"{folder}/streams-written")


def split_members(source: gzip.GzipFile, write: Callable[[bytes], int]) -> Iterator[dict]:
    """Copy each record to ``write`` as a gzip member; yield where it lies and what it is.

    A record passes in pieces, so that its size needs no memory.
    """
    offset = 0
    while (head := read_head(source)) is not None:
        raw, fields = head
        member, length = zlib.compressobj(6, zlib.DEFLATED, 31), 0
        length += write(member.compress(raw))
        left = int(fields["content-length"])
        while left:
            piece = source.read(min(left, PIECE))
            if not piece:
                raise EOFError("a record ends before its content")
            left -= len(piece)
            length += write(member.compress(piece))
        length += write(member.compress(b"\r\n\r\n") + member.flush())
        yield {"offset": offset, "length": length, "record_type": fields.get("warc-type"),
               "record_id": fields.get("warc-record-id")}
        offset += length


def normalise_archives(files: DataFrame, source: str, folder: str) -> DataFrame:
    """Rewrite the gzipped archives that ``files`` names in ``source``, a member for each record.

    The new archives lie in ``folder/archives``, and the returned index in ``folder/index``:
    ``file``, ``offset`` and ``length`` of each record's member, with its type and id. Each file
    is one task's work and is inflated once. Archives that have members already, or several
    streams, are fine. One that is cut off or damaged stops the job.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (old, old_place), (new, new_place) = open_folder(source), open_folder(f"{folder}/archives")
        new.create_dir(new_place, recursive=True)
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            own = f"{uuid.uuid4().hex}.warc.gz"
            with old.open_input_stream(f"{old_place}/{name}", compression=None) as raw, \
                    new.open_output_stream(f"{new_place}/{own}", compression=None) as out, gzip.GzipFile(fileobj=raw) as stream:
                found = []
                for member in split_members(stream, out.write):
                    found.append(member | {"file": own})
                    if len(found) == 10_000:
                        yield _rows(found, INDEX_SCHEMA)
                        found = []
                yield _rows(found, INDEX_SCHEMA)

    tasks = files.select("file").repartition(max(1, files.count()))
    tasks.mapInArrow(rewrite, INDEX).write.parquet(f"{folder}/index")
    return files.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


INDEX_SCHEMA = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
                          ("record_type", pa.string()), ("record_id", pa.string())])
RECORD_SCHEMA = pa.schema([("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                           ("refers_to", pa.int64()), ("payload_digest", pa.string()),
                           ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def _rows(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema)


def parse_member(member: bytes) -> dict:
    """The page in a record's gzip member. A response's digest and size are those of what it holds."""
    record = zlib.decompress(member, 31)
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in
              (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    url, revisit = fields.get("warc-target-uri"), fields["warc-type"] == "revisit"
    size = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    return {"id": page_number(fields["warc-record-id"]), "url": None if url is None else unquote(url),
            "record_type": fields["warc-type"], "refers_to": page_number(fields.get("warc-refers-to")),
            "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:") if revisit else digest(payload),
            "payload_bytes": int(size[1]) if revisit and size else len(payload),
            "payload": None if revisit else payload}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The pages in normalised archives, read by the index's places.

    A revisit has no ``payload``; its digest and size are those of the page it refers to.
    """
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    size = index.agg(F.sum("length")).first()[0] or 0

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, place = open_folder(f"{folder}/archives")
        name, file, pages, held = None, None, [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if row["file"] != name:
                    name, file = row["file"], store.open_input_file(f"{place}/{row['file']}")
                file.seek(row["offset"])
                pages.append(parse_member(file.read(row["length"])))
                held += len(pages[-1]["payload"] or b"")
                if held > 8 << 20 or len(pages) == 5000:
                    yield _rows(pages, RECORD_SCHEMA)
                    pages, held = [], 0
        yield _rows(pages, RECORD_SCHEMA)

    tasks = max(spark.sparkContext.defaultParallelism, size // READ + 1)
    return (index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset")
            .sortWithinPartitions("file", "offset").mapInArrow(read, RECORDS))


def archive_pages(pages: DataFrame, folder: str, least_bytes: int = 0, **columns: str) -> DataFrame:
    """Write pages to normalised archives below ``folder`` and return what they hold.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the smallest
    id is a response; the others are revisits that refer to it and hold no payload. A null
    payload is an empty one. Rows that share the smallest id are all responses; rows without
    an id are kept, but nothing refers to them. Other columns are ignored, and an empty table
    gives no records. ``columns`` names the ``id``, ``url`` and ``html`` columns.
    """
    files = write_streams(with_first_pages(pages, least_bytes, **columns), folder)
    normalise_archives(files, f"{folder}/streams", folder)
    return read_archives(pages.sparkSession, folder)


def archive_crawled_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every crawled page as its archive record tells it."""
    records = archive_pages(spark.read.parquet(f"{folder}/pages.parquet"), new_work_dir(spark, "archives"))
    return records.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          "refers_to")
