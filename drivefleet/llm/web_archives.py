"""Conversion of legacy ARC web archives to WARC.

An ARC file begins with a record that names its version and the fields of all later header lines; each line ends with
the length of what follows. ``read_arc`` splits files by these, ``write_warc`` gives every record an identifier, an ISO
time, a type and a digest, and ``read_warc`` reads the result back. A payload that was archived before becomes a
``revisit`` that refers to the first ``response`` instead of holding it again.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drivefleet.llm.tables import stored
from drivefleet.session import fresh_path

BATCH_BYTES = 8 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Options of Spark's text writer: the default level takes several times the time for little less space.
FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
ARC_SCHEMA = (
    "file string, position long, version int, url string, ip string, archived string, head string, payload binary, "
    "payload_bytes long, payload_digest string"
)
WARC_SCHEMA = (
    "record_id string, record_type string, refers_to string, url string, archived string, head string, payload binary, "
    "payload_bytes long, payload_digest string"
)


def digest(payload: bytes) -> str:
    """The SHA-1 of ``payload`` in upper-case base 32, as web archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _opened(content: bytes) -> io.BufferedIOBase:
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def _http_parts(block: bytes) -> tuple[str, bytes]:
    """HTTP head and payload; a block that is no HTTP response is all payload."""
    if not block.startswith(b"HTTP/"):
        return "", block
    head, _, payload = block.partition(b"\r\n\r\n")
    return head.decode("utf-8", "replace"), payload


def arc_records(name: str, content: bytes) -> Iterator[tuple]:
    """The records of one ARC file as rows of ``ARC_SCHEMA``, without the record that describes the file.

    Field names come from the file's own first record, so both versions of the format are read. A file that is empty or
    does not begin with such a record raises ``ValueError``, and so does a record that ends early.
    """
    file = _opened(content)
    first = file.readline().decode("utf-8", "replace").rstrip("\n")
    if not first.startswith("filedesc://"):
        raise ValueError(f"{name} is no ARC file")
    about = file.read(int(first.rsplit(" ", 1)[1])).decode("utf-8", "replace").split("\n")
    version, fields = int(about[0].split(" ")[0]), about[1].split(" ")
    while True:
        position = file.tell()
        line = file.readline()
        if not line:
            return
        if line in (b"\n", b"\r\n"):
            continue
        values = dict(zip(fields, line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(fields) - 1)))
        length = int(values["Archive-length"])
        block = file.read(length)
        if len(block) < length:
            raise ValueError(f"{name} ends inside the record at {position}")
        head, payload = _http_parts(block)
        yield (
            name, position, version, values["URL"], values["IP-address"], values["Archive-date"], head, payload, len(payload),
            digest(payload),
        )


def warc_records(name: str, content: bytes) -> Iterator[tuple]:
    """The records of one WARC file as rows of ``WARC_SCHEMA``. Digests of responses are computed anew from their payload."""
    file = _opened(content)
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{name} holds a line that begins no record: {line[:40]!r}")
        fields = {}
        while (line := file.readline().rstrip(b"\r\n")):
            key, _, value = line.decode("utf-8", "replace").partition(": ")
            fields[key] = value
        head, payload = _http_parts(file.read(int(fields["Content-Length"])))
        held = fields["WARC-Type"] != "revisit"
        yield (
            fields["WARC-Record-ID"], fields["WARC-Type"], fields.get("WARC-Refers-To"), fields.get("WARC-Target-URI"),
            fields["WARC-Date"], head, payload if held else None, len(payload) if held else None,
            digest(payload) if held else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        )


def _read(spark: SparkSession, path: str, parse: Callable[[str, bytes], Iterator[tuple]], schema: str) -> DataFrame:
    """Rows of all archive files under ``path``. A task holds one file (at most 2 GB) and sends its records in batches."""
    columns = [part.strip().split(" ")[0] for part in schema.split(",")]
    types = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    kinds = [types[part.strip().split(" ")[1]] for part in schema.split(",")]
    payload = columns.index("payload")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                rows, size = [], 0
                for row in parse(name.as_py(), content.as_py()):
                    rows.append(row)
                    size += len(row[payload] or b"")
                    if size > BATCH_BYTES or len(rows) == 10_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], columns)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], columns)

    files = spark.read.format("binaryFile").load(path)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("name"), "content").mapInArrow(run, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the ARC files in folder ``path``, plain or gzipped."""
    return _read(spark, path, arc_records, ARC_SCHEMA)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files in folder ``path``, plain or gzipped. A revisit has no payload and no payload size."""
    return _read(spark, path, warc_records, WARC_SCHEMA)


def _record_id(file: Column, position: Column) -> Column:
    """An identifier that a repeated conversion gives again."""
    return F.regexp_replace(
        F.md5(F.concat_ws("|", file, position.cast("string")).cast("binary")),
        "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
        "<urn:uuid:$1-$2-3$3-8$4-$5>",
    )


def write_warc(records: DataFrame, path: str, order: Column | None = None, least_bytes: int = 0) -> None:
    """Write ARC ``records`` as gzipped WARC files to the new folder ``path``.

    Among records with equal payloads of at least ``least_bytes`` bytes, the one with the smallest ``order`` is the
    response (by default the first archived, then by file and place) and the others are revisits.
    """
    order = F.struct("archived", "file", "position") if order is None else order
    named = records.withColumn("record_id", _record_id(F.col("file"), F.col("position")))
    keys = named.where(F.col("payload_bytes") >= least_bytes).select(
        "record_id", "payload_digest", "payload_bytes", order.alias("order")
    )
    keys = stored(keys, "payload-keys")
    first = keys.groupBy("payload_digest", "payload_bytes").agg(
        F.min(F.struct("order", "record_id"))["record_id"].alias("refers_to"), F.count("*").alias("copies")
    )
    again = keys.join(first.where("copies > 1"), ["payload_digest", "payload_bytes"]).where("record_id <> refers_to")
    typed = named.join(stored(again.select("record_id", "refers_to"), "revisits"), "record_id", "left")
    revisit = F.col("refers_to").isNotNull()
    end = F.lit("\r\n")
    head = F.when(F.col("head") == "", F.lit("")).otherwise(F.concat("head", end, end))
    body = F.concat(head.cast("binary"), F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    date = F.regexp_replace("archived", "^(.{4})(..)(..)(..)(..)(..).*$", "$1-$2-$3T$4:$5:$6Z")
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), "record_id"),
        F.concat(F.lit("WARC-Date: "), date),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-IP-Address: "), "ip"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.concat(F.lit("WARC-Refers-To: "), "refers_to"),  # null, and so left out, unless it is a revisit
        F.when(revisit, F.lit(f"WARC-Profile: {SAME_PAYLOAD}")),
        F.when(F.col("head") != "", F.lit("Content-Type: application/http; msgtype=response")),
        F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string")),
    ]
    record = F.concat(F.concat_ws("\r\n", *lines, F.lit(""), F.lit("")).cast("binary"), body)
    # The separator that the writer adds after each row is the one that ends a WARC record.
    writer = typed.select(record.cast("string").alias("value")).write.options(**FAST_GZIP)
    writer.option("lineSep", "\r\n\r\n").text(path)


def converted_pages(spark: SparkSession, arcs: str, header: str = "X-Page-Id") -> DataFrame:
    """Convert the ARC files in folder ``arcs`` to WARC and return what the new archives hold for each page.

    (page_id, payload_bytes, payload_digest, record_type, refers_to): the page's number is in its HTTP ``header``, and
    ``refers_to`` is the number of the page that a revisit repeats.
    """
    page = F.regexp_extract("head", rf"(?m)^{header}: (\d+)", 1).cast("long")
    path = fresh_path(spark, "warc")
    write_warc(read_arc(spark, arcs), path, order=page)
    held = stored(read_warc(spark, path).drop("payload").withColumn("page_id", page), "warc-index")
    first = held.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("page_id").alias("first"), F.col("payload_bytes").alias("first_bytes")
    )
    return held.join(first, "refers_to", "left").select(
        "page_id",
        F.coalesce("payload_bytes", "first_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("first").alias("refers_to"),
    )
