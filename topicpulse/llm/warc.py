"""WARC archives: writing, splitting whole-file gzip streams into a member for each record, and reading by index.

``write_archives`` writes records as plain gzip streams, one a file, as Spark's own text writer
makes them. A reader of such a file must inflate everything before the record it wants.
``split_members`` inflates each stream once and rewrites every record as a gzip member of its own;
the file stays a valid archive. Beside it goes an index with the offset and length of each
member, so ``read_records`` opens the records it needs and nothing else.

Records of the same payload are stored once: the one with the largest page_id as a response, the
others as revisits that refer to it and keep only the HTTP header.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK = 1 << 20
ARCHIVE_RECORDS = 20_000  # in a file at most
END = "\r\n"
INDEX_SCHEMA = "archive string, offset long, length long"
RECORD_SCHEMA = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
                 "url string, payload binary")
BASE32_OF_HEX32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """The upper-case base32 SHA-1 of a text: every five hexadecimal digits are four of base32."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*digits), *BASE32_OF_HEX32)


def with_roles(pages: DataFrame) -> DataFrame:
    """(page_id, url, payload, digest, refers_to): refers_to is null for responses.

    Rows with the largest page_id of a payload are responses, as are all where no page_id is known.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce("html", F.lit("")).alias("payload")).withColumn("digest", base32_sha1(F.col("payload").cast("binary")))
    shared = rows.groupBy("digest").agg(F.max("page_id").alias("last"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return rows.join(shared, "digest", "left") \
        .withColumn("refers_to", F.when(~F.col("last").eqNullSafe(F.col("page_id")), F.col("last"))).drop("last")


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record for each row as gzip streams below ``path``. Null html is an empty payload."""
    revisit, size = F.col("refers_to").isNotNull(), F.octet_length("payload")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), size, F.lit(END + END))
    body = F.concat("http", F.when(revisit, "").otherwise(F.col("payload")))

    def name(page_id: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(">"))

    def field(label: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{END}{label}: "), value), F.lit(""))

    url = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    record = F.concat(
        F.lit("WARC/1.1"), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", name("page_id")), field("WARC-Target-URI", url),
        field("WARC-Refers-To", F.when(revisit, name("refers_to"))), field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length("body").cast("string")), F.lit(END + END), "body")
    with_roles(pages).withColumn("http", http).withColumn("body", body).select(record.alias("value")) \
        .write.option("compression", "gzip").option("lineSep", END + END).option("maxRecordsPerFile", ARCHIVE_RECORDS).text(path)


def read_header(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split(END)[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def inflated_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """The records of a gzip file, inflated in one pass and held one at a time; the file may have several members."""
    inflate, held, need = zlib.decompressobj(31), bytearray(), 0

    def complete() -> Iterator[bytes]:
        nonlocal need
        while True:
            if not need:
                while held[:2] == b"\r\n":
                    del held[:2]
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    return
                need = end + 4 + int(read_header(bytes(held[:end]))["content-length"])
            if len(held) < need:
                return
            yield bytes(held[:need])
            del held[:need]
            need = 0

    for chunk in chunks:
        while chunk:
            held += inflate.decompress(chunk, CHUNK)
            chunk = inflate.unconsumed_tail or inflate.unused_data
            if inflate.eof:
                inflate = zlib.decompressobj(31)
            yield from complete()
    while not inflate.eof and (more := inflate.decompress(inflate.unconsumed_tail, CHUNK)):
        held += more
        yield from complete()
    if bytes(held).strip():
        raise ValueError("the archive ends within a record")


def split_members(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite the archives in ``source`` with a member for each record; returns the index of ``target``.

    Each file is one task's work, whatever its size, and passes through memory a record at a time. A
    file gets its name only once it is whole, so a task that is run again does no harm.
    """
    import uuid

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                files, name = pa.fs.FileSystem.from_uri(path)
                _, folder = pa.fs.FileSystem.from_uri(target)
                archive, part = f"{folder}/{name.rpartition('/')[2].partition('.')[0]}.warc.gz", uuid.uuid4().hex
                files.create_dir(folder, recursive=True)
                offsets, at = [], 0
                with files.open_input_stream(name, compression=None) as stream, files.open_output_stream(f"{archive}.{part}", compression=None) as out:
                    for record in inflated_records(iter(lambda: stream.read(CHUNK), b"")):
                        pack = zlib.compressobj(6, zlib.DEFLATED, 31)
                        member = pack.compress(record + b"\r\n\r\n") + pack.flush()
                        out.write(member)
                        offsets.append((at, len(member)))
                        at += len(member)
                files.move(f"{archive}.{part}", archive)
                names = pa.array([f"{target}/{archive.rpartition('/')[2]}"] * len(offsets), pa.string())
                yield pa.RecordBatch.from_arrays([names, *(pa.array([x[i] for x in offsets], pa.int64()) for i in (0, 1))],
                                                 ["archive", "offset", "length"])

    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    index = f"{target}-index"
    found.repartition(max(1, found.count())).mapInArrow(run, INDEX_SCHEMA).write.parquet(index)
    return spark.read.schema(INDEX_SCHEMA).parquet(index)


def parse_record(record: bytes) -> tuple:
    """The values of ``RECORD_SCHEMA``; a response's digest is taken anew and must be the stated one."""
    head, _, body = record.partition(b"\r\n\r\n")
    fields = read_header(head)
    http, _, payload = body[:int(fields["content-length"])].partition(b"\r\n\r\n")
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    kind = fields["warc-type"]
    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged payload of {fields['warc-record-id']}")

    def number(name: str) -> int | None:
        digits = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    return (number("warc-record-id"), int(read_header(http)["content-length"]), digest, kind, number("warc-refers-to"),
            fields.get("warc-target-uri"), payload if kind == "response" else None)


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """The records at the places of an index. Revisits have no payload, but its size and digest."""
    schema = RECORD_SCHEMA if payloads else RECORD_SCHEMA.rpartition(",")[0]
    names = [x.split()[0] for x in schema.split(", ")]
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    kinds = [types[x.split()[1]] for x in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, stream = None, None
        for batch in batches:
            rows, size = [], 0
            for archive, offset, length in zip(*(x.to_pylist() for x in batch.columns)):
                if archive != opened:
                    files, name = pa.fs.FileSystem.from_uri(archive)
                    opened, stream = archive, files.open_input_file(name)
                stream.seek(offset)
                rows.append(parse_record(zlib.decompress(stream.read(length), 31))[:len(names)])
                size += length
                if size > 4 * CHUNK:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names)

    return index.select("archive", "offset", "length").mapInArrow(run, schema)
