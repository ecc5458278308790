"""Web archives (WARC): writing, normalising, indexing and reading them.

Many archives are one gzip stream from start to end, so no record can be read
without everything before it.  The normaliser inflates such a stream once and
writes every record as a gzip member of its own; an index beside the archive
then leads to single records.

All files are read and written by Spark, in whatever storage it is set up for.
Text files with a chosen line separator hold exact bytes: a WARC record ends in a
line feed, and a gzip member of less than 16 MB ends in a zero byte, so these last
bytes are written as the separators.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchmart.operators.catalog import work_dir
from pitchmart.sources import read_source

# Payloads smaller than this are stored again rather than referred to.
REVISIT_BYTES = 100
# Records in an archive file at most, which bounds what one task reads.
FILE_RECORDS = 5000
_CHUNK = 1 << 20
_PAGE = "urn:page:"
# An empty member, which follows a member that does not end in a zero byte.
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)


def records(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """One WARC record, without its last byte, for each page.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest
    id is a response and the others revisit it.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    keyed = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.regexp_replace(F.coalesce("url", F.lit("")), "[\r\n]", "").alias("url"),
        payload.cast("string").alias("payload"),
        F.octet_length(payload).alias("size"),
        F.sha2(payload, 256).alias("digest"),
    )
    first = (
        keyed.where(F.col("size") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    revisit = F.coalesce(F.col("first") != F.col("page_id"), F.lit(False))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit("\r\n\r\n")
    )
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"\r\nWARC-Record-ID: <{_PAGE}"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "),
        F.col("url"),
        F.lit("\r\nWARC-Payload-Digest: sha256:"),
        F.col("digest"),
        F.when(
            revisit,
            F.concat(
                F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                F.lit(f"\r\nWARC-Refers-To: <{_PAGE}"),
                "first",
                F.lit(">"),
            ),
        ).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length("block"),
        F.lit("\r\n\r\n"),
    )
    return keyed.join(first, "digest", "left").withColumn("block", block).select(F.concat(head, "block", F.lit("\r\n\r")).alias("value"))


def write_monolithic(pages: DataFrame, path: str) -> None:
    """Write pages as WARC files that are one gzip stream each."""
    records(pages).write.option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(path)


def _inflated(content: memoryview) -> Iterator[bytes]:
    """Contents of a gzip file piece by piece, whatever members it has."""
    engine = zlib.decompressobj(31)
    for at in range(0, len(content), _CHUNK):
        piece = content[at : at + _CHUNK]
        while len(piece):
            yield engine.decompress(piece)
            piece = engine.unused_data
            if engine.eof:
                engine = zlib.decompressobj(31)


def _split(stream: Iterator[bytes]) -> Iterator[bytes]:
    """Whole WARC records of a stream."""
    held = bytearray()
    for piece in stream:
        held += piece
        at = 0
        while (end := held.find(b"\r\n\r\n", at)) >= 0:
            stop = end + 4 + int(_fields(bytes(held[at:end]))["content-length"]) + 4
            if stop > len(held):
                break
            yield bytes(held[at:stop])
            at = stop
        del held[:at]
    if held:
        raise ValueError(f"the archive ends within a record, {len(held)} bytes after the last whole one")


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record as a gzip member without its last zero byte, in file order."""
    number = 0
    for batch in batches:
        for row in range(batch.num_rows):
            out, held = [], 0
            for record in _split(_inflated(memoryview(batch["content"][row].as_buffer()))):
                member = gzip.compress(record, 6, mtime=0)
                out.append((member if member[-1] == 0 else member + _EMPTY_MEMBER)[:-1])
                held += len(member)
                if held > 8 * _CHUNK:
                    yield pa.RecordBatch.from_pydict({"member": out, "at": range(number, number + len(out))})
                    number, out, held = number + len(out), [], 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(out, pa.binary()), pa.array(range(number, number + len(out)), pa.int64())], names=["member", "at"]
            )
            number += len(out)


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), "content")


def normalise(spark: SparkSession, source: str, target: str) -> None:
    """Rewrite the archives in ``source`` with a gzip member for every record."""
    members = _files(spark, source).select("content").mapInArrow(_members, "member binary, at long")
    members.select(F.col("member").cast("string")).write.option("lineSep", "\0").option("maxRecordsPerFile", FILE_RECORDS).text(target)


_INDEX = (
    "file string, offset long, length long, page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)


def _entry(record: bytes) -> tuple:
    """Index fields and payload of a record; the digest is computed anew where there is a payload."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = block[:-4].partition(b"\r\n\r\n")
    number = lambda name: int(n) if (n := fields.get(name, "").removeprefix(f"<{_PAGE}").removesuffix(">")) else None
    full = fields["warc-type"] == "response"
    return (
        number("warc-record-id"),
        fields["warc-target-uri"],
        fields["warc-type"],
        number("warc-refers-to"),
        len(payload) if full else int(_fields(http)["content-length"]),
        hashlib.sha256(payload).hexdigest() if full else fields["warc-payload-digest"].removeprefix("sha256:"),
        payload if full else None,
    )


def _read(with_payload: bool, chosen: bool):
    schema = pa.schema(
        [(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[k]) for n, k in (c.split() for c in _INDEX.split(", "))]
    )

    def members(content: memoryview, places: list | None) -> Iterator[tuple[int, int, bytes]]:
        if places is not None:
            for p in places:
                yield p["offset"], p["length"], gzip.decompress(content[p["offset"] : p["offset"] + p["length"]])
            return
        at = 0
        while at < len(content):
            engine, parts, end = zlib.decompressobj(31), [], at
            while not engine.eof:
                piece = content[end : end + _CHUNK]
                if not len(piece):
                    raise ValueError(f"the archive ends within the member at byte {at}")
                parts.append(engine.decompress(piece))
                end += len(piece) - len(engine.unused_data)
            yield at, end - at, b"".join(parts)
            at = end

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                out, held, file = [], 0, batch["file"][row].as_py()
                places = batch["places"][row].as_py() if chosen else None
                for offset, length, record in members(memoryview(batch["content"][row].as_buffer()), places):
                    if record:
                        *entry, payload = _entry(record)
                        out.append(dict(zip(schema.names, (file, offset, length, *entry, payload if with_payload else None), strict=True)))
                        held += len(record) if with_payload else 0
                    if held > 8 * _CHUNK:
                        yield from pa.Table.from_pylist(out, schema).to_batches()
                        out, held = [], 0
                yield from pa.Table.from_pylist(out, schema).to_batches()

    return run


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record of the normalised archives in a folder, with its place."""
    return _files(spark, path).mapInArrow(_read(with_payload, False), _INDEX)


def write_index(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Write the index of the archives in ``path`` beside them: a row with file, offset and length per record."""
    read_archives(spark, path, with_payload=False).drop("payload").write.parquet(target)
    return spark.read.parquet(target)


def fetch(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """Records that rows of the index point to, inflating nothing else."""
    places = wanted.groupBy("file").agg(F.collect_list(F.struct("offset", "length")).alias("places"))
    return _files(spark, path).join(places, "file").mapInArrow(_read(True, True), _INDEX)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive pages below ``folder`` and return the index that reading them back gives.

    The folder then holds ``streams`` (each file one gzip stream), ``archives`` (a
    member per record) and ``index``.  A null page has an empty payload and a null
    ``url`` an empty one; rows that share an id each have a record.  Only
    ``page_id``, ``url`` and ``html`` are read.  An empty table gives an empty index.
    """
    spark = pages.sparkSession
    write_monolithic(pages, f"{folder}/streams")
    normalise(spark, f"{folder}/streams", f"{folder}/archives")
    return write_index(spark, f"{folder}/archives", f"{folder}/index")


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index of an archive of all pages."""
    folder = f"{work_dir(spark).rstrip('/')}/pages-{uuid.uuid4().hex}"
    return archive_pages(read_source(spark, sf_dir, "pages"), folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "file", "offset", "length"
    )
