"""Read and write WARC 1.1 archives as a table of payload chunks.

A record is stored as one row per payload chunk, keyed by `record_id` and `chunk_number`. Reads and writes
stream one chunk at a time and compute digests incrementally, so a whole record is never buffered in
memory. Each record is a separate gzip member, following the convention used by crawlers.

Tasks open archives through Arrow file systems, so the folder must be accessible from every executor
under a URI that Arrow supports, such as `hdfs://`, `s3://`, `gs://` or a shared mount.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from io import BufferedReader
from typing import Any, BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    format_string,
    greatest,
    length,
    lit,
    regexp_replace,
    sequence,
    sha1,
    sha2,
    struct,
    substring,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wardstar.llm.words import sanitize_utf8, text_or_empty
from wardstar.operators.relational import aggregate_for_skew_join
from wardstar.operators.skew import join_salted, with_group_aggregates
from wardstar.sources.files import Folder, materialize

CHUNK_BYTES = 1 << 16

# Record header fields are repeated on every chunk. `payload_bytes` is the size of the stored payload
# (0 for a revisit), and `payload_digest` is the declared SHA-1 in hexadecimal.
CHUNK_SCHEMA = pa.schema(
    [
        ("record_id", pa.string()),
        ("chunk_number", pa.int64()),
        ("record_type", pa.string()),
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("date", pa.string()),
        ("refers_to", pa.string()),
        ("http_header", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("chunk", pa.binary()),
    ]
)
# The reader adds the cumulative size and SHA-1 of the payload up to the end of each chunk.
READ_CHUNK_SCHEMA = CHUNK_SCHEMA.append(pa.field("running_bytes", pa.int64())).append(
    pa.field("running_digest", pa.string())
)

# Maps each column to its WARC header field. The page id is an extension field.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "page_id": "WARC-Page-ID",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MAX_HEADER_BYTES = 1 << 24
_BATCH_BYTES = 1 << 22
_CONTROL_OR_SPACE = re.compile(r"[\x00-\x20\x7f]")

Chunk = dict[str, Any]


def build_page_chunks(
    pages: DataFrame,
    *,
    min_revisit_bytes: int = 1000,
    chunk_bytes: int = CHUNK_BYTES,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Convert each (`page_id`, `url`, `html`) row into one WARC record, as contiguous, ordered chunks.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the largest id becomes the response, and the others
    become revisit records that reference it and store no payload. Null ids sort lowest, and rows tied for
    the largest id are all responses. A null URL defaults to `about:blank`.
    Record ids are derived from the three input columns, so identical rows produce identical records.
    """
    payload = text_or_empty("html").cast("binary").alias("payload")
    url = sanitize_utf8(coalesce("url", lit("about:blank"))).alias("url")
    df = pages.select(col("page_id").cast("long"), url, payload).withColumn(
        "sha256", sha2("payload", 256)
    )
    df = df.withColumn(
        "record_id", _record_id(to_json(struct("page_id", "url", "sha256")))
    )

    dedup_candidates = materialize(
        df.where(length("payload") >= min_revisit_bytes).drop("url", "payload"),
        "payloads",
    )
    response = F.max(struct("page_id", "record_id")).alias("response")
    revisits = with_group_aggregates(
        dedup_candidates, "sha256", "record_id", response
    ).where("NOT page_id <=> response.page_id")
    revisits = materialize(
        revisits.selectExpr("record_id", "response.record_id AS refers_to").distinct(),
        "revisits",
    )

    is_revisit = col("refers_to").isNotNull()
    http_header = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    records = df.join(revisits, "record_id", "left").withColumns(
        {
            "record_type": when(is_revisit, "revisit").otherwise("response"),
            "date": lit(date),
            "http_header": format_string(http_header, length("payload")).cast("binary"),
            "payload_digest": sha1("payload"),
            "stored": when(is_revisit, lit(b"")).otherwise(col("payload")),
        }
    )
    records = records.withColumn("payload_bytes", length("stored").cast("long"))
    chunk_numbers = sequence(
        lit(0), greatest(ceil(col("payload_bytes") / chunk_bytes) - 1, lit(0))
    )
    chunk = substring(
        "stored", (col("chunk_number") * chunk_bytes + 1).cast("int"), chunk_bytes
    )
    return (
        records.withColumn("chunk_number", explode(chunk_numbers))
        .withColumn("chunk", chunk)
        .select(*CHUNK_SCHEMA.names)
    )


def write_archives(chunks: DataFrame, folder: str, compression_level: int = 3) -> None:
    """Write each partition of a chunk table as one `.warc.gz` file in a new or empty folder.

    A record's chunks must be contiguous and ordered, as returned by `build_page_chunks` and `read_chunks`.
    Each task writes to a hidden temporary file and renames it on completion, so failed or retried tasks
    neither drop nor duplicate records. Control characters and spaces in header values are percent-encoded.
    """
    target = Folder(chunks.sparkSession, folder)
    if target.names(""):
        raise FileExistsError(f"{folder} is not empty")
    uri = target.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_file_system(uri)
        file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        temp_path = f"{path}/.{file_name}.{uuid.uuid4().hex}"
        fs.create_dir(path)
        rows = (
            row
            for batch in batches
            for offset in range(0, len(batch), 64)
            for row in batch.slice(offset, 64).to_pylist()
        )
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as archive:
            record_count = write_records(rows, archive, compression_level)
        if record_count:
            fs.move(temp_path, f"{path}/{file_name}")
        else:
            fs.delete_file(temp_path)
        yield pa.record_batch({"records": [record_count]})

    record_counts = chunks.select(*CHUNK_SCHEMA.names).mapInArrow(
        write_partition, "records bigint"
    )
    record_counts.write.format("noop").mode("append").save()
    target.create_text("_SUCCESS", "")


def read_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a folder's `.warc` and `.warc.gz` files into a chunk table with running sizes and digests.

    A record without a payload has one empty chunk. A truncated or malformed archive fails the job.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            fs, path = _resolve_file_system(unquote(uri))
            with fs.open_input_stream(path) as stream:
                yield from _to_record_batches(
                    read_records(BufferedReader(stream, 1 << 16), chunk_bytes)
                )

    file_paths = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
        .select("path")
    )
    return file_paths.mapInArrow(read_partition, from_arrow_schema(READ_CHUNK_SCHEMA))


def list_pages(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit record in the output of `read_chunks`.

    `payload_bytes` and `payload_digest` are computed from the bytes read. For a revisit, they come from the
    referenced response, whose page id is `refers_to`, and are null if that response is missing. `intact`
    indicates whether the computed digest matches the declared digest.
    """
    last_chunks = chunks.where("running_bytes = payload_bytes").drop(
        "chunk", "http_header"
    )
    records = materialize(last_chunks, "records")
    payload = struct("page_id", "running_bytes", "running_digest")
    responses = records.where("record_type = 'response'").withColumn("payload", payload)
    payload_lookup = aggregate_for_skew_join(
        responses, ["record_id"], F.max("payload").alias("payload")
    ).toDF("refers_to", "payload")
    revisits = join_salted(
        records.where("record_type = 'revisit'"),
        payload_lookup,
        "refers_to",
        "record_id",
        "left",
    )
    return responses.unionByName(revisits).select(
        "page_id",
        col("payload.running_bytes").alias("payload_bytes"),
        col("payload.running_digest").alias("payload_digest"),
        "record_type",
        when(col("record_type") == "revisit", col("payload.page_id")).alias(
            "refers_to"
        ),
        "record_id",
        col("payload.running_digest").eqNullSafe(col("payload_digest")).alias("intact"),
    )


def write_records(
    chunks: Iterable[Chunk], archive: BinaryIO, compression_level: int
) -> int:
    """Write the chunks to the archive as WARC records and return the record count."""
    chunks, record_count = iter(chunks), 0
    for record_count, first_chunk in enumerate(chunks, 1):
        with gzip.GzipFile("", "wb", compression_level, archive, mtime=0) as member:
            member.write(_format_warc_header(first_chunk) + first_chunk["http_header"])
            chunk, chunk_number, remaining_bytes = (
                first_chunk,
                0,
                first_chunk["payload_bytes"],
            )
            while True:
                if not chunk or (chunk["record_id"], chunk["chunk_number"]) != (
                    first_chunk["record_id"],
                    chunk_number,
                ):
                    raise ValueError(
                        f"Chunk {chunk_number} of {first_chunk['record_id']} is missing or out of order"
                    )
                remaining_bytes -= member.write(chunk["chunk"])
                if not remaining_bytes:
                    break
                chunk, chunk_number = next(chunks, None), chunk_number + 1
            member.write(b"\r\n\r\n")
    return record_count


def read_records(archive: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the chunks of each record in an uncompressed WARC stream."""
    while version := archive.readline(MAX_HEADER_BYTES):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {version[:40]!r}")
        record = _read_headers(archive)
        digest = hashlib.sha1()
        end = 0
        for chunk_number, start in enumerate(
            range(0, max(record["payload_bytes"], 1), chunk_bytes)
        ):
            end = min(start + chunk_bytes, record["payload_bytes"])
            chunk = archive.read(end - start)
            if start + len(chunk) < end:
                raise EOFError(f"The archive ends inside {record['record_id']}")
            digest.update(chunk)
            yield dict(
                record,
                chunk_number=chunk_number,
                chunk=chunk,
                running_bytes=end,
                running_digest=digest.hexdigest(),
            )


def _record_id(content: Column) -> Column:
    """Derive a name-based version 8 UUID from the SHA-256 of the content."""
    uuid_pattern = r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return regexp_replace(
        sha2(content, 256), uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _resolve_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@")
    )


def _format_warc_header(record: Chunk) -> bytes:
    values = {
        name: str(record[column])
        for column, name in HEADER_FIELDS.items()
        if record[column] is not None
    }
    fields = {
        name: _CONTROL_OR_SPACE.sub(lambda match: quote(match[0]), value)
        for name, value in values.items()
    }
    if record["payload_digest"]:
        fields["WARC-Payload-Digest"] = (
            f"sha1:{base64.b32encode(bytes.fromhex(record['payload_digest'])).decode()}"
        )
    if record["record_type"] == "revisit":
        fields["WARC-Profile"] = REVISIT_PROFILE
    message_type = "request" if record["record_type"] == "request" else "response"
    fields["Content-Type"] = "application/" + (
        f"http; msgtype={message_type}" if record["http_header"] else "octet-stream"
    )
    fields["Content-Length"] = str(len(record["http_header"]) + record["payload_bytes"])
    return "".join(
        [
            "WARC/1.1\r\n",
            *(f"{name}: {value}\r\n" for name, value in fields.items()),
            "\r\n",
        ]
    ).encode()


def _read_to_blank_line(archive: BinaryIO, limit: int) -> bytes:
    lines = []
    while limit and (not lines or lines[-1].strip()):
        lines.append(archive.readline(limit))
        if not lines[-1]:
            raise EOFError("The archive ends inside a header")
        limit -= len(lines[-1])
    return b"".join(lines)


def _read_headers(archive: BinaryIO) -> Chunk:
    """Read a record's WARC header and optional HTTP header, leaving the stream at the start of the payload."""
    lines = (
        line.partition(b":")
        for line in _read_to_blank_line(archive, MAX_HEADER_BYTES).splitlines()
    )
    fields = {
        name.lower().decode(errors="replace"): value.strip().decode(errors="replace")
        for name, _, value in lines
    }
    record = {
        column: fields.get(name.lower()) for column, name in HEADER_FIELDS.items()
    }
    content_length = int(fields["content-length"])
    is_http = fields.get("content-type", "").startswith("application/http")
    http_header = (
        _read_to_blank_line(archive, min(content_length, MAX_HEADER_BYTES))
        if is_http
        else b""
    )
    algorithm, _, digest = fields.get("warc-payload-digest", "").lower().partition(":")
    if algorithm == "sha1" and len(digest) == 32:
        digest = base64.b32decode(digest, casefold=True).hex()
    return dict(
        record,
        page_id=int(record["page_id"]) if record["page_id"] else None,
        http_header=http_header,
        payload_bytes=content_length - len(http_header),
        payload_digest=digest if algorithm == "sha1" else None,
    )


def _to_record_batches(chunks: Iterable[Chunk]) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for chunk in chunks:
        batch.append(chunk)
        batch_bytes += len(chunk["chunk"]) + 1024
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, READ_CHUNK_SCHEMA)
            batch, batch_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, READ_CHUNK_SCHEMA)
