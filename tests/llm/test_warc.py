import base64
import gzip
import hashlib
import io
import zlib

import pytest
from pyspark.sql.functions import col

from tests.llm.texts import prose, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    create_df,
    collect_rows,
    collect_sorted_rows,
    write_export,
)
from wardstar.llm.corpus import PAGES
from wardstar.llm.jobs import archived_pages
from wardstar.llm.warc import (
    list_pages,
    build_page_chunks,
    read_chunks,
    read_records,
    write_archives,
    write_records,
)

LARGE = "é" * 500
HUGE = prose(0, 20_000) + "\r\n\r\nWARC/1.1\r\n😀"
ROWS = [
    *(
        (page_id, f"http://example.com/{page_id}", LARGE)
        for page_id in (1, 7, 3, 3, None)
    ),
    *((page_id, "http://example.com/small", "x" * 999) for page_id in (10, 11, 11)),
    (20, None, None),
    (21, "http://example.com/a b\r\nWARC-Type: forged", ""),
    (22, "http://example.com/huge", HUGE),
]


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "with space"
    write_archives(
        build_page_chunks(
            with_conflicting_columns(create_df(spark, PAGES.schema, ROWS)),
            chunk_bytes=999,
        ),
        str(archive_dir),
    )
    return archive_dir


def test_archived_pages_matches_reference_sql_on_edge_case_rows(spark, tmp_path):
    corpus = write_export(tmp_path, {PAGES: ROWS})
    pages = collect_rows(archived_pages(spark, corpus))
    assert_same_rows(pages, run_reference_sql(archived_pages, corpus))
    assert (
        None,
        1000,
        hashlib.sha1(LARGE.encode()).hexdigest(),
        "revisit",
        7,
        True,
    ) in pages


def test_large_payload_is_read_in_chunks_with_running_digests(spark, archives):
    chunks = (
        read_chunks(spark, str(archives), chunk_bytes=4096)
        .where("page_id = 22")
        .orderBy("chunk_number")
        .collect()
    )
    assert (
        b"".join(row.chunk for row in chunks) == HUGE.encode()
        and max(len(row.chunk) for row in chunks) == 4096
    )
    assert all(
        row.running_digest
        == hashlib.sha1(HUGE.encode()[: row.running_bytes]).hexdigest()
        for row in chunks
    )


def test_each_record_is_one_gzip_member_in_warc_format(archives):
    records = []
    for data in (path.read_bytes() for path in archives.glob("*.warc.gz")):
        while data:
            decompressor = zlib.decompressobj(31)
            records.append(decompressor.decompress(data))
            data = decompressor.unused_data
    assert len(records) == len(ROWS)
    for record in records:
        header, _, block = record.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and len(block) == int(fields["Content-Length"]) + 4
        payload = block[:-4].partition(b"\r\n\r\n")[2]
        if fields["WARC-Type"] == "revisit":
            assert (
                payload == b""
                and f"WARC-Record-ID: {fields['WARC-Refers-To']}".encode()
                in b"".join(records)
            )
            payload = LARGE.encode()
        assert (
            fields["WARC-Payload-Digest"]
            == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )


def test_chunks_can_be_read_and_rewritten(spark, archives, tmp_path):
    chunks_df = read_chunks(spark, str(archives), chunk_bytes=500)
    write_archives(chunks_df.where(~col("page_id").eqNullSafe(7)), str(tmp_path))
    pages = collect_sorted_rows(
        list_pages(read_chunks(spark, str(tmp_path))),
        "page_id",
        "payload_bytes",
        "intact",
    )
    assert len(pages) == len(ROWS) - 1 and {
        (1, None, False),
        (22, len(HUGE.encode()), True),
    } <= set(pages)


def test_non_empty_output_dir_raises_and_empty_input_yields_no_records(
    spark, archives, tmp_path
):
    with pytest.raises(FileExistsError):
        write_archives(read_chunks(spark, str(archives)), str(archives))
    assert archived_pages(spark, write_export(tmp_path, {PAGES: []})).collect() == []


def test_truncated_archives_and_missing_chunks_raise(archives):
    data = max(
        (gzip.decompress(path.read_bytes()) for path in archives.glob("*.warc.gz")),
        key=len,
    )
    with pytest.raises(EOFError):
        list(read_records(io.BytesIO(data[: len(data) // 2]), 4096))
    chunks = [
        chunk
        for chunk in read_records(io.BytesIO(data), 4096)
        if chunk["chunk_number"] != 2
    ]
    with pytest.raises(ValueError, match="Chunk 2"):
        write_records(chunks, io.BytesIO(), 1)
