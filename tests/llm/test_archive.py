"""Tests for WARC and archive I/O. All pages and records are synthetic."""

import base64
import gzip
import hashlib
import re
import zlib
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loglathe.llm import archive
from loglathe.llm.archive import read_archive, write_archive
from loglathe.llm.tables import SCHEMAS
from loglathe.llm.warc import build_page_records, read_warc, write_warc
from loglathe.sources.small import create_small_df
from tests.llm.support import with_clashing_columns
from tests.support import assert_same_rows, collect_rows

WARC_INJECTION_TEXT = (
    "é\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 3\r\n\r\n\x00"
)
LARGE_TEXT = "0123456789abcdef" * 1_100_000
PAGES = [
    (1, "http://example.com/a b\r\nWARC-Type: revisit", WARC_INJECTION_TEXT),
    (9, "http://example.com/é", WARC_INJECTION_TEXT),
    (None, None, WARC_INJECTION_TEXT),
    (2, None, None),
    (3, "", ""),
    (4, "http://example.com/twice", "<p>twice</p>"),
    (4, "http://example.com/twice", "<p>twice</p>"),
    (5, "http://example.com/huge", LARGE_TEXT),
]


def round_trip_archive(spark, folder, pages, **options):
    pages_df = with_clashing_columns(
        create_small_df(spark, pages, SCHEMAS["pages"]), "payload", "head"
    )
    write_warc(
        build_page_records(pages_df, **options),
        str(folder / "warc"),
        records_per_file=2,
    )
    write_archive(read_warc(spark, str(folder / "warc")), str(folder / "archive"))
    return read_archive(spark, str(folder / "archive"))


def make_external_warc_record(header_fields, block):
    return b"WARC/1.0\r\n%scontent-length:  %d\r\n\r\n%s\r\n\r\n" % (
        header_fields,
        len(block),
        block,
    )


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path):
    restored = round_trip_archive(spark, tmp_path, PAGES)
    revisit_targets = {1: 9, None: 9, 2: 3}
    expected = [
        (
            page_id,
            "revisit" if page_id in revisit_targets else "response",
            revisit_targets.get(page_id),
            html or "",
        )
        for page_id, _, html in PAGES
    ]
    columns = ["page_id", "record_type", "refers_to", "string(content)"]
    assert_same_rows(collect_rows(restored.selectExpr(*columns)), expected)
    assert spark.read.parquet(str(tmp_path / "archive" / "payloads")).count() == 4
    urls = dict(collect_rows(restored.select("page_id", "url")))
    assert urls[1] == "http://example.com/a%20b%0D%0AWARC-Type:%20revisit"
    assert urls[2] == "about:blank"

    warc_records = read_warc(spark, str(tmp_path / "warc"))
    assert_same_rows(
        collect_rows(restored.select(warc_records.columns)), collect_rows(warc_records)
    )


def test_writes_valid_warc_with_one_gzip_member_per_record(spark, tmp_path):
    captured_at = datetime(2025, 3, 1, 12, tzinfo=UTC)
    round_trip_archive(
        spark, tmp_path, PAGES[:5], min_revisit_bytes=1, captured_at=captured_at
    )
    metadata_by_page = {}
    for file in (tmp_path / "warc").glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            remaining = decompressor.unused_data
            fields = dict(re.findall(r"\n(.+?): ([^\r]*)", header.decode()))
            assert (
                decompressor.eof
                and header.startswith(b"WARC/1.1\r\n")
                and block.endswith(b"\r\n\r\n")
            )
            assert int(fields["Content-Length"]) == len(block) - 4
            assert fields["WARC-Date"] == "2025-03-01T12:00:00Z"
            metadata_by_page[fields.get("WARC-Page-ID")] = (
                fields["WARC-Type"],
                fields["WARC-Payload-Digest"],
            )
    injection_digest, empty_digest = (
        "sha1:" + base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        for html in (WARC_INJECTION_TEXT, "")
    )
    assert metadata_by_page == {
        "1": ("revisit", injection_digest),
        None: ("revisit", injection_digest),
        "9": ("response", injection_digest),
        "2": ("response", empty_digest),
        "3": ("response", empty_digest),
    }


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_external_warc_round_trips_byte_for_byte(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(archive, "MAX_BROADCAST_ROWS", broadcast_rows)
    binary_payload = bytes(range(256))
    content_type_header = b"Content-Type: application/http\r\n"
    original = b"".join(
        [
            make_external_warc_record(
                b"warc-type: warcinfo\r\nX-Odd: \xff\r\n  folded\r\n", b"software: x"
            ),
            make_external_warc_record(b"WARC-Type: resource\r\n", binary_payload),
            make_external_warc_record(
                b"WARC-Type: response\r\n" + content_type_header,
                b"HTTP/1.0 200 OK\r\n\r\n" + binary_payload,
            ),
            make_external_warc_record(
                b"WARC-Type: revisit\r\nWARC-Refers-To: <urn:elsewhere>\r\n", b"note"
            ),
            make_external_warc_record(b"", b""),
        ]
    )
    (tmp_path / "in.warc").write_bytes(original)
    write_archive(
        read_warc(spark, str(tmp_path / "in.warc")), str(tmp_path / "archive")
    )
    assert spark.read.parquet(str(tmp_path / "archive" / "payloads")).count() == 3
    restored = read_archive(spark, str(tmp_path / "archive"))
    assert collect_rows(
        restored.filter("position = 3").select("refers_to", "content")
    ) == [(None, None)]
    write_warc(
        restored.repartition(1).sortWithinPartitions("position"), str(tmp_path / "out")
    )
    (file,) = (tmp_path / "out").glob("*.warc.gz")
    assert gzip.decompress(file.read_bytes()) == original


def test_corrupt_files_yield_valid_records_and_error_reason(spark, tmp_path):
    valid_record = make_external_warc_record(b"WARC-Type: resource\r\n", b"fine")
    (input_dir := tmp_path / "in").mkdir()
    (input_dir / "cut.warc").write_bytes(valid_record + valid_record[:-6])
    (input_dir / "cut.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:20]
    )
    (input_dir / "junk.warc").write_bytes(b"no archive")
    write_archive(read_warc(spark, str(input_dir)), str(tmp_path / "archive"))
    actual = read_archive(spark, str(tmp_path / "archive")).selectExpr(
        "payload", "damage IS NULL"
    )
    assert_same_rows(collect_rows(actual), [(b"fine", True)] * 2 + [(None, False)] * 3)


def test_read_archive_raises_on_modified_payload(spark, tmp_path):
    round_trip_archive(spark, tmp_path, PAGES[5:6])
    for name in ("headers", "payloads"):
        table = pq.read_table(tmp_path / "archive" / name)
        if name == "payloads":
            table = table.set_column(1, "payload", pa.array([b"altered"]))
        pq.write_to_dataset(table, tmp_path / "altered" / name)
    with pytest.raises(Exception, match="lost or damaged payload"):
        collect_rows(read_archive(spark, str(tmp_path / "altered")))


def test_empty_table_round_trips_and_existing_folder_raises(spark, tmp_path):
    assert collect_rows(round_trip_archive(spark, tmp_path, [])) == []
    with pytest.raises(Exception, match="already exists"):
        round_trip_archive(spark, tmp_path, [])
