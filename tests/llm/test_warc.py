"""Tests for WARC bundle validity, random access and page round trips."""

import io
import struct
from hashlib import sha256

import pytest
import zstandard

from garoa.llm import queries, warc
from garoa.llm.seekable_zstd import FrameReader, FrameWriter
from garoa.schemas import LONG, TEXT, build_schema
from garoa.session import create_small_df
from tests.compare import records, tuples
from tests.llm.texts import LONG_TEXT, sort_rows, generate_text

HUNDRED, NINETY_NINE = "é" * 50, "x" * 99


def pages(spark, rows):
    """Build synthetic pages with extra columns whose names collide with the writer's own."""
    schema = build_schema(page_id=LONG, url=TEXT, html=TEXT, digest=TEXT, original=LONG)
    return create_small_df(
        spark, [(*row, "other", 1) for row in rows], schema
    ).coalesce(1)


def test_frames_are_independent_and_indexed_by_seek_table():
    stream = io.BytesIO()
    writer = FrameWriter(stream, frame_bytes=10)
    locations = [writer.add(record) for record in (b"abcd", b"efghij", b"k" * 25, b"l")]
    writer.finish()
    assert locations == [(0, 0), (0, 4), (1, 0), (2, 0)]

    *table, count, flags, magic = struct.unpack("<8IIBI", stream.getvalue()[-41:])
    assert (table[:2], table[3::2]) == ([0x184D2A5E, 33], [10, 25, 1])
    assert (count, flags, magic) == (3, 0, 0x8F92EAB1)
    reader = FrameReader(stream)
    assert [reader.frame(i) for i in (2, 0)] == [b"l", b"abcdefghij"]


def test_edge_case_pages_round_trip_and_duplicate_payloads_become_revisits(
    spark, tmp_path
):
    rows = [
        (9, "http://a.example/", HUNDRED, 3),
        (3, "http://b.example/", HUNDRED, None),
        (3, "http://b.example/", HUNDRED, None),
        (None, "http://c.example/", HUNDRED, 3),
        (4, None, NINETY_NINE, None),
        (5, "http://d.example/é b\r\nWARC-Type: x", NINETY_NINE, None),
        (6, "", None, None),
        (7, "http://e.example/", "", None),
        (8, "http://f.example/", "\r\n\r\nWARC/1.1\r\n\r\n" + LONG_TEXT, None),
    ]
    warc.write_archive(pages(spark, [row[:3] for row in rows]), str(tmp_path / "crawl"))
    records_df = warc.read_archive(spark, str(tmp_path / "crawl"))

    def build_expected_row(page_id, payload, refers_to):
        record_type, stored = ("revisit", None) if refers_to else ("response", payload)
        return (
            page_id,
            record_type,
            stored,
            len(payload),
            sha256(payload).hexdigest(),
            refers_to,
        )

    columns = (
        "page_id",
        "record_type",
        "payload",
        "payload_bytes",
        "payload_digest",
        "refers_to",
    )
    expected = [
        build_expected_row(row[0], (row[2] or "").encode(), row[3]) for row in rows
    ]
    assert tuples(records_df, *columns) == sort_rows(expected)
    by_page = {row["page_id"]: row for row in records(records_df)}
    assert by_page[9]["refers_to_record"] == by_page[3]["record_id"]
    assert by_page[4]["url"] == "about:blank"
    assert by_page[5]["url"] == "http://d.example/%C3%A9%20b%0D%0AWARC-Type:%20x"


def test_fetches_record_without_reading_other_frames(spark, tmp_path):
    path = tmp_path / "crawl"
    rows = [(i, f"http://{i}.example/", generate_text(150, i)) for i in range(60)]
    index = warc.write_archive(
        pages(spark, rows), str(path), frame_bytes=5000, bundle_bytes=9000
    )
    assert len(list(path.glob("*.warc.zst"))) > 1

    entry = next(
        row for row in records(index) if row["frame"] == 1 and row["offset"] > 0
    )
    bundle = path / entry["bundle"]
    reader = zstandard.ZstdDecompressor().stream_reader(
        bundle.read_bytes(), read_across_frames=True
    )
    n_indexed = index.filter(index.bundle == entry["bundle"]).count()
    assert reader.read().count(b"WARC/1.1\r\nWARC-Type: response\r\n") == n_indexed

    # Deliberately corrupt the first frame.
    bundle.write_bytes(bundle.read_bytes()[:50] + bytes(20) + bundle.read_bytes()[70:])
    ids_df = create_small_df(
        spark, [(entry["record_id"],), ("<unknown>",)], build_schema(record_id=TEXT)
    )
    assert tuples(warc.fetch_records(ids_df, str(path)), "page_id", "payload") == [
        (entry["page_id"], generate_text(150, entry["page_id"]).encode())
    ]
    with pytest.raises(Exception, match="ZstdError"):
        warc.read_archive(spark, str(path)).collect()


def test_empty_input_produces_no_records(spark, tmp_path):
    assert warc.write_archive(pages(spark, []), str(tmp_path / "crawl")).isEmpty()
    assert warc.read_archive(spark, str(tmp_path / "crawl")).isEmpty()


def test_round_trip_query_distinguishes_revisits_from_responses(spark, tmp_path):
    payloads = [HUNDRED, NINETY_NINE, None, generate_text(300, "page"), HUNDRED + "!"]
    rows = [(20 - i, f"https://example.org/{i}", payloads[i % 5]) for i in range(14)]
    pages(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    first_seen, expected = {}, []
    for page_id, _, html in sorted(rows):
        payload = (html or "").encode()
        original_id = (
            first_seen.setdefault(payload, page_id) if len(payload) >= 100 else page_id
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (page_id, len(payload), sha256(payload).hexdigest(), *type_and_ref)
        )
    assert tuples(queries.warc_round_trip(spark, str(tmp_path))) == expected
