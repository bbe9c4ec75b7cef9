"""Round-trip tests for web archives. All pages are synthetic, including the adversarial ones."""

import io
import random
import struct

import pytest
import zstandard
from pyspark.errors import AnalysisException

from tests.comparing import assert_tables_equal
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    write_corpus_tables,
    frame,
    generate_text,
    run_reference_sql,
    with_extra_columns,
)
from tests.made_up import NOW, collect_sorted_rows
from wardbook.llm.archives.bundles import (
    BundleFormat,
    read_archive,
    read_archive_index,
    restore_pages,
    write_archive,
)
from wardbook.llm.archives.records import Capture, build_record, parse_record
from wardbook.llm.queries import archived_pages
from wardbook.llm.tables import CORPUS_SCHEMAS, read_corpus_table

PAGES_SCHEMA = CORPUS_SCHEMAS["pages"]
LARGE, SMALL = "é" * 500, "e" * 999
EDGE_CASE_PAGES = [
    *(
        (page_id, f"http://example.org/{page_id}", html)
        for page_id, html in enumerate(EDGE_CASE_TEXTS)
    ),
    *(
        (page_id, "http://example.org/é", LARGE)
        for page_id in (None, 20, 21, 21, 22, 22)
    ),
    *((page_id, "http://example.org/small", SMALL) for page_id in (30, 31)),
    (40, "http://example.org/nested", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
]


def test_revisit_records_match_reference_sql(spark, tmp_path, sample_dir):
    pages = read_corpus_table(spark, sample_dir, "pages").union(
        frame(spark, PAGES_SCHEMA, EDGE_CASE_PAGES)
    )
    actual = archived_pages(
        spark, write_corpus_tables(spark, tmp_path, pages=pages)
    ).toArrow()
    assert_tables_equal(actual, run_reference_sql("archived_pages", pages=pages))
    assert actual["refers_to"].to_pylist().count(22) == 4


def test_pages_round_trip_across_multiple_bundles(spark, tmp_path, without_broadcast):
    pages = frame(spark, PAGES_SCHEMA, EDGE_CASE_PAGES)
    extra_columns_df = with_extra_columns(pages, "payload digest original")
    write_archive(
        extra_columns_df,
        tmp_path,
        NOW,
        bundle_format=BundleFormat(500, bundle_bytes=600),
    )
    assert collect_sorted_rows(restore_pages(spark, tmp_path)) == collect_sorted_rows(
        pages.fillna("", ["html"])
    )
    assert len(list((tmp_path / "bundles").iterdir())) > 4
    with pytest.raises(AnalysisException, match="already exists"):
        write_archive(pages, tmp_path, NOW)


def test_bundle_is_valid_zstd_and_supports_random_access_by_frame(spark, tmp_path):
    rng = random.Random(0)
    pages = [
        (page_id, "http://example.org/", generate_text(rng, 100))
        for page_id in range(60)
    ]
    write_archive(
        frame(spark, PAGES_SCHEMA, pages).coalesce(1),
        tmp_path,
        NOW,
        1000,
        BundleFormat(5_000),
    )
    (bundle,) = (tmp_path / "bundles").iterdir()
    content = bundle.read_bytes()
    reader = zstandard.ZstdDecompressor().stream_reader(
        io.BytesIO(content), read_across_frames=True
    )
    assert reader.read().count(b"WARC/1.1\r\nWARC-Type: response\r\n") == 60

    index_df = read_archive_index(spark, tmp_path)
    last_entry_df = index_df.filter("page_id = 59")
    num_frames, _, magic = struct.unpack("<IBI", content[-9:])
    assert (
        magic == 0x8F92EAB1 and 5 < num_frames == last_entry_df.first().frame + 1 < 30
    )
    # Deliberately corrupt every frame except the last.
    frame_sizes = [
        size for size, _ in struct.iter_unpack("<II", content[-9 - 8 * num_frames : -9])
    ]
    bundle.write_bytes(bytes(sum(frame_sizes[:-1])) + content[sum(frame_sizes[:-1]) :])
    assert collect_sorted_rows(
        read_archive(spark, tmp_path, last_entry_df), "payload"
    ) == [(pages[59][2].encode(),)]


def test_prevents_url_header_injection_and_detects_corruption():
    date = "2024-01-01T00:00:00Z"
    _, record = build_record(
        Capture(0, "http://a/\r\nWARC-Type: revisit"), b"page", date
    )
    parsed = parse_record(record)
    assert (parsed["record_type"], parsed["page_id"]) == ("response", 0)
    assert parsed["url"] == "http://a/%0D%0AWARC-Type:%20revisit"
    assert (
        parse_record(build_record(Capture(None, None), b"", date)[1])["url"]
        == "about:blank"
    )
    with pytest.raises(ValueError, match="damaged"):
        parse_record(record.replace(b"page\r\n", b"cage\r\n"))


def test_empty_input_produces_empty_archive(spark, tmp_path):
    write_archive(frame(spark, PAGES_SCHEMA, []), tmp_path, NOW)
    assert restore_pages(spark, tmp_path).collect() == []
