"""Tests for WARC I/O and the content archive. The pages and records defined here, including corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import re
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, desc, substring

from keystride.llm import content_archive, queries, queries_sql, warc
from keystride.llm.content_archive import ContentArchive
from keystride.llm.files import atomic_write
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    get_query_plan,
    collect_rows,
)

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)
PAGES_SCHEMA = "page_id long, url string, html string, head string, payload string"
EDGE_CASE_PAGES = [
    (1, "http://example.org/a", "<p>größer</p>"),
    (10, "http://example.org/b\r\nWARC-Type: forged", "<p>größer</p>"),
    (9, None, "<p>größer</p>"),
    (None, "http://example.org/ü", "<p>größer</p>"),
    (2, "http://example.org/c", None),
    (-3, "http://example.org/d", ""),
    (4, "http://example.org/e", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (5, "http://example.org/f", "long " * 1_000_000),
    (6, "http://example.org/g", "twice"),
    (6, "http://example.org/g", "twice"),
]
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\ncontent-length:  4\r\nX-Note: caf\xe9\r\n\r\ninfo\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http\r\nContent-Length: 23\r\n\r\n"
    b"HTTP/1.0 200 OK\r\n\r\ninfo\r\n\r\n"
)


def responses(spark, pages):
    return warc.build_response_records(create_df(spark, pages, PAGES_SCHEMA), NOON)


def expected_record_summary(page_id, html, refers_to):
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (
        page_id,
        len(payload),
        digest,
        "response" if refers_to is None else "revisit",
        refers_to,
    )


@pytest.mark.parametrize(
    ("min_bytes", "revisits"), [(0, {1: 10, 9: 10, None: 10, -3: 2}), (16, {})]
)
def test_edge_case_pages_round_trip_through_archive_and_warc(
    spark, tmp_path, min_bytes, revisits
):
    records_df = responses(spark, EDGE_CASE_PAGES)
    export_dir = tmp_path / "warc files"
    archive = ContentArchive.create(records_df, str(tmp_path / "an archive"))
    assert archive.payloads.count() == 5
    assert_rows_equal(archive.records(), collect_rows(records_df))

    page_id = warc.extract_header_field(warc.PAGE_ID_FIELD).cast("long")
    warc.write_warc(archive.deduplicated_records(page_id, min_bytes), str(export_dir))
    expected = [
        expected_record_summary(page, html, revisits.get(page))
        for page, _, html in EDGE_CASE_PAGES
    ]
    assert_rows_equal(
        warc.extract_page_metadata(warc.read_warc(spark, str(export_dir))), expected
    )

    remaining = b"".join(
        gzip.decompress(file.read_bytes()) for file in export_dir.glob("*.warc.gz")
    )
    count = 0
    while remaining:
        header, _, remaining = remaining.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert (
            version == "WARC/1.1"
            and len(fields) == len(lines)
            and remaining[length : length + 4] == b"\r\n\r\n"
        )
        remaining = remaining[length + 4 :]
        count = count + 1
    assert count == len(EDGE_CASE_PAGES)


def test_third_party_warc_round_trips_byte_for_byte(spark, tmp_path):
    (tmp_path / "foreign.warc").write_bytes(THIRD_PARTY_WARC)
    ContentArchive.create(
        warc.read_warc(spark, str(tmp_path / "foreign.warc")), str(tmp_path / "archive")
    )
    archive = ContentArchive(spark, str(tmp_path / "archive"))
    warc.write_warc(
        archive.records().repartition(1).sortWithinPartitions(desc("head")),
        str(tmp_path / "out"),
    )
    assert (
        gzip.decompress((tmp_path / "out/part-00000.warc.gz").read_bytes())
        == THIRD_PARTY_WARC
    )
    assert archive.payloads.count() == 1


def test_incremental_crawl_adds_only_new_payloads(spark, tmp_path):
    initial_df = responses(spark, [(1, None, "a"), (2, None, "b")])
    incremental_df = responses(spark, [(3, None, "b"), (4, None, "c")])
    archive = ContentArchive.create(initial_df, str(tmp_path / "archive"))
    ContentArchive(spark, str(tmp_path / "archive")).add(incremental_df)
    assert archive.payloads.count() == 3
    assert_rows_equal(archive.records(), collect_rows(initial_df.union(incremental_df)))


def test_failed_write_leaves_no_visible_partial_file(spark, tmp_path):
    with pytest.raises(OSError, match="lost"), atomic_write(
        tmp_path.as_uri(), "part.warc"
    ) as stream:
        stream.write(THIRD_PARTY_WARC[:30])
        raise OSError("lost")
    assert warc.read_warc(spark, str(tmp_path)).isEmpty()
    for _ in range(2):
        with atomic_write(tmp_path.as_uri(), "part.warc") as stream:
            stream.write(THIRD_PARTY_WARC)
    assert warc.read_warc(spark, str(tmp_path)).count() == 2


def test_join_salts_skewed_payload_and_uses_bucketing_for_others(
    spark, tmp_path, without_broadcasts
):
    records_df = responses(
        spark, [(i, None, "shared" if i % 2 else str(i)) for i in range(200)]
    )
    restored_df = ContentArchive.create(records_df, str(tmp_path / "archive")).records()
    assert_rows_equal(restored_df, collect_rows(records_df))
    assert re.search(
        "SelectedBucketsCount.*_salt", get_query_plan(restored_df), re.DOTALL
    )


@pytest.mark.parametrize(
    "content", [THIRD_PARTY_WARC[:-6], THIRD_PARTY_WARC[:20], b"no archive\r\n\r\n"]
)
def test_read_warc_raises_on_corrupt_file(spark, tmp_path, content):
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(PySparkException, match="damaged.warc has a"):
        warc.read_warc(spark, str(tmp_path)).collect()


def test_digests_are_verified_on_write_and_read(spark, tmp_path, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(
            content_archive, "_address", lambda payload: substring(payload, 1, 1)
        )
        with pytest.raises(PySparkException, match="different payloads"):
            ContentArchive.create(
                responses(spark, [(1, None, "ab"), (2, None, "ac")]),
                str(tmp_path / "colliding"),
            )
        bad_digest_archive = ContentArchive.create(
            responses(spark, [(1, None, "ab")]), str(tmp_path / "mislabelled")
        )
        with pytest.raises(PySparkException, match="different payloads"):
            bad_digest_archive.add(responses(spark, [(2, None, "ac")]))
    assert bad_digest_archive.heads.count() == 1
    with pytest.raises(PySparkException, match="no intact payload"):
        bad_digest_archive.records().collect()


def test_archive_job_matches_reference_sql(
    spark, tmp_path, sample_dir, production_settings
):
    pages_df = queries.read_corpus_table(spark, sample_dir, "pages")
    duplicates_df = pages_df.filter("page_id % 3 = 0").withColumn(
        "page_id", 1000 - col("page_id")
    )
    for subdir, df in {
        "some": pages_df.union(duplicates_df),
        "none": pages_df.limit(0),
    }.items():
        df.write.parquet(str(tmp_path / subdir / "pages.parquet"))
        data_dir = str(tmp_path / subdir)
        assert_matches_sql(
            queries.archive_and_export_pages(spark, data_dir),
            queries_sql.ARCHIVED_PAGES,
            data_dir,
        )
