import base64
import gzip
import hashlib
import io
import random

import pytest

from farelake.llm import queries
from farelake.llm.warc import build_page_index, read_archives, write_archives
from farelake.llm.warc_records import compress_record, iter_gzip_members, parse_records
from farelake.plain_sql import read_sql_file
from farelake.schemas import LONG, TEXT, schema
from farelake.sources.frames import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, read_sample_rows, with_conflicting_columns
from tests.support import assert_matches_sql, collect_sorted_rows

URL = "https://example.org/"


def make_pages_df(spark, rows):
    page_schema = schema(page_id=LONG, url=TEXT, html=TEXT)
    return with_conflicting_columns(create_local_df(spark, rows, page_schema))


def payload_size_and_hash(html: str | None) -> tuple[int, str]:
    payload = (html or "").encode()
    return len(payload), hashlib.sha256(payload).hexdigest()


def parse_statuses(data: bytes) -> list[str]:
    members = iter_gzip_members(io.BytesIO(data))
    return [
        record.status for member in members for record in parse_records(member.content)
    ]


def test_pages_round_trip_as_separate_gzip_members(spark, tmp_path):
    injected_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    bodies = [
        *EDGE_CASE_TEXTS,
        injected_header,
        random.Random(1).randbytes(3_000_000).hex(),
    ]
    rows = [(n, URL, html) for n, html in enumerate(bodies)]
    rows += [(-1, f"{URL}é\r\nPage-ID: 5", "a"), (None, None, "b"), rows[3]]
    archive_dir = tmp_path / "my archives [1]"
    assert write_archives(make_pages_df(spark, rows), str(archive_dir)) == len(rows) - 1

    records_df = read_archives(spark, str(archive_dir))
    assert collect_sorted_rows(records_df, "page_id", "url", "payload", "status") == [
        (None, "about:blank", b"b", "ok"),
        (-1, f"{URL}%C3%A9%0D%0APage-ID:%205", b"a", "ok"),
        *[(n, URL, (html or "").encode(), "ok") for n, html in enumerate(bodies)],
    ]
    for file, offset, length, record_id in collect_sorted_rows(
        records_df, "file", "offset", "length", "record_id"
    ):
        member = (archive_dir / file.rpartition("/")[2]).read_bytes()[
            offset : offset + length
        ]
        assert f"WARC-Record-ID: {record_id}".encode() in gzip.decompress(member)
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(spark, rows), str(archive_dir))


def test_duplicate_payloads_of_100_bytes_become_revisits_of_lowest_page_id(
    spark, tmp_path
):
    large_html, small_html = "é" * 50, "x" * 99
    rows = [
        (9, URL, large_html),
        (4, URL, large_html),
        (None, URL, large_html),
        (1, URL, small_html),
        (2, URL, small_html),
    ]
    write_archives(make_pages_df(spark, rows), str(tmp_path / "warc"))
    assert collect_sorted_rows(
        build_page_index(read_archives(spark, str(tmp_path / "warc")))
    ) == [
        (None, *payload_size_and_hash(large_html), "revisit", 4),
        (1, *payload_size_and_hash(small_html), "response", None),
        (2, *payload_size_and_hash(small_html), "response", None),
        (4, *payload_size_and_hash(large_html), "response", None),
        (9, *payload_size_and_hash(large_html), "revisit", 4),
    ]


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_archives(make_pages_df(spark, []), str(tmp_path / "warc")) == 0
    assert (
        build_page_index(read_archives(spark, str(tmp_path / "warc"))).collect() == []
    )


def test_corrupt_record_does_not_affect_adjacent_records():
    # The records are corrupted on purpose.
    valid_member = compress_record({"WARC-Type": "resource"}, b"content", 6)
    decompressed = gzip.decompress(valid_member)
    corrupt_members = {
        "bad_digest": gzip.compress(decompressed.replace(b"content", b"CONTENT")),
        "bad_length": gzip.compress(decompressed.replace(b"Length: 7", b"Length: 6")),
        "bad_header": gzip.compress(b"no record"),
        "bad_gzip": valid_member[:-8] + b"\0" * 40_000,
    }
    for status, member in corrupt_members.items():
        assert parse_statuses(valid_member + member + valid_member) == [
            "ok",
            status,
            "ok",
        ]
    assert parse_statuses(valid_member + valid_member[:-1]) == ["ok", "bad_gzip"]
    assert parse_statuses(b"") == []


def test_parses_records_from_other_warc_writers():
    digest = base64.b32encode(hashlib.sha1(b"body").digest())
    record = b"WARC/1.0\r\nwarc-block-digest:\r\n sha1:%s\r\nCONTENT-LENGTH: 4\r\n\r\nbody\r\n\r\n"
    assert parse_statuses(gzip.compress(2 * (record % digest))) == ["ok", "ok"]


def test_sample_pages_round_trip(spark, sample_export):
    pages = read_sample_rows(sample_export, "pages")
    index_df = queries.archived_pages(spark, sample_export)
    assert assert_matches_sql(
        index_df, read_sql_file("farelake.llm", "archived_pages"), sample_export
    )
    actual_df = index_df.drop("record_type", "refers_to")
    assert collect_sorted_rows(actual_df) == sorted(
        (page["page_id"], *payload_size_and_hash(page["html"])) for page in pages
    )
