"""Tests for WARC reading and writing. All pages and archive corruption are synthetic."""

import gzip
import hashlib
from base64 import b32encode
from io import BytesIO

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from notelake.llm import queries
from notelake.llm.warc import read_archives, write_archives
from notelake.llm.warc_records import Gap, Record, serialize_record, recover_records
from tests.llm.corpus import generate_text, run_duckdb_query, with_conflicting_columns
from tests.support import assert_rows_equal, make_df, rows_of

PAGES_SCHEMA = "page_id long, url string, html string"
REPORT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def make_warc_record(payload: bytes) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x>",
        "WARC-Date": "2026-01-01",
    }
    return serialize_record(headers, payload)


def scan_warc(content: bytes, max_bytes: int = 1 << 20):
    return list(recover_records(BytesIO(content), max_bytes))


def summarize_scan(items):
    return [item.fault if isinstance(item, Gap) else item.payload for item in items]


def brute_force_dedup(pages, min_bytes=0):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        matching_ids = {
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "")
        } - {None}
        canonical_id = (
            min(matching_ids, default=None) if len(payload) >= min_bytes else page_id
        )
        type_and_ref = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        yield page_id, len(payload), b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_ref


def test_sample_pages_round_trip(spark, medium_data):
    pages = run_duckdb_query(
        medium_data, "pages", "SELECT page_id, url, html FROM pages"
    )
    assert_rows_equal(
        queries.archived_pages(spark, medium_data), list(brute_force_dedup(pages))
    )


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_edge_case_pages_round_trip(spark, tmp_path, min_bytes):
    pages = [
        (1, None, None),
        (2, "", ""),
        (0, "http://example.org/é x\r\nPage-ID: 9", "<p>é</p>"),
        (0, "http://example.org/again", "<p>é</p>"),
        (4, "http://example.org/copy", "<p>é</p>"),
        (None, "http://example.org/unnamed", "<p>é</p>"),
        (None, "http://example.org/alone", "\r\n\r\n\x00"),
        (-5, "http://example.org/nested", make_warc_record(b"inner").decode()),
        (6, "http://example.org/long", generate_text(0, 20_000) * 100),
    ]
    archive_dir = str(tmp_path / "odd pages")
    write_archives(
        with_conflicting_columns(make_df(spark, PAGES_SCHEMA, pages)),
        archive_dir,
        min_bytes,
    )
    records_df = read_archives(spark, archive_dir)
    assert_rows_equal(
        records_df.select(*REPORT_COLUMNS), list(brute_force_dedup(pages, min_bytes))
    )
    stored_payloads = rows_of(records_df.filter("record_type = 'response'"), "payload")
    assert {payload.decode() for (payload,) in stored_payloads} == {
        html or "" for *_, html in pages
    }


def test_writes_empty_input_and_rejects_overwrite(spark, tmp_path):
    write_archives(make_df(spark, PAGES_SCHEMA, []), str(tmp_path))
    assert read_archives(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_archives(make_df(spark, PAGES_SCHEMA, []), str(tmp_path))


def test_reader_reports_gaps_and_recovered_records(spark, tmp_path):
    first, second, third = (
        gzip.compress(make_warc_record(word)) for word in (b"one", b"two", b"three")
    )
    (tmp_path / "a b%.warc.gz").write_bytes(
        first + second[:-6] + b"??????" + third + first[:40]
    )
    (tmp_path / "empty.warc").write_bytes(b"")
    third_offset = len(first + second)
    assert rows_of(
        read_archives(spark, str(tmp_path)), "offset", "length", "fault", "payload"
    ) == [
        (0, len(first), None, b"one"),
        (len(first), len(second), "broken gzip member", None),
        (third_offset, len(third), None, b"three"),
        (third_offset + len(third), 40, "cut off", None),
    ]


@pytest.mark.parametrize(
    ("damaged", "fault"),
    [
        (
            make_warc_record(b"payload").replace(b"payload", b"PAYLOAD"),
            "wrong block digest",
        ),
        (
            make_warc_record(b"payload").replace(b"Length: 7", b"Length: 70"),
            "wrong length",
        ),
        (
            make_warc_record(b"payload").replace(b"Length: 7", b"Length: 7000"),
            "cut off",
        ),
        (
            make_warc_record(b"payload").replace(b"Length: 7", b"Length: -7"),
            "broken header",
        ),
        (make_warc_record(b"payload")[:25], "broken header"),
        (
            b"noise WARC/1.0\r\nfalse start \x1f\x8b\x08" + bytes(40_000),
            "no version line",
        ),
        (gzip.compress(make_warc_record(bytes(2 << 20))), "too large"),
        (gzip.compress(b"no record inside"), "no version line"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_recovery_skips_only_the_corrupt_byte_range(damaged, fault):
    preceding_record = make_warc_record(b"before")
    items = scan_warc(preceding_record + damaged + make_warc_record(b"after"))
    assert summarize_scan(items) == [b"before", fault, b"after"]
    assert items[1][:2] == (len(preceding_record), len(damaged))


def test_reads_multiple_records_from_single_gzip_member():
    assert summarize_scan(
        scan_warc(gzip.compress(make_warc_record(b"one") + make_warc_record(b"two")))
    ) == [b"one", b"two"]


@pytest.mark.parametrize("pack", [bytes, gzip.compress], ids=["plain", "gzip"])
@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    start=st.integers(0, 1500),
    num_deleted=st.integers(0, 400),
    noise=st.binary(max_size=30),
)
def test_recovers_intact_records_after_random_corruption(
    pack, start, num_deleted, noise
):
    content = b"".join(
        pack(make_warc_record(generate_text(n, 20).encode())) for n in range(6)
    )
    corrupted = content[:start] + noise + content[start + num_deleted :]
    items = scan_warc(corrupted)
    originals = scan_warc(content)
    intact_payloads = {
        r.payload
        for r in originals
        if r.offset + r.length <= start or r.offset >= start + num_deleted
    }
    assert (
        intact_payloads
        <= {r.payload for r in items if isinstance(r, Record)}
        <= set(summarize_scan(originals))
    )
    end_offsets = [item.offset + item.length for item in items]
    assert [item.offset for item in items] + [len(corrupted)] == [0, *end_offsets]
