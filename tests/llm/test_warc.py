import gzip
import io
import zlib
from hashlib import sha1

import pytest

from floorpulse.llm import warc_format
from floorpulse.llm.queries import warc_round_trip
from floorpulse.llm.warc import read_archives, resolve_revisits, write_archives
from floorpulse.llm.warc_format import (
    build_gzip_member,
    format_sha1_digest,
    read_records,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    create_df,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)

LARGE, SMALL = "é" * 500, "x" * 999


def member(payload: bytes) -> bytes:
    return build_gzip_member(
        {"WARC-Payload-Digest": format_sha1_digest(sha1(payload).digest())}, payload, 6
    )


def make_corrupt_member(old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(member(b"payload")).replace(old, new))


def test_duplicates_of_at_least_1000_bytes_become_revisits_of_max_page_id(
    spark, tmp_path
):
    cases = [
        *[
            (1, LARGE, 3),
            (2, LARGE, 3),
            (2, LARGE, 3),
            (None, LARGE, 3),
            (3, LARGE, None),
            (3, LARGE, None),
        ],
        *[
            (4, SMALL, None),
            (5, SMALL, None),
            (6, None, None),
            (7, "", None),
            (None, LARGE + "!", None),
        ],
    ]
    data_dir = write_corpus(
        tmp_path,
        pages=[(page_id, "http://a.example/", html) for page_id, html, _ in cases],
    )
    expected = []
    for page_id, html, original_page_id in cases:
        payload = (html or "").encode()
        record_type = "revisit" if original_page_id else "response"
        expected.append(
            (
                page_id,
                len(payload),
                sha1(payload).hexdigest(),
                record_type,
                original_page_id,
                None,
            )
        )
    assert_same_rows(warc_round_trip(spark, data_dir).drop("url"), expected)


def test_pages_round_trip_with_one_gzip_member_per_record(spark, tmp_path):
    warc_like_html = "a\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0😀"
    pages = [
        (1, "http://a.example/x y\r\nWARC-Type: z", warc_like_html),
        (2, None, LARGE),
        (3, "", LARGE),
    ]
    path = tmp_path / "web archives"
    write_archives(
        with_conflicting_columns(create_df(spark, "pages", pages), "payload", "digest"),
        str(path),
    )

    members = []
    for archive in path.glob("*.warc.gz"):
        remaining_bytes = archive.read_bytes()
        while remaining_bytes:
            decompressor = zlib.decompressobj(warc_format.GZIP_WBITS)
            members.append(decompressor.decompress(remaining_bytes))
            remaining_bytes = decompressor.unused_data
    assert len(members) == 3 and all(
        content.startswith(b"WARC/1.1\r\n") for content in members
    )

    urls = ["http://a.example/x%20y%0D%0AWARC-Type:%20z", None, ""]
    expected = [
        (page_id, url, html.encode()) for (page_id, _, html), url in zip(pages, urls)
    ]
    for streamed in (False, True):
        records_df = resolve_revisits(
            read_archives(spark, str(path), streamed=streamed)
        )
        assert_same_rows(records_df.select("page_id", "url", "payload"), expected)
    unresolved_df = resolve_revisits(
        read_archives(spark, str(path)).filter("page_id = 2")
    )
    assert unresolved_df.first().error == "the revisited response is missing"


def test_page_over_16_mib_does_not_corrupt_adjacent_records(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, pages=[(1, None, "ab" * (9 << 20)), (2, None, "b"), (3, None, "c")]
    )
    sizes_df = warc_round_trip(spark, data_dir).select(
        "page_id", "payload_bytes", "error"
    )
    assert_same_rows(sizes_df, [(1, 18 << 20, None), (2, 1, None), (3, 1, None)])


def test_empty_input_returns_no_records(spark, tmp_path):
    assert warc_round_trip(spark, write_corpus(tmp_path)).isEmpty()


# Synthetic corrupt gzip members, keyed by a substring of the expected error.
CORRUPT_MEMBERS = {
    "warc-block-digest does not match": make_corrupt_member(b"payload", b"PAYLOAD"),
    "warc-payload-digest does not match": build_gzip_member(
        {"WARC-Payload-Digest": "sha1:AAAA"}, b"payload", 6
    ),
    "where Content-Length says": make_corrupt_member(b"Length: 7", b"Length: 6"),
    "does not end where": make_corrupt_member(b"Length: 7", b"Length: 700"),
    "no valid Content-Length": make_corrupt_member(b"Length: 7", b"Length: -7"),
    "not a WARC record": make_corrupt_member(b"WARC/1.1", b"HTTP/1.1"),
    "the header does not end": gzip.compress(b"WARC/1.1\r\n"),
    "incorrect data check": member(b"payload")[:-8] + bytes(8),
}


@pytest.mark.parametrize("error", CORRUPT_MEMBERS)
def test_reports_corrupt_record_and_continues_reading(error):
    first, corrupt, last = read_records(
        io.BytesIO(member(b"first") + CORRUPT_MEMBERS[error] + member(b"last"))
    )
    assert (first.payload, corrupt.payload, last.payload) == (b"first", None, b"last")
    assert error in corrupt.error and corrupt.offset == len(member(b"first"))


def test_recovers_complete_records_from_truncated_archive():
    first = member(b"first")
    second = member(b"second")
    for size in range(1, len(second)):
        complete, truncated = read_records(io.BytesIO(first + second[:size]))
        assert complete.payload == b"first" and truncated.error


@pytest.mark.parametrize("read_bytes", [3, 64, 4096])
def test_records_are_independent_of_read_buffer_size(monkeypatch, read_bytes):
    monkeypatch.setattr(warc_format, "READ_BYTES", read_bytes)
    payloads = [
        b"",
        bytes(100_000),
        *(generate_text(size, size).encode() for size in range(0, 3000, 97)),
    ]
    records = list(read_records(io.BytesIO(b"junk" + b"".join(map(member, payloads)))))
    assert [record.payload for record in records] == [None, *payloads]
