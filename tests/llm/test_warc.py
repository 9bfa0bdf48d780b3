"""WARC archives round-trip losslessly, and a standard Zstandard decoder can read any record from its offset."""

import base64
import hashlib
import io
import struct
from collections import Counter

import pyarrow.parquet as pq
import pytest
import zstandard

from riskloom.llm.queries import warc_round_trip
from riskloom.llm.warc import read_warc, write_warc
from riskloom.llm.warc_format import (
    iter_archive_records,
    build_page_record,
    parse_record,
)
from riskloom.operators.frames import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, generate_text, write_table

PAGE_SCHEMA = "page_id long, url string, html string"


def expected_records(pages, min_revisit_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    records = Counter()
    for page_id, payload in payloads:
        canonical_id = max(
            (
                other_id
                for other_id, content in payloads
                if content == payload and other_id is not None
            ),
            default=None,
        )
        type_and_ref = (
            ("revisit", canonical_id)
            if page_id != canonical_id and len(payload) >= min_revisit_bytes
            else ("response", None)
        )
        records[
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_ref,
        ] += 1
    return records


def test_query_round_trips_sample_pages_and_edge_cases(spark, sample_dir, tmp_path):
    pages = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    ]
    pages += [
        (1000 + n, "https://example.org/é x\r\nWARC-Type: no", html)
        for n, html in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    pages += [
        (None, None, "no id"),
        (None, "", pages[0][2]),
        (-1, None, "\r\n\r\nWARC/1.1\r\n\r\n"),
        pages[1],
    ]
    pages += [(2000, "https://example.org/", generate_text(500, 1) * 1500)]
    pages_df = (
        create_local_df(spark, pages, PAGE_SCHEMA)
        .selectExpr("*", "1 AS key", "2 AS payload")
        .repartition(3)
    )
    result_df = warc_round_trip(spark, write_table(pages_df, tmp_path, "pages"))
    assert Counter(map(tuple, result_df.collect())) == expected_records(pages)


def test_heavily_duplicated_pages_respect_min_revisit_bytes(
    spark, as_if_huge, tmp_path
):
    pages = [
        (
            n,
            f"https://example.org/{n}",
            ["tiny", "the same page", generate_text(9, n)][n % 3],
        )
        for n in range(300)
    ]
    write_warc(
        create_local_df(spark, pages, PAGE_SCHEMA),
        f"{tmp_path}/with space",
        min_revisit_bytes=13,
    )
    result_df = read_warc(spark, f"{tmp_path}/with space")
    result_df = result_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
    assert Counter(map(tuple, result_df.collect())) == expected_records(pages, 13)


def test_files_start_with_dictionary_and_store_one_frame_per_record(
    spark, sample_dir, tmp_path
):
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    index = write_warc(pages_df, str(tmp_path), file_bytes=120_000).collect()
    originals = collect_by_id(pages_df, "page_id")
    size_without_dictionary = 0
    for entry in index:
        content = (tmp_path / entry.file).read_bytes()
        magic, size = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + size])
        frame = content[entry.offset : entry.offset + entry.length]
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert (
            magic == 0x184D2A5D
            and zstandard.get_frame_parameters(frame).dict_id
            == dictionary.dict_id()
            != 0
        )
        assert record.startswith(b"WARC/1.1\r\n")
        assert record.endswith(f"{originals[entry.page_id]['html']}\r\n\r\n".encode())
        size_without_dictionary += len(zstandard.compress(record))
    assert (
        len({entry.file for entry in index}) > 1
        and sum(entry.length for entry in index) < 0.8 * size_without_dictionary
    )

    # Simulate a truncated file left behind by a failed task.
    (tmp_path / "part-00000-99999-000.warc.zst").write_bytes(content[:-5])
    read_back = collect_by_id(read_warc(spark, str(tmp_path)), "page_id")
    assert {k: (r["url"], r["payload"].decode()) for k, r in read_back.items()} == {
        k: (r["url"], r["html"]) for k, r in originals.items()
    }
    with pytest.raises(ValueError, match="ends inside"):
        list(iter_archive_records(io.BytesIO(content[:-5])))


def test_rejects_corrupt_record():
    record = build_page_record(
        {"page_id": 1, "url": None, "payload": b"hello", "is_revisit": False},
        "2025-01-01T00:00:00Z",
    )
    # Simulate corruption by altering the payload or appending a byte.
    for corrupt_record in (record.replace(b"hello", b"hallo"), record + b"x"):
        with pytest.raises(ValueError):
            parse_record(corrupt_record)


@pytest.mark.parametrize("pages", [[], [(1, None, None)]])
def test_handles_tables_too_small_for_dictionary_training(spark, tmp_path, pages):
    assert write_warc(
        create_local_df(spark, pages, PAGE_SCHEMA), str(tmp_path)
    ).count() == len(pages)
    assert read_warc(spark, str(tmp_path)).count() == len(pages)
