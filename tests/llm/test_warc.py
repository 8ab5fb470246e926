import gzip
import random
from base64 import b32encode
from collections import Counter
from datetime import datetime
from hashlib import sha1

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from lakeseal.llm.capture_index import index_captures, loser_tree_merge, url_key
from lakeseal.llm.warc import (
    RECORD_SCHEMA,
    archived_captures,
    read_archives,
    write_archives,
)
from tests.llm.support import EDGE_CASE_TEXTS, generate_words, with_conflicting_columns
from tests.support.rows import assert_same_rows, collect_by_key, tuples

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic payload that mimics a boundary between two WARC records.
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


def pages(spark, rows, schema=PAGE_SCHEMA):
    return with_conflicting_columns(spark.createDataFrame(rows, schema))


def expected_records(rows):
    payloads = [(id, (html or "").encode()) for id, _, html in rows]
    for id, payload in payloads:
        first_id = (
            id
            if id is None
            else min(i for i, p in payloads if p == payload and i is not None)
        )
        type_and_ref = ("response", None) if first_id == id else ("revisit", first_id)
        yield id, len(payload), b32encode(
            sha1(payload).digest()
        ).decode(), *type_and_ref


def test_corpus_pages_round_trip(spark, corpus):
    rows = tuples(pq.read_table(f"{corpus}/pages.parquet"))
    actual = [row[:5] for row in tuples(archived_captures(spark, corpus))]
    assert_same_rows(actual, expected_records(rows))


def test_edge_case_pages_and_duplicate_payloads_round_trip(spark, tmp_path):
    payloads = [
        *EDGE_CASE_TEXTS,
        FAKE_WARC_HEADER,
        " ".join(generate_words(0, 200_000)),
    ] * 2 + ["<p>same</p>"] * 150
    urls = [None, "", "http://a.example/\r\nWARC-Type: x", "http://é.example/ é"]
    rows = [(50 - id, urls[id % 4], html) for id, html in enumerate(payloads)]
    rows += [rows[0], rows[-1], (None, "http://b.example", "one")]
    pages(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    actual = [row[:5] for row in tuples(archived_captures(spark, tmp_path))]
    assert_same_rows(actual, expected_records(rows))


def test_records_support_random_access_and_small_payloads_are_never_revisits(
    spark, tmp_path
):
    timestamp = datetime(2025, 3, 9, 2, 30, 5)
    rows = [
        (id, "http://a.example/", html, timestamp)
        for id, html in enumerate(["é" * 9, "ab"] * 3)
    ]
    pages_df = pages(spark, rows, f"{PAGE_SCHEMA}, seen timestamp_ntz").coalesce(1)
    files_df = write_archives(
        pages_df, str(tmp_path), "seen", min_revisit_bytes=3, file_bytes=600
    )
    assert files_df.count() == 3
    assert all(
        (tmp_path / name).stat().st_size == size for name, _, size in tuples(files_df)
    )

    records = collect_by_key(read_archives(files_df, str(tmp_path)), "page_id")
    headers = {}
    assert [records[id]["refers_to"] for id in range(6)] == [
        None,
        None,
        0,
        None,
        0,
        None,
    ]
    assert {record["date"] for record in records.values()} == {"2025-03-09T02:30:05Z"}
    for id, record in records.items():
        member = (tmp_path / record["file"]).read_bytes()[record["offset"] :][
            : record["length"]
        ]
        raw_header, _, payload, trailer = gzip.decompress(member).split(b"\r\n\r\n")
        headers[id] = dict(
            line.split(": ", 1) for line in raw_header.decode().splitlines()[1:]
        )
        assert (payload or None, trailer) == (record["payload"], b"")
    assert records[0]["payload"] == ("é" * 9).encode() and records[2]["payload"] is None
    assert (
        headers[2]["WARC-Refers-To"]
        == headers[0]["WARC-Record-ID"]
        != headers[2]["WARC-Record-ID"]
    )


def test_reading_truncated_archive_raises(spark, tmp_path):
    files_df = write_archives(pages(spark, [(1, "u", "text")]), str(tmp_path))
    path = tmp_path / files_df.first().file
    path.write_bytes(path.read_bytes()[:-5])
    with pytest.raises(PythonException, match="ends within"):
        read_archives(files_df, str(tmp_path)).collect()


@given(st.lists(st.lists(st.text("abé", max_size=3)).map(sorted), max_size=12))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(loser_tree_merge([iter(run) for run in runs])) == sorted(sum(runs, []))


def test_capture_index_is_sorted_across_runs_blocks_and_ranges(spark):
    rng = random.Random(0)
    paths = ["hot"] * 20 + ["hot/a", "hot!", "ho", "é", *map(str, range(20))]
    captures = [
        (rng.choice(paths), rng.randint(2020, 2025), id) for id in range(-600, 600)
    ]
    captures += captures[:1] * 30
    rng.shuffle(captures)
    rows = [
        (id, f"http://a.example/{path}", f"{year}-01-02T03:04:05Z", *[None] * 8)
        for path, year, id in captures
    ]
    records_df = spark.createDataFrame(rows, RECORD_SCHEMA)
    index_df = index_captures(records_df, run_lines=100, block_lines=2, range_lines=100)

    expected, counts = [], Counter()
    for position, (path, year, id) in enumerate(sorted(captures)):
        expected.append(
            (position, counts[path], f"example,a)/{path}", f"{year}0102030405", id)
        )
        counts[path] += 1
    assert sorted(row[:5] for row in tuples(index_df)) == expected


def test_url_key_canonicalizes_urls(spark):
    expected = {
        "HTTPS://user@WWW.Example.com:443/A/?b=2&a=1#top": "com,example)/a?a=1&b=2",
        "http://example.com": "com,example)/",
        "http://blog.example.com:8080/a b": "com,example,blog:8080)/a%20b",
        "mailto:Someone": "mailto:someone",
        "": "-",
        None: "-",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    assert dict(tuples(urls_df.select("url", url_key("url")))) == expected


def test_empty_input_returns_no_rows(spark, tmp_path):
    pages(spark, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert archived_captures(spark, tmp_path).collect() == []
