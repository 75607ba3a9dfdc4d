"""Tests for WARC archives. All pages are synthetic."""

import gzip
import hashlib
import random
import re
from datetime import datetime, timezone
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from tests.llm.support import random_text, table, with_conflicting_columns
from tests.support import assert_same_rows
from tonemill.llm.warc import ArchiveConfig, format_record, parse_record, write_archive

SCHEMA = "page_id BIGINT, url STRING, html STRING"
LARGE = "é" * 500
SMALL = "x" * 999
TIED = random_text("tied", 300)

# (page_id, url, html, original page ID). The last field is set only for expected revisit records.
CASES = [
    (1, "https://www.a.test/x?q=1", LARGE, 3),
    (1, "https://www.a.test/x?q=1", LARGE, 3),
    (3, "http://A.test/y#top", LARGE, None),
    (None, "https://a.test.other/", LARGE, 3),
    (4, "https://a-b.test/", SMALL, None),
    (5, "https://ab.test/", SMALL, None),
    (6, None, None, None),
    (7, "", "", None),
    (
        8,
        "https://b.test/ é\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0",
        None,
    ),
    (9, "https://b.test/long", random_text("long", 400_000), None),
    (10, "https://b.test/tied", TIED, None),
    (10, "https://b.test/tied", TIED, None),
    (-1, None, TIED, 10),
    *((100 + i, "https://hot.test/", f"capture {i}", None) for i in range(60)),
]


@pytest.fixture(scope="module")
def archive(spark_beyond_limits, tmp_path_factory):
    pages_df = with_conflicting_columns(
        table(spark_beyond_limits, [case[:3] for case in CASES], SCHEMA)
    )
    output_dir = tmp_path_factory.mktemp("archive") / "a folder"
    warc_date = datetime(2024, 5, 6, tzinfo=timezone.utc)
    return write_archive(
        pages_df,
        str(output_dir),
        ArchiveConfig(file_bytes=5000, block_lines=4),
        warc_date,
    )


def test_round_trip_preserves_all_pages(archive):
    expected = [
        (
            page_id,
            url,
            "revisit" if original_id else "response",
            original_id,
            len(body),
            hashlib.sha1(body).hexdigest(),
            body,
        )
        for page_id, url, html, original_id in CASES
        for body in [(html or "").encode()]
    ]
    assert_same_rows(
        archive.with_payloads(archive.scan()).drop("refers_to_url"), expected
    )


def test_writes_valid_gzipped_warc_without_revisit_payloads(archive):
    files = list(Path(archive.folder, "records").glob("*.warc.gz"))
    record_types = []
    for file in files:
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode("ascii")))
            length = int(fields["Content-Length"])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            assert fields["WARC-Date"] == "2024-05-06T00:00:00Z"
            assert fields["WARC-Type"] == "response" or length < 100
            record_types.append(fields["WARC-Type"])
            remaining = remaining[length + 4 :]
    assert len(files) > 4 and sorted(record_types) == sorted(
        "revisit" if case[3] else "response" for case in CASES
    )


@pytest.mark.parametrize(
    ("urls", "page_ids"),
    [
        (
            [
                "https://a.test/y",
                "https://a.test/y",
                "https://www.a.test/x",
                "https://missing.test/",
            ],
            [3],
        ),
        (["http://hot.test/"], range(100, 160)),
        ([None], [6, 7, -1]),
        ([case[1] for case in CASES], [case[0] for case in CASES]),
    ],
)
def test_fetch_returns_all_url_captures_across_blocks_and_shards(
    archive, urls, page_ids
):
    fetched_df = archive.fetch(
        table(archive.spark, [(url,) for url in urls], "url STRING")
    )
    assert_same_rows(fetched_df.select("page_id"), [(page_id,) for page_id in page_ids])


def test_fetch_sites_matches_only_host_and_subdomains(archive):
    hosts_df = table(
        archive.spark, [("A.test",), ("www.a.test",), (None,)], "host STRING"
    )
    assert_same_rows(
        archive.fetch_sites(hosts_df).select("page_id"), [(1,), (1,), (3,)]
    )


def test_index_lookups_match_linear_scan(spark_without_memory, tmp_path):
    spark = spark_without_memory
    rng = random.Random(1)

    def random_host() -> str:
        return ".".join(rng.choices(["a", "a-b", "ab", "b"], k=rng.randint(1, 3)))

    pages = [
        (i, f"http://{random_host()}/{'x' * rng.randrange(3)}", f"capture {i}.")
        for i in range(400)
    ]
    warc = write_archive(
        table(spark, pages, SCHEMA),
        str(tmp_path),
        ArchiveConfig(file_bytes=20_000, block_lines=5),
    )
    content = "".join(
        gzip.decompress(file.read_bytes()).decode()
        for file in tmp_path.rglob("*.warc.gz")
    )
    captures = re.findall(r"(?s)WARC-Target-URI: (\S+).*?capture (\d+)", content)
    assert len(captures) == len(pages)

    urls = [f"http://{random_host()}/{'x' * rng.randrange(4)}" for _ in range(40)]
    sites = ["a.b", "ab", "b.a.a", "c"]
    fetched_df = warc.fetch(table(spark, list(zip(urls)), "url STRING"))
    assert_same_rows(
        fetched_df.select("url", "page_id"),
        [(url, int(key)) for url, key in captures if url in urls],
    )
    suffixes = tuple(f".{site}" for site in sites)
    expected = [
        (url, int(key))
        for url, key in captures
        if f".{urlsplit(url).hostname}".endswith(suffixes)
    ]
    fetched_df = warc.fetch_sites(table(spark, list(zip(sites)), "host STRING"))
    assert_same_rows(fetched_df.select("url", "page_id"), expected)


def test_hot_url_spans_multiple_shards(archive):
    shards_df = archive.spark.read.parquet(f"{archive.folder}/index/shards")
    assert shards_df.filter("last_key = 'test,hot)/'").count() > 2


def test_parse_record_rejects_corrupt_payload():
    record = format_record(
        {"page_id": 1, "url": None, "payload": b"intact", "refers_to": None},
        "2024-05-06T00:00:00Z",
    )
    with pytest.raises(ValueError, match="damaged"):
        parse_record(record.replace(b"intact", b"broken"))


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive = write_archive(table(spark, [], SCHEMA), str(tmp_path))
    assert (
        archive.scan().collect()
        == archive.fetch(table(spark, [("http://a.test/",)], "url STRING")).collect()
        == []
    )
