"""Web archives in the WARC 1.1 format, with an index for random access to captures.

An archive is a directory: ``records`` holds the WARC files (one gzip member per record), ``captures``
is a table of record locations, and ``index`` indexes those locations by URL. Tasks read and write the
files directly through Arrow file systems, so the directory must be on storage shared by all executors.
"""

import base64
import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from string import punctuation
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from tonemill.llm.capture_index import search_index, write_index
from tonemill.llm.corpus import join_materialized, map_records, materialize
from tonemill.llm.files import (
    LOCATION_COLUMNS,
    LOCATION_SCHEMA,
    MemberWriter,
    read_members,
    resolve_task_uri,
)
from tonemill.llm.urls import reverse_host, url_sort_key
from tonemill.operators.relational import (
    aggregate,
    lookup_join,
    project,
    shuffle_partitions,
)
from tonemill.settings import MEBIBYTE
from tonemill.storage import write_table

# The profile that the WARC standard defines for a revisit of an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CAPTURE_SCHEMA = f"url STRING, {LOCATION_SCHEMA}"
_RECORD_SCHEMA = (
    "page_id BIGINT, url STRING, record_type STRING, refers_to BIGINT, refers_to_url STRING, "
    "payload_bytes BIGINT, payload_digest STRING, payload BINARY"
)
_BYTES_PER_READ = 4 * MEBIBYTE
_MAX_CODE_POINT = "\U0010ffff"


@dataclass(frozen=True)
class ArchiveConfig:
    """Size settings for WARC files and index blocks. Payloads of at least ``min_revisit_bytes`` are deduplicated."""

    min_revisit_bytes: int = 1000
    file_bytes: int = 1 << 30
    block_lines: int = 1000


@dataclass(frozen=True)
class Archive:
    """Reader for the records in an archive.

    Each record has ``page_id``, ``url``, ``record_type``, and the ``payload_bytes`` and hexadecimal SHA-1
    ``payload_digest`` of its full payload. A response contains the ``payload``, which is verified against
    that digest. A revisit references its response by ``refers_to`` (the page id) and ``refers_to_url``.
    """

    spark: SparkSession
    folder: str

    def scan(self) -> DataFrame:
        """Read all records."""
        return self._read(
            self.spark.read.schema(LOCATION_SCHEMA).parquet(f"{self.folder}/captures")
        )

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Fetch the records for each ``url``, ignoring scheme and fragment. Each record is returned once.

        Null URLs and URLs without ``://`` all share the same lookup key.
        """
        key = url_sort_key("string(url)")
        return self._search(project(urls, low=key, high=key))

    def fetch_sites(self, hosts: DataFrame) -> DataFrame:
        """Fetch the records for each ``host`` and its subdomains. Each record is returned once."""
        reversed_host = reverse_host("host")
        lower_bounds = project(
            hosts.filter("host <> ''"),
            low=f"explode(array({reversed_host} || ')', {reversed_host} || ','))",
        )
        return self._search(
            project(lower_bounds, "low", high=f"low || '{_MAX_CODE_POINT}'"),
            overlapping=True,
        )

    def with_payloads(self, records: DataFrame) -> DataFrame:
        """Return the records with each revisit's payload filled in from the response it references."""
        records = materialize(records)
        revisits = records.filter("record_type = 'revisit'")
        responses = self.fetch(project(revisits, url="refers_to_url")).filter(
            "record_type = 'response'"
        )
        join_key = {"page": "refers_to", "digest": "payload_digest"}
        payloads = project(
            responses, "payload", page="page_id", digest="payload_digest"
        ).dropDuplicates(list(join_key))
        return records.filter("record_type = 'response'").unionByName(
            join_materialized(revisits, materialize(payloads), key=join_key)
        )

    def _search(self, key_ranges: DataFrame, overlapping: bool = False) -> DataFrame:
        locations = search_index(self.spark, f"{self.folder}/index", key_ranges).select(
            *LOCATION_COLUMNS
        )
        return self._read(locations.distinct() if overlapping else locations)

    def _read(self, places: DataFrame) -> DataFrame:
        """Read the records at the given locations, partitioned so that one task reads nearby records in file order."""
        bucketed = project(places, "*", stretch=f"offset DIV {_BYTES_PER_READ}")
        ordered = bucketed.repartition(
            shuffle_partitions(self.spark), "file", "stretch"
        ).sortWithinPartitions(*LOCATION_COLUMNS)
        return map_records(
            ordered,
            partial(
                _read_records, resolve_task_uri(self.spark, f"{self.folder}/records")
            ),
            _RECORD_SCHEMA,
        )


def write_archive(
    pages: DataFrame,
    folder: str,
    config: ArchiveConfig = ArchiveConfig(),
    captured_at: datetime | None = None,
) -> Archive:
    """Write one record per row of ``page_id``, ``url`` and ``html``, with the UTF-8 encoded HTML as the payload.

    Payloads of at least ``config.min_revisit_bytes`` are deduplicated: the row with the largest id becomes
    the response and the others become revisits. Rows tied for the largest id are all responses, and null
    ids sort lowest. Null HTML is an empty payload. Null ids and URLs, duplicate rows and payloads of any
    length round-trip unchanged. Other columns are ignored, and empty input gives an empty archive.

    Writing to the same folder again overwrites the tables and leaves the earlier WARC files orphaned.
    """
    spark = pages.sparkSession
    normalized = project(
        pages,
        page_id="bigint(page_id)",
        url="string(url)",
        payload="binary(nvl(string(html), ''))",
    )
    join_key = {"page": "struct(page_id)", "content": "unhex(sha2(payload, 256))"}
    large_pages = materialize(
        project(
            normalized.filter(f"length(payload) >= {config.min_revisit_bytes}"),
            "page_id",
            "url",
            **join_key,
        )
    )
    originals = aggregate(
        large_pages,
        ["content"],
        original="max(struct(page_id, url))",
        copies="count(*)",
    )
    revisits = lookup_join(
        large_pages, materialize(originals.filter("copies > 1")), ["content"], "inner"
    )
    revisits = project(
        revisits.filter("NOT page_id <=> original.page_id"),
        *join_key,
        refers_to="original.page_id",
        refers_to_url="original.url",
    )

    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(
        _write_records,
        resolve_task_uri(spark, f"{folder}/records"),
        config.file_bytes,
        date,
    )
    locations = map_records(
        join_materialized(normalized, materialize(revisits.distinct()), key=join_key),
        write,
        _CAPTURE_SCHEMA,
    )
    captures = write_table(
        project(locations, *LOCATION_COLUMNS, url_key=url_sort_key("url")),
        f"{folder}/captures",
    )
    write_index(captures, f"{folder}/index", config.block_lines)
    return Archive(spark, folder)


def format_record(page: dict, date: str) -> bytes:
    """Serialize a page as a response or revisit record, storing its exact id and URL as JSON in extension fields."""
    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Page": json.dumps([page["page_id"], page["url"]]),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To-Target-URI": _encode_uri(page["refers_to_url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page": json.dumps([page["refers_to"], page["refers_to_url"]]),
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", fields) + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Parse a WARC record into column values. Raise ``ValueError`` if the payload does not match its digest."""
    fields, body = _parse_headers(record)
    http_headers, payload = _parse_headers(body[: int(fields["Content-Length"])])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    is_response = fields["WARC-Type"] == "response"
    if is_response and hashlib.sha1(payload).digest() != digest:
        raise ValueError(
            f"The payload of record {fields['WARC-Record-ID']} is damaged."
        )
    page_id, url = json.loads(fields["Page"])
    refers_to, refers_to_url = (
        (None, None) if is_response else json.loads(fields["Refers-To-Page"])
    )
    return {
        "page_id": page_id,
        "url": url,
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to,
        "refers_to_url": refers_to_url,
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": digest.hex(),
        "payload": payload if is_response else None,
    }


def _write_records(
    folder: str, file_bytes: int, date: str, pages: Iterable[dict]
) -> Iterator[dict]:
    with closing(MemberWriter(folder, ".warc.gz", file_bytes)) as writer:
        for page in pages:
            yield {"url": page["url"]} | writer.append(format_record(page, date))


def _read_records(folder: str, places: Iterable[dict]) -> Iterator[dict]:
    return (parse_record(record) for _, record in read_members(folder, places))


def _encode_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=punctuation)


def _format_headers(first_line: str, fields: dict) -> bytes:
    return "\r\n".join(
        [first_line, *(f"{name}: {value}" for name, value in fields.items()), "", ""]
    ).encode()


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body
