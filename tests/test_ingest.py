"""Tests for XML dump ingestion and flat file I/O. The malformed records are synthetic test data."""

import csv
import io
import math
import random
from collections import Counter

import pytest

from tests import brute_force, sample_data
from tests.support import (
    assert_same_rows,
    expected_rows,
    run_statement,
    read_output_lines,
)
from tonemill import Locations
from tonemill.operators.relational import literal_dataframe
from tonemill.plans import ingest
from tonemill.sources import resources, review_files
from tonemill.sources.lines import read_lines


@pytest.fixture(params=["sample", "generated"])
def folder(request, sample, generated) -> str:
    return sample if request.param == "sample" else str(generated / "sf0.01")


def load_parsed_dump(folder: str):
    return brute_force.parse_dump(run_statement(folder, "FROM business_dump")[1])


def make_edge_case_texts(alphabet: str) -> list[str]:
    rng = random.Random(3)
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(1500)
    ]
    return [*random_texts, "null", "NULL", '""', "\\N", "я" * 100_000]


def test_ingest_keeps_valid_reviews_and_quarantines_invalid_ones(
    spark, folder, tmp_path
):
    records, parse_errors = load_parsed_dump(folder)
    expected = brute_force.flatten_reviews(records)
    ingest.ingest_review_dump(spark, folder, str(tmp_path))
    assert_same_rows(ingest.ingest_review_dump(spark, folder, str(tmp_path)), expected)

    reloaded_df = review_files.read_reviews(spark, f"{tmp_path}/reviews").drop("status")
    assert_same_rows(reloaded_df, [row[2:] for row in expected])

    rejected = [
        (record_id, None, reason) for record_id, reason in parse_errors.items()
    ] + [
        (
            record.record_id,
            position,
            "bad_rating" if review.rating is None else "bad_user_id",
        )
        for record in records
        for position, review in enumerate(record.reviews)
        if not review.is_accepted
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").drop("content"), rejected
    )


def test_business_directory_includes_all_parsed_records(spark, folder, tmp_path):
    records, _ = load_parsed_dump(folder)
    expected = [
        (r.record_id, r.business_id, r.name, r.category, " ".join(r.cities))
        for r in records
    ]
    assert_same_rows(
        ingest.export_business_directory(spark, folder, str(tmp_path)), expected
    )

    csv_buffer = io.StringIO("\n".join(read_output_lines(tmp_path / "directory")))
    assert_same_rows(
        csv.reader(csv_buffer, delimiter="~"), [map(str, row[1:]) for row in expected]
    )


def test_validation_reports_every_record(spark, folder):
    records, parse_errors = load_parsed_dump(folder)
    latest_records = {record.business_id: record for record in records}
    expected = [
        (record_id, reason, *[None] * 6) for record_id, reason in parse_errors.items()
    ] + [
        (
            record.record_id,
            "ok",
            record.business_id,
            len(record.cities),
            len(record.reviews),
            sum(not review.is_accepted for review in record.reviews),
            sum(review.is_accepted and review.is_unrated for review in record.reviews),
            latest_records[record.business_id] is record,
        )
        for record in records
    ]
    assert_same_rows(ingest.validate_business_dump(spark, folder), expected)


def test_large_xml_file_is_read_across_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    records = [
        *sample_data.RECORDS[:6],
        "<business><id>1 & 2</id></business>",
        sample_data.RECORDS[2],
    ]
    dump_path = tmp_path / "dump.xml"
    dump_path.write_text(
        '<?xml version="1.0"?>\n<businesses>\n'
        + "\n".join(records)
        + "\n</businesses>\n"
    )

    reviews_df = ingest.ingest_review_dump(
        session, Locations(files={"business_dump": str(dump_path)})
    )
    expected = brute_force.flatten_reviews(
        brute_force.parse_dump(enumerate(records))[0]
    )
    assert [row[1:] for row in sorted(reviews_df.collect())] == [
        row[1:] for row in expected
    ]


def business(
    business_id: int, message: str = "fine", closing: str = "</business>"
) -> str:
    review = f"<review><user_id>1</user_id><rating>5</rating><message>{message}</message></review>"
    return f"<business><id>{business_id}</id><business_type>x</business_type><reviews>{review}</reviews>{closing}"


def test_malformed_xml_does_not_drop_valid_records(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    cdata = "a </business> b <business> c <business/> d"
    fragments = [
        business(1),
        business(90)[:-30],
        business(2),
        "<business/>",
        business(3, closing="</business >"),
        business(4, f"<![CDATA[{cdata}]]>"),
        business(91, "<![CDATA[cut off")[:-40],
        business(5, "<![CDATA[x]]>"),
        business(92)[20:],
        business(6),
        f"<!-- {business(93)} -->",
        business(7).replace(">", ' kind="a">', 1),
    ]
    (tmp_path / "dump.xml").write_text(
        " \n<businesses>" + "\n".join(fragments) + "</businesses>"
    )

    source = Locations(files={"business_dump": f"{tmp_path}/dump.xml"})
    reviews_df = ingest.ingest_review_dump(session, source, str(tmp_path)).select(
        "business_id", "message"
    )
    assert_same_rows(
        reviews_df, (dict.fromkeys(range(1, 8), "fine") | {4: cdata, 5: "x"}).items()
    )
    reasons = (
        spark.read.parquet(f"{tmp_path}/quarantine")
        .orderBy("record_id")
        .select("reason")
        .collect()
    )
    assert [row.reason for row in reasons] == [
        "malformed",
        "bad_id",
        "malformed",
        "malformed",
    ]


def test_xml_fields_concatenate_text_and_strip_nested_tags(spark, tmp_path):
    contents = [
        "a<br/>c",
        "<b>x</b>",
        " <i>y</i> <i>z</i> ",
        '<a href="u>v">link</a>!',
        "&lt;b&gt;kept&#60;/b> &amp;lt; &#x26;",
        "<![CDATA[<b>&lt;&]]><b><![CDATA[<i>]]></b>",
        "one</{0}><{0}/><{0}>two",
        "a<!-- <b> -->b",
        "a<{0}>b</{0}>c",
        "<b><i>deep</i></b>er",
        "a<br>unclosed",
    ]
    records = [
        business(index, content.format("message")).replace(
            "</id>",
            f"</id><id><b>0</b></id><name>{content.format('name')}</name>"
            f"<cities><city>{content.format('city')}</city></cities>",
        )
        for index, content in enumerate(contents)
    ]
    folder = sample_data.write_tables(tmp_path, business_dump=list(enumerate(records)))
    parsed, parse_errors = brute_force.parse_dump(enumerate(records))
    assert list(parse_errors) == [10] and (parsed[1].business_id, parsed[0].name) == (
        10,
        "ac",
    )
    assert_same_rows(
        ingest.ingest_review_dump(spark, folder), brute_force.flatten_reviews(parsed)
    )
    expected = [
        (r.record_id, r.business_id, r.name, r.category, " ".join(r.cities))
        for r in parsed
    ]
    assert_same_rows(ingest.export_business_directory(spark, folder), expected)


def test_read_lines_preserves_order_across_splits_and_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    lines = ["" if line_no % 7 == 0 else f"ред {line_no}" for line_no in range(900)]
    for filename, file_lines in {
        "a.txt": lines[:5],
        "b.txt": lines[5:880],
        "c.txt": lines[880:],
    }.items():
        (tmp_path / filename).write_text("\r\n".join(file_lines) + "\r\n", "utf-8")
    assert [
        row.line_text for row in sorted(read_lines(session, str(tmp_path)).collect())
    ] == lines


def test_review_files_use_minimal_quoting(spark, tmp_path):
    rows = [(1, 5, 7, 'a~b "c"'), (None, -1, None, ""), (2, 1, 7, " null\\ ")]
    schema = "user_id BIGINT, rating INT, business_id BIGINT, message STRING"
    review_files.write_reviews(literal_dataframe(spark, rows, schema), str(tmp_path))
    assert read_output_lines(tmp_path) == [
        '1~5~7~"a~b ""c"""',
        "~-1~~",
        "2~1~7~ null\\ ",
    ]


def test_review_file_round_trips_cleaned_messages(spark, tmp_path):
    rows = [
        (None, 5, 1, message)
        for message in make_edge_case_texts('~"\\ #a,\ufeff \x85😀')
    ]
    schema = "user_id BIGINT, rating INT, business_id BIGINT, message STRING"
    review_files.write_reviews(spark.createDataFrame(rows, schema), str(tmp_path))
    assert_same_rows(
        review_files.read_reviews(spark, str(tmp_path)).drop("status"), rows
    )


def test_rated_text_files_round_trip_arbitrary_messages(spark, tmp_path):
    rows = [
        ("train", 5, message)
        for message in make_edge_case_texts('~"\\ #a\t\r\n\0\ufeff 😀')
    ]
    texts_df = spark.createDataFrame(rows, "dataset STRING, rating INT, message STRING")
    review_files.write_rated_texts(texts_df, str(tmp_path))
    assert_same_rows(review_files.read_rated_texts(spark, str(tmp_path)), rows)


def test_lexicon_file_round_trips_arbitrary_terms(spark, tmp_path):
    rows = [
        (term, index / 7, 1, 2)
        for index, term in enumerate(make_edge_case_texts('"\\ #a\t\r\0 '))
    ]
    lexicon_df = spark.createDataFrame(
        rows, "term STRING, score DOUBLE, n_pos BIGINT, n_neg BIGINT"
    )
    resources.write_lexicon(lexicon_df, str(tmp_path))
    assert_same_rows(resources.read_counted_lexicon(spark, str(tmp_path)), rows)


def test_training_splits_have_expected_proportions_and_output_files(
    spark, generated, tmp_path
):
    folder = str(generated / "sf0.1")
    rows = ingest.build_training_splits(spark, folder, str(tmp_path)).collect()
    lines = expected_rows(folder, "read_review_file")
    valid_rows = [
        (pos, rating, message)
        for pos, _, rating, _, message, status in lines
        if status == "ok"
    ]
    assert_same_rows(
        [row[:3] for row in rows],
        [row for row in valid_rows if row[1] > 0 and row[1] != 3],
    )

    split_sizes = Counter((row.rating > 3, row.dataset) for row in rows)
    for is_positive, ratios in {
        True: (0.4, 0.2, 0.4),
        False: (2 / 3, 1 / 3, 0),
    }.items():
        counts = [
            split_sizes[is_positive, dataset]
            for dataset in ("train", "validation", "unused")
        ]
        for count, ratio in zip(counts, ratios):
            assert abs(count - sum(counts) * ratio) <= 4 * math.sqrt(
                sum(counts) * ratio * (1 - ratio)
            )

    selected_rows = [
        (row.dataset, row.rating, row.message)
        for row in rows
        if row.dataset != "unused"
    ]
    assert_same_rows(
        review_files.read_rated_texts(spark, f"{tmp_path}/sets"), selected_rows
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").select("file_pos")
    assert_same_rows(
        quarantine_df, [line[:1] for line in lines if line[-1] == "bad_rating"]
    )


def test_training_splits_depend_on_seed_but_not_row_order(spark, sample, tmp_path):
    reordered = sample_data.write_tables(
        tmp_path, review_lines=sample_data.TABLES["review_lines"][::-1]
    )
    baseline = sorted(ingest.build_training_splits(spark, sample).collect())
    assert sorted(ingest.build_training_splits(spark, reordered).collect()) == baseline
    assert (
        sorted(ingest.build_training_splits(spark, sample, seed=1).collect())
        != baseline
    )
