"""Tests for reports that join reviews to the XML business dump, which the reference SQL cannot parse."""

import statistics
from collections import defaultdict
from typing import NamedTuple

import pytest

from tests import brute_force
from tests.support import run_analysis_query, assert_same_rows
from tonemill.plans import businesses


class Review(NamedTuple):
    user_id: int | None
    rating: int | None
    stem_count: int
    margin: float


@pytest.fixture(params=["sample", "generated"])
def folder(request, sample, generated) -> str:
    return sample if request.param == "sample" else str(generated / "sf0.01")


def reviews_by_business(data_dir: str) -> dict[int, list[Review]]:
    grouped = defaultdict(list)
    query = f"SELECT business_id, {', '.join(Review._fields)} FROM scored_reviews"
    for business_id, *fields in run_analysis_query(
        data_dir, f"{query} WHERE business_id IS NOT NULL"
    ):
        grouped[business_id].append(Review(*fields))
    return grouped


def test_business_summary_matches_brute_force(spark, folder):
    listings = brute_force.get_latest_records(
        run_analysis_query(folder, "FROM business_dump")
    )
    expected = []
    for business_id, reviews in reviews_by_business(folder).items():
        listing = listings.get(business_id)
        valid_ratings = [
            review.rating for review in reviews if review.rating in range(1, 6)
        ]
        margins = [review.margin for review in reviews if review.stem_count]
        expected.append(
            (
                business_id,
                listing and listing.name,
                listing and listing.category,
                len(reviews),
                len({review.user_id for review in reviews} - {None}),
                statistics.fmean(valid_ratings) if valid_ratings else None,
                len(margins),
                (
                    statistics.fmean(margin > 0.5 for margin in margins)
                    if margins
                    else None
                ),
                statistics.median(margins) if margins else None,
            )
        )
    assert_same_rows(businesses.business_polarity_summary(spark, folder), expected)


def test_city_report_matches_brute_force(spark, folder):
    reviews = reviews_by_business(folder)
    groups = defaultdict(list)
    for business_id, listing in brute_force.get_latest_records(
        run_analysis_query(folder, "FROM business_dump")
    ).items():
        for city in {
            city.strip(brute_force.SPACE_AND_CONTROL_CHARS) for city in listing.cities
        } - {""}:
            for review in reviews[business_id]:
                if review.stem_count:
                    groups[city, listing.category].append(
                        (business_id, review.margin > 0.5)
                    )
    expected = []
    for key, entries in groups.items():
        business_ids, predictions = zip(*entries)
        expected.append(
            (
                *key,
                len(set(business_ids)),
                len(entries),
                sum(predictions),
                statistics.fmean(predictions),
            )
        )
    assert_same_rows(businesses.city_category_polarity(spark, folder), expected)
