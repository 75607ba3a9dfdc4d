from tests.support import assert_same_rows
from tonemill import Layout
from tonemill.operators.features import (
    encode,
    statistics_of,
    aggregate_lexicon_statistics,
)
from tonemill.operators.relational import literal_dataframe, project
from tonemill.operators.vocabulary import learn_vocabulary
from tonemill.sources.tables import SCHEMAS

SCORES = {"good": 2.0, "fine": 0.5, "meh": 0.0, "bad": -1.5, "awful": -3.0}


def make_analysed_texts(spark, *texts: str):
    texts_df = literal_dataframe(spark, list(enumerate(texts)), "id INT, text STRING")
    return project(texts_df, "id", stems="split(text, ' ')", emoticons="array(':)')")


def lexicons(spark):
    entries = [("corpus", *entry) for entry in SCORES.items()] + [
        ("emoticon", ":)", 1.0)
    ]
    return literal_dataframe(
        spark, entries, "lexicon STRING, term STRING, score DOUBLE"
    )


def test_lexicon_statistics_count_zero_as_positive_and_use_last_stem_of_text(spark):
    texts_df = make_analysed_texts(
        spark, "good bad good fine zzz", "awful bad", "good meh bad", "zzz"
    )
    columns = {
        name: statistic.sql for name, statistic in statistics_of("corpus").items()
    }
    assert sorted(
        aggregate_lexicon_statistics(
            texts_df, lexicons(spark), ["corpus"], **columns
        ).collect()
    ) == [
        (0, 3, 1, 0, 4.5, -1.5, 3.0, 2.0, 0.5),
        (1, 0, 2, -1.5, 0, -4.5, -4.5, -1.5, 0),
        (2, 2, 1, -1.5, 2.0, -1.5, 0.5, 2.0, 0),
        (3, 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_vocabulary_counts_occurrences_and_drops_short_terms_and_stop_words(spark):
    texts_df = make_analysed_texts(
        spark, "aa aa aa", "bb cc", "bb cc", "bb cc x", "x x", "the the the"
    )
    vocabulary_df = learn_vocabulary(
        texts_df, literal_dataframe(spark, [("the",)], "word STRING")
    )
    assert_same_rows(
        vocabulary_df, [("aa", 3, 0), ("bb", 3, 1), ("bb cc", 3, 2), ("cc", 3, 3)]
    )


def test_vectors_contain_statistics_then_distinct_vocabulary_terms(spark):
    terms = [("aa", 1, 4), ("aa aa", 0, 5), ("cc", 2, 3)]
    vocabulary_df = literal_dataframe(spark, terms, SCHEMAS["saved_vocabulary"])
    (row,) = encode(
        make_analysed_texts(spark, "aa aa aa bad"), lexicons(spark), vocabulary_df
    ).collect()
    assert row.stem_count == 4
    assert row.features == [
        (0, 1),
        (3, 1),
        (4, -1.5),
        (6, -1.5),
        (7, -1.5),
        (8, -1.5),
        (18, 1),
        (19, 1),
    ]


def test_encode_uses_per_group_vocabulary_above_broadcast_limit(spark_beyond_limits):
    session = spark_beyond_limits
    terms = [(0, "aa", 0, 3), (1, "bb", 0, 9), (1, "aa", 1, 3)]
    vocabulary_df = literal_dataframe(
        session, terms, f"id INT, {SCHEMAS['saved_vocabulary']}"
    )
    texts_df = project(
        make_analysed_texts(session, "aa bb", "aa bb", "aa bb"),
        "*",
        author="string(NULL)",
    )
    encoded_df = encode(
        texts_df, lexicons(session), vocabulary_df, Layout(("emoticon",)), ["id"]
    )
    assert_same_rows(
        encoded_df.select("id", "features.feature_index"),
        [(0, [0, 2]), (1, [0, 2, 3]), (2, [0])],
    )


def test_terms_in_same_hash_bucket_count_once(spark):
    layout = Layout(("emoticon",), term_slots=1)
    (row,) = encode(
        make_analysed_texts(spark, "aa bb cc"), lexicons(spark), None, layout
    ).collect()
    assert row.features == [(0, 1), (2, 1)]
