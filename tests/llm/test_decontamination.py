"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import random

import pytest

from tests.llm import support
from tests.llm.support import random_text, table, with_conflicting_columns
from tests.support import assert_same_rows
from tonemill.llm import decontamination
from tonemill.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"
QUESTION = (
    "Which river flows through Zürich, and in which year was its oldest bridge built?"
)
STORY = random_text("story", 120)
BENCHMARK = [
    (1, QUESTION),
    (1, QUESTION),
    (2, STORY),
    (3, "yes"),
    (4, None),
    (5, ""),
    (None, "an item that has lost its number"),
]

# (doc_id, text, expected item IDs, expected minimum edit distance)
CASES = [
    (1, f"Quiz: {QUESTION} Good luck.", [1], 0),
    (2, QUESTION.upper().replace(" ", "!!\n"), [1], 0),
    (
        3,
        QUESTION.replace("river", "rivver")
        .replace("oldest", "oldst")
        .replace("year", "yeah"),
        [1],
        3,
    ),
    (
        4,
        "Which lake lies beside Zürich, and in which century was its tallest tower built?",
        [],
        None,
    ),
    (5, f"only a part {STORY[200:520]} of a long item", [2], 0),
    (6, f"{random_text('long', 300_000)} {STORY} {QUESTION}", [1, 2], 0),
    (7, QUESTION[:40], [], None),
    (8, QUESTION[40:], [], None),
    (9, "Yes!", [3], 0),
    (9, "eyes", [], None),
    (10, None, [], None),
    (11, "", [], None),
    (12, QUESTION, [1], 0),
    (12, QUESTION, [1], 0),
    (12, "same id, clean text", [], None),
    (None, "An item that has lost its number.", [], 0),
]


@pytest.fixture
def docs(spark):
    return with_conflicting_columns(table(spark, [case[:2] for case in CASES]))


@pytest.mark.parametrize(
    ("session", "block_chars"),
    [("spark", MatchConfig.block_chars), ("spark_without_memory", 200)],
)
def test_flags_edited_and_reformatted_items_for_any_block_size(
    request, session, block_chars
):
    spark = request.getfixturevalue(session)
    docs = with_conflicting_columns(table(spark, [case[:2] for case in CASES]))
    stale_df = docs.selectExpr("*", "'stale' AS contaminated")
    flagged_df = flag_contaminated(
        stale_df,
        table(spark, BENCHMARK, BENCHMARK_SCHEMA),
        MatchConfig(block_chars=block_chars),
    )
    expected = [
        (*case[:2], *support.CONFLICTING_COLUMNS, case[3] is not None, *case[2:])
        for case in CASES
    ]
    assert_same_rows(flagged_df.drop("match_chars"), expected)


def test_keeps_clean_rows_unchanged(spark, docs):
    expected = [
        (*case[:2], *support.CONFLICTING_COLUMNS) for case in CASES if case[3] is None
    ]
    assert_same_rows(
        drop_contaminated(docs, table(spark, BENCHMARK, BENCHMARK_SCHEMA)), expected
    )


def test_scans_corpus_once_with_multiple_benchmark_blocks(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    items = [(item_id, random_text(item_id, 20)) for item_id in range(30)]
    docs = table(spark, items).mapInArrow(count_rows, support.DOCS_SCHEMA)
    leaks_df = find_leaks(
        docs, table(spark, items, BENCHMARK_SCHEMA), MatchConfig(block_chars=300)
    )
    assert_same_rows(
        leaks_df.select("doc_id", "item_id"),
        [(item_id, item_id) for item_id, _ in items],
    )
    assert rows_read.value == len(items)


def test_flags_short_items_and_filters_by_min_match_chars(spark):
    items = [
        "Who wrote Middlemarch?",
        "(a + b)^2 = a^2 + 2*a*b + b^2  ?",
        "世界上最长的河流是哪一条？它流经哪些国家",
        "yes",
        "?!",
    ]
    texts = [
        "Quiz: who wrote 'Middlemarch'",
        f"so {items[1]} holds",
        f"请问{items[2]}呢",
        "Oh, yes.",
    ]
    texts.append("who wrote middlemarches?!")
    docs = table(spark, list(enumerate(texts)))
    benchmark = table(spark, list(enumerate(items)), BENCHMARK_SCHEMA)
    flagged_df = flag_contaminated(docs, benchmark).select(
        "doc_id", "item_ids", "match_chars"
    )
    assert_same_rows(
        flagged_df,
        [(0, [0], 21), (1, [1], 19), (2, [2], 20), (3, [3], 3), (4, [], None)],
    )
    assert_same_rows(
        drop_contaminated(docs, benchmark, min_match_chars=4).select("doc_id"),
        [(3,), (4,)],
    )


def test_handles_empty_tables(spark, docs):
    assert drop_contaminated(docs, table(spark, [], BENCHMARK_SCHEMA)).count() == len(
        CASES
    )
    assert (
        flag_contaminated(
            table(spark, []), table(spark, BENCHMARK, BENCHMARK_SCHEMA)
        ).collect()
        == []
    )


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to a substring of ``text``, and that match's earliest end offset."""
    costs = [0] * (len(text) + 1)
    for row, pattern_char in enumerate(pattern, 1):
        prev_costs, costs = costs, [row]
        for column, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[column] + (pattern_char != text_char),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs), costs.index(min(costs))


def test_qgram_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 500)
    rng = random.Random(9)

    def random_letters(count: int) -> str:
        return "".join(rng.choices("abc", k=count))

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randint(2, 16)):
            pos = rng.randrange(len(text))
            text = (
                text[:pos]
                + random_letters(rng.randint(0, 1))
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    items = [*(random_letters(rng.randint(30, 70)) for _ in range(7)), "a" * 40]
    texts = [
        random_letters(n % 3 * 9)
        + apply_random_edits(rng.choice(items))
        + random_letters(n % 2 * 9)
        for n in range(150)
    ]
    matches = [
        (d, i, *best_match(item, text))
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
    ]
    expected = [match for match in matches if match[2] <= len(items[match[1]]) // 10]
    assert 40 < len(expected) < 110

    tables = table(spark, list(enumerate(texts))), table(
        spark, list(enumerate(items)), BENCHMARK_SCHEMA
    )
    leaks_df = find_leaks(*tables, MatchConfig(gram_chars=5))
    assert_same_rows(
        leaks_df.select("doc_id", "item_id", "edits", "end_offset"), expected
    )


def test_matches_brute_force_across_item_lengths(spark):
    rng = random.Random(6)
    texts = [
        " ".join(rng.choices(["a", "b", "ab", "ba", "c"], k=rng.randint(0, 30)))
        for _ in range(50)
    ]
    substrings = (
        rng.choice(texts)[rng.randrange(9) :][:length].strip()
        for length in [*range(1, 45)] * 2
    )
    items = list(filter(None, substrings))

    def find_match(item: str, text: str) -> tuple | None:
        if len(item) < MatchConfig.exact_below:
            pos = f" {text} ".find(f" {item} ")
            return None if pos < 0 else (0, pos + len(item))
        edits, end = best_match(item, text)
        return (edits, end) if edits <= len(item) // 10 else None

    pairs = [
        (d, i, find_match(item, text), len(item))
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
    ]
    tables = table(spark, list(enumerate(texts))), table(
        spark, list(enumerate(items)), BENCHMARK_SCHEMA
    )
    leaks_df = find_leaks(*tables, MatchConfig(gram_chars=5))
    assert_same_rows(
        leaks_df, [(d, i, *best, length) for d, i, best, length in pairs if best]
    )


def test_finds_excerpt_at_any_start_offset(spark):
    items = [random_text(length, 400)[:length] for length in (150, 290, 1500)]
    excerpts = [
        (i, item[start : start + 82])
        for i, item in enumerate(items)
        for start in range(len(item) - 81)
    ]
    docs = table(
        spark,
        [
            (d, f"{random_text(d, 5)} {text} {random_text(-d, 5)}")
            for d, (_, text) in enumerate(excerpts)
        ],
    )
    leaks_df = find_leaks(docs, table(spark, list(enumerate(items)), BENCHMARK_SCHEMA))
    assert_same_rows(
        leaks_df.select("doc_id", "item_id", "edits"),
        [(d, i, 0) for d, (i, _) in enumerate(excerpts)],
    )


def test_edit_budget_scales_with_excerpt_length_for_contiguous_edits(spark):
    item = random_text("crowded", 40).replace(" ", "")[:120]
    docs = table(
        spark,
        [(count, item[:54] + "x" * count + item[54 + count :]) for count in (12, 13)],
    )
    assert_same_rows(
        find_leaks(docs, table(spark, [(1, item)], BENCHMARK_SCHEMA)).select(
            "doc_id", "edits"
        ),
        [(12, 12)],
    )


def test_edited_excerpts_match_brute_force_alignment(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_SECTION_STEP", 4)
    rng = random.Random(3)
    item = "".join(rng.choices("abcd", k=50))
    excerpts = [
        item[start:stop]
        for start in range(len(item))
        for stop in range(start + 20, len(item) + 1)
    ]

    # Apply synthetic edits to random excerpts of the item.
    texts = [item[rng.randint(0, 18) :][: rng.randint(18, 45)] for _ in range(40)]
    for doc_id in rng.choices(range(len(texts)), k=260):
        text, pos = texts[doc_id], rng.randrange(len(texts[doc_id]))
        texts[doc_id] = (
            text[:pos] + rng.choice(["", "a", "e"]) + text[pos + rng.randint(0, 1) :]
        )

    expected = []
    for doc_id, text in enumerate(texts):
        matches = [
            (*match, len(excerpt))
            for excerpt in excerpts
            if (match := best_match(excerpt, text))[0] <= len(excerpt) // 10
        ]
        expected += [(doc_id, *min(matches))] if matches else []
    assert 8 < len(expected) < 32

    tables = table(spark, list(enumerate(texts))), table(
        spark, [(1, item)], BENCHMARK_SCHEMA
    )
    leaks_df = find_leaks(*tables, MatchConfig(gram_chars=5, excerpt_chars=20))
    assert_same_rows(leaks_df.drop("item_id"), expected)


def test_rejects_config_with_trivial_qgram_lemma_bound():
    with pytest.raises(ValueError, match="shorter q-grams"):
        MatchConfig(gram_chars=10, edit_percent=10)
