import math
import random
import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import support
from tests.llm.support import (
    replace_words,
    random_text,
    table,
    with_conflicting_columns,
)
from tonemill.llm import substring_dedup
from tonemill.llm.linking import SimilarityConfig
from tonemill.llm.substring_dedup import (
    DedupConfig,
    compute_band_keys,
    find_cluster_representatives,
    remove_duplicate_passages,
)
from tonemill.llm.words import ShingleSets, Words

PASSAGE = random_text("passage", 50)
SHORT = random_text("short", 49)
PARAGRAPH = random_text("paragraph", 90)
OWN_TWICE = random_text("twice", 60)
LONG = random_text("long", 200_000)
EDITED_PARAGRAPH = replace_words(PARAGRAPH, 45)
A, B, C, D, E, F = (random_text(letter, 20) for letter in "ABCDEF")

# (doc_id, text, expected text after deduplication); `...` means the text is unchanged.
CASES = [
    (1, f"first {PASSAGE} holder {SHORT}\n{PARAGRAPH}", ...),
    (2, f"{A} {PASSAGE.upper()} middle", f"{A} middle"),
    (3, f"{PASSAGE} {B}", B),
    (4, f"{C} {PASSAGE}\n", f"{C}\n"),
    (5, f"a line\n{PASSAGE}\nof its own", "a line\nof its own"),
    (6, f"{D} {PASSAGE}\nnext", f"{D}\nnext"),
    (7, f"é\n{PASSAGE} {E}", f"é\n{E}"),
    (8, "wrapped " + PASSAGE.replace(" ", "\n", 20) + " anew", "wrapped anew"),
    (9, f" {PASSAGE} ", ""),
    (10, f"one word {SHORT} too short", ...),
    (11, f"near\n{EDITED_PARAGRAPH}\ncopy", "near\ncopy"),
    (12, replace_words(EDITED_PARAGRAPH, 20, 89, seed="again"), ""),
    (13, replace_words(PARAGRAPH, 10, 30, 60, 80, seed="far"), ...),
    (14, f"{OWN_TWICE}\n{OWN_TWICE}", ...),
    (14, f"{OWN_TWICE}\n{OWN_TWICE}", ...),
    (14, f"{F} {PASSAGE}", F),
    (None, f"no id\n{OWN_TWICE}", "no id"),
    (15, None, ...),
    (16, "", ...),
    (17, " \n ", ...),
    (18, f"{LONG} {PASSAGE}", LONG),
]


def test_removes_duplicate_passages_and_preserves_other_content(spark):
    docs_df = with_conflicting_columns(table(spark, [case[:2] for case in CASES]))
    rows = remove_duplicate_passages(
        docs_df.selectExpr("*", "text AS original", "'stale' AS removed_words")
    ).collect()
    assert len(rows) == len(CASES)
    expected_texts = {
        text: text if expected is ... else expected for _, text, expected in CASES
    }
    for row in rows:
        assert row.text == expected_texts[row.original], row.doc_id
        assert row.removed_words == len(support.words(row.original)) - len(
            support.words(row.text)
        )
        assert row[2:-2] == support.CONFLICTING_COLUMNS


def sentence_runs(line: str, min_words: int) -> list[tuple[int, list[str]]]:
    """Return (word offset, words) for each minimal run of sentences with at least `min_words` words.

    Only runs whose first sentence has the strictly lowest hash are included.
    """
    sentences = [
        words for words in map(support.words, re.split(r"(?<=[.!?])\s", line)) if words
    ]
    hashes = [
        Words(pa.array([" ".join(words)])).hash_ranges(
            np.array([0]), np.array([len(words)])
        )[0]
        for words in sentences
    ]
    runs = []
    for start in range(len(sentences)):
        stops = [
            stop
            for stop in range(len(sentences) + 1)
            if len(sum(sentences[start:stop], [])) >= min_words
        ]
        if stops and all(
            hashes[start] < other for other in hashes[start + 1 : stops[0]]
        ):
            runs.append(
                (len(sum(sentences[:start], [])), sum(sentences[start : stops[0]], []))
            )
    return runs


def expected_words(texts: list[str], min_words: int) -> list[list[str]]:
    """Return each text's words after brute-force deduplication of windows, paragraphs and sentence runs."""
    removed = [set() for _ in texts]
    seen = set()
    passages = []
    for doc_id, text in enumerate(texts):
        windows = support.sliding_windows(support.lowercase_words(text), min_words)
        removed[doc_id].update(
            start + n
            for start, window in enumerate(windows)
            if window in seen
            for n in range(min_words)
        )
        seen.update(windows)
        lengths = [len(support.words(line)) for line in text.split("\n")]
        for line, length, stop in zip(text.split("\n"), lengths, accumulate(lengths)):
            if length >= min_words:
                passages.append(
                    (doc_id, range(stop - length, stop), support.shingles(line))
                )
            for offset, run in sentence_runs(line, min_words):
                positions = range(
                    stop - length + offset, stop - length + offset + len(run)
                )
                passages.append((doc_id, positions, support.shingles(" ".join(run))))
    canonical_doc_ids = {}
    labels = support.component_labels(
        [shingles for _, _, shingles in passages], support.are_similar
    )
    for (doc_id, positions, _), label in zip(passages, labels):
        if canonical_doc_ids.setdefault(label, doc_id) < doc_id:
            removed[doc_id].update(positions)
    return [
        [w for n, w in enumerate(support.words(text)) if n not in removed_positions]
        for text, removed_positions in zip(texts, removed)
    ]


def test_random_overlapping_documents_match_brute_force(spark_beyond_limits):
    rng = random.Random(5)
    source_words = random_text("quarry", 2500).split()

    def make_fragment(index: int) -> str:
        start = rng.randrange(len(source_words))
        return rng.choice(
            [
                " ".join(source_words[start : start + rng.randint(5, 40)]),
                "\n"
                + replace_words(
                    random_text(rng.randrange(15), 55),
                    *rng.sample(range(55), 2),
                    seed=index % 2,
                )
                + "\n",
                " ".join(rng.choices("ab", [9, 1], k=25)),
                random_text(("own", index), 20),
            ]
        )

    texts = [
        " ".join(make_fragment(4 * doc_id + part) for part in range(4))
        for doc_id in range(120)
    ]
    result_df = remove_duplicate_passages(
        table(spark_beyond_limits, list(enumerate(texts))), DedupConfig(min_words=17)
    )
    assert [
        support.words(row.text) for row in sorted(result_df.collect())
    ] == expected_words(texts, 17)


def test_frequent_passages_and_long_templated_runs_match_brute_force(spark):
    rng = random.Random(11)
    shared_words = random_text("popular", 70).split()

    def make_text_with_excerpt(seed: int) -> str:
        start = rng.randrange(40)
        excerpt = shared_words[start : start + rng.randint(15, 60)]
        return " ".join(
            [
                random_text(("before", seed), 12),
                *excerpt,
                random_text(("after", seed), 12),
            ]
        )

    def make_templated_text(counters: range) -> str:
        return "\n".join(
            f"{random_text('template', 8)} {counter}" for counter in counters
        )

    texts = [make_text_with_excerpt(seed) for seed in range(80)]
    texts += [
        make_templated_text(range(40)),
        make_templated_text(range(30, 60)),
        make_templated_text(range(55, 70)),
        "la " * 90,
        "oh " + "la " * 30,
    ]
    result_df = remove_duplicate_passages(
        table(spark, list(enumerate(texts))), DedupConfig(min_words=17)
    )
    assert [
        support.words(row.text) for row in sorted(result_df.collect())
    ] == expected_words(texts, 17)


def test_sentence_runs_detect_near_duplicates_embedded_in_paragraphs(spark):
    def make_sentences(seed: object, count: int) -> str:
        return " ".join(
            f"{random_text((seed, i), 7 + i % 9)}{'.?!'[i % 3]}" for i in range(count)
        )

    # An edit every 50 words prevents exact window matches, and the unrelated surrounding text prevents paragraph matches.
    passages = [make_sentences(seed, 40) for seed in range(8)]
    copies = [
        replace_words(passages[n], *range(n, 500, 50), seed=f"copy{n}x")
        for n in range(8)
    ]
    texts = [
        f"{make_sentences((0, n), 15)} {passage} {make_sentences((1, n), 15)}"
        for n, passage in enumerate(passages + copies)
    ]
    texts += [
        "So. " * 300,
        f"{make_sentences('short', 3)}\n{'So. ' * 60}",
        make_sentences(0, 40).upper(),
    ]
    rows = sorted(
        remove_duplicate_passages(table(spark, list(enumerate(texts)))).collect()
    )
    assert [support.words(row.text) for row in rows] == expected_words(texts, 50)
    assert not any(row.removed_words for row in rows[:8])
    assert sum(row.removed_words for row in rows[8:16]) > 0.3 * len(
        " ".join(copies).split()
    )


def test_intra_document_links_are_verified_only_if_canonical_document_can_change(
    spark, monkeypatch
):
    captured_rows = []
    original_link_sets = substring_dedup.link_sets
    monkeypatch.setattr(
        substring_dedup,
        "link_sets",
        lambda *args: captured_rows.extend(args[0].collect())
        or original_link_sets(*args),
    )
    # The second paragraph is not similar enough to the first, so it links only transitively, via its opening sentence.
    texts = [
        f"{replace_words(random_text('run', 60), 30)}.",
        f"{random_text('run', 60)}. {random_text('tail', 10)}",
    ]
    texts += [
        f"{random_text(('own', n), 60)}. {random_text(('end', n), 10)}"
        for n in range(20)
    ]
    assert not support.are_similar(*map(support.shingles, texts[:2]))
    rows = sorted(
        remove_duplicate_passages(
            table(spark, list(enumerate(texts + texts[-3:])))
        ).collect()
    )
    assert [row.text for row in rows] == [texts[0], "", *texts[2:], "", "", ""]
    assert {row.doc_key for row in captured_rows} == {0, 1}


@pytest.mark.parametrize("count", [0, 1, 40, 300])
def test_clusters_are_connected_components_of_shared_keys_per_document(count):
    rng = np.random.default_rng(count)
    keys = rng.integers(count // 2 + 1, size=(count, 2))
    doc_ids = np.sort(rng.integers(3, size=count))
    key_sets = [
        {(doc_id, key) for key in row_keys} for doc_id, row_keys in zip(doc_ids, keys)
    ]
    labels = list(
        support.component_labels(key_sets, lambda left, right: bool(left & right))
    )
    assert find_cluster_representatives(keys, doc_ids).tolist() == [
        labels.index(label) for label in labels
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_passages(table(spark, [])).collect() == []


@pytest.mark.parametrize("percent", [50, 80, 95, 100])
def test_lsh_banding_meets_target_recall(percent):
    bands, rows = DedupConfig(similarity=SimilarityConfig(percent=percent)).banding()
    assert bands * rows <= 128 and 1 - (1 - (percent / 100) ** rows) ** bands >= 0.999


def test_lsh_banding_raises_when_max_hashes_cannot_meet_target_recall():
    with pytest.raises(ValueError, match="needs more"):
        DedupConfig(max_hashes=2).banding()


def test_lsh_collision_rate_at_threshold_matches_expected_probability():
    def make_band_keys(length: int):
        texts = pa.array([random_text(seed, length) for seed in range(3000)])
        return compute_band_keys(
            ShingleSets.of_texts(texts, 5), *DedupConfig().banding()
        )

    collisions = make_band_keys(104) == make_band_keys(84)
    assert collisions.any(axis=1).mean() >= 0.997
    assert math.isclose(
        collisions.mean(), 0.8 ** DedupConfig().banding()[1], abs_tol=0.01
    )
