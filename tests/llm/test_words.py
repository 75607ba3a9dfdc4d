import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import support
from tonemill.llm.characters import SymbolSequences, symbol_table
from tonemill.llm.words import ShingleSets, Words

TEXT_FRAGMENTS = st.sampled_from(
    [
        "a",
        "A",
        "é",
        "É",
        "\0",
        "\xa0",
        "😀",
        "x" * 7,
        "y" * 61,
        " ",
        " ",
        "\n",
        "\t",
        "\x0b",
    ]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=30).map("".join),
    min_size=1,
    max_size=6,
)


@given(TEXTS)
@settings(deadline=None)
def test_word_hashes_match_iff_lowercased_words_match(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in support.lowercase_words(text)]
    assert np.diff(words.bounds).tolist() == [
        len(support.words(text)) for text in texts
    ]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


@given(TEXTS)
@settings(deadline=None)
def test_shingle_overlap_matches_reference_and_sketch_distance_is_lower_bound(texts):
    contents = ShingleSets.of_texts(pa.array(texts, pa.string()), 2).contents()
    shingle_sets = map(set, contents["shingles"].to_pylist())
    sketches = np.array(contents["sketch"].to_pylist())
    first_actual = set(contents["shingles"][0].as_py())
    first_expected = support.shingles(texts[0], 2)
    for actual, sketch, text in zip(shingle_sets, sketches, texts):
        expected = support.shingles(text, 2)
        assert (len(actual), len(actual & first_actual)) == (
            len(expected),
            len(expected & first_expected),
        )
        assert np.unpackbits((sketch ^ sketches[0]).view(np.uint8)).sum() <= len(
            expected ^ first_expected
        )


def test_symbols_ignore_case_and_punctuation_and_preserve_offsets():
    symbols = SymbolSequences(
        pa.array([" ¡Él,\n 42!", None, "--", "b"]), symbol_table("LMN")
    )
    assert "".join(map(chr, symbols.values)) == "él 42 b "
    assert symbols.bounds.tolist() == [0, 6, 6, 6, 8]
    assert symbols.offsets(np.array([0, 3, 6]), np.array([0, 0, 3])).tolist() == [
        2,
        7,
        0,
    ]
