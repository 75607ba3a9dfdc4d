"""Deduplicate long passages of text that already appear in an earlier document.

Texts are split into units, which are matched with MinHash LSH. The bands are tuned for high recall,
candidate pairs are verified by exact Jaccard similarity, and the units of each connected component are
retained in only one document.

A unit is either a paragraph (one line of a text) or a run of sentences within a paragraph. A passage
pasted into another paragraph barely affects that paragraph's similarity, but its sentence runs still
match, even after light editing. A run starts at a sentence and includes as many sentences as it needs to
reach the minimum length. It is selected as a unit if its first sentence has the lowest hash in the run,
so copies of a passage select the same runs.

Runs overlap their paragraph and each other, so most collisions occur within a single text. The task that
computes a text's signatures groups its colliding units into clusters. If a cluster collides only with its
exact duplicates, all of its units occur in the same documents and no edge between them can change which
document retains them, so verification is skipped.

Exact duplicates need not align with sentence boundaries. To remove them at word granularity, every sliding
window of ``min_words`` words also gets a band consisting of a single MinHash value. Adjacent windows usually
share that value and are shuffled as one span. Identical windows always collide, and colliding windows are
checked for equality.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tonemill.llm.arrays import (
    counts_to_offsets,
    to_list_array,
    matrix_to_list_array,
    parent_indices,
    concat_ranges,
    run_start_mask,
    hash_integers,
    to_struct_array,
    segment_sums,
)
from tonemill.llm.corpus import (
    ROW_KEY,
    Columns,
    join_materialized,
    select_keyed_texts,
    map_batches,
    map_chunks,
    iter_chunks,
    materialize,
    with_struct_fields,
)
from tonemill.llm.linking import SimilarityConfig, link_sets
from tonemill.llm.words import ShingleSets, Words
from tonemill.operators.relational import aggregate, lookup_join, project

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_RANGE_COLUMNS = [*ROW_KEY, "first_word", "stop_word"]
_RANGE_SCHEMA = "first_word INT, stop_word INT"
_SENTENCE_TERMINATORS = list(b".!?")


@dataclass(frozen=True)
class DedupConfig:
    """Thresholds and MinHash LSH settings for passage deduplication.

    Paragraphs and passages shorter than ``min_words`` words are ignored. A pair of units exactly at the
    similarity threshold collides with a probability of at least ``recall``; more similar pairs are far
    less likely to be missed. The signature has at most ``max_hashes`` values.
    """

    min_words: int = 50
    similarity: SimilarityConfig = SimilarityConfig()
    recall: float = 0.999
    max_hashes: int = 128

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band) that meet the target recall, maximising rows to reduce false positives."""
        for rows in range(self.max_hashes, 0, -1):
            band_match_prob = (self.similarity.percent / 100) ** rows
            bands = (
                math.ceil(math.log1p(-self.recall) / math.log1p(-band_match_prob))
                if band_match_prob < 1
                else 1
            )
            if bands * rows <= self.max_hashes:
                return bands, rows
        raise ValueError(
            f"A recall of {self.recall} needs more than {self.max_hashes} hashes."
        )


def remove_duplicate_passages(
    docs: DataFrame,
    config: DedupConfig = DedupConfig(),
    count_column: str = "removed_words",
) -> DataFrame:
    """Remove the ranges found by ``find_duplicate_ranges`` from each row's ``text`` and count the removed words.

    Texts without duplicates, including nulls, are unchanged; fully duplicated texts become empty. Whitespace
    is preserved on one side of each removed range, preferring the side with a line break. Other columns pass
    through, except that an existing column named ``count_column`` is overwritten.
    """
    duplicate_ranges = materialize(
        find_duplicate_ranges(docs, config).selectExpr(
            *ROW_KEY, f"struct(firsts, stops) AS {count_column}"
        )
    )
    remove_ranges_udf = arrow_udf(
        _remove_ranges, "text STRING, removed BIGINT"
    ).asNondeterministic()
    result = remove_ranges_udf(
        col("text").cast("string"), f"{count_column}.firsts", f"{count_column}.stops"
    )
    return with_struct_fields(
        join_materialized(docs, duplicate_ranges),
        result.cast(f"STRUCT<text STRING, {count_column} BIGINT>"),
    )


def find_duplicate_ranges(
    docs: DataFrame, config: DedupConfig = DedupConfig()
) -> DataFrame:
    """Return each affected row's key and duplicate word ranges, as sorted ``firsts`` and exclusive ``stops``.

    A paragraph or passage is retained in the document with the smallest ``doc_id``. Matching ignores ASCII
    case and the type of whitespace. Duplicates within a single document are retained. Rows with the same id
    count as one document, so they are not deduplicated against each other; rows with a null id count as the
    last document. Null and empty texts have no duplicates, long texts are not truncated, and empty input
    returns no rows.
    """
    signatures = materialize(
        map_chunks(
            select_keyed_texts(docs),
            partial(
                _compute_signatures,
                config.min_words,
                config.similarity.shingle_words,
                *config.banding(),
            ),
            f"""doc_key BIGINT, text_hash BIGINT,
            units ARRAY<STRUCT<
                {_RANGE_SCHEMA}, size INT, digest_high BIGINT, digest_low BIGINT, cluster BIGINT, bands ARRAY<BIGINT>>>,
            spans ARRAY<STRUCT<{_RANGE_SCHEMA}, band BIGINT, content BIGINT>>""",
        )
    )
    units = signatures.selectExpr(*ROW_KEY, "inline(units)")
    candidates = _distinct_colliding_units(_find_candidate_units(units))
    spans = _colliding_spans(signatures.selectExpr(*ROW_KEY, "inline(spans)"))

    # Identical spans have identical windows, so later copies are removed in full. Only the distinct spans in
    # a bucket are compared window by window, once each regardless of how many documents contain them.
    sets, windows = _load_shingles_and_windows(
        docs, candidates, spans.filter("is_mixed AND doc_key = keeper"), config
    )
    exact_duplicates = (
        spans.filter("doc_key > keeper")
        .select(*_RANGE_COLUMNS)
        .union(_find_duplicate_windows(windows, config.min_words))
    )
    return _merge_ranges(
        _find_duplicate_units(units, candidates, sets, config.similarity).union(
            exact_duplicates
        )
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    ranges_by_row = aggregate(
        ranges, list(ROW_KEY), cuts="collect_set(struct(first_word, stop_word))"
    )
    endpoints = project(
        ranges_by_row,
        *ROW_KEY,
        opens="sort_array(cuts.first_word)",
        closes="sort_array(cuts.stop_word)",
    )
    # With starts and stops sorted, a new merged range begins only where a range starts after all earlier ones end.
    return project(
        endpoints,
        *ROW_KEY,
        firsts="filter(opens, (word, i) -> nvl(word > get(closes, i - 1), true))",
        stops="filter(closes, (word, i) -> nvl(word < get(opens, i + 1), true))",
    )


def _find_candidate_units(units: DataFrame) -> DataFrame:
    """Return all units in clusters that share a band with a different cluster."""
    cluster_bands = project(units, "cluster", band="explode(bands)")
    buckets = aggregate(
        cluster_bands, ["band"], is_mixed="min(cluster) <> max(cluster)"
    )
    collisions = lookup_join(
        cluster_bands,
        materialize(buckets.filter("is_mixed").select("band")),
        ["band"],
        "left_semi",
    )
    return materialize(
        lookup_join(
            units,
            materialize(collisions.select("cluster").distinct()),
            ["cluster"],
            "left_semi",
        ).drop("cluster")
    )


def _distinct_colliding_units(units: DataFrame) -> DataFrame:
    """Return one row per distinct unit that shares a band with another, in the schema ``link_sets`` expects."""
    unit_bands = units.selectExpr(
        *_RANGE_COLUMNS, *_DIGEST_COLUMNS, "size", "explode(bands) AS band"
    )
    buckets = aggregate(
        unit_bands, ["band"], is_mixed="min(digest_high) <> max(digest_high)"
    )
    colliding = aggregate(
        lookup_join(
            unit_bands,
            materialize(buckets.filter("is_mixed").select("band")),
            ["band"],
            "left_semi",
        ),
        [*_DIGEST_COLUMNS, "size"],
        bands="sort_array(collect_set(band))",
        sample=f"min(struct({', '.join(_RANGE_COLUMNS)}))",
    )
    return materialize(
        project(
            colliding,
            *_DIGEST_COLUMNS,
            "size",
            "sample.*",
            set_id="monotonically_increasing_id()",
            group_id="xxhash64(size, bands)",
            keys="transform(bands, band -> struct(band AS key, size AS reach))",
        )
    )


def _find_duplicate_units(
    units: DataFrame,
    candidates: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the ranges of units whose connected component includes a unit from an earlier document."""
    # A unit that collides with no other text forms a component with its exact duplicates.
    roots = link_sets(candidates, sets, similarity)
    roots_by_digest = project(
        candidates.join(roots, "set_id", "left"),
        *_DIGEST_COLUMNS,
        root="nvl(root, set_id)",
    )
    unit_components = project(
        lookup_join(units, materialize(roots_by_digest), _DIGEST_COLUMNS),
        *_RANGE_COLUMNS,
        class_high="nvl(root, digest_high)",
        class_low="IF(root IS NULL, digest_low, 0)",
    )
    return _exclude_first_document(unit_components, ["class_high", "class_low"])


def _colliding_spans(spans: DataFrame) -> DataFrame:
    """Return the spans whose band occurs in multiple documents.

    ``keeper`` is the first document containing the span, and ``is_mixed`` flags bands whose spans differ in content.
    """
    buckets = aggregate(
        spans,
        ["band"],
        keeper="min(doc_key)",
        last_holder="max(doc_key)",
        is_mixed="min(content) <> max(content)",
    )
    shared_bands = materialize(
        buckets.filter("keeper < last_holder").select("band", "is_mixed")
    )
    colliding = materialize(lookup_join(spans, shared_bands, ["band"], "inner"))
    first_docs = materialize(
        aggregate(colliding, ["band", "content"], keeper="min(doc_key)")
    )
    return lookup_join(colliding, first_docs, ["band", "content"], "inner")


def _find_duplicate_windows(spans: DataFrame, window: int) -> DataFrame:
    """Return ranges covering the windows that appear in an earlier document, using the hashes in ``contents``.

    Most spans in a bucket are the same passage in different contexts, so each is first compared with the
    start of the bucket's earliest span. Each run of matching windows is emitted as a single range. The
    remaining windows are exploded into one row each and matched against each other.
    """
    earliest_spans = aggregate(
        spans,
        ["band"],
        hub=f"min(struct(doc_key, slice(contents, 1, {window}) AS contents))",
    )
    flagged_spans = materialize(
        project(
            lookup_join(spans, materialize(earliest_spans), ["band"], "inner"),
            *spans.columns,
            is_later="doc_key > hub.doc_key",
            in_hub="transform(contents, content -> array_contains(hub.contents, content))",
        )
    )
    indices_expr = "sequence(0, size(in_hub) - 1)"
    run_endpoints = project(
        flagged_spans.filter("is_later"),
        *ROW_KEY,
        "span_start",
        opens=f"filter({indices_expr}, i -> in_hub[i] AND get(in_hub, i - 1) IS NOT TRUE)",
        closes=f"filter({indices_expr}, i -> in_hub[i] AND get(in_hub, i + 1) IS NOT TRUE)",
    )
    matched_ranges = project(
        run_endpoints.selectExpr(
            *ROW_KEY, "span_start", "inline(arrays_zip(opens, closes))"
        ),
        *ROW_KEY,
        first_word="span_start + opens",
        stop_word=f"span_start + closes + {window}",
    )
    unmatched_windows = project(
        project(
            flagged_spans,
            "*",
            place=f"explode(filter({indices_expr}, i -> NOT in_hub[i]))",
        ),
        *ROW_KEY,
        "band",
        content="contents[place]",
        first_word="span_start + place",
        stop_word=f"span_start + place + {window}",
    )
    return matched_ranges.union(
        _exclude_first_document(unmatched_windows, ["band", "content"])
    )


def _exclude_first_document(ranges: DataFrame, kind: list[str]) -> DataFrame:
    """Group the ranges by the ``kind`` columns and return those outside each group's first document."""
    doc_key_bounds = aggregate(
        ranges, kind, keeper="min(doc_key)", last_holder="max(doc_key)"
    )
    first_docs = materialize(
        doc_key_bounds.filter("keeper < last_holder").drop("last_holder")
    )
    return (
        lookup_join(ranges, first_docs, kind, "inner")
        .filter("doc_key > keeper")
        .select(*_RANGE_COLUMNS)
    )


def _load_shingles_and_windows(
    docs: DataFrame, candidates: DataFrame, spans: DataFrame, config: DedupConfig
) -> tuple[DataFrame, DataFrame]:
    """Compute shingle sets for the candidate units and window hashes for the spans in one pass over their texts."""
    labelled_ranges = project(
        candidates, *_RANGE_COLUMNS, label="set_id", is_unit="true"
    ).union(project(spans, *_RANGE_COLUMNS, "band", "false"))
    ranges_by_row = aggregate(
        labelled_ranges,
        list(ROW_KEY),
        wanted="collect_set(struct(first_word, stop_word, label, is_unit))",
    )
    range_hashes = materialize(
        map_batches(
            join_materialized(
                select_keyed_texts(docs, "doc_id"), materialize(ranges_by_row), "inner"
            ),
            partial(
                _hash_range_contents, config.min_words, config.similarity.shingle_words
            ),
            "doc_key BIGINT, text_hash BIGINT, label BIGINT, first_word INT, hashes ARRAY<LONG>, sketch ARRAY<LONG>",
        )
    )
    sets = project(
        range_hashes.filter("sketch IS NOT NULL"),
        "sketch",
        set_id="label",
        shingles="hashes",
    )
    windows = project(
        range_hashes.filter("sketch IS NULL"),
        *ROW_KEY,
        band="label",
        span_start="first_word",
        contents="hashes",
    )
    return materialize(sets.dropDuplicates(["set_id"])), windows


def unit_ranges(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted word ranges of paragraphs and selected sentence runs with at least ``min_words`` words."""
    line_bounds = words.line_bounds()
    sentence_bounds = np.union1d(
        line_bounds,
        np.flatnonzero(np.isin(words.data[words.ends - 1], _SENTENCE_TERMINATORS)) + 1,
    )
    starts = sentence_bounds[:-1]
    hashes = words.hash_ranges(sentence_bounds[:-1], sentence_bounds[1:])
    line_indices = np.searchsorted(line_bounds, starts, "right") - 1
    first_sentences = np.flatnonzero(
        starts + min_words <= line_bounds[line_indices + 1]
    )
    num_following = (
        np.searchsorted(sentence_bounds, starts[first_sentences] + min_words)
        - first_sentences
        - 1
    )
    is_lower_or_equal = hashes[
        concat_ranges(first_sentences + 1, num_following)
    ] <= np.repeat(hashes[first_sentences], num_following)
    is_selected = segment_sums(is_lower_or_equal, counts_to_offsets(num_following)) == 0

    runs = (
        starts[first_sentences] << 32
        | sentence_bounds[first_sentences + num_following + 1]
    )
    paragraphs = line_bounds[:-1] << 32 | line_bounds[1:]
    return np.divmod(
        np.union1d(runs[is_selected], paragraphs[np.diff(line_bounds) >= min_words]),
        1 << 32,
    )


def _compute_signatures(
    min_words: int, shingle_words: int, bands: int, rows: int, piece: pa.RecordBatch
) -> Columns:
    words = Words(piece["text"])

    firsts, stops = unit_ranges(words, min_words)
    sets = ShingleSets(words, firsts, stops, shingle_words)
    keys = compute_band_keys(sets, bands, rows)
    digests = sets.digests()
    sizes = sets.sizes.astype(np.int32)
    representatives = find_cluster_representatives(
        keys, np.searchsorted(words.bounds, firsts, "right")
    )
    # The cluster id is a hash of all its units, so exact duplicates of a cluster get the same id.
    cluster_ids = np.zeros(len(representatives), np.int64)
    np.add.at(
        cluster_ids,
        representatives,
        hash_integers(digests["digest_low"]).view(np.int64),
    )
    units = _group_ranges_by_text(
        words,
        firsts,
        stops,
        size=sizes,
        **digests,
        cluster=cluster_ids[representatives],
        bands=matrix_to_list_array(keys),
    )

    firsts, stops, min_hashes = _minhash_spans(words, min_words)
    content_hashes = words.hash_ranges(firsts, stops)
    spans = _group_ranges_by_text(
        words,
        firsts,
        stops,
        band=min_hashes.view(np.int64),
        content=content_hashes.view(np.int64),
    )
    return {name: piece[name] for name in ROW_KEY} | {"units": units, "spans": spans}


def compute_band_keys(sets: ShingleSets, bands: int, rows: int) -> np.ndarray:
    """Return one hash per band of each non-empty set's MinHash signature."""
    shingles = (sets.hashes >> np.uint64(16)).astype(np.uint32)
    multipliers = (hash_integers(np.arange(1, bands * rows + 1)) | np.uint64(1)).astype(
        np.uint32
    )
    keys = np.repeat(
        hash_integers(np.arange(1, bands + 1))[:, None], len(sets.sizes), axis=1
    )
    for row, multiplier in enumerate(multipliers):
        min_hashes = np.minimum.reduceat(shingles * multiplier, sets.bounds[:-1])
        keys[row // rows] = hash_integers(keys[row // rows] + min_hashes)
    return keys.T.view(np.int64)


def find_cluster_representatives(keys: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For each row of band keys, return the lowest row index in the same text reachable through shared keys."""
    buckets = np.unique(
        (keys ^ hash_integers(texts).view(np.int64)[:, None]).ravel(),
        return_inverse=True,
    )[1]
    labels = np.arange(len(keys))
    while True:
        min_labels = np.full(keys.size, len(keys))
        np.minimum.at(min_labels, buckets, np.repeat(labels, keys.shape[1]))
        new_labels = min_labels[buckets].reshape(keys.shape).min(axis=1)
        if np.array_equal(new_labels, labels):
            return labels
        # Propagate each cluster's lowest label to its representative, then pointer-jump so long chains converge quickly.
        np.minimum.at(new_labels, labels, new_labels.copy())
        labels = new_labels[new_labels]


def _minhash_spans(
    words: Words, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word range and MinHash value of each run of consecutive windows that share that value.

    Shingles are half a window long, which makes them rare enough to avoid chance collisions while still
    being shared by many adjacent windows.
    """
    shingle_words = max(window // 2, 1)
    starts = np.arange(max(len(words.hashes) - shingle_words + 1, 0))
    min_hashes = words.hash_ranges(starts, starts + shingle_words)
    covered = 1
    shingles_per_window = window - shingle_words + 1
    while covered < shingles_per_window:
        step = min(covered, shingles_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step

    window_starts, offsets = words.window_starts(window)
    min_hashes = min_hashes[window_starts]
    run_starts = np.flatnonzero(run_start_mask(min_hashes, parent_indices(offsets)))
    return (
        window_starts[run_starts],
        window_starts[run_starts]
        + np.diff(run_starts, append=len(window_starts))
        + window
        - 1,
        min_hashes[run_starts],
    )


def _group_ranges_by_text(
    words: Words, firsts: np.ndarray, stops: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Group sorted word ranges and their fields into one list per text, with word indices relative to that text."""
    offsets = np.searchsorted(firsts, words.bounds)
    text_starts = words.bounds[parent_indices(offsets)]
    first_word, stop_word = (
        (endpoints - text_starts).astype(np.int32) for endpoints in (firsts, stops)
    )
    return to_list_array(
        to_struct_array(first_word=first_word, stop_word=stop_word, **fields), offsets
    )


def _hash_range_contents(
    window: int, shingle_words: int, held: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the shingle hashes and sketch of each requested unit, and the window hashes of each requested span."""
    for batch in held:
        words, ranges = Words(batch["text"]), batch["wanted"].flatten()
        row_indices = batch["wanted"].value_parent_indices().to_numpy()
        firsts, stops = (
            words.bounds[row_indices] + ranges.field(name).to_numpy()
            for name in ("first_word", "stop_word")
        )
        key_columns = {name: batch[name].take(row_indices) for name in ROW_KEY}
        key_columns |= {name: ranges.field(name) for name in ("label", "first_word")}

        is_unit = ranges.field("is_unit").to_numpy(zero_copy_only=False)
        sets = ShingleSets(
            words, firsts[is_unit], stops[is_unit], shingle_words
        ).contents()
        counts = (stops - firsts - window + 1)[~is_unit]
        starts = concat_ranges(firsts[~is_unit], counts)
        window_hashes = to_list_array(
            words.hash_ranges(starts, starts + window).view(np.int64),
            counts_to_offsets(counts),
        )
        for mask, hashes, sketch in (
            (is_unit, *sets.values()),
            (~is_unit, window_hashes, [None] * len(counts)),
        ):
            yield {
                name: column.filter(mask) for name, column in key_columns.items()
            } | {"hashes": hashes, "sketch": sketch}


def _remove_ranges(texts: pa.Array, firsts: pa.Array, stops: pa.Array) -> pa.Array:
    has_ranges = firsts.is_valid()
    cleaned_texts = []
    for chunk in iter_chunks(
        [
            pa.record_batch({"text": texts, "firsts": firsts, "stops": stops}).filter(
                has_ranges
            )
        ]
    ):
        words = Words(chunk["text"])
        ranges_by_text = zip(
            chunk["firsts"].to_pylist(), chunk["stops"].to_pylist(), strict=True
        )
        cleaned_texts += [
            _remove_ranges_from_text(words, text_index, *endpoints)
            for text_index, endpoints in enumerate(ranges_by_text)
        ]
    range_lengths = stops.flatten().to_numpy() - firsts.flatten().to_numpy()
    return to_struct_array(
        text=pc.replace_with_mask(
            texts, has_ranges, pa.array(cleaned_texts, texts.type)
        ),
        removed=segment_sums(
            range_lengths,
            counts_to_offsets(firsts.value_lengths().fill_null(0).to_numpy()),
        ),
    )


def _remove_ranges_from_text(
    words: Words, text: int, firsts: list[int], stops: list[int]
) -> str:
    """Return the text at index ``text`` without the given word ranges, which must not be adjacent or overlap."""
    word_slice = slice(*words.bounds[text : text + 2])
    # Gap i is the whitespace before word i; the final gap follows the last word.
    gap_starts = np.append(words.byte_bounds[text], words.ends[word_slice])
    gap_ends = np.append(words.starts[word_slice], words.byte_bounds[text + 1] - 1)
    segments, segment_start = [], gap_starts[0]
    for first, stop in zip(firsts, stops, strict=True):
        ends_line = (
            stop == len(gap_ends) - 1
            or ord("\n") in words.data[gap_starts[stop] : gap_ends[stop]]
        )
        boundaries = gap_starts if first > 0 and ends_line else gap_ends
        segments.append(words.data[segment_start : boundaries[first]])
        segment_start = boundaries[stop]
    remaining = b"".join([*segments, words.data[segment_start : gap_ends[-1]]])
    return remaining.decode(errors="replace") if remaining.strip() else ""
