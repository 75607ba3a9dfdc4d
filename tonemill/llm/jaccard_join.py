"""Near-duplicate document detection using a grouped prefix join on word shingles.

With shingles ordered by ascending frequency, two similar sets must share a shingle in their prefixes.
Sets with the same size and prefix are grouped, pairs of groups are filtered, and their members are
verified against the full sets (Bouros, Ge and Mamoulis, "Spatio-textual similarity joins", 2012).

Shingles are compared by 64-bit hash; otherwise the join is exact. Texts are scanned three times
and never shuffled, as long as the list of candidate duplicates is within the broadcast threshold.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tonemill.llm.arrays import (
    duplicate_mask,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from tonemill.llm.corpus import (
    MAX_DOC_ID,
    ROW_KEY,
    Columns,
    join_materialized,
    select_keyed_texts,
    limit_arrow_batch_size,
    map_chunks,
    select_one_row_per_key,
    iter_chunks,
    materialize,
)
from tonemill.llm.linking import SimilarityConfig, link_sets
from tonemill.llm.words import ShingleSets
from tonemill.operators.relational import (
    aggregate,
    lookup_join,
    project,
    shuffle_partitions,
)
from tonemill.storage import get_write_metrics

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_SHINGLES_PER_BUCKET = 1 << 20


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row of ``doc_id`` and ``text``.

    A document is represented by its set of word shingles, with A to Z lowercased; a text with fewer words
    than a shingle forms one shingle. ``component_id`` is the smallest ``doc_id`` in the connected component.

    A null or wordless text has an empty set and matches nothing. Texts are never truncated.
    Each row is compared by its own text, even if ids repeat, and duplicate rows are preserved. A row
    with a null id matches like any other but cannot supply a component id, so a component with only such
    rows has a null id. Other columns are ignored, and empty input gives an empty result.
    """
    return project(
        _assign_duplicate_classes(docs, similarity),
        "doc_id",
        n_shingles="size",
        component_id=f"IF(first_row.doc_key = {MAX_DOC_ID}, doc_id, first_row.doc_key)",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each class of ``near_duplicate_classes``, with all its columns.

    Ties between equal ids are broken by row content, so the result is deterministic. Rows without
    words match nothing and are kept, except for duplicates with the same id and text.
    """
    representatives = _assign_duplicate_classes(docs, similarity).filter(
        "first_row = struct(doc_key, text_hash)"
    )
    return select_one_row_per_key(
        docs,
        materialize(aggregate(representatives, list(ROW_KEY), row_count="count(*)")),
    )


def _assign_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's ``doc_id``, key and set ``size``, plus ``first_row``, the smallest key in its class."""
    profiles = materialize(
        map_chunks(
            select_keyed_texts(docs, "bigint(doc_id) AS doc_id"),
            partial(_profile_shingle_sets, similarity.shingle_words),
            "doc_id BIGINT, doc_key BIGINT, text_hash BIGINT, size BIGINT, digest_high BIGINT, digest_low BIGINT",
        ),
        shingles="nvl(sum(size), 0)",
    )
    distinct_sets = materialize(_find_candidate_sets(docs, profiles, similarity))
    texts = join_materialized(
        select_one_row_per_key(docs.select("doc_id", "text"), distinct_sets),
        distinct_sets,
        "inner",
    )
    sets = materialize(
        map_chunks(
            texts.select("set_id", "text"),
            partial(_compute_set_contents, similarity.shingle_words),
            "set_id BIGINT, shingles ARRAY<BIGINT>, sketch ARRAY<BIGINT>",
        )
    )
    roots = link_sets(
        materialize(_build_grouped_prefixes(sets, similarity)), sets, similarity
    )

    with_roots = project(
        lookup_join(distinct_sets, roots, ["set_id"]),
        *ROW_KEY,
        *_DIGEST_COLUMNS,
        root="nvl(root, set_id)",
    )
    representatives = aggregate(
        with_roots, ["root"], first_row="min(struct(doc_key, text_hash))"
    )
    class_by_digest = lookup_join(
        with_roots, representatives, ["root"], no_larger_than=distinct_sets
    ).select(*_DIGEST_COLUMNS, "first_row")
    return project(
        lookup_join(profiles, materialize(class_by_digest), _DIGEST_COLUMNS),
        "doc_id",
        *ROW_KEY,
        "size",
        first_row="nvl(first_row, struct(doc_key, text_hash))",
    )


def _find_candidate_sets(
    docs: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each distinct candidate set with a new ``set_id`` and the key and ``row_count`` of its first row.

    Most documents have a prefix of shingles that occur nowhere else. They cannot match and are pruned here.
    """
    shared_counts = _count_shared_shingles(
        docs, get_write_metrics(profiles)["shingles"], similarity.shingle_words
    )
    candidates = lookup_join(
        profiles, materialize(shared_counts), ["doc_key"], "inner"
    ).filter(f"size > 0 AND 100 * shared >= {similarity.percent} * size")
    row_counts = aggregate(
        candidates, [*_DIGEST_COLUMNS, *ROW_KEY], row_count="count(*)"
    )
    representatives = aggregate(
        row_counts,
        _DIGEST_COLUMNS,
        first_row="min(struct(doc_key, text_hash, row_count))",
    )
    return project(
        representatives,
        *_DIGEST_COLUMNS,
        "first_row.*",
        set_id="monotonically_increasing_id()",
    )


def _count_shared_shingles(
    docs: DataFrame, shingle_count: int, width: int
) -> DataFrame:
    """Return ``doc_key`` and ``shared``, an upper bound on how many of its shingles also occur in another row.

    This is the only shuffle of all shingles, so they are packed to about five bytes each and sent to
    buckets of bounded size. Packing truncates the hashes, but collisions can only increase a count.
    """
    limit_arrow_batch_size(docs.sparkSession)
    partition_count = shuffle_partitions(docs.sparkSession)
    bucket_count = partition_count * (
        shingle_count // (partition_count * _SHINGLES_PER_BUCKET) + 1
    )
    packed_shingles = (
        select_keyed_texts(docs)
        .select("doc_key", "text")
        .mapInArrow(
            partial(_pack_shingles, width, bucket_count),
            "bucket INT, hashes BINARY, holders BINARY",
        )
    )
    # Buckets are evenly sized, so round-robin assignment balances partitions better than hash partitioning.
    by_bucket = packed_shingles.repartitionById(partition_count, "bucket").groupBy(
        "bucket"
    )
    return aggregate(
        by_bucket.applyInArrow(_find_docs_with_shared_shingles, "doc_key BIGINT"),
        ["doc_key"],
        shared="count(*)",
    )


def _build_grouped_prefixes(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each set's group and shared prefix shingles, in the schema that ``link_sets`` expects."""
    postings = sets.selectExpr(
        "set_id", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    frequencies = materialize(
        aggregate(postings, ["shingle"], holders="count(*)").filter("holders > 1")
    )
    # The frequency table grows with the corpus and is never broadcast; AQE handles skew from common shingles.
    ordered_sets = aggregate(
        postings.join(frequencies, "shingle"),
        ["set_id", "size"],
        shared="sort_array(collect_list(struct(holders, shingle))).shingle",
    )
    # Shingles unique to a set are its rarest and sort first, so shared ones fill only the rest of the prefix.
    min_overlap = f"({similarity.percent}L * size + 99) DIV 100"
    prefixes = project(
        ordered_sets.filter(f"size(shared) >= {min_overlap}"),
        "set_id",
        "size",
        shared_count="size(shared)",
        prefix=f"slice(shared, 1, int(size(shared) - {min_overlap} + 1))",
    )
    return project(
        prefixes,
        "set_id",
        "size",
        group_id="xxhash64(size, prefix, IF(shared_count < size, set_id, NULL))",
        keys="transform(prefix, (shingle, place) -> struct(shingle AS key, shared_count - place AS reach))",
    )


def _profile_shingle_sets(width: int, piece: pa.RecordBatch) -> Columns:
    sets = ShingleSets.of_texts(piece["text"], width)
    return (
        {name: piece[name] for name in ("doc_id", *ROW_KEY)}
        | {"size": sets.sizes}
        | sets.digests()
    )


def _compute_set_contents(width: int, piece: pa.RecordBatch) -> Columns:
    return {"set_id": piece["set_id"]} | ShingleSets.of_texts(
        piece["text"], width
    ).contents()


def _pack_shingles(
    width: int, bucket_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per batch and bucket, with packed 32-bit shingle hashes and their document keys.

    If a shingle is frequent within a batch, two occurrences go to its regular bucket to match those
    from other batches. The rest go to a bucket salted by batch, where they match each other and still
    count as shared. This prevents skew, even from a shingle that occurs in a third of the corpus.
    """
    for batch in batches:
        keyed_sets = [
            (ShingleSets.of_texts(chunk["text"], width), chunk["doc_key"])
            for chunk in iter_chunks([batch])
        ]
        hashes = np.concatenate([sets.hashes for sets, _ in keyed_sets])
        doc_keys = np.concatenate(
            [keys.to_numpy()[parent_indices(sets.bounds)] for sets, keys in keyed_sets]
        )
        if not len(hashes):
            continue
        buckets = (hashes >> np.uint64(32)).view(np.int64)
        salt = hash((hashes.sum().item(), doc_keys.sum().item())) % bucket_count
        buckets[_find_surplus_occurrences(hashes)] += salt
        buckets %= bucket_count

        order = np.sort(buckets << 32 | np.arange(len(hashes))) & 0xFFFFFFFF
        buckets = buckets[order]
        starts = np.flatnonzero(run_start_mask(buckets))
        yield pa.record_batch(
            {
                "bucket": buckets[starts].astype(np.int32),
                "hashes": [
                    part.tobytes()
                    for part in np.split(hashes.astype(np.uint32)[order], starts[1:])
                ],
                "holders": [
                    _pack_ids(part) for part in np.split(doc_keys[order], starts[1:])
                ],
            }
        )


def _find_surplus_occurrences(hashes: np.ndarray) -> np.ndarray:
    """Return the indices of all but two occurrences of each value that occurs at least four times."""
    order = np.argsort(hashes)
    starts = np.flatnonzero(run_start_mask(hashes[order]))
    counts = np.diff(starts, append=len(hashes))
    return order[concat_ranges(starts[counts >= 4] + 2, counts[counts >= 4] - 2)]


def _pack_ids(ids: np.ndarray) -> bytes:
    return pa.compress(np.diff(ids, prepend=0).tobytes(), "zstd", asbytes=True)


def _unpack_ids(packed: bytes, count: int) -> np.ndarray:
    return np.cumsum(np.frombuffer(pa.decompress(packed, 8 * count, "zstd"), np.int64))


def _find_docs_with_shared_shingles(parcels: pa.Table) -> pa.Table:
    hashes = [np.frombuffer(part, np.uint32) for part in parcels["hashes"].to_pylist()]
    doc_keys = np.concatenate(
        list(map(_unpack_ids, parcels["holders"].to_pylist(), map(len, hashes)))
    )
    return pa.table({"doc_key": doc_keys[duplicate_mask(np.concatenate(hashes))]})
