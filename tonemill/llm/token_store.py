"""Compressed storage for tokenized documents, with random access to individual documents.

Each document is one Zstandard frame. Short frames compress poorly on their own, so all frames share a
dictionary trained on a sample of the serialised token id arrays. Each store version is a folder containing:

- ``manifest.json``: the id type, the end id, document and token counts, and the SHA-256 digests of the
  tokenizer and dictionary;
- ``dictionary.zdict``;
- ``data/*.zst``: the frames, sorted by ``doc_id`` across files in filename order. Each file starts with a
  skippable frame containing the dictionary's SHA-256, so ``zstd -d -D dictionary.zdict`` decompresses it
  to a plain array of token ids;
- ``index``: a Parquet table with each document's ``file``, ``offset``, ``length``, ``n_tokens`` and
  ``start`` (its global token offset). Only files referenced by the index belong to the store.

Texts are shuffled once, to range-partition them by document id. Each task sorts, encodes and writes its
own partition.
"""

import hashlib
import math
import struct
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tonemill.llm.arrays import counts_to_offsets
from tonemill.llm.corpus import (
    ROW_KEY,
    Columns,
    join_materialized,
    select_keyed_texts,
    map_batches,
    map_records,
    materialize,
)
from tonemill.llm.files import (
    LOCATION_COLUMNS,
    LOCATION_SCHEMA,
    MemberWriter,
    open_file,
    read_file,
    resolve_task_uri,
    write_file,
)
from tonemill.llm.token_ids import Encoder, Encoding
from tonemill.operators.relational import (
    aggregate,
    literal_dataframe,
    lookup_join,
    project,
    shuffle_partitions,
)
from tonemill.settings import MEBIBYTE
from tonemill.storage import (
    HadoopPath,
    VersionedFolder,
    get_write_metrics,
    escape_glob,
    write_table,
)

FORMAT_VERSION = 1

_INDEX_SCHEMA = f"doc_id BIGINT, start BIGINT, n_tokens BIGINT, {LOCATION_SCHEMA}"
# The magic number of a skippable frame in the Zstandard format, RFC 8878.
_SKIPPABLE_FRAME_MAGIC = 0x184D2A50
_READ_BYTES = 2 * MEBIBYTE


@dataclass(frozen=True)
class CompressionConfig:
    """Compression and file layout settings for a token store. None of them affect the token ids.

    The dictionary is limited to ``dictionary_bytes`` and trained on a hash-based sample of at most
    ``sample_documents`` documents. Only documents of up to ``short_bytes`` are sampled, since long ones
    benefit little from a dictionary. Each task processes about ``task_bytes`` of text and writes files of
    about ``file_bytes``.
    """

    level: int = 3
    dictionary_bytes: int = 110 << 10
    sample_documents: int = 2000
    short_bytes: int = 4096
    task_bytes: int = 128 * MEBIBYTE
    file_bytes: int = 256 * MEBIBYTE


class TokenStore:
    """Reader for the latest committed version of the token store in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = VersionedFolder(spark, folder).current()
        if self.folder is None:
            raise ValueError(f"{folder} holds no finished token store.")
        self.manifest = HadoopPath(spark, f"{self.folder}/manifest.json").read_json()
        if self.manifest["format_version"] != FORMAT_VERSION:
            raise ValueError(
                f"{self.folder} has the unknown format {self.manifest['format_version']}."
            )
        self._dictionary = read_file(
            resolve_task_uri(spark, f"{self.folder}/dictionary.zdict")
        )
        if (
            hashlib.sha256(self._dictionary).hexdigest()
            != self.manifest["dictionary_sha256"]
        ):
            raise ValueError(f"{self.folder} was written with another dictionary.")
        self.index = spark.read.schema(_INDEX_SCHEMA).parquet(
            escape_glob(f"{self.folder}/index")
        )

    def scan(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` and ``ids``. Decode with ``numpy.frombuffer(ids, "<u4")``."""
        return self._read(self.index)

    def fetch(self, doc_ids: DataFrame) -> DataFrame:
        """Look up documents by ``doc_id``, reading only their frames. The result has the same schema as ``scan``."""
        join_key = {"doc_key": ROW_KEY["doc_key"]}
        return self._read(
            join_materialized(
                self.index,
                materialize(project(doc_ids, **join_key).distinct()),
                "left_semi",
                join_key,
            )
        )

    def _read(self, entries: DataFrame) -> DataFrame:
        # Index entries are tiny compared with the frames they reference, so set the partition count explicitly.
        entries_with_block = project(entries, "*", stretch=f"offset DIV {_READ_BYTES}")
        partitioned = entries_with_block.repartition(
            shuffle_partitions(self._spark), "file", "stretch"
        )
        data_uri = resolve_task_uri(self._spark, f"{self.folder}/data")
        return map_records(
            partitioned.sortWithinPartitions("file", "offset"),
            partial(_read_frames, data_uri, self._dictionary, self.manifest["id_type"]),
            "doc_id BIGINT, start BIGINT, ids BINARY",
        )


def write_tokens(
    docs: DataFrame,
    folder: str,
    encoding: Encoding,
    compression: CompressionConfig = CompressionConfig(),
) -> TokenStore:
    """Tokenize the full ``text`` of every row and write the token ids as a new store version in ``folder``.

    A null or empty text produces only the end id. Rows with the same ``doc_id`` are all retained, in an order
    determined by their texts, and rows with a null ``doc_id`` come last. Other columns are ignored, and empty
    input produces an empty store. A version is visible to readers only once it is complete, and earlier
    versions are not modified.
    """
    spark = docs.sparkSession
    texts = select_keyed_texts(docs, "bigint(doc_id) AS doc_id")
    is_short = f"octet_length(text) <= {compression.short_bytes}"
    text_bytes, short_count = aggregate(
        texts,
        size="nvl(sum(nvl(octet_length(text), 0) + 64), 0)",
        short=f"count_if({is_short})",
    ).first()
    dictionary, id_type = _train_dictionary(
        texts.filter(is_short), short_count, encoding, compression
    )

    num_cores = spark.sparkContext.defaultParallelism
    num_waves = math.ceil(text_bytes / compression.task_bytes / num_cores)
    num_partitions = max(
        1,
        min(
            num_waves * num_cores,
            math.ceil(text_bytes / min(MEBIBYTE, compression.task_bytes)),
        ),
    )
    # Salt the key with the source partition id so that many identical rows can still be split across partitions.
    sort_columns = [*ROW_KEY, "origin"]
    partitioned = project(texts, "*", origin="spark_partition_id()").repartitionByRange(
        num_partitions, *sort_columns
    )

    with VersionedFolder(spark, folder).next_version() as version_path:
        write_file(
            resolve_task_uri(spark, f"{version_path}/dictionary.zdict"), dictionary
        )
        write_partition = partial(
            _write_frames,
            resolve_task_uri(spark, f"{version_path}/data"),
            dictionary,
            encoding,
            compression,
        )
        sorted_texts = partitioned.sortWithinPartitions(*sort_columns).select(
            "doc_id", "text"
        )
        entries = materialize(
            map_batches(sorted_texts, write_partition, f"task INT, {_INDEX_SCHEMA}"),
            tokens="nvl(sum(n_tokens), 0)",
        )
        write_table(_assign_global_offsets(entries), f"{version_path}/index")
        manifest = {
            "format_version": FORMAT_VERSION,
            "id_type": id_type,
            "end_id": encoding.end_id,
            "tokenizer_sha256": encoding.digest,
            "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
            "documents": get_write_metrics(entries)["row_count"],
            "tokens": get_write_metrics(entries)["tokens"],
        }
        HadoopPath(spark, f"{version_path}/manifest.json").write_json(manifest)
    return TokenStore(spark, folder)


def _train_dictionary(
    short_texts: DataFrame,
    row_count: int,
    encoding: Encoding,
    compression: CompressionConfig,
) -> tuple[bytes, str]:
    """Train a Zstandard dictionary and return it with the token id type.

    If the sample is too small to train on, its raw content is used as the dictionary.
    """

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = Encoder(encoding)
        encoded_docs = [
            ids for batch in batches for ids in encoder.serialise(batch["text"])
        ]
        try:
            trained = zstandard.train_dictionary(
                compression.dictionary_bytes, encoded_docs, k=200, d=6, split_point=1.0
            )
            dictionary = trained.as_bytes()
        except zstandard.ZstdError:
            dictionary = (
                bytes(8) + b"".join(encoded_docs)[: compression.dictionary_bytes - 8]
            )
        yield {"dictionary": [dictionary], "id_type": [encoder.id_type.str]}

    # Downsample before the limit so that each task does not send a full sample of its own.
    hashed_texts = project(short_texts, "text", lot=f"xxhash64({', '.join(ROW_KEY)})")
    downsampled = hashed_texts.filter(
        f"pmod(lot, {max(1, row_count // compression.sample_documents)}) = 0"
    )
    # Spark does not call Python for an empty partition, so add an empty text to guarantee at least one row.
    candidates = downsampled.union(
        literal_dataframe(
            short_texts.sparkSession, [("", 0)], "text STRING, lot BIGINT"
        )
    )
    sample = candidates.orderBy("lot").limit(compression.sample_documents).coalesce(1)
    dictionary, id_type = map_batches(
        sample, train, "dictionary BINARY, id_type STRING"
    ).collect()[0]
    return bytes(dictionary), id_type


def _assign_global_offsets(entries: DataFrame) -> DataFrame:
    """Convert each entry's task-local ``start`` to a global offset by adding the token counts of earlier tasks."""
    task_totals = aggregate(entries, ["task"], tokens="sum(n_tokens)")
    task_offsets = materialize(
        project(
            task_totals, "task", earlier="sum(tokens) OVER (ORDER BY task) - tokens"
        )
    )
    return project(
        lookup_join(entries, task_offsets, ["task"]),
        "doc_id",
        "earlier + start AS start",
        "n_tokens",
        *LOCATION_COLUMNS,
    )


def _header(dictionary: bytes) -> bytes:
    digest = hashlib.sha256(dictionary).digest()
    return struct.pack("<II", _SKIPPABLE_FRAME_MAGIC, len(digest)) + digest


def _write_frames(
    folder: str,
    dictionary: bytes,
    encoding: Encoding,
    compression: CompressionConfig,
    pieces: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    partition_id = TaskContext.get().partitionId()
    encoder = Encoder(encoding)
    start = 0
    zstd_dictionary = zstandard.ZstdCompressionDict(dictionary)
    compress = zstandard.ZstdCompressor(
        compression.level, zstd_dictionary, write_checksum=True
    ).compress
    with closing(
        MemberWriter(
            folder, ".zst", compression.file_bytes, compress, _header(dictionary)
        )
    ) as writer:
        for batch in pieces:
            encoded_docs = encoder.serialise(batch["text"])
            locations = [writer.append(ids) for ids in encoded_docs]
            token_offsets = start + counts_to_offsets(
                [len(ids) // encoder.id_type.itemsize for ids in encoded_docs]
            )
            entries = {
                "doc_id": batch["doc_id"],
                "start": token_offsets[:-1],
                "n_tokens": np.diff(token_offsets),
            }
            yield entries | {"task": [partition_id] * len(locations)} | {
                name: [location[name] for location in locations]
                for name in LOCATION_COLUMNS
            }
            start = token_offsets[-1]


def _read_frames(
    folder: str, dictionary: bytes, id_type: str, entries: Iterator[dict]
) -> Iterator[dict]:
    """Yield the documents for index entries sorted by file and offset, fetching contiguous frames in one read."""
    decompress = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    ).decompress
    header = _header(dictionary)
    for file_name, file_entries in groupby(entries, lambda entry: entry["file"]):
        with open_file(f"{folder}/{file_name}") as file:
            if file.read_at(len(header), 0) != header:
                raise ValueError(f"{file_name} was written with another dictionary.")
            for group in _group_contiguous_entries(file_entries):
                base_offset = group[0]["offset"]
                frames = memoryview(
                    file.read_at(sum(entry["length"] for entry in group), base_offset)
                )
                for entry in group:
                    ids = np.frombuffer(
                        decompress(
                            frames[entry["offset"] - base_offset :][: entry["length"]]
                        ),
                        id_type,
                    )
                    if len(ids) != entry["n_tokens"]:
                        raise ValueError(
                            f"The index does not fit {file_name} at byte {entry['offset']}."
                        )
                    yield {
                        "doc_id": entry["doc_id"],
                        "start": entry["start"],
                        "ids": ids.astype("<u4").tobytes(),
                    }


def _group_contiguous_entries(entries: Iterator[dict]) -> Iterator[list[dict]]:
    """Yield groups of entries whose frames are contiguous and in the same read block (``stretch``) of a file."""
    for _, group in groupby(entries, lambda entry: entry["stretch"]):
        block_entries = list(group)
        split_indices = [
            i
            for i, (prev, curr) in enumerate(pairwise(block_entries), 1)
            if prev["offset"] + prev["length"] < curr["offset"]
        ]
        yield from (
            block_entries[first:stop]
            for first, stop in pairwise([0, *split_indices, len(block_entries)])
        )
