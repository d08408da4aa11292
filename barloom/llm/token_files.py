"""Read and write a corpus as flat files of token ids that a training job can memory-map.

Each task writes shards of bounded size. A shard consists of three headerless files of little-endian integers:

- ``NAME.tokens``: the concatenated token ids of its documents; uint16 if all ids fit, otherwise uint32.
- ``NAME.offsets``: the start offset of each document, followed by the end offset of the last one; uint64.
- ``NAME.docs``: the non-null ``doc_id`` values; int64.

The Parquet table ``manifest`` lists the shards. Its ``first_doc`` and ``first_token`` columns are prefix sums over the
preceding shards, so a global position is a base plus a local offset and shards can be written independently. Each task
attempt uses unique file names and the manifest is written last, so failed or retried tasks cannot corrupt a corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, closing
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, xxhash64

from barloom.llm.arrays import to_binary_array, iter_bounded_ranges, sizes_to_offsets
from barloom.llm.tokenizer import ID_TYPE, DocumentEncoder
from barloom.sources.files import exists

OFFSET_TYPE = np.dtype("<u8")
DOC_ID_TYPE = np.dtype("<i8")

# Roll over to a new shard once the current one reaches this many tokens.
SHARD_TOKENS = 1 << 28

_SHARD_SCHEMA = "name string, id_bytes bigint, n_docs bigint, n_tokens bigint"
_TOKENS_PER_BATCH = 1 << 21
_DOCS_PER_READ = 1 << 16
# Maps Hadoop URI schemes to their Arrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}

EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    scheme, separator, location = path.partition("://")
    return FileSystem.from_uri(
        _SCHEME_ALIASES.get(scheme, scheme) + separator + location
    )


def _write_shard(
    corpus_dir: str,
    name: str,
    id_type: np.dtype,
    batches: Iterator[EncodedBatch],
    target_tokens: int,
) -> dict:
    """Write batches to one shard until it reaches ``target_tokens`` or the input ends, and return its metadata."""
    (file_system, root), n_docs, n_tokens = _resolve_filesystem(corpus_dir), 0, 0
    file_system.create_dir(root)
    with ExitStack() as stack:
        tokens_file, offsets_file, docs_file = (
            stack.enter_context(
                file_system.open_output_stream(f"{root}/{name}.{extension}")
            )
            for extension in ("tokens", "offsets", "docs")
        )
        offsets_file.write(np.zeros(1, OFFSET_TYPE))
        for doc_ids, token_ids, offsets in batches:
            tokens_file.write(token_ids.astype(id_type))
            offsets_file.write((n_tokens + offsets[1:]).astype(OFFSET_TYPE))
            docs_file.write(doc_ids.drop_null().to_numpy().astype(DOC_ID_TYPE))
            n_docs, n_tokens = n_docs + len(doc_ids), n_tokens + len(token_ids)
            if n_tokens >= target_tokens:
                break
    return {
        "name": name,
        "id_bytes": id_type.itemsize,
        "n_docs": n_docs,
        "n_tokens": n_tokens,
    }


def write_token_files(
    docs: DataFrame,
    encoder: DocumentEncoder,
    corpus_dir: str,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each row's full ``text`` and write the token ids to a new corpus, in ascending ``doc_id`` order.

    Null text is written as an empty document containing only the end id. Rows with a null ``doc_id`` sort last. Rows
    with duplicate ids are all written, ordered by text hash. Empty input produces a corpus with no shards. Other
    columns are ignored. A shard is closed after the batch that reaches ``shard_tokens``. ``corpus_dir`` must be on
    storage shared by all executors.
    """
    spark = docs.sparkSession
    if exists(spark, f"{corpus_dir}/manifest"):
        raise FileExistsError(f"{corpus_dir} already holds a corpus")
    id_type = np.dtype("<u2") if encoder.largest_id < 1 << 16 else ID_TYPE

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = chain.from_iterable(map(encoder.encode, batches))
        for shard_index, first_batch in enumerate(encoded_batches):
            name = f"{TaskContext.get().partitionId():09d}-{shard_index:06d}-{uuid.uuid4().hex[:12]}"
            shard = _write_shard(
                corpus_dir,
                name,
                id_type,
                chain([first_batch], encoded_batches),
                shard_tokens,
            )
            yield pa.RecordBatch.from_pylist([shard])

    sorted_df = docs.select("doc_id", "text").orderBy(
        asc_nulls_last("doc_id"), xxhash64("text")
    )
    manifest = (
        sorted_df.mapInArrow(write_partition, _SHARD_SCHEMA).toArrow().sort_by("name")
    )
    manifest = manifest.add_column(0, "shard", pa.array(np.arange(len(manifest))))
    for offset_col, size_col in (("first_doc", "n_docs"), ("first_token", "n_tokens")):
        manifest = manifest.append_column(
            offset_col, pa.array(sizes_to_offsets(manifest[size_col].to_numpy())[:-1])
        )
    spark.createDataFrame(manifest).coalesce(1).write.parquet(f"{corpus_dir}/manifest")


@dataclass(frozen=True)
class FlatFile:
    """Reader for one shard file. Memory-maps files on a mounted file system and uses range reads otherwise."""

    file: pa.NativeFile
    number_type: np.dtype

    @classmethod
    def open(cls, path: str, dtype: np.dtype) -> FlatFile:
        file_system, path = _resolve_filesystem(path)
        is_local = isinstance(file_system, LocalFileSystem)
        return cls(
            pa.memory_map(path) if is_local else file_system.open_input_file(path),
            dtype,
        )

    def __len__(self) -> int:
        return self.file.size() // self.number_type.itemsize

    def __getitem__(self, span: slice) -> np.ndarray:
        start, end, _ = span.indices(len(self))
        self.file.seek(start * self.number_type.itemsize)
        return np.frombuffer(
            self.file.read_buffer((end - start) * self.number_type.itemsize),
            self.number_type,
        )

    def close(self) -> None:
        self.file.close()


def read_shard(corpus_dir: str, shard: dict) -> Iterator[pa.RecordBatch]:
    """Yield batches of documents from the shard described by one manifest row."""
    stem = f"{corpus_dir}/{shard['name']}"
    dtypes = {
        "tokens": np.dtype(f"<u{shard['id_bytes']}"),
        "offsets": OFFSET_TYPE,
        "docs": DOC_ID_TYPE,
    }
    with ExitStack() as stack:
        files = (
            FlatFile.open(f"{stem}.{extension}", dtype)
            for extension, dtype in dtypes.items()
        )
        tokens_file, offsets_file, docs_file = (
            stack.enter_context(closing(file)) for file in files
        )
        if (
            len(tokens_file) != shard["n_tokens"]
            or len(offsets_file) != shard["n_docs"] + 1
        ):
            raise OSError(
                f"The files of {stem} are not of the size that the manifest gives"
            )
        for chunk_start in range(0, shard["n_docs"], _DOCS_PER_READ):
            offsets = offsets_file[chunk_start : chunk_start + _DOCS_PER_READ + 1].view(
                np.int64
            )
            non_null_ids = pa.array(
                docs_file[chunk_start : chunk_start + _DOCS_PER_READ]
            )
            doc_ids = pa.concat_arrays(
                [
                    non_null_ids,
                    pa.nulls(len(offsets) - 1 - len(non_null_ids), non_null_ids.type),
                ]
            )
            for start, end in iter_bounded_ranges(offsets, _TOKENS_PER_BATCH):
                batch_offsets = offsets[start : end + 1]
                token_ids = to_binary_array(
                    tokens_file[batch_offsets[0] : batch_offsets[-1]].astype(ID_TYPE),
                    batch_offsets - batch_offsets[0],
                )
                columns = [
                    doc_ids[start:end],
                    shard["first_token"] + batch_offsets[:-1],
                    np.diff(batch_offsets),
                    token_ids,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read a corpus as one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` always holds little-endian uint32 values, regardless of the integer width on disk.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from read_shard(corpus_dir, shard)

    manifest_df = spark.read.parquet(f"{corpus_dir}/manifest")
    repartitioned_df = manifest_df.repartition(max(manifest_df.count(), 1))
    return repartitioned_df.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
