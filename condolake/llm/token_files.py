"""Read and write token ids as flat binary files that can be memory-mapped for training.

The output folder contains shards in ascending ``doc_id`` order::

    shard-00000.bin        all token ids, as little-endian uint16 or uint32
    shard-00000.idx        each document's start offset in that file plus the end offset, as uint64
    shard-00000.parquet    the doc_id of each document
    manifest.json          the id dtype and each shard's base: the token count of preceding shards

Tasks write shards independently, and base offsets are the prefix sums of the shard sizes. The
manifest is written last and acts as a commit marker.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from functools import lru_cache, partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from condolake.llm.rows import text_or_empty
from condolake.llm.word_cache import CHUNK_BYTES, cache_of_job
from condolake.llm.workers import (
    Batches,
    unflatten_bytes,
    map_batches,
    slices_by_size,
    chunk_texts,
)
from condolake.operators.frames import constant_rows
from condolake.sources.filesystem import Location

MANIFEST = "manifest.json"

_OFFSET_TYPE = "<u8"
_DOC_IDS_SCHEMA = pa.schema({"doc_id": pa.int64()})
_WORDS_PER_CALL = 500
_IDS_PER_BATCH = 1 << 21
_SPACING_PROBE = "It's  two words,\n\tthen 34 more. "


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    by_word: bool = False,
    shards: int | None = None,
) -> None:
    """Tokenize each text without truncation, append ``end_id``, and write the ids to a new folder.

    Null text is treated as empty and yields only ``end_id``. All rows are written, including
    duplicates; null ``doc_id`` values sort first. Empty input produces a manifest with no shards.

    Args:
        folder: Empty or nonexistent output folder, on a shared mount or a PyArrow-writable URI.
        tokenizer_path: Path to a ``tokenizers`` JSON file, read only on the driver.
        by_word: Encode each distinct word once, which is several times faster. Requires a
            tokenizer that splits on whitespace and discards it.
        shards: Target number of shards. Defaults to ``spark.sql.shuffle.partitions``.
    """
    spark = docs.sparkSession
    target = Location(spark, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    if not 0 <= end_id < 2**32:
        raise ValueError(f"the end id must be an unsigned 32-bit integer: {end_id}")
    encoder = _SerializableEncoder.load(tokenizer_path, by_word)
    id_type = "<u2" if max(end_id, encoder.largest_id()) < 2**16 else "<u4"

    target.make_folder()
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_docs = (
        docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
        .repartitionByRange(
            shards or int(spark.conf.get("spark.sql.shuffle.partitions")), *sort_keys
        )
        .sortWithinPartitions(*sort_keys)
    )
    write_partition = partial(
        _write_shard,
        folder=target.uri(),
        encoder=encoder,
        end_id=end_id,
        id_type=id_type,
    )
    shard_stats = sorted(
        map_batches(
            sorted_docs, write_partition, "shard bigint, docs bigint, ids bigint"
        ).collect()
    )
    base_offsets = accumulate((row.ids for row in shard_stats), initial=0)
    shard_entries = [
        {**row.asDict(), "base": base}
        for row, base in zip(shard_stats, base_offsets, strict=False)
    ]
    manifest = {"id_type": id_type, "end_id": end_id, "shards": shard_entries}
    (target / MANIFEST).write_text(json.dumps(manifest, indent=1))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for every document in the folder.

    ``start`` is the document's global token offset. ``ids`` is a binary column of little-endian
    uint32 values, regardless of the dtype on disk.
    """
    source = Location(spark, folder)
    manifest = json.loads((source / MANIFEST).read_text())
    shards = constant_rows(spark, manifest["shards"], "shard bigint, base bigint")
    return map_batches(
        shards.repartition(max(1, len(manifest["shards"]))),
        partial(_read_shards, folder=source.uri(), id_type=manifest["id_type"]),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


class TokenShard:
    """Random-access shard reader: ``shard[n]`` returns the token ids of the n-th document.

    Files on a mounted file system are memory-mapped. For remote storage, offsets are loaded
    eagerly and ids are fetched with range reads. Either way, a shard need not fit in memory.
    """

    def __init__(self, folder: str, shard: int, id_type: str):
        filesystem, stem = _resolve(folder, shard)
        self.ids = _map_file(filesystem, f"{stem}.bin", id_type)
        self.offsets = _map_file(filesystem, f"{stem}.idx", _OFFSET_TYPE)[:]
        with filesystem.open_input_file(f"{stem}.parquet") as source:
            self.doc_ids = pq.ParquetFile(source).read()["doc_id"].combine_chunks()

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, doc_index: int) -> np.ndarray:
        return self.ids[self.offsets[doc_index] : self.offsets[doc_index + 1]]


class _RemoteArray:
    """Array view of a file that cannot be memory-mapped. Slices are read on demand."""

    def __init__(self, source: pa.NativeFile, dtype: str):
        self._source, self._type = source, np.dtype(dtype)

    def __len__(self) -> int:
        return self._source.size() // self._type.itemsize

    def __getitem__(self, key: slice) -> np.ndarray:
        start, stop, step = key.indices(len(self))
        if step != 1:
            raise ValueError("only consecutive items can be fetched")
        itemsize = self._type.itemsize
        data = self._source.read_at(max(0, stop - start) * itemsize, start * itemsize)
        return np.frombuffer(data, self._type)


@dataclass(frozen=True)
class _SerializableEncoder:
    """A serializable tokenizer wrapper that can be sent to executors."""

    definition: str
    by_word: bool
    job: str = field(default_factory=lambda: uuid.uuid4().hex)

    @classmethod
    def load(cls, path: str, by_word: bool) -> _SerializableEncoder:
        with open(path, encoding="utf-8") as file:
            definition = file.read()
        encode = partial(_load_tokenizer(definition).encode, add_special_tokens=False)
        per_word_encoding = encode(_SPACING_PROBE.split(), is_pretokenized=True)
        if by_word and per_word_encoding.ids != encode(_SPACING_PROBE).ids:
            raise ValueError(
                f"{path} encodes white space, so it cannot be applied word by word"
            )
        return cls(definition, by_word)

    def largest_id(self) -> int:
        return max(_load_tokenizer(self.definition).get_vocab().values())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self.by_word:
            return cache_of_job(self.job).encode(
                pc.ascii_split_whitespace(texts), self._words
            )
        encode = partial(
            _load_tokenizer(self.definition).encode, add_special_tokens=False
        )
        return pa.array(
            [encode(text).ids for text in texts.to_pylist()], pa.list_(pa.int32())
        )

    def _words(self, words: pa.Array) -> pa.ListArray:
        tokenizer = _load_tokenizer(self.definition)
        ids = []
        counts = [[0]]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            counts.append(
                np.bincount(np.array(encoding.word_ids, np.intp), minlength=len(batch))
            )
        return pa.ListArray.from_arrays(
            np.cumsum(np.concatenate(counts)), np.concatenate(ids)
        )


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _write_shard(
    batches: Batches,
    folder: str,
    encoder: _SerializableEncoder,
    end_id: int,
    id_type: str,
) -> Batches:
    """Stream a sorted partition to its three shard files and yield document and token counts."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    shard = TaskContext.get().partitionId()
    filesystem, stem = _resolve(folder, shard)
    n_docs = n_ids = 0
    with ExitStack() as stack:
        ids_file, offsets_file, docs_file = (
            stack.enter_context(_atomic_write(filesystem, f"{stem}.{suffix}"))
            for suffix in ("bin", "idx", "parquet")
        )
        doc_id_writer = stack.enter_context(
            pq.ParquetWriter(docs_file, _DOC_IDS_SCHEMA)
        )
        offsets_file.write(np.zeros(1, _OFFSET_TYPE))
        for batch in chain([first_batch], batches):
            doc_id_writer.write(
                pa.record_batch([batch["doc_id"]], schema=_DOC_IDS_SCHEMA)
            )
            n_docs += len(batch)
            for texts in chunk_texts(batch["text"], CHUNK_BYTES):
                encoded = encoder.encode(texts)
                lengths = encoded.value_lengths().to_numpy().astype(np.int64)
                ids = encoded.flatten().to_numpy().astype(id_type)
                ids_file.write(np.insert(ids, np.cumsum(lengths), end_id))
                offsets_file.write(
                    (n_ids + np.cumsum(lengths + 1)).astype(_OFFSET_TYPE)
                )
                n_ids += len(ids) + len(texts)
    yield pa.record_batch({"shard": [shard], "docs": [n_docs], "ids": [n_ids]})


def _read_shards(batches: Batches, folder: str, id_type: str) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        shard = TokenShard(folder, entry["shard"], id_type)
        for doc_slice in slices_by_size(np.diff(shard.offsets), _IDS_PER_BATCH):
            offsets = np.array(
                shard.offsets[doc_slice.start : doc_slice.stop + 1], np.int64
            )
            ids = np.array(shard.ids[offsets[0] : offsets[-1]], "<u4")
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids[doc_slice],
                    "start": entry["base"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": unflatten_bytes(ids, ids.itemsize * (offsets - offsets[0])),
                }
            )


@contextmanager
def _atomic_write(files: pyarrow.fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success. Task retries write identical data."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    stream = files.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
    except BaseException:
        files.delete_file(temp_path)
        raise
    files.move(temp_path, path)


def _resolve(folder: str, shard: int) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return a shard's file system and its path without the file extension."""
    if folder.startswith(("/", "file:")):
        filesystem = pyarrow.fs.LocalFileSystem()
        path = "/" + folder.removeprefix("file:").lstrip("/")
    else:
        filesystem, path = pyarrow.fs.FileSystem.from_uri(folder)
    return filesystem, f"{path}/shard-{shard:05d}"


def _map_file(
    files: pyarrow.fs.FileSystem, path: str, dtype: str
) -> np.ndarray | _RemoteArray:
    if isinstance(files, pyarrow.fs.LocalFileSystem):
        return np.memmap(path, dtype, mode="r")
    return _RemoteArray(files.open_input_file(path), dtype)
