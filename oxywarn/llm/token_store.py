"""Compressed binary storage for token ids, with random access to individual documents.

A store is a directory containing:

* ``dictionary.zdict``, a zstandard dictionary trained on serialized id arrays. It improves
  compression of short documents, which have too little context to compress well on their own.
* ``shards/*.zst``, one zstandard frame per document in ascending ``doc_id``. A frame holds the ids
  and the end id as little-endian unsigned integers, so ``zstd -d -D`` yields a flat id array.
* ``index/``, a Parquet table of ``doc_id``, ``start`` (the document's global token offset),
  ``n_tokens``, and the frame's ``shard``, ``offset`` and ``n_bytes``.
* ``manifest.json``, with the SHA-256 of the dictionary and of the vocabulary. It is written last.

Every task attempt writes uniquely named shards, and only shards listed in the index are read, so a
lost executor cannot corrupt a store. The directory must be accessible through ``pyarrow.fs``.
"""

import hashlib
import json
import os
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oxywarn.llm.batches import SLICE_BYTES, apply_text_udf, iter_text_slices
from oxywarn.llm.blocks import IdBlocks, long_array_literal
from oxywarn.llm.corpus import collect_sample, sample_texts
from oxywarn.llm.tokenizing import TextEncoder
from oxywarn.runtime import materialize
from oxywarn.sources import filesystem

_FRAME_TYPE = pa.struct([("n_tokens", pa.int64()), ("frame", pa.binary())])
_INDEX_SCHEMA = (
    "doc_id long, start long, n_tokens long, shard string, offset long, n_bytes long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_DICTIONARY = "dictionary.zdict"
_MANIFEST = "manifest.json"
_INDEX_BATCH_ROWS = 10_000


@dataclass(frozen=True)
class StoreLayout:
    """Compression and sharding settings. These do not affect the stored token ids.

    Attributes:
        sample_rows: Row limit for dictionary training; ``sample_bytes`` also caps the text size.
        shard_rows: Approximate number of documents per shard.
    """

    dictionary_bytes: int = 112_640
    level: int = 5
    sample_rows: int = 2_000
    sample_bytes: int = 4 * 2**20
    shard_rows: int = 8_000


@dataclass(frozen=True)
class Manifest:
    """Metadata required to read a store. ``id_type`` is a NumPy dtype such as ``<u2``."""

    dictionary_sha256: str
    vocabulary_sha256: str
    id_type: str
    end_id: int
    n_shards: int
    n_tokens: int


@dataclass(frozen=True)
class TokenStore:
    """A fully written store whose dictionary has been validated against its manifest."""

    folder: str
    manifest: Manifest
    dictionary: bytes

    @classmethod
    def open(cls, folder: str) -> "TokenStore":
        """Open a store, raising ``ValueError`` on a dictionary checksum mismatch."""
        manifest = Manifest(**json.loads(_read_file(folder, _MANIFEST)))
        dictionary = _read_file(folder, _DICTIONARY)
        if hashlib.sha256(dictionary).hexdigest() != manifest.dictionary_sha256:
            raise ValueError(f"the dictionary in {folder} does not match the manifest")
        return cls(folder, manifest, dictionary)

    def index(self, spark: SparkSession) -> DataFrame:
        """Read the index, which has one row per document with the location of its frame."""
        return spark.read.schema(_INDEX_SCHEMA).parquet(_index_path(self.folder))

    def read(self, spark: SparkSession, predicate: Column | None = None) -> DataFrame:
        """Read all documents, or fetch only the frames whose index rows match ``predicate``.

        Returns:
            ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit).
        """
        index = (
            self.index(spark)
            if predicate is None
            else self.index(spark).filter(predicate)
        )
        # Partition by shard count: the index is far smaller than the frames, so its size is a poor
        # guide to the parallelism needed.
        partitioned = index.repartitionByRange(max(1, self.manifest.n_shards), "start")
        return partitioned.sortWithinPartitions("start").mapInArrow(
            self._fetch, _DOCUMENT_SCHEMA
        )

    def _fetch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slice_ids = np.cumsum(4 * batch["n_tokens"].to_numpy()) // SLICE_BYTES
            for slice_id in np.unique(slice_ids):
                entries = batch.filter(slice_ids == slice_id)
                ids = list(self._decompress(entries))
                columns = [
                    entries["doc_id"],
                    entries["start"],
                    [len(x) // 4 for x in ids],
                    ids,
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "start", "n_tokens", "ids"]
                )

    def _decompress(self, entries: pa.RecordBatch) -> Iterator[bytes]:
        arrow_fs, root = _resolve_filesystem(self.folder)
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )
        locations = _rows([entries], "shard", "offset", "n_bytes")
        for shard, shard_locations in groupby(locations, itemgetter(0)):
            with arrow_fs.open_input_file(f"{root}/shards/{shard}") as source:
                for frame in _read_ranges(
                    source, [location[1:] for location in shard_locations]
                ):
                    ids = np.frombuffer(
                        decompressor.decompress(frame), self.manifest.id_type
                    )
                    yield ids.astype("<u4").tobytes()


def write_token_store(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    end_id: int,
    layout: StoreLayout = StoreLayout(),
) -> TokenStore:
    """Tokenize the ``text`` column of ``docs`` and write a new store to ``folder``.

    Texts are compressed map-side, so only frames are shuffled. Null or empty texts are stored as
    just the end id, and long texts are not truncated. Rows with a duplicate ``doc_id`` are all
    stored, shortest first, and null ids sort last. Empty input produces an empty store. Other
    columns are ignored. Raises ``FileExistsError`` if ``folder`` already contains a store.
    """
    if filesystem.exists(docs.sparkSession, _index_path(folder)):
        raise FileExistsError(f"{folder} already holds a token store")
    id_type = "<u2" if max(encoder.vocabulary_size, end_id + 1) <= 2**16 else "<u4"
    serialize = partial(_serialize, encoder=encoder, id_type=id_type, end_id=end_id)
    sample = sample_texts(docs, docs.select("doc_id").distinct(), layout.sample_rows)
    examples = collect_sample(sample, layout.sample_bytes)["text"].combine_chunks()
    id_arrays = [
        array
        for text_slice in iter_text_slices(examples)
        for array in serialize(examples[text_slice])
    ]
    dictionary = _train_dictionary(id_arrays, layout)

    def compress(texts: pa.Array) -> pa.Array:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            layout.level, zstd_dict, write_checksum=True
        )
        bytes_per_id = np.dtype(id_type).itemsize
        return pa.array(
            [
                (len(x) // bytes_per_id, compressor.compress(x))
                for x in serialize(texts)
            ],
            _FRAME_TYPE,
        )

    blocks = IdBlocks.of(docs, layout.shard_rows)
    doc_id = F.col("doc_id").cast("long")
    encoded = apply_text_udf("text", compress, _FRAME_TYPE).alias("encoded")
    frames = docs.select(blocks.block(doc_id).alias("block"), doc_id, encoded)
    sorted_frames = (
        frames.select("block", "doc_id", "encoded.*")
        .repartitionById(blocks.last + 1, "block")
        .sortWithinPartitions("block", F.asc_nulls_last("doc_id"), "n_tokens", "frame")
    )
    entries = sorted_frames.mapInArrow(
        partial(_write_shards, folder=folder), f"block long, {_INDEX_SCHEMA}"
    )
    tokens_per_shard = _write_index(
        materialize(entries, "shard-entries"), blocks, folder
    )

    hashes = [
        hashlib.sha256(x).hexdigest() for x in (dictionary, encoder.definition.encode())
    ]
    manifest = Manifest(
        *hashes, id_type, end_id, len(tokens_per_shard), sum(tokens_per_shard)
    )
    _write_file(folder, _DICTIONARY, dictionary)
    _write_file(folder, _MANIFEST, json.dumps(asdict(manifest), indent=2).encode())
    return TokenStore.open(folder)


def _serialize(
    texts: pa.Array, encoder: TextEncoder, id_type: str, end_id: int
) -> list[bytes]:
    encoded = encoder.encode(texts)
    terminator = np.array(end_id, id_type).tobytes()
    ids = encoded.values.to_numpy().astype(id_type)
    offsets = encoded.offsets.to_pylist()
    return [
        ids[start:end].tobytes() + terminator
        for start, end in zip(offsets, offsets[1:])
    ]


def _train_dictionary(samples: list[bytes], layout: StoreLayout) -> bytes:
    try:
        options = {"k": 200, "d": 6, "level": layout.level}
        return zstandard.train_dictionary(
            layout.dictionary_bytes, samples, **options
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples, but a corpus that small does not need a dictionary.
        return b""


def _write_shards(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Stream each block's frames to a shard and yield index rows with shard-relative offsets."""
    arrow_fs, root = _resolve_filesystem(folder)
    names = ["block", "doc_id", "start", "n_tokens", "shard", "offset", "n_bytes"]
    entry_type = pa.struct(
        [(name, pa.string() if name == "shard" else pa.int64()) for name in names]
    )
    rows = _rows(batches, "block", "doc_id", "n_tokens", "frame")
    for block, documents in groupby(rows, itemgetter(0)):
        shard = f"{block:06d}-{uuid.uuid4().hex}.zst"
        entries = []
        start = 0
        offset = 0
        arrow_fs.create_dir(f"{root}/shards")
        with arrow_fs.open_output_stream(
            f"{root}/shards/{shard}", None, SLICE_BYTES
        ) as sink:
            for _, doc_id, n_tokens, frame in documents:
                if len(entries) == _INDEX_BATCH_ROWS:
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(entries, entry_type)
                    )
                    entries = []
                entries.append(
                    (block, doc_id, start, n_tokens, shard, offset, len(frame))
                )
                start, offset = start + n_tokens, offset + sink.write(frame)
        yield pa.RecordBatch.from_struct_array(pa.array(entries, entry_type))


def _write_index(entries: DataFrame, blocks: IdBlocks, folder: str) -> list[int]:
    """Write the index with ``start`` as a global token offset and return per-shard token counts."""
    token_counts = dict(entries.groupBy("block").agg(F.sum("n_tokens")).collect())
    block_offsets = long_array_literal(
        np.cumsum([0, *(token_counts.get(block, 0) for block in range(blocks.last))])
    )
    global_start = F.col("start") + F.get(block_offsets, F.col("block").cast("int"))
    entries.withColumn("start", global_start).drop("block").write.parquet(
        _index_path(folder)
    )
    return list(token_counts.values())


def _read_ranges(
    source: pa.NativeFile, ranges: list[tuple[int, int]]
) -> Iterator[memoryview]:
    """Yield the bytes of each (offset, length) range, coalescing adjacent ranges into one read."""
    offsets, lengths = np.array(ranges).T
    gaps = np.flatnonzero(offsets[1:] != (offsets + lengths)[:-1]) + 1
    for run_offsets, sizes in zip(np.split(offsets, gaps), np.split(lengths, gaps)):
        buffer = memoryview(source.read_at(sizes.sum(), run_offsets[0]))
        yield from (
            buffer[start : start + size]
            for start, size in zip(run_offsets - run_offsets[0], sizes)
        )


def _rows(batches: Iterable[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[name].to_pylist() for name in names))


def _index_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/index"


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    if not re.match(r"\w+:/", folder):
        return fs.LocalFileSystem(), os.path.abspath(folder)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", folder))


def _read_file(folder: str, name: str) -> bytes:
    arrow_fs, root = _resolve_filesystem(folder)
    with arrow_fs.open_input_file(f"{root}/{name}") as source:
        return source.read()


def _write_file(folder: str, name: str, content: bytes) -> None:
    arrow_fs, root = _resolve_filesystem(folder)
    arrow_fs.create_dir(root)
    with arrow_fs.open_output_stream(f"{root}/{name}", None) as sink:
        sink.write(content)
