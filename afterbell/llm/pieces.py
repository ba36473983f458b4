"""SentencePiece encoding through a lookup table of distinct chunks, and decoding.

A chunk is a word with its leading spaces. If no piece in the model crosses a chunk boundary, the token ids of a text
are the concatenated ids of its chunks, so each distinct chunk in the corpus needs to be tokenized only once:

1. Texts are read in blocks. Each block is dictionary-encoded as its distinct chunks and, for each position, the slot
   (dictionary index) of its chunk.
2. The distinct chunks of all blocks are hash-partitioned into shards. Each shard holds one partition of the lookup
   table: it tokenizes each of its chunks once and returns the token ids for the slots that each block requested.
3. The responses are joined back to their block, and the token ids are reassembled by position.

Even the most frequent word is emitted only once per block, so there are no hot keys. Chunks and ids are packed into
one row per block and shard, because one row per word would shuffle ten times the size of the corpus.
"""

import math
import os
import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    struct,
)
from sentencepiece import SentencePieceProcessor

from afterbell.llm.arrays import (
    to_byte_buffer,
    split_by_size,
    hash_strings,
    sizes_to_offsets,
    from_byte_buffer,
    run_starts,
    split_batches,
)
from afterbell.llm.corpus import select_texts
from afterbell.llm.session import limit_arrow_batch_size
from afterbell.scratch import new_scratch_dir

BLOCK_BYTES = 16 << 20
SHARD_CHUNKS = 400_000

# With more shards, each row would hold too few of a block's chunks to be worth packing.
_MAX_SHARDS = 4096
# A shard resets its table at this size, which takes a corpus of 16 billion distinct chunks. Results are unaffected.
_MAX_TABLE_CHUNKS = 4_000_000
_REQUEST_BYTES = 4 << 20
_EMPTY_BINARY_ARRAY = pa.array([], pa.large_binary())
_WORD_START_MARKER = "▁"
_BLOCK_SCHEMA = "doc_ids array<long>, lengths binary, layout binary, n_chunks long, sizes binary, chunks binary"
_CHUNKS_PER_BATCH = 50_000


def load_model(name: str = "piece_bpe_32k.model", folder: str | None = None) -> bytes:
    """Read a model file, by default from `TOKENIZER_DIR`. Tasks receive the bytes, so executors don't need the file."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def _check_chunks_are_independent(processor: SentencePieceProcessor) -> None:
    pieces = processor.id_to_piece(list(range(len(processor))))
    if processor.normalize("a") != f"{_WORD_START_MARKER}a" or any(
        re.search(f"[^{_WORD_START_MARKER}]{_WORD_START_MARKER}", piece)
        for piece in pieces
    ):
        raise ValueError(
            "the model must mark the start of a text like a blank, and no piece may span two words"
        )


def _pack(numbers: np.ndarray) -> bytes:
    """Compress 32-bit integers, byte-shuffled with the low bytes first because the high bytes are mostly zero."""
    return zstandard.compress(
        numbers.astype("<i4", copy=False).view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _unpack(packed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(4, -1)
        .T.copy()
        .view("<i4")
        .ravel()
    )


def _pack_values(values: pa.Array) -> tuple[bytes, bytes]:
    data, offsets = to_byte_buffer(values)
    return _pack(np.diff(offsets)), zstandard.compress(data)


def _unpack_values(sizes: list[bytes], data: list[bytes]) -> pa.Array:
    """Unpack the binary values of several packed rows into one array."""
    offsets = sizes_to_offsets(
        np.concatenate([np.zeros(0, np.int32), *map(_unpack, sizes)])
    )
    return from_byte_buffer(
        np.frombuffer(b"".join(map(zstandard.decompress, data)), np.uint8), offsets
    )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split space-prefixed texts into chunks, and return the chunks and the chunk count per text.

    A single trailing space stays attached to the preceding word.
    """
    data, offsets = to_byte_buffer(texts)
    is_space = data == ord(" ")
    is_start = np.append(is_space & ~np.roll(is_space, 1), True)
    marker = _WORD_START_MARKER.encode()
    is_start[[match.end() for match in re.finditer(marker, data)]] = False
    is_start[offsets[1:] - 1] = False
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return from_byte_buffer(data, starts), np.diff(np.searchsorted(starts, offsets))


def _group_batches(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    buffer, buffered_bytes = [], 0
    for batch in split_batches(batches, most_bytes=block_bytes // 32 + 1):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= block_bytes:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def _dictionary_encode_chunks(
    rows: list[pa.RecordBatch],
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a block's distinct chunks, the dictionary index at each position, and the chunk count per text."""
    parts, lengths = zip(*(_split_into_chunks(batch["text"]) for batch in rows))
    encoded = pa.chunked_array(parts).dictionary_encode()
    indices = np.concatenate(
        [np.zeros(0, np.int32), *(part.indices for part in encoded.chunks)]
    )
    return (
        encoded.chunk(0).dictionary if len(encoded) else _EMPTY_BINARY_ARRAY,
        indices,
        np.concatenate(lengths),
    )


def _to_block(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
    dictionary, indices, lengths = _dictionary_encode_chunks(rows)
    # Arrow's pool would otherwise retain the hash table's memory, which NumPy cannot reuse.
    pa.default_memory_pool().release_unused()
    # Give frequent chunks low slots and sort the rest by bytes, so both the indices and the dictionary compress well.
    sort_keys = pa.table(
        {
            "frequency": np.log2(np.bincount(indices)).astype(np.int8) // 2,
            "chunk": dictionary,
        }
    )
    order = pc.sort_indices(
        sort_keys, [("frequency", "descending"), ("chunk", "ascending")]
    ).to_numpy()
    doc_ids = pa.concat_arrays([batch["doc_id"] for batch in rows])
    sizes, chunks = _pack_values(dictionary.take(order))
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
            "lengths": [_pack(lengths)],
            "layout": [_pack(np.argsort(order).astype(np.int32)[indices])],
            "n_chunks": [len(order)],
            "sizes": [sizes],
            "chunks": [chunks],
        }
    )


def _to_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return map(_to_block, _group_batches(batches, block_bytes))


def _materialize_blocks(blocks: DataFrame) -> DataFrame:
    """Write the blocks to shared scratch storage, so the lookup and the later join read identical blocks.

    The table is bucketed by `block`, so the join shuffles only the responses and never the per-position indices,
    which are most of the data. Spark reads bucketing metadata only from the catalog; the table entry is dropped once
    it has been resolved, and the files remain.
    """
    spark = blocks.sparkSession
    table_name = f"afterbell_blocks_{uuid.uuid4().hex}"
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    n_buckets = min(int(spark.conf.get(key)) for key in conf_keys)
    blocks.write.bucketBy(n_buckets, "block").saveAsTable(
        table_name, "parquet", path=new_scratch_dir(spark, "blocks")
    )
    bucketed_blocks = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_blocks


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


def _to_shards(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches):
        chunks = _unpack_values([block["sizes"]], [block["chunks"]])
        shard_ids = (hash_strings(chunks) % shards).astype(np.int32)
        order = np.argsort(shard_ids, kind="stable")
        rows = [
            (
                block["block"],
                shard_ids[slots[0]],
                _pack(np.diff(slots, prepend=0)),
                *_pack_values(chunks.take(slots)),
            )
            for slots in np.split(order, run_starts(shard_ids[order])[1:])
        ]
        yield pa.record_batch(
            [list(column) for column in zip(*rows)],
            ["block", "shard", "slots", "sizes", "chunks"],
        )


def _id_type(processor: SentencePieceProcessor) -> np.dtype:
    return np.min_scalar_type(len(processor)).newbyteorder("<")


def _encode_chunks(
    processor: SentencePieceProcessor, chunks: pa.Array
) -> Iterator[pa.Array]:
    """Yield each chunk's token ids as bytes. The first space is stripped because the model prepends its own marker."""
    for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
        texts = [
            chunk[1:]
            for chunk in chunks.slice(start, _CHUNKS_PER_BATCH).to_numpy(
                zero_copy_only=False
            )
        ]
        ids = pa.array(processor.encode(texts, num_threads=1), pa.list_(pa.int32()))
        yield from_byte_buffer(
            ids.values.to_numpy().astype(_id_type(processor)), ids.offsets.to_numpy()
        )


def _encode_shard(
    model: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Look up token ids for one shard's requests, tokenizing and caching each chunk the first time it is seen."""
    processor, cached_chunks, cached_ids = (
        SentencePieceProcessor(model_proto=model),
        _EMPTY_BINARY_ARRAY,
        _EMPTY_BINARY_ARRAY,
    )
    for requests in split_batches(batches, "chunks", _REQUEST_BYTES):
        if len(cached_chunks) > _MAX_TABLE_CHUNKS:
            cached_chunks = cached_ids = _EMPTY_BINARY_ARRAY
        sizes = requests["sizes"].to_pylist()
        encoded = pa.concat_arrays(
            [cached_chunks, _unpack_values(sizes, requests["chunks"].to_pylist())]
        ).dictionary_encode()
        indices, cached_chunks = (
            encoded.indices.to_numpy()[len(cached_chunks) :],
            encoded.dictionary,
        )
        cached_ids = pa.concat_arrays(
            [cached_ids, *_encode_chunks(processor, cached_chunks[len(cached_ids) :])]
        )
        request_offsets = sizes_to_offsets(
            np.array([len(_unpack(packed)) for packed in sizes])
        )
        sizes, ids = zip(
            *(
                _pack_values(cached_ids.take(indices[start:end]))
                for start, end in pairwise(request_offsets)
            )
        )
        yield pa.record_batch(
            {
                "block": requests["block"],
                "slots": requests["slots"],
                "sizes": sizes,
                "ids": ids,
            }
        )


def _decode_ids(processor: SentencePieceProcessor, ids: pa.ListArray) -> pa.Array:
    return pa.array(
        [
            processor.decode(row.values.to_numpy().tolist()) if row else ""
            for row in ids
        ],
        pa.string(),
    )


def _reassemble_block(
    processor: SentencePieceProcessor, block: dict
) -> Iterator[pa.RecordBatch]:
    id_type = _id_type(processor)
    responses = block["answers"] or []
    chunk_tokens = _unpack_values(
        [response["sizes"] for response in responses],
        [response["ids"] for response in responses],
    )
    slots = [np.cumsum(_unpack(response["slots"])) for response in responses]
    chunk_tokens = chunk_tokens.take(
        np.argsort(np.concatenate([np.zeros(0, np.int64), *slots]))
    )
    lengths = _unpack(block["lengths"])
    indices = _unpack(block["layout"])
    doc_offsets = sizes_to_offsets(lengths)
    for start, end in split_by_size(lengths + 1, _CHUNKS_PER_BATCH):
        data, offsets = to_byte_buffer(
            chunk_tokens.take(indices[doc_offsets[start] : doc_offsets[end]])
        )
        token_offsets = (
            offsets[doc_offsets[start : end + 1] - doc_offsets[start]]
            // id_type.itemsize
        )
        flat_ids = np.insert(
            data.view(id_type).astype(np.int32), token_offsets[1:], processor.eos_id()
        )
        ids = pa.ListArray.from_arrays(
            token_offsets + np.arange(len(token_offsets)), flat_ids
        )
        yield pa.record_batch(
            {"doc_id": pa.array(block["doc_ids"][start:end], pa.int64()), "ids": ids}
        )


def _reassemble_documents(
    model: bytes, round_trip: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    processor = SentencePieceProcessor(model_proto=model)
    for block in _iter_blocks(batches):
        for batch in _reassemble_block(processor, block):
            yield (
                batch.append_column("decoded", _decode_ids(processor, batch["ids"]))
                if round_trip
                else batch
            )


def encode(
    docs: DataFrame,
    model: bytes,
    round_trip: bool = False,
    block_bytes: int = BLOCK_BYTES,
    shard_chunks: int = SHARD_CHUNKS,
) -> DataFrame:
    """Tokenize each row and return its `doc_id` and token `ids`, ending with the EOS id.

    Rows with a null or duplicate id are preserved. An empty text yields only the EOS id. With `round_trip`, a
    `decoded` column holds what `decode` would return for the ids, without another transfer to Python. `block_bytes`
    and `shard_chunks` only control partitioning and do not affect the result.
    """
    _check_chunks_are_independent(SentencePieceProcessor(model_proto=model))
    prefixed_texts = select_texts(docs).withColumn(
        "text", expr("IF(text = '', '', ' ' || text)")
    )
    blocks = prefixed_texts.mapInArrow(partial(_to_blocks, block_bytes), _BLOCK_SCHEMA)
    with limit_arrow_batch_size(docs.sparkSession):
        blocks = _materialize_blocks(
            blocks.withColumn("block", monotonically_increasing_id())
        )
    (n_chunks,) = blocks.select(F.sum("n_chunks")).first()
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_shards = min(
        max(math.ceil((n_chunks or 0) / shard_chunks), parallelism), _MAX_SHARDS
    )
    responses = (
        blocks.filter("n_chunks > 0")
        .select("block", "sizes", "chunks")
        .mapInArrow(
            partial(_to_shards, n_shards),
            "block long, shard int, slots binary, sizes binary, chunks binary",
        )
        .repartitionById(n_shards, "shard")
        .mapInArrow(
            partial(_encode_shard, model),
            "block long, slots binary, sizes binary, ids binary",
        )
    )
    responses_by_block = responses.groupBy("block").agg(
        collect_list(struct("slots", "sizes", "ids")).alias("answers")
    )
    joined = blocks.select("block", "doc_ids", "lengths", "layout").join(
        responses_by_block.hint("merge"), "block", "left"
    )
    schema = "doc_id long, ids array<int>" + (", decoded string" if round_trip else "")
    return joined.mapInArrow(partial(_reassemble_documents, model, round_trip), schema)


def _decode_batches(
    model: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    processor = SentencePieceProcessor(model_proto=model)
    for batch in batches:
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text": _decode_ids(processor, batch["ids"])}
        )


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """Decode the token `ids` of each row and return its `doc_id` and `text`.

    Null token ids are skipped, and a null or empty array decodes to an empty string.
    """
    ids = array_compact(coalesce("ids", array())).cast("array<int>")
    rows = encoded.select(col("doc_id").cast("long"), ids.alias("ids"))
    return rows.mapInArrow(partial(_decode_batches, model), "doc_id long, text string")
