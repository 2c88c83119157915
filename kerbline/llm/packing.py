"""Pack documents into training sequences by best-fit decreasing (Ding et al., "Fewer Truncations", 2024).

A document is split only if it exceeds the sequence length. Chunks are hashed to shards, Spark sorts each shard by
descending length, and each task packs its chunks in a streaming pass, keeping only the open bins in memory.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.llm.blocks import BLOCK_BYTES, TextBlock, limit_batch_bytes
from kerbline.llm.frames import named, share
from kerbline.llm.tokens import TOKEN, WordwiseEncoder

SEQUENCE_LENGTH = 1024
DOCUMENTS_PER_SHARD = 8192


class BestFitBins:
    """Bins indexed by remaining capacity, with a segment tree for best-fit lookups.

    Leaf `i` holds `i` if some bin has exactly that much free space, and 0 otherwise. Each internal node holds the
    maximum of its children. The leaf for the full capacity is always set and represents a new bin.
    """

    def __init__(self, capacity: int):
        self.capacity, self.opened = capacity, 0
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._windows: dict[int, list[int]] = {}
        self._set_leaf(capacity, capacity)

    def place(self, length: int) -> tuple[int, int]:
        """Add a chunk to the fullest bin that can hold it, and return the bin id and the offset within that bin."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit a sequence of {self.capacity}"
            )
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._first_leaf

        if free_space == self.capacity:
            bin_id, self.opened = self.opened, self.opened + 1
        else:
            bin_id = self._windows[free_space].pop()
            if not self._windows[free_space]:
                self._set_leaf(free_space, 0)
        if remaining := free_space - length:
            self._windows.setdefault(remaining, []).append(bin_id)
            self._set_leaf(remaining, remaining)
        return bin_id, self.capacity - free_space

    def _set_leaf(self, free_space: int, value: int) -> None:
        node = self._first_leaf + free_space
        while node and self._most_room[node] != value:
            self._most_room[node] = value
            node, value = node // 2, max(value, self._most_room[node ^ 1])


def chunk_documents(
    docs: DataFrame,
    encoder: WordwiseEncoder,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text in full, append `eos_id`, and split into full-length chunks and a remainder (no shuffle).

    Each chunk has `doc_id`, `start` (its token offset in the document), `length`, `doc_tokens`, and `ids` packed as
    little-endian 32-bit integers. Null or empty text yields one chunk containing only `eos_id`. Rows with null or
    duplicate ids are chunked independently. Other columns are ignored, and empty input returns no rows.
    """
    limit_batch_bytes(docs.sparkSession)
    broadcast_encoder = share(docs.sparkSession, encoder)

    def chunk_block(doc_ids: pa.Array, block: TextBlock) -> pa.RecordBatch:
        encoded = broadcast_encoder.value.encode(block)
        offsets = encoded.offsets.to_numpy().astype(np.int64)
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id)
        doc_tokens = np.diff(offsets) + 1
        doc_idx = np.repeat(np.arange(len(block)), -(-doc_tokens // sequence_length))
        start = (
            np.arange(len(doc_idx)) - np.searchsorted(doc_idx, doc_idx)
        ) * sequence_length
        length = np.minimum(doc_tokens[doc_idx] - start, sequence_length)
        byte_offsets = np.append(0, length.cumsum()) * TOKEN.itemsize
        packed_ids = (
            TextBlock(ids.view(np.uint8), byte_offsets)
            .cut(byte_offsets)
            .cast(pa.binary())
        )
        return pa.record_batch(
            [doc_ids.take(doc_idx), start, length, doc_tokens[doc_idx], packed_ids],
            schema.names,
        )

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for block in TextBlock.of(batch["text"]).split(BLOCK_BYTES):
                yield chunk_block(batch["doc_id"].slice(row_offset, len(block)), block)
                row_offset += len(block)

    text = F.make_valid_utf8(F.coalesce(named(text_column), F.lit("")))
    texts = docs.select(named(id_column).alias("doc_id"), text.alias("text"))
    chunk_fields = StructType.fromDDL(
        "start bigint, length bigint, doc_tokens bigint, ids binary"
    )
    schema = StructType([texts.schema["doc_id"], *chunk_fields])
    return texts.mapInArrow(chunk_partition, schema)


def compute_num_shards(
    docs: DataFrame, documents_per_shard: int = DOCUMENTS_PER_SHARD
) -> int:
    """Derive the shard count from the document count: only partial chunks need packing, at most one per document."""
    return max(-(-docs.count() // documents_per_shard), 1)


def assign_chunks_to_sequences(
    chunks: DataFrame, shards: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` based on its `length`, preserving the other columns.

    Sequences are filled contiguously from offset 0, and their ids are unique but not consecutive. Ties in length are
    broken by a row hash, so the result is deterministic across partitionings and retries.
    """
    chunks = chunks.drop("sequence_id", "offset")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, bins = None, None
        for batch in batches:
            assignments = np.empty((2, batch.num_rows), np.int64)
            for row, (shard, length) in enumerate(
                zip(batch["shard"].to_pylist(), batch["length"].to_pylist())
            ):
                if shard != current_shard:
                    current_shard = shard
                    bins = BestFitBins(sequence_length)
                bin_id, offset = bins.place(length)
                assignments[:, row] = bin_id * shards + shard, offset
            yield pa.record_batch(
                {
                    "piece": batch["piece"],
                    "sequence_id": assignments[0],
                    "offset": assignments[1],
                }
            )

    sharded = chunks.select(F.struct("*").alias("piece"), "length").withColumn(
        "draw", F.xxhash64("piece")
    )
    sharded = sharded.withColumn("shard", F.pmod("draw", F.lit(shards)).cast("int"))
    # Assign shards to partitions round-robin. Hash partitioning would skew some to several times the average size.
    num_partitions = min(
        shards, int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    ordered = sharded.repartitionById(num_partitions, "shard").sortWithinPartitions(
        "shard", F.desc("length"), "draw"
    )
    schema = StructType(
        [
            sharded.schema["piece"],
            *StructType.fromDDL("sequence_id bigint, offset bigint"),
        ]
    )
    return ordered.mapInArrow(pack_partition, schema).select(
        "piece.*", "sequence_id", "offset"
    )


def pack_documents(
    docs: DataFrame,
    encoder: WordwiseEncoder,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
    **columns: str,
) -> DataFrame:
    """Split documents with `chunk_documents`, then pack the chunks with `assign_chunks_to_sequences`."""
    chunks = chunk_documents(docs, encoder, sequence_length, eos_id, **columns)
    return assign_chunks_to_sequences(chunks, compute_num_shards(docs), sequence_length)


def assemble_sequences(
    packed_chunks: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with padded `ids`, `n_tokens` before padding, and chunk metadata in `pieces`."""
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.expr(
            "sort_array(collect_list(struct(offset, length, doc_id, start, ids))) AS pieces"
        ),
    )
    padding = F.lit(np.array(pad_id, TOKEN).tobytes())
    ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk["ids"])
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(ids, sequence_length * TOKEN.itemsize, padding).alias("ids"),
        F.transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )
