"""Apply vectorised functions to a text column in blocks of a few megabytes, without splitting any text."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 2 << 20

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass(frozen=True)
class TextBlock:
    """UTF-8 texts in a contiguous buffer: text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TextBlock":
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def split(self, target_bytes: int) -> Iterator["TextBlock"]:
        """Yield blocks of roughly `target_bytes`. Texts are never split, so a long text produces a larger block."""
        start_indices = np.unique(self.offsets[:-1] // target_bytes, return_index=True)[
            1
        ]
        for start, end in zip(start_indices, [*start_indices[1:], len(self)]):
            offsets = self.offsets[start : end + 1]
            yield TextBlock(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def cut(self, bounds: np.ndarray) -> pa.Array:
        """Return the byte slices between consecutive `bounds`, which must be in ascending order."""
        buffers = [
            None,
            pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)

    def texts(self) -> list[bytes]:
        """Return the texts as a list of byte strings."""
        return self.cut(self.offsets).to_pylist()

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of maximal runs of true values in `mask`, split at text boundaries."""
        prev_mask = np.append(False, mask)
        next_mask = np.append(mask, False)
        is_boundary = prev_mask != next_mask
        is_boundary[self.offsets] = True
        return np.flatnonzero(is_boundary & next_mask), np.flatnonzero(
            is_boundary & prev_mask
        )

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of words delimited by ASCII whitespace."""
        return self.runs(
            (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        )

    def distinct(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the given byte spans, returning each span's index and the distinct values."""
        spans_and_gaps = self.cut(
            np.append(np.column_stack([starts, ends]), len(self.data))
        )
        encoded = spans_and_gaps.take(
            np.arange(0, len(spans_and_gaps), 2)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def count(self, positions: np.ndarray) -> np.ndarray:
        """Count the byte `positions` that fall within each text. Positions must be in ascending order."""
        return np.diff(np.searchsorted(positions, self.offsets))


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to `BLOCK_BYTES`, unless the session already sets a limit.

    By default a batch of texts can reach 64 MB, and each task holds several copies of it off-heap.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, BLOCK_BYTES)


def map_texts(
    text: Column | str, func: Callable[[TextBlock], pa.Array], return_type: str
) -> Column:
    """Apply `func` to blocks of a text column using an Arrow UDF, treating nulls as empty strings."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, TextBlock.of(texts).split(BLOCK_BYTES))

    limit_batch_bytes(SparkSession.active())
    # The UDF is deterministic. Marking it nondeterministic only stops the optimizer from re-evaluating it in a filter.
    return F.arrow_udf(apply, return_type).asNondeterministic()(
        F.coalesce(text, F.lit(""))
    )
