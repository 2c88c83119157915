"""Batch tokenization that encodes each distinct word in a text block only once."""

import os
from abc import ABC, abstractmethod
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from kerbline.llm.blocks import TextBlock, limit_batch_bytes, map_texts
from kerbline.llm.frames import share

TOKEN = np.dtype("<i4")
REMEMBERED_BYTES = 3 << 20


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class WordwiseEncoder(ABC):
    """Base tokenizer that encodes words independently, splitting text only where the token ids are unaffected.

    When the encoder is broadcast, each Python worker reuses its LRU cache of encoded words across tasks. The cache
    is bounded and does not affect results.
    """

    def __init__(self, vocab: Sequence[bytes]) -> None:
        self.spellings = pa.array(vocab, pa.large_binary())
        self._words = self._ids = pa.array([], pa.large_binary())

    @abstractmethod
    def may_cut(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte after the first, whether it is safe to split before that byte."""

    @abstractmethod
    def encode_words(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `words` and each word's offsets into them."""

    def encode(self, block: TextBlock) -> pa.ListArray:
        """Return the token ids of each text in the block."""
        is_boundary = np.zeros(len(block.data) + 1, bool)
        is_boundary[1:-1] = self.may_cut(block.data)
        is_boundary[block.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = block.cut(boundaries).dictionary_encode()
        ids = TextBlock.of(self._recall(words.dictionary).take(words.indices))
        offsets = (
            ids.offsets[np.searchsorted(boundaries, block.offsets)] // TOKEN.itemsize
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.data.view(TOKEN))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        decoded = TextBlock.of(self.spellings.take(ids.flatten()))
        offsets = ids.offsets.to_numpy()
        return decoded.cut(decoded.offsets[offsets - offsets[0]])

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct `words` as bytes, encoding cache misses and updating the LRU cache."""
        input_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null()] = pc.indices_nonzero(
            input_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._ids) + np.arange(len(misses))
        ids, offsets = self.encode_words(words.take(misses).to_pylist())
        encoded = TextBlock(ids.astype(TOKEN).view(np.uint8), offsets * TOKEN.itemsize)
        ids_per_word = pa.concat_arrays([self._ids, encoded.cut(encoded.offsets)]).take(
            cache_indices
        )

        all_words = pa.concat_arrays(
            [words, self._words.filter(input_indices.is_null())]
        )
        n_cached = np.searchsorted(
            TextBlock.of(all_words).offsets[1:], REMEMBERED_BYTES
        )
        self._words = all_words[:n_cached]
        self._ids = pa.concat_arrays(
            [ids_per_word, self._ids.filter(input_indices.is_null())]
        )[:n_cached]
        return ids_per_word


class ByteLevelEncoder(WordwiseEncoder):
    """Byte-level BPE encoder loaded from a `tokenizers` file. Special tokens in the input are treated as plain text."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        splitter = self.tokenizer.pre_tokenizer
        is_plain = (
            isinstance(splitter, pre_tokenizers.ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
        )
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        if (
            not is_plain
            or self.tokenizer.normalizer is not None
            or not all(token.special for token in added_tokens)
        ):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")

        # The vocabulary maps visible Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
        remapped = [
            byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
        ]
        self._alphabet = [
            0x100 + remapped.index(byte) if byte in remapped else byte
            for byte in range(256)
        ]
        byte_decoder = {
            code_point: byte for byte, code_point in enumerate(self._alphabet)
        }
        special = {token.content for token in added_tokens}
        tokens = [
            self.tokenizer.id_to_token(token_id) or ""
            for token_id in range(self.tokenizer.get_vocab_size())
        ]
        super().__init__(
            [
                (
                    token.encode()
                    if token in special
                    else token.translate(byte_decoder).encode("latin-1")
                )
                for token in tokens
            ]
        )

    def may_cut(self, data: np.ndarray) -> np.ndarray:
        """Mark a subset of the pre-tokenizer regex's split points: after a word and around a single line feed.

        Non-ASCII whitespace is always a two-byte sequence with lead byte C2 or a three-byte one with E1 to E3.
        """
        padded = np.append(np.zeros(2, np.uint8), data)
        byte = data[1:]
        prev = data[:-1]
        prev2 = padded[1:-2]
        prev3 = padded[:-3]
        after_non_space = (
            (prev > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
        )
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        can_split = after_non_space & ((byte == 0x20) | (byte == 0x0A)) | is_letter[
            :-1
        ] & ~is_letter[1:] & (byte < 0x80)
        can_split[1:] |= can_split[:-1] & (prev[1:] == 0x0A) & is_letter[2:]
        return can_split

    def encode_words(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # This setting does not survive pickling, so set it on the worker.
        self.tokenizer.encode_special_tokens = True
        bpe_tokenize = self.tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word in words:
            text = word.decode()
            if text.removeprefix(" ").isalpha():
                # The pre-tokenizer never splits alphabetic words, so call the BPE model directly at a third of the cost.
                ids += [
                    token.id
                    for token in bpe_tokenize(
                        word.decode("latin-1").translate(self._alphabet)
                    )
                ]
            else:
                ids += self.tokenizer.encode(text, add_special_tokens=False).ids
            offsets.append(len(ids))
        return np.array(ids, TOKEN), np.array(offsets)


class TokenColumns:
    """Column functions backed by a broadcast encoder. Nulls are treated as empty, and invalid UTF-8 becomes U+FFFD."""

    def __init__(self, spark: SparkSession, encoder: WordwiseEncoder):
        limit_batch_bytes(spark)
        self._shared = share(spark, encoder)
        self._size = len(encoder.spellings)

    def encode_parts(self, *texts: Column) -> Column:
        """Encode each text separately and return a struct of concatenated `ids` and per-text token counts (`sizes`)."""
        broadcast_encoder = self._shared
        n_parts = len(texts)

        def encode(parts: pa.Array) -> pa.Array:
            ids = broadcast_encoder.value.encode(TextBlock.of(parts.flatten()))
            offsets = ids.offsets.to_numpy()
            sizes = pa.ListArray.from_arrays(
                np.arange(0, len(offsets), n_parts, np.int32), np.diff(offsets)
            )
            concatenated = pa.ListArray.from_arrays(offsets[::n_parts], ids.values)
            return pa.StructArray.from_arrays([concatenated, sizes], ["ids", "sizes"])

        valid_texts = (F.coalesce(F.make_valid_utf8(text), F.lit("")) for text in texts)
        return F.arrow_udf(
            encode, "ids array<int>, sizes array<int>"
        ).asNondeterministic()(F.array(*valid_texts))

    def encode_and_check(self, text: Column) -> Column:
        """Return a struct of token `ids` and a `round_trip` flag that is true if they decode back to the text."""
        broadcast_encoder = self._shared

        def check_round_trip(block: TextBlock) -> pa.Array:
            ids = broadcast_encoder.value.encode(block)
            round_trip = pc.equal(
                broadcast_encoder.value.decode(ids), block.cut(block.offsets)
            )
            return pa.StructArray.from_arrays([ids, round_trip], ["ids", "round_trip"])

        return map_texts(
            F.make_valid_utf8(text),
            check_round_trip,
            "ids array<int>, round_trip boolean",
        )

    def decode(self, ids: Column, mask: Column | None = None) -> Column:
        """Decode token ids, optionally filtered by a `mask` of equal length. Null and unknown ids are skipped."""
        broadcast_encoder = self._shared
        vocab_size = self._size

        def decode_batch(id_lists: pa.Array, *masks: pa.Array) -> pa.Array:
            flat = id_lists.flatten().fill_null(-1).to_numpy()
            offsets = id_lists.offsets.to_numpy()
            filters = [
                flat >= 0,
                flat < vocab_size,
                *(m.flatten().to_numpy(zero_copy_only=False) for m in masks),
            ]
            indices = np.flatnonzero(np.all(filters, axis=0))
            valid_ids = pa.ListArray.from_arrays(
                np.searchsorted(indices, offsets - offsets[0]).astype(np.int32),
                flat[indices],
            )
            return broadcast_encoder.value.decode(valid_ids).cast(pa.binary())

        id_array = F.coalesce(ids.try_cast("array<int>"), F.array().cast("array<int>"))
        decoded = F.arrow_udf(decode_batch, "binary")(
            id_array, *([] if mask is None else [mask])
        )
        return F.make_valid_utf8(decoded.cast("string"))
