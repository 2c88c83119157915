"""Per-document text statistics used by the quality rules and the quality classifier."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from kerbline.llm.blocks import TextBlock, map_texts

REPEAT_WINDOW = 5
SHORT_WORD_BYTES = 3
LONG_WORD_BYTES = 25
SENTENCE_TERMINATORS = b'.!?"'

# Maps each character count field to the ASCII characters it counts.
CHARACTER_COUNTS = {
    "n_symbols": "#*$%&|<>",
    "n_upper": string.ascii_uppercase,
    "n_vowels": "aeiouAEIOU",
    "n_digits": string.digits,
    "n_pauses": ".,;:",
    "n_exclamations": "!?",
    "n_other_marks": "+/=@[\\]^_`{}~",
}
COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_beyond_ascii",
    "n_short_words",
    "n_long_words",
    "n_letterless_words",
    "n_echoed_words",
    "n_distinct_words",
    "top_word_count",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_closed_lines",
    *CHARACTER_COUNTS,
)


def compute_text_statistics(text: Column | str) -> Column:
    """Return a struct of exact counts, all 0 for null or empty text. Words are split on ASCII whitespace.

    - `word_chars`: code points in words; `n_beyond_ascii`: non-ASCII code points in words.
    - `n_letterless_words`: ASCII-only words with no letters; `n_echoed_words`: words equal to the previous word.
    - `top_word_count`: occurrences of the most frequent word.
    - `n_repeat_words`: words covered by a 5-gram that repeats within the text, including its first occurrence.
    - `n_lines`: non-blank lines; `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_closed_lines`: lines whose last word ends with a sentence terminator.
    """
    return map_texts(
        text,
        _compute_block_statistics,
        ", ".join(f"{name} bigint" for name in COUNT_FIELDS),
    )


def _compute_block_statistics(block: TextBlock) -> pa.Array:
    starts, ends = block.words()
    n_words = block.count(starts)
    text_ids = np.repeat(np.arange(len(block)), n_words)
    vocab_ids, vocab = block.distinct(starts, ends)
    word_ids = _factorize_per_text(text_ids, vocab_ids)
    word_freqs = np.bincount(word_ids)[word_ids]
    top_word_count = np.zeros(len(block), np.int64)
    np.maximum.at(top_word_count, text_ids, word_freqs)
    continuation_bytes = block.count(np.flatnonzero((block.data & 0xC0) == 0x80))

    counts = {
        "n_words": n_words,
        "word_chars": np.bincount(text_ids, ends - starts, len(block)).astype(np.int64)
        - continuation_bytes,
        "n_beyond_ascii": block.count(np.flatnonzero(block.data >= 0xC0)),
        "n_short_words": block.count(starts[ends - starts <= SHORT_WORD_BYTES]),
        "n_long_words": block.count(starts[ends - starts >= LONG_WORD_BYTES]),
        "n_letterless_words": block.count(starts[_is_letterless(vocab)[vocab_ids]]),
        "n_echoed_words": block.count(starts[1:][word_ids[1:] == word_ids[:-1]]),
        "n_distinct_words": block.count(starts[_is_first_occurrence(word_ids)]),
        "top_word_count": top_word_count,
        "n_repeat_words": block.count(
            starts[_in_repeated_window(word_ids, text_ids, word_freqs > 1)]
        ),
        **_count_lines(block, starts, ends),
        **_count_characters(block),
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in COUNT_FIELDS], COUNT_FIELDS
    )


def _factorize_per_text(text_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Assign an id to each distinct (text, value) pair in order of first occurrence. Texts never share an id."""
    return pa.array(text_ids << 32 | values).dictionary_encode().indices.to_numpy()


def _is_letterless(vocab: pa.Array) -> np.ndarray:
    words = TextBlock.of(vocab)
    is_letter = ((words.data | 0x20) - np.uint8(ord("a")) < 26) | (words.data >= 0x80)
    return words.count(np.flatnonzero(is_letter)) == 0


def _is_first_occurrence(ids: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(ids), prepend=-1) > 0


def _in_repeated_window(
    word_ids: np.ndarray, text_ids: np.ndarray, is_repeated: np.ndarray
) -> np.ndarray:
    """Return a mask of the words in repeated n-grams. Only n-grams made entirely of repeated words can qualify."""
    starts = np.flatnonzero(is_repeated[: max(len(word_ids) - REPEAT_WINDOW + 1, 0)])
    for offset in range(1, REPEAT_WINDOW):
        starts = starts[is_repeated[starts + offset]]
    positions = starts[
        text_ids[starts] == text_ids[starts + REPEAT_WINDOW - 1], None
    ] + np.arange(REPEAT_WINDOW)

    ngram_type = pa.binary(word_ids.itemsize * REPEAT_WINDOW)
    ngrams = pa.Array.from_buffers(
        ngram_type, len(positions), [None, pa.py_buffer(word_ids[positions].tobytes())]
    )
    ngram_ids = ngrams.dictionary_encode().indices.to_numpy()
    mask = np.zeros(len(word_ids), bool)
    mask[positions[np.bincount(ngram_ids)[ngram_ids] > 1]] = True
    return mask


def _count_lines(
    block: TextBlock, word_starts: np.ndarray, word_ends: np.ndarray
) -> dict[str, np.ndarray]:
    starts, ends = block.runs(block.data != 0x0A)
    last_word = np.searchsorted(word_starts, ends) - 1
    has_word = np.searchsorted(word_starts, starts) <= last_word
    starts = starts[has_word]
    ends = ends[has_word]
    last_byte = block.data[word_ends[last_word[has_word]] - 1]
    n_lines = block.count(starts)
    line_ids = _factorize_per_text(
        np.repeat(np.arange(len(block)), n_lines), block.distinct(starts, ends)[0]
    )
    return {
        "n_lines": n_lines,
        "n_dup_lines": block.count(starts[~_is_first_occurrence(line_ids)]),
        "n_closed_lines": block.count(
            starts[np.isin(last_byte, list(SENTENCE_TERMINATORS))]
        ),
    }


def _count_characters(block: TextBlock) -> dict[str, np.ndarray]:
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(CHARACTER_COUNTS.values(), 1):
        byte_to_class[list(characters.encode())] = class_id
    classes = np.frombuffer(
        block.data.tobytes().translate(byte_to_class.tobytes()), np.uint8
    )
    return {
        name: block.count(np.flatnonzero(classes == class_id))
        for class_id, name in enumerate(CHARACTER_COUNTS, 1)
    }
