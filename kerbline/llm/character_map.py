"""The first transducer of a SentencePiece normaliser, which rewrites characters, for instance to their NFKC form."""

import numpy as np
import pyarrow as pa

from kerbline.llm.blocks import TextBlock


class CharacterMap:
    """Applies a model's normalisation rules using leftmost-longest matching.

    The model file stores the rules as a double-array trie: state `s` transitions on byte `b` via cell `s ^ b`, if that
    cell is labelled `b`. A final state's cell points to its replacement in a pool of null-terminated strings.
    """

    def __init__(self, precompiled_charsmap: bytes):
        trie_size = int.from_bytes(precompiled_charsmap[:4], "little")
        cells = np.frombuffer(
            precompiled_charsmap, "<u4", trie_size // 4, offset=4
        ).astype(np.int64)
        self._label = cells & 0x800000FF
        self._is_final = cells & 0x100 > 0
        self._target = np.arange(len(cells)) ^ (cells >> 10) << ((cells & 0x200) >> 6)
        replacements = precompiled_charsmap[4 + trie_size :].split(b"\0")
        self._replacements = pa.array(replacements, pa.large_binary())
        self._output = np.searchsorted(
            np.cumsum([len(text) + 1 for text in replacements]),
            cells & 0x7FFFFFFF,
            "right",
        )

    def apply(self, block: TextBlock) -> TextBlock:
        """Return a new block with every match replaced."""
        starts, ends, replacement_ids = self._matches(block)
        segments = block.cut(
            np.concatenate(
                [[0], np.column_stack([starts, ends]).ravel(), [len(block.data)]]
            )
        )
        indices = np.arange(len(segments))
        indices[1::2] = len(segments) + replacement_ids
        rewritten = TextBlock.of(
            pa.concat_arrays([segments, self._replacements]).take(indices)
        )
        shift = rewritten.offsets[::2] - np.append(0, ends)
        return TextBlock(
            rewritten.data,
            block.offsets + shift[np.searchsorted(starts, block.offsets)],
        )

    def _matches(self, block: TextBlock) -> np.ndarray:
        """Return rows of match starts, ends and replacement ids, traversing the trie from all characters at once."""
        starts = np.flatnonzero(block.data & 0xC0 != 0x80)
        text_ends = np.repeat(block.offsets[1:], block.count(starts))
        state = np.full(len(starts), self._target[0])
        length = 0
        longest_matches = {}
        while len(starts):
            byte = block.data.take(starts + length, mode="clip")
            cell, length = state ^ byte, length + 1
            is_active = (self._label[cell] == byte) & (starts + length <= text_ends)
            starts = starts[is_active]
            text_ends = text_ends[is_active]
            cell = cell[is_active]
            state = self._target[cell]
            is_final = self._is_final[cell]
            for start, replacement_id in zip(
                starts[is_final].tolist(), self._output[state[is_final]].tolist()
            ):
                longest_matches[start] = start, start + length, replacement_id

        non_overlapping = []
        for match in sorted(longest_matches.values()):
            if not non_overlapping or match[0] >= non_overlapping[-1][1]:
                non_overlapping.append(match)
        return np.array(non_overlapping, np.int64).reshape(-1, 3).T
