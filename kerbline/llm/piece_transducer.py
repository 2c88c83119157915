"""SentencePiece as a cascade of weighted finite-state transducers over the tropical semiring.

Token ids are the shortest path through  text ∘ character map ∘ normaliser ∘ pieces ∘ merge order ∘ byte fallback.

In a unigram model, a piece's weight is its negative log probability and the merge order is unconstrained. BPE scores
are ranks, so summing them is meaningless. However, a piece sequence is a valid BPE encoding if and only if every
adjacent pair is (Berglund, Martens and van der Merwe, 2024), so the merge order is an acceptor whose state is the
previous piece, with weight 0 for valid pairs and infinity otherwise. The only finite path matches the library's output.
"""

from collections.abc import Iterable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbline.llm.blocks import TextBlock
from kerbline.llm.character_map import CharacterMap
from kerbline.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARKER,
    UNKNOWN,
    PieceModel,
)
from kerbline.llm.tokens import TOKEN, WordwiseEncoder

# Sentinel bytes that never occur in valid UTF-8.
TEXT_START, WORD_END = 0xFE, 0xFF

# SentencePiece's values for an unknown character: its penalty relative to the rarest piece, and its decoded text.
UNKNOWN_PENALTY = 10.0
UNKNOWN_TEXT = " ⁇ "

# Weights are fixed-point integers at this scale, so rounding in a path sum cannot depend on the text before a word.
WEIGHT_SCALE = 1 << 24
POSITIONS_PER_BATCH = 1 << 15
MAX_CACHED_ARCS = 500_000


class BpeAcceptor(dict):
    """A lazily populated cache of BPE acceptor arcs, keyed by `previous id * vocabulary size + next id`."""

    def __init__(self, piece_texts: list[str], scores: dict[str, float]):
        super().__init__()
        self._spellings = piece_texts
        self._scores = scores

    def __missing__(self, key: int) -> bool:
        if len(self) > MAX_CACHED_ARCS:
            self.clear()
        pair = [
            self._spellings[idx]
            for idx in divmod(key, len(self._spellings))
            if self._spellings[idx]
        ]
        self[key] = is_valid = self._merged("".join(pair)) == pair
        return is_valid

    def _merged(self, text: str) -> list[str]:
        symbols = list(text)
        while True:
            candidates = map(str.__add__, symbols, symbols[1:])
            merges = [
                (-self._scores[piece], pos)
                for pos, piece in enumerate(candidates)
                if piece in self._scores
            ]
            if not merges:
                return symbols
            pos = min(merges)[1]
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]


class PieceTransducer(WordwiseEncoder):
    """A compiled model whose encoding matches the SentencePiece library, without BOS and EOS ids.

    With byte fallback, decoding recovers the normalised text, except that the format cannot distinguish a literal
    U+2581 from a space. Ties between unigram paths are broken in favour of the longer last piece.
    """

    def __init__(self, model: PieceModel):
        super().__init__(
            [
                _piece_to_bytes(piece, kind)
                for piece, kind in zip(model.pieces, model.types)
            ]
        )
        normal_pieces = {
            piece: idx
            for idx, piece in enumerate(model.pieces)
            if model.types[idx] == NORMAL
        }
        self._unknown = model.types.index(UNKNOWN)
        self._word_end = len(model.pieces)
        self._character_map = (
            CharacterMap(model.character_map) if model.character_map else None
        )
        self._normaliser = _compile_normaliser(model)
        self._trie_arcs, self._trie_outputs = _compile_piece_trie(
            {
                **{piece.encode(): idx for piece, idx in normal_pieces.items()},
                bytes([WORD_END]): self._word_end,
            }
        )

        scores = {piece: model.scores[idx] for piece, idx in normal_pieces.items()}
        piece_texts = [
            piece if kind == NORMAL else ""
            for piece, kind in zip(model.pieces, model.types)
        ]
        self._merge_order = (
            BpeAcceptor([*piece_texts, ""], scores) if model.is_bpe else None
        )
        costs = [0.0 if model.is_bpe else -score for score in (*model.scores, 0.0)]
        costs[self._unknown] = (
            0.0 if model.is_bpe else UNKNOWN_PENALTY - min(scores.values(), default=0.0)
        )
        self._weights = [round(cost * WEIGHT_SCALE) for cost in costs]

        self._byte_ids = None
        if model.byte_fallback:
            self._byte_ids = np.array(
                [model.pieces.index(f"<0x{byte:02X}>") for byte in range(256)]
            )
        # Without byte fallback, consecutive unknown characters collapse into one id, so splitting is disabled.
        self._cuts = _compile_split_table(normal_pieces) & model.byte_fallback
        self._drops_space = np.array(
            [
                model.add_dummy_prefix and piece[:1] == SPACE_MARKER
                for piece in piece_texts
            ]
        )
        self._is_silent = np.array(model.types) == CONTROL

    def encode(self, block: TextBlock) -> pa.ListArray:
        block = self._character_map.apply(block) if self._character_map else block
        delimited = np.insert(block.data, block.offsets[:-1], TEXT_START)
        return super().encode(
            TextBlock(delimited, block.offsets + np.arange(len(block) + 1))
        )

    def may_cut(self, data: np.ndarray) -> np.ndarray:
        return self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])

    def encode_words(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        symbols = np.frombuffer(
            self._normalise(bytes([WORD_END]).join([*words, b""])), np.uint8
        )
        piece_ids, lengths = self._shortest_path(symbols)
        is_unknown = piece_ids == self._unknown
        if self._byte_ids is None:
            ids = piece_ids[~(is_unknown & np.append(False, is_unknown[:-1]))]
        else:
            ids = np.repeat(piece_ids, np.where(is_unknown, lengths, 1))
            ids[ids == self._unknown] = self._byte_ids[
                symbols[np.repeat(is_unknown, lengths)]
            ]
        word_ends = np.flatnonzero(ids == self._word_end)
        return np.delete(ids, word_ends), np.append(
            0, word_ends - np.arange(len(word_ends))
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode ids to text and strip the dummy prefix space added by the normaliser."""
        flat_ids = ids.flatten().to_numpy()
        row_idx = pc.list_parent_indices(ids).to_numpy()
        non_control_idx = np.flatnonzero(~self._is_silent[flat_ids])
        first_token_idx = non_control_idx[
            np.diff(row_idx[non_control_idx], prepend=-1) > 0
        ]
        has_prefix = np.zeros(len(ids), bool)
        has_prefix[row_idx[first_token_idx]] = self._drops_space[
            flat_ids[first_token_idx]
        ]
        decoded = super().decode(ids)
        return pc.if_else(
            has_prefix, pc.binary_replace_slice(decoded, 0, 1, b""), decoded
        )

    def _normalise(self, symbols: bytes) -> bytearray:
        arcs = self._normaliser
        state = _IN_WORD
        normalised = bytearray()
        for symbol in symbols:
            state, output = arcs[state][symbol]
            normalised += output
        return normalised

    @cached_property
    def _transitions(self) -> np.ndarray:
        """The trie's dense transition table, indexed by `state * 256 + byte` and built lazily; 0 means no arc."""
        table = np.zeros(
            len(self._trie_outputs) * 256, np.min_scalar_type(len(self._trie_outputs))
        )
        table[self._trie_arcs] = np.arange(1, len(self._trie_outputs))
        return table

    def _compose(self, symbols: np.ndarray, offset: int) -> np.ndarray:
        """Build the lattice arcs for one batch of positions, as rows of starts, ends and piece ids, sorted by start.

        One trie traversal begins at each character, and all active traversals advance in a single vectorised step.
        """
        char_starts = offset + np.flatnonzero(
            symbols[offset : offset + POSITIONS_PER_BATCH] & 0xC0 != 0x80
        )
        char_widths = (
            np.digitize(symbols[char_starts], [0xC0, 0xE0, 0xF0, 0xF8]) % 4 + 1
        )
        is_unknown = np.ones(len(char_starts), bool)
        active = np.arange(len(char_starts))
        state = np.zeros(len(char_starts), np.int64)
        length = 0
        arcs = []
        while len(active):
            next_bytes = symbols.take(char_starts[active] + length, mode="clip")
            state = self._transitions[state * 256 + next_bytes].astype(np.int64)
            length = length + 1
            active = active[state > 0]
            state = state[state > 0]
            piece_ids = self._trie_outputs[state]
            matched = active[piece_ids >= 0]
            piece_ids = piece_ids[piece_ids >= 0]
            arcs.append(
                (char_starts[matched], char_starts[matched] + length, piece_ids)
            )
            is_unknown[matched[char_widths[matched] == length]] = False
        starts = char_starts[is_unknown]
        arcs.append(
            (
                starts,
                starts + char_widths[is_unknown],
                np.full(len(starts), self._unknown),
            )
        )
        lattice = np.concatenate(arcs, axis=1)
        return lattice[:, np.argsort(lattice[0], kind="stable")]

    def _shortest_path(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Relax the arcs in topological order, and return the shortest path's piece ids and their byte lengths.

        Each prefix has a unique BPE encoding, so each position is reached in only one acceptor state.
        """
        weights = self._weights
        acceptor = self._merge_order
        vocab_size = len(self._weights)
        distance = [0, *[float("inf")] * len(symbols)]
        last_piece = [self._word_end] * len(distance)
        backpointers = [0] * len(distance)
        for offset in range(0, len(symbols), POSITIONS_PER_BATCH):
            for start, end, piece_id in zip(*self._compose(symbols, offset).tolist()):
                cost = distance[start] + weights[piece_id]
                if cost < distance[end] and (
                    acceptor is None
                    or acceptor[last_piece[start] * vocab_size + piece_id]
                ):
                    distance[end], last_piece[end], backpointers[end] = (
                        cost,
                        piece_id,
                        start,
                    )

        path = [len(symbols)]
        while path[-1]:
            path.append(backpointers[path[-1]])
        path.reverse()
        return np.array([last_piece[end] for end in path[1:]], TOKEN), np.diff(path)


_AT_START, _IN_WORD, _AFTER_SPACE = range(3)


def _compile_normaliser(model: PieceModel) -> list[list[tuple[int, bytes]]]:
    """Build the transition table that maps each state and input byte to the next state and output."""
    marker = SPACE_MARKER.encode()
    pending_prefixes = {
        _AT_START: marker if model.add_dummy_prefix else b"",
        _IN_WORD: b"",
        _AFTER_SPACE: marker,
    }
    states = []
    for state, prefix in pending_prefixes.items():
        arcs = [(_IN_WORD, prefix + bytes([byte])) for byte in range(256)]
        if model.remove_extra_spaces:
            arcs[ord(" ")] = (_AT_START if state == _AT_START else _AFTER_SPACE, b"")
        else:
            arcs[ord(" ")] = (_IN_WORD, prefix + marker)
        arcs[TEXT_START], arcs[WORD_END] = (_AT_START, b""), (
            _IN_WORD,
            bytes([WORD_END]),
        )
        states.append(arcs)
    return states


def _compile_piece_trie(pieces: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Build a trie rooted at 0: the arc `state * 256 + byte` into each other state, and each state's piece id or -1."""
    arcs: dict[int, int] = {}
    final_states = {}
    for piece_bytes, piece_id in pieces.items():
        state = 0
        for byte in piece_bytes:
            state = arcs.setdefault(state * 256 + byte, len(arcs) + 1)
        final_states[state] = piece_id
    return np.array(list(arcs)), np.array(
        [final_states.get(state, -1) for state in range(len(arcs) + 1)]
    )


def _compile_split_table(pieces: Iterable[str]) -> np.ndarray:
    """Flag the byte pairs that are safe to split: no piece spans them, and the normaliser is in the in-word state."""
    can_split = np.ones((256, 256), bool)
    delimited = bytes([WORD_END]).join(
        piece.encode() for piece in (*pieces, f"{SPACE_MARKER} ")
    )
    for variant in (delimited, delimited.replace(SPACE_MARKER.encode(), b" ")):
        can_split[list(variant[:-1]), list(variant[1:])] = False
    can_split[[ord(" "), TEXT_START]] = can_split[:, 0x80:0xC0] = False
    return can_split


def _piece_to_bytes(piece: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([int(piece[1:-1], 16)])
    return (
        {UNKNOWN: UNKNOWN_TEXT, CONTROL: ""}
        .get(kind, piece.replace(SPACE_MARKER, " "))
        .encode()
    )
