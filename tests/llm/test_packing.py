import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kerbline.llm import queries, tokens
from kerbline.llm.packing import (
    BestFitBins,
    assemble_sequences,
    chunk_documents,
    pack_documents,
    assign_chunks_to_sequences,
)
from kerbline.llm.tokens import ByteLevelEncoder, resolve_tokenizer_path
from tests.building import collect_sorted_rows
from tests.llm.inventing import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_text_block,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)


def reference_token_ids(texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(queries.BYTE_LEVEL_VOCABULARY)
    )
    tokenizer.encode_special_tokens = True
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def sequence_sizes(chunks: list, capacity: int) -> list[int]:
    sizes = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sizes[chunk.sequence_id]
        sizes[chunk.sequence_id] += chunk.length
    assert max(sizes.values()) <= capacity
    return list(sizes.values())


def test_word_splitting_preserves_token_ids(encoder, random, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 30_000)
    fragments = [
        "a",
        "B",
        "é",
        " ",
        "  ",
        "\n",
        "\t",
        "\r",
        "'s",
        "'",
        "ll",
        "1",
        ".",
        "中",
        "😀",
        "<|endoftext|>",
    ]
    fragments += ["\u00a0", "\u2003", "\u3000", "\x85", "\x1c", "\x00"]
    for _ in range(10):
        texts = [
            "".join(random.choices(fragments, k=random.randrange(12)))
            for _ in range(1000)
        ]
        ids = encoder.encode(make_text_block(texts))
        assert ids.to_pylist() == reference_token_ids(texts)
        assert encoder.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelEncoder(resolve_tokenizer_path("word_bpe_49k.json"))


@given(
    st.integers(1, 20).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=60)
        )
    )
)
def test_segment_tree_finds_best_fit_bin(case):
    capacity, lengths = case
    bins, free_space = BestFitBins(capacity), []
    for length in lengths:
        best_fit = min(
            (space for space in free_space if space >= length), default=capacity
        )
        bin_id, offset = bins.place(length)
        free_space += [capacity] * (bin_id == len(free_space))
        assert free_space[bin_id] == best_fit == capacity - offset
        free_space[bin_id] -= length


def test_chunks_are_assigned_longest_first(spark):
    assigned_df = assign_chunks_to_sequences(
        spark.createDataFrame([(n,) for n in (1, 3, 8, 4, 5, 6)], "length bigint"), 1, 8
    )
    assert collect_sorted_rows(assigned_df) == [
        (1, 1, 6),
        (3, 2, 5),
        (4, 3, 0),
        (5, 2, 0),
        (6, 1, 0),
        (8, 0, 0),
    ]


def test_sample_tokens_are_packed_exactly_once_with_little_padding(spark, data_dir):
    docs = read_sample_rows(data_dir, "documents")
    chunks = queries.packed_pieces(spark, data_dir).collect()
    expected = [
        (
            doc["doc_id"],
            start,
            len(chunk_tokens := ids[start : start + 1024]),
            zlib.crc32(chunk_tokens.tobytes()),
            len(ids),
        )
        for doc, doc_tokens in zip(
            docs, reference_token_ids([doc["text"] for doc in docs])
        )
        for ids in [np.array([*doc_tokens, 0], "<u4")]
        for start in range(0, len(ids), 1024)
    ]
    assert sorted(chunk[:5] for chunk in chunks) == sorted(expected)
    assert np.mean(sequence_sizes(chunks, 1024)) > 0.99 * 1024


def test_edge_case_rows_round_trip_across_shards(spark, encoder, random):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 15,
        " a" * 16,
        generate_text(random, 30_000),
        *[generate_text(random, 3)] * 20,
    ]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)] + [
        (None, "no id", "s"),
        (3, "word", None),
    ]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    assigned_df = assign_chunks_to_sequences(
        chunk_documents(docs_df.coalesce(2), encoder, 16), 5, 16
    )
    sequence_sizes(assigned_df.collect(), 16)
    assert collect_sorted_rows(assigned_df) == collect_sorted_rows(
        assign_chunks_to_sequences(
            chunk_documents(docs_df.repartition(3), encoder, 16), 5, 16
        )
    )

    actual = []
    for sequence in assemble_sequences(assigned_df, 16, pad_id=9).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.n_tokens :] == [9] * (16 - sequence.n_tokens)
        actual += [
            (chunk.doc_id, chunk.start, ids[chunk.offset : chunk.offset + chunk.length])
            for chunk in sequence.pieces
        ]
    expected = [
        (row[0], start, [*ids, 0][start : start + 16])
        for row, ids in zip(rows, reference_token_ids([row[1] for row in rows]))
        for start in range(0, len(ids) + 1, 16)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_handles_empty_input(spark, encoder):
    assert (
        assemble_sequences(pack_documents(documents(spark, []), encoder)).collect()
        == []
    )
