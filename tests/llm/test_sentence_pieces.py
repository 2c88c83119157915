import struct
from itertools import product
from pathlib import Path

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from kerbline.llm import queries
from kerbline.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
)
from kerbline.llm.sentence_pieces import (
    compile_model,
    decode_documents,
    encode_documents,
)
from kerbline.llm.tokens import resolve_tokenizer_path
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


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_MODEL)
    )


@pytest.fixture
def transducer():
    return compile_model(resolve_tokenizer_path(queries.PIECE_MODEL))


def field(field_number: int, value: int | float | bytes) -> bytes:
    def encode_varint(n: int) -> bytes:
        return (
            bytes([n]) if n < 0x80 else bytes([n & 0x7F | 0x80]) + encode_varint(n >> 7)
        )

    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    return encode_varint(field_number << 3) + encode_varint(value)


def write_model(
    output_dir: Path,
    pieces: list[tuple],
    kind: int,
    byte_fallback: bool,
    add_dummy_prefix: bool,
    remove_extra_whitespaces: bool,
) -> str:
    """Write a synthetic SentencePiece model with the given pieces, scores and types, and return its path."""
    special_pieces = [
        ("<unk>", 0.0, UNKNOWN),
        ("<s>", 0.0, CONTROL),
        ("</s>", 0.0, CONTROL),
    ]
    special_pieces += [
        (f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256 * byte_fallback)
    ]
    entries = (
        field(1, text.encode()) + field(2, score) + field(3, piece_type)
        for text, score, piece_type in special_pieces + pieces
    )
    settings = field(2, field(3, kind) + field(35, byte_fallback)) + field(
        3, field(3, add_dummy_prefix) + field(4, remove_extra_whitespaces)
    )
    (output_dir / "made-up.model").write_bytes(
        b"".join(field(1, entry) for entry in entries) + settings
    )
    return str(output_dir / "made-up.model")


def test_shortest_path_encoding_matches_sentencepiece(transducer, library, random):
    fragments = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in random.sample(range(259, 32000), 3000)
    ]
    fragments += [
        " ",
        "  ",
        " " * 17,
        "\n",
        "\r",
        "\t",
        "\x00",
        "▁",
        "<s>",
        "<0x41>",
        "🦤",
        "e\u0301",
        "====",
        "1",
    ] * 150
    texts = [
        "".join(random.choices(fragments, k=random.randrange(8))) for _ in range(8000)
    ]
    ids = transducer.encode(make_text_block(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert transducer.decode(ids).to_pylist() == [
        text.replace("▁", " ").encode() for text in texts
    ]


@pytest.mark.parametrize(
    "kind, fallback, prefix, squeeze",
    list(product([UNIGRAM, BPE], *[[True, False]] * 3)),
)
def test_model_types_and_normalizers_match_sentencepiece(
    tmp_path, random, kind, fallback, prefix, squeeze
):
    vocabulary = {
        "".join(random.choices("abcé▁", k=random.randint(2, 4))) for _ in range(60)
    } | set("abcé▁")
    # Use scores that sum exactly in float32 so SentencePiece and the transducer see the same ties.
    pieces = [
        (text, -random.randrange(8, 80) / 8, NORMAL) for text in sorted(vocabulary)
    ]
    path = write_model(tmp_path, pieces, kind, fallback, prefix, squeeze)
    texts = [
        "".join(random.choices("aabbcé   x中", k=random.randrange(16)))
        for _ in range(1500)
    ]
    processor = SentencePieceProcessor(model_file=path)
    transducer = compile_model(path)
    ids = transducer.encode(make_text_block(texts))
    assert ids.to_pylist() == processor.encode(texts)
    assert [text.decode() for text in transducer.decode(ids).to_pylist()] == list(
        map(processor.decode, ids.to_pylist())
    )


@pytest.mark.parametrize("rules", ["nmt_nfkc", "nfkc_cf"])
def test_character_map_normalization_matches_sentencepiece(tmp_path, random, rules):
    path = write_model(
        tmp_path,
        [(text, -1.0, NORMAL) for text in "▁ a é ▁a fi".split()],
        UNIGRAM,
        True,
        True,
        True,
    )
    with open(path, "ab") as model_file:
        model_file.write(
            SentencePieceNormalizer(rule_name=rules).serialized_model_proto()
        )
    characters = "aAeé \u0301\u0323\u0302\n\t\x00\x01\u00a0\u3000\u200bﬁ①ＡｶﾞÅ¨㍿ﷺ\u1100\u1161\u11a8中😀"
    texts = [
        "".join(random.choices(characters, k=random.randrange(9))) for _ in range(5000)
    ]
    expected = SentencePieceProcessor(model_file=path).encode(texts)
    assert compile_model(path).encode(make_text_block(texts)).to_pylist() == expected
    assert compile_model(path).encode(make_text_block(["", ""])).to_pylist() == [[], []]


def test_rejects_model_with_user_defined_pieces(tmp_path):
    with pytest.raises(ValueError, match="user-defined"):
        compile_model(
            write_model(
                tmp_path, [("<sep>", 0.0, USER_DEFINED)], BPE, True, True, False
            )
        )


def test_sample_token_ids_match_sentencepiece(spark, library, small_data_dir):
    encoded = [
        (doc["doc_id"], library.encode(doc["text"]))
        for doc in read_sample_rows(small_data_dir, "documents")
    ]
    expected = sorted((*row, len(row[1]), True) for row in encoded)
    assert (
        collect_sorted_rows(queries.sentence_piece_ids(spark, small_data_dir))
        == expected
    )


def test_edge_case_rows_round_trip(spark, transducer, library, random):
    texts = [*EDGE_CASE_TEXTS, "a" * 100_000, generate_text(random, 50_000)]
    rows = [
        *enumerate(texts),
        (len(texts), "twice"),
        (len(texts), "twice"),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame([(*row, None) for row in rows], DOCUMENT_SCHEMA).coalesce(
            2
        )
    )
    encoded_df = encode_documents(docs_df, transducer)
    expected = [(doc_id, library.encode(text or ""), True) for doc_id, text in rows]
    assert collect_sorted_rows(encoded_df, "doc_id", "ids", "round_trip") == expected
    assert collect_sorted_rows(decode_documents(encoded_df, transducer)) == [
        (doc_id, text or "") for doc_id, text in rows
    ]


def test_handles_edge_case_token_ids_and_empty_input(spark, transducer, library):
    hello_ids = library.encode("hello")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [None, -1, *hello_ids, 32000, 2**40],
        [3 + 0xFF],
        [0],
        [3 + 0x20, *hello_ids],
    ]
    encoded_df = spark.createDataFrame(
        enumerate(id_lists), "doc_id bigint, ids array<bigint>"
    ).coalesce(1)
    texts = [
        text
        for _, text in collect_sorted_rows(decode_documents(encoded_df, transducer))
    ]
    assert texts == ["", "", "hello", "hello", "\ufffd", " ⁇ ", "  hello"]
    assert encode_documents(documents(spark, []), transducer).collect() == []
