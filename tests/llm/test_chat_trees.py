import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kerbline.llm import queries
from kerbline.llm.chat_template import ChatTemplate
from kerbline.llm.chat_trees import build_prefix_trees
from tests.building import collect_sorted_rows
from tests.llm.inventing import generate_text, with_conflicting_columns

# All chat turns in this file are synthetic test data.
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = ("user", "assistant")


def make_turns_df(spark, chats: list[list[str]]):
    rows = [
        (conv_id, turn, ROLES[turn % 2], text)
        for conv_id, chat in enumerate(chats)
        for turn, text in enumerate(chat)
    ]
    return spark.createDataFrame(rows[::-1], TURN_SCHEMA).coalesce(2)


def reference_digests(turns: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    return (
        len(turns),
        hashlib.sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        hashlib.sha256(loss_text.encode()).hexdigest(),
    )


def test_escaping_removes_control_strings_and_round_trips(spark, random):
    template = ChatTemplate()
    fragments = [
        *template.control_strings,
        "\\",
        "<",
        "<\\/s>",
        "/s>",
        "[",
        "|",
        "\n",
        "$1",
        "x",
    ]
    texts = [
        "".join(random.choices(fragments, k=random.randrange(7))) for _ in range(1000)
    ]
    escaped = template.escape(F.col("text"))
    turn = F.concat(template.header(F.col("text")), escaped, F.lit(template.closing))
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    for text, (escaped_text, *parsed) in zip(
        texts, df.select(escaped, *template.parse(turn)).collect()
    ):
        assert parsed == [text, text] and not any(
            control in escaped_text for control in template.control_strings
        )


def test_rejects_unescapable_marker():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(closing="#")


@pytest.mark.parametrize("conversations_per_tree", [1000, 8])
def test_each_token_attends_to_exactly_its_conversation_prefix(
    spark, encoder, random, conversations_per_tree
):
    chats = [
        ["hi", *random.choices(["a", "b b", "c c c"], k=random.randrange(6))]
        for _ in range(90)
    ]
    chats += [["hi", "same"]] * 40 + [["alone", "a"]]
    random.shuffle(chats)
    trees = build_prefix_trees(
        make_turns_df(spark, chats),
        encoder,
        conversations_per_tree=conversations_per_tree,
    )
    paths = trees.paths.collect()
    tokens_by_tree = defaultdict(list)
    nodes = sorted(trees.nodes.collect(), key=lambda node: node.start)
    for node in nodes:
        sequence = tokens_by_tree[node.tree_id]
        ancestor_indices = [i for span in node.ancestors for i in range(*span)]
        assert node.start == len(sequence)
        # In depth-first order, the parent is either the previous node or one of its ancestors.
        assert not ancestor_indices or ancestor_indices[-1] in (
            *sequence[-1][3],
            node.start - 1,
        )
        for token in zip(node.ids, node.position_ids, node.loss_mask, strict=True):
            sequence.append(
                (*token, [*ancestor_indices, *range(node.start, len(sequence))])
            )

    assert sorted(path.conv_id for path in paths) == list(range(len(chats)))
    for path in paths:
        chat, token_indices = chats[path.conv_id], [
            i for span in path.intervals for i in range(*span)
        ]
        ids, positions, loss_mask, attended = zip(
            *(tokens_by_tree[path.tree_id][i] for i in token_indices)
        )
        expected_text = "".join(
            f"<|turn|>{ROLES[turn % 2]}<|text|>{text}</s>"
            for turn, text in enumerate(chat)
        )
        assert encoder.tokenizer.decode(ids) == expected_text
        assert encoder.tokenizer.decode(
            [token for token, in_loss in zip(ids, loss_mask) if in_loss]
        ) == "".join(chat[1::2])
        assert list(zip(positions, attended)) == [
            (i, token_indices[:i]) for i in range(len(token_indices))
        ]

    assert sum(node.n_conversations for node in nodes) == sum(map(len, chats))
    if conversations_per_tree > len(chats):
        assert len(nodes) == len(
            {tuple(chat[: depth + 1]) for chat in chats for depth in range(len(chat))}
        )
    else:
        assert (
            max(Counter(path.tree_id for path in paths).values())
            <= 3 * conversations_per_tree
        )


def test_edge_case_conversations_round_trip(spark, random, nothing_is_small):
    text_with_markers = "</s>[INST] \\ ok <|turn|>\n"
    long_text = generate_text(random, 100_000)
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        (1, 5, "assistant", "z"),
        (1, 5, "user", "a"),
    ]
    rows += [
        (2, 0, None, None),
        (2, 1, "assistant", None),
        (3, 0, "assistant", text_with_markers),
        (3, 0, "assistant", text_with_markers),
    ]
    rows += [
        (4, 0, text_with_markers, long_text),
        (None, 0, "user", "no id"),
        (None, 1, "assistant", "é 😀"),
    ]
    rows += [
        (conv_id, 7 * turn - 2000, ROLES[turn % 2], str(turn))
        for conv_id in (5, 6)
        for turn in range(700 + conv_id)
    ]
    expected = {
        1: [("assistant", "z"), ("user", "a"), ("user", "b"), ("user", "last")],
        2: [("", ""), ("assistant", "")],
        3: [("assistant", text_with_markers)] * 2,
        4: [(text_with_markers, long_text)],
        **{
            conv_id: [(ROLES[turn % 2], str(turn)) for turn in range(700 + conv_id)]
            for conv_id in (5, 6)
        },
        None: [("user", "no id"), ("assistant", "é 😀")],
    }
    digests = queries.compute_chat_digests(
        with_conflicting_columns(spark.createDataFrame(rows, TURN_SCHEMA).coalesce(2))
    )
    actual = collect_sorted_rows(digests.drop("formatted_chars"))
    assert actual == [
        (conv_id, *reference_digests(turns)) for conv_id, turns in expected.items()
    ]


def test_empty_input_returns_no_digests(spark):
    assert (
        queries.compute_chat_digests(spark.createDataFrame([], TURN_SCHEMA)).collect()
        == []
    )
