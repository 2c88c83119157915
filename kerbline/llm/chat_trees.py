"""Format conversations as prefix trees to deduplicate shared leading turns for training.

A node is a turn plus all preceding turns, identified by a hash. Each node is owned by the conversation with the lowest
id that contains it, which splits a tree into one branch per conversation. Depth-first order then reduces to sorting
branches, so window functions can compute the layout from hashes and lengths alone. Tokens are materialized right after
tokenization and shuffled only once, to join them with their positions.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import add

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from kerbline.llm.chat_template import ChatTemplate
from kerbline.llm.frames import named
from kerbline.llm.tokens import TokenColumns, WordwiseEncoder
from kerbline.operators.joins import lookup_join
from kerbline.sources.scratch import materialize

CONVERSATIONS_PER_TREE = 64
TURNS_PER_WINDOW = 1024

# Node hashes have two 64-bit halves to avoid accidental collisions across billions of nodes.
_HASH_HALVES = ("high", "low")


@dataclass(frozen=True)
class PrefixTrees:
    """Token sequences, one per `tree_id`, and each conversation's path through them.

    `nodes` has one row per turn in a tree, with a unique `node_id`. Its token `ids` begin at offset `start` in the
    sequence and align with `position_ids` and `loss_mask`. A token attends to the half-open `ancestors` intervals and
    causally within its own node. `n_conversations` counts the conversations that share the node and can be used as a
    loss weight. `branch_start` is the offset of the contiguous run of ancestors directly before the node.

    `paths` has one row per conversation, with the `intervals` of its tree's sequence that reconstruct it.
    """

    nodes: DataFrame
    paths: DataFrame


def build_prefix_trees(
    conversations: DataFrame,
    encoder: WordwiseEncoder,
    template: ChatTemplate = ChatTemplate(),
    conversations_per_tree: int = CONVERSATIONS_PER_TREE,
    *,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> PrefixTrees:
    """Merge conversations with shared leading turns into prefix trees. The loss mask covers the trained role's text.

    A prefix shared by more than `conversations_per_tree` conversations is replicated across trees of about that size,
    so that tree size does not grow with the dataset. Children are ordered by their lowest conversation id.

    Null texts and roles become empty strings, and texts are never truncated. Null turn numbers sort last, ties are
    broken by role and text, and duplicate rows are kept as repeated turns. Rows with a null id form one conversation.
    Other columns are ignored, and empty input produces no rows.
    """
    tokenizer = TokenColumns(conversations.sparkSession, encoder)
    input_turns = conversations.select(
        F.struct(named(id_column).alias("id")).alias("conv"),
        named(turn_column).alias("turn"),
        F.coalesce(named(role_column), F.lit("")).alias("role"),
        F.coalesce(named(text_column), F.lit("")).alias("text"),
    )
    turns = _tokenize_turns(input_turns, tokenizer, template)
    node_metadata = _hash_prefix_nodes(turns)
    assigned_nodes = lookup_join(
        node_metadata,
        _assign_trees(node_metadata, conversations_per_tree),
        ["conv"],
        salt_by=["depth"],
        salts=2,
    )
    layout = materialize(_compute_branch_layout(assigned_nodes), "layout")

    loss_flags = (F.lit(False), F.col("role") == template.trained_role, F.lit(False))
    nodes = (
        materialize(_compute_node_positions(node_metadata, layout), "places")
        .join(turns, "node_id")
        .select(
            *("node_id", "tree_id", "start", "branch_start", "depth", "role", "ids"),
            F.expr("sequence(position, position + n_tokens - 1) AS position_ids"),
            F.concat(
                *(
                    F.array_repeat(flag, F.col("sizes")[part])
                    for part, flag in enumerate(loss_flags)
                )
            ).alias("loss_mask"),
            *("ancestors", "n_conversations"),
        )
    )
    paths = layout.where("first_position = 0").selectExpr(
        "conv.id AS conv_id", "tree_id", "intervals"
    )
    return PrefixTrees(nodes, paths)


def decode_turns(
    trees: PrefixTrees,
    encoder: WordwiseEncoder,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Reconstruct each conversation's turns by decoding the tokens along its path.

    Each row has `conv_id`, `depth`, `role`, `text`, the unescaped `loss_text` under the mask, and the `formatted` turn.
    """
    tokenizer = TokenColumns(trees.nodes.sparkSession, encoder)
    intervals = trees.paths.selectExpr(
        "conv_id", "tree_id", "inline(intervals) AS (branch_start, end)"
    )
    path_nodes = (
        trees.nodes.join(intervals, ["tree_id", "branch_start"])
        .where("start < end")
        .select("conv_id", "node_id")
    )
    decoded = trees.nodes.join(path_nodes, "node_id").select(
        *("conv_id", "depth"),
        tokenizer.decode(F.col("ids")).alias("formatted"),
        template.unescape(tokenizer.decode(F.col("ids"), F.col("loss_mask"))).alias(
            "loss_text"
        ),
    )
    return decoded.select(
        "conv_id",
        "depth",
        *template.parse(F.col("formatted")),
        "loss_text",
        "formatted",
    )


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests from `decode_turns`, to audit an export against its source.

    Hashing is sequential, so a conversation's turns are streamed through one task rather than collected in memory.
    """
    schema = StructType(
        [
            StructField("conv_id", turns.schema["conv_id"].dataType),
            *StructType.fromDDL(
                "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
            ),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def compute_digest(conv_id: object, rows: Iterator[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for row in rows:
            turns_hash.update(f"{row['role']}\n{row['text']}\n".encode())
            loss_hash.update(row["loss_text"].encode())
            n_turns += 1
            loss_chars += len(row["loss_text"])
            formatted_chars += row["chars"]
        values = (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )
        return dict(zip(schema.names, values))

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            compute_digest(*group)
            for group in groupby(rows, lambda row: row["conv_id"])
        )
        while chunk := list(islice(digests, 4096)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    projected = turns.select(
        "conv_id",
        "depth",
        "role",
        "text",
        "loss_text",
        F.length("formatted").alias("chars"),
    )
    return (
        projected.repartition("conv_id")
        .sortWithinPartitions("conv_id", "depth")
        .mapInArrow(digest_partition, schema)
    )


def _tokenize_turns(
    turns: DataFrame, tokenizer: TokenColumns, template: ChatTemplate
) -> DataFrame:
    """Materialize each turn's token `ids` and the `sizes` of its three parts. Text is kept only as a tiebreaker."""
    keyed_turns = turns.withColumn("slot", F.xxhash64("conv", "turn", "role"))
    duplicate_keys = materialize(
        keyed_turns.groupBy("slot").count().where("count > 1"), "ties"
    )
    parts = (
        template.header(F.col("role")),
        template.escape(F.col("text")),
        F.lit(template.closing),
    )
    tokenized = lookup_join(
        keyed_turns, duplicate_keys, ["slot"], salt_by=["text"], how="left", salts=2
    ).select(
        *("conv", "turn", "role"),
        F.monotonically_increasing_id().alias("node_id"),
        F.coalesce(F.floor(F.col("turn") / TURNS_PER_WINDOW), F.lit(2**63 - 1)).alias(
            "window"
        ),
        F.expr("if(count > 1, text, NULL) AS text"),
        F.struct(
            *(
                F.xxhash64(F.lit(half), "role", "text").alias(half)
                for half in _HASH_HALVES
            )
        ).alias("content"),
        tokenizer.encode_parts(*parts).alias("tokens"),
    )
    return materialize(
        tokenized.selectExpr(
            "* EXCEPT (tokens)", "tokens.*", "size(tokens.ids) AS n_tokens"
        ),
        "tokens",
    )


def _hash_prefix_nodes(turns: DataFrame) -> DataFrame:
    """Compute each turn's `depth`, the `position` of its first token, and its `node` prefix hash.

    Each turn's hash includes its depth, so the running XOR identifies both the turns and their order.
    """
    increments = {"depth": F.lit(1), "position": F.col("n_tokens")}
    order_by = [F.asc_nulls_last("turn"), "role", "text"]
    indexed_turns = _add_running_totals(
        turns, ["node_id", "n_tokens", "content"], increments, F.sum, add, order_by
    )
    indexed_turns = indexed_turns.withColumns(
        {name: F.col(name) - increment for name, increment in increments.items()}
    )

    hash_exprs = {half: F.xxhash64("depth", f"content.{half}") for half in _HASH_HALVES}
    passthrough_columns = ["node_id", "depth", "position", "n_tokens"]
    hashed = _add_running_totals(
        indexed_turns,
        passthrough_columns,
        hash_exprs,
        F.bit_xor,
        lambda a, b: a.bitwiseXOR(b),
        ["depth"],
    )
    return hashed.select(
        "conv", *passthrough_columns, F.struct(*hash_exprs).alias("node")
    )


def _add_running_totals(
    turns: DataFrame,
    passthrough_columns: list[str],
    value_exprs: dict[str, Column],
    agg_func: Callable[[str], Column],
    combine_func: Callable[[Column, Column], Column],
    order_by: list[Column | str],
) -> DataFrame:
    """Add running totals per conversation. Long ones are aggregated in chunks, each offset by the preceding chunks."""
    running_window = (
        Window.partitionBy("conv", "window")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = turns.withColumns(value_exprs).select(
        *("conv", "window", *passthrough_columns),
        *(agg_func(name).over(running_window).alias(name) for name in value_exprs),
        F.struct(*value_exprs).alias("own"),
    )
    local_totals = materialize(local_totals, "turns")

    long_conversations = local_totals.where("window != 0").select("conv").distinct()
    chunks = local_totals.join(long_conversations, "conv", "left_semi").groupBy(
        "conv", "window"
    )
    chunks = chunks.agg(*(agg_func(f"own.{name}").alias(name) for name in value_exprs))
    preceding_window = (
        Window.partitionBy("conv")
        .orderBy("window")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals = F.struct(
        *(agg_func(name).over(preceding_window).alias(name) for name in value_exprs)
    ).alias("before")
    offsets = materialize(chunks.select("conv", "window", preceding_totals), "offsets")
    total_exprs = {
        name: combine_func(F.col(name), F.coalesce(f"before.{name}", F.lit(0)))
        for name in value_exprs
    }
    return (
        local_totals.join(offsets, ["conv", "window"], "left")
        .withColumns(total_exprs)
        .drop("own", "before")
    )


def _assign_trees(nodes: DataFrame, conversations_per_tree: int) -> DataFrame:
    """Assign a `tree_id` to each conversation.

    A hot node is shared by more than `conversations_per_tree` conversations. These are hash-partitioned across trees
    by the first non-hot node on their path, so turns shared beyond the hot prefix stay in the same tree.
    """
    hot_nodes = (
        nodes.groupBy("node")
        .agg(F.count("*").alias("crowd"))
        .where(F.col("crowd") > conversations_per_tree)
    )
    flagged_nodes = lookup_join(
        nodes, materialize(hot_nodes, "crowded"), ["node"], salt_by=["conv"], how="left"
    )
    split_points = flagged_nodes.groupBy("conv").agg(
        F.expr(
            "max(struct(depth, node, crowd)) FILTER (WHERE crowd IS NOT NULL) AS hub"
        ),
        F.expr("min(struct(depth, node)) FILTER (WHERE crowd IS NULL) AS onward"),
    )
    bucket_sql = f"pmod(if(onward IS NULL, xxhash64(conv), xxhash64(onward)), ceil(hub.crowd / {conversations_per_tree}))"
    return split_points.selectExpr(
        "conv",
        f"if(hub IS NULL, xxhash64(onward.node), xxhash64(hub.node, {bucket_sql})) AS tree_id",
    )


def _compute_branch_layout(nodes: DataFrame) -> DataFrame:
    """Return one row per conversation and branch on its path, with the branch's `start` offset in the sequence.

    Each branch is followed by the branches that fork from it, deepest fork first, which gives depth-first order.
    """
    nodes_with_owner = nodes.withColumn(
        "owner", F.min("conv").over(Window.partitionBy("tree_id", "node"))
    )
    segments = nodes_with_owner.groupBy("tree_id", "conv", "owner").agg(
        F.min("position").alias("first_position"), F.sum("n_tokens").alias("length")
    )
    conversation_window = Window.partitionBy("tree_id", "conv")
    branch_window = Window.partitionBy("tree_id", "owner")
    fork_sort_key = F.struct((-F.col("first_position")).alias("lateness"), "owner")
    depth_first_window = Window.partitionBy("tree_id").orderBy(
        "route", "conv", "first_position"
    )
    is_owner = F.col("conv") == F.col("owner")
    cumulative_length = F.sum(F.when(is_owner, F.col("length")).otherwise(0)).over(
        depth_first_window
    )
    return (
        segments.repartition("tree_id")
        .withColumn(
            "route",
            F.sort_array(
                F.collect_list(fork_sort_key).over(conversation_window), asc=False
            ),
        )
        .withColumn("start", F.when(is_owner, cumulative_length - F.col("length")))
        .withColumn("start", F.max("start").over(branch_window))
        .withColumn("end", F.col("start") + F.col("length"))
        .withColumn("ends", F.collect_list("end").over(branch_window))
        .withColumn(
            "intervals",
            F.sort_array(
                F.collect_list(F.struct("start", "end")).over(conversation_window)
            ),
        )
        .drop("route", "length", "end")
    )


def _compute_node_positions(nodes: DataFrame, layout: DataFrame) -> DataFrame:
    """Compute the start offset, ancestor intervals and conversation count of each node on its owner's branch."""
    branches = layout.where("conv = owner").withColumnRenamed("start", "branch_start")
    owned_nodes = lookup_join(
        nodes, branches, ["conv"], salt_by=["depth"], salts=2
    ).where("position >= first_position")
    preceding_intervals_sql = "filter(intervals, span -> span.start < start)"
    return owned_nodes.withColumn(
        "start", F.expr("branch_start + position - first_position")
    ).selectExpr(
        *("node_id", "tree_id", "start", "branch_start", "depth", "position"),
        f"transform({preceding_intervals_sql}, span -> struct(span.start AS start, least(span.end, start) AS end)) AS ancestors",
        "size(filter(ends, end -> end > start)) AS n_conversations",
    )
