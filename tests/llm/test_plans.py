"""Check query plans and partitioning, since shuffled data determines whether an operator scales to a large corpus."""

import re

import pytest
from pyspark.sql import functions as F

from kerbline.llm import queries
from kerbline.llm.packing import assign_chunks_to_sequences


@pytest.mark.parametrize(
    "query, moves",
    [
        (queries.quality_rules, 0),
        (queries.packed_pieces, 0),
        (queries.sentence_piece_ids, 0),
        (queries.main_texts, 0),
        (queries.chat_tree_nodes, 1),
    ],
)
def test_text_and_token_columns_are_shuffled_only_when_required(
    spark, small_data_dir, nothing_is_small, capsys, query, moves
):
    query(spark, small_data_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert not re.findall(
        "CartesianProduct|Broadcast|BatchEvalPython|SinglePartition, ENSURE_REQUIREMENTS",
        plan,
    )
    assert (
        len(re.findall(r"\) Exchange\nInput.*\b(?:text|document|html|ids)#", plan))
        == moves
    )


def test_packing_shards_are_evenly_distributed_across_partitions(spark):
    assigned_df = assign_chunks_to_sequences(
        spark.range(4000).selectExpr("id", "id % 7 + 1 AS length"),
        shards=16,
        sequence_length=8,
    )
    shard_counts_df = assigned_df.groupBy(F.spark_partition_id()).agg(
        F.count_distinct(F.col("sequence_id") % 16)
    )
    assert [num_shards for _, num_shards in shard_counts_df.collect()] == [2] * 8
