import numpy as np
import pytest

from kerbline.llm.__main__ import main
from tests.building import collect_sorted_rows
from tests.llm.inventing import documents


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job: str, table: str, input_df):
        input_df.write.parquet(str(tmp_path / f"{table}.parquet"))
        main([job, "--data-dir", str(tmp_path), "--save-to", str(tmp_path / "result")])
        return spark.read.parquet(str(tmp_path / "result"))

    return run_job


def test_training_sequences_job_writes_padded_sequences(spark, run, encoder):
    (sequence,) = run(
        "training_sequences", "documents", documents(spark, ["short", "a longer text"])
    ).collect()
    expected_ids = [
        token
        for text in ("a longer text", "short")
        for token in (*encoder.tokenizer.encode(text).ids, 0)
    ]
    assert sequence.n_tokens == len(expected_ids)
    assert np.frombuffer(sequence.ids, "<u4").tolist() == expected_ids + [0] * (
        1024 - len(expected_ids)
    )


def test_chat_tree_nodes_job_merges_shared_prefixes(spark, run):
    # The turns are synthetic test data.
    turns = [
        (1, 0, "user", "Hello"),
        (1, 1, "assistant", "Hi"),
        (2, 0, "user", "Hello"),
        (2, 1, "assistant", "Yes?"),
    ]
    turns_df = spark.createDataFrame(
        turns, "conv_id bigint, turn bigint, role string, text string"
    )
    nodes = run("chat_tree_nodes", "conversations", turns_df)
    assert collect_sorted_rows(nodes, "depth", "n_conversations") == [
        (0, 2),
        (1, 1),
        (1, 1),
    ]
