import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from kerbline.sources.scratch import materialize
from tests.building import collect_sorted_rows
from tests.llm.inventing import (
    DOCUMENT_SCHEMA,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(
    spark, tmp_path, encoder, random
):
    # Low-quality documents are simulated by inserting symbols into synthetic text.
    clean_texts = [
        generate_text(random, random.randrange(30, 300)) for _ in range(59)
    ] + [generate_text(random, 20_000)]
    low_quality_texts = [
        generate_text(random, random.randrange(30, 300)).replace(" ", "$$$ ")
        for _ in range(30)
    ]
    boilerplate = generate_text(random, 12)
    texts = (
        [f"{text}\n{boilerplate}" for text in clean_texts[:20]]
        + clean_texts[20:]
        + low_quality_texts
    )
    texts += [
        None,
        "",
        "Too short.",
        f"{boilerplate}\n{generate_text(random, 5)}",
        clean_texts[30],
        clean_texts[31].replace(" ", "  "),
    ]
    rows = [
        (doc_id, text, None)
        for doc_id, text in enumerate([*texts, f"{clean_texts[59]} edited"])
    ]
    docs = spark.createDataFrame(
        [*rows, rows[40], (None, clean_texts[41], "s")], DOCUMENT_SCHEMA
    ).coalesce(2)
    docs = with_conflicting_columns(
        docs.withColumn("n_chars", F.length("text").cast("bigint"))
    )
    labels = [(doc_id, int(doc_id < 60), 0) for doc_id in range(0, 90, 2)]
    spark.createDataFrame(labels, LABEL_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    results, input_dtypes = [], docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        results.append(docs)
    classified, cleaned, deduplicated, chunks = results

    assert all(result.dtypes == input_dtypes for result in results[:-1])
    assert {row.doc_id for row in classified.collect()} == {
        *range(60),
        *range(92, 97),
        None,
    }
    assert {row.doc_id for row in cleaned.collect()} == {
        *range(60),
        *range(94, 97),
        None,
    }
    assert collect_sorted_rows(deduplicated, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in enumerate(clean_texts)
    ]
    packed_ids = np.frombuffer(
        b"".join(
            ids for *_, ids in collect_sorted_rows(chunks, "doc_id", "start", "ids")
        ),
        "<u4",
    )
    assert packed_ids.tolist() == [
        token
        for text in clean_texts
        for token in (*encoder.tokenizer.encode(text).ids, 0)
    ]


def test_clean_output_is_unaffected_by_unrelated_documents(spark, tmp_path, random):
    # The boilerplate and page bodies are synthetic test data.
    boilerplate = generate_text(random, 30)
    bodies = [generate_text(random, num_words) for num_words in [40] * 40 + [12] * 40]
    docs = documents(spark, [f"{boilerplate}\n{body}" for body in bodies], "site")
    unrelated_docs = spark.range(80, 100_000).selectExpr(
        "id", "concat('Page ', id)", "'site'"
    )
    for input_df in (docs, docs.union(unrelated_docs)):
        cleaned = corpus_pipeline.clean(spark, input_df, str(tmp_path))
        assert collect_sorted_rows(cleaned, "doc_id", "text") == list(
            enumerate(bodies[:40])
        )


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    for name, schema in (("documents", DOCUMENT_SCHEMA), ("labels", LABEL_SCHEMA)):
        spark.createDataFrame([], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
