import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbline.llm import queries
from kerbline.llm.frames import bounded_sample
from kerbline.llm.lasso import fit_lasso_logistic
from kerbline.llm.rule_ensemble import (
    RULE_BOOSTING_PARAMS,
    fit_quality_model,
    fit_rules,
    filter_by_quality_score,
    score_documents,
)
from kerbline.llm.trees import sigmoid
from kerbline.sources.tables import TableFolder
from tests.building import collect_sorted_rows
from tests.llm.inventing import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    design_matrix = rng.random((600, 30)) < 0.4
    labels = (
        rng.random(600) < sigmoid(3.0 * design_matrix[:, 0] - 2.0 * design_matrix[:, 1])
    ).astype(float)
    intercept, weights = fit_lasso_logistic(design_matrix, labels, 0.02)
    residual = labels - sigmoid(intercept + design_matrix @ weights)
    neg_gradient = residual @ design_matrix / len(labels)
    assert residual.mean() == pytest.approx(0, abs=1e-4)
    assert neg_gradient[weights != 0] == pytest.approx(
        0.02 * np.sign(weights[weights != 0]), abs=1e-4
    )
    assert (
        np.abs(neg_gradient).max() < 0.0201
        and weights[0] > 0 > weights[1]
        and np.count_nonzero(weights) < 6
    )


def test_highest_weight_rule_recovers_known_conjunction():
    features = np.random.default_rng(1).random((4, 2000))
    model = fit_rules(
        features,
        ((features[0] > 0.5) & (features[2] <= 0.4)).astype(float),
        0.005,
        RULE_BOOSTING_PARAMS,
    )
    _, rule = max(model.rules, key=lambda weighted_rule: abs(weighted_rule[0]))
    assert {(cond.feature, cond.above, round(cond.threshold, 1)) for cond in rule} == {
        (0, True, 0.5),
        (2, False, 0.4),
    }
    assert len(model.describe()) < 8


def test_per_class_recall_on_held_out_documents(spark, data_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(data_dir, "labels")
    }
    scored = queries.quality_scores(spark, data_dir).collect()
    assert len(scored) == len(read_sample_rows(data_dir, "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    for label, min_recall in ((0, 0.8), (1, 0.97)):
        assert (
            np.mean(
                [
                    r.predicted == label
                    for r in scored
                    if r.held_out and labels.get(r.doc_id) == label
                ]
            )
            >= min_recall
        )


def test_model_is_independent_of_held_out_labels_and_partitioning(
    spark, small_data_dir
):
    docs_df, labels_df = map(
        TableFolder(spark, small_data_dir).read, ("documents", "labels")
    )
    flipped_label = F.when(
        queries.in_fold(*queries.QUALITY_FOLD), 1 - F.col("quality")
    ).otherwise(F.col("quality"))
    model = queries.train_quality_model(docs_df, labels_df)
    assert model.rules and model == queries.train_quality_model(
        docs_df.repartition(3), labels_df.withColumn("quality", flipped_label)
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    ids_df = spark.range(5000).selectExpr("greatest(id, 1500) AS id")
    first, second = (
        bounded_sample(df, 50, "id").collect() for df in (ids_df, ids_df.repartition(3))
    )
    assert first == second and len(set(first)) == 50


def test_handles_edge_case_texts_labels_and_conflicting_columns(spark, random):
    # Generate synthetic low-quality texts by inserting symbols into the clean ones.
    clean_texts = [generate_text(random, 40) for _ in range(20)]
    noisy_texts = [text.replace(" ", "### ") for text in clean_texts]
    labels = [(n, int(n < 20)) for n in range(40)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (2, 7),
        (99, 0),
        (30, 1),
    ]
    model = fit_quality_model(
        with_conflicting_columns(documents(spark, clean_texts + noisy_texts)),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )

    scores = [
        score
        for _, score in collect_sorted_rows(
            score_documents(documents(spark, EDGE_CASE_TEXTS), model), "doc_id", "score"
        )
    ]
    assert scores[:3] == [0, 0, 0] and all(0 < score < 1 for score in scores[3:])
    expected = [
        (1, clean_texts[0], None),
        (1, clean_texts[0], None),
        (None, generate_text(random, 300_000), "s"),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(
            [*expected, (1, noisy_texts[0], "s"), (2, None, "s")], DOCUMENT_SCHEMA
        )
    )
    assert collect_sorted_rows(filter_by_quality_score(docs_df, model)) == [
        (*row, *CONFLICTING_COLUMNS) for row in expected
    ]


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs_df = documents(spark, ["one text", "another text"])
    model = fit_quality_model(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert (
        collect_sorted_rows(score_documents(docs_df, model), "score")
        == [(pytest.approx(score),)] * 2
    )
    assert score_documents(documents(spark, []), model).collect() == []
