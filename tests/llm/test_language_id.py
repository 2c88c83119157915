from random import Random

import numpy as np
import pytest

from kerbline.llm import language_id, queries
from kerbline.llm.language_id import (
    LanguageTrainingSettings,
    Subwords,
    fit_language_model,
    identify_languages,
    train,
)
from tests.building import collect_sorted_rows
from tests.llm.inventing import (
    DOCUMENT_SCHEMA,
    make_text_block,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

# Three synthetic languages; the first two share half their syllables.
SYLLABLES = {
    "aa": "ta ki mo ren sul va",
    "bb": "ta ki mo pe dor ni",
    "cc": "жа ро ми ту ка",
}
LABELLED_TEXT_SCHEMA = "text string, lang string"


def generate_labelled_texts(
    rng: Random, num_texts: int, num_words: int
) -> list[tuple[str, str]]:
    return [
        (generate_text(rng, num_words, SYLLABLES[lang]), lang)
        for lang in rng.choices(list(SYLLABLES), k=num_texts)
    ]


@pytest.fixture(scope="module")
def model():
    texts, labels = zip(*generate_labelled_texts(Random(1), 300, 80))
    return train(make_text_block(list(texts)), list(labels))


def test_text_embedding_is_mean_of_subword_embeddings():
    embeddings = np.random.default_rng(0).normal(size=(4, 1 << 10))
    texts = ["a", "été", "", "A, 12 été a!", "?"]
    means, counts = Subwords(make_text_block(texts), 1 << 10).mean_embeddings(
        embeddings
    )
    assert counts.tolist() == [3, 18, 0, 24, 0]
    assert (
        means[3] == pytest.approx((6 * means[0] + 18 * means[1]) / 24)
        and not means[2].any()
    )


def test_confidence_is_calibrated_and_accepted_predictions_are_precise(model, random):
    texts, labels = zip(
        *(
            row
            for num_words in (1, 2, 4, 30)
            for row in generate_labelled_texts(random, 600, num_words)
        )
    )
    language, score = (
        column.to_numpy(zero_copy_only=False)
        for column in model.predict(make_text_block(list(texts))).flatten()
    )
    correct = language == np.array(labels)
    accepted = score > model.min_confidence
    low_confidence = score < 0.8
    assert abs(score.mean() - correct.mean()) < 0.02
    assert abs(score[low_confidence].mean() - correct[low_confidence].mean()) < 0.12
    assert correct[accepted].mean() > 0.96 and accepted[-600:].all()


def test_accuracy_on_held_out_sample_documents(spark, data_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(data_dir, "documents")
    }
    predictions = queries.document_languages(spark, data_dir).collect()
    assert len(predictions) == len(labels)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )


def test_prediction_uses_full_text_and_handles_edge_case_rows(spark, model, random):
    mostly_bb = f"{generate_text(random, 3000, SYLLABLES['aa'])} {generate_text(random, 400_000, SYLLABLES['bb'])}"
    rows = [
        (0, None),
        (1, ""),
        (2, "12 ?! 😀"),
        (3, "中文"),
        (4, mostly_bb),
        (5, "жаро туми ка"),
        (5, "жаро туми ка"),
    ]
    docs_df = spark.createDataFrame(
        [(*row, None) for row in [*rows, (None, "rensul vata sul")]], DOCUMENT_SCHEMA
    )
    actual = collect_sorted_rows(
        identify_languages(with_conflicting_columns(docs_df), model)
    )
    assert actual[:3] == [(doc_id, "und", 0.0, True) for doc_id in range(3)]
    assert actual[3][1] in SYLLABLES and actual[3][3]
    assert [(row[1], row[3]) for row in actual[4:]] == [
        ("bb", False),
        ("cc", False),
        ("cc", False),
        ("aa", False),
    ]


def test_training_handles_class_imbalance_and_is_independent_of_partitioning(
    spark, random
):
    rows = [(generate_text(random, 30, SYLLABLES["aa"]), "aa") for _ in range(500)] + [
        (None, "dd"),
        ("12", "dd"),
        ("ta", None),
    ]
    rows += [(generate_text(random, 30, SYLLABLES["bb"]), "bb") for _ in range(10)] + [
        rows[0]
    ] * 300
    labeled_df = with_conflicting_columns(
        spark.createDataFrame(rows, LABELLED_TEXT_SCHEMA)
    )
    settings = LanguageTrainingSettings(20)
    model = fit_language_model(labeled_df, settings)
    repartitioned_model = fit_language_model(labeled_df.repartition(3), settings)
    assert model.languages == ("aa", "bb") and np.array_equal(
        model.embeddings, repartitioned_model.embeddings
    )
    assert (
        model.predict(make_text_block([generate_text(random, 20, SYLLABLES["bb"])]))[0][
            "language"
        ].as_py()
        == "bb"
    )


def test_training_sample_is_bounded_regardless_of_language_count(
    spark, random, monkeypatch
):
    labeled_df = spark.createDataFrame(
        [(generate_text(random, 900), f"l{i % 20}") for i in range(200)],
        LABELLED_TEXT_SCHEMA,
    )
    monkeypatch.setattr(language_id, "train", lambda passages, labels, training: labels)
    labels = fit_language_model(labeled_df, LanguageTrainingSettings(max_passages=100))
    assert len(labels) <= 100 and len(set(labels)) == 20
    with pytest.raises(ValueError, match="more languages"):
        fit_language_model(labeled_df, LanguageTrainingSettings(max_passages=19))


@pytest.mark.parametrize(
    "rows, expected",
    [([], ("und", 0.0, True)), ([("ta ki", "aa")], ("aa", 1.0, False))],
)
def test_handles_zero_or_one_language_and_empty_input(spark, rows, expected):
    model = fit_language_model(spark.createDataFrame(rows, LABELLED_TEXT_SCHEMA))
    assert collect_sorted_rows(
        identify_languages(documents(spark, ["words"]), model)
    ) == [(0, *expected)]
    assert identify_languages(documents(spark, []), model).collect() == []
