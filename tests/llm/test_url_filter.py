import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbline.llm import queries, sql
from kerbline.llm.url_filter import (
    fit_url_model,
    classify_urls,
    label_urls,
    lexical_features,
    split_url,
)
from tests.building import collect_sorted_rows
from tests.comparing import assert_matches_sql
from tests.llm.inventing import generate_text, with_conflicting_columns

# All URLs in this file are synthetic test data.
PAGE = "page_id bigint, url string"
LABELLED = "url string, blocked boolean"


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_url_model(
        spark.createDataFrame([(None, True), ("http://a.test/", None)], LABELLED)
    )


def test_longest_matching_rule_applies_and_unmatched_urls_fall_back_to_model(
    spark, untrained
):
    cases = [
        (
            "https://A.Example.ORG/en/12?x=/es/#y",
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://example.org?q=/es/", "example.org", "", None, "allow"),
        ("ftp://com/de/x://y/", "com", "/de/x://y/", "com/de/", "block"),
        ("http://É.example.com:80/de/", "É.example.com:80", "/de/", None, "allow"),
        (
            "http://a.test/" + "x.\n" * 30_000,
            "a.test",
            "/" + "x.\n" * 30_000,
            None,
            "allow",
        ),
        *((url, "", "", None, "allow") for url in (None, "", "example.org/es/", "://")),
    ]
    page_ids = [*range(len(cases) - 2), 9, None]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(
            [(key, case[0]) for key, case in zip(page_ids, cases)], PAGE
        )
    )
    classified_df = classify_urls(pages_df, queries.URL_RULES, untrained)
    assert collect_sorted_rows(classified_df) == [
        (key, *case[1:], 0.5) for key, case in zip(page_ids, cases)
    ]


def test_lexical_features_match_expected_values(spark):
    url_parts_df = spark.range(1).select(
        *split_url(F.lit("a://b-1.bb/c/%20?d=1&e#f&g"))
    )
    features = url_parts_df.select(
        *(column.alias(name) for name, column in lexical_features().items())
    ).first()
    assert (
        features.host_depth,
        features.path_depth,
        features.parameters,
        features.escapes,
    ) == (2, 2, 2, 1)
    assert (features.url_length, features.digit_ratio, features.host_hyphens) == (
        26,
        4 / 26,
        1,
    )
    assert features.host_entropy == pytest.approx(0.5 + 0.5 * math.log2(6))


def test_model_learns_from_lexical_features_and_suffix_statistics(
    spark, random, nothing_is_small
):
    def make_labelled_url(category: int) -> tuple[str, bool]:
        domain = generate_text(random, 1).strip(".").lower() + random.choice("abcdefgh")
        query_string = f"?id={random.getrandbits(40)}&r=1&s=2" * (category == 0)
        return (
            f"http://{domain}.{'bad' if category == 1 else 'net'}/{random.randrange(99)}{query_string}",
            category < 2,
        )

    train_rows, test_rows = (
        [make_labelled_url(random.randrange(5)) for _ in range(count)]
        for count in (900, 300)
    )
    model = fit_url_model(
        spark.createDataFrame(train_rows * 2, LABELLED), max_training_rows=400
    )
    classified_df = classify_urls(
        spark.createDataFrame([(n, url) for n, (url, _) in enumerate(test_rows)], PAGE),
        {},
        model,
    )
    predictions = [
        verdict == "block"
        for _, verdict in collect_sorted_rows(classified_df, "page_id", "verdict")
    ]
    assert (
        np.mean(np.array(predictions) == [blocked for _, blocked in test_rows]) > 0.98
    )


def test_labels_use_block_rules_and_whole_word_host_matches(spark):
    urls = [
        "http://x.example.com/de/",
        "http://big-casino7.test/",
        "http://roads.test/casino",
    ]
    urls += ["http://example.org/", None]
    labels = label_urls(
        spark.createDataFrame(enumerate(urls), PAGE), queries.URL_RULES
    ).collect()
    assert [row.blocked for row in labels] == [True, True, False, False, False]


def test_sample_rules_match_reference_sql_and_most_unmatched_pages_are_allowed(
    spark, data_dir
):
    classified_df = queries.url_verdicts(spark, data_dir)
    assert_matches_sql(
        classified_df.drop("verdict", "block_score"), sql.URL_RULE_MATCHES, data_dir
    )
    rows = classified_df.collect()
    assert all(row.verdict == queries.URL_RULES[row.rule] for row in rows if row.rule)
    assert np.mean([row.verdict == "allow" for row in rows if not row.rule]) > 0.7


def test_classify_urls_handles_empty_input(spark, untrained):
    assert (
        classify_urls(
            spark.createDataFrame([], PAGE), queries.URL_RULES, untrained
        ).collect()
        == []
    )
