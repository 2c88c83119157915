from collections import Counter

from kerbline.llm import queries, sql
from kerbline.llm.line_frequency import (
    QualityThresholds,
    apply_quality_rules,
    evaluate_documents,
)
from kerbline.llm.statistics import compute_text_statistics
from tests.building import collect_sorted_rows
from tests.comparing import assert_matches_sql
from tests.llm.inventing import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)

MAX_TWO_DOCUMENTS_PER_LINE = QualityThresholds(max_line_documents=2)


def reference_counts(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_beyond_ascii": sum(not character.isascii() for character in text or ""),
        "n_letterless_words": sum(
            word.isascii() and not any(map(str.isalpha, word)) for word in words
        ),
        "n_echoed_words": sum(map(str.__eq__, words, words[1:])),
        "n_distinct_words": len(set(words)),
        "top_word_count": max(Counter(words).values(), default=0),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_closed_lines": sum(split_words(line)[-1].endswith(".") for line in lines),
        "n_repeat_words": len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(5)
            }
        ),
    }


def test_counts_match_brute_force_on_edge_case_random_and_long_texts(spark, random):
    fragments = ["a ", "a ", "b ", "é", "#", ".", "\n", "\r", "😀\t"]
    texts = EDGE_CASE_TEXTS + [
        "".join(random.choices(fragments, k=random.randrange(60))) for _ in range(400)
    ]
    texts += ["a b c", "d e a b c", "d e", generate_text(random, 400_000, "ta ki")]
    actual = collect_sorted_rows(
        documents(spark, texts).select("doc_id", compute_text_statistics("text"))
    )
    for text, (_, counts) in zip(texts, actual, strict=True):
        assert reference_counts(text).items() <= counts.asDict().items()


def test_quality_rules_match_reference_sql_on_sample(spark, data_dir):
    assert_matches_sql(
        queries.quality_rules(spark, data_dir), sql.QUALITY_RULES, data_dir
    )


def test_boilerplate_lines_are_removed_per_host(spark, random, nothing_is_small):
    bodies = [generate_text(random, 20) for _ in range(8)]
    menus = ["Home | About us", "HOME - about  us!", "home about us\r"]
    rows = [
        (n, f"{menus[n]}\n{bodies[n]}\n---\n\n{menus[0]}", "busy") for n in range(3)
    ]
    rows += [
        (n, f"{menus[0]}\n{bodies[n]}\n{menus[0]}\n{menus[1]}" + " end" * n, "quiet")
        for n in (3, 4)
    ]
    rows += [(n, f"{bodies[n]}\nAll rights kept", None) for n in (5, 6, 7)]
    evaluated_df = evaluate_documents(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), MAX_TWO_DOCUMENTS_PER_LINE
    )
    assert collect_sorted_rows(
        evaluated_df, "doc_id", "n_removed_lines", "document.text"
    ) == [
        *((n, 2, f"{bodies[n]}\n---\n") for n in range(3)),
        *((n, 0, rows[n][1]) for n in (3, 4)),
        *((n, 1, bodies[n]) for n in (5, 6, 7)),
    ]


def test_rejects_mostly_boilerplate_documents_but_keeps_exact_duplicates(spark, random):
    boilerplate = generate_text(random, 12)
    duplicate_text = generate_text(random, 30)
    texts = [
        f"{boilerplate}\n{generate_text(random, num_words)}"
        for num_words in (9, 11, 12, 40)
    ] + [duplicate_text] * 5
    evaluated_df = evaluate_documents(
        documents(spark, texts), MAX_TWO_DOCUMENTS_PER_LINE
    )
    assert [
        kept for _, kept in collect_sorted_rows(evaluated_df, "doc_id", "kept")
    ] == [False, False] + [True] * 7


def test_removes_lines_over_threshold_regardless_of_relative_frequency(spark, random):
    texts = [
        f"{'rare' if n < 3 else 'common'} line\n{generate_text(random, 20)}"
        for n in range(10)
    ]
    evaluated_df = evaluate_documents(
        documents(spark, texts), MAX_TWO_DOCUMENTS_PER_LINE
    )
    assert [
        num_removed
        for _, num_removed in collect_sorted_rows(
            evaluated_df, "doc_id", "n_removed_lines"
        )
    ] == [1] * 10


def test_line_removal_is_independent_of_host_size(spark, random, tmp_path):
    # The notices and pages are synthetic test data.
    notices = {doc_count: generate_text(random, 30) for doc_count in (10, 11, 80)}
    rows, expected = [], []
    for host in ("small", "large"):
        for doc_count, notice in notices.items():
            for i in range(doc_count):
                is_removed = doc_count > 10
                mostly_notice = i % 2 == 0
                depleted = is_removed and mostly_notice
                expected.append((len(rows), int(is_removed), depleted, not depleted))
                rows.append(
                    (
                        len(rows),
                        f"{notice}\n{generate_text(random, 12 if mostly_notice else 40)}",
                        host,
                    )
                )
    unrelated_df = spark.range(len(rows), 100_000).selectExpr(
        "id", "concat('Page ', id)", "'large'"
    )
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).union(unrelated_df).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    evaluated_df = queries.quality_rules(spark, str(tmp_path))
    assert (
        collect_sorted_rows(
            evaluated_df.filter(f"doc_id < {len(rows)}"),
            "doc_id",
            "n_removed_lines",
            "depleted",
            "kept",
        )
        == expected
    )
    assert_matches_sql(evaluated_df, sql.QUALITY_RULES, str(tmp_path))


def test_handles_nulls_duplicate_rows_and_conflicting_columns(spark, random):
    bodies = [generate_text(random, 20) for _ in range(3)]
    rows = [(1, f"menu\n{bodies[0]}", "s")] * 2 + [
        (1, f"{bodies[1]}\nmenu", "s"),
        (None, f"menu\n{bodies[2]}", "s"),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame([*rows, (2, None, None), (3, "", "s")], DOCUMENT_SCHEMA)
    )
    filtered_df = apply_quality_rules(docs_df, MAX_TWO_DOCUMENTS_PER_LINE)
    assert filtered_df.dtypes == docs_df.dtypes
    expected = [(1, bodies[0]), (1, bodies[0]), (1, bodies[1]), (None, bodies[2])]
    assert Counter(map(tuple, filtered_df.collect())) == Counter(
        (*row, "s", *CONFLICTING_COLUMNS) for row in expected
    )


def test_handles_empty_input(spark):
    assert evaluate_documents(documents(spark, [])).collect() == []
