"""Test line-level text cleaning against handwritten examples and reference SQL."""

from __future__ import annotations

from random import Random

from tallyhouse.llm import queries, sql
from tallyhouse.llm.line_rules import apply_line_rules, failed_rule
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    create_corpus_df,
    generate_text,
    write_corpus,
)
from tests.rows import create_df, get_physical_plan, values


def test_reports_failed_rule_for_each_line(spark):
    expected_rules = {
        "The river rose in May.": None,
        "She asked, “Why?” and left 10.0.0.1": None,
        f"Either a | b or c | d, {generate_text(1, 20)}": None,
        "": None,
        "Home | News | Sport | Contact.": "navigation",
        "Read more...": "navigation",
        "This site uses cookies.": "boilerplate",
        "blue red green": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "win$$$ big### today.": "punctuation",
    }
    lines_df = create_df(spark, "line string", *zip(expected_rules))
    assert (
        dict(values(lines_df.withColumn("rule", failed_rule(lines_df.line))))
        == expected_rules
    )


def test_removes_failing_lines_and_rejects_documents_with_most_text_removed(spark):
    body = generate_text(1, 40)
    menu = "Home | News | Sport"
    rows = [
        (1, f"{menu}\nTitle.\n\n{body}\n\n\r\nTitle."),
        (2, "One good line.\n" + generate_text(2, 40).replace(" ", " | ")),
        (3, "again and " * 30 + "again."),
        (None, None),
        (None, None),
    ]
    result_df = apply_line_rules(create_corpus_df(spark, rows))
    assert values(
        result_df, "doc_id", "kept", "reason", "n_removed_lines", "clean_text"
    ) == [
        *[(None, False, "too_short", 0, "")] * 2,
        (1, True, None, 2, f"Title.\n\n{body}\n\n\r"),
        (2, False, "lost_too_much", 1, "One good line."),
        (3, False, "repetitive", 0, rows[2][1]),
    ]
    assert result_df.first()["a.b"] == "extra"


def test_length_and_repetition_threshold_boundaries(spark):
    repeated_text = f"{generate_text(1, 15)} between {generate_text(1, 15)}"
    texts = [
        generate_text(2, 19),
        generate_text(2, 20),
        f"{repeated_text} {generate_text(3, 68)}",
        f"{repeated_text} {generate_text(3, 69)}",
    ]
    result_df = apply_line_rules(create_corpus_df(spark, list(enumerate(texts))))
    expected = [(19, 0, True), (20, 0, False), (99, 30, True), (100, 30, False)]
    assert values(result_df, "n_words", "n_repeat_words", "base_failed") == expected


def test_metrics_cover_entire_long_multiline_text(spark):
    text = generate_text(1, 200_000).replace(". ", ".\n")
    result_df = apply_line_rules(
        create_corpus_df(spark, [(1, f"{text}\n{generate_text(1, 9)}")])
    ).filter("kept")
    assert values(result_df, "n_words", "n_dup_lines", "n_repeat_words") == [
        (200_009, 1, 18)
    ]


def test_metrics_match_sql_on_edge_cases_and_sample(spark, small_dir, tmp_path):
    rng = Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "a\n", "é#\t", "\r"], k=size)) for size in range(80)
    ]
    for corpus_dir in (
        write_corpus(tmp_path, [*EDGE_CASE_TEXTS, *random_texts]),
        small_dir,
    ):
        result_df = queries.line_rule_verdicts(spark, corpus_dir)
        assert_matches_sql(result_df, sql.TEXT_MEASURES, corpus_dir)
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Python", "Arrow", "Exchange")
    )
