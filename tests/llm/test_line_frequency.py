"""Tests for boilerplate removal and base statistics, using hand-written cases and reference SQL."""

import re
from collections import Counter
from importlib.resources import files

import duckdb

from flagfall.llm import queries
from flagfall.llm.line_frequency import (
    BoilerplateRules,
    evaluate_documents,
    remove_boilerplate,
)
from flagfall.sources.dataset import table_path
from tests.comparison import assert_same_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

RULES = BoilerplateRules(max_documents=2)


def direct_statistics(text):
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_edge_case_statistics_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS, "a a a", "a a a a", "a b c d a b c", "A b c a b c"]
    texts += ["x\n \nx\n \nx \nx\r\n#|"]
    texts += [generate_text(1, 100_000), "again and " * 50_000, "line\n" * 20_000]
    rows = sorted(evaluate_documents(make_documents_df(spark, texts)).collect())
    assert [row[1:6] for row in rows] == list(map(direct_statistics, texts))
    assert [row.doc_id for row in rows if row.kept] == [len(texts) - 3]


def test_removes_frequent_lines_per_host(spark, no_broadcasts):
    bodies = [generate_text(n, 60) for n in range(9)]
    template = generate_text(99, 80)
    rows = [
        (
            0,
            f"Page 1 of the  Shop\n{bodies[0]}\n\nPAGE 1 of the shop",
            "shop",
            f"{bodies[0]}\n",
        ),
        (1, f"page 22 of the shop \n{bodies[1]}", "shop", bodies[1]),
        (None, f"{bodies[2]}\nPage 3 of the shop", "shop", bodies[2]),
        (None, f"{bodies[2]}\nPage 3 of the shop", "shop", bodies[2]),
        # Two documents on another host are within the limit; repeats within a document count once.
        (
            4,
            f"{bodies[4]}\nPage 4 of the shop\nPage 5 of the shop",
            "blog",
            "unchanged",
        ),
        (1, f"page 22 of the shop \n{bodies[1]}", "blog", "unchanged"),
        *[(10 + n, bodies[5], "blog", "unchanged") for n in range(4)],
        *[
            (20 + n, f"{template}\n{generate_text(20 + n, 30)}", None, "depleted")
            for n in range(3)
        ],
        (30, f"{template}\n{bodies[6]}", None, bodies[6]),
    ]
    ids, texts, sources, outcomes = zip(*rows)
    docs = make_documents_df(spark, texts, ids, sources=sources)
    docs = with_conflicting_columns(
        docs, "kept", "findings", "document", "host", "lines"
    )

    cleaned_df = remove_boilerplate(docs, RULES)
    assert cleaned_df.columns == docs.columns
    assert Counter(
        (row.doc_id, row.source, row.text) for row in cleaned_df.collect()
    ) == Counter(
        (doc_id, source, text if outcome == "unchanged" else outcome)
        for doc_id, text, source, outcome in rows
        if outcome != "depleted"
    )
    results = evaluate_documents(docs, RULES).collect()
    assert Counter((r.doc_id, r.depleted, r.base_failed) for r in results) == Counter(
        (doc_id, outcome == "depleted", False) for doc_id, outcome in zip(ids, outcomes)
    )


def test_keeps_lines_below_max_host_share(spark):
    texts = [
        generate_text(n, 60) + "\nshared" * (n < 4) + "\nfooter" * (n < 6)
        for n in range(10)
    ]
    rows = evaluate_documents(
        make_documents_df(spark, texts), BoilerplateRules(2, max_host_share=0.5)
    ).collect()
    assert [row.n_removed_lines for row in sorted(rows)] == [1] * 6 + [0] * 4


def test_template_detection_is_consistent_across_small_and_large_hosts(spark):
    # The passages, notices and menu are synthetic test data.
    menu = "\n".join(generate_text(n, 2) for n in range(100, 140))
    cases = [
        # (shared text, document count, body word count, expected (kept, n_removed_lines))
        (generate_text(1, 80), 6, 10, (False, 1)),
        (generate_text(2, 80), 5, 10, (True, 0)),
        ("All rights reserved.", 6, 60, (True, 1)),
        ("本网站的所有内容均受版权保护，未经书面许可不得转载。", 6, 60, (True, 1)),
        (menu, 101, 10, (False, 40)),
    ]
    doc_specs = [
        (template, num_words, outcome)
        for template, n, num_words, outcome in cases
        for _ in range(n)
    ]
    texts = [
        f"{template}\n{generate_text(n, num_words)}"
        for n, (template, num_words, _) in enumerate(doc_specs, 1000)
    ]
    filler_texts = [
        generate_text(n, 6) + "\nThank you." * (n < 2100) for n in range(2000, 27_000)
    ]
    sources = ["small"] * len(texts) + ["hot"] * (len(texts) + len(filler_texts))

    rows = sorted(
        evaluate_documents(
            make_documents_df(spark, texts * 2 + filler_texts, sources=sources)
        ).collect()
    )
    expected = [outcome for *_, outcome in doc_specs] * 2
    assert [
        (row.kept, row.n_removed_lines) for row in rows[: len(expected)]
    ] == expected
    assert not any(row.n_removed_lines for row in rows[len(expected) :])


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(make_documents_df(spark, [])).collect() == []


def test_quality_verdicts_match_reference_sql(spark, typical_dir):
    sql = files("flagfall.llm").joinpath("sql", "quality_verdicts.sql").read_text()
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(typical_dir, "documents")).create_view(
            "documents"
        )
        expected = connection.sql(sql).to_arrow_table()
    assert_same_table(queries.quality_verdicts(spark, typical_dir).toArrow(), expected)
