"""Tests for repetition metrics and boilerplate line removal."""

import random
import re
from collections import Counter

from geospend.llm.quality import QualityRules, evaluate_quality, remove_boilerplate
from tests.llm.corpus import documents, edge_case_rows, random_prose, count_by


def reference_metrics(text: str | None) -> tuple:
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    ngrams = list(zip(*(words[offset:] for offset in range(5))))
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        len(b"".join(words).decode()),
        sum(byte in b"#*$%&|<>" for byte in data),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_metrics_match_reference_on_edge_case_and_repetitive_rows(spark):
    rng = random.Random(0)
    parts = ["a ", "b ", "a\n", "é|\t", "\n", "😀\x0b"]
    rows = edge_case_rows() + [
        (10 + n, "".join(rng.choices(parts, k=n)), "c") for n in range(120)
    ]
    rows.append((200, "again and " * 20_000, "c"))
    quality_df = evaluate_quality(documents(spark, rows, clashing=True))
    expected = Counter((doc_id, *reference_metrics(text)) for doc_id, text, _ in rows)
    assert count_by(quality_df, *quality_df.columns[:7]) == expected
    assert quality_df.filter("kept AND base_failed").isEmpty()


def test_removes_boilerplate_per_host_and_drops_mostly_boilerplate_documents(spark):
    format_footer = "Page {} of our site,  all rights are reserved by its owners".format
    rows = [(n, f"{random_prose(n, 30)}\n{format_footer(n)}", "shop") for n in range(4)]
    rows.append((4, f"{format_footer(12).upper()}\n\nonly three words", "shop"))
    rows.append((5, f"{format_footer(1)}\nonly three words", "blog"))
    rows += [(n, random_prose(99, 30), "mirror") for n in range(6, 16)]
    docs_df = documents(spark, rows, clashing=True)

    quality_by_id = {row.doc_id: row for row in evaluate_quality(docs_df).collect()}
    assert [quality_by_id[n].removed_lines for n in range(7)] == [[1]] * 4 + [
        [0],
        [],
        [],
    ]
    assert [
        (row.doc_id, row.depleted) for row in quality_by_id.values() if not row.kept
    ] == [(4, True)]

    cleaned_df = remove_boilerplate(docs_df)
    assert cleaned_df.columns == docs_df.columns
    expected = [(n, random_prose(n, 30)) for n in range(4)] + [
        row[:2] for row in rows[5:]
    ]
    assert count_by(cleaned_df, "doc_id", "text") == Counter(expected)


def test_boilerplate_line_must_exceed_count_and_share_thresholds(spark):
    rows = [
        (n, random_prose(n, 20) + "\nshared line" * (n < 5), None) for n in range(20)
    ]
    for max_share, expected_count in ((0.2, 5), (0.25, 0)):
        quality_df = evaluate_quality(
            documents(spark, rows), QualityRules(max_line_share=max_share)
        )
        assert quality_df.filter("n_removed_words = 2").count() == expected_count


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_line_removal_matches_reference_and_preserves_numeric_tables(spark):
    def normalise_line(line: str) -> str:
        has_letter = any(map(str.isalpha, line))
        return " ".join(
            (re.sub("[0-9]", " ", line.lower()) if has_letter else line).split()
        )

    rng = random.Random(0)
    templates = [
        "Page {} of 9",
        "HOME  about",
        "home\tAbout {}",
        "{}",
        "{} . {}",
        "",
        "rare {} line",
    ]
    rows = [(0, "\n".join(f"{n} {n + 1} {n * n}" for n in range(100, 120)), "a")]
    for doc_id in range(1, 40):
        lines = [
            template.format(*rng.choices(range(4), k=2))
            for template in rng.sample(templates, 3)
        ]
        rows.append(
            (
                doc_id,
                "\n".join([random_prose(doc_id, 20), *lines]),
                rng.choice(["a", "b", None]),
            )
        )

    line_counts = Counter(
        (h, x)
        for _, text, h in rows
        for x in set(map(normalise_line, text.split("\n")))
    )
    expected = {
        doc_id: [
            n
            for n, x in enumerate(text.split("\n"))
            if x and line_counts[host, normalise_line(x)] > 4
        ]
        for doc_id, text, host in rows
    }
    quality_by_id = {
        row.doc_id: row for row in evaluate_quality(documents(spark, rows)).collect()
    }
    assert {
        doc_id: sorted(row.removed_lines) for doc_id, row in quality_by_id.items()
    } == expected
    assert quality_by_id[0].kept and any(expected.values())
