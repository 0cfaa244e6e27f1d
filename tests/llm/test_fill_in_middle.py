"""Tests that fill-in-the-middle matches a reference implementation and round-trips."""

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from geospend.llm.fill_in_middle import (
    CHARACTER_PATTERN,
    LINE_PATTERN,
    WORD_PATTERN,
    InfillingConfig,
    fill_in_middle,
    restore_text,
)
from tests.comparison import executed_plan
from tests.llm.corpus import documents, edge_case_rows, random_prose, count_by

COLUMNS = ("doc_id", "n", "form", "prefix_chars", "middle_chars", "text")


def reference_infill(
    doc_id: int | None, text: str | None, infilling: InfillingConfig
) -> tuple:
    text = text or ""
    units = re.findall(f"{infilling.unit}|(?s:.)", text)
    hash_key = f"{infilling.seed}:{'' if doc_id is None else doc_id}"
    digest = hashlib.sha256(hash_key.encode()).hexdigest()
    draws = [int(digest[offset : offset + 8], 16) for offset in (0, 8, 16, 24)]
    has_sentinel = any(sentinel in text for sentinel in infilling.marks)
    if not text or has_sentinel or draws[2] % 100 >= infilling.percent:
        return doc_id, len(units), "plain", None, None, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    parts = [
        sentinel + part
        for sentinel, part in zip(infilling.marks, (prefix, suffix, middle))
    ]
    form = "spm" if draws[3] % 100 < infilling.suffix_first_percent else "psm"
    output = "".join(parts["psm".index(letter)] for letter in form)
    return doc_id, len(units), form, len(prefix), len(middle), output


def infill_edge_case_rows() -> list[tuple]:
    texts = [
        "\n",
        "\n\n\n",
        "a\r\nb\rc",
        "😀\n𝒳\né\n",
        "has <M> inside\n",
        "<\nP>\n<S\n<M\n>",
        "<P",
    ]
    multiline_texts = [
        random_prose(seed, 30).replace(" ", "\n", seed % 20) for seed in range(100)
    ]
    return edge_case_rows() + list(enumerate(texts * 8 + multiline_texts, start=-20))


@pytest.mark.parametrize(
    "infilling",
    [
        InfillingConfig(LINE_PATTERN, percent=100, seed=7),
        InfillingConfig(WORD_PATTERN, 60, 10, "[before]", "[after]", "[gap]"),
        InfillingConfig(CHARACTER_PATTERN, percent=100),
        InfillingConfig("[a-z]+", percent=100),
    ],
)
def test_matches_reference_and_round_trips(spark, infilling):
    rows = infill_edge_case_rows()
    infilled = fill_in_middle(documents(spark, rows, clashing=True), infilling)
    assert count_by(infilled, *COLUMNS) == Counter(
        reference_infill(*row[:2], infilling) for row in rows
    )
    assert set(count_by(infilled, "form")) == {("plain",), ("psm",), ("spm",)}

    restored = infilled.withColumn(
        "text", restore_text(col("text"), col("form"), infilling)
    )
    assert count_by(restored, "doc_id", "text") == Counter(
        (row[0], row[1] or "") for row in rows
    )


def test_handles_text_with_millions_of_lines(spark):
    infilling = InfillingConfig(percent=100)
    text = "a line\n" * 3_500_000
    infilled = fill_in_middle(documents(spark, [(0, text)]), infilling)
    assert tuple(infilled.select(*COLUMNS).first()) == reference_infill(
        0, text, infilling
    )


def test_replaces_invalid_utf8_bytes(spark):
    # The malformed text is synthetic test data.
    docs = spark.sql("SELECT 1L AS doc_id, string(X'61FF0A62') AS text")
    assert count_by(fill_in_middle(docs, InfillingConfig(percent=0)), "n", "text") == {
        (2, "a�\nb"): 1
    }


def test_empty_input_returns_no_rows_and_plan_has_no_shuffle(spark):
    assert fill_in_middle(documents(spark, [])).collect() == []
    plan = executed_plan(fill_in_middle(documents(spark, [(1, "a")])))
    assert "Exchange" not in plan
    assert len(re.findall(r"\) ArrowEvalPython", plan)) == 1


@pytest.mark.parametrize(
    "settings",
    [
        {"unit": "a*"},
        {"prefix_mark": "<M>"},
        {"prefix_mark": "|P|"},
        {"prefix_mark": ""},
    ],
)
def test_rejects_settings_that_cannot_round_trip(settings):
    with pytest.raises(ValueError):
        InfillingConfig(**settings)
