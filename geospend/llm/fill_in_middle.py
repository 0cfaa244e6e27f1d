"""Fill-in-the-middle (FIM) transformation for training infilling models (Bavarian et al., 2022).

A text is split at two boundaries between units, such as lines, and the middle is moved to the end.
A single full match of the repeated unit pattern finds all boundaries, because the ``regex``
library keeps every capture of a repeated group. The UDF returns only three integers; sampling,
reordering and restoring use built-in expressions. No shuffle is needed.
"""

import itertools
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    concat_ws,
    conv,
    expr,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    substring_index,
    when,
)

from geospend.llm.batches import limit_arrow_batch_size
from geospend.llm.documents import text_or_empty
from geospend.workspace import pickle_module_by_value

pickle_module_by_value(__name__)

LINE_PATTERN = r"[^\n]*\n|[^\n]+"
WORD_PATTERN = r"\S+\s*|\s+"
CHARACTER_PATTERN = r"(?s:.)"

_SPLIT_POINTS_TYPE = pa.struct(
    {"n": pa.int64(), "first": pa.int64(), "second": pa.int64()}
)


@dataclass(frozen=True)
class InfillingConfig:
    """Settings for how texts are split and reassembled.

    ``unit`` is a regex matched repeatedly from left to right; a character it does not match becomes
    its own unit. ``percent`` of the texts are transformed, and ``suffix_first_percent`` of those
    start with their suffix. The three marks are the sentinel tokens that precede the parts.
    """

    unit: str = LINE_PATTERN
    percent: int = 50
    suffix_first_percent: int = 50
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"
    seed: int = 0

    def __post_init__(self):
        if regex.fullmatch(self.unit, ""):
            raise ValueError("a unit may not be empty")
        has_nested_marks = any(
            inner in outer for inner, outer in itertools.permutations(self.marks, 2)
        )
        mark_suffixes = [
            mark[start:] for mark in self.marks for start in range(1, len(mark))
        ]
        if has_nested_marks or any(
            mark.startswith(tuple(mark_suffixes)) for mark in self.marks
        ):
            raise ValueError(
                "marks that contain or overlap one another could not be found again"
            )

    @property
    def marks(self) -> tuple[str, str, str]:
        """The prefix, suffix and middle sentinel tokens."""
        return self.prefix_mark, self.suffix_mark, self.middle_mark


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply FIM, returning ``doc_id``, unit count ``n``, ``form`` and new ``text`` per input row.

    The form is ``psm`` (prefix, suffix, middle), ``spm``, or ``plain`` for a text left unchanged
    because it was not sampled, is empty or contains a sentinel token. ``prefix_chars`` and
    ``middle_chars`` count code points and are null for plain rows. Any part may be empty, e.g. the
    middle when both split points coincide. :func:`restore_text` recovers the original.

    Random draws come from the SHA-256 of ``<seed>:<doc_id>``, so output is deterministic across
    reruns, task retries and duplicate rows. Null ids and texts are treated as empty strings, and
    invalid UTF-8 becomes the replacement character. Texts of any length are matched whole, using
    about 70 bytes of task memory per unit. Empty input returns no rows; other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    seed_key = concat_ws("", lit(f"{config.seed}:"), col("doc_id").cast("string"))
    seeded = docs.select(
        "doc_id",
        make_valid_utf8(text_or_empty()).alias("text"),
        sha2(seed_key, 256).alias("digest"),
    )
    split_draw_a, split_draw_b, sample_draw, order_draw = (
        conv(substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    )
    text = col("text")
    is_plain = (text == "") | (sample_draw % 100 >= config.percent)
    for mark in config.marks:
        is_plain |= text.contains(mark)
    is_suffix_first = order_draw % 100 < config.suffix_first_percent
    form = when(is_plain, "plain").when(is_suffix_first, "spm").otherwise("psm")
    split_points = _choose_split_points(config.unit, text, split_draw_a, split_draw_b)

    return seeded.select(
        "doc_id", "text", form.alias("form"), split_points.alias("cuts")
    ).select(
        "doc_id",
        "cuts.n",
        "form",
        expr("if(form = 'plain', NULL, cuts.first) AS prefix_chars"),
        expr("if(form = 'plain', NULL, cuts.second - cuts.first) AS middle_chars"),
        _format_infilled_text(config).alias("text"),
    )


def restore_text(
    text: Column, form: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Recover the original from the ``text`` and ``form`` returned by :func:`fill_in_middle`."""
    prefix_mark, suffix_mark, middle_mark = config.marks

    def extract_between(start_mark: str, end_mark: str) -> Column:
        return substring_index(substring_index(text, end_mark, 1), start_mark, -1)

    middle = substring_index(text, middle_mark, -1)
    psm = concat(
        extract_between(prefix_mark, suffix_mark),
        middle,
        extract_between(suffix_mark, middle_mark),
    )
    spm = concat(
        extract_between(prefix_mark, middle_mark),
        middle,
        extract_between(suffix_mark, prefix_mark),
    )
    return when(form == "psm", psm).when(form == "spm", spm).otherwise(text)


def _choose_split_points(
    unit: str, text: Column, split_draw_a: Column, split_draw_b: Column
) -> Column:
    """Return the unit count ``n`` and the ``first`` and ``second`` split offsets in code points."""
    # A plain quantifier would keep backtracking state per unit and fail at a few million units.
    # Possessive quantifiers discard that state, while the group still keeps all its captures.
    units_pattern = regex.compile(rf"(?:((?:{unit})|(?s:.)){{1,1024}}+)*+")

    def find_split_points(
        content: str, draw_a: int, draw_b: int
    ) -> tuple[int, int, int]:
        ends = units_pattern.fullmatch(content).ends(1)
        first, second = sorted((draw_a % (len(ends) + 1), draw_b % (len(ends) + 1)))
        return (
            len(ends),
            ends[first - 1] if first else 0,
            ends[second - 1] if second else 0,
        )

    def find_split_points_batch(
        texts: pa.Array, draws_a: pa.Array, draws_b: pa.Array
    ) -> pa.Array:
        contents = (value.as_py() for value in texts)
        return pa.array(
            map(find_split_points, contents, draws_a.to_pylist(), draws_b.to_pylist()),
            _SPLIT_POINTS_TYPE,
        )

    return arrow_udf(find_split_points_batch, "n long, first long, second long")(
        text, split_draw_a, split_draw_b
    )


def _format_infilled_text(config: InfillingConfig) -> Column:
    prefix = lit(config.prefix_mark), expr("left(text, cuts.first)")
    suffix = lit(config.suffix_mark), expr("substr(text, cuts.second + 1)")
    middle_text = expr("substr(text, cuts.first + 1, cuts.second - cuts.first)")
    middle = (lit(config.middle_mark), middle_text)
    form = col("form")
    return (
        when(form == "psm", concat(*prefix, *suffix, *middle))
        .when(form == "spm", concat(*suffix, *prefix, *middle))
        .otherwise(col("text"))
    )
