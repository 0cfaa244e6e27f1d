"""Quality rules: repetition inside a document, and boilerplate lines across a host's documents.

Everything is a built-in function. Texts are read once and reduced to counts and line hashes;
only those are shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from geospend.frames import (
    broadcast_if_small,
    let,
    prepare_for_skew_join,
    with_columns_once,
)
from geospend.llm.documents import WORD_PATTERN, document_key, text_or_empty
from geospend.workspace import materialize, store

_SYMBOL = "[#*$%&|<>]"
# Every run of digits and white space, unless it is a single space already.
_FILLER = r"[\x20\x09-\x0D0-9]{2,}|[\x09-\x0D0-9]"
_WHITE_SPACE = r"[\x20\x09-\x0D]+"
_WINDOW_WORDS = 5

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """The limits that a document has to meet.

    It fails the base rules with fewer than ``min_words``, or with more than ``max_repeat_percent``
    of them in five-word windows that it repeats. A line is boilerplate if it occurs in more than
    ``max_line_documents`` documents of a host, and in more than ``max_line_share`` of them. A
    document is depleted if without such lines it has fewer than ``min_words``, or less than
    ``min_remaining_share`` of its words.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_documents: int = 4
    max_line_share: float = 0.001
    min_remaining_share: float = 0.2


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """One row per input row, with its measures and whether it is ``kept``.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` describe the
    whole text and decide ``base_failed``. ``removed_lines`` numbers its boilerplate lines from 0,
    and ``n_removed_words`` decides ``depleted``. A document that fails either way is not kept.

    Lines are compared in lower case, without digits and with white space collapsed. A line without
    any letter keeps its digits, since a table of figures has no other content. Documents with
    one text count once, so neither repeated rows nor mirrored pages make boilerplate. A null text
    has no words and fails; the null host is a host like any other. The work on a text grows as
    ``n log n``. An empty table gives no rows, and other columns are ignored.
    """
    return _verdicts(docs, rules, host).select(
        "key.doc_id",
        *_METRIC_COLUMNS,
        "base_failed",
        "kept",
        "depleted",
        "n_removed_words",
        "removed_lines",
    )


def remove_boilerplate(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """The rows that :func:`judge_quality` keeps, with the boilerplate lines cut from ``text``."""
    changes = _verdicts(docs, rules, host).filter("NOT kept OR n_removed_words > 0")
    changes = changes.select("key", "host", "kept", "removed_lines").distinct()
    rows = docs.select(document_key(), _host_hash(host), struct("*").alias("row"))
    lines = split("row.text", "\n")
    numbers = array_except(sequence(lit(0), size(lines) - 1), "removed_lines")
    remaining = let(lines, lambda every: transform(numbers, lambda at: every[at]))
    text = when(isnull("kept"), col("row.text")).otherwise(array_join(remaining, "\n"))
    return (
        rows.join(prepare_for_skew_join(changes), ["key", "host"], "left")
        .filter("coalesce(kept, true)")
        .select(col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def text_metrics(text: Column) -> Column:
    """A struct of the five counts that :func:`judge_quality` reports for a text."""
    worded_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def counts(words: Column) -> Column:
        values = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit(_SYMBOL)),
            let(worded_lines, _count_duplicates),
            _count_repeated_words(words),
        )
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(_METRIC_COLUMNS, values)
            )
        )

    return let(regexp_extract_all(text, lit(WORD_PATTERN), 0), counts)


def _verdicts(docs: DataFrame, rules: QualityRules, host: str) -> DataFrame:
    texts = docs.select(document_key(), _host_hash(host), text_or_empty())
    measured = with_columns_once(texts, {"measures": text_metrics(col("text"))}).select(
        monotonically_increasing_id().alias("row_id"),
        "key",
        "host",
        "measures.*",
        _extract_lines(),
    )
    measured = store(measured, "quality")

    lines = measured.select("row_id", inline("lines"))
    removed = (
        lines.join(
            broadcast_if_small(_find_boilerplate_lines(measured, rules)),
            "digest",
            "left_semi",
        )
        .groupBy("row_id")
        .agg(
            sort_array(collect_list("number")).alias("numbers"),
            F.sum("words").alias("words"),
        )
    )
    words = col("n_words")
    lost = coalesce("words", lit(0))
    repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * words
    least = greatest(lit(rules.min_words), words * rules.min_remaining_share)
    judged = measured.join(removed, "row_id", "left").withColumns(
        {
            "base_failed": (words < rules.min_words) | repetitive,
            "depleted": (lost > 0) & (words - lost < least),
            "n_removed_words": lost,
            "removed_lines": coalesce("numbers", array()),
        }
    )
    return judged.withColumn("kept", expr("NOT base_failed AND NOT depleted"))


def _find_boilerplate_lines(measured: DataFrame, rules: QualityRules) -> DataFrame:
    """The digests of the lines that are too frequent in their host."""
    texts = measured.select(
        "host", "key.version", array_distinct("lines.digest").alias("lines")
    )
    texts = texts.distinct()
    hosts = texts.groupBy("host").agg(count("*").alias("host_documents"))
    counted = texts.select("host", explode("lines").alias("digest")).groupBy(
        "host", "digest"
    )
    frequent = counted.count().filter(col("count") > rules.max_line_documents)
    over_share = col("count") > col("host_documents") * rules.max_line_share
    return materialize(
        frequent.join(prepare_for_skew_join(hosts), "host")
        .filter(over_share)
        .select("digest")
    )


def _host_hash(column: str) -> Column:
    return xxhash64(column).alias("host")


def _extract_lines() -> Column:
    """The ``number``, ``words`` and host-specific ``digest`` of each line that has a word."""

    def described(line: Column, number: Column) -> Column:
        worded = regexp_replace(lower(line), _FILLER, " ")
        figures = regexp_replace(line, _WHITE_SPACE, " ")
        normalised = trim(when(line.rlike(r"\p{L}"), worded).otherwise(figures))
        return struct(
            number.alias("number"),
            regexp_count(line, lit(WORD_PATTERN)).alias("words"),
            xxhash64("host", normalised).alias("digest"),
        )

    lines = transform(split("text", "\n"), described)
    return F.filter(lines, lambda line: line.words > 0).alias("lines")


def _count_duplicates(values: Column) -> Column:
    """How many elements equal an earlier one."""
    return size(values) - size(array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice or more."""
    starts = sequence(lit(1), size(words) - _WINDOW_WORDS + 1)

    def window(start: Column) -> Column:
        return F.slice(words, start, _WINDOW_WORDS)

    def placed(start: Column) -> Column:
        return struct(
            array_join(window(start), " ").alias("text"), start.alias("start")
        )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            before = get(ordered, at - 1)
            after = get(ordered, at + 1)
            return (entry.text == before.text) | (entry.text == after.text)

        return sort_array(F.filter(ordered, has_twin).start)

    def covered(found: Column) -> Column:
        def fresh(start: Column, at: Column) -> Column:
            return F.least(start - get(found, at - 1), lit(_WINDOW_WORDS))

        return aggregate(
            transform(found, fresh), lit(0), lambda total, more: total + more
        )

    # Most texts repeat nothing, which the windows' hashes show without sorting.
    hashes = transform(starts, lambda start: xxhash64(window(start)))
    exact = let(let(sort_array(transform(starts, placed)), repeated_starts), covered)
    return (
        when(size(words) <= _WINDOW_WORDS, 0)
        .when(let(hashes, _count_duplicates) == 0, 0)
        .otherwise(exact)
    )
