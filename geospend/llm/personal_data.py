"""Finding personal data by weak supervision, in built-in functions only.

Patterns propose spans. A regex, a gazetteer and a context labeler vote on each; expectation-
maximisation learns from their agreements how far each can be trusted for each kind; and the
resulting soft labels train a span classifier, which is applied as a column expression. It also
learns the surroundings and shapes of accepted spans, and so finds some on which no labeler votes.
Texts are never shuffled, only the candidate spans.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    element_at,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    left,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from geospend.frames import (
    let,
    force_sort_merge_join,
    prepare_for_skew_join,
    with_columns_once,
)
from geospend.llm.documents import document_key, pack_keyed_rows, select_keyed_texts
from geospend.llm.span_classifier import Likeness, Logistic, hash_features
from geospend.llm.span_kinds import KINDS, SpanKind
from geospend.llm.weak_supervision import estimate_accuracies, compute_posteriors
from geospend.workspace import materialize

LABELERS = ("regex", "gazetteer", "context")
BASE_KINDS = tuple(kind.name for kind in KINDS if kind.base)

_CONTEXT_CHARACTERS = 40
# The soft label of a candidate on which no labeler has an opinion.
_NO_VOTE_LABEL = 0.1
# The share of personal data that the labelers are taken to accept. With less, more spans are added.
_COVERAGE = 0.5


@dataclass(frozen=True)
class SpanModel:
    """Each kind's labeler ``accuracies``, and the classifiers of spans with and without votes."""

    accuracies: dict[str, dict[str, float]]
    voted: Logistic
    unvoted: Likeness

    def with_confidence(
        self, candidates: DataFrame, coverage: float = _COVERAGE
    ) -> DataFrame:
        """Add to :func:`candidate_spans` of any corpus the ``confidence`` that each is personal."""
        judged = self.unvoted.with_overlooked(
            _with_soft_labels(candidates, self.voted), coverage
        )
        confidence = when(_has_votes(), col("label")).otherwise(col("overlooked"))
        return judged.select(*candidates.columns, confidence.alias("confidence"))


def find_personal_data(docs: DataFrame, min_confidence: float = 0.6) -> DataFrame:
    """One row per input row: ``doc_id`` and its ``spans``, ordered by start and then by kind.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a
    ``confidence``. Well-formed e-mail and IP addresses, card and phone numbers are always
    reported. Other kinds are added where the classifier reaches ``min_confidence`` and no such
    span is overlapped.

    A null or empty text has no spans, and the search is linear in a text's length. Ids may be null
    or shared; repeated rows each get the spans, and count once in training. An empty table gives
    no rows, and other columns are ignored.
    """
    found = docs.select(document_key()).join(
        _collect_document_spans(docs, min_confidence), "key", "left"
    )
    shown = ("kind", "start", "end", "confidence")
    spans = transform(
        "spans", lambda span: struct(*(span[name].alias(name) for name in shown))
    )
    return found.select("key.doc_id", coalesce(spans, array()).alias("spans"))


def redact_personal_data(docs: DataFrame, min_confidence: float = 0.6) -> DataFrame:
    """``docs`` with every span of :func:`find_personal_data` replaced by its kind in brackets."""
    spans = col("spans")

    def redacted(data: Column) -> Column:
        def up_to(span: Column, place: Column) -> Column:
            done = coalesce(get(spans, place - 1).reach, lit(0))
            before = substring(data, done + 1, greatest(span.byte_start - done, lit(0)))
            return concat(before.cast("string"), lit("["), span.kind, lit("]"))

        rest = substr(data, element_at(spans, -1).reach + 1).cast("string")
        return concat(array_join(transform(spans, up_to), ""), rest)

    text = when(spans.isNotNull(), let(col("row.text").cast("binary"), redacted))
    rows = pack_keyed_rows(docs).join(
        _collect_document_spans(docs, min_confidence), "key", "left"
    )
    rewritten = col("row").withField("text", coalesce(text, "row.text"))
    return rows.select(rewritten.alias("row")).select("row.*")


def find_candidate_spans(docs: DataFrame) -> DataFrame:
    """Every pattern match of each distinct document, with its place, votes, features and traits.

    No built-in tells where a match lies, but splitting at the matches gives the gaps between
    them, and a running sum of both lengths gives the offsets.
    """
    needs = sorted({kind.needs for kind in KINDS})

    def matches(has: Column) -> Column:
        per_kind = (
            when(has[needs.index(kind.needs)], _find_matches(kind)) for kind in KINDS
        )
        return flatten(array_compact(array(*per_kind)))

    every = let(array(*(col("text").rlike(needed) for needed in needs)), matches)
    found = (
        select_keyed_texts(docs)
        .select("key", inline(every))
        .distinct()
        .repartition("key")
    )
    so_far = Window.partitionBy("key", "rank").orderBy("ordinal")
    votes = coalesce(
        *(
            when(found.kind == kind.name, kind.votes(found.match, found.before))
            for kind in KINDS
        )
    )
    placed = with_columns_once(found, {"votes": votes}).withColumns(
        {
            "end": F.sum("advance").over(so_far),
            "byte_end": F.sum("byte_advance").over(so_far),
        }
    )
    traits = hash_features(*map(col, ("kind", "match", "before", "after")))
    return placed.select(
        "key",
        "rank",
        "kind",
        expr("int(end - length(match)) AS start"),
        expr("int(end) AS end"),
        expr("int(byte_end - octet_length(match)) AS byte_start"),
        expr("int(byte_end) AS byte_end"),
        "votes",
        _features().alias("features"),
        when(~col("kind").isin(*BASE_KINDS), traits).alias("traits"),
    )


def fit_span_model(candidates: DataFrame) -> SpanModel:
    """Learn the labelers' accuracies and the classifier from all ``candidates``.

    Only their counts per pattern are collected: at most 27 * 4 * 4 * 2 rows for each kind.
    """
    patterns = sorted(candidates.groupBy("kind", "votes", "features").count().collect())
    kinds = np.array([pattern.kind for pattern in patterns], str)
    votes = np.array([pattern.votes for pattern in patterns], float).reshape(
        -1, len(LABELERS)
    )
    counts = np.array([pattern["count"] for pattern in patterns], float)

    accuracies = {}
    labels = np.full(len(patterns), _NO_VOTE_LABEL)
    for kind in KINDS:
        voted = (kinds == kind.name) & votes.any(axis=1)
        estimate = estimate_accuracies(votes[voted], counts[voted])
        labels[voted] = compute_posteriors(votes[voted], estimate)
        accuracies[kind.name] = dict(zip(LABELERS, estimate.tolist()))

    by_votes = Logistic.fit([pattern.features for pattern in patterns], labels, counts)
    open_kinds = candidates.filter(~col("kind").isin(*BASE_KINDS))
    return SpanModel(
        accuracies, by_votes, Likeness.fit(_with_soft_labels(open_kinds, by_votes))
    )


def _has_votes() -> Column:
    return expr(" OR ".join(f"votes.{labeler} != 0" for labeler in LABELERS))


def _with_soft_labels(candidates: DataFrame, by_votes: Logistic) -> DataFrame:
    """Add ``label``, the degree to which the labelers accept a candidate."""
    label = when(_has_votes(), by_votes.chance(col("features"))).otherwise(0.0)
    return candidates.withColumn("label", label)


def _collect_document_spans(docs: DataFrame, min_confidence: float) -> DataFrame:
    """``key`` and ``spans`` of the documents that have any."""
    candidates = materialize(find_candidate_spans(docs))
    of_base_kind = col("kind").isin(*BASE_KINDS)
    possible = candidates.filter(~of_base_kind | (col("votes.regex") > 0))
    judged = fit_span_model(candidates).with_confidence(possible)
    judged = with_columns_once(judged, {"confidence": col("confidence")})
    accepted = judged.filter(of_base_kind | (col("confidence") >= min_confidence))

    in_order = Window.partitionBy("key").orderBy("start", "rank")
    backwards = Window.partitionBy("key").orderBy(desc("start"), desc("rank"))
    base_before = F.max(when(of_base_kind, col("end"))).over(in_order) > col("start")
    base_after = F.min(when(of_base_kind, col("start"))).over(backwards) < col("end")
    covered = ~of_base_kind & coalesce(base_before | base_after, lit(False))
    spans = accepted.withColumn("covered", covered).filter("NOT covered")
    spans = spans.withColumn("reach", F.max("byte_end").over(in_order))
    span = struct("start", "rank", "kind", "end", "confidence", "byte_start", "reach")
    lists = spans.groupBy("key").agg(sort_array(collect_list(span)).alias("spans"))
    return force_sort_merge_join(prepare_for_skew_join(lists))


def _find_matches(kind: SpanKind) -> Column:
    """The leftmost, non-overlapping matches of one kind in ``text``; null if there are none."""

    def described(matches: Column, gaps: Column) -> Column:
        return transform(
            matches,
            lambda match, ordinal: struct(
                lit(KINDS.index(kind)).alias("rank"),
                lit(kind.name).alias("kind"),
                ordinal.alias("ordinal"),
                match.alias("match"),
                right(gaps[ordinal], lit(_CONTEXT_CHARACTERS)).alias("before"),
                left(gaps[ordinal + 1], lit(_CONTEXT_CHARACTERS)).alias("after"),
                (F.length(gaps[ordinal]) + F.length(match)).alias("advance"),
                (octet_length(gaps[ordinal]) + octet_length(match)).alias(
                    "byte_advance"
                ),
            ),
        )

    def if_any(matches: Column) -> Column:
        gaps = split("text", kind.pattern)
        return when(
            size(matches) > 0, let(gaps, lambda between: described(matches, between))
        )

    return let(regexp_extract_all("text", lit(kind.pattern), 0), if_any)


def _features() -> Column:
    """The names of a candidate's features: its votes and its looks, each within its kind."""
    length = F.length("match")
    values = {
        "bias": lit(1),
        **{labeler: col("votes")[labeler] for labeler in LABELERS},
        "length": least(floor(length / 12), lit(3)),
        "digits": ceil(3 * regexp_count("match", lit("[0-9]")) / length),
        "assigned": col("before").rlike(r"""[:=]\s*["']?\z"""),
    }
    return array(
        *(
            concat_ws(":", "kind", lit(name), x.cast("string"))
            for name, x in values.items()
        )
    )
