"""Exact set-similarity join on vendor names, using prefix filtering to avoid comparing all pairs.

Similarity is the Jaccard index of two names' trigrams. With each name's trigrams sorted by
ascending frequency, two similar names must have overlapping prefixes (Xiao et al., WWW 2008).
Joining on *pairs* of prefix trigrams (Wang, Li and Feng, SIGMOD 2012) keeps the candidate set
small even when every individual trigram is common.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, regexp_replace, upper

from geospend.frames import force_sort_merge_join, prepare_for_skew_join
from geospend.workspace import materialize

# Names with more trigrams than this use single-trigram signatures: they have enough rare trigrams,
# and their number of pairs would grow quadratically with their length.
_MAX_PAIR_SIGNATURE_TRIGRAMS = 48


def find_similar_names(transactions: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Return all pairs of vendor names within a state with ``similarity`` >= ``threshold``.

    Names are uppercased and stripped of non-alphanumeric characters before comparison.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    min_jaccard = Fraction(threshold).limit_denominator()
    names = _with_trigrams_by_frequency(_distinct_names(transactions))

    smaller = _smaller_side_signatures(names, min_jaccard)
    larger = _larger_side_signatures(names, min_jaccard)

    min_overlap = _ceil_product_sql(
        "(size + other_size)", min_jaccard / (1 + min_jaccard)
    )
    overlap = "size(array_intersect(trigrams, other_trigrams))"
    similar_pairs = smaller.join(
        force_sort_merge_join(larger), ["signature", "state"]
    ).filter(
        "(size < other_size OR (size = other_size AND name < other))"
        f" AND least(possible, other_possible) >= {min_overlap} AND {overlap} >= {min_overlap}"
    )
    return similar_pairs.selectExpr(
        "state",
        "least(name, other) AS name_a",
        "greatest(name, other) AS name_b",
        f"{overlap} / (size + other_size - {overlap}) AS similarity",
    ).distinct()


def _smaller_side_signatures(names: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Explode each name into ``signature`` join keys for matching names of equal or larger size."""
    min_overlap = _min_overlap_sql("size", min_jaccard)
    uses_pairs = f"size <= {_MAX_PAIR_SIGNATURE_TRIGRAMS} AND {min_overlap} >= 2"
    return names.selectExpr(
        "*",
        f"inline(if({uses_pairs}, {_pair_signatures_sql(min_overlap)}, {_single_signatures_sql(min_overlap)}))",
    )


def _larger_side_signatures(names: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Explode each name into every pair or single ``signature`` that a smaller match may have."""
    min_overlap = min_match_size = _ceil_product_sql("size", min_jaccard)
    needs_pairs = f"{min_match_size} <= {_MAX_PAIR_SIGNATURE_TRIGRAMS}"
    needs_singles = f"size > {_MAX_PAIR_SIGNATURE_TRIGRAMS} OR {_min_overlap_sql(min_match_size, min_jaccard)} < 2"
    signatures = f"""concat(
        if({needs_pairs}, {_pair_signatures_sql(min_overlap)}, array()),
        if({needs_singles}, {_single_signatures_sql(min_overlap)}, array()))
    """
    return names.selectExpr(
        "state",
        "name AS other",
        "trigrams AS other_trigrams",
        "size AS other_size",
        f"inline({signatures}) AS (signature, other_possible)",
    )


def _distinct_names(transactions: DataFrame) -> DataFrame:
    name_variants = transactions.selectExpr(
        "clean_state AS state", "clean_name"
    ).distinct()
    name = regexp_replace(upper("clean_name"), "[^A-Z0-9]", "").alias("name")
    return (
        name_variants.select("state", name)
        .filter("state != '' AND length(name) >= 3")
        .distinct()
    )


def _with_trigrams_by_frequency(names: DataFrame) -> DataFrame:
    """Add each name's distinct ``trigrams`` (base-36 integers, rarest first) and their ``size``."""
    trigram = "int(conv(substr(name, at, 3), 36, 10))"
    trigrams = (
        f"array_distinct(transform(sequence(1, length(name) - 2), at -> {trigram}))"
    )
    name_trigrams = materialize(names).selectExpr(
        "state", "name", f"explode({trigrams}) AS trigram"
    )
    frequencies = name_trigrams.groupBy("trigram").agg(expr("count(*) AS frequency"))
    ordered = (
        name_trigrams.join(prepare_for_skew_join(frequencies), "trigram")
        .groupBy("name", "state")
        .agg(
            expr(
                "sort_array(collect_list(struct(frequency, trigram))).trigram AS trigrams"
            )
        )
    )
    return materialize(ordered.withColumn("size", F.size("trigrams")))


def _single_signatures_sql(min_overlap: str) -> str:
    """Build SQL for one signature per prefix trigram.

    ``possible`` is the upper bound on the overlap if that trigram is the first one shared.
    """
    entry = "named_struct('signature', -1L - trigram, 'possible', size - i)"
    return f"transform(slice(trigrams, 1, size - {min_overlap} + 1), (trigram, i) -> {entry})"


def _pair_signatures_sql(min_overlap: str) -> str:
    """Build SQL like :func:`_single_signatures_sql`, but for the first two shared trigrams."""
    entry = (
        "named_struct('signature', first * 65536L + second, 'possible', size - i + 1)"
    )
    return f"""
        flatten(transform(slice(trigrams, 1, size - {min_overlap} + 2), (second, i) ->
            transform(slice(trigrams, 1, i), first -> {entry})))
    """


def _min_overlap_sql(size: str, min_jaccard: Fraction) -> str:
    """Build SQL for the minimum trigram overlap with a name of equal or larger size."""
    return _ceil_product_sql(size, 2 * min_jaccard / (1 + min_jaccard))


def _ceil_product_sql(count: str, factor: Fraction) -> str:
    """Build SQL for ``ceil(count * factor)``, using integers to avoid floating-point error."""
    numerator, denominator = factor.as_integer_ratio()
    return f"int(({count} * {numerator}L + {denominator - 1}) DIV {denominator})"
