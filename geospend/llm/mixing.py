"""Mix sources to target weights by upsampling and downsampling documents."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    expr,
    get,
    isnull,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    row_number,
    spark_partition_id,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from geospend.frames import broadcast_if_small, join_null_safe, force_sort_merge_join
from geospend.llm.documents import WORD_PATTERN, text_or_empty
from geospend.workspace import materialize, store


@dataclass(frozen=True)
class MixtureConfig:
    """Settings that determine how many words to sample from each source.

    A total of ``budget`` times the corpus word count is allocated in proportion to ``weights``.
    Each source's sampling rate is capped at ``max_rate``, and any shortfall is redistributed to
    the other sources. Weights are either a mapping by source name, where unlisted sources get
    zero, or a sequence that is cycled over the sources in code point order, nulls last.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    budget: float = 1.5
    max_rate: float = 2.0
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_rate) < 0:
            raise ValueError(
                "a mixture needs weights, and none of its numbers may be negative"
            )


def plan_mixture(docs: DataFrame, config: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Return the sampling plan for :func:`mix_sources`, with one row per input row.

    Columns are ``doc_id``, ``size`` (word count), the source's ``source_size`` and ``target``,
    ``taken`` (words sampled from the row), ``source``, ``rate`` and ``copies``. A null text has
    zero words, and a null source is treated as a separate source. A source with no words has
    rate 0. Duplicate rows are counted and sampled independently. Empty input returns no rows;
    other columns are ignored.
    """
    doc_sizes = materialize(
        docs.select("doc_id", "source", _word_count(), _identity_hash(config))
    )
    return _with_copy_counts(doc_sizes, doc_sizes, config).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "rate",
        "copies",
    )


def mix_sources(docs: DataFrame, config: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Resample the corpus according to :func:`plan_mixture`, preserving all columns.

    Each row is emitted ``floor(rate)`` times, plus once more with probability equal to the rate's
    fractional part. Sampling hashes the seed, ID, text, source and the row's index among duplicates
    of those values, so it is deterministic across reruns and task retries. Texts are scanned
    twice, and shuffled only to index those duplicates.
    """
    doc_sizes = materialize(
        docs.select("source", _word_count(), _identity_hash(config))
    )
    packed = docs.select("source", _identity_hash(config), struct("*").alias("row"))
    with_copies = _with_copy_counts(packed, doc_sizes, config)
    return with_copies.selectExpr(
        "row", "explode(array_repeat(0, int(copies)))"
    ).select("row.*")


def compute_sampling_rates(
    doc_sizes: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Compute ``source_size``, ``weight``, ``target`` and ``rate`` per ``source`` from ``size``.

    Each target is ``min(cap, words_per_weight * weight)``, with ``words_per_weight`` chosen to use
    the full budget. Sources are never collected to a single node, so this scales to
    high-cardinality sources such as the hosts of a web crawl.
    """
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = col("weight")
    cap = when(weight > 0, col("source_size") * float(config.max_rate)).otherwise(0.0)
    sources = store(
        _with_weights(sources, config.weights).withColumn("cap", cap), "sources"
    )
    target = least("cap", weight * _solve_words_per_weight(sources, config.budget))
    rates = sources.select("source", "source_size", "weight", target.alias("target"))
    return rates.selectExpr("*", "coalesce(try_divide(target, source_size), 0) AS rate")


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Solve for the words per unit weight that exhaust the budget or cap every source.

    Each iteration redistributes the remaining budget across the uncapped sources. This is Newton's
    method on a concave, piecewise linear function, and converges exactly in a few iterations.
    """
    estimate = 0.0
    while True:
        is_capped = col("cap") <= col("weight") * estimate
        capped_words = F.sum(when(is_capped, col("cap")).otherwise(0.0))
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        words_per_weight = (
            F.sum("source_size") * float(budget) - capped_words
        ) / uncapped_weight
        next_estimate = sources.select(words_per_weight).first()[0]
        if next_estimate is None or next_estimate <= estimate:
            return estimate
        estimate = next_estimate


def _with_copy_counts(
    df: DataFrame, doc_sizes: DataFrame, config: MixtureConfig
) -> DataFrame:
    rates = broadcast_if_small(compute_sampling_rates(doc_sizes, config))
    joined = join_null_safe(
        _with_occurrence_index(df, doc_sizes), rates, ["source"], "left"
    )
    uniform = f"shiftrightunsigned(xxhash64(identity, occurrence), 11) / {1 << 53}"
    return joined.withColumn(
        "copies", expr(f"floor(rate) + int({uniform} < rate - floor(rate))")
    )


def _with_occurrence_index(df: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    """Add a zero-based index per ``identity``, using per-partition row numbers and offsets."""
    duplicate_ids = materialize(
        doc_sizes.groupBy("identity").count().filter("count > 1").select("identity")
    )
    first_index = lit(0).cast("long")
    if duplicate_ids.isEmpty():
        return df.withColumn("occurrence", first_index)
    duplicate_ids = broadcast_if_small(duplicate_ids)
    group_keys = ["identity", "part"]
    duplicates = df.join(duplicate_ids, "identity", "left_semi").withColumn(
        "part", spark_partition_id()
    )
    duplicates = materialize(duplicates)
    running_count = F.sum("count").over(Window.partitionBy("identity").orderBy("part"))
    offsets = (
        duplicates.groupBy(*group_keys)
        .count()
        .select(*group_keys, running_count.alias("so_far"))
    )
    row_num = row_number().over(Window.partitionBy(*group_keys).orderBy("part"))
    indexed = duplicates.join(force_sort_merge_join(offsets), group_keys)
    indexed = indexed.withColumn("occurrence", col("so_far") - row_num).drop(
        "part", "so_far"
    )
    unique = df.join(duplicate_ids, "identity", "left_anti").withColumn(
        "occurrence", first_index
    )
    return unique.unionByName(indexed)


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        named_weights = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        weight_map = map_from_arrays(
            lit(list(named_weights)).cast("array<string>"),
            lit(list(named_weights.values())),
        )
        lookup = coalesce(try_element_at(weight_map, "source"), lit(0.0))
        weight = when(isnull("source"), float(weights.get(None, 0))).otherwise(lookup)
        return sources.withColumn("weight", weight)
    pattern = lit([float(weight) for weight in weights])
    return _with_source_index(sources).withColumn(
        "weight", get(pattern, col("place") % len(weights))
    )


def _with_source_index(sources: DataFrame) -> DataFrame:
    """Add ``place``, a zero-based index in code point order, using range partition offsets."""
    order = asc_nulls_last("source")
    partitioned = sources.repartitionByRange(order).withColumn(
        "range", spark_partition_id()
    )
    partitioned = store(partitioned, "source-ranges")
    offset = F.sum("count").over(Window.orderBy("range")) - col("count")
    offsets = (
        partitioned.groupBy("range").count().select("range", offset.alias("before"))
    )
    local_index = row_number().over(Window.partitionBy("range").orderBy(order)) - 1
    # Safe to broadcast: there is only one offset per partition.
    return partitioned.join(broadcast(offsets), "range").withColumn(
        "place", col("before") + local_index
    )


def _word_count() -> Column:
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")


def _identity_hash(config: MixtureConfig) -> Column:
    return xxhash64(lit(config.seed), "doc_id", text_or_empty(), "source").alias(
        "identity"
    )
