"""A quality classifier with attention pooling over passages, trained on document-level labels.

A document label does not identify which passages are low quality. A few passages of menus or
keyword stuffing can degrade a long text while barely affecting its average features. Each passage
is therefore encoded separately, and gated attention learns passage weights from document labels.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, length, lit, pmod, xxhash64

from geospend.llm.batches import (
    to_binary_array,
    flatten_bytes,
    limit_arrow_batch_size,
    sizes_to_offsets,
    find_runs,
    chunk_texts,
)
from geospend.llm.documents import text_or_empty
from geospend.llm.gated_attention import AttentionNetwork, Bags, pool
from geospend.llm.passage_encoding import PassageEncoder
from geospend.workspace import pickle_module_by_value, store

pickle_module_by_value(__name__)

_PREDICTION_SCHEMA = (
    "score double, n_passages long, focus_byte long, focus_weight double"
)
_TEXT_CHUNK_BYTES = 1 << 19


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and training hyperparameters.

    All labelled texts are used, partitioned into shards of about ``shard_passages`` passages. In
    each of ``passes`` epochs, every shard trains a local copy of the network for at least
    ``min_steps`` steps, and the copies are combined by federated averaging (McMahan et al.,
    AISTATS 2017). ``penalty`` regularises all parameters towards zero and is scaled inversely with
    the number of texts.
    """

    encoder: PassageEncoder = PassageEncoder()
    hidden: int = 32
    gates: int = 16
    shard_passages: int = 100_000
    passes: int = 4
    min_steps: int = 250
    learning_rate: float = 0.02
    penalty: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A passage encoder and the attention network that scores its output."""

    encoder: PassageEncoder
    network: AttentionNetwork

    def judge(self, text: Column) -> Column:
        """Return a prediction struct for non-null text. See :func:`score_quality` for fields."""
        return arrow_udf(self._judge, _PREDICTION_SCHEMA)(text)

    def _judge(self, texts: pa.Array) -> pa.Array:
        partials = [
            self._pool_sections(*chunk)
            for chunk in chunk_texts(texts, _TEXT_CHUNK_BYTES)
        ]
        rows, n_bytes, n_passages, sums, log_totals, max_logits, focus_bytes = map(
            np.concatenate, zip(*partials)
        )
        text_starts, sections_per_text = find_runs(rows)
        pooled = pool(sums, log_totals, sections_per_text)
        top_idx = _argmax_by_group(max_logits, sections_per_text)
        offsets = sizes_to_offsets(n_bytes)
        columns = {
            "score": self.network.classify(pooled.sums),
            "n_passages": np.add.reduceat(n_passages, text_starts),
            "focus_byte": offsets[top_idx]
            - offsets[text_starts]
            + focus_bytes[top_idx],
            "focus_weight": np.exp(max_logits[top_idx] - pooled.log_totals),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def _pool_sections(
        self, rows: np.ndarray, texts: pa.Array
    ) -> tuple[np.ndarray, ...]:
        passages = self.encoder.encode(texts)
        embeddings, logits = self.network.embed(passages.features)
        _, sums, log_totals = pool(embeddings, logits, passages.per_text)
        top_idx = _argmax_by_group(logits, passages.per_text)
        n_bytes = np.diff(flatten_bytes(texts)[1])
        focus = logits[top_idx], passages.first_bytes[top_idx]
        return rows, n_bytes, passages.per_text, sums, log_totals, *focus


def train_quality_model(
    labelled: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model on rows with ``text`` and ``label`` (1 for high quality, 0 for low quality).

    Rows with a null or any other label are ignored, and null text is treated as empty. Texts are
    deduplicated per label. The result depends only on the set of texts and labels, not on row
    order, partitioning or other columns. If either class is missing, training is skipped and every
    text scores ``(n_positive + 1) / (n_texts + 2)``.
    """
    limit_arrow_batch_size(labelled.sparkSession)
    bags = _build_bags(labelled, config.encoder)
    counts = bags.selectExpr(
        "count(*)", "count_if(label = 1)", "sum(n_passages)"
    ).first()
    n_texts, n_positive, n_passages = counts
    network = AttentionNetwork.untrained(
        config.encoder.width,
        config.hidden,
        config.gates,
        (n_positive + 1) / (n_texts + 2),
        config.seed,
    )
    if 0 < n_positive < n_texts:
        n_shards = math.ceil(n_passages / config.shard_passages)
        for epoch in range(config.passes):
            network = _train_averaged_epoch(bags, n_shards, network, config, epoch)
    return QualityModel(config.encoder, network)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, a document-level ``score`` and ``predicted`` (0 or 1) per input row.

    Scores range from 0 to 1, and higher is better. ``n_passages`` is the passage count.
    ``focus_byte`` and ``focus_weight`` are the start offset and weight of the passage with the
    highest attention; ties go to the first passage.

    Null text is treated as empty and scored as a single passage with no words. Long texts are
    encoded in 512 KiB chunks, so a task needs little memory beyond the text itself. All passages
    of a text share one softmax, but repeated phrases are detected only within a chunk. Rows are
    scored independently, so null IDs, duplicates and empty input pass through, and only ``text``
    affects the score.
    """
    limit_arrow_batch_size(docs.sparkSession)
    scored = docs.select("doc_id", model.judge(text_or_empty()).alias("found"))
    predicted = (col("found.score") >= threshold).cast("int")
    return scored.select("doc_id", "found.*", predicted.alias("predicted"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with all columns unchanged."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.filter(model.judge(text_or_empty())["score"] >= threshold)


def _build_bags(labelled: DataFrame, encoder: PassageEncoder) -> DataFrame:
    """Encode each text as a bag of passages, deduplicated on ``label`` and ``features``."""

    def encode(texts: pa.Array) -> pa.Array:
        sizes = np.zeros(len(texts), np.int64)
        features = []
        for rows, chunk in chunk_texts(texts, _TEXT_CHUNK_BYTES):
            passages = encoder.encode(chunk)
            sizes[rows] += passages.per_text * encoder.width
            features.append(passages.features.ravel())
        return to_binary_array(np.concatenate(features), sizes_to_offsets(sizes))

    label = col("label").try_cast("double")
    valid_rows = labelled.filter(label.isin(0, 1))
    examples = valid_rows.select(label.cast("int").alias("label"), text_or_empty())
    bags = examples.select(
        "label", arrow_udf(encode, "binary")("text").alias("features")
    )
    distinct_bags = bags.distinct().withColumn(
        "n_passages", length("features") / encoder.width
    )
    return store(distinct_bags, "passage-bags")


def _train_averaged_epoch(
    bags: DataFrame,
    n_shards: int,
    network: AttentionNetwork,
    config: TrainingConfig,
    epoch: int,
) -> AttentionNetwork:
    """Reshuffle the bags, train one model per shard, and average them weighted by bag count."""
    learning_rate = config.learning_rate * (1 - epoch / config.passes) ** 2
    seed = config.seed + epoch

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("order")
        data, offsets = flatten_bytes(shard["features"].combine_chunks())
        width = config.encoder.width
        shard_bags = Bags(
            data.reshape(-1, width),
            np.diff(offsets) // width,
            shard["label"].to_numpy(),
        )
        penalty = config.penalty / (len(shard) * n_shards)
        params = network.trained(
            shard_bags, config.min_steps, learning_rate, penalty, seed
        ).values
        return pa.table({"bags": [len(shard)], "values": [params]})

    sharded = bags.withColumn("order", xxhash64(lit(seed), "label", "features"))
    sharded = sharded.withColumn("shard", pmod("order", lit(n_shards)).cast("int"))
    shards = sharded.repartitionById(n_shards, "shard").groupBy("shard")
    local_models = shards.applyInArrow(train_shard, "bags long, values array<double>")
    # Sum as decimals so the result does not depend on aggregation order.
    mean = expr(
        "double(sum(CAST(value AS decimal(20, 12)) * bags)) / sum(bags) AS value"
    )
    by_index = local_models.selectExpr(
        "bags", "posexplode(values) AS (place, value)"
    ).groupBy("place")
    params = by_index.agg(mean).toArrow().sort_by("place")["value"].to_numpy()
    return AttentionNetwork(params, network.shapes)


def _argmax_by_group(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum in each consecutive group of the given sizes."""
    starts = sizes_to_offsets(sizes)[:-1]
    max_indices = np.flatnonzero(
        values == np.repeat(np.maximum.reduceat(values, starts), sizes)
    )
    return max_indices[np.searchsorted(max_indices, starts)]
