"""SentencePiece encoding and decoding using an Aho-Corasick automaton and Viterbi search.

Supports unigram and BPE models and produces the same ids as the SentencePiece library.
Rows are encoded within their input partitions, without a shuffle.
"""

import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from geospend.llm.batches import (
    Batches,
    split_batches,
    to_binary_array,
    flatten_bytes,
    limit_arrow_batch_size,
    to_list_array,
    sizes_to_offsets,
)
from geospend.llm.documents import text_or_empty
from geospend.llm.piece_automaton import NO_PIECE, PieceAutomaton
from geospend.llm.piece_scoring import MergeScoring, UnigramScoring
from geospend.llm.word_cache import WordCache
from geospend.workspace import pickle_module_by_value

pickle_module_by_value(__name__)

# SentencePiece's whitespace marker. It is replaced with a plain space, which takes fewer bytes.
_SPACE_MARK = "▁"


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``ids``, ``n_tokens`` and ``lossless``.

    ``lossless`` is true if the ids decode to the original text; normalization and unknown
    characters can prevent this. Null or empty text produces no ids. Runtime is linear in text
    length, even for a single long word. Rows are independent, so null ids, duplicates and empty
    tables pass through. Other columns are ignored.
    """
    model = load_piece_model(model_file)

    def encode(batches: Batches) -> Batches:
        encode_texts = model.encoder()
        for batch in split_batches(batches, "text"):
            ids = encode_texts(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": ids,
                    "n_tokens": ids.value_lengths().cast(pa.int64()),
                    "lossless": pc.equal(model.decode(ids), batch["text"]),
                }
            )

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), text_or_empty())
    return texts.mapInArrow(
        encode, "doc_id long, ids array<int>, n_tokens long, lossless boolean"
    )


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    A null list decodes to an empty string. Null and out-of-vocabulary ids decode to the unknown
    piece, and each byte piece that is not part of a valid UTF-8 sequence decodes to U+FFFD.
    """
    model = load_piece_model(model_file)

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": model.decode(batch["ids"])}
            )

    limit_arrow_batch_size(encoded.sparkSession)
    ids = coalesce(col("ids").try_cast("array<int>"), array()).alias("ids")
    rows = encoded.select(col("doc_id").cast("long"), ids)
    return rows.mapInArrow(decode, "doc_id long, text string")


class PieceModel:
    """A serializable SentencePiece model for use on executors; see :func:`load_piece_model`."""

    def __init__(
        self,
        scoring: UnigramScoring | MergeScoring,
        surfaces: list[bytes],
        unknown_id: int,
        byte_ids: dict[int, int],
        add_dummy_prefix: bool,
        normalizer: bytes | None,
    ):
        self._scoring = scoring
        self._unknown_id = unknown_id
        self._byte_ids = byte_ids
        self._adds_space = add_dummy_prefix
        self._normalizer = normalizer
        self._surfaces = pa.array(surfaces, pa.binary())
        self._automaton = PieceAutomaton(scoring.pieces, unknown_id, len(surfaces))

        # Allow a word boundary between two characters if their bytes are never adjacent in a piece.
        self._separable = np.ones((256, 256), bool)
        self._separable[:, 0x80:0xC0] = False
        for piece in scoring.pieces:
            piece_bytes = list(piece.encode())
            self._separable[piece_bytes[:-1], piece_bytes[1:]] = False

    def encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """Return a function that encodes non-null texts to ids, caching results per word."""
        cache = WordCache(self._word_starts, self._encode_words)
        processor = self._normalizer and SentencePieceProcessor(
            model_proto=self._normalizer
        )

        def encode(texts: pa.Array) -> pa.ListArray:
            if processor:
                texts = pa.array(
                    [processor.normalize(text) for text in texts.to_pylist()],
                    pa.string(),
                )
            elif self._adds_space:
                prefixed = pc.utf8_replace_slice(texts, 0, 0, " ")
                texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
            ids = cache.encode(pc.replace_substring(texts, _SPACE_MARK, " "))
            return ids if self._byte_ids else self._with_unknowns_fused(ids)

        return encode

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode non-null lists of ids to texts."""
        flat_ids = ids.flatten().fill_null(self._unknown_id).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._surfaces))
        data, offsets = flatten_bytes(
            self._surfaces.take(np.where(in_vocab, flat_ids, self._unknown_id))
        )
        raw_texts = to_binary_array(
            data, offsets[sizes_to_offsets(ids.value_lengths().to_numpy())]
        )
        try:
            texts = raw_texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in raw_texts.to_pylist()
            )
            texts = pa.array([re.sub("[\udc80-\udcff]", "�", text) for text in escaped])
        if not self._adds_space:
            return texts
        return pc.if_else(
            pc.starts_with(texts, " "), pc.utf8_replace_slice(texts, 0, 1, ""), texts
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        is_start = np.zeros(len(data), bool)
        is_start[1:] = self._separable.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        return is_start

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        codepoints = np.frombuffer("".join(words).encode("utf-32-le"), "<i4")
        word_offsets = sizes_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words))
        )
        ids_by_end = self._automaton.segment(codepoints, word_offsets, self._scoring)
        ends = np.flatnonzero(ids_by_end != NO_PIECE)
        ids = ids_by_end[ends].astype(np.int32)
        offsets = np.searchsorted(ends, word_offsets)
        if not self._byte_ids:
            return to_list_array(ids, offsets)

        is_unknown = ids == self._unknown_id
        fallback_bytes = [
            chr(code).encode() for code in codepoints[ends[is_unknown]].tolist()
        ]
        token_counts = np.ones(len(ids), np.int64)
        token_counts[is_unknown] = [len(char_bytes) for char_bytes in fallback_bytes]
        ids = np.repeat(ids, token_counts)
        ids[ids == self._unknown_id] = [
            self._byte_ids[byte] for byte in b"".join(fallback_bytes)
        ]
        return to_list_array(ids, sizes_to_offsets(token_counts)[offsets])

    def _with_unknowns_fused(self, id_lists: pa.ListArray) -> pa.ListArray:
        ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.to_numpy()
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != self._unknown_id) | (ids[:-1] != self._unknown_id)
        keep_mask[offsets] = True
        return to_list_array(ids[keep_mask[:-1]], sizes_to_offsets(keep_mask)[offsets])


def load_piece_model(model_file: str) -> PieceModel:
    """Load a SentencePiece ``.model`` file.

    Raises ``ValueError`` for word or character models, user-defined or unused pieces, and models
    that treat whitespace as a suffix.
    """
    model_bytes = Path(model_file).read_bytes()
    proto = ModelProto.FromString(model_bytes)
    piece_types = ModelProto.SentencePiece
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    if (
        trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or trainer.treat_whitespace_as_suffix
        or any(
            entry.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for entry in proto.pieces
        )
    ):
        raise ValueError(f"{model_file} uses a feature that is not supported")

    vocab = {}
    byte_ids = {}
    unknown_id = 0
    surfaces = [b""] * len(proto.pieces)
    for piece_id, entry in enumerate(proto.pieces):
        if entry.type == piece_types.NORMAL:
            text = entry.piece.replace(_SPACE_MARK, " ")
            vocab[text], surfaces[piece_id] = piece_id, text.encode()
        elif entry.type == piece_types.BYTE:
            byte = int(entry.piece.strip("<>"), 16)
            byte_ids[byte], surfaces[piece_id] = piece_id, bytes([byte])
        elif entry.type == piece_types.UNKNOWN:
            unknown_id, surfaces[piece_id] = piece_id, trainer.unk_surface.encode()

    scores = [entry.score for entry in proto.pieces]
    is_bpe = trainer.model_type == TrainerSpec.BPE
    scoring = (
        MergeScoring(vocab, scores)
        if is_bpe
        else UnigramScoring(vocab, scores, unknown_id)
    )
    needs_normalizer = (
        normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
    )
    add_dummy_prefix = normalizer.add_dummy_prefix
    return PieceModel(
        scoring,
        surfaces,
        unknown_id,
        byte_ids,
        add_dummy_prefix,
        model_bytes if needs_normalizer else None,
    )
