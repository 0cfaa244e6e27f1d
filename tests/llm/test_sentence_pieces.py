"""Tests for the automaton and Viterbi encoders against the SentencePiece library."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from geospend.llm.queries import (
    PIECE_MODEL,
    read_documents,
    sentence_piece_ids,
    get_tokenizer_path,
)
from geospend.llm.sentence_pieces import decode_pieces, encode_pieces, load_piece_model
from tests.llm.corpus import documents, edge_case_rows


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))


def random_texts(parts: list[str], count: int, max_parts: int) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(parts, k=rng.randint(0, max_parts))) for _ in range(count)
    ]


def write_synthetic_model(path: Path, model_type: int, squeezes_spaces: bool) -> str:
    """Write a synthetic model with random pieces and scores, and return its path."""
    rng, model = random.Random(1), ModelProto()
    model.trainer_spec.model_type = model_type
    model.normalizer_spec.remove_extra_whitespaces = squeezes_spaces
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for piece in sorted({*"▁abé", *random_texts([*"▁abé"], 150, 5)} - {""}):
        model.pieces.add(piece=piece, score=-rng.randint(1, 1 << 12) / 256)
    path.write_bytes(model.SerializeToString())
    return str(path)


def test_bpe_model_matches_sentencepiece_library(library):
    parts = [
        *"abtheing .,\n\r\t=-é😀中文ла7▁\x00",
        "   ",
        "tion",
        "<s>",
        "<0x41>",
        "====",
        "aaaa",
    ]
    texts = random_texts(parts, 3000, 40) + random_texts([*"ehnt"], 30, 400)
    texts += [char * count for char in " a=" for count in (*range(1, 80), 1000)]
    model = load_piece_model(get_tokenizer_path(PIECE_MODEL))
    ids = model.encoder()(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert model.decode(ids).to_pylist() == [
        library.decode(row) for row in ids.to_pylist()
    ]


def test_bpe_model_respects_arbitrary_merge_priorities(tmp_path):
    path = write_synthetic_model(
        tmp_path / "merge.model", TrainerSpec.BPE, squeezes_spaces=False
    )
    texts = random_texts([*"aabbé ?"], 2000, 30) + random_texts([*"abé"], 30, 300)
    actual = load_piece_model(path).encoder()(pa.array(texts)).to_pylist()
    assert actual == SentencePieceProcessor(model_file=path).encode(texts)


@pytest.mark.parametrize("squeezes_spaces", [False, True])
def test_unigram_model_finds_highest_scoring_segmentation(tmp_path, squeezes_spaces):
    path = write_synthetic_model(
        tmp_path / "unigram.model", TrainerSpec.UNIGRAM, squeezes_spaces
    )
    library = SentencePieceProcessor(model_file=path)
    texts = random_texts([*"aabbé ?"], 2000, 30) + random_texts([*"abé"], 30, 300)
    actual = load_piece_model(path).encoder()(pa.array(texts)).to_pylist()
    for ids, expected in zip(actual, library.encode(texts)):
        assert sum(library.get_score(ids)) == sum(library.get_score(expected))
        assert "".join(library.id_to_piece(ids)) == "".join(
            library.id_to_piece(expected)
        )


def test_edge_case_rows_round_trip(spark, library):
    model_file = get_tokenizer_path(PIECE_MODEL)
    rows = edge_case_rows()
    texts = [text or "" for _, text, _ in rows]
    encoded_df = encode_pieces(
        documents(spark, rows, clashing=True), model_file
    ).cache()
    expected = [
        (row[0], ids, len(ids), True) for row, ids in zip(rows, library.encode(texts))
    ]
    assert list(map(tuple, encoded_df.collect())) == expected
    assert [
        row.text for row in decode_pieces(encoded_df, model_file).collect()
    ] == texts
    assert encode_pieces(documents(spark, []), model_file).collect() == []


def test_decode_skips_control_tokens_and_replaces_invalid_ids(spark, library):
    lead_byte_id = library.piece_to_id("<0xE2>")
    rows = [
        (1, None),
        (2, [1, *library.encode("hi"), 2]),
        (3, [lead_byte_id, lead_byte_id]),
        (4, [None, -5]),
    ]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    texts = [
        row.text
        for row in decode_pieces(encoded_df, get_tokenizer_path(PIECE_MODEL)).collect()
    ]
    assert texts == ["", "hi", "\ufffd\ufffd", "⁇  ⁇ "]


def test_query_encodes_every_document(spark, data_dir, library):
    docs = read_documents(spark, data_dir).collect()
    actual = {
        row.doc_id: row.ids for row in sentence_piece_ids(spark, data_dir).collect()
    }
    assert actual == {row.doc_id: library.encode(row.text or "") for row in docs}
