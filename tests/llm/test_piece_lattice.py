import inspect
import random
import struct
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from hazecast.llm.piece_lattice import decode_pieces, encode_pieces
from hazecast.llm.piece_model import PieceModel
from hazecast.operators.frames import records_to_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

MODEL_PATH = get_tokenizer_path("piece_bpe_32k.model")


def test_bpe_ids_match_sentencepiece_and_round_trip(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        inspect.getsource(random),
        generate_text(0, 30_000),
        "a" * 20_000,
        "x 🦜" + "ther" * 300 + " é",
    ]
    texts += [f"a{' ' * n}b{'=' * n} {'o' * n}" for n in range(1, 70)]
    texts += ["".join(rng.choices("aeintsé -=.\n1語", k=200)) for _ in range(100)]
    texts += ["".join(rng.choices("aeinst", k=3000)), "=" * 1001, "ое" * 100]
    encoded_df = encode_pieces(
        with_conflicting_columns(documents(spark, texts), "ids", "kept"),
        MODEL_PATH,
        block_bytes=20_000,
    )
    processor = SentencePieceProcessor(model_file=MODEL_PATH)
    expected = [
        (doc_id, processor.encode(text or ""), text or "")
        for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(decode_pieces(encoded_df, MODEL_PATH)) == expected
    assert not spark.catalog.listTables(pattern="blocks_*")


@pytest.fixture
def unigram_model(tmp_path):
    """Write a synthetic unigram model in the SentencePiece protobuf format and return its path."""
    rng = random.Random(1)
    vocab = {"".join(rng.choices("abc", k=rng.randint(2, 4))) for _ in range(40)} | {
        *"▁abc",
        "▁a",
        "▁bc",
    }
    pieces = [
        ("<unk>", 0, 2),
        *((piece, rng.uniform(-9, -2), 1) for piece in sorted(vocab)),
    ]

    def encode_length_delimited(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = (
        encode_length_delimited(1, piece.encode())
        + struct.pack("<BfBB", 21, score, 24, piece_type)
        for piece, score, piece_type in pieces
    )
    path = tmp_path / "unigram.model"
    path.write_bytes(b"".join(encode_length_delimited(1, entry) for entry in entries))
    return str(path)


def test_unigram_encoding_finds_most_probable_segmentation(spark, unigram_model):
    rng = random.Random(2)
    processor = SentencePieceProcessor(model_file=unigram_model)
    texts = ["".join(rng.choices("aaabbbccc ", k=40)) for _ in range(50)] + ["ab?ca"]
    texts += ["".join(rng.choices("abc", k=3000)), "ab" * 300]
    for doc_id, ids in collect_sorted_rows(
        encode_pieces(documents(spark, texts), unigram_model)
    ):
        expected_ids = processor.encode(texts[doc_id])
        assert processor.decode(ids) == processor.decode(expected_ids)
        assert sum(map(processor.get_score, ids)) == pytest.approx(
            sum(map(processor.get_score, expected_ids))
        )


def test_concatenated_words_match_sentencepiece_normalization(unigram_model):
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        "",
        "  a  b  ",
        "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10100)])),
    ]
    for path in (MODEL_PATH, unigram_model):
        model = PieceModel(Path(path).read_bytes())
        words, _ = model.words(texts)
        assert "".join(words.to_pylist()) == "".join(
            map(model.processor.normalize, texts)
        )


def test_long_character_run_stays_unsplit_without_sentencepiece_encoder(monkeypatch):
    monkeypatch.delattr(SentencePieceProcessor, "encode")
    words, _ = PieceModel(Path(MODEL_PATH).read_bytes()).words(["a" * 20_000])
    assert words.to_pylist() == ["▁" + "a" * 20_000]


def test_handles_duplicate_rows_null_ids_blocks_without_words_and_empty_table(
    spark, unigram_model
):
    docs = documents(
        spark, [{"doc_id": doc_id, "text": None} for doc_id in (5, 5, None)]
    )
    assert collect_sorted_rows(encode_pieces(docs, unigram_model)) == [
        (None, []),
        (5, []),
        (5, []),
    ]
    assert not encode_pieces(docs.limit(0), unigram_model).collect()


def test_decode_handles_edge_case_ids(spark):
    cases = [
        None,
        [],
        [1, 22557, None, 2, -1, 99_999],
        [3 + 0xC3],
        [3 + 0xC3, 3 + 0xA9],
    ]
    df = records_to_df(
        spark,
        [{"n": n, "ids": ids} for n, ids in enumerate(cases)],
        "n int, ids array<int>, text int",
    )
    assert [
        text
        for _, text in collect_sorted_rows(decode_pieces(df, MODEL_PATH), "n", "text")
    ] == [None, "", "Hello", "�", "é"]
