import math
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from hazecast.errors import ConfigurationError
from hazecast.llm import tokens
from hazecast.llm.packing import assemble_sequences, pack, tokenize_into_pieces
from hazecast.llm.packing_plan import best_fit_decreasing, plan_sequences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    encode_text,
    get_tokenizer_path,
    with_conflicting_columns,
)


def count_sequences(patterns):
    return sum(pattern.sequences for pattern in patterns)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_across_cache_evictions(name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 1000)
    with open(get_tokenizer_path(name)) as file:
        encoder = tokens.Encoder(file.read())
    for texts in (
        EDGE_CASE_TEXTS,
        [None],
        [generate_text(1, 200)],
        [generate_text(1, 300), *EDGE_CASE_TEXTS],
    ):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()), 7)
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
            encode_text(t, name) + [7] for t in texts
        ]


@pytest.fixture(scope="module")
def word_encoder():
    return tokens.Encoder(Path(get_tokenizer_path()).read_text())


def assert_matches_reference_tokenizer(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 7)
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        encode_text(text) + [7] for text in texts
    ]


EDGE_CASE_CHARS = st.sampled_from(
    "İIıΣßǅK\u0307\u0338\u00a0\u0085\x1cas'  .,!)<"
) | st.characters(categories=[*"LMNPSZ"])


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=12), min_size=1, max_size=20))
@example(["GELDİ.", "İSTANBUL'DA, İYİ!"])
def test_encoder_matches_reference_tokenizer_on_unicode_text(word_encoder, texts):
    assert_matches_reference_tokenizer(word_encoder, texts)


def test_encodes_every_cased_letter_before_punctuation(word_encoder):
    letters = [
        letter
        for letter in map(chr, range(0x20000))
        if letter.lower() != letter.upper()
    ]
    assert_matches_reference_tokenizer(
        word_encoder, [f"A{letter}. {letter}A!" for letter in letters]
    )


def min_sequences_brute_force(lengths, capacity, bin_loads=()):
    """Return the minimum number of sequences by trying every assignment of pieces to sequences."""
    if not lengths:
        return len(bin_loads)
    candidates = {
        tuple(sorted((*bin_loads[:i], load + lengths[0], *bin_loads[i + 1 :])))
        for i, load in enumerate((*bin_loads, 0))
    }
    return min(
        min_sequences_brute_force(lengths[1:], capacity, candidate)
        for candidate in candidates
        if candidate[-1] <= capacity
    )


def test_plan_sequence_count_is_near_brute_force_optimum():
    cases = np.random.default_rng(0).integers(2, 15, (200, 8)).tolist()
    excess = [
        count_sequences(plan_sequences(np.bincount(lengths, minlength=21)))
        - min_sequences_brute_force(lengths, 20)
        for lengths in cases
    ]
    assert set(excess) <= {0, 1} and sum(excess) <= 6


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 0, 1, 2, 3, 7, 10**12]), min_size=1, max_size=40)
)
def test_plan_assigns_each_piece_once_within_capacity(counts):
    assigned_counts = Counter()
    for lengths, n_sequences in plan_sequences(np.array([0, *counts])):
        assert n_sequences > 0 and 0 < sum(lengths.elements()) <= len(counts)
        assigned_counts.update(
            {length: count * n_sequences for length, count in lengths.items()}
        )
    assert assigned_counts == +Counter(dict(enumerate(counts, 1)))


def test_exact_complements_use_fewer_sequences_than_best_fit():
    counts = np.bincount([4, 4, 3, 3, 3, 3], minlength=11)
    assert (
        count_sequences(plan_sequences(counts)),
        count_sequences(best_fit_decreasing(counts)),
    ) == (2, 3)


def test_triple_fills_remaining_capacity_only_with_available_pieces():
    assert plan_sequences(np.bincount([11, 3, 3, 3], minlength=21)) == [
        (Counter([11, 3, 3, 3]), 1)
    ]
    assert plan_sequences(np.bincount([11, 3, 3], minlength=21)) == [
        (Counter([11, 3, 3]), 1)
    ]


@pytest.mark.parametrize("typical", [200, 600])
def test_lognormal_lengths_pack_near_lower_bound(typical):
    lengths = (
        np.random.default_rng(0).lognormal(math.log(typical), 1, 20_000).astype(int)
        % 4096
        + 1
    )
    assert count_sequences(
        plan_sequences(np.bincount(lengths, minlength=4097))
    ) <= 1.001 * math.ceil(lengths.sum() / 4096)


def test_packed_sequences_are_contiguous_and_preserve_all_tokens(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        "a " * 63,
        "a " * 64,
        *["the same text"] * 50,
    ]
    texts += [generate_text(seed, seed) for seed in range(40)]
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(documents(spark, texts), "ids"),
        get_tokenizer_path(),
        1,
        capacity=64,
    )
    packed_df = pack(
        with_conflicting_columns(pieces_df, "offset", "row_idx", "copies"), capacity=64
    )
    rows = sorted(packed_df.collect(), key=lambda row: (row.doc_id, row.piece))
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }
    tokens_by_doc = defaultdict(list)
    for row in rows:
        assert (
            row.start == len(tokens_by_doc[row.doc_id]) == 64 * row.piece
            and row.copies == "extra"
        )
        tokens_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert list(tokens_by_doc.values()) == [encode_text(text) + [1] for text in texts]
    assert len({(row.sequence_id, row.offset) for row in rows}) == len(rows)
    assert max(map(len, sequences.values())) == 64
    assert len(sequences) <= math.ceil(sum(row.length for row in rows) / 64) + 1


def test_handles_duplicate_rows_null_ids_empty_table_and_oversized_pieces(spark):
    docs = documents(
        spark, [{"doc_id": doc_id, "text": "a b"} for doc_id in (5, 5, None)]
    )
    pieces_df = tokenize_into_pieces(docs, get_tokenizer_path(), 1)
    assert sorted(row.offset for row in pack(pieces_df).collect()) == [0, 3, 6]
    assert not pack(
        tokenize_into_pieces(docs.limit(0), get_tokenizer_path(), 1)
    ).collect()
    with pytest.raises(ConfigurationError, match="3 pieces"):
        pack(pieces_df, capacity=2)
