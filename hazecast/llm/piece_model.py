"""SentencePiece model wrapper that provides the lookup tables and word boundaries used to build lattices."""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from hazecast.llm.batches import runs_to_binary_array, lengths_to_offsets
from hazecast.operators.tasks import register_module_by_value

# A lattice path is an array of marks (bit-packed sort keys). A merge mark packs the merge's rank, its start position,
# and the number of earlier merges with the same rank and start. Id marks sort after all merge marks and pack, from
# high bits to low, the character position, the byte index within that character, and the token id.
ORDER_SHIFT, MERGE_PLACE_SHIFT = 40, 9
PLACE_SHIFT, BYTE_SHIFT = 26, 24
ID_MARK = 1 << 62

# Number of trailing characters used to look up the maximum length of a piece ending at a given position.
TAIL_CHARS = 3

_LOSS_SCALE = 1 << 32
_PAIR_HASH_BITS = 22
# Serialized protobuf bytes indicating that the model's normalizer replaces no characters.
_IDENTITY_NORMALIZER = b"\n\x08identity\x12\x00"


class PieceModel:
    """A unigram or BPE model without user-defined symbols."""

    def __init__(self, proto: bytes):
        self.processor = model = SentencePieceProcessor(model_proto=proto)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        self.ids = {
            model.id_to_piece(n): n
            for n in range(len(model))
            if not any(check(n) for check in special_checks)
        }
        self.longest_piece = max(map(len, self.ids), default=1)
        self.first_byte_id = next(
            (n for n in range(len(model)) if model.is_byte(n)), None
        )
        pairs = np.array(
            [[ord(a), ord(b)] for piece in self.ids for a, b in pairwise(piece)],
            np.uint32,
        )
        self._inside_a_piece = np.zeros(1 << _PAIR_HASH_BITS, bool)
        self._inside_a_piece[_hash_char_pairs(*pairs.reshape(-1, 2).T)] = True
        self._only_marks_spaces = _IDENTITY_NORMALIZER in proto and model.normalize(
            " a  b "
        ) == _escape_whitespace(" a  b ")

    def piece_table(self) -> Iterator[dict]:
        """Yield each piece and piece suffix with the ``edges`` that end it and the characters that can come ``before``.

        Among the table entries that end at a given position in a word, only the longest is not preceded by one of
        its ``before`` characters. That single row therefore provides all incoming edges for the position.
        """
        marks = self._marks
        preceding_chars = defaultdict(set)
        min_ranks = {}
        for piece in sorted(marks, key=self._ranks.get):
            for start in range(len(piece)):
                preceding_chars[piece[start:]].add(piece[:start][-1:])
                min_ranks.setdefault(piece[start:], self._ranks[piece])

        def can_follow(context: str, piece: str) -> bool:
            """Return False if BPE merges the two boundary characters before either can merge on its own side."""
            boundary_rank = self._ranks.get(context[-1:] + piece[0])
            if self.is_unigram or len(context) < 2 or boundary_rank is None:
                return True
            return boundary_rank >= min(
                min_ranks.get(context[-2:], math.inf), self._first_merge(piece)
            )

        for suffix, chars in preceding_chars.items():
            splits = ((suffix[:start], suffix[start:]) for start in range(len(suffix)))
            pieces = (
                piece
                for context, piece in splits
                if piece in marks and can_follow(context, piece)
            )
            edges = [{"width": len(piece), "marks": marks[piece]} for piece in pieces]
            yield {"piece": suffix, "before": "".join(chars), "edges": edges}

    def reach_table(self) -> Iterator[dict]:
        """Yield each piece suffix (``tail``) with its preceding characters and the maximum piece length for each."""
        max_lengths = defaultdict(dict)
        for piece in sorted(self._marks, key=len):
            if len(piece) >= TAIL_CHARS:
                max_lengths[piece[-TAIL_CHARS:]] |= dict.fromkeys(
                    piece[:-TAIL_CHARS][-1:], len(piece)
                )
        for suffix, length_by_char in max_lengths.items():
            yield {
                "tail": suffix,
                "lead_ins": "".join(length_by_char),
                "reaches": list(length_by_char.values()),
            }

    @cached_property
    def _marks(self) -> dict[str, list[int]]:
        return dict(self._piece_marks())

    @cached_property
    def _ranks(self) -> dict[str, int]:
        scores = {
            piece: self.processor.get_score(token_id)
            for piece, token_id in self.ids.items()
        }
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        return {piece: rank_by_score[score] for piece, score in scores.items()}

    def _first_merge(self, piece: str) -> float:
        """Return a lower bound on the rank at which the piece's first character is merged within the piece."""
        return min(
            (
                self._ranks.get(piece[:end], math.inf)
                for end in range(2, len(piece) + 1)
            ),
            default=math.inf,
        )

    def _piece_marks(self) -> Iterator[tuple[str, list[int]]]:
        """Yield each piece with its marks: its negative log probability (unigram) or merges (BPE), then its id.

        Given two segmentations, BPE produces the one with the earliest merge that the other lacks. For both model
        types, the best path is therefore the lexicographically smallest array. Positions are relative to the end
        of the piece.
        """
        for piece, token_id in self.ids.items():
            id_mark = ID_MARK + token_id - (len(piece) << PLACE_SHIFT)
            if self.is_unigram:
                yield piece, [
                    round(-self.processor.get_score(token_id) * _LOSS_SCALE),
                    id_mark,
                ]
            elif (merges := _trace_bpe_merges(piece, self._ranks)) is not None:
                yield piece, [
                    *(mark - (len(piece) << MERGE_PLACE_SHIFT) for mark in merges),
                    id_mark,
                ]

    @cached_property
    def is_unigram(self) -> bool:
        """Whether this is a unigram model, the only type that supports n-best encoding."""
        try:
            self.processor.nbest_encode("a", nbest_size=2)
        except RuntimeError:
            return False
        return True

    @cached_property
    def _surfaces(self) -> pa.Array:
        """The decoded bytes for each token id, followed by an empty entry for invalid ids."""
        surfaces = [b""] * (len(self.processor) + 1)
        surfaces[self.processor.unk_id()] = " \u2047 ".encode()
        for piece, token_id in self.ids.items():
            surfaces[token_id] = piece.replace("\u2581", " ").encode()
        if self.first_byte_id is not None:
            surfaces[self.first_byte_id : self.first_byte_id + 256] = [
                bytes([byte]) for byte in range(256)
            ]
        return pa.array(surfaces)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        sentinel_id = len(self.processor)
        surfaces = self._surfaces.take(
            np.where((flat_ids < 0) | (flat_ids > sentinel_id), sentinel_id, flat_ids)
        )
        offsets = pa.array(
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy()), pa.int32()
        )
        text_bytes = pc.binary_join(
            pa.ListArray.from_arrays(offsets, surfaces, mask=ids.is_null()), b""
        ).to_pylist()
        prefix = " " * self.processor.normalize("a").startswith("\u2581")
        texts = [
            data and data.decode(errors="replace").removeprefix(prefix)
            for data in text_bytes
        ]
        return pa.array(texts, pa.string())

    def words(self, texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Normalize and split the texts, returning a flat array of words and the word count per text.

        Texts are split between characters that are never adjacent in a piece, so words can be encoded independently.
        """
        normalized = list(
            map(
                (
                    _escape_whitespace
                    if self._only_marks_spaces
                    else self.processor.normalize
                ),
                texts,
            )
        )
        joined = "".join(normalized)
        text_offsets = lengths_to_offsets([len(text) for text in normalized])
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._inside_a_piece.take(
            _hash_char_pairs(code_points[:-1], code_points[1:])
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        data = np.frombuffer(joined.encode() + b" ", np.uint8)
        words = runs_to_binary_array(
            data, np.flatnonzero(data & 0xC0 != 0x80)[word_offsets]
        ).view(pa.string())
        return words.dictionary_encode(), np.diff(
            np.searchsorted(word_offsets, text_offsets)
        )


def _escape_whitespace(text: str) -> str:
    """Escape spaces and add the dummy prefix. A much faster equivalent of the identity normalizer."""
    return text and "\u2581" + text.replace(" ", "\u2581")


def _hash_char_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash pairs of code points. A collision is harmless: it only leaves two words unsplit."""
    return (first * np.uint32(0x9E3779B1) + second * np.uint32(0x85EBCA6B)) >> (
        32 - _PAIR_HASH_BITS
    )


def _trace_bpe_merges(piece: str, ranks: dict[str, int]) -> list[int] | None:
    """Return the marks of the BPE merges that build a piece from its characters, or ``None`` if it is unreachable."""
    boundaries = list(range(len(piece) + 1))
    marks = []
    while len(boundaries) > 2:
        spans = (
            (ranks.get(piece[start:end]), start, mid)
            for start, mid, end in zip(boundaries, boundaries[1:], boundaries[2:])
        )
        rank, start, mid = min(
            (span for span in spans if span[0] is not None), default=(None, 0, 0)
        )
        if rank is None:
            return None
        mark = rank << ORDER_SHIFT | start << MERGE_PLACE_SHIFT
        marks.append(
            next(candidate for candidate in count(mark) if candidate not in marks)
        )
        boundaries.remove(mid)
    return marks


register_module_by_value(__name__)
