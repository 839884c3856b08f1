"""Encode text to token IDs inside Spark tasks, using a ``tokenizers`` vocabulary file."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from hazecast.errors import ConfigurationError
from hazecast.llm.batches import (
    runs_to_binary_array,
    lengths_to_offsets,
    cache_per_worker,
    split_words,
)
from hazecast.operators.tasks import register_module_by_value

# Bytes of text to encode per batch, and the size limit of each worker's word-to-token-IDs cache.
SLICE_BYTES = 2 << 20
REMEMBERED_BYTES = 16 << 20

_CALL_TEXTS, _LINE_WORDS = 1000, 40
_PUNCTUATION = ".,;:!?*$%&#)"
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_PROBE_TEXT = f" Two  WORDS,\tthen\r\nit's 42\v\f\n\n{' '.join(f'Café{char}' for char in _PUNCTUATION)} "


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ConfigurationError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(folder, name))


class Encoder:
    """Encodes text to the same IDs as the underlying tokenizer, without special tokens, truncation or padding.

    A tokenizer that uses an end-of-word suffix and ignores case and whitespace encodes each word independently of
    its context and trailing punctuation. In that case each distinct word is tokenized once and cached, which is
    many times faster than tokenizing full texts. All other tokenizers receive the full texts.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocab = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        probe = " ".join(
            [
                _PROBE_TEXT,
                *(
                    token.content
                    for token in self._tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        segment_ids = self._ask(_split_trailing_punctuation(pa.array(probe.split())))
        self._by_word = (
            bool(suffix) and segment_ids.values == self._ask(pa.array([probe])).values
        )
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token IDs, with ``end_id`` after each text, and the text offsets. Nulls are treated as empty."""
        if self._by_word:
            words, word_offsets = split_words(texts)
            segments = _split_trailing_punctuation(words.dictionary).dictionary_encode()
            segment_ids = self._recall(segments.dictionary).take(segments.indices)
            encoded = pa.ListArray.from_arrays(
                segment_ids.offsets.to_numpy()[::2], segment_ids.values
            ).take(words.indices)
            offsets = encoded.offsets.to_numpy()[word_offsets]
        else:
            encoded = self._ask(texts.fill_null(""))
            offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
        return ids.astype("<u4", copy=False), offsets + np.arange(len(offsets))

    def _ask(self, texts: pa.Array, batch_size: int = _CALL_TEXTS) -> pa.ListArray:
        chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for start in range(0, len(texts), batch_size):
            batch = texts[start : start + batch_size].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(chunks)

    def _ask_in_lines(self, words: pa.Array) -> pa.ListArray:
        """Encode alphabetic words joined into lines, which halves the cost, then split at end-of-word tokens."""
        lines = pa.ListArray.from_arrays(
            [*range(0, len(words), _LINE_WORDS), len(words)], words
        )
        ids = self._ask(pc.binary_join(lines, " "), _CALL_TEXTS // _LINE_WORDS).values
        ends = np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1
        return (
            pa.ListArray.from_arrays(np.append(0, ends), ids)
            if len(ends) == len(words)
            else self._ask(words)
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Encode distinct words via the cache. Eviction keeps the oldest entries, as frequent words appear first."""
        if self._words.nbytes + self._word_ids.nbytes > REMEMBERED_BYTES:
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        input_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        alpha_misses = np.flatnonzero((cache_indices < 0) & is_alpha)
        other_misses = np.flatnonzero((cache_indices < 0) & ~is_alpha)
        misses = np.concatenate([alpha_misses, other_misses])
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        encoded_misses = [
            self._ask_in_lines(words.take(alpha_misses)),
            self._ask(words.take(other_misses)),
        ]
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._word_ids = pa.concat_arrays([self._word_ids, *encoded_misses])
        return self._word_ids.take(cache_indices)


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Return two strings per word: its ASCII-lowercased letters and trailing punctuation, or the word and ``""``.

    Only ASCII letters are guaranteed to remain letters when lowercased. For example, lowercase İ ends in a
    combining mark that merges with the punctuation after it.
    """
    stems = pc.ascii_rtrim(words, _PUNCTUATION)
    is_splittable = pc.and_(
        pc.utf8_is_alpha(stems), pc.string_is_ascii(pc.utf8_slice_codeunits(stems, -1))
    )
    normalized = pc.if_else(is_splittable, pc.ascii_lower(words), words)
    offsets = np.repeat(lengths_to_offsets(pc.binary_length(words).to_numpy()), 2)[:-1]
    offsets[1::2] += pc.binary_length(
        pc.if_else(is_splittable, stems, words)
    ).to_numpy()
    return runs_to_binary_array(
        np.frombuffer(normalized.buffers()[2] or b"", np.uint8), offsets
    ).view(pa.string())


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Read a vocabulary on the driver and return an :class:`Encoder` getter; executors do not need the file."""
    return cache_per_worker(spark, Encoder, Path(path).read_text(encoding="utf-8"))


register_module_by_value(__name__)
