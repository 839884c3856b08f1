"""Language identification using error-correcting output codes.

Each language has a +1/-1 codeword, and each bit has a logistic classifier over hashed byte n-grams. A text is
assigned the language with the nearest codeword under loss-weighted decoding (Escalera, Pujol and Radeva, 2010).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, broadcast, col, inline

from hazecast.errors import ConfigurationError
from hazecast.llm.columns import restore_columns, stash_columns, text_column
from hazecast.operators.frames import aggregate, records_to_df
from hazecast.operators.tasks import register_module_by_value

UNDETERMINED = "und"
ROWS_PER_LANGUAGE = 2000
MAX_LANGUAGES = 512

_FEATURE_BITS = 14
_MAX_NGRAM_LENGTH = 4
# Replace non-letter ASCII characters with spaces, since they carry little information about the language.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)

# Bounds on the number of training tasks (one per language). Each fits a shard of the sample; weights are averaged.
_FEWEST_TRAINERS, _MOST_TRAINERS = 4, 16
# Rows per language that are replicated to every training task.
_SHARED_ROWS = 50
_BATCH = 64
_LEAST_STEPS = 80
_PASSES = 2
_STEP_SIZE = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``weights`` has a column per bit; ``reliability`` is each bit's accuracy per language."""

    languages: tuple[str, ...]
    weights: np.ndarray | None = None
    reliability: np.ndarray | None = None

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        if len(self.languages) < 2:
            return np.ones((len(texts), len(self.languages)))
        return decode(
            _extract_ngram_features(texts) @ self.weights,
            build_codewords(len(self.languages)),
            self.reliability,
        )


def build_codewords(num_languages: int) -> np.ndarray:
    """Return a +1/-1 codeword per language: an exhaustive code for up to seven, otherwise Hadamard matrix rows."""
    if num_languages <= 7:
        rows = (1 << np.arange(num_languages)) >> 1
        columns = np.arange(1, 1 << (num_languages - 1))
    else:
        rows = np.arange(num_languages)
        columns = np.arange(1, 1 << (num_languages - 1).bit_length())
    return np.where(np.bitwise_count(rows[:, None] & columns) % 2, -1, 1).astype(
        np.float32
    )


def decode(
    margins: np.ndarray, codewords: np.ndarray, reliability: np.ndarray
) -> np.ndarray:
    """Convert each text's per-bit margins to codeword probabilities, which decrease with decoding distance.

    The distance is the logistic loss of each bit, weighted by the bit's reliability for that language. Two
    codewords differ in about half of their bits, so their log odds are twice the difference in distance.
    """
    weights = reliability / reliability.sum(axis=1, keepdims=True)
    distances = sum(
        np.logaddexp(0, -sign * margins) @ (weights * (codewords == sign)).T
        for sign in (-1, 1)
    )
    odds = np.exp(-2 * (distances - distances.min(axis=1, keepdims=True)))
    return odds / odds.sum(axis=1, keepdims=True)


def fit_language_model(
    docs_df: DataFrame,
    rows_per_language: int = ROWS_PER_LANGUAGE,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Train a model on at most ``rows_per_language`` distinct texts per language, sampled by hash.

    Rows with a null label or no letters are excluded. If no rows remain, the model has no languages.
    """
    labelled_df = docs_df.select(
        text_column(text_col).alias("text"), text_column(label_col).alias("lang")
    )
    labelled_df = labelled_df.where(r"lang IS NOT NULL AND text RLIKE '\\p{L}'")
    counts = sorted(
        aggregate(labelled_df, ["lang"], "approx_count_distinct(text)")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(counts) > MAX_LANGUAGES:
        raise ConfigurationError(
            f"column {label_col} has over {MAX_LANGUAGES} values, too many for languages"
        )
    languages = tuple(language for language, _ in counts)
    if len(languages) < 2:
        return LanguageModel(languages)
    count_records = [
        {"lang": lang, "language": index, "texts": max(1, n)}
        for index, (lang, n) in enumerate(counts)
    ]
    num_tasks = min(max(len(languages), _FEWEST_TRAINERS), _MOST_TRAINERS)
    trainers_expr = f"IF(place <= {_SHARED_ROWS}, sequence(0, {num_tasks - 1}), array(place % {num_tasks}))"
    counts_df = records_to_df(
        docs_df.sparkSession, count_records, "lang string, language int, texts long"
    )
    models_df = (
        labelled_df.join(broadcast(counts_df), "lang")
        .selectExpr("language", "text", "xxhash64(text) AS draw", "texts")
        .where(f"pmod(draw, texts) < {rows_per_language}")
        .dropDuplicates(["language", "draw"])
        .selectExpr(
            "language",
            "text",
            "row_number() OVER (PARTITION BY language ORDER BY draw) AS place",
        )
        .where(f"place <= {rows_per_language}")
        .selectExpr("*", f"explode({trainers_expr}) AS trainer")
        .repartitionById(num_tasks, col("trainer"))
        .groupBy("trainer")
        .applyInArrow(
            lambda shard: _train(shard, len(languages)),
            "trainer long, weights binary, reliability binary",
        )
    )
    _, weights, reliability = zip(*sorted(models_df.collect()))
    num_bits = build_codewords(len(languages)).shape[1]
    return LanguageModel(
        languages,
        _average_matrices(weights, num_bits),
        _average_matrices(reliability, num_bits),
    )


def identify_languages(
    docs_df: DataFrame,
    model: LanguageModel,
    min_margin: float = 0.1,
    text_col: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, and ``ambiguous`` (top two scores differ by under ``min_margin``).

    Predictions use the full text and no other columns. Null texts and texts with no letters get ``und`` with score 0
    and are not ambiguous; the same applies to every text if the model has no languages. Ties are broken
    alphabetically. Duplicate rows get the same prediction, empty input returns no rows, and columns that share a
    name with an output column are overwritten.
    """
    labels = pa.array([*model.languages, UNDETERMINED])

    @arrow_udf("lang_pred string, score double, ambiguous boolean")
    def identify(texts: pa.Array) -> pa.Array:
        # The last column represents ``und`` and provides the second-best score for a single-language model.
        probabilities = np.zeros((len(texts), max(2, len(labels))))
        valid_indices = pc.indices_nonzero(
            pc.match_substring_regex(texts, r"\pL")
        ).to_pylist()
        for indices in map(list, batched(valid_indices, _BATCH)):
            probabilities[indices, : len(model.languages)] = model.probabilities(
                texts.take(indices).to_pylist()
            )
        second_score, best_score = np.sort(probabilities, axis=1)[:, -2:].T
        predicted = labels.take(
            np.where(best_score > 0, probabilities.argmax(axis=1), len(model.languages))
        )
        ambiguous = (best_score > 0) & (best_score - second_score < min_margin)
        return pa.StructArray.from_arrays(
            [predicted, best_score, ambiguous], ["lang_pred", "score", "ambiguous"]
        )

    predictions_df = stash_columns(docs_df, text=text_column(text_col)).select(
        "*", inline(array(identify("text")))
    )
    return restore_columns(predictions_df, docs_df, "lang_pred", "score", "ambiguous")


def _extract_ngram_features(texts: Sequence[str]) -> np.ndarray:
    """Return the square root of each hashed n-gram's relative frequency, giving a unit vector for any text length."""
    features = np.empty((len(texts), 1 << _FEATURE_BITS), np.float32)
    for row, text in zip(features, texts):
        normalized = b" ".join(
            [b"", *text.lower().encode().translate(_LETTERS_ONLY).split(), b""]
        )
        data = np.frombuffer(normalized, np.uint8).astype(np.uint32)
        ngrams = [data]
        for offset in range(1, _MAX_NGRAM_LENGTH):
            ngrams.append(ngrams[-1][:-1] << 8 | data[offset:])
        buckets = np.concatenate(ngrams) * np.uint32(0x9E3779B1) >> (32 - _FEATURE_BITS)
        row[:] = np.bincount(buckets, minlength=len(row))
        row *= 1 / len(buckets)
    return np.sqrt(features, out=features)


def _train(shard: pa.Table, num_languages: int) -> pa.Table:
    """Fit all bit classifiers with AdaGrad, sampling languages uniformly and using short excerpts for half the texts."""
    shard = shard.sort_by([("language", "ascending"), ("place", "ascending")])
    trainer_id = shard["trainer"][0].as_py()
    labels = shard["language"].to_numpy()
    codewords = build_codewords(num_languages)
    rng = np.random.default_rng(trainer_id)
    sample_weights = 1 / np.bincount(labels)[labels]
    weights = np.zeros((1 << _FEATURE_BITS, codewords.shape[1]), np.float32)
    squared_gradient_sum = np.full_like(weights, 1e-2)
    num_correct = np.ones_like(codewords)
    num_seen = np.full_like(codewords, 2)
    for _ in range(max(_LEAST_STEPS, _PASSES * len(shard) // _BATCH)):
        batch_indices = rng.choice(
            len(shard), _BATCH, p=sample_weights / sample_weights.sum()
        )
        texts = [shard["text"][index].as_py() for index in batch_indices]
        texts[::2] = [_sample_excerpt(text, rng) for text in texts[::2]]
        features = _extract_ngram_features(texts)
        targets = codewords[labels[batch_indices]]
        signed_margins = targets * (features @ weights)
        np.add.at(num_correct, labels[batch_indices], signed_margins > 0)
        np.add.at(num_seen, labels[batch_indices], 1)
        negative_gradient = features.T @ (
            targets * np.exp(-np.logaddexp(0, signed_margins))
        )
        squared_gradient_sum += negative_gradient * negative_gradient
        weights += _STEP_SIZE * negative_gradient / np.sqrt(squared_gradient_sum)
    return pa.table(
        {
            "trainer": [trainer_id],
            "weights": [weights.tobytes()],
            "reliability": [(num_correct / num_seen).tobytes()],
        }
    )


def _sample_excerpt(text: str, rng: np.random.Generator) -> str:
    words = text.split()
    start = rng.integers(len(words))
    return " ".join(words[start : start + rng.integers(1, 12)])


def _average_matrices(matrices: Sequence[bytes], num_columns: int) -> np.ndarray:
    return np.mean(
        [
            np.frombuffer(matrix, np.float32).reshape(-1, num_columns)
            for matrix in matrices
        ],
        axis=0,
    )


register_module_by_value(__name__)
