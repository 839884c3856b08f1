import math
import re
from collections import Counter

import numpy as np
import pytest

from hazecast.llm.language import (
    LanguageModel,
    build_codewords,
    decode,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("languages", [4, 7, 8, 30, 100])
def test_decode_corrects_errors_in_a_quarter_of_bits(languages):
    codewords = build_codewords(languages)
    margins = 3 * codewords
    margins[:, : codewords.shape[1] // 4] *= -1
    assert decode(margins, codewords, np.ones_like(codewords)).argmax(
        axis=1
    ).tolist() == list(range(languages))


def test_decode_downweights_unreliable_bits():
    codewords = build_codewords(3)
    margins = np.array([[1.0, 1.0, -3.0]])
    reliability = np.ones_like(codewords)
    assert decode(margins, codewords, reliability).argmax() != 0
    reliability[:, 2] = 0.1
    assert decode(margins, codewords, reliability).argmax() == 0


def test_identifies_language_of_unseen_texts_of_any_length(spark):
    train_rows = [
        {"text": generate_text(seed, 40, lang), "lang": lang}
        for lang in SYLLABLES
        for seed in range(30)
    ]
    invalid_rows = [
        {"text": None, "lang": "xx"},
        {"text": "123", "lang": "yy"},
        {"text": "unlabelled"},
    ]
    model = fit_language_model(
        documents(spark, train_rows + invalid_rows + train_rows[:1] * 40),
        rows_per_language=20,
    )
    cases = [
        (generate_text(100 + size, size, lang), lang)
        for lang in SYLLABLES
        for size in (4, 30, 30, 50_000)
    ]
    cases += [
        (f"{generate_text(1, 500)} {generate_text(2, 50_000, 'fr')}", "fr"),
        (None, "und"),
        ("", "und"),
        ("12 *** 🦜", "und"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [{"text": text, "lang": "de"} for text, _ in cases]), "score"
    )
    rows = collect_sorted_rows(
        identify_languages(docs, model), "doc_id", "lang_pred", "score", "ambiguous"
    )
    assert model.languages == ("de", "en", "fr")
    assert [(lang, ambiguous) for _, lang, _, ambiguous in rows] == [
        (lang, False) for _, lang in cases
    ]
    assert all(
        score == 0 if lang == "und" else 0.9 < score <= 1 for _, lang, score, _ in rows
    )
    assert not identify_languages(docs.limit(0), model).collect()


def predict_language_reference(model, text):
    """Return the predicted language and its probability using plain loops over n-grams and codeword bits."""
    data = b" ".join(
        [b"", *re.findall(rb"[a-z\x80-\xff]+", text.lower().encode()), b""]
    )
    ngrams = [
        data[start : start + size]
        for size in range(1, 5)
        for start in range(len(data) - size + 1)
    ]
    bucket_counts = Counter(
        int.from_bytes(ngram) * 0x9E3779B1 % 2**32 >> 18 for ngram in ngrams
    )
    margins = sum(
        math.sqrt(count / len(ngrams)) * model.weights[bucket]
        for bucket, count in bucket_counts.items()
    )
    scores = {}
    for language, codeword, reliability in zip(
        model.languages, build_codewords(len(model.languages)), model.reliability
    ):
        losses = (
            weight * math.log1p(math.exp(-sign * margin))
            for weight, sign, margin in zip(reliability, codeword, margins)
        )
        scores[language] = math.exp(-2 * sum(losses) / sum(reliability))
    return max(scores, key=scores.get), pytest.approx(
        max(scores.values()) / sum(scores.values()), abs=1e-4
    )


def test_predictions_match_reference_implementation(spark):
    rng = np.random.default_rng(0)
    model = LanguageModel(
        tuple("abcde"), rng.normal(0, 3, (1 << 14, 15)), rng.uniform(0.5, 1, (5, 15))
    )
    texts = [
        f"{generate_text(seed, 1 + seed, lang).title()}, 42!"
        for lang in SYLLABLES
        for seed in range(15)
    ]
    actual = collect_sorted_rows(
        identify_languages(documents(spark, texts), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert actual == [
        (doc_id, *predict_language_reference(model, text))
        for doc_id, text in enumerate(texts)
    ]


def test_handles_ties_and_single_language_or_empty_models(spark):
    docs = documents(spark, [{"text": "words", "lang": "en"}])
    zero_weight_model = LanguageModel(
        ("de", "en"), np.zeros((1 << 14, 1), np.float32), np.ones((2, 1))
    )
    for model, expected in [
        (zero_weight_model, ("de", 0.5, True)),
        (fit_language_model(docs), ("en", 1, False)),
        (fit_language_model(docs.limit(0)), ("und", 0, False)),
    ]:
        assert collect_sorted_rows(
            identify_languages(docs, model), "lang_pred", "score", "ambiguous"
        ) == [expected]
