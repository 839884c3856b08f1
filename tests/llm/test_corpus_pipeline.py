import numpy as np

import corpus_pipeline
from hazecast.storage.scratch import materialize
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    replace_random_words,
    generate_text,
    encode_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tests.test_executor_loss import losing_shuffles

CLEAN_ROWS = [
    {"text": generate_text(seed, 80, lang), "lang": lang, "source": lang}
    for lang in SYLLABLES
    for seed in range(12)
]
LONG_TEXT = generate_text(50, 30_000)

# Additional documents paired with their expected text (None if dropped). The password is a dummy test value.
CLEANING_CASES = [
    ({"text": None}, None),
    ({"text": ""}, None),
    ({"text": "12 34 !!"}, None),
    *(
        (
            {
                "text": f"{generate_text(20 + n, 60)}\n{generate_text(30, 9)}",
                "source": "site",
            },
            generate_text(20 + n, 60),
        )
        for n in range(3)
    ),
    ({"text": generate_text(30, 9), "source": "site"}, None),
    ({"text": CLEAN_ROWS[0]["text"].upper()}, None),
    ({"text": replace_random_words(CLEAN_ROWS[1]["text"], 1, 0)}, None),
    (
        {"text": f"{generate_text(40, 60)} password=7d03be91c4f25a68e0"},
        f"{generate_text(40, 60)} password=[REDACTED]",
    ),
    ({"text": LONG_TEXT}, LONG_TEXT),
    ({"doc_id": 2, **CLEAN_ROWS[2]}, None),
]
INPUT_ROWS = CLEAN_ROWS + [row for row, _ in CLEANING_CASES]
EXPECTED_TEXTS = {
    doc_id: text
    for doc_id, text in enumerate(
        [row["text"] for row in CLEAN_ROWS] + [t for _, t in CLEANING_CASES]
    )
    if text
}


def test_each_stage_cleans_documents_and_preserves_schema(spark):
    docs = with_conflicting_columns(
        documents(spark, INPUT_ROWS), "score", "n_dropped", "kept", "findings", "id"
    )
    dropped_counts = []
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""), name)
        dropped_counts.append(len(INPUT_ROWS) - docs.count())
        assert docs.dtypes == input_dtypes
    assert dropped_counts == [3, 4, 7, 7]
    assert collect_sorted_rows(docs, "doc_id", "text", "n_chars", "score") == [
        (doc_id, text, len(text), "extra") for doc_id, text in EXPECTED_TEXTS.items()
    ]
    assert not docs.where("lang IS NULL").count()


def test_pipeline_recovers_from_lost_shuffle_output(spark, tmp_path):
    documents(spark, INPUT_ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    with losing_shuffles(spark, every_jobs=12) as shuffle_losses:
        pieces = collect_sorted_rows(
            corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "piece", "ids"
        )
    assert shuffle_losses and {doc_id for doc_id, _, _ in pieces} == set(EXPECTED_TEXTS)
    packed_tokens = np.frombuffer(b"".join(ids for _, _, ids in pieces), "<u4").tolist()
    assert packed_tokens == [
        token for text in EXPECTED_TEXTS.values() for token in [*encode_text(text), 1]
    ]


def test_empty_corpus_returns_no_rows_and_preserves_session_config(spark, tmp_path):
    session = spark.newSession()
    documents(session, []).write.parquet(str(tmp_path / "documents.parquet"))
    original_conf = session.conf.getAll
    assert not corpus_pipeline.run(session, str(tmp_path)).collect()
    assert session.conf.getAll == original_conf


def test_keeps_one_of_three_duplicates_from_same_host(spark):
    article = f"{generate_text(200, 40)}\n{generate_text(201, 40)}"
    texts = [generate_text(seed, 30) for seed in range(97)] + [article] * 3
    docs = documents(spark, [{"text": text, "source": "site"} for text in texts])
    deduplicated_docs = corpus_pipeline.keep_one_of_each_group(
        spark, corpus_pipeline.remove_boilerplate(spark, docs, ""), ""
    )
    assert collect_sorted_rows(deduplicated_docs, "doc_id", "text") == list(
        enumerate(texts[:98])
    )


def test_language_filter_drops_only_texts_without_letters_when_unlabeled(spark):
    docs = documents(
        spark,
        [
            {"text": text, "lang": None}
            for text in (None, "", "12 34", "é", generate_text(0, 20))
        ],
    )
    assert collect_sorted_rows(
        corpus_pipeline.keep_known_languages(spark, docs, ""), "doc_id", "lang"
    ) == [(3, None), (4, None)]


def test_stages_do_not_add_n_chars_when_absent(spark):
    docs = documents(spark, CLEAN_ROWS).drop("n_chars")
    for stage in (corpus_pipeline.remove_boilerplate, corpus_pipeline.redact_secrets):
        assert stage(spark, docs, "").dtypes == docs.dtypes
