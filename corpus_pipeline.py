"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. All but the last preserve the input
columns and modify only ``text``, ``n_chars`` and ``lang``; extra columns pass through regardless of their names. No
stage truncates its input text, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from hazecast.llm.batches import configure_arrow_batch_size, small_batches
from hazecast.llm.boilerplate import drop_boilerplate_lines
from hazecast.llm.columns import WHITESPACE_CHARS, restore_columns, stash_columns
from hazecast.llm.language import fit_language_model, identify_languages
from hazecast.llm.near_duplicates import drop_near_duplicates
from hazecast.llm.packing import pack
from hazecast.llm.queries import checksummed_pieces, read_corpus
from hazecast.llm.secret_examples import generate_synthetic_findings
from hazecast.llm.secret_scan import fit_secret_forest, scan_secrets
from hazecast.storage.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or an ambiguous language, and fill null ``lang`` values with the prediction.

    The model is trained on the documents' existing labels. Without labels, only texts with no letters are dropped,
    including null and empty texts. A tie between two languages is ambiguous. Duplicate rows get the same result.
    """
    configure_arrow_batch_size(spark)
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    identified = identify_languages(
        _stash_doc_columns(docs, "text", "lang"), model
    ).where("score > 0 AND NOT ambiguous")
    return restore_columns(
        identified.withColumn("lang", coalesce("lang", "lang_pred")), docs, "lang"
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines per source and drop documents that contain only boilerplate.

    Identical texts and duplicate rows count as one page, so copies of an article reach the next stage intact. Lines
    exactly at the ratio threshold are kept, as are null and empty texts. Documents with a null source form one group.
    """
    cleaned = drop_boilerplate_lines(
        _stash_doc_columns(docs, "text", "source"), count_copies=False
    )
    return _restore_with_updated_text(
        cleaned.where(
            (col("n_dropped") == 0) | col("text").rlike(f"[^{WHITESPACE_CHARS}]")
        ),
        docs,
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each group of exact and near duplicates.

    The similarity threshold of 0.75 is inclusive. Documents with no ID or no words are never treated as duplicates.
    Otherwise, identical rows are reduced to one.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in the document text.

    All rows are kept, including duplicates. Null and empty texts are unchanged. A null source counts as an empty path.
    """
    forest = fit_secret_forest(generate_synthetic_findings(spark))
    return _restore_with_updated_text(
        scan_secrets(_stash_doc_columns(docs, "text", "source"), forest, path="source"),
        docs,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into sequences of 4,096 tokens.

    Returns one row per piece with its token IDs, sequence ID and offset. Only documents longer than a sequence are
    split. A null or empty text yields one piece containing the end token. All rows are packed, including duplicates
    and rows with no ID. Pieces of equal length are ordered by a hash of their ID.
    """
    configure_arrow_batch_size(spark)
    packed = pack(checksummed_pieces(docs))
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir)
    with small_batches(spark):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _stash_doc_columns(docs: DataFrame, *columns: str) -> DataFrame:
    return stash_columns(docs, **{name: col(name) for name in columns})


def _restore_with_updated_text(processed: DataFrame, docs: DataFrame) -> DataFrame:
    updated_cols = [
        name for name in map(str.lower, docs.columns) if name in ("text", "n_chars")
    ]
    return restore_columns(
        processed.withColumn("n_chars", length("text").cast("long")),
        docs,
        *updated_cols,
    )
