"""Queries that run each operator with production settings on its full input table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.llm import packing
from hazecast.llm.batches import small_batches
from hazecast.llm.boilerplate import drop_boilerplate_lines
from hazecast.llm.grid_join import find_near_duplicate_vectors
from hazecast.llm.language import fit_language_model, identify_languages
from hazecast.llm.main_text import extract_main_text
from hazecast.llm.near_duplicates import find_near_duplicate_groups
from hazecast.llm.piece_lattice import encode_pieces
from hazecast.llm.quality import apply_quality_rules
from hazecast.llm.repeats import remove_duplicate_substrings
from hazecast.llm.secret_examples import generate_synthetic_findings
from hazecast.llm.secret_scan import fit_secret_forest, scan_secrets
from hazecast.llm.token_store import write_token_store
from hazecast.llm.tokens import vocabulary_path
from hazecast.sources.inputs import input_path
from hazecast.storage.scratch import materialize, scratch_path

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, table_name))


def checksummed_pieces(docs_df: DataFrame) -> DataFrame:
    """Tokenize documents into pieces for sequence packing and add a CRC-32 checksum of each piece's ids."""
    pieces_df = packing.tokenize_into_pieces(
        docs_df, vocabulary_path(WORD_VOCABULARY), end_id=1
    )
    return pieces_df.selectExpr("*", "crc32(ids) AS ids_crc32")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 4,096-token sequences and return each piece's position."""
    return packing.pack(checksummed_pieces(read_corpus(spark, data_dir)).drop("ids"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new token store and read back each document's location, length and checksum."""
    docs_df = read_corpus(spark, data_dir)
    vocab_path = vocabulary_path(WORD_VOCABULARY)
    store = write_token_store(
        docs_df, scratch_path(spark, "tokens"), vocab_path, end_id=2
    )
    with small_batches(spark):
        return materialize(
            store.documents().selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"),
            "checksums",
        )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    model_path = vocabulary_path(PIECE_MODEL)
    docs_df = read_corpus(spark, data_dir).selectExpr(
        "doc_id", "text", "xxhash64(coalesce(text, '')) AS text_hash"
    )
    return encode_pieces(
        docs_df, model_path, keep=["doc_id", "text_hash"], read_back=True
    ).selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "xxhash64(decoded) = text_hash AS round_trip",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, with flags for failing on length or repetition and passing all rules."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return apply_quality_rules(
        read_corpus(spark, data_dir), report=metric_cols
    ).selectExpr(
        "doc_id",
        *metric_cols,
        "n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed",
        "kept"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% of documents marked ``held_out``."""
    held_out_expr = "crc32(string(doc_id)) % 4 <=> 2 AS held_out"
    docs_df = read_corpus(spark, data_dir).selectExpr(
        "doc_id", "text", "lang", held_out_expr
    )
    predictions_df = identify_languages(
        docs_df, fit_language_model(docs_df.where("NOT held_out"))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a similarity threshold of 0.75."""
    return find_near_duplicate_groups(read_corpus(spark, data_dir))


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in more than 2% of the documents from the same source."""
    cleaned_df = drop_boilerplate_lines(read_corpus(spark, data_dir))
    return cleaned_df.select("doc_id", "source", "text", "n_lines", "n_dropped")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's scored secret candidates and its text with detected secrets redacted."""
    scanned_df = scan_secrets(
        read_corpus(spark, data_dir),
        fit_secret_forest(generate_synthetic_findings(spark)),
        path="source",
    )
    return scanned_df.selectExpr(
        "doc_id",
        "bigint(size(findings)) AS n_candidates",
        "n_secrets",
        "findings",
        "text",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's near-duplicate links and group within its label, using a cosine threshold of 0.93."""
    return find_near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    return extract_main_text(read_corpus(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier 100-byte substrings and return per-document stats and a hash of the remaining text."""
    deduplicated_df = remove_duplicate_substrings(
        read_corpus(spark, data_dir).select("doc_id", "text"), as_bytes=True
    )
    return deduplicated_df.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(text, 256) AS kept_sha256",
    )
