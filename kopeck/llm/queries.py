"""Corpus queries with production settings. Each takes ``(spark, data_dir)`` and processes a full table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kopeck.llm.corpus import read_documents, read_pages
from kopeck.llm.exact_dedup import find_exact_duplicates, normalise
from kopeck.llm.html_extraction import (
    extract_main_text,
    fit_weights,
    label_by_landmarks,
)
from kopeck.llm.language_id import identify_languages, train_language_model
from kopeck.llm.license_model import train_license_model
from kopeck.llm.license_scan import scan_licenses
from kopeck.llm.line_dedup import dedup_lines
from kopeck.llm.mixing import MixConfig, plan_mix
from kopeck.llm.packing import tokenize_into_pieces, pack_pieces
from kopeck.llm.quality import evaluate_quality
from kopeck.llm.simhash import find_near_duplicates
from kopeck.llm.token_counts import build_length_histogram
from kopeck.llm.tokenizing import resolve_tokenizer_path

DEDUP_KEEP_POLICY = "largest"
TRAINING_MIX = MixConfig(weights=(3, 1, 2), budget=1.5, max_repeats=2)
TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the thresholds for its language and source."""
    return evaluate_quality(read_documents(spark, data_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group, with its normalised text's SHA-256."""
    hashed_docs = read_documents(spark, data_dir).withColumn(
        "text_sha256", F.sha2(normalise(F.col("text")), 256)
    )
    return find_exact_duplicates(hashed_docs, DEDUP_KEEP_POLICY, carry=["text_sha256"])


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with near duplicates of earlier lines in the corpus removed."""
    return dedup_lines(read_documents(spark, data_dir))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and its near-duplicate component."""
    components = find_near_duplicates(read_documents(spark, data_dir))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_length_histogram(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the document count, quantile and total tokens after truncation for each token length."""
    return build_length_histogram(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(TOKENIZER, tokenizer_dir),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_mix(read_documents(spark, data_dir), TRAINING_MIX)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages whose markup identifies the article."""
    pages = read_pages(spark, data_dir)
    extracted = extract_main_text(pages, fit_weights(label_by_landmarks(pages)))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. About 25% are flagged ``held_out`` and excluded from training."""
    docs = read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(
        2
    )
    predictions = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_plan(read_documents(spark, data_dir), tokenizer_dir)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most likely license family, all declared families and notice count."""
    docs = read_documents(spark, data_dir)
    return scan_licenses(docs, train_license_model(docs)).select(
        "doc_id",
        "license",
        "probability",
        F.array_join("families", ",").alias("families"),
        F.size("notices").cast("long").alias("n_notices"),
    )


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize ``docs`` into pieces and assign their sequence positions, replacing token ids with a checksum."""
    pieces = tokenize_into_pieces(
        docs,
        resolve_tokenizer_path(TOKENIZER, tokenizer_dir),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


ALL_QUERIES = (
    quality_verdicts,
    exact_copies,
    deduplicated_lines,
    simhash_components,
    token_length_histogram,
    source_mix,
    page_texts,
    predicted_languages,
    packed_pieces,
    license_notices,
)
