"""Queries that run the corpus operators on a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length, sha2, size

from basketindex.llm import (
    embedding_dedup,
    exact_dedup,
    html_text,
    language_id,
    licenses,
    packing,
    passage_dedup,
    sentence_pieces,
    simhash,
)
from basketindex.llm.byte_bpe import resolve_tokenizer_path
from basketindex.sources.inputs import input_path

BPE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
END_ID = 2
SEQUENCE_TOKENS = 1024
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
PASSAGE_BYTES = 50
MIN_COSINE = 0.98


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table: ``documents``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(input_path(data_dir, name))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document with the same whitespace-normalised text."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component."""
    return simhash.find_near_duplicates(
        read_table(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each document chunk's position."""
    docs_df = read_table(spark, data_dir)
    return packing.pack_documents(
        docs_df, resolve_tokenizer_path(BPE_FILE), END_ID, SEQUENCE_TOKENS
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on removing 50-byte substrings seen in earlier documents."""
    deduped_df = passage_dedup.remove_duplicate_spans(
        read_table(spark, data_dir), PASSAGE_BYTES
    )
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from language classifier training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs_df = read_table(spark, data_dir)
    model = language_id.train(docs_df.filter(~is_held_out()))
    return language_id.identify_languages(docs_df, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all licence notices in each document."""
    return licenses.find_license_matches(read_table(spark, data_dir))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's component and its count of near duplicates with the same label."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return embedding_dedup.find_near_duplicate_vectors(embeddings_df, MIN_COSINE)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each web page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages"))


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    docs_df = read_table(spark, data_dir)
    encoded_df = sentence_pieces.encode_documents(
        docs_df, resolve_tokenizer_path(PIECE_FILE)
    )
    return encoded_df.withColumn("n_tokens", size("ids").cast("bigint"))
