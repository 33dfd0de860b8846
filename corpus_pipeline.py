"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Filters run first to minimise the input to the expensive passage deduplication. All stages process
untruncated text and return empty output for empty input. All but the last pass through extra
columns, regardless of their names.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from basketindex.llm import (
    exact_dedup,
    language_id,
    packing,
    passage_dedup,
    queries,
    simhash,
)
from basketindex.llm.byte_bpe import resolve_tokenizer_path
from basketindex.session import get_session
from basketindex.sources.workspace import new_work_folder


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or no majority language by word count.

    Null and empty texts are dropped. A null ``lang`` only excludes a document from the training
    sample. If no documents are labelled, every text containing a letter is kept.
    """
    model = language_id.train(docs.filter(~queries.is_held_out()))
    return language_id.drop_unidentified(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalised text, keeping the first.

    Null text is treated as empty. Rows with a null ID are dropped, and only one row is kept for a
    duplicate ID.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each connected component of SimHash near-duplicates.

    Null and blank texts form one component. Rows with a null ID are dropped, and duplicate rows
    are kept or dropped together.
    """
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, and drop documents that become empty.

    Rows with null or empty text or a null ID pass through unchanged. Duplicate rows have the same
    bytes removed.
    """
    return passage_dedup.drop_duplicate_passages(docs, queries.PASSAGE_BYTES)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk a position in a training sequence.

    Every row is packed. Null or empty text produces only the end-of-document token.
    """
    tokenizer_path = resolve_tokenizer_path(queries.BPE_FILE)
    return packing.pack_documents(
        docs, tokenizer_path, queries.END_ID, queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", keep_identified),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks.

    Each stage's output is written to the shared directory as Parquet and read back, so executor
    loss never causes an earlier stage to be recomputed.
    """
    docs = queries.read_table(spark, sf_dir)
    work_dir = new_work_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(get_session(), arguments.data_dir).write.parquet(arguments.output)
