"""Convert raw documents to packed training sequences: ``python corpus_pipeline.py DATA_DIR OUTPUT``.

Every stage takes ``(spark, docs, sf_dir)`` and operates only on ``docs``. All but the last preserve
the input columns, including any extra ones, and every stage returns an empty DataFrame for empty
input. Texts of any length are processed without truncation.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from threatlens.llm import jaccard, language, mixing, packing, passages
from threatlens.llm.queries import mix_by_words, read_corpus_table
from threatlens.llm.tasks import stored
from threatlens.llm.tokens import token_counts, resolve_tokenizer_path
from threatlens.llm.words import WORD_PATTERN
from threatlens.session import build_session


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the ``lang`` labels and drop documents that match no known language.

    Texts that are null or contain no letters are dropped. Duplicate rows and rows with a null ``lang`` or id
    are classified by their text as usual. If no row is labelled, every text containing a letter is kept.
    """
    return language.filter_identified_documents(
        docs, language.train_language_model(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each connected component at a Jaccard threshold of 0.8.

    Documents with no words or a null id are kept without matching. Rows that share an id are deduplicated.
    """
    return jaccard.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, and drop documents left with no words.

    ``n_chars`` is recomputed for modified texts. Null or empty texts and rows with a null id pass through
    unchanged, and duplicate rows have the same passages removed.
    """
    nested_df = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias("rest")
    )
    cleaned_df = passages.remove_passages(nested_df, passages.find_passages(docs))
    is_modified = col("removed_words") > 0
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = when(is_modified, length("text")).otherwise(
            col("rest.n_chars")
        )
    filtered_df = cleaned_df.filter(~is_modified | col("text").rlike(WORD_PATTERN))
    return filtered_df.select(
        *[
            updated_columns.get(name, col("rest")[name]).alias(name)
            for name in docs.columns
        ]
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents so that source word counts follow cyclic weights of 5, 2 and 1.

    A document appears up to three times and keeps its id. Null counts as a source, and documents with no
    words are dropped. Rows that share an id, including a null id, are repeated the same number of times.
    """
    return mixing.repeat_documents(docs, mix_by_words(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including duplicates, into sequences. A null text yields only the EOS token."""
    return packing.pack_sequences(token_counts(docs, resolve_tokenizer_path()))


STAGES = [
    ("language_id", identify_languages),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("source_mix", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written to the shared workspace and read by the next stage."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents.parquet into a plan of packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
