"""Queries that run each corpus operator on its full input table, as functions of ``(spark, data_dir)``.

``data_dir`` contains ``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from threatlens.llm import (
    jaccard,
    language,
    mixing,
    neighbours,
    packing,
    passages,
    quality,
    token_files,
    toxicity,
)
from threatlens.llm.tokens import token_counts, resolve_tokenizer_path
from threatlens.llm.words import word_count
from threatlens.sources.tables import table_location
from threatlens.sources.workspace import new_workspace_path

END_OF_DOCUMENT_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.3


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_location(spark, data_dir, table_name).path)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a row is in ``fold``, using a CRC32 of ``doc_id`` so that other tools can reproduce the split."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def mix_by_words(documents: DataFrame) -> mixing.Mix:
    """Build the default mix, with the corpus word count as the budget and source weights cycling through 5, 2 and 1."""
    doc_sizes = documents.select(
        "doc_id", "source", word_count(col("text")).alias("size")
    )
    return mixing.mix_sources(
        doc_sizes, mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and list the removals per document."""
    documents = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return passages.remove_passages(documents, passages.find_passages(documents))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the 20 nearest neighbours by inner product of each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.search_index(
        neighbours.build_index(embeddings), embeddings.filter("vec_id % 20 = 0")
    )


def bit_packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's location, token count and checksum."""
    output_dir = new_workspace_path(spark, "tokens")
    token_files.write_token_files(
        read_corpus_table(spark, data_dir),
        output_dir,
        resolve_tokenizer_path(),
        END_OF_DOCUMENT_ID,
    )
    return (
        token_files.read_token_files(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count, and its connected component and degree at a 0.8 Jaccard threshold."""
    return jaccard.jaccard_join(read_corpus_table(spark, data_dir))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all document tokens into sequences of 256 to 8,192 tokens and return their positions."""
    return packing.pack_sequences(
        token_counts(read_corpus_table(spark, data_dir), resolve_tokenizer_path())
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its text with non-prose lines removed, and whether it is kept."""
    return quality.clean_lines(read_corpus_table(spark, data_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    documents = read_corpus_table(spark, data_dir).withColumn("held_out", in_fold(1, 3))
    model = language.train_language_model(documents.filter("NOT held_out"))
    return language.predict_languages(
        documents.select("doc_id", "held_out", "text"), model
    ).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix takes from each document, with its source's size and target."""
    return mix_by_words(read_corpus_table(spark, data_dir)).documents


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a quarter of the labels from training."""
    documents = read_corpus_table(spark, data_dir)
    is_held_out = in_fold(2, 4)
    model = toxicity.train_toxicity_model(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted_label = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    scored = toxicity.score_toxicity(documents, model)
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted_label.alias("predicted"),
    )
