"""Language identification using string kernels.

Uses the blended-spectrum presence kernel: the cosine-normalized count of distinct character n-grams,
up to a maximum length, that two texts share. A one-vs-rest kernel ridge regression is fitted per
language with the Nystrom approximation, which expresses the solution as a combination of a few
landmark texts. Case is ignored, and each run of non-letters is treated as a single space.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    col,
    greatest,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
)

from threatlens.functions.draws import SEED, uniform_draw
from threatlens.llm.arrays import mix, sorted_unique
from threatlens.llm.tasks import (
    Columns,
    map_batches,
    release_memory,
    ship_code,
    stored,
    text_slices,
)

UNDETERMINED = "und"
# Block dimensions (texts by n-grams) for presence matrix multiplication.
TEXTS_PER_PRODUCT, NGRAMS_PER_PRODUCT = 64, 8192
# Texts up to this length have equal priority as landmarks; longer ones would only increase the model size.
LANDMARK_CHARACTERS = 4096
TRAINING_TASKS = 8

_LETTER = r"\p{L}"
_NGRAM_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with landmark coefficients collapsed into ``weights``: a row per n-gram, a column per language."""

    languages: tuple[str, ...]
    longest_ngram: int
    ngrams: np.ndarray
    weights: np.ndarray

    def predict(self, texts: Sequence[str]) -> tuple[list[str], np.ndarray]:
        """Return each text's top language, breaking ties alphabetically, and its regression score clipped to [0, 1]."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        scores = _presence_product(
            _hash_ngrams(texts, self.longest_ngram),
            self.ngrams,
            self.weights.__getitem__,
        )
        has_letter = [any(map(str.isalpha, text)) for text in texts]
        label_indices = np.where(has_letter, scores.argmax(axis=1), -1).tolist()
        labels = (*self.languages, UNDETERMINED)
        return [labels[index] for index in label_indices], scores.max(axis=1).clip(
            0, 1
        ) * has_letter


@dataclass(frozen=True)
class _Landmarks:
    """The n-gram vocabulary of the landmark texts, with one presence bit per n-gram and landmark."""

    longest_ngram: int
    ngrams: np.ndarray
    bits: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], longest_ngram: int) -> _Landmarks:
        ngram_sets = _hash_ngrams(texts, longest_ngram)
        ngrams = sorted_unique(np.concatenate(ngram_sets))
        bits = np.zeros((len(ngrams), math.ceil(len(ngram_sets) / 8)), np.uint8)
        for index, ngram_set in enumerate(ngram_sets):
            bits[np.searchsorted(ngrams, ngram_set), index // 8] |= 0x80 >> index % 8
        return cls(
            longest_ngram,
            ngrams,
            bits,
            np.sqrt([len(ngram_set) for ngram_set in ngram_sets]),
        )

    def presence(self, rows: np.ndarray | slice) -> np.ndarray:
        return np.unpackbits(self.bits[rows], axis=1, count=len(self.norms)).astype(
            np.float32
        )

    def kernel(self, texts: Sequence[str]) -> np.ndarray:
        return (
            _presence_product(
                _hash_ngrams(texts, self.longest_ngram), self.ngrams, self.presence
            )
            / self.norms
        )

    def fold(self, coefficients: np.ndarray) -> np.ndarray:
        """Compute per-n-gram weights that give ``kernel(texts) @ coefficients`` without building the kernel matrix."""
        blocks = pairwise(
            [*range(0, len(self.ngrams), NGRAMS_PER_PRODUCT), len(self.ngrams)]
        )
        return np.vstack(
            [
                self.presence(slice(*block)) @ (coefficients / self.norms[:, None])
                for block in blocks
            ]
        )


def train_language_model(
    examples: DataFrame,
    max_examples: int = 8_000,
    n_landmarks: int = 512,
    longest_ngram: int = 4,
    ridge: float = 0.01,
    seed: int = SEED,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using at most ``max_examples`` distinct rows split evenly across languages.

    Rows with a null language or no letters are ignored, as are other columns. With no examples, the
    model has no languages. The result doesn't depend on row order or partitioning.
    """
    sample = _sample_per_language(
        examples.select("lang", "text").filter(isnotnull("lang")), max_examples, seed
    )
    languages = tuple(
        sorted(row.lang for row in sample.select("lang").distinct().collect())
    )
    if not languages:
        return LanguageModel(
            (), longest_ngram, np.zeros(0, np.uint32), np.zeros((0, 0))
        )
    landmark_texts = _decode_texts(
        sample.orderBy("turn", "lang").limit(n_landmarks).toArrow()["text"]
    )
    basis = _Landmarks.of(landmark_texts, longest_ngram)
    compute_sums = partial(
        _normal_equations,
        examples.sparkSession.sparkContext.broadcast(basis),
        languages,
    )
    partial_sums = map_batches(
        sample.repartition(TRAINING_TASKS), compute_sums, "sums binary"
    ).collect()
    sums = sum(np.frombuffer(partial_sum.sums) for partial_sum in partial_sums).reshape(
        len(landmark_texts), -1
    )
    gram, targets = np.hsplit(sums, [len(landmark_texts)])
    # The last term keeps the system nonsingular when two landmarks have the same n-grams.
    coefficients = np.linalg.solve(
        gram
        + ridge * basis.kernel(landmark_texts)
        + 1e-8 * np.eye(len(landmark_texts)),
        targets,
    )
    return LanguageModel(
        languages, longest_ngram, basis.ngrams, _quantize(basis.fold(coefficients), 32)
    )


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and a ``score`` in [0, 1], based only on each row's full ``text``.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has
    no languages. Identical texts get identical results, and empty input produces an empty result.
    """
    predictions = documents.select(
        struct("*").alias("row"),
        _build_prediction_column(documents.sparkSession, model).alias("verdict"),
    )
    scored_row = (
        col("row")
        .withField("lang_pred", col("verdict.lang"))
        .withField("score", col("verdict.score"))
    )
    return predictions.select(inline(array(scored_row)))


def filter_identified_documents(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.2
) -> DataFrame:
    """Return the rows, unchanged, whose text scores at least ``min_score`` for one of the model's languages.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return documents.filter(col("text").rlike(_LETTER))
    predictions = documents.select(
        struct("*").alias("row"),
        inline(array(_build_prediction_column(documents.sparkSession, model))),
    )
    return predictions.filter(
        (col("lang") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")


def _build_prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    ship_code(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> pa.Array:
        predictions = (
            broadcast_model.value.predict(_decode_texts(batch[0]))
            for batch in text_slices([pa.record_batch({"text": texts})])
        )
        result = pa.concat_arrays(
            [
                pa.StructArray.from_arrays(prediction, ["lang", "score"])
                for prediction in predictions
            ]
        )
        release_memory()
        return result

    return arrow_udf(predict_batch, "lang string, score double")(col("text"))


def _sample_per_language(
    examples: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Return a stratified sample, with each text's per-language landmark rank in ``turn``. Few unsampled texts are shuffled."""
    examples = examples.filter(col("text").rlike(_LETTER)).withColumn(
        "draw", uniform_draw(["text"], "lang", seed)
    )
    counts = stored(
        examples.groupBy("lang").agg(
            approx_count_distinct("draw", 0.02).alias("texts")
        ),
        "languages",
    )
    quota = max(max_examples // max(counts.count(), 1), 1)
    candidates = (
        examples.join(counts, "lang")
        .filter(col("draw") * col("texts") < 1.25 * quota + 50)
        .distinct()
    )
    language_window = Window.partitionBy("lang")
    sample = candidates.withColumn(
        "place", row_number().over(language_window.orderBy("draw"))
    ).filter(col("place") <= quota)
    landmark_rank = row_number().over(
        language_window.orderBy(
            greatest(F.length("text"), lit(LANDMARK_CHARACTERS)), "draw"
        )
    )
    return stored(
        sample.select("lang", "text", landmark_rank.alias("turn")), "language-examples"
    )


def _normal_equations(
    basis: Broadcast, languages: tuple, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield one task's partial sum of ``[K'K | K'Y]``, where ``Y`` one-hot encodes each example's language."""
    sums = None
    for batch in text_slices(batches):
        kernel = _quantize(basis.value.kernel(_decode_texts(batch["text"])), 16)
        one_hot_labels = np.eye(len(languages))[
            [languages.index(lang) for lang in batch["lang"].to_pylist()]
        ]
        sums = kernel.T @ np.hstack([kernel, one_hot_labels]) + (
            0 if sums is None else sums
        )
    if sums is not None:
        yield {"sums": [sums.tobytes()]}


def _quantize(values: np.ndarray, bits: int) -> np.ndarray:
    """Round to ``bits`` fractional bits, so that sums are exact and independent of order."""
    return np.round(values * 2.0**bits) / 2.0**bits


def _decode_texts(texts: pa.Array) -> list[str]:
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.binary()).to_pylist()
    ]


@cache
def _build_character_hashes() -> np.ndarray:
    """Build a lookup table of case-insensitive hashes for code points up to the last ideograph. Non-letters map to 0."""
    folded = [
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0
        for c in map(chr, range(0x32400))
    ]
    return (mix(np.array(folded, np.uint64)) >> 32).astype(np.uint32)


def _hash_ngrams(texts: Sequence[str], longest_ngram: int) -> list[np.ndarray]:
    """Return the sorted 32-bit hashes of each text's distinct n-grams."""
    char_hashes = _build_character_hashes()
    ngram_sets = []
    for text in texts:
        codes = char_hashes.take(
            np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4"), mode="clip"
        )
        codes = (
            codes[np.append(True, (codes[1:] | codes[:-1]) != 0)] + _NGRAM_MULTIPLIER
        )
        hashes_by_length = [codes]
        for length in range(1, longest_ngram):
            hashes_by_length.append(
                hashes_by_length[-1][:-1] * _NGRAM_MULTIPLIER + codes[length:]
            )
        ngram_sets.append(sorted_unique(np.concatenate(hashes_by_length)))
    return ngram_sets


def _presence_product(
    ngram_sets: Sequence[np.ndarray],
    vocabulary: np.ndarray,
    get_matrix_rows: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Multiply the sets' L2-normalized presence vectors by a matrix with one row per n-gram in ``vocabulary``."""
    products = []
    for block in batched(ngram_sets, TEXTS_PER_PRODUCT):
        sizes = [len(ngram_set) for ngram_set in block]
        block_ngrams = np.concatenate(block)
        positions = np.searchsorted(vocabulary, block_ngrams)
        in_vocabulary = vocabulary.take(positions, mode="clip") == block_ngrams
        is_used = np.zeros(len(vocabulary), bool)
        is_used[positions[in_vocabulary]] = True
        used_indices = np.flatnonzero(is_used)
        presence = np.zeros((len(block), len(used_indices)), np.uint8)
        presence[
            np.repeat(np.arange(len(block)), sizes)[in_vocabulary],
            np.cumsum(is_used)[positions[in_vocabulary]] - 1,
        ] = 1
        chunks = [
            slice(start, start + NGRAMS_PER_PRODUCT)
            for start in range(0, len(used_indices), NGRAMS_PER_PRODUCT)
        ]
        products.append(
            sum(
                presence[:, chunk] @ get_matrix_rows(used_indices[chunk])
                for chunk in chunks
            )
            / np.sqrt(sizes)[:, None]
        )
    return np.vstack(products)
