"""Language identification using string kernels (Ionescu, Popescu and Cahill 2016) and the Nystroem approximation.

The kernel counts the distinct character n-grams, up to a maximum length, shared by two texts, normalized so that
self-similarity is 1. Kernel ridge regression fits a one-vs-rest classifier per language as a linear combination of
kernel values against landmark texts. Each text's n-grams are feature-hashed into one row of a binary presence
matrix, so kernels and scores are computed as matrix products over batches of whole texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.llm.tables import checkpoint_and_clean_shuffles
from skytally.llm.workers import Batches, map_batches, ship_package
from skytally.operators.joins import join_lookup
from skytally.sources.folders import scratch_folder

UNDETERMINED = "und"

_SLOT_BITS = 16
_TEXTS_PER_BATCH = 32
_CHARS_PER_CHUNK = 1 << 16
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Fitted classifier with per-language weights for each n-gram hash slot present in any landmark.

    The weights are the product of the landmarks' presence matrix and their dual coefficients, so a single matrix
    product is equivalent to computing the kernel against every landmark and applying those coefficients.
    """

    languages: tuple[str, ...]
    slots: np.ndarray
    weights: np.ndarray
    max_ngram: int


def fit_language_model(
    labelled_docs: DataFrame,
    max_rows_per_language: int = 2000,
    n_landmarks: int = 256,
    max_ngram: int = 4,
    ridge: float = 0.05,
    max_languages: int = 512,
) -> LanguageModel:
    """Fit a classifier on ``text`` and ``lang``, using up to ``max_rows_per_language`` distinct texts per language.

    The sample and landmarks are selected by hash, so they do not depend on partitioning. Rows with a null language
    or no letters are ignored; if no rows remain, the model has no languages.

    The model is broadcast and takes up to 256 KB per language, so exceeding ``max_languages`` raises ``ValueError``.
    """
    spark = labelled_docs.sparkSession
    with scratch_folder(spark) as scratch:
        sample = checkpoint_and_clean_shuffles(
            _sample_per_language(labelled_docs, max_rows_per_language), scratch
        )
        languages = tuple(
            sorted(
                row.lang
                for row in sample.select("lang").distinct().take(max_languages + 1)
            )
        )
        if len(languages) > max_languages:
            raise ValueError(
                f"The column lang has more than {max_languages} values; clean it or raise max_languages."
            )
        if not languages:
            return LanguageModel(
                (), np.zeros(0, np.int64), np.zeros((0, 0), np.float32), max_ngram
            )

        landmark_docs = sample.orderBy("draw", "lang").limit(n_landmarks)
        packed = map_batches(
            landmark_docs, partial(_packed_presence, max_ngram=max_ngram), "bits binary"
        ).collect()
        presence = np.unpackbits(
            [np.frombuffer(row.bits, np.uint8) for row in packed], axis=1
        )
        slots = np.flatnonzero(presence.any(axis=0))
        landmarks = spark.sparkContext.broadcast((slots, presence[:, slots]))
        partial_sums = map_batches(
            sample.repartition(spark.sparkContext.defaultParallelism),
            partial(
                _normal_equations,
                landmarks=landmarks,
                languages=languages,
                max_ngram=max_ngram,
            ),
            "cell bigint, value double",
        )
        sums = (
            partial_sums.groupBy("cell")
            .agg(F.sum("value").alias("value"))
            .toArrow()
            .sort_by("cell")
        )
        landmarks.destroy()

    landmark_features = _normalize_rows(presence[:, slots])
    gram, targets = np.hsplit(
        sums["value"].to_numpy().reshape(len(landmark_features), -1),
        [len(landmark_features)],
    )
    # Whitening by the landmark kernel matrix gives the Nystroem features, reducing this to ordinary ridge regression.
    eigenvalues, eigenvectors = np.linalg.eigh(
        (landmark_features @ landmark_features.T).astype(float)
    )
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    regularized_gram = whitening.T @ gram @ whitening + ridge * np.eye(
        whitening.shape[1]
    )
    coefficients = whitening @ np.linalg.solve(regularized_gram, whitening.T @ targets)
    return LanguageModel(
        languages,
        slots,
        landmark_features.T @ coefficients.astype(np.float32),
        max_ngram,
    )


def predict_language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Return a struct column with the predicted ``lang`` and its ``score``.

    The score is that language's share of the sum of positive outputs, from 0 to 1. Ties are broken alphabetically.
    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
    """
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
    )
    if not model.languages:
        return undetermined
    ship_package(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def classify(texts: pa.Array) -> pa.Array:
        return _classify(broadcast_model.value, texts)

    return F.when(_has_letter(text), classify(text)).otherwise(undetermined)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep documents that contain a letter and have a language score of at least ``min_score``.

    If the model has no languages, only the letter check applies. Rows are filtered on their text alone and are
    returned unchanged.
    """
    if not model.languages:
        return docs.filter(_has_letter(F.col("text")))
    prediction = predict_language(docs.sparkSession, model, F.col("text"))
    return docs.filter(_has_letter(F.col("text")) & (prediction["score"] >= min_score))


def presence_matrices(texts: pa.Array, max_ngram: int) -> Iterator[np.ndarray]:
    """Yield a boolean matrix per batch, with one row per text marking the hash slots of its lowercased n-grams."""
    for batch_start in range(0, len(texts), _TEXTS_PER_BATCH):
        batch = (
            texts[batch_start : batch_start + _TEXTS_PER_BATCH]
            .cast(pa.large_binary())
            .to_pylist()
        )
        presence = np.zeros((len(batch), 1 << _SLOT_BITS), bool)
        for row, text in zip(presence, batch):
            text = f" {(text or b'').decode(errors='replace').lower()} "
            for start in range(0, len(text), _CHARS_PER_CHUNK):
                chunk = text[start : start + _CHARS_PER_CHUNK + max_ngram - 1]
                code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
                hashes = np.ones(len(code_points) + 1, np.uint32)
                for offset in range(min(max_ngram, len(code_points))):
                    hashes = (hashes[:-1] + code_points[offset:]) * _MULTIPLIER
                    row[(hashes >> 32 - _SLOT_BITS).astype(np.intp)] = True
        yield presence


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample_per_language(labelled_docs: DataFrame, max_rows: int) -> DataFrame:
    """Sample each language's distinct texts by lowest hash, returning ``lang``, ``text`` and 1-based rank ``draw``."""
    docs = labelled_docs.filter(F.col("lang").isNotNull() & _has_letter(F.col("text")))
    docs = docs.select(
        F.col("lang").cast("string"), F.xxhash64("text").alias("hash"), "text"
    )
    # Downsample each language to slightly more than max_rows first, so that only those rows need ranking.
    fractions = docs.groupBy("lang").agg(
        (1.25 * max_rows / F.approx_count_distinct("hash")).alias("share")
    )
    downsampled = join_lookup(
        docs, checkpoint_and_clean_shuffles(fractions), ["lang"]
    ).filter(F.col("hash") / 2.0**64 + 0.5 <= F.col("share"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    return (
        downsampled.distinct()
        .select("lang", "text", rank.alias("draw"))
        .filter(F.col("draw") <= max_rows)
    )


def _packed_presence(batches: Batches, max_ngram: int) -> Batches:
    for batch in batches:
        for presence in presence_matrices(batch["text"], max_ngram):
            yield pa.record_batch(
                {"bits": [row.tobytes() for row in np.packbits(presence, axis=1)]}
            )


def _normal_equations(
    batches: Batches, landmarks: Broadcast, languages: tuple[str, ...], max_ngram: int
) -> Batches:
    """Yield flattened partial sums of [K'K | K'Y] for the text-landmark kernel matrix K and one-hot labels Y."""
    slots, landmark_presence = landmarks.value
    landmark_features = _normalize_rows(landmark_presence)
    sums = np.zeros((len(landmark_features), len(landmark_features) + len(languages)))
    for batch in batches:
        kernels = _project_texts(
            batch["text"], slots, landmark_features.T, max_ngram
        ).astype(float)
        one_hot_labels = np.eye(len(languages))[
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        ]
        sums += kernels.T @ np.hstack([kernels, one_hot_labels])
    yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})


def _classify(model: LanguageModel, texts: pa.Array) -> pa.Array:
    outputs = _project_texts(texts, model.slots, model.weights, model.max_ngram).astype(
        float
    )
    clipped_outputs = np.maximum(outputs, 0)
    scores = clipped_outputs.max(axis=1) / np.maximum(
        clipped_outputs.sum(axis=1), np.finfo(float).tiny
    )
    languages = pa.array(model.languages).take(outputs.argmax(axis=1))
    return pa.StructArray.from_arrays(
        [languages, pa.array(scores.round(4))], ["lang", "score"]
    )


def _project_texts(
    texts: pa.Array, slots: np.ndarray, matrix: np.ndarray, max_ngram: int
) -> np.ndarray:
    """Multiply the texts' L2-normalized presence vectors by ``matrix``, which has one row per entry in ``slots``."""
    projections = [matrix[:0]]
    for presence in presence_matrices(texts, max_ngram):
        norms = np.sqrt([[np.count_nonzero(row)] for row in presence], dtype=np.float32)
        projections.append(
            presence.take(slots, axis=1).astype(np.float32) @ matrix / norms
        )
    return np.concatenate(projections)


def _normalize_rows(presence: np.ndarray) -> np.ndarray:
    return presence / np.sqrt(presence.sum(axis=1, keepdims=True), dtype=np.float32)
