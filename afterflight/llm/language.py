"""Language identification with a string kernel (Ionescu, Popescu and Cahill, 2014).

The kernel of two texts counts their shared character n-grams up to a maximum length, normalized so that a text's
self-similarity is 1. N-grams are hashed into a fixed number of buckets. A few hundred training texts serve as
Nyström landmarks: tasks accumulate the normal equations of a one-vs-rest ridge regression on the kernel values
between texts and landmarks. Scoring a batch of texts takes two matrix multiplications and no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterflight.functions.sql import extend, aggregate_by
from afterflight.llm.arrays import (
    lengths_to_offsets,
    slice_batches,
    pack_binary_column,
    unpack_column,
)
from afterflight.llm.corpus import select_id_and_text, uniform
from afterflight.plans.ordering import ranked
from afterflight.plans.shipping import ship_package
from afterflight.plans.staging import collect_at_most, create_local_df

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 1000
_HASH_BITS = 16
_TEXTS_PER_MATMUL = 256
_EXAMPLES_PER_TASK = 1500
_HAS_LETTER = r"text RLIKE r'\p{L}'"


def hash_ngram_features(texts: pa.Array, max_order: int) -> np.ndarray:
    """Return one boolean row per text, marking the hash buckets of its lowercased 1- to ``max_order``-grams."""
    lowered = pc.utf8_lower(texts)
    lengths = pc.utf8_length(lowered).to_numpy()
    code_points = np.frombuffer(
        str(unpack_column(lowered)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    # N-grams that cross a text boundary are written to an extra last row, which is discarded.
    features = np.zeros((len(texts) + 1, 1 << _HASH_BITS), dtype=bool)
    row_offsets = (np.arange(len(texts)) << _HASH_BITS).repeat(lengths)
    text_ends = lengths_to_offsets(lengths)[1:]
    hashes = np.ones(len(code_points), dtype=np.uint32)
    for order in range(1, max_order + 1):
        last_chars = code_points[order - 1 :]
        hashes = (hashes[: len(last_chars)] ^ last_chars) * np.uint32(0x9E3779B1)
        features.ravel()[
            row_offsets[: len(last_chars)] + (hashes >> (32 - _HASH_BITS))
        ] = True
        row_offsets[text_ends[lengths >= order] - order] = len(texts) << _HASH_BITS
    return features[:-1]


@dataclass(frozen=True)
class Landmarks:
    """Reference texts for the kernel approximation, stored as bit-packed ``hash_ngram_features`` rows."""

    bits: np.ndarray
    max_order: int

    @cached_property
    def _basis(self) -> tuple[np.ndarray, np.ndarray]:
        """The hash buckets used by any landmark, and the landmarks as L2-normalized columns over those buckets."""
        features = np.unpackbits(self.bits, axis=1)
        buckets = np.flatnonzero(features.any(axis=0))
        return buckets, features[:, buckets].T / np.sqrt(
            features.sum(axis=1), dtype=np.float32
        )

    def own_kernel(self) -> np.ndarray:
        """Return the Gram matrix of the landmarks."""
        return (self._basis[1].T @ self._basis[1]).astype(float)

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Return the kernel matrix between ``texts`` and the landmarks."""
        (buckets, basis), blocks = self._basis, []
        for start in range(0, len(texts), _TEXTS_PER_MATMUL):
            features = hash_ngram_features(
                texts[start : start + _TEXTS_PER_MATMUL], self.max_order
            )
            norms = np.sqrt([np.count_nonzero(row) or 1 for row in features])
            blocks.append(
                features.take(buckets, axis=1).astype(np.float32)
                @ basis
                / norms[:, None]
            )
        return np.concatenate(blocks)


@dataclass(frozen=True)
class LanguageModel:
    """Trained languages and a landmark-by-language weight matrix. Model size is bounded by the hyperparameters."""

    languages: list[str]
    landmarks: Landmarks | None = None
    weights: np.ndarray | None = None


def train_language_model(
    docs: DataFrame,
    max_examples: int = 2000,
    n_landmarks: int = 256,
    max_order: int = 4,
    penalty: float = 0.01,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, using at most ``max_examples`` distinct texts per language.

    Texts are sampled by hash and are not truncated. Landmarks are split evenly across languages, with at least one
    each. Rows with a null language or no letters are skipped, and duplicate rows count once. If there are no training
    examples, the model has no languages.
    """
    spark = docs.sparkSession
    ship_package(spark)
    languages, examples = _sample_training_examples(docs, max_examples)
    if not languages:
        return LanguageModel(languages)
    landmark_texts = examples.filter(
        f"place <= {max(1, n_landmarks // len(languages))}"
    ).select("label", "place", "text")
    features = landmark_texts.mapInArrow(
        partial(_featurize_batches, max_order), "label int, place int, bits binary"
    ).toArrow()
    bits = unpack_column(
        features.sort_by([("label", "ascending"), ("place", "ascending")])["bits"]
    )[0].reshape(len(features), -1)

    landmarks_bc = spark.sparkContext.broadcast(Landmarks(bits, max_order))
    # Coalesce because each task emits a fixed-size matrix, regardless of how many texts it processes.
    coalesced = examples.coalesce(
        1 + len(languages) * max_examples // _EXAMPLES_PER_TASK
    )
    partial_sums = coalesced.mapInArrow(
        partial(_accumulate_normal_equations, landmarks_bc, len(languages)),
        "cell bigint, value double",
    )
    sums = (
        partial_sums.groupBy("cell")
        .sum("value")
        .toArrow()
        .sort_by("cell")[1]
        .to_numpy()
        .reshape(len(bits), -1)
    )
    normal_matrix = (
        sums[:, : len(bits)] + penalty * Landmarks(bits, max_order).own_kernel()
    )
    return LanguageModel(
        languages,
        Landmarks(bits, max_order),
        np.linalg.lstsq(normal_matrix, sums[:, len(bits) :], 1e-10)[0],
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (the top regression output clipped to [0, 1]) for each row.

    Predictions depend only on the text, which is not truncated. Null texts and texts without letters get ``und`` with
    score 0, as do all rows if the model has no languages. Ties are broken by language sort order. Duplicate rows and
    null ids get no special handling. Other columns are ignored, and empty input returns no rows.
    """
    texts = select_id_and_text(docs)
    if not model.languages:
        return texts.selectExpr(
            "doc_id", f"'{UNDETERMINED_LANGUAGE}' AS lang_pred", "0D AS score"
        )
    ship_package(docs.sparkSession)
    predict = partial(_predict_batches, docs.sparkSession.sparkContext.broadcast(model))
    schema = "doc_id bigint, lang_pred string, score double"
    return extend(texts, {"has_letter": _HAS_LETTER}).mapInArrow(predict, schema)


def _sample_training_examples(
    docs: DataFrame, max_examples: int
) -> tuple[list[str], DataFrame]:
    """Return the sorted languages and the sampled texts with ``label`` (language index) and ``place`` (rank in label).

    A first pass counts the texts per language, so that only slightly more than the requested sample is shuffled.
    """
    labelled = docs.selectExpr("string(lang) AS lang", "text").filter(
        f"lang IS NOT NULL AND {_HAS_LETTER}"
    )
    labelled = extend(labelled, {"draw": uniform("text")})
    counts_df = aggregate_by(
        labelled, ["lang"], {"n_texts": "approx_count_distinct(draw)"}
    )
    counts = sorted(collect_at_most(counts_df, MAX_LANGUAGES, "languages"))
    fractions = [
        (lang, label, (1.25 * max_examples + 50) / n_texts)
        for label, (lang, n_texts) in enumerate(counts)
    ]
    fractions_df = F.broadcast(
        create_local_df(
            docs.sparkSession, fractions, "lang string, label int, share double"
        )
    )
    sampled = (
        labelled.join(fractions_df, "lang")
        .filter("draw <= share")
        .dropDuplicates(["label", "draw"])
    )
    examples = ranked(
        sampled.select("label", "draw", "text"), ["label"], ["draw"]
    ).filter(f"sort_rank <= {max_examples}")
    return [lang for lang, _ in counts], examples.selectExpr(
        "label", "int(sort_rank) AS place", "text"
    )


def _featurize_batches(
    max_order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        bits = np.packbits(hash_ngram_features(batch["text"], max_order), axis=1)
        yield batch.drop_columns("text").append_column(
            "bits", pack_binary_column(bits, np.arange(len(bits) + 1) * bits.shape[1])
        )


def _accumulate_normal_equations(
    landmarks: Broadcast, n_languages: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's sums of ``K.T @ [K, Y]`` for kernel values K and one-hot targets Y, one row per cell."""
    sums = np.zeros(
        (len(landmarks.value.bits), len(landmarks.value.bits) + n_languages)
    )
    for batch in slice_batches(batches, "text"):
        kernel = landmarks.value.kernel(batch["text"])
        sums += kernel.T @ np.hstack(
            [kernel, batch["label"].to_numpy()[:, None] == np.arange(n_languages)]
        )
    yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})


def _predict_batches(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = shared.value
    for batch in slice_batches(batches, "text"):
        scores = model.landmarks.kernel(batch["text"]) @ model.weights
        predictions = pa.array(model.languages).take(scores.argmax(axis=1))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": pc.if_else(
                    batch["has_letter"], predictions, UNDETERMINED_LANGUAGE
                ),
                "score": pc.if_else(
                    batch["has_letter"], scores.max(axis=1).clip(0, 1), 0.0
                ),
            }
        )
