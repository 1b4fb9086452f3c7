"""Language identification using kernel ridge regression with a string kernel.

The kernel is the blended-spectrum presence kernel: the number of distinct 1- to 4-byte n-grams shared by two
lowercased texts, normalized so that self-similarity is 1. The Nyström method restricts the regression to the span
of a few *landmark* texts, so each task only accumulates a small matrix. A one-vs-rest regression is fitted per
language. For inference, the landmark coefficients are converted to one weight per n-gram and language, and each
batch's presence matrix is multiplied by these weights.

Presence features ignore n-gram frequency, so one foreign-language paragraph could outweigh a whole page. Each text
is therefore split into short, equal-length passages and represented by the mean over its passages.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.llm.arrays import (
    Batches,
    to_byte_buffer,
    from_byte_buffer,
    rebatch_by_size,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
)
from viewtally.llm.frames import drop_null_ids, shared, select_id_and_text
from viewtally.llm.sampling import collect_sample, sample_per_label

UNDETERMINED = "und"
MAX_TRAINING_DOCUMENTS = 10_000
LANDMARKS = 256
LANDMARK_BYTES = 2 * 2**20
RIDGE = 0.01
PASSAGE_BYTES = 512

_LONGEST_GRAM = 4
# This byte never occurs in valid UTF-8, so it can pad windows that extend past the end of a text.
_FILLER = 0xFF
_LETTER = r"\p{L}"
_SLICE_BYTES = 2**19
_PASSAGES_AT_ONCE = 64
_MATRIX_CELLS = 2**23
_MAX_TRAINING_TASKS = 32


class NgramMatrix:
    """Sparse n-gram presence matrix with one row per text and one column per entry of ``grams``."""

    def __init__(self, texts: pa.Array):
        self.texts = len(texts)
        windows, text_indices = _distinct_byte_ngrams(texts)
        # The windows are sorted, so their prefixes of any length are also sorted.
        is_run_start = mark_run_starts(windows)
        distinct_windows = windows[is_run_start]
        window_indices = np.cumsum(is_run_start) - 1
        self._rows = text_indices
        self._columns = []
        ngrams = []
        for length in range(1, _LONGEST_GRAM + 1):
            prefixes = distinct_windows >> 8 * (_LONGEST_GRAM - length)
            is_run_start = mark_run_starts(prefixes)
            self._columns.append(
                (sum(map(len, ngrams)) + np.cumsum(is_run_start) - 1)[window_indices]
            )
            ngrams.append(prefixes[is_run_start] | length << 8 * _LONGEST_GRAM)
        self.grams = np.concatenate(ngrams)

    def presence(self, start: int, end: int) -> np.ndarray:
        """Return the dense binary presence matrix for ``grams[start:end]``, with one row per n-gram."""
        ngrams = self.grams[start:end]
        matrix = np.zeros((len(ngrams), self.texts), np.float32)
        for columns in self._columns:
            block_slice = slice(*np.searchsorted(columns, [start, end]))
            matrix.ravel()[
                (columns[block_slice] - start) * self.texts + self._rows[block_slice]
            ] = 1
        matrix[ngrams & 0xFF == _FILLER] = 0
        return matrix

    def in_blocks(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (n-grams, dense presence matrix) pairs in blocks of bounded size."""
        block_size = _MATRIX_CELLS // max(self.texts, 1)
        for start in range(0, len(self.grams), block_size):
            yield self.grams[start : start + block_size], self.presence(
                start, start + block_size
            )

    def project(
        self, vocabulary: np.ndarray, weights: "np.ndarray | _Landmarks"
    ) -> np.ndarray:
        """Multiply each L2-normalized presence vector by ``weights``, whose rows align with the sorted ``vocabulary``."""
        products = np.zeros((self.texts, weights.shape[1]))
        ngram_counts = np.zeros(self.texts)
        for block_ngrams, presence in self.in_blocks():
            indices = np.minimum(
                np.searchsorted(vocabulary, block_ngrams), len(vocabulary) - 1
            )
            in_vocabulary = vocabulary[indices] == block_ngrams
            products += presence.T @ (weights[indices] * in_vocabulary[:, None])
            ngram_counts += np.ones(len(block_ngrams), np.float32) @ presence
        return products / np.sqrt(np.maximum(ngram_counts, 1))[:, None]


@dataclass(frozen=True)
class LanguageModel:
    """Classifier with one weight per language and landmark n-gram, so the landmarks' total bytes bound its size."""

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        labels = pa.array([*self.languages, UNDETERMINED])
        if not self.languages:
            return labels.take(np.zeros(len(texts), int)), np.zeros(len(texts))
        scores = _project_texts(texts, self.grams, self.weights)
        has_letter = (
            pc.match_substring_regex(texts, _LETTER)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        label_indices = np.where(has_letter, scores.argmax(axis=1), len(self.languages))
        return labels.take(label_indices), np.where(
            has_letter, scores.max(axis=1).clip(0, 1), 0.0
        )


def train_language_model(
    docs_df: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    landmarks: int = LANDMARKS,
    ridge: float = RIDGE,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on up to ``max_documents`` full documents, balanced by language.

    The landmarks are the middle passages of documents selected round-robin across languages, totalling at most
    ``LANDMARK_BYTES``. Set ``landmarks`` high enough to allow several per language.

    Rows with a null id, a null language or no letters are ignored, and rows that share an id count once. If no usable
    rows remain, the model has no languages and always predicts ``und``.
    """
    labels_df = (
        drop_null_ids(docs_df)
        .filter("lang IS NOT NULL")
        .selectExpr("bigint(doc_id) AS doc_id", "string(lang) AS label")
    )
    sample_df = sample_per_label(
        select_id_and_text(docs_df), labels_df, max_documents
    ).filter(F.col("text").rlike(_LETTER))
    languages = sorted(
        row.label for row in sample_df.select("label").distinct().collect()
    )
    landmark_texts = collect_sample(
        sample_df, max(landmarks, len(languages)), LANDMARK_BYTES
    )["text"]
    if not len(landmark_texts):
        return LanguageModel([], np.zeros(0, np.int64), np.zeros((0, 0), np.float32))

    passages, offsets = _split_passages(landmark_texts)
    basis = _LandmarkMatrix(passages.take((offsets[:-1] + offsets[1:]) // 2))
    moments = _compute_normal_equations(sample_df, basis, languages)
    covariance = moments[:, : len(landmark_texts)]
    targets = moments[:, len(landmark_texts) :]
    # Use least squares because duplicate landmarks make the system singular.
    coefficients = np.linalg.lstsq(
        covariance + ridge * basis.own_kernel, targets, rcond=1e-10
    )[0]
    return LanguageModel(languages, basis.grams, basis.fold(coefficients))


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its untruncated text alone, returning ``doc_id``, ``lang_pred`` and ``score``.

    The score is the highest regression output, clipped to [0, 1]. Ties go to the language that sorts first. Texts that
    are null or have no letters get ``und`` with score 0. Duplicate rows and rows with a null id are scored normally.
    Other columns are ignored regardless of name. Empty input produces an empty result.
    """
    broadcast_model = shared(docs_df.sparkSession, model)

    def predict_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, _SLICE_BYTES):
            languages, scores = broadcast_model.value.predict(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}
            )

    return select_id_and_text(docs_df).mapInArrow(
        predict_partition, "doc_id bigint, lang_pred string, score double"
    )


class _LandmarkMatrix:
    """Bit-packed presence matrix of the landmark passages, with one row per n-gram."""

    def __init__(self, passages: pa.Array):
        ngram_matrix = NgramMatrix(passages)
        self.grams = ngram_matrix.grams
        packed_blocks = []
        ngram_counts = np.zeros(len(passages))
        for _, presence in ngram_matrix.in_blocks():
            packed_blocks.append(np.packbits(presence > 0, axis=1))
            ngram_counts += presence.sum(axis=0)
        self._bits = np.concatenate(packed_blocks)
        self._norms = np.sqrt(ngram_counts)
        self.shape = (len(self.grams), len(passages))
        self.own_kernel = ngram_matrix.project(self.grams, self) / self._norms

    def __getitem__(self, rows: np.ndarray | slice) -> np.ndarray:
        """Unpack the selected rows so this object can be indexed like a weight matrix."""
        return np.unpackbits(self._bits[rows], axis=1, count=self.shape[1])

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between ``texts`` and the landmarks."""
        return _project_texts(texts, self.grams, self) / self._norms

    def fold(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert per-landmark coefficients to equivalent per-n-gram weights."""
        scaled_coefficients = (coefficients / self._norms[:, None]).astype(np.float32)
        block_size = _MATRIX_CELLS // self.shape[1]
        return np.concatenate(
            [
                self[start : start + block_size] @ scaled_coefficients
                for start in range(0, len(self.grams), block_size)
            ]
        )


def _compute_normal_equations(
    sample_df: DataFrame, basis: _LandmarkMatrix, languages: list[str]
) -> np.ndarray:
    """Compute ``K.T @ [K, Y]``, where K is the sample-by-landmark kernel matrix and Y holds the one-hot labels."""
    spark = sample_df.sparkSession
    broadcast_basis = shared(spark, basis)
    shape = (basis.shape[1], basis.shape[1] + len(languages))

    def accumulate_moments(batches: Batches) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(shape)
        for batch in rebatch_by_size(batches, _SLICE_BYTES):
            kernel = broadcast_basis.value.kernel(batch["text"])
            targets = pc.index_in(batch["label"], pa.array(languages)).to_numpy()[
                :, None
            ] == np.arange(len(languages))
            partial_sum += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"total": [partial_sum.tobytes()]})

    repartitioned_df = sample_df.select("label", "text").repartition(
        min(spark.sparkContext.defaultParallelism, _MAX_TRAINING_TASKS)
    )
    return sum(
        np.frombuffer(row.total).reshape(shape)
        for row in repartitioned_df.mapInArrow(
            accumulate_moments, "total binary"
        ).collect()
    )


def _split_passages(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into lowercased byte passages. Return them with the offsets delimiting each text's passages."""
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    lengths = np.diff(offsets)
    passage_counts = np.maximum(-(-lengths // PASSAGE_BYTES), 1)
    text_indices = np.repeat(np.arange(len(texts)), passage_counts)
    starts = (
        offsets[text_indices]
        + concat_ranges(0, passage_counts)
        * lengths[text_indices]
        // passage_counts[text_indices]
    )
    return from_byte_buffer(
        data, np.append(starts, len(data)), pa.binary()
    ), lengths_to_offsets(passage_counts)


def _project_texts(
    texts: pa.Array, vocabulary: np.ndarray, weights: np.ndarray | _LandmarkMatrix
) -> np.ndarray:
    """Average ``NgramMatrix.project`` over the passages of each text."""
    passages, offsets = _split_passages(texts)
    chunks = (
        passages[start : start + _PASSAGES_AT_ONCE]
        for start in range(0, len(passages), _PASSAGES_AT_ONCE)
    )
    projected = np.concatenate(
        [NgramMatrix(chunk).project(vocabulary, weights) for chunk in chunks]
    )
    return np.add.reduceat(projected, offsets[:-1]) / np.diff(offsets)[:, None]


def _distinct_byte_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (integer-encoded 4-byte window, text index) pairs in ascending order."""
    data, offsets = to_byte_buffer(texts)
    data = np.insert(data, np.repeat(offsets[1:], _LONGEST_GRAM), _FILLER)
    n_windows = len(data) - _LONGEST_GRAM
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets) + _LONGEST_GRAM)[
        :n_windows
    ]
    windows = np.ndarray(n_windows, ">u4", data, strides=1).astype(np.int64)
    index_bits = len(texts).bit_length()
    pairs = np.sort((windows << index_bits | text_indices)[data[:n_windows] != _FILLER])
    pairs = pairs[mark_run_starts(pairs)]
    return pairs >> index_bits, pairs & (1 << index_bits) - 1
