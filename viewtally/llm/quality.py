"""Document quality scoring with a small byte-level convolutional network.

Each text is split into overlapping chunks that cover all of it. Each chunk passes through a byte embedding, a
convolution, max pooling and a hidden layer. The hidden activations are then averaged over the chunks and fed to a
sigmoid output. Averaging means that a long text's score reflects the proportion of low-quality content rather than
its worst line.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.llm.arrays import to_byte_buffer, lengths_to_offsets, concat_ranges
from viewtally.llm.frames import shared, select_id_and_text
from viewtally.llm.sampling import collect_sample, sample_per_label

THRESHOLD = 0.3
MAX_TRAINING_DOCUMENTS = 4_000
MAX_TRAINING_BYTES = 32 * 2**20
TRAINING_STEPS = 600
FILTERS = 16

CHUNK_BYTES = 256
CHUNK_STRIDE = 240
FILTER_BYTES = 5

_EMBEDDING_SIZE = 8
_PADDING_ID = 256
# Approximate max-pooled activation of an untrained filter. Subtracted so the hidden layer does not start saturated.
_TYPICAL_MAX_ACTIVATION = 2.5
_CHUNK_BATCH_SIZE = 32
_DOCUMENTS_PER_STEP = 16
_LEARNING_RATE = 0.02
_FILTER_LEARNING_RATE = 0.006
_EMBEDDING_NOISE = 0.5
_MOMENT_DECAYS = (0.9, 0.99)


class Chunks:
    """Overlapping chunks of texts. Each text's last chunk is end-aligned, so only texts under one chunk are padded."""

    def __init__(self, texts: pa.Array):
        self._data, offsets = to_byte_buffer(texts)
        last_chunk_offsets = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
        self.per_text = 1 + -(-last_chunk_offsets // CHUNK_STRIDE)
        self.owners = np.repeat(np.arange(len(texts)), self.per_text)
        chunk_offsets = np.minimum(
            concat_ranges(0, self.per_text) * CHUNK_STRIDE,
            last_chunk_offsets[self.owners],
        )
        self._starts, self._text_ends = (
            offsets[self.owners] + chunk_offsets,
            offsets[self.owners + 1],
        )

    def __iter__(self) -> Iterator[np.ndarray]:
        """Yield batches of chunks as byte ids, padded with ``_PADDING_ID`` past the end of a text."""
        data = self._data if len(self._data) else np.zeros(1, np.uint8)
        for start in range(0, len(self.owners), _CHUNK_BATCH_SIZE):
            batch = slice(start, start + _CHUNK_BATCH_SIZE)
            positions = self._starts[batch, None] + np.arange(CHUNK_BYTES)
            yield np.where(
                positions < self._text_ends[batch, None],
                data.take(positions, mode="clip"),
                np.intp(_PADDING_ID),
            )

    def mean_per_text(self, values: np.ndarray) -> np.ndarray:
        return (
            np.add.reduceat(
                values, lengths_to_offsets(self.per_text)[:-1], dtype=np.float64
            )
            / self.per_text[:, None]
        )


class QualityNetwork(NamedTuple):
    """The model parameters, a few thousand in total. Also used to hold their gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, num_filters: int, rng: np.random.Generator) -> "QualityNetwork":
        """Initialise a network that scores every text 0.5."""
        fan_in = FILTER_BYTES * _EMBEDDING_SIZE
        return cls(
            rng.standard_normal((_PADDING_ID + 1, _EMBEDDING_SIZE), np.float32),
            rng.standard_normal((num_filters, fan_in), np.float32) / fan_in**0.5,
            rng.standard_normal((num_filters, num_filters), np.float32)
            / num_filters**0.5,
            *(np.zeros(size, np.float32) for size in (num_filters, num_filters, 1)),
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality."""
        if not len(texts):
            return np.zeros(0)
        chunks = Chunks(texts)
        pooled = (
            np.concatenate(
                [self._responses(byte_ids).max(axis=2).T for byte_ids in chunks]
            )
            - _TYPICAL_MAX_ACTIVATION
        )
        return self._probability(
            chunks.mean_per_text(np.tanh(pooled @ self.hidden + self.hidden_bias))
        )

    def gradient(self, texts: pa.Array, labels: np.ndarray) -> "QualityNetwork":
        """Compute the mean cross-entropy gradient, backpropagating only through each filter's max window per chunk."""
        chunks = Chunks(texts)
        byte_ids = np.concatenate([self._strongest_windows(batch) for batch in chunks])
        inputs = self.embedding[byte_ids].reshape(*byte_ids.shape[:2], -1)
        pooled = (inputs * self.filters).sum(axis=2) - _TYPICAL_MAX_ACTIVATION
        activations = np.tanh(pooled @ self.hidden + self.hidden_bias)
        features = chunks.mean_per_text(activations)

        grad_logits = (self._probability(features) - labels) / len(texts)
        grad_preact = (
            (grad_logits / chunks.per_text)[chunks.owners, None]
            * self.output
            * (1 - activations**2)
        )
        grad_pooled = grad_preact @ self.hidden.T
        grad_embedding = np.zeros(self.embedding.shape)
        np.add.at(
            grad_embedding,
            byte_ids.ravel(),
            (grad_pooled[:, :, None] * self.filters).reshape(-1, _EMBEDDING_SIZE),
        )
        grad_filters = (grad_pooled[:, :, None] * inputs).sum(axis=0)
        grad_dense = [
            pooled.T @ grad_preact,
            grad_preact.sum(axis=0),
            grad_logits @ features,
            grad_logits.sum(),
        ]
        return self._make([grad_embedding, grad_filters, *grad_dense])

    def _responses(self, byte_ids: np.ndarray) -> np.ndarray:
        """Compute the convolution for every filter, chunk and position as one matrix multiplication."""
        embeddings = self.embedding.take(byte_ids, axis=0).reshape(len(byte_ids), -1)
        windows = sliding_window_view(embeddings, self.filters.shape[1], axis=1)[
            :, ::_EMBEDDING_SIZE
        ]
        flat_windows = np.ascontiguousarray(windows).reshape(-1, self.filters.shape[1])
        return (self.filters @ flat_windows.T).reshape(
            len(self.filters), len(byte_ids), -1
        )

    def _strongest_windows(self, byte_ids: np.ndarray) -> np.ndarray:
        """Return the byte window with the highest activation for each chunk and filter."""
        starts = self._responses(byte_ids).argmax(axis=2).T
        return sliding_window_view(byte_ids, FILTER_BYTES, axis=1)[
            np.arange(len(byte_ids))[:, None], starts
        ]

    def _probability(self, features: np.ndarray) -> np.ndarray:
        return (1 + np.tanh((features @ self.output + self.output_bias) / 2)) / 2


def train_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_bytes: int = MAX_TRAINING_BYTES,
    steps: int = TRAINING_STEPS,
    num_filters: int = FILTERS,
) -> QualityNetwork:
    """Train on 0/1 ``quality`` labels, using up to ``max_documents`` full texts totalling at most ``max_bytes``.

    The classes are sampled equally, then the output bias is corrected for the true class priors. Null labels and
    labels without a matching document are ignored. Rows with the same id count once, with the lower label. If there
    are no labels, the network scores every text 0.5.
    """
    texts = select_id_and_text(docs)
    valid_labels = labels.filter("quality IN (0, 1)").selectExpr(
        "bigint(doc_id) AS doc_id", "int(quality) AS label"
    )
    sampled_docs = sample_per_label(
        texts,
        valid_labels.join(texts.select("doc_id"), "doc_id", "left_semi"),
        max_documents,
    )
    sample = collect_sample(sampled_docs, max_documents, max_bytes)
    targets = sample["label"].to_numpy()
    network = fit_network(sample["text"], targets, steps, num_filters)

    if 0 < targets.sum() < len(targets):
        sample_weights = sample["label_rows"].to_numpy() / np.bincount(targets)[targets]
        network.output_bias[0] += np.log(
            sample_weights[targets == 1][0] / sample_weights[targets == 0][0]
        )
    return network


def fit_network(
    texts: pa.Array, labels: np.ndarray, steps: int, num_filters: int
) -> QualityNetwork:
    """Fit the network with mini-batch Adam and linear learning rate decay. Deterministic for a given input.

    Noise is added to the byte embeddings so the filters do not overfit to the few words of a repetitive text.
    """
    rng = np.random.default_rng(0)
    network = QualityNetwork.untrained(num_filters, rng)
    moments = [np.zeros((2, *parameter.shape)) for parameter in network]
    beta1, beta2 = _MOMENT_DECAYS
    for step in range(1, steps + 1) if len(texts) else ():
        batch = rng.integers(len(texts), size=_DOCUMENTS_PER_STEP)
        noisy_embedding = network.embedding + _EMBEDDING_NOISE * rng.standard_normal(
            network.embedding.shape, np.float32
        )
        gradients = network._replace(embedding=noisy_embedding).gradient(
            texts.take(batch), labels[batch]
        )
        lr_scale = (
            (1 - (step - 1) / steps) * (1 - beta2**step) ** 0.5 / (1 - beta1**step)
        )
        for parameter, gradient, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            first_moment += (1 - beta1) * (gradient - first_moment)
            second_moment += (1 - beta2) * (gradient**2 - second_moment)
            lr = (
                _FILTER_LEARNING_RATE
                if parameter is network.filters
                else _LEARNING_RATE
            )
            parameter -= lr * lr_scale * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def score_quality(
    docs: DataFrame, network: QualityNetwork, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1, based only on the full text) and ``predicted`` (1 if >= ``threshold``).

    Null and empty texts are scored as one chunk of padding, and long texts are not truncated.
    Duplicate rows and rows with a null id are scored normally. Other columns are ignored regardless of name.
    Empty input produces empty output.
    """
    scored = select_id_and_text(docs).select(
        "doc_id", _score_column(docs, network).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, network: QualityNetwork, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows for which ``score_quality`` predicts 1. Preserves all columns and requires no shuffle."""
    return docs.filter(_score_column(docs, network) >= threshold)


def _score_column(docs: DataFrame, network: QualityNetwork) -> Column:
    broadcast_network = shared(docs.sparkSession, network)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_network.value.score(texts))

    return F.arrow_udf(score, "double")("text")
