"""Quality classifier tests. Low-quality examples are generated by adding noise to clean synthetic texts."""

import numpy as np
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, with_ids, generate_text, to_string_array
from viewtally.llm.quality import (
    FILTER_BYTES,
    Chunks,
    QualityNetwork,
    drop_low_quality,
    score_quality,
    train_quality_network,
)
from viewtally.llm.sampling import collect_sample, sample_per_label

LABEL_SCHEMA = "doc_id bigint, quality int"


def example(seed: int, words: int = 80) -> str:
    """Generate an example text, which is low quality when ``seed`` is a multiple of four."""
    return (
        generate_text(seed, words)
        if seed % 4
        else generate_text(seed, words).replace(" ", ["$$$ ", " | ", "!! "][seed % 3])
    )


def windows(data: list[int]) -> set[tuple[int, ...]]:
    return {
        tuple(data[start : start + FILTER_BYTES])
        for start in range(len(data) - FILTER_BYTES + 1)
    }


@pytest.mark.parametrize("length", [256, 257, 496, 497, 20_000])
def test_chunks_cover_every_filter_window(length):
    text = generate_text(length, length)[:length]
    chunks = np.concatenate(list(Chunks(to_string_array([text])))).tolist()
    assert set().union(*map(windows, chunks)) == windows(list(text.encode()))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    shapes = [parameter.shape for parameter in QualityNetwork.untrained(4, rng)]
    network = QualityNetwork(*(rng.standard_normal(shape) / 4 for shape in shapes))
    texts = to_string_array([generate_text(1, 90), "é!", None])
    labels = np.array([1, 0, 1])

    def compute_loss(name: str, delta: np.ndarray) -> float:
        scores = network._replace(**{name: getattr(network, name) + delta}).score(texts)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, shape, gradient in zip(
        network._fields, shapes, network.gradient(texts, labels)
    ):
        step = 1e-7 * rng.standard_normal(shape)
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_scores_unseen_and_edge_case_texts(table):
    labels = [(seed, int(seed % 4 > 0)) for seed in range(300)]
    labels += [*labels[:5], (1, None), (None, 0), (9_999, 0)]
    network = train_quality_network(
        table(with_ids([*map(example, range(299)), None])), table(labels, LABEL_SCHEMA)
    )

    unseen = [(seed, example(seed)) for seed in range(1_000, 1_100)]
    unseen += [
        (2_000, f"{generate_text(1, 2_000)} {example(4, 100_000)}"),
        (2_001, example(5, 100_000)),
        unseen[1],
    ]
    docs = table(unseen)
    predictions = collect_sorted_rows(
        score_quality(docs, network), "doc_id", "predicted"
    )
    assert predictions == sorted((doc_id, int(doc_id % 4 > 0)) for doc_id, _ in unseen)
    filtered_df = drop_low_quality(docs, network)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (doc_id,) for doc_id, is_high_quality in predictions if is_high_quality
    ]

    edge_case_scores = [
        score
        for _, score, _ in collect_sorted_rows(
            score_quality(table([(None, ""), *with_ids(EDGE_CASE_TEXTS)]), network)
        )
    ]
    assert all(0 <= score <= 1 for score in edge_case_scores) and edge_case_scores[
        :3
    ] == pytest.approx([edge_case_scores[0]] * 3)


def test_sampling_respects_limits_and_is_independent_of_partitioning(table):
    docs = table(
        [(seed, "x" * (5_000 if seed % 2 else 100)) for seed in range(2_000)]
    ).select("doc_id", "text")
    labels = docs.selectExpr("doc_id", "int(doc_id < 30) AS label")
    sample = sample_per_label(docs, labels, 100)
    assert collect_sorted_rows(sample.groupBy("label", "label_rows").count()) == [
        (0, 1_970, 50),
        (1, 30, 30),
    ]
    assert collect_sorted_rows(sample) == collect_sorted_rows(
        sample_per_label(docs.repartition(5), labels.repartition(3), 100)
    )
    assert collect_sample(sample, 50, 1_050)["text"].to_pylist() == ["x" * 100] * 10


def test_network_without_training_data_keeps_all_documents(table):
    network = train_quality_network(table([]), table([], LABEL_SCHEMA))
    assert collect_sorted_rows(score_quality(table([(1, "text")]), network)) == [
        (1, 0.5, 1)
    ]
    assert collect_sorted_rows(score_quality(table([]), network)) == []
