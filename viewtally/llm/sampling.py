"""Size-limited stratified sampling of labelled documents for classifier training.

Documents are sampled in id hash order, so the result does not depend on how the input is partitioned.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtally.operators.scaling import materialise

MAX_LABELS = 1_000
_HASH_RANGE = 2**62


def sample_per_label(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` documents, with equal quotas per label, as ``doc_id``, ``text``, ``label`` and ``draw``.

    ``labels`` has ``doc_id`` and ``label``. ``draw`` is the one-based rank within a label, and ``label_rows`` is the
    label's row count before sampling. Sampling uses only ids, so only the selected texts are shuffled.
    """
    counts = materialise(labels.groupBy("label").agg(F.count("*").alias("label_rows")))
    label_count = counts.count()
    if label_count > min(size, MAX_LABELS):
        raise ValueError(
            f"{label_count} labels are too many; a sample of {size} takes {min(size, MAX_LABELS)}"
        )
    quota = size // max(label_count, 1)

    # Prefilter each label to about twice its quota, so the ranking cost does not grow with the label's size.
    hash_fraction = F.pmod(F.xxhash64("doc_id"), F.lit(_HASH_RANGE)) / _HASH_RANGE
    candidates = (
        labels.join(F.broadcast(counts), "label")
        .filter(hash_fraction * F.col("label_rows") <= 2 * quota + 20)
        .distinct()
    )
    ranked = candidates.withColumn(
        "draw",
        F.row_number().over(
            Window.partitionBy("label").orderBy(hash_fraction, "doc_id")
        ),
    )
    sampled_docs = docs.join(
        F.broadcast(ranked.filter(F.col("draw") <= quota)), "doc_id"
    )
    first_row = F.min(F.struct("label", "label_rows", "draw", "text"))
    return materialise(
        sampled_docs.groupBy("doc_id")
        .agg(first_row.alias("row"))
        .select("doc_id", "row.*")
    )


def collect_sample(
    sample: DataFrame, max_documents: int, byte_budget: int
) -> pa.RecordBatch:
    """Collect untruncated documents to the driver in ``draw`` order, skipping any that would exceed either limit."""
    sort_columns = ["draw", "label", "doc_id"]
    sizes = sample.select(
        *sort_columns, F.coalesce(F.octet_length("text"), F.lit(0))
    ).collect()
    selected_ids = []
    for *_, doc_id, size in sorted(sizes):
        if len(selected_ids) < max_documents and size <= byte_budget:
            selected_ids.append(f"{doc_id}L")
            byte_budget -= size
    table = sample.filter(f"doc_id IN ({', '.join(selected_ids) or 'NULL'})").toArrow()
    table = table.sort_by([(column, "ascending") for column in sort_columns])
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], schema=table.schema
    )
