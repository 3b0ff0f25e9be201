"""A document quality classifier using pooled random-indexing vectors, a two-layer network and temperature scaling."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, xxhash64

from creditlake.functions.columns import column
from creditlake.llm.batches import (
    broadcast_model,
    from_matrix,
    release_freed_memory,
    to_matrix,
)
from creditlake.llm.network import MLPClassifier, train_network
from creditlake.llm.random_indexing import (
    IndexVectors,
    WordVectors,
    compute_context_vectors,
)
from creditlake.llm.rows import pack_row, text_bytes, unpacked

MAX_EXAMPLES = 20_000
_CALIBRATION_INTERVAL = 5


@dataclass(frozen=True)
class QualityModel:
    """The word vectors and classifier used for scoring. Size is fixed by buckets and dimensions: 10 MB by default."""

    vectors: WordVectors
    network: MLPClassifier


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    buckets: int = 1 << 15,
    dimensions: int = 64,
    seed: int = 0,
    id_column: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Learn word vectors from all `docs`, and train the classifier on those labelled 0 or 1 in `labels`.

    At most `max_examples` labelled documents are sampled by a seeded hash. Every fifth one is held out for
    temperature calibration. Features come from the text only. Null ids and other label values are ignored,
    conflicting labels are averaged, and duplicate examples count once. With no examples, every score is 0.5.
    """
    index = IndexVectors(buckets, dimensions, seed)
    vectors = WordVectors(index, compute_context_vectors(docs, index, text))
    texts_df = docs.select(
        column(id_column).alias("id"), text_bytes(text).alias("data")
    )
    labels_df = labels.select(
        column(id_column).alias("id"), column(label).cast("double").alias("mark")
    )
    features, y = _collect_training_examples(
        texts_df, labels_df, vectors, max_examples, seed
    )
    if not len(y):
        features = np.zeros((1, vectors.pooled_size))
        y = np.array([0.5])

    # Platt's label smoothing: add one pseudo-example per class to avoid overconfidence on small samples.
    y = y * (1 - 1 / (y.sum() + 2)) + (1 - y) / ((1 - y).sum() + 2)
    targets = np.column_stack([1 - y, y])
    held_out = np.arange(len(y)) % _CALIBRATION_INTERVAL == _CALIBRATION_INTERVAL - 1
    network = train_network(
        features[~held_out],
        targets[~held_out],
        hidden=32,
        steps=1500,
        penalty=0.003,
        seed=seed,
    )
    return QualityModel(
        vectors, network.calibrated(features[held_out], targets[held_out])
    )


def _collect_training_examples(
    texts_df: DataFrame,
    labels_df: DataFrame,
    vectors: WordVectors,
    max_examples: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    vectors_bc = broadcast_model(texts_df.sparkSession, vectors)
    release_freed_memory()

    @arrow_udf("array<float>")
    def embed_texts(texts: pa.Array) -> pa.Array:
        return from_matrix(vectors_bc.value.pool(texts).astype(np.float32))

    sample_key = xxhash64(lit(seed), "id")
    valid_labels_df = (
        labels_df.filter(col("mark").isin(0, 1))
        .groupBy("id")
        .agg(avg("mark").alias("mark"))
    )
    sample_df = (
        valid_labels_df.join(texts_df.select("id").distinct(), "id")
        .orderBy(sample_key, "id")
        .limit(max_examples)
    )
    examples_df = texts_df.join(broadcast(sample_df), "id").select(
        sample_key.alias("draw"), "mark", embed_texts("data").alias("inputs")
    )
    table = (
        examples_df.distinct().orderBy("draw", "inputs").limit(max_examples).toArrow()
    )
    vectors_bc.destroy()
    return to_matrix(table["inputs"], np.float32), table["mark"].to_numpy()


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add `score`, the probability of label 1 given the full text, without dropping rows or shuffling.

    Null, empty and blank texts are all scored as a document with no words.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    release_freed_memory()

    @arrow_udf("double")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                model_bc.value.network.probabilities(
                    model_bc.value.vectors.pool(texts)
                )[:, 1]
            )

    # Mark the UDF as nondeterministic so that Spark does not re-evaluate it for every reference to the column.
    return docs.withColumn("score", score_texts.asNondeterministic()(text_bytes(text)))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float, text: str = "text"
) -> DataFrame:
    """Return the rows whose quality score is at least `threshold`, with their columns unchanged."""
    return unpacked(
        score_quality(pack_row(docs, text=column(text)), model).filter(
            col("score") >= threshold
        )
    )
