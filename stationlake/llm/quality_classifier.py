"""Document quality scoring with an additive model over text-only features."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    avg,
    col,
    greatest,
    lit,
    regexp_count,
    xxhash64,
)

from stationlake.llm import additive_model
from stationlake.llm.additive_model import AdditiveModel, BoostingConfig
from stationlake.llm.columns import split_lines, null_to_empty, unique_column_name
from stationlake.llm.quality_rules import SYMBOL, repeated_lines
from stationlake.llm.text_statistics import word_statistics
from stationlake.sources.workspace import materialize

# Each pattern yields one feature: its match count divided by the word count.
_CHARACTER_CLASSES = {
    "symbols": SYMBOL,
    "capital_runs": r"\p{Lu}{2,}",
    "numbers": "[0-9]+",
    "full_stops": r"\.",
    "commas": ",",
    "exclamations": "[!?]",
}
_WORD_COUNTS = ("word_chars", "n_distinct_words", "n_top_word", "n_repeat_words")

FEATURES = (
    "n_words",
    *(
        f"{name}_per_word"
        for name in (*_WORD_COUNTS, *_CHARACTER_CLASSES, "lines", "dup_lines")
    ),
)


def with_features(docs: DataFrame) -> DataFrame:
    """Add a ``features`` array in ``FEATURES`` order. Null text is treated as empty."""
    stats_col = unique_column_name(docs, "words")
    text = null_to_empty("text")
    stats = col(stats_col)
    counts = (
        *(stats[name] for name in _WORD_COUNTS),
        *(regexp_count(text, lit(pattern)) for pattern in _CHARACTER_CLASSES.values()),
        array_size(split_lines(text)),
        repeated_lines(split_lines(text)),
    )
    rates = (count / greatest(stats["n_words"], lit(1)) for count in counts)
    return (
        docs.withColumn(stats_col, word_statistics("text"))
        .withColumn("features", array(stats["n_words"].cast("double"), *rates))
        .drop(stats_col)
    )


def fit_quality_model(
    features_df: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 50_000,
    config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a model of ``labels.quality`` on the output of ``with_features``, joined on ``doc_id``.

    Trains on a deterministic, hash-based sample of at most ``max_training_rows`` labelled rows.
    Null ids and labels other than 0 and 1 are ignored, conflicting labels are averaged, and feature
    rows are deduplicated. With no labels, the model always predicts 0.5.
    """
    labels_by_doc = labels.filter(col("quality").isin(0, 1)).groupBy("doc_id")
    sample_key = xxhash64("doc_id", "features") / 2.0**64 + 0.5
    examples = (
        features_df.select("doc_id", "features")
        .distinct()
        .join(labels_by_doc.agg(avg("quality").alias("label")), "doc_id")
        .select(sample_key.alias("lot"), "features", "label")
    )
    examples = materialize(examples, "quality-examples")
    # Downsample first so the total rows returned by tasks stay near the limit at any task count.
    candidates = examples.filter(col("lot") * examples.count() <= 2 * max_training_rows)
    sample = candidates.orderBy("lot").limit(max_training_rows).toArrow()
    feature_matrix = _to_feature_matrix(sample["features"].combine_chunks())
    return additive_model.fit(feature_matrix, sample["label"].to_numpy(), config)


def quality_score(features: Column | str, model: AdditiveModel) -> Column:
    """Return the predicted probability that a text with these features is of good quality."""

    def score(batch: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_to_feature_matrix(batch)))

    return arrow_udf(score, "double")(features)


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))
