"""Test the additive model on known functions and the quality classifier on held-out labels."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from stationlake.llm import additive_model, queries
from stationlake.llm.additive_model import AdditiveModel, BoostingConfig
from stationlake.llm.quality_classifier import (
    fit_quality_model,
    quality_score,
    with_features,
)
from stationlake.llm.tables import read_corpus_table
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_df,
    prose,
    collect_sorted_rows,
    with_clashing_columns,
)


def make_labels_df(spark, rows):
    return make_df(spark, rows, "doc_id bigint, quality int")


def held_out_accuracy(label_fn, config):
    features = np.random.default_rng(1).uniform(-1, 1, (6_000, 5))
    model = additive_model.fit(
        features[:4_000], label_fn(features[:4_000]).astype(float), config
    )
    return (
        np.mean(
            (model.probabilities(features[4_000:]) >= 0.5) == label_fn(features[4_000:])
        ),
        model,
    )


def test_main_effects_learn_non_monotonic_function():
    accuracy, _ = held_out_accuracy(
        lambda x: x[:, 0] ** 2 + x[:, 1] ** 2 < 0.6, BoostingConfig(pairs=0)
    )
    assert accuracy > 0.95


def test_learning_interaction_requires_pairwise_term():
    def label_fn(x):
        return x[:, 1] * x[:, 3] > 0

    assert held_out_accuracy(label_fn, BoostingConfig(pairs=0))[0] < 0.6
    accuracy, model = held_out_accuracy(label_fn, BoostingConfig(pairs=1))
    assert accuracy > 0.95 and model.terms[-1].features == (1, 3)
    features = np.random.default_rng(2).normal(size=(50, 5))
    restored = AdditiveModel.from_json(model.to_json())
    assert np.array_equal(
        restored.probabilities(features), model.probabilities(features)
    )


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    scores = queries.quality_classifier(spark, medium_dir)
    labelled_df = scores.join(read_corpus_table(spark, medium_dir, "labels"), "doc_id")
    recall_df = (
        labelled_df.filter("held_out")
        .groupBy("quality")
        .agg(expr("avg(int(predicted = quality))"))
    )
    assert min(dict(collect_sorted_rows(recall_df)).values()) > 0.9

    flipped_labels_df = labelled_df.selectExpr(
        "doc_id", "if(held_out, 1 - quality, quality) AS quality", "toxic"
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_corpus_table(spark, medium_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_rows(
        queries.quality_classifier(spark, str(tmp_path))
    ) == collect_sorted_rows(scores)


def test_handles_edge_case_documents_and_labels(spark, monkeypatch):
    # Odd-numbered documents contain synthetic spam.
    rows = [
        (n, "BUY!! NOW$$ " * (n + 5) if n % 2 else prose(n + 20, n)) for n in range(100)
    ]
    labels = [(n, 1 - n % 2) for n in range(100)] + [
        (0, 1),
        (1, 1),
        (2, None),
        (None, 0),
        (4, 7),
    ]
    docs = with_clashing_columns(
        documents(spark, rows + EDGE_CASE_DOCUMENTS), "features", "quality"
    )
    features_df = with_features(docs)
    original_fit = additive_model.fit
    training_sizes = []
    monkeypatch.setattr(
        additive_model,
        "fit",
        lambda x, *args: training_sizes.append(len(x)) or original_fit(x, *args),
    )
    model = fit_quality_model(
        features_df, make_labels_df(spark, labels), max_training_rows=30
    )
    scores = collect_sorted_rows(
        features_df.select("doc_id", quality_score("features", model))
    )
    assert training_sizes == [30]
    assert len(scores) == 100 + len(EDGE_CASE_DOCUMENTS) and all(
        0 < score < 1 for _, score in scores
    )
    assert [score > 0.5 for _, score in scores[:100]] == [
        n % 2 == 0 for n in range(100)
    ]


@pytest.mark.parametrize("rows", [[], [(1, "text")]])
def test_scores_default_to_one_half_without_labels(spark, rows):
    features_df = with_features(documents(spark, rows))
    model = fit_quality_model(features_df, make_labels_df(spark, []))
    assert collect_sorted_rows(
        features_df.select(quality_score("features", model))
    ) == [(0.5,)] * len(rows)
