"""Tests for the toxicity classifier chain. Nonsense words stand in for insults and threats."""

import numpy as np
import pyarrow as pa
import pytest

from quarterwatt.llm import logistic, toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    sort_by_doc_id,
    table,
    with_conflicting_columns,
)

CATEGORIES = ["insult", "threat", "toxic"]
LABEL_SCHEMA = "doc_id long, insult int, threat int, toxic int"
MARKER_WORDS = (["zibbo", "zibbel", "quorf"], ["vexxa", "wumpf"])


def generate_labelled_texts(count: int, seed: int) -> tuple[list[str], np.ndarray]:
    text_gen = TextGenerator(seed)
    labels = np.random.default_rng(seed).random((count, 2)) < 0.15
    texts = []
    for doc_labels in labels:
        words = text_gen.words(text_gen.random.randrange(20, 200))
        for markers in (
            markers for markers, is_set in zip(MARKER_WORDS, doc_labels) if is_set
        ):
            words += text_gen.random.choices(markers, k=3)
        texts.append(" ".join(words))
    return texts, np.column_stack([labels, labels.any(axis=1)]).astype(int)


def probabilities(spark, texts, chain) -> np.ndarray:
    rows = sort_by_doc_id(
        toxicity.score_categories(documents(spark, texts, "toxic_probability"), chain)
    )
    return np.array(
        [[row[f"{name}_probability"] for name in chain.models] for row in rows]
    )


@pytest.fixture(scope="module")
def training(spark):
    texts, targets = generate_labelled_texts(600, seed=1)
    rows = [(doc_id, *doc_labels) for doc_id, doc_labels in enumerate(targets.tolist())]
    rows += [
        (600, None, None, 0),
        (601, 0, 0, 0),
        (None, 1, 1, 1),
        (10**6, 1, 1, 1),
        rows[0],
    ]
    docs = documents(spark, texts + EDGE_CASE_TEXTS, "features", "targets", "rank")
    return docs, with_conflicting_columns(table(spark, LABEL_SCHEMA, rows), "text")


@pytest.fixture(scope="module")
def chain(training):
    return toxicity.train_chain(*training, CATEGORIES)


def test_predicts_categories_of_held_out_texts(spark, chain):
    texts, targets = generate_labelled_texts(300, seed=2)
    assert ((probabilities(spark, texts, chain) >= 0.5) == targets).mean(
        axis=0
    ).min() >= 0.98


def test_last_model_uses_earlier_probabilities_as_features(chain):
    assert [len(model.dense_weights) for model in chain.models.values()] == [0, 1, 2]
    assert (chain.models["toxic"].dense_weights > 0).all()


def test_edge_cases_are_non_toxic_and_long_texts_are_not_truncated(spark, chain):
    long_text = TextGenerator(5).text(20_000)
    texts = [*EDGE_CASE_TEXTS, long_text, long_text + " zibbo quorf" * 200]
    toxic_probs = probabilities(spark, texts, chain)[:, -1]
    assert (
        toxic_probs[0] == toxic_probs[1]
        and toxic_probs[:-1].max() < 0.5 < toxic_probs[-1]
    )


def test_out_of_fold_predictions_have_no_label_leakage():
    texts, _ = generate_labelled_texts(400, seed=3)
    examples = toxicity.extract_text_features(pa.array(texts))
    empty_dense = np.empty((400, 0))
    random_labels = np.random.default_rng(0).integers(0, 2, 400).astype(float)
    in_sample = logistic.fit_logistic(examples, empty_dense, random_labels).predict(
        examples, empty_dense
    )
    held_out = toxicity.predict_out_of_fold(
        examples, empty_dense, random_labels, np.arange(400) % 3
    )
    assert ((in_sample >= 0.5) == random_labels).mean() > 0.9
    assert ((held_out >= 0.5) == random_labels).mean() < 0.6


@pytest.mark.parametrize("bound", [{"max_examples": 50}, {"max_features": 5000}])
def test_training_sample_respects_size_limits(training, monkeypatch, bound):
    samples = []
    monkeypatch.setattr(
        toxicity, "fit_chain", lambda examples, *_: samples.append(examples) or []
    )
    toxicity.train_chain(*training, CATEGORIES, **bound)
    sizes = {"max_examples": len(samples[0]), "max_features": len(samples[0].features)}
    assert all(0.8 * limit <= sizes[name] <= limit for name, limit in bound.items())


def test_empty_training_set_predicts_zero_probabilities(spark):
    chain = toxicity.train_chain(
        documents(spark, []), table(spark, LABEL_SCHEMA, []), CATEGORIES
    )
    assert not probabilities(spark, ["zibbo", None], chain).any()
    assert len(probabilities(spark, [], chain)) == 0


def test_minimize_converges_on_ill_conditioned_quadratic():
    scales = np.geomspace(1, 1000, 20)
    optimum = np.arange(20.0)

    def loss_and_gradient(x):
        return scales @ (x - optimum) ** 2 / 2, scales * (x - optimum)

    assert logistic.minimize(loss_and_gradient, np.zeros(20), 1e-12) == pytest.approx(
        optimum, abs=1e-3
    )
