"""Predict toxicity categories with a chain of logistic regressions.

Each model uses the text features and the probabilities of the preceding categories (Read et al.,
"Classifier chains for multi-label classification", 2011). Training uses out-of-fold probabilities,
so later models learn how reliable they are on unseen text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterwatt.llm.lineage import stored
from quarterwatt.llm.logistic import (
    FEATURE_BITS,
    SparseExamples,
    LinearModel,
    fit_logistic,
)
from quarterwatt.llm.tasks import list_array, text_or_empty, with_computed_columns
from quarterwatt.llm.words import Words, letters_and_digits

# Whole words, plus prefixes that approximate the stems shared by inflected forms.
_PREFIX_LENGTHS = (None, 4, 7)


@dataclass(frozen=True)
class ClassifierChain:
    """One model per category, in the order in which they are applied."""

    models: dict[str, LinearModel]

    def probabilities(self, examples: SparseExamples) -> np.ndarray:
        """Return the predicted probabilities, with one column per category."""
        chain_probs = np.empty((len(examples), 0))
        for model in self.models.values():
            chain_probs = np.column_stack(
                [chain_probs, model.predict(examples, chain_probs)]
            )
        return chain_probs


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    num_folds: int = 3,
    max_examples: int = 20_000,
    max_features: int = 10_000_000,
) -> ClassifierChain:
    """Fit a chain on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, the categories).

    Training runs on the driver, on a sample taken in ``doc_id`` hash order and capped at
    ``max_examples`` whole documents and ``max_features`` features in total.

    Labels are 0 or 1; a null label excludes the row from training for that category only.
    Conflicting labels for a document resolve to 1. Null ids never match, duplicate rows count
    once, and other columns are ignored. A category with no positive examples gets probability 0.
    """
    id_hash = F.xxhash64("doc_id").alias("rank")
    targets = F.array(*(F.max(F.col(name).cast("double")) for name in categories))
    doc_labels = labels.groupBy("doc_id").agg(targets.alias("targets"))
    sampled_labels = doc_labels.orderBy(id_hash).limit(max_examples)
    texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .distinct()
    )
    schema = "features array<int>, values array<float>"
    sample = with_computed_columns(
        texts, text_or_empty("text"), schema, _extract_feature_lists, None
    )
    sample = stored(
        sample.select(id_hash, "targets", "features", "values"), "toxicity-sample"
    )

    # There is one row per sampled id, so the unpartitioned window is also bounded in size.
    sizes = sample.groupBy("rank").agg(F.sum(F.size("features") + 1).alias("size"))
    running_totals = sizes.withColumn(
        "total", F.sum("size").over(Window.orderBy("rank"))
    )
    (max_rank,) = (
        running_totals.filter(F.col("total") <= max_features).agg(F.max("rank")).first()
    )
    table = sample.filter(F.col("rank") <= F.lit(max_rank)).toArrow()

    targets, features, values = (
        column.combine_chunks() for column in table.columns[1:]
    )
    targets = (
        targets.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(categories))
    )
    csr_arrays = features.offsets, features.values, values.values
    examples = SparseExamples(*(array.to_numpy() for array in csr_arrays))
    fold_ids = table["rank"].to_numpy() % num_folds
    del table
    return ClassifierChain(
        dict(zip(categories, fit_chain(examples, targets, fold_ids)))
    )


def fit_chain(
    examples: SparseExamples, targets: np.ndarray, fold_ids: np.ndarray
) -> list[LinearModel]:
    """Fit one model per column of ``targets``, treating NaN as a missing label."""
    models = []
    chain_probs = np.empty((len(examples), 0))
    for target in targets.T:
        models.append(fit_logistic(examples, chain_probs, target))
        if len(models) < targets.shape[1]:
            chain_probs = np.column_stack(
                [
                    chain_probs,
                    predict_out_of_fold(examples, chain_probs, target, fold_ids),
                ]
            )
    return models


def predict_out_of_fold(
    examples: SparseExamples,
    chain_probs: np.ndarray,
    target: np.ndarray,
    fold_ids: np.ndarray,
) -> np.ndarray:
    """Predict each example's probability with a model fitted without the labels of its fold."""
    probabilities = np.empty(len(examples))
    for fold in np.unique(fold_ids):
        held_out = fold_ids == fold
        model = fit_logistic(examples, chain_probs, np.where(held_out, np.nan, target))
        probabilities[held_out] = model.predict(examples, chain_probs)[held_out]
    return probabilities


def score_categories(
    docs: DataFrame, chain: ClassifierChain, text_col: str = "text"
) -> DataFrame:
    """Score each full text, adding or replacing ``<category>_probability`` without a shuffle.

    Null and empty texts are both scored from the models' intercepts. Duplicate rows are preserved.
    """
    schema = ", ".join(f"`{name}_probability` double" for name in chain.models)
    return with_computed_columns(
        docs, text_or_empty(text_col), schema, _predict_probabilities, chain
    )


def extract_text_features(texts: pa.Array) -> SparseExamples:
    """Extract hashed word and prefix features from each text.

    Values are log-scaled term frequencies with mild length normalization, so that in a long text
    incidental matches do not accumulate and a real insult is not diluted.
    """
    words = Words.of(texts, letters_and_digits())
    row_ids = (
        np.repeat(np.arange(len(texts), dtype=np.uint64), words.per_text)
        << FEATURE_BITS
    )
    keys = [
        row_ids | words.hashes(length) >> (64 - FEATURE_BITS)
        for length in _PREFIX_LENGTHS
    ]
    keys, counts = np.unique(np.concatenate(keys).view(np.int64), return_counts=True)
    row_ids, features = np.divmod(keys, 2**FEATURE_BITS)
    values = np.log1p(counts) / ((1 + words.per_text / 100) ** 0.25)[row_ids]
    offsets = np.searchsorted(row_ids, np.arange(len(texts) + 1))
    return SparseExamples(offsets, features.astype(np.int32), values.astype(np.float32))


def _extract_feature_lists(_: None, texts: pa.Array) -> list:
    examples = extract_text_features(texts)
    return [
        list_array(examples.bounds, array)
        for array in (examples.features, examples.values)
    ]


def _predict_probabilities(chain: ClassifierChain, texts: pa.Array) -> list:
    return list(chain.probabilities(extract_text_features(texts)).T)
