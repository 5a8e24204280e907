"""Tests for the n-gram model against a pure-Python implementation of the textbook formulas."""

import math
from collections import Counter, defaultdict

import pytest

from quarterwatt.llm import kneser_ney
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, documents, sort_by_doc_id

START, END = "<start>", "<end>"
FIXED_DISCOUNTS = [0.5, 1.0, 1.5]


def tokens(text):
    return [*(text or "").encode().lower().split(), END]


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(token for text in texts for token in tokens(text))
        raw_counts = Counter(
            tuple(sequence[i : i + size])
            for sequence in ([START, *tokens(text)] for text in texts)
            for size in range(2, order + 1)
            for i in range(len(sequence) - size + 1)
        )
        adjusted_counts = Counter(ngram[1:] for ngram in raw_counts)
        adjusted_counts.update(
            {
                ngram: n
                for ngram, n in raw_counts.items()
                if len(ngram) == order or ngram[0] == START
            }
        )
        self.followers = defaultdict(dict)
        self.discounts = {}
        for ngram, count in adjusted_counts.items():
            self.followers[ngram[:-1]][ngram[-1]] = count
        for size in range(1, order + 1):
            n = Counter(
                count for ngram, count in adjusted_counts.items() if len(ngram) == size
            )
            y = n[1] / (n[1] + 2 * n[2])
            estimated = [
                k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3) if n[k] * n[k + 1]
            ]
            is_valid = len(estimated) == 3 and min(estimated) > 0
            self.discounts[size] = [0, *(estimated if is_valid else FIXED_DISCOUNTS)]

    def probability(self, context, word):
        lower_order_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.words) + 1)
        )
        followers = self.followers[context]
        discounts = self.discounts[len(context) + 1]
        if not followers:
            return lower_order_prob
        count = followers.get(word, 0)
        backoff_mass = sum(discounts[min(n, 3)] for n in followers.values())
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(followers.values())

    def scores(self, text):
        text_tokens = tokens(text)
        sequence = [START, *text_tokens]
        smoothed_total = self.words.total() + 0.5 * (len(self.words) + 1)
        contexts = (
            tuple(sequence[max(i + 2 - self.order, 0) : i + 1])
            for i in range(len(text_tokens))
        )
        score = sum(map(math.log10, map(self.probability, contexts, text_tokens)))
        unigram_score = sum(
            math.log10((self.words[word] + 0.5) / smoothed_total)
            for word in text_tokens
        )
        num_known = sum(word in self.words for word in text_tokens)
        return (
            len(text_tokens),
            num_known,
            unigram_score,
            score,
            10 ** (-score / len(text_tokens)),
        )


def scores(spark, texts, model):
    scored_df = kneser_ney.score_texts(
        documents(spark, texts, "score", "n_tokens"), model
    )
    columns = ("n_tokens", "n_known", "base_score", "score", "perplexity")
    return [tuple(row[name] for name in columns) for row in sort_by_doc_id(scored_df)]


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_reference_implementation(spark, order):
    generator = TextGenerator(3)
    train_texts = (
        [generator.text(size % 40) for size in range(1200)]
        + EDGE_CASE_TEXTS
        + ["A b"] * 5
    )
    eval_texts = [
        generator.text(30),
        "never SEEN before",
        *EDGE_CASE_TEXTS,
        *train_texts[:20],
    ]
    model = kneser_ney.train_ngram_model(
        documents(spark, train_texts, "shard", "block"), order
    )
    reference = ReferenceKneserNey(train_texts, order)

    assert (model.tokens, model.vocabulary) == (
        reference.words.total(),
        len(reference.words),
    )
    assert FIXED_DISCOUNTS not in model.discounts[:2]
    for text, actual in zip(eval_texts, scores(spark, eval_texts, model), strict=True):
        assert actual == pytest.approx(reference.scores(text), rel=1e-9)


def test_saved_model_next_token_probabilities_sum_to_one(spark, tmp_path):
    train_df = documents(spark, ["a b c", "a b a", "b b", "c " * 300_000])
    kneser_ney.train_ngram_model(train_df, folder=str(tmp_path))
    model = kneser_ney.NgramModel.load(spark, str(tmp_path))
    for context in ("", "a", "a b", "c c", "c a", "unknown"):
        texts = [f"{context} {word}" for word in ("a", "b", "c", "unknown", "")]
        probs_by_text = kneser_ney.token_probabilities(model, texts)
        assert sum(
            probs[len(context.split())] for probs in probs_by_text
        ) == pytest.approx(1)
    assert scores(spark, ["c " * 300_000], model)[0][:2] == (300_001, 300_001)
    with pytest.raises(FileExistsError):
        kneser_ney.train_ngram_model(train_df, folder=str(tmp_path))


def test_empty_tables(spark):
    model = kneser_ney.train_ngram_model(documents(spark, []))
    assert scores(spark, ["a b", None], model) == [(3, 0, 0, 0, 1), (1, 0, 0, 0, 1)]
    assert scores(spark, [], model) == []


@pytest.mark.parametrize("counts_of_counts", [[5, 0, 0, 0], [100, 10, 1, 50]])
def test_falls_back_to_fixed_discounts_when_estimates_are_invalid(counts_of_counts):
    assert kneser_ney.modified_discounts(counts_of_counts) == FIXED_DISCOUNTS
