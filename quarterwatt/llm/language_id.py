"""Language identification that models every document as a mixture of languages.

Each word is assumed to come from one language, with a likelihood given by its character n-grams.
Expectation-maximisation estimates the language proportions in a document, and a language is
kept only if it raises the likelihood by more than a penalty (Lui, Lau and Baldwin, "Automatic
detection and language identification of multilingual documents", TACL 2014).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterwatt.llm.tasks import (
    list_array,
    iter_slices,
    aggregate_array_sum,
    text_or_empty,
    with_computed_columns,
)
from quarterwatt.llm.words import Words, letters, prefix_sums

UNDETERMINED = "und"
_BUCKET_BITS = 17
_BUCKETS = 2**_BUCKET_BITS
_UNIFORM_WEIGHT = 0.01
# Floor on the relative likelihood, to limit how much a single word can penalise a language.
_MIN_LIKELIHOOD = 1e-6


@dataclass(frozen=True)
class LanguageProfiles:
    """Log-probabilities of hashed character n-grams, one column per language.

    An extra last column holds a uniform distribution for text that matches none of the languages.
    """

    languages: list[str]
    log_probabilities: np.ndarray
    max_order: int

    def word_likelihoods(self, words: Words) -> np.ndarray:
        """Return likelihoods by language and word, relative to each word's most likely language."""
        char_log_probs = sum(
            self.log_probabilities.take(buckets, axis=0)
            for buckets in _ngram_buckets(words, self.max_order)
        )
        starts = prefix_sums(words.ends - words.starts + 1)[:-1]
        # Average over the n-gram orders, since each character was counted once per order.
        scores = (
            np.add.reduceat(char_log_probs.T.copy(), starts, axis=1) / self.max_order
        )
        return np.maximum(np.exp(scores - scores.max(axis=0)), _MIN_LIKELIHOOD)


def train_language_profiles(
    docs: DataFrame, max_order: int = 4, max_languages: int = 256
) -> LanguageProfiles:
    """Train character n-gram profiles on every ``text`` with a non-null ``lang``.

    The profiles take half a megabyte per language regardless of corpus size. Labels whose texts
    contain no letters are skipped. Raises ``ValueError`` for more than ``max_languages`` labels.
    """
    labelled = docs.filter(F.col("lang").isNotNull())
    labels = labelled.select("lang").distinct().limit(max_languages + 1).collect()
    if len(labels) > max_languages:
        raise ValueError(f"there are more than {max_languages} language labels")
    labels = sorted(row.lang for row in labels)

    def count_ngrams(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        for label in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], label))
            total = totals[labels.index(label.as_py())]
            for chunk in iter_slices(texts):
                for buckets in _ngram_buckets(
                    Words.of(texts[chunk], letters()), max_order
                ):
                    total += np.bincount(buckets, minlength=_BUCKETS)

    examples = labelled.select("lang", text_or_empty("text").alias("text"))
    counts = aggregate_array_sum(examples, (len(labels), _BUCKETS), count_ngrams)
    nonempty_rows = np.flatnonzero(counts.any(axis=1))
    counts = np.vstack([counts[nonempty_rows], np.ones(_BUCKETS)])
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    smoothed = (1 - _UNIFORM_WEIGHT) * frequencies + _UNIFORM_WEIGHT / _BUCKETS
    log_probs = np.ascontiguousarray(np.log(smoothed).T, np.float32)
    return LanguageProfiles(
        [labels[row] for row in nonempty_rows], log_probs, max_order
    )


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    column: str = "text",
    penalty: float = 6.0,
    penalty_per_word: float = 0.02,
    iterations: int = 12,
) -> DataFrame:
    """Add language predictions based only on each row's full text, without a shuffle.

    - ``languages``: the selected languages with their shares of the words, largest first. Words
      that match no trained language may be assigned to ``und``.
    - ``lang_pred``: the trained language with the largest share; ties are broken alphabetically.
    - ``score``: that language's share, from 0 to 1.

    Each additional language must improve the log-likelihood by ``penalty`` nats, plus
    ``penalty_per_word`` for each word in the text. A text that is null or has no letters gets
    ``und``, score 0 and no languages, as does every text if the profiles are empty. Duplicate rows
    are preserved, and existing columns with any of the three names are replaced.
    """

    def predict_batch(profiles: LanguageProfiles, texts: pa.Array) -> list:
        labels = pa.array([*profiles.languages, UNDETERMINED])
        top_lang_idx = np.full(len(texts), len(labels) - 1)
        shares = np.zeros((len(texts), len(labels)))
        words = Words.of(texts, letters())
        if len(words.starts) and profiles.languages:
            has_words = words.per_text > 0
            lengths = words.per_text[has_words]
            penalties = penalty + penalty_per_word * lengths
            ranks, best_shares = _select_languages(
                profiles.word_likelihoods(words), lengths, penalties, iterations
            )
            shares[has_words] = best_shares.T
            top_lang_idx[has_words] = np.lexsort(
                (ranks[:-1], -best_shares[:-1]), axis=0
            )[0]

        text_idx, lang_idx = np.nonzero(shares)
        lang_idx = lang_idx[np.lexsort((-shares[text_idx, lang_idx], text_idx))]
        mixture = pa.StructArray.from_arrays(
            [labels.take(lang_idx), shares[text_idx, lang_idx]], ["lang", "share"]
        )
        languages = list_array(prefix_sums(np.count_nonzero(shares, axis=1)), mixture)
        return [
            labels.take(top_lang_idx),
            shares[np.arange(len(texts)), top_lang_idx],
            languages,
        ]

    schema = "lang_pred string, score double, languages array<struct<lang string, share double>>"
    return with_computed_columns(
        docs, text_or_empty(column), schema, predict_batch, profiles
    )


def _ngram_buckets(words: Words, max_order: int) -> Iterator[np.ndarray]:
    """For each order, yield the hash buckets of the n-grams ending at each letter and word end.

    N-grams never extend back past the start of their word.
    """
    is_letter = words.codes != 0
    characters = words.codes[is_letter | np.roll(is_letter, 1)]
    in_word = characters[:-1] != 0
    prefix_hashes = np.zeros_like(characters)
    for order in range(1, max_order + 1):
        # Multiplicative hashing, with the order encoded above the 21 bits of a code point.
        hashes = (prefix_hashes + characters + np.uint32(order << 21)) * np.uint32(
            0x9E3779B1
        )
        yield (hashes >> (32 - _BUCKET_BITS)).astype(np.intp)
        prefix_hashes[1:] = (hashes ^ (hashes >> 15))[:-1] * in_word


def _select_languages(
    likelihoods: np.ndarray, lengths: np.ndarray, penalties: np.ndarray, iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Rank each text's languages and select the top k, choosing k by penalised likelihood.

    Returns ranks and shares, indexed by language and text.
    """
    all_languages = np.ones((len(likelihoods), len(lengths)), bool)
    shares, upper_bound = _fit_mixture(likelihoods, lengths, all_languages, iterations)
    ranks = np.argsort(np.argsort(-shares, axis=0, kind="stable"), axis=0)

    best_shares = np.zeros(shares.shape)
    best_scores = np.full(len(lengths), -np.inf)
    for k in range(1, len(likelihoods) + 1):
        # The full mixture bounds the likelihood of any subset, so most texts stop after k = 1.
        can_improve = upper_bound - k * penalties > best_scores
        if not can_improve.any():
            break
        shares, log_likelihoods = _fit_mixture(
            likelihoods.compress(np.repeat(can_improve, lengths), axis=1),
            lengths[can_improve],
            ranks[:, can_improve] < k,
            iterations if k > 1 else 0,
        )
        scores = log_likelihoods - k * penalties[can_improve]
        improved = scores > best_scores[can_improve]
        text_idx = np.flatnonzero(can_improve)[improved]
        best_scores[text_idx], best_shares[:, text_idx] = (
            scores[improved],
            shares[:, improved],
        )
    return ranks, best_shares / best_shares.sum(axis=0)


def _fit_mixture(
    likelihoods: np.ndarray, lengths: np.ndarray, allowed: np.ndarray, iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over the allowed languages; return their shares and each text's log-likelihood."""
    starts = prefix_sums(lengths)[:-1]

    def mixture_likelihood(shares: np.ndarray) -> np.ndarray:
        return (np.repeat(shares, lengths, axis=1) * likelihoods).sum(axis=0)

    shares = (allowed / allowed.sum(axis=0)).astype(np.float32)
    for _ in range(iterations):
        shares *= (
            np.add.reduceat(likelihoods / mixture_likelihood(shares), starts, axis=1)
            / lengths
        )
        # Clamp tiny shares to avoid subnormal floats, on which arithmetic is very slow.
        np.maximum(shares, 1e-20 * allowed, out=shares)
    return shares, np.add.reduceat(
        np.log(mixture_likelihood(shares)), starts, dtype=np.float64
    )
