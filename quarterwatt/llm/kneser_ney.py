"""An unpruned, interpolated modified Kneser-Ney n-gram model, trained with Spark.

The formulas follow Chen and Goodman, "An empirical study of smoothing techniques for language
modeling", 1998. Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is
appended to every text. The model is stored as a folder of sorted hash arrays:

- ``words``: the count of each token. A token's index in this table determines its compact id.
- ``grams-k``: the count of each k-gram. Below the highest order, and unless the k-gram starts a
  text, this is the continuation count: the number of distinct tokens that precede it.
- ``contexts``: the total count of a context's k-grams, and how many have count 1, 2, and 3 or more.
  Most contexts have one k-gram with count 1; these can be omitted, as they are stored as n-grams.

N-grams are sharded by their second-to-last token, which they share with their context and their
lower-order suffixes, so a single shuffle of the n-grams covers every order. To avoid skew, the
shard key also includes the last token when the second-to-last token is frequent.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterwatt.llm import hash_arrays, shared_files
from quarterwatt.llm.hash_arrays import (
    BLOCKS_SCHEMA,
    ShardedHashTable,
    combine,
    hash_rows,
    partition_into_blocks,
)
from quarterwatt.llm.lineage import releasing_shuffles
from quarterwatt.llm.tasks import (
    share,
    ship_code,
    iter_slices,
    aggregate_array_sum,
    text_or_empty,
    with_computed_columns,
)
from quarterwatt.llm.words import Words, mix64, non_blanks, ranks_within
from quarterwatt.storage import paths

_END_HASH = np.uint64(0)
# Frequent tokens have odd ids. Out-of-vocabulary tokens have id 0.
_START_ID = 1
_TOKENS_PER_SHARD = 1_500_000
_SCORING_SLICE_BYTES = 2 * 1024 * 1024
# Used when an order's counts of counts give no valid discounts, e.g. in a tiny corpus.
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]

_SCORES_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, perplexity double"
)


@dataclass(frozen=True)
class NgramModel:
    """The storage location and metadata of a model. ``discounts`` has one entry per order."""

    folder: str
    order: int
    word_shards: int
    gram_shards: int = 0
    tokens: int = 0
    vocabulary: int = 0
    empty_context: tuple[int, ...] = ()
    discounts: tuple[list[float], ...] = ()

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NgramModel":
        """Load a model saved by a completed ``train_ngram_model`` run."""
        folder = shared_files.resolve_uri(spark, folder)
        with shared_files.open_input_file(paths.join(folder, "model.json")) as source:
            return cls(**json.loads(source.read()) | {"folder": folder})

    @cached_property
    def tables(self) -> dict[str, ShardedHashTable]:
        """The model's hash tables by name. Each file is memory-mapped on first use."""
        names = [f"grams-{size}" for size in range(1, self.order + 1)]
        tables = [
            ShardedHashTable(self.folder, "words", self.word_shards),
            ShardedHashTable(self.folder, "contexts", self.gram_shards, width=4),
            *(ShardedHashTable(self.folder, name, self.gram_shards) for name in names),
        ]
        return {table.name: table for table in tables}

    def word_ids(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up the id and training count of each token hash."""
        indices, (counts,) = self.tables["words"].find(hash_rows(hashes[None]))
        return 2 * indices + (counts > self.tokens / self.gram_shards / 8), counts

    def probabilities(
        self, hashes: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's probability given its preceding context, and its training count."""
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        ids, word_counts = self.word_ids(unique_hashes)
        # All out-of-vocabulary tokens share one extra vocabulary entry.
        probability = np.full(len(hashes), 1 / (self.vocabulary + 1))
        if not self.tokens:
            return probability, word_counts[inverse]

        _, (counts,) = self.tables["grams-1"].find(hash_rows(ids[None]))
        counts = counts[inverse]
        probability = self._interpolate(
            1, counts, np.array(self.empty_context), probability
        )
        ngrams = _build_ngrams(ids[inverse], lengths, self.order)
        is_first = ranks_within(lengths) == 0
        for size in range(2, self.order + 1):
            # A context is known if it matched a lower-order n-gram at the previous token.
            has_context = np.where(is_first, size == 2, np.roll(counts > 0, 1))
            is_candidate = has_context & (counts > 0)
            candidates = ngrams[-size:].compress(is_candidate, axis=1)
            counts = np.zeros_like(counts)
            table = self.tables[f"grams-{size}"]
            _, (counts[is_candidate],) = table.find(
                hash_rows(candidates), _compute_shard_keys(candidates)
            )
            if size == 2:
                # Look up single-token contexts once per distinct token.
                unigrams = np.tile(np.append(ids, np.uint64(_START_ID)), (2, 1))
                previous = np.where(is_first, len(ids), np.roll(inverse, 1))[
                    has_context
                ]
                context_counts = self._context_counts(unigrams).take(previous, axis=1)
            else:
                context_counts = self._context_counts(
                    ngrams[-size:].compress(has_context, axis=1)
                )
            probability[has_context] = self._interpolate(
                size, counts[has_context], context_counts, probability[has_context]
            )
        return probability, word_counts[inverse]

    def _context_counts(self, ngrams: np.ndarray) -> np.ndarray:
        _, counts = self.tables["contexts"].find(
            hash_rows(_extract_contexts(ngrams, self.order))
        )
        counts[:2] += counts[0] == 0
        return counts

    def _interpolate(
        self,
        size: int,
        counts: np.ndarray,
        context_counts: np.ndarray,
        lower_order_prob: np.ndarray,
    ) -> np.ndarray:
        discounts = np.array([0, *self.discounts[size - 1]])
        backoff_mass = discounts[1:] @ context_counts[1:]
        return (
            counts - discounts[np.minimum(counts, 3)] + backoff_mass * lower_order_prob
        ) / context_counts[0]


def train_ngram_model(
    docs: DataFrame, order: int = 3, folder: str | None = None, column: str = "text"
) -> NgramModel:
    """Count all n-grams in the full texts and save the model to a new or empty folder.

    Tasks write the arrays directly; only a few aggregates are collected to the driver. A null text
    is treated as empty (just the end token), and duplicate rows are counted each time. Other
    columns are ignored.
    """
    if order < 2:
        raise ValueError("the order must be at least 2")
    spark = docs.sparkSession
    ship_code(spark)
    texts = docs.select(text_or_empty(column).alias("text"))
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    model = NgramModel(
        shared_files.resolve_empty_folder(spark, folder, "ngram-model"),
        order,
        num_partitions,
    )

    _write_word_counts(texts, model)
    ((num_tokens, vocab_size, *_),) = _summarize_tables(spark, [model.tables["words"]])
    num_shards = max(num_partitions, -(-num_tokens // _TOKENS_PER_SHARD))
    model = replace(
        model, gram_shards=num_shards, tokens=num_tokens, vocabulary=vocab_size
    )

    _write_ngram_counts(texts, model)
    summaries = _summarize_tables(
        spark, [model.tables[f"grams-{size + 1}"] for size in range(order)]
    )
    total, num_entries, singletons, doubletons, *_ = summaries[0]
    model = replace(
        model,
        empty_context=(
            total,
            singletons,
            doubletons,
            num_entries - singletons - doubletons,
        ),
        discounts=tuple(modified_discounts(summary[2:]) for summary in summaries),
    )
    with shared_files.writing(paths.join(model.folder, "model.json")) as sink:
        sink.write(json.dumps(asdict(model)).encode())
    return model


def score_texts(docs: DataFrame, model: NgramModel, column: str = "text") -> DataFrame:
    """Score each full text without a shuffle, adding or replacing these columns.

    - ``n_tokens``, including the end token, and ``n_known``, how many were seen in training;
    - ``score``: the log10 probability of the text, and ``perplexity``, per token;
    - ``base_score``: the baseline log10 probability under an add-one-half smoothed unigram model.

    A null or empty text is scored as the end token alone. Duplicate rows are preserved. A model
    trained on an empty table contains only the unknown token and gives every text a score of 0.
    """
    text_col = text_or_empty(column)
    return with_computed_columns(
        docs, text_col, _SCORES_SCHEMA, _scores, replace(model), _SCORING_SLICE_BYTES
    )


def token_probabilities(model: NgramModel, texts: list[str]) -> list[np.ndarray]:
    """Return per-token probabilities for a few texts, to inspect scores without Spark."""
    hashes, lengths = _tokenize(pa.array(texts))
    probabilities, _ = model.probabilities(hashes, lengths)
    return np.split(probabilities, np.cumsum(lengths)[:-1])


def modified_discounts(counts_of_counts: list[int]) -> list[float]:
    """Estimate discounts for counts 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    n = dict(enumerate(counts_of_counts, 1))
    if not all(n.values()):
        return _FALLBACK_DISCOUNTS
    ratio = n[1] / (n[1] + 2 * n[2])
    discounts = [
        count - (count + 1) * ratio * n[count + 1] / n[count] for count in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _write_word_counts(texts: DataFrame, model: NgramModel) -> None:
    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for hashes, _ in _tokenize_batches(batches):
            unique_hashes, counts = np.unique(hashes, return_counts=True)
            yield np.array([unique_hashes, counts.astype(np.uint64)])

    def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in hash_arrays.pre_aggregate(count_tokens(batches), 1):
            yield from _to_partial_sum_blocks(model.tables["words"], rows)

    _write_aggregated_counts(
        texts.mapInArrow(build_blocks, BLOCKS_SCHEMA), {model.tables["words"]: 1}
    )


def _write_ngram_counts(texts: DataFrame, model: NgramModel) -> None:
    broadcast_model = share(texts.sparkSession, model)
    order, num_shards = model.order, model.gram_shards
    # Put the shard key token first to minimise block size.
    field_order = [*reversed(range(order - 1)), order - 1, order]

    def iter_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for hashes, lengths in _tokenize_batches(batches):
            unique_hashes, inverse = np.unique(hashes, return_inverse=True)
            ids, _ = broadcast_model.value.word_ids(unique_hashes)
            yield np.vstack(
                [_build_ngrams(ids[inverse], lengths, order), np.ones_like(hashes)]
            )

    def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in hash_arrays.pre_aggregate(iter_ngrams(batches), order):
            yield from partition_into_blocks(
                "ngrams",
                rows[field_order],
                num_shards,
                _compute_shard_keys(rows[:order]),
            )

    def write_ngram_shard(
        _: str, shard: int, batches: Iterable
    ) -> Iterator[pa.RecordBatch]:
        rows = hash_arrays.merge_blocks(batches, order + 1, order)[field_order]
        for size in range(order, 1, -1):
            # A row with two start tokens is a padded shorter n-gram; carry its count down an order.
            is_padded = rows[1] == _START_ID
            ngrams, counts = np.split(rows.compress(~is_padded, axis=1), [size])
            model.tables[f"grams-{size}"].write(shard, hash_rows(ngrams), counts)
            context_counts = _aggregate_context_counts(
                _extract_contexts(ngrams, order), counts[0]
            )
            yield from _to_partial_sum_blocks(model.tables["contexts"], context_counts)
            rows[size, ~is_padded] = 1
            rows = combine(rows[1:], size - 1)
        yield from _to_partial_sum_blocks(model.tables["grams-1"], rows)

    partial_sums = _reduce_by_shard(
        texts.mapInArrow(build_blocks, BLOCKS_SCHEMA),
        ["ngrams"],
        num_shards,
        write_ngram_shard,
    )
    _write_aggregated_counts(
        partial_sums, {model.tables["contexts"]: order - 1, model.tables["grams-1"]: 1}
    )


def _extract_contexts(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Return each n-gram's context, most recent token first, zero-padded to ``order - 1``."""
    return np.pad(ngrams[-2::-1], [(0, order - len(ngrams)), (0, 0)])


def _aggregate_context_counts(contexts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute one shard's partial aggregates for the contexts table.

    A context that ends in a frequent token spans many shards. Any other context is complete in
    this shard, so it can safely be omitted if its total is 1.
    """
    keys, inverse = np.unique(hash_rows(contexts), return_inverse=True)
    representatives = np.empty(len(keys), np.intp)
    representatives[inverse] = np.arange(len(inverse))
    totals = np.bincount(inverse, counts)
    needs_entry = (totals > 1) | (contexts[0, representatives] % 2 == 1)
    histogram = np.bincount(
        3 * inverse + np.minimum(counts, 3).astype(int) - 1, None, 3 * len(keys)
    )
    counts_of_counts = histogram.reshape(-1, 3).compress(needs_entry, axis=0).T
    sums = np.array([totals[needs_entry], *counts_of_counts], np.uint64)
    return np.vstack([contexts.take(representatives[needs_entry], axis=1), sums])


def _to_partial_sum_blocks(
    table: ShardedHashTable, rows: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Partition tokens and counts into blocks. Tokens are smaller to shuffle than their hash."""
    return partition_into_blocks(
        table.name, rows, table.shards, mix64(hash_rows(rows[: -table.width]))
    )


def _write_aggregated_counts(
    blocks: DataFrame, key_widths: dict[ShardedHashTable, int]
) -> None:
    tables_by_name = {table.name: table for table in key_widths}
    (num_shards,) = {table.shards for table in key_widths}

    def write_shard(
        name: str, shard: int, batches: Iterable
    ) -> Iterable[pa.RecordBatch]:
        table = tables_by_name[name]
        key_width = key_widths[tables_by_name[name]]
        rows = hash_arrays.merge_blocks(batches, key_width + table.width, key_width)
        table.write(shard, hash_rows(rows[:key_width]), rows[key_width:])
        return ()

    shard_writes = _reduce_by_shard(
        blocks, list(tables_by_name), num_shards, write_shard
    )
    with releasing_shuffles(blocks.sparkSession):
        shard_writes.write.format("noop").mode("overwrite").save()


def _reduce_by_shard(
    blocks: DataFrame, names: list[str], num_shards: int, reducer: Callable
) -> DataFrame:
    """Stream each shard's blocks through ``reducer``, which is also called for empty shards."""

    def reduce_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from reducer(key[0].as_py(), key[1].as_py(), batches)

    all_shards = blocks.sparkSession.range(num_shards, numPartitions=1).select(
        F.explode(F.lit(names)).alias("name"), F.col("id").alias("shard")
    )
    blocks = blocks.unionByName(all_shards, allowMissingColumns=True)
    return hash_arrays.group_by_shard(blocks, num_shards).applyInArrow(
        reduce_group, BLOCKS_SCHEMA
    )


def _summarize_tables(
    spark: SparkSession, tables: list[ShardedHashTable]
) -> list[list[int]]:
    """Return each table's total count, number of entries, and counts of counts for 1 to 4."""

    def accumulate_stats(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        for shard in batch["id"].to_pylist():
            for total, table in zip(totals, tables):
                (counts,) = table.read(shard)
                total += [
                    counts.sum(),
                    len(counts),
                    *((counts == n).sum() for n in (1, 2, 3, 4)),
                ]

    return (
        aggregate_array_sum(
            spark.range(tables[0].shards), (len(tables), 6), accumulate_stats
        )
        .astype(int)
        .tolist()
    )


def _scores(model: NgramModel, texts: pa.Array) -> list:
    hashes, lengths = _tokenize(texts)
    probabilities, counts = model.probabilities(hashes, lengths)
    unigram_probs = (counts + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1))
    starts = np.cumsum(lengths) - lengths
    num_known, base_score, score = (
        np.add.reduceat(values, starts)
        for values in (
            np.sign(counts),
            np.log10(unigram_probs),
            np.log10(probabilities),
        )
    )
    return [lengths, num_known, base_score, score, 10 ** (-score / lengths)]


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for chunk in iter_slices(batch["text"], _SCORING_SLICE_BYTES):
            yield _tokenize(batch["text"][chunk])


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token hashes and the number of tokens in each text."""
    hashes, lengths = [], []
    for chunk in iter_slices(texts):
        words = Words.of(texts[chunk], non_blanks())
        hashes.append(np.insert(words.hashes(), words.bounds[1:], _END_HASH))
        lengths.append(words.per_text + 1)
    return np.concatenate(hashes), np.concatenate(lengths)


def _build_ngrams(ids: np.ndarray, lengths: np.ndarray, order: int) -> np.ndarray:
    """Build the n-gram ending at each token, left-padding each text with start tokens."""
    position = ranks_within(lengths)
    lags = reversed(range(order))
    return np.array(
        [np.where(position >= lag, np.roll(ids, lag), _START_ID) for lag in lags]
    )


def _compute_shard_keys(ngrams: np.ndarray) -> np.ndarray:
    penultimate, last = ngrams[-2:]
    return mix64(mix64(penultimate) + last * (penultimate & 1))
