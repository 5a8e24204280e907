"""Store token ids as Arrow stream files of fixed-length sequences.

Documents are terminated with an end-of-document token and packed across sequence boundaries. Each
row of a file is one sequence:

- ``input_ids``: a fixed-size list of unsigned integers, 16-bit if the vocabulary fits;
- ``attention_mask``: a fixed-size list of booleans, false for the padding at the end of a file;
- ``doc_ids`` and ``doc_ends``: the documents that end in the sequence, and their end offsets.

Documents never span files. The ``manifest`` table is written last and lists the files in order,
with the global sequence and token offsets of each.
"""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterwatt.llm import shared_files
from quarterwatt.llm.tasks import (
    list_array,
    share,
    ship_code,
    iter_slices,
    text_or_empty,
)
from quarterwatt.llm.word_cache import ENCODING_SLICE_BYTES, TextEncoder
from quarterwatt.storage import paths
from quarterwatt.storage.outputs import require_output, write_parquet

_FILES_SCHEMA = "file string, n_documents long, n_sequences long, n_tokens long"
_DOCUMENTS_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("doc_id", "start", "n_tokens", "ids_crc32")}
)


def write_token_files(
    docs: DataFrame,
    folder: str | None = None,
    tokenizer_path: str | None = None,
    sequence_length: int = 2048,
    end_id: int = 0,
    file_tokens: int = 2**28,
) -> str:
    """Tokenize each row's full ``text`` and write the token ids in ascending ``doc_id`` order.

    Returns the URI of ``folder``, which must be empty and defaults to a new shared folder. Each
    task writes one ``doc_id`` range and rolls over to a new file after reaching ``file_tokens``
    tokens. A retried task rewrites the same files.

    A null or empty text is stored as just ``end_id``. Null ids sort first, rows with the same id
    are ordered by text, and duplicate rows are preserved. Other columns are ignored. An empty
    input produces an empty manifest and no token files.
    """
    spark = docs.sparkSession
    folder = shared_files.resolve_empty_folder(spark, folder, "token-files")
    encoder = TextEncoder.load(tokenizer_path)
    id_type = (
        np.uint16 if max(encoder.vocabulary_size() - 1, end_id) < 2**16 else np.uint32
    )
    broadcast_encoder = share(spark, encoder)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[_Stretch]:
        for batch in batches:
            for chunk in iter_slices(
                batch["text"], min(ENCODING_SLICE_BYTES, file_tokens)
            ):
                encoded = broadcast_encoder.value.encode(batch["text"][chunk])
                ends = encoded.offsets.to_numpy()[1:]
                ids = np.insert(encoded.values.to_numpy().astype(id_type), ends, end_id)
                yield _Stretch(
                    ids, batch["doc_id"][chunk], ends + np.arange(1, len(ends) + 1)
                )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = encode_batches(batches)
        for file_index, first_span in enumerate(spans):
            name = (
                f"tokens-{TaskContext.get().partitionId():07d}-{file_index:05d}.arrows"
            )
            with shared_files.writing(paths.join(folder, name)) as sink:
                counts = _write_file(
                    sink, first_span, spans, sequence_length, file_tokens
                )
            yield pa.RecordBatch.from_pylist([{"file": name, **counts}])

    files = (
        docs.select(F.col("doc_id").cast("long"), text_or_empty("text").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write_partition, _FILES_SCHEMA)
    )
    # An unpartitioned window is safe here: there is only one row per file.
    window = Window.orderBy("file").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    manifest = files.select(
        "*",
        (F.sum("n_sequences").over(window) - F.col("n_sequences")).alias(
            "first_sequence"
        ),
        (F.sum("n_tokens").over(window) - F.col("n_tokens")).alias("first_token"),
    )
    write_parquet(manifest, paths.join(folder, "manifest"))
    return folder


def read_stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files batch by batch and return one summary row per document.

    ``start`` is the global token offset, excluding padding. ``n_tokens`` includes the
    end-of-document token, and ``ids_crc32`` is the checksum of those token ids as little-endian
    32-bit integers.
    """
    folder = shared_files.resolve_uri(spark, folder)
    require_output(spark, paths.join(folder, "manifest"), "token file")
    manifest = spark.read.parquet(paths.join(folder, "manifest")).select(
        "file", "first_token"
    )
    ship_code(spark)

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with shared_files.open_input_file(
                paths.join(folder, entry["file"])
            ) as source:
                yield from _summarize_documents(
                    pa.ipc.open_stream(source), entry["first_token"]
                )

    schema = ", ".join(f"{name} long" for name in _DOCUMENTS_SCHEMA.names)
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(read_files, schema)


class TokenSequences:
    """Random access to stored sequences, for use in a training data loader.

    ``sequences[i]`` returns the token ids as a NumPy array and the attention mask as an Arrow
    array. On a mounted folder both are zero-copy views of the memory-mapped file, with no
    prefetching.
    """

    def __init__(self, folder: str, max_open_files: int = 64):
        manifest = shared_files.read_table(paths.join(folder, "manifest")).sort_by(
            "file"
        )
        self._files = [
            paths.join(folder, name) for name in manifest["file"].to_pylist()
        ]
        self._firsts = manifest["first_sequence"].to_numpy()
        self._length = int(manifest["n_sequences"].to_numpy().sum())
        self._table = lru_cache(max_open_files)(self._open)

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        index = range(self._length)[index]
        file_index = np.searchsorted(self._firsts, index, side="right") - 1
        table = self._table(self._files[file_index])
        row = index - self._firsts[file_index]
        return (
            table["input_ids"][row].values.to_numpy(),
            table["attention_mask"][row].values,
        )

    @staticmethod
    def _open(uri: str) -> pa.Table:
        with shared_files.open_input_file(uri) as source:
            return pa.ipc.open_stream(source).read_all()


@dataclass(frozen=True)
class _Stretch:
    """A span of token ids, with the documents that end in it and their exclusive end offsets."""

    ids: np.ndarray
    doc_ids: pa.Array
    ends: np.ndarray

    def __add__(self, other: "_Stretch") -> "_Stretch":
        return _Stretch(
            np.concatenate([self.ids, other.ids]),
            pa.concat_arrays([self.doc_ids, other.doc_ids]),
            np.concatenate([self.ends, other.ends + len(self.ids)]),
        )

    def cut(self, size: int) -> tuple["_Stretch", "_Stretch"]:
        doc_split = np.searchsorted(self.ends, size, side="right")
        return (
            _Stretch(self.ids[:size], self.doc_ids[:doc_split], self.ends[:doc_split]),
            _Stretch(
                self.ids[size:], self.doc_ids[doc_split:], self.ends[doc_split:] - size
            ),
        )

    def as_sequences(self, seq_len: int) -> pa.RecordBatch:
        padding = (0, -len(self.ids) % seq_len)
        ids = np.pad(self.ids, padding)
        mask = np.pad(np.ones(len(self.ids), bool), padding)
        offsets = np.searchsorted(
            self.ends, np.arange(0, len(ids) + 1, seq_len), side="right"
        )
        return pa.record_batch(
            {
                "input_ids": pa.FixedSizeListArray.from_arrays(pa.array(ids), seq_len),
                "attention_mask": pa.FixedSizeListArray.from_arrays(
                    pa.array(mask), seq_len
                ),
                "doc_ids": list_array(offsets, self.doc_ids),
                "doc_ends": list_array(
                    offsets, ((self.ends - 1) % seq_len + 1).astype(np.int32)
                ),
            }
        )


def _write_file(
    sink: pa.NativeFile,
    first: _Stretch,
    rest: Iterator[_Stretch],
    seq_len: int,
    file_tokens: int,
) -> dict[str, int]:
    """Write token spans until the file is full or the input is exhausted, and return its counts."""
    pending, _ = first.cut(0)
    num_documents = num_tokens = 0
    with pa.ipc.new_stream(sink, pending.as_sequences(seq_len).schema) as writer:
        for span in chain([first], rest):
            pending += span
            complete, pending = pending.cut(len(pending.ids) // seq_len * seq_len)
            if len(complete.ids):
                writer.write_batch(complete.as_sequences(seq_len))
            num_documents += len(span.ends)
            num_tokens += len(span.ids)
            if num_tokens >= file_tokens:
                break
        if len(pending.ids):
            writer.write_batch(pending.as_sequences(seq_len))
    return {
        "n_documents": num_documents,
        "n_sequences": -(-num_tokens // seq_len),
        "n_tokens": num_tokens,
    }


def _summarize_documents(
    batches: Iterable[pa.RecordBatch], start: int
) -> Iterator[pa.RecordBatch]:
    size = checksum = 0
    for batch in batches:
        ids = batch["input_ids"].flatten().to_numpy().astype("<u4")
        rows = batch["doc_ends"].value_parent_indices().to_numpy()
        ends = (
            rows * batch["input_ids"].type.list_size
            + batch["doc_ends"].flatten().to_numpy()
        )
        *segments, remainder = np.split(ids, ends)
        summaries = []
        for doc_id, segment in zip(batch["doc_ids"].flatten().to_pylist(), segments):
            size = size + len(segment)
            checksum = zlib.crc32(segment, checksum)
            summaries.append(
                dict(zip(_DOCUMENTS_SCHEMA.names, (doc_id, start, size, checksum)))
            )
            start, size, checksum = start + size, 0, 0
        size = size + len(remainder)
        checksum = zlib.crc32(remainder, checksum)
        yield pa.RecordBatch.from_pylist(summaries, _DOCUMENTS_SCHEMA)
