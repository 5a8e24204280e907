"""Encode conversations as token ids with a loss mask, and decode them again.

Each text is tokenized separately, and the template's control tokens are inserted as reserved ids
outside the tokenizer's vocabulary. Text can therefore never produce a control token, and no token
spans a loss mask boundary.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quarterwatt.llm.tasks import (
    share,
    iter_slices,
    text_or_empty,
    with_computed_columns,
)
from quarterwatt.llm.word_cache import ENCODING_SLICE_BYTES, TextEncoder
from quarterwatt.llm.words import prefix_sums

_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
_ROWS_PER_BATCH = 64


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings around turns, and the roles whose text is under the loss mask.

    A role that is not listed is spelled out between the first two strings of ``other_role``; the
    third closes its turn. With ``learn_to_stop``, the mask also covers the marker that closes a
    trained turn.
    """

    begin: str = "<s>"
    roles: dict[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("<<SYS>>", "<</SYS>>"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[ANSWER]", "</s>"),
        }
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    trained_roles: tuple[str, ...] = ("assistant",)
    learn_to_stop: bool = False

    def __post_init__(self):
        if len(set(self.controls)) < len(self.controls):
            raise ValueError("control strings must differ from each other")
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters and may hold no backslash"
            )

    @cached_property
    def controls(self) -> list[str]:
        """All control strings, in the order of their reserved ids."""
        return [self.begin, *chain.from_iterable(self.roles.values()), *self.other_role]

    def escape(self, text: str) -> str:
        """Insert a backslash after each backslash and each control string's first character."""
        return self._to_escape.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Undo ``escape``."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    @cached_property
    def _to_escape(self) -> re.Pattern:
        patterns = (
            f"{re.escape(text[0])}(?={re.escape(text[1:])})" for text in self.controls
        )
        return re.compile("|".join([r"\\", *patterns]))


class _Segment(NamedTuple):
    text: str
    ids: np.ndarray
    is_trained: bool = False


@dataclass(frozen=True)
class ChatCodec:
    """A chat template paired with a tokenizer, which must round-trip text losslessly."""

    template: ChatTemplate
    encoder: TextEncoder
    first_reserved_id: int

    @classmethod
    def load(
        cls, template: ChatTemplate | None = None, path: str | None = None
    ) -> "ChatCodec":
        """Load the tokenizer at ``path``, by default the byte-level one in ``$TOKENIZER_DIR``."""
        encoder = TextEncoder.load(path, plain_specials=True)
        return cls(template or ChatTemplate(), encoder, encoder.vocabulary_size())

    def segments(self, roles: list[str], texts: list[str]) -> Iterator[list[_Segment]]:
        """Yield the control tokens and encoded content of each turn."""
        template = self.template
        custom_roles = sorted(set(roles) - set(template.roles))
        escaped = [template.escape(text) for text in [*custom_roles, *texts]]
        token_lists = self.encoder.encode(pa.array(escaped, pa.string()))
        ids = np.split(
            token_lists.values.to_numpy(), token_lists.offsets.to_numpy()[1:-1]
        )
        encoded = list(map(_Segment, escaped, ids))
        role_segments = dict(zip(custom_roles, encoded))
        for role, content in zip(roles, encoded[len(custom_roles) :]):
            *opening, closing = map(
                self.marker, template.roles.get(role, template.other_role)
            )
            if role in role_segments:
                opening.insert(1, role_segments[role])
            is_trained = role in template.trained_roles
            closing = closing._replace(is_trained=is_trained and template.learn_to_stop)
            yield [*opening, content._replace(is_trained=is_trained), closing]

    def marker(self, control: str) -> _Segment:
        """A control string with its reserved id."""
        reserved_id = self.first_reserved_id + self.template.controls.index(control)
        return _Segment(control, np.array([reserved_id], np.int32))

    def split(self, ids: np.ndarray) -> list[str]:
        """Decode ids to escaped texts and control strings in turn, with a text first and last."""
        control_positions = np.flatnonzero(ids >= self.first_reserved_id)
        pieces = [
            self.encoder.decode(
                ids[: control_positions[0] if len(control_positions) else None]
            )
        ]
        for position, stop in pairwise([*control_positions, len(ids)]):
            control = self.template.controls[ids[position] - self.first_reserved_id]
            pieces += [control, self.encoder.decode(ids[position + 1 : stop])]
        return pieces

    def turns(self, pieces: list[str]) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each turn from the output of ``split``."""
        template = self.template
        roles = {opening: role for role, (opening, _) in template.roles.items()}
        for before, control, after in zip(pieces[::2], pieces[1::2], pieces[2::2]):
            if control in roles or control == template.other_role[1]:
                yield roles.get(control, template.unescape(before)), template.unescape(
                    after
                )


def format_conversations(
    turns: DataFrame,
    codec: ChatCodec,
    section_turns: int = 512,
    part_tokens: int = 65_536,
) -> DataFrame:
    """Assemble rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training sequences.

    The result has ``conv_id``, ``section``, ``part``, the formatted ``text``, its ``input_ids``
    and their ``loss_mask``. A typical conversation yields one row. A very long one is split at turn
    boundaries into rows ordered by section and part: a section spans ``section_turns`` turn numbers
    and can be processed by a separate task, and a part ends once it reaches ``part_tokens`` tokens.

    A null role or text is treated as empty, and null ids form one conversation. Turns are ordered
    by number (nulls first), role and text, and duplicate rows produce duplicate turns. Other
    columns are ignored.
    """
    shared_codec = share(turns.sparkSession, codec)

    def encode_turns(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, list[_Segment]]]:
        for batch in batches:
            for span in iter_slices(batch["text"], ENCODING_SLICE_BYTES):
                columns = batch[span].to_pydict()
                keys = zip(columns["conv_id"], columns["section"])
                yield from zip(
                    keys, shared_codec.value.segments(columns["role"], columns["text"])
                )

    def build_sequences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bos = shared_codec.value.marker(shared_codec.value.template.begin)
        rows = (
            (*key, part_idx, *_concat_segments([bos, *segments]))
            for key, section in groupby(encode_turns(batches), itemgetter(0))
            for part_idx, segments in enumerate(
                _split_into_parts(map(itemgetter(1), section), part_tokens)
            )
        )
        return _to_record_batches(rows, _FORMATTED_SCHEMA)

    return (
        turns.select(
            F.col("conv_id").cast("long"),
            F.greatest(F.floor(F.col("turn") / section_turns), F.lit(0)).alias(
                "section"
            ),
            "turn",
            text_or_empty("role").alias("role"),
            text_or_empty("text").alias("text"),
        )
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", "role", "text")
        .mapInArrow(build_sequences, from_arrow_schema(_FORMATTED_SCHEMA))
    )


def parse_conversations(formatted_df: DataFrame, codec: ChatCodec) -> DataFrame:
    """Decode each row using only its ``input_ids`` and ``loss_mask``.

    Adds ``turns``, ``loss_text`` (the unescaped text selected by the mask) and ``formatted_chars``.
    """
    schema = "turns array<struct<role string, text string>>, loss_text string, formatted_chars long"
    sequence = F.struct("input_ids", "loss_mask")
    return with_computed_columns(formatted_df, sequence, schema, _parse_batch, codec)


def compute_conversation_digests(
    formatted_df: DataFrame, codec: ChatCodec
) -> DataFrame:
    """Compute checksums for validating formatted conversations against their source.

    ``turns_sha256`` covers the role and text of every turn, each followed by a newline, and
    ``loss_sha256`` covers the text selected by the loss mask. Each conversation is hashed
    incrementally, one row at a time.
    """
    return (
        parse_conversations(formatted_df, codec)
        .select("conv_id", "section", "part", "turns", "loss_text", "formatted_chars")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "section", "part")
        .mapInArrow(_compute_digests, from_arrow_schema(_DIGESTS_SCHEMA))
    )


def _split_into_parts(
    turns: Iterable[list[_Segment]], part_tokens: int
) -> Iterator[list[_Segment]]:
    part, num_tokens = [], 0
    for segments in turns:
        part += segments
        num_tokens += sum(len(segment.ids) for segment in segments)
        if num_tokens >= part_tokens:
            yield part
            part, num_tokens = [], 0
    if part:
        yield part


def _concat_segments(segments: list[_Segment]) -> tuple[str, np.ndarray, np.ndarray]:
    """Concatenate segments, building the loss mask from a difference array over their offsets."""
    texts, ids, is_trained = zip(*segments)
    offsets = prefix_sums(list(map(len, ids)))
    trained_indices = np.flatnonzero(is_trained)
    deltas = np.zeros(offsets[-1] + 1, np.int8)
    np.add.at(deltas, offsets[trained_indices], 1)
    np.add.at(deltas, offsets[trained_indices + 1], -1)
    return "".join(texts), np.concatenate(ids), np.cumsum(deltas[:-1]) > 0


def _parse_batch(codec: ChatCodec, rows: pa.StructArray) -> list:
    turns, loss_texts, char_counts = [], [], []
    for ids, mask in zip(
        *(column.to_numpy(zero_copy_only=False) for column in rows.flatten())
    ):
        pieces = codec.split(ids)
        turns.append(list(codec.turns(pieces)))
        loss_texts.append(codec.template.unescape("".join(codec.split(ids[mask]))))
        char_counts.append(sum(map(len, pieces)))
    return [
        pa.array(turns, _TURNS_TYPE),
        pa.array(loss_texts, pa.string()),
        pa.array(char_counts, pa.int64()),
    ]


def _compute_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_digest(conv_id: int | None, rows: Iterable[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = n_chars = 0
        for row in rows:
            for turn in row["turns"]:
                turns_hash.update(f"{turn['role']}\n{turn['text']}\n".encode())
            loss_hash.update(row["loss_text"].encode())
            n_turns += len(row["turns"])
            loss_chars += len(row["loss_text"])
            n_chars += row["formatted_chars"]
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            n_chars,
        )

    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    return _to_record_batches(
        (compute_digest(*group) for group in groupby(rows, itemgetter("conv_id"))),
        _DIGESTS_SCHEMA,
    )


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=schema)
