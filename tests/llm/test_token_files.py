"""Round-trip tests for token files, validated against IDs from the tokenizers library."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quarterwatt.llm.token_files import (
    TokenSequences,
    read_stored_documents,
    write_token_files,
)
from quarterwatt.storage.outputs import MissingOutputError
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    table,
    with_conflicting_columns,
)

SEQUENCE_LENGTH = 16


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory, tokenizer_dir):
    """Write many small token files from several tasks.

    Returns the output directory and the expected (doc_id, token IDs) pairs in stored order.
    """
    text_gen = TextGenerator()
    texts = [
        *EDGE_CASE_TEXTS,
        text_gen.text(50_000),
        *(text_gen.text(size) for size in range(80)),
    ]
    rows = [(None, "no id"), (-1, "a"), (-1, "a"), (-1, "b"), *enumerate(texts)]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = with_conflicting_columns(
        table(session, "doc_id long, text string", rows[::-1]), "file", "start"
    )
    output_dir = tmp_path_factory.mktemp("tokens")
    write_token_files(
        docs, str(output_dir), sequence_length=SEQUENCE_LENGTH, file_tokens=500
    )

    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    return output_dir, [
        (doc_id, [*tokenizer.encode(text or "").ids, 0]) for doc_id, text in rows
    ]


def test_documents_round_trip_at_expected_offsets(spark, written):
    output_dir, docs = written
    offsets = accumulate((len(ids) for _, ids in docs), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), offset in zip(docs, offsets)
    ]
    assert (
        read_stored_documents(spark, str(output_dir)).orderBy("start").collect()
        == expected
    )
    assert len(list(output_dir.glob("*.arrows"))) > 8


def test_sequences_have_fixed_length_and_masks_exclude_only_padding(written):
    output_dir, docs = written
    sequences = list(TokenSequences(str(output_dir)))
    assert {(len(ids), len(mask)) for ids, mask in sequences} == {
        (SEQUENCE_LENGTH, SEQUENCE_LENGTH)
    }
    unpadded = np.concatenate([ids[mask.to_pylist()] for ids, mask in sequences])
    assert unpadded.tolist() == [token for _, ids in docs for token in ids]


def test_random_access_is_zero_copy(written):
    sequences = TokenSequences(str(written[0]))
    allocated_before = pa.total_allocated_bytes()
    samples = [sequences[index] for index in (len(sequences) // 2, 0, -1)]
    assert pa.total_allocated_bytes() <= allocated_before
    assert not any(ids.flags.owndata for ids, _ in samples)
    assert np.shares_memory(samples[1][0], sequences[0][0])


def test_ids_exceeding_16_bits_are_stored_as_uint32(spark, tmp_path):
    write_token_files(
        documents(spark, ["", ""]), str(tmp_path), sequence_length=2, end_id=70_000
    )
    (file,) = tmp_path.glob("*.arrows")
    arrow_table = pa.ipc.open_stream(file).read_all()
    assert arrow_table.schema.field("input_ids").type == pa.list_(pa.uint32(), 2)
    assert arrow_table.select(["input_ids", "doc_ends"]).to_pylist() == [
        {"input_ids": [70_000, 70_000], "doc_ends": [1, 2]}
    ]


def test_empty_input_writes_no_token_files(spark):
    output_dir = write_token_files(documents(spark, []))
    assert (
        read_stored_documents(spark, output_dir).collect() == []
        and len(TokenSequences(output_dir)) == 0
    )


def test_rejects_overwriting_existing_output_and_reading_incomplete_output(
    spark, written, tmp_path
):
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ["a"]), str(written[0]))
    with pytest.raises(MissingOutputError):
        read_stored_documents(spark, str(tmp_path))
