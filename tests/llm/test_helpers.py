"""Tests for tokenization, the word cache, shared files, array aggregation and union-find."""

import re
import subprocess
import sys
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarterwatt.llm import shared_files, tasks, union_find, words
from quarterwatt.llm.word_cache import TextEncoder, WordCache
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    reference_connected_components,
    table,
)

WHITESPACE_FRAGMENTS = st.lists(
    st.sampled_from([*" \n\t\xa0 \x85aé'1.", "'s", "  ", "<|endoftext|>"])
)


@given(st.lists(st.text()))
@settings(deadline=None, database=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = words.Words.of(pa.array(texts, pa.string()), words.non_blanks())
    expected = [text.encode().lower().split() for text in texts]
    assert tokenized.per_text.tolist() == list(map(len, expected))
    flat_words = sum(expected, [])
    hashes = tokenized.hashes().tolist()
    assert len(set(zip(flat_words, hashes))) == len(set(flat_words)) == len(set(hashes))


def test_tokenizes_any_script_ignoring_case_and_punctuation():
    tokenized = words.Words.of(
        pa.array(["«Straße»—ΟΔΟΙ_42", "straße, οδοι"]), words.letters()
    )
    first, second = np.split(tokenized.hashes(), 2)
    assert first.tolist() == second.tolist() and first[0] != first[1]


def test_full_word_cache_evicts_entries_and_returns_correct_results():
    cache_misses = []

    def to_upper(batch: pa.Array) -> pa.Array:
        cache_misses.extend(batch.to_pylist())
        return pa.array([word.upper() for word in batch.to_pylist()], pa.string())

    cache = WordCache(to_upper, limit=200)
    batch = ["often", *(f"word{i}" for i in range(50)), "often"]
    for _ in range(2):
        assert cache(pa.array(batch)).to_pylist() == [word.upper() for word in batch]
    assert (cache_misses.count("often"), cache_misses.count("word49")) == (1, 2)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request, tokenizer_dir):
    path = str(tokenizer_dir / request.param)
    return TextEncoder.load(path), Tokenizer.from_file(path)


@given(
    texts=st.lists(
        WHITESPACE_FRAGMENTS.map("".join)
        | st.text()
        | st.sampled_from(EDGE_CASE_TEXTS[1:])
    )
)
@settings(deadline=None, database=None, max_examples=200)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == expected


def test_file_writes_are_atomic(tmp_path):
    with pytest.raises(InterruptedError), shared_files.writing(
        f"file:{tmp_path}/a b"
    ) as sink:
        sink.write(b"half")
        raise InterruptedError
    assert not (tmp_path / "a b").exists()
    with shared_files.writing(f"file:{tmp_path}/a b") as sink:
        sink.write(b"whole")
    assert (
        shared_files.memory_map_file(f"file://{tmp_path}/a b").to_pybytes() == b"whole"
    )


def test_downloads_remote_file_before_memory_mapping(spark, tmp_path, monkeypatch):
    original_locate = shared_files._locate
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    remote_uri = f"store://{tmp_path.name}/arrays"
    monkeypatch.setattr(
        shared_files,
        "_locate",
        lambda uri: (
            (remote_fs, "in/arrays") if uri == remote_uri else original_locate(uri)
        ),
    )
    with shared_files.writing(remote_uri) as sink:
        sink.write(b"content")
    assert shared_files.memory_map_file(remote_uri).to_pybytes() == b"content"


def test_operators_are_importable_from_shipped_archive_alone(spark):
    tasks.ship_code(spark)
    (archive,) = Path(SparkFiles.getRootDirectory()).glob("code-*.zip")
    script = f"import sys; sys.path.insert(0, {str(archive)!r}); import quarterwatt.llm.queries"
    subprocess.run([sys.executable, "-P", "-c", script], check=True, timeout=120)


def test_sums_array_across_tasks_and_blocks(spark):
    def update(acc, batch):
        acc[batch["id"].to_numpy() % 2, -1] = 1

    total = tasks.aggregate_array_sum(
        spark.range(10, numPartitions=5), (2, 50_000), update
    )
    assert total[:, -1].tolist() == [5, 5] and total.sum() == 10


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # Synthetic text containing an invalid UTF-8 byte.
    text = tasks.text_or_empty(F.unhex(F.lit("61ff62")).cast("string"))
    assert spark.range(1).select(text).first()[0] == "a�b"


def test_slices_cover_all_rows_without_splitting_oversized_row():
    texts = pa.array([TextGenerator().text(size) for size in (1, 1, 500, 1, 0, 1)])
    chunks = [texts[row_slice] for row_slice in tasks.iter_slices(texts, 100)]
    assert [len(chunk) for chunk in chunks] == [3, 3] and pa.concat_arrays(
        chunks
    ) == texts


def test_union_find_handles_long_chain_star_and_existing_forest(spark, capsys):
    chain = Random(1).sample(range(-50, 50), 100)
    initial_edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (7, 7),
        (600, 601),
    ]
    forest = union_find.union(table(spark, "a long, b long", initial_edges))
    forest = union_find.union(table(spark, "a long, b long", [(600, 100)]), forest)

    nodes = [*{node for edge in initial_edges for node in edge}, 5000]
    roots_df = union_find.find(
        table(spark, "node long", list(zip(nodes))), "node", forest
    )
    assert dict(roots_df.collect()) == reference_connected_components(
        nodes, [*initial_edges, (600, 100)]
    )
    roots_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
