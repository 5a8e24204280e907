"""Tests for the queries and the pipeline, using the sample tables and a synthetic corpus."""

import re
import zlib
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from quarterwatt.llm import latent, pieces, queries
from quarterwatt.llm.tables import SCHEMAS, read_table
from tests.comparison import assert_rows, get_file_mtimes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    sort_by_doc_id,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return sort_by_doc_id(read_table(spark, sample_dir, "documents"))


def test_inner_product_search_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{sample_dir}/embeddings.parquet'"
        )
        expected = connection.execute(queries.LARGEST_INNER_PRODUCTS_SQL).fetchall()
    assert_rows(queries.largest_inner_products(spark, sample_dir), expected)


def test_predicts_language_of_held_out_documents(spark, sample_dir, sample):
    rows = sort_by_doc_id(queries.document_languages(spark, sample_dir))
    assert [row.held_out for row in rows] == [
        zlib.crc32(b"%d" % d.doc_id) % 4 == 2 for d in sample
    ]
    correct = [
        row.lang_pred == doc.lang for row, doc in zip(rows, sample) if row.held_out
    ]
    assert sum(correct) >= 0.95 * len(correct)


def test_language_model_is_fit_on_training_split_only(spark, sample_dir, sample):
    rows = sort_by_doc_id(queries.language_model_scores(spark, sample_dir))
    assert [row.held_out for row in rows] == [
        zlib.crc32(b"%d" % d.doc_id) % 5 == 1 for d in sample
    ]
    train_rows = [row for row in rows if not row.held_out]
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in train_rows)
    }
    assert all(row.n_known == row.n_tokens for row in train_rows)
    assert any(row.n_known < row.n_tokens for row in rows)


def test_flags_only_documents_containing_benchmark_items_as_contaminated(
    spark, sample_dir, sample
):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(item.text)
        for item in read_table(spark, sample_dir, "benchmark").collect()
    ]
    expected = [any(item in normalize(doc.text) for item in items) for doc in sample]
    rows = sort_by_doc_id(queries.benchmark_leaks(spark, sample_dir))
    assert any(expected) and [row.contaminated for row in rows] == expected


def write_corpus(spark, path, docs, benchmark_items=()):
    table(spark, SCHEMAS["documents"], docs).write.parquet(f"{path}/documents.parquet")
    table(spark, SCHEMAS["benchmark"], list(benchmark_items)).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    text_gen = TextGenerator()
    clean_texts = [text_gen.text(80) for _ in range(20)]
    benchmark_item = text_gen.text(30)
    footer = text_gen.text(12)
    texts = {
        **{doc_id: f"{text}\n{footer}" for doc_id, text in enumerate(clean_texts)},
        20: None,
        21: "1234 5678",
        22: "совсем другой язык",
        23: f"{clean_texts[0]}\n{footer}",
        24: clean_texts[1].upper(),
        25: f"{text_gen.text(50)} {benchmark_item} {text_gen.text(50)}",
    }
    docs = [
        (n, text, None if n == 22 else "aa", None, len(text or ""))
        for n, text in texts.items()
    ]
    input_dir = write_corpus(
        spark, tmp_path / "in", [*docs, docs[5]], [(1, benchmark_item)]
    )
    result = corpus_pipeline.run(spark, input_dir, str(tmp_path))

    removed_ids, input_ids = [], set(texts)
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(str(tmp_path / name))
        assert stage_df.dtypes == read_table(spark, input_dir, "documents").dtypes
        output_ids = {row.doc_id for row in stage_df.collect()}
        removed_ids = [*removed_ids, input_ids - output_ids]
        input_ids = output_ids
    assert removed_ids == [{20, 21, 22}, {23}, {24}, {25}]
    rows = sort_by_doc_id(pieces.decode_pieces(result))
    assert [row.decoded_text for row in rows] == [texts[0], *clean_texts[1:]]
    assert all(row.n_chars == len(row.decoded_text) for row in rows)

    mtimes = get_file_mtimes(tmp_path)
    assert corpus_pipeline.run(spark, input_dir, str(tmp_path)).count() == len(
        clean_texts
    )
    assert get_file_mtimes(tmp_path) == mtimes


@pytest.mark.parametrize("lines", [(6, 29, 13), (11, 30, 11)])
def test_detects_benchmark_leak_after_dedup_removes_its_middle_line(
    spark, tmp_path, lines
):
    text_gen = TextGenerator(1)
    benchmark_item = "\n".join(text_gen.text(count) for count in lines)
    texts = [text_gen.text(80) for _ in range(20)]
    texts += [
        f"{text_gen.text(50)} {benchmark_item} {text_gen.text(50)}" for _ in range(2)
    ]
    docs = [(doc_id, text, "aa", None, len(text)) for doc_id, text in enumerate(texts)]
    input_dir = write_corpus(spark, tmp_path / "in", docs, [(1, benchmark_item)])
    result = corpus_pipeline.run(spark, input_dir, str(tmp_path))

    contaminated = sort_by_doc_id(
        spark.read.parquet(str(tmp_path / "simhash_near_dedup"))
    )[20:]
    assert [len(row.text.splitlines()) for row in contaminated] == [3, 2]
    assert [row.doc_id for row in sort_by_doc_id(result)] == list(range(20))


def test_decontamination_fits_latent_basis_on_all_documents(
    spark, tmp_path, monkeypatch
):
    text_gen = TextGenerator(2)
    fit = latent.latent_basis
    row_counts = []
    monkeypatch.setattr(
        latent,
        "latent_basis",
        lambda df, *args: row_counts.append(df.count()) or fit(df, *args),
    )
    body = text_gen.text(10_000)
    docs = [(doc_id, f"{doc_id} {body}", "aa", None, None) for doc_id in range(100)]
    input_dir = write_corpus(spark, tmp_path, docs, [(1, text_gen.text(30))])
    corpus_pipeline.remove_benchmark_leaks(
        spark, read_table(spark, input_dir, "documents"), input_dir
    )
    assert row_counts == [len(docs) + 1]


# The first stage drops the texts with no letters and the only text in a different script. The
# third keeps one of the three blank texts and one of the duplicate rows.
@pytest.mark.parametrize(
    ("stage", "gone"), [*enumerate([[0, 1, 2, 4, 6], [], [1, 2, 8], [], []])]
)
def test_each_stage_handles_edge_cases_and_column_conflicts(
    spark, sample_dir, stage, gone
):
    rows = [
        (doc_id, text, "aa", None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [rows[-1], (None, TextGenerator().text(50_000), "aa", "web", 1)]
    conflicting_columns = (
        "score",
        "row",
        "removed_lines",
        "leader",
        "contaminated",
        "piece_ids",
    )
    docs = with_conflicting_columns(
        table(spark, SCHEMAS["documents"], rows), *conflicting_columns
    )
    result = corpus_pipeline.STAGES[stage][1](spark, docs, sample_dir)
    doc_id_counts = Counter(row.doc_id for row in result.collect())
    assert doc_id_counts == Counter(row[0] for row in rows) - Counter(gone)
    assert "row" not in result.columns


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
