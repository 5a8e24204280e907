"""Tests for benchmark leak detection. All items and documents are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarterwatt.llm import latent
from quarterwatt.llm.decontamination import (
    BenchmarkIndex,
    DecontaminationConfig,
    compute_lcs_length,
    find_leaks,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    sort_by_doc_id,
    table,
)

ITEM_SCHEMA = "item_id long, text string"
SYMBOL_LISTS = st.lists(st.integers(0, 4), max_size=80)


def reference_lcs_length(left, right) -> int:
    row = [0] * (len(right) + 1)
    for a in left:
        prev_row, row = row, [0]
        for j, b in enumerate(right):
            row.append(prev_row[j] + 1 if a == b else max(prev_row[j + 1], row[-1]))
    return row[-1]


def get_leaked_item_ids(rows) -> list[list]:
    return [[leak.item_id for leak in row.leaks] for row in rows]


@given(SYMBOL_LISTS, SYMBOL_LISTS)
@settings(deadline=None, database=None)
def test_bit_parallel_lcs_matches_dynamic_programming(pattern, words):
    length, prefix_len = compute_lcs_length(pattern, words)
    assert (
        length
        == reference_lcs_length(pattern, words)
        == reference_lcs_length(pattern, words[:prefix_len])
    )
    assert (
        not prefix_len
        or reference_lcs_length(pattern, words[: prefix_len - 1]) < length
    )


def test_distributed_svd_finds_top_singular_vectors(spark):
    generator = TextGenerator(1, "a b c d e f")
    texts = [generator.text(60) for _ in range(80)]
    docs_df = documents(spark, texts).withColumn("weight", F.lit(1.0))
    passages = latent.extract_passages(pa.array(texts), 16)
    frequencies, num_passages = latent.passage_frequencies(docs_df, 16)
    space = latent.TermSpace.around(passages, frequencies, num_passages)
    matrix = space.vectors(passages) @ np.eye(space.size)

    basis = latent.latent_basis(docs_df, space, rank=10)
    assert num_passages == len(matrix) and np.allclose(
        np.linalg.norm(matrix, axis=1), 1
    )
    assert np.allclose(basis.T @ basis, np.eye(10), atol=1e-5)
    singular_values = np.linalg.svd(matrix, compute_uv=False)[:10]
    assert np.linalg.norm(matrix @ basis, axis=0) == pytest.approx(
        singular_values, rel=0.1
    )


def test_latent_space_is_fitted_on_all_passages_of_large_corpus(spark):
    generator = TextGenerator(9)
    config = DecontaminationConfig(passage_words=4, rank=6)
    item = generator.text(20)
    texts = [generator.text(1000) for _ in range(150)]
    docs_df = documents(spark, texts).select("text")
    frequencies, num_passages = latent.passage_frequencies(
        docs_df, config.passage_words
    )
    benchmark = pa.table({"item_id": [1], "text": [item], "answer": [""]})
    index = BenchmarkIndex.fit(
        benchmark, docs_df, frequencies, num_passages, config
    ).similar

    item_matrix, corpus_matrix = (
        index.space.vectors(latent.extract_passages(pa.array(batch), 4))
        @ np.eye(index.space.size)
        for batch in ([item], texts)
    )
    gram = item_matrix.T @ item_matrix + corpus_matrix.T @ corpus_matrix * len(
        item_matrix
    ) / len(corpus_matrix)
    eigenvalues = np.linalg.eigvalsh(gram)[::-1][: config.rank]
    assert num_passages > 70_000
    assert (
        np.abs(gram @ index.basis - index.basis * eigenvalues).max()
        < 2e-5 * eigenvalues[0]
    )


def test_products_sum_to_gram_matrix_across_buffers(monkeypatch):
    monkeypatch.setattr(latent, "_PRODUCTS_AT_ONCE", 500)
    monkeypatch.setattr(latent, "_CELLS_AT_ONCE", 2000)
    generator = TextGenerator(10, "a b c d e f")
    weights = np.arange(80) / 7
    batch = pa.record_batch(
        {"text": [generator.text(size) for size in range(80)], "weight": weights}
    )
    passages = latent.extract_passages(batch["text"], 16)
    space = latent.TermSpace.around(passages, np.zeros(2**20), 1)
    matrix = space.vectors(passages) @ np.eye(space.size)

    partial_sums = list(
        latent._sum_by_cell(latent._iter_packed_products([batch], space))
    )
    total = np.zeros((space.size, space.size))
    for cells, sums in partial_sums:
        total[np.divmod(cells, 2**20)] += sums
    expected = np.triu(matrix.T * weights[passages.texts] @ matrix)
    assert len(partial_sums) > 2 and np.allclose(total, expected, rtol=2e-5)


@pytest.mark.parametrize(
    "chosen",
    [
        DecontaminationConfig(),
        DecontaminationConfig(rank=48),
        DecontaminationConfig(block_bytes=8000),
    ],
)
def test_detects_copies_and_paraphrases_without_false_positives(spark, chosen):
    generator = TextGenerator(2)
    items = [generator.text(15 + i) for i in range(60)]

    def pad_with_filler(text: str) -> str:
        return f"{generator.text(generator.random.randrange(200))} {text} {generator.text(50)}"

    def sort_words(text: str) -> str:
        return " ".join(sorted(text.split()))

    leaked_texts = [pad_with_filler(item.upper().replace(" ", ",\n")) for item in items]
    leaked_texts += [
        pad_with_filler(generator.edited(item, len(item.split()) // 4))
        for item in items
    ]
    clean_texts = [pad_with_filler(sort_words(item)) for item in items] + [
        generator.text(300) for _ in range(100)
    ]
    clean_texts += [pad_with_filler(" ".join(item.split()[:6])) for item in items]
    benchmark_df = table(spark, ITEM_SCHEMA, list(enumerate(items)))
    rows = sort_by_doc_id(
        find_leaks(documents(spark, leaked_texts + clean_texts), benchmark_df, chosen)
    )

    leaked_ids = get_leaked_item_ids(rows)
    assert leaked_ids[:60] == [[item_id] for item_id in range(60)]
    assert sum(ids == [item_id] for item_id, ids in enumerate(leaked_ids[60:120])) >= 57
    assert not any(row.contaminated for row in rows[120:])


def test_flags_loose_paraphrase_only_when_answer_is_present(spark):
    question = "which river runs through the old town of brevik before it meets the northern sea"
    paraphrase = "so which stream runs through the ancient town of brevik until it reaches our sea"
    benchmark_df = table(
        spark, f"{ITEM_SCHEMA}, answer string", [(7, question, "the Orla")]
    )
    texts = [
        f"😀 {paraphrase}? It is the ORLA.",
        f"{paraphrase}? Nobody knows.",
        "We swam in the Orla.",
    ]
    rows = sort_by_doc_id(find_leaks(documents(spark, texts), benchmark_df))

    assert get_leaked_item_ids(rows) == [[7], [], []]
    (leak,) = rows[0].leaks
    assert (leak.overlap, leak.has_answer) == (9 / 15, True)
    assert texts[0][leak.start : leak.end] == paraphrase.removeprefix("so ")


def test_flags_long_excerpts_regardless_of_item_length(spark):
    generator = TextGenerator(4)
    filler = TextGenerator(5, "ka lo mi pu zy")
    short_item = generator.words(59)
    long_item = generator.words(400)
    paraphrase = [word if i % 5 else "changed" for i, word in enumerate(long_item)]
    verbatim_excerpts = [
        short_item[:40],
        long_item[60:330],
        long_item[200:213],
        short_item[:11] + short_item[-11:],
    ]
    verbatim_excerpts += [
        long_item[10:16] + long_item[300:307],
        long_item[10:20] + long_item[300:303],
    ]
    excerpts = [
        *verbatim_excerpts,
        paraphrase[100:170],
        long_item[200:212],
        short_item[:6] + short_item[-6:],
    ]
    texts = [
        f"{filler.text(70)} {' '.join(excerpt)} {filler.text(70)}"
        for excerpt in excerpts
    ]
    texts += [" ".join(long_item[:10]), " ".join(long_item[10:20])]
    benchmark_df = table(
        spark, ITEM_SCHEMA, [(1, " ".join(short_item)), (2, " ".join(long_item))]
    )
    rows = sort_by_doc_id(find_leaks(documents(spark, texts).coalesce(1), benchmark_df))

    assert get_leaked_item_ids(rows) == [
        [1],
        [2],
        [2],
        [1],
        [2],
        [2],
        [2],
        [],
        [],
        [],
        [],
    ]
    for excerpt, text, row in zip(verbatim_excerpts, texts, rows):
        assert text[row.leaks[0].start : row.leaks[0].end] == " ".join(excerpt)
    assert [row.leaks[0].overlap for row in rows[:2]] == [40 / 59, 270 / 400]


def test_detects_rare_word_item_when_item_count_far_exceeds_rank(spark):
    generator = TextGenerator(6)
    filler = TextGenerator(7, "ka lo mi pu zy")
    rare_words = [f"rare{i}" for i in range(12)]
    paraphrase = [
        word if i % 4 != 2 else "changed" for i, word in enumerate(rare_words)
    ]
    items = [" ".join(rare_words), *(generator.text(30) for _ in range(400))]
    texts = [
        f"{filler.text(40)} {' '.join(variant)} {filler.text(40)}"
        for variant in (rare_words, paraphrase)
    ]
    texts += [f"{generator.text(40)} {' '.join(paraphrase)} {generator.text(40)}"]
    texts += [generator.text(300) for _ in range(200)]
    benchmark_df = table(spark, ITEM_SCHEMA, list(enumerate(items)))
    rows = sort_by_doc_id(
        find_leaks(
            documents(spark, texts), benchmark_df, DecontaminationConfig(rank=32)
        )
    )
    assert get_leaked_item_ids(rows) == [[0]] * 3 + [[]] * 200


@pytest.mark.parametrize(
    "chosen", [DecontaminationConfig(), DecontaminationConfig(block_bytes=100)]
)
def test_short_items_match_with_answer_or_are_logged_as_skipped(spark, caplog, chosen):
    question = "which river runs through old brevik town"
    answer = "the slow and muddy orla"
    long_item = TextGenerator(8).text(20)
    items = [
        (1, question, answer),
        (2, "who won", "nobody"),
        (3, "???", None),
        (4, long_item, None),
    ]
    texts = [
        f"Quiz: {question}? {answer}.",
        f"Q: {question.upper()}?\nA: {answer}",
        long_item,
    ]
    texts += [f"{question}? Nobody knows.", answer, "Who won? Nobody."]
    benchmark_df = table(spark, f"{ITEM_SCHEMA}, answer string", items)
    rows = sort_by_doc_id(find_leaks(documents(spark, texts), benchmark_df, chosen))

    assert get_leaked_item_ids(rows) == [[1], [1], [4], [], [], []]
    assert texts[0][rows[0].leaks[0].start : rows[0].leaks[0].end] == question
    assert caplog.messages.count("Benchmark items too short to search for: 2") == 1


def test_detects_items_mid_clause_in_scripts_without_spaces(spark):
    long_item = "哪一条河流先穿过布雷维克的老城区，然后绕过三座小山，最后在北方的港口附近流入大海"
    short_item = "ふるいまちのかわのなまえ"
    texts = [
        f"他问{long_item}呢",
        f"他问{long_item.replace('老', '旧')}呢",
        f"他问{long_item[:30]}呢",
    ]
    texts += [
        f"その{short_item}は",
        f"他问{long_item[:14]}呢",
        f"その{short_item[4:]}は",
    ]
    benchmark_df = table(spark, ITEM_SCHEMA, [(1, long_item), (2, short_item)])
    rows = sort_by_doc_id(find_leaks(documents(spark, texts), benchmark_df))

    assert get_leaked_item_ids(rows) == [[1], [1], [1], [2], [], []]
    assert texts[0][rows[0].leaks[0].start : rows[0].leaks[0].end] == long_item


def test_edge_case_documents_and_items(spark):
    generator = TextGenerator(3)
    short_item = generator.text(20)
    long_item = generator.text(400)
    items = [
        (1, short_item),
        (1, short_item),
        (None, long_item),
        (2, None),
        (3, ""),
        (4, "too short to count"),
    ]
    texts = [
        short_item,
        short_item,
        f"{generator.text(200_000)} {long_item}",
        "too short to count",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(spark, texts, "row", "leaks", "found", "contaminated")
    rows = sort_by_doc_id(find_leaks(docs_df, table(spark, ITEM_SCHEMA, items)))
    assert get_leaked_item_ids(rows) == [[1], [1], [None]] + [[]] * (len(texts) - 3)
    assert all(
        row.contaminated is True and row.row == row.found == "extra" for row in rows[:3]
    )


def test_empty_tables(spark):
    text = TextGenerator().text(30)
    assert (
        find_leaks(documents(spark, []), table(spark, ITEM_SCHEMA, [(1, text)])).count()
        == 0
    )
    (row,) = find_leaks(
        documents(spark, [text]), table(spark, ITEM_SCHEMA, [])
    ).collect()
    assert (row.contaminated, row.leaks) == (False, [])
