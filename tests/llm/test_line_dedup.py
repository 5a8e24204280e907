"""Tests for line deduplication, validated against exact all-pairs Jaccard similarity."""

import re
from bisect import bisect_left
from itertools import combinations, product

import pytest
import xxhash
from pyspark.sql import functions as F

from quarterwatt.llm import arrow_minhash, line_dedup, lineage, minhash, queries
from quarterwatt.llm.line_dedup import LineSimilarity, deduplicate_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    sort_by_doc_id,
    reference_connected_components,
    table,
    with_conflicting_columns,
)

# With one MinHash per band, every similar pair shares a bucket, as do many dissimilar pairs.
HIGH_RECALL_SIMILARITY = LineSimilarity(bands=12, band_size=1)
parametrize_backends = pytest.mark.parametrize("backend", [minhash, arrow_minhash])


def shingles(line: str) -> set[str]:
    return {line[i : i + 8] for i in range(max(len(line) - 7, 1))}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def reference_dedup(texts: list[str | None]) -> list[str | None]:
    sets = {line: shingles(line) for text in texts for line in (text or "").split("\n")}
    edges = [
        (a, b) for a, b in combinations(sets, 2) if jaccard(sets[a], sets[b]) >= 0.8
    ]
    roots = reference_connected_components(sets, edges)
    seen = set()

    def should_keep(line: str) -> bool:
        keep = roots[line] not in seen or not line.encode().strip()
        seen.add(roots[line])
        return keep

    return [text and "\n".join(filter(should_keep, text.split("\n"))) for text in texts]


@parametrize_backends
def test_keeps_first_line_of_each_connected_component(spark, backend):
    text_gen = TextGenerator()
    base_line = text_gen.text(60)
    edit_chain = [text_gen.text(60)]
    for _ in range(12):
        edit_chain.append(text_gen.edited(edit_chain[-1], 2))
    lines = [text_gen.edited(base_line, edits % 6) for edits in range(150)] + edit_chain
    lines += [text_gen.text(size) for size in range(60)] + [
        "",
        " ",
        "menu",
        "😀 ä " * 9,
    ] * 20
    lines += [
        "😀 ä " * 8,
        text_gen.edited("日本語 テキスト 😀 " + text_gen.text(40), 0),
    ] * 2
    text_gen.random.shuffle(lines)
    texts = [
        "\n".join(lines[i : i + 5]) for i in range(0, len(lines), 5)
    ] + EDGE_CASE_TEXTS

    rows = sort_by_doc_id(
        deduplicate_lines(documents(spark, texts), HIGH_RECALL_SIMILARITY, backend)
    )
    assert [row.text for row in rows] == reference_dedup(texts)
    assert jaccard(shingles(edit_chain[0]), shingles(edit_chain[-1])) < 0.5


@parametrize_backends
def test_default_bands_have_high_recall_at_threshold_and_no_false_positives(
    spark, backend
):
    text_gen = TextGenerator(1)
    originals = [text_gen.text(size) for size in (8, 16, 30, 90) * 500]
    pairs = [(line, text_gen.edited(line, 1 + len(line) // 150)) for line in originals]
    docs = documents(spark, list(map("\n".join, pairs)))
    rows = sort_by_doc_id(deduplicate_lines(docs, backend=backend))

    outcomes = [
        (jaccard(*map(shingles, pair)), row.removed_lines)
        for pair, row in zip(pairs, rows)
    ]
    borderline = [
        removed == [1] for similarity, removed in outcomes if 0.8 <= similarity < 0.85
    ]
    assert len(borderline) > 200 and sum(borderline) >= 0.98 * len(borderline)
    assert not any(removed for similarity, removed in outcomes if similarity < 0.8)


@pytest.fixture
def plans(monkeypatch, capsys):
    """Print each materialized DataFrame's plan and return a function that reads the output."""
    materialize = lineage.materialize
    monkeypatch.setattr(
        lineage, "materialize", lambda *args: args[0].explain() or materialize(*args)
    )
    return lambda: capsys.readouterr().out


@parametrize_backends
def test_handles_edge_cases_and_column_conflicts_without_udfs_by_default(
    spark, plans, backend
):
    long_line = TextGenerator(2).text(40_000)
    rows = [
        (None, "a\nb"),
        (1, "c\na\n\nc"),
        (1, "c\na\n\nc"),
        (2, "b"),
        (3, None),
        (4, ""),
        (5, f"{long_line}\n{long_line} more"),
    ]
    columns = ("row", "key", "line", "lines", "document", "removed")
    docs = with_conflicting_columns(
        table(spark, "doc_id long, text string", rows), *columns, "n_lines"
    )
    result = line_dedup.deduplicate_lines(docs, backend=backend)

    assert result.columns == [*docs.columns, "removed_lines"]
    assert [
        (row.text, row.n_lines, row.removed_lines) for row in sort_by_doc_id(result)
    ] == [
        ("a\nb", 2, []),
        ("c\n", 4, [1, 3]),
        ("c\n", 4, [1, 3]),
        ("", 1, [0]),
        (None, 0, []),
        ("", 1, []),
        (long_line, 2, [1]),
    ]
    result.where("text != ''").explain()
    plan_text = plans()
    assert plan_text.count("Physical Plan") > 10
    assert not re.search(r"Cartesian|NestedLoop|lambdafunction\(split", plan_text)
    assert bool(re.search("Python|Arrow|Pandas", plan_text)) == (
        backend is arrow_minhash
    )


def test_unique_lines_are_filtered_before_join_shuffles(spark, monkeypatch, capsys):
    materialize = lineage.materialize
    shuffle_row_counts = {}

    def materialize_spy(df, step_name):
        if step_name in ("members", "involved-lines"):
            df.collect()
            df.explain("formatted")
            counts = re.findall(
                r"ShuffleQueryStage.*rowCount=([^)]+)", capsys.readouterr().out
            )
            shuffle_row_counts[step_name] = max(map(float, counts))
        return materialize(df, step_name)

    monkeypatch.setattr(lineage, "materialize", materialize_spy)
    text_gen = TextGenerator(4)
    lines = [text_gen.text(40) for _ in range(2000)]
    variants = [f"{line} more" for line in lines[:20]]
    rows = sort_by_doc_id(deduplicate_lines(documents(spark, lines + variants)))
    assert [row.text for row in rows] == lines + [""] * len(variants)
    assert shuffle_row_counts["members"] < 0.1 * len(lines) * LineSimilarity().bands
    assert shuffle_row_counts["involved-lines"] < 0.1 * len(lines)


def test_duplicates_are_removed_at_any_position_and_materialized_once(
    spark, monkeypatch
):
    materialize, row_counts = lineage.materialize, {}

    def materialize_spy(df, step_name):
        df = materialize(df, step_name)
        row_counts[step_name] = df.count()
        return df

    monkeypatch.setattr(lineage, "materialize", materialize_spy)
    first_positions = [0, 31, 32, 63, 64, 127, 128, 256, 999]
    text = "\n".join(
        str(max(pos for pos in first_positions if pos <= i)) for i in range(1000)
    )
    docs = table(
        spark, "doc_id long, text string", [(None, text), (None, text), (1, text)]
    )
    dup_positions = [i for i in range(1000) if i not in first_positions]
    rows = sort_by_doc_id(deduplicate_lines(docs))
    assert [row.removed_lines for row in rows] == [
        dup_positions,
        dup_positions,
        [*range(1000)],
    ]
    assert [name for name, count in row_counts.items() if count > 1000] == [
        "involved-lines"
    ]


def test_buckets_are_shuffled_as_lists_except_hot_buckets(spark, capsys):
    bands_df = spark.range(200_000, numPartitions=4).selectExpr(
        "if(id < 150000, -7, id) AS above", "if(id < 50, id % 20, -id) AS below"
    )
    shared_df = minhash.shared_buckets(bands_df)
    assert sorted(row.bucket for row in shared_df.collect()) == [-7, *range(20)]
    shared_df.explain("formatted")
    counts = re.findall(r"ShuffleQueryStage.*rowCount=([^)]+)", capsys.readouterr().out)
    assert max(map(float, counts)) < 100
    assert [row.bucket for row in minhash._find_hot_buckets(bands_df).collect()] == [-7]


def test_band_buckets_use_nearest_hashes_for_any_line_length(spark):
    text = TextGenerator(6).text(3000)
    lines = [text[: size + 7] for size in (80, 1023, 1024, 1025, 2048, 9000)] + [
        "abc" * 1500
    ]
    spacing, nearest = 2**64 // 6, []
    for key, line in enumerate(lines):
        digests = (
            xxhash.xxh64_digest(ngram.encode("utf-16-be"), 42)
            for ngram in shingles(line)
        )
        ring = sorted(int.from_bytes(digest, signed=True) for digest in digests)
        for pair_index, pivot in enumerate(range(spacing // 2 - 2**63, 2**63, spacing)):
            index = bisect_left(ring, pivot)
            nearest.append((key, pair_index, ring[index % len(ring)], ring[index - 1]))
    expected = table(
        spark, "key long, pair int, above long, below long", nearest
    ).selectExpr("key", "xxhash64(pair, 0, above)", "xxhash64(pair, -1, below)")
    lines_df = table(spark, "key long, line string", list(enumerate(lines)))
    assert sorted(
        minhash.band_buckets(lines_df, HIGH_RECALL_SIMILARITY).collect()
    ) == sorted(expected.collect())


@pytest.mark.parametrize("size", [1, 8, 13])
@pytest.mark.parametrize("encoding, width", [("utf-16-be", 2), ("utf-32-be", 4)])
def test_shared_offset_arrays_produce_exact_shingle_sets(spark, encoding, width, size):
    text = "".join(map(chr, range(0x4E00, 0x4E00 + 1060)))
    lines = [(length, text[:length].encode(encoding)) for length in range(len(text))]
    encoded_df = table(spark, "length int, line binary", lines)
    rows = minhash._with_shingle_hashes(
        encoded_df, "line", width, LineSimilarity(shingle_size=size)
    ).collect()

    assert len(rows) == len(lines)
    for length, hashes in rows:
        ngrams = [text[:length][i : i + size] for i in range(max(length - size + 1, 1))]
        digests = (xxhash.xxh64_digest(ngram.encode(encoding), 42) for ngram in ngrams)
        assert set(hashes) == {
            int.from_bytes(digest, signed=True) for digest in digests
        }
        assert len(hashes) < len(ngrams) + 16
    assert len({len(row.line) for row in rows}) < len(rows) / 8


def test_shard_aggregation_avoids_sort_fallback_and_bounds_task_size(
    spark, monkeypatch
):
    session = spark.newSession()
    materialize = lineage.materialize
    observed = {}
    session.conf.set("spark.sql.shuffle.partitions", "1")
    original_conf = session.conf.getAll

    def materialize_spy(df, step_name):
        if step_name == "shared-buckets":
            limit = session.conf.get(
                "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
            )
            num_tasks = df.select(F.spark_partition_id()).distinct().count()
            observed.update(lists=int(limit), tasks=num_tasks)
        return materialize(df, step_name)

    monkeypatch.setattr(lineage, "materialize", materialize_spy)
    monkeypatch.setattr(lineage, "_LIST_TASK_BYTES", 8192)
    monkeypatch.setattr(minhash, "_BUCKETS_PER_SHARD", 16)
    text_gen = TextGenerator(8)
    lines = [text_gen.text(40) for _ in range(300)]
    docs = documents(session, lines + [f"{line} more" for line in lines])
    assert [row.text for row in sort_by_doc_id(deduplicate_lines(docs))] == lines + [
        ""
    ] * len(lines)
    assert observed["lists"] > 2 * len(lines) * LineSimilarity().bands / 16
    assert observed["tasks"] > 4
    assert session.conf.getAll == original_conf


def test_bitmap_comparison_codegen_stays_below_jit_method_size_limit(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    text_gen = TextGenerator(7)
    line = text_gen.text(60)
    lines = [(0, line), (1, f"{line} more"), (2, text_gen.text(60))]
    lines_df = table(session, "key long, line string", lines)
    unresolved_df = lines_df.selectExpr(
        "key", "5L bucket", "key root", "0L largest", "1L blocks"
    )
    pairs_df = line_dedup._generate_candidate_pairs(
        unresolved_df, lines_df, LineSimilarity()
    )
    assert pairs_df.collect() == [(1, 0)]
    pairs_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_small_input_uses_one_task_and_session_conf_is_preserved(spark):
    session = spark.newSession()
    df = lineage.stored(session.range(100, numPartitions=8), "numbers")
    original_conf = session.conf.getAll

    def count_tasks() -> int:
        with lineage.filling_tasks(session):
            return df.select(F.spark_partition_id()).distinct().count()

    assert count_tasks() == 1
    assert session.conf.getAll == original_conf
    session.conf.set("spark.sql.files.minPartitionNum", "8")
    assert count_tasks() > 1
    assert session.conf.get("spark.sql.files.minPartitionNum") == "8"


@parametrize_backends
def test_similarity_ignores_duplicate_shingles_in_either_line(spark, backend):
    text_gen = TextGenerator(5)
    phrase = text_gen.text(20)
    lines = [
        f"{phrase} " * n + text_gen.text(extra) for n in (1, 2, 9) for extra in range(8)
    ]
    pairs = list(product(lines, repeat=2))
    rows = [(i, *pair) for i, pair in enumerate(pairs)]
    pairs_df = table(spark, "number long, line_a string, line_b string", rows)
    actual = {
        row.number
        for row in backend.similar_pairs(pairs_df, LineSimilarity()).collect()
    }
    assert actual == {
        i for i, pair in enumerate(pairs) if jaccard(*map(shingles, pair)) >= 0.8
    }
    assert len(lines) < len(actual) < len(pairs)


@parametrize_backends
def test_empty_input_returns_no_rows(spark, backend):
    assert deduplicate_lines(documents(spark, []), backend=backend).collect() == []


def test_deduplicated_lines_query_uses_no_python_udfs(spark, plans, tmp_path):
    line = TextGenerator(3).text(60)
    documents(spark, [line, f"new\n{line} more"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = queries.deduplicated_lines(spark, str(tmp_path))
    assert [row.text for row in sort_by_doc_id(result)] == [line, "new"]
    result.explain()
    assert not re.search("Python|Arrow|Pandas", plans())
