"""Remove exact and near-duplicate lines, keeping the first occurrence."""

from functools import partial
from types import ModuleType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterwatt.functions.columns import value_if
from quarterwatt.llm import minhash
from quarterwatt.llm.bloom import apply_bloom_filter
from quarterwatt.llm.lineage import (
    document_key,
    filling_tasks,
    listing_in_memory,
    stored,
)
from quarterwatt.llm.minhash import LineSimilarity
from quarterwatt.llm.union_find import find, union
from quarterwatt.storage.workspace import materialize_and_clean_up

_BLOCK_LINES = 1024


def deduplicate_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    backend: ModuleType = minhash,
) -> DataFrame:
    """Keep one line from each cluster (connected component) of identical or similar lines.

    The first line by ``doc_id`` and position is kept, so duplicates within a document are also
    removed. The result has one row per input row, with ``text`` rebuilt from the remaining lines,
    and with ``n_lines`` and ``removed_lines`` (zero-based positions) added or replaced. Lines are
    split on line feeds and identified by a 64-bit hash.

    Blank lines are always kept. A line shorter than a shingle matches only exact duplicates. A null
    text stays null and has 0 lines; an empty text has one blank line. Null ids sort first. Rows
    with the same id and text are treated as one document and get the same result.

    The default backend uses only built-in Spark expressions. If executors can run Python, the
    ``arrow_minhash`` module is a cheaper ``backend`` with the same recall.
    """
    find_removals = partial(_find_lines_to_remove, docs, similarity, backend)
    return _remove_lines(
        docs, materialize_and_clean_up(docs.sparkSession, find_removals, "removals")
    )


def _find_lines_to_remove(
    docs: DataFrame, similarity: LineSimilarity, backend: ModuleType
) -> DataFrame:
    """Return each affected ``document`` with its duplicate line positions in ``removed``."""
    is_non_blank = (F.ascii("line") > ord(" ")) | F.col("line").rlike(r"\S")
    lines = (
        docs.select(document_key().alias("document"), "text")
        .select(
            "document", F.posexplode(_split_lines("text")).alias("position", "line")
        )
        .filter(is_non_blank)
        .select(F.struct("document", "position").alias("place"), "line")
    )
    bands = stored(
        backend.band_buckets(_count_line_occurrences(lines), similarity), "line-bands"
    )
    with listing_in_memory(bands):
        shared_buckets = stored(backend.shared_buckets(bands), "shared-buckets")

    with filling_tasks(docs.sparkSession):
        members = _get_bucket_members(bands, shared_buckets)
        candidates = _filter_candidate_lines(
            _with_line_hash(lines), bands.filter(F.col("copies") > 1), members
        )
        texts = _count_line_occurrences(candidates.select("line").dropna()).select(
            "key", "line"
        )
        texts = stored(texts, "candidate-lines")
        forest = _cluster_similar_lines(members, texts, similarity, backend)
        return _find_duplicate_positions(candidates.drop("line"), forest)


def _find_duplicate_positions(lines: DataFrame, forest: DataFrame) -> DataFrame:
    """Collect positions that are not first in their cluster into ``removed``, per ``document``.

    Positions are shuffled as 64-bit masks, and the bit of each cluster's first line is cleared.
    This avoids joining the lines on their cluster and leaves few rows to sort into arrays.
    """
    first_occurrences = (
        find(lines, "key", forest).groupBy("root").agg(F.min("place").alias("place"))
    )
    bit_expr = "shiftleft(1L, place.position & 63)"
    position_exprs = ["place.document.*", "place.position", f"{bit_expr} AS bit"]
    bitmasks = (
        lines.selectExpr(*position_exprs, "0L AS first_bit")
        .union(first_occurrences.selectExpr(*position_exprs, bit_expr))
        .groupBy("doc_id", "text_hash", F.shiftright("position", 6))
        .agg(
            F.expr("bit_or(bit) & ~bit_or(first_bit) AS bits"),
            F.sequence(F.min("position"), F.max("position")).alias("span"),
        )
        .filter(F.col("bits") != 0)
    )
    positions = F.expr("filter(span, position -> bit_get(bits, position & 63) = 1)")
    return (
        bitmasks.groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.flatten(F.collect_list(positions))).alias("removed"))
        .select(F.struct("doc_id", "text_hash").alias("document"), "removed")
    )


def _get_bucket_members(bands: DataFrame, shared_buckets: DataFrame) -> DataFrame:
    """Return the ``key``, ``bucket`` and bucket ``pivot`` of distinct lines in shared buckets.

    The pivot is the bucket's most frequent line, since near-duplicates tend to derive from it.
    """
    entries = bands.select(
        "key", "copies", F.explode(F.array("above", "below")).alias("bucket")
    )
    entries = apply_bloom_filter(entries, "bucket", shared_buckets)
    members = stored(
        entries.join(shared_buckets.hint("shuffle_hash"), "bucket", "left_semi"),
        "members",
    )
    pivots = members.groupBy("bucket").agg(
        F.max(F.struct("copies", "key"))["key"].alias("pivot")
    )
    return stored(
        members.drop("copies").join(stored(pivots, "pivots"), "bucket"), "stars"
    )


def _filter_candidate_lines(
    lines: DataFrame, exact_duplicates: DataFrame, members: DataFrame
) -> DataFrame:
    """Select occurrences of exact duplicates and bucket members; only members keep their text."""
    keys = exact_duplicates.select("key", F.lit(False)).union(
        members.select("key", F.lit(True))
    )
    keys = (
        keys.toDF("key", "shares").groupBy("key").agg(F.max("shares").alias("shares"))
    )
    keys = stored(keys, "involved-keys")
    candidates = apply_bloom_filter(lines, "key", keys).join(
        keys.hint("shuffle_hash"), "key"
    )
    line = value_if("shares", "line").alias("line")
    return stored(candidates.select("key", "place", line), "involved-lines")


def _cluster_similar_lines(
    members: DataFrame,
    texts: DataFrame,
    similarity: LineSimilarity,
    backend: ModuleType,
) -> DataFrame:
    """Build a union-find forest of similar lines without enumerating all pairs in each bucket.

    Each line is first compared with one pivot per bucket, which connects most of a large cluster.
    A second pass checks only pairs still in different clusters. The result is the same as
    verifying every pair in every bucket.
    """
    pivot_pairs = members.filter(F.col("key") != F.col("pivot")).select("key", "pivot")
    forest = union(
        backend.similar_pairs(_join_pair_texts(pivot_pairs, texts), similarity)
    )
    unresolved = _find_unresolved_members(members, forest)
    if unresolved.isEmpty():
        return forest
    candidate_pairs = _generate_candidate_pairs(unresolved, texts, similarity)
    edges = backend.similar_pairs(_join_pair_texts(candidate_pairs, texts), similarity)
    return union(find(find(edges, "a", forest, "a"), "b", forest, "b"), forest)


def _join_pair_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Deduplicate key pairs as ``a`` and ``b``, and join their texts ``line_a`` and ``line_b``."""
    key_cols = pairs.columns
    pairs = pairs.select(
        F.least(*key_cols).alias("a"), F.greatest(*key_cols).alias("b")
    ).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(texts.toDF(side, f"line_{side}"), side)
    return pairs


def _find_unresolved_members(members: DataFrame, forest: DataFrame) -> DataFrame:
    """Return members of buckets that still span several clusters, with each bucket's largest one.

    Pivots are excluded, since they have already been compared with every other member.
    """
    non_pivots = members.filter(F.col("key") != F.col("pivot")).drop("pivot")
    non_pivots = stored(find(non_pivots, "key", forest), "grouped-members")
    mixed_buckets = (
        non_pivots.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("root", "count").alias("largest"),
            F.ceil(F.sum("count") / _BLOCK_LINES).alias("blocks"),
            F.count("*").alias("groups"),
        )
        .filter(F.col("groups") > 1)
    )
    return stored(
        non_pivots.join(
            stored(mixed_buckets.drop("groups"), "mixed-buckets"), "bucket"
        ),
        "unsettled",
    )


def _generate_candidate_pairs(
    unresolved: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Generate cross-cluster pairs within each bucket, pruning those that cannot be similar.

    Lines in the largest cluster are never paired together, and large buckets are joined in blocks.
    """
    bitmaps = minhash.compute_shingle_bitmaps(
        texts.join(unresolved, "key", "left_semi"), similarity
    )
    # Spark treats stored columns as nullable. Without fillna, null checks would make the
    # comparison's generated code too large for the JVM to compile.
    members = stored(unresolved.join(bitmaps, "key"), "line-bitmaps").fillna(0)
    all_blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    minority_members = members.filter(F.col("root") != F.col("largest")).withColumn(
        "block", all_blocks
    )
    members = members.withColumn("block", F.pmod("key", "blocks"))
    is_cross_cluster = F.expr(
        "x.bucket = y.bucket AND x.block = y.block AND (y.root = y.largest OR x.root < y.root)"
    )
    join_condition = is_cross_cluster & minhash.may_be_similar("x", "y", similarity)
    pairs = minority_members.alias("x").join(members.alias("y"), join_condition)
    return pairs.select(F.col("x.key").alias("outsider"), "y.key")


def _remove_lines(docs: DataFrame, removals: DataFrame) -> DataFrame:
    # Wrap the input columns in a struct to avoid name collisions with the working columns.
    joined = (
        docs.select(F.struct("*").alias("row"), document_key().alias("document"))
        .join(removals.hint("shuffle_hash"), "document", "left")
        .select("row", "removed", _split_lines("row.text").alias("lines"))
    )

    def rebuild_text(lines: Column) -> Column:
        kept_positions = F.array_except(
            F.sequence(F.lit(0), F.array_size(lines) - 1), "removed"
        )
        return F.array_join(
            F.transform(kept_positions, lambda position: lines[position]), "\n"
        )

    # Bind the lines to a lambda variable so the text is split only once, even if a later filter
    # inlines this expression.
    deduplicated_text = F.get(F.transform(F.array("lines"), rebuild_text), 0)
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(
        deduplicated_text
    )
    row = (
        F.col("row")
        .withField("text", text)
        .withField("n_lines", F.coalesce(F.array_size("lines"), F.lit(0)))
        .withField("removed_lines", F.coalesce("removed", F.array().cast("array<int>")))
    )
    return joined.select(row.alias("row")).select("row.*")


def _count_line_occurrences(lines: DataFrame) -> DataFrame:
    """Return each distinct ``line`` with its occurrence count (``copies``) and hash (``key``)."""
    # Grouping long texts is faster on binary values than on strings.
    groups = lines.groupBy(F.col("line").cast("binary").alias("line"))
    line_counts = groups.agg(F.count("*").alias("copies"))
    return _with_line_hash(line_counts.withColumn("line", F.col("line").cast("string")))


def _with_line_hash(lines: DataFrame) -> DataFrame:
    return lines.withColumn("key", F.xxhash64("line"))


def _split_lines(column: str) -> Column:
    return F.split(column, "\n")
