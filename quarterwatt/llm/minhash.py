"""Character shingles of lines: their MinHash bands and their exact Jaccard similarity.

Everything here is a built-in expression. A shingle is represented by its 64-bit hash.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterwatt.functions.frames import with_columns_evaluated_once
from quarterwatt.llm.lineage import stored

# The bands of a line with fewer characters repeat the same few shingles, so it gets a second set.
SHORT_LINE_LENGTH = 72
_BUCKETS_PER_SHARD = 2**16
_HOT_BUCKET_MIN_SAMPLES = 16
_CONSTANT_SHINGLE_COUNTS = range(16, 1025, 16)
_SECTION_BITS = 10
_STEPS_PER_METHOD = 7
_BITMAP_WORDS = [f"bits_{word}" for word in range(32)]


@dataclass(frozen=True)
class LineSimilarity:
    """Two lines are linked if their sets of character shingles have this Jaccard similarity.

    Only lines that agree in all MinHashes of some band are compared. The default bands find 99%
    of the pairs at 0.8, and 99.9% of those at 0.85. An odd number of bands is rounded up.
    """

    threshold: float = 0.8
    shingle_size: int = 8
    bands: int = 12
    band_size: int = 5

    @property
    def band_pairs(self) -> int:
        """Bands come in twos, from the two sides of the same marks."""
        return -(-self.bands // 2)


def band_buckets(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Replace ``line`` by the buckets of its bands, two to a row: ``above`` and ``below``.

    Every shingle is hashed once, onto a ring with evenly spaced marks. The nearest hash on either
    side of a mark is a MinHash (Shrivastava and Li, "Densifying one permutation hashing via
    rotation", ICML 2014), so a whole signature costs little more than one sort.
    """
    pairs = similarity.band_pairs
    kept = [name for name in lines.columns if name != "line"]
    # The two byte orders give two independent hash functions.
    usual, other = (F.encode("line", f"UTF-16{order}") for order in ("BE", "LE"))
    is_short = F.substring("line", SHORT_LINE_LENGTH, 1) == ""
    spellings = F.when(is_short, F.array(usual, other))
    rows = lines.select(
        *kept, F.explode(spellings.otherwise(F.array(usual))).alias("ring")
    )
    rows = _with_shingle_hashes(rows, "ring", 2, similarity).withColumn(
        "ring", F.sort_array("ring")
    )

    spacing = 2**64 // (pairs * similarity.band_size)
    marks = F.array(*map(F.lit, range(spacing // 2 - 2**63, 2**63, spacing)))
    rows = rows.withColumn("sections", _section_starts(marks))
    rows = rows.withColumn("pair", F.explode(F.lit([*range(pairs)])))
    numbers = [F.col("pair") + turn * pairs for turn in range(similarity.band_size)]
    rows, counts = _count_hashes_below(rows, marks, numbers)

    def bucket(offset: int) -> Column:
        places = (F.pmod(F.col(lower) + offset, F.size("ring")) for lower in counts)
        return F.xxhash64(
            "pair", F.lit(offset), *(F.get("ring", place) for place in places)
        )

    return rows.select(*kept, bucket(0).alias("above"), bucket(-1).alias("below"))


def shared_buckets(bands: DataFrame) -> DataFrame:
    """Each ``bucket`` that occurs more than once in the result of ``band_buckets``.

    Nearly all buckets occur once, so counting them would shuffle a row for each. They travel as
    one list per shard instead, in which a sort puts equal ones side by side.
    """
    crowded = stored(_find_hot_buckets(bands), "crowded-buckets")
    shards = (
        _explode_buckets(bands)
        .join(F.broadcast(crowded), "bucket", "left_anti")
        .groupBy(F.pmod("bucket", F.lit(1 + 2 * bands.count() // _BUCKETS_PER_SHARD)))
        .agg(F.sort_array(F.collect_list("bucket")).alias("shard"))
    )
    buckets = shards.select("shard", F.posexplode("shard").alias("at", "bucket"))
    is_second = F.expr(
        "get(shard, at - 1) = bucket AND NOT get(shard, at - 2) <=> bucket"
    )
    return buckets.filter(is_second).select("bucket").union(crowded)


def similar_pairs(pairs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """The rows, without ``line_a`` and ``line_b``, in which these two reach the threshold."""
    for line in ("line_a", "line_b"):
        pairs = _with_shingle_hashes(
            pairs.withColumn(line, F.encode(line, "UTF-32")), line, 4, similarity
        )
    pairs = pairs.withColumn("only_a", F.size(F.array_except("line_a", "line_b")))

    def reaches(size_a: Column, size_b: Column) -> Column:
        return (size_a - F.col("only_a")) / (
            size_b + F.col("only_a")
        ) >= similarity.threshold

    # The sizes with repeats bound the similarity, so a set is counted only where that matters.
    all_a, all_b = F.size("line_a"), F.size("line_b")
    in_a, in_b = (F.size(F.array_distinct(line)) for line in ("line_a", "line_b"))
    pairs = with_columns_evaluated_once(
        pairs, in_a=F.when(reaches(all_a, all_a - F.col("only_a")), in_a)
    )
    is_similar = reaches(F.col("in_a"), all_b) | reaches(F.col("in_a"), in_b)
    judged = with_columns_evaluated_once(
        pairs, is_similar=F.when(F.col("in_a").isNotNull(), is_similar)
    )
    return judged.filter("is_similar").drop(
        "line_a", "line_b", "only_a", "in_a", "is_similar"
    )


def compute_shingle_bitmaps(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """For each ``key``, the number of shingles in its ``line``, and bits that they each flip."""
    encoded = lines.withColumn("line", F.encode("line", "UTF-32"))
    hashed = _with_shingle_hashes(encoded, "line", 4, similarity)
    shingles = with_columns_evaluated_once(
        hashed, line=F.array_distinct("line")
    ).select("key", F.size("line").alias("shingles"), F.explode("line").alias("hash"))
    words = (
        shingles.withColumn(
            "word", F.shiftrightunsigned("hash", 6) % len(_BITMAP_WORDS)
        )
        .groupBy("key", "shingles")
        .pivot("word", list(range(len(_BITMAP_WORDS))))
        .agg(F.expr("bit_xor(shiftleft(1L, int(hash & 63)))"))
    )
    return words.toDF("key", "shingles", *_BITMAP_WORDS).fillna(0)


def may_be_similar(x: str, y: str, similarity: LineSimilarity) -> Column:
    """False only if the ``bitmaps`` under two aliases prove that their lines differ too much.

    Common shingles flip the same bits, so each differing bit needs a shingle of just one line.
    """
    # Doubles are added without the overflow checks, which would cost more than the counting.
    differing = " + ".join(
        f"double(bit_count({x}.{word} ^ {y}.{word}))" for word in _BITMAP_WORDS
    )
    in_x = F.col(f"{x}.shingles")
    in_y = F.col(f"{y}.shingles")
    too_many = (1 - similarity.threshold) / (1 + similarity.threshold) * (
        in_x + in_y
    ) + 1
    return (F.abs(in_x - in_y) < too_many) & (F.expr(differing) < too_many)


def _explode_buckets(bands: DataFrame) -> DataFrame:
    return bands.select(F.explode(F.array("above", "below")).alias("bucket"))


def _find_hot_buckets(bands: DataFrame) -> DataFrame:
    """Buckets that would fill a shard on their own, as far as a random draw shows them.

    All of them are shared. One that the draw misses is found in its shard like any other.
    """
    drawn = _explode_buckets(
        bands.sample(_HOT_BUCKET_MIN_SAMPLES / _BUCKETS_PER_SHARD, seed=0)
    )
    return (
        drawn.groupBy("bucket")
        .count()
        .filter(F.col("count") >= _HOT_BUCKET_MIN_SAMPLES)
        .drop("count")
    )


def _with_shingle_hashes(
    rows: DataFrame, column: str, width: int, similarity: LineSimilarity
) -> DataFrame:
    """Replace a line, encoded with ``width`` bytes to a character, by the hashes of its shingles.

    With a fixed width, a shingle is found without counting through the line. The hashes come in no
    particular order, and a few may come twice.
    """
    size = width * similarity.shingle_size

    def hashes(line: Column) -> Column:
        starts = _shingle_starts(F.length(line), size, width)
        return F.transform(
            starts, lambda at: F.xxhash64(F.substring(line, at, F.lit(size)))
        )

    # As a lambda's variable the line is read from its row once, and not copied for every shingle.
    # Unlike a transform, an aggregate's last step does not copy its result either.
    hashed = F.aggregate(F.array(F.lit(0)), column, lambda line, _: line, hashes)
    return rows.withColumn(column, hashed)


def _shingle_starts(length: Column, size: int, width: int) -> Column:
    """Where all shingles of ``size`` bytes start in a line of ``length`` bytes.

    A lambda walks a constant list faster than a computed one, so lines of similar length share a
    list. Half of it counts from either end of the line, and the halves meet or overlap.
    """
    step = _CONSTANT_SHINGLE_COUNTS.step
    longest = _CONSTANT_SHINGLE_COUNTS[-1]
    reaches = (width * (shingles // 2 - 1) for shingles in _CONSTANT_SHINGLE_COUNTS)
    lists = ", ".join(
        f"concat(sequence(1, {1 + reach}, {width}), sequence({-size - reach}, {-size}, {width}))"
        for reach in reaches
    )
    last = length - size
    listed = F.get(F.expr(f"array({lists})"), (last / (width * step)).cast("int"))
    computed = F.sequence(F.lit(1), F.greatest(last + 1, F.lit(1)), F.lit(width))
    return F.when(last.between(width * step, width * (longest - 1)), listed).otherwise(
        computed
    )


def _section_starts(marks: Column) -> Column:
    """For each mark, how many hashes of ``ring`` are in whole sections below it.

    The result is null for a ring of less than one section, which most lines have.
    """
    size = 2**_SECTION_BITS
    ends = F.sequence(F.lit(size - 1), F.size("ring") - 1, F.lit(size))

    def start(mark: Column) -> Column:
        return F.size(F.filter(ends, lambda end: F.get("ring", end) < mark)) * size

    return F.when(F.size("ring") >= size, F.transform(marks, start))


def _count_hashes_below(
    rows: DataFrame, marks: Column, numbers: list[Column]
) -> tuple[DataFrame, list[str]]:
    """Add, and name, a column for each numbered mark that counts the hashes of ``ring`` below it.

    This is a binary search within the mark's section, which decides one bit of each count per step.
    """
    counts = [f"lower_{turn}" for turn in range(len(numbers))]
    for count, number in zip(counts, numbers):
        start = F.coalesce(F.get("sections", number), F.lit(0))
        rows = rows.withColumns(
            {count: start, f"mark_of_{count}": F.get(marks, number)}
        )
    rows = rows.drop("sections")
    for done, bit in enumerate(reversed(range(_SECTION_BITS)), 1):
        step = f"if(get(ring, {{0}} | {2**bit - 1}) < mark_of_{{0}}, {{0}} | {2**bit}, {{0}})"
        rows = rows.withColumns({count: F.expr(step.format(count)) for count in counts})
        if done % _STEPS_PER_METHOD == 0:
            # This starts a new method in the generated code; the JVM would not compile a long one.
            rows = rows.select(F.inline(F.array(F.struct("*"))))
    return rows, counts
