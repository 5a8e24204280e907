"""Builders for small test corpora. All words and texts are synthetic."""

from itertools import accumulate, product
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "123 456 ...",
    "ÄÖÜ İstanbul ẞ\xa0nbsp em \x00 nul \x85 \x1c",
    "日本語のテキスト 😀😀 🇩🇪",
    "  two  spaces   and\n\nblank lines \n",
    "it's <|endoftext|> <s> </s> <unk> <0x41> \\ back\\slash",
]


class TextGenerator:
    """Generate random words of one to three syllables with a Zipf-like frequency distribution."""

    def __init__(
        self,
        seed: int = 0,
        syllables: str = "th er on an re he in ed nd ha at en es ou",
    ):
        self.random = Random(seed)
        parts = syllables.split()
        self.vocabulary = [
            "".join(word) for size in (1, 2, 3) for word in product(parts, repeat=size)
        ]
        self._weights = list(
            accumulate(1 / (rank + 3) for rank in range(len(self.vocabulary)))
        )

    def words(self, count: int) -> list[str]:
        return self.random.choices(self.vocabulary, cum_weights=self._weights, k=count)

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def edited(self, text: str, num_edits: int) -> str:
        """Return the text with ``num_edits`` words replaced at random."""
        words = text.split(" ")
        for i in self.random.sample(range(len(words)), num_edits):
            words[i] = self.random.choice(self.vocabulary)
        return " ".join(words)


def table(
    spark: SparkSession, schema: str, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    return spark.createDataFrame(arrow_table, struct).coalesce(num_partitions)


def documents(
    spark: SparkSession, texts: list[str | None], *conflicting_columns: str
) -> DataFrame:
    """Create documents with IDs starting at 0, plus extra columns for testing name collisions."""
    return with_conflicting_columns(
        table(spark, "doc_id long, text string", list(enumerate(texts))),
        *conflicting_columns
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in names))


def sort_by_doc_id(df: DataFrame) -> list:
    """Collect the rows sorted by ``doc_id``, nulls first."""
    return sorted(
        df.collect(), key=lambda row: (row.doc_id is not None, row.doc_id or 0)
    )


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
