"""The corpus tables, each stored as ``<name>.parquet`` in one input folder."""

from pyspark.sql import DataFrame, SparkSession

from quarterwatt.storage import paths

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a corpus table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        paths.join(input_dir, f"{name}.parquet")
    )
