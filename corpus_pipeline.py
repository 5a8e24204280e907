"""Prepare raw documents for training: filter, deduplicate and tokenize them.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py INPUT_DIR OUTPUT_DIR

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and fits
any model it needs on ``docs`` alone. All but the last return only the columns of ``documents``, so
extra columns are dropped. Every stage accepts an empty table.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterwatt.llm import decontamination, language_id, line_dedup, pieces, simhash
from quarterwatt.llm.lineage import stored
from quarterwatt.llm.tables import read_table
from quarterwatt.session import build_session
from quarterwatt.storage import paths
from quarterwatt.storage.outputs import is_complete, write_parquet

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SHARE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with at least half their text in one of the languages found in ``lang``.

    Null texts and texts without letters are dropped. A document's own ``lang`` may be null or wrong
    and is left unchanged; if it is null for every document, no language is known and the result is
    empty. Duplicate rows are preserved.
    """
    scored_df = language_id.identify_languages(
        docs, language_id.train_language_profiles(docs)
    )
    return scored_df.filter(F.col("score") >= MIN_LANGUAGE_SHARE).select(COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and update ``n_chars``.

    Documents that lose all their lines are dropped; those already null or blank are left unchanged.
    Rows with the same id and text have the same lines removed.
    """
    deduped_df = line_dedup.deduplicate_lines(docs.select(COLUMNS))
    is_unchanged = F.size("removed_lines") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered_df = deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return filtered_df.withColumn("n_chars", n_chars).select(COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of similar SimHash fingerprints.

    Null and blank texts form one cluster, and identical rows are deduplicated.
    """
    return simhash.drop_near_duplicates(
        docs.select(COLUMNS), shingle_words=3, max_distance=3
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a ``benchmark`` item. Null texts and clean duplicates are kept."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    flagged_df = decontamination.find_leaks(docs.select(COLUMNS), benchmark_df)
    return flagged_df.filter(~F.col("contaminated")).select(COLUMNS)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its SentencePiece token ids. A null text yields no tokens."""
    return pieces.encode_pieces(docs.select(COLUMNS)).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``, each reading the previous stage's Parquet output.

    With ``output_dir``, outputs are written there under the stage names, and a rerun resumes after
    the last completed stage. Otherwise they are kept only for the lifetime of the application.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if output_dir is None:
            docs = stored(stage(spark, docs, sf_dir), name)
        elif is_complete(spark, stage_dir := paths.join(output_dir, name)):
            docs = spark.read.parquet(stage_dir)
        else:
            docs = write_parquet(stage(spark, docs, sf_dir), stage_dir)
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), *sys.argv[1:])
