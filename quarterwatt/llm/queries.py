"""Corpus-level queries, one per operator, each with the signature ``(spark, input_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterwatt.llm import (
    decontamination,
    kd_search,
    kneser_ney,
    language_id,
    line_dedup,
    pieces,
    simhash,
    token_files,
    toxicity,
)
from quarterwatt.llm.tables import read_table

# Brute-force DuckDB reference query for ``largest_inner_products``.
LARGEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER best)::INTEGER AS rank, vec_id, score
FROM scores
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 20
"""


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document with a trigram language model trained on 80% of the corpus."""
    docs = read_table(spark, input_dir, "documents").withColumn(
        "held_out", _in_fold(1, of=5)
    )
    model = kneser_ney.train_ngram_model(docs.filter(~F.col("held_out")))
    return kneser_ney.score_texts(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the match locations."""
    docs, benchmark = (
        read_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark).select(
        "doc_id", "contaminated", "leaks"
    )


def sentence_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode documents as SentencePiece ids, with reference parity and round-trip checks."""
    encoded = pieces.encode_pieces(read_table(spark, input_dir, "documents"))
    return encoded.select("doc_id", "piece_ids", "n_pieces", "parity", "round_trip")


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Identify each document's languages, holding 25% out of training to measure accuracy."""
    docs = read_table(spark, input_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    profiles = language_id.train_language_profiles(docs.filter(~F.col("held_out")))
    predictions = language_id.identify_languages(docs, profiles)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "languages")


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document with a classifier chain that predicts low quality, then toxicity."""
    docs, labels = (
        read_table(spark, input_dir, name) for name in ("documents", "labels")
    )
    labels = labels.withColumn("low_quality", 1 - F.col("quality"))
    chain = toxicity.train_chain(docs, labels, ["low_quality", "toxic"])
    return toxicity.score_categories(docs, chain).select(
        "doc_id",
        (F.col("toxic_probability") >= 0.5).alias("toxic"),
        "toxic_probability",
        "low_quality_probability",
    )


def simhash_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, input_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def stored_token_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write all documents to token files and return each document's offset and checksum."""
    folder = token_files.write_token_files(read_table(spark, input_dir, "documents"))
    return token_files.read_stored_documents(spark, folder)


def largest_inner_products(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, input_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", kd_search.quantize("embedding", 64).alias("vector")
    )
    return kd_search.top_inner_products(
        vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20
    )


def deduplicated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    docs = read_table(spark, input_dir, "documents")
    deduplicated = line_dedup.deduplicate_lines(docs)
    return deduplicated.select("doc_id", "text", "n_lines", "removed_lines")


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
