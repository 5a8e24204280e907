"""Find near-duplicate documents by the Hamming distance of their SimHash fingerprints."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterwatt.llm.lineage import document_key, stored
from quarterwatt.llm.pigeonhole import find_spanning_edges
from quarterwatt.llm.tasks import text_or_empty, with_computed_columns
from quarterwatt.llm.union_find import find, union

_SEED = 42


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    num_partitions: int = 2,
) -> DataFrame:
    """Return ``doc_id``, a 64-bit ``fingerprint`` and ``component_id`` for each input row.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. A fingerprint bit is
    set if it is set in over half of the XXH64 hashes of the text's shingles; a text shorter than
    ``shingle_words`` forms a single shingle. Fingerprints are connected if their Hamming distance
    is at most ``max_distance``, and ``component_id`` is the smallest id in the connected component.

    The result is exact for any ``num_partitions``. Fewer partitions mean more probes per
    fingerprint but far fewer false-positive candidates, which dominate at billions of rows.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Duplicate rows
    are preserved. ``component_id`` is null only if every id in the group is null. Other columns
    are ignored.
    """
    members, representatives = _cluster_documents(
        docs, shingle_words, max_distance, num_partitions
    )
    return members.join(representatives, "root").select(
        "document.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    num_partitions: int = 2,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept. Ties on both id and text are broken arbitrarily.
    """
    _, representatives = _cluster_documents(
        docs, shingle_words, max_distance, num_partitions
    )
    keyed = docs.select(document_key().alias("leader"), F.struct("*").alias("row"))
    return (
        keyed.dropDuplicates(["leader"])
        .join(representatives, "leader", "left_semi")
        .select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of a UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    bits = np.unpackbits(np.fromiter(digests, "<u8").view(np.uint8)).reshape(-1, 64)
    majority = 2 * bits.sum(axis=0, dtype=np.uint32) > len(bits)
    return int.from_bytes(np.packbits(majority), "little", signed=True)


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, num_partitions: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's component root and each component's representative document."""
    texts = docs.select(document_key().alias("document"), "text")
    utf8 = text_or_empty("text").cast("binary")
    fingerprints = with_computed_columns(
        texts, utf8, "fingerprint long", _compute_fingerprints, shingle_words
    )
    fingerprints = stored(fingerprints.drop("text"), "fingerprints")
    distinct = stored(
        fingerprints.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    forest = union(find_spanning_edges(distinct, max_distance, num_partitions))

    members = stored(find(fingerprints, "fingerprint", forest), "fingerprint-groups")
    nulls_last = F.struct(F.col("document.doc_id").isNull(), "document")
    representatives = members.groupBy("root").agg(
        F.min(nulls_last)["document"].alias("leader")
    )
    return members, stored(representatives, "group-leaders")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> list:
    return [
        pa.array(
            [fingerprint(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )
    ]
