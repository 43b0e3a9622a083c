"""Near-duplicate detection with SimHash: texts that share most of their shingles get similar 64-bit fingerprints."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playloom.llm.components import connected_components
from playloom.llm.expressions import to_utf8
from playloom.llm.hamming_trie import find_hamming_edges
from playloom.llm.resources import limit_arrow_batches, run_and_checkpoint
from playloom.llm.rows import ROW_KEY, pack_rows, row_key, unpack_rows, join_on_row_key
from playloom.operators.joins import join_lookup
from playloom.runtime.scratch import materialise

_SEED = 42
_SHINGLES_PER_BATCH = (1 << 16) - 1


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint as a long. A bit is 1 if it is set in the XXH64 of over half of the shingles.

    Text is tokenised on ASCII whitespace and only A-Z are lowercased. A text with fewer than `shingle_words` words
    is a single shingle. Null text, or text with no words, has a fingerprint of zero.
    """

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        fingerprint_bytes = b"".join(
            _majority_bits(_shingles(text, shingle_words)) for text in texts.to_pylist()
        )
        return pa.array(np.frombuffer(fingerprint_bytes, "<i8"))

    return fingerprint(to_utf8(text))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return doc_id, `fingerprint` (16 hex digits), `component_id` and `group_size` for each input row.

    Groups are the connected components of the graph linking fingerprints within Hamming distance `max_distance`.
    component_id is the group's smallest doc_id, and is null only if all its ids are. Null, empty and blank texts
    form one group. Fingerprints are deduplicated before the search, so exact duplicates add no search cost.
    """
    fingerprint = F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint")
    return _assign_groups(docs, shingle_words, max_distance).select(
        "doc_id", fingerprint, "component_id", "group_size"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each group from `find_near_duplicate_groups`.

    Returns exactly one row per group, even if that row is duplicated in the input.
    """
    members = _assign_groups(docs, shingle_words, max_distance)
    canonical_keys = (
        members.groupBy("component")
        .agg(F.min(F.struct(*ROW_KEY)).alias("first"))
        .select("first.*")
    )
    canonical_rows = join_on_row_key(
        pack_rows(docs, row_key("doc_id", "text")), canonical_keys, "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy(*ROW_KEY))
    return unpack_rows(
        canonical_rows.withColumn("repeat_no", row_number).filter(
            F.col("repeat_no") == 1
        )
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    limit_arrow_batches(docs.sparkSession)
    hashed_docs = materialise(
        docs.select(
            *row_key("doc_id", "text"),
            "doc_id",
            simhash("text", shingle_words).alias("bits"),
        )
    )
    return join_lookup(
        hashed_docs,
        run_and_checkpoint(
            docs.sparkSession, lambda: _group_fingerprints(hashed_docs, max_distance)
        ),
        "bits",
    )


def _group_fingerprints(hashed_docs: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct fingerprint to its near-duplicate group."""
    fingerprints = materialise(
        hashed_docs.groupBy("bits").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    components = connected_components(
        find_hamming_edges(fingerprints.select("bits"), max_distance)
    ).toDF("bits", "component")
    fingerprints = materialise(
        fingerprints.join(components, "bits", "left").withColumn(
            "component", F.coalesce("component", "bits")
        )
    )
    aggregations = F.min("first_id").alias("component_id"), F.sum("copies").alias(
        "group_size"
    )
    return join_lookup(
        fingerprints.select("bits", "component"),
        fingerprints.groupBy("component").agg(*aggregations),
        "component",
    )


def _shingles(text: bytes, shingle_words: int) -> Iterator[bytes]:
    words = text.lower().split()
    return map(
        b" ".join,
        zip(
            *[
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            ]
        ),
    )


def _majority_bits(shingles: Iterator[bytes]) -> bytes:
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts, num_hashes = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_hashes += len(batch)
    return np.packbits(2 * bit_counts > num_hashes).tobytes()
