"""Near-duplicate document detection with SimHash, using Golay-code fuzzy keys to generate candidates."""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildmart.llm.batches import make_text_udf
from guildmart.llm.corpus import row_key, stored, whole_text
from guildmart.llm.golay import MAX_DISTANCE, fuzzy_keys
from guildmart.llm.linking import (
    GROUP_WEIGHT,
    cluster_candidates,
    find_candidate_buckets,
)
from guildmart.operators.joins import lookup_join
from guildmart.operators.ranking import top_n_per_group
from guildmart.sources.scratch import scratch_scope

_SEED = 42


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = MAX_DISTANCE,
    group_weight: int = GROUP_WEIGHT,
) -> DataFrame:
    """Return each input row's ``row_key``, its ``fingerprint`` and the key of its group's canonical row (``first``).

    Groups are the connected components formed by linking rows whose fingerprints are within Hamming distance
    ``max_distance``. The canonical row has the smallest ``doc_id``, with nulls last and ties broken by text hash.
    Null and empty texts have fingerprint 0, so they are grouped together, as are duplicate rows. Texts are never
    truncated, and empty input returns no rows. Only distinct fingerprints are joined.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"Golay keys find distances from 0 to {MAX_DISTANCE}")
    fingerprint_udf = make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )

    def within_max_distance(fingerprints: pa.Array) -> np.ndarray:
        bits = fingerprints.to_numpy().view(np.uint64)
        return np.bitwise_count(bits[:, None] ^ bits) <= max_distance

    with scratch_scope() as scope:
        fingerprints_df = stored(
            docs.select(
                row_key(), fingerprint_udf(whole_text().cast("binary")).alias("node")
            )
        )
        sort_key = F.struct(F.isnull("row_key.doc_id").alias("lacks_id"), "row_key")
        nodes_df = stored(
            fingerprints_df.groupBy("node").agg(
                F.count("*").alias("copies"), F.min(sort_key).alias("rank")
            )
        )

        fuzzy_keys_udf = F.arrow_udf(fuzzy_keys, "array<bigint>")
        buckets_df = find_candidate_buckets(
            nodes_df.select("node", F.explode(fuzzy_keys_udf("node")).alias("key"))
        )
        members_df = buckets_df.join(nodes_df, "node").selectExpr(
            "bucket", "node", "node AS value", "1L AS weight", "copies"
        )
        nodes_df = nodes_df.join(
            cluster_candidates(stored(members_df), within_max_distance, group_weight),
            "node",
            "left",
        )
        nodes_df = stored(
            nodes_df.select(
                "node", "rank", F.coalesce("component", "node").alias("component")
            )
        )

        canonical_df = nodes_df.groupBy("component").agg(
            F.min("rank")["row_key"].alias("first")
        )
        groups_df = lookup_join(
            fingerprints_df,
            lookup_join(nodes_df, canonical_df, "component").select("node", "first"),
            "node",
        )
        return scope.keep(
            stored(
                groups_df.select("row_key", F.col("node").alias("fingerprint"), "first")
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep one unchanged copy of the canonical row of each group from :func:`find_near_duplicate_groups`."""
    groups_df = find_near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_df = groups_df.where("row_key = first").select("row_key").distinct()
    deduped_df = top_n_per_group(
        docs.select(row_key(), F.struct("*").alias("row")), ["row_key"], ["row_key"], 1
    )
    # A semi join would be pushed below the deduplication, shuffling all copies of a duplicate row to one task.
    return deduped_df.join(canonical_df, "row_key").select("row.*")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's SimHash by bitwise majority vote over its shingles' XXH64 hashes, including duplicates."""
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.to_pylist()):
        words = text.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False,
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        majority_bits[row] = bit_counts > len(hashes) // 2
    return pa.array(np.packbits(majority_bits).view("<i8"))
