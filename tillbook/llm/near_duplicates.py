"""Cluster near-duplicate documents by the weighted Jaccard similarity of their bags of word shingles.

1. Compute a BagMinHash signature and a bag digest for each text in one pass. Identical bags are linked
   immediately and deduplicated to one representative.
2. Connect signatures that share an LSH band and match in enough components into candidate clusters.
3. Fetch the candidates' texts by id and compute exact similarities within each candidate cluster. The
   final clusters are built from verified edges only.
"""

from __future__ import annotations

from functools import partial
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillbook.llm import bagminhash
from tillbook.llm.arrays import from_binary, to_binary
from tillbook.llm.bagminhash import SIGNATURE_LENGTH
from tillbook.llm.frames import select_id_and_text, filter_by_ids
from tillbook.llm.linking import find_components, link_within_groups
from tillbook.llm.tasks import Batches, map_batches, rebatch_by_size
from tillbook.operators.skew import Lookup
from tillbook.scratch import create_scratch_table

# Maximum probabilities that a pair exactly at the threshold shares no band, or matches in too few components.
_BAND_FALSE_NEGATIVE_RATE = 1e-4
_AGREEMENT_FALSE_NEGATIVE_RATE = 1e-5

_SLICE_BYTES = 1_500_000


def near_duplicate_classes(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return each `doc_id` with its cluster (`class_id`) and an `is_duplicate` flag.

    Documents are linked if their similarity is at least `threshold`. Each cluster is a connected
    component identified by its lowest id, the only member not flagged as a duplicate. Matching ignores
    differences in case and whitespace. A text shorter than a shingle matches only its exact duplicates;
    null and blank texts all match each other. Rows with a null id are dropped. Rows that share an id
    count as one document, which can match on any of its texts. Other columns are ignored, and empty
    input returns no rows.
    """
    if not 0.1 <= threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must lie between 0.1 and 1, and a shingle must have a word"
        )
    texts = select_id_and_text(documents).filter(F.col("doc_id").isNotNull())
    schema = "id long, digest binary, weight long, signature binary"
    signatures = create_scratch_table(
        map_batches(texts, partial(_compute_signatures, shingle_words), schema)
    )
    bag_aggs = (F.first(column).alias(column) for column in ("weight", "signature"))
    bags = create_scratch_table(
        signatures.groupBy("digest").agg(
            F.min("id").alias("id"), F.count("*").alias("copies"), *bag_aggs
        )
    )
    canonical_ids = Lookup(
        bags.filter("copies > 1").selectExpr("digest", "id AS a"), ["digest"]
    )
    exact_edges = (
        canonical_ids.join(signatures.selectExpr("digest", "id AS b"))
        .filter("a != b")
        .select("a", "b")
    )

    candidates = create_scratch_table(
        _candidate_classes(bags, threshold).join(bags.select("id", "weight"), "id")
    )
    candidate_texts = (
        filter_by_ids(texts, candidates.selectExpr("id AS doc_id"))
        .distinct()
        .toDF("id", "payload")
    )
    verified_edges = link_within_groups(
        candidates,
        create_scratch_table(candidate_texts),
        partial(_meets_jaccard_threshold, threshold, shingle_words),
    )

    components = find_components(verified_edges.unionByName(exact_edges))
    cluster_labels = Lookup(
        components.groupBy("group").agg(F.min("id").alias("lowest")), ["group"]
    ).join(components)
    clusters = signatures.select("id").distinct().join(cluster_labels, "id", "left")
    return clusters.selectExpr(
        "id AS doc_id",
        "coalesce(lowest, id) AS class_id",
        "class_id != id AS is_duplicate",
    )


def band_width(threshold: float) -> int:
    """Return the largest LSH band width for which a pair at the threshold shares a band with high probability."""
    widths = range(1, SIGNATURE_LENGTH + 1)
    return max(
        width
        for width in widths
        if (1 - threshold**width) ** (SIGNATURE_LENGTH // width)
        <= _BAND_FALSE_NEGATIVE_RATE
    )


def min_signature_matches(threshold: float) -> int:
    """Return the number of matching components that a pair at the threshold reaches with high probability."""
    pmf = (
        comb(SIGNATURE_LENGTH, k)
        * threshold**k
        * (1 - threshold) ** (SIGNATURE_LENGTH - k)
        for k in range(SIGNATURE_LENGTH)
    )
    return sum(
        cumulative_prob <= _AGREEMENT_FALSE_NEGATIVE_RATE
        for cumulative_prob in accumulate(pmf)
    )


def _candidate_classes(bags: DataFrame, threshold: float) -> DataFrame:
    width = band_width(threshold)
    bands = bags.withColumn(
        "first", F.explode(F.lit(list(range(1, SIGNATURE_LENGTH - width + 2, width))))
    )
    members = bands.selectExpr(
        f"xxhash64(first, substring(signature, first, {width})) AS group",
        "id",
        "1L AS weight",
    )
    signatures = bags.selectExpr("id", "signature AS payload")
    return find_components(
        link_within_groups(
            members,
            signatures,
            partial(_signatures_match, min_signature_matches(threshold)),
        )
    )


def _compute_signatures(shingle_words: int, batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, _SLICE_BYTES):
        bags = bagminhash.shingle_bags(batch["text"], shingle_words)
        yield pa.record_batch(
            {
                "id": batch["doc_id"],
                "digest": [
                    xxh3_128_digest(bag.tobytes())
                    for bag in np.split(bags.shingles, bags.bounds[1:-1])
                ],
                "weight": np.diff(bags.bounds),
                "signature": to_binary(bagminhash.compute_signatures(bags)),
            }
        )


def _signatures_match(
    least: int, signatures: pa.Array, left: slice, right: slice
) -> np.ndarray:
    signature_matrix = from_binary(signatures)[0].reshape(-1, SIGNATURE_LENGTH)
    return (
        bagminhash.count_matching_components(
            signature_matrix[left], signature_matrix[right]
        )
        >= least
    )


def _meets_jaccard_threshold(
    threshold: float, shingle_words: int, texts: pa.Array, left: slice, right: slice
) -> np.ndarray:
    return (
        bagminhash.weighted_jaccard(
            bagminhash.shingle_bags(texts, shingle_words), left, right
        )
        >= threshold
    )
