"""Cluster texts by Jaccard similarity using locality-sensitive hashing (LSH).

Texts whose signatures match in a band share a bucket. The clusters equal those of an all-pairs
comparison within each bucket, but are computed without enumerating the pairs:

1. Compare each member only with its bucket's pivot and merge matches into connected components.
   This resolves nearly every bucket, however large, in time linear in its size.
2. Compare members still outside the bucket's largest component with the other members in tiles of
   bounded size. Each tile comparison returns a spanning forest of its edges.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import named_columns
from footfall.llm.arrays import (
    GOLDEN_GAMMA,
    argsort_hashes,
    mix64,
    hash_rows,
    find_runs,
)
from footfall.llm.frames import Store, per_text
from footfall.llm.shards import combine_and_reduce
from footfall.llm.union_find import LINK_SCHEMA, connected_components, local_components
from footfall.operators.skew import salted_join

TILE_BYTES = 1 << 19
# Per-member overhead added to the text size, which limits a tile to about 512 members.
MEMBER_BYTES = 1 << 10
# Shingles per slice of the incidence matrices whose product gives a tile's intersection sizes.
MATRIX_WIDTH = 1 << 12


class Similarity(NamedTuple):
    """Jaccard match criteria. ``shingle`` maps binary texts to their sorted, distinct hashes."""

    shingle: Callable[[Sequence[bytes]], list[np.ndarray]]
    threshold: float

    def is_reached(
        self, intersection_sizes: np.ndarray, total_sizes: np.ndarray
    ) -> np.ndarray:
        """Check whether pairs meet the threshold, using integer arithmetic so exact ties match."""
        threshold = Fraction(self.threshold).limit_denominator(10_000)
        return (
            intersection_sizes * threshold.denominator
            >= (total_sizes - intersection_sizes) * threshold.numerator
        )


class Banding(NamedTuple):
    """LSH banding parameters: the number of bands and the rows per band."""

    bands: int
    rows: int

    @property
    def size(self) -> int:
        """The signature length."""
        return self.bands * self.rows

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two texts with this similarity share no bucket."""
        return (1 - similarity**self.rows) ** self.bands


def find_shared_buckets(
    rows: DataFrame,
    compute_signatures: Callable[
        [pa.RecordBatch], Iterable[tuple[np.ndarray, np.ndarray]]
    ],
    banding: Banding,
    expected_rows: int,
) -> DataFrame:
    """Return (``bucket``, ``node``, ``pivot``) rows for all buckets with more than one node.

    ``compute_signatures`` yields node ids and their signature matrix. Bucket members in the same
    map-side block get a local pivot, and only that pivot is grouped with the rest of the bucket.
    """

    def extract_band_keys(batch: pa.RecordBatch):
        for nodes, signatures in compute_signatures(batch):
            keys = hash_rows(
                signatures.reshape(len(nodes), banding.bands, banding.rows)
            )
            keys += GOLDEN_GAMMA * np.arange(banding.bands, dtype=np.uint64)
            yield keys.ravel(), np.repeat(nodes, banding.bands)

    def combine(keys: np.ndarray, nodes: np.ndarray):
        (buckets, pivots), (shared_keys, members, member_pivots) = _group_into_buckets(
            keys, nodes
        )
        partition_hashes = np.concatenate(
            [buckets, mix64(shared_keys + member_pivots.view(np.uint64))]
        )
        return partition_hashes, [
            np.concatenate([buckets, shared_keys]),
            np.concatenate([pivots, members]),
        ]

    def reduce(keys: np.ndarray, nodes: np.ndarray):
        _, (shared_keys, members, pivots) = _group_into_buckets(keys, nodes)
        return {"bucket": shared_keys.view(np.int64), "node": members, "pivot": pivots}

    return combine_and_reduce(
        rows,
        extract_band_keys,
        combine,
        reduce,
        types=(np.uint64, np.int64),
        schema="bucket long, node long, pivot long",
        expected_records=expected_rows * banding.bands,
    )


def find_similar_components(
    buckets: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    store: Store,
    prefilter: Callable[[DataFrame], DataFrame] = lambda pairs: pairs,
) -> DataFrame:
    """Return the ``component`` of each ``node`` connected, possibly transitively, to a smaller one.

    ``buckets`` is the materialized output of ``find_shared_buckets``, and ``texts`` is a
    materialized DataFrame with a binary ``text`` for each ``node`` in it. ``prefilter`` can drop
    candidate (``node``, ``pivot``) pairs before their texts are joined.
    """
    pairs = store(
        prefilter(buckets.filter("node != pivot").select("node", "pivot").distinct())
    )
    components = connected_components(
        store(_verify_pairs(pairs, texts, similarity)), store
    )
    unresolved = store(
        _build_neighbourhoods(buckets, components, store).join(texts, "node")
    )
    if unresolved.isEmpty():
        return components
    return connected_components(
        components.union(store(_find_tile_links(unresolved, similarity, store))), store
    )


def _group_into_buckets(keys: np.ndarray, nodes: np.ndarray):
    """Return (key, min node) for all keys, and (key, node, min node) for multi-node keys."""
    order = argsort_hashes(keys)
    keys, nodes = keys[order], nodes[order]
    is_first = np.append(True, keys[1:] != keys[:-1])
    buckets, pivots = keys[is_first], nodes[is_first]

    # Most keys are unique and need no more work. Only repeated keys get a secondary sort by node.
    member_indices = np.flatnonzero(~(is_first & np.append(is_first[1:], True)))
    member_indices = member_indices[
        np.lexsort((nodes[member_indices], keys[member_indices]))
    ]
    member_indices = member_indices[
        find_runs(keys[member_indices], nodes[member_indices])[0]
    ]
    keys = keys[member_indices]
    nodes = nodes[member_indices]
    starts, lengths = find_runs(keys)
    pivots[np.searchsorted(buckets, keys[starts])] = nodes[starts]
    is_shared = np.repeat(lengths > 1, lengths)
    member_pivots = np.repeat(nodes[starts], lengths)
    return (buckets, pivots), (
        keys[is_shared],
        nodes[is_shared],
        member_pivots[is_shared],
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the candidate pairs whose exact Jaccard similarity meets the threshold."""

    def compare_texts(node_texts: Sequence[bytes], pivot_array: pa.Array):
        other_texts = pivot_array.to_numpy(zero_copy_only=False)
        shingle_sets = dict.fromkeys([*node_texts, *other_texts])
        shingle_sets = dict(zip(shingle_sets, similarity.shingle(list(shingle_sets))))
        merged_shingles = [
            np.sort(np.concatenate([shingle_sets[a], shingle_sets[b]]), kind="stable")
            for a, b in zip(node_texts, other_texts)
        ]
        intersection_sizes = np.array(
            [np.count_nonzero(hashes[1:] == hashes[:-1]) for hashes in merged_shingles]
        )
        return [
            similarity.is_reached(
                intersection_sizes,
                np.array([len(hashes) for hashes in merged_shingles]),
            )
        ]

    pivot_texts = texts.selectExpr("node AS pivot", "text AS pivot_text")
    text_pairs = salted_join(
        pairs.join(texts, "node"), pivot_texts, "pivot", "inner", sample_from=pairs
    )
    match_result = per_text(compare_texts, "linked boolean")(
        "text", "pivot_text"
    ).alias("verdict")
    return (
        text_pairs.select("node", "pivot", match_result)
        .filter("verdict.linked")
        .drop("verdict")
    )


def _build_neighbourhoods(
    buckets: DataFrame, found: DataFrame, store: Store
) -> DataFrame:
    """Return members of unresolved buckets, keyed by the bucket's largest component (``home``)."""
    members = buckets.join(found, "node", "left")
    members = store(
        members.selectExpr("bucket", "node", "coalesce(component, node) AS component")
    )
    component_counts = members.groupBy("bucket", "component").count()
    largest_components = component_counts.groupBy("bucket").agg(
        *named_columns(
            home="min(struct(-count, component)).component",
            parts="count(*)",
            size="sum(count)",
        )
    )
    # Buckets with only two members were already covered by the pivot comparison.
    largest_components = store(
        largest_components.filter("parts > 1 AND size > 2").select("bucket", "home")
    )
    return (
        salted_join(members, largest_components, "bucket", "inner")
        .drop("bucket")
        .distinct()
    )


def _find_tile_links(
    members: DataFrame, similarity: Similarity, store: Store
) -> DataFrame:
    """Find edges between the components of each neighbourhood.

    Members outside the ``home`` component go in the first ``guest_tiles`` tiles, which are compared
    with every tile. Members of ``home`` are already connected, so they are compared only with those
    first tiles.
    """
    weight = f"(length(text) + {MEMBER_BYTES}) / {TILE_BYTES}"
    tile_counts = members.groupBy("home").agg(
        *named_columns(
            guest_tiles=f"ceil(sum(if(component != home, least({weight}, 1), 0)))",
            home_tiles=f"ceil(sum(if(component = home, least({weight}, 1), 0)))",
        )
    )
    tile_assignments = salted_join(
        members, store(tile_counts), "home", "inner"
    ).selectExpr(
        "home",
        "struct(component, text) AS member",
        "if(component != home, pmod(xxhash64(node), guest_tiles),"
        " guest_tiles + pmod(xxhash64(node), home_tiles)) AS tile",
        "explode(sequence(0L, guest_tiles + if(component != home, home_tiles, 0) - 1)) AS other",
    )
    tile_pairs = tile_assignments.groupBy(
        "home", F.least("tile", "other"), F.greatest("tile", "other")
    ).agg(
        *named_columns(
            first="collect_list(member) FILTER (WHERE tile <= other)",
            second="collect_list(member) FILTER (WHERE tile > other)",
            alone="every(tile = other)",
        )
    )

    def compare_tile_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forests = [
                _compare_tiles(
                    first.as_py(),
                    None if is_self_pair.as_py() else second.as_py(),
                    similarity,
                )
                for first, second, is_self_pair in zip(*batch.columns)
            ]
            yield pa.record_batch(
                {k: np.concatenate([f[k] for f in forests]) for k in forests[0]}
            )

    comparable_pairs = tile_pairs.filter(
        "size(first) > 0 AND size(first) + size(second) > 1"
    )
    return comparable_pairs.select("first", "second", "alone").mapInArrow(
        compare_tile_pairs, LINK_SCHEMA
    )


def _compare_tiles(
    first: list[dict], second: list[dict] | None, similarity: Similarity
):
    """Return a spanning forest of matches between tiles, or within one if ``second`` is None."""
    members = first + (second or [])
    left = slice(len(first))
    right = slice(0 if second is None else len(first), None)
    shingle_sets = similarity.shingle([member["text"] for member in members])
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    order = argsort_hashes(shingles)
    _, doc_freqs = find_runs(shingles[order])
    row_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    col_indices = np.repeat(
        np.arange(width := np.count_nonzero(doc_freqs > 1)), doc_freqs[doc_freqs > 1]
    )

    intersection_sizes = np.zeros((len(first), len(sizes[right])), np.int64)
    for start in range(0, width, MATRIX_WIDTH):
        chunk = slice(*np.searchsorted(col_indices, [start, start + MATRIX_WIDTH]))
        incidence = np.zeros(
            (len(shingle_sets), min(MATRIX_WIDTH, width - start)), np.float32
        )
        incidence[row_indices[chunk], col_indices[chunk] - start] = 1
        intersection_sizes += (incidence[left] @ incidence[right].T).astype(np.int64)

    left_indices, right_indices = np.nonzero(
        similarity.is_reached(intersection_sizes, sizes[left, None] + sizes[right])
    )
    component_ids = np.array([member["component"] for member in members])
    return local_components(
        component_ids[left][left_indices], component_ids[right][right_indices]
    )
