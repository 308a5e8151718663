"""Near-duplicate document detection using SetSketch LSH, verified against full shingle sets."""

import hashlib
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.functions.columns import named_columns
from footfall.llm.arrays import distinct, window_hashes
from footfall.llm.frames import (
    deduplicate_by_doc_id,
    per_text,
    text_bytes,
    with_struct_fields,
    workspace,
)
from footfall.llm.setsketch import JointLikelihood, build_sketches
from footfall.llm.similarity import (
    Banding,
    Similarity,
    find_shared_buckets,
    find_similar_components,
)
from footfall.llm.words import Words
from footfall.operators.skew import salted_join
from footfall.scratch import materialize

# Misses one pair in eight million at a similarity of 0.8, and far fewer above it.
BANDING = Banding(bands=40, rows=5)
# A pair is pruned before verification only if its estimated similarity is e^16 times more likely
# than the threshold. By the Chernoff bound, this drops about one true match in nine million.
MAX_LOG_LIKELIHOOD_RATIO = 16.0


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    banding: Banding = BANDING,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each document.

    Each document is represented by its set of shingles of ``shingle_words`` ASCII-lowercased words;
    a shorter text is a single shingle. Documents with a Jaccard similarity of at least
    ``threshold`` are linked. Each connected component is labelled with its smallest ``doc_id``, and
    that document is kept.

    A null or wordless text has no shingles and matches nothing. Rows that share an id are treated
    as one document. A row with a null id is never compared: it is kept, with a null component.
    """
    similarity = Similarity(partial(word_shingles, width=shingle_words), threshold)
    return _cluster_documents(
        deduplicate_by_doc_id(docs.select("doc_id", "text")), similarity, banding
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    banding: Banding = BANDING,
) -> DataFrame:
    """Return the documents kept by ``find_near_duplicate_groups``, with their original columns."""
    docs = deduplicate_by_doc_id(docs)
    similarity = Similarity(partial(word_shingles, width=shingle_words), threshold)
    duplicates = _cluster_documents(docs, similarity, banding).filter("NOT kept")
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "anti")


def word_shingles(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return the sorted hashes of each text's distinct word shingles."""
    words = Words(texts, lower=True)
    # Zero-pad between texts so that a text with fewer than ``width`` words still has one shingle.
    padded = np.zeros(len(words) + width * len(texts), np.uint64)
    padded[np.arange(len(words)) + width * words.text_of] = words.hashes
    hashes = window_hashes(padded, width)
    starts = words.bounds[:-1] + width * np.arange(len(texts))
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return [
        distinct(hashes[start : start + count]) for start, count in zip(starts, counts)
    ]


def _cluster_documents(
    docs: DataFrame, similarity: Similarity, banding: Banding
) -> DataFrame:
    def sketch_texts(texts: Sequence[bytes]):
        shingle_sets = similarity.shingle(texts)
        return (
            [len(shingles) for shingles in shingle_sets],
            [hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets],
            [
                registers.tobytes()
                for registers in build_sketches(shingle_sets, banding.size)
            ],
        )

    def extract_signatures(batch: pa.RecordBatch):
        yield batch["node"].to_numpy(), _unpack_registers(
            batch["registers"].to_pylist()
        )

    sketch_col = per_text(
        sketch_texts, "n_shingles long, digest binary, registers binary"
    )(text_bytes())
    docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    with workspace(docs.sparkSession) as store:
        sketches = store(with_struct_fields(docs, sketch_col).drop("text"))
        # Collapse identical shingle sets into one node so exact duplicates cannot skew the buckets.
        comparable = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        nodes = store(
            comparable.groupBy("digest", "n_shingles", "registers").agg(
                *named_columns(node="min(doc_id)")
            )
        )
        signatures = nodes.select("node", "registers")
        buckets = store(
            find_shared_buckets(signatures, extract_signatures, banding, nodes.count())
        )
        texts = docs.select("doc_id", text_bytes()).toDF("node", "text")
        texts = store(texts.join(buckets.select("node").distinct(), "node", "semi"))
        prefilter = partial(
            _prefilter_pairs, nodes=nodes, threshold=similarity.threshold
        )
        components = find_similar_components(
            buckets, texts, similarity, store, prefilter
        )

        labels = nodes.join(components, "node", "left")
        labels = labels.selectExpr("digest", "coalesce(component, node) AS component")
        groups = salted_join(sketches.drop("registers"), labels, "digest").selectExpr(
            "doc_id",
            "n_shingles",
            "if(doc_id IS NULL, NULL, coalesce(component, doc_id)) AS component_id",
        )
        return materialize(
            groups.selectExpr("*", "doc_id <=> component_id AS kept"), "groups"
        )


def _prefilter_pairs(pairs: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Keep the candidate pairs that could plausibly reach the threshold, given their sketches."""

    def check_plausibility(
        registers: Sequence[bytes],
        pivot_registers: pa.Array,
        sizes: pa.Array,
        pivot_sizes: pa.Array,
    ):
        likelihood = JointLikelihood(
            _unpack_registers(registers),
            _unpack_registers(pivot_registers.to_pylist()),
            sizes.to_numpy(),
            pivot_sizes.to_numpy(),
        )
        estimate = likelihood.estimate()
        log_ratio = likelihood.log_at(estimate) - likelihood.log_at(
            np.maximum(estimate, threshold)
        )
        return [
            (likelihood.ceiling >= threshold) & (log_ratio <= MAX_LOG_LIKELIHOOD_RATIO)
        ]

    sketches = nodes.select("node", "n_shingles", "registers")
    sketch_pairs = pairs.join(sketches, "node").join(
        sketches.toDF("pivot", "pivot_size", "pivot_registers"), "pivot"
    )
    plausibility_udf = per_text(check_plausibility, "plausible boolean", limit=1 << 21)
    plausibility_col = plausibility_udf(
        "registers", "pivot_registers", "n_shingles", "pivot_size"
    ).alias("verdict")
    return (
        sketch_pairs.select("node", "pivot", plausibility_col)
        .filter("verdict.plausible")
        .drop("verdict")
    )


def _unpack_registers(packed: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.uint16).reshape(len(packed), -1)
