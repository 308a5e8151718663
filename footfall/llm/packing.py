"""Pack document chunks into few training sequences with bulk-synchronous best-fit bin packing.

Best-fit decreasing assigns each piece, longest first, to the smallest gap (a sequence's remaining
capacity) that fits it. This implementation processes all pieces and gaps in each iteration:

1. Range-partition and sort pieces and gaps together by descending size.
2. Scan in that order, pushing gaps onto a stack. Each piece pops the top gap, which is the smallest
   free one that fits, with ties broken by rank. Stack height is a prefix sum, so each partition is
   scanned independently from its starting height, and a piece's gap is the preceding entry at the
   same height.
3. Shrink each gap by its assigned pieces and carry unassigned pieces over to the next iteration.

The number of iterations depends on the length distribution, not on the corpus size.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import named_columns
from footfall.llm.frames import Store, temp_column_name, workspace
from footfall.scratch import materialize


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

    Pieces in a sequence are contiguous from offset 0. Duplicate rows are treated as separate
    pieces, and ties between pieces of equal length are broken arbitrarily. Raises ``ValueError``
    if any ``length`` is null or outside the range 1 to ``capacity``.
    """
    id_col = temp_column_name()
    placement_col = temp_column_name()
    with workspace(pieces.sparkSession) as store:
        pieces = store(pieces.withColumn(id_col, F.monotonically_increasing_id()))
        lengths = pieces.selectExpr(f"{id_col} AS id", "bigint(length) AS size")
        is_invalid = f"size IS NULL OR size NOT BETWEEN 1 AND {capacity}"
        invalid_count, max_id = lengths.selectExpr(
            f"count_if({is_invalid})", "nvl(max(id), 0)"
        ).first()
        if invalid_count:
            raise ValueError(f"every length must lie between 1 and {capacity}")

        placements = _pack_short_pieces(lengths, capacity, max_id + 1, store)
        placements = placements.selectExpr(
            f"id AS {id_col}", f"struct(sequence_id, offset) AS {placement_col}"
        )
        columns = {
            "sequence_id": F.expr(f"coalesce({placement_col}.sequence_id, {id_col})"),
            "offset": F.expr(f"coalesce({placement_col}.offset, 0)"),
        }
        packed = (
            pieces.join(placements, id_col, "left")
            .withColumns(columns)
            .drop(id_col, placement_col)
        )
        return materialize(packed, "packed")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_parts = named_columns(
        parts="sort_array(collect_list(struct(offset, doc_id, ids)))"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(*sorted_parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, binary(''), (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _pack_short_pieces(
    pieces: DataFrame, capacity: int, next_id: int, store: Store
) -> DataFrame:
    """Return ``id``, ``sequence_id`` and ``offset`` for pieces of at most half the capacity.

    No two longer pieces fit together, so each starts a sequence with its id as the sequence id.
    """
    spark = pieces.sparkSession
    pending = pieces.filter(f"2 * size <= {capacity}")
    gaps = pieces.filter(f"2 * size > {capacity}").selectExpr(
        "id", f"{capacity} - size AS size"
    )
    placements = pieces.limit(0).selectExpr("id", "id AS sequence_id", "size AS offset")
    while True:
        piece_counts, gap_counts = _count_sizes(pending, gaps, capacity)
        if not piece_counts.any():
            return placements
        num_new_sequences = _min_new_sequences(piece_counts, gap_counts)
        gap_counts[capacity] += num_new_sequences
        gaps = gaps.union(
            spark.range(next_id, next_id + num_new_sequences).selectExpr(
                "id", f"{capacity}L"
            )
        )
        next_id += num_new_sequences

        min_length, max_length = np.flatnonzero(piece_counts)[[0, -1]]
        max_slots = _slots_per_gap(gap_counts, max_length, piece_counts.sum())
        slots = _split_gaps_into_slots(
            gaps.filter(f"size >= {min_length}"), max_length, max_slots
        )
        updated = store(
            _fill_gaps(_match_pieces_to_slots(pending, slots, store), capacity)
        )
        gaps = updated.filter("is_gap").select("id", "size")
        pending = updated.filter("sequence_id IS NULL").select("id", "size")
        placements = placements.union(
            updated.filter("NOT is_gap").select(*placements.columns).dropna()
        )


def _count_sizes(pending: DataFrame, gaps: DataFrame, capacity: int) -> np.ndarray:
    """Return size histograms for the pending pieces and the gaps."""
    sizes = pending.selectExpr("0 AS kind", "size").union(gaps.selectExpr("1", "size"))
    counts = np.zeros((2, capacity + 1), np.int64)
    for kind, size, count in sizes.groupBy("kind", "size").count().collect():
        counts[kind, size] = count
    return counts


def _min_new_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed for pieces that the gaps cannot hold.

    Adding this many never over-allocates and guarantees room for at least the longest pieces.
    """
    sizes = np.arange(len(gap_counts))
    counts_at_least = np.cumsum(piece_counts[::-1])[::-1]
    lower_bounds = (
        -(
            (gap_counts @ (sizes // length) - counts_at_least[length])
            // (sizes[-1] // length)
        )
        for length in np.flatnonzero(piece_counts)
    )
    return int(max(0, *lower_bounds))


def _slots_per_gap(gap_counts: np.ndarray, max_length: int, num_pending: int) -> int:
    """Return the smallest per-gap slot limit that gives every piece a slot, else the maximum."""
    slots_by_size = np.arange(len(gap_counts)) // max_length
    limits = range(1, slots_by_size[-1])
    return next(
        (n for n in limits if gap_counts @ np.minimum(slots_by_size, n) >= num_pending),
        slots_by_size[-1],
    )


def _split_gaps_into_slots(
    gaps: DataFrame, max_length: int, max_slots: int
) -> DataFrame:
    """Split large gaps into slots that fit the longest piece, to assign several pieces at once."""
    with_slot_counts = gaps.selectExpr(
        "*", f"least(greatest(size DIV {max_length}, 1), {max_slots}) AS slots"
    )
    return with_slot_counts.selectExpr(
        "*", "explode(sequence(1, slots)) AS slot"
    ).selectExpr(
        "id",
        f"if(slot = 1, size - (slots - 1) * {max_length}, {max_length}) AS size",
        "1 AS step",
        "size AS room",
        "slot",
    )


def _match_pieces_to_slots(
    pending: DataFrame, slots: DataFrame, store: Store
) -> DataFrame:
    """Return all gaps and pieces, with the gap's ``sequence_id`` and ``room`` on matched pieces."""
    entries = slots.unionByName(
        pending.selectExpr("*", "-1 AS step"), allowMissingColumns=True
    )
    sort_keys = [F.desc("size"), F.desc("step"), "id"]
    ranked = entries.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    ranked = store(
        ranked.selectExpr(
            "*", "spark_partition_id() AS part", "monotonically_increasing_id() AS rank"
        )
    )

    # The broadcast is bounded: one run per partition plus at most two per size.
    runs = ranked.groupBy("part", "size", "step").agg(
        *named_columns(first="min(rank)", rise="sum(step)")
    )
    runs = runs.selectExpr("*", "sum(rise) OVER (ORDER BY first) - rise AS below")
    height_sql = "below + step * (rank - first) + greatest(step, 0) AS height"
    with_height = ranked.join(F.broadcast(runs), ["part", "size", "step"]).selectExpr(
        "*", height_sql
    )

    # A run reaches each height at most once, so window partitions are small. Gaps and pieces
    # alternate within each one.
    window_sql = "OVER (PARTITION BY height ORDER BY rank)"
    matched = with_height.selectExpr(
        "id",
        "size",
        "slot",
        "step = 1 AS is_gap",
        f"if(step = 1, id, lag(id) {window_sql}) AS sequence_id",
        f"if(step = 1, room, lag(room) {window_sql}) AS room",
    )
    return matched.filter("NOT is_gap OR slot = 1")


def _fill_gaps(matched: DataFrame, capacity: int) -> DataFrame:
    """Assign contiguous offsets to each sequence's new pieces and shrink its gap accordingly."""
    window_sql = "PARTITION BY coalesce(sequence_id, id) ORDER BY is_gap, size DESC, id"
    with_running_total = matched.selectExpr(
        "*", f"sum(if(is_gap, 0, size)) OVER ({window_sql}) AS taken"
    )
    return with_running_total.selectExpr(
        "id",
        "is_gap",
        "sequence_id",
        "if(is_gap, room - taken, size) AS size",
        f"{capacity} - room + taken - size AS offset",
    )
