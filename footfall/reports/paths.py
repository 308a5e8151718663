"""The most common end-to-end session paths through the site.

A monitoring bot's path can have millions of steps, so paths are not aggregated as strings. Their
steps are bit-packed into bigint blocks, which allow exact comparison and ranking. Only the paths
included in the report are decoded to strings.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.columns import case_when, literal, sql_literals, named_columns
from footfall.operators.frames import rank_top_n
from footfall.operators.ordered import row_number, lag
from footfall.operators.skew import salted_join
from footfall.reports.navigation import get_session_pageviews
from footfall.scratch import materialize, staged
from footfall.star.facts import SESSION_ID, order_pageviews_by_session
from footfall.star.model import Star, StarSource, open_star

SEPARATOR = ">"


class _PathEncoding:
    """Bit-packs page type sequences into bigints, preserving lexicographic order."""

    def __init__(self, page_types: list[str]):
        self._types = sorted(page_types)
        self._bits = len(page_types).bit_length()
        self.steps = 63 // self._bits

    def digit(self, page_type: str, step: str) -> str:
        """Return SQL that shifts a page type's code to its block position. ``step`` is 1-based."""
        code_expr = case_when(
            (f"{page_type} = {literal(name)}", code) for code, name in self._codes()
        )
        return f"shiftleft(bigint({code_expr}), {self._shift(f'int(({step} - 1) % {self.steps})')})"

    def text(self, block: str) -> str:
        """Return SQL that decodes a block into a delimited string of page types."""
        names_array = f"array(NULL, {sql_literals(self._types)})"
        code_exprs = (
            f"int(shiftright({block}, {self._shift(str(position))}) & {2**self._bits - 1})"
            for position in range(self.steps)
        )
        return f"concat_ws('{SEPARATOR}', {', '.join(f'{names_array}[{code}]' for code in code_exprs)})"

    def _codes(self) -> enumerate:
        return enumerate(self._types, 1)

    def _shift(self, position: str) -> str:
        return f"({self.steps - 1} - {position}) * {self._bits}"


def top_session_paths(
    spark: SparkSession, source: StarSource, count: int = 50
) -> DataFrame:
    """Return the most common paths with their total and converted session counts.

    A path is a session's ordered page types with consecutive repeats collapsed. Ties are broken
    by shortest path, then lexicographically.
    """
    star = open_star(spark, source)
    encoding = _PathEncoding(star.rules.page_types)
    path_aggs = named_columns(
        path_length="sum(steps)",
        route="sort_array(collect_list(struct(block_no, block))).block",
    )
    converted_sessions_df = star.orders.selectExpr(
        SESSION_ID, "true AS converted"
    ).distinct()
    paths_df = (
        _filter_top_path_candidates(_encode_path_blocks(star, encoding), count)
        .groupBy(SESSION_ID)
        .agg(*path_aggs)
        .join(converted_sessions_df, SESSION_ID, "left")
        .groupBy("path_length", "route")
        .agg(*named_columns(sessions="count(*)", converted_sessions="count(converted)"))
    )
    path_expr = f"array_join(transform(route, block -> {encoding.text('block')}), '{SEPARATOR}') AS path"
    top_paths_df = rank_top_n(
        paths_df, [F.desc("sessions"), "path_length", "route"], count, "path_rank"
    )
    return top_paths_df.selectExpr(
        "path_rank", path_expr, "path_length", "sessions", "converted_sessions"
    )


def _encode_path_blocks(star: Star, encoding: _PathEncoding) -> DataFrame:
    """Encode each session's path as bit-packed blocks, with one step per change of page type."""
    pageviews_df = get_session_pageviews(star)
    session_ordering = order_pageviews_by_session(pageviews_df)
    lagged_df = session_ordering.annotate(
        session_ordering.sliced(pageviews_df), previous_type=lag("page_type")
    )
    transitions_df = lagged_df.filter("NOT page_type <=> previous_type")
    with staged(
        transitions_df.select(
            *session_ordering.slice_key, *session_ordering.order, "page_type"
        )
    ) as steps_df:
        blocks_df = (
            session_ordering.annotate(steps_df, step=row_number())
            .groupBy(
                SESSION_ID, *named_columns(block_no=f"(step - 1) DIV {encoding.steps}")
            )
            .agg(
                *named_columns(
                    steps="count(*)",
                    block=f"sum({encoding.digit('page_type', 'step')})",
                )
            )
        )
        return materialize(blocks_df, "route-blocks")


def _filter_top_path_candidates(blocks_df: DataFrame, count: int) -> DataFrame:
    """Drop the blocks of sessions whose path cannot rank in the top ``count``.

    A path is pruned if it occurs in only one session and at least ``count`` distinct paths are
    shorter. Different checksums guarantee different paths, so both checks are safe. This avoids
    collecting a monitoring bot's path in a single task unless it appears in the report.
    """
    checksum_groups_df = (
        blocks_df.groupBy(SESSION_ID)
        .agg(
            *named_columns(
                length="sum(steps)", checksum="bit_xor(xxhash64(block_no, block))"
            )
        )
        .groupBy("length", "checksum")
        .agg(*named_columns(sessions="count(*)"), F.min(SESSION_ID).alias(SESSION_ID))
    )
    length_cutoff = max(
        (row.length for row in checksum_groups_df.orderBy("length").take(count)),
        default=0,
    )
    excluded_sessions_df = checksum_groups_df.filter(
        f"sessions = 1 AND length > {length_cutoff}"
    ).select(SESSION_ID)
    return salted_join(blocks_df, excluded_sessions_df, SESSION_ID, "left_anti")
