"""Distributed least-squares isotonic regression using the pool adjacent violators algorithm (PAVA).

Adjacent violators can be pooled in any order with the same result, so each task pools a chunk of consecutive
points, and the remaining blocks are rechunked and pooled again until convergence. Star ratings leave few blocks
per chunk, so two or three passes suffice; other values are still fitted exactly, in chunks of the same bounded
size. The fitted curve is a DataFrame and is never collected to the driver.
"""

import math
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, least, lit, when

from starcast.functions.ranges import bisect_right
from starcast.operators.ordering import add_global_row_number
from starcast.operators.skew import lookup_join, repartition_tiles
from starcast.sources.scratch import materialize_with_metrics, release

POINTS_PER_CHUNK = 1 << 15
# To find a value's block, the query binary-searches at most this many pages of the curve, then joins on the page.
MOST_PAGES = 4096

BLOCK_SCHEMA = "low double, high double, n bigint, total double"


def pool_violators(blocks: pa.Table) -> pa.Table:
    """Merge adjacent ``low, high, n, total`` blocks until their means are strictly increasing."""
    blocks, pooled = blocks.sort_by("low"), []
    for start, (n, total) in enumerate(
        zip(blocks["n"].to_pylist(), blocks["total"].to_pylist())
    ):
        while pooled and pooled[-1][2] / pooled[-1][1] >= total / n:
            start, prev_n, prev_total = pooled.pop()
            n, total = n + prev_n, total + prev_total
        pooled.append((start, n, total))
    starts, counts, totals = map(np.array, zip(*pooled))
    ends = np.append(starts[1:], len(blocks)) - 1
    return pa.table(
        [blocks["low"].take(starts), blocks["high"].take(ends), counts, totals],
        blocks.column_names[:4],
    )


@dataclass(frozen=True)
class RisingCurve:
    """An isotonic curve: constant within each block, linearly interpolated between blocks, and clamped at both ends.

    ``blocks`` has each block's 1-based ``place`` and ``low, high, n, value``, plus its successor's ``next_low, next_value``.
    """

    blocks: DataFrame

    @classmethod
    def fit(
        cls, rows: DataFrame, x: str, y: str, points_per_chunk: int = POINTS_PER_CHUNK
    ) -> "RisingCurve":
        """Fit finite ``y`` against finite ``x``. Duplicate rows all count; rows with a null ``x`` or ``y`` are dropped."""
        if points_per_chunk < 2:
            raise ValueError("a chunk must hold at least two points")
        points = rows.dropna(subset=[x, y]).groupBy(col(x).cast("double").alias("low"))
        points = points.agg(
            count("*").alias("n"), F.sum(y).cast("double").alias("total")
        )
        blocks, metrics = materialize_with_metrics(
            points.selectExpr("low", "low AS high", "n", "total"), n=count("*")
        )

        # Boundaries shift by half a chunk each pass, so two passes without a merge have checked every adjacent pair.
        offsets = cycle([0, points_per_chunk // 2])
        unchanged_passes = 0
        while unchanged_passes < 2:
            prev_count = metrics["n"]
            num_chunks = math.ceil(metrics["n"] / points_per_chunk)
            chunk_id = (
                expr(f"(place - 1 + {next(offsets)}) div {points_per_chunk}")
                if num_chunks > 1
                else lit(0)
            )
            chunked = (
                add_global_row_number(blocks, ["low"], "place")
                if num_chunks > 1
                else blocks
            ).withColumn("chunk", chunk_id)
            by_chunk = repartition_tiles(chunked, ["chunk"], num_chunks).groupBy(
                "chunk"
            )
            pooled = by_chunk.applyInArrow(pool_violators, BLOCK_SCHEMA)
            prev_blocks, (blocks, metrics) = blocks, materialize_with_metrics(
                pooled, n=count("*")
            )
            release(prev_blocks)
            if num_chunks <= 1:
                break
            unchanged_passes = unchanged_passes + 1 if metrics["n"] == prev_count else 0

        numbered = add_global_row_number(
            blocks.selectExpr("low", "high", "n", "total / n AS value"),
            ["low"],
            "place",
        )
        release(blocks)
        next_blocks = numbered.selectExpr(
            "place - 1 AS place", "low AS next_low", "value AS next_value"
        )
        return cls(numbered.join(next_blocks, "place", "left"))

    def evaluate(self, rows: DataFrame, x: str, name: str) -> DataFrame:
        """Add the curve's value at ``x`` as column ``name``. Nulls propagate, and an empty curve returns ``x`` itself."""
        blocks_per_page = math.ceil(self.blocks.count() / MOST_PAGES)
        if not blocks_per_page:
            return rows.withColumn(name, col(x).cast("double"))
        page_starts = (
            self.blocks.filter(f"place > 1 AND (place - 1) % {blocks_per_page} = 0")
            .select("low")
            .collect()
        )
        paged_rows = rows.withColumn(
            "_page", bisect_right(sorted(row.low for row in page_starts), col(x))
        )
        pages = self.blocks.selectExpr(
            f"int((place - 1) div {blocks_per_page}) AS _page", "struct(*) AS _block"
        )

        block, point = col("_block"), col(x)
        in_range = ((block.place == 1) | (point >= block.low)) & ~coalesce(
            point >= block.next_low, lit(False)
        )
        increment = (block.next_value - block.value) * (
            (point - block.high) / (block.next_low - block.high)
        )
        is_constant = (point <= block.high) | (
            point.isNotNull() & block.next_low.isNull()
        )
        value = when(is_constant, block.value).when(
            point > block.high, least(block.value + increment, block.next_value)
        )
        return (
            lookup_join(paged_rows, pages, "_page", "inner")
            .filter(in_range)
            .select(*rows.columns, value.alias(name))
        )
