"""Skew-tolerant as-of joins, running totals and sessionization over each key's timeline.

A regular key is processed in one window partition. A hot key is split at time quantiles into ranges (``STRETCH``),
each with its own window partition, and a small table of per-range aggregates carries state forward from earlier
ranges. Each boundary timestamp gets a range of its own. Its rows all have the same time, so they can be salted
(``LANE``) across any number of tasks.

Totals over many narrow rows use the same ranges, but are computed in compressed blocks instead of windows.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    first,
    isnotnull,
    isnull,
    lag,
    lit,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType
from pyspark.sql.window import WindowSpec

from starcast.functions.ranges import bisect_right, double_array_literal
from starcast.operators.narrow_blocks import (
    find_block_hot_keys,
    map_narrow_blocks,
    narrow_block_count,
    is_run_start,
    sort_block,
)
from starcast.operators.skew import (
    BUCKETS,
    TILE_TASKS_PER_CORE,
    find_hot_keys,
    lookup_join,
    default_task_count,
)
from starcast.sources.scratch import materialize

STRETCH = "_stretch"
LANE = "_lane"
STATE = "_state"
UNDATED = -1
# Approximate quantiles are accurate to within 1 / BOUNDARY_PRECISION of a range.
BOUNDARY_PRECISION = 8


def _plan_hot_key_ranges(rows: DataFrame, keys: Sequence[str]) -> tuple[Column, int]:
    """Return a hot-key predicate and the number of time ranges to use. Without keys, all rows form one hot key."""
    if not keys:
        return lit(True), min(
            TILE_TASKS_PER_CORE * default_task_count(rows.sparkSession), BUCKETS
        )
    hot_keys = find_hot_keys(rows, keys)
    return hot_keys.shard_count() > 1, sum(hot_keys.shards.values())


def _time_range_id(
    rows: DataFrame, time_column: str, is_hot: Column, num_ranges: int
) -> Column:
    """Return a range ID that increases with time for hot keys. All rows in an odd range have the same time."""
    time = col(time_column).cast("double")
    probabilities = double_array_literal([k / num_ranges for k in range(1, num_ranges)])
    quantiles = (
        rows.where(is_hot)
        .agg(percentile_approx(time, probabilities, BOUNDARY_PRECISION * num_ranges))
        .first()[0]
    )
    boundaries = [
        bound
        for q in sorted(set(quantiles or ()))
        for bound in (q, math.nextafter(q, math.inf))
    ]
    return (
        when(time.isNull(), UNDATED)
        .when(is_hot, bisect_right(boundaries, time))
        .otherwise(0)
    )


def _with_range_and_salt(rows: DataFrame, range_id: Column) -> DataFrame:
    """Add the range ID, and salt single-timestamp ranges by input partition so their rows stay distributed."""
    salt = when(col(STRETCH) % 2 != 0, spark_partition_id()).otherwise(0)
    return rows.withColumn(STRETCH, range_id).withColumn(LANE, salt)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _block_totals(
    rows: pa.Table,
    offsets: pa.Table | None,
    group_cols: Sequence[str],
    time: str,
    names: Sequence[str],
    closing: bool,
) -> pa.Table:
    """Add sums over earlier times to a block's rows, or if ``closing`` return one row per time with inclusive sums."""
    rows = sort_block(rows, [*group_cols, time])
    is_group_start = is_run_start(rows, group_cols)
    group_ids = np.cumsum(is_group_start) - 1
    is_new_time = is_group_start | is_run_start(rows, [time])
    indices = (
        np.flatnonzero(np.roll(is_new_time, -1))
        if closing
        else np.flatnonzero(is_new_time)[np.cumsum(is_new_time) - 1]
    )
    if offsets is not None:
        group_keys = (
            rows.select(group_cols)
            .filter(is_group_start)
            .append_column("_place", pa.array(group_ids[is_group_start]))
        )
        offsets = group_keys.join(offsets, list(group_cols), use_threads=False).sort_by(
            "_place"
        )
    result = rows.drop_columns([STRETCH, *(f"_own_{name}" for name in names)])
    result = result.take(indices) if closing else result
    for name in names:
        values = rows[f"_own_{name}"].fill_null(0).to_numpy()
        terms = pd.Series(
            values if closing else np.where(is_group_start, 0, np.roll(values, 1))
        )
        sums = (
            terms.groupby(group_ids, sort=False)
            .cumsum(skipna=False)
            .to_numpy()[indices]
        )
        if offsets is not None:
            sums = (
                sums + offsets[f"_{name}"].fill_null(0).to_numpy()[group_ids[indices]]
            )
        result = result.append_column(name, pa.array(sums))
    return result


def _totals_in_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    terms: Mapping[str, Column],
    size: int,
    source: DataFrame,
    keys_of: DataFrame,
    closing: bool,
) -> DataFrame:
    """Compute :func:`totals_as_of`, or :func:`running_totals` if ``closing``, in compressed blocks.

    A hot key's time ranges are assigned to blocks round-robin.
    """
    num_blocks = narrow_block_count(rows.sparkSession, size)
    group_cols = [*keys, STRETCH]
    names = list(terms)
    sum_schema = rows.select(
        *(F.sum(term).alias(name) for name, term in terms.items())
    ).schema
    term_cols = {
        f"_own_{name}": when(isnotnull(time), terms[name]).cast(
            sum_schema[name].dataType
        )
        for name in names
    }
    is_hot = lit(True)
    num_ranges = min(num_blocks, BUCKETS)
    if keys:
        hot_keys = find_block_hot_keys(keys_of, keys, size)
        is_hot = hot_keys.shard_count() > 1
        num_ranges = sum(hot_keys.shards.values())
    range_id = (
        _time_range_id(keys_of, time, is_hot, num_ranges) if num_ranges > 1 else lit(0)
    )
    is_instant = col(STRETCH) % 2 != 0

    def assign_block(df: DataFrame) -> DataFrame:
        block = (
            F.hash(lit(0), *keys).cast("bigint") + expr(f"{STRETCH} div 2") + col(LANE)
        )
        return df.withColumn("block", pmod(block, lit(num_blocks)).cast("int")).drop(
            LANE
        )

    # Closing totals can skip the rows of a single-timestamp range and use its aggregate instead.
    base_schema = rows.select(*keys, time).schema if closing else rows.schema
    salted = _with_range_and_salt(
        rows.withColumns(term_cols).select(*base_schema.names, *term_cols), range_id
    )
    tables = {"rows": assign_block(salted.where(~is_instant) if closing else salted)}
    if num_ranges > 1:
        totals = source.where(is_hot & isnotnull(time)).groupBy(
            *keys, range_id.alias(STRETCH)
        )
        totals = totals.agg(
            F.max(time).alias(time),
            *(F.sum(term).alias(name) for name, term in term_cols.items()),
        )
        preceding = _preceding_rows(Window.partitionBy(*keys).orderBy(STRETCH))
        offsets = totals.withColumns(
            {f"_{name}": F.sum(f"_own_{name}").over(preceding) for name in names}
        )
        salts = sequence(
            lit(0), when(is_instant, 0 if closing else num_blocks - 1).otherwise(0)
        )
        tables["offsets"] = assign_block(offsets.withColumn(LANE, explode(salts)))

    def compute_totals(rows: pa.Table, offsets: pa.Table | None = None) -> pa.Table:
        if closing and offsets is not None:
            instant_totals = offsets.filter(
                offsets[STRETCH].to_numpy() % 2 != 0
            ).select(rows.column_names)
            rows = pa.concat_tables([rows, instant_totals], promote_options="default")
        return _block_totals(rows, offsets, group_cols, time, names, closing)

    return map_narrow_blocks(
        compute_totals, StructType([*base_schema, *sum_schema]), num_blocks, **tables
    )


def totals_as_of(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    terms: Mapping[str, Column],
    source: DataFrame | None = None,
    keys_of: DataFrame | None = None,
    size: int | None = None,
) -> DataFrame:
    """Add a column per term with its sum over rows that have the same non-null keys and a strictly earlier ``time``.

    ``time`` must be finite and fit in a double. Rows with a null time get zero totals and do not contribute to
    other rows. The input is shuffled once. Detecting and aggregating hot keys takes up to three more scans of
    ``rows``, or of ``source``, an optional cheaper DataFrame with the same keys, times and terms. If given,
    ``keys_of`` is used for hot key detection and needs only the key and time columns.

    For narrow numeric rows, pass the row count as ``size`` to shuffle them in compressed blocks.
    """
    source = rows if source is None else source
    keys_of = source if keys_of is None else keys_of
    if size is not None:
        return _totals_in_blocks(
            rows, keys, time, terms, size, source, keys_of, closing=False
        )
    masked_terms = {name: when(isnotnull(time), term) for name, term in terms.items()}
    is_hot, num_ranges = _plan_hot_key_ranges(keys_of, keys)
    df, window_keys, offset_cols = rows, list(keys), dict.fromkeys(terms, 0)
    if num_ranges:
        range_id = _time_range_id(keys_of, time, is_hot, num_ranges)
        df = _with_range_and_salt(rows, range_id)
        window_keys = [*keys, STRETCH, LANE]
        totals = source.where(is_hot).groupBy(*keys, range_id.alias(STRETCH))
        totals = totals.agg(
            *(F.sum(term).alias(name) for name, term in masked_terms.items())
        )
        preceding = _preceding_rows(Window.partitionBy(*keys).orderBy(STRETCH))
        offsets = totals.select(
            *keys,
            STRETCH,
            *(F.sum(name).over(preceding).alias(f"_{name}") for name in terms),
        )
        df = lookup_join(df, materialize(offsets), [*keys, STRETCH])
        offset_cols = {name: zeroifnull(f"_{name}") for name in terms}

    window = Window.partitionBy(*window_keys).orderBy(time)
    same_time_window = window.rangeBetween(Window.currentRow, Window.currentRow)
    cumulative = df.withColumns(
        {
            name: F.sum(term).over(_preceding_rows(window))
            for name, term in masked_terms.items()
        }
    )
    sums = (
        (zeroifnull(first(name).over(same_time_window)) + offset_cols[name]).alias(name)
        for name in terms
    )
    return cumulative.select(*rows.columns, *sums)


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    terms: Mapping[str, Column],
    keys_of: DataFrame | None = None,
    size: int | None = None,
) -> DataFrame:
    """Return one row per distinct key and non-null ``time``, with each term summed up to and including that time.

    Terms must be integers or floats. See :func:`totals_as_of` for ``keys_of`` and ``size``. Omitting ``size``
    triggers a row count.
    """
    keys_of = rows if keys_of is None else keys_of
    valid_rows = rows.dropna(subset=[time])
    size = keys_of.count() if size is None else size
    return _totals_in_blocks(
        valid_rows, keys, time, terms, size, valid_rows, keys_of, closing=True
    )


def join_as_of(
    rows: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    time: str,
    inclusive: bool = False,
    tolerance: float = math.inf,
) -> DataFrame:
    """Left join each row to the latest record in ``states`` with the same keys and an earlier ``time``.

    ``time`` must be finite and fit in a double. With ``inclusive``, equal times also match. States older than
    ``tolerance`` never match, and ties on time resolve to the greatest state. Unmatched rows, including those with
    a null key or time, get nulls. Both sides are unioned and shuffled once, avoiding a range join. Detecting and
    aggregating hot keys takes up to three more scans, so the inputs should be materialized.
    """
    state_cols = [name for name in states.columns if name not in (*keys, time)]
    if duplicate_cols := set(state_cols) & set(rows.columns):
        raise ValueError(f"both sides have the columns {sorted(duplicate_cols)}")
    valid_states = states.dropna(subset=[*keys, time]).select(
        *keys, time, struct(time, *state_cols).alias(STATE)
    )
    combined = rows.unionByName(valid_states, allowMissingColumns=True)
    window_keys = list(keys)
    carried_state = lit(None)
    is_hot, num_ranges = _plan_hot_key_ranges(combined, keys)
    if num_ranges:
        combined = _with_range_and_salt(
            combined, _time_range_id(combined, time, is_hot, num_ranges)
        )
        window_keys = [*keys, STRETCH, LANE]
        last_states = (
            combined.where(is_hot)
            .groupBy(*keys, STRETCH)
            .agg(F.max(STATE).alias(STATE))
        )
        previous_state = F.max(STATE).over(
            _preceding_rows(Window.partitionBy(*keys).orderBy(STRETCH))
        )
        same_time_state = when(lit(inclusive) & (col(STRETCH) % 2 != 0), col(STATE))
        initial_states = last_states.select(
            *keys, STRETCH, coalesce(same_time_state, previous_state).alias("_carried")
        )
        combined = lookup_join(combined, materialize(initial_states), [*keys, STRETCH])
        carried_state = col("_carried")

    window = Window.partitionBy(*window_keys).orderBy(
        time, isnull(STATE) if inclusive else isnotnull(STATE)
    )
    matched = combined.withColumn(
        "_latest", coalesce(F.max(STATE).over(_preceding_rows(window)), carried_state)
    )
    latest = when(col(time) - col("_latest")[time] <= tolerance, col("_latest"))
    return matched.where(isnull(STATE)).select(
        *rows.columns, *(latest[name].alias(name) for name in state_cols)
    )


def _with_gap_count(
    rows: DataFrame, keys: Sequence[str], time: str, gap: float
) -> DataFrame:
    """Add ``_breaks``, the running count of gaps longer than ``gap`` within each window partition."""
    window = Window.partitionBy(*keys).orderBy(time)
    flagged = rows.withColumn("_breaks", col(time) - lag(time).over(window) > gap)
    return flagged.withColumn("_breaks", count_if("_breaks").over(window))


def sessionize(
    rows: DataFrame, key: str, time: str, gap: float, measures: Sequence[Column]
) -> DataFrame:
    """Return one row per session with ``key``, a one-based ``session_no`` and the aggregates in ``measures``.

    A session ends when the numeric ``time`` advances by more than ``gap``, and has no maximum duration. Rows with a
    null key or time are dropped. Regular keys are shuffled once; hot keys are partially aggregated by time range.
    """
    is_hot, num_ranges = _plan_hot_key_ranges(rows, [key])
    valid_rows = rows.dropna(subset=[key, time])

    def aggregate_sessions(df: DataFrame, first_session: Column | int) -> DataFrame:
        return df.groupBy(
            key, (col("_breaks") + first_session).cast("int").alias("session_no")
        ).agg(*measures)

    sessions = aggregate_sessions(
        _with_gap_count(valid_rows.where(~is_hot), [key], time, gap), 1
    )
    if not num_ranges:
        return sessions
    hot_rows = _with_range_and_salt(
        valid_rows.where(is_hot), _time_range_id(valid_rows, time, is_hot, num_ranges)
    )
    hot_rows = materialize(_with_gap_count(hot_rows, [key, STRETCH, LANE], time, gap))
    range_aggs = (
        F.min(time).alias("first"),
        F.max(time).alias("last"),
        F.max("_breaks").alias("breaks"),
    )
    window = Window.partitionBy(key).orderBy(STRETCH)
    is_new_session = coalesce(col("first") - lag("last").over(window) > gap, lit(True))
    first_session = count_if("opens").over(window) + zeroifnull(
        F.sum("breaks").over(_preceding_rows(window))
    )
    offsets = (
        hot_rows.groupBy(key, STRETCH)
        .agg(*range_aggs)
        .withColumn("opens", is_new_session)
    )
    offsets = materialize(
        offsets.select(key, STRETCH, first_session.alias("_first_session"))
    )
    return sessions.unionByName(
        aggregate_sessions(
            lookup_join(hot_rows, offsets, [key, STRETCH]), col("_first_session")
        )
    )


def merge_sessions(
    sessions: DataFrame,
    key: str,
    start: str,
    end: str,
    gap: float,
    measures: Sequence[Column],
) -> DataFrame:
    """Merge sessions computed from separate batches when they overlap or are at most ``gap`` apart.

    The result matches running :func:`sessionize` on the union of the batches. A batch has at most one session per
    key per ``gap`` interval, regardless of the key's row count, so no skew handling is needed.
    """
    window = Window.partitionBy(key).orderBy(start)
    is_new_session = coalesce(
        col(start) - F.max(end).over(_preceding_rows(window)) > gap, lit(True)
    )
    numbered = sessions.withColumn("_opens", is_new_session).withColumn(
        "session_no", count_if("_opens").over(window)
    )
    return numbered.groupBy(key, col("session_no").cast("int").alias("session_no")).agg(
        *measures
    )
