"""Per-user genre totals, aggregated and joined within user blocks to avoid shuffling each rating once per genre.

The ``genres`` column holds a movie's genres as a ``|``-delimited string, or null if it has none.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull
from pyspark.sql.types import StructType

from starcast.functions.batches import (
    to_list_array,
    factorize,
    find_runs,
    sort_with_indices,
)
from starcast.operators.narrow_blocks import (
    find_block_hot_keys,
    map_narrow_blocks,
    narrow_block_count,
)
from starcast.operators.skew import SHARD


def _assign_blocks(sharded: DataFrame, num_blocks: int) -> DataFrame:
    return sharded.withColumn(
        "block", expr(f"pmod(hash(bigint(user_id), {SHARD}), {num_blocks})")
    ).drop(SHARD)


def _flatten_genres(rows: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened genres of all rows and the parent row index of each."""
    genre_lists = pc.split_pattern(rows["genres"].combine_chunks(), "|")
    return genre_lists.flatten(), genre_lists.value_parent_indices().to_numpy()


def genre_totals(pairs: DataFrame, mu: float) -> DataFrame:
    """Aggregate materialized pairs into ``user_id, genre, n_movies, genre_surplus`` (sum of ``rating - mu - b_i``)."""

    def aggregate_block(rows: pa.Table) -> pa.Table:
        (user_ids, user_codes), (genres, row_indices) = factorize(
            rows["user_id"]
        ), _flatten_genres(rows)
        encoded = genres.dictionary_encode()
        residuals = rows["rating"].to_numpy() - mu - rows["b_i"].to_numpy()
        keys, order = sort_with_indices(
            user_codes[row_indices].astype(np.int64) * len(encoded.dictionary)
            + encoded.indices.to_numpy()
        )
        run_starts, counts = find_runs(keys)
        user_indices, genre_indices = np.divmod(
            keys[run_starts], len(encoded.dictionary)
        )
        totals = {
            "n_movies": counts,
            "genre_surplus": np.add.reduceat(residuals[row_indices[order]], run_starts),
        }
        return pa.table(
            {
                "user_id": user_ids[user_indices],
                "genre": encoded.dictionary.take(genre_indices),
                **totals,
            }
        )

    row_count = pairs.count()
    num_blocks = narrow_block_count(pairs.sparkSession, row_count)
    hot_keys = find_block_hot_keys(pairs, ["user_id"], row_count)
    rows = hot_keys.scatter(pairs.filter(isnotnull("genres"))).select(
        "user_id", "rating", "b_i", "genres", SHARD
    )
    fields = [
        rows.schema["user_id"],
        *StructType.fromDDL("genre string, n_movies bigint, genre_surplus double"),
    ]
    block_totals = map_narrow_blocks(
        aggregate_block,
        StructType(fields),
        num_blocks,
        rows=_assign_blocks(rows, num_blocks),
    )
    if not hot_keys:
        return block_totals
    is_hot = hot_keys.shard_count() > 1
    agg_exprs = (F.sum(name).alias(name) for name in ("n_movies", "genre_surplus"))
    return block_totals.filter(~is_hot).unionByName(
        block_totals.filter(is_hot).groupBy("user_id", "genre").agg(*agg_exprs)
    )


def _lookup_genre_totals(rows: pa.Table, users: pa.Table, totals: pa.Table) -> pa.Table:
    user_ids = users["user_id"].combine_chunks()
    genre_names = pc.unique(totals["genre"])

    def encode_keys(
        user_indices: pa.ChunkedArray, genres: pa.Array | pa.ChunkedArray
    ) -> pa.ChunkedArray:
        return pc.add(
            pc.multiply(user_indices.cast(pa.int64()), len(genre_names)),
            pc.index_in(genres, genre_names),
        )

    user_codes, (genres, row_indices) = pc.index_in(
        rows["user_id"], user_ids
    ), _flatten_genres(rows)
    lookup_keys = encode_keys(
        pc.index_in(totals["user_id"], user_ids), totals["genre"]
    ).combine_chunks()
    matched = totals.select(["n_movies", "genre_surplus"]).take(
        pc.index_in(encode_keys(user_codes.take(row_indices), genres), lookup_keys)
    )
    entries = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in matched.columns], matched.column_names
    )
    for name in ("n_u", "b_u"):
        rows = rows.append_column(name, users[name].take(user_codes))
    return rows.drop_columns("genres").append_column(
        "totals", to_list_array(entries, row_indices, len(rows))
    )


def with_genre_totals(
    rows: DataFrame, users: DataFrame, totals: DataFrame, keys_of: DataFrame
) -> DataFrame:
    """Add ``n_u, b_u`` from ``users`` and replace ``genres`` with the user's per-genre ``totals``, null if unmatched.

    ``keys_of`` is a materialized table with every row's ``user_id``. Hot users are salted across several blocks.
    """
    row_count = keys_of.count() + totals.count() + users.count()
    num_blocks = narrow_block_count(rows.sparkSession, row_count)
    hot_keys = find_block_hot_keys(keys_of, ["user_id"], row_count)
    users = users.select("user_id", "n_u", "b_u")
    tables = {
        "rows": hot_keys.scatter(rows),
        "users": hot_keys.replicate(users),
        "totals": hot_keys.replicate(totals),
    }
    added_fields = StructType.fromDDL(
        "n_u bigint, b_u double, totals array<struct<n_movies: bigint, genre_surplus: double>>"
    )
    block_inputs = {
        name: _assign_blocks(table, num_blocks) for name, table in tables.items()
    }
    return map_narrow_blocks(
        _lookup_genre_totals,
        StructType([*rows.drop("genres").schema, *added_fields]),
        num_blocks,
        **block_inputs,
    )
