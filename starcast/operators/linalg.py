"""Products of the sparse user-item matrix with tall-and-skinny matrices. Only small square results are collected."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, collect_list, expr

from starcast.functions.batches import factorize, lengths_to_offsets, sort_with_indices
from starcast.functions.ratings import USER_ITEM_KEY
from starcast.functions.vectors import to_matrix, as_vectors
from starcast.operators import blocks
from starcast.operators.skew import SHARD, find_hot_keys, spread, sum_vectors
from starcast.sources.scratch import materialize, release

ITEM_VECTOR_SCHEMA = "item_id bigint, vector array<double>"


class RatingMatrix:
    """A sparse matrix of ``user_id, item_id, value`` rows, prepared for repeated multiplication.

    Inside a ``with`` block the entries are cached twice, partitioned by item and by user with hot keys salted,
    so a multiplication shuffles only the vectors. Vectors are DataFrames with an id and a ``vector`` column.
    """

    def __init__(self, entries: DataFrame):
        self._hot = {}
        self._join_keys = {}
        self._entries = {}
        for key in USER_ITEM_KEY:
            hot_keys = self._hot[key] = find_hot_keys(entries, [key])
            join_keys = self._join_keys[key] = [key, SHARD] if hot_keys else [key]
            self._entries[key] = spread(
                hot_keys.scatter(entries) if hot_keys else entries, *join_keys
            ).sortWithinPartitions(*join_keys)

    def __enter__(self) -> "RatingMatrix":
        for entries in self._entries.values():
            entries.persist()
        return self

    def __exit__(self, *exc_info) -> None:
        for entries in self._entries.values():
            entries.unpersist()

    def times(self, item_vectors: DataFrame, length: int) -> DataFrame:
        """Return, for each user, the sum of their item vectors weighted by the matrix entries."""
        return self._multiply(item_vectors, "item_id", "user_id", length)

    def transposed_times(self, user_vectors: DataFrame, length: int) -> DataFrame:
        """Return, for each item, the sum of its user vectors weighted by the matrix entries."""
        return self._multiply(user_vectors, "user_id", "item_id", length)

    def _multiply(
        self, vectors: DataFrame, source_key: str, target_key: str, length: int
    ) -> DataFrame:
        hot_keys = self._hot[source_key]
        vectors = vectors.select(source_key, "vector")
        joined_df = self._entries[source_key].join(
            hot_keys.replicate(vectors) if hot_keys else vectors,
            self._join_keys[source_key],
        )
        sums_sql = ", ".join(f"sum(value * vector[{k}])" for k in range(length))
        return joined_df.groupBy(target_key).agg(expr(f"array({sums_sql}) AS vector"))


@dataclass(frozen=True)
class VectorCodec:
    """Encoding of item vectors: ``length`` values are shuffled each way, and expand to ``width`` for multiplication.

    The base class is the identity encoding. In subclasses, ``contract`` must be linear in the products.
    """

    length: int
    width: int

    def expand(self, encoded: np.ndarray) -> np.ndarray:
        """Decode the shuffled values into the vectors to multiply."""
        return encoded

    def contract(self, vectors: np.ndarray, products: np.ndarray) -> np.ndarray:
        """Reduce each item's product to its ``length`` output values."""
        return products


def _index_by_user(block: int, entries: pa.Table) -> Iterator[pa.Table]:
    """Serialize a block's entries sorted by user, each with its item's block-local index."""
    user_indices, item_indices = (factorize(entries[key])[1] for key in USER_ITEM_KEY)
    order = sort_with_indices(user_indices)[1]
    sorted_entries = pa.table(
        {"place": item_indices[order], "value": entries["value"].to_numpy()[order]}
    )
    payloads = blocks.serialize_tables(
        block,
        entries=sorted_entries,
        users=pa.table({"count": np.bincount(user_indices)}),
    )
    return (payloads.slice(row, 1) for row in range(len(payloads)))


class ItemProducts:
    """The operator ``transpose(A) A`` for materialized ``user_id, item_id, value`` rows. Use as a context manager.

    The entries are cached in blocks of users. Each block computes both products locally, so user vectors are never
    shuffled, and an item vector is shuffled only once to and from each block. Hot users are instead split across
    tasks by a :class:`RatingMatrix`.
    """

    def __init__(self, entries: DataFrame):
        hot_keys = find_hot_keys(entries, ["user_id"])
        is_hot = hot_keys.shard_count() > 1
        self._blocks = blocks.block_count(entries.sparkSession, entries.count())
        self._heavy = RatingMatrix(entries.filter(is_hot)) if hot_keys else None
        self._rows = entries.filter(~is_hot).withColumn(
            "block", blocks.block_id_for_key("user_id", self._blocks)
        )
        index_df = blocks.map_blocks(
            _index_by_user, blocks.PAYLOAD_SCHEMA, self._blocks, entries=self._rows
        )
        self._index = blocks.partition_by_block(index_df, self._blocks)
        self._held = ExitStack()

    def __enter__(self) -> "ItemProducts":
        item_blocks_df = self._rows.select("item_id", "block").distinct()
        self._routes = materialize(
            item_blocks_df.groupBy("item_id").agg(collect_list("block").alias("blocks"))
        )
        self._held.callback(release, self._routes)
        self._held.callback(self._index.persist().unpersist)
        if self._heavy:
            self._held.enter_context(self._heavy)
        return self

    def __exit__(self, *exc_info) -> None:
        self._held.close()

    def times(self, vectors: DataFrame, codec: VectorCodec) -> DataFrame:
        """Multiply by ``item_id, vector`` rows, which must cover every item in the matrix. Returns the same columns."""

        def multiply_block(index: pa.Table, payloads: pa.Table) -> pa.Table:
            encoded = blocks.unpack(payloads, "vectors").sort_by("item_id")
            (item_indices, values), (counts,) = (
                blocks.deserialize_columns(index, name) for name in ("entries", "users")
            )
            factors = codec.expand(to_matrix(encoded["vector"], codec.length))
            user_offsets = lengths_to_offsets(counts)[:-1]
            products = np.empty_like(factors)
            item_indices = item_indices.astype(np.intp)
            for k, column in enumerate(factors.T):
                user_sums = np.add.reduceat(
                    np.ascontiguousarray(column)[item_indices] * values, user_offsets
                )
                products[:, k] = np.bincount(
                    item_indices, np.repeat(user_sums, counts) * values
                )
            result = {
                "item_id": encoded["item_id"],
                "vector": as_vectors(codec.contract(factors, products)),
            }
            return blocks.rechunk_table(pa.table(result))

        vectors = vectors.selectExpr("bigint(item_id)", "vector")
        routed_df = vectors.join(self._routes, "item_id").selectExpr(
            "item_id", "vector", "explode(blocks) AS block"
        )
        grouped_payloads = blocks.partition_by_block(
            blocks.serialize_rows(routed_df, "vectors"), self._blocks
        ).groupBy("block")
        partials_df = (
            self._index.groupBy("block")
            .cogroup(grouped_payloads)
            .applyInArrow(multiply_block, ITEM_VECTOR_SCHEMA)
        )
        if self._heavy:
            partials_df = partials_df.unionByName(self._heavy_terms(vectors, codec))
        sums_sql = ", ".join(f"sum(vector[{k}])" for k in range(codec.length))
        return (
            partials_df.repartition("item_id")
            .groupBy("item_id")
            .agg(expr(f"array({sums_sql}) AS vector"))
        )

    def _heavy_terms(self, vectors: DataFrame, codec: VectorCodec) -> DataFrame:
        @arrow_udf("array<double>")
        def expand_vectors(encoded: pa.Array) -> pa.Array:
            return as_vectors(codec.expand(to_matrix(encoded, codec.length)))

        @arrow_udf("array<double>")
        def contract_products(encoded: pa.Array, products: pa.Array) -> pa.Array:
            factors = codec.expand(to_matrix(encoded, codec.length))
            return as_vectors(codec.contract(factors, to_matrix(products, codec.width)))

        user_vectors = self._heavy.times(
            vectors.withColumn("vector", expand_vectors("vector")), codec.width
        )
        joined_df = (
            self._heavy.transposed_times(user_vectors, codec.width)
            .toDF("item_id", "product")
            .join(vectors, "item_id")
        )
        return joined_df.select(
            "item_id", contract_products("vector", "product").alias("vector")
        )


def accumulate(
    df: DataFrame,
    shape: Sequence[int],
    add_batch: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Aggregate ``df`` into a fixed-size array. ``add_batch`` adds each record batch to a partial sum in place."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            add_batch(total, batch)
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": total.ravel()[nonzero_indices]}
        )

    partials_df = df.mapInArrow(sum_partition, "cell bigint, value double")
    cell_sums = partials_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(shape)
    result.flat[cell_sums["cell"].to_numpy()] = cell_sums["value"].to_numpy()
    return result


def gram_matrix(df: DataFrame, vector: Column, length: int) -> np.ndarray:
    """Compute the ``length`` by ``length`` Gram matrix: the sum of each vector's outer product with itself."""

    def add_outer_products(total: np.ndarray, batch: pa.RecordBatch) -> None:
        block = to_matrix(batch[0], length)
        total += block.T @ block

    return accumulate(
        df.select(vector.alias("vector")), (length, length), add_outer_products
    )


def project(vector: Column, basis: np.ndarray) -> Column:
    """Multiply each row's vector by the small local matrix ``basis``."""

    @arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        return as_vectors(to_matrix(vectors, len(basis)) @ basis)

    return multiply(vector)


def normal_equations(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    target: str,
    keys_of: DataFrame | None = None,
) -> DataFrame:
    """Compute ``n`` and the least-squares sums per key. Features and target are SQL expressions; nulls count as 0.

    ``triangle`` is the lower triangle of the features' Gram matrix in row-major order, and ``moments`` holds the
    summed products of each feature with the target.
    """
    terms = [
        f"coalesce({term}, 0D) AS x{i}" for i, term in enumerate([*features, target])
    ]
    products = [[f"x{i} * x{j}" for j in range(i + 1)] for i in range(len(terms))]
    sums = {"triangle": list(chain(*products[:-1])), "moments": products[-1][:-1]}
    return sum_vectors(df.selectExpr(key, *terms), [key], sums, keys_of)
