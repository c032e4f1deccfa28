"""Exact token counts for a corpus, and truncation statistics for any context limit.

The corpus is tokenized once and aggregated into a histogram of document lengths. All other statistics are derived
from suffix sums over it. The histogram is small: ``d`` distinct lengths require at least ``d * (d - 1) / 2`` tokens.
"""

from collections.abc import Iterator, Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, count, desc, explode, expr, lit

from starcast.llm.columns import text_or_empty
from starcast.llm.texts import iter_text_slices
from starcast.llm.tokenizer import ENCODE_BYTES, Encoder
from starcast.operators.ordering import add_prefix_sums
from starcast.sources.scratch import materialize_with_metrics


def token_count(text: Column | str, tokenizer_json: str) -> Column:
    """Return the number of tokens in a text, given a tokenizer's JSON definition."""

    @arrow_udf("bigint")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(tokenizer_json)
        for texts in batches:
            lengths = [
                encoder.encode(text_slice).value_lengths()
                for text_slice in iter_text_slices(texts, ENCODE_BYTES)
            ]
            yield pa.concat_arrays(lengths).cast(pa.int64())

    return count_tokens_udf(text_or_empty(text))


def length_histogram(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Return one row per distinct token count ``n_tokens`` of ``text``, with its document count ``n_docs``.

    ``docs_longer`` and ``tokens_longer`` are totals over all longer documents. ``truncated_tokens`` is the corpus
    size after truncating documents to this length, and ``share_within`` is the fraction of documents that fit without
    truncation. Every row includes the corpus-wide ``total_docs`` and ``total_tokens``.

    Null and empty texts have length 0, long texts are encoded in full, and duplicate rows are each counted. Empty
    input produces no rows, and other columns are ignored.
    """
    lengths = docs.select(token_count("text", tokenizer_json).alias("n_tokens"))
    counts = lengths.groupBy("n_tokens").agg(count("*").alias("n_docs"))
    bin_tokens = expr("n_tokens * n_docs")
    counts, totals = materialize_with_metrics(
        counts, docs=F.sum("n_docs"), tokens=F.sum(bin_tokens)
    )
    return (
        add_prefix_sums(
            counts,
            [desc("n_tokens")],
            {"docs_longer": col("n_docs"), "tokens_longer": bin_tokens},
        )
        .withColumns(
            {
                f"total_{name}": lit(totals[name]).cast("bigint")
                for name in ("docs", "tokens")
            }
        )
        .withColumn(
            "truncated_tokens",
            expr("total_tokens - tokens_longer + n_tokens * docs_longer"),
        )
        .withColumn("share_within", expr("(total_docs - docs_longer) / total_docs"))
    )


def truncation_report(histogram: DataFrame, context_limits: Sequence[int]) -> DataFrame:
    """Compute ``context_limit, docs_cut, tokens_kept, tokens_cut`` for each limit from a :func:`length_histogram`.

    Duplicate limits produce a single row. The histogram of an empty corpus produces no rows.
    """
    with_limits = histogram.withColumn(
        "context_limit", explode(lit(list(context_limits)).cast("array<bigint>"))
    )
    over_limit = with_limits.groupBy("context_limit", "total_tokens").agg(
        expr("max(if(n_tokens > context_limit, docs_longer + n_docs, 0)) AS docs_cut"),
        expr(
            "max(if(n_tokens > context_limit, tokens_longer + n_tokens * n_docs, 0)) AS tokens"
        ),
    )
    report = over_limit.withColumn(
        "tokens_cut", expr("tokens - docs_cut * context_limit")
    )
    return report.selectExpr(
        "context_limit",
        "docs_cut",
        "total_tokens - tokens_cut AS tokens_kept",
        "tokens_cut",
    )


def length_quantiles(histogram: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """Return ``share, n_tokens``: for each quantile, the smallest length that covers that fraction of the documents.

    Duplicate quantiles produce a single row. The histogram of an empty corpus produces no rows.
    """
    decimal_quantiles = array(*(lit(Decimal(str(quantile))) for quantile in quantiles))
    candidates = histogram.withColumn("share", explode(decimal_quantiles)).filter(
        "total_docs - docs_longer >= share * total_docs"
    )
    return candidates.groupBy(col("share").cast("double").alias("share")).agg(
        F.min("n_tokens").alias("n_tokens")
    )
