import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, spark_partition_id

from starcast.llm import mixing
from starcast.llm.hypergeometric import (
    allocate_shard_quotas,
    sample_hypergeometric,
    sample_multivariate_hypergeometric,
)
from starcast.llm.jobs import source_mix_report
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, records, stored, table
from tests.support import to_pandas, get_physical_plan, rows_of

SOURCED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def source_sizes(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    return sizes


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    uncapped_weights, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        words_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        capped = {
            source: 2 * sizes[source]
            for source, w in uncapped_weights.items()
            if words_per_weight * w > 2 * sizes[source]
        }
        if not capped:
            return targets | {
                source: words_per_weight * weight
                for source, weight in uncapped_weights.items()
            }
        targets |= capped
        uncapped_weights = {
            source: weight
            for source, weight in uncapped_weights.items()
            if source not in capped
        }


def skewed_rows():
    sources = ["big"] * 8 + ["B", "a", "é", "😀", "\uffff", None, None]
    rows = [
        (i, "word " * (1 + i * 7 % 40), sources[i % len(sources)]) for i in range(3000)
    ]
    edge_case_rows = [(5000 + i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        *edge_case_rows,
        *[(7, "the same row " * 7, "big")] * 1500,
        (None, "no id", "a"),
        (9000, None, "wordless"),
    ]


def run_mix(spark, partitions):
    docs_df = table(spark, skewed_rows(), SOURCED_DOCS_SCHEMA, partitions)
    return mixing.mix_sources(
        docs_df,
        mixing.assign_cyclic_weights(docs_df, (5, 2, 1)),
        1.5,
        shard_words=30_000,
    )


def test_mix_meets_targets_with_balanced_shards_regardless_of_partitioning(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(mixing, "BLOCK_DOCS", 4)
    mix_df, targets_df = run_mix(spark, 3)
    expected = reference_targets(source_sizes(skewed_rows()))
    assert {row.source: row.target for row in targets_df.collect()} == pytest.approx(
        expected
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(mix_df)
    )

    mix_pdf = to_pandas(mix_df.withColumn("partition", spark_partition_id()))
    sampled_sizes = source_sizes(rows_of(mix_df.select("doc_id", "text", "source")))
    assert all(
        abs(sampled_sizes[source] - target) <= 40 for source, target in expected.items()
    )
    assert (
        mix_pdf.epoch.max() == 1
        and not mix_pdf[mix_pdf.doc_id != 7].duplicated(["doc_id", "epoch"]).any()
    )
    assert (mix_pdf.shard == mix_pdf.partition).all() and mix_pdf.shard.nunique() == 5
    for _, shard in mix_pdf.groupby("shard"):
        assert shard.position.tolist() == list(range(len(shard)))
        assert len(shard) == pytest.approx(len(mix_pdf) / 5, rel=0.15)
        first_half = shard[: len(shard) // 2]
        assert (first_half.source == "big").mean() == pytest.approx(
            (mix_pdf.source == "big").mean(), abs=0.1
        )
    assert rows_of(run_mix(spark, 5)[0]) == rows_of(mix_df)


def test_excludes_unweighted_sources_and_preserves_extra_columns(spark):
    rows = [(i, "a b", "xyzw"[i % 4], "mine", i) for i in range(40)]
    weights_df = table(
        spark, [("x", 1.0), ("y", 0.0), ("z", None), ("absent", 9.0)], WEIGHTS_SCHEMA
    )
    mix_df, _ = mixing.mix_sources(
        table(spark, rows, f"{SOURCED_DOCS_SCHEMA}, lot string, shard int"),
        weights_df,
        max_epochs=3,
    )
    assert mix_df.columns == [
        "doc_id",
        "text",
        "source",
        "lot",
        "epoch",
        "shard",
        "position",
    ]
    assert Counter(row[:4] for row in mix_df.collect()) == {
        row[:4]: 3 for row in rows if row[2] == "x"
    }


def test_empty_table(spark):
    docs_df = table(spark, [], SOURCED_DOCS_SCHEMA)
    assert [
        df.collect()
        for df in mixing.mix_sources(
            docs_df, mixing.assign_cyclic_weights(docs_df, (1,))
        )
    ] == [[], []]


def test_report_matches_reference_targets(spark, data_dir):
    docs = {
        row["doc_id"]: (row["doc_id"], row["text"], row["source"])
        for row in stored(data_dir, "documents")
    }
    sizes = source_sizes(docs.values())
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    targets = reference_targets(sizes)
    report = records(source_mix_report(spark, data_dir))
    assert len(report) == len(docs)
    for row in report:
        _, text, source = docs[row["doc_id"]]
        assert (row["size"], row["source_size"]) == (count_words(text), sizes[source])
        assert row["target"] == pytest.approx(targets[source]) and row["taken"] in (
            0,
            row["size"],
            2 * row["size"],
        )
        sampled_sizes[source] += row["taken"]
        max_doc_sizes[source] = max(max_doc_sizes[source], row["size"])
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    sample_col = sample_multivariate_hypergeometric(
        expr("array(5L, 3L, 2L)"), expr("10L"), expr("4L"), col("id")
    )
    outcome_counts = spark.range(20_000).groupBy(sample_col).count().collect()
    assert len(outcome_counts) == 11
    for outcome, count in outcome_counts:
        assert count / 20_000 == pytest.approx(
            math.prod(map(math.comb, (5, 3, 2), outcome)) / math.comb(10, 4), abs=0.01
        )


def test_samples_from_large_population_have_expected_mean_and_stddev(spark):
    samples_df = spark.range(400).select(
        sample_hypergeometric(
            *map(expr, ("8000000L", "2000000L", "4000000L", "id"))
        ).alias("x")
    )
    mean, stddev = samples_df.agg(avg("x"), F.stddev("x")).first()
    assert mean == pytest.approx(1_000_000, abs=120) and stddev == pytest.approx(
        math.sqrt(375_000), rel=0.15
    )


def test_allocation_assigns_each_block_once_and_balances_shards(spark):
    quotas = {1: 700, 2: 290, 3: 1, 4: 9}
    ranges = allocate_shard_quotas(
        table(spark, quotas.items(), "colour bigint, n bigint"), 1000, 77, seed=3
    ).collect()
    assignments = [
        (row.colour, block, row.shard)
        for row in ranges
        for block in range(row.first, row.first + row.n)
    ]
    assert sorted(assignment[:2] for assignment in assignments) == [
        (category, k) for category, n in quotas.items() for k in range(n)
    ]
    shard_sizes = Counter(assignment[2] for assignment in assignments)
    assert set(shard_sizes) == set(range(77)) and set(shard_sizes.values()) == {12, 13}
