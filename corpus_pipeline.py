"""Pipeline from raw documents to training token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage consumes the previous stage's output. That output is materialized as Parquet, so losing an executor in a
later stage does not recompute earlier ones. The first four stages pass all columns through unchanged, regardless of
their names. No stage truncates text, and empty input produces empty output.

    python corpus_pipeline.py run FOLDER
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from starcast.__main__ import main
from starcast.llm import jobs
from starcast.llm.decontamination import drop_contaminated
from starcast.llm.digests import compute_token_digests
from starcast.llm.mixing import assign_cyclic_weights, mix_sources, word_count
from starcast.llm.simhash import drop_near_duplicates
from starcast.llm.token_files import restore_stored_order, write_token_files
from starcast.llm.tokenizer import read_tokenizer
from starcast.llm.toxicity import drop_toxic
from starcast.sources.scratch import materialize, output_folder, release

# Each shard is tokenized by one task, so even a small mix needs several shards for parallelism. The count is fixed
# because deriving it from the cluster size would change the output order.
MIN_SHARDS = 32


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a lexicon learned from the labels in ``sf_dir``.

    Null and empty texts are kept, and nothing is dropped if there are no toxic labels. Duplicate rows are kept or
    dropped together.
    """
    return drop_toxic(docs, jobs.learn_corpus_lexicon(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash fingerprint, keeping the lowest id (nulls last) in each group of near-duplicates.

    Null and empty texts count as duplicates of each other, as do identical rows.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``sf_dir``.

    Null and empty texts are kept, and nothing is dropped if the benchmark is empty. Duplicate rows are kept or
    dropped together.
    """
    return drop_contaminated(docs, jobs.read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources to their target weights and shuffle the documents into shards.

    Upsampled documents keep their ids. Each shard is one partition in shuffled order, so it is written as one file.
    A null source is treated as a separate source, null text counts as zero words, and rows with a null or duplicate
    id are sampled independently.
    """
    nested_df = docs.select("doc_id", "source", struct("*").alias("document"))
    weights = assign_cyclic_weights(docs, jobs.WEIGHT_CYCLE)
    doc_size = word_count("document.text")
    mixed_df, _ = mix_sources(
        nested_df,
        weights,
        jobs.TOTAL_SHARE,
        jobs.MAX_EPOCHS,
        doc_size,
        min_shards=MIN_SHARDS,
    )
    return mixed_df.sortWithinPartitions("shard", "position").select("document.*")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files in mix order, then read them back and return each document's location and checksum.

    A document's shard and position come from its file and row in the materialized mix, so token file k holds shard k
    in order regardless of how the scan is split. Files are written to a new folder under ``spark.checkpoint.dir``,
    whose name is logged. Every row is written, including duplicates and null ids; null or empty text is encoded as
    just the end token.
    """
    output_dir = output_folder(spark, None, "token-files")
    sharded_df = restore_stored_order(docs)
    files = write_token_files(
        sharded_df,
        output_dir,
        read_tokenizer(),
        jobs.END_ID,
        sort_by_id=False,
        metadata=["source"],
    )
    return compute_token_digests(files)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_to_weights),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return a manifest of the token files' contents."""
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_df = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_df)
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
