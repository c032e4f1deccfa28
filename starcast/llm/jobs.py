"""Corpus jobs. Each job applies one operator to full tables in a data directory and reports on every row.

The tables are ``documents`` (doc_id, text, source), ``benchmark`` (item_id, text), ``labels`` (doc_id, toxic),
``embeddings`` (vec_id, embedding), ``conversations`` (conv_id, turn, role, text) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    crc32,
    equal_null,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    sort_array,
)

from starcast.llm import (
    embeddings,
    lexical_search,
    merkle,
    packing,
    repeated_passages,
    simhash,
)
from starcast.llm.chat import format_conversations
from starcast.llm.columns import nulls_last_key
from starcast.llm.decontamination import WINDOW_WORDS, find_contamination
from starcast.llm.digests import (
    compute_conversation_digests,
    ids_crc32,
    compute_token_digests,
)
from starcast.llm.mixing import assign_cyclic_weights, mix_sources, word_count
from starcast.llm.texts import limit_batch_bytes
from starcast.llm.token_counts import length_histogram
from starcast.llm.token_files import write_token_files
from starcast.llm.tokenizer import read_tokenizer
from starcast.llm.toxicity import (
    TOXICITY_THRESHOLD,
    Lexicon,
    learn_lexicon,
    score_toxicity,
)
from starcast.llm.url_filter import ALLOW, BLOCK, classify_urls
from starcast.operators.skew import lookup_join
from starcast.sources.scratch import materialize, output_folder
from starcast.sources.tables import small_table

__all__ = [
    "contamination_report",
    "source_mix_report",
    "simhash_duplicates",
    "embedding_duplicates",
    "toxicity_scores",
    "chat_format_report",
    "export_token_files",
    "token_length_histogram",
    "deduplicate_passages",
    "url_verdicts",
    "dataset_manifest",
    "verify_documents",
    "packing_plan",
    "packed_sequences",
    "search_documents",
]

# Source mixing: weights assigned round-robin, output size relative to the corpus, and maximum epochs per source.
WEIGHT_CYCLE = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2.0

# End-of-document token ids for token files and packed sequences, respectively.
END_ID = 2
SEPARATOR_ID = 0

SEARCH_RESULTS = 50

# URL filter rules as (host, path, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, including any extra columns, and limit the session's batch size to handle long texts."""
    limit_batch_bytes(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set, which is excluded from training to measure accuracy."""
    return equal_null(crc32(col("doc_id").cast("string")) % 5, lit(0))


def learn_corpus_lexicon(docs: DataFrame, data_dir: str) -> Lexicon:
    """Learn a toxicity lexicon from ``docs`` and the labels in ``data_dir``, excluding the holdout set."""
    return learn_lexicon(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out()),
    )


def contamination_report(
    spark: SparkSession, data_dir: str, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Report each document's number of words that overlap benchmark items, with a digest of the matched item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(
        docs.select("doc_id", "text"), benchmark, window_words
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def source_mix_report(
    spark: SparkSession,
    data_dir: str,
    total_share: float = TOTAL_SHARE,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 1,
) -> DataFrame:
    """Mix the sources and report the number of words sampled from each document, along with its source's target."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count().alias("size")
    )
    keyed_df = materialize(docs.withColumn("key", monotonically_increasing_id()))
    weights = assign_cyclic_weights(keyed_df, WEIGHT_CYCLE)
    mix, targets = mix_sources(
        keyed_df, weights, total_share, max_epochs, col("size"), seed=seed
    )
    usage = mix.groupBy("key").agg(
        F.sum("size").alias("taken"), sort_array(collect_list("shard")).alias("shards")
    )
    join_inputs = (
        df.withColumn("source", nulls_last_key("source")) for df in (keyed_df, targets)
    )
    report = (
        lookup_join(*join_inputs, "source")
        .join(usage, "key", "left")
        .fillna(0, "taken")
    )
    return report.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "nvl(shards, array()) AS shards",
    )


def simhash_duplicates(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id among its direct or transitive near-duplicates."""
    groups = simhash.group_by_simhash(
        read_corpus_table(spark, data_dir, "documents"), shingle_words, max_distance
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def embedding_duplicates(
    spark: SparkSession,
    data_dir: str,
    min_cosine: float = embeddings.MIN_COSINE,
    recall: float = embeddings.RECALL,
) -> DataFrame:
    """Cluster embeddings by cosine similarity, count each one's links, and flag one per cluster to keep."""
    return embeddings.group_by_embedding(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine, recall
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a lexicon from the 80% training split of the labels and use it to score every document."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    scored = score_toxicity(docs, learn_corpus_lexicon(docs, data_dir))
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "terms",
    )


def chat_format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations and return digests of the turns and loss masks read back from the output."""
    return compute_conversation_digests(
        format_conversations(read_corpus_table(spark, data_dir, "conversations"))
    )


def export_token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Write the documents to token files in id order, then read back each document's location and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    folder = output_folder(spark, output_dir, "token-files")
    return compute_token_digests(
        write_token_files(docs, folder, read_tokenizer(tokenizer_file), end_id)
    )


def token_length_histogram(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Count documents by token length, and report how much of the corpus a context limit of each length retains."""
    return length_histogram(
        read_corpus_table(spark, data_dir, "documents"), read_tokenizer(tokenizer_file)
    )


def deduplicate_passages(
    spark: SparkSession,
    data_dir: str,
    unit: str = "line",
    min_words: int = repeated_passages.MIN_PASSAGE_WORDS,
    sentences: bool = True,
    windows: bool = True,
) -> DataFrame:
    """Remove all but the first occurrence of each repeated passage, and return every text with what was removed."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeated_passages(
        docs, unit, min_words, sentences=sentences, windows=windows
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, links_table: str | None = None
) -> DataFrame:
    """Allow or block each page by the longest matching URL rule, falling back to its host's links.

    ``links_table`` is the path to a Parquet table of ``source, target`` hosts that supplements the pages' own links.
    """
    links = spark.read.parquet(links_table) if links_table else None
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    rules = small_table(spark, URL_RULES, "host string, path string, verdict string")
    return classify_urls(pages, rules, links=links).drop("url", "html")


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Merkle tree over all documents and return each one's leaf hash, source subroot and inclusion proof."""
    return merkle.build_merkle_manifest(read_corpus_table(spark, data_dir, "documents"))


def verify_documents(
    spark: SparkSession, data_dir: str, manifest_dir: str, root: str
) -> DataFrame:
    """Use a saved manifest to verify that each document is an unmodified member of the dataset with this ``root``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return merkle.verify_rows(docs, spark.read.parquet(manifest_dir), root).select(
        "doc_id", "verified"
    )


def packing_plan(
    spark: SparkSession,
    data_dir: str,
    capacity: int = packing.SEQUENCE_TOKENS,
    tokenizer_file: str | None = None,
    end_id: int = SEPARATOR_ID,
) -> DataFrame:
    """Pack the documents into as few sequences as possible, and list each piece's checksum, sequence and offset."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = packing.tokenize_into_pieces(
        docs, read_tokenizer(tokenizer_file), end_id, capacity
    )
    return packing.pack_pieces(
        pieces.select("doc_id", "piece", "start", "length", ids_crc32("tokens")),
        capacity,
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    capacity: int = packing.SEQUENCE_TOKENS,
    tokenizer_file: str | None = None,
    end_id: int = SEPARATOR_ID,
) -> DataFrame:
    """Pack the documents into as few sequences as possible, and return each sequence's tokens and doc boundaries."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = packing.tokenize_into_pieces(
        docs, read_tokenizer(tokenizer_file), end_id, capacity
    )
    return packing.assemble_sequences(packing.pack_pieces(pieces, capacity))


def search_documents(
    spark: SparkSession, data_dir: str, k: int = SEARCH_RESULTS
) -> DataFrame:
    """Index all documents and rank them by BM25 for each benchmark item, to find the item's likely sources."""
    index = materialize(
        lexical_search.build_index(read_corpus_table(spark, data_dir, "documents"))
    )
    return lexical_search.search(
        index, read_corpus_table(spark, data_dir, "benchmark"), k
    )
