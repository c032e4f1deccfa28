"""Synthetic text generators and shared reference implementations for the corpus tests."""

import random
import re

import pyarrow.parquet as pq

from starcast.sources.scratch import materialize
from starcast.sources.tables import small_table

DOCS_SCHEMA = "doc_id bigint, text string"

# Synthetic edge cases: null, blank, unusual whitespace, non-Latin scripts and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "one",
    "Ünï ÇÖDE ß İ 漢字 😀 e\u0301\u00a0x",
    "a\x00b\x0bc\x1cd\r\ne",
    "x" * 30_000,
]


def random_text(seed, n_words):
    """Generate a text of random words. Different seeds produce unrelated texts."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 11)))
        for _ in range(n_words)
    )


def make_near_duplicate(text, seed, n_edits=1):
    """Return a near-duplicate of the text by replacing a random word ``n_edits`` times."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = random_text(rng.random(), 1)
    return " ".join(words)


def table(spark, rows, schema=DOCS_SCHEMA, partitions=3):
    """Materialize the rows as a DataFrame backed by multiple files."""
    return materialize(small_table(spark, rows, schema).repartition(partitions))


def records(result):
    return result.toArrow().to_pylist()


def stored(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def lower_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def connected_components(adjacency):
    """Label each node of a boolean adjacency matrix with the lowest index in its connected component."""
    labels = [None] * len(adjacency)
    for root in range(len(adjacency)):
        frontier = [root]
        while frontier:
            node = frontier.pop()
            if labels[node] is None:
                labels[node] = root
                frontier.extend(adjacency[node].nonzero()[0])
    return labels
