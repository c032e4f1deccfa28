"""Score documents for toxicity with a weighted lexicon, and train such a lexicon on labelled documents.

A score is the sigmoid of a bias plus the summed weights of a text's matches per hundred words. Every score can
therefore be traced to its matched terms, and a lexicon can be inspected and edited by hand.
"""

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    broadcast,
    col,
    concat,
    explode,
    explode_outer,
    expr,
    left,
    lit,
    rtrim,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from starcast.llm.columns import pack_rows, text_or_empty, unpack_rows
from starcast.llm.lexicon import STEM_WILDCARD, Match, Matcher, fold, word_count
from starcast.llm.texts import iter_text_slices
from starcast.sources.scratch import materialize, release

TOXICITY_THRESHOLD = 0.5
# Smoothing term added to every word count, to limit the impact of a single match in a very short text.
LENGTH_PRIOR = 100

MAX_EXAMPLES = 30_000

# A candidate term is a word, or a stem of one of these lengths, that mostly occurs in toxic examples.
STEM_LENGTHS = range(4, 9)
MIN_EXAMPLES_PER_TERM = 2
# Minimum ratio of a stem's evidence to that of the strongest term it covers.
MIN_STEM_GAIN = 1.1

# Elastic net penalties (L1, L2) on the weights, and the number of gradient descent iterations.
LASSO, RIDGE = 0.03, 0.01
FIT_STEPS = 600

_WORD_PATTERN = re.compile(r"[^\W_]+")
_SUFFIX_AND_NEXT_WORD_PATTERN = re.compile(r"([^\W_]*)(?: [^\W_]+)?")


def density(hits: np.ndarray | float, n_words: np.ndarray | int) -> np.ndarray | float:
    """Return hits per hundred words, smoothed by ``LENGTH_PRIOR``."""
    return 100 * hits / (n_words + LENGTH_PRIOR)


def _sigmoid(logit: np.ndarray | float) -> np.ndarray | float:
    return (1 + np.tanh(logit / 2)) / 2


@dataclass(frozen=True)
class Lexicon:
    """Term weights, exception phrases in which terms are ignored, and the log-odds of a text with no matches."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -4.0

    def assess(self, text: Column | str) -> Column:
        """Return a struct with the ``score`` of the full text and its distinct matched ``terms``."""

        def score_texts(
            texts: pa.Array, matcher: Matcher
        ) -> Iterator[tuple[float, list[str]]]:
            for raw_text in texts:
                normalized = fold(raw_text.as_py())
                terms = [match.term for match in matcher.find(normalized)]
                total_weight = sum(self.weights[term] for term in terms)
                yield _sigmoid(
                    self.bias + density(total_weight, word_count(normalized))
                ), sorted(set(terms))

        @arrow_udf("score double, terms array<string>")
        def score_toxicity_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matcher = Matcher(self.weights, self.exceptions)
            result_type = pa.struct(
                {"score": pa.float64(), "terms": pa.list_(pa.string())}
            )
            return (
                pa.array(score_texts(texts, matcher), result_type) for texts in batches
            )

        return score_toxicity_udf(text_or_empty(text))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the matched ``terms`` for each row's ``text``.

    Null and empty texts score the same as a text with no matches, and long texts are scanned in full. Duplicate rows
    are each scored, and empty input produces no rows. Output columns overwrite input columns of the same name.
    """
    return unpack_rows(
        pack_rows(docs, found=lexicon.assess("text")),
        score=col("found.score"),
        terms=col("found.terms"),
    )


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, preserving the input schema."""
    return docs.filter(lexicon.assess("text").score < threshold)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample at most ``max_examples`` labelled ids and return distinct ``text, toxic`` rows with normalized text."""

    @arrow_udf("string")
    def normalize_udf(texts: pa.Array) -> pa.Array:
        return pa.array((fold(text.as_py()) for text in texts), pa.string())

    labels = labels.select("doc_id", "toxic").dropna()
    sample_key = shiftrightunsigned(xxhash64("doc_id"), 11) / float(1 << 53)
    # Downsample first so that the final top-N, which runs in a single task, scales with the sample size.
    downsampled = labels.filter(sample_key * labels.count() < 2 * max_examples).groupBy(
        "doc_id"
    )
    sample = (
        downsampled.agg((F.max("toxic").cast("int") > 0).alias("toxic"))
        .orderBy(sample_key)
        .limit(max_examples)
    )
    sampled_docs = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    deduplicated = sampled_docs.groupBy("doc_id", "toxic").agg(
        F.max("text").alias("text")
    )
    return deduplicated.select(
        normalize_udf(text_or_empty("text")).alias("text"), "toxic"
    ).distinct()


def term_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial aggregates by ``term`` and label: the example count and summed density of each word and stem."""
    for batch in batches:
        for toxic in (False, True):
            for texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["toxic"], toxic))
            ):
                word_lists = pa.array(
                    [_WORD_PATTERN.findall(text) for text in texts.to_pylist()],
                    pa.list_(pa.string()),
                )
                word_hits = pa.table(
                    {
                        "term": word_lists.flatten(),
                        "text": word_lists.value_parent_indices(),
                    }
                )
                word_hits = word_hits.group_by(["term", "text"]).aggregate(
                    [([], "count_all")]
                )
                word_lengths = pc.utf8_length(word_hits["term"]).to_numpy()
                term_tables = [word_hits]
                for length in STEM_LENGTHS:
                    stemmable = word_hits.filter(word_lengths >= length)
                    stems = pc.utf8_replace_slice(
                        stemmable["term"], length, np.iinfo(np.int32).max, STEM_WILDCARD
                    )
                    term_tables.append(stemmable.set_column(0, "term", stems))
                hits = (
                    pa.concat_tables(term_tables)
                    .group_by(["term", "text"])
                    .aggregate([("count_all", "sum")])
                )
                n_words = (
                    pc.count_substring(texts, " ").to_numpy()[hits["text"].to_numpy()]
                    + 1
                )
                densities = pa.table(
                    {
                        "term": hits["term"],
                        "x": density(hits["count_all_sum"].to_numpy(), n_words),
                    }
                )
                sums = densities.group_by("term").aggregate(
                    [("x", "count"), ("x", "sum")]
                )
                sums = sums.rename_columns(["term", "examples", "density"])
                yield from sums.append_column(
                    "toxic", pa.repeat(toxic, len(sums))
                ).to_batches()


def prune_redundant_stems(terms: DataFrame) -> DataFrame:
    """Drop ``term, evidence`` rows for stems that add little evidence over a longer term, e.g. path* vs. pathetic."""
    bare_term = rtrim("term", lit(STEM_WILDCARD))
    stems = explode(
        array(
            *(concat(left(bare_term, lit(n)), lit(STEM_WILDCARD)) for n in STEM_LENGTHS)
        )
    )
    covered_by_stem = (
        terms.withColumn("stem", stems)
        .filter("stem != term")
        .groupBy(col("stem").alias("term"))
    )
    with_max_covered = terms.join(
        covered_by_stem.agg(F.max("evidence").alias("rival")), "term", "left"
    )
    return with_max_covered.filter(
        col("evidence") >= MIN_STEM_GAIN * zeroifnull("rival")
    ).drop("rival")


def _find_candidate_terms(examples: DataFrame) -> list[str]:
    """Find words and stems that occur in multiple toxic examples, with higher total density than in non-toxic ones."""
    statistics = examples.mapInArrow(
        term_statistics, "term string, examples bigint, density double, toxic boolean"
    )
    evidence = expr("round(sum(if(toxic, density, -density)), 6) AS evidence")
    totals = statistics.groupBy("term").agg(
        evidence, expr("sum(if(toxic, examples, 0)) AS n")
    )
    candidates = totals.filter(f"n >= {MIN_EXAMPLES_PER_TERM} AND evidence > 0").filter(
        col("term").rlike(r"\p{L}")
    )
    candidates = materialize(candidates.drop("n"))
    terms = sorted(prune_redundant_stems(candidates).toArrow()["term"].to_pylist())
    release(candidates)
    return terms


def _extract_match_contexts(text: str, matches: Sequence[Match]) -> set[str]:
    """Return the full word of each match, plus its bigrams with the previous and next words."""
    reversed_text = text[::-1] if matches else ""
    phrases = set()
    for match in matches:
        right_context = _SUFFIX_AND_NEXT_WORD_PATTERN.match(text, match.end)
        left_start = (
            len(text)
            - _SUFFIX_AND_NEXT_WORD_PATTERN.match(
                reversed_text, len(text) - match.start
            ).end()
        )
        phrases |= {
            text[match.start : right_context.end(1)],
            text[left_start : right_context.end(1)],
            text[match.start : right_context.end()],
        }
    return phrases


def _find_exception_phrases(examples: DataFrame, terms: list[str]) -> list[str]:
    """Find term contexts that occur in multiple non-toxic examples and in no toxic example."""

    @arrow_udf("array<string>")
    def extract_contexts_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(terms)
        for texts in batches:
            contexts = (
                list(_extract_match_contexts(text, matcher.find(text)))
                for text in map(str, texts)
            )
            yield pa.array(contexts, pa.list_(pa.string()))

    by_phrase = examples.select(
        "toxic", explode_outer(extract_contexts_udf("text")).alias("phrase")
    ).groupBy("phrase")
    phrase_stats = by_phrase.agg(
        F.count("phrase").alias("n"), bool_or("toxic").alias("toxic")
    )
    return sorted(
        phrase_stats.filter(f"n >= {MIN_EXAMPLES_PER_TERM} AND NOT toxic")
        .toArrow()["phrase"]
        .to_pylist()
    )


def compute_term_densities(
    batches: Iterator[pa.Array], terms: Sequence[str], exceptions: Sequence[str]
) -> Iterator[pa.Array]:
    """Compute sparse features for each normalized text: the index (``number``) and ``density`` of each matched term."""
    matcher = Matcher(terms, exceptions)
    term_indices = {term: index for index, term in enumerate(terms)}
    result_type = pa.list_(pa.struct({"number": pa.int32(), "density": pa.float32()}))

    def extract_features(text: str) -> list[tuple[int, float]]:
        hits = Counter(match.term for match in matcher.find(text))
        n_words = word_count(text)
        return [
            (term_indices[term], density(count, n_words))
            for term, count in hits.items()
        ]

    return (
        pa.array(map(extract_features, map(str, texts)), result_type)
        for texts in batches
    )


def fit_weights(
    features: pa.Array, labels: np.ndarray, n_terms: int
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by elastic net logistic regression on :func:`compute_term_densities` output.

    Uses accelerated projected gradient descent, with a safe step size computed separately for each feature.
    """
    rows = features.value_parent_indices().to_numpy()
    columns, values = (field.to_numpy() for field in features.flatten().flatten())
    # The bias is an extra column. An extra non-toxic example with no matches keeps it finite, and negative by default.
    all_rows = np.arange(len(labels) + 1)
    labels = np.append(labels, False)
    rows = np.append(rows, all_rows)
    columns = np.append(columns, np.full(len(labels), n_terms))
    values = np.append(values, np.ones(len(labels)))
    l1_penalties = np.append(np.full(n_terms, LASSO), 0)
    lower_bounds = np.append(np.zeros(n_terms), -np.inf)

    step_sizes = 1 / (
        np.bincount(columns, values * np.bincount(rows, values)[rows]) / 4 + RIDGE
    )
    weights = lookahead = np.zeros(n_terms + 1)
    for step in range(FIT_STEPS):
        errors = _sigmoid(np.bincount(rows, values * lookahead[columns])) - labels
        gradient = (
            np.bincount(columns, values * errors[rows])
            + RIDGE * lookahead
            + l1_penalties
        )
        prev_weights = weights
        weights = np.maximum(lookahead - step_sizes * gradient, lower_bounds)
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights[:-1], float(weights[-1])


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = (),
    max_examples: int = MAX_EXAMPLES,
) -> Lexicon:
    """Learn terms, weights and exception phrases from ``doc_id, text`` rows and their ``doc_id, toxic`` labels.

    Training uses a deterministic sample of at most ``max_examples`` labelled ids. There is no other size limit: every
    word and stem with evidence in the sample is fitted, and every learned exception is added to ``exceptions``.

    Label rows containing a null are skipped, and an id with conflicting labels counts as toxic. A null text is treated
    as empty, and long texts are scanned in full. An id with multiple texts contributes one of them, and duplicate
    examples count once. With no toxic examples, the lexicon is empty and every text scores below 0.5. Other columns
    of both inputs are ignored.
    """
    examples = materialize(_sample_training_examples(docs, labels, max_examples))
    terms = _find_candidate_terms(examples)
    learned_exceptions = _find_exception_phrases(examples, terms)

    @arrow_udf("array<struct<number: int, density: float>>")
    def compute_densities_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return compute_term_densities(
            batches, terms, [*exceptions, *learned_exceptions]
        )

    train_data = examples.select(
        xxhash64("text", "toxic").alias("key"),
        "toxic",
        compute_densities_udf("text").alias("features"),
    )
    train_data = train_data.toArrow().sort_by("key")
    release(examples)
    weights, bias = fit_weights(
        train_data["features"].combine_chunks(),
        train_data["toxic"].to_numpy(),
        len(terms),
    )
    term_weights = {
        term: weight for term, weight in zip(terms, weights.tolist()) if weight > 0
    }
    return Lexicon(
        term_weights,
        (*exceptions, *filter(Matcher(term_weights).find, learned_exceptions)),
        bias,
    )
