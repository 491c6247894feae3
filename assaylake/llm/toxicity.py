"""Toxicity scoring with a weighted lexicon, either handwritten or learned from labelled documents.

Each text is normalized (see ``folding``) and scanned once by an Aho-Corasick automaton containing all terms and
exception phrases. Matches inside an exception are ignored. The remaining term weights are summed per hundred
words, and a logistic function converts that density into a score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    lit,
    log,
    octet_length,
    regexp_extract_all,
    row_number,
    rtrim,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from assaylake.llm.arrays import logistic
from assaylake.llm.documents import sample_labelled_texts, text_hash, sanitize_text
from assaylake.llm.folding import folded_words
from assaylake.llm.workers import prepare_executors
from assaylake.session import materialize

# Common English phrases in which an otherwise insulting or threatening word is harmless.
EXCEPTIONS = (
    "clown fish",
    "dumb terminal",
    "garbage collection",
    "garbage collector",
    "idiot proof",
    "jerk chicken",
    "kill switch",
    "kill the process",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash can",
)

# Smoothing added to every word count, so a single match in a very short text does not produce a high density.
_ADDED_WORDS = 100
_STEM_LENGTHS = range(3, 8)
_SWEEPS = 40


@dataclass(frozen=True)
class Lexicon:
    """Weighted words or phrases. A term ending in ``*`` is a stem and matches any word with that prefix."""

    weights: Mapping[str, float]
    bias: float = -4.0
    exceptions: Sequence[str] = EXCEPTIONS

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Build an automaton that treats "l" and "i" as equal and maps patterns to terms (None for exceptions)."""
        automaton = ahocorasick.Automaton()
        for phrase, term in [
            *zip(self.weights, self.weights),
            *((phrase, None) for phrase in self.exceptions),
        ]:
            if words := folded_words(phrase):
                pattern = " " + " ".join(words) + ("" if phrase.endswith("*") else " ")
                match_key = pattern.replace("l", "i")
                automaton.add_word(
                    match_key, automaton.get(match_key, {}) | {pattern: term}
                )
        automaton.make_automaton()
        return automaton

    def _matches(
        self, text: str, normalized: str
    ) -> Iterator[tuple[slice, str | None]]:
        """Yield each match's span and term in ``normalized``. Only obfuscated letters can match both "i" and "l"."""
        l_variant = ""
        for end, terms in (
            self._automaton.iter(normalized.replace("l", "i"))
            if len(self._automaton)
            else ()
        ):
            for pattern, term in terms.items():
                span = slice(end + 1 - len(pattern), end + 1)
                if normalized[span] != pattern:
                    l_variant = l_variant or _join_words(folded_words(text, stroke="l"))
                    if any(
                        letter not in options
                        for letter, *options in zip(
                            pattern, normalized[span], l_variant[span]
                        )
                    ):
                        continue
                yield span, term

    def densities(self, text: str) -> dict[str, float]:
        """Return each term's frequency per hundred words, excluding matches inside exception phrases."""
        words = folded_words(text)
        normalized = _join_words(words)
        matches = list(self._matches(text, normalized))
        exception_mask = bytearray(len(normalized))
        for span, term in matches:
            if term is None:
                exception_mask[span] = b"\x01" * (span.stop - span.start)
        term_counts = Counter(
            term for span, term in matches if not all(exception_mask[span])
        )
        return {
            term: 100 * count / (len(words) + _ADDED_WORDS)
            for term, count in term_counts.items()
        }

    def scores(self, texts: pa.Array) -> pa.Array:
        sums = [
            sum(self.weights[term] * x for term, x in self.densities(text).items())
            for text in texts.to_pylist()
        ]
        return pa.array(logistic(self.bias + np.array(sums, float)))


def _join_words(words: Sequence[str]) -> str:
    return f" {' '.join(words)} "


def toxicity(docs: DataFrame, lexicon: Lexicon) -> Column:
    """Return a column that scores the full ``text`` of each document from 0 to 1. No other column is read.

    Null or empty texts have no terms and are scored from the bias alone. Identical texts get identical scores.
    """
    prepare_executors(docs.sparkSession)
    return arrow_udf(lexicon.scores, "double")(sanitize_text(docs["text"]))


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = 20_000,
    penalty: float = 0.05,
    exceptions: Sequence[str] = EXCEPTIONS,
) -> Lexicon:
    """Learn terms and weights from a sample of at most ``max_examples`` labelled documents.

    Spark selects all words and stems strongly associated with label 1. Logistic regression on their densities fits
    the weights, and the L1 ``penalty`` removes terms that merely co-occur with toxic words. Duplicates and
    near-duplicates count roughly once. Unless both labels are present, the lexicon is empty and flags nothing.
    """
    prepare_executors(docs.sparkSession)
    examples = materialize(
        _deduplicate_by_minhash(
            sample_labelled_texts(docs, labels, label, max_examples)
        )
    )
    terms = _candidate_terms(examples)
    if not terms:
        return Lexicon({}, exceptions=exceptions)
    candidates = Lexicon(dict.fromkeys(terms, 1.0), exceptions=exceptions)

    @arrow_udf("map<string, double>")
    def densities(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(candidates.densities, texts.to_pylist()),
            pa.map_(pa.string(), pa.float64()),
        )

    # The limit only matters if the documents contain duplicate labelled ids.
    features = examples.select("label", densities("text"), text_hash())
    rows = features.orderBy("text_hash", "label").drop("text_hash").take(max_examples)
    return Lexicon(*_fit_weights(terms, rows, penalty), exceptions)


def _deduplicate_by_minhash(examples: DataFrame) -> DataFrame:
    """Keep one example per label and MinHash, so duplicates of a toxic text do not make all its words look toxic."""
    for seed in range(2):
        phrases = regexp_extract_all("text", lit(r"[^.\n]{40,}"), 0)
        min_hash = array_min(
            transform(phrases, lambda phrase: xxhash64(lit(seed), phrase))
        )
        window = Window.partitionBy("label", "family").orderBy(xxhash64("text"))
        hashed = examples.withColumn("family", coalesce(min_hash, xxhash64("text")))
        examples = (
            hashed.withColumn("rank", row_number().over(window))
            .where("rank = 1")
            .select("text", "label")
        )
    return examples


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the clean and toxic document frequencies of every word and stem in each batch."""
    for batch in batches:
        doc_freqs = (Counter(), Counter())
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
            words = set(folded_words(text))
            for length in _STEM_LENGTHS:
                doc_freqs[label].update(
                    {word[:length] + "*" for word in words if len(word) >= length}
                )
            doc_freqs[label].update(words)
        for label, counts in enumerate(doc_freqs):
            freqs = np.fromiter(counts.values(), np.int64)
            columns = [
                pa.array(list(counts), pa.string()),
                freqs * (1 - label),
                freqs * label,
            ]
            yield pa.record_batch(columns, names=["term", "clean", "toxic"])


def _candidate_terms(examples: DataFrame) -> list[str]:
    """Return terms in at least two toxic texts with over four times the baseline odds of toxicity, ranked by G-test."""
    length = octet_length("text")
    base_rate = examples.agg(
        try_divide(F.sum(length * col("label")), F.sum(length))
    ).first()[0]
    if base_rate in (None, 0, 1):
        return []
    partial_counts = examples.mapInArrow(
        _count_terms, "term string, clean long, toxic long"
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    clean, toxic = col("clean"), col("toxic")
    toxic_rate = (toxic + base_rate) / (toxic + clean + 1)
    evidence = toxic * log(toxic_rate / base_rate) + clean * log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    candidates = counts.where(
        (toxic >= 2) & (toxic * (1 - base_rate) > 4 * base_rate * clean)
    )
    terms = _drop_redundant_stems(
        candidates.select("term", "toxic", evidence.alias("evidence"))
    ).collect()
    return [
        row.term for row in sorted(terms, key=lambda row: (-row.evidence, row.term))
    ]


def _drop_redundant_stems(terms: DataFrame) -> DataFrame:
    """Drop a stem if one longer term covers at least 90% of its toxic texts, so "worthless" does not flag "worth"."""
    term = col("term")
    bare_term = rtrim("term", lit("*"))
    stems = (
        concat(substring(bare_term, 1, length), lit("*")) for length in _STEM_LENGTHS
    )
    exploded = terms.withColumn("under", explode(array_distinct(array(term, *stems))))
    is_self_match = col("under") == term
    coverage = exploded.groupBy("under").agg(
        F.max(when(is_self_match, col("evidence"))).alias("evidence"),
        F.max(when(is_self_match, col("toxic"))).alias("texts"),
        F.max(when(is_self_match, 0).otherwise(col("toxic"))).alias("explained"),
    )
    return coverage.where("10 * explained < 9 * texts").select(
        col("under").alias("term"), "evidence"
    )


def _fit_weights(
    terms: Sequence[str], rows: Sequence[tuple], penalty: float
) -> tuple[dict[str, float], float]:
    """Fit non-negative, L1-regularized logistic regression by coordinate descent. Return the weights and bias."""
    labels = np.array([label for label, _ in rows], float)
    entries = {term: [] for term in terms}
    for row_index, (_, densities) in enumerate(rows):
        for term, density in densities.items():
            entries[term].append((row_index, density))
    columns = {
        term: tuple(map(np.array, zip(*pairs)))
        for term, pairs in entries.items()
        if pairs
    }

    def newton_step(
        indices: np.ndarray | slice, values: np.ndarray | float, l1_penalty: float
    ) -> float:
        scores = logistic(bias + weighted_sums[indices])
        gradient = np.sum(values * (labels[indices] - scores))
        hessian = np.sum(values**2 * scores * (1 - scores))
        return float(np.clip((gradient - l1_penalty) / (hessian + 1e-9), -2, 2))

    weights, weighted_sums, bias = dict.fromkeys(columns, 0.0), np.zeros(len(rows)), 0.0
    for sweep in range(_SWEEPS):
        bias += newton_step(slice(None), 1.0, 0.0)
        for term, (indices, values) in columns.items():
            # Most weights stay at zero, so only revisit those every fourth sweep.
            if weights[term] or sweep % 4 == 0:
                delta = max(newton_step(indices, values, penalty), -weights[term])
                weights[term] += delta
                weighted_sums[indices] += delta * values
    return {term: weight for term, weight in weights.items() if weight > 0}, bias
