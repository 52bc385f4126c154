"""A toxicity classifier trained to avoid bias against identity terms.

Abusive text often names its target, so a naive classifier learns to treat identity terms as toxic.
This one uses counterfactual logit pairing (Garg et al., 2019): identity terms are swapped in
training sentences, and any resulting change in the logit is penalised.

The model is a logistic regression on counts of unigrams, bigrams and word prefixes. Prefixes
approximate stems, so the model generalises to unseen inflections of an insult.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelframe.llm.ragged import mix64, sizes_to_offsets, segment_ids, to_list_array
from modelframe.llm.texts import Words, with_text_results
from modelframe.plans.sizing import repartition_if_small, get_task_count
from modelframe.plans.workspace import materialize

# English identity terms for sexual orientation, gender, origin, religion, age and disability.
IDENTITY_TERMS = tuple("""
    lesbian gay bisexual queer homosexual heterosexual straight lesbians gays
    transgender trans nonbinary female male woman man women men
    african asian european american arab hispanic latino latina mexican indian chinese japanese
    black white immigrant immigrants refugee refugees
    christian muslim jewish buddhist hindu sikh catholic atheist christians muslims jew jews
    elderly young blind deaf disabled autistic
    """.split())

# Non-identity adjectives, used as replacements to anchor all identity terms to a neutral score.
NEUTRAL_TERMS = ("tall", "local", "busy", "neighbouring", "visiting", "seated")

_STEM_BYTES = range(4, 9)
# Cap term frequency: three occurrences are a stronger signal than one, but more add nothing.
_MAX_COUNT = 3
_SWAPS_PER_SENTENCE = 8
_SENTENCE_PATTERN = r"(?:[^\s.!?]{1,100}[ \t]*){1,40}"


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression over hashed unigram, bigram and prefix features."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(
            _count_features(texts, self.features).times(self.weights) + self.bias
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    *,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    pairing: float = 1.0,
    ridge: float = 25.0,
    max_rows: int = 10_000,
    max_sentences: int = 5_000,
    max_features: int = 2_000,
) -> ToxicityModel:
    """Train on at most ``max_rows`` untruncated labelled texts, which stay on the executors.

    ``pairing`` weights the squared logit difference between up to ``max_sentences`` sentences and
    their counterfactuals; 0 disables it. At most ``max_features`` features are selected, and the
    ``ridge`` penalty is stronger for less discriminative ones (Wang and Manning, 2012).

    Null labels and labels without a matching document are ignored. For duplicate ids, only the
    lexicographically greatest text is used. Identical texts are deduplicated and treated as toxic
    if at least half of their labels are toxic. Without labels, every text scores 0.25.
    """
    sample_df = _sample_training_data(docs, labels, id_column, text, label, max_rows)
    n_total, n_toxic = sample_df.agg(F.count("*"), F.count_if("toxic")).first()
    if n_toxic in (0, n_total):
        prior = math.log((n_toxic + 0.25) / (n_total - n_toxic + 0.75))
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), prior)
    features, log_odds = _select_features(sample_df, n_total, n_toxic, max_features)
    examples = with_text_results(
        sample_df,
        "text",
        lambda texts: [_count_features(texts, features).lists()],
        "found array<long>",
    )
    examples = examples.select(
        "draw", "toxic", F.col("found").cast("array<int>")
    ).toArrow()
    examples = examples.sort_by("draw")
    originals, counterfactuals = _generate_counterfactuals(
        sample_df, identity_terms, max_sentences
    )
    weights, bias = _fit(
        _Sparse.of_lists(examples["found"], len(features)),
        examples["toxic"].to_numpy(),
        _count_features(originals, features).minus(
            _count_features(counterfactuals, features)
        ),
        pairing / _SWAPS_PER_SENTENCE,
        ridge / (log_odds**4 + 0.01),
    )
    return ToxicityModel(features, weights, bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that a text is toxic. Null and empty texts get the base rate.

    Scores are not length-normalised: an insult has the same weight in long and short texts.
    """
    return with_text_results(
        repartition_if_small(docs),
        text,
        lambda texts: [model.score(texts)],
        "score double",
    )


class _Sparse(NamedTuple):
    """A row-sorted sparse COO matrix with entries of 1 or -1. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of_lists(cls, lists: pa.ChunkedArray, width: int) -> "_Sparse":
        rows = segment_ids(pc.list_value_length(lists).to_numpy())
        return cls(
            rows,
            pc.list_flatten(lists).to_numpy(),
            np.ones(len(rows)),
            (len(lists), width),
        )

    def lists(self) -> pa.ListArray:
        return to_list_array(
            self.columns, np.searchsorted(self.rows, np.arange(self.shape[0] + 1))
        )

    def minus(self, other: "_Sparse") -> "_Sparse":
        self_idx, other_idx = (
            matrix.rows * self.shape[1] + matrix.columns for matrix in (self, other)
        )
        unique_idx, inverse = np.unique(
            np.append(self_idx, other_idx), return_inverse=True
        )
        diff = np.bincount(inverse, np.append(self.values, -other.values)).astype(
            np.int64
        )
        entries = segment_ids(np.abs(diff))
        return _Sparse(
            *np.divmod(unique_idx[entries], self.shape[1]),
            np.sign(diff)[entries],
            self.shape,
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])

    def curvature(self) -> np.ndarray:
        """Return a diagonal upper bound on the Gram matrix, accounting for an intercept column."""
        entries_per_row = np.bincount(self.rows, minlength=self.shape[0]) + 1
        return np.bincount(self.columns, entries_per_row[self.rows], self.shape[1])


def _sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str,
    text: str,
    label: str,
    max_rows: int,
) -> DataFrame:
    texts_df = docs.select(
        F.col(id_column).alias("id"), F.coalesce(text, F.lit("")).alias("text")
    )
    sampled_labels_df = (
        labels.select(
            F.col(id_column).alias("id"), F.col(label).cast("int").alias("toxic")
        )
        .dropna()
        .groupBy("id")
        .agg(F.avg("toxic").alias("share"))
        .join(texts_df.select("id").distinct(), "id", "left_semi")
        .orderBy(F.xxhash64("id"))
        .limit(max_rows)
    )
    by_id = texts_df.join(F.broadcast(sampled_labels_df), "id").groupBy("id", "share")
    by_text_hash = by_id.agg(F.max("text").alias("text")).groupBy(
        F.xxhash64("text").alias("draw")
    )
    deduplicated_df = by_text_hash.agg(
        F.make_valid_utf8(F.first("text")).alias("text"),
        (F.avg("share") >= 0.5).alias("toxic"),
    )
    return materialize(
        deduplicated_df.repartition(min(get_task_count(docs.sparkSession), 64))
    )


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hashes of all occurrences, one feature type at a time."""
    words = Words.without_punctuation(texts)
    row_ids = segment_ids(words.counts)
    unigrams = words.hashes()
    yield row_ids, unigrams.view(np.int64)
    bigram_idx = np.flatnonzero(row_ids[1:] == row_ids[:-1])
    yield row_ids[bigram_idx], (
        mix64(unigrams[bigram_idx]) + unigrams[bigram_idx + 1]
    ).view(np.int64)
    prefixes = words.texts.octets()[words.starts]
    word_lengths = words.ends - words.starts
    for prefix_length in _STEM_BYTES:
        longer_idx = np.flatnonzero(word_lengths > prefix_length)
        row_ids = row_ids[longer_idx]
        prefixes = prefixes[longer_idx]
        word_lengths = word_lengths[longer_idx]
        yield row_ids, (prefixes << np.uint64(64 - 8 * prefix_length)).view(np.int64)


def _extract_feature_lists(texts: pa.Array) -> list:
    row_ids, hashes = map(np.concatenate, zip(*_features(texts), strict=True))
    offsets = sizes_to_offsets(np.bincount(row_ids, minlength=len(texts)))
    return [to_list_array(hashes[np.argsort(row_ids, kind="stable")], offsets)]


def _count_features(texts: pa.Array, features: np.ndarray) -> _Sparse:
    """Build the document-term matrix for ``features``, with counts capped at ``_MAX_COUNT``."""
    feature_index, flat_idx = pd.Index(features), []
    for row_ids, hashes in _features(texts):
        column_ids = feature_index.get_indexer(hashes)
        flat_idx.append((row_ids * len(features) + column_ids)[column_ids >= 0])
    unique_idx, counts = np.unique(np.concatenate(flat_idx), return_counts=True)
    flat_idx = unique_idx.repeat(np.minimum(counts, _MAX_COUNT))
    shape = (len(texts), len(features))
    return _Sparse(*np.divmod(flat_idx, len(features)), np.ones(len(flat_idx)), shape)


def _select_features(
    sample_df: DataFrame, n_total: int, n_toxic: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features significantly associated with the label, and their log odds ratios.

    The threshold decreases with rank to control the false discovery rate (Benjamini-Hochberg).
    """

    def log_likelihood(positives: Column, total: Column) -> Column:
        terms = (
            F.when(n > 0, n * F.log(n / total)) for n in (positives, total - positives)
        )
        return sum(term.otherwise(0.0) for term in terms)

    features_df = with_text_results(
        sample_df, "text", _extract_feature_lists, "features array<long>"
    )
    counts_df = (
        features_df.select(
            F.explode(F.array_distinct("features")).alias("feature"), "toxic"
        )
        .groupBy("feature")
        .agg(F.count("*").alias("rows"), F.count_if("toxic").alias("hits"))
    )
    toxic_freq = F.col("hits")
    doc_freq = F.col("rows")
    gain = log_likelihood(toxic_freq, doc_freq) + log_likelihood(
        n_toxic - toxic_freq, n_total - doc_freq
    )
    gain -= log_likelihood(F.lit(n_toxic), F.lit(n_total))
    odds = (
        (toxic_freq + 0.5)
        / (n_toxic - toxic_freq + 0.5)
        * (n_total - n_toxic - doc_freq + toxic_freq + 0.5)
    )
    odds /= doc_freq - toxic_freq + 0.5
    scored_df = counts_df.where(doc_freq > 1).select(
        "feature", gain.alias("gain"), odds.alias("odds")
    )
    selected = scored_df.orderBy(F.desc("gain"), "feature").limit(limit).toArrow()
    # A text has about a third as many distinct features as bytes.
    n_tests = sample_df.agg(F.sum(F.octet_length("text"))).first()[0] / 3
    ranks = np.arange(1, len(selected) + 1)
    selected = selected[
        : ranks[selected["gain"].to_numpy() > np.log1p(n_tests / ranks)].max(initial=0)
    ]
    return selected["feature"].to_numpy(), np.log(selected["odds"].to_numpy())


def _generate_counterfactuals(
    sample_df: DataFrame, terms: Sequence[str], limit: int
) -> tuple[pa.Array, pa.Array]:
    """Return sentences that contain identity terms, and copies with those terms replaced."""
    term_pattern = rf"(?iu)\b(?:{'|'.join(map(re.escape, terms)) or '(?!)'})\b"
    sentences_df = (
        sample_df.where(F.col("text").rlike(term_pattern))
        .select(
            F.explode(F.regexp_extract_all("text", F.lit(_SENTENCE_PATTERN), 0)).alias(
                "sentence"
            )
        )
        .where(F.col("sentence").rlike(term_pattern))
        .orderBy(F.xxhash64("sentence"))
        .limit(limit)
    )
    originals = [row.sentence for row in sentences_df.collect()] * _SWAPS_PER_SENTENCE
    rng = np.random.default_rng(0)

    def sample_replacement(_: re.Match) -> str:
        choices = terms if rng.random() < 0.75 else NEUTRAL_TERMS
        return choices[rng.integers(len(choices))]

    counterfactuals = [
        re.sub(term_pattern, sample_replacement, sentence) for sentence in originals
    ]
    return pa.array(originals, pa.binary()), pa.array(counterfactuals, pa.binary())


def _fit(
    examples: _Sparse,
    labels: np.ndarray,
    pair_diffs: _Sparse,
    pairing: float,
    ridge: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Minimise log loss plus the pairing and ridge penalties with Nesterov accelerated gradient."""
    curvature = np.append(
        examples.curvature() / 4 + 2 * pairing * pair_diffs.curvature() + ridge,
        (len(examples.rows) + len(labels)) / 4,
    )
    current = lookahead = np.zeros(len(curvature))
    for step in range(1000):
        weights, bias = lookahead[:-1], lookahead[-1]
        errors = _sigmoid(examples.times(weights) + bias) - labels
        penalty_grad = (
            2 * pairing * pair_diffs.transposed_times(pair_diffs.times(weights))
            + ridge * weights
        )
        gradient = np.append(
            examples.transposed_times(errors) + penalty_grad, errors.sum()
        )
        previous = current
        current = lookahead - gradient / curvature
        lookahead = current + step / (step + 3) * (current - previous)
    return current[:-1], float(current[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
