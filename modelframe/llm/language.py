"""Language identification with a byte-level recurrent network.

The network predicts language probabilities for each byte, using bidirectional context within a
window. Document probabilities are the mean over all bytes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelframe.llm.adam import minimize
from modelframe.llm.gru import PADDING, Network
from modelframe.llm.ragged import sizes_to_offsets, segment_ids, concat_ranges
from modelframe.llm.rows import collect_bounded, excerpt, unique_column_name, uniform
from modelframe.llm.texts import Texts, utf8, with_text_results
from modelframe.plans.sizing import repartition_if_small

UNDETERMINED = "und"

_WINDOW_BYTES = 64
_EXCERPT_BYTES = 16 * _WINDOW_BYTES
_TRAIN_BATCH_SIZE = 96
_INFERENCE_BATCH_SIZE = 1024
_LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its language labels. Empty if there was no training text."""

    languages: tuple[str, ...] = ()
    network: Network | None = None

    def predict(self, texts: pa.Array) -> list:
        """Return the most likely language of each text and its mean-pooled probability."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = _has_letter(texts)
        if self.languages and has_letter.any():
            probs = self._pool(texts.filter(has_letter))
            languages[has_letter] = np.array(self.languages, object)[
                probs.argmax(axis=1)
            ]
            scores[has_letter] = probs.max(axis=1).round(5)
        return [pa.array(languages, pa.string()), scores]

    def _pool(self, texts: pa.Array) -> np.ndarray:
        windows, text_ids = _split_into_windows(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
            batch = slice(start, start + _INFERENCE_BATCH_SIZE)
            np.add.at(
                totals,
                text_ids[batch],
                self.network.label(windows[batch].T).sum(axis=0).T,
            )
        return totals / totals.sum(axis=1, keepdims=True)


def train_language_model(
    labelled: DataFrame,
    text: str = "text",
    language: str = "lang",
    *,
    max_rows: int = 8000,
    max_languages: int = 1000,
    hidden_size: int = 8,
    steps: int = 200,
    seed: int = 0,
) -> LanguageModel:
    """Train on 1 KiB excerpts from at most ``max_rows`` texts, balanced across languages.

    Rows with a null language or no letters are ignored, and duplicate texts count once. The
    default ``hidden_size`` and ``steps`` suit a few languages; increase both for more.
    """
    df = labelled.select(
        F.col(language).cast("string").alias("lang"), utf8(text).alias("text")
    )
    sample = _sample_by_language(
        df.filter("lang IS NOT NULL"), max_rows, max_languages, seed
    )
    sample = sample.filter(_has_letter(sample["text"])).sort_by("lang")
    if not len(sample):
        return LanguageModel()
    languages, language_ids = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows, text_ids = _split_into_windows(sample["text"].combine_chunks())
    offsets = sizes_to_offsets(np.bincount(language_ids[text_ids]))
    rng = np.random.default_rng(seed)
    network = Network.random(len(languages), hidden_size, rng)

    def compute_gradients(_: int) -> Network:
        labels = rng.integers(len(languages), size=_TRAIN_BATCH_SIZE)
        batch = windows[rng.integers(offsets[labels], offsets[labels + 1])]
        # Randomly truncate some windows so the network learns to handle one- or two-word texts.
        lengths = rng.integers(2, 3 * _WINDOW_BYTES, size=(len(batch), 1))
        return network.gradients(
            np.where(np.arange(_WINDOW_BYTES) < lengths, batch, PADDING).T, labels
        )

    minimize(network, compute_gradients, steps, rate=0.03)
    return LanguageModel(tuple(languages), network)


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, without a shuffle.

    Texts that are null or have no letters get ``und`` and a score of 0, as do all texts if the
    model is empty. Ties between languages are broken alphabetically.
    """
    return with_text_results(
        repartition_if_small(docs),
        text,
        model.predict,
        "lang_pred string, score double",
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5, text: str = "text"
) -> DataFrame:
    """Keep rows that contain a letter and have a language score of at least ``min_score``.

    If the model is empty, the score check is skipped and all rows containing a letter are kept.
    """

    def compute_mask(texts: pa.Array) -> list:
        is_confident = model.predict(texts)[1] >= min_score if model.languages else True
        return [_has_letter(texts) & is_confident]

    mask_col = unique_column_name(docs, "accepted")
    return (
        with_text_results(
            repartition_if_small(docs), text, compute_mask, f"{mask_col} boolean"
        )
        .filter(mask_col)
        .drop(mask_col)
    )


def _sample_by_language(
    df: DataFrame, max_rows: int, max_languages: int, seed: int
) -> pa.Table:
    """Collect a stratified sample of text excerpts, roughly balanced across languages."""
    counts = dict(
        collect_bounded(df.groupBy("lang").count(), max_languages, "max_languages")
    )
    if not counts:
        return df.limit(0).toArrow()
    count = F.map_from_arrays(F.lit(list(counts)), F.lit(list(counts.values())))[
        F.col("lang")
    ]
    ranked = df.select(
        (uniform(F.lit(seed), "text") * count).alias("turn"),
        "lang",
        excerpt(F.col("text"), _EXCERPT_BYTES, uniform("text", F.lit(seed))).alias(
            "text"
        ),
    )
    candidates = ranked.filter(F.col("turn") < max_rows).distinct()
    return candidates.orderBy("turn", "lang").limit(max_rows).toArrow()


def _split_into_windows(raw_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return padded byte windows, one per row, and the index of each window's source text."""
    texts = Texts.of(raw_texts, margin=_WINDOW_BYTES)
    window_counts = -((texts.starts - texts.ends) // _WINDOW_BYTES)
    text_ids = segment_ids(window_counts)
    starts = texts.starts[text_ids] + concat_ranges(0, window_counts) * _WINDOW_BYTES
    windows = sliding_window_view(texts.data, _WINDOW_BYTES)[starts].astype(np.int16)
    windows[np.arange(_WINDOW_BYTES) >= (texts.ends[text_ids] - starts)[:, None]] = (
        PADDING
    )
    return windows, text_ids


def _has_letter(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matches = [
        _LETTER.search(text.decode(errors="replace")) for text in texts.to_pylist()
    ]
    return np.array([match is not None for match in matches], dtype=bool)
