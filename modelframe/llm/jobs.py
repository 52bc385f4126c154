"""Jobs that run the corpus operators on the tables in a directory, with production settings."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelframe.llm.chat import format_chats
from modelframe.llm.decontamination import flag_contaminated
from modelframe.llm.embedding_dedup import group_near_vectors
from modelframe.llm.jaccard import JaccardJoin
from modelframe.llm.language import identify_language, train_language_model
from modelframe.llm.main_text import (
    extract_main_text,
    label_by_markup,
    sample_pages,
    train_content_model,
)
from modelframe.llm.mixing import Mix, mix_sources
from modelframe.llm.repeats import find_repeats
from modelframe.llm.texts import utf8
from modelframe.llm.token_counts import count_tokens
from modelframe.llm.toxicity import score_toxicity, train_toxicity_model
from modelframe.plans.workspace import materialize
from modelframe.sources.tables import read_table


def repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = 200
) -> DataFrame:
    """Report how much of each document consists of passages duplicated elsewhere in the corpus."""
    repeats = find_repeats(read_table(spark, data_dir, "documents"), min_bytes)
    return repeats.select(
        "doc_id",
        _byte_length("text").alias("n_bytes"),
        (_byte_length("text") - _byte_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and run it on all of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_language(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the standard mix samples from each document."""
    usage = standard_mix(read_table(spark, data_dir, "documents")).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def standard_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1)) -> Mix:
    """Build a mix with a budget of 1.5x the corpus, assigning source ``weights`` round-robin."""

    def assign_weights(sources: list) -> list[float]:
        return [weights[i % len(weights)] for i in range(len(sources))]

    return mix_sources(docs, assign_weights, budget=1.5, max_passes=2)


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Label each document with the smallest id in its group of near-duplicates."""
    join = JaccardJoin(
        read_table(spark, data_dir, "documents"), shingle_words, threshold
    )
    return join.groups().select("doc_id", "n_shingles", "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents with benchmark contamination and list the matching benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark).select(
        "doc_id",
        "contaminated",
        F.size("item_ids").cast("long").alias("n_items"),
        F.array_join("item_ids", ",").alias("items"),
    )


def near_duplicate_vectors(
    spark: SparkSession, data_dir: str, threshold: float = 0.98
) -> DataFrame:
    """Group near-duplicate embeddings within each label and flag the first per group as kept."""
    vectors = read_table(spark, data_dir, "embeddings")
    grouped = group_near_vectors(vectors, threshold, within="label")
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on 80% of the labels and score all documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length ``limit``.

    The default tokenizer is ``word_bpe_49k.json`` in the local directory ``$TOKENIZER_DIR``.
    """
    if tokenizer_path is None:
        tokenizer_dir = os.path.abspath(os.environ["TOKENIZER_DIR"])
        tokenizer_path = f"file://{tokenizer_dir}/word_bpe_49k.json"
    return count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path
    ).select(
        "doc_id",
        _byte_length("text").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def training_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format logged conversations for training, dropping any that are a prefix of another."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def page_texts(
    spark: SparkSession, data_dir: str, training_pages: int = 200
) -> DataFrame:
    """Extract each page's main text with a model trained on pages labelled by ``article`` tags."""
    pages = read_table(spark, data_dir, "pages")
    sample = sample_pages(pages.select("html"), training_pages, max_bytes=16 << 20)
    model = train_content_model(materialize(label_by_markup(sample)))
    return extract_main_text(pages, model).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to the given holdout fold. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _byte_length(column: str) -> Column:
    return F.octet_length(utf8(column)).cast("long")
