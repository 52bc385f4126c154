"""Five-stage pipeline that turns raw documents into source-mixed training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory.
All stages except the last preserve the columns of ``docs``. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelframe.llm.decontamination import drop_contaminated
from modelframe.llm.jaccard import JaccardJoin
from modelframe.llm.jobs import standard_mix
from modelframe.llm.language import filter_by_language_score, train_language_model
from modelframe.llm.repeats import remove_repeats
from modelframe.plans.workspace import resolve_work_dir
from modelframe.sources.tables import read_table


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``.

    Labels are only used to train the model. They are not modified, and a null label does not
    cause a row to be dropped.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity on five-word shingles, keeping each group's lowest id.

    Identical rows collapse to one, null ids rank last, and documents with no words are kept.
    """
    return JaccardJoin(docs, shingle_words=5, threshold=0.8).one_per_group()


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte passage that occurs more than once, and recompute ``n_chars``.

    Documents left empty by the removal are dropped. Null and short texts are kept.
    """
    return remove_repeats(docs, 200).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap with the ``benchmark`` table. Null and short texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources by weight, returning one row per document excerpt in each shard slot.

    A null source is treated as a separate source. Documents with no words use no shard capacity.
    """
    return standard_mix(docs).excerpts()


STAGES = [
    ("language_id", filter_by_language),
    ("jaccard_near_duplicates", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_into_shards),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage's output is written as Parquet under ``work_dir``, which defaults to a new
    directory in ``spark.checkpoint.dir``. Existing output is never overwritten.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = resolve_work_dir(spark, work_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs
