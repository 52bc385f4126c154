import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    edited,
    prose,
    with_conflicting_columns,
)
from tests.support import rows

PASSAGE = prose("passage", 60)
ITEM = prose("item", 20)


def write_tables(spark, data_dir, docs: list[tuple]) -> list[str]:
    docs_df = with_conflicting_columns(spark.createDataFrame(docs, DOCUMENTS_SCHEMA))
    docs_df.coalesce(1).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    benchmark_df.coalesce(1).write.parquet(f"{data_dir}/benchmark.parquet")
    return docs_df.columns


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    languages = list(SYLLABLES) * 10
    clean_docs = [
        (n, prose(n, 120, lang), lang, f"source{n % 4}", 0)
        for n, lang in enumerate(languages)
    ]
    dirty_texts = {
        100: None,
        101: "1234 5678",
        102: clean_docs[0][1],
        103: edited(clean_docs[3][1], [50]),
        104: f"{prose(104, 90)}.{PASSAGE}",
        105: f"{PASSAGE}!{prose(105, 90)}",
        106: f"{prose(106, 90)} {edited(ITEM, [5, 15])}",
        None: prose("no id", 50),
    }
    docs = [
        *clean_docs,
        clean_docs[1],
        *((doc_id, text, None, None, None) for doc_id, text in dirty_texts.items()),
    ]
    columns = write_tables(spark, tmp_path, docs)
    mixed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work")

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/work/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.columns == columns for df in stage_dfs[:-1])
    dropped_ids = [
        {doc[0] for doc in docs} - {row.doc_id for row in df.collect()}
        for df in stage_dfs
    ]
    assert dropped_ids[:4] == [
        {100, 101},
        *[{100, 101, 102, 103}] * 2,
        {100, 101, 102, 103, 106},
    ]
    expected = [(None, dirty_texts[None]), *(doc[:2] for doc in clean_docs)]
    expected += [(104, f"{prose(104, 90)}."), (105, f"!{prose(105, 90)}")]
    assert rows(stage_dfs[3], "doc_id", "text", "n_chars") == [
        (*row, len(row[1])) for row in expected
    ]
    excerpts = mixed_df.collect()
    assert all(row.text in dict(expected)[row.doc_id] for row in excerpts)
    total_words = sum(len(text.split()) for _, text in expected)
    assert abs(sum(row.n_words for row in excerpts) - 1.5 * total_words) <= 3


def test_empty_input_produces_no_shards(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
