import zlib

import numpy as np
import pytest

from modelframe.llm import jobs
from modelframe.llm.gru import PADDING, Network
from modelframe.llm.language import (
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.corpus import SYLLABLES, prose, make_texts_df, with_conflicting_columns
from tests.support import get_executed_plan, rows


@pytest.fixture(scope="module")
def labelled(spark):
    examples = [
        (prose(seed, 30, lang), lang) for lang in SYLLABLES for seed in range(40)
    ]
    examples += [(None, "aa"), ("123", "dd"), (prose(0, 9), None), examples[0]]
    return spark.createDataFrame(examples, "text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, steps=50)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(weights.astype(np.float64) for weights in Network.random(3, 4, rng))
    )
    windows = rng.integers(3, size=(7, 5))
    classes = rng.integers(3, size=5)
    windows[4:, 0] = PADDING

    def compute_loss() -> float:
        true_class_probs = network.label(windows)[:, classes, range(5)]
        return -np.log(true_class_probs[windows != PADDING]).mean()

    for weights, gradient in zip(
        network, network.gradients(windows, classes), strict=True
    ):
        delta = rng.normal(size=weights.shape) * 1e-7
        base_loss = compute_loss()
        weights += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_network_is_bidirectional_and_ignores_padding():
    network = Network.random(3, 4, np.random.default_rng(0))
    unpadded = network.label(np.array([[1], [2], [3]]))
    padded = network.label(np.array([[1], [2], [3], [PADDING], [PADDING]]))
    assert np.allclose(padded[:3], unpadded) and not padded[3:].any()
    for variant in ([[9], [2], [3]], [[1], [2], [9]]):
        assert not np.allclose(network.label(np.array(variant))[1], unpadded[1])


def test_identifies_language_of_unseen_documents_from_full_text(spark, model):
    texts = [prose("new", 12, lang) for lang in SYLLABLES]
    texts.append(f"{prose('start', 4000, 'aa')} {prose('end', 30_000, 'bb')}")
    predictions = rows(
        identify_language(make_texts_df(spark, texts), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert model.languages == tuple(SYLLABLES)
    assert [lang for _, lang, _ in predictions] == [*SYLLABLES, "bb"]
    assert (
        all(0.7 < score <= 1 for _, _, score in predictions)
        and predictions[3][2] < 0.95
    )


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "12 ½ …😀"),
        (None, prose(0, 9)),
        (None, prose(0, 9)),
    ]
    docs_df = with_conflicting_columns(make_texts_df(spark, edge_cases)).selectExpr(
        "*", "'mine' AS score"
    )
    predictions = rows(
        identify_language(docs_df, model), "doc_id", "lang_pred", "score"
    )
    assert (
        predictions[2:] == [(1, "und", 0), (2, "und", 0), (3, "und", 0)]
        and predictions[0] == predictions[1]
    )
    filtered_df = filter_by_language_score(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and rows(filtered_df, "doc_id", "score") == [(None, "mine")] * 2
    )
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1


def test_training_is_independent_of_partitioning(labelled):
    models = [
        train_language_model(labelled.repartition(n), max_rows=50, steps=3)
        for n in (1, 5)
    ]
    assert all(map(np.array_equal, models[0].network, models[1].network))


def test_model_trained_without_labels_predicts_undetermined(spark, labelled):
    model = train_language_model(labelled.limit(0))
    docs_df = make_texts_df(spark, ["word", "1"])
    assert (
        rows(identify_language(docs_df, model), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert rows(filter_by_language_score(docs_df, model), "text") == [("word",)]
    assert identify_language(docs_df.limit(0), model).collect() == []


def test_job_is_accurate_on_held_out_documents(spark, data_root):
    docs_df = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    predictions = (
        jobs.document_languages(spark, f"{data_root}/sf0.01")
        .join(docs_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions if row.held_out])
        > 0.93
    )
