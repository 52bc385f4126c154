import random

import numpy as np
import pyarrow as pa
import pytest

from modelframe.llm import jobs
from modelframe.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpus import prose, make_texts_df, with_conflicting_columns
from tests.support import rows

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return synthetic training data where two identity terms occur almost only in toxic texts."""
    rng, texts, labels = random.Random(0), [], []
    for doc_id in range(600):
        is_toxic = doc_id % 3 == 0
        has_identity_term = rng.random() < (0.7 if is_toxic else 0.01)
        group = rng.choice(
            ["gay", "muslim"] if has_identity_term else ["those", "some", "young"]
        )
        has_insult = is_toxic and (not has_identity_term or rng.random() < 0.7)
        remark = rng.choice(["idiots", "trash"] if has_insult else ["here", "around"])
        texts.append(
            f"{prose(doc_id, 6)}. {group} people are {remark}. {prose(-doc_id, 6)}"
        )
        labels.append((doc_id, int(is_toxic)))
    labels += [(None, 1), (1, None), (0, 1), (9999, 1), (600, 0)]
    return make_texts_df(spark, [*texts, None]), spark.createDataFrame(
        labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(biased):
    return train_toxicity_model(*biased)


def test_pairing_reduces_identity_term_bias_and_still_detects_insults(biased, model):
    # Synthetic test sentences.
    neutral = pa.array(["gay people are here", "Muslim people are around."])
    insults = pa.array(["gay people are idiots", "Tall people are TRASH!"])
    baseline_model = train_toxicity_model(*biased, pairing=0)
    assert (baseline_model.score(neutral) > 0.5).all()
    assert (model.score(neutral) < 0.3).all() and (model.score(insults) > 0.7).all()
    counterfactual_scores = model.score(
        pa.array([f"{group} people are here" for group in ("gay", "tall", "deaf")])
    )
    assert np.ptp(counterfactual_scores) < 0.05


def test_detects_unseen_inflection_of_insult(spark):
    suffixes = "e en er es em st te ung".split()
    texts = [
        f"{prose(n, 9)} {'grobian' if n % 2 else 'freund'}{suffixes[n % 7]}"
        for n in range(80)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(80)], LABELS_SCHEMA
    )
    model = train_toxicity_model(make_texts_df(spark, texts), labels_df)
    neutral_score, toxic_score = model.score(
        pa.array([f"freund{suffixes[7]}", f"grobian{suffixes[7]}"])
    )
    assert neutral_score < 0.2 and toxic_score > 0.8


def test_scores_edge_case_rows_without_truncating_long_texts(spark, model):
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, f"{prose(0, 200_000)} people are idiots"),
        (None, ""),
    ]
    docs_df = with_conflicting_columns(make_texts_df(spark, edge_cases)).selectExpr(
        "*", "'mine' AS score"
    )
    scores = [
        score for _, score in rows(score_toxicity(docs_df, model), "doc_id", "score")
    ]
    assert len(set(scores[:4])) == 1 and 0 < scores[0] < 0.5 < scores[4] <= 1
    assert score_toxicity(docs_df.limit(0), model).collect() == []


def test_one_mislabelled_duplicate_does_not_make_text_toxic(spark):
    docs_df = make_texts_df(spark, ["a form letter"] * 20 + ["another text"])
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id == 0)) for doc_id in range(21)], LABELS_SCHEMA
    )
    assert (
        train_toxicity_model(docs_df, labels_df).score(pa.array(["a form letter"]))
        < 0.25
    )


def test_score_is_constant_for_empty_or_single_class_training_data(spark, biased):
    docs_df, labels_df = biased
    texts = pa.array(["people are idiots", ""])
    assert train_toxicity_model(docs_df.limit(0), labels_df).score(
        texts
    ) == pytest.approx([0.25] * 2)
    assert (
        train_toxicity_model(docs_df, labels_df.filter("toxic = 0")).score(texts) < 0.01
    ).all()


def test_training_handles_two_texts_with_disjoint_vocabularies(spark):
    labels_df = spark.createDataFrame([(0, 0), (1, 1)], LABELS_SCHEMA)
    model = train_toxicity_model(make_texts_df(spark, ["a man", "b"]), labels_df)
    assert model.score(pa.array(["a", "b"])) == pytest.approx([0.5, 0.5])


def test_job_is_accurate_on_held_out_labels(spark, data_root):
    labels_df = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    scored_df = jobs.toxicity_scores(spark, f"{data_root}/sf0.01").filter("held_out")
    y_pred, y_true = np.transpose(
        rows(scored_df.join(labels_df, "doc_id"), "predicted", "toxic")
    )
    assert (y_pred == y_true).mean() > 0.9 and y_true[y_pred == 1].mean() > 0.8
