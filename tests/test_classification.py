"""Tests for training data preparation, training and classification. All chat turns are synthetic."""

import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelframe.functions.formats import ResponseFormat
from modelframe.functions.messages import build_conversation
from modelframe.jobs import classification as jobs
from modelframe.jobs.shared_sql import with_translation
from modelframe.models.naive_bayes import NaiveBayes
from modelframe.models.registry import Registry
from modelframe.models.reply_ranker import ReplyRanker
from modelframe.operators.classification import classify, discover_classes, with_split
from modelframe.operators.conversations import (
    chat_verdict,
    export_chats,
    prepare_chats,
    validate_turns,
)
from modelframe.operators.finetuning import fine_tune
from modelframe.operators.training import TuningRun
from modelframe.sources.store import Store
from modelframe.sources.tables import MESSAGES_TYPE, read_table
from tests.fakes import make_scripted_chat_model
from tests.support import evaluate_expression, rows, run_sql, settings


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def prompts(spark, data_dir):
    df = read_table(spark, data_dir, "tagged_prompts")
    return with_split(df.withColumnRenamed("tagged_category", "label"), jobs.CLASSES)


def test_classify_sends_class_prompt_response_format_and_max_tokens(spark, log):
    df = spark.createDataFrame([("Who won?",), (None,)], "question string")
    classified = classify(
        df,
        "question",
        ["Sports", "News"],
        make_scripted_chat_model(log, {}, '"Sports"'),
    )
    assert rows(classified, "verdict", "predicted") == [
        ("no_reply", None),
        ("quoted", "Sports"),
    ]
    (call,) = log.entries()
    assert call["messages"][0]["content"].endswith("\n\nClasses:\nSports\nNews\n\n")
    assert call["options"]["response_format"]["schema"]["enum"] == ["Sports", "News"]
    assert call["options"]["max_tokens"] == 256


def test_discover_classes_requires_five_percent_of_labelled_rows(spark):
    labels = ["b"] * 37 + ['a "quoted"'] * 2 + ["stray"] + ["", None] * 50
    result = discover_classes(
        spark.createDataFrame([(label,) for label in labels], "label string")
    )
    ((classes, response_format),) = rows(result, "classes", "response_format")
    assert classes == ['a "quoted"', "b"]
    assert ResponseFormat.parse(response_format) == ResponseFormat.one_of(classes)


def test_role_order_validation_is_consistent_for_rows_and_arrays(spark):
    orders = [
        order
        for length in range(1, 6)
        for order in itertools.product(["system", "user", "assistant"], repeat=length)
    ]

    def get_expected_verdict(order):
        if not re.fullmatch("s?(ua)*u?", "".join(role[0] for role in order)):
            return "bad_order"
        return "valid" if order[-1] == "assistant" else "no_answer"

    expected = list(map(get_expected_verdict, orders))
    turns = [
        (n, 10**i, role, "x")
        for n, order in enumerate(orders)
        for i, role in enumerate(order)
    ]
    df = spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string"
    )
    assert [row[2] for row in rows(validate_turns(df).verdicts)] == expected
    chats = [([(role, "x") for role in order],) for order in orders]
    assert (
        evaluate_expression(spark, chat_verdict("m"), f"m {MESSAGES_TYPE}", chats)
        == expected
    )


def test_large_conversation_is_validated_across_partitions_and_chunked(
    spark, either_plan
):
    turns = [(1, n, ["user", "assistant"][n % 2], str(n)) for n in range(2500)]
    turns += [
        (2, 0, "user", "a"),
        (2, 0, "user", "b"),
        (3, 0, "User", "a"),
        (4, 0, "user", " \n"),
    ]
    df = spark.createDataFrame(
        turns * 2, "conv_id long, turn long, role string, text string"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result = validate_turns(df, messages_per_row=1000)
    assert rows(result.verdicts) == [
        (1, 2500, "valid"),
        (2, 2, "bad_turn"),
        (3, 1, "bad_role"),
        (4, 1, "empty_content"),
    ]
    chunks = [messages for _, _, messages in rows(result.valid)]
    assert list(map(len, chunks)) == [1000, 1000, 500]
    assert list(itertools.chain(*chunks)) == [turn[2:] for turn in turns[:2500]]
    assert result.quarantine.count() == 4


def test_export_preserves_special_characters_and_overwrites_previous_output(
    spark, tmp_path
):
    def export(*pairs):
        chats = [(n, [("user", q), ("assistant", a)]) for n, (q, a) in enumerate(pairs)]
        df = spark.createDataFrame(chats, f"id int, messages {MESSAGES_TYPE}")
        return rows(
            export_chats(prepare_chats(df, ["yes"]), "id", tmp_path), "messages.content"
        )

    export(("earlier", "yes"))
    text = '"\\\r\n \x00🙂'
    assert export((text, "yes"), (" ", "yes"), ("fine", "maybe")) == [([text, "yes"],)]
    rejected = Store(spark, tmp_path).read("set_aside")
    assert rows(rejected, "verdict") == [("empty_content",), ("unknown_label",)]


def test_naive_bayes_handles_ties_unknown_words_and_long_questions(spark, either_plan):
    examples = spark.createDataFrame(
        [("x", "b"), ("y", "a")], "question string, label string"
    )
    questions = ["x", "x y", "unknown", None, "x " * 50_000]
    df = spark.createDataFrame(list(enumerate(questions)), "id int, question string")
    predictions = NaiveBayes.fit(examples, ["b", "a"]).predict(df, ["id"])
    assert rows(predictions) == [
        (0, "b", pytest.approx(2 / 3)),
        (1, "a", pytest.approx(0.5)),
        (2, "a", 0.5),
        (3, None, None),
        (4, "b", 1.0),
    ]


def test_weights_are_unaffected_by_resuming_partitioning_and_held_out_rows(
    prompts, tmp_path
):
    examples = prompts.filter("split != 'unlabelled'")
    uninterrupted = TuningRun(examples, jobs.CLASSES, tmp_path / "straight")
    uninterrupted.train_until(3)
    train_examples = examples.filter("split = 'train'").repartition(5)
    TuningRun(train_examples, jobs.CLASSES, tmp_path / "stopped").train_until(2)
    resumed = TuningRun(train_examples, jobs.CLASSES, tmp_path / "stopped")
    assert resumed.epoch == 2
    resumed.train_until(3)
    assert np.allclose(
        resumed.model().weights, uninterrupted.model().weights, atol=1e-5
    )
    assert rows(resumed.events(), "epoch", "heldout_loss") == [
        (n, None) for n in range(4)
    ]


def test_loss_starts_at_uniform_baseline_and_decreases(spark, data_dir, prompts):
    events = jobs.training_progress_events(spark, data_dir).orderBy("epoch").collect()
    n_train = prompts.filter("split = 'train'").count()
    assert [event.examples_seen for event in events] == [
        0,
        n_train,
        2 * n_train,
        3 * n_train,
    ]
    assert [events[0].train_loss, events[0].heldout_loss] == pytest.approx(
        [math.log(4)] * 2
    )
    assert all(a.train_loss > b.train_loss for a, b in itertools.pairwise(events))
    assert events[-1].heldout_loss < 1.1


def test_early_stopping_selects_epoch_with_lowest_held_out_loss(spark, data_dir):
    events = jobs.training_length_selection(spark, data_dir).orderBy("epoch").collect()
    improved = [
        b.heldout_loss <= 0.99 * a.heldout_loss
        for a, b in itertools.pairwise(events[1:])
    ]
    assert all(improved[:-1]) and (len(events) == 10 or not improved[-1])
    (chosen,) = [event for event in events if event.chosen]
    assert chosen == min(events, key=lambda event: event.heldout_loss)
    assert chosen.heldout_accuracy >= 0.65


def test_reloaded_classifier_meets_held_out_accuracy_threshold(
    spark, data_dir, prompts
):
    classified = jobs.classifier_tuning_job(spark, data_dir)
    joined = classified.join(prompts, ["prompt_id", "split"]).collect()
    assert len(joined) == prompts.count()
    assert all(
        (row.predicted in jobs.CLASSES) == (row.question is not None) for row in joined
    )
    assert (
        np.mean(
            [row.predicted == row.label for row in joined if row.split == "heldout"]
        )
        >= 0.65
    )


def test_tuned_model_outperforms_stock_model(spark, data_dir, prompts):
    metrics = {
        label: counts for label, *counts in rows(jobs.stock_vs_tuned(spark, data_dir))
    }
    stock_predictions = jobs.classify_stock_model(spark, data_dir).join(
        prompts, "prompt_id"
    )
    stock_correct = stock_predictions.filter(
        "split = 'heldout' AND predicted = label"
    ).count()
    n_held_out, n_stock, n_tuned, n_both = np.sum(
        [metrics[name] for name in jobs.CLASSES], axis=0
    )
    assert n_both <= n_stock == stock_correct < n_tuned and n_tuned >= 0.65 * n_held_out


def test_knn_predicts_most_common_label_among_training_neighbors(
    spark, data_dir, prompts
):
    labels = dict(rows(prompts.filter("split = 'train'"), "prompt_id", "label"))
    predictions = jobs.classify_by_neighbors(spark, data_dir).collect()
    assert len(predictions) == prompts.filter("split = 'heldout'").count()
    for row in predictions:
        votes = Counter(labels[neighbor] for neighbor in set(row.neighbor_ids))
        assert votes.total() == 15 and row.predicted == max(
            sorted(votes), key=votes.get
        )
    assert np.mean([row.predicted == row.label for row in predictions]) >= 0.6


def test_fine_tuning_registers_improved_model(spark, data_dir, prompts, tmp_path):
    with pytest.raises(LookupError, match="no model named"):
        jobs.chat_model_finetuning(spark, data_dir, work_dir=tmp_path)
    jobs.reply_ranker_pretraining(spark, data_dir, work_dir=tmp_path)
    baseline, *epochs = jobs.chat_model_finetuning(
        spark, data_dir, work_dir=tmp_path
    ).collect()
    assert all(a.train_loss > b.train_loss for a, b in itertools.pairwise(epochs))
    assert epochs[-1].heldout_accuracy > baseline.heldout_accuracy + 0.1

    saved = Registry(spark, tmp_path / "models").load("tuned_chat_model")
    classified = classify(
        prompts.filter("split = 'heldout'"), "question", jobs.CLASSES, saved.model
    )
    assert saved.version == epochs[-1].version
    assert classified.agg(F.expr("avg(int(predicted = label))")).first()[0] >= 0.7


def test_fine_tuned_weights_are_independent_of_partition_count(spark, prompts):
    messages = build_conversation(F.lit("Classify."), "question", "label").alias(
        "messages"
    )
    chats = prompts.filter("split = 'train'").select("prompt_id", messages)
    base = ReplyRanker(jobs.CLASSES, np.random.default_rng(0).normal(0, 0.1, (500, 8)))
    weights = []
    for num_partitions in (4, 64):
        with settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            (epoch,) = fine_tune(
                base,
                chats.repartition(num_partitions),
                "prompt_id",
                1,
                steps_per_epoch=2,
            )
        weights.append(epoch.model.weights)
    assert np.allclose(*weights, atol=1e-9) and not np.allclose(
        weights[0], base.weights
    )


def test_registered_models_in_sql_match_reference_results(
    spark, data_dir, prompts, tmp_path
):
    actual = jobs.registered_models_in_sql(spark, data_dir, work_dir=tmp_path).toArrow()
    actual = actual.sort_by("prompt_id").to_pydict()
    saved = Registry(spark, tmp_path / "models").load("question_classifier")
    classified = classify(prompts, "question", jobs.CLASSES, saved.model)
    assert actual["predicted"] == [
        label for _, label in rows(classified, "prompt_id", "predicted")
    ]
    for column, language in (("pinned", "ita"), ("latest", "deu"), ("override", "fra")):
        source = f"(SELECT *, 'eng_Latn' src_lang, '{language}_Latn' tgt_lang FROM tagged_prompts)"
        query = f"SELECT text FROM {with_translation(source, 'question', 'text')} ORDER BY prompt_id"
        assert actual[f"{column}_text"] == [
            text for (text,) in run_sql(data_dir, query)[1]
        ]
