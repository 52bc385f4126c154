"""Jobs that prepare training data, train classifiers and classify users' questions."""

import hashlib
import uuid
from collections.abc import Mapping
from dataclasses import replace
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelframe.functions.formats import ResponseFormat
from modelframe.functions.messages import (
    build_classifier_prompt,
    build_conversation,
    last_message_content,
)
from modelframe.jobs.translation import FRENCH, GERMAN, TRANSLATOR_SIGNATURE
from modelframe.models import latent, softmax
from modelframe.models.chat import RESPONSE_SCHEMA, ChatModel
from modelframe.models.embedding import Embedder
from modelframe.models.naive_bayes import NaiveBayes
from modelframe.models.registry import Registry
from modelframe.models.reply_ranker import ReplyRanker
from modelframe.models.signature import Signature
from modelframe.models.sql import register_saved
from modelframe.models.standins import KeywordClassifier
from modelframe.models.translation import LexiconTranslator
from modelframe.operators.classification import (
    classify,
    compare_classifiers,
    confusion_matrix,
    discover_classes,
    check_labels,
    split_of,
    knn_classify,
    with_split,
)
from modelframe.operators.conversations import (
    export_chats,
    prepare_chats,
    validate_turns,
)
from modelframe.operators.finetuning import Epoch, fine_tune, reply_accuracy
from modelframe.operators.training import TuningRun
from modelframe.plans.sizing import repartition_if_small
from modelframe.plans.workspace import materialize, resolve_work_dir
from modelframe.sources.catalog import Database
from modelframe.sources.store import Store, save_tables
from modelframe.sources.tables import (
    MESSAGES_TYPE,
    create_local_dataframe,
    read_table_stream,
    read_table,
)
from modelframe.streaming.inference import build_classification_stream

# Class labels, in the order they appear in the system prompt.
CLASSES = ["Sports", "News", "Music", "Politics"]
EPOCHS = 3

CHAT_SIGNATURE = Signature({"messages": MESSAGES_TYPE}, {"response": RESPONSE_SCHEMA})
CLASSIFIER_SIGNATURE = Signature({"question": "string"}, {"predicted": "string"})
SCORER_SIGNATURE = Signature(
    {"question": "string"}, {"predicted": "string", "probability": "double"}
)


def class_list_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the classifier's system prompt from the classes found in the labelled table."""
    return discover_classes(_read_prompts(spark, data_dir)).select("classes", "prompt")


def class_label_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate labels against the class list before training and count the rows per label."""
    label_report = check_labels(_read_prompts(spark, data_dir), CLASSES)
    return label_report.withColumnRenamed("label", "tagged_category")


def chat_training_table_job(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    table: str = "chat_training",
    work_dir: str | None = None,
) -> DataFrame:
    """Overwrite a catalog table with one conversation per question and return one row per message.

    No rows are filtered out, and null questions are written as the string "None". A missing
    database is created in the work directory, with a default name derived from a hash of that path.
    """
    work_path = resolve_work_dir(spark, work_dir)
    database = (
        database or f"modelframe_{hashlib.sha256(work_path.encode()).hexdigest()[:12]}"
    )
    chats = _build_chats(_read_prompts(spark, data_dir).fillna("None", ["question"]))
    saved_df = Database.ensure(spark, database, f"{work_path}/{database}").overwrite(
        table, chats
    )
    messages = saved_df.select(
        "prompt_id", F.posexplode("messages").alias("pos", "message")
    )
    return messages.select("prompt_id", "pos", "message.*")


def chat_table_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    messages_per_row: int = 10_000,
    work_dir: str | None = None,
) -> DataFrame:
    """Validate logged conversations for fine-tuning, saving valid ones and quarantining the rest.

    Valid conversations with more than ``messages_per_row`` messages are split into numbered parts.
    """
    validation = validate_turns(
        read_table(spark, data_dir, "conversations"), messages_per_row
    )
    path = f"{resolve_work_dir(spark, work_dir)}/conversations"
    save_tables(spark, path, valid=validation.valid, quarantine=validation.quarantine)
    return validation.verdicts


def chat_split_export(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Export the labelled conversations as JSON Lines by split, and read the files back."""
    prepared_df = prepare_chats(_build_chats(_read_prompts(spark, data_dir)), CLASSES)
    exported_df = export_chats(
        prepared_df, "prompt_id", f"{resolve_work_dir(spark, work_dir)}/chat_export"
    )
    return exported_df.select(
        "prompt_id",
        "split",
        last_message_content("messages").alias("question"),
        last_message_content("messages", "assistant").alias("label"),
    )


def classifier_tuning_job(
    spark: SparkSession,
    data_dir: str,
    *,
    epochs: int = EPOCHS,
    feature_count: int = softmax.FEATURE_COUNT,
    name: str = "question_classifier",
    work_dir: str | None = None,
) -> DataFrame:
    """Tune a classifier on the chat training table, register it, and classify all questions."""
    work_path = resolve_work_dir(spark, work_dir)
    prompts = _read_prompts(spark, data_dir)
    base_model = softmax.SoftmaxClassifier.untrained(CLASSES, feature_count)
    run = TuningRun(
        _prepare_training_chats(prompts, work_path),
        CLASSES,
        _new_run_path(work_path),
        base_model,
    )
    run.train_until(epochs)
    registry = _open_registry(spark, work_path)
    saved_model = registry.load(
        name, registry.save(name, run.model(), CLASSIFIER_SIGNATURE)
    )
    saved_model.signature.check(prompts)
    predictions = classify(
        repartition_if_small(prompts), "question", CLASSES, saved_model.model
    )
    return predictions.select("prompt_id", "split", "predicted")


def registered_models_in_sql(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Register a classifier and two versions of a translator, and call them by name from SQL."""
    work_path = resolve_work_dir(spark, work_dir)
    registry = _open_registry(spark, work_path)
    run = TuningRun(
        _read_labelled_prompts(spark, data_dir), CLASSES, _new_run_path(work_path)
    )
    run.train_until(EPOCHS)
    classifier_version = registry.save(
        "question_classifier", run.model(), CLASSIFIER_SIGNATURE
    )
    translator = LexiconTranslator(read_table(spark, data_dir, "lexicon"))
    pinned_version = registry.save("translator", translator, TRANSLATOR_SIGNATURE)
    german_params = TRANSLATOR_SIGNATURE.resolve({"tgt_lang": GERMAN})
    registry.save(
        "translator", translator, replace(TRANSLATOR_SIGNATURE, params=german_params)
    )

    register_saved(registry, "question_classifier", [classifier_version])
    register_saved(registry, "translator", [pinned_version])
    return spark.sql(
        f"""
        SELECT prompt_id,
               string(parse_json(question_classifier(question, response_format => :format)))
                   AS predicted,
               translator_v{pinned_version}(question) AS pinned_text,
               translator(question) AS latest_text,
               translator_v{pinned_version}(question, tgt_lang => :other) AS override_text
        FROM {{prompts}}
        """,
        args={"format": ResponseFormat.one_of(CLASSES).to_json(), "other": FRENCH},
        prompts=repartition_if_small(read_table(spark, data_dir, "tagged_prompts")),
    )


def reply_ranker_pretraining(
    spark: SparkSession,
    data_dir: str,
    *,
    feature_count: int = latent.FEATURE_COUNT,
    name: str = "base_chat_model",
    work_dir: str | None = None,
) -> DataFrame:
    """Pretrain a small base chat model on question text alone and register it for fine-tuning."""
    questions = _read_prompts(spark, data_dir).filter(split_of("question") == "train")
    model = ReplyRanker.pretrain(
        repartition_if_small(questions), "question", CLASSES, feature_count
    )
    version = _open_registry(spark, work_dir).save(name, model, CHAT_SIGNATURE)
    nonzero_vector_count = int(model.weights.any(axis=1).sum())
    report = [
        {"name": name, "version": version, "vectors_learnt": nonzero_vector_count}
    ]
    return create_local_dataframe(
        spark, report, "name string, version int, vectors_learnt int"
    )


def chat_model_finetuning(
    spark: SparkSession,
    data_dir: str,
    *,
    base: str = "base_chat_model",
    base_version: int | None = None,
    epochs: int = EPOCHS,
    tuning: Mapping[str, float] | None = None,
    name: str = "tuned_chat_model",
    work_dir: str | None = None,
) -> DataFrame:
    """Run distributed fine-tuning of a registered chat model, registering a version per epoch.

    ``base`` names a ``TunableChatModel`` in the registry under ``work_dir``, and ``tuning`` holds
    keyword arguments for ``fine_tune``. Returns the registered version, training loss and held-out
    accuracy per epoch; epoch 0 is the base model.
    """
    work_path = resolve_work_dir(spark, work_dir)
    registry = _open_registry(spark, work_path)
    model = registry.load(base, base_version).model
    chats = materialize(
        _prepare_training_chats(_read_prompts(spark, data_dir), work_path)
    )
    train_df, heldout_df = (
        chats.filter(F.col("split") == split) for split in ("train", "heldout")
    )
    tuned_epochs = fine_tune(model, train_df, "prompt_id", epochs, **(tuning or {}))
    epoch_states = chain([Epoch(model, 0, None)], tuned_epochs)
    events = [
        {
            "epoch": epoch,
            "version": registry.save(name, state.model, CHAT_SIGNATURE),
            "conversations": state.conversations,
            "train_loss": state.mean_loss,
            "heldout_accuracy": reply_accuracy(state.model, heldout_df),
        }
        for epoch, state in enumerate(epoch_states)
    ]
    schema = """epoch int, version int, conversations bigint, train_loss double,
        heldout_accuracy double"""
    return create_local_dataframe(spark, events, schema)


def training_progress_events(
    spark: SparkSession,
    data_dir: str,
    *,
    epochs: int = EPOCHS,
    name: str = "question_classifier",
    work_dir: str | None = None,
) -> DataFrame:
    """Train and register a classifier, and report the losses before training and per epoch."""
    work_path = resolve_work_dir(spark, work_dir)
    run = TuningRun(
        _read_labelled_prompts(spark, data_dir), CLASSES, _new_run_path(work_path)
    )
    run.train_until(epochs)
    _open_registry(spark, work_path).save(name, run.model(), CLASSIFIER_SIGNATURE)
    return run.events().drop("heldout_accuracy")


def training_length_selection(
    spark: SparkSession,
    data_dir: str,
    *,
    epochs: int = EPOCHS,
    max_epochs: int = 10,
    name: str = "question_classifier",
    work_dir: str | None = None,
) -> DataFrame:
    """Train for ``epochs``, resume with early stopping, and register the best epoch's model.

    Training continues up to ``max_epochs`` while the held-out loss improves by 1% per epoch.
    """
    work_path = resolve_work_dir(spark, work_dir)
    examples = _read_labelled_prompts(spark, data_dir)
    path = _new_run_path(work_path)
    TuningRun(examples, CLASSES, path).train_until(epochs)
    run = TuningRun(examples, CLASSES, path)
    run.train_while_improving(max_epochs)
    _open_registry(spark, work_path).save(
        name, run.model(run.best_epoch()), CLASSIFIER_SIGNATURE
    )
    is_best_epoch = (F.col("epoch") == run.best_epoch()).alias("chosen")
    epoch_metrics = run.events().filter(F.col("epoch") > 0)
    return epoch_metrics.select(
        "epoch", "train_rows", "heldout_loss", "heldout_accuracy", is_best_epoch
    )


def stock_vs_tuned(
    spark: SparkSession,
    data_dir: str,
    *,
    model: ChatModel | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Compare the baseline chat model with a tuned classifier on held-out questions, per class."""
    examples = _read_labelled_prompts(spark, data_dir)
    run = TuningRun(examples, CLASSES, _new_run_path(resolve_work_dir(spark, work_dir)))
    run.train_until(EPOCHS)
    heldout_df = examples.filter(F.col("split") == "heldout")
    return compare_classifiers(
        heldout_df, CLASSES, model or KeywordClassifier(), run.model()
    )


def classifier_token_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str = "naive_bayes",
    work_dir: str | None = None,
) -> DataFrame:
    """Train naive Bayes on all labelled questions, register it, and return its token weights."""
    model = NaiveBayes.fit(_read_labelled_prompts(spark, data_dir), CLASSES)
    _open_registry(spark, work_dir).save(name, model, SCORER_SIGNATURE)
    return model.weights()


def saved_classifier_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str = "naive_bayes",
    work_dir: str | None = None,
) -> DataFrame:
    """Train, save and reload a naive Bayes model, then classify questions with a null label."""
    registry = _open_registry(spark, work_dir)
    prompts = _read_prompts(spark, data_dir)
    model = NaiveBayes.fit(prompts.filter(F.col("split") != "unlabelled"), CLASSES)
    saved_model = registry.load(name, registry.save(name, model, SCORER_SIGNATURE))
    unlabelled_df = prompts.filter(F.isnull("label"))
    saved_model.signature.check(unlabelled_df)
    return saved_model.model.predict(unlabelled_df, ["prompt_id"])


def classifier_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full confusion matrix for naive Bayes on held-out questions."""
    prompts = _read_prompts(spark, data_dir)
    split = F.col("split")
    model = NaiveBayes.fit(prompts.filter(split == "train"), CLASSES)
    predictions = model.predict(
        prompts.filter(split == "heldout"), ["prompt_id", "label"]
    )
    return confusion_matrix(predictions, CLASSES)


def classify_stock_model(
    spark: SparkSession, data_dir: str, *, model: ChatModel | None = None
) -> DataFrame:
    """Classify each question with an untuned chat model; return the raw reply and validated label."""
    prompts = repartition_if_small(read_table(spark, data_dir, "tagged_prompts"))
    predictions = classify(prompts, "question", CLASSES, model or KeywordClassifier())
    return predictions.select(
        "prompt_id", F.col("reply").alias("response"), "predicted"
    )


def classify_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    model: ChatModel | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Classify a stream of questions, maintaining daily total and label-match counts per class."""
    prompts = read_table_stream(spark, data_dir, "tagged_prompts")
    path = f"{resolve_work_dir(spark, work_dir)}/classify_stream"
    store = build_classification_stream(
        prompts, CLASSES, model or KeywordClassifier(), path
    ).drain()
    return store.read("daily_counts")


def classify_by_neighbors(
    spark: SparkSession,
    data_dir: str,
    *,
    model: Embedder | None = None,
    count: int = 15,
    recall: float = 0.8,
) -> DataFrame:
    """Classify held-out questions by k-NN voting over the training set, without fine-tuning.

    If no embedding model is given, one is fitted on the training questions' text alone.
    Voting is robust to missing some of the nearest neighbors, so a moderate ``recall`` is enough.
    """
    prompts = _read_prompts(spark, data_dir)
    split = F.col("split")
    train_df = repartition_if_small(prompts.filter(split == "train"))
    heldout_df = prompts.filter(split == "heldout").select(
        "prompt_id", "label", "question"
    )
    model = model or latent.fit_latent_embedder(train_df, "question")
    predictions = knn_classify(heldout_df, train_df, "prompt_id", model, count, recall)
    return predictions.select("prompt_id", "label", "predicted", "neighbor_ids")


def _read_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    prompts = read_table(spark, data_dir, "tagged_prompts")
    return with_split(prompts.withColumnRenamed("tagged_category", "label"), CLASSES)


def _read_labelled_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_prompts(spark, data_dir).filter(F.col("split") != "unlabelled")


def _build_chats(prompts: DataFrame) -> DataFrame:
    messages = build_conversation(
        build_classifier_prompt(F.lit(CLASSES)), "question", "label"
    )
    return prompts.select("prompt_id", messages.alias("messages"))


def _prepare_training_chats(prompts: DataFrame, work_path: str) -> DataFrame:
    """Write the chat training table, quarantine invalid rows and return the valid ones."""
    store = Store(prompts.sparkSession, f"{work_path}/training_data")
    chats = store.replace("chats", _build_chats(repartition_if_small(prompts)))
    prepared_df = prepare_chats(chats, CLASSES)
    is_valid = F.col("verdict") == "valid"
    store.replace(
        "set_aside", prepared_df.filter(~is_valid).select(*chats.columns, "verdict")
    )
    store.commit()
    return prepared_df.filter(is_valid)


def _open_registry(spark: SparkSession, work_dir: str | None) -> Registry:
    return Registry(spark, f"{resolve_work_dir(spark, work_dir)}/models")


def _new_run_path(work_path: str) -> str:
    return f"{work_path}/tuning_runs/{uuid.uuid4().hex}"
