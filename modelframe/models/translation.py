"""Translation models: a wrapper for user-supplied models and a word-for-word lexicon translator."""

import string
import warnings
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelframe.functions.text import LETTER, matches, runs_of, to_sql_literal
from modelframe.models.backend import Backend, CallResult
from modelframe.models.chunks import split_into_chunks, join_chunks
from modelframe.plans.joins import DIGEST, LookupTable, compute_on_distinct, salted_join
from modelframe.plans.sizing import fits_broadcast
from modelframe.plans.workspace import ship_package

LANGUAGE_PAIR_COLUMNS = ("src_lang", "tgt_lang")

_LETTER_RUN = regex.compile(f"{LETTER}+")


class Translator(Protocol):
    """Translation interface. ``src_lang`` and ``tgt_lang`` are columns and may vary by row."""

    def check_pair(self, source: str, target: str) -> None:
        """Raise or warn on an unsupported language pair before translating a whole table."""

    def with_support(self, df: DataFrame) -> DataFrame:
        """Add a ``supported`` column: whether the model supports the row's language pair."""

    def translate(
        self, df: DataFrame, text: Column, output_col: str, error_col: str | None = None
    ) -> DataFrame:
        """Add the translation of ``text`` as ``output_col``. Nulls skip the model and stay null.

        If ``error_col`` is set, call errors are recorded there instead of failing the query.
        """


@dataclass(frozen=True)
class BatchTranslator:
    """Wraps a user-supplied backend whose callable takes ``(texts, src_lang, tgt_lang)``.

    Each distinct text is translated once per language pair. Texts are batched by pair and length
    to minimize padding. Surrounding whitespace is stripped before the call and restored after it,
    so translated segments can be concatenated. ``languages`` lists the supported language codes.
    """

    backend: Backend
    languages: Sequence[str]
    batch_size: int = 16
    raise_errors: bool = True

    def check_pair(self, source: str, target: str) -> None:
        if source not in self.languages or target not in self.languages:
            raise ValueError(f"the model does not translate from {source} to {target}")

    def with_support(self, df: DataFrame) -> DataFrame:
        source, target = (
            F.col(name).isin(*self.languages) for name in LANGUAGE_PAIR_COLUMNS
        )
        return df.withColumn("supported", F.coalesce(source & target, F.lit(False)))

    def translate(
        self, df: DataFrame, text: Column, output_col: str, error_col: str | None = None
    ) -> DataFrame:
        ship_package(df.sparkSession)
        result = self._function(self.raise_errors and not error_col)(
            *LANGUAGE_PAIR_COLUMNS, "_text"
        )
        columns = {output_col: F.col("_outcome.text")}
        if error_col:
            columns[error_col] = F.col("_outcome.error")
        translated_df = compute_on_distinct(
            df.withColumn("_text", text),
            [*LANGUAGE_PAIR_COLUMNS, "_text"],
            lambda distinct_df: distinct_df.withColumn("_outcome", result),
        )
        return translated_df.withColumns(columns).drop("_text", "_outcome")

    def as_sql(
        self, spark: SparkSession, name: str, source: str, target: str, text: str
    ) -> str:
        """Register the translation UDF as ``name`` and return a SQL expression that calls it."""
        spark.udf.register(name, self._function(raise_errors=True))
        return f"{name}({source}, {target}, {text}).text"

    def _function(self, raise_errors: bool) -> Callable[..., Column]:
        @F.arrow_udf("text string, error string")
        def call_translator(
            sources: pa.Array, targets: pa.Array, texts: pa.Array
        ) -> pa.Array:
            requests = zip(
                sources.to_pylist(), targets.to_pylist(), texts.to_pylist(), strict=True
            )
            results = self._translate_all(list(requests), raise_errors)
            result_type = pa.struct({"text": pa.string(), "error": pa.string()})
            return pa.array(
                [(result.value, result.error) for result in results], result_type
            )

        return call_translator.asNondeterministic()

    def _translate_all(
        self, requests: list[tuple], raise_errors: bool
    ) -> list[CallResult]:
        model = self.backend.load()
        requests_by_pair = defaultdict(list)
        translated = {}
        for source, target, text in requests:
            if text and not text.isspace():
                requests_by_pair[source, target].append((source, target, text))

        def translate_batch(
            batch: Sequence[tuple[str, str, str]], _attempt: int
        ) -> list[str]:
            texts = [text for _, _, text in batch]
            outputs = model([text.strip() for text in texts], *batch[0][:2])
            return [
                t.replace(t.strip(), out, 1)
                for t, out in zip(texts, outputs, strict=True)
            ]

        for pair, group in requests_by_pair.items():
            self.check_pair(*pair)
            group.sort(key=lambda request: len(request[2]))
            results = self.backend.run(
                translate_batch, group, self.batch_size, raise_errors
            )
            translated.update(zip(group, results, strict=True))
        return [
            translated.get(request) or CallResult(request[2], 0, None)
            for request in requests
        ]


@dataclass(frozen=True)
class LexiconTranslator:
    """Translates each run of letters by case-insensitive lookup, leaving other text unchanged.

    ``lexicon`` has columns src_lang, tgt_lang, src_token (lowercase), tgt_token and weight. The
    highest-weight entry is used, with ties broken by the smallest tgt_token. A small lexicon is
    broadcast to avoid shuffling the texts; a larger one is joined to the distinct texts' tokens.
    """

    lexicon: DataFrame

    def check_pair(self, source: str, target: str) -> None:
        if self._dictionaries is not None:
            supported = (source, target) in self._dictionaries.value
        else:
            supported = not self.lexicon.filter(
                F.array(*LANGUAGE_PAIR_COLUMNS) == F.lit([source, target])
            ).isEmpty()
        if not supported:
            warnings.warn(
                f"no words from {source} to {target}; texts stay unchanged",
                stacklevel=2,
            )

    def with_support(self, df: DataFrame) -> DataFrame:
        return self._pairs.attach(df).fillna(False, ["supported"])

    def translate(
        self, df: DataFrame, text: Column, output_col: str, error_col: str | None = None
    ) -> DataFrame:
        ship_package(df.sparkSession)
        if error_col:
            df = df.withColumn(error_col, F.lit(None).cast("string"))
        if self._dictionaries is not None:
            return df.withColumn(
                output_col, self._substitution()(*LANGUAGE_PAIR_COLUMNS, text)
            )
        return compute_on_distinct(
            df.withColumn("_text", text),
            [*LANGUAGE_PAIR_COLUMNS, "_text"],
            lambda distinct_df: self._translate_by_join(distinct_df, output_col),
        ).drop("_text")

    def as_sql(
        self, spark: SparkSession, name: str, source: str, target: str, text: str
    ) -> str:
        """Return a SQL translation expression, registering its UDF or temp view as ``name``."""
        if self._dictionaries is not None:
            spark.udf.register(name, self._substitution())
            return f"{name}({source}, {target}, {text})"
        self._best_entries.toDF("source", "target", "word", "meaning").createTempView(
            name
        )
        return f"""if({text} IS NULL, NULL, (
            SELECT array_join(sort_array(collect_list(
                named_struct('pos', pos, 'run', coalesce(meaning, col)))).run, '')
            FROM (SELECT *, {source} AS source, {target} AS target,
                         if(col RLIKE {to_sql_literal(runs_of(LETTER))}, lower(col), NULL) AS word
                  FROM posexplode(regexp_extract_all({text}, {to_sql_literal(_token_run_pattern())}, 0)))
            LEFT JOIN {name} USING (source, target, word)))"""

    def _substitution(self) -> Callable[..., Column]:
        dictionaries = self._dictionaries

        @F.arrow_udf("string")
        def substitute(
            sources: pa.Array, targets: pa.Array, texts: pa.Array
        ) -> pa.Array:
            return _substitute_by_pair(sources, targets, texts, dictionaries.value)

        return substitute.asNondeterministic()

    @cached_property
    def _pairs(self) -> LookupTable:
        pairs_df = self.lexicon.select(*LANGUAGE_PAIR_COLUMNS).distinct()
        return LookupTable(
            pairs_df.withColumn("supported", F.lit(True)), *LANGUAGE_PAIR_COLUMNS
        )

    @cached_property
    def _best_entries(self) -> DataFrame:
        sort_key = F.struct(-F.col("weight").cast("long"), "tgt_token")
        best_token = F.min(sort_key)["tgt_token"].alias("tgt_token")
        return self.lexicon.groupBy(*LANGUAGE_PAIR_COLUMNS, "src_token").agg(best_token)

    @cached_property
    def _dictionaries(self) -> Broadcast | None:
        if not fits_broadcast(self.lexicon):
            return None
        dictionaries = defaultdict(dict)
        best_last_order = [("weight", "ascending"), ("tgt_token", "descending")]
        entries = self.lexicon.toArrow().sort_by(best_last_order)
        columns = (
            entries.select([*LANGUAGE_PAIR_COLUMNS, "src_token", "tgt_token"])
            .to_pydict()
            .values()
        )
        for source, target, word, translation in zip(*columns, strict=True):
            dictionaries[source, target][word] = translation
        return self.lexicon.sparkSession.sparkContext.broadcast(dict(dictionaries))

    def _translate_by_join(self, texts: DataFrame, output_col: str) -> DataFrame:
        tokens_df = (
            texts.filter(F.isnotnull("_text"))
            .select(
                DIGEST,
                *LANGUAGE_PAIR_COLUMNS,
                F.posexplode_outer(matches("_text", _token_run_pattern())),
            )
            .withColumn(
                "src_token", F.when(F.col("col").rlike(runs_of(LETTER)), F.lower("col"))
            )
        )
        joined_df = salted_join(
            tokens_df, self._best_entries, [*LANGUAGE_PAIR_COLUMNS, "src_token"], "left"
        )
        indexed_token = F.struct("pos", F.coalesce("tgt_token", "col").alias("text"))
        translation = F.array_join(
            F.sort_array(F.collect_list(indexed_token))["text"], ""
        )
        return joined_df.groupBy(DIGEST).agg(translation.alias(output_col))


def _token_run_pattern() -> str:
    """Return a Spark regex that matches a run of letters or a run of non-letters."""
    return f"{runs_of(LETTER)}|[^{runs_of(LETTER).removesuffix('+')}]+"


def _substitute_by_pair(
    sources: pa.Array, targets: pa.Array, texts: pa.Array, dictionaries: dict
) -> pa.Array:
    indices_by_pair = defaultdict(list)
    for index, pair in enumerate(
        zip(sources.to_pylist(), targets.to_pylist(), strict=True)
    ):
        indices_by_pair[pair].append(index)
    translated = [
        _substitute(texts.take(indices), dictionaries.get(pair, {}))
        for pair, indices in indices_by_pair.items()
    ]
    order = np.argsort(np.concatenate(list(indices_by_pair.values())))
    return pc.if_else(texts.is_valid(), pa.concat_arrays(translated).take(order), None)


def _substitute(texts: pa.Array, dictionary: dict[str, str]) -> pa.Array:
    def translate_word(match: regex.Match) -> str:
        return dictionary.get(match[0].lower(), match[0])

    chunks, offsets = split_into_chunks(texts, string.ascii_letters)
    translated = [
        _LETTER_RUN.sub(translate_word, chunk)
        for chunk in chunks.dictionary.to_pylist()
    ]
    return join_chunks(
        pa.array(translated, pa.large_string()).take(chunks.indices), offsets
    )
