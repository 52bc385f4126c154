"""Resolve agent tool names and execute tool calls in bulk."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelframe.functions import strict_json
from modelframe.functions.arrays import ColumnOrName
from modelframe.functions.text import ascii_lower, digest, token_set
from modelframe.operators.keyword_search import (
    keyword_search,
    corpus_search_columns,
    query_search_columns,
)
from modelframe.plans.blocks import FEATURES, SCOPE, SCOPES
from modelframe.plans.joins import DIGEST, LookupTable, compute_on_distinct, salted_join
from modelframe.plans.matching import EntryTable
from modelframe.plans.ordering import top_n_per_group
from modelframe.plans.sizing import broadcast_if_small, fits_broadcast
from modelframe.plans.workspace import materialize, materialize_if_nondeterministic

SEARCH_RESULT = ("status", "source_id", "text", "shared")
SEARCH_PARAMETERS = json.dumps(
    {
        "type": "object",
        "properties": {"query": {"type": "string"}},
        "required": ["query"],
    }
)


class Tools(Protocol):
    def parameters(self, name: Column) -> Column:
        """Return the JSON Schema of a tool's arguments, as declared to the model."""

    def run(self, calls: DataFrame) -> DataFrame:
        """Add ``status`` and result columns to each call. Identical calls get identical results.

        A call has ``name``, ``arguments`` and, when made by an agent, the caller's ``user_email``.
        """


@dataclass(frozen=True)
class PassageSearch:
    """Provides one search tool per ``tool_name`` in ``passages``, taking ``{"query": text}``.

    The status is unknown_tool (not in ``catalog``, if given), not_search (no passages),
    bad_arguments, no_match or ok. Passages are tokenized once and reused across turns. If they are
    small enough to broadcast, calls are not shuffled; otherwise calls are deduplicated first.
    """

    passages: DataFrame
    catalog: DataFrame | None = None

    @classmethod
    def as_one_tool(cls, passages: DataFrame, name: str) -> "PassageSearch":
        """Create a single tool that searches all passages."""
        return cls(passages.withColumn("tool_name", F.lit(name)))

    def parameters(self, name: Column) -> Column:
        return F.lit(SEARCH_PARAMETERS)

    def run(self, calls: DataFrame) -> DataFrame:
        flagged = self._known.attach(materialize_if_nondeterministic(calls))
        is_search_tool = F.coalesce("_searches", F.lit(False))
        error_status = F.when(F.isnull("_searches"), "unknown_tool").otherwise(
            "not_search"
        )
        rejected = flagged.filter(~is_search_tool).select(
            *calls.columns, error_status.alias("status")
        )
        accepted = flagged.filter(is_search_tool).select(*calls.columns)
        if self._corpus.shared:
            results = self._search(
                accepted.withColumn("_call", F.struct(*calls.columns)), "_call"
            )
            results = results.select("_call.*", *SEARCH_RESULT)
        else:
            results = compute_on_distinct(accepted, ["name", "arguments"], self._search)
        return results.unionByName(rejected, allowMissingColumns=True)

    def _search(self, calls: DataFrame, key: str = DIGEST) -> DataFrame:
        status = F.when(F.isnull("_query"), "bad_arguments").alias("status")
        queries = _with_query(calls).select(
            key, status, *query_search_columns("_query", F.col("name"))
        )
        matches = keyword_search(
            self._corpus, "source_id", queries, [key], keep_unmatched=True
        )
        return matches.withColumn("status", _outcome()).select(key, *SEARCH_RESULT)

    @cached_property
    def _corpus(self) -> EntryTable:
        source_id = F.col("passage_id").alias("source_id")
        search_cols = corpus_search_columns("text", F.col("tool_name"))
        return EntryTable(
            materialize(self.passages.select(source_id, "text", *search_cols))
        )

    @cached_property
    def _known(self) -> LookupTable:
        tools = self._corpus.rows.select(F.col(SCOPE).alias("name")).distinct()
        tools = tools.withColumn("_searches", F.lit(True))
        if self.catalog is not None:
            catalog_tools = self.catalog.select(F.col("full_name").alias("name"))
            tools = catalog_tools.join(tools, "name", "left").fillna(False)
        return LookupTable(tools, "name")


@dataclass(frozen=True)
class MailboxSearch:
    """A search tool restricted to the emails addressed to the caller.

    The address comes from the request, never from the model's arguments, and is compared
    ignoring ASCII case. ``emails`` has the columns id, to_email and content.
    """

    emails: DataFrame

    def search(self, df: DataFrame, query: Column, count: int) -> DataFrame:
        """Search each row's ``user_email`` mailbox and add ``hits``, or null if nothing matches.

        A hit holds the rank, email id and shared token count. Queries are deduplicated by
        mailbox and token set.
        """

        def search_distinct(requests: DataFrame) -> DataFrame:
            requests = materialize(requests.dropna())
            queries = requests.select(
                DIGEST, _token_list(), F.array("_mailbox").alias(SCOPES)
            )
            corpus = self._mail_of(requests.select("_mailbox").distinct(), count)
            matches = keyword_search(
                corpus, "id", queries, [DIGEST], count, large_corpus=True
            )
            hits = F.sort_array(F.collect_list(F.struct("rank", "id", "shared")))
            return matches.groupBy(DIGEST).agg(hits.alias("hits"))

        requests = df.withColumns(
            {"_mailbox": ascii_lower("user_email"), "_tokens": _tokens(query)}
        )
        dedup_cols = ["_mailbox", "_tokens"]
        return compute_on_distinct(requests, dedup_cols, search_distinct).drop(
            *dedup_cols
        )

    def parameters(self, name: Column) -> Column:
        return F.lit(SEARCH_PARAMETERS)

    def run(self, calls: DataFrame) -> DataFrame:
        top_hit = F.get("hits", 0)
        matches = self.search(_with_query(calls), F.col("_query"), 1).withColumns(
            {
                "status": F.when(F.isnull("_query"), "bad_arguments"),
                "source_id": top_hit["id"],
                "shared": top_hit["shared"],
            }
        )
        matches = materialize(matches.drop("_query", "hits"))
        texts = self.emails.select("id", "content").toDF("source_id", "text")
        source_ids = broadcast_if_small(matches.select("source_id").distinct())
        matched_texts = texts.join(source_ids, "source_id", "left_semi")
        hits = salted_join(matches, matched_texts, ["source_id"], "left")
        return hits.withColumn("status", _outcome()).select(
            *calls.columns, *SEARCH_RESULT
        )

    def _mail_of(self, mailboxes: DataFrame, count: int) -> DataFrame:
        emails = self.emails.dropna(subset=["to_email", "content"])
        emails = emails.withColumn("_mailbox", ascii_lower("to_email"))
        # If the mailbox list is small enough to broadcast, filter to it before tokenizing.
        if fits_broadcast(mailboxes):
            emails = emails.join(F.broadcast(mailboxes), "_mailbox", "left_semi")
        emails = emails.select("id", "_mailbox", _tokens("content").alias("_tokens"))
        # Among emails with the same mailbox and token set, only the lowest ids can be returned.
        hashed = emails.withColumn("letter", digest("_mailbox", "_tokens"))
        candidates = top_n_per_group(hashed, ["letter"], ["id"], count)
        return candidates.select("id", "_tokens", "_mailbox").toDF(
            "id", FEATURES, SCOPE
        )


@dataclass(frozen=True)
class ToolRouter:
    """Routes each call to a tool by name, falling back to ``default``."""

    named: Mapping[str, Tools]
    default: Tools

    def parameters(self, name: Column) -> Column:
        schemas = [
            F.when(name == key, tool.parameters(name))
            for key, tool in self.named.items()
        ]
        return F.coalesce(*schemas, self.default.parameters(name))

    def run(self, calls: DataFrame) -> DataFrame:
        name = F.col("name")
        results = self.default.run(
            calls.filter(name.isNull() | ~name.isin(*self.named))
        )
        for (key,) in sorted(
            calls.filter(name.isin(*self.named)).select(name).distinct().collect()
        ):
            tool_results = self.named[key].run(calls.filter(name == key))
            results = results.unionByName(tool_results, allowMissingColumns=True)
        return results


def expand_tool_names(configs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Expand each agent's ``tool_names`` into rows of agent_id, 1-based pos, kind and name.

    A name ending in ``*`` expands to every function in its catalog and schema; the third
    part is ignored. Nulls and wildcards without exactly three parts get kind error. Any
    other name is treated as a literal function name. Duplicates are preserved.
    """
    entry = F.col("entry")
    parts = F.split(entry, r"\.")
    is_wildcard = entry.endswith("*") & (F.array_size(parts) == 3)
    entries = configs.select(
        "agent_id", F.posexplode("tool_names").alias("place", "entry")
    )
    entries = entries.withColumns(
        {
            "catalog_name": F.when(is_wildcard, F.get(parts, 0)),
            "schema_name": F.when(is_wildcard, F.get(parts, 1)),
        }
    )
    functions = catalog.select("catalog_name", "schema_name", "full_name")
    is_malformed = entry.isNull() | (entry.endswith("*") & ~is_wildcard)
    return (
        LookupTable(functions, "catalog_name", "schema_name")
        .attach(entries)
        .filter(F.isnull("catalog_name") | F.isnotnull("full_name"))
        .select(
            "agent_id",
            (F.col("place") + 1).alias("pos"),
            F.when(is_malformed, "error").otherwise("function").alias("kind"),
            F.coalesce("full_name", entry).alias("name"),
        )
    )


def with_expanded_tools(configs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Replace each agent's ``tool_names`` with the distinct catalog functions they resolve to."""
    names = catalog.select(F.col("full_name").alias("name"))
    existing = LookupTable(names, "name").attach(
        expand_tool_names(configs, catalog), "left_semi"
    )
    tool_names = F.sort_array(F.collect_set("name")).alias("tool_names")
    tools_by_agent = existing.groupBy("agent_id").agg(tool_names)
    return configs.drop("tool_names").join(tools_by_agent, "agent_id", "left")


def catalog_of(passages: DataFrame) -> DataFrame:
    """Return the distinct search tools in ``passages``, using the function catalog schema."""
    parts = F.split("tool_name", r"\.")
    return passages.select(
        F.col("tool_name").alias("full_name"),
        F.get(parts, 0).alias("catalog_name"),
        F.get(parts, 1).alias("schema_name"),
    ).distinct()


def _with_query(calls: DataFrame) -> DataFrame:
    argument = strict_json.get_member(strict_json.parse("arguments"), "query")
    return calls.withColumn("_query", argument).withColumn(
        "_query", strict_json.string_value("_query")
    )


def _tokens(text: ColumnOrName) -> Column:
    """Join the sorted distinct tokens of ``text`` into one string to minimize shuffle size."""
    return F.array_join(F.sort_array(token_set(text)), " ")


def _token_list() -> Column:
    return F.array_remove(F.split("_tokens", " "), "").alias(FEATURES)


def _outcome() -> Column:
    return F.coalesce(
        "status", F.when(F.isnull("source_id"), "no_match").otherwise("ok")
    )
