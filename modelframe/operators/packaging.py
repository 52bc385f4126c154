"""Package agents with their required resources and register them in bulk."""

import dataclasses
import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelframe.functions.text import digest
from modelframe.operators.agents import REQUEST_SIGNATURE
from modelframe.operators.tools import expand_tool_names
from modelframe.plans.ordering import latest
from modelframe.sources.store import Store


def list_resources(configs: DataFrame, catalog: DataFrame) -> DataFrame:
    """List each agent's required resources: its endpoint at pos 0, then its expanded tools."""
    endpoints = configs.select(
        "agent_id",
        F.lit(0).alias("pos"),
        F.lit("endpoint").alias("kind"),
        F.col("llm_endpoint").alias("name"),
    )
    return endpoints.unionByName(expand_tool_names(configs, catalog))


def register_agents(configs: DataFrame, resources: DataFrame, path: str) -> Store:
    """Register a version of each new or changed agent, skipping agents with resource errors.

    The store's ``agents`` table has one row per agent_name and version, with the configuration
    and the request signature. The ``resources`` table lists the resources of each version.
    """
    store = Store(configs.sparkSession, path)
    valid_agents = (
        resources.groupBy("agent_id")
        .agg(
            F.bool_or(F.col("kind") == "error").alias("faulty"),
            F.sum(F.xxhash64("pos", "name").cast("decimal(38,0)")).alias(
                "resource_hash"
            ),
        )
        .filter(~F.col("faulty"))
    )
    packaged = configs.join(valid_agents, "agent_id").select(
        F.format_string("agent_%d", "agent_id").alias("agent_name"),
        F.lit(1).alias("version"),
        *configs.columns,
        F.lit(json.dumps(dataclasses.asdict(REQUEST_SIGNATURE))).alias("signature"),
        digest(*configs.columns, "resource_hash").alias("fingerprint"),
    )
    if "agents" in store:
        history = store.read("agents").select("agent_name", "version", "fingerprint")
        current = latest(history, ["agent_name"], "version").toDF(
            "agent_name", "last", "unchanged"
        )
        packaged = (
            packaged.join(current, "agent_name", "left")
            .filter(~F.col("fingerprint").eqNullSafe(F.col("unchanged")))
            .withColumn("version", F.coalesce("last", F.lit(0)) + 1)
            .select(*packaged.columns)
        )
    new_versions = store.append("agents", packaged).select(
        "agent_id", "agent_name", "version"
    )
    store.append("resources", new_versions.join(resources, "agent_id").drop("agent_id"))
    for table in store.tables():
        store.compact(table)
    store.commit()
    return store


def load_agents(
    store: Store, name: str | None = None, version: int | None = None
) -> DataFrame:
    """Load registered agents for ``run_agents``, by default the latest version of every agent.

    Each row has agent_id, agent_name, version, endpoint, agent_prompt and the expanded tool_names
    as of registration. Raises ``LookupError`` for an unknown name or version.
    """
    if "agents" not in store:
        raise LookupError(f"no agents are registered in {store.folder.path}")
    agents = store.read("agents")
    if name is not None:
        agents = agents.filter(F.col("agent_name") == name)
    if version is not None:
        agents = agents.filter(F.col("version") == version)
    if (name, version) != (None, None) and agents.isEmpty():
        raise LookupError(
            f"no agent {name!r} of version {version} in {store.folder.path}"
        )
    functions = store.read("resources").filter(F.col("kind") == "function")
    tools = functions.groupBy("agent_name", "version").agg(
        F.sort_array(F.collect_set("name")).alias("tool_names")
    )
    configs = latest(agents, ["agent_name"], "version").select(
        "agent_name",
        "version",
        "agent_id",
        F.col("llm_endpoint").alias("endpoint"),
        "agent_prompt",
    )
    return configs.join(tools, ["agent_name", "version"], "left")
