"""A model registry that saves and loads models by name and version.

Models are dataclasses. DataFrames are stored as Parquet, matrices as arrays, and functions by
import path. Loading resolves those paths, so only load from a registry whose writers you trust.
"""

import dataclasses
import pkgutil
from collections.abc import Mapping
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from modelframe.models.signature import Signature
from modelframe.sources.store import Store


@dataclasses.dataclass(frozen=True)
class SavedModel:
    name: str
    version: int
    model: Any
    signature: Signature


@dataclasses.dataclass(frozen=True)
class Registry:
    spark: SparkSession
    root: str

    def __contains__(self, name: str) -> bool:
        return "model" in Store(self.spark, f"{self.root}/{name}").properties

    def save(self, name: str, model: Any, signature: Signature) -> int:
        """Save a new version of ``name`` and return its number. Earlier versions stay loadable."""
        store = Store(self.spark, f"{self.root}/{name}")
        store.clear()
        store.properties["model"] = _serialize(model, store, "model")
        store.properties["signature"] = dataclasses.asdict(signature)
        return store.commit()

    def load(self, name: str, version: int | None = None) -> SavedModel:
        """Load the given version of ``name``, defaulting to the latest."""
        store = Store(self.spark, f"{self.root}/{name}")
        if "model" not in store.properties:
            raise LookupError(f"no model named {name!r} in {self.root}")
        if version is not None:
            store = store.at(version)
        model = _deserialize(store.properties["model"], store)
        return SavedModel(
            name, store.version, model, Signature(**store.properties["signature"])
        )


def _serialize(value: Any, store: Store, field_path: str) -> Any:
    if isinstance(value, DataFrame):
        store.replace(field_path, value)
        return {"table": field_path}
    if isinstance(value, np.ndarray):
        store.put_array(field_path, value)
        return {"array": field_path}
    if isinstance(value, Mapping):
        return {
            "map": {
                key: _serialize(value[key], store, f"{field_path}.{key}")
                for key in value
            }
        }
    if isinstance(value, (list, tuple)):
        return [
            _serialize(item, store, f"{field_path}.{i}") for i, item in enumerate(value)
        ]
    if dataclasses.is_dataclass(value) and not isinstance(value, type):
        fields = {
            f.name: getattr(value, f.name) for f in dataclasses.fields(value) if f.init
        }
        return {
            "class": _import_path(type(value)),
            "fields": _serialize(fields, store, field_path),
        }
    if callable(value):
        return {"function": _import_path(value)}
    return value


def _deserialize(serialized: Any, store: Store) -> Any:
    match serialized:
        case {"table": name}:
            return store.read(name)
        case {"array": name}:
            return store.array(name)
        case {"map": entries}:
            return {key: _deserialize(entry, store) for key, entry in entries.items()}
        case {"class": path, "fields": fields}:
            return pkgutil.resolve_name(path)(**_deserialize(fields, store))
        case {"function": path}:
            return pkgutil.resolve_name(path)
        case list():
            return [_deserialize(item, store) for item in serialized]
    return serialized


def _import_path(obj: Any) -> str:
    path = f"{obj.__module__}:{getattr(obj, '__qualname__', '<unnamed>')}"
    if "<" in path:
        raise ValueError(f"cannot save {path}: define it at the top level of a module")
    return path
