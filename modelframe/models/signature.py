"""Model signatures: input schema, output schema and parameter defaults."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Signature:
    """A model signature. ``inputs`` and ``outputs`` map column names to Spark type names."""

    inputs: Mapping[str, str]
    outputs: Mapping[str, str]
    params: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def infer(
        cls,
        input_df: DataFrame,
        output_df: DataFrame,
        params: Mapping[str, Any] | None = None,
    ) -> "Signature":
        """Infer a signature from an example input and the corresponding model output."""
        return cls(dict(input_df.dtypes), dict(output_df.dtypes), dict(params or {}))

    def check(self, df: DataFrame) -> None:
        """Raise if an input column is missing or has the wrong type. Extra columns are allowed."""
        actual_types = dict(df.dtypes)
        errors = [
            f"{name} must be {expected_type} but is {actual_types.get(name, 'missing')}"
            for name, expected_type in self.inputs.items()
            if actual_types.get(name) != expected_type
        ]
        if errors:
            raise ValueError(
                f"the input does not fit the signature: {'; '.join(errors)}"
            )

    def resolve(self, overrides: Mapping[str, Any] | None = None) -> dict[str, Any]:
        """Validate ``overrides`` and merge them with the default parameters for a single call."""
        resolved = dict(self.params)
        for name, value in (overrides or {}).items():
            if name not in resolved:
                raise ValueError(
                    f"unknown parameter {name!r}; known are {sorted(resolved)}"
                )
            if value is not None:
                if not isinstance(value, type(resolved[name])):
                    raise ValueError(
                        f"parameter {name!r} must be {type(resolved[name]).__name__}"
                    )
                resolved[name] = value
        return resolved
