"""Embedding models that map text to fixed-length float vectors."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from modelframe.functions.arrays import ColumnOrName
from modelframe.models.backend import Backend
from modelframe.plans.matrices import to_list_array
from modelframe.plans.workspace import ship_package


@dataclass(frozen=True)
class Embedder:
    """An embedding model whose backend takes a list of texts and returns one vector per text.

    Null text yields a null vector without calling the backend, and texts are deduplicated within
    each Arrow batch. A text that still fails after retries fails the job, because searches would
    otherwise silently miss it. With ``raise_errors=False`` it gets a null vector instead.
    """

    backend: Backend
    dimension: int
    batch_size: int = 64
    raise_errors: bool = True

    def __call__(self, text: ColumnOrName) -> Column:
        return self.function(SparkSession.active())(text)

    def function(self, spark: SparkSession) -> Callable[..., Column]:
        """Return the model as a UDF, marked nondeterministic to avoid re-evaluation in filters."""
        ship_package(spark)

        @F.arrow_udf("array<float>")
        def embed(texts: pa.Array) -> pa.Array:
            return self._embed(texts)

        return embed.asNondeterministic()

    def _embed(self, texts: pa.Array) -> pa.Array:
        model = self.backend.load()
        encoded = texts.dictionary_encode()

        def embed_batch(batch: Sequence[str], _attempt: int) -> np.ndarray:
            vectors = np.asarray(model(batch), dtype=np.float32)
            if vectors.shape != (len(batch), self.dimension):
                raise ValueError(
                    f"expected {self.dimension} floats per text, got {vectors.shape}"
                )
            return vectors

        distinct_texts = encoded.dictionary.to_pylist()
        results = self.backend.run(
            embed_batch, distinct_texts, self.batch_size, self.raise_errors
        )
        succeeded = np.array([result.error is None for result in results], dtype=bool)
        vectors = np.array(
            [result.value for result in results if not result.error], np.float32
        )
        return to_list_array(vectors.reshape(-1, self.dimension), succeeded).take(
            encoded.indices
        )
