"""An embedding model trained on unlabelled text, for use when no pretrained model is available.

Uses latent semantic analysis (Deerwester et al., 1990): co-occurring words get similar vectors,
so two texts can be similar without sharing a word. The leading singular vectors are computed by
randomised subspace iteration (Halko et al., 2011), with one pass over the corpus per iteration.
"""

import zlib
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelframe.models.backend import Backend
from modelframe.models.chunks import token_hasher
from modelframe.models.embedding import Embedder
from modelframe.models.softmax import FeatureBatch, features, sparse_product
from modelframe.plans.matrices import aggregate_matrix
from modelframe.plans.workspace import materialize

# Default number of hash buckets. Use more for larger vocabularies.
FEATURE_COUNT = 1 << 15

# Document frequency at which a token's weight is halved. Rare tokens are down-weighted because
# they provide little co-occurrence information.
_SHRINKAGE_CONSTANT = 4


def fit_latent_embedder(
    corpus: DataFrame,
    text_col: str,
    dimension: int = 32,
    feature_count: int = FEATURE_COUNT,
) -> Embedder:
    """Fit an embedder that L2-normalises the sum of a text's ``fit_token_vectors`` vectors."""
    projection = fit_token_vectors(corpus, text_col, dimension, feature_count)
    return Embedder(
        Backend(load_projection, {"projection": projection}), dimension, 1024
    )


def fit_token_vectors(
    corpus: DataFrame,
    text_col: str,
    dimension: int = 32,
    feature_count: int = FEATURE_COUNT,
    iterations: int = 2,
) -> np.ndarray:
    """Fit one vector per hashed token feature (see ``features``) on the full ``corpus``."""
    features_df = materialize(
        corpus.filter(F.isnotnull(text_col)).select(features(text_col, feature_count))
    )

    def count_documents(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        acc[:, 0] += np.bincount(batch[0].flatten().to_numpy(), minlength=feature_count)

    # Feature 0 occurs in every document, so its frequency is the document count and its weight is 0.
    doc_freq = aggregate_matrix(features_df, count_documents, (feature_count, 1))[:, 0]
    idf = np.log((doc_freq[0] + 1) / (doc_freq + 1))
    weights = idf**2 * doc_freq / (doc_freq + _SHRINKAGE_CONSTANT)

    basis = np.random.default_rng(0).standard_normal(
        (feature_count, dimension), dtype=np.float32
    )
    for _ in range(iterations):
        basis = _orthonormalize(
            _multiply_by_covariance(features_df, weights[:, None], basis)
        )
    return (basis * weights[:, None]).astype(np.float32)


def load_projection(projection: np.ndarray) -> Callable:
    feature_count, projection = len(projection), np.asfortranarray(projection)
    hash_tokens = token_hasher(
        lambda token: zlib.crc32(token) % (feature_count - 1) + 1
    )

    def project(texts: Sequence[str]) -> np.ndarray:
        rows, columns = hash_tokens(texts)
        nonzero_indices = np.divmod(
            np.unique(rows * feature_count + columns), feature_count
        )
        vectors = sparse_product(*nonzero_indices, projection, len(texts))
        return vectors / np.maximum(
            np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12
        )

    return project


def _multiply_by_covariance(
    features_df: DataFrame, weights: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``X.T @ X @ basis``, where X has one weighted, L2-normalised row per document."""
    factors = np.asfortranarray(np.hstack([weights * basis, weights**2]))
    broadcast_factors = features_df.sparkSession.sparkContext.broadcast(factors)

    def accumulate(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        matrix = FeatureBatch(batch[0])
        sums = sparse_product(
            matrix.rows, matrix.columns, broadcast_factors.value, len(batch)
        )
        projections = sums[:, :-1] / np.maximum(sums[:, -1:], 1e-12)
        acc += sparse_product(matrix.columns, matrix.rows, projections, len(acc))

    product = aggregate_matrix(features_df, accumulate, basis.shape)
    broadcast_factors.unpersist()
    return weights * product


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    basis = np.zeros(matrix.shape, np.float32)
    nonzero_rows = matrix.any(axis=1)
    if nonzero_rows.any():
        q = np.linalg.qr(matrix[nonzero_rows])[0]
        basis[nonzero_rows, : q.shape[1]] = q
    return basis
