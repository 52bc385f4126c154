"""Migrate a live vector index to another embedding model.

The successor index is built alongside the current one, which stays searchable and writable. Each
entry records the commit that wrote it, so catching up embeds only the entries changed since the
last sync. A single commit then swaps in the successor.
"""

import dataclasses
import hashlib

from pyspark.sql import functions as F

from modelframe.models.embedding import Embedder
from modelframe.operators.cells import CELL
from modelframe.operators.index_sync import require_valid_vector
from modelframe.operators.vector_index import Indexes, VectorIndex
from modelframe.sources.keyed import COMMIT_COLUMN, DELETED_COLUMN


class Migration:
    """A migration of ``index`` to ``model``. Recreate it with the same arguments to resume."""

    def __init__(self, index: VectorIndex, text_column: str, model: Embedder):
        self._index = index
        self._text = text_column
        self._model = model
        source_state = index.store.properties.get(
            "embedder"
        ), index.store.properties.get("copied_until")
        migration_key = repr(
            (index.identity, source_state, text_column, model.backend.describe())
        )
        self._name = (
            f"successor-{hashlib.sha256(migration_key.encode()).hexdigest()[:16]}"
        )

    def catch_up(self) -> int:
        """Embed entries changed since the last call (all on the first) and return their count."""
        return self._copy_from(self._index.reopened())

    def switch(self) -> VectorIndex:
        """Run a final catch-up and cut over to the successor under the same index name.

        Entries with null text go to the ``set_aside`` table. A concurrent upsert makes the commit
        fail with ``FileExistsError``; no data is lost, so retry the call.
        """
        current = self._index.reopened()
        self._copy_from(current)
        successor = self._successor()
        if current.has_cells and not successor.has_cells:
            successor.build_cells()
        null_text_entries = current.entries().rows.filter(F.isnull(self._text))
        successor.store.replace(
            "set_aside", null_text_entries.drop(current.spec.vector_column)
        )
        if "refused" in current.store:
            successor.store.replace("refused", current.store.read("refused"))
        # Preserve the identity so open handles and streams writing to the index keep working.
        successor.store.properties["identity"] = current.identity
        successor.store.commit()
        current.store.adopt(self._name)
        current.store.commit()
        return current.reopened()

    def _successor(self) -> VectorIndex:
        spec = dataclasses.replace(self._index.spec, dimension=self._model.dimension)
        store = self._index.store
        return Indexes(store.spark, store.folder.path).open_or_create(self._name, spec)

    def _copy_from(self, current: VectorIndex) -> int:
        """Copy new changes, keeping commit numbers so upserts after cutover take precedence."""
        successor = self._successor()
        last_copied_commit = successor.store.properties.get("copied_until", 0)
        if last_copied_commit == current.version:
            return 0
        changes = current.table.read_with_tombstones().filter(
            F.col(COMMIT_COLUMN) > last_copied_commit
        )
        vector_column = successor.spec.vector_column
        changed_count = successor.stage(
            changes.drop(CELL)
            .withColumn(DELETED_COLUMN, F.col(DELETED_COLUMN) | F.isnull(self._text))
            .withColumn(
                vector_column,
                self._model(F.when(~F.col(DELETED_COLUMN), F.col(self._text))),
            )
            .withColumn(
                vector_column,
                require_valid_vector(F.col(vector_column), successor.spec),
            )
        )
        embedder = self._model.backend.describe()
        successor.store.properties.update(
            embedder=embedder, copied_until=current.version
        )
        successor.store.commit()
        return changed_count
