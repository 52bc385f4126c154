"""Exact Jaccard similarity self-join on word shingles, with near-duplicate clustering.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Prefix filtering assigns each set to cells (buckets) keyed by its rarest shingles, so that
   similar sets share a cell.
3. Each tile of a cell is indexed by an R-tree of count vectors, which gives an upper bound on
   the overlap of every pair without reading the sets.
4. Candidate pairs that pass the bound are verified against their texts.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelframe.llm.components import LINKS_SCHEMA, connected_components, dense_ranks
from modelframe.llm.count_tree import CountForest
from modelframe.llm.ragged import changes, slices_by_size
from modelframe.llm.rows import attach, unique_column_name, id_from_key, row_key
from modelframe.llm.shingles import FREQUENCY_SLOTS, CountVectors, ShingleSets
from modelframe.llm.texts import BATCH_BYTES, split_batches, utf8, with_text_results
from modelframe.llm.tiles import (
    ONLY,
    assign_block,
    block_count,
    replicate_to_tiles,
    map_tiles,
    find_shared_cells,
)
from modelframe.plans.joins import LookupTable, salted_join
from modelframe.plans.matrices import aggregate_matrix
from modelframe.plans.sizing import repartition_if_small
from modelframe.plans.workspace import materialize, prepare_workers
from modelframe.sources.tables import empty_table

# Switch to the exhaustive pass once no cell has more sets than this outside its largest group.
_OUTLIER_THRESHOLD = 8
# Also switch once a scouting pass grows the edge count by no more than this fraction.
_MIN_PROGRESS_RATIO = 0.1


class JaccardJoin:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words yields a single shingle. A null or blank text has no shingles and
    never matches. ``threshold`` is compared exactly, to six decimal places. A task compares at
    most two blocks of about ``block_rows`` sets at a time.

    The constructor eagerly reads the documents and materializes the candidates, which are
    reused by all methods.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        id_column: str = "doc_id",
        text: str = "text",
        block_rows: int = 512,
    ):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold above 0 and at most 1"
            )
        prepare_workers(docs.sparkSession)
        self._docs = docs
        self._key = row_key(id_column, text)
        self._block_rows = block_rows
        self._shingle = partial(ShingleSets.of, width=shingle_words)
        self._threshold = Fraction(round(threshold * 10**6), 10**6)
        texts = repartition_if_small(docs).select(
            self._key.alias("key"), utf8(text).alias("text")
        )
        self._sets = self._profile(texts)
        representatives = self._sets.filter("key = original")
        postings = representatives.select("key", F.explode("prefix").alias("cell"))
        points = representatives.select("key", "point").dropDuplicates(["key"])
        self._members = self._promising(
            materialize(find_shared_cells(postings).distinct()), points
        )
        candidate_keys = LookupTable(
            materialize(self._members.select("key").distinct()), "key"
        )
        self._texts = materialize(
            candidate_keys.attach(texts, "left_semi").dropDuplicates(["key"])
        )
        self._points = materialize(candidate_keys.attach(points, "left_semi"))

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct sets: ``left_id``, ``right_id``, ``similarity``.

        Each set is identified by its smallest document id, the ``original_id`` in ``groups``.
        """
        edges = self._links(self._open_cells(self._no_groups()), scouting=False)
        ids = [
            id_from_key("left").alias("left_id"),
            id_from_key("right").alias("right_id"),
        ]
        return edges.select(*ids, "similarity")

    def groups(self) -> DataFrame:
        """Return the documents with ``n_shingles``, ``original_id`` and ``component_id`` added.

        ``component_id`` is the smallest id in the connected component. It is null only if every
        id in the component is null.
        """
        ids = [
            id_from_key("original").alias("original_id"),
            id_from_key("root").alias("component_id"),
        ]
        return attach(
            self._docs, self._key, self._roots().select("key", "n_shingles", *ids)
        )

    def one_per_group(self) -> DataFrame:
        """Deduplicate, keeping unmatched documents and the one with the smallest id per group."""
        dedup_col = unique_column_name(self._docs, "stays")
        grouped = self._roots().filter(
            "key != root OR (repeats > 1 AND n_shingles > 0)"
        )
        dedup_key = F.when(F.col("key") == F.col("root"), F.col("key")).otherwise(
            F.lit(b"")
        )
        marked = attach(
            self._docs, self._key, grouped.select("key", dedup_key.alias(dedup_col))
        )
        result = marked.filter(F.col(dedup_col).isNull())
        if not grouped.filter("key = root").isEmpty():
            result = result.union(
                marked.filter(F.octet_length(dedup_col) > 0).dropDuplicates([dedup_col])
            )
        return result.drop(dedup_col)

    def _profile(self, texts: DataFrame) -> DataFrame:
        """Compute ``n_shingles``, ``prefix``, ``point`` and ``original`` for each keyed row.

        ``original`` is the smallest ``key`` among the rows with the same shingle set.
        """
        shingle = self._shingle
        threshold = self._threshold

        def count_shingles(acc: np.ndarray, batch: pa.RecordBatch) -> None:
            for chunk in split_batches([batch]):
                np.add.at(acc.reshape(-1), shingle(chunk["text"]).slots, 1.0)

        shape = FREQUENCY_SLOTS // 1024, 1024
        counts = aggregate_matrix(
            texts.select("text"), count_shingles, shape, dense=True
        ).ravel()
        # A hash slot is frequent if its count exceeds the median by several standard deviations.
        median = np.median(counts)
        excess = np.maximum(counts - median, 0) / (4 * np.sqrt(median + 1))
        freq_levels = texts.sparkSession.sparkContext.broadcast(
            np.log2(1 + excess).astype(np.uint8)
        )

        def compute_signatures(batch: pa.Array) -> list:
            sets = shingle(batch)
            prefixes = sets.prefixes(freq_levels.value, threshold)
            return [sets.sizes, sets.digests(), sets.points(threshold), prefixes]

        schema = "n_shingles long, digest binary, point binary, prefix array<long>"
        sets = materialize(
            with_text_results(texts, "text", compute_signatures, schema).drop("text")
        )
        digest_counts = (
            sets.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("key").alias("original"), F.count("*").alias("copies"))
        )
        lookup = LookupTable(
            materialize(digest_counts.filter("copies > 1").drop("copies")), "digest"
        )
        return lookup.attach(sets).withColumn("original", F.coalesce("original", "key"))

    def _promising(self, members: DataFrame, points: DataFrame) -> DataFrame:
        """Prune members of single-tile cells that have no candidate pair; keep larger cells whole.

        Most sets in a cell only quote the same passage, so drop them before shuffling any text.
        """
        is_small = F.col("size") <= self._block_rows
        tiles = members.filter(is_small).select(
            F.col("cell").alias("tile"),
            F.lit(ONLY).alias("side"),
            "key",
            F.col("key").alias("root"),
        )
        prune = partial(_filter_rows_with_candidates, threshold=self._threshold)
        candidates = map_tiles(
            tiles.join(points.hint("merge"), "key"), prune, "tile long, key binary"
        )
        return materialize(
            members.filter(~is_small).select("cell", "key").union(candidates)
        )

    def _roots(self) -> DataFrame:
        """Return ``n_shingles``, ``original``, ``root`` and row count (``repeats``) per key."""
        key_counts = self._sets.groupBy("key", "n_shingles", "original").agg(
            F.count("*").alias("repeats")
        )
        joined = LookupTable(
            self._components().toDF("original", "root"), "original"
        ).attach(key_counts)
        return materialize(joined.withColumn("root", F.coalesce("root", "original")))

    def _components(self) -> DataFrame:
        """Compute connected components without enumerating the pairs within a large group.

        While cells have many sets outside their largest group, scouting passes verify only each
        set's best candidate from another group, which merges most near-duplicates. A final
        exhaustive pass verifies every candidate pair that still spans two groups, so the
        components are exact.
        """
        components = self._no_groups()
        total_edges = 0
        stalled = False
        while True:
            cells = self._open_cells(components)
            max_outliers = cells.agg(F.max("outsiders")).first()[0]
            if not max_outliers:
                return components
            scouting = max_outliers > _OUTLIER_THRESHOLD and not stalled
            edges = self._links(cells, scouting, prefer_first=not total_edges).select(
                "left", "right"
            )
            n_new = edges.count()
            if n_new:
                components = connected_components(components.union(edges))
            if not scouting:
                return components
            stalled = n_new <= _MIN_PROGRESS_RATIO * total_edges
            total_edges = total_edges + n_new

    def _no_groups(self) -> DataFrame:
        return empty_table(self._docs.sparkSession, StructType.fromDDL(LINKS_SCHEMA))

    def _open_cells(self, components: DataFrame) -> DataFrame:
        """Return the members of cells that span multiple groups, with per-cell statistics.

        ``main`` is the cell's largest group and ``leader`` is that group's smallest key in the
        cell. ``insiders`` and ``outsiders`` count the members inside and outside that group.
        """
        members = self._members.join(components, "key", "left")
        members = members.withColumn("root", F.coalesce("root", "key"))
        group_stats = members.groupBy("cell", "root").agg(
            F.count("*").alias("size"), F.min("key").alias("leader")
        )
        largest_group = F.min(F.struct(-F.col("size"), "root", "leader", "size"))
        cell_stats = group_stats.groupBy("cell").agg(
            largest_group["root"].alias("main"),
            largest_group["leader"].alias("leader"),
            largest_group["size"].alias("insiders"),
            (F.sum("size") - largest_group["size"]).alias("outsiders"),
        )
        lookup = LookupTable(materialize(cell_stats.filter("outsiders > 0")), "cell")
        return materialize(lookup.attach(members, "inner"))

    def _tiles(self, cells: DataFrame, scouting: bool) -> DataFrame:
        """Assign cell members to tiles.

        A small cell is a single tile. In a large cell, no tile pairs the main group with itself.
        """
        is_small = F.col("insiders") + F.col("outsiders") <= self._block_rows
        is_outlier = is_small | (F.col("root") != F.col("main"))
        outlier_blocks = block_count(F.col("outsiders"), self._block_rows)
        main_blocks = F.when(is_small, 0).otherwise(
            block_count(F.col("insiders"), self._block_rows)
        )
        if scouting:
            # Compare each outlier block only with itself and the main group's representative.
            blocks = F.when(is_outlier, F.array(assign_block(outlier_blocks)))
            blocks = blocks.when(
                F.col("key") == F.col("leader"),
                F.sequence(F.lit(0), outlier_blocks - 1),
            )
            return replicate_to_tiles(cells, F.explode(blocks), F.array("block"))
        block = F.when(is_outlier, assign_block(outlier_blocks)).otherwise(
            outlier_blocks + assign_block(main_blocks)
        )
        paired_blocks = F.when(is_outlier, outlier_blocks + main_blocks).otherwise(
            outlier_blocks
        )
        return replicate_to_tiles(cells, block, F.sequence(F.lit(0), paired_blocks - 1))

    def _links(
        self, cells: DataFrame, scouting: bool, prefer_first: bool = False
    ) -> DataFrame:
        """Return verified edges between groups in ``cells``, at most one per set if scouting."""
        tiles = self._tiles(cells, scouting).select("tile", "side", "key", "root")
        search = partial(
            _search_tiles,
            threshold=self._threshold,
            scouting=scouting,
            prefer_first=prefer_first,
        )
        candidates = map_tiles(
            tiles.join(self._points.hint("merge"), "key"),
            search,
            "key binary, partner binary, doubt double",
        )
        if scouting:
            best_candidate = F.min(F.struct("doubt", "partner"))["partner"]
            candidates = candidates.groupBy("key").agg(best_candidate.alias("partner"))
        pairs = candidates.select(
            F.least("key", "partner"), F.greatest("key", "partner")
        )
        return self._verify(materialize(pairs.toDF("left", "right").distinct()))

    def _verify(self, pairs: DataFrame) -> DataFrame:
        keys = pairs.select(F.explode(F.array("left", "right")).alias("key")).distinct()
        texts = materialize(LookupTable(keys, "key").attach(self._texts, "left_semi"))
        for side in ("right", "left"):
            pairs = salted_join(
                pairs, texts.toDF(side, f"{side}_text"), [side], "inner"
            )
        verify = partial(
            _verify_pairs, shingle=self._shingle, threshold=self._threshold
        )
        return materialize(
            pairs.mapInArrow(verify, "left binary, right binary, similarity double")
        )


def _generate_candidates(batch: pa.RecordBatch, threshold: Fraction) -> Iterator[tuple]:
    """Build an R-tree for each side of each tile and join them to yield candidate pairs."""
    tile = batch["tile"].to_numpy()
    side = batch["side"].to_numpy()
    is_tree_start = changes(tile, side)
    points = CountVectors(batch["point"])
    labels = dense_ranks(batch["root"])
    forest = CountForest(points.folded(), np.cumsum(is_tree_start) - 1, labels)
    self_join_trees = np.flatnonzero(side[is_tree_start] == ONLY)
    right_trees = np.flatnonzero(~changes(tile[is_tree_start]))
    trees = np.append(self_join_trees, right_trees - 1), np.append(
        self_join_trees, right_trees
    )
    for left, right, coarse_bound in forest.join(*trees, threshold):
        bound = points.tighten(left, right, coarse_bound)
        is_candidate = bound >= float(threshold)
        yield left[is_candidate], right[is_candidate], bound[is_candidate]


def _filter_rows_with_candidates(
    batch: pa.RecordBatch, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    has_candidate = np.zeros(len(batch), dtype=bool)
    for left, right, _ in _generate_candidates(batch, threshold):
        has_candidate[left] = has_candidate[right] = True
    yield batch.select(["tile", "key"]).filter(has_candidate)


def _search_tiles(
    batch: pa.RecordBatch, threshold: Fraction, scouting: bool, prefer_first: bool
) -> Iterator[pa.RecordBatch]:
    """Yield all candidate pairs, or only each row's best candidate if ``scouting``.

    With ``prefer_first``, the best candidate has the smallest key, so a large cluster of
    near-duplicates converges in one pass. Otherwise it has the highest similarity bound.
    """
    keys = batch["key"]
    candidates = _generate_candidates(batch, threshold)

    def to_batch(
        row_idx: np.ndarray, match_idx: np.ndarray, cost: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {"key": keys.take(row_idx), "partner": keys.take(match_idx), "doubt": cost}
        )

    if not scouting:
        yield from (
            to_batch(left, right, 1 - bound) for left, right, bound in candidates
        )
        return
    rank = dense_ranks(keys)
    sentinel = np.iinfo(np.int64).max
    best = np.full(len(batch), sentinel)
    for left, right, bound in candidates:
        cost = 0 if prefer_first else ((1 - bound) * (1 << 30)).astype(np.int64) << 32
        np.minimum.at(best, left, cost | rank[right])
        np.minimum.at(best, right, cost | rank[left])
    row_idx = np.flatnonzero(best != sentinel)
    rank_to_row = np.unique(rank, return_index=True)[1]
    yield to_batch(
        row_idx,
        rank_to_row[best[row_idx] & 0xFFFFFFFF],
        (best[row_idx] >> 32) / (1 << 30),
    )


def _verify_pairs(batches: Iterator[pa.RecordBatch], shingle, threshold: Fraction):
    """Compute exact Jaccard similarity and yield the pairs that meet the threshold."""
    for batch in batches:
        for row_slice in slices_by_size(
            pc.binary_length(batch["left_text"]).to_numpy(), BATCH_BYTES
        ):
            chunk = batch[row_slice]
            texts = pa.concat_arrays(
                [chunk["left_text"], chunk["right_text"]]
            ).dictionary_encode()
            sets, (left, right) = shingle(
                texts.dictionary
            ), texts.indices.to_numpy().reshape(2, -1)
            pairs = zip(left, right, strict=True)
            overlap = np.array(
                [len(np.intersect1d(sets[a], sets[b], True)) for a, b in pairs]
            )
            union = sets.sizes[left] + sets.sizes[right] - overlap
            scored = chunk.select(["left", "right"]).append_column(
                "similarity", overlap / union
            )
            yield scored.filter(
                overlap * threshold.denominator >= union * threshold.numerator
            )
