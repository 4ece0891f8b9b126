"""Near-duplicate detection with SimHash (Charikar, 2002) and a Gray-order similarity join.

When sorted by Gray rank, adjacent fingerprints share their leading bits. Each index node stores
the bits common to its run of fingerprints once. A search accumulates Hamming distance from the root
down and prunes a subtree as soon as the distance exceeds the limit (Tang et al., EDBT 2015).

Spark range-partitions the distinct fingerprints into equal-sized cells. A global index over the
cells is broadcast to route each fingerprint, and the task searching a cell builds its local index.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    coalesce,
    col,
    explode,
    expr,
    shiftrightunsigned,
    spark_partition_id,
    struct,
)
from xxhash import xxh64_intdigest

from macroloom.functions.arrays import items, build_list_array
from macroloom.llm.arrays import segment_ids, concat_ranges, spanning_forest_edges
from macroloom.llm.characters import iter_chunks, to_utf8_bytes, word_bounds
from macroloom.llm.documents import DOC_KEY, nest_with_key, key_columns, select_texts
from macroloom.llm.packets import Batches, shard_count
from macroloom.operators.graph.components import connected_components
from macroloom.operators.scaling.joins import SaltedRows
from macroloom.sources.scratch import ScratchSpace, materialize

SEED = 42
# Each cell takes 24 bytes in the broadcast index.
_MAX_CELLS = 2**20
_TREE_FANOUT = 4
_PROBE_BATCH_SIZE = 512


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    cell_rows: int = 250_000,
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and `component_id` (lowest connected id).

    Fingerprints within Hamming distance `max_distance` are connected, transitively. Words are split
    on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as one shingle.
    Null or blank text has fingerprint 0 and is matched like any other. Tied bit votes resolve to 0.
    Rows are matched on text only, so duplicate rows share a component and a duplicate id may appear
    in more than one. Null ids are skipped when choosing `component_id`, which is null only if all
    ids in the component are. Other columns are ignored, and empty input yields empty output.
    """
    clustered = _assign_clusters(docs, shingle_words, max_distance, cell_rows)
    labels = clustered.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    labeled = SaltedRows.of_table(clustered, ["group"]).join(
        materialize(labels, "simhash-names")
    )
    return labeled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    cell_rows: int = 250_000,
) -> DataFrame:
    """Keep the lowest-id row of each `cluster_by_simhash` component, with all its columns.

    Null ids sort last, ties are broken by text hash, and duplicate rows are kept only once.
    """
    clustered = _assign_clusters(docs, shingle_words, max_distance, cell_rows)
    min_keys = (
        clustered.groupBy("group")
        .agg(F.min(struct(*DOC_KEY)).alias("first"))
        .select("first.*")
    )
    # Duplicate rows are dropped map-side, and the join reuses the same shuffle.
    deduped = nest_with_key(docs).dropDuplicates(DOC_KEY)
    return deduped.join(min_keys.hint("merge"), DOC_KEY, "left_semi").select("row.*")


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, cells: int
) -> DataFrame:
    """Return edges (`a`, `b`) connecting distinct `fingerprint` values within `max_distance` bits.

    Each task reduces its matches to a spanning forest, so dense clusters produce few edges.
    """
    partitioned = fingerprints.repartitionByRange(cells, _gray_rank(col("fingerprint")))
    with_cell = materialize(
        partitioned.withColumn("cell", spark_partition_id()), "simhash-cells"
    )
    summary = with_cell.groupBy("cell").agg(
        bit_and("fingerprint").alias("pattern"),
        expr("~(bit_and(fingerprint) ^ bit_or(fingerprint))").alias("mask"),
    )
    summary_bc = fingerprints.sparkSession.sparkContext.broadcast(
        summary.toArrow().sort_by("cell")
    )

    def route_to_cells(batches: Batches) -> Batches:
        cell_ids = summary_bc.value["cell"].to_numpy()
        index = GrayIndex(
            _to_uint64(summary_bc.value["pattern"]),
            _to_uint64(summary_bc.value["mask"]),
        )
        for batch in batches:
            matches = index.search(_to_uint64(batch["fingerprint"]), max_distance)
            probe_idx, leaf_idx = map(np.concatenate, zip(*matches))
            cell = cell_ids[leaf_idx]
            source_cell = batch["cell"].to_numpy()[probe_idx]
            # Compare each pair of cells only once, in the cell with the higher id.
            for is_member, mask in (
                (True, cell == source_cell),
                (False, cell > source_cell),
            ):
                targets, lengths = np.unique(cell[mask], return_counts=True)
                values = batch["fingerprint"].take(
                    probe_idx[mask][np.argsort(cell[mask])]
                )
                columns = [
                    targets,
                    np.full(len(targets), is_member),
                    build_list_array(values, lengths),
                ]
                yield pa.record_batch(columns, ["cell", "is_member", "fingerprints"])

    def find_cell_edges(cell: pa.Table) -> pa.Table:
        members = _to_uint64(items(cell.filter(cell["is_member"])["fingerprints"]))
        members, probes = members[_gray_argsort(members)], _to_uint64(
            items(cell["fingerprints"])
        )
        forests = [
            spanning_forest_edges(
                np.column_stack([probes[probe_idx], members[leaf_idx]])
            )
            for probe_idx, leaf_idx in GrayIndex(members).search(probes, max_distance)
        ]
        a, b = spanning_forest_edges(np.concatenate(forests)).view(np.int64).T
        return pa.table({"a": a, "b": b})

    routed = with_cell.mapInArrow(
        route_to_cells, "cell int, is_member boolean, fingerprints array<long>"
    )
    by_cell = routed.repartitionById(cells, "cell").groupBy("cell")
    return by_cell.applyInArrow(find_cell_edges, "a long, b long")


class GrayIndex:
    """A tree index over bit patterns in Gray order. `masks` marks each pattern's fixed bits."""

    def __init__(self, patterns: np.ndarray, masks: np.ndarray | None = None) -> None:
        masks = ~np.zeros_like(patterns) if masks is None else masks
        self._levels = []
        while len(patterns) > 1:
            count = len(patterns)
            children = np.pad(patterns, (0, -count % _TREE_FANOUT), "edge").reshape(
                -1, _TREE_FANOUT
            )
            child_masks = np.pad(masks, (0, -count % _TREE_FANOUT), "edge").reshape(
                -1, _TREE_FANOUT
            )
            patterns = children[:, 0]
            masks = np.bitwise_and.reduce(
                child_masks & ~(children ^ patterns[:, None]), axis=1
            )
            # A child's mask excludes the bits already covered by its parent.
            self._levels.append((children, child_masks & ~masks[:, None], count))
        self._levels.append((patterns[None], masks[None], len(patterns)))

    def search(
        self, probes: np.ndarray, limit: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (probe, leaf) indices for pairs differing in at most `limit` fixed bits."""
        for start in range(0, len(probes), _PROBE_BATCH_SIZE):
            probe_idx = np.arange(start, min(start + _PROBE_BATCH_SIZE, len(probes)))
            node = np.zeros_like(probe_idx)
            distance = np.zeros(len(probe_idx), np.uint8)
            for patterns, masks, count in reversed(self._levels):
                diff_bits = (
                    patterns.take(node, 0) ^ probes[probe_idx, None]
                ) & masks.take(node, 0)
                total = (np.bitwise_count(diff_bits) + distance[:, None]).ravel()
                matches = np.flatnonzero(total <= limit)
                parent, child = np.divmod(matches, patterns.shape[1])
                node = node[parent] * _TREE_FANOUT + child
                valid = node < count
                probe_idx = probe_idx[parent[valid]]
                node = node[valid]
                distance = total[matches[valid]]
            yield probe_idx, node


def _assign_clusters(
    docs: DataFrame, shingle_words: int, max_distance: int, cell_rows: int
) -> DataFrame:
    """Return each row's id, key, fingerprint and `group`, the lowest fingerprint in its cluster."""
    scratch = ScratchSpace(docs.sparkSession, "simhash")
    hashed = select_texts(
        docs, col("doc_id").cast("bigint"), *key_columns()
    ).mapInArrow(
        partial(_add_fingerprints, shingle_words=shingle_words),
        "doc_id long, doc long, variant int, fingerprint long",
    )
    fingerprinted, metrics = scratch.measured_table(hashed, rows=F.count("*"))
    num_cells = min(
        shard_count(docs.sparkSession, metrics["rows"], cell_rows), _MAX_CELLS
    )
    distinct_fingerprints = fingerprinted.select("fingerprint").distinct()
    edges = scratch.table(
        find_hamming_edges(distinct_fingerprints, max_distance, num_cells)
    )
    nodes = edges.select(explode(array("a", "b"))).distinct()
    components = connected_components(nodes, edges).selectExpr(
        "node AS fingerprint", "lowest"
    )
    joined = SaltedRows.of_table(fingerprinted, ["fingerprint"]).join(
        components, "left"
    )
    group = coalesce("lowest", "fingerprint").alias("group")
    return scratch.table(joined.select(*fingerprinted.columns, group))


def _add_fingerprints(batches: Batches, shingle_words: int) -> Batches:
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    for chunk in iter_chunks(batches):
        words = [text.lower().split() for text in to_utf8_bytes(chunk["text"])]
        joined = b" ".join(map(b" ".join, words))
        starts, ends = word_bounds(np.frombuffer(joined, np.uint8) != ord(" "))
        lengths = np.array([len(doc_words) for doc_words in words])
        widths = np.clip(lengths, 1, shingle_words)
        counts = lengths - widths + 1
        doc_idx, first_word = segment_ids(counts), concat_ranges(
            np.cumsum(lengths) - lengths, counts
        )
        spans = zip(
            starts[first_word].tolist(), ends[first_word + widths[doc_idx] - 1].tolist()
        )
        hashes = np.array(
            [xxh64_intdigest(joined[a:b], SEED) for a, b in spans], np.uint64
        )

        octets = hashes.view(np.uint8).reshape(-1, 8).T
        histograms = (
            np.bincount(doc_idx * 256 + octet, minlength=256 * len(words))
            for octet in octets
        )
        votes = [histogram.reshape(-1, 256) @ byte_to_bits for histogram in histograms]
        fingerprints = np.packbits(2 * np.hstack(votes) > counts[:, None]).view(
            np.int64
        )
        yield chunk.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints)
        )


def _gray_rank(bits: Column) -> Column:
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(shiftrightunsigned(bits, shift))
    return bits


def _gray_argsort(bits: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits ^ (bits >> shift)
    return np.argsort(bits)


def _to_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)
