"""Self-join a corpus on the Jaccard similarity of word shingles.

1. Deduplicate documents with identical shingle sets into one vertex.
2. Generate candidates with an LSH forest: vertices that share a node may be similar.
3. In each large group of near-duplicates, find the core: the vertices close to the centroid. By
   the triangle inequality they form a clique, so their links are counted without pairwise
   comparisons.
4. Partition the vertices into cells of bounded size, mostly co-locating similar ones. Each pair of
   cells that share a node, unless both belong to the same core, is one unit of work that compares
   exact shingle sets by matrix multiplication. It returns a count and one edge per vertex, so the
   full list of pairs is never materialised.
5. Compute the connected components of the edges to get the clusters.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tinetrack.llm.components import find_component_roots
from tinetrack.llm.frames import join_group_aggregates, row_key, text_or_empty
from tinetrack.llm.lsh_forest import LSHForest
from tinetrack.llm.words import SHINGLE_WORDS, shingle_sets
from tinetrack.scratch import materialise
from tinetrack.tasks import batch_udf

_SHINGLES_PER_MATMUL = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose shingle Jaccard similarity is at least ``threshold``.

    Every reported link is verified exactly, and the expected recall is at least
    ``target_recall``. A cell holds about ``cell_bytes`` of text or ``cell_texts`` texts.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    target_recall: float = 0.99999
    forest: LSHForest = LSHForest()
    cell_bytes: int = 4 << 20
    cell_texts: int = 1024


def cluster_by_jaccard(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicate documents, returning one row per input row with ``doc_id`` and:

    * ``class_id``: the minimum id in its connected component, or its own id if it has no links;
    * ``n_links``: the number of other rows directly linked to it, including exact duplicates.

    Case and spacing are ignored. A text shorter than a shingle is a single shingle, and all null
    and blank texts are duplicates of each other. A repeated row counts as a duplicate, and rows
    that only share an id are compared by text. Null ids sort last, so ``class_id`` is null only if
    every id in the cluster is null. Empty input gives an empty result.
    """
    signatures, _, verified_links, roots = _build_similarity_graph(docs, similarity)
    members = signatures.selectExpr("set_key", "row_number", "doc_id", "1L AS partners")
    link_stats = verified_links.union(roots.selectExpr("vertex", "0", "root"))
    link_stats = link_stats.selectExpr(
        "first.set_key", "NULL", "root.doc_id", "partners"
    )
    aggregates = F.min("doc_id").alias("class_id"), (F.sum("partners") - 1).alias(
        "n_links"
    )
    clustered_df = join_group_aggregates(
        members.union(link_stats), "set_key", "row_number", *aggregates
    )
    return clustered_df.where("row_number IS NOT NULL").select(
        "doc_id", "class_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`cluster_by_jaccard` cluster.

    The row with the minimum id is kept. Ties are broken by a digest of the text.
    """
    _, distinct_sets, _, roots = _build_similarity_graph(docs, similarity)
    representatives = distinct_sets.select("first.*").join(
        roots.select("vertex.*"), "row_key", "left_anti"
    )
    keyed_df = docs.select(row_key(), F.struct("*").alias("row")).dropDuplicates(
        ["row_key"]
    )
    return keyed_df.join(representatives, "row_key", "left_semi").select("row.*")


def _build_similarity_graph(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, ...]:
    """Return the row signatures, distinct shingle sets, verified links and component roots.

    From verification onwards, a set is identified by its ``first`` row, so each root is the first
    row of its cluster.
    """
    signatures = materialise(_compute_signatures(docs, similarity), "signatures")
    sort_key = F.struct(
        F.isnull("doc_id").alias("unranked"), "doc_id", "row_key", "set_key"
    )
    distinct_sets = signatures.groupBy("set_key").agg(
        F.min("row_number").alias("vertex"),
        F.min(sort_key).alias("first"),
        F.count("*").alias("copies"),
        F.max("n_bytes").alias("n_bytes"),
        F.any_value("signature").alias("signature"),
    )
    distinct_sets = materialise(distinct_sets.drop("set_key"), "shingle-sets")

    nodes = similarity.forest.shared_nodes(
        distinct_sets, similarity.threshold, similarity.target_recall
    )
    candidates = materialise(_find_candidates(docs, distinct_sets, nodes), "candidates")
    cores = materialise(_find_core_cliques(candidates, similarity), "cores")
    pairwise_links = _verify(
        candidates, _assign_cell_pairs(candidates, cores, similarity), similarity
    )
    verified_links = materialise(
        pairwise_links.union(_summarise_core_links(cores)), "links"
    )
    edges = verified_links.where("root < first").withColumnRenamed("first", "vertex")
    return signatures, distinct_sets, verified_links, find_component_roots(edges)


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    @batch_udf("set_key binary, signature binary")
    def hash_texts(texts: pa.Array) -> pa.Array:
        rows = [
            (
                hashlib.sha256(shingles).digest()[:16],
                similarity.forest.signature(shingles),
            )
            for shingles in shingle_sets(texts, similarity.shingle_words)
        ]
        return pa.array(
            rows, pa.struct({"set_key": pa.binary(), "signature": pa.binary()})
        )

    n_bytes = F.octet_length(text_or_empty()).alias("n_bytes")
    signatures = docs.select(
        "doc_id", row_key(), n_bytes, hash_texts("text").alias("set")
    )
    row_number = F.monotonically_increasing_id().alias("row_number")
    return signatures.select("doc_id", "row_key", "n_bytes", "set.*", row_number)


def _find_candidates(
    docs: DataFrame, distinct_sets: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return the sets that share an LSH node with another set, with ``text`` and ``leader``.

    A vertex's leader is the minimum vertex it shares any node with. This lets a group of
    near-duplicates be shuffled together once, rather than once per tree.
    """
    min_vertex = F.min("vertex").alias("least")
    node_size = F.count("*").alias("size")
    shared_nodes = join_group_aggregates(
        nodes, "node", "vertex", min_vertex, node_size, having=F.col("size") > 1
    )
    vertex_leaders = shared_nodes.groupBy("vertex").agg(
        F.min("least").alias("leader"), F.collect_list("node").alias("nodes")
    )
    candidate_sets = vertex_leaders.join(
        distinct_sets.drop("signature"), "vertex"
    ).select("*", "first.row_key")
    texts = docs.select(row_key(), "text").dropDuplicates(["row_key"])
    return candidate_sets.join(texts, "row_key").drop("row_key")


def _find_oversized_groups(
    candidates: DataFrame, group_col: str, similarity: SimilarityConfig
) -> DataFrame:
    """Return the groups that are too large for one cell, with the ``n_cells`` each needs."""
    cell_fraction = F.greatest(
        F.col("n_bytes") / similarity.cell_bytes, F.lit(1 / similarity.cell_texts)
    )
    group_sizes = candidates.groupBy(group_col).agg(
        F.ceil(F.sum(cell_fraction)).alias("n_cells")
    )
    return materialise(group_sizes.where("n_cells > 1"), "crowds")


def _assign_cell() -> Column:
    return F.pmod(F.xxhash64("vertex"), "n_cells")


def _explode_cells(n_cells: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(n_cells) - 1))


def _find_core_cliques(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find each oversized group's vertices within half the maximum link distance of its centroid.

    Jaccard distance is a metric, so any two of them are linked. This holds for any centroid: using
    the shingles found in most texts of one cell only serves to make the core large.
    """

    def compute_centroid(rows: pa.Table) -> pa.Table:
        shingles = np.concatenate(_extract_shingle_sets(rows, similarity))
        shingles, doc_freqs = np.unique(shingles, return_counts=True)
        centroid = pa.array([shingles[2 * doc_freqs > len(rows)].tobytes()])
        return (
            rows.select(["leader", "n_cells"])
            .slice(0, 1)
            .append_column("centre", centroid)
        )

    def filter_near_centroid(rows: pa.Table) -> pa.Table:
        centroid = np.frombuffer(
            b"".join(rows["centre"].drop_null().to_pylist()), np.uint64
        )
        sets = [*_extract_shingle_sets(rows, similarity), centroid]
        scores = _pairwise_jaccard(sets, np.arange(len(rows)), np.array([len(rows)]))[
            :, 0
        ]
        return rows.select(member_cols).filter(scores > (1 + similarity.threshold) / 2)

    member_cols = ["vertex", "leader", "first", "copies"]
    oversized_df = candidates.join(
        _find_oversized_groups(candidates, "leader", similarity), "leader"
    )
    first_cells = oversized_df.where(_assign_cell() == 0).select(
        "leader", "n_cells", "text"
    )
    centroids = first_cells.groupBy("leader").applyInArrow(
        compute_centroid, "leader bigint, n_cells bigint, centre binary"
    )
    # Each cell gets its centroid as an extra row. That row has no text, so it is always filtered out.
    cells = oversized_df.select(
        *member_cols, "text", _assign_cell().alias("slice")
    ).unionByName(
        centroids.select("leader", "centre", _explode_cells("n_cells").alias("slice")),
        allowMissingColumns=True,
    )
    return cells.groupBy("leader", "slice").applyInArrow(
        filter_near_centroid, cells.select(member_cols).schema
    )


def _summarise_core_links(cores: DataFrame) -> DataFrame:
    """For each set in a core, count the core's other rows and use its first row as ``root``."""
    aggregates = F.sum("copies").alias("size"), F.min("first").alias("root")
    core_stats = join_group_aggregates(cores, "leader", "vertex", *aggregates)
    return core_stats.selectExpr("first", "size - copies AS partners", "root")


def _assign_cell_pairs(
    candidates: DataFrame, cores: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each vertex to every cell pair (``low``, ``high``) in which it must be compared.

    A leader's core forms one block (the ``team`` column) with a negative id, and its remaining
    vertices form another. Blocks are partitioned into cells, and a vertex is replicated to every
    block (``host``) that it shares an LSH node with.
    """
    core_blocks = cores.selectExpr("vertex", "-1 - leader AS team")
    vertices = candidates.drop("text").join(core_blocks, "vertex", "left")
    vertices = vertices.withColumn("team", F.coalesce("team", "leader"))
    oversized_blocks = _find_oversized_groups(vertices, "team", similarity)

    vertex_nodes = vertices.select("vertex", "team", F.explode("nodes").alias("node"))
    node_blocks = vertex_nodes.select("node", F.col("team").alias("host")).distinct()
    assignments = (
        vertex_nodes.join(node_blocks, "node")
        .where("team >= 0 OR team != host")
        .select("vertex", "team", "host")
        .distinct()
        .join(oversized_blocks, "team", "left")
        .join(oversized_blocks.toDF("host", "host_cells"), "host", "left")
        .fillna(1, ["n_cells", "host_cells"])
        .withColumn("slice", _explode_cells("host_cells"))
    )
    source_cell = F.xxhash64("team", _assign_cell())
    target_cell = F.xxhash64("host", "slice")
    low = F.least(source_cell, target_cell).alias("low")
    high = F.greatest(source_cell, target_cell).alias("high")
    return assignments.select(low, high, source_cell.alias("cell"), "vertex")


def _verify(
    candidates: DataFrame, meetings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify each cell pair exactly, returning each linked set's match count and local ``root``."""

    def compare_cells(cell_pair: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("first")
        first_rows = rows["first"]
        cell_ids = rows["cell"].to_numpy()
        row_counts = rows["copies"].to_numpy()
        left, right = (
            np.flatnonzero(cell_ids == cell_id.as_py()) for cell_id in cell_pair
        )
        a, b = np.nonzero(
            _pairwise_jaccard(_extract_shingle_sets(rows, similarity), left, right)
            >= similarity.threshold
        )
        adjacency = np.zeros((len(rows), len(rows)), bool)
        adjacency[left[a], right[b]] = adjacency[right[b], left[a]] = (
            left[a] != right[b]
        )
        link_counts = adjacency @ row_counts
        result = pa.table(
            {
                "first": first_rows,
                "partners": link_counts,
                "root": first_rows.take(_find_local_roots(adjacency)),
            }
        )
        return result.filter(link_counts > 0)

    # Force a sort-merge join: near-duplicates compress so well that file size could trigger a broadcast.
    texts = candidates.select("vertex", "first", "copies", "text").hint("merge")
    cell_pairs = meetings.join(texts, "vertex").drop("vertex").groupBy("low", "high")
    row_type = candidates.schema["first"].dataType.simpleString()
    return cell_pairs.applyInArrow(
        compare_cells, f"first {row_type}, partners bigint, root {row_type}"
    )


def _extract_shingle_sets(
    rows: pa.Table, similarity: SimilarityConfig
) -> list[np.ndarray]:
    return list(shingle_sets(rows["text"].combine_chunks(), similarity.shingle_words))


def _pairwise_jaccard(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity of each ``left`` set to every other set in ``right``."""
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    set_idx = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(shingles)
    same_as_next = np.append(np.diff(shingles[order]) == 0, False)[: len(order)]
    same_as_prev = np.roll(same_as_next, 1)
    # Only shingles in at least two sets can be in an intersection, so only they get a matrix column.
    is_shared = same_as_next | same_as_prev
    set_idx = set_idx[order][is_shared]
    col_idx = np.cumsum(~same_as_prev[is_shared]) - 1

    intersection_sizes = np.zeros((len(left), len(right)))
    for start in range(0, col_idx.max(initial=-1) + 1, _SHINGLES_PER_MATMUL):
        chunk = slice(*np.searchsorted(col_idx, [start, start + _SHINGLES_PER_MATMUL]))
        incidence = np.zeros((len(sets), col_idx[chunk][-1] + 1 - start), np.float32)
        incidence[set_idx[chunk], col_idx[chunk] - start] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    return intersection_sizes / np.maximum(
        sizes[left, None] + sizes[right] - intersection_sizes, 1
    )


def _find_local_roots(adjacency: np.ndarray) -> np.ndarray:
    """Map each row of an adjacency matrix to the lowest row index in its connected component."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
