"""An exact Jaccard self-join over word shingles, by dual traversal of signature trees.

A single tree over the corpus would have saturated bitmaps in its upper nodes, so sets are first
blocked into *neighbourhoods* that are guaranteed to cover every similar pair (see
:mod:`skilltide.llm.shingles`). Routing keys with the same minimum ``doc_id``, their *leader*, form
one neighbourhood, and small overlapping neighbourhoods are merged, so near-duplicates are compared
once or twice rather than once per key. Identical sets are deduplicated to one representative, and a
set that shares no key is never shuffled. Large neighbourhoods are partitioned into *slices*, and
each task builds its tree over one *tile*: a slice or a pair of slices. Each set is stored with its
neighbourhood assignments (the ``places`` column), so it can be routed without a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    inline,
    lit,
    log2,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from skilltide.llm.arrays import list_offsets, mix64, iter_value_counts, to_lists
from skilltide.llm.corpus import (
    Columns,
    iter_chunks,
    filter_and_deduplicate,
    map_chunks,
    map_groups,
    map_partitions,
    select_texts,
    with_texts,
)
from skilltide.llm.shingles import Parts, shingle_sets
from skilltide.llm.signature_tree import SignatureTree
from skilltide.llm.skew import skew_aware_join, with_key_aggregates
from skilltide.operators.components import connected_components
from skilltide.sources.scratch import materialize, staged

_SLOT_BITS = 22
_MAX_FREQUENT_SLOTS = 1 << 18
_MIN_REPEATS = 4
_MAX_SETS_PER_SLICE = 1000
_LINKS_PER_TASK = 500_000
_SETS_SCHEMA = (
    "doc_id long, set binary, places array<struct<leader: long, slices: long>>"
)


class JaccardJoin:
    """Matches documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Text is split into words on ASCII whitespace, with A-Z lowercased, and shingles are compared by
    64-bit hashes. A null text or one without words has an empty set and matches nothing. Duplicate
    rows get identical results. A slice holds about ``slice_shingles`` shingles, or one very long
    document.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        slice_shingles: int = 400_000,
    ):
        if not 0 < threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, not {threshold}"
            )
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._slice_shingles = slice_shingles
        with staged(
            _compute_set_metadata(select_texts(docs), width, self._threshold), "keys"
        ) as metadata:
            self._classes = _classes(metadata)
            self._members = self._neighbourhoods(metadata)
        texts = with_texts(_assign_neighbourhoods(self._members), docs).dropDuplicates(
            ["doc_id"]
        )
        sets = map_chunks(
            texts, partial(_serialize_shingle_sets, width=width), _SETS_SCHEMA
        )
        self._sets = materialize(sets, "shingle-sets")

    def membership(self) -> DataFrame:
        """Return ``(doc_id, n_shingles, representative)`` for each row.

        The representative is the minimum id among documents with an identical set.
        """
        return self._classes

    def pairs(self) -> DataFrame:
        """Return all similar pairs of representatives as ``(doc_id, other_id)``, smaller id first.

        A group of n near-duplicates produces O(n^2) pairs; :meth:`components` avoids that cost.
        """
        sliced = self._placed_sets().withColumn("slice", _assign_slice(col("slices")))
        return self._links(
            _replicate_to_tiles(sliced, col("slices")), _find_all_edges
        ).distinct()

    def components(self) -> DataFrame:
        """Return ``(doc_id, n_shingles, component_id)`` for each row.

        ``component_id`` is the minimum id in the document's connected component.
        """
        roots = self._roots().selectExpr("node AS representative", "root")
        return skew_aware_join(
            self.membership(), roots, "representative", "left"
        ).select(
            "doc_id",
            "n_shingles",
            coalesce("root", "representative").alias("component_id"),
        )

    def _neighbourhoods(self, metadata: DataFrame) -> DataFrame:
        """Return ``(leader, doc_id, weight, slices)``. Weights sum to about 1 per slice."""
        doc_keys = metadata.select("doc_id", explode("keys").alias("key"))
        with_leader = with_key_aggregates(
            doc_keys, "key", leader=F.min("doc_id")
        ).filter("doc_id != leader")
        representatives = self._classes.filter("doc_id = representative")
        followers = (
            with_leader.select("leader", "doc_id")
            .distinct()
            .join(representatives, "doc_id")
        )
        # A leader uses the weight of its largest follower, since they share a size class.
        member_rows = followers.withColumn("doc_id", explode(array("doc_id", "leader")))
        slice_fraction = F.max("n_shingles") / self._slice_shingles
        weight = greatest(slice_fraction, lit(1 / _MAX_SETS_PER_SLICE)).cast(
            "decimal(18, 9)"
        )
        members = member_rows.groupBy("leader", "doc_id").agg(weight.alias("weight"))
        members = materialize(members, "members")
        with_totals = with_key_aggregates(members, "leader", slices=F.sum("weight"))
        sliced = with_totals.withColumn("slices", ceil("slices").cast("long"))
        return materialize(sliced, "neighbourhoods")

    def _placed_sets(self) -> DataFrame:
        """Return one ``(doc_id, set, leader, slices)`` row per set and assigned neighbourhood."""
        return self._sets.select("doc_id", "set", inline("places"))

    def _roots(self) -> DataFrame:
        """Return ``(node, root)`` for matched representatives, at a cost linear in cluster size.

        The first pass slices each neighbourhood with two independent hashes and self-joins each
        slice, which connects clusters of near-duplicates. Only the residual members outside a
        neighbourhood's largest component can still have edges that merge components, so a second
        pass joins them with all of its slices.
        """
        slices = col("slices")
        tile_ids = array(
            _assign_slice(slices, 0),
            when(slices > 1, slices + _assign_slice(slices, 1)),
        )
        tiles = self._placed_sets().withColumn("tile", explode(array_compact(tile_ids)))
        roots = _compute_components(
            materialize(self._links(tiles, _find_spanning_edges), "links")
        )
        multi_slice_members = self._members.filter(slices > 1)
        if multi_slice_members.isEmpty():
            return roots
        sets = self._sets.filter(array_max("places.slices") > 1).drop("places")
        tiles = _build_residual_tiles(multi_slice_members, roots).join(sets, "doc_id")
        residual_edges = materialize(self._links(tiles, _find_spanning_edges), "links")
        if residual_edges.isEmpty():
            return roots
        return _compute_components(residual_edges.union(roots.select("root", "node")))

    def _links(self, tiles: DataFrame, find_edges: Callable[..., Columns]) -> DataFrame:
        """Apply ``find_edges`` to each ``(leader, tile)`` group.

        Rows with the same value in the optional ``component`` column are already connected.
        """
        component = col(
            "component" if "component" in tiles.columns else "doc_id"
        ).alias("component")
        return map_groups(
            tiles.select("leader", "tile", "doc_id", "set", component).groupBy(
                "leader", "tile"
            ),
            partial(find_edges, threshold=self._threshold),
            "doc_id long, other_id long",
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate cluster, with all columns."""
    components = JaccardJoin(docs, width, threshold).components()
    return filter_and_deduplicate(
        docs, components.selectExpr("doc_id", "doc_id = component_id AS kept")
    )


def _compute_set_metadata(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Compute the size, ``digest`` and routing ``keys`` of each row's shingle set."""
    frequent_slots = _find_frequent_slots(texts, width, threshold)
    return map_partitions(
        texts,
        partial(
            _compute_batch_metadata,
            width=width,
            threshold=threshold,
            common=frequent_slots,
        ),
        "doc_id long, n_shingles long, digest binary, keys array<long>",
    )


def _classes(metadata: DataFrame) -> DataFrame:
    with_min_id = with_key_aggregates(
        metadata.drop("keys"), "digest", least=F.min("doc_id")
    )
    representative = "if(n_shingles = 0, doc_id, least) AS representative"
    return materialize(
        with_min_id.selectExpr("doc_id", "n_shingles", representative), "set-classes"
    )


def _find_frequent_slots(texts: DataFrame, width: int, threshold: Fraction) -> pa.Table:
    """Return the hash slots of the most frequent keys in the corpus, with their log2 counts."""

    def count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunk_parts = (
            Parts(*shingle_sets(chunk["text"], width), threshold)
            for chunk in iter_chunks(batches)
        )
        for keys, counts in iter_value_counts(
            parts.keys[parts.sizes > 0] for parts in chunk_parts
        ):
            yield {
                "slot": _key_to_slot(keys[counts >= _MIN_REPEATS]),
                "uses": counts[counts >= _MIN_REPEATS],
            }

    slot_counts = (
        map_partitions(texts, count_slots, "slot int, uses long")
        .groupBy("slot")
        .sum("uses")
    )
    top_slots = slot_counts.orderBy(desc("sum(uses)"), "slot").limit(
        _MAX_FREQUENT_SLOTS
    )
    return top_slots.select(
        "slot", log2("sum(uses)").cast("byte").alias("rank")
    ).toArrow()


def _key_to_slot(keys: np.ndarray) -> np.ndarray:
    return (keys >> (64 - _SLOT_BITS)).view(np.int64)


def _compute_batch_metadata(
    batches: Iterator[pa.RecordBatch], width: int, threshold: Fraction, common: pa.Table
) -> Iterator[Columns]:
    log_counts = np.zeros(1 << _SLOT_BITS, np.int8)
    log_counts[common["slot"].to_numpy()] = common["rank"].to_numpy()
    for chunk in iter_chunks(batches):
        shingles, sizes = shingle_sets(chunk["text"], width)
        parts = Parts(shingles, sizes, threshold)
        row_indices, keys = parts.routing_keys(log_counts[_key_to_slot(parts.keys)])
        yield {
            "doc_id": chunk["doc_id"],
            "n_shingles": sizes,
            "digest": _compute_digests(shingles, sizes),
            "keys": to_lists(row_indices, len(sizes), keys.view(np.int64)),
        }


def _compute_digests(shingles: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Compute a 128-bit digest for each set from two independent sums over its shingles."""
    sums = np.zeros((2, len(shingles) + 1), np.uint64)
    np.cumsum(np.stack((shingles, mix64(shingles))), axis=1, out=sums[:, 1:])
    return [digest.tobytes() for digest in np.diff(sums[:, list_offsets(sizes)]).T]


def _assign_neighbourhoods(members: DataFrame) -> DataFrame:
    """Return ``(doc_id, places)``, listing ``(leader, slices)`` for each assigned neighbourhood."""
    merged = _merge_neighbourhoods(members.filter("slices = 1")).withColumn(
        "slices", lit(1)
    )
    assignments = members.filter("slices > 1").drop("weight").unionByName(merged)
    neighbourhoods = collect_list(struct("leader", "slices")).alias("places")
    return materialize(assignments.groupBy("doc_id").agg(neighbourhoods), "places")


def _merge_neighbourhoods(members: DataFrame) -> DataFrame:
    """Merge overlapping single-slice neighbourhoods and return ``(leader, doc_id)``.

    A document's ``host`` is the minimum leader of its neighbourhoods. Neighbourhoods whose leaders
    share a host are merged if the result fits in one slice. Co-located sets stay co-located, so no
    edge is lost.
    """
    hosts = members.groupBy("doc_id").agg(F.min("leader").alias("host"))
    with_host = members.join(hosts.withColumnRenamed("doc_id", "leader"), "leader")
    host_members = with_host.groupBy("host", "doc_id").agg(
        F.max("weight").alias("weight"), collect_list("leader").alias("leaders")
    )
    aggregates = {"total": F.sum("weight"), "least": F.min(array_min("leaders"))}
    with_totals = with_key_aggregates(
        materialize(host_members, "guests"), "host", **aggregates
    )
    return with_totals.selectExpr(
        "explode(if(total <= 1, array(least), leaders)) AS leader", "doc_id"
    )


def _serialize_shingle_sets(chunk: pa.RecordBatch, width: int) -> Columns:
    shingles, sizes = shingle_sets(chunk["text"], width)
    sets = np.split(shingles, list_offsets(sizes)[1:-1])
    return {
        "doc_id": chunk["doc_id"].filter(sizes > 0),
        "set": [hashes.tobytes() for hashes in sets if len(hashes)],
        "places": chunk["places"].filter(sizes > 0),
    }


def _assign_slice(count: Column, salt: int = 0) -> Column:
    return pmod(xxhash64("leader", "doc_id", lit(salt)), count)


def _replicate_to_tiles(members: DataFrame, num_partners: Column) -> DataFrame:
    """Replicate members to the tiles pairing their slice with the first ``num_partners`` slices."""
    paired = members.withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
    return paired.withColumn("tile", sort_array(array("slice", "partner")))


def _build_residual_tiles(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Build tiles that compare residual members with each other and with the largest component.

    Residual members are those outside their neighbourhood's largest component.
    """
    with_component = members.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select(
        "leader", "doc_id", "weight", coalesce("root", "doc_id").alias("component")
    )
    with_component = materialize(with_component, "large-neighbourhoods")
    weights = with_component.groupBy("leader", "component").agg(
        F.sum("weight").alias("weight")
    )
    layout = weights.groupBy("leader").agg(
        max_by("component", "weight").alias("largest"),
        ceil(F.max("weight")).cast("long").alias("settled"),
        ceil(F.sum("weight") - F.max("weight")).cast("long").alias("strays"),
    )
    is_residual = col("component") != col("largest")
    residual_slices = col("strays")
    main_slices = col("settled")
    sliced = skew_aware_join(
        with_component,
        materialize(layout.filter(residual_slices > 0), "layout"),
        "leader",
    ).withColumn(
        "slice",
        when(is_residual, _assign_slice(residual_slices)).otherwise(
            residual_slices + _assign_slice(main_slices)
        ),
    )
    return _replicate_to_tiles(
        sliced,
        when(is_residual, residual_slices + main_slices).otherwise(residual_slices),
    )


def _tree(tile: pa.Table) -> SignatureTree:
    return SignatureTree(
        [np.frombuffer(packed, np.uint64) for packed in tile["set"].to_pylist()]
    )


def _find_all_edges(tile: pa.Table, threshold: Fraction) -> Columns:
    return _pairs_to_edges(
        tile, list(_tree(tile).similar_pairs(threshold, tile["doc_id"].to_numpy()))
    )


def _find_spanning_edges(tile: pa.Table, threshold: Fraction) -> Columns:
    """Return a spanning forest over the tile's known components, skipping redundant edges."""
    components = tile["component"].to_numpy().copy()
    pairs = []
    for a, b in _tree(tile).similar_pairs(threshold, components):
        pairs.append((a, b))
        components[components == components[a]] = components[b]
    return _pairs_to_edges(tile, pairs)


def _pairs_to_edges(tile: pa.Table, pairs: list[tuple[int, int]]) -> Columns:
    ids = tile["doc_id"].to_numpy()[np.array(pairs, np.int64).reshape(-1, 2)]
    return {"doc_id": ids.min(axis=1), "other_id": ids.max(axis=1)}


def _compute_components(links: DataFrame) -> DataFrame:
    """Compute connected components from materialized edges.

    Each task first contracts its own partition of the edges, which avoids most global iterations.
    """
    num_partitions = links.count() // _LINKS_PER_TASK + 1
    grouped = links.withColumn(
        "share", pmod(xxhash64("other_id"), num_partitions)
    ).groupBy("share")
    return connected_components(
        map_groups(grouped, _to_star_edges, "node long, root long")
    )


def _to_star_edges(links: pa.Table) -> Columns:
    """Return an edge from each non-root document to the minimum id in its local component."""
    endpoints = np.stack([links[name].to_numpy() for name in ("doc_id", "other_id")])
    ids, endpoints = np.unique(endpoints, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = ids != ids[roots]
    return {"node": ids[is_non_root], "root": ids[roots[is_non_root]]}
