"""Exact Jaccard similarity self-join on word shingles, and near-duplicate clustering over the resulting links.

1. Deduplicate identical texts into a single *node*.
2. Count the subsets of all nodes (see :mod:`tableferry.llm.segments`). A node that can allocate all its units to
   subsets unique to it cannot have a match. This prunes most nodes.
3. Recount the remaining nodes with their one-deletion neighbourhoods, and select the cheapest posting lists to probe.
4. Verify the members of each posting list against one member, the *pivot*. This connects a large group of
   near-duplicates at linear rather than quadratic cost.
5. Verify the remaining pairs, unless they are already connected or are pruned by their sizes, their bitmaps or the
   triangle inequality around their pivot. Pruned pairs are never materialized as rows.

Every link is verified against the actual words, and no step drops a link that would change a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.errors import RequestError
from tableferry.llm.key_totals import Lookup, map_with_key_totals
from tableferry.llm.segments import SegmentedSets
from tableferry.llm.shingles import exact_shingles, hashed_shingles
from tableferry.llm.texts import iter_text_blocks, whole_text
from tableferry.operators.graphs import connected_components
from tableferry.scratch import (
    shuffles_released,
    stage,
    stage_observed,
    stage_with_cleanup,
)

# A pivot's members are hash-partitioned into tiles of about this size, and each pair of tiles gets its own join key.
TILE_MEMBERS = 2000

_BITMAP_BITS_PER_TOKEN = 8


@dataclass(frozen=True)
class Similarity:
    """Links two texts if their sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. A text with fewer than ``words`` words forms a single
    shingle. A null text or one without words has an empty set and never matches, even against another empty set.
    """

    threshold: float = 0.75
    words: int = 5

    def __post_init__(self) -> None:
        if not (0 < self.fraction <= 1 and self.words >= 1):
            raise RequestError(
                "the threshold must be above 0 and at most 1, and a shingle needs a word"
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as an integer ratio, so that pairs exactly at the threshold still match."""
        return Fraction(self.threshold).limit_denominator(10_000)

    def is_reached(self, overlap: Column, size_sum: Column) -> Column:
        """Return whether two sets meet the threshold, given their intersection size and the sum of their sizes."""
        return (
            overlap * self.fraction.denominator
            >= (size_sum - overlap) * self.fraction.numerator
        )

    def segmented(self, block: pa.Table) -> SegmentedSets:
        """Return the shingle sets of a block's texts, split into segments."""
        return SegmentedSets(
            hashed_shingles(block["text"].combine_chunks(), self.words), self.fraction
        )


class SimilarPairs(NamedTuple):
    """``links`` has ``(doc_id, other_id, jaccard)`` per pair; ``members`` has ``(doc_id, representative_id)`` per input row."""

    links: DataFrame
    members: DataFrame


def similar_pairs(
    docs: DataFrame, similarity: Similarity | None = None
) -> SimilarPairs:
    """Return each similar pair of distinct texts once, representing each text by its smallest ``doc_id``.

    A near-duplicate group produces a link for every pair. If you only need groups, use :func:`near_duplicate_groups`.
    """
    similarity = similarity or Similarity()
    with shuffles_released(docs.sparkSession):
        nodes, neighbours = _compare_to_pivots(docs, similarity)
        singleton_groups = neighbours.withColumns(
            {"group": F.col("node"), "is_outside": F.lit(True)}
        )
        links = _select_links(neighbours).union(
            _find_cross_group_links(singleton_groups, nodes, similarity)
        )
        endpoints = F.least("node", "other").alias("node"), F.greatest(
            "node", "other"
        ).alias("other")
        links = stage(links.select(*endpoints, "jaccard"))
    links_with_ids = links.distinct().join(nodes.select("node", "first_id"), "node")
    links_with_ids = links_with_ids.join(
        nodes.select(
            F.col("node").alias("other"), F.col("first_id").alias("second_id")
        ),
        "other",
    )
    sorted_ids = F.array_sort(F.array("first_id", "second_id"))
    members = docs.select("doc_id", _text_digest()).join(nodes, "digest")
    return SimilarPairs(
        links_with_ids.select(
            sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id"), "jaccard"
        ),
        members.select(
            "doc_id", _shared_id_or_doc_id("first_id").alias("representative_id")
        ),
    )


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity | None = None
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` for each row, dropping all other columns.

    ``n_shingles`` is the size of the row's shingle set. ``component_id`` is the smallest id in its connected
    component, including its own, and is null only if all those ids are null. Repeated rows count as duplicates, but
    sharing an id alone does not link two rows.
    """
    clustered_docs = docs.select("doc_id", _text_digest()).join(
        _cluster_texts(docs, similarity or Similarity()), "digest"
    )
    return clustered_docs.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        _shared_id_or_doc_id("group_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity | None = None
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each of the :func:`near_duplicate_groups`, unchanged.

    Ties between different texts with that id are broken by the smallest SHA-256. Texts without words are all kept,
    once per id.
    """
    leaders = _cluster_texts(docs, similarity or Similarity()).filter("is_leader")

    def build_join_key(id_col: Column | str) -> Column:
        return F.struct("digest", F.col(id_col).cast("bigint").alias("id")).alias("key")

    has_words = whole_text().rlike(r"[^\x20\x09-\x0D]")
    hashed_docs = docs.select(
        "doc_id",
        _text_digest(),
        has_words.alias("has_words"),
        F.struct("*").alias("row"),
    )
    return (
        hashed_docs.select(build_join_key("doc_id"), "has_words", "row")
        .dropDuplicates(["key"])
        .join(leaders.select(build_join_key("group_id"), "is_leader"), "key", "left")
        .filter(F.col("is_leader") | ~F.col("has_words"))
        .select("row.*")
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(whole_text(), 256)).alias("digest")


def _shared_id_or_doc_id(shared_id_col: str) -> Column:
    return F.when(F.col("size") > 0, F.col(shared_id_col)).otherwise(F.col("doc_id"))


def _cluster_texts(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``(digest, size, group_id, is_leader)`` for each distinct text, with one leader per group."""

    def build_clusters() -> DataFrame:
        nodes, neighbours = _compare_to_pivots(docs, similarity)
        components = connected_components(
            _select_links(neighbours).toDF("child", "parent", "jaccard")
        )
        group = F.coalesce("component", "node")
        pivot_group = F.coalesce("pivot_component", "other")
        grouped_neighbours = stage(
            neighbours.join(components, "node", "left")
            .join(components.toDF("other", "pivot_component"), "other", "left")
            .select(
                *neighbours.columns,
                group.alias("group"),
                (group != pivot_group).alias("is_outside"),
            )
        )
        cross_group_links, metrics = stage_observed(
            _find_cross_group_links(grouped_neighbours, nodes, similarity).drop(
                "jaccard"
            ),
            links=F.count("*"),
        )
        if metrics["links"]:
            components = connected_components(
                components.union(cross_group_links).toDF("child", "parent")
            )

        sort_key = F.struct(
            F.col("first_id").isNull().alias("unnamed"), "first_id", "digest"
        )
        members = nodes.join(components, "node", "left").select(
            "digest", "size", group.alias("group"), sort_key.alias("rank")
        )
        leaders = stage(members.groupBy("group").agg(F.min("rank").alias("leader")))
        return members.join(leaders, "group").select(
            "digest",
            "size",
            F.col("leader.first_id").alias("group_id"),
            (F.col("leader.digest") == F.col("digest")).alias("is_leader"),
        )

    with shuffles_released(docs.sparkSession):
        return stage_with_cleanup(docs.sparkSession, build_clusters)


def _compare_to_pivots(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes and each node's exact similarity to the pivot (``other``) of each of its posting lists."""
    nodes = stage_with_cleanup(
        docs.sparkSession, lambda: _prefilter_nodes(docs, similarity)
    )
    posting_lists = stage(
        _select_posting_lists(nodes.filter(F.col("text").isNotNull()), similarity)
    )

    def explode_postings(column: str) -> DataFrame:
        return posting_lists.select(
            "node",
            "size",
            "shared",
            F.explode(column).alias("list"),
            F.lit(column).alias("role"),
        )

    # Use the member with the highest fraction of shared tokens as the pivot, since it is most likely to match the others.
    members = explode_postings("probed").union(explode_postings("indexed"))
    role = F.col("role")
    pivots = stage(
        members.groupBy("list")
        .agg(
            F.max(F.struct((F.col("shared") / F.col("size")).alias("share"), "node"))[
                "node"
            ].alias("other"),
            (F.bool_or(role == "probed") & F.bool_or(role == "indexed")).alias(
                "has_pairs"
            ),
        )
        .filter("has_pairs")
        .select("list", "other")
    )
    pivot_pairs = (
        members.join(pivots, "list")
        .filter(F.col("node") != F.col("other"))
        .groupBy("node", "other", "size", "shared")
        .agg(
            *(
                F.collect_list(F.when(role == name, F.col("list"))).alias(name)
                for name in ("probed", "indexed")
            )
        )
    )
    return nodes, stage(_verified(pivot_pairs, nodes, similarity))


def _prefilter_nodes(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per distinct text, with ``text`` set to null for nodes that cannot have a match."""
    distinct_texts, metrics = stage_observed(
        docs.groupBy(_text_digest())
        .agg(
            F.min(F.col("doc_id").cast("bigint")).alias("first_id"),
            F.any_value(whole_text()).alias("text"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        text_bytes=F.sum(F.octet_length("text")),
    )

    def prefilter_block(block: pa.Table, lookup: Lookup) -> pa.Table:
        segmented = similarity.segmented(block)
        candidate_texts = pc.if_else(
            segmented.may_have_partners(lookup), block["text"], None
        )
        computed_columns = {
            "size": segmented.sets.sizes,
            "is_crowded": segmented.are_crowded(),
            "text": candidate_texts,
        }
        return pa.table(
            {name: block[name] for name in ("node", "digest", "first_id")}
            | computed_columns
        )

    schema = "node bigint, digest binary, first_id bigint, size bigint, is_crowded boolean, text string"
    return map_with_key_totals(
        distinct_texts,
        metrics["text_bytes"] or 0,
        lambda block: similarity.segmented(block).subset_keys(),
        prefilter_block,
        schema,
    )


def _select_posting_lists(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each node's probed and indexed posting lists, and the number of tokens it shares with other nodes."""
    text_bytes, max_crowded_size = nodes.agg(
        F.sum(F.octet_length("text")), F.max(F.when(F.col("is_crowded"), F.col("size")))
    ).first()

    def get_index_keys(block: pa.Table) -> np.ndarray:
        return similarity.segmented(block).index_keys(max_crowded_size or 0)

    def select_block_lists(block: pa.Table, lookup: Lookup) -> pa.Table:
        segmented = similarity.segmented(block)
        columns = [
            block["node"],
            segmented.sets.sizes,
            segmented.shared_tokens(lookup),
            *segmented.lists(lookup),
        ]
        return pa.table(columns, ["node", "size", "shared", "probed", "indexed"])

    schema = "node bigint, size bigint, shared bigint, probed array<bigint>, indexed array<bigint>"
    return map_with_key_totals(
        nodes.select("node", "text"),
        text_bytes or 0,
        get_index_keys,
        select_block_lists,
        schema,
    )


def _select_links(verified_pairs: DataFrame) -> DataFrame:
    return verified_pairs.filter("is_link").select("node", "other", "jaccard")


def _find_cross_group_links(
    neighbours: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Find links between posting list members in different groups, so at least one is outside the pivot's group.

    Jaccard distance satisfies the triangle inequality, so linked nodes are at similar distances from their pivot.
    Members are bucketed into rings by that distance, and joined only within the same or adjacent rings.
    """
    max_distance = 1 - float(similarity.fraction) + 1e-9
    is_outside = F.col("is_outside")
    num_tiles = F.col("tiles")
    members = neighbours.filter(
        similarity.is_reached(F.col("shared"), F.col("size") + F.col("shared"))
    )
    unresolved_pivots = stage(
        members.groupBy("other")
        .agg(
            F.ceil(F.count("*") / TILE_MEMBERS).alias("tiles"),
            F.bool_or(is_outside).alias("is_open"),
        )
        .filter("is_open")
    )

    def build_join_side(
        lists_col: str, hashed_tile_col: str, replicated_tile_col: str
    ) -> DataFrame:
        member = F.struct(
            "node",
            "size",
            "shared",
            "group",
            "jaccard",
            "bitmap",
            F.col(lists_col).alias("lists"),
        )
        return (
            members.join(unresolved_pivots, "other")
            .filter(F.size(lists_col) > 0)
            .select(
                "other",
                F.floor(F.col("jaccard") / max_distance).alias("ring"),
                is_outside,
                F.pmod(F.xxhash64("node"), num_tiles).alias(hashed_tile_col),
                F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias(
                    replicated_tile_col
                ),
                member.alias(lists_col),
            )
        )

    probe_side = (
        build_join_side("probed", "row", "column")
        .withColumn("ring", F.explode(F.sequence(F.col("ring") - 1, F.col("ring") + 1)))
        .withColumn(
            "is_outside",
            F.explode(
                F.when(is_outside, F.lit([True, False])).otherwise(F.lit([True]))
            ),
        )
    )
    larger = F.col("probed")
    smaller = F.col("indexed")
    size_sum = larger["size"] + smaller["size"]
    differing_bits = F.zip_with(
        larger["bitmap"], smaller["bitmap"], lambda x, y: x.bitwiseXOR(y)
    )
    hamming_distance = F.aggregate(
        differing_bits, F.lit(0), lambda acc, bits: acc + F.bit_count(bits)
    )
    candidates = (
        probe_side.join(
            build_join_side("indexed", "column", "row"),
            ["other", "ring", "is_outside", "row", "column"],
        )
        .filter(larger["group"] != smaller["group"])
        .filter(
            similarity.is_reached(
                F.least(larger["shared"], smaller["shared"]), size_sum
            )
        )
        .filter(F.abs(larger["jaccard"] - smaller["jaccard"]) <= max_distance)
        .filter(
            F.array(larger["size"], larger["node"])
            > F.array(smaller["size"], smaller["node"])
        )
        .filter(F.arrays_overlap(larger["lists"], smaller["lists"]))
        .filter(
            similarity.is_reached(F.floor((size_sum - hamming_distance) / 2), size_sum)
        )
        .select(larger["node"].alias("node"), smaller["node"].alias("other"))
        .distinct()
    )
    return _select_links(_verified(candidates, nodes, similarity))


def _verified(pairs: DataFrame, nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Add the exact ``jaccard`` similarity and an ``is_link`` flag to each ``(node, other)`` pair.

    Also adds the node's ``bitmap``, which has the same length for all nodes paired with the same ``other``.
    """

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for texts in iter_text_blocks(batch["text"]):
                block = batch.slice(offset, len(texts))
                offset = offset + len(texts)
                overlaps, sizes, other_sizes = _exact_shingle_counts(
                    texts, block["other_text"], similarity.words
                )
                bitmap_words = other_sizes * _BITMAP_BITS_PER_TOKEN // 64 + 1
                yield (
                    block.drop_columns(["text", "other_text"])
                    .append_column("overlap", pa.array(overlaps))
                    .append_column("size_sum", pa.array(sizes + other_sizes))
                    .append_column(
                        "bitmap",
                        hashed_shingles(texts, similarity.words).parity_bitmaps(
                            bitmap_words
                        ),
                    )
                )

    node_texts = nodes.filter(F.col("text").isNotNull()).select("node", "text")
    pairs_with_texts = pairs.join(node_texts, "node").join(
        node_texts.toDF("other", "other_text"), "other"
    )
    pair_schema = ", ".join(f"{name} {dtype}" for name, dtype in pairs.dtypes)
    overlap = F.col("overlap")
    size_sum = F.col("size_sum")
    return (
        pairs_with_texts.select(*pairs.columns, "text", "other_text")
        .mapInArrow(
            compare_batches,
            f"{pair_schema}, overlap bigint, size_sum bigint, bitmap array<bigint>",
        )
        .select(
            *pairs.columns,
            "bitmap",
            (overlap / (size_sum - overlap)).alias("jaccard"),
            similarity.is_reached(overlap, size_sum).alias("is_link"),
        )
    )


def _exact_shingle_counts(
    texts: pa.Array, other_texts: pa.Array, width: int
) -> np.ndarray:
    """Return a ``(3, n)`` array of shingle counts per pair: the intersection, the first text and the second text."""
    counts = np.empty((3, len(texts)), np.int64)
    cached_text = None
    other_shingles = set()
    for i, (text, other_text) in enumerate(zip(texts, other_texts, strict=True)):
        if other_text != cached_text:
            cached_text = other_text
            other_shingles = exact_shingles(bytes(other_text.as_buffer()), width)
        shingles = exact_shingles(bytes(text.as_buffer()), width)
        counts[:, i] = (
            len(shingles & other_shingles),
            len(shingles),
            len(other_shingles),
        )
    return counts
