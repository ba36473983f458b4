"""Near-duplicate detection by circulant MinHash, LSH banding and exact Jaccard verification.

Texts whose signatures match in a band share a bucket and are candidate pairs. The resulting components are exactly
those from verifying every candidate pair, but the pairs in a bucket are never enumerated:

1. Exact duplicates are collapsed to one representative.
2. The most central member of a bucket is its leader, and buckets with the same leader form a candidate group.
3. Each text is verified against its most central leader, and takes that leader as its label if they are similar.
   A group with a single label is already connected and needs no more work, regardless of its size.
4. In the other groups, a text is pruned if it shares too few shingles with other labels to meet the threshold.
   This eliminates groups caused by a passage that many different texts quote.
5. The remaining candidates are verified in tiles of bounded size, each of which returns only a spanning forest.
6. A group that would need many tiles is first verified within small blocks, which connects it if its edges are
   dense. If they are sparse, it is then split by prefix filtering (Chaudhuri et al., 2006): two similar texts
   must share one of the rarest shingles of each.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from afterbell.llm.arrays import mix64, split_batches
from afterbell.llm.corpus import select_texts, anti_join
from afterbell.llm.session import limit_arrow_batch_size
from afterbell.llm.shingles import CirculantMinHash, ShingleSets
from afterbell.operators.components import connected_components
from afterbell.operators.joins import broadcast_if_small
from afterbell.scratch import checkpoint, checkpoint_to_parquet

# Up to this many tiles, verifying a candidate group directly is cheaper than splitting it.
_MAX_TILES = 16
_BLOCKS_PER_TILE = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: texts match if their `width`-word shingles have at least `percent`% Jaccard similarity.

    LSH misses a pair with similarity s with probability (1 - s ** rows) ** bands: with the defaults, 3 in a million
    at 0.8 and 7 in a billion at 0.85. `tile_shingles` bounds memory per task and does not affect the result.
    """

    width: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 5
    seed: int = 0
    tile_shingles: int = 250_000

    def holds(
        self, intersection_sizes: np.ndarray, size_sums: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair meets the threshold, given its intersection size and the sum of its set sizes."""
        return 100 * intersection_sizes >= self.percent * (
            size_sums - intersection_sizes
        )


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


def _compute_minhash_sketches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bands, rows = similarity.bands, similarity.rows
    minhash = CirculantMinHash(bands * rows, similarity.seed)
    for batch in split_batches(batches):
        shingle_sets = ShingleSets.of(batch["text"], similarity.width)
        signature_hashes = mix64(
            np.arange(bands * rows) << 32
            | minhash.signatures(shingle_sets.hashes(), shingle_sets.offsets)
        )
        buckets = signature_hashes.reshape(-1, rows).sum(axis=1).view(np.int64)
        lowercase_texts = (
            pc.ascii_lower(batch["text"]).cast(pa.large_binary()).to_pylist()
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": shingle_sets.sizes,
                "digest": pa.array(
                    [hashlib.sha256(text).digest() for text in lowercase_texts],
                    mask=shingle_sets.sizes == 0,
                ),
                "buckets": pa.ListArray.from_arrays(
                    np.arange(0, len(buckets) + 1, bands), buckets
                ),
            }
        )


def _build_candidate_groups(representatives: DataFrame) -> DataFrame:
    """Pair each `leader` with every `doc_id` in the buckets it leads, including itself.

    The leader of a bucket is the member with the lowest `standing`.
    """
    entries = representatives.select(
        "doc_id", "size", explode("buckets").alias("bucket")
    )
    shared_buckets = broadcast_if_small(
        entries.groupBy("bucket").count().filter("count > 1")
    )
    entries = checkpoint(entries.join(shared_buckets, "bucket"))
    # Rank by total bucket size: the text a group was copied from falls in the largest bucket of every band.
    ranked_docs = entries.groupBy("doc_id").agg(
        expr("-sum(count) AS standing"), collect_set("bucket").alias("own")
    )
    leaders = (
        ranked_docs.select(
            explode("own").alias("bucket"),
            expr("struct(standing, doc_id AS leader) AS best"),
        )
        .groupBy("bucket")
        .agg(F.min("best").alias("best"))
    )
    members = entries.join(broadcast_if_small(leaders), "bucket")
    return checkpoint(
        members.select("best.standing", "best.leader", "doc_id", "size").distinct()
    )


def _verify_pairs(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(split_batches(batches), "leader_text"):
        n_pairs = len(batch)
        shingle_sets = ShingleSets.of(
            pa.concat_arrays([batch["text"], batch["leader_text"]]), similarity.width
        )
        keys = np.sort(
            np.repeat(np.tile(np.arange(n_pairs), 2), shingle_sets.sizes) << 32
            | shingle_sets.members
        )
        intersection_sizes = np.bincount(
            keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=n_pairs
        )
        is_similar = similarity.holds(
            intersection_sizes,
            shingle_sets.sizes[:n_pairs] + shingle_sets.sizes[n_pairs:],
        )
        yield batch.select(["doc_id", "leader"]).filter(is_similar)


def _find_leader_edges(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each `doc_id` that is similar to its most central leader, with that leader as its `label`."""
    best_leaders = members.groupBy("doc_id").agg(
        F.min(struct("standing", "leader"))["leader"].alias("leader")
    )
    pairs = (
        best_leaders.filter("doc_id != leader")
        .join(texts, "doc_id")
        .join(texts.toDF("leader", "leader_text"), "leader")
    )
    return checkpoint(
        pairs.mapInArrow(partial(_verify_pairs, similarity), "doc_id long, label long")
    )


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of groups with multiple labels, with each group's dominant label (`main`) and size stats."""
    members = members.select("leader", "doc_id", "size", "label")
    label_stats = members.groupBy("leader", "label").agg(
        F.sum("size").alias("volume"), F.min("size").alias("smallest")
    )
    group_stats = label_stats.groupBy("leader").agg(
        max_by("label", struct("volume", "label")).alias("main"),
        F.sum("volume").alias("volume"),
        (F.sum("volume") - F.max("volume")).alias("minor_volume"),
        F.min("smallest").alias("smallest"),
    )
    return members.join(
        broadcast_if_small(group_stats.filter("minor_volume > 0")), "leader"
    )


def _shingle_hashes(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingle_sets = ShingleSets.of(batch["text"], width)
        hashes = pa.ListArray.from_arrays(
            shingle_sets.offsets, shingle_sets.hashes().view(np.int64)
        )
        yield batch.select(["doc_id", "label"]).append_column("shingles", hashes)


def _shared_shingles(members: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Return each `shingle` of a `doc_id` that also occurs under another `label`, with its `frequency` among members.

    These are the only shingles that texts with different labels can share. Hash collisions only add false positives.
    """
    labelled_texts = texts.join(
        broadcast_if_small(members.select("doc_id", "label").distinct()), "doc_id"
    )
    shingle_sets = labelled_texts.mapInArrow(
        partial(_shingle_hashes, width), "doc_id long, label long, shingles array<long>"
    )
    shingles = shingle_sets.select(
        "doc_id", "label", explode("shingles").alias("shingle")
    )
    frequency = expr("IF(min(label) != max(label), count(*), NULL) AS frequency")
    return shingles.join(
        broadcast_if_small(shingles.groupBy("shingle").agg(frequency).dropna()),
        "shingle",
    )


def _can_meet_threshold(similarity: SimilarityConfig) -> Column:
    """Check whether a member can be similar to another in its group if they share at most `count` shingles."""
    min_union_size = col("size") + greatest(col("smallest") - col("count"), lit(0))
    return 100 * col("count") >= similarity.percent * min_union_size


def _prune_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep only the unresolved `members` that could be similar to a member with a different label."""
    shared_counts = (
        _shared_shingles(members, texts, similarity.width).groupBy("doc_id").count()
    )
    return checkpoint(
        members.join(shared_counts, "doc_id").filter(_can_meet_threshold(similarity))
    )


def _regroup_by_rare_shingles(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Regroup unresolved `members` by each shingle that could be the rarest one they share with a similar text."""
    frequency_window = Window.partitionBy("doc_id").orderBy(
        desc("frequency"), "shingle"
    )
    shingles = _shared_shingles(members, texts, similarity.width)
    doc_sizes = members.groupBy("doc_id", "size").agg(
        F.min("smallest").alias("smallest")
    )
    ranked_shingles = shingles.withColumn(
        "count", row_number().over(frequency_window)
    ).join(doc_sizes, "doc_id")
    return checkpoint(
        ranked_shingles.filter(_can_meet_threshold(similarity)).withColumnRenamed(
            "shingle", "leader"
        )
    )


def _verify_tile(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Compare each probe with all rows of the tile and return a spanning forest over the labels of similar pairs."""
    shingle_sets = ShingleSets.of(tile["text"].combine_chunks(), similarity.width)
    labels = tile["label"].to_numpy().copy()
    sizes = shingle_sets.sizes
    probe_mask = np.zeros(len(shingle_sets.shingles), np.int32)
    edges = []
    for probe in np.flatnonzero(tile["is_probe"]):
        probe_mask[shingle_sets[probe]] = 1
        intersection_sizes = np.add.reduceat(
            probe_mask[shingle_sets.members], shingle_sets.offsets[:-1]
        )
        probe_mask[shingle_sets[probe]] = 0
        for other_label in set(
            labels[
                similarity.holds(intersection_sizes, sizes + sizes[probe])
                & (labels != labels[probe])
            ]
        ):
            edges.append({"doc_id": other_label, "label": labels[probe]})
            labels[labels == other_label] = labels[probe]
    return pa.Table.from_pylist(
        edges, pa.schema({"doc_id": pa.int64(), "label": pa.int64()})
    )


def _find_edges_in_tiles(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges by comparing members without the `main` label against their whole group, one block pair per tile."""
    with_block_counts = members.withColumns(
        {
            "rows": expr(f"int(ceil(minor_volume / {similarity.tile_shingles}))"),
            "columns": expr(f"int(ceil(volume / {similarity.tile_shingles}))"),
        }
    )
    member_cols = ["leader", "doc_id", "label"]
    probes = with_block_counts.filter("label != main").selectExpr(
        *member_cols,
        "true AS is_probe",
        "pmod(hash(doc_id), rows) AS row",
        "explode(sequence(0, columns - 1)) AS column",
    )
    targets = with_block_counts.selectExpr(
        *member_cols,
        "false",
        "explode(sequence(0, rows - 1))",
        "pmod(hash(doc_id), columns)",
    )
    assignments = (
        probes.union(targets)
        .groupBy(*member_cols, "row", "column")
        .agg(F.max("is_probe").alias("is_probe"))
    )
    tiles = assignments.join(texts, "doc_id").groupBy("leader", "row", "column")
    return tiles.applyInArrow(
        lambda tile: _verify_tile(similarity, tile), "doc_id long, label long"
    )


def _find_edges_in_large_groups(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    n_blocks = ceil(col("volume") * _BLOCKS_PER_TILE / similarity.tile_shingles)
    salted = members.withColumn(
        "leader", xxhash64("leader", pmod(xxhash64("leader", "doc_id"), n_blocks))
    )
    roots = connected_components(
        _find_edges_in_tiles(_find_unresolved_members(salted), texts, similarity)
    ).toDF("label", "root")
    relabelled = checkpoint(
        members.join(roots, "label", "left").withColumn(
            "label", coalesce("root", "label")
        )
    )
    regrouped = _find_unresolved_members(
        _regroup_by_rare_shingles(
            _find_unresolved_members(relabelled), texts, similarity
        )
    )
    return roots.union(_find_edges_in_tiles(regrouped, texts, similarity))


def _find_similarity_edges(
    representatives: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    members = _build_candidate_groups(representatives)
    candidates = texts.join(
        broadcast_if_small(members.select("doc_id").distinct()), "doc_id", "left_semi"
    )
    texts = checkpoint_to_parquet(
        candidates.filter(col("text").rlike(r"\S")).distinct(), "candidates"
    )
    leader_edges = _find_leader_edges(members, texts, similarity)
    labelled = members.join(leader_edges, "doc_id", "left").withColumn(
        "label", coalesce("label", "doc_id")
    )
    unresolved = _find_unresolved_members(
        _prune_candidates(
            _find_unresolved_members(checkpoint(labelled)), texts, similarity
        )
    )
    is_large_group = (
        col("minor_volume").cast("double") * col("volume")
        > _MAX_TILES * similarity.tile_shingles**2
    )
    edges = leader_edges.union(
        _find_edges_in_tiles(unresolved.filter(~is_large_group), texts, similarity)
    )
    large_groups = unresolved.filter(is_large_group)
    return (
        edges
        if large_groups.isEmpty()
        else edges.union(_find_edges_in_large_groups(large_groups, texts, similarity))
    )


def group_near_copies(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and `kept` (whether the row has
    that id).

    A text with no words matches nothing, not even its exact duplicates. A row with a null id also matches nothing;
    it is kept and has a null component. Rows that share an id count as one document with the edges of all their texts.
    """
    texts = select_texts(docs)
    schema = "doc_id long, size long, digest binary, buckets array<long>"
    aggregations = [
        F.min("doc_id").alias("doc_id"),
        *(any_value(name).alias(name) for name in ("size", "buckets")),
    ]
    with limit_arrow_batch_size(docs.sparkSession):
        sketches = checkpoint_to_parquet(
            texts.mapInArrow(partial(_compute_minhash_sketches, similarity), schema),
            "sketches",
        )
        representatives = checkpoint_to_parquet(
            sketches.dropna().groupBy("digest").agg(*aggregations), "representatives"
        )
        roots = connected_components(
            _find_similarity_edges(representatives, texts, similarity)
        )
    return (
        sketches.withColumn("digest", when(col("doc_id").isNotNull(), col("digest")))
        .join(representatives.selectExpr("digest", "doc_id AS node"), "digest", "left")
        .join(roots, "node", "left")
        .selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(root, node, doc_id) AS component_id",
        )
        .withColumn("kept", expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return the rows of `docs` whose id `group_near_copies` marks as `kept`."""
    duplicate_ids = (
        group_near_copies(docs, similarity).filter("NOT kept").select("doc_id")
    )
    return anti_join(docs, [docs["doc_id"]], duplicate_ids)
