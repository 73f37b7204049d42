"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Compute a SetSketch and a 128-bit fingerprint of each shingle set, and deduplicate identical sets.
2. Assign documents that match on a band of registers to the same LSH *bucket*. Shingles are materialized only for
   these candidates.
3. Compare each candidate with one *leader*, the most connected document in its buckets. This resolves a cluster of
   near-duplicates of any size in linear time.
4. Prune hot buckets, which shared boilerplate can fill with non-duplicates. Counting the shingles that a document
   shares with no other cluster proves, in linear time, which documents cannot match there. Buckets that stay hot
   (e.g. templated pages built from stock phrases) are split by their rare shingles in ``crowds``.
5. Compare the remaining members of each bucket pairwise, in bounded-size *tiles* distributed across executors. Each
   tile is prefiltered on sketches, so shingles are joined in only for documents with a likely match. A tile emits only
   the edges that merge two clusters, never all matching pairs.

Every edge is verified against the full shingle sets. The cost is quadratic only in documents that share a bucket and
even their rarest shingles, but are not near-duplicates of its leader.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carestrata.llm.arrays import (
    sizes_to_offsets,
    search_sorted,
    from_binary,
    sum_lists,
    mix64,
    tally,
    to_binary,
)
from carestrata.llm.columns import make_chunked_udf, select_texts
from carestrata.llm.crowds import split_buckets
from carestrata.llm.setsketch import REGISTER_DTYPE, JointEstimate, SetSketch
from carestrata.llm.words import LOWER_CASE, Words, hash_ngrams
from carestrata.operators.components import component_roots
from carestrata.operators.joins import join_lookup, join_skewed
from carestrata.workspace import materialize

MAX_MISS_PROBABILITY = 1e-4

_BAND_SHIFT = 55
"""Hash bits in a bucket id; the band index is stored above them. Sub-buckets of a split bucket have negative ids."""
_MEMBER_OVERHEAD = 2048
"""Fixed weight added to each document's shingle count, which also caps the row count of a block of short texts."""
_HOT_BUCKET_BLOCKS = 8
"""Above this many open blocks, counting a bucket's shingles is cheaper than tiling it. Does not affect results."""
_TILE_KEYS = ("bucket", "left_block", "right_block")
_TILE_MEMBER_SCHEMA = "bucket long, left_block long, right_block long, block long, doc_id long, label long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria: two texts' ``width``-word shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Texts are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``width`` words forms a single
    shingle. Shingles are compared by their 64-bit hashes.
    """

    width: int = 5
    percent: int = 80
    sketch: SetSketch = SetSketch()

    def __post_init__(self):
        if not (
            self.width >= 1
            and 0 < self.percent <= 100
            and self.sketch.bands <= 1 << 63 - _BAND_SHIFT
        ):
            raise ValueError(
                "Give a width of 1 or more, 1 to 100 percent and at most 256 bands."
            )
        if self.sketch.miss_probability(self.percent / 100) > MAX_MISS_PROBABILITY:
            raise ValueError(
                "This sketch would miss links at this threshold; give it more or shorter bands."
            )

    def profile(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        """Return the size, fingerprint, sketch and sorted hashes of each text's shingle set."""
        words = Words(texts, LOWER_CASE)
        hashes = words.hashes()
        ngrams = hash_ngrams(hashes, self.width)
        shingle_sets = [
            (
                tally(ngrams[start : end - self.width + 1])[0]
                if end - start >= self.width
                else hash_ngrams(hashes[start:end], max(end - start, 1))
            )
            for start, end in pairwise(words.bounds.tolist())
        ]
        shingles = np.concatenate(shingle_sets)
        offsets = sizes_to_offsets([len(s) for s in shingle_sets])
        row_offsets = np.arange(len(shingle_sets) + 1)
        fingerprints = np.column_stack(
            [sum_lists(shingles, offsets), sum_lists(mix64(shingles), offsets)]
        )
        return {
            "n_shingles": np.diff(offsets),
            "fingerprint": to_binary(fingerprints, 2 * row_offsets),
            "registers": to_binary(
                self.sketch.registers(shingles, offsets), self.sketch.size * row_offsets
            ),
            "shingles": to_binary(shingles, offsets),
        }

    def confirms(
        self, shingles: np.ndarray, candidate_sets: list[np.ndarray]
    ) -> np.ndarray:
        """Return whether each candidate's exact Jaccard similarity to ``shingles`` meets the threshold."""
        sizes = np.array([len(candidate) for candidate in candidate_sets])
        overlap = sum_lists(
            search_sorted(shingles, np.concatenate(candidate_sets))[1].astype(np.int64),
            sizes_to_offsets(sizes),
        )
        return 100 * overlap >= self.percent * (len(shingles) + sizes - overlap)

    def check_pairs(
        self, shingles: pa.Array, other_shingles: pa.Array, *registers: pa.Array
    ) -> dict[str, np.ndarray]:
        """Return whether the two sets in each row match, prefiltering on their sketches before the exact check."""
        sides = [from_binary(side, np.uint64) for side in (shingles, other_shingles)]
        sketches = [
            from_binary(side, REGISTER_DTYPE)[0].reshape(-1, self.sketch.size)
            for side in registers
        ]
        sizes = [np.diff(offsets) for _, offsets in sides]
        is_match = JointEstimate(self.sketch, *sketches, *sizes).allows(
            self.percent / 100
        )
        for row in np.flatnonzero(is_match):
            left, right = (
                values[offsets[row] : offsets[row + 1]] for values, offsets in sides
            )
            is_match[row] = self.confirms(left, [right])[0]
        return {"linked": is_match}


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_shingles: int = 1 << 20,
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the component) and ``kept`` (true for the
    document with that id). Null texts and texts without words have no shingles and match nothing. Rows with a null id
    also match nothing and are kept. Texts are never truncated. Rows with the same id are treated as one document and
    get the same component. Other columns are ignored, and empty input returns no rows.

    Args:
        block_shingles: approximate number of shingles on each side of a tile. Bounds memory without affecting results.
    """
    texts = select_texts(docs)
    sketches = materialize(
        _build_profiles(texts, similarity, "fingerprint"), "set-sketches"
    )
    is_matchable = (col("n_shingles") > 0) & col("doc_id").isNotNull()
    by_fingerprint = sketches.where(is_matchable).groupBy("fingerprint")
    representatives = by_fingerprint.agg(
        F.min("doc_id").alias("doc_id"), first("registers").alias("registers")
    )

    members = materialize(
        _find_candidate_buckets(representatives, similarity.sketch), "bucket-members"
    )
    leaders = materialize(_select_leaders(members), "bucket-leaders")
    candidates = join_lookup(
        texts, leaders.select("doc_id"), ["doc_id"], "semi"
    ).distinct()
    profiles = materialize(
        _build_profiles(candidates, similarity, "shingles"), "shingle-sets"
    )
    labels = materialize(
        _assign_leader_labels(leaders, profiles, similarity), "leader-labels"
    )

    labelled_members = members.join(labels, "doc_id")
    pruned_members = _prune_unmatchable_members(
        labelled_members, profiles, similarity, block_shingles
    )
    if pruned_members is not labelled_members:
        pruned_members = _split_hot_buckets(
            pruned_members, labels, profiles, similarity, block_shingles
        )
    tile_members = _seats(pruned_members, block_shingles)
    tile_candidates = _map_tiles(
        tile_members,
        lambda rows: _Tile(rows, similarity).with_partners(),
        _TILE_MEMBER_SCHEMA,
    )
    edges = _map_tiles(
        join_skewed(tile_candidates, profiles, ["doc_id"]),
        lambda rows: _Tile(rows, similarity).links(),
        "doc_id long, label long",
    )
    roots = component_roots(
        labels.select("doc_id", "label").union(edges), "doc_id", "label"
    )

    duplicate_sets = by_fingerprint.agg(
        F.min("doc_id").alias("node"), count("*").alias("copies")
    ).where("copies > 1")
    nodes = join_skewed(
        sketches.drop("registers"), duplicate_sets, ["fingerprint"], "left"
    )
    nodes = nodes.withColumn(
        "node", coalesce(when(is_matchable, col("node")), "doc_id")
    )
    component_id = coalesce("root", "node")
    return join_skewed(nodes, roots, ["node"], "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` marks as kept, preserving all columns."""
    duplicate_ids = materialize(
        near_duplicate_groups(docs, similarity).where("NOT kept").select("doc_id"),
        "near-copies",
    )
    return join_lookup(docs, duplicate_ids, ["doc_id"], "anti")


def _build_profiles(
    texts: DataFrame, similarity: SimilarityConfig, extra_field: str
) -> DataFrame:
    def profile_chunk(chunk: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        profile = similarity.profile(chunk)
        return {
            name: profile[name] for name in ("n_shingles", "registers", extra_field)
        }

    profile_udf = make_chunked_udf(
        profile_chunk, f"n_shingles long, registers binary, {extra_field} binary"
    )
    return texts.select("doc_id", profile_udf("text").alias("profile")).select(
        "doc_id", "profile.*"
    )


def _find_candidate_buckets(sketches: DataFrame, sketch: SetSketch) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and ``size`` for LSH buckets with at least two members.

    Buckets with identical members are deduplicated, keeping the lowest bucket id.
    """
    band_bytes = sketch.rows * REGISTER_DTYPE.itemsize
    band = col("band")
    band_hash = xxhash64(
        col("registers").substr(band * band_bytes + 1, lit(band_bytes))
    )
    bucket = shiftleft(band.cast("long"), _BAND_SHIFT) + shiftrightunsigned(
        band_hash, 64 - _BAND_SHIFT
    )
    entries = sketches.withColumn(
        "band", explode(sequence(lit(0), lit(sketch.bands - 1)))
    )
    entries = entries.select(bucket.alias("bucket"), "doc_id")
    buckets = (
        entries.groupBy("bucket")
        .agg(
            count("*").alias("size"),
            F.min("doc_id").alias("least"),
            bit_xor(xxhash64("doc_id")).alias("ids"),
        )
        .where("size > 1")
        .groupBy("size", "least", "ids")
        .agg(F.min("bucket").alias("bucket"))
    )
    return join_skewed(entries, buckets.select("bucket", "size"), ["bucket"])


def _select_leaders(members: DataFrame) -> DataFrame:
    """Select a ``leader`` for each ``doc_id``: the member of its buckets with the largest total bucket size."""
    total_bucket_size = F.sum("size").over(Window.partitionBy("doc_id"))
    ranked = members.select(
        "bucket", struct((-total_bucket_size).alias("rank"), "doc_id").alias("leader")
    )
    return (
        join_skewed(
            members,
            ranked.groupBy("bucket").agg(F.min("leader").alias("leader")),
            ["bucket"],
        )
        .groupBy("doc_id")
        .agg(F.min("leader")["doc_id"].alias("leader"))
    )


def _assign_leader_labels(
    leaders: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each candidate's sketch with a ``label``: its leader's id if they match, otherwise its own id."""
    leader_profiles = profiles.selectExpr(
        "doc_id AS leader",
        "shingles AS leader_shingles",
        "registers AS leader_registers",
    )
    match_udf = make_chunked_udf(similarity.check_pairs, "linked boolean")
    is_match = match_udf(
        "shingles", "leader_shingles", "registers", "leader_registers"
    )["linked"]
    label = when(is_match, col("leader")).otherwise(col("doc_id"))
    pairs = join_skewed(profiles.join(leaders, "doc_id"), leader_profiles, ["leader"])
    return pairs.select("doc_id", label.alias("label"), "n_shingles", "registers")


def _explode_shingles() -> Column:
    def unpack(shingles: pa.Array) -> dict[str, pa.Array]:
        values, offsets = from_binary(shingles, np.int64)
        return {"values": pa.ListArray.from_arrays(offsets.astype(np.int32), values)}

    return explode(make_chunked_udf(unpack, "values array<long>")("shingles")["values"])


def _prune_unmatchable_members(
    members: DataFrame,
    profiles: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Drop members of hot buckets that cannot match a member with a different label in that bucket.

    A shingle is *private* if only one label has it across the hot buckets, so it is in no cross-label intersection.
    The threshold limits how many private shingles a matching pair can have, and the bucket's minimum private count is
    a lower bound on what the other document contributes.
    """
    hot_buckets = (
        _plan_blocks(members, block_shingles)
        .where(col("open") > _HOT_BUCKET_BLOCKS)
        .select("bucket")
    )
    hot_buckets = materialize(hot_buckets, "crowded-buckets")
    if hot_buckets.isEmpty():
        return members
    set_key = xxhash64("doc_id", "n_shingles", "registers").alias("set_key")
    hot_members = join_skewed(members, hot_buckets, ["bucket"], "semi").select(
        "*", set_key
    )
    exploded_shingles = (
        profiles.select(set_key, "shingles")
        .join(hot_members.select("set_key", "label").distinct(), "set_key")
        .select("set_key", "label", _explode_shingles())
        .toDF("set_key", "label", "shingle")
    )
    shared_shingles = (
        exploded_shingles.groupBy("shingle")
        .agg((F.min("label") < F.max("label")).alias("is_common"))
        .where("is_common")
    )
    shared_counts = (
        join_skewed(exploded_shingles, shared_shingles, ["shingle"], "semi")
        .groupBy("set_key")
        .agg(count("*").alias("shared"))
    )
    member_stats = hot_members.join(
        materialize(shared_counts, "shared-shingles"), "set_key"
    )
    member_stats = member_stats.withColumn("private", col("n_shingles") - col("shared"))
    min_private_counts = member_stats.groupBy("bucket").agg(
        F.min("private").alias("fewest")
    )
    can_match = similarity.percent * (col("private") + col("fewest")) <= (
        100 - similarity.percent
    ) * col("shared")
    matchable_members = (
        join_skewed(member_stats, min_private_counts, ["bucket"])
        .where(can_match)
        .select(*members.columns)
    )
    return materialize(
        matchable_members.unionByName(
            join_skewed(members, hot_buckets, ["bucket"], "anti")
        ),
        "hopeful-members",
    )


def _split_hot_buckets(
    members: DataFrame,
    labels: DataFrame,
    profiles: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Split all buckets with multiple open blocks if any bucket is still hot. Otherwise, tiling alone is cheaper."""
    large_buckets = (
        _plan_blocks(members, block_shingles).where("open > 1").select("bucket", "open")
    )
    large_buckets = materialize(large_buckets, "large-buckets")
    if large_buckets.where(col("open") > _HOT_BUCKET_BLOCKS).isEmpty():
        return members
    members_to_split, other_members = (
        join_skewed(members.select("bucket", "doc_id"), large_buckets, ["bucket"], how)
        for how in ("semi", "anti")
    )
    doc_labels = (
        labels.join(members_to_split, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    shingle_sets = profiles.drop("registers").join(doc_labels, "doc_id").distinct()
    shingles = shingle_sets.withColumn(
        "set_key", xxhash64("doc_id", "shingles")
    ).withColumn("shingle", _explode_shingles())
    sub_buckets = split_buckets(
        members_to_split,
        shingles.drop("shingles"),
        similarity.percent,
        block_shingles // _MEMBER_OVERHEAD,
    )
    return materialize(
        sub_buckets.unionByName(other_members).distinct(), "split-members"
    ).join(labels, "doc_id")


def _plan_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Count the blocks in each multi-label bucket: ``settled`` for its highest-weight label, ``open`` for the rest."""

    def count_blocks(weight: Column) -> Column:
        return ceil(weight / block_shingles)

    return (
        members.groupBy("bucket", "label")
        .agg(
            F.sum(
                least(col("n_shingles") + _MEMBER_OVERHEAD, lit(block_shingles))
            ).alias("weight")
        )
        .groupBy("bucket")
        .agg(
            F.max(struct("weight", "label"))["label"].alias("settled_label"),
            count_blocks(F.max("weight")).alias("settled"),
            count_blocks(F.sum("weight") - F.max("weight")).alias("open"),
        )
        .where("open > 0")
    )


def _seats(members: DataFrame, block_shingles: int) -> DataFrame:
    """Hash members into blocks and replicate them to their block's tiles. Pairs of settled blocks need no tile."""
    is_settled = col("label") == col("settled_label")
    doc_hash = xxhash64("doc_id")
    block = when(is_settled, col("open") + pmod(doc_hash, "settled")).otherwise(
        pmod(doc_hash, "open")
    )
    num_partner_blocks = col("open") + when(is_settled, 0).otherwise(col("settled"))
    return (
        join_skewed(members, _plan_blocks(members, block_shingles), ["bucket"])
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), num_partner_blocks - 1)))
        .withColumns(
            {
                "left_block": least("block", "partner"),
                "right_block": greatest("block", "partner"),
            }
        )
        .select(*_TILE_KEYS, "block", "doc_id", "label", "n_shingles", "registers")
    )


def _map_tiles(
    tile_members: DataFrame,
    tile_fn: Callable[[list[dict]], Iterable[dict]],
    columns: str,
) -> DataFrame:
    """Apply ``tile_fn`` to the rows of each tile.

    Most tiles have only a few rows, so they are grouped from a sorted stream rather than sent as Arrow groups.
    """
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = []
        for _, tile in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter(*_TILE_KEYS),
        ):
            results.extend(tile_fn(list(tile)))
            if len(results) >= 10_000:
                yield pa.RecordBatch.from_pylist(results, schema)
                results = []
        yield pa.RecordBatch.from_pylist(results, schema)

    return (
        tile_members.repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
        .mapInArrow(process_partition, columns)
    )


class _Tile:
    """The members of one or two blocks of a bucket. Each pair is compared only in the first band it shares."""

    def __init__(self, rows: list[dict], similarity: SimilarityConfig):
        self.rows, self.similarity = rows, similarity
        numeric_fields = [
            (row["label"], row["n_shingles"], row["block"]) for row in rows
        ]
        self.labels, self.sizes, self.blocks = np.array(numeric_fields).T
        self.registers = np.frombuffer(
            b"".join(row["registers"] for row in rows), REGISTER_DTYPE
        ).reshape(len(rows), -1)

    def with_partners(self) -> list[dict]:
        """Return the members that are likely to match a member with a different label."""
        has_candidate = np.zeros(len(self.rows), bool)
        for member, candidates in self._likely_partners():
            has_candidate[member] = has_candidate[candidates] = True
        return [self.rows[member] for member in np.flatnonzero(has_candidate)]

    def links(self) -> Iterator[dict]:
        """Yield verified edges that merge two labels.

        Candidates are checked in growing batches because the first one often matches.
        """
        shingle_sets = [np.frombuffer(row["shingles"], np.uint64) for row in self.rows]
        for member, candidates in self._likely_partners():
            batch_size = 1
            while len(candidates):
                batch, candidates = candidates[:batch_size], candidates[batch_size:]
                for neighbour in batch[
                    self.similarity.confirms(
                        shingle_sets[member], [shingle_sets[i] for i in batch]
                    )
                ]:
                    min_label, max_label = sorted(
                        self.labels[[member, neighbour]].tolist()
                    )
                    if min_label != max_label:
                        self.labels[self.labels == max_label] = min_label
                        yield {"doc_id": max_label, "label": min_label}
                candidates = candidates[self.labels[candidates] != self.labels[member]]
                batch_size = 4 * batch_size

    def _likely_partners(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield left-block members with the right-block candidates that pass the sketch filter, most similar first."""
        bucket, left_block, right_block = itemgetter(*_TILE_KEYS)(self.rows[0])
        sketch = self.similarity.sketch
        threshold = self.similarity.percent / 100
        right_members = np.flatnonzero(self.blocks == right_block)
        for member in np.flatnonzero(self.blocks == left_block):
            member_registers = self.registers[member]
            candidates = (
                right_members[right_members > member]
                if left_block == right_block
                else right_members
            )
            candidates = candidates[self.labels[candidates] != self.labels[member]]
            candidates = candidates[
                sketch.may_reach(
                    member_registers, self.registers[candidates], threshold
                )
            ]
            if bucket >= 0:
                candidates = candidates[
                    sketch.first_common_band(
                        member_registers, self.registers[candidates]
                    )
                    == bucket >> _BAND_SHIFT
                ]
            if len(candidates):
                estimate = JointEstimate(
                    sketch,
                    member_registers,
                    self.registers[candidates],
                    self.sizes[member],
                    self.sizes[candidates],
                )
                order = np.argsort(-estimate.most_likely())
                candidates = candidates[order[estimate.allows(threshold)[order]]]
            if len(candidates):
                yield member, candidates
