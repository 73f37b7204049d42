"""Build and verify a dataset's Merkle manifest: one root that commits to every row, and an inclusion proof for each.

Each group of rows, such as a language, has its own tree with a *subroot*, and a top-level tree combines the subroots.
Trees are split into *tiles* of a few levels, so a task holds only a few hundred digests at a time regardless of group
size. Tiles are hashed bottom-up, tier by tier, and each tile's ``path`` to the root is then propagated top-down. Rows
are hashed map-side, so only digests are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    collect_list,
    concat,
    conv,
    count,
    explode,
    expr,
    isnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carestrata.functions.quoting import identifier
from carestrata.llm.arrays import rechunk_batches
from carestrata.llm.columns import make_chunked_udf, small_batches, spread
from carestrata.llm.midstates import DIGEST_CHARS, ParentNode, ProofStep, Subtree, fold
from carestrata.operators.joins import join_skewed, filter_by_keys
from carestrata.operators.sequences import Ordering, with_sequence
from carestrata.workspace import materialize

_PATH_TYPE = "array<struct<slot: int, children: string>>"
_NODE_PATH_SCHEMA = f"tree string, place long, path {_PATH_TYPE}, top string"
_VERIFICATION_SCHEMA = (
    "doc_id long, leaf string, subroot string, root string, slots array<int>, proof array<string>, folded_root string,"
    " copies long"
)
_MAX_COPIES_PER_EXPLODE = 10_000


@dataclass(frozen=True)
class MerkleLayout:
    """Configuration for building a Merkle tree from rows.

    Attributes:
        fields: columns hashed into each leaf, encoded as ``-`` if null, otherwise as UTF-8 length, colon and text.
        group: column that assigns each row to a tree. Trees are sorted bytewise by its string value, nulls first.
        fan_out: maximum number of children per parent.
        tile_levels: number of tree levels per tile. Does not affect any digest.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    fan_out: int = 8
    tile_levels: int = 3

    def __post_init__(self):
        if not (self.fields and 2 <= self.fan_out <= 36 and self.tile_levels >= 1):
            raise ValueError(
                "Give at least one field, a fan-out from 2 to 36, and tiles of at least one level."
            )

    @property
    def tile_size(self) -> int:
        return self.fan_out**self.tile_levels

    def subtree(self, children: str, height: int) -> Subtree:
        """Build the subtree for a tile whose children are ``height`` levels below the root of their tree."""
        return Subtree(children.encode(), min(height, self.tile_levels), self.fan_out)


def leaf_digest(fields: Sequence[str]) -> Column:
    string_cols = [F.col(identifier(name)).cast("string") for name in fields]
    length_prefixed = [
        concat(octet_length(col).cast("string"), lit(":"), col) for col in string_cols
    ]
    return sha2(concat(*[coalesce(field, lit("-")) for field in length_prefixed]), 256)


def build_manifest(docs: DataFrame, layout: MerkleLayout = MerkleLayout()) -> DataFrame:
    """Build the manifest as a table that can be stored or shared, with one row per leaf tile.

    Each row holds everything needed to prove its leaves: their ``doc_ids`` and digests (``children``), the tile's
    ``path``, its ``subroot`` and the ``root``. The manifest is independent of input order and partitioning.

    Leaves are sorted by ascending ``doc_id``, nulls first, then by digest. Every row gets a leaf, including duplicates.
    Null and empty values hash differently, texts are never truncated, and rows with a null group form their own tree.
    In a single-leaf tree, the leaf is the subroot. Other columns are ignored, and empty input gives no rows or root.
    """
    tree_key = coalesce(
        concat(lit("="), F.col(identifier(layout.group)).cast("string")), lit("")
    )
    leaves = docs.select(
        tree_key.alias("tree"),
        F.col("doc_id").cast("long"),
        leaf_digest(layout.fields).alias("digest"),
    )
    with small_batches(docs.sparkSession):
        tiles = _build_tiles(
            _assign_positions(leaves.toDF("tree", "name", "digest"), layout), layout
        )
        subroots = (
            tiles.where("tile = 0")
            .select(lit(""), "tree", "top")
            .toDF("tree", "name", "digest")
        )
        subroots = _assign_positions(subroots, layout)
        subroot_paths = subroots.join(
            _expand_child_paths(_build_tiles(subroots, layout), layout),
            ["tree", "place"],
        )
        subroot_paths = subroot_paths.select("name", "path", "top").toDF(
            "tree", "crown_path", "root"
        )
        manifest = join_skewed(tiles, subroot_paths, ["tree"]).select(
            "tree",
            "tile",
            "height",
            F.col("names").alias("doc_ids"),
            "children",
            concat("path", "crown_path").alias("path"),
            F.col("top").alias("subroot"),
            "root",
        )
        return materialize(manifest, "merkle-manifest")


def manifest_root(manifest: DataFrame) -> str | None:
    """Return the root digest to publish or sign, or ``None`` if the manifest is empty."""
    return next((root for (root,) in manifest.select("root").take(1)), None)


def verify_rows(
    docs: DataFrame, manifest: DataFrame, layout: MerkleLayout = MerkleLayout()
) -> DataFrame:
    """Verify each row by rehashing it and recomputing the root from the manifest's leaf position for its ``doc_id``.

    Returns for each row: ``doc_id``; the manifest's ``leaf``, ``subroot`` and ``root``; ``proof``, the concatenated
    sibling digests at each level from the leaf up; ``slots``, the path's child index at each level; ``folded_root``,
    the recomputed root; and ``verified``, whether that equals ``root``.

    If an id has several leaves, a row is checked against the first with a matching digest, falling back to the id's
    first leaf. Null is a valid id, and each duplicate row is reported. A row whose id is not in the manifest has
    ``verified`` false and nulls in the other result columns. Other input columns are ignored, and empty input returns
    no rows.
    """
    leaf_position = struct("tree", "tile", "place")
    versions = (
        _explode_leaves(manifest)
        .groupBy("key", "digest")
        .agg(F.min(leaf_position).alias("equal"))
    )
    id_stats = versions.groupBy("key").agg(
        F.min("equal").alias("first"), count("*").alias("versions")
    )
    row_digests = docs.groupBy(
        _null_safe_id_key(), leaf_digest(layout.fields).alias("digest")
    ).agg(count("*").alias("copies"))
    row_digests = join_skewed(
        row_digests.join(versions, ["key", "digest"], "left"), id_stats, ["key"], "left"
    )
    # All modified rows of an id map to its first leaf, so salt them into one bucket per version to avoid skew.
    salt = when(isnull("equal"), pmod(xxhash64("digest"), "versions")).otherwise(0)
    row_digests = row_digests.withColumns(
        {"at": coalesce("equal", "first"), "part": salt}
    )
    row_digests = materialize(
        row_digests.select("key.doc_id", "digest", "copies", "at", "part"),
        "merkle-claims",
    )

    row_struct = struct("at.place", "doc_id", "digest", "copies")
    rows_by_tile = row_digests.groupBy("at.tree", "at.tile", "part").agg(
        collect_list(row_struct).alias("claims")
    )
    tiles_to_verify = spread(
        join_skewed(rows_by_tile, manifest.drop("doc_ids"), ["tree", "tile"]),
        "tree",
        "tile",
        "part",
    )
    schema = to_arrow_schema(StructType.fromDDL(_VERIFICATION_SCHEMA))

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _iter_tiles(batches):
            yield pa.RecordBatch.from_pylist(list(_verify_tile(tile, layout)), schema)

    unmatched_df = row_digests.where(isnull("at")).select("doc_id", "copies")
    results_df = tiles_to_verify.mapInArrow(
        verify_partition, _VERIFICATION_SCHEMA
    ).unionByName(unmatched_df, allowMissingColumns=True)
    is_verified = coalesce(F.col("folded_root") == F.col("root"), lit(False))
    return _replicate_rows(results_df.withColumn("verified", is_verified))


def find_missing_ids(docs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``leaf`` of each manifest entry whose id is missing from ``docs``."""
    missing_leaves = filter_by_keys(
        _explode_leaves(manifest), docs.select(_null_safe_id_key()), ["key"], "anti"
    )
    return missing_leaves.select("key.doc_id", F.col("digest").alias("leaf"))


def _null_safe_id_key() -> Column:
    """Wrap ``doc_id`` in a struct to make a null-safe join key."""
    return struct(F.col("doc_id").cast("long").alias("doc_id")).alias("key")


def _explode_leaves(manifest: DataFrame) -> DataFrame:
    digests = regexp_extract_all("children", lit(f".{{{DIGEST_CHARS}}}"), 0)
    entries = posexplode(
        arrays_zip(F.col("doc_ids").alias("doc_id"), digests.alias("digest"))
    )
    leaves = manifest.select("tree", "tile", entries.alias("place", "leaf")).select(
        "tree", "tile", "place", "leaf.*"
    )
    return leaves.select("tree", "tile", "place", "digest", _null_safe_id_key())


def _assign_positions(nodes: DataFrame, layout: MerkleLayout) -> DataFrame:
    """Add the position within the tree (``place``) and tree ``height`` to rows of ``tree``, ``name`` and ``digest``."""
    nodes = materialize(
        nodes.withColumn("serial", monotonically_increasing_id()), "merkle-nodes"
    )
    max_position = count("*") - 1
    n_digits = length(conv(max_position.cast("string"), 10, layout.fan_out))
    heights = nodes.groupBy("tree").agg(
        when(max_position > 0, n_digits).otherwise(0).alias("height")
    )
    ranked_nodes = with_sequence(
        nodes,
        Ordering(["tree"], ["name", "digest"], "serial", heavy_rows=0),
        carry=["serial"],
    )
    return join_skewed(
        ranked_nodes.select("tree", "name", "digest", F.col("position").alias("place")),
        heights,
        ["tree"],
    )


def _build_tiles(nodes: DataFrame, layout: MerkleLayout) -> DataFrame:
    """Build the bottom tiles from ``_assign_positions`` output, each with its ``path`` to the tree root (``top``)."""

    def hash_tiles(children: pa.Array, heights: pa.Array) -> dict[str, pa.Array]:
        subtrees = map(layout.subtree, children.to_pylist(), heights.to_pylist())
        return {
            "digest": pa.array([subtree.digest for subtree in subtrees], pa.string())
        }

    sorted_nodes = sort_array(collect_list(struct("place", "name", "digest")))
    tiles = (
        nodes.groupBy(
            "tree", "height", expr(f"place div {layout.tile_size:d}").alias("tile")
        )
        .agg(
            sorted_nodes["name"].alias("names"),
            array_join(sorted_nodes["digest"], "").alias("children"),
        )
        .withColumn(
            "digest",
            make_chunked_udf(hash_tiles, "digest string")("children", "height")[
                "digest"
            ],
        )
    )
    tiles = materialize(tiles, "merkle-tiles")
    is_root_tile = F.col("height") <= layout.tile_levels
    root_tiles = tiles.where(is_root_tile).withColumns(
        {"path": array().cast(_PATH_TYPE), "top": F.col("digest")}
    )
    non_root_tiles = tiles.where(~is_root_tile)
    if non_root_tiles.isEmpty():
        return root_tiles
    next_tier = non_root_tiles.select(
        "tree", F.col("height") - layout.tile_levels, "tile", "tile", "digest"
    )
    parent_tiles = _build_tiles(
        next_tier.toDF("tree", "height", "place", "name", "digest"), layout
    )
    paths = _expand_child_paths(parent_tiles, layout).withColumnRenamed("place", "tile")
    return root_tiles.unionByName(non_root_tiles.join(paths, ["tree", "tile"]))


def _expand_child_paths(tiles: DataFrame, layout: MerkleLayout) -> DataFrame:
    """Return one ``_NODE_PATH_SCHEMA`` row per child of each tile, with its path to the tree root."""
    schema = to_arrow_schema(StructType.fromDDL(_NODE_PATH_SCHEMA))

    def propagate_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _iter_tiles(batches):
            subtree, child_rows = layout.subtree(tile["children"], tile["height"]), []
            for position in range(len(tile["children"]) // DIGEST_CHARS):
                path = [
                    {"slot": slot, "children": parent.children}
                    for parent, slot in subtree.path(position)
                ]
                child_rows.append(
                    tile
                    | {
                        "place": tile["tile"] * layout.tile_size + position,
                        "path": path + tile["path"],
                    }
                )
            yield pa.RecordBatch.from_pylist(child_rows, schema)

    return tiles.drop("names", "digest").mapInArrow(propagate_paths, _NODE_PATH_SCHEMA)


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        tile
        for chunk in rechunk_batches(batches, "children")
        for tile in chunk.to_pylist()
    )


def _verify_tile(tile: dict, layout: MerkleLayout) -> Iterator[dict]:
    """Yield a ``_VERIFICATION_SCHEMA`` record for each row assigned to the tile.

    Midstates within and above the tile are computed once and reused for all rows.
    """
    subtree = layout.subtree(tile["children"], tile["height"])
    ancestor_path = [
        ProofStep(ParentNode(step["children"].encode()), step["slot"])
        for step in tile["path"]
    ]
    for row in tile["claims"]:
        path, offset = (
            subtree.path(row["place"]) + ancestor_path,
            row["place"] * DIGEST_CHARS,
        )
        yield row | {
            "leaf": tile["children"][offset : offset + DIGEST_CHARS],
            "subroot": tile["subroot"],
            "root": tile["root"],
            "slots": [slot for _, slot in path],
            "proof": [parent.siblings(slot) for parent, slot in path],
            "folded_root": fold(row["digest"].encode(), path),
        }


def _replicate_rows(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, exploding in two stages to keep the intermediate arrays small."""
    offset, copies = F.col("done"), F.col("copies")
    return (
        df.withColumn(
            "done", explode(sequence(lit(0), copies - 1, lit(_MAX_COPIES_PER_EXPLODE)))
        )
        .withColumn(
            "done",
            explode(
                sequence(offset + 1, least(copies, offset + _MAX_COPIES_PER_EXPLODE))
            ),
        )
        .drop("copies", "done")
    )
