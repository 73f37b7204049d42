"""Test the Merkle manifest against a full in-memory tree, using synthetic tampering."""

import hashlib
from itertools import groupby

import pytest

from carestrata.llm.merkle import (
    MerkleLayout,
    build_manifest,
    manifest_root,
    find_missing_ids,
    verify_rows,
)
from carestrata.llm.midstates import ParentNode
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, table


def dataset(spark, rows):
    return with_conflicting_columns(
        table(
            spark,
            "doc_id long, source string, lang string, n_chars long, text string",
            rows,
        )
    )


def sha(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return sha(
        "-" if value is None else f"{len(str(value).encode())}:{value}" for value in row
    )


def reference_root_and_proofs(nodes, fan_out):
    """Return the Merkle root and each node's proof: its left and right siblings at every level."""
    paths = [[] for _ in nodes]
    positions = list(range(len(nodes)))
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for i, path in enumerate(paths):
            positions[i], slot = divmod(positions[i], fan_out)
            path.append(
                (
                    sibling_groups[positions[i]][:slot],
                    sibling_groups[positions[i]][slot + 1 :],
                )
            )
        nodes = [sha(siblings) for siblings in sibling_groups]
    return nodes[0], paths


def brute_force(rows, tamper, fan_out=8):
    """Yield the expected verification result for each row after applying `tamper` to it."""
    rows = sorted(
        rows, key=lambda row: (row[2] is not None, (row[2] or "").encode(), row[0])
    )
    groups = [list(members) for _, members in groupby(rows, lambda row: row[2])]
    subtrees = [
        reference_root_and_proofs([*map(leaf_of, members)], fan_out)
        for members in groups
    ]
    root, upper_paths = reference_root_and_proofs(
        [subroot for subroot, _ in subtrees], fan_out
    )
    for members, (subroot, paths), upper_path in zip(groups, subtrees, upper_paths):
        for row, path in zip(members, paths):
            digest = leaf_of(tamper(row))
            for left, right in path + upper_path:
                digest = sha([*left, digest, *right])
            proof = [len(left) for left, _ in path + upper_path], [
                "".join(left + right) for left, right in path + upper_path
            ]
            yield row[0], leaf_of(row), subroot, root, *proof, digest, digest == root


def alter(row):
    return (*row[:4], f"{row[4]}!") if row[0] % 5 == 0 else row


def test_fold_does_not_read_left_siblings():
    children = [sha(str(i)).encode() for i in range(8)]
    parent = ParentNode(b"".join(children))
    parent.children = bytes(64 * 5) + b"".join(children[5:])
    assert parent.fold(4, children[4]) == parent.digest != parent.fold(4, children[0])


@pytest.mark.parametrize(
    "layout",
    [MerkleLayout(), MerkleLayout(fan_out=3, tile_levels=2)],
    ids=["default", "small tiles"],
)
def test_varied_tree_shapes_match_brute_force(spark, layout):
    sizes = {
        None: 3,
        "": 1,
        "a": 8,
        "B": 9,
        "é": 64,
        chr(0xFFFD): 65,
        chr(0x10000): 512,
        "hot": 1025,
        "x": 2,
        "y": 27,
    }
    languages = [lang for lang, size in sizes.items() for _ in range(size)]
    rows = [
        ((n * 7919) % 5003 - 99, f"s{n % 3}", lang, n, f"tëxt {n}")
        for n, lang in enumerate(languages)
    ]
    manifest = build_manifest(dataset(spark, rows).repartition(5), layout)
    expected = list(brute_force(rows, alter, layout.fan_out))
    assert_same_rows(
        verify_rows(dataset(spark, map(alter, rows)), manifest, layout), expected
    )
    assert manifest_root(manifest) == expected[0][3]
    assert manifest.selectExpr("max(size(doc_ids))").first()[0] == layout.tile_size


def test_single_row_root_equals_leaf_hash(spark):
    row = (1, None, None, None, None)
    docs, leaf = dataset(spark, [row]), leaf_of(row)
    assert_same_rows(
        verify_rows(docs, build_manifest(docs)),
        [(1, leaf, leaf, leaf, [], [], leaf, True)],
    )


def test_handles_edge_case_rows_and_empty_tables(spark):
    texts = [
        (1, None),
        (2, ""),
        (3, generate_text(1, 200_000)),
        (4, "same"),
        (4, "same"),
        (4, "other"),
        (None, "x"),
        (5, "y"),
    ]
    rows = [(doc_id, "s", "en", None, text) for doc_id, text in texts]
    manifest = build_manifest(dataset(spark, rows))
    sorted_leaves = sorted((row[0] is not None, row[0], leaf_of(row)) for row in rows)
    assert manifest_root(manifest) == sha(leaf for *_, leaf in sorted_leaves)

    tampered = [
        (doc_id, "s", "en", None, text)
        for doc_id, text in [(1, ""), (4, "third"), (4, "fourth"), (9, "new")]
    ]
    copy_df = dataset(spark, rows[1:-1] + tampered)
    expected = [(row[0], True, False) for row in rows[1:-1]] + [
        (row[0], False, row[0] == 9) for row in tampered
    ]
    assert_same_rows(
        verify_rows(copy_df, manifest).selectExpr("doc_id", "verified", "leaf IS NULL"),
        expected,
    )
    assert_same_rows(find_missing_ids(copy_df, manifest), [(5, leaf_of(rows[-1]))])

    empty_manifest = build_manifest(copy_df.limit(0))
    assert (
        manifest_root(empty_manifest) is None
        and verify_rows(copy_df.limit(0), manifest).isEmpty()
    )
    assert verify_rows(copy_df, empty_manifest).filter("NOT verified").count() == len(
        expected
    )
