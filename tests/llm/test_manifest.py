"""Merkle manifests against a plain recursive version, on small tables made up here."""

import hashlib
import zlib

import pytest

from audra.llm import manifest

FIELDS = "doc_id long, source string, lang string, n_chars long, text string, digest string, tree string, place long"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """The root, and each node's siblings (left, right) level by level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[k : k + 8] for k in range(0, len(nodes), 8)]
    root, above = climb([digest(*run) for run in runs])
    return root, [[("".join(run[:k]), "".join(run[k + 1 :])), *above[j]] for j, run in enumerate(runs) for k in range(len(run))]


def expected(rows):
    trees = {}
    for row in sorted(rows, key=lambda r: r[0]):
        trees.setdefault(row[2], []).append(row)
    keys = sorted(trees, key=lambda k: (k is not None, (k or "").encode()))
    climbed = {k: climb([leaf(r) for r in trees[k]]) for k in keys}
    root, tops = climb([climbed[k][0] for k in keys])
    for key, top in zip(keys, tops, strict=True):
        for row, path in zip(trees[key], climbed[key][1], strict=True):
            path = [*path, *top]
            changed = row[4] and row[4].translate({k: k + 32 for k in range(65, 91)})
            node = leaf((*row[:4], changed)) if zlib.crc32(str(row[0]).encode()) % 3 == 0 else leaf(row)
            for left, right in path:
                node = digest(left, node, right)
            yield row[0], leaf(row), climbed[key][0], root, digest(*(x for pair in path for x in pair)), node, node == root


@pytest.mark.parametrize("sizes", [{"en": 1300, None: 9, "": 1, "Zé": 65}, {"en": 513}, {"en": 1}])
def test_proofs_equal_a_recursive_version(spark, tmp_path, sizes):
    keys = [key for key, n in sizes.items() for _ in range(n)]
    rows = [(3 * k % 1999, "web" if k % 5 else None, key, None if k % 7 == 0 else k, None if k % 11 == 0 else f"Té{k}" if k % 2 else "same") for k, key in enumerate(keys)]
    table = spark.createDataFrame([(*r, "x", "y", 1) for r in rows], FIELDS).repartition(5)
    table.write.parquet(str(tmp_path / "documents.parquet"))
    got = manifest.document_proofs(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows))


def test_repeated_and_null_ranks_are_leaves_of_their_own(spark):
    rows = [("t", 1, "b", 1), ("t", 1, "a", 2), ("t", None, "c", 3), ("t", 1, "b", 4)]
    leaves = spark.createDataFrame(rows, "tree string, rank long, digest string, id long").selectExpr("tree", "rank", "digest", "struct(id) AS row")
    built = manifest.build_manifest(leaves)
    assert built.root == digest("c", "a", "b", "b")
    assert manifest.extract_proofs(built).count() == 4


def test_no_rows_have_no_root(spark):
    leaves = spark.createDataFrame([], "tree string, rank long, digest string, row struct<id:long>")
    built = manifest.build_manifest(leaves)
    assert built.root is None and manifest.extract_proofs(built).count() == 0
