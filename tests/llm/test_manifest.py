"""The dataset manifest against a hash tree built level by level in plain Python."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import pytest

from zonewatch.llm import manifest

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, row string, proof string, size int, tree int"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def grown(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``leaves`` and each leaf's siblings, left and right, by level."""
    level, own, proofs = list(leaves), list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for i, at in enumerate(own):
            first = at - at % 3
            proofs[i].append(("".join(level[first:at]), "".join(level[at + 1:first + 3])))
            own[i] = at // 3
        level = [sha(*level[k:k + 3]) for k in range(0, len(level), 3)]
    return level[0], proofs


def expected(rows: list[dict]) -> dict[int, tuple]:
    """All output columns by ``doc_id``."""
    sources = defaultdict(list)
    for row in rows:
        sources[row["source"]].append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for name in names:
        own = sorted(sources[name], key=lambda r: r["doc_id"])
        leaves = [leaf(*[r[c] for c in manifest.COVERED]) for r in own]
        trees.append((own, leaves, *grown(leaves)))
    root, above = grown([t[2] for t in trees])
    out = {}
    for (own, leaves, subroot, proofs), top in zip(trees, above, strict=True):
        for row, digest, proof in zip(own, leaves, proofs, strict=True):
            text = row["text"]
            if text is not None and zlib.crc32(str(row["doc_id"]).encode()) % 2 == 0:
                text = text.replace("\n", "")
            back = leaf(row["doc_id"], row["source"], row["lang"], row["n_chars"], text)
            for left, right in proof + top:
                back = sha(left, back, right)
            siblings = sha(*[a + b for a, b in proof + top])
            out[row["doc_id"]] = (digest, subroot, root, siblings, back, back == root)
    return out


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    sizes = {"big": manifest.BLOCK + 700, None: 5, "": 1, "é": 4, "zz": 10, "one": 1}
    names = [name for name, n in sizes.items() for _ in range(n)]
    texts = ["a\nb", "", None, "same", "ü\n\n", "no break"]
    return [
        {"doc_id": (i * 7919) % 1_000_003, "text": texts[i % 6], "source": name, "lang": [None, "de"][i % 2],
         "n_chars": None if i % 5 == 0 else i, "row": "x", "proof": "y", "size": 1, "tree": 2}
        for i, name in enumerate(names)
    ]


def written(spark, rows: list[dict], folder) -> str:
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_manifest_matches_a_tree_built_level_by_level(spark, rows, tmp_path):
    found = manifest.document_manifest(spark, written(spark, rows, tmp_path)).collect()
    want = expected(rows)
    assert len(found) == len(rows)
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == want
    assert {r["verified"] for r in found} == {True, False}


@pytest.mark.parametrize("n", [1, 2, 3, 4, 9, 10])
def test_small_datasets(spark, rows, tmp_path, n):
    own = rows[:n]
    found = manifest.document_manifest(spark, written(spark, own, tmp_path)).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == expected(own)


def test_no_documents_give_no_rows(spark, tmp_path):
    assert manifest.document_manifest(spark, written(spark, [], tmp_path)).collect() == []


def test_copies_and_missing_ids_keep_a_leaf_each(spark, tmp_path):
    row = {"doc_id": 3, "text": "a\nb", "source": "s", "lang": None, "n_chars": 1, "row": "", "proof": "", "size": 1, "tree": 1}
    found = manifest.document_manifest(spark, written(spark, [row] * 5 + [row | {"doc_id": None}] * 2, tmp_path)).collect()
    assert len(found) == 7
    assert len({r["root"] for r in found}) == 1
    # A document without an id is not altered, so it proves to be there.
    assert all(r["verified"] for r in found if r["doc_id"] is None)


def test_log_holds_nodes_in_completion_order(spark):
    leaves = [(i, str(i)) for i in range(5)]
    nodes = spark.createDataFrame(leaves, "index long, digest string").selectExpr(
        "'t' as tree", "index", "5L as size", "digest", "named_struct('i', index) as row")
    log = manifest.append_log(nodes).collect()[0]
    a, b = sha("0", "1", "2"), sha("3", "4")
    assert log["nodes"] == ["0", "1", "2", a, "3", "4", b, sha(a, b)]
    assert log["height"] == 2
