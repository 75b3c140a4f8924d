"""The document manifest against a plain recursive Merkle tree."""

import hashlib

import pytest

from larkspur.llm.merkle_manifest import document_manifest

SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars bigint, received_text string, "
          "tree string, lo bigint, digest string")


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def tree(nodes):
    """The root over all nodes, and every node's steps to it."""
    steps, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, members = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at:at + 16]
            for k in range(len(run)):
                for i in groups[at + k]:
                    steps[i].append(("".join(run[:k]), "".join(run[k + 1:])))
            parents.append(h(*run))
            members.append(sum(groups[at:at + 16], []))
        nodes, groups = parents, members
    return nodes[0], steps


def expected(rows):
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees, out = [], []
    for source in sources:
        own = sorted((r[0] is not None, r[0], leaf(r[0], r[3], r[2], r[4], r[1]), r[5], r) for r in rows if r[3] == source)
        trees.append((own, *tree([o[2] for o in own])))
    root, upper = tree([t[1] for t in trees])
    for (own, subroot, steps), above in zip(trees, upper):
        for (_, doc_id, digest, received, r), path in zip(own, steps):
            folded = leaf(doc_id, r[3], r[2], r[4], received)
            for before, after in path + above:
                folded = h(before, folded, after)
            out.append((doc_id, digest, subroot, root, path + above, folded, folded == root))
    return out


def documents(sizes):
    rows = []
    for source, size in sizes.items():
        for i in range(size):
            text = [f"Text {i}", "", "straße é 𝄞", None][i % 4]
            received = text.lower() if text and i % 3 == 0 else text
            rows.append((len(rows) * 7 % 1000003, text, ["en", None][i % 2], source, i or None, received, "x", 5, "y"))
    return rows


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {"a": 16}, {"a": 17, None: 1, "": 2}, {"big": 300, "b": 256, "é": 15, "B": 33},
    {f"s{i}": 1 + i % 3 for i in range(40)}])
def test_manifest_matches_a_plain_tree(spark, sizes):
    rows = documents(sizes)
    got = document_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), "received_text")
    found = [(r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof], r.folded_root, r.verified)
             for r in got.collect()]
    assert sorted(found) == sorted(expected(rows))


def test_repeated_and_null_ids_keep_a_leaf_each(spark):
    rows = [(i, "same", "en", "s", 4, "same", "x", 0, "y") for i in (1, 1, 2, 2, 2)]
    rows += [(None, t, "en", "s", 4, t, "x", 0, "y") for t in ("one", "two")]
    got = document_manifest(spark.createDataFrame(rows, SCHEMA), "received_text").collect()
    assert len(got) == 7 and all(r.verified for r in got) and len({r.root for r in got}) == 1


def test_no_documents_give_no_leaves(spark):
    assert document_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
