from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from causerie.llm.manifest import leaf_digest, manifest, ranked


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc["doc_id"], doc["source"], doc["lang"], doc["n_chars"], doc["text"])))


def tree(nodes):
    """The top of ``nodes``, and the siblings that each of them meets."""
    met, places = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, under in enumerate(places):
            if i ^ 1 < len(nodes):
                for n in under:
                    met[n].append(nodes[i ^ 1])
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        places = [sum(places[i:i + 2], []) for i in range(0, len(places), 2)]
    return nodes[0], met


def by_hand(docs):
    langs = sorted({d["lang"] for d in docs}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: tree([leaf(d) for d in sorted((d for d in docs if d["lang"] == x), key=lambda d: d["doc_id"])]) for x in langs}
    root, above = tree([trees[x][0] for x in langs])
    found = {}
    for place, lang in enumerate(langs):
        ids = sorted(d["doc_id"] for d in docs if d["lang"] == lang)
        for i, met in zip(ids, trees[lang][1], strict=True):
            found[i] = (trees[lang][0], root, met + above[place])
    return found


@pytest.mark.parametrize("size", [1, 2, 7, 3000])
def test_equals_a_tree_built_by_hand(spark, size):
    """Sparse and negative ids, null fields, a language of one document; 3,000 documents take two rounds."""
    docs = [{"doc_id": (i * 7919 - 40_000) * (i % 3 + 1) * 2 + i % 2, "text": None if i % 11 == 5 else f"tèxt {i}", "lang": ("en", "en", "en", None, "fr")[i % 5],
             "source": None if i % 4 == 1 else "web", "n_chars": None if i % 9 == 2 else i} for i in range(size)]
    docs = list({d["doc_id"]: d for d in docs}.values())
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long")
    found = manifest(table.withColumn("claimed", F.when(F.col("doc_id") % 5 == 0, leaf_digest(n_chars=F.col("n_chars") + 1))), "claimed").collect()
    expected = by_hand(docs)
    assert {r.doc_id: (r.subroot, r.root, r.proof) for r in found} == expected and len(found) == len(docs)
    for r, doc in ((r, next(d for d in docs if d["doc_id"] == r.doc_id)) for r in found[:200]):
        assert r.leaf == leaf(doc)
        assert r.verified == (r.folded_root == r.root) == (r.doc_id % 5 != 0 or doc["n_chars"] is None)


def test_ranks_over_several_buckets(spark):
    ids = sorted({i * i * 37 - 5_000_000 for i in range(900)} | set(range(32_760, 32_780)) | {-2**63, 2**63 - 1})
    found = ranked(spark.createDataFrame([("", i) for i in ids] + [("=x", 5)], "part string, doc_id long")).collect()
    assert {r.doc_id: (r.rank, r.total) for r in found if r.part == ""} == {i: (n, len(ids)) for n, i in enumerate(ids)}
    assert [(r.rank, r.total) for r in found if r.part == "=x"] == [(0, 1)]


def test_odd_rows(documents):
    docs = documents((1, "a"), (1, "a"), (2, "b"), (2, "c"), (None, "d"), (None, None), (4, ""), (5, None), (6, "long " * 100_000), extra=True)
    found = manifest(docs).collect()
    assert sorted((r.doc_id or 0, r.verified) for r in found) == [(0, False), (0, False), (1, True), (1, True), (2, False), (2, True), (4, True), (5, True), (6, True)]
    assert all(r.root is None and r.leaf and r.proof == [] for r in found if r.doc_id is None)
    assert manifest(documents()).collect() == []
    assert [r.proof for r in manifest(documents((3, "x"))).collect()] == [[]]
