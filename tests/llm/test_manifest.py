"""The hash tree over rows, against one built in a single loop."""

from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from rows import documents, odd_texts

from railbird.llm import manifest


def digest_of(parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves, fanout):
    """The root over ``leaves``, and for each the lists of digests before and after it on the way."""
    ways, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for way, place in zip(ways, at, strict=True):
            first = place - place % fanout
            way.append((nodes[first:place], nodes[place + 1 : first + fanout]))
        nodes = [digest_of(nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
        at = [place // fanout for place in at]
    return nodes[0], ways


def expected(rows, fanout):
    rows = sorted(rows, key=lambda r: (r.lang is not None, r.lang, r.doc_id is not None, r.doc_id or 0, r.digest))
    groups = [list(g) for _, g in groupby(rows, key=lambda r: r.lang)]
    trees = [tree([r.digest for r in g], fanout) for g in groups]
    root, tops = tree([t[0] for t in trees], fanout)
    for group, (subroot, ways), top in zip(groups, trees, tops, strict=True):
        for row, way in zip(group, ways, strict=True):
            node = row.found
            for before, after in way + top:
                node = digest_of([*before, node, *after])
            proof = [s for before, after in way + top for s in before + after]
            yield row.doc_id, row.digest, subroot, root, proof, node, node == root


@pytest.mark.parametrize(("fanout", "depth"), [(2, 12), (2, 1), (3, 2)])
def test_manifest_equals_a_single_loop(spark, fanout, depth):
    docs = documents(spark, odd_texts() * 2).withColumn("lang", F.element_at(F.array(F.lit("é"), F.lit(""), F.lit("en"), F.lit(None)), (F.col("doc_id") % 13 % 4 + 1).cast("int")))
    docs = docs.unionByName(docs.limit(5)).unionByName(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long")))
    one = docs.limit(1).withColumn("lang", F.lit("only row"))
    digest = manifest.leaf([F.col(c) for c in ("doc_id", "lang", "n_chars", "text")])
    rows = docs.unionByName(one).withColumn("digest", digest)
    rows = rows.withColumn("found", F.when(F.col("doc_id") % 7 == 0, F.sha2("digest", 256)).otherwise(F.col("digest"))).cache()
    found = [tuple(r) for r in manifest.check_rows(rows, fanout, depth).collect()]
    assert sorted(found, key=str) == sorted(expected(rows.collect(), fanout), key=str)
    assert {r[-1] for r in found} == {True, False}


def test_manifest_of_no_rows(spark):
    rows = spark.createDataFrame([], "doc_id long, lang string, digest string, found string")
    assert manifest.check_rows(rows).collect() == []


def test_leaf_tells_null_from_text(spark):
    row = spark.sql("select 12 a, 'é' b, cast(null as string) c, '' d, '-' e")
    found = row.select(manifest.leaf([F.col(c) for c in "abcde"])).first()[0]
    assert found == sha256("2:122:é-0:1:-".encode()).hexdigest()
