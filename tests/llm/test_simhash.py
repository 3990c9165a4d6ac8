"""SimHash fingerprints and groups against direct computations."""

import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from draftscope.llm import simhash
from tests.llm.tables import documents, without_id


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(spark):
    texts = ["One two  three\tFOUR five", "one", "two words", "", None, " \n ", "é\xa0ü x\x85y z É", "a b c " * 40_000]
    found = {r.doc_id: r.fingerprint % 2**64 for r in simhash.fingerprints(documents(spark, texts)).collect()}
    assert found == {i: plain_fingerprint(t) for i, t in enumerate(texts, start=1)}


def test_close_fingerprints_meet_at_an_anchor():
    rng = np.random.default_rng(3)
    a = rng.integers(-(2**63), 2**63, 500)
    for flips in (0, 1, 2):
        b = a.copy()
        for i in range(a.size):
            for bit in rng.choice(64, flips, replace=False):
                b[i] ^= np.int64(-(2**63)) if bit == 63 else np.int64(1 << bit)
        places = []
        for values in (a, b):
            index, anchor, home = simhash.anchors(values)
            places.append({(i, p): h for i, p, h in zip(index, anchor, home)})
        for i in range(a.size):
            shared = [k for k in places[0] if k[0] == i and k in places[1]]
            assert any(places[0][k] or places[1][k] for k in shared)


def test_groups_match_pairwise_comparison(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**62, 12)
    values = [int(c) ^ sum(1 << int(b) for b in rng.choice(62, rng.integers(0, 4), replace=False)) for c in centres for _ in range(12)]
    groups = spark.createDataFrame([(v, i) for i, v in enumerate(dict.fromkeys(values))], "fingerprint long, doc_id long")
    distinct = list(dict.fromkeys(values))
    want = {(i, j) for i in range(len(distinct)) for j in range(i) if (distinct[i] ^ distinct[j]).bit_count() <= 2}
    found = [tuple(sorted(r, reverse=True)) for r in simhash.links(groups).collect()]
    assert len(found) == len(set(found)) and set(found) == want


def test_one_document_of_each_group_stays(spark):
    texts = ["the same words in both of them", "The same  words in both of them", "other words stand in this one", "", None]
    docs = documents(spark, texts).union(without_id(spark, texts[0])).withColumnRenamed("source", "extra_id")
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3, 4]
    assert simhash.near_duplicates(docs.limit(0)).collect() == []


def test_an_id_goes_only_if_all_its_texts_are_duplicates(spark):
    texts = ["the same words in both of them", "the same words in both of them", "other words stand in this one"]
    docs = documents(spark, texts)
    second = docs.where("doc_id = 2")
    shared = docs.union(second.withColumn("text", F.lit("a text that no other document has")))
    assert sorted(r.doc_id for r in simhash.one_of_each_group(shared).collect()) == [1, 2, 2, 3]
    assert sorted(r.doc_id for r in simhash.one_of_each_group(docs.union(second)).collect()) == [1, 3]
