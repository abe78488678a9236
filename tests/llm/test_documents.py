"""Passages, near copies, fingerprints and mixing against brute force on odd rows."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillbook.llm import fingerprints, mixing, passages, similarity

from .conftest import split


def _fold(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("window", [3, 20])
def test_repeated_passages_match_brute_force(odd_docs, window):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    rows.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1] is None, r[1] or ""))
    seen, want = set(), Counter()
    for doc_id, text in rows:
        words = split(text)
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            if key in seen:
                gone[i:i + window] = [True] * window
            seen.add(key)
        want[doc_id, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)] += 1
    out = passages.remove_repeated_passages(odd_docs, window)
    assert out.columns == [*odd_docs.columns, "n_words", "n_removed", "removed"]
    got = out.collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, " ".join(split(r.text))) for r in got) == want
    assert all(sum(s.end - s.start for s in r.removed) == r.n_removed for r in got)
    assert all(r.text is None for r in got if r.doc_id == 0)


def test_near_copy_groups_match_brute_force(odd_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    sets = []
    for _, text in rows:
        words = split(_fold(text))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (doc_id, _), g in zip(rows, group):
        if doc_id is not None:
            least[g] = min(doc_id, least.get(g, doc_id))
    want = Counter((r[0], len(s), least.get(g, r[0])) for r, s, g in zip(rows, sets, group))
    got = similarity.near_copy_groups(odd_docs).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want
    left = similarity.drop_near_copies(odd_docs)
    assert left.columns == odd_docs.columns
    assert sum("w10" in _fold(r.text) for r in left.collect()) == 2  # the base text and the one with a long start


def test_fingerprints_estimate_similarity(spark):
    rng = np.random.default_rng(3)
    pairs = []
    for share in (1.0, 0.9, 0.6, 0.2, 0.0):
        words = [f"w{x}" for x in rng.integers(0, 10**6, 500)]
        cut = int(500 * share)
        pairs.append((" ".join(words), " ".join(words[:cut] + [f"v{x}" for x in rng.integers(0, 10**6, 500 - cut)])))
    pairs += [("a b", "a c"), ("", None), ("One two three four five six", "one two\tthree four  five six")]
    df = fingerprints.with_fingerprint(spark.createDataFrame(pairs, "a string, b string"), "a", "x")
    df = fingerprints.with_fingerprint(df, "b", "y").withColumn("near", fingerprints.likeness("x", "y"))
    shingles = lambda t: {tuple(w[i:i + 5]) for w in [split(_fold(t))] for i in range(max(1, len(w) - 4))}
    for row in df.collect():
        a, b = shingles(row.a), shingles(row.b)
        assert row.near == pytest.approx(len(a & b) / len(a | b), abs=0.12)
        assert len(row.x) == fingerprints.BINS and (row.x == row.y) == (a == b)


def test_poisson_counts_and_target_shares(spark):
    rng = np.random.default_rng(1)
    for mean in (0.0, 0.3, 4.0, 900.0):
        counts = mixing.poisson_quantile(rng.random(20000), np.full(20000, mean))
        assert counts.mean() == pytest.approx(mean, abs=0.02 + 4 * (mean / 20000) ** 0.5)
        assert counts.var() == pytest.approx(mean, rel=0.1, abs=0.02)
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("word word").alias("text"),
                                    F.when(F.col("id") % 10 > 0, "big").otherwise("small").alias("source"))
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights)
    n = dict(mixed.groupBy("source").count().collect())
    assert n["big"] == pytest.approx(3000, rel=0.1) and n["small"] == pytest.approx(3000, rel=0.1)
    assert mixed.exceptAll(mixing.mix_sources(docs, weights)).count() == 0


def test_odd_and_empty_tables_mix(odd_docs):
    assert mixing.mix_sources(odd_docs).columns == [*odd_docs.columns, "copy"]
    empty = odd_docs.where("false")
    assert mixing.mix_sources(empty).count() == 0
    assert passages.remove_repeated_passages(empty).count() == 0
    assert similarity.near_copy_groups(empty).count() == 0
    assert fingerprints.with_fingerprint(empty).count() == 0
