"""Line dedup, the filter audit and importance resampling against brute force on odd rows."""

import hashlib
import math
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillbook.llm import audit, importance, language, lines, mixing, passages, quality, similarity

from .conftest import split


def fold(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def last_if_null(doc_id):
    return (doc_id is None, doc_id or 0)


@pytest.fixture(scope="module")
def lined_docs(spark, odd_docs):
    """Made-up pages with menus, repeated in and across documents, and columns named like the operator's own."""
    menu = "Home | About | Contact"
    texts = ["\n".join([menu, "first page", "", "Short"]), "\n".join([f"\t{menu.upper()} \r", "second page", "second page"]),
             f"{menu}\n{menu}", "\n\n", f"ÉCOLE ouverte\n{menu}", "école ouverte\nsecond page", "x\n" * 5000 + menu, "first page\n",
             "123456789\n1234567890", "123456789\n1234567890"]
    made = spark.createDataFrame([(100 + i, t, "en", "s", 1.0) for i, t in enumerate(texts)] + [(None, menu, None, None, None)],
                                 odd_docs.schema)
    return odd_docs.unionByName(made).withColumn("id", F.lit("own")).withColumn("places", F.lit(7)).withColumn("n", F.lit(0))


@pytest.mark.parametrize("least", [2, 3])
def test_repeated_lines_match_brute_force(lined_docs, least):
    rows = [(r.doc_id, r.text) for r in lined_docs.collect()]
    key = lambda line: fold(line.strip(" \t\n\x0b\x0c\r"))
    holders = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc_id)
    want = Counter()
    for doc_id, text in rows:
        all_lines = (text or "").split("\n")
        kept = [x for x in all_lines if len(key(x)) < 10 or len(holders[key(x)]) < least
                or min(holders[key(x)], key=last_if_null) == doc_id]
        want[doc_id, None if text is None else "\n".join(kept), len(all_lines), len(all_lines) - len(kept)] += 1
    got = lines.drop_repeated_lines(lined_docs, documents=least)
    assert got.columns == [*lined_docs.columns, "n_lines", "n_dropped"]
    found = got.collect()
    assert Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found) == want
    assert {(r.id, r.places, r.n) for r in found} == {("own", 7, 0)}
    assert lines.drop_repeated_lines(lined_docs.where("false")).count() == 0


def test_difference_and_union_of_rising_lists():
    rng = np.random.default_rng(2)
    for sizes in ((0, 0), (0, 5), (5, 0), (3, 200), (200, 3), (150, 150)):
        a, b = (np.unique(rng.integers(0, 300, n)) for n in sizes)
        assert audit.difference(a, b).tolist() == sorted(set(a.tolist()) - set(b.tolist()))
        assert audit.union(a, b).tolist() == sorted(set(a.tolist()) | set(b.tolist()))


def test_filter_audit_matches_brute_force(spark, odd_docs):
    # Made-up texts that fail one filter, several or none.
    texts = [" ".join(f"word{i}" for i in range(250)), " ".join(["same", "again"] * 150), "SHOUTING " * 220,
             " ".join(f"x{i}" for i in range(300)) + " $", "a|b", " ".join(f"word{i}" for i in range(250))]
    made = spark.createDataFrame([(50 + i, t, None, "s" if i % 2 else None, None) for i, t in enumerate(texts * 3)], odd_docs.schema)
    docs = odd_docs.unionByName(made)
    rows = [(r.doc_id, r.text or "", r.source or "") for r in docs.collect()]
    good, toxic = {0, 9, 10, 50, 51, 52}, {11, 53, 60}
    first = {}
    for doc_id, text, _ in rows:
        first[text] = min(first.get(text, doc_id), doc_id, key=last_if_null)
    fails = []
    for doc_id, text, _ in rows:
        words = split(text)
        fails.append({name for name, bad in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] != doc_id}.items() if bad})
    want, shapley = {}, Counter()
    for part in {r[2] for r in rows}:
        members = [(r[0], f) for r, f in zip(rows, fails) if r[2] == part]
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left if name in f]
                failing = sum(name in f for _, f in members)
                left = [(i, f) for i, f in left if name not in f]
                shapley[part, name] += len(gone)
                want[part, "".join(order), step] = (len(left), len(gone), failing - len(gone), sum(f == {name} for _, f in members),
                                                    sum(i in good for i in gone), sum(i in toxic for i in gone))
    flagged = docs.select("doc_id", "source", "text", F.col("doc_id").isin(good).alias("good"), F.col("doc_id").isin(toxic).alias("toxic"),
                          *[c.alias(n) for n, c in audit.plain_filters(F.col("text")).items()])
    checked = audit.with_repeats(flagged, "doc_id", "text", "E")
    got = {(r.part, r.filter_order, r.step): r for r in audit.audit_filters(checked, list("ABCDE"), "source").collect()}
    assert {k: (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost) for k, r in got.items()} == want
    assert all(r.shapley == shapley[k[0], k[1][k[2] - 1]] for k, r in got.items())
    assert audit.audit_filters(checked.where("false"), list("ABCDE"), "source").count() == 0


@pytest.mark.parametrize("longest, percent", [(1, 30), (2, 55), (1, 0), (1, 100)])
def test_importance_sample_matches_brute_force(spark, odd_docs, longest, percent):
    rng = np.random.default_rng(5)
    # Made-up texts over two vocabularies, of which the target has one.
    texts = [" ".join(f"{'ab'[i % 2]}{x}" for x in rng.integers(0, 40, 15 + i)) for i in range(40)]
    docs = odd_docs.where("doc_id is not null").unionByName(
        spark.createDataFrame([(200 + i, t, None, None, None) for i, t in enumerate(texts)], odd_docs.schema))
    target = spark.createDataFrame([(" ".join(f"a{x}" for x in range(40)),), (None,), ("É-É a_b",)], "text string")

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text))
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(f.encode()) % 10000 for f in runs]

    rows = [(r.doc_id, *features(r.text)) for r in docs.collect()]
    s, t = Counter(b for r in rows for b in r[2]), Counter(b for r in target.collect() for b in features(r.text)[1])
    total = (sum(t.values()) + 10000, sum(s.values()) + 10000)
    want = []
    for doc_id, n_words, found in rows:
        gains = [math.floor(1000 * math.log((t[b] + 1) * total[1] / ((s[b] + 1) * total[0]))) for b in found]
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        want.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n_words >= 20))
    able = sorted((r for r in want if r[4]), key=lambda r: (-r[3], r[0]))
    ranks = Counter((r[0], r[1], r[2], r[3], i) for i, r in enumerate(able[:len(able) * percent // 100], 1))
    ranks += Counter((r[0], r[1], r[2], r[3], None) for r in able[len(able) * percent // 100:] + [r for r in want if not r[4]])
    assert Counter(map(tuple, importance.draw_like_target(docs, target, percent, longest=longest).collect())) == ranks


def test_importance_sample_of_odd_tables(spark, odd_docs):
    target = spark.createDataFrame([("a b",)], "text string")
    assert importance.draw_like_target(odd_docs.where("false"), target).count() == 0
    got = importance.draw_like_target(odd_docs, target.where("false"), 100)
    assert got.count() == odd_docs.count() and got.where("rank is not null").count() == got.where("n_features >= 20").count()
    tied = spark.range(50).select((F.col("id") % 2).alias("doc_id"), F.lit("w " * 30).alias("text"))
    assert sorted(r.rank for r in importance.draw_like_target(tied, target, 20).where("rank is not null").collect()) == list(range(1, 11))


def test_term_vectors_add_up_the_words_nearby():
    texts = ["a b a c", "b B9,B", "", "d"]
    hashes = lambda words: quality.find_words(pa.array(words)).hashes()
    terms = np.sort(np.concatenate([hashes(["a", "b", "B9,B"]), np.zeros(1, np.uint64)]))
    sums = np.zeros((4, quality.DIMENSIONS), np.int32)
    quality.add_neighbours(pa.array(texts + ["d d e"]), terms, sums)

    def index(word):  # what one neighbour adds
        own = np.zeros((1, quality.DIMENSIONS), np.int32)
        quality.add_neighbours(pa.array([f"x {word}"]), hashes(["x"]), own)
        return own[0]

    near = {"a": ["b", "a", "a", "b", "c"], "b": ["a", "a", "c", "B9,B"], "B9,B": ["b"]}
    for word, others in near.items():
        assert (sums[np.searchsorted(terms, hashes([word])[0])] == sum(index(o) for o in others)).all()
    assert (sums[0] == index("d") + index("e")).all()  # a repeated word


def test_quality_keeps_clashing_columns_and_rare_words(spark, odd_docs):
    docs = odd_docs.withColumn("_part", F.lit(1)).withColumn("term", F.lit("x")).withColumn("score", F.lit(2.0))
    labels = spark.createDataFrame([(i, i % 2) for i in range(12)], "doc_id bigint, quality int")
    scored = quality.score_quality(docs, quality.train_quality_model(docs, labels))
    assert scored.columns == docs.columns and scored.where("term = 'x' and _part = 1 and score between 0 and 1").count() == docs.count()


def test_other_columns_may_have_any_names(odd_docs):
    names = ["_part", "_row", "_source", "_rate", "_place", "_zero", "_order", "__part"]
    docs = odd_docs.select("*", *[F.lit(n).alias(n) for n in names])
    for out in (passages.remove_repeated_passages(docs), similarity.drop_near_copies(docs), mixing.mix_sources(docs)):
        assert out.columns[:len(docs.columns)] == docs.columns
        found = out.collect()
        assert found and all(r[n] == n for r in found for n in names)


def test_marks_alone_are_no_letters():
    lettered = language._trigrams(pa.array(["5\u0304", "5\u0304 e\u0304", "", "1 \U0001D504", "7"]))[3]
    assert lettered.tolist() == [False, True, False, True, False]
