"""Chat format, tokens, vectors and learned models: round trips, brute force and held-out accuracy."""

import json
import math
import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillbook.llm import chat, hmm, hnsw, jobs, language, pieces, quality, vectors

from .conftest import ODD_TEXTS


def test_conversations_read_back(spark):
    # Made-up turns that hold the template's marks.
    texts = [r"\### Assistant: </turn> ok", "#\\\\## <\\/turn> #### <</turn>\n", "", None, "### "]
    rows = [(i, n, role, t) for i, t in enumerate(texts) for n, role in enumerate(["user", "assistant"])]
    rows += [(9, 0, "assistant", "x"), (10, None, None, "y"), (None, 1, "user", "z"), (11, 0, "user", "q"), (11, 0, "user", "q")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    out = chat.format_conversations(turns)
    whole = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    got = {r.conv_id: r for r in out.select("conv_id", "valid", "segments", chat.read_turns(whole).alias("turns")).collect()}
    for i, text in enumerate(texts):
        assert [tuple(t) for t in got[i].turns] == [("user", text or ""), ("assistant", text or "")]
        assert got[i].valid and [s.loss for s in got[i].segments] == [False] * 4 + [True, False]
    assert not any(got[i].valid for i in (9, 10, 11, None))
    assert chat.format_conversations(turns.where("false")).count() == 0


def test_tokens_match_sentencepiece_and_restore_texts(spark, odd_docs):
    model = jobs.piece_model()
    texts = [t for t in ODD_TEXTS if t is not None] + ["  a   b ", "   ", "a▁b", "<s> </s>", "x\x00y"]
    assert pieces.parity_errors(model, texts) == []
    back = pieces.decode_documents(pieces.encode_documents(odd_docs, model), model)
    assert back.where(~F.col("text").eqNullSafe(F.col("decoded"))).count() == 0
    checked = pieces.encode_documents(odd_docs, model, restored="same")
    assert checked.where("same").count() == odd_docs.count()
    lossy = odd_docs.sparkSession.createDataFrame([("a\u2581b",), ("a b",), (None,)], "text string")
    assert [r.same for r in pieces.encode_documents(lossy, model, restored="same").collect()] == [False, True, True]
    assert pieces.encode_documents(odd_docs.where("false"), model).count() == 0


def test_other_segmentations_are_found(monkeypatch):
    model = jobs.piece_model()
    texts = pa.array([t for t in ODD_TEXTS if t is not None] + ["  a   b ", "   ", " ", "a ", "a\u2581b", "the end"])
    assert pieces.encode_texts(model, texts, verify=True) == pieces.encode_texts(model, texts)
    # Without merges, every character is a token; the ids still decode to the text.
    parts = json.loads(pieces._by_word(model).to_str())
    parts["model"]["merges"] = []
    letters = Tokenizer.from_str(json.dumps(parts))
    monkeypatch.setattr(pieces, "_by_word", lambda _: letters)
    assert pieces.decode_ids(model, pieces.encode_texts(model, texts[-1:])).to_pylist() == ["the end"]
    with pytest.raises(ValueError):
        pieces.encode_texts(model, texts, verify=True)


def test_vector_groups_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(300, 16))
    x = np.concatenate([centres, centres[:100] + rng.normal(0, 0.12, (100, 16)), centres[:5] * 3])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] + [1.0] * 15), (905, [1.0, 2.0])]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    label = np.arange(len(x))
    while (label != (new := np.where(near, label, len(x)).min(1))).any():
        label = new
    want = {(i, int(near[i].sum()) - 1, int(label[i]), bool(label[i] == i)) for i in range(len(x))}
    want |= {(i, 0, i, True) for i in range(900, 906)}
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    assert {tuple(r) for r in vectors.near_vector_groups(table).collect()} == want
    assert vectors.near_vector_groups(table.where("false")).count() == 0


def test_audit_widens_beams_that_lose_links():
    rng = np.random.default_rng(8)
    rows = np.repeat(rng.normal(size=(300, 16)), 3, 0) + rng.normal(0, 0.02, (900, 16))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)

    class Narrow:
        """Finds only the best node with beams below 128."""
        x = rows.astype(np.float32)

        def search(self, queries, beam):
            score = queries @ self.x.T
            nodes = np.argsort(-score, 1)[:, :beam]
            score = np.take_along_axis(score, nodes, 1)
            if beam < 128:
                score[:, 1:] = -1
            return nodes, score

    assert vectors.audited_beam(Narrow(), 0.9) == 128


def test_graphs_find_the_links_of_brute_force(spark):
    rng = np.random.default_rng(9)
    x = np.repeat(rng.normal(size=(3000, 16)), 2, 0) + rng.normal(0, 0.1, (6000, 16))  # more per shard than are searched in full
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    got = np.array([tuple(r)[1] for r in vectors.near_vector_groups(table).orderBy("vec_id").collect()])
    assert (got <= links).all() and got.sum() >= 0.99 * links.sum()


def test_forward_recursion_sums_over_all_state_paths():
    rng = np.random.default_rng(2)
    model = hmm.HiddenStates(np.array([0.3, 0.7]), np.array([[0.9, 0.1], [0.4, 0.6]]), rng.dirichlet(np.ones(3), 2).T)
    bounds, classes = np.array([0, 1, 5]), np.array([2, 0, 1, 1, 2])
    total = 0.0
    for path in np.ndindex(2, 2, 2, 2):
        p = model.start[path[0]]
        for a, b in zip(path, path[1:]):
            p *= model.move[a, b]
        total += p * math.prod(model.emit[c, s] for c, s in zip(classes[1:], path))
    got = hmm.log_likelihoods(model, classes, bounds)
    assert got == pytest.approx([math.log(model.start @ model.emit[2]), math.log(total)])
    start, move, emit = hmm.expected_counts(model, classes, bounds)
    assert (start.sum(), move.sum(), emit.sum()) == pytest.approx((2, 3, 5), rel=1e-4)


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = jobs.table(spark, folder, "documents")
    found = jobs.document_languages(spark, folder).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    scored = jobs.document_quality(spark, folder).where("held_out").join(jobs.table(spark, folder, "labels"), "doc_id")
    assert scored.select(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.9
    better = jobs.text_likelihoods(spark, folder).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert better[0] > better[1]


def test_languages_differ_by_single_letters_of_any_script(spark):
    # Made-up words that differ in one letter only.
    pairs = [("\u0456", "\u0431"), ("\u0457", "\u0432"), ("\u4e00", "\u4e25")]
    rows = [(f"\u043d{letter}\u0430 \u0441{letter} " * (3 + n), f"{i}{side}")
            for i, pair in enumerate(pairs) for side, letter in enumerate(pair) for n in range(4)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    found = language.identify_languages(docs, language.train_language_model(docs))
    assert found.where("lang = lang_pred").count() == len(rows)


def test_rare_languages_have_limits_too(spark):
    # Made-up texts: one common language, and eight with a single text each.
    rows = [(f"common text number {'abcdefghij'[i % 10] * (i // 10 % 20 + 1)} {i}", "common") for i in range(4000)]
    rows += [(f"{chr(0x561 + i) * 3} {chr(0x571 + i) * 2} " * 5, f"rare{i}") for i in range(8)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = language.train_language_model(docs)
    assert len(model.limit) == 9 and np.isfinite(model.limit).all()
    assert language.identify_languages(docs.where("lang <> 'common'"), model).where("accepted").count() == 8


def test_states_start_from_whole_texts(spark):
    # Made-up texts whose second register begins after some thousand characters.
    early, late = ([f"{a}{b}{a}" for a in letters for b in letters] for letters in ("abcdefgh", "stuvwxyz"))
    rng = np.random.default_rng(6)
    docs = spark.createDataFrame([(" ".join([*rng.choice(early, 1024), *rng.choice(late, 512)]),) for _ in range(40)], "text string")
    model = hmm.train_states(docs, rounds=0)
    tokens, _ = hmm._tokens(pa.array([" ".join(late)]))
    classes = np.unique(tokens[:-1] & np.uint64(hmm.CLASSES - 1)).astype(int)
    assert model.emit[classes].sum(0).max() > 0.8


def test_quality_tells_vocabularies_apart_that_are_written_alike(spark):
    # Made-up words: both sets begin, end and measure the same, and only the middle differs.
    rng = np.random.default_rng(3)
    words = [[f"ka{a}{b}{c}om" for a in letters for b in letters for c in letters] for letters in ("bdfg", "lmnp")]
    rows = [(i, " ".join(rng.choice(words[i % 2], 40)), i % 2) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = quality.train_quality_model(docs.where("doc_id < 400"), docs.where("doc_id < 400").drop("text"))
    scored = quality.score_quality(docs.where("doc_id >= 400"), model)
    assert scored.where((F.col("score") > 0.5) == (F.col("quality") == 1)).count() >= 190


def test_models_take_odd_and_empty_tables(spark, odd_docs):
    empty = odd_docs.where("false")
    model = language.train_language_model(odd_docs)
    found = language.identify_languages(odd_docs, model)
    assert found.count() == odd_docs.count()
    assert {r.lang_pred for r in found.where("text is null or text = ''").collect()} == {language.UNKNOWN}
    assert language.identify_languages(odd_docs, language.train_language_model(empty)).where("lang_pred <> 'und'").count() == 0
    labels = spark.createDataFrame([(i, i % 2) for i in range(12)], "doc_id bigint, quality int")
    assert quality.score_quality(odd_docs, quality.train_quality_model(odd_docs, labels)).where("score between 0 and 1").count() == odd_docs.count()
    assert quality.score_quality(odd_docs, quality.train_quality_model(empty, labels)).where("score = 0.5").count() == odd_docs.count()
    flagged = odd_docs.withColumn("training", F.col("doc_id") % 2 == 0)
    assert hmm.score_texts(flagged, rounds=1).where("score <= 0").count() == odd_docs.count()
    assert hmm.score_texts(flagged.where("false"), rounds=1).count() == 0


def test_pairs_of_a_large_group_are_not_held_together(monkeypatch):
    monkeypatch.setattr(hnsw, "EXACT", 1 << 20)  # every shard is searched in full
    n = 4000
    x = 1 + np.random.default_rng(3).normal(size=(n, 8)) * 0.01  # made-up vectors, all near each other
    table = pa.table({"size": pa.array([8] * n, pa.int32()), "shard": pa.array([0] * n, pa.int32()), "node": range(n),
                      "copies": [1] * n, "vector": x.tolist()})
    shard = vectors._build(0.9)(table)
    tracemalloc.start()
    found = vectors._search(0.9)(table, shard)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found["n"].to_pylist() == [n - 1] * n + [0] * n and set(found["root"].to_pylist()) == {None, 0}
    assert peak < 24 * n * n  # bytes; the pairs alone take 16 each
