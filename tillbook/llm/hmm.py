"""How likely a text is under a hidden Markov model of the corpus.

Latent states stand for what a passage is written in: a language, a register, a
kind of noise. States emit classes of words (by their first and last letters),
and a class holds its words in proportion to their counts in the whole corpus.
So the model has a bounded number of parameters for its states, while the word
counts it rests on grow with the corpus and are looked up in distributed tables.

The states start from groups of alike segments of all texts. Baum-Welch then trains
them until the likelihood settles: every partition adds up expected counts over its
texts, the sums meet in a small table, and the next round starts from them. The
scaled forward recursion then gives the exact probability of each whole text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm import ranges
from tillbook.llm.buckets import QUESTION, asked, bucket_count, by_bucket, questions, received
from tillbook.llm.tables import written
from tillbook.llm.words import bounded, find_words, mix

CLASSES = 4096
END = CLASSES - 1
UNSEEN = CLASSES - 2
STATES = 12
SEGMENT = 256
GROUP_BITS = 8
START_ROUNDS = 25
SETTLED = 1e-3  # share of the log-likelihood that a further round must gain
_END_WORD = np.uint64(1 << 40 | END)


def _tokens(texts) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text and one end: 52 bits of hash above the 12 of the class; bounds."""
    words = find_words(texts, fold_case=True)
    data, start, end = words.data, words.start, words.end
    low = np.arange(256, dtype=np.uint64)
    low[65:91] += np.uint64(32)
    last, first = low[data[end - 1]], low[data[start]]
    near = np.where(end - start > 1, low[data[np.maximum(end - 2, 0)]], np.uint64(0))
    kind = mix(first << np.uint64(16) | near << np.uint64(8) | last) % np.uint64(UNSEEN)
    out = np.full(len(start) + len(words.bounds) - 1, _END_WORD)
    doc = np.repeat(np.arange(len(words.bounds) - 1), words.counts())
    out[np.arange(len(start)) + doc] = words.hashes() & ~np.uint64(CLASSES - 1) | kind
    return out, words.bounds + np.arange(len(words.bounds))


@dataclass
class HiddenStates:
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # classes x states

    @staticmethod
    def from_counts(start, move, emit) -> "HiddenStates":
        """Probabilities from expected counts; every class stays possible in every state."""
        usual = emit.sum(1, keepdims=True) + 0.5
        emit = emit + 20.0 * usual / usual.sum()
        return HiddenStates((start + 0.1) / (start + 0.1).sum(), (move + 0.1) / (move + 0.1).sum(1, keepdims=True),
                            emit / emit.sum(0))


def _columns(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequences from long to short, and how many reach each step."""
    size = np.diff(bounds)
    order = np.argsort(-size, kind="stable")
    steps = np.arange(size.max() if len(size) else 0)
    return order, len(size) - np.searchsorted(np.sort(size), steps, "right")


def log_likelihoods(model: HiddenStates, classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Natural logarithm of each sequence's probability, by the scaled forward recursion."""
    order, reach = _columns(bounds)
    begin, out = bounds[:-1][order], np.zeros(len(order))
    belief = np.tile(model.start, (len(order), 1))
    for step, n in enumerate(reach):
        belief = (belief[:n] @ model.move if step else belief[:n]) * model.emit[classes[begin[:n] + step]]
        scale = belief.sum(1)
        out[:n] += np.log(scale)
        belief /= scale[:, None]
    result = np.empty(len(order))
    result[order] = out
    return result


def expected_counts(model: HiddenStates, classes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Expected starts, moves and emissions of the sequences (one Baum-Welch step's sums)."""
    return _round_sums(model, classes, bounds)[:3]


def _round_sums(model: HiddenStates, classes: np.ndarray, bounds: np.ndarray) -> tuple:
    """The expected counts, and the logarithm of the sequences' probability."""
    order, reach = _columns(bounds)
    begin, k = bounds[:-1][order], len(model.start)
    forward, scales = [], []
    belief = np.tile(model.start, (len(order), 1))
    for step, n in enumerate(reach):
        belief = (belief[:n] @ model.move if step else belief[:n]) * model.emit[classes[begin[:n] + step]]
        scale = belief.sum(1, keepdims=True)
        belief = belief / scale
        forward.append(belief.astype(np.float32))
        scales.append(scale)
    start, move = np.zeros(k), np.zeros((k, k))
    share = np.empty((len(classes), k), np.float32)
    after = np.ones((0, k))
    for step in range(len(reach) - 1, -1, -1):
        n = reach[step]
        back = np.ones((n, k))
        if len(after):
            later = after * model.emit[classes[begin[:len(after)] + step + 1]] / scales[step + 1]
            move += forward[step][:len(after)].T @ later
            back[:len(after)] = later @ model.move.T
        share[begin[:n] + step] = forward[step] * back
        after = back
    if len(reach):
        start = share[begin[:reach[0]]].sum(0, dtype=np.float64)
    emit = np.stack([np.bincount(classes, share[:, i], CLASSES) for i in range(k)], 1)
    return start, move * model.move, emit, sum(np.log(x).sum() for x in scales)


def _segments(bounds: np.ndarray, size: int = SEGMENT) -> np.ndarray:
    """Bounds of pieces of at most ``size`` tokens, none across texts."""
    length = np.diff(bounds)
    pieces = -(-length // size)
    place = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return np.append(np.repeat(bounds[:-1], pieces) + place * size, bounds[-1])


def _coded(batches):
    """Classes of stored texts, and the bounds of their segments."""
    for batch in batches:
        for at in range(0, batch.num_rows, 2048):
            lists = batch.column("classes").slice(at, 2048)
            bounds = lists.offsets.to_numpy().astype(np.int64)
            yield lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), _segments(bounds - bounds[0])


def _summed(coded: DataFrame, add, shape: tuple[int, int]) -> np.ndarray:
    """The sum of ``add(classes, bounds)``, arrays of ``shape``, over all texts."""
    def add_up(batches):
        sums = np.zeros(shape)
        for classes, bounds in _coded(batches):
            sums += add(classes, bounds)
        place = np.flatnonzero(sums.ravel())
        yield pa.RecordBatch.from_pydict({"place": pa.array(place, pa.int32()), "n": sums.ravel()[place]})

    total = coded.mapInArrow(add_up, "place int, n double").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    sums = np.zeros(shape)
    sums.ravel()[total["place"].to_numpy()] = total["n"].to_numpy()
    return sums


def _first_model(coded: DataFrame) -> HiddenStates:
    """States to start from: class counts of all segments, in groups of alike ones.

    A segment's group is the side of ``GROUP_BITS`` random planes through the
    corpus average on which its classes lie."""
    usual = _summed(coded, lambda classes, _: np.bincount(classes, minlength=CLASSES)[None], (1, CLASSES))[0]
    planes = np.random.default_rng(5).choice([-1.0, 1.0], (CLASSES, GROUP_BITS))
    planes -= usual @ planes / max(usual.sum(), 1)
    groups = 1 << GROUP_BITS

    def by_group(classes, bounds):
        sides = np.add.reduceat(planes[classes], bounds[:-1]) > 0
        own = np.repeat(sides @ (1 << np.arange(GROUP_BITS)), np.diff(bounds))
        return np.bincount(own * CLASSES + classes, minlength=groups * CLASSES).reshape(groups, CLASSES)

    each = _summed(coded, by_group, (groups, CLASSES))
    each = each[each.sum(1) > 0]
    # Spread the first states: each next one starts at the group least like those before.
    unit = np.sqrt(each / np.maximum(each.sum(1, keepdims=True), 1))
    chosen = [int(each.sum(1).argmax())] if len(each) else []
    near = np.zeros(len(each))
    while 0 < len(chosen) < min(STATES, len(each)):
        near = np.maximum(near, unit @ unit[chosen[-1]])
        chosen.append(int(np.argmin(near + (each.sum(1) < 30))))
    own = (unit @ unit[chosen].T).argmax(1) if chosen else np.zeros(0, int)
    for _ in range(START_ROUNDS):
        emit = np.stack([each[own == state].sum(0) for state in range(STATES)], 1) + 0.01
        model = HiddenStates.from_counts(np.ones(STATES), np.eye(STATES) * 50 + 1, emit)
        own, before = (each @ np.log(model.emit)).argmax(1), own
        if (own == before).all():
            break
    return model


def train_states(docs: DataFrame, rounds: int | None = None) -> HiddenStates:
    """Baum-Welch over every text of ``docs`` (text), in segments of ``SEGMENT`` tokens.

    Ends when the likelihood settles, or after ``rounds``."""
    docs = docs.select(F.coalesce("text", F.lit("")).alias("text"))

    def encode(batches):
        for table in bounded(batches, "text"):
            tokens, bounds = _tokens(table["text"])
            kinds = pa.array((tokens & np.uint64(CLASSES - 1)).astype(np.int16))
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), kinds)], ["classes"])

    coded = written(docs.mapInArrow(encode, "classes array<smallint>"), "word-classes")
    model, before, done = _first_model(coded), -np.inf, 0
    while rounds is None or done < rounds:
        def add(classes, bounds, model=model):
            start, move, emit, likelihood = _round_sums(model, classes, bounds)
            return np.concatenate([start[None], move, emit, np.full((1, STATES), likelihood)])

        sums = _summed(coded, add, (2 + STATES + CLASSES, STATES))
        model = HiddenStates.from_counts(sums[0], sums[1:1 + STATES], sums[1 + STATES:-1])
        likelihood, done = sums[-1, 0], done + 1
        if not likelihood - before > SETTLED * abs(likelihood):
            break
        before = likelihood
    return model


_ANSWER = "part int, bucket int, answer binary, class int, distinct bigint, total bigint"


def _word_counts(table: pa.Table) -> pa.Table:
    """Each word's count over all ranges, and what every class holds in this bucket."""
    table, hashes, ends = asked(table)
    counts = table["counts"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    words, place = np.unique(hashes.view(np.uint64), return_inverse=True)
    total = np.bincount(place, counts, len(words)).astype(np.int64)
    begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    each = total[place]
    known = total > 0
    kinds = (words[known] & np.uint64(CLASSES - 1)).astype(np.int64)
    distinct, amount = np.bincount(kinds, minlength=CLASSES), np.bincount(kinds, total[known], CLASSES).astype(np.int64)
    full = np.flatnonzero(distinct)
    n, m = table.num_rows, len(full)
    return pa.table({
        "part": pa.array(table["part"].to_pylist() + [None] * m, pa.int32()),
        "bucket": pa.array(table["bucket"].to_pylist() + [None] * m, pa.int32()),
        "answer": pa.array([each[b:e].tobytes() for b, e in zip(begins, ends)] + [None] * m, pa.binary()),
        "class": pa.array([None] * n + full.tolist(), pa.int32()),
        "distinct": pa.array([None] * n + distinct[full].tolist(), pa.int64()),
        "total": pa.array([None] * n + amount[full].tolist(), pa.int64())})


def score_texts(docs: DataFrame, training: str = "training", id_column: str = "doc_id", text: str = "text",
                rounds: int | None = None) -> DataFrame:
    """Scores every text by a model learned from the rows whose ``training`` is true.

    Returns the id, ``training``, ``n_tokens`` (words and one end), ``n_known``
    (those seen in training), ``train_tokens``, ``base_score`` (log10 probability
    by smoothed word counts alone) and ``score`` (by the hidden Markov model,
    which shares out the same counts by state). Null texts are empty ones; a text
    without words is an end alone. Equal rows get equal scores."""
    docs = docs.select(F.col(id_column).alias("id"), F.coalesce(text, F.lit("")).alias("text"),
                       F.coalesce(F.col(training), F.lit(False)).alias("training"))
    model = train_states(docs.where("training"), rounds)
    size = ranges.text_size(docs, "text")
    dealt, _ = ranges.with_part(docs, "id", size)
    buckets = bucket_count(docs, size)

    def send(table: pa.Table) -> pa.Table:
        tokens, bounds = _tokens(table["text"])
        learned = np.repeat(table["training"].to_numpy().astype(bool), np.diff(bounds))
        words, place = np.unique(tokens, return_inverse=True)
        order, cuts = by_bucket(words, buckets)
        counts = np.bincount(place, learned, len(words)).astype(np.int64)[order]
        out = questions(table["part"][0].as_py(), words[order], cuts)
        lists = pa.ListArray.from_arrays(out["hashes"].combine_chunks().offsets, pa.array(counts))
        return out.append_column("counts", lists)

    answers = written(dealt.groupBy("part").applyInArrow(send, QUESTION + ", counts array<bigint>")
                      .groupBy("bucket").applyInArrow(_word_counts, _ANSWER), "word-counts")
    held = (answers.where("class is not null").groupBy("class")
            .agg(F.sum("distinct").alias("distinct"), F.sum("total").alias("total")).toPandas())
    n, v = int(held["total"].sum()), int(held["distinct"].sum())
    whole = n + 0.5 * (v + 1)
    share = np.full(CLASSES, 0.5)
    share[held["class"].to_numpy(int)] = held["total"].to_numpy(float) + 0.5 * held["distinct"].to_numpy(float)
    # Classes that no training word has can't occur; unseen words are a class of their own.
    possible = np.zeros(CLASSES, bool)
    possible[held["class"].to_numpy(int)] = True
    possible[UNSEEN] = True
    emit = np.where(possible[:, None], model.emit, 0)
    emit[UNSEEN] = 0.5 / whole
    rest = np.arange(CLASSES) != UNSEEN
    emit[rest] *= (1 - 0.5 / whole) / np.maximum(emit[rest].sum(0), 1e-300)
    final = HiddenStates(model.start, model.move, emit)

    def score(table: pa.Table, counts: pa.Table) -> pa.Table:
        tokens, bounds = _tokens(table["text"])
        words, place = np.unique(tokens, return_inverse=True)
        order, cuts = by_bucket(words, buckets)
        count = np.empty(len(words), np.int64)
        count[order] = received(counts, cuts, np.int64)
        each = count[place]
        classes = np.where(each > 0, (tokens & np.uint64(CLASSES - 1)).astype(np.int64), UNSEEN)
        by_text = lambda x: np.add.reduceat(x, bounds[:-1])
        base = by_text(np.log10((each + 0.5) / whole))
        within = by_text(np.log10((each + 0.5) / share[classes]))
        return pa.table({"id": table["id"], "training": table["training"], "n_tokens": np.diff(bounds),
                         "n_known": by_text((each > 0).astype(np.int64)),
                         "train_tokens": np.full(table.num_rows, n), "base_score": base,
                         "score": within + log_likelihoods(final, classes, bounds) / np.log(10)})

    kind = dict(docs.dtypes)["id"]
    return (dealt.groupBy("part").cogroup(answers.where("part is not null").groupBy("part")).applyInArrow(
        score, f"id {kind}, training boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
               "base_score double, score double").withColumnRenamed("id", id_column))
