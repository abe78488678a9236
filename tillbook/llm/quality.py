"""Which documents are worth training on, learned from labelled ones.

Words get vectors by random indexing: every word has a sparse random index
vector, and its own vector is the sum of the index vectors of the words near it
in all training texts. So has every form, that is, the kinds of characters a word
is made of in their order, where a word that repeats the one before it has a form of its own.
Forms cover words too rare to have a vector. A document is the mean of its words'
vectors and of its forms' vectors. A network of two layers turns it into a
probability, whose temperature is fitted on labelled documents that the network
has not seen.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from tillbook.llm.tables import written
from tillbook.llm.words import Words, bounded, find_words, mix, span_hashes

DIMENSIONS = 64
NEAR = 2  # words on each side that count as neighbours
COMMON = 200_000  # one word of so many must be the same for it to have a vector; at most twice as many vectors
TRAINING_ROWS = 12_000
_TOKENS = 1 << 12  # words whose vectors are added together
_LETTER, _UPPER, _DIGIT = 1, 2, 3
_KINDS = np.arange(256, dtype=np.uint8)  # other characters are kinds of their own
_KINDS[97:123] = _KINDS[128:] = _LETTER
_KINDS[65:91] = _UPPER
_KINDS[48:58] = _DIGIT
_SPREAD = mix(np.arange(1, 257, dtype=np.uint64) << np.uint64(32))


def _forms(words: Words, hashes: np.ndarray) -> np.ndarray:
    """A hash of each word's kinds of characters in order, runs of one kind as one."""
    kinds = _KINDS[words.data]
    runs = np.ones(len(kinds), bool)
    runs[1:] = kinds[1:] != kinds[:-1]
    runs[words.start] = True
    place = np.concatenate([[0], np.cumsum(runs)])
    forms = mix(span_hashes(kinds[runs], place[words.start], place[words.end], _SPREAD))
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    again[words.bounds[:-1][words.counts() > 0]] = False
    forms[again] = 0
    return forms


def common_terms(docs: DataFrame, text: str) -> np.ndarray:
    """Rising hashes of the words and forms that make up at least one ``COMMON``-th of all words, twice or more."""
    def count(batches):
        for table in bounded(batches, text):
            words = find_words(table[text])
            hashes = words.hashes()
            for some in (hashes, _forms(words, hashes)):
                terms, n = np.unique(some, return_counts=True)
                yield pa.RecordBatch.from_pydict({"term": terms.view(np.int64), "n": n})

    counts = written(docs.select(text).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")),
                     "term-counts")
    words = (counts.agg(F.sum("n")).first()[0] or 0) / 2
    common = counts.where(F.col("n") >= max(2, words / COMMON)).select("term").toArrow()
    return np.sort(common["term"].to_numpy().view(np.uint64))


def _places(terms: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Where each hash is in the rising ``terms``, or -1."""
    if not len(terms):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    return np.where(terms[at] == hashes, at, -1)


def add_neighbours(texts, terms: np.ndarray, sums: np.ndarray) -> None:
    """Adds the index vectors of each term's neighbours to its row of ``sums``.

    An index vector has two entries of +1 or -1, drawn by the word's hash."""
    words = find_words(texts)
    hashes = words.hashes()
    drawn = mix(hashes)
    doc = np.repeat(np.arange(len(words.bounds) - 1), words.counts())
    entries = [((drawn >> np.uint64(at) & np.uint64(DIMENSIONS - 1)).astype(np.int64),
                (drawn >> np.uint64(at + 16) & np.uint64(1)).astype(np.int32) * 2 - 1) for at in (0, 32)]
    flat = sums.reshape(-1)
    for places in (_places(terms, hashes), _places(terms, _forms(words, hashes))):
        for away in range(1, NEAR + 1):
            left = np.flatnonzero(doc[away:] == doc[:-away])
            for term, other in ((left, left + away), (left + away, left)):
                known = places[term] >= 0
                rows, near = places[term[known]] * DIMENSIONS, other[known]
                for cell, sign in entries:
                    np.add.at(flat, rows + cell[near], sign[near])


def term_vectors(docs: DataFrame, text: str, terms: np.ndarray) -> np.ndarray:
    """A vector of unit length for each of ``terms``, summed over all its occurrences in ``docs``."""
    names = [f"d{i}" for i in range(DIMENSIONS)]

    def add_up(batches):
        sums = np.zeros((len(terms), DIMENSIONS), np.int32)
        for table in bounded(batches, text):
            add_neighbours(table[text], terms, sums)
        seen = np.flatnonzero(sums.any(1))
        for at in range(0, len(seen), _TOKENS):  # a batch of rows
            some = seen[at:at + _TOKENS]
            yield pa.RecordBatch.from_arrays([pa.array(some), *map(pa.array, sums[some].T)], ["place", *names])

    totals = (docs.select(text).mapInArrow(add_up, "place long, " + ", ".join(f"{n} int" for n in names))
              .groupBy("place").agg(*[F.sum(n).alias(n) for n in names]))
    most = F.greatest(F.lit(1), *[F.abs(n) for n in names])
    found = totals.select("place", *[F.round(F.col(n) * 127 / most).cast("byte").alias(n) for n in names]).toArrow()
    out = np.zeros((len(terms), DIMENSIONS), np.float32)
    if found.num_rows:
        out[found["place"].to_numpy()] = np.stack([found[n].to_numpy() for n in names], 1)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1)


def _means(bounds: np.ndarray, places: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The mean of the vectors of each text's known terms."""
    known = np.flatnonzero(places >= 0)
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[known]
    out = np.zeros((len(bounds) - 1, DIMENSIONS), np.float32)
    for at in range(0, len(known), _TOKENS):
        some = doc[at:at + _TOKENS]
        firsts = np.flatnonzero(np.diff(some, prepend=-1))
        out[some[firsts]] += np.add.reduceat(vectors[places[known[at:at + _TOKENS]]], firsts, axis=0)
    return out / np.maximum(np.bincount(doc, minlength=len(out)), 1)[:, None].astype(np.float32)


@dataclass
class QualityModel:
    terms: np.ndarray
    vectors: np.ndarray
    centre: np.ndarray | None = None
    scale: np.ndarray | None = None
    layers: tuple[np.ndarray, ...] = ()
    temperature: float = 1.0

    def document_vectors(self, texts) -> np.ndarray:
        """The means of the words' and of the forms' vectors, and the logarithm of the number of words."""
        words = find_words(texts)
        hashes = words.hashes()
        return np.concatenate([_means(words.bounds, _places(self.terms, some), self.vectors)
                               for some in (hashes, _forms(words, hashes))]
                              + [np.log1p(words.counts())[:, None].astype(np.float32)], 1)

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return (np.maximum((vectors - self.centre) / self.scale @ w1 + b1, 0) @ w2 + b2)[:, 0]

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(vectors) / self.temperature, -30, 30).astype(np.float64)))


def _fit(model: QualityModel, x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 40, decay: float = 1e-3) -> None:
    """Fits the network to document vectors ``x`` and labels ``y``."""
    rng = np.random.default_rng(11)
    model.centre, model.scale = x.mean(0), x.std(0) + 1e-3
    model.layers = (
        rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], hidden)).astype(np.float32), np.zeros(hidden, np.float32),
        rng.normal(0, hidden ** -0.5, (hidden, 1)).astype(np.float32), np.zeros(1, np.float32))
    z = (x - model.centre) / model.scale
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in model.layers]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(z)), max(1, len(z) // 256)):
            w1, b1, w2, _ = model.layers
            inner = np.maximum(z[rows] @ w1 + b1, 0)
            error = (1 / (1 + np.exp(-np.clip(inner @ w2 + model.layers[3], -30, 30))) - y[rows, None]) / len(rows)
            back = (error @ w2.T) * (inner > 0)
            slopes = (z[rows].T @ back + decay * w1, back.sum(0), inner.T @ error + decay * w2, error.sum(0))
            step += 1
            for p, g, (m, v) in zip(model.layers, slopes, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.002 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)


def train_quality_model(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text",
                        label: str = "quality", rows: int = TRAINING_ROWS) -> QualityModel | None:
    """A model of ``label`` (0 or 1), fitted on at most ``rows`` labelled documents.

    The terms' vectors come from every text of ``docs``. Of the labelled documents,
    those with the lowest hashed ids are taken, and a fifth of them sets the
    temperature. None if there are no labelled documents."""
    chosen = (labels.where(F.col(label).isin(0, 1)).select(F.col(id_column).alias("id"), F.col(label).cast("float").alias("y"))
              .dropDuplicates(["id"]).orderBy(F.xxhash64("id")).limit(rows))
    # The sample's size is bounded by ``rows``.
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
    terms = common_terms(docs, text)
    model = QualityModel(terms, term_vectors(docs, text, terms))

    def vectors(batches):
        for table in bounded(batches, "text"):
            found = pa.array([v.tobytes() for v in model.document_vectors(table["text"])], pa.binary())
            yield from pa.table({"id": table["id"].cast(pa.string()), "y": table["y"], "x": found}).to_batches()

    found = texts.mapInArrow(vectors, "id string, y float, x binary").toArrow().sort_by([("id", "ascending"), ("x", "ascending")])
    if not found.num_rows:
        return None
    x, y = np.stack([np.frombuffer(v.as_py(), np.float32) for v in found["x"]]), found["y"].to_numpy()
    held = np.arange(len(y)) % 5 == 0 if len(y) >= 10 else np.zeros(len(y), bool)
    _fit(model, x[~held], y[~held])
    if held.any():
        logits = model.logits(x[held])
        loss = lambda t: np.logaddexp(0, np.where(y[held] == 1, -logits, logits) / t).mean()
        model.temperature = min((2.0 ** (k / 4) for k in range(-4, 17)), key=loss)
    return model


def score_quality(docs: DataFrame, model: QualityModel | None, text: str = "text", name: str = "score") -> DataFrame:
    """Adds the probability that a document is good, from its text alone.

    Null and empty texts get the score of a document without words. Without a
    model every document scores 0.5. Other columns may have any names."""
    docs = docs.drop(name)
    if model is None:
        return docs.withColumn(name, F.lit(0.5))

    def score(batches):
        for table in bounded(batches, text):
            scores = model.scores(model.document_vectors(table[text]))
            yield from table.append_column(name, pa.array(scores, pa.float64())).to_batches()

    return docs.mapInArrow(score, StructType(list(docs.schema.fields)).add(name, DoubleType()))
