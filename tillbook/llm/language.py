"""The language a text is written in, from character statistics.

Every language has an interpolated Kneser-Ney model of character trigrams,
stored as sorted arrays of n-gram keys. A text gets the language whose model
needs the fewest bits per character. Characters are Unicode letters and marks in
lower case; everything else is a break. Three code points fit in 63 bits, so a
key stands for one trigram only. The counts cover every training text.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructType

from tillbook.llm.words import bounded, text_bytes

UNKNOWN = "und"
ORDER = 3
BITS = 21  # of a code point
USUAL = 0.999  # share of a language's texts that set its limit
_SHARPNESS = [2.0 ** k for k in range(-2, 10)]


def _letter(code: int) -> int:
    """The code point in lower case, or 0 for a break."""
    char = chr(code)
    if char.isalpha():
        return ord(char.lower()[0])
    # Vowel signs are marks. Variation selectors are too, but only style the symbol before them.
    return code if unicodedata.category(char) in ("Mn", "Mc") and not 0xFE00 <= code <= 0xFE0F else 0


_LETTERS = np.array([_letter(c) for c in range(1 << 16)], np.int64)
_ALONE = np.array([chr(c).isalpha() for c in range(1 << 16)])  # a letter even without others; a mark is not


def _trigrams(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The different trigrams, which of them ends at each character, where texts
    begin among the characters, and which texts have a letter."""
    data, offsets = text_bytes(texts)
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    bounds = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    high = codes >= 1 << 16
    kind = _LETTERS[np.where(high, 0, codes)]
    alone = _ALONE[np.where(high, 0, codes)]
    if high.any():
        values, place = np.unique(codes[high], return_inverse=True)
        kind[high] = np.array([_letter(int(c)) for c in values], np.int64)[place]
        alone[high] = np.array([chr(c).isalpha() for c in values])[place]
    out = kind.copy()
    first = bounds[:-1][np.diff(bounds) > 0]
    for back in range(1, ORDER):
        before = np.zeros(len(kind), np.int64)
        before[back:] = kind[:-back]
        for k in range(back):
            before[np.minimum(first + k, len(kind) - 1)[first + k < len(kind)]] = 0
        out |= before << (BITS * back)
    letters = np.concatenate([[0], np.cumsum(alone)])[bounds]
    coded = pa.array(out).dictionary_encode()
    return coded.dictionary.to_numpy(), coded.indices.to_numpy(), bounds, np.diff(letters) > 0


@dataclass
class NGrams:
    """One order of one language's model: sorted keys with their own share of
    probability, sorted contexts with the share they leave to the lower order."""
    keys: np.ndarray
    share: np.ndarray
    contexts: np.ndarray
    rest: np.ndarray


def kneser_ney(keys: np.ndarray, counts: np.ndarray) -> list[NGrams]:
    """Orders 1 to 3 from the counts of trigrams (``keys`` sorted)."""
    levels = []
    for order in range(ORDER, 0, -1):
        ones, twos = (counts == 1).sum(), (counts == 2).sum()
        discount = ones / (ones + 2 * twos) if ones and twos else 0.5
        contexts, place = np.unique(keys >> BITS, return_inverse=True)
        total = np.bincount(place, counts)
        kinds = np.bincount(place)
        levels.append(NGrams(keys, (counts - discount) / total[place], contexts, discount * kinds / total))
        # Lower orders count in how many contexts a shorter n-gram occurs.
        keys, counts = np.unique(keys & ((1 << (BITS * (order - 1))) - 1), return_counts=True)
    return levels[::-1]


def _found(keys, values, wanted, missing):
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


def bits_per_trigram(levels: list[NGrams], grams: np.ndarray) -> np.ndarray:
    """Bits that the last character of each trigram costs."""
    chance = np.full(len(grams), 2.0 ** -BITS)
    for order, level in enumerate(levels, 1):
        wanted = grams & ((1 << (BITS * order)) - 1)
        chance = (_found(level.keys, level.share, wanted, 0.0)
                  + _found(level.contexts, level.rest, wanted >> BITS, 1.0) * chance)
    return -np.log2(chance)


@dataclass
class LanguageModel:
    """``sharpness`` turns differences in bits into confidence; ``limit`` is the
    most bits per character that a text of a language usually needs."""
    languages: list[str]
    levels: list[list[NGrams]]
    sharpness: float = 20.0
    limit: np.ndarray | None = None

    def entropies(self, texts) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character under each language, and which texts have a letter."""
        grams, place, bounds, lettered = _trigrams(texts)
        size, full = np.diff(bounds), np.diff(bounds) > 0
        out = np.zeros((len(size), len(self.levels)))
        for i, levels in enumerate(self.levels):
            if full.any():
                out[full, i] = np.add.reduceat(bits_per_trigram(levels, grams)[place], bounds[:-1][full]) / size[full]
        return out, lettered

    def confidence(self, entropies: np.ndarray, sharpness: float | None = None) -> np.ndarray:
        odds = np.exp(-(sharpness or self.sharpness) * (entropies - entropies.min(1, keepdims=True)))
        return odds / odds.sum(1, keepdims=True)


def train_language_model(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Counts the trigrams of every text with a language.

    All of them also calibrate the confidence and each language's limit for acceptance."""
    docs = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null and text is not null")

    def count(batches):
        for table in bounded(batches, "text"):
            grams, place, bounds, _ = _trigrams(table["text"])
            names, own = np.unique(np.array(table["lang"].to_pylist(), object).astype(str), return_inverse=True)
            own = np.repeat(own, np.diff(bounds))
            for i, name in enumerate(names):
                n = np.bincount(place[own == i], minlength=len(grams))
                seen = np.flatnonzero(n)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(seen), pa.string()),
                                                  "gram": grams[seen], "n": n[seen]})

    counts = (docs.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram")
              .agg(F.sum("n").alias("n")).toPandas().sort_values(["lang", "gram"]))
    if not len(counts):
        return LanguageModel([], [])
    groups = [(name, rows) for name, rows in counts.groupby("lang")]
    model = LanguageModel([name for name, _ in groups],
                          [kneser_ney(rows["gram"].to_numpy(np.int64), rows["n"].to_numpy(np.float64)) for _, rows in groups])
    numbers = {name: i for i, name in enumerate(model.languages)}

    def judge(batches):
        for table in bounded(batches, "text"):
            entropies, lettered = model.entropies(table["text"])
            entropies = entropies[lettered]
            truth = np.array([numbers[x] for x in table["lang"].to_pylist()], np.int32)[lettered]
            own = [np.log(np.maximum(model.confidence(entropies, k)[np.arange(len(truth)), truth], 1e-9)) for k in _SHARPNESS]
            yield pa.RecordBatch.from_pydict({"lang": truth, "bits": entropies.min(1),
                                              "own": pa.array(list(np.stack(own, 1)), pa.list_(pa.float64()))})

    found = (docs.mapInArrow(judge, "lang int, bits double, own array<double>").groupBy("lang")
             .agg(F.percentile_approx("bits", USUAL, 10000).alias("bits"),
                  F.array(*[F.sum(F.col("own")[i]) for i in range(len(_SHARPNESS))]).alias("own")).collect())
    if found:
        model.sharpness = _SHARPNESS[int(np.sum([row.own for row in found], 0).argmax())]
        # A language whose texts have no letters accepts none.
        model.limit = np.zeros(len(model.languages))
        for row in found:
            model.limit[row.lang] = 1.1 * row.bits
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Adds ``lang_pred``, its confidence ``score`` (0 to 1), and ``accepted``.

    Texts that are null or have no letter are ``und`` with score 0. ``accepted``
    is false where the text needs more bits than texts of its language do, as
    one in a language that the model has not learned."""
    docs = docs.drop("lang_pred", "score", "accepted")

    def identify(batches):
        for table in bounded(batches, text):
            n = table.num_rows
            names, score, accepted = np.full(n, UNKNOWN, object), np.zeros(n), np.zeros(n, bool)
            if model.languages:
                entropies, lettered = model.entropies(table[text])
                best = entropies.argmin(1)
                names[lettered] = np.array(model.languages, object)[best[lettered]]
                score = np.where(lettered, model.confidence(entropies).max(1), 0.0)
                limit = np.inf if model.limit is None else model.limit[best]
                accepted = lettered & (entropies.min(1) <= limit)
            yield from (table.append_column("lang_pred", pa.array(names, pa.string()))
                        .append_column("score", pa.array(score)).append_column("accepted", pa.array(accepted)).to_batches())

    schema = (StructType(list(docs.schema.fields)).add("lang_pred", StringType()).add("score", DoubleType())
              .add("accepted", BooleanType()))
    return docs.mapInArrow(identify, schema)
