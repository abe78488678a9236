"""Short fingerprints whose likeness estimates how much two texts share.

One-permutation MinHash over word shingles: every shingle is hashed once, the
upper bits choose one of 256 bins and the smallest hash of each bin stays. An
empty bin borrows from a bin that a hash of its own number picks, trying again
while that one is empty (optimal densification). Of each bin's hash,
mixed with the bin's number, four low-order bits are kept, one hexadecimal digit; the share of equal digits is corrected
for digits that agree by chance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 256
SHINGLE_WORDS = 5
_BITS = 4
_TRIES = 6
_LAST = (1 << 56) - 1  # the largest hash of a bin, standing for an empty one


def _bin(x: Column) -> Column:
    return F.shiftrightunsigned(x, 56)


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint",
                     words: int = SHINGLE_WORDS) -> DataFrame:
    """Adds the fingerprint of ``text``, 256 hexadecimal digits.

    Words are split at ASCII white space and compared without regard to case.
    A text with fewer words than a shingle is one shingle; null and texts
    without words have the fingerprint of the empty shingle."""
    steps = [f"_{name}_{i}" for i in range(4)]
    plain = F.translate(F.lower(F.coalesce(text, F.lit(""))), "\t\n\x0b\x0c\r", "     ")
    tokens, hashes, bins, own = map(F.col, steps)
    shingles = F.transform(F.sequence(F.lit(1), F.greatest(F.size(tokens) - (words - 1), F.lit(1))),
                           lambda i: F.xxhash64(F.slice(tokens, i, words)))
    edges = F.array(*[F.lit(((b << 56) | _LAST) - (1 << 64 if b > 127 else 0)) for b in range(BINS)])
    first = F.filter(hashes, lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(hashes, i - 1))))
    filled = F.transform(first, lambda x: F.when(x.bitwiseAND(F.lit(_LAST)) != _LAST, x))

    def borrowed(x, i):
        tries = [F.get(bins, F.pmod(F.xxhash64(i, F.lit(t)), F.lit(BINS)).cast("int")) for t in range(_TRIES)]
        rest = F.array_min(F.transform(own, lambda y: F.struct(F.xxhash64(i, _bin(y)).alias("h"), y.alias("y"))))["y"]
        return F.hex(F.xxhash64(F.coalesce(x, *tries, rest), i).bitwiseAND(F.lit((1 << _BITS) - 1)))

    return (docs.withColumn(steps[0], F.filter(F.split(plain, " "), lambda w: w != ""))
            .withColumn(steps[1], F.sort_array(F.concat(shingles, edges)))
            .withColumn(steps[2], filled)
            .withColumn(steps[3], F.filter(bins, lambda x: x.isNotNull()))
            .withColumn(name, F.array_join(F.transform(bins, borrowed), "")).drop(*steps))


def likeness(a: str, b: str) -> Column:
    """Estimated Jaccard similarity of two fingerprinted texts, from 0 to 1."""
    equal = F.size(F.filter(F.sequence(F.lit(1), F.lit(BINS)),
                            lambda i: F.substring(F.col(a), i, F.lit(1)) == F.substring(F.col(b), i, F.lit(1))))
    chance = 2.0 ** -_BITS
    return F.greatest(F.lit(0.0), (equal / BINS - chance) / (1 - chance))
