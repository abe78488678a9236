"""Questions about hashes that a whole corpus must answer, asked per range of documents.

A range of documents sends each distinct hash once to the bucket that owns it;
the bucket answers in the order it was asked. The range can list its hashes
again in the same order, so neither positions nor document ids travel, and a
hash that every document holds costs one entry per range.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BUCKET_BYTES = 32 << 20
QUESTION = "bucket int, part int, hashes array<bigint>"


def bucket_count(docs: DataFrame, size: int) -> int:
    """Buckets for ``size`` bytes of text: four of them make at least one hash of eight."""
    return max(math.ceil(2 * size / BUCKET_BYTES), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def by_bucket(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of ``hashes`` by bucket, and where each bucket begins in it."""
    bucket = ((hashes >> np.uint64(20)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def questions(part: int, hashes: np.ndarray, cuts: np.ndarray) -> pa.Table:
    """One row per bucket that gets any of ``hashes``, which are in bucket order."""
    full = np.flatnonzero(np.diff(cuts))
    lists = pa.ListArray.from_arrays(pa.array(np.append(cuts[full], cuts[-1]), pa.int32()),
                                     pa.array(hashes.view(np.int64)))
    return pa.table({"bucket": pa.array(full, pa.int32()),
                     "part": pa.array(np.full(len(full), part), pa.int32()), "hashes": lists})


def asked(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """A bucket's questions by part, their hashes in one array, and where each ends."""
    table = table.take(pc.sort_indices(table, [("part", "ascending")]))
    lists = table["hashes"].combine_chunks()
    return (table, lists.flatten().to_numpy(zero_copy_only=False),
            np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False)))


def answers(table: pa.Table, values: np.ndarray, ends: np.ndarray) -> pa.Table:
    """One value per hash asked, as bytes, back to the parts."""
    begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    return pa.table({"part": table["part"], "bucket": table["bucket"], "answer": pa.array(
        [values[b:e].tobytes() for b, e in zip(begins, ends)], pa.binary())})


def received(table: pa.Table, cuts: np.ndarray, dtype) -> np.ndarray:
    """The answers to a part's hashes, in the order it sent them."""
    out = np.zeros(int(cuts[-1]), dtype)
    for bucket, answer in zip(table["bucket"].to_pylist(), table["answer"].to_pylist()):
        out[cuts[bucket]:cuts[bucket + 1]] = np.frombuffer(answer, dtype)
    return out
