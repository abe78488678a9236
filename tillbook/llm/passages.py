"""Removal of passages that a corpus has seen before.

Every window of a fixed number of words is hashed by Rabin-Karp, and Spark
gathers equal hashes. A window that also starts earlier (in a smaller id, or
earlier in the same document) is a repeat; repeated windows that touch or
overlap merge into maximal intervals, which are cut out.

Documents are dealt into ranges of their id. A range sends each distinct hash
once, to one of many buckets, and a bucket answers with one byte per hash it
was sent, so a passage that a third of the corpus shares costs one entry per
range. No positions travel: a range hashes its texts again to place the answers.
Windows are compared by 64-bit hashes: among n windows about n**2 / 2**65
pairs are taken for equal by mistake, fewer than one below six billion windows.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from tillbook.llm import ranges
from tillbook.llm.buckets import QUESTION, answers, asked, bucket_count, by_bucket, questions, received
from tillbook.llm.columns import free_name
from tillbook.llm.words import find_words, span_hashes, window_starts

def _in_order(table: pa.Table, id_column: str, text: str) -> pa.Table:
    """Rows by id, those without an id last; equal ids by text."""
    return table.take(pc.sort_indices(table, [(id_column, "ascending"), (text, "ascending")]))


def _windows(table, text, window, buckets):
    """Words, window starts, and where each distinct window first occurs, by bucket."""
    words = find_words(table[text])
    starts = window_starts(words.bounds, window)
    hashes = span_hashes(words.hashes(), starts, starts + window)
    _, first = np.unique(hashes, return_index=True)
    order, cuts = by_bucket(hashes[first], buckets)
    return words, starts, hashes, first[order], cuts


def _starts_lower(table: pa.Table) -> pa.Table:
    """For each window hash asked about: 1 if a lower range has it too."""
    table, hashes, ends = asked(table)
    _, first = np.unique(hashes, return_index=True)
    repeated = np.ones(len(hashes), np.int8)
    repeated[first] = 0
    return answers(table, repeated, ends)


def _cut(words, covered):
    """Texts without the covered words and the white space after each; removed word intervals."""
    edge = np.diff(np.concatenate([[0], covered.astype(np.int8), [0]]))
    # intervals end with their document
    breaks = np.zeros(len(covered) + 1, bool)
    breaks[words.bounds] = True
    joined = np.concatenate([[False], covered[1:] & covered[:-1], [False]]) & breaks if len(covered) else breaks[:0]
    begin = np.flatnonzero((edge > 0) | joined) if len(covered) else np.zeros(0, np.int64)
    end = np.flatnonzero((edge < 0) | joined) if len(covered) else np.zeros(0, np.int64)
    doc = np.searchsorted(words.bounds, begin, "right") - 1
    text_end = words.offsets[doc + 1]
    following = np.append(words.start, len(words.data))[end]
    to = np.where(end < words.bounds[doc + 1], following, text_end)
    step = np.zeros(len(words.data) + 1, np.int8)
    np.add.at(step, words.start[begin], 1)
    np.add.at(step, to, -1)
    kept = np.cumsum(step[:-1], dtype=np.int8) == 0
    offsets = np.concatenate([[0], np.cumsum(kept, dtype=np.int64)])[words.offsets]
    texts = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets),
                                             pa.py_buffer(np.ascontiguousarray(words.data[kept])))
    rows = np.searchsorted(doc, np.arange(len(offsets)))
    base = words.bounds[doc]
    spans = pa.StructArray.from_arrays([pa.array(begin - base, pa.int32()), pa.array(end - base, pa.int32())],
                                       ["start", "end"])
    return texts, pa.ListArray.from_arrays(pa.array(rows, pa.int32()), spans)


def remove_repeated_passages(docs: DataFrame, window: int = 20, id_column: str = "doc_id",
                             text: str = "text") -> DataFrame:
    """``docs`` with every repeated passage of ``window`` words or more cut out.

    Adds ``n_words`` (before), ``n_removed`` and ``removed`` (intervals of word
    numbers, the end excluded); columns of these names are replaced. A null
    text stays null and has no words; texts shorter than the window stay as
    they are. Rows without an id count as the last ones, rows of equal id are
    ordered by their text, and of equal rows one keeps its words.
    """
    added = ["n_words", "n_removed", "removed"]
    docs = docs.drop(*added)
    size = ranges.text_size(docs, text)
    part = free_name(docs, "_part")
    dealt, _ = ranges.with_part(docs, id_column, size, name=part)
    buckets = bucket_count(docs, size)

    def send(table: pa.Table) -> pa.Table:
        number = table[part][0].as_py()
        _, _, hashes, first, cuts = _windows(_in_order(table, id_column, text), text, window, buckets)
        return questions(number, hashes[first], cuts)

    bits = (dealt.groupBy(part).applyInArrow(send, QUESTION)
            .groupBy("bucket").applyInArrow(_starts_lower, "part int, bucket int, answer binary"))

    fields = list(docs.columns)
    schema = docs.select(*fields).schema

    def cut(table: pa.Table, bits: pa.Table) -> pa.Table:
        table = _in_order(table, id_column, text)
        words, starts, hashes, first, cuts = _windows(table, text, window, buckets)
        repeated = np.ones(len(hashes), bool)
        repeated[first] = False
        repeated[first] = received(bits, cuts, np.int8)
        n = int(words.bounds[-1])
        change = np.zeros(n + 1, np.int32)
        change[starts[repeated]] += 1
        change[starts[repeated] + window] -= 1
        covered = np.cumsum(change[:-1]) > 0
        texts, spans = _cut(words, covered)
        removed = np.diff(np.concatenate([[0], np.cumsum(covered)])[words.bounds])
        texts = pc.if_else(pc.is_null(table[text].combine_chunks()), None, texts.cast(pa.string()))
        out = table.select(fields).set_column(fields.index(text), text, texts)
        return (out.append_column("n_words", pa.array(words.counts(), pa.int64()))
                .append_column("n_removed", pa.array(removed, pa.int64())).append_column("removed", spans))

    result = StructType(list(schema.fields)).add("n_words", LongType()).add("n_removed", LongType()).add(
        "removed", ArrayType(StructType().add("start", IntegerType()).add("end", IntegerType())))
    return dealt.groupBy(part).cogroup(bits.groupBy("part")).applyInArrow(cut, result)


def passage_digests(docs: DataFrame) -> DataFrame:
    """Per document: words, removed words, and the digest of the words kept, joined by one space."""
    kept = remove_repeated_passages(docs.select("doc_id", "text"))
    plain = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(plain, 256).alias("kept_sha256"))
