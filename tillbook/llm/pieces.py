"""SentencePiece tokens by the ``tokenizers`` library, both ways.

The model file is parsed once and rebuilt as a fast tokenizer: its normaliser,
the mark for spaces, scores or merges, and bytes for unknown characters. Whole
batches are encoded by several threads, each distinct word once if the model has
no pieces that cross words. ``encode_documents`` compares what it encodes with the
SentencePiece library, and ``parity_errors`` does so for whole texts, both ways.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructType
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as protobuf
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from tillbook.llm.words import bounded, span_hashes, text_bytes

SPACE = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
BATCH_BYTES = 4 << 20
RUN_WORDS = 500


def _merges(scores: dict[str, float], ids: dict[str, int]) -> list[tuple[str, str]]:
    """Every way to put a piece together from two pieces, best scores first."""
    found = []
    for piece, score in scores.items():
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            if left in scores and right in scores:
                found.append((-score, ids[left], ids[right], left, right))
    return [(left, right) for *_, left, right in sorted(found)]


@lru_cache(maxsize=2)
def tokenizer(model: bytes) -> Tokenizer:
    """The fast tokenizer of a SentencePiece model (unigram or BPE)."""
    proto = protobuf.ModelProto()
    proto.ParseFromString(model)
    spec, form = proto.trainer_spec, proto.normalizer_spec
    if spec.model_type not in (UNIGRAM, BPE) or spec.treat_whitespace_as_suffix:
        raise ValueError("only unigram and BPE models with leading space marks can be rebuilt")
    if any(p.type == USER_DEFINED for p in proto.pieces):
        raise ValueError("models with user-defined symbols can't be rebuilt")
    pieces = [(p.piece, p.score) for p in proto.pieces]
    unknown = next(i for i, p in enumerate(proto.pieces) if p.type == UNKNOWN)
    if spec.model_type == UNIGRAM:
        out = Tokenizer(models.Unigram(pieces, unk_id=unknown, byte_fallback=spec.byte_fallback))
    else:
        ids = {p: i for i, (p, _) in enumerate(pieces)}
        scores = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        out = Tokenizer(models.BPE(ids, _merges(scores, ids), unk_token=pieces[unknown][0], fuse_unk=True,
                                   byte_fallback=spec.byte_fallback))
    steps = [normalizers.Precompiled(form.precompiled_charsmap)] if form.precompiled_charsmap else []
    if form.remove_extra_whitespaces:
        steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Replace(Regex("^ | $"), "")]
    if form.add_dummy_prefix:
        steps.append(normalizers.Prepend(SPACE))
    out.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    if not any(SPACE in p.lstrip(SPACE) for p, _ in pieces):  # no piece reaches into a next word
        out.pre_tokenizer = pre_tokenizers.Split(Regex(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+"), "isolated")
    out.decoder = decoders.Sequence([decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(),
                                     *[decoders.Strip(" ", 1, 0)] * form.add_dummy_prefix])
    return out


@lru_cache(maxsize=2)
def _by_word(model: bytes) -> Tokenizer | None:
    """A tokenizer for single words with their leading spaces, if words can be encoded one by one."""
    whole, proto = tokenizer(model), protobuf.ModelProto()
    proto.ParseFromString(model)
    form = proto.normalizer_spec
    if whole.pre_tokenizer is None or not proto.trainer_spec.byte_fallback or form.precompiled_charsmap or form.remove_extra_whitespaces or not form.add_dummy_prefix:
        return None
    out = Tokenizer.from_str(whole.to_str())
    out.normalizer = normalizers.Replace(" ", SPACE)
    return out


def _ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... for each start and length, in one array."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - length), length)


@lru_cache(maxsize=2)
def _original(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def _compare(model: bytes, texts: list[str], flat: np.ndarray, sizes: np.ndarray, words: bool = False) -> None:
    """Raises ValueError if SentencePiece gives any of ``texts`` other ids than ``flat``, in lists of ``sizes``.

    ``words`` have the space before them, which SentencePiece adds by itself."""
    own = _original(model)
    want = own.encode([t[1:] for t in texts] if words else texts)
    if words:  # A space alone ends a text; as a text of its own it would be empty.
        want = [ids if t != " " else [own.piece_to_id(SPACE)] for t, ids in zip(texts, want)]
    ends = np.cumsum(sizes)
    if np.array_equal(sizes, [len(x) for x in want]) and np.array_equal(flat, [i for x in want for i in x]):
        return
    wrong = next(t for t, ids, end, n in zip(texts, want, ends, sizes) if flat[end - n:end].tolist() != ids)
    raise ValueError(f"SentencePiece encodes {wrong[:100]!r} differently")


def encode_texts(model: bytes, texts, verify: bool = False) -> pa.Array:
    """Token ids of an Arrow column of texts; null stays null.

    ``verify`` compares them with SentencePiece's, once per distinct word if
    words can be encoded one by one, and raises ValueError if they differ."""
    words = _by_word(model)
    nulls = texts.is_null().combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts.is_null()
    if words is None:
        found = tokenizer(model).encode_batch_fast([t or "" for t in texts.to_pylist()], add_special_tokens=False)
        ids = pa.array([x.ids for x in found], pa.list_(pa.int32()))
        if verify:
            _compare(model, [t or "" for t in texts.to_pylist()], ids.values.to_numpy(), np.diff(ids.offsets.to_numpy()))
        return pa.ListArray.from_arrays(ids.offsets, ids.values, mask=nulls)
    # The mark itself, where a text has it, stands for a space.
    data, offsets = text_bytes(pc.replace_substring(texts, SPACE, " "))
    # Each text that isn't empty starts with one more space, as in SentencePiece.
    full = np.diff(offsets) > 0
    spaced = np.insert(data, offsets[:-1][full], 0x20)
    offsets = offsets + np.concatenate([[0], np.cumsum(full)])
    space = spaced == 0x20
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[offsets[:-1][full]] = True
    start = np.flatnonzero(begins)
    end = np.append(start[1:], len(spaced))[:len(start)]
    _, first, kind = np.unique(span_hashes(spaced, start, end), return_index=True, return_inverse=True)
    # Distinct words go in long runs; the pieces' lengths tell where each ends.
    # Spaces at the end of a text stay alone, or they would join the next word's.
    blank = spaced[end[first] - 1] == 0x20
    order = np.argsort(blank, kind="stable")
    first, kind = first[order], np.argsort(order)[kind]
    spans = end[first] - start[first]
    runs = spaced[_ranges(start[first], spans)].tobytes()
    ends = np.concatenate([[0], np.cumsum(spans)])
    n_words = len(blank) - int(blank.sum())
    cuts = np.concatenate([ends[:n_words:RUN_WORDS], ends[n_words:]]).tolist()
    found = words.encode_batch_fast([runs[a:b].decode() for a, b in zip(cuts, cuts[1:])], add_special_tokens=False)
    flat = np.concatenate([np.zeros(0, np.int32), *[np.array(x.ids, np.int32) for x in found]])
    after = np.cumsum(_piece_bytes(model)[2][flat])
    sizes = np.diff(np.searchsorted(after, ends, "right"))
    if verify:
        places = ends.tolist()
        _compare(model, [runs[a:b].decode() for a, b in zip(places, places[1:])], flat, sizes, words=True)
    length = sizes[kind]
    ids = flat[_ranges((np.cumsum(sizes) - sizes)[kind], length)]
    bounds = np.concatenate([[0], np.cumsum(length)])[np.searchsorted(start, offsets)]
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids), mask=nulls)


@lru_cache(maxsize=2)
def _piece_bytes(model: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes that each token id stands for, in one array; their starts and lengths."""
    proto = protobuf.ModelProto()
    proto.ParseFromString(model)
    out = [bytes([int(p.piece[3:-1], 16)]) if p.type == BYTE else p.piece.replace(SPACE, " ").encode()
           for p in proto.pieces]
    length = np.array([len(b) for b in out])
    return np.frombuffer(b"".join(out), np.uint8), np.cumsum(length) - length, length


def decode_ids(model: bytes, ids: pa.ListArray) -> pa.Array:
    """Texts of lists of token ids; null stays null.

    Ids that don't make valid UTF-8 are decoded by the tokenizers library,
    which puts replacement characters there."""
    data, begin, length = _piece_bytes(model)
    flat = ids.flatten().to_numpy(zero_copy_only=False)
    sizes = np.diff(ids.offsets.to_numpy()) * ids.is_valid().to_numpy(zero_copy_only=False)
    joined = data[_ranges(begin[flat], length[flat])].tobytes()
    places = np.concatenate([[0], np.cumsum(length[flat])])[np.concatenate([[0], np.cumsum(sizes)])].tolist()
    out = []
    for row, (a, b) in enumerate(zip(places, places[1:])):
        try:
            text = joined[a:b].decode()
            out.append(text[1:] if text[:1] == " " else text)
        except UnicodeDecodeError:
            out.append(tokenizer(model).decode(ids[row].as_py(), skip_special_tokens=False))
    return pa.array(out, pa.string(), mask=~ids.is_valid().to_numpy(zero_copy_only=False))


def parity_errors(model: bytes, texts: list[str]) -> list[str]:
    """The texts that SentencePiece itself encodes or decodes differently."""
    own = SentencePieceProcessor(model_proto=model)
    ids = own.encode(texts)
    fast = encode_texts(model, pa.array(texts, pa.string()))
    return [t for t, a, b, c, d in zip(texts, ids, fast.to_pylist(), own.decode(ids), decode_ids(model, fast).to_pylist())
            if a != b or c != d]


def encode_documents(docs: DataFrame, model: bytes, text: str = "text", name: str = "token_ids",
                     restored: str | None = None) -> DataFrame:
    """Adds the token ids of ``text``; null stays null, an empty text has none.

    Fails if SentencePiece would encode any word differently.

    With ``restored``, a column of that name says whether the ids decode to the
    text again. Both happen in one Python worker, which needs half the memory of
    decoding in a step of its own."""
    docs = docs.drop(name, *([restored] if restored else []))
    schema = StructType(list(docs.schema.fields)).add(name, ArrayType(IntegerType()))
    if restored:
        schema = schema.add(restored, BooleanType())

    def encode(batches):
        for table in bounded(batches, text, BATCH_BYTES):
            ids = encode_texts(model, table[text], verify=True)
            out = table.append_column(name, ids)
            if restored:
                same = pc.equal(table[text].combine_chunks().cast(pa.string()), decode_ids(model, ids))
                out = out.append_column(restored, pc.fill_null(same, True))
            yield from out.to_batches()

    return docs.mapInArrow(encode, schema)


def decode_documents(docs: DataFrame, model: bytes, ids: str = "token_ids", name: str = "decoded") -> DataFrame:
    """Adds the text of the token ids; null stays null."""
    docs = docs.drop(name)

    def decode(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                some = batch.slice(at, 1024)
                yield some.append_column(name, decode_ids(model, some.column(ids)))

    return docs.mapInArrow(decode, StructType(list(docs.schema.fields)).add(name, "string"))
