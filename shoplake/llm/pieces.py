"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

A text is cut into words, each with the white space before it; no piece crosses
such a border.  Equal words of a batch are encoded once.  All distinct words lie in
flat numpy arrays of symbols.  In every round each word merges its best pair, the
leftmost one on ties, and all words do so at once; words without a pair left
drop out.  Characters that the vocabulary lacks become their UTF-8 bytes.

The result equals the library's own ``encode`` and ``decode`` for BPE models with
byte fallback whose normaliser only marks white space.  Other models are refused.
A null text counts as empty and encodes to nothing but the end id.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.flat import text_bytes, text_chunks

SPACE = "▁"
NORMAL, USER_DEFINED, BYTE = 1, 4, 6
NO_PAIR = np.iinfo(np.int32).max
#: Words with more symbols are merged one by one, through a queue, so that a text
#: without any white space doesn't take a round for each of its characters.
LONG_WORD = 128


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceModel:
    """The tables of a model: symbols are piece ids; unknown characters are negative."""

    def __init__(self, data: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(data)
        spec = proto.normalizer_spec
        if (spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix
                or proto.trainer_spec.model_type != 2 or not proto.trainer_spec.byte_fallback):
            raise ValueError("only BPE models with byte fallback and an identity normaliser are supported")
        pieces = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        if any(SPACE in p.lstrip(SPACE) for p in pieces) or any(p.type == USER_DEFINED for p in proto.pieces):
            raise ValueError("pieces that cross words are not supported")
        self.end = next(i for i, p in enumerate(proto.pieces) if p.piece == "</s>")
        self.byte_ids = np.array([i for i, p in enumerate(proto.pieces) if p.type == BYTE], np.int32)

        self.size = len(proto.pieces)
        symbols = dict(pieces)
        for char in sorted(set("".join(pieces)) - set(pieces)):
            symbols[char] = self.size
            self.size += 1
        order = {score: k for k, score in enumerate(sorted({proto.pieces[i].score for i in pieces.values()}, reverse=True))}
        pairs = sorted((symbols[p[:cut]] * self.size + symbols[p[cut:]], order[proto.pieces[i].score], i)
                       for p, i in pieces.items() for cut in range(1, len(p))
                       if p[:cut] in symbols and p[cut:] in symbols)
        self.pair_key = np.array([k for k, _, _ in pairs], np.int64)
        self.pair_rank = np.array([r for _, r, _ in pairs], np.int32)
        self.pair_piece = np.array([i for _, _, i in pairs], np.int32)

        self.of_char = -np.arange(0x110000, dtype=np.int32) - 1
        self.of_char[:128] = self.byte_ids[:128]
        for text, symbol in symbols.items():
            if len(text) == 1:
                self.of_char[ord(text)] = symbol
        self.of_char[ord(" ")] = symbols[SPACE]
        self.id_text = pa.array([str(i) for i in range(len(proto.pieces))])
        raw = [p.piece.replace(SPACE, " ").encode() if p.type == NORMAL else b"" for p in proto.pieces]
        for value, i in enumerate(self.byte_ids):
            raw[i] = bytes([value])
        self.raw = pa.array(raw, pa.binary())

    def pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of neighbouring symbols; ``NO_PAIR`` where they don't merge."""
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pair_key, key), len(self.pair_key) - 1)
        found = (self.pair_key[at] == key) & (left >= 0) & (right >= 0)
        return np.where(found, self.pair_rank[at], NO_PAIR), self.pair_piece[at]

    def merge(self, symbol: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of all words; ``word`` numbers the word of each symbol, ascending."""
        rank, piece = self.pair(symbol, np.append(symbol[1:], -1))
        rank[np.append(word[1:] != word[:-1], True)] = NO_PAIR
        done = []
        while len(symbol):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            over = best == NO_PAIR
            if over.any():
                done.append((symbol[over], word[over]))
                symbol, word, rank, piece, best = (x[~over] for x in (symbol, word, rank, piece, best))
                if not len(symbol):
                    break
            hits = np.flatnonzero(rank == best)
            hits = hits[np.append(True, word[hits[1:]] != word[hits[:-1]])]
            symbol[hits] = piece[hits]
            stay = np.ones(len(symbol), bool)
            stay[hits + 1] = False
            symbol, word, rank, piece = (x[stay] for x in (symbol, word, rank, piece))
            hits = hits - np.arange(len(hits))
            for at in (hits[hits > 0] - 1, hits):
                after = np.minimum(at + 1, len(symbol) - 1)
                new, piece[at] = self.pair(symbol[at], symbol[after])
                rank[at] = np.where((word[at] == word[after]) & (after > at), new, NO_PAIR)
        symbol, word = (np.concatenate(x) for x in zip(*done)) if done else (symbol, word)
        order = np.argsort(word, kind="stable")
        return symbol[order], word[order]

    def merge_long(self, symbol: np.ndarray) -> np.ndarray:
        """Merge one long word in the same order, with a queue of its pairs."""
        symbols, after = symbol.tolist(), list(range(1, len(symbol) + 1))
        before = list(range(-1, len(symbol) - 1))
        table = self.pairs_by_key()
        queue: list[tuple[int, int, int, int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] < len(symbols):
                left, right = symbols[at], symbols[after[at]]
                if left >= 0 and right >= 0 and (found := table.get(left * self.size + right)):
                    heapq.heappush(queue, (found[0], at, left, right, found[1]))

        for at in range(len(symbols) - 1):
            offer(at)
        gone = bytearray(len(symbols))
        while queue:
            _, at, left, right, piece = heapq.heappop(queue)
            nxt = after[at]
            if gone[at] or nxt >= len(symbols) or symbols[at] != left or symbols[nxt] != right:
                continue
            symbols[at], gone[nxt], after[at] = piece, 1, after[nxt]
            if after[at] < len(symbols):
                before[after[at]] = at
            offer(before[at])
            offer(at)
        return np.array([s for s, x in zip(symbols, gone) if not x], np.int32)

    @lru_cache(maxsize=1)
    def pairs_by_key(self) -> dict[int, tuple[int, int]]:
        return dict(zip(self.pair_key.tolist(), zip(self.pair_rank.tolist(), self.pair_piece.tolist())))

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words, one after the other, and where each word's ids begin."""
        chars = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4")
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        symbol, word = self.of_char[chars], np.repeat(np.arange(len(words)), lengths)
        long = lengths > LONG_WORD
        parts = [self.merge(symbol[~long[word]], word[~long[word]])]
        ends = np.cumsum(lengths)
        for k in np.flatnonzero(long):
            merged = self.merge_long(symbol[ends[k] - lengths[k]:ends[k]])
            parts.append((merged, np.full(len(merged), k)))
        symbol, word = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(word, kind="stable")
        symbol, word = symbol[order], word[order]

        unknown = np.flatnonzero(symbol < 0)
        char = -symbol[unknown] - 1
        width = np.ones(len(symbol), np.int64)
        width[unknown] = 2 + (char > 0x7FF) + (char > 0xFFFF)
        at = np.cumsum(width) - width
        ids, word = np.repeat(symbol, width), np.repeat(word, width)
        for value in np.unique(char):
            for k, byte in enumerate(chr(value).encode()):
                ids[at[unknown[char == value]] + k] = self.byte_ids[byte]
        return ids, np.searchsorted(word, np.arange(len(words) + 1))


@lru_cache(maxsize=2)
def load(data: bytes) -> PieceModel:
    return PieceModel(data)


def _take_lists(values: np.ndarray, starts: np.ndarray, pick: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists numbered ``pick``, one after the other, and their borders."""
    lengths = (starts[1:] - starts[:-1])[pick]
    ends = np.cumsum(lengths)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[:-1][pick] - (ends - lengths), lengths)
    return values[at], np.append(0, ends)


class Encoded:
    """A chunk of texts as distinct words with their ids, and the words of each text."""

    def __init__(self, model: PieceModel, texts: pa.Array):
        self.model = model
        marked = pc.replace_substring(texts, SPACE, " ")
        filled = pc.binary_join_element_wise(pa.scalar(""), marked, " ")
        filled = pc.if_else(pc.equal(marked, ""), "", filled)
        data, border = text_bytes(filled)
        begins = np.zeros(len(data) + 1, bool)
        begins[border] = True
        space = data == 32
        begins[:-1] |= space & ~np.append(False, space[:-1])
        cuts = np.flatnonzero(begins).astype(np.int32)
        words = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data))
        coded = words.dictionary_encode()
        self.word = coded.indices.to_numpy()
        self.word_border = np.searchsorted(cuts, border)
        self.ids, self.id_start = model.encode_words(coded.dictionary)

    def counts(self) -> np.ndarray:
        """Ids of each text, without an end id."""
        sums = np.append(0, np.cumsum(np.diff(self.id_start)[self.word]))
        return np.diff(sums[self.word_border])

    def id_lists(self) -> pa.Array:
        """Ids of each text, with the end id."""
        ids, border = _take_lists(self.ids, self.id_start, self.word)
        ends = border[self.word_border[1:]]
        return pa.ListArray.from_arrays(
            np.append(0, ends + np.arange(1, len(ends) + 1)).astype(np.int32), np.insert(ids, ends, self.model.end))

    def _joined(self, values: pa.Array, separator: str) -> pa.Array:
        """One value for each id, joined by word and then by text."""
        glue = pa.scalar(separator, values.type)
        by_word = pc.binary_join(pa.ListArray.from_arrays(
            self.id_start.astype(np.int32), values.take(pa.array(self.ids))), glue)
        return pc.binary_join(pa.ListArray.from_arrays(
            self.word_border.astype(np.int32), by_word.take(pa.array(self.word))), glue)

    def id_texts(self) -> pa.Array:
        """The decimal ids of each text, joined by one space, with the end id."""
        ids, end = self._joined(self.model.id_text, " "), str(self.model.end)
        return pc.if_else(pc.equal(ids, ""), end, pc.binary_join_element_wise(ids, end, " "))

    def decoded(self) -> pa.Array:
        """The text that each text's ids stand for, in UTF-8, without the mark of the first word."""
        return pa.array([text[1:] for text in self._joined(self.model.raw, "").to_pylist()], pa.binary())


def _read(model: str | None) -> bytes:
    with open(model or default_model(), "rb") as file:
        return file.read()


def token_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model: str | None = None) -> DataFrame:
    """Encode and decode every text: ``id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``."""
    data = _read(model)

    def digest(values: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(x).hexdigest() for x in pc.cast(values, pa.binary()).to_pylist()], pa.string())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = load(data)
        for batch in batches:
            at = 0
            for texts in text_chunks(batch["text"]):
                coded = Encoded(tables, texts)
                yield pa.RecordBatch.from_pydict({
                    "id": batch["id"].slice(at, len(texts)), "n_tokens": pa.array(coded.counts() + 1, pa.int64()),
                    "ids_sha256": digest(coded.id_texts()), "decoded_sha256": digest(coded.decoded())})
                at += len(texts)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        encode, "id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def tokenize(docs: DataFrame, text_col: str = "text", model: str | None = None) -> DataFrame:
    """All columns of ``docs`` but the text, with its ``tokens`` (end id included) and
    ``restored``: whether they decode to the text."""
    data = _read(model)
    others = [c for c in docs.columns if c not in (text_col, "tokens", "restored")]
    rows = docs.select(F.struct(*others).alias("row"), F.col(text_col).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = load(data)
        for batch in batches:
            at = 0
            for texts in text_chunks(batch["text"]):
                coded = Encoded(tables, texts)
                same = pc.equal(pc.cast(coded.decoded(), pa.binary()), pc.cast(texts, pa.binary()))
                yield pa.RecordBatch.from_pydict(
                    {"row": batch["row"].slice(at, len(texts)), "tokens": coded.id_lists(), "restored": same})
                at += len(texts)

    row_type = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(encode, f"row {row_type}, tokens array<int>, restored boolean").select(
        "row.*", "tokens", "restored")
