"""Subword encoding with seeded merge-dropout, and lossless decoding.

A SentencePiece merge model builds subwords by joining neighbouring symbols, best score first.
Merge-dropout skips some of the candidate merges, so that a model in training sees words cut in
more than one way. Here a keyed hash of the seed, the variant, the word and the place decides
each skip: the same input always gives the same ids, on any cluster and after any retry.

The words of a batch are merged together. In each round every word takes the best candidate from
its agenda, and candidates next to the new symbol are added.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lakeshift.llm.arrays import list_column, mix
from lakeshift.session import load_table

DROPOUT = 0.1
SEED = 1
# Documents are dealt over so many variants; within one, a word is always cut the same way.
VARIANTS = 8
_CACHED_WORDS = 500_000
_NONE = np.int64(2**62)
_WORD = re.compile(r" +[^ ]*")
_codecs: dict[str, Codec] = {}


class Codec:
    """Encodes and decodes with the pieces of a SentencePiece merge model.

    A space stands for the model's word mark. The mark's own character, and any other that the
    model has no piece for, is written as its UTF-8 bytes, so every text decodes to itself.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        self._bytes = np.zeros(256, dtype=np.int64)
        self._text: list[bytes] = []
        ids: dict[str, int] = {}
        for i, piece in enumerate(pieces):
            if model.is_byte(i):
                self._bytes[int(piece[1:-1], 16)] = i
                self._text.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self._text.append(b"")
            else:
                ids[piece.replace("▁", " ")] = i
                self._text.append(piece.replace("▁", " ").encode())
        self._char_ids = np.full(0x110000, -1, dtype=np.int64)
        merges = []
        order = {i: rank for rank, i in enumerate(sorted(ids.values(), key=lambda i: (-model.get_score(i), i)))}
        for piece, i in ids.items():
            if len(piece) == 1:
                self._char_ids[ord(piece)] = i
            for cut in range(1, len(piece)):
                left, right = ids.get(piece[:cut]), ids.get(piece[cut:])
                if left is not None and right is not None:
                    merges.append((left * size + right, i, order[i]))
        self._size = size
        self._pairs, self._merged, self._order = (np.array(x, dtype=np.int64) for x in zip(*sorted(merges)))
        self._words: dict[tuple[float, int], dict[str, bytes]] = {}

    def _candidates(self, at, ids, word, start, end, keys, limit):
        """The agenda entries of the symbols `at` with the ones after them: order of merging and merged id."""
        order, merged = np.full(len(at), _NONE), np.zeros(len(at), dtype=np.int64)
        inner = np.flatnonzero(at + 1 < len(ids))
        inner = inner[word[at[inner]] == word[at[inner] + 1]]
        left = at[inner]
        pair = ids[left] * self._size + ids[left + 1]
        found = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
        hit = self._pairs[found] == pair
        if limit:
            place = (start[left] << 42) + (end[left] << 21) + end[left + 1]
            hit &= mix(keys[word[left]] ^ mix(place.astype(np.uint64))) >= limit
        order[inner[hit]], merged[inner[hit]] = self._order[found[hit]], self._merged[found[hit]]
        return order, merged

    def _merge(self, words: list[str], dropout: float, key: int) -> list[bytes]:
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64)
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        first = np.cumsum(lengths) - lengths
        word = np.repeat(np.arange(len(words)), lengths)
        start = np.arange(len(codes)) - first[word]
        keys = np.add.reduceat(mix((codes + (start << 21)).astype(np.uint64)), first) ^ np.uint64(key)
        ids = self._char_ids[codes]
        if (ids < 0).any():
            spelled = {int(c): chr(c).encode() for c in np.unique(codes[ids < 0])}
            counts = np.ones(len(codes), dtype=np.int64)
            unknown = np.flatnonzero(ids < 0)
            counts[unknown] = [len(spelled[c]) for c in codes[unknown].tolist()]
            written = np.frombuffer(b"".join(spelled[c] for c in codes[unknown].tolist()), dtype=np.uint8)
            strange = np.repeat(ids < 0, counts)
            ids, word, start = (np.repeat(x, counts) for x in (ids, word, start))
            ids[strange] = self._bytes[written]
        end = start + 1
        limit = np.uint64(min(dropout, 1 - 2**-53) * 2.0**64) if dropout else 0
        order, merged = self._candidates(np.arange(len(ids)), ids, word, start, end, keys, limit)
        done_ids, done_words = [], []
        while len(ids):
            heads = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            ranked = order * (len(ids) + 1) + np.arange(len(ids)) if len(ids) < 2**31 and order.min() < _NONE else None
            if ranked is None:
                done_ids.append(ids)
                done_words.append(word)
                break
            ranked[order == _NONE] = np.iinfo(np.int64).max
            best = np.minimum.reduceat(ranked, heads)
            open_ = best < np.iinfo(np.int64).max
            at = best[open_] % (len(ids) + 1)
            ids[at], end[at] = merged[at], end[at + 1]
            keep = np.repeat(open_, np.diff(np.r_[heads, len(ids)]))
            done_ids.append(ids[~keep])
            done_words.append(word[~keep])
            keep[at + 1] = False
            moved = np.cumsum(keep) - 1
            at = moved[at]
            ids, word, start, end, order, merged = (x[keep] for x in (ids, word, start, end, order, merged))
            changed = np.unique(np.r_[at, at[at > 0] - 1])
            order[changed], merged[changed] = self._candidates(changed, ids, word, start, end, keys, limit)
        ids, word = np.concatenate(done_ids), np.concatenate(done_words)
        ids = ids[np.argsort(word, kind="stable")].astype("<i4").tobytes()
        ends = (np.cumsum(np.bincount(word, minlength=len(words))) * 4).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def encode(self, texts: list[str], dropout: float = 0.0, key: int = 0) -> list[np.ndarray]:
        """The ids of each text. `key` selects which merges are skipped, each with probability `dropout`."""
        if sum(map(len, self._words.values())) > _CACHED_WORDS:
            self._words.clear()
        known = self._words.setdefault((dropout, key if dropout else 0), {})
        cut = [_WORD.findall(" " + text) if text else [] for text in texts]
        new = list(set().union(*cut).difference(known))
        if new:
            known.update(zip(new, self._merge(new, dropout, key)))
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), dtype="<i4") for words in cut]

    def decode(self, ids: np.ndarray) -> str:
        """The text of `ids`, whichever way its words were cut."""
        return b"".join(map(self._text.__getitem__, ids.tolist()))[1:].decode()


def _codec(path: str) -> Codec:
    if path not in _codecs:
        _codecs[path] = Codec(path)
    return _codecs[path]


def encode_subwords(
    docs: DataFrame, model: str, id_column: str = "doc_id", text_column: str = "text",
    dropout: float = DROPOUT, seed: int = SEED, variants: int = VARIANTS,
) -> DataFrame:
    """Per document: its id, `ids` (array of piece ids), `n_tokens`, and `restored` (whether they decode to the text).

    Null and empty texts have no ids. The variant follows from the seed and the document id, so
    rows with equal ids and texts are cut alike; rows without an id share one variant.
    """
    variant = F.pmod(F.xxhash64(F.lit(seed), F.col(id_column)), F.lit(variants)).cast("int")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                texts, chosen = [x or "" for x in part.column(1).to_pylist()], part.column(2).to_pylist()
                rows: list[np.ndarray] = [np.zeros(0, dtype="<i4")] * len(texts)
                for v in set(chosen):
                    places = [i for i, x in enumerate(chosen) if x == v]
                    key = int(mix(np.array([seed * 1_000_003 + v], dtype=np.uint64))[0])
                    for i, ids in zip(places, codec.encode([texts[i] for i in places], dropout, key)):
                        rows[i] = ids
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0), list_column(rows, pa.int32()), pa.array([len(x) for x in rows], pa.int32()),
                        pa.array([codec.decode(ids) == text for ids, text in zip(rows, texts)]),
                    ],
                    ["id", "ids", "n_tokens", "restored"],
                )

    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), variant.alias("variant"))
    schema = f"id {docs.schema['id'].dataType.simpleString()}, ids array<int>, n_tokens int, restored boolean"
    return docs.mapInArrow(encode, schema).withColumnRenamed("id", id_column)


def encode_subwords_job(spark: SparkSession, tables: str, model: str | None = None) -> DataFrame:
    """Subword ids of the `documents` table; `model` defaults to piece_bpe_32k.model in the folder TOKENIZER_DIR names."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_subwords(load_table(spark, tables, "documents"), model)
