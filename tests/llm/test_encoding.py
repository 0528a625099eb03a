"""Shards, token files and subwords: exact round trips on odd texts made up for the tests."""

from __future__ import annotations

import os
import random
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakeshift.llm.sharding import assign_shards, slot_owners, write_shards
from lakeshift.llm.subwords import Codec, encode_subwords
from lakeshift.llm.token_files import Encoder, read_token_files, write_token_files

ODD_TEXTS = [
    None, "", " ", "  a  b ", "x▁y ▁", "日本 é\n\n\tz", "\U0001f600a", "a" * 5000 + " b", "\x00 \r\n", "ﬁ ① 12½ a²",
    "it's 'll <|endoftext|> a\x85b\x1c c", "a\n \n  b'S", "The the THE internationalization " * 50,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 % 13, text, "x") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, ids string")


def test_shards_share_slots_evenly_and_few_move():
    names = [f"s{i}" for i in range(10)]
    before, after = slot_owners(names, 1009), slot_owners(names[:-1], 1009)
    assert set(Counter(before).values()) <= {100, 101}
    assert sum(a != b for a, b in zip(before, after) if a != 9) < 0.1 * 1009
    for bad in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            slot_owners(bad, 1009)
    with pytest.raises(ValueError):
        slot_owners(names, 1000)


def test_every_row_gets_one_shard(spark, docs):
    rows = docs.withColumnRenamed("ids", "shard").union(spark.createDataFrame([(None, "a", ""), (None, "b", ""), (0, "other", "")], "doc_id bigint, text string, shard string"))
    placed = assign_shards(rows)
    assert placed.count() == rows.count() and placed.columns == ["doc_id", "text", "slot", "shard"]
    assert len({r.shard for r in placed.where("doc_id = 0").collect()}) == 1
    folder = os.path.join(tempfile.mkdtemp(prefix="shards-"), "out")
    write_shards(placed, folder)
    assert sorted(map(str, spark.read.parquet(folder).select(placed.columns).collect())) == sorted(map(str, placed.collect()))


def test_token_files_hold_what_the_tokenizer_gives(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = "file://" + tempfile.mkdtemp(prefix="tokens-")
    rows = docs.union(spark.createDataFrame([(None, "none", "")], docs.schema))
    found = read_token_files(write_token_files(rows, folder, path), folder).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    expected = []
    for doc_id, text in [(None, "none"), *sorted((i * 3 % 13, t) for i, t in enumerate(ODD_TEXTS))]:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(r) for r in found] == expected
    empty = "file://" + tempfile.mkdtemp(prefix="tokens-")
    assert read_token_files(write_token_files(docs.where("false"), empty, path), empty).count() == 0


def test_texts_in_pieces_encode_like_whole_ones():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, tokenizer, rng = Encoder(path), Tokenizer.from_file(path), random.Random(5)
    letters = "aAsStTlLrRvVeEmMdD'' \t\n\r  09_.,-~\u00a1\u00b5\u00bf\u00d7\u00e9\u00f7\u024f\u0391\u03a9\u0416\u0481\u2019\u20ac\u00b2\u4e00"
    for _ in range(3000):
        text = "".join(rng.choices(letters, k=rng.randint(0, 30)))
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), f"<u{encoder.id_bytes}").tolist() == ids, text


def test_subwords_decode_to_the_text_and_vary_with_the_key(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    codec, library = Codec(path), SentencePieceProcessor(model_file=path)
    texts = [t or "" for t in ODD_TEXTS]
    plain = [t for t in texts if "▁" not in t]
    assert [x.tolist() for x in codec.encode(plain)] == [library.encode(t) for t in plain]
    cuts = [codec.encode(texts, 0.3, key) for key in (1, 2, 1)]
    assert all(codec.decode(ids) == text for cut in cuts for ids, text in zip(cut, texts))
    assert cuts[0][-1].tolist() != cuts[1][-1].tolist() and cuts[0][-1].tolist() == cuts[2][-1].tolist()
    assert codec.decode(codec.encode(["ab cd"], 1.0, 1)[0]) == "ab cd"
    found = encode_subwords(docs, path).collect()
    assert all(r.restored and r.n_tokens == len(r.ids) for r in found) and len(found) == len(texts)
