"""Token-id files for training: flat unsigned ids and 64-bit document offsets.

Every partition of the ordered documents becomes three little-endian files:

* `<part>.bin`: the ids of its documents in a row, each document closed by an end id; ids take 16
  bits if the whole vocabulary fits, else 32
* `<part>.idx`: signed 64-bit offsets into those ids, one for each document and the total
* `<part>.doc`: the signed 64-bit document ids

A table lists the parts with their sizes and the bytes of an id. The sum of the sizes before a part is its base, so
the position of any document in the whole corpus is its part's base plus its offset.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeshift.llm.tables import written
from lakeshift.session import load_table, work_dir

END_ID = 2
NO_DOCUMENT_ID = -(2**63)
PARTS_SCHEMA = "part int, file string, documents bigint, tokens bigint, id_bytes int"

# Texts with other characters go to the tokenizer whole: some count as numbers or spaces there but not here.
_UNFAMILIAR = re.compile("[^\\t\\n\\r -~\u00a1-\u00b1\u00b4-\u00b8\u00ba\u00bb\u00bf-\u024f\u0391-\u03ce\u0400-\u0481\u2010-\u2027\u2030-\u205e\u20ac]")
_LETTERS = "".join(c for c in map(chr, range(0x2100)) if re.match(r"[^\W\d_]", c) and not _UNFAMILIAR.match(c))
# How byte-level encodings part a text before they merge bytes, for texts of familiar characters. Listed letters
# are found faster than classes of characters.
_PIECES = re.compile(rf" ?[{_LETTERS}]+| ?[0-9]+|'(?:s|t|re|ve|m|ll|d)| ?[^\s0-9{_LETTERS}]+|\s+(?!\S)|\s+")
_SPACED_WORD = re.compile(r" [^\W\d_]+")
_CACHED_PIECES = 400_000
_encoders: dict[str, Encoder] = {}


class Encoder:
    """Encodes texts as little-endian ids of `id_bytes` bytes with a tokenizer file.

    Byte-level encodings treat the pieces of a text one by one, so the tokenizer encodes each
    distinct piece once and its ids are reused wherever the piece occurs again.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self.id_bytes = 2 if max(self._tokenizer.get_vocab().values(), default=0) < 2**16 else 4
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        pre = spec.get("pre_tokenizer") or {}
        self._by_piece = (
            pre.get("type") == "ByteLevel" and pre.get("use_regex", True)
            and not pre.get("add_prefix_space") and spec.get("normalizer") is None
        )
        self._added = [t["content"] for t in spec.get("added_tokens", [])]
        self._ids: dict[str, bytes] = {}

    def _encode_all(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype=f"<u{self.id_bytes}").tobytes() for x in found]

    def _encode_pieces(self, pieces: list[str]) -> None:
        """Learn the ids of new pieces. Words with a space before them part again when joined, so one call does for all."""
        words = [p for p in pieces if _SPACED_WORD.fullmatch(p)]
        if words:
            found = self._tokenizer.encode("".join(words), add_special_tokens=False)
            ids, cuts = np.array(found.ids, dtype=f"<u{self.id_bytes}").tobytes(), np.flatnonzero(np.diff(np.array(found.word_ids))) + 1
            cuts = [0, *(cuts * self.id_bytes).tolist(), len(ids)]
            self._ids.update((word, ids[a:b]) for word, a, b in zip(words, cuts[:-1], cuts[1:], strict=True))
        rest = [p for p in pieces if p not in self._ids]
        self._ids.update(zip(rest, self._encode_all(rest)))

    def encode(self, text: str) -> bytes:
        if not self._by_piece or _UNFAMILIAR.search(text) or any(t in text for t in self._added):
            return self._encode_all([text])[0]
        pieces = _PIECES.findall(text)
        try:
            return b"".join(map(self._ids.__getitem__, pieces))
        except KeyError:
            if len(self._ids) > _CACHED_PIECES:
                self._ids.clear()
            self._encode_pieces(list(set(pieces).difference(self._ids)))
            return b"".join(map(self._ids.__getitem__, pieces))


def _encoder(path: str) -> Encoder:
    if path not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders[path] = Encoder(path)
    return _encoders[path]


def _write_part(folder: str, tokenizer: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, place = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(place, recursive=True)
        # A repeated attempt writes files of its own; only those of the one that Spark accepts are listed.
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:8]}"
        encoder = _encoder(tokenizer)
        end = end_id.to_bytes(encoder.id_bytes, "little")
        documents = total = 0
        with (
            files.open_output_stream(f"{place}/{name}.bin") as ids,
            files.open_output_stream(f"{place}/{name}.idx") as offsets,
            files.open_output_stream(f"{place}/{name}.doc") as keys,
        ):
            offsets.write(np.zeros(1, dtype="<i8").tobytes())
            for batch in batches:
                keys.write(batch.column(0).fill_null(NO_DOCUMENT_ID).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
                ends = np.zeros(batch.num_rows, dtype="<i8")
                for row, text in enumerate(batch.column(1)):
                    encoded = encoder.encode(text.as_py() or "")
                    ids.write(encoded + end)
                    total += len(encoded) // encoder.id_bytes + 1
                    ends[row] = total
                offsets.write(ends.tobytes())
                documents += batch.num_rows
        if documents:
            yield pa.RecordBatch.from_pylist(
                [{"part": TaskContext.get().partitionId(), "file": name, "documents": documents, "tokens": total, "id_bytes": encoder.id_bytes}],
                pa.schema([("part", pa.int32()), ("file", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64()), ("id_bytes", pa.int32())]),
            )

    return write


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", end_id: int = END_ID
) -> DataFrame:
    """Encode all texts in ascending order of their integer ids into files under `folder`; returns the table of parts.

    `folder` is an address on storage that all executors share. Null texts count as empty and
    hold only the end id. Rows without an id come first, with the lowest 64-bit number in its
    place; rows with equal ids follow each other in no set order. Empty input gives no parts.
    """
    ordered = (
        docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
        .repartitionByRange("id").sortWithinPartitions("id")
    )
    return written(ordered.mapInArrow(_write_part(folder, tokenizer, end_id), PARTS_SCHEMA), "token-parts")


def _mapped(files: pyarrow.fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """The file as an array, mapped into memory where the storage is mounted."""
    if isinstance(files, pyarrow.fs.LocalFileSystem):
        return np.memmap(path, dtype=kind, mode="r")
    with files.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype=kind)


def read_token_files(parts: DataFrame, folder: str, id_column: str = "doc_id") -> DataFrame:
    """Per document of the files: its id, start (ids before it in the corpus), n_tokens and ids_crc32 (of the ids as 32-bit numbers)."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    based = parts.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, place = pyarrow.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for part in batch.to_pylist():
                path = f"{place}/{part['file']}"
                kinds = ((".bin", f"<u{part['id_bytes']}"), (".idx", "<i8"), (".doc", "<i8"))
                ids, offsets, keys = (_mapped(files, path + end, kind) for end, kind in kinds)
                for first in range(0, len(keys), 10_000):
                    cut = offsets[first: first + 10_001]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(keys[first: first + 10_000], pa.int64(), mask=keys[first: first + 10_000] == NO_DOCUMENT_ID),
                            pa.array(cut[:-1] + part["base"], pa.int64()),
                            pa.array(np.diff(cut), pa.int64()),
                            pa.array([zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(cut[:-1], cut[1:])], pa.int64()),
                        ],
                        ["id", "start", "n_tokens", "ids_crc32"],
                    )

    spread = based.repartition(max(1, parts.count()), "part")
    return spread.mapInArrow(read, "id bigint, start bigint, n_tokens bigint, ids_crc32 bigint").withColumnRenamed("id", id_column)


def token_files_job(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Write the `documents` table as token-id files and return what they hold for each document.

    `tokenizer` defaults to byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = work_dir(spark, "token-files")
    if "://" not in folder:
        folder = "file://" + folder.removeprefix("file:")
    parts = write_token_files(load_table(spark, tables, "documents"), folder, tokenizer)
    return read_token_files(parts, folder)
