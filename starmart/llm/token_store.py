"""Token ids in binary files that are read one document at a time.

A file is a row of independent zstandard frames, each holding the ids of a few
documents as little-endian unsigned 32-bit integers, followed by a seek table and a
fixed-size footer. The seek table is one more zstandard frame with two parts:

- per frame: first document, byte offset, compressed size and CRC-32 of the plain ids;
- per document: id, offset in its frame and number of ids (unsigned 64-bit each).

The footer holds the seek table's offset, size and CRC-32, the two counts and a mark.
A reader loads the footer and the table, then only the frames it needs.

Documents are range-partitioned by id and written by one task a file. A file gets its
final name only once it is complete, and a task that runs again replaces it with equal
bytes, so lost executors leave no partial or double files.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.text import Memo, id_and_text
from starmart.session import staging_path
from starmart.sources.tables import read_table

FOOTER = struct.Struct("<QQIQQ4s")
MARK = b"TKS1"
FRAME = np.dtype([("first", "<u8"), ("offset", "<u8"), ("size", "<u8"), ("crc32", "<u8")])
DOCUMENT = np.dtype([("id", "<i8"), ("offset", "<u8"), ("count", "<u8")])

#: Plain bytes after which a frame is closed; a longer document has a frame of its own.
FRAME_BYTES = 1 << 18

#: Text bytes a written file aims at.
FILE_BYTES = 64 << 20

#: Byte-level vocabularies write printable bytes as themselves and the others, in order, as the letters from U+0100 on.
_HIDDEN = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE)]
BYTE_LETTERS = {b: 256 + n for n, b in enumerate(_HIDDEN)}

VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 2


class WordEncoder:
    """Encodes texts as the tokenizer of a vocabulary file does, faster where it treats words one by one.

    If it composes, lower-cases and splits as expected here, it never joins characters across
    white space. A word's ids don't depend on its neighbours then, so each different word is encoded
    once and remembered, and so is each piece that the split pattern cuts it into. Words
    with characters beyond the Latin ones, which may change when composed or lower-cased
    in context, take the tokenizer's full path, and so do whole texts with any other tokenizer.
    """

    LATIN = re.compile("[!-~\u00a1-\u012f\u0131-\u017f]+")
    PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.wordwise = self.treats_words_one_by_one()
        self.pieces = Memo(self.piece)
        self.words = Memo(self.word)

    def treats_words_one_by_one(self) -> bool:
        """Whether the tokenizer's settings lead to the ids that :meth:`word` gives."""
        settings = lambda part: json.loads(part.__getstate__()) if part else {}
        normal = settings(self.tokenizer.normalizer).get("normalizers", [])
        split = settings(self.tokenizer.pre_tokenizer).get("pretokenizers", [])
        return (
            [step["type"] for step in normal] == ["NFC", "Replace", "Lowercase"]
            and (normal[1]["pattern"], normal[1]["content"]) == ({"Regex": r"\s+"}, " ")
            and [step["type"] for step in split] == ["Split", "ByteLevel"]
            and (split[0]["pattern"], split[0]["behavior"], split[0]["invert"]) == ({"Regex": self.PIECES.pattern}, "Removed", True)
            and not (split[1]["add_prefix_space"] or split[1]["use_regex"])
            and all(token.content.startswith("<|") for token in self.tokenizer.get_added_tokens_decoder().values())
        )

    def whole(self, text: bytes) -> bytes:
        """The ids of a text by the tokenizer itself."""
        ids = self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def piece(self, piece: bytes) -> bytes:
        """The ids of a lower-case piece, through the model's letters for bytes."""
        ids = [t.id for t in self.tokenizer.model.tokenize(piece.decode("latin-1").translate(BYTE_LETTERS))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def word(self, word: bytes) -> bytes:
        core = word.rstrip(b".,;:!?")
        if core.isalpha():  # ASCII letters alone, the most common case
            return self.pieces[core.lower()] + (self.pieces[word[len(core) :]] if len(core) < len(word) else b"")
        text = word.decode("utf-8", "replace")
        if self.LATIN.fullmatch(text) and "<|" not in text:
            return b"".join([self.pieces[piece.encode()] for piece in self.PIECES.findall(text.lower())])
        return self.whole(word)

    def __call__(self, text: bytes) -> bytes:
        if not self.wordwise:
            return self.whole(text)
        return b"".join(map(self.words.__getitem__, text.split()))


def write_file(target, documents: Iterable[tuple[int, bytes]]) -> tuple[int, int]:
    """Write (id, ids as bytes) pairs to a binary stream; returns the numbers of documents and ids."""
    pack = zstandard.ZstdCompressor(level=3, write_checksum=True).compress
    frames, entries, held, size, offset, ids = [], [], [], 0, 0, 0

    def close():
        nonlocal held, size, offset
        if held:
            plain = b"".join(held)
            data = pack(plain)
            target.write(data)
            frames.append((len(entries) - len(held), offset, len(data), zlib.crc32(plain)))
            held, size, offset = [], 0, offset + len(data)

    for doc_id, body in documents:
        if size + len(body) > FRAME_BYTES:
            close()
        entries.append((doc_id, size // 4, len(body) // 4))
        held.append(body)
        size += len(body)
        ids += len(body) // 4
    close()
    table = pack(np.array(frames, FRAME).tobytes() + np.array(entries, DOCUMENT).tobytes())
    target.write(table)
    target.write(FOOTER.pack(offset, len(table), zlib.crc32(table), len(frames), len(entries), MARK))
    return len(entries), ids


class TokenFile:
    """Reads documents from one file through its seek table."""

    def __init__(self, source, size: int):
        self.source = source
        source.seek(size - FOOTER.size)
        offset, length, check, frames, documents, mark = FOOTER.unpack(source.read(FOOTER.size))
        source.seek(offset)
        table = source.read(length)
        if mark != MARK or zlib.crc32(table) != check:
            raise ValueError("not a complete token file")
        plain = zstandard.ZstdDecompressor().decompress(table, max_output_size=frames * FRAME.itemsize + documents * DOCUMENT.itemsize)
        self.frames = np.frombuffer(plain, FRAME, frames)
        self.documents = np.frombuffer(plain, DOCUMENT, documents, frames * FRAME.itemsize)

    def frame(self, number: int) -> np.ndarray:
        """All ids of one frame, after checking them."""
        first, offset, size, check = self.frames[number].tolist()
        self.source.seek(offset)
        plain = zstandard.ZstdDecompressor().decompress(self.source.read(size)) if size else b""
        if zlib.crc32(plain) != check:
            raise ValueError(f"frame {number} is damaged")
        return np.frombuffer(plain, "<u4")

    def read(self, positions: Iterable[int] | None = None) -> Iterator[tuple[int, np.ndarray]]:
        """(position, ids) of the documents at the given positions, or of all; other frames stay packed."""
        wanted = np.arange(len(self.documents)) if positions is None else np.sort(np.fromiter(positions, np.int64))
        held, ids = -1, None
        for at in wanted.tolist():
            number = int(np.searchsorted(self.frames["first"], at, side="right")) - 1
            if number != held:
                held, ids = number, self.frame(number)
            _, offset, count = self.documents[at].tolist()
            yield at, ids[offset : offset + count]


def write_tokens(docs: DataFrame, folder: str, vocabulary: str, id_column: str = "doc_id", text_column: str = "text", end_id: int = END_ID) -> DataFrame:
    """Encode every text, append ``end_id`` and write the ids in ascending id order.

    ``folder`` must be new and reachable from every executor; ``vocabulary`` is a
    tokenizers file every executor can read. Null and empty texts hold the end id alone.
    Null ids come first and are stored as the smallest 64-bit integer; rows that repeat an
    id are each stored. Returns one row per file: ``file``, ``name``, ``documents``, ``tokens``.
    """
    rows = id_and_text(docs, id_column, text_column)
    size = rows.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    files = max(1, -(-size // FILE_BYTES), docs.sparkSession.sparkContext.defaultParallelism)
    end = np.array([end_id], "<u4").tobytes()

    def write(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordEncoder(vocabulary)
        number = TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"{number:06d}.tokens"
        partial = f"{root}/.{name}-{uuid.uuid4().hex}"
        with store.open_output_stream(partial) as target:
            counts = write_file(target, (
                (-(1 << 63) if i is None else i, encode(t) + end)
                for part in parts
                for i, t in zip(part.column("id").to_pylist(), part.column("body").to_pylist(), strict=True)
            ))
        store.move(partial, f"{root}/{name}")
        yield pa.RecordBatch.from_pydict({"file": pa.array([number], pa.int32()), "name": [name], "documents": counts[:1], "tokens": counts[1:]})

    ordered = rows.repartitionByRange(files, "id").sortWithinPartitions("id", "body")
    written = ordered.mapInArrow(write, "file int, name string, documents long, tokens long").collect()
    return docs.sparkSession.createDataFrame(written, "file int, name string, documents long, tokens long")


def read_tokens(files: DataFrame, folder: str) -> DataFrame:
    """Read files back, one task a file.

    Returns per document: ``id``, ``file``, ``position`` in the file, ``start`` (ids
    before it in the file), ``n_tokens`` and the CRC-32 of its ids.
    """

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for part in parts:
            for number, name in zip(part.column("file").to_pylist(), part.column("name").to_pylist(), strict=True):
                path = f"{root}/{name}"
                with store.open_input_file(path) as source:
                    tokens = TokenFile(source, store.get_file_info(path).size)
                    checks = np.fromiter((zlib.crc32(ids) for _, ids in tokens.read()), np.int64, len(tokens.documents))
                ids, counts = tokens.documents["id"], tokens.documents["count"].astype(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "id": pa.array(ids.copy(), mask=ids == -(1 << 63)), "file": pa.array([number] * len(ids), pa.int32()),
                    "position": np.arange(len(ids)), "start": np.cumsum(counts) - counts, "n_tokens": counts, "ids_crc32": checks,
                })

    spread = files.repartition(max(1, files.count()), "file")
    return spread.mapInArrow(read, "id long, file int, position long, start long, n_tokens long, ids_crc32 long")


def token_store(docs: DataFrame, folder: str, vocabulary: str, id_column: str = "doc_id", text_column: str = "text", end_id: int = END_ID) -> DataFrame:
    """Write ``docs`` as token files and return what the files hold.

    Returns per document, read from the files: the id, ``start`` (ids of all documents
    before it), ``n_tokens`` with the end id, ``ids_crc32``, and its ``file`` and ``position``.
    """
    files = write_tokens(docs, folder, vocabulary, id_column, text_column, end_id)
    totals = {r.file: r.tokens for r in files.collect()}
    before = np.cumsum([0, *(totals[f] for f in sorted(totals))]).tolist()
    starts = docs.sparkSession.createDataFrame(list(zip(sorted(totals), before, strict=False)), "file int, before long")
    return (
        read_tokens(files, folder)
        .join(F.broadcast(starts), "file")
        .select(F.col("id").alias(id_column), (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32", "file", "position")
    )


def default_vocabulary() -> str:
    """The word-level vocabulary in the folder that the environment names for tokenizer files."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def token_store_job(spark: SparkSession, data: str) -> DataFrame:
    """Every document's place, length and checksum in the token files written from all documents."""
    return token_store(read_table(spark, data, "documents"), staging_path(spark, "tokens"), default_vocabulary())
