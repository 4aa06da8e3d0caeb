"""SentencePiece encoding that knows where in the original text each piece came from.

The text is normalised here, outside the library: the longest entry of the
model's compiled character map that starts at a position is replaced, and each
normalised byte remembers the original byte it came from. The library then
encodes the normalised text under a copy of the model whose own normaliser is
switched off, and the pieces' lengths, laid end to end over the alignment, give
each piece's span of original bytes.

Words recur, and no piece of a model trained with whitespace splitting reaches
across the start of a word, so each distinct word of a batch is encoded once.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import tables
from basketry.llm.words import ids_by_word

SPACE = "▁"
BATCH = 2000


def _varint(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte = data[at]
        at += 1
        value |= (byte & 127) << shift
        shift += 7
        if byte < 128:
            return value, at


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(field number, value) of a protocol-buffer message, fixed-width values skipped."""
    at = 0
    while at < len(data):
        tag, at = _varint(data, at)
        kind = tag & 7
        if kind == 0:
            value, at = _varint(data, at)
            yield tag >> 3, value
        elif kind == 2:
            size, at = _varint(data, at)
            yield tag >> 3, data[at : at + size]
            at += size
        else:
            at += 8 if kind == 1 else 4


class CharacterMap:
    """The compiled character map of a model: a double-array trie over UTF-8 keys."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = compiled[4 + size :] if size else b""

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest key starting at ``at`` and its replacement."""
        if not self.units:
            return None
        found = None
        unit = self.units[0]
        node = (unit >> 10) << ((unit & 512) >> 6)
        for end in range(at, len(text)):
            node ^= text[end]
            unit = self.units[node]
            if unit & 0x800000FF != text[end]:
                break
            node ^= (unit >> 10) << ((unit & 512) >> 6)
            if unit & 256:
                start = self.units[node] & 0x7FFFFFFF
                found = end + 1 - at, self.replacements[start : self.replacements.index(b"\0", start)]
        return found


class Encoder:
    """Encodes texts to ids and original byte spans with a SentencePiece model."""

    def __init__(self, model: bytes):
        spec = dict(f for n, v in _fields(model) if n == 3 for f in _fields(v))
        trainer = dict(f for n, v in _fields(model) if n == 2 for f in _fields(v))
        self.map = CharacterMap(spec.get(2, b""))
        self.prefix, self.trim, self.escape = (bool(spec.get(n, 1)) for n in (3, 4, 5))
        self.suffix = bool(trainer.get(24, 0))
        # A repeated message field overrides the earlier one: no map, prefix, trimming or escaping.
        off = b"\x0a\x08identity\x12\x00\x18\x00\x20\x00\x28\x00"
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model + b"\x1a" + bytes([len(off)]) + off)
        self.decoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.widths = np.array([1 if self.pieces.is_byte(i) else len(p.encode()) for i, p in enumerate(names)])
        self.by_word = not self.suffix and not any(SPACE in p.lstrip(SPACE) for p in names)
        self.spaced = np.array([p.startswith(SPACE) for p in names])

    def normalised(self, text: str) -> tuple[str, np.ndarray | None]:
        """The normalised text and, for each of its bytes and its end, the original byte offset.

        The offsets are None where only the escaped prefix and spaces differ;
        ``spans`` then derives them.
        """
        if not self.map.units and not self.trim and self.escape and self.prefix and not self.suffix and SPACE not in text:
            return (SPACE + text.replace(" ", SPACE) if text else ""), None
        source, out, at = text.encode(), [], 0
        origin: list[int] = []
        while at < len(source):
            hit = self.map.longest(source, at)
            if hit:
                size, new = hit
            else:
                size = 1 + sum(source[at] >= least for least in (0xC0, 0xE0, 0xF0))
                new = source[at : at + size]
            out.append(new)
            # A copied character keeps its bytes' own places, a replacement points to the whole source.
            origin += range(at, at + size) if new == source[at : at + size] else [at] * len(new)
            at += size
        plain = b"".join(out)
        if self.trim:
            keep = [i for i, c in enumerate(plain) if c != 32 or (i and plain[i - 1] != 32)]
            while keep and plain[keep[-1]] == 32:
                keep.pop()
            plain, origin = bytes(plain[i] for i in keep), [origin[i] for i in keep]
        if not plain:
            return "", np.zeros(1, np.int64)
        mark = SPACE.encode() if self.escape else b" "
        places = np.array(origin + [len(source)], np.int64)
        if self.prefix:
            plain = plain + b" " if self.suffix else b" " + plain
            places = np.append(places, len(source)) if self.suffix else np.insert(places, 0, places[0])
        widths = np.where(np.frombuffer(plain, np.uint8) == 32, len(mark), 1)
        return plain.replace(b" ", mark).decode(), np.append(np.repeat(places[:-1], widths), places[-1])

    def text_ids(self, normalised: str) -> np.ndarray:
        return np.array(self.pieces.encode(normalised), np.int32)

    def word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        some = (SPACE + SPACE.join(words[i : i + 500]) for i in range(0, len(words), 500))
        ids = np.concatenate([np.zeros(0, np.int32), *map(self.text_ids, some)])
        return ids, np.append(np.flatnonzero(self.spaced[ids]), len(ids))

    def ids(self, normalised: list[str]) -> list[np.ndarray]:
        """Ids of normalised texts, each distinct word encoded once where the model allows it."""
        if not self.by_word:
            return [self.text_ids(text) for text in normalised]
        # Spaces are marked again afterwards; a mark of the text's own keeps its text whole.
        own = [not text.startswith(SPACE) or SPACE * 2 in text for text in normalised]
        texts = pa.array(["x" if o else text[1:].replace(SPACE, " ") for text, o in zip(normalised, own)])
        ids, bounds = ids_by_word(texts, self.word_ids, lambda t: self.text_ids(SPACE + t.replace(" ", SPACE)), first_apart=False)
        return [self.text_ids(t) if o else ids[a:b] for t, o, a, b in zip(normalised, own, bounds, bounds[1:])]

    def spans(self, text: str, ids: np.ndarray, places: np.ndarray | None) -> np.ndarray:
        """End of each piece as an offset into the text's UTF-8 bytes; a piece starts where the last one ended."""
        ends = np.cumsum(self.widths[ids], dtype=np.int64)
        if places is None:
            # Each mark takes three bytes in place of a space's one, and the first stands for no byte.
            marks = np.flatnonzero(np.frombuffer((" " + text).encode(), np.uint8) == 32)
            return ends - 1 - 2 * np.searchsorted(marks + 2 * np.arange(len(marks)), ends, "left")
        return places[ends]

    def decode(self, ids: np.ndarray) -> str:
        return self.decoder.decode(ids.tolist())


class Model:
    """The bytes of a model, with the encoder each worker builds from them once."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.data = file.read()

    def __getstate__(self) -> dict:
        return {"data": self.data}

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self.data)


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    starts = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(starts), pa.array(np.concatenate(rows).astype(np.int32)))


def encode(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add the arrays ``ids`` and ``piece_ends`` and the text ``decoded`` to each row.

    ``piece_ends`` holds the offset in the text's UTF-8 bytes at which each
    piece ends. A null text encodes like an empty one: no ids, decoded ''.
    Other columns pass through, except older ones of these three names.
    """
    model = Model(model_path)
    added = ["ids", "piece_ends", "decoded"]
    docs = docs.drop(*added)
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = model.encoder
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH):
                batch = whole.slice(start, BATCH)
                texts = [value or "" for value in batch.column(place).to_pylist()]
                normalised = [encoder.normalised(value) for value in texts]
                ids = encoder.ids([plain for plain, _ in normalised])
                ends = [encoder.spans(value, row, places) for value, row, (_, places) in zip(texts, ids, normalised)]
                decoded = [encoder.decode(row) for row in ids]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, _lists(ids), _lists(ends), pa.array(decoded, pa.string())],
                    names=[*batch.schema.names, *added],
                )

    return docs.mapInArrow(run, tables.extended(docs, "ids array<int>, piece_ends array<int>, decoded string"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of pieces per document, with digests of its ids and of the text they decode to."""
    docs = tables.read(spark, folder, "documents").select("doc_id", "text")
    coded = encode(docs, tables.tokenizer_file("piece_bpe_32k.model"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
