"""SentencePiece encoding that keeps, for every piece, the bytes of the original text it stands for.

The library gives the ids. What it does not give is where each piece lies in the text as it came in, because
it first rewrites the text: a compiled character map replaces the longest known prefix at each position,
blanks become visible marks, and a mark may be put in front. ``Normalizer`` repeats these steps and records
for each byte of the rewritten text which source bytes it came from. The lengths of the pieces then give their
ends in the rewritten text, and the record turns those into spans of the source.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_pb

from farelink.llm.batches import id_and_text, slices

MARK = "▁".encode()
SPACE = 0x20


def read_character_map(compiled: bytes) -> dict[bytes, bytes]:
    """The replacements of a compiled character map: a double-array trie followed by the replacement texts.

    Each unit of the trie holds a label (low byte), an offset to its children and a flag that says whether a
    key ends here; the value of a key is the place of its replacement, which ends at a zero byte.
    """
    if not compiled:
        return {}
    (size,) = struct.unpack_from("<I", compiled)
    units = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64)
    texts = compiled[4 + size :]
    offsets = (units >> 10) << ((units & 512) >> 6)
    labels = units & 0x800000FF
    found, waiting = {}, [(b"", int(offsets[0]))]
    while waiting:
        prefix, base = waiting.pop()
        children = base ^ np.arange(1, 256)
        inside = children < len(units)
        for label in (np.flatnonzero(inside & (labels[np.where(inside, children, 0)] == np.arange(1, 256))) + 1).tolist():
            node = base ^ label
            key, below = prefix + bytes([label]), node ^ int(offsets[node])
            if units[node] >> 8 & 1:
                start = int(units[below] & 0x7FFFFFFF)
                found[key] = texts[start : texts.index(b"\0", start)]
            waiting.append((key, below))
    return found


class Normalizer:
    """Rewrites a text as the model's own normaliser does and records where each byte came from."""

    def __init__(self, spec: model_pb.NormalizerSpec, suffix_marks: bool = False):
        self.map = read_character_map(spec.precompiled_charsmap)
        self.longest = max(map(len, self.map), default=0)
        first = b"".join(re.escape(bytes([b])) for b in sorted({k[0] for k in self.map}))
        self.maybe = re.compile(b"[" + first + b"]") if first else None
        self.spec, self.suffix_marks = spec, suffix_marks

    def _mapped(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bytes after the character map, with the start and end in the source of what each replaces."""
        here = np.arange(len(text))
        if not self.maybe or not (hit := self.maybe.search(text)):
            return np.frombuffer(text, np.uint8), here, here + 1
        parts, starts, ends, done = [], [], [], 0
        while hit:
            at = hit.start()
            length = next((n for n in range(min(self.longest, len(text) - at), 0, -1) if text[at : at + n] in self.map), 0)
            if length:
                new = self.map[text[at : at + length]]
                parts += [text[done:at], new]
                starts += [here[done:at], np.full(len(new), at)]
                ends += [here[done:at] + 1, np.full(len(new), at + length)]
                done = at = at + length
            else:
                at += 1
                while at < len(text) and text[at] & 0xC0 == 0x80:  # to the next character
                    at += 1
            hit = self.maybe.search(text, at)
        parts.append(text[done:])
        return np.frombuffer(b"".join(parts), np.uint8), np.concatenate([*starts, here[done:]]), np.concatenate([*ends, here[done:] + 1])

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The rewritten text and, for each of its bytes, the start and end of its source bytes."""
        data, start, end = self._mapped(text)
        if self.spec.remove_extra_whitespaces:
            blank = data == SPACE
            keep = ~(blank & np.concatenate([[True], blank[:-1]])) if len(data) else blank
            if keep.any() and blank[np.flatnonzero(keep)[-1]]:
                keep[np.flatnonzero(keep)[-1]] = False
            data, start, end = data[keep], start[keep], end[keep]
        if self.spec.add_dummy_prefix and len(data):
            if self.suffix_marks:
                data, start, end = np.append(data, SPACE), np.append(start, end[-1]), np.append(end, end[-1])
            else:
                data, start, end = np.insert(data, 0, SPACE), np.insert(start, 0, start[0]), np.insert(end, 0, start[0])
        data = data.astype(np.uint8).tobytes()
        if self.spec.escape_whitespaces:
            width = np.where(np.frombuffer(data, np.uint8) == SPACE, len(MARK), 1)
            data, start, end = data.replace(b" ", MARK), np.repeat(start, width), np.repeat(end, width)
        return data, start, end


class PieceEncoder:
    """Ids as the library gives them, with the source span of every piece."""

    def __init__(self, path: str):
        self.library = SentencePieceProcessor(model_file=path)
        model = model_pb.ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        self.normalize = Normalizer(model.normalizer_spec, model.trainer_spec.treat_whitespace_as_suffix)
        kinds = model_pb.ModelProto.SentencePiece
        self.width = np.array([1 if p.type == kinds.BYTE else len(p.piece.encode()) for p in model.pieces])
        self.unknown = self.library.unk_id()
        self.decimal = [str(i) for i in range(len(model.pieces))]

    def encode(self, text: bytes) -> tuple[list[int], np.ndarray, np.ndarray]:
        """Ids, and the first and last (exclusive) source byte of each piece.

        A mark put in front of the text has no source, so a piece that is only this mark has an empty span.
        """
        string = text.decode()
        ids = self.library.encode(string)
        if not ids:
            return ids, np.empty(0, np.int64), np.empty(0, np.int64)
        array = np.array(ids)
        width = self.width[array]
        if (array == self.unknown).any():  # an unknown piece is as long as the text it stands for
            width = np.array([len(p.encode()) if i == self.unknown else w for i, p, w in zip(ids, self.library.encode(string, out_type=str), width)])
        _, start, end = self.normalize(text)
        after = np.cumsum(width)
        return ids, start[after - width], end[after - 1]


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """One encoder for each Python worker and model."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``ids``, and ``starts`` and ``ends``: the source bytes (UTF-8) of every piece.

    A null or empty text gives empty lists. A null document id stays null and repeated rows are encoded each.
    Columns other than the id and the text play no part. Nothing is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model)
        for ids, texts in slices(batches, 1_000_000):
            found = [pieces.encode(t) for t in texts]
            cols = [pa.array(c, pa.list_(pa.int32())) for c in zip(*found)]
            yield pa.RecordBatch.from_arrays([ids, *cols], ["doc_id", "ids", "starts", "ends"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, "doc_id long, ids array<int>, starts array<int>, ends array<int>")


def piece_digests(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What a round trip of every text gives, without keeping the pieces.

    ``n_tokens``; ``ids_sha256`` of the decimal ids joined by commas; ``decoded_sha256`` of the decoded text;
    ``spanned_bytes``: source bytes the pieces cover, and ``n_bytes`` of the text. Odd rows as in ``encode_pieces``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model)
        decimal = pieces.decimal
        for doc_ids, texts in slices(batches):
            rows = []
            for text in texts:
                ids, starts, ends = pieces.encode(text)
                decoded = pieces.library.decode(ids).encode() if ids else b""
                # pieces of one character's bytes share its span, so count each source byte once
                covered = int((ends - np.maximum(starts, np.concatenate([[0], ends[:-1]]))).clip(0).sum()) if ids else 0
                sha = hashlib.sha256(",".join([decimal[i] for i in ids]).encode()).hexdigest()
                rows.append((len(ids), sha, hashlib.sha256(decoded).hexdigest(), covered, len(text)))
            kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64())
            cols = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays([doc_ids, *cols], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "spanned_bytes", "n_bytes"])

    return id_and_text(docs, id_col, text_col).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, spanned_bytes long, n_bytes long"
    )
