"""Token ids of whole texts from a vocabulary that encodes each word on its own.

Such a vocabulary lower-cases, drops white space and marks word ends, so the ids of a text are the ids of
its words in order, and a word met before need not be encoded again. ``WordEncoder`` keeps the ids of the
words it has met; its output equals the tokenizer's own for every text (texts that may hold a special
token's string go to the tokenizer whole).
"""

from __future__ import annotations

import json
import os
import struct
from functools import lru_cache

import regex
from tokenizers import Tokenizer

MAX_KNOWN = 600_000
#: Byte-level vocabularies write a byte as the character of that number, or from 256 on if it is blank or not printable.
BYTE_SIGNS = {b: 256 + n for n, b in enumerate(b for b in range(256) if b == 32 or not chr(b).isprintable())}


def vocabulary_path(folder: str | None, name: str) -> str:
    """Path of a vocabulary file in ``folder``, which defaults to the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class KnownWords(dict):
    """Ids of words, as bytes; a word not met before is encoded when it is looked up.

    Printable Latin-1 words are cut here and go to the model piece by piece, without the tokenizer's other steps,
    which would leave them as they are.
    """

    def __init__(self, tokenizer: Tokenizer, pieces: str):
        self.tokenizer, self.model, self.cut = tokenizer, tokenizer.model.tokenize, regex.compile(pieces).findall
        self.id_bytes = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]

    def __missing__(self, raw: bytes) -> bytes:
        word = raw.decode()
        if not word.isascii():
            if max(word) > "\xff":
                return self._keep(raw, whole_text(self.tokenizer, word))
            word = word.lower()
        if not word.isprintable():
            return self._keep(raw, whole_text(self.tokenizer, word))
        if not word.isalpha():
            pieces = self.cut(word)
            if len(pieces) > 1:
                return self._keep(raw, b"".join([self[p.encode()] for p in pieces]))
        signs = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_SIGNS)
        return self._keep(raw, b"".join([self.id_bytes[t.id] for t in self.model(signs)]))

    def _keep(self, raw: bytes, ids: bytes) -> bytes:
        self[raw] = ids
        return ids


class WordEncoder:
    """Encodes UTF-8 texts to little-endian unsigned 32-bit ids, without special tokens.

    At most ``max_known`` words are remembered, and those of one call; then the memory starts anew, which costs
    time only.
    """

    def __init__(self, path: str, max_known: int = MAX_KNOWN):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = tuple(t["content"].lower().encode() for t in spec["added_tokens"])
        self.known = KnownWords(self.tokenizer, spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.max_known = max_known

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text, as bytes (four for each id)."""
        if len(self.known) > self.max_known:
            self.known.clear()
        return [self._encode(t) for t in texts]

    def _encode(self, text: bytes) -> bytes:
        lowered = text.lower()
        if any(s in lowered for s in self.special):
            return whole_text(self.tokenizer, text.decode())
        return b"".join(map(self.known.__getitem__, lowered.split()))


def whole_text(tokenizer: Tokenizer, text: str) -> bytes:
    """The ids that the tokenizer itself gives."""
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker and vocabulary."""
    return WordEncoder(path)
