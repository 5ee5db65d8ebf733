"""Secrets in texts: known credential patterns, and random-looking strings found by their entropy.

Strings that no pattern names are judged by Shannon entropy. A window slides over each candidate; the counts
of its characters, and with them the entropy, are updated by the character that enters and the one that
leaves. Each class of characters has its own threshold, as 16 hex digits can never look as random as 64 base64
signs. One window over the threshold is enough to report the whole candidate, so no part of a secret is left over.
Names and slugs made of words are no candidates, and an allow list suppresses what is random but no secret.
Letters of one case alone cannot be told from a long word and are not reported.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelink.llm.batches import id_and_text, slices

KINDS = ("assign", "access", "hex", "entropy")
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGNED_WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
SEPARATORS = re.compile(r"[-_/+=]+")
#: Character classes from narrow to wide: what a candidate without its separators may consist of, and the least bits
#: for each sign. Of random strings over 16, 32 and 62 signs, 99 % reach these bits in a single window.
CLASSES = (
    ("digits", re.compile(r"[0-9]*"), math.inf),
    ("hex", re.compile(r"[0-9a-f]+|[0-9A-F]+"), 2.9),
    ("one_case", re.compile(r"[0-9a-z]+|[0-9A-Z]+"), 3.34),
    ("base64", re.compile(r"[A-Za-z0-9]+"), 3.64),
)
#: Words, joined by separators or by capitals, each perhaps with a number behind it.
WORDS = re.compile(r"(?:(?:[a-z]*+(?:[A-Z]{1,5}+[a-z]{2,}+)*+|[A-Z][a-z]?|[A-Z]++)[0-9]*+(?:[-_/+=]++|$))++")
#: UUIDs, subresource hashes, data addresses and what is marked as an example are random but not secret.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"sha(1|256|384|512)-.*",
    r"(?i:.*(example|placeholder|changeme|x{6}).*)",
    r"(/[a-z0-9_-]*[a-z]{3}[a-z0-9_-]*){2,}/?",
)
FINDING = "array<struct<kind:string,start:int,end:int,entropy:double>>"


def compile_allowed(allow: tuple[str, ...]) -> re.Pattern:
    """One pattern for the whole allow list; an empty list allows nothing."""
    return re.compile("|".join(f"(?:{p})" for p in allow) or r"(?!)")


def random_span(text: str, least: float, window: int = WINDOW) -> tuple[int, int, float] | None:
    """From the first to the last window of at least ``least`` bits a character, and the most bits found.

    Entropy is log2(w) - sum(c * log2(c)) / w over the counts c, so one step changes two terms of the sum.
    """
    term = [0.0] + [c * math.log2(c) for c in range(1, window + 1)]
    counts: Counter[str] = Counter(text[:window])
    total = sum(term[c] for c in counts.values())
    most, first, last = 0.0, -1, -1
    for start in range(len(text) - window + 1):
        if start:
            gone, new = text[start - 1], text[start + window - 1]
            total += term[counts[gone] - 1] - term[counts[gone]]
            counts[gone] -= 1
            total += term[counts[new] + 1] - term[counts[new]]
            counts[new] += 1
        bits = math.log2(window) - total / window
        most = max(most, bits)
        if bits >= least:
            first, last = start if first < 0 else first, start + window
    return (first, last, most) if first >= 0 else None


def find_secrets(text: str, allowed: re.Pattern) -> list[tuple[str, int, int, float | None]]:
    """Spans (kind, start, end, entropy) in code points, by start and then by kind in the order of KINDS."""
    found: list[tuple[str, int, int, float | None]] = []
    folded = text.encode().lower()
    if any(w in folded for w in ASSIGNED_WORDS):
        found += [("assign", *m.span(), None) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span(), None) for m in ACCESS_KEY.finditer(text)]
    found += [("hex", *m.span(), None) for m in HEX.finditer(text)]
    for m in CANDIDATE.finditer(text):
        word = m[0]
        if WORDS.fullmatch(word) or allowed.fullmatch(word):
            continue
        bare = SEPARATORS.sub("", word)
        least = next(bits for _, signs, bits in CLASSES if signs.fullmatch(bare))
        if least < math.inf and (span := random_span(word, least)):
            found.append(("entropy", *m.span(), round(span[2], 4)))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def scan_secrets(docs: DataFrame, allow: tuple[str, ...] = ALLOWED, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``findings`` (kind, start, end in code points, entropy) of every row.

    ``allow`` are patterns of whole candidates that entropy must not report; the named patterns are never
    suppressed. A null or empty text has no findings, a null document id stays null and repeated rows are
    scanned each. Other columns play no part. Nothing is shuffled.
    """
    allowed = compile_allowed(allow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("entropy", pa.float64())]))
        for ids, texts in slices(batches):
            found = [[dict(zip(("kind", "start", "end", "entropy"), x)) for x in find_secrets(t.decode(), allowed)] for t in texts]
            yield pa.RecordBatch.from_arrays([ids, pa.array(found, kind)], ["doc_id", "findings"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, f"doc_id long, findings {FINDING}")


def span_list(findings: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def redact_secrets(
    docs: DataFrame, mark: str = "[secret]", allow: tuple[str, ...] = ALLOWED, text_col: str = "text"
) -> DataFrame:
    """The same rows and columns with every secret in ``text_col`` replaced by ``mark``; overlaps become one mark."""
    allowed = compile_allowed(allow)

    def clean(text: str) -> str:
        parts, done = [], 0
        for _, start, end, _ in find_secrets(text, allowed):
            if start >= done:
                parts += [text[done:start], mark]
            done = max(done, end)
        return "".join([*parts, text[done:]]) if parts else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            texts = pa.array([t if (t := x.as_py()) is None else clean(t) for x in batch.column(at)], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    return docs.mapInArrow(run, docs.schema)
