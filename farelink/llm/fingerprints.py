"""Document fingerprints that add up: homomorphic multiset hashes with built-in Spark expressions alone.

A document is the multiset of its paragraphs (lines). Each paragraph is hashed to a wide vector of numbers and
the fingerprint is the sum of these vectors, each number modulo 2^62. So the order of paragraphs does not
matter, and a paragraph can be added or removed by adding or subtracting its vector, without the other text.

The vector has two parts. ``EXACT`` numbers come from the SHA-512 of the paragraph: their sums are equal only
if the paragraphs are. The other numbers are packed counters over the paragraph's runs of three words: each run
adds one hash bit to each counter. Texts that share runs have correlated counters, which gives a likeness. A
counter has 31 bits, more than any text that Spark can hold has runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = 8
RUN = 3
PACKED = 30
LANE_BITS = 31
#: One bit in each of the two counters of a number.
LANES = 1 | 1 << LANE_BITS
MODULUS_MASK = (1 << 2 * LANE_BITS) - 1
VECTOR = "array<bigint>"


def _add(a: Column, b: Column, names: list[str]) -> Column:
    return F.struct(*((a[n] + b[n]).bitwiseAND(F.lit(MODULUS_MASK)).alias(n) for n in names))


def _exact(paragraph: Column) -> Column:
    """Eight 60-bit numbers from the SHA-512 of a paragraph."""
    return F.transform(
        F.array(F.sha2(paragraph, 512)),
        lambda h: F.struct(*(F.conv(F.substr(h, F.lit(16 * i + 1), F.lit(15)), 16, 10).cast("bigint").alias(f"e{i}") for i in range(EXACT))),
    )[0]


def _runs(words: Column) -> Column:
    """Hashes of a paragraph's runs of three words; a shorter paragraph is one run."""
    last = F.greatest(F.size(words) - RUN, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(RUN))))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as an array of numbers; a null text counts as empty.

    The first is the count of runs, then come the exact numbers and the packed counters.
    """
    paragraphs = F.split(F.coalesce(text, F.lit("")), "\n")
    names = [f"e{i}" for i in range(EXACT)]
    zero = F.struct(*(F.lit(0).cast("bigint").alias(n) for n in names))
    exact = F.aggregate(F.transform(paragraphs, _exact), zero, lambda a, b: _add(a, b, names))
    runs = F.flatten(F.transform(F.transform(paragraphs, lambda p: F.split(p, " ")), _runs))
    lanes = [f"c{i}" for i in range(PACKED)]
    none = F.struct(F.lit(0).cast("bigint").alias("n"), *(F.lit(0).cast("bigint").alias(n) for n in lanes))
    counted = F.aggregate(
        runs, none,
        lambda a, h: F.struct(
            (a["n"] + 1).alias("n"),
            *((a[n] + F.shiftright(h, i).bitwiseAND(F.lit(LANES))).bitwiseAND(F.lit(MODULUS_MASK)).alias(n) for i, n in enumerate(lanes)),
        ),
    )
    return F.concat(
        F.transform(F.array(counted), lambda c: F.array(c["n"], *(c[n] for n in lanes)))[0],
        F.transform(F.array(exact), lambda e: F.array(*(e[n] for n in names)))[0],
    )


def add(a: Column, b: Column) -> Column:
    """Fingerprint of the paragraphs of both texts together."""
    return F.zip_with(a, b, lambda x, y: (x + y).bitwiseAND(F.lit(MODULUS_MASK)))


def remove(a: Column, b: Column) -> Column:
    """Fingerprint of what is left of ``a`` without the paragraphs of ``b``."""
    return F.zip_with(a, b, lambda x, y: (x - y).bitwiseAND(F.lit(MODULUS_MASK)))


def as_text(vector: Column) -> Column:
    """A fingerprint as text: its numbers in hexadecimal, joined by points."""
    return F.array_join(F.transform(vector, lambda x: F.lower(F.hex(x))), ".")


def _counters(vector: Column) -> Column:
    """The counters as differences from their mean: set bits less unset ones."""
    packed = F.slice(vector, 2, PACKED)
    counts = F.concat(
        F.transform(packed, lambda v: v.bitwiseAND(F.lit((1 << LANE_BITS) - 1))), F.transform(packed, lambda v: F.shiftright(v, LANE_BITS))
    )
    return F.transform(counts, lambda n: (n * 2 - vector[0]).cast("double"))


def likeness(a: Column, b: Column) -> Column:
    """From 0 (nothing in common) to 1 (equal): the cosine of the counters of two fingerprints.

    It estimates the share of common runs of three words, with an error of about 0.13 for unlike texts. Only
    equal fingerprints give exactly 1.
    """
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda t, v: t + v)
    both = F.transform(F.array(F.struct(_counters(a).alias("a"), _counters(b).alias("b"))), lambda s: F.struct(
        dot(s["a"], s["b"]).alias("ab"), dot(s["a"], s["a"]).alias("aa"), dot(s["b"], s["b"]).alias("bb")))[0]
    cosine = F.transform(F.array(both), lambda s: s["ab"] / F.sqrt(F.greatest(s["aa"] * s["bb"], F.lit(1.0))))[0]
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(0.999), cosine)))
