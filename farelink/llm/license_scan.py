"""Licences of files, from their own notices and from licence files in the folders above them.

Words around each mention of a licence, across line ends, are compared with the headers and texts of known licences
by the cosine of their TF-IDF vectors; the words that name a licence must all be there. Files without a notice of their own inherit the licence of the nearest folder
above them that holds a licence file. All of it is built-in Spark expressions and joins.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelink.plans.physical import stage

GNU = (
    ("GPL-1.0", "", "1", "February 1989"), ("GPL-2.0", "", "2", "June 1991"), ("GPL-3.0", "", "3", "29 June 2007"),
    ("LGPL-2.0", "Library", "2", "June 1991"), ("LGPL-2.1", "Lesser", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser", "3", "29 June 2007"), ("AGPL-3.0", "Affero", "3", "19 November 2007"),
)
GNU_FORMS = (
    "This work is licensed under the GNU {} General Public License, version {}",
    "under the terms of the GNU {} General Public License as published by the Free Software Foundation, either version {} of the License, or",
    "under the terms of the GNU {} General Public License version {} as published by the Free Software Foundation",
    "under the terms of version {1} of the GNU {0} General Public License",
    "GNU {} General Public License Version {}, {}",
)
GNU_SHORT_FORMS = ("licensed under the GNU {} v{}", "licensed under the GNU {} version {}", "licensed under the {}v{}")
COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution ShareAlike", "BY-ND": "Attribution NoDerivatives", "BY-NC": "Attribution NonCommercial",
    "BY-NC-SA": "Attribution NonCommercial ShareAlike", "BY-NC-ND": "Attribution NonCommercial NoDerivatives",
}
#: How licences are announced in a header or at the top of a licence file: rank, licence, words. Of the notices found,
#: those of the highest rank count: the BSD licences begin alike, and a later clause tells which one it is.
NOTICES = (
    (0, "Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (0, "Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    (0, "Apache-1.1", "The Apache Software License, Version 1.1"),
    (0, "MIT", "Released under the MIT License"),
    (0, "MIT", "The MIT License"),
    (0, "MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    (0, "BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software"),
    (0, "ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    (0, "BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    (1, "BSD-3-Clause", "the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    (2, "BSD-4-Clause", "All advertising materials mentioning features or use of this software must display the following acknowledgement"),
    *((0, name, form.format(kind, version, date)) for name, kind, version, date in GNU for form in GNU_FORMS),
    *((0, name, form.format(name.split("-")[0], version)) for name, _, version, _ in GNU for form in GNU_SHORT_FORMS),
    (0, "GPL", "licensed under the GNU General Public License"),
    (0, "LGPL", "licensed under the GNU Lesser General Public License"),
    *((0, f"MPL-{v}", f"subject to the terms of the Mozilla Public License, v. {v}") for v in ("1.0", "1.1", "2.0")),
    *((0, f"MPL-{v}", f"Mozilla Public License Version {v}") for v in ("1.0", "1.1", "2.0")),
    *((0, f"EPL-{v}", f"under the terms of the Eclipse Public License v{v}") for v in ("1.0", "2.0")),
    *((0, f"EPL-{v}", f"Eclipse Public License v {v}") for v in ("1.0", "2.0")),
    *((0, f"CC-{k}-{v}", text.format(k, v, full)) for k, full in COMMONS.items() for v in ("1.0", "2.0", "2.5", "3.0", "4.0")
      for text in ("Licensed under CC {0} {1}", "Creative Commons {2} {1}")),
    (0, "CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal"),
    (0, "CC0-1.0", "Creative Commons CC0 1.0 Universal"),
    (0, "Unlicense", "This is free and unencumbered software released into the public domain"),
)
#: Identifiers as they stand behind "SPDX-License-Identifier:". They say more than any other notice.
IDENTIFIERS = (
    "MIT", "ISC", "BSL-1.0", "BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause", "Apache-1.1", "Apache-2.0", "MPL-1.0", "MPL-1.1", "MPL-2.0",
    "EPL-1.0", "EPL-2.0", "CC0-1.0", "Unlicense", *(name for name, *_ in GNU), *(f"CC-{k}-{v}" for k in COMMONS for v in ("1.0", "2.0", "2.5", "3.0", "4.0")),
)
NOTICES += tuple((3, name, f"SPDX-License-Identifier: {name}") for name in IDENTIFIERS)
#: Words without which a notice is none. A notice also needs the numbers and the kind that its licence's name holds.
NAMING = frozenset(
    "license gnu affero lesser library mit apache mozilla eclipse creative commons cc attribution sharealike noderivatives noncommercial by sa nd nc"
    " hereby granted permission organization redistribution permitted endorse promote advertising acknowledgement unencumbered domain"
    " spdx identifier".split()
)
#: Words that name a licence. The first of them in a notice is laid over the same word in a text.
ANCHORS = ("spdx", "endorse", "advertising", "unencumbered", "redistribution", "permission", "apache", "mit", "gnu", "mozilla", "eclipse", "commons", "cc", "gplv", "lgplv", "agplv")
TERM = r"[a-z]+|[0-9]+(?:\.[0-9]+)*"
MENTIONS = rf"(?i)(?<![a-z])(?:{'|'.join(ANCHORS)})(?![a-z])"
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice|unlicense)(\.[a-z]+)?$"
MIN_COSINE = 0.6


def _terms(text: str) -> list[str]:
    return re.findall(TERM, re.sub(r"(?<=[0-9])\.0(?![0-9]|\.[0-9])", "", text.lower().replace("licence", "license")))


def _needed(name: str, terms: list[str]) -> set[str]:
    """The words of a notice that a text must have, whatever else it says."""
    return {t for t in terms if t in NAMING or t in _terms(name)}


class Notices:
    """TF-IDF vectors of the known notices, as Spark literals.

    Each term has a weight of its own, so a list of weights stands for a list of terms. Terms that no notice has
    share the weight ``unseen``.
    """

    def __init__(self, notices: tuple[tuple[int, str, str], ...]):
        seen = Counter(t for _, _, text in notices for t in set(_terms(text)))
        self.unseen = math.log(1 + len(notices)) + 1
        self.weights = {t: math.log((1 + len(notices)) / (1 + n)) + 1 + i * 1e-9 for i, (t, n) in enumerate(sorted(seen.items()))}
        by_anchor = defaultdict(list)
        for rank, name, text in notices:
            terms = _terms(text)
            anchor = next(a for a in ANCHORS if a in terms)
            weights = sorted({self.weights[t] for t in terms})
            by_anchor[anchor].append(F.struct(
                F.array(*(F.lit(self.weights[t]) for t in sorted(_needed(name, terms)))).alias("needed"),
                F.lit(rank).alias("rank"), F.lit(name).alias("license"), F.lit(terms.index(anchor)).alias("before"), F.lit(len(terms)).alias("size"),
                F.array(*map(F.lit, weights)).alias("weights"), F.lit(math.sqrt(sum(w * w for w in weights))).alias("norm"),
            ))
        self.by_anchor = F.create_map(*(x for a, known in by_anchor.items() for x in (F.lit(self.weights[a]), F.array(*known))))
        self.anchors = [self.weights[a] for a in by_anchor]

    def matches(self, text: Column) -> Column:
        """Each notice laid over each place with its anchor: rank, score (the cosine) and license."""
        plain = F.regexp_replace(F.replace(F.lower(text), F.lit("licence"), F.lit("license")), r"(?<=[0-9])\.0(?![0-9]|\.[0-9])", "")
        known = F.create_map(*(F.lit(x) for pair in self.weights.items() for x in pair))
        terms = F.transform(F.regexp_extract_all(plain, F.lit(TERM), F.lit(0)), lambda t: F.coalesce(F.element_at(known, t), F.lit(self.unseen)))
        squares = lambda weights: F.aggregate(weights, F.lit(0.0), lambda total, w: total + w * w)

        def score(window: Column, notice: Column) -> Column:
            seen = F.array_remove(window, self.unseen)
            norm = squares(F.array_distinct(seen)) + (F.size(window) - F.size(seen)) * self.unseen**2
            return squares(F.array_intersect(seen, notice["weights"])) / F.sqrt(norm) / notice["norm"]

        def lay(all_: Column, i: Column, notice: Column) -> Column:
            first = i - notice["before"]
            window = F.slice(all_, F.greatest(first, F.lit(0)) + 1, notice["size"] + F.least(first, F.lit(0)))
            whole = lambda w: F.size(F.array_except(notice["needed"], w)) == 0
            best = F.transform(F.array(window), lambda w: F.when(whole(w), score(w, notice)).otherwise(0.0))[0]
            return F.struct(notice["rank"].alias("rank"), F.round(best, 6).alias("score"), notice["license"].alias("license"))

        def all_matches(all_: Column) -> Column:
            places = F.filter(F.transform(all_, lambda w, i: F.struct(w.alias("w"), i.alias("i"))), lambda p: p["w"].isin(self.anchors))
            return F.flatten(F.transform(places, lambda p: F.transform(F.element_at(self.by_anchor, p["w"]), lambda n: lay(all_, p["i"], n))))

        return F.transform(F.array(terms), all_matches)[0]


def detect(text: Column, notices: tuple[tuple[int, str, str], ...] = NOTICES, min_cosine: float = MIN_COSINE) -> Column:
    """The best matching licence (rank, score, license) of a text that speaks of one, or null; of equal ones the last by name."""
    found = F.filter(Notices(notices).matches(text), lambda m: m["score"] >= min_cosine)
    return F.when(text.rlike(MENTIONS), F.array_max(found))


def _folder(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def scan_licenses(files: DataFrame, id_col: str = "doc_id", path_col: str = "path", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``path``, ``license``, ``score``, ``origin`` and ``inherited_from`` of every row.

    ``origin`` is ``own`` (a notice in the file), ``inherited`` (from the licence file of the nearest folder
    above, named in ``inherited_from``) or ``none``. If a folder has several licence files, the best match
    counts, and of equal ones the last by name. The folder ``""`` is the root. A null or empty text has no notice;
    a row with a null path inherits nothing. Repeated rows are judged each. Other columns play no part.

    Only folders take part in the search upwards, so a folder with very many files costs no more than another.
    """
    own = stage(files.select(
        F.col(id_col).alias("doc_id"), F.col(path_col).alias("path"), detect(F.coalesce(F.col(text_col), F.lit(""))).alias("own"),
        _folder(F.col(path_col)).alias("folder"),
    ))
    name = F.regexp_extract("path", "[^/]*$", 0)
    licensed = own.where(name.rlike(LICENSE_FILE) & F.col("own").isNotNull()).groupBy("folder").agg(F.max("own").alias("given"))
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    upwards = own.where("own is null and folder is not null").select("folder").distinct().select("folder", F.explode(F.array_distinct(above)).alias("upper"))
    nearest = (
        upwards.join(licensed.withColumnRenamed("folder", "upper"), "upper")
        .groupBy("folder").agg(F.max(F.struct(F.length("upper").alias("depth"), "upper", "given")).alias("nearest"))
    )
    inherits = F.col("own").isNull() & F.col("nearest").isNotNull()
    found = F.coalesce("own", "nearest.given")
    return own.join(nearest, "folder", "left").select(
        "doc_id", "path", found["license"].alias("license"), F.round(found["score"], 4).alias("score"),
        F.when(F.col("own").isNotNull(), "own").when(inherits, "inherited").otherwise("none").alias("origin"),
        F.when(inherits, F.col("nearest.upper")).alias("inherited_from"),
    )
