"""Secrets, personal data and licences on texts made up for the test; nothing in them is real."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from farelink.llm import license_scan, personal_data, secret_scan

ACCESS = "AKIA" + "ABCDEFGH12345678"
PLAIN = "The tenants signed the lease yesterday and moved in with their two dogs. "
RANDOM = "q7Zp2LxV9tRm4KcW8sYb3NdF"
TEXTS = [
    None, "", "plain words only, nothing to hide", f'pässword: x token = "{RANDOM}" end', f"{ACCESS} and {ACCESS}12", "TOKEN=ab secret: abcdef",
    "deadbeef" * 4, "id 123e4567-e89b-12d3-a456-426614174000 is public", f"see {RANDOM} there", "a" * 100_000 + "1", "\U0001f44d api_key='abc/def+ghi='",
    "mail a.b@c.example.org, a@b.c_x@d.e", "1.2.3.4 999.1.1.1 1.2.3.4.5.6.7.8 0010.0.0.1", "card 4111 1111 1111 1111 or 4111 1111 1111 1112",
    "call +1 (555) 010-9999 or +12", "\U0001f44d\u0001 +49 30 1234567 x@y.zz", "IBAN GB82 WEST 1234 5698 7654 32 account", "4" * 30_000, "1 2 " * 20_000,
    "ssn 219-09-9999", "part 219-09-9999",
]


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS findings", "1 AS kind")


def _spans(rows):
    return {r.doc_id: [(f.kind, f.start, f.end) for f in r.findings] for r in rows.collect()}


def test_named_secrets_equal_plain_patterns(spark):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = _spans(secret_scan.scan_secrets(_docs(spark, TEXTS)))
    for i, text in enumerate(TEXTS):
        want = [("assign", *m.span()) for m in assign.finditer(text or "") if len(m[2]) >= 6]
        want += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
        assert [x for x in found[i] if x[0] != "entropy"] == sorted(want, key=lambda x: (x[1], secret_scan.KINDS.index(x[0])))
    assert ("entropy", 4, 4 + len(RANDOM)) in found[8]
    assert found[2] == found[7] == []


def test_entropy_counts_follow_the_window():
    text, window = "aab1c2d3e4f5aaaaaaaaaaaa9z8y7x6w5v4u", 10
    bits = [-sum(c / window * math.log2(c / window) for c in Counter(text[i : i + window]).values()) for i in range(len(text) - window + 1)]
    first, last, most = secret_scan.random_span(text, 3.0, window)
    good = [i for i, b in enumerate(bits) if b >= 3.0 - 1e-12]
    assert (first, last) == (good[0], good[-1] + window) and math.isclose(most, max(bits))
    assert secret_scan.random_span("a" * 50, 1.0) is None


def test_random_strings_are_found_whole_and_names_are_not():
    rng, allowed = random.Random(4), secret_scan.compile_allowed(secret_scan.ALLOWED)
    lower, upper = string.ascii_lowercase, string.ascii_uppercase
    for signs in (lower + upper + string.digits, lower + string.digits, upper + "234567", lower + upper + string.digits + "-_"):
        for size in (20, 32, 40):  # made up for the test
            tokens = ["".join(rng.choices(signs, k=size)) for _ in range(500)]
            whole = [("entropy", 4, 4 + size) in [x[:3] for x in secret_scan.find_secrets(f"see {t} there", allowed)] for t in tokens]
            assert sum(whole) >= 0.95 * len(tokens), (signs, size)
    names = "how-to-bake-a-cake-in-10-minutes AbstractSingletonProxyFactoryBean2 get_user_name_from_database_v2 JSONHttpRequestHandlerFactory"
    assert secret_scan.find_secrets(f"{names} {'z' * 50_000}1z 2024-01-02/2024-02-03/7", allowed) == []


def test_redaction_keeps_rows_columns_and_other_text(spark):
    docs = _docs(spark, TEXTS)
    out = {r.doc_id: r for r in secret_scan.redact_secrets(docs).collect()}
    assert secret_scan.redact_secrets(docs).schema == docs.schema and len(out) == len(TEXTS)
    assert out[0].text is None and out[2].text == TEXTS[2]
    assert out[3].text == 'pässword: x [secret]" end' and out[4].text == "[secret] and [secret]"


def _luhn(digits):
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def test_personal_data_equals_plain_patterns(spark):
    digits = lambda m: re.sub("[^0-9]", "", m)
    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    found = _spans(personal_data.find_personal_data(_docs(spark, TEXTS)))
    for i, text in enumerate(TEXTS):
        if len(text or "") > 90_000:  # the plain pattern takes too long there
            continue
        want = [(k, *m.span()) for k, (p, ok) in plain.items() for m in re.finditer(p, text or "") if ok(m[0])]
        assert [x for x in found[i] if x[0] in plain] == want, text
    assert [x[0] for x in found[16]] == ["account"] and found[19] == [("tax_id", 4, 15)] and found[20] == []


def test_account_numbers_end_where_their_country_says(spark):
    plain, spaced = "DE89370400440532013000", "DE89 3704 0044 0532 0130 00"  # the standard's public examples
    texts = [f"{plain} Please quote 7", f"{spaced} BIC COBADEFFXXX", f"{spaced} {plain}", f"{plain}1", f"{plain[:-1]}1 A", f"to {plain}."]
    found = _spans(personal_data.find_personal_data(_docs(spark, texts)))
    accounts = {i: [x[1:] for x in spans if x[0] == "account"] for i, spans in found.items()}
    assert accounts == {0: [(0, 22)], 1: [(0, 27)], 2: [(0, 27), (28, 50)], 3: [], 4: [], 5: [(3, 25)]}


def test_many_matches_have_right_starts_and_context_moves_the_score(spark):
    text = "é a@b.cc " * 1500
    docs = _docs(spark, [text, "write to a@b.cc", "noreply a@b.cc"])
    rows = {r.doc_id: r.findings for r in personal_data.find_personal_data(docs).collect()}
    assert [f.start for f in rows[0]] == [m.start() for m in re.finditer("a@", text)]
    assert rows[1][0].score > rows[0][0].score > rows[2][0].score


def test_licences_are_found_and_inherited_from_the_nearest_folder(spark):
    files = [
        (1, "lib/LICENSE", "Released under the MIT License."), (2, "lib/a/x.py", "no notice"), (3, "lib/a/b/COPYING.txt", "# Licensed under the Apache License, Version 2.0."),
        (4, "lib/a/b/c/y.py", ""), (5, "other/z.py", None), (6, "lib/a/b/own.py", "intro\n// This work is licensed under the GNU General Public License, version 3.\nend"),
        (7, None, "text"), (8, "library/q.py", "the licensee signed the lease yesterday"), (2, "lib/a/x.py", "no notice"),
    ]
    docs = spark.createDataFrame(files, "doc_id int, path string, text string").selectExpr("*", "'x' AS folder", "'y' AS license")
    rows = license_scan.scan_licenses(docs).collect()
    got = {r.doc_id: (r.license, r.origin, r.inherited_from) for r in rows}
    assert len(rows) == 9
    assert got == {
        1: ("MIT", "own", None), 2: ("MIT", "inherited", "lib"), 3: ("Apache-2.0", "own", None), 4: ("Apache-2.0", "inherited", "lib/a/b"),
        5: (None, "none", None), 6: ("GPL-3.0", "own", None), 7: (None, "none", None), 8: (None, "none", None),
    }


def test_licence_headers_and_texts_are_told_apart(spark):
    gpl = "/* This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU General Public License\n" \
        " * as published by the Free Software Foundation; either version {} of the\n * License, or (at your option) any later version. */"
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:"
    clause = "3. Neither the name of the copyright holder nor the names of its\ncontributors may be used to endorse or promote products derived from\n" \
        "this software without specific prior written permission."
    expected = [
        (gpl.format(2), "GPL-2.0"), (gpl.format(3), "GPL-3.0"), (gpl.replace("General", "Lesser General").format("2.1"), "LGPL-2.1"),
        ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. ' * 2, "Apache-2.0"),
        (PLAIN * 5 + "Released under the MIT License.", "MIT"),
        ("GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n\n Copyright (C) 1989, 1991 Free Software Foundation, Inc.\n" + PLAIN
         + "use the GNU Lesser General Public License instead of this License.", "GPL-2.0"),
        ("GNU LESSER GENERAL PUBLIC LICENSE\n Version 2.1, February 1999", "LGPL-2.1"),
        (bsd, "BSD-2-Clause"), (f"{bsd}\n{clause}", "BSD-3-Clause"), ("Creative Commons Attribution-ShareAlike 3.0 Unported License", "CC-BY-SA-3.0"),
        ("The GNU project and the Apache server were discussed at MIT, with permission of the commons.", None), (PLAIN, None),
    ]
    rows = _docs(spark, [t for t, _ in expected]).select("doc_id", license_scan.detect(F.col("text"))["license"].alias("license")).collect()
    assert {r.doc_id: r.license for r in rows} == {i: name for i, (_, name) in enumerate(expected)}


def test_scans_of_nothing(spark):
    empty = _docs(spark, ["x"]).where("doc_id < 0")
    assert secret_scan.scan_secrets(empty).count() == personal_data.find_personal_data(empty).count() == 0
    assert license_scan.scan_licenses(empty.selectExpr("*", "text AS path")).count() == 0


@pytest.mark.parametrize("text,name", [
    ("He joined the researchers at the MIT", None), ("The MIT Media Lab opened in 1985.", None), ("published under Creative Commons", None),
    ("You need permission to use this software for any purpose", None), ("the GNU project", None), ("SPDX-License-Identifier: Secret", None),
    ("# SPDX-License-Identifier: MIT", "MIT"), ("// SPDX-License-Identifier: Apache-2.0", "Apache-2.0"), ("SPDX-License-Identifier: BSD-3-Clause", "BSD-3-Clause"),
    ("/* SPDX-License-Identifier: GPL-2.0-only */", "GPL-2.0"), ("It is licensed under the GNU GPL v3.", "GPL-3.0"), ("licensed under the LGPLv2.1", "LGPL-2.1"),
    ("It is released under the MIT licence", "MIT"), ("x " * 50_000 + "Licensed under the Apache License, Version 2.0", "Apache-2.0"),
])
def test_only_notices_name_a_licence(spark, text, name):
    found = _docs(spark, [text]).select(license_scan.detect(F.col("text"))["license"].alias("license")).first()
    assert found.license == name


def test_licences_equal_a_plain_comparison_of_windows(spark):
    """Random mixtures of notices, cut and shuffled, judged by sets of weighted words in plain Python."""
    rng, notices = random.Random(8), license_scan.NOTICES
    split = lambda t: re.findall(r"[a-z]+|[0-9]+(?:\.[0-9]+)*", re.sub(r"(?<=[0-9])\.0(?![0-9]|\.[0-9])", "", t.lower().replace("licence", "license")))
    documents = Counter(t for *_, text in notices for t in set(split(text)))
    weight = lambda t: math.log((1 + len(notices)) / (1 + documents[t])) + 1 if t in documents else math.log(1 + len(notices)) + 1
    square = lambda terms: sum(weight(t) ** 2 for t in terms)

    def detect(text):
        terms, best = split(text), (0, 0.0, None)
        for rank, name, notice in notices:
            own = split(notice)
            anchor = next(a for a in license_scan.ANCHORS if a in own)
            needed = {t for t in own if t in license_scan.NAMING or t in split(name)}
            for i in (i for i, t in enumerate(terms) if t == anchor):
                start = i - own.index(anchor)
                window = terms[max(start, 0) : max(start + len(own), 0)]
                known = {t for t in window if t in documents}
                norm = square(known) + square(t for t in window if t not in documents)
                score = square(known & set(own)) / math.sqrt(norm * square(set(own)))
                if needed <= known and score >= license_scan.MIN_COSINE:
                    best = max(best, (rank, round(score, 6), name))
        return best[1:]

    texts = []
    for _ in range(60):
        words = " ".join(rng.choice(notices)[2] for _ in range(2)).split()
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = rng.choice(["other", "words", "the", "License", "2.0"])
        texts.append(" ".join(words[rng.randrange(4) :]))
    rows = _docs(spark, texts).select("doc_id", license_scan.detect(F.col("text")).alias("d")).select("doc_id", "d.*").collect()
    want = {i: detect(t) for i, t in enumerate(texts)}
    assert {r.doc_id: round(r.score or 0, 5) for r in rows} == {i: round(s, 5) for i, (s, _) in want.items()}
    assert sum(r.license == want[r.doc_id][1] for r in rows) >= 55  # scores may tie
