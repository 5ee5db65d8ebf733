"""Line rules, classifier, near copies and fingerprints on small tables that the tests build."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from farelink.llm import fingerprints, line_rules, near_copies, rule_classifier
from farelink.llm.components import components

PROSE = "The river ran past the old mill, and nobody in the village remembered when its wheel had last turned. "


def _docs(spark, texts, **extra):
    columns = [F.lit(v).alias(k) for k, v in extra.items()]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select("*", *columns)


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen, repeated = set(), 0
    for line in (text or "").split("\n"):
        if line.strip(" \t\n\x0b\x0c\r"):
            repeated += line in seen
            seen.add(line)
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(runs)
    covered = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered)


def test_text_statistics_equal_a_plain_count(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t", "a", "x\x1cy\xa0z a", "a b c d e f g h " * 3, "a " * 50, "one line\none line\n\none line ", "#*$ %&| <>", PROSE * 400]
    texts += [" ".join(rng.choice("abc") for _ in range(rng.randrange(60))) for _ in range(60)]
    rows = line_rules.clean_lines(_docs(spark, texts, words=1, lines="x", kept=True)).collect()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _counts(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)


@pytest.mark.parametrize("line,passes", [
    (PROSE, True), ("Yes.", True), ("NASA and ESA signed the treaty in PARIS last year.", True), ("Home | News | Sport | Contact", False),
    ("BUY NOW OR REGRET IT FOREVER!!", False), ("*** ### word $$$ %%%", False), ("12345 67890", False), ("Please accept cookies", False), ("", False),
])
def test_line_rules(spark, line, passes):
    assert spark.range(1).select(line_rules.line_passes(F.lit(line))).first()[0] is passes


def test_documents_lose_failing_lines_or_go(spark):
    second = "Its roof had fallen in during a storm, and swallows nested between the beams that were left standing there."
    texts = [f"{PROSE}\nHome | News | Sport | Contact\n{second}", PROSE + "\n" + "a | b | c | d | e " * 40, "short", None]
    out = line_rules.keep_clean_documents(_docs(spark, texts, n_chars=0, lang="en"))
    assert out.columns == ["doc_id", "text", "n_chars", "lang"]
    assert [tuple(r) for r in out.collect()] == [(0, f"{PROSE}\n{second}", len(PROSE) + 1 + len(second), "en")]


def _cleaned(spark, texts):
    return [r.cleaned for r in line_rules.clean_lines(_docs(spark, texts)).orderBy("doc_id").collect()]


def test_menus_go_and_headings_stay(spark):
    menu = "Home\nProducts\n\nTop 10\nAbout us\nTerms and conditions"
    texts = [f"{menu}\n{PROSE}", f"The old mill\nA memoir\n{PROSE}\nThe river\n{PROSE}\nThe village\n{PROSE}", "Home\nProducts\nAbout us", "Yes.\nNo.\nPerhaps."]
    assert _cleaned(spark, texts) == [f"\n{PROSE}", texts[1], "", texts[3]]
    entries = "\n".join(f"Home\n{a}{b} {c}" for a in "abcdefghijklmnopqrst" for b in "abcdefghijklmnopqrst" for c in "abcdefghijklmnopqrst") + "\nHelp"
    assert not line_rules.clean_lines(_docs(spark, [entries])).first().kept and _cleaned(spark, [f"{entries}\n{PROSE}"]) == [PROSE]


@pytest.mark.parametrize("text", [
    "function sum(t)\n  local total = 0\n  for _, v in pairs(t) do\n    if type(v) == 'number' then\n      total = total + v\n    end\n  end\n  return total\nend",
    "x = {\n'a': 1,\n}\nif x['a'] != 2 && y:\n\tprint(x)\nint *p = &q;\n#include <stdio.h>\nvoid f() {\nreturn;\n}",
    "Flour\nSugar\nTwo eggs\nA pinch of salt\nButter\nMilk",
    "The fog comes\non little cat feet\n\nIt sits looking\nover harbor and city\non silent haunches\nand then moves on",
    "Berlin\nParis\nMadrid\nRome\n\nname value unit\nlength 12 m\nwidth 4 m", "News\nThe mayor resigned\nContact",
])
def test_code_verse_lists_and_tables_stay(spark, text):
    assert _cleaned(spark, [f"{PROSE}\n{text}\n{PROSE}"]) == [f"{PROSE}\n{text}\n{PROSE}"]


def test_blank_lines_numbers_and_brackets_stay(spark):
    text = f"{PROSE}\n\n{PROSE}\n1850 12.5 17\n| 3 | 4 |\n|---|---|\nreturn total;\n" + "}\n});"
    assert _cleaned(spark, [text, f"{PROSE}\n*** ### $$$ %%%\n!!!!!!!!", "*** ###\n" * 40 + "\n" * 5000]) == [text, PROSE, "\n" * 5000]
    assert not line_rules.clean_lines(_docs(spark, ["*** ###\n" * 40 + "\n" * 5000])).first().kept


def test_classifier_tells_noise_from_text_it_has_not_seen(spark):
    rng = random.Random(2)
    words = PROSE.lower().split()
    text = lambda: " ".join(rng.choice(words) for _ in range(rng.randrange(30, 90))).capitalize() + "."
    texts = [text() if i % 3 else " ".join(w + "###" for w in text().split()) for i in range(240)] + [None, ""]
    docs = _docs(spark, texts, stats=0, score="x")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(160)] + [(161, None)], "doc_id long, quality int")
    model = rule_classifier.train_classifier(docs, labels)
    scores = {r.doc_id: r.score for r in rule_classifier.score_documents(docs, model).collect()}
    assert len(scores) == 242 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.5) == (i % 3 > 0) for i in range(160, 240))
    kept = rule_classifier.keep_good_documents(docs, model)
    assert kept.columns == docs.columns and kept.where("doc_id < 240").count() == 160


def test_classifier_without_both_labels_gives_one_score(spark):
    docs = _docs(spark, ["a", "b"])
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = rule_classifier.train_classifier(docs, none)
    assert {r.score for r in rule_classifier.score_documents(docs, model).collect()} == {0.5}


def _groups(texts):
    """Brute force: least document reachable over pairs with a similarity of 3/4."""
    sets = []
    for t in texts:
        w = re.sub("[A-Z]", lambda m: m[0].lower(), t or "").encode().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    least = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and least[i] != least[j] and 4 * len(a & b) >= 3 * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
                    changed = True
    return {i: (len(s), least[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("group_rows", [5, 200_000])
def test_near_copies_equal_brute_force(spark, group_rows, monkeypatch):
    monkeypatch.setattr(near_copies, "FREQUENCY_BITS", (8, 8))
    monkeypatch.setattr(near_copies, "FILTER_BITS", 8)
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts: list[str | None] = [None, "", "  ", "one", "ONE", "one two three", "a b c d e", "a b c d e f"]
    for size in (12, 40, 90):
        for _ in range(3):
            base = [rng.choice(vocabulary) for _ in range(size)]
            texts.append(" ".join(base))
            for _ in range(9):  # copies with more and more words replaced, each from the one before: chains
                base = base.copy()
                for _ in range(rng.randrange(3)):
                    base[rng.randrange(size)] = rng.choice(vocabulary)
                texts.append(" ".join(base) + rng.choice(["", " ", " tail"]))
    docs = _docs(spark, texts, set_id="x", component=1).repartition(3)
    got = near_copies.link_near_copies(docs, group_rows=group_rows).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _groups(texts)


def test_one_document_of_each_group_stays(spark):
    docs = _docs(spark, [PROSE, PROSE.upper(), "something else entirely, said once", None], lang="en")
    out = near_copies.keep_one_of_each(docs)
    assert out.columns == docs.columns and sorted(r.doc_id for r in out.collect()) == [0, 2, 3]


def test_repeated_rows_and_rows_without_id_leave_one(spark):
    other = "Something else entirely, said by nobody in particular."
    rows = [(1, PROSE), (1, PROSE), (None, PROSE), (None, other), (None, other), (None, other + " Twice."), (5, None), (6, "A third text.")]
    kept = near_copies.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 4 and {r.doc_id for r in kept} == {1, None, 5, 6}


def test_one_of_each_keeps_all_columns_whatever_their_names(spark):
    rows = spark.createDataFrame([(1, PROSE, 5, "a"), (2, PROSE, 6, "b"), (3, "x y", 7, "c"), (3, "x y", 7, "c")], "doc_id long, text string, place int, `row.n` string")
    assert sorted(map(tuple, near_copies.keep_one_of_each(rows).collect())) == [(1, PROSE, 5, "a"), (3, "x y", 7, "c")]


def test_near_copies_of_nothing_and_null_ids(spark):
    assert near_copies.link_near_copies(_docs(spark, ["x"]).where("doc_id > 5")).count() == 0
    rows = spark.createDataFrame([(None, PROSE), (7, PROSE), (7, PROSE)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in near_copies.link_near_copies(rows).collect()) == [(0, 0), (7, 7), (7, 7)]


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(10, 30)] + [(50, i) for i in range(40, 50)] + [(60, 60), (70, 71), (71, 72), (72, 70), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 10 for i in range(10, 31)}, **{i: 40 for i in range(40, 51)}, 70: 70, 71: 70, 72: 70}


def test_fingerprints_add_up_and_forget_the_order(spark):
    a, b, c = PROSE, "A second paragraph, about the sea.", "Third."
    f = lambda text: fingerprints.fingerprint(F.lit(text))
    row = spark.range(1).select(
        (f(f"{a}\n{b}\n{c}") == f(f"{c}\n{a}\n{b}")).alias("order"), (f(f"{a}\n{b}") == f(f"{a}\n{a}")).alias("different"),
        (fingerprints.add(f(a), f(b)) == f(f"{a}\n{b}")).alias("added"), (fingerprints.remove(f(f"{a}\n{b}"), f(b)) == f(a)).alias("removed"),
        (f(None) == f("")).alias("empty"), fingerprints.likeness(f(a), f(a)).alias("same"), fingerprints.likeness(f(a), f(b)).alias("other"),
        fingerprints.likeness(f(PROSE * 3 + b), f(PROSE * 3 + c)).alias("near"),
    ).first()
    assert (row.order, row.different, row.added, row.removed, row.empty, row.same) == (True, False, True, True, True, 1.0)
    assert 0 <= row.other < 0.5 < row.near < 1


def test_likeness_holds_for_texts_of_many_million_words(spark):
    f = lambda text: fingerprints.fingerprint(F.lit(text))
    row = spark.range(1).select(f(PROSE * 3 + "The end.").alias("a"), f(PROSE * 3 + "Nobody knew.").alias("b"), f("Third one. " * 20).alias("c"))
    vectors = row.select(fingerprints.likeness(F.col("a"), F.col("b")).alias("near"), fingerprints.likeness(F.col("a"), F.col("c")).alias("other"), "*")
    once = vectors.first()
    columns = {n: once[n] for n in "abc"}
    for _ in range(24):  # the fingerprint of a text repeated 2^24 times
        columns = {n: [2 * x & fingerprints.MODULUS_MASK for x in v] for n, v in columns.items()}
    many = spark.createDataFrame([columns], "a array<bigint>, b array<bigint>, c array<bigint>")
    near, other = many.select(fingerprints.likeness(F.col("a"), F.col("b")), fingerprints.likeness(F.col("a"), F.col("c"))).first()
    assert near == pytest.approx(once.near) and other == pytest.approx(once.other)
