"""Spelling variants, quotes of test items and conversation repair against plain searches, on small made-up tables."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from farelink.llm import conversation_repair, phrase_index
from farelink.llm.spelling_variants import spelling_variants


def _lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def _one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _variants(texts, times):
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", _lower(t)) if len(w) >= 7)
    n = {w: k for w, k in n.items() if k >= 2}
    near = {w: [v for v in n if _one_apart(v, w)] for w in n}
    best = {w: min(v, key=lambda x: (-n[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if n[b] >= times * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


@pytest.mark.parametrize("node_words", [10_000, 3])
def test_spelling_variants_equal_a_plain_comparison(spark, node_words):
    """With three words for each trie node, nodes are opened down to words that no trie can divide."""
    rng = random.Random(node_words)
    words = ["".join(rng.choice("abeÉé") for _ in range(rng.randrange(6, 10))) for _ in range(150)]
    words += ["abcdefg", "abcdefgh", "bacdefg", "z" * 40, "z" * 41, "z" * 43, "Grüßen×Grüßend"]
    texts = [None, "", " 12 _ ", *(" ".join(rng.choices(words, [3 ** (i % 7) for i in range(len(words))], k=400)) for _ in range(12))]
    texts += [texts[-1]] * 2 + ["abcdefg " * 300, "abcdefgh " * 30, "bcdefgh bcdefgh", f"{'z' * 40} {'z' * 41} " * 2]
    docs = spark.createDataFrame([(t, "w", 0) for t in texts], "text string, word string, n int")
    got = {r.word: tuple(r)[1:] for r in spelling_variants(docs, times=3, node_words=node_words).collect()}
    assert got == _variants(texts, 3)
    assert any(g[0] != g[1] and g[0] for g in got.values())


def test_no_words_give_no_variants(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []
    assert spelling_variants(spark.createDataFrame([(None,), ("short once",)], "text string")).collect() == []


def _quotes(text, items, window, slop):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = word.findall(_lower(text))
    hit, quoted, near = set(), set(), set()
    for item, content in items:
        own = word.findall(_lower(content))
        for w in (own[i : i + window] for i in range(max(len(own) - window, 0) + 1)):
            for s in range(-slop - window, len(words) + slop) if w else ():
                if words[max(s, 0) : s + len(w)] == w and s >= 0:
                    hit |= set(range(s, s + len(w)))
                    quoted.add(str(item))
                if all(x in words[max(s + k - slop, 0) : max(s + k + slop + 1, 0)] for k, x in enumerate(w)):
                    near.add(str(item))
    return len(words), len(hit), sorted(quoted), near


def test_quotes_equal_a_plain_search(spark):
    rng = random.Random(5)
    some = lambda n, letters="abcdeé": " ".join(rng.choice(letters) for _ in range(n))
    items = [(i, some(rng.randrange(1, 9))) for i in range(30)] + [(90, None), (91, " .,"), (92, "It's 5 O'Clock"), (93, "It's 5 O'Clock")]
    texts = [None, "", "it S,5 o\nCLOCK", "clock o 5 s it"] + [some(rng.randrange(60)) for _ in range(40)] + ["a b c d e " * 900]
    texts += texts[-3:-1]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, start int, word string")
    table = spark.createDataFrame(items, "item_id long, text string")
    for block in (200_000, 7):
        found = phrase_index.find_contamination(docs, table, window=4, slop=0, block_windows=block).collect()
        got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found}
        assert len(found) == len(texts) and got == {i: _quotes(t, items, 4, 0)[:3] for i, t in enumerate(texts)}
        assert all(r.n_near_items == len(r["items"]) for r in found)


def test_words_near_their_place_are_a_near_match(spark):
    items = [(1, "the quick brown fox jumps")]
    texts = ["the quick red brown fox jumps", "jumps fox brown the quick", "the quick brown bear jumps", "so the quick brown fox jumps"]
    found = phrase_index.find_contamination(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), window=5, slop=1
    )
    assert {r.doc_id: (r.n_hit, r.n_near_items) for r in found.collect()} == {0: (0, 1), 1: (0, 0), 2: (0, 0), 3: (5, 1)}


def test_empty_tables_quote_nothing(spark):
    docs, none = spark.createDataFrame([(1, "a b"), (None, "a")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert phrase_index.find_contamination(none.toDF("doc_id", "text"), docs.toDF("item_id", "text")).collect() == []
    found = phrase_index.find_contamination(docs, none).collect()
    assert sorted((r.n_words, r.n_hit, r["items"]) for r in found) == [(1, 0, []), (2, 0, [])]


FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def _cheapest(turns):
    """Cost, audit and repaired turns by trying all edits turn by turn; ``turns`` are (role, text, fault)."""

    def with_insertions(best):
        for _ in range(4):
            for last, (cost, audit, out) in list(best.items()):
                for r in FOLLOWS[last].replace("s", ""):
                    found = (cost + 3, audit + "I", [*out, ({"u": "user", "a": "assistant"}[r], "")])
                    best[r] = min(best.get(r, found), found, key=lambda x: x[:2])
        return best

    best = with_insertions({"": (0, "", [])})
    for role, text, fault in turns:
        after = {}
        for last, (cost, audit, out) in best.items():
            options = [(last, (cost + 4, audit + "D", out))]
            if fault not in ("blank", "duplicate"):
                stays = cost + 3 * (fault == "truncated")
                options += [(r, (stays, audit + "K", [*out, (role, text)])) for r in FOLLOWS[last] if r == role[:1]]
                options += [(r, (stays + 3, audit + "R", [*out, ({"u": "user", "a": "assistant"}[r], text)])) for r in FOLLOWS[last] if r != "s"]
            for r, found in options:
                after[r] = min(after.get(r, found), found, key=lambda x: x[:2])
        best = with_insertions(after)
    return min((best[r] for r in ("", "a") if r in best), key=lambda x: x[:2])


@pytest.mark.parametrize("slice_turns", [256, 3])
def test_repairs_equal_a_plain_search(spark, slice_turns):
    """Made-up chat turns with every kind of fault, and one long conversation."""
    rng = random.Random(slice_turns)
    rows = []
    for conv in range(60):
        for turn in range(rng.randrange(1, 12) if conv else 400):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None])
            rows.append((conv, rng.choice([turn, turn, turn, None]), role, rng.choice(["Hi.", "Why?", f"Number {turn}.", f"cut off {turn}", " \n", None, f"{turn} Yes! "]), "x", 3))
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, edits string, row int").coalesce(1)
    turns, summary = conversation_repair.repair_conversations(table, slice_turns)
    repaired, summary = {}, {r.conv_id: r for r in summary.collect()}
    for r in turns.orderBy("conv_id", "place").collect():
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    for conv in range(60):
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0))
        seen, judged = set(), []
        for _, _, role, text, *_ in own:
            said = (role or " ", text or " ")
            fault = "blank" if not said[1].strip() else "duplicate" if said in seen else "" if said[1].strip()[-1] in ".!?" else "truncated"
            seen.add(said)
            judged.append((*said, fault))
        cost, audit, out = _cheapest(judged)
        got, faults = summary[conv], Counter(f for *_, f in judged)
        numbers = {r[1] for r in own} - {None}
        assert (got.cost, got.audit, repaired.get(conv, [])) == (cost, audit, out)
        assert (got.blank, got.duplicate, got.truncated) == (faults["blank"], faults["duplicate"], faults["truncated"])
        assert got.illegal == sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_no_conversations(spark):
    turns, summary = conversation_repair.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert turns.collect() == summary.collect() == []
