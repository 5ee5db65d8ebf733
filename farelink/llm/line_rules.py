"""Cleaning texts line by line, with built-in Spark expressions alone.

Rules judge each line: navigation bars, symbol noise, shouting, boilerplate phrases; and menus, one label of a web
site below another. Lines that fail are removed. Blank lines, rows of numbers and lone brackets are no noise and stay, as
they give a text its structure; so do code, verse, lists and tables. Only then is the document judged: it is rejected
when too much of its text is gone, or when what it holds is too short or mostly repeats itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelink.llm.batches import id_and_text, keep_where, with_text

BLANKS = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
RUN = 8

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: A document that keeps a smaller share of its characters is rejected.
MIN_KEPT_SHARE = 0.5
MAX_SYMBOL_SHARE = 0.08
MAX_CAPITAL_SHARE = 0.7
END_SIGN = r"[.!?:;,…。！？\"'”’»)\]]"
#: Phrases of site furniture; a short line that holds one is not part of the text.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|accept (all )?cookies|we use cookies|enable javascript|terms of (use|service)"
    r"|privacy policy|click here|read more|sign (in|up)|log in|subscribe (now|to our)|share (this|on)|skip to content)\b"
)


#: Labels that menus of web sites are made of. A line counts if it holds nothing else.
LABELS = (
    "home", "about", "about us", "our team", "contact", "contact us", "products", "services", "solutions", "pricing", "news", "blog",
    "events", "careers", "jobs", "press", "support", "help", "help center", "faq", "search", "site map", "sitemap", "menu", "log in",
    "login", "log out", "sign in", "sign up", "register", "my account", "account", "cart", "checkout", "shop", "store", "gallery",
    "archive", "categories", "tags", "subscribe", "newsletter", "rss", "privacy", "privacy policy", "terms", "terms of use",
    "terms of service", "terms and conditions", "cookies", "imprint", "next", "previous", "back to top", "downloads", "forum",
    "startseite", "über uns", "kontakt", "impressum", "datenschutz", "produkte", "leistungen", "aktuelles", "anmelden",
    "accueil", "à propos", "contactez-nous", "produits", "actualités", "mentions légales", "connexion", "panier",
    "inicio", "sobre nosotros", "contacto", "productos", "servicios", "noticias", "aviso legal", "iniciar sesión", "carrito",
)
LABEL_LINE = rf"(?iu)^[\s•·*>»›-]*+(?:{'|'.join(LABELS)})\s*+$"
#: A line that may stand between labels: a few words or numbers without end punctuation.
ENTRY_LINE = r"^[\s•·*>»›-]*+(?:[\p{L}\p{M}\p{N}&'’/-]++[\x20\t]*+){1,5}+\s*+$"
MENU_CHARS = 60
#: What lies between two labels of a menu, in line codes: up to four blank lines or other entries.
BETWEEN = "[be]{0,4}"
#: A line of a program: indented, or with an operator, a call or a line end that prose does not have, and no row of noise.
CODE_LINE = (
    r"^(?!.*([#*$%&])\1\1)(?:(?:\t|\x20{2})\s*\S|.*\S\s(?:[-+*/|&!<>=:~^%]?=|->|=>|&&|\|\|)\s\S|.*\w\([^()]*\)|.*[\w)\]}]\s*[;{]\s*$"
    r"|\s*[}\])]+[;,)]*|\s*#include\b|.*</?\w+>|\s*['\"\w]+\s*[:=]\s*['\"\w{\[])"
)
#: Signs that lines without letters may consist of: numbers, brackets, and the rules of tables and headings.
PLAIN_SIGNS = r"[\p{N}\s{}()\[\];,|:+=/-]+"


def _share(line: Column, other: str) -> Column:
    """Share of a line's signs (blanks aside) that are not in the class ``other``."""
    signs = F.length(F.regexp_replace(line, f"[{BLANKS}]+", ""))
    return F.length(F.regexp_replace(line, other, "")) / F.greatest(signs, F.lit(1))


def line_passes(line: Column) -> Column:
    """Whether a line reads like text.

    It must hold a letter; few of its signs may be symbols, unless it is a line of code; if it has a word in capitals, few of its letters may
    be capitals, unless it has fewer than four words; it may not be a row of entries set apart by bars or
    bullets, of which a line without end punctuation may hold two at most; and a short line may hold no
    boilerplate phrase.
    """
    bare = F.trim(line)
    words = F.length(bare) - F.length(F.replace(bare, F.lit(" "), F.lit(""))) + 1
    separators = F.length(line) - F.length(F.regexp_replace(line, "[|»›•·>]", ""))
    capitals = F.length(F.regexp_replace(line, r"\P{Lu}+", ""))
    letters = F.length(F.regexp_replace(line, r"\P{L}+", ""))
    return (
        line.rlike(r"\p{L}")
        & ((_share(line, rf"[^#*$%&<>~^=_{{}}\\]+") <= MAX_SYMBOL_SHARE) | line.rlike(CODE_LINE))
        & ((words < 4) | ~line.rlike(r"\p{Lu}{3}") | (capitals <= letters * MAX_CAPITAL_SHARE))
        & ((separators < 3) | ((separators * 6 < words) & F.right(bare, F.lit(1)).rlike(END_SIGN)))
        & ((words > 15) | ~line.rlike(BOILERPLATE))
    )


def gives_structure(line: Column) -> Column:
    """Whether a line without letters is blank, a row of numbers, brackets or a rule, and not symbol noise."""
    others = F.length(F.regexp_replace(line, PLAIN_SIGNS, ""))
    return ~line.rlike(r"\p{L}") & (others <= F.greatest(F.length(F.regexp_replace(line, r"\P{N}+", "")), F.lit(3)))


def passing_lines(lines: Column) -> Column:
    """The lines that read like text or give it structure, without menus.

    A menu has three or more labels of a web site, one to a line, each at most four blank or short lines from the next; lines
    between them belong to it. Each line is coded by one letter (label, entry, blank, other), and a pattern turns the lines
    of menus into ``x``.
    """
    kind = lambda x: (
        F.when(F.length(x) > MENU_CHARS, "o").when(~x.rlike(f"[^{BLANKS}]"), "b").when(x.rlike(LABEL_LINE), "n").when(x.rlike(ENTRY_LINE), "e").otherwise("o")
    )
    codes = F.array_join(F.transform(lines, kind), "")
    labels = F.regexp_replace(codes, f"n(?={BETWEEN}n{BETWEEN}n)|(?<=n{BETWEEN})n(?={BETWEEN}n)|(?<=n{BETWEEN}n{BETWEEN})n", "x")
    marked = F.split(F.regexp_replace(labels, f"(?<=x{BETWEEN})e(?={BETWEEN}x)", "x"), "")
    keep = lambda marks: F.filter(lines, lambda x, i: (F.get(marks, i) != "x") & (line_passes(x) | gives_structure(x)))
    return F.transform(F.array(F.when(codes.contains("n"), marked).otherwise(F.split(codes, ""))), keep)[0]


def _filled(lines: Column) -> Column:
    return F.filter(lines, lambda x: x.rlike(f"[^{BLANKS}]"))


def _repeated_words(words: Column, runs: Column) -> Column:
    """Words in runs of eight that occur twice or more.

    ``runs`` are the hashes of the runs by position. Sorting (hash, position) puts equal runs side by side; the
    positions of repeated runs, sorted again, each add the words that the run before them did not cover.
    """
    pairs = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda all_, i, j: F.get(all_, j)["h"].eqNullSafe(F.get(all_, i)["h"])
    repeated = F.transform(
        F.array(pairs),
        lambda p: F.array_sort(F.transform(
            F.filter(F.sequence(F.lit(0), F.size(p) - 1), lambda i: ((i > 0) & same(p, i, i - 1)) | same(p, i, i + 1)),
            lambda i: F.get(p, i)["i"],
        )),
    )[0]
    start = F.struct(F.lit(-RUN).alias("last"), F.lit(0).alias("n"))
    covered = F.aggregate(
        repeated, start, lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(RUN), i - a["last"])).alias("n"))
    )["n"]
    return F.when(F.size(F.array_distinct(runs)) < F.size(runs), covered).otherwise(0)


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", whole_rows: bool = False) -> DataFrame:
    """``doc_id``, ``text``, its ``lines``, and counts over the whole text.

    ``n_words``; ``word_chars``: code points in words; ``n_symbols``; ``n_dup_lines``: lines with a word that
    equal an earlier one; ``n_repeat_words``: words in runs of eight words found twice or more.
    """
    row = ["row"] if whole_rows else []
    texts = id_and_text(docs, id_col, text_col, whole_rows).select(
        *row, "doc_id", "text", F.array_remove(F.split("text", f"[{BLANKS}]+"), "").alias("words"), F.split("text", "\n").alias("lines")
    )
    positions = F.when(F.size("words") >= RUN, F.sequence(F.lit(0), F.size("words") - RUN)).otherwise(F.array().cast("array<int>"))
    runs = F.transform(positions, lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(RUN))))
    return texts.select(*row, "doc_id", "text", "words", "lines", runs.alias("runs"), _filled(F.col("lines")).alias("filled")).select(
        *row, "doc_id", "text", "lines",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.size("filled") - F.size(F.array_distinct("filled"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words"), F.col("runs")).cast("long").alias("n_repeat_words"),
    )


def _judged(docs: DataFrame, min_kept_share: float, id_col: str, text_col: str, whole_rows: bool) -> DataFrame:
    """Statistics with ``cleaned``, ``kept_share``, ``base_failed`` and ``kept``."""
    counted = text_statistics(docs, id_col, text_col, whole_rows).withColumn("passing", passing_lines(F.col("lines")))
    base_failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT)
    cleaned = F.array_join("passing", "\n")
    size = lambda lines: F.length(F.array_join(_filled(F.col(lines)), "\n"))
    share = size("passing") / F.greatest(size("lines"), F.lit(1))
    return counted.withColumns(
        {"cleaned": cleaned, "kept_share": F.round(share, 4), "base_failed": base_failed, "kept": ~base_failed & (share >= min_kept_share)}
    )


def clean_lines(docs: DataFrame, min_kept_share: float = MIN_KEPT_SHARE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The statistics of every document, its text without failing lines, and whether to keep it.

    ``cleaned`` is the text of the lines that pass; ``kept_share`` the share of characters in them,
    blank lines aside;
    ``base_failed``: fewer than 20 words, or over 30 % of the words in repeated runs; ``kept``: not failed and at
    least ``min_kept_share`` of the text left. A null or empty text has counts of 0 and is not kept. A null
    document id stays null and repeated rows are judged each. Other columns play no part. Nothing is shuffled.
    """
    return _judged(docs, min_kept_share, id_col, text_col, whole_rows=False).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "kept_share", "cleaned"
    )


def keep_clean_documents(docs: DataFrame, min_kept_share: float = MIN_KEPT_SHARE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows and columns of the documents worth keeping, with the failing lines taken out of their texts.

    Documents with a null or empty text go. Rows with a null id, and repeated rows, are judged each.
    """
    kept = keep_where(_judged(docs, min_kept_share, id_col, text_col, whole_rows=True), F.col("kept"))
    return kept.select(*with_text("row", docs.columns, F.col("cleaned"), text_col))
