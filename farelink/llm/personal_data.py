"""Personal data in texts, found with built-in Spark expressions alone.

Regular expressions propose spans, checks confirm them (Luhn for payment cards, mod 97 for bank accounts,
ranges for addresses), and words near a span raise or lower its score.

Positions come from one pass of each pattern: every match is set between marks, and splitting at the marks
gives the matches (every second piece) with the text between them. The lengths of the pieces before a match are
its start, in code points. The patterns use possessive groups and start only where a match can begin, so that
neither the stack nor the time grows out of hand on very long runs of digits or letters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelink.llm.batches import id_and_text

MARK, STAND_IN = "\u0001", "\u0002"
NEARBY = 40
BLOCK = 256


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def luhn(digits: Column) -> Column:
    """Whether a text of digits passes the Luhn check: every second digit from the right counts twice."""
    last = F.length(digits)
    values = F.transform(F.sequence(F.lit(0), last - 1), lambda i: (F.substr(digits, last - i, F.lit(1)).cast("int")) * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v - F.when(v > 9, 9).otherwise(0)) % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an account number passes ISO 7064: country and check digits moved behind, letters as 10 to 35."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))
    codes = F.transform(F.sequence(F.lit(1), F.length(moved)), lambda i: F.ascii(F.substr(moved, i, F.lit(1))))
    rest = F.aggregate(codes, F.lit(0), lambda r, c: F.when(c >= 65, (r * 100 + c - 55) % 97).otherwise((r * 10 + c - 48) % 97))
    return F.length(plain).between(15, 34) & (rest == 1)


def _octets(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda p: (F.length(F.ltrim(p, F.lit("0"))) <= 3) & (F.right(p, F.lit(3)).cast("int") <= 255))


@dataclass(frozen=True)
class Kind:
    """One kind of data: its pattern, the check of a match, and how context moves the score.

    ``least`` is the score below which a match is dropped; the kinds with 0 keep every confirmed match.
    """

    name: str
    pattern: str
    confirmed: object
    score: float
    raised_by: str
    lowered_by: str = "(?!)"
    least: float = 0.0


#: Length of a bank account number (IBAN) by country.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """An account number as long as its country code prescribes, so that words or numbers behind it play no part."""
    by_length = (rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}+" for n, codes in ACCOUNT_LENGTHS.items())
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(by_length)})(?![A-Za-z0-9])"


EMAIL_SIGN = "[A-Za-z0-9._%+-]"
KINDS = (
    Kind("email", rf"(?:\G|(?<!{EMAIL_SIGN})){EMAIL_SIGN}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.8, "mail|contact|write to", "noreply|no-reply"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _octets, 0.6, r"\bip\b|address|host|server", "version|release|section"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){12,}+", lambda m: F.length(_digits(m)).between(13, 19) & luhn(_digits(m)),
         0.7, "card|visa|master|credit|debit|payment", "order|serial|tracking"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(9, 15), 0.7, "phone|tel|call|mobile|fax|whatsapp"),
    Kind("account", _account_pattern(), mod_97, 0.8, "iban|account|bank|konto|compte|cuenta"),
    Kind("tax_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda m: ~m.rlike("^(000|666|9)|-00-|-0000$"), 0.3, "ssn|social security|tax", least=0.5),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _spans(kind: Kind, pieces: Column) -> Column:
    """Confirmed matches among ``pieces`` as (kind, start, end, score)."""
    piece = lambda i: F.get(pieces, i)
    inside = F.filter(F.sequence(F.lit(0), F.size(pieces) - 1), lambda i: (i % 2 == 1) & kind.confirmed(piece(i)))
    # lengths are summed by block, so that the start of a late match takes few additions
    total = lambda first, n: F.aggregate(F.slice(pieces, first + 1, n), F.lit(0), lambda t, p: t + F.length(p))
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(pieces) / BLOCK).cast("int")), lambda b: total(b * BLOCK, F.lit(BLOCK)))

    def span(i: Column, sums: Column) -> Column:
        block = F.floor(i / BLOCK).cast("int")
        start = F.aggregate(F.slice(sums, F.lit(1), block), F.lit(0), lambda t, n: t + n) + total(block * BLOCK, i % BLOCK)
        near = F.lower(F.concat(F.right(piece(i - 1), F.lit(NEARBY)), F.lit(" "), F.left(piece(i + 1), F.lit(NEARBY))))
        score = F.lit(kind.score) + F.when(near.rlike(kind.raised_by), 0.2).otherwise(0.0) - F.when(near.rlike(kind.lowered_by), 0.3).otherwise(0.0)
        return F.struct(
            F.lit(kind.name).alias("kind"), start.alias("start"), (start + F.length(piece(i))).alias("end"), F.round(score, 2).alias("score")
        )

    found = F.flatten(F.transform(F.array(blocks), lambda sums: F.transform(inside, lambda i: span(i, sums))))
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    return F.when(F.size(pieces) > 1, F.filter(found, lambda s: s["score"] >= kind.least)).otherwise(empty)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``findings`` (kind, start, end in code points, score from 0 to 1), by kind and start.

    A null or empty text has no findings, a null document id stays null and repeated rows are scanned each.
    Other columns play no part. Nothing is shuffled.
    """
    texts = id_and_text(docs, id_col, text_col).withColumn("text", F.replace("text", F.lit(MARK), F.lit(STAND_IN)))
    pieces = texts.select("doc_id", *(F.split(F.regexp_replace("text", k.pattern, f"{MARK}$0{MARK}"), MARK).alias(k.name) for k in KINDS))
    return pieces.select("doc_id", F.concat(*(_spans(k, F.col(k.name)) for k in KINDS)).alias("findings"))
