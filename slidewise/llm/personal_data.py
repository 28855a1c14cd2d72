"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

Everything is a column expression over the whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slidewise.llm.spans import match_spans

# The patterns never step back over a run of characters, so that long runs take linear time: a match starts at the
# start of a run (or where the last match ended) and possessive quantifiers keep what they took.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# The length of an account number by its country, so that a match ends where the number does.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
_COUNTRIES = "|".join(IBAN_LENGTHS.values()).replace(" ", "|")
IBAN = r"(?<![A-Za-z0-9])(?:%s|(?!%s)[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30})(?![A-Za-z0-9])" % ("|".join(
    r"(?:%s)[0-9]{2}(?:\x20?[A-Z0-9]){%d}" % (codes.replace(" ", "|"), length - 4) for length, codes in IBAN_LENGTHS.items()),
    _COUNTRIES)
# Numbers that are personal only where the words before them say so.
LOCAL_PHONE = r"(?<![0-9+().-])(?<![0-9+] )(?:\([0-9]{2,5}\) ?|0[0-9]{1,4}[ /-]|[0-9]{3}-)[0-9]{3,4}[ -]?[0-9]{3,5}(?![0-9.-])"
ID_NUMBER = r"(?<![0-9A-Za-z-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{1,2}[0-9]{6,8}[A-Z]?)(?![0-9A-Za-z-])"
CONTEXT_CHARS = 40


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, -at, F.lit(1)).cast("int")
        twice = 2 * digit
        return total + F.when(at % 2 == 1, digit).when(twice > 9, twice - 9).otherwise(twice)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def mod_97(value: Column) -> Column:
    """Whether an account number has valid ISO 7064 check digits (the first four characters count last)."""
    plain = F.regexp_replace(value, " ", "")
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def add(rest: Column, sign: Column) -> Column:
        number = F.when(sign.between("0", "9"), F.ascii(sign) - 48).otherwise(F.ascii(sign) - 55)
        return (rest * F.when(number > 9, 100).otherwise(10) + number) % 97
    return F.aggregate(F.split(turned, ""), F.lit(0), add) == 1


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    guard: str  # a cheap test that every text with a match passes
    words: str  # neighbouring words that make a finding likelier
    confidence: float  # score without such a word

    def confirmed(self, value: Column) -> Column:
        digits = _digits(value)
        if self.name == "ip":
            return F.forall(F.split(value, r"\."), lambda part: F.coalesce(
                F.regexp_replace(part, "^0+(?=[0-9])", "").try_cast("int") <= 255, F.lit(False)))
        if self.name == "card":
            return F.length(digits).between(13, 19) & luhn(digits)
        if self.name == "phone":
            return F.length(digits).between(9, 15)
        return mod_97(value) if self.name == "iban" else F.lit(True)


LEAST_SCORE = 0.5
# In the order in which findings are listed. One of its words shortly before it adds 0.3 to a finding's score, so those
# words decide about kinds that start below LEAST_SCORE; patterns and checksums alone confirm the others.
KINDS = (
    Kind("email", EMAIL, "@", r"\b((e-?)?mail|contact|write)", 0.7),
    Kind("ip", IP, r"[0-9]\.[0-9]", r"\b(address|host|server|login)", 0.7),
    Kind("card", CARD, "[0-9]", r"\b(card|visa|credit|payment|karte|carte|tarjeta)", 0.7),
    Kind("phone", PHONE, r"\+[0-9]", r"\b(phone|tel|call|mobile|fax)", 0.7),
    Kind("iban", IBAN, "[A-Z]{2}[0-9]{2}", r"\b(iban|account|bank|konto|compte|cuenta)", 0.7),
    Kind("local_phone", LOCAL_PHONE, "[0-9]{3}",
         r"\b(phone|tel|telephone|call( me)?|mobile|cell|fax|telefon|handy|téléphone|teléfono)\b", 0.4),
    Kind("id_number", ID_NUMBER, "[0-9]{4}",
         r"\b(social security|ssn|passport|identity card|driving licen[cs]e|ausweis|passeport|pasaporte|dni)\b", 0.4),
)


def _findings(text: Column, order: int, kind: Kind) -> Column:
    def describe(span: Column) -> Column:
        first = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
        before = F.lower(F.substring(text, (first + 1).cast("int"), (span["start"] - first).cast("int")))
        return F.struct(F.lit(order).alias("order"), span["start"].alias("start"), span["end"].alias("end"),
                        F.lit(kind.name).alias("kind"), span["value"].alias("value"),
                        F.when(before.rlike(kind.words), kind.confidence + 0.3).otherwise(kind.confidence).alias("score"))

    spans = F.when(text.rlike(kind.guard), match_spans(text, kind.pattern))
    found = F.transform(F.filter(spans, lambda span: kind.confirmed(span["value"])), describe)
    return F.filter(found, lambda finding: finding["score"] >= LEAST_SCORE)


def personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id, findings`` for every row; findings are listed by kind (``KINDS``), then by position.

    A finding has ``order, start, end, kind, value, score``; positions are code
    points of the text, the end exclusive. A null or empty text has no
    findings. Repeated rows and rows without a doc_id keep their rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select(documents["doc_id"].cast("long").alias("doc_id"), documents["text"].cast("string").alias("text"))
    none = F.array().cast("array<struct<order:int,start:bigint,end:bigint,kind:string,value:string,score:double>>")
    return rows.select("doc_id", F.concat(*[F.coalesce(_findings(text, i, kind), none)
                                            for i, kind in enumerate(KINDS)]).alias("findings"))
