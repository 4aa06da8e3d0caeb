"""Personal data replaced by surrogates of the same kind and form.

Every surrogate is a keyed permutation of the values of its form: digits stay
digits, letters stay letters of their script and case, a card number stays as
valid as it was, a given name stays one of its gender. A permutation gives equal
values equal surrogates and different values different ones, in all documents,
with nothing to look up or to exchange between tasks; values that would leave
their form are permuted again until they are back in it, which keeps that true.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from secrets import token_hex

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from basketry.llm import tables

#: Given names by gender, in Latin, Cyrillic and Greek script.
GIVEN_NAMES = [
    "Anna Maria Emma Laura Julia Sofia Clara Alice Marie Carmen Lucia Helena Sarah Nina Elena Mary Linda Susan Karen Ingrid".split(),
    "Paul Peter Thomas Martin Daniel Lucas David Carlos Pierre Hans Jean Miguel John James Robert Michael Felix Oscar Victor Louis".split(),
    "Анна Мария Елена Ольга Татьяна Наталья Ирина Светлана".split(),
    "Иван Пётр Алексей Дмитрий Сергей Андрей Николай Михаил".split(),
    "Μαρία Ελένη Κατερίνα Σοφία Άννα Ιωάννα".split(),
    "Γιώργος Γιάννης Νίκος Κώστας Δημήτρης Παναγιώτης".split(),
]
#: Letters that replace each other.
ALPHABETS = [
    "0123456789", "aeiouy", "bcdfghjklmnpqrstvwxz", "AEIOUY", "BCDFGHJKLMNPQRSTVWXZ", "áàâäéèêëíìîïóòôöúùûü", "ÁÀÂÄÉÈÊËÍÌÎÏÓÒÔÖÚÙÛÜ",
    "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "АЕЁИОУЫЭЮЯ", "БВГДЖЗЙКЛМНПРСТФХЦЧШЩ", "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
]
#: Country codes of two digits; 1 and 7 stand alone and all others have three.
TWO_DIGITS = set("20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98".split())
CLASS_OF = {letter: alphabet for alphabet in ALPHABETS for letter in alphabet}
LIST_OF = {name: names for names in GIVEN_NAMES for name in names}

EMAIL = r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)"
ACCOUNT = r"\b[A-Z]{2}\d{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?\b"
CARD = r"(?<![\w.-])\d(?:[\x20-]?\d){12,18}(?![\w-])"
SOCIAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
#: Groups of three or four digits; numbers with a country code; and, from a leading 0, pairs of digits or an undivided local number.
PHONE = "|".join([
    r"(?<!\w)(?:\+\d{1,3}[\x20.-]?)?(?:\(\d{2,4}\)[\x20.-]?|\d{2,4}[\x20.-])\d{3,4}(?:[\x20.-]\d{2,4}){1,3}(?![\w-])",
    r"(?<!\w)\+\d{7,15}(?!\w)",
    r"(?<!\w)(?=\+(?:[\x20()./-]{0,3}\d){7})\+\d{1,3}[\x20./-]?(?:\(\d{1,5}\)|\d{1,5})(?:[\x20./-]?\d{2,10}){1,5}(?![\w-])",
    r"(?<![\w.-])0\d(?:[\x20.-]?\d{2}){4}(?![\w-])",
    r"(?<![\w.-])(?:\(0\d{1,4}\)[\x20./-]?|0\d{1,4}[\x20./-])\d{5,9}(?![\w-])",
])
TITLE = r"(?:Mrs?|Ms|Dr|Prof|Herr|Frau|Mme|Monsieur|Madame|Señora?|Sra?|Госпожа|Господин|Κυρία|Κύριος)\b\.?"
NAME = r"[A-ZÀ-ÞΑ-ΩΆ-ΏА-ЯЁ][^\W\d_]+"
PERSON = rf"\b{TITLE}\x20(?P<name>{NAME}(?:[\x20-]{NAME}){{0,2}})"
#: Without a title, a listed given name and what follows it.
UNTITLED = rf"\b(?=[A-ZΑ-ΩΆ-ΏА-Я])(?P<name>(?:{'|'.join(LIST_OF)})(?:[\x20-]{NAME}){{1,2}})"
WITH_DIGITS = re.compile("|".join(f"(?P<{k}>{p})" for k, p in [("ip", ADDRESS), ("iban", ACCOUNT), ("card", CARD), ("ssn", SOCIAL), ("phone", PHONE)]))
#: Digits with little between them, where alone the patterns above can match.
DIGITS = re.compile(r"[0-9](?:[^0-9]{0,6}[0-9])+")
EMAILS, PERSONS, UNTITLED_PERSONS = re.compile(EMAIL), re.compile(PERSON), re.compile(UNTITLED)
WORD = re.compile(r"[^\W\d_]+")
#: Names that are also months, where the words around them speak of a date.
MONTH = re.compile(
    r"(?:\b\d{1,2}\.?\x20|\b(?:in|since|until|by|early|late|last|next|every|im|seit|bis|en|de|desde)\x20)(?:April|May|June|August|Mai|Juni|Avril|Abril)\b"
    r"|\b(?:April|May|June|August|Mai|Juni|Avril|Abril)(?=\x20\d)"
)


def permuted(value: int, size: int, key: bytes, back: bool = False) -> int:
    """A keyed permutation of 0 .. size - 1, or the way back.

    Eight Feistel rounds permute a power of four; values outside the range are
    permuted again.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    width, mask = (half + 7) // 8, (1 << half) - 1

    def mixed(turn: int, part: int) -> int:
        digest = hashlib.blake2b(bytes([turn, half % 256]) + part.to_bytes(width, "little"), key=key, digest_size=min(64, width + 8))
        return int.from_bytes(digest.digest(), "little") & mask

    while True:
        left, right = value >> half, value & mask
        for turn in range(7, -1, -1) if back else range(8):
            left, right = (right ^ mixed(turn, left), left) if back else (right, left ^ mixed(turn, right))
        value = left << half | right
        if value < size:
            return value


def following(value: int, size: int, key: bytes, fits: Callable[[int], bool] = lambda v: True) -> int:
    """The next value that ``fits`` in a keyed circle of 0 .. size - 1.

    Different values have different successors, and none is its own unless no
    other fits.
    """
    at = permuted(value, size, key)
    while True:
        at = (at + 1) % size
        found = permuted(at, size, key, back=True)
        if found == value or fits(found):
            return found


@lru_cache(1000)
def other_names(names: tuple[str, ...], key: bytes) -> dict[str, str]:
    """For each name the next one in a keyed circle, so that none stands for itself."""
    circle = sorted(names, key=lambda name: permuted(names.index(name), len(names), key))
    return dict(zip(circle, circle[1:] + circle[:1]))


def same_form(text: str, key: bytes, fits: Callable[[str], bool] = lambda t: True) -> str:
    """Another text with the same kind of letter or digit at every place; other characters stay."""
    classes = [CLASS_OF.get(c, c) for c in text]
    value, size = 0, 1
    for c, letters in zip(text, classes):
        value, size = value * len(letters) + letters.index(c), size * len(letters)

    def written(number: int) -> str:
        out = []
        for letters in reversed(classes):
            number, digit = divmod(number, len(letters))
            out.append(letters[digit])
        return "".join(reversed(out))

    form = hashlib.blake2b("".join(letters[0] for letters in classes).encode(), key=key).digest()
    return written(following(value, size, form, lambda v: fits(written(v))))


def checksum_holds(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def surrogate(kind: str, value: str, key: bytes) -> str:
    """The surrogate of one value, which differs from it.

    Numbers depend on their digits only, whatever stands between these, and names
    on their letters, whatever their case.
    """
    key = hashlib.blake2b(kind.encode(), key=key).digest()
    if kind == "email":
        return same_form(value.lower(), key) + ".example"
    if kind == "name":
        parts = []
        for part in re.split(r"([\x20-])", value):
            plain = part.capitalize()
            names = LIST_OF.get(plain)
            if names:
                new = other_names(tuple(names), key)[plain]
            else:
                # The ending often tells the gender, so it stays where there is enough before it.
                kept = plain[-1:].lower() if len(part) > 3 else ""
                new = same_form(plain.lower()[: len(part) - len(kept)], key, lambda t, end=kept: (t + end).capitalize() not in LIST_OF) + kept
                new = "".join(n.upper() if old.isupper() and len(n.upper()) == 1 else n for n, old in zip(new, part))
            parts.append(new.upper() if part.isupper() and len(part) > 1 else new)
        return "".join(parts)
    if kind == "ip":
        number = int.from_bytes(bytes(map(int, value.split("."))), "big")
        return ".".join(map(str, permuted(number, 2**32, key).to_bytes(4, "big")))
    if kind == "iban":
        return value[:2] + same_form(value[2:], key)
    digits = re.sub(r"\D", "", value)
    # The first digit tells a card's issuer or a phone number's country.
    if kind == "card":
        valid = checksum_holds(digits)
        new = digits[0] + same_form(digits[1:], key, lambda t: checksum_holds(digits[0] + t) == valid)
    elif value.startswith("+"):
        country = 1 if digits[0] in "17" else 2 if digits[:2] in TWO_DIGITS else 3
        new = digits[:country] + same_form(digits[country:], key)
    else:
        new = same_form(digits, key)
    replacements = iter(new)
    return re.sub(r"\d", lambda _: next(replacements), value)


def find(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of the personal data in a text, in order and without overlaps.

    A person found once, after a title or by a listed given name, is found
    wherever the text has a part of the name as a word.
    """
    found = []
    for near in DIGITS.finditer(text):
        if near.end() - near.start() > 6:
            within = WITH_DIGITS.finditer(text, max(0, near.start() - 5), near.end() + 8)
            found += [(*m.span(), m.lastgroup) for m in within]
    people = [m.span("name") for pattern in (PERSONS, UNTITLED_PERSONS) for m in pattern.finditer(text)]
    if people:
        parts = {part for start, end in people for part in WORD.findall(text[start:end])}
        dates = {m.end() for m in MONTH.finditer(text)}
        parts = {part.casefold() for part in parts}
        people += [m.span() for m in WORD.finditer(text) if m[0][0].isupper() and m[0].casefold() in parts and m.end() not in dates]
    found += [(start, end, "name") for start, end in people]
    if "@" in text:
        found += [(*m.span(), "email") for m in EMAILS.finditer(text)]
    found.sort(key=lambda f: (f[0], -f[1]))
    apart, end = [], 0
    for span in found:
        if span[0] >= end:
            apart.append(span)
            end = span[1]
    return apart


def replace(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Put surrogates for the personal data in ``text`` and list what was replaced.

    ``replaced`` has kind, start and end in code points of the old text. Null
    texts stay null with an empty list. Other columns pass through, except an
    older ``replaced``. Who knows ``key`` can undo the replacement: keep it apart
    from the corpus, or forget it.
    """
    docs = docs.drop("replaced")
    place = docs.columns.index(text)
    secret = hashlib.blake2b(key.encode()).digest()
    entry = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 1000):
                batch = whole.slice(first, 1000)
                texts, lists = [], []
                for value in batch.column(place).to_pylist():
                    spans = find(value) if value else []
                    parts, at = [], 0
                    for start, end, kind in spans:
                        parts += [value[at:start], surrogate(kind, value[start:end], secret)]
                        at = end
                    texts.append("".join([*parts, value[at:]]) if spans else value)
                    lists.append([{"kind": kind, "start": start, "end": end} for start, end, kind in spans])
                columns = [*batch.columns, pa.array(lists, pa.list_(entry))]
                columns[place] = pa.array(texts, pa.string())
                yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "replaced"])

    return docs.mapInArrow(run, tables.extended(docs, "replaced array<struct<kind string, start int, end int>>"))


def surrogate_documents(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Documents with surrogates for the personal data in them, under a new key that nobody keeps unless one is given."""
    return replace(tables.read(spark, folder, "documents").select("doc_id", "text"), key or token_hex(32))
