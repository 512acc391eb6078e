"""Surrogates for personal data.

Detected entities are replaced by others of the same kind: a letter stays a
letter of its script, case and sound (vowel or consonant), a digit a digit,
punctuation stays, and what makes the value valid (address ranges, check
digits) holds again. Names keep their title and last letter, which carry the
gender.

The replacement is a keyed permutation of all values of one format. Equal
entities therefore get equal surrogates in every document, different ones get
different ones, and no value is its own surrogate. Nothing has to be stored
or joined, and every machine comes to the same result from the key.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitlake.llm import text_arrays as ta

_ROUNDS = 6
_VOWELS, _CONSONANTS = "aeiou", "bcdfghjklmnprstvwz"
# Letters that may stand for each other.
_ALPHABETS = [
    "0123456789", _VOWELS, _CONSONANTS, "qxy", "àâäéèêëíîïóôöúùûü", "çñ",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ",
]
_ALPHABETS += [a.upper() for a in _ALPHABETS[1:]]
_ALPHABETS += ["".join(map(chr, range(0x4E00, 0x9FA6))), "".join(map(chr, range(0x3042, 0x3094))), "".join(map(chr, range(0xAC00, 0xD7A4)))]
_ALPHABETS += ["".join(map(chr, range(zero, zero + 10))) for zero in (0x660, 0x6F0, 0x966, 0xFF10)]  # Arabic, Persian, Devanagari, wide digits
_ALPHABET_OF = {c: a for a in _ALPHABETS for c in a}
_HEX = "0123456789abcdef"

_GAP = r"[^\w\n(+]{0,6}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_CAPITAL = r"[^\W\d_a-zà-ÿа-яα-ω]"
# A name, or initials before one.
_NAME = rf"(?:(?:{_CAPITAL}\.)+(?= {_CAPITAL})|(?:(?:[dl]|[ae]l)['’-])?{_CAPITAL}[^\W\d_]*(?:['’-][^\W\d_]+)*)"
# Small words between the parts of a name. Some follow others only, as they are also articles before nouns.
_PARTICLES = r"(?:(?:(?:van|von|vom)(?: (?:de[nr]?|het|'t))?|de(?: l[ao]s?)?|del|della|dei|di|da|dos?|du|te[nr]|bint?|ibn|af|av|y) )*"
_TITLES = (
    "Mr|Mrs|Ms|Miss|Mister|Sir|Madam|Dr|Prof|Herr|Frau|Monsieur|Madame|Mademoiselle|Mme|Mlle|Señora|Señorita|Señor|Sra|Srta|Sr|"
    "Doña|Don|Господин|Госпожа|Κύριος|Κυρία"
)
# In order: where two kinds could start at one place, the first is tried first.
_PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "secret": r"(?<![^\W_])(?:[0-9a-f]{32,}|[0-9A-F]{32,}|AKIA[0-9A-Z]{16}|(?:sk|ghp|xox[bp])[-_][\w-]{16,})(?![^\W_])",
    "ip": rf"(?<![\w.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\w|\.\d)",
    "phone": (
        rf"\+(?=(?:[^\w\n+]{{0,8}}\d){{7}})\d{{1,3}}{_GAP}(?:\(0\){_GAP})?\(?\d{{1,4}}\)?{_GAP}\d{{1,4}}"
        r"(?:[ .-]?\d{2,4}|[ .-]\d(?=[ .-]\d)|-\d){1,3}(?:[ .-]\d\d(?!\d)){0,2}(?!\d)"
        r"|\(\d{3}\)[ .-]?\d{3}[ .-]\d{4}(?!\d)|(?<![\w-])(?:\d{3}[.-])?\d{3}[.-]\d{4}(?![\w-]*\d)"
    ),
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "card": r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-]*\d)",
    "national_id": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]*\d)",
    "name": rf"(?<!\w)(?:{_TITLES})(?!\w)\.?(?: (?:Dr|Prof)(?!\w)\.?)* "
    rf"(?P<name_parts>{_PARTICLES}{_NAME}(?: {_PARTICLES}(?!(?:{_TITLES})(?!\w)){_NAME})*)",
}
# Every entity holds one of these; most texts hold none, and are passed over at the speed of Arrow's scanner. Its \w and \d
# know ASCII alone, those above all letters and digits.
_HINT = (
    r"@|\p{Nd}(?:[^\p{Nd}\n]{0,8}\p{Nd}){6}|\p{Nd}\.\p{Nd}{1,3}\.\p{Nd}{1,3}\.\p{Nd}|[A-Z]{2}\p{Nd}{2} ?[A-Z0-9]{4}|[0-9a-fA-F]{32}"
    rf"|AKIA|sk[-_]|ghp[-_]|xox|(?:{_TITLES})\.? "
)
_ENTITY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in _PATTERNS.items()))
# First digits of card numbers by length. Sixteen digits count as a card whatever they start with.
_ISSUERS = {13: "4", 14: r"3[0689]", 15: r"3[47]", 16: "", 17: r"5[0678]|6", 18: r"5[0678]|6", 19: r"4|5[0678]|6"}
# Words before a range of numbers, and words after "Sr" that make it "senior".
_RANGE = re.compile(r"(?<!\w)(?:pages?|pp?\.?|lines?|from|between|nos?\.?|years?|Seiten?|S\.|páginas?) ?$", re.IGNORECASE)
_ROLES = (
    "Account|Analyst|Architect|Associate|Business|Consultant|Data|Designer|Developer|Director|Engineer|Executive|Lead|Manager|"
    "Marketing|Operations|Product|Program|Project|Research|Sales|Scientist|Security|Software|Staff|Systems|Technical|Vice"
)
_SENIOR = re.compile(rf"Sr\.? (?:{_ROLES})(?!\w)")


def _turned(places: list[int], sizes: list[int], key: bytes, back: bool) -> list[int]:
    """Add to each half of ``places`` what a keyed hash makes of the other."""
    places, half = list(places), (len(places) + 1) // 2
    for turn in range(_ROUNDS)[:: -1 if back else 1]:
        own, other = (range(half), range(half, len(places)))[:: -1 if turn % 2 else 1]
        told = ",".join(str(places[k]) for k in other)
        noise = hashlib.shake_128(key + b"%d:%d:" % (turn, len(places)) + told.encode()).digest(4 * len(own))
        for n, k in enumerate(own):
            step = int.from_bytes(noise[4 * n : 4 * n + 4], "big")
            places[k] = (places[k] + (-step if back else step)) % sizes[k]
    return places


def _next(places: list[int], sizes: list[int], key: bytes) -> list[int]:
    """The successor on a keyed cycle through all values, which is never the
    value itself."""
    places = _turned(places, sizes, key, back=False)
    for k, size in enumerate(sizes):
        places[k] = (places[k] + 1) % size
        if places[k]:
            break
    return _turned(places, sizes, key, back=True)


def _respelled(value: str, key: bytes, fixed: Callable[[int], bool] = lambda k: False, hexadecimal: bool = False) -> str:
    spots, alphabets = [], []
    for k, sign in enumerate(value):
        alphabet = _HEX if hexadecimal else _ALPHABET_OF.get(sign)
        if alphabet and not fixed(k):
            spots.append(k)
            alphabets.append(alphabet)
    if not spots:
        return value
    found = _next([a.index(value[k]) for k, a in zip(spots, alphabets, strict=True)], [len(a) for a in alphabets], key)
    signs = list(value)
    for k, alphabet, place in zip(spots, alphabets, found, strict=True):
        signs[k] = alphabet[place]
    return "".join(signs)


def luhn(value: str) -> bool:
    digits = [int(c) for c in value if c.isdigit()][::-1]
    return sum(digits[::2]) % 10 == -sum(sum(divmod(2 * d, 10)) for d in digits[1::2]) % 10


def iban(value: str) -> bool:
    value = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def plausible(kind: str, value: str, before: str = "") -> bool:
    """Whether ``value``, which has the shape of ``kind`` and follows ``before``,
    is one: not a range of numbers, a time stamp, a book number or a job title."""
    digits = "".join(c for c in value if c.isdigit())
    if kind == "card":
        return re.match(_ISSUERS[len(digits)], digits) is not None and (len(digits) == 16 or luhn(digits))
    if kind == "phone" and len(digits) == 7 and value[0] != "+":
        return not (digits[2] == digits[6] == "0" or _RANGE.search(before))
    return kind != "name" or not _SENIOR.match(value)


def surrogate(kind: str, value: str, key: bytes) -> str:
    """The replacement of ``value``. A candidate that is valid where the
    value is not, or the other way round, is replaced again."""
    key = hashlib.blake2b(kind.encode(), key=key[:64]).digest()
    if kind == "ip":
        return ".".join(map(str, _next([int(n) for n in value.split(".")], [256] * 4, key)))
    if kind == "secret" and not value.lower().strip(_HEX):
        found = _respelled(value.lower(), key, hexadecimal=True)
        return found.upper() if value.isupper() else found
    if kind == "email":
        last = value.rindex(".")  # the top-level domain stays
        return _respelled(value, key, lambda k: k > last)
    if kind == "phone" and value[0] == "+":
        country = re.match(r"\+\d+", value).end()
        return _respelled(value, key, lambda k: k < country)
    if kind == "name":
        return _respelled(value, key, lambda k: k == len(value) - 1 and len(value) > 2)
    valid = {"card": luhn, "iban": iban}.get(kind, bool)
    kept = 2 if kind in ("card", "iban") else 0  # the issuer, the country
    found = _respelled(value, key, lambda k: k < kept)
    while valid(found) != valid(value):
        found = _respelled(found, key, lambda k: k < kept)
    return found


def replaced(text: str, key: bytes) -> tuple[str, int]:
    """``text`` with surrogates, and how many entities it had. A name that
    occurs with a title is also replaced where it stands alone, in capitals or
    not, but not where it is a word in lower case."""
    names: set[str] = set()
    count = 0

    def swap(found: re.Match) -> str:
        nonlocal count
        kind = found.lastgroup if found.lastgroup != "name_parts" else "name"
        value = found[0]
        if not plausible(kind, value, text[max(found.start() - 12, 0) : found.start()]):
            return value
        count += 1
        if kind != "name":
            return surrogate(kind, value, key)
        parts = found["name_parts"].split(" ")
        names.update(p for p in parts if not p.islower() and p[-1] != ".")
        return value[: found.start("name_parts") - found.start()] + " ".join(p if p.islower() else surrogate(kind, p, key) for p in parts)

    out = _ENTITY.sub(swap, text)
    if names:
        # From the original again, so that no surrogate is replaced twice.
        count, known = 0, "|".join(sorted(map(re.escape, names), key=len, reverse=True))

        def again(found: re.Match) -> str:
            nonlocal count
            if found["known"] is None:
                return swap(found)
            if found["known"].islower():
                return found["known"]
            count += 1
            return surrogate("name", found["known"], key)

        out = re.sub(rf"{_ENTITY.pattern}|(?<!\w)(?P<known>(?i:{known}))(?!\w)", again, text)
    return out, count


def with_surrogates(docs: DataFrame, key: str | None) -> DataFrame:
    """``docs`` (text and any other columns) with personal data in text
    replaced, and n_entities, the number of replacements.

    Found are e-mail addresses, phone, card, account and national numbers,
    network addresses, access tokens, and names after a title. The key is
    needed: whoever knows it can undo the replacement. Null texts stay null. Letters outside Latin, Greek, Cyrillic, Han, Hiragana and Hangul
    stay as they are."""
    if not key:
        raise ValueError("surrogates need a secret key")
    secret = key.encode()
    names = [*[c for c in docs.columns if c != "n_entities"], "n_entities"]
    at = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.released(batches):
            texts, counts = batch.column(at), np.zeros(len(batch), np.int64)
            marked = np.flatnonzero(pc.match_substring_regex(texts.fill_null(""), _HINT).to_numpy(zero_copy_only=False))
            new = []
            for k in marked:
                text, counts[k] = replaced(texts[k].as_py(), secret)
                new.append(text)
            mask = np.zeros(len(batch), bool)
            mask[marked] = True
            columns = batch.columns
            columns[at] = pc.replace_with_mask(texts, pa.array(mask), pa.array(new, texts.type))
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts)], names)

    rows = docs.select(*names[:-1]).withColumn("text", F.col("text").cast("string"))
    return rows.mapInArrow(run, T.StructType([*rows.schema, T.StructField("n_entities", T.LongType())]))
