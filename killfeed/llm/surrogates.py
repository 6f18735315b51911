"""Private data in texts, replaced by keyed surrogates of the same kind and format.

A surrogate comes from a keyed permutation of all values of the same format: each digit becomes
a digit, each letter a letter of the same script, case and sound, and an address octet
an octet. A permutation never maps two values to one, so distinct people stay distinct, and the
same value gets the same surrogate in every document, without a shared table. Names change word by
word: listed given names within lists of their gender and script, all other words among words that
are not listed, so that two names never meet. Check digits, issuer digits, titles, particles such as "von"
and top-level domains keep their meaning.
"""

from __future__ import annotations

import hashlib
import re
import secrets
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from killfeed.sources.tables import read_table

KEY_CONF = "spark.killfeed.surrogateKey"

#: Letters that can stand for each other: vowels and consonants of each script and case.
SOUNDS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóúàèìòùâêîôûäëïöü", "çñßš", "аеиоуыэюя",
          "бвгдзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ"]
CLASSES = ["0123456789", *SOUNDS, *(s.upper() for s in SOUNDS if len(s.upper()) == len(s))]
CLASS = {letter: members for members in CLASSES for letter in members}

#: Given names by gender and script; a name changes into another of its list.
GIVEN = [
    ["James", "John", "Robert", "Michael", "William", "David", "Richard", "Thomas", "Daniel", "Peter",
     "Hans", "Karl", "Pierre", "Jean", "Carlos", "Juan", "Pedro", "Ahmed", "Omar", "Paul"],
    ["Mary", "Anna", "Linda", "Susan", "Sarah", "Karen", "Laura", "Emma", "Julia", "Marie",
     "Claire", "Maria", "Carmen", "Lucia", "Elena", "Sofia", "Ingrid", "Greta", "Fatima", "Alice"],
    ["Иван", "Пётр", "Сергей", "Алексей", "Дмитрий", "Николай", "Андрей", "Михаил"],
    ["Анна", "Мария", "Елена", "Ольга", "Наталья", "Татьяна", "Ирина", "Светлана"],
]
LISTED = {name: names for names in GIVEN for name in names}
TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Sr|Sra|Господин|Госпожа"
#: Words inside names that say nothing about the person.
PARTICLES = "de|del|della|der|den|di|da|do|dos|du|la|le|las|los|van|von|zu|bin|bint|ibn|al|el|y|e"

# A name has capitalised words or initials, with particles between them. Scripts without capitals have no such
# sign of where a name ends: there it is two words, or up to four characters of Han.
CAPITALISED = r"\p{Lu}[\p{L}\p{M}]*(?:['’\-]\p{Lu}[\p{L}\p{M}]*)*"
NAME_PART = rf"(?:\p{{Lu}}\.|{CAPITALISED})"
FULL_NAME = (rf"{NAME_PART}(?: (?:(?:{PARTICLES}) ){{0,3}}{NAME_PART}){{0,4}}(?<!\.)|(?:(?:{PARTICLES}) ){{1,3}}{CAPITALISED}"
             r"|\p{Han}{2,4}|(?!\p{Han})\p{Lo}[\p{Lo}\p{M}]*(?: \p{Lo}[\p{Lo}\p{M}]*)?")

#: Kind, a string that every match holds (empty: a digit), and the pattern; the first
#: group, if there is one, is the private part. Earlier kinds win where matches overlap.
DETECTORS = [
    ("email", "@", r"[A-Za-z0-9._%+\-]+@[A-Za-z0-9\-]+(?:\.[A-Za-z0-9\-]+)*\.[A-Za-z]{2,}"),
    ("key", "AKIA", r"(?<![A-Za-z0-9])AKIA([0-9A-Z]{16})(?![A-Za-z0-9])"),
    ("secret", "=", r"(?i:password|passwd|pwd|token|secret|api[_-]?key)\s*=\s*[\"']?([^\s\"',;]{6,})"),
    ("secret", ":", r"(?i:password|passwd|pwd|api[_-]?key)\s*:\s*[\"']?([^\s\"',;]{6,})"),
    ("secret", ":", r"(?i:token|secret)\s*:\s*[\"']?(?=[^\s\"',;]*\d)([^\s\"',;]{6,})"),
    ("ssn", "", r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"),
    ("phone", "", r"(?<![\w.])(?:\+\d{1,3}[ .\-]?)?(\(\d{3}\)[ .\-]?\d{3}[ .\-]?\d{4}|\d{3}[ .\-]\d{3}[ .\-]\d{4})(?!\w)"),
    ("phone", "+", r"(?<!\w)\+\d{1,3}((?:[ .\-]?\d{2,4}){2,5})(?!\w)"),
    ("card", "", r"(?<![\w.])\d(?:[ \-]?\d){12,18}(?!\w)"),
    ("ip", ".", r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\w)"),
]
PATTERNS = [(kind, hint, re.compile(pattern)) for kind, hint, pattern in DETECTORS]
DIGIT = re.compile(r"\d")
TITLE = re.compile(rf"(?<!\w)(?:{TITLES})\.? ")
TITLED = regex.compile(rf"(?<!\w)(?:{TITLES})\.? ({FULL_NAME})")
PAIR = re.compile(rf"([A-ZА-Я][^\W\d_]+)(?=[ \-](?:(?:{PARTICLES}) )*[A-ZА-Я])")
NAME = regex.compile(FULL_NAME)
PARTICLE = frozenset(PARTICLES.split("|"))
WORD = re.compile(r"\w+")


@lru_cache(maxsize=10_000)
def alphabet_of(letter: str) -> str:
    """Symbols that can stand for a digit or letter; for scripts without a list, its neighbours of the same kind."""
    if letter in CLASS:
        return CLASS[letter]
    kind = unicodedata.category(letter)
    if not kind.startswith("L"):
        return ""
    block = ord(letter) & ~127
    return "".join(c for c in map(chr, range(block, block + 128)) if unicodedata.category(c) == kind and c not in CLASS)


def _said(step: int, half_value: int, key: str, half: int) -> int:
    digest = hashlib.blake2b(f"{step}:{half_value}".encode(), key=key.encode()[:64],
                             digest_size=min(64, (half + 7) // 8)).digest()
    return int.from_bytes(digest, "big") & ((1 << half) - 1)


def permute(number: int, size: int, key: str, back: bool = False) -> int:
    """A keyed permutation of ``range(size)``, or its inverse: a Feistel network, walked until in range."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    while True:
        left, right = number >> half, number & ((1 << half) - 1)
        for step in reversed(range(6)) if back else range(6):
            if back:
                left, right = right ^ _said(step, left, key, half), left
            else:
                left, right = right, left ^ _said(step, right, key, half)
        number = left << half | right
        if number < size:
            return number


def displace(number: int, size: int, key: str) -> int:
    """A keyed permutation of ``range(size)`` that leaves no number in its place.

    It steps once around a keyed circle of all numbers, so two numbers never collide.
    """
    return permute((permute(number, size, key) + 1) % size, size, key, back=True)


def permute_symbols(symbols: Sequence[str], alphabets: Sequence[Sequence[str]], key: str) -> list[str]:
    """Replace all symbols together, each by one of its own alphabet; the whole always changes."""
    number, size = 0, 1
    for symbol, alphabet in zip(symbols, alphabets, strict=True):
        number, size = number * len(alphabet) + alphabet.index(symbol), size * len(alphabet)
    if size == 1:
        return list(symbols)
    changed = displace(number, size, key)
    out = []
    for alphabet in reversed(alphabets):
        changed, place = divmod(changed, len(alphabet))
        out.append(alphabet[place])
    return out[::-1]


def reformat(text: str, key: str) -> str:
    """Permute the digits and letters of a text, leaving everything else in place."""
    places = [k for k, letter in enumerate(text) if alphabet_of(letter)]
    out = list(text)
    new = permute_symbols([text[k] for k in places], [alphabet_of(text[k]) for k in places], key)
    for k, letter in zip(places, new, strict=True):
        out[k] = letter
    return "".join(out)


def luhn(digits: str) -> int:
    """Sum that is 0 modulo 10 for valid card numbers."""
    doubled = [int(d) * 2 if k % 2 else int(d) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10


def name_word(word: str, key: str) -> str:
    """The replacement of one word of a name: listed names and other words each change among their own kind."""
    if word in PARTICLE:
        return word
    if len(word) > 1 and word.isupper() and word.capitalize().upper() == word:
        return name_word(word.capitalize(), key).upper()
    if word in LISTED:
        return permute_symbols([word], [LISTED[word]], key)[0]
    new = reformat(word, key)
    while new in LISTED:
        new = reformat(new, key)
    return new


@lru_cache(maxsize=100_000)
def surrogate(kind: str, value: str, key: str) -> str:
    """The replacement of one private value."""
    key = f"{kind}:{key}"
    if kind == "email":
        local, _, domain = value.partition("@")
        host, _, top = domain.rpartition(".")
        return f"{reformat(local.lower(), key)}@{reformat(host.lower(), key)}.{top}"
    if kind == "ip":
        octets = [str(k) for k in range(256)]
        return ".".join(permute_symbols([str(int(x)) for x in value.split(".")], [octets] * 4, key))
    if kind == "card":
        digits = re.sub(r"\D", "", value)
        new = digits[0] + reformat(digits[1:-1], key)
        check = next(str(d) for d in range(10) if luhn(new + str(d)) == luhn(digits))
        left = iter(new + check)
        return "".join(next(left) if letter.isdigit() else letter for letter in value)
    if kind == "name":
        return WORD.sub(lambda word: name_word(word[0], key), value)
    return reformat(value, key)


def find_names(text: str) -> Iterator[tuple[int, int]]:
    """Begin and end of names after a title, and of those that begin with a listed given name."""
    if TITLE.search(text):
        yield from (match.span(1) for match in TITLED.finditer(text))
    for match in PAIR.finditer(text):
        begin = match.start()
        if match[1] in LISTED and not (begin and (text[begin - 1].isalnum() or text[begin - 1] in "_-'’")):
            yield NAME.match(text, begin).span()


def find_private(text: str) -> list[tuple[int, int, str]]:
    """Begin, end and kind of every private value; earlier detectors win overlaps, names come last."""
    has_digit = bool(DIGIT.search(text))
    found: list[tuple[int, int, str]] = []

    def add(begin: int, end: int, kind: str) -> None:
        if all(end <= b or e <= begin for b, e, _ in found):
            found.append((begin, end, kind))

    for kind, hint, pattern in PATTERNS:
        if hint in text if hint else has_digit:
            for match in pattern.finditer(text):
                add(*match.span(match.lastindex or 0), kind)
    for begin, end in find_names(text):
        add(begin, end, "name")
    return sorted(found)


def find_mentions(text: str, begin: int, end: int, names: regex.Pattern, known: set[str]) -> Iterator[tuple[int, int, str]]:
    """Begin, end and kind of what repeats a name between two places: whole names, else single words of them."""
    done = begin
    for match in [*names.finditer(text, begin, end), None]:
        stop = match.start() if match else end
        yield from ((*word.span(), "name") for word in WORD.finditer(text, done, stop) if word[0] in known)
        if match:
            yield *match.span(), "name"
            done = match.end()


def replace_private(text: str, key: str) -> tuple[str, list[str]]:
    """The text with surrogates, and the kinds of the values replaced, in order.

    A name found once is replaced wherever the text repeats it or a word of it, also without a title.
    """
    found = find_private(text)
    full = {text[b:e] for b, e, kind in found if kind == "name"}
    if full:
        known = {word for name in full for word in WORD.findall(name) if len(word) > 1 and word not in PARTICLE}
        names = regex.compile(r"(?<!\w)(?:\L<names>)(?!\w)", names=full)
        edges = [0, *(edge for b, e, _ in found for edge in (b, e)), len(text)]
        found = sorted(found + [mention for b, e in zip(edges[::2], edges[1::2], strict=True)
                                for mention in find_mentions(text, b, e, names, known)])
    out, at, kinds = [], 0, []
    for begin, end, kind in found:
        value = text[begin:end]
        new = surrogate(kind, value, key)
        if new != value:
            out += [text[at:begin], new]
            at = end
            kinds.append(kind)
    return "".join([*out, text[at:]]), kinds


def _replace(column: int, key: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [(None, []) if t is None else replace_private(t, key)
                    for t in (value.as_py() for value in batch.column(column))]
            columns = batch.columns
            columns[column] = pa.array([t for t, _ in done], pa.string())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([len(k) for _, k in done], pa.int32()),
                 pa.array([",".join(sorted(set(k))) for _, k in done], pa.string())],
                [*batch.schema.names, "n_private", "private_kinds"])
    return run


def pseudonymise(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """Replace private values in every whole text by surrogates made with ``key``.

    Finds mail addresses, phone, card and social security numbers, network addresses, access
    keys, passwords and tokens that are named as such, names after a title or with a listed given name, and every
    other mention of these names in the same text. All columns stay, with ``n_private`` and ``private_kinds`` (sorted, joined by commas) added in place of any such
    columns. Null texts stay null and empty ones empty. Equal values get equal surrogates in all
    rows; mail addresses are compared in lower case.
    """
    docs = docs.drop("n_private", "private_kinds")
    docs = docs.withColumn(text_column, F.col(text_column).cast("string"))
    schema = StructType([*docs.schema.fields, StructField("n_private", IntegerType()),
                         StructField("private_kinds", StringType())])
    return docs.mapInArrow(_replace(docs.columns.index(text_column), key), schema)


@lru_cache
def _own_key(application: str) -> str:
    return secrets.token_hex(32)


def surrogate_key(spark: SparkSession) -> str:
    """The secret that fixes all surrogates: ``spark.killfeed.surrogateKey``, or a random one per application."""
    return spark.conf.get(KEY_CONF, None) or _own_key(spark.sparkContext.applicationId)


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its private data replaced by surrogates."""
    return pseudonymise(read_table(spark, tables_dir, "documents"), surrogate_key(spark))
