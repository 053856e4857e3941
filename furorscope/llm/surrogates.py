"""Replace personal data and credentials by keyed surrogates of the same kind and format.

A value is read as a number among all values of its format and moved along a
keyed cycle through them. So every surrogate looks like its original, the same
value gets the same surrogate in every text and task, no two values of a format
share one, and none stays as it is. No table of seen values is needed.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from furorscope.llm.frames import map_texts

#: Given names by script and gender. A name's surrogate comes from its own list.
GIVEN_NAMES = {
    "latin female": "Alice Amelia Andrea Anna Barbara Beatrice Carla Carmen Caroline Charlotte Christina Claudia "
    "Diana Elena Elizabeth Emily Emma Eva Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Katharina Laura "
    "Linda Lisa Lucia Margaret Maria Marie Martha Mary Monica Nancy Natalie Nicole Olivia Patricia Petra Rachel "
    "Rebecca Sandra Sarah Sofia Sophie Susan Teresa Ursula Victoria",
    "latin male": "Adam Albert Alexander Andrew Anthony Antonio Benjamin Carlos Charles Christian Daniel David "
    "Diego Edward Eric Felix Francisco Frank George Hans Henry Jacques James Jason Javier John Jonas Jorge Joseph "
    "Juan Jürgen Karl Kevin Klaus Louis Lukas Manuel Martin Matthew Michael Miguel Nicolas Oliver Pablo Patrick "
    "Paul Pedro Peter Philip Pierre Richard Robert Samuel Stefan Steven Thomas Walter William Wolfgang",
    "cyrillic female": "Анна Вера Галина Екатерина Елена Ирина Людмила Мария Надежда Наталья Ольга Светлана Татьяна Юлия",
    "cyrillic male": "Александр Алексей Андрей Борис Виктор Владимир Дмитрий Иван Игорь Михаил Николай Олег Павел Сергей",
}
_LISTS = {k: v.split() for k, v in GIVEN_NAMES.items()}
_LIST_OF = {name: k for k, v in _LISTS.items() for name in v}

#: Titles that are followed by a person's name.
TITLES = "Mr Mrs Ms Miss Dr Doctor Prof Professor Sir Dame Herr Frau Señor Señora Monsieur Madame Господин Госпожа".split()
#: Words that make a place or an institution of the given name before them.
PLACES = set(
    "Airport Avenue Bay Beach Bridge Castle Cathedral Church City College County Court Cross Falls Garden Gardens Hall "
    "Harbour Hill Hospital Hotel House Island Islands Lake Lane Line Museum Palace Park Place River Road School Square "
    "Station Street Theatre Tower University Valley".split()
)

#: Letters and digits that may stand for each other. Each character is in one alphabet at most.
LETTERS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
HEX = ["0123456789abcdef", "ABCDEF"]
SPOKEN = [
    "aeiou", "AEIOU", "bcdfghjklmnpqrstvwxyz", "BCDFGHJKLMNPQRSTVWXYZ", "áéíóúäöüàèâêô", "ÁÉÍÓÚÄÖÜ", "ñçß",
    "аеиоу", "АЕИОУ", "бвгджзклмнпрстфхцчш", "БВГДЖЗКЛМНПРСТФХЦЧШ", "ыэюя",
]
PHONE_FIRST = ["01", "23456789"]
#: First bytes of IPv4 addresses that are private or special; they stay.
SPECIAL_NETWORKS = {0, 10, 100, 127, 169, 172, 192, 198, 203, *range(224, 256)}

_CAPITAL = r"[A-ZÀ-ÖØ-ÞА-Я][a-zß-öø-ÿа-я]+(?:-[A-ZÀ-ÖØ-ÞА-Я][a-zß-öø-ÿа-я]+)?"
_VALUES = re.compile(
    r"""(?x)
    (?P<email> (?<![\w.%+-]) [A-Za-z0-9._%+-]++ @ [A-Za-z0-9-]+ (?:\.[A-Za-z0-9-]+)+ )
  | \b(?i:password|passwd|pwd|secret|token|api[_-]?key)\b ["']? \s? [=:] \s? ["']? (?P<secret> [\w/+.-]{6,} )
  | (?P<access> \b AKIA [A-Z0-9]{16} \b )
  | (?P<iban> \b [A-Z]{2} \d{2} (?:\ ?[A-Z0-9]{4}){3,7} (?:\ ?[A-Z0-9]{1,3})? \b )
  | (?P<ip> (?<![\w.]) (?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3} (?:25[0-5]|2[0-4]\d|1?\d?\d) (?!\w|\.\d) )
  | (?P<card> (?<![\w.+-]) [3-6]\d{3} (?:[ -]?\d{4}){2} [ -]? \d{3,4} (?![\w-]) )
  | (?P<phone> (?<![\w.]) (?: \+\d{1,3}[ .-]? )? (?: \(\d{2,4}\)[ .-]? | \d{2,4}[ .-] ) \d{3,4} [ .-] \d{4} (?![\w-]) | (?<!\w)\+\d{8,14}\b )
  | (?P<social> (?<![\w-]) \d{3}-\d{2}-\d{4} (?![\w-]) )
    """
)
_NAMES = re.compile(
    rf"\b(?=[A-ZА-Я])(?:(?P<title>{'|'.join(TITLES)})\.?[ ](?P<after>{_CAPITAL}(?:[ ]{_CAPITAL})?)|(?P<given>{'|'.join(_LIST_OF)})[ ](?P<family>{_CAPITAL}))"
)

FIELDS = [T.StructField("n_entities", T.LongType()), T.StructField("safe_text", T.StringType())]


def check_digit(digits: str) -> str:
    """What follows the other digits of a card number."""
    doubled = [int(c) * (1 + (i % 2 == 0)) for i, c in enumerate(reversed(digits))]
    return str(-sum(x // 10 + x % 10 for x in doubled) % 10)


class Surrogates:
    """Keyed replacements. Each method maps the values of a format one to one onto the same format."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key, digest_size=32).digest()

    def _mix(self, kind: str, turn: int, value: int, bits: int) -> int:
        raw = hashlib.blake2b(f"{kind}/{turn}/{value}".encode(), key=self.key, digest_size=bits // 8 + 1).digest()
        return int.from_bytes(raw, "little") & ((1 << bits) - 1)

    def _shuffle(self, kind: str, value: int, size: int, turns: tuple[int, ...]) -> int:
        """A permutation of range(size); the turns backwards undo it."""
        bits = max(2, (size - 1).bit_length())
        low = bits // 2
        while True:
            a, b = value >> low, value & ((1 << low) - 1)
            for turn in turns:
                if turn % 2:
                    a ^= self._mix(kind, turn, b, bits - low)
                else:
                    b ^= self._mix(kind, turn, a, low)
            value = a << low | b
            if value < size:
                return value

    def step(self, kind: str, value: int, size: int) -> int:
        """The next number on a keyed cycle through range(size)."""
        if size < 2:
            return value
        at = (self._shuffle(kind, value, size, (0, 1, 2, 3, 4, 5)) + 1) % size
        return self._shuffle(kind, at, size, (5, 4, 3, 2, 1, 0))

    def rewrite(self, kind: str, text: str, alphabets: list[str], first: list[str] | None = None) -> str:
        """Other characters of the same alphabets; the rest stays. `first`: alphabets of the first character."""
        own = [next((x for x in (first if first and not i else alphabets) if c in x), c) for i, c in enumerate(text)]
        value, size = 0, 1
        for c, alphabet in zip(text, own, strict=True):
            value, size = value * len(alphabet) + alphabet.index(c), size * len(alphabet)
        value, out = self.step(f"{kind}{len(text)}", value, size), []
        for alphabet in reversed(own):
            value, k = divmod(value, len(alphabet))
            out.append(alphabet[k])
        return "".join(reversed(out))

    def _digits(self, text: str, change: Callable[[str], str]) -> str:
        """`text` with its digits changed and everything between them kept."""
        new = iter(change(re.sub(r"\D", "", text)))
        return re.sub(r"\d", lambda _: next(new), text)

    def email(self, text: str) -> str:
        name, _, domain = text.rpartition("@")
        labels = domain.lower().split(".")
        kept = 2 if labels[-2] == "example" else 1
        labels[:-kept] = [self.rewrite("domain", x, LETTERS) for x in labels[:-kept]]
        new = self.rewrite("mailbox", name.lower(), LETTERS)
        return "".join(b.upper() if a.isupper() else b for a, b in zip(name, new, strict=True)) + "@" + ".".join(labels)

    def secret(self, text: str) -> str:
        return self.rewrite("secret", text, HEX if re.fullmatch("[0-9a-f]+", text) else LETTERS)

    def access(self, text: str) -> str:
        return text[:4] + self.rewrite("access", text[4:], LETTERS)

    def iban(self, text: str) -> str:
        return text[:2] + self.rewrite("iban", text[2:], LETTERS)

    def social(self, text: str) -> str:
        return self.rewrite("social", text, LETTERS)

    def ip(self, text: str) -> str:
        a, b, c, d = map(int, text.split("."))
        if a in SPECIAL_NETWORKS:
            value = a << 24 | self.step("network", b << 16 | c << 8 | d, 1 << 24)
        else:
            value = self.step("address", a << 24 | b << 16 | c << 8 | d, 1 << 32)
            while value >> 24 in SPECIAL_NETWORKS:
                value = self.step("address", value, 1 << 32)
        return ".".join(str(value >> k & 255) for k in (24, 16, 8, 0))

    def card(self, text: str) -> str:
        """Keeps the first digit. A number whose check digit is wrong is no card number and stays."""
        if check_digit(re.sub(r"\D", "", text)[:-1]) != text[-1]:
            return text

        def change(digits: str) -> str:
            new = digits[0] + self.rewrite("card", digits[1:-1], LETTERS)
            return new + check_digit(new)

        return self._digits(text, change)

    def phone(self, text: str) -> str:
        """Keeps the country's number; a number is the same one with and without it."""
        country = re.match(r"\+(?:1|7|\d\d)(?=\D|\d{7})", text)
        head = country[0] if country else ""
        return head + self._digits(text[len(head) :], lambda x: self.rewrite("phone", x, LETTERS, PHONE_FIRST))

    def name(self, word: str) -> str:
        """Of the same gender for known given names, else of the same letters' kinds."""
        if word in _LIST_OF:
            names = _LISTS[_LIST_OF[word]]
            return names[self.step(_LIST_OF[word], names.index(word), len(names))]
        word = self.rewrite("name", word, SPOKEN)
        while word in _LIST_OF:
            word = self.rewrite("name", word, SPOKEN)
        return word

    def replace(self, text: str) -> tuple[str, int]:
        """The text with surrogates, and how many. Names are also replaced where they stand alone later on."""
        count, known = 0, {}
        for m in _NAMES.finditer(text):
            if m["family"] not in PLACES:
                for word in (m["after"] or f"{m['given']} {m['family']}").split(" "):
                    known[word] = self.name(word)
        names = re.compile(rf"\b(?:{'|'.join(map(re.escape, sorted(known, key=len, reverse=True)))})\b") if known else None
        out, at = [], 0

        def plain(end: int) -> None:
            """Add the text up to the next value, with its names replaced. Names inside a value are part of it."""
            nonlocal count
            part = text[at:end]
            if names:
                part, n = names.subn(lambda m: known[m[0]], part)
                count += n
            out.append(part)

        for m in _VALUES.finditer(text):
            kind = m.lastgroup
            new = getattr(self, kind)(m[kind])
            if new != m[kind]:
                plain(m.start(kind))
                out.append(new)
                count, at = count + 1, m.end(kind)
        plain(len(text))
        return "".join(out), count


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with ``safe_text`` and ``n_entities``, the number of replaced values.

    Covers mail addresses, phone, card, account and social security numbers,
    IPv4 addresses, credentials, and names after a title or with a known given
    name. ``key`` decides the surrogates: keep it secret, and keep it to have
    the same ones in a later run. Texts without such values stay as they are,
    null stays null. Columns named like a new one are replaced.
    """
    made: list[Surrogates] = []

    def compute(texts: pa.Array) -> list[pa.Array]:
        if not made:
            made.append(Surrogates(key.encode()))
        out, counts = texts.to_pylist(), [0] * len(texts)
        for i, text in enumerate(out):
            if text:
                out[i], counts[i] = made[0].replace(text)
        return [pa.array(counts, pa.int64()), pa.array(out, pa.string())]

    return map_texts(docs, text, FIELDS, compute)
