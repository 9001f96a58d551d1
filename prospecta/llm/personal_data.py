"""Personal data in texts, also where it is disguised, with exact places.

Plain e-mail addresses, IP addresses, card and phone numbers are found in the text as it
stands. Then the parts that look disguised are rewritten: look-alike letters and foreign
digits become ASCII, spelled digits become digits, and "(at)" or "dot" become "@" and ".".
The rewriting keeps, for every character it writes, where it came from, so what is found
in the rewritten text maps back to characters of the original.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prospecta.llm.tables import table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_WORD = _LOCAL - {"."}
_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

# Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = dict(zip(
    "авеіјкмнорсԁѕтухһԛԝАВЕІЈКМНОРСЅТУХαεικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "abeijkmhopcdstyxhqwABEIJKMHOPCSTYXaeikvoptuxABEZHIKMNOPTYX",
))
NUMBERS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}

_DOT = r"(?: ?[(\[{<] ?(?:dot|\.) ?[)\]}>] ?| dot |\.)"
_NUMBER = rf"(?:(?:{'|'.join(NUMBERS)})\b|[0-9]+)"
_NUMBER_RUN = re.compile(rf"(?:\bplus )?\b{_NUMBER}(?:(?:{_DOT}|[ ,-]{{1,2}}){_NUMBER})+", re.I)
_NUMBER_PART = re.compile(rf"[0-9]+|{'|'.join(NUMBERS)}|plus|dot|\.", re.I)
_AT_HOST = re.compile(rf"(?P<at> ?[(\[{{<] ?(?:at|@) ?[)\]}}>] ?| at | ?@ ?)[A-Za-z0-9-]+(?:{_DOT}[A-Za-z0-9-]+)*{_DOT}[A-Za-z]{{2,}}", re.I)
_DOTS = re.compile(_DOT, re.I)
_DOT_BEFORE = re.compile(_DOT + "$", re.I)
_LONGEST_DOT = len(" ( dot ) ")


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """From each @ back over the characters of a local part, and on over the host."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (host := _HOST.match(text, at)):
            done = host.end()
            yield start, done, "email"
        at = text.find("@", max(done, at + 1))


def find_plain(text: str) -> list[Span]:
    """(start, end, kind) of undisguised personal data, leftmost first for each kind."""
    found = list(_emails(text)) if "@" in text else []
    if _DIGIT.search(text):
        found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(p) < 4 and int(p or 0) < 256 for p in (q.lstrip("0") for q in m[0].split(".")))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((*m.span(), "card"))
        if "+" in text:
            found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


Piece = tuple[int, int, str]


class Rewritten:
    """A text with the source place of every character, changed one step at a time."""

    def __init__(self, text: str) -> None:
        self.text = text
        self.starts = np.arange(len(text))
        self.ends = self.starts + 1
        self.changed = np.zeros(len(text), bool)

    def look_alikes(self, alike: dict[str, str]) -> None:
        """Put one character for each of the look-alikes."""
        for m in re.finditer("[" + re.escape("".join(alike)) + "]", self.text):
            self.changed[m.start()] = True
        self.text = self.text.translate(str.maketrans(alike))

    def replace(self, pieces: list[Piece]) -> None:
        """Put strings in place of the given stretches. Each new character stands for its
        whole stretch; an empty string drops it."""
        text, source, at = [], [], 0
        for start, end, new in [*pieces, (len(self.text), len(self.text), "")]:
            text += [self.text[at:start], new]
            source += [np.arange(at, start), np.full(len(new), start)]
            self.ends[start : start + 1] = self.ends[end - 1] if new else self.ends[start : start + 1]
            self.changed[start : start + 1] |= bool(new)
            at = end
        self.text, kept = "".join(text), np.concatenate(source)
        self.starts, self.ends, self.changed = self.starts[kept], self.ends[kept], self.changed[kept]

    def found(self) -> Iterator[Span]:
        """Personal data that holds at least one rewritten character, in source places."""
        for start, end, kind in find_plain(self.text):
            if self.changed[start:end].any():
                yield int(self.starts[start]), int(self.ends[end - 1]), kind


def _plain_character(c: str) -> str:
    """The ASCII character that ``c`` looks like, or ``c``."""
    if c in LOOK_ALIKES:
        return LOOK_ALIKES[c]
    digit = unicodedata.decimal(c, None)
    if digit is not None:
        return str(digit)
    same = unicodedata.normalize("NFKC", c)
    return same if len(same) == 1 and same.isascii() and not same.isspace() else c


_known: dict[str, str] = {}


def _unlike(text: str) -> dict[str, str]:
    """The look-alike characters of a text and what they stand for."""
    out = {}
    for c in set(text):
        if c > "\x7f":
            if c not in _known:
                _known[c] = _plain_character(c)
            if _known[c] != c:
                out[c] = _known[c]
    return out


def _spelled_numbers(text: str) -> list[Piece]:
    """Runs of digits, some of them spelled, or four groups with dots spelled between them,
    as digits without gaps. One or two spelled digits beside a number that is whole without
    them belong to the sentence, as in "+49 30 1234567 one day"."""
    pieces, whole = [], None
    for run in _NUMBER_RUN.finditer(text):
        parts = [(m, m[0].lower()) for m in _NUMBER_PART.finditer(text, *run.span())]
        spelled = sum(word in NUMBERS for _, word in parts)
        dots = sum(word in ("dot", ".") for _, word in parts)
        if not spelled and (dots != 3 or re.fullmatch(r"[0-9.]+", run[0])):
            continue
        digits = [k for k, (_, word) in enumerate(parts) if word.isdigit()]
        if spelled < 3 and digits:
            if whole is None:
                whole = {place for start, end, _ in find_plain(text) for place in (start, end)}
            first, last = digits[0], digits[-1]
            start = parts[first][0].start()
            parts = parts[first if whole & {start, start - 1} else 0 : last + 1 if parts[last][0].end() in whole else None]
        at = parts[0][0].start()
        for m, word in parts:
            if m.start() > at:
                pieces.append((at, m.start(), ""))
            if not word.isdigit():
                pieces.append((*m.span(), NUMBERS.get(word, "+" if word == "plus" else ".")))
            at = m.end()
    return pieces


def _name_start(text: str, least: int, end: int) -> int:
    """Where the name that ends at ``end`` starts: words of a local part with dots between
    them, plain or disguised. It is ``end`` if there is none."""
    name = at = end
    while True:
        word = at
        while at > least and text[at - 1] in _WORD:
            at -= 1
        if at == word:
            return name
        name = at
        dot = _DOT_BEFORE.search(text[max(least, at - _LONGEST_DOT) : at])
        if dot is None:
            return name
        at -= len(dot[0])


def _spelled_addresses(text: str) -> list[Piece]:
    """Addresses whose "@" or dots are spelled or bracketed. A bare "at" is a common word: it
    counts only if a dot is disguised too, or the name before it is no ordinary word."""
    pieces, done = [], 0
    for m in _AT_HOST.finditer(text):
        start = _name_start(text, done, m.start())
        if start == m.start():
            continue
        dots = [d for d in (*_DOTS.finditer(text, start, m.start()), *_DOTS.finditer(text, m.end("at"), m.end()))]
        disguised = any(d[0] != "." for d in dots)
        if m["at"].lower() == " at " and not disguised and not re.search(r"[0-9._+]", text[start : m.start()]):
            continue
        if m["at"] != "@" or disguised:
            signs = [(*m.span("at"), "@"), *((*d.span(), ".") for d in dots)]
            pieces += sorted(signs)
        done = m.end()
    return pieces


def find_disguised(text: str) -> list[Span]:
    """(start, end, kind) of personal data that only shows once the text is rewritten."""
    alike = {} if text.isascii() else _unlike(text)
    new = Rewritten(text) if alike else None
    if new:
        new.look_alikes(alike)
    for rewrite in (_spelled_numbers, _spelled_addresses):
        pieces = rewrite(new.text if new else text)
        if pieces:
            new = new or Rewritten(text)
            new.replace(pieces)
    return list(new.found()) if new else []


def _in_order(spans: list[Span]) -> str:
    spans = sorted(set(spans), key=lambda s: (s[0], KINDS.index(s[2]), s[1]))
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


RESULT = "n_email long, n_ip long, n_card long, n_phone long, plain string, spans string"


def _search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        rows = []
        for text in texts:
            plain = find_plain(text or "")
            kinds = [kind for _, _, kind in plain]
            rows.append((*map(kinds.count, KINDS), _in_order(plain), _in_order(plain + find_disguised(text or ""))))
        yield pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "plain", "spans"])


def personal_data(text: Column) -> Column:
    """A struct with the number of undisguised finds of each kind, their places, and the
    places of all finds, as ``kind:start:end`` in characters of ``text``, end exclusive.
    Null and empty texts have none."""
    return F.pandas_udf(_search, RESULT)(text)


def _masked(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: text if text is None else mask(text))


def mask(text: str) -> str:
    """``text`` with every find replaced by its kind, such as ``<email>``. Finds that
    overlap are replaced together, under the kind of the first."""
    out, at = [], 0
    for start, end, kind in sorted(find_plain(text) + find_disguised(text), key=lambda s: (s[0], -s[1])):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def without_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with all personal data in ``text`` masked. Every row stays, null texts stay
    null, and the other columns are untouched."""
    return docs.withColumn(text, F.pandas_udf(_masked, "string")(F.col(f"`{text}`")))


def personal_data_places(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, plain or disguised."""
    found = table(spark, folder, "documents").select("doc_id", personal_data(F.col("text")).alias("found"))
    return found.select(
        "doc_id", *(f"found.n_{kind}" for kind in KINDS), F.sha2("found.plain", 256).alias("base_sha256"), "found.spans"
    )
