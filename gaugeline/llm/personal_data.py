"""Find and mask e-mail addresses, IP addresses, card and phone numbers, also in disguise.

Plain identifiers are found in the text as it is. Then a transducer rewrites disguises
(look-alike letters, full-width signs, invisible characters, spelled digits, "at" and
"dot") and keeps where each piece came from, so identifiers in the rewritten text map back
to exact places in the source. All places are code points, ends exclusive.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.columns import add_columns, unused

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:long,end:long,base:boolean>>"
SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()),
                                ("end", pa.int64()), ("base", pa.bool_())]))
Span = tuple[str, int, int]

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_NUMBER = re.compile(r"[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def _emails(text: str) -> list[Span]:
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return found


def _addresses(text: str) -> list[Span]:
    found = []
    for run in _DOTTED.finditer(text):
        if run[0].count(".") >= 3:
            parts = list(_NUMBER.finditer(text, run.start(), run.end()))
            for i in range(0, len(parts) - 3, 4):
                if all(len(p[0].lstrip("0")) <= 3 and int(p[0][-3:]) <= 255 for p in parts[i:i + 4]):
                    found.append(("ip", parts[i].start(), parts[i + 3].end()))
    return found


def _luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_NUMBER.findall(text))


def _cards(text: str) -> list[Span]:
    return [("card", m.start(), m.end()) for m in _CARD.finditer(text)
            if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]


def _phones(text: str) -> list[Span]:
    return [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]


def plain(text: str) -> list[Span]:
    """Undisguised identifiers by kind, then start; none of one kind overlap."""
    found = _emails(text)
    if _HAS_DIGIT.search(text):
        found += _addresses(text) + _cards(text) + _phones(text)
    return found


_HAS_DIGIT = re.compile("[0-9]")
#: Letters of other scripts that look like Latin ones, and the letters that they look like.
_ALIKE = dict(zip("аеорсухіјѕԁһԛԝАВЕКМНОРСТХІЈЅαορνικΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                  "aeopcyxijsdhqwABEKMHOPCTXIJSaopvikABEZHIKMNOPTYX", strict=True))
_INVISIBLE = "­​‌‍⁠﻿"
_STRANGE = re.compile(rf"[{''.join(_ALIKE)}{_INVISIBLE}！-～]|(?![0-9])\d")
_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5",
          "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_SPELLED = re.compile(rf"(?<!\w)(?:plus[\s-]+)?(?:{'|'.join(_WORDS)})(?:[\s,-]+(?:{'|'.join(_WORDS)})){{8,}}(?!\w)",
                      re.IGNORECASE)
_AT_DOT = re.compile(r"\s*[\[({<]\s*(at|dot)\s*[\])}>]\s*|\s+(at|dot)\s+", re.IGNORECASE)
#: Domain ends that make "at" and "dot" in plain words an address.
_ENDS = "com|org|net|edu|gov|info|biz|io|co|ai|eu|uk|us|de|fr|es|it|nl|ch|at|pl|ru|cn|jp|in|br|ca|au"
#: A disguised address: a bracketed "at" or "dot", or both as words before a known domain end.
_DISGUISED = re.compile(
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:"
    r"\s*[\[({<]\s*at\s*[\])}>]\s*[A-Za-z0-9-]++(?:(?:\.|\s*[\[({<]\s*dot\s*[\])}>]\s*|\s+dot\s+)[A-Za-z0-9-]++)++"
    r"|(?:\s+at\s+|@)[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+(?:\s*[\[({<]\s*dot\s*[\])}>]\s*[A-Za-z0-9-]++)++"
    rf"|(?:\s+at\s+|@)[A-Za-z0-9-]++(?:(?:\.|\s+dot\s+)[A-Za-z0-9-]++)*?\s+dot\s+(?:{_ENDS})(?![A-Za-z0-9-]))",
    re.IGNORECASE)

#: Without this or a "dot", no address is disguised.
_AT = re.compile(r"[\[({<]\s*at\s*[\])}>]", re.IGNORECASE)


class Rewritten:
    """A text after replacements, with the source range of each piece."""

    def __init__(self, text: str) -> None:
        self.text, self.pieces = text, [(0, 0, len(text), True)]

    def replace(self, edits: list[tuple[int, int, str]]) -> None:
        """Put strings in place of ranges of the current text (ascending, apart)."""
        text, pieces, size, at = [], [], 0, 0
        for start, end, new in [*edits, (len(self.text), len(self.text), "")]:
            if at < start:
                for a, b, low, high, same in self._within(at, start):
                    pieces.append((size + a - at, low, high, same))
                text.append(self.text[at:start])
                size += start - at
            if end > start:
                pieces.append((size, *self.source(start, end), False))
                text.append(new)
                size += len(new)
            at = end
        self.text, self.pieces = "".join(text), pieces or [(0, 0, 0, True)]

    def _within(self, start: int, end: int) -> list[tuple[int, int, int, int, bool]]:
        out = []
        i = bisect_right(self.pieces, start, key=lambda p: p[0]) - 1
        while i < len(self.pieces) and self.pieces[i][0] < end:
            at, low, high, same = self.pieces[i]
            stop = self.pieces[i + 1][0] if i + 1 < len(self.pieces) else len(self.text)
            a, b = max(at, start), min(stop, end)
            if a < b:
                out.append((a, b, low + a - at if same else low, low + b - at if same else high, same))
            i += 1
        return out

    def source(self, start: int, end: int) -> tuple[int, int]:
        """Source range of a range of the current text."""
        pieces = self._within(start, end)
        return pieces[0][2], pieces[-1][3]

    def rewritten(self, start: int, end: int) -> bool:
        low, high = self.source(start, end)
        return high - low != end - start or any(not p[4] for p in self._within(start, end))


def _strange(match: re.Match) -> str:
    c = match[0]
    if c in _ALIKE:
        return _ALIKE[c]
    if c in _INVISIBLE:
        return ""
    return chr(ord(c) - 0xFEE0) if "！" <= c <= "～" else str(unicodedata.decimal(c))


def _spelled(match: re.Match) -> str:
    digits = "".join(_WORDS[w] for w in re.findall(r"[a-z]+", match[0].lower()) if w != "plus")
    return digits if len(digits) > 15 or _luhn(digits) and len(digits) > 12 else "+" + digits


def disguised(text: str) -> list[Span]:
    """Identifiers that show only after disguises are rewritten, at their source places."""
    out, lower = Rewritten(text), text.lower()
    steps: list[tuple[re.Pattern, Callable[[re.Match], str]]] = []
    if not text.isascii():
        steps.append((_STRANGE, _strange))
    steps.append((_SPELLED, _spelled))
    for pattern, new in steps:
        if edits := [(m.start(), m.end(), new(m)) for m in pattern.finditer(out.text)]:
            out.replace(edits)
            lower = out.text.lower()
    if "dot" in lower or _AT.search(out.text):
        edits = [(m.start(), m.end(), "." if (m[1] or m[2]).lower() == "dot" else "@")
                 for found in _DISGUISED.finditer(out.text) for m in _AT_DOT.finditer(out.text, *found.span())]
        if edits:
            out.replace(edits)
    if all(same for *_, same in out.pieces):
        return []
    return [(kind, *out.source(start, end)) for kind, start, end in plain(out.text) if out.rewritten(start, end)]


def find(text: str) -> list[dict]:
    """All identifiers by kind, then start. Disguised ones never overlap a plain one of their kind."""
    base = plain(text)
    spans = [{"kind": k, "start": a, "end": b, "base": True} for k, a, b in base]
    spans += [{"kind": k, "start": a, "end": b, "base": False} for k, a, b in disguised(text)
              if not any(k == kind and a < end and start < b for kind, start, end in base)]
    return sorted(spans, key=lambda s: (KINDS.index(s["kind"]), s["start"]))


def mask(text: str, spans: list[dict]) -> str:
    """The text with each found range replaced by its kind in angle brackets."""
    out, at = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= at:
            out += [text[at: span["start"]], f"<{span['kind']}>"]
        at = max(at, span["end"])
    return "".join(out) + text[at:]


def _find_all(column: pa.Array) -> list[pa.Array]:
    return [pa.array([find(t) if t else [] for t in column.to_pylist()], SPAN_TYPE)]


def _mask_all(column: pa.Array) -> list[pa.Array]:
    return [pa.array([mask(t, find(t)) if t else t for t in column.to_pylist()], pa.string())]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``found``: kind, start, end of each identifier and whether it was plain.

    Null and empty texts have none. A column ``found`` is replaced.
    """
    return add_columns(docs, _find_all, f"found {SPANS}")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with all identifiers in ``text`` masked; other columns and nulls stay."""
    new = unused(docs, "masked_text")
    return add_columns(docs, _mask_all, f"{new} string").withColumn("text", F.col(new)).drop(new)
