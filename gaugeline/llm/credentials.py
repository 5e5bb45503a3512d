"""Find passwords, keys and tokens by fixed rules and by learned formats.

The rules find assignments, access keys and long hexadecimal strings. What they find is
also the labelled training set of a grammar: its strings, as sequences of character
classes, form a prefix tree whose states are merged while their outgoing frequencies are
compatible. The resulting probabilistic automaton scores every other string of letters and
digits that is as long as a known credential; those as likely as the known ones are reported
too. Few examples are enough to learn from: their states merge, and a prior smooths their
frequencies. All places are code points, ends exclusive.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.columns import add_columns
from gaugeline.llm.personal_data import SPAN_TYPE, SPANS
from gaugeline.session import new_workspace

KINDS = ("assign", "access", "hex", "learned")
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]++)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]++")
_HEX = re.compile(r"[0-9a-f]{24,}+")
#: Strings with letters and digits; each run of the alphabet is one candidate.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{6,}+")
#: How many times likelier a string must be by a format than by chance (as a logarithm).
EVIDENCE = math.log(1000)
_CLASSES = str.maketrans(
    "0123456789ghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_.=-",
    "0" * 10 + "z" * 20 + "A" * 26 + "-" * 6, ) | str.maketrans("abcdef", "a" * 6)
_SIZES = {"0": 10, "z": 20, "A": 26, "-": 6, "a": 6}


def by_rule(text: str) -> list[tuple[str, int, int]]:
    """Credentials that the fixed rules find, by start, then kind."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if m.end() - m.start(1) >= 6]
    if "AKIA" in text:
        found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


class Automaton:
    """Probabilistic automaton over character classes, inferred by state merging.

    Two states are compatible when, for each class and for the end, their frequencies
    differ by less than a Hoeffding bound, and so on for their successors.
    """

    def __init__(self, samples: list[str], alpha: float = 0.05) -> None:
        self.bound = math.sqrt(math.log(2 / alpha) / 2)
        self.next: list[dict[str, int]] = [{}]
        self.count: list[dict[str, int]] = [{}]
        for sample in samples:
            state = 0
            for c in sample.translate(_CLASSES):
                self.count[state][c] = self.count[state].get(c, 0) + 1
                if c not in self.next[state]:
                    self.next[state][c] = len(self.next)
                    self.next.append({})
                    self.count.append({})
                state = self.next[state][c]
            self.count[state][""] = self.count[state].get("", 0) + 1
        self._merge()
        self.shortest = min(map(len, samples), default=0)
        scores = sorted(self.score(s) for s in samples)
        #: Nearly all known credentials score at least this.
        self.least = scores[len(scores) // 50] if scores else math.inf

    def _merge(self) -> None:
        kept, border = [0], [(0, c) for c in sorted(self.next[0])]
        while border:
            parent, c = border.pop(0)
            state = self.next[parent][c]
            if state in kept:
                continue
            twin = next((k for k in kept if self._compatible(k, state)), None)
            if twin is None:
                kept.append(state)
                border += [(state, x) for x in sorted(self.next[state])]
            else:
                self.next[parent][c] = twin
                self._fold(twin, state)
                border += [(k, x) for k in kept for x in sorted(self.next[k])
                           if self.next[k][x] not in kept and (k, x) not in border]

    def _compatible(self, a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = sum(self.count[a].values()), sum(self.count[b].values())
            bound = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if any(abs(self.count[a].get(c, 0) / n - self.count[b].get(c, 0) / m) > bound
                   for c in self.count[a].keys() | self.count[b].keys()):
                return False
            todo += [(self.next[a][c], self.next[b][c]) for c in self.next[b] if c in self.next[a]
                     and m > 2]
        return True

    def _fold(self, into: int, state: int) -> None:
        todo = [(into, state)]
        while todo:
            into, state = todo.pop()
            for c, n in self.count[state].items():
                self.count[into][c] = self.count[into].get(c, 0) + n
            for c, after in self.next[state].items():
                if c in self.next[into]:
                    todo.append((self.next[into][c], after))
                else:
                    self.next[into][c] = after

    def score(self, text: str) -> float:
        """Mean log likelihood of a character, against one drawn evenly from all 62.

        The prior of each state counts as one character drawn evenly.
        """
        state, total = 0, 0.0
        for c in text.translate(_CLASSES):
            counts = self.count[state]
            chance = _SIZES.get(c, 1000) / 62
            total += math.log((counts.get(c, 0) + chance) / (sum(counts.values()) + 1) / chance)
            state = self.next[state].get(c, 0)
        return total / len(text)

    def fits(self, text: str) -> bool:
        """Whether a string is as long and as likely as the known credentials."""
        if len(text) < self.shortest:
            return False
        score = self.score(text)
        return score >= self.least and score * len(text) >= EVIDENCE


class Finder:
    """Find credentials in a column of texts by rule and by the learned formats."""

    def __init__(self, formats: dict[str, Automaton]) -> None:
        self.formats = formats

    def find(self, text: str) -> list[dict]:
        base = by_rule(text)
        spans = [{"kind": k, "start": a, "end": b, "base": True} for k, a, b in base]
        for m in _CANDIDATE.finditer(text):
            if (not any(a < m.end() and m.start() < b for _, a, b in base)
                    and any(f.fits(m[0]) for f in self.formats.values())):
                spans.append({"kind": "learned", "start": m.start(), "end": m.end(), "base": False})
        return sorted(spans, key=lambda s: (s["start"], KINDS.index(s["kind"])))

    def __call__(self, column: pa.Array) -> list[pa.Array]:
        return [pa.array([self.find(t) if t else [] for t in column.to_pylist()], SPAN_TYPE)]


def _known(column: pa.Array) -> list[pa.Array]:
    out = []
    for text in column.to_pylist():
        out.append([{"kind": k, "value": _ASSIGN.match(text, a)[1] if k == "assign" else text[a:b]}
                    for k, a, b in by_rule(text or "")])
    return [pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())])))]


def known_credentials(docs: DataFrame) -> DataFrame:
    """``kind`` and ``value`` of each distinct credential that the rules find in ``docs``."""
    known = add_columns(docs.select("text"), _known, "known array<struct<kind:string,value:string>>")
    return known.select(F.inline("known")).distinct()


def learn_formats(credentials: DataFrame, most: int = 300, longest: int = 200) -> Finder:
    """Learn one automaton for each ``kind`` from at most ``most`` of its ``value`` strings.

    Strings over ``longest`` characters are not learned from. A kind without any has no format.
    """
    spark, path = credentials.sparkSession, new_workspace(credentials.sparkSession, "credentials")
    credentials.where(F.length("value") <= longest).write.parquet(path)
    formats = {}
    for kind in KINDS[:3]:
        rows = (spark.read.parquet(path).where(F.col("kind") == kind)
                .orderBy(F.xxhash64("value"), "value").limit(most).collect())
        if rows:
            formats[kind] = Automaton([r.value for r in rows])
    return Finder(formats)


def find_credentials(docs: DataFrame, finder: Finder) -> DataFrame:
    """``docs`` with ``found``: kind, start and end of each credential, and whether a rule found it.

    Null and empty texts have none. A column ``found`` is replaced.
    """
    return add_columns(docs, finder, f"found {SPANS}")
