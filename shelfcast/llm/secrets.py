"""Credentials inside texts: keywords first, patterns only where a keyword stands."""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of secrets in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "github", "npm")

#: What follows a keyword, and the least length of the group or match that counts.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Tokens that end in a checksum: 30 random characters, then six for the CRC-32 of these.
CHECKED = {"github": re.compile(r"gh[pousr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"), "npm": re.compile(r"npm_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")}

KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "github": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
    "npm": ("npm_",),
}

DIGITS = string.digits + string.ascii_uppercase + string.ascii_lowercase


def checksum(text: str) -> str:
    """The CRC-32 of a token's random part as six base-62 digits."""
    value, out = zlib.crc32(text.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        out = DIGITS[digit] + out
    return out


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def _lower(text: str) -> str:
    """A-Z in lower case, every other character as it is, so that places stay the same."""
    return text.lower() if text.isascii() else text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def find_secrets(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, by start and kind.

    Matches of a kind never overlap: the leftmost wins, and one that is too short to count still
    covers its characters.
    """
    spans, free = [], dict.fromkeys(KINDS, 0)
    for last, (kind, length) in automaton.iter(_lower(text)):
        start = last - length + 1
        if start < free[kind]:
            continue
        if kind == "assign":
            match = ASSIGN.match(text, start)
            counts = match and len(match[2]) >= 6
        elif kind == "access":
            match = ACCESS.match(text, start)
            counts = match and len(match[0]) >= 20
        else:
            match = CHECKED[kind].match(text, start)
            counts = match and checksum(match[1]) == match[2]
        if match:
            free[kind] = match.end()
        if counts:
            spans.append((start, match.end(), kind))
    spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]  # no keyword announces these
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def _scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    automaton = _automaton()
    for texts in batches:
        yield pd.Series([[{"kind": k, "start": a, "end": b} for a, b, k in find_secrets(t or "", automaton)] for t in texts])


def secret_spans(texts: DataFrame, text_col: str = "text", name: str = "secrets") -> DataFrame:
    """Add a column with every secret of the whole text: array of (kind, start, end), by start.

    Places count code points from 0, ends are exclusive.  A null or empty text has none.  An
    existing column of that name is replaced.
    """
    scan = F.pandas_udf(_scan, "array<struct<kind: string, start: int, end: int>>")
    return texts.withColumn(name, scan(F.col(text_col).cast("string")))


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace every secret by ``mark``; overlapping ones become one mark.  Nulls stay null."""

    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = _automaton()
        for texts in batches:
            out = []
            for text in texts:
                spans = find_secrets(text, automaton) if text else []
                parts, done = [], 0
                for start, end, _ in spans:
                    if start >= done:
                        parts += [text[done:start], mark]
                    done = max(done, end)
                out.append("".join([*parts, text[done:]]) if spans else text)
            yield pd.Series(out, dtype=object)

    return docs.withColumn(text_col, F.pandas_udf(clean, "string")(F.col(text_col).cast("string")))
