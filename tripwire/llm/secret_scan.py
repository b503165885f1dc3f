"""Secrets in texts: known formats, and strings too random to be words.

Every run of key characters is scanned by a window that slides one character
at a time. The window's Shannon entropy is kept up to date from counts: a
character enters, one leaves, and only their two terms change. Windows above
the limit of their character class (hexadecimal digits alone reach at most 4
bits) mark the run as random; a key after a name and ``=`` is so judged by its
own class. What the allow list matches, such as UUIDs, is cut out of the run,
and the rest is scanned; known formats are reported in any case.
"""

from __future__ import annotations

import re
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.llm.text import text_udf

NAMES = ("password", "passwd", "secret", "token", "api_?key")
KINDS = ("assign", "access", "hex", "random")

WINDOW = 20
RUN = re.compile(rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}")
#: By character class: what a window of random characters nearly always exceeds and words or numbers don't.
CLASSES = ((re.compile(rf"[0-9a-fA-F]{{{WINDOW},}}"), 3.0), (re.compile(rf"[A-Z2-7]{{{WINDOW},}}"), 3.5), (RUN, 3.75))
#: Parts of runs that look random but aren't secret: UUIDs, sample keys of documentation, and words with "example".
ALLOWED = re.compile(
    r"(?<![0-9A-Za-z])[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}(?![0-9A-Za-z])"
    r"|(?<![0-9A-Za-z+/])[0-9A-Za-z+/]{30}EXAMPLEKEY(?![0-9A-Za-z+/])|(?<![0-9A-Za-z])[0-9A-Za-z]*(?i:example)[0-9A-Za-z]*"
)
DIGIT, LETTER = re.compile("[0-9]"), re.compile("[A-Za-z]")


def either_case(pattern: str) -> str:
    """A-Z and a-z alike, and no other letters: the flag for it would let U+017F pass for an s."""
    return re.sub("[a-z]", lambda m: f"[{m[0]}{m[0].upper()}]", pattern)


ASSIGN = re.compile("(" + "|".join(map(either_case, NAMES)) + r""")["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
HINTS = ("password", "passwd", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

_TERM = [0.0, *(n * log2(n) for n in range(1, WINDOW + 1))]


def highest_entropy(run: str, window: int = WINDOW) -> float:
    """The highest Shannon entropy, in bits a character, of the windows of a run."""
    counts: dict[str, int] = {}
    total = least = 0.0  # of n * log2(n)
    for i, new in enumerate(run):
        n = counts.get(new, 0)
        counts[new] = n + 1
        total += _TERM[n + 1] - _TERM[n]
        if i >= window:
            n = counts[run[i - window]]
            counts[run[i - window]] = n - 1
            total += _TERM[n - 1] - _TERM[n]
            least = min(least, total)
        elif i == window - 1:
            least = total
    return log2(window) - least / window if len(run) >= window else 0.0


def is_random(part: str) -> bool:
    """Whether a window exceeds the limit of a class that all its characters have. Strings without digits or without letters are words and numbers."""
    return any(
        DIGIT.search(m[0]) and LETTER.search(m[0]) and highest_entropy(m[0]) >= limit
        for kind, limit in CLASSES for m in kind.finditer(part)
    )


def secrets_in(text: str) -> list[tuple[int, int, str]]:
    """(start, kind's place in KINDS, end) of each secret, sorted."""
    found = []
    lower = text.lower()
    if any(x in lower for x in HINTS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    for m in RUN.finditer(text):
        begin = m.start()
        for start, end in [*(x.span() for x in ALLOWED.finditer(text, *m.span())), (m.end(), m.end())]:
            if start - begin >= WINDOW and is_random(text[begin:start]):
                found.append((begin, 3, start))
            begin = end
    return sorted(found)


@text_udf("array<struct<kind: string, start: bigint, end: bigint>>")
def secrets(text: pa.Array) -> pa.Array:
    """The secrets of each text by start, then kind; positions count code points, and end is exclusive. A null has none."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    return pa.array([[(KINDS[k], a, b) for a, k, b in secrets_in(x or "")] for x in text.to_pylist()], kind)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets`` to every document, replacing a column of that name. The text isn't moved between executors."""
    return docs.withColumn("secrets", secrets(F.col("text")))
