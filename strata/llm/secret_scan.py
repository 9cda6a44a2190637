"""Finding credentials in texts by known formats and by local randomness.

Known formats are assignments to a credential name, access key ids and long
hexadecimal strings. Beyond them, every long string of key characters is
scanned per character class with a sliding window whose Shannon entropy is
kept up to date from the counts of the characters entering and leaving it.
Windows that are random enough and hold digits are merged into spans. Spans
that match the allow list, and spans inside a known format's, are left out.

Texts are first screened with byte searches for what a match must contain,
so the patterns run only on texts that can match. Null texts are empty.
"""

import math
import re
from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column

from strata.llm.text import text_function

ASSIGN = re.compile(
    r"""(?:(?ia:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")


@dataclass(frozen=True)
class EntropyClass:
    """A character class, the window slid over its runs, and the entropy in bits per character that counts as random."""

    kind: str
    characters: str
    window: int
    bits: float


CLASSES = (
    EntropyClass("entropy_hex", "0-9a-f", 20, 3.0),
    EntropyClass("entropy_upper", "A-Z0-9", 16, 3.4),
    EntropyClass("entropy_base64", "A-Za-z0-9+/_=-", 20, 3.9),
)
KINDS = ("assign", "access", "hex", *(c.kind for c in CLASSES))

# Letters in the order of words (lower, Capitalised, camelCase or upper case), with numbers around them. Slashes are
# common in base64 too, so a path needs such words between all of them. Nothing is tried twice: time stays linear.
_WORD = r"[0-9]*+[A-Z]*+[a-z]*+(?:[A-Z][a-z]++)*+[A-Z]?+[0-9]*+[a-z]*+[0-9]*+"
_NAME = rf"{_WORD}(?:[_=+-]++{_WORD})*+"

#: Random-looking strings that are no secrets: UUIDs, dates and counters with separators, paths, documentation samples.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"[0-9_/=+-]+",
    rf"{_NAME}(?:/{_NAME}){{3,}}+",
    r".*EXAMPLE.*",
)

_KEY_CHARACTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_AS_KEY = bytes(107 if i in _KEY_CHARACTERS else 32 for i in range(256))

Span = tuple[int, str, int]


def random_runs(run: str, window: int, bits: float) -> list[tuple[int, int]]:
    """Merged ranges of ``run`` covered by windows with at least ``bits`` of entropy and two digits.

    With counts c of the characters in a window of w, the entropy is
    log2(w) - sum(c log2 c) / w; moving the window changes two counts.
    """
    weight = [0.0, *(c * math.log2(c) for c in range(1, window + 1))]
    most = (math.log2(window) - bits) * window + 1e-9
    counts: dict[str, int] = {}
    total, digits, found = 0.0, 0, []
    for end, char in enumerate(run, 1):
        if end > window:
            gone = run[end - window - 1]
            n = counts[gone]
            counts[gone] = n - 1
            total += weight[n - 1] - weight[n]
            digits -= gone.isdigit()
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += weight[n + 1] - weight[n]
        digits += char.isdigit()
        if end >= window and total <= most and digits >= 2:
            start = end - window
            if found and start <= found[-1][1]:
                found[-1] = (found[-1][0], end)
            else:
                found.append((start, end))
    return found


class SecretScanner:
    def __init__(self, classes: tuple[EntropyClass, ...] = CLASSES, allowed: tuple[str, ...] = ALLOWED):
        self.classes = [(c, re.compile(f"[{c.characters}]{{{c.window},}}")) for c in classes]
        self.allowed = re.compile("|".join(f"(?:{p})" for p in allowed)) if allowed else None
        self.order = {kind: i for i, kind in enumerate((*KINDS[:3], *(c.kind for c in classes)))}
        self.key_run = b"k" * min([20, *(c.window for c in classes)])  # access key ids have 20 characters, hex strings 24

    def known(self, raw: bytes, text: str) -> list[Span]:
        lowered = raw.lower()
        found: list[Span] = []
        if any(name in lowered for name in NAMES):
            found += [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
        if b"AKIA" in raw:
            found += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
        return found + [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]

    def random(self, text: str, known: list[Span]) -> list[Span]:
        found = []
        starts = sorted(start for start, _, _ in known)
        # The furthest end of all known spans up to each one.
        reach = [0, *accumulate((end for _, _, end in sorted(known)), max)]
        for entropy_class, pattern in self.classes:
            for m in pattern.finditer(text):
                for a, b in random_runs(m[0], entropy_class.window, entropy_class.bits):
                    start, end = m.start() + a, m.start() + b
                    inside = end <= reach[bisect_right(starts, start)]
                    if not inside and not (self.allowed and self.allowed.fullmatch(text, start, end)):
                        found.append((start, entropy_class.kind, end))
        return found

    def scan(self, raw: bytes) -> list[Span]:
        """(start, kind, end) in code points, ordered by start and kind."""
        has_key = self.key_run in raw.translate(_AS_KEY)
        lowered = raw.lower()
        if not has_key and not any(name in lowered for name in NAMES):
            return []
        text = raw.decode()
        known = self.known(raw, text)
        found = known + self.random(text, known) if has_key else known
        return sorted(found, key=lambda s: (s[0], self.order[s[1]], s[2]))


def find_secrets(
    text: Column | str, classes: tuple[EntropyClass, ...] = CLASSES, allowed: tuple[str, ...] = ALLOWED
) -> Column:
    """Spans of likely secrets in ``text``: array of (kind, start, end), in code points, end exclusive."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def prepare():
        scanner = SecretScanner(classes, allowed)
        return lambda texts: pa.array(
            [[{"kind": k, "start": a, "end": b} for a, k, b in scanner.scan(t)] for t in texts], pa.list_(span)
        )

    return text_function(prepare, "array<struct<kind:string,start:bigint,end:bigint>>")(text)
