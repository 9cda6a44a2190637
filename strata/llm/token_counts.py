"""Token counts of a byte-level BPE tokenizer without producing ids.

A byte-level pre-tokenizer never puts a character and white space behind it
into one pre-token, so a text can be cut before every run of white space
without changing its tokens. Each task keeps a table from such a unit to its
number of pieces: the library encodes every distinct unit once, and a
document's count is the sum, over its distinct units, of frequency times
pieces. Nothing is shuffled; the table starts anew when it reaches
``max_units`` entries, which bounds its memory whatever the input.

Special strings inside a text count as the library counts them by default
(one token). Null and empty texts have no tokens.
"""

import json
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column
from tokenizers import Tokenizer

from strata.llm.text import text_function

#: Characters with the Unicode property White_Space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
UNIT = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
MAX_UNITS = 1_000_000


class PieceCounts:
    """Number of pieces of every distinct unit."""

    def __init__(self, tokenizer_path: str, max_units: int = MAX_UNITS):
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.max_units = max_units
        self.pieces: dict[str, int] = {}
        spec = json.loads(self.tokenizer.to_str())
        split = spec["pre_tokenizer"] or {}
        plain = split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
        spaced = any(t["lstrip"] or t["rstrip"] or re.search(f"[{SPACE}]", t["content"]) for t in spec["added_tokens"])
        if spec["normalizer"] or not plain or spaced:
            raise ValueError(f"{tokenizer_path}: units are independent only for plain byte-level tokenizers")

    def count(self, texts: list[bytes]) -> list[int]:
        frequencies = [Counter(UNIT.findall(t.decode())) for t in texts]
        if len(self.pieces) > self.max_units:
            self.pieces = {}
        new = list(set().union(*frequencies).difference(self.pieces))
        for start in range(0, len(new), 10_000):
            part = new[start:start + 10_000]
            encoded = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self.pieces.update(zip(part, map(len, encoded), strict=True))
        pieces = self.pieces
        return [sum(n * pieces[unit] for unit, n in found.items()) for found in frequencies]


def count_tokens(text: Column | str, tokenizer_path: str, max_units: int = MAX_UNITS) -> Column:
    """Number of tokens of ``text`` (bigint), without added special tokens, truncation or padding."""

    def prepare():
        table = PieceCounts(tokenizer_path, max_units)
        return lambda texts: pa.array(table.count(texts), pa.int64())

    return text_function(prepare, "bigint")(text)
