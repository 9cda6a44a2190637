"""SentencePiece encoding and decoding through a table of distinct chunks.

No piece of the vocabulary holds a white-space marker after another
character, and none joins a line break to anything, so no merge crosses such
a place. A text therefore falls into chunks (markers with the word behind
them, or one line break) that are segmented independently of each other.
Each task keeps a table from chunk to ids: chunks not seen before are
segmented once, in one call per slice of texts, and the ids are joined back
in text order. Nothing is shuffled, and the table starts anew when it reaches
``max_chunks`` entries, which bounds its memory whatever the input.

Null and empty texts have no pieces, only the begin and end ids.
"""

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.llm.text import text_function

MARKER = "▁"
CHUNK = re.compile(r" *[^ \n]+|\n| +")
MAX_CHUNKS = 150_000


@cache
def _model(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


class ChunkTable:
    """Ids of every distinct chunk, as packed 32-bit integers."""

    def __init__(self, model_path: str, max_chunks: int = MAX_CHUNKS):
        self.model = _model(model_path)
        self.max_chunks = max_chunks
        self.ids: dict[str, bytes] = {}
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        if any(MARKER in piece.lstrip(MARKER) or "\n" in piece for piece in pieces):
            raise ValueError(f"{model_path}: pieces cross white space or line breaks, so chunks depend on each other")
        self.lead = len(self.model.encode("\n"))

    def segment(self, chunks: list[str]) -> None:
        """Add the ids of new chunks. The line break put in front takes the marker that starts every text."""
        for chunk, ids in zip(chunks, self.model.encode([f"\n{c}" for c in chunks], num_threads=1), strict=True):
            self.ids[chunk] = np.asarray(ids[self.lead:], np.int32).tobytes()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Packed ids of each text, without begin and end ids."""
        chunked = [CHUNK.findall(" " + t.decode().replace(MARKER, " ")) if t else [] for t in texts]
        if len(self.ids) > self.max_chunks:
            self.ids = {}
        new = set().union(*chunked).difference(self.ids)
        self.segment(list(new))
        return [b"".join(map(self.ids.__getitem__, chunks)) for chunks in chunked]


def encode_pieces(text: Column | str, model_path: str, max_chunks: int = MAX_CHUNKS) -> Column:
    """Ids of ``text`` with begin and end ids, as array<int>, equal to the library's encoding."""

    def prepare():
        table = ChunkTable(model_path, max_chunks)
        begin, end = (np.int32(i).tobytes() for i in (table.model.bos_id(), table.model.eos_id()))

        def compute(texts: list[bytes]) -> pa.Array:
            packed = [begin + ids + end for ids in table.encode(texts)]
            offsets = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
            return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), np.int32)))

        return compute

    return text_function(prepare, "array<int>")(text)


def _each_ids(ids: pa.Array) -> Iterator[np.ndarray]:
    values, offsets = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
    return (values[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True))


def decode_pieces(ids: Column | str, model_path: str) -> Column:
    """Text of an id array, by the library's decode; null as empty."""

    def run(batch: pa.Array) -> pa.Array:
        model = _model(model_path)
        return pa.array([model.decode(x.tolist()) if len(x) else "" for x in _each_ids(batch)], pa.string())

    return F.arrow_udf(run, "string")(ids)


def packed_ids(ids: Column | str) -> Column:
    """An id array as little-endian unsigned 32-bit integers."""

    def run(batch: pa.Array) -> pa.Array:
        return pa.array([x.astype("<u4").tobytes() for x in _each_ids(batch)], pa.binary())

    return F.arrow_udf(run, "binary")(ids)
