"""Byte-level BPE encoding and decoding by a tree of joins.

A long piece is halved until its parts are short, and neighbours are then joined:
the tokens around the seam are encoded anew in a window that grows until the pairs
at its edges are what encoding their own bytes gives. A token sequence in which all
neighbouring pairs have that property is the encoding of the whole, so no token
outside the window can change.
"""

from __future__ import annotations

import base64
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: How texts are cut into pieces, each encoded by itself.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same cuts for Python's faster ``re``; they hold for texts of the Latin characters below, whose
#: letters, digits and spaces both modules see alike.
LATIN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"""
NOT_LATIN = "[^\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-\u024f]"
LEAF_BYTES = 32
#: Pieces that a worker remembers before it starts anew; this bounds memory, not results.
CACHED_PIECES = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a ``.tiktoken`` file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class ByteBpe:
    """Encodes pieces of text by merge ranks."""

    def __init__(self, ranks: dict[bytes, int], known: dict | None = None, pairs: dict | None = None):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.known: dict[str, list[int]] = {} if known is None else known
        self.pairs: dict[int, bool] = {} if pairs is None else pairs

    def merged(self, piece: bytes) -> list[int]:
        """Merge the pair of lowest rank, leftmost first, until none is left."""
        parts = [piece[k : k + 1] for k in range(len(piece))]
        get, none = self.ranks.get, 1 << 60
        pairs = [get(a + b, none) for a, b in zip(parts, parts[1:])]
        while pairs:
            low = min(pairs)
            if low == none:
                break
            k = pairs.index(low)
            parts[k] += parts.pop(k + 1)
            pairs.pop(k)
            if k:
                pairs[k - 1] = get(parts[k - 1] + parts[k], none)
            if k < len(pairs):
                pairs[k] = get(parts[k] + parts[k + 1], none)
        return [self.ranks[part] for part in parts]

    def apart(self, a: int, b: int) -> bool:
        """Whether the bytes of two neighbouring tokens are encoded as just these tokens."""
        found = self.pairs.get(a << 32 | b)
        if found is None:
            if len(self.pairs) >= CACHED_PIECES:
                self.pairs.clear()
            found = self.pairs[a << 32 | b] = self.merged(self.tokens[a] + self.tokens[b]) == [a, b]
        return found

    def leaf(self, piece: bytes) -> list[int]:
        """Encode a short part: the longest tokens whose neighbours stay apart, going back where none fits."""
        get, out, at, end, n = self.ranks.get, [], 0, len(piece), len(piece)
        while at < n:
            while end > at:
                token = get(piece[at:end])
                if token is not None and (self.apart(out[-1], token) if out else end < n or self.merged(piece) == [token]):
                    break
                end -= 1
            if end > at:
                out.append(token)
                at, end = end, n
            else:  # no token fits here: take a shorter one before it
                end = at - 1
                at -= len(self.tokens[out.pop()])
        return out

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two encoded neighbours put together."""
        i = j = 1
        while True:
            i, j = min(i, len(left)), min(j, len(right))
            window = self.merged(b"".join(self.tokens[t] for t in left[len(left) - i :] + right[:j]))
            left_holds = i == len(left) or self.apart(left[-i - 1], window[0])
            right_holds = j == len(right) or self.apart(window[-1], right[j])
            if left_holds and right_holds:
                return left[: len(left) - i] + window + right[j:]
            i, j = i if left_holds else 2 * i, j if right_holds else 2 * j

    def encode_piece(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        return self._tree(piece)

    def _tree(self, piece: bytes) -> list[int]:
        if len(piece) <= LEAF_BYTES:
            return self.leaf(piece)
        half = len(piece) // 2
        return self.join(self._tree(piece[:half]), self._tree(piece[half:]))


def encoded(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token ids of each text: ``doc_id``, ``ids`` (array of int).

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A NULL or empty
    text has no ids. There are no special tokens: their strings are ordinary text.
    """
    # a worker keeps the broadcast value, and with it the pieces it has met, from task to task
    shared = docs.sparkSession.sparkContext.broadcast((ranks, {}, {}))

    def run(batches):
        import regex

        bpe = ByteBpe(*shared.value)
        known = bpe.known
        pieces, latin_pieces, odd = regex.compile(PATTERN).findall, re.compile(LATIN_PATTERN).findall, re.compile(NOT_LATIN).search
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part, lists = batch.slice(start, 256), []
                for text in part.column(1).to_pylist():
                    ids: list[int] = []
                    text = text or ""
                    for piece in pieces(text) if odd(text) else latin_pieces(text):
                        found = known.get(piece)
                        if found is None:
                            found = bpe.encode_piece(piece.encode())
                            if len(known) >= CACHED_PIECES:
                                known.clear()
                            if len(piece) <= LEAF_BYTES:
                                known[piece] = found
                        ids += found
                    lists.append(np.array(ids, dtype=np.int32))
                ends = np.cumsum([0, *map(len, lists)])
                ids_column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(lists)))
                yield pa.RecordBatch.from_arrays([part.column(0), ids_column], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def joined_tokens(tokens: list[bytes]) -> bytes:
    """Concatenate decoded halves up the tree."""
    if len(tokens) <= 4096:
        return b"".join(tokens)
    half = len(tokens) // 2
    return joined_tokens(tokens[:half]) + joined_tokens(tokens[half:])


def decoded(encodings: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Bytes of each id list: ``encodings`` (``doc_id``, ``ids``) with ``bytes`` added; NULL gives none."""
    vocabulary = encodings.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        tokens = np.empty(max(vocabulary.value.values()) + 1, dtype=object)
        for token, rank in vocabulary.value.items():
            tokens[rank] = token
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [joined_tokens(tokens[i.values.to_numpy()].tolist()) if i.is_valid else b"" for i in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "bytes"])

    return encodings.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, bytes binary")
