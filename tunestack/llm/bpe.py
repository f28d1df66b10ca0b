"""Byte-level BPE from a file of ranks, encoding and decoding.

A pre-token that is a vocabulary entry as a whole is found with one look-up in a minimal perfect
hash table. Any other one starts as single bytes in a linked list; a heap of neighbouring pairs gives
the pair of lowest rank, which is merged until no pair is in the vocabulary.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush, heapreplace
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tunestack.llm.columns import whole_text
from tunestack.llm.tokens import AFTER_LINE, FIRST, text_batches, WordCachedEncoder

#: How text is split before encoding: contractions, letters, digits, other characters, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer pieces are rare and not remembered.
LONG_PIECE = 64


class PerfectHash:
    """Minimal perfect hash table from byte strings to their positions in ``keys``.

    Keys fall into buckets by hash. Buckets are placed from the largest on, each with the first
    displacement that sends its keys to free slots; a bucket of one key names its slot instead.
    """

    def __init__(self, keys: list[bytes]):
        import xxhash

        self.hash = xxhash.xxh3_64_intdigest
        self.size = len(keys)
        self.buckets = self.size // 3 + 1
        groups: list[list[int]] = [[] for _ in range(self.buckets)]
        hashes = [self.hash(key) for key in keys]
        for i, value in enumerate(hashes):
            groups[value % self.buckets].append(i)
        slots: list = [None] * self.size
        self.shift = [0] * self.buckets
        order = sorted(range(self.buckets), key=lambda b: -len(groups[b]))
        for bucket in order:
            group, shift = groups[bucket], 0
            if len(group) < 2:
                break
            places = self._slots(hashes, group, shift)
            while len(set(places)) < len(places) or any(slots[p] is not None for p in places):
                shift += 1
                places = self._slots(hashes, group, shift)
            self.shift[bucket] = shift
            for i, place in zip(group, places):
                slots[place] = i
        free = [place for place, i in enumerate(slots) if i is None]
        for bucket in order:
            if len(groups[bucket]) == 1:
                place = free.pop()
                slots[place], self.shift[bucket] = groups[bucket][0], -place - 1
        self.places = slots
        self.keys = [keys[i] for i in slots]

    def _slot(self, value: int, shift: int) -> int:
        value = (value ^ shift * 0x9E3779B97F4A7C15) * 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF
        return (value >> 24) % self.size

    def _slots(self, hashes: list[int], group: list[int], shift: int) -> list[int]:
        return [self._slot(hashes[i], shift) for i in group]

    def find(self, key: bytes) -> int:
        """The key's position, or -1."""
        if not self.size:
            return -1
        value = self.hash(key)
        shift = self.shift[value % self.buckets]
        slot = self._slot(value, shift) if shift >= 0 else -shift - 1
        return self.places[slot] if self.keys[slot] == key else -1


class RankedBpe(WordCachedEncoder):
    """Encoder and decoder for a vocabulary of (token, rank) pairs, given as a base64 text file."""

    def __init__(self, path: str, entries: int = 600_000, pieces: int = 300_000):
        import regex

        with open(path, "rb") as lines:
            pairs = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
        self._remember(entries)
        self.tokens = {rank: token for rank, token in pairs}
        self.ranks = [rank for rank, _ in pairs]
        self.table = PerfectHash([token for _, token in pairs])
        self.pieces = regex.compile(SPLIT).findall
        self.known = lru_cache(pieces)(self._piece)  # words that differ in punctuation only share pieces
        self.bytes = [self.rank(bytes([i])) for i in range(256)]
        self.span = self.ranks[-1] + 1 if pairs else 1
        self.merges: dict[int, int] = {}  # both ranks of a pair in one number: the rank of what they make
        for rank, token in pairs:
            for cut in range(1, len(token)):
                left, right = self.rank(token[:cut]), self.rank(token[cut:])
                if left >= 0 and right >= 0:
                    self.merges[left * self.span + right] = rank

    def rank(self, token: bytes) -> int:
        found = self.table.find(token)
        return self.ranks[found] if found >= 0 else -1

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Ids of a piece that is not a vocabulary entry."""
        rank_of, span, end = self.merges.get, self.span, len(piece)
        ids = [self.bytes[b] for b in piece]
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        found = [rank_of(a * span + b) for a, b in zip(ids, ids[1:])]  # what each token makes with the next one
        # An entry is rank * end + place: the lowest rank comes first, and of equal ones the leftmost.
        heap = [rank * end + i for i, rank in enumerate(found) if rank is not None]
        heapify(heap)
        found.append(None)
        while heap:
            rank, i = heap[0] // end, heap[0] % end
            if found[i] != rank:
                heappop(heap)  # one of the two has been merged since
                continue
            j = after[i]
            ids[i], ids[j], found[j] = rank, -1, None
            after[i] = k = after[j]
            made = None
            if k < end:
                before[k] = i
                made = rank_of(rank * span + ids[k])
            found[i] = made
            if made is None:
                heappop(heap)
            else:
                heapreplace(heap, made * end + i)
            h = before[i]
            if h >= 0:
                found[h] = made = rank_of(ids[h] * span + rank)
                if made is not None:
                    heappush(heap, made * end + h)
        return tuple([x for x in ids if x >= 0])

    def _piece(self, piece: str) -> tuple[int, ...]:
        raw = piece.encode()
        rank = self.rank(raw)
        return (rank,) if rank >= 0 else self.merge(raw)

    def _encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for piece in self.pieces(text):
            ids += self.known(piece) if len(piece) <= LONG_PIECE else self._piece(piece)
        return ids

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(self._encode(text), "<u4") for text in texts]

    def _learn(self, keys: Iterable[str]) -> None:
        gaps = {AFTER_LINE: "\n", FIRST: ""}
        for key in keys:
            gap = gaps.get(key[:1])
            ids = self._encode(" " + key if gap is None else gap + key[1:])
            self.cache[key] = pack(f"<{len(ids)}I", *ids)

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def _digest(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@lru_cache(1)
def shared_bpe(path: str) -> RankedBpe:
    """The encoder of this Python process, which its tasks use one after another."""
    return RankedBpe(path)


def encode_and_decode(docs: DataFrame, ranks: str) -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and decoded_sha256. A
    null text counts as empty and has no tokens; strings of special tokens are ordinary text; an
    empty table gives an empty result; other columns of ``docs`` are not read.
    """
    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared_bpe(ranks)
        names = {rank: str(rank) for rank in bpe.ranks}
        for table in tables:
            rows = []
            for _, texts in text_batches(table):
                for raw in bpe.encode(texts):
                    ids = np.frombuffer(raw, "<u4").tolist()
                    rows.append((len(ids), _digest(",".join(map(names.__getitem__, ids)).encode()), _digest(bpe.decode(ids))))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [table["doc_id"], *map(pa.array, zip(*rows))], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", whole_text(docs).alias("text")).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
