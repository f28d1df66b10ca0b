"""Byte-level BPE token ids of whole texts from a tokenizers file, each distinct word encoded once."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from threading import Lock, Timer

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Keys of the cache: a word stands for itself after a space; these mark one after a line feed and a text's first.
AFTER_LINE, FIRST = "\x00", "\x01"
SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
UNEVEN = re.compile(r"\s\s|\A\s|\s\Z")
#: Without these, only single spaces and line feeds can stand between words.
MAYBE_UNEVEN = ["  ", " \n", "\n ", "\n\n", *(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n")]
CHUNK_WORDS = 10_000
#: Spark keeps idle Python processes for a while; an encoder's words leave their memory after this many seconds.
IDLE_SECONDS = 3.0


def is_uneven(text: str) -> bool:
    """Whether white space stands at an end of the text or next to other white space."""
    if text[:1].isspace() or text[-1:].isspace():
        return True
    return any(x in text for x in MAYBE_UNEVEN) and UNEVEN.search(text) is not None


class WordCachedEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids, equal to encoding each whole text.

    Byte-level pre-tokenization always cuts before a space that stands between two visible
    characters, and around a single line feed between two of them, so the words there can be encoded
    one by one and remembered: up to ``entries`` words of late, and as many from before them, of
    which those that come again count as new.
    """

    def __init__(self, path: str, entries: int = 400_000):
        from tokenizers import Tokenizer

        # A task has one core, and memory that more threads take isn't given back.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        size = self.tokenizer.get_vocab_size()
        tokens = [self.tokenizer.id_to_token(i) or "" for i in range(size)]
        self.after_space = np.array([t.startswith("Ġ") for t in tokens])
        self.line_feed = np.array([t == "Ċ" for t in tokens])
        self._remember(entries)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype="<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    @staticmethod
    def split(text: str) -> list[str] | None:
        """Cache keys of the words that make up a text; None when it has to be encoded as a whole."""
        if AFTER_LINE in text or FIRST in text:
            return None
        cut = SAFE_CUT.split(text) if is_uneven(text) else text.replace("\n", " " + AFTER_LINE).split(" ")
        cut[0] = FIRST + cut[0]
        return cut

    def _learn(self, keys: Iterable[str]) -> None:
        spaced, fed, odd = [], [], []
        for key in keys:
            if key[:1] == AFTER_LINE:
                fed.append(key)
            elif key[:1] == FIRST or not key or " " in key or key[0].isspace() or key[-1].isspace():
                odd.append(key)
            else:
                spaced.append(key)
        for group, gap, skip, starts in ((spaced, " ", 0, self.after_space), (fed, "\n", 1, self.line_feed)):
            chunks = [group[i:i + CHUNK_WORDS] for i in range(0, len(group), CHUNK_WORDS)]
            for chunk, ids in zip(chunks, self._ids([gap + gap.join(k[skip:] for k in c) for c in chunks])):
                cuts = np.flatnonzero(starts[ids])
                if len(cuts) != len(chunk):
                    odd.extend(chunk)
                    continue
                raw, ends = ids.tobytes(), [*(cuts[1:] * 4).tolist(), len(ids) * 4]
                self.cache.update(zip(chunk, [raw[a:b] for a, b in zip((cuts * 4).tolist(), ends)]))
        texts = [k[1:] if k[:1] == FIRST else "\n" + k[1:] if k[:1] == AFTER_LINE else " " + k for k in odd]
        self.cache.update(zip(odd, [x.tobytes() for x in self._ids(texts)]))

    def _remember(self, entries: int) -> None:
        """Begin with an empty cache."""
        self.entries, self.cache, self.older = entries, {}, {}
        self.lock, self.idle = Lock(), None

    def forget(self) -> None:
        """Give up all remembered words."""
        with self.lock:
            self.cache, self.older = {}, {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as bytes, four for each id."""
        if self.idle:
            self.idle.cancel()
        with self.lock:
            encoded = self._encode_all(texts)
        self.idle = Timer(IDLE_SECONDS, self.forget)
        self.idle.daemon = True
        self.idle.start()
        return encoded

    def _encode_all(self, texts: list[str]) -> list[bytes]:
        if len(self.cache) > self.entries:
            self.cache, self.older = {}, self.cache
        split = [self.split(text) for text in texts]
        new: set[str] = set()
        for keys in split:
            new.update(keys or ())
        new -= self.cache.keys()
        back = new & self.older.keys()
        self.cache.update((k, self.older[k]) for k in back)
        self._learn(new - back)
        known = self.cache
        return [self._ids([text])[0].tobytes() if keys is None else b"".join([known[k] for k in keys])
                for text, keys in zip(texts, split)]


@lru_cache(1)
def shared_encoder(path: str) -> WordCachedEncoder:
    """The encoder of this Python process, which its tasks use one after another."""
    return WordCachedEncoder(path)


def text_batches(table: pa.RecordBatch, most_bytes: int = 2 << 20) -> Iterator[tuple[list[int], list[str]]]:
    """doc_ids and texts of a table in slices of about ``most_bytes``, so that few texts are Python strings at a time."""
    lengths = pc.binary_length(table["text"]).to_numpy(zero_copy_only=False)
    ends = np.searchsorted(np.cumsum(lengths), np.arange(most_bytes, lengths.sum() + most_bytes, most_bytes)) + 1
    start = 0
    for end in [*np.unique(np.minimum(ends, len(table))).tolist(), len(table)]:
        if end > start:
            part = table.slice(start, end - start)
            yield part["doc_id"].to_pylist(), part["text"].to_pylist()
            start = end
