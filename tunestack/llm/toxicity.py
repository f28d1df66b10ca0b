"""Toxicity by a classifier chain over the words that a document contains.

The categories are predicted one after another. Each has a linear model over the words and over the
probabilities of the categories before it. In training, those probabilities are out-of-fold: each
document gets them from models that have not seen it, as will be the case in use.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestack.llm.buffers import text_bytes
from tunestack.llm.columns import whole_text
from tunestack.llm.linear import Sparse, softmax, train
from tunestack.llm.ngram_join import word_hashes

#: The chain: any abuse, then abuse in many words. A severe document has at least the median number of abusive words.
CATEGORIES = ("toxic", "severe")
FOLDS = 3
#: Words are runs of ASCII letters and non-ASCII characters.
NOT_LETTER = np.array([not (chr(b).isalpha() if b < 128 else True) for b in range(256)])


@dataclass
class ToxicityChain:
    """``words`` are sorted hashes; each category has their weights, a bias and weights for earlier categories."""

    words: np.ndarray
    weights: np.ndarray

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of each category for each of the concatenated texts."""
        size, categories = len(self.words), self.weights.shape[1]
        out = np.zeros((len(offsets) - 1, categories))
        if not size:
            return out
        hashes, ends = word_hashes(data, offsets, NOT_LETTER)
        place = np.minimum(np.searchsorted(self.words, hashes), size - 1)
        hit = np.flatnonzero(self.words[place] == hashes)
        once = np.unique((np.searchsorted(ends, hit, side="right") - 1) * size + place[hit])
        for k in range(categories):
            scores = np.bincount(once // size, self.weights[once % size, k], len(out)) + self.weights[size, k]
            scores += out[:, :k] @ self.weights[size + 1:size + 1 + k, k]
            out[:, k] = 1 / (1 + np.exp(-scores))
        return out


def _scores(weights: np.ndarray, examples: list[Sparse]) -> np.ndarray:
    return np.array([softmax(values @ weights[at])[1] for at, values in examples])


def fit(texts: list[str], toxic: np.ndarray, min_docs: int = 3) -> ToxicityChain:
    """Train the chain on whole texts; words in fewer than ``min_docs`` of them are not used."""
    if len(set(toxic.tolist())) < 2:
        return ToxicityChain(np.zeros(0, np.uint64), np.zeros((1, len(CATEGORIES))))
    found = []
    for text in texts:
        raw = np.frombuffer(text.encode(), np.uint8)
        found.append(np.unique(word_hashes(raw, np.array([0, len(raw)]), NOT_LETTER)[0]))
    words, docs = np.unique(np.concatenate(found), return_counts=True)
    words = words[docs >= min_docs]
    at = [np.flatnonzero(np.isin(words, x, assume_unique=True)) for x in found]
    size = len(words)
    in_toxic = np.bincount(np.concatenate([x for x, t in zip(at, toxic) if t]), minlength=size)
    in_clean = np.bincount(np.concatenate([x for x, t in zip(at, toxic) if not t]), minlength=size)
    abusive = (in_toxic >= 0.02 * toxic.sum()) & (in_clean * 20 <= in_toxic)
    counts = np.array([int(abusive[x].sum()) for x in at])
    targets = [toxic, toxic & (counts >= max(1, np.median(counts[toxic == 1])))]

    examples: list[Sparse] = [(np.append(x, size), np.ones(len(x) + 1)) for x in at]
    fold, chain = np.arange(len(texts)) % FOLDS, []
    features = size + 1 + len(targets)
    for k, target in enumerate(targets):
        def learn(rows: np.ndarray, known: list[Sparse] = examples, y: np.ndarray = target) -> np.ndarray:
            return train([known[i] for i in rows], y[rows], features, 2, epochs=8, alpha=1.0, l1=3.0, l2=0.01)

        unseen = np.zeros(len(texts))
        for f in range(FOLDS if k + 1 < len(targets) else 0):
            unseen[fold == f] = _scores(learn(np.flatnonzero(fold != f)), [examples[i] for i in np.flatnonzero(fold == f)])
        weights = learn(np.arange(len(texts)))
        chain.append(weights[:, 1] - weights[:, 0])
        examples = [(np.append(a, size + 1 + k), np.append(v, p)) for (a, v), p in zip(examples, unseen)]
    chain = np.stack(chain, axis=1)
    used = np.append(np.abs(chain[:size]).max(axis=1) > 0, np.ones(features - size, bool))
    return ToxicityChain(words[used[:size]], chain[used])


def score_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 1500, most_chars: int = 50_000,
                   threshold: float = 0.3) -> DataFrame:
    """Probability of each toxicity category for every whole text.

    The chain learns from documents with a ``toxic`` label of 0 or 1: at most ``per_class`` of each,
    picked by a hash of their doc_id, none longer than ``most_chars`` characters. Returns doc_id,
    toxic and severe (probabilities) and is_toxic (toxic reaches ``threshold``). Null and empty texts
    are scored by the bias alone; without labels of both kinds all scores are 0; other columns of
    ``docs`` are not read.
    """
    known = labels.filter("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    short = docs.filter(F.char_length("text") <= most_chars).select("doc_id")
    known = known.join(short, "doc_id", "left_semi")
    clean, toxic = (known.filter(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for kind in (0, 1))
    picked = clean.unionAll(toxic)
    rows = docs.select("doc_id", "text").join(picked, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").collect()
    chain = fit([r["text"] for r in rows], np.array([r["toxic"] for r in rows], np.int64))

    def predict(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            data, offsets = text_bytes(table["text"])
            first = 0
            while first < len(table):
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + (1 << 19), side="right")) - 1)
                found = chain.predict(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
                yield pa.RecordBatch.from_arrays(
                    [table["doc_id"].slice(first, last - first), pa.array(found[:, 0]), pa.array(found[:, 1]),
                     pa.array(found[:, 0] >= threshold)], ["doc_id", *CATEGORIES, "is_toxic"])
                first = last

    return docs.select("doc_id", whole_text(docs).alias("text")).mapInArrow(
        predict, "doc_id long, toxic double, severe double, is_toxic boolean")
