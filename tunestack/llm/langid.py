"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestack.llm.columns import whole_text
from tunestack.llm.linear import Sparse, softmax, temperature, train

LETTER_OR_NUMBER_SIGN = re.compile(r"[^\W\d_]")
UNKNOWN = "und"
FEATURE_BITS = 16
GRAMS = (1, 2, 3)
#: Brings the values of a document to about 1, whatever its length.
SCALE = 30.0


def has_letter(text: str) -> bool:
    """Whether a text has a letter of any alphabet; signs such as a half or a raised two are none."""
    return any(found.group().isalpha() for found in LETTER_OR_NUMBER_SIGN.finditer(text))


def gram_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of all texts one after another, and len(texts) + 1 offsets.

    Each text is lower-cased and put between two spaces; n-grams don't cross texts.
    """
    padded = [f" {text.lower()} " for text in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(x) for x in padded], dtype=np.int64)
    found = np.full((len(codes), len(GRAMS)), -1, np.int32)
    for column, size in enumerate(GRAMS):
        hashes = np.full(len(codes) - size + 1, size, np.uint32) if len(codes) >= size else np.zeros(0, np.uint32)
        for i in range(size):
            hashes = (hashes ^ codes[i:i + len(hashes)]) * np.uint32(0x01000193)
            hashes ^= hashes >> np.uint32(15)
        found[:len(hashes), column] = hashes >> np.uint32(32 - FEATURE_BITS)
    for size in range(1, max(GRAMS)):
        late = (ends[:, None] - np.arange(1, size + 1)).ravel()
        found[late[late >= 0], [i for i, g in enumerate(GRAMS) if g == size + 1][0]] = -1
    keep = found.ravel() >= 0
    counts = np.concatenate([[0], np.cumsum(keep)])
    return found.ravel()[keep], counts[np.concatenate([[0], ends * len(GRAMS)])]


@dataclass
class LanguageModel:
    """``weights`` include the inverse document frequencies; the last row is the bias."""

    languages: list[str]
    weights: np.ndarray
    heat: float

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Language and calibrated probability of each text; ``und`` and 0 where it has no letter."""
        out = [(UNKNOWN, 0.0)] * len(texts)
        real = [i for i, text in enumerate(texts) if has_letter(text)]
        if not real or not self.languages:
            return out
        features, offsets = gram_features([texts[i] for i in real])
        sums = np.stack([np.add.reduceat(w[features], offsets[:-1], dtype=np.float64) for w in self.weights[:-1].T], axis=1)
        scores = sums * (SCALE / np.diff(offsets))[:, None] + self.weights[-1]
        chances = softmax(scores / self.heat)
        for i, best, chance in zip(real, chances.argmax(axis=1), chances.max(axis=1)):
            out[i] = (self.languages[best], float(chance))
        return out


def fit(texts: list[str], labels: list[str]) -> LanguageModel:
    """Train on four fifths of the texts and calibrate on the rest."""
    languages = sorted(set(labels))
    kept = [i for i, text in enumerate(texts) if has_letter(text)]
    if not kept:
        return LanguageModel([], np.zeros((1, 0)), 1.0)
    counted: list[Sparse] = []
    for i in kept:
        features, _ = gram_features([texts[i]])
        at, n = np.unique(features, return_counts=True)
        counted.append((at, n / len(features)))
    size = 1 << FEATURE_BITS
    seen = np.bincount(np.concatenate([at for at, _ in counted]), minlength=size)
    rarity = np.log((1 + len(kept)) / (1 + seen)) + 1
    examples = [(np.append(at, size), np.append(share * rarity[at] * SCALE, 1.0)) for at, share in counted]
    target = np.array([languages.index(labels[i]) for i in kept])
    held = np.arange(len(kept)) % 5 == 4
    weights = train([x for x, h in zip(examples, held) if not h], target[~held], size + 1, len(languages))
    scores = np.array([values @ weights[at] for (at, values), h in zip(examples, held) if h]).reshape(-1, len(languages))
    heat = temperature(scores, target[held])
    weights[:-1] *= rarity[:, None]
    return LanguageModel(languages, weights.astype(np.float32), heat)


def training_sample(docs: DataFrame, usable: Column, per_language: int) -> DataFrame:
    """At most ``per_language`` documents of each language, picked by a hash of their doc_id."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = docs.filter(usable & F.col("lang").isNotNull()).select("doc_id", "lang").withColumn(
        "nth", F.row_number().over(order)).filter(F.col("nth") <= per_language).select("doc_id", "lang")
    return docs.select("doc_id", "text").join(picked, "doc_id").filter(F.col("text").isNotNull())


def identify_languages(docs: DataFrame, per_language: int = 600, most_chars: int = 200_000) -> DataFrame:
    """Predict the language of every whole text with a model trained on the table's own ``lang`` column.

    Only documents whose CRC-32 of the decimal doc_id is not 2 modulo 4 are learned from, at most
    ``per_language`` for each language and none longer than ``most_chars`` characters, so the
    training set has a fixed bound. Returns doc_id, held_out (the remainder is 2), lang_pred and score
    (the calibrated probability). Null texts and those without a letter are ``und`` with score 0, as
    is every text when nothing can be learned; other columns of ``docs`` are not read.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    short = F.coalesce(F.char_length("text") <= most_chars, F.lit(False))
    rows = training_sample(docs.select("doc_id", "text", "lang"), ~held_out & short, per_language).orderBy("doc_id").collect()
    model = fit([r["text"] for r in rows], [r["lang"] for r in rows])

    def predict(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            texts, found, start, size = table["text"].to_pylist(), [], 0, 0
            for i, text in enumerate(texts, 1):
                size += len(text)
                if size >= 1 << 18 or i == len(texts):
                    found += model.predict(texts[start:i])
                    start, size = i, 0
            if found:
                yield pa.RecordBatch.from_arrays(
                    [table["doc_id"], table["held_out"], *map(pa.array, zip(*found))],
                    ["doc_id", "held_out", "lang_pred", "score"])

    return docs.select("doc_id", held_out.alias("held_out"), whole_text(docs).alias("text")).mapInArrow(
        predict, "doc_id long, held_out boolean, lang_pred string, score double")
