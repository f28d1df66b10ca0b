"""Small corpora for the tests of the corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_lines int, n_chars long"
SHARED = "This very same line stands in many of the documents."
ODD = [None, "", " ", "\n\n", "one", "two words", "a\tb\r\n c  d ", "é" * 500, "ab" * 600, "é è " * 300, "x\x00y\x01 z",
       "  lead", "trail \n", "# * $ % & | < >", "don't it's we'll 12345 　 wide 漢字仮名", "<|endoftext|> plain"]


def prose(rng: random.Random, words: int) -> str:
    made = ["".join(rng.choices(["ta", "ri", "mo", "nel", "é", "sku", "Ba"], k=rng.randint(1, 4))) for _ in range(words)]
    for i in range(9, words, 11):
        made[i] += rng.choice([".\n", ",", ".\n" + SHARED + "\n"])
    return " ".join(made)


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """Odd texts, prose, exact copies, near copies and documents that share a long passage."""
    rng = random.Random(3)
    texts = list(ODD) + [prose(rng, rng.randint(3, 300)) for _ in range(40)]
    texts += [texts[30]] * 3 + [texts[31] + " more", "New " + texts[31]]
    passage = prose(rng, 120)
    texts += [prose(rng, 60) + passage + prose(rng, 60) for _ in range(3)] + [passage + " " + passage]
    ids = rng.sample(range(10_000), len(texts))
    return [(i, t, rng.choice(["xx", "yy", None]), "host", 7, None) for i, t in zip(ids, texts)]


@pytest.fixture(scope="session")
def corpus(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
