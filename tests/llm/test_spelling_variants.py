"""Spelling variants against a comparison of all words."""

import re
from collections import Counter

import numpy as np
import pytest

from giftscope.llm import spelling_variants


def parted_by_one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def plain_variants(texts):
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if len(w) >= 5)
    counts = {w: n for w, n in counts.items() if n >= 3}
    found = {}
    for word, n in counts.items():
        near = sorted((-m, w) for w, m in counts.items() if parted_by_one_edit(word, w))
        form = near[0][1] if near and -near[0][0] >= 2 * n else None
        found[word] = [n, len(near), form, counts.get(form)]
    for word, row in found.items():
        root = word
        while found[root][2]:
            root = found[root][2]
        yield word, *row, root


def made_up_texts():
    """Texts made up for the test: misspelt words of few letters, doubled letters, accents, and a very long word."""
    rng = np.random.default_rng(6)
    stems = ["aabbcc", "letter", "lettre", "étésÉ", "überä", "bananas"]
    texts = []
    for _ in range(150):
        words = []
        for _ in range(30):
            word = str(rng.choice(stems, p=[0.4, 0.3, 0.1, 0.1, 0.05, 0.05]))
            for _ in range(int(rng.integers(0, 3))):
                k = int(rng.integers(0, len(word)))
                word = word[:k] + str(rng.choice(["", "a", "B", "t", "é"])) + word[k + int(rng.integers(0, 2)) :]
            words.append(word)
        texts.append("; ".join(words))
    return [*texts, None, "", "x" * 100_000, "x" * 100_000, "x" * 100_000 + " 7 " + "x" * 99_999, *["x" * 99_999] * 6, texts[0], texts[0]]


@pytest.mark.parametrize("most_blocks", [1 << 22, 2], ids=["filters", "full filters"])
def test_variants_match_a_comparison_of_all_words(spark, monkeypatch, most_blocks):
    monkeypatch.setattr(spelling_variants, "MOST_BLOCKS", most_blocks)
    texts = made_up_texts() if most_blocks > 2 else made_up_texts()[:150]
    docs = spark.createDataFrame([(t, "clash", "clash") for t in texts], "text string, word string, n string")
    got = [(r.word, r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling_variants.spelling_variants(docs).collect()]
    assert sorted(got) == sorted(plain_variants(texts)) and len(got) > 100


def test_no_texts(spark):
    assert spelling_variants.spelling_variants(spark.createDataFrame([(None,), ("a few",)], "text string")).count() == 0
