"""Spelling variants against a comparison of every two words."""

import random
from collections import Counter

from commentpulse.llm import spelling


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return len(longer) - len(shorter) == 1 and any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def expected(words, shortest, rarest, dominance=5):
    counts = {w: n for w, n in Counter(words).items() if n >= rarest and len(w) >= shortest}
    forms, rows = {}, {}
    for word, n in counts.items():
        near = [other for other in counts if one_apart(word, other)]
        best = min(near, key=lambda other: (-counts[other], other), default=None)
        if best is not None and counts[best] >= dominance * n:
            forms[word] = best
        rows[word] = n, len(near)
    found = set()
    for word, (n, near) in rows.items():
        root = word
        while root in forms:
            root = forms[root]
        found.add((word, forms.get(word), root, n, near, counts.get(forms.get(word))))
    return found


def test_variants_of_random_words(spark):
    chance = random.Random(5)
    words = ["".join(chance.choice("abé") for _ in range(chance.randint(1, 6))) for _ in range(3_000)]
    words += ["aaaa"] * 2_000 + ["aaab"] * 300 + ["abab"] * 40 + ["x" * 3_000] * 3 + ["x" * 2_999] * 20
    rows = spark.createDataFrame([(word, 1) for word in words], "word string, n int").repartition(3)
    for shortest, rarest in ((1, 1), (3, 4)):
        found = spelling.group_variants(rows, shortest=shortest, rarest=rarest).collect()
        assert len(found) == len(set(found)) and set(map(tuple, found)) == expected(words, shortest, rarest)
    assert spelling.group_variants(rows.limit(0)).count() == 0


def test_words_of_texts(spark):
    texts = [(None, "a"), ("", "b"), ("Colour-COLOUR colourÉ x1y\ncolor", "c"), ("colour " * 9 + "color " * 2, "d")]
    docs = spark.createDataFrame(texts, "text string, word string")
    found = {row.word: row for row in spelling.variants(docs, shortest=5, rarest=1).collect()}
    assert {word: row.n for word, row in found.items()} == {"colour": 11, "colourÉ": 1, "color": 3}
    assert found["colourÉ"].root == "colour" and found["color"].form is None
