"""Collocations against a count of every phrase in plain Python."""

import re
from collections import Counter, defaultdict

import pytest

from commentpulse.llm import collocations


def expected(rows, least, depth=3, kept=2_000):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for size in range(1, depth + 1):
                for at in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[at : at + size])] += 1
    found = []
    for lang, f in counts.items():
        candidates = {phrase: a for phrase, a in f.items() if len(phrase) > 1 and a >= least}
        covered = set()
        for longer, n in candidates.items():
            for size in range(2, len(longer)):
                for at in range(len(longer) - size + 1):
                    inner = longer[at : at + size]
                    if n * 100 >= 50 * f[inner]:
                        covered.add(inner)
        scored = []
        for phrase, a in candidates.items():
            cuts = [(10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            if phrase not in covered:
                scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:kept], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(found)


def result(docs, **options):
    return sorted(map(tuple, collocations.collocations(docs, **options).collect()))


TEXTS = [
    (None, None), ("en", ""), ("en", ". . ,\n"), ("en", "New York City hall, New York\tCity. new york"), (None, "a b a b a b a"),
    ("en", "new york city New  York city"), ("de", "ÉCOLE école École é"), ("de", "x" * 5_000 + " y"), ("en", "the\x0bcat\x0cthe\rcat the cat"),
    ("en", "the cat sat on the cat mat the cat sat"), ("en", "| | | a|b a|b"), ("en", "the cat sat on the cat mat the cat sat"),
]


@pytest.mark.parametrize("group, slab", [(1_000_000, 400_000), (5, 7)])
def test_phrases_of_small_texts(spark, monkeypatch, group, slab):
    # Small groups extend most words over several parts; small slabs cut texts between any two words.
    monkeypatch.setattr(collocations, "GROUP", group)
    monkeypatch.setattr(collocations, "SLAB", slab)
    monkeypatch.setattr(collocations, "SECTION", 5)
    docs = spark.createDataFrame([(*row, 1, "x") for row in TEXTS], "lang string, text string, n int, phrase string")
    for options in ({"least": 2}, {"least": 1, "depth": 4}, {"least": 2, "kept": 3}):
        assert result(docs, **options) == expected(TEXTS, **options)
    assert result(docs.limit(0)) == []


def test_stored_documents(spark, odd_tables):
    rows = [(row.lang, row.text) for row in spark.read.parquet(f"{odd_tables}/documents.parquet").collect()]
    assert sorted(map(tuple, collocations.document_collocations(spark, odd_tables).collect())) == expected(rows, 10)
