"""Token counts against the tokenizers library."""

import pytest
from tokenizers import Tokenizer

from commentpulse.llm import token_counts

TEXTS = [
    None, "", " ", "   ", "a", "don't stop,  now!\n\n \n ok", "x" * 5_000, " lead", "trail  ", "tab\tand\r\nline   wide",
    "<|endoftext|>", "a<|endoftext|> b <|endoftext|>", "<|endoftext|", "Été 'tis we'll, naïve\x1c\x1d x", "１２³ ½, 漢字。かな",
    "é. á, ...!? 3.14, 1,000", "word, word. word; " * 50, "🙂🙂, ok:", "a,b,,c.. d!", "a \x85 b c 　 d",
]


@pytest.fixture(scope="module")
def definition():
    return token_counts.vocabulary_file()


def test_counts_equal_the_library(spark, definition):
    # Rows repeat, and "counted" is also a name that the operator uses.
    rows = [(i % len(TEXTS), TEXTS[i % len(TEXTS)], "x") for i in range(2 * len(TEXTS))]
    docs = spark.createDataFrame(rows, "doc_id int, text string, counted string")
    library = Tokenizer.from_str(definition)
    found = token_counts.count_tokens(docs, definition, limit=20).collect()
    assert len(found) == len(rows)
    for row in found:
        text = TEXTS[row.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 20), text[:50]
    assert token_counts.count_tokens(docs.limit(0), definition).count() == 0


def test_stored_documents(spark, small_tables, definition):
    library = Tokenizer.from_str(definition)
    texts = {row.doc_id: row.text or "" for row in spark.read.parquet(f"{small_tables}/documents.parquet").collect()}
    for row in token_counts.document_token_counts(spark, small_tables).collect():
        assert row.n_tokens == len(library.encode(texts.pop(row.doc_id), add_special_tokens=False).ids)
    assert not texts
