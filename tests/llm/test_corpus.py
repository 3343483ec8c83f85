"""The corpus run from stored documents to token ids, on small made-up documents."""

import os
import random

import numpy as np
import tiktoken

import corpus_pipeline
from commentpulse.llm import bpe

#: Everyday words, so that the made-up documents read like prose to the quality rules.
WORDS = (
    "the of and to in that it was for with on as have but be they we say her or will my one all would there what so up"
    " out if about who get which go when make can like time just know take people into year good some could them see"
    " other than then now look only come over think also back after use two how our work first well way even new want"
).split()


def prose(seed, size=120):
    """``size`` words in sentences of about ten."""
    words = random.Random(seed).choices(WORDS, k=size)
    return " ".join(word + "." if place % 10 == 9 else word for place, word in enumerate(words))


def test_run_keeps_one_of_each_good_document(spark, scratch):
    good = {i: prose(i) for i in range(20)}
    near = good[3].split()
    near[60] = "changed"  # five of about 116 shingles differ
    texts = {
        **good,
        100: good[1].replace(" ", " \t"),  # the same but for white space
        101: " ".join(near),
        102: "# " * 40,
        103: "too short",
        104: "",
        105: None,
    }
    rows = [(i, text, "en", "src", len(text or "")) for i, text in texts.items()]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    documents.write.parquet(os.path.join(scratch, "documents.parquet"))

    ranks = bpe.read_ranks(bpe.rank_file())
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokens = corpus_pipeline.run(spark, scratch).collect()
    assert {row.doc_id for row in tokens} == set(good)
    # A single source gives one and a half times its words, so about half of the documents come twice.
    assert 29 <= len(tokens) <= 31
    for row in tokens:
        assert library.decode(np.frombuffer(row.ids, "<u4").tolist()) == good[row.doc_id]


def test_run_without_documents(spark, scratch):
    empty = spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    empty.write.parquet(os.path.join(scratch, "documents.parquet"))
    assert corpus_pipeline.run(spark, scratch).count() == 0
