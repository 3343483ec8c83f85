"""Token counts by heap-and-linked-list byte-pair merging, without making any ids.

The adjacent pairs of a word wait in a heap by merge rank and place.  The
lowest is popped again and again; merging it joins two neighbours of a linked
list and makes up to two new pairs, and pairs that an earlier merge broke up
are skipped.  A word has as many tokens as it has bytes, less its merges.

A null or empty text has no tokens.  Every row gives one row, so repeated rows
and ids stay as they are.  Texts are cut where white space begins and counted
piece by piece, so long ones need no more memory than their own.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from commentpulse.llm.texts import documents, struct_of_text
from commentpulse.llm.worker import Remembered, ends_with_mark, per_worker, stretches

#: Bytes of words and their counts that a Python worker remembers before it starts anew.
REMEMBERED = 200 << 20

#: Longest text, in tokens, that the default limit lets pass.
TOKEN_LIMIT = 1024


def merged_length(symbols: str, ranks: dict[tuple[str, str], int]) -> int:
    """Number of tokens of one pre-token, given as one character per byte."""
    end = len(symbols)
    parts = list(symbols)
    after = list(range(1, end + 1))
    before = list(range(-1, end - 1))
    pairs = zip(parts, parts[1:])
    waiting = [(ranks[pair], at) for at, pair in enumerate(pairs) if pair in ranks]
    heapify(waiting)
    merges = 0
    while waiting:
        rank, at = heappop(waiting)
        middle = after[at]
        if middle == end or ranks.get((parts[at], parts[middle])) != rank:
            continue
        merges += 1
        parts[at] += parts[middle]
        parts[middle] = ""
        stop = after[at] = after[middle]
        if stop < end:
            before[stop] = at
            if (pair := (parts[at], parts[stop])) in ranks:
                heappush(waiting, (ranks[pair], at))
        ahead = before[at]
        if ahead >= 0 and (pair := (parts[ahead], parts[at])) in ranks:
            heappush(waiting, (ranks[pair], ahead))
    return end - merges


@per_worker
def counter(definition: str) -> Callable[[bytes], tuple]:
    """Bytes and tokens of a text.  A worker's later tasks find the words that earlier ones counted."""
    vocabulary = json.loads(definition)
    ranks = {tuple(pair): rank for rank, pair in enumerate(vocabulary["model"]["merges"])}
    special = [token["content"] for token in vocabulary["added_tokens"]]
    cut = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def count(stretch: str) -> int:
        if ends_with_mark(stretch):
            return known[stretch[:-1]] + known[stretch[-1]]
        return sum(merged_length(piece, ranks) for piece, _ in cut(stretch))

    known = Remembered(count, REMEMBERED)

    def of_part(text: str, tokens: list[str]) -> int:
        """Tokens of ``text``; each special token in it is one, and what lies between is tokenized alone."""
        for at, token in enumerate(tokens):
            if token in text:
                parts = text.split(token)
                return len(parts) - 1 + sum(of_part(part, tokens[at + 1 :]) for part in parts)
        return sum(map(known.__getitem__, stretches(text)))

    return lambda text: (len(text), of_part(text.decode("utf-8", "replace"), special))


def vocabulary_file(path: str | None = None) -> str:
    """The definition of a byte-level BPE tokenizer, read where the job starts and sent along with it."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def count_tokens(
    docs: DataFrame, definition: str, limit: int = TOKEN_LIMIT, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key, n_bytes, n_tokens, over_limit`` of each row."""
    counted = struct_of_text(F.col(text), "n_bytes bigint, n_tokens bigint", counter, definition)
    return docs.select(F.col(key), counted.alias("counted")).select(
        key, "counted.*", (F.col("counted.n_tokens") > limit).alias("over_limit")
    )


def document_token_counts(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds the limit."""
    return count_tokens(documents(spark, tables_dir), vocabulary_file(vocabulary))
