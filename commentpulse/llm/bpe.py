"""Byte-level BPE encoding and decoding with the ranks of a tiktoken vocabulary.

Each pre-token is merged by a rank queue: one bucket of positions per merge
rank, and above the buckets a two-level bitmap whose lowest set bits name the
next rank.  Positions live in a linked list, so a merge touches two neighbours
only, and entries made stale by an earlier merge are skipped when they come
up.  A pre-token of n bytes takes about n steps, however long it is.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Callable
from hashlib import sha256
from heapq import heappop, heappush

import numpy as np
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commentpulse.llm.texts import documents, struct_of_text
from commentpulse.llm.worker import Remembered, ends_with_mark, per_worker, stretches

#: How the vocabulary's texts are cut into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes of words and their ids that a Python worker remembers before it starts anew.
REMEMBERED = 300 << 20


def read_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token.

    ``buckets`` holds the positions waiting at each rank, the lowest first.
    ``words`` has one bit per rank with a bucket, 1,024 to a word, and ``top``
    one bit per word that is not zero, so two find-first-set steps give the
    next rank.
    """
    if piece in ranks:
        return [ranks[piece]]
    end = len(piece)
    # after[i] is where the part at i ends, before[i] where the part ahead of it starts.
    after = list(range(1, end + 2))
    before = list(range(-1, end))
    rank_of = ranks.get
    pair = [rank_of(piece[at : at + 2]) for at in range(end - 1)] + [None, None]
    buckets: dict[int, list[int]] = {}
    words: dict[int, int] = {}
    top = 0
    waiting = [(rank, at) for at, rank in enumerate(pair) if rank is not None]
    while True:
        for rank, at in waiting:
            if rank in buckets:
                heappush(buckets[rank], at)
            else:
                buckets[rank] = [at]
                word = rank >> 10
                if word in words:
                    words[word] |= 1 << (rank & 1023)
                else:
                    words[word] = 1 << (rank & 1023)
                    top |= 1 << word
        if not top:
            break
        word = (top & -top).bit_length() - 1
        bits = words[word]
        rank = (word << 10) + (bits & -bits).bit_length() - 1
        bucket = buckets[rank]
        at = heappop(bucket)
        if not bucket:
            del buckets[rank]
            if bits := bits & (bits - 1):
                words[word] = bits
            else:
                del words[word]
                top &= top - 1
        waiting = []
        if pair[at] != rank:
            continue
        middle = after[at]
        pair[middle] = None
        stop = after[at] = after[middle]
        before[stop] = at
        pair[at] = rank = rank_of(piece[at : after[stop]]) if stop < end else None
        if rank is not None:
            waiting.append((rank, at))
        if at:
            ahead = before[at]
            pair[ahead] = rank = rank_of(piece[ahead:stop])
            if rank is not None:
                waiting.append((rank, ahead))
    ids, at = [], 0
    while at < end:
        ids.append(ranks[piece[at : after[at]]])
        at = after[at]
    return ids


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@per_worker
def encoder(content: bytes) -> Callable[[bytes], tuple]:
    """Packed ids of a text.  A worker's later tasks find the words that earlier ones encoded."""
    ranks = read_ranks(content)
    pieces = regex.compile(PATTERN)

    def encoded(stretch: str) -> bytes:
        if ends_with_mark(stretch):
            return known[stretch[:-1]] + known[stretch[-1]]
        return b"".join(packed(merge(piece.encode(), ranks)) for piece in pieces.findall(stretch))

    known = Remembered(encoded, REMEMBERED, lambda ids: 190 + len(ids))
    return lambda text: (b"".join(map(known.__getitem__, stretches(text.decode("utf-8", "replace")))),)


@per_worker
def decoder(content: bytes) -> Callable[[bytes], tuple]:
    tokens = {rank: token for token, rank in read_ranks(content).items()}
    return lambda ids: (b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())),)


def round_trip_digests(content: bytes) -> Callable[[bytes], tuple]:
    """Number and digest of a text's ids, and the digest of what they decode to."""
    encoded, decoded = encoder(content), decoder(content)

    def of_text(text: bytes) -> tuple:
        (ids,) = encoded(text)
        return len(ids) // 4, sha256(ids).hexdigest(), sha256(*decoded(ids)).hexdigest()

    return of_text


def rank_file(path: str | None = None) -> bytes:
    """The vocabulary's content, read where the job starts and sent along with it."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def encode(text: Column, ranks: bytes) -> Column:
    """Token ids of a text as little-endian 32-bit integers; no bytes for a null or empty text."""
    return struct_of_text(text, "ids binary", encoder, ranks)["ids"]


def decode(ids: Column, ranks: bytes) -> Column:
    """The UTF-8 bytes that packed token ids stand for; no bytes for null."""
    return struct_of_text(ids, "text binary", decoder, ranks)["text"]


def encode_documents(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, number of tokens and packed ids of each row."""
    encoded = docs.select(F.col(key), encode(F.col(text), ranks).alias("ids"))
    return encoded.select(key, F.expr("cast(length(ids) / 4 as bigint)").alias("n_tokens"), "ids")


def round_trip(spark: SparkSession, tables_dir: str, rank_path: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text they decode to, both taken where the ids are made."""
    digests = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    checked = struct_of_text(F.col("text"), digests, round_trip_digests, rank_file(rank_path))
    return documents(spark, tables_dir).select("doc_id", checked.alias("checked")).select("doc_id", "checked.*")
