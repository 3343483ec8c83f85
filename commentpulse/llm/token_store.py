"""A token-id store: documents' token ids in compressed, independent blocks.

Format: a Parquet dataset with one row per block.  A block holds whole
documents in rising id order.  Its ids are coded by a range asymmetric numeral
system under one frequency table that all blocks share and that lies beside
them.  Up to 1,024 coder states take turns over a block's ids; all of them are
saved every 256 turns, so any span between two checkpoints can be decoded
alone, and a CRC-32 guards each payload.

Columns: part, block (its place in the part), doc_ids (64-bit), lengths
(32-bit), n_tokens, lanes, payload (32-bit words), marks (checkpoints: one
64-bit word position, then the states), crc32.  All integers are
little-endian.  Parts and blocks are numbered in document order.
"""

from __future__ import annotations

import os
import string
import zlib
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from commentpulse.llm.sums import running_sum
from commentpulse.llm.texts import ROWS_AT_ONCE, documents
from commentpulse.llm.worker import per_worker
from commentpulse.sources import workdir

#: Frequencies are in units of 2^-SCALE.
SCALE = 20
LANES = 1024
TURNS = 256
BLOCK_TOKENS = 1 << 20
#: Most tokens whose blocks share one file, and most bytes of text whose staged ids do, about.
FILE_TOKENS = 1 << 26
FILE_TEXT = 1 << 29
#: A row may be large here, so the Parquet writer looks at its buffers after every few rows and holds little.
BUFFERS = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 4, "parquet.block.size.row.check.min": 4}
#: Coder states stay at or above this; 32 bits leave when they would outgrow 2^63.
LOW = np.uint64(1 << 31)
HALF = np.uint64(32)

#: Words whose ids a Python worker remembers before it starts anew.
REMEMBERED = 1_000_000

#: ASCII marks that may end a word.  The apostrophe is left out, as the tokenizer keeps it with some letters.
CLOSING_MARKS = string.punctuation.replace("'", "").encode()

BLOCKS = (
    "part int, block int, doc_ids binary, lengths binary, n_tokens bigint, lanes int, payload binary, marks binary, "
    "crc32 bigint"
)


def shared_frequencies(counts: np.ndarray) -> np.ndarray:
    """Whole frequencies that sum to 2^SCALE, with at least 1 for every token that occurs."""
    present = counts > 0
    total = 1 << SCALE
    if present.sum() > total:
        raise ValueError(f"more than {total} different tokens")
    spare = total - int(present.sum())
    shares = counts * (spare / max(int(counts.sum()), 1))
    freq = np.floor(shares).astype(np.int64) + present
    freq[np.argmax(freq)] += total - int(freq.sum())
    return freq.astype(np.uint64)


@dataclass
class Coder:
    """Encodes and decodes blocks under one frequency table."""

    freq: np.ndarray

    def __post_init__(self) -> None:
        ends = np.cumsum(self.freq)
        self.start = ends - self.freq
        self.token_at = np.repeat(np.arange(len(self.freq), dtype=np.uint32), self.freq.astype(np.int64))

    def encode(self, ids: np.ndarray) -> tuple[int, bytes, bytes]:
        """Lanes, payload and checkpoints of one block."""
        lanes = min(LANES, max(1, len(ids) // 64))
        freq, start = self.freq[ids], self.start[ids]
        states = np.full(lanes, LOW, np.uint64)
        shift = np.uint64(SCALE)
        words: list[np.ndarray] = []
        marks: list[tuple[int, np.ndarray]] = []
        written = 0
        for turn in range(-(-len(ids) // lanes) - 1, -1, -1):
            span = slice(turn * lanes, min((turn + 1) * lanes, len(ids)))
            f = freq[span]
            x = states[: len(f)]
            full = x >= f << np.uint64(63 - SCALE)
            words.append(x[full].astype(np.uint32))
            written += len(words[-1])
            x = np.where(full, x >> HALF, x)
            quotient = x // f
            states[: len(f)] = (quotient << shift) + (x - quotient * f) + start[span]
            if turn % TURNS == 0:
                marks.append((written, states.copy()))
        payload = np.concatenate(words[::-1]).astype("<u4").tobytes() if words else b""
        saved = [np.concatenate(([np.uint64(written - at)], x)) for at, x in reversed(marks)]
        return lanes, payload, np.array(saved, "<u8").tobytes()

    def decode(self, n_tokens: int, lanes: int, payload: bytes, marks: bytes) -> np.ndarray:
        """All ids of one block, span by span."""
        words, saved = np.frombuffer(payload, "<u4"), np.frombuffer(marks, "<u8").reshape(-1, lanes + 1)
        size = TURNS * lanes
        spans = [self.span(min(size, n_tokens - i * size), words, mark) for i, mark in enumerate(saved)]
        return np.concatenate(spans) if spans else np.empty(0, np.uint32)

    def span(self, n_tokens: int, words: np.ndarray, mark: np.ndarray) -> np.ndarray:
        """The ids from one checkpoint up to the next."""
        at, states = int(mark[0]), mark[1:].astype(np.uint64)
        lanes = len(states)
        ids = np.empty(n_tokens, np.uint32)
        shift, last = np.uint64(SCALE), np.uint64((1 << SCALE) - 1)
        for begin in range(0, n_tokens, lanes):
            x = states[: min(lanes, n_tokens - begin)]
            slot = x & last
            token = self.token_at[slot]
            ids[begin : begin + len(x)] = token
            x = self.freq[token] * (x >> shift) + slot - self.start[token]
            low = np.flatnonzero(x < LOW)
            x[low] = x[low] << HALF | words[at : at + len(low)]
            at += len(low)
            states[: len(x)] = x
        return ids


class WordIds(dict):
    """Packed token ids of words, computed when first asked for.

    The tokenizer lower-cases and always cuts between a letter or digit and a
    mark after it.  So a word's closing marks are looked up apart from it,
    which leaves far fewer words to tokenize.  A word of Latin letters is one
    piece to the tokenizer and is the same when composed, so the merge model
    takes it directly, in the alphabet that stands for its bytes.
    """

    def __init__(self, tokenizer: Tokenizer, kind: str) -> None:
        super().__init__()
        self.tokenizer, self.merges, self.kind = tokenizer, tokenizer.model, np.dtype(kind).char
        alphabet = ByteLevel(add_prefix_space=False, use_regex=False)
        self.stand_ins = {i: alphabet.pre_tokenize_str(chr(i))[0][0] for i in range(128, 256)}

    def __missing__(self, word: bytes) -> bytes:
        core = word.rstrip(CLOSING_MARKS)
        if len(core) < len(word) and core[-1:].isalnum():
            packed = self[core] + self[word[len(core) :]]
        elif word.isalpha():
            packed = self.merged(word.lower().decode())
        else:
            packed = self.beyond_ascii(word.decode("utf-8", "replace"))
        if len(word) < 100:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = packed
        return packed

    def merged(self, letters: str) -> bytes:
        return array(self.kind, [token.id for token in self.merges.tokenize(letters)]).tobytes()

    def beyond_ascii(self, text: str) -> bytes:
        core = text.rstrip(CLOSING_MARKS.decode())
        # In lower case, the dotted capital I ends in a combining mark, which joins the marks after it.
        if core != text and core[-1:].isalnum() and core[-1] != "\u0130":
            return self[core.encode()] + self[text[len(core) :].encode()]
        if text.isalpha() and max(text) < "\u0100":
            return self.merged(text.lower().translate(self.stand_ins))
        return array(self.kind, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


@per_worker
def tokenizer_worker(definition: str, end_id: int, kind: str) -> Callable[[bytes], tuple]:
    """Packed ids of a text.  A worker's later tasks find the words that earlier ones tokenized."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True  # the name of a special token in a text is ordinary text
    of_word = WordIds(tokenizer, kind)
    end = np.array([end_id], kind).tobytes()

    def of_text(text: bytes) -> tuple:
        # A small letter may join a combining mark (all such marks begin with this byte) that its capital does not.
        words = (text if b"\xcc" in text else text.lower()).split()
        return (b"".join(map(of_word.__getitem__, words)) + end,)

    return of_text


def id_kind(definition: str) -> str:
    """The smallest integer type that holds every id of the tokenizer."""
    return "<u2" if Tokenizer.from_str(definition).get_vocab_size() <= 1 << 16 else "<u4"


def tokenize(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """Documents (doc_id, text) as (id, ids): each text's token ids and the end id, packed as :func:`id_kind` says.

    For tokenizers that drop white space and case and cut words as
    :class:`WordIds` says, as the word-level BPE vocabulary here: each word's
    ids are then the same alone as within the text.  Texts go to the workers
    as whole rows, so Spark keeps no copy of them until their ids are back.
    """
    kind = id_kind(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_text = tokenizer_worker(definition, end_id, kind)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                keys, texts = batch.slice(start, ROWS_AT_ONCE).columns
                ids = pa.array([of_text(text.as_py())[0] for text in texts], pa.binary())
                yield pa.RecordBatch.from_arrays([keys, ids], ["id", "ids"])

    rows = docs.select(F.col("doc_id").alias("id"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, ids binary")


def token_counts(encoded: DataFrame, kind: str) -> DataFrame:
    """How often each token id occurs, added up within tasks first."""

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Ids of many documents at a time, about a million or one document's."""
        held, size = [], 0
        for batch in batches:
            for ids in batch.column(0):
                held.append(ids.as_py())
                size += len(held[-1])
                if size >= 1 << 21:
                    yield np.frombuffer(b"".join(held), kind)
                    held, size = [], 0
        yield np.frombuffer(b"".join(held), kind)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for ids in spans(batches):
            found = np.bincount(ids, minlength=len(counts))
            found[: len(counts)] += counts
            counts = found
        tokens = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(tokens, pa.int64()), pa.array(counts[tokens])], ["token", "n"])

    partial = encoded.select("ids").mapInArrow(count, "token bigint, n bigint")
    return partial.groupBy("token").agg(F.sum("n").alias("n"))


def files_for(spark: SparkSession, size: int, most: int) -> int:
    """Files for ``size`` of something, ``most`` or less in each: equally many for every core.

    Every file costs a file system some time and, on a local one, processes that
    Hadoop starts to set its permissions.  While one starts, it shares the
    executor's memory, which then counts twice.
    """
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, -(-size // (cores * most)))


#: Stands for a null id in a block; no document may have it as its own id.
NULL_ID = -(1 << 63)


def write_store(encoded: DataFrame, path: str, kind: str = "<u4") -> None:
    """Write documents (id, ids) in rising id order, null first, as a store at ``path``.

    ``kind`` is the integer type of the packed ids.  ``encoded`` is read several times, so it should be a stored table.  The
    frequency table has one row per token of the vocabulary; it is the only
    thing the driver sees.  Blocks are made range by range, but ranges share files.
    """
    counted = token_counts(encoded, kind).collect()
    counts = np.zeros(max((row.token for row in counted), default=0) + 1, np.int64)
    for row in counted:
        counts[row.token] = row.n
    freq = shared_frequencies(counts)
    spark = encoded.sparkSession
    spark.createDataFrame([(freq.tobytes(),)], "freq binary").coalesce(1).write.parquet(os.path.join(path, "frequencies"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, names = Coder(freq), BLOCKS.replace(",", "").split()[::2]
        part, block, held, keys, size = 0, 0, [], [], 0

        def full() -> pa.RecordBatch:
            ids = np.concatenate(held)
            lanes, payload, marks = coder.encode(ids)
            lengths = np.array([len(x) for x in held], "<u4").tobytes()
            values = (part, block, np.array(keys, "<i8").tobytes(), lengths, len(ids), lanes, payload, marks, zlib.crc32(payload))
            kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)

        for batch in batches:
            for key, ids, number in zip(*batch.columns):
                part = number.as_py()
                held.append(np.frombuffer(ids.as_py(), kind))
                keys.append(key.as_py() if key.is_valid else NULL_ID)
                size += len(held[-1])
                if size >= BLOCK_TOKENS:
                    yield full()
                    block, held, keys, size = block + 1, [], [], 0
        if held:
            yield full()

    ordered = encoded.select("id", "ids").repartitionByRange("id").sortWithinPartitions("id")
    # The number of the range, which stays the same when one task takes several.
    ranges = ordered.select("id", "ids", F.spark_partition_id().alias("part"))
    files = files_for(spark, int(counts.sum()), FILE_TOKENS)
    ranges.mapInArrow(blocks, BLOCKS).coalesce(files).write.options(**BUFFERS).parquet(os.path.join(path, "blocks"))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a store: part, block, id, begin (ids ahead of it in its block), n_tokens, ids.

    A payload that fails its checksum ends the job with an error.
    """
    freq = np.frombuffer(spark.read.parquet(os.path.join(path, "frequencies")).first().freq, np.uint64)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(freq)
        for batch in batches:
            for row in range(batch.num_rows):
                part, block, keys, lengths, n_tokens, lanes, payload, marks, crc = (c[row].as_py() for c in batch.columns)
                if zlib.crc32(payload) != crc:
                    raise ValueError(f"part {part}, block {block}: the payload is damaged")
                ids = coder.decode(n_tokens, lanes, payload, marks).astype("<u4").tobytes()
                names = np.frombuffer(keys, "<i8")
                length = np.frombuffer(lengths, "<u4").astype(np.int64)
                ends = np.cumsum(length)
                texts = [ids[4 * a : 4 * b] for a, b in zip(ends - length, ends)]
                columns = [
                    pa.array(np.full(len(length), part, np.int32)),
                    pa.array(np.full(len(length), block, np.int32)),
                    pa.array(names, mask=names == NULL_ID),
                    pa.array(ends - length),
                    pa.array(length),
                    pa.array(texts, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["part", "block", "id", "begin", "n_tokens", "ids"])

    stored = spark.read.parquet(os.path.join(path, "blocks"))
    return stored.select(*BLOCKS.replace(",", "").split()[::2]).mapInArrow(
        read, "part int, block int, id bigint, begin bigint, n_tokens bigint, ids binary"
    )


def word_tokenizer(path: str | None = None) -> str:
    """The tokenizer's definition, read where the job starts and sent along with it."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def store_documents(docs: DataFrame, definition: str, path: str, end_id: int = 1) -> None:
    """Tokenize ``docs`` (doc_id, text) and write them as a store at ``path``.

    A null or empty text has the end id only.  Rows with the same id follow
    each other in no fixed order, and rows without an id come first.  ``docs``
    is read twice, first for the size of its texts.
    """
    spark = docs.sparkSession
    staged = os.path.join(workdir.run_dir(spark, "token-ids"), "encoded")
    files = files_for(spark, docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0, FILE_TEXT)
    # Spark puts the ends of input files last, and up to half of all splits may be ends without rows: two files for
    # each core leave none idle.
    encoded = tokenize(docs, definition, end_id).coalesce(2 * files)
    encoded.write.options(compression="zstd", **BUFFERS).parquet(staged)
    write_store(spark.read.parquet(staged), path, id_kind(definition))


def stored_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document's place in a fresh token store and a checksum of the ids read back from it."""
    path = os.path.join(workdir.run_dir(spark, "token-store"), "store")
    store_documents(documents(spark, tables_dir), word_tokenizer(tokenizer_path), path)
    read = read_store(spark, path).select("part", "block", "id", "begin", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    blocks = spark.read.parquet(os.path.join(path, "blocks")).select("part", "block", F.col("n_tokens").alias("size"))
    ends = running_sum(blocks, "size", [], "part", ["block"], "end")
    return read.join(ends, ["part", "block"]).select(
        F.col("id").alias("doc_id"), (F.col("end") - F.col("size") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32"
    )
