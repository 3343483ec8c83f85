"""Language identification by words first, then by ever shorter character n-grams.

A word that the model knows scores by its log frequency in each language.  An
unknown word scores by the mean over its known 4-grams; if none is known, by
its 3-grams, and so on down to single letters.  The language with the highest
total wins; its score is its probability if every language is as likely
beforehand.

Training counts words in Spark over labelled documents, whole texts each.  The
model is bounded by ``Bounds``; it is the only thing that reaches the driver.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from commentpulse.llm.texts import documents, struct_of_text
from commentpulse.llm.worker import per_worker
from commentpulse.sources import workdir

LETTERS = regex.compile(r"\p{L}+")
LONGEST = 4
#: Words whose scores a Python worker remembers before it starts anew.
REMEMBERED = 250_000
UNKNOWN = "und"


@dataclass(frozen=True)
class Bounds:
    """``rows``: labelled documents to learn from, about, drawn by a hash of their id.
    ``each``: about so many of each language at least, or all it has, so that rare ones are learned from any table.
    ``words`` and ``grams``: most frequent ones kept for each language."""

    rows: int = 20_000
    each: int = 1_000
    words: int = 50_000
    grams: int = 20_000


@dataclass(frozen=True)
class Model:
    """Log frequencies, packed so that tasks can share and compare them cheaply.

    ``entries`` has one line for each word (after a ``w``) or n-gram (after a
    ``g``), ``scores`` one 64-bit float for each entry and language.
    """

    languages: tuple[str, ...]
    entries: str
    scores: bytes


def count_words() -> Callable[[bytes], tuple]:
    def of_text(text: bytes) -> tuple:
        words = Counter(LETTERS.findall(text.decode("utf-8", "replace").lower()))
        return ([{"word": word, "n": n} for word, n in words.items()],)

    return of_text


def train(
    labelled: DataFrame, bounds: Bounds = Bounds(), key: str = "doc_id", text: str = "text", lang: str = "lang"
) -> Model:
    """Learn from rows with a text and a language; the others are passed over."""
    rows = labelled.select(F.xxhash64(key).alias("draw"), F.col(text).alias("text"), F.col(lang).alias("lang")).filter(
        "lang is not null"
    )
    sizes = rows.groupBy("lang").agg(F.count("*").alias("size"))
    overall = bounds.rows / max(rows.select("lang").count(), 1)
    shares = sizes.select("lang", F.greatest(F.lit(overall), bounds.each / F.col("size")).alias("share"))
    drawn = rows.join(F.broadcast(shares), "lang").filter(F.pmod("draw", F.lit(1 << 40)) < F.col("share") * (1 << 40))
    words = struct_of_text(F.col("text"), "words array<struct<word: string, n: bigint>>", count_words)["words"]
    counted = drawn.select("lang", F.explode(words).alias("w")).groupBy("lang", "w.word").agg(F.sum("w.n").alias("n"))
    path = os.path.join(workdir.run_dir(labelled.sparkSession, "language-words"), "counted")
    counted.write.parquet(path)
    counted = labelled.sparkSession.read.parquet(path)

    # n-grams come from the counted words, each with a mark for its start and end.
    pieces = " union all ".join(
        f"select lang, {size} as size, explode(transform(sequence(1, length(word) + {3 - size}), "
        f"i -> substring(concat('<', word, '>'), i, {size}))) as gram, n from {{words}} where length(word) >= {size - 2}"
        for size in range(1, LONGEST + 1)
    )
    grams = labelled.sparkSession.sql(pieces, words=counted).groupBy("lang", "size", "gram").agg(F.sum("n").alias("n"))
    entries = counted.select("lang", F.lit(0).alias("size"), F.concat(F.lit("w"), "word").alias("entry"), "n").unionByName(
        grams.select("lang", "size", F.concat(F.lit("g"), "gram").alias("entry"), "n")
    )
    rank = F.row_number().over(Window.partitionBy("lang", "size").orderBy(F.desc("n"), "entry"))
    most = F.when(F.col("size") == 0, bounds.words).otherwise(bounds.grams)
    total = F.sum("n").over(Window.partitionBy("lang", "size"))
    kept = entries.withColumn("total", total).withColumn("rank", rank).filter(F.col("rank") <= most)
    return to_model(kept.select("lang", "size", "entry", "n", "total").toArrow().to_pandas())


def to_model(kept: pd.DataFrame) -> Model:
    language, languages = pd.factorize(kept["lang"], sort=True)
    row, entries = pd.factorize(kept["entry"])
    counts, totals = np.zeros((len(entries), len(languages))), np.zeros((LONGEST + 1, len(languages)))
    counts[row, language] = kept["n"]
    totals[kept["size"], language] = kept["total"]
    size = np.zeros(len(entries), np.int64)
    size[row] = kept["size"]
    return Model(tuple(languages), "\n".join(entries), np.log((counts + 0.5) / (totals[size] + 1)).tobytes())


class WordScores(dict):
    """Packed log frequencies of words by language, backing off to n-grams."""

    def __init__(self, model: Model) -> None:
        super().__init__()
        width = 8 * len(model.languages)
        self.known = {entry: model.scores[i * width : (i + 1) * width] for i, entry in enumerate(model.entries.split("\n"))}
        self.nothing = bytes(width)

    def __missing__(self, word: str) -> bytes:
        score = self.known.get("w" + word) or self.back_off(f"<{word}>")
        if len(word) < 100:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = score
        return score

    def back_off(self, marked: str) -> bytes:
        for size in range(LONGEST, 0, -1):
            grams = ("g" + marked[i : i + size] for i in range(len(marked) - size + 1))
            if found := [self.known[gram] for gram in grams if gram in self.known]:
                return np.frombuffer(b"".join(found)).reshape(len(found), -1).mean(axis=0).tobytes()
        return self.nothing


@per_worker
def predictor(model: Model) -> Callable[[bytes], tuple]:
    """Language and score of a text.  A worker's later tasks use the model that an earlier one unpacked."""
    scores = WordScores(model)

    def of_text(text: bytes) -> tuple:
        words = Counter(LETTERS.findall(text.decode("utf-8", "replace").lower()))
        if not words or not model.languages:
            return UNKNOWN, 0.0
        by_word = np.frombuffer(b"".join(map(scores.__getitem__, words))).reshape(len(words), -1)
        total = np.fromiter(words.values(), float, len(words)) @ by_word
        best = int(np.argmax(total))
        return model.languages[best], float(1 / np.exp(total - total[best]).sum())

    return of_text


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with the columns lang_pred and score; ``und`` and 0 for a text without letters.

    Columns of ``docs`` with these two names are replaced.  Repeated rows each
    get their result; of equally likely languages, the first by name is given.
    """
    others = [name for name in docs.columns if name not in ("lang_pred", "score")]
    held = max(docs.columns, key=len) + "_language"  # longer than any other name, so it clashes with none
    judged = docs.withColumn(held, struct_of_text(F.col(text), "lang_pred string, score double", predictor, model))
    return judged.select(*others, f"{held}.lang_pred", f"{held}.score")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the four fifths that are not held out."""
    docs = documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs.filter(~held_out))
    return identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")
