"""URL filtering by rules and word lists held in a sorted digest array.

The array is one file: sorted 64-bit xxhash keys of all entries, then the
entries themselves.  Spark hands the file to every executor, where the tasks
share it through memory mapping.  A batch of URLs is looked up by binary
search over all its candidate strings at once, and a match counts only if the
stored string is the same, so equal hashes do no harm.

An entry is a rule ``host/path`` or a word ``word:...``.  A rule fits its host
and all subdomains, for paths that start with the rule's.  The longest rule
wins; of two equally long, the one with the longer host.  A URL that no rule
fits is blocked if a word of its host is listed, else allowed.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from commentpulse.sources import workdir

RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

#: Words of host names that stand for advertising, gambling, adult or junk sites.
BLOCKED_WORDS = (
    "ads", "adserver", "adult", "bet", "bets", "betting", "casino", "escort", "gambling", "pills", "poker", "porn",
    "sex", "spam", "viagra", "warez", "xxx",
)

HOST_WORDS = re.compile(r"[.\-]+")


def digest_array(entries: Iterable[str]) -> bytes:
    """File content: number of entries, sorted keys, where each entry ends, all entries."""
    keyed = sorted((xxh64_intdigest(entry), entry.encode()) for entry in set(entries))
    keys = np.array([key for key, _ in keyed], "<u8")
    ends = np.cumsum([len(entry) for _, entry in keyed], dtype="<u8")
    return struct.pack("<Q", len(keyed)) + keys.tobytes() + ends.tobytes() + b"".join(entry for _, entry in keyed)


class DigestArray:
    """Looks up strings in a memory-mapped file made by :func:`digest_array`."""

    def __init__(self, path: str) -> None:
        content = np.memmap(path, np.uint8, "r")
        n = int(content[:8].view("<u8")[0])
        self.keys = content[8 : 8 + 8 * n].view("<u8")
        self.ends = content[8 + 8 * n : 8 + 16 * n].view("<u8")
        self.entries = content[8 + 16 * n :]

    def entry(self, at: int) -> bytes:
        return self.entries[int(self.ends[at - 1]) if at else 0 : int(self.ends[at])].tobytes()

    def contains(self, strings: list[str]) -> np.ndarray:
        keys = np.fromiter(map(xxh64_intdigest, strings), np.uint64, len(strings))
        at = np.searchsorted(self.keys, keys)
        found = np.zeros(len(strings), bool)
        for i in np.flatnonzero(self.keys[np.minimum(at, len(self.keys) - 1)] == keys) if len(self.keys) else ():
            place, wanted = int(at[i]), strings[i].encode()
            while place < len(self.keys) and self.keys[place] == keys[i] and not found[i]:
                found[i] = self.entry(place) == wanted
                place += 1
        return found


def ship(spark: SparkSession, entries: Iterable[str]) -> str:
    """Write a digest array to the shared work folder, give it to all executors, return its file name."""
    name = os.path.basename(workdir.run_dir(spark, "url-entries"))
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(os.path.join(workdir.shared_root(spark), name))
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    stream.write(bytearray(digest_array(entries)))
    stream.close()
    spark.sparkContext.addFile(path.toString())
    return name


def split_url(url: str | None) -> tuple[str, str]:
    """Host with A-Z in lower case, and path; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    place = re.split(r"[?#]", rest, maxsplit=1)[0]
    host, slash, path = place.partition("/")
    return re.sub("[A-Z]+", lambda m: m[0].lower(), host), slash + path


def candidates(host: str, path: str, path_sizes: list[int]) -> list[tuple[str, str]]:
    """Every (host, path) that a fitting rule could have, the longest first."""
    labels = host.split(".")
    hosts = [".".join(labels[i:]) for i in range(len(labels))]
    paths = [path[:size] for size in path_sizes if size <= len(path)]
    return sorted(((h, p) for h in hosts for p in paths), key=lambda hp: (-len(hp[0]) - len(hp[1]), -len(hp[0])))


def judge_urls(
    pages: DataFrame,
    rules: tuple[tuple[str, str], ...] = RULES,
    blocked_words: tuple[str, ...] = BLOCKED_WORDS,
    key: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Key, host, path, the rule that decides (else null) and the verdict, of each row.

    A null URL, or one without a host, is allowed.  The rule list is as long
    as its maintainers make it and does not grow with the pages.
    """
    entries = [f"{verdict}:{rule}" for verdict, rule in rules] + [f"word:{word}" for word in blocked_words]
    path_sizes = sorted({len(rule) - rule.index("/") for _, rule in rules})
    name = ship(pages.sparkSession, entries)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = DigestArray(SparkFiles.get(name))
        for batch in batches:
            places = [split_url(address) for address in batch.column(1).to_pylist()]
            asked: list[tuple[int, str, str | None]] = []
            for row, (host, path) in enumerate(places):
                for h, p in candidates(host, path, path_sizes):
                    asked += [(row, "allow", h + p), (row, "block", h + p)]
                asked += [(row, "word", word) for word in HOST_WORDS.split(host)]
            found = listed.contains([f"{kind}:{string}" for _, kind, string in asked])
            verdicts, deciding = ["allow"] * len(places), [None] * len(places)
            # Backwards, so that the longest rule has the last word and words the first.
            for i in np.flatnonzero(found)[::-1]:
                row, kind, string = asked[i]
                if kind == "word":
                    verdicts[row] = "block"
                else:
                    verdicts[row], deciding[row] = kind, string
            hosts, paths = zip(*places) if places else ((), ())
            values = [pa.array(x, pa.string()) for x in (hosts, paths, deciding, verdicts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *values], ["key", "host", "path", "rule", "verdict"])

    named = pages.select(F.col(key).alias("key"), F.col(url).alias("url"))
    schema = f"key {named.schema['key'].dataType.simpleString()}, host string, path string, rule string, verdict string"
    return named.mapInArrow(judge, schema).withColumnRenamed("key", key)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL may be used, and the rule that says so."""
    return judge_urls(spark.read.parquet(os.path.join(tables_dir, "pages.parquet")))
