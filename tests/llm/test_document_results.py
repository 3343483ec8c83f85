"""The results over stored documents and pages, each column against plain Python over all rows."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from commentpulse.llm import (
    bpe,
    exact_dedup,
    language,
    line_dedup,
    mixing,
    quality,
    secret_scan,
    token_store,
    url_filter,
)

SPACE = " \t\n\x0b\x0c\r"
UPPER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


@pytest.fixture(scope="module")
def stored(spark, odd_tables):
    """Every stored document by its id."""
    return {row.doc_id: row for row in spark.read.parquet(os.path.join(odd_tables, "documents.parquet")).collect()}


@pytest.fixture(scope="module")
def texts(stored):
    return {i: row.text or "" for i, row in stored.items()}


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def sha256(content):
    return hashlib.sha256(content if isinstance(content, bytes) else content.encode()).hexdigest()


def columns(frame, *names):
    rows = frame.select("doc_id", *names).collect()
    found = {row.doc_id: tuple(row)[1:] for row in rows}
    assert len(found) == len(rows)
    return found


def test_token_store(spark, odd_tables, texts):
    tokenizer = Tokenizer.from_str(token_store.word_tokenizer())
    start, expected = 0, {}
    for i in sorted(texts):
        ids = np.array([*tokenizer.encode(texts[i], add_special_tokens=False).ids, 1], "<u4")
        expected[i] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert columns(token_store.stored_documents(spark, odd_tables), "start", "n_tokens", "ids_crc32") == expected


def test_exact_copies(spark, odd_tables, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(i)
    expected = {i: (min(ids), len(ids), i == min(ids), sha256(text)) for text, ids in groups.items() for i in ids}
    found = exact_dedup.duplicate_documents(spark, odd_tables)
    assert columns(found, "keep_id", "group_size", "kept", "text_sha256") == expected


def test_secrets(spark, odd_tables, texts):
    kinds = {
        "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
        "access": (r"(AKIA[A-Z0-9]+)", 16),
        "hex": (r"([0-9a-f]+)", 32),
    }
    expected = {}
    for i, text in texts.items():
        spans = [
            (match.start(), place, f"{kind}:{match.start()}:{match.end()}")
            for place, (kind, (pattern, least)) in enumerate(kinds.items())
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= least
        ]
        counts = Counter(place for _, place, _ in spans)
        expected[i] = (counts[0], counts[1], counts[2], sha256(",".join(span for _, _, span in sorted(spans))))
    assert any(row[0] for row in expected.values()) and any(row[2] for row in expected.values())
    found = secret_scan.document_secrets(spark, odd_tables)
    assert columns(found, "n_assign", "n_access", "n_hex", "base_sha256") == expected


def test_shared_lines(spark, odd_tables, texts):
    holders = defaultdict(set)
    lines = {i: [(line, line.strip(SPACE).translate(UPPER)) for line in text.split("\n")] for i, text in texts.items()}
    for i, pairs in lines.items():
        for _, key in pairs:
            holders[key].add(i)
    shared = {key: max(ids) for key, ids in holders.items() if len(key) >= 20 and len(ids) >= 3}
    expected = {}
    for i, pairs in lines.items():
        kept = [line for line, key in pairs if shared.get(key, i) == i]
        expected[i] = (len(pairs), len(pairs) - len(kept), sha256("\n".join(kept)))
    assert shared
    found = line_dedup.documents_without_shared_lines(spark, odd_tables)
    assert columns(found, "n_lines", "n_dropped", "kept_sha256") == expected


def test_byte_level_tokens(spark, odd_tables, texts):
    ranks = bpe.read_ranks(bpe.rank_file())
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = {i: np.array(library.encode_ordinary(text), "<u4") for i, text in texts.items()}
    expected = {i: (len(ids), sha256(ids.tobytes()), sha256(texts[i])) for i, ids in encoded.items()}
    found = bpe.round_trip(spark, odd_tables)
    assert columns(found, "n_tokens", "ids_sha256", "decoded_sha256") == expected


def test_languages(spark, odd_tables, stored):
    found = columns(language.document_languages(spark, odd_tables), "held_out", "lang_pred", "score")
    known = {row.lang for row in stored.values()} - {None}
    right = []
    for i, row in stored.items():
        held_out, predicted, score = found[i]
        assert held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= score <= 1
        if any(map(str.isalpha, row.text or "")):
            assert predicted in known
            if held_out and row.lang:
                right.append(predicted == row.lang)
        else:
            assert predicted == "und"
    assert len(found) == len(stored) and sum(right) > 0.9 * len(right) > 0


def test_page_urls(spark, odd_tables):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    pages = spark.read.parquet(os.path.join(odd_tables, "pages.parquet")).collect()
    found = {row.page_id: row for row in url_filter.page_verdicts(spark, odd_tables).collect()}
    assert len(found) == len(pages)
    for page in pages:
        parts = re.search(r"://([^/?#]*)([^?#]*)", page.url or "", re.DOTALL)
        host, path = (parts[1].translate(UPPER), parts[2]) if parts else ("", "")
        fitting = [
            rule
            for rule in rules
            if f".{host}".endswith("." + rule[: rule.index("/")]) and path.startswith(rule[rule.index("/") :])
        ]
        rule = max(fitting, key=len, default=None)
        row = found[page.page_id]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == rules[rule] if rule else row.verdict in ("allow", "block")


def test_quality(spark, odd_tables, texts):
    expected = {}
    for i, text in texts.items():
        words = words_of(text)
        windows = defaultdict(list)
        for k in range(len(words) - 4):
            windows[tuple(words[k : k + 5])].append(k)
        repeated = {k + j for places in windows.values() if len(places) > 1 for k in places for j in range(5)}
        lines = Counter(line for line in text.split("\n") if words_of(line))
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        symbols = sum(c in "#*$%&|<>" for c in text)
        expected[i] = (len(words), sum(map(len, words)), symbols, sum(lines.values()) - len(lines), len(repeated), failed)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    found = quality.document_quality(spark, odd_tables)
    assert columns(found, *names) == expected
    assert found.filter("base_failed and kept").count() == 0


def test_mixed_documents(spark, odd_tables, stored, texts):
    sizes = {i: len(words_of(text)) for i, text in texts.items()}
    of_source = defaultdict(int)
    for i, row in stored.items():
        of_source[row.source] += sizes[i]
    names = sorted(of_source, key=lambda name: (name is None, (name or "").encode()))
    weights = {name: (3, 1, 2)[place % 3] for place, name in enumerate(names)}
    targets, open_names, left = {}, set(names), 1.5 * sum(sizes.values())
    while open_names:
        share = left / sum(weights[name] for name in open_names)
        full = {name for name in open_names if weights[name] * share > 2 * of_source[name]}
        for name in full or open_names:
            targets[name] = 2.0 * of_source[name] if full else weights[name] * share
            left -= targets[name]
        open_names -= full or open_names
    found = columns(mixing.mixed_documents(spark, odd_tables), "size", "source_size", "target", "taken")
    taken, longest = Counter(), Counter()
    for i, row in stored.items():
        size, source_size, target, words = found[i]
        assert (size, source_size) == (sizes[i], of_source[row.source]) and target == pytest.approx(targets[row.source])
        assert 0 <= words <= 2 * size
        taken[row.source] += words
        longest[row.source] = max(longest[row.source], size)
    assert len(found) == len(stored)
    assert all(abs(taken[name] - targets[name]) <= longest[name] for name in names)


def test_store_keeps_documents_without_an_id(spark, scratch):
    docs = spark.createDataFrame([(7, "one"), (None, "two words"), (None, None), (-3, "")], "doc_id bigint, text string")
    path = os.path.join(scratch, "store")
    token_store.store_documents(docs, token_store.word_tokenizer(), path)
    found = token_store.read_store(spark, path).collect()
    assert Counter(row.id for row in found) == Counter([None, None, -3, 7])
    places = sorted((row.part, row.block, row.begin, row.id is not None) for row in found)
    assert [known for *_, known in places] == [False, False, True, True]


def test_languages_of_tables_with_columns_of_the_same_names(spark):
    rows = [(i, ("der hund", "the dog")[i % 2], ("de", "en")[i % 2], 5.0, "x", "kept") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score double, lang_pred string, identified string")
    found = language.identify(docs, language.train(docs))
    assert found.columns == ["doc_id", "text", "lang", "identified", "lang_pred", "score"]
    assert all(row.lang_pred == row.lang and row.identified == "kept" and row.score <= 1 for row in found.collect())
