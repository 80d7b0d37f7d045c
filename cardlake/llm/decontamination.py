"""Benchmark passages in training texts, found through an FM-index of each shard.

A benchmark item gives one phrase for every 13 consecutive words, or a single one
if it is shorter. Each batch of documents is indexed as a shard, all phrases are
searched in it at once, and the words that any occurrence covers are merged into
removal spans. Only stretches of benchmark words that are long enough for a phrase
are indexed, since nothing can be found elsewhere.

The benchmark travels to the tasks in blocks of at most ``BLOCK_CHARACTERS``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.llm.tables import free_name, store
from cardlake.llm.wordindex import WordIndex
from cardlake.sources.tables import read_table

WINDOW_WORDS = 13
#: The phrases of a block take about ten bytes a character in every Python worker.
BLOCK_CHARACTERS = 5_000_000
SHARD_CHARACTERS = 8_000_000
#: A document is contaminated if at least one in so many of its words is covered.
CLEAN_SHARE = 20
#: A-Z become a-z; all other ASCII characters but letters and digits become spaces.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters, digits and all non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


class Phrases:
    """The distinct phrases of some benchmark items, as numbers of their words."""

    def __init__(self, texts: list[str | None], window: int):
        self.vocabulary: dict[bytes, int] = {}
        number = self.vocabulary.setdefault
        rows, owners = [], []
        for item, text in enumerate(texts):
            codes = np.array([number(w, len(self.vocabulary) + 1) for w in words_of(text)], np.int32)
            if not len(codes):
                continue
            if len(codes) < window:
                codes = np.concatenate([np.zeros(window - len(codes), np.int32), codes])
            windows = np.lib.stride_tricks.sliding_window_view(codes, window)
            rows.append(windows)
            owners.append(np.full(len(windows), item))
        stacked = np.concatenate(rows) if rows else np.zeros((0, window), np.int32)
        self.words, phrase = np.unique(stacked, axis=0, return_inverse=True)
        self.lengths = (self.words > 0).sum(axis=1)
        pairs = np.unique(np.stack([phrase.ravel(), np.concatenate(owners)], axis=1), axis=0) if rows else np.zeros((0, 2), np.int64)
        self.item = pairs[:, 1]
        self.first_item = np.searchsorted(pairs[:, 0], np.arange(len(self.words) + 1))

    def items(self, phrase: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Distinct (document, item) pairs for occurrences of phrases in documents."""
        seen = np.unique(np.stack([doc, phrase], axis=1), axis=0)
        counts = self.first_item[seen[:, 1] + 1] - self.first_item[seen[:, 1]]
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        items = self.item[np.repeat(self.first_item[seen[:, 1]], counts) + within]
        return np.unique(np.stack([np.repeat(seen[:, 0], counts), items], axis=1), axis=0)


def search_shard(texts: list, phrases: Phrases, known: list) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Find all phrases in a shard of texts.

    ``known`` gives (document, first word, stop word) spans found before. Returns the
    number of words of each text, the spans (document, first, stop) merged with the
    known ones, the number of covered words, and the (document, item) pairs found.
    """
    number = phrases.vocabulary.get
    codes: list[int] = []
    sizes = np.zeros(len(texts), np.int64)
    for doc, text in enumerate(texts):
        words = words_of(text)
        sizes[doc] = len(words)
        codes += [number(w, 0) for w in words]
        codes.append(0)
    code = np.array(codes, np.int32)
    del codes
    starts = np.cumsum(sizes + 1) - sizes - 1
    change = np.zeros(len(code) + 1, np.int64)
    items = np.zeros((0, 2), np.int64)

    edges = np.flatnonzero(np.diff(np.concatenate([[False], code > 0]).astype(np.int8)))
    first, stop = edges[::2], edges[1::2]
    enough = stop - first >= (phrases.lengths.min() if len(phrases.lengths) else len(code))
    if enough.any():
        kept = np.zeros(len(code) + 1, np.int8)
        kept[first[enough]] += 1
        kept[stop[enough] + 1] -= 1  # with the zero that ends the stretch
        places = np.flatnonzero(np.cumsum(kept[:-1]))
        phrase, position = WordIndex(code[places]).search(phrases.words, phrases.lengths)
        position = places[position]
        np.add.at(change, position, 1)
        np.add.at(change, position + phrases.lengths[phrase], -1)
        items = phrases.items(phrase, np.searchsorted(starts, position, "right") - 1)
    for doc, begin, end in known:
        change[starts[doc] + begin] += 1
        change[starts[doc] + end] -= 1
    covered = np.cumsum(change[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8)))
    doc = np.searchsorted(starts, edges[::2], "right") - 1
    spans = np.stack([doc, edges[::2] - starts[doc], edges[1::2] - starts[doc]], axis=1)
    hit = np.bincount(doc, weights=spans[:, 2] - spans[:, 1], minlength=len(texts)).astype(np.int64)
    return sizes, spans, hit, items


def _shards(texts: pd.Series) -> Iterator[slice]:
    """Slices of a batch with at most ``SHARD_CHARACTERS``, or one text."""
    size = start = 0
    for row, text in enumerate(texts):
        size += len(text or "")
        if size > SHARD_CHARACTERS and row > start:
            yield slice(start, row)
            start, size = row, len(text or "")
    yield slice(start, len(texts))


def _lists(pairs: np.ndarray, column: int, size: int) -> list[list[int]]:
    """Values of a column for each document, from rows sorted by document."""
    cuts = np.searchsorted(pairs[:, 0], np.arange(1, size))
    return [part.tolist() for part in np.split(pairs[:, column], cuts)]


def _blocks(benchmark: DataFrame, characters: int) -> Iterator[tuple[list, list]]:
    """Ids and texts of the benchmark, a bounded number of characters at a time."""
    ids: list = []
    texts: list = []
    size = 0
    for row in benchmark.toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
        if size >= characters:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids or not size:
        yield ids, texts


def match_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Add n_words, n_hit, spans, items and contaminated to every row of ``docs``.

    ``spans`` are the covered words as merged (start, stop) word numbers, ``items``
    the ids of the items that occur. NULL and empty texts have no words; items without
    words match nothing; an item without an id covers words but adds no id. Existing
    columns of these names are replaced, all others pass through.
    """
    item_type = benchmark.schema[item_col].dataType
    kind = T.StructType([
        T.StructField("n_words", T.LongType()),
        T.StructField("n_hit", T.LongType()),
        T.StructField("starts", T.ArrayType(T.IntegerType())),
        T.StructField("stops", T.ArrayType(T.IntegerType())),
        T.StructField("items", T.ArrayType(item_type)),
    ])
    added = ["n_words", "n_hit", "spans", "items", "contaminated"]
    passed = [c for c in docs.columns if c not in added]
    match = free_name(docs, "match")
    found = docs.select(*{*passed, text_col}, F.lit(None).cast(kind).alias(match))

    for turn, (ids, texts) in enumerate(_blocks(benchmark.select(item_col, item_text_col), block_characters)):
        shared = docs.sparkSession.sparkContext.broadcast((ids, vars(Phrases(texts, window))))

        @F.pandas_udf(kind)
        def search(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
            ids, state = shared.value
            phrases = Phrases.__new__(Phrases)
            vars(phrases).update(state)
            for whole in parts:
                for shard in _shards(whole[0]):
                    texts, starts, stops, items = (list(column.iloc[shard]) for column in whole)
                    known = [
                        (doc, a, b)
                        for doc, (begins, ends) in enumerate(zip(starts, stops, strict=True)) if begins is not None
                        for a, b in zip(begins, ends, strict=True)
                    ]
                    sizes, spans, hit, pairs = search_shard(texts, phrases, known)
                    named = [
                        sorted({ids[k] for k in new if ids[k] is not None} | set(() if old is None else old))
                        for new, old in zip(_lists(pairs, 1, len(texts)), items, strict=True)
                    ]
                    yield pd.DataFrame({
                        "n_words": sizes, "n_hit": hit, "starts": _lists(spans, 1, len(texts)),
                        "stops": _lists(spans, 2, len(texts)), "items": named,
                    })

        if turn:
            found = store(found, "benchmark-matches")
        before = [F.col(f"{match}.{c}") for c in ("starts", "stops", "items")]
        found = found.withColumn(match, search(F.col(text_col), *before))
    return found.select(
        *passed,
        f"{match}.n_words",
        f"{match}.n_hit",
        F.arrays_zip(F.col(f"{match}.starts").alias("start"), F.col(f"{match}.stops").alias("stop")).alias("spans"),
        f"{match}.items",
        F.expr(f"{match}.n_hit > 0 AND {CLEAN_SHARE} * {match}.n_hit >= {match}.n_words").alias("contaminated"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and a digest of the items found."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = match_benchmark(docs, read_table(spark, data_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), "contaminated",
    )
