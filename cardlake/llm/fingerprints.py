"""SimHash near-duplicate groups by meet-in-the-middle ball hashing.

Two fingerprints within 2r bits share at least one value within r bits of both.
So every fingerprint emits all its variants within r bits, equal variants meet in
a shuffle, and fingerprints that share one are linked. Any two that share a
variant are within 2r bits of each other, so linking all of them to the smallest
loses nothing and makes no pairs.

Most variants (2,081 for r = 2) never travel: they are dealt out by their leading bits, a
fingerprint is sent once to every cell that holds one of its variants, and the
receiving task derives the variants of its own cell. Only where many distinct
fingerprints lie close together, as those of one template with varying fields do, would a
cell be too much for a task. Its variants are shuffled one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.llm.tables import store
from cardlake.operators.components import connected_components
from cardlake.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Fingerprints that one cell receives on average, and variants sorted at a time.
CELL_FINGERPRINTS = 50_000
VARIANTS_AT_ONCE = 2_000_000
#: The variants of cells with more fingerprints are shuffled.
CROWDED_CELL = 200_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as a signed 64-bit number.

    Letters A-Z are lower-cased, words are split at ASCII white space. A shingle
    is ``shingle_words`` words joined by spaces; a shorter text is one shingle, one
    without words has fingerprint zero. A bit is set if it is set in more than
    half of the shingles' XXH64 values, repeated shingles included.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist(), strict=True)
    hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], np.uint64)
    votes = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        octets = hashes[part : part + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes)).view(">i8")[0])


@F.pandas_udf(T.LongType())
def _fingerprints(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for texts, sizes in parts:
        yield pd.Series([fingerprint(t, int(n)) for t, n in zip(texts, sizes, strict=True)], dtype="int64")


def _ball(bits: int, radius: int) -> np.ndarray:
    """Masks that flip at most ``radius`` of the lowest ``bits`` bits."""
    masks = [sum(1 << b for b in flips) for r in range(radius + 1) for flips in combinations(range(bits), r)]
    return np.array(masks, np.uint64)


def _components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index linked to each of ``size`` indexes by the links (a, b)."""
    label = np.arange(size)
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low < high
        if not apart.any():
            return label
        np.minimum.at(label, high[apart], low[apart])
        while (label[label] != label).any():
            label = label[label]


def link_cell(values: np.ndarray, cell: int, bits: int, radius: int) -> np.ndarray:
    """For each fingerprint, the index of the smallest one it is linked to through
    the variants whose leading ``bits`` bits are ``cell``.

    A cell with many variants is halved by its next bit until they fit in memory.
    """
    links: list[np.ndarray] = []
    todo = [(np.arange(len(values)), cell, bits)]
    while todo:
        rows, prefix, depth = todo.pop()
        head = (values[rows] >> np.uint64(64 - depth)) ^ np.uint64(prefix) if depth else np.zeros(len(rows), np.uint64)
        flips = np.bitwise_count(head)
        rows, flips = rows[flips <= radius], flips[flips <= radius]
        if len(rows) < 2:
            continue
        low = 64 - depth
        sizes = [sum(comb(low, i) for i in range(radius - f + 1)) for f in range(radius + 1)]
        if low > 1 and sum(sizes[f] * int((flips == f).sum()) for f in range(radius + 1)) > VARIANTS_AT_ONCE:
            todo += [(rows, prefix * 2, depth + 1), (rows, prefix * 2 + 1, depth + 1)]
            continue
        rest = values[rows] & np.uint64((1 << low) - 1)
        keys, owners = [], []
        for f in range(radius + 1):
            near, masks = flips == f, _ball(low, radius - f)
            keys.append((rest[near][:, None] ^ masks).ravel())
            owners.append(np.repeat(rows[near], len(masks)))
        key, owner = np.concatenate(keys), np.concatenate(owners)
        ordered = np.sort(key)
        shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if not len(shared):
            continue
        at = np.minimum(np.searchsorted(shared, key), len(shared) - 1)
        met = shared[at] == key
        at, owner = at[met], owner[met]
        first = np.full(len(shared), len(values))
        np.minimum.at(first, at, owner)
        pairs = np.unique(np.stack([first[at], owner], axis=1)[first[at] != owner], axis=0)
        # Colliding pairs are checked, though sharing a variant implies the bound.
        links.append(pairs[np.bitwise_count(values[pairs[:, 0]] ^ values[pairs[:, 1]]) <= 2 * radius])
    found = np.concatenate(links) if links else np.empty((0, 2), np.int64)
    return _components(len(values), found[:, 0], found[:, 1])


def _links_by_variant(cells: DataFrame, bits: int, radius: int) -> DataFrame:
    """Links between fingerprints that share a variant in one of their ``cells``.

    A variant has no more fingerprints than a fingerprint has variants.
    """
    low = 64 - bits
    masks = [_ball(low, radius - flips) for flips in range(radius + 1)]

    def variants(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        step = max(1, VARIANTS_AT_ONCE // len(masks[0]))
        for part in parts:
            values = part["fingerprint"].to_numpy(np.int64).view(np.uint64)
            cell = part["cell"].to_numpy(np.int64).view(np.uint64)
            flips = np.bitwise_count((values >> np.uint64(low)) ^ cell)
            inside = (cell << np.uint64(low)) | (values & np.uint64((1 << low) - 1))
            for count, ball in enumerate(masks):
                rows = np.flatnonzero(flips == count)
                for start in range(0, len(rows), step):
                    some = rows[start : start + step]
                    yield pd.DataFrame({
                        "variant": (inside[some][:, None] ^ ball).ravel().view(np.int64),
                        "fingerprint": np.repeat(values[some].view(np.int64), len(ball)),
                    })

    met = cells.mapInPandas(variants, "variant long, fingerprint long").groupBy("variant").agg(
        F.collect_set("fingerprint").alias("met")
    )
    pairs = met.where(F.size("met") > 1).select(F.array_min("met").alias("u"), F.explode("met").alias("v")).where("u != v")
    apart = F.bit_count(F.col("u").bitwiseXOR(F.col("v")))
    return pairs.where(apart <= 2 * radius)


def similar_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS, crowded_cell: int = CROWDED_CELL) -> DataFrame:
    """Links (u, v) that join all fingerprints within ``max_bits`` of each other.

    ``fingerprints`` has one long column of distinct values, named fingerprint.
    The links span the same components as all pairs within the bound, and are at
    most one for each fingerprint and cell, or variant in a cell with more than
    ``crowded_cell`` fingerprints. ``max_bits`` must be even.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: the ball around each fingerprint has half that radius")
    radius, bits = max_bits // 2, 3
    reached = lambda b: sum(comb(b, i) for i in range(radius + 1))
    total = fingerprints.count()
    while bits < 40 and total * reached(bits) > CELL_FINGERPRINTS << bits:
        bits += 1
    masks = F.array(*[F.lit(int(m)).cast("long") for m in _ball(bits, radius)])
    head = F.shiftrightunsigned("fingerprint", 64 - bits)
    cells = fingerprints.select("fingerprint", F.explode(masks).alias("mask")).select(
        "fingerprint", head.bitwiseXOR(F.col("mask")).alias("cell")
    )

    def link(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        signed = np.sort(group["fingerprint"].to_numpy(np.int64))
        root = link_cell(signed.view(np.uint64), int(key[0]), bits, radius)
        linked = root != np.arange(len(signed))
        return pd.DataFrame({"u": signed[root[linked]], "v": signed[linked]})

    by_cell = lambda some: some.groupBy("cell").applyInPandas(link, "u long, v long")
    if total <= crowded_cell:
        return by_cell(cells).distinct()
    crowded = store(
        cells.groupBy("cell").count().where(F.col("count") > crowded_cell).select("cell"), "crowded-cells"
    )
    if not crowded.head(1):
        return by_cell(cells).distinct()
    spread = _links_by_variant(cells.join(crowded, "cell", "left_semi"), bits, radius)
    return by_cell(cells.join(crowded, "cell", "left_anti")).union(spread).distinct()


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Per document: ``id_col``, fingerprint (long) and component_id, the smallest
    id among all documents reachable through fingerprints within ``max_bits``.

    Texts without words, NULL included, have fingerprint zero and are linked like
    any other. Repeated rows come back as often as they came in; NULL ids are
    smallest only where a group has no other. Other columns are not read.
    """
    marked = store(
        docs.select(
            F.col(id_col).alias("id"), _fingerprints(F.col(text_col), F.lit(shingle_words)).alias("fingerprint")
        ),
        "fingerprints",
    )
    groups = store(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "fingerprint-groups")
    roots = connected_components(store(similar_fingerprints(groups.select("fingerprint"), max_bits), "fingerprint-links"))
    linked = groups.join(roots.withColumnRenamed("u", "fingerprint"), "fingerprint")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = store(
        groups.join(
            roots.join(smallest, "root").select(F.col("u").alias("fingerprint"), "component_id"), "fingerprint", "left"
        ).select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id")),
        "fingerprint-components",
    )
    return marked.join(components, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, fingerprints as 16 hex digits."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
