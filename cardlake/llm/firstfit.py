"""First-fit-decreasing packing of tokenized documents, without any padding.

Documents are dealt at random into groups, and every group is packed on its own. Its
tokens fill a known number of sequences exactly, so these are all opened first, the rest
as sequences whose lengths are powers of two. The longest piece goes first, into the first
sequence with room for it, which a tournament tree over the free space finds in as many
steps as the tree has levels. A piece that fits nowhere any more is cut at the largest gap.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterator
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 1
#: Tokens that one group holds in memory besides whole sequences, 4 bytes each.
GROUP_TOKENS = 16_000_000
#: Characters of words whose token ids a task remembers.
REMEMBERED_CHARACTERS = 16_000_000
ROWS_AT_ONCE = 2000
END_MARK = "</w>"
PLAIN_WORD = re.compile("[a-z]+")
WORD_AND_MARKS = re.compile(r"([A-Za-z]+)([!-/:-@\[-`{-~]*)")


def ascii_word_encoder(vocabulary: dict[str, int]) -> Callable[[str], list[int]]:
    """Token ids of lower-case a-z words under a BPE vocabulary that marks word ends.

    A word's last letter stands in upper case for its end mark, which lets a plain BPE
    encoder do the work. Ids must follow the order of merges.
    """
    import tiktoken

    ranks = {}
    for token, rank in vocabulary.items():
        letters = token.removesuffix(END_MARK)
        if PLAIN_WORD.fullmatch(letters):
            ranks[(letters if letters == token else letters[:-1] + letters[-1].upper()).encode()] = rank
    encoding = tiktoken.Encoding("ascii_words", pat_str="[A-Za-z]+", mergeable_ranks=ranks, special_tokens={})
    return lambda word: encoding.encode_ordinary(word[:-1] + word[-1].upper())


def word_encoder(definition: str) -> Callable[[str], bytes]:
    """A function from text to token ids, as little-endian unsigned 32-bit integers, for a
    ``tokenizer.json`` that lower-cases text and drops white space.

    Gives the ids of ``tokenizers`` without tokens added around the text. As no token
    crosses a space, words between spaces are encoded on their own and remembered. New ones
    that consist of a-z and marks take a faster encoder with the same ids.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    plain = ascii_word_encoder(tokenizer.get_vocab(with_added_tokens=False))
    known: dict[str, bytes] = {}
    remembered = 0

    def ids_of(word: str) -> bytes:
        found = WORD_AND_MARKS.fullmatch(word)
        if found:
            ids = plain(found[1].lower())
            if found[2]:
                return struct.pack(f"<{len(ids)}I", *ids) + (known.get(found[2]) or learn(found[2]))
        else:
            ids = tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def learn(word: str) -> bytes:
        nonlocal remembered
        known[word] = ids = ids_of(word)
        remembered += len(word)
        return ids

    def encode(text: str) -> bytes:
        nonlocal remembered
        if remembered > REMEMBERED_CHARACTERS:
            known.clear()
            remembered = 0
        return b"".join([known.get(word) or learn(word) for word in text.replace("\n", " ").split(" ") if word])

    return encode


class FreeSpaceTree:
    """A tournament tree: each node holds the larger free space of its two children."""

    def __init__(self, spaces: list[int]):
        self.leaves = 1 << max(0, len(spaces) - 1).bit_length()
        self.most = [0] * self.leaves + spaces + [0] * (self.leaves - len(spaces))
        for node in range(self.leaves - 1, 0, -1):
            self.most[node] = max(self.most[2 * node], self.most[2 * node + 1])

    def largest(self) -> int:
        return self.most[1]

    def take(self, length: int) -> tuple[int, int]:
        """Give ``length`` tokens of the first sequence that has them; its number and
        what was free in it. There must be one."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < length:
                node += 1
        sequence, free = node - self.leaves, most[node]
        most[node] = free - length
        while node > 1:
            node //= 2
            winner = max(most[2 * node], most[2 * node + 1])
            if most[node] == winner:
                break
            most[node] = winner
        return sequence, free


def exact_sequences(tokens: int, capacity: int) -> list[int]:
    """Lengths of sequences that ``tokens`` fill exactly: as many of ``capacity`` as they
    fill, and powers of two for the rest."""
    rest = tokens % capacity
    return [capacity] * (tokens // capacity) + [1 << bit for bit in range(rest.bit_length(), -1, -1) if rest >> bit & 1]


def first_fit_decreasing(lengths: list[int], capacity: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Where the pieces go: piece, start in it, length, sequence and offset there."""
    spaces = exact_sequences(sum(lengths), capacity)
    tree = FreeSpaceTree(spaces)
    for piece in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        start = 0
        while start < lengths[piece]:
            length = min(lengths[piece] - start, tree.largest())
            sequence, free = tree.take(length)
            yield piece, start, length, sequence, spaces[sequence] - free
            start += length


def pack_whole_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """One row per piece of a document: ``id_col``, start, length, ids, doc_tokens,
    sequence_id and offset.

    A document is its text's tokens and the end id; NULL and empty texts are that id
    alone. ``ids`` holds little-endian unsigned 32-bit token ids. Every sequence is full,
    of ``capacity`` tokens or of a smaller power of two. What a document has beyond whole
    sequences stays in one piece but for the few that no gap takes. Rows with equal or NULL
    ids are documents of their own, and other columns are not read. An empty table has no
    pieces.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = T.StructType([
        T.StructField("id", docs.schema[id_col].dataType),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
    ])

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        encode = word_encoder(definition.value)
        sequence = TaskContext.get().partitionId() << 40
        rests: list[tuple] = []
        held = 0
        for batch in chain(batches, [None]):
            if batch is None or held >= group_tokens:
                used = -1
                for at, start, length, place, offset in first_fit_decreasing([len(r[2]) for r in rests], capacity):
                    doc, begin, ids, size = rests[at]
                    yield doc, begin + start, length, ids[start : start + length].tobytes(), size, sequence + place, offset
                    used = max(used, place)
                sequence += used + 1
                rests, held = [], 0
            if batch is None:
                return
            for doc, text in zip(batch["id"], batch["text"], strict=True):
                ids = np.frombuffer(encode(text or "") + END_ID.to_bytes(4, "little"), dtype="<u4")
                whole = len(ids) - len(ids) % capacity
                for start in range(0, whole, capacity):
                    yield doc, start, capacity, ids[start : start + capacity].tobytes(), len(ids), sequence, 0
                    sequence += 1
                if whole < len(ids):
                    rests.append((doc, whole, ids[whole:].copy(), len(ids)))
                    held += len(ids) - whole

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pieces(batches)
        while some := list(islice(rows, ROWS_AT_ONCE)):
            yield pd.DataFrame(some, columns=schema.names)

    # Rows are dealt by a hash of their place in the table: at random, equal rows apart, and alike when
    # the task of a lost executor is repeated.
    place = F.xxhash64(F.monotonically_increasing_id())
    dealt = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), place.alias("place")).repartition("place")
    return dealt.drop("place").mapInPandas(pack, schema).withColumnRenamed("id", id_col)


def fully_packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in full sequences of 2048 tokens, with a checksum of each piece's ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_whole_documents(read_table(spark, data_dir, "documents"), tokenizer)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
