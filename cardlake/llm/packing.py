"""Best-fit packing of tokenized documents into fixed-length training sequences.

Documents become token ids, each closed by an end id. Only documents longer than
a sequence are cut. The pieces are packed online: every task keeps a fixed number
of open sequences, puts each piece where it leaves the least room, and closes the
fullest one when it needs another. A short look-ahead places long pieces first, so
that the short ones fill what they leave. Free space indexes a bitset, so the best fit is
the lowest set bit at or above the piece's length.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.llm.tables import free_name, store
from cardlake.sources.tables import read_table

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 4096
#: Pieces of the stream that are placed together, longest first.
LOOKAHEAD = 10_000
PIECES_PER_TASK = 200_000
END_ID = 0
DOCUMENTS_AT_ONCE = 1000
#: How a byte-level BPE vocabulary splits text before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: ``SPLIT_PATTERN`` keeps a backtracking step for each character of a white-space run,
#: and its engine's stack ends between 600,000 and 1,000,000 of them.
LONG_SPACE = 100_000
LONG_SPACES = re.compile(rf"(?<!\s)\s{{{LONG_SPACE}}}")


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary file:
    printable Latin-1 bytes stand for themselves, the others follow from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def load_ranks(tokenizer_file: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE ``tokenizer.json``, without special tokens.

    In such a file the ids follow the order of merges, so they serve as merge ranks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        return _ranks(json.load(file))


def _ranks(spec: dict) -> dict[bytes, int]:
    special = {token["content"] for token in spec["added_tokens"]}
    byte_of = _byte_characters()
    return {
        bytes(byte_of[c] for c in token): rank
        for token, rank in spec["model"]["vocab"].items()
        if token not in special
    }


def text_encoder(definition: str) -> Callable[[str], list[int]]:
    """A function from text to the token ids that ``tokenizers`` gives for it, without
    tokens added around the text; ``definition`` is the content of a ``tokenizer.json``.

    Most texts take a faster encoder with the same ids. Those that hold the string of
    an added token or a very long run of white space go through ``tokenizers`` itself.
    """
    import tiktoken
    from tokenizers import Tokenizer

    spec = json.loads(definition)
    added = [token["content"] for token in spec["added_tokens"]]
    fast = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=_ranks(spec), special_tokens={})
    full: list[Tokenizer] = []

    def encode(text: str) -> list[int]:
        if any(token in text for token in added) or len(text) >= LONG_SPACE and LONG_SPACES.search(text):
            if not full:
                full.append(Tokenizer.from_str(definition))
            return full[0].encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def cut_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Token pieces of every document: ``id_col``, piece, start, length, ids.

    ``ids`` holds little-endian unsigned 32-bit token ids. A document is its
    text's tokens and the end id; NULL text is empty. One longer than ``capacity``
    is cut so that every piece but the first is full. Rows with equal or NULL ids
    are documents of their own. Other columns are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = T.StructType([
        T.StructField("id", docs.schema[id_col].dataType),
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()),
    ])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = text_encoder(definition.value)
        parts = (batch.iloc[at : at + DOCUMENTS_AT_ONCE] for batch in batches for at in range(0, len(batch), DOCUMENTS_AT_ONCE))
        for part in parts:
            rows = []
            for doc, text in zip(part["id"], part["text"], strict=True):
                ids = np.array([*encode(text or ""), END_ID], dtype="<u4")
                start = 0
                stop = len(ids) % capacity or capacity
                piece = 0
                while start < len(ids):
                    rows.append((doc, piece, start, stop - start, ids[start:stop].tobytes()))
                    start, stop, piece = stop, stop + capacity, piece + 1
            yield pd.DataFrame(rows, columns=schema.names)

    columns = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return columns.mapInPandas(cut, schema).withColumnRenamed("id", id_col)


class OpenSequences:
    """A fixed number of open sequences, found by their free space."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.free_sizes = 0  # bit f is set while an open sequence has f tokens free
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.open = self.started = 0

    def _take(self, free: int) -> int:
        stack = self.by_free[free]
        sequence = stack.pop()
        if not stack:
            self.free_sizes ^= 1 << free
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece of ``length``, and the offset in it."""
        fitting = self.free_sizes >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.open == self.limit:
                self._take((self.free_sizes & -self.free_sizes).bit_length() - 1)
            free, sequence = self.capacity, self.started
            self.started += 1
        left = free - length
        if left:
            self.by_free[left].append(sequence)
            self.free_sizes |= 1 << left
            self.open += 1
        return sequence, self.capacity - free


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    open_sequences: int = OPEN_SEQUENCES,
    pieces_per_task: int = PIECES_PER_TASK,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length``.

    Offsets in a sequence run from 0 without gaps. The number of packing tasks
    follows the number of rows, and rows are dealt to them by their content, so
    each task sees a like mix of lengths however the input is skewed. Existing
    columns named sequence_id or offset are replaced. Lengths must lie between 1
    and ``capacity``.
    """
    pieces = store(pieces.drop("sequence_id", "offset"), "pieces")
    tasks = max(1, -(-pieces.count() // pieces_per_task))
    deal = free_name(pieces, "deal")
    dealt = pieces.withColumn(deal, F.xxhash64(*pieces.columns)).repartition(tasks, deal)
    schema = T.StructType([
        *pieces.schema.fields,
        T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
    ])

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 40
        sequences = OpenSequences(capacity, open_sequences)
        for batch in batches:
            for at in range(0, len(batch), LOOKAHEAD):
                part = batch.iloc[at : at + LOOKAHEAD].sort_values("length", ascending=False, kind="stable")
                placed = [sequences.place(int(n)) for n in part["length"]]
                yield part.drop(columns=deal).assign(
                    sequence_id=[first + s for s, _ in placed], offset=[o for _, o in placed]
                )

    return dealt.sortWithinPartitions(deal).mapInPandas(pack, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Where each document's token pieces lie in the packed sequences, with a
    checksum of their ids in place of the ids."""
    pieces = cut_documents(docs, tokenizer_file)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer())
