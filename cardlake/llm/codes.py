"""Vector compression: a vector's parts are replaced by the nearest entries of learned codebooks.

Components become integers, so all distances and means are exact. Every round assigns each part
to the nearest entry of its position's codebook and moves the entries to the means of their
parts. A part keeps a lower bound on its distance to all entries but its own, with the number of the
round that measured it. As the codebooks of all rounds are kept, the bound shrinks only by how far an
entry has come since then as the crow flies, which is less than the sum of its moves. While the part is nearer
to its own entry than that, no other distance is computed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.llm.tables import store
from cardlake.sources.tables import read_table

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Integer steps in a component's unit.
SCALE = 4096
#: Squared distances of larger components would not fit 64 bits.
LARGEST_STEP = 1 << 27
#: Above and below the rounding error of a square root.
UP, DOWN = 1 + 1e-12, 1 - 1e-12


def net_displacements(history: np.ndarray) -> np.ndarray:
    """By round, position and entry: how far the others have come at most between that round's
    codebooks and the last ones. ``history`` is rounds x positions x entries x width."""
    moves = np.sqrt(((history - history[-1]) ** 2).sum(3)) * UP
    others = np.broadcast_to(moves[:, :, None, :], (*moves.shape, moves.shape[2])).copy()
    own = np.arange(moves.shape[2])
    others[:, :, own, own] = 0
    return others.max(3)


def assign_parts(
    parts: np.ndarray, history: np.ndarray, nearest: np.ndarray, bound: np.ndarray, stamp: np.ndarray
) -> np.ndarray:
    """Update each part's nearest entry, bound and stamp in place; returns squared distances.

    ``parts`` is vectors x positions x width, the others are vectors x positions. Ties go to the
    smaller entry. A stamp below zero marks a part that was never measured.
    """
    books, now = history[-1], len(history) - 1
    moved = net_displacements(history)
    errors = np.empty(nearest.shape, dtype=np.int64)
    for position, book in enumerate(books):
        part = parts[:, position]
        own = nearest[:, position]
        errors[:, position] = ((part - book[own]) ** 2).sum(1)
        others = bound[:, position] - moved[stamp[:, position], position, own]
        sure = (stamp[:, position] >= 0) & (np.sqrt(errors[:, position]) * UP < others)
        rescan = np.flatnonzero(~sure)
        if not len(rescan):
            continue
        part = part[rescan]
        distances = ((part[:, None, :] - book[None]) ** 2).sum(2)
        closest = distances.argmin(1)
        rows = np.arange(len(rescan))
        errors[rescan, position] = distances[rows, closest]
        distances[rows, closest] = np.iinfo(np.int64).max
        nearest[rescan, position] = closest
        bound[rescan, position] = np.floor(np.sqrt(distances.min(1)) * DOWN)
        stamp[rescan, position] = now
    return errors


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(matrix: np.ndarray, kind: pa.DataType) -> pa.Array:
    width = matrix.shape[1]
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel(), type=kind))


def _assign(rows: DataFrame, history: np.ndarray) -> DataFrame:
    """One round over all rows. Each task adds a row of totals: count and sum of the parts of
    every entry."""
    _, positions, entries, width = history.shape
    schema = T.StructType([T.StructField(field.name, field.dataType) for field in rows.schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((positions, entries, width + 1), dtype=np.int64)
        done = None
        for batch in batches:
            vectors = _matrix(batch["steps"], positions * width).astype(np.int64)
            parts = vectors.reshape(-1, positions, width)
            nearest, stamp = (_matrix(batch[c], positions).astype(np.int64) for c in ("nearest", "stamp"))
            bound = _matrix(batch["bound"], positions).astype(np.float64)
            errors = assign_parts(parts, history, nearest, bound, stamp)
            for position in range(positions):
                np.add.at(totals[position, :, 0], nearest[:, position], 1)
                np.add.at(totals[position, :, 1:], nearest[:, position], parts[:, position])
            done = pa.RecordBatch.from_arrays([
                batch["row"], batch["steps"], _lists(nearest, pa.int32()), _lists(np.minimum(bound, 2**31 - 1), pa.int32()),
                _lists(stamp, pa.int32()), pa.array(errors.sum(1)), pa.nulls(len(batch), pa.list_(pa.int64())),
            ], names=schema.names)
            yield done
        if done is not None:
            yield pa.RecordBatch.from_pylist([{"totals": totals.ravel().tolist()}], schema=done.schema)

    return rows.mapInArrow(run, schema)


def compress_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> tuple[DataFrame, np.ndarray]:
    """The vectors' codes, and the codebooks as positions x entries x width integers.

    The first result has ``row``, a struct of all columns but the vector, ``code``, one byte per part
    with the number of its entry, and ``error``, the squared distance to what the code stands for.
    Components count in steps of 1 / ``scale``, rounded down. Codebooks start as the parts of the vectors
    with the smallest ids; fewer vectors make fewer entries.

    Vectors that are NULL or empty or have a NULL or non-finite component are left out. All
    others must have the length of the one with the smallest id, a multiple of ``parts``, and components
    within 2^27 steps of zero, else the job fails. Rows with equal ids are vectors of their own. Without
    vectors there are no codes and no codebooks.
    """
    others = [F.col(f"`{c}`") for c in vectors.columns if c != vector_col]
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    kept = vectors.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & finite)
    steps = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    rows = kept.select(F.struct(*others).alias("row"), steps.alias("steps"))
    first = rows.orderBy(F.col(f"row.`{id_col}`").asc_nulls_last(), "steps").limit(entries).collect()
    books = np.array([r["steps"] for r in first], dtype=np.int64)
    code = F.to_binary(F.array_join(F.transform("nearest", lambda n: F.lpad(F.hex(n), 2, "0")), ""), F.lit("hex"))
    width = books.shape[1] // parts if first else 1
    if first and books.shape[1] % parts:
        raise ValueError(f"vectors of {books.shape[1]} components can't be cut into {parts} equal parts")
    books = books.reshape(-1, parts, width).transpose(1, 0, 2)
    right = (F.size("steps") == parts * width) & F.forall("steps", lambda x: F.abs(x) <= LARGEST_STEP)
    checked = F.when(right, F.col("steps")).otherwise(F.raise_error(F.lit("vectors differ in length or are too large")))
    never = lambda value: F.array_repeat(F.lit(value), parts)
    state = rows.select(
        "row", checked.alias("steps"), never(0).alias("nearest"), never(0).alias("bound"), never(-1).alias("stamp"),
        F.lit(None).cast("long").alias("error"), F.lit(None).cast("array<long>").alias("totals"),
    )
    if not first:
        return state.select("row", code.alias("code"), "error"), books
    history = [books]
    for _ in range(rounds):
        state = store(_assign(state.where("totals IS NULL"), np.array(history)), "vector-codes")
        summed = (
            state.where("totals IS NOT NULL").select(F.posexplode("totals")).groupBy("pos")
            .agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total")).collect()
        )
        totals = np.array([int(r["total"]) for r in sorted(summed)], dtype=object).reshape(*books.shape[:2], width + 1)
        counts = totals[:, :, :1]
        means = totals[:, :, 1:] // np.maximum(counts, 1)
        history.append(np.where(counts > 0, means, history[-1]).astype(np.int64))
    last = _assign(state.where("totals IS NULL"), np.array(history)).where("totals IS NULL")
    return store(last.select("row", code.alias("code"), "error"), "vector-codes"), history[-1]


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, with the error of each and of all that share its label."""
    codes, books = compress_vectors(read_table(spark, data_dir, "embeddings"))
    rows = codes.select("row.vec_id", "row.label", F.lower(F.hex("code")).alias("code"), "error")
    by_label = rows.groupBy(F.col("label").alias("its_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return rows.join(by_label, F.col("label").eqNullSafe(F.col("its_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
