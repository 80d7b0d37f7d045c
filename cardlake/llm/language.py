"""Language identification with a sparse linear model over character n-grams.

Texts become TF-IDF vectors of hashed letter pairs and triples. A multinomial
logistic regression learns from labelled texts by follow-the-regularised-leader
with an elastic-net penalty, and a temperature fitted on texts it did not learn
from turns its scores into probabilities.

Inverse document frequencies cover every labelled document. The weights are fitted
on a bounded sample: at most ``rows_per_language`` texts of each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.llm.tables import free_name, store
from cardlake.sources.tables import read_table

#: Hashed n-gram features.
FEATURES = 1 << 15
ROWS_PER_LANGUAGE = 2000
#: Tasks that each fit a model on their share of the sample; the weights are averaged.
SHARDS = 4
EPOCHS = 3
#: Learning rate, its offset, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 2.0, 1.0, 0.02, 0.01
#: One sampled text in so many fits the temperature instead of the weights.
CALIBRATION_SHARE = 5
UNKNOWN = "und"

#: Unicode has no letters from here on.
LETTERS_END = 0x33480

_letters: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    """Code point of the lower-case letter for each code point, a space for non-letters."""
    if not _letters:
        table = np.full(LETTERS_END + 1, 32, np.uint32)
        for code in range(LETTERS_END):
            letter = chr(code)
            if letter.isalpha():
                lower = letter.lower()
                table[code] = ord(lower) if len(lower) == 1 else code
        _letters.append(table)
    return _letters[0]


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of a whole text's hashed letter pairs and triples; None without letters."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = np.concatenate([[32], _letter_table()[np.minimum(codes, LETTERS_END)], [32]]).astype(np.uint32)
    letters = letters[np.concatenate([[True], (letters[1:] != 32) | (letters[:-1] != 32)])]
    if len(letters) < 3:
        return None
    mixed = letters * np.uint32(2654435761)
    pairs = (mixed[:-1] ^ (mixed[1:] >> np.uint32(7))) * np.uint32(2246822519)
    triples = (pairs[:-1] ^ (mixed[2:] >> np.uint32(13))) * np.uint32(3266489917)
    shift = np.uint32(32 - (FEATURES.bit_length() - 1))
    counts = np.bincount(pairs >> shift, minlength=FEATURES)
    return counts + np.bincount(triples >> shift, minlength=FEATURES)


def _vector(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes and unit-length TF-IDF values of the features that occur."""
    index = np.flatnonzero(counts).astype(np.int32)
    values = counts[index] * idf[index]
    return index, values / max(np.sqrt(values @ values), 1e-12)


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


class RegularisedLeader:
    """Multinomial logistic regression by FTRL-proximal with L1 and L2 penalties."""

    def __init__(self, classes: int):
        self.z = np.zeros((FEATURES, classes))
        self.n = np.zeros((FEATURES, classes))

    def weights(self, index=slice(None)) -> np.ndarray:
        z = self.z[index]
        scale = (BETA + np.sqrt(self.n[index])) / ALPHA + L2
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / scale

    def learn(self, index: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(index)
        error = _softmax(values @ weights)
        error[label] -= 1
        gradient = values[:, None] * error
        total = self.n[index]
        sigma = (np.sqrt(total + gradient**2) - np.sqrt(total)) / ALPHA
        self.z[index] += gradient - sigma * weights
        self.n[index] = total + gradient**2


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, counts: np.ndarray) -> np.ndarray:
        index, values = _vector(counts, self.idf)
        return values @ self.weights[index]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; no letters, or a model
        without languages, give ``und`` and 0."""
        counts = ngram_counts(text) if self.languages else None
        if counts is None:
            return UNKNOWN, 0.0
        probabilities = _softmax(self.logits(counts) / self.temperature)
        best = int(probabilities.argmax())
        return self.languages[best], float(probabilities[best])


def _document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts with letters, and in how many each feature occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(FEATURES + 1, np.int64)  # the last entry counts the texts
        for batch in batches:
            for text in batch["text"]:
                counts = ngram_counts(text)
                if counts is not None:
                    seen[:-1] += counts > 0
                    seen[-1] += 1
        at = np.flatnonzero(seen)
        yield pd.DataFrame({"feature": at, "texts": seen[at]})

    frequencies = np.zeros(FEATURES + 1, np.int64)
    totals = texts.select("text").mapInPandas(count, "feature long, texts long").groupBy("feature")
    for row in totals.agg(F.sum("texts").alias("texts")).collect():  # at most FEATURES + 1 rows
        frequencies[row["feature"]] = row["texts"]
    return int(frequencies[-1]), frequencies[:-1]


def _temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss, found on a logarithmic grid."""
    grid = np.geomspace(0.01, 10, 200)
    losses = [-np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(losses))])


def fit_languages(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn from a DataFrame with string columns text and lang.

    Rows with NULL in either are left out. The sample takes each language's distinct
    texts with the smallest hashes, so it does not depend on row order or partitions.
    """
    labelled = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    texts, frequencies = _document_frequencies(labelled)
    idf = np.log((1 + texts) / (1 + frequencies)) + 1
    hashed = labelled.withColumn("order", F.xxhash64("text"))
    chosen = store(
        hashed.select("lang", "order").distinct()
        .withColumn("row", F.row_number().over(Window.partitionBy("lang").orderBy("order")))
        .where(F.col("row") <= rows_per_language),
        "language-sample-keys",
    )
    sample = store(hashed.join(chosen, ["lang", "order"]).dropDuplicates(["lang", "order"]), "language-sample")
    languages = [row["lang"] for row in sample.select("lang").distinct().orderBy("lang").collect()]
    model = LanguageModel(languages, idf, np.zeros((FEATURES, len(languages))))
    if not languages:
        return model
    label_of = {language: k for k, language in enumerate(languages)}
    held_back = F.col("row") % CALIBRATION_SHARE == 0

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        leader = RegularisedLeader(len(languages))
        rows = rows.sort_values(["order", "lang"])
        counted = ((ngram_counts(t), label_of[k]) for t, k in zip(rows["text"], rows["lang"], strict=True))
        examples = [(*_vector(counts, idf), label) for counts, label in counted if counts is not None]
        for _ in range(EPOCHS):
            for example in examples:
                leader.learn(*example)
        return pd.DataFrame({"weights": [leader.weights().astype("<f8").tobytes()]})

    shards = sample.where(~held_back).groupBy(F.pmod("order", F.lit(SHARDS)))
    fitted = [np.frombuffer(row["weights"]) for row in shards.applyInPandas(fit, "weights binary").collect()]
    if fitted:
        model.weights = np.mean(fitted, axis=0).reshape(FEATURES, len(languages))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counted = ((ngram_counts(t), label_of[k]) for t, k in zip(batch["text"], batch["lang"], strict=True))
            rows = [(model.logits(counts).tolist(), label) for counts, label in counted if counts is not None]
            yield pd.DataFrame(rows, columns=["logits", "label"])

    judged = sample.where(held_back).mapInPandas(judge, "logits array<double>, label int").collect()
    if judged:
        model.temperature = _temperature(
            np.array([row["logits"] for row in judged]), np.array([row["label"] for row in judged])
        )
    return model


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add lang_pred and score to every row, from its whole text alone. Existing
    columns of these names are replaced; all others pass through."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    kind = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    @F.pandas_udf(kind)
    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = LanguageModel(**shared.value)
        for texts in parts:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=kind.names)

    kept = [c for c in docs.columns if c not in kind.names]
    found = free_name(docs, "predicted")
    return docs.select(*kept, predict(F.col(text_col)).alias(found)).select(*kept, f"{found}.*")


def held_out(id_col: str = "doc_id") -> F.Column:
    """True for the third of all documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.where(~held_out()))
    return predict_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
