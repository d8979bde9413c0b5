"""Toxicity as an ordinal severity, by cumulative-link regression on sparse text features.

Features are the words of a text and their first four and five bytes, which stand for
word stems in any language. One weight per feature is shared by all thresholds: the
chance of a severity above grade k is the logistic function of the text's weights less
threshold k. The expected severity is the sum of these chances.

Labels say only whether a text is toxic. Toxic texts are graded by how many different
marks of toxicity they hold: 1 up to the median number, 2 above it.

The model is fitted on at most SAMPLE labelled texts of each class, chosen by a hash of
their identifiers, and weighted so that both classes count as in all labels: severities
mean the same however many labels there are. Every text is scored whole. Defined results: a null or empty text
has severity 0; without toxic labels nothing is toxic. Labels without a document, and null
labels, are left out; of several labels of one document the largest counts. Other columns are passed through, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from reachgrid.llm.words import ALPHANUMERIC, blocks, words_of

#: Labelled texts of each class that the model is fitted on, at most.
SAMPLE = 3_000
#: Features have to occur in so many sampled texts; so many are kept, the most telling ones.
LEAST_TEXTS, MOST_FEATURES = 8, 4_000
STEMS = (4, 5)
#: Texts of this expected severity are toxic.
TOXIC = 0.5


@dataclass
class SeverityModel:
    """Weights of features (sorted hashes), and ascending thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def severity(self, found: list[np.ndarray]) -> np.ndarray:
        """Expected severity of texts, given their distinct feature hashes."""
        score = np.zeros(len(found))
        if len(self.features):
            for i, own in enumerate(found):
                at = np.minimum(np.searchsorted(self.features, own), len(self.features) - 1)
                score[i] = self.weights[at[self.features[at] == own]].sum()
        some = np.array([len(own) > 0 for own in found], bool)
        return np.where(some, (1 / (1 + np.exp(np.clip(self.thresholds[None, :] - score[:, None], -60, 60)))).sum(axis=1), 0.0)


def text_features(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct features of each text."""
    words = words_of(texts, ALPHANUMERIC, STEMS)
    kinds = [words.hash, *words.stems]
    return [np.unique(np.concatenate([kind[a:b] for kind in kinds])) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]


def fit_severity(found: list[np.ndarray], toxic: np.ndarray, stands_for: tuple[float, float] = (1, 1), steps: int = 400, penalty: float = 1e-3) -> SeverityModel:
    """Grade the toxic texts and fit a cumulative-link model with three grades.

    A clean and a toxic text stand for so many labelled texts as ``stands_for`` says.
    """
    if not len(found) or not toxic.any() or toxic.all():
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.array([30.0, 40.0]))
    row = np.repeat(np.arange(len(found)), [len(own) for own in found])
    features, column = np.unique(np.concatenate(found), return_inverse=True)
    bad = np.bincount(column, weights=toxic[row])
    good = np.bincount(column) - bad
    odds = np.log((bad + 0.5) / (toxic.sum() + 1)) - np.log((good + 0.5) / ((~toxic).sum() + 1))
    telling = np.where(bad + good >= LEAST_TEXTS, np.abs(odds) * np.sqrt(bad + good), 0)
    chosen = np.sort(np.argsort(-telling, kind="stable")[:MOST_FEATURES])
    chosen = chosen[telling[chosen] > 0]
    place = np.full(len(features), -1)
    place[chosen] = np.arange(len(chosen))
    row, column = row[place[column] >= 0], place[column[place[column] >= 0]]

    marks = np.bincount(row, weights=(odds[chosen] > 3)[column], minlength=len(found))
    grade = np.where(toxic, 1 + (marks > np.median(marks[toxic])), 0)
    share = np.where(toxic, stands_for[1], stands_for[0])
    share = share / share.sum()
    weights, theta = np.zeros(len(chosen)), np.array([0.0, 0.0])  # first threshold, log of the gap to the second
    state = [np.zeros(len(chosen) + 2), np.zeros(len(chosen) + 2)]
    for step in range(1, steps + 1):
        score = np.bincount(row, weights=weights[column], minlength=len(found))
        edges = np.array([-60.0, theta[0], theta[0] + np.exp(theta[1]), 60.0])
        upper, lower = (1 / (1 + np.exp(-np.clip(edges[grade + k] - score, -60, 60))) for k in (1, 0))
        chance = np.maximum(upper - lower, 1e-12)
        by_score = (upper + lower - 1) * share
        by_edge = np.zeros(4)
        np.add.at(by_edge, grade + 1, upper * (1 - upper) / chance * share)
        np.add.at(by_edge, grade, -lower * (1 - lower) / chance * share)
        slope = np.concatenate([np.bincount(column, weights=by_score[row], minlength=len(chosen)) - penalty * weights,
                                [by_edge[1] + by_edge[2], by_edge[2] * np.exp(theta[1])]])
        state[0] = 0.9 * state[0] + 0.1 * slope
        state[1] = 0.99 * state[1] + 0.01 * slope ** 2
        move = 0.05 * (state[0] / (1 - 0.9 ** step)) / (np.sqrt(state[1] / (1 - 0.99 ** step)) + 1e-8)
        weights, theta = weights + move[:-2], theta + move[-2:]
    return SeverityModel(features[chosen], weights, np.array([theta[0], theta[0] + np.exp(theta[1])]))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> SeverityModel:
    """Fit the model on documents that ``labels`` (identifier, toxic 0 or 1) cover."""
    labels = labels.select(F.col(id_col).alias("label_id"), F.col(label_col).cast("int").alias("toxic")).where("label_id is not null")
    labels = labels.groupBy("label_id").agg(F.max("toxic").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in labels.where("toxic in (0, 1)").groupBy("toxic").count().collect()}
    stands_for = tuple(max(1.0, sizes.get(value, 0) / SAMPLE) for value in (0, 1))
    order = F.xxhash64("label_id")
    chosen = [labels.where(F.col("toxic") == value).orderBy(order, "label_id").limit(SAMPLE) for value in (0, 1)]
    sample = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(
        F.broadcast(chosen[0].union(chosen[1])), F.col("doc_id") == F.col("label_id")).select("text", "toxic")

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in blocks(whole, "text", 1 << 20)):
            found = [own.tobytes() for own in text_features(batch.column("text"))]
            yield pa.RecordBatch.from_pydict({"toxic": batch.column("toxic"), "found": pa.array(found, pa.binary())})

    rows = sample.mapInArrow(featured, "toxic int, found binary").toArrow()
    rows = rows.sort_by([("toxic", "ascending"), ("found", "ascending")])
    return fit_severity([np.frombuffer(f.as_buffer(), np.uint64) for f in rows["found"]], rows["toxic"].to_numpy() == 1, stands_for)


def with_severity(spark: SparkSession, docs: DataFrame, model: SeverityModel, text_col: str = "text") -> DataFrame:
    """A row per document: ``row`` (all its columns) and its expected ``severity`` from 0 to 2."""
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in blocks(whole, "text", 2 << 20)):
            severity = shared.value.severity(text_features(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(severity, pa.float64())], names=["row", "severity"])

    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return rows.mapInArrow(score, StructType([rows.schema["row"]]).add("severity", DoubleType()))
