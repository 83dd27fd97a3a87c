"""Quality classifier whose prior follows the site a document comes from.

A logistic model reads each text and gives its evidence as log odds, free of
any prior. The prior comes from the site: the rate of good documents of a host
is shrunk towards the global rate, and that of a path towards its host's, the
more so the fewer documents they have. The strength of the shrinkage is
estimated from how much sites really differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doseflow.llm.common import read_table, stored, text_array, text_slices
from doseflow.llm.words import RunningHash, _BYTES, find_words

SAMPLE = 10_000  # labelled documents used for fitting, at most
FEATURES = 3_000  # words and word beginnings in the model, at most
_SIGNS = np.zeros(256, bool)
_SIGNS[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
STYLE = 5


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Style figures per text, and ``(text, feature)`` pairs of hashed features.

    Features are lower-case words and their first four and five bytes, which
    stand for a stem. Style: symbols, exclamation marks, capitals, words equal
    to the one before, each per word, and whether there are words at all.
    """
    texts = text_array(column)
    words = find_words(texts)
    n = np.maximum(words.counts, 1)
    owner = np.repeat(np.arange(len(texts)), words.counts)
    ends = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy()))
    style = np.zeros((len(texts), STYLE))
    for i, kind in enumerate((_SIGNS, np.arange(256) == ord("!"), _UPPER)):
        held = np.append(0, np.cumsum(kind[words.data]))
        style[:, i] = np.minimum((held[ends[1:]] - held[ends[:-1]]) / n, 3)
    again = np.append(False, (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1]))[: len(owner)]
    style[:, 3] = np.bincount(owner, again, len(texts)) / n
    style[:, 4] = words.counts == 0
    low = find_words(pc.utf8_lower(texts))
    owner = np.repeat(np.arange(len(texts)), low.counts)
    letters = RunningHash(_BYTES[low.data])
    stems = [letters.runs(low.starts, np.minimum(low.starts + k, low.ends)) for k in (4, 5)]
    return style, np.tile(owner, 3), np.concatenate([low.hashes, *stems])


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents that hold each feature, good and bad ones apart."""
    for batch in text_slices(batches):
        good = batch["good"].to_numpy(zero_copy_only=False)
        _, owner, feature = text_features(batch["text"])
        pairs = np.unique(np.rec.fromarrays([feature, owner]))
        values, places = np.unique(pairs.f0, return_inverse=True)
        n_good = np.bincount(places, good[pairs.f1], len(values))
        n_all = np.bincount(places, minlength=len(values))
        yield pa.RecordBatch.from_arrays(
            [pa.array(values.view(np.int64)), pa.array(n_good.astype(np.int64)), pa.array((n_all - n_good).astype(np.int64))],
            ["feature", "n_good", "n_bad"],
        )


def _active(column: pa.Array, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Style figures, and distinct ``(text, place in known)`` pairs."""
    style, owner, feature = text_features(column)
    if not len(known):
        return style, np.zeros(0, int), np.zeros(0, int)
    place = np.minimum(np.searchsorted(known, feature), len(known) - 1)
    hit = known[place] == feature
    pairs = np.unique(owner[hit] * len(known) + place[hit])
    return style, pairs // len(known), pairs % len(known)


def _feature_batches(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        style, owner, place = _active(batch["text"], known)
        lists = np.split(place, np.searchsorted(owner, np.arange(1, len(style))))
        yield pa.RecordBatch.from_arrays(
            [batch["good"], pa.array(list(style), pa.list_(pa.float64())), pa.array(lists, pa.list_(pa.int64()))],
            ["good", "style", "places"],
        )


@dataclass
class EvidenceModel:
    """Weights of a logistic model; ``evidence`` leaves out the sample's own prior."""

    known: np.ndarray
    weights: np.ndarray
    style_weights: np.ndarray
    bias: float

    def evidence(self, column: pa.Array) -> np.ndarray:
        style, owner, place = _active(column, self.known)
        return style @ self.style_weights + np.bincount(owner, self.weights[place], len(style)) + self.bias


def fit_evidence(labelled: DataFrame, sample: int = SAMPLE, features: int = FEATURES) -> EvidenceModel:
    """Fit on at most ``sample`` rows of ``doc_id``, ``text``, ``good`` (0 or 1).

    Features are chosen by how far their documents' labels depart from the
    overall rate. The driver gets the chosen features and, per sampled
    document, the few of them it holds. Without labels of both kinds the model
    gives no evidence.
    """
    rows = stored(labelled.select("doc_id", "text", F.col("good").cast("double")))
    totals = rows.agg(F.sum("good").alias("good"), F.count("*").alias("n")).first()
    n, good = totals["n"], totals["good"] or 0.0
    if good in (0, n):
        return EvidenceModel(np.zeros(0, np.uint64), np.zeros(0), np.zeros(STYLE), 0.0)
    rate = good / n
    counts = rows.select("text", "good").mapInArrow(_count_batches, "feature long, n_good long, n_bad long")
    held = F.col("n_good") + F.col("n_bad")
    surprise = F.abs(F.col("n_good") - held * rate) / F.sqrt(held * rate * (1 - rate))
    best = (
        counts.groupBy("feature").agg(F.sum("n_good").alias("n_good"), F.sum("n_bad").alias("n_bad"))
        .where((held >= 5) & (surprise > 4)).orderBy(surprise.desc(), "feature").limit(features).collect()
    )
    known = np.sort(np.array([r["feature"] for r in best], np.int64).view(np.uint64))
    found = rows.select("text", "good").mapInArrow(
        partial(_feature_batches, known=known), "good double, style array<double>, places array<long>"
    ).collect()
    target = np.array([r["good"] for r in found])
    style = np.array([r["style"] for r in found])
    owner = np.repeat(np.arange(n), [len(r["places"]) for r in found])
    place = np.array([p for r in found for p in r["places"]], int)
    # Gradient descent with a little ridge on scaled steps; a few thousand weights.
    w, v, bias = np.zeros(len(known)), np.zeros(STYLE), 0.0
    speed = [np.full(len(known), 1e-8), np.full(STYLE, 1e-8), 1e-8]
    prior = np.log(rate / (1 - rate))
    for _ in range(400):
        logit = style @ v + np.bincount(owner, w[place], n) + bias + prior
        error = (target - 1 / (1 + np.exp(-np.clip(logit, -30, 30)))) / n
        steps = [np.bincount(place, error[owner], len(known)) - 1e-5 * w, error @ style - 1e-5 * v, error.sum()]
        speed = [s + g * g for s, g in zip(speed, steps, strict=True)]
        w, v, bias = (x + 0.3 * g / np.sqrt(s) for x, g, s in zip((w, v, bias), steps, speed, strict=True))
    return EvidenceModel(known, w, v, float(bias))


def _evidence_batches(batches: Iterator[pa.RecordBatch], model: EvidenceModel) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        yield pa.RecordBatch.from_arrays(
            [*(batch[c] for c in batch.schema.names if c != "text"), pa.array(model.evidence(batch["text"]))],
            [*(c for c in batch.schema.names if c != "text"), "evidence"],
        )


def _shrunk(parts: DataFrame, keys: list[str], above: DataFrame) -> DataFrame:
    """Rates of good documents per group, drawn towards the rate of the group above.

    The strength, in documents, follows from the groups' variance beyond what
    chance alone would give (method of moments).
    """
    rates = parts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    if len(keys) > 1:
        upper = above.withColumnsRenamed({k: f"_{k}" for k in keys[:-1]})
        on = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys[:-1]]
        rates = rates.join(upper, on).drop(*(f"_{k}" for k in keys[:-1]))
    else:
        rates = rates.crossJoin(F.broadcast(above))  # one row: the global rate
    gap = F.col("good") / F.col("n") - F.col("rate")
    chance = F.col("rate") * (1 - F.col("rate"))
    spread = rates.agg(
        F.avg(chance).alias("_chance"), F.avg(gap * gap - chance / F.col("n")).alias("_between")
    ).select(F.least(F.greatest(F.col("_chance") / F.greatest(F.col("_between"), F.lit(1e-9)), F.lit(2.0)), F.lit(1e4)).alias("_strength"))
    rate = (F.col("good") + F.col("_strength") * F.col("rate")) / (F.col("n") + F.col("_strength"))
    return rates.crossJoin(F.broadcast(spread)).select(*keys, rate.alias("rate"))  # spread: one row


def classify(docs: DataFrame, model: EvidenceModel, site: tuple[str, str] = ("source", "lang"), threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``evidence``, ``site_rate``, ``posterior`` and ``kept`` per document.

    ``site`` names the columns for host and path. Null hosts and paths are
    groups of their own. Null and empty texts are judged by their lack of
    words and their site. Repeated rows are judged each. Other columns are
    ignored; an empty table gives no rows.
    """
    keys = ["_host", "_path"]
    named = docs.select("doc_id", *(F.col(c).cast("string").alias(k) for c, k in zip(site, keys, strict=True)), "text")
    score = partial(_evidence_batches, model=model)
    scored = stored(named.mapInArrow(score, f"doc_id {dict(docs.dtypes)['doc_id']}, _host string, _path string, evidence double"))
    likely = 1 / (1 + F.exp(-F.col("evidence")))
    parts = scored.groupBy(*keys).agg(F.count("*").alias("n"), F.sum(likely).alias("good"))
    overall = parts.agg(((F.sum("good") + 1) / (F.sum("n") + 2)).alias("rate"))
    hosts = _shrunk(parts, keys[:1], overall)
    sites = stored(_shrunk(parts, keys, hosts)).withColumnsRenamed({"_host": "_h", "_path": "_p", "rate": "site_rate"})
    odds = F.col("evidence") + F.log(F.col("site_rate") / (1 - F.col("site_rate")))
    return (
        scored.join(sites, F.col("_host").eqNullSafe(F.col("_h")) & F.col("_path").eqNullSafe(F.col("_p")))
        .withColumn("posterior", 1 / (1 + F.exp(-odds)))
        .select("doc_id", "evidence", "site_rate", "posterior", (F.col("posterior") >= threshold).alias("kept"))
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Texts of at most ``sample`` labelled documents, drawn by a hash of their id.

    Good means high quality and not toxic; rows with a null label are left out.
    """
    good = ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int")
    drawn = labels.select("doc_id", good.alias("good")).dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")  # at most ``sample`` rows


def classified_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Posterior quality and verdict of every document."""
    docs = read_table(spark, sf_dir, "documents")
    return classify(docs, fit_evidence(labelled_sample(docs, read_table(spark, sf_dir, "labels"))))
