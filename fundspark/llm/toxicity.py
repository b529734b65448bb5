"""Toxic text by compression distance: which of two dictionaries shortens a passage more?

A zstandard dictionary is trained on ordinary text.  The toxic dictionary is the same history with
toxic text before it: the words that clearly more toxic than ordinary documents use, as trained by
zstandard.  So both compress ordinary passages alike, and a passage of a few words that is shorter
with the toxic one shares text with it.  A document's share of such passages, and by how much they
shrink, give its probability through thresholds and weights calibrated on labelled documents that the
dictionaries have not seen.
"""

from __future__ import annotations

import heapq
import math
import random
import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.llm.text import fold_of, free_name, read_documents, with_text_column

#: Labelled documents of each class that the classifier is fitted on: those with the smallest hash of their id.
SAMPLE = 6_000
#: Longer documents are left out of that sample (not of the scoring), so that it has a bounded size.
SAMPLE_CHARS = 50_000
FOLDS = 5
PASSAGE = 6
HISTORY = 8_000
#: A word is typical of toxic text from this many standard errors and this ratio of document shares.
SURE, RATIO = 3.0, 4.0
PUNCTUATION = bytes(range(33, 48)) + b":;<=>?@[\\]^_`{|}~"


def passages(text: bytes) -> list[bytes]:
    words = text.lower().split()
    return [b" %b " % b" ".join(words[i:i + PASSAGE]) for i in range(0, len(words), PASSAGE)]


@dataclass(frozen=True)
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    least: int = 2
    weights: tuple[float, ...] = (0.0, 0.0, 0.0, 0.0)

    def scorer(self):
        """A function text -> (share of toxic passages, mean and largest gain)."""
        params = zstandard.ZstdCompressionParameters.from_level(
            9, source_size=100, dict_size=2 * HISTORY, min_match=4, strategy=zstandard.STRATEGY_GREEDY,
            write_content_size=False, write_dict_id=False)

        def squeeze(history: bytes):
            known = zstandard.ZstdCompressionDict(history, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=params)
            return zstandard.ZstdCompressor(compression_params=params, dict_data=known).compress

        ordinary, toxic = squeeze(self.ordinary), squeeze(self.toxic)

        def gains(text: bytes) -> tuple[float, float, float]:
            gain = [len(ordinary(p)) - len(toxic(p)) for p in passages(text)]
            n = max(1, len(gain))
            return sum(g >= self.least for g in gain) / n, sum(gain) / n, max(gain, default=0)

        return gains

    def probability(self, gains: np.ndarray) -> np.ndarray:
        x = np.clip(features(gains) @ np.array(self.weights), -30, 30)
        return 1 / (1 + np.exp(-x))


def features(gains: np.ndarray) -> np.ndarray:
    share, mean, top = gains.reshape(-1, 3).T
    return np.stack([np.ones(len(share)), np.sqrt(share), np.clip(mean, -1, 2), np.clip(top, 0, 10) / 5], axis=1)


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Newton steps for a lightly regularized logistic regression."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (y - p)) - 0.1 * w
        curve = (x.T * (weight * p * (1 - p))) @ x + 0.1 * np.eye(len(w))
        w = w + np.linalg.solve(curve, slope)
    return w


def _trained(samples: Sequence[bytes], size: int) -> bytes:
    """Text that zstandard's trainer picks from the samples; with too few of them, the samples themselves."""
    try:
        return zstandard.train_dictionary(size, list(samples)).as_bytes()[-size // 2:]
    except zstandard.ZstdError:
        return b"".join(dict.fromkeys(samples))[-size // 2:]


def _sketch(text: bytes) -> tuple[int, ...]:
    """The three smallest word hashes: near copies mostly share them, other texts hardly ever do."""
    return tuple(heapq.nsmallest(3, {zlib.crc32(w) for w in text.lower().split()}))


def fit(texts: Sequence[bytes], toxic: Sequence[bool], toxic_share: float | None = None) -> ToxicityModel:
    """Train the dictionaries on two thirds of the texts and calibrate on the rest.

    ``toxic_share`` is the share of toxic documents among all, if the sample has another one.
    """
    # Copies of one text would make all its words look typical, so texts with the same sketch count once.
    once = {(_sketch(t), bool(k)): i for i, (t, k) in enumerate(zip(texts, toxic, strict=True))}
    texts, toxic = [texts[i] for i in once.values()], [toxic[i] for i in once.values()]
    y = np.array(toxic, bool)
    if not y.any() or y.all():  # nothing to tell apart
        return ToxicityModel(b" " * 8, b" " * 8, weights=(20.0 if len(y) and y.all() else -20.0, 0.0, 0.0, 0.0))
    own = np.arange(len(y)) % 3 < 2
    if y[own].all() or not y[own].any() or y[~own].all() or not y[~own].any():
        own[:] = True
    rest = ~own if not own.all() else own
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for i in np.flatnonzero(own):
        counts[int(y[i])].update({w.strip(PUNCTUATION) for w in texts[i].lower().split()})
    n = [int((own & (y == k)).sum()) for k in (False, True)]

    def sure(word: bytes) -> float:
        a, b = counts[True][word] + 0.5, counts[False][word] + 0.5
        if a * (n[0] + 1) < RATIO * b * (n[1] + 1):
            return 0.0
        return (math.log(a / (n[1] + 1 - a)) - math.log(b / (n[0] + 1 - b))) / math.sqrt(1 / a + 1 / b)

    surest = sorted((-s, w) for w in counts[True] if counts[True][w] > 2 and len(w) > 2 and (s := sure(w)) >= SURE)
    typical = [w for _, w in surest[:400]]
    rng = random.Random(0)
    plain = [p for i in np.flatnonzero(own & ~y) for p in passages(texts[i])]
    history = _trained(rng.sample(plain, min(len(plain), 100_000)), 2 * HISTORY) or b" " * 8
    marked = b"".join(b" %b " % w for w in reversed(typical))
    model = ToxicityModel(history, marked + history)
    gains = np.array(list(map(model.scorer(), (texts[i] for i in np.flatnonzero(rest)))))
    truth = y[rest].astype(float)
    share = truth.mean() if toxic_share is None else toxic_share
    weight = np.where(truth > 0, share / truth.mean(), (1 - share) / (1 - truth.mean()))
    return ToxicityModel(history, marked + history, weights=tuple(_logistic(features(gains), truth, weight)))


def fit_on_labels(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit on labelled documents outside the held-out fold (crc32 of the doc_id as text, modulo 5, is 0)."""
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & (fold_of("doc_id", FOLDS) != 0))
    usable = usable.select("doc_id", "toxic")
    share = usable.agg(F.avg("toxic")).first()[0]
    ids = [r for k in (0, 1) for r in usable.where(F.col("toxic") == k).distinct()
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).collect()]
    if not ids:
        return fit([], [])
    chosen = docs.sparkSession.createDataFrame(ids, "doc_id long, toxic int")  # 2 * sample rows at most
    rows = docs.select("doc_id", "text").where(F.length("text") <= SAMPLE_CHARS).join(F.broadcast(chosen), "doc_id").collect()
    rows.sort(key=lambda r: (zlib.crc32(b"%d" % r.doc_id), r.doc_id, r.text, r.toxic))
    return fit([r.text.encode() for r in rows], [r.toxic == 1 for r in rows], share)


def with_toxicity(docs: DataFrame, model: ToxicityModel, out: str = "score") -> DataFrame:
    """Add the probability (0 to 1) that a text is toxic; null and empty texts get that of a text without toxic passages."""

    def scorer():
        gains = model.scorer()
        return lambda texts: pa.array(model.probability(np.array(list(map(gains, texts)))))

    return with_text_column(docs, out, "double", scorer)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are likelier ordinary than toxic, with the same columns."""
    own = free_name(docs, "toxicity")
    return with_toxicity(docs, fit_on_labels(docs, labels), own).where(F.col(own) < 0.5).drop(own)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, with the fold that the classifier has not learned from."""
    docs, labels = read_documents(spark, tables_dir), read_documents(spark, tables_dir, "labels")
    scored = with_toxicity(docs.select("doc_id", "text"), fit_on_labels(docs, labels))
    return scored.select("doc_id", (fold_of("doc_id", FOLDS) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
