"""Language of each word, and so of each text, by a linear-chain conditional random field.

A word's features are its affixes, its letter n-grams and the word itself (the lexicon), hashed into one
weight table with a column for each language.  Learned transitions tie neighbouring words together, so
short or ambiguous words take the language around them while a longer run of another language keeps its
own.  Forward-backward gives each word's marginal probabilities; a text's language has the largest mean.

The field is trained on stretches of labelled documents, put together so that the language changes within
a sequence as it does in code-switched text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundspark.llm.text import fold_of, read_documents, small_batches
from fundspark.session import ship_package

#: Labelled documents of each language that the field is trained on: those with the smallest hash of their id.
SAMPLE = 600
#: A longer document is represented in that sample by a passage of this length (predictions read all of it).
SAMPLE_CHARS = 20_000
FOLDS, HELD_OUT = 4, 2
TABLE = 1 << 16
FEATURES = 12
LETTERS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
KEPT_WORDS = 300_000


def words_of(text: str) -> list[str]:
    """The lower-case runs of letters.  The pattern also takes signs such as a raised 2, which alone are no word."""
    return [w for w in LETTERS.findall(text.lower()) if w.isalpha() or any(map(str.isalpha, w))]


def word_features(word: str) -> list[int]:
    """Table rows of a lower-case word: the word, its prefixes and suffixes, and up to four inner n-grams."""
    w = f"<{word}>"
    middle = len(w) // 2
    parts = ("w" + word, "p" + w[:2], "p" + w[:3], "p" + w[:4], "s" + w[-2:], "s" + w[-3:], "s" + w[-4:],
             "n" + w[middle - 1:middle + 1], "n" + w[middle - 1:middle + 2], "n" + w[1:4], "n" + w[3:6], "n" + w[-6:-3])
    return [zlib.crc32(p.encode()) % TABLE for p in parts]


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: np.ndarray  # (TABLE, languages)
    start: np.ndarray
    moves: np.ndarray  # log weights of the transitions, from row to column


def _step(v: np.ndarray, first: np.ndarray, start: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Distributions ``v`` (..., L) one word on; where a text begins, the past counts for nothing but its weight."""
    return np.where(first, v.sum(axis=-1, keepdims=True) * start, v @ moves)


def marginals(scores: np.ndarray, first: np.ndarray, start: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Forward-backward over texts laid end to end: ``scores`` (words, L), ``first`` marks where each text begins.

    The words are cut into about sqrt(n) stretches.  Their transfer matrices, then the states at their ends,
    then all inner states are computed for every stretch at once; the result is that of one long pass.
    """
    n, k = scores.shape
    steps = max(1, int(n ** 0.5))
    lanes = -(-n // steps)
    pad = lanes * steps - n
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    e = np.concatenate([e, np.ones((pad, k))]).reshape(lanes, steps, k)
    begins = np.concatenate([first, np.ones(pad, bool)]).reshape(lanes, steps)[..., None]
    start, moves = np.exp(start - start.max()), np.exp(moves - moves.max())
    start = start / start.sum()

    through = np.broadcast_to(np.eye(k), (lanes, k, k)).copy()
    for t in range(steps):
        through = _step(through, begins[:, t, None], start, moves) * e[:, None, t]
        through /= through.sum(axis=(1, 2), keepdims=True)
    into, back = np.empty((lanes, k)), np.empty((lanes, k))
    v = np.full(k, 1 / k)
    for i in range(lanes):
        into[i] = v
        v = v @ through[i]
        v = v / v.sum()
    v = np.ones(k)
    for i in range(lanes - 1, -1, -1):
        back[i] = v
        v = through[i] @ v
        v = v / v.sum()
    ahead = np.empty((lanes, steps, k))
    for t in range(steps):
        into = _step(into, begins[:, t], start, moves) * e[:, t]
        into /= into.sum(axis=1, keepdims=True)
        ahead[:, t] = into
    for t in range(steps - 1, -1, -1):
        ahead[:, t] *= back
        seen = back * e[:, t]
        back = np.where(begins[:, t], (seen @ start)[:, None], seen @ moves.T)
        back /= back.sum(axis=1, keepdims=True)
    ahead /= ahead.sum(axis=2, keepdims=True)
    return ahead.reshape(-1, k)[:n]


def train(texts: Sequence[str], languages: Sequence[str], steps: int = 300, seed: int = 0) -> LanguageModel:
    """Maximize the likelihood of the words' languages by stochastic gradients (Adagrad)."""
    names = tuple(sorted(set(languages)))
    k, rng = len(names), np.random.default_rng(seed)
    known: dict[str, list[int]] = {}
    pools: list[list[np.ndarray]] = [[] for _ in names]
    for text, language in zip(texts, languages, strict=True):
        words = words_of(text)
        if words:
            pools[names.index(language)].append(np.array([known.setdefault(w, word_features(w)) for w in words]))
    weights, start, moves = np.zeros((TABLE, k)), np.zeros(k), np.zeros((k, k))
    usable = [i for i, p in enumerate(pools) if p]
    if len(usable) < 2:
        start[usable] = 10.0
        return LanguageModel(names, weights, start, moves)
    grown = [np.full_like(x, 1e-4) for x in (weights, start, moves)]
    for _ in range(steps):
        ids, truth, first = [], [], []
        for _ in range(64):  # sequences of one to four stretches
            begin = True
            for _ in range(rng.integers(1, 5)):
                language = usable[rng.integers(len(usable))]
                doc = pools[language][rng.integers(len(pools[language]))]
                at = rng.integers(len(doc))
                part = doc[at:at + rng.integers(3, 25)]
                ids.append(part)
                truth += [language] * len(part)
                first += [begin] + [False] * (len(part) - 1)
                begin = False
        rows, y, begins = np.concatenate(ids), np.array(truth), np.array(first)
        own = marginals(scores := weights[rows].sum(axis=1), begins, start, moves)
        error = np.eye(k)[y] - own
        joint = _pairs(scores, begins, start, moves)
        inner = ~begins[1:]
        seen = np.zeros((k, k))
        np.add.at(seen, (y[:-1][inner], y[1:][inner]), 1)
        slopes = [np.stack([np.bincount(rows.ravel(), np.repeat(error[:, j], rows.shape[1]), TABLE) for j in range(k)], axis=1) - 1e-4 * weights,
                  error[begins].sum(axis=0), seen - joint]
        for value, slope, square in zip((weights, start, moves), slopes, grown, strict=True):
            square += (slope / len(y)) ** 2
            value += 0.3 * (slope / len(y)) / np.sqrt(square)
    return LanguageModel(names, weights.astype(np.float32), start, moves)


def _pairs(scores: np.ndarray, first: np.ndarray, start: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Expected number of each transition within texts."""
    k = scores.shape[1]
    # A word's marginals with its neighbour's language fixed: the chain over pairs of labels.
    own = marginals(scores, first, start, moves)
    e, m = np.exp(scores - scores.max(axis=1, keepdims=True)), np.exp(moves - moves.max())
    total, ahead = np.zeros((k, k)), np.full(k, 1 / k)
    begin = np.exp(start - start.max())
    forward = np.empty_like(own)
    for t in range(len(scores)):
        ahead = (begin if first[t] else ahead @ m) * e[t]
        ahead = ahead / ahead.sum()
        forward[t] = ahead
    inner = np.flatnonzero(~first[1:]) + 1
    # P(a, b) = P(b) * P(a | b, words up to a): the chain's past does not depend on what follows b.
    past = forward[inner - 1][:, :, None] * m
    past /= past.sum(axis=1, keepdims=True)
    total += (past * own[inner][:, None, :]).sum(axis=0)
    return total


def _word_scores(model: LanguageModel, words: list[str], known: dict[str, int], table: list[np.ndarray]) -> np.ndarray:
    """Scores of each word; ``known`` and ``table`` keep those of earlier words."""
    new = list(set(words) - known.keys())
    if new:
        rows = np.array([word_features(w) for w in new])
        table[0] = np.concatenate([table[0], model.weights[rows].sum(axis=1)])
        known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
    found = table[0][np.fromiter(map(known.__getitem__, words), np.int64, len(words))]
    if len(known) > KEPT_WORDS:
        known.clear()
        table[0] = table[0][:0]
    return found


def predict(model: LanguageModel, texts: Iterator[str]) -> Iterator[tuple[str, float]]:
    """The language and its mean probability over the words of each text; ``und`` for texts without a letter."""
    known: dict[str, int] = {}
    table = [np.zeros((0, len(model.languages)), np.float32)]

    def flush(held: list[list[str]]) -> Iterator[tuple[str, float]]:
        sizes = np.array([len(h) for h in held])
        full = np.flatnonzero(sizes)
        mean = np.zeros((len(held), max(1, len(model.languages))))
        if len(full) and model.languages:
            starts = np.cumsum(sizes[full]) - sizes[full]
            first = np.zeros(sizes.sum(), bool)
            first[starts] = True
            scores = _word_scores(model, [w for h in held for w in h], known, table).astype(float)
            mean[full] = np.add.reduceat(marginals(scores, first, model.start, model.moves), starts) / sizes[full, None]
        best = mean.argmax(axis=1)
        for i, size in enumerate(sizes):
            yield (model.languages[best[i]], min(1.0, float(mean[i, best[i]]))) if size and model.languages else (UNKNOWN, 0.0)

    held, size = [], 0
    for text in texts:
        held.append(words_of(text))
        size += len(held[-1])
        if size > 200_000 or len(held) >= 5_000:
            yield from flush(held)
            held, size = [], 0
    if held:
        yield from flush(held)


def train_on_documents(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Train on documents with a language, outside the held-out fold (crc32 of the doc_id as text, modulo 4, is 2)."""
    usable = docs.where(F.col("lang").isNotNull() & (fold_of("doc_id", FOLDS) != HELD_OUT) & F.col("text").isNotNull())
    key = F.xxhash64("doc_id", "text")
    place = F.pmod(key, F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1) + 1
    keyed = usable.select("lang", key.alias("key"), F.substring("text", place.cast("int"), F.lit(SAMPLE_CHARS)).alias("text"))
    first = Window.partitionBy("lang").orderBy("key")
    chosen = keyed.select("lang", "key").distinct().withColumn("n", F.row_number().over(first)).where(F.col("n") <= sample)
    # At most ``sample`` passages for each language.
    rows = keyed.join(F.broadcast(chosen), ["lang", "key"]).select("lang", "n", "text").collect()
    rows.sort(key=lambda r: (r.lang, r.n))
    return train([r.text for r in rows], [r.lang for r in rows])


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` of every document."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2_000):
            found = list(predict(model, (t or "" for t in batch.column(1).to_pylist())))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, with the fold that the field has not learned from."""
    docs = read_documents(spark, tables_dir)
    found = with_language(docs, train_on_documents(docs))
    return found.withColumn("held_out", fold_of("doc_id", FOLDS) == HELD_OUT).select("doc_id", "held_out", "lang_pred", "score")
