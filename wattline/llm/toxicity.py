"""Toxicity scores learned by weak supervision.

Many voters look at a text: lexicon entries (beginnings of words that labelled toxic texts use,
or use often, and clean ones hardly do), and patterns such as insults said to a person, shouting or masked
swear words.  A generative label model estimates how often each voter fires on toxic and on clean texts, and
how strongly voters depend on each other, and turns their votes and the given labels into a
probability per text.  A linear classifier over the beginnings of words and how often they occur learns these
probabilities; it is what scores the documents, so it also reads words that no voter knows.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.arrays import WordTable

#: Buckets of hashed word beginnings, and the lengths of the beginnings.
BUCKETS = 1 << 20
BEGINNINGS = (4, 5, 6, 12)
#: A beginning that two or more words share has a further feature for each of these it reaches: one in so many words of the text.
ONE_IN = (200, 100, 50)

#: Patterns that vote for toxicity: an insult said to a person, masked swear words, shouting, threats.
PATTERNS = (
    r"\b(?:you|u|ya)(?: are|'re| r)? (?:\w+ )?(?:idiot|moron|loser|stupid|pathetic|worthless|trash|scum)",
    r"\b\w{1,3}[*#@$]{2,}\w*\b",
    r"(?:\b[A-Z]{4,}\b[ !]*){4,}",
    r"!{3,}",
    r"\b(?:shut up|go to hell|hate you|kill yourself|drop dead)\b",
)
#: Standard errors by which a feature's shares must differ to enter the classifier.
TELLING = 4.0
_EDGES = "\"'().,;:!?*-_[]{}<>«»„“”¡¿…"


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed beginnings of each word: (ids of all words, number of ids per word)."""
    ids, lengths = [], []
    for word in words:
        word = word.lower().strip(_EDGES)
        found = {word[:n] for n in BEGINNINGS if len(word) >= n or n == BEGINNINGS[-1]} if word else ()
        ids.extend(zlib.crc32(x.encode()) % BUCKETS for x in found)
        lengths.append(len(found))
    return np.array(ids, np.int64), np.array(lengths, np.int64)


_WORDS = WordTable(word_features)


def text_features(texts: list[str | None]) -> list[np.ndarray]:
    """The distinct features of each whole text, sorted: its words' beginnings, and how frequent they are.

    Clean texts may hold a word or two with a beginning that toxic ones use all the time, so presence alone does not tell them apart.
    """
    found = []
    for cut in range(0, len(texts), 500):
        words = [(t or "").split() for t in texts[cut : cut + 500]]
        ids, lengths = _WORDS.of_texts(words, list)
        for own, split in zip(np.split(ids, np.cumsum(lengths)[:-1]), words, strict=True):
            kinds, count = np.unique(own, return_counts=True)
            often = [(kinds[(count > 1) & (count * n >= len(split))] + k * (BUCKETS // 4)) % BUCKETS for k, n in enumerate(ONE_IN, 1)]
            found.append(np.unique(np.concatenate([kinds, *often])))
    return found


def label_model(votes: np.ndarray, labels: np.ndarray, trust: float = 0.98, rounds: int = 20) -> np.ndarray:
    """Probability that each text is toxic, from 0/1 ``votes`` (texts x voters) and given 0/1 ``labels``.

    Expectation-maximisation over a hidden true label.  The given label is one more voter with
    accuracy ``trust``.  Voters that still fire together once the true label is known share
    their weight: each counts 1 / (1 + the sum of its correlations with the others).
    """
    toxic = np.where(labels > 0, trust, 1 - trust)
    given = np.log(toxic) - np.log1p(-toxic)
    weight = np.ones(votes.shape[1])
    for step in range(rounds):
        share = np.array([toxic.sum(), (1 - toxic).sum()])
        fires = np.array([(toxic @ votes + 0.1) / (share[0] + 1), ((1 - toxic) @ votes + 0.1) / (share[1] + 1)])
        if step % 5 == 0:
            rest = votes - np.outer(toxic, fires[0]) - np.outer(1 - toxic, fires[1])
            spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
            correlation = np.clip(rest.T @ rest / np.outer(spread, spread), 0, None)
            weight = 1 / np.clip(correlation.sum(axis=0), 1, None)
        said = np.log(fires[0]) - np.log(fires[1])
        silent = np.log1p(-fires[0]) - np.log1p(-fires[1])
        logit = given + votes @ (weight * (said - silent)) + (weight * silent).sum() + np.log(share[0] + 1) - np.log(share[1] + 1)
        toxic = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return toxic


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier: the score of a text is the logistic of bias + the sum of its features' weights."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        table = np.zeros(BUCKETS + 1, np.float32)
        table[self.features] = self.weights
        sums = np.array([table[f].sum(dtype=np.float64) for f in text_features(texts)])
        return 1 / (1 + np.exp(-np.clip(sums + self.bias, -30, 30)))


def fit_linear(features: list[np.ndarray], target: np.ndarray, rounds: int = 400, ridge: float = 0.05) -> ToxicityModel:
    """Logistic regression on probabilities, over the features that go with the target.

    A feature takes part if its share among toxic texts differs from that among clean ones by
    ``TELLING`` standard errors; else the many rare words would let the model learn texts by heart.
    """
    flat = np.concatenate([*features, np.zeros(0, np.int32)]).astype(np.int64)
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])
    toxic, clean = target.sum() + 0.5, (1 - target).sum() + 0.5
    in_toxic, seen = np.bincount(flat, target[row], BUCKETS), np.bincount(flat, minlength=BUCKETS)
    share = (seen + 0.5) / (toxic + clean)
    error = np.sqrt(share * np.clip(1 - share, 1e-9, 1) * (1 / toxic + 1 / clean))
    known = np.flatnonzero((np.abs(in_toxic / toxic - (seen - in_toxic) / clean) > TELLING * error) & (seen > 1))
    place = np.full(BUCKETS, -1)
    place[known] = np.arange(len(known))
    keep = place[flat] >= 0
    column, row = place[flat[keep]], row[keep]
    per_text = np.bincount(row, minlength=len(target))
    # The curvature along a feature is at most a quarter of its texts' feature counts.
    step = 1 / (0.25 * np.bincount(column, per_text[row] + 1.0, len(known)) + ridge)
    weights, moved = np.zeros(len(known)), np.zeros(len(known))
    bias, bias_step = float(np.log(toxic / clean)), 1 / (0.25 * (per_text.sum() + len(target)))
    for _ in range(rounds):
        ahead = weights + 0.9 * moved
        off = target - 1 / (1 + np.exp(-np.clip(bias + np.bincount(row, ahead[column], len(target)), -30, 30)))
        new = ahead + step * (np.bincount(column, off[row], len(known)) - ridge * ahead)
        moved, weights = new - weights, new
        bias += bias_step * off.sum()
    return ToxicityModel(known, weights.astype(np.float32), bias)


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000, voters: int = 300) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` (doc_id, toxic 0 or 1, any others) marks.

    The classifier is fitted on at most ``max_rows`` labelled rows, chosen by a hash of their doc_id, so that a
    rerun chooses the same.  Rows with a null doc_id or label are not used.  Without any
    labelled row every score is 0.5.
    """
    chosen = (
        labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            found = [f.astype(np.int32).tobytes() for f in text_features(texts)]
            fired = [[int(bool(p.search(t or ""))) for p in map(re.compile, PATTERNS)] for t in texts]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "features": pa.array(found, pa.binary()), "fired": pa.array(fired, pa.list_(pa.int32()))})

    # At most max_rows ids and labels are broadcast.
    joined = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = joined.mapInArrow(run, "doc_id long, toxic int, features binary, fired array<int>").toArrow().sort_by("doc_id")
    if not rows.num_rows:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0, np.float32), 0.0)
    features = [np.frombuffer(f.as_py(), np.int32) for f in rows["features"]]
    given = rows["toxic"].to_numpy() > 0
    counts = [np.bincount(np.concatenate([f for f, g in zip(features, given, strict=True) if g == side] + [np.zeros(0, np.int32)]), minlength=BUCKETS) for side in (True, False)]
    # Lexicon entries: the features whose share among toxic texts most exceeds that among clean ones.
    gain = np.log((counts[0] + 0.1) / (given.sum() + 1)) - np.log((counts[1] + 0.1) / ((~given).sum() + 1))
    gain *= np.sqrt(counts[0]) * (counts[0] > 2)
    entries = np.argsort(-gain, kind="stable")[:voters]
    entries = np.sort(entries[gain[entries] > 0])
    lexicon = np.array([np.isin(entries, f, assume_unique=True) for f in features], np.float64).reshape(len(features), -1)
    votes = np.hstack([lexicon, np.array(rows["fired"].to_pylist(), np.float64)])
    return fit_linear(features, label_model(votes, given.astype(int)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` (text, any others) with a column toxicity, 0 to 1, from the whole text.

    A null text counts as empty and gets the score of a text without words.  Repeated rows get
    equal scores; an empty table gives an empty table.  A column of that name is replaced.
    """
    scored = F.pandas_udf(lambda texts: _series(model.scores([t if isinstance(t, str) else "" for t in texts])), "double")
    return docs.withColumn("toxicity", scored("text"))


def _series(values: np.ndarray):
    import pandas as pd

    return pd.Series(values)


def held_out(doc_id: Column, folds: int = 3, fold: int = 1) -> Column:
    """Whether a document is kept from learning: the checksum of its id as text falls in ``fold``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from the labelled ones that are not held out."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    model = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more, learned from all ``labels``; columns stay."""
    model = fit_toxicity(docs, labels)
    return score_toxicity(docs.withColumn("_row", F.struct("*")), model).where(F.col("toxicity") < threshold).select("_row.*")
