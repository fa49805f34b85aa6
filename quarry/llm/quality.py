"""A quality classifier by co-training two views of a document.

One classifier sees the text's content, the other only its metadata (source,
language, length). Each round, every view labels the unlabelled documents it is
sure about for the other view's next training. In the end a third model weighs
both calibrated views on labelled documents that neither was trained on. A view
without information is never sure and gets no weight.

All models are logistic regressions, fitted on the driver over bounded samples:
about ``MAX_LABELLED`` labelled and ``MAX_UNLABELLED`` other documents.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.staging import read_table

MAX_LABELLED = 8000
MAX_UNLABELLED = 8000
ROUNDS = 4
CONFIDENT = 0.97
THRESHOLD = 0.5
METADATA = ("source", "lang", "n_chars")
BUCKETS = 64


def text_features(text: str | None) -> np.ndarray:
    """Byte frequencies and how varied, long and clean the words are."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    shares = np.sqrt(np.bincount(data, minlength=256) / max(1, len(data)))
    words = (text or "").split()
    count = max(1, len(words))
    uses = Counter(words)
    top = max(uses.values(), default=0)
    lines = (text or "").split("\n")
    return np.concatenate([shares, [
        len(uses) / count ** 0.9, top / count, np.log1p(count), np.log1p(len(data) / count),
        sum(w.isalpha() for w in uses) / max(1, len(uses)), len(set(lines)) / len(lines)]])


def metadata_features(source: str | None, lang: str | None, n_chars: float | None) -> np.ndarray:
    """Hashed source and language, and the stated length."""
    out = np.zeros(2 * BUCKETS + 2)
    for place, value in enumerate((source, lang)):
        out[place * BUCKETS + zlib.crc32(repr(value).encode()) % BUCKETS] = 1
    known = n_chars is not None and n_chars == n_chars
    out[-2:] = (np.log1p(max(0.0, n_chars)), 0) if known else (0, 1)
    return out


class Logistic:
    """Logistic regression with a ridge penalty on standardized features."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 12):
        self.mean, self.scale = rows.mean(axis=0), rows.std(axis=0) + 1e-3
        x = self._scaled(rows)
        self.weights = np.zeros(x.shape[1])
        penalty = np.full(x.shape[1], ridge)
        penalty[-1] = 1e-6
        for _ in range(steps):
            chance = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            slope = x.T @ (chance - labels) + penalty * self.weights
            curve = (x * (chance * (1 - chance) + 1e-6)[:, None]).T @ x + np.diag(penalty)
            self.weights -= np.linalg.solve(curve, slope)

    def _scaled(self, rows: np.ndarray) -> np.ndarray:
        return np.hstack([np.clip((rows - self.mean) / self.scale, -8, 8), np.ones((len(rows), 1))])

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Log odds of label 1."""
        return np.clip(self._scaled(rows) @ self.weights, -30, 30)


class CoTrained:
    """Two calibrated views and the model that weighs them."""

    def __init__(self, views: list[np.ndarray], labels: np.ndarray, pool: list[np.ndarray]):
        held = np.arange(len(labels)) % 4 == 0
        own = [[view[~held]] for view in views]
        own_labels = [[labels[~held]] for _ in views]
        left = [np.ones(len(pool[0]), bool) for _ in views]
        for _ in range(ROUNDS):
            self.views = [Logistic(np.concatenate(x), np.concatenate(y)) for x, y in zip(own, own_labels)]
            self.calibrated = [Logistic(model.score(view[held])[:, None], labels[held])
                               for model, view in zip(self.views, views)]
            chances = [self._chance(k, pool[k]) for k in range(2)]
            for teacher, pupil in ((0, 1), (1, 0)):
                sure = left[pupil] & (np.abs(chances[teacher] - 0.5) >= CONFIDENT - 0.5)
                own[pupil].append(pool[pupil][sure])
                own_labels[pupil].append((chances[teacher][sure] > 0.5).astype(float))
                left[pupil] &= ~sure
        both = np.stack([self.calibrated[k].score(self.views[k].score(views[k][held])[:, None]) for k in range(2)], axis=1)
        self.weighing = Logistic(both, labels[held])

    def _chance(self, k: int, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.calibrated[k].score(self.views[k].score(rows)[:, None])))

    def chances(self, views: list[np.ndarray]) -> list[np.ndarray]:
        """Probability of good quality by content, by metadata and by both."""
        scores = [self.calibrated[k].score(self.views[k].score(views[k])[:, None]) for k in range(2)]
        scores.append(self.weighing.score(np.stack(scores, axis=1)))
        return [1 / (1 + np.exp(-s)) for s in scores]


def _features(text: pd.Series, source: pd.Series, lang: pd.Series, n_chars: pd.Series) -> list[np.ndarray]:
    return [np.stack([text_features(t) for t in text]),
            np.stack([metadata_features(*row) for row in zip(source, lang, n_chars)])]


def _metadata(docs: DataFrame) -> list[Column]:
    """The metadata columns in their types; absent ones are null."""
    kinds = ("string", "string", "double")
    return [(F.col(c) if c in docs.columns else F.lit(None)).cast(k).alias(c) for c, k in zip(METADATA, kinds)]


def train_quality(docs: DataFrame, labels: DataFrame) -> CoTrained | None:
    """The model learnt from ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Repeated labels of a document count by majority; a tie counts as no label.
    Returns None where the labels lack one of the classes.
    """
    known = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
             .agg(F.avg("quality").alias("mean")).where("mean <> 0.5")
             .select("doc_id", (F.col("mean") > 0.5).cast("double").alias("label")))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003))
    share = lambda most, count: int(1_000_003 * min(1.0, most / max(1, count)))
    chosen = known.where(part < share(MAX_LABELLED, known.count()))
    rows = docs.select("doc_id", "text", *_metadata(docs)).where("text is not null").join(
        F.broadcast(chosen), "doc_id", "left").where(
        F.col("label").isNotNull() | (part >= 1_000_003 - share(MAX_UNLABELLED, docs.count())))

    def extract(batches):
        for batch in batches:
            if len(batch):
                views = _features(batch["text"], *(batch[c] for c in METADATA))
                content, about = ([row.astype("<f4").tobytes() for row in view] for view in views)
                yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "content": content, "about": about})

    # Features travel and stay packed: as Python numbers they would take eight times the memory.
    kind = docs.schema["doc_id"].dataType.simpleString()
    sample = pd.DataFrame(
        [tuple(r) for r in rows.mapInPandas(
            extract, f"doc_id {kind}, label double, content binary, about binary").toLocalIterator()],
        columns=["doc_id", "label", "content", "about"])
    sample = sample.sort_values("doc_id", kind="stable").drop_duplicates("doc_id")
    good, other = sample[sample["label"].notna()], sample[sample["label"].isna()]
    if good["label"].nunique() < 2:
        return None

    def unpack(rows: pd.DataFrame, column: str) -> np.ndarray:
        width = len(good[column].iloc[0]) // 4
        return np.frombuffer(b"".join(rows[column]), "<f4").reshape(-1, width)

    return CoTrained([unpack(good, c) for c in ("content", "about")], good["label"].to_numpy(float),
                     [unpack(other, c) for c in ("content", "about")])


def quality_scores(docs: DataFrame, model: CoTrained | None) -> Column:
    """A column of ``content``, ``metadata`` and ``score``, each from 0 to 1, for ``docs``.

    Texts without words score 0. Without a model every other text scores 1.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(text: pd.Series, source: pd.Series, lang: pd.Series, n_chars: pd.Series) -> pd.DataFrame:
        chances = [np.ones(len(text))] * 3
        if shared.value and len(text):
            chances = shared.value.chances(_features(text, source, lang, n_chars))
        blank = np.array([not (t and t.strip()) for t in text], bool)
        return pd.DataFrame({name: np.where(blank, 0.0, c) for name, c in zip(("content", "metadata", "score"), chances)})

    run: Callable = F.pandas_udf(judge, "content double, metadata double, score double")
    return run("text", *_metadata(docs))


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every document, learnt from ``labels``.

    ``docs`` needs ``doc_id`` and ``text``; ``source``, ``lang`` and ``n_chars`` are
    used where present, other columns are ignored. Returns one row for each
    input row: ``doc_id``, ``content_score``, ``metadata_score``, ``score`` and
    ``kept`` (a score of at least ``THRESHOLD``).
    """
    scores = quality_scores(docs, train_quality(docs, labels))
    return docs.select("doc_id", scores.alias("s")).select(
        "doc_id", F.col("s.content").alias("content_score"), F.col("s.metadata").alias("metadata_score"),
        F.col("s.score").alias("score"), (F.col("s.score") >= THRESHOLD).alias("kept"))


def document_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents, learnt from the labels beside them."""
    return classify_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
