"""Language identification by a small recurrent network over bytes.

Two gated recurrent layers (minimal gated units) read the UTF-8 bytes of a text
forwards and backwards. Every byte gets language probabilities from both, and a
document's are their mean. Texts are read whole, as windows of ``WINDOW`` bytes
side by side, which keeps the arithmetic in a few large numpy operations.

The network is trained on the driver by backpropagation through time, on about
``MAX_TRAINING_DOCS`` documents with ``WINDOWS_PER_DOC`` windows each, and more
where a language would have fewer than ``DOCS_PER_LANGUAGE`` of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.staging import read_table

WINDOW = 64
UNITS = 8
MAX_TRAINING_DOCS = 4000
DOCS_PER_LANGUAGE = 1000
HASH_RANGE = 1 << 40
WINDOWS_PER_DOC = 8
TRAINING_STEPS = 400
BATCH = 256
LANES = 4096
UNDETERMINED = "und"


class Layer:
    """A minimal gated unit: one gate decides how much of the state is renewed."""

    def __init__(self, rng: np.random.Generator):
        self.gate_in = rng.normal(-1, 0.5, (256, UNITS)).astype(np.float32)
        self.new_in = rng.normal(0, 0.5, (256, UNITS)).astype(np.float32)
        self.gate_state = rng.normal(0, 0.3, (UNITS, UNITS)).astype(np.float32)
        self.new_state = rng.normal(0, 0.3, (UNITS, UNITS)).astype(np.float32)
        self.weights = [self.gate_in, self.new_in, self.gate_state, self.new_state]

    def run(self, text: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after every byte; ``text`` and the result have time first."""
        state = np.zeros((text.shape[1], UNITS), np.float32)
        out = np.empty((*text.shape, UNITS), np.float32)
        size = np.empty_like(state)
        for t, symbols in enumerate(text):
            gate = self.gate_in.take(symbols, axis=0)
            gate += state @ self.gate_state
            np.abs(gate, out=size)
            size += 1
            gate /= size
            gate += 1
            gate *= 0.5
            inner = state @ self.new_state
            new = self.new_in.take(symbols, axis=0)
            new += np.multiply(inner, gate, out=size)
            np.abs(new, out=size)
            size += 1
            new /= size
            if keep is not None:
                keep.append((state, gate, inner, new))
            step = np.subtract(new, state, out=out[t])
            step *= gate
            step += state
            state = step
        return out

    def backward(self, text: np.ndarray, kept: list, error: np.ndarray) -> list[np.ndarray]:
        """Gradients of ``weights``, given the error at every state."""
        d_gates, d_news = np.empty_like(error), np.empty_like(error)
        gate_state, new_state = np.zeros_like(self.gate_state), np.zeros_like(self.new_state)
        back = np.zeros_like(error[0])
        for t in range(len(text) - 1, -1, -1):
            before, gate, inner, new = kept[t]
            total = error[t] + back
            # A softsign s has the slope (1 - |s|) ** 2; the gate is (1 + s) / 2.
            d_new = total * gate * (1 - np.abs(new)) ** 2
            d_gate = (total * (new - before) + d_new * inner) * 0.5 * (1 - np.abs(2 * gate - 1)) ** 2
            d_inner = d_new * gate
            gate_state += before.T @ d_gate
            new_state += before.T @ d_inner
            back = total * (1 - gate) + d_gate @ self.gate_state.T + d_inner @ self.new_state.T
            d_gates[t], d_news[t] = d_gate, d_new
        symbols = text.ravel()
        by_symbol = [np.stack([np.bincount(symbols, d[..., k].ravel(), 256) for k in range(UNITS)], axis=1)
                     for d in (d_gates, d_news)]
        return [*by_symbol, gate_state, new_state]


class ByteNetwork:
    """The two layers and the language scores on top of them."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.forward, self.reverse = Layer(rng), Layer(rng)
        self.output = np.zeros((2 * UNITS + 1, len(languages)), np.float32)

    def _scores(self, ahead: np.ndarray, behind: np.ndarray) -> np.ndarray:
        """Language probabilities at every position, languages first."""
        scores = self.output[:UNITS].T @ ahead.reshape(-1, UNITS).T
        scores += self.output[UNITS:-1].T @ behind.reshape(-1, UNITS).T
        scores += self.output[-1][:, None]
        np.exp(np.clip(scores, -40, 40, out=scores), out=scores)
        scores /= scores.sum(axis=0)
        return scores.reshape(-1, *ahead.shape[:2])

    def train(self, windows: np.ndarray, labels: np.ndarray, seed: int = 11) -> None:
        """Adam steps on windows drawn evenly from all languages."""
        rng = np.random.default_rng(seed)
        by_language = [np.flatnonzero(labels == k) for k in range(len(self.languages))]
        weights = [*self.forward.weights, *self.reverse.weights, self.output]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for step in range(1, TRAINING_STEPS + 1):
            chosen = np.concatenate([rng.choice(rows, BATCH // len(by_language) + 1) for rows in by_language])
            text = windows[chosen].T
            kept, kept_back = [], []
            ahead = self.forward.run(text, kept)
            behind = np.ascontiguousarray(self.reverse.run(text[::-1], kept_back)[::-1])
            error = self._scores(ahead, behind)
            error[labels[chosen], :, np.arange(len(chosen))] -= 1
            error *= (text > 0) / np.float32(max(1, np.count_nonzero(text)))
            error = np.ascontiguousarray(np.moveaxis(error, 0, -1))
            flat = error.reshape(-1, len(self.languages))
            slopes = [
                *self.forward.backward(text, kept, error @ self.output[:UNITS].T),
                *self.reverse.backward(text[::-1], kept_back, (error @ self.output[UNITS:-1].T)[::-1]),
                np.concatenate([ahead.reshape(-1, UNITS).T @ flat, behind.reshape(-1, UNITS).T @ flat,
                                flat.sum(axis=0, keepdims=True)])]
            size = min(1.0, 1.0 / max(1e-9, np.sqrt(sum(float((s * s).sum()) for s in slopes))))
            rate = 0.02 * min(1.0, 2.0 * (1 - step / (TRAINING_STEPS + 1)))
            for weight, slope, m, v in zip(weights, slopes, first, second):
                slope = slope * size
                m += 0.1 * (slope - m)
                v += 0.01 * (slope * slope - v)
                weight -= (rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)

    def predict(self, texts: list[str]) -> np.ndarray:
        """Mean language probabilities over all bytes of each text."""
        out = np.zeros((len(texts), len(self.languages)))
        for rows, owners in _lanes(texts):
            text = rows.T.copy()
            ahead = self.forward.run(text)
            behind = np.ascontiguousarray(self.reverse.run(text[::-1])[::-1])
            scores = self._scores(ahead, behind)
            scores *= text > 0
            for k, by_window in enumerate(scores.sum(axis=1)):
                out[:, k] += np.bincount(owners, by_window, len(texts))
        return out / np.maximum(out.sum(axis=1, keepdims=True), 1e-9)


def text_windows(text: str) -> np.ndarray:
    """The lower-cased text's bytes in rows of ``WINDOW``, zeros at the end."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    return np.pad(data, (0, -len(data) % WINDOW)).reshape(-1, WINDOW)


def _lanes(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows of all texts, ``LANES`` at a time, and the texts they come from."""
    rows, owners, held = [], [], 0
    for number, text in enumerate(texts):
        own = text_windows(text)
        rows.append(own)
        owners.append(np.full(len(own), number))
        held += len(own)
        if held >= LANES or number == len(texts) - 1:
            rows, owners = np.concatenate(rows), np.concatenate(owners)
            whole = len(rows) if number == len(texts) - 1 else len(rows) // LANES * LANES
            for start in range(0, whole, LANES):
                yield rows[start:min(whole, start + LANES)], owners[start:min(whole, start + LANES)]
            rows, owners = [rows[whole:]], [owners[whole:]]
            held = len(rows[0])


def train_on(labelled: DataFrame) -> ByteNetwork | None:
    """A network for the languages of ``labelled`` (``text``, ``lang``), or None if empty.

    Documents are chosen by their text's hash: about ``MAX_TRAINING_DOCS`` of all,
    and of every language about ``DOCS_PER_LANGUAGE`` or all it has, so that rare
    languages are learnt from tables of any size. Evenly spaced windows of each
    reach the driver, copies once.
    """
    known = labelled.where("text is not null and lang is not null").select("text", "lang")
    texts = F.least(F.count("*"), F.approx_count_distinct("text")).alias("texts")
    sizes = known.groupBy("lang").agg(texts).collect()
    share = MAX_TRAINING_DOCS / max(1, sum(r.texts for r in sizes))
    limits = labelled.sparkSession.createDataFrame(
        [(r.lang, int(min(1.0, max(share, DOCS_PER_LANGUAGE / r.texts)) * HASH_RANGE)) for r in sizes],
        "lang string, hashes long")
    chosen = (known.join(F.broadcast(limits), "lang")
              .where(F.pmod(F.xxhash64("text"), F.lit(HASH_RANGE)) < F.col("hashes")).select("text", "lang"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, data = [], []
            for text, lang in zip(*(batch.column(c).to_pylist() for c in ("text", "lang"))):
                rows = text_windows(text)
                for k in sorted({len(rows) * i // WINDOWS_PER_DOC for i in range(WINDOWS_PER_DOC)} if len(rows) else ()):
                    langs.append(lang)
                    data.append(rows[k].tobytes())
            yield pa.RecordBatch.from_pydict({"lang": pa.array(langs, pa.string()), "data": pa.array(data, pa.binary())})

    windows = sorted((r.lang, bytes(r.data)) for r in chosen.mapInArrow(cut, "lang string, data binary").distinct().collect())
    if not windows:
        return None
    languages = sorted({lang for lang, _ in windows})
    network = ByteNetwork(languages)
    number = {lang: k for k, lang in enumerate(languages)}
    network.train(np.frombuffer(b"".join(d for _, d in windows), np.uint8).reshape(-1, WINDOW),
                  np.array([number[lang] for lang, _ in windows]))
    return network


def identify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (its probability) to ``docs`` with ``doc_id`` and ``text``.

    Only the text is used. Null texts, texts without a letter, and all texts
    when there is no network, are ``und`` with score 0. Other columns are
    dropped; repeated rows each give a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for batch in batches:
            texts = [t if t and net and any(map(str.isalpha, t)) else "" for t in batch.column("text").to_pylist()]
            chances = net.predict(texts) if net and texts else np.zeros((len(texts), 1))
            best = chances.argmax(axis=1)
            names = [net.languages[k] if t else UNDETERMINED for k, t in zip(best.tolist(), texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()),
                 pa.array(chances[np.arange(len(best)), best], pa.float64())], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, by the CRC-32 of their id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all documents, learnt from those that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    network = train_on(docs.where(~held_out()))
    return identify(docs, network).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
