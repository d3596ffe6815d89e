"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text in stretches of bytes from both sides and labels every byte with a
probability for each language. A document's probabilities are the means over its bytes. It is small
and is trained here, in numpy, by backpropagation through time on a bounded sample of labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatfold.llm.textbytes import slices

#: Bytes that the network reads in one stretch. Longer texts are many stretches.
STRETCH = 64
HIDDEN = 8
#: The sample: at most so many documents of each language and about so many of all, so many characters of each.
SAMPLE_DOCS = 300
SAMPLE_TOTAL = 30_000
SAMPLE_CHARS = 400
STEPS = 400
BATCH = 128
UNKNOWN = "und"

_SLICE = 1 << 18
#: Probabilities held at a time, about.
_LABELS = 1 << 24
_PAD = 32  # A space fills up the last stretch of a text; it isn't labelled.
_ASCII_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])


def _gate(x: np.ndarray) -> np.ndarray:
    """A sigmoid of three straight lines, which costs a fraction of the curved one."""
    return np.clip(0.25 * x + 0.5, 0, 1)


def _softmax(x: np.ndarray) -> np.ndarray:
    """Over the first axis."""
    x = np.exp(x - x.max(axis=0))
    return x / x.sum(axis=0)


@dataclass
class Recurrent:
    """One direction. Weights of the update and reset gates lie side by side; those of the new state apart."""

    byte_gates: np.ndarray  # 256, 2 * hidden
    byte_new: np.ndarray  # 256, hidden
    state_gates: np.ndarray  # hidden, 2 * hidden
    state_new: np.ndarray  # hidden, hidden

    @staticmethod
    def drawn(hidden: int, random: np.random.Generator) -> Recurrent:
        shapes = (256, 2 * hidden), (256, hidden), (hidden, 2 * hidden), (hidden, hidden)
        return Recurrent(*(random.normal(0, 0.3, shape).astype(np.float32) for shape in shapes))

    def weights(self) -> list[np.ndarray]:
        return [self.byte_gates, self.byte_new, self.state_gates, self.state_new]

    def run(self, data: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """States after each byte of ``data`` (step, row), and what ``learn`` needs if ``keep``."""
        n = len(self.state_new)
        states, kept = np.empty((*data.shape, n), np.float32), []
        h = np.zeros((data.shape[1], n), np.float32)
        for step, byte in enumerate(data):
            gates = _gate(np.take(self.byte_gates, byte, axis=0) + h @ self.state_gates)
            update, reset = gates[:, :n], gates[:, n:]
            recalled = h @ self.state_new
            new = np.tanh(np.take(self.byte_new, byte, axis=0) + reset * recalled)
            if keep:
                kept.append((h, gates, new, recalled))
            h = new + update * (h - new)
            states[step] = h
        return states, kept

    def learn(self, data: np.ndarray, kept: list, slope: np.ndarray) -> list[np.ndarray]:
        """Gradients of the weights from those of the states, back through time."""
        n = len(self.state_new)
        of_gates, of_new = np.empty((*data.shape, 2 * n)), np.empty((*data.shape, n))
        of_state_gates, of_state_new, back = 0.0, 0.0, 0.0
        for step in reversed(range(len(data))):
            before, gates, new, recalled = kept[step]
            update, reset = gates[:, :n], gates[:, n:]
            back = back + slope[step]
            of_new[step] = back * (1 - update) * (1 - new**2)
            moving = 0.25 * ((gates > 0) & (gates < 1))
            of_gates[step] = np.hstack([back * (before - new), of_new[step] * recalled]) * moving
            of_recalled = of_new[step] * reset
            of_state_gates = of_state_gates + before.T @ of_gates[step]
            of_state_new = of_state_new + before.T @ of_recalled
            back = back * update + of_gates[step] @ self.state_gates.T + of_recalled @ self.state_new.T

        def by_byte(slopes: np.ndarray) -> np.ndarray:
            flat = data.ravel()
            return np.stack([np.bincount(flat, column, 256) for column in slopes.reshape(data.size, -1).T], axis=1)

        return [by_byte(of_gates), by_byte(of_new), of_state_gates, of_state_new]


@dataclass
class LanguageModel:
    languages: list[str]
    ahead: Recurrent
    behind: Recurrent
    out: np.ndarray  # languages, 2 * hidden + 1; the last column is the bias

    def weights(self) -> list[np.ndarray]:
        return [*self.ahead.weights(), *self.behind.weights(), self.out]

    def label(self, data: np.ndarray) -> np.ndarray:
        """Probabilities (language, step, row) for each byte of ``data`` (step, row)."""
        n = len(self.ahead.state_new)
        ahead, behind = self.ahead.run(data)[0], self.behind.run(data[::-1])[0][::-1]
        both = self.out[:, :n] @ ahead.reshape(-1, n).T + self.out[:, n : 2 * n] @ behind.reshape(-1, n).T
        return _softmax(both + self.out[:, -1:]).reshape(-1, *data.shape)

    def gradients(self, data: np.ndarray, language: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean negative log-likelihood if each row is all in one language."""
        ahead, kept = self.ahead.run(data, keep=True)
        behind, kept_behind = self.behind.run(data[::-1], keep=True)
        both = np.concatenate([ahead, behind[::-1], np.ones_like(ahead[..., :1])], axis=-1)
        wrong = _softmax(np.tensordot(self.out, both, axes=(1, 2)))
        wrong[language, :, np.arange(data.shape[1])] -= 1
        wrong /= data.size
        n = ahead.shape[-1]
        slope = np.tensordot(wrong, self.out, axes=(0, 0))
        of_out = np.tensordot(wrong, both, axes=((1, 2), (0, 1)))
        return [
            *self.ahead.learn(data, kept, slope[..., :n]),
            *self.behind.learn(data[::-1], kept_behind, slope[::-1, :, n : 2 * n]),
            of_out,
        ]


def _stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts cut into rows of STRETCH bytes, none with bytes of two texts, and the place of each byte in them."""
    rows = -(-np.diff(offsets) // STRETCH)
    shift = np.concatenate([[0], np.cumsum(rows)[:-1]]) * STRETCH - offsets[:-1]
    places = np.arange(len(data)) + np.repeat(shift, np.diff(offsets))
    filled = np.full(int(rows.sum()) * STRETCH, _PAD, np.uint8)
    filled[places] = data
    return filled.reshape(-1, STRETCH), places


def fit(texts: list[str], languages: list[str], steps: int = STEPS, hidden: int = HIDDEN, seed: int = 0) -> LanguageModel:
    """A model of the given texts, trained with Adam on random stretches, each language equally often."""
    random = np.random.default_rng(seed)
    names = sorted(set(languages))
    numbers = {name: number for number, name in enumerate(names)}
    out = random.normal(0, 0.3, (len(names), 2 * hidden + 1)).astype(np.float32)
    model = LanguageModel(names, Recurrent.drawn(hidden, random), Recurrent.drawn(hidden, random), out)
    rows, of_language = [], []
    for text, language in zip(texts, languages):
        data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        own = _stretches(data, np.array([0, len(data)]))[0]
        rows.append(own)
        of_language += [numbers[language]] * len(own)
    if len(names) < 2 or not of_language:
        return model
    data, labels = np.concatenate(rows), np.array(of_language)
    chance = 1 / np.bincount(labels, minlength=len(names))[labels]
    chance /= chance.sum()
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model.weights()]
    for step in range(1, steps + 1):
        batch = random.choice(len(data), BATCH, p=chance)
        rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for weight, slope, (mean, square) in zip(model.weights(), model.gradients(data[batch].T, labels[batch]), moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


def fit_from(docs: DataFrame) -> LanguageModel:
    """A model of every language in the labelled rows of ``docs`` (text, lang), from a sample of them.

    The sample takes the documents with the smallest text hashes of each language, fewer of each the
    more languages there are, but at least one. From each it takes a stretch of characters at a place
    that the hash sets. Rows with a null are left out.
    """
    labelled = docs.select("text", "lang").where("text is not null and lang is not null")
    n_languages = labelled.select("lang").distinct().count()
    of_each = max(1, min(SAMPLE_DOCS, SAMPLE_TOTAL // max(n_languages, 1)))
    hashed = labelled.withColumn("drawn", F.xxhash64("text"))
    start = F.pmod(F.shiftright("drawn", 8), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1) + 1
    parts = hashed.select("lang", "drawn", F.substr("text", start.cast("int"), F.lit(SAMPLE_CHARS)).alias("part"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("drawn", "part"))
    sample = parts.withColumn("place", place).where(F.col("place") <= of_each)
    rows = sorted((row["lang"], row["part"]) for row in sample.select("lang", "part").toLocalIterator())
    return fit([part for _, part in rows], [language for language, _ in rows])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, its mean probability ``score``, and ``n_bytes_pred``, the bytes labelled so.

    Every byte of every text is read. A null text, or one without a letter, is ``und`` with score 0.
    Columns of these names are replaced.
    """
    rows = docs.drop("lang_pred", "score", "n_bytes_pred")
    place = rows.columns.index("text")
    names = np.array([*model.languages, UNKNOWN], dtype=object)
    shared = rows.sparkSession.sparkContext.broadcast(model)
    rows_at_once = max(1, min(2048, _LABELS // (STRETCH * len(names))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place)
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            agreeing = np.zeros(len(texts), np.int64)
            for first, data, offsets in slices(texts, _SLICE):
                letters = np.concatenate([[0], np.cumsum(_ASCII_LETTER[data])])[offsets]
                has_letter = np.diff(letters) > 0
                for row in np.flatnonzero(~has_letter & (np.diff(offsets) > 0)):
                    has_letter[row] = any(map(str.isalpha, texts[first + int(row)].as_py()))
                if not has_letter.any() or not model_has_labels:
                    continue
                cut, places = _stretches(data, offsets)
                filled = np.zeros(cut.shape, np.float32)
                filled.reshape(-1)[places] = 1
                # Many short rows at a time stay in the processor's cache. Only their sums and best labels are kept.
                sums, likeliest = np.empty((len(names) - 1, len(cut))), np.empty(cut.shape, np.int32)
                for at in range(0, len(cut), rows_at_once):
                    part = slice(at, at + rows_at_once)
                    labels = shared.value.label(np.ascontiguousarray(cut[part].T))
                    sums[:, part] = np.einsum("lsr,rs->lr", labels, filled[part])
                    likeliest[part] = labels.argmax(axis=0).T
                texts_there = np.flatnonzero(np.diff(offsets))
                starts = places[offsets[texts_there]] // STRETCH
                means = np.zeros((len(names) - 1, len(offsets) - 1))
                means[:, texts_there] = np.add.reduceat(sums, starts, axis=1) / np.diff(offsets)[texts_there]
                own = means.argmax(axis=0)
                same = likeliest.reshape(-1)[places] == np.repeat(own, np.diff(offsets))
                there = first + np.flatnonzero(has_letter)
                best[there], score[there] = own[has_letter], means.max(axis=0)[has_letter]
                agreeing[there] = np.diff(np.concatenate([[0], np.cumsum(same)])[offsets])[has_letter]
            added = [pa.array(names[best], pa.string()), pa.array(np.clip(score, 0, 1)), pa.array(agreeing)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, "lang_pred", "score", "n_bytes_pred"])

    model_has_labels = bool(model.languages)
    added = rows.limit(0).selectExpr("*", "'' lang_pred", "0D score", "0L n_bytes_pred")
    return rows.mapInArrow(add, added.schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is in the quarter kept for measuring accuracy; a null id isn't."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that saw only documents that aren't held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_from(docs.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull()))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "n_bytes_pred"
    )
