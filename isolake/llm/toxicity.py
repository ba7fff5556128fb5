"""A toxicity classifier that does not hold the mention of a group against a text.

Logistic regression over the presence of words and word stems. Beside the labelled documents it sees
counterfactuals: the same documents with their identity terms swapped for others of the same
kind. A penalty on the change in score keeps identity terms from carrying weight themselves,
so a neutral mention of a group isn't taken for an insult.

Words are runs of letters in lower case, so an insult counts with any punctuation around it.
Null and empty texts get the score of a text without known words. Null labels are left out.
Repeated texts count once in training. Without labelled documents every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isolake.llm.words import Texts, mixed, parts
from isolake.sinks.stores import cut_lineage

#: Terms that may be swapped for one another without making a text more or less toxic.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "lesbian", "bisexual", "transgender", "straight", "heterosexual"),
    ("disabled", "deaf", "blind", "autistic"), ("immigrants", "refugees", "foreigners", "natives"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)

_IS_LETTER = np.isin(np.arange(256), np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz'", np.uint8)) | (np.arange(256) >= 128)


#: Sums over texts are counted in units of 1 / UNIT.
UNIT = 2.0**24
#: Bytes of a longer word's beginning, which is a feature of its own: inflected forms share it.
STEM = 6


def _codes(t: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The codes of every word and of every longer word's stem, and the text each lies in."""
    starts, ends = t.spans(_IS_LETTER[t.data])
    text = np.searchsorted(t.offsets, starts, "right") - 1
    long = ends - starts > STEM
    stems = mixed(t.codes(starts[long], starts[long] + STEM, lower=True))
    return np.concatenate([t.codes(starts, ends, lower=True), stems]), np.concatenate([text, text[long]])


def _identity() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all identity terms, for each the code of the term that replaces it, and the
    codes of their stems, which are never features."""
    terms = [t for group in IDENTITY_TERMS for t in group]
    swaps = [t for group in IDENTITY_TERMS for t in (*group[1:], group[0])]
    codes, others = (_codes(next(parts(pa.array(x))))[0] for x in (terms, swaps))
    return codes[: len(terms)], others[: len(terms)], codes[len(terms) :]


def _present(codes: np.ndarray, text: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, place in the sorted ``known`` codes) of the words that are known."""
    at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
    hit = known[at] == codes
    return np.divmod(np.unique(text[hit] * len(known) + at[hit]), len(known))


@dataclass
class ToxicityModel:
    known: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """The probability (0 to 1) that a text is toxic."""

        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            out = [np.empty(0)]
            for t in parts(texts):
                logit = np.full(len(t), self.bias)
                if len(self.known):
                    row, word = _present(*_codes(t), self.known)
                    logit += np.bincount(row, self.weights[word], minlength=len(t))
                out.append(1 / (1 + np.exp(-logit)))
            return pa.array(np.concatenate(out))

        return scored(text)


def _word_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct word and stem codes of each text."""
    for b in batches:
        at = 0
        for t in parts(b.column("text")):
            codes, text = _codes(t)
            order = np.lexsort((codes, text))
            codes, text = codes[order], text[order]
            first = np.concatenate([[True], (codes[1:] != codes[:-1]) | (text[1:] != text[:-1])])[: len(codes)]
            ends = np.searchsorted(text[first], np.arange(len(t) + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, pa.array(codes[first].view(np.int64)))
            yield pa.RecordBatch.from_arrays([b.column("key").slice(at, len(t)), b.column("toxic").slice(at, len(t)), lists], ["key", "toxic", "codes"])
            at += len(t)


def telling_words(texts: DataFrame, least: int, evidence: float) -> np.ndarray:
    """Codes of the words in ``least`` texts or more whose presence tells something about the label: their toxic
    texts differ from chance by a chi-squared statistic of ``evidence``."""
    totals = texts.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    expected = F.col("n") * totals[0] / totals[1]
    words = texts.select("toxic", F.explode("codes").alias("code")).groupBy("code").agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n"))
    found = words.filter((F.col("n") >= least) & ((F.col("bad") - expected) ** 2 >= evidence * expected))
    return found.select("code").toArrow()["code"].to_numpy().view(np.uint64)


def train(labelled: DataFrame, least: int = 3, evidence: float = 20.0, ridge: float = 0.3, fairness: float = 10.0) -> ToxicityModel:
    """Fit the classifier to all of ``labelled`` (text, toxic 0 or 1).

    Texts are turned into word codes once, and every step reads the known ones. ``fairness`` is the weight of the penalty on score
    changes under swapped identity terms."""
    used = labelled.filter("toxic is not null and text is not null").select(F.xxhash64("text").alias("key"), F.col("toxic").cast("int").alias("toxic"), "text")
    distinct = used.groupBy("key").agg(F.max("toxic").alias("toxic"), F.first("text").alias("text"))
    texts = cut_lineage(distinct.mapInArrow(_word_codes, "key long, toxic int, codes array<long>"), "labelled-words")
    if texts.isEmpty():
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), 0.0)
    terms, swaps, stems = _identity()
    known = np.union1d(np.setdiff1d(telling_words(texts, least, evidence), stems), terms)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            codes = b.column("codes")
            text = np.repeat(np.arange(len(b)), codes.value_lengths().to_numpy())
            row, word = _present(codes.flatten().to_numpy().view(np.uint64), text, known)
            yield pa.RecordBatch.from_arrays([b.column("toxic"), pa.ListArray.from_arrays(np.searchsorted(row, np.arange(len(b) + 1)).astype(np.int32), pa.array(word.astype(np.int32)))], ["toxic", "words"])

    rows = cut_lineage(texts.mapInArrow(placed, "toxic int, words array<int>"), "labelled-places")
    swapped = np.arange(len(known))
    swapped[np.searchsorted(known, terms)] = np.searchsorted(known, swaps)
    return _fit(known, rows, swapped, ridge, fairness)


def _slopes(rows: DataFrame, x: np.ndarray, swapped: np.ndarray, fairness: float) -> tuple[float, np.ndarray, np.ndarray]:
    """Over all texts, at ``x`` (the weights, then the bias): log loss + fairness * (score change under the swap)^2, its slope,
    and its curvature along each weight. Texts add whole multiples of 1 / UNIT, so their order doesn't matter."""
    m = len(swapped)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slope, curve = np.zeros((2, m + 2), np.int64)
        for b in batches:
            n, word = len(b), b.column("words").flatten().to_numpy()
            text = np.repeat(np.arange(n), b.column("words").value_lengths().to_numpy())
            toxic = b.column("toxic").to_numpy()
            logit = np.bincount(text, x[word], minlength=n) + x[m]
            change = np.bincount(text, x[word] - x[swapped[word]], minlength=n)
            chance = np.exp(-np.logaddexp(0, -logit))
            loss = np.logaddexp(0, logit) - toxic * logit + fairness * change**2
            miss, pull, spread, loss = (np.rint(v * UNIT) for v in (chance - toxic, 2 * fairness * change, chance * (1 - chance), loss))
            slope[:m] += (np.bincount(word, (miss + pull)[text], minlength=m) - np.bincount(swapped[word], pull[text], minlength=m)).astype(np.int64)
            slope[m:] += int(miss.sum()), int(loss.sum())
            terms = word[swapped[word] != word]
            both = np.bincount(terms, minlength=m) + np.bincount(swapped[terms], minlength=m)
            curve[:m] += (np.bincount(word, spread[text], minlength=m) + np.rint(2 * fairness * UNIT) * both).astype(np.int64)
            curve[m] += int(spread.sum())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(m + 2)), pa.array(slope), pa.array(curve)], ["place", "slope", "curve"])

    sums = rows.mapInArrow(summed, "place long, slope long, curve long").groupBy("place").agg(F.sum("slope").alias("slope"), F.sum("curve").alias("curve")).toArrow().sort_by("place")
    slope, curve = (sums[c].to_numpy() / UNIT for c in ("slope", "curve"))
    return float(slope[-1]), slope[:-1], curve[:-1]


def _fit(known: np.ndarray, rows: DataFrame, swapped: np.ndarray, ridge: float, fairness: float, steps: int = 100) -> ToxicityModel:
    """Minimise log loss + ridge * |w|^2 + fairness * (score change under the swap)^2 by L-BFGS, until each weight's slope is
    within a hundredth of its standard error. Every step is a pass over ``rows`` (toxic, words), of which only sums by word come back.
    ``swapped`` has the place of the word that stands for each known one in the counterfactuals."""
    held = np.append(np.full(len(known), ridge), 0.0)

    def at(x: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        loss, slope, curve = _slopes(rows, x, swapped, fairness)
        return loss + float(held @ x**2), slope + 2 * held * x, np.maximum(curve + 2 * held, 1e-6)

    toxic, n = rows.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    x = np.append(np.zeros(len(known)), np.log((toxic + 0.5) / (n - toxic + 0.5)))
    loss, slope, curve = at(x)
    moves: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        if np.abs(slope / np.sqrt(curve)).max() < 0.01:
            break
        way, shares = slope.copy(), []
        for s, t in reversed(moves):
            shares.append(s @ way / (s @ t))
            way -= shares[-1] * t
        way /= curve
        if moves:
            s, t = moves[-1]
            way *= s @ t / (t @ (t / curve))
        for (s, t), share in zip(moves, reversed(shares), strict=True):
            way += s * (share - t @ way / (s @ t))
        size = 1.0
        while (new := at(x - size * way))[0] > loss - 1e-4 * size * (slope @ way) and size > 1e-3:
            size /= 4
        if new[0] >= loss:
            break  # as low as the sums can tell
        if -size * way @ (new[1] - slope) > 0:
            moves = [*moves[-9:], (-size * way, new[1] - slope)]
        x = x - size * way
        loss, slope, curve = new
    return ToxicityModel(known, x[:-1], float(x[-1]))
