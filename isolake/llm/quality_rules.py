"""Quality rules whose cutoffs keep the rejection of good documents under a set risk.

Each rule rejects documents whose measure is above a cutoff. In every stratum (language) the cutoffs of all rules
are tightened together, step by step: at a step, each rule rejects the same share of the stratum's documents, labelled or
not. An exact binomial test on the labelled good documents shows whether all rules together still reject less
than ``max_rejected`` of them. Steps are tested in their fixed order up to the first that fails, so the chance that a stratum
gets cutoffs that reject more is at most ``error``, however many rules and steps there are. Of the steps that passed, the
loosest that rejects the most bad documents is taken. Where none rejects any, or with fewer than about 150 good
documents, the rules are off.

Null and empty texts have measures of 0. Strata may be null. A stratum without labelled
documents has no cutoffs, and its documents pass.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isolake.llm.words import IS_WORD, Texts, mixed, parts, windows
from isolake.sinks.stores import cut_lineage

MEASURES = "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint>"
_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_IS_CHAR = (np.arange(256) & 0xC0) != 0x80  # the first byte of a code point

#: Rules by name: a measure between 0 and 1; high values are suspect.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_words, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "long_words": "1 - 1 / greatest(word_chars / greatest(n_words, 1), 1)",
    "short_words": "1 / greatest(word_chars / greatest(n_words, 1), 1)",
    "brevity": "1 / greatest(n_words, 1)",
}
#: The share of a stratum's documents that a rule rejects at each step.
SHARES = (0.001, 0.002, 0.005, 0.01, 0.02, 0.03, 0.05, 0.08, 0.12)


def _repeats(text: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Which codes occur before in the same text, and which occur anywhere else in it."""
    key = mixed(codes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    later, twice = np.zeros((2, len(key)), bool)
    later[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return np.stack([later, twice])


def _measure(t: Texts) -> np.ndarray:
    codes, begins = t.words()
    n = len(t)
    is_word = IS_WORD[t.data]
    starts, ends = t.spans(t.data != 10)
    blank = np.concatenate([[0], np.cumsum(is_word, dtype=np.int64)])
    full = blank[ends] > blank[starts]
    line_text = np.searchsorted(t.offsets, starts[full], "right") - 1
    again = _repeats(line_text, t.codes(starts[full], ends[full], lower=False))[0]
    runs, text, at = windows(codes, begins, 3)
    at = at[_repeats(text, runs)[1]]
    covered = np.zeros(len(codes), bool)
    for k in range(3):
        covered[at + k] = True
    return np.stack([
        np.diff(begins),
        t.count(is_word & _IS_CHAR[t.data]),
        t.count(_IS_SYMBOL[t.data]),
        np.bincount(line_text[again], minlength=n),
        np.diff(np.concatenate([[0], np.cumsum(covered)])[begins]),
    ])


def measures(text: Column) -> Column:
    """Counts over a whole text, as MEASURES: words, code points in words, symbols, lines with
    a word that equal an earlier line, and words inside three-word runs that occur twice or more."""

    @F.arrow_udf(MEASURES)
    def measured(texts: pa.Array) -> pa.Array:
        rows = [np.empty((5, 0), np.int64), *(_measure(t) for t in parts(texts))]
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
        return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in np.concatenate(rows, axis=1)], names)

    return measured(text)


def binomial_cdf(k: int, n: int, p: float) -> float:
    """P(X <= k) for n trials with probability p, from the continued fraction of the
    incomplete beta function: exact to rounding, in the same time for every n."""
    if k >= n:
        return 1.0
    a, b, x = n - k, k + 1, 1 - p
    if x > (a + 1) / (a + b + 2):
        a, b, x, flip = b, a, p, True
    else:
        flip = False
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)) / a
    tiny = 1e-300
    c, d = 1.0, 1 / ((1 - (a + b) * x / (a + 1)) or tiny)
    f, m = d, 0
    while True:
        m += 1
        for up in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d = 1 / ((1 + up * d) or tiny)
            c = (1 + up / c) or tiny
            f *= c * d
        if abs(c * d - 1) < 1e-14:
            return 1 - front * f if flip else front * f


def cutoffs(measured: DataFrame, max_rejected: float = 0.02, error: float = 0.05) -> DataFrame:
    """(stratum, symbols, ...): for each stratum a cutoff of every rule, null where it is off.

    ``measured`` has stratum, good (boolean, null for documents without a label) and the fields of MEASURES. Labelled documents are counted by stratum, label and step before they are gathered, so what is tested is
    small for any input."""
    levels = F.array(*[F.lit(1 - share) for share in SHARES])
    tails = measured.groupBy("stratum").agg(*[F.percentile_approx(F.expr(rule), levels, 100_000).alias(name) for name, rule in RULES.items()])
    tails = cut_lineage(tails, "quality-tails")
    cut = tails.select(F.col("stratum").alias("of"), *RULES)
    values = [F.expr(rule).alias(f"{name}_value") for name, rule in RULES.items()]
    labelled = measured.filter("good is not null").select("stratum", "good", *values).join(cut, F.col("stratum").eqNullSafe(F.col("of")))
    # the first step at which some rule rejects the document; one more than there are if none does
    passed = F.least(*[F.expr(f"size(filter({name}, cutoff -> cutoff >= {name}_value))") for name in RULES])
    counts = labelled.groupBy("stratum", "good", passed.alias("step")).agg(F.count(F.lit(1)).alias("n"))

    def choose(of_stratum: pd.DataFrame) -> pd.DataFrame:
        good, bad = (np.bincount(own["step"], own["n"], minlength=len(SHARES) + 1).astype(int) for own in (of_stratum[of_stratum["good"]], of_stratum[~of_stratum["good"]]))
        safe = []
        for k in range(len(SHARES)):
            if binomial_cdf(int(good[: k + 1].sum()), int(good.sum()), max_rejected) > error:
                break
            safe.append(k)
        best = max(safe, key=lambda k: (bad[: k + 1].sum(), -k), default=None)
        step = None if best is None or not bad[: best + 1].sum() else best
        return pd.DataFrame({"stratum": [of_stratum["stratum"].iloc[0]], "step": pd.array([step], "Int64")})

    chosen = counts.groupBy("stratum").applyInPandas(choose, "stratum string, step int").withColumnRenamed("stratum", "of")
    return tails.join(chosen, F.col("stratum").eqNullSafe(F.col("of")), "left").select("stratum", *[F.get(name, F.col("step")).alias(name) for name in RULES])


def passes(row: dict[str, Column]) -> Column:
    """Whether no rule's measure is above its cutoff; ``row`` has the cutoff column of each rule."""
    ok = F.lit(True)
    for name, rule in RULES.items():
        ok = ok & F.coalesce(F.expr(rule) <= row[name], F.lit(True))
    return ok
