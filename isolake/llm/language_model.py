"""A smoothed n-gram language model run as a weighted backoff automaton.

The model is learned from whole training texts in lower case (A-Z). Tokens are words and one end
for each text. Unigram probabilities are add-one estimates, (c + 1) / (N + V + 1), so they and
one unknown token sum to 1. Every run of two and three tokens that occurs in training refines them:
a context seen c times keeps the share (1 + c) ** -0.5 for the next shorter context, and deals the rest
to its continuations by their counts.

Each context of one or two tokens that occurs in training is a state of the automaton, and so is the empty context, its
root. An arc leads from a state over a token and carries the token's probability; where a state lacks the token,
its failure arc leads to the next shorter context and carries the share kept for it. A text is scored in one walk
from left to right, which holds the current state and adds up the logarithms on the arcs that it takes.

The automaton grows with the corpus, so no task holds all of it. Texts are dealt into lots. Each lot sends
the distinct runs of its texts, with their counts in training texts, to the tasks that sum them, and gets back
the totals of just these runs. From them it builds the states and arcs that its texts pass through.

Null texts count as empty and consist of the end token. With no training texts every token has
probability 1. Equal texts get equal scores, also in repeated rows. Other columns of the documents may have any name.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isolake.llm.words import mixed, parts

#: The code of the token that ends a text.
END = np.uint64(0)
#: About how many bytes of text a lot has. Runs are summed in as many ranges as there are lots.
LOT_BYTES = 12_000_000
#: Tokens in a stretch of a text that is walked at one go.
STRETCH = 512
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SCORES = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double", "train_tokens": "long"}


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers byte by byte, all highest bytes first, compressed: small numbers take little room."""
    raw = numbers.astype(numbers.dtype.newbyteorder(">")).view(np.uint8).reshape(len(numbers), -1).T.tobytes()
    return len(raw).to_bytes(8) + pa.compress(raw, "zstd", asbytes=True)


def _unpacked(packed: bytes, kind: str) -> np.ndarray:
    raw = pa.decompress(packed[8:], int.from_bytes(packed[:8]), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(f">{kind}").ravel().astype(kind)


def _runs(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of all texts together: the sorted distinct runs of one to three tokens; which of them ends at each token,
    by length; each token's place in its text; and where texts begin. Runs of one token are odd, others even. A run that would
    begin before its text is 0."""
    codes, sizes = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for chunk in texts.chunks:
        for t in parts(chunk):
            words, begins = t.words(lower=True)
            codes.append(np.insert(words, begins[1:], END))
            sizes.append(np.diff(begins) + 1)
    one, size = np.concatenate(codes), np.concatenate(sizes)
    begins = np.cumsum(size) - size
    place = np.arange(len(one)) - np.repeat(begins, size)
    runs = np.zeros((3, len(one)), np.uint64)
    runs[0] = mixed(one) | np.uint64(1)
    two = one[:-1] * _STEP + one[1:]
    runs[1, 1:] = mixed(two) & ~np.uint64(1)
    runs[2, 2:] = mixed(two[:-1] * _STEP + one[2:] + np.uint64(1)) & ~np.uint64(1)
    for k in (1, 2):
        runs[k, place < k] = 0
    distinct, which = np.unique(runs, return_inverse=True)
    return distinct, which.reshape(runs.shape).astype(np.int32), place, begins


class _Automaton:
    """The states and arcs that the runs of some texts name. Both have the numbers of their runs: the state of a context
    that of the context, an arc that of the context with the token it leads over. The root is 0, and so is no run."""

    def __init__(self, n: np.ndarray, which: np.ndarray, place: np.ndarray, total: int, distinct: int):
        """``n`` has the training counts of all runs; ``which`` and ``place`` are those of ``_runs``."""
        self.which, self.n = which, n
        self.length, last = np.zeros(len(n), np.int8), np.zeros(len(n), np.int32)  # last: some place where the run ends
        for k in range(3):
            ends = np.flatnonzero(place >= k)
            self.length[which[k, ends]], last[which[k, ends]] = k + 1, ends
        kept = (1 + n) ** -0.5  # a failure arc's share
        p = np.full(len(n), 1 / (total + distinct + 1))  # the root leads over unknown tokens back to itself
        self.fails_to, self.leads_to = np.zeros((2, len(n)), np.int32)
        for k in range(3):
            arc = np.flatnonzero((n > 0) & (self.length == k + 1))
            end = last[arc]
            if k == 0:
                p[arc] *= n[arc] + 1
            else:
                context, shorter = which[k - 1, end - 1], which[k - 1, end]
                p[arc] = (1 - kept[context]) * n[arc] / n[context] + kept[context] * p[shorter]
                if k == 1:
                    self.fails_to[arc] = shorter
            self.leads_to[arc] = arc if k < 2 else which[1, end]
        self.log_p, self.log_kept = np.log10(p, out=p), np.log10(kept, out=kept)

    def walk(self, begins: np.ndarray) -> np.ndarray:
        """The log10 probability of each text; ``begins`` has the first token of each and the end of the last.

        Two tokens lead from the root to the same state as from any other. So long texts are walked in
        stretches that start two tokens early, and all stretches move on together."""
        count = -(-np.diff(begins) // STRETCH)
        text = np.repeat(np.arange(len(count)), count)
        first = np.cumsum(count) - count
        start = begins[text] + (np.arange(len(text)) - first[text]) * STRETCH
        state, score = np.zeros(len(text), np.int32), np.zeros(len(text))
        for step in range(-2, STRETCH):
            on = np.flatnonzero((start + step >= begins[text]) & (start + step < begins[text + 1]))
            at, now = start[on] + step, state[on]
            arc, log_p = self.which[self.length[now], at], np.zeros(len(on))
            while len(stuck := np.flatnonzero((self.n[arc] == 0) & (now > 0))):
                log_p[stuck] += self.log_kept[now[stuck]]
                now[stuck] = self.fails_to[now[stuck]]
                arc[stuck] = self.which[self.length[now[stuck]], at[stuck]]
            state[on] = self.leads_to[arc]
            if step >= 0:
                score[on] += log_p + self.log_p[arc]
        return np.add.reduceat(score, first)


def score_texts(docs: DataFrame, trains: Column) -> DataFrame:
    """``docs`` (doc_id, text, ...) without its text, scored by the model of the texts for which ``trains`` is true: n_tokens,
    n_known (tokens that occur in training), base_score (log10 probability by single tokens), score (by
    the model) and train_tokens (all training tokens); such columns of ``docs`` are replaced."""
    kept = [c for c in docs.columns if c != "text" and c not in _SCORES]
    lots = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // LOT_BYTES
    lot = F.pmod(F.xxhash64("doc_id", "text"), F.lit(lots)).cast("int")  # copies are dealt by their ids
    placed = docs.select(F.struct(*kept).alias("row"), "text", F.coalesce(trains, F.lit(False)).alias("trains"), lot.alias("lot"))

    def asked(rows: pa.Table) -> pa.Table:
        runs, which, _, begins = _runs(rows["text"])
        weight = np.repeat(rows["trains"].to_numpy().astype(bool), np.diff(np.append(begins, which.shape[1])))
        n = np.bincount(which[:, weight].ravel(), minlength=len(runs)).astype(np.uint32)
        n[runs == 0] = 0
        ends = np.searchsorted(((runs >> np.uint64(32)) * np.uint64(lots)) >> np.uint64(32), np.arange(lots + 1))
        cut = [slice(i, j) for i, j in zip(ends[:-1], ends[1:], strict=True)]
        return pa.table({
            "lot": pa.array([rows["lot"][0].as_py()] * lots, pa.int32()), "range": pa.array(range(lots), pa.int32()),
            "runs": pa.array([_packed(np.diff(runs[c], prepend=np.uint64(0))) for c in cut], pa.binary()), "n": pa.array([_packed(n[c]) for c in cut], pa.binary())})

    def summed(rows: pa.Table) -> pa.Table:
        runs = [np.cumsum(_unpacked(r.as_py(), "u8")) for r in rows["runs"]]
        distinct, which = np.unique(np.concatenate(runs), return_inverse=True)
        n = np.bincount(which, np.concatenate([_unpacked(r.as_py(), "u4") for r in rows["n"]]), len(distinct)).astype(np.uint64)
        single = n[(distinct & np.uint64(1)) == 1]
        ends = np.cumsum([len(r) for r in runs])
        return pa.table({
            "lot": rows["lot"], "range": rows["range"], "n": pa.array([_packed(n[w]) for w in np.split(which, ends[:-1])], pa.binary()),
            "total": pa.array([int(single.sum())] * len(runs), pa.int64()), "distinct": pa.array([int((single > 0).sum())] * len(runs), pa.int64())})

    def scored(rows: pa.Table, answers: pa.Table) -> pa.Table:
        _, which, place, begins = _runs(rows["text"])
        answers = answers.sort_by("range")
        n = np.concatenate([_unpacked(a.as_py(), "u8") for a in answers["n"]]).astype(np.float64)
        total, distinct = (sum(answers[c].to_pylist()) for c in ("total", "distinct"))
        single = n[which[0]]
        base = np.log10((single + 1) / (total + distinct + 1))
        ends = np.append(begins, len(base))
        found = [np.diff(ends), np.add.reduceat((single > 0).astype(np.int64), begins), np.add.reduceat(base, begins)]
        found += _Automaton(n, which, place, total, distinct).walk(ends), np.full(len(begins), total)
        return pa.table([rows["row"], *map(pa.array, found)], ["row", *_SCORES])

    sums = placed.groupBy("lot").applyInArrow(asked, "lot int, range int, runs binary, n binary").groupBy("range").applyInArrow(
        summed, "lot int, range int, n binary, total long, distinct long")
    schema = placed.select("row").schema
    for name, kind in _SCORES.items():
        schema = schema.add(name, kind)
    found = placed.groupBy("lot").cogroup(sums.groupBy("lot")).applyInArrow(scored, schema)
    return found.select("row.*", *_SCORES)
