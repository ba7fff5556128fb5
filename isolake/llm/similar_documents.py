"""Documents that share nearly all their word n-grams, joined exactly, without comparing all pairs.

1. Documents with equal sets of n-grams form a class, of which one set goes on.
2. Each set is cut into slightly more parts than two linked sets can differ in, by ranges of the n-grams'
   hashes. So two linked sets have an equal part, and documents without one never meet. N-grams of widespread
   passages are left out of the parts, which doesn't add differences, so a shared passage alone makes no part equal.
3. Sets with an equal part are compared by their profiles, short counts of n-grams that show most unrelated sets to differ too
   much. Sets chained by the pairs that are left form a block. In a block similar sets are gathered into groups, and a token-group
   matrix holds the union of each group's n-grams. The n-grams that a set shares with a union
   bound its similarity to every member; only groups that can reach the threshold are opened,
   and their members compared exactly.
4. Links found are followed to connected components.

Blocks too large for one task are spread over a grid of tasks in which every two sets meet.

Words are in lower case (A-Z). A text with fewer than n words has its whole sequence as its one n-gram.
Null texts and texts without words have an empty set and are linked with nothing. Copies are linked.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import chain, count, groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isolake.llm.words import mixed, parts, windows
from isolake.operators.components import connected_components
from isolake.sinks.stores import cut_lineage, drop_made, new_store_path, stored

#: Sets in a group of the token-group matrix.
GROUP = 32
#: Sets, and n-grams in them, that one task of the grid takes from each side.
TASK_SETS, TASK_NGRAMS = 1_500, 2_000_000
#: Parts of sets that a task holds before it hands them on.
HELD_PARTS = 500_000
#: Sizes within this factor share a way of cutting.
SPAN = 1.4
#: Widespread n-grams are those in at least COMMON_IN of COMMON_OF documents, and in COMMON_IN. They are counted exactly, over all
#: documents. They only decide how many documents are compared, never which ones are linked.
COMMON_IN, COMMON_OF = 4, 8_000
#: N-grams are first counted in 2**BUCKET_BITS buckets, which tasks hand on in slices of SLICE; then those in full buckets are
#: counted one by one, LOT_NGRAMS at a time.
BUCKET_BITS, SLICE = 22, 1 << 16
LOT_NGRAMS = 2_000_000


def ngram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted set of n-gram hashes of every text."""
    for t in parts(texts):
        codes, begins = t.words(lower=True)
        runs, text, _ = windows(codes, begins, n)
        at = np.searchsorted(text, np.arange(len(t) + 1))
        for i in range(len(t)):
            words = begins[i + 1] - begins[i]
            if words >= n:
                yield np.unique(runs[at[i] : at[i + 1]])
            else:
                yield mixed(np.cumsum(mixed(codes[begins[i] : begins[i + 1]] + np.arange(words, dtype=np.uint64)))[-1:])


@cache
def _cut(size_class: int, percent: int) -> tuple[int, int, int]:
    """Of a size class: its smallest size, the number of parts, and how many of them may be empty.

    Sets a and b with 100 * |a & b| >= percent * |a | b| differ in at most (100 - percent) / (100 + percent) *
    (|a| + |b|) elements. With that many parts, one more, and one for each part that may be
    empty, some part is equal in both and not empty."""
    low = 1
    for _ in range(size_class):
        low = max(low + 1, int(low * SPAN))
    high = max(low + 1, int(low * SPAN)) - 1
    differ = 2 * high * (100 - percent) // (100 + percent)
    n, empty = differ + 1, 0
    for _ in range(8 if differ else 0):
        expected = n * math.exp(-low * percent / 100 / n)
        empty = math.ceil(expected + 3 * math.sqrt(expected)) if expected > 0.2 else 0
        n = differ + 1 + empty
    return low, n, empty


def signatures(ngrams: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """A hash for each part of a set, cut as its own size class needs it and as those of larger partners do.

    A cut that leaves too many parts empty is followed by another one, by other hashes; its partners do the same.
    A set with few n-grams beside the ``common`` (sorted) ones is cut with them in the end, and so are its partners."""
    size, out = len(ngrams), [np.empty(0, np.uint64)]
    rare = ngrams
    if len(common):
        rare = ngrams[common[np.minimum(np.searchsorted(common, ngrams), len(common) - 1)] != ngrams]
    for k in count():
        if 100 * size < percent * _cut(k, percent)[0]:
            break  # partners of this class and beyond are too large
        _, n, may_be_empty = _cut(k, percent)
        if _cut(k + 1, percent)[0] <= size or n == 1:
            continue  # a class of smaller sets, or one in which only equal sets are linked
        for again in range(64):
            used = rare if again < 4 else ngrams
            if not len(used):
                continue
            h = mixed(used + np.uint64(again + 1))
            part = ((h >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)
            order = np.argsort(part, kind="stable")
            part = part[order]
            first = np.flatnonzero(np.diff(part, prepend=part[0] + np.uint64(1)))
            label = part[first] + np.uint64((k * 64 + again) << 32)
            out.append(mixed(np.add.reduceat(mixed(h[order]), first) ^ mixed(label)))
            if n - len(first) <= may_be_empty:
                break
        else:
            out.append(np.array([k], np.uint64))  # all sets that can't be cut meet in one block
    return np.concatenate(out)


def _profile(ngrams: np.ndarray) -> bytes:
    """How many n-grams of a set fall into each of 64 to 4096 equal ranges, about eight or fewer in each. Two sets differ in at
    least as many n-grams as their profiles do."""
    bits = min(12, max(6, (len(ngrams) // 4).bit_length() - 1))
    return np.minimum(np.bincount((mixed(ngrams) >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits), 255).astype(np.uint8).tobytes()


def _bucket(ngrams: np.ndarray) -> np.ndarray:
    return (mixed(ngrams) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _least(documents: int) -> float:
    """The number of documents from which on an n-gram is widespread."""
    return max(COMMON_IN, documents * COMMON_IN / COMMON_OF)


def _full_buckets(docs: DataFrame, n: int) -> np.ndarray:
    """Whether each bucket holds as many n-grams of ``docs``, counted once for each document, as a widespread one has documents.
    So every widespread n-gram is in a full bucket, and most others aren't."""
    least = _least(docs.count())

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(1 << BUCKET_BITS, np.uint32)
        for b in batches:
            for s in ngram_sets(b.column(0), n):
                np.add.at(held, _bucket(s), np.uint32(1))
        for k, part in enumerate(held.reshape(-1, SLICE)):
            if most := int(part.max()):
                counts = zstandard.compress(part.astype(np.min_scalar_type(most)).tobytes(), 1)
                yield pa.RecordBatch.from_pydict({"slice": pa.array([k], pa.int32()), "counts": pa.array([counts], pa.binary())})

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(SLICE, np.int64))
        for b in batches:
            for k, counts in zip(*b.columns, strict=True):
                raw = zstandard.decompress(counts.as_py())
                sums[k.as_py()] += np.frombuffer(raw, f"u{len(raw) // SLICE}")
        buckets = np.concatenate([np.empty(0, np.int64), *(k * SLICE + np.flatnonzero(v >= least) for k, v in sums.items())])
        yield pa.RecordBatch.from_arrays([pa.array(buckets)], ["bucket"])

    found = np.zeros(1 << BUCKET_BITS, bool)
    slices = docs.select("text").mapInArrow(counted, "slice int, counts binary").repartition("slice")
    found[slices.mapInArrow(full, "bucket long").toArrow()["bucket"].to_numpy()] = True
    return found


def _described(docs: DataFrame, n: int) -> DataFrame:
    """Two kinds of rows for ``docs`` (doc_id, text): doc_id with the ``size`` of its set, two hashes of it and
    its profile, and each ``ngram`` that may be widespread with its number of ``holders`` in a lot of documents."""
    types = {"doc_id": pa.int64(), "size": pa.int64(), "one": pa.int64(), "two": pa.int64(), "profile": pa.binary(), "ngram": pa.int64(), "holders": pa.int64()}
    full = np.packbits(_full_buckets(docs, n))

    def rows(**columns: np.ndarray | list[bytes]) -> pa.RecordBatch:
        length = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([pa.array(columns[c], t) if c in columns else pa.nulls(length, t) for c, t in types.items()], list(types))

    def counted(lot: list[np.ndarray]) -> pa.RecordBatch:
        ngram, holders = np.unique(np.concatenate([np.empty(0, np.uint64), *lot]), return_counts=True)
        return rows(ngram=ngram.view(np.int64), holders=holders)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        may_be_common = np.unpackbits(full).view(bool)
        lot, held = [], 0
        for b in batches:
            size, profiles = np.zeros(len(b), np.int64), []
            one, two = np.zeros((2, len(b)), np.uint64)
            for i, s in enumerate(ngram_sets(b.column(1), n)):
                size[i], one[i], two[i] = len(s), mixed(s).sum(dtype=np.uint64), mixed(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)
                profiles.append(_profile(s))
                lot.append(s[may_be_common[_bucket(s)]])
                held += len(lot[-1])
                if held > LOT_NGRAMS:
                    yield counted(lot)
                    lot, held = [], 0
            yield rows(doc_id=b.column(0), size=size, one=one.view(np.int64), two=two.view(np.int64), profile=profiles)
        yield counted(lot)

    return docs.select("doc_id", "text").mapInArrow(described, "doc_id long, size long, one long, two long, profile binary, ngram long, holders long")


def common_ngrams(rows: DataFrame) -> np.ndarray:
    """Sorted hashes of the widespread n-grams, from the rows of ``_described``. There are at most COMMON_OF / COMMON_IN times
    as many as a document has on average."""
    least = _least(rows.filter("size is not null").count())
    counts = rows.filter("ngram is not null").groupBy("ngram").agg(F.sum("holders").alias("n"))
    return np.sort(counts.filter(F.col("n") >= least).select("ngram").toArrow()["ngram"].to_numpy().view(np.uint64))


def _parts(docs: DataFrame, n: int, percent: int, common: np.ndarray) -> DataFrame:
    """(part, a): the signatures of every document's set. Of equal sets at hand the one with the smallest id is enough."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            part = np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(part), pa.array(np.repeat(np.array(holders, np.int64), [len(f) for f in found]))], ["part", "a"])

        for b in batches:
            found, holders, held, least = [], [], 0, {}
            for doc_id, s in zip(b.column(0).to_pylist(), ngram_sets(b.column(1), n), strict=True):
                key = len(s), int(mixed(s).sum(dtype=np.uint64))
                if least.get(key, doc_id + 1) <= doc_id:
                    continue
                least[key] = doc_id
                found.append(signatures(s, percent, common))
                holders.append(doc_id)
                held += len(found[-1])
                if held > HELD_PARTS:
                    yield rows()
                    found, holders, held = [], [], 0
            yield rows()

    return docs.select("doc_id", "text").mapInArrow(signed, "part long, a long")


def near_profiles(sizes: list[int], profiles: list[bytes], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs that connect all sets whose profiles don't rule out a link."""
    size, root = np.array(sizes), np.arange(len(sizes))
    length = np.array([len(p) for p in profiles])
    for width in np.unique(length).tolist():
        # profiles that are longer yet belong to sets too large for a link
        own, longer = np.flatnonzero(length == width), np.flatnonzero((length > width) & (length * percent <= 200 * width))
        at = np.concatenate([own, longer])
        counts = np.stack([np.frombuffer(profiles[i], np.uint8).reshape(width, -1).sum(axis=1, dtype=np.int16) for i in at])
        for k, i in enumerate(own.tolist()):
            rest = np.flatnonzero(root[at[k + 1 :]] != root[i]) + k + 1
            for first in range(0, len(rest), 4096):
                some = rest[first : first + 4096]
                differ = np.abs(counts[some] - counts[k]).sum(axis=1, dtype=np.int64)
                for j in at[some[(100 + percent) * differ <= (100 - percent) * (size[i] + size[at[some]])]].tolist():
                    if root[i] != root[j]:
                        root[root == root[j]] = root[i]
                        yield i, j


def _set_bytes(text: Column, n: int) -> Column:
    """A text's set as bytes, 8 for each n-gram."""

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        return pa.array((s.tobytes() for s in ngram_sets(texts, n)), pa.binary())

    return encoded(text)


def links_in_block(sets: list[np.ndarray], percent: int, sides: list[int], every: bool = False) -> Iterator[tuple[int, int, bool]]:
    """Links of ``sets``, and whether each connects two that no chain of earlier links does. Unless ``every``
    link is asked for, only those that connect are found, and sets that are connected already aren't
    compared. Sets on the same side are only compared if all are on one side."""
    n = len(sets)
    order = sorted(range(n), key=lambda i: (sides[i], sets[i][:2].tolist()))
    sets, sides = [sets[i] for i in order], np.array(sides)[order]
    apart = sides[0] != sides[-1]
    size = np.array([len(s) for s in sets])
    begins = np.concatenate([[0], np.cumsum(size)])
    token, where, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = holders[where] > 1  # an n-gram of one set only is no overlap
    number = (np.cumsum(holders > 1) - 1)[where]
    owner = np.repeat(np.arange(n), size)[shared]
    number = number[shared]
    at = np.searchsorted(owner, np.arange(n + 1))
    matrix = np.zeros((int((holders > 1).sum()), (n - 1) // GROUP + 1), bool)
    matrix[number, owner // GROUP] = True
    root = np.arange(n)
    for i in range(n):
        own = number[at[i] : at[i + 1]]
        bound = matrix[own].sum(axis=0)
        held = np.zeros(len(matrix), bool)
        held[own] = True
        for g in np.flatnonzero(100 * bound >= percent * size[i]).tolist():
            first, last = max(g * GROUP, i + 1), min(n, (g + 1) * GROUP)
            if first >= last or (not every and (root[first:last] == root[i]).all()):
                continue
            both = np.diff(np.concatenate([[0], np.cumsum(held[number[at[first] : at[last]]])])[at[first : last + 1] - at[first]])
            linked = 100 * both >= percent * (size[i] + size[first:last] - both)
            if apart:
                linked &= sides[first:last] != sides[i]
            for j in (np.flatnonzero(linked) + first).tolist():
                if connects := bool(root[i] != root[j]):
                    root[root == root[j]] = root[i]
                if connects or every:
                    yield order[i], order[j], connects


def _blocks(found: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """(node, component): sets chained by equal parts, if their profiles allow a link. ``found`` has the rows of ``_parts``,
    ``profiles`` node, size and profile.

    All holders of a part meet at its smallest holder, so each set goes there once, however many parts they share."""
    part = Window.partitionBy("part")
    met = found.select("a", F.min("a").over(part).alias("b"), F.max("a").over(part).alias("last")).filter("b != last").select("a", "b").distinct()

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns), strict=True) for b in batches)
        pairs: list[tuple[int, int]] = []
        for _, group in groupby(rows, key=lambda r: r[0]):
            _, nodes, sizes, held = zip(*group, strict=True)
            pairs.extend((nodes[i], nodes[j]) for i, j in near_profiles(sizes, held, percent))
            if len(pairs) > 10_000:
                yield batch(pairs)
                pairs = []
        yield batch(pairs)

    def batch(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

    met = met.join(profiles.withColumnRenamed("node", "a"), "a").select("b", "a", "size", "profile")
    return connected_components(met.repartition("b").sortWithinPartitions("b").mapInArrow(near, "a long, b long"))


def _links(members: DataFrame, percent: int, every: bool, partners: bool) -> DataFrame:
    """(node, hooks, linked, n_links): for sets with links, the sets that suffice to connect the linked sets of each
    block, with ``every`` the number of copies of all sets linked with this one, and with ``partners`` these sets. A set has
    a row from each task that found any. A group of near copies has many more links than sets, so links are lists and not rows.
    ``members`` has node, block, copies and ngrams (bytes)."""
    totals = members.groupBy("block").agg(F.count(F.lit(1)).alias("sets"), F.sum(F.length("ngrams") / 8).alias("n"))
    sides = F.ceil(F.greatest(F.col("sets") / TASK_SETS, F.col("n") / TASK_NGRAMS)).cast("int")
    members = members.join(totals.select("block", sides.alias("sides")), "block").withColumn("side", F.pmod(F.xxhash64("node"), "sides").cast("int"))
    cells = F.transform(F.sequence(F.lit(0), F.col("sides") - 1), lambda x: F.struct(F.least("side", x).alias("i"), F.greatest("side", x).alias("j")))
    placed = members.withColumn("cell", F.explode(cells)).select("block", "cell.i", "cell.j", "node", "side", "copies", "ngrams")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns), strict=True) for b in batches)
        for _, cell in groupby(rows, key=lambda r: r[:3]):
            _, _, _, nodes, side, copies, ngrams = zip(*dict.fromkeys(cell), strict=True)  # rows can repeat
            if len(nodes) < 2:
                continue
            node, weight = np.array(nodes), np.array(copies)
            hooks: list[list[int]] = [[] for _ in nodes]
            both = np.zeros((len(nodes), len(nodes)) if every else (0, 0), bool)
            for i, j, connects in links_in_block([np.frombuffer(s, np.uint64) for s in ngrams], percent, list(side), every):
                if connects:
                    hooks[i].append(nodes[j])
                if every and nodes[i] != nodes[j]:
                    both[i, j] = both[j, i] = True
            for i in range(len(nodes)):
                if hooks[i] or (every and both[i].any()):
                    found = both[i] if every else np.zeros(len(nodes), bool)
                    columns = [[nodes[i]], [hooks[i]], [np.sort(node[found]) if partners else []], [int(weight[found].sum())]]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["node", "hooks", "linked", "n_links"])

    types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64()]
    return placed.repartition("block", "i", "j").sortWithinPartitions("block", "i", "j").mapInArrow(
        linked, "node long, hooks array<long>, linked array<long>, n_links long")


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80, links: bool = False, partners: bool = False) -> DataFrame:
    """(doc_id, n_ngrams, component_id) for ``docs`` (doc_id: long, text): the size of each document's set of word
    n-grams, and the smallest id that links lead to. Two documents are linked if their common
    n-grams are at least ``percent`` of all n-grams of both. Rows without an id are left out; rows that repeat an
    id and text give equal rows.

    With ``links`` every link is found, and there are two more columns: n_links, the number of other documents that
    a document is linked with, and class_id, the smallest id with the same set. ``partners`` adds linked: where doc_id is
    class_id, the class_id of every other class linked with this one. So two documents are linked if they share a class or
    their classes are linked. These lists grow with the square of a group of different near copies."""
    links = links or partners
    docs = docs.filter("doc_id is not null").select("doc_id", "text")
    path = new_store_path(docs.sparkSession, "described-sets")
    rows = stored(_described(docs, n), path)
    sets = cut_lineage(rows.filter("size is not null").select("doc_id", "size", "one", "two"), "ngram-sets")
    profiles = rows.filter("size > 0").groupBy("one", "two").agg(F.min("doc_id").alias("node"), F.first("size").alias("size"), F.first("profile").alias("profile"))
    found = _parts(docs, n, percent, common_ngrams(rows))
    blocks = _blocks(found, profiles.select("node", "size", "profile"), percent).select(F.col("node").alias("doc_id"), F.col("component").alias("block"))
    drop_made(docs.sparkSession, path)  # the sets and the components are tables of their own
    held = sets.filter("size > 0").groupBy("one", "two").agg(F.min("doc_id").alias("node"), (F.count_distinct("doc_id") if links else F.lit(1).cast("long")).alias("copies"))
    # of documents with one set, the first stands for all
    blocks = blocks.join(held.select(F.col("node").alias("doc_id"), "copies"), "doc_id")
    members = docs.join(blocks, "doc_id").select(F.col("doc_id").alias("node"), "block", "copies", _set_bytes(F.col("text"), n).alias("ngrams"))
    path = new_store_path(docs.sparkSession, "block-members")
    found = cut_lineage(_links(stored(members, path), percent, links, partners), "similar-links")
    drop_made(docs.sparkSession, path)  # whole sets take more room than all else here
    components = connected_components(found.select(F.col("node").alias("a"), F.explode("hooks").alias("b")))
    class_ids = held.join(components, "node", "left").withColumn("component_id", F.coalesce("component", "node"))
    more = []
    if links:
        sums = found.groupBy("node").agg(F.sum("n_links").alias("n"), F.array_sort(F.flatten(F.collect_list("linked"))).alias("linked"))
        class_ids = class_ids.join(sums, "node", "left").withColumn("n_links", F.col("copies") - 1 + F.coalesce("n", F.lit(0)))
        class_id = F.coalesce("node", "doc_id")
        more = [F.coalesce("n_links", F.lit(0)).alias("n_links"), class_id.alias("class_id")]
    if partners:
        none = F.array().cast("array<long>")
        more.append(F.when(F.col("doc_id") == class_id, F.coalesce("linked", none)).alias("linked"))
    return sets.select("doc_id", "size", "one", "two").join(class_ids, ["one", "two"], "left").select(
        "doc_id", F.col("size").alias("n_ngrams"), F.coalesce("component_id", "doc_id").alias("component_id"), *more)
