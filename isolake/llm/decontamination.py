"""Passages of benchmark items in training documents: found, counted and removed.

Every run of ``size`` words of an item is a window; an item with fewer words, but not none, is one window.
The distinct windows are a hash set that Spark broadcasts, and so are their seeds: runs of about half a
window. Documents are scanned where they lie. Only one seed in every half window is looked up; where one is
known, the windows around it are compared word by word. Only hits are shuffled. A set above SET_BYTES is
broadcast in slices, one after the other.

Words are runs of letters and digits, with A-Z in lower case; characters beyond ASCII are letters. Null
and empty texts have no words and no hits. Rows may repeat: each gives a row. Rows of one id with
different texts are judged apart. Long texts are scanned in pieces of PIECE words. Without items, or with
empty ones, nothing is hit. Other columns, whatever their names, are left alone.

All of it is built-in SQL functions; no Python runs in the tasks.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isolake.sinks.stores import cut_lineage

#: Characters that separate words, once A-Z are in lower case.
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
#: The same characters in a text as it is, where A-Z are letters.
CASED_GAPS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
#: Words of a text scanned as one piece.
PIECE = 2_000
#: Largest slice of the window set that is broadcast, as bytes in memory.
SET_BYTES = 200_000_000


def words(text: Column) -> Column:
    """The words of a text in order."""
    lower = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lower, f"{GAPS}+"), "")


def _stride(n: int) -> int:
    """Seeds for windows of ``n`` words begin at every so many words of a document. A seed has n + 1 - stride words,
    so every window holds one whole."""
    return (n + 1) // 2


def _run(found: Column | str, first: Column, n: Column | int) -> Column:
    """The ``n`` words from place ``first`` on, as one text."""
    return F.array_join(F.slice(found, first + 1, n), " ")


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """(item_id, size, window): the distinct windows of all items."""
    found = items.select("item_id", words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    n = F.least(F.size("words"), F.lit(size))
    windows = F.transform(F.sequence(F.lit(0), F.size("words") - n), lambda i: _run("words", i, n))
    return found.select("item_id", n.alias("size"), F.explode(windows).alias("window")).distinct()


def _item_seeds(windows: DataFrame, sizes: list[int]) -> DataFrame:
    """(size, seed): the runs of words in which a document can first agree with a window."""
    found = F.split("window", " ")
    seeds = [F.when(F.col("size") == n, F.transform(F.sequence(F.lit(0), F.lit(_stride(n) - 1)), lambda i: _run(found, i, n + 1 - _stride(n)))) for n in sizes]
    return windows.select("size", F.explode(F.coalesce(*seeds, F.array(F.lit("")))).alias("seed")).distinct()


def _doc_seeds(docs: DataFrame, sizes: list[int]) -> DataFrame:
    """(doc_id, text_key, n_words, at, size, seed, near): the documents' seeds, with the words of all windows
    around each, which begin at place ``at``. Each document also has an empty seed, so that it stays without a hit."""
    found = docs.select("doc_id", F.xxhash64("text").alias("text_key"), words(F.col("text")).alias("words")).withColumn("n_words", F.size("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(PIECE))
    pieces = F.transform(starts, lambda i: F.struct(i.alias("first"), F.slice("words", i + 1, PIECE + 2 * max(sizes, default=1)).alias("words")))
    cut = found.select("doc_id", "text_key", "n_words", F.explode(pieces).alias("piece"))
    first, held = F.col("piece.first"), F.col("piece.words")

    def seed(at: Column, n: int, text: Column, near: Column) -> Column:
        return F.struct(at.alias("at"), F.lit(n).alias("size"), text.alias("seed"), near.alias("near"))

    empty = F.array(seed(F.lit(0), 0, F.lit(""), F.array().cast("array<string>")))
    lists = [F.when(first == 0, empty)]
    for n in sizes:
        back, length = _stride(n) - 1, n + 1 - _stride(n)

        def around(i: Column) -> Column:
            start = F.greatest(i - back, F.lit(0))
            return seed(first + start, n, _run(held, i, length), F.slice(held, start + 1, i - start + n))

        lists.append(F.when(F.size(held) >= n, F.transform(F.sequence(F.lit(0), F.size(held) - length, F.lit(_stride(n))), around)))
    return cut.select("doc_id", "text_key", "n_words", F.inline(F.concat(*[F.coalesce(x, F.slice(empty, 1, 0)) for x in lists])))


def _windows_near(seeds: DataFrame) -> DataFrame:
    """(doc_id, text_key, n_words, at, size, window): all windows in the words around seeds."""
    place = F.sequence(F.lit(0), F.size("near") - F.col("size"))
    windows = F.transform(place, lambda i: F.struct((F.col("at") + i).alias("at"), "size", _run("near", i, F.col("size")).alias("window")))
    return seeds.filter(F.size("near") >= F.col("size")).select("doc_id", "text_key", "n_words", F.inline(windows))


def _with_spans(found: DataFrame) -> DataFrame:
    """``found`` with its sorted ``hits`` (at, size) joined into ``spans`` (start, end) of word places, end exclusive."""

    def new_places(hit: Column, i: Column) -> Column:
        """The places of a run that the one before it doesn't hold."""
        before, end = F.get("hits", i - 1), hit["at"] + hit["size"]
        start = F.greatest(hit["at"], F.coalesce(before["at"] + before["size"], F.lit(0)))
        return F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array().cast("array<int>"))

    found = found.withColumn("places", F.array_sort(F.array_distinct(F.flatten(F.transform("hits", new_places)))))
    starts = F.filter("places", lambda p, i: ~F.get("places", i - 1).eqNullSafe(p - 1))
    ends = F.transform(F.filter("places", lambda p, i: ~F.get("places", i + 1).eqNullSafe(p + 1)), lambda p: p + 1)
    return found.withColumn("spans", F.arrays_zip(starts.alias("start"), ends.alias("end"))).drop("hits", "places")


def benchmark_spans(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """(doc_id, text_key, n_words, spans, items): for each row of ``docs`` (doc_id, text) its number of words, the spans
    of word places that lie in a window of ``items`` (item_id, text), and the ids of the items with such windows, sorted.
    ``text_key`` is the text's xxhash64."""
    keys = ["doc_id", "text_key", "n_words"]
    per_item = cut_lineage(item_windows(items, size), "benchmark-windows")
    # neighbouring windows mostly belong to the same items, so hits carry the number of that group of items
    groups = per_item.groupBy("size", "window").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    groups = cut_lineage(groups.withColumn("group", F.md5(F.to_json(F.struct("items")))), "benchmark-window-set")
    total = groups.agg(F.coalesce(F.sum(F.octet_length("window") + 120), F.lit(0)).alias("bytes"), F.collect_set("size").alias("sizes")).first()
    slices, sizes = total["bytes"] // SET_BYTES + 1, sorted(total["sizes"])
    seeds = _doc_seeds(docs.select("doc_id", "text"), sizes)
    empty = docs.sparkSession.range(1).select(F.lit(0).alias("size"), F.lit("").alias("window"), F.lit(None).cast("string").alias("group"))
    hits = None
    for k in range(slices):
        part = groups.filter(F.pmod(F.xxhash64("window"), F.lit(slices)) == k).select("size", "window", "group")
        part = part.unionByName(empty) if k == 0 else part
        near = _windows_near(seeds.join(F.broadcast(_item_seeds(part, sizes)), ["size", "seed"]))
        found = near.join(F.broadcast(part), ["size", "window"]).select(*keys, "at", "size", "group")
        hits = found if hits is None else hits.unionByName(found)
    hit = F.when(F.col("size") > 0, F.struct("at", "size"))
    per_doc = hits.groupBy(*keys).agg(F.count_if(F.col("size") == 0).alias("rows"), F.array_sort(F.collect_set(hit)).alias("hits"), F.collect_set("group").alias("groups"))
    named = groups.groupBy("group").agg(F.first("items").alias("items"))
    listed = _with_spans(per_doc).select(*keys, "rows", "spans", F.explode_outer("groups").alias("group")).join(named, "group", "left")
    out = listed.groupBy(*keys).agg(F.first("rows").alias("rows"), F.first("spans").alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return out.select(*keys, "spans", "items", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))).alias("row")).drop("row")


def words_hit(spans: Column) -> Column:
    """Number of words inside spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def without_benchmark(docs: DataFrame, items: DataFrame, size: int = 10, max_share: float = 0.5) -> DataFrame:
    """``docs`` (doc_id, text and any others) without passages of ``items``: the words of a span go, with what separates
    each from the word before it. A document of which more than ``max_share`` of the words are hit goes as a whole."""
    spans = benchmark_spans(docs, items, size).filter(F.size("spans") > 0).distinct().select(
        F.struct("doc_id", "text_key").alias("key"), "n_words", "spans")
    held = docs.select(F.struct("*").alias("doc"), F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("key"))
    both = held.join(spans, "key", "left").filter(F.col("spans").isNull() | (words_hit(F.col("spans")) <= max_share * F.col("n_words")))
    pieces = F.regexp_extract_all("doc.text", F.lit(f"[{CASED_GAPS}]*[^{CASED_GAPS}]+"), F.lit(0))
    kept = F.filter(pieces, lambda piece, i: ~F.exists("spans", lambda s: (s["start"] <= i) & (i < s["end"])))
    tail = F.regexp_extract("doc.text", f"[{CASED_GAPS}]*$", 0)
    text = F.when(F.col("spans").isNull(), F.col("doc.text")).otherwise(F.concat(F.array_join(kept, ""), tail))
    return both.select("doc", text.alias("left")).select(*[F.col("left" if c == "text" else f"doc.`{c}`").alias(c) for c in docs.columns])
