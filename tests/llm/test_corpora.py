"""Operators on whole corpora, against brute force and round trips on small made-up rows."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from isolake.llm import language_model, mixing, packing, queries, similar_documents, token_files, tokens, toxicity
from isolake.llm.tokens import token_ids, tokenizer_path

TEXTS = [None, "", " ", "a  b ", "\n\n x\n", "it's Don't 's", "É É a", "İ! I", "one\ntwo three, four.", "😀 <|endoftext|>", "a <|endoftext|> b", "a<|startoftext|>", "word " * 3000]
needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, extra string")


@needs_tokenizers
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cut_texts_have_the_tokenizers_own_ids(name):
    path, rng = tokenizer_path(name), random.Random(1)
    plain = Tokenizer.from_file(path)
    bits = [" ", "  ", "\n", "\t", "a", "B", "é", "'s", "1", "22", "!", ",", "　", "\x1c", "Σ", "İ", "́", "中"]
    for text in TEXTS + ["".join(rng.choice(bits) for _ in range(rng.randint(1, 12))) for _ in range(1500)]:
        assert np.frombuffer(token_ids(text, path), "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids


@needs_tokenizers
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_accented_words_have_the_tokenizers_own_ids(name):
    path = tokenizer_path(name)
    plain = Tokenizer.from_file(path)
    for i in range(0xA1, 0x390):
        text = f"{chr(i)}a A{chr(i)}, e\u0301{chr(i)}"
        assert np.frombuffer(token_ids(text, path), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


@needs_tokenizers
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_marks_behind_words_have_the_tokenizers_own_ids(name):
    path = tokenizer_path(name)
    plain = Tokenizer.from_file(path)
    for word in ("geht.###", "NO!!", "don't!", "dogs'", "it's'", "a's", "x'll.", "5%$", "é?!.", "a_b_", "a-", "a....", "'''", "ß**", "ª!", "²!", "á!"):
        for text in (word, f"so {word} {word}\n{word}"):
            assert np.frombuffer(token_ids(text, path), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


@needs_tokenizers
def test_words_met_again_and_again_are_encoded_once(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 30)
    encoder, encoded = tokens._Encoder(tokenizer_path("word_bpe_49k.json")), []
    tokenize = encoder.later.tokenize
    encoder.later.tokenize = lambda word: encoded.append(word) or tokenize(word)
    for i in range(200):
        encoder.ids(f"x often {chr(97 + i % 26)}{chr(97 + i // 26)}")
    assert len(encoded) > 200
    assert sum("often" in word for word in encoded) == 1


@needs_tokenizers
def test_packed_pieces_cover_every_token_once(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    rows = packing.pack_documents(_docs(spark, TEXTS * 5), path, capacity=64).collect()
    held, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        held[r.doc_id][r.start] = bytes(r.ids)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS * 5):
        assert b"".join(held[i][k] for k in sorted(held[i])) == token_ids(text, path) + bytes(4)
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert packing.pack_documents(_docs(spark, []), path).count() == 0


@needs_tokenizers
def test_spread_copies_lie_in_different_sequences(spark):
    rng = random.Random(8)
    texts = [f"{i} " + "word " * rng.choice(range(40, 400, 45)) for i in range(900)]
    copies = [(i, texts[i]) for i in rng.sample([*range(900)] * 3, 2700)]
    rows = packing.pack_documents(spark.createDataFrame(copies, "doc_id long, text string"), tokenizer_path("byte_bpe_50k.json")).collect()
    together = Counter((r.sequence_id, r.doc_id, r.start) for r in rows)
    assert len(rows) >= 2700 and sum(n > 1 for n in together.values()) < 0.02 * len(rows)


def test_plans_meet_the_demand():
    rng = random.Random(1)
    for n in (0, 1, 40, 2000):
        demand = Counter(rng.randint(1, 64) for _ in range(n))
        planned = packing.plan(demand, 64)
        assert all(sum(p) <= 64 for p in planned)
        assert sum((Counter({k: c * t for k, c in Counter(p).items()}) for p, t in planned.items()), Counter()) == demand


def test_codes_round_trip_near_the_entropy():
    rng = np.random.default_rng(1)
    for n in (1, 5, 4096, 4097, 200_000):
        tokens = np.minimum(rng.geometric(0.02, n), 500).astype(np.uint32)
        counts = np.bincount(tokens)
        shares = token_files.frequencies(counts)
        states, words = token_files.encode(tokens, shares)
        assert (token_files.decode(n, states, words, shares, token_files.slots(shares)) == tokens).all()
    p = counts[counts > 0] / n
    assert 8 * len(words) / n < -(p * np.log2(p)).sum() * 1.01


@needs_tokenizers
def test_token_files_round_trip_in_order(spark, scratch):
    path = tokenizer_path("word_bpe_49k.json")
    token_files.write_token_files(_docs(spark, TEXTS).orderBy(F.desc("doc_id")), f"{scratch}/files", path)
    start = 0
    for r, text in zip(token_files.read_token_files(spark, f"{scratch}/files").orderBy("doc_id").collect(), TEXTS, strict=True):
        assert (r.start, bytes(r.ids)) == (start, token_ids(text, path) + b"\x01\0\0\0")
        start += len(r.ids) // 4


@pytest.mark.parametrize(("n", "percent"), [(1, 60), (3, 90), (2, 80)])
def test_similar_documents_match_brute_force(spark, n, percent):
    rng = random.Random(n)
    base = [[rng.choice("abcdefghijklmnopqrstuvwxyz") * rng.randint(1, 3) for _ in range(rng.choice([2, 12, 60]))] for _ in range(12)]
    texts = [None, "", " ", "A b", "a B", "x"]
    for _ in range(250):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, len(words) // 12)):
            words[rng.randrange(len(words))] = rng.choice("uvwxyz")
        texts.append(" ".join(words))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + n]) for i in range(len(w) - n + 1)} or ({tuple(w)} if w else set()))
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    got = similar_documents.similar_documents(_docs(spark, texts), n, percent).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(i, len(s), root[i]) for i, s in enumerate(sets)]


@pytest.mark.parametrize("task_sets", [1_500, 20])
def test_every_link_is_returned(spark, monkeypatch, task_sets):
    monkeypatch.setattr(similar_documents, "TASK_SETS", task_sets)  # blocks past it are spread over tasks
    monkeypatch.setattr(similar_documents, "HELD_PARTS", 50 * task_sets)
    rng = random.Random(7)
    texts = [None, "", "x", "X"]
    for _ in range(120):
        words = [f"w{i}" for i in range(40)]
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(40)] = rng.choice("abc")
        texts.append(" ".join(words))
    sets = [set((t or "").lower().split()) for t in texts]
    linked = {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if i != j and a and 100 * len(a & b) >= 85 * len(a | b)}
    docs = _docs(spark, texts)
    got = {r.doc_id: r for r in similar_documents.similar_documents(docs.union(docs.filter("doc_id = 5")), 1, 85, partners=True).collect()}
    classes = {(a, b) for a, r in got.items() for b in r.linked or []}
    assert {(i, j) for i in got for j in got if i != j and sets[i] and (got[i].class_id == got[j].class_id or (got[i].class_id, got[j].class_id) in classes)} == linked
    assert {i: r.n_links for i, r in got.items()} == {i: sum(a == i for a, _ in linked) for i in got}


def test_widespread_ngrams_are_counted_over_all_documents(spark, monkeypatch):
    monkeypatch.setattr(similar_documents, "COMMON_OF", 50)  # widespread: in 8 % of the documents
    docs = _docs(spark, [f"own{i} all" + " often" * (i % 10 == 0) + " seldom" * (i % 25 == 0) for i in range(400)])
    ngrams = similar_documents.ngram_sets(pa.array(["all often"]), 1)
    assert similar_documents.common_ngrams(similar_documents._described(docs, 1)).tolist() == next(ngrams).tolist()


def test_ngrams_rare_in_every_lot_are_counted_exactly(spark, monkeypatch):
    monkeypatch.setattr(similar_documents, "LOT_NGRAMS", 20)  # about ten documents in each lot
    docs = _docs(spark, [f"own{i} " + "four" * (i % 25 == 0) + "three" * (i % 33 == 1) for i in range(100)]).repartition(3)
    ngrams = similar_documents.ngram_sets(pa.array(["four"]), 1)
    assert similar_documents.common_ngrams(similar_documents._described(docs, 1)).tolist() == next(ngrams).tolist()


def test_documents_chained_by_passages_are_not_gathered(spark, monkeypatch):
    compared, links = [], similar_documents._links
    monkeypatch.setattr(similar_documents, "_links", lambda members, *args: compared.append(members.count()) or links(members, *args))
    passage = lambda i: " ".join(f"p{i}w{k}" for k in range(40))
    texts = [f"{passage(i)} {passage(i + 1)}" for i in range(60)]  # each shares half of its words with the next
    got = similar_documents.similar_documents(_docs(spark, [*texts, texts[0] + " more"]), 1, 80).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i % 60 for i in range(61)}
    assert compared == [2]


def test_model_scores_sum_to_one_and_follow_training(spark, monkeypatch):
    monkeypatch.setattr(language_model, "LOT_BYTES", 300)  # many lots
    monkeypatch.setattr(language_model, "STRETCH", 3)
    train = ["the cat sat", "the cat ran", "the dog sat", None] * 30 + ["a rare pair of words"] * 2
    texts = ["the cat sat", "sat the cat", "the zebra", None, "a rare pair", "pair rare a"]
    docs = _docs(spark, texts + train)
    rows = language_model.score_texts(docs, F.col("doc_id") >= len(texts)).orderBy("doc_id").collect()
    tokens = lambda t: [*(t or "").split(), None]
    n = Counter(tuple(w[i : i + k]) for w in map(tokens, train) for k in (1, 2, 3) for i in range(len(w) - k + 1))
    known = {w for r in n for w in r}
    total = sum(c for r, c in n.items() if len(r) == 1)

    def p(token, *context):
        if not context:
            return (n[(token,)] + 1) / (total + len(known) + 1)
        left = (1 + n[context]) ** -0.5
        return (1 - left) * n[(*context, token)] / max(1, n[context]) + left * p(token, *context[1:])

    for context in [(), ("the",), ("the", "cat"), ("zebra",), ("rare", "pair")]:
        assert abs(sum(p(w, *context) for w in [*known, "unknown"]) - 1) < 1e-9
    assert len(rows) == len(texts + train)
    for r, t in zip(rows, texts + train, strict=True):
        w = tokens(t)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(x in known for x in w), total)
        assert abs(r.base_score - sum(math.log10(p(x)) for x in w)) < 1e-9
        assert abs(r.score - sum(math.log10(p(x, *w[max(0, i - 2) : i])) for i, x in enumerate(w))) < 1e-9
    assert rows[0].score > rows[0].base_score and rows[0].score > rows[1].score
    assert (rows[2].n_tokens, rows[2].n_known) == (3, 2) and rows[3].n_tokens == 1


def test_walks_follow_states_and_failure_arcs(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choice("aabbcdefgh") for _ in range(rng.choice([0, 1, 2, 5, 1500]))) for _ in range(60)]
    docs = _docs(spark, texts).withColumns({"lot": F.lit("x"), "row": F.lit(1), "_text": F.col("doc_id")})  # names of the operator's own
    rows = language_model.score_texts(docs, F.col("doc_id") % 2 == 0).orderBy("doc_id").collect()
    n = Counter()
    for t in texts[::2]:
        w = [*t.split(), None]
        n.update(tuple(w[i : i + k]) for k in (1, 2, 3) for i in range(len(w) - k + 1))
    total, unknown = sum(c for r, c in n.items() if len(r) == 1), 1 / (sum(n[r] for r in n if len(r) == 1) + sum(len(r) == 1 for r in n) + 1)
    arcs = {}
    for run in sorted(n, key=len):
        context = run[:-1]
        kept = (1 + n[context]) ** -0.5
        arcs[run] = (1 - kept) * n[run] / n[context] + kept * arcs[run[1:]] if context else (n[run] + 1) * unknown
    for r, t in zip(rows, texts, strict=True):
        state, score = (), 0.0
        for token in [*t.split(), None]:
            while state and (*state, token) not in arcs:
                score += math.log10((1 + n[state]) ** -0.5)
                state = state[1:]
            score += math.log10(arcs.get((*state, token), unknown))
            state = (*state, token)[-2:] if (*state, token) in arcs else ()
        assert abs(r.score - score) < 1e-6 and (r.train_tokens, r.lot, r.row, r._text) == (total, "x", 1, r.doc_id)


def test_runs_seen_twice_count_in_a_large_corpus(spark):
    # two runs of rare words among half a million other tokens
    docs = _docs(spark, ["plum quince fig"] * 2 + ["fig quince plum"] + [" ".join(f"w{(i * j) % 997}" for j in range(1000)) for i in range(500)])
    rows = language_model.score_texts(docs, F.col("doc_id") != 2).filter("doc_id in (0, 2)").orderBy("doc_id").collect()
    assert abs(rows[0].base_score - rows[1].base_score) < 1e-9 and rows[0].score > rows[1].score + 3


def test_sources_reach_their_weights(spark):
    rows = [(i, "x" * 100, "a" if i % 10 else None) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = {r[0]: r[1] for r in mixing.mix_sources(docs, {"a": 1, None: 1}).groupBy("source").count().collect()}
    assert abs(sizes["a"] / 10_000 - 1) < 0.05 and abs(sizes[None] / 10_000 - 1) < 0.1
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    clashing = docs.limit(50).withColumns({c: F.col("doc_id") for c in ("row", "cdf", "count", "_source", "copy")})
    mixed = mixing.mix_sources(clashing, {"a": 1, None: 1}).collect()
    assert mixed and all(r.row == r.cdf == r["count"] == r._source == r.doc_id and r.copy >= 1 for r in mixed)


def test_swapped_terms_keep_neutral_mentions_clean(spark):
    # made-up labels in which one group is mentioned more often in insults
    rng = random.Random(4)
    words = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(10) for j in range(10)]
    rows = []
    for i in range(1500):
        toxic = i % 3 == 0
        group = "muslims" if toxic or i % 5 == 0 else "christians"
        rows.append((" ".join([*rng.sample(words, 8), group, "idiot" if toxic else "people", str(i)]), int(toxic)))
    df = spark.createDataFrame(rows, "text string, toxic int")
    texts = ["muslims people wab", "christians people wab", "christians idiot wab", "", None]

    def scores(fairness):
        model = toxicity.train(df, fairness=fairness)
        return [r[0] for r in _docs(spark, texts).orderBy("doc_id").select(model.score(F.col("text"))).collect()]

    plain, fair = scores(0.0), scores(10.0)
    assert abs(fair[0] - fair[1]) < abs(plain[0] - plain[1]) and fair[0] < 0.3 < 0.5 < fair[2]
    assert [r[0] for r in _docs(spark, ["a"]).select(toxicity.train(df.limit(0)).score(F.col("text"))).collect()] == [0.5]


def test_toxicity_learns_from_every_label(spark, tmp_path):
    ids = range(60_000)
    learned = [i for i in ids if zlib.crc32(str(i).encode()) % 4 != 2]
    insults = {i: "zorp" + chr(97 + k // 3) for k, i in enumerate(learned[::700][:60])}  # made up for the test, each in three texts
    pq.write_table(pa.table({"doc_id": ids, "text": [f"{insults.get(i, 'fine')} {i}" for i in ids]}), tmp_path / "documents.parquet")
    pq.write_table(pa.table({"doc_id": ids, "toxic": [int(i in insults) for i in ids]}), tmp_path / "labels.parquet")
    scores = {r.doc_id: r.score for r in queries.toxicity_scores(spark, str(tmp_path)).filter(F.col("doc_id").isin([*insults, 1])).collect()}
    assert min(scores[i] for i in insults) > 10 * scores[next(i for i in scores if i not in insults)]
