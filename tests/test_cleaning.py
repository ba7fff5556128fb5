"""Read cleaning against a plain search, on made-up reads and screen sequences."""

import random
import re

from isolake.operators import cleaning

READS = "sample string, run_name string, idx long, mate int, seq string, qual string"


def _upper(s):
    return re.sub("[^ACGT]", "N", s.upper())


def _other_strand(s):
    return s.translate(str.maketrans("ACGTacgt", "TGCAtgca"))[::-1]


def _plain(rows, screen, least=50):
    control, adapters, pairs, out = set(), set(), {}, []
    for kind, seq in screen:
        if kind == "control":
            for s in (_upper(seq), _upper(_other_strand(seq))):
                control |= {s[i : i + 25] for i in range(len(s) - 24)}
        elif len(seq) >= 12:
            adapters.add(_upper(seq)[:12])
    known = lambda s: "N" not in s
    for sample, run, idx, mate, seq, qual in rows:
        pairs.setdefault((sample, run, idx), {})[mate] = (seq, qual)
    for key, mates in pairs.items():
        texts = [_upper(s or "") for s, _ in mates.values()]
        if any(known(t[i : i + 25]) and t[i : i + 25] in control for t in texts for i in range(len(t) - 24)):
            continue
        left = {}
        for mate, (seq, qual) in mates.items():
            t, qual = _upper(seq or ""), qual or ""
            end = min([i for i in range(len(t) - 11) if known(t[i : i + 12]) and t[i : i + 12] in adapters] + [len(t), len(qual)])
            good = [i for i in range(end) if ord(qual[i]) >= 53]
            if good and good[-1] + 1 - good[0] >= least:
                left[mate] = (seq[good[0] : good[-1] + 1], qual[good[0] : good[-1] + 1])
        out += [(*key, m, *left[m], len(left)) for m in left]
    return sorted(out)


def _made_up(rng):
    bases = lambda n: "".join(rng.choice("ACGT") for _ in range(n))
    control, adapter = bases(400), bases(30)
    screen = [("control", control), ("control", "ACGTN" * 8), ("adapter", adapter), ("adapter", adapter[:12] + "T"), ("adapter", "ACG")]
    rows = []
    for i in range(400):
        for mate in (1, 2):
            seq = bases(rng.choice([0, 20, 90, 120]))
            at = rng.randint(0, 300)
            piece = control[at : at + rng.choice([24, 25, 26, 40])]
            if rng.random() < 0.15:
                seq = seq[:30] + (piece if rng.random() < 0.5 else _other_strand(piece)) + seq[30:]
            if rng.random() < 0.3:
                seq = seq[: rng.randint(40, 110)] + adapter[: rng.choice([11, 12, 20])] + seq[:5]
            seq = seq.lower() if i % 7 == 0 else seq.replace("A", "N", rng.choice([0, 0, 1]))
            qual = "".join(rng.choice("#5I" if k < 6 or k > len(seq) - 9 else "I") for k in range(len(seq)))
            if i % 50 != mate:
                rows.append((f"s{i % 3}", "r", i, mate, seq, qual))
    return rows + [("odd", "r", 1, 1, None, None), ("odd", "r", 1, 2, "A" * 60, "I" * 55), ("odd", "r", 2, 1, "C" * 60, "I" * 60)], screen


def test_clean_pairs_equal_a_plain_search(spark):
    rows, screen = _made_up(random.Random(5))
    df = spark.createDataFrame(rows + rows[:9], READS).repartition(4)
    pairs = cleaning.clean_pairs(df, spark.createDataFrame(screen, "kind string, seq string")).cache()
    want = _plain(rows, screen)
    assert sorted(map(tuple, cleaning.kept_pairs(pairs).collect())) == [r[:-1] for r in want if r[-1] == 2]
    assert sorted(map(tuple, cleaning.single_reads(pairs).collect())) == [r[:-1] for r in want if r[-1] == 1]
    counts = {r["sample"]: r for r in cleaning.pair_counts(pairs).collect()}
    keys = [r[:3] for r in rows]
    for sample, row in counts.items():
        assert row.pairs_total == len({k for k in keys if k[0] == sample and keys.count(k) == 2})
        assert row.pairs_kept == sum(r[-1] == 2 and r[0] == sample for r in want) / 2


def test_no_screen_and_no_reads(spark):
    screen = spark.createDataFrame([], "kind string, seq string")
    one = spark.createDataFrame([("s", "r", 1, m, "A" * 60, "I" * 60) for m in (1, 2)], READS)
    assert cleaning.kept_pairs(cleaning.clean_pairs(one, screen)).count() == 2
    assert cleaning.clean_pairs(one.limit(0), screen).count() == 0
