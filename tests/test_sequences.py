"""Sequence jobs checked against brute-force Python on small rows the test builds."""

import itertools
import math
import random

import pytest

from isolake.operators import assembly

COMP = str.maketrans("ACGT", "TGCA")


def canon_kmers(seq, k):
    s = seq.upper()
    out = []
    for i in range(len(s) - k + 1):
        w = s[i:i + k]
        if set(w) <= set("ACGT"):
            rc = w.translate(COMP)[::-1]
            out.append(min(w, rc))
    return out


def random_genome(rng, n):
    return "".join(rng.choice("ACGT") for _ in range(n))


def reads_of(rng, genome, n_reads, length=60):
    out = []
    for i in range(n_reads):
        p = rng.randrange(0, len(genome) - length)
        r = genome[p:p + length]
        if i % 17 == 0:
            r = r[:10] + "N" + r[11:]
        if i % 5 == 0:
            r = r.lower()
        out.append(r)
    return out


@pytest.fixture(scope="module")
def read_rows():
    rng = random.Random(7)
    g1 = random_genome(rng, 3000)
    g2 = g1[:2000] + random_genome(rng, 1000)  # shares two thirds with g1
    g3 = random_genome(rng, 800)
    rows = []
    for name, g, n in (("s1", g1, 400), ("s2", g2, 400), ("s3", g3, 120)):
        for i, r in enumerate(reads_of(rng, g, n)):
            rows.append((name, "run", 1 + i % 2, i // 2, r))
    rows.append(("s4", "run", 1, 0, "ACGT"))  # shorter than k: no k-mers at all
    return rows


def exact_solid(rows, k, min_copies):
    sets = {}
    for s, _, _, _, r in rows:
        c = sets.setdefault(s, {})
        for km in canon_kmers(r, k):
            c[km] = c.get(km, 0) + 1
    return {s: {km for km, n in c.items() if n >= min_copies} for s, c in sets.items()}, \
        {s: sum(c.values()) for s, c in sets.items()}


def brute_snps(seqs):
    out = {}
    for a, b in itertools.combinations(sorted(seqs), 2):
        x, y = seqs[a].upper(), seqs[b].upper()
        n = min(len(x), len(y))
        both = [(x[i], y[i]) for i in range(n) if x[i] in "ACGT" and y[i] in "ACGT"]
        out[(a, b)] = (sum(1 for p, q in both if p != q), len(both))
    return out


def test_assembly_stats_n50(spark):
    contigs = [("a", "c1", "A" * 1000), ("a", "c2", "G" * 800), ("a", "c3", "C" * 600), ("a", "c4", "T" * 600),
               ("a", "c4", "T" * 600), ("a", "junk", "G" * 499), ("b", "x", "acgtNNNN" * 100), ("c", "y", "A" * 10)]
    df = spark.createDataFrame(contigs, "sample string, contig_id string, seq string")
    got = {r.sample: r for r in assembly.assembly_stats(df).collect()}
    # a: lengths 1000, 800, 600, 600, 600 (total 3600); running sums 1000, 1800 -> half reached at 800
    assert (got["a"].n_contigs, got["a"].total_length, got["a"].largest, got["a"].n50) == (5, 3600, 1000, 800)
    assert got["a"].gc_pct == pytest.approx(100 * (800 + 600) / 3600)
    assert got["b"].gc_pct == pytest.approx(50.0)
    assert "c" not in got


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sketch_jobs_on_tables_match_exact_kmer_sets(spark, data_root, scale):
    """Genome size, depth and pairwise Jaccard of the registered sketch jobs against the
    exact solid k-mer sets of every sample, within the stated error bounds."""
    import duckdb

    from isolake.plans import jobs

    d = f"{data_root}/{scale}"
    reads = duckdb.sql(f"SELECT sample, seq FROM read_parquet('{d}/seq_reads.parquet')").fetchall()
    solid, occ = exact_solid([(s, None, None, None, seq) for s, seq in reads], 21, 2)
    sizes = {r.sample: r for r in jobs.sketch_genome_size(spark, d).collect()}
    assert set(sizes) == set(solid)
    for name, ks in solid.items():
        exact = len(ks)
        assert abs(sizes[name].est_genome_size - exact) <= (0.1 * exact if exact > 10_000 else 1000), name
        if exact:
            depth = occ[name] / exact
            assert abs(sizes[name].est_coverage - depth) <= 0.15 * depth, name
    dist = {(r.sample_a, r.sample_b): r.est_jaccard for r in jobs.sketch_distance(spark, d).collect()}
    assert set(dist) == set(itertools.combinations(sorted(solid), 2))
    for (a, b), est in dist.items():
        u = solid[a] | solid[b]
        assert abs(est - (len(solid[a] & solid[b]) / len(u) if u else 0.0)) <= 0.05, (a, b)
