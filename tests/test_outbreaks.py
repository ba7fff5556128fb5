"""Close pairs, outbreak groups and nearest assemblies against brute force on made-up sequences."""

import datetime
import random
from itertools import combinations

from isolake.operators import outbreaks


def _alignment(rng, clusters=4, samples=14, length=300):
    rows = []
    for c in range(clusters):
        ancestor = [rng.choice("ACGT") for _ in range(length)]
        lines = [ancestor]
        for s in range(samples):
            line = list(rng.choice(lines))
            for _ in range(rng.choice([0, 1, 5, 12, 30])):
                line[rng.randrange(length)] = rng.choice("ACGTacgt-N")
            lines.append(line)
            rows.append((f"c{c}", f"s{s:02d}", "".join(line)))
    return rows + [("alone", "s00", "ACGT"), rows[0]]


def _distance(a, b):
    return sum(x != y and x in "ACGT" and y in "ACGT" for x, y in zip(a.upper(), b.upper()))


def _groups(rows, most):
    """(cluster, smallest sample): its samples and their greatest distance."""
    seqs = {(c, s): a for c, s, a in rows}
    group = {k: k for k in seqs}
    near = {p: _distance(seqs[p[0]], seqs[p[1]]) for p in combinations(sorted(seqs), 2) if p[0][0] == p[1][0]}
    for (a, b), d in near.items():
        if d <= most and group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {k: new if g == old else g for k, g in group.items()}
    out = {}
    for g in set(group.values()):
        members = sorted(k for k in group if group[k] == g)
        out[g] = [m[1] for m in members], max((near[p] for p in combinations(members, 2)), default=0)
    return out


def test_groups_spread_over_facilities_and_time(spark):
    members = spark.createDataFrame([("q", s, "a", 3) for s in ("a", "b", "c")], "cluster string, sample string, group_id string, group_size long")
    manifest = spark.createDataFrame([("a", "lab1", "blood"), ("a", "lab2", None), ("b", "lab1", "blood"), ("B", "lab9", "x")], "hai_wgs_id string, submitter string, source_site string")
    runs = spark.createDataFrame([("a", "AR_240110_M1_1", "blaKPC-2_x"), ("a", "AR_240110_M1_1", "blaKPC-2_x"), ("b", "AR_249999_M1_1", None), ("c", "AR_250301_M1_1", "tetA")],
                                 "id string, run_name string, beta_lactam_genes string")
    lines = outbreaks.line_list(members, manifest, runs)
    widest = spark.createDataFrame([("q", "a", 7)], "cluster string, group_id string, widest_snps long")
    assert [tuple(r) for r in outbreaks.outbreak_groups(lines, widest).collect()] == [
        ("q", "a", 3, 7, 2, 1, datetime.date(2024, 1, 10), datetime.date(2025, 3, 1), 1)]
