"""Surveillance reductions against exact values: small rows the test builds, and the landed tables."""

import datetime

import pytest

from isolake.operators import surveillance

SCHEMA = "id string, run_name string, landed_at timestamp, auto_qc_outcome string, species string, auto_qc_failure_reason string"


def test_qc_failure_reasons_split_lists_and_newest_rows(spark):
    t1, t2 = datetime.datetime(2024, 1, 1), datetime.datetime(2024, 2, 1)
    rows = [
        ("2024AA-00001-A", "AR_240101_M1_1", t1, "FAIL", "E coli", "coverage_below_30; contamination_detected"),
        ("2024AA-00001-A", "AR_240101_M1_1", t1, "FAIL", "E coli", "coverage_below_30; contamination_detected"),
        ("2024AA-00002-A", "AR_240101_M1_1", t1, "FAIL", "E coli", "coverage_below_30,,coverage_below_30"),
        ("2024AA-00003-A", "AR_240101_M1_1", t1, "FAIL", "E coli", "NA"),
        ("2024AA-00004-A", "AR_240101_M1_1", t1, "FAIL", "K pneu", "scaffolds_over_limit"),
        ("2024AA-00004-B", "AR_240201_M1_2", t2, "PASS", "K pneu", None),  # resequenced and passed: not failed
        ("2024AA-00005-A", "AR_240101_M1_1", t1, "FAIL", None, None),
        ("CONNEG-1", "AR_240101_M1_1", t1, "FAIL", "E coli", "coverage_below_30"),  # controls are left out
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.species, r.reason): (r.n_samples, r.n_failed, r.share) for r in surveillance.qc_failure_reasons(df).collect()}
    assert got == {
        ("E coli", "coverage_below_30"): (2, 3, 2 / 3),
        ("E coli", "contamination_detected"): (1, 3, 1 / 3),
        ("E coli", "unspecified"): (1, 3, 1 / 3),
        (None, "unspecified"): (1, 1, 1.0),
    }


NA = "('', 'NA', 'N/A', 'null', 'NaN', 'nan', 'NULL', '#N/A')"


def _duck(d):
    import duckdb

    con = duckdb.connect()
    con.sql(f"CREATE VIEW run_summaries AS SELECT * FROM read_parquet('{d}/run_summaries.parquet')")
    return con


def _rank_ok(values, v, q):
    """v is a value of ``values`` whose rank lies within 1% of their count of rank q * n."""
    n = len(values)
    below = sum(1 for x in values if x < v)
    upto = sum(1 for x in values if x <= v)
    slack = 0.01 * n + 1
    return upto > below and below - slack <= q * n <= upto + slack


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_approx_distinct_samples_within_bounds(spark, data_root, scale):
    from isolake.plans import jobs

    d = f"{data_root}/{scale}"
    exact = dict(((s, y), n) for s, y, n in _duck(d).sql(
        "SELECT species, 2000 + CAST(substring(split_part(run_name, '_', 2), 1, 2) AS INTEGER) AS year, "
        "count(DISTINCT substring(id, 1, 12)) FROM run_summaries WHERE NOT starts_with(id, 'CON') GROUP BY ALL").fetchall())
    got = {(r.species, r.year): r.est_samples for r in jobs.approx_distinct_samples(spark, d).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= (0.05 * n if n > 100 else 5), key


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_coverage_quantiles_within_rank_error(spark, data_root, scale):
    from isolake.plans import jobs

    d = f"{data_root}/{scale}"
    rows = _duck(d).sql(
        "SELECT species, TRY_CAST(estimated_coverage AS DOUBLE) AS c, CAST(TRY_CAST(genome_length AS BIGINT) AS DOUBLE) AS l "
        f"FROM (SELECT DISTINCT * FROM run_summaries) WHERE estimated_coverage NOT IN {NA} AND genome_length NOT IN {NA}").fetchall()
    by = {}
    for s, c, l in rows:
        if c is not None and l is not None and c == c:
            by.setdefault(s, []).append((c, l))
    got = {r.species: r for r in jobs.coverage_quantiles_by_species(spark, d).collect()}
    assert set(got) == set(by)
    for s, vals in by.items():
        cov, length = [c for c, _ in vals], [l for _, l in vals]
        r = got[s]
        assert r.n_rows == len(vals)
        assert _rank_ok(cov, r.cov_p25, 0.25) and _rank_ok(cov, r.cov_p50, 0.5) and _rank_ok(cov, r.cov_p75, 0.75), s
        assert _rank_ok(length, r.len_p50, 0.5), s


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_run_qc_rollup_levels_counts_means_and_medians(spark, data_root, scale):
    from isolake.plans import jobs

    d = f"{data_root}/{scale}"
    rows = _duck(d).sql(
        "SELECT run_name, species, auto_qc_outcome, CASE WHEN estimated_coverage IN " + NA +
        " THEN NULL ELSE TRY_CAST(estimated_coverage AS DOUBLE) END FROM (SELECT DISTINCT * FROM run_summaries)").fetchall()
    rows = [(r, s, o, None if c is None or c != c else c) for r, s, o, c in rows]
    groups = {}
    for r, s, o, c in rows:
        for key in (("outcome", r, s, o), ("species", r, s, None), ("run", r, None, None), ("all", None, None, None)):
            groups.setdefault(key, []).append(c)
    got = {(x.level, x.run_name, x.species, x.auto_qc_outcome): x for x in jobs.run_qc_rollup(spark, d).collect()}
    assert set(got) == set(groups)
    for key, covs in groups.items():
        x = got[key]
        known = [c for c in covs if c is not None]
        assert x.n_rows == len(covs)
        if known:
            assert x.mean_coverage == pytest.approx(sum(known) / len(known))
            assert _rank_ok(known, x.median_coverage, 0.5), key
        else:
            assert x.mean_coverage is None and x.median_coverage is None
