"""Classification-report reductions on small rows the test builds."""

from pyspark.sql import functions as F

from isolake.operators import taxa

SCHEMA = "sample string, line_no int, percent string, rank_code string, name string"


def test_contamination_top_share_picks_first_greatest_positive_share(spark):
    rows = [
        ("a", 1, " 10.5", "S", "Escherichia coli"),
        ("a", 2, "20.0", "S", "Klebsiella pneumoniae"),
        ("a", 3, "20.0", "S1", "Klebsiella pneumoniae subsp. ozaenae"),  # tie: the earlier line wins
        ("a", 4, "99", "S", "all"),  # the total row is never a species
        ("b", 1, "0.0", "S", "Escherichia coli"),  # no positive share
        ("c", 1, "NA", "S", "Escherichia coli"),  # share not a number
        ("d", 1, "5", "G", "Escherichia"),  # genus rows do not count
    ]
    got = sorted(tuple(r) for r in taxa.contamination_top_share(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [("a", "Klebsiella pneumoniae", 20.0), ("b", "missing", 0.0), ("c", "missing", 0.0)]


def test_top_classified_species_numeric_percent_and_line_order(spark):
    rows = [("a", 1, "9.5", "S", " Escherichia coli "), ("a", 2, "10.25", "S", "Shigella sonnei"),
            ("a", 3, "10.25", "S", "Shigella flexneri"), ("a", 4, "80", "G", "Escherichia"),
            ("b", 1, "NA", "S", "Escherichia coli")]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("direct_reads", F.lit(1).cast("bigint"))
    got = {r.sample: (r.kraken2_top_species, r.kraken2_percent) for r in taxa.top_classified_species(df).collect()}
    assert got == {"a": ("Shigella sonnei", 10.25), "b": ("Escherichia coli", None)}
