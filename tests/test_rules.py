"""Column rules on small hand-made rows, including odd values."""

from pyspark.sql import functions as F
from isolake.functions.ids import archived_sample_id, wgs_id
from isolake.functions.rules import bioproject, organism_option, reference_organism
from isolake.functions.text import NA_TOKENS, to_bigint, to_double


def one(spark, expr, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_wgs_id(spark):
    ids = ["2024AB-00123-S12", "CONPOS-00001", "CONNEG", "2024AB", "2024AB-00123", None, "con-1"]
    assert one(spark, wgs_id, ids) == ["2024AB-00123", "CONPOS", "CONNEG", "2024AB", "2024AB-00123", None, "con-1"]


def test_archived_sample_id(spark):
    ids = ["a-b-c-d-e", "a_b-c_d", "a-b-c", "a--b__c-d", "x"]
    assert one(spark, archived_sample_id, ids) == ["a-b", "a", "a-b-c", "a", "x"]


def test_na_tokens_and_casts(spark):
    vals = NA_TOKENS + [None, "12.5", " 7 ", "abc", "Infinity"]
    d = one(spark, to_double, vals)
    assert d[: len(NA_TOKENS) + 1] == [None] * (len(NA_TOKENS) + 1)
    assert d[-4:-1] == [12.5, 7.0, None]
    b = one(spark, to_bigint, ["12", "12.5", "NA", None])
    assert b == [12, None, None, None]


def test_bioproject_and_options(spark):
    sp = ["Staphylococcus aureus", "Neisseria gonorrhea", "Neisseria gonorrhoeae", "Haemophilus influenzae", None,
          "Staphylococcus aureus "]
    assert one(spark, bioproject, sp) == ["PRJNA533550", "PRJNA894547", "PRJNA288601", "PRJNA1170207",
                                          "PRJNA288601", "PRJNA288601"]
    df = spark.createDataFrame(
        [("Shigella", "sonnei"), ("Escherichia", "coli"), ("Staphylococcus", "aureus"), ("enterococcus", "FAECIUM"),
         ("Vibrio", "vulnificus"), ("missing", ""), (None, None)],
        "g string, s string",
    )
    got = [r[0] for r in df.select(organism_option("g", "s")).collect()]
    assert got == ["Escherichia", "Escherichia", "Staphylococcus_aureus", "Enterococcus_faecium", "Vibrio_cholerae",
                   None, None]


def test_reference_organism(spark):
    refs = ["ref1_Escherichia_coli_strain9.fna", "ref2_Genus.fna", "a_b_c"]
    assert one(spark, reference_organism, refs) == ["Escherichia coli", "missing", "b c"]
