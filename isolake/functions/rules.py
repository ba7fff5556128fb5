"""Fixed business rules stated as data: project accessions and organism options."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from isolake.functions.text import _col

# Repository project accession by exact species text; anything else gets the default.
BIOPROJECT_RULES = [
    ("Staphylococcus aureus", "PRJNA533550"),
    ("Neisseria meningitidis", "PRJNA1170207"),
    ("Haemophilus influenzae", "PRJNA1170207"),
    ("Neisseria gonorrhea", "PRJNA894547"),
]
BIOPROJECT_DEFAULT = "PRJNA288601"

# Organism options of the gene-search tool, in the order they are tried.
ORGANISM_OPTIONS = [
    "Acinetobacter_baumannii",
    "Campylobacter",
    "Enterococcus_faecalis",
    "Enterococcus_faecium",
    "Escherichia:Shigella",
    "Klebsiella",
    "Salmonella",
    "Staphylococcus_aureus",
    "Staphylococcus_pseudintermedius",
    "Streptococcus_agalactiae",
    "Streptococcus_pneumoniae",
    "Streptococcus_pyogenes",
    "Vibrio_cholerae",
]

# Genus groups checked among a sample's nearest references (name → words, any matches).
GENUS_GROUPS = [
    ("salmonella", ["Salmonella"]),
    ("ecoli_shigella", ["Escherichia", "Shigella"]),
    ("kleb_group", ["Klebsiella", "Enterobacter", "Serratia"]),
]


def bioproject(species) -> Column:
    s = _col(species)
    expr = None
    for name, acc in BIOPROJECT_RULES:
        expr = F.when(s == name, F.lit(acc)) if expr is None else expr.when(s == name, F.lit(acc))
    return expr.otherwise(F.lit(BIOPROJECT_DEFAULT))


def organism_option(genus, species) -> Column:
    """First option containing genus and species (case-insensitive); else the first
    containing the genus, cut before ':'; else NULL."""
    g = F.lower(_col(genus))
    s = F.lower(_col(species))
    tier1 = [
        F.when(g.isNotNull() & (g != "") & s.isNotNull() & (s != "")
               & F.lit(o.lower()).contains(g) & F.lit(o.lower()).contains(s), F.lit(o))
        for o in ORGANISM_OPTIONS
    ]
    tier2 = [
        F.when(g.isNotNull() & (g != "") & F.lit(o.lower()).contains(g), F.lit(o.split(":")[0]))
        for o in ORGANISM_OPTIONS
    ]
    return F.coalesce(*tier1, *tier2)


def reference_organism(reference) -> Column:
    """'Genus species' from the second and third '_' fields of a reference name;
    'missing' when the name has fewer than three fields."""
    parts = F.split(_col(reference), "_")
    return F.when(
        F.size(parts) >= 3, F.concat_ws(" ", F.element_at(parts, 2), F.element_at(parts, 3))
    ).otherwise(F.lit("missing"))
