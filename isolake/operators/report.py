"""Per-sample HTML gene reports, built as Spark column expressions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isolake.functions.text import na_null
from isolake.operators.qc import MISSING, specimen_keys
from isolake.operators.submission import passed_rows

TITLE = "Resistance gene report"
FOOTNOTE = (
    "The table lists genes found in the assembled genome. A gene that is present may be silent, and resistance can "
    "arise without any gene listed here; treatment needs a susceptibility test."
)


def html_escape(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    for a, b in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        c = F.replace(c, F.lit(a), F.lit(b))
    return c


def sample_report_html(report: DataFrame, summaries: DataFrame, manifest: DataFrame, report_date,
                       title: str = TITLE, footnote: str = FOOTNOTE) -> DataFrame:
    """One HTML document per passed sample (run_name, wgs_id), controls included: a list of its ids, species and
    sequence type, the gene table ordered by symbol, and the footnote. Of several passed rows
    of a sample the one with the smallest id is described, the newest landed among equals.

    ``report`` is the gene report (run_name, wgs_id, gene_symbol, product_name)."""
    rows = report.select(
        "run_name", "wgs_id", "gene_symbol", "product_name",
        F.concat(F.lit("<tr><td>"), html_escape("gene_symbol"), F.lit("</td><td>"), html_escape("product_name"),
                 F.lit("</td></tr>")).alias("tr"),
    )
    table = rows.groupBy("run_name", "wgs_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("gene_symbol", "product_name", "tr"))),
                                 lambda x: x["tr"]), "\n").alias("trs")
    )
    s = passed_rows(summaries, "species", "mlst_1")
    keys = specimen_keys(manifest)
    j = s.join(keys, s.wgs_id == keys.hai_wgs_id, "left").join(table, ["run_name", "wgs_id"])
    facts = [
        ("Sample", F.col("wgs_id")), ("Specimen", na_null("specimen_key")), ("Run", F.col("run_name")),
        ("Species", na_null("species")), ("Sequence type", na_null("mlst_1")), ("Reported on", F.lit(report_date).cast("string")),
    ]
    items = [F.concat(F.lit(f"<dt>{name}</dt><dd>"), html_escape(F.coalesce(value, F.lit(MISSING))), F.lit("</dd>\n")) for name, value in facts]
    html = F.concat(
        F.lit("<article>\n<header>"), html_escape(F.lit(title)), F.lit("</header>\n<dl>\n"), *items,
        F.lit("</dl>\n<table>\n<thead><tr><th>Gene</th><th>Product</th></tr></thead>\n"), F.col("trs"),
        F.lit("\n</table>\n<footer>"), html_escape(F.lit(footnote)), F.lit("</footer>\n</article>"),
    )
    return j.select("run_name", "wgs_id", html.alias("html"))
