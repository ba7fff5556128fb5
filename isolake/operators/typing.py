"""Typing results per sample, reduced from the reports of serotyping, antigen, Shigella
and Klebsiella typing tools.

Every function takes report lines (file, sample, line_no, line) as read by
``isolake.sources.reports.report_lines`` and returns one row per sample. Each is a
single grouped aggregation by sample with partial (map-side) aggregation; the only
per-sample lists are bounded by the lines of one sample's report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NA = "NA"
NONE = "none"


def cut_field(line, n: int, sep: str = "\t") -> Column:
    """Field ``n`` (from 1) of a delimited line, as ``cut -f n`` gives it: the whole
    line when it holds no delimiter, an empty text when it has fewer fields."""
    c = F.col(line) if isinstance(line, str) else line
    parts = F.split(c, sep.replace("\\", "\\\\").replace("|", "\\|"))
    return F.when(F.instr(c, sep) == 0, c).otherwise(F.coalesce(F.try_element_at(parts, F.lit(n)), F.lit("")))


def _or_default(c: Column, default: str) -> Column:
    return F.when(c.isNull() | (c == ""), F.lit(default)).otherwise(c)


def _last_line() -> Column:
    return F.max_by("line", F.struct("file", "line_no"))


def serotype_labels(lines: DataFrame) -> DataFrame:
    """(sample, serotype, antigenic_profile, contamination) from serotype prediction
    reports (a header line and a result line, tab-separated).

    From the last line: antigenic profile = field 8, serotype = field 9, contamination
    = field 10. When any line of the sample's report names Enteritidis, the serotype
    gets the suffix " (Sdf+)" if some line reports "Detected Sdf", else " (Sdf-)".
    Empty values are written NA."""
    g = lines.groupBy("sample").agg(
        _last_line().alias("last"),
        F.bool_or(F.col("line").contains("Enteritidis")).alias("enteritidis"),
        F.bool_or(F.col("line").contains("Detected Sdf")).alias("sdf"),
    )
    sero = cut_field("last", 9)
    suffix = F.when(F.col("enteritidis") & F.col("sdf"), F.lit(" (Sdf+)")).when(F.col("enteritidis"), F.lit(" (Sdf-)"))
    labelled = F.when(suffix.isNotNull(), F.concat(sero, suffix)).otherwise(sero)
    return g.select(
        "sample",
        _or_default(labelled, NA).alias("serotype"),
        _or_default(cut_field("last", 8), NA).alias("antigenic_profile"),
        _or_default(cut_field("last", 10), NA).alias("contamination"),
    )


def antigen_lists(lines: DataFrame, field: int = 3) -> DataFrame:
    """(sample, h_type, o_type): the distinct antigen names of report field ``field``
    starting with 'H' and with 'O', each sorted and comma-joined, 'none' when empty."""
    v = cut_field("line", field)

    def listed(prefix: str) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(v.startswith(prefix), v))), ",")

    g = lines.groupBy("sample").agg(listed("H").alias("h"), listed("O").alias("o"))
    return g.select("sample", _or_default(F.col("h"), NONE).alias("h_type"), _or_default(F.col("o"), NONE).alias("o_type"))


def prediction_lists(lines: DataFrame, field: int = 2, header_word: str = "prediction") -> DataFrame:
    """(sample, predictions): field ``field`` of every line not containing
    ``header_word``, in line order, comma-joined (repeats kept); 'none' when empty."""
    keep = ~F.col("line").contains(header_word)
    r = F.when(keep, F.struct("file", "line_no", cut_field("line", field).alias("v")))
    g = lines.groupBy("sample").agg(F.array_sort(F.collect_list(r)).alias("rs"))
    joined = F.regexp_replace(F.array_join(F.transform("rs", lambda x: x["v"]), ","), ",$", "")
    return g.select("sample", _or_default(joined, NONE).alias("predictions"))


def report_columns(lines: DataFrame, names: list[str], default: str = NA) -> DataFrame:
    """(sample, <name>...) picking each named column of a tab-separated report with a
    header: the value in the last line of the column whose header equals the name
    exactly; ``default`` when the column is absent, the value empty, or the report has
    no line after its header."""
    g = lines.groupBy("sample").agg(
        F.min_by("line", F.struct("file", "line_no")).alias("header"),
        _last_line().alias("last"),
        F.count(F.lit(1)).alias("n"),
    )
    head = F.split("header", "\t")
    vals = F.split("last", "\t")
    picked = []
    for name in names:
        pos = F.array_position(head, name).cast("int")
        v = F.when((F.col("n") > 1) & (pos > 0), F.try_element_at(vals, pos))
        picked.append(_or_default(v, default).alias(name))
    return g.select("sample", *picked)


def shigella_predictions(lines: DataFrame, log: DataFrame) -> DataFrame:
    """(sample, predictions, lac_cad): the second field of every report line that doesn't contain
    'prediction', in line order and comma-joined, and the first line of the tool's log that names lac or
    cad; 'none' where there is nothing."""
    field = F.coalesce(F.try_element_at(F.split("line", "\t"), F.lit(2)), F.lit(""))
    kept = F.when(~F.col("line").contains("prediction"), F.struct("line_no", field.alias("v")))
    found = lines.groupBy("sample").agg(F.array_join(F.transform(F.array_sort(F.collect_list(kept)), lambda x: x["v"]), ",").alias("p"))
    named = log.filter(F.col("line").rlike("(?i)lac|cad")).groupBy("sample").agg(F.min_by("line", "line_no").alias("l"))
    return found.join(named, "sample", "left").select("sample", _or_default(F.col("p"), NONE).alias("predictions"), F.coalesce("l", F.lit(NONE)).alias("lac_cad"))


#: Typing reports that give a sample a row in the summary.
TYPING_TOOLS = ["serotype", "antigen", "shigella", "klebsiella"]


def typing_summary(reports: DataFrame) -> DataFrame:
    """One row of typing results for each sample with a report of TYPING_TOOLS, from the lines (sample, tool, line_no,
    line) of all tools, in one grouped aggregation. Results of a tool without a report are null."""
    tool, line, at = F.col("tool"), F.col("line"), F.col("line_no")
    of = lambda name, value: F.when(tool == name, value)
    field = lambda c, n: F.coalesce(F.get(F.split(c, "\t"), F.lit(n - 1)), F.lit(""))
    last = lambda name: F.max(of(name, F.struct("line_no", "line")))
    head = lambda name: F.min(of(name, F.struct("line_no", "line")))
    names = lambda letter: F.array_join(F.array_sort(F.collect_set(of("antigen", F.when(field(line, 3).startswith(letter), field(line, 3))))), ",")
    predicted = F.collect_list(of("shigella", F.when(~line.contains("prediction"), F.struct("line_no", field(line, 2).alias("v")))))
    g = reports.filter(tool.isin(*TYPING_TOOLS, "shigella_log")).groupBy("sample").agg(
        F.collect_set("tool").alias("tools"),
        *[f(name).alias(f"{name}_{kind}") for name in ("serotype", "klebsiella") for kind, f in (("head", head), ("last", last))],
        F.bool_or(of("serotype", line.contains("Enteritidis"))).alias("enteritidis"), F.bool_or(of("serotype", line.contains("Detected Sdf"))).alias("sdf"),
        names("O").alias("o"), names("H").alias("h"), F.array_join(F.transform(F.array_sort(predicted), lambda x: x["v"]), ",").alias("p"),
        F.min(of("shigella_log", F.when(line.rlike("(?i)lac|cad"), F.struct("line_no", "line")))).alias("log"),
    )
    has = lambda name, value: F.when(F.array_contains("tools", name), value)
    # a report that ends with its header has no result line
    result = lambda name: F.when(F.col(f"{name}_last.line_no") > F.col(f"{name}_head.line_no"), F.col(f"{name}_last.line")).otherwise("")
    suffix = F.when(F.col("enteritidis"), F.when(F.col("sdf"), " (Sdf+)").otherwise(" (Sdf-)")).otherwise("")

    def named(column: str) -> Column:
        place = F.array_position(F.split("klebsiella_head.line", "\t"), column).cast("int")
        return _or_default(F.when(place > 0, F.get(F.split(result("klebsiella"), "\t"), place - 1)), NA)

    return g.filter(F.arrays_overlap("tools", F.array(*[F.lit(t) for t in TYPING_TOOLS]))).select(
        "sample",
        has("serotype", _or_default(field(result("serotype"), 8), NA)).alias("serotype_profile"),
        has("serotype", _or_default(F.concat(field(result("serotype"), 9), suffix), NA)).alias("serotype"),
        has("serotype", _or_default(field(result("serotype"), 10), NA)).alias("contamination"),
        has("antigen", _or_default(F.col("o"), NONE)).alias("o_group"), has("antigen", _or_default(F.col("h"), NONE)).alias("h_group"),
        has("shigella", _or_default(F.col("p"), NONE)).alias("predictions"), has("shigella", F.coalesce("log.line", F.lit(NONE))).alias("lac_cad"),
        has("klebsiella", named("virulence_score")).alias("virulence_score"), has("klebsiella", named("ST")).alias("sequence_type"),
    )


#: Typing steps: the genus group that makes a sample due for one, and the inputs its tool takes, best first.
TYPING_STEPS = [
    ("serotype", "salmonella", ["reads", "assembly"]),
    ("antigen", "ecoli_shigella", ["assembly"]),
    ("shigella", "ecoli_shigella", ["reads"]),
    ("klebsiella", "kleb_group", ["assembly"]),
]


def typing_worklist(flags: DataFrame, reads: DataFrame, contigs: DataFrame) -> DataFrame:
    """(sample, step, input): the typing steps each sample is due for by its genus group flags, with the input of the
    tool. Steps whose tool has no input are left out."""
    held = reads.select("sample", F.lit("reads").alias("input")).distinct().unionByName(contigs.select("sample", F.lit("assembly").alias("input")).distinct())
    inputs = held.groupBy("sample").agg(F.collect_set("input").alias("inputs"))
    steps = [F.struct(F.lit(step).alias("step"), F.when(F.col(group) == "found", F.coalesce(*[F.when(F.array_contains("inputs", i), F.lit(i)) for i in kinds])).alias("input"))
             for step, group, kinds in TYPING_STEPS]
    return flags.join(inputs, "sample").select("sample", F.inline(F.array(*steps))).filter("input is not null")
