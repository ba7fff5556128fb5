"""Operators on single texts, against plain Python on small rows. All texts are made up for these tests."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from isolake.llm import fingerprints, personal_data, quality_rules, url_filter
from isolake.llm.words import parts, windows

ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "The cat THE  cat\nthe", "é the\x0bthe cat the", "x" * 5000, "so so so so so so",
    "one line\none line\n one line\n\n\none line", "# $ % & | < > *", "中文 字 中文", "the end of the end of the end",
]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")


@pytest.mark.parametrize("lower", [False, True])
def test_words_have_equal_codes_exactly_when_equal(lower):
    plain = [w for t in ODD_TEXTS for w in ((t or "").encode().lower() if lower else (t or "").encode()).split()]
    codes = [c for p in parts(pa.array(ODD_TEXTS)) for c in p.words(lower)[0].tolist()]
    assert len(codes) == len(plain)
    assert len(set(codes)) == len(set(plain)) == len(set(zip(codes, plain, strict=True)))


def test_word_runs_stay_inside_a_text():
    (t,) = parts(pa.array(["a b c", "a b", "x a b c"]))
    codes, begins = t.words()
    runs, text, at = windows(codes, begins, 3)
    assert text.tolist() == [0, 2, 2] and at.tolist() == [0, 5, 6]
    assert runs[0] == runs[2] != runs[1]


# --- personal data

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(x) <= 255 for x in value.split("."))
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "card":
        luhn = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and luhn % 10 == 0
    return True


def _plain_spans(text):
    return [(k, m.start(), m.end()) for k, p in BASE.items() for m in re.finditer(p, text) if _valid(k, m[0])]


def test_anchors_find_what_the_patterns_find():
    rng = random.Random(5)
    bits = ["@", ".", "+", "-", " ", "(", ")", "a", "Z", "_", "é", "\n", "1", "22", "255", "4111 1111 1111 1111", "1.2.3.4", "bob@x.org", "+1 (555) 123-4567", "10.0.0.1", "x@y", "0"]
    for _ in range(4000):
        text = "".join(rng.choice(bits) for _ in range(rng.randint(1, 14)))
        found = [s for s in personal_data.find_spans(text) if s[0] in BASE]
        assert found == _plain_spans(text), text


def test_long_runs_of_digits_and_signs_are_read_once():
    for unit in ("1", "1.", "@", "a@", "+1", "1 ", "token "):
        personal_data.find_spans(unit * 100_000)


def test_account_values_and_logins_are_added():
    text = 'see password: hunter2222 and https://eve:pw1@host.org/x, token = "0123456789abcdef", account manager'
    assert {(k, text[s:e]) for k, s, e in personal_data.find_spans(text)} >= {
        ("account", "hunter2222"), ("account", "0123456789abcdef"), ("login", "https://eve:pw1@host.org")}


@pytest.mark.parametrize(("text", "value"), [  # made-up values and the usual example IBANs
    ("account number: 12345678.", "12345678"), ("Account 1234 5678 90 is", "1234 5678 90"), ("account no. 12345678", "12345678"),
    ("IBAN DE89370400440532013000", "DE89370400440532013000"), ("IBAN: DE89 3704 0044 0532 0130 00 and", "DE89 3704 0044 0532 0130 00"),
    ("iban AT61 1904 3002 3457 3201 was used", "AT61 1904 3002 3457 3201"), ("password: p@ss!w0rd#1 x", "p@ss!w0rd#1"),
    ('"password": "correct.horse"', "correct.horse"), ("the account manager", None), ("a token economy", None),
    ("on account 2023-10-11 12:30", None), ("my account covid-19 relief", None), ("Token: the sentence", None), ("account 11/10/2023.", None),
    ("secret: Nothing!", None), ("token: abCdeFgh", "abCdeFgh"), ("account 2023-1011-22", "2023-1011-22")])
def test_whole_account_values_are_found(text, value):
    assert [text[s:e] for k, s, e in personal_data.find_spans(text) if k == "account"] == [value] * (value is not None)


def test_redaction_in_spark(spark):
    rows = _docs(spark, [None, "", "mail bob@x.org now", "clean"])
    got = rows.select(personal_data.redacted(F.col("text")).alias("t"), F.size(personal_data.personal_data(F.col("text"))).alias("n")).collect()
    assert [tuple(r) for r in got] == [(None, 0), ("", 0), ("mail <EMAIL> now", 1), ("clean", 0)]


# --- quality measures and cutoffs

def _plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)}
    lines = text.split("\n")
    again = sum(1 for i, line in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", line) and line in lines[:i])
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered)


def test_measures_match_plain_counts(spark):
    rng = random.Random(3)
    texts = ODD_TEXTS + ["".join(rng.choice(["a", "b", " ", " ", "\n", "é", "#"]) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    got = _docs(spark, texts).select("text", quality_rules.measures(F.col("text")).alias("m")).collect()
    assert [tuple(r.m) for r in got] == [_plain_measures(r.text) for r in got]


def test_cutoffs_reject_few_good_documents_and_stay_off_without_evidence(spark):
    rng = random.Random(1)
    rows = [("en", True, 100, 500, rng.choice([0] * 99 + [200]), 0, 0) for _ in range(3000)]
    rows += [("few", True, 100, 500, 0, 0, 0)] * 5 + [(None, True, 100, 500, 0, 0, 0)] * 3000
    rows += [(s, False, 100, 500, n, 0, 0) for s in ("en", "few", None) for n in (1, 200)]
    df = spark.createDataFrame(rows, "stratum string, good boolean, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long")
    got = {r.stratum: r for r in quality_rules.cutoffs(df, max_rejected=0.02).collect()}
    assert got["few"].symbols is None
    assert got[None].symbols == 0
    # about 1 % of the good documents have the high value: within the risk only if the sample proves it
    rejected = sum(r[4] / r[3] > got["en"].symbols for r in rows[:3000]) / 3000 if got["en"].symbols is not None else 0
    assert rejected <= 0.02


def test_all_rules_together_keep_the_risk_and_catch_bad_documents(spark):
    # each of three rules would reject another hundredth of the good documents
    rows = [("en", True, 100, 500, 200 * (i % 100 == 0), 50 * (i % 100 == 1), 50 * (i % 100 == 2)) for i in range(6000)]
    rows += [("en", False, 100, 500, 200, 50, 50)] * 50
    rows += [("same", good, 100, 500, 0, 0, 0) for good in (True, False) for _ in range(3000)]
    df = spark.createDataFrame(rows, "stratum string, good boolean, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long")
    cut = quality_rules.cutoffs(df, max_rejected=0.02)
    ok = df.join(cut, "stratum").filter("good and stratum = 'en'").select(quality_rules.passes({r: F.col(r) for r in quality_rules.RULES}).alias("ok"))
    assert ok.filter("not ok").count() <= 0.02 * 6000
    assert set(cut.filter("stratum = 'same'").first()[1:]) == {None}


# --- fingerprints

def test_fingerprints_of_odd_texts(spark):
    texts = [t for t in ODD_TEXTS] * 2
    got = [r[0] for r in _docs(spark, texts).select(fingerprints.fingerprint(F.col("text"))).collect()]
    n = len(ODD_TEXTS)
    assert got[:n] == got[n:]
    assert got[0] == got[1] == "" and all(got[2:n])


def test_likeness_follows_shared_text():
    rng = random.Random(2)
    text = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(n))
    a, b = text(400), text(400)
    near = lambda x, y: fingerprints.likeness(fingerprints.anchors(x), fingerprints.anchors(y))
    assert near(a, a) == 1 and near("", "") == 1 and near("", a) == 0
    assert near(a, b) < 0.05 < 0.3 < near(a, a[: len(a) * 2 // 3] + b[: len(b) // 3]) < near(a, a + " end")
    assert near(a, b[:50] + a) > 0.8  # a passage counts wherever it stands


def test_scattered_edits_leave_long_texts_alike():
    rng = random.Random(3)
    text = "".join(rng.choice("abcdefghij klmnop") for _ in range(200_000))
    edited = "".join(text[i : i + 200] + "#" for i in range(0, len(text), 200))
    a, b = fingerprints.anchors(text), fingerprints.anchors(edited)
    assert fingerprints.likeness(a, b) > 0.8
    assert a.shape[1] > 5 * fingerprints.anchors(text[:20_000]).shape[1]


def test_long_texts_are_hashed_in_parts(monkeypatch):
    text = " ".join(hashlib.md5(str(i).encode()).hexdigest() for i in range(300))
    whole = fingerprints.anchors(text)
    monkeypatch.setattr(fingerprints, "PART", 700)
    assert np.array_equal(whole, fingerprints.anchors(text))


# --- URL rules and lists

def test_rules_fit_subdomains_and_the_longest_wins(spark):
    urls = ["http://A.Example.org/es/1?x", "http://example.org/en/12", "http://notexample.org/es/", "https://x.com#/fr/", "x.org/es", None, "http://y.org"]
    df = _docs(spark, urls).select("doc_id", url_filter.host_of(F.col("text")).alias("h"), url_filter.path_of(F.col("text")).alias("p"))
    got = df.select("h", "p", url_filter.rule_for(F.col("h"), F.col("p"), ["org/", "example.org/es/", "com/fr/"])).collect()
    assert [tuple(r) for r in got] == [
        ("a.example.org", "/es/1", "example.org/es/"), ("example.org", "/en/12", "org/"), ("notexample.org", "/es/", "org/"),
        ("x.com", "", None), ("", "", None), ("", "", None), ("y.org", "", None)]


@pytest.mark.parametrize("limit", [10**9, 10])
def test_listed_keys_are_marked_exactly(spark, monkeypatch, limit):
    monkeypatch.setattr(url_filter, "MAX_BYTES", limit)  # a list past it is joined
    keys = [None if i % 50 == 0 else f"k{i % 3000}" for i in range(6000)]
    rows = _docs(spark, keys)
    listed = spark.createDataFrame([(f"k{i}",) for i in range(0, 4000, 7)] * 2 + [(None,)], "key string")
    got = url_filter.mark_listed(rows, F.col("text"), listed).collect()
    assert len(got) == 6000
    assert all(r.listed == (r.text is not None and int(r.text[1:]) % 7 == 0) for r in got)


def test_empty_list_marks_nothing(spark):
    got = url_filter.mark_listed(_docs(spark, ["a", None]), F.col("text"), spark.createDataFrame([], "key string")).collect()
    assert [r.listed for r in got] == [False, False]
