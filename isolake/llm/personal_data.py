"""Personal data in whole texts, found by anchor expansion.

An Aho-Corasick automaton finds the few characters and words that personal data cannot do
without: at-signs, plus signs, digits, schemes and words that announce an account. From each
anchor a small parser expands to both sides, settles the boundaries and validates the value.
Text without anchors is passed over at the automaton's speed.

Spans are (kind, start, end) in code points, end exclusive. Spans of one kind never overlap;
spans of different kinds may. A null text has no spans. Repeated rows get equal spans.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: In the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "login", "account")
SPANS = "array<struct<kind:string,start:int,end:int>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

#: Words that announce an account number or a credential.
ACCOUNT_CUES = ("account", "iban", "login", "passwd", "password", "secret", "token", "api_key", "apikey", "access_key")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_DIGITS = re.compile(r"[0-9]++")
_IP = re.compile(r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/?#@:]++:[^\s/?#@]++@[A-Za-z0-9.-]++")
_SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*\Z")
#: Cues whose value behind a colon or an equals sign can be any characters.
_CREDENTIALS = frozenset(ACCOUNT_CUES) - {"account", "iban"}
_CREDENTIAL = re.compile(r"""["']?\s{0,3}[:=]\s{0,3}["']?([^\s"']++)""")
_GAP = re.compile(r"""(?:[\s"':=#]|(?:number|no|nr|num|id|is)(?![a-z])\.?){1,12}+""", re.IGNORECASE)
_ACCOUNT = re.compile(r"[0-9](?:[ -]?[0-9]){7,}+(?![A-Za-z0-9_+/-])|[A-Za-z0-9_+/-]{8,}+")
_IBAN = re.compile(r"[A-Za-z]{2}[0-9]{2}(?:[ -]?[A-Za-z0-9]{4}){2,7}(?:[ -]?[A-Za-z0-9]{1,3})?(?![A-Za-z0-9])")
#: No account: a day, with the year first or last, or a word, which a number may follow.
_DAY = re.compile(r"(?:(?:19|20)[0-9]{2}([-/ ])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([-/ ])[0-9]{1,2}\2(?:19|20)?[0-9]{2})(?![0-9/-])")
_WORD = re.compile(r"[^\W\d_]+(?:['’/-][^\W\d_]+)*(?:-[0-9]{1,4})?[.,;:!?)\]]*\Z")


@cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for anchor in ("@", "+", *"0123456789", "://"):
        found.add_word(anchor, "digit" if anchor.isdigit() else anchor)
    for cue in ACCOUNT_CUES:
        for form in {cue, cue.capitalize(), cue.upper()}:
            found.add_word(form, "credential" if cue in _CREDENTIALS else "account")
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _is_ip(value: str) -> bool:
    return all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in value.split("."))


def _iban_end(text: str, start: int) -> int | None:
    """Where an IBAN with right check digits ends, written in one or in groups; words may follow it."""
    m = _IBAN.match(text, start)
    end = m.end() if m else start
    while end - start >= 15:
        value = "".join(c for c in text[start:end] if c.isalnum())
        if int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1:
            return end
        end = max(text.rfind(" ", start, end), text.rfind("-", start, end))
    return None


def _is_plain(value: str) -> bool:
    """Whether it reads as ordinary text. Capitals inside a word are a sign of a secret."""
    return bool(_WORD.match(value)) and value[1:] in (value[1:].lower(), value[1:].upper())


def _account_value(text: str, start: int, credential: bool) -> tuple[int, int] | None:
    """The value behind a cue that ends at ``start``."""
    if credential and (m := _CREDENTIAL.match(text, start)):
        return None if _is_plain(m[1]) or _DAY.match(m[1]) else m.span(1)
    if not (gap := _GAP.match(text, start)):
        return None
    if end := _iban_end(text, gap.end()):
        return gap.end(), end
    m = _ACCOUNT.match(text, gap.end())
    if not m or _is_plain(m[0]) or _DAY.match(text, gap.end()):
        return None
    return m.span() if any(c in "0123456789" for c in m[0]) else None


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """All spans of one text, by kind in the order of KINDS, then by start."""
    if not text:
        return []
    found: dict[str, list[tuple[str, int, int]]] = {k: [] for k in KINDS}
    done = dict.fromkeys(KINDS, 0)  # up to where each kind's parser has read
    for last, anchor in _anchors().iter(text):
        if anchor == "digit":
            if last >= done["ip"]:
                if m := _IP.match(text, last):
                    if _is_ip(m[0]):
                        found["ip"].append(("ip", last, m.end()))
                    done["ip"] = m.end()
                else:
                    done["ip"] = _DIGITS.match(text, last).end()
            if last >= done["card"] and (m := _CARD.match(text, last)):
                done["card"] = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 13 <= len(digits) <= 19 and _luhn(digits):
                    found["card"].append(("card", last, m.end()))
        elif anchor == "@":
            start = last
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < last and (m := _DOMAIN.match(text, last + 1)):
                found["email"].append(("email", start, m.end()))
                done["email"] = m.end()
        elif anchor == "+":
            if m := _PHONE.match(text, last):
                if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                    found["phone"].append(("phone", last, m.end()))
        elif anchor == "://":
            # an address that carries a name and a password
            scheme = _SCHEME.search(text, max(done["login"], last - 20), last - 2)
            if scheme and (m := _LOGIN.match(text, last + 1)):
                found["login"].append(("login", scheme.start(), m.end()))
                done["login"] = m.end()
        elif last >= done["account"] and (value := _account_value(text, last + 1, anchor == "credential")):
            found["account"].append(("account", *value))
            done["account"] = value[1]
    return [span for kind in KINDS for span in found[kind]]


def redact(text: str | None) -> str | None:
    """The text with every span replaced by its kind in angle brackets; where spans overlap,
    one mark for all of them. A null text stays null."""
    spans = sorted((start, -end, kind) for kind, start, end in find_spans(text))
    if not spans:
        return text
    out, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            out += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, -end)
    return "".join(out) + text[at:]


def personal_data(text: Column) -> Column:
    """The spans of a text column, as SPANS."""

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_spans(t.as_py())] for t in texts], _SPAN_TYPE)

    return spans(text)


def redacted(text: Column) -> Column:
    """A text column with its personal data replaced by marks such as <EMAIL>."""

    @F.arrow_udf("string")
    def marked(texts: pa.Array) -> pa.Array:
        return pa.array((redact(t.as_py()) for t in texts), pa.string())

    return marked(text)
