"""Token ids of whole texts by a public tokenizer's file, fast on large corpora.

Byte-level tokenizers split a text before they encode it, and never join characters across white
space, apart from one space that leads a word. So a text is cut at its lines and spaces, and
each distinct word is encoded once in a worker and remembered. A text with other runs of
white space is encoded as a whole.

Null texts count as empty. A special token's name in a text gives that token's id, as the tokenizer itself does.
"""

from __future__ import annotations

import os
import struct
from codecs import charmap_decode
from functools import cache

from tokenizers import Tokenizer

#: Words that a worker remembers; past it, those not met lately are forgotten.
REMEMBERED = 150_000
_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def _bytes(ids: list[int]) -> bytes:
    """Four bytes for each id, the lowest first."""
    return struct.pack(f"<{len(ids)}I", *ids)


class _Uncut(Exception):
    """White space that must not be cut."""


def _byte_letters() -> str:
    """How byte-level tokenizers write each of the 256 bytes: printable ones as they are, others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    letters = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
    return "".join(letters[b] for b in range(256))


class _Words(dict):
    """Ids of words behind ``lead`` (nothing or a space), as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer: Tokenizer, lead: str):
        self.tokenizer, self.lead = tokenizer, lead
        self.normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        probe = "".join(c for c in map(chr, range(33, 0x300)) if not c.isspace())  # beyond, characters can combine
        self.simple = {probe: str, probe.lower(): str.lower}.get(self.normalize(probe), self.normalize)
        self.tokenize = tokenizer.model.tokenize
        self.letters = _byte_letters()
        self.older: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}
        self.four = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]
        self.start = "".join(w for w, _ in tokenizer.pre_tokenizer.pre_tokenize_str(f"{lead}a"))[:-1]

    def ends_in_letter(self, word: str) -> bool:
        last = word[-1:]
        return last.isalpha() and (last.isascii() or self.normalized(last).isalpha())

    def normalized(self, word: str) -> str:
        return self.simple(word) if max(word) < "\u0300" else self.normalize(word)

    def forget(self) -> None:
        """Keep the words met since the last call, and of these later only those met again."""
        self.older = dict(self)
        self.clear()

    def piece(self, written: str) -> bytes:
        four = self.four
        return b"".join([four[t.id] for t in self.tokenize(self.start + written)])

    def marked(self, marks: str) -> bytes:
        if marks not in self.marks:
            self.marks[marks] = _bytes(self.tokenizer.encode(marks, add_special_tokens=False).ids)
        return self.marks[marks]

    def __missing__(self, word: str) -> bytes:
        if ids := self.older.pop(word, None):
            self[word] = ids
            return ids
        if word.isascii() and word.isalpha():
            ids = self[word] = self.piece(self.simple(word))
            return ids
        if not word or word[0].isspace():
            raise _Uncut
        if word[-1] in _MARKS:
            plain = word.rstrip(_MARKS)
            if len(word) - len(plain) <= 3 and self.ends_in_letter(plain):  # marks behind a letter are a piece of their own
                ids = self[word] = self[plain] + self.marked(word[len(plain) :])
                return ids
        if word.isascii():
            text = written = self.simple(word)
        else:
            text = self.normalized(word)
            written = charmap_decode(text.encode(), "strict", self.letters)[0]
        if text.isalpha():  # one piece for the model
            ids = self.piece(written)
        else:
            ids = _bytes(self.tokenizer.encode(self.lead + word, add_special_tokens=False).ids)
        self[word] = ids
        return ids


class _Encoder:
    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.first, self.later = (_Words(self.tokenizer, lead) for lead in ("", " "))
        self.line_end = self.whole("\n")

    def whole(self, text: str) -> bytes:
        return _bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def ids(self, text: str) -> bytes:
        for words in (self.first, self.later):
            if len(words) > REMEMBERED * 2 // 3:
                words.forget()
        if any(name in text for name in self.special):  # each is one id, wherever it stands
            return self.whole(text)
        out: list[bytes] = []
        try:
            for line in text.split("\n"):
                first, *later = line.split(" ")
                out += self.line_end, self.first[first]
                out += map(self.later.__getitem__, later)
        except _Uncut:
            return self.whole(text)
        return b"".join(out[1:])


@cache
def _encoder(path: str) -> _Encoder:
    return _Encoder(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_ids(text: str | None, path: str) -> bytes:
    """The ids of a text, 4 bytes each."""
    return _encoder(path).ids(text) if text else b""
