"""Split texts as byte-level BPE vocabularies do before they merge bytes."""

from __future__ import annotations

import json
import re
from typing import NamedTuple

import regex
from pyspark import SparkContext, SparkFiles

#: Contractions, then letters, numbers and other signs each with a space before, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _plain_pattern() -> re.Pattern:
    """PATTERN for characters up to U+FFFF, with their classes written out: the
    standard module looks such classes up in a table, which takes half the time."""
    low = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    classes = {name: "".join(rf"\u{ord(run[0]):04x}-\u{ord(run[-1]):04x}" for run in _runs(regex.findall(name, low))) for name in (r"\p{L}", r"\p{N}", r"\s")}
    space = classes[r"\s"]
    out = PATTERN.replace(r"[^\s\p{L}\p{N}]", f"[^{space}{classes[r'\p{L}']}{classes[r'\p{N}']}]").replace(r"\S", f"[^{space}]")
    for name, chars in classes.items():
        out = out.replace(name, f"[{chars}]")
    return re.compile(out)


def _runs(chars: list[str]) -> list[str]:
    """Runs of consecutive characters in an ordered list."""
    out: list[str] = []
    for c in chars:
        if out and ord(out[-1][-1]) + 1 == ord(c):
            out[-1] += c
        else:
            out.append(c)
    return out


_plain, _full = _plain_pattern(), regex.compile(PATTERN)
_high = re.compile("[\U00010000-\U0010ffff]")


def _pieces(text: str) -> list[str]:
    return (_plain if text.isascii() or not _high.search(text) else _full).findall(text)


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: printable ones for
    themselves, the rest from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Splitter(NamedTuple):
    """Splits texts into pieces that tokens never cross; ``special`` finds strings that are one token each."""

    special: re.Pattern | None

    def __call__(self, text: str) -> list[str]:
        if self.special is None or not self.special.search(text):
            return _pieces(text)
        out: list[str] = []
        for i, part in enumerate(self.special.split(text)):
            out.extend([part] if i % 2 else _pieces(part))
        return out


def byte_level(settings: dict) -> Splitter:
    """The splitter of a tokenizer file; raises unless it is plain byte-level BPE."""
    before = settings.get("pre_tokenizer") or {}
    if settings["model"]["type"] != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or settings.get("normalizer"):
        raise ValueError("only byte-level BPE without normalizer and prefix space is supported")
    special = sorted((t["content"] for t in settings["added_tokens"]), key=len, reverse=True)
    return Splitter(re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None)


def share_file(context: SparkContext, path: str) -> str:
    """Send a file of the driver to all executors; returns its name for ``shared_text``."""
    context.addFile(path)
    return path.rstrip("/").rpartition("/")[2]


def shared_text(name: str) -> str:
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return file.read()


def shared_settings(name: str) -> dict:
    return json.loads(shared_text(name))
