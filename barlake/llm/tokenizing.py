"""Token ids of whole text columns with a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import re
import struct
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Words kept by a worker, about 200 bytes each, twice.
_KEPT_WORDS = 400_000


class WordIds(dict):
    """The token ids of white-space separated words, as little-endian bytes.

    For vocabularies that drop white space, the ids of a text are those of its
    words in a row.  Words repeat, so each is encoded once while it is kept.
    Use :func:`word_ids` to share one instance among a worker's tasks.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        settings = json.loads(self.tokenizer.to_str())
        special = [re.escape(t["content"]) for t in settings["added_tokens"]]
        # Letters beyond Latin take the general path: Unicode tables may differ.
        self.general = re.compile("|".join([*special, "[^\\0-\u024f]"]))
        self.pattern = _split_pattern(settings)
        if self.ids("a b") != self.ids("a") + self.ids("b") or self.ids(" \n"):
            raise ValueError(f"{path} gives ids to white space")
        self.units: dict[str, bytes] = {}
        self.symbols = _Symbols()

    def ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def of_text(self, text: bytes) -> bytes:
        """The ids of a whole UTF-8 text."""
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= _KEPT_WORDS:
            self.clear()
        found = self[word] = self._word(word.decode())
        return found

    def _word(self, word: str) -> bytes:
        if self.pattern is None or self.general.search(word):
            return self.ids(word)
        # These letters are composed already, so lower case is all that the vocabulary's normalizer adds.
        plain = word.lower()
        if plain.isalpha():
            return self.units.get(plain) or self._unit(plain)
        return b"".join([self.units.get(unit) or self._unit(unit) for unit in self.pattern.findall(plain)])

    def _unit(self, unit: str) -> bytes:
        if len(self.units) >= _KEPT_WORDS:
            self.units.clear()
        symbols = unit if unit.isascii() and unit.isprintable() else unit.translate(self.symbols)
        ids = [t.id for t in self.model.tokenize(symbols)]
        found = self.units[unit] = struct.pack(f"<{len(ids)}I", *ids)
        return found


class _Symbols(dict):
    """The characters that stand for the bytes of a character in a byte-level vocabulary, by code point."""

    level = ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, code: int) -> str:
        found = self[code] = self.level.pre_tokenize_str(chr(code))[0][0]
        return found


def _split_pattern(settings: dict):
    """The pattern of a lower-casing vocabulary's units, or None for other kinds."""
    steps = (settings["pre_tokenizer"] or {}).get("pretokenizers", [])
    names = [n["type"] for n in (settings["normalizer"] or {}).get("normalizers", [])]
    if [s["type"] for s in steps] != ["Split", "ByteLevel"] or names != ["NFC", "Replace", "Lowercase"]:
        return None
    split, level = steps
    plain = split["invert"] and split["behavior"] == "Removed" and not level["use_regex"] and not level["add_prefix_space"]
    return regex.compile(split["pattern"]["Regex"]) if plain else None


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    return WordIds(path)
