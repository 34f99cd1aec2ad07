"""How a byte-pair vocabulary file prepares text before any merging."""

from __future__ import annotations

import json

import regex
from tokenizers import Tokenizer


def _word_pattern(splitter: dict | None) -> str | None:
    """The pattern whose matches are a vocabulary's words, if it splits by just that
    and then spells words as bytes; matching here is several times faster."""
    steps = (splitter or {}).get("pretokenizers") or []
    if [s["type"] for s in steps] == ["Split", "ByteLevel"]:
        split, spell = steps
        if split["invert"] and split["behavior"] == "Removed" and "Regex" in split["pattern"]:
            if not spell["use_regex"] and not spell["add_prefix_space"]:
                return split["pattern"]["Regex"]
    return None


def _only_lowers_ascii(normalizer: dict | None) -> bool:
    """Whether ASCII text without white space comes out of the normaliser in lower case and otherwise unchanged."""
    steps = (normalizer or {}).get("normalizers") or []
    other = [s for s in steps if s["type"] not in ("NFC", "NFKC", "Lowercase")]
    return len(other) < len(steps) and "Lowercase" in {s["type"] for s in steps} and all(
        s["type"] == "Replace" and s["pattern"] == {"Regex": r"\s+"} for s in other
    )


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies spell each byte as one printable letter: printable
    Latin-1 characters as themselves, the others in order from U+0100."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in own)
    return {b: chr(b) for b in own} | {b: chr(0x100 + i) for i, b in enumerate(others)}


class Vocabulary:
    """A byte-pair vocabulary in the ``tokenizers`` JSON layout.

    ``drops_space`` tells whether white space never reaches a token; a text's
    tokens are then those of its words, one after the other.
    """

    def __init__(self, spec: str):
        parts = json.loads(spec)
        self.model = parts["model"]
        if self.model["type"] != "BPE":
            raise ValueError(f"a byte-pair vocabulary is needed, not {self.model['type']}")
        self.library = Tokenizer.from_str(spec)
        self._normalizer = self.library.normalizer
        self._splitter = self.library.pre_tokenizer
        self._lowers_ascii = _only_lowers_ascii(parts["normalizer"])
        pattern = _word_pattern(parts["pre_tokenizer"])
        self._find_words = regex.compile(pattern).findall if pattern else None
        self._letters = _byte_letters()
        self._added = {t["content"]: t["id"] for t in parts.get("added_tokens") or []}
        either = "|".join(map(regex.escape, sorted(self._added, key=len, reverse=True)))
        self._split_added = regex.compile(f"({either})").split if either else None
        self._added_start = {name[0] for name in self._added}
        self.drops_space = len("".join(self._words("a b"))) == 2

    def pieces(self, text: str) -> list[str | int]:
        """A text's words, spelt one letter a byte, within which symbols merge, and
        the ids of special strings found in it, in order."""
        if self._split_added is None or self._added_start.isdisjoint(text):
            return self._words(text)
        out: list[str | int] = []
        for part in self._split_added(text):
            if part in self._added:
                out.append(self._added[part])
            elif part:
                out += self._words(part)
        return out

    def _words(self, text: str) -> list[str]:
        plain = text.isascii()
        if plain and self._lowers_ascii and " " not in text:
            text = text.lower()
        elif self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._find_words is None:
            return [w for w, _ in self._splitter.pre_tokenize_str(text)] if self._splitter is not None else [text]
        words = self._find_words(text)
        if plain and text.isprintable() and " " not in text:
            return words  # printable ASCII is spelt as itself
        return [w.encode("utf-8").decode("latin-1").translate(self._letters) for w in words]
