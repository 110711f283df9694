"""Token ids of whole texts from a tokenizer file of the tokenizers library."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain
from struct import pack

import numpy as np

# A word with the blanks before it, in texts without other white space.
UNIT = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
OTHER_SPACE = re.compile(r"[^\S \n]")
# A blank and Latin letters, which the split pattern keeps together, and a mark that it sets apart.
PLAIN_WORD = re.compile(r"( [A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
REMEMBERED_UNITS = 400_000
TEXTS_AT_ONCE = 200


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts as little-endian unsigned 32-bit ids, special-token strings as ordinary text.

    A byte-level BPE tokenizer that splits by its own pattern never joins a
    word to the blank after it, so a text's ids are those of its words in
    turn.  Words met before are looked up; the memory is emptied when full.
    Other tokenizers, and texts with unusual white space, are encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            settings = json.load(f)
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        split = settings["pre_tokenizer"] or {}
        self.by_word = (
            settings["normalizer"] is None
            and split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split["add_prefix_space"]
            and settings["model"]["type"] == "BPE"
        )
        self.known: dict[str, bytes] = {}
        self.numbers = [pack("<I", i) for i in range(max(settings["model"]["vocab"].values()) + 1)] if self.by_word else []
        self.marks = {m: self._ids(m).tobytes() for m in ("", ".", ",")}
        # Byte-level vocabularies write the 68 bytes that don't print as the characters from U+0100 on.
        printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printed]
        self.letters = {b: chr(b) for b in printed} | {b: chr(256 + i) for i, b in enumerate(others)}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _learn(self, units: list[str]) -> None:
        """Encode new words: plain ones by the model alone, which is quicker, the others in full."""
        split, match, numbers = self.tokenizer.model.tokenize, PLAIN_WORD.fullmatch, self.numbers
        letters, known, marks, blank = self.letters, self.known, self.marks, self.letters[32]
        rest = []
        for unit in units:
            if plain := match(unit):
                word, mark = plain.groups()
                if not mark or word not in known:
                    shown = blank + word[1:] if word.isascii() else word.encode().decode("latin-1").translate(letters)
                    known[word] = b"".join([numbers[t.id] for t in split(shown)])
                if mark:
                    known[unit] = known[word] + marks[mark]
            else:
                rest.append(unit)
        for unit, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False), strict=True):
            self.known[unit] = pack(f"<{len(found.ids)}I", *found.ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return [self._ids(t).tobytes() for t in texts]
        out: list[bytes] = []
        for i in range(0, len(texts), TEXTS_AT_ONCE):
            parts = [None if OTHER_SPACE.search(t) else UNIT.findall(t) for t in texts[i : i + TEXTS_AT_ONCE]]
            if len(self.known) > REMEMBERED_UNITS:
                self.known.clear()
            self._learn(list(set(chain.from_iterable(filter(None, parts))).difference(self.known)))
            look_up = self.known.__getitem__
            out += [
                self._ids(t).tobytes() if p is None else b"".join(map(look_up, p))
                for t, p in zip(texts[i : i + TEXTS_AT_ONCE], parts, strict=True)
            ]
        return out


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of this Python process for one tokenizer file."""
    return Encoder(path)
