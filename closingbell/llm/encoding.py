"""Token ids of texts with a tokenizers file, remembering every word.

A byte-level BPE tokenizer first splits a text into words that keep their
leading space, and encodes each on its own.  A text cut at single spaces
therefore has the ids of its parts, and each distinct part is encoded once
per Python worker.  The memory is bounded; parts beyond it are encoded anew.
Texts that hold an added token's name, such as ``<|endoftext|>``, are encoded
whole: the tokenizer cuts them there first.
"""

from __future__ import annotations

import os
import re

import numpy as np
from tokenizers import Tokenizer

#: Parts that one worker remembers (about 200 bytes each).
REMEMBERED = 1_500_000

_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ɏ]+")
_INNER_SPACE = re.compile(r"(?<=\S) (?=\S)")


class _EdgeSpace(Exception):
    """A part starts or ends with white space, which joins its neighbour's."""


class _Parts(dict):
    """Ids of parts, as bytes; ``lead`` stands before each part's text."""

    def __init__(self, encoder: TextEncoder, lead: str):
        self.encoder, self.lead = encoder, lead

    def __missing__(self, part: str) -> bytes:
        if self.lead and (not part or part[0].isspace() or part[-1].isspace()):
            raise _EdgeSpace
        word = _LETTERS.match(part)
        if self.lead and word and word.end() < len(part) and part[word.end()] < "\x80":
            # Letters and what follows them are always separate words.
            ids = self[word[0]] + self.encoder.plain[part[word.end() :]]
        else:
            ids = self.encoder.whole(self.lead + part)
        if len(self) < REMEMBERED and len(part) < 200:
            self[part] = ids
        return ids


class TextEncoder:
    """Encodes texts as the tokenizer does with ``add_special_tokens=False``:
    none are added, and the names of added tokens in a text get their ids."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        added = [re.escape(x.content) for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) or "(?!)")
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.plain, self.spaced = _Parts(self, ""), _Parts(self, " ")

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def ids(self, text: str) -> np.ndarray:
        if self.added.search(text):
            return np.frombuffer(self.whole(text), self.kind)
        try:
            first, *rest = text.split(" ")
            if rest and first[-1:].isspace():
                raise _EdgeSpace
            data = self.plain[first] + b"".join(map(self.spaced.__getitem__, rest))
        except _EdgeSpace:
            first, *rest = _INNER_SPACE.split(text)
            data = self.whole(first) + b"".join([self.whole(" " + x) if x[-1].isspace() else self.spaced[x] for x in rest])
        return np.frombuffer(data, self.kind)


_encoders: dict[int, TextEncoder] = {}


def encoder(definition: str) -> TextEncoder:
    """The worker's encoder for a tokenizers file's content."""
    if hash(definition) not in _encoders:
        _encoders.clear()
        _encoders[hash(definition)] = TextEncoder(definition)
    return _encoders[hash(definition)]


def definition(path: str | None = None) -> str:
    """The content of a tokenizers file with byte-level BPE, by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()
