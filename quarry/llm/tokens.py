"""Token ids of whole texts, from a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
SPACE = "Ġ"  # how byte-level BPE writes a space in its vocabulary

_CUT = re.compile(r" (?=\S)(?<=\S )")
_SLICE_CHARS = 1 << 20
_LONGEST_REMEMBERED = 48


def default_tokenizer() -> str:
    """Path of the tokenizer file in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def tokenizer_text(path: str) -> str:
    """Content of a tokenizer file, to be sent to executors with the task, as
    they need not see the machine's folders."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer, remembering word tokens.

    A single space between two visible characters always begins a new token, so
    the words around it can be encoded apart.  Most words of a corpus repeat:
    each goes through the tokenizer once and is remembered.  The memory is
    emptied when it holds ``remembered_words``, which changes speed only.
    A special token written out in a text gets its own id, as the tokenizer does by
    default, or is ordinary text with ``special_as_text``.
    """

    def __init__(self, definition: str, remembered_words: int = 700_000, special_as_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = special_as_text
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._special = [] if special_as_text else [token.content for token in added]
        self._limit = remembered_words
        self._memory: dict[str, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        self._after_space = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._after_space[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True

    def _ids(self, text: str) -> np.ndarray:
        encoded = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded[0].ids, dtype="<u4")

    def _learn(self, words: list[str]) -> None:
        """Encode ``words``, each after a space, in one go."""
        ids = self._ids(" " + " ".join(words))
        ends = [*(np.flatnonzero(self._after_space[ids]) * 4).tolist(), len(ids) * 4]
        raw = ids.tobytes()
        self._memory.update(zip(words, (raw[a:b] for a, b in zip(ends, ends[1:], strict=False)), strict=True))

    def _slice(self, text: str) -> bytes:
        if any(token in text for token in self._special):
            return self._ids(text).tobytes()
        first, *words = text.split(" ")
        memory = self._memory
        new = list(set(words).difference(memory))
        if not all(w and not w[0].isspace() and not w[-1].isspace() for w in new) or first[-1:].isspace():
            # White space beside a space: only the other spaces are safe cuts.
            return self._ids(text).tobytes()
        if new:
            if len(memory) + len(new) > self._limit:
                memory.clear()
                new = list(set(words))
            self._learn(new)
        out = b"".join([self._ids(first).tobytes() if first else b"", *map(memory.__getitem__, words)])
        for word in new:
            if len(word) > _LONGEST_REMEMBERED:
                del memory[word]
        return out

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text as little-endian unsigned 32-bit integers; a
        null text has none.  Long texts are encoded slice by slice."""
        text = text or ""
        if len(text) <= _SLICE_CHARS:
            return self._slice(text)
        return b"".join(self._slices(text))

    def _slices(self, text: str) -> Iterator[bytes]:
        at = 0
        while at < len(text):
            cut = _CUT.search(text, at + _SLICE_CHARS)
            end = cut.start() if cut else len(text)
            yield self._slice(text[at:end])
            at = end


_encoders: dict[str, TextEncoder] = {}


def shared_encoder(definition: str) -> TextEncoder:
    """The encoder of this Python process, kept between tasks with its memory."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = TextEncoder(definition)
    return _encoders[definition]
