"""Token ids of whole texts with a vocabulary file of the tokenizers library."""

from __future__ import annotations

import array
import os
import re
from collections.abc import Iterable
from itertools import batched

# White space and the word after it. No pre-tokenizer that splits at white space
# joins a word to the space behind it, so such pieces can be encoded one by one.
PIECE = re.compile(r"\s*\S+|\s+$")
PROBE = "It's  a test,\n\n 3 words \t and ÉTÉ x 　 end. "
# Words remembered by one Python worker, about 200 bytes each: those used lately, and as many used before them.
REMEMBERED = 100_000
# Words encoded at a time; what the tokenizer returns for each takes far more memory than its ids.
WORDS_AT_ONCE = 8_192
_ENCODERS: dict[str, WordEncoder] = {}


def vocabulary(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder``, by default that of TOKENIZER_DIR.

    Read where the job is planned, so executors need no such folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def word_encoder(content: str) -> WordEncoder:
    """The encoder of a tokenizer file that this Python process already has; tasks share the words it knows."""
    if content not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[content] = WordEncoder(content)
    return _ENCODERS[content]


class WordEncoder:
    """Encodes texts and remembers the ids of the words seen."""

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = True
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.by_word = self._direct([PROBE])[0] == self._joined([PROBE])[0]

    def _direct(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array.array("I", e.ids).tobytes() for e in encoded]

    def _joined(self, texts: list[str]) -> list[bytes]:
        pieces = [PIECE.findall(text) for text in texts]
        if len(self.words) > REMEMBERED:
            self.words, self.older = {}, self.words
        needed = set().union(*pieces) - self.words.keys()
        known = needed & self.older.keys()
        self.words.update((word, self.older[word]) for word in known)
        new = list(needed - known)
        for some in batched(new, WORDS_AT_ONCE):
            self.words.update(zip(some, self._direct(list(some)), strict=True))
        known = self.words.__getitem__
        return [b"".join(map(known, words)) for words in pieces]

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids per text; null is an empty text."""
        found: list[bytes] = []
        group: list[str] = []
        size = 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size > 1_000_000:
                found += self._joined(group) if self.by_word else self._direct(group)
                group, size = [], 0
        return found + (self._joined(group) if self.by_word else self._direct(group))
