"""Token ids of whole texts, word by word.

The tokenizer never joins characters across white space, so a text's ids are
the ids of its words in order.  Words repeat far more often than texts, so each
worker keeps the ids of words it has met.
"""

from __future__ import annotations

import re
from array import array

from tokenizers import Tokenizer

#: Words kept by one worker; beyond that it starts afresh.
CACHED_WORDS = 600_000

#: Letters that lower-casing maps one to one and normalization leaves alone,
#: and the marks that may follow them.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-įı-ſ]+)([.,;:!?|]*)")

def _byte_letters() -> dict[int, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves; the others take the letters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


class WordTokenizer(dict):
    """Ids of texts under the word-end BPE vocabulary in ``path`` (a tokenizers file).

    As a mapping it holds the ids of the words met so far.
    """

    def __init__(self, path: str):
        super().__init__()
        self._whole = Tokenizer.from_file(path)
        self._model = self._whole.model
        self._letters = _byte_letters()

    def _part(self, text: str) -> list[int]:
        letters = text.lower().encode().decode("latin-1").translate(self._letters)
        return [t.id for t in self._model.tokenize(letters)]

    def __missing__(self, word: str) -> bytes:
        plain = _PLAIN.fullmatch(word)
        if plain:
            ids = self._part(plain[1]) + (self._part(plain[2]) if plain[2] else [])
        else:
            ids = self._whole.encode(word, add_special_tokens=False).ids
        self[word] = found = array("I", ids).tobytes()
        return found

    def ids(self, text: str) -> bytes:
        """The ids of ``text`` as unsigned 32-bit integers, one after another."""
        if len(self) > CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").replace("\t", " ").split(" ")))
