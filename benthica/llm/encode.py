"""Token ids of whole texts, encoded word by word with a bounded word cache.

The byte-level and word-level BPE vocabularies split a text before every space
that stands between two words, and merge only inside such a piece. Encoding
each distinct piece once therefore gives the same ids as encoding the whole
text, at a fraction of the cost. A new piece that is a plain word goes straight
to the tokenizer's merge model. Texts in which a space meets other white space,
where these rules do not hold, are encoded whole.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable

from benthica.llm.workers import kept

# Pieces kept per worker (about 200 bytes each); later ones are encoded anew each time.
CACHE_PIECES = 1_000_000
# A space before other white space or at the end of the text.
_IRREGULAR = re.compile(r" (?:\s|\Z)")
# Letters that both vocabularies treat one by one: case and accents change no neighbour.
_LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha())
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")
# Parts of a piece that are never merged: a word and the marks that close it, and single line breaks.
_CLOSED = re.compile(f"( ?[{_LETTERS}]+)([.,;:!?%*$&#]+)")
_BROKEN = re.compile(r"( ?\S+)(\n)(\S+)")


class _Pieces(dict):
    """The ids of each piece, as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.spelled = {ord(c): self._spell(c) for c in _LETTERS}
        self.spelled[32] = self._spell(" a").removesuffix(self._spell("a"))

    def _spell(self, word: str) -> str:
        """``word`` in the characters that the merge model works on."""
        normalizer = self.tokenizer.normalizer
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(word) if normalizer else word)[0][0]

    def __missing__(self, piece: str) -> bytes:
        if _PLAIN_WORD.fullmatch(piece):
            ids = array("I", [t.id for t in self.model.tokenize(piece.translate(self.spelled))]).tobytes()
        elif parts := _CLOSED.fullmatch(piece) or _BROKEN.fullmatch(piece):
            ids = b"".join([self[part] for part in parts.groups()])
        else:
            ids = array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        if len(self) < CACHE_PIECES:
            self[piece] = ids
        return ids


class Encoder:
    """Encodes texts with one tokenizer file."""

    def __init__(self, content: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(content)
        self.ids = _Pieces(self.tokenizer).__getitem__

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of every text as little-endian unsigned 32-bit integers; null counts as empty."""
        found = []
        for text in texts:
            text = text or ""
            if "\0" in text or _IRREGULAR.search(text):
                found.append(array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes())
            else:
                found.append(b"".join(map(self.ids, text.replace(" ", "\0 ").split("\0"))))
        return found


def encoder(content: str) -> Encoder:
    """The worker's encoder for one tokenizer file's content."""
    return kept(("encoder", hash(content)), lambda: Encoder(content))


from benthica.functions.tasks import ship_with_tasks

ship_with_tasks(__name__)
