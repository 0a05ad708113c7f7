"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton over the vocabulary finds every piece that ends at
each character. A dynamic program carries only the best score and its number
of pieces. Ties go as in a unigram tokenizer that extends paths from left to
right and replaces one only by a better one: the longest last piece wins. A
character that no one-character piece covers may stand alone at a penalty and
then counts one token per UTF-8 byte.

Spaces become the word mark and begin a new word, and no piece crosses into the
next word, so words are counted apart and frequent ones only once per worker.

Null and empty texts have 0 tokens. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benthica.llm.workers import kept

WORD_MARK = "▁"
# How far below the lowest score of the vocabulary an unknown character is.
UNKNOWN_PENALTY = 10.0
# Words remembered per worker, and the longest of them.
_REMEMBERED, _LONGEST = 1_000_000, 64


class UnigramCounter:
    """Counts the tokens of texts under (piece, score) pairs."""

    def __init__(self, vocabulary: Sequence[tuple[str, float]]):
        import ahocorasick
        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min((score for _, score in vocabulary), default=0.0) - UNKNOWN_PENALTY
        self.words: dict[str, int] = {}

    def _count(self, word: str) -> int:
        """The tokens of one marked word."""
        scores, counts = [0.0], [0]
        ends: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, piece in self.matches.iter(word):
            ends[end].append(piece)
        for end, pieces in enumerate(ends):
            best, count, alone = None, 0, False
            for length, score in sorted(pieces, reverse=True):
                total = scores[end + 1 - length] + score
                alone |= length == 1
                if best is None or total > best:
                    best, count = total, counts[end + 1 - length] + 1
            if not alone and (best is None or scores[end] + self.unknown > best):
                best, count = scores[end] + self.unknown, counts[end] + len(word[end].encode())
            scores.append(best)
            counts.append(count)
        return counts[-1]

    def count(self, text: str | None) -> int:
        """The tokens of a whole text."""
        if not text:
            return 0
        words = text.replace(WORD_MARK, " ").split(" ")
        if not words[0]:
            del words[0]
        total, known = 0, self.words
        for word in words:
            n = known.get(word)
            if n is None:
                n = self._count(WORD_MARK + word)
                if len(known) < _REMEMBERED and len(word) <= _LONGEST:
                    known[word] = n
            total += n
        return total


def count_tokens(docs: DataFrame, vocabulary: Sequence[tuple[str, float]]) -> DataFrame:
    """(doc_id, n_tokens, n_chars) for each row of ``docs`` (doc_id, text)."""
    vocabulary = tuple(vocabulary)

    def count(batches):
        counter = kept(("unigram", hash(vocabulary)), lambda: UnigramCounter(vocabulary))
        for batch in batches:
            texts = batch["text"].to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(counter.count, texts), pa.int64()),
                 pa.array([len(t or "") for t in texts], pa.int64())], ["doc_id", "n_tokens", "n_chars"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_tokens long, n_chars long")


def sentencepiece_vocabulary(path: str) -> list[tuple[str, float]]:
    """The (piece, score) pairs of a sentencepiece model file."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


from benthica.functions.tasks import ship_with_tasks

ship_with_tasks(__name__)
