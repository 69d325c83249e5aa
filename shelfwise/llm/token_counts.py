"""Count the word pieces of texts without building them.

A word is cut greedily into the longest pieces of a vocabulary, from left to
right. An automaton finds how many pieces that gives in one pass over the word:
a trie of the vocabulary, where each state has a failure link to the state that
remains once its longest pieces are taken off, and the number of pieces taken
off. Both are worked out when the automaton is built.

The vocabulary is a rank file of a public byte-level tokenizer, one base64 piece
and its rank per line. It holds all 256 single bytes, so any text can be cut.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: Words with the space before them, and runs of marks, digits or white space.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_CACHED_WORDS = 200_000
MAX_CACHED_LENGTH = 32


def read_vocabulary(path: str) -> list[bytes]:
    """The pieces of a rank file."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class PieceCounter(dict):
    """Maps a word to its number of pieces; remembers short words, up to a bound."""

    def __init__(self, vocabulary: Iterable[bytes]):
        """Build the automaton; every byte that a word can hold must be a piece itself."""
        super().__init__()
        steps: list[dict[int, int]] = [{}]
        complete = [False]
        for piece in vocabulary:
            state = 0
            for byte in piece:
                if byte not in steps[state]:
                    steps[state][byte] = len(steps)
                    steps.append({})
                    complete.append(False)
                state = steps[state][byte]
            complete[state] = True
        self._steps = steps
        self._falls_to = [0] * len(steps)
        self._taken = [0] * len(steps)
        level = [0]
        while level:
            following = []
            for parent in level:
                for byte, state in steps[parent].items():
                    following.append(state)
                    if complete[state]:
                        self._taken[state] = 1
                        continue
                    taken, rest = self._taken[parent], self._falls_to[parent]
                    while byte not in steps[rest]:
                        if rest == 0:
                            raise ValueError(f"the vocabulary lacks the single byte {byte}")
                        taken, rest = taken + self._taken[rest], self._falls_to[rest]
                    self._taken[state], self._falls_to[state] = taken, steps[rest][byte]
            level = following

    def __missing__(self, word: str) -> int:
        steps, falls_to, taken = self._steps, self._falls_to, self._taken
        state = pieces = 0
        for byte in word.encode():
            while (onward := steps[state].get(byte)) is None:
                if state == 0:
                    raise ValueError(f"the vocabulary lacks the single byte {byte}")
                pieces += taken[state]
                state = falls_to[state]
            state = onward
        while state:
            pieces += taken[state]
            state = falls_to[state]
        if len(word) <= MAX_CACHED_LENGTH:
            if len(self) >= MAX_CACHED_WORDS:
                self.clear()
            self[word] = pieces
        return pieces


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Number of word pieces of every document's whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. The driver
    reads the vocabulary file and sends it to the executors. Returns ``doc_id`` and
    ``n_tokens``, one row per input row, repeated rows included; 0 for NULL and
    empty texts.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    pattern = WORDS

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = regex.compile(pattern).findall
        pieces = PieceCounter(vocabulary.value)
        for batch in batches:
            counts = [sum(map(pieces.__getitem__, words(text.as_py() or ""))) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {id_type}, n_tokens bigint")
