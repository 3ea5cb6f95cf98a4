"""Count the pieces a unigram tokenizer would make, without making them."""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.llm.common import WordMemo, one_per_process, texts

MARK = "▁"  # stands for the white space before a word
UNKNOWN_PENALTY = 10.0


@dataclass
class UnigramVocabulary:
    """Pieces with their log-probabilities."""

    pieces: dict[str, float]
    key: str = field(default_factory=lambda: uuid.uuid4().hex)


def read_vocabulary(path: str) -> UnigramVocabulary:
    """Pieces of a SentencePiece file as a unigram vocabulary.

    A file of merges ranks its pieces by frequency instead of giving their
    probabilities; by Zipf's law a piece then has the log-probability
    -log(rank + 1), up to a constant. Control and byte pieces are left out.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    usual = [
        i for i in range(model.vocab_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))
    ]
    scores = {model.id_to_piece(i): model.get_score(i) for i in usual}
    if min(scores.values()) < -1000:  # ranks, not log-probabilities
        scores = {p: -math.log(1.0 - s) - 1.0 for p, s in scores.items()}
    return UnigramVocabulary(scores)


class PieceCounter:
    """Counts the pieces of the best segmentation of single words.

    An automaton lists all vocabulary pieces inside a word. For every end, the
    best score so far and its number of pieces are carried on. As in the
    tokenizers library, of equal scores the one whose last piece starts first
    wins, a character that is no piece itself scores the least piece score
    less ten, and unknown characters in a row count as one piece.
    """

    def __init__(self, vocabulary: UnigramVocabulary):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        if vocabulary.pieces:
            self.automaton.make_automaton()
        self.empty = not vocabulary.pieces
        self.unknown = min(vocabulary.pieces.values(), default=0.0) - UNKNOWN_PENALTY

    def count(self, word: str) -> int:
        word = MARK + word
        n = len(word)
        best = [0.0] + [-math.inf] * n
        pieces = [0] * (n + 1)
        strange = [False] * (n + 1)  # the last piece is unknown characters
        single = False
        done = 0

        def close(end: int) -> None:
            """The matches that end at ``end`` are known; add an unknown one."""
            if not single:
                score = best[end - 1] + self.unknown
                # It starts last, so it only wins by a higher score.
                if score > best[end]:
                    best[end] = score
                    pieces[end] = pieces[end - 1] + (not strange[end - 1])
                    strange[end] = True

        for last, (size, score) in () if self.empty else self.automaton.iter(word):
            end = last + 1
            while done + 1 < end:
                done += 1
                close(done)
                single = False
            # Matches of one end come longest first: the earliest start first.
            total = best[end - size] + score
            if total > best[end]:
                best[end], pieces[end], strange[end] = total, pieces[end - size] + 1, False
            single = single or size == 1
        while done < n:
            done += 1
            close(done)
            single = False
        return pieces[n]


def token_count(text: Column, vocabulary: UnigramVocabulary) -> Column:
    """Number of unigram pieces of each whole text.

    Words are what lies between white space; each gets a mark in front and is
    cut on its own, once for all its repeats. Null and empty texts count zero.
    """

    @F.arrow_udf("bigint")
    def count(column: pa.Array) -> pa.Array:
        counts = one_per_process("pieces", vocabulary.key, lambda: WordMemo(PieceCounter(vocabulary).count))
        out = []
        for content in texts(column):
            counts.make_room()
            out.append(sum([counts[w] for w in content.split()]))
        return pa.array(out, pa.int64())

    return count(text)
