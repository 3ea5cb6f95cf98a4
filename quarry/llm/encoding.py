"""Exact token ids of whole texts, with each different word encoded once."""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from quarry.llm.common import one_per_process

# Characters that splitting takes for white space and tokenizer patterns don't.
_SEPARATORS = "[\x1c-\x1f]"
# Pieces that a pattern with white space inside its matches would join.
_PROBES = (" a", "a b", " 1", " .", "a ", "\n\n", " é", ". .", "  ")
_ID = np.dtype("<u4")
# Latin letters, then marks: two tokenizer words at most. Their lower case
# doesn't depend on the letters around them.
_PLAIN = r"^(?P<stem>[A-Za-zÀ-ÖØ-öø-įĲ-ɏ]+)(?P<marks>[.,;:!?%&*#$)]*)$"


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer file (a few MB), to be broadcast to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def tokenizer_path(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def splits_at_white_space(spec: str) -> bool:
    """Whether a tokenizer drops white space before it forms tokens, so that
    the words between can be encoded one by one with the same result."""
    steps = json.loads(spec).get("pre_tokenizer") or {}
    first = (steps.get("pretokenizers") or [steps])[0]
    pattern = (first.get("pattern") or {}).get("Regex")
    if first.get("type") != "Split" or first.get("behavior") != "Removed" or not first.get("invert") or not pattern:
        return False
    return not any(re.search(r"\s", m.group()) for p in _PROBES for m in regex.finditer(pattern, p))


class Spans:
    """Runs of numbers of different lengths, one behind the other."""

    def __init__(self, values: np.ndarray, lengths: np.ndarray):
        self.values, self.lengths = values, lengths

    def take(self, rows: np.ndarray) -> Spans:
        """The runs of ``rows``, in that order."""
        lengths = self.lengths[rows]
        shift = (np.cumsum(self.lengths) - self.lengths)[rows] - (np.cumsum(lengths) - lengths)
        size = int(lengths.sum())
        kind = np.int32 if max(size, len(self.values)) < 1 << 31 else np.int64
        places = np.repeat(shift.astype(kind), lengths)
        places += np.arange(size, dtype=kind)
        return Spans(self.values[places], lengths)

    def joined(self, sizes: np.ndarray) -> Spans:
        """Each next ``sizes`` runs as one."""
        ends = np.concatenate([[0], np.cumsum(self.lengths)])[np.concatenate([[0], np.cumsum(sizes)])]
        return Spans(self.values, np.diff(ends))

    @classmethod
    def of(cls, runs: list[list[int]]) -> Spans:
        flat = np.array([i for run in runs for i in run], _ID)
        return cls(flat, np.array([len(run) for run in runs], np.int64))

    def __add__(self, other: Spans) -> Spans:
        return Spans(np.concatenate([self.values, other.values]), np.concatenate([self.lengths, other.lengths]))


class TextEncoder:
    """Encodes whole texts as the tokenizer itself does, without special tokens.

    Ids are little-endian unsigned 32-bit integers in ``bytes``. Where the
    tokenizer splits at white space, the different words of many texts are
    found first and each is encoded once. Of plain words with marks behind
    them the letters are kept apart, in lower case if the tokenizer lowers
    them, so that all forms of a word are encoded as one.
    """

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = splits_at_white_space(spec)
        self.plain = self.tokenizer.decoder is None
        self.tokens = {i: t for t, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        self.lowers = self._ids("WORD") == self._ids("word")
        # Tokens that end a run of letters; without such marks stems aren't kept apart.
        suffix = (json.loads(spec).get("model") or {}).get("end_of_word_suffix")
        self.ends = np.zeros(max(self.tokens) + 1, bool)
        if suffix and self._ids("word,") == self._ids("word") + self._ids(","):
            self.ends[[i for i, t in self.tokens.items() if t.endswith(suffix)]] = True
        self.stemmer = self._lean(spec)

    @classmethod
    def live(cls, spec: str) -> TextEncoder:
        return one_per_process("encoder", spec, lambda: cls(spec))

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _lean(self, spec: str) -> Tokenizer:
        """The tokenizer without the steps that leave lower-case Latin words
        alone, which take longer than the encoding itself."""
        lean = Tokenizer.from_str(spec)
        lean.no_truncation()
        lean.no_padding()
        lean.normalizer = normalizers.Sequence([])
        lean.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        probe = "the straße où était une niñez žluť kůň"
        same = self.lowers and lean.encode(probe, add_special_tokens=False).ids == self._ids(probe)
        return lean if same else self.tokenizer

    def _stems(self, stems: list[str]) -> Spans:
        if not stems:
            return Spans.of([])
        ids = np.array(self.stemmer.encode_batch_fast([" ".join(stems)], add_special_tokens=False)[0].ids, _ID)
        return Spans(ids, np.diff(np.flatnonzero(self.ends[ids]), prepend=-1))

    def _whole(self, texts: list[str]) -> Spans:
        return Spans.of([e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    def _words(self, words: pa.Array) -> Spans:
        """Ids of single words."""
        if not self.ends.any():
            return self._whole(words.to_pylist())
        parts = pc.extract_regex(words, _PLAIN)
        plain = parts.is_valid().to_numpy(zero_copy_only=False)
        stems, marks = parts.filter(parts.is_valid()).flatten()
        stems = (pc.utf8_lower(stems) if self.lowers else stems).dictionary_encode()
        marks = marks.dictionary_encode()
        others = words.filter(pa.array(~plain))
        pool = self._stems(stems.dictionary.to_pylist()) + self._whole(marks.dictionary.to_pylist() + others.to_pylist())
        # A plain word is its stem and its marks, any other one run.
        first, second = np.empty(len(words), np.int64), np.full(len(words), -1, np.int64)
        first[plain] = stems.indices.to_numpy()
        second[plain] = len(stems.dictionary) + marks.indices.to_numpy()
        first[~plain] = len(stems.dictionary) + len(marks.dictionary) + np.arange(len(others))
        both = np.stack([first, second], axis=1).ravel()
        return pool.take(both[both >= 0]).joined(1 + plain.astype(np.int64))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text of a string column; null counts as empty."""
        texts = texts.fill_null("")
        apart = pc.match_substring_regex(texts, _SEPARATORS).to_numpy(zero_copy_only=False) if self.by_word else np.ones(len(texts), bool)
        split = pc.utf8_split_whitespace(texts.filter(pa.array(~apart)))
        words = split.flatten().dictionary_encode()
        found = self._words(words.dictionary).take(words.indices.to_numpy()).joined(pc.list_value_length(split).to_numpy())
        found += self._whole(texts.filter(pa.array(apart)).to_pylist())
        data, ends = found.values.tobytes(), (4 * np.cumsum(found.lengths)).tolist()
        runs = [data[a:b] for a, b in zip([0, *ends], ends)]
        order = np.argsort(np.concatenate([np.flatnonzero(~apart), np.flatnonzero(apart)]))
        return [runs[i] for i in order.tolist()] if apart.any() else runs

    def decode(self, ids: bytes) -> str:
        """The text the tokenizer makes of the ids, special tokens included."""
        numbers = np.frombuffer(ids, _ID).tolist()
        if self.plain:  # without a decoder step, tokens are joined by spaces
            return " ".join(map(self.tokens.__getitem__, numbers))
        return self.tokenizer.decode(numbers, skip_special_tokens=False)
