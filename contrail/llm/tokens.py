"""Exact token ids of whole texts, encoding each distinct word once.

A tokenizer that drops white space and never joins text across it gives a text
the concatenation of its words' ids. ``WordEncoder`` uses this: the tokenizers
library encodes the distinct words of many texts together and a bounded memo
supplies repeats. For any other tokenizer the library encodes whole texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import compress, repeat
from operator import is_
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_END = "</w>"
# Separators that str.split() treats as white space and tokenizers as symbols.
_CONTROL_SEPARATORS = re.compile("[\x1c-\x1f]")
# Latin letters that keep their length in lower case, then ASCII punctuation but no apostrophe.
PLAIN_WORD = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-įı-ɏ]+)(?P<tail>[!-&(-/:-@\[-`{-~]*)$"
GROUP_CHARS = 4 << 20


def load_tokenizer_json(path: str) -> str:
    """The tokenizer file's content, read once so tasks need no access to the file."""
    return Path(path).read_text(encoding="utf-8")


def _ids_bytes(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without added special tokens.

    ``memo_words`` bounds the memo (about 250 bytes a word). A full memo becomes the older half of
    two, so words in use stay known.
    """

    def __init__(self, tokenizer_json: str, memo_words: int = 500_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.memo_words = memo_words
        self.memo: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}
        self._tails: dict[str, bytes | None] = {"": b""}
        normal = self.tokenizer.normalizer
        self._ignores_case = normal is not None and normal.normalize_str("AZÉŽ") == normal.normalize_str("azéž")
        self.splits_at_space = self._splits_at_space()
        vocab = self.tokenizer.get_vocab(with_added_tokens=False)
        self._ends_word = np.zeros(max(vocab.values(), default=0) + 1, dtype=bool)
        for token, i in vocab.items():
            self._ends_word[i] = token.endswith(WORD_END)

    def _splits_at_space(self) -> bool:
        def ids(t):
            return self.tokenizer.encode(t, add_special_tokens=False).ids
        parts = ("An", "own", "it's", "(7,", "é-b")
        alone = [i for p in parts for i in ids(p)]
        return not ids(" \n\t") and all(ids(gap.join(parts)) == alone for gap in (" ", "\n", " \t  "))

    def encode_text(self, text: str) -> bytes:
        return _ids_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _tail(self, tail: str) -> bytes | None:
        """The ids of closing punctuation if it always has ids of its own."""
        if tail not in self._tails:
            ids = self.encode_text(tail)
            self._tails[tail] = ids if self.encode_text("own" + tail) == self.encode_text("own") + ids else None
        return self._tails[tail]

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Ids of each word. Most words are Latin letters with or without closing punctuation;
        only the distinct parts are looked up or encoded."""
        low = pc.ascii_lower(words) if self._ignores_case else words
        parts = pc.extract_regex(low, PLAIN_WORD)
        tails = pc.fill_null(parts.field("tail"), "").dictionary_encode()
        tail_ids = [self._tail(t) for t in tails.dictionary.to_pylist()]
        apart = pc.and_(parts.is_valid(), pa.array([i is not None for i in tail_ids], pa.bool_()).take(tails.indices))
        letters = pc.if_else(apart, parts.field("letters"), words).dictionary_encode()
        closing = pc.if_else(apart, pa.array([i or b"" for i in tail_ids], pa.large_binary()).take(tails.indices), pa.scalar(b"", pa.large_binary()))
        known = pa.array(self._known(letters.dictionary.to_pylist()), pa.large_binary())
        return pc.binary_join_element_wise(known.take(letters.indices), closing, pa.scalar(b"", pa.large_binary()))

    def _known(self, words: list[str]) -> list[bytes]:
        """The ids of each of some distinct words, from the memo where possible."""
        if len(self.memo) > self.memo_words:
            self.memo, self.older = {"": b""}, self.memo
        ids = list(map(self.memo.get, words))
        letters, rest = [], []
        for word in compress(words, map(is_, ids, repeat(None))):
            if word in self.older:
                self.memo[word] = self.older[word]
            else:
                (letters if word.isalpha() else rest).append(word)
        self._learn_letters(letters)
        self.memo.update(zip(rest, (_ids_bytes(e.ids) for e in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False))))
        return [self.memo[w] if i is None else i for w, i in zip(words, ids)]

    def _learn_letters(self, words: list[str]) -> None:
        """Encode words joined by spaces, many a call, and cut where a token ends a word."""
        for i in range(0, len(words), 200):
            some = words[i:i + 200]
            ids = np.array(self.tokenizer.encode(" ".join(some), add_special_tokens=False).ids, dtype="<u4")
            cuts = np.flatnonzero(self._ends_word[ids]) + 1
            if len(cuts) != len(some):  # a vocabulary without word-end marks
                self.memo.update((w, self.encode_text(w)) for w in some)
                continue
            data, start = ids.tobytes(), 0
            for w, end in zip(some, (4 * cuts).tolist()):
                self.memo[w] = data[start:end]
                start = end

    def encode(self, text: str | None) -> bytes:
        """The ids of one whole text; a null text is empty."""
        return next(self.encode_texts([text]))

    def encode_texts(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each whole text, in order; texts are handled some megabytes at a time."""
        group, size = [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size > GROUP_CHARS:
                yield from self._encode_group(group)
                group, size = [], 0
        if group:
            yield from self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> Iterator[bytes]:
        """Arrow splits the texts into words and lines up the ids of the distinct ones."""
        whole = [not self.splits_at_space or bool(_CONTROL_SEPARATORS.search(t)) for t in texts]
        split = pc.utf8_split_whitespace(pa.array(["" if w else t for t, w in zip(texts, whole)], pa.large_string()))
        words = split.flatten().dictionary_encode()
        ids = self.encode_words(words.dictionary).take(words.indices)
        places = np.frombuffer(ids.buffers()[1], dtype="int64")[split.offsets.to_numpy()]
        data = memoryview(ids.buffers()[2] or b"")
        for i, (text, is_whole) in enumerate(zip(texts, whole)):
            yield self.encode_text(text) if is_whole else bytes(data[places[i]:places[i + 1]])


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others, in order, from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(hidden)}


class TokenCounter:
    """Counts tokens with a table of strings proven to be one whole token.

    The proof encodes the text of every vocabulary entry that ends a word and keeps
    those that come back as exactly that entry. Words in the table count as one token
    without any merging; only the other words are merged, once each.
    """

    def __init__(self, tokenizer_json: str, memo_words: int = 500_000):
        self.encoder = WordEncoder(tokenizer_json, memo_words)
        self.whole = self._prove_whole_tokens() if self.encoder.splits_at_space else {}
        self.counts = dict(self.whole)

    def _prove_whole_tokens(self) -> dict[str, int]:
        raw = _byte_of_symbol()
        surface = {}
        for token, i in self.encoder.tokenizer.get_vocab(with_added_tokens=False).items():
            chars = token.removesuffix(WORD_END)
            if chars and chars != token and all(c in raw for c in chars):
                text = bytes(raw[c] for c in chars).decode("utf-8", errors="replace")
                if "\ufffd" not in text and text.split() == [text]:
                    surface[text] = i
        encoded = self.encoder.tokenizer.encode_batch(list(surface), add_special_tokens=False)
        return {text: 1 for (text, i), e in zip(surface.items(), encoded) if e.ids == [i]}

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if not self.encoder.splits_at_space or _CONTROL_SEPARATORS.search(text):
            return len(self.encoder.encode_text(text)) // 4
        words = text.split()
        counts = list(map(self.counts.get, words))
        rest = list(compress(words, map(is_, counts, repeat(None))))
        if not rest:
            return sum(counts)
        if len(self.counts) > self.encoder.memo_words:
            self.counts = dict(self.whole)
        new = list(set(rest).difference(self.counts))
        sizes = pc.binary_length(self.encoder.encode_words(pa.array(new, pa.large_string())))
        self.counts.update(zip(new, (sizes.to_numpy() // 4).tolist()))
        return sum(filter(None, counts)) + sum(map(self.counts.__getitem__, rest))


def _one_thread() -> None:
    """Spark runs a task on every core; threads of the tokenizers library would only compete with them."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for each Python worker, so its memo serves all tasks that the worker runs."""
    _one_thread()
    return WordEncoder(tokenizer_json)


@lru_cache(maxsize=1)
def worker_counter(tokenizer_json: str) -> TokenCounter:
    _one_thread()
    return TokenCounter(tokenizer_json)
