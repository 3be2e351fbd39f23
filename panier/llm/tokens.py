"""Encoding texts with a `tokenizers` file inside Spark tasks."""

from __future__ import annotations

import json
import os
import re
import struct
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# Where Python's `\w`, `\d` and `\s` agree with the letter, number and space
# classes of the byte-level split: ASCII and the accented Latin letters.
_OTHER = re.compile(r"[^\t-\r\x20-\x7eÀ-ɏ]")
_WORDS = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")

# Words remembered per Python worker, about 250 bytes each. Idle workers keep them.
MAX_WORDS = 1 << 19


def tokenizer_json(path: str | None = None) -> str:
    """The content of a `tokenizers` file, read where this is called, so that
    executors need no copy of the file. Default: the byte-level vocabulary in
    the folder that TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        return f.read()


class Memo(dict):
    """Remembers what `encode` returns for each word, up to `size` of them."""

    def __init__(self, encode, size: int = MAX_WORDS):
        super().__init__()
        self.encode, self.size = encode, size

    def __missing__(self, word):
        if len(self) >= self.size:
            self.clear()
        value = self[word] = self.encode(word)
        return value


class WordEncoder:
    """Encodes whole texts, each distinct word once.

    A byte-level BPE never merges across the words of its split pattern, so
    a text's ids are its words' ids in a row. Texts with characters for which
    the fast split here might differ, and vocabularies of another kind, go
    through the tokenizer as a whole. Strings of special tokens are ordinary
    text, unless `special_tokens` asks for these tokens, as the tokenizer
    itself does by default.
    """

    def __init__(self, content: str, memory: int = MAX_WORDS, special_tokens: bool = False):
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = not special_tokens
        kind = json.loads(content)
        # Strings that are a token of their own wherever they occur.
        self.whole = [t["content"] for t in kind.get("added_tokens") or [] if special_tokens or not t["special"]]
        split = kind.get("pre_tokenizer") or {}
        self.by_word = (
            split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space", True)
            and kind.get("normalizer") is None
            and kind["model"].get("type", "BPE") == "BPE"
        )
        plain = map(chr, [*range(9, 14), *range(32, 127), *range(0xC0, 0x250)])
        if self.by_word:
            self.byte_form = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in plain}
        self.ids_of = Memo(self._word_ids, memory).__getitem__
        self.steps_of = Memo(self._word_steps, memory).__getitem__

    def _word_ids(self, word: str) -> bytes:
        ids = [t.id for t in self.tokenizer.model.tokenize(word.translate(self.byte_form))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word_steps(self, word: str) -> bytes:
        starts = [s for s, _ in self.tokenizer.encode(word, add_special_tokens=False).offsets]
        return np.diff(np.array([*starts, len(word)], "<i4")).tobytes()

    def _is_plain(self, text: str) -> bool:
        return self.by_word and not _OTHER.search(text) and not any(t in text for t in self.whole)

    def ids(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if self._is_plain(text):
            return b"".join(map(self.ids_of, _WORDS.findall(text)))
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def starts(self, text: str | None) -> np.ndarray:
        """For each token of the text, the position of the character it starts in."""
        if not text:
            return np.zeros(0, np.int64)
        if self._is_plain(text):
            steps = np.frombuffer(b"".join(map(self.steps_of, _WORDS.findall(text))), "<i4").astype(np.int64)
            return np.cumsum(steps) - steps
        return np.array([s for s, _ in self.tokenizer.encode(text, add_special_tokens=False).offsets], np.int64)


@lru_cache(maxsize=2)
def encoder(content: str, special_tokens: bool = False) -> WordEncoder:
    """One encoder per Python worker, which keeps its words across tasks."""
    return WordEncoder(content, special_tokens=special_tokens)
