"""Token ids of whole texts, from a ``tokenizers`` file, with the ids of words remembered.

Byte-level BPE never merges across the start of a word, so a text's ids are
those of its words in turn. Words repeat far more often than texts do; looking
them up is many times faster than encoding every text anew. Texts that hold the
name of a special token are encoded whole, as the tokenizer does it by itself.
"""

from __future__ import annotations

import functools
import os

import numpy as np

#: White space other than the single space between words. Next to a space it can join it in one token.
OTHER_SPACE = [*"\t\n\v\f\r\x1c\x1d\x1e\x1f\x85\xa0     　", *map(chr, range(0x2000, 0x200B))]
REMEMBERED = 250_000_000  # bytes that a worker process spends on words at most, besides those of one text
WORD_OVERHEAD = 150  # bytes that keeping a word takes besides its characters


def words_apart(text: str) -> bool:
    """Whether single spaces between other characters are the only spaces of ``text``."""
    if "  " in text or text[0] == " " or text[-1] == " ":
        return False
    return not any(c in text and (c + " " in text or " " + c in text) for c in OTHER_SPACE)


class WordEncoder:
    """Encodes texts to ids packed as little-endian unsigned integers of type ``dtype``."""

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.dtype = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self.starts_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.starts_word[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.words: dict[str, bytes] = {}  # ids of a word after a space
        self.held = 0  # bytes spent on them

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return np.array(ids, self.dtype).tobytes()

    def _learn(self, words: list[str]) -> None:
        """Encode new words in one run; each begins at a token that starts with a space."""
        ids = np.array(self.tokenizer.encode_batch_fast([" " + " ".join(words)], add_special_tokens=False)[0].ids)
        packed, width = ids.astype(self.dtype).tobytes(), self.dtype.itemsize
        cuts = [*(np.flatnonzero(self.starts_word[ids]) * width).tolist(), len(packed)]
        self.words.update(zip(words, (packed[a:b] for a, b in zip(cuts, cuts[1:])), strict=True))
        self.held += len(packed) + sum(map(len, words)) + WORD_OVERHEAD * len(words)

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole ``text``; none for null or empty text."""
        if not text:
            return b""
        if not words_apart(text) or any(name in text for name in self.special):
            return self._whole(text)
        first, *words = text.split(" ")
        try:
            rest = b"".join(map(self.words.__getitem__, words))
        except KeyError:
            if self.held > REMEMBERED:
                self.words.clear()
                self.held = 0
            self._learn(list(set(words).difference(self.words)))
            rest = b"".join(map(self.words.__getitem__, words))
        return self._whole(first) + rest


@functools.lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for each worker process; its memory serves all tasks that run there."""
    return WordEncoder(tokenizer_json)


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()
