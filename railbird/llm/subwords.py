"""Subword ids of a word-level BPE vocabulary file, word by word and with a cache of words.

The vocabulary ends words with ``</w>`` and drops white space, so a text's ids are those of its words in turn.
Most words are new to a task only once; encoding each word on its own and remembering it is several times faster
than encoding whole texts.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable

import regex
import tiktoken
from tokenizers import Tokenizer

#: How the vocabulary's tokenizer splits words before it merges, as its file states it.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"
#: Latin letters end here. Words with later characters, or with a special token's opening, are left to the library.
PLAIN = re.compile(r"(?!.*<\|)[\x21-\x7e\xa1-ɏ]+")
#: Control characters that Python takes for white space and the tokenizer does not.
SEPARATORS = re.compile(r"[\x1c-\x1f]")


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def merge_ranks(definition: str, limit: int | None = None) -> dict[bytes, int]:
    """The vocabulary's first ``limit`` tokens in the order of their merges, as bytes with their ranks.

    A line feed, which no word holds, stands for the end of a word.  A shorter list is a vocabulary too, of shorter
    subwords.
    """
    symbols = _byte_symbols()
    letters = sorted(symbols, key=symbols.get)
    merges = ("".join(m if isinstance(m, list) else m.split(" ")) for m in json.loads(definition)["model"]["merges"])
    ranks: dict[bytes, int] = {}
    for token in (*letters, *(c + WORD_END for c in letters), *merges):
        if len(ranks) == limit:
            break
        name = token.removesuffix(WORD_END)
        ranks.setdefault(bytes(symbols[c] for c in name) + b"\n" * (name != token), len(ranks))
    return ranks


def piece_encoder(ranks: dict[bytes, int], pattern: str = PIECES) -> Callable[[str], list[int]]:
    """Encodes one word to ranks, piece by piece; characters outside of all pieces are left out."""
    encoding = tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})
    pieces = regex.compile(pattern)

    def encode(word: str) -> list[int]:
        found = pieces.findall(word)
        return encoding.encode_ordinary("\n".join(found) + "\n") if found else []

    return encode


class WordEncoder:
    """Encodes text to the ids that ``tokenizers`` gives for the same file without special tokens.

    ``definition`` is the content of the vocabulary file.  Ids are returned as little-endian unsigned 32-bit bytes.
    """

    def __init__(self, definition: str, cached_words: int = 400_000):
        self.library = Tokenizer.from_str(definition)
        self.cached_words = cached_words
        self.cache: dict[str, bytes] = {}
        vocab, names = self.library.get_vocab(), {b: c for c, b in _byte_symbols().items()}
        ranks = merge_ranks(definition)
        self.ids = [
            vocab["".join(names[b] for b in token.removesuffix(b"\n") or token[:1]) + WORD_END * (len(token) > 1 and token.endswith(b"\n"))].to_bytes(4, "little")
            for token in ranks
        ]
        self.encode_word = piece_encoder(ranks)

    def _library_ids(self, text: str) -> bytes:
        return b"".join(i.to_bytes(4, "little") for i in self.library.encode(text, add_special_tokens=False).ids)

    def _word(self, word: str) -> bytes:
        if not PLAIN.fullmatch(word):
            return self._library_ids(word)
        return b"".join([self.ids[i] for i in self.encode_word(unicodedata.normalize("NFC", word).lower())])

    def encode(self, text: str) -> bytes:
        if SEPARATORS.search(text):
            return self._library_ids(text)
        words, cache = text.split(), self.cache
        try:
            return b"".join([cache[w] for w in words])
        except KeyError:
            pass
        if len(cache) > self.cached_words:
            cache.clear()
        for word in words:
            if word not in cache:
                cache[word] = self._word(word)
        return b"".join([cache[w] for w in words])
