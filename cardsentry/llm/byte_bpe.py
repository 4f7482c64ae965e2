"""Exact byte-level BPE over whole texts, built on the ``tokenizers`` library.

Byte-level tokenizers cut a text into pre-tokens before merging bytes, and every space that stands
before a visible character starts a new one. A text can therefore be cut at those spaces, each
distinct piece tokenised once, and the ids of a text put together from the pieces: the result is
the same as that of the library on the whole text, at a fraction of its time, because words repeat.
"""

from __future__ import annotations

import base64
import codecs
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

# The split pattern that the byte-level vocabularies were built with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Everything that Python or the tokenizers call white space; a space before one of these starts no piece.
_WHITE = r"\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_RUN = re.compile(f" [{_WHITE}]")
_CUT = re.compile(f" (?=[^{_WHITE}])")
_BLOCK = 1 << 20  # characters of a text that are cut up at a time
_CACHED = 600_000  # pieces whose ids a worker keeps


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes follow from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def blocks(text: str) -> Iterator[str]:
    """Cut a very long text at piece borders into blocks of about a million characters."""
    at = 0
    while len(text) - at > _BLOCK and (cut := _CUT.search(text, at + _BLOCK)):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:] if at else text


def pieces(block: str) -> list[str]:
    """Pieces of a block; all but the first had a space before them, which is left out."""
    return _CUT.split(block) if _RUN.search(block) else block.split(" ")


class _Ids(dict):
    """Ids of each piece seen so far, as little-endian 32-bit integers."""

    def __init__(self, bpe: ByteBpe, before: str) -> None:
        self.bpe, self.before = bpe, before

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= _CACHED:
            self.clear()
        line = piece.find("\n")
        if piece.isalpha():
            ids = self.bpe.word(self.before + piece)
        elif piece[-1:] in (".", ",") and piece[:-1].isalpha():
            ids = self[piece[:-1]] + self.bpe.start[piece[-1]]
        elif 0 < line < len(piece) - 1 and not piece[line - 1].isspace() and not piece[line + 1].isspace():
            ids = self[piece[:line]] + self.bpe.start["\n"] + self.bpe.start[piece[line + 1 :]]
        else:
            ids = self.bpe.whole(self.before + piece)
        self[piece] = ids
        return ids


class ByteBpe:
    """Encoder and decoder for one byte-level vocabulary."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        rule = json.loads(tokenizer.to_str())
        split = str(rule["pre_tokenizer"])
        if rule["normalizer"] or "ByteLevel" not in split or "'add_prefix_space': True" in split or rule["truncation"] or rule["padding"]:
            raise ValueError("only byte-level vocabularies without normaliser, added space, truncation and padding are supported")
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.specials = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.in_texts = [] if tokenizer.encode_special_tokens else self.specials  # those that texts are searched for
        self._characters = byte_characters()
        self.start, self.later = _Ids(self, ""), _Ids(self, " ")

    @classmethod
    def from_json(cls, path: str, plain: bool = False) -> ByteBpe:
        """A vocabulary stored by the ``tokenizers`` library; ``plain`` takes special strings in texts for text."""
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = plain
        return cls(tokenizer)

    @classmethod
    def from_ranks(cls, path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """A vocabulary stored as base64 byte strings with their ranks, which are also the ids."""
        ranks = stored_ranks(path)
        shown = {token: token.decode("latin-1").translate(byte_characters()) for token in ranks}
        merges = []
        for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
            parts = merged(token, ranks, rank)
            if len(parts) == 2:
                merges.append((shown[parts[0]], shown[parts[1]]))
        model = models.BPE(vocab={shown[t]: r for t, r in ranks.items()}, merges=merges, ignore_merges=True)
        tokenizer = Tokenizer(model)
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.Split(Regex(pattern), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        return cls(tokenizer)

    def word(self, letters: str) -> bytes:
        """Ids of one pre-token."""
        mapped = letters.encode().decode("latin-1").translate(self._characters)
        return np.array([t.id for t in self.model.tokenize(mapped)], "<u4").tobytes()

    def whole(self, text: str) -> bytes:
        """Ids of a text as the library gives them."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as little-endian 32-bit integers."""
        if any(s in text for s in self.in_texts):
            return self.whole(text)
        found = []
        for block in blocks(text):
            first, *rest = pieces(block)
            found.append(self.start[first])
            found += map(self.later.__getitem__, rest)
        return b"".join(found)

    def token_bytes(self) -> list[bytes]:
        """The bytes of every id: the byte table in reverse. Special tokens stand for their own text."""
        back = {ord(c): b for b, c in byte_characters().items()}
        table = [b""] * self.tokenizer.get_vocab_size()
        for token, i in self.tokenizer.get_vocab().items():
            table[i] = token.encode() if token in self.specials else token.translate(back).encode("latin-1")
        return table


def stored_ranks(path: str) -> dict[bytes, int]:
    """The byte strings of a vocabulary stored with ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merged(token: bytes, ranks: dict[bytes, int], below: int) -> list[bytes]:
    """Parts of ``token`` after all merges that rank before ``below``."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 1:
        rank, at = min((ranks.get(parts[i] + parts[i + 1], below), i) for i in range(len(parts) - 1))
        if rank >= below:
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


def decode_slices(slices: Iterable[Iterable[int]], table: list[bytes]) -> Iterator[str]:
    """Texts of consecutive slices of one document's ids.

    A character that a border splits comes whole with the later slice; bytes that never make up a
    character become U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
    waiting: str | None = None
    for ids in slices:
        if waiting is not None:
            yield waiting
        waiting = decoder.decode(b"".join(map(table.__getitem__, ids)))
    if waiting is not None:
        yield waiting + decoder.decode(b"", final=True)


@lru_cache(maxsize=2)
def load(path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
    """The vocabulary file at ``path``, read once in each worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task for each core
    return ByteBpe.from_json(path) if path.endswith(".json") else ByteBpe.from_ranks(path, pattern)


@lru_cache(maxsize=2)
def split_rule(pattern: str = SPLIT_PATTERN) -> regex.Pattern:
    return regex.compile(pattern)


@lru_cache(maxsize=2)
def stored_bytes(path: str) -> list[bytes]:
    """The bytes of every id of the vocabulary file at ``path``: all that decoding needs."""
    if path.endswith(".json"):
        return load(path).token_bytes()
    ranks = stored_ranks(path)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table
