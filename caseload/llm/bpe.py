"""Byte-pair encoding by dynamic programming over the prefixes of each word.

Merging symbol pairs in rank order gives every prefix of a word exactly one last token. So instead of
merging, the encoder walks over the word once: an automaton names the tokens that end at a position, and the
one that fits the last token of the prefix before it is the last token here. Following these tokens back from
the end of the word gives its ids. Two tokens fit if no merge across their border comes before the merges
that built them.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from array import array
from functools import lru_cache

import ahocorasick
import regex
from pyspark.sql import DataFrame

from caseload.llm import arrow

WORD_END = "</w>"
#: Stands for the end of a word inside the automaton; the byte alphabet has no such character.
END = "\n"
NEVER = 1 << 62
#: Pieces of text up to this many characters are remembered, and at most so many of them.
SHORT, REMEMBERED = 40, 500_000
#: Python splits texts at these characters, but the tokenizer takes them for symbols.
NO_SPACE = re.compile("[\x1c-\x1f]")
#: Capital letters of Unicode versions after 15, which Python may not lower yet, and their small letters.
NEW_CAPITALS = {0x1C89: 0x1C8A, 0xA7CB: 0x264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB, 0xA7DC: 0x19B}
NEW_CAPITALS |= {capital: capital + 0x20 for capital in range(0x10D50, 0x10D66)}
NEW_CAPITALS |= {capital: capital + 0x1B for capital in range(0x16EA0, 0x16EB9)}
#: Letters and digits of Unicode versions after 16, which the tokenizer takes for symbols.
NEW_LETTERS = (
    r"[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1"
    r"\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee"
    r"\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f"
    r"\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6"
    r"\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20\U00018d80-\U00018df2"
    r"\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24"
    r"\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de"
    r"\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    r"\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    r"\U0003d000-\U0003fc3f]"
)


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte: itself, or the next free one from 256 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(byte if byte in own else next(spare)) for byte in range(0x100)]


class Fits(dict):
    """Whether two neighbouring tokens can stand, for each pair (left, right) asked so far."""

    def __init__(self, ranks: dict, parts: dict, born: dict):
        self.ranks, self.parts, self.born = ranks, parts, born

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= REMEMBERED:
            self.clear()
        self[pair] = self._fits(*pair)
        return self[pair]

    def _fits(self, left: int, right: int) -> bool:
        """Whether the border between two neighbouring tokens is never merged away.

        Goes back in time: the token that was built last is taken apart, and the pair that then touches the
        border must not merge before it was built. Equal ranks merge from left to right, hence the doubling.
        """
        until = NEVER
        while True:
            if 2 * self.ranks.get((left, right), NEVER) < until:
                return False
            built, joined = self.born.get(left, -1), self.born.get(right, -1)
            if built > joined:
                until, left = 2 * built, self.parts[left][1]
            elif joined >= 0:
                until, right = 2 * joined + 1, self.parts[right][0]
            else:
                return True


class WordTokenizer(dict):
    """Encodes and decodes texts with a vocabulary of word pieces, given as a tokenizer's JSON text.

    As a mapping it gives the packed ids of a piece of text without white space, and remembers the short ones.
    Most pieces of a text are frequent, so few have to be split into words and encoded.
    """

    def __init__(self, config: str):
        config = json.loads(config)
        vocabulary = config["model"]["vocab"]
        self.special = {token["content"]: token["id"] for token in config["added_tokens"]}
        self.names = {number: name for name, number in (vocabulary | self.special).items()}
        self.parts: dict[int, tuple[int, int]] = {}
        self.born: dict[int, int] = {}
        self.ranks: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(config["model"]["merges"]):
            pair, token = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            self.ranks[pair], self.parts[token], self.born[token] = rank, pair, rank
        self.endings = ahocorasick.Automaton()
        for name, number in vocabulary.items():
            key = name.removesuffix(WORD_END) + END * name.endswith(WORD_END)
            self.endings.add_word(key, (number, len(key)))
        self.endings.make_automaton()
        self.fits = Fits(self.ranks, self.parts, self.born)
        self.split_special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        pattern = next(step["pattern"]["Regex"] for step in config["pre_tokenizer"]["pretokenizers"] if step["type"] == "Split")
        self.split_words, self.new = regex.compile(pattern), regex.compile(f"{NEW_LETTERS}|[{''.join(map(chr, NEW_CAPITALS))}]")
        for kind in (r"\p{L}", r"\p{N}"):
            pattern = pattern.replace(kind, f"[{kind}--{NEW_LETTERS}]")
        self.split_known = regex.compile(pattern, regex.V1)
        self.split_spaces = regex.compile(r"\S+")
        self.letters = dict(enumerate(byte_alphabet()))

    def encode_word(self, word: str) -> list[int]:
        """The ids of one word."""
        plain = word.isascii() and word.isprintable()
        symbols = (word if plain else word.encode().decode("latin-1").translate(self.letters)) + END
        last, starts = [0] * (len(symbols) + 1), [-1] * (len(symbols) + 1)
        fits = self.fits
        for end, (token, length) in self.endings.iter(symbols):
            end += 1
            start = end - length
            if starts[end] < 0 and (not start or starts[start] >= 0 and fits[last[start], token]):
                last[end], starts[end] = token, start
        if starts[-1] < 0:
            raise ValueError(f"the vocabulary has no tokens for {word!r}")
        ids, at = [], len(symbols)
        while at:
            ids.append(last[at])
            at = starts[at]
        return ids[::-1]

    def __missing__(self, piece: str) -> bytes:
        if piece.isprintable() or not self.new.search(piece):
            words = self.split_words.findall(piece)
        else:
            words = self.split_known.findall(piece.translate(NEW_CAPITALS))
        if len(words) > 1:
            ids = b"".join(map(self.__getitem__, words))
        else:
            ids = array("I", self.encode_word(words[0])).tobytes()
        if len(piece) <= SHORT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids

    def _encode_plain(self, text: str) -> bytes:
        # Letters are lowered one by one: the Greek sigma at the end of a word is no exception.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        pieces = self.split_spaces.findall(text) if NO_SPACE.search(text) else text.split()
        return b"".join(map(self.__getitem__, pieces))

    def encode(self, text: str) -> array:
        """The ids of a text. The names of special tokens inside it become these tokens."""
        ids, at = array("I"), 0
        for found in self.split_special.finditer(text):
            ids.frombytes(self._encode_plain(text[at : found.start()]))
            ids.append(self.special[found[0]])
            at = found.end()
        ids.frombytes(self._encode_plain(text[at:]))
        return ids

    def decode(self, ids: array) -> str:
        """The names of the tokens, with a space between them."""
        return " ".join(map(self.names.__getitem__, ids))


@lru_cache(1)
def word_tokenizer(config: str) -> WordTokenizer:
    """The tokenizer of a configuration; a Python worker builds it once and keeps it."""
    return WordTokenizer(config)


def encode_texts(docs: DataFrame, config: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Every row of `docs` with `ids`: a struct of `n_tokens` and `packed`, unsigned 32-bit little-endian ids.

    `config` is a tokenizer's JSON text: word pieces with `</w>`, lower case, white space dropped. A NULL text
    has no tokens. Repeated rows all stay, and a column of the name `ids` is replaced.
    """

    def pack(content: bytes) -> tuple[int, bytes]:
        found = word_tokenizer(config).encode(content.decode())
        return len(found), little_endian(found)

    fields = {"n_tokens": "bigint", "packed": "binary"}
    return docs.withColumn(ids, arrow.for_each(arrow.utf8(docs, text), pack, fields))


def little_endian(ids: array) -> bytes:
    """The ids as unsigned 32-bit little-endian integers."""
    if sys.byteorder == "big":
        ids = array("I", ids)
        ids.byteswap()
    return ids.tobytes()


def unpacked(packed: bytes) -> array:
    """The ids that `little_endian` packed."""
    ids = array("I", packed)
    if sys.byteorder == "big":
        ids.byteswap()
    return ids
