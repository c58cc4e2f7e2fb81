"""Byte-pair encoding of whole texts through a trie of their words.

Reads a tokenizer file of the ``tokenizers`` library: a BPE model with an
end-of-word suffix, its merges, its split pattern and its special tokens. The
ids are those that the library gives.

The encoding of a prefix is settled by its last token alone: that token, and
the last token of what stands before it, must be neighbours that no merge
would join or break. So the last tokens of all prefixes, one after another,
hold every encoding. Words that begin alike share these states: the distinct
words of many texts, in order, are a depth-first walk of their trie, which works
out each shared prefix once. At each letter, only the tokens that end there are
tried. They follow from the longest end of the prefix that begins a token.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters of text whose words share one trie, and of the encoded pieces of
# text that are kept for later texts of the same task.
TRIE_CHARS = 2_000_000
KEPT_CHARS = 8_000_000
KNOWN_PAIRS = 500_000
# Latin, Greek, Cyrillic, Armenian, common punctuation, kana, Han and Hangul:
# characters that every version of Unicode puts into the same classes. Four
# control characters are left out, as Python alone takes them for spaces.
SETTLED = regex.compile(r"[\x00-\x1b\x20-\u0530\u1e00-\u1eff\u2010-\u2029\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3]*+")


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary: its
    own where it has one, else the next from code point 256."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in own else next(spare)) for b in range(256)]


class Ending:
    """The end of a prefix, as far back as it begins some token."""

    __slots__ = ("text", "tokens", "last_tokens", "after")

    def __init__(self, text: str, ids: dict[str, int], suffix: str):
        self.text = text
        # The tokens that end here, longest first, with their lengths: those
        # within a word, and those at its end.
        ends = [text[start:] for start in range(len(text))]
        self.tokens = [(end, len(end)) for end in ends if end in ids]
        self.last_tokens = [(end + suffix, len(end)) for end in ends if end + suffix in ids]
        # The ending that each next letter leads to.
        self.after: dict[str, Ending] = {}


class TokenStates:
    """Which tokens may stand side by side, from the ranks of the merges."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], suffix: str):
        self.suffix = suffix
        self.parts = {a + b: (a, b) for a, b in merges}
        # For each left token, the ranks of its merges by right token.
        self.ranks: dict[str, dict[str, int]] = {}
        for place, (a, b) in enumerate(merges):
            self.ranks.setdefault(a, {})[b] = place
        self.edges: tuple[dict, dict] = ({}, {})
        self.apart: dict[str, dict[str, bool]] = {}
        self.pairs = 0
        self.ids = {token: i for token, i in vocabulary.items() if self._stands(token)}
        stems = {token.removesuffix(suffix) for token in self.ids}
        self.beginnings = {stem[:size] for stem in stems for size in range(len(stem) + 1)}
        self.endings = {"": Ending("", self.ids, suffix)}

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The tokens that stand at one end of ``token`` while it is built,
        latest first, each with the rank of the merge that uses it up."""
        edge = self.edges[side].get(token)
        if edge is None:
            edge, part, used_by = [], token, float("inf")
            while part in self.parts:
                edge.append((part, used_by))
                left, right = self.parts[part]
                used_by = self.ranks[left][right]
                part = right if side else left
            edge.append((part, used_by))
            self.edges[side][token] = edge
        return edge

    def _joined(self, left: str, right: str, before: float = float("inf")) -> bool:
        """Whether a merge earlier than ``before`` joins tokens across the two.
        Of two merges of one rank, the left one comes first."""
        rights = self._edge(right, 0)
        for a, a_used in self._edge(left, 1):
            ranks = self.ranks.get(a)
            if ranks:
                for b, b_used in rights:
                    if b in ranks and (rank := ranks[b]) < a_used and rank <= b_used and rank < before:
                        return True
        return False

    def _stands(self, token: str) -> bool:
        """Whether the token's own text is encoded as that one token."""
        if token not in self.parts:
            return True
        left, right = self.parts[token]
        return not self._joined(left, right, self.ranks[left][right]) and self._stands(left) and self._stands(right)

    def _next(self, ending: Ending, letter: str) -> Ending:
        """The ending after one more letter."""
        text = ending.text + letter
        while text not in self.beginnings:
            text = text[1:]
        if text not in self.endings:
            self.endings[text] = Ending(text, self.ids, self.suffix)
        ending.after[letter] = self.endings[text]
        return self.endings[text]

    def _last_token(self, tokens: list[tuple[str, int]], before: list[str], size: int) -> str:
        """The last token of a prefix of ``size`` letters, one of ``tokens``,
        given the last token of each shorter prefix."""
        for token, length in tokens:
            if length == size:
                return token
            left = before[size - length - 1]
            known = self.apart.get(left)
            if known is None:
                known = self.apart[left] = {}
            apart = known.get(token)
            if apart is None:
                apart = known[token] = not self._joined(left, token)
                self.pairs += 1
            if apart:
                return token
        raise ValueError("the vocabulary has no token for a letter")

    def encode(self, words: Iterable[str]) -> dict[str, list[int]]:
        """The token ids of every word (in byte letters)."""
        if self.pairs > KNOWN_PAIRS:
            self.apart.clear()
            self.pairs = 0
        encoded = {}
        # Of the prefixes of the word before: their endings, from the empty one
        # on, and the last tokens of all but the empty one.
        endings, before, previous = [self.endings[""]], [], ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(word[:-1], previous[:-1]):
                if a != b:
                    break
                shared += 1
            del endings[shared + 1 :], before[shared:]
            ending = endings[-1]
            for size in range(shared + 1, len(word)):
                letter = word[size - 1]
                ending = ending.after.get(letter) or self._next(ending, letter)
                endings.append(ending)
                before.append(self._last_token(ending.tokens, before, size))
            ending = ending.after.get(word[-1]) or self._next(ending, word[-1])
            last = self._last_token(ending.last_tokens, before, len(word))
            # All tokens are read back from the last one.
            found, at = [self.ids[last]], len(word) - len(last) + len(self.suffix)
            while at:
                token = before[at - 1]
                found.append(self.ids[token])
                at -= len(token)
            encoded[word] = found[::-1]
            previous = word
        return encoded


class Tokenizer:
    """Encodes texts as the tokenizer file says."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.states = TokenStates(model["vocab"], [tuple(m) for m in model["merges"]], model["end_of_word_suffix"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in (*model["vocab"].items(), *self.special.items())}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.letters = {b: letter for b, letter in enumerate(_byte_letters())}
        self.bytes = {ord(letter): b for b, letter in self.letters.items()}
        self.library = tokenizers.Tokenizer.from_file(path)
        self.known, self.known_chars = self._special_pieces(), 0

    def _special_pieces(self) -> dict[str | tuple[str], list[int]]:
        return {(token,): [i] for token, i in self.special.items()}

    def split(self, text: str) -> list[str | tuple[str]]:
        """The pieces of a text between spaces, each of one or more words. Single
        words that need no more splitting, and special tokens, are tuples."""
        found = []
        for part in self.special_split.split(text) if "<|" in text else (text,):
            if part in self.special:
                found.append((part,))
            elif not SETTLED.fullmatch(part):
                # Which of these are letters depends on the library's version.
                plain = self.library.normalizer.normalize_str(part)
                found += [(word.translate(self.bytes).encode("latin-1").decode(),)
                          for word, _ in self.library.pre_tokenizer.pre_tokenize_str(plain)]
            else:
                # Every sigma becomes the same letter, wherever it stands.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                found += plain.split()
        return found

    def encode_all(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text."""
        if self.known_chars > KEPT_CHARS:
            self.known, self.known_chars = self._special_pieces(), 0
        known = self.known
        split = [self.split(text) for text in texts]
        words = {piece: piece if isinstance(piece, tuple) else (piece,) if piece.isalpha() else self.words.findall(piece)
                 for piece in set(chain.from_iterable(split)).difference(known)}
        by_letters = {word: word.encode().decode("latin-1").translate(self.letters)
                      for word in set(chain.from_iterable(words.values())).difference(known)}
        self.known_chars += sum(map(len, chain(words, by_letters)))
        encoded = self.states.encode(by_letters.values())
        # A word is a piece too, and texts of other pieces have it again.
        known.update((word, encoded[letters]) for word, letters in by_letters.items())
        known.update((piece, known[found[0]] if len(found) == 1 else [i for word in found for i in known[word]])
                     for piece, found in words.items())
        return [list(chain.from_iterable(map(known.__getitem__, pieces))) for pieces in split]


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer(path)


def _encoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    tokenizer = _tokenizer(path)
    for batch in batches:
        start, texts, chars = 0, [], 0
        for place, text in enumerate(batch.column(1)):
            texts.append(text.as_py() or "")
            chars += len(texts[-1])
            if chars >= TRIE_CHARS or place + 1 == batch.num_rows:
                ids = tokenizer.encode_all(texts)
                names = tokenizer.names
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start : place + 1], pa.array(ids, pa.list_(pa.int32())),
                     pa.array([" ".join(map(names.__getitem__, row)) for row in ids], pa.string())],
                    ["doc_id", "ids", "decoded"])
                start, texts, chars = place + 1, [], 0


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode the whole text of each row of ``docs`` (doc_id: long, text).

    Returns doc_id, ids (array<int>) and decoded (what the ids read as: their
    tokens with a space between, as the file names no decoder), one row per
    row. Null and blank texts have no ids and decode to the empty text.
    Special tokens written in a text become their ids. Repeated rows repeat;
    other columns are ignored. The file must be readable on every executor.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        lambda batches: _encoded(batches, tokenizer_path), "doc_id long, ids array<int>, decoded string")
