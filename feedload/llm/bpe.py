"""Byte-pair encoding by backtracking over longest matches, and decoding by an offset table.

A text falls into words.  An Aho-Corasick automaton finds every token inside a
word; the encoder takes the longest one that may follow the token before it and
steps back where none fits.  Two tokens may stand side by side if no merge of
their touching parts comes before the merges that built them.  As a prefix has one
encoding only, a place left behind is never tried again, so a word takes
linear time and gives exactly the tokens that merging by rank gives.

Decoding copies slices of one byte string that holds all tokens, found through a
table of offsets.

The vocabulary is a ``tokenizers`` JSON file with a byte-level BPE model whose
words end in a suffix, lower case and white space dropped.  A null text encodes
as an empty one, to no tokens; empty id lists decode to an empty text.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

END = "\n"  # stands for the suffix of a word's last token; no byte maps to it
NEVER = 1 << 40
WORDS_KEPT, PAIRS_KEPT = 100_000, 100_000  # twice as many take some 60 MB
TOKENS_AT_ONCE = 1 << 17
#: White space as the vocabulary's patterns see it.
SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")
#: Characters that str.split() takes for white space and SPACE does not.
NOT_SPACE = re.compile("[\x1c-\x1f]")


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable, else the next free one from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Recent(dict):
    """Values worked out lately, at most twice ``limit``: a full table is set aside, and what is not asked for again goes with it."""

    def __init__(self, work_out: Callable, limit: int):
        self.work_out, self.limit = work_out, limit
        self.older: dict = {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.work_out(key)
        if len(self) >= self.limit:
            self.older = self.copy()
            self.clear()
        self[key] = value
        return value


class Vocabulary:
    """Encoder and decoder of one vocabulary file."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model = spec["model"]
        suffix = model["end_of_word_suffix"]
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.pieces = regex.compile(next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"))
        self.letters = str.maketrans(dict(enumerate(byte_letters())))
        self.merges: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b = ids[left], ids[right]
            self.merges[a, b] = rank
            self.parts[ids[left + right]] = (a, b, rank)
        self.tails: dict[int, list[tuple[int, int]]] = {}
        self.heads: dict[int, list[tuple[int, int]]] = {}
        self.fits = Recent(lambda pair: not self._merges_across(pair >> 32, pair & 0xFFFFFFFF), PAIRS_KEPT)
        self.usable: dict[str, int] = {}
        reached: set[int] = set()
        self.automaton = ahocorasick.Automaton()
        for token, i in sorted(ids.items(), key=lambda x: x[1]):
            if i in self.parts:
                a, b, rank = self.parts[i]
                if a not in reached or b not in reached or self._merges_across(a, b, rank):
                    continue  # merging by rank never gets here
            reached.add(i)
            written = token[: -len(suffix)] + END if token.endswith(suffix) else token
            self.usable[written] = i
            self.automaton.add_word(written, (len(written), i))
        self.automaton.make_automaton()
        self.sizes = {i: len(written) for written, i in self.usable.items()}
        self.shorter = {i: self._longest(written[:-1]) for written, i in self.usable.items()}
        self.words = Recent(self.encode_word, WORDS_KEPT)
        texts = {i: t for t, i in chain(ids.items(), self.special.items())}
        rows = [(texts.get(i, "") + " ").encode() for i in range(max(texts) + 1)]
        self.blob = np.frombuffer(b"".join(rows), np.uint8)
        self.lengths = np.array([len(r) for r in rows], np.int64)
        self.offsets = np.cumsum(self.lengths) - self.lengths

    def _edge(self, token: int, side: int, known: dict) -> list[tuple[int, int]]:
        """The parts on one edge of a token, each with the rank of the merge that takes it up."""
        if token not in known:
            edge, part, until = [], token, NEVER
            while True:
                edge.append((part, until))
                if part not in self.parts:
                    break
                until, part = self.parts[part][2], self.parts[part][side]
            known[token] = edge
        return known[token]

    def _merges_across(self, left: int, right: int, before: int = NEVER) -> bool:
        """Whether some merge joins parts of two neighbours while both still exist; of equal merges the left one comes first."""
        for a, a_until in self._edge(left, 1, self.tails):
            for b, b_until in self._edge(right, 0, self.heads):
                rank = self.merges.get((a, b), NEVER)
                if rank < before and rank < a_until and rank <= b_until:
                    return True
        return False

    def _longest(self, text: str) -> int | None:
        """The longest token that a text begins with."""
        size = self.automaton.longest_prefix(text) if text else 0
        while size:
            token = self.usable.get(text[:size])
            if token is not None:
                return token
            size -= 1
        return None

    def encode_piece(self, piece: str) -> list[int]:
        """Tokens of one word, written in byte letters with its end mark.

        Longest matches are taken while each may follow the one before; then, at each place,
        the next shorter token is tried, and where none is left the last one taken is given up.
        """
        taken: list[int] = []
        at, last, fits, sizes, shorter = 0, None, self.fits, self.sizes, self.shorter
        for end, (length, token) in self.automaton.iter_long(piece):
            if end - length + 1 != at or (last is not None and not fits[last << 32 | token]):
                break
            taken.append(token)
            at += length
            last = token
        left_behind: set[int] = set()
        token = None if at == len(piece) else self._longest(piece[at:])
        while at < len(piece):
            while token is not None and (at + sizes[token] in left_behind or (last is not None and not fits[last << 32 | token])):
                token = shorter[token]
            if token is not None:
                taken.append(token)
                at += sizes[token]
                last = token
                token = self._longest(piece[at:])
            elif taken:
                left_behind.add(at)
                at -= sizes[last]
                token = shorter[taken.pop()]
                last = taken[-1] if taken else None
            else:
                raise ValueError(f"no tokens spell {piece!r}")
        return taken

    def encode_word(self, word: str) -> bytes:
        """Tokens of a stretch without white space, as 32-bit numbers."""
        if word.isascii() and word.isalpha():
            lowered = word.lower()
            return array("i", self.encode_piece(word + END)).tobytes() if lowered == word else self.words[lowered]
        out: list[bytes] = []
        for part in self.split_special.split(word) if self.split_special and "<|" in word else (word,):
            if part in self.special:
                out.append(np.int32(self.special[part]).tobytes())
                continue
            lowered = part.lower() if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for piece in (lowered,) if lowered.isalpha() else self.pieces.findall(lowered):
                if piece == word:
                    written = piece.encode().decode("latin-1").translate(self.letters) + END
                    out.append(array("i", self.encode_piece(written)).tobytes())
                else:
                    out.append(self.words[piece])
        return b"".join(out)

    def encode_text(self, text: str) -> bytes:
        """Tokens of a text, as 32-bit numbers."""
        return b"".join(map(self.words.__getitem__, SPACE.split(text) if NOT_SPACE.search(text) else text.split()))

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_text(text), np.int32).tolist()

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' texts joined by single spaces."""
        parts = []
        for i in range(0, len(ids), TOKENS_AT_ONCE):
            some = ids[i : i + TOKENS_AT_ONCE]
            lengths = self.lengths[some]
            ends = np.cumsum(lengths)
            parts.append(self.blob[np.repeat(self.offsets[some] - ends + lengths, lengths) + np.arange(ends[-1])].tobytes())
        return b"".join(parts)[:-1]


@lru_cache(maxsize=2)
def vocabulary(source: str) -> Vocabulary:
    return Vocabulary(source)


class Codec:
    """Column functions over one vocabulary, whose file the driver reads and sends to each executor once."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            self.source = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """Token ids of a text."""
        source = self.source

        def encoded(texts: pa.Array) -> pa.Array:
            encode = vocabulary(source.value).encode_text
            rows = [encode(t.as_py() or "") for t in texts]
            offsets = np.cumsum([0, *map(len, rows)]) // 4
            return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(np.frombuffer(b"".join(rows), np.int32)))

        return F.arrow_udf(encoded, "array<int>")(text)

    def decode(self, ids: Column) -> Column:
        """Text of token ids, an empty one for null."""
        source = self.source
        # As an expression of its own, the list is made once, however often a query uses it.
        ids = F.coalesce(ids, F.array().cast("array<int>"))

        def decoded(lists: pa.Array) -> pa.Array:
            decode = vocabulary(source.value).decode
            flat, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            return pa.array([decode(flat[a:b]) for a, b in zip(ends, ends[1:])], pa.binary()).cast(pa.string())

        return F.arrow_udf(decoded, "string")(ids)
