"""License notices in texts, also where they are misspelt.

Short notices are searched for with up to one wrong, missing or added character in
16.  Cut into one piece more than the errors allowed, a notice that occurs has at
least one piece left whole, so an Aho-Corasick search for all pieces finds every
place worth a look; there the ``regex`` library's bounded-error matching decides and
gives the span.  Names of licenses are found exactly, as consecutive words.

Texts are compared as words of ASCII letters, digits and anything beyond ASCII,
letters A to Z in lower case, with one space between them.  A null text is
empty; empty texts have no words, no labels and a score of 0.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedload.llm.words import text_bytes

#: Names and the labels they give.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening words of common notices and the labels they give.
NOTICES = {
    "this program is free software you can redistribute it and or modify it": "gpl",
    "licensed under the gnu general public license version": "gpl",
    "licensed under the apache license version 2 0": "apache",
    "you may not use this file except in compliance with the license": "apache",
    "licensed under a creative commons attribution": "cc-by",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "released under the mit license": "mit",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
}
CHARACTERS_PER_ERROR = 16
FOUND = "struct<n_words:long,names:array<struct<label:string,start:int>>,notices:array<struct<label:string,start:int,end:int,similarity:double>>>"

_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


class WordPlaces:
    """How many spaces stand before places of a line, asked for in order."""

    def __init__(self, line: str):
        self.line, self.at, self.spaces = line, 0, 0

    def __call__(self, at: int) -> int:
        self.spaces += self.line.count(" ", self.at, at)
        self.at = at
        return self.spaces


class Searcher:
    """Finds names and notices in normalised texts."""

    def __init__(self, names: dict[str, str], notices: dict[str, str]):
        self.names = [(f" {name} ", label) for name, label in names.items()]
        self.notices = []
        seeds: dict[str, list[tuple[int, int]]] = {}
        for i, (notice, label) in enumerate(notices.items()):
            errors = len(notice) // CHARACTERS_PER_ERROR
            self.notices.append((label, len(notice), errors, regex.compile(f"(?b)(?:{regex.escape(notice)}){{e<={errors}}}")))
            cuts = [len(notice) * k // (errors + 1) for k in range(errors + 2)]
            for a, b in zip(cuts, cuts[1:]):
                seeds.setdefault(notice[a:b], []).append((i, a))
        self.seeds = ahocorasick.Automaton()
        for seed, places in seeds.items():
            self.seeds.add_word(seed, (len(seed), places))
        self.seeds.make_automaton()

    def __call__(self, text: bytes) -> dict:
        words = text.translate(_TO_WORDS).split()
        line = f" {b' '.join(words).decode('utf-8', 'replace')} "
        names = []
        for name, label in self.names:
            place = WordPlaces(line)
            at = line.find(name)
            while at >= 0:
                names.append({"label": label, "start": place(at)})
                at = line.find(name, at + 1)
        return {"n_words": len(words), "names": names, "notices": self._notices(line)}

    def _notices(self, line: str) -> list[dict]:
        windows: dict[int, list[list[int]]] = {}
        for end, (length, places) in self.seeds.iter(line):
            for notice, offset in places:
                _, size, errors, _ = self.notices[notice]
                start = end + 1 - length - offset - errors
                known = windows.setdefault(notice, [])
                stretch = [max(0, start), start + size + 2 * errors]
                if known and stretch[0] <= known[-1][1]:
                    known[-1] = [min(stretch[0], known[-1][0]), max(stretch[1], known[-1][1])]
                else:
                    known.append(stretch)
        found = []
        for notice, stretches in windows.items():
            label, size, _, pattern = self.notices[notice]
            place = WordPlaces(line)
            for a, b in stretches:
                for match in pattern.finditer(line, a, min(b, len(line))):
                    start = place(match.start()) - (line[match.start()] != " ")
                    end = start + len(match[0].split())
                    found.append({"label": label, "start": max(0, start), "end": end, "similarity": 1 - sum(match.fuzzy_counts) / size})
        return found


@lru_cache(maxsize=4)
def searcher(names: tuple, notices: tuple) -> Searcher:
    return Searcher(dict(names), dict(notices))


def license_mentions(text: Column, names: dict[str, str] = NAMES, notices: dict[str, str] = NOTICES) -> Column:
    """Number of words, exact names with their first words, and notices with their spans of words and likeness."""
    given = tuple(names.items()), tuple(notices.items())

    def scan(texts: pa.Array) -> pa.Array:
        find = searcher(*given)
        name = pa.struct([("label", pa.string()), ("start", pa.int32())])
        notice = pa.struct([("label", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("similarity", pa.float64())])
        return pa.array([find(t) for t in text_bytes(texts)], pa.struct([("n_words", pa.int64()), ("names", pa.list_(name)), ("notices", pa.list_(notice))]))

    return F.arrow_udf(scan, FOUND)(text)
