"""Find licenses that texts name, quote or link to.

Ordered rules look for signatures in the words of a text.  Few texts hold a rule's keyword, so
most rules never run.  Where detections overlap, one that lies inside another of the same or a
higher priority goes: "general public license version 3" says nothing more inside "licensed
under the GNU Lesser General Public License version 3".
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import cache
from typing import NamedTuple

import pandas as pd
from ahocorasick import Automaton
from pyspark.sql import Column
from pyspark.sql import functions as F

from loadgate.llm.license_rules import KINDS, rules
from loadgate.llm.words import ascii_lower_words


class Detection(NamedTuple):
    """A license found from word ``first`` up to, not including, word ``end``."""

    label: str
    kind: str
    first: int
    end: int


@cache
def _compiled() -> tuple[Automaton, dict[str, list[tuple[int, str, str, re.Pattern]]]]:
    """Finds all keywords in one pass; then the rules of each keyword."""
    keywords, by_keyword = Automaton(), defaultdict(list)
    for number, (kind, label, keyword, pattern) in enumerate(rules()):
        keywords.add_word(keyword, keyword)
        by_keyword[keyword].append((number, kind, label, re.compile(b" (?:%b)(?= )" % pattern.encode())))
    keywords.make_automaton()
    return keywords, by_keyword


def _places(text: bytes, phrase: bytes) -> list[tuple[int, int]]:
    """Where all words of a phrase stand one after another, overlapping places too."""
    found, at = [], text.find(phrase)
    while at >= 0:
        found.append((at, at + len(phrase) - 1))
        at = text.find(phrase, at + 1)
    return found


def detect(words: list[bytes], phrases: dict[str, str]) -> list[Detection]:
    """All detections that count, in the order of the words.

    ``phrases`` (words joined by a space, with their labels) are found at every place.
    """
    text = b" %b " % b" ".join(words)
    found = [(*place, KINDS["phrase"][0], -1, label, "phrase") for phrase, label in phrases.items()
             for place in _places(text, f" {phrase} ".encode())]
    keywords, by_keyword = _compiled()
    for keyword in {k for _, k in keywords.iter(text.decode("latin-1"))}:
        found += [(*match.span(), KINDS[kind][0], number, label, kind)
                  for number, kind, label, pattern in by_keyword[keyword] for match in pattern.finditer(text)]
    # of equal spans the first rule of the highest priority comes first
    found.sort(key=lambda x: (x[0], -x[1], *x[2:]))
    reach = [-1] * (1 + max(priority for priority, _ in KINDS.values()))  # furthest end by priority
    kept, word, counted = [], 0, 0
    for start, end, priority, _, label, kind in found:
        if kind == "phrase" or end > max(reach[:priority + 1]):
            word, counted = word + text.count(b" ", counted, start), start
            kept.append(Detection(label, kind, word, word + text.count(b" ", start, end)))
        reach[priority] = max(reach[priority], end)
    return kept


def scan_licenses(text: Column, phrases: dict[str, str]) -> Column:
    """A struct of n_words and found (label, kind, first, end) for each text.

    Words are runs of ASCII letters, digits and characters beyond ASCII, A to Z in lower case,
    and count from 0.  The kinds are "phrase" for the given ``phrases``, which are always
    kept, and "text", "tag", "address", "notice" and "name" for the library's own rules.
    Whole texts are searched.  Null and empty texts have no words and nothing found.
    """

    def each(texts: pd.Series) -> pd.DataFrame:
        words = [ascii_lower_words(x) for x in texts]
        return pd.DataFrame({"n_words": list(map(len, words)),
                             "found": [[d._asdict() for d in detect(own, phrases)] for own in words]})

    return F.pandas_udf(each, "n_words long, found array<struct<label: string, kind: string, "
                              "first: long, end: long>>")(text.cast("binary"))


def certainty(found: Column) -> Column:
    """How surely a text names a license, from 0 to 1: that of its surest detection."""
    by_kind = F.create_map(*[F.lit(x) for kind, (_, sure) in KINDS.items() for x in (kind, sure)])
    return F.coalesce(F.array_max(F.transform(found["kind"], lambda k: by_kind[k])), F.lit(0.0))
