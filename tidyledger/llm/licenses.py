"""Find licence notices and identifier tags in texts, and read licence expressions."""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyledger.llm.byte_words import split_texts

#: Base phrases (lower-case words) and the label that each gives.
NOTICE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def _other_phrases() -> dict[str, str]:
    """Phrases of further notices and their labels, which are lower-case SPDX identifiers where a version is named."""
    out = {
        "mit license": "mit", "permission is hereby granted free of charge to any person obtaining a copy": "mit",
        "apache license 2 0": "apache-2", "apache 2 0 license": "apache-2", "under apache 2 0": "apache-2",
        "bsd license": "bsd", "redistribution and use in source and binary forms": "bsd",
        "mozilla public license": "mpl", "under the mpl": "mpl", "under mpl": "mpl",
        "cc0": "cc0", "creative commons zero": "cc0",
    }
    for n, word in (("2", "two"), ("3", "three"), ("4", "four")):
        for count in (n, word):
            for phrase in (f"bsd {count} clause", f"{count} clause bsd"):
                out |= {phrase: f"bsd-{n}-clause", f"{phrase} license": f"bsd-{n}-clause"}
    families = (
        ("gpl", "general public license", ("1", "2", "3")), ("lgpl", "lesser general public license", ("2.1", "3")),
        ("lgpl", "library general public license", ("2",)), ("agpl", "affero general public license", ("3",)),
        ("mpl", "mozilla public license", ("1.1", "2")),
    )
    for short, name, versions in families:
        names = [name] if short == "mpl" else [f"gnu {name}", name]
        out |= {n: short for n in (*names, f"under the {short}", f"under {short}", f"under the gnu {short}")}
        for version in versions:
            label = f"{short}-{version if '.' in version else version + '.0'}"
            number = version.replace(".", " ")
            for n in (*names, *(f"{n} {short}" for n in names), f"under the {short}", f"under {short}", f"under the gnu {short}"):
                out |= {f"{n} {v}{number}": label for v in ("version ", "v", "v ", "")}
                # further down in the usual notice of the GNU licences
                out |= {f"{n} as published by the free software foundation {v} {number}": label
                        for v in ("version", "either version")}
            out |= {f"under {the}{short}v{number}": label for the in ("", "the ")}
    creative = {
        "cc-by": ("",), "cc-by-sa": ("sharealike", "share alike"), "cc-by-nd": ("noderivatives", "noderivs", "no derivatives"),
        "cc-by-nc": ("noncommercial", "non commercial"),
        "cc-by-nc-sa": ("noncommercial sharealike", "non commercial share alike", "noncommercial share alike"),
        "cc-by-nc-nd": ("noncommercial noderivatives", "noncommercial noderivs", "non commercial no derivatives"),
    }
    for label, endings in creative.items():
        out[label.replace("-", " ")] = label
        out |= {f"creative commons attribution {ending}".strip(): label for ending in endings}
    return out


#: Phrases of further notices, which count for labels, use and score only.
OTHER_PHRASES = _other_phrases()
#: Starts a licence expression that runs to the end of its line.
IDENTIFIER_TAG = "spdx license identifier"
#: Labels for identifiers whose lower-case form isn't the label itself.
IDENTIFIER_LABELS = {
    "apache-2.0": "apache-2",
    "cc0-1.0": "cc0",
} | {
    f"{form}-{version}": form
    for form in ("cc-by", "cc-by-sa", "cc-by-nd", "cc-by-nc", "cc-by-nc-sa", "cc-by-nc-nd")
    for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
}
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TAG_VALUE = re.compile(r"license[^0-9a-z\n]+identifier[ \t]*:?[ \t]*([^\n]*)")
_WORD = re.compile(r"[0-9a-z\x80-\U0010ffff]+")
_TERM = re.compile(r"[()]|[0-9a-z][0-9a-z.+:-]*")

SCAN_TYPE = (
    "struct<n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,"
    "base_labels:array<string>,labels:array<string>,expressions:array<string>,usable:boolean,score:double>"
)


def _word_bytes() -> np.ndarray:
    """Each byte as it stands in normalized text: lower-case letters, digits and non-ASCII bytes; else a space."""
    table = np.full(256, 0x20, np.uint8)
    for low, high in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
        table[low : high + 1] = np.arange(low, high + 1)
    table[0x41:0x5B] = np.arange(0x61, 0x7B)
    return table


_NORMAL = _word_bytes()


def parse_expression(text: str) -> list[str] | None:
    """A lower-case licence expression in postfix order, by the shunting-yard method; None if malformed.

    ``with`` binds a licence to its exception closer than ``and``, and ``and``
    closer than ``or``.  Reading stops at a word that can't continue the
    expression, as prose may follow it on the line.
    """
    out, waiting, operand_next = [], [], True
    for term in _TERM.findall(text):
        term = term.rstrip(".:-")
        if term == "(":
            if not operand_next:
                break
            waiting.append(term)
        elif term == ")":
            if operand_next or "(" not in waiting:
                break
            while (top := waiting.pop()) != "(":
                out.append(top)
        elif term in _PRECEDENCE:
            if operand_next:
                return None
            while waiting and waiting[-1] != "(" and _PRECEDENCE[waiting[-1]] >= _PRECEDENCE[term]:
                out.append(waiting.pop())
            waiting.append(term)
            operand_next = True
        elif operand_next:
            out.append(term)
            operand_next = False
        else:
            break
    if operand_next or "(" in waiting:
        return None
    return out + waiting[::-1]


def evaluate(postfix: list[str], accepted: frozenset[str]) -> tuple[bool, set[str]]:
    """Whether ``accepted`` licences satisfy an expression, and the labels of all licences in it."""
    stack: list[tuple[bool, set[str]]] = []
    for term in postfix:
        if term not in _PRECEDENCE:
            label = IDENTIFIER_LABELS.get(term, term)
            stack.append((label in accepted, {label}))
            continue
        right, left = stack.pop(), stack.pop()
        if term == "or":
            stack.append((left[0] or right[0], left[1] | right[1]))
        elif term == "and":
            stack.append((left[0] and right[0], left[1] | right[1]))
        else:  # an exception only widens the licence before it
            stack.append(left)
    return stack[0]


@lru_cache(maxsize=8)
def _automaton(phrases: tuple[tuple[str, str], ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in (*phrases, (IDENTIFIER_TAG, "")):
        found.add_word(f" {phrase} ", (len(phrase), label))
    found.make_automaton()
    return found


def _other_notices(normal: str, phrases: tuple[tuple[str, str], ...], others: tuple[tuple[str, str], ...]) -> tuple[set[str], int]:
    """Labels of further notices, and the number of those that share no word with a base phrase.

    Of notices that overlap, the first counts, and of those with one start the longest.
    """
    base = [(end - length, end) for end, (length, label) in _automaton(phrases).iter(normal) if label]
    found = sorted((end - length, -end, label) for end, (length, label) in _automaton(others).iter(normal) if label)
    labels, apart, after, at = set(), 0, 0, 0
    for start, end, label in found:
        if start < after:
            continue
        after = -end
        labels.add(label)
        while at < len(base) and base[at][1] <= start:
            at += 1
        apart += at == len(base) or base[at][0] >= after
    return labels, apart


def scan_text(
    normal: str, original: str | None, phrases: tuple[tuple[str, str], ...], others: tuple[tuple[str, str], ...],
    accepted: frozenset[str],
) -> dict:
    """Matches in one text; ``normal`` has single spaces between its words and at both ends."""
    places, labels, expressions, tagged = [], set(), [], False
    for end, (length, label) in _automaton(phrases).iter(normal):
        if label:
            places.append(normal.count(" ", 0, end - length - 1))
            labels.add(label)
        else:
            tagged = True
    lower = (original or "").lower() if tagged else ""
    # what a tag names is read as an expression, not as a notice
    prose = f" {' '.join(_WORD.findall(_TAG_VALUE.sub(' . ', lower)))} " if tagged else normal
    more, apart = _other_notices(prose, phrases, others)
    named = labels | more
    usable = named <= accepted
    if tagged:
        for value in _TAG_VALUE.findall(lower):
            if postfix := parse_expression(value):
                expressions.append(value.strip())
                satisfied, inside = evaluate(postfix, accepted)
                named |= inside
                usable &= satisfied
    return {
        "n_base": len(places),
        "first_word": min(places, default=None),
        "last_word": max(places, default=None),
        "base_labels": sorted(labels),
        "labels": sorted(named),
        "expressions": expressions,
        "usable": usable if named else None,
        "score": 1.0 if expressions else 1 - 0.5 ** (len(places) + apart),
    }


def scan_licenses(
    text: Column, phrases: dict[str, str] | None = None, accepted: frozenset[str] = frozenset({"mit", "apache-2"}),
    others: dict[str, str] | None = None,
) -> Column:
    """Licence findings in whole texts, as a struct column.

    Words are runs of ASCII letters and digits and of any non-ASCII characters,
    with A-Z lowered; null is an empty text.

    - ``n_words``; ``n_base``: places where a base phrase's words stand one after the
      other; ``first_word`` and ``last_word``: smallest and largest start of one,
      counted in words from 0, else null
    - ``base_labels``: labels of those phrases; ``labels``: these, the labels of
      notices by the ``others`` phrases and the licences that the expressions
      after identifier tags name, both distinct and sorted
    - ``expressions``: the tags' texts that parse
    - ``usable``: whether the ``accepted`` licences cover all notices and satisfy
      every expression, null without either
    - ``score``: 1 with such an expression, else one less half to the power of
      the places of all notices, so 0 without any
    """
    wanted = tuple((NOTICE_PHRASES if phrases is None else phrases).items())
    further = tuple((OTHER_PHRASES if others is None else others).items())

    @F.arrow_udf(SCAN_TYPE)
    def scan(column: pa.Array) -> pa.Array:
        out, at = [], 0
        for texts in split_texts(column):
            normal = _NORMAL[texts.data]
            counts = np.bincount(texts.text_of(texts.runs(normal != 0x20)[0]), minlength=texts.n)
            keep = np.ones(len(normal), bool)
            keep[1:] = (normal[1:] != 0x20) | (normal[:-1] != 0x20)
            kept = np.concatenate(([0], np.cumsum(keep)))[texts.bounds]
            single = normal[keep].tobytes()
            for i in range(texts.n):
                text = " " + single[kept[i] : kept[i + 1]].decode("utf-8").strip(" ") + " "
                original = column[at].as_py() if f" {IDENTIFIER_TAG} " in text else None
                out.append({"n_words": int(counts[i])} | scan_text(text, original, wanted, further, accepted))
                at += 1
        return pa.array(out, _SCAN_ARROW)

    return scan(text)


_SCAN_ARROW = pa.struct([
    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())),
    ("expressions", pa.list_(pa.string())), ("usable", pa.bool_()), ("score", pa.float64()),
])
