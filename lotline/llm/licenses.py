"""Licence notices in texts.

An Aho-Corasick automaton finds all notice phrases in one pass over a text's words.
Where it meets an SPDX tag, the licence expression after it is parsed with a
shunting yard and evaluated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases whose places are counted, with the label each stands for.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Further notices: label and how surely the phrase is a notice.
NOTICES = {
    "released under the mit license": ("mit", 0.9),
    "licensed under the apache license": ("apache", 0.9),
    "licensed under the gnu general public license": ("gpl", 0.9),
    "gnu lesser general public license": ("lgpl", 0.9),
    "gnu affero general public license": ("agpl", 0.9),
    "mozilla public license": ("mpl", 0.8),
    "bsd license": ("bsd", 0.7),
    "creative commons attribution": ("cc-by", 0.7),
    "licensed under cc by": ("cc-by", 0.9),
    "licensed under cc by sa": ("cc-by-sa", 0.9),
    "licensed under cc by nc": ("cc-by-nc", 0.9),
    "licensed under cc by nc sa": ("cc-by-nc-sa", 0.9),
    "all rights reserved": ("all-rights-reserved", 0.8),
}
TAG = "spdx license identifier"
#: Licences that allow any use of a text if its notice is kept.
PERMISSIVE = {"mit", "apache", "apache-2.0", "bsd", "bsd-2-clause", "bsd-3-clause", "isc", "cc0-1.0", "cc-by", "cc-by-4.0",
              "0bsd", "unlicense", "zlib"}

_SEPARATORS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_EXPRESSION = re.compile(r"SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+() \t-]+)", re.IGNORECASE)
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}


@lru_cache(1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {*BASE_PHRASES, *NOTICES, TAG}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def parse_expression(text: str) -> list[str]:
    """A licence expression in postfix order, by a shunting yard; reading stops where it no longer is one."""
    out: list[str] = []
    stack: list[str] = []
    operand_next = True
    for token in re.findall(r"[()]|[A-Za-z0-9.+-]+", text.lower()):
        if token == "(" and operand_next:
            stack.append(token)
        elif token == ")" and not operand_next and "(" in stack:
            while stack[-1] != "(":
                out.append(stack.pop())
            stack.pop()
        elif token in _PRECEDENCE and not operand_next:
            while stack and stack[-1] != "(" and _PRECEDENCE[stack[-1]] >= _PRECEDENCE[token]:
                out.append(stack.pop())
            stack.append(token)
            operand_next = True
        elif operand_next and token not in {*_PRECEDENCE, "(", ")"}:
            out.append(token)
            operand_next = False
        else:
            break
    if operand_next and stack and stack[-1] in _PRECEDENCE:  # cut off after an operator
        stack.pop()
    return out + [x for x in reversed(stack) if x != "("]


def evaluate_expression(postfix: list[str], allowed: set[str]) -> tuple[bool, set[str]]:
    """Whether the expression can be met with allowed licences only, and the licences it names.

    ``or`` lets the reader choose, ``and`` asks for both, ``with`` adds an exception to
    a licence, which never takes permissions away.
    """
    stack: list[tuple[bool, set[str]]] = []
    for token in postfix:
        if token in _PRECEDENCE and len(stack) > 1:
            (right, more), (left, names) = stack.pop(), stack.pop()
            if token == "with":
                stack.append((left, names))
            else:
                names.update(more)
                stack.append((left or right if token == "or" else left and right, names))
        elif token not in _PRECEDENCE:
            stack.append((token in allowed, {token}))
    return (all(x[0] for x in stack), set().union(*(x[1] for x in stack))) if stack else (False, set())


def _scan(text: str) -> tuple[int, int, int | None, int | None, str, str, float, bool | None]:
    words = text.encode().translate(_SEPARATORS).split(b" ")
    words = [w for w in words if w]
    plain = f" {b' '.join(words).decode('latin-1')} "
    places, labels, base, score, permitted = [], set(), set(), 0.0, []
    read, spaces, tagged = 0, 0, False
    for end, phrase in _automaton().iter(plain):
        spaces += plain.count(" ", read, end + 1)
        read = end + 1
        if phrase in BASE_PHRASES:
            places.append(spaces - 2 - phrase.count(" "))
            base.add(BASE_PHRASES[phrase])
            score = max(score, 0.6)
        elif phrase == TAG and not tagged:
            tagged = True  # all expressions of the text are read at once
            for expression in _EXPRESSION.findall(text):
                allowed, names = evaluate_expression(parse_expression(expression), PERMISSIVE)
                if names:
                    labels |= names
                    permitted.append(allowed)
                    score = 1.0
        if phrase in NOTICES:
            label, sure = NOTICES[phrase]
            labels.add(label)
            score = max(score, sure)
    general = {x[:i] for x in labels for i, letter in enumerate(x) if letter == "-"}
    labels = labels - general | base
    if labels and not permitted:  # notices without an expression all hold
        permitted = [labels <= PERMISSIVE]
    return (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
            ",".join(sorted(labels)), score, all(permitted) if permitted else None)


def scan_licenses(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices of every text.

    Returns id_col, n_words, n_base (places of BASE_PHRASES), first_word and last_word
    (the first and last word at which one starts; null without any), base_labels,
    labels (of all notices and tags; sorted, comma-joined), score (how sure the surest
    notice is; 0 without any) and permissive (whether the notices allow free use; null
    without any).

    Words are runs of ASCII letters, digits and other characters beyond ASCII; only A-Z
    is lower-cased. Null texts are empty. Each row is judged by itself, whatever its id;
    other columns are ignored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_scan(text or "") for text in batch.column(1).to_pylist()]
            columns = zip(*rows, strict=True) if rows else [()] * 8
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.bool_()]
            yield pa.record_batch([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                                  names=["id", *names])

    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "permissive"]
    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, F.col(text_col).cast("string")).mapInArrow(
        scan, f"id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, "
              "labels string, score double, permissive boolean").withColumnRenamed("id", id_col)
