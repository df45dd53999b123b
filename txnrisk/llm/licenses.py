"""Finding license texts by templates with optional and replaceable parts.

A template is a row of words.  ``[...]`` holds words that may be left out, and
``{n}`` stands for up to n words of any kind, such as names and years.
Templates are compiled to automata over words.  All other words are mandatory:
an automaton accepts a place in a text only if they all stand there in order.
Short templates name or grant a license; those in the folder ``license_texts``
are the whole wording of one.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Wording by which licenses are granted or named, as (label, template).
TEMPLATES = (
    ("apache-2.0", "licensed under the apache license [version] 2 0"),
    ("mit", "under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"
            " [and associated documentation files] {4} to deal in {2} software without restriction"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"
            " [provided that the following conditions are met]"),
    ("gpl", "gnu [lesser] [affero] general public license"),
    ("gpl-3.0", "gnu general public license [as published by the free software foundation] [either] version 3"),
    ("gpl-2.0", "gnu general public license [as published by the free software foundation] [either] version 2"),
    ("mpl-2.0", "mozilla public license [version] [v] 2 0"),
    ("cc-by-nc", "cc by nc"),
    ("cc-by-sa", "cc by sa"),
    ("cc-by", "creative commons attribution {3} license"),
    ("cc0", "cc0 [1 0] [universal]"),
    ("copyright", "copyright [c] {6} all rights reserved"),
)

#: ASCII other than letters and digits separates words; A-Z goes to lower case.
_PLAIN = bytes(c if c >= 128 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32
               for c in range(256))


def whole_texts(folder: Path = Path(__file__).with_name("license_texts")) -> tuple[tuple[str, str], ...]:
    """A template for each ``.txt`` file of ``folder``, labelled ``NAME-text``.

    The driver reads them; tasks get the compiled automata.
    """
    return tuple((f"{f.stem}-text", f.read_text("utf-8")) for f in sorted(folder.glob("*.txt")))


class Automaton:
    """A template's states; state i waits for part i.  Signs and case of the
    template's words count as little as those of a text.

    ``step[i]`` is the word that leads on to i + 1, or None for any word, and
    ``skip[i]`` lists states that are reached from i without a word.
    """

    def __init__(self, template: str) -> None:
        self.step: list[bytes | None] = []
        self.skip: dict[int, list[int]] = defaultdict(list)
        opened: list[int] = []
        for part in re.findall(r"[\[\]]|\{\d+\}|[^\[\]{}]+", template):
            if part == "[":
                opened.append(len(self.step))
            elif part == "]":
                self.skip[opened.pop()].append(len(self.step))
            elif part[0] == "{":
                for _ in range(int(part[1:-1])):
                    self.skip[len(self.step)].append(len(self.step) + 1)
                    self.step.append(None)
            else:
                self.step += part.encode().translate(_PLAIN).split()
        if opened or not self.step or self.step[0] is None or 0 in self.skip:
            raise ValueError(f"a template starts with a mandatory word and closes its brackets: {template}")

    def reach(self, states: set[int]) -> set[int]:
        """The states with all that are reached without a word."""
        todo, found = list(states), set(states)
        while todo:
            for state in self.skip.get(todo.pop(), ()):
                if state not in found:
                    found.add(state)
                    todo.append(state)
        return found

    def accept(self, words: list[bytes], start: int) -> int | None:
        """The end of the longest accepted part from ``start`` on, or None."""
        states, end = {0}, None
        for at in range(start, len(words)):
            states = self.reach({s + 1 for s in states if self.step[s] is None or self.step[s] == words[at]})
            if len(self.step) in states:
                end = at + 1
                states.discard(len(self.step))
            if not states:
                break
        return end


def scan_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``id``, ``n_words``, ``places`` and ``covered`` of each document.

    ``places`` lists label, first word and end of each accepted place in the
    text, from word 0; ``covered`` is the number of words in any of them.
    Words are runs of letters and digits, all signs outside ASCII included,
    without regard to A-Z's case.  Null text has no words.
    """
    starts = defaultdict(list)
    for label, template in templates:
        automaton = Automaton(template)
        starts[automaton.step[0]].append((label, automaton))
    starts = dict(starts)
    place = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(text: bytes | None) -> tuple[int, list, int]:
        words = (text or b"").translate(_PLAIN).split()
        places, covered, reached = [], 0, 0
        for at in [i for i, w in enumerate(words) if w in starts]:
            for label, automaton in starts[words[at]]:
                if end := automaton.accept(words, at):
                    places.append({"label": label, "start": at, "end": end})
                    covered, reached = covered + max(0, end - max(at, reached)), max(end, reached)
        return len(words), places, covered

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, places, covered = zip(*[scan(t.as_py()) for t in batch["text"]]) if len(batch) else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(n, pa.int64()), pa.array(places, pa.list_(place)), pa.array(covered, pa.int64())],
                ["id", "n_words", "places", "covered"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, n_words long, "
                                 "places array<struct<label: string, start: long, end: long>>, covered long")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
