"""Find license notices by templates with optional and replaceable wording.

A template is text with markup: ``[words]`` may be left out, ``<3>`` stands for up to three words of any
kind, and all other words must be there, in order. All templates are compiled into one automaton over
words. It is started at each word that can begin a notice, and a notice is found where it accepts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidepool.llm.textbytes import ALPHANUMERIC, blocks, word_hashes
from tidepool.session import ship_package

#: The type of what is found in a text: its number of words, how many of them lie in a notice, and the notices.
FOUND = "struct<words:bigint,covered:bigint,notices:array<struct<template:int,start:bigint,words:bigint>>>"


@dataclass(frozen=True)
class Template:
    label: str
    markup: str


#: Notices in common use.
COMMON_NOTICES = [
    Template("mit", "under [the terms of] the [<1>] mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
                    "[the software] to deal in the software without restriction"),
    Template("apache-2", "apache license [version] 2 [0]"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Template("gpl-2", "gnu general public license [as published by the free software foundation] [either] version 2"),
    Template("gpl-3", "gnu general public license [as published by the free software foundation] [either] version 3"),
    Template("lgpl", "gnu lesser general public license"),
    Template("agpl-3", "gnu affero general public license [as published by the free software foundation] [either] version 3"),
    Template("mpl-2", "mozilla public license [v] [version] 2 0"),
    Template("cc-by", "creative commons attribution [<1>] [international] license"),
    Template("cc-by-nc", "creative commons attribution noncommercial"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc0", "cc0 1 0"),
    Template("all-rights-reserved", "copyright <8> all rights reserved"),
]


@dataclass
class Automaton:
    """A deterministic automaton over words.

    ``words`` are the sorted hashes of all words of the templates; a word's class is its place plus one,
    and 0 is any other word. ``moves[state, class]`` is the next state. State 0 is the dead end and 1
    the start. ``accepts[state]`` tells which templates end there.
    """

    words: np.ndarray
    moves: np.ndarray
    accepts: np.ndarray


def _hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return word_hashes(data, np.array([0, len(data)]), ALPHANUMERIC)[0]


def compile_templates(templates: Sequence[Template]) -> Automaton:
    """Compile templates. Markup can't be nested, but for ``<n>`` within ``[ ]``; a template must not accept an empty text."""
    # Steps between places of a template: a word's hash, None for any word; `free` are steps without a word.
    steps: list[list[tuple[int | None, int]]] = []
    free: list[list[int]] = []

    def place() -> int:
        steps.append([])
        free.append([])
        return len(steps) - 1

    starts, ends = [], []
    for template in templates:
        at = place()
        starts.append(at)
        skipped_from = None
        for token in re.findall(r"\[|\]|<\d+>|[^\[\]<>]+", template.markup):
            if token == "[":
                skipped_from = at
            elif token == "]":
                free[skipped_from].append(at)
            elif token[0] == "<":
                last = [at]
                for _ in range(int(token[1:-1])):
                    steps[at].append((None, place()))
                    at = len(steps) - 1
                    last.append(at)
                for early in last[:-1]:
                    free[early].append(at)
            else:
                for word in _hashes(token).tolist():
                    steps[at].append((word, place()))
                    at = len(steps) - 1
        ends.append(at)

    def closed(places: set[int]) -> frozenset[int]:
        todo, found = list(places), set(places)
        while todo:
            new = set(free[todo.pop()]) - found
            found |= new
            todo += new
        return frozenset(found)

    words = sorted({word for own in steps for word, _ in own if word is not None})
    numbers = {frozenset(): 0, closed(set(starts)): 1}
    todo, moves = list(numbers), []
    for state in todo:
        row = []
        for word in [None, *words]:
            reached = closed({to for at in state for wanted, to in steps[at] if wanted is None or wanted == word})
            if reached not in numbers:
                numbers[reached] = len(numbers)
                todo.append(reached)
            row.append(numbers[reached])
        moves.append(row)
    accepts = np.array([[end in state for end in ends] for state in todo]).reshape(len(todo), len(ends))
    if accepts[1].any():
        raise ValueError(f"these templates need no word: {[t for t, a in zip(templates, accepts[1], strict=True) if a]}")
    return Automaton(np.array(words, np.uint64), np.array(moves, np.int32), accepts)


def find_notices(automaton: Automaton, words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template, first word and length of all notices among hashed words, by place; ``ends`` is where each word's text ends.

    A template that accepts several lengths from one word gives the longest.
    """
    if not len(words) or not len(automaton.words):
        return (np.zeros(0, np.int64),) * 3
    place = np.minimum(np.searchsorted(automaton.words, words), len(automaton.words) - 1)
    kind = np.where(automaton.words[place] == words, place + 1, 0)
    start = np.flatnonzero(automaton.moves[1, kind])
    state, at = automaton.moves[1, kind[start]], start + 1
    found = []
    while len(start):
        run, template = np.nonzero(automaton.accepts[state])
        found.append((start[run], template, at[run] - start[run]))
        inside = at < ends[start]
        start, at, state = start[inside], at[inside], state[inside]
        state = automaton.moves[state, kind[at]]
        alive = state > 0
        start, at, state = start[alive], at[alive] + 1, state[alive]
    start, template, length = map(np.concatenate, zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3
    order = np.lexsort((-length, template, start))
    start, template, length = start[order], template[order], length[order]
    longest = np.ones(len(start), bool)
    longest[1:] = (start[1:] != start[:-1]) | (template[1:] != template[:-1])
    return template[longest], start[longest], length[longest]


def _scan(automaton: Automaton, texts: pa.Array) -> pa.Array:
    n_words, covered = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    counts, parts = np.zeros(len(texts), np.int64), []
    for first, data, bounds in blocks(texts):
        words, limits = word_hashes(data, bounds, ALPHANUMERIC)
        size = np.diff(limits)
        row = np.repeat(np.arange(len(size)), size)
        template, start, length = find_notices(automaton, words, limits[1:][row])
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, start, 1)
        np.add.at(change, start + length, -1)
        own = slice(first, first + len(size))
        n_words[own] = size
        covered[own] = np.bincount(row[np.cumsum(change)[:-1] > 0], minlength=len(size))
        counts[own] = np.bincount(row[start], minlength=len(size))
        parts.append((template, start - limits[row[start]], length))
    template, start, length = map(np.concatenate, zip(*parts, strict=True)) if parts else (np.zeros(0, np.int64),) * 3
    notices = pa.StructArray.from_arrays([pa.array(template, pa.int32()), pa.array(start), pa.array(length)], ["template", "start", "words"])
    offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
    return pa.StructArray.from_arrays([pa.array(n_words), pa.array(covered), pa.ListArray.from_arrays(offsets, notices)], ["words", "covered", "notices"])


def notices_in(spark, templates: Sequence[Template], text: Column) -> Column:
    """All notices in a text column, as a struct of type ``FOUND``.

    A word is a run of letters and digits, without regard to the case of A-Z; ``start`` counts words from 0, and ``template``
    is a place in ``templates``. Notices are sorted by start, then template, and may overlap. A null text is empty.
    """
    ship_package(spark)
    automaton = compile_templates(templates)

    @F.arrow_udf(FOUND)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _scan(automaton, texts)

    return scan(text)
