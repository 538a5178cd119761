"""Licence texts inside documents, found by matching statistics against templates."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetrends.llm.corpus import read
from placetrends.llm.lookup import Lookup
from placetrends.llm.words import NOT_ALPHANUMERIC, word_hashes

#: Phrases that name a licence, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Notices, opening and standard passages of common licences, with their labels.
#: A run of words that several of them share counts for the first.
TEMPLATES = {
    "gpl-notice": "This work is licensed under the GNU General Public License, version 3.",
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "mit-notice": "Released under the MIT License.",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software.""",
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS
        OF ANY KIND, either express or implied. See the License for the specific language governing permissions and
        limitations under the License.""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version. This program is distributed in the hope that it will be useful, but
        WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR
        PURPOSE. See the GNU General Public License for more details.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
}

#: Words that a match must have to count, those that may lie between chained
#: matches, and the share of a template from which it is reported.
LEAST_MATCH, LARGEST_GAP, LEAST_COVERED = 4, 12, 0.5


class State(NamedTuple):
    """Of the automaton: the longest run of words that ends here, the state of its
    longest suffix that also ends elsewhere, the next states by word, and one
    (template, last word) where the run ends."""

    length: int
    link: int
    next: dict[int, int]
    at: tuple[int, int]


def suffix_automaton(templates: list[list[int]]) -> list[State]:
    """The smallest automaton of all runs of words in all templates."""
    states = [State(0, -1, {}, (-1, -1))]

    def extend(last: int, word: int, at: tuple[int, int]) -> int:
        known = states[last].next.get(word)
        if known is not None and states[known].length == states[last].length + 1:
            return known
        if known is None:
            states.append(State(states[last].length + 1, 0, {}, at))
            new = len(states) - 1
            while last >= 0 and word not in states[last].next:
                states[last].next[word] = new
                last = states[last].link
            if last < 0:
                return new
            known = states[last].next[word]
            if states[known].length == states[last].length + 1:
                states[new] = states[new]._replace(link=known)
                return new
        else:
            new = -1
        states.append(states[known]._replace(length=states[last].length + 1, next=dict(states[known].next)))
        copy = len(states) - 1
        states[known] = states[known]._replace(link=copy)
        if new >= 0:
            states[new] = states[new]._replace(link=copy)
        while last >= 0 and states[last].next.get(word) == known:
            states[last].next[word] = copy
            last = states[last].link
        return copy if new < 0 else new

    for number, words in enumerate(templates):
        last = 0
        for position, word in enumerate(words):
            last = extend(last, word, (number, position))
    return states


class Matcher:
    """Finds phrases and covered template spans in the words of a text."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, str]):
        texts = [*phrases, *templates.values()]
        hashed = [word_hashes(t.encode(), NOT_ALPHANUMERIC) for t in texts]
        vocabulary = np.unique(np.concatenate(hashed))
        self.lookup = Lookup(vocabulary)
        runs = [np.searchsorted(vocabulary, h).tolist() for h in hashed]
        self.states = suffix_automaton(runs)
        self.names = [*phrases.values(), *(name.removesuffix("-notice") for name in templates)]
        self.sizes = [len(r) for r in runs]
        self.n_phrases = len(phrases)
        self.phrase_at = {self._walk(run): (k, len(run)) for k, run in enumerate(runs[: len(phrases)])}

    def _walk(self, run: list[int]) -> int:
        state = 0
        for word in run:
            state = self.states[state].next[word]
        return state

    def _phrases(self, state: int, length: int) -> Iterator[tuple[int, int]]:
        """The phrases that the last ``length`` words end with."""
        while state > 0:
            found = self.phrase_at.get(state)
            if found and found[1] <= length:
                yield found
            state = self.states[state].link

    def find(self, text: bytes) -> tuple[int, list[tuple[int, str]], list[tuple[str, float, int, int]]]:
        """The number of words; (first word, label) of each phrase; and (label,
        covered share, first word, last word) of each template span."""
        words = word_hashes(text, NOT_ALPHANUMERIC)
        codes = self.lookup.find(words)
        known = np.flatnonzero(codes >= 0)
        phrases: list[tuple[int, str]] = []
        matches: list[tuple[int, int, int]] = []  # last word, words, state
        state = length = 0
        before = -2
        for at, word in zip(known.tolist(), codes[known].tolist(), strict=True):
            if at != before + 1:
                if length >= LEAST_MATCH:
                    matches.append((before, length, state))
                state = length = 0
            before = at
            following = self.states[state].next.get(word)
            if following is None:
                if length >= LEAST_MATCH:
                    matches.append((at - 1, length, state))
                while state and word not in self.states[state].next:
                    state = self.states[state].link
                length = self.states[state].length
                following = self.states[state].next.get(word)
            if following is None:
                state = length = 0
                continue
            state, length = following, length + 1
            if length > 1:
                phrases.extend((at - size + 1, self.names[k]) for k, size in self._phrases(state, length))
        if length >= LEAST_MATCH:
            matches.append((before, length, state))
        return len(words), phrases, self._chain(matches)

    def _chain(self, matches: list[tuple[int, int, int]]) -> list[tuple[str, float, int, int]]:
        """Joins matches that follow each other in the text and in one template. Of
        each label all spans that cover enough count, or else the largest."""
        spans: list[tuple[str, float, int, int]] = []
        partial: dict[str, tuple[float, int, int]] = {}
        open_: dict[int, tuple[int, int, int, int]] = {}  # by template: covered, its last word, text's first and last word

        def close(template: int) -> None:
            covered, _, first, last = open_[template]
            name, found = self.names[template], (covered / self.sizes[template], first, last)
            if found[0] >= LEAST_COVERED:
                spans.append((name, *found))
            else:
                partial[name] = max(found, partial.get(name, found))

        for last, length, state in matches:
            template, end = self.states[state].at
            if template < self.n_phrases:
                continue
            first, start = last - length + 1, end - length + 1
            covered, template_end, text_start, text_end = open_.get(template, (0, -1, first, first - 1))
            if start < 0 or template_end >= end or first - text_end - 1 > LARGEST_GAP:
                if template in open_:
                    close(template)
                covered, template_end, text_start = 0, -1, first
            covered += min(length, end - template_end)
            open_[template] = (covered, end, text_start, last)
        for template in open_:
            close(template)
        whole = {name for name, *_ in spans}
        spans.extend((name, *found) for name, found in partial.items() if name not in whole)
        return sorted(spans, key=lambda s: (s[0], s[2]))


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """Licence phrases and template passages of each text.

    Words are runs of digits, letters and non-ASCII characters, A-Z in lower
    case. A text is read once against an automaton of all templates, which keeps
    the longest run of template words that ends at each word. Runs of four words
    or more are chained into spans of one template.

    Returns ``doc_id``, ``n_words``, ``phrases`` (first word and label of every
    place where a phrase stands) and ``spans`` (label, covered share of the
    template, first and last word in the text): every span of at least
    ``LEAST_COVERED``, and the largest of each label that has none. Null and empty
    texts have no words; repeated rows give repeated rows.
    """
    matcher = docs.sparkSession.sparkContext.broadcast(Matcher(phrases, templates))
    span = pa.struct([("label", pa.string()), ("covered", pa.float64()), ("first", pa.int64()), ("last", pa.int64())])
    place = pa.struct([("first", pa.int64()), ("label", pa.string())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [matcher.value.find(t.as_py() or b"") for t in batch.column("text").cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.array([n for n, _, _ in found], pa.int64()),
                pa.array([[{"first": a, "label": label} for a, label in p] for _, p, _ in found], pa.list_(place)),
                pa.array([[{"label": k, "covered": c, "first": a, "last": z} for k, c, a, z in s] for _, _, s in found], pa.list_(span)),
            ], ["doc_id", "n_words", "phrases", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {id_type}, n_words long, phrases array<struct<first:long,label:string>>, "
              "spans array<struct<label:string,covered:double,first:long,last:long>>")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences of all ``documents``: phrase places and labels, and the largest
    share of a template that a text covers."""
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    named = F.col("phrases.label")
    covered = F.transform(F.filter("spans", lambda s: s["covered"] >= LEAST_COVERED), lambda s: s["label"])
    return find_licenses(read(spark, base_dir, "documents", "doc_id", "text")).select(
        "doc_id", "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first").alias("first_word"),
        F.array_max("phrases.first").alias("last_word"),
        joined(named).alias("base_labels"),
        joined(F.concat(named, covered)).alias("labels"),
        F.least(F.lit(1.0), F.coalesce(F.array_max("spans.covered"), F.lit(0.0))).alias("score"),
        "spans",
    )
