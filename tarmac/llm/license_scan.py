"""Licence detection with a positional index of rare words.

The rarest words of each licence notice, by document frequency over the whole
corpus, form a small positional index. Where several of them stand in a document
about as far apart as in a notice, the notice is aligned with the words there, so
that inserted or missing words cost no more than themselves. Its key phrase, which
tells it from similar notices, must be present.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import bytes_column, map_rows, words_of

# Phrases that name a licence by themselves, and the label each gives.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Openings of public licence notices: label, text, key phrase that must be there.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction", "permission"),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
               "compliance with the License", "apache"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0.", "apache license version 2 0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation", "gnu general public license"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3", "gnu general public license version 3"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met", "redistribution"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla"),
    ("cc-by", "Licensed under CC BY 4.0", "cc by 4 0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc 4 0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", "cc by sa 4 0"),
]


def _places(words: list[bytes], phrase: list[bytes]) -> list[int]:
    """Starts of consecutive ``phrase`` words."""
    found, at = [], -1
    for _ in range(words.count(phrase[0])):
        at = words.index(phrase[0], at + 1)
        if words[at:at + len(phrase)] == phrase:
            found.append(at)
    return found


def aligned(words: list[bytes], notice: list[bytes], start: int, drift: int) -> int:
    """Words of ``notice`` found in order in ``words``, each at most ``drift`` words from its place after ``start``."""
    places: dict[bytes, int] = defaultdict(int)
    for at, word in enumerate(notice):
        places[word] |= 1 << at
    # Longest common subsequence, a bit per notice word: zeros of ``row`` are words found.
    full = (1 << len(notice)) - 1
    row, band = full, (1 << 2 * drift + 1) - 1
    for at in range(max(0, start - drift), min(len(words), start + len(notice) + drift)):
        first = at - start - drift
        found = row & places.get(words[at], 0) & (band << first if first >= 0 else band >> -first)
        row = (row + found | row - found) & full
    return len(notice) - row.bit_count()


class Notices:
    """A positional index over the rarest words of every notice.

    As many words may be inserted into a notice as may be missing from it.
    """

    def __init__(self, notices: list[tuple[str, str, str]], phrases: dict[str, str], frequency: dict[str, int],
                 documents: int, *, anchors: int, least_match: float):
        self.phrases = [(words_of(p.encode()), label) for p, label in phrases.items()]
        self.notices = [(label, words_of(text.encode()), words_of(key.encode())) for label, text, key in notices]
        self.least = least_match
        idf = lambda w: math.log((documents + 1) / (frequency.get(w.decode(), 0) + 1))
        self.index: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.spare = [len(words) - math.ceil(least_match * len(words)) for _, words, _ in self.notices]
        for number, (_, words, _) in enumerate(self.notices):
            # Two of these words are left when all that may be missing are.
            rare = sorted(set(words), key=lambda w: (-idf(w), w))[:max(anchors, self.spare[number] + 2)]
            for word, at in ((w, at) for at, w in enumerate(words) if w in rare):
                self.index[word].append((number, at))

    def scan(self, text: bytes | None) -> dict:
        words = words_of(text)
        known = set(words)
        base = [(at, label) for phrase, label in self.phrases if known.issuperset(phrase) for at in _places(words, phrase)]
        labels, score = {label for _, label in base}, 1.0 if base else 0.0
        votes: dict[int, Counter] = defaultdict(Counter)
        for word in known & self.index.keys():
            for at in _places(words, [word]):
                for number, place in self.index[word]:
                    votes[number][at - place] += 1
        for number, starts in votes.items():
            (label, notice, key), spare = self.notices[number], self.spare[number]
            if not known.issuperset(key):
                continue
            for start in starts:
                if sum(starts[s] for s in range(start - spare, start + spare + 1)) < min(2, len(notice)):
                    continue
                match = aligned(words, notice, start, spare) / len(notice)
                if match >= self.least and _places(words[max(0, start - spare):start + len(notice) + spare], key):
                    labels.add(label)
                    score = max(score, match)
        return {"n_words": len(words), "n_base": len(base), "first_word": min(base)[0] if base else None,
                "last_word": max(base)[0] if base else None,
                "base_labels": ",".join(sorted({label for _, label in base})),
                "labels": ",".join(sorted(labels)), "score": score}


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, notices: list = NOTICES,
                  phrases: dict[str, str] = PHRASES, anchors: int = 4, least_match: float = 0.8) -> DataFrame:
    """Licence labels of every whole text.

    Returns per input row ``id, n_words, n_base, first_word, last_word`` (places of
    ``phrases``), ``base_labels``, ``labels`` (those of notices too; both sorted and
    comma-joined) and ``score``, the share of a notice's words found in order (1 for a
    phrase). Null and empty texts have no words, no labels and score 0.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    vocabulary = {w for _, text, _ in notices for w in words_of(text.encode())}

    def frequencies(batch: pa.RecordBatch) -> dict:
        found: Counter = Counter()
        for text in bytes_column(batch, "text"):
            found.update(vocabulary.intersection(words_of(text)))
        return {"word": [*(w.decode() for w in found), ""], "docs": [*found.values(), batch.num_rows]}

    counts = map_rows(rows.select("text"), frequencies, "word string, docs long").groupBy("word").agg(F.sum("docs").alias("n"))
    frequency = {r.word: r.n for r in counts.collect()}  # a row per notice word
    index = Notices(notices, phrases, frequency, frequency.pop("", 0), anchors=anchors, least_match=least_match)
    kind = rows.schema["id"].dataType.simpleString()

    def scan(batch: pa.RecordBatch) -> dict:
        found = [index.scan(t) for t in bytes_column(batch, "text")]
        return {"id": batch.column("id")} | {c: [f[c] for f in found] for c in found[0]}

    return map_rows(rows, scan, f"id {kind}, n_words long, n_base long, first_word long, last_word long, "
                                "base_labels string, labels string, score double")
