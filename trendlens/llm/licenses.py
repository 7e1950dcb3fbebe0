"""License notices in documents: winnowed fingerprints pick candidates, alignment measures them.

Texts are compared by lower-case words without punctuation. Of the hashes of
each three successive words, the least in every window of ``WINDOW`` is a
fingerprint, so any ``GRAM + WINDOW - 1`` words in common share one. Templates'
fingerprints form an inverted index. A fingerprint in common fixes how the
template would lie on the document; an alignment within a band of
``BAND`` words around that place then counts the template's words that the
document has in order, whatever else stands between them. Words that tell
related licenses apart, such as version numbers, must be just the template's.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm import text as tx
from trendlens.llm.staging import received, sent
from trendlens.sources.tables import read_table

GRAM, WINDOW, BAND = 3, 2, 8
LEAST_COVERAGE = 0.8

#: Words that tell related licenses apart, besides numbers.
TELLING = (
    "affero", "agpl", "apache", "bsd", "cc", "cc0", "eclipse", "epl", "gpl", "isc", "lesser", "lgpl", "library", "mit",
    "mozilla", "mpl", "nc", "nd", "sa", "unlicense", "zlib",
)
#: The usual short notices of common licenses, by SPDX identifier.
SHORT_NOTICES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0",),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License",),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License",),
    "CC0-1.0": ("Licensed under CC0 1.0",),
    "EPL-2.0": ("made available under the terms of the Eclipse Public License 2.0",),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",),
    "MIT": (
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
    "Unlicense": ("This is free and unencumbered software released into the public domain",),
}
#: The opening that all BSD licenses share.
BSD_OPENING = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
GNU_LICENSES = {"GPL": ("", ("1.0", "2.0", "3.0")), "LGPL": ("Lesser ", ("2.1", "3.0")), "AGPL": ("Affero ", ("3.0",))}
CC_PARTS, CC_VERSIONS = ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"), ("1.0", "2.0", "2.5", "3.0", "4.0")


def common_notices() -> dict[str, tuple[str, ...]]:
    """Notices of common licenses and all their versions, and the tags that name them in source files."""
    found = {**SHORT_NOTICES, "BSD": (BSD_OPENING,)}
    for short, (kind, versions) in GNU_LICENSES.items():
        for version in versions:
            spoken = version.removesuffix(".0")
            found[f"{short}-{version}"] = (f"licensed under the GNU {kind}General Public License, version {spoken}",)
            found[f"{short}-{version}-or-later"] = (
                f"under the terms of the GNU {kind}General Public License as published by the Free Software Foundation, "
                f"either version {spoken} of the License, or (at your option) any later version",
            )
    for part in CC_PARTS:
        found |= {f"CC-{part}-{version}": (f"Licensed under CC {part} {version}",) for version in CC_VERSIONS}
    return {name: (*texts, f"SPDX-License-Identifier: {name}") for name, texts in found.items()}


def _winnowed(found: tx.Words) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints and the words that they begin at."""
    grams = tx.shingle_keys(found, GRAM)
    whole = np.flatnonzero(found.text[: len(grams)] == found.text[GRAM - 1 :]) if len(grams) else np.zeros(0, np.int64)
    least, text = grams[whole], found.text[whole]
    if len(whole) < 1:
        return least, whole
    chosen = np.zeros(len(whole), bool)
    for ahead in range(1, WINDOW):
        same = text[ahead:] == text[:-ahead]
        first = least[:-ahead] <= least[ahead:]
        chosen[:-ahead] |= first & same
        chosen[ahead:] |= ~first & same
    alone = np.bincount(text)[text] < WINDOW
    return least[chosen | alone], whole[chosen | alone]


class Templates:
    def __init__(self, texts: Mapping[str, Sequence[str]]) -> None:
        each = [(name, text) for name in sorted(texts) for text in texts[name]]
        self.names = [name for name, _ in each]
        plain = [text.lower().encode().translate(tx.PLAIN).split() for _, text in each]
        if any(len(own) < GRAM for own in plain):
            raise ValueError(f"a template needs {GRAM} words or more")
        telling = {*TELLING, *map(str, range(100))}
        self.telling = np.sort(tx.words(next(tx.pieces(pa.array([" ".join(sorted(telling))])))[1]).key)
        self.words, keys, owner, place = [], [], [], []
        for i, (_, text) in enumerate(each):
            for _, piece in tx.pieces(pc.utf8_lower(pa.array([text])), tx.PLAIN):
                found = tx.words(piece)
                self.words.append(found.key)
                # All of a template's grams are listed, so that any fingerprint of a document finds them.
                grams = tx.shingle_keys(found, GRAM)
                keys.append(grams)
                owner.append(np.full(len(grams), i))
                place.append(np.arange(len(grams)))
        self.keys = np.concatenate(keys or [np.zeros(0, np.uint64)])
        order = np.argsort(self.keys, kind="stable")
        self.keys = self.keys[order]
        self.owner, self.place = (np.concatenate(v or [np.zeros(0, np.int64)])[order] for v in (owner, place))

    def tell_same(self, template: np.ndarray, words: np.ndarray) -> bool:
        """Whether two runs of words have the same telling words."""
        return np.array_equal(template[np.isin(template, self.telling)], words[np.isin(words, self.telling)])

    def candidates(self, found: tx.Words) -> np.ndarray:
        """Distinct rows of text, template and the document word where the template's first one would lie."""
        prints, at = _winnowed(found)
        low, high = np.searchsorted(self.keys, prints), np.searchsorted(self.keys, prints, "right")
        of = np.repeat(np.arange(len(prints)), high - low)
        entry = np.arange(len(of)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[of]
        return np.unique(np.stack([found.text[at[of]], self.owner[entry], at[of] - self.place[entry]], 1), axis=0)


def aligned(template: np.ndarray, words: np.ndarray, place: int) -> tuple[int, int, int]:
    """The most template words that ``words`` has in order, and the first and last of them there.

    Only places within ``BAND`` words of where the template would lie, from ``place`` on, are compared.
    """
    none, document = (0, 0, 0), words.tolist()  # matched, minus the first place, minus the last place
    above: dict[int, tuple[int, int, int]] = {}
    most = none
    for i, wanted in enumerate(template.tolist()):
        row, best = {}, none
        for j in range(max(0, place + i - BAND), min(len(document), place + i + BAND + 1)):
            best = max(best, above.get(j, none))
            if document[j] == wanted:
                n, first, _ = above.get(j - 1, none)
                best = max(best, (n + 1, first if n else -j, -j))
            row[j] = best
        above, most = row, max(most, best)
    n, first, last = most
    return n, -first, -last


def _scanner(shared: Any):
    def scan(texts: pa.Array) -> pa.Array:
        templates, rows = received(shared), [[] for _ in range(len(texts))]
        for first, piece in tx.pieces(pc.utf8_lower(texts), tx.PLAIN):
            found = tx.words(piece)
            ends = np.searchsorted(found.text, np.arange(len(piece.begin) + 1))
            for text, owner, place in templates.candidates(found).tolist():
                wanted = templates.words[owner]
                low = max(int(ends[text]), place - BAND)
                own = slice(low, min(int(ends[text + 1]), place + len(wanted) + BAND))
                n, a, b = aligned(wanted, found.key[own], place - low)
                if n >= LEAST_COVERAGE * len(wanted) and templates.tell_same(wanted, found.key[low + a : low + b + 1]):
                    before = piece.data[piece.begin[text] : found.end[low + b]]
                    places = np.cumsum((before & 0xC0) != 0x80)
                    rows[first + text].append((
                        templates.names[owner], n, n / len(wanted),
                        int(places[found.start[low + a] - piece.begin[text]]) - 1, int(places[-1]),
                    ))
        return pa.array(
            [
                [dict(zip(("license", "words", "coverage", "start", "end"), r, strict=True)) for r in sorted(_whole(own), key=lambda r: r[3:])]
                for own in rows
            ],
            pa.list_(pa.struct([("license", pa.string()), ("words", pa.int64()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())])),
        )

    return scan


Match = tuple[str, int, float, int, int]


def _whole(found: list[Match]) -> Iterator[Match]:
    """Without matches that overlap one of more words; of equals the better covered, then the shorter, stays."""
    kept: list[Match] = []
    for match in sorted(set(found), key=lambda r: (-r[1], -r[2], r[4] - r[3], r[3], r[0])):
        if all(match[4] <= other[3] or other[4] <= match[3] for other in kept):
            kept.append(match)
    yield from kept


def notices(spark: SparkSession, templates: Mapping[str, Sequence[str]] | None = None) -> Column:
    """A function of a column ``text``: the license notices in it, in order.

    ``templates`` gives each license's texts (default: ``common_notices``). Each
    notice has the license's name, how many and what share of its words were found, and
    where they begin and end in code points of the lower-case text (the end is
    exclusive). A null text has none.
    """
    kind = "array<struct<license: string, words: bigint, coverage: double, start: bigint, end: bigint>>"
    return F.arrow_udf(_scanner(sent(spark, Templates(common_notices() if templates is None else templates))), kind)(F.col("text"))


def license_notices_at(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in every document: its license, matched coverage and place."""
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", F.explode(notices(spark)).alias("n")).select("doc_id", "n.*")
