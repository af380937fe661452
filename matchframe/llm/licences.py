"""Find licence notices in texts by conditional compression.

A block that repeats a licence's wording compresses far better when the compressor
already knows that wording. Each candidate block is compressed with every template as a
raw zstandard dictionary; the template that saves most wins, and a comparison word
by word confirms it or turns it down.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.common import read

# Usual wordings of licence notices, by SPDX identifier.
TEMPLATES = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
    ),
    "LGPL-3.0": ("This work is licensed under the GNU Lesser General Public License, version 3.",),
    "AGPL-3.0": ("This work is licensed under the GNU Affero General Public License, version 3.",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "BSD-3-Clause": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",),
    "CC0-1.0": ("Licensed under CC0 1.0.", "Dedicated to the public domain under CC0 1.0."),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
}
CUE = re.compile(r"licen[cs]|permission is hereby|redistribution and use|public domain", re.IGNORECASE)
WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
# Words that a notice may change, add or lose without becoming another licence's.
LOOSE = set("a an and are as by in is it of or released licensed distributed the this that to under with work software file code document text terms international version".split())


def spelt(word: str) -> str:
    """The word in lower case, with licence and license as one."""
    return word.lower().replace("licenc", "licens")


class Scanner:
    """The templates, each with a compressor that knows it."""

    def __init__(self, templates: dict[str, tuple[str, ...]], level: int = 3):
        self.plain = zstandard.ZstdCompressor(level=level, write_content_size=False)
        self.known = []
        for name, texts in templates.items():
            for text in texts:
                raw = zstandard.ZstdCompressionDict(text.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                self.known.append((name, [spelt(w) for w in WORD.findall(text)], len(text), zstandard.ZstdCompressor(level=level, dict_data=raw, write_content_size=False)))
        self.longest = max(size for _, _, size, _ in self.known)

    def scan(self, text: str) -> Iterator[tuple[str, int, int, float, list[str]]]:
        """Each confirmed notice: licence, start, length, share of bytes saved, words that differ."""
        done = 0
        for cue in CUE.finditer(text):
            if cue.start() < done:
                continue
            # A notice may begin before its cue, at most a template's length back and on the same sentence.
            start = max(done, cue.start() - self.longest)
            start += max((m.end() for m in re.finditer(r"[.!?|]\s+|\n\s*\n", text[start : cue.start()])), default=0)
            block = text[start : cue.end() + self.longest]
            found = self.best(block, cue.start() - start)
            if found:
                name, at, end, saved, changed = found
                yield name, start + at, end - at, saved, changed
                done = max(cue.end(), start + end)

    def best(self, block: str, cue: int) -> tuple[str, int, int, float, list[str]] | None:
        """The notice round the place ``cue`` of a block, if one is confirmed."""
        ranked = []
        for name, words, size, knowing in self.known:
            part = block[max(0, cue - size) : cue + size].lower().encode("utf-8", "replace")
            plain = len(self.plain.compress(part))
            ranked.append((1 - len(knowing.compress(part)) / plain, size, name, words))
        for saved, size, name, words in sorted(ranked, reverse=True):
            if saved <= 0:
                return None
            spans = list(WORD.finditer(block))
            near = sum(m.end() <= cue for m in spans)
            spans = spans[max(0, near - len(words)) : near + len(words) + 1]
            match = SequenceMatcher(None, words, [spelt(m.group()) for m in spans], autojunk=False)
            same = [m for m in match.get_matching_blocks() if m.size]
            if not same:
                continue
            first, last = same[0].b, same[-1].b + same[-1].size
            held = [spelt(m.group()) for m in spans[first:last]]
            changed = []
            for kind, a, b, c, d in SequenceMatcher(None, words, held, autojunk=False).get_opcodes():
                if kind != "equal":
                    changed += words[a:b] + held[c:d]
            if len(changed) <= len(words) // 4 and LOOSE.issuperset(changed):
                return name, spans[first].start(), spans[last - 1].end(), saved, changed
        return None


FOUND = "doc_id string, start bigint, length bigint, licence string, wording string, saved double, changed array<string>"


def find_licences(docs: DataFrame, templates: dict[str, tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """One row per licence notice in the whole text of each row.

    ``start`` and ``length`` count characters, ``wording`` is the notice as it stands, ``saved`` the
    share of its bytes that knowing the template saves and ``changed`` the words in
    which they differ. Null and empty texts have no notices; repeated rows give theirs repeatedly.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = Scanner(templates)
        for batch in batches:
            out = [
                (doc_id, start, n, name, text[start : start + n], saved, changed)
                for doc_id, text in zip(batch.doc_id, batch.text)
                if text
                for name, start, n, saved, changed in scanner.scan(text)
            ]
            yield pd.DataFrame(out, columns=["doc_id", "start", "length", "licence", "wording", "saved", "changed"])

    # Ids travel as text: beside a null, pandas would round large ones.
    rows = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(scan, FOUND)
    return rows.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licences(read(spark, root, "documents"))
