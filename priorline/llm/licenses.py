"""Licence of every file: from its own text, or from the nearest directory above that states one.

Each line, sentence and block of a file is compared with licence templates by
the cosine of sparse TF-IDF vectors, with document frequencies counted over all
files. Sentences and blocks go on over line breaks and comment signs; a line
without words ends them. Versions and words that tell apart licences of one
family must agree. SPDX lines are read as they stand, whatever licence they
name. Other licences are found only if they are among the templates. A
passage can only reach the threshold if it holds one of a template's rarest
terms, so one search for those terms skips all other text without losing any.

Directories take the licence of the licence files in them. A file without a
statement of its own inherits from the nearest ancestor directory, found by
joining every directory's ancestors with the licensed ones.

Defined cases: a NULL or empty text states nothing; a NULL path inherits
nothing; of several statements in a file or directory the closest to its
template counts, then the first licence name; equal paths are treated alike;
an empty table gives no rows.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Statements, headers and openings of licence texts that files carry, by SPDX licence id.
TEMPLATES = {
    "0BSD": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the License.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ],
    "BSD-2-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, "
        "are permitted provided that the following conditions are met:"
    ],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted."],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies."
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions:",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License Version 2.0",
    ],
}
for _id, _title, _version, _date in (
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
    ("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
):
    _terms = f"is free software: you can redistribute it and/or modify it under the terms of the {_title}"
    TEMPLATES[_id] = [
        f"This work is licensed under the {_title}, version {_version}.",
        f"This program {_terms} as published by the Free Software Foundation, either version {_version} of the License, "
        "or (at your option) any later version.",
        f"This program {_terms} version {_version} as published by the Free Software Foundation.",
        f"{_title} Version {_version}, {_date}",
    ]
for _id, _title in (
    ("BY", "Attribution"), ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-SA", "Attribution-ShareAlike"),
):
    TEMPLATES[f"CC-{_id}-4.0"] = [
        f"Licensed under CC {_id} 4.0.",
        f"This work is licensed under a Creative Commons {_title} 4.0 International License.",
        f"Creative Commons {_title} 4.0 International Public License",
    ]
#: Words and versions in which a passage and its template must agree.
FAMILY = frozenset("affero lesser nc nd sa noncommercial noderivatives sharealike".split())
VERSION = re.compile(r"\b(?:version|v|by|nc|nd|sa|attribution|noncommercial|noderivatives|sharealike)[\W_]*(\d(?:\.\d)*)\b")
SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)*)", re.IGNORECASE)
#: The clause that the three-clause BSD licence has and the two-clause one lacks.
THIRD_CLAUSE = re.compile(r"endorse\W+or\W+promote\W+products")
BLANK = re.compile(r"\n(?:[^\w\n]*\n)+")
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)([-.][^/]*)?$"
WORD = re.compile(r"[^\W_]+")
SENTENCE = re.compile(r"\n|(?<=[.!?])\s")
SENTENCE_END = re.compile(r"(?<=[.!?])\s")


def _traits(text: str) -> tuple[set[str], set[str]]:
    return FAMILY.intersection(WORD.findall(text)), {v.removesuffix(".0") for v in VERSION.findall(text)}


def spdx_license(text: str) -> str | None:
    """The licence, or expression of several, in a text's first SPDX line; GNU ids without -only and -or-later."""
    found = SPDX.search(text)
    if not found:
        return None
    names = {name.lower(): name for name in TEMPLATES}
    plain = re.sub(r"(?i)(GPL-[\d.]+)(?:-only|-or-later|\+)", r"\1", found[1])
    return re.sub(r"[\w.+-]+", lambda m: names.get(m[0].lower(), m[0]), plain)


class Matcher:
    """Compares lines, sentences and blocks with templates."""

    def __init__(self, frequencies: dict[str, int], n_docs: int, threshold: float, templates=TEMPLATES):
        self.threshold = threshold
        self.unseen = math.log(n_docs + 1) + 1
        self.idf = {w: math.log((n_docs + 1) / (n + 1)) + 1 for w, n in frequencies.items()}
        self.templates = [(name, self.vector(text), _traits(text.lower())) for name in sorted(templates) for text in templates[name]]
        rare = set()
        for _, vector, _ in self.templates:
            left = 1.0
            for word, weight in sorted(vector.items(), key=lambda x: (-self.idf.get(x[0], self.unseen), x[0])):
                if left < threshold**2:
                    break
                rare.add(word)
                left -= weight**2
        self.rare = re.compile(rf"(?<![^\W_])(?:{'|'.join(sorted(rare))})(?![^\W_])")

    def vector(self, text: str) -> dict[str, float]:
        """Unit-length TF-IDF weights; words of no template weigh as the rarest do."""
        raw = {w: n * self.idf.get(w, self.unseen) for w, n in Counter(WORD.findall(text.lower())).items()}
        length = math.sqrt(sum(x * x for x in raw.values()))
        return {w: x / length for w, x in raw.items()}

    def best(self, text: str | None) -> tuple[str | None, float]:
        """The licence that a text states, and how close its statement is to the template."""
        found = (None, 0.0)
        lower = (text or "").lower()
        if "spdx-license-identifier" in lower and (stated := spdx_license(text)):
            return stated, 1.0
        last, block_end = -1, -1
        passages = set()
        for hit in self.rare.finditer(lower):
            if hit.start() >= block_end:
                blank = None
                for blank in BLANK.finditer(lower, max(block_end, 0), hit.start()):
                    pass
                block = blank.end() if blank else max(block_end, 0)
                blank = BLANK.search(lower, hit.end())
                block_end = blank.start() if blank else len(lower)
                passages.add((block, block_end))
            if hit.start() < last:
                continue
            begin = max((m + 1 for m in (lower.rfind(s, block, hit.start()) for s in ("\n", ". ", "! ", "? ")) if m >= 0), default=block)
            end = SENTENCE.search(lower, hit.end(), block_end)
            last = end.start() if end else block_end
            passages.add((begin, last))
            ends = (lower.rfind(s, block, hit.start()) for s in (". ", "! ", "? ", ".\n", "!\n", "?\n"))
            begin = max((m + 1 for m in ends if m >= 0), default=block)
            end = SENTENCE_END.search(lower, hit.end(), block_end)
            passages.add((begin, end.start() if end else block_end))
        for begin, end in sorted(passages):
            passage = self.vector(lower[begin:end])
            family, versions = None, None
            for name, template, (own_family, own_versions) in self.templates:
                cosine = sum(x * passage.get(w, 0.0) for w, x in template.items())
                if cosine >= self.threshold and cosine > found[1] + 1e-12:
                    if family is None:
                        family, versions = _traits(lower[begin:end])
                    if family == own_family and (not versions or not own_versions or versions & own_versions):
                        found = name, cosine
        if found[0] == "BSD-2-Clause" and THIRD_CLAUSE.search(lower):
            found = "BSD-3-Clause", found[1]
        return found


def fit_matcher(files: DataFrame, threshold: float = 0.75) -> Matcher:
    """Count in how many files each template word occurs."""
    words = sorted({w for texts in TEMPLATES.values() for t in texts for w in WORD.findall(t.lower())})
    listed = ", ".join(f"'{w}'" for w in words)
    found = files.selectExpr(rf"explode(array_intersect(split(lower(text), '[^\\p{{L}}\\p{{N}}]+'), array({listed}))) AS word")
    return Matcher({r["word"]: r["count"] for r in found.groupBy("word").count().collect()}, files.count(), threshold)


def scan_licenses(files: DataFrame, matcher: Matcher) -> DataFrame:
    """Per file: doc_id, path, license, score, and origin, the directory or ``own text`` that it comes from."""
    shared = files.sparkSession.sparkContext.broadcast(matcher)

    @F.pandas_udf("license string, score double")
    def stated(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.best(t) for t in texts], columns=["license", "score"])

    own = (
        files.select("doc_id", "path", stated("text").alias("s"))
        .select("doc_id", "path", "s.*", F.expr(r"regexp_replace(path, '/?[^/]*$', '')").alias("directory"))
        .checkpoint()
    )
    licensed = (
        own.where(F.col("license").isNotNull() & F.col("path").rlike(LICENSE_FILE))
        .groupBy(F.col("directory").alias("origin"))
        .agg(F.expr("min(struct(-score AS least, license))").alias("d"))
        .selectExpr("origin", "d.license AS given", "-d.least AS given_score")
    )
    above = F.expr("transform(sequence(0, size(split(directory, '/'))), n -> array_join(slice(split(directory, '/'), 1, n), '/'))")
    nearest = (
        own.where("license IS NULL AND directory IS NOT NULL")
        .select("directory")
        .distinct()
        .select("directory", F.explode(F.array_distinct(above)).alias("origin"))
        .join(licensed, "origin")
        .groupBy("directory")
        .agg(F.expr("max(struct(length(origin) AS depth, origin, given, given_score))").alias("n"))
        .select("directory", "n.origin", "n.given", "n.given_score")
        .checkpoint()
    )
    return own.join(nearest, "directory", "left").selectExpr(
        "doc_id",
        "path",
        "coalesce(license, given) AS license",
        "if(license IS NULL, coalesce(given_score, 0D), score) AS score",
        "if(license IS NULL, origin, 'own text') AS origin",
    )
