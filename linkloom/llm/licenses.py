"""Recognise licences by their sentences.

A text is cut into sentences, and each normalised sentence is looked up among the
known sentences of licences.  The identifiers found, in the order of the text, are
then matched against rules: a licence applies where its sentences follow each
other.  Sentences that are not known may stand between them.  Short notices are
known by how they begin and by the names of licences that follow.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names under which short notices refer to a licence, by SPDX identifier.  The identifier itself is one too.
# "The" before a name and "License" after it may be left out.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache Software License 2.0"),
    "MIT": ("Expat",),
    "ISC": (),
    "Zlib": (),
    "Unlicense": (),
    "0BSD": ("Zero-Clause BSD",),
    "BSD-2-Clause": ("Simplified BSD",),
    "BSD-3-Clause": ("New BSD", "Modified BSD"),
    "BSL-1.0": ("Boost Software License 1.0", "Boost Software License, Version 1.0"),
    "GPL-2.0-only": ("GPL-2.0", "GPLv2", "GNU GPL v2", "GNU GPLv2", "GNU General Public License, version 2", "GNU General Public License v2.0"),
    "GPL-2.0-or-later": ("GPLv2+", "GNU General Public License, version 2 or later", "GNU General Public License, version 2 or (at your option) any later version"),
    "GPL-3.0-only": ("GPL-3.0", "GPLv3", "GNU GPL v3", "GNU GPLv3", "GNU General Public License, version 3", "GNU General Public License v3.0"),
    "GPL-3.0-or-later": ("GPLv3+", "GNU General Public License, version 3 or later", "GNU General Public License, version 3 or (at your option) any later version"),
    "LGPL-2.1-only": ("LGPL-2.1", "LGPLv2.1", "GNU Lesser General Public License, version 2.1"),
    "LGPL-2.1-or-later": ("LGPLv2.1+", "GNU Lesser General Public License, version 2.1 or later"),
    "LGPL-3.0-only": ("LGPL-3.0", "LGPLv3", "GNU LGPL v3", "GNU Lesser General Public License, version 3"),
    "LGPL-3.0-or-later": ("LGPLv3+", "GNU Lesser General Public License, version 3 or later"),
    "AGPL-3.0-only": ("AGPL-3.0", "AGPLv3", "GNU AGPL v3", "GNU Affero General Public License, version 3"),
    "AGPL-3.0-or-later": ("AGPLv3+", "GNU Affero General Public License, version 3 or later"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
    "EPL-2.0": ("Eclipse Public License, version 2.0", "Eclipse Public License 2.0"),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal", "CC0 1.0 Universal Public Domain Dedication"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0", "Creative Commons Attribution 4.0 International"),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
    "CC-BY-ND-4.0": ("Creative Commons Attribution-NoDerivatives 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International"),
}
# Sentences of longer notices and of whole licences.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-terms": "you may not use this file except in compliance with the License.",
    "gpl-2-later": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "gpl-3-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-2": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.",
    "gpl-2-version": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; version 2 of the License.",
    "gpl-3-version": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, version 3 of the License.",
    "lgpl-2.1-later": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "lgpl-3-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "agpl-3-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    # The abbreviation before the number ends the sentence.
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    # Titles of whole licences.
    "apache-2-title": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "gpl-2-title": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "gpl-3-title": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "lgpl-3-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "agpl-3-title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "mpl-2-title": "Mozilla Public License Version 2.0",
}
# Sentences that follow each other in a text under the licence.
RULES = (
    ("MIT", ("mit-grant", "mit-notice")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("apache-grant", "apache-terms")),
    ("Apache-2.0", ("apache-2-title",)),
    ("GPL-2.0-only", ("gpl-2",)),
    ("GPL-2.0-only", ("gpl-2-version",)),
    ("GPL-2.0-only", ("gpl-2-title",)),
    ("GPL-2.0-or-later", ("gpl-2-later",)),
    ("GPL-3.0-only", ("gpl-3-version",)),
    ("GPL-3.0-only", ("gpl-3-title",)),
    ("GPL-3.0-or-later", ("gpl-3-later",)),
    ("LGPL-2.1-or-later", ("lgpl-2.1-later",)),
    ("LGPL-3.0-only", ("lgpl-3-title",)),
    ("LGPL-3.0-or-later", ("lgpl-3-later",)),
    ("AGPL-3.0-only", ("agpl-3-title",)),
    ("AGPL-3.0-or-later", ("agpl-3-later",)),
    # The whole text of a licence ends with a notice to copy, which declares nothing.
    ("GPL-2.0-only", ("gpl-2-title", "gpl-2-later")),
    ("GPL-3.0-only", ("gpl-3-title", "gpl-3-later")),
    ("AGPL-3.0-only", ("agpl-3-title", "agpl-3-later")),
    ("MPL-2.0", ("mpl-2-title", "mpl-2")),
    ("MPL-2.0", ("mpl-2-title",)),
    ("MPL-2.0", ("mpl-2",)),
    ("ISC", ("isc-grant",)),
    ("Unlicense", ("unlicense",)),
    ("Zlib", ("zlib-grant",)),
    *((licence, (f"notice-{licence}",)) for licence in NAMES),
)
MENTIONS = "(?i)licen[cs]|copyright|permi(?:t|ssion)|redistribut|(?:released|distributed|available) under|public domain"
"""Every known sentence contains one of these, so other texts need not be cut up."""

_BREAK = r"(?<=[.!?])\s+|(?<=[:;])\s*\n|\n\s*\n"

_COMMENT_MARKS = r"(?m)^[ \t]*(?:#+|//+!?|/\*+|\*+/?|--+|;+|%+|<!--+)(?=\s|$)|[ \t]*(?:\*/|--+>)[ \t]*$"
_COPYRIGHT_LINE = r"(?im)^[ \t]*(?:copyright\b[^\n]*(?:\(c\)|©|\b[0-9]{4}\b)|\(c\)[ \t]|©)[^\n]*$"


def normalised(sentence: str) -> str:
    """Lower case with one space for every run of characters other than letters and digits; ``2.0+`` is 2.0 or later."""
    return re.sub("[^a-z0-9]+", " ", re.sub(r"([0-9])\+", r"\1 or later", sentence.lower())).strip()


def _normalised(sentence: Column) -> Column:
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(sentence), r"([0-9])\+", "$1 or later"), "[^a-z0-9]+", " "))


def known_sentences() -> dict[str, str]:
    """Identifier by normalised sentence."""
    return {normalised(text): name for name, text in SENTENCES.items()}


def known_names() -> dict[str, str]:
    """SPDX identifier by normalised name."""
    return {normalised(name): licence for licence, names in NAMES.items() for name in (licence, *names)}


def _any_of(texts: Iterable[str]) -> str:
    """A pattern for the longest of the texts that fits."""
    return f"(?:{'|'.join(re.escape(text) for text in sorted(texts, key=len, reverse=True))})"


_NAME = rf"\b{_any_of(known_names())}\b"
_ONE = f"(?:the |an? )?{_NAME}(?: licen[cs]es?)?"
_NOTICE = (
    r"(?<!not )\b(?:(?:licensed|released|distributed|available) under(?: the terms of)?(?: either| both)?(?: of)?|spdx license identifier)"
    rf" {_ONE}(?:(?: and or| and| or)? {_ONE})*(?= (?:and|at your option|but|copyright|for|see|the license|while|with|you)\b|$)"
)
"""In a normalised sentence, an opening and the names of one or more licences."""


def _lookup(entries: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for pair in entries.items() for x in pair])


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, licenses, sentences`` of every row.

    ``licenses`` lists the SPDX identifiers of the rules that fit, sorted.  Rules are
    matched from the first sentence on, the longest first, and each sentence counts
    for one rule.  ``sentences`` holds the identifiers of the known sentences in the
    order of the text.  Both are empty for null texts and texts without a licence;
    repeated rows give repeated results.

    A sentence may run over several lines, in a comment too, or stand on a line of
    its own after unfinished text.  A short notice (``released under ...``) may be part of
    a longer sentence and, like an ``SPDX-License-Identifier`` line, name several licences.
    """
    sentence_ids, licence_ids = _lookup(known_sentences()), _lookup(known_names())
    rule_ids = _lookup({" ".join(sentences): licence for licence, sentences in RULES})
    text = F.col(text_column)
    # Empty comment lines and copyright lines end a sentence.
    plain = F.regexp_replace(F.regexp_replace(text, _COMMENT_MARKS, ""), _COPYRIGHT_LINE, "\n$0\n\n")
    lines_of = lambda part: F.filter(F.transform(F.split(part, "\n"), _normalised), lambda line: line != "")
    parts = F.when(text.rlike(MENTIONS), F.transform(F.split(plain, _BREAK), lines_of))

    def notices(sentence: Column) -> Column:
        named = F.array_join(F.regexp_extract_all(sentence, F.lit(_NOTICE), F.lit(0)), " / ")
        return F.transform(
            F.regexp_extract_all(named, F.lit(_NAME), F.lit(0)), lambda name: F.concat(F.lit("notice-"), F.element_at(licence_ids, name))
        )

    def either(sentence: Column) -> Column:
        known = F.element_at(sentence_ids, sentence)
        return F.when(known.isNotNull(), F.array(known)).otherwise(notices(sentence))

    def sentences_of(lines: Column) -> Column:
        """A part is looked up whole, then by each of its lines, then for notices that run over lines."""
        whole = F.array_join(lines, " ")
        known = F.element_at(sentence_ids, whole)
        single = F.flatten(F.transform(lines, either))
        return F.when(known.isNotNull(), F.array(known)).when(F.size(single) > 0, single).otherwise(notices(whole))

    none = F.array().cast("array<string>")
    rows = docs.select(F.col(id_column).alias("doc_id"), parts.alias("parts"))
    rows = rows.select("doc_id", F.coalesce(F.flatten(F.transform("parts", sentences_of)), none).alias("sentences"))
    rule = f"(?<![^ ]){_any_of(' '.join(sentences) for _, sentences in RULES)}(?![^ ])"
    fitting = F.regexp_extract_all(F.array_join("sentences", " "), F.lit(rule), F.lit(0))
    licences = F.array_sort(F.array_distinct(F.transform(fitting, lambda found: F.element_at(rule_ids, found))))
    return rows.select("doc_id", licences.alias("licenses"), "sentences")
