"""Licences that texts state, recognised by their sentences.

Sentences are brought to one form and looked up among known ones; a licence is
found where the sentences of its rule follow each other in order, with any
others between them but the rule's first. All of it is built-in expressions over one row.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names by which notices such as "released under the MIT License" call each licence. All names and sentences here are
# in normal form: lower case, single spaces for all but letters and digits, and no "version" before a number.
NAMES = {
    "0BSD": ["bsd zero clause license", "zero clause bsd license", "0bsd license"],
    "AFL-3.0": ["academic free license 3 0"],
    "AGPL-3.0": ["gnu affero general public license 3", "gnu affero general public license 3 0", "gnu agpl 3", "agpl 3 0"],
    "Apache-1.1": ["apache software license 1 1", "apache license 1 1"],
    "Apache-2.0": ["apache license 2 0", "apache 2 0 license", "apache software license 2 0"],
    "Artistic-1.0": ["artistic license 1 0"],
    "Artistic-2.0": ["artistic license 2 0"],
    "BSD-2-Clause": ["bsd 2 clause license", "2 clause bsd license", "simplified bsd license"],
    "BSD-3-Clause": ["bsd 3 clause license", "3 clause bsd license", "new bsd license", "modified bsd license"],
    "BSD-4-Clause": ["bsd 4 clause license", "4 clause bsd license", "original bsd license"],
    "BSL-1.0": ["boost software license 1 0"],
    "CC0-1.0": ["cc0 1 0", "cc0 1 0 universal license", "creative commons zero 1 0 universal license"],
    "CDDL-1.0": ["common development and distribution license 1 0"],
    "CDDL-1.1": ["common development and distribution license 1 1"],
    "CPL-1.0": ["common public license 1 0"],
    "EPL-1.0": ["eclipse public license 1 0"],
    "EPL-2.0": ["eclipse public license 2 0"],
    "EUPL-1.1": ["european union public license 1 1", "eupl 1 1"],
    "EUPL-1.2": ["european union public license 1 2", "eupl 1 2"],
    "GFDL-1.2": ["gnu free documentation license 1 2"],
    "GFDL-1.3": ["gnu free documentation license 1 3"],
    "GPL-2.0": ["gnu general public license 2", "gnu general public license 2 0", "gnu gpl 2", "gpl 2 0"],
    "GPL-3.0": ["gnu general public license 3", "gnu general public license 3 0", "gnu gpl 3", "gpl 3 0"],
    "ISC": ["isc license"],
    "LGPL-2.1": ["gnu lesser general public license 2 1", "gnu lgpl 2 1", "lgpl 2 1"],
    "LGPL-3.0": ["gnu lesser general public license 3", "gnu lesser general public license 3 0", "gnu lgpl 3", "lgpl 3 0"],
    "MIT": ["mit license"],
    "MIT-0": ["mit no attribution license", "mit 0 license"],
    "MPL-1.1": ["mozilla public license 1 1"],
    "MPL-2.0": ["mozilla public license 2 0"],
    "MS-PL": ["microsoft public license"],
    "MS-RL": ["microsoft reciprocal license"],
    "NCSA": ["university of illinois ncsa open source license"],
    "ODC-By-1.0": ["open data commons attribution license 1 0"],
    "ODbL-1.0": ["open database license 1 0", "open data commons open database license 1 0"],
    "OFL-1.1": ["sil open font license 1 1"],
    "OSL-3.0": ["open software license 3 0"],
    "PHP-3.01": ["php license 3 01"],
    "PostgreSQL": ["postgresql license"],
    "Python-2.0": ["python software foundation license 2"],
    "Unlicense": ["unlicense"],
    "Zlib": ["zlib license"],
} | {
    f"CC-{code}-{number}.0": [f"cc {code.lower().replace('-', ' ')} {number} 0", f"creative commons {words} {number} 0 {scope} license"]
    for code, words in {
        "BY": "attribution",
        "BY-SA": "attribution sharealike",
        "BY-ND": "attribution noderivatives",
        "BY-NC": "attribution noncommercial",
        "BY-NC-SA": "attribution noncommercial sharealike",
        "BY-NC-ND": "attribution noncommercial noderivatives",
    }.items()
    for number, scope in ((3, "unported"), (4, "international"))
}
_GRANT = "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal {} the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so"
_ANY_USE = "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"
_GNU = {"gpl": "general", "lgpl": "lesser general", "agpl": "affero general"}
# Sentences of the licences' own texts and headers; a colon or semicolon ends one, too.
SENTENCES = {
    "mit-grant": _GRANT.format("in") + " subject to the following conditions",
    "mit-condition": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "mit-0-grant": _GRANT.format("in"),
    "ncsa-grant": _GRANT.format("with") + " subject to the following conditions",
    "isc-grant": _ANY_USE + " provided that the above copyright notice and this permission notice appear in all copies",
    "0bsd-grant": _ANY_USE,
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions",
    "zlib-origin": "the origin of this software must not be misrepresented",
    "boost-grant": "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license the software to use reproduce display distribute execute and transmit the software and to prepare derivative works of the software and to permit third parties to whom the software is furnished to do so all subject to the following",
    "postgresql-grant": "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted provided that the above copyright notice and this paragraph and the following two paragraphs appear in all copies",
    "unlicense-domain": "this is free and unencumbered software released into the public domain",
    "mpl-1.1-header": "the contents of this file are subject to the mozilla public license 1 1 the license",
    "mpl-2.0-header": "this source code form is subject to the terms of the mozilla public license v",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display the following acknowledgement",
    "bsd-endorsement": "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "apache-1.1-credit": "the end user documentation included with the redistribution if any must include the following acknowledgment",
} | {
    f"{family}-{number}-terms": f"you can redistribute it and or modify it under the terms of the gnu {words} public license as published by the free software foundation either {number.replace('.', ' ')} of the license or at your option any later version"
    for family, words in _GNU.items()
    for number in ("2", "2.1", "3")
}
# Each licence with the sequences of sentences that state it. One after "!" must not stand at that place.
RULES = {
    "MIT": [["mit-grant", "mit-condition"]],
    "MIT-0": [["mit-0-grant"]],
    "NCSA": [["ncsa-grant"]],
    "ISC": [["isc-grant"]],
    "0BSD": [["0bsd-grant"]],
    "Zlib": [["zlib-grant", "zlib-origin"]],
    "BSL-1.0": [["boost-grant"]],
    "PostgreSQL": [["postgresql-grant"]],
    "Unlicense": [["unlicense-domain"]],
    "MPL-1.1": [["mpl-1.1-header"]],
    "MPL-2.0": [["mpl-2.0-header"]],
    "BSD-2-Clause": [["bsd-grant", "bsd-source", "bsd-binary", "!bsd-advertising", "!bsd-endorsement", "!apache-1.1-credit"]],
    "BSD-3-Clause": [["bsd-grant", "bsd-source", "bsd-binary", "!bsd-advertising", "!apache-1.1-credit", "bsd-endorsement"]],
    "BSD-4-Clause": [["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorsement"]],
    "Apache-1.1": [["bsd-grant", "bsd-source", "bsd-binary", "apache-1.1-credit"]],
    "GPL-2.0": [["gpl-2-terms"]],
    "GPL-3.0": [["gpl-3-terms"]],
    "LGPL-2.1": [["lgpl-2.1-terms"]],
    "LGPL-3.0": [["lgpl-3-terms"]],
    "AGPL-3.0": [["agpl-3-terms"]],
}

_OPENING = r"(?:released|licensed|distributed|published|available|provided) under (?:(?:the|an?) )?(?:terms of (?:(?:the|an?) )?)?"
_NUMBER = r"(?:version |v ?)"
# What may follow a licence's name in a notice.
_ENDING = r"(?: the license| only| or (?:at your option )?(?:any )?later(?: versions?)?| which (?:is available at|accompanies) .*)+$"
_DENIED = r"(?:^| )(?:not|never|no longer|neither|nor|cannot|isn t|aren t|wasn t|weren t|formerly|previously)(?: \S+){0,3} licensed under (?!.*licensed under )"


def _line_of(sentence: str) -> str:
    """A pattern for a line that consists of a sentence in normal form."""
    numbered = re.sub(r"(?<=[a-z] )(?=\d)", lambda _: f"{_NUMBER}?", sentence)
    return numbered.replace(" ", r"(?:[^\p{L}\p{N}\n]+)")


def sentences_of(text: Column, names: Mapping[str, Sequence[str]] = NAMES) -> Column:
    """A text's sentences in their normal form.

    They end with a mark before a space, with a line without letters or digits,
    and around a line that is a whole notice by one of the ``names``.
    """
    lower = F.replace(F.lower(F.coalesce(text, F.lit(""))), F.lit("licence"), F.lit("license"))
    if names:
        known = "|".join(_line_of(name) for wordings in names.values() for name in wordings)
        notice = rf"(?:this [a-z]+ is )?{_OPENING}".replace(" ", r"(?:[^\p{L}\p{N}\n]+)")
        lower = F.regexp_replace(lower, rf"(?m)^[^\p{{L}}\p{{N}}\n]*+{notice}(?:{known})[^\p{{L}}\p{{N}}\n]*$", "\u0001$0\u0001")
    joined = F.regexp_replace(lower, r"[.!?:;](?=\s|$)|\n[^\p{L}\p{N}\n]*+(?=\n)", "\u0001")
    return F.transform(F.split(joined, "\u0001"), lambda s: F.trim(F.regexp_replace(s, r"[^\p{L}\p{N}]+", " ")))


def _sequence(rule: Sequence[str]) -> str:
    """A pattern for identifiers, each between two spaces, that follow a rule before its first one comes again.

    No gap is tried twice, so the time grows with the number of identifiers only.
    """
    place = lambda name: f" {re.escape(name.lstrip('!'))} "
    pattern, barred = place(rule[0]), [place(rule[0])]
    for name in rule[1:]:
        if name.startswith("!"):
            barred.append(place(name))
        else:
            pattern += f"(?>(?:(?!{'|'.join(barred)}).)*?{place(name)})"
            del barred[1:]
    return pattern + (f"(?!(?:(?!{barred[0]}).)*?(?:{'|'.join(barred[1:])}))" if barred[1:] else "")


def find_licences(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    names: Mapping[str, Sequence[str]] = NAMES,
    sentences: Mapping[str, str] = SENTENCES,
    rules: Mapping[str, Sequence[Sequence[str]]] = RULES,
) -> DataFrame:
    """``(id, sentences, licences)`` per row: the known sentences in order, and the licences that they state.

    A notice by one of a licence's ``names`` is the known sentence
    ``under-<name>`` and states the licence alone, unless it is denied, as in
    "no longer released under". A known sentence also counts at the end of a
    longer one, as after a heading without a full stop. NULL and empty texts
    state nothing. Each row gives one row, also where ids or rows repeat.
    """
    notices = {f"under-{name.replace(' ', '-')}": licence for licence, wordings in names.items() for name in wordings}
    # Longer sentences first, so that none is taken for another that it ends with.
    ordered = sorted(sentences.items(), key=lambda item: -len(item[1]))

    def plain(sentence: Column) -> Column:
        numbered = F.regexp_replace(sentence, rf"\b{_NUMBER}(?=\d)", "")
        return F.regexp_replace(numbered, rf"\b{_OPENING}", "licensed under ")

    def known(sentence: Column) -> Column:
        name = F.regexp_replace(F.substring_index(sentence, "licensed under ", -1), _ENDING, "")
        notice = F.concat(F.lit("under-"), F.replace(name, F.lit(" "), F.lit("-")))
        stated = sentence.contains("licensed under ") & notice.isin(*notices) & ~sentence.rlike(_DENIED)
        return F.coalesce(F.when(stated, notice), *(F.when(F.concat(F.lit(" "), sentence).endswith(f" {text}"), F.lit(name)) for name, text in ordered))

    # Only sentences that hold a notice's opening or end in a known sentence's last word can be known.
    last_words = "|".join(sorted({text.split()[-1] for text in sentences.values()} | {"license"}))
    likely = F.filter(sentences_of(F.col("text"), names), lambda s: s.contains(" under ") | s.rlike(rf"\b(?:{last_words})$"))
    found = F.filter(F.transform(F.transform(likely, plain), known), lambda name: name.isNotNull())
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).select("id", found.alias("sentences"))
    line = F.concat(F.lit(" "), F.array_join("sentences", "  "), F.lit(" "))
    stated = []
    for licence in sorted({*names, *rules}):
        by_name = F.arrays_overlap("sentences", F.array(*(F.lit(n) for n, of in notices.items() if of == licence))) if licence in names else F.lit(False)
        by_text = line.rlike("|".join(map(_sequence, rules[licence]))) if licence in rules else F.lit(False)
        stated.append(F.when(by_name | by_text, F.lit(licence)))
    licences = F.when(F.size("sentences") > 0, F.filter(F.array(*stated), lambda name: name.isNotNull())).otherwise(F.array().cast("array<string>"))
    return rows.select("id", "sentences", licences.alias("licences"))
