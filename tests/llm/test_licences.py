"""Licences by the order of their sentences, on made-up texts."""

from starforge.llm import licences


def test_rules_need_their_sentences_in_order(spark):
    grant, source, binary = (licences.SENTENCES[f"bsd-{x}"].capitalize() for x in ("grant", "source", "binary"))
    texts = {
        1: "Intro text.\nReleased under the MIT License.\nMore.",
        2: f"{grant}:\n1. {source}.\nSomething else.\n2. {binary}.",
        3: f"{source}. {binary}. {grant}.",
        4: "Licensed under the Apache License, Version 2.0. Licensed under CC BY-NC 4.0.",
        5: None,
        6: "The MIT License is released under protest.",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.id: r.licences for r in licences.find_licences(docs).collect()}
    assert got == {1: ["MIT"], 2: ["BSD-2-Clause"], 3: [], 4: ["Apache-2.0", "CC-BY-NC-4.0"], 5: [], 6: []}
    assert licences.find_licences(docs.limit(0)).count() == 0


# The licences' own notices, in the lines they are published in.
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
CC = """This work is licensed under a Creative Commons
Attribution-NonCommercial 4.0 International License."""


def test_notices_in_their_original_wording(spark):
    notices = {"GPL-3.0": GPL, "MIT": MIT, "Apache-2.0": APACHE, "BSD-2-Clause": BSD, "CC-BY-NC-4.0": CC}
    comment = {name: "\n".join(f" * {line}".rstrip() for line in text.split("\n")) for name, text in notices.items()}
    docs = spark.createDataFrame([*notices.items(), *comment.items()], "doc_id string, text string")
    assert all(r.licences == [r.id] for r in licences.find_licences(docs).collect())


def test_sentences_end_at_blank_lines_and_around_known_lines(spark):
    short = {"MIT": "Released under the MIT License", "Apache-2.0": "Licensed under the Apache License, Version 2.0", "GPL-3.0": "This work is licensed under the GNU General Public License, version 3", "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0"}
    rows = [(name, text.format(line)) for name, line in short.items() for text in ("Intro\n{}\nMore text", "By us. {}\n\nMore text", "{}\r\n\r\nMore")]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    assert all(r.licences == [r.id] for r in licences.find_licences(docs).collect())


def test_every_licence_is_found_by_each_of_its_wordings_and_no_other(spark):
    rows = [(f"{licence}|{name}", f"Notes.\nThis tool is distributed under the terms of the {name.upper()}.\nMore.") for licence, names in licences.NAMES.items() for name in names]
    for licence, rules in licences.RULES.items():
        rows += [(f"{licence}|text {i}", ". ".join(licences.SENTENCES[s] for s in rule if s[0] != "!") + ".") for i, rule in enumerate(rules)]
    got = licences.find_licences(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert len(licences.NAMES) >= 40 and len(got) == len(rows)
    assert {r.id: r.licences for r in got if r.licences != [r.id.split("|")[0]]} == {}


def test_families_denials_and_odd_rows(spark):
    endorsement = "3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote products derived from\n   this software without specific prior written permission."
    texts = [
        (f"{BSD}\n\n{endorsement}", ["BSD-3-Clause"]),
        (f"{BSD}\n\n{endorsement}\n\n{BSD}", ["BSD-2-Clause", "BSD-3-Clause"]),
        (GPL.replace("General", "Lesser General", 1), ["LGPL-3.0"]),
        (GPL.replace("version 3", "version 2"), ["GPL-2.0"]),
        ("This file is no longer released under the MIT License.", []),
        ("It was not licensed under the MIT Licence. It is licensed under the ISC Licence.", ["ISC"]),
        ("Licensed under the GNU GPL v3 or later.", ["GPL-3.0"]),
        ("Licensed under the Mozilla Public License, version 2.0 only.", ["MPL-2.0"]),
        ("Released under the MIT License.\n" * 30_000, ["MIT"]),
        (f"{BSD}\n" * 3_000, ["BSD-2-Clause"]),
        ("", []),
        (None, []),
    ]
    rows = [(1, text, "own", ["own"]) for text, _ in texts]  # one id for all, and names that the result has too
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, licences array<string>").coalesce(1)
    assert [r.licences for r in licences.find_licences(docs).collect()] == [found for _, found in texts]
