"""Licences named or contained in texts."""

from __future__ import annotations

from omspark.llm.licences import RULES, SENTENCES, find_licences

BSD = """Copyright (c) 2020, Somebody

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

"""
SOURCE = """1. Redistributions of source code must retain the above copyright notice,
   this list of conditions and the following disclaimer.
"""
BINARY = """2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

GNU = """This {} is free software{} you can redistribute it and/or modify
it under the terms of the GNU {} General Public License as published by
the Free Software Foundation{} {}
"""
LATER = "either version {} of the License, or\n(at your option) any later version."

CASES = [
    (GNU.format("program", ":", "", ",", LATER.format(3)), ["GPL-3.0-or-later"]),
    (GNU.format("program", ";", "", ";", LATER.format(2)), ["GPL-2.0-or-later"]),
    (GNU.format("program", ";", "", ";", "version 2 of the License."), ["GPL-2.0-only"]),
    (GNU.format("library", ";", "Lesser", ";", LATER.format(2.1)), ["LGPL-2.1-or-later"]),
    (GNU.format("program", ":", "Lesser", ",", LATER.format(3)), ["LGPL-3.0-or-later"]),
    (GNU.format("program", ":", "Affero", ",", LATER.format(3)), ["AGPL-3.0-or-later"]),
    ("GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\n" + GNU.format("program", ":", "", ",", LATER.format(3)), ["GPL-3.0-only"]),
    ("Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n", ["CC0-1.0"]),
    ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
    (
        "Permission is granted to anyone to use this software for any purpose,\nincluding commercial applications, and to alter it "
        "and redistribute it\nfreely, subject to the following restrictions:",
        ["Zlib"],
    ),
    (
        "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0\n"
        "which is available at https://www.eclipse.org/legal/epl-2.0/\n\n",
        ["EPL-2.0"],
    ),
    ("/* SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) OR mit */\nint x;", ["GPL-2.0-or-later", "MIT"]),
    ("# SPDX-License-Identifier: BSL-1.0\n", ["BSL-1.0"]),
    ("Licensed under CC BY-NC 4.0.\nText follows", ["CC-BY-NC-4.0"]),
    ("Some words\nReleased under the MIT License.\nLicensed under the Apache License, Version 2.0.", ["Apache-2.0", "MIT"]),
    ("released under the MIT license\nReleased under the MIT License", ["MIT"]),
    ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0-only"]),
    (BSD + SOURCE + BINARY + NAMES, ["BSD-3-Clause"]),
    (BSD + SOURCE + BINARY, ["BSD-2-Clause"]),
    (BSD + BINARY, []),
    (BSD + SOURCE + BINARY + NAMES.replace("the copyright holder", "Example Corp."), ["BSD-3-Clause"]),
    (BSD + SOURCE + BINARY + NAMES.replace("the copyright holder", "the\n * University of Somewhere"), ["BSD-3-Clause"]),
    (BSD + SOURCE + BINARY + NAMES.replace("its contributors", "any contributors"), ["BSD-3-Clause"]),
    (
        "# Licensed to Example (E) under one or more contributor license agreements.  See the NOTICE file\n# distributed with "
        "this work.  Example licenses this file\n# to You under the Apache License, Version 2.0 (the \"License\"); you may not\n"
        "# use this file except in compliance with the License.  You may obtain a copy of the License at\n",
        ["Apache-2.0"],
    ),
    ("Neither the name of the river " + "nor the hill " * 9000 + "has a license.", None),
    ("Prose about a license and its warranty. Nothing is Released under the MIT License here.", None),
    ("", None),
    (None, None),
    ("word. " * 30_000 + "Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
]


#: The usual notice in a file, and the beginning of the full text where that differs.
NOTICES = {
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.',
        "                                 Apache License\n                           Version 2.0, January 2004\n                        http://www.apache.org/licenses/\n\n   TERMS AND CONDITIONS",
        'Apache License\nVersion 2.0, January 2004\n\nTERMS\n\n   Licensed under the Apache License, Version 2.0 (the "License");\n',
    ],
    "MIT": [
        "Released under the MIT License.",
        'MIT License\n\nCopyright (c) 2020 Somebody\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software and '
        'associated documentation files (the "Software"), to deal\nin the Software without restriction, including without limitation the rights\nto use, copy, '
        "modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and to permit persons to whom the Software is\nfurnished to do so, "
        "subject to the following conditions:\n\nThe above copyright notice and this permission notice shall be included in all\ncopies or substantial portions "
        "of the Software.\n",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,\n"
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "MPL-2.0": [
        "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this",
        "Mozilla Public License Version 2.0\n==================================\n\n1. Definitions",
    ],
    "EPL-2.0": ["Eclipse Public License - v 2.0\n\n    THE ACCOMPANYING PROGRAM IS PROVIDED"],
    "EPL-1.0": ["Eclipse Public License - v 1.0\n\nTHE ACCOMPANYING PROGRAM IS PROVIDED"],
    "GPL-2.0-only": ["                    GNU GENERAL PUBLIC LICENSE\n                       Version 2, June 1991\n\n Copyright"],
    "GPL-3.0-only": ["                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright"],
    "LGPL-2.1-only": ["                  GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 2.1, February 1999\n\n Copyright"],
    "LGPL-3.0-only": ["                   GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright"],
    "AGPL-3.0-only": ["                    GNU AFFERO GENERAL PUBLIC LICENSE\n                       Version 3, 19 November 2007\n\n Copyright"],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License.", "Creative Commons Attribution 4.0 International Public License\n\nBy exercising"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "Creative Commons Attribution-ShareAlike 4.0 International Public License\n\nBy exercising"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "Creative Commons Attribution-NonCommercial 4.0 International Public License\n\nBy exercising"],
}


def test_usual_notices_and_full_texts(spark):
    rows = [(name, k, text) for name, texts in NOTICES.items() for k, text in enumerate(texts)]
    docs = spark.createDataFrame([(f"{name} {k}", text) for name, k, text in rows], "doc_id string, text string")
    got = {r["doc_id"]: r["licences"] for r in find_licences(docs).collect()}
    assert got == {f"{name} {k}": [name] for name, k, _ in rows}
    assert {name for name, _ in RULES} <= set(NOTICES) | {name for _, names in CASES for name in names or []}


def test_cases(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, (t, _) in enumerate(CASES)], "doc_id long, text string, sentences string")
    got = {r["doc_id"]: r["licences"] for r in find_licences(docs).collect()}
    assert got == {i: names for i, (_, names) in enumerate(CASES) if names is not None}
    assert find_licences(docs.limit(0)).collect() == []


def test_rules_name_known_sentences():
    assert {s for _, rule in RULES for s in rule} <= set(SENTENCES.values())


def test_no_python_and_no_shuffle(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = find_licences(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
