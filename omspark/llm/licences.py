"""Recognise licences by their sentences.

Sentences are normalised and looked up among known licence sentences. The
identifiers found, in order, are matched against licence rules; a rule takes the
sentences it explains, so that a longer licence is not also reported as the
shorter one it contains. Lines with an SPDX identifier name licences by
themselves, also such as have no rule. All steps are column expressions on each row alone.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known sentences in normal form (lower case, letters and digits, single spaces) and their identifiers.
SENTENCES = {
    "licensed under the apache license version 2 0": "apache2",
    "licensed under the apache license version 2 0 the license": "apache2",
    "you may not use this file except in compliance with the license": "apache-comply",
    "you may obtain a copy of the license at": "apache-copy",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied": "apache-as-is",
    "see the license for the specific language governing permissions and limitations under the license": "apache-see",
    "released under the mit license": "mit",
    "licensed under the mit license": "mit",
    "this project is licensed under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-notice",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement": "mit-as-is",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-names",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "this work is licensed under the gnu general public license version 3": "gpl3",
    "licensed under the gnu general public license version 3": "gpl3",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version": "gpl3-later",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version": "gpl2-later",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl2",
    "licensed under cc by nc 4 0": "cc-by-nc4",
    "licensed under cc by 4 0": "cc-by4",
    "licensed under cc by sa 4 0": "cc-by-sa4",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by4",
    "this work is licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa4",
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc4",
}

_GRANT = "you can redistribute it and or modify it under the terms of the gnu {} as published by the free software foundation"
_LATER = "either version {} of the license or at your option any later version"
_ECLIPSE = "this program and the accompanying materials are made available under the terms of the eclipse public license "
_GNU = {"gpl": "general public license", "lgpl": "lesser general public license", "agpl": "affero general public license"}

#: Notices of the GNU licences break at colons and semicolons, so that their parts are looked up one by one.
for _short, _name in _GNU.items():
    SENTENCES[_GRANT.format(_name)] = f"{_short}-grant"
    for _version, _dated in {
        "gpl": {"2": "june 1991", "3": "29 june 2007"},
        "lgpl": {"2 1": "february 1999", "3": "29 june 2007"},
        "agpl": {"3": "19 november 2007"},
    }[_short].items():
        _key = _short + _version.replace(" ", ".")
        SENTENCES |= {
            f"{_GRANT.format(_name)} {_LATER.format(_version)}": f"{_key}-later",
            f"{_GRANT.format(_name)} version {_version}": _key,
            f"{_GRANT.format(_name)} version {_version} of the license": _key,
            _GRANT.format(f"{_name} version {_version}"): _key,
            f"gnu {_name} version {_version} {_dated}": f"{_key}-text",
        }
        for _of in ("version ", "v", ""):
            for _start in ("licensed under", "released under", "this project is licensed under", "this work is licensed under"):
                SENTENCES[f"{_start} the gnu {_name} {_of}{_version}"] = _key
                SENTENCES[f"{_start} the {_short} {_of}{_version}"] = _key
for _version in ("2", "2 1", "3"):
    SENTENCES[_LATER.format(_version)] = f"later{_version.replace(' ', '.')}"
    SENTENCES[f"version {_version} of the license"] = f"only{_version.replace(' ', '.')}"
SENTENCES |= {
    "this is free and unencumbered software released into the public domain": "unlicense",
    "released under the unlicense": "unlicense",
    "licensed under the unlicense": "unlicense",
    "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions": "zlib-grant",
    "released under the zlib license": "zlib",
    "licensed under the zlib license": "zlib",
    "cc0 1 0 universal": "cc0",
    "creative commons legal code cc0 1 0 universal": "cc0",
    "licensed under cc0 1 0": "cc0",
    "released under cc0 1 0": "cc0",
    "this work is licensed under cc0 1 0": "cc0",
    "this work is licensed under cc0 1 0 universal": "cc0",
    "to the extent possible under law the author s have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide": "cc0",
    "eclipse public license v 2 0": "epl2",
    "eclipse public license v 1 0": "epl1",
    "licensed under the eclipse public license 2 0": "epl2",
    "licensed under the eclipse public license version 2 0": "epl2",
    "licensed under the eclipse public license version 1 0": "epl1",
    _ECLIPSE + "2 0 which is available at https www eclipse org legal epl 2 0": "epl2",
    _ECLIPSE + "2 0 which is available at http www eclipse org legal epl 2 0": "epl2",
    _ECLIPSE + "v2 0 which accompanies this distribution and is available at https www eclipse org legal epl 2 0": "epl2",
    _ECLIPSE + "v1 0 which accompanies this distribution and is available at http www eclipse org legal epl v10 html": "epl1",
}

#: Titles of full licence texts.
SENTENCES |= {
    "apache license version 2 0 january 2004": "apache2-text",
    "apache license version 2 0 january 2004 http www apache org licenses": "apache2-text",
    "mozilla public license version 2 0": "mpl2",
    "eclipse public license version 2 0": "epl2",
    "eclipse public license version 1 0": "epl1",
    "creative commons attribution 4 0 international public license": "cc-by4",
    "creative commons attribution sharealike 4 0 international public license": "cc-by-sa4",
    "creative commons attribution noncommercial 4 0 international public license": "cc-by-nc4",
}

#: Wordings that name a holder, anyone's, and the same without one. A holder may end in a full stop, as in "Inc.".
_GAP = r"[^\p{L}\p{N}]+"
HOLDERS = (
    (
        rf"(?i)\bneither{_GAP}the{_GAP}names?{_GAP}of\b[^;]{{1,300}}?\bnor{_GAP}the{_GAP}names?{_GAP}of{_GAP}(?:(?:its|their|any|other|the){_GAP}){{0,2}}contributors?\b",
        "Neither the name of the copyright holder nor the names of its contributors",
    ),
    (
        rf"(?i)\blicenses{_GAP}this{_GAP}(?:file|work|software|code|project){_GAP}to{_GAP}you{_GAP}under\b",
        "gives a licence. Licensed under",
    ),
)

#: Licences and the sentences that show them, in order; earlier rules are tried first.
RULES = (
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("ISC", ("isc-grant",)),
    ("Apache-2.0", ("apache2-text", "apache2")),  # the text ends with a model notice
    ("Apache-2.0", ("apache2-text",)),
    ("Apache-2.0", ("apache2",)),
    ("MIT", ("mit",)),
    # A licence's own text ends with a model notice, which is no grant of later versions.
    ("AGPL-3.0-only", ("agpl3-text", "agpl3-later")),
    ("LGPL-2.1-only", ("lgpl2.1-text", "lgpl-grant", "later2.1")),
    ("GPL-3.0-only", ("gpl3-text", "gpl3-later")),
    ("GPL-2.0-only", ("gpl2-text", "gpl-grant", "later2")),
    ("GPL-3.0-or-later", ("gpl3-later",)),
    ("GPL-2.0-or-later", ("gpl2-later",)),
    ("GPL-3.0-or-later", ("gpl-grant", "later3")),
    ("GPL-2.0-or-later", ("gpl-grant", "later2")),
    ("GPL-3.0-only", ("gpl-grant", "only3")),
    ("GPL-2.0-only", ("gpl-grant", "only2")),
    ("GPL-3.0-only", ("gpl3",)),
    ("GPL-2.0-only", ("gpl2",)),
    ("GPL-3.0-only", ("gpl3-text",)),
    ("GPL-2.0-only", ("gpl2-text",)),
    ("LGPL-3.0-or-later", ("lgpl3-later",)),
    ("LGPL-2.1-or-later", ("lgpl2.1-later",)),
    ("LGPL-3.0-or-later", ("lgpl-grant", "later3")),
    ("LGPL-2.1-or-later", ("lgpl-grant", "later2.1")),
    ("LGPL-3.0-only", ("lgpl-grant", "only3")),
    ("LGPL-2.1-only", ("lgpl-grant", "only2.1")),
    ("LGPL-3.0-only", ("lgpl3",)),
    ("LGPL-2.1-only", ("lgpl2.1",)),
    ("LGPL-3.0-only", ("lgpl3-text",)),
    ("LGPL-2.1-only", ("lgpl2.1-text",)),
    ("AGPL-3.0-or-later", ("agpl3-later",)),
    ("AGPL-3.0-or-later", ("agpl-grant", "later3")),
    ("AGPL-3.0-only", ("agpl-grant", "only3")),
    ("AGPL-3.0-only", ("agpl3",)),
    ("AGPL-3.0-only", ("agpl3-text",)),
    ("Unlicense", ("unlicense",)),
    ("Zlib", ("zlib-grant",)),
    ("Zlib", ("zlib",)),
    ("CC0-1.0", ("cc0",)),
    ("EPL-2.0", ("epl2",)),
    ("EPL-1.0", ("epl1",)),
    ("MPL-2.0", ("mpl2",)),
    ("CC-BY-NC-4.0", ("cc-by-nc4",)),
    ("CC-BY-SA-4.0", ("cc-by-sa4",)),
    ("CC-BY-4.0", ("cc-by4",)),
)

#: Every known sentence holds one of these words.
_HINT = r"(?i)licen[sc]e|copyright|permi|redistribut|warrant|public domain|cc0|gpl"
#: An SPDX expression after its tag; exceptions after WITH belong to the licence before them.
_ID = r"[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?"
_SPDX = rf"SPDX-License-Identifier:[ \t]*(\(*{_ID}\)*(?: +(?:AND|OR|WITH) +\(*{_ID}\)*)*)"
#: Sentences end at a line's blank successor or at a stop or colon before white space, except in "v. 2.0".
_BREAK = r"(?<!\b[vV])[.;:!?]+(?=\s|$)|\n\s*\n"


def _identified(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in order.

    A sentence may run over lines, or be a line that ends without a stop, so
    both the sentences and the single lines within them are looked up.
    """
    known = F.create_map(*[F.lit(x) for x in chain.from_iterable(SENTENCES.items())])
    normal = lambda s: F.trim(F.regexp_replace(F.lower(s), "[^\\p{L}\\p{N}]+", " "))
    look_up = lambda s: F.try_element_at(known, normal(s))

    def of_sentence(sentence: Column) -> Column:
        whole = look_up(sentence)
        lines = F.transform(F.split(sentence, "\n"), look_up)
        return F.when(whole.isNotNull(), F.array(whole)).otherwise(lines)

    for pattern, plain in HOLDERS:
        text = F.regexp_replace(text, pattern, plain)
    hinted = F.filter(F.split(text, _BREAK), lambda s: s.rlike(_HINT))
    return F.filter(F.flatten(F.transform(hinted, of_sentence)), lambda i: i.isNotNull())


def _spdx(text: Column) -> Column:
    """Names of the licences in the SPDX lines of a text; those with a rule are spelled as there."""
    names = {name.lower(): name for name, _ in RULES}
    for family in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0"):
        names |= {family.lower(): f"{family}-only", f"{family.lower()}+": f"{family}-or-later"}
    known = F.create_map(*[F.lit(x) for x in chain.from_iterable(names.items())])
    licences = lambda line: F.split(F.regexp_replace(line, r" +WITH +[^ )]+|[()]", ""), " +(?:AND|OR) +")
    found = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(_SPDX), F.lit(1)), licences))
    return F.transform(found, lambda name: F.coalesce(F.try_element_at(known, F.lower(name)), name))


def find_licences(docs: DataFrame) -> DataFrame:
    """Licences that the texts name or contain.

    Reads ``doc_id`` and ``text`` and ignores other columns. Returns the rows
    with at least one known licence sentence or SPDX line: ``doc_id``,
    ``licences`` (each name once, those of SPDX lines first, then in the order of
    the rules; empty if the sentences found make up no rule) and ``sentences``
    (all identifiers, in text order, then ``spdx:`` and the name for each licence
    in SPDX lines). Null text has none. Repeated rows are reported each.
    """
    found = (
        docs.select("doc_id", "text")
        .where(F.col("text").rlike(_HINT))
        .select("doc_id", _identified(F.col("text")).alias("known"), _spdx(F.col("text")).alias("named"))
        .where((F.size("known") > 0) | (F.size("named") > 0))
        .withColumn("sentences", F.concat("known", F.transform("named", lambda n: F.concat(F.lit("spdx:"), n))))
        .withColumn("left_over", F.concat(F.lit(" "), F.array_join("known", "  "), F.lit(" ")))
        .withColumn("licences", F.array_distinct("named"))
    )
    for name, rule in RULES:
        pattern = "(.*?)".join(f" {identifier} " for identifier in rule)
        others = "".join(f"${k}" for k in range(1, len(rule)))
        seen = F.col("left_over").rlike(pattern)
        found = found.select(
            "doc_id",
            "sentences",
            F.regexp_replace("left_over", pattern, others).alias("left_over"),
            F.when(seen, F.array_union("licences", F.array(F.lit(name)))).otherwise(F.col("licences")).alias("licences"),
        )
    return found.select("doc_id", "licences", "sentences")
