"""Every license rule finds a sentence as people write it, and no prefilter stands in its way."""

import random
import re
import time
from itertools import product

import pytest
from pyspark.sql import functions as F

from caseledger.llm import licenses

#: Names as they are written, by label; those of ``NAMES`` need the word license beside them.
TITLES = {
    "afl-3": ["Academic Free License v3.0"],
    "agpl": ["GNU Affero General Public License", "GNU AGPL"],
    "agpl-3": ["GNU Affero General Public License, version 3", "AGPL-3.0", "AGPLv3"],
    "apache-1.1": ["Apache Software License, Version 1.1"],
    "apache-2": ["Apache License, Version 2.0", "Apache License v2.0"],
    "artistic-2": ["Artistic License 2.0"],
    "bsl-1": ["Boost Software License, Version 1.0"],
    "busl-1.1": ["Business Source License 1.1"],
    "cddl-1": ["Common Development and Distribution License 1.0"],
    "cecill-2.1": ["CeCILL Free Software License Agreement v2.1"],
    "cpl-1": ["Common Public License Version 1.0"],
    "ecl-2": ["Educational Community License, Version 2.0"],
    "epl-1": ["Eclipse Public License v1.0"],
    "epl-2": ["Eclipse Public License v2.0"],
    "eupl-1.2": ["European Union Public Licence v. 1.2"],
    "gfdl-1.3": ["GNU Free Documentation License, Version 1.3"],
    "gpl": ["GNU General Public License", "GNU GPL"],
    "gpl-2": ["GNU General Public License as published by the Free Software Foundation; either version 2", "GPL-2.0", "GPLv2"],
    "gpl-3": ["General Public License v3", "GNU GPL version 3", "GPLv3"],
    "lgpl": ["GNU Lesser General Public License", "LGPL"],
    "lgpl-2.1": ["GNU Lesser General Public License v2.1", "LGPL 2.1", "LGPLv2.1"],
    "lgpl-3": ["GNU Lesser General Public License, version 3", "LGPL-3.0", "LGPLv3"],
    "mpl": ["Mozilla Public License"],
    "mpl-1.1": ["Mozilla Public License Version 1.1"],
    "mpl-2": ["Mozilla Public License, v. 2.0"],
    "odbl-1": ["Open Data Commons Open Database License v1.0"],
    "ofl-1.1": ["SIL Open Font License, Version 1.1"],
    "osl-3": ["Open Software License v3.0"],
    "psf-2": ["Python Software Foundation License Version 2"],
    "sspl-1": ["Server Side Public License, version 1"],
    "upl-1": ["Universal Permissive License v1.0"],
}
NAMES = {
    "0bsd": ["0BSD"],
    "afl-3": ["Academic Free 3.0"],
    "apache": ["Apache"],
    "apache-1.1": ["Apache 1.1"],
    "apache-2": ["Apache-2.0", "Apache v2"],
    "artistic-2": ["Artistic 2.0"],
    "beerware": ["Beerware"],
    "bsd": ["BSD"],
    "bsd-2-clause": ["Simplified BSD", "BSD 2-Clause", "FreeBSD"],
    "bsd-3-clause": ["New BSD", "BSD 3-Clause", 'BSD 3-Clause "New" or "Revised"'],
    "bsd-4-clause": ["Original BSD", "BSD 4-Clause"],
    "bsl-1": ["Boost 1.0"],
    "busl-1.1": ["Business Source 1.1"],
    "cc-by": ["CC BY 4.0", "Creative Commons Attribution 4.0", "Creative Commons Attribution 4.0 International"],
    "cc-by-nc": ["CC-BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International"],
    "cc-by-nc-nd": ["CC BY-NC-ND 4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0"],
    "cc-by-nc-sa": ["CC BY-NC-SA 3.0", "Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported"],
    "cc-by-nd": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivs 2.5"],
    "cc-by-sa": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0", "Creative Commons Attribution-Share Alike 3.0"],
    "cc0": ["CC0 1.0 Universal"],
    "cddl-1": ["CDDL 1.0", "Common Development and Distribution 1.0"],
    "cecill-2.1": ["CeCILL v2.1"],
    "cpl-1": ["Common Public 1.0"],
    "ecl-2": ["Educational Community 2.0"],
    "epl-1": ["Eclipse Public 1.0", "EPL v1.0"],
    "epl-2": ["Eclipse Public 2.0", "EPL-2.0"],
    "eupl-1.2": ["EUPL v1.2", "European Union Public 1.2"],
    "gfdl-1.3": ["GNU GFDL 1.3"],
    "isc": ["ISC"],
    "mit": ["MIT"],
    "mit-expat": ["Expat"],
    "mpl": ["MPL"],
    "mpl-1.1": ["Mozilla Public 1.1", "MPL 1.1"],
    "mpl-2": ["Mozilla Public 2.0", "MPL-2.0", "MPLv2"],
    "ms-pl": ["Microsoft Public"],
    "ms-rl": ["Microsoft Reciprocal"],
    "ncsa": ["University of Illinois/NCSA Open Source"],
    "odbl-1": ["Open Database 1.0", "ODbL v1.0"],
    "ofl-1.1": ["SIL Open Font 1.1", "SIL OFL 1.1"],
    "openssl": ["OpenSSL"],
    "osl-3": ["Open Software 3.0"],
    "postgresql": ["PostgreSQL"],
    "psf-2": ["Python Software Foundation 2"],
    "sspl-1": ["Server Side Public 1", "SSPL-1.0"],
    "unlicense": ["Unlicense"],
    "upl-1": ["Universal Permissive 1.0"],
    "vim": ["Vim"],
    "wtfpl": ["WTFPL"],
    "zlib": ["zlib/libpng"],
}
SPDX = """0BSD AFL-3.0 AGPL-3.0-only Apache-1.1 Apache-2.0 Artistic-2.0 Beerware BSD-2-Clause BSD-3-Clause BSD-4-Clause BSL-1.0 BUSL-1.1
CC-BY-4.0 CC-BY-NC-4.0 CC-BY-NC-ND-4.0 CC-BY-NC-SA-4.0 CC-BY-ND-4.0 CC-BY-SA-4.0 CC0-1.0 CDDL-1.0 CECILL-2.1 CPL-1.0 ECL-2.0 EPL-1.0
EPL-2.0 EUPL-1.2 GFDL-1.3-or-later GPL-2.0-or-later GPL-3.0-only ISC LGPL-2.1 LGPL-3.0-or-later MIT MPL-1.1 MPL-2.0 MS-PL MS-RL NCSA
ODbL-1.0 OFL-1.1 OpenSSL OSL-3.0 PostgreSQL PSF-2.0 SSPL-1.0 Unlicense UPL-1.0 Vim WTFPL Zlib""".split()
#: Beginnings of licenses' own texts.
TEXTS = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("bsl-1", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"),
    ("bsd-3-clause", "nor the names of its contributors may be used to endorse or promote products derived from this software"),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable"),
    ("wtfpl", "Everyone is permitted to copy and distribute verbatim or modified copies of this license document, and changing it is allowed"),
]
FRAMES = ["This work is released under the terms of the {}.", "Use it under the {}.", "Copies are subject to the {}.", "See the {} for details."]


def sentences() -> list[tuple[str, str]]:
    """Labels and sentences."""
    found = [(label, f"SPDX-License-Identifier: {name}") for label, name in zip(licenses.SPDX, SPDX, strict=True)]
    found += [(label, frame.format(name)) for frame in FRAMES for label, names in TITLES.items() for name in names]
    found += [(label, frame.format(f"{name} license")) for frame in FRAMES for label, names in NAMES.items() for name in names]
    return found + TEXTS + [("mit", "Under the MIT License."), ("apache-2", "Apache License, Version 2"), ("cc-by-nc", "CC BY-NC")]


def reduced(text: str) -> str:
    return "".join(f" {word} " for word in re.findall("[a-z0-9]+", text.lower()))


def test_every_rule_finds_a_sentence():
    texts = [(label, reduced(text)) for label, text in sentences()]
    for rule in licenses.default_rules():
        pattern = re.compile(licenses.expression(rule.pattern))
        assert any(label == rule.label and f" {rule.keyword} " in text and pattern.search(text) for label, text in texts), rule


def test_sentences_get_their_label_and_no_other(spark):
    expected = sentences()
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(expected)], "doc_id long, text string").repartition(4)
    got = {r.doc_id: {d.label for d in r.detections} for r in licenses.scan_licenses(docs, ["doc_id"]).collect()}
    assert [(text, got[i]) for i, (label, text) in enumerate(expected) if got[i] != {label}] == []


def forms(parts) -> list[str]:
    """Every text that a parsed expression matches."""
    found = []
    for kind, value in parts:
        match str(kind):
            case "LITERAL":
                found.append([chr(value)])
            case "IN":
                found.append([c for k, v in value for c in (chr(v) if str(k) == "LITERAL" else map(chr, range(v[0], v[1] + 1)))])
            case "BRANCH":
                found.append([text for branch in value[1] for text in forms(branch)])
            case "SUBPATTERN":
                found.append(forms(value[3]))
            case "MAX_REPEAT":
                assert value[:2] == (0, 1)
                found.append(["", *forms(value[2])])
    return ["".join(texts) for texts in product(*found)]


@pytest.mark.parametrize("table, ending", [(licenses.TITLES, ""), (licenses.NAMES, " license")])
def test_each_form_of_a_name_passes_the_prefilters(table, ending):
    for _, keyword, name in table:
        for form in forms(re._parser.parse(name)):
            assert f" {keyword} " in f" {form} ", (keyword, form)
            assert any(sign in f" {form}{ending} " for sign in licenses.GATE), form


def plain_scan(text: str, rules: list[licenses.Rule]) -> list[tuple[str, int, int]]:
    """Label, start and end of the detections in a text, found rule by rule and settled from left to right."""
    words, found, kept = reduced(text), [], []
    for priority, rule in enumerate(rules):
        for match in re.finditer(licenses.expression(rule.pattern), words) if f" {rule.keyword} " in words else ():
            start = len(words[: match.start()].split())
            found.append((start, -start - len(match[0].split()), priority, rule.label))
    for new in sorted(found):
        if not kept or new[0] >= -kept[-1][1]:
            kept.append(new)
        elif new[1] < kept[-1][1] and new[2] < kept[-1][2]:
            kept[-1] = new
    return [(label, start, -back) for start, back, _, label in kept]


def test_many_mentions_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(licenses, "STRETCH", 8)
    deal, parts = random.Random(5), [text for _, text in sentences()] + ["under the", "license", "gpl", "words between"]
    texts = [" ".join(deal.choices(parts, k=n)) for n in (1, 2, 7, 8, 9, 40, 120) for _ in range(4)] + ["", "license"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: [(d.label, d.start, -d.back) for d in r.detections] for r in licenses.scan_licenses(docs, ["doc_id"]).collect()}
    rules = licenses.default_rules()
    assert [got[i] for i in range(len(texts))] == [plain_scan(text, rules) for text in texts]


def test_time_grows_with_the_mentions(spark):
    def seconds(mentions: int) -> float:
        docs = spark.createDataFrame([(1, "Released under the MIT license. " * mentions)], "doc_id long, text string")
        start = time.monotonic()
        row = licenses.scan_licenses(docs, ["doc_id"]).select(F.size("phrases"), F.size("detections")).first()
        assert tuple(row) == (mentions, mentions)
        return time.monotonic() - start

    seconds(10)
    assert seconds(20_000) < 20
