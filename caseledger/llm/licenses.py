"""License detection by ordered signature rules, in DataFrame functions alone.

Texts are reduced to words. A rule is a regular expression over words with a label, a
confidence and a keyword; it is tried only on texts that hold its keyword, and keywords only
on texts that speak of licensing at all. Where detections overlap, one that lies within
another gives way to it, and of two that merely overlap the earlier rule wins.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseledger.llm.batches import read_table

#: Phrases that name a license beyond doubt, and their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: What may stand before a version's number.
V = "(?: version| v)? v?"
#: How the notices of GNU licenses lead to their version.
GNU = f"(?: as published by the free software foundation)?(?: either)?{V}"
#: Versions of Creative Commons licenses.
CC = "(?: v?[1-4] [05])?(?: international| unported| generic)?"
NC, ND, SA = "non(?: )?commercial", "no(?: )?deriv(?:ative)?s", "share(?: )?alike"

#: Names that speak for themselves: label, a word that every form of the name holds, and the name
#: as an expression over words.
TITLES = [
    ("afl-3", "academic", f"academic free licen[sc]e{V}3(?: 0)?"),
    ("agpl", "affero", "(?:gnu )?affero general public licen[sc]e"),
    ("agpl-3", "affero", f"(?:gnu )?affero general public licen[sc]e{GNU}3(?: 0)?"),
    ("agpl", "agpl", "(?:gnu )?agpl"),
    ("agpl-3", "agpl", f"(?:gnu )?agpl{V}3(?: 0)?"),
    ("agpl-3", "agplv3", f"(?:gnu )?agplv3(?: 0)?"),
    ("apache-1.1", "apache", f"apache(?: software)? licen[sc]e{V}1 1"),
    ("apache-2", "apache", f"apache(?: software)? licen[sc]e{V}2(?: 0)?"),
    ("artistic-2", "artistic", f"artistic licen[sc]e{V}2(?: 0)?"),
    ("bsl-1", "boost", f"boost software licen[sc]e{V}1(?: 0)?"),
    ("busl-1.1", "business", f"business source licen[sc]e{V}1 1"),
    ("cddl-1", "distribution", f"common development and distribution licen[sc]e{V}1(?: 0)?"),
    ("cecill-2.1", "cecill", f"cecill(?: free software)? licen[sc]e(?: agreement)?{V}2 1"),
    ("cpl-1", "common", f"common public licen[sc]e{V}1(?: 0)?"),
    ("ecl-2", "educational", f"educational community licen[sc]e{V}2(?: 0)?"),
    ("epl-1", "eclipse", f"eclipse public licen[sc]e{V}1(?: 0)?"),
    ("epl-2", "eclipse", f"eclipse public licen[sc]e{V}2(?: 0)?"),
    ("eupl-1.2", "european", f"european union public licen[sc]e{V}1 2"),
    ("gfdl-1.3", "documentation", f"(?:gnu )?free documentation licen[sc]e{V}1 3"),
    ("gpl", "general", "(?:gnu )?general public licen[sc]e"),
    ("gpl-2", "general", f"(?:gnu )?general public licen[sc]e{GNU}2(?: 0)?"),
    ("gpl-3", "general", f"(?:gnu )?general public licen[sc]e{GNU}3(?: 0)?"),
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("gpl-2", "gpl", f"(?:gnu )?gpl{V}2(?: 0)?"),
    ("gpl-2", "gplv2", f"(?:gnu )?gplv2(?: 0)?"),
    ("gpl-3", "gpl", f"(?:gnu )?gpl{V}3(?: 0)?"),
    ("gpl-3", "gplv3", f"(?:gnu )?gplv3(?: 0)?"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public licen[sc]e"),
    ("lgpl-2.1", "lesser", f"(?:gnu )?lesser general public licen[sc]e{GNU}2 1"),
    ("lgpl-3", "lesser", f"(?:gnu )?lesser general public licen[sc]e{GNU}3(?: 0)?"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("lgpl-2.1", "lgpl", f"(?:gnu )?lgpl{V}2 1"),
    ("lgpl-2.1", "lgplv2", f"(?:gnu )?lgplv2 1"),
    ("lgpl-3", "lgpl", f"(?:gnu )?lgpl{V}3(?: 0)?"),
    ("lgpl-3", "lgplv3", f"(?:gnu )?lgplv3(?: 0)?"),
    ("mpl", "mozilla", "mozilla public licen[sc]e"),
    ("mpl-1.1", "mozilla", f"mozilla public licen[sc]e{V}1 1"),
    ("mpl-2", "mozilla", f"mozilla public licen[sc]e{V}2(?: 0)?"),
    ("odbl-1", "database", f"open (?:data commons open )?database licen[sc]e(?: odbl)?{V}1(?: 0)?"),
    ("ofl-1.1", "font", f"(?:sil )?open font licen[sc]e{V}1 1"),
    ("osl-3", "open", f"open software licen[sc]e{V}3(?: 0)?"),
    ("psf-2", "python", f"python software foundation licen[sc]e{V}2(?: 0)?"),
    ("sspl-1", "server", f"server side public licen[sc]e{V}1(?: 0)?"),
    ("upl-1", "universal", f"universal permissive licen[sc]e{V}1(?: 0)?"),
]

#: Names that mean a license only where the text says so, in the same form.
NAMES = [
    ("0bsd", "0bsd", "0bsd"),
    ("afl-3", "academic", f"academic free{V}3(?: 0)?"),
    ("apache", "apache", "apache(?: software)?"),
    ("apache-1.1", "apache", f"apache(?: software)?{V}1 1"),
    ("apache-2", "apache", f"apache(?: software)?{V}2(?: 0)?"),
    ("artistic-2", "artistic", f"artistic{V}2(?: 0)?"),
    ("beerware", "beerware", "beerware"),
    ("bsd", "bsd", "bsd"),
    ("bsd-2-clause", "bsd", "(?:simplified|freebsd|2 clause|two clause) bsd"),
    ("bsd-2-clause", "clause", "bsd (?:2|two) clause(?: simplified)?"),
    ("bsd-2-clause", "freebsd", "freebsd"),
    ("bsd-3-clause", "bsd", "(?:new|modified|revised|3 clause|three clause) bsd"),
    ("bsd-3-clause", "clause", "bsd (?:3|three) clause(?: new or revised| new| revised| modified)?"),
    ("bsd-4-clause", "bsd", "(?:original|old|4 clause|four clause) bsd"),
    ("bsd-4-clause", "clause", "bsd (?:4|four) clause(?: original or old| original| old)?"),
    ("bsl-1", "boost", f"boost(?: software)?{V}1(?: 0)?"),
    ("busl-1.1", "business", f"business source{V}1 1"),
    ("cc-by", "cc", f"cc by{CC}"),
    ("cc-by", "creative", f"creative commons attribution{CC}"),
    ("cc-by-nc", "cc", f"cc by nc{CC}"),
    ("cc-by-nc", "creative", f"creative commons attribution {NC}{CC}"),
    ("cc-by-nc-nd", "cc", f"cc by nc nd{CC}"),
    ("cc-by-nc-nd", "creative", f"creative commons attribution {NC} {ND}{CC}"),
    ("cc-by-nc-sa", "cc", f"cc by nc sa{CC}"),
    ("cc-by-nc-sa", "creative", f"creative commons attribution {NC} {SA}{CC}"),
    ("cc-by-nd", "cc", f"cc by nd{CC}"),
    ("cc-by-nd", "creative", f"creative commons attribution {ND}{CC}"),
    ("cc-by-sa", "cc", f"cc by sa{CC}"),
    ("cc-by-sa", "creative", f"creative commons attribution {SA}{CC}"),
    ("cc0", "cc0", "cc0(?: v?1 0)?(?: universal)?"),
    ("cddl-1", "cddl", f"cddl{V}1(?: 0)?"),
    ("cddl-1", "distribution", f"common development and distribution{V}1(?: 0)?"),
    ("cecill-2.1", "cecill", f"cecill{V}2 1"),
    ("cpl-1", "common", f"common public{V}1(?: 0)?"),
    ("ecl-2", "educational", f"educational community{V}2(?: 0)?"),
    ("epl-1", "eclipse", f"eclipse public{V}1(?: 0)?"),
    ("epl-1", "epl", f"epl{V}1(?: 0)?"),
    ("epl-2", "eclipse", f"eclipse public{V}2(?: 0)?"),
    ("epl-2", "epl", f"epl{V}2(?: 0)?"),
    ("eupl-1.2", "eupl", f"eupl{V}1 2"),
    ("eupl-1.2", "european", f"european union public{V}1 2"),
    ("gfdl-1.3", "gfdl", f"(?:gnu )?gfdl{V}1 3"),
    ("isc", "isc", "isc"),
    ("mit", "mit", "mit"),
    ("mit-expat", "expat", "expat"),
    ("mpl", "mpl", "mpl"),
    ("mpl-1.1", "mozilla", f"mozilla public{V}1 1"),
    ("mpl-1.1", "mpl", f"mpl{V}1 1"),
    ("mpl-2", "mozilla", f"mozilla public{V}2(?: 0)?"),
    ("mpl-2", "mpl", f"mpl{V}2(?: 0)?"),
    ("mpl-2", "mplv2", "mplv2(?: 0)?"),
    ("ms-pl", "microsoft", "microsoft public"),
    ("ms-rl", "microsoft", "microsoft reciprocal"),
    ("ncsa", "illinois", "university of illinois(?: ncsa)?(?: open source)?"),
    ("odbl-1", "database", f"open (?:data commons open )?database{V}1(?: 0)?"),
    ("odbl-1", "odbl", f"odbl{V}1(?: 0)?"),
    ("ofl-1.1", "font", f"(?:sil )?open font{V}1 1"),
    ("ofl-1.1", "ofl", f"(?:sil )?ofl{V}1 1"),
    ("openssl", "openssl", "openssl"),
    ("osl-3", "open", f"open software{V}3(?: 0)?"),
    ("postgresql", "postgresql", "postgresql"),
    ("psf-2", "python", f"python software foundation{V}2(?: 0)?"),
    ("sspl-1", "server", f"server side public{V}1(?: 0)?"),
    ("sspl-1", "sspl", f"sspl{V}1(?: 0)?"),
    ("unlicense", "unlicense", "unlicense"),
    ("upl-1", "universal", f"universal permissive{V}1(?: 0)?"),
    ("vim", "vim", "vim"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
]

#: SPDX identifiers by label, in words.
SPDX = {
    "0bsd": "0bsd", "afl-3": "afl 3 0", "agpl-3": "agpl 3 0", "apache-1.1": "apache 1 1", "apache-2": "apache 2 0",
    "artistic-2": "artistic 2 0", "beerware": "beerware", "bsd-2-clause": "bsd 2 clause", "bsd-3-clause": "bsd 3 clause",
    "bsd-4-clause": "bsd 4 clause", "bsl-1": "bsl 1 0", "busl-1.1": "busl 1 1", "cc-by": "cc by [1-4] [05]",
    "cc-by-nc": "cc by nc [1-4] [05]", "cc-by-nc-nd": "cc by nc nd [1-4] [05]", "cc-by-nc-sa": "cc by nc sa [1-4] [05]",
    "cc-by-nd": "cc by nd [1-4] [05]", "cc-by-sa": "cc by sa [1-4] [05]", "cc0": "cc0 1 0", "cddl-1": "cddl 1 0",
    "cecill-2.1": "cecill 2 1", "cpl-1": "cpl 1 0", "ecl-2": "ecl 2 0", "epl-1": "epl 1 0", "epl-2": "epl 2 0",
    "eupl-1.2": "eupl 1 2", "gfdl-1.3": "gfdl 1 3", "gpl-2": "gpl 2 0", "gpl-3": "gpl 3 0", "isc": "isc", "lgpl-2.1": "lgpl 2 1",
    "lgpl-3": "lgpl 3 0", "mit": "mit", "mpl-1.1": "mpl 1 1", "mpl-2": "mpl 2 0", "ms-pl": "ms pl", "ms-rl": "ms rl", "ncsa": "ncsa",
    "odbl-1": "odbl 1 0", "ofl-1.1": "ofl 1 1", "openssl": "openssl", "osl-3": "osl 3 0", "postgresql": "postgresql",
    "psf-2": "psf 2 0", "sspl-1": "sspl 1 0", "unlicense": "unlicense", "upl-1": "upl 1 0", "vim": "vim", "wtfpl": "wtfpl", "zlib": "zlib",
}

#: Sentences that only a license's own text has: label, a word that every form of the sentence holds, and the sentence.
TEXTS = [
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsl-1", "hereby", "permission is hereby granted free of charge to any person or organi[sz]ation obtaining a copy of the software"),
    ("isc", "hereby", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse", "contributors may be used to endorse or promote products derived from this software"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("zlib", "warranty", "this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("wtfpl", "verbatim", "everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it is allowed"),
]

#: How texts refer to a license, the surest first: how sure each way is, and what must follow one of ``NAMES`` there.
MENTIONS = {
    "(?:licensed|released|distributed|published|available|provided) under(?: the)?(?: terms of)?(?: the| an?)? {}": (0.95, "(?: licen[sc]e)?"),
    "under(?: the)?(?: terms of)?(?: the| an?)? {}": (0.9, " licen[sc]e"),
    "(?:subject to|governed by)(?: the)?(?: terms of)?(?: the| an?)? {}": (0.85, "(?: licen[sc]e)?"),
    "{}": (0.7, " licen[sc]e"),
}

#: A text without any of these isn't examined further.
GATE = ("licen", "spdx", " under ", " subject ", " governed ", " cc ", "gpl", " hereby ", " redistribution ", " endorse ", " unencumbered ", " warranty ")

#: Items in a stretch of a walk through an array.
STRETCH = 256


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    confidence: float


def expression(phrase: str) -> str:
    """A phrase over words as an expression over reduced text, where each word stands between two spaces of its own."""
    return f" {phrase.replace(' ', '  ')} "


def default_rules() -> list[Rule]:
    """Rules in order of priority: the certain phrases, then SPDX identifiers, licenses' own texts, and each kind of mention of each name."""
    rules = [Rule(label, phrase.split()[0], phrase, 1.0) for phrase, label in PHRASES.items()]
    rules += [Rule(label, words.split()[0], f"spdx license identifier {words}", 1.0) for label, words in SPDX.items()]
    rules += [Rule(label, keyword, sentence, 1.0) for label, keyword, sentence in TEXTS]
    for mention, (confidence, ending) in MENTIONS.items():
        rules += [Rule(label, keyword, mention.format(name), confidence) for label, keyword, name in TITLES]
        rules += [Rule(label, keyword, mention.format(name + ending), confidence) for label, keyword, name in NAMES]
    return rules


def reduce_to_words(text: Column) -> Column:
    """ASCII letters in lower case, digits and non-ASCII characters as words, each between two spaces."""
    lower = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    words = F.trim(F.regexp_replace(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", "  "))
    return F.when(words == "", "").otherwise(F.concat(F.lit(" "), words, F.lit(" ")))


def word_count(reduced: Column) -> Column:
    return ((F.octet_length(reduced) - F.octet_length(F.replace(reduced, F.lit(" "), F.lit("")))) / 2).cast("long")


def walk(items: Column, none: Column, first: Column, step: Callable[[Column, Column], Column], finish: Callable[[Column], Column]) -> Column:
    """``finish`` of what ``step`` makes of a state and each item in turn. A state is what was ``kept``, ``none`` at first,
    and ``last``, any value. Lists grow in stretches, as adding to one copies it."""
    begun = lambda last: F.struct(none.alias("kept"), last.alias("last"))

    def through(all_items: Column) -> Column:
        stretches = F.transform(F.sequence(F.lit(1), F.greatest(F.size(all_items), F.lit(1)), F.lit(STRETCH)), lambda at: F.slice(all_items, at, STRETCH))
        joined = lambda state, stretch: F.aggregate(
            stretch, begun(state["last"]), step, lambda part: F.struct(F.array_append(state["kept"], part["kept"]).alias("kept"), part["last"].alias("last")))
        flat = lambda state: finish(F.struct(F.flatten(state["kept"]).alias("kept"), state["last"].alias("last")))
        return F.aggregate(stretches, F.struct(F.array(none).alias("kept"), first.alias("last")), joined, flat)

    # As a lambda's argument the array is computed once.
    return F.get(F.transform(F.array(items), through), F.lit(0))


def places(reduced: Column, rules: Column) -> Column:
    """Every match of every rule (label, priority, pattern, confidence), in words from 0."""

    def matches(rule: Column) -> Column:
        between, found = F.split(reduced, rule.pattern), F.regexp_extract_all(reduced, rule.pattern, F.lit(0))
        steps = F.arrays_zip(F.transform(between, word_count).alias("skip"), F.transform(found, word_count).alias("take"))
        none = F.array().cast("array<struct<start:bigint,end:bigint>>")

        def advance(state: Column, step: Column) -> Column:
            start = state["last"] + step["skip"]
            place = F.struct(start.alias("start"), (start + step["take"]).alias("end"))
            kept = F.when(step["take"].isNull(), state["kept"]).otherwise(F.array_append(state["kept"], place))
            return F.struct(kept.alias("kept"), (start + F.coalesce(step["take"], F.lit(0))).alias("last"))

        spans = walk(steps, none, F.lit(0).cast("long"), advance, lambda state: state["kept"])
        return F.transform(spans, lambda s: F.struct(s.start.alias("start"), (-s.end).alias("back"), rule.priority.alias("priority"), rule.label.alias("label"), rule.confidence.alias("confidence")))

    return F.flatten(F.transform(rules, matches))


def suppress(found: Column) -> Column:
    """Detections left after containment and priority are settled, in order of their start."""
    kind = "struct<start:bigint,back:bigint,priority:int,label:string,confidence:double>"
    settled = lambda state: F.when(state["last"].isNull(), state["kept"]).otherwise(F.array_append(state["kept"], state["last"]))

    def step(state: Column, new: Column) -> Column:
        last = state["last"]
        apart = last.isNull() | (new.start >= -last.back)
        wins = (new.back < last.back) & (new.priority < last.priority)
        return F.struct(F.when(apart, settled(state)).otherwise(state["kept"]).alias("kept"), F.when(apart | wins, new).otherwise(last).alias("last"))

    return walk(F.array_sort(found), F.array().cast(f"array<{kind}>"), F.lit(None).cast(kind), step, settled)


def _rule_table(rules: Sequence[Rule]) -> Column:
    """The rules as one constant array, those of a keyword together."""
    table: dict[str, list[dict]] = {}
    for n, r in enumerate(rules):
        table.setdefault(f" {r.keyword} ", []).append({"label": r.label, "pattern": expression(r.pattern), "priority": n, "confidence": r.confidence})
    kind = "array<struct<keyword:string,rules:array<struct<label:string,pattern:string,priority:int,confidence:double>>>>"
    return F.from_json(F.lit(json.dumps([{"keyword": keyword, "rules": those} for keyword, those in table.items()])), kind)


def scan_licenses(docs: DataFrame, keep: Sequence[str], rules: Sequence[Rule] | None = None, text_column: str = "text") -> DataFrame:
    """The columns ``keep`` of every row, ``n_words``, ``phrases`` (every place of a certain phrase)
    and ``detections`` (what is left of all rules' matches): arrays of label, ``start`` in words from
    0, ``back`` (the negated end), the rule's ``priority`` and its ``confidence``.

    Null and empty texts have no words and empty arrays. Columns of these names are replaced.
    Write the result before filtering by it: Spark would otherwise repeat the scan in the filter."""
    keep = [name for name in keep if name not in ("n_words", "phrases", "detections")]
    certain = [Rule(label, phrase.split()[0], phrase, 1.0) for phrase, label in PHRASES.items()]
    rows = docs.select(*keep, reduce_to_words(F.col(text_column)).alias("_words"))
    words = F.col("_words")
    gate = words.contains(GATE[0])
    for sign in GATE[1:]:
        gate |= words.contains(sign)
    having = lambda table: F.flatten(F.filter(_rule_table(table), lambda group: F.contains(words, group.keyword)).rules)
    none = F.array().cast("array<struct<start:bigint,back:bigint,priority:int,label:string,confidence:double>>")
    return rows.select(
        *keep,
        word_count(words).alias("n_words"),
        F.when(gate, places(words, having(certain))).otherwise(none).alias("phrases"),
        F.when(gate, suppress(places(words, having(rules or default_rules())))).otherwise(none).alias("detections"),
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that each document names: where the certain phrases stand, and all labels."""
    labels = lambda spans: F.transform(spans, lambda s: s.label)
    joined = lambda names: F.array_join(F.array_sort(F.array_distinct(names)), ",")
    starts = F.transform("phrases", lambda s: s.start)
    return scan_licenses(read_table(spark, root, "documents"), ["doc_id"]).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(labels(F.col("phrases"))).alias("base_labels"),
        joined(F.concat(labels(F.col("phrases")), labels(F.col("detections")))).alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda s: s.confidence)), F.lit(0.0)).alias("score"),
    )
