"""Find licences in texts from the sentences that state them.

Texts are cut into sentences, each sentence is normalised and looked up among
known licence sentences, and the sequence of identifiers is matched against the
licences' ordered rules.  Unknown sentences between two known ones do not
matter; the order of the known ones does.  A sentence that is not known as a
whole is looked up line by line, so a notice on a line of its own is found
after a line that ends without a full stop.

A null or empty text has no licences.  Every document gets one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmodel.llm.words import bind

# What licences are called after "licensed under" and the like, by SPDX identifier; written like the sentences below.
NAMES: dict[str, tuple[str, ...]] = {
    "MIT": ("mit license", "mit licence", "mit"),
    "Apache-2.0": ("apache license version 2 0", "apache license version 2 0 the license", "apache license 2 0", "apache 2 0 license", "apache license v2 0"),
    "BSD-2-Clause": ("bsd 2 clause license", "2 clause bsd license", "simplified bsd license"),
    "BSD-3-Clause": ("bsd 3 clause license", "3 clause bsd license", "new bsd license", "modified bsd license"),
    "ISC": ("isc license",),
    "Zlib": ("zlib license",),
    "Unlicense": ("unlicense",),
    "CC0-1.0": ("cc0 1 0", "cc0 1 0 universal", "creative commons cc0 1 0 universal"),
    "MPL-2.0": ("mozilla public license 2 0", "mozilla public license version 2 0", "mpl 2 0"),
    "EPL-1.0": ("eclipse public license 1 0", "eclipse public license v1 0", "eclipse public license version 1 0"),
    "EPL-2.0": ("eclipse public license 2 0", "eclipse public license v2 0", "eclipse public license version 2 0"),
    "CC-BY-4.0": ("cc by 4 0", "creative commons attribution 4 0 international license"),
    "CC-BY-SA-4.0": ("cc by sa 4 0", "creative commons attribution sharealike 4 0 international license"),
    "CC-BY-NC-4.0": ("cc by nc 4 0", "creative commons attribution noncommercial 4 0 international license"),
}

# The licences of the GNU family: full name and versions.
_GNU = {
    "GPL": ("gnu general public license", ("2.0", "3.0")),
    "LGPL": ("gnu lesser general public license", ("2.1", "3.0")),
    "AGPL": ("gnu affero general public license", ("3.0",)),
}

# Known sentences by identifier, normalised: lower case, runs of other characters than letters and digits as one space.
# They are cut as texts are, so a stop mark before a blank ends one.
SENTENCES: dict[str, tuple[str, ...]] = {
    "apache-2-terms": ("you may not use this file except in compliance with the license",),
    "apache-2-copy": ("you may obtain a copy of the license at", "you may obtain a copy of the license at http www apache org licenses license 2 0",),
    "mit-grant": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
        " documentation files the software to deal in the software without restriction including without limitation the"
        " rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit"
        " persons to whom the software is furnished to do so subject to the following conditions",
    ),
    "mit-keep-notice": (
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    ),
    "gnu-no-warranty": tuple(
        f"this {thing} is distributed in the hope that it will be useful but without any warranty{more}"
        for thing in ("program", "library", "software", "file")
        for more in ("", " without even the implied warranty of merchantability or fitness for a particular purpose")
    ),
    "bsd-conditions": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that the"
        " following conditions are met",
    ),
    "bsd-source": (
        "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    ),
    "bsd-binary": (
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following"
        " disclaimer in the documentation and or other materials provided with the distribution",
    ),
    "bsd-advertising": ("all advertising materials mentioning features or use of this software must display the following acknowledgement",),
    "bsd-names": (
        "nor the names of its contributors may be used to endorse or promote products derived from this software without"
        " specific prior written permission",
    ),
    "isc-grant": tuple(
        f"permission to use copy modify and {word}distribute this software for any purpose with or without fee is hereby granted"
        " provided that the above copyright notice and this permission notice appear in all copies"
        for word in ("", "or ")
    ),
    "zlib-grant": (
        "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it"
        " and redistribute it freely subject to the following restrictions",
    ),
    "zlib-origin": ("the origin of this software must not be misrepresented",),
    "unlicense": ("this is free and unencumbered software released into the public domain",),
    "mpl-subject": ("this source code form is subject to the terms of the mozilla public license v",),
    "mpl-2-copy": tuple(
        f"if a copy of the mpl was not distributed with this file you can obtain one at {scheme} mozilla org mpl 2 0" for scheme in ("http", "https")
    ),
    "epl-1-terms": (
        "this program and the accompanying materials are made available under the terms of the eclipse public license v1 0 which"
        " accompanies this distribution and is available at http www eclipse org legal epl v10 html",
    ),
    "epl-2-terms": tuple(
        "this program and the accompanying materials are made available under the terms of the eclipse public license"
        f" {version} which is available at {scheme} www eclipse org legal epl 2 0"
        for version in ("2 0", "v 2 0", "v2 0") for scheme in ("http", "https")
    ),
}

# Licences and the identifiers that state them, in order; any of a licence's rules is enough.
# Sentences that match a rule do not count for a shorter rule that it begins with.
RULES: list[tuple[str, tuple[str, ...]]] = [
    ("MIT", ("mit-grant", "mit-keep-notice")),
    ("BSD-3-Clause", ("bsd-conditions", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-4-Clause", ("bsd-conditions", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names")),
    ("BSD-2-Clause", ("bsd-conditions", "bsd-source", "bsd-binary")),
    ("ISC", ("isc-grant",)),
    ("Zlib", ("zlib-grant", "zlib-origin")),
    ("Unlicense", ("unlicense",)),
    ("MPL-2.0", ("mpl-subject", "mpl-2-copy")),
    ("EPL-1.0", ("epl-1-terms",)),
    ("EPL-2.0", ("epl-2-terms",)),
]


def _add_gnu_licences() -> None:
    """The notices of the GNU family differ in the licence's name and version and in the marks between their clauses."""
    for short, (name, versions) in _GNU.items():
        published = f"you can redistribute it and or modify it under the terms of the {name} as published by the free software foundation"
        starts = ["", *[f"this {thing} is free software " for thing in ("program", "library", "software", "file")]]
        SENTENCES[f"{short}-published"] = tuple(start + published for start in starts)
        for version in versions:
            plain = version.removesuffix(".0").replace(".", " ")
            exact = (f"version {plain}", f"version {plain} of the license")
            later = (f"either version {plain} of the license or at your option any later version",)
            for kind, forms in (("only", exact), ("or-later", later)):
                licence = f"{short}-{version}-{kind}"
                SENTENCES[f"version-{version}-{kind}"] = forms
                SENTENCES[f"{licence}-grant"] = tuple(f"{start}{published} {form}" for start in starts for form in forms)
                RULES.extend([(licence, (f"{licence}-grant",)), (licence, (f"{short}-published", f"version-{version}-{kind}"))])
            names = [f"{name} {v}" for v in (f"version {plain}", f"v{plain}", f"v{version.replace('.', ' ')}", f"version {version.replace('.', ' ')}")]
            names += [f"{gnu}{short.lower()} {v}{plain}" for gnu in ("", "gnu ") for v in ("v", "version ")]
            NAMES[f"{short}-{version}-only"] = tuple(names)
            NAMES[f"{short}-{version}-or-later"] = tuple(f"{n} or {more}later{end}" for n in names for more, end in (("", ""), ("any ", " version")))


_add_gnu_licences()

# A notice in one sentence or an SPDX tag is enough for every licence that has a name.
for _licence, _names in NAMES.items():
    _tag = _licence.lower().replace("-", " ").replace(".", " ")
    SENTENCES[f"{_licence}-notice"] = (*[f"under {n}" for n in _names], f"spdx license identifier {_tag}")
    RULES.append((_licence, (f"{_licence}-notice",)))

# What differs from notice to notice and is left out: usual lead-ins, and the holder's name in the third BSD condition.
_VARYING = (
    r"^(?:(?:this|the) (?:[a-z]+ ){1,2}is )?(?:released|licensed|distributed|published|provided|available|made available) under"
    r" (?:the terms of )?(?:the |a )?|^neither the name of .* (?=nor the names of its contributors )"
)

# Every known sentence holds one of these, so texts without them need no further look.
_STEMS = ("licens", "permission", "copyright", "distribut", "warranty", " under ", "public domain", "this software")


def _holds(text: Column, stems: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a | b, [F.contains(text, F.lit(stem)) for stem in stems])


# A sentence ends at a stop mark before a blank, or at an empty line.
_SENTENCE_END = r"[.!?:;](?=\s|$)|\n\s*\n"


def _identifiers(text: Column) -> Column:
    names = {form: name for name, forms in SENTENCES.items() for form in forms}
    known = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])

    def lookup(sentence: Column) -> Column:
        plain = F.trim(F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", " "))
        named = F.regexp_replace(F.regexp_replace(plain, _VARYING, "under "), "^under (?=nor )", "")
        return F.when(_holds(sentence, (*_STEMS, "version")), F.coalesce(F.try_element_at(known, plain), F.try_element_at(known, named)))

    def of_sentence(sentence: Column) -> Column:
        lines = F.transform(F.split(sentence, "\n"), lookup)
        return bind(lookup(sentence), lambda whole: F.when(whole.isNotNull(), F.array(whole)).otherwise(lines))

    tagged = F.replace(text, F.lit("spdx-license-identifier:"), F.lit("spdx-license-identifier"))
    found = F.flatten(F.transform(F.split(tagged, _SENTENCE_END), of_sentence))
    return F.filter(found, lambda name: name.isNotNull())


def _matched(identifiers: Column) -> Column:
    """Licences whose rule occurs in the sequence of identifiers, in the order of the rules."""
    line = F.concat(F.lit(" "), F.array_join(identifiers, " "), F.lit(" "))

    def states(rule: tuple[str, ...]) -> Column:
        rest = line
        for _, longer in RULES:
            if longer != rule and longer[: len(rule)] == rule:
                rest = F.replace(rest, F.lit(f" {' '.join(longer)} "), F.lit(" | "))
        return F.contains(rest, F.lit(f" {' '.join(rule)} "))

    hits = F.array(*[F.when(states(rule), F.lit(name)) for name, rule in RULES])
    return F.when(F.size(identifiers) == 0, identifiers).otherwise(F.array_distinct(F.filter(hits, lambda name: name.isNotNull())))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``licenses`` (SPDX identifiers) and ``sentence_ids`` (known sentences in order)."""
    text = F.lower(F.coalesce(docs["text"], F.lit("")))
    none = F.array().cast("array<string>")

    def scan(lowered: Column) -> Column:
        return F.when(_holds(lowered, _STEMS), _identifiers(lowered)).otherwise(none)

    found = docs.select(docs["doc_id"].alias("doc_id"), bind(text, scan).alias("sentence_ids"))
    return found.select("doc_id", bind(F.col("sentence_ids"), _matched).alias("licenses"), "sentence_ids")
