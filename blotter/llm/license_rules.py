"""The signature rules of the licence scan, as data.

Patterns run over a text's words in lower case, one space between words ("2.0" is
the two words "2 0"). Each licence has a word that every mention contains, which
gates its patterns, and a pattern of its names. SPDX identifiers such as "MIT" or
"MPL-2.0" are too short to count alone, so they count only where a tag or a phrase
like "licensed under" announces a licence.
"""

from __future__ import annotations

import re

# label: (word that gates the patterns, names of the licence)
NAMES: dict[str, tuple[str, str]] = {
    "0bsd": ("bsd", "0bsd|bsd zero clause license|zero clause bsd license"),
    "afl-3.0": ("academic", "academic free license(?: v| version)? ?3 0"),
    "agpl-3.0": ("affero", "gnu affero general public license(?: v| version)? ?3(?: 0)?|affero gpl(?: v)? ?3"),
    "apache-1.1": ("apache", "apache (?:software )?license(?: version)? 1 1"),
    "apache-2.0": ("apache", "apache (?:software )?license(?: version| v)? 2 0|apache 2 0(?: license)?"),
    "apsl-2.0": ("apple", "apple public source license(?: version)?(?: 2 0)?"),
    "artistic-1.0": ("artistic", "artistic license(?: version)? 1 0"),
    "artistic-2.0": ("artistic", "artistic license(?: version)? 2 0"),
    "blueoak-1.0.0": ("blue", "blue oak model license(?: 1 0 0)?"),
    "bsd-2-clause": ("bsd", "bsd 2 clause(?: license)?|simplified bsd license|freebsd license"),
    "bsd-3-clause": ("bsd", "bsd 3 clause(?: license)?|(?:new|modified|revised) bsd license"),
    "bsd-4-clause": ("bsd", "bsd 4 clause(?: license)?|original bsd license"),
    "bsl-1.0": ("boost", "boost software license(?: version)?(?: 1 0)?"),
    "busl-1.1": ("business", "business source license(?: version)?(?: 1 1)?"),
    "cc-by-3.0": ("by", "cc by 3 0|creative commons attribution 3 0"),
    "cc-by-4.0": ("by", "cc by 4 0"),
    "cc-by-4.0-text": ("attribution", "creative commons attribution 4 0(?: international)?"),
    "cc-by-nc": ("nc", "cc by nc(?: [1-4] [05])?"),
    "cc-by-nc-text": ("noncommercial", "creative commons attribution noncommercial(?: [1-4] [05])?"),
    "cc-by-nc-nd": ("nd", "cc by nc nd(?: [1-4] [05])?"),
    "cc-by-nc-sa": ("sa", "cc by nc sa(?: [1-4] [05])?"),
    "cc-by-nd": ("nd", "cc by nd(?: [1-4] [05])?"),
    "cc-by-sa": ("sa", "cc by sa(?: [1-4] [05])?"),
    "cc-by-sa-text": ("sharealike", "creative commons attribution sharealike(?: [1-4] [05])?"),
    "cc0-1.0": ("cc0", "cc0(?: 1 0)?(?: universal)?"),
    "cddl-1.0": ("distribution", "common development and distribution license(?: version)?(?: 1 [01])?"),
    "cecill-2.1": ("cecill", "cecill(?: free software)?(?: license)?(?: agreement)?(?: 2 1)?"),
    "cpl-1.0": ("common", "common public license(?: version)?(?: 1 0)?"),
    "ecl-2.0": ("educational", "educational community license(?: version)?(?: 2 0)?"),
    "epl-1.0": ("eclipse", "eclipse public license(?: v| version)? ?1 0"),
    "epl-2.0": ("eclipse", "eclipse public license(?: v| version)? ?2 0"),
    "eupl-1.2": ("european", "european union public licen[cs]e(?: v| version)?(?: ?1 [12])?"),
    "gfdl": ("documentation", "gnu free documentation license(?: version)?(?: 1 [1-3])?"),
    "gpl-1.0": ("gnu", "gnu general public license(?: v| version)? ?1(?: 0)?"),
    "gpl-2.0": ("gnu", "gnu general public license(?: v| version)? ?2(?: 0)?"),
    "gpl-3.0": ("gnu", "gnu general public license(?: v| version)? ?3(?: 0)?"),
    "gpl-short": ("gpl", "gpl ?v?[1-3]?(?: 0)?"),
    "hpnd": ("historical", "historical permission notice and disclaimer"),
    "ipl-1.0": ("ibm", "ibm public license(?: version)?(?: 1 0)?"),
    "isc": ("isc", "isc license"),
    "lgpl-2.1": ("lesser", "gnu lesser general public license(?: v| version)? ?2 1"),
    "lgpl-3.0": ("lesser", "gnu lesser general public license(?: v| version)? ?3(?: 0)?"),
    "lgpl-2.0": ("library", "gnu library general public license(?: v| version)?(?: ?2(?: 0)?)?"),
    "libpng": ("libpng", "libpng license"),
    "lppl-1.3c": ("latex", "latex project public license(?: version)?(?: 1 3c?)?"),
    "mit": ("mit", "(?:the )?mit license|expat license"),
    "mit-0": ("mit", "mit no attribution|mit 0 license"),
    "mpl-1.1": ("mozilla", "mozilla public license(?: v| version)? ?1 [01]"),
    "mpl-2.0": ("mozilla", "mozilla public license(?: v| version)? ?2 0"),
    "ms-pl": ("microsoft", "microsoft public license"),
    "ms-rl": ("microsoft", "microsoft reciprocal license"),
    "ncsa": ("ncsa", "(?:university of illinois )?ncsa open source license"),
    "odbl-1.0": ("database", "open (?:data commons open )?database license(?: v?1 0)?"),
    "odc-by-1.0": ("commons", "open data commons attribution license(?: v?1 0)?"),
    "ofl-1.1": ("font", "(?:sil )?open font license(?: version)?(?: 1 [01])?"),
    "osl-3.0": ("open", "open software license(?: v| version)?(?: ?3 0)?"),
    "pddl-1.0": ("domain", "public domain dedication and license(?: v?1 0)?"),
    "postgresql": ("postgresql", "postgresql license"),
    "psf-2.0": ("python", "python software foundation license(?: version)?(?: 2)?"),
    "qpl-1.0": ("q", "q public license(?: version)?(?: 1 0)?"),
    "sspl-1.0": ("server", "server side public license(?: version)?(?: 1)?"),
    "unlicense": ("unlicense", "(?:the )?unlicense"),
    "upl-1.0": ("universal", "universal permissive license(?: version)?(?: v?1 0)?"),
    "wtfpl": ("wtfpl", "wtfpl(?: version 2)?"),
    "zlib": ("zlib", "zlib license"),
    "zpl-2.1": ("zope", "zope public license(?: version)?(?: 2 [01])?"),
}

# label: its SPDX identifiers, where NAMES doesn't cover them; each pattern's first word gates it
IDENTIFIERS: dict[str, str] = {
    "afl-3.0": "afl 3 0",
    "agpl-3.0": "agpl 3 0(?: only| or later)?",
    "apache-1.1": "apache 1 1",
    "apsl-2.0": "apsl 2 0",
    "artistic-1.0": "artistic 1 0(?: perl| cl8)?",
    "artistic-2.0": "artistic 2 0",
    "blueoak-1.0.0": "blueoak 1 0 0",
    "bsl-1.0": "bsl 1 0",
    "busl-1.1": "busl 1 1",
    "cddl-1.0": "cddl 1 [01]",
    "cpl-1.0": "cpl 1 0",
    "ecl-2.0": "ecl 2 0",
    "epl-1.0": "epl 1 0",
    "epl-2.0": "epl 2 0",
    "eupl-1.2": "eupl 1 [12]",
    "gfdl": "gfdl 1 [1-3](?: no invariants| invariants)?(?: only| or later)?",
    "gpl-1.0": "gpl 1 0(?: only| or later)?",
    "gpl-2.0": "gpl 2 0(?: only| or later)?",
    "gpl-3.0": "gpl 3 0(?: only| or later)?",
    "hpnd": "hpnd",
    "ipl-1.0": "ipl 1 0",
    "isc": "isc",
    "lgpl-2.0": "lgpl 2 0(?: only| or later)?",
    "lgpl-2.1": "lgpl 2 1(?: only| or later)?",
    "lgpl-3.0": "lgpl 3 0(?: only| or later)?",
    "libpng": "libpng(?: 2 0)?",
    "lppl-1.3c": "lppl 1 3c",
    "mit": "mit",
    "mit-0": "mit 0",
    "mpl-1.1": "mpl 1 [01]",
    "mpl-2.0": "mpl 2 0(?: no copyleft exception)?",
    "ms-pl": "ms pl",
    "ms-rl": "ms rl",
    "ncsa": "ncsa",
    "odbl-1.0": "odbl 1 0",
    "odc-by-1.0": "odc by 1 0",
    "ofl-1.1": "ofl 1 [01](?: no rfn| rfn)?",
    "osl-3.0": "osl 3 0",
    "pddl-1.0": "pddl 1 0",
    "postgresql": "postgresql",
    "psf-2.0": "psf 2 0",
    "qpl-1.0": "qpl 1 0",
    "sspl-1.0": "sspl 1 0",
    "upl-1.0": "upl 1 0",
    "zlib": "zlib",
    "zpl-2.1": "zpl 2 [01]",
}
IDENTIFIER_WORDS = {label: re.match("[a-z]+", pattern)[0] for label, pattern in IDENTIFIERS.items()}

# Ways to mention a licence, from the surest: (pattern around its names, score, whether identifiers count as names)
FORMS: tuple[tuple[str, float, bool], ...] = (
    ("spdx license identifier (?:{})", 1.0, True),
    ("(?:licensed|released|distributed|redistributed|available|published|provided|shared|covered)"
     "(?: [^ ]+){{0,4}}? under(?: the)?(?: terms| conditions| of| the| and){{0,6}} (?:{})", 0.95, True),
    ("(?:{})", 0.6, False),
)

# Sentences of the licences' own texts and notices: (label, word that gates the pattern, pattern, score)
SENTENCES: tuple[tuple[str, str, str, float], ...] = (
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy", 1.0),
    ("isc", "hereby", "permission to use copy modify and or distribute this software for any purpose", 1.0),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification", 1.0),
    ("bsd-3-clause", "endorse", "may (?:not )?be used to endorse or promote products derived from", 0.9),
    ("bsd-4-clause", "advertising", "all advertising materials mentioning features or use of this software", 0.9),
    ("gpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu", 1.0),
    ("zlib", "implied", "this software is provided as is without any express or implied warranty", 0.8),
    ("unlicense", "unencumbered", "free and unencumbered software released into the public domain", 1.0),
    ("public-domain", "domain", "(?:released into|dedicated to|is in|placed in) the public domain", 0.8),
    ("all-rights-reserved", "reserved", "all rights reserved", 0.7),
    ("proprietary", "confidential", "proprietary and confidential", 0.8),
    ("warranty-disclaimer", "warranty", "without warranty of any kind", 0.5),
)

# Phrases whose every place is counted: label -> (word that gates the phrase, phrase)
PHRASES: dict[str, tuple[str, str]] = {
    "gpl": ("gnu", "gnu general public license"),
    "apache": ("apache", "apache license"),
    "cc-by": ("cc", "cc by"),
    "mit": ("mit", "mit license"),
}

# One of these strings is in every text, in lower case, that any rule can match; "cc by" and
# identifiers after "under" are tested on their own.
TRACES = ("licen", "bsd", "gpl", "cecill", "wtfpl", "cc0", "apache", "commons", "affero", "historical permission",
          "reserved", "public", "hereby", "redistribut", "endorse", "advertising", "warranty", "confidential",
          "permission", "mit no", "attribution")


def rules() -> list[tuple[str, str, str, float, bool]]:
    """All rules in order of priority: (label, gating word, pattern, score, whether it is a counted phrase)."""
    made = [(label, word, phrase, 0.6, True) for label, (word, phrase) in PHRASES.items()]
    made += [(label, word, pattern, score, False) for label, word, pattern, score in SENTENCES]
    for form, score, with_identifiers in FORMS:
        if with_identifiers:
            made += [(label, IDENTIFIER_WORDS[label], form.format(names), score, False) for label, names in IDENTIFIERS.items()]
        made += [(label.removesuffix("-text").removesuffix("-short"), word, form.format(names), score, False)
                 for label, (word, names) in NAMES.items()]
    return made
