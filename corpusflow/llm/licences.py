"""Licence recognition by sentences and ordered rules.

A text is normalised and searched for known licence sentences, which must begin
and end where a sentence or line of the text does. Line breaks, comment marks and
stops inside them do not matter, so wrapped and commented notices are found.
Common openings ('This project is licensed under') and references to a licence
file may surround a name, so it is known however it is introduced. The
identifiers found, in the order of the text, are matched against licence rules: a
rule names identifiers that must follow each other, other sentences in between
allowed. Everything is an expression over one row, so no text is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.common import let, text_or_empty

# Known licence sentences, normalised: lower case, letters and digits with
# single spaces, points kept inside version numbers, and without the openings
# and references below.
SENTENCES = {
    "mit-name": ["mit license", "mit license mit"],
    "permission-granted": [
        "permission is hereby granted free of charge to any person obtaining a copy of this"
        " software and associated documentation files the software to deal in the software"
        " without restriction including without limitation the rights to use copy modify merge"
        " publish distribute sublicense and or sell copies of the software and to permit persons"
        " to whom the software is furnished to do so subject to the following conditions",
    ],
    "notice-in-copies": [
        "the above copyright notice and this permission notice shall be included in all copies"
        " or substantial portions of the software",
    ],
    "apache-name": [
        "apache license 2.0",
        "apache 2.0 license",
        "apache license version 2.0",
        "apache license version 2.0 the license",
        "apache license version 2.0 january 2004 http www apache org licenses",
    ],
    "apache-compliance": [
        "you may not use this file except in compliance with the license",
    ],
    "gpl-3-name": [
        "gnu general public license version 3",
        "gnu general public license v3.0",
        "gnu general public license version 3 29 june 2007",
    ],
    "gpl-2-name": [
        "gnu general public license version 2",
        "gnu general public license v2.0",
        "gnu general public license version 2 june 1991",
    ],
    "gpl-redistribute-3": [
        "this program is free software you can redistribute it and or modify it under the terms"
        " of the gnu general public license as published by the free software foundation either"
        " version 3 of the license or at your option any later version",
    ],
    "gpl-redistribute-2": [
        "this program is free software you can redistribute it and or modify it under the terms"
        " of the gnu general public license as published by the free software foundation either"
        " version 2 of the license or at your option any later version",
    ],
    "bsd-redistribution": [
        "redistribution and use in source and binary forms with or without modification are"
        " permitted provided that the following conditions are met",
    ],
    "bsd-no-endorsement": [
        "neither the name of the copyright holder nor the names of its contributors may be used"
        " to endorse or promote products derived from this software without specific prior"
        " written permission",
    ],
    "lgpl-redistribute-2.1": [
        "this library is free software you can redistribute it and or modify it under the terms"
        " of the gnu lesser general public license as published by the free software foundation"
        " either version 2.1 of the license or at your option any later version",
    ],
    "lgpl-redistribute-3": [
        f"this {work} is free software you can redistribute it and or modify it under the terms"
        " of the gnu lesser general public license as published by the free software foundation"
        " either version 3 of the license or at your option any later version"
        for work in ("library", "program")
    ],
    "agpl-redistribute-3": [
        "this program is free software you can redistribute it and or modify it under the terms"
        " of the gnu affero general public license as published by the free software foundation"
        " either version 3 of the license or at your option any later version",
    ],
    "isc-permission": [
        f"permission to use copy modify {and_} distribute this software for any purpose with or"
        " without fee is hereby granted provided that the above copyright notice and this"
        " permission notice appear in all copies"
        for and_ in ("and", "and or")
    ],
    "unlicense": ["this is free and unencumbered software released into the public domain"],
    "epl-2-name": [
        "eclipse public license 2.0",
        "eclipse public license v2.0",
        "eclipse public license version 2.0",
        "eclipse public license 2.0 which is available at https www eclipse org legal epl 2.0",
    ],
    "mpl-2-name": [
        "this source code form is subject to the terms of the mozilla public license v 2.0",
        "mozilla public license 2.0",
        "mozilla public license version 2.0",
    ],
    "cc-by-4": ["cc by 4.0", "creative commons attribution 4.0 international license"],
    "cc-by-sa-4": [
        "cc by sa 4.0",
        "creative commons attribution sharealike 4.0 international license",
    ],
    "cc-by-nc-4": [
        "cc by nc 4.0",
        "creative commons attribution noncommercial 4.0 international license",
    ],
    "cc0": ["cc0 1.0", "cc0 1.0 universal", "this work is dedicated to the public domain"],
    "all-rights-reserved": ["all rights reserved"],
}

# Short identifiers of licences, as source files state them.
SHORT_IDENTIFIERS = {
    "MIT": ["mit"],
    "Apache-2.0": ["apache 2.0"],
    "GPL-3.0": ["gpl 3.0", "gpl 3.0 only", "gpl 3.0 or later"],
    "GPL-2.0": ["gpl 2.0", "gpl 2.0 only", "gpl 2.0 or later"],
    "LGPL-3.0": ["lgpl 3.0", "lgpl 3.0 only", "lgpl 3.0 or later"],
    "LGPL-2.1": ["lgpl 2.1", "lgpl 2.1 only", "lgpl 2.1 or later"],
    "AGPL-3.0": ["agpl 3.0", "agpl 3.0 only", "agpl 3.0 or later"],
    "BSD-3-Clause": ["bsd 3 clause"],
    "BSD-2-Clause": ["bsd 2 clause"],
    "ISC": ["isc"],
    "EPL-2.0": ["epl 2.0"],
    "MPL-2.0": ["mpl 2.0"],
    "Unlicense": ["unlicense"],
    "CC-BY-4.0": ["cc by 4.0"],
    "CC-BY-SA-4.0": ["cc by sa 4.0"],
    "CC-BY-NC-4.0": ["cc by nc 4.0"],
    "CC0-1.0": ["cc0 1.0"],
}
SENTENCES |= {
    f"identifier-{licence}": [f"spdx license identifier {form}" for form in forms]
    for licence, forms in SHORT_IDENTIFIERS.items()
}

# How a sentence may lead to the name of a licence, and refer to its file after it.
OPENING = (
    r"(?:(?:(?:this|the) (?:project|work|software|program|library|package|module|code|source code|file|"
    r"text|document|content|repository)|it) is |this program and the accompanying materials are )?"
    r"(?:dual )?(?:licensed|released|distributed|published|available|made available|provided) under "
    r"(?:the terms of )?(?:(?:the|an?) )?|the (?=mit |apache |gnu |mozilla |eclipse )"
)
REFERENCE = (
    r" (?:see|as found in|which can be found in) (?:the )?(?:(?:accompanying|included|attached) )?"
    r"(?:licen[sc]e|copying)(?: (?:txt|md))?(?: file)?(?: for (?:more |the )?(?:details|information|full text))?"
)

# Licence rules: identifiers that follow each other in the text. The first rule
# of a licence is its full text, later ones are its short forms.
RULES = [
    ("MIT", ["permission-granted", "notice-in-copies"]),
    ("MIT", ["mit-name"]),
    ("Apache-2.0", ["apache-name", "apache-compliance"]),
    ("Apache-2.0", ["apache-name"]),
    ("GPL-3.0", ["gpl-redistribute-3"]),
    ("GPL-3.0", ["gpl-3-name"]),
    ("GPL-2.0", ["gpl-redistribute-2"]),
    ("GPL-2.0", ["gpl-2-name"]),
    ("LGPL-2.1", ["lgpl-redistribute-2.1"]),
    ("LGPL-3.0", ["lgpl-redistribute-3"]),
    ("AGPL-3.0", ["agpl-redistribute-3"]),
    ("ISC", ["isc-permission"]),
    ("EPL-2.0", ["epl-2-name"]),
    ("Unlicense", ["unlicense"]),
    ("BSD-3-Clause", ["bsd-redistribution", "bsd-no-endorsement"]),
    ("BSD-2-Clause", ["bsd-redistribution"]),
    ("MPL-2.0", ["mpl-2-name"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("CC0-1.0", ["cc0"]),
    ("proprietary", ["all-rights-reserved"]),
    *[(licence, [f"identifier-{licence}"]) for licence in SHORT_IDENTIFIERS],
]
# A rule that another one includes: the longer one replaces it.
REPLACED_BY = {"BSD-2-Clause": "BSD-3-Clause"}

# A word that every known sentence has; other texts are not searched.
_TELLING = "licen[sc]e|redistribut|copyright|rights reserved|public domain|permission is"
# A short identifier ends with its line, whatever follows.
_SENTENCE_END = (
    r"(?<=[.:;!?])\s+|\n\s*\n|\n(?=\s*[\p{Lu}*#/-])|\n(?<=SPDX-License-Identifier: [^\n]{1,40}\n)"
)


def normalised_text(text: Column) -> Column:
    """Lower case, letters, digits and inner points; one line feed between
    sentences and one space between other words."""
    cut = F.regexp_replace(text, _SENTENCE_END, "\x1e")
    plain = F.regexp_replace(
        F.lower(cut), r"[^\p{L}\p{N}.\x1e]+|\.(?!\p{N})|(?<!\p{N})\.", " "
    )
    return F.trim(F.regexp_replace(F.regexp_replace(plain, " *\x1e[ \x1e]*", "\n"), " +", " "))


def _over_lines(pattern: str) -> str:
    """A pattern of words that may also be parted by line feeds."""
    return pattern.replace(" ", r"[ \n]")


def licence_sentences(text: Column, sentences: dict[str, list[str]] = SENTENCES) -> Column:
    """Identifiers of the known licence sentences of a text, in its order."""
    names = {form: name for name, forms in sentences.items() for form in forms}
    known = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    # Longer forms first: a shorter one may begin them.
    forms = "|".join(
        _over_lines(form.replace(".", r"\.")) for form in sorted(names, key=len, reverse=True)
    )
    sentence = rf"(?:{_over_lines(OPENING)})?({forms})(?:{_over_lines(REFERENCE)})?"
    found = F.regexp_extract_all(
        normalised_text(text), F.lit(rf"(?<![^\n]){sentence}(?![^\n])"), F.lit(1)
    )
    return F.transform(found, lambda s: F.element_at(known, F.translate(s, "\n", " ")))


def _follows_rule(names: Column, rule: list[str]) -> Column:
    """Whether ``names`` has the rule's identifiers in order: the number of
    leading identifiers found so far grows by one at each next match."""
    wanted = F.array(*[F.lit(name) for name in rule])
    reached = F.aggregate(
        names, F.lit(0), lambda n, name: n + (F.get(wanted, n).eqNullSafe(name)).cast("int")
    )
    return reached == len(rule)


def matched_licences(names: Column, rules: list[tuple[str, list[str]]] = RULES) -> Column:
    """Distinct licences whose rules fit the identifier sequence, in rule order."""
    hits = F.array(*[F.when(_follows_rule(names, rule), F.lit(licence)) for licence, rule in rules])
    found = F.array_distinct(F.filter(hits, lambda licence: licence.isNotNull()))
    return reduce(
        lambda kept, pair: F.when(
            F.array_contains(kept, pair[1]), F.array_remove(kept, pair[0])
        ).otherwise(kept),
        REPLACED_BY.items(),
        found,
    )


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licences named in each row's whole text.

    Returns ``(doc_id, sentence_ids, licences)``, one row per input row; both
    arrays are empty for texts without a known licence sentence, and for null
    and empty texts. Repeated sentences appear as often as they occur. Other
    columns are not read; an empty table gives an empty result.
    """
    text = text_or_empty(F.col(text_col))
    none = F.array().cast("array<string>")
    names = F.when(F.rlike(F.lower(text), F.lit(_TELLING)), licence_sentences(text)).otherwise(none)
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.explode(F.array(names)).alias("sentence_ids"),
    ).withColumn(
        "licences",
        F.when(F.size("sentence_ids") > 0, let(F.col("sentence_ids"), lambda names: matched_licences(names))).otherwise(
            none
        ),
    )
