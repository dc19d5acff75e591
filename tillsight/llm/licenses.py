"""Recognise software and content licences by their sentences.

A text is cut into sentences; each that speaks of rights is mapped to the
identifier of a known licence sentence. The identifiers, in the order they
occur, are then matched against ordered rules, long licences before the parts
they share with shorter ones. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.common import read_documents


def _spaced(pattern: str) -> str:
    """The pattern with any white space for each blank."""
    return pattern.replace(" ?", r"\s*").replace(" ", r"\s+")


_UNDER = r"(?:released|licensed|distributed|published|available|provided|redistributable) under (?:the terms of |the terms and conditions of )?(?:either (?:of )?)?(?:an? |the )?"
_VERSION = r"(?:,? (?:version|v\.?) ?[\d.]+|[ -][\d.]+)?(?:-only|-or-later|\+)?(?: license)?(?: or (?:\(at your option\) )?(?:any )?later(?: version)?)?"

#: Known sentences of public licences, as patterns over lower-case text; a blank matches any white space. The first match counts.
SENTENCES = {
    # one-line references to a licence
    "mit_reference": _UNDER + r"(?:mit|expat|x11)(?: license| terms)?",
    "apache_reference": _UNDER + r"apache(?: software)?(?: license)?" + _VERSION + r"(?: \(the \"license\"\))?",
    "lgpl_reference": _UNDER + r"(?:gnu )?(?:lesser|library) general public license" + _VERSION + "|" + _UNDER + r"(?:gnu )?lgpl" + _VERSION,
    "agpl_reference": _UNDER + r"(?:gnu )?affero general public license" + _VERSION + "|" + _UNDER + r"(?:gnu )?agpl" + _VERSION,
    "gpl_reference": _UNDER + r"(?:gnu )?general public license" + _VERSION + "|" + _UNDER + r"(?:gnu )?gpl" + _VERSION,
    "bsd2_reference": _UNDER + r"(?:2-clause|two-clause|simplified) bsd(?: license)?|" + _UNDER + r"bsd[ -]2-clause(?: license)?",
    "bsd3_reference": _UNDER + r"(?:3-clause|three-clause|new|modified) bsd(?: license)?|" + _UNDER + r"bsd[ -]3-clause(?: license)?",
    "bsd4_reference": _UNDER + r"(?:4-clause|four-clause|original) bsd(?: license)?|" + _UNDER + r"bsd[ -]4-clause(?: license)?",
    "bsd_reference": _UNDER + r"bsd(?:-style)?(?: license)?",
    "mpl_reference": _UNDER + r"(?:mozilla public license|mpl)" + _VERSION,
    "epl_reference": _UNDER + r"(?:eclipse public license|epl)" + _VERSION,
    "isc_reference": _UNDER + r"isc(?: license)?",
    "unlicense_reference": _UNDER + r"unlicense",
    "zlib_reference": _UNDER + r"zlib(?: license)?",
    "cc0_reference": _UNDER + r"(?:cc0|creative commons zero)(?: license)?" + _VERSION + r"(?: universal)?",
    "cc_by_nc_sa_reference": _UNDER + r"(?:cc[ -]by-nc-sa|creative commons attribution-noncommercial-sharealike)" + _VERSION + r"(?: international)?(?: license)?",
    "cc_by_nc_nd_reference": _UNDER + r"(?:cc[ -]by-nc-nd|creative commons attribution-noncommercial-noderivatives)" + _VERSION + r"(?: international)?(?: license)?",
    "cc_by_nc_reference": _UNDER + r"(?:cc[ -]by-nc|creative commons attribution-noncommercial)" + _VERSION + r"(?: international)?(?: license)?",
    "cc_by_sa_reference": _UNDER + r"(?:cc[ -]by-sa|creative commons attribution-sharealike)" + _VERSION + r"(?: international)?(?: license)?",
    "cc_by_nd_reference": _UNDER + r"(?:cc[ -]by-nd|creative commons attribution-noderivatives)" + _VERSION + r"(?: international)?(?: license)?",
    "cc_by_reference": _UNDER + r"(?:cc[ -]by|creative commons attribution)" + _VERSION + r"(?: international)?(?: license)?",
    # sentences of full licence texts and notices
    "mit_grant": r"permission is hereby granted, free of charge, to any person obtaining a copy .* subject to the following conditions",
    "mit_notice": r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "mit_warranty": r"the software is provided \"as is\", without warranty of any kind, express or implied, .* noninfringement",
    "mit_liability": r"in no event shall the authors or copyright holders be liable for any claim, .* dealings in the software",
    "isc_grant": r"permission to use, copy, modify,? and(?:/or)? distribute this software for any purpose with or without fee is hereby granted, .* appear in all copies",
    "isc_warranty": r"the software is provided \"as is\" and the author disclaims all warranties .* fitness",
    "bsd_grant": r"redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd_source": r"redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice, .* provided with the distribution",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment",
    "bsd_endorsement": r"neither the name of .* may be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd_warranty": r"this software is provided by .* \"as is\" and any express or implied warranties, .* are disclaimed",
    "apache_notice": r"you may not use this file except in compliance with the license",
    "apache_warranty": r"unless required by applicable law or agreed to in writing, software distributed under the license is distributed on an \"as is\" basis, .* express or implied",
    "gpl_notice": r"this program is free software[:;] you can redistribute it and/or modify it under the terms of the gnu general public license .* (?:free software foundation)?.*",
    "lgpl_notice": r"this (?:library|program) is free software[:;] you can redistribute it and/or modify it under the terms of the gnu (?:lesser|library) general public license .*",
    "gpl_warranty": r"this (?:program|library) is distributed in the hope that it will be useful, but without any warranty",
    "mpl_notice": r"this source code form is subject to the terms of the mozilla public license, v\. ?[\d.]+",
    "unlicense_grant": r"this is free and unencumbered software released into the public domain",
    "zlib_warranty": r"this software is provided 'as-is', without any express or implied warranty",
    "zlib_grant": r"permission is granted to anyone to use this software for any purpose, including commercial applications, .* restrictions",
    "all_rights_reserved": r"(?:copyright .*)?all rights reserved",
}

#: Licences as ordered sequences of sentence identifiers; earlier rules take their sentences first.
RULES = [
    ("BSD-4-Clause", ["bsd_grant", "bsd_source", "bsd_binary", "bsd_advertising", "bsd_endorsement", "bsd_warranty"]),
    ("BSD-3-Clause", ["bsd_grant", "bsd_source", "bsd_binary", "bsd_endorsement", "bsd_warranty"]),
    ("BSD-2-Clause", ["bsd_grant", "bsd_source", "bsd_binary", "bsd_warranty"]),
    ("MIT", ["mit_grant", "mit_notice", "mit_warranty", "mit_liability"]),
    ("MIT", ["mit_grant", "mit_notice", "mit_warranty"]),
    ("ISC", ["isc_grant", "isc_warranty"]),
    ("Zlib", ["zlib_warranty", "zlib_grant"]),
    ("Apache", ["apache_reference", "apache_notice", "apache_warranty"]),
    ("LGPL", ["lgpl_notice", "gpl_warranty"]),
    ("GPL", ["gpl_notice", "gpl_warranty"]),
    ("LGPL", ["lgpl_notice"]),
    ("GPL", ["gpl_notice"]),
    ("MPL", ["mpl_notice"]),
    ("Unlicense", ["unlicense_grant"]),
    ("MIT", ["mit_reference"]),
    ("Apache", ["apache_reference"]),
    ("LGPL", ["lgpl_reference"]),
    ("AGPL", ["agpl_reference"]),
    ("GPL", ["gpl_reference"]),
    ("BSD-2-Clause", ["bsd2_reference"]),
    ("BSD-3-Clause", ["bsd3_reference"]),
    ("BSD-4-Clause", ["bsd4_reference"]),
    ("BSD", ["bsd_reference"]),
    ("MPL", ["mpl_reference"]),
    ("EPL", ["epl_reference"]),
    ("ISC", ["isc_reference"]),
    ("Unlicense", ["unlicense_reference"]),
    ("Zlib", ["zlib_reference"]),
    ("CC0", ["cc0_reference"]),
    ("CC-BY-NC-SA", ["cc_by_nc_sa_reference"]),
    ("CC-BY-NC-ND", ["cc_by_nc_nd_reference"]),
    ("CC-BY-NC", ["cc_by_nc_reference"]),
    ("CC-BY-SA", ["cc_by_sa_reference"]),
    ("CC-BY-ND", ["cc_by_nd_reference"]),
    ("CC-BY", ["cc_by_reference"]),
]

_NAMES = r"mit|expat|x11|apache|gnu|[al]?gpl|lesser|library general|affero|general public|(?:2|two|3|three|4|four)-clause|simplified|new bsd|modified bsd|original bsd|bsd|mozilla|mpl|eclipse|epl|unlicense|zlib|isc|cc0|cc[ -]by|creative commons"
_SPEAKS_OF_RIGHTS = _spaced(_UNDER + rf"(?:{_NAMES})\b") + r"|licen[cs]e|permission|redistribut|warrant|liable|public domain|rights reserved|copyright notice|endorse|acknowledg|\bspdx:"
#: Words before a reference that turn it round.
_DENIED = r"(?:\bnot|\bnever|n't|\bcannot|\bno longer)(?:\s(?:be|been|yet))?\s"
#: What parts the licences that one sentence names.
_BETWEEN_NAMES = _spaced(rf"(?: ?/ ?| ?, ?(?:and/or |and |or )?| (?:and/or|and|or) )(?:under )?(?:either )?(?:an? |the )?(?=(?:{_NAMES})\b)")
#: A machine-readable tag with its expression of identifiers.
_TAG = r"\bspdx(?:-license-identifier)?:\s*([\w.+() -]+)"
#: Families whose name has the version in full or, for the last, without its zero.
_FULL_VERSION = r"\b(Apache|MPL|EPL|CC0|CC-BY[A-Z-]*)-(\d)(?![.\d])"
_SHORT_VERSION = r"\b([AL]?GPL-\d)\.0\b"
_COMMENT_MARKS = r"(?m)^[ \t]*(?:#+|//+|/\*+|\*+/?|--+|;+|%+|<!--|>+)[ \t]*"
_SENTENCE_END = r"(?<=[.!?])\s+|(?<=:)[ \t]*\n|\n[ \t]*\n"


def _identify(sentence: Column) -> Column:
    """Identifier and version of a sentence, e.g. ``gpl_reference@3``; ``unknown`` if no known sentence is in it.

    A reference to a licence may stand anywhere in the sentence, and only its own words tell the version. Any other known
    sentence starts where the sentence or one of its lines does, since a line above may lack its full stop.
    """
    version = lambda text: F.regexp_extract(text, r"(?:version|v\.?|license|gpl|cc0|by[a-z-]*|apache|attribution[a-z-]*|zero|mpl|epl)[,-]?\s*(\d+(?:\.\d+)*)", 1)
    tag = F.regexp_extract(sentence, "^" + _TAG, 1)
    found = F.when(tag != "", F.concat(F.lit("spdx_tag@"), tag)).otherwise(F.concat(F.lit("unknown@"), version(sentence)))
    for name, pattern in reversed(SENTENCES.items()):
        spaced = _spaced(pattern)
        if name.endswith("_reference"):
            named = spaced.replace(_spaced(_UNDER), f"(?:{_spaced(_UNDER)}|^spdx:)")
            reference = rf"(?<!{_DENIED})(?<![\w-])(?:{named})(?![\w-])"
            found = F.when(sentence.rlike(reference), F.concat(F.lit(f"{name}@"), version(F.regexp_extract(sentence, reference, 0)))).otherwise(found)
            continue
        lead = r"(?s)(?:^|\n|\|)\s*(?:(?:this|the|all)\s+(?:[\w-]+\s+){1,3}(?:is|are|may\s+be)\s+)?"
        found = F.when(sentence.rlike(f"{lead}(?:{spaced})[\\s.:;,!|#%*/\"']*(?:$|\\n)"), F.concat(F.lit(f"{name}@"), version(sentence))).otherwise(found)
    return found


def _one_licence_each(sentence: Column) -> Column:
    """The sentence cut so that each part refers to one licence: lists of names, and the identifiers of a tag."""
    expression = F.regexp_replace(F.array_join(F.regexp_extract_all(sentence, F.lit(_TAG), F.lit(1)), " "), r"\bwith\s+[\w.+-]+", "")
    names = F.filter(F.regexp_extract_all(expression, F.lit(r"\w[\w.+-]*"), F.lit(0)), lambda name: ~name.isin("or", "and"))
    others = F.filter(F.array(F.regexp_replace(sentence, _TAG, "")), lambda rest: rest.rlike(_SPEAKS_OF_RIGHTS))
    listed = F.split(F.regexp_replace(sentence, _BETWEEN_NAMES, "\u0001licensed under "), "\u0001")
    refers, denied = (sentence.rlike(lead + _spaced(_UNDER)) for lead in ("", _DENIED))
    return (
        F.when(sentence.rlike(_TAG), F.concat(F.transform(names, lambda name: F.concat(F.lit("spdx:"), name)), others))
        .when(refers & ~denied, listed).otherwise(F.array(sentence))
    )


def _apply_rules(sequence: Column) -> Column:
    """Replace each rule's run of identifiers by ``=licence-version=``, in the order of the rules."""
    for licence, parts in RULES:
        run = " ".join(rf"{part}@([\w.+-]*)" for part in parts)
        version = "".join(f"${i + 1}" for i in range(1 if len(parts) < 3 or licence == "Apache" else 0))
        sequence = F.regexp_replace(sequence, rf"(?<=^| ){run}(?= |$)", f"={licence}-{version}=")
    sequence = F.regexp_replace(sequence, r"(?<=^| )spdx_tag@([\w.+-]*)", "=$1=")
    return F.regexp_replace(F.regexp_replace(sequence, _FULL_VERSION, "$1-$2.0"), _SHORT_VERSION, "$1")


def find_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, licenses, sentences, n_unmatched``.

    ``licenses`` names each licence once, in order of appearance and with its
    version where the text states one. ``sentences`` lists the identifiers in
    order; ``n_unmatched`` counts sentences that speak of rights but belong to
    no recognised licence, such as one that denies a licence. A sentence or tag that names several counts
    once for each. Repeated rows give repeated results. Null, empty and unlicensed texts have empty lists.
    """
    plain = F.regexp_replace(F.translate(F.lower("text"), "“”`´’‘", "\"\"''''"), _COMMENT_MARKS, "")
    sentences = F.filter(F.split(F.regexp_replace(plain, "licence", "license"), _SENTENCE_END), lambda s: s.rlike(_SPEAKS_OF_RIGHTS))
    sentences = F.flatten(F.transform(sentences, _one_licence_each))
    speaks = F.col("text").rlike(f"(?i){_SPEAKS_OF_RIGHTS}")
    none = F.array().cast("array<string>")
    matched = F.regexp_extract_all("matched", F.lit("=([^=]*[^=-])-?="), F.lit(1))
    return (
        docs.select("doc_id", F.when(speaks, F.transform(sentences, _identify)).otherwise(none).alias("found"))
        .withColumn("matched", F.when(F.size("found") > 0, _apply_rules(F.array_join("found", " "))).otherwise(""))
        .select(
            "doc_id",
            F.array_distinct(matched).alias("licenses"),
            F.transform("found", lambda s: F.regexp_replace(s, "@.*", "")).alias("sentences"),
            F.regexp_count("matched", F.lit("@")).cast("long").alias("n_unmatched"))
    )


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences each document states."""
    return find_licenses(read_documents(spark, tables_dir))
