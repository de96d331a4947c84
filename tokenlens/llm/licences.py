"""Licence scans by sentence rules.

A text is cut into sentences, each is normalised, and the known ones become identifiers. A known
sentence may be wrapped over several lines, or be one line or clause of a longer one. The
sequence of a document's identifiers is then matched against ordered licence rules, longest
first. All steps are Spark expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Where sentences end: at blank lines, and at white space after a full stop, ! or ?.
SENTENCE_END = r"\r?\n[^\S\n]*\n\s*|(?<=[.!?])\s+"
#: What stands between the licences of an SPDX expression.
SPDX_JOINT = r"(?<=SPDX-License-Identifier:[^\n]{1,200})\s+(?:OR|AND)\s+"
#: Licences that an SPDX line may name.
SPDX = (
    "0BSD AFL-3.0 AGPL-3.0 AGPL-3.0-only AGPL-3.0-or-later Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CC0-1.0"
    " CC-BY-4.0 CC-BY-NC-4.0 CC-BY-SA-4.0 CDDL-1.0 EPL-1.0 EPL-2.0 EUPL-1.2 GPL-2.0 GPL-2.0-only GPL-2.0-or-later GPL-3.0"
    " GPL-3.0-only GPL-3.0-or-later ISC LGPL-2.1 LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0 LGPL-3.0-only LGPL-3.0-or-later MIT"
    " MIT-0 MPL-2.0 MS-PL OFL-1.1 PostgreSQL Python-2.0 Unlicense WTFPL Zlib"
).split()

#: Words of which every licence sentence holds one; other sentences aren't normalised.
HINT = r"(?i)licen[sc]|copyright|warrant|permi(?:t|ssion)|rights reserved|public domain|redistribut|liab|spdx"

#: GNU licences: the words of the name before "public license", and the versions in normalised form.
GNU = {"GPL": ("general", ("2", "3")), "LGPL": ("lesser general", ("2 1", "3")), "AGPL": ("affero general", ("3",))}
#: What their notices start and end with; those of the second kind allow no later version.
GNU_START = r"(?:this )?[a-z0-9]+ is free software you can redistribute it and or modify it under the terms of"


def gnu_notices() -> dict[str, tuple[str, str]]:
    """Identifier: licence and sentence pattern of each GNU licence's notice."""
    out = {}
    for short, (name, versions) in GNU.items():
        for version in versions:
            licence = f"{short}-{version.replace(' ', '.') if ' ' in version else version + '.0'}"
            notice = f"{GNU_START} the gnu {name} public license as published by .*version {version} of the license"
            out[f"{licence.lower()}-later"] = f"{licence}-or-later", f"{notice} or (?:at your option )?any later version"
            out[f"{licence.lower()}-notice"] = licence, notice
    return out


#: Identifier: pattern of the normalised sentence (lower case, single blanks, no punctuation).
SENTENCES = {
    **{f"spdx-{x}": f"spdx license identifier {re.sub('[^a-z0-9]+', ' ', x.lower())}(?: with .*)?" for x in SPDX},
    "spdx": r"spdx license identifier .*",
    "apache2": r"(?:this .*)?(?:is )?licensed under (?:the )?apache license version 2 0(?: the license)?",
    "apache2-comply": r"you may not use this file except in compliance with the license",
    "apache2-basis": r"unless required by applicable law .* distributed on an as is basis .*",
    "mit": r"(?:this .*)?(?:is )?(?:released|licensed|distributed) under (?:the terms of )?the mit licen[sc]e",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy .*",
    "mit-notice": r"the above copyright notice and this permission notice shall be included .*",
    "as-is": r"(?:the|this) software is provided (?:by .* )?as is .*",
    "gpl2": r"(?:this .*)?(?:is )?licensed under the gnu general public license version 2",
    "gpl3": r"(?:this .*)?(?:is )?licensed under the gnu general public license version 3",
    **{k: pattern for k, (_, pattern) in gnu_notices().items()},
    "gpl-hope": r"this program is distributed in the hope that it will be useful .*",
    "cc-by-nc4": r"(?:this .*)?(?:is )?licensed under (?:a |the )?(?:cc by nc|creative commons attribution noncommercial) 4 0.*",
    "cc-by4": r"(?:this .*)?(?:is )?licensed under (?:a |the )?(?:cc by|creative commons attribution) 4 0.*",
    "bsd-grant": r"redistribution and use in source and binary forms .* are permitted .*",
    "bsd-source": r"(?:1 )?redistributions of source code must retain the above copyright notice .*",
    "bsd-binary": r"(?:2 )?redistributions in binary form must reproduce the above copyright notice .*",
    "bsd-name": r"(?:3 )?neither the name of .* may be used to endorse .*",
    "mpl2": r"this source code form is subject to the terms of the mozilla public license v(?:ersion)?(?: 2 0)?",
    "isc": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided .*",
    "boost": r"(?:.* )?distributed under the boost software license version 1 0",
    "zlib": r"permission is granted to anyone to use this software for any purpose including commercial applications .*",
    "epl2": r"this program and the accompanying materials are made available under the terms of the eclipse public license (?:v|version )?2 0.*",
    "unlicense": r"this is free and unencumbered software released into the public domain",
    "ofl": r"this font software is licensed under the sil open font license version 1 1",
    "cc-by-sa4": r"(?:this .*)?(?:is )?licensed under (?:a |the )?(?:cc by sa|creative commons attribution sharealike) 4 0.*",
    "public-domain": r"(?:this .*)?(?:is |has been )?(?:released|dedicated|placed) (?:in|into|to) the public domain",
    "all-rights": r"(?:copyright .*)?all rights reserved",
}

#: Licence: the sentences that stand for it, in this order. Of rules that fit at one place, the first wins.
RULES = {
    "BSD-3-Clause": ("bsd-grant", "bsd-source", "bsd-binary", "bsd-name"),
    "BSD-2-Clause": ("bsd-grant", "bsd-source", "bsd-binary"),
    "MIT": ("mit-grant", "mit-notice"),
    "Apache-2.0": ("apache2",),
    "GPL-3.0": ("gpl3",),
    "GPL-2.0": ("gpl2",),
    **{licence: (k,) for k, (licence, _) in gnu_notices().items() if licence not in ("GPL-2.0", "GPL-3.0")},
    "GPL-2.0-notice": ("gpl-2.0-notice",),
    "GPL-3.0-notice": ("gpl-3.0-notice",),
    "MPL-2.0": ("mpl2",),
    "ISC": ("isc",),
    "BSL-1.0": ("boost",),
    "Zlib": ("zlib",),
    "EPL-2.0": ("epl2",),
    "Unlicense": ("unlicense",),
    "OFL-1.1": ("ofl",),
    "CC-BY-SA-4.0": ("cc-by-sa4",),
    "CC-BY-NC-4.0": ("cc-by-nc4",),
    "CC-BY-4.0": ("cc-by4",),
    "MIT-short": ("mit",),
    "Public-domain": ("public-domain",),
    "All-rights-reserved": ("all-rights",),
    **{f"SPDX-{x}": (f"spdx-{x}",) for x in SPDX},
}

#: Names under which short and long forms of a licence are reported together.
REPORTED = {"MIT-short": "MIT", "GPL-2.0-notice": "GPL-2.0", "GPL-3.0-notice": "GPL-3.0"} | {f"SPDX-{x}": x.removesuffix("-only") for x in SPDX}

#: The patterns for sentences in which line breaks and semicolons are kept as line breaks.
WRAPPED = {k: p.replace(" ", r"[ \n]").replace(".*", r"[a-z0-9 \n]*?") for k, p in SENTENCES.items()}


def normalised(sentence: Column) -> Column:
    words = F.regexp_replace(F.lower(sentence), r"[^a-z0-9\n;]+", " ")
    return F.btrim(F.regexp_replace(words, r" ?[\n;][\n; ]*", "\n"), F.lit(" \n"))


def licences_of(sequence: Column) -> Column:
    """The licences whose rules match the sequence of identifiers, in order, each once.

    Identifiers between those of a rule aren't allowed. Each is used by one rule only.
    """
    text = F.concat(F.lit(" "), F.array_join(sequence, "  "), F.lit(" "))
    for name, ids in RULES.items():
        text = F.replace(text, F.lit(" " + "  ".join(ids) + " "), F.lit(f" ={REPORTED.get(name, name)} "))
    found = F.regexp_extract_all(text, F.lit(r" =(\S+)"), F.lit(1))
    return F.array_distinct(found)


def scan_licences(docs: DataFrame) -> DataFrame:
    """(doc_id, licences, sentences) for every distinct document that holds a licence sentence.

    `sentences` lists the identifiers in the order of the text. `licences` is empty when they
    fit no rule, such as a disclaimer alone.

    A null or empty text has no sentences and gives no row. Repeated rows give one row; two
    texts under one doc_id give two; a null doc_id is returned as such. Other columns are
    ignored. An empty table gives no rows.
    """
    rule = F.coalesce(*[F.when(F.col("found").rlike(f"^(?:{p})$"), F.lit(k)) for k, p in WRAPPED.items()])
    any_rule = F.lit(f"(?m)^(?:{'|'.join(WRAPPED.values())})$")
    sentences = docs.where(F.col("text").rlike(HINT)).select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), 
        F.posexplode(F.split(F.regexp_replace("text", SPDX_JOINT, "\nSPDX-License-Identifier: "), SENTENCE_END)),
    )
    known = sentences.where(F.col("col").rlike(HINT)).select(
        "doc_id", "text_hash", "pos", F.posexplode(F.regexp_extract_all(normalised(F.col("col")), any_rule, F.lit(0))).alias("part", "found")
    )
    known = known.withColumn("id", rule).where("id is not null")
    ordered = F.array_sort(F.collect_set(F.struct("pos", "part", "id")))["id"].alias("sentences")
    found = known.groupBy("doc_id", "text_hash").agg(ordered)
    return found.select("doc_id", licences_of(F.col("sentences")).alias("licences"), "sentences")
