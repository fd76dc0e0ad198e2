"""Licence recognition: known sentences become identifiers, and ordered rules match their sequence.

Only texts with a licence word are split. Their lines and their sentences across line ends are read as two
sequences, so that both single notices and wrapped licence texts are recognised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.common import documents

#: SPDX licence values, in lower case.
SPDX = {
    "Apache-2.0": r"apache-2\.0", "MIT": "mit", "ISC": "isc", "BSD-3-Clause": "bsd-3-clause", "BSD-2-Clause": "bsd-2-clause",
    "GPL-3.0": r"gpl-3\.0(?:-only|-or-later|\+)?", "GPL-2.0": r"gpl-2\.0(?:-only|-or-later|\+)?",
    "LGPL": r"lgpl-[23]\.[01](?:-only|-or-later|\+)?", "AGPL": r"agpl-[13]\.0(?:-only|-or-later|\+)?", "MPL-2.0": r"mpl-2\.0",
    "CC-BY-NC-4.0": r"cc-by-nc-4\.0", "CC-BY-SA-4.0": r"cc-by-sa-4\.0", "CC-BY-4.0": r"cc-by-4\.0",
}
#: A tag with an expression of values, up to one of them, and what may not follow that value.
TAG, TAG_END = r"spdx-license-identifier: ?\(*(?:[a-z0-9.+-]+\)* (?:or|and|with) \(*)*", r"(?![a-z0-9+-]|\.[a-z0-9])"
#: A statement up to the name of its licence, after other names if there are several.
UNDER = (r".*\b(?:released|licensed|distributed|available|published|provided|covered)(?: \w+)? under"
         r"(?: (?:the|an?|either|both|of|terms|conditions|and|or|apache|mit|bsd|gpl|license,?|version|2\.0,?))*? ")
#: A statement that something is not under a licence, up to the end of its clause.
DENIED = (r"\b(?:not|never|no longer)(?: \w+)? (?:released|licensed|distributed|available|published|provided|covered)(?: \w+)? under "
          r".*?(?= but |[,;]|$)")
GPL = r".*\b(?:gnu general public license|gpl)(?: \((?:gnu )?gpl\))?[ ,-]*(?:version |v\.? ?)?"
#: Sentence identifier: pattern over normalised sentences (lower case, words and version numbers only).
SENTENCES = {
    "apache2": UNDER + r"apache(?: software)? license,? ?(?:version |v\.? ?)?2(?:\.0)?\b.*|apache license,? version 2\.0, january 2004.*",
    "apache2-url": r".*apache\.org/licenses/license-2\.0.*",
    "mit-name": UNDER + r"mit(?: licen[sc]e)?(?![\w-]).*|(?:the )?mit license(?: \(mit\))?|licen[sc]e: (?:the )?mit(?: license)?",
    "mit-grant": r".*permission is hereby granted, free of charge, to any person obtaining a copy of this software.*",
    "mit-notice": r".*the above copyright notice and this permission notice shall be included in all.*copies.*",
    "isc-grant": r".*permission to use, copy, modify, and/?(?:or)? ?distribute this software for any purpose with or without fee is hereby granted.*",
    "isc-name": UNDER + r"isc(?: licen[sc]e)?(?![\w-]).*",
    "bsd3-name": UNDER + r"(?:bsd[ -]3-clause|3-clause bsd|(?:new|modified) bsd)\b.*",
    "bsd2-name": UNDER + r"(?:bsd[ -]2-clause|2-clause bsd|simplified bsd)\b.*",
    "zlib-grant": r".*permission is granted to anyone to use this software for any purpose, including commercial applications.*",
    "zlib-name": UNDER + r"zlib(?: licen[sc]e)?(?![\w-]).*",
    "boost": UNDER + r"boost software license.*|boost software license.*version 1\.0.*",
    "epl": UNDER + r"eclipse public license.*|eclipse public license.*",
    "unlicense": r".*this is free and unencumbered software released into the public domain.*|" + UNDER + r"unlicense\b.*",
    "cc0": r".*waived all copyright and related or neighbou?ring rights.*|" + UNDER + r"(?:cc0|creative commons zero)\b.*|cc0 1\.0 universal.*",
    "bsd-grant": r".*redistribution and use in source and binary forms, with or without modification, are permitted.*",
    "bsd-source": r".*redistributions of source code must retain the above copyright notice.*",
    "bsd-binary": r".*redistributions in binary form must reproduce the above copyright notice.*",
    "bsd-names": r".*neither the name of.*may be used to endorse or promote products.*",
    "gpl3": GPL + r"3\b.*|.*gnu general public license.*\bversion 3 of the license.*|.*version 3 (?:or later )?of the gnu general public license.*",
    "gpl2": GPL + r"2\b.*|.*gnu general public license.*\bversion 2 of the license.*|.*version 2 (?:or later )?of the gnu general public license.*",
    "gpl": UNDER + r"(?:gnu general public license|gnu gpl|gpl)(?![\w-]).*",
    "lgpl": r".*gnu lesser general public license.*",
    "agpl": r".*gnu affero general public license.*",
    "mpl2": r".*mozilla public license,? (?:version |v\. ?)?2\.0.*",
    "cc-by-nc": r".*licensed under (?:an? |the )?(?:cc by-nc|creative commons attribution-noncommercial) 4\.0.*",
    "cc-by-sa": r".*licensed under (?:an? |the )?(?:cc by-sa|creative commons attribution-sharealike) 4\.0.*",
    "cc-by": r".*licensed under (?:an? |the )?(?:cc by|creative commons attribution) 4\.0.*",
    **{f"spdx-{k.lower()}": f".*{TAG}{v}{TAG_END}.*" for k, v in SPDX.items()},
    "spdx": f".*(?!{TAG}(?:{'|'.join(SPDX.values())}){TAG_END})spdx-license-identifier: ?\\S+.*",
}
#: Licence: sentence identifiers that follow one another, others between them allowed. All matching rules count.
RULES = {
    "Apache-2.0": [["apache2"], ["apache2-url"]],
    "MIT": [["mit-grant", "mit-notice"], ["mit-name"]],
    "ISC": [["isc-grant"], ["isc-name"]],
    "Zlib": [["zlib-grant"], ["zlib-name"]],
    "BSL-1.0": [["boost"]],
    "EPL": [["epl"]],
    "Unlicense": [["unlicense"]],
    "CC0-1.0": [["cc0"]],
    "BSD-3-Clause": [["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"], ["bsd3-name"]],
    "BSD-2-Clause": [["bsd-grant", "bsd-source", "bsd-binary"], ["bsd2-name"]],
    "GPL-3.0": [["gpl3"]],
    "GPL-2.0": [["gpl2"]],
    "GPL": [["gpl"]],
    "LGPL": [["lgpl"]],
    "AGPL": [["agpl"]],
    "MPL-2.0": [["mpl2"]],
    "CC-BY-NC-4.0": [["cc-by-nc"]],
    "CC-BY-SA-4.0": [["cc-by-sa"]],
    "CC-BY-4.0": [["cc-by"]],
    "SPDX": [["spdx"]],
}
for _name in SPDX:
    RULES[_name].append([f"spdx-{_name.lower()}"])
ANCHOR = r"(?i)licen[sc]e|permission|redistribution|unencumbered|neighbou?ring rights|cc0"


def _identifiers(parts: Column) -> Column:
    """The identifiers of all sentences in order; a sentence that names several licences has several."""
    def normal(s: Column) -> Column:
        plain = F.regexp_replace(F.regexp_replace(F.lower(s), r"[\s*#\"'`\[\]]+", " "), r"^[^a-z0-9]+|[.;:/> -]+$", "")
        return F.regexp_replace(plain, DENIED, "")

    def named(s: Column) -> Column:
        return F.array_compact(F.array(*(F.when(s.rlike(f"^(?:{pattern})$"), name) for name, pattern in SENTENCES.items())))
    likely = F.filter(parts, lambda s: s.rlike(ANCHOR + "|warrant|endorse"))
    return F.flatten(F.transform(F.transform(likely, normal), named))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``licenses`` (sorted), and ``sentences``, the identifiers in the order of the text.

    Both lists are empty for null or empty texts and for texts that state no known licence. A text that names
    three BSD clauses is not also a two-clause one, and one that names a version of the GPL is not also ``GPL``,
    which stands for any version. What a sentence denies does not count.
    """
    lines = F.split("text", r"(?<=[.;!?])(?<![ ,][vV]\.)\s+|\n")
    marks = r"[\s*#/;%!-]*"  # of comments; a line of nothing else parts paragraphs
    joined = F.regexp_replace(F.regexp_replace("text", r"\n[ \t\r*#/;%!-]*(?=\n)", ". \u0001"), rf"\s*\n{marks}", " ")
    sentences = F.split(joined, "(?<=[.!?])(?<![ ,][vV]\\.)\\s+|\u0001")
    likely = F.col("text").rlike(ANCHOR)
    empty = F.array().cast("array<string>")
    rows = docs.select("doc_id", F.when(likely, _identifiers(lines)).otherwise(empty).alias("by_line"),
                       F.when(likely, _identifiers(sentences)).otherwise(empty).alias("by_sentence"))

    def matched(alternatives: list[list[str]]) -> Column:
        found = F.lit(False)
        for names in alternatives:
            pattern = "(?s)" + ".*".join(f",{n}," for n in names)
            for c in ("by_line", "by_sentence"):
                found = found | F.concat(F.lit(","), F.array_join(c, ",,"), F.lit(",")).rlike(pattern)
        return found

    names = F.array_compact(F.array(*(F.when(matched(r), k) for k, r in RULES.items())))
    names = F.when(F.array_contains(names, "BSD-3-Clause"), F.array_remove(names, "BSD-2-Clause")).otherwise(names)
    names = F.when(F.arrays_overlap(names, F.array(F.lit("GPL-2.0"), F.lit("GPL-3.0"))), F.array_remove(names, "GPL")).otherwise(names)
    longer = F.when(F.size("by_sentence") > F.size("by_line"), F.col("by_sentence")).otherwise(F.col("by_line"))
    return rows.select("doc_id", F.sort_array(F.coalesce(names, empty)).alias("licenses"), F.coalesce(longer, empty).alias("sentences"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_licenses(documents(spark, base_dir))
