"""Licence recognition: known sentences become identifiers, and identifier sequences licences.

Texts are cut into sentences and normalised. Each known phrase in a sentence gives
its identifier. The identifiers of a document, in order, are
matched against the licence rules, longest first; what a rule has matched is
not matched again. Everything is DataFrame expressions on one row at a time:
nothing is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A sentence worth a look has one of these; every pattern below contains one.
ANCHORS = ("licen", "copyright", "permission", "warrant", "redistribut", "public domain", "rights reserved", "liable", "gpl")

# An SPDX tag with its expression, such as "(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0".
SPDX_ID = r"[a-z0-9](?:[a-z0-9.+-]*[a-z0-9+])?"
SPDX_TAG = (r"(?i)spdx-license-identifier:[ \t(]*(?!none\b|noassertion\b)"
            rf"({SPDX_ID}(?:[ \t()]+(?:and|or|with)[ \t(]+{SPDX_ID})*+)")

# A sentence ends at its last mark, but an SPDX tag keeps its value; a line that starts with a licence starts a sentence.
SENTENCE_END = (r"(?i)(?<=[.!?:])(?<!spdx-license-identifier:)\s+"
                r"|\n\s*(?=(?:released|licen[cs]ed|available|distributed) under\b|spdx-license-identifier)")

# Identifier and pattern of each known phrase, in normalised form (lower case, no commas, single spaces).
SENTENCES = {
    "apache-2.0-name": r"(licensed under (the )?apache|apache license) (license )?(version |v ?)?2\.0",
    "apache-2.0-use": r"may not use this file except in compliance with the license",
    "apache-2.0-copy": r"may obtain a copy of the license at",
    "apache-2.0-as-is": r"distributed under the license is distributed on an as is basis",
    "apache-2.0-see": r"see the license for the specific language governing permissions",
    "mit-name": r"(^|(released|licensed|available|distributed) under )(the )?(terms of the )?mit license",
    "mit-grant": r"permission is hereby granted,? free of charge,? to any person obtaining a copy of this software",
    "mit-notice": r"permission notice shall be included in all copies or substantial portions",
    "mit-as-is": r"the software is provided as is,? without warranty of any kind",
    "mit-liability": r"in no event shall the authors or copyright holders be liable",
    "bsd-name-3": r"(released|licensed) under (the )?(3 clause|new|modified) bsd license",
    "bsd-name-2": r"(released|licensed) under (the )?(2 clause|simplified) bsd license",
    "bsd-grant": r"redistribution and use in source and binary forms,? with or without modification,? are permitted",
    "bsd-source": r"redistributions of source code must retain the above copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd-endorse": r"used to endorse or promote products derived from this software without specific prior written perm",
    "bsd-as-is": r"this software is provided by the copyright holders and contributors as is",
    "isc-name": r"(^|(released|licensed|available|distributed) under )(the )?(terms of the )?isc license",
    "isc-grant": r"permission to use copy modify (and|and or) distribute this software for any purpose with or without fee",
    "lgpl-name": r"gnu (lesser|library) general public license|\blgpl",
    "agpl-name": r"gnu affero general public license|\bagpl",
    "gpl-3-or-later": r"gnu general public license(?:(?!gnu ).){0,100}?version 3(?:(?!gnu ).){0,100}?any later version"
                      r"|\bgpl ?(v ?|version )?3(\.0)? or (any )?later",
    "gpl-2-or-later": r"gnu general public license(?:(?!gnu ).){0,100}?version 2(?:(?!gnu ).){0,100}?any later version"
                      r"|\bgpl ?(v ?|version )?2(\.0)? or (any )?later",
    "gpl-3-name": r"(gnu general public license|\bgpl) ?(v ?|version )?3\b",
    "gpl-2-name": r"(gnu general public license|\bgpl) ?(v ?|version )?2\b",
    "gpl-warranty": r"without any warranty without even the implied warranty of merchantability or fitness for a particular purpose",
    "gpl-see": r"see the gnu general public license for more details",
    "gpl-copy": r"should have received a copy of the gnu general public license",
    "mpl-2-name": r"mozilla public license,? (v\.? ?|version )2\.0",
    "boost-name": r"boost software license (v ?|version )?1\.0",
    "epl-2-name": r"eclipse public license (v ?|version )?2\.0",
    "zlib-name": r"(^|under )(the )?zlib license",
    "cc0-name": r"licen[cs]ed? under (the )?cc0|creative commons (zero|cc0) (v ?)?1\.0",
    "cc-by-nc-sa": r"licen[cs]ed? under (a |the )?(cc by nc sa|creative commons attribution noncommercial sharealike)",
    "cc-by-nc-nd": r"licen[cs]ed? under (a |the )?(cc by nc nd|creative commons attribution noncommercial noderiv)",
    "cc-by-nc": r"licen[cs]ed? under (a |the )?(cc by nc|creative commons attribution noncommercial)",
    "cc-by-sa": r"licen[cs]ed? under (a |the )?(cc by sa|creative commons attribution sharealike)",
    "cc-by-nd": r"licen[cs]ed? under (a |the )?(cc by nd|creative commons attribution noderiv)",
    "cc-by": r"licen[cs]ed? under (a |the )?(cc by|creative commons attribution)",
    "unlicense": r"free and unencumbered software released into the public domain",
    "public-domain": r"(released|dedicated|placed) (in|in ?to|to) the public domain",
    "all-rights": r"all rights reserved",
}

# Licences and the identifier sequences that name them.
RULES = {
    "Apache-2.0": ["apache-2.0-name apache-2.0-use apache-2.0-copy apache-2.0-as-is apache-2.0-see",
                   "apache-2.0-name"],
    "MIT": ["mit-name mit-grant mit-notice mit-as-is mit-liability", "mit-grant mit-notice mit-as-is mit-liability",
            "mit-grant mit-notice mit-as-is", "mit-name"],
    "BSD-3-Clause": ["bsd-grant bsd-source bsd-binary bsd-endorse bsd-as-is",
                     "bsd-grant bsd-source bsd-binary bsd-endorse", "bsd-name-3"],
    "BSD-2-Clause": ["bsd-grant bsd-source bsd-binary bsd-as-is", "bsd-grant bsd-source bsd-binary", "bsd-name-2"],
    "GPL-3.0-or-later": ["gpl-3-or-later gpl-warranty gpl-see gpl-copy", "gpl-3-or-later"],
    "GPL-2.0-or-later": ["gpl-2-or-later gpl-warranty gpl-see gpl-copy", "gpl-2-or-later"],
    "GPL-3.0": ["gpl-3-name"], "GPL-2.0": ["gpl-2-name"],
    "LGPL": ["lgpl-name"], "AGPL": ["agpl-name"], "MPL-2.0": ["mpl-2-name"],
    "ISC": ["isc-name isc-grant", "isc-name", "isc-grant"], "BSL-1.0": ["boost-name"], "EPL-2.0": ["epl-2-name"],
    "Zlib": ["zlib-name"], "CC0-1.0": ["cc0-name"], "Unlicense": ["unlicense"],
    "CC-BY-NC-SA": ["cc-by-nc-sa"], "CC-BY-NC-ND": ["cc-by-nc-nd"], "CC-BY-NC": ["cc-by-nc"],
    "CC-BY-SA": ["cc-by-sa"], "CC-BY-ND": ["cc-by-nd"], "CC-BY": ["cc-by"],
    "Public-Domain": ["public-domain"], "All-Rights-Reserved": ["all-rights"],
}


def normalised(sentence: Column) -> Column:
    """Lower case; all marks but full stops become spaces, and spaces single."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^a-z0-9.]+", " "))


def is_telling(text: Column) -> Column:
    """Whether lower-cased text has any of the anchors."""
    return reduce(Column.__or__, [F.contains(text, F.lit(a)) for a in ANCHORS])


def tag_identifiers(sentence: Column) -> Column:
    """``spdx:`` and the licence for each licence that the SPDX tags of a sentence name; exceptions are left out."""
    known = F.create_map(*[F.lit(x) for name in RULES for x in (name.lower(), name)])
    licenses = F.flatten(F.transform(F.regexp_extract_all(sentence, F.lit(SPDX_TAG), F.lit(1)), lambda e: F.split(
        F.regexp_replace(e, rf"(?i)[ \t()]+with[ \t(]+{SPDX_ID}", ""), r"(?i)[ \t()]+(?:and|or)[ \t(]+")))
    return F.transform(licenses, lambda i: F.concat(F.lit("spdx:"), F.coalesce(F.try_element_at(known, F.lower(i)), i)))


def phrase_identifiers(sentence: Column) -> Column:
    """The identifiers of a normalised sentence's phrases in text order, ``unknown`` if it only has an anchor.

    Where several patterns begin at one place the first of them counts, and none counts inside another's phrase.
    """
    phrases = F.regexp_extract_all(sentence, F.lit("|".join(f"(?:{p})" for p in SENTENCES.values())), F.lit(0))
    found = F.transform(phrases, lambda phrase: F.coalesce(
        *[F.when(phrase.rlike(f"^(?:{p})"), F.lit(i)) for i, p in SENTENCES.items()]))
    return F.when(F.size(found) > 0, found).when(is_telling(sentence), F.array(F.lit("unknown"))).otherwise(
        F.array().cast("array<string>"))


def match_rules(identifiers: Column) -> Column:
    """Licences whose rules occur in the identifiers, and what no rule has used."""
    ordered = sorted(((seq, name) for name, seqs in RULES.items() for seq in seqs),
                     key=lambda r: (-len(r[0].split()), r))
    rules = F.array(*[F.struct(F.lit(f" {seq} ").alias("seq"), F.lit(name).alias("name")) for seq, name in ordered])
    start = F.struct(F.concat(F.lit(" "), F.array_join(identifiers, "  "), F.lit(" ")).alias("rest"),
                     F.array().cast("array<string>").alias("found"))

    def step(state: Column, rule: Column) -> Column:
        seq = F.replace(F.trim(rule["seq"]), F.lit(" "), F.lit("  "))
        seq = F.concat(F.lit(" "), seq, F.lit(" "))
        return F.when(F.contains(state["rest"], seq), F.struct(
            F.replace(state["rest"], seq, F.lit(" | ")).alias("rest"),
            F.array_union(state["found"], F.array(rule["name"])).alias("found"))).otherwise(state)

    return F.aggregate(rules, start, step)


def find_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id, licenses, sentence_ids, unmatched_ids`` of every document with a licence sentence.

    ``sentence_ids`` are the identifiers in text order, repeats included;
    ``licenses`` are those whose rules match them, then those named by SPDX tags. Sentences that mention
    licensing without being known count as ``unknown`` and only appear beside
    known ones. Null and blank texts, and texts without a known sentence, have no row.
    """
    sentences = F.transform(F.split("text", SENTENCE_END), lambda s: F.struct(
        tag_identifiers(s).alias("tags"), normalised(F.regexp_replace(s, SPDX_TAG, " ")).alias("plain")))
    telling = F.filter(sentences, lambda s: (F.size(s["tags"]) > 0) | is_telling(s["plain"]))
    found = (docs.where(is_telling(F.lower("text")))
             .select("doc_id", F.flatten(F.transform(telling, lambda s: F.concat(
                 s["tags"], phrase_identifiers(s["plain"])))).alias("sentence_ids"))
             .where(F.exists("sentence_ids", lambda i: i != "unknown"))
             .withColumn("match", match_rules(F.filter("sentence_ids", lambda i: ~i.startswith("spdx:")))))
    tagged = F.transform(F.filter("sentence_ids", lambda i: i.startswith("spdx:")), lambda i: F.substring_index(i, ":", -1))
    rest = F.filter(F.split("match.rest", r"[ |]+"), lambda i: i != "")
    return found.select("doc_id", F.array_union("match.found", tagged).alias("licenses"), "sentence_ids",
                        rest.alias("unmatched_ids"))
