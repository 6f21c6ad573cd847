"""License scan: ordered signature rules over the words of a text.

Texts without any keyword of the rules are passed over.  In the others every rule whose own
keyword occurs is matched against the text's words.  A detection inside a longer one is
suppressed, and of detections of the same words the rule with the highest priority stays,
so "apache license version 2 0" gives one label and not three.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.llm.spans import matched_spans
from quotaflow.llm.texts import lower_ascii, read_documents

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that always count, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Label, names as patterns over lower-case words, and the versions that exist.  A version follows
# the name, or stands at {} inside it.
FAMILIES = [
    ("gpl", ["gnu general public licen[cs]e", "gnu gpl", "gpl"], ["1", "2", "3"]),
    ("lgpl", ["gnu (?:lesser|library) general public licen[cs]e", "gnu lgpl", "lgpl"], ["2", "2 1", "3"]),
    ("agpl", ["gnu affero general public licen[cs]e", "gnu agpl", "agpl"], ["1", "3"]),
    ("gfdl", ["gnu free documentation licen[cs]e"], ["1 1", "1 2", "1 3"]),
    ("apache", ["apache licen[cs]e", "apache software licen[cs]e"], ["1 0", "1 1", "2 0"]),
    ("mpl", ["mozilla public licen[cs]e"], ["1 0", "1 1", "2 0"]),
    ("epl", ["eclipse public licen[cs]e"], ["1 0", "2 0"]),
    ("eupl", ["european union public licen[cs]e"], ["1 0", "1 1", "1 2"]),
    ("cddl", ["common development and distribution licen[cs]e"], ["1 0", "1 1"]),
    ("osl", ["open software licen[cs]e"], ["1 0", "2 0", "2 1", "3 0"]),
    ("afl", ["academic free licen[cs]e"], ["1 2", "2 0", "2 1", "3 0"]),
    ("artistic", ["artistic licen[cs]e"], ["1 0", "2 0"]),
    ("bsl", ["boost software licen[cs]e"], ["1 0"]),
    ("odbl", ["open database licen[cs]e"], ["1 0"]),
    ("mit", ["mit licen[cs]e", "expat licen[cs]e"], []),
    ("isc", ["isc licen[cs]e"], []),
    ("zlib", ["zlib licen[cs]e"], []),
    ("wtfpl", ["do what the fuck you want to public licen[cs]e"], []),
    ("unlicense", ["unlicense"], []),
    ("bsd", ["bsd licen[cs]e"], []),
    ("bsd-2-clause", ["bsd 2 clause", "bsd 2 clause licen[cs]e", "simplified bsd licen[cs]e"], []),
    ("bsd-3-clause", ["bsd 3 clause", "bsd 3 clause licen[cs]e", "(?:new|revised|modified) bsd licen[cs]e"], []),
    ("cc0", ["cc0", "cc zero licen[cs]e"], ["1 0"]),
] + [
    # Creative Commons: every combination of terms, by short and by long name.
    (f"cc-{short}".replace(" ", "-"), [f"cc {short}", f"creative commons {long}{{}}(?: international| unported| generic)?(?: public)? licen[cs]e"],
     ["1 0", "2 0", "2 5", "3 0", "4 0"])
    for short, long in [("by", "attribution"), ("by sa", "attribution share ?alike"),
                        ("by nc", "attribution non ?commercial"), ("by nd", "attribution no ?deriv(?:ative)?s"),
                        ("by nc sa", "attribution non ?commercial share ?alike"),
                        ("by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s")]
]

# Sentences of the licenses and notices themselves, which often do not name the license:
# label, a rare word that each match contains, and the pattern over lower-case words.
_COPY = "permission is hereby granted free of charge to any person "
_USE = "permission to use copy modify and(?: or)? distribute this software "
_GNU = "redistribute it and or modify it under the terms of the gnu {}general public license as published by the free software foundation (?:either )?version {}"
SENTENCES = [
    ("mit", "hereby", _COPY + "obtaining a copy(?: of this software(?: and associated documentation files)?)?"),
    ("ofl-1.1", "hereby", _COPY + "obtaining a copy of the font software"),
    ("bsl-1.0", "hereby", _COPY + "or organization obtaining a copy of the software"),
    ("isc", "hereby", _USE + "for any purpose with or without fee is hereby granted(?: provided that)?"),
    ("0bsd", "hereby", _USE + "for any purpose with or without fee is hereby granted the software is provided"),
    ("hpnd", "hereby", _USE + "and its documentation for any purpose (?:and )?without fee is hereby granted"),
    ("postgresql", "hereby", _USE + "and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("apache-2.0", "hereby", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable"),
    ("epl", "hereby", "each contributor hereby grants recipient a non exclusive worldwide royalty free"),
    ("psf", "hereby", "psf hereby grants licensee a nonexclusive royalty free world wide license"),
    ("bsd", "redistribut", "redistribution and use in source and binary forms(?: with or without modification)?"),
    ("bsd-3-clause", "endorse", "neither the names? of (?:[^ ]+ ){1,15}?may be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", "advertising", "all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("zlib", "liable", "in no event will the authors? be held liable for any damages arising from the use of this software"),
    ("zlib", "misrepresented", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("cc0", "dedicated", "has dedicated the work to the public domain"),
    ("cc0-1.0", "jurisdictions", "the laws of most jurisdictions throughout the world automatically confer exclusive copyright and related rights"),
    ("mpl-2.0", "licen", "covered software is provided under this license on an as is basis"),
    ("gpl", "licen", "the licenses for most software(?: and other practical works)? are designed to take away your freedom to share and change"),
    ("artistic-1.0", "package", "the intent of this document is to state the conditions under which a package may be copied"),
    ("artistic-2.0", "licen", "this license establishes the terms under which a given free software package may be copied"),
    ("wtfpl", "verbatim", "copy and distribute verbatim or modified copies of this license document and changing it is allowed"),
    ("beerware", "retain", "as long as you retain this notice you can do whatever you want with this stuff"),
] + [
    (f"{label}-{version.replace(' ', '.')}", "redistribut", _GNU.format(kind, version))
    for label, kind, versions in [("gpl", "", ["1", "2", "3"]), ("lgpl", "(?:lesser |library )", ["2", "2 1", "3"]),
                                  ("agpl", "affero ", ["3"])]
    for version in versions
]
GRANT = "(?:licen[cs]ed|released|distributed|available|published) under (?:the )?(?:terms of )?(?:the |an? )?"


class Rule(NamedTuple):
    label: str
    keyword: str     # the rule is tried only where this text occurs
    pattern: str     # over lower-case words joined by single blanks
    priority: int
    confidence: float
    base: bool = False


def signature_rules() -> list[Rule]:
    """All rules: the fixed phrases, then each family's names, grants, versions and identifiers, and the sentences."""
    rules = [Rule(label, phrase, phrase, 0, 0.7, True) for phrase, label in PHRASES.items()]
    rules += [Rule(label, word, sentence, 5, 1.0) for label, word, sentence in SENTENCES]
    for label, names, versions in FAMILIES:
        for name in names:
            keyword = "licen" if "licen" in name else name
            plain = name.format("")
            rules.append(Rule(label, keyword, plain, 1, 0.7))
            rules.append(Rule(label, keyword, GRANT + plain, 2, 0.9))
            for version in versions:
                number = f"(?: ?(?:version|v))? ?{version.removesuffix(' 0')}(?: 0)?"
                form = f"{plain}{number}" + (f"|{name.format(number)}" if "{}" in name else "")
                form = f"(?:{GRANT})?(?:{form})(?: only| or (?:any )?later(?: version)?)?"
                rules.append(Rule(f"{label}-{version.replace(' ', '.')}", keyword, form, 3, 1.0))
        for version in versions:
            form = f"{label.replace('-', ' ')} {version.removesuffix(' 0')}(?: 0)?(?: only| or later)?"
            rules.append(Rule(f"{label}-{version.replace(' ', '.')}", "spdx", f"spdx licen[cs]e identifier {form}", 6, 1.0))
        rules.append(Rule(label, "spdx", f"spdx licen[cs]e identifier {label.replace('-', ' ')}(?: [0-9]+)*", 4, 1.0))
    return rules


def _rule_column(rules: list[Rule]) -> Column:
    return F.array(*[F.struct(
        F.lit(r.label).alias("label"), F.lit(r.keyword).alias("keyword"),
        F.lit(f"(?<= ){r.pattern}(?= )").alias("pattern"), F.lit(r.priority).alias("priority"),
        F.lit(r.confidence).alias("confidence"), F.lit(r.base).alias("base")) for r in rules])


def _blanks(text: Column) -> Column:
    return F.char_length(text) - F.char_length(F.replace(text, F.lit(" "), F.lit("")))


def _outermost(found: Column) -> Column:
    """Detections that lie in no other; ``found`` is ordered by start, longest and highest first."""
    one = F.array().cast("array<struct<start:int,low_end:int,low_priority:int,label:string,confidence:double,base:boolean>>")
    nothing = F.struct(F.lit(-1).alias("reach"), one.alias("kept"))

    def add(so_far: Column, d: Column) -> Column:
        end = -d["low_end"]
        return (F.when(end <= so_far["reach"], so_far)
                .otherwise(F.struct(end.alias("reach"), F.concat(so_far["kept"], F.array(d)).alias("kept"))))
    return F.aggregate(found, nothing, add, lambda x: x["kept"])


def scan_licenses(docs: DataFrame, rules: list[Rule] | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, places and detections.

    ``places`` lists where the fixed phrases stand (start in words from 0, label), however
    they overlap; ``detections`` lists what is left of all rules' matches (start, end,
    label, confidence).  Null texts count as empty, long ones are scanned whole, repeated rows
    each give a row and an empty table none.  Nothing is shuffled; other columns are ignored.
    """
    low = docs.select(F.col(id_col).alias("doc_id"), lower_ascii(text_col).alias("_low"))
    gate = (F.contains("_low", F.lit("licen")) | F.contains("_low", F.lit("gpl"))
            | F.contains("_low", F.lit("spdx")) | F.contains("_low", F.lit("cc0")) | F.contains("_low", F.lit("bsd"))
            | (F.contains("_low", F.lit("cc"))
               & F.col("_low").rlike(r"cc[\x00-\x2F\x3A-\x60\x7B-\x7F]+by")))
    for word in sorted({word for _, word, _ in SENTENCES}):
        gate |= F.contains(F.col("_low"), F.lit(word))
    words = F.array_join(F.regexp_extract_all("_low", F.lit(WORD), F.lit(0)), " ")
    gated = low.select("doc_id", F.regexp_count("_low", F.lit(WORD)).cast("bigint").alias("n_words"),
                       F.when(gate, F.concat(F.lit(" "), words, F.lit(" "))).otherwise("").alias("_words"))
    tried = F.filter(_rule_column(rules or signature_rules()),
                     lambda r: F.contains(F.col("_words"), r["keyword"]))

    def detect(rule: Column) -> Column:
        # The text before a match starts and ends with a blank, one more than words before it.
        return F.transform(matched_spans(F.col("_words"), rule["pattern"], _blanks), lambda s: F.struct(
            (s["start"] - 1).alias("start"), (-s["end"]).alias("low_end"),
            (-rule["priority"]).alias("low_priority"), rule["label"].alias("label"),
            rule["confidence"].alias("confidence"), rule["base"].alias("base")))
    found = F.when(F.col("_words") != "", F.array_sort(F.flatten(F.transform(tried, detect))))
    scanned = gated.select("doc_id", "n_words", F.explode(F.array(found)).alias("_found"))
    return scanned.select(
        "doc_id", "n_words",
        F.transform(F.filter("_found", lambda d: d["base"]),
                    lambda d: F.struct(d["start"].alias("start"), d["label"].alias("label"))).alias("places"),
        F.transform(_outermost(F.col("_found")), lambda d: F.struct(
            d["start"].alias("start"), (-d["low_end"]).alias("end"), d["label"].alias("label"),
            d["confidence"].alias("confidence"))).alias("detections"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's license labels, where its fixed phrases stand, and the best confidence."""
    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    none = F.array().cast("array<string>")
    base = F.coalesce(F.col("places.label"), none)
    starts = F.col("places.start")
    return scan_licenses(read_documents(spark, folder)).select(
        "doc_id", "n_words", F.size(base).cast("bigint").alias("n_base"),
        F.array_min(starts).cast("bigint").alias("first_word"),
        F.array_max(starts).cast("bigint").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.concat(base, F.coalesce(F.col("detections.label"), none))).alias("labels"),
        F.coalesce(F.array_max("detections.confidence"), F.lit(0.0)).alias("score"))
