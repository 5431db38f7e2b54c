"""Find licence notices in whole texts with ordered signature rules.

A text becomes lower-case words separated by single spaces.  Each rule is a
regular expression with a keyword that all its matches hold; where a text has
the keyword, the rule reports every match in the whole text.  A notice within
the interval of another one of the same or a higher score is dropped, so "GNU
Lesser General Public License" is not also the GPL.  Everything is built-in
SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that are always reported, wherever their words stand consecutively.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Characters that separate words, for text in lower case.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NOTICE_LIST = "array<struct<first:int,last:int,rank:int,label:string,score:double>>"

#: Licence families: label, keyword, names as a regular expression, versions.
FAMILIES = [
    ("agpl", "affero", r"(?:gnu )?affero general public licen[cs]e", ["1.0", "3.0"]),
    ("agpl", "agpl", r"(?:gnu )?agpl", ["1.0", "3.0"]),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public licen[cs]e", ["2.1", "3.0"]),
    ("lgpl", "library", r"(?:gnu )?library general public licen[cs]e", ["2.0"]),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl", ["2.0", "2.1", "3.0"]),
    ("gpl", "general public", r"(?:gnu )?general public licen[cs]e", ["1.0", "2.0", "3.0"]),
    ("gpl", "gpl", r"(?:gnu )?gpl", ["1.0", "2.0", "3.0"]),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation licen[cs]e", ["1.1", "1.2", "1.3"]),
    ("apache", "apache", r"apache (?:software )?(?:public )?licen[cs]e", ["1.0", "1.1", "2.0"]),
    ("mpl", "mozilla", r"mozilla public licen[cs]e", ["1.0", "1.1", "2.0"]),
    ("mpl", "mpl", r"mpl", ["1.0", "1.1", "2.0"]),
    ("epl", "eclipse", r"eclipse public licen[cs]e", ["1.0", "2.0"]),
    ("edl", "eclipse", r"eclipse distribution licen[cs]e", ["1.0"]),
    ("cddl", "common development", r"common development and distribution licen[cs]e", ["1.0", "1.1"]),
    ("cpl", "common public", r"common public licen[cs]e", ["1.0"]),
    ("eupl", "european union", r"european union public licen[cs]e", ["1.0", "1.1", "1.2"]),
    ("osl", "open software", r"open software licen[cs]e", ["1.0", "2.0", "2.1", "3.0"]),
    ("afl", "academic free", r"academic free licen[cs]e", ["1.1", "1.2", "2.0", "2.1", "3.0"]),
    ("artistic", "artistic", r"(?:perl )?artistic licen[cs]e", ["1.0", "2.0"]),
    ("bsl", "boost", r"boost software licen[cs]e", ["1.0"]),
    ("busl", "business source", r"business source licen[cs]e", ["1.0", "1.1"]),
    ("sspl", "server side", r"server side public licen[cs]e", ["1.0"]),
    ("odbl", "open database", r"open (?:data commons open )?database licen[cs]e", ["1.0"]),
    ("odc-by", "open data commons", r"open data commons attribution licen[cs]e", ["1.0"]),
    ("ofl", "font", r"(?:sil )?open font licen[cs]e", ["1.0", "1.1"]),
    ("python", "python", r"python (?:software foundation )?licen[cs]e", ["2.0"]),
    ("php", "php", r"php licen[cs]e", ["3.0", "3.01"]),
    ("zpl", "zope", r"zope public licen[cs]e", ["1.1", "2.0", "2.1"]),
    ("lppl", "latex", r"latex project public licen[cs]e", ["1.0", "1.1", "1.2", "1.3"]),
    ("ms-pl", "microsoft", r"microsoft public licen[cs]e", []),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[cs]e", []),
    ("mit", "mit", r"mit (?:x11 )?licen[cs]e", []),
    ("isc", "isc", r"isc licen[cs]e", []),
    ("zlib", "zlib", r"zlib (?:libpng )?licen[cs]e", []),
    ("wtfpl", "want to", r"do what the fuck you want to public licen[cs]e", ["1.0", "2.0"]),
    ("unlicense", "unlicense", r"(?:the )?unlicense", []),
    ("beerware", "beer", r"beer ?ware licen[cs]e", []),
    ("bsd-2-clause", "bsd", r"(?:simplified|2 clause|two clause|freebsd) bsd licen[cs]e|bsd 2 clause(?: licen[cs]e)?", []),
    ("bsd-3-clause", "bsd", r"(?:new|modified|revised|3 clause|three clause) bsd licen[cs]e|bsd 3 clause(?: licen[cs]e)?", []),
    ("bsd-4-clause", "bsd", r"(?:original|4 clause|four clause) bsd licen[cs]e|bsd 4 clause(?: licen[cs]e)?", []),
    ("bsd", "bsd", r"bsd (?:style )?licen[cs]e", []),
    ("cc0", "cc0", r"(?:creative commons )?cc0", ["1.0"]),
]

#: Sentences of licence texts and notices without a version.
NOTICES = [
    ("mit", "hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission to use", r"permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms with or without modification"),
    ("public-domain", "public domain", r"(?:released|dedicated|placed) (?:in)?to the public domain|in the public domain|public domain dedication"),
    ("copyleft", "copyleft", r"copyleft"),
    ("no-warranty", "warrant", r"without warrant(?:y|ies) (?:or conditions )?of any kind"),
    ("as-is", "as is", r"provided as is(?: without(?: any)? warrant(?:y|ies))?"),
    ("no-reuse", "permission", r"(?:no part of|may not be) (?:\S+ ){0,8}(?:reproduced|copied|redistributed) (?:\S+ ){0,12}without (?:\S+ ){0,4}permission"),
    ("with-permission", "permission", r"(?:reprinted|reproduced|used) (?:here )?(?:with|by)(?: kind)? permission"),
    ("copyright", "copyright", r"copyright (?:c )?(?:19|20)\d\d(?: (?:19|20)\d\d)*"),
    ("reserved", "rights reserved", r"(?:all|some|no) rights reserved"),
    ("proprietary", "proprietary", r"(?:proprietary and confidential|proprietary licen[cs]e)"),
    ("commercial", "commercial", r"(?:under a |requires a )?commercial licen[cs]e"),
    ("licensed", "licen", r"(?:this (?:work|text|software|file) is )?licen[cs]ed under"),
]

#: Creative Commons terms: short form and the words of the full name.
TERMS = {
    "by-nc-sa": r"attribution non ?commercial share ?alike",
    "by-nc-nd": r"attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?",
    "by-nc": r"attribution non ?commercial",
    "by-sa": r"attribution share ?alike",
    "by-nd": r"attribution no ?deriv(?:ative)?s?(?: works)?",
    "by": r"attribution",
}
TERM_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]


def version_pattern(version: str) -> str:
    """How a version is written after normalisation: "version 2 0", "v2", "2 only" ..."""
    major, _, minor = version.partition(".")
    return rf" ?(?:version |v ?)?{major}" + (r"(?: 0)?" if minor == "0" else f" {minor}")


def signature_rules() -> list[tuple[int, str, str, str, float]]:
    """All rules in order of rank: (rank, label, keyword, pattern, score).

    Rules with a version come first, then names without one, then notices.
    A match starts with the space before its first word, and one of its words
    starts with the keyword.
    """
    exact, named = [], []
    for terms, words in TERMS.items():
        short = rf"cc {terms.replace('-', ' ')}"
        full = rf"creative commons {words}"
        for keyword, pattern in (("cc by", short), ("creative commons", full)):
            exact += [(f"cc-{terms}-{v}", keyword, rf"{pattern}(?: international)?(?: licen[cs]e)?{version_pattern(v)}", 1.0) for v in TERM_VERSIONS]
            named.append((f"cc-{terms}", keyword, pattern, 0.9))
    for label, keyword, pattern, versions in FAMILIES:
        exact += [(f"{label}-{v}", keyword, rf"(?:{pattern}){version_pattern(v)}", 1.0) for v in versions]
        named.append((label, keyword, pattern, 0.9))
    spdx = [(label, "spdx", rf"spdx licen[cs]e identifier {label.replace('-', ' ').replace('.', ' ')}", 1.0) for label in dict.fromkeys(r[0] for r in exact)]
    notices = [(label, keyword, pattern, 0.6) for label, keyword, pattern in NOTICES]
    return [(rank, label, keyword, rf" (?:{pattern})(?= )", score) for rank, (label, keyword, pattern, score) in enumerate(spdx + exact + named + notices)]


def spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def phrase_places(words: Column, phrase: str) -> Column:
    """Word numbers, from 0, where ``phrase`` starts in a text padded with spaces."""
    size = len(phrase.split())
    counts = F.transform(F.split(words, f"(?<= ){phrase}(?= )", -1), lambda part: spaces(part) - 1)
    # Words before each place: those of all parts so far and of the phrases between.
    places = F.transform(F.sequence(F.lit(1), F.size(counts) - 1), lambda k: F.aggregate(F.slice(counts, 1, k), (k - 1) * size, lambda a, b: a + b))
    return F.when(F.contains(words, F.lit(f" {phrase} ")), places).otherwise(F.array().cast("array<int>"))


def rule_notices(words: Column) -> Column:
    """All matches of all rules: structs of first and last word, rank, label and score."""
    by_keyword: dict[str, list[Column]] = {}
    for rank, label, keyword, pattern, score in signature_rules():
        rule = F.struct(F.lit(rank).alias("rank"), F.lit(label).alias("label"), F.lit(pattern).alias("pattern"), F.lit(score).alias("score"))
        by_keyword.setdefault(keyword, []).append(rule)
    keywords = F.array(*[F.struct(F.lit(f" {keyword}").alias("keyword"), F.array(*rules).alias("rules")) for keyword, rules in by_keyword.items()])
    rules = F.flatten(F.transform(F.filter(keywords, lambda k: F.contains(words, k["keyword"])), lambda k: k["rules"]))

    def matches(rule: Column) -> Column:
        # The words before each match and its own; the text after the last match has none.
        sizes = F.zip_with(
            F.split(words, rule["pattern"], -1),
            F.regexp_extract_all(words, rule["pattern"], F.lit(0)),
            lambda gap, match: F.struct(spaces(gap).alias("gap"), spaces(match).alias("own")),
        )

        def step(state: Column, size: Column) -> Column:
            first = state["at"] + size["gap"]
            notice = F.struct(first.alias("first"), (first + size["own"] - 1).alias("last"), rule["rank"].alias("rank"), rule["label"].alias("label"), rule["score"].alias("score"))
            return F.struct((first + size["own"]).alias("at"), F.concat(state["all"], F.array(notice)).alias("all"))

        start = F.struct(F.lit(0).alias("at"), F.array().cast(NOTICE_LIST).alias("all"))
        return F.aggregate(F.filter(sizes, lambda size: size["own"].isNotNull()), start, step, lambda state: state["all"])

    return F.flatten(F.transform(F.filter(rules, lambda rule: F.rlike(words, rule["pattern"])), matches))


def without_outranked(notices: Column) -> Column:
    """The notices, by first word, that no other one of the same or a higher score covers.

    Licences with a version score highest, then names, then other sentences; so
    a sentence about reuse does not hide the licence that it names.
    """
    # In this order all that may cover a notice come before it, so the last word they reach decides.
    ordered = F.array_sort(F.transform(notices, lambda n: F.struct(n["first"].alias("first"), (-n["last"]).alias("end"), n.alias("notice"))))
    scores = {"exact": 1.0, "named": 0.9, "any": 0.0}

    def step(state: Column, place: Column) -> Column:
        notice = place["notice"]
        reached = F.when(notice["score"] >= 1.0, state["exact"]).when(notice["score"] >= 0.9, state["named"]).otherwise(state["any"])
        further = [F.greatest(state[name], F.when(notice["score"] >= score, notice["last"])).alias(name) for name, score in scores.items()]
        kept = F.when(notice["last"] > reached, F.concat(state["kept"], F.array(notice))).otherwise(state["kept"])
        return F.struct(*further, kept.alias("kept"))

    start = F.struct(*[F.lit(-1).alias(name) for name in scores], F.array().cast(NOTICE_LIST).alias("kept"))
    return F.aggregate(ordered, start, step, lambda state: state["kept"])


def scan_licenses(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence notices of every document.

    Returns the id, n_words, the places of the fixed phrases (``n_base``, with
    ``first_word`` and ``last_word``), their labels, all labels, the highest
    score of any notice (0 without one) and ``notices``, the intervals that
    were kept.  Null text is empty.  Words count from 0.
    """
    plain = F.regexp_replace(F.lower(F.coalesce(text_column, F.lit(""))), SEPARATORS, " ")
    padded = F.concat(F.lit(" "), F.trim(plain), F.lit(" "))
    words = documents.select(id_column, padded.alias("words"))
    places = [phrase_places(F.col("words"), phrase).alias(f"places_{i}") for i, phrase in enumerate(PHRASES)]
    n_words = F.when(F.col("words") == "  ", 0).otherwise(spaces(F.col("words")) - 1)
    found = words.select(id_column, n_words.cast("long").alias("n_words"), *places, rule_notices(F.col("words")).alias("found"))
    every = F.concat(*[F.col(f"places_{i}") for i in range(len(PHRASES))])
    base = F.array_compact(F.array(*[F.when(F.size(f"places_{i}") > 0, F.lit(label)) for i, label in enumerate(PHRASES.values())]))
    settled = found.select(id_column, "n_words", every.alias("every"), F.array_sort(base).alias("base"), without_outranked(F.col("found")).alias("notices"))
    labels = F.array_sort(F.array_union("base", F.transform("notices", lambda n: n["label"])))
    best = F.greatest(F.coalesce(F.array_max(F.transform("notices", lambda n: n["score"])), F.lit(0.0)), F.when(F.size("base") > 0, 0.5).otherwise(0.0))
    return settled.select(
        id_column,
        "n_words",
        F.size("every").cast("long").alias("n_base"),
        F.array_min("every").cast("long").alias("first_word"),
        F.array_max("every").cast("long").alias("last_word"),
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        best.alias("score"),
        "notices",
    )
