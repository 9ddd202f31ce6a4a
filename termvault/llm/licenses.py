"""License detection with ordered signature rules."""

from __future__ import annotations

import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases that always count, wherever their words stand next to each other, and their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
FOUND_SCHEMA = (
    "n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
    "base_labels string, labels string, score double"
)

# Lower-cases A-Z and turns every other ASCII character but digits and a-z into a space.
FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)


@dataclass(frozen=True)
class Rule:
    """One signature: applies where the text has ``keyword``; lower ``priority`` comes first."""

    label: str
    keyword: bytes
    pattern: re.Pattern
    priority: int


# How texts name a license: words before a version, the versions, and words around both.
FAMILIES = {
    "gpl": ("gnu general public license|gnu gpl|gpl", "gpl|gnu", "1 0|2 0|3 0|1|2|3"),
    "lgpl": ("gnu (?:lesser|library) general public license|gnu lgpl|lgpl", "lgpl|lesser|library", "2 0|2 1|3 0|2|3"),
    "agpl": ("gnu affero general public license|gnu agpl|agpl", "agpl|affero", "3 0|3"),
    "apache": ("apache software license|apache license|licensed under apache", "apache", "1 0|1 1|2 0|2"),
    "mpl": ("mozilla public license|mpl", "mozilla|mpl", "1 0|1 1|2 0"),
    "epl": ("eclipse public license|epl", "eclipse|epl", "1 0|2 0"),
    "eupl": ("european union public licence|eupl", "eupl|licence", "1 1|1 2"),
    "artistic": ("artistic license", "artistic", "1 0|2 0"),
    "cc-by": ("creative commons attribution|cc by", "cc|creative", "1 0|2 0|2 5|3 0|4 0"),
    "cc-by-sa": ("creative commons attribution sharealike|cc by sa", "cc|sharealike", "2 0|3 0|4 0"),
    "cc-by-nc": ("creative commons attribution noncommercial|cc by nc", "cc|noncommercial", "2 0|3 0|4 0"),
    "cc-by-nd": ("creative commons attribution noderivatives|cc by nd", "cc|noderivatives", "2 0|3 0|4 0"),
    "bsd": ("bsd license|bsd", "bsd", "2 clause|3 clause|4 clause"),
    "boost": ("boost software license|bsl", "boost|bsl", "1 0"),
    "cddl": ("common development and distribution license|cddl", "cddl|distribution", "1 0|1 1"),
    "psf": ("python software foundation license|psf license", "python|psf", "2|2 0"),
    "ofl": ("sil open font license|ofl", "ofl|sil", "1 0|1 1"),
}

# Sentences and names without versions: label, keywords and pattern.
SENTENCES = [
    ("mit", "mit", r"(?:the )?mit license"),
    ("mit", "expat", r"expat license"),
    ("mit", "permission", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "isc", r"(?:the )?isc license"),
    ("isc", "permission", r"permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms"),
    ("apache", "apache", r"licensed under the apache license"),
    ("gpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu general public"),
    ("unlicense", "unencumbered", r"free and unencumbered software released into the public domain"),
    ("unlicense", "unlicense", r"the unlicense"),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("public-domain", "domain", r"(?:dedicated to|released into|in) the public domain"),
    ("zlib", "zlib", r"zlib(?: libpng)? license"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("ms-pl", "microsoft|ms", r"microsoft public license|ms pl"),
    ("proprietary", "rights", r"all rights reserved"),
    ("copyright", "copyright", r"copyright (?:c )?(?:19|20)\d\d"),
]


def signature_rules() -> list[Rule]:
    """All rules, the most telling first: versioned names, names "or later", sentences, bare names."""
    found = []

    def add(label: str, keywords: str, pattern: str, priority: int) -> None:
        for keyword in keywords.split("|"):
            found.append(
                Rule(label, keyword.encode(), re.compile(rf"(?<= )(?:{pattern})(?= )".encode()), priority)
            )

    for label, (names, keywords, versions) in FAMILIES.items():
        for version in versions.split("|"):
            numbered = f"{label}-{version.replace(' ', '.') if version[-1].isdigit() else version[0]}"
            stated = rf"(?:{names})(?: v| version)? {version}|(?:{names}) v{version}"
            add(f"{numbered}-or-later", keywords, rf"(?:{stated})(?: or| and)?(?: any)? later(?: version)?", 0)
            add(numbered, keywords, stated, 1)
        add(label, keywords, names, 3)
    for label, keywords, pattern in SENTENCES:
        add(label, keywords, pattern, 2)
    return sorted(found, key=lambda r: r.priority)


RULES = signature_rules()
KEYWORDS = frozenset(r.keyword for r in RULES)
BASE_WORDS = {p.encode(): label for p, label in BASE_PHRASES.items()}


def scan(text: str) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels, labels and score of one text."""
    words = text.encode().translate(FOLD).split()
    present = KEYWORDS.intersection(words)
    if not present:
        return len(words), 0, None, None, "", "", 0.0
    line = b" " + b" ".join(words) + b" "
    places, base = [], set()
    for phrase, label in BASE_WORDS.items():
        at = line.find(b" " + phrase + b" ")
        while at >= 0:
            places.append(at)
            base.add(label)
            at = line.find(b" " + phrase + b" ", at + 1)
    kept: list[tuple[int, int, Rule]] = []
    tried = set()
    for rule in RULES:
        if rule.keyword in present and rule.pattern not in tried:
            tried.add(rule.pattern)
            for m in rule.pattern.finditer(line):
                # A detection inside one of higher or equal rank says nothing new.
                if not any(a <= m.start() and m.end() <= b for a, b, _ in kept):
                    kept.append((m.start(), m.end(), rule))
    covered = sum(line.count(b" ", a, b) + 1 for a, b, _ in kept)
    strength = max((1 - rule.priority / 5 for *_, rule in kept), default=0.0)
    share = min(1.0, covered / len(words))
    starts = [line.count(b" ", 0, at) for at in (min(places), max(places))] if places else [None] * 2
    labels = base | {rule.label for *_, rule in kept}
    score = strength * (1 + share) / 2
    return len(words), len(places), *starts, *(",".join(sorted(x)) for x in (base, labels)), score


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Find license statements in every whole text.

    Words are stretches of letters, digits and non-ASCII characters, with A-Z lower-cased. The
    base phrases count wherever their words stand next to each other; first_word and last_word
    are their smallest and largest start, in words from 0. The signature rules add labels such
    as ``apache-2.0``: they run only if the text has their keyword, in order of priority, and a
    detection inside an earlier one is dropped.

    Returns per row: doc_id, n_words, n_base, first_word, last_word, base_labels, labels (both
    distinct, sorted, comma-joined) and score, from 0 for no license to 1 for a text that is a
    precise license statement. A null text counts as empty. Repeated rows give repeated results;
    other columns are ignored.
    """

    @F.pandas_udf(FOUND_SCHEMA)
    def find(texts: pd.Series) -> pd.DataFrame:
        names = [field.split()[0] for field in FOUND_SCHEMA.split(", ")]
        found = pd.DataFrame([scan(t or "") for t in texts], columns=names)
        return found.astype({"first_word": "Int64", "last_word": "Int64"})

    return documents.select("doc_id", find("text").alias("found")).select("doc_id", "found.*")
