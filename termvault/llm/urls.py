"""Allow and block rules for URLs, all matched at once by a bit-parallel automaton.

Every rule is a pattern over a URL's host and path in which ``*`` stands for any characters but
``/`` and ``**`` for any characters. The states of all patterns lie side by side in the bits of some
machine words. Reading a character shifts all states on at once and keeps those whose pattern
expects it; wildcards keep their state. Many URLs are read in step.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
WORDS_AT_ONCE = 1 << 18  # machine words of states held at once
JUDGED_SCHEMA = "rule string, verdict string, pattern string"


@dataclass(frozen=True)
class UrlRule:
    """A pattern, what it does to the URLs it fits, and the site it stands for, if any."""

    verdict: str
    pattern: str
    site: str | None = None


def site_rule(verdict: str, site: str) -> UrlRule:
    """A rule for a host, its subdomains and all paths that begin as given: ``example.com/en/``."""
    return UrlRule(verdict, f"*.{site}**", site)


# Verdicts about whole sites and their parts.
SITE_RULES = (
    site_rule(ALLOW, "com/"),
    site_rule(BLOCK, "example.com/en/"),
    site_rule(ALLOW, "www.example.com/en/"),
    site_rule(BLOCK, "net/es/"),
    site_rule(BLOCK, "net/fr/"),
)

# Pages that hold no prose on any site: advertising hosts, files, accounts, shops and searches.
PAGE_RULES = tuple(
    UrlRule(BLOCK, pattern)
    for pattern in (
        "*.ads.*/**",
        "*.ads-*/**",
        "*.adserver.*/**",
        "*.doubleclick.*/**",
        *(f"**.{ending}" for ending in "css gif ico jpeg jpg js mp3 mp4 png svg webp woff zip".split()),
        "**/cart/**",
        "**/checkout/**",
        "**/login",
        "**/login/**",
        "**/search/**",
        "**/signup/**",
        "**/wp-admin/**",
        "**/wp-login.php",
    )
)


class PatternAutomaton:
    """The states of all patterns as bits: state k of a pattern has read its first k characters."""

    def __init__(self, patterns: Sequence[str]):
        parsed = [self._parse(p) for p in patterns]
        size = sum(len(text) + 1 for text, _ in parsed)
        bits = np.zeros((2, 256, -(-size // 64) * 64), np.uint8)  # by character: reached, kept
        begins = np.zeros(bits.shape[2], np.uint8)
        self.final = np.empty(len(parsed), np.int64)
        at = 0
        for i, (text, wild) in enumerate(parsed):
            begins[at] = 1
            bits[0, list(text), at + 1 + np.arange(len(text))] = 1
            for state, any_character in wild.items():
                bits[1, :, at + state] = 1
                bits[1, ord("/"), at + state] = any_character
            at += len(text) + 1
            self.final[i] = at - 1
        self.reached, self.kept = self._pack(bits)
        self.begin = self._pack(begins)

    @staticmethod
    def _parse(pattern: str) -> tuple[bytes, dict[int, bool]]:
        """A pattern's characters, and after how many of them a wildcard stands, and which."""
        text, wild = bytearray(), {}
        for i, part in enumerate(pattern.encode().split(b"*")):
            if i:
                wild[len(text)] = len(text) in wild
            text += part
        return bytes(text), wild

    @staticmethod
    def _pack(bits: np.ndarray) -> np.ndarray:
        return np.packbits(bits, axis=-1, bitorder="little").view("<u8")

    def match(self, texts: Sequence[bytes]) -> np.ndarray:
        """Which patterns (columns) fit each whole text (rows)."""
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        line = np.frombuffer(b"".join(texts[i] for i in order), np.uint8)
        lengths = np.array([len(texts[i]) for i in order], np.int64)
        starts = np.cumsum(lengths) - lengths
        states = np.tile(self.begin, (len(texts), 1))
        active = len(texts)
        for at in range(int(lengths.max(initial=0))):
            while lengths[active - 1] <= at:
                active -= 1
            read = line[starts[:active] + at]
            now = states[:active]
            after = now << np.uint64(1)
            after[:, 1:] |= now[:, :-1] >> np.uint64(63)
            after &= self.reached[read]
            now &= self.kept[read]
            now |= after
        found = np.empty((len(texts), len(self.final)), bool)
        found[order] = states[:, self.final >> 6] >> (self.final & 63).astype(np.uint64) & np.uint64(1)
        return found


class UrlJudge:
    """Decides by the first fitting rule: site rules before page rules, longer before shorter."""

    def __init__(self, rules: Sequence[UrlRule]):
        self.rules = sorted(rules, key=lambda r: (r.site is None, -len(r.site or r.pattern), r.pattern))
        self.automaton = PatternAutomaton([r.pattern for r in self.rules])

    def judge(self, addresses: Sequence[str]) -> Iterator[UrlRule | None]:
        """The deciding rule of each address, which is a dot, the host and the path."""
        step = max(1, WORDS_AT_ONCE // len(self.automaton.begin))
        for start in range(0, len(addresses), step):
            found = self.automaton.match([a.encode() for a in addresses[start : start + step]])
            for first, fits in zip(found.argmax(axis=1).tolist(), found.any(axis=1).tolist(), strict=True):
                yield self.rules[first] if fits else None


def address_part(pattern: str) -> Column:
    return F.coalesce(F.regexp_extract("url", rf"(?s)^.*?://{pattern}", 1), F.lit(""))


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule] = SITE_RULES + PAGE_RULES, otherwise: str = ALLOW
) -> DataFrame:
    """Judge the URL of every page.

    Of the site rules that fit, the longest decides; if none does, the longest fitting page pattern;
    and if there is none either, the verdict is ``otherwise``. Rules are sent to every task and take
    about 500 bytes for each character of a pattern.

    Returns per row: page_id; host (after the first ``://``, with A-Z lower-cased); path (without
    query and fragment); rule (the deciding site, or null); verdict; pattern (the deciding pattern,
    or null). Host and path are empty for a URL that is null or has no ``://``, which no site rule
    fits. Repeated rows give repeated results; an empty table gives no rows; other columns are
    ignored.
    """
    judge = UrlJudge(rules)

    @F.pandas_udf(JUDGED_SCHEMA)
    def decide(addresses: pd.Series) -> pd.DataFrame:
        rows = [
            (rule.site, rule.verdict, rule.pattern) if rule else (None, otherwise, None)
            for rule in judge.judge(addresses.tolist())
        ]
        return pd.DataFrame(rows, columns=["rule", "verdict", "pattern"])

    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return (
        pages.select(
            "page_id",
            F.translate(address_part("([^/?#]*)"), upper, lower).alias("host"),
            address_part("[^/?#]*([^?#]*)").alias("path"),
        )
        .withColumn("judged", decide(F.concat(F.lit("."), "host", "path")))
        .select("page_id", "host", "path", "judged.*")
    )
