"""Regex-based detection of direct identifiers and other patterns, with match offsets."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.common.expressions import total

TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"

_IPV4_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class PatternFinder:
    """Finds the leftmost, non-overlapping matches of a Java regex that pass ``is_valid``.

    ``hint`` is a substring that every match contains; texts without it are skipped.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] = lambda match: F.lit(True)
    hint: str = ""

    def matches(self, text: Column) -> Column:
        all_matches = F.regexp_extract_all(text, F.lit(self.pattern), 0)
        return F.when(text.contains(self.hint), all_matches).otherwise(F.array())

    def occurs_in(self, text: Column) -> Column:
        return F.exists(self.matches(text), self.is_valid)


def extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_valid_card_number(match: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    digits = extract_digits(match)
    luhn_sum = total(F.transform(F.split(F.reverse(digits), ""), luhn_term))
    return F.length(digits).between(13, 19) & (luhn_sum % 10 == 0)


# The possessive quantifiers and lookbehinds do not change what these patterns match. They stop
# Java's regex engine from recursing on long matches and from retrying within a failed run.
IDENTIFIER_FINDERS = (
    PatternFinder(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    PatternFinder(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda match: match.rlike(rf"^{_IPV4_OCTET}(?:\.{_IPV4_OCTET}){{3}}$"),
    ),
    PatternFinder("card", r"[0-9](?:[\x20-]?[0-9])++", _is_valid_card_number),
    PatternFinder(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: F.length(extract_digits(match)).between(9, 15),
        hint="+",
    ),
)


def name_finder(names: Sequence[str]) -> PatternFinder:
    """Build a case-insensitive, whole-word finder for the given names or phrases."""
    alternation = "|".join(map(re.escape, sorted(names, key=len, reverse=True)))
    return PatternFinder(
        "name", rf"(?iu)(?<!{TERM_CHARACTER})(?:{alternation})(?!{TERM_CHARACTER})"
    )


def has_any_match(finders: Sequence[PatternFinder], text: Column) -> Column:
    return reduce(or_, (finder.occurs_in(text) for finder in finders))


def find_matches(texts: DataFrame, finders: Sequence[PatternFinder]) -> DataFrame:
    """Find the valid matches in ``texts``, which must already be deduplicated.

    Returns ``text_key``, ``kind``, ``start``, ``end`` and ``match``. Offsets are in code points.
    They are computed as running sums of match and gap lengths, so each text is scanned a fixed
    number of times regardless of how many matches it has.
    """

    def find_candidates(finder: PatternFinder) -> DataFrame:
        text = F.col("text")
        gap_lengths = F.transform(
            F.split(text, finder.pattern), lambda gap: F.length(gap)
        )
        segments = F.arrays_zip(
            gap_lengths.alias("gap"), finder.matches(text).alias("match")
        )
        return (
            texts.select("text_key", F.posexplode(segments).alias("nth", "step"))
            .select("text_key", F.lit(finder.kind).alias("kind"), "nth", "step.*")
            .filter(F.col("match").isNotNull())
            .withColumn("is_valid", finder.is_valid(F.col("match")))
        )

    length = F.length("match")
    end = F.sum(F.col("gap") + length).over(
        Window.partitionBy("text_key", "kind").orderBy("nth")
    )
    return (
        reduce(DataFrame.union, map(find_candidates, finders))
        .withColumn("end", end)
        .filter("is_valid")
        .select(
            "text_key", "kind", (F.col("end") - length).alias("start"), "end", "match"
        )
    )
