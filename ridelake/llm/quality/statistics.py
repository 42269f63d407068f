"""Text statistics computed as a single column expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelake.llm.common.expressions import let, index_range, total

_WHITE_SPACE = r"\x20\x09-\x0D"
_SYMBOL = "[#*$%&|<>]"
_PHRASE_WORDS = 3


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text. Words are split on ASCII whitespace.

    - ``n_words`` and ``word_chars``: words, and the code points in them;
    - ``n_symbols`` and ``n_capitals``: characters in ``#*$%&|<>``, and uppercase letters;
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a word trigram that occurs more than once in the text.
    """
    words = F.array_remove(F.split(text, f"[{_WHITE_SPACE}]"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITE_SPACE}]"))

    def build_counts(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in fields.items())
        )

    return let(
        words, lambda words: let(lines, lambda lines: build_counts(words, lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Sorting finds duplicates in O(n log n) without a shuffle."""

    def build_ngram(start: Column) -> Column:
        ngram = F.concat_ws(
            " ", *(words[start + offset] for offset in range(_PHRASE_WORDS))
        )
        return F.struct(ngram.alias("phrase"), start.alias("start"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        matches = F.filter(
            index_range(F.size(ngrams) - 1),
            lambda i: ngrams[i]["phrase"] == ngrams[i + 1]["phrase"],
        )
        pairs = F.transform(
            matches, lambda i: F.array(ngrams[i]["start"], ngrams[i + 1]["start"])
        )
        return F.sort_array(F.flatten(pairs))

    def count_covered_words(starts: Column) -> Column:
        def capped_gap(start: Column, i: Column) -> Column:
            return F.least(F.get(starts, i + 1) - start, F.lit(_PHRASE_WORDS))

        return total(F.transform(starts, capped_gap))

    ngrams = F.sort_array(
        F.transform(index_range(F.size(words) - (_PHRASE_WORDS - 1)), build_ngram)
    )
    return let(let(ngrams, find_duplicate_starts), count_covered_words)
