"""Document-level text statistics, computed with built-in Spark functions and no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftload.llm.columns import let

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
CAPITAL = r"\p{Lu}"
NON_LETTER = r"[^\p{L}\p{M}\x20\x09-\x0D]"
# Matches most text but none of the three classes above, so stripping it first shortens their scans.
PLAIN_RUN = "[a-z ]+"


def text_counts(text: Column) -> Column:
    """Return a struct of counts for non-null text. Characters are counted as code points.

    * `n_words`, `word_chars`: the number of words and their total length.
    * `n_symbols`, `n_capitals`, `n_non_letters`: word characters in each class.
    * `n_lines`, `n_dup_lines`: non-blank lines, and how many of them duplicate an earlier line.
    * `n_repeat_words`: words that belong to a trigram occurring more than once.
    """
    parsed = F.struct(
        F.regexp_extract_all(text, F.lit(WORD), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        F.regexp_replace(text, PLAIN_RUN, "").alias("unusual"),
    )
    return let(
        parsed, lambda doc: _build_counts(doc["words"], doc["lines"], doc["unusual"])
    )


def _build_counts(words: Column, lines: Column, stripped_text: Column) -> Column:
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(stripped_text, F.lit(SYMBOL)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.when(
            F.size(words) > 3, _words_in_repeated_trigrams(words)
        ).otherwise(0),
        "n_capitals": F.regexp_count(stripped_text, F.lit(CAPITAL)),
        "n_non_letters": F.regexp_count(stripped_text, F.lit(NON_LETTER)),
        "n_lines": F.size(lines),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _words_in_repeated_trigrams(words: Column) -> Column:
    """Count the words that belong to a repeated trigram.

    A hash comparison rules out nearly all trigrams, and the rest are compared by their text.
    """

    def trigram_at(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def pack_hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*trigram_at(start)), 32).bitwiseOR(start)

    def to_trigram(entry: Column) -> Column:
        start = entry.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *trigram_at(start)).alias("triple"), start.alias("at")
        )

    starts = F.sequence(F.lit(0), F.size(words) - 3)
    candidates = _find_duplicates(
        F.transform(starts, pack_hash_and_start), lambda entry: F.shiftright(entry, 32)
    )
    duplicates = _find_duplicates(
        F.transform(candidates, to_trigram), lambda entry: entry["triple"]
    )
    word_indices = F.transform(
        duplicates["at"], lambda start: F.sequence(start, start + 2)
    )
    return F.size(F.array_distinct(F.flatten(word_indices)))


def _find_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return all entries with a duplicate key. Sorting `entries` must make equal keys adjacent."""

    def keep_duplicates(ordered: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return key(entry).isin(
                key(F.get(ordered, index - 1)), key(F.get(ordered, index + 1))
            )

        return F.filter(ordered, is_duplicate)

    return let(F.sort_array(entries), keep_duplicates)
