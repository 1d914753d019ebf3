"""Line-first quality rules.

Each line of a document is judged by itself: lines made of punctuation noise,
navigation bars and boilerplate notices fail.  Failing lines are taken out, and
a document that loses too large a share of its words with them is rejected as a
whole.  Two measures of the whole text reject a document outright: too few
words, and too many words inside repeated three-word windows.

Everything is computed within a row by Spark SQL functions, so the operator is
one scan without a shuffle, whatever the sources and copies look like.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tomescope.llm.expressions import WHITE_SPACE, bound, count_matches, has_word, lines, words

#: Notices that say nothing about a document's subject, in lower case.
BOILERPLATE = (
    "all rights reserved",
    "accept cookies",
    "we use cookies",
    "enable javascript",
    "privacy policy",
    "terms of use",
    "terms of service",
    "sign in to continue",
    "subscribe to our newsletter",
    "click here to",
    "share this page",
    "back to top",
)


def repeated_window_words(tokens: Column) -> Column:
    """Words that lie in a three-word window occurring at least twice in the text.

    Every window is hashed; hash and position are packed into one long, so that
    a plain sort brings equal windows together.  Equality is then checked on the
    whole hash.
    """

    def of_hashes(hashes: Column) -> Column:
        # Positions take as many low bits as they need; the rest of the long holds the hash.
        low = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size(hashes)))) - 1
        packed = bound(low, lambda m: F.transform(hashes, lambda x, i: x.bitwiseAND(F.bitwise_not(m)).bitwiseOR(i)))
        ordered = F.sort_array(packed)
        at = bound(low, lambda m: F.transform(ordered, lambda x: x.bitwiseAND(m).cast("int")))
        return bound(at, lambda at: covered(repeated_positions(hashes, at)))

    def repeated_positions(hashes: Column, at: Column) -> Column:
        """``at`` lists all window positions with equal windows side by side."""
        pairs = F.filter(
            F.sequence(F.lit(0), F.size(at) - 2),
            lambda k: F.get(hashes, F.get(at, k)) == F.get(hashes, F.get(at, k + 1)),
        )
        both = F.flatten(F.transform(pairs, lambda k: F.slice(at, k + 1, F.lit(2))))
        return F.sort_array(F.array_distinct(both))

    def covered(positions: Column) -> Column:
        """Words in windows of three that start at the given positions."""
        return bound(
            positions,
            lambda p: F.aggregate(
                F.transform(p, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - x, F.lit(3)))),
                F.lit(0).cast("long"),
                lambda total, x: total + x,
            ),
        )

    def of_words(w: Column) -> Column:
        hashes = F.transform(
            F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
        )
        return F.when(F.size(w) < 4, F.lit(0).cast("long")).otherwise(bound(hashes, of_hashes))

    return bound(tokens, of_words)


def is_notice(line: Column) -> Column:
    """Whether notices make up at least half of a line's letters.

    A sentence that only mentions one, such as a report on a privacy policy, is none.
    """
    notices = f"(?i){'|'.join(BOILERPLATE)}"

    def letters(text: Column) -> Column:
        return F.length(F.regexp_replace(text, r"\P{L}+", ""))

    return line.rlike(notices) & (2 * letters(F.regexp_replace(line, notices, "")) <= letters(line))


def line_passes(line: Column) -> Column:
    """Whether one line reads as prose.  Blank lines pass.

    The cheap test of each rule comes first, so that ordinary lines are not
    searched word by word.
    """
    n_words = F.size(F.split(F.btrim(line), f"[{WHITE_SPACE}]+"))
    noise = F.size(F.split(line, rf"[#*$%&~^=!]{{2,}}(?=[{WHITE_SPACE}]|$)", -1)) - 1
    bars = F.size(F.split(line, r"[|»›•]", -1)) - 1
    noisy = line.rlike("[#*$%&~^=!]{2}") & (noise * 5 > n_words)
    navigation = line.rlike(r"[|»›•]") & (bars >= 2) & (bars * 8 > n_words)
    return ~(noisy | navigation | is_notice(line))


def quality_rules(
    docs: DataFrame,
    *,
    text_col: str = "text",
    min_words: int = 50,
    max_repeated_percent: int = 50,
    max_lost_percent: int = 40,
) -> DataFrame:
    """Adds the measures, the cleaned text and the verdict to every document.

    Added columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` (long), ``base_failed``, ``clean_text`` (the text without
    failing lines) and ``kept``.  Columns of those names in the input are
    replaced; all others stay.  A null, empty or blank text has zero words and
    is rejected.  Repeated rows are judged alike; an empty table gives an empty
    table.
    """
    text = F.col(text_col)
    tokens = words(text)
    measured = docs.withColumns(
        {
            "__words": F.transform(
                F.array(tokens),
                lambda w: F.struct(
                    F.size(w).cast("long").alias("n"),
                    F.length(F.array_join(w, "")).cast("long").alias("chars"),
                    repeated_window_words(w).alias("repeated"),
                ),
            ),
            "__lines": F.transform(
                F.array(F.filter(lines(text), has_word)),
                lambda l: (F.size(l) - F.size(F.array_distinct(l))).cast("long"),
            ),
            "clean_text": F.array_join(F.filter(lines(text), line_passes), "\n"),
            "n_symbols": count_matches(text, r"[#*$%&|<>]"),
        }
    )
    w = F.get("__words", F.lit(0))
    measured = measured.withColumns(
        {
            "n_words": w["n"],
            "word_chars": w["chars"],
            "n_dup_lines": F.get("__lines", F.lit(0)),
            "n_repeat_words": w["repeated"],
        }
    )
    lost_chars = F.length(F.coalesce(text, F.lit(""))) - F.length("clean_text")
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")
    )
    return measured.withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & (100 * lost_chars <= max_lost_percent * F.length(F.coalesce(text, F.lit("")))),
        }
    ).drop("__words", "__lines")
