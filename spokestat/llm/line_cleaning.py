"""Line-first cleaning of documents, with SQL functions only.

Each line is judged on its own: by its punctuation, by signs of a navigation list and
by boilerplate phrases. Lines that fail go, and a document that loses too much of its
text by that is rejected as a whole. A document is also rejected if it is too short or
mostly repeats itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word of a text: what stands between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
PUNCTUATION = r"[!-/:-@\[-`{-~]"

#: Phrases, in lower case, of lines that belong to a site and not to its texts.
BOILERPLATE = (
    "accept cookies", "all rights reserved", "click here", "cookie policy", "enable javascript", "forgot password",
    "log in to", "lorem ipsum", "privacy policy", "sign up for", "subscribe to our", "terms of service", "terms of use",
)

#: A line may have some punctuation marks, and beyond them so large a share of its characters.
FREE_PUNCTUATION, MOST_PUNCTUATION = 3, 0.15
#: A line with so many separators of list entries, at least one for every so many characters, is a navigation list.
SEPARATOR = r"\s[|>»•·]\s"
LEAST_SEPARATORS, CHARS_PER_SEPARATOR = 3, 40
#: Share of its characters that a document may lose with its failed lines.
MOST_LOST = 0.3
#: Fewest words of a document, and the largest share of them, in percent, that may stand in repeated windows of three.
LEAST_WORDS, MOST_REPEATED = 50, 50


def _mentions(line: Column, phrase: str) -> Column:
    """Whether a line has a phrase in small letters, with a capital at its start, or in capitals."""
    return line.contains(phrase) | line.contains(phrase.capitalize()) | line.contains(phrase.upper())


def line_passes(line: Column, boilerplate: Sequence[str] = BOILERPLATE) -> Column:
    """Whether a line is neither heavy with punctuation, nor a navigation list, nor boilerplate; blank lines pass."""
    length = F.char_length(line)
    sparse = F.regexp_count(line, F.lit(PUNCTUATION)) <= F.greatest(F.lit(FREE_PUNCTUATION), MOST_PUNCTUATION * length)
    listed = F.regexp_count(line, F.lit(SEPARATOR)) >= F.greatest(F.lit(LEAST_SEPARATORS), length / CHARS_PER_SEPARATOR)
    return reduce(lambda passes, phrase: passes & ~_mentions(line, phrase), boilerplate, sparse & ~listed)


def _windows(words: Column) -> Column:
    """A 64-bit hash of each window of three words; the two shorter ones at the end differ from all others."""
    return F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))


def _in_order(windows: Column) -> Column:
    """The hashes in order of value with their positions; nothing for a text whose windows all differ."""
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.sort_array(F.transform(
        windows, lambda window, i: F.struct(window.alias("window"), i.alias("at"))))).otherwise(F.array())


def _repeated(ordered: Column) -> Column:
    """Positions of the windows that occur twice or more."""
    pairs = F.transform(ordered, lambda x, i: F.when(x["window"] == F.get(ordered, i + 1)["window"], F.array(x["at"], F.get(ordered, i + 1)["at"])))
    return F.array_sort(F.array_distinct(F.flatten(F.array_compact(pairs))))


def _covered(positions: Column) -> Column:
    """Number of words in the windows of three that begin at these positions."""
    return F.aggregate(positions, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda seen, i: F.struct(
        (i + 3).alias("end"), (seen["n"] + i + 3 - F.greatest(i, seen["end"])).alias("n")))["n"].cast("long")


def clean_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", boilerplate: Sequence[str] = BOILERPLATE) -> DataFrame:
    """What is left of each document without its failed lines, with counts and verdict.

    Returns ``id_col``; ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines
    equal to an earlier one) and ``n_repeat_words`` (words in windows of three that occur
    again) of the whole text; ``base_failed`` if it is too short or repeats itself too
    much; ``clean_text``; and ``kept``, false too if the failed lines hold over
    ``MOST_LOST`` of the text. A null text counts as empty and isn't kept. There is a row
    for each row of ``docs``, whatever its id; other columns are ignored. Everything
    happens within the scan's own tasks, without a shuffle.
    """
    text, words, lines = F.col("text"), F.col("words"), F.col("lines")
    steps = docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("text"))
    steps = steps.withColumns({"words": F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), "lines": F.split("text", "\n")})
    steps = steps.withColumns({
        "n_words": F.size(words).cast("long"), "word_chars": F.char_length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"), "filled": F.filter(lines, lambda line: line.rlike(WORD)),
        "clean_text": F.array_join(F.filter(lines, lambda line: line_passes(line, boilerplate)), "\n"), "windows": _windows(words)})
    # Each step stands on columns of the one before, so that nothing is computed twice.
    steps = steps.withColumn("ordered", _in_order(F.col("windows")))
    steps = steps.withColumn("n_repeat_words", _covered(_repeated(F.col("ordered"))))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    whole_enough = F.char_length("clean_text") >= (1 - MOST_LOST) * F.char_length("text")
    return steps.select(id_col, "n_words", "word_chars", "n_symbols", (F.size("filled") - F.size(F.array_distinct("filled"))).cast("long").alias("n_dup_lines"),
                        "n_repeat_words", failed.alias("base_failed"), (~failed & whole_enough).alias("kept"), "clean_text")
