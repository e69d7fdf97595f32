"""Quality rules that clean a document line by line before judging it.

Each line is tested on its own: navigation bars, boilerplate phrases, shouting
or symbol-laden punctuation. Failing lines are removed, and a document goes if
it is too short, repeats itself too much or loses too much of its text. All of
it runs in the JVM, in one pass without a shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.session import read_table

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"
SYMBOL = "[#*$%&|<>]"

# Phrases that mark a short line as part of the page around a text if they make up most of it.
BOILERPLATE = (
    "all rights reserved", "cookie policy", "privacy policy", "terms of use", "terms of service", "sign up", "log in",
    "subscribe to", "click here", "read more", "share this", "skip to content", "powered by", "enable javascript",
)

# Bars and arrows between the entries of a navigation line, and guillemets in pairs, which quote.
SEPARATOR = "[|»›→]"
QUOTE = "«[^«»]*»|»[^«»]*«|‹[^‹›]*›|›[^‹›]*‹"

PREFIX = "_line_cleaning_"


def line_fails(line: Column, with_phrases: bool = True, most_symbols: float = 0.1, boilerplate_length: int = 160,
               entry_words: int = 4) -> Column:
    """Whether a line is navigation, boilerplate or has the punctuation of junk; a blank line passes.

    The search for phrases can be left out where the whole text has none.
    Navigation has three or more bars or arrows between entries of up to
    ``entry_words`` words on average; guillemets around a quotation do not
    count. Punctuation fails if symbols and exclamation marks exceed ``most_symbols`` of the line.
    """
    marks = F.regexp_count(line, F.lit("[#*$%&|<>!]"))
    # Few lines have three separators at all, so only those are searched for quotations and words.
    links = F.regexp_count(F.regexp_replace(line, QUOTE, ""), F.lit(SEPARATOR))
    words = F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D|«»‹›→]+"))
    navigation = F.when(F.regexp_count(line, F.lit(SEPARATOR)) >= 3,
                        (links >= 3) & (words <= entry_words * (links + 1)))
    phrases = r"(?i)(?<![\p{L}\p{N}])(" + "|".join(BOILERPLATE) + r")(?![\p{L}\p{N}])"
    letters = F.lit(r"\p{L}")
    short = F.length(line) <= boilerplate_length
    # A sentence may contain such a phrase, so the letters outside of phrases are counted too.
    boilerplate = F.when(short & line.rlike(phrases), 2 * F.regexp_count(
        F.regexp_replace(line, phrases, ""), letters) < F.regexp_count(line, letters))
    fails = F.coalesce(navigation, F.lit(False)) | ((marks > 2) & (marks > most_symbols * F.length(line)))
    return fails | F.coalesce(boilerplate, F.lit(False)) if with_phrases else fails


def line_quality(documents: DataFrame, least_words: int = 50, most_repeated: float = 0.5,
                 most_lost: float = 0.5) -> DataFrame:
    """All columns of ``documents`` and a struct ``line_quality``.

    Its fields: n_words, word_chars (code points in words), n_symbols,
    n_dup_lines (lines with a word that equal an earlier one), n_repeat_words
    (words in three-word windows found twice or more), base_failed,
    clean_text (the lines that pass) and kept. A null text counts as empty and
    is not kept. A column that is already called ``line_quality`` is replaced.
    """
    name = lambda part: F.col(PREFIX + part)
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.drop("line_quality").withColumns({
        PREFIX + "words": F.array_remove(F.split(text, SPACE + "+"), ""),
        PREFIX + "lines": F.split(text, "\n"),
        PREFIX + "lower": F.lower(text),
    })
    has_phrase = reduce(or_, [name("lower").contains(phrase) for phrase in BOILERPLATE])
    rows = rows.withColumn(PREFIX + "has_phrase", has_phrase).drop(PREFIX + "lower")
    rows = rows.withColumns({
        PREFIX + "hashes": F.transform(name("words"), lambda word: F.xxhash64(word)),
        PREFIX + "passing": F.when(
            name("has_phrase"), F.filter(name("lines"), lambda line: ~line_fails(line))).otherwise(
            F.filter(name("lines"), lambda line: ~line_fails(line, with_phrases=False))),
        PREFIX + "worded": F.filter(name("lines"), lambda line: line.rlike(WORD)),
    })
    # The last two windows are shorter and so equal no other.
    rows = rows.withColumn(PREFIX + "windows", F.transform(name("hashes"), lambda word, i: F.xxhash64(
        word, F.get(name("hashes"), i + 1), F.get(name("hashes"), i + 2))))
    # Only texts that repeat a window are sorted to find where.
    rows = rows.withColumn(PREFIX + "sorted", F.when(
        F.size(F.array_distinct(name("windows"))) < F.size(name("windows")),
        F.array_sort(F.transform(name("windows"), lambda value, i: F.struct(value.alias("value"), i.alias("at"))))))
    same = lambda entry, i: F.coalesce(F.get(name("sorted"), i)["value"] == entry["value"], F.lit(False))
    repeated = F.array_sort(F.transform(
        F.filter(name("sorted"), lambda entry, i: same(entry, i - 1) | same(entry, i + 1)), lambda entry: entry["at"]))
    covered = F.aggregate(
        repeated, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda so_far, at: F.struct((so_far["n"] + at + 3 - F.greatest(at, so_far["end"])).alias("n"),
                                    (at + 3).alias("end")))["n"]
    rows = rows.withColumns({
        PREFIX + "repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
        PREFIX + "n_words": F.size(name("words")).cast("long"),
        PREFIX + "word_chars": F.length(F.array_join(name("words"), "")).cast("long"),
        PREFIX + "clean_text": F.array_join(name("passing"), "\n"),
    })
    base_failed = (name("n_words") < least_words) | (name("repeat_words") > most_repeated * name("n_words"))
    result = F.struct(
        name("n_words").alias("n_words"), name("word_chars").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (F.size(name("worded")) - F.size(F.array_distinct(name("worded")))).cast("long").alias("n_dup_lines"),
        name("repeat_words").alias("n_repeat_words"), base_failed.alias("base_failed"),
        (~base_failed & (F.length(name("clean_text")) >= (1 - most_lost) * F.length(text))).alias("kept"),
        name("clean_text").alias("clean_text"))
    kept_columns = [F.col(f"`{c}`") for c in documents.columns if c != "line_quality"]
    return rows.select(*kept_columns, result.alias("line_quality"))


def clean_documents(documents: DataFrame, **limits) -> DataFrame:
    """The documents that pass, with their failing lines removed; the columns stay those of ``documents``."""
    # The row number keeps the optimizer from copying the rules into the filter, where they would run again.
    judged = line_quality(documents, **limits).withColumn(PREFIX + "row", F.monotonically_increasing_id()).where(
        F.col("line_quality.kept") & (F.col(PREFIX + "row") >= 0))
    changed = {"text": F.col("line_quality.clean_text")}
    if "n_chars" in documents.columns:
        changed["n_chars"] = F.length("line_quality.clean_text").cast(documents.schema["n_chars"].dataType)
    return judged.withColumns(changed).select(*(F.col(f"`{c}`") for c in documents.columns))


def quality_rules_job(spark: SparkSession, tables: str) -> DataFrame:
    """What the rules find in every document, and which documents they keep."""
    judged = line_quality(read_table(spark, tables, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "line_quality.*").drop("clean_text")
