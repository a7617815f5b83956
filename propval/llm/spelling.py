"""Group words that differ by one letter, by permuterm rotations.

A word with an end mark has one rotation for each of its letters and one for the mark.
Words that differ in one letter have rotations that differ only in the last letter; a word
that lacks that letter has the common part as a rotation of its own.  So near words meet
in one group of rotations, whatever the place of the difference.  A group has at most one
member for each letter of the alphabet, so none grows with the corpus.  Rotations take
space with the square of a word's length, which only matters for runs of many thousand
letters that occur again and again.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propval.llm.saved import save

LETTERS = "[A-Za-zÀ-ÿ]+"
MIN_LENGTH, MIN_COUNT, RATIO = 5, 3, 2
# It stands in no word.
END = "$"


def letter_runs(docs: DataFrame) -> DataFrame:
    """All maximal runs of letters in the texts of ``docs``, as (doc_id, run), with A-Z in lower case."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
    ascii_only = F.octet_length("run") == F.length("run")
    # Other capital letters stay as they are, so only pure ASCII can take the fast way.
    lower = F.when(ascii_only, F.lower("run")).otherwise(F.translate("run", string.ascii_uppercase, string.ascii_lowercase))
    return runs.select("doc_id", lower.alias("run"))


def count_words(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """How often each ``word`` occurs (n), without short and rare ones."""
    return words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def rotations(counts: DataFrame) -> DataFrame:
    """For every word the rotations it shares with near words: (rest, letter, first, n).

    ``rest`` is a rotation without its last letter, which is ``letter``; or a whole
    rotation, with no letter.  ``first`` is false for a letter that repeats the one
    before it, since leaving out either gives the same word.
    """
    size = F.length("word")
    doubled = counts.select("n", size.alias("size"), F.concat("word", F.lit(END), "word").alias("twice"))
    at = doubled.select("*", F.explode(F.sequence(F.lit(1), F.col("size") + 1)).alias("at"))
    letter, before = F.substring("twice", F.col("at") + F.col("size"), F.lit(1)), F.substring("twice", F.col("at") + F.col("size") - 1, F.lit(1))
    without = F.struct(F.substring("twice", F.col("at"), F.col("size")).alias("rest"), letter.alias("letter"), (letter != before).alias("first"))
    whole = F.struct(F.substring("twice", F.col("at"), F.col("size") + 1).alias("rest"), F.lit("").alias("letter"), F.lit(True).alias("first"))
    rows = at.select("n", F.explode(F.when(F.col("at") == 1, F.array(whole)).otherwise(F.array(without, whole))).alias("r"))
    return rows.select("r.*", "n")


def _near(a: Column, b: Column) -> Column:
    """Whether two members of a group are near words, counted in this group only."""
    one_lacks_it = (a["letter"] == "") | (b["letter"] == "")
    return (a["letter"] != b["letter"]) & (~one_lacks_it | (a["first"] & b["first"]))


def near_words(counts: DataFrame) -> DataFrame:
    """For each word with near words their number ``n_near`` and the most frequent of them, ``best`` (-n, word).

    Two words are near if one inserted, deleted or replaced letter makes them equal.
    """
    parts = F.split("rest", r"\$")
    groups = (
        rotations(counts)
        .groupBy("rest")
        .agg(F.collect_list(F.struct((-F.col("n")).alias("less"), "letter", "first")).alias("members"))
        .where(F.size("members") > 1)
        .select(parts[1].alias("head"), parts[0].alias("tail"), "members")
    )
    whole = F.transform("members", lambda m: F.struct(m["less"].alias("less"), F.concat("head", m["letter"], "tail").alias("word"), m["letter"].alias("letter"), m["first"].alias("first")))
    members = groups.select(F.array_sort(whole).alias("members"))
    each = members.select("members", F.explode("members").alias("me"))
    others = each.select(F.col("me.word").alias("word"), F.filter("members", lambda m: _near(m, F.col("me"))).alias("others"))
    found = others.where(F.size("others") > 0).select("word", F.size("others").alias("k"), F.struct(F.col("others")[0]["less"].alias("less"), F.col("others")[0]["word"].alias("word")).alias("top"))
    return found.groupBy("word").agg(F.sum("k").alias("n_near"), F.min("top").alias("best"))


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """The usual form of every frequent word: (word, form, root, n, n_near, form_n).

    ``words`` has one row per occurrence of a ``word``; nulls are no words.  The form is the
    most frequent near word, the first in code-point order among equals, if it occurs at
    least ``ratio`` times as often; else it is null.  ``root`` is where the forms lead to.
    """
    counts = save(count_words(words, min_length, min_count), "word-counts")
    usual = (-F.col("best.less") >= ratio * F.col("n"))
    found = save(
        counts.join(near_words(counts), "word", "left").select(
            "word",
            F.when(usual, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, -F.col("best.less")).alias("form_n"),
        ),
        "word-forms",
    )
    return found.join(_roots(found, ratio), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(found: DataFrame, ratio: int) -> DataFrame:
    """The last word that the forms of each word with a form lead to.

    Each step doubles the distance looked ahead.  Counts grow at least by ``ratio`` with
    every form, which bounds the distance.
    """
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    most, least = found.agg(F.max("n"), F.min("n")).first()
    ahead, longest = 1, math.log(most / least, ratio) if most else 0
    while ahead < longest:
        further = roots.select(F.col("word").alias("via"), F.col("root").alias("end"))
        roots = roots.join(further, F.col("root") == F.col("via"), "left").select("word", F.coalesce("end", "root").alias("root"))
        roots = save(roots, "word-roots")
        ahead *= 2
    return roots
