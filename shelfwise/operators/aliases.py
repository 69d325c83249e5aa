"""Publishers whose names differ only by typing errors.

Two names that are at most two edits apart become equal when up to two characters
are deleted from each. So names meet by what is left of them after deletions, which finds every
such pair and hardly any other, without comparing all names. Of long names, two edits
leave the beginning or the end with one at most, so only those parts are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.tokens import strip_space
from shelfwise.storage import ensure_checkpoint_dir

MAX_EDITS = 2
#: Characters of a name for each edit allowed.
CHARACTERS_PER_EDIT = 5
#: Names of more than twice as many characters meet by their first and last ones.
END = 29


def _without_one(text: Column) -> Column:
    """The text without each of its characters in turn."""
    cut = lambda at: F.concat(F.substr(text, F.lit(1), at - 1), F.substr(text, at + 1))
    every = F.transform(F.sequence(F.lit(1), F.length(text)), cut)
    return F.when(F.length(text) > 0, every).otherwise(F.array())


def _without_two(text: Column) -> Column:
    """The text without each two of its characters."""

    def cut(first: Column) -> Column:
        head, tail = F.substr(text, F.lit(1), first - 1), F.substr(text, first + 1)
        return F.transform(_without_one(tail), lambda rest: F.concat(head, rest))

    return F.flatten(F.transform(F.sequence(F.lit(1), F.length(text)), cut))


def _meeting_texts(name: Column) -> Column:
    """Texts of which two names within the allowed edits share at least one."""
    length = F.length(name)
    none = F.array().cast("array<string>")
    # The other name may be two characters longer, and allow an edit more.
    edits = F.floor((length + MAX_EDITS) / CHARACTERS_PER_EDIT)
    short = F.concat(
        F.array(name),
        F.when(edits >= 1, _without_one(name)).otherwise(none),
        F.when(edits >= 2, _without_two(name)).otherwise(none),
    )
    ends = [
        F.transform(_without_one(part), lambda text: F.concat(F.lit(mark), text))
        for mark, part in (("<", F.substr(name, F.lit(1), F.lit(END))), (">", F.right(name, F.lit(END))))
    ]
    return F.concat(
        F.when(length <= 2 * END + MAX_EDITS, short).otherwise(none),
        F.when(length > 2 * END, F.concat(*ends)).otherwise(none),
    )


def similar_names(names: DataFrame) -> DataFrame:
    """All pairs (``one`` < ``other``) of distinct names (column ``name``) that differ by typing errors, with ``edits``.

    At most two characters are inserted, deleted or replaced, and no more than one for every five of
    the longer name. Names with different digits are different names.
    """
    ensure_checkpoint_dir(names.sparkSession)
    digits = F.regexp_replace("name", "[^0-9]", "")
    texts = F.explode(F.array_distinct(_meeting_texts(F.col("name"))))
    keyed = names.select("name", digits.alias("digits"), texts.alias("text")).select(
        "name", F.xxhash64("digits", "text").alias("key")
    )
    # Most texts are left of one name only. Those go first: all others would meet themselves and be compared.
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    # A name is repeated with each of its texts, which compresses well: what looks small enough to send to every task isn't.
    meeting = keyed.join(shared.hint("merge"), "key", "left_semi").select("name", "key").checkpoint()
    met = meeting.toDF("one", "key").join(meeting.toDF("other", "key").hint("merge"), "key").where("one < other")
    edits = F.levenshtein("one", "other", MAX_EDITS)
    allowed = F.greatest(F.length("one"), F.length("other")) >= CHARACTERS_PER_EDIT * F.col("edits")
    same_digits = F.regexp_replace("one", "[^0-9]", "") == F.regexp_replace("other", "[^0-9]", "")
    pairs = met.select("one", "other").distinct().withColumn("edits", edits)
    return pairs.where((F.col("edits") > 0) & allowed & same_digits)


def publisher_aliases(raw: DataFrame) -> DataFrame:
    """Pairs of publishers whose names differ only by typing errors, the one with more titles first.

    Case and outer white space never matter. Of publishers with equally many titles the smaller name comes first.
    """
    key = F.lower(strip_space(F.col("data").getField("publisher")))
    titles = (
        raw.select(key.alias("name"), "id")
        .where("name <> ''")
        .distinct()
        .groupBy("name")
        .agg(F.count("*").alias("titles"))
    )
    pairs = similar_names(titles.select("name"))
    known = pairs.join(titles.toDF("one", "one_titles"), "one").join(titles.toDF("other", "other_titles"), "other")
    sides = [F.struct(F.col(f"{side}_titles").alias("titles"), F.col(side).alias("name")) for side in ("one", "other")]
    first = F.col("one_titles") >= F.col("other_titles")
    chosen = known.select(
        "edits",
        F.when(first, sides[0]).otherwise(sides[1]).alias("main"),
        F.when(first, sides[1]).otherwise(sides[0]).alias("alias"),
    )
    return chosen.select(
        F.col("main.name").alias("publisher_key"),
        F.col("alias.name").alias("alias_key"),
        "edits",
        "main.titles",
        F.col("alias.titles").alias("alias_titles"),
    )
