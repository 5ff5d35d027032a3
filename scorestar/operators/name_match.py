"""Join names that differ by a few typing errors.

Two names within k errors of each other become the same text when the right k
letters or fewer are deleted from each.  So names meet by what is left of them
after deletions, and only these pairs are compared letter by letter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorestar.operators.linkage import _plain_names
from scorestar.session import checkpoint_root


def full_name() -> Column:
    """First and last name without accents, case and surplus blanks; null if either is missing or blank."""
    plain = F.arrow_udf(_plain_names, "string")
    return F.concat(plain("first_name"), F.lit(" "), plain("last_name"))


def _shortened(names: DataFrame, most: int) -> DataFrame:
    """Each name with hashes of all that can be left of it after deleting up to `most` letters.

    Letters go from left to right, so no choice of letters comes twice; a place
    behind the last letter deletes nothing.
    """
    rows = names.where("name IS NOT NULL").select("name", F.col("name").alias("left"), F.lit(1).alias("at"))
    for _ in range(most):
        rows = rows.select("name", "left", F.explode(F.sequence("at", F.length("left") + 1)).alias("at")) \
            .withColumn("left", F.concat(F.substr("left", F.lit(1), F.col("at") - 1), F.substr("left", F.col("at") + 1)))
    return rows.select("name", F.xxhash64("left").alias("left"))


def names_that_meet(names: DataFrame, others: DataFrame, max_edits: int) -> DataFrame:
    """The pairs (name, other) worth comparing: all within max_edits edits, and few beyond twice as many."""
    return _shortened(names, max_edits).join(_shortened(others, max_edits).withColumnRenamed("name", "other"), "left") \
        .select("name", "other")


def similar_names(names: DataFrame, others: DataFrame, max_edits: int) -> DataFrame:
    """Pairs of names at most max_edits single-letter edits apart: name, other, edits.

    names and others have one column, name, without repeats.  The work grows
    with the number of names and of similar pairs, however common a first or
    last name is.
    """
    return names_that_meet(names, others, max_edits) \
        .withColumn("edits", F.levenshtein("name", "other", max_edits)).where("edits >= 0").distinct()


def closest_names(names: DataFrame, others: DataFrame, max_edits: int) -> DataFrame:
    """Like similar_names, but only the pairs at each name's least number of edits.

    Equal names are looked for first; more edits only for names still without a match.
    """
    found = []
    for edits in range(max_edits + 1):
        found.append(similar_names(names, others, edits).checkpoint())
        names = names.join(found[-1], "name", "left_anti")
    return reduce(DataFrame.unionByName, found)


def registry_name_match(students: DataFrame, registry: DataFrame, max_edits: int = 2) -> DataFrame:
    """Roster students whose names are closest to that of a registry id the roster doesn't list.

    All students at the least number of edits are listed, if that is max_edits
    or less.  same_birth_date compares the registry rows of both ids.
    """
    checkpoint_root(students.sparkSession)
    listed = students.where(F.col("student_id").isNotNull())
    roster = listed.select("student_id", full_name().alias("other")).distinct().checkpoint()
    born = registry.select("student_id", "birth_date")
    unlisted = registry.join(listed, "student_id", "left_anti") \
        .select(F.col("student_id").alias("registry_id"), full_name().alias("name"), F.col("birth_date").alias("_born")).checkpoint()
    pairs = closest_names(unlisted.select("name").distinct(), roster.select(F.col("other").alias("name")).distinct(), max_edits)
    found = unlisted.join(pairs, "name").join(roster, "other") \
        .select("registry_id", "student_id", "edits", "_born").distinct()
    return found.join(born, "student_id", "left").select(
        "registry_id", "student_id", "edits", (F.col("_born") == F.col("birth_date")).alias("same_birth_date"))
