"""Record linkage: roster records that are the same child under different student ids.

Two records are linked when their names match after normalisation (case,
accents, blanks, hyphens and apostrophes ignored), their grades match, and
their school histories (roster school plus every school in the enrolment
feed) share a school.  Matching is by grouping on a blocking key, each
record joining the smallest id of its block, so no block ever emits all its
pairs; linked records then merge transitively by connected components.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorestar.operators.graphs import connected_components
from scorestar.session import checkpoint_root


def name_key(col: str):
    """A name compared without case, accents, blanks, hyphens or apostrophes."""
    cleaned = F.regexp_replace(F.col(col), r"[\s\-'’]+", "")
    return F.collate(cleaned, "UNICODE_CI_AI")


def student_record_linkage(students: DataFrame, changes: DataFrame) -> DataFrame:
    """Clusters of roster records believed to be one child; one row per linked student_id.

    Records link if names, grade, known gender and a school in their history
    agree, so no cluster mixes genders; records of unknown gender stay apart.
    """
    roster = students.where(F.col("student_id").isNotNull() & F.col("first_name").isNotNull()
                            & F.col("last_name").isNotNull() & F.col("grade_level").isNotNull())
    schools = roster.select("student_id", "school_id").unionByName(
        changes.select("student_id", "school_id")).where(F.col("school_id").isNotNull()).distinct()
    keyed = roster.select("student_id", name_key("first_name").alias("_f"),
                          name_key("last_name").alias("_l"), "grade_level",
                          F.upper(F.trim("gender")).alias("_g")).where("_g IN ('F', 'M', 'X')").distinct() \
        .join(schools, "student_id", "inner")
    block = ["_f", "_l", "grade_level", "_g", "school_id"]
    heads = keyed.groupBy(*block).agg(F.min("student_id").alias("_head"))
    edges = keyed.join(heads, block, "inner").where(F.col("student_id") != F.col("_head")) \
        .select(F.col("_head").alias("src"), F.col("student_id").alias("dst")).distinct()
    labels = connected_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("student_id"), F.col("label").alias("cluster_id"), "cluster_size")


def plain_name(name: str | None) -> str | None:
    """A name without accents, case and surplus blanks; null if nothing is left."""
    marks_apart = unicodedata.normalize("NFD", name or "")
    letters = "".join(c for c in marks_apart if not unicodedata.category(c).startswith("M"))
    return " ".join(letters.lower().split()) or None


def _plain_names(names: pa.Array) -> pa.Array:
    return pa.array(map(plain_name, names.to_pylist()), pa.string())


def linkage_review_queue(students: DataFrame, registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Pairs of student ids with the same name and grade but no common school, for manual review.

    evidence is the number of agreements minus the number of conflicts of state
    number and birth date in the registry; pairs with most evidence rank first
    and equal evidence shares a rank.  Every such pair is a row, as each needs
    a decision.
    """
    checkpoint_root(students.sparkSession)
    plain = F.arrow_udf(_plain_names, "string")
    named = ["student_id", "first_name", "last_name", "grade_level"]
    listings = students.select(*named).unionByName(registry.select(*named)).distinct() \
        .select("student_id", plain("first_name").alias("_f"), plain("last_name").alias("_l"), "grade_level") \
        .dropna().distinct()
    facts = registry.select("student_id", "school_id", "state_number", "birth_date")
    for source in (students, changes):
        facts = facts.unionByName(source.select("student_id", "school_id"), allowMissingColumns=True)
    people = facts.groupBy("student_id").agg(
        F.collect_set("school_id").alias("schools"), F.max("state_number").alias("state_number"),
        F.max("birth_date").alias("birth_date"))
    known = listings.join(people, "student_id").checkpoint()
    block = ["_f", "_l", "grade_level"]
    other = known.select(*block, *[F.col(c).alias(f"_{c}") for c in people.columns])
    pairs = known.join(other, block).where((F.col("student_id") < F.col("_student_id"))
                                           & ~F.arrays_overlap("schools", "_schools"))
    same = {c: F.col(c) == F.col(f"_{c}") for c in ("state_number", "birth_date")}
    evidence = sum(F.when(s, 1).when(~s, -1).otherwise(0) for s in same.values())
    queue = pairs.select(F.col("student_id").alias("student_id_a"), F.col("_student_id").alias("student_id_b"),
                         same["state_number"].alias("same_state_number"), same["birth_date"].alias("same_birth_date"),
                         evidence.cast("int").alias("evidence")).distinct().checkpoint()
    # Evidence has five values at most, so ranks come from five counts.
    sizes = queue.groupBy("evidence").agg(F.count(F.lit(1)).alias("_n"))
    above = Window.partitionBy(F.lit(0)).orderBy(F.desc("evidence")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = sizes.select("evidence", (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).alias("review_rank"))
    return queue.join(F.broadcast(ranks), "evidence").select(
        "student_id_a", "student_id_b", "same_state_number", "same_birth_date", "evidence", "review_rank")
