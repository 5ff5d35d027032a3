"""The model graph from raw extracts to reports, wired once per run.

Each property is a lazy DataFrame; nothing runs until a caller acts on one.
Building the graph in one object lets every report share the same staging
and star definitions, and lets a run persist the fact once and reuse it.
"""

from __future__ import annotations

from contextlib import contextmanager
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorestar.config import DEFAULT_RULES, Rules
from scorestar.operators import staging, star, reports
from scorestar.operators.joins import bounded_broadcasts, parts_for
from scorestar.sources import Extracts

# Partition columns of stored models (others are stored unpartitioned).
PARTITIONS = {"fct_assessment_results": ["school_year", "window_id"]}

REPORTS = ("rpt_proficiency_trends", "rpt_student_growth", "rpt_at_risk_cohorts")

PUBLISHED_TABLES = ("dim_student", "dim_school", "dim_subject", "dim_window", "fct_assessment_results", *REPORTS)


class AssessmentModels:
    """Staging, star and report models over one delivery of extracts."""

    def __init__(self, extracts: Extracts, rules: Rules = DEFAULT_RULES):
        self.extracts = extracts
        self.rules = rules
        self._stored: set[str] = set()
        # While they are shared: results with a student id and the roster, both dealt out by student, and the schools.
        self._shared: tuple[DataFrame, DataFrame, DataFrame] | None = None

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES,
                 fmt: str = "parquet") -> "AssessmentModels":
        return cls(Extracts(spark, source_dir, fmt), rules)

    @property
    def spark(self) -> SparkSession:
        return self.extracts.spark

    # Lookups whose size is bounded by the program, not by enrolment: checked, then broadcast.
    @cached_property
    def _lookups(self) -> dict[str, DataFrame]:
        return bounded_broadcasts({"windows": self.extracts.benchmark_windows,
                                   "subjects": self.extracts.subjects,
                                   "schools": self.extracts.schools})

    @property
    def windows_lookup(self) -> DataFrame:
        return self._lookups["windows"]

    @property
    def subjects_lookup(self) -> DataFrame:
        return self._lookups["subjects"]

    # Staging
    @cached_property
    def stg_students(self) -> DataFrame:
        return staging.stg_students(self.extracts.students)

    @cached_property
    def stg_schools(self) -> DataFrame:
        return staging.stg_schools(self._lookups["schools"])

    @cached_property
    def stg_assessments(self) -> DataFrame:
        return staging.stg_assessments(self.extracts.assessment_results, self.windows_lookup,
                                       self.subjects_lookup, self.rules)

    # Star
    @cached_property
    def dim_student(self) -> DataFrame:
        return star.dim_student(self.stg_students)

    @cached_property
    def dim_school(self) -> DataFrame:
        return star.dim_school(self.stg_schools)

    @cached_property
    def dim_subject(self) -> DataFrame:
        return star.dim_subject(self.stg_assessments)

    @cached_property
    def dim_window(self) -> DataFrame:
        return star.dim_window(self.stg_assessments)

    @cached_property
    def fct_assessment_results(self) -> DataFrame:
        if self._shared:
            return self._shared[0].unionByName(star.results_without_student(self.stg_assessments))
        return star.fct_assessment_results(self.stg_assessments, self.dim_student)

    @cached_property
    def _student_results(self) -> DataFrame:
        """The fact's rows that have a student id, for reports that need the student anyway.

        Joined on student_id itself, so the joins with the student dimension
        that follow reuse the partitioning of this one.
        """
        if self._shared:
            return self._shared[0]
        known = F.col("student_id").isNotNull()
        if "fct_assessment_results" in self._stored:
            return self.fct_assessment_results.where(known)
        return star.fct_assessment_results(self.stg_assessments.where(known), self.dim_student, spread_nulls=False)

    @property
    def _roster(self) -> DataFrame:
        """The student dimension, for joins by student."""
        return self._shared[1] if self._shared else self.dim_student

    @property
    def _schools(self) -> DataFrame:
        """The school dimension, for joins; a stored copy would no longer be marked for broadcast."""
        return self._shared[2] if self._shared else self.dim_school

    def deal_out_results(self) -> tuple[DataFrame, DataFrame]:
        """Build the models from here on from results and roster that are dealt out and sorted by student.

        The reports join them by student again, and then neither shuffle nor
        sort them.  The number of parts follows the number of results, so the
        memory of a task doesn't grow with them.  Returns the results joined
        with the roster, and the roster.
        """
        parts = parts_for(self.extracts.assessment_results)

        def by_student(df: DataFrame) -> DataFrame:
            return df.repartition(parts, "student_id").sortWithinPartitions("student_id")

        roster = by_student(self.dim_student.where(F.col("student_id").isNotNull()))
        staged = self.stg_assessments.where(F.col("student_id").isNotNull()).drop("subject_name", "window_label", "test_date")
        results = star.fct_assessment_results(by_student(staged), roster, spread_nulls=False)
        self._share((results, roster, star.dim_school(staging.stg_schools(self._lookups["schools"]))))
        return results, roster

    @contextmanager
    def shared_results(self):
        """Join the results with the roster once for all models that are written inside the block.

        Both are dealt out by student and kept on the executors' disks until
        the block ends.
        """
        kept = [df.persist(StorageLevel.DISK_ONLY) for df in self.deal_out_results()]
        try:
            yield self
        finally:
            self._share(None)
            for df in kept:
                df.unpersist()

    def _share(self, frames: tuple[DataFrame, DataFrame, DataFrame] | None) -> None:
        self._shared = frames
        for name in ("fct_assessment_results", "_student_results", "assessment_detail", *REPORTS):
            if name not in self._stored:
                self.__dict__.pop(name, None)

    def growth_with(self, *columns: str) -> DataFrame:
        """The growth report with further columns of the roster row, such as school_id."""
        return reports.rpt_student_growth(self._student_results, self._roster, self._schools,
                                          self.rules, keep=columns)

    @cached_property
    def assessment_detail(self) -> DataFrame:
        # Every fact row's window comes from the staged results, and the
        # window lookup has one row per window_id, so the window dimension
        # holds exactly one row per window_id the fact can carry.  Taking the
        # label from the lookup gives the same rows without a second scan and
        # de-duplication of the whole result extract.
        windows = self.windows_lookup.select("window_id", "window_label")
        fct = self._student_results.where(F.col("window_id").isNotNull())
        return star.assessment_detail(fct, self._schools, self._roster, windows,
                                      window_how="left")

    # Reports
    @cached_property
    def rpt_proficiency_trends(self) -> DataFrame:
        return reports.rpt_proficiency_trends(self.assessment_detail, self.rules)

    @cached_property
    def rpt_student_growth(self) -> DataFrame:
        return self.growth_with()

    @cached_property
    def rpt_at_risk_cohorts(self) -> DataFrame:
        return self.at_risk_with()

    def at_risk_with(self, *columns: str) -> DataFrame:
        """The intervention roster with further columns of the roster row, such as school_id."""
        # A stored growth report would have to be dealt out by student again.
        growth = self.growth_with() if self._shared else self.rpt_student_growth
        return reports.rpt_at_risk_cohorts(self._student_results, growth, self._roster,
                                           self._schools, self.rules, keep=columns)

    def use(self, name: str, df: DataFrame) -> None:
        """Replace one model by an equivalent DataFrame (say, its stored copy).

        Models built afterwards read the replacement, so a run that has
        written the fact once builds every report from the written files.
        """
        if name not in type(self).__dict__:
            raise KeyError(name)
        self.__dict__[name] = df
        self._stored.add(name)
        self.__dict__.pop("_student_results", None)

    def materialize(self, names, folder: str) -> dict[str, str]:
        """Write the named models (in dependency order) as Parquet and use the written copies.

        Every later model, report and check then reads the files, so each
        model is computed exactly once per run however many outputs use it.
        The fact is partitioned by school year and window, so reports that
        read one window (Spring rosters, Fall-Spring growth) prune the rest.
        Returns the path of each written model.
        """
        paths = {}
        for name in names:
            df = getattr(self, name)
            path = f"{folder.rstrip('/')}/{name}"
            writer = df.write.mode("overwrite")
            if PARTITIONS.get(name):
                writer = writer.partitionBy(*PARTITIONS[name])
            writer.parquet(path)
            self.use(name, self.spark.read.schema(df.schema).parquet(path).select(*df.columns))
            paths[name] = path
        return paths

    def published(self) -> dict[str, DataFrame]:
        """The eight published tables, by name."""
        return {name: getattr(self, name) for name in PUBLISHED_TABLES}

    def by_name(self) -> dict[str, DataFrame]:
        """Every staging, star and report model, by name."""
        return {**self.staging_views(), **self.published(), "assessment_detail": self.assessment_detail}

    def staging_views(self) -> dict[str, DataFrame]:
        return {"stg_students": self.stg_students, "stg_schools": self.stg_schools,
                "stg_assessments": self.stg_assessments}
