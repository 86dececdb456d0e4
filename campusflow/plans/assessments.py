"""Curriculum assessments: classify tests from their titles, summarise results, mastery by standard.

``responses`` has one row per student and test, with the standards tested as a
list inside it (table ``assessment_response``).  Rows equal in test and student
are copies.  Titles are classified once per distinct title, a small dimension,
and joined to the responses, so the text rules never run per response.

Standards form a tree.  Results are first added up per school, test and
standard; only these sums are then carried up to the standards above.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.operators.hierarchy import ancestors, branch_sums
from campusflow.operators.joins import bounded_broadcast
from campusflow.session import materialize

BENCHMARK = 61  # percent correct at or above which a student meets the benchmark
MIN_GROUP = 15
MAX_REPEATED = 2_000_000  # repeated pairs of test and student, two numbers each, that are sent to every task
METRICS = ["n_students", "pct_bm", "avg_pct_correct", "n_bm"]


@dataclass(frozen=True)
class TitleRule:
    """How titles of one kind of test read.

    ``pattern`` names the parts it finds: ``curriculum``, ``grade`` (``K`` or
    a number), ``module``, and where there is one ``number`` and ``form``.
    """

    type: str
    pattern: str


PARTS = ["curriculum", "grade", "module", "number", "form"]
_HEAD = r"^SY\d\d-\d\d (?<curriculum>Eastwind|Lumen) G(?<grade>K|\d+) (?<module>M\d+) "
_TAIL = r"(?: (?<form>OER|SR))?(?: \(Paper Administration\))?$"

#: ``SY18-19 Eastwind G5 M2 Topic B``, and likewise for the other kinds; the first rule that fits a title counts.
TITLE_RULES = (
    TitleRule("TA", _HEAD + r"Topic (?<number>\w+)" + _TAIL),
    TitleRule("Checkpoint", _HEAD + r"Checkpoint (?<number>\w+)" + _TAIL),
    TitleRule("MM", _HEAD + "MM" + _TAIL),
    TitleRule("EOM", _HEAD + "EOM" + _TAIL),
)


def _part(rule: TitleRule, name: str) -> F.Column:
    """What the rule finds in the title for one named part; NULL if it has none."""
    if f"(?<{name}>" not in rule.pattern:
        return F.lit(None).cast("string")
    # Groups are numbered by their opening brackets, escaped and unnumbered ones aside.
    before = rule.pattern.split(f"(?<{name}>")[0].replace(r"\(", "").replace("(?:", "")
    return F.nullif(F.regexp_extract("title", rule.pattern, before.count("(") + 1), F.lit(""))


def classify_titles(titles: DataFrame, rules: tuple[TitleRule, ...] = TITLE_RULES) -> DataFrame:
    """Each distinct ``title`` with its ``type`` and parts; all NULL where no rule fits.

    The test's name joins curriculum, grade, module, type, number and answer
    form, skipping missing ones, so a paper version has the name of the test.
    """
    found = F.lit(None)
    for rule in reversed(rules):
        parts = F.struct(F.lit(rule.type).alias("type"), *(_part(rule, p).alias(p) for p in PARTS))
        found = F.when(F.col("title").rlike(rule.pattern), parts).otherwise(found)
    grade = F.when(F.col("p.grade") == "K", 0).otherwise(F.col("p.grade").try_cast("int"))
    name = F.concat_ws(" ", "p.curriculum", "p.grade", "p.module", "p.type", "p.number", "p.form")
    return titles.select("title").distinct().withColumn("p", found).select(
        "title", "p.curriculum", grade.alias("test_grade"), "p.module", "p.type", F.col("p.number").alias("type_number"),
        F.col("p.form").alias("subtype"), F.when(F.col("p").isNotNull(), name).alias("test_name"))


def unique_responses(responses: DataFrame, max_repeated: int = MAX_REPEATED) -> DataFrame:
    """One row per test and student.

    Responses are wide, and few are landed twice.  Tests and students alone
    are counted first; only the responses that repeat are then shuffled and
    sorted, all others pass as they are read.  With more than
    ``max_repeated`` repeated ones, all responses are shuffled.
    """
    keys = ["assessment_id", "student_id"]
    repeated = materialize(responses.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
                           .select(*[F.col(k).alias(f"_{k}") for k in keys]))
    if repeated.count() > max_repeated:
        return responses.dropDuplicates(keys)
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    once, again = (responses.join(F.broadcast(repeated), same, how) for how in ("left_anti", "left_semi"))
    return once.unionByName(again.dropDuplicates(keys))


def with_roster(responses: DataFrame, students: DataFrame) -> DataFrame:
    """Responses with the school record of their student, NULL where there is none."""
    roster = students.select(F.col("student_number").alias("local_student_id"), "lastfirst", "grade_level", "schoolid", "home_room")
    return responses.join(roster, "local_student_id", "left")


def classify_assessments(responses: DataFrame, students: DataFrame, since, rules: tuple[TitleRule, ...] = TITLE_RULES) -> DataFrame:
    """Responses from ``since`` on to tests whose title fits a rule, with classification and school record."""
    recent = responses.where(F.col("date_taken") >= F.lit(since)).select(
        "assessment_id", "title", "student_id", "local_student_id", "date_taken", "percent_correct")
    tests = bounded_broadcast(classify_titles(recent, rules).where("type IS NOT NULL"))
    return with_roster(unique_responses(recent.join(tests, "title")), students).select(
        "assessment_id", "title", "curriculum", "test_grade", "module", "type", "type_number", "subtype", "test_name",
        "student_id", "local_student_id", "lastfirst", "grade_level", "schoolid", "home_room", "date_taken", "percent_correct")


def unclassified_titles(responses: DataFrame, rules: tuple[TitleRule, ...] = TITLE_RULES) -> DataFrame:
    """Titles that fit no rule, with the tests and responses that classification leaves out."""
    other = bounded_broadcast(classify_titles(responses, rules).where("type IS NULL").select("title"))
    return (unique_responses(responses.select("assessment_id", "student_id", "title", "date_taken").join(other, "title"))
            .groupBy("title").agg(F.count_distinct("assessment_id").alias("assessments"), F.count(F.lit(1)).alias("responses"),
                                  F.min("date_taken").alias("first_taken"), F.max("date_taken").alias("last_taken")))


def assessment_summary(classified: DataFrame, schools: DataFrame, benchmark: float = BENCHMARK) -> DataFrame:
    """Per test, school and grade: dates, responses, benchmark count and share, mean percent (one decimal).

    Of several assessments with one test name at a school and grade, the
    highest assessment id is kept.  Students without a school record belong to
    no school and are left out.
    """
    keys = ["assessment_id", "title", "curriculum", "test_grade", "module", "type", "type_number", "subtype", "test_name",
            "schoolid", "grade_level"]
    s = (classified.groupBy(*keys)
         .agg(F.min("date_taken").alias("date_taken_1"), F.max("date_taken").alias("date_taken_2"),
              F.count(F.lit(1)).alias("n_students"), F.count_if(F.col("percent_correct") >= benchmark).alias("n_bm"),
              F.bround(F.avg("percent_correct"), 1).alias("avg_pct_correct"))
         .withColumn("pct_bm", F.col("n_bm") / F.col("n_students")))
    best = s.groupBy("test_name", "schoolid", "grade_level").agg(F.max_by(F.struct(*s.columns), "assessment_id").alias("s")).select("s.*")
    sch = bounded_broadcast(schools.select("schoolid", F.col("schoolabbreviation").alias("school")))
    return best.join(sch, "schoolid").select(*keys[:-2], "schoolid", "school", "grade_level", "date_taken_1", "date_taken_2",
                                             "n_students", "n_bm", "pct_bm", "avg_pct_correct")


def assessment_catalog(summary: DataFrame) -> DataFrame:
    """Every curriculum test with its place in its curriculum, its short name and its assessment ids.

    Tests are ordered by grade, module and the first day anyone took them.
    The short name leaves out curriculum and grade: ``M2 TA B``.
    """
    keys = ["curriculum", "test_grade", "module", "test_name"]
    tests = summary.groupBy(*keys).agg(F.min("date_taken_1").alias("first_taken"), F.sort_array(F.collect_set("assessment_id")).alias("ids"))
    number = F.regexp_extract("module", r"(\d+)", 1).try_cast("int")
    order = Window.partitionBy("curriculum").orderBy("test_grade", number, "first_taken", "test_name")
    return tests.select(*keys, F.regexp_substr("test_name", F.lit(r"M\d.*")).alias("short_name"), "first_taken",
                        F.row_number().over(order).alias("test_order"), F.explode("ids").alias("assessment_id"))


def standard_results(responses: DataFrame) -> DataFrame:
    """One row per student, test and standard, with the standard's code, parent, level and description."""
    return unique_responses(responses).select("assessment_id", "student_id", "local_student_id", F.inline("standards"))


def standard_mastery(responses: DataFrame, students: DataFrame, schools: DataFrame, digits: int = 1) -> DataFrame:
    """Per school, test and standard: students, mastered, points and shares, alone and with all standards below.

    ``pct_mastered`` counts the students with possible points.  A standard
    above tested ones has a row even if it was not tested itself; its
    ``branch_*`` columns add up the points of the whole branch, each
    standard's once.  Shares are fractions rounded to ``digits``.
    """
    keys = ["schoolid", "assessment_id"]
    # Texts stay out of the rows that are sorted and shuffled: there are few standards, each described in many responses.
    points = F.transform("standards", lambda s: F.struct(*[s[c].alias(c) for c in ("standard_id", "mastered", "points", "points_possible")]))
    slim = responses.select("assessment_id", "student_id", "local_student_id", points.alias("standards"))
    results = with_roster(unique_responses(slim), students).where("schoolid IS NOT NULL").select(*keys, F.inline("standards"))
    facts = materialize(results.groupBy(*keys, "standard_id").agg(
        F.count(F.lit(1)).alias("n_students"), F.count("mastered").alias("n_judged"), F.count_if("mastered").alias("sum_mastered"),
        F.sum("points").alias("sum_points"), F.sum("points_possible").alias("points_possible")))
    texts = ["standard_id", "parent_standard_id", "level", "custom_code", "description"]
    described = materialize(responses.select(F.inline("standards")).select(*texts).distinct().join(facts.select("standard_id").distinct(), "standard_id", "left_semi")
                            .groupBy("standard_id").agg(F.max(F.struct(*texts[1:])).alias("standard")).select("standard_id", "standard.*"))
    branches = branch_sums(facts, keys, "standard_id", ["sum_points", "points_possible"],
                           ancestors(described, "standard_id", "parent_standard_id"))
    branches = branches.select(*keys, "standard_id", F.col("sum_points").alias("branch_points"), F.col("points_possible").alias("branch_possible"))
    sch = bounded_broadcast(schools.select("schoolid", F.col("schoolabbreviation").alias("school")))

    def share(part, whole):
        return F.bround(F.try_divide(F.col(part), F.col(whole)), digits)

    return (branches.join(facts, [*keys, "standard_id"], "left").join(bounded_broadcast(described), "standard_id", "left").join(sch, "schoolid")
            .select("schoolid", "school", "assessment_id", "standard_id", "custom_code", "parent_standard_id", "level", "description",
                    F.coalesce("n_students", F.lit(0)).alias("n_students"), F.coalesce("sum_mastered", F.lit(0)).alias("sum_mastered"),
                    "sum_points", "points_possible", share("sum_mastered", "n_judged").alias("pct_mastered"),
                    share("sum_points", "points_possible").alias("pct_correct"), "branch_points", "branch_possible",
                    share("branch_points", "branch_possible").alias("branch_pct_correct")))


def assessment_matrix(summary: DataFrame, grade: int, curriculum: str, types: list[str] | None = None, metric: str = "pct_bm",
                      min_n: int = MIN_GROUP) -> DataFrame:
    """School by test table of one metric, tests ordered by their median first date.

    Only groups of at least ``min_n`` students count; the benchmark share is
    shown x100 to one decimal.  The test names (a short list) become columns.
    """
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}")
    s = summary.where((F.col("grade_level") == grade) & (F.col("curriculum") == curriculum) & (F.col("n_students") >= min_n))
    if types is not None:
        s = s.where(F.col("type").isin(list(types)))
    value = F.bround(F.col(metric) * 100, 1) if metric == "pct_bm" else F.col(metric)
    order = (s.groupBy("test_name").agg(F.median(F.unix_date("date_taken_1")).alias("_m"))
             .orderBy("_m", "test_name").select("test_name"))
    levels = [r[0] for r in order.collect()]
    return s.groupBy("school").pivot("test_name", levels).agg(F.first(value))


def standard_profile(mastery: DataFrame, assessment_id, min_n: int = MIN_GROUP) -> DataFrame:
    """Long form of share mastered and share correct per standard of one assessment with enough students."""
    m = mastery.where((F.col("assessment_id") == F.lit(assessment_id)) & (F.col("points_possible") > 0)
                      & (F.col("n_students") >= min_n))
    return m.unpivot(["school", "assessment_id", "standard_id", "custom_code", "description", "n_students"],
                     ["pct_mastered", "pct_correct"], "measure", "value")
