"""Alumni school and college jobs over the landed alumni records, contacts and school directory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.jobs import alumni
from campusflow.plans import colleges as plan
from campusflow.session import materialize
from campusflow.sources import sinks
from campusflow.sources.tables import TableSource


def _people(spark: SparkSession, root: str, class_year: int | None = None) -> DataFrame:
    t = TableSource(spark, root)
    contacts = t.table("contact")
    if class_year is not None:
        contacts = contacts.where(F.col("hs_class") == class_year)
    return plan.alumni(t.table("alumni_record"), contacts, t.table("account"))


def _latest_note(spark: SparkSession, root: str):
    return TableSource(spark, root).table("contact_note").agg(F.max("date_c")).first()[0]


def _notes_per_person(t: TableSource) -> DataFrame:
    return t.table("contact_note").groupBy("contact_c").agg(F.count_distinct("id").alias("contacts"))


def enrollment_history(spark: SparkSession, root: str, class_year: int | None = None, partners: list[str] | None = None) -> DataFrame:
    """One row per alumnus and enrollment, with school type, rates and partner flags."""
    return plan.enrollment_history(_people(spark, root, class_year), partners)


def application_facts(spark: SparkSession, root: str, class_year: int | None = None) -> DataFrame:
    """Applications of one class (default: the one that graduates in the year of the latest note)."""
    class_year = class_year or _latest_note(spark, root).year
    return plan.application_facts(_people(spark, root, class_year), TableSource(spark, root).table("account"), class_year)


def application_status_counts(spark: SparkSession, root: str, class_year: int | None = None) -> DataFrame:
    """Applications per alumnus and submission status, with zeros, flagging alumni with nothing submitted."""
    return plan.application_status_counts(application_facts(spark, root, class_year))


def application_funnel(spark: SparkSession, root: str, class_year: int | None = None) -> DataFrame:
    """Alumni per current school by their best application status."""
    return plan.application_funnel(application_facts(spark, root, class_year))


def school_transitions(spark: SparkSession, root: str, class_year: int | None = None) -> DataFrame:
    """Each alumnus's latest school outside the network, the number of such schools and of counselor contacts."""
    return plan.school_transitions(_people(spark, root, class_year), _notes_per_person(TableSource(spark, root)))


def first_school_outcomes(spark: SparkSession, root: str, class_year: int | None = None, partners: list[str] | None = None) -> DataFrame:
    """How alumni fared at their first school outside the network."""
    return plan.first_school_outcomes(_people(spark, root, class_year), partners)


def college_undermatch(spark: SparkSession, root: str, class_year: int | None = None, min_accepts: int = 3, gap: float = 10.0) -> DataFrame:
    """College enrollments of alumni with several acceptances, flagging those well below their best one."""
    return plan.college_undermatch(_people(spark, root, class_year), min_accepts, gap)


def college_options(spark: SparkSession, root: str, class_year: int | None = None, min_accepts: int = 3, gap: float = 10.0) -> DataFrame:
    """Every acceptance of those alumni and whether it comes near their best one."""
    return plan.college_options(_people(spark, root, class_year), min_accepts, gap)


def intent_outcomes(spark: SparkSession, root: str, class_year: int | None = None) -> DataFrame:
    """Each intended college enrollment beside what became of it."""
    return plan.intent_outcomes(_people(spark, root, class_year))


def summer_melt(spark: SparkSession, root: str) -> DataFrame:
    """Per class, intended college enrollments that came to nothing by 1 October."""
    return plan.summer_melt(_people(spark, root))


def four_to_two_melt(spark: SparkSession, root: str) -> DataFrame:
    """Per class, intents to attend four-year colleges that ended elsewhere."""
    return plan.four_to_two_melt(_people(spark, root))


def enrollment_pathways(spark: SparkSession, root: str, class_year: int | None = None) -> DataFrame:
    """Sequences of school types after the network's schools, counted for every beginning."""
    return plan.enrollment_pathways(plan.pathways(_people(spark, root, class_year)))


def pathway_members(spark: SparkSession, root: str, steps: tuple[str, ...] = ("public_4_yr",), class_year: int | None = None) -> DataFrame:
    """Alumni whose pathway contains the given steps in a row."""
    return plan.pathway_members(plan.pathways(_people(spark, root, class_year)), list(steps))


def enrollment_timeline(spark: SparkSession, root: str, as_of=None, class_year: int | None = None) -> DataFrame:
    """Schools outside the network as intervals up to ``as_of`` (default: the latest note)."""
    return plan.enrollment_timeline(_people(spark, root, class_year), as_of or _latest_note(spark, root))


def alumni_report_bundle(spark: SparkSession, root: str, as_of=None, class_year: int | None = None, path: str | None = None) -> DataFrame:
    """The nightly alumni job: publish outreach, application, enrollment and melt tables as one named bundle.

    ``class_year`` (default: the class that graduates in the year of
    ``as_of``, the latest note) limits applications, transitions and matches;
    the enrollment history and summer melt cover every class.  People and
    their records are joined once.  Returns the manifest: table name and row count.
    """
    t = TableSource(spark, root)
    as_of = dt.date.fromisoformat(str(as_of or _latest_note(spark, root)))
    class_year = class_year or as_of.year
    people = materialize(_people(spark, root))
    chosen = people.where(F.col("hs_class") == class_year)
    facts = plan.application_facts(people, t.table("account"), class_year)
    return sinks.publish_bundle(spark, {
        "contact_facts": alumni.contact_facts(spark, root), "cumulative_reach": alumni.cumulative_reach(spark, root, as_of),
        "outreach_forecasts": alumni.outreach_forecasts(spark, root, as_of), "application_facts": facts,
        "application_status_counts": plan.application_status_counts(facts), "enrollment_history": plan.enrollment_history(people),
        "school_transitions": plan.school_transitions(chosen, _notes_per_person(t)), "college_undermatch": plan.college_undermatch(chosen),
        "college_options": plan.college_options(chosen), "summer_melt": plan.summer_melt(people)},
        path or sinks.output_root(spark, "alumni_bundle"))
