"""Alumni school and college outcomes: histories, applications, undermatch, melt and pathways.

The alumni system exports one record per person with two lists inside it, the
applications and the enrollments (table ``alumni_record``).  ``alumni`` joins
those records to the people and adds each school's name, type and rates to the
list elements where they stand.  Every report then works inside the row: it
filters and compares a person's lists, and only elements that it returns or
counts leave the row.  Applications are never joined to enrollments.

ECC (expected college completion) is a college's six-year minority graduation
rate in percent.  Elements landed twice count once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusflow.functions import calendar as cal
from campusflow.operators.joins import bounded_broadcast

NETWORK_TYPE = "Network School"  # account type of the network's own schools
NETWORK_PATTERN = "Network"  # text in the types of own and former own schools
COLLEGE = "College"
ACCEPTED = "Accepted"
INTENT = "Intent"
NEVER_CAME = "Did Not"
FOUR_YEAR = "4 yr"
ENROLLED_STATUSES = ["Attending", "Withdrawn"]
SUBMISSIONS = ["submitted", "in_progress", "wishlist"]

# Statuses of an enrollment that took place or is planned, as shown on timelines.
TIMELINE_STATUSES = ["Graduated", "Transferred out", "Withdrawn", "Attending", "Matriculated", "Other",
                     "Did Not Enroll", "Deferred"]

#: Schools and colleges that fit the directory each row looks up.
DIRECTORY_LIMIT = 20_000


def _has(value: Column, text: str) -> Column:
    """Whether a text holds another; false for NULL."""
    return F.coalesce(value.contains(text), F.lit(False))


def alumni(records: DataFrame, contacts: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per person with both lists, their elements completed by what the directory knows of the school.

    Enrollments are sorted by start date, then id.  People without a record
    have empty lists.  ``accounts`` is the directory of schools; one of more
    than ``DIRECTORY_LIMIT`` raises an error.
    """
    entry = F.struct("name", "type", "record_type", F.col("graduation_rate").alias("grad_rate"), F.col("minority_graduation_rate").alias("ecc"))
    schools = accounts.where("id IS NOT NULL").groupBy("id").agg(F.max(entry).alias("school"))
    if schools.limit(DIRECTORY_LIMIT + 1).count() > DIRECTORY_LIMIT:
        raise ValueError(f"the directory holds more than {DIRECTORY_LIMIT} schools")
    directory = schools.agg(F.map_from_entries(F.collect_list(F.struct("id", "school")))).scalar()

    def school(x: Column) -> list[Column]:
        found = F.try_element_at(F.col("_directory"), x["school_c"])
        return [x["school_c"].alias("school_c"), found["name"].alias("school_name"), *(
            found[c].alias(c) for c in ("type", "record_type", "grad_rate", "ecc"))]

    applications = F.transform(F.array_distinct("applications"), lambda a: F.struct(
        a["id"].alias("id"), *school(a), a["application_submission_status_c"].alias("submission_status"),
        a["application_status_c"].alias("decision"), a["matriculation_decision_c"].alias("matriculation"), a["is_deleted"].alias("is_deleted")))
    enrollments = F.array_sort(F.transform(F.array_distinct("enrollments"), lambda e: F.struct(
        e["start_date_c"].alias("start_date"), e["id"].alias("id"), *school(e), e["type_c"].alias("level"), e["status_c"].alias("status"),
        e["starting_grade_c"].alias("starting_grade"))))
    complete = records.withColumn("_directory", directory).select(
        F.col("contact_id").alias("id"), applications.alias("applications"), enrollments.alias("enrollments"))
    people = contacts.select("id", "first_name", "last_name", F.col("name").alias("student_name"), "owner_id", "hs_class",
                             F.col("currently_enrolled_school_c").alias("current_school_c"))
    return people.join(complete, "id", "left").withColumns(
        {c: F.coalesce(c, F.array().cast(complete.schema[c].dataType)) for c in ("applications", "enrollments")})


def _outside(e: Column) -> Column:
    """An enrollment at a school that is not the network's own."""
    return F.coalesce(e["type"] != NETWORK_TYPE, F.lit(True))


def enrollment_history(people: DataFrame, partners: list[str] | None = None, partner_type: str = "Partner") -> DataFrame:
    """One row per person and enrollment, with school type and graduation rates.

    The starting grade is raised to at least 8 (NULL stays NULL).  Schools
    named in ``partners`` get a partner flag and ``partner_type`` as their
    alternative type.
    """
    h = people.select("id", "last_name", "first_name", "hs_class", F.explode("enrollments").alias("e"))
    partner = F.coalesce(F.col("e.school_name").isin(list(partners or [])), F.lit(False))
    return h.select("id", "last_name", "first_name", "hs_class", F.col("e.id").alias("enrollment_id"), "e.school_c", "e.school_name",
                    F.when(F.col("e.starting_grade") < 8, 8).otherwise(F.col("e.starting_grade")).alias("node_grade"),
                    "e.start_date", "e.type", "e.level", "e.status", "e.grad_rate", "e.ecc",
                    cal.academic_first_year("e.start_date").alias("school_year"), partner.alias("partner"),
                    F.when(partner, F.lit(partner_type)).otherwise(F.col("e.type")).alias("type_partner"))


def application_facts(people: DataFrame, accounts: DataFrame, class_year: int) -> DataFrame:
    """People of one graduating class with their current school and, one row each, their applications.

    People without applications have one row without any.  Deleted
    applications are left out.
    """
    names = bounded_broadcast(accounts.select(F.col("id").alias("current_school_c"), F.col("name").alias("school")))
    live = F.filter("applications", lambda a: ~F.coalesce(a["is_deleted"], F.lit(False)))
    return (people.where(F.col("hs_class") == class_year).join(names, "current_school_c", "left")
            .select("id", "last_name", "first_name", "hs_class", F.col("owner_id").alias("counselor"), "school", F.explode_outer(live).alias("a"))
            .select("id", "last_name", "first_name", "hs_class", "counselor", "school", F.col("a.id").alias("application_id"),
                    F.col("a.school_c").alias("applied_school_c"), F.col("a.school_name").alias("applied_school"),
                    "a.submission_status", "a.decision", "a.matriculation"))


def _status_key(c: str) -> Column:
    return F.regexp_replace(F.lower(F.trim(F.col(c))), r"[^a-z0-9]+", "_")


def application_status_counts(facts: DataFrame, statuses: list[str] | None = None) -> DataFrame:
    """Dense person x status counts, zero-filled, flagging people with nothing submitted.

    Statuses are compared as snake-case keys (``In Progress`` is
    ``in_progress``); ``no_status`` counts applications without one.
    """
    key = _status_key("submission_status")
    levels = {s: F.count_if(key == s) for s in statuses or SUBMISSIONS}
    levels["no_status"] = F.count_if(F.col("application_id").isNotNull() & F.col("submission_status").isNull())
    per = facts.groupBy("id", "last_name", "first_name", "school", "hs_class").agg(
        *[n.alias(s) for s, n in levels.items()], (F.count_if(key == "submitted") == 0).alias("nothing_submitted"))
    return per.select("id", "last_name", "first_name", "school", "hs_class", "nothing_submitted",
                      F.inline(F.array(*[F.struct(F.lit(s).alias("status"), F.col(s).alias("n")) for s in levels])))


def application_funnel(facts: DataFrame) -> DataFrame:
    """People per school by their best application status: submitted, in progress or wishlist, or none."""
    key = _status_key("submission_status")
    best = facts.groupBy("school", "id").agg(F.max(F.when(key == "submitted", 2).when(key.isin("in_progress", "wishlist"), 1).otherwise(0)).alias("best"))
    status = F.when(F.col("best") == 2, "submitted").when(F.col("best") == 1, "in_progress_or_wishlist").otherwise("none")
    return best.groupBy("school", status.alias("status")).agg(F.count(F.lit(1)).alias("people"))


def school_transitions(people: DataFrame, notes_per_person: DataFrame) -> DataFrame:
    """Each person's latest non-network enrollment, how many such enrollments they had, and their counselor contacts.

    ``notes_per_person`` has ``contact_c, contacts``; people without contacts show 0.
    """
    outside = F.filter("enrollments", _outside)
    last = people.withColumn("_o", outside).where(F.size("_o") > 0).select(
        "id", "last_name", "first_name", "hs_class", F.element_at("_o", -1).alias("e"), F.size("_o").alias("transitions"))
    return last.join(notes_per_person.select(F.col("contact_c").alias("id"), "contacts"), "id", "left").select(
        "id", "last_name", "first_name", "hs_class", "e.start_date", "e.school_name", "e.type", "e.status", "transitions",
        F.coalesce("contacts", F.lit(0)).alias("contacts"))


def first_school_outcomes(people: DataFrame, partners: list[str] | None = None) -> DataFrame:
    """Status counts of each person's earliest non-network enrollment, split by whether the school is a partner.

    Enrollments that start on that same first day all count.
    """
    outside = F.filter("enrollments", lambda e: _outside(e) & e["start_date"].isNotNull())
    first = people.withColumn("_o", outside).select(F.explode(F.filter("_o", lambda e: e["start_date"] == F.col("_o")[0]["start_date"])).alias("e"))
    partner = F.coalesce(F.col("e.school_name").isin(list(partners or [])), F.lit(False))
    return first.groupBy("e.status", partner.alias("partner")).agg(F.count(F.lit(1)).alias("people"))


# Undermatch ------------------------------------------------------------------------------------


def _matched(people: DataFrame, min_accepts: int) -> DataFrame:
    """People with enough acceptances who enrolled at a college, with the best rate accepted and the lowest enrolled."""
    accepted = F.filter("applications", lambda a: (a["record_type"] == COLLEGE) & (a["decision"] == ACCEPTED)
                        & ~F.coalesce(a["is_deleted"], F.lit(True)))
    enrolled = F.filter("enrollments", lambda e: (e["level"] == COLLEGE) & e["status"].isin(ENROLLED_STATUSES) & e["ecc"].isNotNull())
    return (people.select("id", "student_name", "hs_class", accepted.alias("accepted"), enrolled.alias("enrolled"))
            .where((F.size("accepted") >= min_accepts) & (F.size("enrolled") > 0))
            .withColumn("best_accepted_ecc", F.array_max(F.transform("accepted", lambda a: a["ecc"])))
            .withColumn("lowest_enrolled_ecc", F.array_min(F.transform("enrolled", lambda e: e["ecc"]))))


def college_undermatch(people: DataFrame, min_accepts: int = 3, gap: float = 10.0) -> DataFrame:
    """College enrollments of people with ``min_accepts`` or more acceptances, and whether the person is undermatched.

    Undermatched is who was accepted by a college whose ECC lies at least
    ``gap`` points above that of a college they enrolled at.  One row per
    enrollment (``Attending`` or ``Withdrawn``, with a known ECC).
    """
    return _matched(people, min_accepts).select(
        "id", "student_name", "hs_class", F.size("accepted").alias("acceptances"), "best_accepted_ecc",
        (F.col("best_accepted_ecc") - F.col("lowest_enrolled_ecc") >= gap).alias("undermatched"), F.explode("enrolled").alias("e")
    ).select("id", "student_name", "hs_class", "acceptances", "best_accepted_ecc", F.col("e.id").alias("enrollment_id"),
             F.col("e.school_name").alias("enrolled_school"), F.col("e.status").alias("enroll_status"), F.col("e.ecc").alias("enroll_ecc"),
             (F.col("e.ecc") + gap).alias("undermatch_bound"), "undermatched")


def college_options(people: DataFrame, min_accepts: int = 3, gap: float = 10.0) -> DataFrame:
    """Each acceptance of the same people, marked a match when within ``gap`` points of their best accepted ECC.

    At exactly ``gap`` points a college is still a match.  Colleges without a
    known ECC have no distance and no verdict.  ``enrolled`` says whether the
    person enrolled there.
    """
    at = F.transform("enrolled", lambda e: e["school_c"])
    distance = F.col("best_accepted_ecc") - F.col("a.ecc")
    return _matched(people, min_accepts).select(
        "id", "student_name", "hs_class", "best_accepted_ecc", at.alias("at"),
        (F.col("best_accepted_ecc") - F.col("lowest_enrolled_ecc") >= gap).alias("undermatched"), F.explode("accepted").alias("a")
    ).select("id", "student_name", "hs_class", F.col("a.id").alias("application_id"), "a.school_c", "a.school_name", "a.type", "a.ecc",
             "best_accepted_ecc", distance.alias("distance"), (distance <= gap).alias("match"),
             F.array_contains("at", F.col("a.school_c")).alias("enrolled"), "undermatched")


# Melt ------------------------------------------------------------------------------------------


def intent_outcomes(people: DataFrame) -> DataFrame:
    """Each intended college enrollment beside the person's first college enrollment by 1 October of their class year.

    An intent is a college application whose matriculation decision says so;
    a person may have several.  Enrollments that never took place do not
    count.  ``melted`` says that there was none in time.  ``melted_to_two`` is
    for intents to attend four-year colleges only: true when the first
    enrollment was at no four-year college or at one of unknown type, NULL
    when there was none.  People without a class year have no deadline and are
    left out.
    """
    intents = F.filter("applications", lambda a: (a["record_type"] == COLLEGE) & _has(a["matriculation"], INTENT))
    deadline = F.make_date("hs_class", F.lit(10), F.lit(1))
    came = F.filter("enrollments", lambda e: (e["level"] == COLLEGE) & ~_has(e["status"], NEVER_CAME) & (e["start_date"] <= deadline))
    first = F.get(came, 0)  # enrollments are in order of their start
    four = _has(F.col("i.type"), FOUR_YEAR)
    return (people.where("hs_class IS NOT NULL").select("id", "first_name", "last_name", "hs_class", first.alias("e"), F.explode(intents).alias("i"))
            .select("id", "first_name", "last_name", "hs_class", F.col("i.id").alias("application_id"), F.col("i.school_name").alias("intended_school"),
                    F.col("i.type").alias("intended_type"), F.col("e.start_date").alias("enroll_date"), F.col("e.school_name").alias("enrolled_school"),
                    F.col("e.type").alias("enrolled_type"), F.col("e").isNull().alias("melted"),
                    F.when(four & F.col("e").isNotNull(), ~_has(F.col("e.type"), FOUR_YEAR)).alias("melted_to_two"), four.alias("four_year_intent")))


def melt_shares(outcomes: DataFrame, flag: str) -> DataFrame:
    """Intents per class, how many melted by ``flag``, and their share in whole percent (half to even)."""
    return (outcomes.groupBy("hs_class").agg(F.count(F.lit(1)).alias("intents"), F.count_if(flag).alias("melted"))
            .withColumn("pct_melted", F.bround(100.0 * F.col("melted") / F.col("intents"), 0)))


def summer_melt(people: DataFrame) -> DataFrame:
    """Per class, the share of intended college enrollments without any college enrollment in time."""
    return melt_shares(intent_outcomes(people), "melted")


def four_to_two_melt(people: DataFrame) -> DataFrame:
    """Per class, the share of intents to attend a four-year college whose person first went elsewhere."""
    return melt_shares(intent_outcomes(people).where("four_year_intent"), "melted_to_two")


# Pathways --------------------------------------------------------------------------------------


def pathways(people: DataFrame, excluded: str = NETWORK_PATTERN) -> DataFrame:
    """Each person's ``steps``: types of the schools they attended outside the network, in order, as short labels.

    A label is the type in lower case with underscores, ``public_4_yr``.
    Schools of unknown type and enrollments without a date are no steps;
    people without steps have an empty list.
    """
    steps = F.transform(F.filter("enrollments", lambda e: e["type"].isNotNull() & e["start_date"].isNotNull() & ~_has(e["type"], excluded)),
                        lambda e: F.regexp_replace(F.lower(e["type"]), "[^a-z0-9]+", "_"))
    return people.select("id", "first_name", "last_name", "hs_class", steps.alias("steps"))


def enrollment_pathways(paths: DataFrame) -> DataFrame:
    """The tree of pathways: per path, the people whose steps begin with it and those who have no further step.

    Every person counts at each beginning of their path, so one aggregation
    gives all levels.  ``parent`` is the path without its last step.
    """
    begun = paths.select(F.size("steps").alias("n"), "steps", F.explode(F.when(F.size("steps") > 0, F.sequence(F.lit(1), F.size("steps")))).alias("depth"))
    path = F.array_join(F.slice("steps", F.lit(1), F.col("depth")), "-")
    parent = F.when(F.col("depth") > 1, F.array_join(F.slice("steps", F.lit(1), F.col("depth") - 1), "-"))
    return begun.groupBy(path.alias("path"), parent.alias("parent"), "depth").agg(
        F.count(F.lit(1)).alias("people"), F.count_if(F.col("n") == F.col("depth")).alias("ended_here"))


def pathway_members(paths: DataFrame, steps: list[str]) -> DataFrame:
    """People whose pathway contains ``steps`` one after the other, as whole steps."""
    if not steps:
        raise ValueError("no steps to look for")

    def here(at: Column) -> Column:
        return reduce(Column.__and__, [F.coalesce(F.get("steps", at + i) == s, F.lit(False)) for i, s in enumerate(steps)])

    found = F.exists(F.sequence(F.lit(0), F.size("steps")), here)
    return paths.where(found).select("id", "first_name", "last_name", "hs_class", F.array_join("steps", "-").alias("path"))


def enrollment_timeline(people: DataFrame, as_of, statuses: list[str] | None = None) -> DataFrame:
    """Non-network enrollments as intervals: each ends where a later one starts, the last at ``as_of``.

    Enrollments that start on one day run side by side until the next later
    start.  Nobody leaves a school without entering another, as only starts
    are recorded, so there are no gaps.  Enrollments without a start date and
    those that start after ``as_of`` have no place on the timeline.  Rows whose
    status is not among ``statuses`` drop out after the ends are set.
    """
    day = cal.lit_date(as_of)
    begun = people.withColumn("_o", F.filter("enrollments", lambda e: _outside(e) & (e["start_date"] <= day)))
    ends = F.transform("_o", lambda e: F.struct(e.alias("e"), F.coalesce(F.array_min(F.filter(
        F.transform("_o", lambda o: o["start_date"]), lambda s: s > e["start_date"])), day).alias("end")))
    return (begun.select("id", "student_name", F.posexplode(ends).alias("n", "x"))
            .where(F.col("x.e.status").isin(TIMELINE_STATUSES if statuses is None else list(statuses)))
            .select(F.concat_ws("_", "id", (F.col("n") + 1).cast("string")).alias("item_id"), F.col("id").alias("group"), "student_name",
                    F.col("x.e.start_date").alias("start"), "x.end", F.col("x.e.school_name").alias("content"), "x.e.type", "x.e.status"))
