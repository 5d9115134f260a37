"""Business rules: the thresholds and labels used to select, flag or remove students."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.values import above, at_least

STRESS_LEVELS = ("Low", "Moderate", "High")
HOURS_IN_DAY = 24.0
MAX_GRADE = 10.0


@dataclass(frozen=True)
class Rules:
    """Selection rules, with the standard thresholds as defaults. Null and NaN values never match a rule."""

    scholarship_grade: float = 7.0
    counseling_levels: tuple[str, ...] = ("Moderate", "High")
    sports_hours: float = 5.0
    top_grade: float = 9.75
    removal_grade: float = 2.0
    heavy_study_hours: float = 5.0

    def cohorts(self) -> dict[str, Column]:
        """Return each cohort's membership predicate over the nine student fields."""
        return {
            "scholarship": at_least(F.col("grades"), self.scholarship_grade),
            "counseling": F.col("stress_level").isin(*self.counseling_levels),
            "sports": at_least(
                F.col("physical_activity_hours_per_day"), self.sports_hours
            ),
        }

    def is_top_performer(self) -> Column:
        return at_least(F.col("grades"), self.top_grade)

    def is_low_grade(self) -> Column:
        return F.col("grades") <= self.removal_grade

    def is_heavy_study(self) -> Column:
        return above(F.col("study_hours"), self.heavy_study_hours)


class Student(NamedTuple):
    """One row of the students table."""

    student_id: int
    gender_id: int | None
    stress_level: str | None


@dataclass(frozen=True)
class Edits:
    """Post-load edits: update one student's stress level, then upsert and delete a trial student.

    The trial student overwrites any existing student with the same ID, so that student ends up deleted too.
    """

    updated_id: int = 1
    updated_level: str | None = "Medium"
    trial_student: Student = Student(2001, 2, "Medium")


DEFAULT_RULES = Rules()
DEFAULT_EDITS = Edits()


def get_upper_bound(name: str) -> float:
    """Return the maximum valid value for a grade or daily hours column."""
    return MAX_GRADE if name in ("grades", "grade_value") else HOURS_IN_DAY


def is_plausible(name: str) -> Column:
    """Check that a value is in range: 0..10 for grades, 0..24 for hours. NaN yields false and null yields null."""
    return F.col(name).between(0.0, get_upper_bound(name))


def null_if_out_of_range(name: str) -> Column:
    """Return the column's value if it is in the valid range, otherwise null."""
    return F.when(is_plausible(name), F.col(name))
