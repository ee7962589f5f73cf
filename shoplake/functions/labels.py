"""Customer labels: age band and gender label."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default display labels for the age bands and genders.
AGE_LABELS = {"young": "under_20", "middle": "20_to_30", "old": "over_30"}
GENDER_LABELS = {"male": "male", "female": "female"}


def age_years(birthday: Column, as_of: Column | dt.date | str) -> Column:
    """Whole 365-day periods from ``birthday`` to ``as_of``."""
    day = as_of if isinstance(as_of, Column) else F.lit(str(as_of)).cast("date")
    return F.floor(F.datediff(day, birthday) / F.lit(365)).cast("int")


def age_group(birthday: Column, as_of: Column | dt.date | str, labels: dict | None = None) -> Column:
    """Band of the age: below 20, 20 to 30 inclusive, above 30; null without a birthday."""
    labels = labels or AGE_LABELS
    age = age_years(birthday, as_of)
    return (F.when(age < 20, labels["young"])
            .when(age <= 30, labels["middle"])
            .when(age > 30, labels["old"]))


def gender_name(gender: Column, labels: dict | None = None) -> Column:
    """'male' exactly for code 'M'; every other value, null included, is 'female'."""
    labels = labels or GENDER_LABELS
    return F.when(gender.eqNullSafe(F.lit("M")), labels["male"]).otherwise(labels["female"])
