"""Rider profile labels: user type, gender, age and age band."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokestat.functions import labels


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _translate(c: Column, mapping: dict[str, str], other: str) -> Column:
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, c), F.lit(other))


def usertype_label(usertype) -> Column:
    """``Subscriber`` and ``Customer`` translated; anything else, NULL included, is unknown."""
    return _translate(_col(usertype), labels.USERTYPES, labels.USERTYPE_OTHER)


def gender_label(gender) -> Column:
    return _translate(_col(gender), labels.GENDERS, labels.GENDER_OTHER)


def rider_age(birthyear, as_of_year: int) -> Column:
    """Age in whole years at ``as_of_year``; NULL birth year gives NULL."""
    return (F.lit(float(as_of_year)) - _col(birthyear).cast("double")).cast("int")


def age_group(age) -> Column:
    """Seven age bands; a NULL age has no band."""
    a = _col(age)
    expr = F.when(a.isNull(), F.lit(None).cast("string"))
    for name, low, high in labels.AGE_BANDS:
        if high is None:
            expr = expr.otherwise(F.lit(name))
        else:
            expr = expr.when(a <= high, F.lit(name))
    return expr


def is_subscriber(usertype) -> Column:
    """True only for the exact value ``Subscriber``; NULL counts as not a subscriber."""
    return F.coalesce(_col(usertype) == F.lit("Subscriber"), F.lit(False))
