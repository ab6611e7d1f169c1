"""Labels and text cleaning used by staging.

The values below must match the published result tables: ballot numbers 95
and 96 are blank and spoiled votes, and offices 1, 3 and 5 are the majority
offices of a general election.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ballot option numbers of blank and spoiled votes.
BLANK_NUMBER = 95
SPOILED_NUMBER = 96

# Vote type labels: candidate, blank and spoiled vote.
NOMINAL = "Nominal"
BLANK = "Branco"
SPOILED = "Nulo"
VOTE_TYPES = (NOMINAL, BLANK, SPOILED)

# Office codes kept by default: president, governor, senator.
DEFAULT_OFFICES = (1, 3, 5)

# Office code to office label for the default offices; other codes get OTHER_OFFICE.
DEFAULT_OFFICE_LABELS = {1: "Presidente", 3: "Governador", 5: "Senador"}
OTHER_OFFICE = "Outro"

# Wider office list and labels that include the proportional offices.
DEPUTY_OFFICES = (1, 3, 5, 6, 7)
DEPUTY_OFFICE_LABELS = {
    1: "Presidente",
    3: "Governador",
    5: "Senador",
    6: "Deputado Federal",
    7: "Deputado Estadual",
}

PRESIDENT = "Presidente"
GOVERNOR = "Governador"
SENATOR = "Senador"


def trim_spaces(c: Column) -> Column:
    """Strip U+0020 spaces at both ends only; tabs and no-break spaces stay."""
    return F.trim(c, F.lit(" "))


def vote_type(number: Column) -> Column:
    """'Branco' for 95, 'Nulo' for 96, else 'Nominal' (a NULL number included)."""
    return (
        F.when(number == BLANK_NUMBER, F.lit(BLANK))
        .when(number == SPOILED_NUMBER, F.lit(SPOILED))
        .otherwise(F.lit(NOMINAL))
    )


def office_name(code: Column, labels: Mapping[int, str] = DEFAULT_OFFICE_LABELS) -> Column:
    """Office label from its code; codes outside ``labels`` (NULL included) are 'Outro'."""
    expr = None
    for number, label in labels.items():
        expr = F.when(code == number, F.lit(label)) if expr is None else expr.when(code == number, F.lit(label))
    if expr is None:
        return F.lit(OTHER_OFFICE)
    return expr.otherwise(F.lit(OTHER_OFFICE))


def normalized_status(c: Column) -> Column:
    """Run-log status without outer white space, lower-cased; NULL stays NULL."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
