"""Range checks for patient measures. Column names are the lowercased measure names."""

import functools
import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedweir.schemas import MEASURES, PLAUSIBLE_RANGES


def null_if_implausible(measure: str) -> Column:
    """Return the measure as a double, or null if it is NaN or outside its plausible range."""
    value = F.col(measure.lower())
    return F.when(value.between(*PLAUSIBLE_RANGES[measure]), value.cast("double"))


def all_plausible() -> Column:
    """Check whether every measure in the row is within its plausible range."""
    return functools.reduce(
        operator.and_,
        (null_if_implausible(measure).isNotNull() for measure in MEASURES),
    )


def valid_flag_or_null(field: str) -> Column:
    """Return the value of a binary flag if it is 0 or 1, otherwise null."""
    value = F.col(field.lower())
    return F.when(value.isin(0, 1), value)
