"""Labels used in the result tables: quota fraud labels and antenna states."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dashboards match these quota fraud labels exactly; the leading space is part of the value.
FRAUD = "fraude"
NO_FRAUD = " no fraude"

# Antenna status codes. Any other value also maps to the error state, but does not match is_error_code().
STATUS_METRIC = "status"
ENABLED_CODE = 1
DISABLED_CODE = 0
ERROR_CODE = -1

# Antenna states, from the least to the most severe.
ENABLE, DISABLE, ERROR = STATES = ("enable", "disable", "error")


def is_over_quota(total_col: str = "total_bytes") -> Column:
    """Check whether a total is strictly above the row's quota; null if either is null."""
    return F.col(total_col) > F.col("quota")


def quota_fraud_label() -> Column:
    return F.when(is_over_quota(), FRAUD).when(~is_over_quota(), NO_FRAUD)


def is_status() -> Column:
    return F.col("metric") == STATUS_METRIC


def is_error_code() -> Column:
    return is_status() & (F.col("value") == ERROR_CODE)


def severity() -> Column:
    """Map a status report to its index in ``STATES``, so that ``max`` resolves conflicting reports."""
    return (
        F.when(F.col("value") == ENABLED_CODE, STATES.index(ENABLE))
        .when(F.col("value") == DISABLED_CODE, STATES.index(DISABLE))
        .otherwise(STATES.index(ERROR))
    )


def state_name(index: Column | str) -> Column:
    """Return the state name at an index in ``STATES``; null for a null index."""
    return F.get(F.lit(list(STATES)), index)


def state_severity(state_col: str) -> Column:
    """Map a column of state names to their indices in ``STATES``."""
    return (F.array_position(F.lit(list(STATES)), F.col(state_col)) - 1).cast("int")
