"""Predicates on the duty flag of a reading and its neighbours in an ordered window.

Logs can contain flags other than 0 and 1, which count as neither on nor off duty.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Maximum lag or lead offset, in readings, used by the predicates in this module.
DUTY_MAX_OFFSET = 2


def touches_duty(window: WindowSpec) -> Column:
    """Return true for on-duty readings and the off-duty readings directly before or after them."""
    return _flag_equals(1) | _flag_equals(0) & (
        _flag_equals(1, window, -1) | _flag_equals(1, window, 1)
    )


def near_duty(window: WindowSpec) -> Column:
    """Extend :func:`touches_duty` to include the reading after an ``end`` transition."""
    return touches_duty(window) | _flag_equals(0, window, -1) & _flag_equals(
        1, window, -2
    )


def duty_transition(window: WindowSpec) -> Column:
    """Return ``start`` or ``end`` where the flag changes, else null. Logs begin off duty."""
    prev_flag = F.lag("on_duty", 1, 0).over(window)
    return F.when(_flag_equals(1) & (prev_flag == 0), "start").when(
        _flag_equals(0) & (prev_flag == 1), "end"
    )


def _flag_equals(
    value: int, window: WindowSpec | None = None, offset: int = 0
) -> Column:
    flag = (
        F.col("on_duty") if window is None else F.lead("on_duty", offset).over(window)
    )
    return flag.eqNullSafe(value)
