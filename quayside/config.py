"""Business constants of the labour pool, gathered in one frozen object."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class PoolRules:
    """Codes and factors that the scorecard, rotation and attendance jobs use.

    The defaults are the values the pool's reports are defined with.
    """

    # Occurrence kinds (grupo codes) counted by fixed code rather than by flag.
    no_show_group: int = 46
    accident_group: int = 45
    social_security_group: int = 6
    # Hours credited for every settled job slot.
    hours_per_slot: int = 6
    # Call rounds whose qualifications count towards the qualification rate.
    qualifying_call_rounds: tuple[int, ...] = (1, 3)
    # List places in call rounds above this one are extra-function places.
    multifunction_round_above: int = 3
    # Call round of the main rotation queue.
    rotation_call_round: int = 1
    # Course type of workplace-safety courses.
    safety_course_type: int = 1
    # Worker categories that are called by rotation.
    rotating_categories: tuple[int, ...] = (24, 28, 43)
    # Roll calls (shifts) per day, and the fixed month length of the size estimate.
    roll_calls_per_day: int = 4
    estimate_days_per_month: int = 30


RULES = PoolRules()

# Parameters the pool's standard reports are run with.
DEFAULT_REPORT_YEAR = 2015
DEFAULT_REPORT_MONTH = 3
DEFAULT_AS_OF = dt.date(2015, 10, 26)
DEFAULT_DEMAND_DAY = dt.date(2015, 10, 15)
DEFAULT_POINTER_DAY = dt.date(2015, 10, 1)
DEFAULT_SHIFT = 1
DEFAULT_RANGE_FIRST = dt.date(2015, 10, 1)
DEFAULT_RANGE_LAST = dt.date(2015, 10, 31)
DEFAULT_QUEUE_LIST = 1
DEFAULT_QUEUE_FROM = 2000
DEFAULT_VACANCIES = 5
DEFAULT_LAST_KNOWN_DAY = dt.date(2015, 12, 3)
DEFAULT_SPAN_FIRST = (2014, 1)
DEFAULT_SPAN_LAST = (2015, 12)
