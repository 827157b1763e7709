"""Default dates, codes and thresholds for the study. Job arguments can override them."""

from collections.abc import Mapping, Sequence
from datetime import date
from types import MappingProxyType

Cohorts = Mapping[str, Sequence[date]]

# The state's FIPS code, and the last full year before the study (wages and labour force).
HOME_STATE_FIPS = "17"
BASE_YEAR = 2019

# First benefit weeks of the analysis table and of the weekly trends, and the load date.
ANALYSIS_START = date(2020, 1, 1)
TREND_START = date(2020, 3, 7)
LOAD_DATE = date(2021, 1, 19)

# Chart settings: first axis tick, days between ticks, and the week of the stay-at-home order.
FIRST_TICK_DATE = date(2020, 3, 14)
TICK_INTERVAL_DAYS = 14
POLICY_WEEK = date(2020, 3, 21)

# Entry weeks (Saturdays) of the training and test cohorts.
SPRING_ENTRY_WEEKS = (date(2020, 3, 28), date(2020, 4, 4))
SUMMER_ENTRY_WEEKS = (date(2020, 6, 27), date(2020, 7, 4))
# Entry weeks (Saturdays) of the latest cohort, whose outcomes are not yet known.
LATEST_ENTRY_WEEKS = (date(2020, 11, 21), date(2020, 11, 28))
TRAIN_COHORT = "cohort1"
TEST_COHORT = "cohort2"
COHORTS: Cohorts = MappingProxyType(
    {TRAIN_COHORT: SPRING_ENTRY_WEEKS, TEST_COHORT: SUMMER_ENTRY_WEEKS}
)

# Spells of 13 weeks or more count as long; regular benefits end after 26 weeks.
HORIZON_WEEKS = 13
BENEFIT_WEEKS = 26

# Industry prefixes that mean "not classified", and counties with too much missing spending data.
UNCLASSIFIED_INDUSTRIES = ("0", "00", "99")
INCOMPLETE_DATA_COUNTIES = ("187",)

# Local spending lags in weeks before entry, and the minimum working age.
SPENDING_LAGS = (1, 4, 8)
MIN_AGE = 14

# Fraction of people sampled, fraction that outreach can cover, and the score threshold.
SAMPLE_FRACTION = 0.01
OUTREACH_FRACTION = 0.1
SCORE_THRESHOLD = 0.8
SEED = 42

# Every published statistic must be based on at least this many people.
MIN_CELL_SIZE = 10
