"""Default job parameters: dates, arms, sizes and the random seed."""

from datetime import date, datetime

# Reports and the daily alert check are scheduled for 11:00.
AS_OF = datetime(2023, 3, 17, 11)
REPORT_DATE = AS_OF.date()

# Lookback days for each report, and the number of entries in a ranking.
FEED_REPORT_DAYS = 7
APP_REPORT_DAYS = 8
TOP_K = 30

# Equally sized arms; any others are holdouts.
TEST_ARMS = (0, 1, 2, 3)

# The week before the ranking experiments, in which all arms saw the same feed.
AA_START = date(2023, 2, 23)
AA_END = date(2023, 3, 1)
AA_PAIR = (2, 3)

# Number of tests in the A/A check, and users sampled from each arm per test.
AA_TESTS = 10_000
AA_SAMPLE_SIZE = 500

# The week of the ranking experiments, and their (control, treatment) arms.
AB_START = date(2023, 3, 2)
AB_END = date(2023, 3, 8)
AB_PAIR = (1, 2)
AB_PAIRS = ((0, 3), AB_PAIR)

# Bootstrap replicates per arm.
REPLICATES = 2000

# Alert thresholds are calibrated on data points before this time.
CALIBRATION_END = datetime(2023, 3, 9)

SEED = 42
