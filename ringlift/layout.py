"""Schema, feature lists and bands for the term-deposit campaign dataset.

The generic operators and models take these as arguments, so they also work with other schemas.
"""

import math

from ringlift.functions.values import Bands

# Column names and types of a training export, in file order.
SOURCE_COLUMNS = {
    "age": "int",
    "job": "string",
    "marital": "string",
    "education": "string",
    "credit_default": "string",
    "housing": "string",
    "loan": "string",
    "contact": "string",
    "month": "string",
    "day_of_week": "string",
    "duration": "int",
    "campaign": "int",
    "pdays": "int",
    "previous": "int",
    "poutcome": "string",
    "emp_var_rate": "double",
    "cons_price_idx": "double",
    "cons_conf_idx": "double",
    "euribor3m": "double",
    "nr_employed": "double",
    "y": "string",
}

# Maps column names to source file headers. Table columns avoid the dots and the SQL keyword `default`.
SOURCE_HEADERS = {column: column for column in SOURCE_COLUMNS} | {
    "credit_default": "default",
    "emp_var_rate": "emp.var.rate",
    "cons_price_idx": "cons.price.idx",
    "cons_conf_idx": "cons.conf.idx",
    "nr_employed": "nr.employed",
}

TARGET_COLUMN = "y"
CALL_COUNT_COLUMN = "campaign"
# Call duration is known only after the call, so models must exclude it to avoid target leakage.
LEAKAGE_COLUMN = "duration"

FEATURES = tuple(
    column for column in SOURCE_COLUMNS if column not in (TARGET_COLUMN, LEAKAGE_COLUMN)
)
CATEGORICAL_FEATURES = tuple(
    column for column in FEATURES if SOURCE_COLUMNS[column] == "string"
)
NUMERIC_FEATURES = tuple(
    column for column in FEATURES if column not in CATEGORICAL_FEATURES
)
NUMERIC_COLUMNS = tuple(
    column for column, dtype in SOURCE_COLUMNS.items() if dtype != "string"
)
ECONOMIC_INDICATORS = (
    "emp_var_rate",
    "cons_price_idx",
    "cons_conf_idx",
    "euribor3m",
    "nr_employed",
)
CREDIT_FLAGS = ("credit_default", "housing", "loan")

# The two feature subsets used for scoring, ranked best first, and a manually selected baseline.
TOP7_FEATURES = (
    "euribor3m",
    "age",
    "campaign",
    "nr_employed",
    "pdays",
    "emp_var_rate",
    "cons_conf_idx",
)
TOP12_FEATURES = (
    "emp_var_rate",
    "cons_price_idx",
    "month",
    "contact",
    "euribor3m",
    "nr_employed",
    "pdays",
    "day_of_week",
    "poutcome",
    "previous",
    "job",
    "cons_conf_idx",
)
MANUAL5_FEATURES = ("age", "campaign", "education", "job", "previous")

# Sentinel pdays values for clients with no previous contact, in the current and legacy schemas.
NEVER_CONTACTED = 999
LEGACY_NEVER_CONTACTED = -1

# For consistency with existing reports, boundary ages fall in the higher band: 25 maps to '26-35'.
AGE_BANDS = Bands(
    edges=(18, 25, 35, 45, 55, 65, 75, 100),
    names=("18-25", "26-35", "36-45", "46-55", "56-65", "66-75", "76+"),
)
CALL_BANDS = Bands(
    edges=(0, 1, 2, 3, 5, 10, 20, math.inf),
    names=(
        "1 contact",
        "2 contacts",
        "3 contacts",
        "4-5 contacts",
        "6-10 contacts",
        "11-20 contacts",
        "21+ contacts",
    ),
    includes_upper=True,
)

# Default validation rules for scoring input, used when the data directory defines none. In reporting order:
# allowed values for categorical columns, then (min, max) for numeric columns.
ALLOWED_VALUES = {
    "job": (
        "admin.",
        "blue-collar",
        "entrepreneur",
        "housemaid",
        "management",
        "retired",
        "self-employed",
        "services",
        "student",
        "technician",
        "unemployed",
        "unknown",
    ),
    "marital": ("divorced", "married", "single", "unknown"),
    "education": (
        "basic.4y",
        "basic.6y",
        "basic.9y",
        "high.school",
        "illiterate",
        "professional.course",
        "university.degree",
        "unknown",
    ),
    "credit_default": ("no", "unknown", "yes"),
    "housing": ("no", "unknown", "yes"),
    "loan": ("no", "unknown", "yes"),
    "contact": ("cellular", "telephone"),
    "month": (
        "jan",
        "feb",
        "mar",
        "apr",
        "may",
        "jun",
        "jul",
        "aug",
        "sep",
        "oct",
        "nov",
        "dec",
    ),
    "day_of_week": ("mon", "tue", "wed", "thu", "fri"),
    "poutcome": ("failure", "nonexistent", "success", "unknown"),
}
ALLOWED_RANGES = {
    "age": (18, 100),
    "campaign": (0, 100),
    "pdays": (0, 999),
    "previous": (0, 100),
    "emp_var_rate": (-5, 5),
    "cons_price_idx": (80, 110),
    "cons_conf_idx": (-60, 0),
    "euribor3m": (-5, 10),
    "nr_employed": (4000, 7000),
}
