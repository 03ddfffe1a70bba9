"""Column names, declared schemas and fixed vocabularies of the loan tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the loan history, in table order.
HISTORY_COLUMNS = [
    "Loan_ID",
    "Gender",
    "Married",
    "Dependents",
    "Education",
    "Self_Employed",
    "ApplicantIncome",
    "CoapplicantIncome",
    "LoanAmount",
    "Loan_Amount_Term",
    "Credit_History",
    "Property_Area",
    "Loan_Status",
]

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("Loan_ID", T.StringType()),
        T.StructField("Gender", T.StringType()),
        T.StructField("Married", T.StringType()),
        T.StructField("Dependents", T.StringType()),
        T.StructField("Education", T.StringType()),
        T.StructField("Self_Employed", T.StringType()),
        T.StructField("ApplicantIncome", T.IntegerType()),
        T.StructField("CoapplicantIncome", T.DoubleType()),
        T.StructField("LoanAmount", T.IntegerType()),
        T.StructField("Loan_Amount_Term", T.IntegerType()),
        T.StructField("Credit_History", T.IntegerType()),
        T.StructField("Property_Area", T.StringType()),
        T.StructField("Loan_Status", T.StringType()),
    ]
)

# The raw text export has the same columns, every one of them text.
HISTORY_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in HISTORY_COLUMNS])

# Numeric history columns in the order the typed load checks them.
HISTORY_NUMERIC_COLUMNS = [
    "ApplicantIncome",
    "CoapplicantIncome",
    "LoanAmount",
    "Loan_Amount_Term",
    "Credit_History",
]

APPLICATION_FIELDS = ["dep", "edu", "sel", "inc", "loanam", "crehist", "area"]

APPLICATION_SCHEMA = T.StructType(
    [
        T.StructField("application_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
    + [T.StructField(f, T.StringType()) for f in APPLICATION_FIELDS]
)

# Default missing-value tokens of the pandas CSV reader (pandas 2.x), which the
# approval recipe's loader relies on.
NA_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Standard spellings of the history's categories.
STANDARD_NAMES = {
    "Gender": ["Male", "Female"],
    "Married": ["Yes", "No"],
    "Self_Employed": ["Yes", "No"],
    "Education": ["Graduate", "Not Graduate"],
    "Property_Area": ["Rural", "Semiurban", "Urban"],
    "Loan_Status": ["Y", "N"],
}

# The categories that the codes of the application form stand for, in the order of the codes.
FORM_CODES = {
    "dep": ["0", "1", "2", "3+"],
    "edu": ["Graduate", "Not Graduate"],
    "sel": ["No", "Yes"],
    "area": ["Rural", "Semiurban", "Urban"],
}

# The six columns the model-comparison recipe fills with their most frequent value.
MODE_COLUMNS = [
    "Loan_Amount_Term",
    "Gender",
    "Married",
    "Dependents",
    "Self_Employed",
    "Credit_History",
]

# Categories coded by frequency in the wide layout, label last.
WIDE_CATEGORY_COLUMNS = [
    "Gender",
    "Married",
    "Dependents",
    "Education",
    "Self_Employed",
    "Property_Area",
    "Loan_Status",
]

# Leading numeric slots of the wide feature vector, then one-hot blocks.
WIDE_NUMERIC_FEATURES = [
    "ApplicantIncome",
    "CoapplicantIncome",
    "LoanAmount",
    "Loan_Amount_Term",
    "Credit_History",
    "total_income",
    "ratio",
]
WIDE_BLOCK_COLUMNS = [
    "Gender",
    "Married",
    "Dependents",
    "Education",
    "Self_Employed",
    "Property_Area",
]
WIDE_LABEL_COLUMN = "Loan_Status"

# Approval recipe: fixed fills for missing categories and status.
COMPACT_CONSTANT_FILLS = {
    "Dependents": "0",
    "Education": "Not Graduate",
    "Self_Employed": "No",
    "Property_Area": "Rural",
    "Loan_Status": "Y",
}
# Approval recipe: columns filled with their unrounded mean.
COMPACT_MEAN_COLUMNS = ["ApplicantIncome", "LoanAmount", "Credit_History"]
# Approval recipe: columns it does not use.
COMPACT_DROPPED_COLUMNS = ["Loan_ID", "Gender", "Married", "CoapplicantIncome", "Loan_Amount_Term"]
# Approval recipe: categories coded by sorted value.
COMPACT_CODED_COLUMNS = ["Dependents", "Education", "Self_Employed", "Property_Area", "Loan_Status"]
# The approval model's seven inputs, in model order, and the form field behind each.
COMPACT_FEATURES = [
    ("Dependents", "dep"),
    ("ApplicantIncome", "inc"),
    ("LoanAmount", "loanam"),
    ("Credit_History", "crehist"),
    ("Education", "edu"),
    ("Self_Employed", "sel"),
    ("Property_Area", "area"),
]

# Form fields that carry category codes, with their highest valid code.
APPLICATION_CODE_RANGES = {"dep": 3, "edu": 1, "sel": 1, "area": 2}
