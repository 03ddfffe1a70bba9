"""DuckDB SQL stating the result of each deterministic report.

The tests run each statement in DuckDB over the same Parquet tables (registered as
views ``loan_history``, ``history_text`` and ``applications``) and compare it with
the Spark job.  Statements share CTE fragments defined here; model reports have none.
"""

from __future__ import annotations

from lendkit.schema import (
    APPLICATION_CODE_RANGES,
    APPLICATION_FIELDS,
    COMPACT_CONSTANT_FILLS,
    HISTORY_COLUMNS,
    HISTORY_NUMERIC_COLUMNS,
    MODE_COLUMNS,
    NA_TOKENS,
    WIDE_BLOCK_COLUMNS,
    WIDE_CATEGORY_COLUMNS,
    WIDE_NUMERIC_FEATURES,
)

INT_COLUMNS = ["ApplicantIncome", "LoanAmount", "Loan_Amount_Term", "Credit_History"]

_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_DEC = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_TOKENS = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS) + ")"


def _q(v: str) -> str:
    return "'" + v.replace("'", "''") + "'"


def _missing(c: str) -> str:
    if c == "CoapplicantIncome":
        return f"({c} IS NULL OR isnan({c}))"
    return f"({c} IS NULL)"


def _total_income(a: str = "ApplicantIncome", b: str = "CoapplicantIncome") -> str:
    return f"CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL AND NOT isnan({b}) THEN CAST({a} AS DOUBLE) + {b} END"


# ------------------------------------------------------------------ typed history: fills

# Value cells of the six mode-filled columns: (col, value text, numeric key).
_MODE_CELLS = " UNION ALL ".join(
    f"SELECT {_q(c)} AS col, CAST({c} AS VARCHAR) AS v, "
    + (f"CAST({c} AS DOUBLE)" if c in INT_COLUMNS else "CAST(NULL AS DOUBLE)")
    + f" AS k FROM loan_history"
    for c in MODE_COLUMNS
)

_MODES_CTE = f"""
mode_cells AS ({_MODE_CELLS}),
mode_counts AS (SELECT col, v, k, count(*) AS n FROM mode_cells GROUP BY col, v, k),
mode_ranked AS (
  SELECT col, v, n, row_number() OVER (PARTITION BY col ORDER BY n DESC, COALESCE(k, 0), v) AS rn
  FROM mode_counts WHERE v IS NOT NULL
),
modes AS (SELECT col, v, n FROM mode_ranked WHERE rn = 1),
loan_mean AS (SELECT CAST(trunc(avg(LoanAmount)) AS INTEGER) AS fill FROM loan_history)
"""


def _mode_of(c: str) -> str:
    cast = "INTEGER" if c in INT_COLUMNS else "VARCHAR"
    return f"(SELECT CAST(v AS {cast}) FROM modes WHERE col = {_q(c)})"


_WIDE_FILLED = (
    "SELECT * REPLACE ("
    + "COALESCE(LoanAmount, (SELECT fill FROM loan_mean)) AS LoanAmount, "
    + ", ".join(f"COALESCE({c}, {_mode_of(c)}) AS {c}" for c in MODE_COLUMNS)
    + ") FROM loan_history"
)

_CLEAN_CTE = f"""
{_MODES_CTE},
wide_filled AS ({_WIDE_FILLED}),
clean AS (
  SELECT *, CASE WHEN LoanAmount <> 0 THEN total_income / LoanAmount END AS ratio
  FROM (SELECT *, {_total_income()} AS total_income FROM wide_filled)
  WHERE Education IS NOT NULL
)
"""

_DICT_CELLS = " UNION ALL ".join(f"SELECT {_q(c)} AS col, {c} AS v FROM clean" for c in WIDE_CATEGORY_COLUMNS)

_DICT_CTE = f"""
{_CLEAN_CTE},
dict_counts AS (SELECT col, v, count(*) AS n FROM ({_DICT_CELLS}) WHERE v IS NOT NULL GROUP BY col, v),
dict AS (SELECT col, v, CAST(row_number() OVER (PARTITION BY col ORDER BY n DESC, v) - 1 AS INTEGER) AS code, n FROM dict_counts),
dict_size AS (SELECT col, count(*) AS size FROM dict GROUP BY col)
"""


def _block(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL THEN NULL ELSE "
        f"list_transform(range({c}__size), lambda i: CASE WHEN i = {c}__code THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) END"
    )


# Clean rows with each category's code and dictionary size attached.
_CODED_CTE = "coded AS (SELECT *, " + ", ".join(
    f"(SELECT code FROM dict WHERE col = {_q(c)} AND v = {c}) AS {c}__code, "
    f"(SELECT size FROM dict_size WHERE col = {_q(c)}) AS {c}__size"
    for c in WIDE_CATEGORY_COLUMNS
) + " FROM clean)"


_EXAMPLE_INPUTS = WIDE_NUMERIC_FEATURES + WIDE_CATEGORY_COLUMNS
_COMPLETE = " AND ".join(f"NOT {_missing(c)}" if c != "ratio" and c != "total_income" else f"{c} IS NOT NULL AND NOT isnan({c})" for c in _EXAMPLE_INPUTS)
_FIRST_MISSING = "CASE " + " ".join(
    f"WHEN {_missing(c) if c not in ('ratio', 'total_income') else f'({c} IS NULL OR isnan({c}))'} THEN {_q(c)}" for c in _EXAMPLE_INPUTS
) + " END"

# ------------------------------------------------------------------ text history load


def _clean_text(c: str) -> str:
    return f"CASE WHEN trim({c}, {_WS}) IN {_TOKENS} THEN NULL ELSE trim({c}, {_WS}) END"


def _num(c: str) -> str:
    return f"TRY_CAST(CASE WHEN regexp_full_match({c}, {_DEC}) THEN {c} END AS DOUBLE)"


def _ok(c: str) -> str:
    d = f"{c}__d"
    if c in INT_COLUMNS:
        return f"({d} IS NOT NULL AND {d} = floor({d}) AND {d} BETWEEN -2147483648 AND 2147483647)"
    return f"({d} IS NOT NULL)"


_TEXT_CTE = f"""
text_clean AS (SELECT {", ".join(f"{_clean_text(c)} AS {c}" for c in HISTORY_COLUMNS)} FROM history_text),
text_num AS (SELECT *, {", ".join(f"{_num(c)} AS {c}__d" for c in HISTORY_NUMERIC_COLUMNS)} FROM text_clean),
text_judged AS (
  SELECT *,
    CASE {" ".join(f"WHEN {c} IS NOT NULL AND NOT {_ok(c)} THEN {_q(c)}" for c in HISTORY_NUMERIC_COLUMNS)} END AS fail_field,
    CASE {" ".join(f"WHEN {c} IS NOT NULL AND NOT {_ok(c)} THEN {c}" for c in HISTORY_NUMERIC_COLUMNS)} END AS fail_value
  FROM text_num
),
loaded AS (
  SELECT {", ".join(
      (f"CAST({c}__d AS INTEGER) AS {c}" if c in INT_COLUMNS else f"{c}__d AS {c}") if c in HISTORY_NUMERIC_COLUMNS else c
      for c in HISTORY_COLUMNS)}
  FROM text_judged WHERE fail_field IS NULL
)
"""

_COMPACT_CTE = f"""
{_TEXT_CTE},
compact_means AS (SELECT avg(ApplicantIncome) AS ai, avg(LoanAmount) AS la, avg(Credit_History) AS ch FROM loaded),
compact_filled AS (
  SELECT Loan_ID,
    {", ".join(f"COALESCE({c}, {_q(v)}) AS {c}" for c, v in COMPACT_CONSTANT_FILLS.items())},
    COALESCE(CAST(ApplicantIncome AS DOUBLE), (SELECT ai FROM compact_means)) AS ApplicantIncome,
    COALESCE(CAST(LoanAmount AS DOUBLE), (SELECT la FROM compact_means)) AS LoanAmount,
    COALESCE(CAST(Credit_History AS DOUBLE), (SELECT ch FROM compact_means)) AS Credit_History
  FROM loaded
),
compact_counts AS (
  SELECT col, v, count(*) AS n FROM (
    {" UNION ALL ".join(f"SELECT {_q(c)} AS col, {c} AS v FROM compact_filled" for c in COMPACT_CONSTANT_FILLS)}
  ) WHERE v IS NOT NULL GROUP BY col, v
),
compact_dict AS (SELECT col, v, CAST(row_number() OVER (PARTITION BY col ORDER BY v) - 1 AS INTEGER) AS code, n FROM compact_counts)
"""


def _compact_code(c: str) -> str:
    return f"(SELECT CAST(code AS DOUBLE) FROM compact_dict WHERE col = {_q(c)} AND v = {c})"


# ------------------------------------------------------------------ applications


def _judge(f: str) -> str:
    s = f"{f}_s"
    d = f"TRY_CAST({s} AS DOUBLE)"
    out = (
        f"CASE WHEN {s} IS NULL OR {s} = '' THEN 'blank' "
        f"WHEN regexp_full_match({s}, '[+-]?(nan|inf|infinity)', 'i') THEN 'not_finite' "
        f"WHEN NOT regexp_full_match({s}, {_DEC}) OR {d} IS NULL THEN 'not_a_number' "
    )
    if f in APPLICATION_CODE_RANGES:
        out += f"WHEN NOT ({d} = floor({d}) AND {d} BETWEEN 0 AND {APPLICATION_CODE_RANGES[f]}) THEN 'unknown_code' "
    return out + "END"


_VALIDATION_CTE = f"""
posts AS (SELECT DISTINCT * FROM applications),
stripped AS (SELECT application_id, {", ".join(f"{f}, trim({f}, {_WS}) AS {f}_s" for f in APPLICATION_FIELDS)} FROM posts),
judged AS (SELECT *, {", ".join(f"{_judge(f)} AS {f}_j" for f in APPLICATION_FIELDS)} FROM stripped),
validated AS (
  SELECT application_id,
    {", ".join(
        (f"CASE WHEN {f}_j IS NULL THEN CAST(TRY_CAST({f}_s AS DOUBLE) AS INTEGER) END AS {f}" if f in APPLICATION_CODE_RANGES
         else f"CASE WHEN {f}_j IS NULL THEN TRY_CAST({f}_s AS DOUBLE) END AS {f}")
        for f in APPLICATION_FIELDS)},
    ({" AND ".join(f"{f}_j IS NULL" for f in APPLICATION_FIELDS)}) AS valid,
    CASE {" ".join(f"WHEN {f}_j IS NOT NULL THEN '{f}:' || {f}_j" for f in APPLICATION_FIELDS)} END AS reason
  FROM judged
)
"""

# ------------------------------------------------------------------ statements

COMPLETE_ROWS_SQL = (
    "SELECT * FROM loan_history WHERE Gender IS NOT NULL AND Married IS NOT NULL AND Dependents IS NOT NULL "
    "AND Education IS NOT NULL AND Self_Employed IS NOT NULL"
)

GRADUATE_ROWS_SQL = "SELECT * FROM loan_history WHERE Education = 'Graduate'"

MISSING_FLAGS_SQL = "SELECT Loan_ID, " + ", ".join(f"{_missing(c)} AS {c}_missing" for c in HISTORY_COLUMNS[1:]) + " FROM loan_history"

TOTAL_INCOME_SQL = f"SELECT Loan_ID, ApplicantIncome, CoapplicantIncome, {_total_income()} AS total_income FROM loan_history"

INCOME_LOAN_RATIO_SQL = f"""
WITH loan_mean AS (SELECT CAST(trunc(avg(LoanAmount)) AS INTEGER) AS fill FROM loan_history),
f AS (SELECT Loan_ID, {_total_income()} AS total_income, COALESCE(LoanAmount, (SELECT fill FROM loan_mean)) AS LoanAmount FROM loan_history)
SELECT Loan_ID, total_income, LoanAmount, CASE WHEN LoanAmount <> 0 THEN total_income / LoanAmount END AS ratio FROM f
"""

LOAN_AMOUNT_MEAN_FILL_SQL = """
WITH loan_mean AS (SELECT CAST(trunc(avg(LoanAmount)) AS INTEGER) AS fill FROM loan_history)
SELECT * REPLACE (COALESCE(LoanAmount, (SELECT fill FROM loan_mean)) AS LoanAmount) FROM loan_history
"""

MEAN_FILL_FRACTIONAL_SQL = """
WITH m AS (SELECT avg(ApplicantIncome) AS ai, avg(LoanAmount) AS la, avg(Credit_History) AS ch FROM loan_history)
SELECT * REPLACE (
  COALESCE(CAST(ApplicantIncome AS DOUBLE), (SELECT ai FROM m)) AS ApplicantIncome,
  COALESCE(CAST(LoanAmount AS DOUBLE), (SELECT la FROM m)) AS LoanAmount,
  COALESCE(CAST(Credit_History AS DOUBLE), (SELECT ch FROM m)) AS Credit_History
) FROM loan_history
"""

MODE_FILL_SQL = f"""
WITH {_MODES_CTE}
SELECT * REPLACE ({", ".join(f"COALESCE({c}, {_mode_of(c)}) AS {c}" for c in MODE_COLUMNS)}) FROM loan_history
"""

CONSTANT_FILL_SQL = (
    "SELECT * REPLACE ("
    + ", ".join(f"COALESCE({c}, {_q(v)}) AS {c}" for c, v in COMPACT_CONSTANT_FILLS.items())
    + ") FROM loan_history"
)

WIDE_FILL_VALUES_SQL = f"""
WITH {_MODES_CTE}
SELECT 'LoanAmount' AS "column", 'mean_truncated' AS rule, CAST((SELECT fill FROM loan_mean) AS VARCHAR) AS fill_value
UNION ALL
SELECT c.col, 'mode', m.v FROM (VALUES {", ".join(f"({_q(c)})" for c in MODE_COLUMNS)}) AS c(col) LEFT JOIN modes m ON m.col = c.col
"""

WIDE_FILL_AUDIT_SQL = f"""
WITH {_MODES_CTE}, wide_filled AS ({_WIDE_FILLED})
{" UNION ALL ".join(f"SELECT {_q(c)} AS \"column\", count(*) FILTER (WHERE {_missing(c)}) AS missing FROM wide_filled" for c in HISTORY_COLUMNS)}
"""

WIDE_CLEAN_HISTORY_SQL = f"WITH {_CLEAN_CTE} SELECT * FROM clean"

FREQUENCY_DICTIONARIES_SQL = f'WITH {_DICT_CTE} SELECT col AS "column", v AS value, code, n AS rows FROM dict'

ONE_HOT_BLOCKS_SQL = f"""
WITH {_DICT_CTE}, {_CODED_CTE}
SELECT Loan_ID, {", ".join(f"{_block(c)} AS {c}_vec" for c in WIDE_CATEGORY_COLUMNS)} FROM coded
"""

WIDE_FEATURE_SLOTS_SQL = f"""
WITH {_DICT_CTE},
blocks AS (SELECT * FROM (VALUES {", ".join(f"({_q(c)}, {i})" for i, c in enumerate(WIDE_BLOCK_COLUMNS))}) AS b(col, pos)),
offsets AS (
  SELECT b.col, b.pos, COALESCE(SUM(s.size) OVER (ORDER BY b.pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM blocks b JOIN dict_size s ON s.col = b.col
)
SELECT * FROM (VALUES {", ".join(f"({i}, {_q(c)}, CAST(NULL AS VARCHAR))" for i, c in enumerate(WIDE_NUMERIC_FEATURES))}) AS n(slot, source, category)
UNION ALL
SELECT CAST({len(WIDE_NUMERIC_FEATURES)} + o.off + d.code AS INTEGER), d.col, d.v FROM dict d JOIN offsets o ON o.col = d.col
"""

WIDE_TRAINING_EXAMPLES_SQL = f"""
WITH {_DICT_CTE}, {_CODED_CTE}
SELECT Loan_ID,
  list_concat([{", ".join(f"CAST({c} AS DOUBLE)" for c in WIDE_NUMERIC_FEATURES)}], {", ".join(_block(c) for c in WIDE_BLOCK_COLUMNS)}) AS features,
  CAST(Loan_Status__code AS DOUBLE) AS label
FROM coded WHERE {_COMPLETE}
"""

WIDE_EXAMPLES_REJECTS_SQL = f"""
WITH {_CLEAN_CTE}
SELECT Loan_ID, {_FIRST_MISSING} AS field FROM clean WHERE NOT ({_COMPLETE})
"""

RATIO_AUC_SQL = f"""
WITH {_CLEAN_CTE},
scored AS (SELECT ratio AS s, Loan_Status = 'Y' AS pos FROM clean WHERE ratio IS NOT NULL AND NOT isnan(ratio) AND Loan_Status IN ('Y', 'N')),
per AS (SELECT s, count(*) FILTER (WHERE pos) AS p, count(*) FILTER (WHERE NOT pos) AS n FROM scored GROUP BY s),
cum AS (SELECT s, p, n, COALESCE(SUM(n) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM per),
tot AS (SELECT SUM(p * (below + n / 2.0)) AS c, SUM(p) AS p, SUM(n) AS n FROM cum)
SELECT CASE WHEN p > 0 AND n > 0 THEN 100.0 * c / (p * n) END AS auc_pct, CAST(COALESCE(p, 0) AS BIGINT) AS positives, CAST(COALESCE(n, 0) AS BIGINT) AS negatives FROM tot
"""

KEYED_SPLIT_SQL = """
WITH b AS (SELECT Loan_ID, CAST(CAST('0x' || substr(md5('42:' || Loan_ID), 1, 8) AS BIGINT) % 100 AS INTEGER) AS bucket FROM loan_history)
SELECT Loan_ID, bucket, CASE WHEN bucket < 70 THEN 'train' ELSE 'test' END AS split FROM b
"""

EDUCATION_PROFILE_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE Education = 'Graduate') AS g, count(*) FILTER (WHERE Education = 'Not Graduate') AS ng FROM loan_history
)
SELECT 'Graduate' AS Education, g AS rows, CASE WHEN g + ng > 0 THEN g / (g + ng) END AS share FROM c
UNION ALL
SELECT 'Not Graduate', ng, CASE WHEN g + ng > 0 THEN ng / (g + ng) END FROM c
"""

COLUMN_MEANS_SQL = """
SELECT avg(LoanAmount) AS loan_amount_mean, avg(ApplicantIncome) AS applicant_income_mean, avg(Credit_History) AS credit_history_mean
FROM loan_history
"""

VALUE_COUNTS_SQL = f'WITH {_MODES_CTE} SELECT col AS "column", v AS value, n AS rows FROM mode_counts'

MAX_FREQUENCY_SQL = f'WITH {_MODES_CTE} SELECT col AS "column", max(n) AS max_rows FROM mode_counts GROUP BY col'

MOST_FREQUENT_GROUPS_SQL = f"""
WITH {_MODES_CTE}, mx AS (SELECT col, max(n) AS m FROM mode_counts GROUP BY col)
SELECT c.col AS "column", c.v AS value, c.n AS rows FROM mode_counts c JOIN mx ON mx.col = c.col AND mx.m = c.n
"""

COLUMN_MODES_SQL = f"""
WITH {_MODES_CTE}
SELECT c.col AS "column", m.v AS mode, CAST(COALESCE(m.n, 0) AS BIGINT) AS rows
FROM (VALUES {", ".join(f"({_q(c)})" for c in MODE_COLUMNS)}) AS c(col) LEFT JOIN modes m ON m.col = c.col
"""

MISSING_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT {_q(c)} AS \"column\", count(*) FILTER (WHERE {_missing(c)}) AS missing FROM loan_history" for c in HISTORY_COLUMNS
)

TOP_VALUES_SQL = f"""
WITH {_MODES_CTE},
r AS (SELECT col, v, n, row_number() OVER (PARTITION BY col ORDER BY n DESC, k ASC NULLS LAST, v ASC NULLS LAST) AS rank FROM mode_counts)
SELECT col AS "column", CAST(rank AS INTEGER) AS rank, v AS value, n AS rows FROM r WHERE rank <= 20
"""

PREVIEW_ROWS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in HISTORY_COLUMNS)
    + ") AS INTEGER) AS rank, * FROM loan_history ORDER BY rank LIMIT 5"
)

NA_TOKEN_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT {_q(c)} AS \"column\", CASE WHEN {c} IS NULL THEN NULL ELSE trim({c}, {_WS}) END AS token, count(*) AS rows "
    f"FROM history_text WHERE {c} IS NULL OR trim({c}, {_WS}) IN {_TOKENS} GROUP BY 2"
    for c in HISTORY_COLUMNS
)

HISTORY_TEXT_LOAD_SQL = f"WITH {_TEXT_CTE} SELECT * FROM loaded"

HISTORY_TEXT_REJECTS_SQL = f"WITH {_TEXT_CTE} SELECT Loan_ID, fail_field AS field, fail_value AS value FROM text_judged WHERE fail_field IS NOT NULL"

COMPACT_FILL_VALUES_SQL = f"""
WITH {_TEXT_CTE}, m AS (SELECT avg(ApplicantIncome) AS ai, avg(LoanAmount) AS la, avg(Credit_History) AS ch FROM loaded)
{" UNION ALL ".join(f"SELECT {_q(c)} AS \"column\", 'constant' AS rule, {_q(v)} AS fill_text, CAST(NULL AS DOUBLE) AS fill_number" for c, v in COMPACT_CONSTANT_FILLS.items())}
UNION ALL SELECT 'ApplicantIncome', 'mean', NULL, (SELECT ai FROM m)
UNION ALL SELECT 'LoanAmount', 'mean', NULL, (SELECT la FROM m)
UNION ALL SELECT 'Credit_History', 'mean', NULL, (SELECT ch FROM m)
"""

COMPACT_FILL_AUDIT_SQL = f"""
WITH {_COMPACT_CTE}
{" UNION ALL ".join(f"SELECT {_q(c)} AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS missing FROM compact_filled"
                    for c in ["Dependents", "Education", "Self_Employed", "ApplicantIncome", "LoanAmount", "Credit_History", "Property_Area", "Loan_Status"])}
"""

COMPACT_DICTIONARIES_SQL = f'WITH {_COMPACT_CTE} SELECT col AS "column", v AS value, code, n AS rows FROM compact_dict'

COMPACT_TRAINING_EXAMPLES_SQL = f"""
WITH {_COMPACT_CTE}
SELECT Loan_ID,
  [{_compact_code("Dependents")}, ApplicantIncome, LoanAmount, Credit_History, {_compact_code("Education")},
   {_compact_code("Self_Employed")}, {_compact_code("Property_Area")}] AS features,
  {_compact_code("Loan_Status")} AS label
FROM compact_filled
"""

APPLICATION_VALIDATION_SQL = f"WITH {_VALIDATION_CTE} SELECT * FROM validated"

APPLICATION_REJECT_REASONS_SQL = f"WITH {_VALIDATION_CTE} SELECT reason, count(*) AS applications FROM validated WHERE reason IS NOT NULL GROUP BY reason"

APPLICATION_FEATURES_SQL = f"""
WITH {_VALIDATION_CTE}
SELECT application_id, [CAST(dep AS DOUBLE), inc, loanam, crehist, CAST(edu AS DOUBLE), CAST(sel AS DOUBLE), CAST(area AS DOUBLE)] AS features
FROM validated WHERE valid
"""

APPROVAL_RATE_BY_SEGMENT_SQL = """
SELECT Property_Area, Education, Credit_History, count(*) AS applications,
  count(*) FILTER (WHERE Loan_Status = 'Y') AS approved, count(*) FILTER (WHERE Loan_Status = 'N') AS rejected,
  CASE WHEN count(*) FILTER (WHERE Loan_Status IN ('Y', 'N')) > 0
       THEN count(*) FILTER (WHERE Loan_Status = 'Y') / count(*) FILTER (WHERE Loan_Status IN ('Y', 'N')) END AS approval_share
FROM loan_history GROUP BY Property_Area, Education, Credit_History
"""

LOAN_ID_REPEATS_SQL = f"""
WITH g AS (
  SELECT Loan_ID, count(*) AS rows,
    count(DISTINCT ({", ".join(HISTORY_COLUMNS[1:])})) AS versions,
    {", ".join(f"count(DISTINCT {c}) + max(CAST({c} IS NULL AS INTEGER)) AS d_{c}" for c in HISTORY_COLUMNS[1:])}
  FROM loan_history GROUP BY Loan_ID HAVING count(*) > 1
)
SELECT Loan_ID, rows, versions,
  concat_ws(',', {", ".join(f"CASE WHEN d_{c} > 1 THEN '{c}' END" for c in HISTORY_COLUMNS[1:])}) AS changed_fields
FROM g
"""

ORACLE_SQL: dict[str, str] = {
    "complete_rows": COMPLETE_ROWS_SQL,
    "graduate_rows": GRADUATE_ROWS_SQL,
    "missing_flags": MISSING_FLAGS_SQL,
    "total_income": TOTAL_INCOME_SQL,
    "income_loan_ratio": INCOME_LOAN_RATIO_SQL,
    "loan_amount_mean_fill": LOAN_AMOUNT_MEAN_FILL_SQL,
    "mean_fill_fractional": MEAN_FILL_FRACTIONAL_SQL,
    "mode_fill": MODE_FILL_SQL,
    "constant_fill": CONSTANT_FILL_SQL,
    "wide_fill_values": WIDE_FILL_VALUES_SQL,
    "wide_fill_audit": WIDE_FILL_AUDIT_SQL,
    "compact_fill_audit": COMPACT_FILL_AUDIT_SQL,
    "frequency_dictionaries": FREQUENCY_DICTIONARIES_SQL,
    "one_hot_blocks": ONE_HOT_BLOCKS_SQL,
    "wide_feature_slots": WIDE_FEATURE_SLOTS_SQL,
    "compact_dictionaries": COMPACT_DICTIONARIES_SQL,
    "compact_fill_values": COMPACT_FILL_VALUES_SQL,
    "keyed_split": KEYED_SPLIT_SQL,
    "application_reject_reasons": APPLICATION_REJECT_REASONS_SQL,
    "parse_application_stream": APPLICATION_VALIDATION_SQL,
    "education_profile": EDUCATION_PROFILE_SQL,
    "wide_clean_history": WIDE_CLEAN_HISTORY_SQL,
    "wide_training_examples": WIDE_TRAINING_EXAMPLES_SQL,
    "history_text_load": HISTORY_TEXT_LOAD_SQL,
    "compact_training_examples": COMPACT_TRAINING_EXAMPLES_SQL,
    "application_validation": APPLICATION_VALIDATION_SQL,
    "ratio_auc": RATIO_AUC_SQL,
    "wide_examples_rejects": WIDE_EXAMPLES_REJECTS_SQL,
    "application_features": APPLICATION_FEATURES_SQL,
    "column_means": COLUMN_MEANS_SQL,
    "value_counts": VALUE_COUNTS_SQL,
    "max_frequency": MAX_FREQUENCY_SQL,
    "most_frequent_groups": MOST_FREQUENT_GROUPS_SQL,
    "column_modes": COLUMN_MODES_SQL,
    "missing_counts": MISSING_COUNTS_SQL,
    "top_values": TOP_VALUES_SQL,
    "preview_rows": PREVIEW_ROWS_SQL,
    "na_token_counts": NA_TOKEN_COUNTS_SQL,
    "history_text_rejects": HISTORY_TEXT_REJECTS_SQL,
    "approval_rate_by_segment": APPROVAL_RATE_BY_SEGMENT_SQL,
    "loan_id_repeats": LOAN_ID_REPEATS_SQL,
}
