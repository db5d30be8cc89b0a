"""Reference SQL (DuckDB dialect) stating what the cleaning rules and reports compute.

The SQL runs over the raw extracts registered as views under their table names
(``appointments``, ``bills``, ``doctors``, ``patients``, ``treatments``). The
test suite runs it with DuckDB and compares the results with the Spark jobs, so
every rule is written twice, independently: once as Spark expressions, once
here. Each entry is one self-contained statement built from shared common
table expressions.
"""

from __future__ import annotations

from clinicore.functions.text import NA_TOKENS
from clinicore.plans.specs import SPECS

# Unicode white space (the White_Space property) in RE2 syntax.
_WS = r"[\s\x0B\p{Z}\x{85}]"
_NA_LIST = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)


def _na(c: str) -> str:
    return f"CASE WHEN {c} IN ({_NA_LIST}) THEN NULL ELSE {c} END"


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _date(c: str) -> str:
    t = _trim(c)
    return f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END"


def _number(c: str) -> str:
    t = _trim(c)
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DOUBLE) END"
    )


def _time(c: str) -> str:
    t = _trim(c)
    r24 = "([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?"
    r12 = "([0-9]{1,2}):([0-9]{2}) ([AaPp][Mm])"
    h24 = f"CAST(regexp_extract({t}, '^{r24}$', 1) AS INT)"
    m24 = f"CAST(regexp_extract({t}, '^{r24}$', 2) AS INT)"
    s24 = f"COALESCE(TRY_CAST(NULLIF(regexp_extract({t}, '^{r24}$', 4), '') AS INT), 0)"
    h12 = f"CAST(regexp_extract({t}, '^{r12}$', 1) AS INT)"
    m12 = f"CAST(regexp_extract({t}, '^{r12}$', 2) AS INT)"
    pm = f"upper(regexp_extract({t}, '^{r12}$', 3)) = 'PM'"
    return (
        f"CASE WHEN regexp_full_match({t}, '{r24}') AND {h24} <= 23 AND {m24} <= 59 AND {s24} <= 59 "
        f"THEN printf('%02d:%02d:%02d', {h24}, {m24}, {s24}) "
        f"WHEN regexp_full_match({t}, '{r12}') AND {h12} BETWEEN 1 AND 12 AND {m12} <= 59 "
        f"THEN printf('%02d:%02d:00', (CASE WHEN {h12} = 12 THEN 0 ELSE {h12} END) + (CASE WHEN {pm} THEN 12 ELSE 0 END), {m12}) END"
    )


def _title(c: str) -> str:
    t = _trim(c)
    return (
        f"CASE WHEN {c} IS NOT NULL THEN array_to_string(list_transform(range(1, length({t}) + 1), lambda i: "
        f"CASE WHEN regexp_full_match(substr({t}, i, 1), '\\p{{L}}') AND (i = 1 OR NOT regexp_full_match(substr({t}, i - 1, 1), '\\p{{L}}')) "
        f"THEN upper(substr({t}, i, 1)) ELSE lower(substr({t}, i, 1)) END), '') END"
    )


def _missing(cols) -> str:
    return " + ".join(f"(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)" for c in cols)


def _clean_ctes(name: str) -> str:
    spec = SPECS[name]
    cols = spec.columns
    raw = f"raw_{name} AS (SELECT {', '.join(f'{_na(c)} AS {c}' for c in cols)} FROM {name})"
    kept = f"kept_{name} AS (SELECT * FROM raw_{name} WHERE ({_missing(cols)}) / {float(len(cols))} <= {spec.sparse_threshold})"
    parsed_cols = []
    for c in cols:
        if c in spec.dates:
            parsed_cols.append(f"{_date(c)} AS {c}")
        elif c in spec.times:
            parsed_cols.append(f"{_time(c)} AS {c}")
        elif c in spec.numbers:
            parsed_cols.append(f"{_number(c)} AS {c}")
        elif c in spec.title_case:
            parsed_cols.append(f"{_title(c)} AS {c}")
        elif c in spec.upper_case:
            parsed_cols.append(f"upper({_trim(c)}) AS {c}")
        else:
            parsed_cols.append(c)
    parsed = f"parsed_{name} AS (SELECT {', '.join(parsed_cols)} FROM kept_{name})"
    stats_parts = [f"CAST(median({c}) AS DOUBLE) AS {c}" for c in spec.median_fill]
    stats_parts += [
        f"(SELECT {c} FROM parsed_{name} WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS {c}"
        for c in spec.mode_fill
    ]
    ctes = [raw, kept, parsed]
    filled_cols = []
    for c in cols:
        if c in spec.median_fill or c in spec.mode_fill:
            filled_cols.append(f"COALESCE(p.{c}, s.{c}) AS {c}")
        elif c in spec.constant_fill:
            filled_cols.append(f"COALESCE(p.{c}, '{spec.constant_fill[c]}') AS {c}")
        else:
            filled_cols.append(f"p.{c}")
    if stats_parts:
        ctes.append(f"stats_{name} AS (SELECT {', '.join(stats_parts)} FROM parsed_{name})")
        source = f"parsed_{name} p, stats_{name} s"
    else:
        source = f"parsed_{name} p"
    where = ""
    if spec.drop_incomplete:
        where = " WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in cols)
    ctes.append(f"filled_{name} AS (SELECT {', '.join(filled_cols)} FROM {source})")
    ctes.append(f"clean_{name} AS (SELECT * FROM filled_{name}{where})")
    return ",\n".join(ctes)


CLEAN_CTES = {name: _clean_ctes(name) for name in SPECS}


def _with(*names: str, extra: str = "") -> str:
    parts = [CLEAN_CTES[n] for n in names]
    if extra:
        parts.append(extra)
    return "WITH " + ",\n".join(parts) + "\n"


_VIEW = """view AS (
  SELECT b.bill_id, b.patient_id, b.treatment_id, b.bill_date, b.amount, b.payment_method, b.payment_status,
         a.appointment_id, a.doctor_id, a.appointment_date, a.status, a.reason_for_visit,
         d.first_name AS doctor_first_name, d.last_name AS doctor_last_name, d.specialization,
         p.first_name AS patient_first_name, p.last_name AS patient_last_name, p.date_of_birth, p.gender,
         t.treatment_date, t.treatment_type,
         strftime(b.bill_date, '%Y-%m') AS month,
         CASE WHEN round(date_diff('day', p.date_of_birth, DATE '2026-01-01') / 365.25, 1) BETWEEN 0 AND 120
              THEN round(date_diff('day', p.date_of_birth, DATE '2026-01-01') / 365.25, 1) END AS age
  FROM clean_bills b
  LEFT JOIN clean_appointments a ON b.patient_id = a.patient_id
  LEFT JOIN clean_doctors d ON a.doctor_id IS NOT DISTINCT FROM d.doctor_id
  LEFT JOIN clean_patients p ON b.patient_id = p.patient_id
  LEFT JOIN clean_treatments t ON b.treatment_id = t.treatment_id
)"""

ALL = ("appointments", "bills", "doctors", "patients", "treatments")

CLEAN_APPOINTMENTS_SQL = _with("appointments") + "SELECT * FROM clean_appointments"
CLEAN_BILLS_SQL = _with("bills") + "SELECT * FROM clean_bills"
CLEAN_DOCTORS_SQL = _with("doctors") + "SELECT * FROM clean_doctors"
CLEAN_PATIENTS_SQL = _with("patients") + "SELECT * FROM clean_patients"
CLEAN_TREATMENTS_SQL = _with("treatments") + "SELECT * FROM clean_treatments"

RAW_NA_NORMALIZATION_SQL = _with("appointments") + "SELECT * FROM raw_appointments"

ANALYSIS_VIEW_SQL = _with(*ALL, extra=_VIEW) + "SELECT * FROM view"

REVENUE_TREND_SQL = _with(*ALL, extra=_VIEW) + (
    "SELECT month, CAST(sum(CAST(amount AS DECIMAL(38,3))) AS DOUBLE) AS revenue FROM view "
    "WHERE month IS NOT NULL GROUP BY month ORDER BY month"
)

TOP_DOCTORS_BY_REVENUE_SQL = _with(*ALL, extra=_VIEW) + (
    "SELECT doctor_first_name || ' ' || doctor_last_name AS doctor_name, "
    "CAST(sum(CAST(amount AS DECIMAL(38,3))) AS DOUBLE) AS revenue FROM view "
    "WHERE doctor_first_name IS NOT NULL AND doctor_last_name IS NOT NULL "
    "GROUP BY doctor_first_name, doctor_last_name ORDER BY revenue DESC, doctor_first_name, doctor_last_name LIMIT 10"
)

APPOINTMENTS_BY_SPECIALIZATION_SQL = _with(*ALL, extra=_VIEW) + (
    "SELECT specialization, count(DISTINCT appointment_id) AS num_appointments FROM view "
    "WHERE specialization IS NOT NULL GROUP BY specialization"
)

AGE_VS_BILLING_SQL = _with(*ALL, extra=_VIEW) + (
    "SELECT v.specialization, v.age, v.amount FROM view v WHERE v.age IS NOT NULL AND v.amount IS NOT NULL "
    "AND v.specialization IN (SELECT specialization FROM view WHERE age IS NOT NULL AND amount IS NOT NULL "
    "AND specialization IS NOT NULL GROUP BY specialization "
    "ORDER BY sum(CAST(amount AS DECIMAL(38,3))) DESC, specialization LIMIT 6)"
)

AGE_BY_GENDER_PATIENTS_SQL = _with(*ALL, extra=_VIEW) + (
    "SELECT patient_id, arg_min(gender_label, (gender_label, age)) AS gender, arg_min(age, (gender_label, age)) AS age "
    "FROM (SELECT patient_id, age, CASE upper(" + _trim("gender") + ") WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' END AS gender_label "
    "FROM view WHERE age IS NOT NULL AND gender IS NOT NULL) WHERE gender_label IS NOT NULL GROUP BY patient_id"
)

MONTHLY_BILLED_REVENUE_SQL = _with("bills") + (
    "SELECT strftime(bill_date, '%Y-%m') AS month, count(*) AS n_bills, "
    "CAST(sum(CAST(amount AS DECIMAL(38,3))) AS DOUBLE) AS revenue FROM clean_bills GROUP BY 1 ORDER BY 1"
)

NEW_PATIENTS_TREND_SQL = _with("patients") + (
    "SELECT strftime(registration_date, '%Y-%m') AS month, count(*) AS new_patients FROM clean_patients "
    "WHERE registration_date IS NOT NULL GROUP BY 1 ORDER BY 1"
)

PAYMENT_STATUS_BY_METHOD_SQL = _with("bills") + (
    "SELECT m.payment_method, s.payment_status, count(b.bill_id) AS n "
    "FROM (SELECT DISTINCT payment_method FROM clean_bills) m, (SELECT DISTINCT payment_status FROM clean_bills) s "
    "LEFT JOIN clean_bills b ON b.payment_method = m.payment_method AND b.payment_status = s.payment_status "
    "GROUP BY 1, 2"
)

BILLING_DISTRIBUTION_SQL = _with("bills", extra="""r AS (
  SELECT CASE WHEN min(amount) = max(amount) THEN min(amount) - 0.5 ELSE min(amount) END AS lo,
         CASE WHEN min(amount) = max(amount) THEN max(amount) + 0.5 ELSE max(amount) END AS hi,
         avg(amount) AS mean, CAST(median(amount) AS DOUBLE) AS median FROM clean_bills),
binned AS (
  SELECT LEAST(GREATEST(CAST(floor((amount - r.lo) / ((r.hi - r.lo) / 40)) AS INT), 0), 39) AS b0, amount, r.lo, r.hi
  FROM clean_bills, r),
fixed AS (
  SELECT CASE WHEN amount < lo + b0 * ((hi - lo) / 40) THEN b0 - 1
              WHEN amount >= lo + (b0 + 1) * ((hi - lo) / 40) AND b0 < 39 THEN b0 + 1 ELSE b0 END AS bin FROM binned)""") + (
    "SELECT g.bin, r.lo + g.bin * ((r.hi - r.lo) / 40) AS bin_lo, r.lo + (g.bin + 1) * ((r.hi - r.lo) / 40) AS bin_hi, "
    "(SELECT count(*) FROM fixed f WHERE f.bin = g.bin) AS n, r.mean, r.median "
    "FROM (SELECT CAST(range AS INT) AS bin FROM range(40)) g, r ORDER BY g.bin"
)

NULL_PROFILE_RAW_SQL = _with(*ALL) + " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{n}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_missing "
    f"FROM raw_{n}) WHERE n_missing > 0"
    for n in ALL
    for c in SPECS[n].columns
)

NULL_PROFILE_CLEAN_SQL = _with(*ALL) + " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{n}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null "
    f"FROM clean_{n}) WHERE n_null > 0"
    for n in ALL
    for c in SPECS[n].columns
)

EXTRACT_DATASETS_SQL = " UNION ALL ".join(f"SELECT '{n}' AS table_name, count(*) AS n_rows FROM {n}" for n in ALL)

CLEAN_DATASETS_SQL = _with(*ALL) + " UNION ALL ".join(
    f"""SELECT '{n}' AS table_name, (SELECT count(*) FROM {n}) AS rows_in,
       (SELECT count(*) FROM {n}) - (SELECT count(*) FROM kept_{n}) AS dropped_sparse,
       (SELECT count(*) FROM filled_{n}) - (SELECT count(*) FROM clean_{n}) AS dropped_incomplete,
       (SELECT count(*) FROM clean_{n}) AS rows_out,
       (SELECT sum({_missing(SPECS[n].columns)}) FROM raw_{n}) AS missing_before,
       (SELECT COALESCE(sum({_missing(SPECS[n].columns)}), 0) FROM clean_{n}) AS missing_after"""
    for n in ALL
)

DOCTOR_WORKLOAD_MONTHLY_SQL = _with("appointments") + (
    "SELECT doctor_id, strftime(appointment_date, '%Y-%m') AS month, count(*) AS n_appointments, "
    "count(*) FILTER (WHERE status = 'Completed') AS n_completed, count(*) FILTER (WHERE status = 'No-Show') AS n_no_show "
    "FROM clean_appointments GROUP BY 1, 2"
)

APPOINTMENT_STATUS_BY_MONTH_SQL = _with("appointments") + (
    "SELECT strftime(appointment_date, '%Y-%m') AS month, status, count(*) AS n FROM clean_appointments GROUP BY 1, 2"
)

PATIENT_VISIT_FREQUENCY_SQL = _with("appointments") + (
    "SELECT visits, count(*) AS n_patients FROM (SELECT patient_id, count(*) AS visits FROM clean_appointments GROUP BY 1) GROUP BY 1"
)

OUTSTANDING_BALANCE_BY_PATIENT_SQL = _with("bills") + (
    "SELECT patient_id, count(*) AS n_bills, CAST(sum(CAST(amount AS DECIMAL(38,3))) AS DOUBLE) AS outstanding, "
    "min(bill_date) AS oldest_bill_date FROM clean_bills WHERE payment_status IN ('Pending', 'Failed') GROUP BY 1"
)

REVENUE_BY_TREATMENT_TYPE_SQL = _with("bills", "treatments") + (
    "SELECT t.treatment_type, count(*) AS n_rows, CAST(sum(CAST(b.amount AS DECIMAL(38,3))) AS DOUBLE) AS revenue "
    "FROM clean_bills b LEFT JOIN clean_treatments t ON b.treatment_id = t.treatment_id GROUP BY 1"
)

BILLS_APPOINTMENTS_FANOUT_SQL = _with("bills", "appointments") + (
    "SELECT b.patient_id, b.n_bills, COALESCE(a.n, 0) AS n_appointments, b.n_bills * GREATEST(COALESCE(a.n, 0), 1) AS view_rows "
    "FROM (SELECT patient_id, count(*) AS n_bills FROM clean_bills GROUP BY 1) b "
    "LEFT JOIN (SELECT patient_id, count(*) AS n FROM clean_appointments GROUP BY 1) a ON a.patient_id = b.patient_id"
)

EXACT_DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS n_distinct, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS n_repeats FROM {n}"
    for n in ALL
)

SPARSE_ROW_REPORT_SQL = _with(*ALL) + " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, {SPECS[n].key} AS row_key, ({_missing(SPECS[n].columns)}) / {float(len(SPECS[n].columns))} AS null_share "
    f"FROM raw_{n} WHERE ({_missing(SPECS[n].columns)}) / {float(len(SPECS[n].columns))} > 0.7"
    for n in ALL
)

# Query name -> statement.
REFERENCE_SQL: dict[str, str] = {
    "raw_na_normalization": RAW_NA_NORMALIZATION_SQL,
    "clean_appointments": CLEAN_APPOINTMENTS_SQL,
    "clean_bills": CLEAN_BILLS_SQL,
    "clean_doctors": CLEAN_DOCTORS_SQL,
    "clean_patients": CLEAN_PATIENTS_SQL,
    "clean_treatments": CLEAN_TREATMENTS_SQL,
    "extract_datasets": EXTRACT_DATASETS_SQL,
    "clean_datasets": CLEAN_DATASETS_SQL,
    "analysis_view": ANALYSIS_VIEW_SQL,
    "revenue_trend": REVENUE_TREND_SQL,
    "top_doctors_by_revenue": TOP_DOCTORS_BY_REVENUE_SQL,
    "appointments_by_specialization": APPOINTMENTS_BY_SPECIALIZATION_SQL,
    "age_vs_billing": AGE_VS_BILLING_SQL,
    "age_by_gender_patients": AGE_BY_GENDER_PATIENTS_SQL,
    "monthly_billed_revenue": MONTHLY_BILLED_REVENUE_SQL,
    "new_patients_trend": NEW_PATIENTS_TREND_SQL,
    "payment_status_by_method": PAYMENT_STATUS_BY_METHOD_SQL,
    "billing_distribution": BILLING_DISTRIBUTION_SQL,
    "null_profile_raw": NULL_PROFILE_RAW_SQL,
    "null_profile_clean": NULL_PROFILE_CLEAN_SQL,
    "sparse_row_report": SPARSE_ROW_REPORT_SQL,
    "doctor_workload_monthly": DOCTOR_WORKLOAD_MONTHLY_SQL,
    "appointment_status_by_month": APPOINTMENT_STATUS_BY_MONTH_SQL,
    "patient_visit_frequency": PATIENT_VISIT_FREQUENCY_SQL,
    "outstanding_balance_by_patient": OUTSTANDING_BALANCE_BY_PATIENT_SQL,
    "revenue_by_treatment_type": REVENUE_BY_TREATMENT_TYPE_SQL,
    "bills_appointments_fanout": BILLS_APPOINTMENTS_FANOUT_SQL,
    "exact_duplicate_rows": EXACT_DUPLICATE_ROWS_SQL,
}


def _money_sum(expr: str) -> str:
    return f"CAST(sum(CAST({expr} AS DECIMAL(38,3))) AS DOUBLE)"


_VIEW_BY_TREATMENT = """view_t AS (
  SELECT b.bill_id, b.patient_id, b.treatment_id, b.bill_date, b.amount, b.payment_method, b.payment_status,
         t.appointment_id, a.doctor_id, a.appointment_date, a.status, a.reason_for_visit,
         d.first_name AS doctor_first_name, d.last_name AS doctor_last_name, d.specialization,
         p.first_name AS patient_first_name, p.last_name AS patient_last_name, p.date_of_birth, p.gender,
         t.treatment_date, t.treatment_type,
         strftime(b.bill_date, '%Y-%m') AS month,
         CASE WHEN round(date_diff('day', p.date_of_birth, DATE '2026-01-01') / 365.25, 1) BETWEEN 0 AND 120
              THEN round(date_diff('day', p.date_of_birth, DATE '2026-01-01') / 365.25, 1) END AS age
  FROM clean_bills b
  LEFT JOIN clean_treatments t ON b.treatment_id = t.treatment_id
  LEFT JOIN clean_appointments a ON t.appointment_id = a.appointment_id
  LEFT JOIN clean_doctors d ON a.doctor_id IS NOT DISTINCT FROM d.doctor_id
  LEFT JOIN clean_patients p ON b.patient_id = p.patient_id
)"""

ANALYSIS_VIEW_BY_TREATMENT_SQL = _with(*ALL, extra=_VIEW_BY_TREATMENT) + "SELECT * FROM view_t"

TOP_DOCTORS_BY_ID_SQL = _with(*ALL, extra=_VIEW) + (
    f"SELECT doctor_id, {_money_sum('amount')} AS revenue FROM view "
    "WHERE doctor_id IN (SELECT doctor_id FROM clean_doctors WHERE doctor_id IS NOT NULL) "
    "GROUP BY doctor_id ORDER BY revenue DESC, doctor_id LIMIT 10"
)

_PAID = _money_sum("CASE WHEN payment_status = 'Paid' THEN amount END")
_PENDING = _money_sum("CASE WHEN payment_status = 'Pending' THEN amount END")
_FAILED = _money_sum("CASE WHEN payment_status = 'Failed' THEN amount END")

PAYMENT_COLLECTION_BY_MONTH_SQL = _with("bills") + (
    f"SELECT strftime(bill_date, '%Y-%m') AS month, count(*) AS n_bills, {_money_sum('amount')} AS billed, "
    f"COALESCE({_PAID}, 0) AS paid, COALESCE({_PENDING}, 0) AS pending, COALESCE({_FAILED}, 0) AS failed "
    "FROM clean_bills GROUP BY 1"
)

TREATMENT_COST_VS_BILL_SQL = _with("bills", "treatments") + (
    "SELECT t.treatment_id, t.cost, COALESCE(b.n, 0) AS n_bills, COALESCE(b.billed, 0) AS billed, "
    "CAST(COALESCE(b.billed_dec, 0) - CAST(t.cost AS DECIMAL(38,3)) AS DOUBLE) AS difference "
    "FROM (SELECT treatment_id, min(cost) AS cost FROM clean_treatments WHERE treatment_id IS NOT NULL GROUP BY 1) t "
    f"LEFT JOIN (SELECT treatment_id, count(*) AS n, {_money_sum('amount')} AS billed, sum(CAST(amount AS DECIMAL(38,3))) AS billed_dec "
    "FROM clean_bills GROUP BY 1) b ON b.treatment_id = t.treatment_id"
)

REVENUE_BY_SPECIALIZATION_SQL = _with(*ALL) + (
    "SELECT spec AS specialization, count(*) AS n_bills, "
    + _money_sum("amount")
    + " AS revenue FROM (SELECT b.amount, s.spec FROM clean_bills b LEFT JOIN ("
    "  SELECT treatment_id, CASE WHEN count(DISTINCT specialization) = 1 THEN min(specialization) END AS spec "
    "  FROM (SELECT DISTINCT t.treatment_id, d.specialization FROM clean_treatments t "
    "        JOIN clean_appointments a ON t.appointment_id = a.appointment_id "
    "        JOIN clean_doctors d ON a.doctor_id = d.doctor_id WHERE d.specialization IS NOT NULL) GROUP BY 1"
    ") s ON b.treatment_id = s.treatment_id) GROUP BY 1"
)

NO_SHOW_RATE_BY_SLOT_SQL = _with("appointments") + (
    "SELECT dayname(appointment_date) AS day_of_week, CAST(substr(appointment_time, 1, 2) AS INT) AS hour, "
    "count(*) AS n, count(*) FILTER (WHERE status = 'No-Show') AS n_no_show, "
    "count(*) FILTER (WHERE status = 'No-Show') / count(*) AS rate "
    "FROM clean_appointments WHERE status IN ('Completed', 'No-Show') GROUP BY 1, 2"
)

APPOINTMENT_HEATMAP_SQL = _with("appointments") + (
    "SELECT d.pos AS day_position, d.day AS day_of_week, h.hour, "
    "CASE WHEN d.day IN (SELECT dayname(appointment_date) FROM clean_appointments) THEN "
    "(SELECT count(*) FROM clean_appointments a WHERE dayname(a.appointment_date) = d.day "
    "AND CAST(substr(a.appointment_time, 1, 2) AS INT) = h.hour) END AS n "
    "FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'), (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')) d(pos, day), "
    "(SELECT DISTINCT CAST(substr(appointment_time, 1, 2) AS INT) AS hour FROM clean_appointments) h"
)

SPECIALIZATION_MONTHLY_APPOINTMENTS_SQL = _with("appointments", "doctors") + (
    "SELECT strftime(a.appointment_date, '%Y-%m') AS month, d.specialization, count(DISTINCT a.appointment_id) AS num_appointments "
    "FROM clean_appointments a JOIN clean_doctors d ON a.doctor_id = d.doctor_id "
    "WHERE d.specialization IS NOT NULL GROUP BY 1, 2"
)

DAYS_TO_BILL_SQL = _with("bills", "treatments") + (
    "SELECT b.payment_method, count(*) AS n, avg(date_diff('day', t.treatment_date, b.bill_date)) AS mean_lag, "
    "CAST(median(date_diff('day', t.treatment_date, b.bill_date)) AS DOUBLE) AS median_lag, "
    "CAST(max(date_diff('day', t.treatment_date, b.bill_date)) AS INT) AS max_lag "
    "FROM clean_bills b JOIN clean_treatments t ON b.treatment_id = t.treatment_id GROUP BY 1"
)

PATIENT_AGE_BANDS_SQL = _with("patients") + (
    "SELECT CAST(10 * floor(age / 10) AS INT) AS band, gender, count(*) AS n_patients FROM ("
    "  SELECT patient_id, arg_min(gender, (date_of_birth, gender)) AS gender, "
    "  arg_min_null(CASE WHEN round(date_diff('day', date_of_birth, DATE '2026-01-01') / 365.25, 1) BETWEEN 0 AND 120 "
    "  THEN round(date_diff('day', date_of_birth, DATE '2026-01-01') / 365.25, 1) END, (date_of_birth, gender)) AS age "
    "  FROM clean_patients WHERE patient_id IS NOT NULL GROUP BY 1"
    ") WHERE age IS NOT NULL GROUP BY 1, 2"
)

BILL_AMOUNT_OUTLIERS_SQL = _with("bills", "treatments") + (
    "SELECT j.bill_id, j.treatment_type, j.amount, q.q1, q.q3 FROM "
    "(SELECT b.bill_id, b.amount, t.treatment_type FROM clean_bills b JOIN clean_treatments t ON b.treatment_id = t.treatment_id) j "
    "JOIN (SELECT t.treatment_type, quantile_cont(b.amount, 0.25) AS q1, quantile_cont(b.amount, 0.75) AS q3 "
    "      FROM clean_bills b JOIN clean_treatments t ON b.treatment_id = t.treatment_id GROUP BY 1) q "
    "ON j.treatment_type IS NOT DISTINCT FROM q.treatment_type "
    "WHERE j.amount < q.q1 - 1.5 * (q.q3 - q.q1) OR j.amount > q.q3 + 1.5 * (q.q3 - q.q1)"
)

INSURANCE_PROVIDER_MIX_SQL = _with("patients", "bills") + (
    "SELECT m.insurance_provider, count(*) AS n_patients, COALESCE(sum(b.n), 0) AS n_bills, COALESCE(sum(b.ins), 0) AS n_insurance_bills "
    "FROM (SELECT DISTINCT insurance_provider, patient_id FROM clean_patients WHERE patient_id IS NOT NULL) m "
    "LEFT JOIN (SELECT patient_id, count(*) AS n, count(*) FILTER (WHERE payment_method = 'Insurance') AS ins FROM clean_bills GROUP BY 1) b "
    "ON m.patient_id = b.patient_id GROUP BY 1"
)

BRANCH_APPOINTMENTS_SQL = _with("appointments", "doctors") + (
    "SELECT d.hospital_branch, count(*) AS n_appointments, count(*) FILTER (WHERE a.status = 'Completed') AS n_completed "
    "FROM clean_appointments a JOIN clean_doctors d ON a.doctor_id = d.doctor_id GROUP BY 1"
)

REFERENTIAL_INTEGRITY_REPORT_SQL = _with(*ALL) + " UNION ALL ".join(
    f"SELECT '{src}.{col}->{dst}.{dcol}' AS link, count(*) AS n_refs, "
    f"count(*) FILTER (WHERE {col} NOT IN (SELECT {dcol} FROM clean_{dst} WHERE {dcol} IS NOT NULL)) AS n_orphans "
    f"FROM clean_{src} WHERE {col} IS NOT NULL"
    for src, col, dst, dcol in (
        ("appointments", "patient_id", "patients", "patient_id"),
        ("appointments", "doctor_id", "doctors", "doctor_id"),
        ("treatments", "appointment_id", "appointments", "appointment_id"),
        ("bills", "patient_id", "patients", "patient_id"),
        ("bills", "treatment_id", "treatments", "treatment_id"),
    )
)

CARE_EPISODES_SQL = _with("appointments") + (
    "SELECT patient_id, CAST(episode_no AS INT) AS episode_no, min(appointment_date) AS start_date, "
    "max(appointment_date) AS end_date, count(*) AS n_visits FROM ("
    "  SELECT patient_id, appointment_date, sum(new_ep) OVER (PARTITION BY patient_id ORDER BY appointment_date "
    "  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode_no FROM ("
    "    SELECT patient_id, appointment_date, CASE WHEN lag(appointment_date) OVER w IS NULL "
    "    OR date_diff('day', lag(appointment_date) OVER w, appointment_date) > 14 THEN 1 ELSE 0 END AS new_ep "
    "    FROM (SELECT DISTINCT patient_id, appointment_date FROM clean_appointments WHERE status = 'Completed') "
    "    WINDOW w AS (PARTITION BY patient_id ORDER BY appointment_date)"
    "  )"
    ") GROUP BY 1, 2"
)

SPECIALIZATION_SPELLINGS_SQL = _with("doctors") + (
    f"SELECT specialization AS raw_value, {_title('specialization')} AS normalized, count(*) AS n_rows "
    "FROM raw_doctors WHERE specialization IS NOT NULL GROUP BY 1"
)

COERCION_FAILURE_REPORT_SQL = _with(*ALL) + " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, '{c}' AS column_name, count({c}) AS n_present, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({parser(c)}) IS NULL) AS n_failed FROM raw_{n}"
    for n in ALL
    for c, parser in (
        [(c, _date) for c in SPECS[n].dates] + [(c, _time) for c in SPECS[n].times] + [(c, _number) for c in SPECS[n].numbers]
    )
)

RESIDUAL_NULL_SUMMARY_SQL = _with(*ALL) + " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, COALESCE(sum({_missing(SPECS[n].columns)}), 0) AS null_cells, "
    f"COALESCE(sum({_missing(SPECS[n].columns)}), 0) = 0 AS is_clean FROM clean_{n}"
    for n in ALL
)

DUPLICATE_KEY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, {SPECS[n].key} AS key_value, sum(c) AS n_rows, count(*) AS n_versions FROM ("
    f"SELECT {', '.join(SPECS[n].columns)}, count(*) AS c FROM {n} "
    f"WHERE {SPECS[n].key} IS NOT NULL AND {SPECS[n].key} NOT IN ({_NA_LIST}) GROUP BY ALL) "
    f"GROUP BY {SPECS[n].key} HAVING sum(c) >= 2"
    for n in ALL
)

REFERENCE_SQL.update(
    {
        "analysis_view_by_treatment": ANALYSIS_VIEW_BY_TREATMENT_SQL,
        "top_doctors_by_id": TOP_DOCTORS_BY_ID_SQL,
        "payment_collection_by_month": PAYMENT_COLLECTION_BY_MONTH_SQL,
        "treatment_cost_vs_bill": TREATMENT_COST_VS_BILL_SQL,
        "revenue_by_specialization": REVENUE_BY_SPECIALIZATION_SQL,
        "no_show_rate_by_slot": NO_SHOW_RATE_BY_SLOT_SQL,
        "appointment_heatmap": APPOINTMENT_HEATMAP_SQL,
        "specialization_monthly_appointments": SPECIALIZATION_MONTHLY_APPOINTMENTS_SQL,
        "days_to_bill": DAYS_TO_BILL_SQL,
        "patient_age_bands": PATIENT_AGE_BANDS_SQL,
        "bill_amount_outliers": BILL_AMOUNT_OUTLIERS_SQL,
        "insurance_provider_mix": INSURANCE_PROVIDER_MIX_SQL,
        "branch_appointments": BRANCH_APPOINTMENTS_SQL,
        "referential_integrity_report": REFERENTIAL_INTEGRITY_REPORT_SQL,
        "care_episodes": CARE_EPISODES_SQL,
        "specialization_spellings": SPECIALIZATION_SPELLINGS_SQL,
        "coercion_failure_report": COERCION_FAILURE_REPORT_SQL,
        "residual_null_summary": RESIDUAL_NULL_SUMMARY_SQL,
        "duplicate_key_report": DUPLICATE_KEY_REPORT_SQL,
    }
)
