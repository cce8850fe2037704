"""Independent DuckDB statements of what the jobs return.

Each constant is one SQL query over views named like the tables
(``lines_2009_2010``, ``lines_2010_2011``, ``bgnbd_params``, ...).  The test
suite runs them with DuckDB and compares the Spark jobs' results.  They are
deliberately written from the definitions, not from the Spark plans: shared
building blocks are plain CTE text below.

Rounding half-to-even of an exact ratio n/d is done in integer arithmetic
(``q = n // d``, ``r = n % d``) to mirror the definition, not floating point.
"""

from __future__ import annotations

RAW = """raw AS (
  SELECT *, '2009-2010' AS sheet FROM lines_2009_2010
  UNION ALL
  SELECT *, '2010-2011' AS sheet FROM lines_2010_2011
)"""

FLAGS = """flagged AS (
  SELECT *,
    coalesce(starts_with(invoice, 'C'), false) AS f_cancel,
    coalesce(quantity <= 0, true) AS f_qty,
    coalesce(price <= 0, true) AS f_price,
    customer_id IS NULL AS f_cust
  FROM raw
)"""

CLEAN = """clean AS (
  SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
         CAST(CAST(quantity AS DECIMAL(18,0)) * price AS DECIMAL(18,2)) AS total_price
  FROM raw
  WHERE NOT coalesce(starts_with(invoice, 'C'), false)
    AND quantity > 0 AND price > 0 AND customer_id IS NOT NULL
)"""

WINDOW = """win AS (
  SELECT * FROM clean
  WHERE invoice_date >= TIMESTAMP '2010-01-01 00:00:00' AND invoice_date <= TIMESTAMP '2011-12-31 00:00:00'
)"""


def _days(a: str, b: str) -> str:
    return f"CAST(floor((epoch_us({b}) - epoch_us({a})) / 86400000000) AS BIGINT)"


def _rhe(num: str, den: str, digits: int) -> str:
    """Half-even rounding of num/den (num >= 0 integer, den > 0) at digits."""
    n = f"(CAST({num} AS HUGEINT) * {10 ** digits})"
    d = f"CAST({den} AS HUGEINT)"
    q = f"({n} // {d})"
    r = f"({n} % {d})"
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE CAST({q} + CASE WHEN 2 * {r} > {d} OR (2 * {r} = {d} AND {q} % 2 = 1) "
        f"THEN 1 ELSE 0 END AS DOUBLE) / {float(10 ** digits)} END)"
    )


def _rfm_ctes(source: str = "win", unit: int = 7) -> str:
    e = "TIMESTAMP '2011-10-31 00:00:00'"
    h = "TIMESTAMP '2011-11-01 00:00:00'"
    if unit == 7:
        rec = _rhe("rd", "7", 2)
        big_t = f"(CASE WHEN td < 0 THEN -{_rhe('-td', '7', 2)} ELSE {_rhe('td', '7', 2)} END)"
    else:
        rec, big_t = "CAST(rd AS DOUBLE)", "CAST(td AS DOUBLE)"
    return f"""roll AS (
  SELECT customer_id, invoice, invoice_date, sum(total_price) AS v
  FROM {source} WHERE invoice_date < {h} AND invoice IS NOT NULL
  GROUP BY customer_id, invoice, invoice_date
),
per AS (
  SELECT customer_id, min(invoice_date) AS f, max(invoice_date) AS l,
         count(DISTINCT invoice) AS n_inv, sum(v) AS s, count(*) AS n_roll
  FROM roll GROUP BY customer_id
),
hold AS (
  SELECT customer_id, count(DISTINCT invoice) AS h
  FROM {source} WHERE invoice_date >= {h} AND invoice IS NOT NULL GROUP BY customer_id
),
days AS (
  SELECT *, {_days('f', 'l')} AS rd, {_days('f', e)} AS td FROM per
),
rfm_all AS (
  SELECT d.customer_id, CAST(n_inv - 1 AS BIGINT) AS frequency, {rec} AS recency, {big_t} AS T,
         {_rhe("CAST(s * 100 AS HUGEINT)", "n_roll * 100", 2)} AS monetary_value,
         f AS first_purchase, l AS last_purchase, CAST(n_inv AS BIGINT) AS total_invoices,
         CAST(coalesce(hold.h, 0) AS BIGINT) AS actual_purchases_holdout
  FROM days d LEFT JOIN hold ON d.customer_id = hold.customer_id
),
rfm AS (SELECT * FROM rfm_all WHERE T > 0)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


LOAD_UNION_SQL = _with(RAW) + "SELECT * FROM raw"

CANCELLATION_FLAG_SQL = _with(RAW) + """SELECT invoice, stock_code, description, quantity, invoice_date, price,
  customer_id, country, coalesce(starts_with(invoice, 'C'), false) AS is_cancellation FROM raw"""

CLEAN_TRANSACTIONS_SQL = _with(RAW, CLEAN) + "SELECT * FROM clean"

REJECTED_LINES_SQL = _with(RAW, FLAGS) + """SELECT invoice, stock_code, description, quantity, invoice_date, price,
  customer_id, country,
  CASE WHEN f_cancel THEN 'cancelled' WHEN f_qty THEN 'quantity' WHEN f_price THEN 'price' ELSE 'no_customer' END AS reason
FROM flagged WHERE f_cancel OR f_qty OR f_price OR f_cust"""

CLEANING_REPORT_SQL = _with(RAW, FLAGS, """staged AS (
  SELECT customer_id, invoice_date,
    CASE WHEN f_cancel THEN 1 WHEN f_qty THEN 2 WHEN f_price THEN 3 WHEN f_cust THEN 4 ELSE 5 END AS stage
  FROM flagged
)""", """steps AS (
  SELECT * FROM (VALUES (0, 'raw'), (1, 'cancelled'), (2, 'quantity'), (3, 'price'), (4, 'no_customer'), (5, 'clean'))
    AS t(step, name)
)""", """counted AS (
  SELECT s.step, s.name,
    (SELECT count(*) FROM staged WHERE stage >= greatest(s.step, 1)) AS rows_in,
    CASE WHEN s.step BETWEEN 1 AND 4 THEN (SELECT count(*) FROM staged WHERE stage = s.step) ELSE 0 END AS removed,
    (SELECT count(DISTINCT customer_id) FROM staged WHERE stage > least(s.step, 4)) AS customers,
    (SELECT min(invoice_date) FROM staged WHERE stage > least(s.step, 4)) AS lo,
    (SELECT max(invoice_date) FROM staged WHERE stage > least(s.step, 4)) AS hi
  FROM steps s
)""") + f"""SELECT CAST(step AS INTEGER) AS step, name, CAST(rows_in AS BIGINT) AS rows_in, CAST(removed AS BIGINT) AS removed,
  {_rhe('removed * 100', 'rows_in', 1)} AS pct_removed, CAST(rows_in - removed AS BIGINT) AS rows_out,
  CAST(customers AS BIGINT) AS customers, CAST(lo AS DATE) AS first_date, CAST(hi AS DATE) AS last_date
FROM counted"""

QUALITY_COUNTS_SQL = _with(RAW, """c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE coalesce(starts_with(invoice, 'C'), false)) AS cancellations,
    count(*) FILTER (WHERE NOT coalesce(starts_with(invoice, 'C'), false) AND quantity < 0) AS negative_quantity,
    count(*) FILTER (WHERE price <= 0) AS nonpositive_price,
    count(*) FILTER (WHERE customer_id IS NULL) AS missing_customer
  FROM raw
)""") + f"""SELECT CAST(n AS BIGINT) AS rows,
  CAST(cancellations AS BIGINT) AS cancellations, {_rhe('cancellations * 100', 'n', 2)} AS pct_cancellations,
  CAST(negative_quantity AS BIGINT) AS negative_quantity, {_rhe('negative_quantity * 100', 'n', 2)} AS pct_negative_quantity,
  CAST(nonpositive_price AS BIGINT) AS nonpositive_price, {_rhe('nonpositive_price * 100', 'n', 2)} AS pct_nonpositive_price,
  CAST(missing_customer AS BIGINT) AS missing_customer, {_rhe('missing_customer * 100', 'n', 2)} AS pct_missing_customer
FROM c"""

_PROFILE_COLS = [
    ("invoice", "string"), ("stock_code", "string"), ("description", "string"), ("quantity", "int"),
    ("invoice_date", "timestamp_ntz"), ("price", "decimal(12,2)"), ("customer_id", "bigint"), ("country", "string"),
]
MISSING_PROFILE_SQL = _with(RAW) + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, CAST(count({c}) AS BIGINT) AS non_null, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS nulls, {_rhe(f'(count(*) - count({c})) * 100', 'count(*)', 2)} AS pct_null FROM raw"
    for c, t in _PROFILE_COLS
)

_SIZE = """CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
  CAST(count(DISTINCT invoice) AS BIGINT) AS invoices, min(invoice_date) AS first_date, max(invoice_date) AS last_date"""

HEADLINE_STATS_SQL = _with(RAW, CLEAN, WINDOW) + f"""SELECT 'clean' AS scope, {_SIZE} FROM clean
UNION ALL SELECT 'window' AS scope, {_SIZE} FROM win"""

SPLIT_SUMMARY_SQL = _with(RAW, CLEAN, WINDOW) + f"""SELECT 'calibration' AS period, {_SIZE} FROM win WHERE invoice_date < TIMESTAMP '2011-11-01'
UNION ALL SELECT 'holdout' AS period, {_SIZE} FROM win WHERE invoice_date >= TIMESTAMP '2011-11-01'"""

INVOICE_ROLLUP_SQL = _with(RAW, CLEAN, WINDOW) + """SELECT customer_id, invoice, invoice_date,
  CAST(sum(total_price) AS DECIMAL(28,2)) AS invoice_value, CAST(count(*) AS BIGINT) AS lines
FROM win WHERE invoice_date < TIMESTAMP '2011-11-01' AND invoice IS NOT NULL
GROUP BY customer_id, invoice, invoice_date"""

_RFM_COLS = "customer_id, frequency, recency, T, monetary_value, first_purchase, last_purchase, total_invoices"

CALIBRATION_RFM_SQL = _with(RAW, CLEAN, WINDOW, _rfm_ctes()) + f"SELECT {_RFM_COLS}, actual_purchases_holdout FROM rfm"

RFM_DAILY_SQL = _with(RAW, CLEAN, WINDOW, _rfm_ctes(unit=1)) + f"SELECT {_RFM_COLS} FROM rfm"

RFM_HOME_COUNTRY_SQL = _with(
    RAW, CLEAN, WINDOW, "home AS (SELECT * FROM win WHERE country = 'United Kingdom')", _rfm_ctes("home")
) + f"SELECT {_RFM_COLS}, actual_purchases_holdout FROM rfm"

RFM_SUMMARY_SQL = _with(RAW, CLEAN, WINDOW, _rfm_ctes()) + """SELECT
  CAST(count(*) FILTER (WHERE T > 0) AS BIGINT) AS customers,
  avg(frequency) FILTER (WHERE T > 0) AS mean_frequency,
  CAST(max(frequency) FILTER (WHERE T > 0) AS BIGINT) AS max_frequency,
  avg(recency) FILTER (WHERE T > 0) AS mean_recency,
  avg(T) FILTER (WHERE T > 0) AS mean_T,
  avg(monetary_value) FILTER (WHERE T > 0) AS mean_monetary,
  CAST(count(*) FILTER (WHERE T > 0 AND recency > T) AS BIGINT) AS recency_above_T,
  CAST(count(*) FILTER (WHERE T <= 0) AS BIGINT) AS dropped_T
FROM rfm_all"""

REPEAT_CUSTOMERS_SQL = _with(RAW, CLEAN, WINDOW, _rfm_ctes()) + "SELECT * FROM rfm WHERE frequency >= 1"

ZERO_FREQUENCY_SHARE_SQL = _with(RAW, CLEAN, WINDOW, _rfm_ctes()) + """SELECT 'one_time' AS buyer_type,
  CAST(count(*) FILTER (WHERE frequency = 0) AS BIGINT) AS customers,
  count(*) FILTER (WHERE frequency = 0) / count(*) AS share FROM rfm
UNION ALL SELECT 'repeat', CAST(count(*) FILTER (WHERE frequency >= 1) AS BIGINT),
  count(*) FILTER (WHERE frequency >= 1) / count(*) FROM rfm"""

FIT_INPUT = "fit AS (SELECT rfm.customer_id, rfm.frequency AS x, least(rfm.recency, rfm.T) AS t, rfm.T AS T, rfm.monetary_value AS m, rfm.recency > rfm.T AS clamped, rfm.actual_purchases_holdout FROM rfm)"

RFM_FIT_INPUT_SQL = _with(RAW, CLEAN, WINDOW, _rfm_ctes(), FIT_INPUT) + "SELECT * EXCLUDE (actual_purchases_holdout) FROM fit"

FREQ = "freq AS (SELECT customer_id, CAST(count(DISTINCT invoice) AS BIGINT) AS num_invoices FROM clean GROUP BY customer_id)"

CUSTOMER_FREQUENCY_SQL = _with(RAW, CLEAN, FREQ) + "SELECT * FROM freq"

ONE_TIME_SHARE_SQL = _with(RAW, CLEAN, FREQ, """c AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE num_invoices = 1) AS one, count(*) FILTER (WHERE num_invoices >= 2) AS rep FROM freq)""") + f"""
SELECT 'one_time' AS buyer_type, CAST(one AS BIGINT) AS customers, {_rhe('one * 100', 'n', 1)} AS pct FROM c
UNION ALL SELECT 'repeat', CAST(rep AS BIGINT), {_rhe('rep * 100', 'n', 1)} FROM c"""

MONTHLY = """dated AS (SELECT * FROM clean WHERE invoice_date IS NOT NULL),
cal AS (
  SELECT last_day(CAST(m AS DATE)) AS month FROM (
    SELECT unnest(generate_series(date_trunc('month', min(invoice_date)), date_trunc('month', max(invoice_date)), INTERVAL 1 MONTH)) AS m
    FROM dated)
),
per AS (
  SELECT last_day(CAST(invoice_date AS DATE)) AS month, count(DISTINCT invoice) AS n, sum(total_price) AS rev
  FROM dated GROUP BY 1
)"""

MONTHLY_INVOICES_SQL = _with(RAW, CLEAN, MONTHLY) + """SELECT cal.month, CAST(coalesce(n, 0) AS BIGINT) AS num_invoices
FROM cal LEFT JOIN per ON cal.month = per.month"""

MONTHLY_REVENUE_SQL = _with(RAW, CLEAN, MONTHLY) + """SELECT cal.month, CAST(coalesce(rev, 0) AS DECIMAL(28,2)) AS revenue
FROM cal LEFT JOIN per ON cal.month = per.month"""

TOP_COUNTRIES_SQL = _with(RAW, CLEAN) + """SELECT CAST(row_number() OVER (ORDER BY u DESC, country COLLATE "binary" ASC) AS INTEGER) AS rank,
  country, CAST(u AS BIGINT) AS unique_customers
FROM (SELECT country, count(DISTINCT customer_id) AS u FROM clean GROUP BY country)
ORDER BY u DESC, country COLLATE "binary" ASC LIMIT 10"""


def _describe(source: str, col: str, digits: int, integral: bool, extra: str = "") -> str:
    mean = _rhe(f"sum(CAST({col} AS DECIMAL(38,2))) * 100", f"count({col}) * 100", digits)
    return f"""SELECT CAST(count({col}) AS BIGINT) AS count, {mean} AS mean,
  round_even(stddev_samp({col}), {digits}) AS std, round_even(CAST(min({col}) AS DOUBLE), {digits}) AS min,
  round_even(quantile_cont({col}, 0.25), {digits}) AS p25, round_even(quantile_cont({col}, 0.5), {digits}) AS p50,
  round_even(quantile_cont({col}, 0.75), {digits}) AS p75, round_even(CAST(max({col}) AS DOUBLE), {digits}) AS max{extra}
FROM {source}"""


DESCRIBE_FREQUENCY_SQL = _with(RAW, CLEAN, FREQ) + _describe("freq", "num_invoices", 2, True)

GAPS = FREQ + """,
lined AS (
  SELECT c.customer_id, c.invoice_date FROM clean c
  JOIN freq ON c.customer_id = freq.customer_id AND freq.num_invoices >= 2
  WHERE c.invoice_date IS NOT NULL
),
gaps AS (
  SELECT customer_id, """ + _days("lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date)", "invoice_date") + """ AS gap_days
  FROM lined
  QUALIFY lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) IS NOT NULL
)"""

GAPS_LINE_LEVEL_SQL = _with(RAW, CLEAN, GAPS) + "SELECT customer_id, gap_days FROM gaps"

GAPS_INVOICE_LEVEL_SQL = _with(RAW, CLEAN, FREQ, """pairs AS (
  SELECT DISTINCT c.customer_id, c.invoice, c.invoice_date FROM clean c
  JOIN freq ON c.customer_id = freq.customer_id AND freq.num_invoices >= 2
  WHERE c.invoice_date IS NOT NULL AND c.invoice IS NOT NULL
)""") + """SELECT customer_id, """ + _days("prev", "invoice_date") + """ AS gap_days FROM (
  SELECT customer_id, invoice_date, lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS prev FROM pairs
) WHERE prev IS NOT NULL"""

DESCRIBE_GAPS_SQL = _with(RAW, CLEAN, GAPS) + _describe("gaps", "gap_days", 2, True)

DESCRIBE_RFM_SQL = _with(RAW, CLEAN, WINDOW, _rfm_ctes()) + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, * FROM ({_describe('rfm', c, 3, c in ('frequency', 'total_invoices'))})"
    for c in ("frequency", "recency", "T", "monetary_value", "total_invoices")
)

DESCRIBE_HOLDOUT_SQL = _with(RAW, CLEAN, WINDOW, _rfm_ctes()) + _describe(
    "rfm", "actual_purchases_holdout", 2, True,
    ",\n  count(*) FILTER (WHERE actual_purchases_holdout = 0) / count(*) AS zero_share",
)

REPEAT_CUSTOMER_ROWS_SQL = _with(RAW, CLEAN, FREQ) + """SELECT c.* FROM clean c
JOIN freq ON c.customer_id = freq.customer_id WHERE freq.num_invoices >= 2"""


def _histogram(source: str, col: str, bins: int, cap: float | None) -> str:
    v = f"least(CAST({col} AS DOUBLE), {float(cap)})" if cap is not None else f"CAST({col} AS DOUBLE)"
    return f"""vals AS (SELECT {v} AS v FROM {source} WHERE {col} IS NOT NULL),
b0 AS (SELECT min(v) AS lo, max(v) AS hi FROM vals),
b AS (SELECT CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo, CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM b0),
binned AS (SELECT CAST(least(floor((v - lo) * {float(bins)} / (hi - lo)), {bins - 1}) AS INTEGER) AS bin FROM vals, b),
counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin),
edges AS (SELECT CAST(range AS INTEGER) AS bin FROM range({bins}))
SELECT edges.bin, lo + edges.bin * (hi - lo) / {float(bins)} AS lower, lo + (edges.bin + 1) * (hi - lo) / {float(bins)} AS upper,
  CAST(coalesce(n, 0) AS BIGINT) AS count
FROM edges CROSS JOIN b LEFT JOIN counts ON edges.bin = counts.bin"""


HIST_INVOICES_CAPPED_SQL = _with(RAW, CLEAN, FREQ, _histogram("freq", "num_invoices", 40, 50))
HIST_INVOICES_UNCAPPED_SQL = _with(RAW, CLEAN, FREQ, _histogram("freq", "num_invoices", 80, None))
HIST_GAPS_SQL = _with(RAW, CLEAN, GAPS, _histogram("gaps", "gap_days", 60, 180))
HIST_RFM_FREQUENCY_SQL = _with(RAW, CLEAN, WINDOW, _rfm_ctes(), _histogram("rfm", "frequency", 30, 30))
HIST_RECENCY_SQL = _with(RAW, CLEAN, WINDOW, _rfm_ctes(), _histogram("rfm", "recency", 40, None))
HIST_MONETARY_SQL = _with(RAW, CLEAN, WINDOW, _rfm_ctes(), _histogram("rfm", "monetary_value", 40, 2000))

# Model queries.  The parameter tables hold one row; each parameter is read
# as a scalar subquery.
_BG = {k: f"(SELECT {k} FROM bgnbd_params)" for k in ("r", "alpha", "a", "b")}
_GG = {k: f"(SELECT {k} FROM gamma_gamma_params)" for k in ("p", "q", "v")}
# DuckDB matches identifiers case-insensitively, so recency t and age T are
# named tx and age here.
FIT_MODEL = "fit AS (SELECT customer_id, frequency AS x, least(recency, T) AS tx, T AS age, monetary_value AS m FROM rfm)"
_FIT = _with(RAW, CLEAN, WINDOW, _rfm_ctes(), FIT_MODEL)

P_ALIVE_EXPR = (
    "CASE WHEN x = 0 THEN 1.0 ELSE 1.0 / (1.0 + {a} / ({b} + x - 1) * "
    "power(({alpha} + age) / ({alpha} + tx), {r} + x)) END"
).format(**_BG)

P_ALIVE_SQL = _FIT + f"SELECT customer_id, {P_ALIVE_EXPR} AS p_alive FROM fit"

PSEUDO_LABEL_SQL = _FIT + f"""SELECT customer_id, p, CAST(CASE WHEN p < 0.5 THEN 1 ELSE 0 END AS INTEGER) AS label
FROM (SELECT customer_id, {P_ALIVE_EXPR} AS p FROM fit) s"""

INACTIVITY_LABEL_SQL = _with(RAW, CLEAN, WINDOW, _rfm_ctes()) + f"""SELECT customer_id,
  {_days('last_purchase', "TIMESTAMP '2011-10-31 00:00:00'")} AS days_silent,
  {_days('last_purchase', "TIMESTAMP '2011-10-31 00:00:00'")} > 90 AS churned
FROM rfm"""

BGNBD_LOG_LIKELIHOOD_SQL = _FIT + """SELECT CAST(count(*) AS BIGINT) AS customers, sum(
  lgamma({r} + x) - lgamma({r}) + {r} * ln({alpha}) + lgamma({a} + {b}) + lgamma({b} + x)
  - lgamma({b}) - lgamma({a} + {b} + x)
  + ln(power({alpha} + age, -({r} + x))
       + CASE WHEN x > 0 THEN {a} / ({b} + x - 1) * power({alpha} + tx, -({r} + x)) ELSE 0 END)
) AS log_likelihood FROM fit""".format(**_BG)

GAMMA_GAMMA_LOG_LIKELIHOOD_SQL = _FIT + """SELECT CAST(count(*) AS BIGINT) AS customers, sum(
  lgamma({p} * x + {q}) - lgamma({p} * x) - lgamma({q}) + {q} * ln({v}) + ({p} * x - 1) * ln(m)
  + {p} * x * ln(x) - ({p} * x + {q}) * ln(x * m + {v})
) AS log_likelihood FROM fit WHERE x >= 1 AND m > 0""".format(**_GG)

EXPECTED_SPEND_SQL = _FIT + """SELECT customer_id,
  CASE WHEN x >= 1 THEN {p} * ({v} + x * m) / ({p} * x + {q} - 1) ELSE {p} * {v} / ({q} - 1) END AS expected_spend
FROM fit""".format(**_GG)

INDEPENDENCE_CHECK_SQL = _with(RAW, CLEAN, WINDOW, _rfm_ctes()) + """SELECT CAST(count(*) AS BIGINT) AS customers,
  corr(CAST(frequency AS DOUBLE), monetary_value) AS correlation
FROM rfm WHERE frequency >= 1"""

AT_RISK_TOP_DECILE_SQL = _FIT + f"""SELECT rank, customer_id, p_alive FROM (
  SELECT CAST(row_number() OVER (ORDER BY p_alive ASC, customer_id ASC) AS BIGINT) AS rank, customer_id, p_alive,
         count(*) OVER () AS n
  FROM (SELECT customer_id, {P_ALIVE_EXPR} AS p_alive FROM fit) s
) WHERE rank <= ceil(n / 10.0)"""

# Streaming and incremental RFM end in the batch calibration RFM without the
# holdout count.
RFM_STATE_SQL = _with(RAW, CLEAN, WINDOW, _rfm_ctes()) + f"SELECT {_RFM_COLS} FROM rfm"

MONTHLY_REVENUE_STREAMING_SQL = _with(RAW, CLEAN, MONTHLY) + """SELECT cal.month, CAST(coalesce(n, 0) AS BIGINT) AS num_invoices,
  CAST(coalesce(rev, 0) AS DECIMAL(28,2)) AS revenue
FROM cal LEFT JOIN per ON cal.month = per.month"""

# Single cleaning steps over the raw lines, and the window split.
_LINE_COLS = "invoice, stock_code, description, quantity, invoice_date, price, customer_id, country"
STANDARDIZE_SQL = _with(RAW) + f"SELECT {_LINE_COLS} FROM raw"
REMOVE_CANCELLATIONS_SQL = _with(RAW) + f"SELECT {_LINE_COLS} FROM raw WHERE NOT coalesce(starts_with(invoice, 'C'), false)"
REMOVE_INVALID_QUANTITIES_SQL = _with(RAW) + f"SELECT {_LINE_COLS} FROM raw WHERE quantity > 0"
REMOVE_INVALID_PRICES_SQL = _with(RAW) + f"SELECT {_LINE_COLS} FROM raw WHERE price > 0"
REMOVE_MISSING_CUSTOMERS_SQL = _with(RAW) + f"SELECT {_LINE_COLS} FROM raw WHERE customer_id IS NOT NULL"
ADD_TOTAL_PRICE_SQL = _with(RAW) + f"""SELECT {_LINE_COLS},
  CAST(CAST(quantity AS DECIMAL(18,0)) * price AS DECIMAL(18,2)) AS total_price FROM raw"""
OBSERVATION_WINDOW_SQL = _with(RAW, CLEAN, WINDOW) + "SELECT * FROM win"
CALIBRATION_HOLDOUT_SPLIT_SQL = _with(RAW, CLEAN, WINDOW) + """SELECT *,
  CASE WHEN invoice_date < TIMESTAMP '2011-11-01' THEN 'calibration' ELSE 'holdout' END AS period
FROM win WHERE invoice_date IS NOT NULL"""
HOLDOUT_ACTUALS_SQL = _with(RAW, CLEAN, WINDOW) + """SELECT customer_id,
  CAST(count(DISTINCT invoice) AS BIGINT) AS actual_purchases_holdout
FROM win WHERE invoice_date >= TIMESTAMP '2011-11-01' AND invoice IS NOT NULL GROUP BY customer_id"""

# Monthly snapshots by brute force: the RFM rules re-applied at every month
# end A to the rows dated before A + 1 day, with E = A.
HEALTH_SNAPSHOTS_SQL = _with(RAW, CLEAN, WINDOW, f"""month_ends AS (
  SELECT last_day(CAST(m AS DATE)) AS a
  FROM (SELECT unnest(generate_series(DATE '2010-01-01', DATE '2011-10-01', INTERVAL 1 MONTH)) AS m)
),
roll AS (
  SELECT customer_id, invoice, invoice_date FROM win
  WHERE invoice_date < TIMESTAMP '2011-11-01' AND invoice IS NOT NULL
  GROUP BY customer_id, invoice, invoice_date
),
per AS (
  SELECT month_ends.a, customer_id, min(invoice_date) AS f, max(invoice_date) AS l, count(DISTINCT invoice) AS n
  FROM roll JOIN month_ends ON roll.invoice_date < CAST(month_ends.a AS TIMESTAMP) + INTERVAL 1 DAY
  GROUP BY month_ends.a, customer_id
),
days AS (
  SELECT *, {_days('f', 'l')} AS rd, {_days('f', 'CAST(a AS TIMESTAMP)')} AS td FROM per
),
snap AS (
  SELECT customer_id, CAST(a AS TIMESTAMP) AS as_of, CAST(n - 1 AS BIGINT) AS x,
         least({_rhe('rd', '7', 2)}, {_rhe('td', '7', 2)}) AS tx, {_rhe('td', '7', 2)} AS age
  FROM days WHERE td > 0
),
scored AS (
  SELECT *, {P_ALIVE_EXPR} AS p_alive FROM snap
)""") + """SELECT s.customer_id, s.as_of, s.x, s.tx, s.age, s.p_alive, s.p_alive - prev.p_alive AS p_alive_change
FROM scored s LEFT JOIN scored prev
  ON prev.customer_id = s.customer_id
 AND prev.as_of = CAST(last_day(CAST(s.as_of AS DATE) - INTERVAL 1 MONTH) AS TIMESTAMP)"""

# AUC as the Mann-Whitney rank sum with mid-ranks for ties.
COMPARE_APPROACHES_SQL = _with(RAW, CLEAN, WINDOW, _rfm_ctes(), FIT_MODEL.replace(
    "monetary_value AS m FROM rfm", "monetary_value AS m, actual_purchases_holdout AS h, last_purchase FROM rfm"
), f"""scores AS (
  SELECT 'inactivity' AS approach, CASE WHEN h = 0 THEN 1 ELSE 0 END AS truth,
         CASE WHEN {_days('last_purchase', "TIMESTAMP '2011-10-31 00:00:00'")} > 90 THEN 1.0 ELSE 0.0 END AS score
  FROM fit
  UNION ALL
  SELECT 'p_alive', CASE WHEN h = 0 THEN 1 ELSE 0 END, 1.0 - ({P_ALIVE_EXPR}) FROM fit
),
ranked AS (
  SELECT approach, truth,
         rank() OVER (PARTITION BY approach ORDER BY score)
           + (count(*) OVER (PARTITION BY approach, score) - 1) / 2.0 AS rk
  FROM scores
),
sums AS (
  SELECT approach, count(*) AS n, sum(truth) AS n1, sum(CASE WHEN truth = 1 THEN rk ELSE 0 END) AS r1
  FROM ranked GROUP BY approach
)""") + """SELECT approach, CAST(n AS BIGINT) AS customers, n1 / n AS base_rate,
  CASE WHEN n1 = 0 OR n1 = n THEN NULL ELSE (r1 - n1 * (n1 + 1) / 2.0) / (n1 * (n - n1)) END AS auc
FROM sums"""

_SAME_LINE = f"row_number() OVER (PARTITION BY {_LINE_COLS}) AS copy"
MERGE_OVERLAPPING_SHEETS_SQL = f"""SELECT {_LINE_COLS} FROM (
  SELECT {_LINE_COLS}, {_SAME_LINE} FROM lines_2009_2010
  UNION
  SELECT {_LINE_COLS}, {_SAME_LINE} FROM lines_2010_2011
)"""

COHORT_RETENTION_SQL = _with(RAW, CLEAN, MONTHLY, """active AS (
  SELECT customer_id, last_day(invoice_date) AS month, sum(total_price) AS spent FROM dated GROUP BY ALL
),
firsts AS (SELECT customer_id, min(month) AS cohort FROM active GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS customers FROM firsts GROUP BY cohort),
cells AS (
  SELECT cohort, month, count(*) AS active, sum(spent) AS revenue FROM active JOIN firsts USING (customer_id) GROUP BY ALL
)""") + """SELECT s.cohort, cal.month, CAST(s.customers AS BIGINT) AS customers, CAST(coalesce(c.active, 0) AS BIGINT) AS active,
  coalesce(c.active, 0) / s.customers AS retention, CAST(coalesce(c.revenue, 0) AS DECIMAL(28,2)) AS revenue
FROM sizes s JOIN cal ON cal.month >= s.cohort LEFT JOIN cells c ON c.cohort = s.cohort AND c.month = cal.month"""

REPEAT_PURCHASE_SPEND_SQL = _with(RAW, CLEAN, WINDOW, _rfm_ctes(), f"""first_invoices AS (
  SELECT roll.customer_id, min(invoice COLLATE "binary") AS invoice
  FROM roll JOIN rfm ON roll.customer_id = rfm.customer_id AND roll.invoice_date = rfm.first_purchase GROUP BY roll.customer_id
),
others AS (
  SELECT roll.customer_id, {_rhe("CAST(sum(v) * 100 AS HUGEINT)", "count(*) * 100", 2)} AS m
  FROM roll JOIN first_invoices f ON roll.customer_id = f.customer_id AND roll.invoice <> f.invoice GROUP BY roll.customer_id
)""") + """SELECT rfm.customer_id, frequency, m AS repeat_monetary_value,
  CASE WHEN frequency >= 1 THEN {p} * ({v} + frequency * m) / ({p} * frequency + {q} - 1) ELSE {p} * {v} / ({q} - 1) END AS expected_spend
FROM rfm LEFT JOIN others ON rfm.customer_id = others.customer_id""".format(**_GG)

CHURN_LABEL_ERRORS_SQL = _with(RAW, CLEAN, WINDOW, _rfm_ctes(), FIT_MODEL.replace(
    "monetary_value AS m FROM rfm", "actual_purchases_holdout > 0 AS bought, last_purchase FROM rfm"
), f"""calls AS (
  SELECT 'inactivity' AS approach, x, bought, {_days('last_purchase', "TIMESTAMP '2011-10-31 00:00:00'")} > 90 AS churned FROM fit
  UNION ALL
  SELECT 'p_alive', x, bought, {P_ALIVE_EXPR} < 0.5 FROM fit
)""") + """SELECT approach, CASE WHEN x >= 7 THEN '7+' ELSE CAST(x AS VARCHAR) END AS bucket, CAST(count(*) AS BIGINT) AS customers,
  CAST(count(*) FILTER (WHERE churned AND bought) AS BIGINT) AS false_alarms, CAST(count(*) FILTER (WHERE NOT churned AND NOT bought) AS BIGINT) AS missed,
  count(*) FILTER (WHERE churned AND bought) / nullif(count(*) FILTER (WHERE bought), 0) AS false_alarm_rate,
  count(*) FILTER (WHERE NOT churned AND NOT bought) / nullif(count(*) FILTER (WHERE NOT bought), 0) AS miss_rate
FROM calls GROUP BY 1, 2"""

CUSTOMER_FEATURES_SQL = _with(RAW, CLEAN, WINDOW, _rfm_ctes(), "cal AS (SELECT * FROM win WHERE invoice_date < TIMESTAMP '2011-11-01 00:00:00')", f"""baskets AS (
  SELECT customer_id, count(DISTINCT stock_code) AS n_products, sum(quantity) AS units FROM cal GROUP BY customer_id
),
widths AS (
  SELECT customer_id, avg(k) AS products_per_invoice
  FROM (SELECT customer_id, invoice, count(DISTINCT stock_code) AS k FROM cal WHERE invoice IS NOT NULL GROUP BY ALL) GROUP BY customer_id
),
trends AS (
  SELECT roll.customer_id, regr_slope(CAST(v AS DOUBLE), (epoch_us(invoice_date) - epoch_us(first_purchase)) / 604800000000.0) AS spend_trend
  FROM roll JOIN rfm ON roll.customer_id = rfm.customer_id GROUP BY roll.customer_id HAVING count(DISTINCT invoice_date) > 1
),
times AS (SELECT DISTINCT customer_id, invoice_date FROM roll),
steps AS (
  SELECT customer_id, {_days("lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date)", "invoice_date")} AS gap FROM times
),
gap_stats AS (
  SELECT customer_id, avg(gap) AS gap_mean, stddev_samp(gap) AS gap_std FROM steps WHERE gap IS NOT NULL
  GROUP BY customer_id HAVING count(*) > 1 AND avg(gap) > 0
)""") + """SELECT rfm.customer_id, frequency AS x, least(recency, T) AS recency_weeks, monetary_value AS m, CAST(n_products AS BIGINT) AS n_products,
  units / total_invoices AS units_per_invoice, products_per_invoice, spend_trend, gap_mean AS gap_mean_days, gap_std / gap_mean AS gap_cv,
  T AS tenure_weeks, T - least(recency, T) AS weeks_silent
FROM rfm LEFT JOIN baskets USING (customer_id) LEFT JOIN widths USING (customer_id) LEFT JOIN trends USING (customer_id)
LEFT JOIN gap_stats USING (customer_id)"""
