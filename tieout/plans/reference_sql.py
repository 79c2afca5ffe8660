"""Reference SQL for the reconciliation outputs, used to test the Spark jobs.

Each constant is one complete statement for DuckDB over the five input tables
registered as views (``network_txns``, ``ledger_postings``, ``feed_files``,
``bank_bins``, ``program_aliases``). The statements restate the rules in a
different shape from the Spark code: windows where the jobs aggregate and join back,
and full outer joins where the jobs use inner plus anti joins. A disagreement
between the two therefore points at a misread rule rather than a shared mistake.

The drawdown and control totals are stated for the bank in :data:`BANK`.
"""

from __future__ import annotations

BANK = "Elmsbury Trust"

NETWORK_SOURCE = [
    "bin", "lastFour", "program", "amount", "fee", "impact", "stan", "locDateTime", "caName",
    "swDateTime", "posEntryMode", "acquirerCurrencyCode", "transactionType", "mid", "terminalId",
    "exceptionCode", "rejectCode", "feeImpact", "cardBank", "networkTerminalNumber",
    "sequenceNumber", "validation", "acquirerCurrencyAmount", "conversionRate", "issuerNetworkId",
    "acquirerNetworkId", "caStreet", "caCity", "caState", "caCountry",
]
LEDGER_SOURCE = [
    "bank", "settlementdate", "batchnumber", "program", "tranlog_id", "last_four", "merchant",
    "stan", "localtransactiondate", "purchases", "refunds", "total", "pin_network",
    "bin_description", "tranlogdate", "reversal", "reversalid", "networkreferenceid",
    "retrievalreferencenumber", "pin_debi_assoc_fees", "interchange",
]
N_COLS = ["file_name", "line_no", "business_date", "bin", "program", "last_four", "stan", "local_time",
          "merchant", "impact", "amount", "fee", "signed_total", "is_duplicate"]
L_COLS = ["file_name", "line_no", "business_date", "bank", "program", "last_four", "stan", "local_time",
          "merchant", "posting_id", "amount", "ledger_total", "signed_total", "settlementdate",
          "is_duplicate"]


def money(x: str) -> str:
    """SQL for the money-text rule (white space and digit commas removed, <= 3 decimals)."""
    t = f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
    for _ in range(2):
        t = f"regexp_replace({t}, '([0-9]),([0-9])', '\\1\\2', 'g')"
    return (f"(CASE WHEN regexp_full_match({t}, '-?[0-9]+(\\.[0-9]{{1,3}})?') "
            f"THEN TRY_CAST({t} AS DECIMAL(18,3)) END)")


def settlement(x: str) -> str:
    """SQL reading a settlement date text of mixed formats."""
    t = f"replace({x}, '-', '/')"

    def part(pattern: str, i: int) -> str:
        return f"regexp_extract({t}, '{pattern}', {i})"

    def ymd(y: str, mth: str, d: str) -> str:
        text = f"concat({y}, '-', lpad({mth}, 2, '0'), '-', lpad({d}, 2, '0'))"
        return f"TRY_CAST(try_strptime({text}, '%Y-%m-%d') AS DATE)"

    a = "^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$"
    b = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
    c = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$"
    two_digit_year = "concat('20', " + part(c, 3) + ")"
    return (
        f"(CASE WHEN regexp_matches({t}, '{a}') THEN {ymd(part(a, 1), part(a, 2), part(a, 3))} "
        f"WHEN regexp_matches({t}, '{b}') THEN {ymd(part(b, 3), part(b, 1), part(b, 2))} "
        f"WHEN regexp_matches({t}, '{c}') THEN {ymd(two_digit_year, part(c, 1), part(c, 2))} END)"
    )


def _alias_ctes(name: str, applies_to: str, programs: str) -> str:
    return f"""
{name}_rules AS (
  SELECT row_number() OVER (ORDER BY rule_id) AS k, match_kind, from_value, to_value
  FROM program_aliases WHERE applies_to = '{applies_to}'),
{name}_steps(program, renamed, k) AS (
  SELECT program, program, 0 FROM (SELECT DISTINCT program FROM {programs})
  UNION ALL
  SELECT s.program,
         CASE WHEN r.match_kind = 'substring' THEN replace(s.renamed, r.from_value, r.to_value)
              WHEN s.renamed = r.from_value THEN r.to_value ELSE s.renamed END,
         r.k
  FROM {name}_steps s JOIN {name}_rules r ON r.k = s.k + 1),
{name} AS (SELECT program, arg_max(renamed, k) AS renamed FROM {name}_steps GROUP BY program)"""


def _ns(a: str, b: str) -> str:
    return f"{a} IS NOT DISTINCT FROM {b}"


_NET_SRC = ", ".join(f'"{c}"' for c in NETWORK_SOURCE)
_LED_SRC = ", ".join(f'"{c}"' for c in LEDGER_SOURCE)


def _prefixed(alias: str, prefix: str, cols: list[str]) -> str:
    return ", ".join(f"{alias}.{c} AS {prefix}{c}" for c in cols)


_PAIR_COLS = (f"{_prefixed('n', 'n_', N_COLS)}, {_prefixed('l', 'l_', L_COLS)}")

# Business date in the name of a file of each feed.
NETWORK_DATE = "CAST(strptime(regexp_extract(t.file_name, '([0-9]{8})', 1), '%Y%m%d') AS DATE)"
LEDGER_DATE = "CAST(strptime(regexp_extract(t.file_name, '([0-9]{4}_[0-9]{2}_[0-9]{2})', 1), '%Y_%m_%d') AS DATE)"

PRELUDE = f"""WITH RECURSIVE
net_latest AS (SELECT file_name, max(loaded_at) AS loaded_at FROM network_txns GROUP BY file_name),
cur_net AS (
  SELECT DISTINCT {NETWORK_DATE} AS business_date, t.file_name, t.line_no, t.loaded_at, {', '.join('t.' + chr(34) + c + chr(34) for c in NETWORK_SOURCE)}
  FROM network_txns t JOIN net_latest USING (file_name, loaded_at)),
led_latest AS (SELECT file_name, max(loaded_at) AS loaded_at FROM ledger_postings GROUP BY file_name),
cur_led AS (
  SELECT DISTINCT {LEDGER_DATE} AS business_date, t.file_name, t.line_no, t.loaded_at, {', '.join('t.' + chr(34) + c + chr(34) for c in LEDGER_SOURCE)}
  FROM ledger_postings t JOIN led_latest USING (file_name, loaded_at)),
{_alias_ctes('match_alias', 'matching', 'cur_net')},
{_alias_ctes('dd_alias', 'drawdown', 'cur_net')},
net_t AS (
  SELECT c.*, {money('c.amount')} AS p_amount, {money('c.fee')} AS p_fee, a.renamed AS program_m,
         d.renamed AS program_d
  FROM cur_net c
  LEFT JOIN match_alias a ON {_ns('c.program', 'a.program')}
  LEFT JOIN dd_alias d ON {_ns('c.program', 'd.program')}),
net_o AS (
  SELECT *, p_amount + coalesce(p_fee, 0) AS val,
    CASE WHEN impact = 'None' THEN 'no_impact'
         WHEN p_amount IS NULL OR (fee IS NOT NULL AND p_fee IS NULL) THEN 'bad_amount'
         WHEN impact NOT IN ('Debit', 'Credit') THEN 'unknown_impact'
         WHEN program IS NULL OR stan IS NULL OR locDateTime IS NULL THEN 'null_key'
         WHEN p_amount + coalesce(p_fee, 0) = 0 THEN 'zero_total'
         ELSE 'kept' END AS outcome,
    CAST(round_even(CASE WHEN fee IS NOT NULL AND p_fee IS NULL THEN NULL
                         WHEN impact = 'Debit' THEN p_amount + coalesce(p_fee, 0)
                         WHEN impact = 'Credit' THEN -(p_amount + coalesce(p_fee, 0)) END, 2)
         AS DECIMAL(18,2)) AS signed_total
  FROM net_t),
nn AS (
  SELECT file_name, line_no, business_date, bin, program_m AS program, lastFour AS last_four, stan,
         right(locDateTime, 8) AS local_time, caName AS merchant, impact, p_amount AS amount,
         p_fee AS fee, signed_total
  FROM net_o WHERE outcome = 'kept'),
led_t AS (
  SELECT c.*, {money('c.total')} AS p_total, {money('c.purchases')} AS p_pur,
         {money('c.refunds')} AS p_ref, {money('c.batchnumber')} AS p_batch
  FROM cur_led c),
led_o AS (
  SELECT *,
    CASE WHEN total IS NULL OR p_total = 0 THEN 'null_or_zero_total'
         WHEN batchnumber IS NOT NULL AND NOT coalesce(p_batch = 0, false) THEN 'batched'
         WHEN (total IS NOT NULL AND p_total IS NULL) OR (purchases IS NOT NULL AND p_pur IS NULL)
              OR (refunds IS NOT NULL AND p_ref IS NULL) THEN 'bad_amount'
         WHEN program IS NULL OR stan IS NULL OR localtransactiondate IS NULL THEN 'null_key'
         ELSE 'kept' END AS outcome,
    CAST(round_even(-p_total, 2) AS DECIMAL(18,2)) AS signed_total
  FROM led_t),
nl AS (
  SELECT file_name, line_no, business_date, bank, program, last_four, right(stan, 6) AS stan,
         right(localtransactiondate, 8) AS local_time, merchant, tranlog_id AS posting_id,
         CAST(abs(p_pur + p_ref) AS DECIMAL(18,3)) AS amount, p_total AS ledger_total, signed_total,
         settlementdate
  FROM led_o WHERE outcome = 'kept'),
ex_sides AS (
  SELECT 'network' AS side, file_name, line_no, business_date, program, last_four, stan, local_time,
         signed_total, signed_total AS v FROM nn
  UNION ALL
  SELECT 'ledger', file_name, line_no, business_date, program, last_four, stan, local_time,
         signed_total, -signed_total FROM nl),
ex AS (
  SELECT * EXCLUDE (v, k_net) FROM (
    SELECT *, sum(v) OVER (PARTITION BY business_date, program, last_four, stan, local_time, signed_total)
           AS k_net FROM ex_sides) WHERE k_net <> 0),
fl AS (
  SELECT *, row_number() OVER (PARTITION BY side, business_date, program, last_four, stan
                               ORDER BY file_name, line_no) > 1 AS is_duplicate
  FROM ex),
rx AS (
  SELECT * EXCLUDE (r_net) FROM (
    SELECT *, sum(CASE side WHEN 'network' THEN signed_total ELSE -signed_total END)
              OVER (PARTITION BY business_date, program, last_four, stan) AS r_net FROM fl)
  WHERE r_net <> 0),
rx_n AS (SELECT n.*, f.is_duplicate FROM nn n JOIN rx f ON f.side = 'network'
         AND f.business_date = n.business_date
         AND f.file_name = n.file_name AND f.line_no = n.line_no),
rx_l_all AS (SELECT l.*, f.is_duplicate FROM nl l JOIN rx f ON f.side = 'ledger'
             AND f.business_date = l.business_date
         AND f.file_name = l.file_name AND f.line_no = l.line_no),
rv_l AS (
  SELECT * EXCLUDE (g) FROM (
    SELECT *, sum(signed_total) OVER (PARTITION BY business_date, program, last_four, stan, local_time)
           AS g FROM rx_l_all) WHERE g <> 0),
pairs AS (
  SELECT CASE WHEN l.file_name IS NULL THEN 'network_only'
              WHEN n.file_name IS NULL THEN 'ledger_only'
              WHEN n.signed_total <> l.signed_total THEN 'totals_differ'
              ELSE 'totals_equal' END AS status,
         coalesce(n.business_date, l.business_date) AS business_date,
         coalesce(n.last_four, l.last_four) AS last_four,
         coalesce(n.amount, l.amount) AS amount,
         coalesce(n.local_time, l.local_time) AS local_time,
         {_PAIR_COLS}
  FROM rx_n n FULL OUTER JOIN rv_l l
    ON n.business_date = l.business_date AND {_ns('n.last_four', 'l.last_four')}
   AND n.amount = l.amount AND n.local_time = l.local_time),
eq AS (SELECT * FROM pairs WHERE status = 'totals_equal'),
rm_n AS (SELECT {', '.join('n_' + c for c in N_COLS)} FROM eq),
rm_l AS (
  SELECT {', '.join('l_' + c for c in L_COLS)} FROM (
    SELECT *, row_number() OVER (
      PARTITION BY l_business_date, l_posting_id,
                   CASE WHEN l_posting_id IS NULL THEN l_file_name END,
                   CASE WHEN l_posting_id IS NULL THEN l_line_no END
      ORDER BY n_file_name DESC, n_line_no DESC, l_file_name DESC, l_line_no DESC) AS rn
    FROM eq) WHERE rn = 1),
rm AS (
  SELECT coalesce(n_business_date, l_business_date) AS business_date,
         coalesce(n_last_four, l_last_four) AS last_four,
         coalesce(n_amount, l_amount) AS amount,
         coalesce(n_local_time, l_local_time) AS local_time, *
  FROM rm_n FULL OUTER JOIN rm_l
    ON n_business_date = l_business_date AND {_ns('n_last_four', 'l_last_four')}
   AND n_amount = l_amount AND n_local_time = l_local_time AND n_merchant = l_merchant
  WHERE coalesce(n_signed_total, 0) - coalesce(l_signed_total, 0) <> 0),
ftp AS (
  SELECT n_business_date AS business_date, n_file_name AS file_name, n_line_no AS line_no, n_bin AS bin,
         n_program AS program, n_last_four AS last_four, n_stan AS stan, n_local_time AS local_time,
         n_merchant AS merchant, n_amount AS amount, n_fee AS fee, n_signed_total AS network_total
  FROM rm WHERE n_file_name IS NOT NULL
  UNION ALL
  SELECT n_business_date, n_file_name, n_line_no, n_bin, n_program, n_last_four, n_stan, n_local_time,
         n_merchant, n_amount, n_fee, n_signed_total
  FROM pairs WHERE status = 'network_only'),
ovp_src AS (
  SELECT {', '.join('l_' + c for c in L_COLS)} FROM rm WHERE l_file_name IS NOT NULL
  UNION ALL
  SELECT {', '.join('l_' + c for c in L_COLS)} FROM pairs WHERE status = 'ledger_only'
  UNION ALL
  SELECT {', '.join('l_' + c for c in L_COLS)} FROM eq WHERE l_is_duplicate),
ovp AS (
  SELECT l_business_date AS business_date, l_file_name AS file_name, l_line_no AS line_no, l_bank AS bank,
         l_program AS program, l_posting_id AS posting_id, l_last_four AS last_four, l_stan AS stan,
         l_local_time AS local_time, l_merchant AS merchant, l_amount AS amount,
         CAST(-l_signed_total AS DECIMAL(18,2)) AS ledger_total,
         strftime({settlement('l_settlementdate')}, '%-m/%-d/%y') AS settlement_date
  FROM ovp_src),
fees AS (
  SELECT business_date, n_file_name AS network_file_name, n_line_no AS network_line_no,
         l_file_name AS ledger_file_name, l_line_no AS ledger_line_no, n_program AS program,
         l_program AS ledger_program, last_four, n_stan AS stan, l_stan AS ledger_stan, local_time,
         amount, n_merchant AS merchant, l_merchant AS ledger_merchant, n_signed_total AS network_total,
         CAST(-l_signed_total AS DECIMAL(18,2)) AS ledger_total,
         strftime({settlement('l_settlementdate')}, '%-m/%-d/%y') AS settlement_date
  FROM pairs WHERE status = 'totals_differ'),
dd_n AS (
  SELECT business_date, program_d AS program,
         CASE impact WHEN 'Debit' THEN val WHEN 'Credit' THEN -val WHEN 'None' THEN 0 END AS t
  FROM net_o
  WHERE p_amount IS NOT NULL AND NOT (fee IS NOT NULL AND p_fee IS NULL) AND program_d IS NOT NULL
    AND bin IN (SELECT bin FROM bank_bins WHERE bank = '{BANK}')),
dd_l AS (
  SELECT business_date, program, p_total AS t FROM led_t
  WHERE p_total IS NOT NULL AND p_total <> 0 AND (batchnumber IS NULL OR coalesce(p_batch = 0, false))
    AND bank = '{BANK}' AND program IS NOT NULL),
dd AS (
  SELECT coalesce(a.business_date, b.business_date) AS business_date,
         coalesce(a.program, b.program) AS program,
         CAST(coalesce(round_even(a.s, 2), 0) AS DECIMAL(38,2)) AS network_total,
         CAST(coalesce(round_even(b.s, 2), 0) AS DECIMAL(38,2)) AS ledger_total
  FROM (SELECT business_date, program, sum(t) AS s FROM dd_n WHERE t IS NOT NULL AND t <> 0
        GROUP BY ALL) a
  FULL OUTER JOIN (SELECT business_date, program, sum(t) AS s FROM dd_l GROUP BY ALL) b
    ON a.business_date = b.business_date AND a.program = b.program),
dates AS (SELECT business_date FROM cur_net UNION SELECT business_date FROM cur_led)
"""

CURRENT_NETWORK_FEED = PRELUDE + "SELECT * FROM cur_net"
CURRENT_LEDGER_FEED = PRELUDE + "SELECT * FROM cur_led"

NORMALIZED_NETWORK = PRELUDE + "SELECT * FROM nn"
NORMALIZED_LEDGER = PRELUDE + "SELECT * FROM nl"

REJECTED_ROWS = PRELUDE + """
SELECT 'network' AS side, file_name, line_no, business_date, outcome AS reason, program_m AS program,
       lastFour AS last_four, stan, right(locDateTime, 8) AS local_time, signed_total
FROM net_o WHERE outcome IN ('bad_amount', 'unknown_impact', 'null_key')
UNION ALL
SELECT 'ledger', file_name, line_no, business_date, outcome, program, last_four, right(stan, 6),
       right(localtransactiondate, 8), signed_total
FROM led_o WHERE outcome IN ('bad_amount', 'unknown_impact', 'null_key')"""

FILTERED_ROWS_SUMMARY = PRELUDE + """
SELECT business_date, side, outcome, count(*) AS rows FROM (
  SELECT business_date, 'network' AS side, outcome FROM net_o
  UNION ALL SELECT business_date, 'ledger', outcome FROM led_o) GROUP BY ALL"""

EXACT_PASS_SURVIVORS = PRELUDE + """
SELECT side, file_name, line_no, business_date, program, last_four, stan, local_time, signed_total FROM ex"""

DUPLICATE_FLAGS = PRELUDE + """
SELECT side, file_name, line_no, business_date, program, last_four, stan, is_duplicate FROM fl"""

RELAXED_PASS_SURVIVORS = PRELUDE + """
SELECT side, file_name, line_no, business_date, program, last_four, stan, local_time, signed_total,
       is_duplicate FROM rx"""

LEDGER_AFTER_REVERSALS = PRELUDE + """
SELECT file_name, line_no, business_date, program, last_four, stan, local_time, signed_total, amount,
       posting_id, merchant, is_duplicate FROM rv_l"""

CLASSIFIED_PAIRS = PRELUDE + """
SELECT status, n_file_name AS network_file_name, n_line_no AS network_line_no,
       l_file_name AS ledger_file_name, l_line_no AS ledger_line_no, business_date, last_four, amount,
       local_time, n_signed_total AS network_total, l_signed_total AS ledger_total FROM pairs"""

MERCHANT_REMATCH_BREAKS = PRELUDE + """
SELECT business_date, n_file_name AS network_file_name, n_line_no AS network_line_no,
       l_file_name AS ledger_file_name, l_line_no AS ledger_line_no, last_four, amount, local_time,
       n_merchant AS merchant, l_merchant AS ledger_merchant, n_signed_total AS network_total,
       l_signed_total AS ledger_total FROM rm"""

FEE_DIFFERENCES = PRELUDE + "SELECT * FROM fees"

NETWORK_DUPLICATES = PRELUDE + """
SELECT n_business_date AS business_date, n_file_name AS file_name, n_line_no AS line_no, n_bin AS bin,
       n_program AS program, n_last_four AS last_four, n_stan AS stan, n_local_time AS local_time,
       n_merchant AS merchant, n_amount AS amount, n_signed_total AS network_total
FROM eq WHERE n_is_duplicate"""

LEDGER_DUPLICATES = PRELUDE + """
SELECT l_business_date AS business_date, l_file_name AS file_name, l_line_no AS line_no,
       l_posting_id AS posting_id, l_program AS program, l_last_four AS last_four, l_stan AS stan,
       l_local_time AS local_time, l_merchant AS merchant, l_amount AS amount,
       CAST(-l_signed_total AS DECIMAL(18,2)) AS ledger_total
FROM eq WHERE l_is_duplicate"""

FAILED_TO_POST = PRELUDE + "SELECT * FROM ftp"
OVERPOSTS = PRELUDE + "SELECT * FROM ovp"

DRAWDOWN = PRELUDE + """
SELECT business_date, program, network_total, ledger_total,
       CAST(network_total + ledger_total AS DECIMAL(38,2)) AS net FROM dd"""

CONTROL_TOTALS = PRELUDE + """,
parts AS (
  SELECT d.business_date,
    (SELECT coalesce(sum(network_total), 0) FROM ftp f WHERE f.business_date = d.business_date) AS failed,
    (SELECT coalesce(sum(ledger_total), 0) FROM ovp o WHERE o.business_date = d.business_date) AS over,
    (SELECT coalesce(sum(network_total), 0) FROM fees f WHERE f.business_date = d.business_date)
      AS fee_network,
    (SELECT coalesce(sum(ledger_total), 0) FROM fees f WHERE f.business_date = d.business_date)
      AS fee_ledger,
    (SELECT coalesce(sum(network_total + ledger_total), 0) FROM dd WHERE dd.business_date = d.business_date)
      AS drawdown_net
  FROM dates d)
SELECT business_date, CAST(failed AS DECIMAL(38,2)) AS failed, CAST(over AS DECIMAL(38,2)) AS over,
       CAST(fee_network AS DECIMAL(38,2)) AS fee_network, CAST(fee_ledger AS DECIMAL(38,2)) AS fee_ledger,
       CAST(failed + over + fee_network + fee_ledger AS DECIMAL(38,2)) AS total_difference,
       CAST(drawdown_net AS DECIMAL(38,2)) AS drawdown_net,
       CAST(drawdown_net - (failed + over + fee_network + fee_ledger) AS DECIMAL(38,2)) AS difference_check
FROM parts"""

# ---- views on the reconciliation ---------------------------------------------------------

_DD_ALL = """,
dd_bins AS (SELECT DISTINCT bin, bank FROM bank_bins),
dd_banks AS (SELECT DISTINCT bank FROM bank_bins),
dda_n AS (
  SELECT o.business_date, b.bank, o.program_d AS program,
         CASE o.impact WHEN 'Debit' THEN o.val WHEN 'Credit' THEN -o.val WHEN 'None' THEN 0 END AS t
  FROM net_o o JOIN dd_bins b ON o.bin = b.bin
  WHERE o.p_amount IS NOT NULL AND NOT (o.fee IS NOT NULL AND o.p_fee IS NULL) AND o.program_d IS NOT NULL),
dda_l AS (
  SELECT business_date, bank, program, p_total AS t FROM led_t
  WHERE p_total IS NOT NULL AND p_total <> 0 AND (batchnumber IS NULL OR coalesce(p_batch = 0, false))
    AND program IS NOT NULL AND bank IN (SELECT bank FROM dd_banks)),
dda AS (
  SELECT coalesce(a.business_date, b.business_date) AS business_date, coalesce(a.bank, b.bank) AS bank,
         coalesce(a.program, b.program) AS program,
         CAST(coalesce(round_even(a.s, 2), 0) AS DECIMAL(38,2)) AS network_total,
         CAST(coalesce(round_even(b.s, 2), 0) AS DECIMAL(38,2)) AS ledger_total
  FROM (SELECT business_date, bank, program, sum(t) AS s FROM dda_n WHERE t IS NOT NULL AND t <> 0
        GROUP BY ALL) a
  FULL OUTER JOIN (SELECT business_date, bank, program, sum(t) AS s FROM dda_l GROUP BY ALL) b
    ON a.business_date = b.business_date AND a.bank = b.bank AND a.program = b.program)
"""

DRAWDOWN_ALL_BANKS = PRELUDE + _DD_ALL + """
SELECT business_date, bank, program, network_total, ledger_total,
       CAST(network_total + ledger_total AS DECIMAL(38,2)) AS net FROM dda"""

DRAWDOWN_ROLLUP = PRELUDE + _DD_ALL + """,
p AS (SELECT business_date, bank, program, network_total, ledger_total,
             CAST(network_total + ledger_total AS DECIMAL(38,2)) AS net FROM dda)
SELECT business_date, 'program' AS level, bank, program, network_total, ledger_total, net FROM p
UNION ALL
SELECT business_date, 'bank', bank, NULL, sum(network_total), sum(ledger_total), sum(net) FROM p GROUP BY 1, 3
UNION ALL
SELECT business_date, 'day', NULL, NULL, sum(network_total), sum(ledger_total), sum(net) FROM p GROUP BY 1"""

CUMULATIVE_DRAWDOWN = PRELUDE + """
SELECT business_date, program, CAST(network_total + ledger_total AS DECIMAL(38,2)) AS net,
       CAST(sum(network_total + ledger_total) OVER (PARTITION BY program ORDER BY business_date)
            AS DECIMAL(38,2)) AS cumulative_net
FROM dd"""

DRAWDOWN_DAY_CHANGE = PRELUDE + """,
x AS (SELECT business_date, program, network_total + ledger_total AS net FROM dd)
SELECT business_date, program, CAST(net AS DECIMAL(38,2)) AS net,
       lag(business_date) OVER w AS previous_date, CAST(lag(net) OVER w AS DECIMAL(38,2)) AS previous_net,
       CAST(net - lag(net) OVER w AS DECIMAL(38,2)) AS change
FROM x WINDOW w AS (PARTITION BY program ORDER BY business_date)"""

CONTROL_CHECK_BY_PROGRAM = PRELUDE + """,
parts AS (
  SELECT business_date, program, network_total + ledger_total AS dd, NULL AS exc FROM dd
  UNION ALL SELECT business_date, program, NULL, network_total FROM ftp
  UNION ALL SELECT business_date, program, NULL, ledger_total FROM ovp
  UNION ALL SELECT business_date, program, NULL, network_total FROM fees
  UNION ALL SELECT business_date, ledger_program, NULL, ledger_total FROM fees)
SELECT business_date, program, CAST(coalesce(sum(dd), 0) AS DECIMAL(38,2)) AS drawdown_net,
       CAST(coalesce(sum(exc), 0) AS DECIMAL(38,2)) AS exceptions,
       CAST(coalesce(sum(dd), 0) - coalesce(sum(exc), 0) AS DECIMAL(38,2)) AS "check"
FROM parts GROUP BY business_date, program"""

EXCEPTION_RATES_BY_PROGRAM = PRELUDE + """,
c AS (SELECT business_date, program, count(*) AS network_rows FROM nn GROUP BY ALL),
f AS (SELECT business_date, program, count(*) AS failed_rows FROM ftp GROUP BY ALL),
x AS (SELECT business_date, program, count(*) AS fee_rows FROM fees GROUP BY ALL)
SELECT c.business_date, c.program, c.network_rows, coalesce(f.failed_rows, 0) AS failed_rows,
       coalesce(x.fee_rows, 0) AS fee_rows,
       CAST(coalesce(f.failed_rows, 0) + coalesce(x.fee_rows, 0) AS DOUBLE) / c.network_rows AS exception_rate
FROM c LEFT JOIN f ON f.business_date = c.business_date AND f.program IS NOT DISTINCT FROM c.program
LEFT JOIN x ON x.business_date = c.business_date AND x.program IS NOT DISTINCT FROM c.program"""

_EXC_MERCHANTS = """,
em AS (
  SELECT trim(merchant, ' \t\n\r\f' || chr(11)) AS merchant, abs(network_total) AS size FROM ftp
  UNION ALL SELECT trim(merchant, ' \t\n\r\f' || chr(11)), abs(ledger_total) FROM ovp)
"""

MERCHANT_BREAK_RANKING = PRELUDE + _EXC_MERCHANTS + """,
s AS (SELECT merchant, count(*) AS rows, CAST(sum(size) AS DECIMAL(38,2)) AS exception_amount
      FROM em WHERE merchant IS NOT NULL GROUP BY merchant)
SELECT CAST(row_number() OVER (ORDER BY exception_amount DESC, merchant) AS INTEGER) AS rank,
       merchant, rows, exception_amount
FROM s QUALIFY rank <= 20"""

FEE_DIFFERENCE_PROFILE = PRELUDE + """
SELECT business_date, program, count(*) AS pairs,
       CAST(sum(network_total + ledger_total) AS DECIMAL(38,2)) AS total_gap,
       CAST(min(network_total + ledger_total) AS DECIMAL(18,2)) AS min_gap,
       CAST(max(network_total + ledger_total) AS DECIMAL(18,2)) AS max_gap
FROM fees GROUP BY ALL"""

CROSS_DAY_TIMING_BREAKS = PRELUDE + """,
f AS (SELECT DISTINCT file_name, line_no, business_date, last_four, amount, local_time, network_total FROM ftp),
o AS (SELECT DISTINCT file_name, line_no, business_date, last_four, amount, local_time, ledger_total FROM ovp)
SELECT f.file_name AS network_file_name, f.line_no AS network_line_no, o.file_name AS ledger_file_name,
       o.line_no AS ledger_line_no, f.business_date AS network_date, o.business_date AS ledger_date,
       f.last_four, f.amount, f.network_total
FROM f JOIN o ON o.business_date = f.business_date + 1 AND o.last_four IS NOT DISTINCT FROM f.last_four
 AND o.amount = f.amount AND o.local_time = f.local_time AND o.ledger_total = -f.network_total"""

LARGEST_EXCEPTIONS_PER_DAY = PRELUDE + """,
r AS (
  SELECT DISTINCT business_date, 'failed_to_post' AS report, file_name, line_no,
         NULL::VARCHAR AS ledger_file_name, NULL::BIGINT AS ledger_line_no,
         CAST(abs(network_total) AS DECIMAL(18,2)) AS size FROM ftp
  UNION ALL
  SELECT DISTINCT business_date, 'overposts', file_name, line_no, NULL, NULL,
         CAST(abs(ledger_total) AS DECIMAL(18,2)) FROM ovp
  UNION ALL
  SELECT DISTINCT business_date, 'fee_differences', network_file_name, network_line_no, ledger_file_name,
         ledger_line_no, CAST(abs(network_total + ledger_total) AS DECIMAL(18,2)) FROM fees)
SELECT business_date, report, CAST(row_number() OVER (PARTITION BY business_date, report
         ORDER BY size DESC, file_name, line_no, ledger_file_name NULLS FIRST, ledger_line_no NULLS FIRST)
         AS INTEGER) AS rank, file_name, line_no, ledger_file_name, ledger_line_no, size
FROM r QUALIFY rank <= 5"""

KEY_IMBALANCE_PREVIEW = PRELUDE + """,
k AS (
  SELECT business_date, program, last_four, stan,
         CAST(coalesce(sum(signed_total) FILTER (WHERE side = 'network'), 0) AS DECIMAL(38,2)) AS network_total,
         CAST(coalesce(sum(signed_total) FILTER (WHERE side = 'ledger'), 0) AS DECIMAL(38,2)) AS ledger_total
  FROM ex GROUP BY ALL)
SELECT business_date, CAST(row_number() OVER (PARTITION BY business_date
         ORDER BY abs(network_total - ledger_total) DESC, program, last_four NULLS FIRST, stan) AS INTEGER) AS rank,
       program, last_four, stan, network_total, ledger_total,
       CAST(network_total - ledger_total AS DECIMAL(38,2)) AS net
FROM k WHERE network_total <> ledger_total QUALIFY rank <= 5"""

HOURLY_EXCEPTION_PROFILE = PRELUDE + """,
h AS (
  SELECT business_date, local_time, 'f' AS k FROM ftp UNION ALL
  SELECT business_date, local_time, 'o' FROM ovp UNION ALL
  SELECT business_date, local_time, 'x' FROM fees)
SELECT business_date,
       CASE WHEN regexp_full_match(substr(local_time, 1, 2), '[01][0-9]|2[0-3]')
            THEN CAST(substr(local_time, 1, 2) AS INTEGER) END AS hour,
       count(*) FILTER (WHERE k = 'f') AS failed_rows, count(*) FILTER (WHERE k = 'o') AS overpost_rows,
       count(*) FILTER (WHERE k = 'x') AS fee_rows
FROM h GROUP BY ALL"""

REPEAT_EXCEPTION_CARDS = PRELUDE + """
SELECT bin, last_four, count(DISTINCT business_date) AS dates, count(*) AS rows,
       CAST(sum(network_total) AS DECIMAL(38,2)) AS total, min(business_date) AS first_date,
       max(business_date) AS last_date
FROM ftp WHERE last_four IS NOT NULL GROUP BY bin, last_four HAVING count(DISTINCT business_date) >= 3"""

REVERSAL_GROUPS = PRELUDE + """
SELECT l.business_date, l.program, l.last_four, l.stan, l.local_time, count(*) AS rows,
       CAST(coalesce(sum(l.signed_total) FILTER (WHERE l.signed_total > 0), 0) AS DECIMAL(38,2)) AS posted,
       CAST(coalesce(sum(l.signed_total) FILTER (WHERE l.signed_total < 0), 0) AS DECIMAL(38,2)) AS reversed,
       count(*) FILTER (WHERE c.reversal = 'Y') AS reversal_flags
FROM rx_l_all l JOIN cur_led c ON c.file_name = l.file_name AND c.line_no = l.line_no
GROUP BY l.business_date, l.program, l.last_four, l.stan, l.local_time
HAVING sum(l.signed_total) = 0"""

_RELAXED_GROUPS = """,
rg AS (
  SELECT business_date, program, last_four, stan,
         count(*) FILTER (WHERE side = 'network') AS network_rows,
         count(*) FILTER (WHERE side = 'ledger') AS ledger_rows,
         CAST(coalesce(sum(signed_total) FILTER (WHERE side = 'network'), 0) AS DECIMAL(38,2)) AS total,
         sum(CASE side WHEN 'network' THEN signed_total ELSE -signed_total END) AS net,
         min(local_time) FILTER (WHERE side = 'network') AS n_time,
         min(local_time) FILTER (WHERE side = 'ledger') AS l_time
  FROM ex GROUP BY ALL)
"""

SPLIT_POSTING_GROUPS = PRELUDE + _RELAXED_GROUPS + """
SELECT business_date, program, last_four, stan, network_rows, ledger_rows, total
FROM rg WHERE net = 0 AND network_rows >= 1 AND ledger_rows >= 2"""


def _seconds(t: str) -> str:
    return (f"(CASE WHEN regexp_full_match({t}, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN "
            f"CAST(substr({t}, 1, 2) AS INTEGER) * 3600 + CAST(substr({t}, 4, 2) AS INTEGER) * 60 "
            f"+ CAST(substr({t}, 7, 2) AS INTEGER) END)")


CLOCK_SKEW_PROFILE = PRELUDE + _RELAXED_GROUPS + f""",
sk AS (SELECT business_date, CAST(abs({_seconds('n_time')} - {_seconds('l_time')}) AS BIGINT) AS skew
       FROM rg WHERE net = 0 AND network_rows = 1 AND ledger_rows = 1 AND n_time <> l_time)
SELECT business_date, count(*) AS pairs, max(skew) AS max_skew_seconds,
       count(*) FILTER (WHERE skew > 60) AS pairs_over_60s
FROM sk WHERE skew IS NOT NULL GROUP BY business_date"""

SETTLEMENT_DATE_PARSING = PRELUDE + f""",
s AS (SELECT settlementdate, count(*) AS rows FROM cur_led WHERE settlementdate IS NOT NULL GROUP BY 1)
SELECT settlementdate, {settlement('settlementdate')} AS settlement_date,
       strftime({settlement('settlementdate')}, '%-m/%-d/%y') AS formatted, rows FROM s"""

AMOUNT_TEXT_AUDIT = PRELUDE + f""",
t AS (
  SELECT 'network' AS feed, 'amount' AS column_name, amount AS raw_text FROM cur_net
  UNION ALL SELECT 'network', 'fee', fee FROM cur_net
  UNION ALL SELECT 'ledger', 'purchases', purchases FROM cur_led
  UNION ALL SELECT 'ledger', 'refunds', refunds FROM cur_led
  UNION ALL SELECT 'ledger', 'total', total FROM cur_led),
g AS (SELECT feed, column_name, raw_text, count(*) AS rows FROM t
      WHERE raw_text IS NOT NULL AND NOT regexp_full_match(raw_text, '-?[0-9]+\\.[0-9]{{2}}')
      GROUP BY ALL)
SELECT feed, column_name, raw_text, {money('raw_text')} AS parsed, {money('raw_text')} IS NOT NULL AS readable,
       rows FROM g"""

UNKNOWN_BIN_ROWS = PRELUDE + """
SELECT business_date, bin, count(*) AS rows, count(DISTINCT program) AS programs,
       CAST(coalesce(sum(signed_total) FILTER (WHERE outcome = 'kept'), 0) AS DECIMAL(38,2)) AS settled_total
FROM net_o WHERE bin NOT IN (SELECT bin FROM bank_bins) GROUP BY business_date, bin"""

LEDGER_POSTING_ID_REPEATS = PRELUDE + """
SELECT tranlog_id, count(*) AS rows, count(DISTINCT business_date) AS business_dates,
       count(DISTINCT total) AS distinct_totals, arg_min(file_name, (file_name, line_no)) AS first_file_name,
       arg_min(line_no, (file_name, line_no)) AS first_line_no
FROM cur_led WHERE tranlog_id IS NOT NULL GROUP BY tranlog_id HAVING count(*) >= 2"""

SETTLEMENT_LAG_PROFILE = PRELUDE + f"""
SELECT business_date, CAST(business_date - {settlement('settlementdate')} AS INTEGER) AS lag_days,
       count(*) AS rows FROM cur_led GROUP BY ALL"""

INTERCHANGE_TOTALS = PRELUDE + """,
i AS (
  SELECT n.business_date, n.bank, n.program,
         CASE WHEN regexp_full_match(trim(c.interchange, ' \t\n\r\f' || chr(11)), '-?[0-9]+(\\.[0-9]{1,4})?')
              THEN TRY_CAST(trim(c.interchange, ' \t\n\r\f' || chr(11)) AS DECIMAL(18,4)) END AS v
  FROM nl n JOIN cur_led c ON c.file_name = n.file_name AND c.line_no = n.line_no)
SELECT business_date, bank, program, count(*) AS postings,
       CAST(coalesce(sum(v), 0) AS DECIMAL(38,4)) AS interchange,
       CAST(coalesce(round_even(sum(v), 2), 0) AS DECIMAL(38,2)) AS interchange_cents
FROM i GROUP BY ALL"""

FEE_REVENUE_BY_PROGRAM = PRELUDE + """
SELECT business_date, program, count(*) AS rows, count(*) FILTER (WHERE fee IS NOT NULL AND fee <> 0) AS fee_rows,
       CAST(sum(coalesce(fee, 0)) AS DECIMAL(38,3)) AS fee_total,
       CAST(round_even(sum(coalesce(fee, 0)), 2) AS DECIMAL(38,2)) AS fee_total_cents
FROM nn GROUP BY ALL"""

BATCH_REPOSTING_SUMMARY = PRELUDE + """
SELECT business_date, trim(batchnumber, ' \t\n\r\f' || chr(11)) AS batch_number, count(*) AS rows,
       CAST(coalesce(round_even(sum(p_total), 2), 0) AS DECIMAL(38,2)) AS total
FROM led_t WHERE batchnumber IS NOT NULL AND NOT coalesce(p_batch = 0, false) GROUP BY ALL"""

BANK_DAILY_VOLUME = PRELUDE + """,
banks AS (SELECT DISTINCT bank FROM bank_bins),
bins AS (SELECT DISTINCT bin, bank FROM bank_bins),
days AS (SELECT business_date FROM nn UNION SELECT business_date FROM nl),
n AS (SELECT nn.business_date, b.bank, count(*) AS c, sum(nn.signed_total) AS s
      FROM nn JOIN bins b ON nn.bin = b.bin GROUP BY ALL),
l AS (SELECT business_date, bank, count(*) AS c, sum(signed_total) AS s FROM nl GROUP BY ALL)
SELECT d.business_date, k.bank, coalesce(n.c, 0) AS network_rows,
       CAST(coalesce(n.s, 0) AS DECIMAL(38,2)) AS network_total, coalesce(l.c, 0) AS ledger_rows,
       CAST(coalesce(l.s, 0) AS DECIMAL(38,2)) AS ledger_total
FROM days d CROSS JOIN banks k
LEFT JOIN n ON n.business_date = d.business_date AND n.bank = k.bank
LEFT JOIN l ON l.business_date = d.business_date AND l.bank = k.bank"""


def _resent(table: str, feed: str, columns: list[str]) -> str:
    cols = ", ".join(f'"{c}"' for c in columns)
    return f"""
SELECT * FROM (
WITH loads AS (SELECT DISTINCT file_name, loaded_at FROM {table}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY loaded_at DESC) AS rk,
                  count(*) OVER (PARTITION BY file_name) AS n FROM loads),
latest AS (SELECT DISTINCT t.file_name, t.line_no, {', '.join('t.' + chr(34) + c + chr(34) for c in columns)}
           FROM {table} t JOIN ranked r USING (file_name, loaded_at) WHERE r.rk = 1 AND r.n >= 2),
prev AS (SELECT DISTINCT t.file_name, t.line_no, {', '.join('t.' + chr(34) + c + chr(34) for c in columns)}
         FROM {table} t JOIN ranked r USING (file_name, loaded_at) WHERE r.rk = 2 AND r.n >= 2),
cmp AS (
  SELECT coalesce(a.file_name, b.file_name) AS file_name, a.line_no IS NOT NULL AS in_new,
         b.line_no IS NOT NULL AS in_old,
         (a.line_no IS NOT NULL AND b.line_no IS NOT NULL
          AND {' AND '.join(f'a."{c}" IS NOT DISTINCT FROM b."{c}"' for c in columns)}) AS same
  FROM latest a FULL OUTER JOIN prev b ON a.file_name = b.file_name AND a.line_no = b.line_no),
stamps AS (SELECT file_name, max(loaded_at) FILTER (WHERE rk = 2) AS previous_loaded_at,
                  max(loaded_at) FILTER (WHERE rk = 1) AS latest_loaded_at FROM ranked WHERE n >= 2 GROUP BY 1)
SELECT s.file_name, '{feed}' AS feed, s.previous_loaded_at, s.latest_loaded_at,
       count(*) FILTER (WHERE in_new AND in_old AND same) AS unchanged,
       count(*) FILTER (WHERE in_new AND in_old AND NOT same) AS changed,
       count(*) FILTER (WHERE in_new AND NOT in_old) AS added,
       count(*) FILTER (WHERE in_old AND NOT in_new) AS removed
FROM stamps s LEFT JOIN cmp c ON c.file_name = s.file_name GROUP BY 1, 2, 3, 4)"""


RESENT_FILE_CHANGES = (_resent("network_txns", "network", NETWORK_SOURCE) + "\nUNION ALL\n"
                       + _resent("ledger_postings", "ledger", LEDGER_SOURCE))

LATE_TRANSACTION_PROFILE = PRELUDE + """,
x AS (
  SELECT business_date,
         CASE WHEN regexp_full_match(substr(locDateTime, 1, 5), '[0-9]{2}/[0-9]{2}') THEN
           TRY_CAST(try_strptime(concat(year(business_date), '-', substr(locDateTime, 1, 2), '-',
                                        substr(locDateTime, 4, 2)), '%Y-%m-%d') AS DATE) END AS this_year,
         CASE WHEN regexp_full_match(substr(locDateTime, 1, 5), '[0-9]{2}/[0-9]{2}') THEN
           TRY_CAST(try_strptime(concat(year(business_date) - 1, '-', substr(locDateTime, 1, 2), '-',
                                        substr(locDateTime, 4, 2)), '%Y-%m-%d') AS DATE) END AS last_year
  FROM cur_net)
SELECT business_date,
       CAST(business_date - CASE WHEN this_year > business_date THEN last_year ELSE this_year END AS INTEGER)
         AS days_before,
       count(*) AS rows
FROM x GROUP BY ALL"""

FOREIGN_CURRENCY_VOLUME = PRELUDE + f"""
SELECT n.business_date, c.acquirerCurrencyCode, count(*) AS rows,
       CAST(coalesce(sum(n.signed_total), 0) AS DECIMAL(38,2)) AS settled,
       CAST(coalesce(sum({money('c.acquirerCurrencyAmount')}), 0) AS DECIMAL(38,3)) AS acquirer_amount,
       count(*) FILTER (WHERE c.acquirerCurrencyAmount IS NOT NULL AND {money('c.acquirerCurrencyAmount')} IS NULL)
         AS unreadable
FROM nn n JOIN cur_net c ON c.file_name = n.file_name AND c.line_no = n.line_no
GROUP BY n.business_date, c.acquirerCurrencyCode"""

DRAWDOWN_SCOPE_CHECK = PRELUDE + """,
banks AS (SELECT DISTINCT bank FROM bank_bins),
bins AS (SELECT DISTINCT bin, bank FROM bank_bins)
SELECT d.business_date, k.bank,
       (SELECT count(*) FROM cur_net n JOIN bins b ON n.bin = b.bin
        WHERE b.bank = k.bank AND n.business_date = d.business_date) AS network_rows,
       (SELECT count(*) FROM cur_led l WHERE l.bank = k.bank AND l.business_date = d.business_date) AS ledger_rows,
       (SELECT count(*) FROM cur_led l WHERE l.business_date = d.business_date AND l.bank <> k.bank
          AND lower(trim(l.bank, ' \t\n\r\f' || chr(11))) = lower(trim(k.bank, ' \t\n\r\f' || chr(11))))
         AS ledger_case_variants
FROM dates d CROSS JOIN banks k"""

FEED_FILE_CONTROLS = """
WITH a AS (
  SELECT file_name, loaded_at, 'network' AS feed, count(DISTINCT line_no) AS n,
         CAST(strptime(regexp_extract(file_name, '([0-9]{8})', 1), '%Y%m%d') AS DATE) AS d
  FROM network_txns GROUP BY file_name, loaded_at
  UNION ALL
  SELECT file_name, loaded_at, 'ledger', count(DISTINCT line_no),
         CAST(strptime(regexp_extract(file_name, '([0-9]{4}_[0-9]{2}_[0-9]{2})', 1), '%Y_%m_%d') AS DATE)
  FROM ledger_postings GROUP BY file_name, loaded_at),
f AS (SELECT DISTINCT file_name, loaded_at, feed, business_date, declared_rows FROM feed_files),
rows AS (
  SELECT f.file_name, f.loaded_at, f.feed, f.business_date, f.declared_rows, coalesce(a.n, 0) AS actual_rows
  FROM f LEFT JOIN a ON a.file_name = f.file_name AND a.loaded_at = f.loaded_at AND a.feed = f.feed
  UNION ALL
  SELECT a.file_name, a.loaded_at, a.feed, a.d, NULL, a.n FROM a
  WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.file_name = a.file_name AND f.loaded_at = a.loaded_at))
SELECT file_name, loaded_at, feed, business_date, declared_rows, actual_rows,
       actual_rows - declared_rows AS difference,
       CASE WHEN declared_rows IS NULL THEN 'unlisted' WHEN actual_rows = declared_rows THEN 'ok'
            ELSE 'mismatch' END AS status,
       loaded_at = max(loaded_at) OVER (PARTITION BY file_name) AS is_current
FROM rows"""

DAILY_FILE_READINESS = "WITH controls AS (" + FEED_FILE_CONTROLS + """),
span AS (SELECT unnest(generate_series(min(business_date), max(business_date), INTERVAL 1 DAY)) AS d
         FROM feed_files),
grid AS (SELECT CAST(d AS DATE) AS business_date, feed FROM span, (VALUES ('network'), ('ledger')) v(feed)),
per_file AS (
  SELECT f.business_date, f.feed, f.file_name, count(*) AS loads, max(f.loaded_at) AS last,
         bool_and(c.status = 'ok') AS ok
  FROM feed_files f LEFT JOIN controls c ON c.file_name = f.file_name AND c.is_current
  GROUP BY 1, 2, 3)
SELECT g.business_date, g.feed, count(p.file_name) AS files, coalesce(sum(p.loads), 0) AS loads,
       count(*) FILTER (WHERE p.loads > 1) AS resent_files, max(p.last) AS last_loaded_at,
       count(p.file_name) > 0 AND coalesce(bool_and(coalesce(p.ok, false)), false) AS ready
FROM grid g LEFT JOIN per_file p ON p.business_date = g.business_date AND p.feed = g.feed
GROUP BY 1, 2"""

RECONCILE_SUMMARY = PRELUDE + """,
reports AS (SELECT * FROM (VALUES ('failed_to_post'), ('overposts'), ('fee_differences'),
                                  ('network_duplicates'), ('rejects'), ('drawdown')) v(report)),
rej AS (
  SELECT business_date, signed_total FROM net_o WHERE outcome IN ('bad_amount', 'unknown_impact', 'null_key')
  UNION ALL
  SELECT business_date, signed_total FROM led_o WHERE outcome IN ('bad_amount', 'unknown_impact', 'null_key')),
parts AS (
  SELECT business_date, 'failed_to_post' AS report, network_total AS v FROM ftp
  UNION ALL SELECT business_date, 'overposts', ledger_total FROM ovp
  UNION ALL SELECT business_date, 'fee_differences', network_total + ledger_total FROM fees
  UNION ALL SELECT n_business_date, 'network_duplicates', n_signed_total FROM eq WHERE n_is_duplicate
  UNION ALL SELECT business_date, 'rejects', signed_total FROM rej
  UNION ALL SELECT business_date, 'drawdown', network_total + ledger_total FROM dd),
sums AS (SELECT business_date, report, count(*) AS rows, sum(v) AS amount FROM parts GROUP BY ALL)
SELECT d.business_date, r.report, coalesce(s.rows, 0) AS rows,
       CAST(coalesce(s.amount, 0) AS DECIMAL(38,2)) AS amount
FROM dates d CROSS JOIN reports r
LEFT JOIN sums s ON s.business_date = d.business_date AND s.report = r.report"""

WEEKLY_RECONCILIATION_SUMMARY = ("SELECT CAST(date_trunc('week', business_date) AS DATE) AS week_start, report, "
                                 "count(DISTINCT business_date) AS days, sum(rows) AS rows, "
                                 "CAST(sum(amount) AS DECIMAL(38,2)) AS amount FROM ("
                                 + RECONCILE_SUMMARY + ") GROUP BY 1, 2")

STREAM_REJECTS_MONITOR = ("SELECT business_date, side, reason, count(*) AS rows FROM ("
                          + REJECTED_ROWS + ") GROUP BY ALL")

STREAM_FILE_ARRIVAL_MONITOR = """
WITH loads AS (SELECT DISTINCT * FROM feed_files),
per_file AS (
  SELECT business_date, feed, file_name, count(*) AS loads,
         count(*) FILTER (WHERE loaded_at >= CAST(business_date AS TIMESTAMP) + INTERVAL 48 HOUR) AS late,
         min(loaded_at) AS first, max(loaded_at) AS last
  FROM loads GROUP BY ALL)
SELECT business_date, feed, sum(loads) AS loads, count(*) AS files, sum(late) AS late_loads,
       count(*) FILTER (WHERE loads > 1) AS resent_files, min(first) AS first_loaded_at,
       max(last) AS last_loaded_at
FROM per_file GROUP BY ALL"""

PROGRAM_ALIAS_EFFECTS = PRELUDE + """,
progs AS (SELECT program, count(*) AS rows FROM cur_net WHERE program IS NOT NULL GROUP BY 1),
r AS (
  SELECT a.rule_id, a.applies_to, p.program,
         CASE WHEN a.match_kind = 'substring' THEN replace(p.program, a.from_value, a.to_value)
              WHEN p.program = a.from_value THEN a.to_value ELSE p.program END AS renamed_to, p.rows
  FROM program_aliases a CROSS JOIN progs p)
SELECT rule_id, applies_to, program, renamed_to, rows FROM r WHERE renamed_to <> program"""

ROW_OUTCOMES = PRELUDE + """,
every AS (SELECT 'network' AS side, file_name, line_no, business_date, outcome FROM net_o
          UNION ALL SELECT 'ledger', file_name, line_no, business_date, outcome FROM led_o),
reported AS (
  SELECT 'network' AS side, file_name, line_no, 1 AS kind FROM ftp
  UNION ALL SELECT 'ledger', file_name, line_no, 2 FROM ovp
  UNION ALL SELECT 'network', network_file_name, network_line_no, 3 FROM fees
  UNION ALL SELECT 'ledger', ledger_file_name, ledger_line_no, 3 FROM fees),
per_row AS (SELECT side, file_name, line_no, min(kind) AS kind, count(*) AS n FROM reported GROUP BY ALL)
SELECT side, file_name, line_no, business_date,
       CASE WHEN outcome <> 'kept' THEN outcome
            WHEN (side, file_name, line_no) NOT IN (SELECT (side, file_name, line_no) FROM ex) THEN 'cleared_exact'
            WHEN (side, file_name, line_no) NOT IN (SELECT (side, file_name, line_no) FROM rx) THEN 'cleared_relaxed'
            WHEN side = 'ledger' AND (file_name, line_no) NOT IN (SELECT (file_name, line_no) FROM rv_l) THEN 'reversed'
            WHEN kind = 1 THEN 'failed_to_post' WHEN kind = 2 THEN 'overpost' WHEN kind = 3 THEN 'fee_difference'
            ELSE 'paired' END AS outcome,
       coalesce(n, 0) AS report_rows
FROM every LEFT JOIN per_row USING (side, file_name, line_no)"""

_FIRST_DRAWDOWN = DRAWDOWN_ALL_BANKS.replace("max(loaded_at)", "min(loaded_at)")
DRAWDOWN_RESTATEMENTS = f"""
SELECT business_date, bank, program, {', '.join(f'CAST(coalesce(a.{c}, 0) AS DECIMAL(38,2)) AS first_{c}' for c in ('network_total', 'ledger_total', 'net'))},
       {', '.join(f'CAST(coalesce(b.{c}, 0) AS DECIMAL(38,2)) AS {c}' for c in ('network_total', 'ledger_total', 'net'))},
       CAST(coalesce(b.net, 0) - coalesce(a.net, 0) AS DECIMAL(38,2)) AS adjustment
FROM ({_FIRST_DRAWDOWN}) a FULL JOIN ({DRAWDOWN_ALL_BANKS}) b USING (business_date, bank, program)
WHERE coalesce(a.network_total, 0) <> coalesce(b.network_total, 0) OR coalesce(a.ledger_total, 0) <> coalesce(b.ledger_total, 0)"""

REVERSED_AFTER_SETTLEMENT = PRELUDE + """,
rev AS (SELECT v.*, c.reversalid FROM rv_l v JOIN cur_led c USING (file_name, line_no)
        WHERE c.reversal = 'Y' AND c.reversalid IS NOT NULL),
open_l AS (
  SELECT file_name, line_no FROM (
    SELECT *, sum(CASE side WHEN 'network' THEN signed_total ELSE -signed_total END) OVER w AS net,
           count(*) FILTER (side = 'network') OVER w AS partners
    FROM fl WINDOW w AS (PARTITION BY business_date, program, last_four, stan))
  WHERE side = 'ledger' AND (net <> 0 OR partners = 0))
SELECT r.business_date, r.file_name AS reversal_file_name, r.line_no AS reversal_line_no,
       o.business_date AS original_date, o.file_name AS original_file_name, o.line_no AS original_line_no,
       r.reversalid AS posting_id, r.bank, r.program, r.last_four, -o.signed_total AS original_total,
       -r.signed_total AS reversal_total, -o.signed_total - r.signed_total AS remaining_total
FROM rev r JOIN nl o ON o.posting_id = r.reversalid AND (o.file_name, o.line_no) <> (r.file_name, r.line_no)
WHERE (o.file_name, o.line_no) NOT IN (SELECT (file_name, line_no) FROM open_l)"""


def _source_records(report: str, rows: str, network: bool, ledger: bool) -> str:
    """Exceptions of one report with all source columns; a side it lacks is null."""
    n, l = (("network_", "ledger_") if network and ledger else ("", ""))
    ends = [f"{'r.' + p + c if here else 'NULL'} AS {side}_{c}" for side, here, p in (("network", network, n), ("ledger", ledger, l))
            for c in ("file_name", "line_no")]
    totals = [f"{'r.' + side + '_total' if here else 'NULL'} AS {side}_total" for side, here in (("network", network), ("ledger", ledger))]
    joins = "".join(f" LEFT JOIN {t} {a} ON " + (f"{a}.file_name = r.{p}file_name AND {a}.line_no = r.{p}line_no" if here else "false")
                    for t, a, here, p in (("cur_net", "n", network, n), ("cur_led", "l", ledger, l)))
    source = [f'{a}."{c}"' + (f" AS {side}_{c}" if c in ("program", "stan") else "")
              for a, side, columns in (("n", "network", NETWORK_SOURCE), ("l", "ledger", LEDGER_SOURCE)) for c in columns]
    return f"SELECT '{report}' AS report, r.business_date, {', '.join([*ends, *totals, *source])} FROM {rows} r{joins}"


EXCEPTION_SOURCE_RECORDS = PRELUDE + " UNION ALL ".join([
    _source_records("failed_to_post", "ftp", True, False), _source_records("overposts", "ovp", False, True),
    _source_records("fee_differences", "fees", True, True)])


RULE_CHANGE_REPORTS = PRELUDE + """
SELECT 'failed_to_post' AS report, business_date, file_name AS nf, line_no AS nl, NULL AS lf, NULL AS ll, network_total AS amount FROM ftp
UNION ALL SELECT 'overposts', business_date, NULL, NULL, file_name, line_no, ledger_total FROM ovp
UNION ALL SELECT 'fee_differences', business_date, network_file_name, network_line_no, ledger_file_name, ledger_line_no,
                 network_total + ledger_total FROM fees
UNION ALL SELECT 'network_duplicates', n_business_date, n_file_name, n_line_no, NULL, NULL, n_signed_total FROM eq WHERE n_is_duplicate"""
RULE_CHANGE_IMPACT = f"""
SELECT report, business_date, nf AS network_file_name, nl AS network_line_no, lf AS ledger_file_name, ll AS ledger_line_no,
       count(*) FILTER (run = 1) AS rows_before, count(*) FILTER (run = 2) AS rows_after, CAST(max(amount) AS DECIMAL(18,2)) AS amount
FROM (SELECT 1 AS run, * FROM ({RULE_CHANGE_REPORTS})
      UNION ALL SELECT 2, * FROM ({RULE_CHANGE_REPORTS.replace("WHERE applies_to = 'matching'", "")}))
GROUP BY ALL HAVING rows_before <> rows_after"""

DERIVED_RULES = PRELUDE + """,
both_sides AS (
  SELECT 1 AS n, business_date, lastFour AS last_four, stan, right(locDateTime, 8) AS local_time, signed_total, program,
         CAST(bin AS VARCHAR) AS owner FROM net_o WHERE outcome = 'kept' AND lastFour IS NOT NULL
  UNION ALL SELECT 0, business_date, last_four, stan, local_time, signed_total, program, bank FROM nl WHERE last_four IS NOT NULL),
alone AS (SELECT * FROM both_sides WINDOW w AS (PARTITION BY business_date, last_four, stan, local_time, signed_total)
          QUALIFY count(*) OVER w = 2 AND sum(n) OVER w = 1),
twin AS (SELECT a.program AS np, b.program AS lp, a.owner AS bin, b.owner AS bank
         FROM alone a JOIN alone b USING (business_date, last_four, stan, local_time, signed_total) WHERE a.n = 1 AND b.n = 0),
links AS (SELECT 'program' AS kind, np AS network_value, lp AS ledger_value, count(*) AS twins FROM twin GROUP BY ALL
          UNION ALL SELECT 'bin', bin, bank, count(*) FROM twin GROUP BY ALL)
SELECT kind, network_value, ledger_value, twins, twins / sum(twins) OVER (PARTITION BY kind, network_value) AS share,
       row_number() OVER (PARTITION BY kind, network_value ORDER BY twins DESC, ledger_value) = 1 AS best,
       CASE kind WHEN 'program' THEN (SELECT renamed FROM match_alias WHERE program = network_value) = ledger_value
            ELSE (network_value, ledger_value) IN (SELECT (CAST(bin AS VARCHAR), bank) FROM bank_bins) END AS known
FROM links"""

# The summary of a run, with the version (business date d as known at the end of day v) in place of the business date.
REPORT_VERSIONS = RECONCILE_SUMMARY.replace("WITH RECURSIVE", f"""WITH RECURSIVE
loads AS (SELECT DISTINCT 1 AS feed, {NETWORK_DATE} AS d, file_name, loaded_at FROM network_txns t
          UNION ALL SELECT DISTINCT 2, {LEDGER_DATE}, file_name, loaded_at FROM ledger_postings t),
landed AS (SELECT DISTINCT d, CAST(loaded_at AS DATE) AS v FROM loads),
as_of AS (SELECT {{'d': landed.d, 'v': v}} AS version, feed, file_name, max(loaded_at) AS loaded_at
          FROM landed JOIN loads ON loads.d = landed.d AND CAST(loaded_at AS DATE) <= v GROUP BY ALL),
whole AS (SELECT version FROM as_of GROUP BY version HAVING count(DISTINCT feed) = 2),""", 1)
for _feed, _table, _date in ((1, "network_txns", NETWORK_DATE), (2, "ledger_postings", LEDGER_DATE)):
    REPORT_VERSIONS = REPORT_VERSIONS.replace(
        f"SELECT file_name, max(loaded_at) AS loaded_at FROM {_table} GROUP BY file_name",
        f"SELECT version, file_name, loaded_at FROM as_of JOIN whole USING (version) WHERE feed = {_feed}", 1).replace(
        f"{_date} AS business_date", "version AS business_date", 1)
REPORT_VERSIONS = f"""
SELECT business_date.d AS business_date, business_date.v AS version_date, report, rows, amount,
       business_date.v = max(business_date.v) OVER (PARTITION BY business_date.d) AS is_current
FROM ({REPORT_VERSIONS})"""
