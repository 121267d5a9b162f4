"""DuckDB statements of what the ingest, dictionary and decision queries return.

Each statement reads the landed tables as views named after them.  They state
the rules a second time, in plain SQL, so that tests can compare the Spark
jobs with them; no job runs them.  Statements that need the canonical rows or
the store share the fragments below.
"""

from __future__ import annotations

from ledgermatch.schema import REQUIRED_COLUMNS


def _norm(expr: str) -> str:
    """Institution-name normalisation in DuckDB SQL."""
    return (
        "coalesce(trim(regexp_replace(upper(replace(replace("
        f"{expr}, chr(65279), ''), chr(160), ' ')), '\\s+', ' ', 'g')), '')"
    )


def _decimal_text(expr: str) -> str:
    """A number rounded to 6 decimals, written without trailing zeros."""
    return (
        "regexp_replace(regexp_replace(CAST(TRY_CAST("
        f"{expr} AS DECIMAL(38,6)) AS VARCHAR), '(\\.[0-9]*?)0+$', '\\1'), '\\.$', '')"
    )


def _scaled(expr: str, factor: str, scale: int) -> str:
    s = f"trim(regexp_replace({expr}, '^0+', ''))"
    whole = f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN CAST({s} AS DECIMAL(38,0)) ELSE CAST(0 AS DECIMAL(38,0)) END)"
    return f"CAST({whole} * {factor} AS DECIMAL(38,{scale}))"


def _iso_date(expr: str) -> str:
    s = f"substring(trim({expr}), 1, 10)"
    return f"(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({s} AS DATE) END)"


def _txid(source: str, ref: str, isin: str, qty: str, trade_date: str, native: str) -> str:
    parts = ", ".join(
        f"coalesce(CAST({p} AS VARCHAR), '')"
        for p in (source, ref, isin, qty, f"strftime({trade_date}, '%Y-%m-%d')", native)
    )
    return f"{source} || '_' || substring(sha1(concat_ws(chr(31), {parts})), 1, 24)"


LEDGER_TYPES = "(SELECT DISTINCT native_type, canonical_type, CAST(sign AS INTEGER) AS sign FROM type_mappings WHERE source = 'fundledger')"
SHEET_TYPES = "(SELECT DISTINCT native_type, canonical_type, CAST(sign AS INTEGER) AS sign FROM type_mappings WHERE source = 'brokersheet')"
FEED_TYPES = "(SELECT DISTINCT native_type, canonical_type, CAST(sign AS INTEGER) AS sign FROM type_mappings WHERE source = 'agentfeed')"
NAME_ALIASES = "(SELECT DISTINCT alias_value, institution_key FROM institution_aliases WHERE alias_kind = 'name')"
CODE_ALIASES = "(SELECT DISTINCT alias_value, institution_key FROM institution_aliases WHERE alias_kind = 'code')"

LEDGER_PAYLOAD = (
    "json_object('SourceFile', l.source_file, 'Row', l.row_no, 'ISIN', l.isin, 'InstitutionName', l.institution_name, "
    "'NAV Date', strftime(l.nav_date, '%Y-%m-%d'), 'Settlement Date', strftime(l.settlement_date, '%Y-%m-%d'), "
    f"'Settlement Amount', {_decimal_text('l.settlement_amount')}, 'SettlementCurrency', l.settlement_currency, "
    "'TransactionType', l.transaction_type, 'TradeDomain', l.trade_domain, "
    f"'Units', {_decimal_text('l.units')}, 'Cancelled', l.cancelled, "
    "'Cross Transaction Reference', l.cross_transaction_reference, 'Transaction Reference', l.transaction_reference)"
)

LEDGER_ROWS_CTE = f"""
ledger_canon AS (
  SELECT
    'fundledger' AS source, 'internal' AS side,
    coalesce(trim(l.isin), '') AS isin,
    {_norm('l.institution_name')} AS institution,
    na.institution_key,
    coalesce(tm.canonical_type, l.transaction_type, '') AS transaction_type,
    coalesce(CAST(abs(TRY_CAST(l.units AS DECIMAL(20,6))) * coalesce(tm.sign, 1) AS DECIMAL(20,6)), CAST(0 AS DECIMAL(20,6))) AS quantity,
    coalesce(TRY_CAST(l.settlement_amount AS DECIMAL(20,2)), CAST(0 AS DECIMAL(20,2))) AS amount,
    l.nav_date AS trade_date,
    l.settlement_date,
    CASE WHEN l.settlement_currency IS NULL OR l.settlement_currency = '' THEN 'NOK' ELSE trim(l.settlement_currency) END AS currency,
    coalesce(l.cross_transaction_reference, l.transaction_reference, '') AS native_reference,
    {LEDGER_PAYLOAD} AS raw_payload,
    l.received_at AS ingested_at,
    true AS is_active,
    l.transaction_type AS native_type, l.source_file, l.row_no, l.received_at, l.trade_domain
  FROM ledger_rows l
  LEFT JOIN {LEDGER_TYPES} tm ON l.transaction_type = tm.native_type
  LEFT JOIN {NAME_ALIASES} na ON na.alias_value = {_norm('l.institution_name')}
  WHERE NOT coalesce(l.cancelled, false)
)"""

SHEET_PAYLOAD = (
    "json_object('SourceFile', s.source_file, 'Row', s.row_no, 'Type', s.type, 'Customer', s.customer, 'ISIN', s.isin, "
    f"'Units', {_decimal_text('s.units')}, 'Amount', {_decimal_text('s.amount')}, 'Currency', s.currency, "
    "'PriceDate', strftime(s.price_date, '%Y-%m-%d'), 'TransactionRef', s.transaction_ref)"
)

SHEET_ROWS_CTE = f"""
sheet_canon AS (
  SELECT
    'brokersheet' AS source, 'external' AS side,
    coalesce(trim(s.isin), '') AS isin,
    {_norm('s.customer')} AS institution,
    na.institution_key,
    coalesce(tm.canonical_type, s.type, '') AS transaction_type,
    coalesce(CAST(abs(TRY_CAST(s.units AS DECIMAL(20,6))) * coalesce(tm.sign, 1) AS DECIMAL(20,6)), CAST(0 AS DECIMAL(20,6))) AS quantity,
    coalesce(TRY_CAST(s.amount AS DECIMAL(20,2)), CAST(0 AS DECIMAL(20,2))) AS amount,
    s.price_date AS trade_date,
    CAST(NULL AS DATE) AS settlement_date,
    CASE WHEN s.currency IS NULL OR s.currency = '' THEN 'NOK' ELSE trim(s.currency) END AS currency,
    coalesce(s.transaction_ref, '') AS native_reference,
    {SHEET_PAYLOAD} AS raw_payload,
    s.received_at AS ingested_at,
    true AS is_active,
    s.type AS native_type, s.source_file, s.row_no, s.received_at
  FROM sheet_confirmations s
  LEFT JOIN {SHEET_TYPES} tm ON s.type = tm.native_type
  LEFT JOIN {NAME_ALIASES} na ON na.alias_value = {_norm('s.customer')}
)"""

FEED_FIELDS_CTE = """
feed_trade AS (
  SELECT file_name, line_no, received_at, clean_line,
    substring(clean_line, 57, 2) AS type_code,
    substring(clean_line, 61, 12) AS isin,
    substring(clean_line, 120, 20) AS tx_ref,
    substring(clean_line, 140, 13) AS alt_ref,
    substring(clean_line, 153, 4) AS portfolio_code,
    substring(clean_line, 324, 10) AS trade_date,
    substring(clean_line, 364, 10) AS settlement_date,
    substring(clean_line, 374, 17) AS gross_amount,
    substring(clean_line, 391, 17) AS net_amount,
    substring(clean_line, 408, 17) AS quantity,
    substring(clean_line, 564, 17) AS settlement_amount
  FROM (SELECT file_name, line_no, received_at, regexp_replace(line, '\\r$', '') AS clean_line FROM feed_lines)
  WHERE length(clean_line) >= 581 AND substring(clean_line, 12, 2) = '40'
)"""

FEED_CHECKED_CTE = f"""
{FEED_FIELDS_CTE},
feed_checked AS (
  SELECT f.*, tm.canonical_type, tm.sign, ca.institution_key, trim(f.portfolio_code) AS code,
    CASE
      WHEN NOT coalesce(length(trim(f.isin)) = 12 AND regexp_full_match(substring(trim(f.isin), 1, 2), '\\p{{L}}{{2}}'), false)
        THEN 'invalid ISIN: ''' || f.isin || ''''
      WHEN ca.institution_key IS NULL THEN 'unknown portfolio code: ''' || trim(f.portfolio_code) || ''''
    END AS error
  FROM feed_trade f
  JOIN {FEED_TYPES} tm ON f.type_code = tm.native_type
  LEFT JOIN {CODE_ALIASES} ca ON ca.alias_value = trim(f.portfolio_code)
)"""

FEED_PAYLOAD = (
    "json_object('SourceFile', c.file_name, 'Line', c.line_no, 'type_code', c.type_code, 'isin', c.isin, "
    "'tx_ref', c.tx_ref, 'alt_ref', c.alt_ref, 'portfolio_code', c.portfolio_code, 'trade_date', c.trade_date, "
    "'settlement_date', c.settlement_date, 'gross_amount', c.gross_amount, 'net_amount', c.net_amount, "
    "'quantity', c.quantity, 'settlement_amount', c.settlement_amount)"
)

FEED_ROWS_CTE = f"""
{FEED_CHECKED_CTE},
feed_canon AS (
  SELECT
    'agentfeed' AS source, 'external' AS side,
    trim(c.isin) AS isin,
    coalesce(i.display_name, c.institution_key, '') AS institution,
    c.institution_key,
    c.canonical_type AS transaction_type,
    CAST({_scaled('c.quantity', '0.000001', 6)} * c.sign AS DECIMAL(20,6)) AS quantity,
    CAST(CASE WHEN {_scaled('c.settlement_amount', '0.01', 2)} = 0 THEN {_scaled('c.net_amount', '0.01', 2)}
              ELSE {_scaled('c.settlement_amount', '0.01', 2)} END AS DECIMAL(20,2)) AS amount,
    {_iso_date('c.trade_date')} AS trade_date,
    {_iso_date('c.settlement_date')} AS settlement_date,
    'NOK' AS currency,
    CASE WHEN regexp_full_match(trim(c.tx_ref), '[0-9]+')
         THEN coalesce(nullif(ltrim(trim(c.tx_ref), '0'), ''), '0') ELSE trim(c.tx_ref) END AS native_reference,
    {FEED_PAYLOAD} AS raw_payload,
    c.received_at AS ingested_at,
    true AS is_active,
    c.type_code AS native_type, c.file_name AS source_file, c.line_no AS row_no, c.received_at
  FROM feed_checked c
  LEFT JOIN (SELECT DISTINCT institution_key, display_name FROM institutions) i ON i.institution_key = c.institution_key
  WHERE c.error IS NULL
)"""

CANONICAL_SELECT = """transaction_id, source, side, isin, institution, institution_key, transaction_type, quantity, amount,
  trade_date, settlement_date, currency, native_reference, raw_payload, ingested_at, is_active"""


def _with_id(cte: str) -> str:
    return (
        f"SELECT {_txid('source', 'native_reference', 'isin', 'quantity', 'trade_date', 'native_type')} "
        f"AS transaction_id, * FROM {cte}"
    )


ALL_ROWS_CTE = f"""
{LEDGER_ROWS_CTE},
{SHEET_ROWS_CTE},
{FEED_ROWS_CTE},
all_rows AS (
  {_with_id('ledger_canon')}
  UNION ALL BY NAME
  {_with_id('sheet_canon')}
  UNION ALL BY NAME
  {_with_id('feed_canon')}
)"""

STORE_CTE = f"""
{ALL_ROWS_CTE},
store AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, source_file, row_no) AS rn
    FROM all_rows
  ) WHERE rn = 1
)"""

LEDGER_EXPORT_NORMALISE = f"WITH {LEDGER_ROWS_CTE} SELECT {CANONICAL_SELECT} FROM ({_with_id('ledger_canon')})"
SHEET_CONFIRMATION_NORMALISE = f"WITH {SHEET_ROWS_CTE} SELECT {CANONICAL_SELECT} FROM ({_with_id('sheet_canon')})"
FEED_LINE_PARSE = f"WITH {FEED_ROWS_CTE} SELECT {CANONICAL_SELECT} FROM ({_with_id('feed_canon')})"
CANONICAL_STORE_APPEND = f"WITH {STORE_CTE} SELECT {CANONICAL_SELECT} FROM store"

FEED_LINE_REJECTS = f"""WITH {FEED_CHECKED_CTE}
SELECT 'agentfeed' AS source, file_name AS source_file, CAST(line_no AS INTEGER) AS line_number,
       clean_line AS raw_line, error AS reason
FROM feed_checked WHERE error IS NOT NULL"""

UNKNOWN_TYPE_REJECTS = f"""
SELECT 'fundledger' AS source, source_file, CAST(row_no AS INTEGER) AS line_number,
       'unknown transaction type: ' || coalesce(transaction_type, '') AS reason
FROM ledger_rows
WHERE NOT coalesce(cancelled, false)
  AND NOT EXISTS (SELECT 1 FROM {LEDGER_TYPES} t WHERE t.native_type = ledger_rows.transaction_type)
UNION ALL
SELECT 'brokersheet', source_file, CAST(row_no AS INTEGER),
       'unknown transaction type: ' || coalesce(type, '')
FROM sheet_confirmations
WHERE NOT EXISTS (SELECT 1 FROM {SHEET_TYPES} t WHERE t.native_type = sheet_confirmations.type)"""

SOURCE_DETECTION = """
SELECT arrival_id, file_name,
  CASE
    WHEN lower(file_name) LIKE '%.txt' AND contains(lower(file_name), 'agentfeed') THEN 'agentfeed'
    WHEN lower(file_name) LIKE '%.xlsx' AND (contains(lower(file_name), 'fundledger') OR contains(lower(file_name), 'fundtransaction')) THEN 'fundledger'
    WHEN lower(file_name) LIKE '%.xlsx' AND (contains(lower(file_name), 'brokersheet') OR contains(lower(file_name), 'confirmations')) THEN 'brokersheet'
  END AS source
FROM file_arrivals"""

FILE_REGISTRY_DEDUPE = """
SELECT arrival_id, content_digest,
  arrival_id = first_value(arrival_id) OVER w AS is_new,
  first_value(arrival_id) OVER w AS first_arrival_id
FROM file_arrivals
WINDOW w AS (PARTITION BY content_digest ORDER BY arrived_at, arrival_id)"""

STABLE_TRANSACTION_ID = f"""WITH {ALL_ROWS_CTE}
SELECT DISTINCT source, native_reference, isin, quantity, trade_date, native_type, transaction_id FROM all_rows"""

INSTITUTION_NAME_NORMALISE = f"""
WITH raw AS (
  SELECT institution_name AS raw_name FROM ledger_rows
  UNION SELECT customer FROM sheet_confirmations
)
SELECT raw.raw_name, {_norm('raw.raw_name')} AS normalised, a.institution_key
FROM raw LEFT JOIN {NAME_ALIASES} a ON a.alias_value = {_norm('raw.raw_name')}"""

FEED_FIELD_EXTRACT = f"""WITH {FEED_FIELDS_CTE}
SELECT file_name, CAST(line_no AS INTEGER) AS line_no, type_code, isin, tx_ref, alt_ref, portfolio_code,
       trade_date, settlement_date, gross_amount, net_amount, quantity, settlement_amount
FROM feed_trade"""

RAW_PAYLOAD_FIELDS = f"""WITH {STORE_CTE}
SELECT transaction_id, trade_domain, native_type FROM store WHERE side = 'internal'"""

ELIGIBILITY_FLAGS = f"""WITH {STORE_CTE}
SELECT transaction_id,
  coalesce(trade_domain IN ('External', 'Between Alliance Banks'), false)
  OR coalesce(native_type = 'Distribution Cost', false) AS eligible
FROM store WHERE side = 'internal'"""

TYPE_COLLAPSE = f"""WITH {FEED_FIELDS_CTE},
seen AS (
  SELECT 'fundledger' AS source, transaction_type AS native_type FROM ledger_rows
  UNION ALL SELECT 'brokersheet', type FROM sheet_confirmations
  UNION ALL SELECT 'agentfeed', type_code FROM feed_trade
),
counted AS (SELECT source, native_type, count(*) AS n FROM seen GROUP BY ALL),
maps AS (SELECT DISTINCT source, native_type, canonical_type, CAST(sign AS INTEGER) AS sign FROM type_mappings)
SELECT c.source, c.native_type,
  CASE WHEN m.native_type IS NOT NULL THEN m.canonical_type
       WHEN c.source = 'agentfeed' THEN NULL ELSE coalesce(c.native_type, '') END AS canonical_type,
  CASE WHEN m.native_type IS NOT NULL THEN m.sign WHEN c.source = 'agentfeed' THEN NULL ELSE 1 END AS sign,
  m.native_type IS NOT NULL AS known,
  c.n AS rows
FROM counted c LEFT JOIN maps m ON m.source = c.source AND m.native_type = c.native_type"""

OVERRIDES_LATEST_CTE = """
overrides_latest AS (
  SELECT lookup_kind, lookup_value, canonical_key, display_name, added_by, added_at FROM (
    SELECT *, row_number() OVER (PARTITION BY lookup_kind, lookup_value ORDER BY added_at DESC, override_id DESC) AS rn
    FROM institution_overrides WHERE lookup_kind IN ('name', 'code')
  ) WHERE rn = 1 AND NOT coalesce(is_delete, false)
)"""

INSTITUTION_OVERRIDES_LATEST = f"WITH {OVERRIDES_LATEST_CTE} SELECT * FROM overrides_latest"

INSTITUTION_KEY_CATALOGUE = """
SELECT i.institution_key, i.display_name,
  count(DISTINCT CASE WHEN a.alias_kind = 'name' THEN a.alias_value END) AS name_aliases,
  count(DISTINCT CASE WHEN a.alias_kind = 'code' THEN a.alias_value END) AS code_aliases
FROM (SELECT DISTINCT institution_key, display_name FROM institutions) i
LEFT JOIN institution_aliases a ON a.institution_key = i.institution_key
GROUP BY ALL ORDER BY i.institution_key"""

EFFECTIVE_ALIAS_DICTIONARY = f"""WITH {OVERRIDES_LATEST_CTE},
builtin AS (SELECT DISTINCT alias_kind AS lookup_kind, alias_value AS lookup_value, institution_key FROM institution_aliases)
SELECT coalesce(o.lookup_kind, b.lookup_kind) AS lookup_kind, coalesce(o.lookup_value, b.lookup_value) AS lookup_value,
  coalesce(o.canonical_key, b.institution_key) AS institution_key,
  CASE WHEN o.canonical_key IS NOT NULL THEN 'override' ELSE 'builtin' END AS origin
FROM builtin b FULL OUTER JOIN overrides_latest o ON o.lookup_kind = b.lookup_kind AND o.lookup_value = b.lookup_value
ORDER BY 1, 2"""

INSTITUTION_KEY_RESOLVE = f"""WITH {OVERRIDES_LATEST_CTE}, {FEED_FIELDS_CTE},
lookups AS (
  SELECT DISTINCT 'name' AS lookup_kind, {_norm('institution_name')} AS lookup_value FROM ledger_rows
  UNION SELECT 'name', {_norm('customer')} FROM sheet_confirmations
  UNION SELECT 'code', trim(portfolio_code) FROM feed_trade
),
static AS (SELECT DISTINCT alias_kind, alias_value, institution_key FROM institution_aliases)
SELECT l.lookup_kind, l.lookup_value, s.institution_key AS static_key,
  coalesce(o.canonical_key, s.institution_key) AS institution_key,
  coalesce(CASE WHEN o.display_name <> '' THEN o.display_name END, i.display_name,
           coalesce(o.canonical_key, s.institution_key), '') AS display_name
FROM lookups l
LEFT JOIN static s ON s.alias_kind = l.lookup_kind AND s.alias_value = l.lookup_value
LEFT JOIN overrides_latest o ON o.lookup_kind = l.lookup_kind AND o.lookup_value = l.lookup_value
LEFT JOIN (SELECT DISTINCT institution_key, display_name FROM institutions) i
  ON i.institution_key = coalesce(o.canonical_key, s.institution_key)"""

NET_POSITION_BY_ISIN = f"""WITH {STORE_CTE}
SELECT isin, side, CAST(sum(quantity) AS DECIMAL(38,6)) AS net_quantity, count(*) AS rows
FROM store WHERE is_active GROUP BY isin, side"""

TRANSACTION_ID_COLLISIONS = f"""WITH {ALL_ROWS_CTE}
SELECT transaction_id, any_value(source) AS source, count(*) AS source_rows,
  count(DISTINCT coalesce(institution, chr(0) || 'null')) AS institutions,
  count(DISTINCT coalesce(CAST(settlement_date AS VARCHAR), chr(0) || 'null')) AS settlement_dates
FROM all_rows GROUP BY transaction_id
HAVING count(DISTINCT coalesce(institution, chr(0) || 'null')) > 1
    OR count(DISTINCT coalesce(CAST(settlement_date AS VARCHAR), chr(0) || 'null')) > 1"""

RESOLVED_DECISIONS_CTE = f"""{STORE_CTE},
ref_index AS (SELECT source, native_reference, min(transaction_id) AS transaction_id FROM store GROUP BY ALL),
decisions AS (SELECT DISTINCT ON (decision_id) * FROM match_decisions ORDER BY decision_id),
resolved AS (
  SELECT d.decision_id, d.action, ri.transaction_id AS internal_id,
    CASE WHEN d.action IN ('manual_match', 'unmatch') THEN re.transaction_id END AS external_id,
    d.user_id, d.reason, d.acted_at,
    CASE WHEN d.reason IS NULL OR regexp_full_match(d.reason, '\\s*') THEN 'reason required'
         WHEN ri.transaction_id IS NULL OR (d.action IN ('manual_match', 'unmatch') AND re.transaction_id IS NULL)
           THEN 'unknown reference' END AS problem
  FROM decisions d
  LEFT JOIN ref_index ri ON ri.source = 'fundledger' AND ri.native_reference = d.internal_ref
  LEFT JOIN ref_index re ON re.source = d.external_source AND re.native_reference = d.external_ref
)"""

APPLY_MANUAL_DECISIONS = f"""WITH {RESOLVED_DECISIONS_CTE}
SELECT decision_id, internal_id,
  CASE WHEN action = 'manual_match' THEN external_id END AS external_id,
  CASE WHEN action = 'manual_match' THEN 'manual_matched' ELSE 'known_unmatchable' END AS status,
  user_id AS matched_by, acted_at AS matched_at, reason
FROM resolved WHERE problem IS NULL AND action IN ('manual_match', 'flag_unmatchable')"""

DECISION_REJECTS = f"""WITH {RESOLVED_DECISIONS_CTE}
SELECT decision_id, action, problem FROM resolved WHERE problem IS NOT NULL"""

MANUAL_MATCH_LOG = f"""WITH {RESOLVED_DECISIONS_CTE}
SELECT decision_id, action, internal_id, external_id, user_id, reason, acted_at FROM resolved WHERE problem IS NULL"""

DAILY_FILE_INGEST = f"""WITH {ALL_ROWS_CTE},
classified AS (
  SELECT a.arrival_id, a.file_name, a.arrived_at, d.source,
    CASE WHEN d.source IS NULL THEN 'no_source'
         WHEN a.arrival_id <> first_value(a.arrival_id) OVER (PARTITION BY a.content_digest, d.source IS NULL ORDER BY a.arrived_at, a.arrival_id)
           THEN 'duplicate'
         ELSE 'new' END AS outcome
  FROM file_arrivals a JOIN ({SOURCE_DETECTION}) d ON d.arrival_id = a.arrival_id
),
file_rows AS (SELECT DISTINCT source, source_file, row_no, transaction_id FROM all_rows),
new_rows AS (
  SELECT c.arrival_id, c.arrived_at, f.row_no, f.transaction_id
  FROM classified c JOIN file_rows f ON f.source_file = c.file_name AND f.source = c.source
  WHERE c.outcome = 'new'
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY arrived_at, arrival_id, row_no) AS rn FROM new_rows
),
parsed AS (
  SELECT arrival_id, count(*) AS rows_parsed, count(*) FILTER (WHERE rn = 1) AS rows_inserted FROM ranked GROUP BY arrival_id
),
reject_rows AS (
  SELECT DISTINCT 'agentfeed' AS source, file_name AS source_file, line_no AS line FROM feed_checked WHERE error IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'fundledger', source_file, row_no FROM ledger_rows
  WHERE NOT coalesce(cancelled, false)
    AND NOT EXISTS (SELECT 1 FROM {LEDGER_TYPES} t WHERE t.native_type = ledger_rows.transaction_type)
  UNION ALL
  SELECT DISTINCT 'brokersheet', source_file, row_no FROM sheet_confirmations
  WHERE NOT EXISTS (SELECT 1 FROM {SHEET_TYPES} t WHERE t.native_type = sheet_confirmations.type)
),
errors AS (
  SELECT c.arrival_id, count(*) AS errors
  FROM classified c JOIN reject_rows r ON r.source_file = c.file_name AND r.source = c.source
  WHERE c.outcome = 'new' GROUP BY c.arrival_id
)
SELECT c.arrival_id, c.file_name, c.source, c.outcome,
  CASE WHEN c.outcome = 'new' THEN coalesce(p.rows_parsed, 0) ELSE 0 END AS rows_parsed,
  CASE WHEN c.outcome = 'new' THEN coalesce(p.rows_inserted, 0) ELSE 0 END AS rows_inserted,
  CASE WHEN c.outcome = 'new' THEN coalesce(p.rows_parsed, 0) - coalesce(p.rows_inserted, 0) ELSE 0 END AS rows_skipped,
  CASE WHEN c.outcome = 'new' THEN coalesce(e.errors, 0) ELSE 0 END AS errors
FROM classified c LEFT JOIN parsed p ON p.arrival_id = c.arrival_id LEFT JOIN errors e ON e.arrival_id = c.arrival_id"""

STREAM_INGEST_COUNTERS = f"""WITH {ALL_ROWS_CTE},
raw AS (
  SELECT 'fundledger' AS source, CAST(received_at AS DATE) AS received_date, count(*) AS n FROM ledger_rows GROUP BY ALL
  UNION ALL
  SELECT 'brokersheet', CAST(received_at AS DATE), count(*) FROM sheet_confirmations GROUP BY ALL
  UNION ALL
  SELECT 'agentfeed', CAST(received_at AS DATE), count(*) FROM feed_lines GROUP BY ALL
),
canonical AS (SELECT source, CAST(received_at AS DATE) AS received_date, count(*) AS n FROM all_rows GROUP BY ALL),
rejects AS (
  SELECT source, CAST(received_at AS DATE) AS received_date, count(*) AS n FROM (
    SELECT 'agentfeed' AS source, received_at FROM feed_checked WHERE error IS NOT NULL
    UNION ALL
    SELECT 'fundledger', received_at FROM ledger_rows
    WHERE NOT coalesce(cancelled, false)
      AND NOT EXISTS (SELECT 1 FROM {LEDGER_TYPES} t WHERE t.native_type = ledger_rows.transaction_type)
    UNION ALL
    SELECT 'brokersheet', received_at FROM sheet_confirmations
    WHERE NOT EXISTS (SELECT 1 FROM {SHEET_TYPES} t WHERE t.native_type = sheet_confirmations.type)
  ) GROUP BY ALL
)
SELECT r.source, r.received_date, r.n AS raw_rows, coalesce(c.n, 0) AS canonical_rows, coalesce(j.n, 0) AS reject_rows
FROM raw r
LEFT JOIN canonical c ON c.source = r.source AND c.received_date = r.received_date
LEFT JOIN rejects j ON j.source = r.source AND j.received_date = r.received_date"""

REJECT_LOG_RECENT = f"""WITH {FEED_CHECKED_CTE}
SELECT source, source_file, line_number, reason, received_at FROM (
  SELECT 'agentfeed' AS source, file_name AS source_file, CAST(line_no AS INTEGER) AS line_number, error AS reason,
         received_at
  FROM feed_checked WHERE error IS NOT NULL
  UNION ALL
  SELECT 'fundledger', source_file, CAST(row_no AS INTEGER), 'unknown transaction type: ' || coalesce(transaction_type, ''),
         received_at
  FROM ledger_rows
  WHERE NOT coalesce(cancelled, false)
    AND NOT EXISTS (SELECT 1 FROM {LEDGER_TYPES} t WHERE t.native_type = ledger_rows.transaction_type)
  UNION ALL
  SELECT 'brokersheet', source_file, CAST(row_no AS INTEGER), 'unknown transaction type: ' || coalesce(type, ''),
         received_at
  FROM sheet_confirmations
  WHERE NOT EXISTS (SELECT 1 FROM {SHEET_TYPES} t WHERE t.native_type = sheet_confirmations.type)
)
ORDER BY received_at DESC, source_file, line_number"""

AUDIT_LOG_RECENT = f"""WITH {RESOLVED_DECISIONS_CTE}
SELECT decision_id, action, internal_id, external_id, user_id, reason, acted_at FROM resolved WHERE problem IS NULL
ORDER BY acted_at DESC, decision_id DESC LIMIT 1000"""

UNDO_LIST = f"""WITH {RESOLVED_DECISIONS_CTE}
SELECT r.decision_id, r.internal_id, r.external_id, i.isin, i.quantity AS internal_qty, e.quantity AS external_qty,
       r.user_id AS matched_by, r.acted_at AS matched_at, r.reason
FROM resolved r
JOIN store i ON i.transaction_id = r.internal_id
LEFT JOIN store e ON e.transaction_id = r.external_id
WHERE r.problem IS NULL AND r.action = 'manual_match' AND r.external_id IS NOT NULL
ORDER BY r.acted_at DESC, r.decision_id DESC LIMIT 200"""

_REQUIRED_VALUES = ", ".join(f"('{t}', '{c}')" for t, cols in REQUIRED_COLUMNS.items() for c in cols)

SOURCE_SCHEMA_CHECK = f"""
WITH required(table_name, column_name) AS (VALUES {_REQUIRED_VALUES}),
missing AS (
  SELECT r.table_name, r.column_name FROM required r
  LEFT JOIN information_schema.columns c ON c.table_name = r.table_name AND c.column_name = r.column_name
  WHERE c.column_name IS NULL
)
SELECT t.table_name,
  coalesce(list_sort(list(m.column_name) FILTER (WHERE m.column_name IS NOT NULL)), CAST([] AS VARCHAR[])) AS missing,
  count(m.column_name) = 0 AS ok
FROM (SELECT DISTINCT table_name FROM required) t LEFT JOIN missing m ON m.table_name = t.table_name
GROUP BY t.table_name"""

STATEMENTS = {
    "ledger_export_normalise": LEDGER_EXPORT_NORMALISE,
    "sheet_confirmation_normalise": SHEET_CONFIRMATION_NORMALISE,
    "feed_line_parse": FEED_LINE_PARSE,
    "feed_line_rejects": FEED_LINE_REJECTS,
    "unknown_type_rejects": UNKNOWN_TYPE_REJECTS,
    "source_detection": SOURCE_DETECTION,
    "file_registry_dedupe": FILE_REGISTRY_DEDUPE,
    "canonical_store_append": CANONICAL_STORE_APPEND,
    "stable_transaction_id": STABLE_TRANSACTION_ID,
    "institution_name_normalise": INSTITUTION_NAME_NORMALISE,
    "feed_field_extract": FEED_FIELD_EXTRACT,
    "raw_payload_fields": RAW_PAYLOAD_FIELDS,
    "eligibility_flags": ELIGIBILITY_FLAGS,
    "type_collapse": TYPE_COLLAPSE,
    "institution_overrides_latest": INSTITUTION_OVERRIDES_LATEST,
    "institution_key_catalogue": INSTITUTION_KEY_CATALOGUE,
    "effective_alias_dictionary": EFFECTIVE_ALIAS_DICTIONARY,
    "institution_key_resolve": INSTITUTION_KEY_RESOLVE,
    "net_position_by_isin": NET_POSITION_BY_ISIN,
    "transaction_id_collisions": TRANSACTION_ID_COLLISIONS,
    "source_schema_check": SOURCE_SCHEMA_CHECK,
    "reject_log_recent": REJECT_LOG_RECENT,
    # The streams end where the batch jobs end.
    "stream_daily_ingest": CANONICAL_STORE_APPEND,
    "stream_file_registry": FILE_REGISTRY_DEDUPE,
    "stream_ingest_counters": STREAM_INGEST_COUNTERS,
}
