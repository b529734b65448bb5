"""DuckDB statements of the cleaned tables, used by the SQL statements that
state what each job returns (the test suite runs them over the same raw
tables and compares).  Each constant is a list of common table expressions.
"""

# Trim every kind of leading/trailing white space, then upper-case.
NORMALIZED_TICKER = r"upper(regexp_replace(ticker, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'))"


def _metric(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


_METRICS = ["ret_1m", "ret_3m", "ret_1y", "sharpe_z", "vol_z", "drawdown_z", "corr_z", "tracking_z"]

CLEAN_SCORES = f"""
scores_typed AS (
  SELECT {NORMALIZED_TICKER} AS ticker, as_of AS as_of_raw,
         CAST(try_strptime(as_of, '%Y%m%d') AS DATE) AS as_of_parsed,
         {", ".join(_metric(c) for c in _METRICS)}
  FROM fund_scores),
clean_scores AS (
  SELECT DISTINCT ticker, as_of_parsed AS as_of, {", ".join(_METRICS)}
  FROM scores_typed
  WHERE regexp_full_match(as_of_raw, '[0-9]{{8}}') AND strftime(as_of_parsed, '%Y%m%d') = as_of_raw)"""

CLEAN_DIVIDENDS = f"""
div_typed AS (
  SELECT div_id, {NORMALIZED_TICKER} AS ticker, amount, ex_date AS ex_raw,
         CAST(try_strptime(ex_date, '%Y%m%d') AS DATE) AS ex_parsed, upper(pay_freq) AS pay_freq
  FROM dividends),
clean_dividends AS (
  SELECT min(div_id) AS div_id, ticker, amount, ex_parsed AS ex_date, pay_freq
  FROM div_typed
  WHERE regexp_full_match(ex_raw, '[0-9]{{8}}') AND strftime(ex_parsed, '%Y%m%d') = ex_raw
  GROUP BY ticker, ex_parsed, amount, pay_freq)"""

CLEAN_SECURITIES = f"""
clean_securities AS (
  SELECT DISTINCT {NORMALIZED_TICKER} AS ticker, market_cap, sector, industry FROM securities)"""

CLEAN_PRICES = f"""
clean_prices AS (
  SELECT ticker, trade_date, open, high, low, close, adj_close, volume, loaded_at
  FROM (SELECT {NORMALIZED_TICKER} AS ticker, trade_date, open, high, low, close, adj_close, volume, loaded_at,
               row_number() OVER (PARTITION BY {NORMALIZED_TICKER}, trade_date
                 ORDER BY loaded_at DESC, adj_close DESC NULLS LAST, open DESC NULLS LAST,
                          high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST,
                          volume DESC NULLS LAST) AS rn
        FROM prices) p
  WHERE rn = 1)"""

DECAYED = """
latest AS (SELECT max(as_of) AS latest FROM clean_scores),
weighted AS (
  SELECT s.*, exp(-0.01 * date_diff('day', s.as_of, l.latest)) AS weight
  FROM clean_scores s CROSS JOIN latest l),
decayed AS MATERIALIZED (
  SELECT ticker,
    CASE WHEN count(ret_1y) = count(*) THEN sum(weight * ret_1y) / sum(weight) END AS ret_1y,
    CASE WHEN count(sharpe_z) = count(*) THEN sum(weight * sharpe_z) / sum(weight) END AS sharpe_z,
    CASE WHEN count(vol_z) = count(*) THEN sum(weight * vol_z) / sum(weight) END AS vol_z,
    CASE WHEN count(drawdown_z) = count(*) THEN sum(weight * drawdown_z) / sum(weight) END AS drawdown_z,
    count(*) AS n_rows
  FROM weighted GROUP BY ticker)"""

TRAINING_ROWS = """
training_rows AS (
  SELECT d.div_id, d.ticker, d.amount, d.ex_date, m.ret_1y, m.sharpe_z, m.vol_z, m.drawdown_z
  FROM clean_dividends d JOIN decayed m USING (ticker))"""

LABELLED = """
labelled AS (
  SELECT t.*, s.market_cap,
         CASE WHEN s.market_cap = 0 THEN NULL ELSE t.ret_1y / s.market_cap END AS ratio
  FROM training_rows t JOIN clean_securities s USING (ticker)),
thresholds AS MATERIALIZED (
  SELECT avg(sharpe_z) AS mean_sharpe, avg(vol_z) AS mean_vol, avg(drawdown_z) AS mean_drawdown,
         -0.5 * avg(sharpe_z) + avg(vol_z) + avg(drawdown_z) AS risk_threshold,
         quantile_cont(ratio, 0.8) AS growth_threshold, count(*) AS n_rows
  FROM labelled),
flagged AS (
  SELECT l.*,
         CASE WHEN -l.sharpe_z + l.vol_z + l.drawdown_z > t.risk_threshold THEN 1 ELSE 0 END AS risk_flag,
         CASE WHEN l.ratio > t.growth_threshold THEN 1 ELSE 0 END AS growth_flag
  FROM labelled l CROSS JOIN thresholds t),
fund_rows AS (
  SELECT ticker, market_cap, ratio, ret_1y, sharpe_z, vol_z, drawdown_z, risk_flag, growth_flag,
         greatest(risk_flag, growth_flag) AS segment, count(*) AS n_rows
  FROM flagged GROUP BY ALL),
segments AS (
  SELECT ticker, market_cap, ratio, risk_flag, growth_flag, segment,
         CAST(sum(n_rows) OVER (PARTITION BY ticker) AS BIGINT) AS n_payments, ret_1y, sharpe_z, vol_z, drawdown_z
  FROM fund_rows
  QUALIFY row_number() OVER (PARTITION BY ticker
            ORDER BY ratio DESC NULLS LAST, market_cap DESC NULLS LAST) = 1)"""


def with_views(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"
