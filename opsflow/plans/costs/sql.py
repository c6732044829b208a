"""DuckDB SQL equivalents of the cost queries."""

from opsflow.plans.inventory.sql import COMPUTE_INSTANCES
from opsflow.plans.sql import strict_date

_ENTRIES = rf"""(
    WITH periods AS (
        SELECT response_id, run_timestamp, account_id, unnest(results_by_time) AS period
        FROM (SELECT DISTINCT ON (response_id) * FROM cost_responses)
    ), cost_groups AS (
        SELECT * EXCLUDE (period), period.time_period.start_date, unnest(period.cost_groups) AS g
        FROM periods
    ), entries AS (
        SELECT response_id, run_timestamp, account_id, {strict_date("start_date")} AS time_period,
               g.group_keys[1] AS service, g.group_keys[2] AS usage_type,
               unnest(['AmortizedCost', 'BlendedCost', 'UnblendedCost']) AS cost_type,
               unnest([g.metrics.amortized_cost.amount, g.metrics.blended_cost.amount,
                       g.metrics.unblended_cost.amount]) AS written
        FROM cost_groups)
    SELECT *, CASE WHEN regexp_full_match(written, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                   THEN try_cast(trim(written) AS DECIMAL(28, 10)) END AS amount
    FROM entries WHERE service IS DISTINCT FROM 'Tax')"""

COST_LEDGER_LOAD = f"""
SELECT * EXCLUDE (response_id, written) FROM {_ENTRIES} WHERE COLUMNS(*) IS NOT NULL
"""

COST_QUARANTINE = f"""
SELECT * EXCLUDE (written, amount),
       CASE WHEN time_period IS NULL THEN 'bad_date' WHEN service IS NULL THEN 'no_service'
            WHEN usage_type IS NULL THEN 'no_usage_type' WHEN written IS NULL THEN 'no_amount'
            WHEN amount IS NULL THEN 'bad_amount' END AS reason
FROM {_ENTRIES} WHERE reason IS NOT NULL
"""

DAILY_SERVICE_SPEND = f"""
WITH ledger AS ({COST_LEDGER_LOAD})
SELECT time_period, service, sum(amount) AS total_amount, round(sum(amount), 3) AS amount_label
FROM ledger
WHERE run_timestamp = (SELECT max(run_timestamp) FROM ledger) AND cost_type = 'AmortizedCost'
    AND time_period >= DATE '2023-09-01' AND time_period < DATE '2023-10-01'
GROUP BY ALL
"""

COST_LEDGER_DATABASE_REPORT = f"""
SELECT run_timestamp, account_id, cost_type, count(*) AS ledger_rows, sum(amount) AS total_amount,
       min(time_period) AS first_day, max(time_period) AS last_day
FROM ({COST_LEDGER_LOAD}) GROUP BY ALL
"""

COST_LATEST_PER_DAY = f"""
SELECT * FROM ({COST_LEDGER_LOAD})
QUALIFY run_timestamp = max(run_timestamp) OVER (PARTITION BY account_id, time_period)
"""

COST_MONTHLY_TOTALS = f"""
SELECT date_trunc('month', time_period)::DATE AS month_start, account_id, service, usage_type,
       sum(amount) FILTER (WHERE cost_type = 'AmortizedCost') AS amortized,
       sum(amount) FILTER (WHERE cost_type = 'BlendedCost') AS blended,
       sum(amount) FILTER (WHERE cost_type = 'UnblendedCost') AS unblended,
       count(DISTINCT time_period)::INT AS days_billed
FROM ({COST_LATEST_PER_DAY}) GROUP BY ALL
"""

COST_RESTATEMENTS = f"""
WITH ledger AS ({COST_LEDGER_LOAD}), pairs AS (
    SELECT *, lag(later_run) OVER (PARTITION BY account_id, time_period ORDER BY later_run)
              AS previous_run
    FROM (SELECT DISTINCT account_id, time_period, run_timestamp AS later_run FROM ledger)
), compared AS (
    SELECT account_id, time_period, service, later_run, previous_run,
           sum(if(run_timestamp = previous_run, amount, 0)) AS previous_amount,
           sum(if(run_timestamp = later_run, amount, 0)) AS new_amount
    FROM pairs JOIN ledger USING (account_id, time_period)
    WHERE previous_run IS NOT NULL AND cost_type = 'AmortizedCost' GROUP BY ALL)
SELECT * RENAME (later_run AS run_timestamp), new_amount - previous_amount AS difference
FROM compared WHERE new_amount <> previous_amount
"""

COST_PER_RUNNING_INSTANCE = f"""
WITH spend AS (
    SELECT account_id, sum(amount) AS compute_spend FROM ({COST_LATEST_PER_DAY})
    WHERE cost_type = 'AmortizedCost' AND service = 'Virtual Compute'
        AND strftime(time_period, '%Y-%m') = '2023-09'
    GROUP BY ALL
), running AS (
    SELECT account_id, count(DISTINCT instance_id) AS instances FROM {COMPUTE_INSTANCES}
    WHERE state_name = 'running' AND instance_id IS NOT NULL GROUP BY ALL)
SELECT account_id, compute_spend, coalesce(instances, 0) AS running_instances,
       compute_spend::DOUBLE / instances AS spend_per_instance
FROM spend FULL JOIN running USING (account_id)
"""

SPEND_FORECAST = f"""
WITH latest AS ({COST_LATEST_PER_DAY}), daily AS (
    SELECT account_id, service, time_period - DATE '2023-01-01' AS x, sum(amount)::DOUBLE AS y
    FROM latest WHERE cost_type = 'AmortizedCost' GROUP BY ALL
), fitted AS (
    SELECT account_id, service, count(*)::INT AS points, avg(x) AS mean_x, avg(y) AS mean_y,
           covar_pop(x, y) / var_pop(x) AS slope
    FROM daily GROUP BY ALL HAVING count(*) >= 14
), coming AS (
    SELECT *, (SELECT max(time_period) FROM latest) + unnest(range(1, 8))::INT AS forecast_date
    FROM fitted)
SELECT account_id, service, forecast_date, points,
       mean_y + slope * (forecast_date - DATE '2023-01-01' - mean_x) AS forecast_amount
FROM coming
"""

SPEND_SPIKES = f"""
WITH usage AS (
    SELECT account_id, service, time_period, usage_type, sum(amount) AS amount
    FROM ({COST_LATEST_PER_DAY}) WHERE cost_type = 'AmortizedCost' GROUP BY ALL
), points AS (
    SELECT account_id, service, time_period, sum(amount) AS total_amount,
           first(usage_type ORDER BY amount DESC, usage_type) AS top_usage_type
    FROM usage GROUP BY ALL
), compared AS (
    SELECT p.*, median(b.total_amount::DECIMAL(36, 11)) AS usual, count(*)::INT AS baseline_days
    FROM points AS p JOIN points AS b USING (account_id, service)
    WHERE p.time_period - b.time_period BETWEEN 1 AND 14 GROUP BY ALL)
SELECT account_id, service, time_period, total_amount, usual::DOUBLE AS baseline, baseline_days,
       top_usage_type
FROM compared WHERE baseline_days >= 7 AND usual > 0 AND total_amount > 3 * usual
"""
