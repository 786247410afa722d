"""DuckDB restatements of the final results of the streaming jobs."""

from blotter.plans.common import TYPED_INCIDENTS_SQL
from blotter.streaming.jobs import STREAM_AREA_SPIKE_ALERTS_SQL_BODY

STREAM_MONTHLY_COUNTS_SQL = f"""WITH {TYPED_INCIDENTS_SQL}
SELECT CAST(year(reported_at) AS INTEGER) AS year, CAST(month(reported_at) AS INTEGER) AS month, count(*) AS incident_count
FROM typed WHERE reported_at IS NOT NULL GROUP BY 1, 2"""

STREAM_DAILY_FIREARM_BY_AREA_SQL = f"""WITH {TYPED_INCIDENTS_SQL}
SELECT area_id, CAST(occurred_at AS DATE) AS occurred_date, count(*) AS incident_count FROM typed
WHERE weapon_code BETWEEN 100 AND 199 AND occurred_at IS NOT NULL AND area_id IS NOT NULL GROUP BY 1, 2"""

STREAM_AREA_SPIKE_ALERTS_SQL = f"WITH {TYPED_INCIDENTS_SQL}, {STREAM_AREA_SPIKE_ALERTS_SQL_BODY}"

INCIDENT_INCREMENTAL_LOAD_SQL = f"WITH {TYPED_INCIDENTS_SQL} SELECT source, count(*) AS row_count FROM typed GROUP BY 1"
