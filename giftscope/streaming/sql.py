"""Reference SQL (DuckDB) for the final results of the streaming jobs over whole tables."""

_VALID = "source_code IS NOT NULL AND length(rtrim(source_code)) = 20"

STREAMING_SUBMISSION_DEDUP_SQL = """
SELECT DISTINCT submission_id, contact_id, form_id, created_at, is_new_contact, distribution_id, source_code, synced_at
FROM form_submissions
"""

STREAMING_DAILY_SUBMISSIONS_SQL = f"""
SELECT CAST(created_at AS DATE) AS day, count(*) AS submissions, count(*) FILTER (WHERE is_new_contact) AS new_contacts,
       count(*) FILTER (WHERE {_VALID}) AS coded
FROM (SELECT DISTINCT * FROM form_submissions) GROUP BY 1
"""

STREAMING_CHURN_DAILY_SQL = """
WITH e AS (
  SELECT status, created_at, unsubscribed_at AS churned_at FROM subscriptions WHERE status = 0 AND unsubscribed_at IS NOT NULL
  UNION
  SELECT status, created_at, modified_at FROM subscriptions WHERE status = 1 AND modified_at IS NOT NULL
)
SELECT CAST(churned_at AS DATE) AS day, count(*) FILTER (WHERE status = 0) AS unsubscribed,
       count(*) FILTER (WHERE status = 1) AS neutral, count(*) AS events
FROM e GROUP BY 1
"""

STREAMING_CODE_QUARANTINE_SQL = """
SELECT *, CASE WHEN length(rtrim(source_code)) < 20 THEN 'short' ELSE 'long' END AS reason
FROM (SELECT DISTINCT * FROM form_submissions)
WHERE source_code IS NOT NULL AND length(rtrim(source_code)) > 0 AND length(rtrim(source_code)) <> 20
"""

STREAMING_CAMPAIGN_REVENUE_SQL = f"""
WITH s AS (SELECT DISTINCT submission_id, lower(substr(source_code, 11, 3)) AS campaign_code
           FROM form_submissions WHERE {_VALID})
SELECT s.campaign_code, count(*) AS gifts, CAST(sum(c.amount) AS DECIMAL(29,4)) AS revenue
FROM contributions c JOIN s ON s.submission_id = c.submission_id
WHERE c.amount IS NOT NULL GROUP BY 1
"""
