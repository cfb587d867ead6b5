"""Reference SQL of the code-host jobs."""

CODE_REVIEW_TURNAROUND = """
WITH latest AS (
  SELECT * FROM code_host_records WHERE resource IN ('pull_requests', 'reviews')
  QUALIFY row_number() OVER (PARTITION BY resource, record_id ORDER BY updated_at DESC, fetched_at DESC) = 1),
opened AS (SELECT * FROM latest WHERE resource = 'pull_requests'),
first_review AS (
  SELECT p.record_id, min(r.created_at) AS reviewed_at
  FROM opened p JOIN latest r ON r.resource = 'reviews' AND r.repository_owner = p.repository_owner
    AND r.repository_name = p.repository_name AND r.number = p.number
  WHERE r.author IS NOT NULL AND (p.author IS NULL OR r.author <> p.author) AND r.created_at >= p.created_at
  GROUP BY p.record_id)
SELECT repository_owner, repository_name, CAST(date_trunc('week', created_at) AS DATE) AS week_start,
  count(*) AS opened, count(reviewed_at) AS reviewed, count(merged_at) AS merged,
  median((epoch_us(reviewed_at) - epoch_us(created_at)) / 3.6e9) AS median_review_hours,
  median((epoch_us(merged_at) - epoch_us(created_at)) / 3.6e9) AS median_merge_hours
FROM opened LEFT JOIN first_review USING (record_id)
GROUP BY 1, 2, 3
"""
