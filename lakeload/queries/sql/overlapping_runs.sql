WITH timed AS (
    SELECT flow, run_date, run_id, started_at AS start,
           coalesce(ended_at, started_at + INTERVAL 1800 SECOND) AS stop
    FROM rerun_attempts
    WHERE stop > start
), stretches AS (
    SELECT flow, start, lead(start) OVER (PARTITION BY flow ORDER BY start) AS stop
    FROM (SELECT flow, start FROM timed UNION SELECT flow, stop FROM timed)
), spans AS (
    SELECT * FROM timed
    UNION
    SELECT flow, run_date, run_id, a.stop, b.start
    FROM timed a JOIN timed b USING (flow, run_date, run_id)
    WHERE b.start > a.stop AND b.start <= a.stop + INTERVAL 300 SECOND
), active AS (
    SELECT *, count(*) OVER (PARTITION BY flow, start) AS runs
    FROM (
        SELECT DISTINCT s.flow, run_date, run_id, s.start, s.stop
        FROM stretches s JOIN spans r ON r.flow = s.flow AND r.start <= s.start AND s.stop <= r.stop
    )
)
SELECT flow, run_date, run_id, min(start) AS first_overlap_at,
       sum(epoch_us(stop) - epoch_us(start))::DOUBLE / 1e6 AS overlap_seconds, max(runs)::INT AS peak_runs
FROM active
WHERE runs > 1
GROUP BY ALL
