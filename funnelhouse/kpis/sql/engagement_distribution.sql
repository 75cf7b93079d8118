WITH scores AS (
    SELECT coalesce(segment, 'Unknown') AS segment, health_band, engagement_score_raw AS score
    FROM fact_account_activation
)
SELECT segment, health_band, count(*) AS account_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY segment) AS segment_share,
       min(score) AS min_score, avg(score) AS mean_score, median(score) AS median_score,
       max(score) AS max_score
FROM scores GROUP BY 1, 2
