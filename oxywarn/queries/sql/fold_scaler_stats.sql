WITH cases AS (
    SELECT case_id, feature, count(*) AS n, sum(x) AS total, sum(x * x) AS squares,
           min(x) AS lo, max(x) AS hi
    FROM {model_table}
    UNPIVOT (x FOR feature IN (hr_mean, hr_std, hr_min, hr_max, hr_slope, spo2_mean, spo2_std,
             spo2_min, spo2_max, spo2_slope, spo2_diff_5, spo2_min_short, spo2_slope_short))
    GROUP BY 1, 2
), pools AS (
    SELECT case_id, feature, sum(n) OVER other_cases AS n, sum(total) OVER other_cases AS total,
           sum(squares) OVER other_cases AS squares,
           min(lo) OVER other_cases = max(hi) OVER other_cases AS constant
    FROM cases
    WINDOW other_cases AS (
        PARTITION BY feature ORDER BY case_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT case_id AS test_case, feature, coalesce(n, 0)::BIGINT AS n_train, total / n AS train_mean,
       CASE WHEN constant THEN 1 ELSE sqrt(squares / n - train_mean ** 2) END AS train_scale
FROM pools
