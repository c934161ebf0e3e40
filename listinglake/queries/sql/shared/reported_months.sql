months AS (
    SELECT strftime(day, '%Y%m') AS month_label, day::date AS window_start,
           (day + INTERVAL 1 MONTH)::date AS window_end
    FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2026-06-01', INTERVAL 1 MONTH) t(day)
)
