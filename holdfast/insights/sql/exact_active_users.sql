WITH visits AS (
    SELECT make_timestamp(epoch_us(session_start))::DATE AS day, lower(trim(user_email, ' ')) AS who,
           count(*) AS n
    FROM sb_app_sessions GROUP BY ALL
)
SELECT activity_date, (sum(n) FILTER (day = activity_date))::BIGINT AS session_count,
       count(*) FILTER (day = activity_date) AS daily_users,
       count(DISTINCT who) FILTER (day >= activity_date - 30) AS users_30d,
       count(DISTINCT who) AS users_90d
FROM (SELECT DISTINCT day AS activity_date FROM visits)
JOIN visits ON day BETWEEN activity_date - 90 AND activity_date
GROUP BY activity_date
