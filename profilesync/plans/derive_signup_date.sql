-- Each account's signup day.
SELECT _id AS external_id, CAST(coalesce(created_at, last_login_at, marketing_date) AS DATE) AS signup_date
FROM accounts
