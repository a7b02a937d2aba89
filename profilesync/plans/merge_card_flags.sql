-- Whether each user holds a training card, from enrolments and the registry.
SELECT external_id, bool_or(flag) AS has_card
  FROM (
    SELECT online_user_id AS external_id, coalesce(has_card_yn = 'true', false) AS flag FROM enrolments_a
    UNION ALL
    SELECT user_id AS external_id, coalesce(status = 'has_card', false) AS flag FROM card_registry
  ) x
  WHERE external_id IS NOT NULL
  GROUP BY external_id
