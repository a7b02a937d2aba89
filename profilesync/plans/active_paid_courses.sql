-- Program B paid courses in progress on 2025-10-28.
SELECT DISTINCT * FROM (
  SELECT online_user_id AS external_id, product_title || ' ' || round_title AS course_name
  FROM enrolments_b
  WHERE funnel_status = '결제완료'
    AND round_start_date < TIMESTAMP '2025-10-28 00:00:00'
    AND round_end_date > TIMESTAMP '2025-10-28 00:00:00'
    AND online_user_id IS NOT NULL
) x
