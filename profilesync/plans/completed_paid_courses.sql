-- Program B paid courses completed before 2025-10-28.
SELECT DISTINCT * FROM (
  SELECT online_user_id AS external_id, product_title || ' ' || round_title AS course_name
  FROM enrolments_b
  WHERE funnel_status = '결제완료'
    AND CAST(round_end_date AS DATE) < DATE '2025-10-28'
    AND online_user_id IS NOT NULL
) x
